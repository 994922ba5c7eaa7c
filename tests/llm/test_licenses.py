import random
import re

from lendsight.llm import licenses

from .conftest import ODD


def _plain(text):
    words = re.findall(licenses.WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = [(i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(words))
             if words[i:i + len(phrase.split())] == phrase.split()]
    return len(words), sorted(found)


def test_named_licences_match_python(spark):
    rng = random.Random(1)
    bits = ["MIT", "Apache", "License", "license,", "general", "Public", "é", " ", "\n", "-", "the", "LİCENSE", "mit"]
    texts = [t for _, t, _ in ODD] + ["mit license MIT\nLicense.", "apache--license", "mitlicense", "license"]
    texts += [" ".join(rng.choices(bits, k=40)) for _ in range(300)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in licenses.find_licenses(df).collect():
        assert (r.n_words, [(m.at, m.label) for m in r.named]) == _plain(texts[r.id]), texts[r.id]
        assert {m.label for m in r.named} <= set(r.labels) and 0 <= r.score <= 1 and (r.score > 0) == bool(r.labels)


def test_notices_without_a_name_are_found(spark):
    # Made-up texts around public licence notices.
    texts = ["some words of no interest, number %d" % i for i in range(40)] + [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        "Licensed under CC BY-NC 4.0.", "free copy granted of this charge person", None]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.id: (r.labels, [tuple(m) for m in r.named]) for r in licenses.find_licenses(df).where("size(labels) > 0").collect()}
    assert got == {40: (["mit"], []), 41: (["cc-by-nc"], [])}


def test_common_notices_are_found(spark):
    # Made-up texts around public licence notices.
    bsd = "Redistribution and use in source and binary forms, with or without modification, are permitted. File %d"
    whole = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"
    mpl = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
    many = [bsd % i if i % 3 == 0 else f"some words of no interest, number {i}" for i in range(60)] + [whole] * 2
    for texts, label in ((many, "bsd"), (["one text", mpl, "source code of the public"], "mpl")):
        df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        got = {r.id: r.labels for r in licenses.find_licenses(df).where("score > 0.5").collect()}
        assert got == {i: [label] for i, t in enumerate(texts) if t.startswith(("Redistribution", "This Source"))}


def test_odd_and_empty_tables(odd_docs):
    assert licenses.find_licenses(odd_docs).count() == odd_docs.count()
    assert licenses.find_licenses(odd_docs.limit(0)).count() == 0
