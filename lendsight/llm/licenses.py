"""Licence notices in texts, found by the places of their rare words.

The index holds the words of known notices that are rare in the corpus, with their positions, and
always the rarest words of each notice's key phrase, so that a common notice is found like any other.
Where several of them stand in a text at the same distance from one another as in a notice, the
text has that notice, provided that the notice's key phrase occurs too. Plain mentions of a
licence by name are listed as well. All of it runs as SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendsight.llm.common import broadcast_if_small, stored, text_key, text_or_empty

#: Runs of letters, digits and characters beyond ASCII, in lower-case text.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Names that stand for a licence wherever their words follow one another.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Notices as label, words, and the phrase that must occur.
NOTICES = [
    ("mit", "released under the mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
     "permission is hereby granted free of charge"),
    ("apache", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license",
     "apache license version"),
    ("gpl", "this work is licensed under the gnu general public license version 3", "gnu general public license"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation",
     "gnu general public license"),
    ("lgpl", "under the terms of the gnu lesser general public license as published by the free software foundation", "lesser general public license"),
    ("agpl", "under the terms of the gnu affero general public license as published by the free software foundation", "affero general public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
     "redistribution and use in source and binary forms"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    ("cc-by", "licensed under cc by 4 0", "cc by 4"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license", "creative commons attribution"),
]


def words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def _rare_words(scanned: DataFrame, max_share: float, min_words: int) -> DataFrame:
    """The index: ``word``, ``notice``, ``place`` and its ``bit`` for the rare words of the notices.

    Those are words in at most ``max_share`` of all texts and, whatever their share, the rarest
    ``min_words`` of each notice, taken from its key phrase first: every text with the notice has that.
    """
    listed = [(w, n, i, 1 << i, w in phrase.split()) for n, (_, notice, phrase) in enumerate(NOTICES) for i, w in enumerate(notice.split())]
    seen = scanned.select(F.explode("known").alias("word")).groupBy("word").count()
    places = scanned.sparkSession.createDataFrame(listed, "word string, notice int, place int, bit long, key boolean")
    most = max_share * scanned.count()
    rank = F.row_number().over(Window.partitionBy("notice").orderBy(F.desc("key"), "count", "place"))
    return (places.join(F.broadcast(seen), "word").withColumn("rank", rank)
            .where((F.col("count") <= most) | (F.col("rank") <= min_words)).select("word", "notice", "place", "bit"))


def _has_phrase(text: Column, phrase: str) -> Column:
    """Whether lower-case ``text`` has the words of a phrase in a row; the longest word is looked for first."""
    inside, gap = WORD[:-1], r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    pattern = rf"(?<!{inside}){gap.join(phrase.split())}(?!{inside})"
    return text.contains(max(phrase.split(), key=len)) & text.rlike(pattern)


def _named(found: Column) -> Column:
    """Where the words of ``PHRASES`` stand in an array of words, as ``at`` and ``label``, by place."""
    def match(i: Column) -> Column:
        def follows(ws: list[str]) -> Column:
            tests = [F.get(found, i + n) == w for n, w in enumerate(ws)]
            out = tests[-1]
            for t in tests[:-1]:
                out = t & out
            return out
        label = F.lit(None).cast("string")
        for phrase, name in PHRASES.items():
            label = F.when(follows(phrase.split()), name).otherwise(label)
        return F.struct(i.cast("long").alias("at"), label.alias("label"))
    return F.filter(F.transform(F.sequence(F.lit(0), F.size(found)), match), lambda m: m["label"].isNotNull())


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_share: float = 0.1,
                  min_words: int = 2) -> DataFrame:
    """One row per input row: ``id``, ``text_key``, ``n_words``, ``named``, ``labels`` and ``score``.

    ``named`` lists plain mentions (``at``: number of words before, and ``label``). ``labels`` also
    has the notices of which at least ``min_words`` distinct rare words stand in their places,
    sorted. ``score`` is m / (m + 1) for the m rare words in place of the best notice, 0.5 for a
    plain mention alone and 0 without labels. A word is rare if at most ``max_share`` of all
    texts have it, or if it is among the rarest ``min_words`` of its notice. Null texts count as empty.
    """
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), text_or_empty(f"`{text_col}`").alias("text"))
    low = F.lower("text")
    phrases = F.array_compact(F.array(*(F.when(_has_phrase(low, phrase), n) for n, (_, _, phrase) in enumerate(NOTICES))))
    known = F.array(*map(F.lit, sorted({w for _, notice, _ in NOTICES for w in notice.split()})))
    none = F.array().cast("array<struct<at:bigint,label:string>>")
    scanned = rows.withColumn("words", words(F.col("text"))).select(
        "id", text_key("text").alias("text_key"), F.size("words").cast("long").alias("n_words"), phrases.alias("phrases"),
        F.when(low.contains("license"), _named(F.col("words"))).otherwise(none).alias("named"),
        F.array_intersect(known, "words").alias("known"))
    scanned = stored(scanned, "license_words")
    index = F.broadcast(stored(_rare_words(scanned, max_share, min_words), "rare_license_words"))
    rare = sorted({r.word for r in index.select("word").distinct().collect()})
    each = rows.where(F.size(phrases) > 0).select("id", text_key("text").alias("text_key"), F.posexplode(words(F.col("text"))).alias("at", "word"))
    placed = (each.where(F.col("word").isin(rare)).join(index, "word")
              .groupBy("id", "text_key", "notice", (F.col("at") - F.col("place")).alias("start"))
              .agg(F.bit_or("bit").alias("places")))
    best = (placed.withColumn("m", F.bit_count("places")).where(F.col("m") >= min_words)
            .groupBy("id", "text_key").agg(F.collect_set(F.struct("notice", "m")).alias("notices")))
    best = stored(best, "placed_notices").withColumnsRenamed({"id": "of_id", "text_key": "of_key"})

    out = scanned.join(broadcast_if_small(best), F.col("id").eqNullSafe(F.col("of_id")) & (F.col("text_key") == F.col("of_key")), "left")
    sure = F.filter(F.coalesce("notices", F.array().cast("array<struct<notice:int,m:int>>")), lambda n: F.array_contains("phrases", n["notice"]))
    label = F.array(*(F.lit(x) for x, _, _ in NOTICES))
    labels = F.array_sort(F.array_distinct(F.concat(F.transform("named", lambda m: m["label"]), F.transform("sure", lambda n: F.get(label, n["notice"])))))
    most = F.coalesce(F.array_max(F.transform("sure", lambda n: n["m"])), F.when(F.size("named") > 0, 1), F.lit(0))
    return out.withColumn("sure", sure).select("id", "text_key", "n_words", "named", labels.alias("labels"), (most / (most + 1)).alias("score"))
