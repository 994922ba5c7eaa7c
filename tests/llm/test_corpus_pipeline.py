import random

import corpus_pipeline
from lendsight.llm.common import stored

from .conftest import ODD


def _write(df, folder, name):
    df.write.parquet(str(folder / f"{name}.parquet"))


def test_all_stages_on_planted_rows(spark, tmp_path, tokenizer_dir):
    # Made-up texts of made-up words; "vile grub" stands for an insult, addresses and numbers are invented.
    rng = random.Random(5)
    words = ["".join(rng.choices("abdeiklmnorstu", k=rng.randrange(3, 9))) for _ in range(400)]
    texts = {i: " ".join(rng.choices(words, k=80)) for i in range(240)}
    toxic = set(range(0, 240, 4))
    for i in toxic:
        texts[i] += " you vile grub, vile grub, you stupid vile grub"
    long = " ".join(rng.choices(words, k=3000))
    texts |= {300: texts[1], 301: texts[1].replace(" ", "  ", 3), 302: long, 303: long + " once", 304: " ".join(words[:60]) + " jo@mail.example"}
    docs = spark.createDataFrame([(i, t, "en", i) for i, t in texts.items()], "doc_id long, text string, lang string, row long")
    _write(docs, tmp_path, "documents")
    _write(spark.createDataFrame([(i, int(i in toxic)) for i in range(240)], "doc_id long, toxic int"), tmp_path, "labels")

    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stored(stage(spark, kept, str(tmp_path)), name)
        assert kept.columns == docs.columns, name
    left = {r.doc_id: r.text for r in kept.collect()}
    clean = set(range(240)) - toxic - {1}
    assert not toxic & set(left) and clean <= set(left)
    assert {i for i in left if i >= 300 or i == 1} == {301, 302, 304}
    assert left[304] == " ".join(words[:60]) + " [EMAIL]" and left[301] == texts[301]
    assert {r.doc_id for r in corpus_pipeline.STAGES[-1][1](spark, kept, str(tmp_path)).collect()} == set(left)


def test_odd_and_empty_tables(spark, odd_docs, tmp_path, tokenizer_dir):
    labels = spark.createDataFrame([(1, 0), (2, None), (None, 1)], "doc_id long, toxic int")
    for name, docs in (("odd", odd_docs), ("empty", odd_docs.limit(0))):
        _write(docs, tmp_path / name, "documents")
        _write(labels, tmp_path / name, "labels")
        got = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path / name)).collect()}
        assert got <= {i for i, _, _ in ODD} and bool(got) == (name == "odd")
