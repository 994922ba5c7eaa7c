import os
import random

from lendsight.llm import jobs, quality

from .conftest import ODD


def made_up(spark):
    # Made-up texts: plain prose, or the same kind of words in fragments between marks.
    rng = random.Random(4)
    words = ["".join(rng.choices("aeioulnrst", k=rng.randrange(2, 9))) for _ in range(300)]
    rows = [(i, (" | " if i % 3 == 0 else " ").join(rng.choices(words, k=rng.randrange(20, 90)))) for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 3 != 0)) for i in range(400)] + [(None, 1), (3, None), (5, 1)], "doc_id long, quality int")
    return spark.createDataFrame(rows + [(None, "x"), (0, rows[0][1])], "doc_id long, text string"), labels


def test_unseen_texts_are_told_apart(spark):
    docs, labels = made_up(spark)
    stats = quality.describe(docs)
    model = quality.train(stats, labels)
    rows = quality.score_statistics(stats, model).where("id >= 400").collect()
    assert len(rows) == 200 and all((r.score >= 0.5) == (r.id % 3 != 0) for r in rows)


def test_partition_sums_equal_one_sum(spark):
    docs, labels = made_up(spark)
    stats = quality.describe(docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]))
    one, many = (quality.train(stats.repartition(n), labels, waves=16) for n in (1, 7))
    assert abs(one.weights - many.weights).max() < 1e-6


def test_odd_rows_and_no_labels(spark, odd_docs):
    stats = quality.describe(odd_docs)
    for labels in ([], [(1, 1), (2, 0), (3, 1), (9, 0), (77, 1)]):
        model = quality.train(stats, spark.createDataFrame(labels, "doc_id long, quality int"))
        assert quality.score_statistics(stats, model).where("score BETWEEN 0 AND 1").count() == len(ODD)
    assert quality.score_statistics(quality.describe(odd_docs.limit(0)), model).count() == 0


def test_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    truth = spark.read.parquet(os.path.join(folder, "labels.parquet")).select("doc_id", "quality")
    rows = jobs.quality_scores(spark, folder).where("held_out").join(truth, "doc_id").collect()
    good, bad = ([r.predicted for r in rows if r.quality == k] for k in (1, 0))
    assert len(rows) > 500 and sum(good) / len(good) > 0.98 and sum(bad) / len(bad) < 0.1
