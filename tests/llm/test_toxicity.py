import os
import random

from lendsight.llm import jobs, toxicity

from .conftest import ODD


def test_misspelt_insults_score_higher(spark):
    # Made-up texts of neutral words, some with mild insults.
    rng = random.Random(2)
    words = ["".join(rng.choices("aeioulnrst", k=rng.randrange(3, 9))) for _ in range(300)]
    rude = ["blockhead", "numbskull", "nitwit"]
    rows = [(i, " ".join(rng.choices(words, k=60) + rng.choices(rude, k=3) * (i % 4 == 0))) for i in range(400)]
    docs = spark.createDataFrame(rows + [(None, "x"), (0, rows[0][1])], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    plain = " ".join(rng.choices(words, k=60))
    assert toxicity.score(plain, model) < 0.3 < toxicity.score(plain + " blokhead numbskul nitwitt blockheads", model)


def test_odd_rows_and_no_labels(spark, odd_docs):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    model = toxicity.train(odd_docs, labels)
    assert toxicity.score_documents(odd_docs, model).where("score BETWEEN 0 AND 1").count() == len(ODD)
    kept = toxicity.drop_toxic(odd_docs, model, threshold=1.0)
    assert kept.columns == odd_docs.columns and kept.count() == len(ODD)
    assert toxicity.drop_toxic(odd_docs.limit(0), model).count() == 0


def test_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    truth = spark.read.parquet(os.path.join(folder, "labels.parquet")).select("doc_id", "toxic")
    rows = jobs.toxicity_scores(spark, folder).where("held_out").join(truth, "doc_id").collect()
    marked = [r.toxic for r in rows if r.predicted]
    caught = [r.predicted for r in rows if r.toxic == 1]
    assert len(rows) > 500 and sum(marked) / len(marked) > 0.85
    assert sum(caught) / len(caught) > 0.5  # few labels: most insults in other languages than English are unseen
