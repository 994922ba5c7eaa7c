import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="lendsight-test-")
    s = (SparkSession.builder.master("local[*]").config("spark.sql.shuffle.partitions", "8")
         .config("spark.ui.enabled", "false").config("spark.driver.memory", "6g")
         .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints")).getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    return s


@pytest.fixture(scope="session")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


# Made-up rows: nulls, blanks, repeated rows and ids, ties, a long text, and columns whose names operators use themselves.
ODD = [
    (1, "a b  c", "x"), (2, "abc", "y"), (3, "a\tb\nc", None), (3, "a\tb\nc", None), (4, None, "x"), (5, "", "x"),
    (6, " \n", None), (None, "abc", "z"), (7, "Abc", "x"), (8, "é ab c", "x"), (9, "w " * 30_000, "x"),
    (9, "another text", "x"), (None, "no id", "x"), (None, "no id", "x"), (10, "one two three four five six", "x"),
    (11, "One two THREE four five  six", "x"), (12, "x\U0001f600y", None),
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    df = spark.createDataFrame(ODD, "doc_id long, text string, source string")
    return df.selectExpr("*", "doc_id AS id", "1 AS n", "source AS kept", "2.0 AS row", "text AS text_key")


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.environ["TEST_DATA_DIR"]
