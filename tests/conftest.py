import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from lendsight.sources.schemas import SCHEMAS
from lendsight.sources.tables import TABLE_NAMES


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="lendsight-test-")
    s = (SparkSession.builder.master("local[*]")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.ui.enabled", "false")
         .config("spark.sql.session.timeZone", "America/Los_Angeles")
         .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
         .config("spark.driver.memory", "6g")
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def _ts(s):
    return dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S")


def _d(s):
    return dt.date.fromisoformat(s)


# A four-user fixture made up for the tests; expected values are worked out by hand.
GOLDEN = {
    "t_user": [
        (1, 30, 1, _d("2016-01-15"), 5.0),
        (2, 25, 2, _d("2016-07-28"), 4.0),
        (3, 40, 1, _d("2016-03-01"), 3.0),
        (4, 35, 2, _d("2016-05-10"), 6.0),
    ],
    "t_loan": [
        (1, _ts("2016-08-05 09:00:00"), 4.0, 1),
        (1, _ts("2016-09-10 13:30:00"), 5.0, 3),
        (1, _ts("2016-10-29 00:00:00"), 3.0, 1),
        (1, _ts("2016-10-31 23:00:00"), 6.0, 12),
        (1, _ts("2016-11-03 10:00:00"), 4.0, 1),
        (2, _ts("2016-08-20 02:15:00"), 4.0, 6),
        (4, _ts("2016-11-15 18:00:00"), 5.0, 3),
    ],
    "t_click": [
        (1, _ts("2016-08-10 08:00:00"), 1, 1),
        (1, _ts("2016-10-20 21:00:00"), 1, 2),
        (1, _ts("2016-10-21 05:00:00"), 2, 2),
        (1, _ts("2016-10-30 23:59:59"), 2, 2),
        (2, _ts("2016-09-15 12:00:00"), 1, 1),
        (2, _ts("2016-11-06 12:00:00"), 1, 1),
    ],
    "t_order": [
        (1, _d("2016-09-01"), 3.0, 2, 7, 2.0),
        (1, _d("2016-10-30"), None, 1, 7, 1.0),
        (2, _d("2016-10-01"), 2.0, 3, 9, 0.0),
    ],
    "t_loan_sum": [(1, 11, 4.0), (4, 11, 5.0)],
}


class FrameTables:
    """Tables built from in-memory rows, with the same interface as ``Tables``."""

    def __init__(self, spark, rows):
        self._frames = {t: spark.createDataFrame(rows.get(t, []), SCHEMAS[t]) for t in TABLE_NAMES}

    def __getitem__(self, t):
        return self._frames[t]

    users = property(lambda self: self._frames["t_user"])
    loans = property(lambda self: self._frames["t_loan"])
    clicks = property(lambda self: self._frames["t_click"])
    orders = property(lambda self: self._frames["t_order"])
    loan_sums = property(lambda self: self._frames["t_loan_sum"])


@pytest.fixture(scope="session")
def golden(spark):
    return FrameTables(spark, GOLDEN)
