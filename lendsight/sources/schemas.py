"""Declared schemas of the five source tables.

Reading with a declared schema keeps column types stable no matter how a file
was written, and lets a bad file fail at the scan instead of deep in a plan.
"""

from pyspark.sql import types as T

USER_SCHEMA = T.StructType([
    T.StructField("uid", T.LongType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("sex", T.IntegerType()),
    T.StructField("active_date", T.DateType()),
    T.StructField("limit", T.DoubleType()),
])

LOAN_SCHEMA = T.StructType([
    T.StructField("uid", T.LongType()),
    T.StructField("loan_time", T.TimestampNTZType()),
    T.StructField("loan_amount", T.DoubleType()),
    T.StructField("plannum", T.IntegerType()),
])

CLICK_SCHEMA = T.StructType([
    T.StructField("uid", T.LongType()),
    T.StructField("click_time", T.TimestampNTZType()),
    T.StructField("pid", T.IntegerType()),
    T.StructField("param", T.IntegerType()),
])

ORDER_SCHEMA = T.StructType([
    T.StructField("uid", T.LongType()),
    T.StructField("buy_time", T.DateType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("qty", T.IntegerType()),
    T.StructField("cate_id", T.IntegerType()),
    T.StructField("discount", T.DoubleType()),
])

LOAN_SUM_SCHEMA = T.StructType([
    T.StructField("uid", T.LongType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("loan_sum", T.DoubleType()),
])

SCHEMAS = {
    "t_user": USER_SCHEMA,
    "t_loan": LOAN_SCHEMA,
    "t_click": CLICK_SCHEMA,
    "t_order": ORDER_SCHEMA,
    "t_loan_sum": LOAN_SUM_SCHEMA,
}

# The time column of each event log.
TIME_COLUMNS = {"t_loan": "loan_time", "t_click": "click_time", "t_order": "buy_time"}
