"""Streams survive stops and replays: the final tables equal a batch computation."""

import math
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lendsight.sources import ingest as ing
from lendsight.sources.tables import stream_table
from lendsight.streaming import jobs as sj


def _split(src, out_dir, parts):
    table = pq.read_table(src)
    n = table.num_rows
    paths = []
    for i in range(parts):
        piece = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        p = os.path.join(out_dir, f"part-{i}.parquet")
        pq.write_table(piece, p)
        paths.append(p)
    return paths


def _staged(data_root, table, parts=3):
    src = os.path.join(data_root, "odd", f"{table}.parquet")
    stage = tempfile.mkdtemp(prefix="stage-")
    files = _split(src, stage, parts)
    live = tempfile.mkdtemp(prefix="source-")
    return files, live


def _publish(path, live):
    os.link(path, os.path.join(live, os.path.basename(path)))


def _clean(v):
    return "NaN" if isinstance(v, float) and math.isnan(v) else v


def _rows(df):
    rows = [tuple(_clean(v) for v in r) for r in df.collect()]
    return sorted(rows, key=lambda t: tuple((v is not None, str(type(v)), v) for v in t))


def _drop_last_commit(out):
    commits = os.path.join(out, "checkpoint", "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    os.remove(os.path.join(commits, last))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def test_loan_ingest_stream_restarts_without_loss_or_repeats(spark, data_root):
    files, live = _staged(data_root, "t_loan")
    out = tempfile.mkdtemp(prefix="out-")
    _publish(files[0], live)
    sj.ingest_loans_stream(stream_table(spark, live, "t_loan", max_files_per_trigger=1), out)
    for f in files[1:]:
        _publish(f, live)
    sj.ingest_loans_stream(stream_table(spark, live, "t_loan", max_files_per_trigger=1), out)
    # A batch whose output was written but whose commit was lost is replayed.
    _drop_last_commit(out)
    sj.ingest_loans_stream(stream_table(spark, live, "t_loan", max_files_per_trigger=1), out)
    raw = spark.read.parquet(os.path.join(data_root, "odd", "t_loan.parquet"))
    acc, rej = ing.ingest_loans(raw)
    assert _rows(sj.read_ingested_loans(spark, out)) == _rows(acc)
    assert _rows(sj.read_quarantined_loans(spark, out)) == _rows(rej)
    assert acc.count() + rej.count() == raw.count()


@pytest.mark.parametrize("table,run,schema,batch", [
    ("t_loan", sj.monthly_loan_totals_stream, sj.LOAN_TOTALS_SCHEMA, "loans"),
    ("t_click", sj.click_month_counts_stream, sj.CLICK_COUNTS_SCHEMA, "clicks"),
    ("t_order", sj.order_spend_totals_stream, sj.ORDER_TOTALS_SCHEMA, "orders"),
])
def test_running_totals_match_batch_after_restart(spark, data_root, table, run, schema, batch):
    files, live = _staged(data_root, table)
    out = tempfile.mkdtemp(prefix="out-")
    sj.use_rocksdb_state(spark)
    _publish(files[0], live)
    run(stream_table(spark, live, table, max_files_per_trigger=1), out)
    for f in files[1:]:
        _publish(f, live)
    run(stream_table(spark, live, table, max_files_per_trigger=1), out)
    _drop_last_commit(out)
    run(stream_table(spark, live, table, max_files_per_trigger=1), out)
    got = sj.read_totals(spark, out, schema)
    raw = spark.read.parquet(os.path.join(data_root, "odd", f"{table}.parquet"))
    expected = _batch_totals(raw, batch)
    assert _rows(got) == _rows(expected)


def _batch_totals(raw, which):
    from lendsight.functions.scalar import decode_amount, decode_or_zero, month_start, net_payment
    if which == "loans":
        r = raw.select("uid", month_start("loan_time").alias("month"), decode_amount("loan_amount").alias("a"),
                       "loan_time").where(F.col("uid").isNotNull() & F.col("loan_time").isNotNull()
                                          & F.col("a").isNotNull())
        return r.groupBy("uid", "month").agg(F.count(F.lit(1)).alias("loans"), F.sum("a").alias("loan_amount"))
    if which == "clicks":
        r = raw.where(F.col("uid").isNotNull() & F.col("click_time").isNotNull())
        return r.groupBy("uid", month_start("click_time").alias("month")).agg(
            F.count(F.lit(1)).alias("clicks"), F.countDistinct("pid").alias("pages"))
    price, disc = decode_or_zero("price"), decode_or_zero("discount")
    r = raw.where(F.col("uid").isNotNull() & F.col("buy_time").isNotNull())
    return r.groupBy("uid", month_start("buy_time").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum(net_payment(price, F.col("qty"), disc)).alias("real_pay"))
