"""Readers: CSV with a header gives the same typed rows as Parquet; the CLI writes a job's result."""

import os
import subprocess
import sys
import tempfile

from lendsight.sources.tables import load_tables, read_table, stream_source_path, table_path


def test_csv_and_parquet_read_the_same_rows(spark, data_root):
    src = os.path.join(data_root, "odd")
    folder = tempfile.mkdtemp(prefix="csv-")
    for name in ("t_user", "t_loan", "t_order"):
        pq = read_table(spark, table_path(src, name), name)
        pq.write.option("header", True).option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").csv(
            table_path(folder, name, "csv"))
        back = load_tables(spark, folder, fmt="csv")[name]
        assert back.schema == pq.schema
        assert back.exceptAll(pq).count() == 0 and pq.exceptAll(back).count() == 0


def test_stream_path_of_a_single_file_is_a_glob():
    assert stream_source_path("/data/t_loan.parquet") == "/data/{t_loan.parquet}"
    assert stream_source_path("/data/incoming") == "/data/incoming"


def test_cli_writes_a_job_result(data_root):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "counts")
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYTHONPATH=root)
    subprocess.run([sys.executable, "-m", "lendsight", "click_page_counts", os.path.join(data_root, "sf0.001"), out],
                   check=True, env=env, capture_output=True, timeout=300)
    assert any(f.endswith(".parquet") for f in os.listdir(out))
