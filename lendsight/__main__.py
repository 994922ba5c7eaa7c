"""Run one job and write its result to a new folder: ``python -m lendsight JOB DATA_DIR OUT [FORMAT]``."""

import sys

from pyspark.sql import SparkSession

from lendsight.jobs import features, ingest, model, profiling, streams

MODULES = (features, profiling, ingest, model, streams)


def main(argv):
    if len(argv) < 3:
        print(__doc__)
        return 2
    job, data_dir, out = argv[:3]
    fmt = argv[3] if len(argv) > 3 else "parquet"
    fn = next((getattr(m, job) for m in MODULES if hasattr(m, job)), None)
    if fn is None:
        print(f"unknown job {job}")
        return 2
    spark = SparkSession.builder.appName(f"lendsight-{job}").getOrCreate()
    fn(spark, data_dir).write.mode("errorifexists").format(fmt).save(out)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
