"""Writers for result tables, clustered payments and decision exports.

Outputs are written with Spark's ``overwrite`` mode, which replaces an earlier
output of the same table at that path. Each writer reads its output back, so
callers see what is actually stored rather than what was planned.
"""

from __future__ import annotations

import logging
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudlens import schemas

log = logging.getLogger(__name__)

EXPORT_SCHEMA = T.StructType(
    [T.StructField("table_name", T.StringType(), False), T.StructField("row_count", T.LongType(), True)]
)


def _join(folder: str, name: str) -> str:
    return folder.rstrip("/") + "/" + name


def export_tables(tables: dict[str, DataFrame], folder: str) -> DataFrame:
    """Write each table as a Parquet folder named after it under ``folder``.

    Returns one row per table with the number of rows read back from the
    folder. A table that fails to write is logged, reported with a NULL count,
    and does not stop the others.
    """
    spark = next(iter(tables.values())).sparkSession if tables else SparkSession.active()
    report = []
    for name, df in tables.items():
        path = _join(folder, name)
        try:
            df.write.mode("overwrite").option("compression", "zstd").parquet(path)
            count = spark.read.parquet(path).count()
        except Exception as exc:  # a failed table is reported, the rest still run
            log.warning("export of %s to %s failed: %s", name, path, exc)
            count = None
        report.append((name, count))
    return spark.createDataFrame(report, EXPORT_SCHEMA)


CLUSTER_KEYS = ("user_id", "transaction_timestamp", "transaction_id")
#: About 100 to 200 MB of payments.
ROWS_PER_FILE = 2_000_000


def files_for(rows: int) -> int:
    """How many files hold ``rows`` payments at a size that scans well."""
    return max(1, math.ceil(rows / ROWS_PER_FILE))


def write_clustered_payments(staged: DataFrame, path: str, num_files: int | None = None,
                             max_records_per_file: int | None = None) -> DataFrame:
    """Write staged payments range-partitioned and sorted by card, time and id.

    Range partitioning on the full (card, time, id) key gives every file a
    contiguous, non-overlapping key range, so a scan for one card opens only
    the files whose range covers it, while a card with very many payments is
    split across several files instead of forming one huge file. Without
    ``num_files`` the payments are counted first. Returns the table read back.
    """
    keys = [F.col(c) for c in CLUSTER_KEYS]
    laid_out = staged.repartitionByRange(num_files or files_for(staged.count()), *keys).sortWithinPartitions(*keys)
    writer = laid_out.write.mode("overwrite")
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.parquet(path)
    return staged.sparkSession.read.schema(schemas.STAGED_PAYMENTS).parquet(path)


def export_dispositions(latest: DataFrame, path: str) -> DataFrame:
    """Write ``transaction_id, disposition`` as CSV with a header; read it back as strings."""
    latest.select("transaction_id", "disposition").write.mode("overwrite").option("header", True).csv(path)
    schema = T.StructType([T.StructField("transaction_id", T.StringType()), T.StructField("disposition", T.StringType())])
    return latest.sparkSession.read.option("header", True).schema(schema).csv(path)
