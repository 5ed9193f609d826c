"""Date-partitioned tables: replace some dates, keep the rest, resume later.

The history and feature tables are Parquet partitioned by ``ref_date``.  A
write replaces exactly the dates it carries (dynamic partition overwrite), so
rerunning a range is idempotent and other dates are untouched.  A small ledger
of committed dates, kept under ``_ledger`` inside the table folder (folders
starting with ``_`` are not part of the table), lets a long backfill resume
from the first date not written.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_optional(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or ``None`` when nothing is stored there."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def write_partitions(df: DataFrame, path: str, partition_col: str = "ref_date",
                     files_per_partition: int | None = None,
                     max_records_per_file: int = 5_000_000) -> None:
    """Replace the partitions of ``path`` present in ``df``; leave the others.

    With ``files_per_partition`` the rows are first grouped by partition value
    and spread over that many tasks per value (by a hash of the other
    columns), so a table of many dates is written as a few large files per
    date rather than one small file per task and date.  Without it the rows
    keep their distribution, which suits a write of a single date, or rows
    laid out by date.  Files are compressed with zstd: a date holds each
    customer's id once, and those take twice the space under snappy.
    """
    out = df
    if files_per_partition:
        salt = F.pmod(F.xxhash64(*[c for c in df.columns if c != partition_col]), F.lit(files_per_partition))
        out = df.repartition(partition_col, salt)
    (out.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .option("maxRecordsPerFile", max_records_per_file)
     .option("compression", "zstd")
     .partitionBy(partition_col)
     .parquet(path))


def clear_partitions(spark: SparkSession, path: str, schema, dates: list[dt.date],
                     partition_col: str = "ref_date") -> None:
    """Empty the given date partitions of the table at ``path``.

    Uses a static-partition ``INSERT OVERWRITE`` of no rows through a
    temporary external table over the same folder, so Spark itself replaces
    each partition; the folder and its other dates are left as they are.
    """
    if not dates:
        return
    name = f"pulsekit_clear_{uuid.uuid4().hex[:10]}"
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    data_fields = [f for f in schema.fields if f.name != partition_col]
    spark.createDataFrame([], T.StructType(data_fields)).createOrReplaceTempView(f"{name}_none")
    spark.sql(f"CREATE TABLE {name} ({cols}) USING parquet PARTITIONED BY ({partition_col}) "
              f"LOCATION '{path}'")
    try:
        spark.sql(f"MSCK REPAIR TABLE {name}")
        for day in dates:
            spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION ({partition_col} = DATE'{day.isoformat()}') "
                      f"SELECT * FROM {name}_none")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.dropTempView(f"{name}_none")


def write_snapshots(spark: SparkSession, df: DataFrame, path: str, schema: T.StructType,
                    dates: list[dt.date] | None = None, files_per_partition: int | None = None) -> None:
    """Store dated snapshots: replace the dates in ``df``, keep all others.

    ``dates`` lists every date the caller recomputed; those among them with
    no rows in ``df`` are cleared, so a date that became empty does not keep
    its old rows.
    """
    if dates:
        df = df.persist()  # the rows are read for the write and for their dates
    write_partitions(df, path, files_per_partition=files_per_partition)
    if dates:
        present = {r["ref_date"] for r in df.select("ref_date").distinct().collect()}
        df.unpersist()
        clear_partitions(spark, path, schema, [d for d in dates if d not in present])


def ledger_path(path: str) -> str:
    return f"{path.rstrip('/')}/_ledger"


def ledger_dates(spark: SparkSession, path: str) -> dict[dt.date, bool]:
    """Every date in the ledger of the table at ``path``, and whether its latest entry says that it is fully written."""
    ledger = read_optional(spark, ledger_path(path))
    if ledger is None:
        return {}
    latest = ledger.groupBy("ref_date").agg(F.max_by("complete", "logged_at").alias("complete"))
    return {r["ref_date"]: r["complete"] for r in latest.collect()}


def committed_dates(spark: SparkSession, path: str) -> set[dt.date]:
    """Dates fully written to the table at ``path``, by its ledger."""
    return {day for day, complete in ledger_dates(spark, path).items() if complete}


def record_dates(spark: SparkSession, path: str, dates: list[dt.date], complete: bool = True) -> None:
    """Append ``dates`` to the ledger: as complete once their write has committed, as not complete before a rewrite."""
    if not dates:
        return
    rows = [(d,) for d in dates]
    (spark.createDataFrame(rows, "ref_date date")
     .withColumns({"complete": F.lit(complete), "logged_at": F.localtimestamp().cast("timestamp_ntz")})
     .coalesce(1).write.mode("append").parquet(ledger_path(path)))


def read_watermark(spark: SparkSession, path: str) -> dt.datetime | None:
    """The ingestion watermark stored at ``path``, if any."""
    stored = read_optional(spark, path)
    if stored is None:
        return None
    row = stored.agg(F.max("watermark").alias("w")).first()
    return row["w"] if row else None


def store_watermark(spark: SparkSession, path: str, watermark: dt.datetime) -> None:
    """Replace the stored watermark; call only after the data write committed."""
    (spark.createDataFrame([(watermark,)], "watermark timestamp_ntz")
     .coalesce(1).write.mode("overwrite").parquet(path))
