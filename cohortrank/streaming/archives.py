"""Archives landed as they are downloaded.

Each micro-batch of newly arrived archive rows is decoded like a batch landing; the
archives' statuses are recorded in ``_status`` (one partition per batch) and their
lines are written under ``<dataset>/period=<p>/archive_id=<id>``, replacing that
archive's partition if the batch is replayed.  Archives already recorded as processed
are skipped, so no archive is landed twice across restarts, whatever the batch
boundaries.  Reading the dataset back merges the per-archive schemas by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cohortrank.operators.joins import broadcast_if_small
from cohortrank.session import run_folder
from cohortrank.sources.archives import (
    OK,
    archive_status,
    decode_archives,
    header_columns,
    merge_headers,
    parsed_lines,
    run_date,
)
from cohortrank.sources.tables import stream_tables
from cohortrank.streaming.upsert import path_exists

ARCHIVE_SCHEMA = "archive_id long, dataset string, period string, file_name string, fetched_at timestamp, content binary"


def archive_stream(spark: SparkSession, source_dir: str, file_glob: str = "filing_archives*.parquet", files_per_trigger: int = 1) -> DataFrame:
    return stream_tables(spark, source_dir, file_glob, ARCHIVE_SCHEMA, files_per_trigger)


def land_archive_stream(spark: SparkSession, stream: DataFrame, root: str, reference_date: str | None = None) -> None:
    ref = run_date(reference_date)
    status_path = f"{root}/_status"

    def land(batch: DataFrame, epoch: int) -> None:
        fresh = batch
        if path_exists(spark, status_path):
            done = spark.read.parquet(status_path).where(F.col("batch") != epoch).select("archive_id")
            fresh = batch.join(broadcast_if_small(done), "archive_id", "left_anti")
        decoded = decode_archives(fresh.orderBy("fetched_at"))
        status = archive_status(decoded)
        headers = decoded.where(F.col("record") == "header").select("archive_id", F.col("fields").alias("header"))
        for ds in [r[0] for r in status.where(F.col("status") == OK).select("dataset").distinct().collect()]:
            cols = header_columns(decoded, ds)
            lines = parsed_lines(decoded, ds, cols).select("archive_id", *cols, "period", F.lit(ref).alias("reference_date"))
            (
                lines.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                .partitionBy("period", "archive_id").parquet(f"{root}/{ds}")
            )
        (
            status.join(headers, "archive_id", "left").withColumn("batch", F.lit(epoch))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(status_path)
        )

    q = (
        stream.writeStream.option("checkpointLocation", f"{root}/_checkpoint")
        .foreachBatch(land)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def read_landed_stream(spark: SparkSession, root: str, dataset: str) -> DataFrame:
    """The landed dataset: columns by header name, in first-appearance order, then period and reference_date."""
    status = spark.read.parquet(f"{root}/_status").where((F.col("status") == OK) & (F.col("dataset") == dataset))
    layouts = status.groupBy("header").agg(F.min(F.struct("period", "archive_id")).alias("first")).orderBy("first").collect()
    cols = merge_headers([list(r["header"]) for r in layouts])
    schema = StructType(
        [StructField(c, StringType(), True) for c in cols]
        + [StructField("reference_date", StringType(), True), StructField("period", StringType(), True)]
    )
    df = spark.read.schema(schema).option("mergeSchema", "true").parquet(f"{root}/{dataset}")
    return df.select(*cols, "period", "reference_date")


def archive_ingest_stream(spark: SparkSession, data_dir: str, reference_date: str = "2026-01-12", out_dir: str | None = None) -> DataFrame:
    """The holdings archives landed one micro-batch at a time, read back as the landed dataset."""
    root = out_dir or run_folder(spark, "archive_stream")
    land_archive_stream(spark, archive_stream(spark, data_dir), root, reference_date)
    return read_landed_stream(spark, root, "cda")
