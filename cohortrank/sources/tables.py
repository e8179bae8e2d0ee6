"""Stage tables and period-partitioned datasets.

Stage tables (features, scored, ranked) are whole tables written in replace mode as
Parquet or comma-separated text with a header.  Landed datasets are partitioned by
``period``: a write in dynamic partition-overwrite mode replaces exactly the periods
it contains (each period is staged and swapped in at commit, so a failed write leaves
the old period in place) and never touches the others.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, LongType, StringType, StructField, StructType

from cohortrank.functions.numeric import nan_to_null

# Options that make comma-separated text round-trip strings exactly: quotes doubled,
# blanks kept, null written as an empty unquoted field and the empty string as "".
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
# On read, a quoted empty field comes back as a marker (an unquoted empty field is null);
# the marker is turned back into the empty string after the read.
EMPTY_MARKER = "\u0000"
CSV_READ_OPTIONS = dict(CSV_OPTIONS, emptyValue=EMPTY_MARKER, multiLine="true", mode="FAILFAST")


def _restore_empty(df: DataFrame) -> DataFrame:
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    if not texts:
        return df
    return df.withColumns({c: F.when(F.col(c) == EMPTY_MARKER, F.lit("")).otherwise(F.col(c)) for c in texts})

FORMATS = ("parquet", "csv")

# Column types of the stage feature table: keys are text, counts bigint, the rest double.
FEATURE_TABLE_SCHEMA = StructType(
    [StructField(c, StringType()) for c in ("CNPJ_FUNDO_CLASSE", "DENOM_SOCIAL", "competencia")]
    + [StructField(c, DoubleType()) for c in ("patrimonio_liq", "log_aum", "total_posicao")]
    + [StructField(c, LongType()) for c in ("n_ativos", "n_emissores")]
    + [StructField(c, DoubleType()) for c in ("credito_share", "related_party_share", "issuer_hhi")]
)


def _writer(df: DataFrame, fmt: str):
    if fmt not in FORMATS:
        raise ValueError(f"unknown table format {fmt!r}; known: {FORMATS}")
    w = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        w = w.options(**CSV_OPTIONS)
    return w


def stream_tables(spark: SparkSession, source_dir: str, name_glob: str, schema: StructType | str, files_per_trigger: int = 1) -> DataFrame:
    """A stream over the Parquet tables of ``source_dir`` whose names match; a table is a file or a folder of files."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(f"{source_dir.rstrip('/')}/{name_glob}")
    )


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Replace the table at ``path`` with ``df`` in the chosen format and return it read back as written."""
    _writer(df, fmt).save(path)
    return read_table_by_path(df.sparkSession, path, df.schema, fmt=fmt, nan_as_null=False)


def read_table_by_path(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    fmt: str | None = None,
    nan_as_null: bool = True,
    text_columns: Sequence[str] = (),
) -> DataFrame:
    """Read a stage table: Parquet when ``path`` ends in '.parquet', else text with header.

    Text is read with ``schema`` (the stage table's types, so ids keep leading zeros and
    months stay text). Without one the types are inferred, except that ``text_columns`` stay text. NaN in floating columns is read as null unless ``nan_as_null`` is off.
    """
    fmt = fmt or ("parquet" if path.endswith(".parquet") else "csv")
    if fmt == "parquet":
        df = spark.read.parquet(path)
    else:
        reader = spark.read.options(**CSV_READ_OPTIONS)
        if schema is None:
            schema = spark.read.options(**CSV_READ_OPTIONS).option("inferSchema", "true").csv(path).schema
            for c in text_columns:
                schema = _force_string(schema, c)
        df = reader.schema(schema).csv(path)
        df = _restore_empty(df)
    floats = [f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))]
    if floats and nan_as_null:
        df = df.withColumns({c: nan_to_null(c) for c in floats})
    return df


def write_partitioned(df: DataFrame, path: str, fmt: str = "parquet", partition_col: str = "period") -> None:
    """Write ``df`` partitioned by ``partition_col``, replacing only the partitions it holds."""
    if fmt not in FORMATS:
        raise ValueError(f"unknown dataset format {fmt!r}; known: {FORMATS}")
    w = (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .format(fmt)
    )
    if fmt == "csv":
        w = w.options(**CSV_OPTIONS)
    w.save(path)


def _force_string(schema: StructType, col: str) -> StructType:
    return StructType([StructField(f.name, StringType(), True) if f.name == col else f for f in schema.fields])


def _partition_values(files: Sequence[str], col: str) -> set[str]:
    rx = re.compile(rf"/{re.escape(col)}=([^/]*)/")
    out = set()
    for f in files:
        m = rx.search(f)
        if m:
            from urllib.parse import unquote

            out.add(unquote(m.group(1)))
    return out


def _files(spark: SparkSession, path: str, fmt: str) -> tuple[DataFrame | None, list[str]]:
    try:
        reader = spark.read.option("pathGlobFilter", f"*.{fmt}").option("recursiveFileLookup", "false")
        if fmt == "csv":
            reader = reader.options(**CSV_READ_OPTIONS)
        df = reader.format(fmt).load(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None, []
        raise
    return df, list(df.inputFiles())


def read_partitioned(spark: SparkSession, path: str, partition_col: str = "period") -> DataFrame:
    """Read a period-partitioned dataset holding Parquet files, CSV files or both.

    A partition holding both formats is read once, from Parquet.  The partition column
    is text, as written.  CSV columns are text.  A missing or empty folder raises.
    """
    _, pq_files = _files(spark, path, "parquet")
    _, csv_files = _files(spark, path, "csv")
    if not pq_files and not csv_files:
        raise FileNotFoundError(f"no Parquet or CSV data under {path}")
    parts: list[DataFrame] = []
    pq_periods = _partition_values(pq_files, partition_col)
    if pq_files:
        # The columns of all periods, so that one added later is null before.
        merged = spark.read.option("mergeSchema", "true").option("pathGlobFilter", "*.parquet").parquet(path).schema
        parts.append(spark.read.schema(_force_string(merged, partition_col)).option("pathGlobFilter", "*.parquet").parquet(path))
    csv_only = sorted(_partition_values(csv_files, partition_col) - pq_periods)
    base = path.rstrip("/")
    headers: dict[tuple[str, ...], list[str]] = {}
    for p in csv_only:
        folder = f"{base}/{partition_col}={p}"
        names = spark.read.options(**CSV_READ_OPTIONS).option("pathGlobFilter", "*.csv").csv(folder).columns
        headers.setdefault(tuple(names), []).append(folder)
    # Text columns are read by position, so periods are read together only if their headers are equal.
    for names, dirs in headers.items():
        schema = StructType([StructField(c, StringType(), True) for c in (*names, partition_col)])
        parts.append(
            _restore_empty(
                spark.read.options(**CSV_READ_OPTIONS)
                .option("basePath", base)
                .option("pathGlobFilter", "*.csv")
                .schema(schema)
                .csv(dirs)
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def union_by_name(frames: Sequence[DataFrame], columns: Sequence[str] | None = None) -> DataFrame:
    """UNION ALL matched by column name; absent columns are null.  ``columns`` fixes the output order."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    if columns is not None:
        out = out.select(*[F.col(c) if c in out.columns else F.lit(None).cast("string").alias(c) for c in columns])
    return out


def replace_periods(store: DataFrame, batch: DataFrame, partition_col: str = "period") -> DataFrame:
    """Rows of ``store`` whose period is absent from ``batch``, plus every row of ``batch``.

    The logical form of a per-period replace.  The batch's distinct periods (a short
    list) become a filter, which prunes the store's partitions instead of shuffling the
    store by period; null periods are kept apart as their own value.
    """
    periods = [r[0] for r in batch.select(partition_col).distinct().collect()]
    values = [p for p in periods if p is not None]
    drop = F.col(partition_col).isin(values) if values else F.lit(False)
    if None in periods:
        drop = drop | F.col(partition_col).isNull()
    kept = store.where(~F.coalesce(drop, F.lit(False)))
    return kept.unionByName(batch.select(*store.columns))


def merge_into_store(spark: SparkSession, store_path: str, batch: DataFrame, partition_col: str = "period") -> DataFrame:
    """Replace, in the stored dataset, every period present in ``batch``; return the merged store."""
    write_partitioned(batch, store_path, "parquet", partition_col)
    return read_partitioned(spark, store_path, partition_col)
