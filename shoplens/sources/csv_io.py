"""CSV files with a header line, read back by column name.

Values are written quoted where needed, with doubled quotes as the escape,
untrimmed, and with nulls as unquoted empty fields, so null and text survive
apart; timestamps keep microseconds. Reading takes every column as text by
its header name and casts it to the declared type, so column order in the
file does not matter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.columns import BLANK_PATTERN
from shoplens.sources.schemas import TableSpec

#: What other programs write into CSV files for a missing value.
NULL_TOKENS = ("NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None")
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
#: Rows in one written file. A file with quoted line breaks cannot be split, so one task reads it whole.
ROWS_PER_FILE = 500_000
_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "dateFormat": "yyyy-MM-dd",
}


def write_csv(df: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write ``df`` as a CSV folder of headed files of up to ``rows_per_file`` rows, replacing earlier output."""
    (
        df.write.mode("overwrite")
        .options(**_OPTIONS)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("quoteAll", "false")
        .option("maxRecordsPerFile", rows_per_file)
        .csv(path)
    )


def read_csv_strings(spark: SparkSession, path: str) -> DataFrame:
    """Every column of a headed CSV folder as text, named by the header; quoted line breaks kept."""
    return spark.read.options(**_OPTIONS).option("multiLine", "true").option("inferSchema", "false").csv(path)


def typed_value(name: str, dtype: str):
    """Text column ``name`` as ``dtype``; a value that does not fit the type becomes null.

    Timestamps and dates are ISO text and are parsed without any time zone.
    """
    return F.col(name).try_cast(dtype)


def read_csv_table(spark: SparkSession, path: str, table: TableSpec) -> DataFrame:
    """Read a headed CSV folder, bind columns by name and cast them to ``table``'s declared types."""
    raw = read_csv_strings(spark, path)
    missing = [c for c in table.column_names if c not in raw.columns]
    if missing:
        raise ValueError(f"{table.name}: required columns missing from {path}: {missing}")
    return raw.select(*[typed_value(c.name, c.dtype).alias(c.name) for c in table.columns])


def is_missing(name: str, null_tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """Whether text column ``name`` is empty, only white space or exactly one of ``null_tokens``."""
    text = F.col(name)
    return text.isNull() | text.rlike(BLANK_PATTERN) | text.isin(list(null_tokens))


def typed_export(raw: DataFrame, table: TableSpec, null_tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """Text columns as ``table`` declares them; missing values and those that do not fit are null."""
    return raw.select(*[F.when(~is_missing(c.name, null_tokens), typed_value(c.name, c.dtype)).alias(c.name) for c in table.columns])


def type_violations(raw: DataFrame, table: TableSpec) -> DataFrame:
    """Per declared column: text values that do not fit the declared type (one aggregation)."""
    checks = [
        (c.name, c.dtype, F.count(F.when(F.col(c.name).isNotNull() & typed_value(c.name, c.dtype).isNull(), 1)))
        for c in table.columns
        if c.dtype != "string"
    ]
    counted = raw.agg(*[expr.alias(f"_c{i}") for i, (_, _, expr) in enumerate(checks)])
    rows = [
        F.struct(
            F.lit(table.name).alias("table_name"),
            F.lit(name).alias("column_name"),
            F.lit(dtype).alias("declared_type"),
            F.col(f"_c{i}").cast("bigint").alias("violations"),
        )
        for i, (name, dtype, _) in enumerate(checks)
    ]
    return counted.select(F.inline(F.array(*rows)))
