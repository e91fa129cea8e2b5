"""One spelling for labels that differ only in case and spacing."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.sources.ingest import INGESTED_CTES, compose_sql

#: Vocabulary of each label column, by table.
VOCABULARIES = {
    "customers": {"acquisition_channel": "channel", "city": "city", "country": "country"},
    "purchases": {"product_category": "product_category", "size_tier": "size_tier", "sales_channel": "sales_channel"},
    "product_returns": {"return_reason": "return_reason"},
    "marketing_spend": {"channel": "channel"},
}

#: Number of spellings of a vocabulary, those on most rows, that every task gets.
COMMON = 1000


def label_of(spelling: Column) -> Column:
    """What equal labels share: no outer white space, single inner spaces, lower case."""
    outer = F.regexp_replace(spelling, r"(?U)^\s+|\s+$", "")
    return F.lower(F.regexp_replace(outer, r"(?U)\s+", " "))


def preferred_spellings(tables: dict[str, DataFrame]) -> DataFrame:
    """Every spelling in use with its number of rows and the preferred one of its label.

    The spelling on most rows is preferred; ties go to the first in code-point order.
    """
    counted = []
    for name, columns in VOCABULARIES.items():
        labels = F.array(*[F.struct(F.lit(v).alias("vocabulary"), F.col(c).alias("spelling")) for c, v in columns.items()])
        counted.append(tables[name].select(F.inline(labels)).where("spelling IS NOT NULL").groupBy("vocabulary", "spelling").count())
    spellings = (
        reduce(DataFrame.union, counted).groupBy("vocabulary", "spelling").agg(F.sum("count").alias("occurrences"))
        .withColumn("label", label_of(F.col("spelling")))
    )
    best = spellings.groupBy("vocabulary", "label").agg(
        F.min(F.struct((-F.col("occurrences")).alias("n"), "spelling"))["spelling"].alias("preferred")
    )
    return spellings.join(best, ["vocabulary", "label"]).select("vocabulary", "spelling", "preferred", "occurrences")


def respell(table: DataFrame, name: str, spellings: DataFrame) -> DataFrame:
    """``table`` with preferred spellings; all rows and columns stay.

    The ``COMMON`` spellings on most rows are looked up in every task. The
    others are joined, and rows already looked up are dealt out by their key,
    so that no task gets all rows of a frequent label.
    """
    row_key = table.columns[0]
    for column, vocabulary in VOCABULARIES[name].items():
        known = spellings.where(F.col("vocabulary") == vocabulary)
        common = known.orderBy(F.desc("occurrences"), "spelling").limit(COMMON).select(
            F.col("spelling").alias("_common"), F.col("preferred").alias("_preferred")
        )
        changed = known.where("spelling != preferred").select(
            F.col("spelling").alias("_old"), F.col("preferred").alias("_new"), F.xxhash64("spelling").alias("_place")
        )
        table = table.join(F.broadcast(common), F.col(column) == F.col("_common"), "left")
        looked_up = F.col(column).isNull() | F.col("_common").isNotNull()
        place = F.when(looked_up, F.xxhash64(row_key)).otherwise(F.xxhash64(column))
        table = table.join(changed, (place == F.col("_place")) & (F.col(column) == F.col("_old")), "left").withColumn(
            column, F.coalesce("_preferred", "_new", column)
        ).drop("_common", "_preferred", "_old", "_new", "_place")
    return table


PREFERRED_SPELLINGS_SQL = compose_sql(
    INGESTED_CTES
    + (
        "labels AS ("
        + " UNION ALL ".join(
            f"SELECT '{v}' AS vocabulary, {c} AS spelling FROM {t}_in WHERE {c} IS NOT NULL"
            for t, columns in VOCABULARIES.items() for c, v in columns.items()
        )
        + ")",
        r"""spelled AS (SELECT vocabulary, spelling, count(*) AS occurrences,
      lower(regexp_replace(regexp_replace(spelling, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[\s\p{Z}]+', ' ', 'g')) AS label
    FROM labels GROUP BY 1, 2)""",
    ),
    """SELECT vocabulary, spelling, first_value(spelling) OVER (PARTITION BY vocabulary, label ORDER BY occurrences DESC, encode(spelling)) AS preferred,
       occurrences
FROM spelled""",
)
