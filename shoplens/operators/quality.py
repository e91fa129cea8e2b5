"""Data-quality checks of the four retail tables.

The declared schema's constraints (not null, ranges, lengths, keys, foreign
keys, the total formula) are checked as table-level queries instead of being
enforced at write time. Counting checks run as one aggregation per table:
every rule is a conditional count in the same pass, and the counts are then
unpivoted into report rows. Nothing is removed from the inputs except by the
explicit cascading delete.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.session import table_path
from shoplens.sources.ingest import INGESTED_CTES, compose_sql
from shoplens.sources.schemas import RANGE_RULES, TABLES, spec


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, 1))


def _report(df: DataFrame, table: str, checks: list[tuple[str, str, Column]], extra=None) -> DataFrame:
    """One pass over ``df``: each check (rule, column, condition) becomes a counted row."""
    aggs = [_count_if(cond).alias(f"_c{i}") for i, (_, _, cond) in enumerate(checks)]
    counted = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(table).alias("table_name"),
            F.lit(rule).alias("rule"),
            F.lit(column).alias("column_name"),
            *(extra(rule, column) if extra else []),
            F.col(f"_c{i}").cast("bigint").alias("violations"),
        )
        for i, (rule, column, _) in enumerate(checks)
    ]
    return counted.select(F.inline(F.array(*rows)))


def _expected_amount() -> Column:
    """quantity x price x (100 - discount) / 100 in exact decimal arithmetic."""
    return (
        F.col("quantity").cast("decimal(10,0)")
        * F.col("price_per_unit")
        * (F.lit(100).cast("decimal(3,0)") - F.col("discount_percent"))
        * F.lit(0.01).cast("decimal(3,2)")
    )


def _formula_checked() -> Column:
    return (
        F.col("quantity").isNotNull()
        & F.col("price_per_unit").isNotNull()
        & F.col("discount_percent").isNotNull()
        & F.col("total_amount").isNotNull()
    )


def _formula_broken() -> Column:
    exact = _expected_amount()
    return F.abs(F.col("total_amount") - exact) > F.lit(0.01).cast("decimal(3,2)")


def _null_checks(table: str) -> list[tuple[str, str, Column]]:
    return [("not_null", c, F.col(c).isNull()) for c in spec(table).not_null_columns]


def _range_checks(table: str) -> list[tuple[str, str, Column]]:
    return [("range", c, ~F.expr(pred)) for t, c, _, pred in RANGE_RULES if t == table]


def _length_checks(table: str) -> list[tuple[str, str, Column]]:
    return [("max_length", c.name, F.length(c.name) > c.max_length) for c in spec(table).bounded_columns]


def null_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Null count of every column declared NOT NULL, zero counts included."""
    parts = [_report(tables[t], t, _null_checks(t)) for t in TABLES]
    return _union(parts).select("table_name", "column_name", "violations")


def range_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Values outside the declared ranges; a null passes."""
    rule_names = {(t, c): r for t, c, r, _ in RANGE_RULES}
    parts = [
        _report(tables[t], t, _range_checks(t), lambda rule, col, t=t: [F.lit(rule_names[(t, col)]).alias("range_rule")])
        for t in ("purchases", "product_returns", "marketing_spend")
    ]
    return _union(parts).select("table_name", "column_name", F.col("range_rule").alias("rule"), "violations")


def type_fit_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Strings longer than their declared maximum, counted in characters."""
    limits = {(t.name, c.name): c.max_length for t in TABLES.values() for c in t.bounded_columns}
    parts = [
        _report(
            tables[t], t, _length_checks(t), lambda rule, col, t=t: [F.lit(limits[(t, col)]).alias("max_length")]
        )
        for t in TABLES
    ]
    return _union(parts).select("table_name", "column_name", "max_length", "violations")


def total_amount_mismatches(purchases: DataFrame) -> DataFrame:
    """Purchases whose total differs by more than 0.01 from quantity x price less the discount."""
    exact = _expected_amount()
    checked = purchases.where(_formula_checked() & _formula_broken())
    expected = F.round(exact, 2).cast("decimal(20,2)")
    return checked.select(
        "transaction_id",
        "quantity",
        "price_per_unit",
        "discount_percent",
        "total_amount",
        expected.alias("expected_amount"),
        (F.col("total_amount") - expected).cast("decimal(20,2)").alias("difference"),
    )


def constraint_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Row counts, nulls, ranges, lengths and the total formula of all four tables, one pass each."""
    parts = []
    for t in TABLES:
        checks = [("row_count", "*", F.lit(True))]
        checks += _null_checks(t) + _range_checks(t) + _length_checks(t)
        if t == "purchases":
            checks.append(("total_formula", "total_amount", _formula_checked() & _formula_broken()))
        parts.append(_report(tables[t], t, checks))
    return _union(parts).select("table_name", "rule", "column_name", "violations")


def duplicate_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Primary-key values found on two or more rows, per table; null keys are not reported."""
    parts = []
    for t in TABLES.values():
        counts = (
            tables[t.name]
            .where(F.col(t.key).isNotNull())
            .groupBy(t.key)
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1)
        )
        parts.append(
            counts.select(
                F.lit(t.name).alias("table_name"),
                F.lit(t.key).alias("key_column"),
                F.col(t.key).alias("key_value"),
                "occurrences",
            )
        )
    return _union(parts)


def duplicate_emails(customers: DataFrame) -> DataFrame:
    """Emails on two or more customers rows, compared exactly, with the customers behind them."""
    return (
        customers.where(F.col("email").isNotNull())
        .groupBy("email")
        .agg(
            F.count(F.lit(1)).alias("occurrences"),
            F.count_distinct("customer_id").alias("customer_count"),
        )
        .where(F.col("occurrences") > 1)
    )


def orphan_rows(customers: DataFrame, purchases: DataFrame, returns: DataFrame) -> DataFrame:
    """Purchases of unknown customers and returns of unknown purchases; null references pass.

    The known keys are joined with their repeats: Spark shares out the
    purchases of one large customer over tasks only if no step lies between
    the shuffles and the join.
    """
    known_customers = customers.where(F.col("customer_id").isNotNull()).select("customer_id")
    known_purchases = purchases.select("transaction_id").where(F.col("transaction_id").isNotNull())
    lost_purchases = purchases.where(F.col("customer_id").isNotNull()).join(known_customers, "customer_id", "left_anti")
    lost_returns = returns.where(F.col("transaction_id").isNotNull()).join(known_purchases, "transaction_id", "left_anti")
    return lost_purchases.select(
        F.lit("purchases").alias("child_table"),
        F.col("transaction_id").alias("row_key"),
        F.col("customer_id").alias("missing_key"),
    ).unionByName(
        lost_returns.select(
            F.lit("product_returns").alias("child_table"),
            F.col("return_id").alias("row_key"),
            F.col("transaction_id").alias("missing_key"),
        )
    )


def cascade_delete(
    customers: DataFrame, purchases: DataFrame, returns: DataFrame, deleted_ids: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Remove the customers in ``deleted_ids``, their purchases and those purchases' returns.

    ``deleted_ids`` has one column, ``customer_id``. Every removal is an anti
    join, so the set of deleted customers may be as large as the table itself.
    Repeated ids stay in the joins: Spark shares out the purchases of one large
    customer over tasks only if no step lies between the shuffles and the join.
    """
    ids = deleted_ids.select("customer_id").where(F.col("customer_id").isNotNull())
    kept_customers = customers.join(ids, "customer_id", "left_anti")
    kept_purchases = purchases.join(ids, "customer_id", "left_anti")
    removed_tx = purchases.join(ids, "customer_id", "left_semi").select("transaction_id")
    kept_returns = returns.join(removed_tx, "transaction_id", "left_anti")
    return kept_customers, kept_purchases, kept_returns


def repeated_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, distinct rows (equal in every column, nulls equal) and exact repeats per table."""
    parts = []
    for t in TABLES:
        df = tables[t]
        per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(
            per_row.agg(
                F.lit(t).alias("table_name"),
                F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("row_count"),
                F.count(F.lit(1)).alias("distinct_rows"),
            ).withColumn("repeated_rows", F.col("row_count") - F.col("distinct_rows"))
        )
    return _union(parts)


#: Tables whose rows refer to another: child, its column, and the table it names a key of.
REFERENCES = {"purchases": ("customer_id", "customers"), "product_returns": ("transaction_id", "purchases")}
UNIQUE_COLUMNS = {t.name: [t.key] + ["email"] * (t.name == "customers") for t in TABLES.values()}


def judge_rows(df: DataFrame, table: str, accepted_parents: DataFrame | None = None) -> DataFrame:
    """Distinct rows of ``df`` with the names of the declared rules they break, in ``rules``, and their ``copies``.

    The rules are ``max_length``, ``not_null``, ``range``, ``reference`` (to
    ``accepted_parents``, for tables that refer to another) and ``unique``: a
    key or email that stands on several distinct rows counts against all of
    them, whatever else they break. Nulls break only ``not_null``.
    """
    # Whole rows are shuffled once, by key: equal rows meet there as well as those that share a key.
    key, spark = spec(table).key, df.sparkSession
    distinct = df.repartition(key).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    rows = distinct.withColumn("_key_rows", F.count(F.lit(1)).over(Window.partitionBy(key)))

    def broken(checks: list[tuple[str, str, Column]]) -> Column:
        return reduce(or_, [F.coalesce(condition, F.lit(False)) for *_, condition in checks], F.lit(False))

    rules = {"max_length": broken(_length_checks(table)), "not_null": broken(_null_checks(table)), "range": broken(_range_checks(table))}
    if table in REFERENCES:
        column, parent = REFERENCES[table]
        known = accepted_parents.select(F.col(spec(parent).key).alias(column))
        unknown = df.select(column).where(F.col(column).isNotNull()).distinct().join(known, column, "left_anti")
        # Read back from its files, the list is known to be short and the rows stay where they are.
        stored = table_path(spark, f"lookups/unknown_{parent}-{uuid.uuid4()}")
        unknown.write.parquet(stored)
        rows = rows.join(spark.read.parquet(stored).withColumn("_unknown", F.lit(True)), column, "left")
        rules["reference"] = F.col("_unknown").isNotNull()
    shared = [("unique", key, F.col(key).isNotNull() & (F.col("_key_rows") > 1))]
    for column in UNIQUE_COLUMNS[table][1:]:
        values = distinct.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias(f"_{column}_rows"))
        rows = rows.join(values.where(F.col(f"_{column}_rows") > 1), column, "left")
        shared.append(("unique", column, F.col(f"_{column}_rows").isNotNull()))
    rules["unique"] = broken(shared)
    names = F.array_compact(F.array(*[F.when(condition, F.lit(name)) for name, condition in rules.items()]))
    return rows.select(*df.columns, names.alias("rules"), "copies")


def quarantined(judged: DataFrame) -> DataFrame:
    """Rows to keep out: those that break a rule, and every further copy of a row, as a ``repeat``."""
    broken = judged.where(F.size("rules") > 0).drop("copies")
    copies = judged.where("copies > 1").withColumn("copies", F.explode(F.sequence(F.lit(2).cast("long"), F.col("copies"))))
    return broken.unionByName(copies.drop("copies").withColumn("rules", F.array(F.lit("repeat"))))


def _union(parts: Iterable[DataFrame]) -> DataFrame:
    parts = list(parts)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- DuckDB reference statements


def _sql_union(selects: list[str]) -> str:
    return "\nUNION ALL ".join(selects)


_NULL_SELECTS = [
    f"SELECT '{t.name}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS violations "
    f"FROM {t.name}_in"
    for t in TABLES.values()
    for c in t.not_null_columns
]
NULL_VIOLATIONS_SQL = compose_sql(INGESTED_CTES, _sql_union(_NULL_SELECTS))

_RANGE_SELECTS = [
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, '{r}' AS rule, "
    f"count(*) FILTER (WHERE NOT ({p})) AS violations FROM {t}_in"
    for t, c, r, p in RANGE_RULES
]
RANGE_VIOLATIONS_SQL = compose_sql(INGESTED_CTES, _sql_union(_RANGE_SELECTS))

_LENGTH_SELECTS = [
    f"SELECT '{t.name}' AS table_name, '{c.name}' AS column_name, {c.max_length} AS max_length, "
    f"count(*) FILTER (WHERE length({c.name}) > {c.max_length}) AS violations FROM {t.name}_in"
    for t in TABLES.values()
    for c in t.bounded_columns
]
TYPE_FIT_VIOLATIONS_SQL = compose_sql(INGESTED_CTES, _sql_union(_LENGTH_SELECTS))

_FORMULA_CTE = """formula AS (
  SELECT *, quantity * price_per_unit * (100 - discount_percent) * 0.01 AS exact
  FROM purchases_in
  WHERE quantity IS NOT NULL AND price_per_unit IS NOT NULL AND discount_percent IS NOT NULL
    AND total_amount IS NOT NULL)"""

TOTAL_AMOUNT_MISMATCHES_SQL = compose_sql(
    INGESTED_CTES + (_FORMULA_CTE,),
    """SELECT transaction_id, quantity, price_per_unit, discount_percent, total_amount,
       CAST(round(exact, 2) AS DECIMAL(20,2)) AS expected_amount,
       CAST(total_amount - round(exact, 2) AS DECIMAL(20,2)) AS difference
FROM formula WHERE abs(total_amount - exact) > 0.01""",
)

CONSTRAINT_REPORT_SQL = compose_sql(
    INGESTED_CTES + (_FORMULA_CTE,),
    _sql_union(
        [f"SELECT '{t}' AS table_name, 'row_count' AS rule, '*' AS column_name, count(*) AS violations FROM {t}_in"
         for t in TABLES]
        + [
            f"SELECT '{t.name}', 'not_null', '{c}', count(*) FILTER (WHERE {c} IS NULL) FROM {t.name}_in"
            for t in TABLES.values()
            for c in t.not_null_columns
        ]
        + [f"SELECT '{t}', 'range', '{c}', count(*) FILTER (WHERE NOT ({p})) FROM {t}_in" for t, c, r, p in RANGE_RULES]
        + [
            f"SELECT '{t.name}', 'max_length', '{c.name}', count(*) FILTER (WHERE length({c.name}) > {c.max_length}) "
            f"FROM {t.name}_in"
            for t in TABLES.values()
            for c in t.bounded_columns
        ]
        + ["SELECT 'purchases', 'total_formula', 'total_amount', count(*) FILTER (WHERE abs(total_amount - exact) > 0.01) "
           "FROM formula"]
    ),
)

DUPLICATE_KEYS_SQL = compose_sql(
    INGESTED_CTES,
    _sql_union(
        [
            f"SELECT '{t.name}' AS table_name, '{t.key}' AS key_column, {t.key} AS key_value, count(*) AS occurrences "
            f"FROM {t.name}_in WHERE {t.key} IS NOT NULL GROUP BY {t.key} HAVING count(*) > 1"
            for t in TABLES.values()
        ]
    ),
)

DUPLICATE_EMAILS_SQL = compose_sql(
    INGESTED_CTES,
    """SELECT email, count(*) AS occurrences, count(DISTINCT customer_id) AS customer_count
FROM customers_in WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1""",
)

ORPHAN_ROWS_SQL = compose_sql(
    INGESTED_CTES,
    """SELECT 'purchases' AS child_table, transaction_id AS row_key, customer_id AS missing_key FROM purchases_in p
WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers_in c WHERE c.customer_id = p.customer_id)
UNION ALL
SELECT 'product_returns', return_id, transaction_id FROM product_returns_in r
WHERE transaction_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM purchases_in p WHERE p.transaction_id = r.transaction_id)""",
)

REPEATED_ROWS_SQL = compose_sql(
    INGESTED_CTES,
    _sql_union(
        [
            f"SELECT '{t}' AS table_name, count(*) AS row_count, "
            f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t}_in)) AS distinct_rows, "
            f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t}_in)) AS repeated_rows FROM {t}_in"
            for t in TABLES
        ]
    ),
)

CASCADE_DELETE_SQL = compose_sql(
    INGESTED_CTES
    + (
        """d AS (SELECT DISTINCT customer_id FROM customers_in WHERE city = 'Lakemont' AND customer_id IS NOT NULL)""",
        """gone_tx AS (SELECT DISTINCT transaction_id FROM purchases_in WHERE customer_id IN (SELECT customer_id FROM d))""",
    ),
    """SELECT 'customers' AS table_name, count(*) AS rows_before,
       count(*) FILTER (WHERE customer_id IN (SELECT customer_id FROM d)) AS rows_deleted,
       count(*) FILTER (WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM d)) AS rows_after
FROM customers_in
UNION ALL SELECT 'purchases', count(*),
       count(*) FILTER (WHERE customer_id IN (SELECT customer_id FROM d)),
       count(*) FILTER (WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM d))
FROM purchases_in
UNION ALL SELECT 'product_returns', count(*),
       count(*) FILTER (WHERE transaction_id IN (SELECT transaction_id FROM gone_tx)),
       count(*) FILTER (WHERE transaction_id IS NULL OR transaction_id NOT IN (SELECT transaction_id FROM gone_tx))
FROM product_returns_in""",
)


def _judged_sql(t) -> list[str]:
    """Distinct rows of a table with the rules they break, as common table expressions."""
    ranges = [f"NOT ({rule})" for table, _, _, rule in RANGE_RULES if table == t.name] or ["false"]
    tests = {
        "max_length": [f"length({c.name}) > {c.max_length}" for c in t.bounded_columns],
        "not_null": [f"{c} IS NULL" for c in t.not_null_columns],
        "range": ranges,
        "unique": [f"({c} IS NOT NULL AND count(*) OVER (PARTITION BY {c}) > 1)" for c in UNIQUE_COLUMNS[t.name]],
    }
    if t.name in REFERENCES:
        column, parent = REFERENCES[t.name]
        tests["reference"] = [f"{column} NOT IN (SELECT {spec(parent).key} FROM {parent}_judged WHERE len(rules) = 0)"]
    cases = ", ".join(f"CASE WHEN {' OR '.join(tests[name])} THEN '{name}' END" for name in sorted(tests))
    return [
        f"{t.name}_rows AS (SELECT *, count(*) AS copies FROM {t.name}_in GROUP BY ALL)",
        f"{t.name}_judged AS (SELECT *, list_filter([{cases}], lambda x: x IS NOT NULL) AS rules FROM {t.name}_rows)",
    ]


QUARANTINED_ROWS_SQL = compose_sql(
    INGESTED_CTES + tuple(cte for t in TABLES.values() for cte in _judged_sql(t)),
    _sql_union(
        [
            f"SELECT '{t.name}' AS table_name, {t.key} AS row_key, rules FROM {t.name}_judged WHERE len(rules) > 0 "
            f"UNION ALL SELECT '{t.name}', {t.key}, ['repeat'] FROM (SELECT {t.key}, unnest(range(1, copies)) FROM {t.name}_judged)"
            for t in TABLES.values()
        ]
    ),
)
