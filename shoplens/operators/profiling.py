"""Exploratory statistics: frequency tables, box plots, RFM summaries, histograms and densities.

Quantiles come from the distributed exact operator (or the approximate
sketch where asked for). Per-feature statistics run on an unpivoted
``(feature, value)`` table, so the three features share one scan and one
aggregation.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import scalars
from shoplens.operators.ranking import rank_by
from shoplens.operators.customers import RFM_TABLE_CTES
from shoplens.operators.quantiles import approx_quantiles, exact_quantiles
from shoplens.session import checkpoint_root
from shoplens.sources.ingest import INGESTED_CTES, compose_sql

RFM_FEATURES = ("recency", "frequency", "monetary")
BINS_PER_BLOCK = 1 << 16
SUMMARY_COLUMNS = ("feature", "count", "mean", "std", "min", "q25", "q50", "q75", "max")


def frequency_table(df: DataFrame, column: str, partitions: int | None = None) -> DataFrame:
    """Rows per distinct non-null value, ranked by count descending then value ascending.

    The rank comes from a distributed total order (``rank_by``), so a long
    tail of values seen once is spread over many tasks.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("count"))
    return rank_by(counts, [F.desc("count"), F.asc(column)], partitions=partitions).select(column, "count", "rank")


def box_statistics(purchases: DataFrame, approximate: bool = False) -> DataFrame:
    """Order value quartiles, 1.5 x IQR whiskers and outlier counts per sales channel."""
    values = purchases.where(F.col("sales_channel").isNotNull() & F.col("total_amount").isNotNull()).select(
        "sales_channel", F.col("total_amount").cast("double").alias("v")
    )
    # Quartiles, whiskers and outliers all come from the number of rows per value.
    checkpoint_root(purchases.sparkSession)
    counts = values.groupBy("sales_channel", "v").agg(F.count(F.lit(1)).alias("c")).checkpoint(eager=True)
    probs, names = (0.25, 0.5, 0.75), ["q1", "median", "q3"]
    if approximate:
        quart = approx_quantiles(values, "v", probs, names, by=["sales_channel"])
    else:
        quart = exact_quantiles(counts, "v", probs, names, by=["sales_channel"], weight="c")
    fences = quart.select(
        "*",
        (F.col("q3") - F.col("q1")).alias("iqr"),
    ).select(
        "*",
        (F.col("q1") - F.lit(1.5) * F.col("iqr")).alias("_lo"),
        (F.col("q3") + F.lit(1.5) * F.col("iqr")).alias("_hi"),
    )
    joined = counts.join(fences, "sales_channel")
    inside = (F.col("v") >= F.col("_lo")) & (F.col("v") <= F.col("_hi"))
    stats = joined.groupBy("sales_channel", "q1", "median", "q3", "iqr").agg(
        F.sum("c").alias("n"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
        F.min(F.when(inside, F.col("v"))).alias("lower_whisker"),
        F.max(F.when(inside, F.col("v"))).alias("upper_whisker"),
        F.sum(F.when(inside, 0).otherwise(F.col("c"))).alias("outliers"),
    )
    return stats.select(
        "sales_channel", "n", "min", "q1", "median", "q3", "max", "iqr", "lower_whisker", "upper_whisker", "outliers"
    )


def unpivot_features(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Long ``(feature, value)`` rows from wide columns; ``columns`` maps feature name to column."""
    return df.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(name).alias("feature"), F.col(col).cast("double").alias("value"))
                    for name, col in columns.items()
                ]
            )
        )
    )


def value_counts(long: DataFrame) -> DataFrame:
    """Rows ``c`` per feature and value, computed once: what statistics need is read from this smaller table."""
    checkpoint_root(long.sparkSession)
    values = long.where(F.col("value").isNotNull())
    return values.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("c")).checkpoint(eager=True)


def describe(long: DataFrame, approximate: bool = False) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max per feature of a long table."""
    if approximate:
        # Counts and quantiles both read the values, which may be costly to compute.
        checkpoint_root(long.sparkSession)
        long = long.checkpoint(eager=True)
    counts = value_counts(long)
    basic = counts.groupBy("feature").agg(
        F.sum("c").alias("count"),
        (F.sum(F.col("value") * F.col("c")) / F.sum("c")).alias("mean"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    away = F.col("value") - F.col("mean")
    spread = counts.join(basic, "feature").groupBy("feature", "count").agg(F.sum(away * away * F.col("c")).alias("squares"))
    spread = spread.select("feature", F.sqrt(F.col("squares") / F.nullif(F.col("count") - 1, F.lit(0))).alias("std"))
    probs, names = (0.25, 0.5, 0.75), ["q25", "q50", "q75"]
    if approximate:
        quart = approx_quantiles(long.where(F.col("value").isNotNull()), "value", probs, names, by=["feature"])
    else:
        quart = exact_quantiles(counts, "value", probs, names, by=["feature"], weight="c")
    return basic.join(spread, "feature").join(quart, "feature").select(*SUMMARY_COLUMNS)


def rfm_long(rfm: DataFrame) -> DataFrame:
    return unpivot_features(rfm, {f: f for f in RFM_FEATURES})


def rfm_scaled(rfm: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Log-transform recency, frequency and monetary value, then standardise each.

    Monetary values at or below zero become 0.00001 before the logarithm.
    Standardising uses the mean and the population deviation over all rows,
    from one aggregation attached as scalar subqueries; a zero deviation counts as 1.
    Columns named in ``keep`` are carried along unchanged.
    """
    logs = rfm.select(
        "customer_id",
        *keep,
        F.log(F.col("recency").cast("double")).alias("r"),
        F.log(F.col("frequency").cast("double")).alias("f"),
        F.log(
            F.when(F.col("monetary") <= 0, F.lit(0.00001)).otherwise(F.col("monetary").cast("double"))
        ).alias("m"),
    )
    stats = logs.agg(
        *[F.avg(c).alias(f"{c}_mean") for c in "rfm"],
        *[F.stddev_pop(c).alias(f"{c}_sd") for c in "rfm"],
    )
    stat = scalars(stats)

    def z(c: str):
        sd = stat[f"{c}_sd"]
        return (F.col(c) - stat[f"{c}_mean"]) / F.when((sd == 0) | sd.isNull(), F.lit(1.0)).otherwise(sd)

    return logs.select(
        "customer_id", z("r").alias("recency_z"), z("f").alias("frequency_z"), z("m").alias("monetary_z"), *keep
    )


def scaled_long(scaled: DataFrame) -> DataFrame:
    return unpivot_features(
        scaled, {"recency": "recency_z", "frequency": "frequency_z", "monetary": "monetary_z"}
    )


def histogram(long: DataFrame, bins: int | None = None) -> DataFrame:
    """Equal-width histogram per feature; every bin reported, the last one closed.

    The default bin count takes the narrower of the Freedman-Diaconis width
    (ignored when the IQR is 0) and the Sturges width; one bin when all values
    are equal. Values are binned arithmetically and the bin is then checked
    against its edges, so a value on an edge always lands in the upper bin.
    """
    values = value_counts(long)
    basic = values.groupBy("feature").agg(F.sum("c").alias("n"), F.min("value").alias("a"), F.max("value").alias("b"))
    quart = exact_quantiles(values, "value", (0.25, 0.75), ["_q1", "_q3"], by=["feature"], weight="c")
    spec = basic.join(quart, "feature")
    span = F.col("b") - F.col("a")
    fd = F.lit(2.0) * (F.col("_q3") - F.col("_q1")) * F.pow(F.col("n").cast("double"), F.lit(-1.0 / 3.0))
    sturges = span / (F.log2(F.col("n").cast("double")) + F.lit(1.0))
    width = F.when(fd > 0, F.least(fd, sturges)).otherwise(sturges)
    if bins is None:
        k = F.when(span == 0, F.lit(1)).otherwise(F.ceil(span / width)).cast("long")
    else:
        k = F.lit(int(bins)).cast("long")
    spec = spec.select("feature", "n", "a", "b", k.alias("k"))

    def edge(i):
        return F.col("a") + (i - F.lit(1)).cast("double") * (F.col("b") - F.col("a")) / F.col("k").cast("double")

    binned = values.join(F.broadcast(spec), "feature")
    guess = F.when(F.col("b") == F.col("a"), F.lit(1)).otherwise(
        F.floor((F.col("value") - F.col("a")) / (F.col("b") - F.col("a")) * F.col("k")).cast("long") + F.lit(1)
    )
    binned = binned.withColumn("_i", F.least(F.greatest(guess, F.lit(1)), F.col("k")))
    binned = binned.withColumn(
        "_i", F.when((F.col("_i") > 1) & (F.col("value") < edge(F.col("_i"))), F.col("_i") - 1).otherwise(F.col("_i"))
    )
    binned = binned.withColumn(
        "_i",
        F.when((F.col("_i") < F.col("k")) & (F.col("value") >= edge(F.col("_i") + 1)), F.col("_i") + 1).otherwise(
            F.col("_i")
        ),
    )
    counts = binned.groupBy("feature", F.col("_i").alias("bin")).agg(F.sum("c").alias("count"))
    # Bins can outnumber the values by far, so they are listed in blocks that many tasks fill in.
    blocks = spec.select("feature", "a", "b", "k", F.explode(F.sequence(F.lit(1).cast("long"), F.col("k"), F.lit(BINS_PER_BLOCK))).alias("first"))
    last = F.least(F.col("first") + BINS_PER_BLOCK - 1, F.col("k"))
    all_bins = blocks.repartition("feature", "first").select("feature", "a", "b", "k", F.explode(F.sequence("first", last)).alias("bin"))
    return all_bins.join(counts, ["feature", "bin"], "left").select(
        "feature",
        F.col("bin").cast("int").alias("bin"),
        edge(F.col("bin")).alias("lo"),
        F.when(F.col("bin") == F.col("k"), F.col("b")).otherwise(edge(F.col("bin") + 1)).alias("hi"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )


def density(long: DataFrame, points: int = 200) -> DataFrame:
    """Gaussian kernel density on an evenly spaced grid per feature, Scott bandwidth.

    Values are first counted per distinct value; each distinct value adds its
    weighted kernel to every grid point, and the per-task partial sums fold
    the ``points`` contributions before the shuffle.
    """
    values = long.where(F.col("value").isNotNull())
    stats = values.groupBy("feature").agg(
        F.count(F.lit(1)).alias("n"),
        F.stddev_samp("value").alias("s"),
        F.min("value").alias("a"),
        F.max("value").alias("b"),
    )
    stats = stats.where(F.col("s").isNotNull() & (F.col("s") > 0)).withColumn(
        "h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2))
    )
    stats = stats.withColumn("lo", F.col("a") - F.lit(3.0) * F.col("h")).withColumn(
        "hi", F.col("b") + F.lit(3.0) * F.col("h")
    )
    distinct = values.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("w"))
    grid_x = F.when(F.col("point") == points, F.col("hi")).otherwise(
        F.col("lo") + (F.col("point") - 1).cast("double") * (F.col("hi") - F.col("lo")) / F.lit(float(points - 1))
    )
    grid = stats.select(
        "feature", "n", "h", F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point"), "lo", "hi"
    ).withColumn("x", grid_x)
    contrib = distinct.join(F.broadcast(grid), "feature")
    u = (F.col("x") - F.col("value")) / F.col("h")
    sums = contrib.groupBy("feature", "point", "x", "n", "h").agg(
        F.sum(F.col("w") * F.exp(-(u * u) / F.lit(2.0))).alias("_k")
    )
    norm = F.col("n").cast("double") * F.col("h") * F.lit(math.sqrt(2.0 * math.pi))
    return sums.select("feature", F.col("point").cast("int").alias("point"), "x", (F.col("_k") / norm).alias("density"))


# ---------------------------------------------------------------- DuckDB reference statements


def _freq_sql(table: str, column: str) -> str:
    return compose_sql(
        INGESTED_CTES,
        f"""SELECT {column}, count(*) AS count,
       CAST(row_number() OVER (ORDER BY count(*) DESC, {column}) AS INTEGER) AS rank
FROM {table}_in WHERE {column} IS NOT NULL GROUP BY {column}""",
    )


SIGNUPS_BY_CHANNEL_SQL = _freq_sql("customers", "acquisition_channel")
PURCHASES_BY_CATEGORY_SQL = _freq_sql("purchases", "product_category")
RETURNS_BY_REASON_SQL = _freq_sql("product_returns", "return_reason")

ORDER_VALUE_BOX_SQL = compose_sql(
    INGESTED_CTES
    + (
        """v AS (SELECT sales_channel, total_amount::DOUBLE AS v FROM purchases_in
  WHERE sales_channel IS NOT NULL AND total_amount IS NOT NULL)""",
        """q AS (SELECT sales_channel, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
  quantile_cont(v, 0.75) AS q3 FROM v GROUP BY sales_channel)""",
        """f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)""",
    ),
    """SELECT v.sales_channel, count(*) AS n, min(v) AS min, f.q1, f.median, f.q3, max(v) AS max, f.iqr,
       min(v) FILTER (WHERE v >= lo AND v <= hi) AS lower_whisker,
       max(v) FILTER (WHERE v >= lo AND v <= hi) AS upper_whisker,
       count(*) FILTER (WHERE v < lo OR v > hi) AS outliers
FROM v JOIN f ON v.sales_channel = f.sales_channel
GROUP BY v.sales_channel, f.q1, f.median, f.q3, f.iqr""",
)

_RFM_LONG_CTE = """long AS (
  SELECT 'recency' AS feature, recency::DOUBLE AS value FROM rfm
  UNION ALL SELECT 'frequency', frequency::DOUBLE FROM rfm
  UNION ALL SELECT 'monetary', monetary::DOUBLE FROM rfm)"""

_DESCRIBE_SELECT = """SELECT feature, count(*) AS count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75,
       max(value) AS max
FROM long WHERE value IS NOT NULL GROUP BY feature"""

RFM_SUMMARY_SQL = compose_sql(RFM_TABLE_CTES + (_RFM_LONG_CTE,), _DESCRIBE_SELECT)

_SCALED_CTES = RFM_TABLE_CTES + (
    """logs AS (SELECT customer_id, ln(recency::DOUBLE) AS r, ln(frequency::DOUBLE) AS f,
    ln(CASE WHEN monetary <= 0 THEN 0.00001 ELSE monetary::DOUBLE END) AS m FROM rfm)""",
    """st AS (SELECT avg(r) AS rm, avg(f) AS fm, avg(m) AS mm,
    CASE WHEN stddev_pop(r) = 0 THEN 1 ELSE stddev_pop(r) END AS rs,
    CASE WHEN stddev_pop(f) = 0 THEN 1 ELSE stddev_pop(f) END AS fs,
    CASE WHEN stddev_pop(m) = 0 THEN 1 ELSE stddev_pop(m) END AS ms FROM logs)""",
    """scaled AS (SELECT customer_id, (r - rm) / rs AS recency_z, (f - fm) / fs AS frequency_z,
    (m - mm) / ms AS monetary_z FROM logs CROSS JOIN st)""",
)

RFM_SCALED_SQL = compose_sql(_SCALED_CTES, "SELECT * FROM scaled")

RFM_SCALED_SUMMARY_SQL = compose_sql(
    _SCALED_CTES
    + (
        """long AS (SELECT 'recency' AS feature, recency_z AS value FROM scaled
  UNION ALL SELECT 'frequency', frequency_z FROM scaled UNION ALL SELECT 'monetary', monetary_z FROM scaled)""",
    ),
    _DESCRIBE_SELECT,
)

RFM_HISTOGRAM_SQL = compose_sql(
    RFM_TABLE_CTES
    + (
        _RFM_LONG_CTE,
        """s AS (SELECT feature, count(*) AS n, min(value) AS a, max(value) AS b,
    quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM long GROUP BY feature)""",
        """w AS (SELECT *, (b - a) / (log2(n::DOUBLE) + 1) AS sturges,
    2 * (q3 - q1) * pow(n::DOUBLE, -1.0 / 3.0) AS fd FROM s)""",
        """k AS (SELECT feature, n, a, b, CASE WHEN b = a THEN 1
    ELSE CAST(ceil((b - a) / CASE WHEN fd > 0 THEN least(fd, sturges) ELSE sturges END) AS INTEGER) END AS k FROM w)""",
        """bins AS (SELECT feature, a, b, k, unnest(generate_series(1, k)) AS bin FROM k)""",
        """edges AS (SELECT *, a + (bin - 1)::DOUBLE * (b - a) / k::DOUBLE AS lo,
    CASE WHEN bin = k THEN b ELSE a + bin::DOUBLE * (b - a) / k::DOUBLE END AS hi FROM bins)""",
    ),
    """SELECT e.feature, CAST(e.bin AS INTEGER) AS bin, e.lo, e.hi,
       count(l.value) AS count
FROM edges e LEFT JOIN long l ON l.feature = e.feature
  AND l.value >= e.lo AND (l.value < e.hi OR (e.bin = e.k AND l.value <= e.hi))
GROUP BY e.feature, e.bin, e.lo, e.hi""",
)

RFM_DENSITY_SQL = compose_sql(
    RFM_TABLE_CTES
    + (
        _RFM_LONG_CTE,
        """s AS (SELECT feature, count(*) AS n, stddev_samp(value) AS sd, min(value) AS a, max(value) AS b
    FROM long GROUP BY feature HAVING stddev_samp(value) > 0)""",
        """h AS (SELECT *, sd * pow(n::DOUBLE, -0.2) AS h FROM s)""",
        """g AS (SELECT feature, n, h, a - 3 * h AS lo, b + 3 * h AS hi, unnest(generate_series(1, 200)) AS point FROM h)""",
        """gx AS (SELECT *, CASE WHEN point = 200 THEN hi ELSE lo + (point - 1)::DOUBLE * (hi - lo) / 199.0 END AS x FROM g)""",
    ),
    """SELECT gx.feature, CAST(gx.point AS INTEGER) AS point, gx.x,
       sum(exp(-((gx.x - l.value) / gx.h) * ((gx.x - l.value) / gx.h) / 2)) / (gx.n * gx.h * sqrt(2 * pi())) AS density
FROM gx JOIN long l ON l.feature = gx.feature
GROUP BY gx.feature, gx.point, gx.x, gx.n, gx.h""",
)
