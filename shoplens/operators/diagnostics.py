"""Return diagnostics: hotspots, a stratified split, feature encoding and a decision tree.

The split is exact and reproducible without a global sort: every model row
gets a seeded hash, rows are counted per (label, hash bucket), the bucket
counts (a few thousand rows) locate each label's cut-off, and only the rows
of the single bucket that holds a cut-off are ranked. The result depends on
the seed and the row contents only, never on partitioning or row order.
"""

from __future__ import annotations

import math
import re
import uuid
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import scalars
from shoplens.operators.ranking import rank_by
from shoplens.session import checkpoint_root, table_path
from shoplens.sources.ingest import INGESTED_CTES, compose_sql

CATEGORICAL = ("product_category", "size_tier", "acquisition_channel")
# What the return model and its reports read of a row.
MODEL_COLUMNS = ("transaction_id", "label", "discount_percent", *CATEGORICAL)
ROWS_PER_BUCKET = 1_000_000
# Feature values of training rows that one task holds while a tree is fitted.
VALUES_PER_TASK = 1 << 24


def returned_flag(purchases: DataFrame, returns: DataFrame) -> DataFrame:
    """Purchases with ``is_returned``: its transaction_id appears on any return. Adds no rows."""
    returned = (
        returns.where(F.col("transaction_id").isNotNull())
        .select("transaction_id")
        .distinct()
        .withColumn("_hit", F.lit(True))
    )
    return purchases.join(returned, "transaction_id", "left").withColumn(
        "is_returned", F.coalesce(F.col("_hit"), F.lit(False))
    ).drop("_hit")


def return_hotspots(purchases: DataFrame, returns: DataFrame) -> DataFrame:
    """Return rate per category and size, hottest first, beside the overall rate."""
    flagged = returned_flag(purchases, returns)
    overall = flagged.agg(
        (F.count(F.when(F.col("is_returned"), 1)) / F.count(F.lit(1))).alias("overall_return_rate")
    )
    cells = (
        flagged.where(F.col("product_category").isNotNull() & F.col("size_tier").isNotNull())
        .groupBy("product_category", "size_tier")
        .agg(
            F.count(F.lit(1)).alias("total_transactions"),
            F.count(F.when(F.col("is_returned"), 1)).alias("returned_count"),
        )
        .withColumn("return_rate", F.col("returned_count") / F.col("total_transactions"))
    )
    ranked = rank_by(cells, [F.desc("return_rate"), F.asc("product_category"), F.asc("size_tier")])
    return ranked.select(
        "product_category",
        "size_tier",
        "total_transactions",
        "returned_count",
        "return_rate",
        "rank",
        scalars(overall)["overall_return_rate"].alias("overall_return_rate"),
    )


def steadied_hotspots(hotspots: DataFrame) -> DataFrame:
    """Hotspots with their rates drawn towards the overall rate, by less the more purchases a cell has.

    How far the true rates of cells lie apart is told from how much the
    observed ones vary beyond chance. It gives the weight of the overall rate,
    in purchases, that is added to every cell (``prior_purchases``, null if
    cells differ by chance only; they all get the overall rate then). A cell of
    a single returned purchase no longer leads the list.
    """
    checkpoint_root(hotspots.sparkSession)
    cells = hotspots.drop("rank").checkpoint()
    n, k, p = (F.col(c).cast("double") for c in ("total_transactions", "returned_count", "overall_return_rate"))
    all_ = cells.agg(F.sum(n).alias("n"), F.sum(n * n).alias("squares"), F.count("*").alias("cells"), F.sum(n * (k / n - p) * (k / n - p)).alias("apart"), F.first(p).alias("p"))
    chance, free = F.col("p") * (1 - F.col("p")), F.col("cells") - 1
    room = F.col("n") - F.col("squares") / F.col("n") - free
    alike = F.when((chance > 0) & (room > 0), (F.col("apart") / chance - free) / room)
    weight = scalars(all_.select(F.when(alike > 0, 1 / F.least(alike, F.lit(1.0)) - 1).alias("w")))["w"]
    drawn = cells.withColumn("prior_purchases", weight).withColumn(
        "steady_rate", F.when(F.col("prior_purchases").isNull(), p).otherwise((k + F.col("prior_purchases") * p) / (n + F.col("prior_purchases")))
    )
    return rank_by(drawn, [F.desc("steady_rate"), F.asc("product_category"), F.asc("size_tier")])


# Discount bands, as (label, lower bound inclusive, upper bound exclusive) in percent.
DISCOUNT_BANDS = (("none", 0, 0.005), ("1-19", 0.005, 20), ("20-39", 20, 40), ("40-100", 40, 100.005))


def discount_band(col):
    """Band of a discount in percent; 'invalid' outside 0-100 and 'unknown' when null."""
    expr = F.when(col.isNull(), F.lit("unknown"))
    for label, lo, hi in DISCOUNT_BANDS:
        expr = expr.when((col >= F.lit(lo)) & (col < F.lit(hi)), F.lit(label))
    return expr.otherwise(F.lit("invalid"))


def returns_by_discount_band(purchases: DataFrame, returns: DataFrame) -> DataFrame:
    """Purchases, returned purchases and return rate per discount band and exact sales channel.

    A purchase is returned when any return names its transaction_id; rows with
    a null sales channel are kept under a null channel.
    """
    flagged = returned_flag(purchases, returns)
    return (
        flagged.groupBy(discount_band(F.col("discount_percent")).alias("discount_band"), "sales_channel")
        .agg(
            F.count(F.lit(1)).alias("purchases"),
            F.count(F.when(F.col("is_returned"), 1)).alias("returned"),
        )
        .withColumn("return_rate", F.col("returned") / F.col("purchases"))
    )


def model_rows(purchases: DataFrame, returns: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per purchase and matching customers row, with the channel and the returned label.

    Transactions are joined last: they spread evenly over partitions, even if
    one customer made many of the purchases.
    """
    channels = customers.where(F.col("customer_id").isNotNull()).select("customer_id", "acquisition_channel")
    flagged = returned_flag(purchases.join(channels, "customer_id", "left"), returns)
    keys = ["customer_id", "transaction_id"]
    others = [c for c in purchases.columns if c not in keys]
    return flagged.select(*keys, *others, F.col("is_returned").cast("int").alias("label"), "acquisition_channel")


def test_allocation(counts: dict[int, int], fraction: float) -> dict[int, int]:
    """Test rows per label: ceil(fraction * n) in total, each within 1 of fraction * n_label."""
    total = sum(counts.values())
    want = math.ceil(fraction * total - 1e-9)
    base = {c: math.floor(fraction * n) for c, n in counts.items()}
    rest = want - sum(base.values())
    by_fraction = sorted(counts, key=lambda c: (-(fraction * counts[c] - base[c]), c))
    for c in by_fraction[: max(0, rest)]:
        base[c] += 1
    return base


def stratified_split(
    rows: DataFrame,
    label: str = "label",
    fraction: float = 0.2,
    seed: int = 42,
    bucket_bits: int | None = None,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``split`` ('train' or 'test'): an exact, seeded, label-stratified split.

    The hashes fall into ``2 ** bucket_bits`` buckets, by default enough that
    one holds about ``ROWS_PER_BUCKET`` rows; the result is the same for any number.
    All columns decide on a row's part; those in ``keep``, the label among
    them, are returned (default: all).
    """
    spark, cols = rows.sparkSession, list(keep or rows.columns)
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in rows.columns])
    # The hashed rows feed the bucket counts and both halves of the split, so
    # they are computed once and stored in the shared folder. Parquet takes a
    # fraction of the space of a checkpoint.
    stored = table_path(spark, f"split_hashes/{uuid.uuid4()}")
    rows.select(*cols, h.alias("_h")).write.parquet(stored)
    keyed = spark.read.parquet(stored)
    if bucket_bits is None:
        bucket_bits = max(8, math.ceil(math.log2(max(1, keyed.count()) / ROWS_PER_BUCKET)))
    keyed = keyed.withColumn("_b", F.shiftright("_h", 64 - bucket_bits))
    per_bucket = keyed.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_n"))
    label_counts = {r[label]: r["n"] for r in per_bucket.groupBy(label).agg(F.sum("_n").alias("n")).collect()}
    quota = test_allocation(label_counts, fraction)
    quota_col = F.lit(0)
    for c, q in quota.items():
        quota_col = F.when(F.col(label) == F.lit(c), F.lit(q)).otherwise(quota_col)
    running = Window.partitionBy(label).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    cuts = per_bucket.select(
        label, "_b", "_n", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_before"), quota_col.alias("_q")
    )
    cuts = cuts.withColumn(
        "_state",
        F.when(F.col("_before") + F.col("_n") <= F.col("_q"), F.lit("test"))
        .when(F.col("_before") >= F.col("_q"), F.lit("train"))
        .otherwise(F.lit("cut")),
    )
    placed = keyed.join(F.broadcast(cuts.select(label, "_b", "_before", "_q", "_state")), [label, "_b"])
    decided = placed.where(F.col("_state") != "cut").withColumn("split", F.col("_state"))
    within = Window.partitionBy(label, "_b").orderBy("_h", *cols)
    cut_rows = (
        placed.where(F.col("_state") == "cut")
        .withColumn("_r", F.row_number().over(within))
        .withColumn(
            "split", F.when(F.col("_before") + F.col("_r") <= F.col("_q"), F.lit("test")).otherwise(F.lit("train"))
        )
    )
    return decided.select(*cols, "split").unionByName(cut_rows.select(*cols, "split"))


def encoding_levels(train: DataFrame) -> list[tuple[str, str]]:
    """Distinct non-null training values of each categorical column, in column then code-point order."""
    values = train.select(
        F.inline(F.array(*[F.struct(F.lit(i).alias("place"), F.col(c).alias("value")) for i, c in enumerate(CATEGORICAL)]))
    ).where(F.col("value").isNotNull()).distinct()
    levels = values.agg(F.array_sort(F.collect_list(F.struct("place", "value"))).alias("levels")).first()["levels"]
    return [(CATEGORICAL[lv["place"]], lv["value"]) for lv in levels]


def encode_features(split_rows: DataFrame) -> tuple[DataFrame, list[str]]:
    """Scaled discount and one-hot levels fitted on training rows; returns (rows, feature names).

    The levels of each column are attached as one array, so their number does
    not lengthen the query, and each value is looked up in it once.
    """
    train = split_rows.where(F.col("split") == "train")
    stats = train.agg(
        F.avg(F.col("discount_percent").cast("double")).alias("_m"),
        F.stddev_pop(F.col("discount_percent").cast("double")).alias("_sd"),
    )
    levels = encoding_levels(train)
    names = ["discount_z"] + [f"{c}_{v}" for c, v in levels]
    per_column = [[v for column, v in levels if column == c] for c in CATEGORICAL]
    kinds = ", ".join([*(f"_{c} array<string>" for c in CATEGORICAL), "_names array<string>"])
    listed = scalars(split_rows.sparkSession.createDataFrame([(*per_column, names)], kinds))
    stat = scalars(stats)
    sd = F.when((stat["_sd"] == 0) | stat["_sd"].isNull(), F.lit(1.0)).otherwise(stat["_sd"])
    discount_z = (F.col("discount_percent").cast("double") - stat["_m"]) / sd

    def onehot(column: str, size: int) -> Column:
        at, zero = F.coalesce(F.array_position(f"_{column}", F.col(column)), F.lit(0)).cast("int"), F.lit(0.0)
        one = F.concat(F.array_repeat(zero, at - 1), F.array(F.lit(1.0)), F.array_repeat(zero, F.lit(size) - at))
        return F.when(at > 0, one).otherwise(F.array_repeat(zero, size))

    vector = F.concat(F.array("_z"), *[onehot(c, len(values)) for c, values in zip(CATEGORICAL, per_column)])
    encoded = split_rows.select("*", discount_z.alias("_z"), *[column.alias(name) for name, column in listed.items()]).select(
        *split_rows.columns, vector.alias("features"), F.col("_names").alias("feature_names")
    )
    return encoded, names


def fit_tree(encoded: DataFrame, max_depth: int = 4, seed: int = 42):
    """Fit a class-balanced Gini decision tree on the training rows; returns the model, None without such rows.

    Encoded rows are many times larger than in their files, so many of them
    are dealt out anew, about ``VALUES_PER_TASK`` feature values to a task.
    """
    from pyspark.ml.classification import DecisionTreeClassifier
    from pyspark.ml.functions import array_to_vector

    train = encoded.where(F.col("split") == "train")
    if train.isEmpty():
        return None
    per_label = train.groupBy("label").agg(F.count(F.lit(1)).alias("_n_label"))
    total = scalars(train.agg(F.count(F.lit(1)).alias("_n_all")))["_n_all"]
    weights = per_label.select("label", (total / (F.lit(2.0) * F.col("_n_label"))).alias("weight"))
    data = train.join(F.broadcast(weights), "label").select(
        F.col("label").cast("double").alias("label"),
        "weight",
        array_to_vector(F.transform("features", lambda x: F.coalesce(x, F.lit(0.0)))).alias("vec"),
    )
    tree = DecisionTreeClassifier(
        maxDepth=max_depth, impurity="gini", seed=seed, labelCol="label", featuresCol="vec", weightCol="weight"
    )
    size = train.agg((F.count(F.lit(1)) * F.max(F.size("features"))).alias("values")).first()["values"]
    if size > VALUES_PER_TASK:
        data = data.repartition(math.ceil(size / VALUES_PER_TASK))
    data = data.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return tree.fit(data)
    finally:
        data.unpersist()


def predict(model, encoded: DataFrame) -> DataFrame:
    """Predicted label of every test row, null without a model."""
    from pyspark.ml.functions import array_to_vector

    if model is None:
        return encoded.where(F.col("split") == "test").select("transaction_id", "label", F.lit(None).cast("int").alias("prediction"))
    test = encoded.where(F.col("split") == "test").select(
        "transaction_id",
        "label",
        array_to_vector(F.transform("features", lambda x: F.coalesce(x, F.lit(0.0)))).alias("vec"),
    )
    return model.setFeaturesCol("vec").transform(test).select(
        "transaction_id", "label", F.col("prediction").cast("int").alias("prediction")
    )


def importances(model, names: list[str], top: int = 10) -> list[tuple[str, float, int]]:
    """The ``top`` features by normalised impurity decrease, ties by name; none without a model."""
    if model is None:
        return []
    vec = model.featureImportances.toArray()
    ranked = sorted(((names[i], float(v)) for i, v in enumerate(vec)), key=lambda t: (-t[1], t[0]))[:top]
    return [(n, v, i + 1) for i, (n, v) in enumerate(ranked)]


def tree_rules(model, names: list[str], max_lines: int = 20) -> list[tuple[int, str]]:
    """Readable if-then lines of the tree, with feature names, first ``max_lines`` lines; none without a model."""
    if model is None:
        return []
    text = model.toDebugString
    named = re.sub(r"feature (\d+)", lambda m: names[int(m.group(1))], text)
    lines = [ln for ln in named.splitlines() if ln.strip()]
    return list(enumerate(lines[:max_lines], start=1))


def classification_report(predictions: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support per class, accuracy and macro and weighted means."""
    counts = predictions.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("n"))
    cells = {(r["label"], r["prediction"]): r["n"] for r in counts.collect()}
    rows = []
    per = {}
    total = sum(cells.values())
    for c in (0, 1):
        tp = cells.get((c, c), 0)
        predicted = sum(v for (lab, pr), v in cells.items() if pr == c)
        actual = sum(v for (lab, pr), v in cells.items() if lab == c)
        precision = tp / predicted if predicted else 0.0
        recall = tp / actual if actual else 0.0
        f1 = 2 * precision * recall / (precision + recall) if precision + recall else 0.0
        per[c] = (precision, recall, f1, actual)
        rows.append((str(c), precision, recall, f1, actual))
    accuracy = sum(cells.get((c, c), 0) for c in (0, 1)) / total if total else 0.0
    rows.append(("accuracy", accuracy, accuracy, accuracy, total))
    rows.append(("macro avg", *[sum(per[c][i] for c in (0, 1)) / 2 for i in range(3)], total))
    rows.append(
        ("weighted avg", *[sum(per[c][i] * per[c][3] for c in (0, 1)) / total if total else 0.0 for i in range(3)], total)
    )
    return predictions.sparkSession.createDataFrame(
        rows, "row string, precision double, recall double, f1 double, support bigint"
    )


# ---------------------------------------------------------------- DuckDB reference statements

RETURN_HOTSPOTS_SQL = compose_sql(
    INGESTED_CTES
    + (
        """flagged AS (SELECT p.*, p.transaction_id IN (SELECT transaction_id FROM product_returns_in
      WHERE transaction_id IS NOT NULL) AS is_returned FROM purchases_in p)""",
        """cells AS (SELECT product_category, size_tier, count(*) AS total_transactions,
      count(*) FILTER (WHERE is_returned) AS returned_count,
      (count(*) FILTER (WHERE is_returned))::DOUBLE / count(*) AS return_rate
    FROM flagged WHERE product_category IS NOT NULL AND size_tier IS NOT NULL GROUP BY 1, 2)""",
    ),
    """SELECT *, CAST(row_number() OVER (ORDER BY return_rate DESC, product_category, size_tier) AS INTEGER) AS rank,
       (SELECT (count(*) FILTER (WHERE is_returned))::DOUBLE / count(*) FROM flagged) AS overall_return_rate
FROM cells""",
)

RETURNS_BY_DISCOUNT_BAND_SQL = compose_sql(
    INGESTED_CTES
    + (
        """flagged AS (SELECT p.*, p.transaction_id IN (SELECT transaction_id FROM product_returns_in
      WHERE transaction_id IS NOT NULL) AS is_returned FROM purchases_in p)""",
    ),
    """SELECT CASE WHEN discount_percent IS NULL THEN 'unknown' WHEN discount_percent >= 0 AND discount_percent < 0.005 THEN 'none' WHEN discount_percent >= 0.005 AND discount_percent < 20 THEN '1-19' WHEN discount_percent >= 20 AND discount_percent < 40 THEN '20-39' WHEN discount_percent >= 40 AND discount_percent < 100.005 THEN '40-100' ELSE 'invalid' END AS discount_band,
       sales_channel, count(*) AS purchases, count(*) FILTER (WHERE is_returned) AS returned,
       (count(*) FILTER (WHERE is_returned))::DOUBLE / count(*) AS return_rate
FROM flagged GROUP BY 1, 2""",
)
