import math

from pyspark.sql import functions as F

from shoplens.operators import diagnostics as dg
from shoplens.operators.dashboard import return_heatmap


def test_allocation_rounds_to_the_total():
    assert dg.test_allocation({0: 10, 1: 5}, 0.2) == {0: 2, 1: 1}
    alloc = dg.test_allocation({0: 7, 1: 7}, 0.2)
    assert sum(alloc.values()) == 3 and all(abs(alloc[c] - 1.4) <= 1 for c in alloc)


def test_more_than_ten_thousand_levels(spark):
    """Made-up size texts, one per row: none is dropped from the features or the heatmap."""
    n = 10_050
    rows = spark.range(n).select(
        F.col("id").alias("transaction_id"), (F.col("id") % 50).alias("discount_percent"), F.lit("Apparel").alias("product_category"),
        F.format_string("size %05d", "id").alias("size_tier"), F.when(F.col("id") % 2 == 0, "Email").alias("acquisition_channel"),
        (F.col("id") % 3 == 0).alias("is_returned"),
        F.when(F.col("id") < n - 1, "train").otherwise("test").alias("split"),
    )
    encoded, names = dg.encode_features(rows)
    assert names[:3] == ["discount_z", "product_category_Apparel", "size_tier_size 00000"] and len(names) == n + 2
    some = encoded.where("transaction_id in (4, 5, 10049)").orderBy("transaction_id").select("transaction_id", "features").collect()
    ones = [{names[i] for i, x in enumerate(r["features"]) if i and x == 1.0} for r in some]
    assert ones[0] == {"product_category_Apparel", "size_tier_size 00004", "acquisition_channel_Email"}
    assert ones[1] == {"product_category_Apparel", "size_tier_size 00005"}
    assert ones[2] == {"product_category_Apparel"}  # its size is not among the training rows
    heat = return_heatmap(rows.withColumn("product_category", F.when(F.col("transaction_id") < 5, "A").otherwise("B")))
    assert heat.count() == 2 * n and heat.agg(F.countDistinct("size_order")).first()[0] == n


def test_split_ignores_row_order_and_bucket_count(spark, small_dir):
    from shoplens.plans.metrics import metrics_inputs

    customers, purchases, returns = metrics_inputs(spark, small_dir)
    rows = dg.model_rows(purchases, returns, customers)
    shuffled = rows.orderBy(F.desc("total_amount"), F.rand(3))
    splits = [dg.stratified_split(r, bucket_bits=b) for r, b in ((rows, None), (shuffled, 3), (shuffled, 12))]
    first, *others = [sorted(map(repr, x.collect())) for x in splits]
    assert all(first == other for other in others)


def test_model_rows_of_a_large_account_are_spread_over_partitions(spark):
    """A made-up account with nine tenths of all purchases."""
    owner = F.when(F.col("id") % 10 == 0, F.col("id").cast("string")).otherwise("HOUSE")
    purchases = spark.range(8000).select(F.format_string("T%05d", "id").alias("transaction_id"), owner.alias("customer_id"))
    returns = purchases.limit(100).select("transaction_id")
    customers = purchases.select("customer_id", F.lit("Email").alias("acquisition_channel")).distinct()
    # Small tables would be broadcast and their partitions merged; large ones are not.
    spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        rows = dg.model_rows(purchases, returns, customers).checkpoint()
        sizes = [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert sum(sizes) == 8000 and max(sizes) < 8000 / 4


def test_training_rows_are_dealt_out_by_their_feature_values(spark, monkeypatch):
    from pyspark.ml.classification import DecisionTreeClassifier

    monkeypatch.setattr(dg, "VALUES_PER_TASK", 500)
    parts, fit = [], DecisionTreeClassifier.fit
    monkeypatch.setattr(DecisionTreeClassifier, "fit", lambda self, data: parts.append(data.rdd.getNumPartitions()) or fit(self, data))
    encoded = spark.range(0, 1000, 1, 1).selectExpr("'train' AS split", "cast(id % 2 AS int) AS label", "array(id % 2 * 1.0D, 0.5D) AS features")
    assert dg.fit_tree(encoded).depth == 1 and parts == [4]
