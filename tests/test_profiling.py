import numpy as np
import pytest

from shoplens.operators import profiling as p
from shoplens.plans import profiling as jobs

from .sql_check import assert_matches_sql

CASES = [
    (jobs.run_signups_by_channel, p.SIGNUPS_BY_CHANNEL_SQL, 1e-9),
    (jobs.run_purchases_by_category, p.PURCHASES_BY_CATEGORY_SQL, 1e-9),
    (jobs.run_returns_by_reason, p.RETURNS_BY_REASON_SQL, 1e-9),
    (jobs.run_order_value_box, p.ORDER_VALUE_BOX_SQL, 1e-9),
    (jobs.run_rfm_summary, p.RFM_SUMMARY_SQL, 1e-9),
    (jobs.run_rfm_scaled, p.RFM_SCALED_SQL, 1e-9),
    (jobs.run_rfm_scaled_summary, p.RFM_SCALED_SUMMARY_SQL, 1e-9),
    (jobs.run_rfm_histogram, p.RFM_HISTOGRAM_SQL, 1e-9),
    (jobs.run_rfm_density, p.RFM_DENSITY_SQL, 1e-7),
]


@pytest.mark.parametrize("job,sql,tol", CASES, ids=[c[0].__name__ for c in CASES])
def test_profiling_matches_sql(spark, sf_dir, odd_dir, job, sql, tol):
    assert_matches_sql(job(spark, sf_dir), sql, sf_dir, tol=tol)
    assert_matches_sql(job(spark, odd_dir), sql, odd_dir, tol=tol)


def _rank_ok(values, approx, p_, tol):
    values = np.sort(np.asarray(values))
    n = len(values)
    exact_rank = p_ * (n - 1)
    ranks = np.nonzero(values == approx)[0]
    return len(ranks) and np.min(np.abs(ranks - exact_rank)) <= tol * n + 1


def test_approximate_quartiles_stay_within_rank_bound(spark, sf_dir):
    rfm = jobs.compute_rfm(spark, sf_dir).toPandas()
    for row in jobs.run_rfm_summary_approx(spark, sf_dir).collect():
        vals = rfm[row["feature"]].astype(float).values
        for name, prob in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
            assert _rank_ok(vals, row[name], prob, 0.01)
    box = jobs.run_order_value_box_approx(spark, sf_dir).collect()
    assert {r["sales_channel"] for r in box}
    for r in box:
        assert r["iqr"] == pytest.approx(r["q3"] - r["q1"])


def test_histogram_counts_sum_to_buyers(spark, sf_dir):
    hist = jobs.run_rfm_histogram(spark, sf_dir)
    n = jobs.compute_rfm(spark, sf_dir).count()
    for row in hist.groupBy("feature").sum("count").collect():
        assert row[1] == n


def test_frequency_rank_breaks_ties_by_value(spark):
    # Made-up values: two pairs of ties at counts 2 and 1.
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), ("c",), ("d",)], "v string")
    got = [(r["v"], r["count"], r["rank"]) for r in p.frequency_table(df, "v").orderBy("rank").collect()]
    assert got == [("a", 2, 1), ("b", 2, 2), ("c", 1, 3), ("d", 1, 4)]


def test_frequency_rank_is_a_total_order_across_partitions(spark):
    # Made-up values: 500 seen once, a few seen more often, spread over 7 range partitions.
    import random

    rng = random.Random(5)
    values = [f"v{i:04d}" for i in range(500)] + ["hot"] * 40 + ["warm"] * 7 + ["w2"] * 7
    rng.shuffle(values)
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [(r["v"], r["count"], r["rank"]) for r in p.frequency_table(df, "v", partitions=7).collect()]
    counts = {}
    for v in values:
        counts[v] = counts.get(v, 0) + 1
    expected = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))
    assert sorted(got, key=lambda t: t[2]) == [(v, c, i + 1) for i, (v, c) in enumerate(expected)]


def test_box_joins_no_purchases_on_the_channel(spark, sf_dir, odd_dir):
    """Quantiles are the same for any number of buckets, and approximate boxes count outliers by their own fences."""
    import numpy as np

    from shoplens.operators.profiling import box_statistics
    from shoplens.operators.quantiles import exact_quantiles
    from shoplens.sources.ingest import load_table

    purchases = load_table(spark, sf_dir, "purchases")
    few, many = (exact_quantiles(purchases, "total_amount", [0.1, 0.5], by=["sales_channel"], buckets=b) for b in (3, 500))
    assert sorted(map(repr, few.collect())) == sorted(map(repr, many.collect()))
    rows = purchases.where("total_amount IS NOT NULL").select("sales_channel", "total_amount").toPandas()
    for r in box_statistics(purchases, approximate=True).collect():
        v = rows[rows["sales_channel"] == r["sales_channel"]]["total_amount"].astype(float).to_numpy()
        inside = v[(v >= r["q1"] - 1.5 * r["iqr"]) & (v <= r["q3"] + 1.5 * r["iqr"])]
        assert (r["n"], r["outliers"]) == (len(v), len(v) - len(inside))
        assert (r["lower_whisker"], r["upper_whisker"]) == (inside.min(), inside.max())
        assert abs(np.mean(v <= r["median"]) - 0.5) < 0.01


def test_approximate_summary_computes_its_values_once(spark):
    from shoplens.operators.profiling import describe

    computed = spark.sparkContext.accumulator(0)

    def count(batches):
        for pdf in batches:
            computed.add(len(pdf))
            yield pdf

    long = spark.range(500).selectExpr("'recency' AS feature", "CAST(id AS DOUBLE) AS value")
    row = describe(long.mapInPandas(count, long.schema), approximate=True).first()
    assert (row["count"], row["min"], row["max"], computed.value) == (500, 0, 499, 500)
