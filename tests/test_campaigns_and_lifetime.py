import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.operators import lifetime
from shoplens.operators.campaigns import CAMPAIGN_VALUE_SQL
from shoplens.plans.metrics import compute_channel_performance, run_campaign_value, run_expected_customer_value

from .sql_check import assert_matches_sql


def test_campaign_value_matches_sharing_customer_by_customer(spark, sf_dir, odd_dir):
    assert_matches_sql(run_campaign_value(spark, sf_dir), CAMPAIGN_VALUE_SQL, sf_dir, tol=1e-7)
    assert_matches_sql(run_campaign_value(spark, odd_dir), CAMPAIGN_VALUE_SQL, odd_dir, tol=1e-7)


def test_signups_of_campaigns_add_up_to_those_of_the_channel(spark, odd_dir):
    shared = run_campaign_value(spark, odd_dir).groupBy("channel").agg(F.sum("signups").alias("n"))
    both = shared.join(compute_channel_performance(spark, odd_dir), "channel", "full").select("n", "total_signups").collect()
    assert both and all((r.n or 0) == pytest.approx(r.total_signups or 0) for r in both)


def made_up_customers(n, r, alpha, a, b, seed=1):
    """Figures of customers who behave as the model says, drawn for the test."""
    draw = np.random.default_rng(seed)
    rows = []
    for _ in range(n):
        rate, stop, observed = draw.gamma(r) / alpha, draw.beta(a, b), int(draw.integers(100, 900))
        at, last, repeats = 0.0, 0.0, 0
        while draw.random() >= stop:
            at += draw.exponential(1 / rate)
            if at > observed:
                break
            last, repeats = at, repeats + 1
        rows.append((repeats, int(last), observed))
    return rows


def test_planted_parameters_are_recovered(spark):
    planted = {"r": 0.8, "alpha": 60.0, "a": 1.2, "b": 4.0}
    rows = made_up_customers(20_000, **planted)
    figures = spark.createDataFrame(rows, ", ".join(f"{f} int" for f in lifetime.FIGURES))
    model, height = lifetime.fit_model(figures)
    truth = lifetime.log_likelihood(np.array(rows), np.array([list(planted.values())])).sum()
    assert truth <= height < truth + 12
    assert model["r"] / model["alpha"] == pytest.approx(0.8 / 60, rel=0.1)
    assert model["a"] / (model["a"] + model["b"]) == pytest.approx(1.2 / 5.2, rel=0.1)
    shifted = np.array([[model[p] * (1 + 0.02 * s * (q == p)) for p in lifetime.PARAMETERS] for q in lifetime.PARAMETERS for s in (-1, 1)])
    assert (lifetime.log_likelihood(np.array(rows), shifted).sum(axis=0) <= height + 1e-6).all()


def test_future_matches_simulation():
    """Customers drawn from the model; those with two purchase days after the first are followed for another year."""
    draw = np.random.default_rng(4)
    model, n, observed = {"r": 1.5, "alpha": 80.0, "a": 0.8, "b": 3.0}, 400_000, 300
    rate, stop = draw.gamma(model["r"], size=n) / model["alpha"], draw.beta(model["a"], model["b"], size=n)
    at, last, repeats, later = np.zeros(n), np.zeros(n), np.zeros(n, int), np.zeros(n, int)
    going = draw.random(n) >= stop
    alive = np.zeros(n, bool)
    while going.any():
        at += draw.exponential(1 / rate)
        inside, after = going & (at <= observed), going & (at > observed) & (at <= observed + 365)
        alive |= going & (at > observed)
        last[inside], repeats[inside] = at[inside], repeats[inside] + 1
        later[after] += 1
        going &= (at <= observed + 365) & (draw.random(n) >= stop)
    for low, high in ((60, 100), (200, 240)):
        same = (repeats == 2) & (last >= low) & (last < high)
        figures = np.stack([repeats[same], last[same], np.full(same.sum(), observed)], axis=1)
        p_active, expected = lifetime.future(figures, model, 365)
        assert p_active.mean() == pytest.approx(alive[same].mean(), abs=0.02)
        assert expected.mean() == pytest.approx(later[same].mean(), rel=0.05)


def test_expected_value_of_every_buyer(spark, sf_dir, odd_dir, tmp_path):
    for folder in (sf_dir, odd_dir):
        found = run_expected_customer_value(spark, folder, output_dir=str(tmp_path / folder.strip("/"))).toPandas()
        assert found["customer_id"].is_unique and len(found) > 100
        assert found["p_active"].between(0, 1).all() and (found["expected_purchases"] >= 0).all() and not found.isna().any().any()
        for _, group in found.sort_values("active_days").groupby(["repeat_days", "observed_days"]):
            assert (np.diff(group["p_active"]) >= -1e-12).all()
        fitted = spark.read.parquet(str(tmp_path / folder.strip("/") / "customer_value_model")).first()
        assert fitted.log_likelihood < 0 and min(fitted[:4]) > 0
    none = spark.createDataFrame([], ", ".join(f"{f} int" for f in lifetime.FIGURES))
    assert lifetime.fit_model(none) == (dict.fromkeys(lifetime.PARAMETERS), 0.0)
