import numpy as np
import pytest
from pyspark.sql import functions as F
from shoplens.plans import segmentation as jobs


def brute_silhouette(x, labels):
    n = len(x)
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    out = np.zeros(n)
    for i in range(n):
        own = labels == labels[i]
        if own.sum() <= 1:
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == c].mean() for c in set(labels) if c != labels[i])
        out[i] = (b - a) / max(a, b) if max(a, b) > 0 else 0.0
    return out


def test_segment_roi_laws(spark, small_dir):
    from shoplens.plans.metrics import compute_customer_metrics

    roi = jobs.run_segment_roi(spark, small_dir, n_init=2).collect()
    metrics = compute_customer_metrics(spark, small_dir)
    assert sum(r["customer_count"] for r in roi) == metrics.count()
    assert sum(r["total_ltv"] for r in roi) == metrics.agg(F.sum("net_monetary")).first()[0]
    inactive = next(r for r in roi if r["segment"] == "Inactive")
    assert inactive["customer_count"] == metrics.where("frequency = 0").count()


def test_sweep_scores_are_in_range(spark, small_dir):
    out = jobs.run_kmeans_sweep(spark, small_dir, ks=[2, 3], n_init=2).collect()
    assert [r["k"] for r in out] == [2, 3]
    assert all(r["sse"] >= 0 and -1 <= r["silhouette"] <= 1 for r in out)


def test_scaling_reads_stored_metrics(spark, small_dir, monkeypatch):
    read, scaled = [], jobs.p.rfm_scaled
    monkeypatch.setattr(jobs.p, "rfm_scaled", lambda rfm, keep: read.extend(rfm.inputFiles()) or scaled(rfm, keep))
    assert jobs.scaled_points(spark, small_dir).count() > 0 and read == []
