import os

import numpy as np
import pytest

from shoplens.llm import jobs, whitening


def plain_whitening(vectors, components=32):
    x = np.floor(64 * np.array(vectors, np.float32).astype(float)).astype(np.int64) + 1_000_000
    n, total = len(x), x.sum(axis=0)
    deviations = (n * x - total).astype(object)
    centred = deviations.astype(float) / n
    variance, axes = np.linalg.eigh(centred.T @ centred / n)
    order = np.argsort(-variance)[:components]
    return (deviations**2).sum(axis=1), centred @ axes[:, order] / np.sqrt(variance[order]), variance[order] / variance.sum()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_embeddings_match_numpy(spark, folder):
    source = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rows = spark.read.parquet(f"{source}/embeddings.parquet").collect()
    rows = [r for r in rows if r.embedding and all(x is not None and np.isfinite(x) for x in r.embedding)]
    deviation, whitened, explained = plain_whitening([r.embedding for r in rows])
    found = jobs.run_whitened_embeddings(spark, source).toPandas()
    assert len(found) == 32 * len(rows) and (found["n"] == len(rows)).all()
    table = found.pivot(index="vec_id", columns="component", values="whitened").loc[[r.vec_id for r in rows]].to_numpy()
    signs = np.sign((table * whitened).sum(axis=0))
    assert np.allclose(table * signs, whitened, atol=1e-6)
    first = found[found["component"] == 1].set_index("vec_id").loc[[r.vec_id for r in rows]]
    assert first["deviation"].tolist() == deviation.tolist()
    assert np.allclose(found.groupby("component")["explained"].first(), explained, rtol=1e-9)
    assert found["identity_error"].nunique() == 1 and found["identity_error"].max() < 1e-9


def test_blocks_and_odd_vectors(spark):
    """Made-up vectors over many blocks, with a dimension that never varies and rows that cannot be used."""
    draw = np.random.default_rng(3)
    values = draw.normal(size=(500, 3)) @ np.array([[2.0, 1, 0], [0, 1, 0], [0, 0, 0]]) + 7
    rows = [(i, v.tolist(), i) for i, v in enumerate(values)] + [(None, values[0].tolist(), 0), (1, values[1].tolist(), 0)]
    rows += [(900, None, 0), (901, [], 0), (902, [1.0, None, 2.0], 0), (903, [1.0, float("nan"), 2.0], 0), (904, [float("-inf"), 1.0, 2.0], 0)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, n long").repartition(5)
    found = whitening.whiten(frame, components=8, block_rows=16).collect()
    assert len(found) == 502 and all(r.n == 502 and len(r.whitened) == 3 and r.whitened[2] is None for r in found)
    table = np.array([r.whitened[:2] for r in found])
    assert np.allclose(np.cov(table.T, bias=True), np.eye(2), atol=1e-9) and found[0].identity_error < 1e-9
    assert np.allclose(table.mean(axis=0), 0, atol=1e-9)


def test_tables_without_variance_or_rows(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert [(r.whitened, r.explained, r.identity_error) for r in whitening.whiten(same).collect()] == [([None] * 2, [None] * 2, None)] * 2
    assert whitening.whiten(same.limit(0)).count() == 0
    with pytest.raises(ValueError, match="different lengths"):
        whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0])], same.schema))
