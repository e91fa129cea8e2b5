"""Whitening embeddings: uncorrelated components of unit variance, computed on distributed matrices.

The centred vectors are the rows of an MLlib ``BlockMatrix``. Multiplied with
its own transpose it gives the scatter of the dimensions, whose eigenvectors
are found on the driver; multiplied with these, scaled to unit variance, it
gives the whitened rows. The driver holds matrices of the size dimensions by
dimensions only.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.tables import kept

#: Rows of one block.
BLOCK_ROWS = 4096


def is_finite(vector: Column) -> Column:
    """Whether a vector has entries and all of them are finite numbers."""
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) != float("inf")))
    return F.coalesce((F.size(vector) > 0) & good, F.lit(False))


def centred(vectors: DataFrame, vector_col: str) -> tuple[DataFrame, int]:
    """``vectors`` with ``deviations``, n times each entry less the sum of its dimension, and their number n.

    Whole numbers stay exact. Vectors of different lengths are an error.
    """
    entry = vectors.schema[vector_col].dataType.elementType.simpleString()
    exact = "double" if entry in ("float", "double") else "long"
    sums = vectors.select(F.posexplode(vector_col)).groupBy("pos").agg(F.sum(F.col("col").cast(exact)), F.count("*")).orderBy("pos").collect()
    if not sums:
        return vectors.withColumn("deviations", F.array().cast(f"array<{exact}>")), 0
    n = sums[0][2]
    if any(row[2] != n for row in sums):
        raise ValueError(f"the vectors in {vector_col} have different lengths")
    total = F.lit([row[1] for row in sums]).cast(f"array<{exact}>")
    return vectors.withColumn("deviations", F.zip_with(vector_col, total, lambda x, s: x.cast(exact) * F.lit(n) - s)), n


def _covariance(rows: BlockMatrix, n: int) -> np.ndarray:
    """Covariance of the columns of centred rows.

    The products of the blocks are spread over as many tasks as there are
    blocks: by itself the multiplication would send all blocks to the task
    that owns the one block of the result.
    """
    product = rows.transpose()._java_matrix_wrapper.call("multiply", rows._java_matrix_wrapper._java_model, rows.numRowBlocks)
    return BlockMatrix(product, rows.colsPerBlock, rows.colsPerBlock).toLocalMatrix().toArray() / n


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 32, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Project every vector on the first principal components of all, each scaled to unit variance.

    Returns one row per usable vector: ``id_col``, ``n`` (vectors fitted),
    ``deviations`` (n times the distance from the mean, per dimension),
    ``whitened`` (up to ``components`` values, by falling variance),
    ``explained`` (each component's share of the whole variance) and
    ``identity_error``, the greatest difference between the covariance of the
    whitened vectors and the identity.

    Vectors that are null, empty or hold null or non-finite entries are left
    out; repeated rows count each, null ids are kept. A component without
    variance, as equal vectors or fewer vectors than dimensions have, is null
    and takes no part in ``identity_error``. An empty table gives an empty result.
    """
    usable = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).where(is_finite(F.col("vector")))
    rows, n = centred(kept(usable), "vector")
    kind = "id {}, n long, deviations {}, whitened array<double>, explained array<double>, identity_error double".format(
        *(rows.schema[c].dataType.simpleString() for c in ("id", "deviations"))
    )
    if not n:
        return vectors.sparkSession.createDataFrame([], kind).withColumnRenamed("id", id_col)

    # Each partition numbers its rows from the start of a block of its own.
    place = F.monotonically_increasing_id()
    rows = kept(rows.select("id", "deviations", F.shiftright(place, 33).alias("part"), place.bitwiseAND(F.lit((1 << 33) - 1)).alias("at")))
    room = -(-(rows.agg(F.max("at")).first()[0] + 1) // block_rows) * block_rows
    index = F.col("part") * room + F.col("at")
    numbered = rows.select(index.alias("index"), array_to_vector(F.transform("deviations", lambda d: d / F.lit(float(n)))).alias("vector"))
    width = len(rows.first()["deviations"])
    matrix = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(numbered, "vector"), numCols=width).toBlockMatrix(block_rows, width)

    variance, axes = np.linalg.eigh(_covariance(matrix, n))
    total, variance, axes = variance.sum(), variance[::-1][:components], axes[:, ::-1][:, :components]
    varied = variance > max(variance[0], 0) * width * np.finfo(float).eps
    scaled = np.where(varied, axes / np.sqrt(np.where(varied, variance, 1)), 0)
    scales = vectors.sparkSession.sparkContext.parallelize([((0, 0), DenseMatrix(*scaled.shape, scaled.ravel("F")))], 1)
    projected = matrix.multiply(BlockMatrix(scales, width, scaled.shape[1]))
    # Projections of centred rows are centred.
    error = np.abs(_covariance(projected, n) - np.eye(len(variance)))[np.ix_(varied, varied)]

    values = projected.toIndexedRowMatrix().rows.map(lambda row: (row.index, row.vector.toArray().tolist()))
    values = vectors.sparkSession.createDataFrame(values, "index long, projected array<double>", verifySchema=False)
    known = F.lit(varied.tolist()).cast("array<boolean>")
    return rows.withColumn("index", index).join(values, "index").select(
        F.col("id").alias(id_col), F.lit(n).cast("long").alias("n"), "deviations",
        F.zip_with("projected", known, lambda x, v: F.when(v, x)).alias("whitened"),
        F.lit([float(v / total) if total > 0 else None for v in variance]).cast("array<double>").alias("explained"),
        F.lit(float(error.max()) if varied.any() else None).cast("double").alias("identity_error"),
    )
