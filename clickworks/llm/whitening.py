"""Whitening of embeddings with distributed block matrices.

Whitened vectors have uncorrelated components of equal variance, so that no common direction
dominates their distances. The rows are put into blocks of a distributed matrix; block products
give the covariance, of which only (dimensions x dimensions) numbers reach the driver, and
then the projection of every row.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from clickworks.runtime import materialize

BLOCK_ROWS = 1024
COMPONENTS = 16
#: Entries are counted in steps of 1/64, from 1,000,000 for zero.
STEPS, ZERO = 64, 1_000_000
WHITENED = (
    "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
)
_BLOCKS = "vec_ids array<bigint>, deviations binary, fit binary, rows binary"


def _stepped(vectors: DataFrame) -> DataFrame:
    """(row, vec_id, x, fit): usable rows with their entries in whole steps; `fit` marks one row of each set of equal ones."""
    usable = F.forall("embedding", lambda c: c.isNotNull() & (F.abs(c.cast("double")) < float("inf")) & ~F.isnan(c))
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * STEPS).cast("bigint") + ZERO)
    rows = vectors.where(F.col("embedding").isNotNull() & usable & (F.size("embedding") > 0))
    rows = materialize(rows.select(F.monotonically_increasing_id().alias("row"), "vec_id", steps.alias("x")))
    sizes = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    rows = rows.where(F.size("x") == (sizes["size"] if sizes else 0))
    first = rows.groupBy("x").agg(F.min("row").alias("row")).select("row", F.lit(True).alias("fit"))
    return materialize(rows.join(first, "row", "left").withColumn("fit", F.col("fit").isNotNull()))


def _blocks(rows: DataFrame, n: int, sums: np.ndarray) -> DataFrame:
    """Centred rows in numbered blocks of `BLOCK_ROWS`, with each row's vec_id, deviation and `fit`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), BLOCK_ROWS):
                batch = whole.slice(start, BLOCK_ROWS)
                x = batch.column("x").flatten().to_numpy().reshape(len(batch), -1)
                held = [
                    ((n * x - sums) ** 2).sum(1),
                    batch.column("fit").to_numpy(zero_copy_only=False),
                    x - sums / n,
                ]
                ids = pa.ListArray.from_arrays([0, len(batch)], batch.column("vec_id"))
                yield pa.RecordBatch.from_arrays([ids, *(pa.array([v.tobytes()], pa.binary()) for v in held)], names)

    names = [part.split()[0] for part in _BLOCKS.split(", ")]
    blocks = materialize(rows.mapInArrow(run, _BLOCKS))
    numbered = blocks.rdd.zipWithIndex().map(lambda found: Row(block=found[1], **found[0].asDict()))
    return materialize(blocks.sparkSession.createDataFrame(numbered, f"block bigint, {_BLOCKS}"))


def _matrix(blocks: DataFrame, size: int, dimensions: int, columns: int = 1, divisor: int = 0) -> BlockMatrix:
    """The rows as a block matrix with `columns` columns of blocks.

    Without a divisor all rows stand in the first column. With one, only rows to fit on
    count, and block k stands in column (k div divisor) mod columns.
    """

    def placed(row: Row) -> tuple[tuple[int, int], DenseMatrix]:
        values = np.zeros((BLOCK_ROWS, dimensions))
        found = np.frombuffer(row["rows"]).reshape(-1, dimensions)
        values[: len(found)] = found * np.frombuffer(row["fit"], bool)[:, None] if divisor else found
        column = row["block"] // divisor % columns if divisor else 0
        return (row["block"], column), DenseMatrix(BLOCK_ROWS, dimensions, values.ravel("F"))

    return BlockMatrix(blocks.rdd.map(placed), BLOCK_ROWS, dimensions, size * BLOCK_ROWS, columns * dimensions)


def _scatter(blocks: DataFrame, size: int, dimensions: int) -> np.ndarray:
    """Sum of the products of the centred rows to fit on.

    The product of a tall matrix's transpose with itself is one block, which one task would
    have to add up. So the blocks stand in several columns, differently on both sides: each
    pair of columns gets its share of the blocks, and the shares are added.
    """
    columns = math.ceil(math.sqrt(min(size, blocks.sparkSession.sparkContext.defaultParallelism)))
    left = _matrix(blocks, size, dimensions, columns, 1)
    right = _matrix(blocks, size, dimensions, columns, columns)
    shares = left.transpose().multiply(right).blocks
    return shares.map(lambda share: share[1].toArray()).treeReduce(np.add)


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Projects `vectors` (vec_id, embedding) onto their first principal components, each scaled to variance 1.

    Rows whose vector is null, empty or holds null or non-finite entries are left out, and so
    are vectors of another length than most. Entries count in whole steps of 1/64; each
    distinct vector x counts once (`n` of them, with the sums S) for the mean and the
    covariance. Returns one row for each remaining row and component:

    * `deviation`: exact sum of (n * x - S) ** 2 over the dimensions;
    * `whitened`: the centred vector's whitened component, null where the vectors don't vary;
    * `explained`: the component's share of the whole variance;
    * `identity_error`: how far the covariance of `whitened` is from the identity at most.
    """
    spark = vectors.sparkSession
    rows = _stepped(vectors)
    fit = rows.where("fit")
    sums = [r["s"] for r in fit.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col").alias("s")).orderBy("pos").collect()]
    if not sums:
        return spark.createDataFrame([], WHITENED)
    n, dimensions = fit.count(), len(sums)
    blocks = _blocks(rows, n, np.array(sums))
    size = blocks.count()
    variances, axes = np.linalg.eigh(_scatter(blocks, size, dimensions) / n)
    order = np.argsort(-variances, kind="stable")[:components]
    varies = variances[order] > max(variances.max(), 0) * dimensions * 1e-14
    scale = np.where(varies, 1 / np.sqrt(np.where(varies, variances[order], 1)), 0)
    whitener = DenseMatrix(dimensions, len(order), (axes[:, order] * scale).ravel("F"))
    single = BlockMatrix(spark.sparkContext.parallelize([((0, 0), whitener)], 1), dimensions, len(order))
    products = _matrix(blocks, size, dimensions).multiply(single).blocks
    projected = spark.createDataFrame(
        products.map(lambda p: Row(block=p[0][0], whitened=p[1].toArray().tobytes())), "block bigint, whitened binary"
    )
    joined = materialize(blocks.drop("rows").join(projected, "block"))
    explained = (variances[order] / variances.sum() if variances.sum() > 0 else np.zeros(len(order))).tolist()
    error = _identity_error(joined, n, varies)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                ids, deviations = pa.array(block["vec_ids"], pa.int64()), np.frombuffer(block["deviations"], np.int64)
                found = np.frombuffer(block["whitened"]).reshape(BLOCK_ROWS, -1)[: len(ids)]
                each, rows = len(order), len(ids)
                columns = [
                    ids.take(pa.array(np.repeat(np.arange(rows), each))),
                    pa.array(np.tile(np.arange(1, each + 1, dtype=np.int32), rows)),
                    pa.array(np.full(rows * each, n)),
                    pa.array(np.repeat(deviations, each)),
                    pa.array(found.ravel(), mask=np.tile(~varies, rows)),
                    pa.array(np.tile(explained, rows)),
                    pa.array(np.full(rows * each, error)),
                ]
                yield pa.RecordBatch.from_arrays(columns, [part.split()[0] for part in WHITENED.split(", ")])

    return joined.mapInArrow(run, WHITENED)


def _identity_error(joined: DataFrame, n: int, varies: np.ndarray) -> float:
    """Largest entry of the whitened rows' covariance minus the identity, over components that vary."""

    def moments(row: Row) -> np.ndarray:
        fit = np.frombuffer(row["fit"], bool)
        found = np.frombuffer(row["whitened"]).reshape(BLOCK_ROWS, -1)[: len(fit)][fit]
        return np.vstack([found.sum(0), found.T @ found])

    total = joined.select("fit", "whitened").rdd.map(moments).treeReduce(np.add) / n
    covariance = total[1:] - np.outer(total[0], total[0])
    return float(np.abs(covariance - np.diag(varies.astype(float))).max())
