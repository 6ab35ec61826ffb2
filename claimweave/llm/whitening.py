"""Whiten embeddings by their leading principal components.

The components are found without ever forming the covariance: a block of
vectors is multiplied by it in passes over the centred rows. A Chebyshev
polynomial of such products damps the part of the spectrum below the block,
and a Rayleigh-Ritz step picks the eigenvectors from what is left. This goes
on until the residual of every component shows it to be one in double
precision.

Entries are put on a whole-number grid first, so sums over all rows are exact
and do not depend on how the rows are dealt.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimweave.llm.common import read, saved

COMPONENTS = 8
GUARD = 24  # further vectors in the block; the more there are, the fewer passes it takes
MAX_DEGREE = 40
GROWTH = 1e12  # of the greatest component in one round; much more would drown the others in rounding errors
SCALE, SHIFT = 1024, 100_000
TOLERANCE = 1e-13  # of a component's residual, as a share of the greatest eigenvalue
MAX_ROUNDS = 60
BLOCK_BYTES = 8 << 20
PARTITION_BYTES = 128 << 20


class Rows:
    """All usable vectors as blocks of whole numbers, saved for many passes."""

    def __init__(self, vectors: DataFrame, id_col: str, vector_col: str):
        v = F.col("v")
        usable = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v")).where(
            (F.size(v) > 0) & F.forall(v, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))))
        sizes = usable.groupBy(F.size(v).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
        self.size, expected = (sizes["size"], sizes["count"]) if sizes else (0, 0)
        width = self.size

        def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            step = max(1, BLOCK_BYTES // (8 * max(1, width)))
            for batch in batches:
                for at in range(0, len(batch), step):
                    part = batch.iloc[at:at + step]
                    x = np.floor(SCALE * np.stack(part["v"])).astype(np.int64) + SHIFT
                    yield pd.DataFrame({"ids": [part["id"].tolist()], "x": [x.tobytes()]})

        self.id_type = dict(usable.dtypes)["id"]
        same = usable.where(F.size(v) == width)
        tasks = max(1, -(-8 * width * expected // PARTITION_BYTES))
        self.blocks = saved(same.coalesce(tasks).mapInPandas(packed, f"ids array<{self.id_type}>, x binary"), "vector-blocks")
        sums = self.total(lambda x: np.concatenate([[len(x)], x.sum(axis=0)]), "long") if width else np.zeros(1, np.int64)
        self.n, self.sums = int(sums[0]), sums[1:]
        self.mean = self.sums / max(1, self.n)

    def total(self, of, kind: str = "double") -> np.ndarray:
        """The sum over all rows of a function of blocks, which returns arrays of one fixed size."""
        width = self.size

        def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            found = None
            for batch in batches:
                for x in batch["x"]:
                    part = of(np.frombuffer(x, np.int64).reshape(-1, width))
                    found = part if found is None else found + part
            if found is not None:
                yield pd.DataFrame({"at": np.arange(found.size), "value": found.ravel()})

        found = self.blocks.select("x").mapInPandas(summed, f"at int, value {kind}").groupBy("at").agg(F.sum("value").alias("value")).toPandas()
        return found.sort_values("at")["value"].to_numpy()

    def covariance_times(self, block: np.ndarray) -> np.ndarray:
        """The covariance matrix times a few vectors, in one pass over the centred rows."""
        mean = self.mean

        def product(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ block)

        return self.total(product).reshape(block.shape) / self.n


def leading_eigenpairs(times, size: int, wanted: int, guard: int = GUARD, tolerance: float = TOLERANCE) -> tuple[np.ndarray, np.ndarray]:
    """The greatest eigenvalues of a positive semi-definite matrix, and their unit vectors as columns.

    ``times`` multiplies the matrix by a block of vectors.
    """
    block = np.linalg.qr(np.random.default_rng(5).normal(size=(size, min(size, wanted + guard))))[0]
    wanted = min(wanted, size)
    for _ in range(MAX_ROUNDS):
        image = times(block)
        values, turn = np.linalg.eigh(block.T @ image)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        residuals = np.linalg.norm(image - block * values, axis=0)[:wanted]
        if (residuals <= tolerance * max(values[0], 0)).all():
            return values[:wanted], block[:, :wanted] * np.sign(block[np.abs(block).argmax(axis=0), range(block.shape[1])])[:wanted]
        # Chebyshev polynomials are small from 0 to the block's least value and grow fast above it.
        half = max(values[-1], values[0] * 1e-6) / 2
        degree = int(np.clip(np.log(GROWTH) / np.arccosh(max(values[0] / half - 1, 1.1)), 1, MAX_DEGREE))
        before, now = block, image / half - block
        for _ in range(degree - 1):
            before, now = now, 2 * (times(now) / half - now) - before
        block = np.linalg.qr(now / np.linalg.norm(now, axis=0))[0]
    raise RuntimeError(f"the components did not settle in {MAX_ROUNDS} rounds; the greatest residual is {residuals.max():.3g}")


def whiten(vectors: DataFrame, components: int = COMPONENTS, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id, component, n, deviation, whitened, explained, identity_error`` for each vector and component.

    Entries c become ``x = floor(1024 c) + 100000``. Component 1 has the
    greatest variance. ``whitened`` is the centred vector's share along the
    component over its standard deviation, ``explained`` the component's share
    of all variance, ``identity_error`` how far the measured covariance of the
    whitened values is from the identity at most. ``n`` counts the vectors.
    ``deviation`` is n² times the squared distance from the mean, exact, and
    null if it exceeds a long.

    Null and empty vectors and those with null or non-finite entries are left
    out, and so are those of another length than most (of equally frequent
    lengths, the greater counts). There are only as many components as
    directions in which vectors differ: none for an empty table or for copies
    of one vector. Repeated rows all count. Other columns are not read.
    """
    rows = Rows(vectors, id_col, vector_col)
    n, sums, mean, width = rows.n, rows.sums, rows.mean, rows.size
    trace = float(rows.total(lambda x: np.array([((x - mean) ** 2).sum()]))[0]) / n if n else 0.0
    values, axes = leading_eigenpairs(rows.covariance_times, width, components) if trace else (np.zeros(0), np.zeros((width, 0)))
    real = values > 1e-12 * trace
    values, axes = values[real], axes[:, real]
    scaled = axes / np.sqrt(values)
    k = len(values)
    error = float(np.abs(rows.total(lambda x: ((x - mean) @ scaled).T @ ((x - mean) @ scaled)).reshape(k, k) / n - np.eye(k)).max()) if k else 0.0

    def projected(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for ids, data in zip(batch["ids"], batch["x"]):
                x = np.frombuffer(data, np.int64).reshape(-1, width)
                apart = n * x - sums
                if float(np.abs(apart).max()) ** 2 * width >= 2.0**63:
                    apart = apart.astype(object)  # whole numbers of any size
                far = [int(d) if d < 1 << 63 else None for d in (apart * apart).sum(axis=1)]
                yield pd.DataFrame({"id": np.repeat(np.asarray(ids, object), k), "component": np.tile(np.arange(1, k + 1), len(x)),
                                    "deviation": pd.array(far, "Int64").repeat(k), "whitened": ((x - mean) @ scaled).ravel()})

    found = (rows.blocks if k else rows.blocks.limit(0)).mapInPandas(projected, f"id {rows.id_type}, component int, deviation long, whitened double")
    share = F.element_at(F.array(*[F.lit(float(v / trace)) for v in values]).cast("array<double>"), F.col("component")) if k else F.lit(0.0)
    return found.select("id", "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened", share.alias("explained"),
                        F.lit(error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings along their eight leading components, whitened."""
    return whiten(read(spark, root, "embeddings")).withColumnRenamed("id", "vec_id")
