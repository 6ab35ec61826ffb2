"""Near-duplicate embeddings by cross-polytope hashing.

Vectors are spun by fast pseudo-random rotations (sign flips and Hadamard
transforms); the largest coordinate and its sign name the nearest corner of
the cross-polytope, which is the hash. Each table joins several hashes into
a bucket, and every vector is also looked up in the next nearest buckets
(multiprobe). Candidate pairs in a bucket are verified by their cosine in
double precision.

A pair that meets in several buckets counts in the first of them only, so
links are counted and joined without ever listing all pairs. Equal vectors
are one row throughout; a bucket with very many vectors is split into blocks
that are compared two at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimweave.llm.common import read, saved
from claimweave.llm.components import components

MIN_COSINE = 0.93
TABLES = 8
HASHES = 2
PROBES = 2
BLOCK = 512


def hadamard(x: np.ndarray) -> np.ndarray:
    """The fast Walsh-Hadamard transform of each row (length a power of two), scaled to keep norms."""
    n, step = x.shape[1], 1
    while step < n:
        pairs = x.reshape(len(x), -1, 2, step)
        x = np.concatenate([pairs[:, :, :1] + pairs[:, :, 1:], pairs[:, :, :1] - pairs[:, :, 1:]], axis=2).reshape(len(x), n)
        step *= 2
    return x / np.sqrt(n)


def buckets(x: np.ndarray, tables: int = TABLES, hashes: int = HASHES, probes: int = PROBES) -> np.ndarray:
    """Bucket numbers of unit vectors, shaped rows x tables x (1 + probes), the own bucket first."""
    n = 1 << max(0, x.shape[1] - 1).bit_length()
    x = np.pad(x, ((0, 0), (0, n - x.shape[1])))
    signs = np.random.default_rng(7).choice([-1.0, 1.0], (tables, hashes, 3, n))
    found = np.zeros((len(x), tables, 1 + probes), np.int64)
    for t in range(tables):
        corner, loss = [], []
        for h in range(hashes):
            y = x
            for flips in signs[t, h]:
                y = hadamard(y * flips)
            near = np.argsort(-np.abs(y), axis=1, kind="stable")[:, :probes + 1]
            height = np.take_along_axis(y, near, 1)
            corner.append(near * 2 + (height < 0))
            loss.append(np.abs(height[:, :1]) - np.abs(height))
        own = sum(corner[h][:, 0] * (2 * n) ** h for h in range(hashes))
        found[:, t, 0] = own
        # one hash at a time moves to its next nearest corner; the smallest losses come first
        moves = np.concatenate([own[:, None] + (corner[h][:, 1:] - corner[h][:, :1]) * (2 * n) ** h for h in range(hashes)], 1)
        order = np.argsort(np.concatenate([d[:, 1:] for d in loss], 1), axis=1, kind="stable")[:, :probes]
        found[:, t, 1:] = np.take_along_axis(moves, order, 1)
    return found


def _links(a: pd.DataFrame, b: pd.DataFrame, within: bool, table: int, bucket: int, min_cosine: float) -> np.ndarray:
    """Positions of linked pairs that meet here first."""
    x, y = np.stack(a["unit"]), np.stack(b["unit"])
    i, j = np.nonzero(x @ y.T >= min_cosine)
    if within:
        i, j = i[i < j], j[i < j]
    if not len(i):
        return np.zeros((2, 0), np.int64)
    shape = (-1, len(a["probes"].iloc[0]) // (1 + PROBES), 1 + PROBES)
    p, q = np.stack(a["probes"]).reshape(shape)[i], np.stack(b["probes"]).reshape(shape)[j]
    meets = np.concatenate([np.where(q == p[:, :, :1], p[:, :, :1], -1), np.where(p == q[:, :, :1], q[:, :, :1], -1)], 2)
    at_table = (meets >= 0).any(axis=2)
    first = at_table.argmax(axis=1)
    least = np.where(meets >= 0, meets, np.iinfo(np.int64).max).min(axis=2)[np.arange(len(i)), first]
    here = at_table.any(axis=1) & (first == table) & (least == bucket)
    return np.stack([i[here], j[here]])


def near_duplicates(vectors: DataFrame, min_cosine: float = MIN_COSINE, id_col: str = "vec_id",
                    vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """``id, n_links, component`` for every row of ``vectors``.

    Vectors link when their labels are equal and not null and their cosine
    is at least ``min_cosine``. ``n_links`` counts the other rows linked
    directly, ``component`` is the smallest id reachable, itself included.
    Null, empty and zero vectors and those with null or non-finite
    components link with nothing, nor do vectors of different length. An
    empty table gives an empty result. Other columns are not read.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v"), F.col(label_col).alias("label"))
    finite = F.forall("v", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    usable = rows.where(F.col("label").isNotNull() & (F.size("v") > 0) & finite & F.exists("v", lambda c: c != 0))
    distinct = saved(usable.groupBy("label", "v").agg(F.min("id").alias("node"), F.count("*").alias("copies")), "vectors")

    @F.pandas_udf("unit array<double>, probes array<long>")
    def hashed(v: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame({"unit": [None] * len(v), "probes": [None] * len(v)}, dtype=object)
        for _, same in v.groupby(v.map(len)):
            x = np.stack(same)
            x = x / np.abs(x).max(axis=1, keepdims=True)
            x = x / np.linalg.norm(x, axis=1, keepdims=True)
            found = buckets(x).reshape(len(x), -1)
            for k, at in enumerate(same.index):
                out.iat[at, 0], out.iat[at, 1] = x[k], found[k]
        return out

    entries = distinct.select("label", F.size("v").alias("n"), "node", "copies", hashed("v").alias("h")).select(
        "label", "n", "node", "copies", "h.*", F.posexplode("h.probes").alias("at", "bucket")).withColumn(
        "table", F.floor(F.col("at") / (1 + PROBES)).cast("int")).drop("at")
    key = ["label", "n", "table", "bucket"]
    sizes = entries.groupBy(*key).agg(F.count("*").alias("size")).where("size > 1").withColumn(
        "blocks", F.ceil(F.col("size") / BLOCK).cast("int"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    spread = entries.join(sizes, key).withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    spread = spread.select(*key, "node", "copies", "unit", "probes", "block",
                           F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    group = [*key, "low", "high"]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting = None
        for batch in _with_end(batches):
            whole = waiting if batch is None else pd.concat([waiting, batch], ignore_index=True) if waiting is not None else batch
            if whole is None or whole.empty:
                continue
            keys = whole[group].to_numpy()
            cuts = np.nonzero((keys[1:] != keys[:-1]).any(axis=1))[0] + 1
            bounds = [0, *cuts.tolist(), len(whole)]
            if batch is not None:  # the last group may go on in the next batch
                waiting = whole.iloc[bounds[-2]:].reset_index(drop=True)
                bounds.pop()
            yield _compared(whole, bounds, min_cosine)

    schema = "node long, links long, root long"
    found = saved(spread.repartition(*group).sortWithinPartitions(*group).mapInPandas(compare, schema), "vector-links")
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    by_vector = distinct.join(counts, "node", "left").join(groups, "node", "left").select(
        "label", "v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component"))
    linked = usable.join(by_vector, ["label", "v"]).select("id", "n_links", "component")
    ok = F.coalesce(F.col("label").isNotNull() & (F.size("v") > 0) & finite & F.exists("v", lambda c: c != 0), F.lit(False))
    alone = rows.where(~ok).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component"))
    return linked.unionByName(alone)


def _with_end(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame | None]:
    yield from batches
    yield None


def _compared(rows: pd.DataFrame, bounds: list[int], min_cosine: float) -> pd.DataFrame:
    """Links of each group of rows: per vector their number, and one vector that all it reaches there share."""
    nodes, copies, out = rows["node"].to_numpy(), rows["copies"].to_numpy(), []
    for start, end in zip(bounds, bounds[1:]):
        if end - start < 2:
            continue
        part, head = rows.iloc[start:end], rows.iloc[start]
        if head["low"] == head["high"]:
            a = b = np.arange(start, end)
        else:
            low = part["block"].to_numpy() == head["low"]
            a, b = np.arange(start, end)[low], np.arange(start, end)[~low]
            if not len(a) or not len(b):
                continue
        i, j = _links(rows.iloc[a], rows.iloc[b], head["low"] == head["high"], head["table"], head["bucket"], min_cosine)
        if len(i):
            i, j = a[i], b[j]
            root = nodes[start:end][_reached(end - start, i - start, j - start)]
            out.append(np.stack([np.concatenate([nodes[i], nodes[j]]), np.concatenate([copies[j], copies[i]]),
                                 np.concatenate([root[i - start], root[j - start]])], axis=1))
    if not out:
        return pd.DataFrame({"node": [], "links": [], "root": []}, dtype="int64")
    pairs = pd.DataFrame(np.concatenate(out), columns=["node", "links", "root"])
    return pairs.groupby(["node", "root"], as_index=False)["links"].sum()[["node", "links", "root"]]


def _reached(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of ``n`` rows the first row it reaches by the links ``i, j``."""
    first = np.arange(n)
    while True:
        least = first.copy()
        np.minimum.at(least, i, first[j])
        np.minimum.at(least, j, first[i])
        least = least[least]
        if (least == first).all():
            return first
        first = least


def embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """Links and near-duplicate group of every embedding; ``kept`` marks one of each group."""
    found = near_duplicates(read(spark, root, "embeddings"))
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"),
                        (F.col("id") == F.col("component")).alias("kept"))
