"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, each set when more than half of the document's
shingle hashes have it set. Two documents link when their fingerprints
differ in few bits.

Candidate pairs come from an inverted index over the fingerprint's eight
bytes by position. Fingerprints that differ in at most ``d`` bits differ in
at most ``d`` bytes, so at least ``8 - d`` bytes agree at their positions.
One byte is shared by far too many fingerprints to list their pairs, so the
index is keyed by every choice of that many positions; a pair's agreeing
bytes are then counted, pairs short of the guaranteed number are dropped and
the rest verified by their bit distance.

Exact copies meet as one fingerprint before any pair is formed. An index
entry with very many fingerprints (a dense cloud of near copies) is linked
without listing pairs: two fingerprints at most ``d`` bits apart have a
common value at most half as far from both, so each is listed under all
values that near, and linked to the least fingerprint listed there.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimweave.functions.joins import growing
from claimweave.llm.common import read, saved, utf8
from claimweave.llm.components import components

SHINGLE_WORDS = 4
MAX_BITS = 4
LISTED_PAIRS = 1024
_SEED = 42
_CHUNK = 1 << 16


def fingerprint(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one text as a signed 64-bit integer; 0 without words."""
    tokens = text.lower().split()  # ASCII letters and ASCII white space only
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(tokens) - words + 1)
    last = ends[min(words, len(tokens)) - 1:]
    tally = np.zeros(64, np.int64)
    for at in range(0, n, _CHUNK):
        spans = zip(starts[at:min(n, at + _CHUNK)].tolist(), last[at:at + _CHUNK].tolist())
        digests = b"".join([xxhash.xxh64_digest(joined[s:e], _SEED) for s, e in spans])
        tally += np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(tally * 2 > n).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 words: int = SHINGLE_WORDS) -> DataFrame:
    """``id, fingerprint`` of every row; a null text counts as empty."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(bytes(t), words) for t in texts], dtype="int64")

    return docs.select(F.col(id_col).alias("id"), of(utf8(F.col(text_col))).alias("fingerprint"))


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _byte_masks(agree: int) -> list[int]:
    """One 64-bit mask for each choice of ``agree`` byte positions."""
    return [_signed(sum(0xFF << (8 * p) for p in chosen)) for chosen in combinations(range(8), agree)]


def _shared_bytes(a: Column, b: Column) -> Column:
    differing = a.bitwiseXOR(b)
    return sum((differing.bitwiseAND(F.lit(m)) == 0).cast("int") for m in _byte_masks(1))


def _clouds(members: DataFrame, max_bits: int) -> DataFrame:
    """Links within index entries that hold many fingerprints, without listing pairs."""
    near = (max_bits + 1) // 2

    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        flips: dict[int, np.ndarray] = {}
        for batch in batches:
            for mask, rows in batch.groupby("mask"):
                if mask not in flips:
                    free = [b for b in range(64) if not (int(mask) >> b) & 1]
                    flips[mask] = np.array([_signed(sum(1 << b for b in chosen)) for n in range(near + 1)
                                            for chosen in combinations(free, n)], np.int64)
                values = rows["fp"].to_numpy()
                for at in range(0, len(values), 256):
                    part = values[at:at + 256]
                    centres = (part[:, None] ^ flips[mask][None, :]).ravel()
                    yield pd.DataFrame({"mask": mask, "centre": centres, "fp": part.repeat(len(flips[mask]))})

    around = members.select("mask", "fp").mapInPandas(listed, "mask long, centre long, fp long")
    least = around.groupBy("mask", "centre").agg(F.min("fp").alias("b"), F.max("fp").alias("_top")).where("b < _top")
    return around.join(growing(least), ["mask", "centre"]).where("fp <> b").select(F.col("fp").alias("a"), "b").distinct()


def near_links(values: DataFrame, max_bits: int = MAX_BITS, listed_pairs: int = LISTED_PAIRS) -> DataFrame:
    """Links ``a, b`` that connect all distinct values of ``fp`` within ``max_bits``.

    Every link joins values at most ``max_bits`` apart when ``max_bits`` is
    even, and any two such values are connected by links. ``listed_pairs``
    is the size of an index entry from which links replace pairs; it changes
    the work, never the components.
    """
    if not 0 < max_bits < 8 or max_bits % 2:
        raise ValueError("max_bits must be 2, 4 or 6")
    agree = 8 - max_bits
    masks = F.array(*[F.lit(m) for m in _byte_masks(agree)])
    index = values.select("fp", F.explode(masks).alias("mask")).select(
        "mask", F.col("fp").bitwiseAND(F.col("mask")).alias("bytes"), "fp")
    shared = index.groupBy("mask", "bytes").agg(F.count("*").alias("n")).where("n > 1")
    members = saved(index.join(growing(shared), ["mask", "bytes"]), "fingerprint-index")
    listed = members.where(F.col("n") <= listed_pairs).drop("n")
    other = listed.withColumnRenamed("fp", "other")
    pairs = listed.join(growing(other), ["mask", "bytes"]).where("fp > other")
    found = pairs.where(
        (_shared_bytes(F.col("fp"), F.col("other")) >= agree)
        & (F.bit_count(F.col("fp").bitwiseXOR(F.col("other"))) <= max_bits)
    ).select(F.col("fp").alias("a"), F.col("other").alias("b"))
    return found.unionByName(_clouds(members.where(F.col("n") > listed_pairs), max_bits))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``id, fingerprint, component`` for every row of ``docs``.

    ``component`` is the smallest id reachable by links, itself included.
    Texts without words have fingerprint 0 and link like any other; a null
    text is an empty one. Rows that repeat an id are all returned. A row
    with a null id gets the component its fingerprint belongs to. An empty
    table gives an empty result. Other columns of ``docs`` are not read.
    """
    marked = saved(fingerprints(docs, id_col, text_col, words), "fingerprints")
    values = marked.groupBy(F.col("fingerprint").alias("fp")).agg(F.min("id").alias("first"))
    groups = components(near_links(values.select("fp"), max_bits)).withColumnRenamed("node", "fp")
    grouped = values.join(growing(groups), "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    least = grouped.groupBy("component").agg(F.min("first").alias("least"))
    by_value = grouped.join(growing(least), "component").select(F.col("fp").alias("fingerprint"), F.col("least").alias("component"))
    return marked.join(growing(by_value), "fingerprint").select("id", "fingerprint", "component")


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents: ``doc_id, fingerprint, component_id``."""
    found = near_duplicates(read(spark, root, "documents"))
    return found.select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with only the document of smallest ``doc_id`` of each near-duplicate group.

    Rows that repeat that id are reduced to one. Documents without an id can't
    be told apart, so all of them stay.
    """
    found = near_duplicates(docs.where("doc_id is not null"))
    ids = saved(found.where("id = component").groupBy(F.col("id").alias("doc_id")).agg(F.count("*").alias("rows")), "kept-ids")
    once = docs.join(growing(ids.where("rows = 1")), "doc_id", "left_semi")
    repeated = docs.join(ids.where("rows > 1"), "doc_id", "left_semi").dropDuplicates(["doc_id"])  # shuffles these rows only
    return once.unionByName(repeated).unionByName(docs.where("doc_id is null"))
