"""Documents that hold text of a benchmark, in any order.

Each document is tiled with each benchmark item it shares a run of words
with: the longest common stretches are marked first and never overlap, until
only stretches shorter than ``min_match`` words remain (greedy string
tiling). The share of the item's words under tiles is its coverage; a
document whose coverage reaches the threshold holds the item, even when its
sentences were moved about.

The benchmark is the query set. It is read in blocks of bounded size, each
sent to all tasks, so a benchmark of any size works and documents are never
shuffled.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimweave.llm.common import read, saved, size_blocks

MIN_MATCH = 5
COVERAGE = 0.5
BLOCK_BYTES = 8 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_SPLIT = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def words(text: str | None) -> list[bytes]:
    """Lower-case words of a text, cut at ASCII punctuation and white space."""
    return (text or "").lower().encode("utf-8", "replace").translate(_SPLIT).split()


def rolling_hashes(ids: np.ndarray, length: int) -> np.ndarray:
    """The Karp-Rabin hash of every run of ``length`` word ids."""
    total = np.zeros(max(0, len(ids) - length + 1), np.uint64)
    for j in range(length):
        total = total * _BASE + ids[j:j + len(total)].astype(np.uint64)
    return total


def tile(seeds: list[tuple[int, int]], length: int, min_match: int) -> list[tuple[int, int, int]]:
    """Non-overlapping tiles ``(document position, item position, words)``.

    ``seeds`` are the pairs of positions where runs of ``length`` words are
    equal. Neighbouring seeds join into maximal matches; the longest match is
    marked first, and what a mark leaves of other matches competes again.
    """
    diagonals = defaultdict(list)
    for d, i in seeds:
        diagonals[d - i].append(d)
    waiting = []
    for shift, starts in diagonals.items():
        starts.sort()
        first = before = starts[0]
        for at in [*starts[1:], None]:
            if at is None or at > before + 1:
                heapq.heappush(waiting, (-(before - first + length), first, first - shift))
                first = at
            before = at
    in_doc, in_item, tiles = set(), set(), []
    while waiting:
        size, d, i = heapq.heappop(waiting)
        free = [k for k in range(-size) if d + k not in in_doc and i + k not in in_item]
        if len(free) == -size:
            tiles.append((d, i, -size))
            in_doc.update(range(d, d - size))
            in_item.update(range(i, i - size))
            continue
        start = 0
        for k in range(1, len(free) + 1):
            if k == len(free) or free[k] != free[k - 1] + 1:
                if k - start >= min_match:
                    heapq.heappush(waiting, (-(k - start), d + free[start], i + free[start]))
                start = k
    return tiles


class BenchmarkBlock:
    """Some benchmark items, indexed by their runs of ``min_match`` words."""

    def __init__(self, items: list[tuple[int, str | None]], min_match: int):
        self.min_match = min_match
        self.vocabulary: dict[bytes, int] = {}
        self.items = []
        self.seeds = defaultdict(list)
        for item_id, text in items:
            ids = np.array([self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words(text)], np.int64)
            for at, h in enumerate(rolling_hashes(ids, min_match).tolist()):
                self.seeds[h].append((len(self.items), at))
            self.items.append((item_id, ids))
        self.hashes = np.array(sorted(self.seeds), np.uint64)

    def matches(self, text: str | None) -> Iterator[tuple[int, int, int, int]]:
        """``item id, tiles, covered words, words of the item`` for items that share a run."""
        found = words(text)
        if len(found) < self.min_match or not len(self.hashes):
            return
        ids = np.fromiter(map(self.vocabulary.get, found, repeat(0)), np.int64, len(found))
        gaps = np.concatenate([[0], np.cumsum(ids == 0)])
        whole = np.nonzero(gaps[self.min_match:] == gaps[:-self.min_match])[0]
        if not len(whole):
            return
        hashes = rolling_hashes(ids, self.min_match)[whole]
        near = self.hashes[np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)]
        shared = defaultdict(list)
        for at, h in zip(whole[near == hashes].tolist(), hashes[near == hashes].tolist()):
            run = ids[at:at + self.min_match]
            for item, start in self.seeds[h]:
                if np.array_equal(run, self.items[item][1][start:start + self.min_match]):
                    shared[item].append((at, start))
        for item, pairs in shared.items():
            tiles = tile(pairs, self.min_match, self.min_match)
            item_id, item_words = self.items[item]
            yield item_id, len(tiles), sum(t[2] for t in tiles), len(item_words)


def contaminated(docs: DataFrame, benchmark: DataFrame, min_match: int = MIN_MATCH, coverage: float = COVERAGE,
                 block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``doc_id, item_id, tiles, covered_words, item_words, coverage`` of documents that hold an item.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and
    ``text``; other columns are not read. Null texts are empty. Items of
    fewer than ``min_match`` words match nothing. Repeated rows of either
    table give repeated results. An empty benchmark gives an empty result.
    ``block_bytes`` bounds the benchmark text sent to the tasks at once.
    """
    spark = docs.sparkSession
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 16
    blocks = size_blocks(benchmark, size, block_bytes)
    found = []
    for n in range(blocks):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == n)
        block = BenchmarkBlock([tuple(r) for r in rows.select("item_id", "text").collect()], min_match)
        shared = spark.sparkContext.broadcast(block)

        def match(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            for batch in batches:
                rows = [(doc_id, *m) for doc_id, text in zip(batch["doc_id"], batch["text"])
                        for m in shared.value.matches(text) if m[2] >= coverage * m[3]]
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "tiles", "covered_words", "item_words"])

        found.append(docs.select("doc_id", "text").mapInPandas(
            match, "doc_id long, item_id long, tiles int, covered_words int, item_words int"))
    return reduce(DataFrame.unionByName, found).withColumn("coverage", F.col("covered_words") / F.col("item_words"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and its coverage."""
    return contaminated(read(spark, root, "documents"), read(spark, root, "benchmark"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    held = saved(contaminated(docs, benchmark).select("doc_id").distinct(), "contaminated")
    return docs.join(held, "doc_id", "left_anti").select(*docs.columns)
