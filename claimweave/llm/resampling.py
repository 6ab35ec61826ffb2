"""Choose documents that resemble a target corpus, by importance resampling.

A text's features are its runs of consecutive words, hashed into buckets by
CRC-32. A bucket's gain says how much more frequent it is in the target texts
than in the documents; a document's weight is the mean gain of its features.
Noise drawn from the document's id turns the highest scores into a sample
without replacement whose chances follow the weights.

Words are found by an Aho-Corasick automaton over the distinct words of a
batch of texts, each bounded by spaces. A word carries its CRC and length, and
so the CRC of a run follows from those of its words without reading the run.
Every text is scanned once; counting and scoring read the saved buckets.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimweave.llm.common import read, saved, utf8

BUCKETS = 10_000
MIN_WORDS = 20
PERCENT = 10
SEED = "2024"
SCANNED_BYTES = 4 << 20  # texts scanned with one automaton

# Letters and digits of ASCII in lower case and all bytes of other characters; anything else parts words.
_WORD_BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def _zero_bytes() -> list[np.ndarray]:
    """Tables that move a CRC-32 on by 1, 2, 4, ... zero bytes, with a row for each byte of the CRC."""
    step = np.array([zlib.crc32(bytes([i ^ 255])) ^ 0xFF000000 for i in range(256)], np.uint32)
    values = np.arange(256, dtype=np.uint32)
    tables = [np.stack([step, *(values << np.uint32(8 * i) for i in range(3))])]
    while len(tables) < 31:
        tables.append(_moved(tables[-1], tables[-1]))
    return tables


def _moved(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return table[0][crc & 255] ^ table[1][crc >> 8 & 255] ^ table[2][crc >> 16 & 255] ^ table[3][crc >> 24]


_ZEROS = _zero_bytes()


def joined_crc(first: np.ndarray, second: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC-32 of two strings in a row from their own; ``length`` is that of the second in bytes."""
    first = first.copy()
    for bit in range(int(length.max(initial=0)).bit_length()):
        on = (length >> bit & 1).astype(bool)
        first[on] = _moved(_ZEROS[bit], first[on])
    return first ^ second


def hashed_runs(texts: list[bytes], longest: int = 1) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The CRC-32 of every run of 1 to ``longest`` words, the text it is in, and each text's number of words."""
    whole = b" " + b" ".join(t.translate(_WORD_BYTES) for t in texts) + b" "
    starts = np.cumsum([1, *(len(t) + 1 for t in texts)])
    words = sorted(set(whole.split()))
    if not words:
        return np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(len(texts), np.int64)
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for i, word in enumerate(words):
        automaton.add_word(f" {word.decode('latin-1')} ", i)  # one character for each byte
    automaton.make_automaton()
    ends, at = np.fromiter(chain.from_iterable(automaton.iter(whole.decode("latin-1"))), np.int64).reshape(-1, 2).T
    text = np.searchsorted(starts, ends, "right") - 1
    run = np.array([zlib.crc32(w) for w in words], np.uint32)[at]
    crcs, owners = [run], [text]
    if longest > 1:
        spaced = np.array([zlib.crc32(b" " + w) for w in words], np.uint32)[at]
        length = np.array([len(w) + 1 for w in words])[at]
    for more in range(1, longest):
        run = joined_crc(run[:-1], spaced[more:], length[more:])
        within = text[:-more] == text[more:]
        crcs.append(run[within])
        owners.append(text[:-more][within])
    return np.concatenate(crcs), np.concatenate(owners), np.bincount(text, minlength=len(texts))


def hashed_texts(docs: DataFrame, buckets: int, longest: int) -> DataFrame:
    """``id, n_words, buckets`` of rows ``id, text``: the bucket of each feature, packed into bytes."""
    size = np.min_scalar_type(buckets - 1)

    def scanned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            group = np.cumsum(batch["text"].map(len)) // SCANNED_BYTES
            for _, part in batch.groupby(group):
                crcs, text, words = hashed_runs(part["text"].tolist(), longest)
                order = np.argsort(text, kind="stable")
                packed = (crcs[order] % buckets).astype(size)
                cuts = np.searchsorted(text[order], np.arange(len(part) + 1))
                yield pd.DataFrame({"id": part["id"].array, "n_words": words,
                                    "buckets": [packed[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]})

    schema = f"id {dict(docs.dtypes)['id']}, n_words long, buckets binary"
    return saved(docs.select("id", utf8(F.col("text")).alias("text")).mapInPandas(scanned, schema), "word-buckets")


def bucket_counts(hashed: DataFrame, buckets: int) -> np.ndarray:
    """How many features fall into each bucket."""
    size = np.min_scalar_type(buckets - 1)

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for packed in batch["buckets"]:
                total += np.bincount(np.frombuffer(packed, size), minlength=buckets)
        yield pd.DataFrame({"bucket": np.nonzero(total)[0], "n": total[total > 0]})

    total = np.zeros(buckets, np.int64)
    for row in hashed.select("buckets").mapInPandas(counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[row.bucket] = row.n  # at most one row per bucket
    return total


def resample(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text", longest: int = 1,
             buckets: int = BUCKETS, min_words: int = MIN_WORDS, percent: int = PERCENT, seed: str = SEED) -> DataFrame:
    """``id, n_features, weight, score, rank`` for every row of ``docs``.

    ``target`` holds the texts to resemble, in ``text_col`` too. Gains and
    weights are in thousandths of a natural logarithm, rounded down. Of the
    documents with at least ``min_words`` words, ``percent`` of a hundred are
    drawn; ``rank`` counts them from the best score on (ties: the smaller id
    first) and is null for all others.

    Null texts are empty, and a text without words weighs 0. Repeated rows are
    counted, scored and drawn one by one. A null id is hashed as an empty one.
    Without target texts frequent words weigh less than rare ones; an empty
    table gives an empty result. Other columns are not read.
    """
    spark = docs.sparkSession
    hashed = hashed_texts(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), buckets, longest)
    have = bucket_counts(hashed, buckets)
    want = bucket_counts(hashed_texts(target.select(F.lit(0).alias("id"), F.col(text_col).alias("text")), buckets, longest), buckets)
    all_have, all_want = int(have.sum()) + buckets, int(want.sum()) + buckets
    gains = spark.sparkContext.broadcast(np.array([
        math.floor(1000 * math.log((t + 1) * all_have / ((s + 1) * all_want))) for s, t in zip(have.tolist(), want.tolist())]))

    @F.pandas_udf("n_features long, weight long")
    def weighed(packed: pd.Series) -> pd.DataFrame:
        size, value = np.min_scalar_type(buckets - 1), gains.value
        found = [value[np.frombuffer(p, size)] for p in packed]
        return pd.DataFrame({"n_features": [len(f) for f in found], "weight": [int(f.sum()) // max(1, len(f)) for f in found]})

    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((drawn.cast("long") + 0.5) / 4294967296)))
    scored = hashed.select("id", weighed("buckets").alias("w"), (F.col("n_words") >= min_words).alias("eligible")).select(
        "id", "w.*", (F.col("w.weight") + noise).alias("score"), "eligible")
    # Numbers that grow along the sort: the partition, then the row within it.
    placed = saved(scored.orderBy(F.col("eligible").desc(), F.col("score").desc(), "id").withColumn(
        "place", F.monotonically_increasing_id()), "resampled")
    sizes = placed.groupBy(F.shiftright("place", 33).alias("part")).agg(F.count("*").alias("n"), F.count_if("eligible").alias("eligible")).orderBy("part").collect()
    take = sum(r.eligible for r in sizes) * percent // 100
    before = np.cumsum([0, *(r.n for r in sizes)]).tolist()
    starts = spark.createDataFrame([(r.part, b) for r, b in zip(sizes, before)], "part long, before long")  # one row per partition
    rank = F.col("place").bitwiseAND((1 << 33) - 1) + F.col("before") + 1
    return placed.withColumn("part", F.shiftright("place", 33)).join(starts, "part", "left").select(
        "id", "n_features", "weight", "score", F.when(rank <= take, rank).alias("rank"))


def resampled_documents(spark: SparkSession, root: str) -> DataFrame:
    """Weight, score and rank of every document when drawing those that resemble the benchmark texts."""
    return resample(read(spark, root, "documents"), read(spark, root, "benchmark")).withColumnRenamed("id", "doc_id")
