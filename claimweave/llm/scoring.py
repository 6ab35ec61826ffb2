"""Language-model scores of documents.

A small causal self-attention model reads a text as all its subword ids.
Subwords map to symbols: frequent ones have their own, the others share one
with subwords of like company. The model gives the probability of the next
symbol, and corpus counts that of the subword within its symbol. Texts are
scored in overlapping windows: each subword once, in the second half of a
window, with the half before it as context (fewer subwords only at a text's
start).

How often a subword follows the one or two before it, counted over the corpus,
sharpens this: what the counts leave open is shared out as the attention model
says. Workers hold the counts met most often; the others are joined. Every step is a distribution over all subwords, so a whole text has a
probability.

Beside it stands a plain unigram score over words. All counts, the grouping of
rare subwords and the attention weights come from the whole of the training
documents.
"""

from __future__ import annotations

import json
import re
from array import array
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from claimweave.functions.joins import growing
from claimweave.llm.bpe import read_vocabulary
from claimweave.llm.common import read, saved, utf8

FREQUENT_WORDS = 1 << 16
SYMBOLS = 64
SHARED_SYMBOLS = 16
HALF = 32  # subwords scored per window, and subwords of context before them
WIDTH = 16
SIDES = 24  # numbers that describe the company of a subword
STEP = 64  # windows of one training step
ROUNDS = 4
TRAINER_WINDOWS = 40_000  # windows a partition trains on, if the corpus has as many
BATCH = 32  # windows scored at once; so few stay in the processor's cache
CACHED_WORDS = 200_000  # encoded words that a worker remembers
LONGEST_CACHED = 64  # letters
CHUNK_BYTES = 1 << 19  # texts encoded at once
COUNTED_IDS = 1 << 20  # subwords whose successions are counted at once
ID_BITS = 20  # room for a subword id; three fit a long
SUCCESSIONS = 1 << 22  # successions that a worker holds; it changes the work, never the scores
END = b""  # no word is empty, so the empty one marks a text's end


class Encoder:
    """Whole texts as subword ids; words met before are looked up."""

    def __init__(self, spec: str):
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        tokens = json.loads(spec)
        vocabulary = tokens["model"]["vocab"]
        self.special = [t["content"] for t in tokens["added_tokens"]]
        self.opening = np.zeros(max([*vocabulary.values(), *(t["id"] for t in tokens["added_tokens"])]) + 1, bool)
        self.opening[[i for t, i in vocabulary.items() if t.startswith("\u0120")]] = True  # subwords that start with a space
        self.spaces = re.compile(r"\s\s")
        self.words: dict[str, bytes] = {"": b""}

    def joined(self, text: str) -> bool:
        """Whether subwords may reach across the spaces between words."""
        return text[-1:].isspace() or bool(self.spaces.search(text)) or any(t in text for t in self.special)

    def learn(self, words: list[str]) -> None:
        """Remember the ids of words, each with a space before it; many are encoded as one text."""
        runs = [words[i:i + 1000] for i in range(0, len(words), 1000)]
        for run, found in zip(runs, self.tokenizer.encode_batch_fast([" " + " ".join(r) for r in runs], add_special_tokens=False)):
            ids = np.array(found.ids, np.int32)
            cuts = [*(4 * np.nonzero(self.opening[ids])[0]).tolist(), 4 * len(ids)]
            ids = ids.tobytes()
            self.words.update((w, ids[a:b]) for w, a, b in zip(run, cuts, cuts[1:]))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as 32-bit numbers."""
        whole = [self.joined(t) for t in texts]
        first = [t if w else t.split(" ", 1)[0] for t, w in zip(texts, whole)]  # no space comes before these
        rest = pa.array(["" if w else t[len(f):] for t, f, w in zip(texts, first, whole)], pa.large_string())
        words = pc.split_pattern(rest, " ")
        coded = words.values.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.words) > CACHED_WORDS:
            self.words = {"": b""}
        new = [w for w in distinct if w not in self.words]
        self.learn(new)
        known = [self.words[w] for w in distinct]
        for word in new:
            if len(word) > LONGEST_CACHED:
                del self.words[word]
        sizes = np.fromiter(map(len, known), np.int64, len(known)) // 4
        at = coded.indices.to_numpy()
        ends = np.cumsum(sizes[at])
        moved = (np.cumsum(sizes) - sizes)[at] - (ends - sizes[at])
        ids = np.frombuffer(b"".join(known), np.int32)[np.repeat(moved, sizes[at]) + np.arange(ends[-1] if len(ends) else 0)]
        cuts = np.concatenate([[0], ends])[words.offsets.to_numpy()].tolist()
        starts = self.tokenizer.encode_batch_fast(first, add_special_tokens=False)
        return [array("i", f.ids).tobytes() + ids[a:b].tobytes() for f, a, b in zip(starts, cuts, cuts[1:])]


@lru_cache(maxsize=1)
def _encoder(spec: str) -> Encoder:
    """One encoder per worker process."""
    return Encoder(spec)


def _chunks(sizes: pd.Series, limit: int) -> np.ndarray:
    """Numbers that part rows into runs of about ``limit`` in total size."""
    return (np.cumsum(sizes.to_numpy(np.int64)) // limit).astype(np.int64)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 1


def windows(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The windows over texts laid end to end, one row each.

    Returns the positions each window reads, which of them lie before the
    text's start, and which of its second half lie within the text.
    """
    blocks = -(-lengths // HALF)
    text = np.repeat(np.arange(len(lengths)), blocks)
    first = (np.arange(len(text)) - np.repeat(np.cumsum(blocks) - blocks, blocks)) * HALF
    within = first[:, None] + np.arange(-HALF, HALF)[None, :]
    start = (np.cumsum(lengths) - lengths)[text]
    inside = (within >= 0) & (within < lengths[text][:, None])
    return np.where(inside, start[:, None] + within, 0), within < 0, inside[:, HALF:]


# Added to attention scores: hides from each subword of a window's second half what comes after it.
_HIDDEN = np.float32(-1e9)
_LATER = np.where(np.arange(2 * HALF)[None, :] > np.arange(HALF, 2 * HALF)[:, None], _HIDDEN, np.float32(0))


_SCALE = np.float32(1 / np.sqrt(WIDTH))
_BOUND = np.float32(60)  # scores are kept within, so that their exponentials and sums stay finite


def softmax_terms(scores: np.ndarray, hidden: np.ndarray | None = None) -> None:
    """Turn scores into their exponentials, in place."""
    np.clip(scores, -_BOUND, _BOUND, out=scores)
    if hidden is not None:
        scores += hidden
    np.exp(scores, out=scores)


@dataclass
class AttentionModel:
    """One layer of causal self-attention with a residual and a softmax over symbols."""

    weights: dict[str, np.ndarray]
    end: int  # the symbol that marks the start and the end of a text

    def attend(self, x: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, ...]:
        """Queries of the second half of each window over all of it."""
        w = self.weights
        q, k, v = x[:, HALF:] @ w["q"], x @ w["k"], x @ w["v"]
        a = (q * _SCALE) @ k.transpose(0, 2, 1)
        softmax_terms(a, _LATER + (before * _HIDDEN)[:, None, :] if before.any() else _LATER)
        a /= (a @ np.ones(2 * HALF, np.float32))[..., None]
        return q, k, v, a, a @ v

    def log_probabilities(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The natural logarithm of each symbol's probability; every text ends with ``end``."""
        w = self.weights
        seen = np.concatenate([[self.end], symbols[:-1]])  # a text's first subword follows the end of the one before
        at, before, scored = windows(lengths)
        found = np.zeros(len(symbols), np.float32)
        for lo in range(0, len(at), BATCH):
            rows, new = at[lo:lo + BATCH], scored[lo:lo + BATCH]
            x = w["embed"].take(seen.take(rows), axis=0)
            x += w["place"]
            logits = (x[:, HALF:] + self.attend(x, before[lo:lo + BATCH])[4] @ w["o"]) @ w["out"]
            logits += w["bias"]
            softmax_terms(logits)
            aim = rows[:, HALF:]
            picked = np.take_along_axis(logits, symbols.take(aim)[..., None], axis=2)[..., 0]
            found[aim[new]] = np.log(picked / (logits @ np.ones(SYMBOLS, np.float32)))[new]
        return found


def first_weights(shares: np.ndarray) -> dict[str, np.ndarray]:
    """Weights to start from: they give each symbol its share of the corpus."""
    rng = np.random.default_rng(11)
    draw = lambda *shape: (rng.normal(0, 0.1, shape)).astype(np.float32)
    return {"embed": draw(SYMBOLS, WIDTH), "place": draw(2 * HALF, WIDTH), "out": np.zeros((WIDTH, SYMBOLS), np.float32),
            "bias": np.log(shares).astype(np.float32), **{name: draw(WIDTH, WIDTH) for name in "qkvo"}}


def fit(model: AttentionModel, batches: Iterable[tuple[np.ndarray, np.ndarray]], passes: int = 1, rate: float = 5e-3) -> int:
    """Adam steps on all windows of the texts, gradients written out; returns the number of windows.

    A batch is the symbols of texts laid end to end, each with ``end`` last,
    and the lengths of the texts. Its windows are gone over ``passes`` times.
    """
    rng = np.random.default_rng(11)
    w, total, step = model.weights, 0, 0
    first, second = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    crossed = lambda a, b: (a.transpose(0, 2, 1) @ b).sum(axis=0)
    for stream, lengths in batches:
        before_stream = np.concatenate([[model.end], stream[:-1]])
        at, before, scored = windows(lengths)
        total += len(at)
        order = np.concatenate([rng.permutation(len(at)) for _ in range(passes)])
        for lo in range(0, len(order), STEP):
            chosen = order[lo:lo + STEP]
            step += 1
            seen, aim, new = before_stream[at[chosen]], stream[at[chosen][:, HALF:]], scored[chosen]
            x = w["embed"].take(seen, axis=0)
            x += w["place"]
            q, k, v, a, av = model.attend(x, before[chosen])
            y = x[:, HALF:] + av @ w["o"]
            p = y @ w["out"]
            p += w["bias"]
            softmax_terms(p)
            share = (new / np.float32(new.sum())).astype(np.float32)
            p *= (share / (p @ np.ones(SYMBOLS, np.float32)))[..., None]
            p.reshape(-1, SYMBOLS)[np.arange(aim.size), aim.ravel()] -= share.ravel()
            dy = p @ w["out"].T
            dav = dy @ w["o"].T
            ds = dav @ v.transpose(0, 2, 1)
            ds -= (dav * av).sum(axis=2, keepdims=True)
            ds *= a
            dq, dk, dv = ds @ (k * _SCALE), ds.transpose(0, 2, 1) @ (q * _SCALE), a.transpose(0, 2, 1) @ dav
            dx = dk @ w["k"].T + dv @ w["v"].T
            dx[:, HALF:] += dy + dq @ w["q"].T
            cells = (seen.ravel()[:, None] * WIDTH + np.arange(WIDTH)).ravel()
            grads = {"out": crossed(y, p), "bias": p.sum(axis=(0, 1)), "o": crossed(av, dy), "place": dx.sum(axis=0),
                     "q": crossed(x[:, HALF:], dq), "k": crossed(x, dk), "v": crossed(x, dv),
                     "embed": np.bincount(cells, dx.ravel(), SYMBOLS * WIDTH).reshape(SYMBOLS, WIDTH).astype(np.float32)}
            for name, g in grads.items():
                first[name] = np.float32(0.9) * first[name] + np.float32(0.1) * g
                second[name] = np.float32(0.99) * second[name] + np.float32(0.01) * g * g
                w[name] = w[name] - np.float32(rate / (1 - 0.9**step)) * first[name] / (
                    np.sqrt(second[name] / np.float32(1 - 0.99**step)) + np.float32(1e-8))
    return total


def train_model(train: DataFrame, symbol_of: np.ndarray, counts: np.ndarray, shares: np.ndarray) -> AttentionModel:
    """The model fitted on the subwords ``ids`` of all rows of ``train``.

    The texts are dealt into rounds. In a round every partition goes on from
    the same weights with its own texts, and the weights they reach are
    averaged by the number of windows. The partitioning of the rows has a small influence on the weights.
    """
    model = AttentionModel(first_weights(shares), int(symbol_of[-1]))
    expected = int(counts.sum()) // HALF + int(counts[-1])
    symbols = train.sparkSession.sparkContext.broadcast(symbol_of)
    for turn in range(ROUNDS):
        start, rate = model, 5e-3 * (1 - turn / ROUNDS)

        def trained(batches: Iterator[pd.DataFrame], start: AttentionModel = start, rate: float = rate) -> Iterator[pd.DataFrame]:
            own = AttentionModel(dict(start.weights), start.end)
            seen = fit(own, ((symbols.value[np.frombuffer(b"".join(part["ids"]), np.int32)], np.array([len(i) // 4 for i in part["ids"]]))
                             for batch in batches for part in (batch.iloc[i:i + 1024] for i in range(0, len(batch), 1024))), rate=rate)
            if seen:
                reached = np.concatenate([[1.0], *(w.ravel() for w in own.weights.values())]) * seen
                yield pd.DataFrame({"at": np.arange(len(reached)), "value": reached})

        texts = train.where(F.pmod(F.xxhash64("row"), F.lit(ROUNDS)) == turn).select("ids").coalesce(max(1, expected // TRAINER_WINDOWS))
        sums = texts.mapInPandas(trained, "at int, value double").groupBy("at").agg(F.sum("value").alias("value")).collect()  # one row per weight
        if sums:
            total = np.zeros(len(sums))
            total[[r["at"] for r in sums]] = [r["value"] for r in sums]
            cuts = np.cumsum([w.size for w in start.weights.values()])[:-1]
            parts = np.split((total[1:] / total[0]).astype(np.float32), cuts)
            model = AttentionModel({k: p.reshape(w.shape) for (k, w), p in zip(start.weights.items(), parts)}, start.end)
    return model


def group_subwords(train: DataFrame, counts: np.ndarray) -> np.ndarray:
    """The symbol of each subword id.

    The most frequent ids have their own. The others are grouped by the
    frequent ids of all the training texts they stand in (k-means by cosine,
    in ``SIDES`` random directions); ids that no training text holds share the
    last symbol.
    """
    own = SYMBOLS - SHARED_SYMBOLS
    symbol_of = np.full(len(counts), SYMBOLS - 1)
    frequent = np.argsort(-counts, kind="stable")[:own]
    symbol_of[frequent] = np.arange(own)
    usual = (counts[frequent] + 0.5) / (counts.sum() + 0.5 * len(counts))
    sides = np.random.default_rng(7).normal(size=(own, SIDES))
    shared = train.sparkSession.sparkContext.broadcast(symbol_of)
    columns = [f"c{i}" for i in range(SIDES)]

    def company(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        symbol_of = shared.value
        found = np.zeros((len(symbol_of), SIDES), np.int64)  # whole numbers: their sums depend on no order
        for batch in batches:
            for ids in batch["ids"]:
                ids = np.frombuffer(ids, np.int32)
                near = np.bincount(symbol_of[ids], minlength=SYMBOLS)[:own] / len(ids)
                near = (near - usual) / np.sqrt(usual) @ sides
                found[np.unique(ids)] += np.rint(near * (1024 / max(np.linalg.norm(near), 1e-9))).astype(np.int64)
        used = np.nonzero(found.any(axis=1) & (symbol_of == SYMBOLS - 1))[0]
        yield pd.DataFrame(found[used], columns=columns).assign(id=used)

    sums = train.select("ids").mapInPandas(company, ", ".join(f"{c} long" for c in columns) + ", id int").groupBy("id").agg(
        *[F.sum(c).alias(c) for c in columns]).orderBy("id").collect()  # at most one row per vocabulary entry
    if not sums:
        return symbol_of
    unit = lambda m: m / np.maximum(np.linalg.norm(m, axis=1, keepdims=True), 1e-9)
    profile = np.array(sums, float)
    rare, profile = profile[:, 0].astype(int), unit(profile[:, 1:])
    centres = profile[np.random.default_rng(7).integers(0, len(rare), SHARED_SYMBOLS - 1)]
    for _ in range(10):
        group = (profile @ centres.T).argmax(axis=1)
        centres = unit(np.eye(SHARED_SYMBOLS - 1)[group].T @ profile)
    symbol_of = symbol_of.copy()
    symbol_of[rare] = own + group
    return symbol_of


def successions(ids: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """For each subword its succession after one subword, and after two.

    A succession is a number made of the ids, the context in the upper bits.
    Nothing before a text's start counts: there, ``end`` stands for it.
    """
    last = np.concatenate([[end], ids[:-1]]).astype(np.int64)
    before = np.concatenate([[end], last[:-1]])
    before[last == end] = end
    short = last << ID_BITS | ids
    return short, (before + 1) << 2 * ID_BITS | short


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each number stands in sorted ``keys``, and whether it does."""
    at = np.searchsorted(keys, wanted)
    return at, keys[at] == wanted


@dataclass
class Followers:
    """How often subwords follow others.

    ``contexts`` (one or two subwords) are those of which a worker holds every
    follower, ``sums`` their occurrences and distinct followers.
    ``successions`` and ``counts`` are the followers. Both lists of numbers are
    sorted and end with one that never occurs.
    """

    contexts: np.ndarray
    sums: np.ndarray
    successions: np.ndarray
    counts: np.ndarray
    complete: bool  # whether all contexts are held

    def look_up(self, p: np.ndarray, ids: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Probabilities after one subword, then after two, from those of the attention model.

        Where a context is not held, its step and the later one are still to be
        done: then the second result is false for the first step, the third for either.
        """
        done = np.ones(len(ids), bool)
        steps = []
        for found in successions(ids, end):
            at, held = _find(self.contexts, found >> ID_BITS)
            done = done & held
            total, followers = self.sums[:, at]
            at, seen = _find(self.successions, found)
            p = np.where(done, (self.counts[at] * seen + followers * p) / (total + followers), p)
            steps.append(done)
        return p, *steps

    def sharpen(self, p: np.ndarray, ids: np.ndarray, end: int) -> np.ndarray:
        """Probabilities as far as the held contexts tell."""
        return self.look_up(p, ids, end)[0]


def succession_tables(train: DataFrame, end: int) -> tuple[DataFrame, DataFrame]:
    """``succession, n`` of all successions in the ``ids`` of ``train``, and ``context, total, followers``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, part in batch.groupby(_chunks(batch["ids"].map(len), 4 * COUNTED_IDS)):
                for found in successions(np.frombuffer(b"".join(part["ids"]), np.int32), end):
                    keys, n = np.unique(found, return_counts=True)
                    yield pd.DataFrame({"succession": keys, "n": n})

    counted = saved(train.select("ids").mapInPandas(count, "succession long, n long").groupBy("succession").agg(
        F.sum("n").alias("n")), "successions")
    return counted, saved(counted.groupBy(F.shiftright("succession", ID_BITS).alias("context")).agg(
        F.sum("n").alias("total"), F.count("*").alias("followers")), "contexts")


def held_followers(counted: DataFrame, totals: DataFrame) -> Followers:
    """The contexts met most often for each of their followers, as many as ``SUCCESSIONS`` has room for."""
    level = F.floor(F.log2(F.col("total") / F.col("followers")) * 8)
    sizes = totals.groupBy(level.alias("level")).agg(F.sum("followers").alias("rows")).orderBy(F.desc("level")).collect()
    room, least = SUCCESSIONS, 1 << 30
    for r in sizes:
        room -= r.rows
        if room < 0:
            break
        least = r.level
    if room < 0:
        totals = totals.where(level >= least)
        counted = counted.join(growing(totals.select("context")), F.shiftright("succession", ID_BITS) == F.col("context"), "left_semi")
    contexts, pairs = totals.orderBy("context").toArrow(), counted.orderBy("succession").toArrow()
    listed = lambda t, name, last, kind: np.append(t[name].to_numpy(), last).astype(kind)
    never = np.iinfo(np.int64).max
    return Followers(listed(contexts, "context", never, np.int64),
                     np.stack([listed(contexts, name, 1, np.float32) for name in ("total", "followers")]),
                     listed(pairs, "succession", never, np.int64), listed(pairs, "n", 0, np.float32), room >= 0)


def count_followers(train: DataFrame, end: int) -> Followers:
    """Successions in the ``ids`` of all rows of ``train``, as far as a worker holds them."""
    return held_followers(*succession_tables(train, end))


def sharpen_rest(rest: DataFrame, counted: DataFrame, totals: DataFrame) -> DataFrame:
    """``row, logs``: the log10 probabilities of the subwords whose contexts no worker holds.

    ``rest`` has a ``row`` for each, its successions ``short`` and ``long`` and
    the probability ``p`` so far. A negative succession stands for a step already done.
    """
    for step in ("short", "long"):
        rest = rest.withColumn("context", F.shiftright(step, ID_BITS)).join(
            growing(counted.withColumnRenamed("succession", step)), step, "left").join(growing(totals), "context", "left")
        sharper = (F.coalesce("n", F.lit(0)) + F.col("followers") * F.col("p")) / (F.col("total") + F.col("followers"))
        rest = rest.select("row", "long", F.coalesce(sharper, "p").alias("p"))
    return rest.groupBy("row").agg(F.sum(F.log10("p")).alias("rest_logs"))


def score(docs: DataFrame, spec: str) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` for every row.

    ``docs`` has ``doc_id`` and ``text``; a null text is empty, a null id
    counts as training. Repeated rows are all counted and all returned.
    ``score`` is the log10 probability of all subwords of the text and its
    end. The base score is over words, lower-cased A-Z and cut at ASCII white
    space, and one end per text, with add-one-half counts of the training
    texts; all unseen words share one count. ``n_tokens``, ``n_known`` and
    ``train_tokens`` count such words. Without training documents both models
    are uniform.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", utf8(F.col("text")).alias("text"), F.coalesce(held_out(), F.lit(False)).alias("held_out"))
    shared_spec = spark.sparkContext.broadcast(spec)
    tokens = json.loads(spec)
    end = max([*tokens["model"]["vocab"].values(), *(t["id"] for t in tokens["added_tokens"])]) + 1  # marks the end of a text

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, last = _encoder(shared_spec.value), array("i", [end]).tobytes()
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            for _, part in batch.groupby(_chunks(batch["text"].map(len), CHUNK_BYTES)):
                found = encoder.encode([bytes(t).decode("utf-8", "replace") for t in part["text"]])
                yield part.assign(row=np.arange(row, row + len(part)), ids=[ids + last for ids in found])
                row += len(part)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        subwords = np.zeros(end + 1, np.int64)
        for batch in batches:
            words = Counter()
            for text in batch["text"]:
                words.update(bytes(text).lower().split())
            words[END] += len(batch)
            subwords += np.bincount(np.frombuffer(b"".join(batch["ids"]), np.int32), minlength=end + 1)
            yield pd.DataFrame({"word": list(words), "id": None, "n": list(words.values())})
        used = np.nonzero(subwords)[0]
        yield pd.DataFrame({"word": None, "id": used, "n": subwords[used]})

    encoded = saved(docs.mapInPandas(encode, "row long, doc_id long, held_out boolean, text binary, ids binary"), "subwords")
    train = encoded.where(~F.col("held_out"))
    counted = saved(train.select("text", "ids").mapInPandas(count, "word binary, id int, n long").groupBy("word", "id").agg(
        F.sum("n").alias("n")), "token-counts")
    words = counted.where("word is not null").select("word", "n")
    size = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    log_mass = float(np.log10(size.n + 0.5 * (size.v + 1)))
    frequent = words.orderBy(F.col("n").desc(), "word").limit(FREQUENT_WORDS).collect()

    counts = np.zeros(end + 1)
    for r in counted.where("id is not null").select("id", "n").collect():  # at most one row per vocabulary entry
        counts[r.id] = r.n
    symbol_of = group_subwords(train, counts)
    mass = np.bincount(symbol_of, counts + 0.5, SYMBOLS)
    within = (counts + 0.5) / mass[symbol_of]  # of each id among those of its symbol
    shares = np.maximum(mass, 0.5) / np.maximum(mass, 0.5).sum()
    model = train_model(train, symbol_of, counts, shares)
    counted_successions, totals = succession_tables(train, end)
    followers = held_followers(counted_successions, totals)
    shared = spark.sparkContext.broadcast((model, symbol_of, within, followers, {bytes(r.word): float(np.log10(r.n + 0.5)) for r in frequent}))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, symbol_of, within, followers, common = shared.value
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256).to_pandas()
                texts = [[*bytes(t).lower().split(), END] for t in part["text"]]
                lengths = np.array([len(t) for t in texts])
                found = list(chain.from_iterable(texts))
                logs = np.fromiter(map(common.get, found, repeat(np.nan)), float, len(found))
                other = np.nonzero(np.isnan(logs))[0]
                rare = [found[i] for i in other.tolist()]
                logs[other] = 0
                starts = np.cumsum(lengths) - lengths
                cuts = np.searchsorted(other, [*starts, len(found)]).tolist()
                ids = np.frombuffer(b"".join(part["ids"]), np.int32)
                sizes = np.array([len(i) // 4 for i in part["ids"]])
                first = np.cumsum(sizes) - sizes
                p, one, both = followers.look_up(np.exp(model.log_probabilities(symbol_of[ids], sizes)) * within[ids], ids, end)
                rest = np.nonzero(~both)[0] if not followers.complete else np.zeros(0, np.int64)
                short, long = (f[rest] for f in successions(ids, end))
                context = np.log10(p)
                context[rest] = 0
                ends = np.searchsorted(rest, [*first, len(ids)])
                lists = lambda values, kind: pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, kind))
                yield pa.RecordBatch.from_arrays([
                    pa.array(part["row"], pa.int64()), pa.array(batch.column("doc_id").slice(at, 256)), pa.array(part["held_out"], pa.bool_()),
                    pa.array(lengths, pa.int64()), pa.array(lengths - np.diff(cuts), pa.int64()), pa.array(np.add.reduceat(logs, starts)),
                    pa.array(np.add.reduceat(context, first)), pa.array([rare[a:b] for a, b in zip(cuts, cuts[1:])], pa.list_(pa.binary())),
                    lists(np.where(one[rest], -1 - rest, short), pa.int64()), lists(long, pa.int64()), lists(p[rest], pa.float64())],
                    ["row", "doc_id", "held_out", "n_tokens", "known", "logs", "score", "rare", "short", "long", "p"])

    first = saved(encoded.mapInArrow(scored, "row long, doc_id long, held_out boolean, n_tokens long, known long, logs double, score double, "
                                             "rare array<binary>, short array<long>, long array<long>, p array<double>"), "scores")
    rare = first.select("row", F.explode("rare").alias("word")).join(words, "word", "left").groupBy("row").agg(
        F.count("n").alias("more"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("more_logs"))
    score = F.col("score")
    if not followers.complete:
        rest = first.select("row", F.inline(F.arrays_zip("short", "long", "p")))
        first = first.join(growing(sharpen_rest(rest, counted_successions, totals)), "row", "left")
        score = score + F.coalesce("rest_logs", F.lit(0.0))
    return first.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(size.n).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("more_logs", F.lit(0.0)) - F.col("n_tokens") * log_mass).alias("base_score"), score.alias("score"))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Unigram and attention-model scores of every document."""
    return score(read(spark, root, "documents"), read_vocabulary())
