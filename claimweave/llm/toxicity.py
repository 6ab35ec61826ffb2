"""Toxicity by ordinal regression over sparse word features.

A document's features are the words it holds and the first few bytes of each
word, so that unseen forms of a known stem count too. Severity runs over
ordered grades. One weight vector serves all thresholds between grades
(a cumulative-link model): ``P(grade >= k) = sigmoid(w.x - t_k)``. The
expected severity is the sum of these probabilities.

The model is fitted on a bounded sample of labelled documents
(``sample_rows``) and applied to every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimweave.llm.common import read, saved

SAMPLE_ROWS = 10_000
MAX_FEATURES = 1_000
MIN_DOCS = 5
STEMS = (4, 5)
GRADES = 3

_SPLIT = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def words(text: str | None) -> set[str]:
    """Distinct lower-case words of a text, cut at ASCII punctuation and white space."""
    return set((text or "").lower().encode("utf-8", "replace").translate(_SPLIT).decode("utf-8").split())


def features(text: str | None) -> set[str]:
    """The words of a text and their stems, each stem marked with ``*``."""
    found = words(text)
    return found.union(*({w[:n] + "*" for w in found if len(w) > n} for n in STEMS))


@dataclass(frozen=True)
class SeverityModel:
    """Shared weights by feature and one threshold between neighbouring grades."""

    weights: dict[str, float]
    thresholds: tuple[float, ...]

    def at_least(self, texts: pd.Series) -> np.ndarray:
        """``P(grade >= k)`` for k = 1.. as columns, one row per text."""
        known = self.weights
        stems = [(n, {f[:-1] for f in known if f.endswith("*") and len(f) == n + 1}) for n in STEMS]
        sums = np.zeros(len(texts))
        for i, text in enumerate(texts):
            found = words(text)
            hits = {w for w in found if w in known}
            for n, starts in stems:
                hits.update(w[:n] + "*" for w in found if w[:n] in starts and len(w) > n)
            sums[i] = sum(known[f] for f in sorted(hits))
        return _sigmoid(sums[:, None] - np.array(self.thresholds)[None, :])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -40, 40)))


def fit_thresholds(x: np.ndarray, grades: np.ndarray, levels: int, steps: int = 1000,
                   rate: float = 0.1, ridge: float = 1e-6) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ordered thresholds that maximise the likelihood of ``grades``.

    ``x`` has one row per document. Adam steps over all rows; thresholds are
    kept ordered by fitting the first one and the logarithms of the gaps.
    """
    n, d = x.shape
    params = np.concatenate([np.zeros(d), [1.0], np.zeros(levels - 2)])
    first, second = np.zeros_like(params), np.zeros_like(params)
    rows = np.arange(n)
    for step in range(1, steps + 1):
        w, gaps = params[:d], np.exp(params[d + 1:])
        cuts = params[d] + np.concatenate([[0.0], np.cumsum(gaps)])
        reach = np.hstack([np.ones((n, 1)), _sigmoid((x @ w)[:, None] - cuts[None, :]), np.zeros((n, 1))])
        slope = reach * (1 - reach)
        p = np.maximum(reach[rows, grades] - reach[rows, grades + 1], 1e-12)
        by_score = -(slope[rows, grades] - slope[rows, grades + 1]) / p / n
        by_cut = np.zeros(levels - 1)
        for k in range(levels - 1):  # cut k bounds grade k+1 from below and grade k from above
            by_cut[k] = ((slope[:, k + 1] / p)[grades == k + 1].sum() - (slope[:, k + 1] / p)[grades == k].sum()) / n
        grad = np.concatenate([x.T @ by_score + ridge * w, [by_cut.sum()],
                               [gaps[j] * by_cut[j + 1:].sum() for j in range(levels - 2)]])
        first = 0.9 * first + 0.1 * grad
        second = 0.999 * second + 0.001 * grad**2
        params = params - rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return params[:d], params[d] + np.concatenate([[0.0], np.cumsum(np.exp(params[d + 1:]))])


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS,
          max_features: int = MAX_FEATURES) -> SeverityModel:
    """Fit the model on at most ``sample_rows`` labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; rows with null are left
    out). Features are those whose share of flagged documents departs most
    from the average. A flagged document's grade is 1, or 2 when it holds at
    least as many telling features as the median flagged document. Without a
    flagged and an unflagged document the model gives severity 0 throughout.
    """
    flags = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(
        (F.max("toxic") > 0).cast("int").alias("flag"))
    sample = F.broadcast(flags.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))

    @F.pandas_udf("array<string>")
    def of(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: sorted(features(t)))

    rows = saved(docs.select("doc_id", "text").join(sample, "doc_id").select("doc_id", "flag", of("text").alias("found")),
                 "labelled-features")
    size = rows.agg(F.count("*").alias("n"), F.sum("flag").alias("flagged")).first()
    if not size.flagged or size.flagged == size.n:
        return SeverityModel({}, (40.0,) * (GRADES - 1))
    base = size.flagged / size.n
    share = F.col("flagged") / F.col("n")
    counted = rows.select("flag", F.explode("found").alias("feature")).groupBy("feature").agg(
        F.count("*").alias("n"), F.sum("flag").alias("flagged")).where(F.col("n") >= MIN_DOCS)
    departure = (share - base) * F.sqrt(F.col("n") / F.lit(base * (1 - base)))
    chosen = (counted.where(F.abs(departure) > 4).orderBy(F.abs(departure).desc(), "feature")
              .limit(max_features).select("feature", share.alias("share")).toPandas())
    if chosen.empty:
        return SeverityModel({}, (40.0,) * (GRADES - 1))
    names = F.array(*[F.lit(f) for f in chosen["feature"]])
    held = rows.select("flag", F.array_intersect("found", names).alias("held")).toPandas()
    at = {f: i for i, f in enumerate(chosen["feature"])}
    x = np.zeros((len(held), len(at)))
    for i, found in enumerate(held["held"]):
        x[i, [at[f] for f in found]] = 1.0
    flag = held["flag"].to_numpy()
    telling = x[:, (chosen["share"] >= 0.5).to_numpy()].sum(axis=1)
    severe = telling >= max(1.0, np.median(telling[flag == 1]))
    weights, cuts = fit_thresholds(x, np.where(flag == 1, 1 + severe, 0), GRADES)
    return SeverityModel(dict(zip(chosen["feature"], weights.tolist())), tuple(cuts.tolist()))


def score(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """``docs`` with a struct ``severity``: ``expected``, ``p_toxic`` and ``toxic``.

    ``toxic`` means grade 1 or more is at least as likely as grade 0. A null
    or empty text holds no features and gets the severity of such a text.
    An own column ``severity`` of ``docs`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("expected double, p_toxic double, toxic boolean")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            p = shared.value.at_least(texts)
            yield pd.DataFrame({"expected": p.sum(axis=1), "p_toxic": p[:, 0], "toxic": p[:, 0] >= 0.5})

    return docs.withColumn("severity", of(F.col("text")))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Expected severity of every document, and whether it counts as toxic."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    found = score(docs, train(docs, read(spark, root, "labels")))
    return found.select("doc_id", "severity.expected", "severity.p_toxic", "severity.toxic")


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that count as toxic."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")  # keeps an own column "severity"
    return score(rows, train(docs, labels)).where(~F.col("severity.toxic")).select("row.*")
