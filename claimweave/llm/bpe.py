"""Byte-pair encoding of whole texts by a walk over a prefix-sharing trie.

The encoding of a word's prefix fixes the last token of that prefix, and a
token may follow another exactly when the two, written together, encode to
themselves. So the state of a trie node is the length and id of the last
token of its prefix, found from the states of shorter prefixes, and the
encoding of a word is read back from its states. Distinct words are walked
in sorted order, which visits the trie depth first: only the states of the
current path are kept, and words that share a prefix share its states.

The vocabulary comes from a tokenizer file in the JSON format of the
``tokenizers`` library (byte-level BPE); results equal that library's.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimweave.llm.common import read

TOKENIZER_FILE = "byte_bpe_50k.json"
CACHED_CHUNKS = 1_000_000

# The split of byte-level BPE into words, as the tokenizer file's pre-tokenizer defines it.
_WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_SPACE_RUN = re.compile(r"\s\s")


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """A byte-level BPE vocabulary with encoding, decoding and a cache of words."""

    def __init__(self, spec: str, cached_chunks: int = CACHED_CHUNKS):
        self.cached_chunks = cached_chunks
        self.follows: dict[tuple[bytes, bytes], bool] = {}
        data = json.loads(spec)
        letters = byte_letters()
        as_bytes = lambda token: bytes(letters[c] for c in token)
        self.ids = {as_bytes(t): i for t, i in data["model"]["vocab"].items()}
        merges = (m.split(" ") if isinstance(m, str) else m for m in data["model"]["merges"])
        self.ranks = {(as_bytes(a), as_bytes(b)): rank for rank, (a, b) in enumerate(merges)}
        self.formed = {a + b: (rank, a, b) for (a, b), rank in self.ranks.items()}
        self.tokens = {t for t in self.ids if self._is_one_token(t)}
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.special_split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.by_id = {str(i): t for t, i in self.ids.items()} | {str(i): t.encode() for t, i in self.special.items()}
        self.longest = max(map(len, self.ids))
        self.chunks: dict[str, str] = {}
        self.words: dict[bytes, str] = {}

    def may_follow(self, first: bytes, second: bytes) -> bool:
        """Whether two tokens side by side stay as they are.

        Undo the merges next to the boundary, latest first. The tokens would
        not both have formed if a merge across the boundary came before the
        merge just undone; of equal merges, the one further left comes first.
        """
        pair = (first, second)
        known = self.follows.get(pair)
        if known is not None:
            return known
        limit = len(self.ranks)
        while True:
            if self.ranks.get((first, second), limit) < limit:
                known = False
                break
            formed, other = self.formed.get(first), self.formed.get(second)
            if formed and (not other or formed[0] > other[0]):
                limit, _, first = formed
            elif other:
                limit, second, _ = other
                limit += 1
            else:
                known = True
                break
        self.follows[pair] = known
        return known

    def _is_one_token(self, word: bytes) -> bool:
        """Whether a string encodes to one token, by applying merges in order of rank."""
        parts = [word[i:i + 1] for i in range(len(word))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(pair, len(self.ranks)), i) for i, pair in enumerate(zip(parts, parts[1:])))
            if rank == len(self.ranks):
                return False
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return True

    def walk(self, words: list[bytes]) -> Iterator[tuple[bytes, str]]:
        """Every distinct word with its ids joined by commas, in trie order."""
        last: list[bytes] = [b""]  # last[n]: last token of the current path's first n bytes
        before = b""
        tokens, may_follow = self.tokens, self.may_follow
        for word in sorted(words):
            shared = len(os.path.commonprefix([before, word]))
            del last[shared + 1:]
            for end in range(len(last), len(word) + 1):
                grown = end - 1 - len(last[-1])  # most often the last token grows by the new byte
                for start in (grown, *range(max(0, end - self.longest), end)):
                    token = word[start:end]
                    if token in tokens and (not start or may_follow(last[start], token)):
                        last.append(token)
                        break
                else:
                    raise ValueError(f"the vocabulary has no token for byte {word[end - 1]}")
            found, end = [], len(word)
            while end:
                found.append(str(self.ids[last[end]]))
                end -= len(last[end])
            yield word, ",".join(reversed(found))
            before = word

    def _chunks_of(self, text: str) -> list[str]:
        """Cut a text where no word of the split can reach across."""
        if _SPACE_RUN.search(text):
            return _WORD.findall(text)
        first, *rest = text.split(" ")
        return [*([first] if first else []), *[" " + r for r in rest]]

    def encode_all(self, texts: list[str]) -> list[str]:
        """The ids of each text, joined by commas."""
        for cache in (self.chunks, self.words, self.follows):
            if len(cache) > self.cached_chunks:
                cache.clear()
        pieces = []
        for text in texts:
            parts = self.special_split.split(text) if self.special_split else [text]
            pieces.append([p for i, part in enumerate(parts) if part
                           for p in ([part] if i % 2 else self._chunks_of(part))])
        chunks = self.chunks
        for special, i in self.special.items():
            chunks[special] = str(i)
        new = {chunk: [w.encode("utf-8") for w in _WORD.findall(chunk)]
               for chunk in set().union(*pieces) if chunk not in chunks}
        self.words.update(self.walk([w for w in set().union(*new.values()) if w not in self.words]))
        chunks.update((chunk, ",".join([self.words[w] for w in split])) for chunk, split in new.items())
        return [",".join(map(chunks.__getitem__, found)) for found in pieces]

    def decode(self, ids: str) -> str:
        """The text of ids joined by commas; broken UTF-8 becomes U+FFFD."""
        return b"".join(map(self.by_id.__getitem__, ids.split(","))).decode("utf-8", "replace") if ids else ""


def read_vocabulary(folder: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """The content of a tokenizer file; the folder defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


_loaded: dict[int, Vocabulary] = {}


def _vocabulary(spec: str) -> Vocabulary:
    """One vocabulary per worker process, with what it has cached."""
    key = hash(spec)
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = Vocabulary(spec)
    return _loaded[key]


def encode(docs: DataFrame, spec: str, text_col: str = "text") -> DataFrame:
    """``docs`` with a struct ``tokens``: ``ids`` (array), and ``decoded`` (string).

    A null text is empty: no ids, and an empty string decoded. The strings
    of special tokens encode to those tokens. An own column ``tokens`` of
    ``docs`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(spec)

    @F.pandas_udf("ids array<int>, decoded string")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        vocabulary = _vocabulary(shared.value)
        for texts in batches:
            found = vocabulary.encode_all(texts.tolist())
            yield pd.DataFrame({"ids": [list(map(int, i.split(","))) if i else [] for i in found],
                                "decoded": list(map(vocabulary.decode, found))})

    return docs.withColumn("tokens", of(F.coalesce(F.col(text_col), F.lit(""))))


def digests(docs: DataFrame, spec: str, text_col: str = "text") -> DataFrame:
    """``docs`` with a struct ``tokens``: the number of tokens and SHA-256 digests.

    ``ids_sha256`` is of the decimal ids joined by commas, ``decoded_sha256``
    of the text decoded from them. Rows are treated as in ``encode``, which
    this spares from sending ids and texts back to Spark.
    """
    shared = docs.sparkSession.sparkContext.broadcast(spec)
    sha = lambda s: hashlib.sha256(s.encode("utf-8")).hexdigest()

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        vocabulary = _vocabulary(shared.value)
        for texts in batches:
            rows = []
            for at in range(0, len(texts), 512):
                for ids in vocabulary.encode_all(texts.iloc[at:at + 512].tolist()):
                    rows.append((ids.count(",") + 1 if ids else 0, sha(ids), sha(vocabulary.decode(ids))))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.withColumn("tokens", of(F.coalesce(F.col(text_col), F.lit(""))))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Number of tokens of every document, and digests of its ids and decoded text."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    return digests(docs, read_vocabulary()).select("doc_id", "tokens.*")
