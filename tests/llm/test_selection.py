"""URL rules, whitening and resampling, compared with plain versions of each."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np

from claimweave.llm import resampling, urls, whitening


def judged(spark, rows, labelled=(), **options):
    pages = spark.createDataFrame(rows, "page_id long, url string, host int")
    known = spark.createDataFrame(list(labelled), "url string, blocked boolean")
    return urls.judge(pages, known, **options)


def test_longest_listed_rule_decides(spark):
    rows = {  # url: host, path, rule, verdict
        "https://a.EXAMPLE.org/es/1?x#y": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "http://example.org/en/17": ("example.org", "/en/17", "example.org/en/1", "block"),
        "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://b.com/fr/": ("b.com", "/fr/", "com/fr/", "allow"),
        "http://b.com/de/x#://c.org/": ("b.com", "/de/x", "com/de/", "block"),
        "http://b.com/DE/x": ("b.com", "/DE/x", None, "allow"),
        "http://c.org": ("c.org", "", None, "allow"),
        "http://c.org?q=/": ("c.org", "", None, "allow"),
        "mailto:c.org/": ("", "", None, "allow"),
        "a\n://É.Org/\nz": ("É.org", "/\nz", "org/", "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    found = judged(spark, [(i, url, 7) for i, url in enumerate(rows)]).orderBy("page_id").collect()
    assert [tuple(r)[2:] for r in found] == list(rows.values())
    assert found[0].asDict().keys() == {"page_id", "url", "host", "path", "rule", "verdict"}  # the table's own host is replaced


def test_rules_are_learned_from_labelled_urls(spark):
    made_up = [(f"http://h{i % 7}.net/{'pills' if i % 3 == 0 else 'news'}/{i}?{'ref' if i % 2 else 'page'}=1", i % 3 == 0) for i in range(300)]
    made_up += [("http://h1.net/pills/x", None), (None, False)]
    rows = [(1, "http://new.net/shop/pills-9", 0), (2, "http://h1.net/news/4", 0), (2, "http://h1.net/news/4", 0), (3, "http://x.org/pills/", 0), (4, None, 0)]
    found = judged(spark, rows, made_up).orderBy("page_id").collect()
    assert [(r.page_id, r.verdict) for r in found] == [(1, "block"), (2, "allow"), (2, "allow"), (3, "allow"), (4, "allow")]
    rules = urls.learned_rules(spark.createDataFrame(
        [(["/pills", ".net"], True)] * 30 + [(["/news", ".net"], False)] * 30 + [(["/rare", ".net"], True)] * 3, "parts array<string>, blocked boolean"))
    assert [(r.parts, r.confidence) for r in rules.collect()] == [(["/pills"], 1.0)]  # too few examples for a rule on "rare"


def test_index_finds_the_same_as_trying_every_rule(spark):
    rng = np.random.default_rng(3)
    draw = lambda most: sorted({f"p{min(int(p), 30)}" for p in rng.zipf(1.3, rng.integers(1, most))})
    pages, rules = [draw(9) for _ in range(400)], [draw(4) for _ in range(40)]
    found = urls.fulfilled(spark.createDataFrame([(p,) for p in pages], "parts array<string>"),
                           spark.createDataFrame([(r,) for r in map(list, {tuple(r) for r in rules})], "parts array<string>"))
    expected = {tuple(p) for p in pages if any(set(r) <= set(p) for r in rules)}
    assert sorted(tuple(r.parts) for r in found.collect()) == sorted(expected)


def test_no_urls_at_all(spark):
    assert judged(spark, []).count() == 0


def test_whitening_equals_a_full_decomposition(spark):
    rng = np.random.default_rng(2)
    data = rng.normal(size=(300, 20)) @ np.diag(np.linspace(1, 0.3, 20))
    rows = [(i, v.tolist(), 5) for i, v in enumerate(data)] + [(3, data[3].tolist(), 5)]
    odd = [(900, None, 1), (901, [None] * 20, 1), (902, [math.nan] + [0.0] * 19, 1), (903, [math.inf] * 20, 1), (904, [], 1), (905, [1.0], 1)]
    found = whitening.whiten(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, n int")).toPandas()
    x = np.floor(1024 * np.array([v for _, v, _ in rows])).astype(int) + 100_000
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    values, axes = values[::-1][:8], axes[:, ::-1][:, :8]
    expected = (x - x.mean(axis=0)) @ axes / np.sqrt(values)
    assert len(found) == 301 * 8 and set(found["n"]) == {301} and found["identity_error"].max() < 1e-9
    for k in range(8):
        part = found[found["component"] == k + 1]
        ids, got = part["id"].to_numpy(), part["whitened"].to_numpy()
        sign = np.sign(got[ids == 0][0] * expected[0, k])
        assert np.allclose(got * sign, expected[ids, k], atol=1e-8)
        assert np.allclose(part["explained"], values[k] / np.trace(np.cov(x.T, bias=True)))
    deviation = {i: sum((301 * int(c) - int(s)) ** 2 for c, s in zip(row, x.sum(axis=0))) for i, row in enumerate(x)}
    assert all(deviation[i] == d for i, d in zip(found["id"], found["deviation"]))


def test_whitening_without_differences(spark):
    table = lambda rows: spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert whitening.whiten(table([])).count() == 0
    assert whitening.whiten(table([(1, [1.0, 2.0]), (2, [1.0, 2.0])])).count() == 0
    line = whitening.whiten(table([(1, [0.0, 0.0]), (2, [1.0, 1.0]), (None, [2.0, 2.0])])).orderBy("id").collect()
    assert [r.component for r in line] == [1, 1, 1] and line[0].id is None and abs(line[0].explained - 1) < 1e-12


TEXTS = ["The cat; the DOG! 42", None, "", "?!", "é É the_cat\x00cat", "the " * 500, "the " * 500, "a1 b2 " * 12, "solutions of the sea " * 7]
WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def runs(text, longest):
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return words, [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def test_resampling_equals_a_plain_version(spark):
    texts = TEXTS + [f"word{i} and the sea number {i} " * 5 for i in range(40)]
    target = ["the deep sea", None, "a cat and the sea"]
    docs = spark.createDataFrame([(i if i else None, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, rank int")
    for longest in (1, 3):
        buckets = lambda text: [zlib.crc32(r.encode()) % 1000 for r in runs(text, longest)[1]]
        have, want = (Counter(b for t in side for b in buckets(t)) for side in (texts, target))
        gain = lambda b: math.floor(1000 * math.log((want[b] + 1) * (have.total() + 1000) / ((have[b] + 1) * (want.total() + 1000))))
        expected = {}
        for i, text in enumerate(texts):
            gains = [gain(b) for b in buckets(text)]
            weight = sum(gains) // len(gains) if gains else 0
            h = int(hashlib.sha256(f"2024:{i or ''}".encode()).hexdigest()[:8], 16)
            expected[i or None] = [len(gains), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
        long_enough = [i or None for i, t in enumerate(texts) if len(runs(t, 1)[0]) >= 20]
        best = sorted(long_enough, key=lambda i: (-expected[i][2], i or 0))
        for rank, i in enumerate(best[:len(best) * 30 // 100], 1):
            expected[i][3] = rank
        found = resampling.resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), longest=longest, buckets=1000, percent=30)
        assert {r.id: list(r)[1:] for r in found.collect()} == expected


def test_crc_of_joined_strings():
    rng = np.random.default_rng(1)
    pairs = [(rng.bytes(int(a)), rng.bytes(int(b))) for a, b in rng.integers(0, 3000, (200, 2))]
    crc = lambda parts: np.array([zlib.crc32(p) for p in parts], np.uint32)
    joined = resampling.joined_crc(crc([a for a, _ in pairs]), crc([b for _, b in pairs]), np.array([len(b) for _, b in pairs]))
    assert (joined == crc([a + b for a, b in pairs])).all()


def test_resampling_of_empty_tables_and_repeated_rows(spark):
    table = lambda rows: spark.createDataFrame(rows, "doc_id long, text string")
    assert resampling.resample(table([]), table([])).count() == 0
    found = resampling.resample(table([(1, "to be or not " * 9)] * 10), table([]), percent=50).collect()
    assert sorted(r.rank for r in found if r.rank) == [1, 2, 3, 4, 5] and len(found) == 10
