"""Corpus operators on small rows with known answers. All texts, names and numbers are made up for the tests."""

import hashlib
import os
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from claimweave.llm import (bpe, components, decontamination, embeddings, pages, revisits, scoring, simhash, surrogates,
                            toolcalls, toxicity)

DOC = "doc_id long, text string, source string"
ODD_TEXTS = ["", None, "   \n\t ", "x", "word " * 3000, "é ß 漢字 🙂", "same text twice", "same text twice"]


@pytest.fixture(scope="module")
def odd_docs(spark):
    return spark.createDataFrame([(i, t, None) for i, t in enumerate(ODD_TEXTS)], DOC)


def test_components_of_a_chain_and_a_star(spark):
    links = [(n + 1, n) for n in range(40)] + [(100, n) for n in range(101, 140)] + [(7, 7), (7, 6), (None, 3)]
    found = components.components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {n: 0 for n in range(41)} | {n: 100 for n in range(100, 140)}


def test_fingerprint_follows_its_definition():
    text = b"A b\tC d e \xc3\x89"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 4]), 42) for i in range(3)]
    expected = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > 3)
    assert simhash.fingerprint(text) % (1 << 64) == expected
    assert simhash.fingerprint(b" \n") == 0


@pytest.mark.parametrize("listed_pairs", [0, 1024])
def test_near_fingerprints_are_connected_as_by_brute_force(spark, listed_pairs):
    rng = np.random.default_rng(3)
    values = {int(c) ^ sum(1 << int(b) for b in rng.choice(63, rng.integers(0, 5), replace=False))
              for c in rng.integers(0, 1 << 62, 8) for _ in range(12)}
    group = {v: v for v in values}
    for _ in values:
        for a in values:
            group[a] = min(group[b] for b in values if (a ^ b).bit_count() <= 4)
    links = simhash.near_links(spark.createDataFrame([(v,) for v in values], "fp long"), listed_pairs=listed_pairs)
    found = {r.node: r.component for r in components.components(links).collect()}
    assert {v: found.get(v, v) for v in values} == group


def test_near_duplicates_of_odd_texts(odd_docs):
    found = {r.id: r.component for r in simhash.near_duplicates(odd_docs).collect()}
    assert found == {0: 0, 1: 0, 2: 0, 3: 3, 4: 4, 5: 5, 6: 6, 7: 6}
    assert simhash.near_duplicates(odd_docs.limit(0)).count() == 0


def test_reordered_benchmark_text_is_found(spark, odd_docs):
    item = "one two three four five six. seven eight nine ten eleven twelve. alpha beta gamma delta epsilon zeta"
    a, b, c = item.split(". ")
    docs = odd_docs.unionByName(spark.createDataFrame(
        [(10, f"before {c} between {a} and {b} after", "s"), (11, f"only {a} here", "s")], DOC))
    bench = spark.createDataFrame([(1, item), (2, None), (3, "short")], "item_id long, text string")
    rows = decontamination.contaminated(docs, bench).collect()
    assert [(r.doc_id, r.item_id, r.tiles, r.coverage) for r in rows] == [(10, 1, 3, 1.0)]
    assert decontamination.contaminated(docs, bench.limit(0)).count() == 0


def test_toxicity_on_held_out_documents(spark):
    rng = np.random.default_rng(5)
    plain = [f"word{n}" for n in range(300)]
    rows = []
    for n in range(600):
        words = list(rng.choice(plain, 40))
        if n % 5 == 0:
            words[3:5] = ["grumblefool", f"grumble{n}"]  # an invented insult and forms of its stem
        rows.append((n, " ".join(words), None))
    docs = spark.createDataFrame(rows, DOC)
    labels = spark.createDataFrame([(n, int(n % 5 == 0)) for n in range(400)] + [(401, None)], "doc_id long, toxic int")
    found = {r.doc_id: r.severity.toxic for r in toxicity.score(docs, toxicity.train(docs, labels)).collect()}
    assert found == {n: n % 5 == 0 for n in range(600)}


def test_toxicity_without_labels_keeps_everything(spark, odd_docs):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.drop_toxic(odd_docs, labels).count() == len(ODD_TEXTS)


def test_surrogates_keep_format_identity_and_difference(spark, odd_docs):
    text = "Mail ann@site.example.com, ANN@site.example.com or bob@site.example.com, call +1 (555) 010-2030 or +1 555 010 2030. Maria Smith left."
    out = {r.doc_id: r for r in surrogates.pseudonymize(odd_docs.unionByName(spark.createDataFrame([(20, text, "s")], DOC)), "key").collect()}
    new = out[20].text
    mails = [w.strip(",") for w in new.split() if "@" in w]
    assert len(mails) == 3 and mails[0] == mails[1] != mails[2] and all(m.endswith(".com") for m in mails)
    assert not any(s in new for s in ("ann@", "bob@", "010", "Maria", "Smith"))
    assert out[20].n_replaced == 7
    assert [out[i].text for i in range(len(ODD_TEXTS))] == ODD_TEXTS


def test_encoding_equals_the_tokenizers_library(odd_docs):
    spec = bpe.read_vocabulary()
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE))
    for row in bpe.digests(odd_docs, spec).collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.tokens.n_tokens == len(ids)
        assert row.tokens.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.tokens.decoded_sha256 == hashlib.sha256((row.text or "").encode()).hexdigest()


def test_embedding_links_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(30, 16))
    x = np.concatenate([base + rng.normal(scale=0.05, size=base.shape) for _ in range(4)])
    rows = [(i, v.tolist(), i % 30 % 2) for i, v in enumerate(x)]
    odd = [(200, None, 1), (201, [0.0] * 16, 1), (202, [float("nan")] * 16, 1), (203, x[0].tolist(), None), (204, x[0].tolist(), 0)]
    unit = np.concatenate([x, x[:1]]) / np.linalg.norm(np.concatenate([x, x[:1]]), axis=1, keepdims=True)
    label = np.array([i % 30 % 2 for i in range(120)] + [0])
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label[None, :])
    found = {r.id: r.n_links for r in embeddings.near_duplicates(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    assert [found[i] for i in [*range(120), 204]] == (linked.sum(axis=1) - 1).tolist()
    assert [found[i] for i in (200, 201, 202, 203)] == [0] * 4


def test_site_templates_go_and_common_lines_stay(spark):
    page = ("<html><title>t</title><body><nav>menu</nav><div><p>Join our club</p></div><p>Article &amp; text {0}<br>goes  on."
            "{1}<div class='comments'>mine</div><footer>f</footer></body></html>")
    rows = [(i, f"http://site.example/{i}", page.format(i, "<p>Common line" if i % 4 == 0 else "")) for i in range(20)]
    rows += [(50, None, None), (51, "http://other.example/", "<article><h1>A</h1>b<b>c</b></article>outside")]
    found = {r.page_id: r.main_text for r in pages.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[1] == "Article & text 1 goes on."
    assert found[4] == "Article & text 4 goes on. Common line"
    assert (found[50], found[51]) == ("", "A bc")


def test_revisits_take_the_latest_earlier_response(spark):
    at = lambda hour: f"2024-01-0{1 + hour // 24} {hour % 24:02}:00:00"
    rows = [(1, "http://www.a.example/x?b=1&a=2#f", at(1), 200, {"etag": "v1", "content-type": "text/html"}, "one"),
            (2, "https://a.example/x?a=2&b=1&utm_source=q", at(5), 200, {"etag": "v2", "content-type": "text/html"}, "two"),
            (3, "http://a.example/x?a=2&b=1", at(30), 304, {"etag": "v2", "age": "9", "content-type": "none"}, None),
            (4, "http://a.example/x?a=2&b=1", at(3), 304, {"etag": "v9"}, None), (5, "http://b.example/", at(3), 304, {"etag": "v"}, None),
            (6, "http://a.example/x?a=2&b=1", at(5), 304, {"etag": "v1"}, None), (7, None, None, 304, {}, None)]
    df = spark.createDataFrame(rows, "capture_id long, url string, captured_at string, status int, headers map<string,string>, html string")
    found = {r.capture_id: r for r in revisits.resolve(df.withColumn("captured_at", df.captured_at.cast("timestamp"))).collect()}
    assert {k: (r.outcome, r.response_id, r.html) for k, r in found.items()} == {
        3: ("resolved", 2, "two"), 4: ("changed", None, None), 5: ("unknown", None, None), 6: ("resolved", 1, "one"), 7: ("unknown", None, None)}
    assert found[3].headers == {"etag": "v2", "age": "9", "content-type": "text/html"}


def test_tool_calls_are_linked_ordered_and_checked(spark):
    tools = {"add": {"x": {"type": "integer", "required": True}, "y": {"type": "number"}}}
    calls = [(1, 1, "a", "add", '{"y": 1.5, "x": 2}'), (1, 2, "b", "add", '{"x": {"$ref": "a"}}'), (1, 3, "c", "add", '{"x": "two"}'),
             (1, 4, "d", "add", '{"x": {"$ref": "e"}}'), (1, 5, "e", "add", '{"x": {"$ref": "d"}}'), (1, 6, "f", "other", "{}"),
             (1, 7, "g", "add", "not json"), (1, 1, "a", "add", '{"y": 1.5, "x": 2}'), (1, 8, "h", "add", "{}")]
    results = [(1, 2, "a", 'say "3"'), (1, 9, "a", "later"), (1, 3, "z", "no call")]
    found = {r.call_id: r for r in toolcalls.link(
        spark.createDataFrame(calls, "conv_id long, turn long, call_id string, name string, arguments string"),
        spark.createDataFrame(results, "conv_id long, turn long, call_id string, content string"), tools).collect()}
    assert {k: r.level for k, r in found.items()} == {"a": 0, "b": 1, "c": 0, "d": None, "e": None, "f": 0, "g": 0, "h": 0}
    assert {k: r.problem for k, r in found.items() if r.problem} == {
        "c": "x is not of type integer", "f": "unknown tool", "g": "arguments are not a JSON object", "h": "missing x"}
    assert found["a"].message == '{"arguments":{"x":2,"y":1.5},"id":"a","name":"add","result":"say \\"3\\""}'


def test_levels_of_long_chains_joins_and_circles(spark):
    uses = {"c0": []} | {f"c{i}": [f"c{i - 1}"] for i in range(1, 38)} | {
        "join": ["c5", "c37", "c5"], "after": ["join"], "both": ["after", "c0"], "self": ["self"], "x": ["y"], "y": ["z"], "z": ["x"],
        "on_circle": ["x"], "half": ["c1", "x"], "lost": ["nowhere"], "after_lost": ["lost"]}
    calls = spark.createDataFrame([(1, k, v) for k, v in uses.items()], "conv_id long, call_id string, uses array<string>")
    found = [(r.call_id, r.level) for r in toolcalls.levels(calls).collect()]
    assert sorted(found) == sorted([(f"c{i}", i) for i in range(38)] + [("join", 38), ("after", 39), ("both", 40)])
    assert toolcalls.levels(calls.limit(0)).count() == 0


def test_overlapping_windows_score_each_word_once():
    rng = np.random.default_rng(5)
    lengths = np.array([1, 31, 32, 33, 64, 65, 200])
    texts = [np.append(rng.integers(1, scoring.SYMBOLS, n - 1), 0) for n in lengths]
    model = scoring.AttentionModel(scoring.first_weights(np.full(scoring.SYMBOLS, 1 / scoring.SYMBOLS)), end=0)
    assert scoring.fit(model, [(np.concatenate(texts), lengths)], passes=20) == 17
    together = model.log_probabilities(np.concatenate(texts), lengths)
    w, expected = model.weights, []
    for text in texts:  # word by word, with the context its window gives it
        for i, aim in enumerate(text):
            first = max(0, i // scoring.HALF - 1) * scoring.HALF
            at = np.arange(first, i + 1)
            x = w["embed"][np.concatenate([[0], text])[at]] + w["place"][at - (i // scoring.HALF - 1) * scoring.HALF]
            a = np.exp((x @ w["k"]) @ (x[-1] @ w["q"]) / np.sqrt(scoring.WIDTH))
            logits = (x[-1] + a / a.sum() @ (x @ w["v"]) @ w["o"]) @ w["out"] + w["bias"]
            expected.append(logits[aim] - np.log(np.exp(logits).sum()))
    assert together == pytest.approx(np.array(expected), abs=1e-4)


def test_scores_count_all_training_words_and_learn_from_context(spark):
    rng = np.random.default_rng(9)  # two made-up languages that share no word
    words = [[f"{a}{b}" for a in "bdfgklmn" for b in vowels] for vowels in ("aeiou", ("ar", "er", "or", "ur"))]
    rows = [(i, " ".join(rng.choice(words[i % 2], 400))) for i in range(200)] + [(200, None), (201, "Zebra ba"), (201, "BA"), (None, "")]
    spec = bpe.read_vocabulary()
    found = scoring.score(spark.createDataFrame(rows, "doc_id long, text string"), spec).collect()
    kept = [t for i, t in rows if i is None or zlib.crc32(str(i).encode()) % 5 != 1]
    counts = Counter(w for t in kept for w in [*(t or "").lower().split(), ""])
    total, mass = sum(counts.values()), sum(counts.values()) + 0.5 * (len(counts) + 1)
    expected = sorted((str(i), len(w), sum(x in counts for x in w), total, round(sum(np.log10((counts[x] + 0.5) / mass) for x in w), 6))
                      for i, t in rows for w in [[*(t or "").lower().split(), ""]])
    assert sorted((str(r.doc_id), r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in found) == expected
    tested = [r for r in found if r.held_out and r.n_tokens > 50]
    assert sum(r.score for r in tested) > sum(r.base_score for r in tested) + 0.2 * sum(r.n_tokens for r in tested)
    assert scoring.score(spark.createDataFrame([], "doc_id long, text string"), spec).count() == 0


def test_looked_up_words_encode_like_whole_texts():
    spec = bpe.read_vocabulary()
    vocabulary, encoder = bpe.Vocabulary(spec), scoring.Encoder(spec)
    texts = ["", " ", "a", " a", "a ", "It's  two spaces", "line\nbreak and\n\nmore ", "x" * 300, "end<|endoftext|> here", "Größe 今日 🙂 12.5%", "\u00a0 b",
             "tab\t c", "It's a"]
    for _ in range(2):  # the second time from memory
        assert [",".join(map(str, np.frombuffer(i, np.int32))) for i in encoder.encode(texts)] == vocabulary.encode_all(texts)


def test_succession_probabilities_sum_to_one(spark, monkeypatch):
    rng, end = np.random.default_rng(3), 30
    texts = [np.append(rng.integers(0, 30, n) // rng.integers(1, 9, n), end).astype(np.int32) for n in rng.integers(0, 60, 80)]
    train = spark.createDataFrame([(t.tobytes(),) for t in texts], "ids binary")
    prior = rng.dirichlet(np.ones(end + 1))
    for room in (scoring.SUCCESSIONS, 150):  # also when the table holds only some successions
        monkeypatch.setattr(scoring, "SUCCESSIONS", room)
        followers = scoring.count_followers(train, end)
        for before in ([], [3], [1, 2], [0, 0, 0], [29, 29]):
            found = [followers.sharpen(prior[[*before, i]], np.array([*before, i]), end)[-1] for i in range(end + 1)]
            assert min(found) > 0 and sum(found) == pytest.approx(1, abs=1e-5)


@pytest.mark.parametrize("room", [0, 60])
def test_scores_use_all_successions_whatever_a_worker_holds(spark, monkeypatch, room):
    rng = np.random.default_rng(4)
    words = ["red", "green", "blue", "light", "dark", "sky", "sea"]  # made-up texts
    rows = [(i, " ".join(words[n] for n in rng.integers(0, 7, 30) // rng.integers(1, 4, 30))) for i in range(40)] + [(40, None), (41, "xylophone sky")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(1)
    expected = {r.doc_id: r.score for r in scoring.score(docs, bpe.read_vocabulary()).collect()}
    monkeypatch.setattr(scoring, "SUCCESSIONS", room)
    assert {r.doc_id: r.score for r in scoring.score(docs, bpe.read_vocabulary()).collect()} == pytest.approx(expected, rel=1e-5)


def test_every_subword_counts_in_a_score(spark):
    rows = [(i, "plain words of a small corpus") for i in range(20)]  # then held-out texts with made-up words
    rows += [(23, "plain blorptastic"), (27, "plain blorptasticzwq"), (38, "a" * 50), (39, "a" * 5000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.score for r in scoring.score(docs, bpe.read_vocabulary()).collect()}
    assert found[27] < found[23] - 1
    assert found[39] < 10 * found[38]


def test_all_training_texts_shape_the_model(spark):
    end = 999
    texts = [[n, 200 + n % 300, end] for n in range(500)]  # every text holds a subword that few others do
    rows = [(n, np.array(t, np.int32).tobytes()) for n, t in enumerate(texts)]
    train = spark.createDataFrame(rows, "row long, ids binary")
    counts = np.bincount(np.concatenate(texts), minlength=end + 1).astype(float)
    symbol_of = scoring.group_subwords(train, counts)
    assert (symbol_of[:500] < scoring.SYMBOLS - 1).all() and (symbol_of[500:end] == scoring.SYMBOLS - 1).all()
    shares = np.full(scoring.SYMBOLS, 1 / scoring.SYMBOLS)
    model = scoring.train_model(train, symbol_of, counts, shares)
    moved = (model.weights["embed"] != scoring.first_weights(shares)["embed"]).any(axis=1)
    assert moved[np.unique(symbol_of[np.concatenate(texts)])].all()


@pytest.mark.parametrize("page", [
    "<head><title>t</title><body><p>Article", "<body><button>Article<p>", "<select><p>Article</p>", "<svg><p>Article",
    "<head><title>t</title></head><button>Go</button><select><option>One</select><noscript><p>Turn on</p></noscript><p>Article"])
def test_left_out_end_tags_hide_no_article(page):
    assert pages.main_text(page) == "Article"


@pytest.mark.parametrize("page", [
    "<div class='content has-sidebar'><p>Article</div><div class='sidebar'>x</div>", "<article class='post comments-open'>Article</article>",
    "<div id='social-science'>Article</div>", "<div class='social'><article class='related'>Article</article></div>",
    "<form><main>Article</main></form>",
    "<article>Article</article><div class='comments'><article>a comment</article></div>"])
def test_marks_drop_no_article(page):
    assert pages.main_text(page) == "Article"


@pytest.mark.parametrize("name", ["API_KEY=", "Password: ", "db_password=", "client_secret = ", "AWS_SECRET_ACCESS_KEY=", "accessToken: ", "token = "])
def test_credentials_go_whatever_their_name_looks_like(spark, name):
    secret = "x7Qm2fakeVALUE9z"  # made up for the test
    row = surrogates.pseudonymize(spark.createDataFrame([(1, f"set {name}{secret} here", None)], DOC), "key").first()
    assert secret not in row.text and row.text.startswith(f"set {name}") and row.text.endswith(" here") and row.n_replaced == 1


@pytest.mark.parametrize("page, text", [
    ("<p data-x=it's>Article don't stop</p>", "Article don't stop"),
    ('<p>One<img alt="27" monitor"> two</p>', "One two"),
    ('<p title="a > b">x</p><p class = "y">z', "x z"),
    ("<div class='search'><p>Found</p><div class='ad'>Buy</div></div><div class=menu>Home</div>", "Found Home"),
    ("<div class=ad>Buy</div><article></article>", ""),
    ("<a b='c" * 3000, None),
])
def test_odd_markup(page, text):
    found = pages.main_text(page)
    assert text is None or found == text


def test_page_columns_do_not_clash(spark):
    rows = spark.createDataFrame([("<p>Text", "http://a.b/", 7, 8)], "html string, url string, templates int, host int")
    assert [tuple(r) for r in pages.extract(rows).collect()] == [("<p>Text", "http://a.b/", 7, 8, "Text")]
    assert pages.extract(rows.limit(0)).count() == 0


def test_full_formats_get_longer_surrogates(spark):
    """All thousand numbers of one format occur, so none is free to stand for another."""
    numbers = [f"+1 555 {n:03d}" for n in range(1000)]
    entities = spark.createDataFrame([("phone", "+1555" + n[-3:]) for n in numbers], "kind string, entity string")
    table = surrogates.surrogate_table(entities, "key").collect()
    assert len({r.surrogate for r in table}) == 1000 and not {r.surrogate for r in table} & {r.entity for r in table}
    docs = spark.createDataFrame([(1, "score +1000 to +1999, call +1 555 0100 22", 3, 4)], "doc_id long, text string, map int, hash int")
    row = surrogates.pseudonymize(docs, "key").first()
    assert row.text.startswith("score +1000 to +1999, call +1") and row.n_replaced == 1 and row["map"] == 3 and row["hash"] == 4


def test_stages_keep_columns_and_rows_without_id(spark):
    docs = spark.createDataFrame([(1, "a b c d e f", 5, "s"), (1, "a b c d e f", 5, "s"), (2, "a b c d e f", 6, "s"), (None, "a b c d e f", 7, "s"), (None, None, 8, "s")],
                                 "doc_id long, text string, n_replaced int, severity string")
    kept = simhash.keep_one_of_each(docs).collect()
    assert sorted((r.doc_id or 0, r.n_replaced) for r in kept) == [(0, 7), (0, 8), (1, 5)]
    labels = spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    for found in (surrogates.with_surrogates(docs), toxicity.drop_toxic(docs, labels)):
        assert found.columns == docs.columns and sorted(r.n_replaced for r in found.collect()) == [5, 5, 6, 7, 8]
        assert {r.severity for r in found.collect()} == {"s"}
    assert surrogates.pseudonymize(docs.limit(0), "key").count() == 0


@pytest.mark.parametrize("job", [simhash.near_duplicates])
def test_near_duplicates_send_no_growing_table_through_the_driver(spark, job):
    docs = spark.createDataFrame([(1, "a b c d e"), (2, "a b c d e"), (3, "v w x y z")], "doc_id long, text string")
    assert "BroadcastHashJoin" not in job(docs)._jdf.queryExecution().executedPlan().toString()


def test_kept_documents_are_not_found_by_broadcast(spark):
    docs = spark.createDataFrame([(1, "a b c d e"), (2, "a b c d e"), (3, "v w x y z")], "doc_id long, text string")
    plan = simhash.keep_one_of_each(docs)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") == 1  # ids that several rows share
