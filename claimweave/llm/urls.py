"""Allow or block URLs by a list of rules, and by rules learned from labelled URLs.

Listed rules name a host and the start of a path. For all other URLs, frequent
pattern mining looks for combinations of URL parts (labels of the host, words
of the path, names of parameters) that go together with blocked URLs. Rules
need enough support and confidence, and one that a shorter rule covers just as
well is dropped. An inverted index finds the rules a URL may fulfil by one of
their parts; the others are checked then.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimweave.llm.common import read, saved

ALLOW, BLOCK = "allow", "block"
LISTED = {"org/": ALLOW, "example.org/es/": BLOCK, "example.org/en/1": BLOCK, "com/fr/": ALLOW, "com/de/": BLOCK}
MIN_SUPPORT = 0.001  # share of the labelled URLs that a rule must hold for
MIN_URLS = 20  # and their number at least, so that chance makes no rules of few examples
MIN_CONFIDENCE = 0.9  # share of the labelled URLs with a rule's parts that are blocked
BLOCKED = "blocked"  # marks blocked URLs among their parts, which all start with a sign


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lower-cased; empty for a null or other text."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty for a null or a text without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def listed_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, else null: its host or a subdomain of it, and a path that starts like its own."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r.index("/"), r)):  # the last one that fits wins
        name, start = rule[:rule.index("/")], rule[rule.index("/"):]
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def parts_of(host: Column, path: Column, url: Column) -> Column:
    """The distinct parts of a URL, marked by where they stand: ``.`` host, ``/`` path, ``?`` parameters."""
    query = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^[^#?]*\?([^#]*)", 1)
    words = lambda text, cut, sign: F.transform(F.filter(F.split(F.lower(text), cut), lambda w: w != ""), lambda w: F.concat(F.lit(sign), w))
    names = F.regexp_replace(query, r"=[^&;]*", "")
    return F.array_distinct(F.concat(words(host, r"\.", "."), words(path, r"[^\p{L}\p{N}]+", "/"), words(names, "[&;]", "?")))


def learned_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE,
                  min_urls: int = MIN_URLS) -> DataFrame:
    """``parts, confidence, support`` of the rules that block, mined from rows ``parts, blocked``."""
    min_support = min(1.0, max(min_support, min_urls / max(1, labelled.count())))
    items = F.when(F.col("blocked"), F.array_append("parts", F.lit(BLOCKED))).otherwise(F.col("parts"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(labelled.select(items.alias("items")))
    found = saved(model.associationRules.where(F.col("consequent")[0] == BLOCKED).select(
        F.array_sort("antecedent").alias("parts"), "confidence", "support"), "url-rules")
    # A rule is covered by one with some of its parts and no less confidence; both share that one's first part.
    shorter = found.select(F.col("parts")[0].alias("part"), F.col("parts").alias("fewer"), F.col("confidence").alias("other"))
    covered = found.select("parts", "confidence", F.explode("parts").alias("part")).join(shorter, "part").where(
        (F.size("fewer") < F.size("parts")) & (F.col("other") >= F.col("confidence")) & (F.size(F.array_except("fewer", "parts")) == 0))
    return found.join(covered.select("parts").distinct(), "parts", "left_anti")


def fulfilled(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The distinct ``parts`` of ``urls`` that fulfil a rule.

    The index lists every rule under one of its parts, the one that fewest
    rules have, so a part that nearly all URLs have leads to few rules.
    """
    uses = rules.select("parts", F.explode("parts").alias("part"))
    rarity = uses.groupBy("part").agg(F.count("*").alias("n"))
    index = uses.join(rarity, "part").groupBy("parts").agg(F.min_by("part", F.struct("n", "part")).alias("part"))
    distinct = urls.select("parts").distinct()
    met = distinct.select("parts", F.explode("parts").alias("part")).join(index.withColumnRenamed("parts", "needed"), "part")
    return met.where(F.size(F.array_except("needed", "parts")) == 0).select("parts").distinct()


def judge(urls: DataFrame, labelled: DataFrame, rules: dict[str, str] = LISTED, url_col: str = "url",
          min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE, min_urls: int = MIN_URLS) -> DataFrame:
    """``urls`` with last columns ``host, path, rule, verdict`` (own ones of these names are replaced).

    ``rule`` is the longest listed rule that fits, and decides; it is null
    where none fits. Such URLs are blocked if they fulfil a learned rule, and
    allowed otherwise. Learning takes the URLs that a listed rule decides, and
    those of ``labelled`` (``url, blocked``), where a null label is left out.

    Rows are kept one for one. A null URL has an empty host and path, no
    parts, and is allowed. Without labelled URLs nothing is learned.
    """
    added = ("host", "path", "rule", "verdict")
    url, kept = F.col(url_col), [c for c in urls.columns if c not in added or c == url_col]
    split = lambda df, text: df.select("*", host_of(text).alias("_host"), path_of(text).alias("_path")).withColumn(
        "_rule", listed_rule(F.col("_host"), F.col("_path"), rules))
    parts = lambda text: parts_of(F.col("_host"), F.col("_path"), text).alias("parts")
    judged = split(urls.select(F.struct(*kept).alias("_row"), url.alias("_url")), F.col("_url"))
    blocking = F.col("_rule").isin([r for r, verdict in rules.items() if verdict == BLOCK])
    examples = split(labelled.where("blocked is not null").select("url", "blocked"), F.col("url")).where("_rule is null")
    known = judged.where("_rule is not null").select(parts(F.col("_url")), blocking.alias("blocked")).unionByName(
        examples.select(parts(F.col("url")), "blocked"))
    learned = learned_rules(saved(known, "labelled-urls"), min_support, min_confidence, min_urls)
    open_ = judged.where("_rule is null").select(parts(F.col("_url")))
    blocked = saved(fulfilled(open_, learned), "blocked-urls").select(F.col("parts").alias("_parts"), F.lit(True).alias("_blocked"))
    open_parts = F.when(F.col("_rule").isNull(), parts_of(F.col("_host"), F.col("_path"), F.col("_url")))
    verdict = F.when(blocking | F.col("_blocked"), BLOCK).otherwise(ALLOW)
    return judged.withColumn("_parts", open_parts).join(blocked, "_parts", "left").select(
        *[F.col("_row")[c].alias(c) for c in kept], F.col("_host").alias("host"), F.col("_path").alias("path"),
        F.col("_rule").alias("rule"), verdict.alias("verdict"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL is allowed; pages that ``labels`` grades as toxic or poor are examples to block."""
    pages = read(spark, root, "pages").select("page_id", "url")
    bad = (F.col("toxic") == 1) | (F.col("quality") == 0)
    graded = pages.join(read(spark, root, "labels").select(F.col("doc_id").alias("page_id"), bad.alias("blocked")), "page_id")
    return judge(pages, graded).select("page_id", "host", "path", "rule", "verdict")
