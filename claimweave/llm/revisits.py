"""Resolve "not modified" captures of a web crawl to the response they repeat.

A crawler that asks for a page it knows may get status 304: no body, only
some headers. Such a revisit stands for the latest earlier full response of
the same canonical URL, if their validators (ETag, else Last-Modified) agree.
The resolved record has that response's body, and its headers updated by
those that a 304 may change.

The as-of join first looks within time slots of a URL, then carries the last
response of each slot forward, so one URL with very many captures is spread
over its slots.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Headers of a 304 response that do not replace the stored ones: they describe a body or one connection.
KEPT_HEADERS = ["content-encoding", "content-length", "content-range", "content-type", "transfer-encoding", "connection"]


def canonical_url(url: Column) -> Column:
    """A URL without scheme, ``www.``, default port, fragment, tracking parameters and last slash, parameters sorted."""
    plain = F.regexp_replace(F.trim(url), r"#.*$", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(plain, r"^(?:[a-zA-Z]+://)?([^/?]*)", 1)), r"^www\.|:(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(plain, r"^(?:[a-zA-Z]+://)?[^/?]*([^?]*)", 1), r"/+$", "")
    query = F.array_sort(F.filter(F.split(F.regexp_extract(plain, r"\?(.*)$", 1), "&"),
                                  lambda p: (p != "") & ~p.rlike(r"^(utm_\w+|fbclid|gclid)(=|$)")))
    return F.concat(host, path, F.when(F.size(query) > 0, F.concat(F.lit("?"), F.array_join(query, "&"))).otherwise(""))


def resolve(captures: DataFrame, slot: str = "hour") -> DataFrame:
    """One row for each 304 capture: ``capture_id, url, captured_at, outcome, response_id, headers, html``.

    ``captures`` has ``capture_id, url, captured_at, status, headers`` (a map
    with lower-case names) and ``html``. ``outcome`` is ``resolved``,
    ``changed`` (validators differ), ``unverified`` (no validator in common)
    or ``unknown`` (no earlier full response, or a null url or time); only
    resolved rows have a response, its headers and body. Of responses at the
    same time the one with the largest id counts; one at the revisit's own
    time is not earlier. Repeated revisits are all returned.
    """
    light = captures.where("status in (200, 304)").select(
        "capture_id", "url", canonical_url(F.col("url")).alias("_url"), "captured_at", "status", "headers",
        F.date_trunc(slot, "captured_at").alias("_slot"))
    response = F.when(F.col("status") == 200, F.struct("captured_at", "capture_id", "headers"))
    # of the same instant, revisits come before responses
    order = F.struct("captured_at", (F.col("status") == 200).cast("int"), "capture_id")
    by_slot = Window.partitionBy("_url", "_slot").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seen = light.withColumn("_here", F.last(response, ignorenulls=True).over(by_slot)).where("status = 304")
    ends = light.where("status = 200").groupBy("_url", "_slot").agg(
        F.max_by(F.struct("captured_at", "capture_id", "headers"), F.struct("captured_at", "capture_id")).alias("_end"))
    slots = seen.select("_url", "_slot").distinct().join(ends, ["_url", "_slot"], "full")
    before = Window.partitionBy("_url").orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    carried = slots.select("_url", "_slot", F.last("_end", ignorenulls=True).over(before).alias("_earlier"))
    matched = seen.join(carried, ["_url", "_slot"], "left").withColumn("_full", F.coalesce("_here", "_earlier"))
    full = F.col("_full.headers")
    same = lambda name: F.element_at("headers", name) == F.element_at(full, name)
    outcome = (F.when(F.col("_full").isNull(), "unknown")
               .when(F.coalesce(same("etag"), same("last-modified")), "resolved")
               .when(F.coalesce(same("etag"), same("last-modified")).isNull(), "unverified").otherwise("changed"))
    judged = matched.withColumn("outcome", outcome).withColumn(
        "response_id", F.when(F.col("outcome") == "resolved", F.col("_full.capture_id")))
    news = F.map_filter("headers", lambda k, _: ~k.isin(KEPT_HEADERS))
    merged = F.map_concat(F.map_filter(full, lambda k, _: ~F.array_contains(F.map_keys(news), k)), news)
    bodies = captures.where("status = 200").select(F.col("capture_id").alias("response_id"), "html")
    return judged.select("capture_id", "url", "captured_at", "outcome", "response_id",
                         F.when(F.col("outcome") == "resolved", merged).alias("headers")).join(bodies, "response_id", "left").select(
        "capture_id", "url", "captured_at", "outcome", "response_id", "headers", "html")
