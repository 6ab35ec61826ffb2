"""Data-quality and utilization reports over the delivered tables.

Every job takes the Spark session and the folder holding the tables.
Distinct counts are computed by pre-aggregating level by level (visit,
then claim, then member) rather than by several ``count(DISTINCT ...)``
in one aggregate, which would expand the input once per distinct column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimweave.operators.claims import fold_claims
from claimweave.operators.describe import group_catalog
from claimweave.plans import sql
from claimweave.plans.common import current
from claimweave.schemas import CLAIM_KEY, LINE_ID
from claimweave.sources.tables import ClaimTables

# Claims with more lines than this are cut by the classifier's item lists;
# beyond LAYOUT_SLOTS they do not fit the record layout at all.
ITEM_CAP = 450
LAYOUT_SLOTS = 999
LATE_AFTER_SECONDS = 30 * 24 * 3600


def member_year_utilization(spark: SparkSession, root: str) -> DataFrame:
    """Claims, visits, lines and paid amount per member and service year."""
    cur = current(spark, root, ["member_id", "claimid", "fromdate", "paid"])
    visits = cur.groupBy("member_id", F.year("fromdate").alias("service_year"), "claimid", "fromdate").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("paid").alias("paid")
    )
    claims = visits.groupBy("member_id", "service_year", "claimid").agg(
        F.count(F.lit(1)).alias("visits"), F.sum("lines").alias("lines"), F.sum("paid").alias("paid")
    )
    return claims.groupBy("member_id", "service_year").agg(
        F.count(F.lit(1)).alias("claims"),
        F.sum("visits").alias("visits"),
        F.sum("lines").alias("lines"),
        F.sum("paid").alias("paid"),
    )


MEMBER_YEAR_UTILIZATION_SQL = sql.with_(sql.CURRENT) + """
SELECT member_id, CAST(year(fromdate) AS INTEGER) AS service_year, count(DISTINCT claimid) AS claims,
       count(DISTINCT (claimid, fromdate)) AS visits, count(*) AS lines, sum(paid) AS paid
FROM cur GROUP BY 1, 2"""


def unknown_member_claims(spark: SparkSession, root: str) -> DataFrame:
    """Claims whose member id matches no row of the member table."""
    t = ClaimTables(spark, root)
    claims = fold_claims(
        current(spark, root, ["member_id", "claimid", "claim_fromdate"]),
        lines=F.count(F.lit(1)),
        admitdate=F.min("claim_fromdate"),
    )
    return claims.join(t.members().select("member_id"), "member_id", "left_anti").select(
        *CLAIM_KEY, "lines", "admitdate"
    )


UNKNOWN_MEMBER_CLAIMS_SQL = sql.with_(sql.CURRENT) + """
SELECT member_id, claimid, count(*) AS lines, min(claim_fromdate) AS admitdate
FROM cur WHERE member_id NOT IN (SELECT member_id FROM members)
GROUP BY member_id, claimid"""


def _seconds_between(start: str, end: str) -> F.Column:
    return F.expr(f"timestampdiff(SECOND, {start}, {end})")


def late_arriving_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines first delivered more than 30 days after their claim was."""
    lines = ClaimTables(spark, root).claim_lines()
    per_line = lines.groupBy(LINE_ID).agg(
        F.min("loaded_at").alias("first_loaded_at"),
        F.max_by(F.struct(*CLAIM_KEY), "loaded_at").alias("_claim"),
    ).select(LINE_ID, "_claim.*", "first_loaded_at")
    per_claim = per_line.groupBy(*CLAIM_KEY).agg(F.min("first_loaded_at").alias("claim_first_loaded_at"))
    joined = per_line.join(per_claim, CLAIM_KEY)
    gap = _seconds_between("claim_first_loaded_at", "first_loaded_at")
    return joined.where(F.expr(f"first_loaded_at > claim_first_loaded_at + INTERVAL '{LATE_AFTER_SECONDS}' SECOND")).select(
        LINE_ID,
        *CLAIM_KEY,
        "first_loaded_at",
        "claim_first_loaded_at",
        F.floor(gap / F.lit(86400)).cast("int").alias("days_late"),
    )


LATE_ARRIVING_LINES_SQL = """
WITH f AS (SELECT sequencenumber, min(loaded_at) AS first_loaded_at,
                  arg_max(member_id, loaded_at) AS member_id, arg_max(claimid, loaded_at) AS claimid
           FROM claim_lines GROUP BY sequencenumber),
c AS (SELECT member_id, claimid, min(first_loaded_at) AS claim_first_loaded_at FROM f GROUP BY ALL)
SELECT f.sequencenumber, f.member_id, f.claimid, f.first_loaded_at, c.claim_first_loaded_at,
       CAST(floor(epoch(f.first_loaded_at - c.claim_first_loaded_at) / 86400) AS INTEGER) AS days_late
FROM f JOIN c ON c.member_id = f.member_id AND c.claimid = f.claimid
WHERE epoch(f.first_loaded_at - c.claim_first_loaded_at) > 30 * 24 * 3600"""


def duplicate_line_report(spark: SparkSession, root: str) -> DataFrame:
    """Line ids delivered more than once: rows, versions, first and last
    load, and whether paid changed from the earliest to the latest version."""
    lines = ClaimTables(spark, root).claim_lines()
    per_id = lines.groupBy(LINE_ID).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("loaded_at").alias("versions"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.min_by("paid", "loaded_at").alias("_first_paid"),
        F.max_by("paid", "loaded_at").alias("_last_paid"),
    )
    return per_id.where(F.col("rows") > 1).select(
        LINE_ID,
        "rows",
        "versions",
        "first_loaded_at",
        "last_loaded_at",
        (~F.col("_first_paid").eqNullSafe(F.col("_last_paid"))).alias("paid_changed"),
    )


DUPLICATE_LINE_REPORT_SQL = """
WITH r AS (
  SELECT sequencenumber, count(*) AS rows, count(DISTINCT loaded_at) AS versions,
         min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
  FROM claim_lines GROUP BY sequencenumber HAVING count(*) > 1),
e AS (SELECT sequencenumber, paid FROM claim_lines
      QUALIFY row_number() OVER (PARTITION BY sequencenumber ORDER BY loaded_at) = 1),
l AS (SELECT sequencenumber, paid FROM claim_lines
      QUALIFY row_number() OVER (PARTITION BY sequencenumber ORDER BY loaded_at DESC) = 1)
SELECT r.*, e.paid IS DISTINCT FROM l.paid AS paid_changed
FROM r JOIN e USING (sequencenumber) JOIN l USING (sequencenumber)"""


def service_date_outside_span(spark: SparkSession, root: str) -> DataFrame:
    """Lines whose service date lies outside their claim's date span."""
    cur = current(spark, root, ["member_id", "claimid", "fromdate", "claim_fromdate", "claim_todate"])
    spans = fold_claims(cur, admitdate=F.min("claim_fromdate"), dischargedate=F.max("claim_todate"))
    joined = cur.select(LINE_ID, *CLAIM_KEY, "fromdate").join(spans, CLAIM_KEY)
    outside = (F.col("fromdate") < F.col("admitdate")) | (F.col("fromdate") > F.col("dischargedate"))
    return joined.where(outside).select(LINE_ID, *CLAIM_KEY, "fromdate", "admitdate", "dischargedate")


SERVICE_DATE_OUTSIDE_SPAN_SQL = sql.with_(sql.CURRENT) + """,
s AS (SELECT member_id, claimid, min(claim_fromdate) AS admitdate, max(claim_todate) AS dischargedate
      FROM cur GROUP BY ALL)
SELECT l.sequencenumber, l.member_id, l.claimid, l.fromdate, s.admitdate, s.dischargedate
FROM cur l JOIN s ON s.member_id = l.member_id AND s.claimid = l.claimid
WHERE l.fromdate < s.admitdate OR l.fromdate > s.dischargedate"""


def charge_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Claims whose header total differs, in cents, from their line charges."""
    cur = current(spark, root, ["member_id", "claimid", "mr_paid", "paid"])
    sums = fold_claims(
        cur,
        totalcharges=F.coalesce(F.sum("mr_paid"), F.lit(0.0)),
        line_charges=F.coalesce(F.sum(F.abs("paid")), F.lit(0.0)),
    )
    return sums.where(F.round("totalcharges", 2) != F.round("line_charges", 2)).select(
        *CLAIM_KEY, "totalcharges", "line_charges", (F.col("totalcharges") - F.col("line_charges")).alias("difference")
    )


CHARGE_RECONCILIATION_SQL = sql.with_(sql.CURRENT) + """,
s AS (SELECT member_id, claimid, coalesce(sum(mr_paid), 0.0) AS totalcharges,
             coalesce(sum(abs(paid)), 0.0) AS line_charges FROM cur GROUP BY ALL)
SELECT member_id, claimid, totalcharges, line_charges, totalcharges - line_charges AS difference
FROM s WHERE round(totalcharges, 2) <> round(line_charges, 2)"""


def oversized_claims(spark: SparkSession, root: str) -> DataFrame:
    """Claims with more lines than the classifier returns (450) and whether
    they also exceed the record layout (999 slots)."""
    cur = current(spark, root, ["member_id", "claimid", "providerid"])
    claims = fold_claims(cur, first=["providerid"], lines=F.count(F.lit(1)))
    return claims.where(F.col("lines") > ITEM_CAP).select(
        *CLAIM_KEY, "providerid", "lines", (F.col("lines") > LAYOUT_SLOTS).alias("over_layout")
    )


OVERSIZED_CLAIMS_SQL = sql.with_(sql.CURRENT, sql.FIRST_LINE) + """
SELECT c.member_id, c.claimid, f.providerid, c.lines, c.lines > 999 AS over_layout
FROM (SELECT member_id, claimid, count(*) AS lines FROM cur GROUP BY ALL) c
JOIN first_line f ON f.member_id = c.member_id AND f.claimid = c.claimid
WHERE c.lines > 450"""


def member_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Member ids listed more than once, with the number of distinct rows."""
    members = ClaimTables(spark, root).members()
    per_id = members.groupBy("member_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct("gender", "dob")).alias("distinct_rows"),
    )
    return per_id.where(F.col("rows") > 1)


MEMBER_DUPLICATES_SQL = """
SELECT member_id, count(*) AS rows, count(DISTINCT (member_id, gender, dob)) AS distinct_rows
FROM members GROUP BY member_id HAVING count(*) > 1"""


def load_group_lookups(spark: SparkSession, root: str) -> DataFrame:
    """The group catalog: every group with its type and category labels.

    The three lookups are read with declared schemas and validated: a null
    field or a repeated code fails the job.
    """
    return group_catalog(ClaimTables(spark, root).lookups())


LOAD_GROUP_LOOKUPS_SQL = """
SELECT g.finalgroup, g.group_description, g.finalgrouptype, g.finalgroupcategory, g.group_service_line,
       t.type_description, c.category_description
FROM service_groups g
LEFT JOIN group_types t ON t.finalgrouptype = g.finalgrouptype
LEFT JOIN group_categories c ON c.finalgroupcategory = g.finalgroupcategory"""
