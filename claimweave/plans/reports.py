"""Reports over the rule-table classification and the rule tables.

Every aggregate is a ``groupBy`` with partial aggregation, so a hot group
(one provider, category or code holding a large share of all lines) is
combined on the map side before the shuffle. Distinct counts that only need
an estimate use mergeable sketches instead of shuffling distinct pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimweave.operators import classify as K
from claimweave.operators.claims import fold_claims
from claimweave.plans import sql
from claimweave.plans.common import current, rule_tables
from claimweave.plans.native import classified_lines, flagged_lines
from claimweave.schemas import CLAIM_KEY, LINE_ID
from claimweave.sources.tables import ClaimTables


def _charges() -> F.Column:
    return F.coalesce(F.sum(F.abs("paid")), F.lit(0.0))


def _claims() -> F.Column:
    return F.count_distinct(*CLAIM_KEY)


def top_groups_by_charges(spark: SparkSession, root: str, top: int = 20) -> DataFrame:
    """The ``top`` final groups by charged money (ties by group code)."""
    per_group = classified_lines(spark, root).groupBy("finalgroup").agg(
        F.count(F.lit(1)).alias("lines"), _charges().alias("charges")
    )
    ranked = per_group.orderBy(F.desc("charges"), F.asc("finalgroup")).limit(top)
    order = Window.orderBy(F.desc("charges"), F.asc("finalgroup"))
    return ranked.select(F.row_number().over(order).cast("int").alias("rank"), "finalgroup", "lines", "charges")


TOP_GROUPS_BY_CHARGES_SQL = sql.with_(sql.NATIVE) + """,
g AS (SELECT finalgroup, count(*) AS lines, coalesce(sum(abs(paid)), 0.0) AS charges
      FROM native GROUP BY finalgroup)
SELECT CAST(row_number() OVER (ORDER BY charges DESC, finalgroup ASC) AS INTEGER) AS rank,
       finalgroup, lines, charges
FROM g ORDER BY charges DESC, finalgroup ASC LIMIT 20"""


def category_line_money(spark: SparkSession, root: str) -> DataFrame:
    """Lines, claims and charged money per final category, with its label."""
    t = ClaimTables(spark, root)
    per_cat = classified_lines(spark, root).groupBy("finalgroupcategory").agg(
        F.count(F.lit(1)).alias("lines"), _claims().alias("claims"), _charges().alias("charges")
    )
    labels = t.lookups()["categories"]
    return per_cat.join(labels, "finalgroupcategory", "left").select(
        "finalgroupcategory", "category_description", "lines", "claims", "charges"
    )


CATEGORY_LINE_MONEY_SQL = sql.with_(sql.NATIVE) + """
SELECT n.finalgroupcategory, c.category_description, count(*) AS lines,
       count(DISTINCT (n.member_id, n.claimid)) AS claims, coalesce(sum(abs(n.paid)), 0.0) AS charges
FROM native n LEFT JOIN group_categories c ON c.finalgroupcategory = n.finalgroupcategory
GROUP BY n.finalgroupcategory, c.category_description"""


def monthly_visit_types(spark: SparkSession, root: str) -> DataFrame:
    """Visits and distinct members per service month and visit type."""
    visits = K.summarize_visits(classified_lines(spark, root), K.Codes())
    return (
        visits.withColumn("service_month", F.trunc("fromdate", "month"))
        .groupBy("service_month", "itemoverallvisittype")
        .agg(F.count(F.lit(1)).alias("visits"), F.count_distinct("member_id").alias("members"))
    )


MONTHLY_VISIT_TYPES_SQL = sql.with_(sql.NATIVE) + """,
v AS (
  SELECT member_id, claimid, fromdate,
         CASE WHEN bool_or(finalgrouptype = '2') THEN 4 WHEN bool_or(finalgrouptype = '3') THEN 5 ELSE 6 END
           AS t
  FROM native WHERE processed GROUP BY member_id, claimid, fromdate)
SELECT CAST(date_trunc('month', fromdate) AS DATE) AS service_month, t AS itemoverallvisittype,
       count(*) AS visits, count(DISTINCT member_id) AS members
FROM v GROUP BY 1, 2"""


def preventive_visits_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Visits, preventive-diagnosis visits and their members per year."""
    flagged = flagged_lines(spark, root).where("processed")
    visits = flagged.groupBy(*K.VISIT_KEY).agg(
        F.max("itemvisitpreventivemedicinediagnosispresentflag").alias("_p")
    )
    prev = F.col("_p") == 1
    return (
        visits.withColumn("service_year", F.year("fromdate"))
        .groupBy("service_year")
        .agg(
            F.count(F.lit(1)).alias("visits"),
            F.count_if(prev).alias("preventive_visits"),
            F.count_distinct(F.when(prev, F.col("member_id"))).alias("members"),
        )
    )


PREVENTIVE_VISITS_BY_YEAR_SQL = sql.with_(sql.NATIVE) + """,
v AS (SELECT member_id, claimid, fromdate, bool_or(medical AND dxmapped AND dxprev) AS p
      FROM native WHERE processed GROUP BY member_id, claimid, fromdate)
SELECT CAST(year(fromdate) AS INTEGER) AS service_year, count(*) AS visits,
       count(*) FILTER (WHERE p) AS preventive_visits,
       count(DISTINCT member_id) FILTER (WHERE p) AS members
FROM v GROUP BY 1"""


# Sketch precision: lgK = 14 gives a relative standard error near 0.8%,
# and exact counts while a category holds few distinct members.
HLL_LG_K = 14


def approx_members_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct members per final category, from mergeable
    HyperLogLog sketches (no shuffle of distinct member ids)."""
    per_cat = classified_lines(spark, root).groupBy("finalgroupcategory").agg(
        F.hll_sketch_agg("member_id", HLL_LG_K).alias("_sketch")
    )
    return per_cat.select(
        "finalgroupcategory", F.hll_sketch_estimate("_sketch").cast("double").alias("members_estimate")
    )


APPROX_MEMBERS_BY_CATEGORY_SQL = sql.with_(sql.NATIVE) + """
SELECT finalgroupcategory, CAST(count(DISTINCT member_id) AS DOUBLE) AS members_estimate
FROM native GROUP BY finalgroupcategory"""

# Rank accuracy of the quantile summaries: a rank error of at most n/1000.
QUANTILE_ACCURACY = 1000


def approx_charge_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of |paid| per final type.

    ``percentile_approx`` keeps a bounded quantile summary per group and
    merges partial summaries, so no group is ever sorted in one task.
    """
    charged = classified_lines(spark, root).where(F.col("paid").isNotNull())
    per_type = charged.groupBy("finalgrouptype").agg(
        F.count(F.lit(1)).alias("values_counted"),
        F.percentile_approx(F.abs("paid"), [0.5, 0.9], QUANTILE_ACCURACY).alias("_q"),
    )
    return per_type.select(
        "finalgrouptype",
        "values_counted",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
    )


APPROX_CHARGE_QUANTILES_SQL = sql.with_(sql.NATIVE) + """,
r AS (SELECT finalgrouptype, abs(paid) AS v,
             row_number() OVER (PARTITION BY finalgrouptype ORDER BY abs(paid)) AS k,
             count(*) OVER (PARTITION BY finalgrouptype) AS n
      FROM native WHERE paid IS NOT NULL)
SELECT finalgrouptype, max(n) AS values_counted,
       min(v) FILTER (WHERE k >= ceil(0.5 * n)) AS p50,
       min(v) FILTER (WHERE k >= ceil(0.9 * n)) AS p90
FROM r GROUP BY finalgrouptype"""


def provider_group_mix(spark: SparkSession, root: str) -> DataFrame:
    """Lines, claims and charges of each provider per final type."""
    return classified_lines(spark, root).groupBy("providerid", "finalgrouptype").agg(
        F.count(F.lit(1)).alias("lines"), _claims().alias("claims"), _charges().alias("charges")
    )


PROVIDER_GROUP_MIX_SQL = sql.with_(sql.NATIVE) + """
SELECT providerid, finalgrouptype, count(*) AS lines, count(DISTINCT (member_id, claimid)) AS claims,
       coalesce(sum(abs(paid)), 0.0) AS charges
FROM native GROUP BY providerid, finalgrouptype"""


def _claim_versions(spark: SparkSession, root: str) -> DataFrame:
    t = ClaimTables(spark, root)
    cur = current(spark, root, ["member_id", "claimid", "claim_fromdate", "icddiag1"])
    claims = fold_claims(
        cur,
        first=["icddiag1"],
        admitdate=F.min("claim_fromdate"),
        lines=F.count(F.lit(1)),
    )
    return K.claim_versions(claims, t.rule_versions())


def claims_by_rule_version(spark: SparkSession, root: str) -> DataFrame:
    """Claims, lines and rejected claims per rule version (null: none)."""
    return _claim_versions(spark, root).groupBy("versionused").agg(
        F.count(F.lit(1)).alias("claims"),
        F.sum("lines").alias("lines"),
        F.count_if(F.col("icddiag1").isNull()).alias("rejected"),
    )


CLAIMS_BY_RULE_VERSION_SQL = sql.with_(sql.NATIVE) + """
SELECT x.versionused, count(*) AS claims, sum(x.claim_lines) AS lines,
       count(*) FILTER (WHERE x.principal IS NULL) AS rejected
FROM ctx x GROUP BY x.versionused"""


def version_coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Claims without a rule version, by year and quarter of admission."""
    gaps = _claim_versions(spark, root).where(F.col("versionused").isNull())
    return (
        gaps.select(
            F.year("admitdate").alias("admit_year"), F.quarter("admitdate").alias("admit_quarter"), "lines"
        )
        .groupBy("admit_year", "admit_quarter")
        .agg(F.count(F.lit(1)).alias("claims"), F.sum("lines").alias("lines"))
    )


VERSION_COVERAGE_GAPS_SQL = sql.with_(sql.NATIVE) + """
SELECT CAST(year(admitdate) AS INTEGER) AS admit_year, CAST(quarter(admitdate) AS INTEGER) AS admit_quarter,
       count(*) AS claims, sum(claim_lines) AS lines
FROM ctx WHERE versionused IS NULL GROUP BY 1, 2"""


def unmapped_procedure_codes(spark: SparkSession, root: str) -> DataFrame:
    """Codes the version in force does not map, with lines, claims and money."""
    rules = rule_tables(spark, root)
    cur = current(spark, root, ["member_id", "claimid", "hcpcs", "claim_fromdate", "paid"])
    claims = K.claim_versions(fold_claims(cur, admitdate=F.min("claim_fromdate")), rules.versions)
    lines = cur.join(claims.where(F.col("versionused").isNotNull()).select(*CLAIM_KEY, "versionused"), CLAIM_KEY)
    lines = lines.withColumn("_code", F.coalesce("hcpcs", F.lit("XX")))
    mapped = rules.procedure_map.select(F.col("version").alias("versionused"), F.col("hcpcs").alias("_code"))
    unmapped = lines.join(mapped, ["versionused", "_code"], "left_anti")
    return unmapped.groupBy(F.col("_code").alias("hcpcs")).agg(
        F.count(F.lit(1)).alias("lines"), _claims().alias("claims"), _charges().alias("charges")
    )


UNMAPPED_PROCEDURE_CODES_SQL = sql.with_(sql.NATIVE) + """
SELECT coalesce(hcpcs, 'XX') AS hcpcs, count(*) AS lines, count(DISTINCT (member_id, claimid)) AS claims,
       coalesce(sum(abs(paid)), 0.0) AS charges
FROM pl
WHERE versionused IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM procedure_map pm WHERE pm.version = pl.versionused AND pm.hcpcs = coalesce(pl.hcpcs, 'XX'))
GROUP BY 1"""


def procedure_group_changes(spark: SparkSession, root: str) -> DataFrame:
    """Codes whose group differs between consecutive rule versions.

    Versions are ordered by ``valid_from``; the window runs over the small
    version table only, and the pairing is an equi-join on the code.
    """
    t = ClaimTables(spark, root)
    order = Window.orderBy("valid_from", "version")
    pairs = t.rule_versions().select(
        F.col("version").alias("from_version"),
        F.lead("version").over(order).alias("to_version"),
    ).where(F.col("to_version").isNotNull())
    pm = t.procedure_map().select("version", "hcpcs", "finalgroup")
    old = pm.select(F.col("version").alias("from_version"), "hcpcs", F.col("finalgroup").alias("old_group"))
    new = pm.select(F.col("version").alias("to_version"), "hcpcs", F.col("finalgroup").alias("new_group"))
    joined = old.join(pairs, "from_version").join(new, ["to_version", "hcpcs"])
    return joined.where(F.col("old_group") != F.col("new_group")).select(
        "hcpcs", "from_version", "to_version", "old_group", "new_group"
    )


PROCEDURE_GROUP_CHANGES_SQL = """
WITH p AS (SELECT version AS from_version, lead(version) OVER (ORDER BY valid_from, version) AS to_version
           FROM rule_versions)
SELECT a.hcpcs, p.from_version, p.to_version, a.finalgroup AS old_group, b.finalgroup AS new_group
FROM p
JOIN procedure_map a ON a.version = p.from_version
JOIN procedure_map b ON b.version = p.to_version AND b.hcpcs = a.hcpcs
WHERE p.to_version IS NOT NULL AND a.finalgroup <> b.finalgroup"""


def regroup_impact(spark: SparkSession, root: str, version: str = "5.2.23.4") -> DataFrame:
    """Lines, claims and charged money that would move between procedure
    groups if every current line were grouped under ``version``.

    Compares each line's procedure group under its claim's own version
    ('0' without one) with its group under the chosen version, and keeps
    the pairs that differ. Both lookups are equi-joins on the rule table.
    """
    rules = rule_tables(spark, root)
    cur = current(spark, root, ["member_id", "claimid", "hcpcs", "claim_fromdate", "paid"])
    claims = K.claim_versions(fold_claims(cur, admitdate=F.min("claim_fromdate")), rules.versions)
    lines = cur.join(claims.select(*CLAIM_KEY, "versionused"), CLAIM_KEY)
    own = K.assign_procedure_groups(lines, rules).select(
        LINE_ID, *CLAIM_KEY, "hcpcs", "paid", F.col("procedure_group").alias("current_group")
    )
    chosen = K.assign_procedure_groups(own.withColumn("_version", F.lit(version)), rules, version_col="_version")
    moved = chosen.where(F.col("current_group") != F.col("procedure_group"))
    return moved.groupBy("current_group", F.col("procedure_group").alias("new_group")).agg(
        F.count(F.lit(1)).alias("lines"), _claims().alias("claims"), _charges().alias("charges")
    )


REGROUP_IMPACT_SQL = sql.with_(sql.NATIVE) + """,
moved AS (
  SELECT pt.member_id, pt.claimid, pt.paid, pt.pgroup AS current_group,
         coalesce(pm.finalgroup, '999') AS new_group
  FROM pt LEFT JOIN procedure_map pm ON pm.version = '5.2.23.4' AND pm.hcpcs = coalesce(pt.hcpcs, 'XX'))
SELECT current_group, new_group, count(*) AS lines, count(DISTINCT (member_id, claimid)) AS claims,
       coalesce(sum(abs(paid)), 0.0) AS charges
FROM moved WHERE current_group <> new_group GROUP BY 1, 2"""
