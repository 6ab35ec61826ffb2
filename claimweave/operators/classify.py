"""A rule-table classifier for outpatient claim lines.

Instead of running an external program claim by claim, each line is
classified with set-based joins and aggregates over rule tables:

* ``rule_versions``: one version per date range, chosen by the claim's
  admit date (the least ``claim_fromdate`` of its lines);
* ``procedure_map``: procedure code -> group, per version;
* ``diagnosis_map``: diagnosis -> clinic-visit group, per version;
* ``service_groups``: group -> type and category.

Steps, all keyed on the claim ``(member_id, claimid)`` or the visit
``(member_id, claimid, fromdate)``:

1. screen: a claim whose first line has no ``icddiag1`` is rejected;
2. version: the range holding the admit date; none means unprocessed;
3. procedure group per line (unmapped codes get the not-grouped code);
4. visits: one per distinct service date of a claim;
5. a visit-indicator line in a visit without a significant procedure takes
   the group of the claim's principal diagnosis;
6. flags and summaries per line, visit and claim.

Scale notes. Claim- and visit-level facts are computed with ``groupBy``
aggregates (partial aggregation on the map side) and joined back on their
key, so one enormous claim is pre-aggregated before any shuffle and the
join back can be split by adaptive skew handling. Windows are used only on
tables with one row per visit, whose size per claim is bounded by the
number of service dates. Claim and visit facts grow with the claims, so they
are never broadcast. Rule tables are joined without broadcast hints:
the planner broadcasts them while their measured size is under
``spark.sql.autoBroadcastJoinThreshold`` and falls back to a sort-merge
join beyond it. The date-range lookup is turned into an equi-join on a
day calendar of the versions, so it never degrades into a nested loop.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimweave.functions.columns import procedure_code
from claimweave.functions.joins import growing
from claimweave.schemas import CLAIM_KEY, LINE_ID

VISIT_KEY = CLAIM_KEY + ["fromdate"]


@dataclass(frozen=True)
class Codes:
    """Special codes of the classification; all can be overridden."""

    indicator: str = "491"  # visit-indicator group, resolved by diagnosis
    unassigned: str = "999"  # not-grouped group
    unprocessed: str = "0"  # group, type and category of unprocessed claims
    significant_types: tuple[str, ...] = ("2",)  # significant-procedure types
    medical_type: str = "3"  # clinic-visit type
    bundled_type: str = "5"  # incidental (packaged) type
    rejected_flag: int = 5
    rejected_edit: str = "3122"


@dataclass
class RuleTables:
    versions: DataFrame
    procedure_map: DataFrame
    diagnosis_map: DataFrame
    groups: DataFrame
    codes: Codes = field(default_factory=Codes)


def version_calendar(versions: DataFrame) -> DataFrame:
    """One row per day a rule version is in force: ``(day, versionused)``.

    Its size grows with the calendar span of the versions (a row per day),
    not with the claims, and it lets the version lookup be an equi-join.
    If ranges ever overlap, the version that starts last wins the day.
    """
    days = versions.where(F.col("valid_to") > F.col("valid_from")).select(
        "version",
        "valid_from",
        F.explode(F.sequence("valid_from", F.date_sub("valid_to", 1))).alias("day"),
    )
    return days.groupBy("day").agg(F.max_by("version", "valid_from").alias("versionused"))


def claim_versions(claims: DataFrame, versions: DataFrame, on: str = "admitdate") -> DataFrame:
    """Add ``versionused``: the version whose range holds ``on`` (null if none)."""
    cal = version_calendar(versions).withColumnRenamed("day", "_day")
    return claims.join(cal, claims[on] == cal["_day"], "left").drop("_day")


def screen_claims(lines: DataFrame, codes: Codes = Codes()) -> DataFrame:
    """Processed flag and edit per claim: rejected without a first-line icddiag1."""
    folded = lines.groupBy(*CLAIM_KEY).agg(
        F.min_by("icddiag1", LINE_ID).alias("principaldiagnosis")
    )
    rejected = F.col("principaldiagnosis").isNull()
    return folded.select(
        *CLAIM_KEY,
        F.when(rejected, F.lit(codes.rejected_flag)).otherwise(F.lit(0)).alias("claimprocessedflag"),
        F.when(rejected, F.lit(codes.rejected_edit)).alias("claimedits"),
    )


def claim_context(lines: DataFrame, rules: RuleTables) -> DataFrame:
    """One row per claim: admit date, principal diagnosis, version, status and
    the diagnosis-based group a visit-indicator line would take."""
    codes = rules.codes
    claims = lines.groupBy(*CLAIM_KEY).agg(
        F.min("claim_fromdate").alias("admitdate"),
        F.min_by("icddiag1", LINE_ID).alias("principaldiagnosis"),
        F.count(F.lit(1)).alias("claim_lines"),
    )
    claims = claim_versions(claims, rules.versions)
    dx = rules.diagnosis_map.select(
        F.col("version").alias("versionused"),
        F.col("diagnosis").alias("principaldiagnosis"),
        F.col("finalgroup").alias("_dx_group"),
        F.col("preventive").alias("dx_preventive"),
    )
    claims = claims.join(dx, ["versionused", "principaldiagnosis"], "left")
    claims = claims.withColumn(
        "dx_group", F.coalesce(F.col("_dx_group"), F.lit(codes.unassigned))
    ).withColumn("dx_mapped", F.col("_dx_group").isNotNull())
    g = rules.groups.select(
        F.col("finalgroup").alias("dx_group"),
        F.col("finalgrouptype").alias("dx_group_type"),
        F.col("finalgroupcategory").alias("dx_group_category"),
    )
    claims = claims.join(g, "dx_group", "left")
    return claims.select(
        *CLAIM_KEY,
        "admitdate",
        "principaldiagnosis",
        "versionused",
        "claim_lines",
        (F.col("principaldiagnosis").isNotNull() & F.col("versionused").isNotNull()).alias(
            "processed"
        ),
        "dx_group",
        "dx_group_type",
        "dx_group_category",
        "dx_mapped",
        F.coalesce(F.col("dx_preventive"), F.lit(False)).alias("dx_preventive"),
    )


def assign_procedure_groups(lines: DataFrame, rules: RuleTables, version_col: str = "versionused") -> DataFrame:
    """Add the procedure group of each line under ``version_col`` with its
    type, category and preventive mark. Lines without a version get the
    unprocessed code three times; unmapped codes get the not-grouped code."""
    codes = rules.codes
    pm = rules.procedure_map.select(
        F.col("version").alias(version_col),
        F.col("hcpcs").alias("_code"),
        F.col("finalgroup").alias("_proc_group"),
        F.col("preventive").alias("_proc_preventive"),
    )
    out = lines.withColumn("_code", procedure_code(F.col("hcpcs"))).join(
        pm, [version_col, "_code"], "left"
    )
    no_version = F.col(version_col).isNull()
    out = out.withColumn(
        "procedure_group",
        F.when(no_version, F.lit(codes.unprocessed)).otherwise(
            F.coalesce(F.col("_proc_group"), F.lit(codes.unassigned))
        ),
    ).withColumn("procedure_preventive", F.coalesce(F.col("_proc_preventive"), F.lit(False)))
    g = rules.groups.select(
        F.col("finalgroup").alias("procedure_group"),
        F.col("finalgrouptype").alias("_pg_type"),
        F.col("finalgroupcategory").alias("_pg_category"),
    )
    out = out.join(g, "procedure_group", "left")
    return out.withColumn(
        "procedure_group_type", F.when(no_version, F.lit(codes.unprocessed)).otherwise(F.col("_pg_type"))
    ).withColumn(
        "procedure_group_category",
        F.when(no_version, F.lit(codes.unprocessed)).otherwise(F.col("_pg_category")),
    ).drop("_code", "_proc_group", "_proc_preventive", "_pg_type", "_pg_category")


def visit_table(lines: DataFrame, **aggregates) -> DataFrame:
    """One row per visit (claim and service date) with its id and line count.

    ``itemvisitid`` numbers a claim's dates from 1 without gaps and
    ``visits_in_claim`` counts them. The windows run over visits, at most
    one row per service date of a claim, never over lines. ``aggregates``
    adds named per-visit aggregates.
    """
    visits = lines.groupBy(*VISIT_KEY).agg(
        F.count(F.lit(1)).cast("int").alias("itemlinesinvisit"),
        *[e.alias(n) for n, e in aggregates.items()],
    )
    by_claim = Window.partitionBy(*CLAIM_KEY)
    return visits.withColumn(
        "itemvisitid", F.row_number().over(by_claim.orderBy("fromdate")).cast("int")
    ).withColumn("visits_in_claim", F.count(F.lit(1)).over(by_claim).cast("int"))


def classify_lines(lines: DataFrame, rules: RuleTables) -> DataFrame:
    """Final group, type and category of every current line, with the
    intermediate facts later steps need (version, visit, flags' inputs).

    ``lines`` are current lines carrying at least the claim key,
    ``sequencenumber``, ``hcpcs``, ``fromdate``, ``claim_fromdate`` and
    ``icddiag1``; other columns ride along.
    """
    codes = rules.codes
    ctx = claim_context(lines, rules)
    with_ctx = lines.join(growing(ctx), CLAIM_KEY)
    grouped = assign_procedure_groups(with_ctx, rules)
    visits = visit_table(
        grouped,
        has_significant=F.bool_or(F.col("procedure_group_type").isin(*codes.significant_types)),
        has_indicator=F.bool_or(F.col("procedure_group") == F.lit(codes.indicator)),
    )
    out = grouped.join(growing(visits), VISIT_KEY)
    processed = F.col("processed")
    medical = (
        processed
        & (F.col("procedure_group") == F.lit(codes.indicator))
        & ~F.col("has_significant")
    )
    unproc = F.lit(codes.unprocessed)
    return out.select(
        "*",
        medical.alias("resolved_by_diagnosis"),
        F.when(~processed, unproc)
        .when(medical, F.col("dx_group"))
        .otherwise(F.col("procedure_group"))
        .alias("finalgroup"),
        F.when(~processed, unproc)
        .when(medical, F.col("dx_group_type"))
        .otherwise(F.col("procedure_group_type"))
        .alias("finalgrouptype"),
        F.when(~processed, unproc)
        .when(medical, F.col("dx_group_category"))
        .otherwise(F.col("procedure_group_category"))
        .alias("finalgroupcategory"),
        F.when(medical, F.col("principaldiagnosis")).alias("medicalvisitdiagnosis"),
    )


def line_flags(classified: DataFrame, codes: Codes) -> DataFrame:
    """Per-line packaging, consolidation and preventive flags.

    Consolidation needs the lowest line id per (visit, significant group);
    that is a ``groupBy`` over significant lines only, joined back.
    """
    significant = F.col("finalgrouptype").isin(*codes.significant_types)
    first_of_group = (
        classified.where(significant)
        .groupBy(*VISIT_KEY, "finalgroup")
        .agg(F.min(LINE_ID).alias("_first_id"))
    )
    out = classified.join(growing(first_of_group), VISIT_KEY + ["finalgroup"], "left")
    processed = F.col("processed")
    return out.select(
        "*",
        F.when(F.col("finalgrouptype") == F.lit(codes.bundled_type), 1).otherwise(0).alias(
            "itempackagingflag"
        ),
        F.when(significant & (F.col(LINE_ID) > F.col("_first_id")), 1).otherwise(0).alias(
            "itemsameprocconsflag"
        ),
        F.when(processed & F.col("procedure_preventive"), 1).otherwise(0).alias(
            "itempreventiveserviceflag"
        ),
        F.when(
            processed
            & F.col("has_indicator")
            & ~F.col("has_significant")
            & F.col("dx_mapped")
            & F.col("dx_preventive"),
            1,
        )
        .otherwise(0)
        .alias("itemvisitpreventivemedicinediagnosispresentflag"),
    ).drop("_first_id")


def summarize_visits(classified: DataFrame, codes: Codes) -> DataFrame:
    """One row per visit of a processed claim: visit type, warning, claim type.

    Visit type is 4 with a significant final type, else 5 with a clinic-visit
    type, else 6; the warning is '01' when a line is not grouped. The claim
    type is the least visit type, over a window of visits per claim.
    """
    visits = (
        classified.where("processed")
        .groupBy(*VISIT_KEY, "itemvisitid")
        .agg(
            F.bool_or(F.col("finalgrouptype").isin(*codes.significant_types)).alias("_sig"),
            F.bool_or(F.col("finalgrouptype") == F.lit(codes.medical_type)).alias("_med"),
            F.bool_or(F.col("finalgroup") == F.lit(codes.unassigned)).alias("_unassigned"),
        )
    )
    vtype = F.when(F.col("_sig"), 4).when(F.col("_med"), 5).otherwise(6)
    visits = visits.select(
        *VISIT_KEY,
        "itemvisitid",
        vtype.alias("itemoverallvisittype"),
        F.when(F.col("_unassigned"), "01").otherwise("00").alias("itemvisitprocessedwarning"),
    )
    return visits.withColumn(
        "overallclaimtype", F.min("itemoverallvisittype").over(Window.partitionBy(*CLAIM_KEY))
    )
