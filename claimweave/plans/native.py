"""Jobs of the rule-table classifier.

Every job takes the Spark session and the folder holding the tables; the
rule tables (versions, procedure and diagnosis maps, service groups) are
read from the same folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimweave import session
from claimweave.operators import classify as K
from claimweave.operators.claims import chunk_fields, fold_claims, join_chunks, pack_chunks
from claimweave.operators.describe import describe_codes
from claimweave.plans import sql
from claimweave.plans.claims import prepared_claims
from claimweave.plans.common import CLASSIFIER_LINE_COLUMNS, current, rule_tables
from claimweave.schemas import CLAIM_KEY, CLAIM_RESULT, LINE_ID, LINE_RESULT
from claimweave.sources.sinks import write_results
from claimweave.sources.tables import ClaimTables


def classified_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every current line with its final codes and the facts behind them."""
    return K.classify_lines(current(spark, root, CLASSIFIER_LINE_COLUMNS), rule_tables(spark, root))


def assign_procedure_groups(spark: SparkSession, root: str) -> DataFrame:
    """Procedure group, type and category of every current line under its
    claim's rule version ('0' three times without a version)."""
    rules = rule_tables(spark, root)
    cur = current(spark, root, ["member_id", "claimid", "hcpcs", "claim_fromdate"])
    claims = K.claim_versions(fold_claims(cur, admitdate=F.min("claim_fromdate")), rules.versions)
    lines = cur.join(claims.select(*CLAIM_KEY, "versionused"), CLAIM_KEY)
    out = K.assign_procedure_groups(lines, rules)
    return out.select(LINE_ID, "procedure_group", "procedure_group_type", "procedure_group_category")


ASSIGN_PROCEDURE_GROUPS_SQL = sql.with_(sql.NATIVE) + """
SELECT sequencenumber, pgroup AS procedure_group, ptype AS procedure_group_type,
       pcategory AS procedure_group_category
FROM pt"""


def resolve_medical_visits(spark: SparkSession, root: str) -> DataFrame:
    """Final group, type and category of every current line, with the
    diagnosis used when a visit-indicator line was resolved by diagnosis."""
    return classified_lines(spark, root).select(
        LINE_ID, "finalgroup", "finalgrouptype", "finalgroupcategory", "medicalvisitdiagnosis"
    )


RESOLVE_MEDICAL_VISITS_SQL = sql.with_(sql.NATIVE) + """
SELECT sequencenumber, finalgroup, finalgrouptype, finalgroupcategory, medicalvisitdiagnosis
FROM native"""


def flagged_lines(spark: SparkSession, root: str) -> DataFrame:
    rules = rule_tables(spark, root)
    cur = current(spark, root, CLASSIFIER_LINE_COLUMNS)
    return K.line_flags(K.classify_lines(cur, rules), rules.codes)


def flag_packaged(spark: SparkSession, root: str) -> DataFrame:
    """1 on lines whose final type is the bundled (incidental) type."""
    codes = K.Codes()
    c = classified_lines(spark, root)
    return c.select(
        LINE_ID,
        F.when(F.col("finalgrouptype") == F.lit(codes.bundled_type), 1).otherwise(0).alias("itempackagingflag"),
    )


FLAG_PACKAGED_SQL = sql.with_(sql.NATIVE) + """
SELECT sequencenumber, CASE WHEN finalgrouptype = '5' THEN 1 ELSE 0 END AS itempackagingflag
FROM native"""


def flag_consolidated(spark: SparkSession, root: str) -> DataFrame:
    """1 on repeats of a significant final group within a visit."""
    return flagged_lines(spark, root).select(LINE_ID, "itemsameprocconsflag")


FLAG_CONSOLIDATED_SQL = sql.with_(sql.NATIVE) + """
SELECT n.sequencenumber,
       CASE WHEN n.finalgrouptype = '2' AND EXISTS (
         SELECT 1 FROM native o
         WHERE o.member_id = n.member_id AND o.claimid = n.claimid AND o.fromdate = n.fromdate
           AND o.finalgroup = n.finalgroup AND o.sequencenumber < n.sequencenumber)
       THEN 1 ELSE 0 END AS itemsameprocconsflag
FROM native n"""


def flag_preventive(spark: SparkSession, root: str) -> DataFrame:
    """Preventive-procedure flag and the visit preventive-diagnosis flag."""
    return flagged_lines(spark, root).select(
        LINE_ID, "itempreventiveserviceflag", "itemvisitpreventivemedicinediagnosispresentflag"
    )


FLAG_PREVENTIVE_SQL = sql.with_(sql.NATIVE) + """,
vprev AS (
  SELECT member_id, claimid, fromdate, bool_or(medical AND dxmapped AND dxprev) AS p
  FROM native GROUP BY member_id, claimid, fromdate)
SELECT n.sequencenumber,
       CASE WHEN n.processed AND n.ppreventive THEN 1 ELSE 0 END AS itempreventiveserviceflag,
       CASE WHEN n.processed AND v.p THEN 1 ELSE 0 END AS itemvisitpreventivemedicinediagnosispresentflag
FROM native n
JOIN vprev v ON v.member_id = n.member_id AND v.claimid = n.claimid AND v.fromdate = n.fromdate"""


def summarize_visits(spark: SparkSession, root: str) -> DataFrame:
    """Visit type, warning and claim type for every visit of a processed claim."""
    codes = K.Codes()
    visits = K.summarize_visits(classified_lines(spark, root), codes)
    return visits.select(
        *CLAIM_KEY, "itemvisitid", "itemoverallvisittype", "itemvisitprocessedwarning", "overallclaimtype"
    )


SUMMARIZE_VISITS_SQL = sql.with_(sql.NATIVE) + """,
v AS (
  SELECT member_id, claimid, CAST(visitid AS INTEGER) AS itemvisitid,
         CASE WHEN bool_or(finalgrouptype = '2') THEN 4 WHEN bool_or(finalgrouptype = '3') THEN 5 ELSE 6 END
           AS itemoverallvisittype,
         CASE WHEN bool_or(finalgroup = '999') THEN '01' ELSE '00' END AS itemvisitprocessedwarning
  FROM native WHERE processed GROUP BY member_id, claimid, visitid)
SELECT *, min(itemoverallvisittype) OVER (PARTITION BY member_id, claimid) AS overallclaimtype FROM v"""


def regroup_with_version(spark: SparkSession, root: str, version: str = "5.2.23.4") -> DataFrame:
    """Procedure groups of every current line under one chosen rule version,
    to preview what a rules update would change."""
    rules = rule_tables(spark, root)
    cur = current(spark, root, ["hcpcs"]).withColumn("_version", F.lit(version))
    out = K.assign_procedure_groups(cur, rules, version_col="_version")
    return out.select(LINE_ID, "hcpcs", "procedure_group", "procedure_group_type", "procedure_group_category")


REGROUP_WITH_VERSION_SQL = sql.with_(sql.CURRENT) + """
SELECT l.sequencenumber, l.hcpcs, coalesce(pm.finalgroup, '999') AS procedure_group,
       g.finalgrouptype AS procedure_group_type, g.finalgroupcategory AS procedure_group_category
FROM cur l
LEFT JOIN procedure_map pm ON pm.version = '5.2.23.4' AND pm.hcpcs = coalesce(l.hcpcs, 'XX')
LEFT JOIN service_groups g ON g.finalgroup = coalesce(pm.finalgroup, '999')"""


def native_line_results(spark: SparkSession, root: str) -> DataFrame:
    """Labelled final codes of every current line (not saved)."""
    t = ClaimTables(spark, root)
    c = classified_lines(spark, root).select(LINE_ID, "finalgroup", "finalgrouptype", "finalgroupcategory")
    return describe_codes(c, t.lookups()).select(*LINE_RESULT.fieldNames())


_DESCRIBE_SQL = """
SELECT r.sequencenumber, r.finalgroup, r.finalgrouptype, r.finalgroupcategory,
       coalesce(g.group_description, 'Claim could not be processed') AS group_description,
       coalesce(g.group_service_line, '0') AS group_service_line,
       coalesce(t.type_description, 'Claim could not be processed') AS type_description,
       coalesce(c.category_description, 'Claim could not be processed') AS category_description
FROM {src} r
LEFT JOIN service_groups g ON g.finalgroup = r.finalgroup AND g.finalgrouptype = r.finalgrouptype
                          AND g.finalgroupcategory = r.finalgroupcategory
LEFT JOIN group_types t ON t.finalgrouptype = r.finalgrouptype
LEFT JOIN group_categories c ON c.finalgroupcategory = r.finalgroupcategory"""

CLASSIFY_CLAIMS_NATIVE_SQL = sql.with_(sql.NATIVE) + _DESCRIBE_SQL.format(src="native")


def text(name: str) -> Column:
    return F.col(name).cast("string")


def native_output_values() -> dict[str, Column]:
    """Per-line outputs of the classifier, packed per claim in line order."""
    return {
        "itemvisitid": text("itemvisitid"),
        "itemlinesinvisit": text("itemlinesinvisit"),
        "itemvisitdate": F.date_format("fromdate", "yyyy-MM-dd"),
        "itemproceduregroup": F.col("procedure_group"),
        "itemfinalgroup": F.col("finalgroup"),
        "itemfinalgrouptype": F.col("finalgrouptype"),
        "itemfinalgroupcategory": F.col("finalgroupcategory"),
        "itemmedicalvisitdiagnosis": F.col("medicalvisitdiagnosis"),
        "itempackagingflag": text("itempackagingflag"),
        "itemsameprocconsflag": text("itemsameprocconsflag"),
        "itempreventiveserviceflag": text("itempreventiveserviceflag"),
        "itemvisitpreventivemedicinediagnosispresentflag": text(
            "itemvisitpreventivemedicinediagnosispresentflag"
        ),
        "itemoverallvisittype": text("itemoverallvisittype"),
        "itemvisitprocessedwarning": F.col("itemvisitprocessedwarning"),
    }


def native_claim_table(claims: DataFrame, flagged: DataFrame, codes: K.Codes) -> DataFrame:
    """The claim-level result: the 56 prepared fields echoed, the classifier's
    outputs packed per line, and every output it does not compute as a
    typed null (186 fields in all, plus ``claimid``).

    ``claims`` are prepared claims and ``flagged`` the classified, flagged
    current lines. The outputs are folded by themselves and joined to the
    claims, so that classifying never carries the wide line columns.
    """
    visits = K.summarize_visits(flagged, codes)
    with_visits = flagged.join(
        visits.select(*K.VISIT_KEY, "itemoverallvisittype", "itemvisitprocessedwarning"), K.VISIT_KEY, "left"
    )
    values = native_output_values()
    chunks = pack_chunks(
        with_visits, values,
        _version=F.max("versionused"), _processed=F.bool_or("processed"),
        _rejected=F.bool_or(F.col("principaldiagnosis").isNull()), _visits=F.max("visits_in_claim"),
        _claim_type=F.min("itemoverallvisittype"),
    )
    outputs = chunks.groupBy(F.col("member_id").alias("patientid"), "claimid").agg(
        F.max("_version").alias("_version"), F.bool_or("_processed").alias("_processed"),
        F.bool_or("_rejected").alias("_rejected"), F.max("_visits").alias("_visits"),
        F.min("_claim_type").alias("_claim_type"), *[e.alias(n) for n, e in join_chunks(list(values)).items()],
    ).select("patientid", "claimid", "_version", "_processed", "_rejected", "_visits", "_claim_type", *chunk_fields(list(values)))
    echoed = claims.drop(*[c for c in outputs.columns if c not in ("patientid", "claimid")])
    out = echoed.join(outputs, ["patientid", "claimid"])
    rejected = F.col("_rejected")
    computed = {
        "versionused": F.when(F.col("_processed"), F.col("_version")),
        "claimprocessedflag": F.when(rejected, F.lit(codes.rejected_flag)).otherwise(F.lit(0)),
        "claimedits": F.when(rejected, F.lit(codes.rejected_edit)),
        "numvisits": F.when(F.col("_processed"), F.col("_visits")).otherwise(F.lit(0)),
        "overallclaimtype": F.col("_claim_type"),
    }
    cols = [F.col("claimid")]
    for f in CLAIM_RESULT.fields:
        if f.name in computed:
            c = computed[f.name]
        elif f.name in out.columns:
            c = F.col(f.name)
        else:
            c = F.lit(None)
        cols.append(c.cast(f.dataType).alias(f.name))
    return out.select(*cols)


# What the line table and the claim table take from the classified lines.
SAVED_COLUMNS = [
    LINE_ID, *K.VISIT_KEY, "itemvisitid", "itemlinesinvisit", "visits_in_claim", "versionused", "processed", "principaldiagnosis",
    "procedure_group", "finalgroup", "finalgrouptype", "finalgroupcategory", "medicalvisitdiagnosis", "itempackagingflag",
    "itemsameprocconsflag", "itempreventiveserviceflag", "itemvisitpreventivemedicinediagnosispresentflag",
]


def saved_flagged_lines(spark: SparkSession, root: str) -> DataFrame:
    """The classified, flagged current lines, computed once and read back from the shared folder.

    Parquet keeps them far smaller than a checkpoint of their rows would.
    """
    path = session.fresh_path(spark, "classified")
    flagged_lines(spark, root).select(*SAVED_COLUMNS).write.parquet(path)
    return spark.read.parquet(path)


def native_claim_results(spark: SparkSession, root: str) -> DataFrame:
    """The 186-field claim-level result of the rule-table classifier (not saved)."""
    return native_claim_table(prepared_claims(spark, root), saved_flagged_lines(spark, root), K.Codes())


def classify_claims_native(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Classify every current line with the rule tables and save the
    line-level and claim-level tables; returns the saved line table.

    The classified lines are saved once in the shared folder, so the two
    tables are derived from one computation. The line table is checked
    for nulls inside the same job that writes it: a null fails the write.
    """
    out_dir = out_dir or session.fresh_path(spark, "native")
    flagged = saved_flagged_lines(spark, root)
    lines = describe_codes(
        flagged.select(LINE_ID, "finalgroup", "finalgrouptype", "finalgroupcategory"), ClaimTables(spark, root).lookups()
    ).select(*LINE_RESULT.fieldNames())
    saved = write_results(native_claim_table(prepared_claims(spark, root), flagged, K.Codes()), _fail_on_nulls(lines), out_dir)
    return saved["lines"]


def _fail_on_nulls(df: DataFrame) -> DataFrame:
    """Rows pass through unchanged; a null in any column raises."""
    cols = []
    for c in df.columns:
        fail = F.raise_error(F.lit(f"null value in line result column {c}"))
        cols.append(F.when(F.col(c).isNull(), fail).otherwise(F.col(c)).alias(c))
    return df.select(*cols)
