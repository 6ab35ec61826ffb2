"""Jobs around an external classifier: decoding its text output, turning it
into line results, auditing it, and running the program itself.

Every job takes the Spark session and the folder holding the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimweave import session
from claimweave.operators import results as R
from claimweave.operators.current import line_spine
from claimweave.operators.describe import CODE_COLUMNS, describe_codes
from claimweave.operators.external import program_logs, program_output, run_external
from claimweave.operators.layout import arrange_claims
from claimweave.plans import sql
from claimweave.plans.claims import prepared_claims
from claimweave.plans.common import current
from claimweave.plans.native import classified_lines
from claimweave.schemas import CLAIM_KEY, CLAIM_LAYOUT, LINE_ID, LINE_RESULT, RESULT_RECORD, RESULT_RECORD_FIELDS
from claimweave.sources.records import decode_records, encode_records, parse_records
from claimweave.sources.sinks import write_results
from claimweave.sources.tables import ClaimTables

FIELD_NAMES = [n for n, _ in RESULT_RECORD_FIELDS]


def valid_records(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """(valid distinct records with their text, quarantined malformed rows)."""
    return decode_records(ClaimTables(spark, root).classifier_output())


def decode_classifier_records(spark: SparkSession, root: str) -> DataFrame:
    """Typed claim-level result rows, one per distinct valid record text."""
    valid, _ = valid_records(spark, root)
    return valid.select("partition_id", *FIELD_NAMES)


def quarantined_records(spark: SparkSession, root: str) -> DataFrame:
    """Malformed classifier records with their partition and the reason."""
    _, quarantine = valid_records(spark, root)
    return quarantine


def unpack_classifier_output(spark: SparkSession, root: str) -> DataFrame:
    """One row per valid record and id position, ids paired with items."""
    valid, _ = valid_records(spark, root)
    return R.unpack_records(valid).select(
        "patientid", "position", LINE_ID, "finalgroup", "finalgrouptype", "finalgroupcategory",
        "visitid", "packagingflag",
    )


def check_alignment(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Valid records whose item lists do not line up with their ids."""
    valid, _ = valid_records(spark, root)
    return R.check_alignment(valid, strict=strict)


def _restored(spark: SparkSession, root: str) -> DataFrame:
    valid, _ = valid_records(spark, root)
    return R.restore_lines(line_spine(ClaimTables(spark, root).claim_lines()), R.aligned_items(valid))


def restore_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line id with the classifier's codes, '0' where none came back."""
    return _restored(spark, root)


def finalized_lines(spark: SparkSession, root: str) -> DataFrame:
    """Labelled line results of the external classifier (not saved)."""
    lookups = ClaimTables(spark, root).lookups()
    return describe_codes(_restored(spark, root), lookups).select(*LINE_RESULT.fieldNames())


def finalize_line_results(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Turn classifier output into saved, labelled line results.

    Writes the quarantine of malformed records, the report of misaligned
    records and the line-level table under ``out_dir``; the line table is
    checked for nulls in the writing job. Returns the saved line table.
    """
    out_dir = out_dir or session.fresh_path(spark, "finalized")
    t = ClaimTables(spark, root)
    valid, quarantine = decode_records(t.classifier_output())
    quarantine.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    R.check_alignment(valid).write.mode("overwrite").parquet(f"{out_dir}/misaligned")
    lines = finalized_lines(spark, root)
    _no_null_rows(lines).write.mode("overwrite").parquet(f"{out_dir}/lines")
    return spark.read.parquet(f"{out_dir}/lines")


def _no_null_rows(df: DataFrame) -> DataFrame:
    cols = []
    for c in df.columns:
        fail = F.raise_error(F.lit(f"null value in line result column {c}"))
        cols.append(F.when(F.col(c).isNull(), fail).otherwise(F.col(c)).alias(c))
    return df.select(*cols)


def check_no_nulls(spark: SparkSession, root: str) -> DataFrame:
    """Null count per column of the finalized line results; fails on any null."""
    return R.check_no_nulls(finalized_lines(spark, root), strict=True)


def describe_group_codes(spark: SparkSession, root: str) -> DataFrame:
    """Every (group, type, category) triple the classifier returned, counted
    by positions, with its labels; unknown combinations show the default."""
    valid, _ = valid_records(spark, root)
    lists = valid.select(*[R.split_packed(F.col(src)).alias(out) for out, src in R.CODE_ITEMS.items()])
    shortest = F.least(*[F.size(c) for c in R.CODE_ITEMS])
    zipped = F.slice(F.arrays_zip(*[F.col(c) for c in R.CODE_ITEMS]), 1, shortest)
    triples = lists.select(F.inline(zipped)).groupBy(*CODE_COLUMNS).agg(F.count(F.lit(1)).alias("items"))
    lookups = ClaimTables(spark, root).lookups()
    return describe_codes(triples, lookups).select(
        *CODE_COLUMNS, "items", "group_description", "group_service_line", "type_description",
        "category_description",
    )


def classifier_run_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per partition of a run: records, malformed, repeated and misaligned."""
    parsed = parse_records(ClaimTables(spark, root).classifier_output())
    per_part = parsed.groupBy("partition_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(~F.col("valid")).alias("malformed"),
        F.count_if(F.col("valid")).alias("_valid"),
    )
    valid, _ = valid_records(spark, root)
    counted = R.item_counts(valid)
    firsts = counted.groupBy("partition_id").agg(
        F.count(F.lit(1)).alias("_firsts"),
        F.count_if(~R.alignment_ok()).alias("misaligned"),
    )
    joined = per_part.join(firsts, "partition_id", "left")
    return joined.select(
        "partition_id",
        "records",
        "malformed",
        (F.col("_valid") - F.coalesce(F.col("_firsts"), F.lit(0))).alias("repeated"),
        F.coalesce(F.col("misaligned"), F.lit(0)).cast("bigint").alias("misaligned"),
    )


def unclassified_lines(spark: SparkSession, root: str) -> DataFrame:
    """Claims with current lines that the classifier gave no group: no valid,
    aligned record lists them, or the record's item list ends before them."""
    valid, _ = valid_records(spark, root)
    classified = R.winning_items(R.aligned_items(valid)).where("finalgroup is not null").select(LINE_ID, F.lit(True).alias("_classified"))
    flagged = current(spark, root, CLAIM_KEY).join(classified, LINE_ID, "left")
    per_claim = flagged.groupBy(*CLAIM_KEY).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("_classified").isNull()).alias("unclassified"),
    )
    return per_claim.where(F.col("unclassified") > 0)


def native_external_agreement(spark: SparkSession, root: str) -> DataFrame:
    """How often the rule-table classifier agrees with the external one,
    per external category."""
    external = _restored(spark, root)
    native = classified_lines(spark, root).select(LINE_ID, F.col("finalgroup").alias("_native"))
    joined = external.join(native, LINE_ID, "left")
    per_cat = joined.groupBy("finalgroupcategory").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("finalgroup") == F.col("_native")).alias("same_group"),
    )
    return per_cat.withColumn("agreement", F.col("same_group") / F.col("lines"))


def encoded_claims(spark: SparkSession, root: str, layout: T.StructType = CLAIM_LAYOUT) -> DataFrame:
    """Prepared claims as text records in the order of ``layout``."""
    return encode_records(arrange_claims(prepared_claims(spark, root), layout))


def run_partition_program(
    spark: SparkSession,
    root: str,
    command: list[str],
    options: dict[str, str] | None = None,
    scratch_root: str | None = None,
    partitions: int | None = None,
    claim_layout: T.StructType = CLAIM_LAYOUT,
    keep_files: bool = False,
) -> DataFrame:
    """Encode prepared claims and run ``command`` once per partition.

    ``partitions`` repartitions the records first (by claim, so one claim's
    record never splits). Returns the run's ``(partition_id, kind, value)``
    rows: output records and log lines.
    """
    records = encoded_claims(spark, root, claim_layout)
    if partitions:
        records = records.repartition(partitions)
    scratch = scratch_root or session.fresh_path(spark, "program")
    return run_external(records, command, scratch, options=options, keep_files=keep_files)


def decoded_answers(run: DataFrame, result_layout: T.StructType, out_dir: str) -> DataFrame:
    """The valid records of a saved program run, typed by ``result_layout``.

    The run's log lines are saved to ``out_dir/logs`` and its malformed
    records to ``out_dir/quarantine``.
    """
    program_logs(run).write.mode("overwrite").parquet(f"{out_dir}/logs")
    valid, quarantine = decode_records(program_output(run), [(f.name, f.dataType) for f in result_layout.fields])
    quarantine.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return valid


def classify_claims_external(
    spark: SparkSession,
    root: str,
    command: list[str],
    options: dict[str, str] | None = None,
    out_dir: str | None = None,
    scratch_root: str | None = None,
    partitions: int | None = None,
    claim_layout: T.StructType = CLAIM_LAYOUT,
    result_layout: T.StructType = RESULT_RECORD,
    labels: bool = True,
    keep_files: bool = False,
) -> DataFrame:
    """Prepare claims, run the external program on each partition, decode,
    unpack, restore, label and save claim-level and line-level tables.

    ``claim_layout`` and ``result_layout`` are the records the program reads
    and writes; results need the line ids and the packed item lists under
    their usual names. The program's output is written once to ``out_dir/run``
    and every later step reads that table, so the program never runs twice for
    one job and a lost executor does not re-run it after the write. Without
    ``labels`` the line table holds codes only; ``keep_files`` leaves the
    program's files in the scratch folder. Returns the saved line table.
    """
    out_dir = out_dir or session.fresh_path(spark, "external")
    t = ClaimTables(spark, root)
    run = run_partition_program(spark, root, command, options, scratch_root, partitions, claim_layout, keep_files)
    run.write.mode("overwrite").parquet(f"{out_dir}/run")
    valid = decoded_answers(spark.read.parquet(f"{out_dir}/run"), result_layout, out_dir)
    restored = R.restore_lines(line_spine(t.claim_lines()), R.aligned_items(valid))
    lines = describe_codes(restored, t.lookups()).select(*LINE_RESULT.fieldNames()) if labels else restored
    saved = write_results(valid.drop("record"), _no_null_rows(lines), out_dir)
    return saved["lines"]


def classifier_error_log(
    spark: SparkSession,
    root: str,
    command: list[str],
    options: dict[str, str] | None = None,
    scratch_root: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """The program's per-partition error and edit log lines, tagged by partition."""
    return program_logs(run_partition_program(spark, root, command, options, scratch_root, partitions))


_DECODED = "WITH " + sql.DECODED

DECODE_CLASSIFIER_RECORDS_SQL = _DECODED + """
SELECT partition_id, patientid, medicalrecordnumber, versionused, claimprocessedflag, claimedits, numvisits,
       itemvisitid, itemfinalgroup, itemfinalgrouptype, itemfinalgroupcategory, itempackagingflag,
       overallclaimtype
FROM records"""

UNPACK_CLASSIFIER_OUTPUT_SQL = _DECODED + """
SELECT patientid, position, sequencenumber, finalgroup, finalgrouptype, finalgroupcategory, visitid,
       packagingflag
FROM unpacked"""

CHECK_ALIGNMENT_SQL = _DECODED + """
SELECT patientid, medicalrecordnumber, CAST(n AS INTEGER) AS id_count,
       CAST(least(len(l_v), len(l_g), len(l_t), len(l_c), len(l_p)) AS INTEGER) AS shortest,
       CAST(greatest(len(l_v), len(l_g), len(l_t), len(l_c), len(l_p)) AS INTEGER) AS longest
FROM counted WHERE NOT aligned"""

RESTORE_LINES_SQL = _DECODED + """
SELECT sequencenumber, finalgroup, finalgrouptype, finalgroupcategory FROM restored"""

_LABELS = """
SELECT r.sequencenumber, r.finalgroup, r.finalgrouptype, r.finalgroupcategory,
       coalesce(g.group_description, 'Claim could not be processed') AS group_description,
       coalesce(g.group_service_line, '0') AS group_service_line,
       coalesce(t.type_description, 'Claim could not be processed') AS type_description,
       coalesce(c.category_description, 'Claim could not be processed') AS category_description
FROM restored r
LEFT JOIN service_groups g ON g.finalgroup = r.finalgroup AND g.finalgrouptype = r.finalgrouptype
                          AND g.finalgroupcategory = r.finalgroupcategory
LEFT JOIN group_types t ON t.finalgrouptype = r.finalgrouptype
LEFT JOIN group_categories c ON c.finalgroupcategory = r.finalgroupcategory"""

FINALIZE_LINE_RESULTS_SQL = _DECODED + _LABELS

CHECK_NO_NULLS_SQL = _DECODED + ", labelled AS (" + _LABELS + """)
SELECT column_name, nulls FROM (
  SELECT 'sequencenumber' AS column_name, count(*) FILTER (WHERE sequencenumber IS NULL) AS nulls FROM labelled
  UNION ALL SELECT 'finalgroup', count(*) FILTER (WHERE finalgroup IS NULL) FROM labelled
  UNION ALL SELECT 'finalgrouptype', count(*) FILTER (WHERE finalgrouptype IS NULL) FROM labelled
  UNION ALL SELECT 'finalgroupcategory', count(*) FILTER (WHERE finalgroupcategory IS NULL) FROM labelled
  UNION ALL SELECT 'group_description', count(*) FILTER (WHERE group_description IS NULL) FROM labelled
  UNION ALL SELECT 'group_service_line', count(*) FILTER (WHERE group_service_line IS NULL) FROM labelled
  UNION ALL SELECT 'type_description', count(*) FILTER (WHERE type_description IS NULL) FROM labelled
  UNION ALL SELECT 'category_description', count(*) FILTER (WHERE category_description IS NULL) FROM labelled)"""

DESCRIBE_GROUP_CODES_SQL = _DECODED + """,
triples AS (
  SELECT l_g[i] AS finalgroup, l_t[i] AS finalgrouptype, l_c[i] AS finalgroupcategory
  FROM (SELECT l_g, l_t, l_c, unnest(range(1, least(len(l_g), len(l_t), len(l_c)) + 1)) AS i FROM lists)),
counts AS (SELECT finalgroup, finalgrouptype, finalgroupcategory, count(*) AS items FROM triples GROUP BY ALL)
SELECT r.finalgroup, r.finalgrouptype, r.finalgroupcategory, r.items,
       coalesce(g.group_description, 'Claim could not be processed') AS group_description,
       coalesce(g.group_service_line, '0') AS group_service_line,
       coalesce(t.type_description, 'Claim could not be processed') AS type_description,
       coalesce(c.category_description, 'Claim could not be processed') AS category_description
FROM counts r
LEFT JOIN service_groups g ON g.finalgroup = r.finalgroup AND g.finalgrouptype = r.finalgrouptype
                          AND g.finalgroupcategory = r.finalgroupcategory
LEFT JOIN group_types t ON t.finalgrouptype = r.finalgrouptype
LEFT JOIN group_categories c ON c.finalgroupcategory = r.finalgroupcategory"""

CLASSIFIER_RUN_AUDIT_SQL = _DECODED + """,
per_part AS (
  SELECT partition_id, count(*) AS records, count(*) FILTER (WHERE NOT valid) AS malformed,
         count(*) FILTER (WHERE valid) AS v
  FROM checked GROUP BY partition_id),
firsts AS (
  SELECT partition_id, count(*) AS k, count(*) FILTER (WHERE NOT aligned) AS misaligned
  FROM counted GROUP BY partition_id)
SELECT p.partition_id, p.records, p.malformed, p.v - coalesce(f.k, 0) AS repeated,
       coalesce(f.misaligned, 0) AS misaligned
FROM per_part p LEFT JOIN firsts f ON f.partition_id = p.partition_id"""

UNCLASSIFIED_LINES_SQL = _DECODED + "," + sql.CURRENT + """
SELECT c.member_id, c.claimid, count(*) AS lines, count(*) FILTER (WHERE b.b.g IS NULL) AS unclassified
FROM cur c LEFT JOIN best b ON b.sequencenumber = c.sequencenumber
GROUP BY c.member_id, c.claimid
HAVING count(*) FILTER (WHERE b.b.g IS NULL) > 0"""

NATIVE_EXTERNAL_AGREEMENT_SQL = _DECODED + "," + sql.NATIVE + """
SELECT r.finalgroupcategory, count(*) AS lines, count(*) FILTER (WHERE r.finalgroup = n.finalgroup) AS same_group,
       count(*) FILTER (WHERE r.finalgroup = n.finalgroup) / count(*) AS agreement
FROM restored r LEFT JOIN native n ON n.sequencenumber = r.sequencenumber
GROUP BY r.finalgroupcategory"""


def classifier_claim_status(spark: SparkSession, root: str) -> DataFrame:
    """How the external classifier reported its claims: per rule version,
    processed flag and claim type, the distinct valid records and the line
    ids they list."""
    valid, _ = valid_records(spark, root)
    counted = R.item_counts(valid)
    return counted.groupBy("versionused", "claimprocessedflag", "overallclaimtype").agg(
        F.count(F.lit(1)).alias("claims"), F.sum("id_count").alias("lines")
    )


CLASSIFIER_CLAIM_STATUS_SQL = _DECODED + """
SELECT versionused, claimprocessedflag, overallclaimtype, count(*) AS claims, sum(n) AS lines
FROM counted GROUP BY 1, 2, 3"""
