"""Second chances for claims that an external classifier run left out.

``retry_failed_claims`` sends only those claims to a program again and merges
its answers into the line results. ``quarantine_failing_claims`` gets answers
from a program that stops on some records: those records are found and set
aside, all others are classified.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimweave import session
from claimweave.operators import results as R
from claimweave.operators.claims import RECORD_COLUMNS
from claimweave.operators.current import line_spine
from claimweave.operators.describe import describe_codes
from claimweave.operators.external import quarantined_records, run_external, run_isolating
from claimweave.operators.layout import arrange_claims, claim_records
from claimweave.plans.common import current, current_by_member
from claimweave.plans.external import _no_null_rows, decoded_answers, encoded_claims, finalize_line_results, valid_records
from claimweave.schemas import CLAIM_KEY, CLAIM_LAYOUT, CLAIM_RESULT, LINE_ID, LINE_RESULT, RESULT_RECORD
from claimweave.sources.records import encode_records, parse_records
from claimweave.sources.tables import ClaimTables


def failed_claims(spark: SparkSession, root: str) -> DataFrame:
    """Claims with a current line that no valid, aligned record lists."""
    valid, _ = valid_records(spark, root)
    listed = R.unpack_records(R.aligned_items(valid), items={}).select(LINE_ID).where(F.col(LINE_ID).isNotNull()).distinct()
    return current(spark, root, CLAIM_KEY).join(listed, LINE_ID, "left_anti").select(*CLAIM_KEY).distinct()


def retry_failed_claims(
    spark: SparkSession,
    root: str,
    command: list[str],
    options: dict[str, str] | None = None,
    out_dir: str | None = None,
    scratch_root: str | None = None,
    partitions: int | None = None,
    claim_layout: T.StructType = CLAIM_LAYOUT,
    result_layout: T.StructType = CLAIM_RESULT,
    lines: DataFrame | None = None,
) -> DataFrame:
    """Classify the claims without results again and merge the answers in.

    ``lines`` are the saved line results to mend, by default those of
    ``finalize_line_results``. The program gets the prepared records of the
    failed claims only and answers in ``result_layout``; if it fails, so does
    the job. All lines of a retried claim take its answer, and '0' where it
    gives none. ``out_dir`` gets the retried claims (``retried``), the
    program's run, logs and malformed answers, the claim-level answers with
    every field of the layout (``claims``) and the merged line table
    (``lines``), which is returned; ``retried`` marks the lines of retried claims.
    """
    out_dir = out_dir or session.fresh_path(spark, "retried")
    t = ClaimTables(spark, root)
    base = lines if lines is not None else finalize_line_results(spark, root)
    failed_claims(spark, root).write.parquet(f"{out_dir}/retried")
    failed = spark.read.parquet(f"{out_dir}/retried")
    again = current_by_member(spark, root, RECORD_COLUMNS, failed)
    records = encode_records(arrange_claims(claim_records(again, t.members()), claim_layout))
    if partitions:
        records = records.repartition(partitions)
    run_external(records, command, scratch_root or session.fresh_path(spark, "program"), options=options).write.parquet(f"{out_dir}/run")
    answers = decoded_answers(spark.read.parquet(f"{out_dir}/run"), result_layout, out_dir)
    answers.select("partition_id", *result_layout.fieldNames()).write.parquet(f"{out_dir}/claims")
    codes = R.restore_lines(again.select(LINE_ID), R.aligned_items(answers))
    names = LINE_RESULT.fieldNames()[1:]
    mended = describe_codes(codes, t.lookups()).select(LINE_ID, F.struct(*names).alias("_new"))
    merged = base.join(mended, LINE_ID, "left").select(
        LINE_ID, *[F.when(F.col("_new").isNotNull(), F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c) for c in names],
        F.col("_new").isNotNull().alias("retried"))
    _no_null_rows(merged).write.parquet(f"{out_dir}/lines")
    return spark.read.parquet(f"{out_dir}/lines")


def quarantine_failing_claims(
    spark: SparkSession,
    root: str,
    command: list[str],
    options: dict[str, str] | None = None,
    out_dir: str | None = None,
    scratch_root: str | None = None,
    partitions: int | None = None,
    claim_layout: T.StructType = CLAIM_LAYOUT,
    result_layout: T.StructType = RESULT_RECORD,
    timeout_seconds: float | None = None,
) -> DataFrame:
    """Classify all claims with a program that stops on some of them.

    A claim is quarantined if its record stops the program even when sent
    alone; its lines get the codes '0'. ``out_dir`` gets the quarantined
    records with the program's error output (``quarantined``), the errors of
    all failed runs among the ``logs``, the claim-level answers (``claims``)
    and the line-level table (``lines``), which is returned.
    """
    out_dir = out_dir or session.fresh_path(spark, "isolated")
    t = ClaimTables(spark, root)
    records = encoded_claims(spark, root, claim_layout)
    if partitions:
        records = records.repartition(partitions)
    run_isolating(records, command, scratch_root or session.fresh_path(spark, "program"), options=options,
                  timeout_seconds=timeout_seconds).write.parquet(f"{out_dir}/run")
    run = spark.read.parquet(f"{out_dir}/run")
    quarantined_records(run).write.parquet(f"{out_dir}/quarantined")
    answers = decoded_answers(run, result_layout, out_dir)
    answers.drop("record").write.parquet(f"{out_dir}/claims")
    ids = next(f.name for f in claim_layout.fields if f.metadata.get("source", f.name) == R.ID_FIELD)
    sent = parse_records(spark.read.parquet(f"{out_dir}/quarantined"), [(f.name, T.StringType()) for f in claim_layout.fields])
    stopped = sent.select(F.explode(R.split_packed(F.col(ids)).cast("array<bigint>")).alias(LINE_ID), F.lit(True).alias("_stopped")).distinct()
    codes = R.restore_lines(line_spine(t.claim_lines()), R.aligned_items(answers))
    lines = codes.join(stopped, LINE_ID, "left").select(*codes.columns, F.coalesce("_stopped", F.lit(False)).alias("quarantined"))
    _no_null_rows(lines).write.parquet(f"{out_dir}/lines")
    return spark.read.parquet(f"{out_dir}/lines")
