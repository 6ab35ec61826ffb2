"""Line-level jobs: one row per current line (or line id).

Every job takes the Spark session and the folder holding the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimweave.functions import columns as C
from claimweave.operators.current import line_spine as spine_of
from claimweave.plans import sql
from claimweave.plans.common import current
from claimweave.schemas import LINE_ID
from claimweave.sources.tables import ClaimTables


def line_spine(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct line id a classification result must account for."""
    return spine_of(ClaimTables(spark, root).claim_lines())


LINE_SPINE_SQL = "SELECT DISTINCT sequencenumber FROM claim_lines"


def line_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Reported charge |paid|, units |units| and non-covered allowed - paid."""
    cur = current(spark, root, ["paid", "units", "allowed"])
    return cur.select(
        LINE_ID,
        F.abs("paid").alias("charge"),
        F.abs("units").alias("units_of_service"),
        (F.col("allowed") - F.col("paid")).alias("noncovered"),
    )


LINE_AMOUNTS_SQL = sql.with_(sql.CURRENT) + """
SELECT sequencenumber, abs(paid) AS charge, abs(units) AS units_of_service,
       allowed - paid AS noncovered
FROM cur"""


def professional_flags(spark: SparkSession, root: str) -> DataFrame:
    """1 for professional lines (service line starting with 'P'), else 0."""
    cur = current(spark, root, ["svc_line"])
    return cur.select(LINE_ID, C.professional_flag(F.col("svc_line")).alias("professional_flag"))


PROFESSIONAL_FLAGS_SQL = sql.with_(sql.CURRENT) + """
SELECT sequencenumber, CASE WHEN starts_with(svc_line, 'P') THEN 1 ELSE 0 END AS professional_flag
FROM cur"""


def procedure_defaults(spark: SparkSession, root: str) -> DataFrame:
    """Procedure code with 'XX' for a missing one, fixed action flag and drug code."""
    cur = current(spark, root, ["hcpcs"])
    return cur.select(
        LINE_ID,
        C.procedure_code(F.col("hcpcs")).alias("procedure_code"),
        F.lit(C.ACTION_FLAG).alias("action_flag"),
        F.lit(None).cast("string").alias("drug_code"),
    )


PROCEDURE_DEFAULTS_SQL = sql.with_(sql.CURRENT) + """
SELECT sequencenumber, coalesce(hcpcs, 'XX') AS procedure_code, 0 AS action_flag,
       CAST(NULL AS VARCHAR) AS drug_code
FROM cur"""


def diagnosis_list(spark: SparkSession, root: str) -> DataFrame:
    """Each line's numbered diagnosis and POA columns as ordered lists."""
    lines = ClaimTables(spark, root).claim_lines()
    diag = C.numbered_columns(lines, "icddiag")
    poa = C.numbered_columns(lines, "poa")
    cur = current(spark, root, diag + poa)
    return cur.select(
        LINE_ID, C.column_family(cur, "icddiag").alias("diagnoses"), C.column_family(cur, "poa").alias("poas")
    )


DIAGNOSIS_LIST_SQL = sql.with_(sql.CURRENT) + """
SELECT sequencenumber,
       [icddiag1, icddiag2, icddiag3, icddiag4, icddiag5, icddiag6, icddiag7, icddiag8,
        icddiag9, icddiag10, icddiag11, icddiag12] AS diagnoses,
       [poa1, poa2, poa3, poa4, poa5, poa6, poa7, poa8, poa9, poa10, poa11, poa12] AS poas
FROM cur"""


def normalized_poa(spark: SparkSession, root: str) -> DataFrame:
    """One row per line and POA slot with the raw and normalized value."""
    lines = ClaimTables(spark, root).claim_lines()
    poa = C.numbered_columns(lines, "poa")
    cur = current(spark, root, poa)
    slots = F.arrays_zip(
        F.sequence(F.lit(1), F.lit(len(poa))).alias("slot"),
        F.array(*[F.col(c) for c in poa]).alias("poa_raw"),
    )
    exploded = cur.select(LINE_ID, F.inline(slots))
    return exploded.select(
        LINE_ID,
        F.col("slot").cast("int").alias("slot"),
        "poa_raw",
        C.normalize_poa(F.col("poa_raw")).alias("poa_normalized"),
    )


NORMALIZED_POA_SQL = sql.with_(sql.CURRENT) + """,
slots AS (
  SELECT sequencenumber, unnest(range(1, 13)) AS slot,
         unnest([poa1, poa2, poa3, poa4, poa5, poa6, poa7, poa8, poa9, poa10, poa11, poa12]) AS poa_raw
  FROM cur)
SELECT sequencenumber, CAST(slot AS INTEGER) AS slot, poa_raw,
       CASE WHEN poa_raw IN ('Y', 'N', 'U', 'W') THEN poa_raw WHEN poa_raw = '1' THEN 'Y' ELSE 'N' END
         AS poa_normalized
FROM slots"""
