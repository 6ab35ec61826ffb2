"""What the external classifier's results are used for: delivered lines and rule tables.

Every job takes the Spark session and the folder holding the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimweave import session
from claimweave.functions.columns import procedure_code
from claimweave.operators import results as R
from claimweave.operators.claims import distinct_members
from claimweave.operators.classify import Codes
from claimweave.plans import sql
from claimweave.plans.common import current
from claimweave.plans.external import _LABELS, finalized_lines, valid_records
from claimweave.schemas import LINE_ID, LINE_RESULT
from claimweave.sources.tables import ClaimTables

SOURCE_COLUMNS = ["member_id", "claimid", "fromdate", "providerid", "hcpcs", "units", "allowed", "paid"]


def deliver_classified_lines(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Current lines with their members and classifier results, saved by service year.

    ``out_dir`` has a folder per service year, so one year can be read alone;
    a year's files follow its size. The job fails if the saved lines differ
    from the current ones in number or in money.
    """
    out_dir = out_dir or session.fresh_path(spark, "delivered_lines")
    lines = current(spark, root, SOURCE_COLUMNS)
    merged = (
        lines.join(finalized_lines(spark, root), LINE_ID)
        .join(distinct_members(ClaimTables(spark, root).members()), "member_id", "left")
        .select(LINE_ID, "member_id", "claimid", F.year("fromdate").alias("service_year"), *SOURCE_COLUMNS[2:], "sex", "birthdate",
                *LINE_RESULT.fieldNames()[1:])
    )
    merged.hint("rebalance", "service_year").write.partitionBy("service_year").parquet(out_dir)
    saved = spark.read.schema(merged.schema).parquet(out_dir).select(*merged.columns)
    total = lambda df: df.agg(F.count("*"), F.sum(F.col("paid").try_cast("decimal(38,6)"))).first()
    if total(lines) != total(saved):
        raise RuntimeError(f"lines and paid amount changed on delivery: {tuple(total(lines))} became {tuple(total(saved))}")
    return saved


DELIVER_CLASSIFIED_LINES_SQL = "WITH " + sql.DECODED + "," + sql.CURRENT + ", labelled AS (" + _LABELS + """)
SELECT c.sequencenumber, c.member_id, c.claimid, CAST(year(c.fromdate) AS INTEGER) AS service_year, c.fromdate, c.providerid, c.hcpcs,
       c.units, c.allowed, c.paid, m.gender AS sex, m.dob AS birthdate, l.* EXCLUDE (sequencenumber)
FROM cur c JOIN labelled l ON l.sequencenumber = c.sequencenumber
LEFT JOIN (SELECT DISTINCT member_id, gender, dob FROM members) m ON m.member_id = c.member_id"""


def derive_procedure_map(spark: SparkSession, root: str, out_dir: str | None = None, codes: Codes = Codes()) -> DataFrame:
    """A procedure-to-group rule table learned from the external classifier's results.

    Per rule version and procedure code, the group that most lines got wins
    (of equals, the one whose text sorts first). Clinic-visit groups come from
    the diagnosis, so they count as the visit indicator. ``lines`` are the
    lines behind a rule and ``share`` how many of them agree. The table is saved
    as ``procedure_map.parquet``, where the rule-table classifier can read it.
    """
    out_dir = out_dir or session.fresh_path(spark, "derived_rules")
    valid, _ = valid_records(spark, root)
    items = R.winning_items(R.aligned_items(valid), carry=("claimprocessedflag", "versionused")).where(
        (F.col("claimprocessedflag") == 0) & F.col("versionused").isNotNull() & ~F.col("finalgroup").isin("", R.UNRETURNED))
    group = F.when(F.col("finalgrouptype") == codes.medical_type, codes.indicator).otherwise(F.col("finalgroup"))
    votes = current(spark, root, ["hcpcs"]).join(items, LINE_ID).groupBy(
        F.col("versionused").alias("version"), procedure_code(F.col("hcpcs")).alias("hcpcs"), group.alias("finalgroup")).agg(F.count("*").alias("n"))
    rules = votes.groupBy("version", "hcpcs").agg(
        F.min_by("finalgroup", F.struct(-F.col("n"), "finalgroup")).alias("finalgroup"), F.sum("n").alias("lines"), (F.max("n") / F.sum("n")).alias("share"))
    path = f"{out_dir}/procedure_map.parquet"
    rules.write.parquet(path)
    return spark.read.parquet(path)


DERIVE_PROCEDURE_MAP_SQL = "WITH " + sql.DECODED + "," + sql.CURRENT + """,
chosen AS (
  SELECT u.sequencenumber, arg_min_null(struct_pack(g := u.finalgroup, t := u.finalgrouptype, f := r.claimprocessedflag, v := r.versionused),
                                        struct_pack(r := u.record, p := u.position)) AS b
  FROM unpacked u JOIN records r ON r.record = u.record WHERE u.aligned AND u.sequencenumber IS NOT NULL GROUP BY u.sequencenumber),
votes AS (
  SELECT h.b.v AS version, coalesce(c.hcpcs, 'XX') AS hcpcs, CASE WHEN h.b.t = '3' THEN '491' ELSE h.b.g END AS finalgroup, count(*) AS n
  FROM cur c JOIN chosen h ON h.sequencenumber = c.sequencenumber
  WHERE h.b.f = 0 AND h.b.v IS NOT NULL AND h.b.g IS NOT NULL AND h.b.g NOT IN ('', '0') GROUP BY ALL)
SELECT version, hcpcs, finalgroup, total AS lines, n / total AS share
FROM (SELECT *, sum(n) OVER (PARTITION BY version, hcpcs) AS total,
             row_number() OVER (PARTITION BY version, hcpcs ORDER BY n DESC, finalgroup) AS place FROM votes)
WHERE place = 1"""
