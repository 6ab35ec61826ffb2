"""How paid amounts develop, and how providers' charges compare.

Every job takes the Spark session and the folder holding the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimweave.plans import sql
from claimweave.plans.native import classified_lines
from claimweave.schemas import LINE_ID
from claimweave.sources.tables import ClaimTables

MONEY = "decimal(38,6)"  # signed sums without rounding errors


def paid_development(spark: SparkSession, root: str) -> DataFrame:
    """Lines and paid amount known for each service month, month by month.

    A line's versions are reduced to the last one of each load month. Such a
    version is in force until the next: it adds its amount in its own load
    month and takes off that of the version before. These signed changes are
    summed per service and load month, and only those small sums are laid on
    the grid of all months and added up.
    """
    lines = ClaimTables(spark, root).claim_lines()
    month = lambda c: F.trunc(c, "month")
    versions = lines.groupBy(LINE_ID, month("loaded_at").alias("known")).agg(
        F.max_by(F.struct(month("fromdate").alias("service_month"), F.coalesce(F.col("paid").try_cast(MONEY), F.lit(0)).cast(MONEY).alias("paid")),
                 "loaded_at").alias("now"))
    before = F.lag("now").over(Window.partitionBy(LINE_ID).orderBy("known"))  # at most one row per load month
    signed = versions.select("known", "now", before.alias("before")).select("known", F.inline(F.array(
        F.struct(F.col("now.service_month").alias("service_month"), F.lit(1).alias("lines"), F.col("now.paid").alias("paid")),
        F.struct(F.col("before.service_month").alias("service_month"), F.lit(-1).alias("lines"), (-F.col("before.paid")).cast(MONEY).alias("paid")))))
    # What was loaded before its service month counts from that month on.
    changes = signed.where("service_month is not null").groupBy("service_month", F.greatest("known", "service_month").alias("known")).agg(
        F.sum("lines").alias("lines"), F.sum("paid").alias("paid"))
    last = F.lit(lines.agg(month(F.max("loaded_at"))).first()[0]).cast("date")
    months = lines.select(month("fromdate").alias("service_month")).distinct().where(F.col("service_month") <= last).select(
        "service_month", F.posexplode(F.sequence("service_month", last, F.expr("interval 1 month"))).alias("development_month", "known"))
    so_far = Window.partitionBy("service_month").orderBy("known")  # one row per month
    return months.join(changes, ["service_month", "known"], "left").select(
        "service_month", "development_month", F.coalesce(F.sum("lines").over(so_far), F.lit(0)).alias("lines"),
        F.round(F.coalesce(F.sum("paid").over(so_far), F.lit(0)), 2).cast("double").alias("paid"))


PAID_DEVELOPMENT_SQL = """
WITH grid AS (
  SELECT s.service_month, CAST(unnest(generate_series(s.service_month, date_trunc('month', m.last), INTERVAL 1 MONTH)) AS DATE) AS known
  FROM (SELECT DISTINCT CAST(date_trunc('month', fromdate) AS DATE) AS service_month FROM claim_lines) s, (SELECT max(loaded_at) AS last FROM claim_lines) m),
states AS (
  SELECT k.known, l.sequencenumber, arg_max(CAST(date_trunc('month', l.fromdate) AS DATE), l.loaded_at) AS service_month,
         arg_max_null(l.paid, l.loaded_at) AS paid
  FROM (SELECT DISTINCT known FROM grid) k JOIN claim_lines l ON l.loaded_at < k.known + INTERVAL 1 MONTH
  GROUP BY k.known, l.sequencenumber)
SELECT g.service_month, CAST(date_diff('month', g.service_month, g.known) AS INTEGER) AS development_month,
       count(s.sequencenumber) AS lines, round(coalesce(sum(s.paid), 0), 2) AS paid
FROM grid g LEFT JOIN states s ON s.known = g.known AND s.service_month = g.service_month
GROUP BY g.service_month, g.known"""


def provider_charge_index(spark: SparkSession, root: str) -> DataFrame:
    """Each provider's charges against what its service groups cost on average.

    Lines are first summed per provider and group. The groups' means come from
    those sums and are joined to them, so no group's lines meet in one task.
    """
    counted = classified_lines(spark, root).where("processed and paid is not null")
    mix = counted.groupBy("providerid", "finalgroup").agg(F.count("*").alias("lines"), F.sum(F.abs("paid")).alias("charges"))
    means = mix.groupBy("finalgroup").agg((F.sum("charges") / F.sum("lines")).alias("mean"))
    totals = mix.join(means, "finalgroup").groupBy("providerid").agg(
        F.sum("lines").alias("lines"), F.sum("charges").alias("charges"), F.sum(F.col("lines") * F.col("mean")).alias("expected_charges"))
    return totals.withColumn("charge_index", F.when(F.col("expected_charges") != 0, F.col("charges") / F.col("expected_charges")))


PROVIDER_CHARGE_INDEX_SQL = sql.with_(sql.NATIVE) + """,
counted AS (SELECT providerid, abs(paid) AS charge, avg(abs(paid)) OVER (PARTITION BY finalgroup) AS expected
            FROM native WHERE processed AND paid IS NOT NULL)
SELECT providerid, count(*) AS lines, sum(charge) AS charges, sum(expected) AS expected_charges,
       CASE WHEN sum(expected) <> 0 THEN sum(charge) / sum(expected) END AS charge_index
FROM counted GROUP BY providerid"""
