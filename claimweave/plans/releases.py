"""Publishing a release of rule and label tables.

Rule authors deliver six comma-separated files. A release is loaded strictly
(see ``claimweave.sources.delivery``), its tables are compared with each other,
and the classifier's users get a summary of what each rule version changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimweave import schemas, session
from claimweave.sources.delivery import load_delivery

RELEASE_KEYS = {
    "rule_versions": ["version"],
    "procedure_map": ["version", "hcpcs"],
    "diagnosis_map": ["version", "diagnosis"],
    "service_groups": ["finalgroup"],
    "group_types": ["finalgrouptype"],
    "group_categories": ["finalgroupcategory"],
}
# Codes that a table uses, and the table that must define them.
REFERENCES = [
    ("procedure_map", "version", "rule_versions"),
    ("diagnosis_map", "version", "rule_versions"),
    ("procedure_map", "finalgroup", "service_groups"),
    ("diagnosis_map", "finalgroup", "service_groups"),
    ("service_groups", "finalgrouptype", "group_types"),
    ("service_groups", "finalgroupcategory", "group_categories"),
]


def overlapping_versions(versions: DataFrame) -> DataFrame:
    """Versions that start while an earlier one is still in force.

    Swept in order of their start: each version is held against the one
    before it that lasts longest. ``valid_to`` is exclusive, so ranges that
    touch don't overlap. Returns ``version, overlaps_with, from_date, to_date``.
    """
    earlier = Window.orderBy("valid_from", "version").rowsBetween(Window.unboundedPreceding, -1)
    in_force = versions.where(F.col("valid_from") < F.col("valid_to"))
    swept = in_force.withColumn("lasts", F.max(F.struct("valid_to", "version")).over(earlier))
    return swept.where(F.col("lasts.valid_to") > F.col("valid_from")).select(
        "version", F.col("lasts.version").alias("overlaps_with"), F.col("valid_from").alias("from_date"),
        F.least("valid_to", "lasts.valid_to").alias("to_date"))


def unknown_codes(tables: dict[str, DataFrame]) -> DataFrame:
    """Codes whose own table lacks them: ``table_name, column_name, code, rows``."""
    found = None
    for name, column, owner in REFERENCES:
        missing = tables[name].join(tables[owner].select(column), column, "left_anti").groupBy(column).agg(
            F.count("*").alias("rows")).select(F.lit(name).alias("table_name"), F.lit(column).alias("column_name"), F.col(column).alias("code"), "rows")
        found = missing if found is None else found.unionByName(missing)
    return found


def version_changes(versions: DataFrame, procedure_map: DataFrame, diagnosis_map: DataFrame) -> DataFrame:
    """What each rule version changes against the one that started before it.

    One row per version: ``previous_version``, its ``procedures``, those of
    them ``added``, the previous ones ``dropped``, those ``regrouped``, and its
    ``diagnoses``. The first version adds all its codes.
    """
    order = Window.orderBy("valid_from", "version")
    ordered = versions.select("version", F.lag("version").over(order).alias("previous_version"),
                              F.lead("version").over(order).alias("next_version"))
    own = procedure_map.select("version", "hcpcs", F.col("finalgroup").alias("now"), F.lit(None).cast("string").alias("before"))
    past = procedure_map.join(ordered.where("next_version is not null"), "version").select(
        F.col("next_version").alias("version"), "hcpcs", F.lit(None).cast("string").alias("now"), F.col("finalgroup").alias("before"))
    codes = own.unionByName(past).groupBy("version", "hcpcs").agg(F.max("now").alias("now"), F.max("before").alias("before"))
    now, before = F.col("now"), F.col("before")
    counts = codes.groupBy("version").agg(
        F.count(now).alias("procedures"), F.count_if(now.isNotNull() & before.isNull()).alias("added"),
        F.count_if(now.isNull()).alias("dropped"), F.count_if(now != before).alias("regrouped"))
    diagnoses = diagnosis_map.groupBy("version").agg(F.count("*").alias("diagnoses"))
    numbers = ["procedures", "added", "dropped", "regrouped", "diagnoses"]
    return ordered.join(counts, "version", "left").join(diagnoses, "version", "left").select(
        "version", "previous_version", *[F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in numbers])


def publish_rule_release(spark: SparkSession, delivery_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load, check and save a release of rule tables; returns what each version changes.

    ``delivery_dir`` holds one CSV file (or folder) per table. The tables go to
    ``out_dir/tables``, where the classifier's jobs can read them, and the
    findings that need a person's judgement to ``out_dir/overlapping_versions``
    and ``out_dir/unknown_codes``. Rows that break the format stop the release
    before anything is published there.
    """
    out_dir = out_dir or session.fresh_path(spark, "rule_release")
    wanted = {name: schemas.TABLE_SCHEMAS[name] for name in RELEASE_KEYS}
    checked = load_delivery(spark, delivery_dir, wanted, RELEASE_KEYS, session.fresh_path(spark, "delivery"))
    overlapping_versions(checked["rule_versions"]).write.parquet(f"{out_dir}/overlapping_versions")
    unknown_codes(checked).write.parquet(f"{out_dir}/unknown_codes")
    version_changes(checked["rule_versions"], checked["procedure_map"], checked["diagnosis_map"]).write.parquet(f"{out_dir}/version_changes")
    for name, table in checked.items():
        table.coalesce(1).write.parquet(f"{out_dir}/tables/{name}.parquet")
    return spark.read.parquet(f"{out_dir}/version_changes")
