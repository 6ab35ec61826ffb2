"""Reading the claim tables with declared schemas.

Every table lives as ``<root>/<name>.parquet``. Reads always pass the
declared schema so that column pruning and filter pushdown reach the scan
and a drifted file cannot change a type.

Wherever a job takes the folder of its tables, it also takes a dictionary of
DataFrames by table name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimweave import schemas
from claimweave.functions.columns import MAX_DIAGNOSIS_SLOTS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


Source = str | dict[str, DataFrame]


def read_table(spark: SparkSession, root: Source, name: str) -> DataFrame:
    """One named table of ``root`` with its declared schema.

    Columns of a given DataFrame may stand in any order; further ones are
    ignored, missing ones are null, and types that don't fit fail.
    """
    if isinstance(root, dict):
        schema = schemas.TABLE_SCHEMAS[name]
        return root[name].to(with_further_slots(schema, root[name].columns) if name == "claim_lines" else schema)
    schema, path = schemas.TABLE_SCHEMAS[name], table_path(root, name)
    if name == "claim_lines":
        schema = with_further_slots(schema, spark.read.parquet(path).columns)
    return spark.read.schema(schema).parquet(path)


def with_further_slots(schema: T.StructType, columns: list[str]) -> T.StructType:
    """The schema of claim lines with the further diagnosis and POA slots a file has, up to the last slot read."""
    slots = [f"{family}{n}" for family in ("icddiag", "poa") for n in range(1, MAX_DIAGNOSIS_SLOTS + 1)]
    more = [s for s in slots if s in columns and s not in schema.names]
    return T.StructType([*schema.fields, *[T.StructField(s, T.StringType()) for s in more]])


class ClaimTables:
    """The tables of one data folder, read lazily on demand."""

    def __init__(self, spark: SparkSession, root: Source):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str):
        if name in schemas.TABLE_SCHEMAS:
            return lambda: read_table(self.spark, self.root, name)
        raise AttributeError(name)

    def lookups(self) -> dict[str, DataFrame]:
        """The three label lookups, each validated (see ``validated_lookup``)."""
        return {
            "groups": validated_lookup(self.service_groups(), "finalgroup", "service_groups"),
            "types": validated_lookup(self.group_types(), "finalgrouptype", "group_types"),
            "categories": validated_lookup(
                self.group_categories(), "finalgroupcategory", "group_categories"
            ),
        }


def load_lookups(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The validated label lookups of a folder: ``groups``, ``types``, ``categories``."""
    return ClaimTables(spark, root).lookups()


def validated_lookup(df: DataFrame, key: str, name: str) -> DataFrame:
    """Fail the job that uses a lookup holding a null field or a repeated code.

    The check is part of the plan (``raise_error`` on the key column), so it
    costs no extra job: any query that reads the key raises on a bad row.
    The lookups are small fixed tables, so the count per key is cheap.
    """
    n = F.count(F.lit(1)).over(_by(key))
    any_null = None
    for c in df.columns:
        cond = F.col(c).isNull()
        any_null = cond if any_null is None else (any_null | cond)
    checked_key = (
        F.when(n > 1, F.raise_error(F.concat(F.lit(f"{name}: repeated {key} "), F.col(key))))
        .when(any_null, F.raise_error(F.lit(f"{name}: null field")))
        .otherwise(F.col(key))
    )
    return df.select(*[checked_key.alias(c) if c == key else F.col(c) for c in df.columns])


def _by(key: str):
    from pyspark.sql import Window

    return Window.partitionBy(key)
