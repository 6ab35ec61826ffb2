"""Strict reading of tables delivered as comma-separated text.

A delivered file has a header and quotes fields where needed; a quote inside
a quoted field is doubled. It is read with a declared schema and must match it
exactly: other column names, a row with more or fewer fields, a value that is
not of its type, an empty field or a repeated key fail the read. A rule table
with a hole in it would silently change results, so none gets through.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {"header": True, "quote": '"', "escape": '"', "multiLine": True, "enforceSchema": False, "mode": "FAILFAST",
               "dateFormat": "yyyy-MM-dd", "encoding": "UTF-8"}


class DeliveryError(ValueError):
    """A delivered table breaks a rule that every table must keep."""


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows of a delivered file or folder; evaluating all columns fails on a malformed row."""
    return spark.read.options(**CSV_OPTIONS).schema(schema).csv(path)


def broken_rows(table: DataFrame, key: list[str], shown: int = 5) -> list[str]:
    """What is wrong with a table's rows: fields without a value and repeated keys, with a few examples."""
    empty = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in table.columns])
    holes = table.where(empty).limit(shown).collect()
    repeated = table.groupBy(*key).agg(F.count("*").alias("rows")).where("rows > 1").limit(shown).collect()
    return ([f"a field without a value in {r.asDict()}" for r in holes]
            + [f"{r['rows']} rows of key {[r[k] for k in key]}" for r in repeated])


def load_delivery(spark: SparkSession, folder: str, schemas: dict[str, T.StructType], keys: dict[str, list[str]],
                  out_dir: str) -> dict[str, DataFrame]:
    """Read ``<folder>/<name>.csv`` for each schema, check it and save it as Parquet.

    Returns the saved tables. All tables are checked before the first error is
    raised, so one ``DeliveryError`` names all that is wrong with their rows.
    """
    saved, problems = {}, []
    for name, schema in schemas.items():
        path = f"{out_dir}/{name}.parquet"
        read_csv(spark, f"{folder.rstrip('/')}/{name}.csv", schema).write.parquet(path)  # parses every field
        saved[name] = spark.read.schema(schema).parquet(path)
        problems += [f"{name}: {p}" for p in broken_rows(saved[name], keys[name])]
    if problems:
        raise DeliveryError("; ".join(problems))
    return saved
