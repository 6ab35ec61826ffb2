"""Helpers the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimweave import session


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` of a data folder."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    Later uses read the files, so work is done once and a lost executor
    costs a re-read. The schema is kept as it was.
    """
    path = session.fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def utf8(text: Column) -> Column:
    """A text column as UTF-8 bytes; null becomes empty."""
    return F.coalesce(text.cast("binary"), F.lit(b""))


def size_blocks(df: DataFrame, size: Column, limit: int) -> int:
    """How many blocks of about ``limit`` bytes the rows of ``df`` fill."""
    total = df.agg(F.sum(size)).first()[0] or 0
    return max(1, -(-int(total) // limit))
