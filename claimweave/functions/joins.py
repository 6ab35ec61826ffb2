"""How tables that grow with the claims or the corpus are joined."""

from __future__ import annotations

from pyspark.sql import DataFrame


def growing(df: DataFrame) -> DataFrame:
    """``df`` as the side of a join that grows with the data.

    Such joins sort both sides. Spark judges a saved table by its compressed
    size, and would build tables many times larger in the driver's memory to
    broadcast them.
    """
    return df.hint("merge")
