"""Saving result tables.

Results are written once as Parquet and read back, so every later use reads
the saved files instead of recomputing the plan that produced them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

CLAIM_TABLE = "claim_level.parquet"
LINE_TABLE = "line_level.parquet"


def write_results(claims: DataFrame, lines: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Save the claim-level and line-level tables under ``out_dir`` and
    return both, read back from the saved files."""
    spark = lines.sparkSession
    base = out_dir.rstrip("/")
    claims.write.mode("overwrite").parquet(f"{base}/{CLAIM_TABLE}")
    lines.write.mode("overwrite").parquet(f"{base}/{LINE_TABLE}")
    return {
        "claims": spark.read.parquet(f"{base}/{CLAIM_TABLE}"),
        "lines": spark.read.parquet(f"{base}/{LINE_TABLE}"),
    }
