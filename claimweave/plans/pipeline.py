"""One pipeline for both classifiers.

``classify_claims`` prepares claims, classifies their lines either with the
rule tables or with an external batch program, restores every line id,
adds labels and saves the claim-level and line-level tables. The two
classifiers differ only in the middle step; both end in the same
line-level result schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimweave.plans import external, native


def classify_claims(
    spark: SparkSession,
    root: str,
    command: list[str] | None = None,
    options: dict[str, str] | None = None,
    out_dir: str | None = None,
    scratch_root: str | None = None,
    partitions: int | None = None,
    **program: object,
) -> DataFrame:
    """Classify every line of the folder's claims and save the results.

    ``root`` is a folder, or a dictionary of DataFrames by table name.
    ``program`` passes on further settings of an external run: its record
    layouts, labels and kept files.

    Without ``command`` the rule-table classifier runs; with it, the
    external program runs once per partition of encoded claims (see
    ``external.classify_claims_external``). Returns the saved line table.
    """
    if command is None:
        return native.classify_claims_native(spark, root, out_dir=out_dir)
    return external.classify_claims_external(
        spark, root, command, options=options, out_dir=out_dir, scratch_root=scratch_root, partitions=partitions, **program
    )
