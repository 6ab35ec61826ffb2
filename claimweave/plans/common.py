"""Shared building blocks of the jobs: current lines and the classifier
inputs, read from one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimweave.operators.classify import RuleTables
from claimweave.operators.current import current_lines, current_lines_by_member
from claimweave.sources.tables import ClaimTables

# Line columns the rule-table classifier and its reports use.
CLASSIFIER_LINE_COLUMNS = [
    "member_id",
    "claimid",
    "hcpcs",
    "fromdate",
    "claim_fromdate",
    "icddiag1",
    "paid",
    "providerid",
]


def current(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """Current line versions of the folder's ``claim_lines``."""
    return current_lines(ClaimTables(spark, root).claim_lines(), columns)


def current_by_member(spark: SparkSession, root: str, columns: list[str], claims: DataFrame | None = None) -> DataFrame:
    """Current line versions, dealt so that wide lines can be folded into claims without another shuffle."""
    return current_lines_by_member(ClaimTables(spark, root).claim_lines(), columns, claims)


def rule_tables(spark: SparkSession, root: str) -> RuleTables:
    t = ClaimTables(spark, root)
    return RuleTables(
        versions=t.rule_versions(),
        procedure_map=t.procedure_map(),
        diagnosis_map=t.diagnosis_map(),
        groups=t.service_groups(),
    )
