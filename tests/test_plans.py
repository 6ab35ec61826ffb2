"""Plan checks: no Python in the rule-table classifier or the decoder, label
lookups broadcast, and the watermark filter pushed into the scan."""

import re

import pytest

from claimweave.operators import current
from claimweave.operators.classify import classify_lines, line_flags
from claimweave.plans import claims, external, native, reports
from claimweave.plans.common import rule_tables
from claimweave.sources.tables import ClaimTables
from pyspark.sql import functions as F


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job", [native.native_line_results, reports.category_line_money, external.finalized_lines]
)
def test_no_python_and_lookups_broadcast(spark, sf001, job):
    plan = plan_text(job(spark, sf001))
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "BroadcastHashJoin" in plan


def test_only_needed_columns_are_read(spark, sf001):
    plan = plan_text(reports.provider_group_mix(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "claim_lines" in line][0]
    assert "icddiag2" not in scan and "poa1" not in scan and "billed" not in scan


@pytest.mark.parametrize("job", [claims.prepared_claims, claims.conform_to_layout, claims.encode_claim_records])
def test_wide_claim_lines_are_shuffled_once(spark, sf001, job):
    plan = plan_text(job(spark, sf001))
    shuffles = [line for line in plan.splitlines() if "Exchange " in line and "Broadcast" not in line]
    by_claim = [line for line in shuffles if "claimid" in line]
    assert not by_claim, "folding lines into claims must not shuffle them again"
    assert sum("REPARTITION_BY_COL" in line and "member_id" in line for line in shuffles) == 1


@pytest.mark.parametrize("job", [claims.prepared_claims, claims.conform_to_layout, claims.encode_claim_records])
def test_partitions_of_wide_lines_grow_with_the_table(spark, sf001, monkeypatch, job):
    lines = ClaimTables(spark, sf001).claim_lines().count()
    monkeypatch.setattr(current, "PARTITION_LINES", lines // 40)
    shuffles = [line for line in plan_text(job(spark, sf001)).splitlines() if "REPARTITION_BY_NUM" in line]
    assert sum("(member_id" in line for line in shuffles) == 1
    assert all(int(re.search(r", (\d+)\)", line).group(1)) >= 40 for line in shuffles)


def test_saved_classified_lines_hold_only_what_results_take(spark, sf001):
    columns = set(native.saved_flagged_lines(spark, sf001).columns)
    assert columns.isdisjoint({"hcpcs", "icddiag1", "paid", "providerid", "dx_group", "has_significant"})


def test_saved_classified_lines_are_narrow(spark, sf001):
    columns = set(native.saved_flagged_lines(spark, sf001).columns)
    assert columns.isdisjoint({"icddiag2", "poa1", "modifier", "providerzip", "claim_todate"})


def test_claim_results_shuffle_wide_lines_once(spark, sf001):
    plan = plan_text(native.native_claim_results(spark, sf001))
    assert sum("REPARTITION_BY_COL" in line and "(member_id" in line for line in plan.splitlines()) == 1


def test_claim_and_visit_facts_are_not_broadcast(spark, sf001):
    rules = rule_tables(spark, sf001)
    lines = spark.range(3).selectExpr("id as sequencenumber", "string(id) as member_id", "string(id) as claimid", "'99213' as hcpcs", "'A00' as icddiag1",
                                      "date_add(date'2024-01-02', int(id)) as fromdate", "date_add(date'2024-01-02', int(id)) as claim_fromdate")
    plan = plan_text(line_flags(classify_lines(lines, rules), rules.codes))
    joins = [line for line in plan.splitlines() if "Join [member_id" in line]
    assert len(joins) >= 3 and all("SortMergeJoin" in line for line in joins)
