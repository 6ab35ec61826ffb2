"""Paid development, provider index, derived rules and delivered lines, on rows worked out by hand.

All claims, codes and amounts are made up for the tests.
"""

import datetime as dt

import pytest

from claimweave import schemas
from claimweave.plans import delivery, development
from tests.support import assert_same_rows, duck

D = dt.date


def tables(spark, lines, **others):
    base = dict.fromkeys(schemas.CLAIM_LINES.fieldNames()) | {
        "member_id": "M", "claimid": "C", "fromdate": D(2020, 1, 9), "claim_fromdate": D(2020, 1, 9), "icddiag1": "D1", "loaded_at": dt.datetime(2020, 2, 1)}
    rows = {"claim_lines": [tuple((base | line).values()) for line in lines], **others}
    return {n: spark.createDataFrame(r, schemas.TABLE_SCHEMAS[n]) for n, r in rows.items()}


def loaded(month, day, hour=0):
    return dt.datetime(2020, month, day, hour)


def test_paid_develops_with_late_and_adjusted_lines(spark):
    found = development.paid_development(spark, tables(spark, [
        {"sequencenumber": 1, "paid": 10.0, "loaded_at": loaded(1, 20)},
        {"sequencenumber": 1, "paid": 10.0, "loaded_at": loaded(1, 20)},  # an exact repeat
        {"sequencenumber": 1, "paid": 12.5, "loaded_at": loaded(3, 31, 23)},  # an adjustment
        {"sequencenumber": 2, "paid": 7.0, "loaded_at": loaded(2, 1)},
        {"sequencenumber": 2, "paid": 8.0, "loaded_at": loaded(2, 2)},
        {"sequencenumber": 2, "paid": -8.0, "fromdate": D(2020, 3, 1), "loaded_at": loaded(4, 1)},  # moves to another service month
        {"sequencenumber": 3, "paid": None, "fromdate": D(2020, 3, 5), "loaded_at": loaded(2, 9)},  # loaded before its service
        {"sequencenumber": 4, "paid": 1.0, "fromdate": D(2020, 9, 1), "loaded_at": loaded(2, 9)},  # serviced after the last load
    ]))
    assert sorted(map(tuple, found.collect())) == [
        (D(2020, 1, 1), 0, 1, 10.0), (D(2020, 1, 1), 1, 2, 18.0), (D(2020, 1, 1), 2, 2, 20.5), (D(2020, 1, 1), 3, 1, 12.5),
        (D(2020, 3, 1), 0, 1, 0.0), (D(2020, 3, 1), 1, 2, -8.0)]


def test_provider_index_compares_with_the_mean_of_all(spark):
    rules = {"rule_versions": [("v", D(2020, 1, 1), D(2021, 1, 1))], "procedure_map": [("v", "a", "1", False), ("v", "b", "2", False), ("v", "z", "3", False)],
             "diagnosis_map": [], "service_groups": [(g, g, "2", "1", "s") for g in ("1", "2", "3")]}
    line = lambda i, provider, code, paid, **more: {"sequencenumber": i, "providerid": provider, "hcpcs": code, "paid": paid, **more}
    found = development.provider_charge_index(spark, tables(spark, [
        line(1, "P", "a", 10.0), line(2, "P", "b", -4.0), line(3, "Q", "a", 30.0), line(4, None, "b", 4.0), line(5, "P", "a", None),
        line(6, "R", "z", 0.0), line(7, "Q", "a", 99.0, claimid="no diagnosis", icddiag1=None)], **rules))
    assert {r.providerid: tuple(r)[1:] for r in found.collect()} == {
        "P": (2, 14.0, 24.0, 14 / 24), "Q": (1, 30.0, 20.0, 1.5), None: (1, 4.0, 4.0, 1.0), "R": (1, 0.0, 0.0, None)}


def record(ids, version, groups, types, flag="0"):
    n = ";".join("1" * len(ids.split(";")))
    return (0, f"M,{ids},{version},{flag},,1,{n},{groups},{types},{n},{n},4")


def test_majority_of_lines_makes_the_rule(spark, tmp_path):
    lines = [{"sequencenumber": i, "hcpcs": code} for i, code in enumerate(["a", "a", "a", "b", "b", None, "c", "c ", "d", "e"], 1)]
    output = [record("1;2;3", "v1", "20;20;30", "2;2;2"), record("4;5", "v1", "9;10", "2;2"), record("6;7", "v1", "600;0", "3;2"),
              record("8", "", "1", "2"), record("9", "v1", "1", "2", flag="5"), record("10", "v2", "7", "2")]
    found = delivery.derive_procedure_map(spark, tables(spark, lines, classifier_output=output), str(tmp_path))
    assert {tuple(r)[:4]: round(r.share, 3) for r in found.collect()} == {
        ("v1", "a", "20", 3): 0.667, ("v1", "b", "10", 2): 0.5, ("v1", "XX", "491", 1): 1.0, ("v2", "e", "7", 1): 1.0}


def test_delivered_lines_keep_every_line_and_year(spark, tmp_path):
    lines = [{"sequencenumber": 1, "paid": 5.0, "hcpcs": " x"}, {"sequencenumber": 2, "paid": -1.0, "fromdate": D(2021, 5, 5), "member_id": "unknown"},
             {"sequencenumber": 1, "paid": 6.0, "hcpcs": " X", "loaded_at": loaded(5, 1)}]
    labels = {"service_groups": [("20", "G", "2", "1", "S")], "group_types": [("2", "T")], "group_categories": [("1", "C")]}
    found = delivery.deliver_classified_lines(spark, tables(
        spark, lines, members=[("M", "F", D(1990, 1, 1))] * 2, classifier_output=[record("1", "v", "20", "2")], **labels), str(tmp_path / "out"))
    rows = {r.sequencenumber: r for r in found.collect()}
    assert (rows[1].paid, rows[1].hcpcs, rows[1].service_year, rows[1].sex, rows[1].group_description) == (6.0, " X", 2020, "F", "G")
    assert (rows[2].paid, rows[2].sex, rows[2].finalgroup, rows[2].group_service_line) == (-1.0, None, "0", "0")
    assert spark.read.parquet(str(tmp_path / "out" / "service_year=2021")).count() == 1 and len(rows) == 2


@pytest.mark.parametrize("job, statement", [
    (development.paid_development, development.PAID_DEVELOPMENT_SQL), (development.provider_charge_index, development.PROVIDER_CHARGE_INDEX_SQL),
    (delivery.derive_procedure_map, delivery.DERIVE_PROCEDURE_MAP_SQL), (delivery.deliver_classified_lines, delivery.DELIVER_CLASSIFIED_LINES_SQL)])
def test_jobs_match_their_statements(spark, odd, job, statement):
    assert_same_rows(job(spark, odd), duck(odd), statement)
