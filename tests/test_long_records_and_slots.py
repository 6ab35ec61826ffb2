"""Long quoted records, further diagnosis slots, exact lateness and checks that fail under any action.

All claims and codes are made up for the tests.
"""

import datetime as dt

import pytest

from claimweave.operators import results as R
from claimweave.plans import lines, quality
from claimweave.sources.records import parse_records


def test_a_long_quoted_record_is_parsed(spark):
    ids = ";".join(str(n) for n in range(5000))
    groups = ";".join(["12"] * 4999 + ['a ""quoted"", item'])
    record = f'p1,"{ids}",v1,0,,1,"{groups}","{groups}",x,y,z,1'
    row = parse_records(spark.createDataFrame([(1, record)], "partition_id int, record string")).first()
    assert row.valid
    assert row.medicalrecordnumber == ids
    assert row.itemvisitid.endswith('a "quoted", item')


def _folder(spark, tmp_path, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/claim_lines.parquet")
    return str(tmp_path)


def test_diagnoses_beyond_the_twelfth_are_read(spark, tmp_path):
    schema = ("sequencenumber long, member_id string, claimid string, loaded_at timestamp_ntz, "
              "icddiag1 string, icddiag13 string, icddiag24 string, icddiag25 string, poa1 string")
    root = _folder(spark, tmp_path, [(1, "m", "c", dt.datetime(2024, 1, 1), "A", "M", "X", "Y", "Y")], schema)
    found = lines.diagnosis_list(spark, root).first().diagnoses
    assert [d for d in found if d] == ["A", "M", "X"]


def test_lateness_is_exact(spark, tmp_path):
    start = dt.datetime(2024, 1, 1)
    late = start + dt.timedelta(days=30)
    schema = "sequencenumber long, member_id string, claimid string, loaded_at timestamp_ntz"
    root = _folder(spark, tmp_path, [(1, "m", "c", start), (2, "m", "c", late), (3, "m", "c", late + dt.timedelta(milliseconds=500))], schema)
    assert [r.sequencenumber for r in quality.late_arriving_lines(spark, root).collect()] == [3]


def test_a_strict_null_check_fails_a_count(spark):
    df = spark.createDataFrame([(1, None), (2, "x")], "a int, b string")
    assert R.check_no_nulls(df, strict=False).count() == 2
    with pytest.raises(Exception, match="null values in column b"):
        R.check_no_nulls(df).count()


def test_a_strict_alignment_check_fails_a_count(spark):
    record = "p1,1;2;3,v1,0,,1,1;1,12;12,x;x,y;y,0;0,1"
    parsed = parse_records(spark.createDataFrame([(1, record)], "partition_id int, record string"))
    assert R.check_alignment(parsed).count() == 1
    with pytest.raises(Exception, match="misaligned classifier record"):
        R.check_alignment(parsed, strict=True).count()
