"""Hand-built claims covering the classification cases and odd values.

All rows, codes and labels here are made up for the tests. A small data
folder is written per test module and every job reads it like real data.
"""

import datetime as dt

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from claimweave import schemas
from claimweave.operators import results as R
from claimweave.plans import claims, external, native
from claimweave.sources.records import encode_records, parse_records
from tests.support import assert_same_rows, duck

D = dt.date
TS = dt.datetime(2024, 1, 5, 8, 0)


def line(seq, member, claim, **kw):
    base = {f.name: None for f in schemas.CLAIM_LINES.fields}
    base.update(
        sequencenumber=seq, member_id=member, claimid=claim, fromdate=D(2020, 2, 3),
        claim_fromdate=D(2020, 2, 3), claim_todate=D(2020, 2, 3), icddiag1="A01", icdversion="10",
        loaded_at=TS, paid=10.0, allowed=12.0, units=1.0, svc_line="O10",
    )
    base.update(kw)
    return base


LINES = [
    # significant procedure with a visit indicator in the same visit
    line(1, "M1", "C1", hcpcs="SIG1", modifier="59"),
    line(2, "M1", "C1", hcpcs="IND"),
    # no principal diagnosis: rejected
    line(3, "M2", "C2", hcpcs="SIG1", icddiag1=None, icddiag2="B02"),
    # ancillary line alone
    line(4, "M3", "C3", hcpcs="ANC"),
    # six lines of one significant group (two codes), then two incidental
    *[line(10 + i, "M4", "C4", hcpcs="SIG1" if i % 2 else "SIG2") for i in range(6)],
    line(16, "M4", "C4", hcpcs="INC"),
    line(17, "M4", "C4", hcpcs="INC"),
    # ancillary plus an unmapped code
    line(20, "M5", "C5", hcpcs="ANC"),
    line(21, "M5", "C5", hcpcs="NOPE"),
    # visit indicator alone with a preventive diagnosis
    line(30, "M6", "C6", hcpcs="IND", icddiag1="V700"),
    # a claim over two days; second day has only an indicator line
    line(40, "M7", "C7", hcpcs="SIG1", fromdate=D(2020, 3, 30), claim_fromdate=D(2020, 3, 31)),
    line(41, "M7", "C7", hcpcs="IND", fromdate=D(2020, 4, 1), claim_fromdate=D(2020, 4, 1)),
    # admit date on a version boundary (2020-04-01 starts version V2)
    line(50, "M8", "C8", hcpcs="CHG", claim_fromdate=D(2020, 4, 1), fromdate=D(2020, 4, 1)),
    # negative amounts, null first-line values, unknown member, null hcpcs
    line(60, "GHOST", "C9", hcpcs=None, paid=-25.5, units=-2.0, modifier=None, svc_line=None,
         icdversion="9", poa1="1", poa2="XX", poa3=None, poa4="0", poa5="N"),
    line(61, "GHOST", "C9", hcpcs=None, modifier="4", operating_prv_id="DOC7", dischargestatus="01"),
    # a line id delivered twice: the later version moves it to another claim
    line(70, "M9", "C10", hcpcs="ANC", loaded_at=dt.datetime(2023, 1, 1)),
    line(70, "M9", "C11", hcpcs="SIG1", loaded_at=dt.datetime(2024, 2, 1), paid=99.0),
    line(70, "M9", "C11", hcpcs="SIG1", loaded_at=dt.datetime(2024, 2, 1), paid=99.0),
    # a claim before any version
    line(80, "M1", "C12", hcpcs="SIG1", claim_fromdate=D(2018, 5, 5), fromdate=D(2018, 5, 5)),
    # a null diagnosis between two real ones; member born 365 days before admission
    line(90, "M10", "C13", hcpcs="ANC", icddiag2="X1", icddiag3=None, icddiag4="X3",
         claim_fromdate=D(2021, 2, 1), fromdate=D(2021, 2, 1)),
]

MEMBERS = [("M1", "F", D(1980, 1, 1)), ("M2", "M", None), ("M3", "U", D(1990, 5, 5)),
           ("M4", "F", D(1970, 1, 1)), ("M5", "M", D(1960, 1, 1)), ("M6", "F", D(2000, 1, 1)),
           ("M7", "M", D(1999, 9, 9)), ("M8", "F", D(1950, 1, 1)), ("M9", "M", D(1985, 1, 1)),
           ("M10", "F", D(2020, 2, 2)), ("M1", "F", D(1980, 1, 1))]

VERSIONS = [("V1", D(2020, 1, 1), D(2020, 4, 1)), ("V2", D(2020, 4, 1), D(2021, 7, 1))]
PROCEDURES = [
    (v, code, group, code == "SIG1" and v == "V9")
    for v in ("V1", "V2")
    for code, group in (("SIG1", "6"), ("SIG2", "6"), ("ANC", "425"), ("IND", "491"), ("INC", "490"))
] + [("V1", "CHG", "6", False), ("V2", "CHG", "425", True)]
DIAGNOSES = [(v, "V700", "876", True) for v in ("V1", "V2")] + [(v, "A01", "877", False) for v in ("V1", "V2")]
GROUPS = [
    ("6", "Made-up major procedure, with a comma", "2", "1", "S1"),
    ("425", "Made-up \"supporting\" service", "4", "23", "S2"),
    ("490", "Made-up bundled service", "5", "30", "S3"),
    ("491", "Made-up visit indicator", "5", "30", "S3"),
    ("876", "Made-up preventive visit é", "3", "77", "S4"),
    ("877", "Made-up clinic visit", "3", "77", "S4"),
    ("999", "Made-up not grouped", "8", "99", "S9"),
]
TYPES = [("2", "Major"), ("3", "Visit"), ("4", "Support"), ("5", "Bundled"), ("8", "Not grouped")]
CATEGORIES = [("1", "Cat one"), ("23", "Cat two"), ("30", "Cat three"), ("77", "Cat four"), ("99", "Cat nine")]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("handmade"))
    tables = {
        "claim_lines": spark.createDataFrame([Row(**r) for r in LINES], schemas.CLAIM_LINES),
        "members": spark.createDataFrame(MEMBERS, schemas.MEMBERS),
        "rule_versions": spark.createDataFrame(VERSIONS, schemas.RULE_VERSIONS),
        "procedure_map": spark.createDataFrame(PROCEDURES, schemas.PROCEDURE_MAP),
        "diagnosis_map": spark.createDataFrame(DIAGNOSES, schemas.DIAGNOSIS_MAP),
        "service_groups": spark.createDataFrame(GROUPS, schemas.SERVICE_GROUPS),
        "group_types": spark.createDataFrame(TYPES, schemas.GROUP_TYPES),
        "group_categories": spark.createDataFrame(CATEGORIES, schemas.GROUP_CATEGORIES),
    }
    for name, df in tables.items():
        df.coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root


def by_id(df, *cols):
    return {r[0]: tuple(r[1:]) for r in df.select(*cols).collect()}


def test_final_groups_follow_the_rules(spark, folder):
    got = by_id(native.resolve_medical_visits(spark, folder), "sequencenumber", "finalgroup", "finalgrouptype",
                "medicalvisitdiagnosis")
    assert got[1] == ("6", "2", None)
    assert got[2] == ("491", "5", None)  # a significant procedure in the visit keeps the indicator
    assert got[3] == ("0", "0", None)  # rejected
    assert got[4] == ("425", "4", None)
    assert got[21] == ("999", "8", None)
    assert got[30] == ("876", "3", "V700")  # resolved by a preventive diagnosis
    assert got[41] == ("877", "3", "A01")  # second day has no significant procedure
    assert got[40] == ("6", "2", None)
    assert got[50] == ("425", "4", None)  # boundary date takes the next version
    assert got[80] == ("0", "0", None)  # before any version
    assert got[70] == ("6", "2", None)  # the later version moved the line


def test_flags(spark, folder):
    got = by_id(native.flagged_lines(spark, folder), "sequencenumber", "itempackagingflag", "itemsameprocconsflag",
                "itempreventiveserviceflag", "itemvisitpreventivemedicinediagnosispresentflag")
    assert [got[i][1] for i in range(10, 18)] == [0, 1, 1, 1, 1, 1, 0, 0]
    assert [got[i][0] for i in range(10, 18)] == [0, 0, 0, 0, 0, 0, 1, 1]
    assert got[2][0] == 1 and got[1][0] == 0
    assert got[4][0] == 0
    assert got[30][3] == 1 and got[30][2] == 0
    assert got[50][2] == 1  # preventive in the version in force
    assert got[3] == (0, 0, 0, 0)


def test_visit_summaries(spark, folder):
    rows = {(r.claimid, r.itemvisitid): r for r in native.summarize_visits(spark, folder).collect()}
    assert rows[("C1", 1)].itemoverallvisittype == 4
    assert rows[("C3", 1)].itemoverallvisittype == 6
    assert rows[("C5", 1)].itemvisitprocessedwarning == "01"
    assert rows[("C5", 1)].itemoverallvisittype == 6
    assert rows[("C6", 1)].itemoverallvisittype == 5
    assert rows[("C7", 2)].itemoverallvisittype == 5 and rows[("C7", 2)].overallclaimtype == 4
    assert ("C2", 1) not in rows  # rejected claims have no visits


def test_packing_keeps_slots(spark, folder):
    packed = {r.claimid: r for r in claims.pack_claim_lines(spark, folder).collect()}
    assert packed["C9"].procedurehcpcs == "XX;XX"
    assert packed["C9"].itemmodifier1 == ";4"
    assert packed["C9"].itemcharges == "25.50;10.00"
    assert packed["C9"].itemunitsofservice == "2.00;1.00"
    assert packed["C9"].itemnoncoveredcharges == "37.50;2.00"
    assert packed["C9"].itemprofessionalserviceflag == "0;0"
    assert packed["C3"].medicalrecordnumber == "4"
    assert packed["C4"].itemndccode == ";;;;;;;"


def test_prepared_claim_fields(spark, folder):
    rows = {r.claimid: r for r in claims.prepared_claims(spark, folder).collect()}
    c9 = rows["C9"]
    assert c9.sex is None and c9.ageinyears is None  # unknown member kept
    assert c9.principaldiagnosispoa == "Y"
    assert c9.secondarydiagnosispoa == "N;N;N;N;N;N;N;N;N;N;N"
    assert c9.icdversionqualifier is None  # version '9' has no second character
    assert c9.operatingphysician == "DOC7"
    assert c9.dischargestatus is None  # first line's status is null
    assert rows["C13"].secondarydiagnosis == "X1;X3"
    assert rows["C13"].ageinyears == 0  # 365 days after birth
    assert rows["C1"].sex == "F"  # the repeated member row counts once
    assert len(rows) == 12  # C10 lost its only line to C11


@pytest.mark.parametrize(
    "job,statement",
    [
        (native.resolve_medical_visits, native.RESOLVE_MEDICAL_VISITS_SQL),
        (native.flag_consolidated, native.FLAG_CONSOLIDATED_SQL),
        (native.flag_preventive, native.FLAG_PREVENTIVE_SQL),
        (native.summarize_visits, native.SUMMARIZE_VISITS_SQL),
        (native.native_line_results, native.CLASSIFY_CLAIMS_NATIVE_SQL),
        (claims.prepared_claims, claims.PREPARE_CLAIMS_SQL),
        (claims.check_layout, claims.CHECK_LAYOUT_SQL),
    ],
)
def test_handmade_matches_sql(spark, folder, job, statement):
    assert_same_rows(job(spark, folder), duck(folder), statement)


def test_native_claim_results_unpack_to_line_values(spark, folder):
    result = native.native_claim_results(spark, folder)
    assert len(result.columns) == 187
    unpacked = R.unpack_records(
        result.withColumnRenamed("patientid", "patientid"),
        items={"finalgroup": "itemfinalgroup", "packaging": "itempackagingflag", "cons": "itemsameprocconsflag"},
    )
    got = by_id(unpacked, "sequencenumber", "finalgroup", "packaging", "cons")
    want = by_id(native.flagged_lines(spark, folder), "sequencenumber", "finalgroup", "itempackagingflag",
                 "itemsameprocconsflag")
    assert got == {k: (v[0], str(v[1]), str(v[2])) for k, v in want.items()}
    flags = {r.claimid: (r.claimprocessedflag, r.claimedits, r.numvisits) for r in result.collect()}
    assert flags["C2"] == (5, "3122", 0)
    assert flags["C7"][2] == 2


def test_labels_for_unknown_and_unprocessed_codes(spark, folder):
    got = by_id(native.native_line_results(spark, folder), "sequencenumber", "group_description",
                "group_service_line", "type_description")
    assert got[3] == ("Claim could not be processed", "0", "Claim could not be processed")
    assert got[1][0] == "Made-up major procedure, with a comma"


def test_alignment_cases(spark):
    ids451 = ";".join(str(i) for i in range(1, 452))
    items450 = ";".join(["1"] * 450)
    recs = spark.createDataFrame(
        [
            ("P1", "1;2;3", "1;1", "a;b;c", "1;1;1", "2;2;2", "0;0;0"),
            ("P2", ids451, items450, items450, items450, items450, items450),
        ],
        "patientid string, medicalrecordnumber string, itemvisitid string, itemfinalgroup string, "
        "itemfinalgrouptype string, itemfinalgroupcategory string, itempackagingflag string",
    )
    bad = R.check_alignment(recs).collect()
    assert [(r.patientid, r.id_count, r.shortest, r.longest) for r in bad] == [("P1", 3, 2, 3)]
    with pytest.raises(Exception):
        R.check_alignment(recs, strict=True).collect()
    unpacked = R.unpack_records(R.aligned_records(recs))
    assert unpacked.count() == 451
    last = unpacked.where(F.col("position") == 451).first()
    assert last.sequencenumber == 451 and last.finalgroup is None


def test_restore_fills_and_drops(spark):
    spine = spark.createDataFrame([(1,), (2,), (3,)], "sequencenumber bigint")
    # made-up records: two list line 1 (the text sorting first wins), one
    # has an empty item for line 2, one lists a line not in the spine
    records = spark.createDataFrame(
        [
            ("b-record", "1", "6", "2", "1"),
            ("a-record", "1;2", "7;", "2;", "1;"),
            ("c-record", "9", "8", "2", "1"),
        ],
        "record string, medicalrecordnumber string, itemfinalgroup string, itemfinalgrouptype string, "
        "itemfinalgroupcategory string",
    )
    got = by_id(R.restore_lines(spine, records), "sequencenumber", "finalgroup", "finalgrouptype")
    assert got == {1: ("7", "2"), 2: ("", ""), 3: ("0", "0")}


def test_encode_decode_round_trip(spark):
    # values made up to hold a comma, a quote, a ';' and a non-ASCII letter
    fields = [("a", schemas.S), ("n", schemas.I), ("d", schemas.D), ("x", schemas.F)]
    df = spark.createDataFrame(
        [("plain", 1, D(2020, 1, 2), 12.5), ('a, "b"; c', None, None, None), ("café", -3, D(1999, 12, 31), 0.0)],
        "a string, n int, d date, x double",
    )
    encoded = encode_records(df).withColumnRenamed("value", "record")
    decoded = parse_records(encoded, fields)
    assert decoded.where("NOT valid").count() == 0
    got = sorted((r.a, r.n, r.d, r.x) for r in decoded.collect())
    assert got == sorted([("plain", 1, D(2020, 1, 2), 12.5), ('a, "b"; c', None, None, None),
                          ("caf?", -3, D(1999, 12, 31), 0.0)])


def test_column_family_caps_and_orders(spark):
    from claimweave.functions.columns import column_family, numbered_columns

    cols = [f"d{i}" for i in (26, 3, 1, 25, 2, 10, 24)]
    df = spark.createDataFrame([tuple(str(i) for i in range(len(cols)))], ", ".join(f"{c} string" for c in cols))
    assert numbered_columns(df, "d") == ["d1", "d2", "d3", "d10", "d24"]
    assert df.select(column_family(df, "d").alias("f")).first().f == ["2", "4", "1", "5", "6"]
    with pytest.raises(ValueError):
        column_family(df, "poa")


def test_external_decode_of_handmade_records(spark, folder, tmp_path):
    # a made-up classifier output: a quoted field with a comma, a repeat,
    # a malformed record and an id not in the claim lines
    out = spark.createDataFrame(
        [
            (0, 'M1,1;2,V1,0,"31,22",1,1;1,6;491,2;5,1;30,0;1,4'),
            (1, 'M1,1;2,V1,0,"31,22",1,1;1,6;491,2;5,1;30,0;1,4'),
            (1, "M3,4,V1,zero,,1,1,425,4,23,0,6"),
            (2, "M9,999,V1,0,,1,1,6,2,1,0,4"),
        ],
        schemas.CLASSIFIER_OUTPUT,
    )
    root = str(tmp_path / "ext")
    import shutil

    shutil.copytree(folder, root)
    out.coalesce(1).write.parquet(f"{root}/classifier_output.parquet")
    decoded = external.decode_classifier_records(spark, root).collect()
    assert len(decoded) == 2
    first = [r for r in decoded if r.patientid == "M1"][0]
    assert first.claimedits == "31,22" and first.partition_id == 0
    restored = by_id(external.restore_lines(spark, root), "sequencenumber", "finalgroup")
    assert restored[1] == ("6",) and restored[2] == ("491",) and restored[4] == ("0",)
    assert 999 not in restored
    audit = {r.partition_id: r for r in external.classifier_run_audit(spark, root).collect()}
    assert (audit[1].records, audit[1].malformed, audit[1].repeated) == (2, 1, 1)
