"""Claims sent to a program again, and programs that stop on some records.

The programs, claims and records are made up for the tests.
"""

import datetime as dt
import sys
import textwrap

import pytest

from claimweave import schemas
from claimweave.operators.external import RECORD, quarantined_records, run_isolating
from claimweave.plans import external

# Answers each claim with the lists that the layout given by -fields names; stops on a claim with a line of procedure STOP.
PROGRAM = textwrap.dedent("""
    import csv, sys
    opts = dict(zip(sys.argv[1::2], sys.argv[2::2]))
    names, fields = opts["-names"].split(","), opts["-fields"].split(",")
    with open(opts["-upload"], "w", newline="") as out:
        for row in csv.reader(open(opts["-input"], newline="")):
            claim = dict(zip(names, row))
            codes = claim["codes"].split(";")
            if "STOP" in codes:
                sys.exit("cannot take " + claim["codes"])
            n, join = len(codes), ";".join
            answer = {"medicalrecordnumber": claim["ids"], "patientid": claim["person"], "itemvisitid": join("1" * n),
                      "itemfinalgroup": join("G" + c for c in codes), "itemfinalgrouptype": join("2" * n),
                      "itemfinalgroupcategory": join("7" * n), "itempackagingflag": join("0" * n)}
            csv.writer(out).writerow([answer.get(f, "") for f in fields])
""")
# A record layout with names, an order and widths of its own.
LAYOUT = schemas.record_layout([("person", schemas.S, 9, 1, "patientid"), ("unused", schemas.S, 1, 1),
                                ("codes", schemas.S, 7, 45, "procedurehcpcs"), ("ids", schemas.S, 12, 45, "medicalrecordnumber")])
ANSWERS = schemas.record_layout([(n, schemas.S, 9, 45) for n in ("itempackagingflag", "medicalrecordnumber", "itemfinalgroup",
                                 "itemfinalgrouptype", "itemfinalgroupcategory", "itemvisitid", "patientid", "note")])


def claim_lines(*rows):
    """Lines given as id, member, claim, procedure and load day."""
    base = dict.fromkeys(schemas.CLAIM_LINES.fieldNames()) | {"fromdate": dt.date(2020, 1, 2), "claim_fromdate": dt.date(2020, 1, 2), "icddiag1": "D1"}
    return [tuple((base | {"sequencenumber": i, "member_id": m, "claimid": c, "hcpcs": h, "loaded_at": dt.datetime(2021, 1, day)}).values())
            for i, m, c, h, day in rows]


@pytest.fixture()
def tables(spark):
    make = lambda rows, name: spark.createDataFrame(rows, schemas.TABLE_SCHEMAS[name])
    return {
        "claim_lines": make(claim_lines((1, "A", "1", "x", 1), (2, "A", "1", "y", 1), (3, "B", "1", "x", 1), (4, "B", "2", "STOP", 1),
                                        (5, "B", "2", "x", 1), (6, "C", "1", "x", 1), (6, "A", "1", "z", 2), (7, "C", "1", "w", 1)), "claim_lines"),
        "members": make([("A", "F", None)], "members"),
        "classifier_output": make([(0, "A,1;2,V,0,,1,1;1,Old;Old,2;2,7;7,0;0,4"), (0, "C,7,V,0,,1,1,Old,2,7,0,4"),
                                   (0, "B,3,V,0,,1,1;1,Old,2,7,0,4"), (0, "B,4;5,V,0,,1,1;1,Old;Old,2;2,7;7,0;0,4")], "classifier_output"),
        "service_groups": make([("Gz", "Group z", "2", "7", "S")], "service_groups"),
        "group_types": make([("2", "Major")], "group_types"),
        "group_categories": make([("7", "Cat")], "group_categories"),
    }


OPTIONS = {"names": ",".join(LAYOUT.fieldNames()), "fields": ",".join(ANSWERS.fieldNames())}


def test_halving_finds_every_bad_record(spark, tmp_path):
    (tmp_path / "p.py").write_text("import sys\no = dict(zip(sys.argv[1::2], sys.argv[2::2]))\nrows = open(o['-input']).read().split('\\n')[:-1]\n"
                                   "if any(r.startswith('bad') for r in rows): sys.exit(9)\nopen(o['-upload'], 'w').write(''.join(r + '!\\n' for r in rows))\n")
    records = [f"{'bad' if i % 17 == 3 else 'good'} {i} é" for i in range(100)]
    run = run_isolating(spark.createDataFrame([(r,) for r in records] + [(None,)], "value string").coalesce(1), [sys.executable, str(tmp_path / "p.py")],
                        str(tmp_path)).collect()
    run = spark.createDataFrame(run, "partition_id int, kind string, value string")
    assert sorted(r.value for r in run.where(f"kind = '{RECORD}'").collect()) == sorted(["!"] + [r.replace("é", "?") + "!" for r in records if r[0] == "g"])
    assert sorted(r.record for r in quarantined_records(run).collect()) == sorted(r.replace("é", "?") for r in records if r[0] == "b")


def test_lines_beyond_the_item_lists_are_unclassified(spark, tables):
    ids, items = ";".join(map(str, range(1, 453))), ";".join(["G"] * 450)
    tables["claim_lines"] = spark.createDataFrame(claim_lines(*[(i, "A", "1", "x", 1) for i in range(1, 454)], (500, "B", "1", "x", 1)), schemas.CLAIM_LINES)
    tables["classifier_output"] = spark.createDataFrame([(0, f"A,{ids},V,0,,1,{items},{items},{items},{items},{items},4"), (0, "B,500,V,0,,1,1,0,0,0,0,4")],
                                                        schemas.CLASSIFIER_OUTPUT)
    # Two lines lie beyond the lists and one is listed nowhere; a returned '0' counts as a result.
    assert [tuple(r) for r in external.unclassified_lines(spark, tables).collect()] == [("A", "1", 453, 3)]
