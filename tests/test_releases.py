"""Rule releases delivered as CSV files. All codes, labels and dates are made up for the tests."""

import pytest

from claimweave.plans import releases
from claimweave.sources.delivery import DeliveryError

FILES = {
    "rule_versions": "version,valid_from,valid_to\nv1,2020-01-01,2020-04-01\nv2,2020-04-01,2020-07-01\nv3,2020-06-30,2021-01-01\n"
                     "v4,2020-06-30,2020-07-01\nv5,2022-01-01,2023-01-01\n",
    "procedure_map": 'version,hcpcs,finalgroup,preventive\nv1,A,10,true\nv1,B,10,false\nv1,"C, ""x""",11,false\n'
                     "v2,A,10,false\nv2,B,11,false\nv2,D,12,false\nv3,A,10,false\nv9,A,10,false\n",
    "diagnosis_map": "version,diagnosis,finalgroup,preventive\nv2,Z1,11,true\nv2,Z2,11,false\n",
    "service_groups": 'finalgroup,group_description,finalgrouptype,finalgroupcategory,group_service_line\n10,"Knee, ""left""\nand right",2,1,Ortho\n'
                      "11,Größe ,2,7,\\\n",
    "group_types": "finalgrouptype,type_description\n2,Major\n",
    "group_categories": "finalgroupcategory,category_description\n1,Bones\n",
}


def delivered(folder, **changed):
    for name, text in {**FILES, **changed}.items():
        (folder / f"{name}.csv").write_text(text, encoding="utf-8")
    return str(folder)


def test_release_reports_changes_and_findings(spark, tmp_path):
    out = str(tmp_path / "out")
    found = releases.publish_rule_release(spark, delivered(tmp_path), out)
    assert sorted(map(tuple, found.collect()), key=lambda r: r[0]) == [
        ("v1", None, 3, 3, 0, 0, 0), ("v2", "v1", 3, 1, 1, 1, 2), ("v3", "v2", 1, 0, 2, 0, 0), ("v4", "v3", 0, 0, 1, 0, 0), ("v5", "v4", 0, 0, 0, 0, 0)]
    overlaps = spark.read.parquet(f"{out}/overlapping_versions").select("version", "overlaps_with", "from_date", "to_date").collect()
    assert sorted((r[0], r[1], str(r[2]), str(r[3])) for r in overlaps) == [
        ("v3", "v2", "2020-06-30", "2020-07-01"), ("v4", "v3", "2020-06-30", "2020-07-01")]
    unknown = spark.read.parquet(f"{out}/unknown_codes").collect()
    assert sorted(map(tuple, unknown)) == [("procedure_map", "finalgroup", "12", 1), ("procedure_map", "version", "v9", 1),
                                           ("service_groups", "finalgroupcategory", "7", 1)]
    labels = spark.read.parquet(f"{out}/tables/service_groups.parquet").orderBy("finalgroup").collect()
    assert labels[0].group_description == 'Knee, "left"\nand right' and labels[1].group_description == "Größe " and labels[1].group_service_line == "\\"


@pytest.mark.parametrize("name, text", [
    ("rule_versions", "version,valid_from,valid_to\nv1,2020-13-01,2021-01-01\n"),
    ("rule_versions", "version,valid_from,valid_to\nv1,2020-01-01\n"),
    ("group_types", "finalgrouptype,type_description\n2,Major,more\n"),
    ("group_types", "type,type_description\n2,Major\n"),
    ("procedure_map", "version,hcpcs,finalgroup,preventive\nv1,A,10,maybe\n"),
])
def test_malformed_files_stop_the_release(spark, tmp_path, name, text):
    with pytest.raises(Exception, match="(?i)malformed|header|CSV"):
        releases.publish_rule_release(spark, delivered(tmp_path, **{name: text}), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_empty_fields_and_repeated_keys_are_all_named(spark, tmp_path):
    folder = delivered(tmp_path, group_types="finalgrouptype,type_description\n2,\n", procedure_map=FILES["procedure_map"] + "v1,A,11,true\n")
    with pytest.raises(DeliveryError, match=r"procedure_map: 2 rows of key \['v1', 'A'\].*group_types: a field without a value"):
        releases.publish_rule_release(spark, folder, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()
