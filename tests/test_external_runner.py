"""The partition-wise program runner, driven by a few-line script written
by the test itself (a made-up program that echoes its input upper-cased)."""

import os
import sys
import textwrap

import pytest
from pyspark.sql import functions as F

from claimweave.operators.external import program_arguments, program_logs, program_output, run_external, run_options

SCRIPT = textwrap.dedent(
    """
    import sys
    opts = dict(zip(sys.argv[1::2], sys.argv[2::2]))
    if opts.get("-fail") == "yes":
        sys.exit(7)
    rows = open(opts["-input"]).read().splitlines()
    with open(opts["-upload"], "w") as out:
        for r in rows:
            out.write(r.upper() + "\\n")
    with open(opts["-error_log"], "w") as log:
        log.write("read %d records with mode %s\\n" % (len(rows), opts.get("-mode", "none")))
    """
)


@pytest.fixture()
def program(tmp_path):
    path = tmp_path / "echo_upper.py"
    path.write_text(SCRIPT)
    return [sys.executable, str(path)]


def test_runs_once_per_non_empty_partition(spark, program, tmp_path):
    scratch = tmp_path / "scratch"
    scratch.mkdir()
    # partition 1 of 3 is empty
    records = spark.createDataFrame([("a",), ("b",), ("c",)], "value string").repartition(3)
    records = records.where(F.col("value") != "b")
    run = run_external(records, program, str(scratch), options={"mode": "test"}).cache()
    out = sorted(r.record for r in program_output(run).collect())
    assert out == ["A", "C"]
    logs = program_logs(run).collect()
    non_empty = records.rdd.glom().map(len).filter(lambda n: n > 0).count()
    assert len(logs) == non_empty
    assert all(r.kind == "error" and "mode test" in r.value for r in logs)
    assert os.listdir(scratch) == []  # every attempt removed its own folder


def test_non_zero_exit_fails_the_job(spark, program, tmp_path):
    records = spark.createDataFrame([("a",)], "value string")
    with pytest.raises(Exception):
        run_external(records, program, str(tmp_path), options={"fail": "yes"}).collect()


def test_options_override_defaults_and_become_arguments():
    opts = run_options("in.txt", "out.txt", None, None, {"schedule": "on", "grouping": "x"})
    assert opts["schedule"] == "on" and opts["input_header"] == "off" and opts["input"] == "in.txt"
    assert program_arguments(["prog"], {"a": "1", "b": 2}) == ["prog", "-a", "1", "-b", "2"]


def test_non_local_scratch_is_refused(spark, program):
    records = spark.createDataFrame([("a",)], "value string")
    with pytest.raises(ValueError):
        run_external(records, program, "hdfs://cluster/tmp/x")
