"""Results do not depend on row order or on how the input is split."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from claimweave.plans import claims, external, native
from claimweave.sources.tables import ClaimTables


@pytest.fixture(scope="module")
def reshuffled(spark, odd, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("reshuffled"))
    for name in os.listdir(odd):
        if name not in ("claim_lines.parquet", "classifier_output.parquet"):
            src = os.path.join(odd, name)
            (shutil.copytree if os.path.isdir(src) else shutil.copy)(src, os.path.join(root, name))
    t = ClaimTables(spark, odd)
    t.claim_lines().orderBy(F.rand(7)).repartition(5).write.parquet(f"{root}/claim_lines.parquet")
    t.classifier_output().orderBy(F.rand(11)).repartition(3).write.parquet(f"{root}/classifier_output.parquet")
    return root


@pytest.mark.parametrize(
    "job",
    [native.native_line_results, native.flag_consolidated, claims.pack_claim_lines, claims.claim_diagnoses,
     external.finalized_lines, external.classifier_run_audit],
)
def test_same_result_after_reshuffle(spark, odd, reshuffled, job):
    a, b = job(spark, odd), job(spark, reshuffled)
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
