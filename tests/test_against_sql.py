"""Each job against its plain-SQL statement, on a clean and a dirty folder."""

import pytest

from claimweave.plans import claims, external, lines, native, quality, reports
from tests.support import assert_same_rows, duck

CASES = {
    "line_spine": (lines.line_spine, lines.LINE_SPINE_SQL),
    "line_amounts": (lines.line_amounts, lines.LINE_AMOUNTS_SQL),
    "professional_flags": (lines.professional_flags, lines.PROFESSIONAL_FLAGS_SQL),
    "procedure_defaults": (lines.procedure_defaults, lines.PROCEDURE_DEFAULTS_SQL),
    "diagnosis_list": (lines.diagnosis_list, lines.DIAGNOSIS_LIST_SQL),
    "normalized_poa": (lines.normalized_poa, lines.NORMALIZED_POA_SQL),
    "pack_claim_lines": (claims.pack_claim_lines, claims.PACK_CLAIM_LINES_SQL),
    "claim_header": (claims.claim_header, claims.CLAIM_HEADER_SQL),
    "claim_diagnoses": (claims.claim_diagnoses, claims.CLAIM_DIAGNOSES_SQL),
    "claim_poa": (claims.claim_poa, claims.CLAIM_POA_SQL),
    "icd_qualifier": (claims.icd_qualifier, claims.ICD_QUALIFIER_SQL),
    "member_age": (claims.member_age, claims.MEMBER_AGE_SQL),
    "screen_claims": (claims.screen_claims, claims.SCREEN_CLAIMS_SQL),
    "select_rule_version": (claims.select_rule_version, claims.SELECT_RULE_VERSION_SQL),
    "form_visits": (claims.form_visits, claims.FORM_VISITS_SQL),
    "check_layout": (claims.check_layout, claims.CHECK_LAYOUT_SQL),
    "prepared_claims": (claims.prepared_claims, claims.PREPARE_CLAIMS_SQL),
    "assign_procedure_groups": (native.assign_procedure_groups, native.ASSIGN_PROCEDURE_GROUPS_SQL),
    "resolve_medical_visits": (native.resolve_medical_visits, native.RESOLVE_MEDICAL_VISITS_SQL),
    "flag_packaged": (native.flag_packaged, native.FLAG_PACKAGED_SQL),
    "flag_consolidated": (native.flag_consolidated, native.FLAG_CONSOLIDATED_SQL),
    "flag_preventive": (native.flag_preventive, native.FLAG_PREVENTIVE_SQL),
    "summarize_visits": (native.summarize_visits, native.SUMMARIZE_VISITS_SQL),
    "regroup_with_version": (native.regroup_with_version, native.REGROUP_WITH_VERSION_SQL),
    "native_line_results": (native.native_line_results, native.CLASSIFY_CLAIMS_NATIVE_SQL),
    "top_groups_by_charges": (reports.top_groups_by_charges, reports.TOP_GROUPS_BY_CHARGES_SQL),
    "category_line_money": (reports.category_line_money, reports.CATEGORY_LINE_MONEY_SQL),
    "monthly_visit_types": (reports.monthly_visit_types, reports.MONTHLY_VISIT_TYPES_SQL),
    "preventive_visits_by_year": (reports.preventive_visits_by_year, reports.PREVENTIVE_VISITS_BY_YEAR_SQL),
    "provider_group_mix": (reports.provider_group_mix, reports.PROVIDER_GROUP_MIX_SQL),
    "claims_by_rule_version": (reports.claims_by_rule_version, reports.CLAIMS_BY_RULE_VERSION_SQL),
    "version_coverage_gaps": (reports.version_coverage_gaps, reports.VERSION_COVERAGE_GAPS_SQL),
    "unmapped_procedure_codes": (reports.unmapped_procedure_codes, reports.UNMAPPED_PROCEDURE_CODES_SQL),
    "procedure_group_changes": (reports.procedure_group_changes, reports.PROCEDURE_GROUP_CHANGES_SQL),
    "decode_classifier_records": (external.decode_classifier_records, external.DECODE_CLASSIFIER_RECORDS_SQL),
    "unpack_classifier_output": (external.unpack_classifier_output, external.UNPACK_CLASSIFIER_OUTPUT_SQL),
    "check_alignment": (external.check_alignment, external.CHECK_ALIGNMENT_SQL),
    "restore_lines": (external.restore_lines, external.RESTORE_LINES_SQL),
    "finalized_lines": (external.finalized_lines, external.FINALIZE_LINE_RESULTS_SQL),
    "check_no_nulls": (external.check_no_nulls, external.CHECK_NO_NULLS_SQL),
    "describe_group_codes": (external.describe_group_codes, external.DESCRIBE_GROUP_CODES_SQL),
    "classifier_run_audit": (external.classifier_run_audit, external.CLASSIFIER_RUN_AUDIT_SQL),
    "unclassified_lines": (external.unclassified_lines, external.UNCLASSIFIED_LINES_SQL),
    "native_external_agreement": (external.native_external_agreement, external.NATIVE_EXTERNAL_AGREEMENT_SQL),
    "member_year_utilization": (quality.member_year_utilization, quality.MEMBER_YEAR_UTILIZATION_SQL),
    "unknown_member_claims": (quality.unknown_member_claims, quality.UNKNOWN_MEMBER_CLAIMS_SQL),
    "late_arriving_lines": (quality.late_arriving_lines, quality.LATE_ARRIVING_LINES_SQL),
    "duplicate_line_report": (quality.duplicate_line_report, quality.DUPLICATE_LINE_REPORT_SQL),
    "service_date_outside_span": (quality.service_date_outside_span, quality.SERVICE_DATE_OUTSIDE_SPAN_SQL),
    "charge_reconciliation": (quality.charge_reconciliation, quality.CHARGE_RECONCILIATION_SQL),
    "oversized_claims": (quality.oversized_claims, quality.OVERSIZED_CLAIMS_SQL),
    "member_duplicates": (quality.member_duplicates, quality.MEMBER_DUPLICATES_SQL),
    "load_group_lookups": (quality.load_group_lookups, quality.LOAD_GROUP_LOOKUPS_SQL),
    "regroup_impact": (reports.regroup_impact, reports.REGROUP_IMPACT_SQL),
    "classifier_claim_status": (external.classifier_claim_status, external.CLASSIFIER_CLAIM_STATUS_SQL),
}

# Estimates: compared with the exact count within the promised 5%.
ESTIMATES = {
    "approx_members_by_category": (
        reports.approx_members_by_category,
        reports.APPROX_MEMBERS_BY_CATEGORY_SQL,
        0.05,
    ),
}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, request, folder, name):
    root = request.getfixturevalue(folder)
    job, statement = CASES[name]
    assert_same_rows(job(spark, root), duck(root), statement)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(ESTIMATES))
def test_estimate_close_to_sql(spark, request, folder, name):
    root = request.getfixturevalue(folder)
    job, statement, rel = ESTIMATES[name]
    assert_same_rows(job(spark, root), duck(root), statement, rel=rel)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_charge_quantiles_within_rank_tolerance(spark, request, folder):
    """Each estimate's rank lies within 1% of n of the exact rank; with
    fewer than 100 values it is the exact lower quantile."""
    root = request.getfixturevalue(folder)
    con = duck(root)
    got = reports.approx_charge_quantiles(spark, root).collect()
    exact = {r[0]: r for r in con.execute(reports.APPROX_CHARGE_QUANTILES_SQL).fetchall()}
    assert sorted(r.finalgrouptype for r in got) == sorted(exact)
    values = reports.classified_lines(spark, root).where("paid IS NOT NULL").selectExpr(
        "finalgrouptype", "abs(paid) AS v"
    )
    by_type = {}
    for r in values.collect():
        by_type.setdefault(r.finalgrouptype, []).append(r.v)
    for r in got:
        vs = sorted(by_type[r.finalgrouptype])
        n = len(vs)
        assert r.values_counted == n == exact[r.finalgrouptype][1]
        for q, est, want in ((0.5, r.p50, exact[r.finalgrouptype][2]), (0.9, r.p90, exact[r.finalgrouptype][3])):
            if n < 100:
                assert est == want
            else:
                lo = sum(1 for v in vs if v < est) + 1
                hi = sum(1 for v in vs if v <= est)
                target = q * n
                assert lo - 0.01 * n <= target <= hi + 0.01 * n
