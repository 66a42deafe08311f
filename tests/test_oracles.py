"""Registry jobs against their plain-SQL statements, run by DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from recordflow.plans import checks, exports_sql as X, lookups, marts, profiling, registry_sql as R, reports, staging, temporal
from tests.oracle import assert_same_rows

CASES = [
    (staging.stage_users, X.STAGE_USERS_SQL),
    (staging.stage_roles, X.STAGE_ROLES_SQL),
    (staging.stage_user_preferences, X.STAGE_USER_PREFERENCES_SQL),
    (checks.audit_duplicate_codes, X.AUDIT_DUPLICATE_CODES_SQL),
    (checks.check_not_null_keys, X.CHECK_NOT_NULL_KEYS_SQL),
    (checks.check_unique_keys, X.CHECK_UNIQUE_KEYS_SQL),
    (checks.check_email_format, X.CHECK_EMAIL_FORMAT_SQL),
    (profiling.clean_national_ids, X.CLEAN_NATIONAL_IDS_SQL),
    (profiling.duplicate_patients_by_nic, X.DUPLICATE_PATIENTS_BY_NIC_SQL),
    (profiling.blank_safe_cast_measures, X.BLANK_SAFE_CAST_MEASURES_SQL),
    (profiling.schema_drift_report, X.SCHEMA_DRIFT_REPORT_SQL),
    (profiling.missing_field_frequencies, X.MISSING_FIELD_FREQUENCIES_SQL),
    (profiling.table_diff, X.TABLE_DIFF_SQL),
    (reports.updater_activity_monthly, X.UPDATER_ACTIVITY_MONTHLY_SQL),
    (reports.versions_per_patient_histogram, R.VERSIONS_PER_PATIENT_HISTOGRAM_SQL),
    (reports.facility_visit_counts_monthly, R.FACILITY_VISIT_COUNTS_MONTHLY_SQL),
    (reports.complication_prevalence_by_facility, R.COMPLICATION_PREVALENCE_BY_FACILITY_SQL),
    (reports.glycemic_control_by_facility_year, R.GLYCEMIC_CONTROL_BY_FACILITY_YEAR_SQL),
    (reports.derive_facility_transfers, R.DERIVE_FACILITY_TRANSFERS_SQL),
    (reports.patients_with_many_visits, R.PATIENTS_WITH_MANY_VISITS_SQL),
    (reports.pseudonymized_patient_extract, R.PSEUDONYMIZED_PATIENT_EXTRACT_SQL),
    (reports.lost_to_followup, R.LOST_TO_FOLLOWUP_SQL),
    (reports.facility_census_monthly, R.FACILITY_CENSUS_MONTHLY_SQL),
    (reports.unmapped_owner_report, R.UNMAPPED_OWNER_REPORT_SQL),
    (reports.role_assignment_summary, R.ROLE_ASSIGNMENT_SUMMARY_SQL),
    (checks.audit_temporal_integrity, R.AUDIT_TEMPORAL_INTEGRITY_SQL),
    (checks.check_one_current_version, R.CHECK_ONE_CURRENT_VERSION_SQL),
    (checks.audit_orphan_versions, R.AUDIT_ORPHAN_VERSIONS_SQL),
    (checks.audit_missing_facility, R.AUDIT_MISSING_FACILITY_SQL),
    (temporal.flagged_slices, R.FLAGGED_SLICES_SQL),
    (temporal.as_of_join, R.AS_OF_JOIN_SQL),
    (temporal.reconcile_latest_with_history, R.RECONCILE_LATEST_WITH_HISTORY_SQL),
    (checks.audit_row_counts, R.AUDIT_ROW_COUNTS_SQL),
    (checks.check_relationships, R.CHECK_RELATIONSHIPS_SQL),
    (checks.check_accepted_values, R.CHECK_ACCEPTED_VALUES_SQL),
    (checks.enforce_mart_keys, R.ENFORCE_MART_KEYS_SQL),
    (marts.build_user_facilities, R.BUILD_USER_FACILITIES_SQL),
    (marts.primary_facility_distinct_votes, R.PRIMARY_FACILITY_DISTINCT_VOTES_SQL),
    (lookups.publish_lookup_tables, R.PUBLISH_LOOKUP_TABLES_SQL),
    (checks.quality_report, checks.QUALITY_REPORT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    path = os.path.join(data_root, folder)
    assert_same_rows(job(spark, path), path, sql)
