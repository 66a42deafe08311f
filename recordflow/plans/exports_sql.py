"""Checks and profiles of the raw exports stated in plain SQL (DuckDB dialect), for the tests."""

from __future__ import annotations


def _nt(col: str) -> str:
    return f"NULLIF(NULLIF({col}, ''), 'null')"


def _union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


AUDIT_DUPLICATE_CODES_SQL = f"""
SELECT {_nt('code')} AS code, count(DISTINCT _id) AS n_documents, count(*) AS n_rows
FROM patient_master GROUP BY 1 HAVING count(DISTINCT _id) > 1
"""

_REQUIRED = [
    ("patient_master", "_id"), ("patient_history", "_id"), ("patient_followups", "_id"), ("staff_users", "_id"),
    ("staff_roles", "_id"), ("staff_users", "username"), ("patient_master", "code"), ("patient_history", "code"),
    ("patient_followups", "code"), ("staff_roles", "name"),
]

CHECK_NOT_NULL_KEYS_SQL = _union([
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {_nt('_id')} AS row_id FROM {t} WHERE {_nt(c)} IS NULL"
    for t, c in _REQUIRED
])

_UNIQUE = [
    ("patient_master", "_id"), ("patient_history", "_id"), ("patient_followups", "_id"), ("staff_users", "_id"),
    ("staff_roles", "_id"), ("staff_users", "username"), ("patient_master", "code"),
]

CHECK_UNIQUE_KEYS_SQL = _union([
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, v AS value, count(*) AS n "
    f"FROM (SELECT {_nt(c)} AS v FROM {t}) WHERE v IS NOT NULL GROUP BY v HAVING count(*) > 1"
    for t, c in _UNIQUE
])

CHECK_EMAIL_FORMAT_SQL = f"""
SELECT {_nt('_id')} AS row_id, {_nt('email')} AS email FROM patient_master
WHERE {_nt('email')} IS NOT NULL AND NOT regexp_full_match({_nt('email')}, '[^@\\s]+@[^@\\s]+\\.[^@\\s]+')
"""

CLEAN_NATIONAL_IDS_SQL = """
SELECT _id AS row_id, nic,
       CASE WHEN length(trim(nic)) > 0 THEN upper(regexp_replace(nic, '[^A-Za-z0-9]', '', 'g')) END AS nic_clean
FROM patient_master
"""

DUPLICATE_PATIENTS_BY_NIC_SQL = f"""
SELECT nic_clean, count(DISTINCT _id) AS n_documents, list_sort(list_distinct(list(code))) AS codes FROM (
    SELECT _id, upper(regexp_replace(nic, '[^A-Za-z0-9]', '', 'g')) AS nic_clean, {_nt('code')} AS code
    FROM patient_master WHERE length(trim(nic)) > 0
) WHERE nic_clean <> '' GROUP BY 1 HAVING count(DISTINCT _id) > 1
"""

BLANK_SAFE_CAST_MEASURES_SQL = """
SELECT _id AS row_id, totalDailyDose AS raw,
       CASE WHEN totalDailyDose IS NULL OR trim(totalDailyDose) = '' THEN NULL
            WHEN regexp_full_match(trim(totalDailyDose), '[+-]?[0-9]+(\\.[0-9]+)?') THEN CAST(trim(totalDailyDose) AS DOUBLE)
       END AS value,
       NOT (totalDailyDose IS NULL OR trim(totalDailyDose) = ''
            OR regexp_full_match(trim(totalDailyDose), '[+-]?[0-9]+(\\.[0-9]+)?')) AS malformed
FROM patient_history
"""

_DRIFT = [
    ("long_acting_insulin", ["typeOfLongActingInsulin", "typeOfLongLastingInsulin", "typeOfLongLastingInsuline"]),
    ("short_acting_insulin", ["typeOfShortActingInsulin", "typeOfShortActiveInsulin", "typeOfShortActiveInsuline"]),
    ("home_adjustment", ["homeAdjustmentOfInsulin", "homeAdjustmentOfInsuline"]),
]


def _drift_part(field: str, spellings: list[str], i: int) -> str:
    s = spellings[i]
    newer = " OR ".join(f"{_nt(x)} IS NOT NULL" for x in spellings[:i]) or "FALSE"
    merged = "COALESCE(" + ", ".join(_nt(x) for x in spellings) + ")"
    shadowed = f"({_nt(s)} IS NOT NULL AND ({newer}))"
    return (
        f"SELECT '{field}' AS field, '{s}' AS spelling, count(*) FILTER (WHERE {_nt(s)} IS NOT NULL) AS rows_filled, "
        f"count(*) FILTER (WHERE {shadowed}) AS rows_shadowed, "
        f"count(*) FILTER (WHERE {shadowed} AND {_nt(s)} <> {merged}) AS rows_conflicting FROM patient_history"
    )


SCHEMA_DRIFT_REPORT_SQL = _union([_drift_part(f, sp, i) for f, sp in _DRIFT for i in range(len(sp))])

_MISSING = ", ".join(f"missingFields_{i}" for i in range(18))

MISSING_FIELD_FREQUENCIES_SQL = _union([
    f"SELECT '{t}' AS table_name, field_name, count(*) AS n_rows, count(*) / (SELECT count(*) FROM {t}) AS share "
    f"FROM (SELECT unnest(list_distinct([{_MISSING}])) AS field_name FROM {t}) GROUP BY 2"
    for t in ("patient_master", "patient_history", "patient_followups", "patient_latest")
])

UPDATER_ACTIVITY_MONTHLY_SQL = f"""
SELECT updated_by, CAST(date_trunc('month', epoch_ms(updatedTime)) AS DATE) AS month, count(*) AS records,
       count(DISTINCT code) AS patients
FROM (SELECT updatedBy AS updated_by, {_nt('code')} AS code, updatedTime FROM patient_history
      UNION ALL SELECT updatedBy, {_nt('code')}, updatedTime FROM patient_followups)
GROUP BY 1, 2
"""

_DIFF_COLUMNS = ["firstName", "lastName", "gender", "dob", "owner", "status"]


def _diff_side(table: str) -> str:
    cols = ", ".join((_nt(c) if c in ("firstName", "lastName", "gender", "owner") else c) + f" AS {c}" for c in _DIFF_COLUMNS)
    repeated = " UNION ALL ".join(
        f"SELECT {_nt('code')} AS code FROM {t} WHERE {_nt('code')} IS NOT NULL GROUP BY 1 HAVING count(*) > 1"
        for t in ("patient_master", "patient_latest")
    )
    return (f"(SELECT {_nt('code')} AS code, {cols} FROM {table} WHERE {_nt('code')} IS NOT NULL "
            f"AND {_nt('code')} NOT IN (SELECT code FROM ({repeated})))")


_CHANGED = "[" + ", ".join(f"CASE WHEN a.{c} IS DISTINCT FROM b.{c} THEN '{c}' END" for c in _DIFF_COLUMNS) + "]"

TABLE_DIFF_SQL = f"""
SELECT COALESCE(a.code, b.code) AS code,
       CASE WHEN b.code IS NULL THEN 'removed' WHEN a.code IS NULL THEN 'added' ELSE 'changed' END AS change,
       CASE WHEN a.code IS NOT NULL AND b.code IS NOT NULL THEN list_filter({_CHANGED}, lambda x: x IS NOT NULL)
            ELSE CAST([] AS VARCHAR[]) END AS changed_columns
FROM {_diff_side('patient_master')} a FULL OUTER JOIN {_diff_side('patient_latest')} b ON a.code = b.code
WHERE a.code IS NULL OR b.code IS NULL OR len(list_filter({_CHANGED}, lambda x: x IS NOT NULL)) > 0
"""

_TEXT_NULL = "CAST(NULL AS VARCHAR)"

STAGE_USERS_SQL = f"""
SELECT {_nt('_id')} AS mongodb_user_id, {_nt('username')} AS username, {_nt('password')} AS password_hash,
       {_nt('firstName')} AS first_name, {_nt('lastName')} AS last_name, {_nt('role')} AS mongodb_role_id,
       epoch_ms(updatedTime) AS updated_at, {_nt('updatedBy')} AS updated_by, {_nt('updatedFrom')} AS updated_from,
       {_nt('updatedCause')} AS updated_cause, updateSequence AS update_sequence,
       {_TEXT_NULL} AS email, {_TEXT_NULL} AS phone, {_TEXT_NULL} AS title, {_TEXT_NULL} AS license_number,
       {_TEXT_NULL} AS specialization, {_TEXT_NULL} AS department, {_TEXT_NULL} AS mongodb_organization_id,
       FALSE AS mfa_enabled, TRUE AS is_active, CAST(NULL AS TIMESTAMP) AS created_at
FROM staff_users
"""

_SLOTS = "[privileges_0, privileges_1, privileges_2, privileges_3]"

STAGE_ROLES_SQL = f"""
SELECT _id AS mongodb_role_id, name AS role_name,
       list_filter({_SLOTS}, lambda x: x IS NOT NULL) AS privileges_array,
       CAST(to_json(list_filter({_SLOTS}, lambda x: x IS DISTINCT FROM 'null')) AS VARCHAR) AS privileges_jsonb,
       epoch_ms(updatedTime) AS updated_at, updatedBy AS updated_by, updatedFrom AS updated_from,
       updatedCause AS updated_cause, updateSequence AS update_sequence, CAST(NULL AS TIMESTAMP) AS created_at
FROM staff_roles
"""

STAGE_USER_PREFERENCES_SQL = """
SELECT _id AS mongodb_preference_id, username, table_roles AS table_roles_state,
       table_roles_pagination_range AS table_roles_pagination, table_users AS table_users_state, table_users_sort_column,
       table_users_pagination_range AS table_users_pagination, table_patients AS table_patients_state,
       table_patients_sort_column, table_patients_sort_direction, table_patients_filter_value AS table_patients_filter,
       table_patients_pagination_range AS table_patients_pagination,
       table_view_patient_records_sort_column AS patient_records_sort_column,
       patient_info_panel_expanded AS patient_panel_expanded, epoch_ms(updatedTime) AS updated_at,
       updatedBy AS updated_by, updatedFrom AS updated_from, updatedCause AS updated_cause, updateSequence AS update_sequence
FROM staff_prefs
"""
