"""The registry marts stated in plain SQL (DuckDB dialect) over the export tables.

Each statement reads the exports under their table names and computes a mart with the same rules
as :mod:`recordflow.plans.registry`; the tests compare the Spark jobs with them. Keys use the same
deterministic formula: the MD5 of the entity name and its length-prefixed natural key parts, shaped
8-4-4-4-12. BMI is computed in integer hundredths so that rounding is exact.
"""

from __future__ import annotations


def _nt(col: str) -> str:
    """Text with empty cells and the literal 'null' as NULL."""
    return f"NULLIF(NULLIF({col}, ''), 'null')"


def _part(expr: str) -> str:
    return f"(CASE WHEN ({expr}) IS NULL THEN '~' ELSE '#' || length(CAST({expr} AS VARCHAR)) || ':' || CAST({expr} AS VARCHAR) END)"


def _key(entity: str, *parts: str) -> str:
    h = "md5('" + entity + "' || " + " || ".join(_part(p) for p in parts) + ")"
    return (f"(substr({h}, 1, 8) || '-' || substr({h}, 9, 4) || '-' || substr({h}, 13, 4) || '-' || "
            f"substr({h}, 17, 4) || '-' || substr({h}, 21, 12))")


def _ts(col: str) -> str:
    return f"epoch_ms({col})"


def _measure(col: str) -> str:
    return f"TRY_CAST({col} AS DECIMAL(9,3))"


def _milli(col: str) -> str:
    return f"CAST({_measure(col)} * 1000 AS BIGINT)"


_BMI = (
    f"CASE WHEN {_milli('weight')} IS NULL OR {_milli('height')} IS NULL OR {_milli('height')} = 0 THEN NULL "
    f"ELSE CAST(((2 * {_milli('weight')} * 1000000000 + {_milli('height')} * {_milli('height')}) "
    f"// (2 * {_milli('height')} * {_milli('height')})) AS DECIMAL(18,0)) / 100 END"
)

_ROLE = (
    "CASE WHEN lower(role_text) LIKE '%admin%' AND lower(role_text) NOT LIKE '%facility%' THEN 1 "
    "WHEN lower(role_text) LIKE '%facility%admin%' THEN 2 WHEN lower(role_text) LIKE '%doctor%' THEN 4 "
    "WHEN lower(role_text) LIKE '%nurse%' THEN 5 WHEN lower(role_text) LIKE '%lab%' THEN 6 "
    "WHEN lower(role_text) LIKE '%reception%' THEN 8 ELSE 7 END"
)


def _visit_columns(owner: bool, slots: int) -> str:
    macro = " OR ".join(f"{_nt(f'macrovascularComplications_{i}')} IS NOT NULL" for i in range(slots))
    return ", ".join([
        f"{_nt('_id')} AS source_id", f"{_nt('code')} AS code",
        (f"{_nt('owner')} AS owner" if owner else "CAST(NULL AS VARCHAR) AS owner"),
        f"{_nt('updatedBy')} AS updated_by", f"{_nt('diagnosis')} AS diagnosis",
        f"{_nt('educationLevel')} AS education_level", f"{_nt('specialNotes')} AS notes",
        "createdTime", "updatedTime", "baselineIncomplete", "hbalcValuePercent", "hba1cDate", "weight", "height",
        "systolicBP", "diastolicBP", "retinopathy", "neuropathy", "nephropathy", "insulinRegimen", "currentDmTreatment",
        f"COALESCE({macro}, FALSE) AS has_cvd",
    ])


_CTES = f"""
WITH cw AS (
    SELECT {_nt('old_organization_id')} AS old_id, {_nt('old_organization_code')} AS old_code, new_facility_id,
           {_nt('new_facility_code')} AS new_code, {_nt('new_facility_name')} AS new_name, {_nt('migration_notes')} AS notes
    FROM org_crosswalk
),
owners AS (
    SELECT DISTINCT o AS owner FROM (
        SELECT {_nt('owner')} AS o FROM patient_history UNION ALL SELECT {_nt('owner')} FROM patient_latest
    ) WHERE o IS NOT NULL
),
cw_keys AS (
    SELECT k FROM (SELECT old_code AS k FROM cw UNION SELECT old_id FROM cw UNION SELECT new_code FROM cw) WHERE k IS NOT NULL
),
unknown AS (
    SELECT owner, row_number() OVER (ORDER BY owner) AS n FROM owners WHERE owner NOT IN (SELECT k FROM cw_keys)
),
facilities AS (
    SELECT CASE WHEN old_id IS NOT NULL THEN {_key('facility', "'old_id'", 'old_id')}
                ELSE {_key('facility', "'old_code'", 'old_code')} END AS id,
           CAST(new_facility_id AS VARCHAR) AS legacy_facility_id, new_code AS code, new_name AS name,
           old_id AS mongodb_org_id, old_code AS mongodb_org_code, FALSE AS is_unmapped, notes AS migration_notes
    FROM cw
    UNION ALL
    SELECT {_key('facility', "'owner'", 'owner')}, 'UNMAPPED_' || n, owner, 'UNMAPPED: ' || owner, owner, owner, TRUE,
           'Owner not found in the organisation crosswalk; map it manually.'
    FROM unknown
),
fkeys AS (
    SELECT key, arg_min(id, code || chr(1) || id) AS facility_id, arg_min(code, code || chr(1) || id) AS facility_code FROM (
        SELECT code AS key, id, code FROM facilities UNION
        SELECT mongodb_org_code, id, code FROM facilities UNION
        SELECT mongodb_org_id, id, code FROM facilities
    ) WHERE key IS NOT NULL GROUP BY key
),
su AS (
    SELECT {_nt('_id')} AS _id, {_nt('username')} AS username, {_nt('password')} AS password,
           {_nt('firstName')} AS first_name, {_nt('lastName')} AS last_name, {_nt('role')} AS role, updatedTime
    FROM staff_users
),
ur AS (
    SELECT su.*, COALESCE(r.name, su.role) AS role_text
    FROM su LEFT JOIN (SELECT {_nt('_id')} AS rid, {_nt('name')} AS name FROM staff_roles) r ON su.role = r.rid
),
votes AS (
    SELECT ub, fk.facility_id, fk.facility_code, sum(n) AS votes FROM (
        SELECT {_nt('updatedBy')} AS ub, {_nt('owner')} AS ow, count(*) AS n FROM patient_history
        WHERE {_nt('updatedBy')} IS NOT NULL AND {_nt('owner')} IS NOT NULL GROUP BY 1, 2
    ) v JOIN fkeys fk ON v.ow = fk.key GROUP BY 1, 2, 3
),
best AS (
    SELECT ub, facility_id FROM (
        SELECT *, row_number() OVER (PARTITION BY ub ORDER BY votes DESC, facility_code ASC NULLS LAST) AS rn FROM votes
    ) WHERE rn = 1
),
users AS (
    SELECT {_key('user', 'ur._id')} AS id, ur._id AS mongodb_user_id, ur.username, ur.password AS password_hash,
           COALESCE(ur.first_name, ur.username, 'User') AS first_name, COALESCE(ur.last_name, 'User') AS last_name,
           CAST({_ROLE} AS INTEGER) AS role_id, best.facility_id AS primary_facility_id, {_ts('ur.updatedTime')} AS updated_at
    FROM ur LEFT JOIN best ON ur.username = best.ub
),
ulook AS (SELECT username, min(id) AS user_id FROM users WHERE username IS NOT NULL GROUP BY username),
pm AS (
    SELECT {_nt('_id')} AS _id, {_nt('code')} AS code, {_nt('nic')} AS nic, {_nt('firstName')} AS first_name,
           {_nt('lastName')} AS last_name, {_nt('gender')} AS gender, dob, {_nt('contactNumber')} AS phone,
           {_nt('email')} AS email, {_nt('address')} AS address, {_nt('owner')} AS owner, status, deceasedDate,
           {_nt('specialNotes')} AS notes, updatedTime, updateSequence
    FROM patient_master
),
docs AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY _id ORDER BY updatedTime DESC, updateSequence DESC NULLS LAST) AS rn FROM pm
    ) WHERE rn = 1
),
shared AS (SELECT code FROM docs WHERE code IS NOT NULL GROUP BY code HAVING count(*) > 1),
patients AS (
    SELECT {_key('patient', 'd._id')} AS id, d._id AS mongodb_patient_id, d.code,
           COALESCE(d.first_name, ul.username, 'Unknown') AS first_name, COALESCE(d.last_name, 'Patient') AS last_name,
           d.gender, {_ts('d.dob')} AS date_of_birth, d.nic, d.phone, d.email, d.address,
           COALESCE(fk.facility_id, (SELECT id FROM facilities WHERE NOT is_unmapped ORDER BY code LIMIT 1)) AS current_facility_id,
           ul.user_id AS owner_user_id, d.status IS DISTINCT FROM 0 AS is_active, d.deceasedDate IS NOT NULL AS is_deceased,
           {_ts('d.deceasedDate')} AS deceased_date, d.notes, {_ts('d.updatedTime')} AS created_at, {_ts('d.updatedTime')} AS updated_at
    FROM docs d LEFT JOIN fkeys fk ON d.owner = fk.key LEFT JOIN ulook ul ON d.owner = ul.username
    WHERE d.code IS NOT NULL AND d.code NOT IN (SELECT code FROM shared)
),
visits AS (
    SELECT DISTINCT 'history' AS source_type, {_visit_columns(True, 5)} FROM patient_history
    UNION ALL
    SELECT DISTINCT 'followup', {_visit_columns(False, 2)} FROM patient_followups
),
resolved AS (
    SELECT v.*, p.id AS patient_id, p.current_facility_id, fk.facility_id AS own_facility, ul.user_id AS created_by_user_id,
           {_ts('v.createdTime')} AS visit_date
    FROM visits v JOIN patients p ON v.code = p.code
    LEFT JOIN fkeys fk ON v.owner = fk.key LEFT JOIN ulook ul ON v.updated_by = ul.username
),
numbered AS (
    SELECT *, row_number() OVER w AS version_number, lead(visit_date) OVER w AS valid_to,
           last_value(own_facility IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS carried
    FROM resolved
    WINDOW w AS (PARTITION BY patient_id ORDER BY visit_date ASC NULLS LAST, source_type ASC, source_id ASC)
)
"""

_RUN_TS = "TIMESTAMP '2026-08-01 00:00:00'"
_TEXT = "CAST(NULL AS VARCHAR)"

_FACILITIES_SELECT = f"""
SELECT id, legacy_facility_id, code, name, 'hospital' AS type, {_TEXT} AS address, {_TEXT} AS city, {_TEXT} AS district,
       {_TEXT} AS province, 'Sri Lanka' AS country, {_TEXT} AS postal_code, {_TEXT} AS phone, {_TEXT} AS email,
       {_TEXT} AS website, TRUE AS has_lab, TRUE AS has_pharmacy, FALSE AS has_imaging, mongodb_org_id, mongodb_org_code,
       TRUE AS is_active, is_unmapped, CAST(NULL AS DATE) AS opened_date, migration_notes,
       {_RUN_TS} AS created_at, {_RUN_TS} AS updated_at
FROM facilities
"""

FACILITIES_SQL = _CTES + _FACILITIES_SELECT

_USERS_SELECT = f"""
SELECT id, mongodb_user_id, username, password_hash, first_name, last_name, role_id, primary_facility_id,
       FALSE AS mfa_enabled, TRUE AS is_active, CAST(NULL AS TIMESTAMP) AS created_at, updated_at, {_TEXT} AS email,
       {_TEXT} AS title, {_TEXT} AS phone, {_TEXT} AS license_number, {_TEXT} AS specialization, {_TEXT} AS department,
       {_TEXT} AS emergency_contact, {_TEXT} AS emergency_phone, {_TEXT} AS mfa_secret, CAST(NULL AS DATE) AS activation_date,
       CAST(NULL AS TIMESTAMP) AS last_login_at, CAST(NULL AS INTEGER) AS failed_login_attempts,
       CAST(NULL AS TIMESTAMP) AS locked_until
FROM users
"""

USERS_SQL = _CTES + _USERS_SELECT

_PATIENTS_SELECT = f"""
SELECT id, mongodb_patient_id, code, first_name, last_name, gender, date_of_birth, nic, {_TEXT} AS passport_number, phone,
       email, address, {_TEXT} AS city, {_TEXT} AS province, CAST(NULL AS INTEGER) AS occupation_type_id,
       CAST(NULL AS INTEGER) AS education_level_id, CAST(NULL AS INTEGER) AS marital_status_id,
       CAST(NULL AS INTEGER) AS diagnosis_type_id, CAST(NULL AS DATE) AS diagnosis_date, current_facility_id, owner_user_id,
       is_active, is_deceased, deceased_date, notes, created_at, updated_at
FROM patients
"""

PATIENTS_SQL = _CTES + _PATIENTS_SELECT

_VERSIONS_SELECT = f"""
SELECT {_key('patient_version', 'patient_id', 'source_type', 'source_id')} AS id, patient_id,
       COALESCE(own_facility, carried, current_facility_id) AS facility_id, CAST(version_number AS BIGINT) AS version_number,
       visit_date AS valid_from, valid_to, valid_to IS NULL AS is_current, NOT baselineIncomplete AS is_baseline, visit_date,
       diagnosis AS diagnosis_code, {_measure('hbalcValuePercent')} AS hba1c_latest, {_ts('hba1cDate')} AS hba1c_date,
       CAST(NULL AS DECIMAL(9,3)) AS fbs_latest, CAST(NULL AS DATE) AS fbs_date,
       CAST(NULL AS DECIMAL(9,3)) AS ppbs_latest, CAST(NULL AS DATE) AS ppbs_date,
       {_measure('weight')} AS weight, {_measure('height')} AS height, {_BMI} AS bmi,
       systolicBP AS bp_systolic, diastolicBP AS bp_diastolic,
       COALESCE(retinopathy > 0, FALSE) AS has_retinopathy, COALESCE(neuropathy > 0, FALSE) AS has_neuropathy,
       COALESCE(nephropathy > 0, FALSE) AS has_nephropathy, has_cvd, COALESCE(insulinRegimen > 0, FALSE) AS on_insulin,
       COALESCE(currentDmTreatment > 0, FALSE) AS on_oral_meds, education_level AS education_level_code,
       CAST(NULL AS VARCHAR) AS lab_results_extended, CAST(NULL AS VARCHAR) AS medications_detail,
       CAST(NULL AS VARCHAR) AS complications_detail, CAST(NULL AS VARCHAR) AS vitals_extended,
       notes AS clinical_notes, source_type, source_id, {_ts('updatedTime')} AS created_at, created_by_user_id,
       updated_by AS created_by_username
FROM numbered
"""

PATIENT_VERSIONS_SQL = _CTES + _VERSIONS_SELECT

# The CTE chain with the versions mart as ``versions``, for the reports over it.
_WITH_VERSIONS = _CTES + ", versions AS (" + _VERSIONS_SELECT + ")\n"

VERSIONS_PER_PATIENT_HISTOGRAM_SQL = _WITH_VERSIONS + """
SELECT versions, count(*) AS patients FROM (SELECT patient_id, count(*) AS versions FROM versions GROUP BY 1) GROUP BY 1
"""

FACILITY_VISIT_COUNTS_MONTHLY_SQL = _WITH_VERSIONS + """
SELECT facility_id, CAST(date_trunc('month', visit_date) AS DATE) AS month, count(*) AS visits,
       count(DISTINCT patient_id) AS patients
FROM versions GROUP BY 1, 2
"""

COMPLICATION_PREVALENCE_BY_FACILITY_SQL = _WITH_VERSIONS + """
SELECT facility_id, count(*) AS n_current, count(*) FILTER (WHERE has_retinopathy) AS n_retinopathy,
       count(*) FILTER (WHERE has_neuropathy) AS n_neuropathy, count(*) FILTER (WHERE has_nephropathy) AS n_nephropathy,
       count(*) FILTER (WHERE has_cvd) AS n_cvd
FROM versions WHERE is_current GROUP BY 1
"""

GLYCEMIC_CONTROL_BY_FACILITY_YEAR_SQL = _WITH_VERSIONS + """
SELECT facility_id, CAST(year(visit_date) AS INTEGER) AS year, count(*) AS n, count(DISTINCT patient_id) AS patients,
       avg(CAST(hba1c_latest AS DOUBLE)) AS mean_hba1c, min(hba1c_latest) AS min_hba1c, max(hba1c_latest) AS max_hba1c
FROM versions WHERE hba1c_latest IS NOT NULL AND visit_date IS NOT NULL GROUP BY 1, 2
"""

AUDIT_TEMPORAL_INTEGRITY_SQL = _WITH_VERSIONS + """
SELECT patient_id, count(*) AS version_count, count(*) FILTER (WHERE is_current) AS current_count
FROM versions GROUP BY 1 HAVING count(*) FILTER (WHERE is_current) <> 1
"""

CHECK_ONE_CURRENT_VERSION_SQL = _WITH_VERSIONS + """
SELECT patient_id, count(*) AS n FROM versions WHERE is_current GROUP BY 1 HAVING count(*) > 1
"""

DERIVE_FACILITY_TRANSFERS_SQL = _WITH_VERSIONS + """
SELECT b.patient_id, a.facility_id AS from_facility_id, b.facility_id AS to_facility_id, b.valid_from AS transfer_time,
       a.version_number AS from_version, b.version_number AS to_version
FROM versions a JOIN versions b ON a.patient_id = b.patient_id AND b.version_number = a.version_number + 1
WHERE a.facility_id IS DISTINCT FROM b.facility_id
"""

PATIENTS_WITH_MANY_VISITS_SQL = _WITH_VERSIONS + """
SELECT v.patient_id, p.code, v.versions FROM (SELECT patient_id, count(*) AS versions FROM versions GROUP BY 1) v
LEFT JOIN patients p ON v.patient_id = p.id WHERE v.versions >= 20
"""

AUDIT_ORPHAN_VERSIONS_SQL = _WITH_VERSIONS + """
SELECT count(*) FILTER (WHERE p.id IS NULL) AS n, count(*) AS total
FROM versions v LEFT JOIN patients p ON v.patient_id = p.id
"""

AUDIT_MISSING_FACILITY_SQL = _CTES + """
SELECT count(*) FILTER (WHERE current_facility_id IS NULL) AS n, count(*) AS total FROM patients
"""

PSEUDONYMIZED_PATIENT_EXTRACT_SQL = _WITH_VERSIONS + """
SELECT p.id AS patient_key, CAST(year(p.date_of_birth) AS INTEGER) AS birth_year, p.gender, p.current_facility_id,
       p.is_active, p.is_deceased, COALESCE(n.n_versions, 0) AS n_versions
FROM patients p LEFT JOIN (SELECT patient_id, count(*) AS n_versions FROM versions GROUP BY 1) n ON p.id = n.patient_id
"""

FLAGGED_SLICES_SQL = _WITH_VERSIONS + """
SELECT 'current_version' AS slice, id AS member_id FROM versions WHERE is_current
UNION ALL SELECT 'baseline_version', id FROM versions WHERE is_baseline
UNION ALL SELECT 'active_patient', id FROM patients WHERE is_active
UNION ALL SELECT 'deceased_patient', id FROM patients WHERE is_deceased
"""

LOST_TO_FOLLOWUP_SQL = _WITH_VERSIONS + """
SELECT p.id AS patient_id, p.code, l.last_visit,
       CAST(floor(epoch_us(TIMESTAMP '2026-08-01 00:00:00' - l.last_visit) / 86400000000) AS BIGINT) AS days_since
FROM patients p JOIN (SELECT patient_id, max(visit_date) AS last_visit FROM versions WHERE visit_date IS NOT NULL GROUP BY 1) l
  ON p.id = l.patient_id
WHERE p.is_active AND NOT p.is_deceased AND l.last_visit < TIMESTAMP '2026-08-01 00:00:00' - INTERVAL 365 DAY
"""

FACILITY_CENSUS_MONTHLY_SQL = _WITH_VERSIONS + """
SELECT CAST(m.month AS DATE) AS month, v.facility_id, count(DISTINCT v.patient_id) AS patients
FROM (SELECT unnest(generate_series(DATE '2015-01-01', DATE '2026-07-01', INTERVAL 1 MONTH)) AS month) m
JOIN versions v ON v.valid_from < m.month + INTERVAL 1 MONTH
               AND (v.valid_to IS NULL OR v.valid_to >= m.month + INTERVAL 1 MONTH)
GROUP BY 1, 2
"""

AS_OF_JOIN_SQL = _WITH_VERSIONS + f"""
SELECT l._id AS latest_id, l.code, {_ts('l.updatedTime')} AS probe_time, v.version_number, v.source_id, v.facility_id
FROM (SELECT {_nt('_id')} AS _id, {_nt('code')} AS code, updatedTime FROM patient_latest) l
LEFT JOIN patients p ON l.code = p.code
LEFT JOIN versions v ON v.patient_id = p.id AND v.valid_from <= {_ts('l.updatedTime')}
                     AND (v.valid_to IS NULL OR {_ts('l.updatedTime')} < v.valid_to)
"""

UNMAPPED_OWNER_REPORT_SQL = _CTES + f"""
SELECT u.owner, COALESCE(h.n_history, 0) AS n_history, COALESCE(l.n_latest, 0) AS n_latest, COALESCE(c.patients, 0) AS patients,
       {_ts('h.first_ms')} AS first_seen, {_ts('h.last_ms')} AS last_seen
FROM unknown u
LEFT JOIN (SELECT {_nt('owner')} AS owner, count(*) AS n_history, min(createdTime) AS first_ms, max(createdTime) AS last_ms
           FROM patient_history GROUP BY 1) h ON u.owner = h.owner
LEFT JOIN (SELECT {_nt('owner')} AS owner, count(*) AS n_latest FROM patient_latest GROUP BY 1) l ON u.owner = l.owner
LEFT JOIN (SELECT owner, count(DISTINCT code) AS patients FROM (
              SELECT {_nt('owner')} AS owner, {_nt('code')} AS code FROM patient_history
              UNION ALL SELECT {_nt('owner')}, {_nt('code')} FROM patient_latest) WHERE code IS NOT NULL GROUP BY 1) c
  ON u.owner = c.owner
"""

ROLE_ASSIGNMENT_SUMMARY_SQL = _CTES + f"""
SELECT role_text, CAST({_ROLE} AS INTEGER) AS role_id, count(*) AS n_users FROM ur GROUP BY 1, 2
"""

_LATEST_ONCE = f"""
SELECT {_nt('code')} AS code, {_measure('weight')} AS w, {_measure('height')} AS h, {_measure('hbalcValuePercent')} AS a
FROM patient_latest
WHERE {_nt('code')} IN (SELECT {_nt('code')} FROM patient_latest WHERE {_nt('code')} IS NOT NULL GROUP BY 1 HAVING count(*) = 1)
"""

RECONCILE_LATEST_WITH_HISTORY_SQL = _WITH_VERSIONS + f"""
, pairs AS (
    SELECT l.*, v.source_id, v.weight AS vw, v.height AS vh, v.hba1c_latest AS va
    FROM ({_LATEST_ONCE}) l JOIN patients p ON l.code = p.code JOIN versions v ON v.patient_id = p.id AND v.is_current
)
SELECT code, source_id, 'weight' AS field, w AS latest_value, vw AS version_value FROM pairs WHERE w IS DISTINCT FROM vw
UNION ALL SELECT code, source_id, 'height', h, vh FROM pairs WHERE h IS DISTINCT FROM vh
UNION ALL SELECT code, source_id, 'hba1c', a, va FROM pairs WHERE a IS DISTINCT FROM va
"""

AUDIT_ROW_COUNTS_SQL = _WITH_VERSIONS + """
SELECT name, source_n, target_n, source_n - target_n AS difference FROM (
    SELECT 'users' AS name, (SELECT count(*) FROM staff_users) AS source_n, (SELECT count(*) FROM users) AS target_n
    UNION ALL SELECT 'patients', (SELECT count(*) FROM patient_master), (SELECT count(*) FROM patients)
    UNION ALL SELECT 'facilities', (SELECT count(*) FROM org_crosswalk), (SELECT count(*) FROM facilities)
    UNION ALL SELECT 'versions', (SELECT count(*) FROM patient_history) + (SELECT count(*) FROM patient_followups),
                                 (SELECT count(*) FROM versions)
)
"""

_RELATIONSHIPS = [
    ("patient_versions", "versions", "patient_id", "patients"),
    ("patient_versions", "versions", "facility_id", "facilities"),
    ("patients", "patients", "current_facility_id", "facilities"),
    ("users", "users", "primary_facility_id", "facilities"),
    ("patients", "patients", "owner_user_id", "users"),
    ("patient_versions", "versions", "created_by_user_id", "users"),
]

CHECK_RELATIONSHIPS_SQL = _WITH_VERSIONS + "\nUNION ALL\n".join(
    f"SELECT '{table}.{col}->{parent}' AS rule, count(*) AS orphans FROM {cte} "
    f"WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT id FROM {parent})"
    for table, cte, col, parent in _RELATIONSHIPS
)

CHECK_ACCEPTED_VALUES_SQL = _WITH_VERSIONS + """
SELECT 'facilities' AS table_name, 'type' AS column_name, 'hospital' AS value, count(*) AS n FROM facilities
    WHERE 'hospital' NOT IN ('hospital', 'clinic', 'health_center', 'lab', 'pharmacy') GROUP BY 3
UNION ALL SELECT 'users', 'role_id', CAST(role_id AS VARCHAR), count(*) FROM users
    WHERE role_id IS NOT NULL AND role_id NOT BETWEEN 1 AND 8 GROUP BY 3
UNION ALL SELECT 'patient_versions', 'source_type', source_type, count(*) FROM versions
    WHERE source_type IS NOT NULL AND source_type NOT IN ('history', 'followup') GROUP BY 3
"""

_KEYS = [("facilities", "facilities", "id"), ("facilities", "facilities", "code"), ("users", "users", "id"),
         ("users", "users", "username"), ("patients", "patients", "id"), ("patients", "patients", "code"),
         ("patient_versions", "versions", "id"), ("lookup_units", "measure_units", "id"),
         ("lookup_units", "measure_units", "code"), ("lookup_test_types", "lab_test_types", "id"),
         ("lookup_test_types", "lab_test_types", "code")]

ENFORCE_MART_KEYS_SQL = _WITH_VERSIONS + "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{col}' AS column_name, CAST({col} AS VARCHAR) AS value, count(*) AS n "
    f"FROM {cte} GROUP BY {col} HAVING {col} IS NULL OR count(*) > 1"
    for table, cte, col in _KEYS
)

BUILD_USER_FACILITIES_SQL = _CTES + f"""
SELECT {_key('user_facility', 'id', 'primary_facility_id')} AS id, id AS user_id, primary_facility_id AS facility_id,
       TRUE AS is_primary, TRUE AS can_manage_patients, role_id IN (1, 2, 3, 7) AS can_view_all_patients,
       role_id IN (1, 2, 4) AS can_transfer_patients, CAST(NULL AS TIMESTAMP) AS assignment_start_date,
       CAST(NULL AS DATE) AS assignment_end_date, TRUE AS is_active, {_RUN_TS} AS assigned_at
FROM users WHERE primary_facility_id IS NOT NULL
"""

PRIMARY_FACILITY_DISTINCT_VOTES_SQL = _CTES + f"""
SELECT username, facility_id AS primary_facility_id, facility_code FROM (
    SELECT su.username, fk.facility_id, fk.facility_code,
           row_number() OVER (PARTITION BY su.username ORDER BY count(*) DESC, fk.facility_code ASC NULLS LAST) AS rn
    FROM (SELECT DISTINCT {_nt('updatedBy')} AS ub, {_nt('owner')} AS ow FROM patient_history) v
    JOIN fkeys fk ON v.ow = fk.key JOIN su ON su.username = v.ub
    WHERE v.ub IS NOT NULL AND v.ow IS NOT NULL
    GROUP BY su.username, fk.facility_id, fk.facility_code
) WHERE rn = 1
"""

PUBLISH_LOOKUP_TABLES_SQL = f"""
SELECT 'lookup_units' AS lookup, id, code, {_RUN_TS} AS created_at, {_RUN_TS} AS updated_at FROM measure_units
UNION ALL SELECT 'lookup_test_types', id, code, {_RUN_TS}, {_RUN_TS} FROM lab_test_types
"""


def _rule_sql(rule, cte: str) -> str:
    col = rule.column
    if rule.check == "not_null":
        failures = f"(SELECT count(*) FROM {cte} WHERE {col} IS NULL)"
    elif rule.check == "unique":
        failures = f"(SELECT count(*) FROM (SELECT {col} FROM {cte} WHERE {col} IS NOT NULL GROUP BY {col} HAVING count(*) > 1))"
    elif rule.check == "accepted_values":
        allowed = ", ".join(f"'{v}'" if isinstance(v, str) else str(v) for v in rule.values)
        failures = f"(SELECT count(DISTINCT {col}) FROM {cte} WHERE {col} IS NOT NULL AND {col} NOT IN ({allowed}))"
    else:
        parent = _MART_CTES[rule.parent]
        failures = f"(SELECT count(*) FROM {cte} WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {rule.parent_field} FROM {parent}))"
    bad = "fail" if rule.severity == "error" else "warn"
    return (f"SELECT '{rule.table}' AS table_name, '{col}' AS column_name, '{rule.check}' AS check_name, "
            f"'{rule.severity}' AS severity, {failures} AS failures, "
            f"CASE WHEN {failures} = 0 THEN 'pass' ELSE '{bad}' END AS status")


_MART_CTES = {"facilities": "m_facilities", "users": "m_users", "patients": "m_patients", "patient_versions": "versions"}


def quality_report_sql(rules) -> str:
    """The declared tests over the marts as one statement: one row per rule."""
    marts = (f", m_facilities AS ({_FACILITIES_SELECT}), m_users AS ({_USERS_SELECT}), "
             f"m_patients AS ({_PATIENTS_SELECT})\n")
    return _WITH_VERSIONS + marts + "\nUNION ALL\n".join(_rule_sql(r, _MART_CTES[r.table]) for r in rules)
