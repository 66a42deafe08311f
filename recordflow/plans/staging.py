"""Staging: rename and type each export into its staged table.

Staging is row-preserving (repeats are kept for the checks downstream) and purely a projection, so
Spark runs it as one scan-and-project stage with no shuffle. Text cells that are empty or the literal
``'null'`` become NULL; epoch milliseconds become UTC timestamps; flattened ``name_0 … name_n`` slots
become arrays; drifted spellings of one field are merged, newest spelling first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions import columns as C
from recordflow.plans import staging_spec as spec
from recordflow.session import use_utc
from recordflow.sources.exports import read_table

# Staged patient views by export table.
PATIENT_VIEWS = {
    "patient_master": spec.PATIENTS,
    "patient_history": spec.HISTORY,
    "patient_followups": spec.FOLLOWUPS,
    "patient_latest": spec.LATEST,
}


def _text(c: str) -> Column:
    return C.null_text(F.col(f"`{c}`"))


def _value(df: DataFrame, c: str) -> Column:
    col = F.col(f"`{c}`")
    if c in df.columns and dict(df.dtypes)[c] == "string":
        return C.null_text(col)
    return col


def stage_patient_export(df: DataFrame, layout) -> DataFrame:
    """Apply a staged layout (see :mod:`recordflow.plans.staging_spec`) to a patient export."""
    out = []
    for name, kind, source in layout:
        if kind == "value":
            expr = _value(df, source)
        elif kind == "epoch":
            expr = C.epoch_ms_to_timestamp(F.col(f"`{source}`"))
        elif kind == "slots":
            expr = C.pack_array([_text(s) for s in C.slot_columns(df.columns, source)])
        elif kind == "merge":
            expr = C.merge_drifted_columns([_text(s) for s in source if s in df.columns])
        else:
            raise ValueError(f"unknown column kind {kind!r}")
        out.append(expr.alias(name))
    return df.select(*out)


def _patient_job(table: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        use_utc(spark)
        return stage_patient_export(read_table(spark, data_dir, table), PATIENT_VIEWS[table])

    job.__name__ = f"stage_{table}"
    job.__doc__ = f"The staged view of the {table} export: renamed, typed and repacked."
    return job


stage_patients = _patient_job("patient_master")
stage_patient_history = _patient_job("patient_history")
stage_patient_followups = _patient_job("patient_followups")
stage_patient_latest = _patient_job("patient_latest")


def stage_users_frame(users: DataFrame) -> DataFrame:
    """The 21-column staged users table; one row per export row, repeats kept."""
    text = C.typed_null("string")
    return users.select(
        _text("_id").alias("mongodb_user_id"),
        _text("username").alias("username"),
        _text("password").alias("password_hash"),
        _text("firstName").alias("first_name"),
        _text("lastName").alias("last_name"),
        _text("role").alias("mongodb_role_id"),
        C.epoch_ms_to_timestamp("updatedTime").alias("updated_at"),
        _text("updatedBy").alias("updated_by"),
        _text("updatedFrom").alias("updated_from"),
        _text("updatedCause").alias("updated_cause"),
        F.col("updateSequence").cast("long").alias("update_sequence"),
        text.alias("email"), text.alias("phone"), text.alias("title"), text.alias("license_number"),
        text.alias("specialization"), text.alias("department"), text.alias("mongodb_organization_id"),
        F.lit(False).alias("mfa_enabled"),
        F.lit(True).alias("is_active"),
        C.typed_null("timestamp").alias("created_at"),
    )


def stage_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the back-office users export."""
    use_utc(spark)
    return stage_users_frame(read_table(spark, data_dir, "staff_users"))


def stage_roles_frame(roles: DataFrame) -> DataFrame:
    """The 10-column staged roles table. The four privilege slots become an array (non-NULL values
    in slot order, the text ``'null'`` kept) and a JSON array (``'null'`` texts removed, NULL slots
    kept as JSON null)."""
    slots = C.slot_columns(roles.columns, "privileges")
    raw = [F.col(s) for s in slots]
    return roles.select(
        F.col("_id").alias("mongodb_role_id"),
        F.col("name").alias("role_name"),
        C.pack_array(raw).alias("privileges_array"),
        C.pack_json_array(raw).alias("privileges_jsonb"),
        C.epoch_ms_to_timestamp("updatedTime").alias("updated_at"),
        F.col("updatedBy").alias("updated_by"),
        F.col("updatedFrom").alias("updated_from"),
        F.col("updatedCause").alias("updated_cause"),
        F.col("updateSequence").cast("long").alias("update_sequence"),
        C.typed_null("timestamp").alias("created_at"),
    )


def stage_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the roles export."""
    use_utc(spark)
    return stage_roles_frame(read_table(spark, data_dir, "staff_roles"))


# Saved screen state of back-office users: (staged name, export column), in output order.
PREFERENCE_COLUMNS = (
    ("mongodb_preference_id", "_id"),
    ("username", "username"),
    ("table_roles_state", "table_roles"),
    ("table_roles_pagination", "table_roles_pagination_range"),
    ("table_users_state", "table_users"),
    ("table_users_sort_column", "table_users_sort_column"),
    ("table_users_pagination", "table_users_pagination_range"),
    ("table_patients_state", "table_patients"),
    ("table_patients_sort_column", "table_patients_sort_column"),
    ("table_patients_sort_direction", "table_patients_sort_direction"),
    ("table_patients_filter", "table_patients_filter_value"),
    ("table_patients_pagination", "table_patients_pagination_range"),
    ("patient_records_sort_column", "table_view_patient_records_sort_column"),
    ("patient_panel_expanded", "patient_info_panel_expanded"),
)


def stage_user_preferences_frame(prefs: DataFrame) -> DataFrame:
    """The 19-column staged preferences table; JSON state is copied as text, not parsed."""
    return prefs.select(
        *[F.col(src).alias(name) for name, src in PREFERENCE_COLUMNS],
        C.epoch_ms_to_timestamp("updatedTime").alias("updated_at"),
        F.col("updatedBy").alias("updated_by"),
        F.col("updatedFrom").alias("updated_from"),
        F.col("updatedCause").alias("updated_cause"),
        F.col("updateSequence").cast("long").alias("update_sequence"),
    )


def stage_user_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage saved back-office screen state."""
    use_utc(spark)
    return stage_user_preferences_frame(read_table(spark, data_dir, "staff_prefs"))


# All staged tables by name, as jobs of (spark, data_dir).
STAGED_TABLES = {
    "stg_users": stage_users,
    "stg_roles": stage_roles,
    "stg_user_preferences": stage_user_preferences,
    "stg_patients": stage_patients,
    "stg_patient_history": stage_patient_history,
    "stg_patient_followups": stage_patient_followups,
    "stg_patient_latest_data": stage_patient_latest,
}
