"""The patient registry's core marts: facilities, users, user facilities, patients and versions.

:class:`Registry` reads the exports of one data folder and builds each mart once, lazily; the jobs in
``recordflow.plans`` and ``recordflow.streaming`` share it so that every mart is defined in one place.
Marts are DataFrames (plans), not stored results: Spark prunes columns and pushes filters through
them into the Parquet scans of the exports.

Rules worth knowing:

* Empty cells and the literal text ``'null'`` count as NULL in every export.
* Keys are deterministic UUID-shaped hashes of an entity name and its natural key (see
  :func:`recordflow.functions.columns.surrogate_key`), so the same record gets the same id on every
  run and every table that refers to it agrees.
* An owner value names a facility when it equals a facility's new code, old code or old id exactly;
  owners the crosswalk does not know become flagged placeholder facilities.
"""

from __future__ import annotations

import datetime as _dt
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions import columns as C
from recordflow.operators import dimensions as D
from recordflow.operators.scan import ROWS_PER_PIECE, asc, ordered_scan
from recordflow.session import job_dir, resolve_run_ts, use_utc, utc_instant
from recordflow.sources.exports import EXPORT_TABLES, REFERENCE_TABLES, read_table, table_path

# Role classification of back-office users: (patterns the lower-cased role text must match,
# patterns it must not match, role id). The first matching rule wins; anything else gets 7.
ROLE_RULES = (
    (("%admin%",), ("%facility%",), 1),
    (("%facility%admin%",), (), 2),
    (("%doctor%",), (), 4),
    (("%nurse%",), (), 5),
    (("%lab%",), (), 6),
    (("%reception%",), (), 8),
)
DEFAULT_ROLE_ID = 7

# Role ids whose users may see every patient, and those who may transfer patients.
VIEW_ALL_ROLE_IDS = (1, 2, 3, 7)
TRANSFER_ROLE_IDS = (1, 2, 4)

# Fixed attributes of every migrated facility.
FACILITY_TYPE = "hospital"
FACILITY_COUNTRY = "Sri Lanka"
PLACEHOLDER_PREFIX = "UNMAPPED_"
PLACEHOLDER_NAME_PREFIX = "UNMAPPED: "
PLACEHOLDER_NOTE = "Owner not found in the organisation crosswalk; map it manually."

# Column order of the published marts.
FACILITY_COLUMNS = (
    "id", "legacy_facility_id", "code", "name", "type", "address", "city", "district", "province",
    "country", "postal_code", "phone", "email", "website", "has_lab", "has_pharmacy", "has_imaging",
    "mongodb_org_id", "mongodb_org_code", "is_active", "is_unmapped", "opened_date", "migration_notes",
    "created_at", "updated_at",
)
USER_COLUMNS = (
    "id", "mongodb_user_id", "username", "password_hash", "first_name", "last_name", "role_id",
    "primary_facility_id", "mfa_enabled", "is_active", "created_at", "updated_at", "email", "title",
    "phone", "license_number", "specialization", "department", "emergency_contact", "emergency_phone",
    "mfa_secret", "activation_date", "last_login_at", "failed_login_attempts", "locked_until",
)
USER_FACILITY_COLUMNS = (
    "id", "user_id", "facility_id", "is_primary", "can_manage_patients", "can_view_all_patients",
    "can_transfer_patients", "assignment_start_date", "assignment_end_date", "is_active", "assigned_at",
)
PATIENT_COLUMNS = (
    "id", "mongodb_patient_id", "code", "first_name", "last_name", "gender", "date_of_birth", "nic",
    "passport_number", "phone", "email", "address", "city", "province", "occupation_type_id",
    "education_level_id", "marital_status_id", "diagnosis_type_id", "diagnosis_date",
    "current_facility_id", "owner_user_id", "is_active", "is_deceased", "deceased_date", "notes",
    "created_at", "updated_at",
)
VERSION_COLUMNS = (
    "id", "patient_id", "facility_id", "version_number", "valid_from", "valid_to", "is_current",
    "is_baseline", "visit_date", "diagnosis_code", "hba1c_latest", "hba1c_date", "fbs_latest", "fbs_date",
    "ppbs_latest", "ppbs_date", "weight", "height", "bmi", "bp_systolic", "bp_diastolic",
    "has_retinopathy", "has_neuropathy", "has_nephropathy", "has_cvd", "on_insulin", "on_oral_meds",
    "education_level_code", "lab_results_extended", "medications_detail", "complications_detail",
    "vitals_extended", "clinical_notes", "source_type", "source_id", "created_at", "created_by_user_id",
    "created_by_username",
)

# Visit columns read from both feeds (the history feed adds ``owner``).
VISIT_TEXT_COLUMNS = ("_id", "code", "diagnosis", "educationLevel", "specialNotes", "updatedBy")
VISIT_VALUE_COLUMNS = (
    "createdTime", "updatedTime", "baselineIncomplete", "hbalcValuePercent", "hba1cDate", "weight",
    "height", "systolicBP", "diastolicBP", "retinopathy", "neuropathy", "nephropathy", "insulinRegimen",
    "currentDmTreatment",
)

# Patient-document columns the marts and matching jobs read.
PATIENT_DOCUMENT_COLUMNS = (
    "_id", "code", "nic", "firstName", "lastName", "gender", "dob", "contactNumber", "email", "address",
    "owner", "status", "deceasedDate", "specialNotes", "updatedTime", "updateSequence",
)

# Visits of one patient that are copied for each owning facility in one task.
VISITS_PER_BLOCK = 10_000

SOURCE_HISTORY = "history"
SOURCE_FOLLOWUP = "followup"


def normalized(df: DataFrame, columns) -> DataFrame:
    """Select ``columns`` with text cells that are empty or ``'null'`` turned into NULL."""
    picked = df.select(*[F.col(f"`{c}`") for c in columns])
    return C.normalize_text_columns(picked)


def visit_order() -> list[tuple[str, bool]]:
    """Order of versions within a patient: visit time (NULL last), feed, record id."""
    return [asc("visit_date", nulls_last=True), asc("source_type"), asc("source_id")]


def input_files(spark: SparkSession, data_dir: str) -> frozenset[tuple[str, int, int]]:
    """Name, size and modification time of every file of the registry's tables."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    found = set()
    for name in (*EXPORT_TABLES, *REFERENCE_TABLES):
        path = jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
        store = path.getFileSystem(conf)
        if store.exists(path):
            files = store.listFiles(path, True)
            while files.hasNext():
                file = files.next()
                found.add((file.getPath().toString(), file.getLen(), file.getModificationTime()))
    return frozenset(found)


class Registry:
    """Builds the registry marts from the exports in ``data_dir``.

    Dimension marts (facilities, users and patients) are written once, on first use,
    to a new folder under the shared work folder and read back from there. Every later reference is
    then a Parquet scan: plans stay shallow, Spark knows their size when it chooses a join, and a
    lost executor costs a re-read rather than a rebuild. They are dimension-sized, so the writes are
    small next to the visit feeds. With ``keep_versions`` the version history is written too, for
    jobs that run many checks over it. ``stored=False`` keeps everything as lazy, persisted plans.
    """

    def __init__(self, spark: SparkSession, data_dir: str, run_ts: _dt.datetime | str | None = None,
                 keep_versions: bool = False, stored: bool = True, rows_per_piece: int = ROWS_PER_PIECE):
        use_utc(spark)
        self.spark = spark
        self.data_dir = data_dir
        self.run_ts = resolve_run_ts(spark, run_ts)
        self.keep_versions = keep_versions
        self.stored = stored
        self.rows_per_piece = rows_per_piece
        self._tables: dict[str, DataFrame] = {}
        self._store_dir: str | None = None

    _shared: dict[tuple, "Registry"] = {}

    @classmethod
    def for_session(cls, spark: SparkSession, data_dir: str, run_ts: _dt.datetime | str | None = None) -> "Registry":
        """The registry of one export folder and run timestamp, shared by every job of a session.

        Its dimension marts are built and stored once per session and state of the folder: when a file is
        added, replaced or removed, the next job builds them anew.
        """
        resolved = resolve_run_ts(spark, run_ts)
        key = (spark.sparkContext.applicationId, data_dir.rstrip("/"), resolved, input_files(spark, data_dir))
        if key not in cls._shared:
            cls._shared[key] = cls(spark, data_dir, resolved)
        return cls._shared[key]

    @classmethod
    def reset(cls) -> None:
        """Forget the shared registries (their stored folders stay until the work folder is cleared)."""
        cls._shared.clear()

    def _keep(self, df: DataFrame, name: str) -> DataFrame:
        if not self.stored:
            return df.persist(StorageLevel.MEMORY_AND_DISK)
        if self._store_dir is None:
            self._store_dir = job_dir(self.spark, "registry")
        path = f"{self._store_dir}/{name}"
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)

    # --- inputs -----------------------------------------------------------------------------------

    def table(self, name: str) -> DataFrame:
        """An export or reference table as stored (cached per registry)."""
        if name not in self._tables:
            self._tables[name] = read_table(self.spark, self.data_dir, name)
        return self._tables[name]

    def run_ts_col(self) -> Column:
        return utc_instant(self.run_ts)

    # --- facilities -------------------------------------------------------------------------------

    @cached_property
    def crosswalk(self) -> DataFrame:
        return C.normalize_text_columns(self.table("org_crosswalk"))

    @cached_property
    def owners(self) -> DataFrame:
        """Distinct non-NULL owner values of the history and latest-state exports."""
        hist = normalized(self.table("patient_history"), ["owner"])
        latest = normalized(self.table("patient_latest"), ["owner"])
        return D.union_distinct([hist, latest], "owner")

    @cached_property
    def unmapped_owners(self) -> DataFrame:
        """Owners equal to no crosswalk old code, old id or new code, numbered in binary order."""
        unknown = D.any_key_anti_join(
            self.owners, "owner", self.crosswalk,
            ["old_organization_code", "old_organization_id", "new_facility_code"],
        )
        return D.global_sequence(unknown, [asc("owner")], "placeholder_number")

    @cached_property
    def facilities(self) -> DataFrame:
        """One row per crosswalk row plus one flagged placeholder per unknown owner."""
        cw = self.crosswalk
        null_text = C.typed_null("string")
        common = {
            "type": F.lit(FACILITY_TYPE),
            "address": null_text, "city": null_text, "district": null_text, "province": null_text,
            "country": F.lit(FACILITY_COUNTRY), "postal_code": null_text, "phone": null_text,
            "email": null_text, "website": null_text,
            "has_lab": F.lit(True), "has_pharmacy": F.lit(True), "has_imaging": F.lit(False),
            "is_active": F.lit(True), "opened_date": C.typed_null("date"),
            "created_at": self.run_ts_col(), "updated_at": self.run_ts_col(),
        }
        mapped = cw.select(
            F.when(
                F.col("old_organization_id").isNotNull(),
                C.surrogate_key("facility", F.lit("old_id"), F.col("old_organization_id")),
            ).otherwise(C.surrogate_key("facility", F.lit("old_code"), F.col("old_organization_code"))).alias("id"),
            F.col("new_facility_id").cast("string").alias("legacy_facility_id"),
            F.col("new_facility_code").alias("code"),
            F.col("new_facility_name").alias("name"),
            F.col("old_organization_id").alias("mongodb_org_id"),
            F.col("old_organization_code").alias("mongodb_org_code"),
            F.lit(False).alias("is_unmapped"),
            F.col("migration_notes"),
        )
        owner = F.col("owner")
        placeholders = self.unmapped_owners.select(
            C.surrogate_key("facility", F.lit("owner"), owner).alias("id"),
            C.prefix_label(PLACEHOLDER_PREFIX, F.col("placeholder_number")).alias("legacy_facility_id"),
            owner.alias("code"),
            F.concat(F.lit(PLACEHOLDER_NAME_PREFIX), owner).alias("name"),
            owner.alias("mongodb_org_id"),
            owner.alias("mongodb_org_code"),
            F.lit(True).alias("is_unmapped"),
            F.lit(PLACEHOLDER_NOTE).alias("migration_notes"),
        )
        both = mapped.unionByName(placeholders)
        return self._keep(both.select(*[common[c].alias(c) if c in common else F.col(c) for c in FACILITY_COLUMNS]), "facilities")

    @cached_property
    def facility_keys(self) -> DataFrame:
        """``key -> facility_id, facility_code``: a facility is found by its code, old code or old id."""
        dim = self.facilities.select(
            F.col("id").alias("facility_id"), F.col("code").alias("facility_code"), "mongodb_org_code", "mongodb_org_id"
        )
        return D.key_map(dim, ["facility_code", "mongodb_org_code", "mongodb_org_id"], ["facility_id", "facility_code"],
                         tie_break=[F.col("facility_code"), F.col("facility_id")])

    @cached_property
    def default_facility_id(self) -> Column:
        """The first non-placeholder facility by code, as a scalar: where unknown owners land."""
        return D.default_member(self.facilities, "id", [F.col("code").asc()], where=~F.col("is_unmapped"))

    # --- users ------------------------------------------------------------------------------------

    @cached_property
    def roles(self) -> DataFrame:
        return normalized(self.table("staff_roles"), ["_id", "name"])

    @cached_property
    def user_roles(self) -> DataFrame:
        """Each staff_users row with ``role_text`` (matched role name, else raw role) and ``role_id``."""
        users = normalized(
            self.table("staff_users"),
            ["_id", "username", "password", "firstName", "lastName", "role", "updatedTime"],
        )
        roles = self.roles.select(F.col("_id").alias("_role_id"), F.col("name").alias("_role_name"))
        joined = users.join(roles, users["role"] == roles["_role_id"], "left")
        text = F.coalesce(F.col("_role_name"), F.col("role"))
        return joined.select(
            *[F.col(c) for c in users.columns],
            text.alias("role_text"),
            C.classify_by_pattern(text, ROLE_RULES, DEFAULT_ROLE_ID).cast("int").alias("role_id"),
        )

    def facility_votes(self, distinct_owners: bool = False) -> DataFrame:
        """Per editing username, the facility it edited most: ``username, facility_id, facility_code, votes``.

        A vote is a history row with that ``updatedBy`` and a non-NULL owner (repeats count again);
        with ``distinct_owners`` each distinct owner text counts once. Ties go to the smaller code.
        Rows are counted per (username, owner) before the facility lookup, so a busy account or a hot
        owner costs one partial count per task, not a skewed shuffle.
        """
        hist = normalized(self.table("patient_history"), ["updatedBy", "owner"]).where(
            F.col("updatedBy").isNotNull() & F.col("owner").isNotNull()
        )
        if distinct_owners:
            per_owner = hist.distinct().withColumn("n", F.lit(1).cast("long"))
        else:
            per_owner = hist.groupBy("updatedBy", "owner").agg(F.count(F.lit(1)).alias("n"))
        resolved = D.any_key_lookup(per_owner, "owner", self.facility_keys)
        per_facility = resolved.groupBy("updatedBy", "facility_id", "facility_code").agg(F.sum("n").alias("votes"))
        best = D.top1_per_group(per_facility, ["updatedBy"], [F.col("votes").desc(), F.col("facility_code").asc_nulls_last()])
        return best.select(F.col("updatedBy").alias("username"), "facility_id", "facility_code", "votes")

    @cached_property
    def users(self) -> DataFrame:
        """The users mart: one row per staff_users row."""
        u = self.user_roles
        votes = self.facility_votes().select(F.col("username").alias("_vote_user"), F.col("facility_id").alias("primary_facility_id"))
        j = u.join(votes, u["username"] == votes["_vote_user"], "left")
        null_text = C.typed_null("string")
        cols = {
            "id": C.surrogate_key("user", F.col("_id")),
            "mongodb_user_id": F.col("_id"),
            "username": F.col("username"),
            "password_hash": F.col("password"),
            "first_name": C.fill_defaults("firstName", F.col("username"), "User"),
            "last_name": C.fill_defaults("lastName", "User"),
            "role_id": F.col("role_id"),
            "primary_facility_id": F.col("primary_facility_id"),
            "mfa_enabled": F.lit(False),
            "is_active": F.lit(True),
            "created_at": C.typed_null("timestamp"),
            "updated_at": C.epoch_ms_to_timestamp("updatedTime"),
            "email": null_text, "title": null_text, "phone": null_text, "license_number": null_text,
            "specialization": null_text, "department": null_text, "emergency_contact": null_text,
            "emergency_phone": null_text, "mfa_secret": null_text,
            "activation_date": C.typed_null("date"),
            "last_login_at": C.typed_null("timestamp"),
            "failed_login_attempts": C.typed_null("int"),
            "locked_until": C.typed_null("timestamp"),
        }
        return self._keep(j.select(*[cols[c].alias(c) for c in USER_COLUMNS]), "users")

    @cached_property
    def user_lookup(self) -> DataFrame:
        """``username -> user id``, one row per username (the smallest id if a name repeats)."""
        return (
            self.users.where(F.col("username").isNotNull())
            .groupBy("username")
            .agg(F.min("id").alias("user_id"))
        )

    @cached_property
    def user_facilities(self) -> DataFrame:
        """The user-to-facility bridge: one row per user with a primary facility."""
        u = self.users.where(F.col("primary_facility_id").isNotNull())
        cols = {
            "id": C.surrogate_key("user_facility", F.col("id"), F.col("primary_facility_id")),
            "user_id": F.col("id"),
            "facility_id": F.col("primary_facility_id"),
            "is_primary": F.lit(True),
            "can_manage_patients": F.lit(True),
            "can_view_all_patients": C.membership_flag("role_id", VIEW_ALL_ROLE_IDS),
            "can_transfer_patients": C.membership_flag("role_id", TRANSFER_ROLE_IDS),
            "assignment_start_date": F.col("created_at"),
            "assignment_end_date": C.typed_null("date"),
            "is_active": F.lit(True),
            "assigned_at": self.run_ts_col(),
        }
        return u.select(*[cols[c].alias(c) for c in USER_FACILITY_COLUMNS])

    # --- patients ---------------------------------------------------------------------------------

    @cached_property
    def patient_documents(self) -> DataFrame:
        """patient_master with one row per ``_id``: the latest re-export (greatest updatedTime, then
        updateSequence with NULL lowest). Rows equal in ``_id`` and ``updatedTime`` are copies, so
        the pick is deterministic. Text is NULL-normalised."""
        master = normalized(self.table("patient_master"), PATIENT_DOCUMENT_COLUMNS)
        rank = F.struct(F.col("updatedTime"), F.col("updateSequence"))
        packed = F.struct(*[F.col(f"`{c}`") for c in master.columns])
        latest = master.groupBy("_id").agg(F.max_by(packed, rank).alias("_doc"))
        return latest.select("_doc.*")

    @cached_property
    def shared_codes(self) -> DataFrame:
        """Codes held by two or more patient documents."""
        return (
            self.patient_documents.where(F.col("code").isNotNull())
            .groupBy("code")
            .agg(F.count(F.lit(1)).alias("n_documents"))
            .where(F.col("n_documents") > 1)
        )

    @cached_property
    def patient_quarantine(self) -> DataFrame:
        """Patient documents left out of the mart: NULL code or a code shared with another document."""
        docs = self.patient_documents
        shared = self.shared_codes.select(F.col("code").alias("_shared_code"))
        flagged = docs.join(shared, docs["code"] == shared["_shared_code"], "left")
        reason = F.when(F.col("code").isNull(), F.lit("missing_code")).when(
            F.col("_shared_code").isNotNull(), F.lit("shared_code")
        )
        return flagged.where(reason.isNotNull()).select(*[F.col(f"`{c}`") for c in docs.columns], reason.alias("reason"))

    @cached_property
    def patients(self) -> DataFrame:
        """The patients mart: one row per document with its own non-NULL, unshared code."""
        docs = self.patient_documents.where(F.col("code").isNotNull())
        docs = docs.join(self.shared_codes.select("code"), "code", "left_anti")
        with_fac = D.any_key_lookup(docs, "owner", self.facility_keys.select("key", "facility_id"))
        owners = self.user_lookup.select(F.col("username").alias("_owner_username"), F.col("user_id").alias("owner_user_id"))
        j = with_fac.join(owners, with_fac["owner"] == owners["_owner_username"], "left")
        null_text = C.typed_null("string")
        cols = {
            "id": C.surrogate_key("patient", F.col("_id")),
            "mongodb_patient_id": F.col("_id"),
            "code": F.col("code"),
            "first_name": C.fill_defaults("firstName", F.col("_owner_username"), "Unknown"),
            "last_name": C.fill_defaults("lastName", "Patient"),
            "gender": F.col("gender"),
            "date_of_birth": C.epoch_ms_to_timestamp("dob"),
            "nic": F.col("nic"),
            "passport_number": null_text,
            "phone": F.col("contactNumber"),
            "email": F.col("email"),
            "address": F.col("address"),
            "city": null_text,
            "province": null_text,
            "occupation_type_id": C.typed_null("int"),
            "education_level_id": C.typed_null("int"),
            "marital_status_id": C.typed_null("int"),
            "diagnosis_type_id": C.typed_null("int"),
            "diagnosis_date": C.typed_null("date"),
            "current_facility_id": F.coalesce(F.col("facility_id"), self.default_facility_id),
            "owner_user_id": F.col("owner_user_id"),
            "is_active": C.active_flag("status"),
            "is_deceased": C.present_flag("deceasedDate"),
            "deceased_date": C.epoch_ms_to_timestamp("deceasedDate"),
            "notes": F.col("specialNotes"),
            "created_at": C.epoch_ms_to_timestamp("updatedTime"),
            "updated_at": C.epoch_ms_to_timestamp("updatedTime"),
        }
        return self._keep(j.select(*[cols[c].alias(c) for c in PATIENT_COLUMNS]), "patients")

    # --- versions ---------------------------------------------------------------------------------

    def visit_feed(self, name: str, source_type: str, rows: DataFrame | None = None) -> DataFrame:
        """One visit feed in a common shape. Repeats of an ``_id`` are copies; they are kept here and
        dropped by the numbering scan, in the same sort that orders each patient's visits."""
        df = rows if rows is not None else self.table(name)
        slots = C.slot_columns(df.columns, "macrovascularComplications")
        owner = ["owner"] if "owner" in df.columns else []
        feed = normalized(df, [*VISIT_TEXT_COLUMNS, *owner, *VISIT_VALUE_COLUMNS, *slots])
        return feed.select(
            F.lit(source_type).alias("source_type"),
            F.col("_id").alias("source_id"),
            F.col("code"),
            (F.col("owner") if owner else C.typed_null("string")).alias("owner"),
            *[F.col(c) for c in VISIT_TEXT_COLUMNS if c not in ("_id", "code")],
            *[F.col(c) for c in VISIT_VALUE_COLUMNS],
            C.any_slot_set(slots).alias("has_cvd"),
        )

    def visits(self, history: DataFrame | None = None, followups: DataFrame | None = None) -> DataFrame:
        """Both feeds tagged by source, joined to their patient by exact code (others drop), with
        the history owner resolved to a facility and the editor resolved to a user."""
        feeds = self.visit_feed("patient_history", SOURCE_HISTORY, history).unionByName(
            self.visit_feed("patient_followups", SOURCE_FOLLOWUP, followups)
        )
        pats = self.patients.select(
            F.col("id").alias("patient_id"), F.col("code").alias("_patient_code"), "current_facility_id"
        )
        v = feeds.join(pats, feeds["code"] == pats["_patient_code"], "inner").drop("_patient_code")
        v = D.any_key_lookup(v, "owner", self.facility_keys.select("key", F.col("facility_id").alias("owner_facility_id")))
        users = self.user_lookup.select(F.col("username").alias("_editor"), F.col("user_id").alias("created_by_user_id"))
        v = v.join(users, v["updatedBy"] == users["_editor"], "left").drop("_editor")
        return v.withColumn("visit_date", C.epoch_ms_to_timestamp("createdTime"))

    @staticmethod
    def version_columns(v: DataFrame, id_col: Column, facility: Column) -> DataFrame:
        """Shape numbered visits (with ``version_number`` and ``valid_to``) into the versions mart."""
        cols = {
            "id": id_col,
            "patient_id": F.col("patient_id"),
            "facility_id": facility,
            "version_number": F.col("version_number").cast("long"),
            "valid_from": F.col("visit_date"),
            "valid_to": F.col("valid_to"),
            "is_current": F.col("valid_to").isNull(),
            "is_baseline": C.negate_flag("baselineIncomplete"),
            "visit_date": F.col("visit_date"),
            "diagnosis_code": F.col("diagnosis"),
            "hba1c_latest": C.to_measure("hbalcValuePercent"),
            "hba1c_date": C.epoch_ms_to_timestamp("hba1cDate"),
            "fbs_latest": C.typed_null("decimal(9,3)"),
            "fbs_date": C.typed_null("date"),
            "ppbs_latest": C.typed_null("decimal(9,3)"),
            "ppbs_date": C.typed_null("date"),
            "weight": C.to_measure("weight"),
            "height": C.to_measure("height"),
            "bmi": C.bmi(C.to_measure("weight"), C.to_measure("height")),
            "bp_systolic": F.col("systolicBP").cast("int"),
            "bp_diastolic": F.col("diastolicBP").cast("int"),
            "has_retinopathy": C.code_to_flag("retinopathy"),
            "has_neuropathy": C.code_to_flag("neuropathy"),
            "has_nephropathy": C.code_to_flag("nephropathy"),
            "has_cvd": F.col("has_cvd"),
            "on_insulin": C.code_to_flag("insulinRegimen"),
            "on_oral_meds": C.code_to_flag("currentDmTreatment"),
            "education_level_code": F.col("educationLevel"),
            "lab_results_extended": C.typed_null("string"),
            "medications_detail": C.typed_null("string"),
            "complications_detail": C.typed_null("string"),
            "vitals_extended": C.typed_null("string"),
            "clinical_notes": F.col("specialNotes"),
            "source_type": F.col("source_type"),
            "source_id": F.col("source_id"),
            "created_at": C.epoch_ms_to_timestamp("updatedTime"),
            "created_by_user_id": F.col("created_by_user_id"),
            "created_by_username": F.col("updatedBy"),
        }
        return v.select(*[cols[c].alias(c) for c in VERSION_COLUMNS])

    def versions_from(self, visits: DataFrame) -> DataFrame:
        """Number resolved visits into type-2 versions per patient (skew-proof ordered scan)."""
        scanned = ordered_scan(
            visits,
            ["patient_id"],
            visit_order(),
            number="version_number",
            lead={"valid_to": "visit_date"},
            carry={"carried_facility_id": "owner_facility_id"},
            rows_per_piece=self.rows_per_piece,
            drop_repeats=True,
        )
        facility = F.coalesce(F.col("owner_facility_id"), F.col("carried_facility_id"), F.col("current_facility_id"))
        key = C.surrogate_key("patient_version", F.col("patient_id"), F.col("source_type"), F.col("source_id"))
        return self.version_columns(scanned, key, facility)

    @cached_property
    def patient_versions(self) -> DataFrame:
        """The versions mart: one version per visit record, numbered by visit time per patient.

        A visit's facility is its own owner's facility, else the previous version's, else the
        patient's current facility. There is no change detection: every record is a version.
        """
        versions = self.versions_from(self.visits())
        return self._keep(versions, "patient_versions") if self.keep_versions else versions

    @cached_property
    def stored_patient_versions(self) -> DataFrame:
        """The versions mart written once to the registry's folder, for jobs that read it many times."""
        return self._keep(self.patient_versions, "patient_versions")

    @cached_property
    def patient_versions_fanout(self) -> DataFrame:
        """The literal multi-owner versioning: every visit once per distinct facility that owned the
        patient in history (or once at the current facility when none did).

        All copies of a visit follow each other, ordered by facility. So the visits are numbered once, and the number
        and interval of each copy follow from its place among them.
        """
        v = self.visits()
        scanned = ordered_scan(
            v, ["patient_id"], visit_order(), number="_visit_number", lead={"_next_date": "visit_date"},
            rows_per_piece=self.rows_per_piece, drop_repeats=True,
        )
        # Owners are joined by blocks of visits, so that the copies of a placeholder's visits are made in many tasks.
        codes = self.facilities.select(F.col("id").alias("_owner_id"), F.col("code").alias("_owner_code"))
        owner = F.struct(F.coalesce("_owner_code", F.lit("")).alias("code"), F.col("_owner_id").alias("id"))
        owners = (
            v.select("patient_id", F.when(F.col("source_type") == SOURCE_HISTORY, F.col("owner_facility_id")).alias("_owner_id"))
            .join(codes, "_owner_id", "left")
            .groupBy(F.col("patient_id").alias("_owned_patient"))
            .agg(F.array_sort(F.collect_set(F.when(F.col("_owner_id").isNotNull(), owner))).alias("_owned_by"), F.count(F.lit(1)).alias("_visits"))
            .select("_owned_patient", "_owned_by", F.explode(F.sequence(F.lit(0), F.floor(F.col("_visits") / VISITS_PER_BLOCK).cast("int"))).alias("_owned_block"))
        )
        block = F.floor(F.col("_visit_number") / VISITS_PER_BLOCK).cast("int")
        current = F.array(F.struct(F.lit("").alias("code"), F.col("current_facility_id").alias("id")))
        fanned = scanned.join(owners, (F.col("patient_id") == F.col("_owned_patient")) & (block == F.col("_owned_block")))
        fanned = fanned.withColumn("_owners", F.when(F.size("_owned_by") > 0, F.col("_owned_by")).otherwise(current))
        fanned = fanned.select("*", F.size("_owners").alias("_copies"), F.posexplode("_owners").alias("_copy", "_owner"))
        fanned = fanned.select(
            "*",
            F.col("_owner.id").alias("fan_facility_id"),
            ((F.col("_visit_number") - 1) * F.col("_copies") + F.col("_copy") + 1).alias("version_number"),
            F.when(F.col("_copy") + 1 < F.col("_copies"), F.col("visit_date")).otherwise(F.col("_next_date")).alias("valid_to"),
        )
        key = C.surrogate_key(
            "patient_version", F.col("patient_id"), F.col("source_type"), F.col("source_id"), F.col("fan_facility_id")
        )
        return self.version_columns(fanned, key, F.col("fan_facility_id"))
