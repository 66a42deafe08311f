"""Patient documents over time and across copies: their states, the persons behind them, and visits without a patient."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StringType, StructType

from recordflow.functions import columns as C
from recordflow.operators.scan import asc, ordered_scan
from recordflow.plans.profiling import patient_identity_clusters
from recordflow.plans.registry import SOURCE_FOLLOWUP, SOURCE_HISTORY, Registry, normalized
from recordflow.session import job_dir, stored, use_utc
from recordflow.sources.exports import read_table
from recordflow.sources.state_table import StateTable

# --- every state of a document --------------------------------------------------------------------

STATE_KEY = ("_id", "updatedTime")


def document_states(spark: SparkSession, path: str, exported: StructType) -> StateTable:
    """The stored states of patient documents: all exported columns as they came, and ``next_updated_time`` (when the next
    state replaced this one), ``is_current`` and ``changed_columns``."""
    schema = StructType([*exported.fields]).add("next_updated_time", LongType()).add("is_current", BooleanType())
    return StateTable(spark, path, STATE_KEY, schema.add("changed_columns", ArrayType(StringType())))


def apply_export(states: StateTable, export: DataFrame) -> int:
    """Add the states of an export that are not stored yet and close those they replace; returns the rows written.

    Only the documents with a new state are read and dated anew, and only rows that change are written. A state may arrive
    late, before others of its document. Applying an export again finds nothing new.
    """
    before = states.read()
    data = [field.name for field in states.schema.fields[:-3]]
    quoted = {name: F.col(f"`{name}`") for name in data}
    fresh = export.select(*quoted.values()).dropDuplicates(list(STATE_KEY)).join(before.select(*STATE_KEY), list(STATE_KEY), "left_anti")
    fresh = stored(fresh.select(*quoted.values()), "document_states")
    known = before.join(fresh.select("_id").distinct(), "_id", "left_semi")
    known = stored(known.select(*before.columns), "document_states")

    dated = ordered_scan(
        known.select(*quoted.values()).unionByName(fresh), ["_id"], [asc("updatedTime")],
        number="_number", lead={"next_updated_time": "updatedTime"},
    )
    dated = stored(dated, "document_states")
    earlier = dated.select(F.col("_id").alias("_earlier_id"), (F.col("_number") + 1).alias("_earlier_number"), F.struct(*quoted.values()).alias("_earlier"))
    same_document = (F.col("_id") == F.col("_earlier_id")) & (F.col("_number") == F.col("_earlier_number"))
    changed = [F.when(~col.eqNullSafe(F.col("_earlier").getField(name)), name) for name, col in quoted.items() if name not in STATE_KEY]
    states_now = dated.join(earlier, same_document, "left").select(
        *quoted.values(), "next_updated_time", F.col("next_updated_time").isNull().alias("is_current"),
        F.when(F.col("_earlier_id").isNull(), F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*changed))).alias("changed_columns"),
    )
    # A stored row changes only in what follows from its neighbours.
    derived = ["next_updated_time", "changed_columns"]
    same = known.select(*STATE_KEY, *[F.col(name).alias(f"_old_{name}") for name in derived], F.lit(True).alias("_known"))
    kept = F.col("_known") & F.col("next_updated_time").eqNullSafe(F.col("_old_next_updated_time"))
    kept = kept & F.col("changed_columns").eqNullSafe(F.col("_old_changed_columns"))
    rows = states_now.join(same, list(STATE_KEY), "left").where(~F.coalesce(kept, F.lit(False)))
    rows = stored(rows.select(*[F.col(f"`{field.name}`") for field in states.schema]), "document_states")
    written = rows.count()
    if written:
        states.append(rows, states.next_number())
    return written


def snapshot_patient_documents(spark: SparkSession, data_dir: str, cutoff: int, path: str | None = None) -> DataFrame:
    """Every state of each patient document, with its validity and the columns that changed.

    The rows with ``updatedTime`` up to ``cutoff`` (epoch ms) are applied as one export and the others as the next; the result is
    the same for every cutoff. The states stay in the table under ``path``, to which later exports can be applied.
    """
    use_utc(spark)
    master = read_table(spark, data_dir, "patient_master")
    states = document_states(spark, path or job_dir(spark, "document_states"), master.schema)
    apply_export(states, master.where(F.col("updatedTime") <= cutoff))
    apply_export(states, master.where(F.col("updatedTime") > cutoff))
    return states.read().select(
        F.col("_id").alias("document_id"), C.epoch_ms_to_timestamp("updatedTime").alias("valid_from"),
        C.epoch_ms_to_timestamp("next_updated_time").alias("valid_to"), "is_current", "changed_columns",
    )


# --- one record per person ------------------------------------------------------------------------

# Fields of a person that outlive the merge of its documents, in report order.
PERSON_FIELDS = ("firstName", "lastName", "gender", "dob", "nic", "contactNumber", "email", "address", "owner")


def merge_duplicate_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per person: every field has the newest value that any of the person's documents knows.

    Documents belong to one person if they share an identity or phone number, also through others. ``conflicts`` names the
    fields on which they disagree. All values are minima or maxima, so a person's documents are merged before any shuffle.
    """
    person = patient_identity_clusters(spark, data_dir).select(F.col("patient_doc_id").alias("_id"), F.col("cluster_id").alias("person_id"))
    docs = Registry.for_session(spark, data_dir).patient_documents.select("_id", "code", "updatedTime", *PERSON_FIELDS)
    newest = F.struct(-F.col("updatedTime"), "_id")
    merged = docs.join(person, "_id").groupBy("person_id").agg(
        F.array_sort(F.collect_list("_id")).alias("document_ids"),
        F.array_sort(F.collect_set("code")).alias("codes"),
        *[F.min_by(name, F.when(F.col(name).isNotNull(), newest)).alias(name) for name in PERSON_FIELDS],
        F.array_compact(F.array(*[F.when(F.min(name) != F.max(name), name) for name in PERSON_FIELDS])).alias("conflicts"),
    )
    return merged.select("person_id", "document_ids", "codes", *PERSON_FIELDS, "conflicts")


# --- visits without a patient ---------------------------------------------------------------------


def _holders(patients: DataFrame, value: Column, rule: str) -> DataFrame:
    """How many patients have each value, and which one if it is a single one."""
    found = patients.select("id", value.alias(f"_{rule}")).where(F.col(f"_{rule}").isNotNull()).groupBy(f"_{rule}")
    return found.agg(F.count("*").alias(f"_{rule}_candidates"), F.min("id").alias(f"_{rule}_patient"))


def match_orphan_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates for the patient of every visit whose code names none: by the code without regard to spaces and case, else by
    the identity number. The first rule that finds anyone decides, and a visit with several candidates stays without a patient.

    Patients are counted per value first, so a value that many share neither multiplies visits nor hides that it is ambiguous.
    """
    registry = Registry.for_session(spark, data_dir)
    feeds = {SOURCE_HISTORY: ["_id", "code", "nic"], SOURCE_FOLLOWUP: ["_id", "code"]}
    history, followups = (
        normalized(registry.table(table), feeds[source]).dropDuplicates(["_id"]).withColumn("source_type", F.lit(source))
        for table, source in (("patient_history", SOURCE_HISTORY), ("patient_followups", SOURCE_FOLLOWUP))
    )
    patients = registry.patients.select("id", "code", "nic")
    orphans = history.unionByName(followups, allowMissingColumns=True).join(patients.select("code"), "code", "left_anti")

    def same_code(code: str) -> Column:
        return F.lower(F.trim(code))

    def same_person(nic: str) -> Column:
        return F.nullif(C.clean_identifier(nic), F.lit(""))

    rules = {"code": same_code, "nic": same_person}
    found = orphans.select("source_type", F.col("_id").alias("source_id"), "code", *[rule(name).alias(f"_{name}") for name, rule in rules.items()])
    for name, rule in rules.items():
        found = found.join(_holders(patients, rule(name), name), f"_{name}", "left")
    decided = F.coalesce(*[F.when(F.col(f"_{name}_candidates") > 0, name) for name in rules])
    candidates = F.coalesce(*[f"_{name}_candidates" for name in rules], F.lit(0))
    patient = F.coalesce(*[F.when(F.col("matched_by") == name, F.col(f"_{name}_patient")) for name in rules])
    return found.select("*", decided.alias("matched_by"), candidates.cast("bigint").alias("candidates")).select(
        "source_type", "source_id", "code", "matched_by", "candidates", F.when(F.col("candidates") == 1, patient).alias("patient_id")
    )
