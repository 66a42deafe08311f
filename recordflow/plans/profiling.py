"""Profiling, cleaning and matching jobs over the raw exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordflow.functions import columns as C
from recordflow.operators import quality as Q
from recordflow.operators.components import connected_components
from recordflow.plans.registry import Registry
from recordflow.session import job_dir
from recordflow.sources.exports import read_table, spread
from recordflow.sources.publish import write_table

PATIENT_EXPORTS = ("patient_master", "patient_history", "patient_followups", "patient_latest")


# --- identity numbers -----------------------------------------------------------------------------


def clean_national_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every patient_master row with its identity number cleaned for matching."""
    m = read_table(spark, data_dir, "patient_master")
    return m.select(F.col("_id").alias("row_id"), F.col("nic"), C.clean_identifier("nic").alias("nic_clean"))


def duplicate_patients_by_nic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned identity numbers shared by two or more patient documents, with their codes."""
    m = read_table(spark, data_dir, "patient_master").select(
        "_id", C.clean_identifier("nic").alias("nic_clean"), C.null_text("code").alias("code")
    )
    m = m.where(F.col("nic_clean").isNotNull() & (F.col("nic_clean") != ""))
    return (
        m.groupBy("nic_clean")
        .agg(F.count_distinct("_id").alias("n_documents"), F.array_sort(F.collect_set("code")).alias("codes"))
        .where(F.col("n_documents") > 1)
        .select("nic_clean", F.col("n_documents").cast("long"), "codes")
    )


def patient_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patient documents grouped, transitively, by shared cleaned identity number or phone number."""
    docs = Registry.for_session(spark, data_dir).patient_documents.select(
        "_id", C.clean_identifier("nic").alias("nic_clean"), F.col("contactNumber")
    )
    nic = docs.where(F.col("nic_clean").isNotNull() & (F.col("nic_clean") != "")).select(
        F.col("_id").alias("node"), F.concat(F.lit("nic:"), F.col("nic_clean")).alias("attr")
    )
    phone = docs.where(F.col("contactNumber").isNotNull()).select(
        F.col("_id").alias("node"), F.concat(F.lit("phone:"), F.col("contactNumber")).alias("attr")
    )
    shared = nic.unionByName(phone)
    # Every document is linked to the first one with the same value: a value held by many makes no pairs.
    firsts = shared.groupBy("attr").agg(F.min("node").alias("first"))
    linked = connected_components(shared.join(firsts, "attr"), "node", "first")
    everyone = docs.select(F.col("_id").alias("node")).distinct().join(linked, "node", "left")
    comps = everyone.select("node", F.coalesce("component", "node").alias("component"))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comps.join(sizes, "component").select(
        F.col("node").alias("patient_doc_id"), F.col("component").alias("cluster_id"), F.col("cluster_size").cast("long")
    )


# --- free-text numbers ----------------------------------------------------------------------------


class MalformedValues(ValueError):
    """Strict conversion found text that is neither blank nor a number."""


def blank_safe_cast_measures(spark: SparkSession, data_dir: str, column: str = "totalDailyDose",
                             default: float | None = None, strict: bool = False) -> DataFrame:
    """Free-text numeric answers of patient_history as numbers: blanks give ``default``, malformed
    text gives NULL and is flagged. In strict mode the job fails on any malformed value instead."""
    h = read_table(spark, data_dir, "patient_history")
    value, malformed = C.blank_safe_number(column, default)
    out = h.select(F.col("_id").alias("row_id"), F.col(column).alias("raw"), value.alias("value"), malformed.alias("malformed"))
    if strict:
        bad = out.where(F.col("malformed")).limit(5).collect()
        if bad:
            raise MalformedValues(f"{column}: malformed values such as {[r.raw for r in bad]}")
    return out


# --- drift, completeness and missing fields -------------------------------------------------------

# Historical spellings of drifted history fields, newest first.
DRIFTED_FIELDS = (
    ("long_acting_insulin", ("typeOfLongActingInsulin", "typeOfLongLastingInsulin", "typeOfLongLastingInsuline")),
    ("short_acting_insulin", ("typeOfShortActingInsulin", "typeOfShortActiveInsulin", "typeOfShortActiveInsuline")),
    ("home_adjustment", ("homeAdjustmentOfInsulin", "homeAdjustmentOfInsuline")),
)


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each spelling of a drifted field is filled, shadowed by a newer spelling, and in
    conflict with the merged value. One pass over the history export."""
    h = read_table(spark, data_dir, "patient_history")
    aggs, rows = [], []
    for field, spellings in DRIFTED_FIELDS:
        present = [s for s in spellings if s in h.columns]
        vals = {s: C.null_text(s) for s in present}
        merged = C.merge_drifted_columns([vals[s] for s in present])
        for i, s in enumerate(present):
            newer_filled = F.lit(False)
            for x in present[:i]:
                newer_filled = newer_filled | vals[x].isNotNull()
            shadowed = vals[s].isNotNull() & newer_filled
            conflicting = shadowed & (vals[s] != merged)
            k = len(rows)
            aggs += [
                F.count_if(vals[s].isNotNull()).alias(f"f{k}"),
                F.count_if(shadowed).alias(f"s{k}"),
                F.count_if(conflicting).alias(f"c{k}"),
            ]
            rows.append((field, s))
    counts = h.agg(*aggs)
    structs = [
        F.struct(F.lit(f).alias("field"), F.lit(s).alias("spelling"), F.col(f"f{k}").alias("rows_filled"),
                 F.col(f"s{k}").alias("rows_shadowed"), F.col(f"c{k}").alias("rows_conflicting"))
        for k, (f, s) in enumerate(rows)
    ]
    out = counts.select(F.inline(F.array(*structs)))
    return out.select("field", "spelling", *[F.col(c).cast("long") for c in ("rows_filled", "rows_shadowed", "rows_conflicting")])


def _profile_value(df: DataFrame, name: str):
    col = F.col(f"`{name}`")
    if isinstance(df.schema[name].dataType, T.StringType):
        return C.null_text(col)
    if isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType)):
        # Compare numbers by value: -0.0 equals 0.0.
        return F.when(col == 0, F.lit(0.0)).otherwise(col).cast("string")
    return col.cast("string")


def column_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, NULLs (empty and ``'null'`` text included) and distinct other values of every column of
    the four patient exports.

    Each row becomes (column position, 96-bit value fingerprint) pairs; they are counted per pair with
    partial aggregation on primitive keys, then per column. The shuffle carries 16 bytes per distinct
    cell instead of texts of up to tens of kilobytes, and column names are attached at the end from a
    table with one row per column.
    """
    out = None
    for table in PATIENT_EXPORTS:
        df = spread(read_table(spark, data_dir, table))
        texts = [_profile_value(df, c).cast("string") for c in df.columns]
        cells = df.select(F.posexplode(F.array(*texts)).alias("pos", "value"))
        per_value = cells.groupBy(
            "pos", F.xxhash64("value").alias("h1"), F.hash("value").alias("h2"), F.col("value").isNull().alias("missing")
        ).agg(F.count(F.lit(1)).alias("n"))
        per_column = per_value.groupBy("pos").agg(
            F.sum("n").cast("long").alias("rows"),
            F.coalesce(F.sum(F.when(F.col("missing"), F.col("n"))), F.lit(0)).cast("long").alias("nulls"),
            F.count_if(~F.col("missing")).cast("long").alias("distinct_values"),
        )
        names = spark.createDataFrame(list(enumerate(df.columns)), "pos int, column_name string")
        part = per_column.join(names, "pos").select(
            F.lit(table).alias("table_name"), "column_name", "rows", "nulls", "distinct_values"
        )
        out = part if out is None else out.unionByName(part)
    return out


def missing_field_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each field name appears in the flattened missing-field lists, per export."""
    out = None
    for table in PATIENT_EXPORTS:
        df = read_table(spark, data_dir, table)
        slots = C.slot_columns(df.columns, "missingFields")
        names = df.select(F.explode(F.array_distinct(C.pack_array(slots))).alias("field_name"))
        counts = names.groupBy("field_name").agg(F.count(F.lit(1)).alias("n_rows"))
        total = df.agg(F.count(F.lit(1)).alias("_rows"))
        part = counts.withColumn("table_name", F.lit(table)).join(total.withColumn("table_name", F.lit(table)), "table_name")
        part = part.select("table_name", "field_name", F.col("n_rows").cast("long"), (F.col("n_rows") / F.col("_rows")).alias("share"))
        out = part if out is None else out.unionByName(part)
    return out


# --- deduplication --------------------------------------------------------------------------------


def deduplicated(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The three deduplicated exports: exact repeats removed from the visit feeds, superseded
    re-exports removed from patient_master (latest updatedTime, then updateSequence, NULL lowest)."""
    hist = read_table(spark, data_dir, "patient_history")
    fol = read_table(spark, data_dir, "patient_followups")
    master = read_table(spark, data_dir, "patient_master")
    packed = F.struct(*[F.col(f"`{c}`") for c in master.columns])
    rank = F.struct(F.col("updatedTime"), F.col("updateSequence"))
    kept = master.groupBy("_id").agg(F.max_by(packed, rank).alias("_doc")).select("_doc.*")
    return {"patient_history": hist.distinct(), "patient_followups": fol.distinct(), "patient_master": kept}


def deduplicate_exports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the deduplicated exports (under ``out_dir``, else a new folder in the shared work folder)
    and report ``table_name, rows_in, rows_out, removed``."""
    root = out_dir or job_dir(spark, "deduplicated_exports")
    rows = []
    for name, df in deduplicated(spark, data_dir).items():
        n_in = read_table(spark, data_dir, name).count()
        n_out = write_table(df, f"{root.rstrip('/')}/{name}.parquet")
        rows.append((name, n_in, n_out, n_in - n_out))
    return spark.createDataFrame(rows, "table_name string, rows_in bigint, rows_out bigint, removed bigint")


# --- comparing exports ----------------------------------------------------------------------------

# Columns compared between the patient export and the latest-state export, in report order.
DIFF_COLUMNS = ("firstName", "lastName", "gender", "dob", "owner", "status")


def table_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients added, removed or changed between patient_master and patient_latest, keyed by code.
    NULL codes and codes held by more than one row of either table are left out."""
    def side(name: str) -> DataFrame:
        df = C.normalize_text_columns(read_table(spark, data_dir, name).select("code", *DIFF_COLUMNS))
        return df.where(F.col("code").isNotNull())

    old, new = side("patient_master"), side("patient_latest")
    counts = [df.groupBy("code").count().where("count > 1").select("code") for df in (old, new)]
    repeated = counts[0].unionByName(counts[1])
    return Q.table_diff(*(df.join(repeated, "code", "left_anti") for df in (old, new)), "code", DIFF_COLUMNS)


def preview_rows(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Any ``n`` rows of the history export for a quick look."""
    return read_table(spark, data_dir, "patient_history").select("_id", "code", "createdTime", "updatedTime").limit(n)


# --- approximate reports --------------------------------------------------------------------------


def approx_distinct_patients_by_facility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct patient codes per owner value (HyperLogLog++, about 1% error)."""
    h = read_table(spark, data_dir, "patient_history")
    return h.groupBy("owner").agg(F.approx_count_distinct("code", rsd=0.01).cast("double").alias("patients_estimate"))


def approx_hba1c_quantiles_by_facility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median and 90th percentile of recorded HbA1c per owner value."""
    h = read_table(spark, data_dir, "patient_history").where(F.col("hbalcValuePercent").isNotNull())
    q = F.percentile_approx("hbalcValuePercent", [0.5, 0.9], 10_000)
    return h.groupBy("owner").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "owner", F.col("n").cast("long"), F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


def approx_top_updaters(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Users who entered at least ``min_share`` of all visit records (both feeds, repeats included).

    Counting per user is a partial aggregation (one row per user per task), which is as cheap as a
    sketch here and gives exact counts."""
    h = read_table(spark, data_dir, "patient_history").select("updatedBy")
    f = read_table(spark, data_dir, "patient_followups").select("updatedBy")
    rows = h.unionByName(f).where(F.col("updatedBy").isNotNull())
    total = rows.select(F.count(F.lit(1))).scalar()
    counts = rows.groupBy("updatedBy").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= F.lit(min_share) * total).select(
        F.col("updatedBy").alias("updated_by"), F.col("n").cast("double").alias("records_estimate")
    )
