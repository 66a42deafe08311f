"""Laboratory results: the wide visit columns as one row per result, in standard units and compared with the normal range."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from recordflow.functions import columns as C
from recordflow.plans.registry import SOURCE_FOLLOWUP, SOURCE_HISTORY, normalized
from recordflow.session import use_utc
from recordflow.sources.exports import read_table

# Visit field: (test, columns naming the unit, newest spelling first, column with the time). HbA1c is exported in percent.
LAB_FIELDS = {
    "hbalcValuePercent": ("T_HBA1C", (), "hba1cDate"),
    "secondHba1cValuePercent": ("T_HBA1C", (), "secondHba1cDate"),
    "thirdHba1cValuePercent": ("T_HBA1C", (), "thirdHba1cDate"),
    "fourthHba1cValuePercent": ("T_HBA1C", (), "fourthHba1cDate"),
    "serumCreatinine": ("T_CREAT", ("serumCreatinineUnit",), "createdTime"),
    "urineAlbuminCreatinRatio": ("T_UACR", ("urineAlbuminCreatinineUnit", "urinAlbuminCreatinineUnit"), "createdTime"),
    "cPeptide": ("T_CPEP", ("cPeptideUnit",), "cPeptideDoneAt"),
}
PERCENT = "%"

# What the result holds, for DuckDB: the lookups are joined row by row instead of being prepared.
LAB_RESULTS_SQL = """
WITH visits AS (
    SELECT DISTINCT 'history' AS source_type, {columns} FROM patient_history
    UNION ALL SELECT DISTINCT 'followup', {columns} FROM patient_followups
), results AS (
    {results}
), parsed AS (
    SELECT * REPLACE (nullif(nullif(code, ''), 'null') AS code, nullif(nullif(unit, ''), 'null') AS unit,
           CASE WHEN regexp_full_match(trim(raw), '[+-]?[0-9]+([.][0-9]+)?') THEN trim(raw)::DOUBLE END AS raw)
    FROM results WHERE raw IS NOT NULL AND raw NOT IN ('', 'null')
), standard AS (
    SELECT p.*, t.normal_range_min AS low, t.normal_range_max AS high, (
        SELECT arg_min(CASE WHEN u.id = d.id THEN p.raw ELSE p.raw * u.conversion_factor / d.conversion_factor END, u.id)
        FROM measure_units u, measure_units d
        WHERE d.id = t.default_unit_id AND u.symbol = p.unit AND coalesce(u.base_unit_id, u.id) = coalesce(d.base_unit_id, d.id)
    ) AS standard_value
    FROM parsed p LEFT JOIN lab_test_types t
      ON t.code = p.test_code AND t.id = (SELECT min(id) FROM lab_test_types s WHERE s.code = p.test_code)
)
SELECT source_type, source_id, code, field, test_code, raw AS value, unit, make_timestamp(measured_ms * 1000) AS measured_at, standard_value,
       CASE WHEN standard_value IS NULL THEN NULL WHEN standard_value < low THEN 'low'
            WHEN standard_value > high THEN 'high' ELSE 'normal' END AS range_flag
FROM standard
""".format(
    columns=", ".join(dict.fromkeys(["_id", "code", "createdTime", *LAB_FIELDS, *(c for _, units, at in LAB_FIELDS.values() for c in (*units, at))])),
    results=" UNION ALL ".join(
        f"SELECT source_type, _id AS source_id, code, '{field}' AS field, '{test}' AS test_code, {field}::VARCHAR AS raw, "
        + (f"coalesce({', '.join(f'''nullif(nullif({unit}, ''), 'null')''' for unit in units)})" if units else f"'{PERCENT}'")
        + f" AS unit, {at} AS measured_ms FROM visits"
        for field, (test, units, at) in LAB_FIELDS.items()
    ),
)


def unit_conversions(tests: DataFrame, units: DataFrame) -> DataFrame:
    """``test_code, unit`` to what converts a value in that unit into the test's default unit.

    Every unit has a factor to its base unit; two units convert if they have the same base. Where codes or symbols compete, the
    smallest id wins. Both factors are NULL for the default unit itself, which needs none.
    """
    base = F.coalesce("base_unit_id", "id")
    default = units.select(F.col("id").alias("default_unit_id"), base.alias("base"), F.col("conversion_factor").alias("default_factor"))
    same_base = units.select("id", F.col("symbol").alias("unit"), base.alias("base"), "conversion_factor")
    other = F.col("id") != F.col("default_unit_id")
    factors = F.struct(F.when(other, F.col("conversion_factor")).alias("factor"), F.when(other, F.col("default_factor")).alias("default_factor"))
    pairs = tests.join(default, "default_unit_id").join(same_base, "base")
    return pairs.groupBy("test_code", "unit").agg(F.min_by(factors, "id").alias("to_default"))


def lab_results(visits: DataFrame, tests: DataFrame, units: DataFrame) -> DataFrame:
    """One row per filled laboratory field of ``visits`` (``source_type``, ``source_id`` and the export's columns).

    ``value`` is NULL where the text is no number, ``standard_value`` where the unit does not fit the test, and ``range_flag`` where
    there is no standard value. A missing bound of the normal range is open. The lookups are small and joined by their keys.
    """
    def number(field: str) -> Column:
        return C.blank_safe_number(field)[0] if isinstance(visits.schema[field].dataType, StringType) else F.col(field).cast("double")

    results = F.array(*[
        F.when(F.col(field).isNotNull(), F.struct(
            F.lit(field).alias("field"), F.lit(test).alias("test_code"), number(field).alias("value"),
            (F.coalesce(*named) if named else F.lit(PERCENT)).alias("unit"), C.epoch_ms_to_timestamp(at).alias("measured_at"),
        ))
        for field, (test, named, at) in LAB_FIELDS.items()
    ])
    rows = visits.select("source_type", "source_id", "code", F.inline(F.array_compact(results)))

    range_of = F.struct("default_unit_id", "normal_range_min", "normal_range_max")
    tests = tests.groupBy(F.col("code").alias("test_code")).agg(F.min_by(range_of, "id").alias("test")).select("test_code", "test.*")
    rows = rows.join(unit_conversions(tests, units), ["test_code", "unit"], "left")
    rows = rows.join(tests.select("test_code", "normal_range_min", "normal_range_max"), "test_code", "left")
    factor, default_factor = F.col("to_default.factor"), F.col("to_default.default_factor")
    converted = F.when(factor.isNull(), F.col("value")).otherwise(F.try_divide(F.col("value") * factor, default_factor))
    flag = (
        F.when(F.col("standard_value") < F.col("normal_range_min"), "low")
        .when(F.col("standard_value") > F.col("normal_range_max"), "high")
        .when(F.col("standard_value").isNotNull(), "normal")
    )
    return rows.withColumn("standard_value", F.when(F.col("to_default").isNotNull(), converted)).select(
        "source_type", "source_id", "code", "field", "test_code", "value", "unit", "measured_at", "standard_value", flag.alias("range_flag")
    )


def build_lab_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """The laboratory results of all visits. Repeated records count once."""
    use_utc(spark)
    used = ["_id", "code", *LAB_FIELDS, *(column for _, named, at in LAB_FIELDS.values() for column in (*named, at))]
    feeds = {SOURCE_HISTORY: "patient_history", SOURCE_FOLLOWUP: "patient_followups"}
    history, followups = (
        normalized(read_table(spark, data_dir, table), dict.fromkeys(used)).dropDuplicates(["_id"])
        .withColumnRenamed("_id", "source_id").withColumn("source_type", F.lit(source))
        for source, table in feeds.items()
    )
    tests = C.normalize_text_columns(read_table(spark, data_dir, "lab_test_types"))
    return lab_results(history.unionByName(followups), tests, C.normalize_text_columns(read_table(spark, data_dir, "measure_units")))
