"""The registry's SQL functions applied in Spark SQL, as an analyst would use them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recordflow.functions.sql import register_sql_functions
from recordflow.session import use_utc
from recordflow.sources.exports import read_table


def sql_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the SQL functions and apply them to the history export with a SQL query: visit
    time, BMI, cleaned identity number and complication flags per record."""
    use_utc(spark)
    register_sql_functions(spark)
    read_table(spark, data_dir, "patient_history").createOrReplaceTempView("patient_history_export")
    return spark.sql("""
        SELECT _id AS record_id,
               epoch_ms_to_timestamp(createdTime) AS visit_time,
               calculate_bmi(weight, height) AS bmi,
               clean_nic(nic) AS nic_clean,
               code_to_flag(retinopathy) AS has_retinopathy,
               code_to_flag(nephropathy) AS has_nephropathy
        FROM patient_history_export
    """)
