"""The registry's reusable expressions as SQL functions, for analysts who query with Spark SQL.

They are SQL-bodied functions: Spark inlines their expressions into the query plan, so they run in
the JVM with whole-stage code generation, like the DataFrame versions in ``columns``.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# name -> (parameters, return type, body); bodies mirror recordflow.functions.columns.
SQL_FUNCTIONS = {
    "calculate_bmi": (
        "weight_kg DOUBLE, height_cm DOUBLE",
        "DECIMAL(18,2)",
        "CAST(ROUND(TRY_DIVIDE(CAST(weight_kg AS DECIMAL(9,3)) * 10000, "
        "CAST(height_cm AS DECIMAL(9,3)) * CAST(height_cm AS DECIMAL(9,3))), 2) AS DECIMAL(18,2))",
    ),
    "clean_nic": (
        "nic STRING",
        "STRING",
        "CASE WHEN LENGTH(TRIM(nic)) > 0 THEN UPPER(REGEXP_REPLACE(nic, '[^A-Za-z0-9]', '')) END",
    ),
    "epoch_ms_to_timestamp": ("ms BIGINT", "TIMESTAMP", "TIMESTAMP_MILLIS(ms)"),
    "code_to_flag": ("code INT", "BOOLEAN", "COALESCE(code > 0, FALSE)"),
}


def register_sql_functions(spark: SparkSession) -> list[str]:
    """Create (or replace) the functions as temporary SQL functions of the session."""
    for name, (params, returns, body) in SQL_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {returns} RETURN {body}")
    return list(SQL_FUNCTIONS)
