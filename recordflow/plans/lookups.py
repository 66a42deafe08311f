"""Publishing the lookup tables (units, lab test types) with audit timestamps and key gates."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.operators import quality as Q
from recordflow.plans.registry import Registry
from recordflow.plans.marts import mart_path
from recordflow.sources.publish import GateFailed, read_latest, write_version

# Published lookup tables and the table each one comes from.
LOOKUP_SOURCES = {
    "lookup_units": "measure_units",
    "lookup_test_types": "lab_test_types",
}


def lookup_marts(r: Registry) -> dict[str, DataFrame]:
    """Each lookup table with all its own columns unchanged plus ``created_at`` and ``updated_at``."""
    ts = r.run_ts_col()
    return {
        name: r.table(source).select("*", ts.alias("created_at"), ts.alias("updated_at"))
        for name, source in LOOKUP_SOURCES.items()
    }


def publish_lookup_tables(spark: SparkSession, data_dir: str, run_ts: _dt.datetime | None = None) -> DataFrame:
    """Publish each lookup table as a new version (see ``marts.mart_path``) and return the union of them:
    ``lookup, id, code, created_at, updated_at`` per row.

    Publication is refused (:class:`GateFailed`, nothing published) when an id or code of a lookup
    is NULL or repeated.
    """
    marts = lookup_marts(Registry.for_session(spark, data_dir, run_ts))
    bad = Q.enforce_keys(marts, {name: ("id", "code") for name in marts}).limit(20).collect()
    if bad:
        raise GateFailed("lookups", [r.asDict() for r in bad])
    out = None
    for name, df in marts.items():
        path = mart_path(spark, data_dir, name)
        write_version(df, path)
        part = read_latest(spark, path).select(F.lit(name).alias("lookup"), F.col("id").cast("int"), F.col("code"), "created_at", "updated_at")
        out = part if out is None else out.unionByName(part)
    return out
