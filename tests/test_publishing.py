"""Marts, lookups and audits are published behind their gates, and a stopped run goes on where it ended."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from recordflow.plans import checks, lookups, marts, refresh
from recordflow.plans.registry import Registry
from recordflow.sources import landing
from recordflow.sources.exports import EXPORT_TABLES, REFERENCE_TABLES, read_table
from recordflow.sources.publish import GateFailed, is_published, read_latest, rows_equal, store_failures


def _copy(spark, source, target, table=None, change=None):
    """A copy of the exports, with one table changed for the test."""
    for name in (*EXPORT_TABLES, *REFERENCE_TABLES):
        df = read_table(spark, source, name)
        (change(df) if name == table else df).write.mode("overwrite").parquet(f"{target}/{name}.parquet")


def test_marts_are_published_and_a_repeated_key_keeps_the_old_version(spark, small_dir, tmp_path):
    folder = str(tmp_path / "exports")
    _copy(spark, small_dir, folder)
    for job, name in ((marts.build_facilities, "facilities"), (marts.build_users, "users"), (marts.build_patients, "patients"),
                      (marts.build_user_facilities, "user_facilities"), (marts.build_patient_versions, "patient_versions")):
        assert rows_equal(job(spark, folder), read_latest(spark, marts.mart_path(spark, folder, name)))
    assert is_published(spark, marts.mart_path(spark, folder, "patient_quarantine"))
    before = read_latest(spark, marts.mart_path(spark, folder, "users"))

    # A second account with the first one's name, made up for the test.
    repeated = lambda df: df.unionByName(df.orderBy("_id").limit(1).withColumn("_id", F.lit("made-up")))
    changed = str(tmp_path / "changed")
    _copy(spark, small_dir, changed, "staff_users", repeated)
    bad = Registry(spark, changed).users
    with pytest.raises(GateFailed):
        marts.publish_mart(bad, marts.mart_path(spark, folder, "users"), "users")
    assert rows_equal(read_latest(spark, marts.mart_path(spark, folder, "users")), before)


def test_references_are_checked_before_publishing(spark, tmp_path):
    versions = spark.createDataFrame([("v", "p", "f"), ("w", "p", None)], "id string, patient_id string, facility_id string")
    patients, facilities = spark.createDataFrame([("p",)], "id string"), spark.createDataFrame([("g",)], "id string")
    path = str(tmp_path / "patient_versions")
    assert marts.publish_mart(versions, path, "patient_versions", parents={"patients": patients}) == 2
    with pytest.raises(GateFailed) as refused:
        marts.publish_mart(versions, path, "patient_versions", parents={"patients": patients, "facilities": facilities})
    assert [v["value"] for v in refused.value.violations] == ["f"]


def test_lookups_are_published_with_all_their_columns(spark, small_dir):
    shown = lookups.publish_lookup_tables(spark, small_dir)
    units = read_latest(spark, marts.mart_path(spark, small_dir, "lookup_units"))
    source = read_table(spark, small_dir, "measure_units")
    assert rows_equal(units.select(source.columns), source)
    assert shown.where("lookup = 'lookup_units'").count() == source.count()


def test_a_rule_that_passes_again_empties_its_audit_table(spark, tmp_path):
    rows = spark.createDataFrame([(1,), (2,)], "id int")
    rules = {"a": rows, "b": rows}
    root = str(tmp_path)
    assert [tuple(r) for r in store_failures(spark, rules, {"a"}, root).collect()] == [("a", 2)]
    assert store_failures(spark, rules, set(), root).count() == 0
    assert read_latest(spark, f"{root}/a").count() == 0 and not is_published(spark, f"{root}/b")


def test_the_quality_report_stores_as_many_rows_as_it_counts(spark, small_dir, tmp_path):
    report = checks.quality_report(spark, small_dir, str(tmp_path))
    failing = report.where("failures > 0").collect()
    assert failing
    for row in failing:
        stored = read_latest(spark, f"{tmp_path}/{row.table_name}_{row.check_name}_{row.column_name}")
        assert stored.count() == row.failures


def test_a_stopped_refresh_goes_on_where_it_ended(spark, small_dir, tmp_path, monkeypatch):
    out, write, landed = str(tmp_path), refresh.write_version, []

    def stops_at_patients(df, path):
        if path.endswith("/patients"):
            raise RuntimeError("stopped")
        return write(df, path)

    land = landing.land_registry_exports
    monkeypatch.setattr(landing, "land_registry_exports", lambda *args: landed.append(args) or land(*args))
    with monkeypatch.context() as patch:
        patch.setattr(refresh, "write_version", stops_at_patients)
        with pytest.raises(RuntimeError):
            refresh.refresh_registry_marts(spark, small_dir, out_dir=out)
    result = refresh.refresh_registry_marts(spark, small_dir, out_dir=out).collect()
    assert len(landed) == 1
    assert {r.mart for r in result} == set(refresh.MART_INPUTS)
    for r in result:
        if r.status == "written":
            assert len(list((tmp_path / "marts" / r.mart).glob("version=*"))) == 1
            assert read_latest(spark, f"{out}/marts/{r.mart}").count() == r.rows


def test_marts_are_readable_by_name_with_their_comments(spark, small_dir):
    for _ in range(2):  # publishing again appends nothing
        result = {r.table_name: r for r in refresh.publish_marts_catalog(spark, small_dir).collect()}
    assert set(result) == set(refresh.MART_INPUTS) and {r.status for r in result.values()} == {"written"}
    assert rows_equal(spark.table("platform.patients"), Registry.for_session(spark, small_dir).patients)
    assert result["patient_transfers"].rows == 0 and result["lookup_units"].comment == "Measurement unit reference data"


def test_metadata_is_read_back_from_the_catalog(spark, small_dir):
    rows = {(r.table_name, r.column_name): r for r in refresh.publish_table_metadata(spark, small_dir).collect()}
    nic = rows["patients", "nic"]
    assert nic.is_pii and nic.tags == ["registry", "patients"] and nic.table_comment == refresh.TABLE_COMMENTS["patients"]
    assert rows["patients", "id"].description == refresh.COLUMN_DESCRIPTIONS["id"] and not rows["patients", "id"].is_pii


def test_described_versions_are_written_once(spark, small_dir, monkeypatch):
    monkeypatch.setattr(Registry, "_shared", {})
    kept, keep = [], Registry._keep
    monkeypatch.setattr(Registry, "_keep", lambda self, df, name: kept.append(name) or keep(self, df, name))
    refresh.publish_table_metadata(spark, small_dir)
    assert sorted(kept) == ["facilities", "patients", "users"]


def test_only_a_stopped_run_is_resumed(spark, tmp_path):
    steps = str(tmp_path / "steps")
    assert refresh._unfinished_run(spark, steps)[1] == {}
    note = lambda *row: spark.createDataFrame([row], refresh.STEP_COLUMNS).write.mode("append").parquet(steps)
    note("a", "landed", 0, "folder")
    assert refresh._unfinished_run(spark, steps) == ("a", {"landed": (0, "folder")})
    note("a", "finished", 0, "")
    run, done = refresh._unfinished_run(spark, steps)
    assert run != "a" and done == {}
