"""Session-level helpers shared by all jobs: time zone, run timestamp and durable work folders."""

from __future__ import annotations

import datetime as _dt
import os
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Audit timestamp used when a job is not given one. A fixed default keeps reruns byte-identical,
# which the publishing jobs promise; pass ``run_ts`` (or set ``spark.recordflow.run_ts``) for a real run.
DEFAULT_RUN_TS = _dt.datetime(2026, 8, 1, 0, 0, 0)

RUN_TS_CONF = "spark.recordflow.run_ts"
WORK_DIR_CONF = "spark.recordflow.work_dir"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC: every export time is epoch milliseconds in UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def resolve_run_ts(spark: SparkSession, run_ts: _dt.datetime | str | None) -> _dt.datetime:
    """The audit timestamp of a run: the argument, else the session setting, else the fixed default."""
    if run_ts is None:
        run_ts = spark.conf.get(RUN_TS_CONF, None) or DEFAULT_RUN_TS
    if isinstance(run_ts, str):
        run_ts = _dt.datetime.fromisoformat(run_ts)
    if run_ts.tzinfo is not None:
        run_ts = run_ts.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    return run_ts


def utc_instant(moment: _dt.datetime) -> Column:
    """A timestamp column of one instant. A naive ``moment`` is in UTC, whatever the time zone of this machine."""
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=_dt.timezone.utc)
    micros = (moment - _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)) // _dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The durable folder for lineage cuts, stream state and job outputs.

    It is ``spark.recordflow.work_dir`` when set, else the cluster's checkpoint folder. Only a local
    session with neither gets a fresh temporary folder; a cluster without one is an error, because
    a machine-local folder does not survive the loss of an executor.
    """
    configured = spark.conf.get(WORK_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    checkpoint = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if checkpoint:
        return checkpoint.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir (or spark.recordflow.work_dir) to a shared folder")
    path = tempfile.mkdtemp(prefix="recordflow-")
    spark.conf.set(WORK_DIR_CONF, path)
    return path


def job_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder under the shared folder for one job; a new run id gives a new folder."""
    return os.path.join(shared_dir(spark), job, run_id or uuid.uuid4().hex)


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to a new folder under the shared folder and read back.

    Cuts the lineage: later steps see real sizes, and losing an executor costs a read instead of
    a rebuild.
    """
    path = job_dir(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
