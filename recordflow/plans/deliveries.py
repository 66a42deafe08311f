"""Checks of the patient exports that add up: each delivery is read once, and its counts are kept."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructType

from recordflow.functions import columns as C
from recordflow.plans.profiling import PATIENT_EXPORTS
from recordflow.session import job_dir, stored, use_utc
from recordflow.sources.exports import read_table
from recordflow.sources.state_table import StateTable

_COUNTS = ("rows", "missing_code", "missing_time")


class ArrivalReport:
    """Counts of rows and keys per export and month of arrival, stored under ``path`` and brought up to date by delivery.

    Two tables are kept: the counts of each delivery, which add up, and the first month of every document, which is a minimum.
    Both come out the same in whatever order deliveries are counted, and however often.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        month = StructType().add("table_name", StringType()).add("month", DateType())
        counts = StructType([*month.fields]).add("delivery", StringType())
        for name in _COUNTS:
            counts = counts.add(name, LongType())
        self.counts = StateTable(spark, f"{path}/counts", ["table_name", "month", "delivery"], counts)
        self.first_months = StateTable(spark, f"{path}/documents", ["table_name", "_id"], StructType([*month.fields]).add("_id", StringType()))

    def add(self, delivery: str, exports: Mapping[str, DataFrame]) -> None:
        """Count the rows of one delivery. Its name says which delivery it is: counting it again replaces its counts."""
        rows = None
        for name, export in exports.items():
            part = export.select(
                F.lit(name).alias("table_name"), F.trunc(C.epoch_ms_to_date("updatedTime"), "month").alias("month"), "_id",
                C.null_text("code").isNull().alias("no_code"), F.col("createdTime").isNull().alias("no_time"),
            )
            rows = part if rows is None else rows.unionByName(part)
        # One row per document and month carries all that both tables need, so the delivery is read once.
        documents = rows.groupBy("table_name", "_id", "month").agg(
            F.count("*").alias("rows"), F.count_if("no_code").alias("missing_code"), F.count_if("no_time").alias("missing_time")
        )
        documents = stored(documents, "arrival_report")
        sums = documents.groupBy("table_name", "month").agg(*[F.sum(name).alias(name) for name in _COUNTS])
        self.counts.append(sums.withColumn("delivery", F.lit(delivery)), self.counts.next_number())

        known = self.first_months.read().withColumnRenamed("month", "known")
        earliest = documents.groupBy("table_name", "_id").agg(F.min("month").alias("month")).join(known, ["table_name", "_id"], "left")
        self.first_months.append(earliest.where("known IS NULL OR month < known"), self.first_months.next_number())

    def read(self) -> DataFrame:
        """The report over all deliveries so far."""
        sums = self.counts.read().groupBy("table_name", "month").agg(*[F.sum(name).alias(name) for name in _COUNTS])
        new = self.first_months.read().groupBy("table_name", "month").agg(F.count("*").alias("new_documents"))
        return sums.join(new, ["table_name", "month"], "left").select(
            "table_name", "month", "rows", F.coalesce("new_documents", F.lit(0).cast("bigint")).alias("new_documents"), "missing_code", "missing_time"
        )


def export_quality_by_arrival(spark: SparkSession, data_dir: str, cutoff: int, path: str | None = None) -> DataFrame:
    """Rows, new documents and missing keys of the patient exports by month of arrival.

    The rows with ``updatedTime`` up to ``cutoff`` (epoch ms) are one delivery and the others the next; the report is the same for every
    cutoff. It stays under ``path``, where later deliveries can be added.
    """
    use_utc(spark)
    exports = {name: read_table(spark, data_dir, name) for name in PATIENT_EXPORTS}
    report = ArrivalReport(spark, path or job_dir(spark, "arrival_report"))
    report.add(f"up to {cutoff}", {name: export.where(F.col("updatedTime") <= cutoff) for name, export in exports.items()})
    report.add(f"after {cutoff}", {name: export.where(F.col("updatedTime") > cutoff) for name, export in exports.items()})
    return report.read()
