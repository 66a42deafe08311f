"""Models learned from the visits of a closely followed cohort: who develops a complication, and what was not measured."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from recordflow.functions import columns as C
from recordflow.session import stored, use_utc
from recordflow.sources.exports import read_table

YEAR_MS = 31_557_600_000
ONSETS = ("nephropathy", "retinopathy")
MEASURES = ("height", "weight", "hbalcValuePercent")


def _in_order(first: int | None = None, last: int | None = None) -> WindowSpec:
    """A patient's visits by time, or those from ``first`` to ``last`` around each. They are a dozen, so a plain window is safe."""
    visits = Window.partitionBy("patient_id").orderBy("createdTime", "visit_id")
    return visits if first is None else visits.rowsBetween(first, last)


def plausible_measures(visits: DataFrame) -> DataFrame:
    """Heights in centimetres and HbA1c in percent, whichever way they were typed; impossible heights are NULL."""
    height = F.when(F.col("height").between(0.5, 2.5), F.col("height") * 100).when(F.col("height") > 50, F.col("height"))
    # Above 20 the value is in mmol/mol, which the master equation turns into percent.
    hba1c = F.when(F.col("hbalcValuePercent") > 20, F.col("hbalcValuePercent") * 0.09148 + 2.152).otherwise(F.col("hbalcValuePercent"))
    return visits.withColumns({"height": height, "hbalcValuePercent": hba1c})


# --- onset of complications -----------------------------------------------------------------------


def _risk_factors(visits: DataFrame) -> tuple[DataFrame, list[str]]:
    """What is known about a patient at each visit: the newest value of every measure, and how it stood at first."""
    height, weight = F.col("height") / 100, F.col("weight")
    now = {
        "bmi": weight / (height * height), "hba1c": F.col("hbalcValuePercent"), "systolic": F.col("systolicBP").cast("double"),
        "creatinine": F.col("serumCreatinine"),
    }
    until_now = _in_order(Window.unboundedPreceding, Window.currentRow)
    visits = visits.withColumn("height", F.last("height", ignorenulls=True).over(until_now)).withColumns(now)
    known = {name: F.last(name, ignorenulls=True).over(until_now) for name in now}
    known |= {f"{name}_mean": F.avg(name).over(until_now) for name in now}
    known |= {
        "age": (F.col("createdTime") - F.col("dob")) / YEAR_MS, "years_ill": (F.col("createdTime") - F.col("diagnosedTime")) / YEAR_MS,
        "male": (F.col("gender") == "male").cast("double"), "smokes": F.lower("smoking").isin("current", "former").cast("double"),
    }
    return visits.withColumns(known), list(known)


def onset_risks(visits: DataFrame, complication: str, learn_until: int) -> DataFrame:
    """The risk that a patient without ``complication`` has it at the next visit, for every visit after ``learn_until`` (epoch ms).

    The model learns from visits whose next visit also lies before that time, so no outcome to predict is known to it. Measures that
    were never taken count as their median. ``onset`` is what the next visit found, NULL where there is none or it did not look.
    """
    found = F.col(complication) > 0
    until_now = _in_order(Window.unboundedPreceding, Window.currentRow)
    rows, factors = _risk_factors(plausible_measures(visits))
    rows = rows.withColumns({
        "had": F.coalesce(F.bool_or(found).over(until_now), F.lit(False)),
        "onset": F.lead(found).over(_in_order()), "next_time": F.lead("createdTime").over(_in_order()),
    }).where("NOT had")
    rows = stored(rows.select("patient_id", "visit_id", "createdTime", "next_time", "onset", *factors), "onset_risks")

    filled = [f"{name}_filled" for name in factors]
    steps = [
        Imputer(strategy="median", inputCols=factors, outputCols=filled), VectorAssembler(inputCols=filled, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"), LogisticRegression(labelCol="label", regParam=1e-4),
    ]
    known = rows.where((F.col("next_time") <= learn_until) & F.col("onset").isNotNull())
    model = Pipeline(stages=steps).fit(known.withColumn("label", F.col("onset").cast("double")))
    later = model.transform(rows.where(F.col("createdTime") > learn_until))
    return later.select(
        F.lit(complication).alias("complication"), "patient_id", "visit_id", C.epoch_ms_to_timestamp("createdTime").alias("visit_time"),
        vector_to_array("probability")[1].alias("risk"), "onset",
    )


def predict_complication_onset(spark: SparkSession, data_dir: str, learn_until: int | None = None) -> DataFrame:
    """The risk of each complication by the next visit, for the visits after ``learn_until``: by default, for the last fifth."""
    use_utc(spark)
    visits = read_table(spark, data_dir, "cohort_visits")
    if learn_until is None:
        learn_until = visits.agg(F.percentile_approx("createdTime", 0.8)).first()[0]
    nephropathy, retinopathy = (onset_risks(visits, name, learn_until) for name in ONSETS)
    return nephropathy.unionByName(retinopathy)


# --- values that were not measured ----------------------------------------------------------------


def _estimated(visits: DataFrame, measure: str) -> DataFrame:
    """``visits`` with the values of ``measure`` estimated from the patient's other visits, where there are any."""
    value, time = F.col(measure), F.col("createdTime").cast("double")
    measured = F.when(value.isNotNull(), F.struct(value.cast("double").alias("value"), time.alias("time")))
    everyone = Window.partitionBy("patient_id")
    rows = visits.withColumns({
        "_before": F.last(measured, ignorenulls=True).over(_in_order(Window.unboundedPreceding, -1)), "_after": F.first(measured, ignorenulls=True).over(_in_order(1, Window.unboundedFollowing)),
        "_others": F.try_divide(F.sum(value).over(everyone) - F.coalesce(value, F.lit(0.0)), F.count(value).over(everyone) - value.isNotNull().cast("int")),
    })
    before, after = F.coalesce("_before", "_after"), F.coalesce("_after", "_before")
    passed = F.coalesce(F.try_divide(time - before["time"], after["time"] - before["time"]), F.lit(0.0))
    between = before["value"] + (after["value"] - before["value"]) * passed
    features = {"_between": between, "_last": before["value"], "_next": after["value"], "_mean": F.col("_others")}
    rows = stored(rows.withColumns(features).drop("_before", "_after", "_others"), "imputed_measures")

    has_others = F.col("_between").isNotNull()
    vector = VectorAssembler(inputCols=list(features), outputCol="_features")
    regression = LinearRegression(featuresCol="_features", labelCol=measure, predictionCol="_estimate", regParam=1e-3)
    learned = rows.where(has_others & value.isNotNull())
    if learned.isEmpty():
        return visits.withColumn(f"{measure}_estimated", F.lit(False))
    model = Pipeline(stages=[vector, regression]).fit(learned)
    found = model.transform(rows.where(has_others)).unionByName(rows.where(~has_others), allowMissingColumns=True)
    missing = value.isNull() & has_others
    return found.select(
        *[name for name in visits.columns if name != measure],
        F.when(missing, F.col("_estimate")).otherwise(value).alias(measure), missing.alias(f"{measure}_estimated"),
    )


def impute_missing_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cohort visit with height, weight and HbA1c filled from the patient's other visits, and which of them were."""
    use_utc(spark)
    return imputed_measures(read_table(spark, data_dir, "cohort_visits"))


def imputed_measures(visits: DataFrame) -> DataFrame:
    """Fill the missing measures of ``visits``. What a patient was never measured for stays NULL."""
    rows = plausible_measures(visits).select("patient_id", "visit_id", "createdTime", *MEASURES)
    for measure in MEASURES:
        rows = _estimated(rows, measure)
    estimated = F.array_compact(F.array(*[F.when(F.col(f"{measure}_estimated"), measure) for measure in MEASURES]))
    return rows.select("patient_id", "visit_id", C.epoch_ms_to_timestamp("createdTime").alias("visit_time"), *MEASURES, estimated.alias("estimated"))
