"""Learned models against what they must beat: the overall rate of onsets, and the patient's last value."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from recordflow.plans import predictions


def test_risks_of_later_visits_beat_the_overall_rate(spark, data_root):
    """Both are scored by the log loss on outcomes after the time up to which the model learned."""
    rows = predictions.predict_complication_onset(spark, os.path.join(data_root, "sf0.1")).where("onset IS NOT NULL").collect()
    outcomes = defaultdict(list)
    for row in rows:
        outcomes[row.complication].append((row.risk, row.onset))
    loss = lambda risk, onset: -math.log(risk if onset else 1 - risk)
    for name in predictions.ONSETS:
        found = outcomes[name]
        rate = sum(onset for _, onset in found) / len(found)
        assert len(found) > 1000 and 0 < rate < 0.5
        assert sum(loss(*one) for one in found) < 0.97 * sum(loss(rate, onset) for _, onset in found)
        ranked = sorted(found, key=lambda one: -one[0])[: len(found) // 10]
        assert sum(onset for _, onset in ranked) / len(ranked) > 2 * rate


def test_estimates_of_hidden_values_beat_the_last_value(spark, data_root):
    visits = predictions.plausible_measures(spark.read.parquet(os.path.join(data_root, "sf0.01", "cohort_visits.parquet")))
    hidden = F.crc32(F.col("visit_id").cast("string")) % 10 == 0
    filled = predictions.imputed_measures(visits.withColumns({m: F.when(~hidden, F.col(m)) for m in predictions.MEASURES}))
    truth = {row.visit_id: row for row in visits.orderBy("patient_id", "createdTime", "visit_id").collect()}
    hides = {row.visit_id for row in visits.where(hidden).select("visit_id").collect()}
    got = {row.visit_id: row for row in filled.collect()}
    assert set(got) == set(truth)
    for measure in predictions.MEASURES:
        last, errors, plain = {}, [], []
        for visit, row in truth.items():
            value = row[measure]
            if visit not in hides:
                assert value is None or (got[visit][measure] == value and measure not in got[visit].estimated)
                last[row.patient_id] = value if value is not None else last.get(row.patient_id)
            elif value is not None and last.get(row.patient_id) is not None:
                assert measure in got[visit].estimated
                errors.append((got[visit][measure] - value) ** 2)
                plain.append((last[row.patient_id] - value) ** 2)
        assert len(errors) > 100 and sum(errors) < 0.9 * sum(plain), measure


def test_patients_without_any_measurement_stay_unknown(spark):
    rows = [(1, 1, 10, None, None, 50.0), (1, 2, 20, 1.7, None, None), (2, 3, 10, None, 60.0, None), (2, 4, 20, 0.0, 62.0, 7.0)]
    visits = spark.createDataFrame(rows, "patient_id long, visit_id long, createdTime long, height double, weight double, hbalcValuePercent double")
    got = {row.visit_id: row for row in predictions.imputed_measures(visits).collect()}
    assert len(got) == 4 and got[2].height == pytest.approx(170) and got[1].weight is None and got[3].height is None
    assert got[4].weight == 62.0 and got[4].estimated == []
