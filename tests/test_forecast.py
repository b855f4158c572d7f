"""The failure forecast knows nothing but the past, and learns something from it."""

import datetime as dt
import json
import tempfile

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from venuescope.plans import forecast, inspections
from venuescope.sources.tables import read_table

FIRST, LAST = dt.date(2025, 12, 1), dt.date(2026, 12, 1)


def _path() -> str:
    return f"{tempfile.mkdtemp(prefix='venuescope-forecast-')}/t"


@pytest.fixture(scope="module")
def health(spark, sf_small):
    return read_table(spark, sf_small, "health_inspections").cache()


def _scores(df, before=LAST):
    return {(r.license_no, r.inspection_date): r.failure_probability for r in df.collect() if r.inspection_date < before}


def test_neither_own_outcomes_nor_later_inspections_count(spark, health):
    path = _path()
    scores = _scores(forecast.forecast_failures(inspections.inspection_events(health), FIRST, LAST, path))
    assert scores and all(0 < p < 1 for p in scores.values())
    day = dt.date(2026, 6, 1)
    changed = health.withColumn("result", F.when(F.to_date("resultdttm") >= F.lit(day), "HE_Fail").otherwise(F.col("result")))
    model = PipelineModel.load(f"{path}/model")
    rescored = forecast.score_failures(forecast.point_in_time_features(inspections.inspection_events(changed)), model)
    until = {r.license_no: r.inspection_date for r in rescored.filter(F.col("inspection_date") >= F.lit(day)).groupBy("license_no").agg(F.min("inspection_date").alias("inspection_date")).collect()}
    again = _scores(rescored, dt.date(2027, 1, 1))
    # up to and including a licence's first changed inspection nothing moves
    same = [k for k in scores if k[0] not in until or k[1] <= until[k[0]]]
    assert len(same) > len(scores) / 2 and all(again[k] == pytest.approx(scores[k], abs=1e-12) for k in same)


def test_beats_the_constant_prediction(spark, health):
    path = _path()
    forecast.forecast_failures(inspections.inspection_events(health), FIRST, LAST, path)
    report = json.loads(spark.read.text(f"{path}-report").first().value)
    assert report["log_loss"] < report["log_loss_of_constant"]


def test_features_against_a_plain_loop(spark, health):
    events = inspections.inspection_events(health).cache()
    by_licence: dict[str, list] = {}
    for e in events.orderBy("inspection_date").collect():
        by_licence.setdefault(e.license_no, []).append(e)
    for r in forecast.point_in_time_features(events).collect():
        earlier = [e for e in by_licence[r.license_no] if e.inspection_date < r.inspection_date]
        assert (r.prior_inspections, r.prior_failures) == (len(earlier), sum(e.failed for e in earlier))
        assert r.last_failed == (earlier[-1].failed if earlier else 0.5)


def test_nothing_to_learn_from(spark, health):
    late = inspections.inspection_events(health).filter(F.col("inspection_date") >= F.lit(FIRST))
    scores = forecast.forecast_failures(late, FIRST, LAST, _path())
    assert {r.failure_probability for r in scores.collect()} == {0.5}
    assert forecast.forecast_failures(late.limit(0), FIRST, LAST, _path()).count() == 0
