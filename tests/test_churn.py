import datetime as dt

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from kestrel.plans.churn import churn_risk_scores, churn_risk_scores_job, fit_churn_model
from kestrel.sources.tables import Tables


def test_scores_separate_and_are_calibrated(spark, sf01, tmp_path):
    scores = churn_risk_scores_job(spark, sf01, model_dir=str(tmp_path / "churn"))
    report = spark.read.parquet(str(tmp_path / "churn" / "report")).first()
    assert report["users"] == scores.count() == scores.select("user_id").distinct().count() > 1000
    assert report["separation"] > 0.55 and abs(report["mean_score"] - report["share_lost"]) <= 0.1
    assert scores.filter("score is null or score < 0 or score > 1 or lost is null").isEmpty()


def test_later_rows_cannot_change_a_score(spark, sf001, tmp_path):
    t, as_of = Tables(spark, sf001), "2025-08-31"
    after = F.to_timestamp(F.lit("2025-09-01"))
    past = t.sub_log.filter(F.col("inserted_date") < after)
    watched = t.watch_log.filter(F.col("event_date") <= as_of)
    score = lambda model, subs, watch: {r["user_id"]: r["score"] for r in churn_risk_scores(model, subs, t.fx_rates, watch, as_of).collect()}
    model = fit_churn_model(t.sub_log, t.fx_rates, t.watch_log, as_of)
    model.write().save(str(tmp_path / "m"))
    full, alone = score(PipelineModel.load(str(tmp_path / "m")), t.sub_log, t.watch_log), score(fit_churn_model(past, t.fx_rates, watched, as_of), past, watched)
    assert set(alone) <= set(full) and len(alone) > 50
    assert all(full[u] == pytest.approx(s, abs=1e-6) for u, s in alone.items())


def test_a_log_without_history_still_gives_scores(spark, sf001):
    t = Tables(spark, sf001)
    model = fit_churn_model(t.sub_log.limit(0), t.fx_rates, t.watch_log, "2025-09-30")
    found = churn_risk_scores(model, t.sub_log, t.fx_rates, t.watch_log, "2025-09-30")
    assert found.filter("score is null").isEmpty()
