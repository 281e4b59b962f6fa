"""Which current subscribers will have no paid plan a month from now.

The model learns from earlier dates whose outcome was known by the scoring date:
for each of them, every subscriber of that day with the facts of that day and
what became of them. Facts of all dates are gathered in one pass over each
table and combined before the shuffle. Nothing loaded or watched after the
scoring date enters a score; it only serves to judge it afterwards.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.columns import utc_date
from kestrel.plans.payments import payment_events
from kestrel.session import checkpoint_dir, prepare
from kestrel.sources.tables import Tables

HORIZON = 31
FACTS = ["ending", "days_left", "ending_canceled", "ending_lapsed", "ending_no_renewal", "payments", "tenure", "ending_new", "watch_days", "watch_hours", "ending_idle"]


def _on_dates(day: Column, dates: list[str], first: int, last: int) -> Column:
    """Those of ``dates`` from ``first`` to ``last`` days after ``day``."""
    every = F.array(*[F.to_date(F.lit(d)) for d in dates])
    return F.explode(F.filter(every, lambda d: F.datediff(d, day).between(first, last)))


def outcomes(payments: DataFrame, dates: list[str]) -> DataFrame:
    """``(user_id, day, lost)``: users with a payment covering each of ``dates``,
    and whether none covers the day a month later."""
    ever = 100_000
    rows = payments.select("user_id", "paid_date", "valid_date", _on_dates(F.col("paid_date"), dates, -HORIZON, ever).alias("day"))
    then = rows.groupBy("user_id", "day").agg(
        F.max(F.when(F.col("paid_date") <= F.col("day"), F.col("valid_date"))).alias("until"), F.max("valid_date").alias("later"),
    )
    return then.filter("until >= day").select("user_id", "day", (F.col("later") < F.date_add("day", HORIZON)).alias("lost"))


def subscriber_facts(subs: DataFrame, payments: DataFrame, watch: DataFrame, dates: list[str]) -> DataFrame:
    """Per user and date, what was known that day: plan, payments and viewing."""
    ever = 100_000
    paid = payments.select("user_id", "paid_date", "valid_date", _on_dates(F.col("paid_date"), dates, 0, ever).alias("day")).groupBy("user_id", "day").agg(
        F.datediff(F.max("valid_date"), "day").alias("days_left"), F.count("*").alias("payments"), F.datediff("day", F.min("paid_date")).alias("tenure"),
    )
    state = subs.filter("user_id is not null").select("user_id", "inserted_date", "created_at", "status", "auto_renewal", _on_dates(utc_date("inserted_date"), dates, 0, ever).alias("day"))
    state = state.groupBy("user_id", "day").agg(F.max(F.struct("inserted_date", "created_at", "status", "auto_renewal")).alias("s"))
    seen = watch.filter("user_id is not null").groupBy("user_id", "event_date").agg(F.sum("watch_time_second").alias("seconds"))
    seen = seen.select("user_id", "seconds", _on_dates(F.col("event_date"), dates, 0, 29).alias("day")).groupBy("user_id", "day").agg(
        F.count("*").alias("watch_days"), (F.sum("seconds") / 3600).alias("watch_hours"),
    )
    ending = F.when(F.col("days_left") < HORIZON, 1.0).otherwise(0.0)
    given = lambda c: F.when(c, ending).otherwise(0.0)
    known = paid.join(state, ["user_id", "day"], "left").join(seen, ["user_id", "day"], "left")
    return known.select(
        "user_id", "day", ending.alias("ending"), F.least("days_left", F.lit(400)).alias("days_left"),
        given(F.col("s.status") == "CANCELED").alias("ending_canceled"), given(F.col("s.status").isin("EXPIRED", "IN_GRACE", "ON_HOLD")).alias("ending_lapsed"),
        given(~F.col("s.auto_renewal")).alias("ending_no_renewal"), F.log1p("payments").alias("payments"), F.log1p(F.greatest("tenure", F.lit(0))).alias("tenure"),
        given(F.col("payments") == 1).alias("ending_new"), F.coalesce("watch_days", F.lit(0)).alias("watch_days"),
        F.log1p(F.greatest("watch_hours", F.lit(0.0))).alias("watch_hours"), given(F.col("watch_days").isNull()).alias("ending_idle"),
    ).fillna(0)


def known_by(subs: DataFrame, watch: DataFrame, as_of: str) -> tuple[DataFrame, DataFrame]:
    """Log rows loaded and viewing done by ``as_of``."""
    day = F.to_date(F.lit(as_of))
    return subs.filter(utc_date("inserted_date") <= day), watch.filter(F.col("event_date") <= day)


def fit_churn_model(subs: DataFrame, fx: DataFrame, watch: DataFrame, as_of: str, months: int = 6) -> PipelineModel:
    """Model learned from ``months`` earlier dates, the last one a month before ``as_of``."""
    dates = [str(dt.date.fromisoformat(as_of) - dt.timedelta(HORIZON * k)) for k in range(1, months + 1)]
    subs, watch = known_by(subs, watch, as_of)
    payments = payment_events(subs, fx, as_of)
    examples = subscriber_facts(subs, payments, watch, dates).join(outcomes(payments, dates), ["user_id", "day"]).select(*FACTS, F.col("lost").cast("double").alias("label"))
    # One made-up subscriber of each outcome, so that a log without examples still gives a model.
    prior = subs.sparkSession.range(2).select(*[F.lit(0.0).alias(f) for f in FACTS], F.col("id").cast("double").alias("label"))
    steps = [VectorAssembler(inputCols=FACTS, outputCol="facts"), StandardScaler(inputCol="facts", outputCol="scaled"), LogisticRegression(featuresCol="scaled", regParam=1e-3, maxIter=50)]
    checkpoint_dir(subs.sparkSession)
    return Pipeline(stages=steps).fit(examples.unionByName(prior).checkpoint())  # each step reads the examples again


def churn_risk_scores(model: PipelineModel, subs: DataFrame, fx: DataFrame, watch: DataFrame, as_of: str) -> DataFrame:
    """``(user_id, score, lost)`` of every user whose paid plan covers ``as_of``.

    ``lost`` tells whether the plan was gone a month later, as far as the log
    knows. A user whose payments were all loaded later is scored without facts.
    """
    known, seen = known_by(subs, watch, as_of)
    facts = subscriber_facts(known, payment_events(known, fx, as_of), seen, [as_of]).drop("day")
    later = str(dt.date.fromisoformat(as_of) + dt.timedelta(HORIZON))
    users = outcomes(payment_events(subs, fx, later), [as_of]).drop("day").join(facts, "user_id", "left").fillna(0, FACTS)
    return model.transform(users).select("user_id", vector_to_array("probability")[1].alias("score"), "lost")


def score_report(scores: DataFrame, as_of: str) -> DataFrame:
    """One row on how well scores separate lost from kept users: the chance that a
    lost one scores higher, and the mean score beside the share lost."""
    judged = scores.select("score", F.col("lost").cast("double").alias("label"))
    area = BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(judged)
    return judged.agg(F.lit(as_of).cast("date").alias("as_of"), F.count("*").alias("users"), F.avg("label").alias("share_lost"), F.avg("score").alias("mean_score"), F.lit(area).alias("separation"))


def churn_risk_scores_job(spark: SparkSession, tables_dir: str, as_of: str = "2025-09-30", model_dir: str | None = None) -> DataFrame:
    """Fit, keep and apply the model. ``model_dir`` gets the model in ``model`` and the
    report in ``report``; without it they lie in a new folder below the checkpoint folder."""
    prepare(spark)
    t = Tables(spark, tables_dir)
    shared = checkpoint_dir(spark)
    folder = model_dir or f"{shared.rstrip('/')}/churn-{uuid.uuid4().hex}"
    fit_churn_model(t.sub_log, t.fx_rates, t.watch_log, as_of).write().save(f"{folder}/model")
    scores = churn_risk_scores(PipelineModel.load(f"{folder}/model"), t.sub_log, t.fx_rates, t.watch_log, as_of).checkpoint()
    score_report(scores, as_of).write.parquet(f"{folder}/report")
    return scores
