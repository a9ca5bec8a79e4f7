"""How likely customers are to fall silent, learned from the facts themselves."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagwright.operators.metrics import as_date
from tagwright.operators.sinks import shared_folder

HORIZON_DAYS = 30
HISTORY_DAYS = 60  # before each of the two dates that are compared
GRACE_DAYS = 1  # facts loaded this long after a date still count as known on it
FEATURES = ("active_days", "recent_days", "silence")


def _known(day: dt.date) -> Column:
    return (F.col("stat_date") <= F.lit(day)) & (F.col("loaded") <= F.lit(day + dt.timedelta(days=GRACE_DAYS)))


def _between(after: dt.date, last: dt.date) -> Column:
    return (F.col("stat_date") > F.lit(after)) & (F.col("stat_date") <= F.lit(last))


def _habits(day: dt.date) -> Column:
    """What is known of a customer on a date; NULL for customers who are not known yet."""
    known = _known(day)
    days = lambda n: F.log1p(F.count_if(known & _between(day - dt.timedelta(days=n), day)))
    last_seen = F.max(F.when(known, F.col("stat_date")))
    silence = F.least(F.date_diff(F.lit(day), last_seen), F.lit(HISTORY_DAYS)) / HISTORY_DAYS
    features = (days(HISTORY_DAYS), days(HORIZON_DAYS), silence)
    return F.when(last_seen.isNotNull(), F.struct(*(c.cast("double").alias(name) for c, name in zip(features, FEATURES))))


def inactivity_risk(facts: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Per customer known on ``as_of``, the risk of no activity in the 30 days after it.

    A logistic regression learns from the same customers 30 days earlier, when it is
    already known who stayed active; later facts have no part in it. ``inactive`` says
    what happened in the 30 days after ``as_of``, to judge the risks. Where the past
    shows only one outcome, every risk is the share of inactive customers then (0.5
    without any past). Columns: entity_id, risk, inactive.
    """
    now = as_date(as_of)
    then, end = now - dt.timedelta(days=HORIZON_DAYS), now + dt.timedelta(days=HORIZON_DAYS)
    shared_folder(facts.sparkSession)
    # One row per customer and day first, which tasks combine before the shuffle.
    days = facts.where("stat_date is not null").groupBy("entity_id", "stat_date").agg(F.min("data_date").alias("loaded"))
    customers = days.groupBy("entity_id").agg(
        _habits(then).alias("then"),
        F.when(F.count_if(_known(now) & _between(then, now)) == 0, 1.0).otherwise(0.0).alias("fell_silent"),
        _habits(now).alias("now"),
        (F.count_if(_between(now, end)) == 0).alias("inactive"),
    ).where("now is not null").checkpoint()
    past = customers.where("then is not null").select("then.*", "fell_silent")
    share, outcomes = past.agg(F.avg("fell_silent"), F.count_distinct("fell_silent")).first()
    if outcomes < 2:
        risk = F.lit(0.5 if share is None else share)
    else:
        rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(past)
        model = LogisticRegression(labelCol="fell_silent", regParam=0.001).fit(rows)
        score = F.lit(float(model.intercept))
        for name, weight in zip(FEATURES, model.coefficients):
            score = score + F.col(f"now.{name}") * float(weight)
        risk = 1 / (1 + F.exp(-score))
    return customers.select("entity_id", risk.alias("risk"), "inactive")
