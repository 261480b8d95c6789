"""Lapse risk: which riders won't ride in the coming weeks."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokes.functions.temporal import as_date, utc_date

#: Days without a ride after which a rider has lapsed.
LAPSE_DAYS = 90
#: Days back to the same season and weekday, whose lapses the model learns from: few ride in winter.
YEAR_DAYS = 364
#: Ride counts over these many last days describe a rider.
RECENT_DAYS = (30, 90, 180, 365, 730)
#: Risk of every rider where no earlier rides exist to learn from.
UNKNOWN_RISK = 0.5


def riding_habits(trips: DataFrame, first_day: dt.date) -> DataFrame:
    """How often, how lately and for how long each rider rode before a day.

    Times are bounded, since the history before the day is longer than the one learned from.
    """
    age = F.datediff(F.lit(first_day), utc_date("started_at"))
    counts = [F.log1p(F.count_if(F.col("age") <= days)).alias(f"rides_{days}") for days in RECENT_DAYS]
    last, first = F.least(F.min("age"), F.lit(RECENT_DAYS[-1])), F.least(F.max("age"), F.lit(YEAR_DAYS))
    measures = [F.log1p(last).alias("last_ride"), F.log1p(first).alias("first_ride")]
    return trips.select("rider_id", age.alias("age")).filter("age > 0").groupBy("rider_id").agg(*counts, *measures)


def lapse_risk(trips: DataFrame, first_day: dt.date | str) -> DataFrame:
    """The probability that each rider takes no trip in the 90 days from ``first_day`` on.

    ``trips`` are typed trips. Only those before the day count: a logistic regression
    learns from the same 90 days of the year before who lapsed, by the habits up to then.
    Every rider with a trip before the day has one row. With nothing to learn from,
    the risk is UNKNOWN_RISK for all.
    """
    first = as_date(first_day)
    learned = first - dt.timedelta(days=YEAR_DAYS)
    day = utc_date("started_at")
    rode = trips.filter((day >= F.lit(learned)) & (day < F.lit(learned + dt.timedelta(days=LAPSE_DAYS)))).select("rider_id").distinct().withColumn("lapsed", F.lit(0.0))
    examples = riding_habits(trips, learned).join(rode, "rider_id", "left").fillna(1.0, ["lapsed"]).persist()
    habits = riding_habits(trips, first)
    try:
        if examples.isEmpty():
            return habits.select("rider_id", F.lit(UNKNOWN_RISK).alias("lapse_risk"))
        inputs = [c for c in habits.columns if c != "rider_id"]
        steps = [VectorAssembler(inputCols=inputs, outputCol="features"), LogisticRegression(labelCol="lapsed", regParam=0.001)]
        model = Pipeline(stages=steps).fit(examples)
    finally:
        examples.unpersist()
    # a model that saw lapsed riders only, or none, has one class or an endless intercept
    risk = F.element_at(vector_to_array("probability"), 2)
    return model.transform(habits).select("rider_id", F.coalesce(F.nanvl(risk, F.lit(UNKNOWN_RISK)), F.lit(UNKNOWN_RISK)).alias("lapse_risk"))
