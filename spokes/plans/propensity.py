"""Membership propensity: which casual riders ride like members.

Riding and paying habits are folded to one feature row per rider with
Spark aggregates, a logistic regression is trained on riders whose stored
membership is known (members against casual riders), and every casual
rider is scored with the probability that a member rides like them. The
model is fit with Spark ML, whose optimiser aggregates gradients across
partitions, so neither the features nor the scores pass through the Spark driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokes.functions.numeric import money_total
from spokes.functions.temporal import utc_date, utc_hour

FEATURES = (
    "trip_count",
    "avg_minutes",
    "commute_share",
    "weekend_share",
    "electric_share",
    "docked_share",
    "round_trip_share",
    "active_months",
    "revenue",
    "payment_count",
)
# Weekday hours counted as commuting: 07-09 and 16-18 UTC.
COMMUTE_HOURS = (7, 8, 9, 16, 17, 18)


def rider_features(trips: DataFrame, payments: DataFrame) -> DataFrame:
    """One row of riding and paying habits per rider, from typed trips and payments."""
    d = utc_date("started_at")
    weekday = F.weekday(d) < 5
    ride = trips.select(
        "rider_id",
        F.col("trip_duration_min").alias("minutes"),
        (weekday & utc_hour("started_at").isin(*COMMUTE_HOURS)).cast("int").alias("commute"),
        (~weekday).cast("int").alias("weekend"),
        (F.col("rideable_type") == "electric_bike").cast("int").alias("electric"),
        (F.col("rideable_type") == "docked_bike").cast("int").alias("docked"),
        (F.col("start_station_id") == F.col("end_station_id")).cast("int").alias("round_trip"),
        F.trunc(d, "month").alias("month"),
    )
    riding = ride.groupBy("rider_id").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.avg("minutes").alias("avg_minutes"),
        F.avg("commute").alias("commute_share"),
        F.avg("weekend").alias("weekend_share"),
        F.avg("electric").alias("electric_share"),
        F.avg("docked").alias("docked_share"),
        F.avg("round_trip").alias("round_trip_share"),
        F.approx_count_distinct("month").cast("double").alias("active_months"),
    )
    paying = (
        payments.filter(F.col("rider_id").isNotNull())
        .groupBy("rider_id")
        .agg(money_total("payment_amount").alias("revenue"), F.count(F.lit(1)).alias("payment_count"))
    )
    joined = riding.join(paying, on="rider_id", how="left")
    return joined.select(
        "rider_id", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in FEATURES]
    )


def membership_labels(riders: DataFrame) -> DataFrame:
    """``label`` 1.0 for members and 0.0 for casual riders; ids whose rows disagree are left out."""
    flags = riders.filter(F.col("is_member").isNotNull()).groupBy("rider_id").agg(
        F.min(F.col("is_member").cast("int")).alias("lo"), F.max(F.col("is_member").cast("int")).alias("hi")
    )
    return flags.filter(F.col("lo") == F.col("hi")).select("rider_id", F.col("hi").cast("double").alias("label"))


def propensity_model(max_iter: int = 50, reg_param: float = 0.01) -> Pipeline:
    """Feature assembly, scaling and logistic regression."""
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="raw_features", handleInvalid="keep"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=reg_param),
        ]
    )


def membership_propensity(trips: DataFrame, payments: DataFrame, riders: DataFrame) -> DataFrame:
    """Casual riders with their habits and ``member_probability``, highest first.

    Trained on riders with trips whose rows agree on a membership. Scored is
    every rider with trips who has a row that names no membership or says
    casual, as in the reports. A rider with no trips has no habits to score.
    """
    features = rider_features(trips, payments)
    # Scaling and regression both read the examples, which Spark keeps in memory or on disk meanwhile.
    examples = features.join(membership_labels(riders), on="rider_id", how="inner").persist()
    try:
        model = propensity_model().fit(examples)
    finally:
        examples.unpersist()
    casual = riders.filter(~F.col("is_member").eqNullSafe(F.lit(True))).select("rider_id")
    scored = model.transform(features.join(casual, on="rider_id", how="left_semi")).select(
        "rider_id",
        *FEATURES,
        vector_to_array("probability")[1].alias("member_probability"),
    )
    return scored.orderBy(F.col("member_probability").desc(), "rider_id")


def holdout_auc(trips: DataFrame, payments: DataFrame, riders: DataFrame, seed: int = 7) -> float:
    """Area under the ROC curve on a held-out fifth of the labelled riders."""
    labelled = rider_features(trips, payments).join(membership_labels(riders), on="rider_id", how="inner")
    train, test = labelled.randomSplit([0.8, 0.2], seed=seed)
    model = propensity_model().fit(train)
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction")
    return float(evaluator.evaluate(model.transform(test)))
