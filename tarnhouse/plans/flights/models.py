"""Statistical models that explain arrival delay and predict late arrivals."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tarnhouse.functions.text import clean_code
from tarnhouse.operators.regression import fit_least_squares
from tarnhouse.plans.flights.reports import HAS_ARRIVED, LATE_THRESHOLD_MINUTES
from tarnhouse.storage.scratch import WorkingFolder, materialize


def fit_arrival_delay(flights: DataFrame, min_flights: int = 30) -> DataFrame:
    """Fit a least-squares regression of arrival delay on departure delay and taxi-out time for each carrier."""
    features = ["dep_delay", "taxi_out"]
    valid_flights = (
        flights.filter(HAS_ARRIVED)
        .filter("trim(op_carrier) <> ''")
        .dropna(subset=features)
    )
    training_data = valid_flights.withColumn("op_carrier", clean_code("op_carrier"))
    fits = fit_least_squares(
        training_data, ["op_carrier"], features, "arr_delay", min_flights
    )
    return fits.withColumnRenamed("n_rows", "n_flights")


def label_arrivals(flights: DataFrame) -> DataFrame:
    """Filter to flights that arrived and add the ``is_late`` label."""
    return flights.filter(HAS_ARRIVED).withColumn(
        "is_late", F.col("arr_delay") >= LATE_THRESHOLD_MINUTES
    )


def _schedule_features() -> dict[str, Column]:
    # Strings are one-hot encoded. The two numeric features are binned so that many flights share a feature vector.
    return {
        "carrier_code": clean_code("op_carrier"),
        "origin_code": clean_code("origin"),
        "dest_code": clean_code("dest"),
        "month_name": F.col("month").cast("string"),
        "weekday_name": F.col("day_of_week").cast("string"),
        "time_of_day": F.expr(
            "CASE WHEN crs_dep_time BETWEEN 0 AND 2400 THEN (crs_dep_time DIV 100 - 13) / 12 END"
        ),
        "haul": (F.floor(F.log2("distance")) - 9) / 4,
    }


@dataclass(frozen=True)
class LateArrivalModel:
    """Logistic regression on schedule features. Null and unseen values don't contribute to the score."""

    late_share: float
    hasher: FeatureHasher
    regression: LogisticRegressionModel | None

    @classmethod
    def fit(
        cls,
        arrivals: DataFrame,
        prior_strength: float = 20.0,
        n_features: int = 1 << 14,
    ) -> LateArrivalModel:
        """Train on the output of :func:`label_arrivals`. With only one class, every score is the observed late share.

        Schedules repeat, so flights are pre-aggregated by feature values and the optimizer uses the counts as weights.
        Regularization is a fixed-strength prior, which shrinks the coefficients of rare airports and has less effect
        as the data grows. Training runs until the loss converges. Codes are hashed into ``n_features`` buckets, which
        should be well above the number of airports.
        """
        features = _schedule_features()
        totals = Observation()
        hasher = FeatureHasher(
            inputCols=list(features), outputCol="features", numFeatures=n_features
        )
        training_data = (
            arrivals.withColumns(features)
            .groupBy(*features, F.col("is_late").cast("double").alias("label"))
            .count()
            .observe(
                totals,
                F.sum("count").alias("n_all"),
                F.sum(F.col("count") * F.col("label")).alias("n_late"),
            )
        )
        with WorkingFolder(arrivals.sparkSession, "training") as folder:
            training_data = materialize(training_data, folder / "cells")
            n_total = totals.get["n_all"]
            n_late = totals.get["n_late"]
            if not n_late or n_late == n_total:
                return cls(n_late / n_total if n_total else 0.5, hasher, None)
            estimator = LogisticRegression(
                weightCol="count",
                regParam=prior_strength / n_total,
                standardization=False,
                maxIter=2**31 - 1,
                tol=1e-4,
            )
            # A newly fitted model references the SparkSession, which can't be sent to executors. Reloading drops it.
            estimator.fit(hasher.transform(training_data)).save(folder / "model")
            return cls(
                n_late / n_total, hasher, LogisticRegressionModel.load(folder / "model")
            )

    def score(self, flights: DataFrame) -> DataFrame:
        """Add the predicted ``late_probability`` to each flight."""
        if self.regression is None:
            return flights.withColumn("late_probability", F.lit(self.late_share))
        scored = self.regression.transform(
            self.hasher.transform(flights.withColumns(_schedule_features()))
        )
        return scored.select(
            *flights.columns,
            vector_to_array(F.col("probability"))[1].alias("late_probability"),
        )
