"""Linear regression of commuter delay on gender, age and distance.

Least squares needs only means and covariances. A single aggregation computes them over all trips,
leaving a 3x3 linear system to solve on the driver.
"""

import math
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokework.frames import create_local_df
from spokework.functions.statistics import invert_gram, t_test
from spokework.operators.speed import CHART_TRIP_THRESHOLD, distance_tenths
from spokework.schemas import DOUBLE, LONG, STRING, make_schema

TERMS = ("intercept", "gender_male", "age", "miles")

SUMMARY_SCHEMA = make_schema(
    term=STRING,
    estimate=DOUBLE,
    std_error=DOUBLE,
    t_value=DOUBLE,
    p_value=DOUBLE,
    trips=LONG,
    residual_std_error=DOUBLE,
    r_squared=DOUBLE,
    adj_r_squared=DOUBLE,
    f_statistic=DOUBLE,
)


@dataclass(frozen=True)
class DelayModel:
    """A fitted ordinary least squares model.

    Attributes:
        estimates: The coefficients, in the order of `TERMS`.
        variance_factors: The diagonal of the inverse of X'X, in the same order.
        trips: The number of training trips.
        total_squares: The sum of squared deviations of the delay from its mean.
        residual_squares: The sum of squared residuals.
        unique: False if the design matrix is rank-deficient, e.g. when all riders are the same age.
            The fitted values are still correct in that case.
    """

    estimates: tuple[float, ...]
    variance_factors: tuple[float, ...]
    trips: int
    total_squares: float
    residual_squares: float
    unique: bool

    def prediction(self) -> Column:
        """Return the predicted delay in seconds, for rows with the training data's schema."""
        intercept, *slopes = self.estimates
        terms = (
            slope * column
            for slope, column in zip(slopes, _feature_columns(), strict=True)
        )
        return sum(terms, F.lit(intercept))

    def summary(self, spark: SparkSession) -> DataFrame:
        """Return a t-test for each coefficient, along with goodness-of-fit statistics.

        The result is empty if the fit is rank-deficient or has no residual degrees of freedom.
        """
        residual_dof = self.trips - len(TERMS)
        if residual_dof < 1 or not self.unique:
            return create_local_df(spark, [], SUMMARY_SCHEMA)
        variance = self.residual_squares / residual_dof
        explained_squares = self.total_squares - self.residual_squares
        has_variance = self.total_squares > 0
        fit_stats = (
            self.trips,
            math.sqrt(variance),
            explained_squares / self.total_squares if has_variance else None,
            (
                1 - variance * (self.trips - 1) / self.total_squares
                if has_variance
                else None
            ),
            explained_squares / (len(TERMS) - 1) / variance if variance > 0 else None,
        )
        rows = [
            (
                term,
                estimate,
                *t_test(estimate, variance * factor, residual_dof),
                *fit_stats,
            )
            for term, estimate, factor in zip(
                TERMS, self.estimates, self.variance_factors
            )
        ]
        summary_df = create_local_df(spark, rows, SUMMARY_SCHEMA).coalesce(1)
        return summary_df.withColumn("p_value", F.round("p_value", 4))


def fit_delay_model(rider_trips: DataFrame) -> DelayModel:
    """Fit `difference` by ordinary least squares in a single pass over `rider_trips`."""
    columns = [*_feature_columns(), F.col("difference")]
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    trip_count, means, covariances = rider_trips.agg(
        F.count("*"),
        F.array(*(F.avg(column) for column in columns)),
        F.array(*(F.covar_pop(columns[i], columns[j]) for i, j in pairs)),
    ).first()
    if trip_count == 0:
        zeros = (0.0,) * len(TERMS)
        return DelayModel(zeros, zeros, 0, 0.0, 0.0, unique=False)

    gram = np.zeros((len(columns), len(columns)))
    for (i, j), covariance in zip(pairs, covariances, strict=True):
        gram[i, j] = gram[j, i] = covariance * trip_count
    xtx_inv, is_full_rank = invert_gram(gram[:-1, :-1])
    feature_means = np.array(means[:-1])
    xty = gram[:-1, -1]
    total_squares = gram[-1, -1]
    slopes = xtx_inv @ xty
    intercept = means[-1] - feature_means @ slopes
    intercept_factor = 1 / trip_count + feature_means @ xtx_inv @ feature_means
    return DelayModel(
        estimates=(float(intercept), *slopes.tolist()),
        variance_factors=(float(intercept_factor), *np.diag(xtx_inv).tolist()),
        trips=trip_count,
        total_squares=float(total_squares),
        residual_squares=max(float(total_squares - slopes @ xty), 0.0),
        unique=is_full_rank,
    )


def score_delay_model(rider_trips: DataFrame, model: DelayModel) -> DataFrame:
    """Add each trip's predicted delay as `predicted_linear`."""
    return rider_trips.withColumn("predicted_linear", model.prediction())


def delay_model_errors(
    scored: DataFrame, chart_above: int = CHART_TRIP_THRESHOLD
) -> DataFrame:
    """Compare mean actual and predicted delay by gender, age and distance to show lack of fit."""
    group_totals = scored.groupBy(
        "gender", "age", distance_tenths().alias("tenths")
    ).agg(
        F.count("*").alias("trips"),
        F.sum("difference").alias("actual"),
        F.sum("predicted_linear").alias("fitted"),
    )
    unpivoted = group_totals.withColumns(
        {
            "age": F.col("age").cast("string"),
            "distance": (F.col("tenths") / 10).cast("string"),
        }
    ).unpivot(
        ["trips", "actual", "fitted"],
        ["gender", "age", "distance"],
        "dimension",
        "level",
    )
    trip_count = F.sum("trips")
    mean_actual = F.sum("actual") / trip_count
    mean_predicted = F.sum("fitted") / trip_count
    return unpivoted.groupBy("dimension", "level").agg(
        trip_count.alias("trips"),
        mean_actual.alias("mean_diff"),
        mean_predicted.alias("predicted_diff"),
        F.round(mean_actual - mean_predicted, 2).alias("error"),
        (trip_count > chart_above).alias("charted"),
    )


def _feature_columns() -> list[Column]:
    is_male = F.col("gender") == "male"
    return [
        is_male.cast("double"),
        F.col("age").cast("double"),
        F.col("distance_in_miles"),
    ]
