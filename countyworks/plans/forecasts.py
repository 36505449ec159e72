"""One-week-ahead forecasts of county cases, with rolling-origin backtesting.

A separate model is trained for each origin, using only weeks whose label is dated on or before that origin.
All features are backward-looking, so later reports cannot leak into a forecast.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    exp,
    expm1,
    expr,
    greatest,
    lit,
    log,
    log1p,
    when,
)

from countyworks.concurrency import map_concurrently
from countyworks.functions.dates import weekday
from countyworks.functions.keys import format_geoid, extract_state_fips
from countyworks.functions.numbers import per_100k
from countyworks.operators.joins import lookup_join
from countyworks.operators.regression import fit_least_squares
from countyworks.plans import measures
from countyworks.scratch import materialize

FIRST_ORIGIN = date(2020, 9, 27)

_TREND_FEATURES = [
    "level",
    "noise",
    "growth",
    "noisy_growth",
    "long_growth",
    "noisy_long_growth",
    "state_growth",
]


def forecast_weekly_cases(
    spark: SparkSession,
    location: str,
    first_origin: date = FIRST_ORIGIN,
    n_origins: int = 4,
) -> DataFrame:
    """Forecast next week's new cases using a linear model of log growth."""
    weekly_features = _build_weekly_features(spark, location, first_origin)
    weekly_features = materialize(
        weekly_features.withColumn("next_growth", log1p("actual") - col("level"))
    )

    def fit_model(train_df: DataFrame) -> Column:
        growth = fit_least_squares(train_df, _TREND_FEATURES, "next_growth").predict()
        return greatest(expm1(col("level") + _clip(growth, 3.0)), lit(0.0))

    predictions = _backtest(
        weekly_features, first_origin, n_origins, fit_model, "forecast"
    )
    return predictions.select("fips", "origin_date", "last_week", "actual", "forecast")


def predict_case_surges(
    spark: SparkSession,
    location: str,
    first_origin: date = FIRST_ORIGIN,
    n_origins: int = 4,
) -> DataFrame:
    """Predict the probability that a county below high incidence reaches it next week, using logistic regression."""
    weekly_features = materialize(
        _build_weekly_features(spark, location, first_origin)
        .join(measures.read_populations(spark, location), "geoid")
        .withColumns(
            {
                "per_100k": per_100k("rise", "population"),
                "surged": per_100k("next_rise", "population")
                >= measures.HIGH_INCIDENCE_THRESHOLD,
                "nearness": log(
                    per_100k(col("last_week") + 1.0, "population")
                    / measures.HIGH_INCIDENCE_THRESHOLD
                ),
            }
        )
        .filter(col("per_100k") < measures.HIGH_INCIDENCE_THRESHOLD)
    )
    feature_cols = [*_TREND_FEATURES, "nearness"]

    def fit_model(train_df: DataFrame) -> Column:
        labeled_df = train_df.filter(col("surged").isNotNull())
        n_examples, n_surges = labeled_df.agg(count("*"), count_if("surged")).first()
        if n_surges in (0, n_examples):
            return lit((n_surges + 1) / (n_examples + 2))
        model = LogisticRegression(regParam=1 / n_examples, tol=1e-4).fit(
            labeled_df.select(
                array_to_vector(array(*feature_cols)).alias("features"),
                expr("double(surged) AS label"),
            )
        )
        terms = (
            col(feature) * float(weight)
            for feature, weight in zip(feature_cols, model.coefficients)
        )
        return 1 / (1 + exp(-sum(terms, lit(model.intercept))))

    predictions = _backtest(weekly_features, first_origin, n_origins, fit_model, "risk")
    return predictions.select("fips", "origin_date", "per_100k", "surged", "risk")


def _backtest(
    df: DataFrame,
    first_origin: date,
    n_origins: int,
    fit_model: Callable[[DataFrame], Column],
    output_col: str,
) -> DataFrame:
    """Score the weeks ending on each origin with the prediction expression ``fit_model`` trains on earlier weeks."""
    origins = [first_origin + timedelta(weeks=index) for index in range(n_origins)]
    week_end = col("origin_date")
    scores = map_concurrently(
        df.sparkSession, lambda origin: fit_model(df.filter(week_end < origin)), origins
    )
    score = coalesce(
        *(when(week_end == origin, score) for origin, score in zip(origins, scores))
    )
    return df.filter(week_end.isin(origins)).withColumn(output_col, score)


def _build_weekly_features(
    spark: SparkSession, location: str, anchor_week_end: date
) -> DataFrame:
    """Compute new cases, next week's new cases and trend features per county-week with counts at both endpoints.

    Small counts are noisy and revert to the mean, so the features include growth-by-noise interaction terms.
    """
    county_window = Window.partitionBy("fips").orderBy("day")

    def get_cases_at(week_offset: int) -> Column:
        return F.max("cases").over(
            county_window.rangeBetween(7 * week_offset, 7 * week_offset)
        )

    def clip_at_zero(new_cases: Column) -> Column:
        return when(new_cases < 0, 0).otherwise(new_cases)

    def compute_log_growth(baseline_col: str) -> Column:
        return coalesce(
            _clip(col("level") - log1p(clip_at_zero(col(baseline_col))), 1.0), lit(0.0)
        )

    cases = col("cases")
    weekly_features = materialize(
        measures.county_days(spark, location)
        .withColumn("day", datediff("date", lit(anchor_week_end)))
        .filter(weekday("date") == anchor_week_end.weekday())
        .select(
            "fips",
            format_geoid("fips").alias("geoid"),
            col("date").alias("origin_date"),
            (cases - get_cases_at(-1)).alias("rise"),
            (get_cases_at(1) - cases).alias("next_rise"),
            (get_cases_at(-1) - get_cases_at(-2)).alias("previous_rise"),
            ((cases - get_cases_at(-3)) / 3).alias("mean_rise"),
        )
        .filter(col("rise").isNotNull())
        .withColumns(
            {
                "last_week": clip_at_zero(col("rise")),
                "actual": clip_at_zero(col("next_rise")),
            }
        )
        .withColumns(
            {"level": log1p("last_week"), "noise": F.pow(col("last_week") + 1.0, -0.5)}
        )
        .withColumns(
            {
                "growth": compute_log_growth("previous_rise"),
                "long_growth": compute_log_growth("mean_rise"),
            }
        )
        .withColumns(
            {
                "noisy_growth": col("noise") * col("growth"),
                "noisy_long_growth": col("noise") * col("long_growth"),
                "state": extract_state_fips("geoid"),
            }
        )
    )
    state_trends = weekly_features.groupBy("state", "origin_date").agg(
        avg("growth").alias("state_growth")
    )
    return lookup_join(weekly_features, state_trends, ["state", "origin_date"])


def _clip(value: Column, bound: float) -> Column:
    return when(value > bound, bound).when(value < -bound, -bound).otherwise(value)
