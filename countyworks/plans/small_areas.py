"""Estimates for the death counts and race shares that are not published for small counties.

Excluding those counties biases every state-level metric towards urban areas. Published values pass through
unchanged; suppressed and missing values are imputed with a point estimate and a 90% interval.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    exp,
    explode,
    greatest,
    isnull,
    least,
    lit,
    log,
    sqrt,
    transform,
    try_divide,
    unix_date,
    when,
    zip_with,
)

from countyworks.concurrency import map_concurrently
from countyworks.functions.numbers import positive_or_null
from countyworks.operators.graphs import symmetrize_edges
from countyworks.operators.joins import lookup_join
from countyworks.operators.regression import fit_least_squares
from countyworks.plans import measures
from countyworks.plans.equity import (
    GROUP_COUNTS,
    GROUP_SHARES,
    unpivot_race_groups,
    death_releases,
    aggregate_state_rates,
)
from countyworks.scratch import materialize

# The publisher suppresses exactly these counts.
WITHHELD_COUNTS = range(1, 10)

_TAIL_PROBABILITY = 0.05
_TAIL_Z_SCORE = 1.645
# Shrink the neighbors' mean residual by adding this many pseudo-neighbors with a residual of zero.
_PRIOR_NEIGHBOR_COUNT = 3
# Overdispersion: regardless of its death count, a county's shares vary around the expected ones like a sample this size.
_MIX_CONCENTRATION = 50
# Shares are published to three decimals, so this bounds the rounding error in the remainder after four of them.
_SHARE_PRECISION = 0.0025


def estimate_withheld_shares(spark: SparkSession, location: str) -> DataFrame:
    """Estimate COVID-19 deaths and each race group's share of them, for every populated county and release.

    ``deaths_basis`` indicates whether the count was ``published``, ``withheld`` (so it is 1 to 9), or the county
    was ``absent`` from the release. Counts are imputed from a regression of the log death rate, adjusted by the
    residuals of neighboring counties. The remainder after the published shares is allocated to the suppressed
    groups, in proportion to each group's population and national relative risk.
    """
    grid = materialize(_build_county_release_grid(spark, location))
    death_estimates = _with_death_estimates(
        _with_expected_deaths(grid, measures.read_borders(spark, location))
    )
    return _with_share_estimates(
        unpivot_race_groups(death_estimates), _compute_relative_risks(grid)
    ).select(
        "geoid",
        "state_fips_code",
        "data_as_of",
        "deaths_basis",
        "deaths",
        "deaths_low",
        "deaths_high",
        "race_group",
        "people",
        "share_is_estimated",
        "death_share",
        "share_low",
        "share_high",
    )


def completed_state_death_rates(spark: SparkSession, location: str) -> DataFrame:
    """Compute death rates per state, release and race group over all counties, imputing unpublished values."""
    return aggregate_state_rates(estimate_withheld_shares(spark, location))


def _build_county_release_grid(spark: SparkSession, location: str) -> DataFrame:
    """Build one row per populated county and release date, with the published values and regression features."""
    releases = materialize(
        death_releases(spark, location).withColumn("is_listed", lit(True))
    )
    release_dates = [
        release_date
        for (release_date,) in releases.select("data_as_of").distinct().collect()
    ]
    poverty_estimates = measures.income_loads(spark, location).filter(
        col("saepovrtall_pt").isNotNull()
    )
    # Fit suppressed counts at the midpoint of their range; excluding them would bias small counties upward.
    filled_deaths = coalesce(
        "deaths", when(col("is_listed"), sum(WITHHELD_COUNTS) / len(WITHHELD_COUNTS))
    )
    return (
        measures.latest_population(spark, location, "pop_total", *GROUP_COUNTS)
        .filter("pop_total > 0")
        .join(
            measures.get_latest_estimates(poverty_estimates, "saepovrtall_pt"),
            "geoid",
            "left",
        )
        .withColumn("data_as_of", explode(lit(release_dates).cast("array<date>")))
        .join(releases, ["geoid", "data_as_of"], "left")
        .withColumns(
            {
                "log_rate": log((filled_deaths + 0.5) / col("pop_total")),
                "day": unix_date("data_as_of"),
                "poverty": coalesce("saepovrtall_pt", lit(0.0)),
                "lacks_poverty": isnull("saepovrtall_pt").cast("int"),
                "white_share": least(
                    greatest("pop_whi_only_nonhis", lit(0)) / col("pop_total"), lit(1.0)
                ),
                "log_mortality": log(
                    positive_or_null("total_deaths") / col("pop_total")
                ),
            }
        )
    )


def _with_expected_deaths(grid: DataFrame, borders: DataFrame) -> DataFrame:
    """Add ``log_mean`` and ``log_variance``, the predicted mean and variance of ``log(deaths + 0.5)``."""
    base_features = ["day", "poverty", "lacks_poverty", "white_share"]
    feature_sets = [base_features, [*base_features, "log_mortality"]]
    base_model, full_model = map_concurrently(
        grid.sparkSession,
        lambda cols: fit_least_squares(grid, cols, "log_rate"),
        feature_sets,
    )
    has_mortality = col("log_mortality").isNotNull()
    fitted = when(has_mortality, full_model.predict()).when(
        lit(base_model.n_rows > 0), base_model.predict()
    )
    model_variance = when(has_mortality, full_model.residual_variance).otherwise(
        base_model.residual_variance
    )

    residuals = grid.select(
        col("geoid").alias("a"),
        "data_as_of",
        (col("log_rate") - fitted).alias("residual"),
    )
    local_effects = (
        lookup_join(symmetrize_edges(borders), residuals.dropna(), ["a"])
        .groupBy(col("b").alias("geoid"), "data_as_of")
        .agg(
            (F.sum("residual") / (F.count("*") + _PRIOR_NEIGHBOR_COUNT)).alias(
                "local_effect"
            )
        )
    )
    return (
        grid.join(local_effects, ["geoid", "data_as_of"], "left")
        .withColumn(
            "log_mean", log("pop_total") + fitted + coalesce("local_effect", lit(0.0))
        )
        .withColumn("log_variance", model_variance + 1 / (exp("log_mean") + 1))
    )


def _with_death_estimates(grid: DataFrame) -> DataFrame:
    def predict_count(z_score: float) -> Column:
        return (
            greatest(exp(col("log_mean") + z_score * sqrt("log_variance")), lit(0.5))
            - 0.5
        )

    def likelihood(count: Column) -> Column:
        deviation = log(count + 0.5) - col("log_mean")
        # Clamp the exponent so the nine likelihoods don't all underflow to zero when the prediction is far higher.
        return exp(
            greatest(-deviation * deviation / (2 * col("log_variance")), lit(-500.0))
        ) / (count + 0.5)

    def sum_array(values: Column | str) -> Column:
        return aggregate(values, lit(0.0), lambda acc, x: acc + x)

    counts = lit(list(WITHHELD_COUNTS))

    def withheld_quantile(probability: float) -> Column:
        return F.filter(
            counts,
            lambda _, i: sum_array(F.slice("odds", 1, i + 1))
            >= probability * sum_array("odds"),
        )[0]

    def impute_deaths(if_withheld: Column, if_absent: Column) -> Column:
        return coalesce(
            "deaths",
            when(col("is_listed"), if_withheld).when(
                col("log_mean").isNotNull(), if_absent
            ),
        )

    withheld_mean = sum_array(
        zip_with(counts, "odds", lambda count, weight: count * weight)
    ) / sum_array("odds")
    basis = (
        when(col("deaths").isNotNull(), "published")
        .when(col("is_listed"), "withheld")
        .otherwise("absent")
    )
    return grid.withColumn(
        "odds", when(basis == "withheld", transform(counts, likelihood))
    ).withColumns(
        {
            "deaths_basis": basis,
            "deaths_low": impute_deaths(
                least(withheld_quantile(_TAIL_PROBABILITY), withheld_mean),
                predict_count(-_TAIL_Z_SCORE),
            ),
            "deaths_high": impute_deaths(
                greatest(withheld_quantile(1 - _TAIL_PROBABILITY), withheld_mean),
                predict_count(_TAIL_Z_SCORE),
            ),
            "deaths": impute_deaths(withheld_mean, predict_count(0.0)),
        }
    )


def _compute_relative_risks(grid: DataFrame) -> dict[str, float]:
    """Return each group's ratio of observed to population-expected deaths, using rows with all shares published."""
    expected_share = col("people") / col("pop_total")
    risk = try_divide(
        F.sum(col("deaths") * col("death_share")), F.sum(col("deaths") * expected_share)
    )
    groups = unpivot_race_groups(grid.dropna(subset=["deaths", *GROUP_SHARES])).filter(
        "people >= 0"
    )
    return {
        group: value
        for group, value in groups.groupBy("race_group")
        .agg(positive_or_null(risk))
        .collect()
        if value
    }


def _with_share_estimates(groups: DataFrame, risks: dict[str, float]) -> DataFrame:
    release_window = Window.partitionBy("geoid", "data_as_of")
    is_withheld = col("death_share").isNull()
    risk = coalesce(
        *(when(col("race_group") == group, value) for group, value in risks.items()),
        lit(1.0),
    )
    weight = when(is_withheld, (greatest("people", lit(0)) + 0.5) * risk)

    remaining_share = col("left_over")
    proportion = col("part")
    variance_factor = (
        1 / (remaining_share * greatest("deaths", lit(0.0)) + 1)
        + 1 / _MIX_CONCENTRATION
    )
    margin = _TAIL_Z_SCORE * sqrt(proportion * (1 - proportion) * variance_factor)
    lower_bound = greatest(
        remaining_share * (proportion - margin) - _SHARE_PRECISION, lit(0.0)
    )
    upper_bound = least(
        remaining_share * least(proportion + margin, lit(1.0)) + _SHARE_PRECISION,
        lit(1.0),
    )
    return groups.withColumns(
        {
            "left_over": greatest(
                1 - F.sum(coalesce("death_share", lit(0.0))).over(release_window),
                lit(0.0),
            ),
            "part": weight / F.sum(weight).over(release_window),
        }
    ).withColumns(
        {
            "share_is_estimated": is_withheld,
            "share_low": coalesce("death_share", lower_bound),
            "share_high": coalesce("death_share", upper_bound),
            "death_share": coalesce("death_share", remaining_share * proportion),
        }
    )
