"""Validate model outputs and approximate aggregates against held-out values or exact results."""

import math
from datetime import date

import numpy as np
import pytest

from countyworks.plans import (
    county_models,
    equity,
    feed_summaries,
    forecasts,
    small_areas,
    surveillance,
)
from countyworks.plans.measures_sql import WITH_MEASURES
from tests.support.compare import assert_same_rows, tuples
from tests.support.tables import at, read_rows, run_sql

FEATURES_SQL = f"""{WITH_MEASURES},
income AS (
    SELECT DISTINCT ON (geoid) * FROM income_loads WHERE saemhi_pt > 0 AND saepovrtall_pt IS NOT NULL
    ORDER BY year DESC, ingestion_time DESC)
SELECT geoid, ln(pop_total) AS a, ln(saemhi_pt) AS b, saepovrtall_pt AS c, pop_whi_only_nonhis / pop_total AS d,
       1e5 * deaths / pop_total AS observed
FROM latest_population JOIN income USING (geoid) LEFT JOIN county_deaths USING (geoid)
WHERE pop_total > 0 AND pop_whi_only_nonhis >= 0
"""
ORIGIN_WEEKS_SQL = f"""{WITH_MEASURES},
weeks AS (
    SELECT now.fips, now.geoid, now.date AS origin_date, now.cases - earlier.cases AS rise,
           later.cases - now.cases AS next_rise
    FROM county_days now JOIN county_days earlier ON earlier.fips = now.fips AND earlier.date = now.date - 7
    LEFT JOIN county_days later ON later.fips = now.fips AND later.date = now.date + 7
    WHERE now.date - DATE '2020-09-27' IN (0, 7, 14, 21))
"""


@pytest.fixture
def large_location(data_root) -> str:
    return str(data_root / "sf0.01")


def test_regression_matches_least_squares_fit(spark, location):
    counties = run_sql(location, FEATURES_SQL).to_pandas().dropna()
    design_matrix = np.column_stack([np.ones(len(counties)), counties[list("abcd")]])
    fitted = design_matrix @ np.linalg.lstsq(design_matrix, counties.observed)[0]
    expected = list(zip(counties.geoid, counties.observed, fitted.tolist()))
    assert_same_rows(county_models.mortality_regression(spark, location), expected)


def test_peer_groups_have_low_within_cluster_variance(spark, location):
    groups = county_models.county_peer_groups(spark, location).toPandas()
    counties = (
        run_sql(location, FEATURES_SQL)
        .to_pandas()
        .merge(groups, how="outer", validate="1:1")
    )
    assert set(counties.peer_group) <= set(range(8))
    points = counties[list("abcd")].apply(
        lambda feature: (feature - feature.mean()) / feature.std(ddof=0)
    )
    assigned_sq_dist = np.sum(
        np.square(
            points - points.groupby(counties.peer_group).transform("mean")
        ).to_numpy(),
        axis=1,
    )
    centroids = points.groupby(counties.peer_group).mean().to_numpy()
    nearest_sq_dist = (
        np.square(points.to_numpy()[:, None] - centroids).sum(axis=2).min(axis=1)
    )
    assert assigned_sq_dist.sum() <= 0.4 * points.size
    assert np.mean(assigned_sq_dist <= nearest_sq_dist + 1e-12) >= 0.95


@pytest.mark.parametrize("n_counties", [1, 3])
def test_models_handle_constant_features_and_few_counties(spark, tables, n_counties):
    codes = range(1, n_counties + 1)
    metadata = {"ingestion_time": at()}
    pop_defaults = {"state_fips_code": "01", "pop_whi_only_nonhis": 0, **metadata}
    location = tables(
        population_history=[
            {"county_fips_code": f"00{code}", "pop_total": 10**code, **pop_defaults}
            for code in codes
        ],
        income_history=[
            {
                "geoid": f"0100{n}",
                "year": 1,
                "saemhi_pt": 7,
                "saepovrtall_pt": 0.1,
                **metadata,
            }
            for n in codes
        ],
        death_counts=[
            {"fips_code": 1000 + code, "covid_19_deaths": code * 10**code}
            for code in codes
        ],
    )
    fitted_df = county_models.mortality_regression(spark, location)
    assert_same_rows(
        fitted_df, [(f"0100{code}", 1e5 * code, 1e5 * code) for code in codes]
    )
    assert (
        len(
            set(tuples(county_models.county_peer_groups(spark, location), "peer_group"))
        )
        == n_counties
    )


def test_forecast_outperforms_naive_baseline(spark, location):
    result_df = forecasts.forecast_weekly_cases(spark, location)
    select_sql = "SELECT fips, origin_date, greatest(rise, 0) AS last_week, if(next_rise < 0, 0, next_rise) AS actual"
    assert_same_rows(
        result_df.drop("forecast"),
        run_sql(location, f"{ORIGIN_WEEKS_SQL} {select_sql} FROM weeks"),
    )
    backtest = result_df.toPandas()
    assert np.isfinite(backtest.forecast).all() and (backtest.forecast >= 0).all()
    log_cases = np.log1p(backtest[["last_week", "actual", "forecast"]].dropna())
    if len(log_cases) >= 500:
        assert (log_cases.forecast - log_cases.actual).abs().mean() <= 0.92 * (
            log_cases.last_week - log_cases.actual
        ).abs().mean()


def test_surge_risk_meets_auc_and_brier_score_thresholds(spark, location):
    result_df = forecasts.predict_case_surges(spark, location)
    select_sql = """
        SELECT fips, origin_date, 1e5 * rise / population AS per_100k, 1e5 * next_rise / population >= 250 AS surged
        FROM weeks JOIN populations USING (geoid) WHERE per_100k < 250"""
    assert_same_rows(
        result_df.drop("risk"), run_sql(location, ORIGIN_WEEKS_SQL + select_sql)
    )
    backtest = result_df.toPandas()
    assert backtest.risk.between(0, 1).all()
    labeled = backtest.dropna().astype({"surged": bool})
    if len(labeled) >= 400:
        ranks = labeled.risk.rank()[labeled.surged]
        assert (ranks.mean() - (len(ranks) + 1) / 2) / (
            len(labeled) - len(ranks)
        ) >= 0.83
        assert np.square(
            labeled.risk - labeled.surged
        ).mean() <= 0.8 * labeled.surged.var(ddof=0)


@pytest.mark.parametrize(
    ("job", "score"),
    [
        (forecasts.forecast_weekly_cases, "forecast"),
        (forecasts.predict_case_surges, "risk"),
    ],
)
def test_forecasts_have_no_future_data_leakage(
    spark, small_location, tables, job, score
):
    origin = date(2020, 10, 4)
    truncated_location = tables(
        case_reports=[
            row
            for row in read_rows(small_location, "case_reports")
            if (row["date"] or origin) <= origin
        ],
        population_history=read_rows(small_location, "population_history"),
    )
    full, truncated = (
        dict(tuples(job(spark, source, origin, 1), "fips", score))
        for source in (small_location, truncated_location)
    )
    assert full and full == pytest.approx(truncated)


def test_suppressed_value_imputation_outperforms_population_baseline(
    spark, large_location, tables
):
    deaths = read_rows(large_location, "death_counts")
    masked_shares = dict.fromkeys(["non_hispanic_white", "non_hispanic_black"])
    location = tables(
        death_counts=[
            row | masked_shares if row["fips_code"] % 7 == 1 else row
            for row in deaths
            if (row["fips_code"] or 0) % 7
        ],
        **{
            name: read_rows(large_location, name)
            for name in ("population_history", "income_history")
        },
        county_neighbors=read_rows(large_location, "county_neighbors"),
    )
    truth, imputed = (
        small_areas.estimate_withheld_shares(spark, source).toPandas()
        for source in (large_location, location)
    )
    joined = imputed.merge(
        truth,
        on=["geoid", "data_as_of", "race_group", "people"],
        suffixes=("", "_true"),
    )
    joined = joined[joined.people >= 0]
    joined["total"] = joined.groupby(["geoid", "data_as_of"]).people.transform("sum")

    counts = joined[
        (joined.deaths_basis == "absent")
        & (joined.deaths_basis_true == "published")
        & (joined.deaths_true > 0)
    ]
    published = joined[joined.deaths_basis == "published"]
    baseline = counts.total * published.deaths.sum() / published.total.sum()
    errors = [
        np.abs(np.log(estimate / counts.deaths_true)).mean()
        for estimate in (counts.deaths, baseline)
    ]
    assert errors[0] < 0.8 * errors[1]
    assert (
        counts.deaths_true.between(counts.deaths_low, counts.deaths_high).mean() > 0.8
    )

    suppressed = joined[joined.share_is_estimated]
    sums = suppressed.groupby(["geoid", "data_as_of"])[
        ["death_share", "people"]
    ].transform("sum")
    shares = suppressed.assign(
        naive=sums.death_share * suppressed.people / sums.people
    )[~suppressed.share_is_estimated_true]
    errors = [
        (estimate - shares.death_share_true).abs().mean()
        for estimate in (shares.death_share, shares.naive)
    ]
    assert errors[0] < 0.6 * errors[1]
    assert (
        shares.death_share_true.between(shares.share_low, shares.share_high).mean()
        > 0.8
    )


def test_estimates_are_consistent_with_published_values(spark, location):
    result_df = small_areas.estimate_withheld_shares(spark, location)
    rows = result_df.toPandas()
    assert rows.deaths.between(rows.deaths_low, rows.deaths_high).all()
    assert rows.death_share.between(rows.share_low, rows.share_high).all()
    assert (
        rows[rows.deaths_basis == "withheld"][["deaths_low", "deaths_high"]]
        .stack()
        .between(1, 9)
        .all()
    )
    releases = rows.groupby(["geoid", "data_as_of"])
    assert (
        releases.death_share.sum()[releases.share_is_estimated.any()] > 1 - 1e-9
    ).all()

    columns = ["geoid", "data_as_of", "race_group", "death_share"]
    published_df = equity.death_disparities_by_race(spark, location).join(
        result_df, "geoid", "left_semi"
    )
    assert_same_rows(
        result_df.where("NOT share_is_estimated").select(columns),
        published_df.select(columns).dropna(),
    )

    completed = small_areas.completed_state_death_rates(spark, location).toPandas()
    assert completed.estimated_deaths.sum() == pytest.approx(
        (rows.deaths * rows.death_share)[rows.people > 0].sum()
    )


def test_reproduction_numbers_match_simulated_outbreak(spark, tables):
    rng = np.random.default_rng(3)
    weights = surveillance.serial_interval_weights()
    reports = []
    true_r_by_fips = {1000 + index: 0.9 + index / 100 for index in range(40)}
    for fips, true_r in true_r_by_fips.items():
        daily_cases = [50] * 14
        for _ in range(42):
            daily_cases.append(
                rng.poisson(
                    true_r
                    * sum(daily_cases[-lag] * weight for lag, weight in weights.items())
                )
            )
        for day, cases in enumerate(np.cumsum(daily_cases).tolist()):
            reports.append(
                {
                    "fips": fips,
                    "date": at(days=day).date(),
                    "cases": cases,
                    "ingestion_time": at(),
                }
            )
    weeks = (
        surveillance.reproduction_numbers(spark, tables(case_reports=reports))
        .where("is_reliable")
        .toPandas()
    )
    expected_r = weeks.fips.map(true_r_by_fips)
    assert len(weeks) == 5 * len(true_r_by_fips)
    assert (weeks.reproduction_number - expected_r).abs().mean() < 0.05
    assert expected_r.between(weeks.low, weeks.high).mean() > 0.9


def test_spikes_dips_corrections_and_gaps_are_repaired(spark, tables):
    reported_cases = [10, 12, 900, 14, 15, 0, 18, None, None, 30, 40, 41, 35, 35, 36]
    reports = [
        {
            "fips": 1001,
            "date": at(days=day).date(),
            "cases": cases,
            "ingestion_time": at(),
        }
        for day, cases in enumerate(reported_cases)
    ]
    series = tuples(
        surveillance.repaired_case_series(spark, tables(case_reports=reports))
    )
    assert [row[2] for row in series] == reported_cases
    assert [row[3] for row in series] == [
        10,
        12,
        14,
        14,
        14,
        15,
        18,
        22,
        26,
        30,
        35,
        35,
        35,
        35,
        36,
    ]


def test_coverage_estimates_are_close_to_exact_counts(spark, location):
    exact_sql = """
        SELECT date_trunc('week', ingestion_time)::DATE AS week, count(*), count(DISTINCT fips),
               count(DISTINCT (fips, date)), count(DISTINCT ingestion_time)
        FROM case_reports WHERE fips IS NOT NULL AND date IS NOT NULL GROUP BY ROLLUP (week)"""
    estimates = tuples(feed_summaries.approx_reporting_coverage(spark, location))
    for actual, expected in zip(
        estimates, tuples(run_sql(location, exact_sql)), strict=True
    ):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.03, abs=1)


def test_coverage_estimates_are_invariant_to_duplicates_and_row_order(
    spark, data_root, tmp_path
):
    location = str(data_root / "sf0.1")
    reports_df = spark.read.parquet(f"{location}/case_reports.parquet")
    reports_df.union(reports_df).repartition(5).write.parquet(
        f"{tmp_path}/case_reports.parquet"
    )
    original_df, duplicated_df = (
        feed_summaries.approx_reporting_coverage(spark, source)
        for source in (location, str(tmp_path))
    )
    assert tuples(original_df.drop("n_rows")) == tuples(duplicated_df.drop("n_rows"))


def test_quantile_rank_error_is_within_one_percent(spark, location):
    exact_sql = f"{WITH_MEASURES} SELECT date, list_sort(list(1e5 * cases / population)) FROM populated_days GROUP BY date"
    estimates = tuples(feed_summaries.approx_case_quantiles(spark, location))
    for (day, n, *quantiles), (expected_day, rates) in zip(
        estimates, tuples(run_sql(location, exact_sql)), strict=True
    ):
        assert (day, n, quantiles) == (expected_day, len(rates), sorted(quantiles))
        for level, value in zip((0.1, 0.5, 0.9, 0.99), quantiles):
            min_rank = max(math.floor((level - 0.01) * n), 1)
            max_rank = min(math.ceil((level + 0.01) * n), n)
            assert rates[min_rank - 1] <= value <= rates[max_rank - 1]
