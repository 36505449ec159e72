"""Clustering and regression models on county population, income, poverty and demographic features."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, lit, log, stddev_pop

from countyworks.functions.numbers import per_100k
from countyworks.operators.regression import fit_least_squares
from countyworks.plans import measures
from countyworks.scratch import materialize

FEATURES = ("log_population", "log_income", "poverty_rate", "white_share")


def county_features(spark: SparkSession, location: str) -> DataFrame:
    """Return ``geoid``, ``pop_total`` and the feature columns for counties with valid population and income data."""
    population = measures.latest_population(
        spark, location, "pop_total", "pop_whi_only_nonhis"
    )
    valid_income = measures.income_loads(spark, location).filter(
        "saemhi_pt > 0 AND saepovrtall_pt IS NOT NULL"
    )
    return (
        population.filter("pop_total > 0 AND pop_whi_only_nonhis >= 0")
        .join(
            measures.get_latest_estimates(valid_income, "saemhi_pt", "saepovrtall_pt"),
            "geoid",
        )
        .select(
            "geoid",
            "pop_total",
            log("pop_total").alias("log_population"),
            log("saemhi_pt").alias("log_income"),
            col("saepovrtall_pt").alias("poverty_rate"),
            (col("pop_whi_only_nonhis") / col("pop_total")).alias("white_share"),
        )
    )


def county_peer_groups(
    spark: SparkSession, location: str, n_groups: int = 8, seed: int = 0
) -> DataFrame:
    """Cluster counties with k-means on standardized features, so that outcomes can be compared among peers."""
    counties = materialize(county_features(spark, location))
    means, stddevs = counties.agg(
        array(*map(avg, FEATURES)), array(*map(stddev_pop, FEATURES))
    ).first()
    scaled = [
        (col(name) - mean) / stddev
        for name, mean, stddev in zip(FEATURES, means, stddevs)
        if stddev
    ]
    if not scaled:
        return counties.select("geoid", lit(0).alias("peer_group"))
    feature_vectors = counties.select(
        "geoid", array_to_vector(array(*scaled)).alias("features")
    )
    model = KMeans(
        k=n_groups, seed=seed, maxIter=100, tol=0.01, predictionCol="peer_group"
    ).fit(feature_vectors)
    return model.transform(feature_vectors).drop("features")


def mortality_regression(spark: SparkSession, location: str) -> DataFrame:
    """Return each county's observed death rate and the rate predicted by a linear regression on its features."""
    counties = county_features(spark, location).join(
        measures.covid_deaths(spark, location), "geoid"
    )
    observed = materialize(
        counties.withColumn("observed_per_100k", per_100k("deaths", "pop_total"))
    )
    model = fit_least_squares(observed, FEATURES, "observed_per_100k")
    return observed.select(
        "geoid", "observed_per_100k", model.predict().alias("expected_per_100k")
    )
