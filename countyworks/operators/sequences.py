"""Order-dependent operations that never send all rows of a skewed key to a single task.

Non-skewed keys use one shuffle and a standard window. Skewed keys are split into equal-sized range
partitions. The window runs within each range, and a second window over one summary row per range
computes the state to carry across range boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    get,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    timestamp_micros,
    unix_micros,
    xxhash64,
)

from countyworks.functions.dates import MICROS_PER_SECOND
from countyworks.operators.frames import union_by_name
from countyworks.operators.grouping import max_row_per_key
from countyworks.operators.joins import lookup_join
from countyworks.operators.skew import range_partition, split_skewed_keys

_RANGE_KEYS = ["_key", "_range"]


def time_range_filter(
    df: DataFrame, time_col: str, seconds_before: int = 0, seconds_after: int = 0
) -> Column:
    """Build a filter on ``time_col`` for the time range of ``df``, with literal bounds to allow predicate pushdown."""
    min_micros, max_micros = df.agg(
        unix_micros(F.min(time_col)), unix_micros(F.max(time_col))
    ).first()
    if min_micros is None:
        return lit(False)
    bounds = (
        min_micros - seconds_before * MICROS_PER_SECOND,
        max_micros + seconds_after * MICROS_PER_SECOND,
    )
    return col(time_col).between(*(timestamp_micros(lit(bound)) for bound in bounds))


def start_time_filter(df: DataFrame, time_col: str) -> Column:
    """Build a filter like ``time_range_filter``, but with no upper bound."""
    return col(time_col) >= timestamp_micros(
        lit(df.agg(unix_micros(F.min(time_col))).first()[0]).cast("bigint")
    )


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the given columns plus ``previous``: the ``order_by`` and ``value_cols`` of the key's preceding row, if any.

    Rows that tie on the keys and ``order_by`` are deduplicated, keeping the one with the greatest values.
    """
    row_struct = struct(*order_by, *value_cols)

    def add_lag(subset: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        return subset.withColumn(
            "previous",
            lag(row_struct).over(
                Window.partitionBy(*partition_cols).orderBy(*order_by)
            ),
        )

    non_skewed, ranges = _deduplicate_ties(df, keys, order_by, value_cols)
    result = add_lag(non_skewed, keys)
    if ranges is None:
        return result
    boundaries = ranges.groupBy(_RANGE_KEYS).agg(
        lag(F.max(row_struct)).over(_cross_range_window()).alias("_before")
    )
    skewed_result = (
        add_lag(ranges, _RANGE_KEYS)
        .join(boundaries, _RANGE_KEYS)
        .withColumn("previous", coalesce("previous", "_before"))
    )
    return result.unionByName(skewed_result.select(result.columns))


def collapse_runs(
    df: DataFrame, keys: Sequence[str], time_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Collapse each key's consecutive rows with equal ``value_cols`` into one row per run, using null-safe equality.

    Rows with the same key and time are deduplicated, keeping the one with the greatest values. Returns the keys,
    the values, ``run_start``, ``run_length``, ``run_end`` (the next run's start, if any) and a 1-based ``run_no``.
    """
    state = struct(*value_cols)

    def compute_runs(subset: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        time_window = Window.partitionBy(*partition_cols).orderBy("run_start")
        unbounded_window = time_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return (
            subset.withColumnRenamed(time_col, "run_start")
            .withColumns(
                {
                    "_position": row_number().over(time_window),
                    "_beyond": count("*").over(unbounded_window) + 1,
                    "_repeats": state.eqNullSafe(lag(state).over(time_window)),
                }
            )
            .filter("NOT _repeats")
            .withColumns(
                {
                    "run_length": coalesce(
                        lead("_position").over(time_window), "_beyond"
                    )
                    - col("_position"),
                    "run_end": lead("run_start").over(time_window),
                    "run_no": row_number().over(time_window).cast("bigint"),
                }
            )
        )

    non_skewed, ranges = _deduplicate_ties(df, keys, [time_col], value_cols)
    result = compute_runs(non_skewed, keys).select(
        *keys, *value_cols, "run_start", "run_length", "run_end", "run_no"
    )
    if ranges is None:
        return result

    partial_runs = compute_runs(ranges, _RANGE_KEYS)
    continues_previous_run = min_by(state, "run_start").eqNullSafe(
        lag(max_by(state, "run_start")).over(_cross_range_window())
    )
    boundaries = (
        partial_runs.groupBy(_RANGE_KEYS)
        .agg(
            count("*").alias("_n_pieces"),
            continues_previous_run.cast("int").alias("_n_continued"),
            lead(F.min("run_start")).over(_cross_range_window()).alias("_next_start"),
        )
        .withColumn(
            "_n_runs",
            F.sum(col("_n_pieces") - col("_n_continued")).over(_cross_range_window()),
        )
    )
    skewed_result = (
        partial_runs.join(boundaries, _RANGE_KEYS)
        .groupBy(
            *keys,
            *value_cols,
            (col("_n_runs") - col("_n_pieces") + col("run_no")).alias("run_no"),
        )
        .agg(
            F.min("run_start").alias("run_start"),
            F.sum("run_length").alias("run_length"),
            max_by(coalesce("run_end", "_next_start"), "run_start").alias("run_end"),
        )
    )
    return result.unionByName(skewed_result)


def add_global_row_number(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    *,
    probe_time: str,
    event_order: Sequence[str],
    forward: bool = False,
) -> DataFrame:
    """As-of join each probe to its key's latest event at or before ``probe_time``, with nulls if there is none.

    ``event_order`` lists the event time column followed by tie-breakers; these columns are added to the output.
    With ``forward``, the match is the earliest event at or after the probe instead. To avoid a range join,
    probes and events are unioned into one timeline and the nearest event is filled in with a window function.
    """
    nearest_agg, direction = (F.min, desc) if forward else (F.max, asc)
    is_probe = col("_event").isNull()
    timeline = union_by_name(
        [
            probes.withColumn("_time", col(probe_time)),
            events.select(
                *keys,
                col(event_order[0]).alias("_time"),
                struct(*event_order).alias("_event"),
            ),
        ]
    )

    def nearest_event(partition_cols: Sequence[str]) -> Column:
        return nearest_agg("_event").over(
            Window.partitionBy(*partition_cols).orderBy(direction("_time"))
        )

    def attach_match(subset: DataFrame, match: Column) -> DataFrame:
        return (
            subset.withColumn("_match", match)
            .filter(is_probe)
            .select(*probes.columns, "_match.*")
        )

    non_skewed, skewed = split_skewed_keys(timeline, keys)
    result = attach_match(non_skewed, nearest_event(keys))
    if skewed is None:
        return result
    # Events sort before probes at the same timestamp. The hash spreads large groups of tied probes across ranges.
    ranges = _range_partition_by_key(
        skewed, keys, [direction("_time"), is_probe, xxhash64(*timeline.columns)]
    )
    preceding_window = _cross_range_window().rowsBetween(Window.unboundedPreceding, -1)
    boundaries = ranges.groupBy(_RANGE_KEYS).agg(
        nearest_agg(nearest_agg("_event")).over(preceding_window).alias("_before")
    )
    return result.unionByName(
        attach_match(
            ranges.join(boundaries, _RANGE_KEYS),
            coalesce(nearest_event(_RANGE_KEYS), "_before"),
        )
    )


def number_globally(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> tuple[DataFrame, int]:
    """Add a 0-based global row number in the given order, and return the result with the row count.

    Rows are range-partitioned and numbered within each partition. Only one count per partition is collected.
    """
    ranges = range_partition(df, order_by)
    range_stats = sorted(
        ranges.groupBy("_range").agg(F.min("_serial"), count("*")).collect()
    )
    starts = [0, *accumulate(size for _, _, size in range_stats)]
    offsets = {
        index: start - min_serial
        for (index, min_serial, _), start in zip(range_stats, starts)
    }
    offset_array = lit(
        [offsets.get(index, 0) for index in range(max(offsets, default=0) + 1)]
    )
    numbered = ranges.withColumn(
        output_col, col("_serial") + get(offset_array, "_range")
    )
    return numbered.drop("_range", "_serial"), starts[-1]


def percent_ranks(
    df: DataFrame, key: str, value_col: str, output_col: str
) -> DataFrame:
    """Add the percent rank of ``value_col`` within each key, for non-null keys and values."""
    numbered, _ = number_globally(
        df, list(dict.fromkeys([key, value_col, *df.columns])), "_position"
    )
    first_positions = numbered.groupBy(key, value_col).agg(
        F.min("_position").alias("_first")
    )
    key_stats = numbered.groupBy(key).agg(
        F.min("_position").alias("_start"), count("*").alias("_size")
    )
    percent_rank = (col("_first") - col("_start")) / greatest(col("_size") - 1, lit(1))
    return lookup_join(
        numbered, lookup_join(first_positions, key_stats, [key]), [key, value_col]
    ).select(*df.columns, percent_rank.alias(output_col))


def _deduplicate_ties(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
) -> tuple[DataFrame, DataFrame | None]:
    """Deduplicate on ``keys`` and ``order_by``. Return non-skewed rows partitioned by key, and any skewed rows by range."""

    def deduplicate(subset: DataFrame) -> DataFrame:
        return (
            max_row_per_key(subset, [*keys, *order_by], value_cols)
            if value_cols
            else subset.distinct()
        )

    non_skewed, skewed = split_skewed_keys(
        df.select(*keys, *order_by, *value_cols), keys
    )
    ranges = (
        None
        if skewed is None
        else _range_partition_by_key(deduplicate(skewed), keys, order_by)
    )
    return deduplicate(non_skewed.repartition(*keys)), ranges


def _range_partition_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition by key and order, adding a ``_key`` struct so that joins are null-safe like window partitions."""
    return range_partition(df, [*keys, *order_by]).withColumn("_key", struct(*keys))


def _cross_range_window() -> WindowSpec:
    return Window.partitionBy("_key").orderBy("_range")
