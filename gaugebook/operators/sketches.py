"""Approximate aggregations based on fixed-size sketches, and row sampling."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gaugebook.functions.quoting import literal, literals
from gaugebook.operators.grouping import aggregate, to_select_exprs
from gaugebook.operators.readings import HAS_STATION_MONTH

# 2^14 one-byte registers give distinct counts with a standard error of 0.8%.
HLL_BITS = 14
# Table-wide sketches are first merged in this many tasks, so that no task has to merge one sketch per input split.
MERGE_BUCKETS = 256

_MERGE_BUCKET_EXPR = f"spark_partition_id() % {MERGE_BUCKETS} AS lane"


def estimate_monthly_quantiles(
    readings: DataFrame, probabilities: Mapping[str, float], rank_error: float
) -> DataFrame:
    """Estimate the quantiles at ``probabilities`` per month across all stations, to within ``rank_error``."""
    estimates = f"percentile_approx(value, array({literals(probabilities.values())}), {math.ceil(1 / rank_error)})"
    return aggregate(
        readings,
        ["year", "month"],
        n="count(*)",
        **{name: f"{estimates}[{i}]" for i, name in enumerate(probabilities)},
    )


def build_monthly_station_sketches(observations: DataFrame) -> DataFrame:
    """Compute the row count and a HyperLogLog ``sketch`` of the station ids per month."""
    return aggregate(
        observations.where(HAS_STATION_MONTH),
        ["obs_year AS year", "obs_month AS month"],
        n_rows="count(*)",
        sketch=f"hll_sketch_agg(xxhash64(station_id), {HLL_BITS})",
    )


def estimate_station_counts(sketches: DataFrame) -> DataFrame:
    """Roll up ``build_monthly_station_sketches`` output into monthly, yearly and overall row and station counts."""
    aggregates = {
        "level": "CASE grouping_id() WHEN 0 THEN 'month' WHEN 1 THEN 'year' ELSE 'all' END",
        "n_rows": "sum(n_rows)",
        "n_stations": _distinct_estimate("sketch"),
    }
    rollup_df = sketches.rollup("year", "month").agg(
        *map(expr, to_select_exprs(aggregates))
    )
    return rollup_df.where("n_rows > 0").select(
        "level", "year", "month", "n_rows", "n_stations"
    )


def estimate_aux_group_counts(
    observations: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Estimate the number of distinct (year, station, value) combinations for each of ``columns``."""
    # xxhash64 skips nulls, so each key column is followed by a null indicator.
    keyed = observations.selectExpr(
        *columns,
        _MERGE_BUCKET_EXPR,
        "xxhash64(obs_year, obs_year IS NULL, station_id, station_id IS NULL) AS station_year",
    )
    sketches = {
        name: f"hll_sketch_agg(xxhash64(station_year, {name}, {name} IS NULL), {HLL_BITS})"
        for name in columns
    }
    partial_sketches = aggregate(keyed, ["lane"], **sketches)
    estimates = aggregate(
        partial_sketches, [], **{name: _distinct_estimate(name) for name in columns}
    )
    pairs = ", ".join(f"{literal(name)}, {name}" for name in columns)
    return estimates.selectExpr(
        f"stack({len(columns)}, {pairs}) AS (aux_column, n_groups)"
    )


def find_frequent_words(words: DataFrame, min_support: float) -> DataFrame:
    """Return every word with a relative frequency of at least ``min_support``, and none below half of that.

    A frequent-items sketch with m slots overcounts by at most 3.5 / m of the total. The sketch is sized to keep that
    error below a quarter of ``min_support``, and the threshold is midway between the two bounds.
    """
    n_tracked = math.ceil(0.75 * 3.5 / (min_support / 4))
    partial_sketches = aggregate(
        words.selectExpr("word", _MERGE_BUCKET_EXPR),
        ["lane"],
        n="count(*)",
        sketch=f"approx_top_k_accumulate(word, {n_tracked})",
    )
    # Spark cannot combine zero sketches. Unlike a global aggregate, this grouped one returns no row on empty input.
    merged = aggregate(
        partial_sketches,
        ["n > 0 AS has_words"],
        total="sum(n)",
        sketch=f"approx_top_k_combine(sketch, {n_tracked})",
    )
    candidates = merged.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {n_tracked})) AS (word, cnt)", "total"
    )
    return candidates.where(f"cnt >= {literal(0.75 * min_support)} * total")


def sample_rows(parquet_df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample each row of a Parquet table independently with probability ``fraction``.

    Sampling hashes each row with its file name and row index. Unlike ``DataFrame.sample``, this does not depend on how
    the cluster splits the files, and unlike a content-only hash it samples duplicate rows independently.
    """
    if not 0 < fraction <= 1:
        raise ValueError("The fraction must be above 0 and at most 1")
    row_hash = f"xxhash64({seed:d}, _metadata.file_name, _metadata.row_index, {', '.join(parquet_df.columns)})"
    return parquet_df.where(
        f"shiftrightunsigned({row_hash}, 11) < {round(fraction * 2**53)}"
    )


def _distinct_estimate(sketch: str) -> str:
    # An unmerged sketch's estimate depends on input order; a union with itself makes it order-independent.
    return f"hll_sketch_estimate(hll_union(hll_union_agg({sketch}), hll_union_agg({sketch})))"
