"""Count, mean and standard deviation expressions, including mergeable partial aggregates.

Nulls are ignored. NaN propagates to the mean and standard deviation. Identical values have a standard deviation of
exactly zero, whereas Spark's built-in merging of partial aggregates introduces a rounding error.
"""

from collections.abc import Mapping

# Rebuilds the ``moments`` struct from the output columns of ``describe`` or ``pooled_stats``.
MOMENTS_FROM_STATS = (
    "named_struct('n', n, 'mean', avg, 'm2', coalesce(stdev * stdev * (n - 1), 0D))"
)


def _all_equal(value: str) -> str:
    return f"max({value}) - min({value}) = 0"


def sample_stdev(value: str) -> str:
    """Build the sample standard deviation aggregate (divisor n - 1), which is null for fewer than two values."""
    return f"if(count({value}) > 1 AND {_all_equal(value)}, 0D, stddev_samp({value}))"


def describe(value: str) -> dict[str, str]:
    """Build the ``n``, ``avg`` and ``stdev`` aggregates."""
    return {
        "n": f"count({value})",
        "avg": f"avg({value})",
        "stdev": sample_stdev(value),
    }


def moments(value: str) -> str:
    """Aggregate values into a struct of count, mean and sum of squared deviations, for use with ``pooled_stats``."""
    is_constant = _all_equal(value)
    return (
        f"named_struct('n', count({value}), 'mean', if({is_constant}, min({value}), avg({value})), "
        f"'m2', if({is_constant}, 0D, var_pop({value}) * count({value})))"
    )


def repeated_value_moments(value: str, count: str = "1") -> str:
    """Build the ``moments`` struct for a single value repeated ``count`` times."""
    return f"named_struct('n', bigint({count}), 'mean', {value}, 'm2', 0D)"


def stats_from_moments(moments_col: str) -> dict[str, str]:
    """Derive ``n``, ``avg`` and ``stdev`` from a single ``moments`` struct."""
    return {
        "n": f"{moments_col}.n",
        "avg": f"{moments_col}.mean",
        "stdev": f"sqrt(try_divide({moments_col}.m2, {moments_col}.n - 1))",
    }


def pooled_stats(moments_col: str) -> dict[str, str]:
    """Build aggregates that merge a column of ``moments`` structs into an overall ``n``, ``avg`` and ``stdev``."""
    return stats_from_pooling_sums(pooling_sums(moments_col))


def pooling_sums(moments_col: str) -> dict[str, str]:
    """Return the individual aggregates underlying ``pooled_stats``, for use as window functions."""
    n = f"{moments_col}.n"
    mean = f"{moments_col}.mean"
    return {
        "n_values": f"sum({n})",
        "n_parts": f"count({mean})",
        "total": f"sum({n} * {mean})",
        "m2_within": f"sum({moments_col}.m2)",
        "total_by_mean": f"covar_pop({n} * {mean}, {mean})",
        "n_by_mean": f"covar_pop({n}, {mean})",
        "least_mean": f"min({mean})",
        "greatest_mean": f"max({mean})",
    }


def stats_from_pooling_sums(sums: Mapping[str, str]) -> dict[str, str]:
    """Derive ``n``, ``avg`` and ``stdev``, given an expression or column for each ``pooling_sums`` key.

    The between-group sum of squares, sum(n * (mean - avg)^2), is computed from covariances. This takes a single pass,
    like the naive sum-of-squares formula, but avoids precision loss when values are large and close together.
    """
    n = sums["n_values"]
    avg = f"try_divide({sums['total']}, {n})"
    m2_between = f"greatest({sums['n_parts']} * ({sums['total_by_mean']} - {avg} * {sums['n_by_mean']}), 0D)"
    m2 = f"{sums['m2_within']} + if({sums['greatest_mean']} - {sums['least_mean']} = 0, 0D, {m2_between})"
    return {
        "n": n,
        "avg": avg,
        "stdev": f"if({n} > 1, sqrt(try_divide({m2}, {n} - 1)), NULL)",
    }
