"""Exact quantiles per group, for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from gaugebook.functions.quoting import literal
from gaugebook.operators.grouping import aggregate, to_select_exprs
from gaugebook.operators.ranking import add_running_total
from gaugebook.operators.skew import split_large_groups


def compute_exact_quantiles(
    readings: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute ``n`` and a linearly interpolated quantile of ``value`` for each entry of ``probabilities``, per group.

    Groups that fit in one task are sorted locally, which takes a third of the time of Spark's ``percentile``. Larger
    groups are ranked across tasks.
    """
    small_df, large_df = split_large_groups(readings, keys)
    sorted_values = aggregate(
        small_df, keys, n="count(*)", ordered="sort_array(collect_list(value))"
    )
    result = sorted_values.selectExpr(
        *keys,
        "n",
        *to_select_exprs(_interpolate_quantiles(probabilities, "ordered[{place}]")),
    )
    return (
        result
        if large_df is None
        else result.unionByName(
            _compute_quantiles_by_rank(large_df, keys, probabilities)
        )
    )


def _compute_quantiles_by_rank(
    readings: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    ranked = add_running_total(
        aggregate(readings, [*keys, "value"], times="count(*)"), keys, "value", "times"
    )
    # Include the slice in the join key so that a large group stays distributed across tasks.
    group_sizes = aggregate(ranked, [*keys, "slice"], size="sum(times)").selectExpr(
        *keys, "slice", f"sum(size) OVER (PARTITION BY {', '.join(keys)}) AS n"
    )
    quantiles = _interpolate_quantiles(
        probabilities,
        "max(if({place} >= total - times AND {place} < total, value, NULL))",
    )
    return aggregate(
        ranked.join(group_sizes, [*keys, "slice"]), [*keys, "n"], **quantiles
    )


def _interpolate_quantiles(
    probabilities: Mapping[str, float], value_template: str
) -> dict[str, str]:
    """Build quantile expressions over ``n`` values from a SQL template for the value at 0-based index ``{place}``."""

    def quantile_expr(probability: float) -> str:
        index = f"{literal(probability)} * (n - 1)"
        lower = value_template.format(place=f"floor({index})")
        upper = value_template.format(place=f"ceil({index})")
        return f"{lower} + ({index} - floor({index})) * ({upper} - {lower})"

    return {
        name: quantile_expr(probability) for name, probability in probabilities.items()
    }
