"""Row numbers and running totals over sequences that are too large for one window partition.

Each sequence is split into ordered slices that are processed independently. Only the slice totals are combined in a
single partition.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gaugebook.operators.grouping import aggregate
from gaugebook.operators.skew import LookupTable
from gaugebook.scratch import checkpoint


def _running_sum_expr(value: str, keys: Sequence[str], order_by: Sequence[str]) -> str:
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    return f"sum({value}) OVER ({partition_clause} ORDER BY {', '.join(order_by)} ROWS UNBOUNDED PRECEDING)"


def sort_into_range_partitions(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort all rows globally and add each row's range partition id as ``slice``."""
    return (
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .selectExpr("*", "spark_partition_id() AS slice")
    )


def add_row_numbers(
    df: DataFrame, keys: Sequence[str], slice_columns: Sequence[str]
) -> DataFrame:
    """Add ``position``, a 1-based row number per key, without shuffling the rows.

    ``slice_columns`` identify and order the slices. Each slice must be contiguous and sorted within one partition, like
    a file split or a range from ``sort_into_range_partitions``. The checkpoint materializes the slices so that they
    cannot change after they are counted.
    """
    indexed = checkpoint(df.selectExpr("*", "monotonically_increasing_id() AS _place"))
    offsets = aggregate(
        indexed, [*keys, *slice_columns], size="count(*)", last_place="max(_place)"
    ).selectExpr(
        *keys,
        *slice_columns,
        f"{_running_sum_expr('size', keys, slice_columns)} - last_place AS _shift",
    )
    return (
        LookupTable(offsets, [*keys, *slice_columns])
        .join(indexed)
        .selectExpr("* EXCEPT (_place, _shift)", "_place + _shift AS position")
    )


def add_running_total(
    df: DataFrame, keys: Sequence[str], order_by: str, weight: str
) -> DataFrame:
    """Add ``total``, the cumulative sum of ``weight`` per key including the current row, and the row's ``slice``."""
    slice_keys = [*keys, "slice"]
    partitioned = checkpoint(sort_into_range_partitions(df, [*keys, order_by]))
    offsets = aggregate(partitioned, slice_keys, size=f"sum({weight})").selectExpr(
        *slice_keys, f"{_running_sum_expr('size', keys, ['slice'])} - size AS _before"
    )
    return partitioned.join(offsets, slice_keys).selectExpr(
        "* EXCEPT (_before)",
        f"_before + {_running_sum_expr(weight, slice_keys, [order_by])} AS total",
    )
