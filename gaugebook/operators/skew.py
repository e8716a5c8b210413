"""Join and partitioning helpers that keep tasks balanced under key skew."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from gaugebook.functions.quoting import identifier
from gaugebook.operators.grouping import aggregate
from gaugebook.scratch import checkpoint_and_measure

ROWS_PER_TASK = 250_000
BROADCAST_BYTES = 32 * 2**20
KEY_BUCKETS = 2**16


def ensure_parallelism(rows: DataFrame, key: str) -> DataFrame:
    """Repartition a scan by ``key`` if it has fewer partitions than cores. Large inputs are not shuffled."""
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(n_cores, key)
        if rows.rdd.getNumPartitions() < n_cores
        else rows
    )


def repartition_by_key(rows: DataFrame, *keys: str) -> DataFrame:
    """Shuffle by key before expensive per-row work. An explicit count stops Spark from coalescing by byte size alone."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def distinct_by_group(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate rows, shuffling by key to as many tasks as the row count needs. The input is read more than once.

    A plain ``distinct`` holds a whole input split in memory, and then a fixed fraction of all rows. Here each task gets
    about ``ROWS_PER_TASK`` rows, and groupings that include the keys need no further shuffle. Only skewed key buckets
    are deduplicated before repartitioning, so that a heavily duplicated row does not overload one task.
    """
    bucketed = rows.selectExpr(
        "*", f"pmod(xxhash64({', '.join(keys)}), {KEY_BUCKETS}) AS _bucket"
    )
    buckets, stats, threshold = _compute_bucket_stats(
        aggregate(bucketed, ["_bucket"], n="count(*)")
    )
    if stats.fullest > threshold:
        skewed_buckets = broadcast(buckets.where(f"n > {threshold}").select("_bucket"))
        unskewed_df, skewed_df = (
            bucketed.join(skewed_buckets, "_bucket", how).drop("_bucket")
            for how in ("anti", "semi")
        )
        rows = unskewed_df.unionByName(skewed_df.distinct())
    n_partitions = max(
        math.ceil(stats.total / ROWS_PER_TASK),
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    return rows.repartition(n_partitions, *keys).distinct()


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows``, whose join keys may be skewed, with ``other``; ``how`` is inner, left, semi or anti.

    Rows are first counted by a hash bucket of their join key. This keeps the shuffle small regardless of key
    cardinality and bounds the broadcast list of skewed buckets by ``KEY_BUCKETS``. Rows in a skewed bucket are salted
    across as many tasks as needed, and only that bucket of ``other`` is replicated. The salt is the row hash plus the
    input partition id: the hash spreads a key that lies in one partition, and the id spreads identical rows. Both are
    stable across task retries.

    ``sizes`` optionally provides precomputed row counts per key in a column ``n``.
    """
    keys = list(keys)
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"A {how} join cannot be salted")
    if any(rows.schema[key].dataType != other.schema[key].dataType for key in keys):
        raise ValueError(
            "The keys must have the same types on both sides, or equal keys would hash differently"
        )
    bucket_expr = f"pmod(xxhash64({', '.join(keys)}), {KEY_BUCKETS}) AS _bucket"
    counts = (
        aggregate(rows, [bucket_expr], n="count(*)")
        if sizes is None
        else aggregate(sizes, [bucket_expr], n="sum(n)")
    )
    buckets, stats, threshold = _compute_bucket_stats(counts)
    if stats.fullest <= threshold:
        return rows.join(other, keys, how)

    skewed_buckets = broadcast(
        buckets.where(f"n > {threshold}").selectExpr(
            "_bucket", f"int(ceil(n / {threshold})) AS _salts"
        )
    )

    def with_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        bucketed = df.selectExpr("*", bucket_expr).join(
            skewed_buckets, "_bucket", "left"
        )
        return bucketed.selectExpr(
            "* EXCEPT (_bucket, _salts)", f"{salt_expr} AS _salt"
        )

    hash_columns = ", ".join(
        identifier(name)
        for name, dtype in rows.dtypes
        if "map<" not in dtype and "variant" not in dtype
    )
    salted_df = with_salt(
        rows,
        f"int(pmod(bigint(hash({hash_columns})) + spark_partition_id(), coalesce(_salts, 1)))",
    )
    replicated_df = with_salt(other, "explode(sequence(0, coalesce(_salts, 1) - 1))")
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


class LookupTable:
    """A lookup table that uses a broadcast join if its measured size allows, and a salted join otherwise.

    Its rows are materialized once, on construction. ``measured`` then holds ``n_rows``, ``n_bytes`` and any additional
    aggregates passed as keyword arguments.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str] | None = None, **aggregates: str
    ):
        self.keys = list(keys or rows.columns)
        self.rows, self.measured = checkpoint_and_measure(
            rows,
            n_rows="count(*)",
            n_bytes=f"coalesce(sum({_size_in_bytes_expr(rows.schema)}), 0)",
            **aggregates,
        )
        self.is_small = self.measured.n_bytes <= BROADCAST_BYTES

    def join(
        self, rows: DataFrame, how: str = "inner", sizes: DataFrame | None = None
    ) -> DataFrame:
        """Join ``rows`` (the left side) with this table. See ``salted_join`` for ``sizes``."""
        if self.is_small:
            return rows.join(broadcast(self.rows), self.keys, how)
        return salted_join(rows, self.rows, self.keys, how, sizes)


def split_large_groups(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into groups that fit in one task and larger groups. The second result is None if no group is large.

    Keys must not be null. Rows of large groups get ``n_chunks``, the number of tasks that the group needs.
    """
    large_groups = LookupTable(
        aggregate(rows, keys, n_chunks=f"ceil(count(*) / {ROWS_PER_TASK})").where(
            "n_chunks > 1"
        ),
        keys,
    )
    if not large_groups.measured.n_rows:
        return rows, None
    return large_groups.join(rows, "anti"), large_groups.join(rows)


def _compute_bucket_stats(counts: DataFrame) -> tuple[DataFrame, Row, int]:
    """Return the checkpointed bucket counts, their sum (``total``) and max (``fullest``), and the skew threshold."""
    buckets, stats = checkpoint_and_measure(
        counts, total="coalesce(sum(n), 0)", fullest="coalesce(max(n), 0)"
    )
    return buckets, stats, max(ROWS_PER_TASK, 2 * stats.total // KEY_BUCKETS)


def _size_in_bytes_expr(kind: DataType, value: str = "") -> str:
    """Build an expression for the in-memory size of a value or the whole row: an 8-byte word plus its payload."""
    match kind:
        case StringType() | BinaryType():
            return f"8L + coalesce(octet_length({value}), 0)"
        case StructType():
            prefix = f"{value}." if value else ""
            return " + ".join(
                [
                    "8L",
                    *(
                        _size_in_bytes_expr(
                            field.dataType, prefix + identifier(field.name)
                        )
                        for field in kind
                    ),
                ]
            )
        case ArrayType():
            return f"coalesce(aggregate({value}, 24L, (n, item) -> n + {_size_in_bytes_expr(kind.elementType, 'item')}), 8L)"
        case MapType():
            raise ValueError(f"The size of {value} cannot be measured")
    return "8L"
