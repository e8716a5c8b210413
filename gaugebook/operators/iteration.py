"""Iterative per-group estimation for groups of any size.

An estimator is defined by sums over a group's points and a step that updates the state from those sums. A group that
fits in one task runs all its iterations there, after a single shuffle. A larger group is split into chunks, and each
iteration is a Spark job that combines the chunks' partial sums. Both paths perform the same computation.
"""

import sys
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from gaugebook.operators.grouping import aggregate
from gaugebook.operators.skew import LookupTable, split_large_groups
from gaugebook.scratch import checkpoint
from gaugebook.settings import limit_arrow_batches

Columns = dict[str, np.ndarray]

# An iteration holds a copy of the state and several terms per point, about ten times the memory of the point itself.
_POINTS_PER_BATCH = 2**16


@dataclass(frozen=True)
class IterativeEstimator:
    """An estimator's initial state, summed terms and update step. The functions are vectorized across groups.

    ``start`` maps each state field to an aggregate expression, which may use ``weight``, the row count of a point.
    ``terms`` takes points and their groups' states, aligned by position, and returns the ``n_sums`` terms to sum.
    ``step`` takes states and the weighted sums and returns the next states. A group is finished once ``done`` is set.
    """

    start: Mapping[str, str]
    n_sums: int
    terms: Callable[[Columns, Columns], Sequence[np.ndarray]]
    step: Callable[[Columns, np.ndarray], Columns]

    @property
    def state_type(self) -> str:
        return f"struct<{', '.join(f'{name}: double' for name in self.start)}>"

    @property
    def first_state(self) -> str:
        return f"struct({', '.join(f'double({expr}) AS {name}' for name, expr in self.start.items())})"


def iterate_groups(
    df: DataFrame, keys: Sequence[str], estimator: IterativeEstimator
) -> DataFrame:
    """Return the keys and final state of each group. Non-key columns of ``df`` form a point and must not be null."""
    # Pickle the functions by value so the job can run on executors that do not have this package installed.
    for module in {__name__, estimator.step.__module__}:
        cloudpickle.register_pickle_by_value(sys.modules[module])
    # Each row holds a whole group, so Spark's row limit per Arrow batch does little to bound the batch size.
    limit_arrow_batches(df.sparkSession)

    @arrow_udf(estimator.state_type)
    def fit_groups(points: pa.Array, state: pa.Array) -> pa.Array:
        final_states = (
            _iterate_locally(
                estimator, *_flatten_points(points[batch]), _to_numpy(state[batch])
            )
            for batch in _slice_batch(points)
        )
        return pa.concat_arrays(
            [_to_arrow(estimator, states) for states in final_states]
        )

    value_cols = [name for name in df.columns if name not in keys]
    points_expr = f"collect_list(struct({', '.join(value_cols)}, weight))"
    small_groups, large_groups = _split_weighted_groups(df, keys)
    collected_groups = aggregate(
        small_groups, keys, points=points_expr, state=estimator.first_state
    )
    states = collected_groups.select(
        *keys, fit_groups("points", "state").alias("state")
    )
    if large_groups is not None:
        chunks = aggregate(
            large_groups,
            [*keys, f"pmod(xxhash64({', '.join(value_cols)}), n_chunks) AS chunk"],
            points=points_expr,
        )
        states = states.unionByName(
            _iterate_distributed(estimator, checkpoint(chunks), list(keys))
        )
    return states.select(*keys, "state.*")


def _split_weighted_groups(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split groups by size like ``split_large_groups``, adding a ``weight`` to each point.

    Measurements have low precision, so a large group usually fits in one task once its points are deduplicated.
    """
    small_groups, large_groups = split_large_groups(df, keys)
    small_groups = small_groups.selectExpr("*", "1D AS weight")
    if large_groups is None:
        return small_groups, None
    deduplicated = checkpoint(
        aggregate(large_groups, df.columns, weight="double(count(*))")
    )
    deduplicated_small, deduplicated_large = split_large_groups(deduplicated, keys)
    return small_groups.unionByName(deduplicated_small), deduplicated_large


def _iterate_locally(
    estimator: IterativeEstimator,
    points: Columns,
    group_idx: np.ndarray,
    state: Columns,
) -> Columns:
    """Iterate until every group is done. ``group_idx`` maps each point to its group."""
    while (active_groups := state["done"] == 0).any():
        active_points = active_groups[group_idx]
        points = _take(points, active_points)
        group_idx = group_idx[active_points]
        sums = _compute_weighted_sums(estimator, points, group_idx, state)
        for name, values in estimator.step(
            _take(state, active_groups), sums[:, active_groups]
        ).items():
            state[name][active_groups] = values
    return state


def _iterate_distributed(
    estimator: IterativeEstimator, chunks: DataFrame, keys: list[str]
) -> DataFrame:
    @arrow_udf("array<double>")
    def compute_chunk_sums(points: pa.Array, state: pa.Array) -> pa.Array:
        sums = [
            _compute_weighted_sums(
                estimator, *_flatten_points(points[batch]), _to_numpy(state[batch])
            )
            for batch in _slice_batch(points)
        ]
        return pa.array(np.hstack(sums).T.tolist(), pa.list_(pa.float64()))

    @arrow_udf(estimator.state_type)
    def update_state(state: pa.Array, sums: pa.Array) -> pa.Array:
        prev_state = _to_numpy(state)
        return _to_arrow(
            estimator,
            prev_state
            | estimator.step(
                prev_state, sums.flatten().to_numpy().reshape(len(sums), -1).T
            ),
        )

    totals_expr = (
        f"array({', '.join(f'sum(sums[{i}])' for i in range(estimator.n_sums))})"
    )
    states = aggregate(
        chunks.selectExpr(*keys, "inline(points)"), keys, state=estimator.first_state
    )
    while (
        state_lookup := LookupTable(
            states, keys, n_unfinished="count_if(state.done = 0)"
        )
    ).measured.n_unfinished:
        active_chunks = state_lookup.join(
            chunks, sizes=chunks.selectExpr(*keys, "size(points) AS n")
        ).where("state.done = 0")
        group_sums = aggregate(
            active_chunks.withColumn("sums", compute_chunk_sums("points", "state")),
            [*keys, "state"],
            sums=totals_expr,
        )
        updated_states = group_sums.select(
            *keys, update_state("state", "sums").alias("state")
        )
        states = (
            state_lookup.rows.where("state.done != 0")
            .unionByName(updated_states)
            .hint("rebalance", *keys)
        )
    return state_lookup.rows


def _compute_weighted_sums(
    estimator: IterativeEstimator,
    points: Columns,
    group_idx: np.ndarray,
    state: Columns,
) -> np.ndarray:
    terms = estimator.terms(points, _take(state, group_idx))
    return np.stack(
        [
            np.bincount(group_idx, points["weight"] * term, len(state["done"]))
            for term in terms
        ]
    )


def _take(columns: Columns, selection: np.ndarray) -> Columns:
    return {name: values[selection] for name, values in columns.items()}


def _slice_batch(lists: pa.ListArray) -> list[slice]:
    """Slice a batch at list boundaries. Excluding its last list, a slice has under ``_POINTS_PER_BATCH`` points."""
    _, starts = np.unique(
        lists.offsets.to_numpy()[:-1] // _POINTS_PER_BATCH, return_index=True
    )
    return [
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(lists)])
    ]


def _flatten_points(lists: pa.ListArray) -> tuple[Columns, np.ndarray]:
    return _to_numpy(lists.flatten()), np.repeat(
        np.arange(len(lists)), lists.value_lengths().to_numpy()
    )


def _to_numpy(structs: pa.StructArray) -> Columns:
    return {
        field.name: np.array(values)
        for field, values in zip(structs.type, structs.flatten(), strict=True)
    }


def _to_arrow(estimator: IterativeEstimator, state: Columns) -> pa.StructArray:
    names = list(estimator.start)
    return pa.StructArray.from_arrays(
        [state[name].astype(float) for name in names], names
    )
