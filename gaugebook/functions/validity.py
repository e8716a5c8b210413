"""Validation rules that detect missing-value markers, out-of-range values and outliers."""

import sys
from dataclasses import dataclass

from gaugebook.functions.quoting import literal
from gaugebook.schemas import VALID_RANGES

OUTLIER_DEVIATIONS = 3
# Tolerance so that rounding errors do not flag a value exactly at the threshold as an outlier.
OUTLIER_SLACK = 1e-6


def between(value: str, low: float, high: float) -> str:
    """Check whether the value is within the inclusive bounds. NaN sorts above all numbers, so it always fails."""
    return f"({value} >= {literal(low)} AND {value} <= {literal(high)})"


def plausible(metric: str) -> str:
    """Check whether a metric column is within its physically valid range."""
    if metric not in VALID_RANGES:
        raise ValueError(
            f"Unknown metric {metric!r}; choose from {', '.join(VALID_RANGES)}"
        )
    return between(metric, *VALID_RANGES[metric])


def measured(value: str, metric_name: str) -> str:
    """Check whether the value is within the metric's valid range, or is finite if the metric is unknown."""
    return between(
        value,
        *VALID_RANGES.get(
            metric_name.lower(), (-sys.float_info.max, sys.float_info.max)
        ),
    )


def is_outlier(value: str, avg: str, stdev: str) -> str:
    """Check whether the value is more than three standard deviations from the mean."""
    return f"abs({value} - {avg}) > {OUTLIER_DEVIATIONS} * {stdev} + {literal(OUTLIER_SLACK)}"


@dataclass(frozen=True)
class MetricSpec:
    """The data provider's specification for one metric column: a row of the ``metric_specs`` table."""

    metric: str
    header_name: str
    missing_marker: float
    min_valid: float
    max_valid: float

    @property
    def is_valid(self) -> str:
        return between(self.metric, self.min_valid, self.max_valid)

    @property
    def is_marker(self) -> str:
        return f"{self.metric} = {literal(self.missing_marker)}"

    @property
    def valid_value(self) -> str:
        """The value if it is valid, else null."""
        return f"if({self.is_valid}, {self.metric}, NULL)"

    @property
    def reported_value(self) -> str:
        """The value, with NaN and the missing-value marker replaced by null."""
        return f"if(isnan({self.metric}) OR {self.is_marker}, NULL, {self.metric})"
