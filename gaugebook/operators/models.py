"""Linear models over the whole archive, trained with Spark ML."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from gaugebook.functions.validity import plausible
from gaugebook.operators.grouping import aggregate

# Features count as collinear unless the smallest eigenvalue of their correlation matrix exceeds this tolerance.
_COLLINEARITY_TOLERANCE = 1e-11


class TrainingSetSummary(NamedTuple):
    """Counts of usable and excluded training rows, and whether the least-squares solution is unique."""

    n_used: int
    n_left_out: int
    determines_fit: bool


def all_plausible(columns: Sequence[str]) -> str:
    """Build a SQL predicate that checks that all the given metric columns hold plausible values."""
    return " AND ".join(map(plausible, columns))


def inspect_training_set(
    observations: DataFrame, label: str, features: Sequence[str]
) -> TrainingSetSummary:
    """Count the usable rows and check their features for collinearity, which Spark ML would silently accept."""
    feature_df = observations.selectExpr(
        *(
            f"if({all_plausible([label, *features])}, {name}, NULL) AS x{i}"
            for i, name in enumerate(features)
        )
    )
    feature_cols = feature_df.columns
    upper_idx = np.triu_indices(len(feature_cols))
    summary = aggregate(
        feature_df,
        [],
        n_all="count(*)",
        n_used="count(x0)",
        all_vary=" AND ".join(f"min({name}) < max({name})" for name in feature_cols),
        covariances=f"array({', '.join(f'covar_pop(x{i}, x{j})' for i, j in zip(*upper_idx, strict=True))})",
    ).first()
    is_full_rank = bool(summary.all_vary) and summary.n_used > len(feature_cols)
    if is_full_rank:
        covariance = np.zeros((len(feature_cols), len(feature_cols)))
        covariance[upper_idx] = summary.covariances
        stdevs = np.sqrt(covariance.diagonal())
        is_full_rank = bool(
            np.linalg.eigvalsh(covariance / np.outer(stdevs, stdevs), UPLO="U")[0]
            > _COLLINEARITY_TOLERANCE
        )
    return TrainingSetSummary(
        summary.n_used, summary.n_all - summary.n_used, is_full_rank
    )


def fit_linear_model(
    df: DataFrame, label: str, features: Sequence[str], **params
) -> PipelineModel:
    """Assemble the features and fit least squares by the normal equations. The model adds the column ``predicted``."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    regressor = LinearRegression(
        labelCol=label, predictionCol="predicted", solver="normal", **params
    )
    return Pipeline(stages=[assembler, regressor]).fit(df.select(label, *features))


def coefficients(model: PipelineModel) -> dict[str, float]:
    """Return the intercept and feature coefficients of a model from ``fit_linear_model``."""
    assembler, lr_model = model.stages
    return {"intercept": lr_model.intercept} | dict(
        zip(assembler.getInputCols(), lr_model.coefficients.tolist(), strict=True)
    )
