"""Closed-form least-squares line and plane fits, using aggregates that Spark combines map-side before the shuffle."""


def linear_fit_aggregates(x: str, y: str) -> dict[str, str]:
    """Build line-fit aggregates for non-null points: count, means, centred sums of products and the range of x."""
    return {
        "n": "count(*)",
        "mean_x": f"avg({x})",
        "mean_y": f"avg({y})",
        "sxx": f"var_pop({x}) * count(*)",
        "sxy": f"covar_pop({x}, {y}) * count(*)",
        "syy": f"var_pop({y}) * count(*)",
        "min_x": f"min({x})",
        "max_x": f"max({x})",
    }


# Expressions over the ``linear_fit_aggregates`` columns. All are null with fewer than two distinct x values.
SLOPE = "if(min_x < max_x, try_divide(sxy, sxx), NULL)"
INTERCEPT = f"(mean_y - {SLOPE} * mean_x)"
R2 = f"try_divide({SLOPE} * sxy, syy)"


def plane_fit_aggregates(u: str, v: str, y: str) -> dict[str, str]:
    """Build aggregates for a regression with two predictors: count, means, variances and covariances."""
    return {
        "n": "count(*)",
        "mean_u": f"avg({u})",
        "mean_v": f"avg({v})",
        "mean_y": f"avg({y})",
        "uu": f"var_pop({u})",
        "vv": f"var_pop({v})",
        "yy": f"var_pop({y})",
        "uv": f"covar_pop({u}, {v})",
        "uy": f"covar_pop({u}, {y})",
        "vy": f"covar_pop({v}, {y})",
    }


# Select list that fits y = intercept + weight_u * u + weight_v * v from the ``plane_fit_aggregates`` columns.
PLANE_COEFFICIENTS = (
    "try_divide(vv * uy - uv * vy, uu * vv - uv * uv) AS weight_u",
    "try_divide(uu * vy - uv * uy, uu * vv - uv * uv) AS weight_v",
    "mean_y - weight_u * mean_u - weight_v * mean_v AS intercept",
    "sqrt(greatest(yy - weight_u * uy - weight_v * vy, 0D)) AS rmse",
)
