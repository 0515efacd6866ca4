"""Linear and Poisson regression from Gram matrices, which Spark aggregates in a single pass."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import coalesce, col, expr, when

# Half-width of a 95% confidence interval, in standard errors.
Z_95 = 1.96

_CONVERGENCE_TOLERANCE = 1e-7
# A large step whose likelihood gain is below this fraction of the expected count means divergence.
_FLAT_LIKELIHOOD_TOLERANCE = 1e-11
_LARGE_STEP_THRESHOLD = 0.01
_SINGULARITY_TOLERANCE = 1e-12


def weighted_sum_sql(terms: Sequence[str], weights: Sequence[float]) -> str:
    """Build a SQL expression for the weighted sum of the terms."""
    return " + ".join(
        f"{float(weight)!r}D * {term}" for term, weight in zip(terms, weights)
    )


def _upper_triangle_indices(n: int) -> list[tuple[int, int]]:
    return list(combinations_with_replacement(range(n), 2))


def _gram_matrix_agg(terms: Sequence[str], weight: str, alias: str) -> Column:
    """Build an aggregate for the upper triangle of the weighted Gram matrix."""
    sums = (
        f"sum({weight} * {terms[i]} * {terms[j]})"
        for i, j in _upper_triangle_indices(len(terms))
    )
    return expr(f"array({', '.join(sums)}) AS {alias}")


def _moments_agg(terms: Sequence[str], target: str) -> Column:
    return expr(
        f"array({', '.join(f'sum({term} * {target})' for term in terms)}) AS moments"
    )


def _build_symmetric_matrix(upper_triangle: Sequence[float], n: int) -> np.ndarray:
    matrix = np.zeros((n, n))
    for (i, j), value in zip(_upper_triangle_indices(n), upper_triangle):
        matrix[i, j] = matrix[j, i] = value
    return matrix


def fit_ridge(
    df: DataFrame, terms: Sequence[str], target: str, penalty: float
) -> np.ndarray:
    """Return ridge regression weights with L2 strength ``penalty``, or zeros for empty input."""
    sums = df.agg(
        _gram_matrix_agg(terms, "1D", "products"), _moments_agg(terms, target)
    ).first()
    if sums.moments[0] is None:
        return np.zeros(len(terms))
    regularised_gram = _build_symmetric_matrix(
        sums.products, len(terms)
    ) + penalty * np.eye(len(terms))
    return np.linalg.lstsq(regularised_gram, np.array(sums.moments), rcond=None)[0]


@dataclass(frozen=True)
class PoissonFit:
    """Fitted weights and their standard errors, both ``None`` if there is no unique solution.

    The standard errors use the sandwich estimator, so they are robust to overdispersion.
    """

    n_examples: int
    weights: np.ndarray | None = None
    standard_errors: np.ndarray | None = None


def _try_invert(matrix: np.ndarray) -> np.ndarray | None:
    scale = np.sqrt(np.diag(matrix))
    if not (np.isfinite(matrix).all() and scale.all()):
        return None
    scale_matrix = np.outer(scale, scale)
    if np.linalg.eigvalsh(matrix / scale_matrix)[0] < _SINGULARITY_TOLERANCE:
        return None
    return np.linalg.inv(matrix / scale_matrix) / scale_matrix


def _collect_newton_sums(
    examples: DataFrame,
    group_col: str,
    terms: Sequence[str],
    weights: Mapping[str, np.ndarray] | None,
) -> list[Row]:
    """Collect the aggregates for one Newton step of each group that is still being fitted."""
    if weights is None:
        # Standard GLM initialisation: start each expected rate near the observed rate.
        predictions = examples.withColumn("expected", expr("rate + 0.1D"))
        target = "weight * (expected * ln(expected) + rate - expected)"
    else:
        prediction_exprs = (
            when(
                col(group_col) == group,
                expr(f"exp({weighted_sum_sql(terms, group_weights)})"),
            )
            for group, group_weights in weights.items()
        )
        predictions = examples.filter(col(group_col).isin(*weights)).withColumn(
            "expected", coalesce(*prediction_exprs)
        )
        target = "weight * (rate - expected)"
    return (
        predictions.groupBy(group_col)
        .agg(
            expr("count(*) AS n"),
            _moments_agg(terms, target),
            _gram_matrix_agg(terms, "weight * expected", "curvature"),
            _gram_matrix_agg(terms, "pow(weight * (rate - expected), 2)", "scatter"),
        )
        .collect()
    )


def fit_poisson(
    examples: DataFrame, group_col: str, terms: Sequence[str], max_steps: int = 200
) -> dict[str, PoissonFit]:
    """Fit ``ln(expected rate) = weighted sum of terms`` for a small number of groups at once.

    ``examples`` must have ``rate`` and ``weight`` columns in addition to the terms. It is scanned
    once per Newton step, so it should be materialized. Raises ``RuntimeError`` if a fit neither
    converges nor diverges within ``max_steps``.
    """
    n_terms = len(terms)
    fits: dict[str, PoissonFit] = {}
    active_weights, scales = None, {}
    for _ in range(max_steps):
        sums = _collect_newton_sums(examples, group_col, terms, active_weights)
        prev_weights, active_weights = active_weights, {}
        for row in sums:
            group = row[group_col]
            fits[group] = PoissonFit(row.n)
            inv_hessian = _try_invert(_build_symmetric_matrix(row.curvature, n_terms))
            if inv_hessian is None:
                continue
            step = inv_hessian @ np.array(row.moments)
            weights = step if prev_weights is None else prev_weights[group] + step
            scale = scales.setdefault(group, row.curvature[0])
            is_flat = (
                prev_weights is not None
                and step @ np.array(row.moments) < _FLAT_LIKELIHOOD_TOLERANCE * scale
            )
            if prev_weights is not None and np.abs(step).max() < _CONVERGENCE_TOLERANCE:
                variance = np.diag(
                    inv_hessian
                    @ _build_symmetric_matrix(row.scatter, n_terms)
                    @ inv_hessian
                )
                standard_errors = np.sqrt(
                    np.abs(variance) * row.n / max(row.n - n_terms, 1)
                )
                fits[group] = PoissonFit(row.n, weights, standard_errors)
            elif np.isfinite(weights).all() and not (
                is_flat and np.abs(step).max() > _LARGE_STEP_THRESHOLD
            ):
                active_weights[group] = weights
        if not active_weights:
            return fits
    raise RuntimeError(
        f"The fit of {sorted(active_weights)} is unfinished after {max_steps} steps"
    )
