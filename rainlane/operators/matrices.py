"""Linear algebra on aggregated cross products, the final step of the multivariate operators.

Spark does all the work that scales with row count; these functions only use p-by-p matrices,
where p is the number of variables.
"""

import sys
from collections.abc import Sequence
from itertools import combinations

import numpy as np
from pyspark import cloudpickle

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_UNIQUENESS = 0.005
_SINGULARITY_THRESHOLD = 1e-10
_TOLERANCE = 1e-7
_MAX_ITERATIONS = 500


class DegenerateDataError(ValueError):
    """Raised when the correlation matrix is undefined or singular."""


def compute_correlation_matrix(
    n_rows: int,
    sums: Sequence[float],
    products: Sequence[float],
    variables: Sequence[str],
) -> np.ndarray:
    """Compute the correlation matrix from the output of ``cross_product_aggregates``."""
    totals = np.array(sums, dtype=float)
    upper = np.zeros((len(totals), len(totals)))
    upper[np.triu_indices(len(totals))] = np.array(products, dtype=float)
    scatter = upper + np.triu(upper, 1).T - np.outer(totals, totals) / max(n_rows, 1)
    zero_variance = [
        name for name, sum_sq in zip(variables, np.diag(scatter)) if not sum_sq > 0
    ]
    if zero_variance:
        raise DegenerateDataError(f"constant or empty: {', '.join(zero_variance)}")
    scale = np.sqrt(np.diag(scatter))
    return scatter / np.outer(scale, scale)


def invert_correlation_matrix(matrix: np.ndarray) -> np.ndarray:
    """Invert a correlation matrix, raising ``DegenerateDataError`` if it is singular."""
    if np.linalg.eigvalsh(matrix)[0] < _SINGULARITY_THRESHOLD:
        raise DegenerateDataError("singular correlation matrix")
    return np.linalg.inv(matrix)


def eigenvalues(matrix: np.ndarray) -> np.ndarray:
    """Return the eigenvalues in descending order."""
    return np.linalg.eigvalsh(matrix)[::-1]


def kmo(matrix: np.ndarray) -> list[float | None]:
    """Return each variable's Kaiser-Meyer-Olkin sampling adequacy, then the overall value."""
    precision = invert_correlation_matrix(matrix)
    scale = np.sqrt(np.diag(precision))
    off_diagonal = 1 - np.eye(len(matrix))
    corr_sq = (matrix**2 * off_diagonal).sum(axis=0)
    total_sq = corr_sq + ((precision / np.outer(scale, scale)) ** 2 * off_diagonal).sum(
        axis=0
    )
    ratio_terms = zip([*corr_sq, corr_sq.sum()], [*total_sq, total_sq.sum()])
    return [float(num / denom) if denom > 0 else None for num, denom in ratio_terms]


def misfit(matrix: np.ndarray, loadings: np.ndarray) -> float:
    """Return the sum of squared residual correlations over all pairs of variables."""
    return float((np.triu(matrix - loadings @ loadings.T, 1) ** 2).sum())


def fit_loadings(
    matrix: np.ndarray, n_factors: int, restarts: int = 8
) -> tuple[np.ndarray, bool]:
    """Return minimum-residual, varimax-rotated loadings and whether both steps converged.

    The solver is initialised from the squared multiple correlations and from seeded random
    points, because a weak factor structure has local minima. Factors are oriented to have
    positive loading sums and sorted by descending explained variance.
    """
    if not 0 < n_factors < len(matrix):
        raise ValueError(
            f"{len(matrix)} variables allow 1 to {len(matrix) - 1} factors"
        )
    random_starts = np.random.default_rng(0).uniform(size=(restarts, len(matrix)))
    starts = [1 / np.diag(invert_correlation_matrix(matrix)), *random_starts]
    fits = [_fit_minimum_residual(matrix, n_factors, start) for start in starts]
    loadings, fit_converged = min(
        fits, key=lambda fit: round(misfit(matrix, fit[0]), 10)
    )
    rotated, rotation_converged = _varimax(loadings)
    rotated *= np.where(rotated.sum(axis=0) < 0, -1, 1)
    return (
        rotated[:, np.argsort(-(rotated**2).sum(axis=0))],
        fit_converged and rotation_converged,
    )


def align_factors(loadings: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Greedily reorder and sign-flip factors to match ``target``, most similar pair first."""
    similarity = loadings.T @ target
    match_scores = np.abs(similarity)
    aligned = np.empty_like(loadings)
    for _ in range(target.shape[1]):
        src, dst = np.unravel_index(match_scores.argmax(), match_scores.shape)
        aligned[:, dst] = np.copysign(1, similarity[src, dst]) * loadings[:, src]
        match_scores[src, :] = match_scores[:, dst] = -1
    return aligned


def _fit_minimum_residual(
    matrix: np.ndarray, n_factors: int, start: np.ndarray
) -> tuple[np.ndarray, bool]:
    """Optimise the uniquenesses by damped Gauss-Newton (Harman and Jones 1966; Joreskog 1977)."""

    def evaluate(
        uniqueness: np.ndarray,
    ) -> tuple[float, np.ndarray, np.ndarray, np.ndarray]:
        reduced = matrix - np.diag(uniqueness)
        eigvals, eigvecs = np.linalg.eigh(reduced)
        loadings = eigvecs[:, -n_factors:] * np.sqrt(eigvals[-n_factors:].clip(0))
        residual = reduced - loadings @ loadings.T
        minor_vecs = eigvecs[:, :-n_factors]
        return (
            (residual**2).sum(),
            np.diag(residual),
            (minor_vecs @ minor_vecs.T) ** 2,
            loadings,
        )

    uniqueness, damping, converged = start.clip(MIN_UNIQUENESS, 1), 0.1, False
    loss, neg_gradient, hessian, loadings = evaluate(uniqueness)
    for _ in range(_MAX_ITERATIONS):
        is_free = np.where(
            neg_gradient < 0, uniqueness > MIN_UNIQUENESS, uniqueness < 1
        )
        if converged := bool(np.abs(neg_gradient * is_free).max() < _TOLERANCE):
            break
        damped_hessian = hessian * np.outer(is_free, is_free) + damping * np.eye(
            len(matrix)
        )
        candidate = (
            uniqueness + np.linalg.solve(damped_hessian, neg_gradient * is_free)
        ).clip(MIN_UNIQUENESS, 1)
        trial = evaluate(candidate)
        if trial[0] <= loss:
            uniqueness, damping = candidate, max(damping / 4, 1e-9)
            loss, neg_gradient, hessian, loadings = trial
        else:
            damping *= 8
    communality_ratio = (loadings**2).sum(axis=1, keepdims=True) / (1 - MIN_UNIQUENESS)
    return loadings / np.sqrt(communality_ratio.clip(1)), converged


def _varimax(loadings: np.ndarray) -> tuple[np.ndarray, bool]:
    """Apply Kaiser's (1958) normalised varimax rotation to one pair of factors at a time.

    Returns the rotated loadings and whether the rotation converged.
    """
    row_norms = np.linalg.norm(loadings, axis=1, keepdims=True).clip(1e-12)
    rotated = loadings / row_norms
    for _ in range(_MAX_ITERATIONS):
        max_angle = 0.0
        for a, b in combinations(range(loadings.shape[1]), 2):
            plane = rotated[:, a] + 1j * rotated[:, b]
            angle = np.angle((plane**4).sum() - (plane**2).sum() ** 2 / len(plane)) / 4
            plane *= np.exp(-1j * angle)
            rotated[:, a], rotated[:, b] = plane.real, plane.imag
            max_angle = max(max_angle, abs(angle))
        if max_angle < _TOLERANCE:
            break
    return rotated * row_norms, bool(max_angle < _TOLERANCE)
