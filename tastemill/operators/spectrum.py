"""Leading singular values of the mean-centred rating matrix, computed with thick-restart block Lanczos."""

import numpy as np
from pyspark.sql import DataFrame

from tastemill.frames import (
    with_sql_columns,
    create_small_df,
    aggregate_by,
    collect_aggregates,
)
from tastemill.functions.scores import double_literal
from tastemill.operators.movie_matrix import MovieMatrix

# Convergence threshold for an eigenvalue's relative residual. The eigenvalue's error is roughly the square of this.
TOLERANCE = 1e-4
NEGLIGIBLE_SHARE = 1e-6
ROUNDING_NOISE = 1e-14
RETAINED_BLOCKS = 3


def compute_singular_values(ratings: DataFrame, n_values: int) -> DataFrame:
    """Compute the ``singular_value`` and cumulative ``energy_share`` of each leading ``component``.

    ``ratings`` should be materialized. The global mean is subtracted before the decomposition.
    """
    stats = collect_aggregates(
        ratings,
        n_users="count(DISTINCT user_id)",
        n_movies="count(DISTINCT movie_id)",
        mean="avg(rating)",
        energy="var_pop(rating) * count(*)",
    )
    eigenvalues = np.zeros(min(n_values, stats["n_users"], stats["n_movies"]))
    if stats["energy"]:
        width = 2 * len(eigenvalues) + 8
        entries = with_sql_columns(
            ratings, value=f"rating - {double_literal(stats['mean'])}"
        )
        initial_vectors = aggregate_by(
            ratings, ["movie_id"], scale="sqrt(count(*)) / pow(2, 63)"
        ).selectExpr(
            "movie_id",
            f"transform(sequence(1, {width}), i -> scale * xxhash64(movie_id, i)) AS vector",
        )
        estimates = _largest_eigenvalues(
            MovieMatrix.start(entries, initial_vectors, width), width, len(eigenvalues)
        )
        eigenvalues[: len(estimates)] = np.where(
            estimates < estimates[0] * NEGLIGIBLE_SHARE**2, 0, estimates
        )
    components = (
        {
            "component": i + 1,
            "singular_value": np.sqrt(eigenvalues[i]),
            "energy_share": (
                min(1.0, cumulative_energy / stats["energy"])
                if stats["energy"]
                else None
            ),
        }
        for i, cumulative_energy in enumerate(np.cumsum(eigenvalues))
    )
    return create_small_df(
        ratings.sparkSession,
        components,
        "component int, singular_value double, energy_share double",
    )


def _largest_eigenvalues(matrix: MovieMatrix, width: int, n_values: int) -> np.ndarray:
    """Compute the ``n_values`` largest eigenvalues of ``A^T A``.

    ``matrix`` holds the retained Ritz vectors, their products with ``A^T A``, and the next ``width`` search directions.
    """
    values, n_new = np.empty(0), width
    while True:
        n_retained = len(values)
        gram = matrix.inner_products(n_new)
        norms = np.sqrt(gram.diagonal())
        unconverged = norms > (
            TOLERANCE * values[:n_new] + 10 * ROUNDING_NOISE * values[0]
            if n_retained
            else 0
        )
        if not unconverged[:n_values].any():
            return values[:n_values]

        identity = np.eye(2 * n_retained + n_new)
        directions = identity[:, 2 * n_retained :][
            :, unconverged
        ] @ _orthonormalizing_transform(gram[np.ix_(unconverged, unconverged)])
        n_new = directions.shape[1]
        matrix = _combine_columns(
            matrix, identity[:, : 2 * n_retained], directions
        ).with_product(n_new)

        identity = np.eye(2 * (n_retained + n_new))
        retained, retained_products, new, new_products = np.hsplit(
            identity, np.cumsum([n_retained, n_retained, n_new])
        )
        basis = np.hstack([retained, new])
        products = np.hstack([retained_products, new_products])
        gram = matrix.inner_products(len(identity))
        transform = _orthonormalizing_transform(basis.T @ gram @ basis)
        values, vectors = np.linalg.eigh(
            transform.T @ basis.T @ gram @ products @ transform
        )
        values = values[::-1][: RETAINED_BLOCKS * width]
        ritz_coeffs = transform @ vectors[:, ::-1][:, : RETAINED_BLOCKS * width]
        residuals = (products @ ritz_coeffs - basis @ ritz_coeffs * values)[:, :width]
        matrix = _combine_columns(
            matrix, basis @ ritz_coeffs, products @ ritz_coeffs, residuals
        )
        n_new = residuals.shape[1]


def _combine_columns(matrix: MovieMatrix, *coeff_blocks: np.ndarray) -> MovieMatrix:
    coeffs = np.hstack(coeff_blocks)
    return matrix.map(lambda rows: rows @ coeffs)


def _orthonormalizing_transform(gram: np.ndarray) -> np.ndarray:
    """Return the transform that maps columns with this Gram matrix to an orthonormal basis of their span."""
    scale = 1 / np.sqrt(gram.diagonal())
    eigenvalues, eigenvectors = np.linalg.eigh(gram * scale * scale[:, None])
    independent = eigenvalues > ROUNDING_NOISE * eigenvalues[-1]
    return (
        scale[:, None]
        * eigenvectors[:, independent]
        / np.sqrt(eigenvalues[independent])
    )
