"""Pairwise sums over the shared features of sparse vectors, and the rating similarities derived from them."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from tastemill.frames import union_by_name, aggregate_by
from tastemill.operators.pair_matrix import PairMatrix
from tastemill.operators.tiles import (
    DEFAULT_LIMITS,
    Matches,
    Tile,
    TileLimits,
    Tiling,
    build_tiling,
)

# The contribution of one shared feature to each sum, given its left value x and right value y.
SUM_TERMS = {
    "n_common": lambda x, y: np.ones_like(x),
    "sum_x": lambda x, y: x,
    "sum_y": lambda x, y: y,
    "sum_xx": lambda x, y: x * x,
    "sum_yy": lambda x, y: y * y,
    "sum_xy": lambda x, y: x * y,
    "sum_gaps": lambda x, y: (x - y) ** 2,
}


class SimilarityMeasure(NamedTuple):
    """A similarity measure over co-rated entries: its required sums and its Spark SQL and NumPy implementations."""

    sums: tuple[str, ...]
    sql: str
    compute: Callable[[Mapping[str, np.ndarray]], np.ndarray]


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    # Clamping to 1 is safe: rating sums are integers, and the numerator is 0 wherever the denominator is.
    return numerator / np.maximum(denominator, 1)


def _pearson(sums: Mapping[str, np.ndarray]) -> np.ndarray:
    n = sums["n_common"]
    x = sums["sum_x"]
    y = sums["sum_y"]
    return _safe_divide(
        n * sums["sum_xy"] - x * y,
        np.sqrt((n * sums["sum_xx"] - x * x) * (n * sums["sum_yy"] - y * y)),
    )


SIMILARITY_MEASURES = {
    "cosine": SimilarityMeasure(
        ("sum_xx", "sum_yy", "sum_xy"),
        "sum_xy / greatest(sqrt(sum_xx * sum_yy), 1)",
        lambda sums: _safe_divide(
            sums["sum_xy"], np.sqrt(sums["sum_xx"] * sums["sum_yy"])
        ),
    ),
    "pearson": SimilarityMeasure(
        ("n_common", "sum_x", "sum_y", "sum_xx", "sum_yy", "sum_xy"),
        """(n_common * sum_xy - sum_x * sum_y)
           / greatest(sqrt((n_common * sum_xx - sum_x * sum_x) * (n_common * sum_yy - sum_y * sum_y)), 1)""",
        _pearson,
    ),
    "msd": SimilarityMeasure(
        ("n_common", "sum_gaps"),
        "n_common / greatest(n_common + sum_gaps, 1)",
        lambda sums: _safe_divide(
            sums["n_common"], sums["n_common"] + sums["sum_gaps"]
        ),
    ),
}


def get_required_sums(measures: Iterable[str]) -> list[str]:
    """Return the deduplicated names of the sums required by the given measures."""
    return list(
        dict.fromkeys(
            name for measure in measures for name in SIMILARITY_MEASURES[measure].sums
        )
    )


def aggregate_pairs(
    tile: Tile, matches: Matches, names: Sequence[str]
) -> dict[str, np.ndarray]:
    """Aggregate the matches by pair, returning each pair's ids and the named sums."""
    x = tile.left["value"][matches.left]
    y = tile.right["value"][matches.right]
    return tile.pair_ids(matches) | {
        name: np.bincount(matches.pair, SUM_TERMS[name](x, y)) for name in names
    }


def _iter_pair_sums(
    names: Sequence[str], ordered: bool, tile: Tile
) -> Iterator[dict[str, np.ndarray]]:
    for matches in tile.matches():
        pairs = aggregate_pairs(tile, matches, names)
        selection = (
            np.flatnonzero(pairs["entity"] < pairs["other"]) if ordered else slice(None)
        )
        yield {name: column[selection] for name, column in pairs.items()}


def pair_schema(names: Sequence[str]) -> str:
    return ", ".join(
        ["entity bigint", "other bigint", *(f"{name} double" for name in names)]
    )


def compute_long_vector_pair_sums(
    tiling: Tiling, names: Sequence[str], ordered: bool = False
) -> list[DataFrame]:
    """Compute the ``pair_sums`` rows for long left vectors, or return an empty list if there are none."""
    if tiling.long is None:
        return []
    partial_sums = tiling.map_long(
        partial(_iter_pair_sums, names, ordered), pair_schema(names)
    )
    return [
        aggregate_by(
            partial_sums,
            ["entity", "other"],
            **{name: f"sum({name})" for name in names},
        )
    ]


def pair_sums(tiling: Tiling, names: Sequence[str], ordered: bool = False) -> DataFrame:
    """Compute the named sums for each pair that shares a feature. If ``ordered``, keep only ``entity < other``."""
    short_vector_sums = tiling.map_short(
        partial(_iter_pair_sums, names, ordered), pair_schema(names)
    )
    return union_by_name(
        [short_vector_sums, *compute_long_vector_pair_sums(tiling, names, ordered)]
    )


def compute_rating_similarities(
    vectors: DataFrame, limits: TileLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Compute ``n_common`` and all measures for each pair of materialized rating vectors that share a feature."""
    names = get_required_sums(SIMILARITY_MEASURES)
    if matrix := PairMatrix.of(vectors):
        sums = matrix.pair_sums(
            {name: SUM_TERMS[name] for name in names}, pair_schema(names)
        )
    else:
        sums = pair_sums(build_tiling(vectors, vectors, limits), names, ordered=True)
    id_exprs = "least(entity, other) AS entity", "greatest(entity, other) AS other"
    measure_exprs = (
        f"{measure.sql} AS {name}" for name, measure in SIMILARITY_MEASURES.items()
    )
    return sums.selectExpr(*id_exprs, "BIGINT(n_common) AS n_common", *measure_exprs)
