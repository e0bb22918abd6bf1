"""A tall-and-skinny matrix with one row per movie, for iterative methods that repeatedly multiply it by ``A^T A``.

``A`` is a sparse user-by-movie matrix. The rows stay in a DataFrame and products run on ``rating_graph``, so neither
the users nor the movies have to fit on one machine. For small catalogs, products run on ``user_blocks``, which
avoids shuffling user vectors.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tastemill.functions.arrays import matrix_to_list_array, to_numpy
from tastemill.operators.factors import BATCH_RATINGS, batch_by_rating_count
from tastemill.operators.rating_graph import (
    Block,
    RatingGraph,
    UpdateStep,
    rows_to_messages,
    messages_to_rows,
    kept,
    place_ratings,
    rating_graph,
)
from tastemill.operators.statistics import inner_products
from tastemill.operators.user_blocks import (
    UserBlocks,
    can_use_user_blocks,
    tasks_per_pass,
)
from tastemill.workspace import checkpoint_rows, staged


@dataclass(frozen=True)
class MovieMatrix:
    """One ``vector`` per movie in ``rows``, with the blocks of ``A`` and, for a graph layout, their routing table."""

    layout: RatingGraph | UserBlocks
    routes: DataFrame | None
    rows: DataFrame

    @classmethod
    def start(cls, entries: DataFrame, movies: DataFrame, width: int) -> Self:
        """Build ``A`` from the ``value`` of materialized ``entries``. Products may have at most ``width`` columns."""
        placement = place_ratings(entries, 2 * width)
        rows = checkpoint_rows(movies.selectExpr("movie_id AS entity", "vector"))
        if can_use_user_blocks(placement, width, width):
            return cls(
                UserBlocks.build(
                    placement, {"value": "value"}, tasks_per_pass(placement)
                ),
                None,
                rows,
            )
        return cls(
            rating_graph(placement, {"value": "value"}),
            staged(placement.routes("user")),
            rows,
        )

    def map(self, transform: Callable[[np.ndarray], np.ndarray]) -> Self:
        """Apply ``transform`` to the rows in batches of arbitrary size."""

        def transform_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.set_column(
                    1,
                    "vector",
                    matrix_to_list_array(transform(to_numpy(batch["vector"]))),
                )

        return replace(
            self,
            rows=checkpoint_rows(
                self.rows.mapInArrow(
                    transform_batches, "entity bigint, vector array<double>"
                )
            ),
        )

    def inner_products(self, n_columns: int) -> np.ndarray:
        """Compute the Gram matrix of the last ``n_columns`` columns."""
        return inner_products(self._last(n_columns), n_columns)

    def with_product(self, n_columns: int) -> Self:
        """Append the product of ``A^T A`` and the last ``n_columns`` columns."""
        product = self._product(self._last(n_columns))
        joined = self.rows.hint("merge").join(
            product.selectExpr("entity", "vector AS product"), "entity"
        )
        return replace(
            self,
            rows=checkpoint_rows(
                joined.selectExpr("entity", "concat(vector, product) AS vector")
            ),
        )

    def _product(self, movies: DataFrame) -> DataFrame:
        step = UpdateStep(_weighted_sums, _weighted_sums, np.asarray)
        if isinstance(self.layout, UserBlocks):
            vectors = to_numpy(movies.toArrow().sort_by("entity")["vector"])
            return self.layout.movie_rows(self.layout.next_movies(step, step, vectors))
        user_messages = self.layout.update(
            "user",
            step,
            rows_to_messages(self.routes.join(movies.hint("merge"), "entity")),
        )
        return messages_to_rows(
            kept(self.layout.update("movie", step, user_messages, keep=True)), "double"
        )

    def _last(self, n_columns: int) -> DataFrame:
        return self.rows.selectExpr(
            "entity", f"slice(vector, {-n_columns}, {n_columns}) AS vector"
        )


def _weighted_sums(block: Block) -> np.ndarray:
    sums = np.zeros((len(block.counts), block.vectors.shape[1]))
    for entities, positions in batch_by_rating_count(block):
        for chunk in np.hsplit(
            positions, range(BATCH_RATINGS, positions.shape[1], BATCH_RATINGS)
        ):
            values = block.columns["value"][chunk] * (chunk >= 0)
            sums[entities] += (values[:, None] @ block.vectors[block.partner[chunk]])[
                :, 0
            ]
    return sums
