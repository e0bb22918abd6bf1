"""Train, validation and test splits. All are deterministic, regardless of row order or partitioning."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tastemill.frames import with_sql_columns, lookup, aggregate_by, collect_aggregates
from tastemill.functions.scores import pair_hash
from tastemill.operators.cleaning import RATING_KEY, match_listed_pairs
from tastemill.operators.ordering import window_clause, add_running_total, top_k
from tastemill.operators.subsets import FilteredPlays
from tastemill.workspace import staged, stage_with_metrics

N_FOLDS = 5
SLICE_MODULUS = 50
RECENT_RATINGS = 2
RECENT_MIN_RATINGS = 10
HOLDOUT_DIVISOR = 5
MAX_WINDOW_ROWS = 100_000

_RATING_HASH = pair_hash("user_id", "movie_id")
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


@dataclass(frozen=True)
class Split:
    """A materialized DataFrame with a ``split`` column, and the row count of each split."""

    rows: DataFrame
    counts: dict[str, int]

    def part(self, *names: str) -> DataFrame:
        return self.rows.filter(f"split IN ({', '.join(map(repr, names))})")


def materialize_split(rows: DataFrame, *split_names: str) -> Split:
    """Materialize a split so that every model uses the same rows."""
    return Split(
        *stage_with_metrics(
            rows, **{name: f"count_if(split = '{name}')" for name in split_names}
        )
    )


def split_by_holdout_list(stored_ratings: DataFrame, listed: DataFrame) -> DataFrame:
    """Label the latest ratings ``test`` if their user-movie pair is in the holdout list, otherwise ``train``."""
    ratings = match_listed_pairs(stored_ratings, listed).filter("rating IS NOT NULL")
    return ratings.selectExpr(
        *RATING_KEY, "rating", "rated_on", "IF(listed, 'test', 'train') AS split"
    )


def validate_on_recent(split: Split) -> DataFrame:
    """Split train into ``fit`` and ``validation``, holding out the latest ratings of users with enough ratings.

    A user has at most one rating per movie, so for a small catalog a window needs only one shuffle by user.
    """
    train = split.part("train")
    order_by = ["-unix_date(rated_on)", "~movie_id"]
    if (
        collect_aggregates(split.rows, n_movies="approx_count_distinct(movie_id)")[
            "n_movies"
        ]
        <= MAX_WINDOW_ROWS
    ):
        partition_by = ["user_id", "split"]
        is_validation = f"""split = 'train' AND user_id IS NOT NULL AND movie_id IS NOT NULL
                     AND row_number() {window_clause(partition_by, order_by)} <= {RECENT_RATINGS}
                     AND count(*) {window_clause(partition_by, order_by, _UNBOUNDED_FRAME)} >= {RECENT_MIN_RATINGS}"""
        return _with_validation(split.rows, is_validation)
    recent_ratings = top_k(train, ["user_id"], order_by, RECENT_RATINGS)
    active_users = aggregate_by(train, ["user_id"], n_ratings="count(*)").filter(
        f"n_ratings >= {RECENT_MIN_RATINGS}"
    )
    is_validation = recent_ratings.join(active_users, "user_id").select(
        *RATING_KEY, "place"
    )
    return _with_validation(
        split.rows.join(is_validation, RATING_KEY, "left"), "place IS NOT NULL"
    ).drop("place")


def validate_on_slice(split: Split) -> DataFrame:
    """Split train into ``fit`` and ``validation``, holding out a hash-based 2% sample."""
    return _with_validation(split.rows, f"{_RATING_HASH} % {SLICE_MODULUS} = 0")


def _with_validation(rows: DataFrame, condition: str) -> DataFrame:
    return with_sql_columns(
        rows,
        split=f"CASE WHEN split = 'test' THEN 'test' WHEN {condition} THEN 'validation' ELSE 'fit' END",
    )


def assign_folds(ratings: DataFrame) -> DataFrame:
    """Assign each rating a ``fold``. Fold 0 is the test set of an 80/20 split and contains the 2% slice."""
    fold = f"{_RATING_HASH} % {N_FOLDS}"
    in_slice = f"{_RATING_HASH} % {SLICE_MODULUS} = 0"
    return ratings.selectExpr(
        *RATING_KEY,
        "rating",
        f"{fold} AS fold",
        f"{fold} = 0 AS is_test",
        f"{in_slice} AS in_slice",
    )


def hold_out_artists(
    core: FilteredPlays, max_window_rows: int = MAX_WINDOW_ROWS
) -> DataFrame:
    """Label a hash-based 20% of each listener's artists (at least one) as ``test`` and the rest as ``train``."""
    hash_expr = pair_hash("listener_id", "artist_id")
    keys = ["listener_id"]
    order_by = [hash_expr, "artist_id"]
    if core.most_artists <= max_window_rows:
        full_window = window_clause(keys, order_by, _UNBOUNDED_FRAME)
        ranked = with_sql_columns(
            core.pairs,
            place=f"row_number() {window_clause(keys, order_by)}",
            n=f"count(*) {full_window}",
        )
    else:
        pairs = staged(core.pairs)
        ranked = lookup(
            add_running_total(pairs, keys, order_by, hash_expr, "1", "place"),
            aggregate_by(pairs, keys, n="count(*)"),
            keys,
        )
    is_test = f"place <= greatest(1, n DIV {HOLDOUT_DIVISOR})"
    return ranked.selectExpr(
        *core.pairs.columns, f"IF({is_test}, 'test', 'train') AS split"
    )
