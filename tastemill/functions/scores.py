"""SQL expressions for ratings, predictions and scores."""

from collections.abc import Iterable

MIN_RATING = 1
MAX_RATING = 5

# Scores are compared at a precision of 1 / SCORE_SCALE, so floating-point summation order doesn't break ties.
SCORE_SCALE = 1e9

# Scores that differ by more than this never compare as equal.
TIE_MARGIN = 2 / SCORE_SCALE

# The hash of a user-item pair is (7919 * user + 104729 * item) modulo 10007.
HASH_USER_MULTIPLIER = 7919
HASH_ITEM_MULTIPLIER = 104729
HASH_MODULUS = 10007

MAX_UNROLLED_TERMS = 40


def double_literal(value: float | None) -> str:
    """Format a Python number as an exact SQL double literal."""
    return "CAST(NULL AS DOUBLE)" if value is None else f"({float(value)!r}D)"


def is_valid_rating(rating: str) -> str:
    """Check whether a rating is within the valid range."""
    return f"({rating} >= {MIN_RATING} AND {rating} <= {MAX_RATING})"


def clip(prediction: str, low: float = MIN_RATING, high: float = MAX_RATING) -> str:
    """Clip a prediction to ``[low, high]``. Null and NaN return null rather than one of the bounds."""
    is_missing = f"({prediction}) IS NULL OR isnan({prediction})"
    return f"IF({is_missing}, NULL, least(greatest({prediction}, {double_literal(low)}), {double_literal(high)}))"


def quantize_score(score: str) -> str:
    """Quantize a score to an integer with nine-decimal precision."""
    return f"floor(({score}) * {double_literal(SCORE_SCALE)} + 0.5D)"


def descending_score_key(score: str) -> str:
    """Return an ascending sort key that puts the highest score first, with nine-decimal precision."""
    return f"-{quantize_score(score)}"


def snap_to_zero(value: str) -> str:
    """Replace near-zero values with 0 to suppress rounding error."""
    return f"IF(abs({value}) < {double_literal(1 / SCORE_SCALE)}, 0D, {value})"


def safe_divide(numerator: str, denominator: str | int) -> str:
    """Divide, returning 0 if the denominator is 0 or either operand is null."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def sparsity(n_entries: str, n_rows: str, n_columns: str) -> str:
    """Return the fraction of empty cells in a matrix, or null if it has no cells."""
    return f"1 - try_divide({n_entries}, CAST({n_rows} AS DOUBLE) * {n_columns})"


def harmonic_mean(left: str, right: str) -> str:
    """Return the harmonic mean of two rates, as in the F1 score, or 0 if both are 0."""
    return f"IF({left} + {right} = 0, 0D, 2 * {left} * {right} / ({left} + {right}))"


def rmse(prediction: str) -> str:
    """Return an aggregate for the root mean squared error against ``rating``, ignoring null predictions."""
    return f"sqrt(avg(pow(rating - ({prediction}), 2)))"


def mae(prediction: str) -> str:
    """Return an aggregate for the mean absolute error against ``rating``, ignoring null predictions."""
    return f"avg(abs(rating - ({prediction})))"


def dot(left: str, right: str, size: int = 0) -> str:
    """Return the dot product of two arrays, or null if either is null.

    The sum is unrolled for arrays of the expected ``size``, because Spark compiles arithmetic but interprets lambdas.
    """
    fallback = f"aggregate(zip_with({left}, {right}, (x, y) -> DOUBLE(x) * y), 0D, (total, term) -> total + term)"
    if not 0 < size <= MAX_UNROLLED_TERMS:
        return fallback
    terms = " + ".join(f"DOUBLE({left}[{i}]) * {right}[{i}]" for i in range(size))
    return f"IF(size({left}) = {size} AND size({right}) = {size}, 0D + {terms}, {fallback})"


def array_of(elements: Iterable[object]) -> str:
    """Build an array from SQL expressions or numbers."""
    return f"array({', '.join(map(str, elements))})"


def struct_of(**fields: object) -> str:
    """Build a struct from named SQL expressions or numbers."""
    return (
        f"named_struct({', '.join(f'{name!r}, {sql}' for name, sql in fields.items())})"
    )


def pair_hash(user: str, item: str) -> str:
    """Return a deterministic hash of a user-item pair. The modulus is applied to each id first to avoid overflow."""
    user_term = f"{HASH_USER_MULTIPLIER} * pmod({user}, {HASH_MODULUS})"
    item_term = f"{HASH_ITEM_MULTIPLIER} * pmod({item}, {HASH_MODULUS})"
    return f"CAST(({user_term} + {item_term}) % {HASH_MODULUS} AS INT)"
