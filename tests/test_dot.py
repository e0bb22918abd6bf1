"""Test that the unrolled dot product matches the generic implementation."""

from tastemill.functions.scores import dot
from tests.support import make_df, to_tuples


def test_size_hint_does_not_change_dot_product(spark):
    arrays = [
        [0.1, 0.7, 1e9],
        [3.0, -0.3, 1e-9],
        [1.0, None, 2.0],
        [2.0, 5.0],
        [1.0] * 4,
        [],
        None,
    ]
    pairs = make_df(
        spark,
        [(a, b) for a in arrays for b in arrays],
        "a array<double>, b array<double>",
    )
    unrolled, generic = zip(
        *to_tuples(pairs.selectExpr(dot("a", "b", 3), dot("a", "b")))
    )
    assert unrolled == generic and 29.0 in unrolled
