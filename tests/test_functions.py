from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tastemill.functions import arrays, dates, scores, text
from tastemill.reporting import format_text_table


@pytest.mark.parametrize(
    ("expression", "expected"),
    [
        (scores.clip("7.5D"), 5),
        (scores.clip("-1D"), 1),
        (scores.clip("DOUBLE('NaN')"), None),
        (scores.clip("DOUBLE(NULL)"), None),
        (
            f"{scores.quantize_score('0.1D + 0.2D')} = {scores.quantize_score('0.3D')}",
            True,
        ),
        (scores.snap_to_zero("1e-12"), 0),
        (scores.harmonic_mean("0D", "0D"), 0),
        (scores.sparsity("0", "0", "0"), None),
        (
            scores.pair_hash(f"{2**63 - 1}L", "-5"),
            (7919 * (2**63 - 1) - 104729 * 5) % 10007,
        ),
        (dates.time_bin("DATE'1998-12-31'"), -1),
        (dates.time_bin("DATE'1999-01-31'"), 1),
        (text.normalize_title("' Été:  the 8½th_Cut! '"), "été the 8½th_cut"),
        (text.extract_title_year("'Up (II) (1999) (2001)'"), 1999),
        (text.strip_trailing_year("'Up (1999) (2001) '"), "Up (1999) "),
        (text.parse_id("'007'"), 7),
        (text.parse_id(r"'7\n'"), None),
        (text.parse_id("'٧'"), None),
    ],
)
def test_expression(spark, expression, expected):
    assert spark.sql(f"SELECT {expression}").first()[0] == expected


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 4), st.sampled_from([-2.5, 0, 0.3, 0.1 + 0.2, 0.7, 9]))
    ),
    st.integers(1, 4),
)
def test_top_k_per_group_matches_stable_sort(rows, k):
    rows = sorted(rows, key=lambda row: row[0])
    expected = []
    for _, group_indices in groupby(range(len(rows)), key=lambda i: rows[i][0]):
        expected += enumerate(
            sorted(group_indices, key=lambda i: -round(rows[i][1], 9))[:k], 1
        )
    groups, values = np.array(rows).reshape(-1, 2).T
    indices, ranks = arrays.top_k_per_group(groups, values, k)
    assert list(zip(ranks, indices)) == expected


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 49), min_size=1))
def test_factorize_bounded_keys_round_trips(keys):
    unique_keys, codes = arrays.factorize_bounded_keys(np.array(keys), 50)
    assert unique_keys.tolist() == sorted(set(keys))
    assert unique_keys[codes].tolist() == keys


def test_hashed_uniform_depends_only_on_id_and_seed():
    ids = np.array([1, 2**32 + 1, -1, *range(2, 500)])
    samples = arrays.hashed_uniform(ids, 8, seed=45)
    assert np.array_equal(
        arrays.hashed_uniform(ids[::-1], 4, seed=45), samples[::-1, :4]
    )
    assert (
        len(np.unique([samples, arrays.hashed_uniform(ids, 8, seed=46)]))
        == 2 * samples.size
    )
    assert samples.mean() == pytest.approx(0.5, abs=0.02)


def test_format_text_table_aligns_text_left_and_numbers_right():
    rows = [{"model": "mean", "rmse": 1.12964}, {"model": "static bias", "rmse": None}]
    assert (
        format_text_table(rows, ["model", "rmse"])
        == "model          rmse\nmean         1.1296\nstatic bias       -"
    )
