import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tastemill.llm import components, hamming_join, near_duplicates
from tastemill.llm.components import EDGE_SCHEMA, connected_components
from tastemill.llm.hamming_join import Chunking, MultiIndex
from tastemill.llm.near_duplicates import (
    Resemblance,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tastemill.llm.pair_tiles import (
    TILE_KEY,
    build_cross_label_tiles,
    build_overlapping_group_tiles,
)
from tastemill.llm.shingles import ShingleSets
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    make_df,
    split_lowercase_words,
    generate_words,
)


def reference_connected_components(n_nodes, edges):
    groups = [{node} for node in range(n_nodes)]
    for src, dst in edges:
        merged = groups[src] | groups[dst]
        for node in merged:
            groups[node] = merged
    return [min(group) for group in groups]


def shingles(text, size):
    words = split_lowercase_words(text)
    return {
        tuple(words[start : start + size])
        for start in range(max(1, len(words) - size + 1))
    } - {()}


def apply_random_edits(words, n_edits, rng):
    words = list(words)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**9)}"
    return words


def test_connected_components_of_chain_and_star_across_multiple_tasks(
    spark, monkeypatch
):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 60)
    chain = random.Random(4).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((150, leaf) for leaf in range(100, 200)),
        (201, 200),
        (200, 201),
    ]
    roots = dict(
        connected_components(
            make_df(spark, edges, EDGE_SCHEMA).repartition(4)
        ).collect()
    )
    assert roots == {
        node: root
        for node, root in enumerate(reference_connected_components(202, edges))
        if node != root
    }


@pytest.mark.parametrize("chunking", [Chunking(2, 6, 1), Chunking(1, 10, 2)])
def test_hamming_join_components_match_brute_force(spark, monkeypatch, chunking):
    monkeypatch.setattr(hamming_join, "SIGNATURES_PER_BLOCK", 3)
    signatures = np.random.default_rng(5).integers(0, 3, (300, chunking.length))
    pairs_within_radius = np.argwhere(
        (signatures[:, None] != signatures).sum(2) <= chunking.radius
    )
    signatures_df = make_df(
        spark, enumerate(signatures.tolist()), "id bigint, signature array<smallint>"
    )
    index = MultiIndex.build(signatures_df, chunking)
    edges_df = index.neighbourhoods(index.hubs())
    expected = reference_connected_components(300, pairs_within_radius)
    assert (
        reference_connected_components(300, edges_df.collect()) == expected
        and 50 < len(set(expected)) < 250
    )


def test_signature_agreement_approximates_jaccard_similarity():
    words = [f"w{i}" for i in range(1_000)]
    shingle_sets = ShingleSets.of(
        pa.array([" ".join(words[:900]), None, " ".join(words[100:])]), 1
    )
    left, _, right = shingle_sets.signatures(4_000, 16)
    assert shingle_sets.overlaps()[0, 2] == 800 and (
        left == right
    ).mean() == pytest.approx(0.8, abs=0.02)


def test_chunking_meets_target_miss_rate_or_raises():
    assert Chunking(1, 2, 1).miss_rate(0.9) == pytest.approx(0.1**2)
    assert Chunking.choose(0.85, 1e-6) == Chunking(19, 6)
    assert Chunking(19, 6).miss_rate(0.85) < 1e-6 < Chunking(18, 6).miss_rate(0.85)
    with pytest.raises(ValueError, match="miss"):
        Chunking.choose(0.01, 1e-6)


def test_mostly_connected_group_produces_few_small_tiles(spark):
    members_df = spark.range(5_000).selectExpr(
        "1L AS group_id", "id", "IF(id < 10, id, -1) AS label", "0.01D AS weight"
    )
    tile_sizes = [
        row["count"]
        for row in build_cross_label_tiles(members_df)
        .groupBy(*TILE_KEY)
        .count()
        .collect()
    ]
    assert max(tile_sizes) < 150 and sum(tile_sizes) < 6_000


def test_cluster_shared_by_many_groups_is_tiled_once_and_covers_all_cross_label_pairs(
    spark,
):
    memberships_df = spark.range(20 * 103).selectExpr(
        "id DIV 103 AS group_id", "id % 103 AS id"
    )
    labelled_df = memberships_df.selectExpr(
        "*", "IF(id < 3, id, 3) AS label", "0.01D AS weight"
    )
    n_rows, covered_pairs = 0, set()
    for tiles_pdf in (
        tiles_df.toPandas() for tiles_df in build_overlapping_group_tiles(labelled_df)
    ):
        n_rows += len(tiles_pdf)
        for (_, left_block, right_block), tile in tiles_pdf.groupby(list(TILE_KEY)):
            covered_pairs |= {
                (a, b)
                for a in tile.id[tile.block == left_block]
                for b in tile.id[tile.block == right_block]
            }
    assert covered_pairs >= {
        (singleton_id, other_id) for singleton_id in range(3) for other_id in range(103)
    }
    assert n_rows < 200


def test_groups_match_brute_force_for_dense_clusters_near_threshold(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TEXTS_PER_BLOCK", 16)
    monkeypatch.setattr(hamming_join, "SIGNATURES_PER_BLOCK", 16)
    rng = random.Random(6)
    edit_chain = [generate_words(1, 120)]
    for _ in range(40):
        edit_chain.append(apply_random_edits(edit_chain[-1], 2, rng))
    dense_cluster = [
        apply_random_edits(generate_words(2, 150), rng.randrange(1, 7), rng)
        for _ in range(120)
    ]
    shared_prefix_docs = [
        generate_words(3, 60) + generate_words(seed, 40) for seed in range(10, 40)
    ]
    unique_words = [f"w{i}" for i in range(23)]
    at_threshold = [
        unique_words[:19],
        unique_words[:22],
        unique_words[::-1][:19],
        unique_words[::-1],
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "two words",
        *map(" ".join, edit_chain + dense_cluster + shared_prefix_docs + at_threshold),
    ]
    rng.shuffle(texts)
    shingle_sets = [shingles(text, 3) for text in texts]
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j) for (i, a), (j, b) in pairs if a and 100 * len(a & b) >= 85 * len(a | b)
    ]
    roots = reference_connected_components(len(texts), edges)
    rows = collect_sorted_by_id(
        find_near_duplicate_groups(documents(spark, texts), Resemblance(3, 0.85))
    )
    assert list(map(tuple, rows)) == [
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in enumerate(roots)
    ]


def test_keeps_one_document_per_group_with_edge_case_ids_and_long_texts(spark):
    long_doc_words = generate_words(8, 200_000)
    rows = [(-5, " ".join(long_doc_words)), (2**40, " ".join(long_doc_words[9:]))]
    rows += [(1, "a b"), (1, "a b"), (2, "A  b"), (None, "a b"), (3, None)]
    deduplicated_df = drop_near_duplicates(
        make_df(spark, rows).selectExpr("*", "7 AS id", "8 AS kept", "9 AS root")
    )
    assert deduplicated_df.columns == ["doc_id", "text", "id", "kept", "root"]
    assert sorted(str(row.doc_id) for row in deduplicated_df.collect()) == [
        "-5",
        "1",
        "3",
        "None",
    ]
