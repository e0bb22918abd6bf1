"""Group near-duplicate documents using a Hamming join of b-bit MinHash signatures.

1. Documents with identical shingle sets are linked up front and reduced to one representative.
2. The Hamming join connects all signatures within its radius into candidate groups.
3. Each document is verified against the hub assigned by the join, which links most of a cluster of variants in time
   linear in its size.
4. Any pairs in a candidate group that are still unconnected are verified too.

Verification is exact, using the full shingle sets, and only the texts being verified are shuffled. The cost is
quadratic only for documents that are very similar without being linked, and even then the work is split into tiles
of bounded size.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tastemill.frames import (
    broadcast_if_small,
    run_concurrently,
    with_sql_columns,
    union_by_name,
    aggregate_by,
)
from tastemill.llm.arrays import ragged_to_list_array
from tastemill.llm.blocks import (
    ID_ONLY,
    map_texts,
    packed,
    expand_passthrough,
    sanitize_utf8,
)
from tastemill.llm.components import connected_components
from tastemill.llm.hamming_join import Chunking, MultiIndex
from tastemill.llm.pair_tiles import (
    link_labels,
    build_cross_label_tiles,
    build_hub_tiles,
)
from tastemill.llm.shingles import ShingleSets
from tastemill.workspace import staged, staged_for_lookup, stage_with_metrics

SHINGLES_PER_BLOCK = 250_000
TEXTS_PER_BLOCK = 512


@dataclass(frozen=True)
class Resemblance:
    """Similarity threshold and recall settings for near-duplicate detection.

    Two documents are linked if the Jaccard similarity of their ``shingle_words``-word shingle sets is at least
    ``threshold``. ``miss_rate`` is the probability that a pair exactly at the threshold falls outside the join radius;
    it drops steeply for more similar pairs. Signatures keep ``bits`` bits (at most 16) of each MinHash value.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-6
    bits: int = 16


def find_near_duplicate_groups(
    documents: DataFrame, settings: Resemblance = Resemblance()
) -> DataFrame:
    """Return the integer ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` flag for each row.

    ``component_id`` is the smallest ``doc_id`` in the connected component, and that document is the one kept. Texts
    that are null or have no words are never linked. Rows with a null id are never linked and are always kept. Rows that
    share an id count as one document with all their links. Texts are never truncated, other columns are ignored, and
    empty input produces empty output.
    """
    chunking = Chunking.choose(settings.threshold, settings.miss_rate)
    sketches = staged(_compute_signatures(documents, settings, chunking.length))
    valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    weight_sql = f"least(1D, greatest(max(n_shingles) / {SHINGLES_PER_BLOCK}, 1 / {TEXTS_PER_BLOCK}))"
    distinct_sets = staged(
        aggregate_by(
            valid_sketches,
            ["digest"],
            id="bigint(min(doc_id))",
            weight=weight_sql,
            signature="first(signature)",
        )
    )
    exact_edges = (
        valid_sketches.join(distinct_sets, "digest")
        .filter("doc_id != id")
        .selectExpr("bigint(doc_id) AS id", "id AS root")
    )
    weights = distinct_sets.select("id", "weight")

    index = MultiIndex.build(distinct_sets, chunking)
    hubs = staged(index.hubs().join(weights, "id"))
    candidate_groups, hub_components = run_concurrently(
        documents.sparkSession,
        [
            lambda: index.neighbourhoods(hubs),
            lambda: connected_components(
                _verify_candidates(build_hub_tiles(hubs), documents, settings)
            ),
        ],
    )
    members = (
        candidate_groups.selectExpr(
            "explode(array(id, root)) AS id", "root AS group_id"
        )
        .distinct()
        .join(weights, "id")
    )
    labelled_members = staged(
        with_sql_columns(
            members.join(hub_components, "id", "left"), label="coalesce(root, id)"
        )
    )
    cross_label_edges = staged(
        _verify_candidates(
            build_cross_label_tiles(labelled_members), documents, settings
        )
    )

    components = connected_components(
        union_by_name([exact_edges, hub_components, cross_label_edges])
    ).withColumnRenamed("id", "doc_id")
    return sketches.join(components, "doc_id", "left").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(root, doc_id) AS component_id",
        "root IS NULL AS kept",
    )


def drop_near_duplicates(
    documents: DataFrame, settings: Resemblance = Resemblance()
) -> DataFrame:
    """Keep one document per group, with all its columns. For duplicate ids, keep the row whose text sorts first."""
    groups = find_near_duplicate_groups(documents, settings).filter(
        "doc_id IS NOT NULL"
    )
    affected_ids = aggregate_by(groups, ["doc_id", "kept"], n_rows="count(*)").filter(
        "NOT kept OR n_rows > 1"
    )
    affected_ids, metrics = stage_with_metrics(
        affected_ids, n_ids="count(*)", n_repeated="count_if(kept)"
    )
    rows = documents.select("doc_id", "text", packed(documents.columns))
    deduplicated = rows.join(
        broadcast_if_small(affected_ids, metrics["n_ids"]), "doc_id", "left_anti"
    )
    if metrics["n_repeated"]:
        duplicate_id_rows = rows.join(
            broadcast_if_small(affected_ids.filter("kept"), metrics["n_repeated"]),
            "doc_id",
            "left_semi",
        )
        deduplicated = union_by_name(
            [
                deduplicated,
                aggregate_by(
                    duplicate_id_rows,
                    ["doc_id"],
                    passed="min_by(passed, coalesce(text, ''))",
                ),
            ]
        )
    return expand_passthrough(deduplicated)


def _compute_signatures(
    documents: DataFrame, settings: Resemblance, length: int
) -> DataFrame:
    def sketch_texts(texts: pa.Array) -> tuple[np.ndarray, list[bytes], pa.Array]:
        shingle_sets = ShingleSets.of(texts, settings.shingle_words)
        signatures = shingle_sets.signatures(length, settings.bits)
        return (
            shingle_sets.sizes,
            shingle_sets.digests(),
            ragged_to_list_array(
                signatures.ravel(), length * np.arange(len(texts) + 1)
            ),
        )

    return map_texts(
        documents,
        lambda: sketch_texts,
        "n_shingles bigint, digest binary, signature array<smallint>",
        ID_ONLY,
    )


def _verify_candidates(
    tiles: DataFrame, documents: DataFrame, settings: Resemblance
) -> DataFrame:
    """Return the edges in ``tiles`` confirmed by exact Jaccard similarity, compared using integer arithmetic."""
    numerator, denominator = (
        Fraction(str(settings.threshold)).limit_denominator().as_integer_ratio()
    )

    def make_jaccard_matcher(
        texts: pa.Array,
    ) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        shingle_sets = ShingleSets.of(texts, settings.shingle_words)
        overlaps = shingle_sets.overlaps()
        is_match = denominator * overlaps >= numerator * np.maximum(
            np.add.outer(shingle_sets.sizes, shingle_sets.sizes) - overlaps, 1
        )
        return lambda rows, columns: is_match[rows[:, None], columns]

    texts = documents.select(
        col("doc_id").cast("bigint").alias("id"), sanitize_utf8().alias("text")
    )
    return link_labels(
        texts.join(staged_for_lookup(tiles), "id"), "text", make_jaccard_matcher
    )
