"""A Parquet table with upserts by key, whose cost scales with the size of the changes rather than the table.

Keys are hashed into buckets. Each upsert writes a version containing only its own rows, plus a manifest listing each
bucket's layers. A bucket is compacted only when it has too many layers, and a large, older layer is included only
once the newer ones reach a significant fraction of its size. This limits write amplification to a few rewrites per row.

The bucket count scales with the row count: a table that outgrows its buckets is rehashed into over twice as many.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame

from tastemill.frames import (
    broadcast_if_small,
    with_sql_columns,
    create_small_df,
    union_by_name,
    collect_aggregates,
)
from tastemill.operators.ordering import top_k
from tastemill.sources.folders import (
    Location,
    iter_complete_versions,
    find_current_version,
    new_version,
)
from tastemill.sources.sinks import MAX_ROWS_PER_FILE

CHANGES, COMPACTED = "changes", "compacted"
MANIFEST_FILE = "layers.json"

# Compaction includes the next older layer while its row count is at most this multiple of the rows already selected.
COMPACTION_GROWTH_FACTOR = 4


class Layer(NamedTuple):
    """A subset of a bucket's rows with unique keys. Folder names sort from oldest to newest."""

    folder: str
    bucket: int
    n_rows: int


@dataclass(frozen=True)
class UpsertTable:
    """A versioned, hash-bucketed table that starts with one bucket per core by default.

    The bucket count grows once the average bucket exceeds ``rows_per_bucket`` rows.
    """

    folder: Location
    schema: str
    key: list[str]
    max_layers: int = 8
    n_buckets: int | None = None
    rows_per_bucket: int = MAX_ROWS_PER_FILE

    def version(self) -> str | None:
        """Return the current version name, or None before the first write."""
        current = find_current_version(self.folder)
        return current and current.name

    def read(self) -> DataFrame:
        """Read the current snapshot. Base layers avoid a shuffle as long as the newer layers' keys can be broadcast."""
        buckets = [layers for layers in self._buckets() if layers]
        base_df = self._scan(layers[0] for layers in buckets).drop("age")
        change_layers = [layer for layers in buckets for layer in layers[1:]]
        if not change_layers:
            return base_df
        changes_df = self._scan(change_layers)
        changed_keys_df = broadcast_if_small(
            changes_df.select(*self.key), sum(layer.n_rows for layer in change_layers)
        )
        latest_df = (
            self._newest(changes_df)
            if max(map(len, buckets)) > 2
            else changes_df.drop("age")
        )
        return union_by_name(
            [latest_df, base_df.join(changed_keys_df, self.key, "left_anti")]
        )

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows for the given keys, reading only their buckets. Small key sets are broadcast."""
        buckets = self._buckets()
        key_stats = collect_aggregates(
            keys_df,
            n_keys="count(*)",
            buckets=f"collect_set({self._bucket_of(len(buckets))})",
        )
        candidates_df = self._scan(
            layer for bucket in key_stats["buckets"] for layer in buckets[bucket]
        )
        lookup_keys_df = broadcast_if_small(
            keys_df.select(*self.key), key_stats["n_keys"]
        )
        return self._newest(candidates_df.join(lookup_keys_df, self.key, "left_semi"))

    def changes_after(self, version: str) -> DataFrame:
        """Return all rows upserted after ``version``, including those that have since been overwritten."""
        newer_versions = takewhile(
            lambda v: v.name != version, iter_complete_versions(self.folder)
        )
        return union_by_name(
            [
                self._nothing(),
                *(
                    (v / CHANGES).read_parquet(self.schema).drop("bucket")
                    for v in newer_versions
                ),
            ]
        )

    def upsert(self, df: DataFrame) -> None:
        """Insert or replace rows by key. Keys in ``df`` must be unique. The operation is idempotent."""
        buckets = self._buckets()
        with new_version(self.folder) as version:
            self._add_layers(df, version, CHANGES, buckets)
            all_layers = [layer for layers in buckets for layer in layers]
            n_required_buckets = math.ceil(
                sum(layer.n_rows for layer in all_layers) / self.rows_per_bucket
            )
            if n_required_buckets > len(buckets):
                layers_to_compact, buckets = all_layers, [
                    [] for _ in range(2 * n_required_buckets)
                ]
            else:
                layers_to_compact = [
                    layer
                    for layers in buckets
                    if len(layers) > self.max_layers
                    for layer in _pop_layers_to_compact(layers)
                ]
            if layers_to_compact:
                self._add_layers(
                    self._newest(self._scan(layers_to_compact)),
                    version,
                    COMPACTED,
                    buckets,
                )
            (version / MANIFEST_FILE).write_json(buckets)

    def _buckets(self) -> list[list[Layer]]:
        """Return the layers of each bucket, oldest first."""
        if current := find_current_version(self.folder):
            return [
                list(map(Layer._make, layers))
                for layers in (current / MANIFEST_FILE).read_json()
            ]
        return [
            []
            for _ in range(
                self.n_buckets or self.folder.spark.sparkContext.defaultParallelism
            )
        ]

    def _bucket_of(self, n_buckets: int) -> str:
        return f"INT(pmod(xxhash64({', '.join(self.key)}), {n_buckets}))"

    def _add_layers(
        self, df: DataFrame, version: Location, subdir: str, buckets: list[list[Layer]]
    ) -> None:
        bucketed_df = with_sql_columns(df, bucket=self._bucket_of(len(buckets))).hint(
            "rebalance", "bucket"
        )
        bucketed_df.write.option("maxRecordsPerFile", MAX_ROWS_PER_FILE).partitionBy(
            "bucket"
        ).parquet((version / subdir).path)
        written_df = (version / subdir).read_parquet(f"{self.schema}, bucket int")
        for bucket, n_rows in written_df.groupBy("bucket").count().collect():
            buckets[bucket].append(Layer(f"{version.name}/{subdir}", bucket, n_rows))

    def _scan(self, layers: Iterable[Layer]) -> DataFrame:
        """Read the layers and add an ``age`` column, where lower values are newer."""
        paths_by_folder: dict[str, list[str]] = {}
        for layer in sorted(layers, reverse=True):
            paths_by_folder.setdefault(layer.folder, []).append(
                (self.folder / layer.folder / f"bucket={layer.bucket}").path
            )
        dfs = [
            self.folder.spark.read.schema(self.schema).parquet(*paths)
            for paths in paths_by_folder.values()
        ]
        return union_by_name(
            with_sql_columns(df, age=str(age))
            for age, df in enumerate(dfs or [self._nothing()])
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        return top_k(df, self.key, ["age"], 1).drop("age", "place")

    def _nothing(self) -> DataFrame:
        return create_small_df(self.folder.spark, [], self.schema)


def _pop_layers_to_compact(layers: list[Layer]) -> list[Layer]:
    """Pop and return a bucket's two newest layers, plus older ones while they are within the growth factor."""
    selected = [layers.pop(), layers.pop()]
    while layers and layers[-1].n_rows <= COMPACTION_GROWTH_FACTOR * sum(
        layer.n_rows for layer in selected
    ):
        selected.append(layers.pop())
    return selected
