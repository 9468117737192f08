"""An incrementally updated lookup table, bucketed by key so that lookups avoid shuffling it."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from lotwatch.operators.joins import null_safe_join
from lotwatch.sources.journal import (
    Batch,
    Journal,
    committing_writer,
    allocate_next_batch,
)
from lotwatch.sources.storage import qualify_path, generate_unique_name

MIN_BUCKETS = 8
ROWS_PER_BUCKET = 1_000_000


class Layer(NamedTuple):
    """One write, with a sorted file per bucket. It keeps the ``depth`` oldest layers and supersedes the rest."""

    batch: Batch
    progress: int
    depth: int
    rows: int
    buckets: int


def _compute_num_buckets(n_rows: int) -> int:
    n_buckets = MIN_BUCKETS
    while n_buckets * ROWS_PER_BUCKET < n_rows:
        n_buckets *= 4
    return n_buckets


class BucketedTable:
    """LSM-style layers of Parquet written with ``bucketBy``. ``merge`` reduces rows of the schema to one per key.

    Each write compacts the newest layers into its own until the next is over twice its size. This keeps the layer count
    logarithmic, and a small batch never rewrites large old layers. All are rebucketed when they outgrow their buckets.
    The layout is encoded in the folder names, so any application can open the table without a persistent metastore.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: str,
        merge: Callable[[DataFrame], DataFrame],
    ):
        self.spark = spark
        self.schema = schema
        self.key = key
        self.merge = merge
        self.journal = Journal(spark, qualify_path(spark, path), schema)

    def layers(self) -> list[Layer]:
        """Return the active layers, oldest and largest first."""
        layers = []
        for batch in self.journal.batches():
            layer = Layer(batch, *map(int, batch.label.split(".")))
            layers[layer.depth :] = [layer]
        return layers

    def progress(self) -> int:
        """Return the source offset recorded by the last committed write, or 0 if there is none."""
        return max((layer.progress for layer in self.layers()), default=0)

    @contextmanager
    def _catalog_entry(self) -> Iterator[str]:
        """Yield a temporary table name, as bucketing needs a catalog. The table is external, so DROP keeps its files."""
        table_name = f"lotwatch_{generate_unique_name()}"
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")

    def add(
        self, rows: DataFrame, n_rows: int, source_offset: int, *, replace: bool = False
    ) -> None:
        """Merge rows into the table, or overwrite it if ``replace`` is set. ``n_rows`` is an upper bound."""
        layers = [] if replace else self.layers()
        batches_to_compact = []
        required_buckets = _compute_num_buckets(
            n_rows + sum(layer.rows for layer in layers)
        )
        while layers and (
            layers[-1].rows <= 2 * n_rows or layers[-1].buckets < required_buckets
        ):
            n_rows += layers[-1].rows
            batches_to_compact.append(layers.pop().batch)
        n_buckets = layers[-1].buckets if layers else required_buckets
        merged_df = self.merge(
            rows.unionByName(self.journal.read(batches_to_compact))
        ).repartition(n_buckets, self.key)
        batch = allocate_next_batch(
            self.spark,
            self.journal.path,
            f"{source_offset}.{len(layers)}.{n_rows}.{n_buckets}",
        )
        with self._catalog_entry() as table_name:
            writer = (
                committing_writer(merged_df)
                .bucketBy(n_buckets, self.key)
                .sortBy(self.key)
            )
            writer.saveAsTable(table_name, "parquet", path=batch.path)

    def _scan(self, layer: Layer) -> DataFrame:
        bucket_spec = f"CLUSTERED BY ({self.key}) SORTED BY ({self.key}) INTO {layer.buckets} BUCKETS"
        escaped_path = layer.batch.path.replace("\\", "\\\\").replace("'", "\\'")
        with self._catalog_entry() as table_name:
            self.spark.sql(
                f"CREATE TABLE {table_name} ({self.schema}) USING parquet {bucket_spec} LOCATION '{escaped_path}'"
            )
            return self.spark.table(table_name)

    def _merged(self, filter_layer: Callable[[DataFrame], DataFrame]) -> DataFrame:
        layer_dfs = [filter_layer(self._scan(layer)) for layer in self.layers()] or [
            self.journal.read([])
        ]
        return (
            self.merge(reduce(DataFrame.unionByName, layer_dfs))
            if len(layer_dfs) > 1
            else layer_dfs[0]
        )

    def read(self) -> DataFrame:
        """Read the whole table."""
        return self._merged(lambda layer_df: layer_df)

    def look_up(self, wanted: DataFrame, max_keys: int) -> DataFrame:
        """Look up at most ``max_keys`` keys with a shuffle hash join that hashes the keys and streams each bucket.

        If there are too many keys for that, they outnumber the table's rows and the table is cheaper to shuffle.
        """
        keys_df = wanted.select(self.key).dropna().distinct()
        n_buckets = max((layer.buckets for layer in self.layers()), default=MIN_BUCKETS)
        if max_keys > n_buckets * ROWS_PER_BUCKET:
            return self._merged(
                lambda layer_df: null_safe_join(
                    layer_df, keys_df, [self.key], "left_semi"
                )
            )
        partitioned_keys_df = keys_df.repartition(n_buckets, self.key).hint(
            "shuffle_hash"
        )
        return self._merged(
            lambda layer_df: layer_df.join(partitioned_keys_df, self.key, "left_semi")
        )
