"""Shared vector search utilities: vector validation, query block and shard partitioning, and top-k ranking."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tarn.llm.batches import segment_ids, segment_positions
from tarn.operators.sizes import get_shuffle_partitions

BLOCK_QUERIES = 2048
SHARD_ROWS = 8192
CELLS_PER_TASK = 16

# Takes a query block and a shard sorted by id. For each query, yields the output columns that follow `query_id`.
CellSearch = Callable[[pa.Table, pa.Table], Iterable[tuple[np.ndarray, ...]]]


def is_finite(vector: Column) -> Column:
    """Check that a vector is non-null and has no null, NaN or infinite components."""
    return F.coalesce(
        F.forall(vector, lambda x: F.abs(x.cast("double")) < float("inf")), F.lit(False)
    )


def max_dimension(*columns: pa.Array | pa.ChunkedArray) -> int:
    """Return the largest vector dimension across `columns`."""
    return max(
        pc.max(pc.list_value_length(vectors)).as_py() or 0 for vectors in columns
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Build a matrix with one row per vector, zero-padded to `dimension`."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    if (lengths == dimension).all():
        return values.reshape(len(lengths), dimension)
    matrix = np.zeros((len(lengths), dimension), values.dtype)
    matrix[segment_ids(lengths), segment_positions(lengths)] = values
    return matrix


@dataclass(frozen=True)
class SearchGrid:
    """A grid of query blocks and corpus shards, both hash-partitioned by id so duplicate vectors don't cause skew.

    A task holds one block and one shard at a time, regardless of the size of either table.
    """

    blocks: int
    shards: int

    @staticmethod
    def sized(
        num_queries: int, num_rows: int, block_queries: int, shard_rows: int
    ) -> SearchGrid:
        """Create a grid with about `block_queries` queries per block and `shard_rows` rows per shard."""
        return SearchGrid(
            max(1, -(-num_queries // block_queries)), max(1, -(-num_rows // shard_rows))
        )

    def search(
        self,
        queries: DataFrame,
        corpus: DataFrame,
        search_fn: CellSearch,
        schema: pa.Schema,
    ) -> DataFrame:
        """Run `search_fn` for each block of `queries` against each shard of `corpus`."""

        def search_cell(block: pa.Table, shard: pa.Table) -> pa.Table:
            if not block.num_rows or not shard.num_rows:
                return schema.empty_table()
            results = list(search_fn(block, shard.sort_by("vec_id")))
            query_ids = np.repeat(
                block["query_id"].to_numpy(), [len(columns[0]) for columns in results]
            )
            return pa.table(
                [query_ids, *map(np.concatenate, zip(*results))], schema=schema
            )

        def group_by_cell(df: DataFrame, block: Column, shard: Column):
            cells = df.select("*", block.alias("block"), shard.alias("shard"))
            return cells.repartition(num_partitions, "block", "shard").groupBy(
                "block", "shard"
            )

        num_partitions = max(
            get_shuffle_partitions(corpus), self.blocks * self.shards // CELLS_PER_TASK
        )
        query_groups = group_by_cell(
            queries,
            _hash_bucket(self.blocks, "query_id"),
            _explode_buckets(self.shards),
        )
        corpus_groups = group_by_cell(
            corpus, _explode_buckets(self.blocks), _hash_bucket(self.shards, "vec_id")
        )
        return query_groups.cogroup(corpus_groups).applyInArrow(
            search_cell, from_arrow_schema(schema)
        )


def top_k_per_query(scored_df: DataFrame, k: int, order_by: Column) -> DataFrame:
    """Return each query's top `k` rows by `order_by`, with a 1-based `rank`. Ties go to the smaller `vec_id`."""
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(order_by, "vec_id")
    )
    return scored_df.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _hash_bucket(num_buckets: int, key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(num_buckets)).cast("int")


def _explode_buckets(num_buckets: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))
