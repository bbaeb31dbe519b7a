"""Approximate nearest neighbour search using multi-index hashing.

Each vector is quantised to a learned binary code and hash-partitioned by id into bounded-size shards, so duplicate
vectors do not cause skew. A task processes one shard and one block of queries. It finds all codes within a Hamming
radius of each query's code and reranks those candidates by exact distance. The radius is calibrated on sample
queries: it is the smallest one that reaches the target recall against a brute-force search.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from kerbside.llm.batches import Batches, map_batches
from kerbside.llm.binary_codes import (
    BinaryQuantizer,
    MultiIndexHashTables,
    hamming_distance,
)
from kerbside.operators.ranking import keep_first
from kerbside.sources.scratch import write_scratch_table


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 10, recall: float = 0.98
) -> DataFrame:
    """Index `vectors` and search them with a radius calibrated for `recall`. See `VectorIndex` for input rules."""
    index = VectorIndex.build(vectors)
    return index.search(queries, k, index.radius_for(recall, k))


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    embedding = col("embedding")
    is_finite = forall(
        embedding, lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    is_valid = (
        col("vec_id").isNotNull()
        & is_finite
        & exists(embedding, lambda value: value != 0)
    )
    return keep_first(
        vectors.filter(is_valid).select(col("vec_id").cast("long"), "embedding"),
        ["vec_id"],
        ["embedding"],
    )


def _sample_vectors(vectors: DataFrame, size: int, seed: int) -> DataFrame:
    return (
        vectors.select("vec_id", "embedding")
        .orderBy(xxhash64("vec_id", lit(seed)), "vec_id")
        .limit(size)
    )


def _to_matrix(list_array: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    return np.asarray(pc.list_flatten(list_array)).reshape(-1, width)


@dataclass(frozen=True)
class VectorIndex:
    """A sharded index of vectors and their binary codes. Reads only `vec_id` and `embedding` from vectors and queries.

    A row is ignored if its id is NULL, or if its vector is NULL, is all zeros, has the wrong dimension, or contains a
    NULL or non-finite component. Rows are deduplicated by id, keeping the vector that sorts first.
    """

    rows: DataFrame
    coder: BinaryQuantizer
    n_shards: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        n_substrings: int = 16,
        substring_bits: int = 12,
        shard_size: int = 8192,
        sample_size: int = 5000,
    ) -> VectorIndex:
        """Index all vectors of the most common dimension, fitting the quantiser on `sample_size` of them."""
        valid_vectors = write_scratch_table(_clean_vectors(vectors))
        dimension_counts = valid_vectors.groupBy(
            F.size("embedding").alias("dimension")
        ).count()
        dimension, n_rows = dimension_counts.orderBy(
            desc("count"), "dimension"
        ).first() or (1, 0)
        valid_vectors = valid_vectors.filter(F.size("embedding") == dimension)
        sample = _to_matrix(
            _sample_vectors(valid_vectors, sample_size, seed=1).toArrow()["embedding"],
            dimension,
        )
        coder = BinaryQuantizer.fit(
            sample.astype(np.float64), n_substrings, substring_bits
        )

        n_shards = max(math.ceil(n_rows / shard_size), 2)
        schema = f"vec_id long, embedding {valid_vectors.schema['embedding'].dataType.simpleString()}, code array<int>"
        encoded_vectors = map_batches(valid_vectors, _with_codes, schema, coder=coder)
        shard = pmod(xxhash64("vec_id"), lit(n_shards)).cast("int")
        return cls(
            write_scratch_table(encoded_vectors.withColumn("shard", shard)),
            coder,
            n_shards,
        )

    def radius_for(self, recall: float, k: int = 10, n_trials: int = 128) -> int:
        """Return the smallest radius that reaches `recall` on the exact `k` neighbours of `n_trials` sampled rows."""
        ground_truth = self.brute_force(_sample_vectors(self.rows, n_trials, seed=2), k)
        distances = np.sort(
            ground_truth.select("hamming").toArrow()["hamming"].to_numpy()
        )
        return (
            int(distances[math.ceil(recall * len(distances)) - 1])
            if len(distances)
            else self.coder.n_bits
        )

    def search(
        self, queries: DataFrame, k: int, radius: int, block_size: int = 8192
    ) -> DataFrame:
        """Return each query's `k` nearest vectors with a code within Hamming `radius`, excluding its own id.

        The result has `query_id`, a 1-based `rank`, `vec_id`, the Euclidean distance as `score`, and `hamming`. Ties
        go to the smaller id. Queries with fewer than `k` results are retried with a radius that covers every code.
        """
        queries = self._prepared(queries)
        results = write_scratch_table(self._nearest(queries, k, radius, block_size))
        complete_query_ids = results.filter(col("rank") == k).select("query_id")
        incomplete_queries = write_scratch_table(
            queries.join(complete_query_ids.toDF("vec_id"), "vec_id", "left_anti")
        )
        fallback_results = self._nearest(
            incomplete_queries, k, self.coder.n_bits, block_size
        )
        return results.join(complete_query_ids, "query_id", "left_semi").unionByName(
            fallback_results
        )

    def brute_force(
        self, queries: DataFrame, k: int, block_size: int = 8192
    ) -> DataFrame:
        """Return the exact `k` nearest neighbours, as ground truth for measuring the recall of `search`."""
        return self._nearest(self._prepared(queries), k, None, block_size)

    def _prepared(self, queries: DataFrame) -> DataFrame:
        return write_scratch_table(
            _clean_vectors(queries).filter(
                F.size("embedding") == len(self.coder.centre)
            )
        )

    def _nearest(
        self, queries: DataFrame, k: int, radius: int | None, block_size: int
    ) -> DataFrame:
        schema = "query_id long, vec_id long, score double, hamming int"
        coder = self.coder
        n_blocks = math.ceil(queries.count() / block_size)

        def search_tile(shard: pa.Table, query_block: pa.Table) -> pa.Table:
            return _search_tile(shard, query_block, coder, k, radius)

        if n_blocks:
            shards = self.rows.withColumn(
                "block", explode(sequence(lit(0), lit(n_blocks - 1)))
            )
            query_blocks = queries.withColumn(
                "block", pmod(F.hash("vec_id"), lit(n_blocks))
            ).withColumn("shard", explode(sequence(lit(0), lit(self.n_shards - 1))))
            tiles = shards.groupBy("shard", "block").cogroup(
                query_blocks.groupBy("shard", "block")
            )
            candidates = tiles.applyInArrow(search_tile, schema)
        else:
            candidates = queries.sparkSession.createDataFrame([], schema).limit(0)
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        return candidates.select(
            "query_id", rank.alias("rank"), "vec_id", "score", "hamming"
        ).filter(col("rank") <= k)


def _with_codes(batches: Batches, coder: BinaryQuantizer) -> Batches:
    for batch in batches:
        codes = coder.encode(_to_matrix(batch["embedding"], len(coder.centre)))
        code_array = pa.FixedSizeListArray.from_arrays(
            pa.array(codes.ravel()), codes.shape[1]
        )
        yield batch.append_column("code", code_array.cast(pa.list_(pa.int32())))


def _search_tile(
    shard: pa.Table,
    query_block: pa.Table,
    coder: BinaryQuantizer,
    k: int,
    radius: int | None,
) -> pa.Table:
    """Return each query's `k` nearest neighbours in one shard. If `radius` is None, scan the whole shard."""
    ids = shard["vec_id"].to_numpy()
    vectors = _to_matrix(shard["embedding"], len(coder.centre))
    codes = _to_matrix(shard["code"], coder.n_bits // coder.substring_bits)
    hash_tables = (
        None
        if radius is None
        else MultiIndexHashTables(codes, coder.substring_bits, radius)
    )
    queries = _to_matrix(query_block["embedding"], len(coder.centre)).astype(np.float64)

    results = [(ids[:0], ids[:0], np.empty(0), np.empty(0, np.int32))]
    for query_id, query, code in zip(
        query_block["vec_id"].to_numpy(), queries, coder.encode(queries)
    ):
        rows = hash_tables.within_radius(code) if hash_tables else np.arange(len(ids))
        rows = rows[ids[rows] != query_id]
        differences = vectors[rows] - query
        scores = np.sqrt(np.square(differences, out=differences).sum(axis=1))
        top_k = np.lexsort((ids[rows], scores))[:k]
        results.append(
            (
                np.full(len(top_k), query_id),
                ids[rows[top_k]],
                scores[top_k],
                hamming_distance(codes[rows[top_k]], code),
            )
        )
    return pa.table(
        [np.concatenate(chunks) for chunks in zip(*results)],
        ["query_id", "vec_id", "score", "hamming"],
    )
