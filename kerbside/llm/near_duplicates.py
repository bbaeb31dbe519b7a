"""Near-duplicate document clustering using a multi-index Hamming join on MinHash signatures.

1. Documents with identical words are collapsed into one *node*, so each exact duplicate costs only one row.
2. Nodes are assigned to *buckets*, one per `SignatureScheme` key. Close signatures always share a bucket.
3. Each node is compared with its most frequent bucket leader. This links a cluster of near duplicates (the `family`
   column) of any size with one comparison per member.
4. The remaining candidates share a bucket but are in different clusters. All of them are compared in bounded-size
   tiles: first by signature and then, if close, by full shingle set. Pairs are never materialised as rows. Large,
   heavily overlapping buckets are pooled so that their nodes are compared once instead of once per key.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    sequence,
    struct,
    when,
)

from kerbside.llm.batches import (
    Batches,
    map_batches,
    sizes_to_offsets,
    concat_ranges,
    run_bounds,
    slice_batches,
    text_key,
    unique_column_name,
    encode_utf8,
    rebatch_by_keys,
)
from kerbside.llm.signatures import SignatureScheme
from kerbside.llm.words import LOWER_CASE_TABLE, TokenizedTexts, window_ranks
from kerbside.operators.components import component_roots
from kerbside.operators.joins import join_dimension
from kerbside.operators.ranking import top_n_per_group, keep_first
from kerbside.sources.scratch import Materializer, write_scratch_table, workspace

# Approximate number of shingles per block (one side of a tile). Each node counts as at least _MIN_SHINGLES.
BLOCK_SHINGLES = 256_000
_MIN_SHINGLES = 1000

_PAIRS_PER_BATCH = 4096

# A bucket's block layout: its largest cluster, the number of mixed blocks, and the number dedicated to that cluster.
_LAYOUT_COLUMNS = ["largest", "n_mixed", "n_apart"]


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 75,
    scheme: SignatureScheme = SignatureScheme(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Assign each document to a connected component of near duplicates.

    Returns `doc_id`, `n_shingles`, `component_id` (the component's smallest id), `kept` and `text_key` for each row.

    A shingle is `shingle_words` consecutive words, with A-Z lower-cased; a shorter text is a single shingle. Two
    documents match if their signatures are close and the exact Jaccard similarity of their shingle sets is at least
    `percent`. Matches are grouped transitively. A lower `percent` requires a wider `scheme`.

    Rows with no words or a NULL `doc_id` match nothing and are kept. Duplicate rows each produce an output row, and
    rows that share only a `doc_id` are treated as separate documents. Other columns are not read.
    """
    texts = docs.select(
        col("doc_id").cast("long"),
        text_key().alias("text_key"),
        encode_utf8("text").alias("text"),
    )
    with workspace(docs.sparkSession) as materialize:
        schema = "doc_id long, text_key int, n_shingles long, fingerprint binary, signature binary"
        sketches = materialize(
            map_batches(
                texts, _compute_signatures, schema, width=shingle_words, scheme=scheme
            )
        )
        nodes = materialize(
            sketches.filter("fingerprint is not null")
            .groupBy("fingerprint", "n_shingles", "signature")
            .agg(
                F.min("doc_id").alias("doc_id"),
                min_by("text_key", "doc_id").alias("text_key"),
            )
            .withColumn("node", monotonically_increasing_id())
        )
        members = materialize(_bucket_members(nodes, scheme, materialize))
        candidate_texts = materialize(
            texts.join(
                nodes.join(members.select("node").distinct(), "node"),
                ["doc_id", "text_key"],
            )
            .select("node", "n_shingles", "signature", "text")
            .transform(keep_first, ["node"], ["n_shingles"])
        )
        verify = partial(
            _verify_candidates,
            contested=candidate_texts,
            width=shingle_words,
            percent=percent,
            scheme=scheme,
        )

        leader_edges = materialize(verify(_leader_candidates(members, scheme)))
        clusters = component_roots(leader_edges, materialize)
        clustered_nodes = (
            candidate_texts.drop("text")
            .join(clusters, "node", "left")
            .withColumn("family", coalesce("root", "node"))
        )
        cross_cluster_edges = materialize(
            verify(
                _cross_cluster_candidates(
                    members,
                    materialize(clustered_nodes),
                    scheme,
                    block_shingles,
                    materialize,
                )
            )
        )

        connected_nodes = materialize(
            nodes.join(
                component_roots(leader_edges.union(cross_cluster_edges), materialize),
                "node",
            ).drop("signature")
        )
        component_ids = connected_nodes.groupBy("root").agg(
            F.min("doc_id").alias("component_id")
        )
        labelled_nodes = join_dimension(
            connected_nodes, component_ids, "root", hot=True
        ).select("fingerprint", "component_id")
        fingerprint_components = nodes.join(
            labelled_nodes, "fingerprint", "left"
        ).select(
            "fingerprint", coalesce("component_id", "doc_id").alias("component_id")
        )
        return write_scratch_table(
            join_dimension(
                sketches, fingerprint_components, "fingerprint", "left", hot=True
            )
            .withColumn("component_id", coalesce("component_id", "doc_id"))
            .selectExpr(
                "doc_id",
                "n_shingles",
                "component_id",
                "doc_id <=> component_id as kept",
                "text_key",
            )
        )


def drop_near_duplicates(docs: DataFrame, **settings) -> DataFrame:
    """Return the rows kept by `near_duplicate_groups`, with all columns. Repeated rows with an id are deduplicated."""
    key_col = unique_column_name(docs, "text_key")
    rank_col = unique_column_name(docs, "copy")
    retained_keys = (
        near_duplicate_groups(docs, **settings)
        .filter("kept")
        .select("doc_id", col("text_key").alias(key_col))
    )
    distinct_docs = top_n_per_group(
        docs.withColumn(key_col, text_key()),
        ["doc_id", key_col],
        [key_col],
        1,
        rank_col,
    )
    retained_docs = distinct_docs.join(
        retained_keys, ["doc_id", key_col], "left_semi"
    ).drop(key_col, rank_col)
    return docs.filter("doc_id is null").unionByName(retained_docs)


def _bucket_members(
    nodes: DataFrame, scheme: SignatureScheme, materialize: Materializer
) -> DataFrame:
    """Return `key`, `node` and the bucket's `leader` for each member of a bucket with more than one node."""
    # Repartition first: signatures are small, but each one expands into many keys.
    n_partitions = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    signatures = nodes.select("node", "signature").repartition(n_partitions, "node")
    keys = map_batches(
        signatures, _compute_bucket_keys, "key long, node long", scheme=scheme
    )
    buckets = keys.groupBy("key").agg(
        F.min("node").alias("leader"), count("*").alias("size")
    )
    return keys.join(materialize(buckets.filter("size > 1").drop("size")), "key")


def _leader_candidates(members: DataFrame, scheme: SignatureScheme) -> DataFrame:
    """Pair each node with its most frequent leader, if they share enough buckets to be a likely match."""
    leader_counts = members.filter("node != leader").groupBy("node", "leader").count()
    likely_matches = leader_counts.filter(col("count") >= len(scheme.probes) // 8)
    top_leader = F.max(struct("count", "leader")).leader
    pairs = likely_matches.groupBy(col("node").alias("tile")).agg(
        top_leader.alias("leader")
    )
    return pairs.withColumn("node", explode(array("tile", "leader"))).selectExpr(
        "tile",
        "node",
        "node as family",
        "array_remove(array(leader), node) as partners",
    )


def _cross_cluster_candidates(
    members: DataFrame,
    nodes: DataFrame,
    scheme: SignatureScheme,
    block_shingles: int,
    materialize: Materializer,
) -> DataFrame:
    """Generate candidates for all pairs of nodes in different clusters that have close signatures.

    Each bucket or pool is split into blocks, and a tile is a pair of blocks. If the largest cluster spans several
    blocks, it gets dedicated blocks, which are paired with the *mixed* blocks but not with each other.
    """
    block_fraction = greatest("n_shingles", lit(_MIN_SHINGLES)) / block_shingles
    is_dedicated = expr("n_apart > 0 and family = largest")
    block = when(is_dedicated, expr("n_mixed + pmod(xxhash64(node), n_apart)"))
    n_paired_blocks = when(is_dedicated, col("n_mixed")).otherwise(
        expr("n_mixed + n_apart")
    )
    tiles = (
        _pooled_members(
            members,
            nodes.select("node", "family", block_fraction.alias("share")),
            scheme,
            materialize,
        )
        .join(nodes, "node")
        .withColumn("block", block.otherwise(expr("pmod(xxhash64(node), n_mixed)")))
        .withColumn("other", explode(sequence(lit(0), n_paired_blocks - 1)))
        .withColumn(
            "tile", expr("shiftleft(least(block, other), 32) + greatest(block, other)")
        )
        .select(
            "key", "tile", "block", "other", "node", "family", "signature", "probes"
        )
        .repartition("key", "tile")
        # Sort in a total order so that a retried task assigns each pair to the same one of its two nodes.
        .sortWithinPartitions("key", "tile", "block", "node")
    )
    return map_batches(
        tiles,
        _find_candidate_pairs,
        "tile long, node long, family long, partners array<long>",
        scheme=scheme,
    )


def _pooled_members(
    members: DataFrame,
    nodes: DataFrame,
    scheme: SignatureScheme,
    materialize: Materializer,
) -> DataFrame:
    """Return each `node` of a multi-cluster bucket or pool, the `probes` that map it there, and the `_LAYOUT_COLUMNS`.

    Similar texts produce many heavily overlapping buckets. Multi-block buckets whose leaders are in the same cluster
    are therefore merged into a pool when that reduces the number of comparisons. A pool's `key` is negative.
    """
    probe = (col("key") % len(scheme.probes)).cast("int")
    weighted_members = members.join(nodes, "node")
    buckets = materialize(_compute_bucket_layouts(weighted_members, "key", "leader"))
    leaders = nodes.selectExpr(
        "node as leader", "~shiftrightunsigned(xxhash64(family), 1) as pool"
    )
    large_buckets = materialize(
        join_dimension(
            buckets.filter("n_mixed + n_apart > 1"), leaders, "leader"
        ).select("key", "pool", "pairs")
    )
    pooled_members = materialize(
        join_dimension(
            weighted_members.withColumn("probe", probe), large_buckets, "key", hot=True
        )
        .groupBy(col("pool").alias("key"), "node", "family", "share")
        .agg(collect_list("probe").alias("probes"))
    )
    unpooled_costs = large_buckets.groupBy(col("pool").alias("key")).agg(
        F.sum("pairs").alias("pairs_unpooled")
    )
    pools = materialize(
        _compute_bucket_layouts(pooled_members, "key")
        .join(unpooled_costs, "key")
        .filter("pairs < pairs_unpooled")
    )
    merged_buckets = large_buckets.join(
        pools.selectExpr("key as pool"), "pool", "left_semi"
    )
    unpooled_members = members.withColumn("probes", array(probe)).join(
        materialize(buckets.join(merged_buckets, "key", "left_anti")), "key"
    )
    columns = ["key", "node", "probes", *_LAYOUT_COLUMNS]
    return unpooled_members.select(columns).union(
        join_dimension(pooled_members, pools, "key", hot=True).select(columns)
    )


def _compute_bucket_layouts(members: DataFrame, *bucket_cols: str) -> DataFrame:
    """Compute the `_LAYOUT_COLUMNS` and estimated comparison cost (`pairs`) of each multi-cluster bucket."""
    return (
        members.groupBy(*bucket_cols, "family")
        .agg(F.sum("share").alias("share"))
        .groupBy(*bucket_cols)
        .agg(
            F.sum("share").alias("total"),
            F.max("share").alias("most"),
            max_by("family", "share").alias("largest"),
        )
        .filter("total > most")
        .withColumn("apart", expr("if(most > 1, most, 0)"))
        .withColumn("pairs", expr("(total - apart) * (total + apart)"))
        .selectExpr(
            *bucket_cols,
            "largest",
            "ceil(total - apart) as n_mixed",
            "ceil(apart) as n_apart",
            "pairs",
        )
    )


def _verify_candidates(
    candidates: DataFrame, contested: DataFrame, **settings
) -> DataFrame:
    """Return edges (`a`, `b`) spanning the candidate pairs that match. Each text is shuffled once per tile it is in."""
    tiles = (
        join_dimension(candidates, contested, "node", hot=True)
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    return map_batches(tiles, _verify_tiles, "a long, b long", **settings)


def _compute_signatures(
    batches: Batches, width: int, scheme: SignatureScheme
) -> Batches:
    for batch in slice_batches(batches):
        words = TokenizedTexts(batch["text"], LOWER_CASE_TABLE)
        fingerprints = list(
            map(
                xxhash.xxh3_128_digest,
                words.phrases(words.bounds[:-1], words.bounds[1:]),
            )
        )
        n_windows = np.maximum(words.counts - width + 1, 0)
        short_rows = np.flatnonzero(n_windows == 0)
        short_text_hashes = np.frombuffer(b"".join(fingerprints), "<u8")[2 * short_rows]
        shingles = words.shingle_hashes(width)[words.windows(width)[1]]
        shingles = np.insert(
            shingles, sizes_to_offsets(n_windows)[short_rows], short_text_hashes
        )
        bounds = sizes_to_offsets(np.maximum(n_windows, 1))
        n_shingles = [
            1 + np.count_nonzero(np.diff(np.sort(shingles[start:end])))
            for start, end in pairwise(bounds)
        ]
        is_excluded = (words.counts == 0) | batch["doc_id"].is_null().to_numpy(
            zero_copy_only=False
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text_key": batch["text_key"],
                "n_shingles": np.where(words.counts > 0, n_shingles, 0),
                "fingerprint": pa.array(fingerprints, pa.binary(), mask=is_excluded),
                "signature": pa.array(
                    [row.tobytes() for row in scheme.sign(shingles, bounds[:-1])],
                    pa.binary(),
                ),
            }
        )


def _compute_bucket_keys(batches: Batches, scheme: SignatureScheme) -> Batches:
    for batch in slice_batches(batches, "signature", 1 << 16):
        keys = scheme.keys(scheme.unpack(batch["signature"].to_pylist()))
        yield pa.record_batch(
            {
                "key": keys.ravel(),
                "node": np.repeat(batch["node"].to_numpy(), keys.shape[1]),
            }
        )


def _tile_pairs(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row index pairs to compare, a few thousand at a time, within a tile's only block or across its two."""
    key, tile, block, other_block = (
        batch[name].to_numpy() for name in ("key", "tile", "block", "other")
    )
    tile_end, block_end = (
        np.repeat(bounds[1:], np.diff(bounds))
        for bounds in (run_bounds(key, tile), run_bounds(key, tile, block))
    )
    rows = np.arange(len(batch))
    first_partner = np.where(block == other_block, rows + 1, block_end)
    n_partners = tile_end - first_partner
    for start, end in pairwise(
        run_bounds(sizes_to_offsets(n_partners)[:-1] // _PAIRS_PER_BATCH)
    ):
        yield np.repeat(rows[start:end], n_partners[start:end]), concat_ranges(
            first_partner[start:end], n_partners[start:end]
        )


def _find_candidate_pairs(batches: Batches, scheme: SignatureScheme) -> Batches:
    for batch in rebatch_by_keys(slice_batches(batches, "signature"), "key", "tile"):
        key, tile, node, cluster = (
            batch[name].to_numpy() for name in ("key", "tile", "node", "family")
        )
        signatures = scheme.unpack(batch["signature"].to_pylist())
        probe_mask = np.zeros((len(batch), len(scheme.probes)), bool)
        probe_rows = np.repeat(
            np.arange(len(batch)), batch["probes"].value_lengths().to_numpy()
        )
        probe_mask[probe_rows, batch["probes"].flatten().to_numpy()] = True
        candidate_pairs = []
        for pairs in map(np.array, _tile_pairs(batch)):
            pairs = pairs[:, cluster[pairs[0]] != cluster[pairs[1]]]
            agreements = signatures[pairs[0]] == signatures[pairs[1]]
            close_indices = np.flatnonzero(scheme.are_close(agreements))
            candidate_pairs.append(
                pairs[
                    :,
                    close_indices[
                        probe_mask[
                            pairs[0, close_indices],
                            scheme.first_shared_probe(agreements[close_indices]),
                        ]
                    ],
                ]
            )
        left_rows, right_rows = np.hstack(candidate_pairs)
        rows = np.union1d(left_rows, right_rows)
        offsets = np.append(np.searchsorted(left_rows, rows), len(left_rows)).astype(
            np.int32
        )
        yield pa.record_batch(
            {
                "tile": key[rows] ^ tile[rows],
                "node": node[rows],
                "family": cluster[rows],
                "partners": pa.ListArray.from_arrays(offsets, node[right_rows]),
            }
        )


def _verify_tiles(
    batches: Batches, width: int, percent: int, scheme: SignatureScheme
) -> Batches:
    for batch in rebatch_by_keys(slice_batches(batches), "tile"):
        edges = np.array(
            list(_find_spanning_edges(batch, width, percent, scheme)), np.int64
        ).reshape(-1, 2)
        yield pa.record_batch({"a": edges[:, 0], "b": edges[:, 1]})


def _find_spanning_edges(
    batch: pa.RecordBatch, width: int, percent: int, scheme: SignatureScheme
) -> Iterator[tuple[int, int]]:
    """Yield matching node pairs, skipping those whose clusters were already merged by an earlier pair."""
    words = TokenizedTexts(batch["text"], LOWER_CASE_TABLE)
    ranks = window_ranks(words.numbered()[0], width)
    signatures = scheme.unpack(batch["signature"].to_pylist())
    nodes = batch["node"].to_pylist()
    clusters = batch["family"].to_numpy().copy()
    row_by_node = {node: row for row, node in enumerate(nodes)}

    @cache
    def get_shingle_set(row: int) -> np.ndarray:
        sorted_ranks = np.sort(
            ranks[words.bounds[row] :][: max(words.counts[row] - width + 1, 0)]
        )
        return sorted_ranks[run_bounds(sorted_ranks)[:-1]]

    for row, partners in enumerate(batch["partners"].to_pylist()):
        for other_row in map(row_by_node.get, partners):
            if clusters[row] != clusters[other_row] and scheme.are_close(
                signatures[row] == signatures[other_row]
            ):
                shingles = get_shingle_set(row)
                other_shingles = get_shingle_set(other_row)
                n_shared = len(
                    np.intersect1d(shingles, other_shingles, assume_unique=True)
                )
                if n_shared and 100 * n_shared >= percent * (
                    len(shingles) + len(other_shingles) - n_shared
                ):
                    clusters[clusters == clusters[other_row]] = clusters[row]
                    yield nodes[row], nodes[other_row]
