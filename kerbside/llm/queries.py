"""Queries that run the corpus operators on the tables in a data directory and return compact reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    crc32,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
    xxhash64,
)

from kerbside.llm import chat
from kerbside.llm.batches import encode_utf8
from kerbside.llm.contamination import find_contamination
from kerbside.llm.near_duplicates import near_duplicate_groups
from kerbside.llm.neighbours import nearest_neighbours
from kerbside.llm.packing import tokenize_and_split, pack_pieces
from kerbside.llm.passages import remove_repeated_passages
from kerbside.llm.sharding import assign_shards
from kerbside.llm.token_files import read_token_files, write_token_files
from kerbside.llm.toxicity import ToxicityModel, fit_toxicity, with_toxicity
from kerbside.llm.warc import read_archives, resolve_revisits, write_archives
from kerbside.sources.scratch import new_folder, write_scratch_table

TOXICITY_THRESHOLD = 0.7
SEQUENCE_TOKENS = 1024
N_SHARDS = 40

# Per-document storage overhead in a shard, excluding the text.
RECORD_OVERHEAD_BYTES = 16


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen in earlier documents and report word counts and a digest of the remaining text."""
    normalized_text = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    deduplicated = remove_repeated_passages(
        read(spark, data_dir, "documents").select("doc_id", "text")
    )
    digest = sha2(coalesce(normalized_text, lit("")), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication retains it."""
    return near_duplicate_groups(read(spark, data_dir, "documents")).drop("text_key")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document: overlapping word counts and matched benchmark items."""
    return find_contamination(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format plain `text` turns, parse the output back, and return digests of the turns and the loss text."""
    messages = conversations.withColumn(
        "parts", array(chat.content_part("text", text=col("text")))
    )
    parsed = chat.format_conversations(messages).select(
        "conv_id",
        chat.parse_turns(col("formatted")).alias("turns"),
        chat.extract_loss_text(col("formatted"), col("loss_spans")).alias("trained"),
        length("formatted").cast("long").alias("formatted_chars"),
    )
    lines = transform(
        "turns", lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    return parsed.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("trained").cast("long").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each vector whose id is a multiple of 100."""
    vectors = read(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 100 = 0")).drop(
        "hamming"
    )


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack documents into training sequences, returning each piece's token `ids`, checksum and position."""
    pieces = tokenize_and_split(docs, SEQUENCE_TOKENS, end_id=2)
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")), SEQUENCE_TOKENS)


def packing_layout(docs: DataFrame) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum instead of its token ids."""
    pieces = tokenize_and_split(docs, SEQUENCE_TOKENS, end_id=2)
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `packing_layout` of all documents."""
    return packing_layout(read(spark, data_dir, "documents"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by byte size and co-locating exact duplicates."""
    docs = read(spark, data_dir, "documents").select(
        "doc_id",
        (length(encode_utf8("text")).cast("long") + RECORD_OVERHEAD_BYTES).alias(
            "size"
        ),
        crc32(encode_utf8("text")).alias("text_crc32"),
        xxhash64(encode_utf8("text")).alias("text_hash"),
    )
    sharded = assign_shards(
        docs, N_SHARDS, col("size"), group=col("text_hash"), order=col("doc_id")
    )
    return sharded.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' as law",
        "shard",
        "slot",
        "cast(null as int) as grown_shard",
    )


def binary_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all documents through token files and report each one's offset, token count and checksum."""
    output_dir = new_folder(spark, "tokens")
    write_token_files(read(spark, data_dir, "documents"), output_dir, end_id=0)
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def is_held_out() -> Column:
    """Return a predicate for the third of documents held out for evaluation. A NULL `doc_id` is never held out."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    """Fit a toxicity model on `docs` using the labels in `data_dir`, excluding the held-out set."""
    return fit_toxicity(docs, read(spark, data_dir, "labels").filter(~is_held_out()))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether it meets the rejection threshold."""
    docs = read(spark, data_dir, "documents")
    scored = with_toxicity(docs, train_toxicity_model(spark, docs, data_dir))
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all pages through WARC archives and report each page's record metadata."""
    records = read_archives(
        write_archives(read(spark, data_dir, "pages"), new_folder(spark, "archives"))
    )
    metadata = records.withColumn("payload_bytes", length("payload").cast("long")).drop(
        "payload", "path", "url"
    )
    return resolve_revisits(
        write_scratch_table(metadata), "payload_bytes", "payload_digest"
    ).selectExpr(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "original_page_id as refers_to",
        "problem",
    )
