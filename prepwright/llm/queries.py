"""Queries that run each corpus operator on a full table with production settings."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    get,
    lit,
    octet_length,
    sha2,
    size,
)

from prepwright.llm import bpe
from prepwright.llm.boilerplate import remove_boilerplate
from prepwright.llm.language import fit_language_model, identify_languages
from prepwright.llm.mixing import assign_schedules_round_robin, plan_mix
from prepwright.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from prepwright.llm.search import find_top_k_matches
from prepwright.llm.sharding import write_shards
from prepwright.llm.similar_vectors import find_similar_vectors
from prepwright.llm.toxicity import fit_toxicity_model, score_toxicity
from prepwright.llm.url_filter import classify_urls
from prepwright.sources.inline import inline_table
from prepwright.workspace import new_scratch_path

NUM_SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
TOKENIZER_FILE = "word_bpe_49k.json"

# Weights at the start, middle and end of training, averaging 5, 2 and 1. The highest-weighted
# sources dominate early, and the lowest-weighted gain share towards the end.
CURRICULUM = ((6, 5, 4), (1.5, 2.25, 2), (0.5, 0.75, 2))

URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
# Advertising, adult, gambling and spam domains, blocked when no URL rule applies.
BLOCKED_DOMAINS = (
    "ads-track.example.com",
    "adult-x.example.com",
    "casino-win.example.net",
    "cheap-pills.example.net",
    "free-bets.example.net",
    "spam-farm.example.org",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def load_tokenizer(directory: str | None = None) -> bpe.Tokenizer:
    """Load the production tokenizer from ``directory``, defaulting to ``$TOKENIZER_DIR``."""
    return bpe.Tokenizer.from_file(
        Path(directory or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle documents into shards with equal row counts and return a per-document manifest."""
    docs = read_table(spark, data_dir, "documents")
    text_bytes = coalesce("text", lit("")).cast("binary")
    return write_shards(docs, new_scratch_path(spark, "shards"), NUM_SHARDS).select(
        "doc_id",
        (octet_length(text_bytes).cast("bigint") + RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "row_number",
    )


def nearest_by_inner_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 other embeddings by integer inner product for every 100th embedding."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_top_k_matches(
        embeddings.filter(col("vec_id") % 100 == 0), embeddings, k=10
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingles have a Jaccard similarity of at least 0.85."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicates(docs, SimilarityConfig(shingle_words=3, threshold=0.85))


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear on over 1% of a site's pages, treating each source as a site."""
    cleaned = remove_boilerplate(
        read_table(spark, data_dir, "documents"), site="source"
    )
    return cleaned.select("doc_id", "source", "text", "n_lines", "removed_lines")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning the SHA-256 of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    tokenizer = load_tokenizer()
    token_ids_str = array_join(col("token_ids").cast("array<string>"), " ")
    return bpe.decode(bpe.encode(docs, tokenizer), tokenizer).select(
        "doc_id",
        "n_tokens",
        sha2(token_ids_str, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to ``BLOCKED_DOMAINS``."""
    rules = inline_table(spark, URL_RULES, "verdict string, host string, path string")
    blocklist = inline_table(
        spark, [(d, "") for d in BLOCKED_DOMAINS], "host string, path string"
    )
    classified = classify_urls(read_table(spark, data_dir, "pages"), rules, blocklist)
    return classified.select("page_id", "host", "path", "rule", "verdict")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings with the same label and a cosine similarity of at least 0.93."""
    return find_similar_vectors(
        read_table(spark, data_dir, "embeddings"), 0.93, label="label"
    )


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-document mix plan for ``CURRICULUM``, sorted by first training position."""
    docs = read_table(spark, data_dir, "documents")
    plan = plan_mix(docs, assign_schedules_round_robin(docs, CURRICULUM))
    words_used = (col("size") * size("positions")).alias("taken")
    result = plan.select(
        "doc_id", "size", "source_size", "target", words_used, "source", "positions"
    )
    return result.orderBy(get("positions", 0).asc_nulls_last(), "doc_id")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, training on the labels from four of five folds."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _assign_fold(5) == 0
    scored = score_toxicity(docs, fit_toxicity_model(docs, labels.filter(~held_out)))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "log_ratio"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, training on two of three folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _assign_fold(3) == 1
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds
