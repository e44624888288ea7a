"""Toxicity scoring with two Kneser-Ney bigram models, one for toxic and one for ordinary text.

Words are split into tokens of up to five characters, so inflected forms share a stem in any
language. Two-column arrays hold the values of the ordinary and toxic models, in that order.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count_if,
    exp,
    lit,
    shiftright,
)

from prepwright import report
from prepwright.functions.draws import SEED, sampling_threshold, uniform
from prepwright.llm.batches import (
    prepare_for_udf,
    limit_arrow_batch_size,
    sorted_unique,
)
from prepwright.llm.columns import sanitize_text
from prepwright.workspace import release, materialize

TOKEN_PATTERN = re.compile(r"\w{1,5}")
DISCOUNT = 0.75

# N-grams below this count are pruned and handled by backoff.
MIN_COUNT = 3

# Use an n-gram's per-class count instead of its pooled count when the class rates differ by a
# factor of at least SIGNIFICANCE_MIN_RATIO and the G statistic exceeds SIGNIFICANCE_MIN_EVIDENCE.
SIGNIFICANCE_MIN_RATIO = 8
SIGNIFICANCE_MIN_EVIDENCE = 15

# The per-token log-likelihood ratio that scores 0.5, and the increase that adds 1 to the log odds.
NEUTRAL_RATIO = 0.02
RATIO_SCALE = 0.01


@dataclass(frozen=True)
class ToxicityModel:
    """Interpolated Kneser-Ney: P(token | context) = seen(bigram) + left(context) * novel(token).

    ``seen`` holds discounted bigram probabilities, ``left`` backoff weights and ``novel``
    continuation probabilities. Each has one row per key in its index (``pairs``, ``contexts`` and
    ``pieces`` respectively), plus a final row for unknown keys.
    """

    pairs: pd.Index
    seen: np.ndarray
    contexts: pd.Index
    left: np.ndarray
    pieces: pd.Index
    novel: np.ndarray

    def chances(self, bigrams: np.ndarray) -> np.ndarray:
        """Return P(token | context) for each bigram under both models."""
        backoff = self.left[self.contexts.get_indexer(bigrams >> 32)]
        continuation = self.novel[self.pieces.get_indexer(bigrams & 0xFFFFFFFF)]
        return self.seen[self.pairs.get_indexer(bigrams)] + backoff * continuation

    def log_ratios(self, texts: list[str]) -> np.ndarray:
        """Return each text's toxic-to-ordinary log-likelihood ratio per token (0 if no tokens)."""
        doc_bigrams = [hash_bigrams(text) for text in texts]
        sizes = np.fromiter(map(len, doc_bigrams), int)
        ordinary, toxic = self.chances(
            np.concatenate([np.empty(0, np.int64), *doc_bigrams])
        ).T
        doc_idx = np.repeat(np.arange(len(texts)), sizes)
        return np.bincount(doc_idx, np.log(toxic / ordinary), len(texts)) / np.maximum(
            sizes, 1
        )


def hash_bigrams(text: str) -> np.ndarray:
    """Pack the 32-bit hashes of each token and its predecessor (0 at the start) into an int64."""
    hashes = map(
        xxhash.xxh32_intdigest, map(str.encode, TOKEN_PATTERN.findall(text.lower()))
    )
    bigrams = np.fromiter(hashes, np.int64)
    bigrams[1:] |= bigrams[:-1] << 32
    return bigrams


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_documents_per_class: int = 20_000,
    max_entries: int = 4_000_000,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    seed: int = SEED,
) -> ToxicityModel:
    """Fit both models on the documents that ``labels`` marks as 1 (toxic) or 0 (ordinary).

    A class larger than ``max_documents_per_class`` is downsampled to that size using ``seed``, and
    this is logged. Other labels and null ids are ignored. Texts are deduplicated within each
    class, and each bigram is counted once per text. If either class has no text, the two models
    are identical and nothing is predicted toxic.

    The model is serialized with each task. If it would exceed ``max_entries`` n-grams, the rarest
    are also pruned and handled by backoff, which is logged as well.
    """
    limit_arrow_batch_size(docs.sparkSession)
    labels = labels.select(
        col(doc_id).alias("id"), col(label).cast("int").alias("label")
    )
    labels = labels.filter("id IS NOT NULL AND label IN (0, 1)").distinct()
    sampled_labels = _sample(labels, max_documents_per_class, seed)
    texts = docs.select(col(doc_id).alias("id"), sanitize_text(text).alias("text"))
    examples = (
        texts.join(broadcast(sampled_labels), "id").select("text", "label").distinct()
    )

    batch_counts = examples.mapInArrow(
        _count_bigrams, "pair bigint, ordinary int, toxic int"
    )
    counts = batch_counts.groupBy("pair").agg(
        *(F.sum(c).alias(c) for c in ("ordinary", "toxic"))
    )
    counts = materialize(counts.withColumn("shared", col("ordinary") + col("toxic")))
    model = _estimate_model(counts, max_entries)
    release(counts)
    return model


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, *, text: str = "text"
) -> DataFrame:
    """Add ``log_ratio``, ``score`` (its sigmoid, 0 to 1) and ``predicted`` (1 if score >= 0.5).

    The score depends only on the full text, so identical texts get identical scores. Text that is
    null or has no letters or digits gets a ratio of 0 and is not predicted toxic.
    """

    @arrow_udf("double")
    def compute_log_ratios(texts: pa.Array) -> pa.Array:
        return pa.array(model.log_ratios(texts.to_pylist()))

    # Mark the UDF nondeterministic so Spark does not duplicate it in later filters or projections.
    log_ratio = compute_log_ratios.asNondeterministic()(sanitize_text(text))
    scored = prepare_for_udf(docs).withColumn("log_ratio", log_ratio)
    score = 1 / (1 + exp((NEUTRAL_RATIO - col("log_ratio")) / RATIO_SCALE))
    return scored.withColumns({"score": score, "predicted": (score >= 0.5).cast("int")})


def _sample(labels: DataFrame, limit: int, seed: int) -> DataFrame:
    """Take the ``limit`` ids per class with the lowest random keys, prefiltering to cut shuffle."""
    sizes = dict(labels.groupBy("label").count().collect())
    sample_key = uniform("id", "toxicity", seed)

    def sample_class(label: int) -> DataFrame:
        if (size := sizes.get(label, 1)) > limit:
            report.log_value(
                f"Documents sampled with label {label}", {"used": limit, "of": size}
            )
        candidates = labels.filter(
            (col("label") == label) & (sample_key < sampling_threshold(limit, size))
        )
        return candidates.orderBy(sample_key, "id").limit(limit)

    return sample_class(0).union(sample_class(1))


def _count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield per-class bigram document frequencies for each batch of labeled texts."""
    for batch in filter(len, batches):
        doc_bigrams = [
            sorted_unique(hash_bigrams(text)) for text in batch["text"].to_pylist()
        ]
        is_toxic = np.repeat(
            batch["label"].to_numpy() == 1, list(map(len, doc_bigrams))
        )
        codes, bigrams = pd.factorize(np.concatenate(doc_bigrams))
        ordinary, toxic = (
            np.bincount(codes[class_mask], minlength=len(bigrams)).astype(np.int32)
            for class_mask in (~is_toxic, is_toxic)
        )
        yield pa.record_batch({"pair": bigrams, "ordinary": ordinary, "toxic": toxic})


def _estimate_model(counts: DataFrame, max_entries: int) -> ToxicityModel:
    """Aggregate bigram counts by token and context, and build the model from frequent entries."""
    count_cols = ("ordinary", "toxic", "shared")
    sums = [coalesce(F.sum(name), lit(0)) for name in count_cols]
    # A token's Kneser-Ney continuation count is the number of distinct contexts it follows.
    continuations = [count_if(col(name) > 0).alias(name) for name in count_cols]
    bigram_totals, token_totals = np.reshape(
        counts.agg(*sums, *continuations).first(), (2, 3)
    )

    bigram = col("pair")
    frequency = F.sum("shared").alias("uses")
    by_bigram = counts.selectExpr("*", "pair AS key", "shared AS uses")
    by_token = counts.groupBy(bigram.bitwiseAND(0xFFFFFFFF).alias("key")).agg(
        *continuations, frequency
    )
    by_context = counts.groupBy(shiftright(bigram, 32).alias("key")).agg(frequency)
    min_count = _find_count_threshold([by_bigram, by_token, by_context], max_entries)

    def collect_frequent(
        table: DataFrame, *columns: str
    ) -> tuple[pd.Index, np.ndarray]:
        frequent = table.filter(col("uses") >= min_count).select("key", *columns)
        keys, *values = (
            c.to_numpy() for c in frequent.toArrow().sort_by("key").columns
        )
        return pd.Index(keys), np.column_stack(values).astype(float)

    bigrams, bigram_counts = collect_frequent(by_bigram, *count_cols)
    tokens, token_counts = collect_frequent(by_token, *count_cols)
    contexts, context_counts = collect_frequent(by_context, "uses")

    # Spread the mass freed by discounting and pruning uniformly over the known tokens plus one
    # out-of-vocabulary token.
    residual_mass = max(1.0, token_totals[2] - (token_counts[:, 2] - DISCOUNT).sum())
    token_mass = np.vstack(
        (_discount_counts(token_counts, token_totals), [0, 0])
    ) + residual_mass / (len(tokens) + 1)

    discounted = _discount_counts(bigram_counts, bigram_totals)
    context_idx = contexts.get_indexer(bigrams.values >> 32)
    retained_mass = np.zeros((len(contexts), 3))
    np.add.at(
        retained_mass,
        context_idx,
        np.column_stack((discounted, bigram_counts[:, 2] - DISCOUNT)),
    )
    backoff_mass = context_counts - retained_mass[:, 2:]
    total_mass = retained_mass[:, :2] + backoff_mass
    return ToxicityModel(
        bigrams,
        np.vstack((discounted / total_mass[context_idx], [0, 0])).astype(np.float32),
        contexts,
        np.vstack((backoff_mass / total_mass, [1, 1])).astype(np.float32),
        tokens,
        (token_mass / token_mass.sum(axis=0)).astype(np.float32),
    )


def _find_count_threshold(tables: list[DataFrame], max_entries: int) -> int:
    """Return the lowest ``uses`` cutoff >= ``MIN_COUNT`` keeping at most ``max_entries`` rows."""
    counts = reduce(DataFrame.union, (table.select("uses") for table in tables))
    histogram = (
        counts.filter(col("uses") >= MIN_COUNT).groupBy("uses").count().collect()
    )
    num_entries = 0
    for count, num_rows in sorted(histogram, reverse=True):
        num_entries += num_rows
        if num_entries > max_entries:
            report.log_value("Least count of a modelled expression", count + 1)
            return count + 1
    return MIN_COUNT


def _discount_counts(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Compute each model's discounted counts from the ordinary, toxic and pooled counts.

    Most n-grams are too rare for a class difference to be significant, and their noise would
    outweigh the few informative ones, so both models use the pooled count for them. As the G
    statistic grows, each model shifts to its class count, scaled to the pooled corpus size.
    """
    per_class = counts[:, :2]
    pooled = counts[:, 2:] - DISCOUNT
    if not totals.all():
        return np.hstack((pooled, pooled))
    rates = per_class / totals[:2]
    expected = per_class.sum(axis=1, keepdims=True) * totals[:2] / totals[:2].sum()
    g_statistic = 2 * (per_class * np.log(np.maximum(per_class, 1) / expected)).sum(
        axis=1
    )
    weight = 1 / (1 + np.exp((SIGNIFICANCE_MIN_EVIDENCE - g_statistic) / 2))
    weight = (
        weight * (rates.max(axis=1) >= SIGNIFICANCE_MIN_RATIO * rates.min(axis=1))
    )[:, None]
    return (
        weight * np.maximum(per_class - DISCOUNT, 0) * totals[2] / totals[:2]
        + (1 - weight) * pooled
    )
