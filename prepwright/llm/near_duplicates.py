"""Near-duplicate detection using MinHash LSH, odd sketch filtering and exact Jaccard checks."""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    coalesce,
    col,
    explode,
    first,
    lit,
    min_by,
    octet_length,
)
from pyspark.sql.pandas.types import from_arrow_type

from prepwright.functions.draws import SEED
from prepwright.llm.batches import prepare_for_udf, mix64, sorted_unique
from prepwright.llm.columns import pack_row, unpack_row
from prepwright.llm.tiles import find_components_in_groups
from prepwright.operators.joins import broadcast_if_small, join_group_aggregates
from prepwright.workspace import checkpoint, release, materialize

SKETCH_BITS = 512
# Tolerances for a pair exactly at the threshold: the probability of sharing no LSH band, and the
# number of standard deviations by which its sketch distance may exceed the mean.
LSH_FALSE_NEGATIVE_RATE = 1e-6
SKETCH_MARGIN = 5

# Limits on how much one task compares at a time. A text counts as its bytes plus TEXT_OVERHEAD.
TILE_SKETCHES = 2048
TILE_TEXT_BYTES = 8 * 2**20
TEXT_OVERHEAD = 8192

_SIGNATURE_TYPE = pa.struct(
    {
        "n_shingles": pa.int64(),
        "fingerprint": pa.binary(),
        "bands": pa.list_(pa.int64()),
        "sketch": pa.binary(),
    }
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching texts whose shingle Jaccard similarity is at least ``threshold``.

    Text is split on ASCII whitespace, with A-Z lowercased. A shingle is ``shingle_words``
    consecutive words, or all words of a shorter text, and is stored as a 64-bit hash.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    samples: int = 512
    seed: int = SEED

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold must lie in (0, 1]."
            )
        self.banding()

    def banding(self) -> tuple[int, int]:
        """Return the count and width of the widest bands that meet ``LSH_FALSE_NEGATIVE_RATE``."""
        for width in range(self.samples, 0, -1):
            for bands in range(1, self.samples // width + 1):
                if (1 - self.threshold**width) ** bands <= LSH_FALSE_NEGATIVE_RATE:
                    return bands, width
        raise ValueError(
            f"A threshold of {self.threshold} needs more than {self.samples} samples."
        )

    def most_differing_bits(self) -> float:
        """Return the sketch Hamming distance above which a pair is treated as below the threshold.

        Equal samples cancel in the XOR, and an unequal one flips two bits. The mean and variance
        follow from ``bias(1)``, the expected sign of one bit, and ``bias(2)``, the expected
        product of two signs.
        """

        def bias(bits: int) -> float:
            mismatch_bias = (1 - 2 * bits / SKETCH_BITS) ** 2
            return (
                self.threshold + (1 - self.threshold) * mismatch_bias
            ) ** self.samples

        n = SKETCH_BITS
        variance = max(0.0, n + n * (n - 1) * bias(2) - (n * bias(1)) ** 2) / 4
        return n * (1 - bias(1)) / 2 + SKETCH_MARGIN * math.sqrt(variance)

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct shingle hashes of a UTF-8 text."""
        words = np.fromiter(
            map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        count = max(1, len(words) - self.shingle_words + 1)
        hashes = words[:count]
        for offset in range(1, min(self.shingle_words, len(words))):
            hashes = mix64(hashes) + words[offset : offset + count]
        return sorted_unique(hashes)


def find_near_duplicates(
    docs: DataFrame,
    rule: SimilarityConfig = SimilarityConfig(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Cluster near-duplicates, returning doc_id, n_shingles, component_id and kept per input row.

    ``component_id`` is the smallest integer id in the connected component, and ``kept`` marks the
    row with that id. Every match is verified on the full shingle sets of the whole texts; a pair
    at the threshold is missed about twice in a million. Rows with null or blank text or a null id
    match nothing and are kept. Duplicate rows get the same result. Different texts should not
    share an id, as their components may then be merged. Other columns are ignored.

    Identical shingle sets are first deduplicated to one representative. Representatives that share
    an LSH band and have similar sketches form candidate components. Only their texts are reread
    and shuffled for comparison within each candidate component.
    """
    texts = prepare_for_udf(docs).select(
        col(doc_id).cast("bigint").alias("id"), col(text).cast("binary").alias("text")
    )
    is_comparable = col("id").isNotNull() & (col("n_shingles") > 0)
    hashed = texts.select("id", _compute_signature(col("text"), rule).alias("summary"))
    signatures = materialize(hashed.select("id", "summary.*"))
    signature_aggs = (
        first(name).alias(name) for name in ("n_shingles", "bands", "sketch")
    )
    by_fingerprint = signatures.filter(is_comparable).groupBy("fingerprint")
    deduped = materialize(by_fingerprint.agg(F.min("id").alias("id"), *signature_aggs))

    components = _verify_candidates(
        _find_candidate_components(deduped, rule), texts, deduped, rule
    )
    component_id = coalesce("component_id", "id").alias("component_id")
    assignments = deduped.join(components, "id", "left").select(
        "fingerprint", component_id
    )
    rows = signatures.select("id", "n_shingles", "fingerprint")
    singletons = rows.filter(~is_comparable).withColumn("component_id", col("id"))
    result = join_group_aggregates(
        rows.filter(is_comparable), assignments, "fingerprint"
    ).unionByName(singletons)
    is_kept = col("id").eqNullSafe(col("component_id")).alias("kept")
    result = materialize(
        result.select(col("id").alias("doc_id"), "n_shingles", "component_id", is_kept)
    )
    for intermediate in (signatures, deduped, components):
        release(intermediate)
    return result


def drop_near_duplicates(
    docs: DataFrame,
    rule: SimilarityConfig = SimilarityConfig(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the rows kept by ``find_near_duplicates``, unchanged and deduplicated by id."""
    components = find_near_duplicates(docs, rule, doc_id=doc_id, text=text)
    id_stats = components.groupBy(col("doc_id").alias("id")).agg(
        bool_or("kept").alias("kept"), F.count("*").alias("rows")
    )
    affected = checkpoint(id_stats.filter("NOT kept OR rows > 1"))
    rows = pack_row(docs, id=col(doc_id).cast("bigint"))
    deduped = rows.join(
        broadcast_if_small(affected.select("id")), "id", "left_anti"
    ).select("row")

    duplicate_ids = affected.filter("kept").select("id")
    if duplicate_ids.count():
        duplicates = rows.join(
            broadcast_if_small(duplicate_ids), "id", "left_semi"
        ).groupBy("id")
        representative = min_by("row", col("row").cast("string")).alias("row")
        deduped = deduped.union(duplicates.agg(representative).select("row"))
    return unpack_row(deduped)


def _compute_signature(text: Column, rule: SimilarityConfig) -> Column:
    """Compute a text's shingle set size and fingerprint, MinHash band keys and odd sketch."""
    bands, width = rule.banding()
    multipliers = (
        np.random.SeedSequence(rule.seed).generate_state(rule.samples, np.uint32) | 1
    )
    sample_prefixes = np.arange(rule.samples, dtype=np.uint64) << 32

    def build_signature(content: bytes | None) -> tuple:
        shingles = rule.shingles(content or b"")
        if not len(shingles):
            return 0, None, None, None
        # Multiplying by an odd number permutes the odd 32-bit integers.
        hashes = shingles.astype(np.uint32)[:, None] | 1
        minhash = np.full(rule.samples, 2**32 - 1, np.uint32)
        for start in range(0, len(hashes), 256):
            np.minimum(
                minhash,
                (hashes[start : start + 256] * multipliers).min(axis=0),
                out=minhash,
            )
        samples = mix64(sample_prefixes | minhash)
        band_keys = (
            samples[: bands * width].reshape(bands, width).sum(axis=1).view(np.int64)
        )
        parities = (
            np.bincount((samples % SKETCH_BITS).view(np.int64), minlength=SKETCH_BITS)
            & 1
        )
        fingerprint = xxhash.xxh3_128_digest(shingles)
        return len(shingles), fingerprint, band_keys, np.packbits(parities).tobytes()

    @arrow_udf(from_arrow_type(_SIGNATURE_TYPE))
    def signature_udf(texts: pa.Array) -> pa.Array:
        return pa.array(map(build_signature, texts.to_pylist()), _SIGNATURE_TYPE)

    return signature_udf(text)


def _find_candidate_components(
    signatures: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Find connected components of pairs that share an LSH band and have similar sketches."""
    buckets = signatures.select(
        explode("bands").alias("group"), "id", lit(1).alias("weight")
    )
    sketches = signatures.select("id", "n_shingles", "sketch")
    return find_components_in_groups(
        buckets,
        sketches,
        lambda rows: _build_sketch_predicate(rows, rule),
        TILE_SKETCHES,
    )


def _verify_candidates(
    families: DataFrame, texts: DataFrame, signatures: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Refine the candidate components in ``families`` using exact Jaccard similarity."""
    roots = families.select("component_id", "component_id").distinct()
    sketches = signatures.select("id", "n_shingles", "sketch")
    members = broadcast_if_small(families.union(roots).toDF("id", "group"))
    candidates = materialize(texts.join(members, "id").distinct().join(sketches, "id"))
    weight = (octet_length("text") + TEXT_OVERHEAD).alias("weight")
    components = find_components_in_groups(
        candidates.select("group", "id", weight),
        candidates.drop("group"),
        lambda rows: _build_jaccard_predicate(rows, rule),
        TILE_TEXT_BYTES,
    )
    release(families)
    release(candidates)
    return components


def _build_sketch_predicate(rows: pa.Table, rule: SimilarityConfig):
    sketches = np.frombuffer(b"".join(rows["sketch"].to_pylist()), np.uint64).reshape(
        len(rows), -1
    )
    sizes = rows["n_shingles"].to_numpy()
    max_distance = rule.most_differing_bits()

    def is_candidate(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_sizes = sizes[left], sizes[right]
        min_size = np.minimum(*pair_sizes)
        max_size = np.maximum(*pair_sizes)
        distance = np.bitwise_count(sketches[left] ^ sketches[right]).sum(axis=1)
        return (distance <= max_distance) & (
            min_size >= np.floor(rule.threshold * max_size)
        )

    return is_candidate


def _build_jaccard_predicate(rows: pa.Table, rule: SimilarityConfig):
    is_candidate = _build_sketch_predicate(rows, rule)
    texts = rows["text"]
    numerator, denominator = Fraction(str(rule.threshold)).as_integer_ratio()
    get_shingles = cache(lambda row: rule.shingles(texts[row].as_py()))

    def meets_threshold(i: int, j: int) -> bool:
        n_intersection = len(
            np.intersect1d(get_shingles(i), get_shingles(j), assume_unique=True)
        )
        n_union = len(get_shingles(i)) + len(get_shingles(j)) - n_intersection
        return denominator * n_intersection >= numerator * n_union

    def is_near_duplicate(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        matches = is_candidate(left, right)
        candidate_indices = np.flatnonzero(matches)
        endpoints = left[candidate_indices].tolist(), right[candidate_indices].tolist()
        matches[candidate_indices] = list(map(meets_threshold, *endpoints))
        return matches

    return is_near_duplicate
