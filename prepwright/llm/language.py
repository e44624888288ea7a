"""Language identification using hyperdimensional profiles of letter trigrams."""

import hashlib
import math
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, posexplode

from prepwright.functions.draws import SEED
from prepwright.llm.batches import prepare_for_udf, sorted_unique
from prepwright.llm.columns import pack_row, sanitize_text, unpack_row

UNDETERMINED = "und"
MAX_LANGUAGES = 2000

# Unit profiles are summed as fixed-point integers at this scale so the sum is order-independent.
_FIXED_POINT = 2**20
_CODE_POINT_BITS = 21


class TrigramEncoder:
    """Encodes text as a hyperdimensional vector.

    Each letter has a random sign vector, stored as bits. A trigram *binds* its letter vectors,
    each rotated by its position, through multiplication (XOR on bits). A text *bundles* its
    trigrams by summing them, each weighted by the square root of its count so that a few very
    frequent trigrams do not dominate.
    """

    def __init__(self, dimensions: int, seed: int):
        if dimensions < 64 or dimensions % 8:
            raise ValueError("The dimensions must be a multiple of 8, and at least 64.")
        self.dimensions, self.seed = dimensions, seed
        self._rotations: dict[int, bytes] = {}

    def profile(self, text: str) -> np.ndarray | None:
        """Encode the full text as a unit vector, or return None if it contains no letters."""
        trigrams, counts = _count_trigrams(text)
        if not len(counts):
            return None
        alphabet = sorted_unique(trigrams.ravel())
        vectors = np.frombuffer(
            b"".join(map(self._rotated, alphabet.tolist())), np.uint8
        )
        vectors = vectors.reshape(3 * len(alphabet), -1)
        indices = 3 * np.searchsorted(alphabet, trigrams) + np.arange(3)[:, None]
        indices = np.repeat(indices, np.rint(np.sqrt(counts)).astype(int), axis=1)

        bit_counts = np.zeros(self.dimensions, np.int64)
        # Sum in chunks of 255 to avoid overflowing uint8.
        for start in range(0, indices.shape[1], 255):
            first, second, third = vectors.take(indices[:, start : start + 255], axis=0)
            bit_counts += np.unpackbits(first ^ second ^ third, axis=1).sum(
                axis=0, dtype=np.uint8
            )
        bundle = indices.shape[1] - 2.0 * bit_counts
        return bundle / max(1.0, math.sqrt(bundle @ bundle))

    def _rotated(self, letter: int) -> bytes:
        """Return a letter's vectors for the three trigram positions, rotated 8 bits per position."""
        if letter not in self._rotations:
            bits = hashlib.shake_128(f"{self.seed}/{letter}".encode()).digest(
                self.dimensions // 8
            )
            self._rotations[letter] = b"".join(
                bits[shift:] + bits[:shift] for shift in range(3)
            )
        return self._rotations[letter]


@dataclass(frozen=True)
class LanguageModel:
    """Alphabetically sorted ``languages``, each with one unit vector in ``prototypes``."""

    profiler: TrigramEncoder
    languages: tuple[str, ...]
    prototypes: np.ndarray

    @property
    def chance_score(self) -> float:
        """The noise threshold (four standard deviations), rarely reached by unrelated text."""
        return 4 / math.sqrt(self.profiler.dimensions)

    def identify(self, text: str) -> tuple[str, float]:
        """Return the nearest prototype's language and cosine similarity, clipped to [0, 1]."""
        profile = self.profiler.profile(text) if self.languages else None
        if profile is None:
            return UNDETERMINED, 0.0
        similarities = (self.prototypes * profile).sum(axis=1)
        return self.languages[similarities.argmax()], min(
            max(similarities.max(), 0.0), 1.0
        )


def fit_language_model(
    docs: DataFrame,
    *,
    dimensions: int = 4096,
    text: str = "text",
    language: str = "lang",
    seed: int = SEED,
) -> LanguageModel:
    """Fit one prototype per language by summing the profiles of its documents.

    All rows have equal weight regardless of text length, including duplicates. Rows with a null
    language or no letters are ignored. Each task emits one partial sum per language. Raises
    ``ValueError`` above ``MAX_LANGUAGES`` languages, since the model is serialized with every task.
    """
    encoder = TrigramEncoder(dimensions, seed)
    if docs.select(language).dropna().distinct().count() > MAX_LANGUAGES:
        raise ValueError(
            f"Column {language} holds more than {MAX_LANGUAGES} languages."
        )

    def sum_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(lambda: np.zeros(dimensions, np.int64))
        for batch in batches:
            for label, content in zip(
                batch[0].to_pylist(), batch[1].to_pylist(), strict=True
            ):
                if (profile := encoder.profile(content)) is not None:
                    sums[label] += np.rint(profile * _FIXED_POINT).astype(np.int64)
        for label, total in sums.items():
            yield pa.record_batch({"language": [label], "total": [total]})

    labelled = prepare_for_udf(docs).filter(col(language).isNotNull())
    examples = labelled.select(col(language).cast("string"), sanitize_text(text)).toDF(
        "name", "text"
    )
    partials = examples.mapInArrow(sum_profiles, "language string, total array<bigint>")
    sums = (
        partials.select("language", posexplode("total"))
        .groupBy("language", "pos")
        .sum("col")
    )
    table = sums.toArrow().sort_by([("language", "ascending"), ("pos", "ascending")])

    prototypes = table[2].to_numpy().reshape(-1, dimensions).astype(float)
    prototypes /= np.maximum(1.0, np.linalg.norm(prototypes, axis=1, keepdims=True))
    return LanguageModel(
        encoder, tuple(table["language"].unique().to_pylist()), prototypes
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the full text's cosine similarity (0 to 1) to that language.

    Predictions depend only on the text, so identical texts get identical results. Ties are broken
    alphabetically. The result is ``und`` with score 0 if the text is null or has no letters, or if
    the model has no languages.
    """

    @arrow_udf("language string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        result_type = pa.struct({"language": pa.string(), "score": pa.float64()})
        return pa.array(map(model.identify, texts.to_pylist()), result_type)

    # Mark the UDF nondeterministic so Spark does not duplicate it in later filters or projections.
    packed = pack_row(
        prepare_for_udf(docs), found=identify.asNondeterministic()(sanitize_text(text))
    )
    return unpack_row(packed, lang_pred=col("found.language"), score=col("found.score"))


def _count_trigrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct trigrams as a (3, n) array of code points, along with their counts.

    The text is normalized to lowercase letters, with one space between words and at both ends.
    """
    padded = f" {unicodedata.normalize('NFC', text).lower()} "
    code_points = np.frombuffer(padded.encode("utf-32-le"), "<u4")
    is_letter = np.strings.isalpha(code_points.view("<U1"))
    keep_mask = is_letter | np.concatenate(([True], is_letter[:-1]))
    code_points = np.where(is_letter, code_points, ord(" "))[keep_mask].astype(np.int64)
    bits = _CODE_POINT_BITS
    codes = code_points[:-2] << 2 * bits | code_points[1:-1] << bits | code_points[2:]
    codes, counts = np.unique(codes, return_counts=True)
    return codes >> np.array([[2 * bits], [bits], [0]]) & (2**bits - 1), counts
