"""Byte-pair encoding (BPE) and decoding, using a vocabulary in the ``tokenizer.json`` format."""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import count
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, size

from prepwright.llm.batches import (
    as_list_array,
    prepare_for_udf,
    limit_arrow_batch_size,
    concat_ranges,
)
from prepwright.llm.columns import pack_row, sanitize_text, unpack_row

# Scanning a rank array takes quadratic time, so words longer than this many bytes use a heap.
SHORT_WORD_LENGTH = 64

# The format's default regex for the ByteLevel pre-tokenizer.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# The format maps printable Latin-1 bytes to themselves and the rest, in order, to U+0100 onwards.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = [
    chr(256 + _NON_PRINTABLE_BYTES.index(b) if b in _NON_PRINTABLE_BYTES else b)
    for b in range(256)
]


def encode(docs: DataFrame, tokenizer: Tokenizer, *, text: str = "text") -> DataFrame:
    """Tokenize ``text`` and add ``token_ids`` and ``n_tokens`` columns.

    Null text is treated as empty and produces no tokens. There is no truncation, padding or
    special-token insertion, but special tokens already in the text map to their own ids. Rows are
    encoded independently, so duplicate texts get the same tokens regardless of other columns.
    """

    @arrow_udf("array<int>")
    def encode_texts(texts: pa.Array) -> pa.Array:
        return tokenizer.encode(texts.to_pylist())

    # Mark as nondeterministic so Spark does not duplicate the UDF call in a filter or projection.
    token_ids = encode_texts.asNondeterministic()(sanitize_text(text))
    encoded = prepare_for_udf(docs).withColumn("token_ids", token_ids)
    return encoded.withColumn("n_tokens", size("token_ids").cast("bigint"))


def decode(
    df: DataFrame, tokenizer: Tokenizer, *, token_ids: str = "token_ids"
) -> DataFrame:
    """Decode ``token_ids`` and add the text as a ``decoded`` column.

    A byte-level decoder restores the original text, replacing invalid UTF-8 with U+FFFD. Without
    a decoder, the raw token strings are joined with spaces. Special tokens are kept, null and
    unknown ids are skipped, and a null array decodes to an empty string.
    """

    @arrow_udf("string")
    def decode_tokens(id_lists: pa.Array) -> pa.Array:
        return tokenizer.decode(id_lists)

    limit_arrow_batch_size(df.sparkSession)
    return df.withColumn("decoded", decode_tokens.asNondeterministic()(token_ids))


def encode_and_decode(
    docs: DataFrame, tokenizer: Tokenizer, *, text: str = "text"
) -> DataFrame:
    """Combine ``encode`` and ``decode`` in one UDF, using one Python worker per task, not two."""

    @arrow_udf("ids array<int>, decoded string")
    def round_trip_texts(texts: pa.Array) -> pa.Array:
        ids = tokenizer.encode(texts.to_pylist())
        return pa.StructArray.from_arrays(
            [ids, tokenizer.decode(ids)], ["ids", "decoded"]
        )

    packed = pack_row(
        prepare_for_udf(docs),
        found=round_trip_texts.asNondeterministic()(sanitize_text(text)),
    )
    ids = col("found.ids")
    decoded = col("found.decoded")
    return unpack_row(
        packed, token_ids=ids, n_tokens=size(ids).cast("bigint"), decoded=decoded
    )


@dataclass(frozen=True)
class MergeRules:
    """BPE merge rules in rank order: packed id pairs in ``pairs``, merged ids in ``results``."""

    pairs: pd.Index
    results: np.ndarray

    def apply(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Apply merges in place to each word in ``symbols`` and return the new word lengths."""
        merged_lengths = lengths.copy()
        for word_ids, tokens in self._merge_short(symbols, starts, lengths):
            symbols[starts[word_ids, None] + np.arange(tokens.shape[1])] = tokens
            merged_lengths[word_ids] = tokens.shape[1]
        for word_id in np.flatnonzero(lengths > SHORT_WORD_LENGTH):
            word_view = symbols[starts[word_id] : starts[word_id] + lengths[word_id]]
            tokens = self._merge_long(word_view.tolist())
            word_view[: len(tokens)], merged_lengths[word_id] = tokens, len(tokens)
        return merged_lengths

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each id pair, or ``len(self.pairs)`` if no rule matches."""
        indices = self.pairs.get_indexer((left.astype(np.int64) << 32 | right).ravel())
        return (
            np.where(indices < 0, len(self.pairs), indices)
            .astype(np.int32)
            .reshape(left.shape)
        )

    def _merge_short(
        self, flat_symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ):
        """Yield the indices and tokens of fully merged short words, one row per word.

        Each word has a row of symbols and a row of ranks, one per adjacent pair. Each iteration
        merges the lowest-ranked pair in every row and updates the two neighbouring ranks. This
        shortens all rows by one, and words whose initial length matches are then added.
        """
        max_width = min(SHORT_WORD_LENGTH, lengths.max(initial=1))
        word_ids = np.empty(0, int)
        symbols = np.empty((0, max_width), np.int32)
        ranks = symbols[:, 1:]
        for width in range(max_width, 1, -1):
            new_word_ids = np.flatnonzero(lengths == width)
            new_symbols = flat_symbols[starts[new_word_ids, None] + np.arange(width)]
            word_ids = np.concatenate((word_ids, new_word_ids))
            symbols = np.vstack((symbols, new_symbols))
            ranks = np.vstack(
                (ranks, self._ranks(new_symbols[:, :-1], new_symbols[:, 1:]))
            )

            merge_pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(merge_pos)), merge_pos]
            active = min_ranks < len(self.pairs)
            yield word_ids[~active], symbols[~active]
            word_ids = word_ids[active]
            symbols = symbols[active]
            ranks = ranks[active]
            merge_pos = merge_pos[active]

            before_merge = np.arange(width - 1) < merge_pos[:, None]
            symbols = np.where(before_merge, symbols[:, :-1], symbols[:, 1:])
            ranks = np.where(before_merge[:, :-1], ranks[:, :-1], ranks[:, 1:])
            symbols[np.arange(len(merge_pos)), merge_pos] = self.results[
                min_ranks[active]
            ]
            for adjacent_pos in (merge_pos - 1, merge_pos):
                rows = np.flatnonzero((adjacent_pos >= 0) & (adjacent_pos < width - 2))
                pos = adjacent_pos[rows]
                ranks[rows, pos] = self._ranks(
                    symbols[rows, pos], symbols[rows, pos + 1]
                )
        yield word_ids, symbols

    @cached_property
    def _rank_by_pair(self) -> dict[int, int]:
        return dict(zip(self.pairs.tolist(), count(), strict=False))

    def _merge_long(self, symbols: list[int | None]) -> list[int]:
        """Apply merges to one long word, using a min-heap of adjacent pairs ordered by rank."""
        next_pos = list(range(1, len(symbols) + 1))
        prev_pos = list(range(-1, len(symbols)))

        def get_pair_rank(pos: int) -> int | None:
            if pos < 0 or symbols[pos] is None or next_pos[pos] == len(symbols):
                return None
            return self._rank_by_pair.get(symbols[pos] << 32 | symbols[next_pos[pos]])

        heap = sorted(
            (r, i) for i in range(len(symbols)) if (r := get_pair_rank(i)) is not None
        )
        while heap:
            rank, i = heapq.heappop(heap)
            if rank == get_pair_rank(i):
                symbols[i], symbols[next_pos[i]] = int(self.results[rank]), None
                next_pos[i] = next_pos[next_pos[i]]
                prev_pos[next_pos[i]] = i
                for pos in (prev_pos[i], i):
                    if (rank := get_pair_rank(pos)) is not None:
                        heapq.heappush(heap, (rank, pos))
        return [symbol for symbol in symbols if symbol is not None]


@dataclass(frozen=True)
class Tokenizer:
    """A byte-level BPE vocabulary and pre-tokenizer, serialized with each Spark task."""

    special_ids: dict[str, int]
    normalisers: list[Callable[[str], str]]
    word_pattern: regex.Pattern
    byte_ids: np.ndarray
    last_byte_ids: np.ndarray
    merges: MergeRules
    spellings: pa.BinaryArray
    separator: bytes

    @classmethod
    def from_file(cls, path: str | Path) -> Tokenizer:
        """Load a local ``tokenizer.json``, raising ``ValueError`` for unsupported features."""
        config = json.loads(Path(path).read_bytes())
        model = config["model"]
        added_tokens = config["added_tokens"]
        options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        _require_supported(
            model["type"] == "BPE" and not any(map(model.get, options)), "this model"
        )
        options = ("single_word", "lstrip", "rstrip", "normalized")
        _require_supported(
            not any(token[o] for token in added_tokens for o in options),
            "these added tokens",
        )

        vocab = model["vocab"]
        special_ids = {token["content"]: token["id"] for token in added_tokens}
        rules = [
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        ]
        suffix = model.get("end_of_word_suffix") or ""
        return cls(
            special_ids,
            [
                _build_normaliser(step)
                for step in _get_steps(config["normalizer"], "normalizers")
            ],
            _build_pre_tokenizer_pattern(
                _get_steps(config["pre_tokenizer"], "pretokenizers")
            ),
            np.array([vocab[char] for char in _BYTE_TO_UNICODE], np.int32),
            np.array([vocab[char + suffix] for char in _BYTE_TO_UNICODE], np.int32),
            MergeRules(
                pd.Index(
                    [vocab[left] << 32 | vocab[right] for left, right in rules],
                    dtype="int64",
                ),
                np.array([vocab[left + right] for left, right in rules], np.int32),
            ),
            _build_decode_table(vocab, special_ids, config["decoder"]),
            b"" if config["decoder"] else b" ",
        )

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Encode a batch of texts as token ids, merging each distinct word only once per batch."""
        word_to_id = defaultdict(count().__next__)
        word_ids_by_text = [
            np.fromiter(map(word_to_id.__getitem__, self._words(t)), int) for t in texts
        ]
        # Each special token gets a one-byte placeholder, which is then overwritten with its id.
        word_bytes = [
            word.encode() if isinstance(word, str) else b" " for word in word_to_id
        ]
        lengths = np.fromiter(map(len, word_bytes), int)
        ends = np.cumsum(lengths)
        raw_bytes = np.frombuffer(b"".join(word_bytes), np.uint8)
        symbols = self.byte_ids[raw_bytes]
        starts = ends - lengths
        symbols[ends - 1] = self.last_byte_ids[raw_bytes[ends - 1]]
        for special_id in filter(word_to_id.__contains__, self.special_ids.values()):
            symbols[starts[word_to_id[special_id]]] = special_id

        word_ids = np.concatenate([np.empty(0, int), *word_ids_by_text])
        token_counts = self.merges.apply(symbols, starts, lengths)[word_ids]
        offsets = np.r_[0, np.cumsum(token_counts)][
            np.cumsum([0, *map(len, word_ids_by_text)])
        ]
        return as_list_array(
            symbols[concat_ranges(starts[word_ids], token_counts)], np.diff(offsets)
        )

    def decode(self, id_lists: pa.ListArray) -> pa.StringArray:
        """Decode a batch of token id lists to strings."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        in_vocab = (ids >= 0) & (ids < len(self.spellings))
        in_vocab[in_vocab] = self.spellings.is_valid().to_numpy(zero_copy_only=False)[
            ids[in_vocab]
        ]
        offsets = np.cumsum([0, *id_lists.value_lengths().fill_null(0).to_pylist()])
        token_counts = np.diff(
            offsets - np.searchsorted(np.flatnonzero(~in_vocab), offsets)
        )
        joined = pc.binary_join(
            as_list_array(self.spellings.take(ids[in_vocab]), token_counts),
            self.separator,
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    @cached_property
    def _special_pattern(self) -> regex.Pattern:
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        return regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )

    def _words(self, text: str) -> list[str | int]:
        """Normalise and pre-tokenize text into words, replacing special tokens with their ids."""
        words = []
        for i, segment in enumerate(self._special_pattern.split(text)):
            if i % 2:
                words.append(self.special_ids[segment])
            else:
                for normalise in self.normalisers:
                    segment = normalise(segment)
                words += self.word_pattern.findall(segment, concurrent=False)
        return words


def _require_supported(supported: bool, feature: str) -> None:
    if not supported:
        raise ValueError(f"A tokenizer with {feature} is not supported.")


def _get_steps(config: dict | None, steps_key: str) -> list[dict]:
    return [] if config is None else config.get(steps_key, [config])


def _pattern(step: dict) -> regex.Pattern:
    return regex.compile(
        step["pattern"].get("Regex") or regex.escape(step["pattern"]["String"])
    )


def _build_normaliser(step: dict) -> Callable[[str], str]:
    if step["type"] == "Replace":
        return partial(
            _pattern(step).sub, step["content"].replace("\\", r"\\"), concurrent=False
        )
    if step["type"] == "Lowercase":
        # The format lowercases each character independently, so sigma never takes its final form.
        return lambda text: text.replace("Σ", "σ").lower()
    _require_supported(
        step["type"] in ("NFC", "NFD", "NFKC", "NFKD"), f"the normalizer {step['type']}"
    )
    return partial(unicodedata.normalize, step["type"])


def _build_pre_tokenizer_pattern(steps: list[dict]) -> regex.Pattern:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return regex.compile(BYTE_LEVEL_PATTERN)
        case [
            {"type": "Split", "behavior": "Removed", "invert": True} as split,
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if not _pattern(split).groups:
            return _pattern(split)
    raise ValueError("A tokenizer with this pre-tokenizer is not supported.")


def _build_decode_table(
    vocab: dict[str, int], special_ids: dict[str, int], decoder: dict | None
) -> pa.Array:
    """Build a lookup table from token id to decoded bytes, with null for unused ids."""
    _require_supported(
        decoder is None or decoder["type"] == "ByteLevel", "this decoder"
    )
    unicode_to_byte = {char: byte for byte, char in enumerate(_BYTE_TO_UNICODE)}
    bytes_by_id = {
        i: bytes(map(unicode_to_byte.get, t)) if decoder else t.encode()
        for t, i in vocab.items()
    }
    bytes_by_id |= {token_id: token.encode() for token, token_id in special_ids.items()}
    return pa.array(map(bytes_by_id.get, range(max(bytes_by_id) + 1)), pa.binary())
