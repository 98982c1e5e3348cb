"""Exact BPE encoding with a fast path for whole tokens.

Many pre-tokens are vocabulary entries. The merge rules are not guaranteed to reproduce an entry, so
`load_vocabulary` encodes every entry once and keeps those that yield a single token. Tasks look up pre-tokens
among these in bulk, and apply the merge rules only to the misses, once per distinct pre-token.

Short pre-tokens use vectorized merging. Long ones, and those with an out-of-vocabulary character, fall back to the
tokenizer library. If the two implementations disagree on any vocabulary entry, all merging falls back to the library.
"""

import os
from collections.abc import Iterator
from functools import cached_property, lru_cache
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfline.llm.support.arrays import (
    segment_count_true,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)
from shelfline.llm.support.text import dictionary_encode
from shelfline.llm.tokens.merges import NO_SYMBOL, MergeRules
from shelfline.llm.tokens.schemes import SCHEMES, ByteLevelScheme, SentencePieceScheme

BYTE_LEVEL_VOCABULARY = "byte_bpe_50k.json"
SENTENCEPIECE_VOCABULARY = "piece_bpe_32k.model"

# The vocabulary is serialized with the job, so executors do not need access to its file.
MAX_VOCABULARY_BYTES = 64 * 2**20
MAX_BULK_SYMBOLS = 32


class Vocabulary(NamedTuple):
    """A tokenizer file's contents, plus the strings verified to encode as a single token and their ids.

    Vectorized merging applies `rules` to pre-tokens of at most `bulk_symbols` symbols.
    """

    suffix: str
    content: bytes
    whole_tokens: pa.Array
    whole_ids: np.ndarray
    rules: np.ndarray
    bulk_symbols: int


def load_vocabulary(path: str | Path) -> Vocabulary:
    """Load a `.json` or `.model` tokenizer file. A bare file name is resolved against TOKENIZER_DIR."""
    if not os.path.dirname(path):
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                f"Give the path of {path}, or set TOKENIZER_DIR to its folder."
            )
        path = Path(os.environ["TOKENIZER_DIR"], path)
    path = Path(path)
    if path.suffix not in SCHEMES or path.stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(
            f"{path} must be a .json or .model file of at most {MAX_VOCABULARY_BYTES} bytes."
        )
    return _build_verified_vocabulary(path.suffix, path.read_bytes())


@lru_cache(maxsize=4)
def _build_verified_vocabulary(suffix: str, content: bytes) -> Vocabulary:
    scheme = SCHEMES[suffix](content)
    entries = scheme.strings()
    encoded = scheme.merge(entries)
    verified_tokens = {
        entry: ids[0] for entry, ids in zip(entries, encoded) if len(ids) == 1
    } | scheme.specials()
    strings = pa.array(list(verified_tokens), pa.large_string())
    ids = np.array(list(verified_tokens.values()), np.uint32)

    rules = np.array(scheme.rules(), np.int32).reshape(-1, 4)
    bulk_encoded = MergeRules(rules).apply(
        *scheme.symbols(pa.array(entries, pa.large_string()))
    )
    matches_library = all(map(np.array_equal, bulk_encoded, _flatten_ids(encoded)))
    return Vocabulary(
        suffix, content, strings, ids, rules, MAX_BULK_SYMBOLS if matches_library else 0
    )


class EncodedTexts(NamedTuple):
    """Dictionary-encoded texts: `pretokens` indexes the distinct pre-tokens, whose token ids are in `id_pool`."""

    pretokens: np.ndarray
    text_offsets: np.ndarray
    is_whole: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    id_pool: np.ndarray

    def n_tokens(self) -> np.ndarray:
        """Return the token count of each text."""
        return segment_sums(self.lengths[self.pretokens], self.text_offsets)

    def n_whole_tokens(self) -> np.ndarray:
        """Return the number of pre-tokens in each text that took the whole-token fast path."""
        return segment_sums(self.is_whole[self.pretokens], self.text_offsets)

    def ids(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts, and each text's offsets into them."""
        lengths = self.lengths[self.pretokens]
        return (
            self.id_pool[concat_ranges(self.starts[self.pretokens], lengths)],
            lengths_to_offsets(lengths)[self.text_offsets],
        )


class Encoder:
    """Encodes text columns. It is initialized lazily inside the task and retains no text between calls."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary

    @cached_property
    def scheme(self) -> ByteLevelScheme | SentencePieceScheme:
        return SCHEMES[self._vocabulary.suffix](self._vocabulary.content)

    @cached_property
    def _merges(self) -> MergeRules:
        return MergeRules(self._vocabulary.rules)

    def encode(self, texts: pa.Array) -> EncodedTexts:
        pretokens, text_offsets = self.scheme.split(texts)
        indices, distinct = dictionary_encode(pretokens)
        starts = (
            pc.index_in(distinct, self._vocabulary.whole_tokens)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        is_whole = starts >= 0
        lengths = np.ones(len(distinct), np.int64)
        id_pool = self._vocabulary.whole_ids

        misses = np.flatnonzero(~is_whole)
        for mask, (ids, offsets) in self._merged(distinct.take(misses)):
            starts[misses[mask]], lengths[misses[mask]] = len(id_pool) + offsets[
                :-1
            ], np.diff(offsets)
            id_pool = np.concatenate([id_pool, ids])
        return EncodedTexts(indices, text_offsets, is_whole, starts, lengths, id_pool)

    def _merged(
        self, pretokens: pa.Array
    ) -> Iterator[tuple[np.ndarray, tuple[np.ndarray, np.ndarray]]]:
        """Yield `(mask, (ids, offsets))` for the pre-tokens merged in bulk, then for those merged by the library."""
        symbols, offsets = self.scheme.symbols(pretokens)
        sizes = np.diff(offsets)
        bulk_mask = (sizes <= self._vocabulary.bulk_symbols) & (
            segment_count_true(symbols == NO_SYMBOL, offsets) == 0
        )
        yield bulk_mask, self._merges.apply(
            symbols[np.repeat(bulk_mask, sizes)], lengths_to_offsets(sizes[bulk_mask])
        )
        yield ~bulk_mask, _flatten_ids(
            self.scheme.merge(pretokens.filter(~bulk_mask).to_pylist())
        )


def _flatten_ids(ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.fromiter(chain.from_iterable(ids), np.uint32), lengths_to_offsets(
        np.fromiter(map(len, ids), np.int64)
    )
