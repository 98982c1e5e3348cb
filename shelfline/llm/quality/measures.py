"""Per-document text metrics used by the quality rules."""

import unicodedata
from functools import cache, partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shelfline.llm.support.arrays import (
    segment_count_true,
    lengths_to_offsets,
    is_run_start,
    offsets_to_segment_ids,
    concat_ranges,
    run_starts_to_offsets,
    segment_sums,
    unpack_list_array,
)
from shelfline.llm.support.tasks import SLICE_BYTES, Columns, map_texts
from shelfline.llm.support.text import (
    classify_bytes,
    dictionary_encode,
    split_words,
    utf8_bytes,
)
from shelfline.llm.tokens.vocabulary import (
    BYTE_LEVEL_VOCABULARY,
    SENTENCEPIECE_VOCABULARY,
    Encoder,
    load_vocabulary,
)

ENTROPY_WINDOW = 64

_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
# A letter's script is identified by the first word of its Unicode name.
_SCRIPTS = (
    "none other latin greek cyrillic armenian hebrew arabic devanagari bengali tamil telugu thai georgian hangul "
    "ethiopic khmer hiragana katakana cjk"
).split()
_METRICS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, script string, "
    "n_tokens bigint, chars_per_token double, chars_per_piece double, fallback_share double, token_entropy double"
)


def compute_text_metrics(
    docs: DataFrame,
    vocabulary: str = BYTE_LEVEL_VOCABULARY,
    piece_vocabulary: str = SENTENCEPIECE_VOCABULARY,
) -> DataFrame:
    """Replace the `text` column with quality metrics, in a single pass without a shuffle.

    - `n_words`, `word_chars`: the number of words, split on ASCII whitespace, and their total code points.
    - `n_symbols`: the number of characters in `#*$%&|<>`.
    - `n_dup_lines`: the number of non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: the number of words covered by a word trigram that occurs more than once.
    - `script`: the dominant script, by UTF-8 byte count of its letters.
    - `n_tokens`, `chars_per_token`: computed with `vocabulary`.
    - `token_entropy`: the mean entropy in bits over 64-token windows covering the text. Unlike whole-text
      entropy, it does not grow with text length.
    - `chars_per_piece`, `fallback_share`: computed with `piece_vocabulary`, a SentencePiece model.
      `fallback_share` is the fraction of pieces that are byte fallbacks for unknown characters.

    Null or empty texts have counts of 0 and null ratios.
    """
    piece_model = load_vocabulary(piece_vocabulary)
    if piece_model.suffix != ".model":
        raise ValueError("Byte fallback is measured with a sentencepiece model.")
    encoders = Encoder(load_vocabulary(vocabulary)), Encoder(piece_model)
    # Halve the slice size because each task holds both encodings of its slice in memory.
    return map_texts(
        docs,
        partial(_compute_batch_metrics, *encoders),
        _METRICS_SCHEMA,
        slice_bytes=SLICE_BYTES // 2,
    )


def _compute_batch_metrics(
    encoder: Encoder, piece_encoder: Encoder, texts: pa.Array
) -> Columns:
    data, byte_offsets = utf8_bytes(texts)
    words, word_offsets = split_words(texts)
    n_chars = pc.utf8_length(texts).to_numpy()
    tokens, token_offsets = encoder.encode(texts).ids()
    pieces, piece_offsets = piece_encoder.encode(texts).ids()
    n_fallbacks = segment_count_true(
        np.isin(pieces, piece_encoder.scheme.fallback_ids()), piece_offsets
    )
    return {
        "n_words": np.diff(word_offsets),
        "word_chars": segment_sums(pc.utf8_length(words).to_numpy(), word_offsets),
        "n_symbols": segment_count_true(_IS_SYMBOL[data], byte_offsets),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": _count_repeated_words(words, word_offsets),
        "script": _detect_dominant_scripts(data, byte_offsets),
        "n_tokens": np.diff(token_offsets),
        "chars_per_token": _safe_divide(n_chars, np.diff(token_offsets)),
        "chars_per_piece": _safe_divide(n_chars, np.diff(piece_offsets)),
        "fallback_share": _safe_divide(n_fallbacks, np.diff(piece_offsets)),
        "token_entropy": _compute_window_entropy(tokens, token_offsets),
    }


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> pa.Array:
    return pa.array(numerator / np.maximum(denominator, 1), mask=denominator == 0)


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines, offsets = unpack_list_array(pc.split_pattern(texts, "\n"))
    is_non_blank = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    is_duplicate = pd.Index(
        dictionary_encode(lines)[0] * len(texts) + offsets_to_segment_ids(offsets)
    ).duplicated()
    return segment_sums(is_non_blank & is_duplicate, offsets)


def _count_repeated_words(words: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Count the words in each text that are covered by a repeated trigram.

    N-grams are extended one word at a time, pruning those that occur only once in their text.
    """
    word_ids, distinct_words = dictionary_encode(words)
    text_ids = offsets_to_segment_ids(offsets)
    starts = np.flatnonzero(text_ids[:-2] == text_ids[2:])
    ngram_ids = text_ids[starts]
    for step in range(3):
        ngram_ids, _ = pd.factorize(
            ngram_ids * len(distinct_words) + word_ids[starts + step]
        )
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    is_covered = np.zeros(len(word_ids), bool)
    is_covered[starts[:, None] + np.arange(3)] = True
    return segment_count_true(is_covered, offsets)


@cache
def _get_script_id(character: str) -> int:
    if not character.isalpha():
        return _SCRIPTS.index("none")
    name = unicodedata.name(character, "other").split()[0].lower()
    return _SCRIPTS.index(name if name in _SCRIPTS else "other")


def _detect_dominant_scripts(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    text_script_keys = offsets_to_segment_ids(offsets) * len(_SCRIPTS) + classify_bytes(
        data, _get_script_id
    )
    counts = np.bincount(
        text_script_keys, minlength=(len(offsets) - 1) * len(_SCRIPTS)
    ).reshape(-1, len(_SCRIPTS))
    counts[:, 0] = 0
    return pa.array(_SCRIPTS).take(counts.argmax(axis=1))


def _compute_window_entropy(tokens: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Compute the mean token entropy over each text's windows.

    The last window is shifted back so that it is full. A text shorter than the window size is a single window.
    """
    lengths = np.diff(offsets)
    n_windows = -(-lengths // ENTROPY_WINDOW)
    text_ids = offsets_to_segment_ids(lengths_to_offsets(n_windows))
    window_sizes = np.minimum(lengths, ENTROPY_WINDOW)[text_ids]
    window_starts = np.minimum(
        offsets[text_ids] + ENTROPY_WINDOW * concat_ranges(0, n_windows),
        offsets[text_ids + 1] - window_sizes,
    )

    window_token_keys = np.sort(
        offsets_to_segment_ids(lengths_to_offsets(window_sizes)) << 32
        | tokens[concat_ranges(window_starts, window_sizes)]
    )
    run_offsets = run_starts_to_offsets(is_run_start(window_token_keys))
    window_ids = window_token_keys[run_offsets[:-1]] >> 32
    probs = np.diff(run_offsets) / window_sizes[window_ids]
    return _safe_divide(
        np.bincount(text_ids[window_ids], -probs * np.log2(probs), len(lengths)),
        n_windows,
    )
