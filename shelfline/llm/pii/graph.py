"""Skip-chain graph construction for a batch of texts: the tokens to label, their features, and their edges.

Plain lower-case words and punctuation are fixed to "no entity". This breaks the chain at those tokens, so they
only serve as context for the remaining candidate tokens. A plain word that repeats a candidate can inherit its label.
"""

import unicodedata
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfline.llm.support.arrays import (
    is_run_start,
    offsets_to_segment_ids,
    run_starts_to_offsets,
)
from shelfline.llm.support.text import (
    classify_bytes,
    strings_from_offsets,
    dictionary_encode,
    utf8_bytes,
)

EDGE_KINDS = ("next token", "same token", "similar token")

_UPPER, _LOWER, _DIGIT, _JOINER, _SIGN, _LINE_BREAK = (1 << bit for bit in range(6))
_WORD_CHAR_MASK = _UPPER | _LOWER | _DIGIT | _JOINER
(
    _BEYOND_TEXT,
    _BREAK,
    _SIGNS,
    _PLAIN,
    _CAPITALISED,
    _CAPITALS,
    _INNER_CAPITAL,
    _NUMBER,
) = range(8)
# The three forms after `_NUMBER` are digits mixed with upper case, with lower case, and with both.
_NUM_FORMS = _NUMBER + 4
_LENGTH_BUCKET_BOUNDS = np.array([2, 3, 4, 5, 7, 9, 11, 13, 20])
_NUM_SHAPES = _NUM_FORMS * (len(_LENGTH_BUCKET_BOUNDS) + 1)
_CONTEXT_OFFSETS = (-3, -2, -1, 1, 2, 3)
_MIN_REPEATED_BYTES = 3


class Tokens(NamedTuple):
    """A tokenized batch of texts, whose concatenated UTF-8 bytes are in `data`.

    Each token has a text index (`text`), a byte range in `data` (`starts`, `ends`), an orthographic form (`forms`)
    and an index into the `spellings` dictionary (`numbers`).
    """

    data: np.ndarray
    text_offsets: np.ndarray
    text: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    forms: np.ndarray
    numbers: np.ndarray
    spellings: pa.Array

    def code_points(self, byte_offsets: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
        """Convert byte offsets in `data` to code point offsets from the start of their text."""
        continuations = np.flatnonzero(self.data & 0xC0 == 0x80)
        text_starts = self.text_offsets[text_ids]
        return (
            byte_offsets
            - text_starts
            - np.searchsorted(continuations, byte_offsets)
            + np.searchsorted(continuations, text_starts)
        )


class Graph(NamedTuple):
    """A CRF graph: token indices of the `variables`, one row of `features` per template, and endpoints per edge kind.

    Skip edges connect the mentions of a repeated word to one of the `hubs`, which are indexed after the tokens.
    `mentions` is the mention count of each token's word, and `text` is the text index of each token and hub.
    Tokens flagged in `only_repeats` get their label through edges only; their own features are ignored.
    """

    variables: np.ndarray
    features: np.ndarray
    n_features: int
    edges: list[tuple[np.ndarray, np.ndarray]]
    mentions: np.ndarray
    hubs: int = 0
    text: np.ndarray | int = 0
    only_repeats: np.ndarray | bool = False


@cache
def _character_class(character: str) -> int:
    if character.isspace():
        return _LINE_BREAK if character == "\n" else 0
    if character.isdigit():
        return _DIGIT
    if unicodedata.category(character)[0] in "LM":
        return _UPPER if character.isupper() else _LOWER
    return _JOINER if character == "_" else _SIGN


def tokenize(texts: pa.Array) -> Tokens:
    """Split texts into words (including internal hyphens), runs of the same symbol, and line breaks."""
    data, offsets = utf8_bytes(texts)
    classes = classify_bytes(data, _character_class)
    in_word = classes & _WORD_CHAR_MASK > 0
    hyphens = 1 + np.flatnonzero((data[1:-1] == ord("-")) & in_word[:-2] & in_word[2:])
    classes[np.setdiff1d(hyphens, [offsets, offsets - 1])] = _JOINER

    is_boundary = is_run_start(
        np.where(classes & _WORD_CHAR_MASK > 0, np.uint8(_WORD_CHAR_MASK), classes)
    )
    is_boundary |= (classes == _SIGN) & is_run_start(data) & (data & 0xC0 != 0x80)
    is_boundary[offsets[offsets < len(data)]] = True
    bounds = run_starts_to_offsets(is_boundary)
    is_token = classes[bounds[:-1]] > 0
    starts = bounds[:-1][is_token]
    ends = bounds[1:][is_token]

    class_masks = (
        np.bitwise_or.reduceat(classes, starts) if len(starts) else classes[:0]
    )
    forms = _build_form_table()[class_masks, classes[starts] & _UPPER]
    text_ids = offsets_to_segment_ids(np.searchsorted(starts, offsets))
    return Tokens(
        data,
        offsets,
        text_ids,
        starts,
        ends,
        forms,
        *dictionary_encode(strings_from_offsets(data, bounds).filter(is_token))
    )


@cache
def _build_form_table() -> np.ndarray:
    """Build a lookup table of token forms, indexed by character class bitmask and by upper-case first character."""

    def get_form(class_mask: int, starts_upper: bool) -> int:
        if class_mask & _DIGIT:
            return _NUMBER + (class_mask & (_UPPER | _LOWER))
        if class_mask & _UPPER:
            return (
                (_CAPITALISED if starts_upper else _INNER_CAPITAL)
                if class_mask & _LOWER
                else _CAPITALS
            )
        return (
            _PLAIN
            if class_mask & _LOWER
            else _BREAK if class_mask & _LINE_BREAK else _SIGNS
        )

    return np.array(
        [
            [get_form(class_mask, starts_upper) for starts_upper in (False, True)]
            for class_mask in range(2 * _LINE_BREAK)
        ]
    )


def build_graph(tokens: Tokens, lexicon: pa.Array, every_word: bool = False) -> Graph:
    """Build the CRF graph over the tokens. Words in the lower-case `lexicon` are context features for nearby tokens.

    If `every_word` is set, plain words are also treated as candidates.
    """
    lowercased = pc.utf8_lower(tokens.spellings)
    lexicon_ids = (
        pc.index_in(lowercased, lexicon).fill_null(-1).to_numpy().astype(np.int64) + 1
    )
    is_candidate = tokens.forms >= _PLAIN if every_word else _mark_candidates(tokens)
    variables = _add_plain_word_repeats(
        tokens, is_candidate, lowercased, lexicon_ids == 0
    )

    def get_features_at(offset: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the form, shape and lexicon ID of the token at `offset` from each variable."""
        indices = np.clip(variables + offset, 0, len(tokens.text) - 1)
        in_bounds = (indices == variables + offset) & (
            tokens.text[indices] == tokens.text[variables]
        )
        form = tokens.forms[indices]
        length_bucket = np.digitize(
            tokens.ends[indices] - tokens.starts[indices], _LENGTH_BUCKET_BOUNDS
        )
        # For tokens without digits, only distinguish single letters and very long tokens from the rest.
        length_bucket = np.where(
            (form < _NUMBER) & (length_bucket < len(_LENGTH_BUCKET_BOUNDS)),
            np.minimum(length_bucket, 1),
            length_bucket,
        )
        shape = form + _NUM_FORMS * length_bucket
        return (
            np.where(in_bounds, form, _BEYOND_TEXT),
            shape * in_bounds,
            lexicon_ids[tokens.numbers[indices]] * in_bounds,
        )

    # Each feature template is a pair of (value per variable, cardinality).
    vocab_size = len(lexicon) + 1
    own_form, own_shape, own_word = get_features_at(0)
    templates = [
        (own_form, _NUM_FORMS),
        (own_shape, _NUM_SHAPES),
        (own_word, vocab_size),
        (np.sign(own_word), 2),
    ]
    for offset in _CONTEXT_OFFSETS:
        _, shape, word = get_features_at(offset)
        templates += [
            (word, vocab_size),
            (word * _NUM_FORMS + own_form, vocab_size * _NUM_FORMS),
        ]
        if abs(offset) <= 2:
            templates.append((shape * _NUM_SHAPES + own_shape, _NUM_SHAPES**2))
    template_offsets = np.cumsum([0, *(cardinality for _, cardinality in templates)])
    features = np.array(
        [
            template_offset + values
            for template_offset, (values, _) in zip(template_offsets, templates)
        ]
    )

    text_ids = tokens.text[variables]
    spelling_ids = tokens.numbers[variables]
    chain_sources = np.flatnonzero((np.diff(variables) == 1) & (np.diff(text_ids) == 0))
    # Lexicon words and immediate repeats of the previous token don't count as mentions.
    is_mention = own_word == 0
    is_mention[chain_sources + 1] &= (
        spelling_ids[chain_sources + 1] != spelling_ids[chain_sources]
    )
    skip_edges, mention_counts, hub_text_ids = _build_skip_edges(
        text_ids, spelling_ids, lowercased, is_mention
    )
    edges = [(chain_sources, chain_sources + 1), *skip_edges]
    text_ids = np.append(text_ids, hub_text_ids)
    return Graph(
        variables,
        features,
        int(template_offsets[-1]),
        edges,
        mention_counts,
        len(hub_text_ids),
        text_ids,
        ~is_candidate[variables],
    )


def has_labelled_plain_words(tokens: Tokens, is_labelled: np.ndarray) -> bool:
    """Return whether any labelled token is a plain word that is not a candidate by default."""
    return bool(
        (is_labelled & (tokens.forms == _PLAIN) & ~_mark_candidates(tokens)).any()
    )


def _mark_candidates(tokens: Tokens) -> np.ndarray:
    """Return a mask of tokens with a capital or digit, and plain words in a key-value pair's value or an email address."""
    is_candidate = tokens.forms > _PLAIN
    for delimiters, offsets in (([":", "="], (1, 2)), (["@"], (-3, -1, 1))):
        is_delimiter = pc.is_in(
            tokens.spellings, pa.array(delimiters, pa.large_string())
        ).to_numpy(zero_copy_only=False)
        delimiter_indices = np.flatnonzero(is_delimiter[tokens.numbers])
        for offset in offsets:
            neighbours = np.clip(delimiter_indices + offset, 0, len(is_candidate) - 1)
            is_candidate[
                neighbours[
                    (tokens.forms[neighbours] == _PLAIN)
                    & (tokens.text[neighbours] == tokens.text[delimiter_indices])
                ]
            ] = True
    return is_candidate


def _add_plain_word_repeats(
    tokens: Tokens,
    is_candidate: np.ndarray,
    lowercased: pa.Array,
    is_out_of_lexicon: np.ndarray,
) -> np.ndarray:
    """Return the indices of candidates and of plain words that repeat an out-of-lexicon candidate in the same text."""
    stem_ids, is_long_enough = _compute_stem_ids(lowercased)
    is_mention = (is_out_of_lexicon & is_long_enough)[tokens.numbers]
    candidate_indices = np.flatnonzero(is_mention & is_candidate)
    plain_indices = np.flatnonzero(
        is_mention & ~is_candidate & (tokens.forms == _PLAIN)
    )
    keys = (
        pa.array(
            tokens.text[indices] * len(stem_ids) + stem_ids[tokens.numbers[indices]]
        )
        for indices in (plain_indices, candidate_indices)
    )
    is_variable = is_candidate.copy()
    is_variable[plain_indices] = pc.is_in(*keys).to_numpy(zero_copy_only=False)
    return np.flatnonzero(is_variable)


def _compute_stem_ids(lowercased: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each spelling's stem ID (trailing digits stripped) and whether the stem is long enough for a mention."""
    trimmed = pc.utf8_rtrim(lowercased, "0123456789_-")
    stems = pc.if_else(
        pc.greater_equal(pc.binary_length(trimmed), _MIN_REPEATED_BYTES),
        trimmed,
        lowercased,
    )
    return (
        dictionary_encode(stems)[0],
        pc.binary_length(stems).to_numpy() >= _MIN_REPEATED_BYTES,
    )


def _build_skip_edges(
    text_ids: np.ndarray,
    spelling_ids: np.ndarray,
    lowercased: pa.Array,
    is_mention: np.ndarray,
) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray, np.ndarray]:
    """Connect mentions within a text that match, ignoring case and trailing digits, to a shared hub.

    Any two such mentions are then two edges apart, and the edge count is linear in the text length. A hub takes the
    spelling of its first mention. Returns the edges, each variable's mention count and each hub's text index.
    """
    used_spellings, spelling_ids = np.unique(spelling_ids, return_inverse=True)
    stem_ids, is_long_enough = _compute_stem_ids(lowercased.take(used_spellings))

    mentions = np.flatnonzero(is_mention & is_long_enough[spelling_ids])
    keys = text_ids[mentions] * len(used_spellings) + stem_ids[spelling_ids[mentions]]
    _, first_mentions, group_ids, group_sizes = np.unique(
        keys, return_index=True, return_inverse=True, return_counts=True
    )
    first_mentions = mentions[first_mentions]
    is_repeated = group_sizes > 1
    hub_ids = (len(text_ids) + np.cumsum(is_repeated) - 1)[group_ids]
    is_exact_match = spelling_ids[mentions] == spelling_ids[first_mentions[group_ids]]
    mention_counts = np.ones(len(text_ids))
    mention_counts[mentions] = group_sizes[group_ids]
    edges = [
        (mentions[mask], hub_ids[mask])
        for mask in (is_exact_match & is_repeated[group_ids], ~is_exact_match)
    ]
    return edges, mention_counts, text_ids[first_mentions[is_repeated]]
