"""Pre-tokenization and merging for the two supported BPE formats: byte-level and SentencePiece.

Tokens never cross pre-token boundaries, so each pre-token can be encoded independently. A scheme can delegate
merging to the tokenizer library, and also exposes the `symbols` and `rules` needed for vectorized merging.
"""

import json
import re
import sys
from collections.abc import Sequence
from contextlib import suppress
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from shelfline.llm.support.arrays import lengths_to_offsets
from shelfline.llm.support.text import classify_bytes, strings_from_offsets, utf8_bytes
from shelfline.llm.tokens.merges import NO_SYMBOL

_LETTER, _NUMBER, _SIGN, _WHITE_SPACE = range(4)
_SPACE, _APOSTROPHE = b" '"
# Contraction suffixes that byte-level BPE keeps in the same pre-token as their apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_WORD_MARK = "▁"


@cache
def _character_class(character: str) -> int:
    """Classify a character by probing the library's pre-tokenizer, so that both use the same Unicode version."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for char_class, example in ((_LETTER, "a"), (_NUMBER, "1"), (_SIGN, "!")):
        if len(pre_tokenizer.pre_tokenize_str(example + character)) == 1:
            return char_class
    return _WHITE_SPACE


def _split_pretokens(
    data: np.ndarray, split_mask: np.ndarray, text_offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    split_offsets = np.flatnonzero(split_mask)
    return strings_from_offsets(data, split_offsets), np.searchsorted(
        split_offsets, text_offsets
    )


class ByteLevelScheme:
    """Byte-level BPE loaded from a `tokenizers` file. Special token strings in a text encode as those tokens."""

    def __init__(self, content: bytes):
        config = json.loads(content)
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        is_plain = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer["use_regex"]
            and not pre_tokenizer["add_prefix_space"]
        )
        if (
            not is_plain
            or config["normalizer"]
            or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added_tokens)
        ):
            raise ValueError(
                "A .json vocabulary must be plain byte-level BPE, which changes nothing in a text."
            )
        self._tokenizer = Tokenizer.from_buffer(content)
        self._special_ids = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile(
            "|".join(map(re.escape, longest_first)).encode() or b"(?!)"
        )
        # Byte-to-Unicode mapping: printable bytes map to themselves, the rest to consecutive code points from 256.
        printable = {ord(character) for character in ByteLevel.alphabet()}
        self._spelling = dict(
            zip((byte for byte in range(256) if byte not in printable), range(256, 512))
        )
        byte_ids = (
            self._tokenizer.model.token_to_id(chr(byte).translate(self._spelling))
            for byte in range(256)
        )
        self._byte_ids = np.array(
            [NO_SYMBOL if token_id is None else token_id for token_id in byte_ids],
            np.int32,
        )

    def specials(self) -> dict[str, int]:
        """Return the id of each special token, keyed by its string. These tokens bypass merging."""
        return self._special_ids

    def strings(self) -> list[str]:
        """Return the decoded vocabulary entries, excluding special tokens and incomplete UTF-8 sequences."""
        unicode_to_byte = {
            code_point: byte for byte, code_point in self._spelling.items()
        }
        decoded = []
        for entry in self._tokenizer.get_vocab(with_added_tokens=False):
            with suppress(UnicodeError):
                decoded.append(
                    entry.translate(unicode_to_byte).encode("latin-1").decode()
                )
        return [entry for entry in decoded if entry not in self._special_ids]

    def rules(self) -> list[tuple[int, int, int, int]]:
        """Return the rules for `MergeRules`, ranked in file order."""
        model = json.loads(self._tokenizer.to_str())["model"]
        ids = model["vocab"]
        return [
            (ids[left], ids[right], ids[left + right], rank)
            for rank, (left, right) in enumerate(model["merges"])
        ]

    def symbols(self, pretokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token id of every byte, and each pre-token's offsets into those ids."""
        data, offsets = utf8_bytes(pretokens)
        return self._byte_ids[data], offsets

    def merge(self, pretokens: Sequence[str]) -> list[list[int]]:
        """Encode each pre-token with the tokenizer library. The input must not include special tokens."""
        byte_encoded = (
            pretoken.encode().decode("latin-1").translate(self._spelling)
            for pretoken in pretokens
        )
        return [
            [token.id for token in tokens]
            for tokens in map(self._tokenizer.model.tokenize, byte_encoded)
        ]

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the pre-tokens and each text's offsets into them.

        A pre-token is a run of one character class with at most one leading space.
        """
        data, offsets = utf8_bytes(texts)
        special_spans = [match.span() for match in self._special_matches(data, offsets)]
        hard_boundaries = np.zeros(len(data) + 1, bool)
        hard_boundaries[offsets] = True
        hard_boundaries[[position for span in special_spans for position in span]] = (
            True
        )

        classes = classify_bytes(data, _character_class)
        is_whitespace = classes == _WHITE_SPACE
        split_mask = hard_boundaries.copy()
        split_mask[1:-1] |= (classes[1:] != classes[:-1]) & (data[:-1] != _SPACE)
        last_whitespace = np.flatnonzero(
            is_whitespace[:-1] & ~is_whitespace[1:] & ~hard_boundaries[1:-1]
        )
        while (is_continuation_byte := data[last_whitespace] & 0xC0 == 0x80).any():
            last_whitespace -= is_continuation_byte
        split_mask[last_whitespace] = True

        apostrophes = np.flatnonzero((data == _APOSTROPHE) & split_mask[:-1])
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for step, letter in enumerate(suffix, start=1):
                matches = matches[~hard_boundaries[matches + step]]
                matches = matches[data[matches + step] == letter]
            split_mask[matches + 1] = False
            split_mask[matches + 1 + len(suffix)] = True
        for start, end in special_spans:
            split_mask[start + 1 : end] = False
        return _split_pretokens(data, split_mask, offsets)

    def _special_matches(self, data: np.ndarray, offsets: np.ndarray) -> list[re.Match]:
        bounds = offsets.tolist()
        return [
            match
            for start, end in zip(bounds, bounds[1:])
            for match in self._special.finditer(data, start, end)
        ]


class SentencePieceScheme:
    """BPE loaded from a `sentencepiece` model that marks word starts and applies no other normalization."""

    def __init__(self, content: bytes):
        self._model = SentencePieceProcessor(model_proto=content)
        self._pieces = [
            self._model.id_to_piece(token_id) for token_id in range(len(self._model))
        ]
        preserves_text = self._model.normalize(" Ａ  b\n ") == "  Ａ  b\n ".replace(
            " ", _WORD_MARK
        )
        if not preserves_text or any(
            _WORD_MARK in piece.lstrip(_WORD_MARK) for piece in self._pieces
        ):
            raise ValueError(
                "A .model vocabulary must neither normalise texts nor have pieces that span words."
            )
        self._character_ids = np.full(sys.maxunicode + 1, NO_SYMBOL, np.int32)
        for token_id, piece in enumerate(self._pieces):
            if len(piece) == 1:
                self._character_ids[ord(piece.replace(_WORD_MARK, " "))] = token_id

    def specials(self) -> dict[str, int]:
        """Return an empty mapping, since SentencePiece treats control token strings as ordinary text."""
        return {}

    def strings(self) -> list[str]:
        """Return each vocabulary entry as a pre-token, with a leading space."""
        return [
            " " + piece.removeprefix(_WORD_MARK).replace(_WORD_MARK, " ")
            for piece in self._pieces
        ]

    def rules(self) -> list[tuple[int, int, int, int]]:
        """Return the rules for `MergeRules`: piece pairs that concatenate to a third, ranked by its score descending."""
        ids = {piece: token_id for token_id, piece in enumerate(self._pieces)}
        _, ranks = np.unique(
            [-self._model.get_score(token_id) for token_id in ids.values()],
            return_inverse=True,
        )
        return [
            (ids[piece[:split_at]], ids[piece[split_at:]], token_id, ranks[token_id])
            for piece, token_id in ids.items()
            for split_at in range(1, len(piece))
            if piece[:split_at] in ids and piece[split_at:] in ids
        ]

    def symbols(self, pretokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return every character's token id (`NO_SYMBOL` if out of vocabulary), and each pre-token's offsets."""
        code_points = np.frombuffer(
            utf8_bytes(pretokens)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        return self._character_ids[code_points], lengths_to_offsets(
            pc.utf8_length(pretokens).to_numpy()
        )

    def fallback_ids(self) -> list[int]:
        """Return the byte-fallback ids for out-of-vocabulary characters, excluding whitespace such as newlines and tabs."""
        ids = (
            self._model.piece_to_id(f"<0x{byte:02X}>")
            for byte in range(256)
            if not bytes([byte]).isspace()
        )
        return [token_id for token_id in ids if self._model.is_byte(token_id)]

    def merge(self, pretokens: Sequence[str]) -> list[list[int]]:
        """Encode each pre-token without its leading space, since SentencePiece prepends one to any non-empty text."""
        single_space_ids = [self._model.piece_to_id(_WORD_MARK)]
        encoded = (
            self._model.encode([pretoken[1:] for pretoken in pretokens], num_threads=1)
            if pretokens
            else []
        )
        return [ids or single_space_ids for ids in encoded]

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the pre-tokens and each text's offsets into them.

        A pre-token is a run of spaces plus the characters up to the next space.
        """
        space_prefixed = pc.binary_replace_slice(
            pc.replace_substring(texts, _WORD_MARK, " "), 0, 0, " "
        )
        data, offsets = utf8_bytes(
            pc.if_else(pc.equal(texts, ""), texts, space_prefixed)
        )
        split_mask = np.zeros(len(data) + 1, bool)
        split_mask[1:-1] = (data[1:] == _SPACE) & (data[:-1] != _SPACE)
        split_mask[offsets] = True
        return _split_pretokens(data, split_mask, offsets)


SCHEMES = {".json": ByteLevelScheme, ".model": SentencePieceScheme}
