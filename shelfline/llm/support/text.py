"""Vectorised operations on the UTF-8 bytes of a text column. The texts must not be null."""

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from shelfline.llm.support.arrays import lengths_to_offsets, unpack_list_array


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated text bytes, and each text's offsets into it."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def strings_from_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy string array from bytes and offsets. The offsets must fall on character boundaries."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def classify_bytes(data: np.ndarray, classify: Callable[[str], int]) -> np.ndarray:
    """Label each byte with the class (0 to 255) that `classify` assigns to the character containing it."""
    ascii_classes = bytes(classify(chr(code_point)) for code_point in range(128)).ljust(
        256, b"\0"
    )
    classes = np.frombuffer(bytearray(data).translate(ascii_classes), np.uint8)
    non_ascii_positions = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii_positions].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    indices, unique_code_points = pd.factorize(code_points)
    non_ascii_classes = np.array(
        [classify(chr(code_point)) for code_point in unique_code_points], np.uint8
    )
    classes[non_ascii_positions] = np.repeat(
        non_ascii_classes[indices],
        2 + (code_points >= 0x800) + (code_points >= 0x10000),
    )
    return classes


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace, returning the non-empty words and each text's offsets into them."""
    words, offsets = unpack_list_array(pc.ascii_split_whitespace(texts))
    is_non_empty = pc.binary_length(words).to_numpy() > 0
    return words.filter(is_non_empty), lengths_to_offsets(is_non_empty)[offsets]


def dictionary_encode(strings: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return each string's dictionary index, and the dictionary of distinct strings."""
    encoded = strings.dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary
