"""Tests that token IDs and counts match the reference tokenizer libraries."""

import json
import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from shelfline.llm import queries
from shelfline.llm.tokens.counts import count_tokens
from shelfline.llm.tokens.vocabulary import (
    BYTE_LEVEL_VOCABULARY,
    SENTENCEPIECE_VOCABULARY,
    Encoder,
    load_vocabulary,
)
from tests.llm.support import (
    documents,
    library_ids,
    read_sample_rows,
    with_edge_case_rows,
)
from tests.support import assert_same_rows, rows_of

EDGE_CASE_FRAGMENTS = [
    *"  \n\t\xa0 \x1c\x85''stlda1²!É中🌟▁\0\u0301",
    "re",
    "ll",
    "<|endoftext|>",
    "<|",
    "<s>",
    "<0x41>",
]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join)
    | st.text(),
    min_size=1,
    max_size=30,
)


@pytest.fixture(scope="module")
def libraries():
    sp_processor = SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], SENTENCEPIECE_VOCABULARY))
    )
    reference_encoders = {
        BYTE_LEVEL_VOCABULARY: library_ids,
        SENTENCEPIECE_VOCABULARY: sp_processor.encode,
    }
    return {
        Encoder(load_vocabulary(name)): encode
        for name, encode in reference_encoders.items()
    }


@settings(deadline=None, derandomize=True, database=None, max_examples=200)
@given(texts=TEXTS_STRATEGY)
def test_token_ids_match_reference_libraries(libraries, texts):
    assert_same_token_ids(libraries, texts)


def test_tied_merges_match_reference_across_blocks_above_and_below_bulk_limit(
    libraries,
):
    assert all(
        load_vocabulary(name).bulk_symbols
        for name in (BYTE_LEVEL_VOCABULARY, SENTENCEPIECE_VOCABULARY)
    )
    rng = random.Random(1)
    alphabets = ["a", "ab", "elnrst", "-=.", "01", "éюж", " a"] * 2000
    assert_same_token_ids(
        libraries,
        [
            "".join(rng.choices(alphabet, k=rng.randint(1, 40)))
            for alphabet in alphabets
        ],
    )


def assert_same_token_ids(libraries, texts):
    for encoder, reference_encode in libraries.items():
        ids, offsets = encoder.encode(pa.array(texts)).ids()
        assert [
            ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ] == list(map(reference_encode, texts))


def build_tiny_vocabulary(directory, **model_overrides):
    tokenizer_config = json.loads(
        Path(os.environ["TOKENIZER_DIR"], BYTE_LEVEL_VOCABULARY).read_bytes()
    )
    tokens = ["a", "b", "c", "ab", "bc", "abc"]
    tokenizer_config["model"] |= {
        "vocab": dict(zip(tokens, range(6))),
        "merges": [["a", "b"], ["b", "c"], ["a", "bc"]],
    }
    tokenizer_config["model"] |= model_overrides
    (directory / "tiny.json").write_text(
        json.dumps(tokenizer_config | {"added_tokens": []})
    )
    return load_vocabulary(directory / "tiny.json")


def test_vocabulary_with_ignore_merges_falls_back_to_library(tmp_path):
    vocabulary = build_tiny_vocabulary(tmp_path, ignore_merges=True)
    assert vocabulary.bulk_symbols == 0
    assert Encoder(vocabulary).encode(
        pa.array(["abc", "abca"])
    ).n_tokens().tolist() == [1, 3]


def test_whole_tokens_exclude_entries_unreachable_by_merges(tmp_path):
    vocabulary = build_tiny_vocabulary(tmp_path)
    assert sorted(vocabulary.whole_tokens.to_pylist()) == ["a", "ab", "b", "bc", "c"]
    encoded = Encoder(vocabulary).encode(pa.array(["abc", "bc"]))
    assert (encoded.n_tokens().tolist(), encoded.n_whole_tokens().tolist()) == (
        [2, 1],
        [0, 1],
    )


def test_rejects_lossy_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        load_vocabulary("word_bpe_49k.json")


def test_handles_edge_case_rows(spark):
    rows = with_edge_case_rows(["Hello, wörld", "long text " * 250_000, "x" * 50_000])
    counts_df = count_tokens(documents(spark, rows))
    expected = [
        (doc_id, len((text or "").encode()), len(library_ids(text)), "extra")
        for doc_id, text in rows
    ]
    assert_same_rows(
        rows_of(counts_df, "doc_id", "n_bytes", "n_tokens", "`a.b`"), expected
    )
    assert count_tokens(documents(spark, [])).isEmpty()


def test_sample_corpus_token_counts_match_reference(spark, data_dir):
    expected_counts = {
        doc_id: len(library_ids(text))
        for doc_id, text in read_sample_rows(data_dir, "documents", "doc_id", "text")
    }
    actual = rows_of(
        queries.token_counts(spark, data_dir), "doc_id", "n_tokens", "over_limit"
    )
    assert_same_rows(
        actual,
        [(doc_id, count, count > 512) for doc_id, count in expected_counts.items()],
    )
