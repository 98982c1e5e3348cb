"""Tests that quality metrics match reference counts and thresholds separate synthetic low-quality text from prose."""

import math
import random
from collections import Counter

import pytest

from shelfline.llm import queries
from shelfline.llm.quality.measures import compute_text_metrics
from shelfline.llm.quality.rules import drop_low_quality, evaluate_quality
from tests.llm.support import (
    documents,
    library_ids,
    generate_random_text,
    read_sample_rows,
    with_edge_case_rows,
    split_words,
)
from tests.support import assert_same_rows, rows_of

BASE_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string"


def reference_base_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def reference_entropy(text):
    ids = library_ids(text)
    windows = [ids[: start + 64][-64:] for start in range(0, len(ids), 64)]
    probabilities = [
        count / len(window) for window in windows for count in Counter(window).values()
    ]
    return -sum(p * math.log2(p) for p in probabilities) / len(windows) if ids else None


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices("ab é#|\n\n\r\x0b\x1c\xa0", k=rng.randint(0, 150)))
        for _ in range(300)
    ]
    rows = with_edge_case_rows(
        [*random_texts, generate_random_text(rng, 100_000, vocabulary=60)]
    )
    actual = rows_of(
        compute_text_metrics(documents(spark, rows)),
        "doc_id",
        *BASE_METRICS,
        "token_entropy",
    )
    assert_same_rows(
        actual,
        [
            (doc_id, *reference_base_metrics(text), reference_entropy(text))
            for doc_id, text in rows
        ],
    )


def test_detects_script_and_byte_fallback(spark):
    rows = list(enumerate(["plain words\n", "простые слова, ok", "12 34", "𐌰𐌱𐌲"]))
    actual = sorted(
        rows_of(
            compute_text_metrics(documents(spark, rows)),
            "doc_id",
            "script",
            "fallback_share",
        )
    )
    assert actual == [
        (0, "latin", 0),
        (1, "cyrillic", 0),
        (2, "none", 0),
        (3, "other", pytest.approx(12 / 13)),
    ]


def test_sample_corpus_keeps_clean_documents_and_drops_low_quality(spark, data_dir):
    results = {
        row.doc_id: row for row in queries.quality_verdicts(spark, data_dir).collect()
    }
    for doc_id, text in read_sample_rows(data_dir, "documents", "doc_id", "text"):
        metrics = reference_base_metrics(text)
        assert results[doc_id][1:7] == (
            *metrics,
            metrics[0] < 50 or 2 * metrics[4] > metrics[0],
        )
    assert not any(row.kept and row.base_failed for row in results.values())

    labelled_rows = [
        (results[doc_id], label)
        for doc_id, label in read_sample_rows(data_dir, "labels", "doc_id", "quality")
    ]
    confusion_matrix = Counter(
        (label, row.kept) for row, label in labelled_rows if not row.base_failed
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, False] >= 3 * confusion_matrix[0, True]


def test_thresholds_are_per_language_and_robust_to_duplicates(spark, data_dir):
    sample = [
        row
        for row in read_sample_rows(data_dir, "documents", "text", "lang")
        if len(row[0]) > 2000
    ]
    sample = [(text, lang) for text, lang in sample if not set(text) & set("|!*")]
    english, spanish = (
        [text for text, lang in sample if lang == target_lang]
        for target_lang in ("en", "es")
    )
    low_quality_text = " | ".join(split_words(english[0]))
    texts = [
        (text, "en") for text in (spanish[0], *[low_quality_text] * 200, *english[:60])
    ] + [(text, "es") for text in spanish]
    rows = [(doc_id, *row) for doc_id, row in enumerate(texts)]
    retained_rows = set(
        rows_of(
            drop_low_quality(documents(spark, rows, DOCUMENT_SCHEMA)), "text", "lang"
        )
    )
    assert {(english[0], "en"), (spanish[0], "es")} <= retained_rows
    assert not retained_rows & {(spanish[0], "en"), (low_quality_text, "en")}


def test_handles_edge_case_rows_and_base_rule_boundaries(spark):
    distinct_words = split_words(generate_random_text(random.Random(2), 51))
    half_repeated = " ".join([*distinct_words[:25], *["la"] * 25])
    texts = [
        " ".join(distinct_words[:50]),
        " ".join(distinct_words[:49]),
        half_repeated,
        f"{half_repeated} la",
    ]
    rows = [
        (*row, None)
        for row in [
            *with_edge_case_rows(texts),
            (None, texts[0]),
            (0, "another text under a used id"),
        ]
    ]
    docs_df = documents(spark, rows, DOCUMENT_SCHEMA)
    results = rows_of(evaluate_quality(docs_df), "doc_id", "base_failed")
    assert len(results) == len(rows)
    assert Counter(doc_id for doc_id, failed in results if not failed) == {
        0: 2,
        2: 1,
        None: 1,
    }
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert Counter(rows_of(filtered_df, "doc_id", "text")) == {
        (0, texts[0]): 2,
        (2, half_repeated): 1,
        (None, texts[0]): 1,
    }
    assert drop_low_quality(documents(spark, [], DOCUMENT_SCHEMA)).isEmpty()
