"""Tests for license signature matching, keyword prefiltering and overlap suppression."""

import random
import re

from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from shelfline.llm import queries
from shelfline.llm.licenses.rules import default_signatures
from shelfline.llm.licenses.scan import scan_licenses
from tests.llm.support import documents, with_edge_case_rows
from tests.support import assert_matches_sql_definition, assert_same_rows, rows_of


def contains(outer, inner):
    """Return whether `outer` contains `inner`. For identical spans, the earlier rule's detection contains the other."""
    return (
        outer[0] <= inner[0]
        and inner[1] <= outer[1]
        and (outer[:2] != inner[:2] or outer[2] < inner[2])
    )


def brute_force_detections(text):
    """Apply every rule to the text and resolve overlaps by comparing every pair of detections."""
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    normalized = f" {' '.join(words)} "
    detections = [
        (
            normalized.count(" ", 0, match.start()),
            normalized.count(" ", 0, match.end()),
            priority,
            rule.label,
        )
        for priority, rule in enumerate(default_signatures())
        for match in re.finditer(f" (?:{rule.pattern})(?= )", normalized)
    ]
    outermost = [a for a in detections if not any(contains(b, a) for b in detections)]
    unsuppressed = [
        a
        for a in outermost
        if not any(b[0] < a[1] and a[0] < b[1] and b[2] < a[2] for b in outermost)
    ]
    return len(words), sorted(
        (start, end, label) for start, end, _, label in unsuppressed if label
    )


def generate_matching_texts(pattern):
    texts = []

    @settings(
        deadline=None,
        derandomize=True,
        database=None,
        max_examples=4,
        phases=[Phase.generate],
    )
    @given(st.from_regex(pattern.replace("[^ ]+", "word"), fullmatch=True))
    def collect(text):
        texts.append(text)

    collect()
    return texts


def test_prefiltering_and_suppression_match_brute_force(spark):
    phrases = []
    for rule in default_signatures():
        for text in generate_matching_texts(rule.pattern):
            assert set(rule.keywords) & set(text.split()), text
            phrases.append(text)
    rng = random.Random(1)
    license_terms = "mit apache license under the 2 gpl cc by nc sa not".split()
    overlapping_texts = [" ".join(rng.choices(license_terms, k=30)) for _ in range(150)]
    rows = with_edge_case_rows(
        [
            *(", ".join(rng.sample(phrases, 6)).title() for _ in range(300)),
            *overlapping_texts,
        ]
    )
    actual = rows_of(
        scan_licenses(documents(spark, rows)), "doc_id", "n_words", "detections"
    )
    assert_same_rows(
        actual, [(doc_id, *brute_force_detections(text)) for doc_id, text in rows]
    )


def test_labels_and_scores_known_examples(spark):
    expected = {
        "Released UNDER the\n * MIT-License.": (1, 1, 1, "mit", "mit", 0.9),
        "CC BY-NC-SA 4.0": (1, 0, 0, "cc-by-nc", "cc-by-nc,cc-by-nc-sa", 0.9),
        "cc_by_nc; Apache License, Version 2.0": (
            2,
            0,
            3,
            "apache-2,cc-by-nc",
            "apache-2,cc-by-nc",
            0.9,
        ),
        "the GNU Lesser General Public License, version 3": (
            0,
            None,
            None,
            "",
            "lgpl-3",
            0.9,
        ),
        "// SPDX-License-Identifier: MIT-0": (0, None, None, "", "mit-0", 1.0),
        "It is not licensed under the GPL.": (0, None, None, "", "", 0.0),
        "not released under the MIT license": (1, 2, 2, "mit", "mit", 0.0),
        "thunder the mit license, or cc by ncé": (0, None, None, "", "mit", 0.8),
        "Ich fahre mit dem Apache.": (0, None, None, "", "", 0.0),
        "cc by nc and more " * 20_000: (20_000, 0, 99_995, "cc-by-nc", "cc-by-nc", 0.9),
    }
    actual = scan_licenses(documents(spark, list(enumerate(expected)))).orderBy(
        "doc_id"
    )
    assert rows_of(actual.drop("doc_id", "n_words", "detections")) == list(
        expected.values()
    )
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_sample_corpus_is_scanned_once_without_python_udfs(spark, data_dir, capsys):
    labels = queries.license_labels(spark, data_dir)
    assert_matches_sql_definition(
        labels.drop("labels", "score"), "license_phrase_counts", data_dir
    )
    labels.explain()
    plan = capsys.readouterr().out
    assert (plan.count("FileScan"), plan.count("Exchange hash")) == (1, 1)
    assert not re.search("Python|Pandas|Arrow", plan)
