"""Tests for PII detection and redaction. All names, addresses, numbers and credentials are synthetic."""

import hashlib
import random
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from shelfline.llm import queries
from shelfline.llm.pii.crf import run_belief_propagation
from shelfline.llm.pii.graph import Graph
from shelfline.llm.pii.patterns import Span, pattern_spans
from shelfline.llm.pii.scan import find_personal_data, redact_personal_data
from shelfline.llm.pii.seed_examples import generate_seed_examples
from shelfline.llm.pii.tagger import Tagger, default_tagger, fit_tagger, train
from shelfline.runtime.local_rows import create_small_dataframe
from tests.llm.support import documents, read_sample_rows, with_edge_case_rows
from tests.support import assert_same_rows, rows_of


def plain_spans(text):
    def passes_luhn_check(digits):
        return (
            sum(
                int(c)
                for position, digit in enumerate(digits[::-1])
                for c in str(int(digit) << position % 2)
            )
            % 10
            == 0
        )

    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda candidate, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda candidate, digits: max(map(int, candidate.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda candidate, digits: 16 <= len(digits) <= 19
            and passes_luhn_check(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda candidate, digits: 8 <= len(digits) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


def test_patterns_match_reference_regexes():
    rng = random.Random(1)
    fragments = [
        *"@@...--+ _(é1",
        "a",
        "b.c",
        "255",
        "256",
        "0007",
        "1.2.3",
        "+49 30",
        "4111 1111 1111 1111",
        "٣",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 14))) for _ in range(20_000)
    ]
    expected = list(map(plain_spans, texts))
    assert list(map(pattern_spans, texts)) == expected
    assert len({kind for spans in expected for kind, _, _ in spans}) == 4


def test_long_runs_take_linear_time():
    assert (
        pattern_spans(
            f"{'a' * 10**6} @ {'1' * 10**6} {'9' * 5000}.1.1.1 +1{' ' * 10**6}"
        )
        == []
    )


def test_belief_propagation_approximates_exact_marginals_on_cyclic_graph():
    rng = np.random.default_rng(1)
    edges = [
        (np.array([0, 2]), np.array([1, 3])),
        (np.array([0]), np.array([2])),
        (np.array([1]), np.array([3])),
    ]
    node_scores = rng.normal(size=(3, 4))
    edge_scores = rng.normal(size=(3, 3, 3)) / 2
    exact = np.zeros((3, 4))
    for labels in map(np.array, product(range(3), repeat=4)):
        edge_total = sum(
            edge_scores[kind, labels[src], labels[dst]].sum()
            for kind, (src, dst) in enumerate(edges)
        )
        exact[labels, range(4)] += np.exp(
            node_scores[labels, range(4)].sum() + edge_total
        )
    beliefs = np.exp(
        run_belief_propagation(
            Graph(np.arange(4), None, 0, edges, None), node_scores, edge_scores
        )[0]
    )
    assert beliefs / beliefs.sum(axis=0) == pytest.approx(
        exact / exact.sum(axis=0), abs=0.01
    )


def test_held_out_accuracy_depends_on_skip_edges():
    examples = list(generate_seed_examples(300, seed=1))
    expected = {
        (text_index, span)
        for text_index, (_, spans) in enumerate(examples)
        for span in spans
    }
    tagger = default_tagger()
    chain_only_weights = tagger.weights._replace(
        edges=tagger.weights.edges * np.array([1, 0, 0], "f")[:, None, None]
    )
    predicted, chain_only_predicted = (
        set(model.spans(pa.array([text for text, _ in examples])))
        for model in (tagger, Tagger(tagger.kinds, tagger.lexicon, chain_only_weights))
    )
    assert len(predicted & expected) >= max(0.98 * len(predicted), 0.93 * len(expected))
    assert len(chain_only_predicted & expected) < 0.7 * len(expected)


def extract_tagged_spans(text, tagger=None):
    return [
        (kind, text[start:end])
        for _, (kind, start, end) in (tagger or default_tagger()).spans(
            pa.array([text])
        )
    ]


@pytest.mark.parametrize("repeats", [20, 400, 20_000])
@pytest.mark.parametrize(
    "bare",
    ["and then Okafor left. ", "Okafor came. ", "Then Okafor went. ", "OKAFOR spoke. "],
)
def test_all_mentions_are_labelled_only_when_one_has_a_cue(bare, repeats):
    for n_before in (0, repeats // 2, repeats):
        text = (
            f"{bare * n_before}We met Dr. Okafor today. {bare * (repeats - n_before)}"
        )
        assert [(kind, word.title()) for kind, word in extract_tagged_spans(text)] == [
            ("name", "Okafor")
        ] * (repeats + 1)
    assert extract_tagged_spans(bare * repeats) == []


@pytest.mark.parametrize(
    ("cue", "kind", "word"),
    [
        ("username: ", "identifier", "bodaku"),
        ("password: ", "secret", "bodaku"),
        ("Ask Dr. ", "name", "Okafor"),
    ],
)
def test_lowercase_repeats_are_labelled_only_in_text_containing_cue(cue, kind, word):
    repeated_text = f"We saw {word.lower()} there. " * 300
    assert extract_tagged_spans(f"{repeated_text}{cue}{word}\n{repeated_text}") == [
        (kind, mention)
        for mention in [word.lower()] * 300 + [word] + [word.lower()] * 300
    ]
    assert [
        text_index
        for text_index, _ in default_tagger().spans(
            pa.array([f"{cue}{word}\n", repeated_text])
        )
    ] == [0]


@pytest.mark.parametrize(
    "repeat", ["We like the river. ", "It is wide. river fish swim. ", "river. "]
)
def test_lowercase_repeats_without_cue_are_not_labelled(repeat):
    assert extract_tagged_spans("River water is cold. " + repeat * 300) == []


@pytest.mark.parametrize("letters", ["abcdefghijklmnop", "אבגדהוזחטיכלמנסע"])
def test_tagger_learns_labels_for_lowercase_and_uncased_words(letters):
    rng = random.Random(1)
    texts = [
        "the guest {} took a {} home".format(
            *("".join(rng.sample(letters, 6)) for _ in "ab")
        )
        for _ in range(41)
    ]
    tagger = train([(text, [Span("guest", 10, 16)]) for text in texts[1:]])
    assert extract_tagged_spans(texts[0], tagger) == [("guest", texts[0][10:16])]


def test_each_text_converges_independently_of_its_batch():
    def compute_beliefs(*lengths):
        text_ids = np.repeat(np.arange(len(lengths)), lengths)
        chain_src = np.flatnonzero(np.diff(text_ids) == 0)
        empty = np.arange(0)
        edges = [(chain_src, chain_src + 1), (empty, empty), (empty, empty)]
        node_scores = np.array(
            [np.zeros(len(text_ids)), 5 * np.diff(text_ids, prepend=-1)]
        )
        return run_belief_propagation(
            Graph(text_ids, None, 0, edges, None, text=text_ids),
            node_scores,
            np.array([9 * np.eye(2) - 9] * 3),
        )[0]

    assert compute_beliefs(200).argmax(axis=0).all()
    assert compute_beliefs(5, 200) == pytest.approx(
        np.hstack([compute_beliefs(5), compute_beliefs(200)]), abs=1e-9
    )


def test_redacts_pii_and_handles_edge_case_rows(spark):
    filler = "nothing is said here. " * 100_000
    redactions = {
        "Écrire à 🌟 ann@example.org or +1 (555) 010-9999": "Écrire à 🌟 [EMAIL] or [PHONE]",
        "Okafor left Rome. Ask Dr. Okafor. OKAFOR likes Rome.": "[NAME] left Rome. Ask Dr. [NAME]. [NAME] likes Rome.",
        "Okafor left Berlin in 2019, version 2.0.": "Okafor left Berlin in 2019, version 2.0.",
        f"Mrs. Lindqvist came. {filler} Then Lindqvist went.": f"Mrs. [NAME] came. {filler} Then [NAME] went.",
        'at 10.0.0.1 token = "9f8e7d6c5b4a39281706f5e4d3c2b1a0"': 'at [IP] token = "[SECRET]"',
        "pay 4111 1111 1111 1111 or 1234567812345678 now": "pay [CARD] or [IDENTIFIER] now",
        "to 10.0.0.1@example.org": "to [EMAIL]",
    }
    rows = with_edge_case_rows(redactions)
    docs_df = documents(spark, rows)
    redacted_df = redact_personal_data(docs_df)
    assert redacted_df.columns == docs_df.columns
    assert_same_rows(
        rows_of(redacted_df, "doc_id", "text"),
        [(doc_id, redactions.get(text, text)) for doc_id, text in rows],
    )

    spans = rows_of(find_personal_data(docs_df), "doc_id", "spans")
    assert len(spans) == len(rows)
    assert dict(spans)[0] == [("email", 11, 26), ("phone", 30, 47)]
    assert dict(spans)[6] == [("email", 3, 23), ("ip", 3, 11)]
    assert find_personal_data(documents(spark, [])).isEmpty()


def test_tagger_can_be_trained_on_custom_labels(spark):
    templates = {"badge B{0}x and gate G{0}x": 6, "gate G{0}x and badge B{0}x": 21}
    annotated_rows = [
        (template.format(number), [{"kind": "badge", "start": start, "end": start + 5}])
        for template, start in templates.items()
        for number in range(100, 130)
    ]
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    tagger = fit_tagger(
        create_small_dataframe(
            spark, [*annotated_rows, (None, None), ("", None)], schema
        ),
        max_texts=50,
    )
    assert list(tagger.spans(pa.array(["gate Q777z and badge Q778z"]))) == [
        (0, ("badge", 21, 26))
    ]


def test_sample_corpus_matches_reference_with_few_false_positives(spark, data_dir):
    actual = {
        row.doc_id: row for row in queries.personal_data(spark, data_dir).collect()
    }
    false_positives = 0
    for doc_id, text in read_sample_rows(data_dir, "documents", "doc_id", "text"):
        spans = plain_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        assert actual[doc_id][1:6] == (
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
        )
        assert actual[doc_id].spans.startswith(serialized_spans)
        false_positives += bool(actual[doc_id].spans) and not re.search("[0-9]", text)
    assert false_positives <= 0.002 * len(actual)
