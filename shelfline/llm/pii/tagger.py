"""Train a CRF tagger on annotated texts and use it to predict PII spans."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from shelfline.llm.pii.crf import Weights, fit_weights, predict_labels
from shelfline.llm.pii.graph import (
    Tokens,
    build_graph,
    has_labelled_plain_words,
    tokenize,
)
from shelfline.llm.pii.patterns import PATTERN_KINDS, Span
from shelfline.llm.pii.seed_examples import generate_seed_examples
from shelfline.llm.support.arrays import is_run_start, run_starts_to_offsets
from shelfline.llm.support.text import dictionary_encode

# The tagger is sent to every task. Capping the lexicon keeps it under 2 MB per entity kind.
MAX_LEXICON_SIZE = 5000
_MIN_TEXTS_PER_WORD = 4


@dataclass(frozen=True, eq=False)
class Tagger:
    """A trained CRF model. Label 0 is "no entity", and label `n` is `kinds[n - 1]`.

    If `every_word` is set, it also labels plain lower-case and uncased words, which is slower.
    """

    kinds: tuple[str, ...]
    lexicon: pa.Array
    weights: Weights
    every_word: bool = False

    def spans(self, texts: pa.Array) -> Iterator[tuple[int, Span]]:
        """Yield (text index, span) for each run of adjacent tokens with the same entity label, in order."""
        tokens = tokenize(texts)
        graph = build_graph(tokens, self.lexicon, self.every_word)
        labels = predict_labels(graph, self.weights)
        entity_tokens = graph.variables[labels > 0]
        labels = labels[labels > 0]
        bounds = run_starts_to_offsets(
            is_run_start(labels)
            | is_run_start(tokens.text[entity_tokens])
            | is_run_start(entity_tokens - np.arange(len(entity_tokens)))
        )
        first_tokens = entity_tokens[bounds[:-1]]
        last_tokens = entity_tokens[bounds[1:] - 1]
        text_ids = tokens.text[first_tokens]
        starts = tokens.code_points(tokens.starts[first_tokens], text_ids)
        ends = tokens.code_points(tokens.ends[last_tokens], text_ids)
        for text_id, label, start, end in zip(
            text_ids.tolist(), labels[bounds[:-1]], starts.tolist(), ends.tolist()
        ):
            yield text_id, Span(self.kinds[label - 1], start, end)


def fit_tagger(annotated_df: DataFrame, max_texts: int = 2000) -> Tagger:
    """Train a tagger on rows with `text` and `spans` columns, with spans in the format of `find_personal_data`.

    At most `max_texts` rows are sampled, by a hash of the text. Rows with null text are dropped, null `spans` are
    treated as empty, and spans of kinds covered by the regex patterns are ignored. If any span contains a plain
    lower-case or uncased word, `every_word` is enabled.
    """
    sample_df = (
        annotated_df.filter("text IS NOT NULL")
        .select("text", "spans")
        .orderBy(xxhash64("text"))
        .limit(max_texts)
    )
    return train(
        [
            (text, [Span(*span) for span in spans or ()])
            for text, spans in sample_df.collect()
        ]
    )


@cache
def default_tagger() -> Tagger:
    """Return a tagger for names, identifiers and secrets, trained on common English, German, French and Spanish cues."""
    return train(list(generate_seed_examples()), every_word=False)


def train(
    examples: Sequence[tuple[str, Iterable[Span]]], every_word: bool | None = None
) -> Tagger:
    """Train a tagger on in-memory (text, spans) pairs. If `every_word` is None, it is inferred from the spans."""
    tokens = tokenize(pa.array([text for text, _ in examples], pa.string()))
    spans = [
        (text_id, span)
        for text_id, (_, text_spans) in enumerate(examples)
        for span in text_spans
        if span.kind not in PATTERN_KINDS
    ]
    kinds = tuple(sorted({span.kind for _, span in spans}))
    position_keys = tokens.text << 32 | tokens.code_points(tokens.starts, tokens.text)
    labels = np.zeros(len(position_keys), np.int64)
    for text_id, span in spans:
        start_token, end_token = np.searchsorted(
            position_keys, [text_id << 32 | span.start, text_id << 32 | span.end]
        )
        labels[start_token:end_token] = kinds.index(span.kind) + 1

    lexicon = _build_lexicon(tokens, labels == 0)
    if every_word is None:
        every_word = has_labelled_plain_words(tokens, labels > 0)
    graph = build_graph(tokens, lexicon, every_word)
    return Tagger(
        kinds,
        lexicon,
        fit_weights(graph, labels[graph.variables], len(kinds) + 1),
        every_word,
    )


def _build_lexicon(tokens: Tokens, is_non_entity: np.ndarray) -> pa.Array:
    """Return the non-entity tokens with the highest document frequency, except numbers, which shape features cover."""
    word_ids, words = dictionary_encode(pc.utf8_lower(tokens.spellings))
    text_word_pairs = np.unique(
        (tokens.text << 32 | word_ids[tokens.numbers])[is_non_entity]
    )
    doc_freqs = np.bincount(text_word_pairs & 0xFFFFFFFF, minlength=len(words))
    doc_freqs[pc.utf8_is_digit(words).to_numpy(zero_copy_only=False)] = 0
    top_word_ids = np.argsort(-doc_freqs, kind="stable")[:MAX_LEXICON_SIZE]
    return words.take(top_word_ids[doc_freqs[top_word_ids] >= _MIN_TEXTS_PER_WORD])
