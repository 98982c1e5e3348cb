"""Detect and redact PII in whole documents. Neither operation requires a shuffle."""

from collections import defaultdict
from collections.abc import Iterable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shelfline.llm.pii.patterns import PREFILTER_PATTERN, Span, pattern_spans
from shelfline.llm.pii.tagger import Tagger, default_tagger
from shelfline.llm.support.arrays import merge_intervals
from shelfline.llm.support.tasks import Columns, map_texts

_SLICE_BYTES = 2**20
_SPANS_SCHEMA = "spans array<struct<kind: string, start: bigint, end: bigint>>"


def find_personal_data(docs: DataFrame, tagger: Tagger | None = None) -> DataFrame:
    """Replace the `text` column with `spans`, each with a `kind` and `start` and `end` code point offsets.

    Regex spans come first (email, ip, card, phone), and different kinds may overlap. Tagger spans follow, ordered
    by kind and start, excluding any that overlap a regex span. Null or empty texts have no spans, and a long text
    is processed as a single graph. Duplicate rows are preserved. Other columns pass through unchanged, including
    nulls, unless they are named `spans`. Empty input produces empty output.
    """
    return map_texts(
        docs,
        partial(_compute_span_column, tagger or default_tagger()),
        _SPANS_SCHEMA,
        slice_bytes=_SLICE_BYTES,
    )


def redact_personal_data(docs: DataFrame, tagger: Tagger | None = None) -> DataFrame:
    """Replace each span detected by `find_personal_data` with a placeholder for its kind, such as `[EMAIL]`.

    Overlapping spans are merged and take the kind of the earliest span, with ties going to the longest.
    Texts without spans, null texts and all other columns are unchanged.
    """
    redact_batch = partial(_redact_texts, tagger or default_tagger())
    redacted_df = map_texts(
        docs, redact_batch, "text string", slice_bytes=_SLICE_BYTES, keep_nulls=True
    )
    return redacted_df.select(
        *(redacted_df["`" + name.replace("`", "``") + "`"] for name in docs.columns)
    )


def _find_spans_by_text(tagger: Tagger, texts: pa.Array) -> dict[int, list[Span]]:
    passes_prefilter = pc.match_substring_regex(texts, PREFILTER_PATTERN).to_numpy(
        zero_copy_only=False
    )
    spans_by_text = {
        text_id: pattern_spans(texts[text_id].as_py())
        for text_id in np.flatnonzero(passes_prefilter).tolist()
    }
    tagger_spans_by_text = defaultdict(list)
    for text_id, span in tagger.spans(texts):
        tagger_spans_by_text[text_id].append(span)
    for text_id, tagger_spans in tagger_spans_by_text.items():
        text_spans = spans_by_text.setdefault(text_id, [])
        starts, ends = merge_intervals(
            np.array([s.start for s in text_spans]),
            np.array([s.end for s in text_spans]),
        )
        text_spans += sorted(
            s
            for s in tagger_spans
            if starts.searchsorted(s.end) == ends.searchsorted(s.start, side="right")
        )
    return spans_by_text


def _compute_span_column(tagger: Tagger, texts: pa.Array) -> Columns:
    spans_by_text = _find_spans_by_text(tagger, texts)
    return {"spans": [spans_by_text.get(text_id, []) for text_id in range(len(texts))]}


def _redact_texts(tagger: Tagger, texts: pa.Array) -> Columns:
    spans_by_text = {
        text_id: spans
        for text_id, spans in sorted(
            _find_spans_by_text(tagger, texts.fill_null("")).items()
        )
        if spans
    }
    redacted_texts = pa.array(
        [
            _redact_spans(texts[text_id].as_py(), spans)
            for text_id, spans in spans_by_text.items()
        ],
        texts.type,
    )
    return {
        "text": pc.replace_with_mask(
            texts, np.isin(np.arange(len(texts)), list(spans_by_text)), redacted_texts
        )
    }


def _redact_spans(text: str, spans: Iterable[Span]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
