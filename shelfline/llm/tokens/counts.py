"""Per-document token counts for token budgets and length limits."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shelfline.llm.support.tasks import Columns, map_texts
from shelfline.llm.tokens.vocabulary import (
    BYTE_LEVEL_VOCABULARY,
    Encoder,
    load_vocabulary,
)


def count_tokens(docs: DataFrame, vocabulary: str = BYTE_LEVEL_VOCABULARY) -> DataFrame:
    """Replace each row's `text` with `n_bytes`, `n_tokens`, `n_pretokens` and `n_whole_tokens`, without a shuffle.

    `n_tokens` matches the vocabulary's reference tokeniser with no special tokens added. `n_whole_tokens` is the
    number of pre-tokens counted without applying merges. Null or empty text has zero counts, and long text is not
    truncated. Duplicate rows are preserved. Other columns are passed through, including nulls, unless they share
    a name with one of the four output columns. Empty input produces empty output.
    """
    count_batch = partial(_count_batch_tokens, Encoder(load_vocabulary(vocabulary)))
    return map_texts(
        docs,
        count_batch,
        "n_bytes bigint, n_tokens bigint, n_pretokens bigint, n_whole_tokens bigint",
    )


def _count_batch_tokens(encoder: Encoder, texts: pa.Array) -> Columns:
    encoded = encoder.encode(texts)
    return {
        "n_bytes": pc.binary_length(texts),
        "n_tokens": encoded.n_tokens(),
        "n_pretokens": np.diff(encoded.text_offsets),
        "n_whole_tokens": encoded.n_whole_tokens(),
    }
