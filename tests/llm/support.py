"""Small test corpora and reference implementations of the operators. All texts are synthetic."""

import os
import random
import re
from collections.abc import Iterable
from functools import cache
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from shelfline.runtime.local_rows import create_small_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t",
    "one",
    "\0\0",
    "İ K ß\xa0 軽量 🌟",
    "<|endoftext|>it's",
    "tie",
    "tie",
]
# Column names that the operators create or use internally.
CONFLICTING_COLUMNS = (
    "anchor bad block bucket cell component component_id copies copy count digest doc end group host kept n_bytes "
    "n_links n_words rate row rule shingles shuffle_key site size spans start text_hash whole_row words a.b"
).split()


def generate_random_text(
    rng: random.Random, n_words: int, vocabulary: int = 100_000
) -> str:
    """Generate `n_words` random words from a synthetic vocabulary of the given size."""
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def with_edge_case_rows(
    texts: Iterable[str | None],
) -> list[tuple[int | None, str | None]]:
    """Assign IDs from 0 to the texts and append edge-case texts, a duplicate row and a row with a null ID."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [*rows, rows[0], (None, "nobody's text")]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Repartition into three partitions and add columns whose names may collide with an operator's own."""
    return df.repartition(3).select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
    )


def documents(
    spark: SparkSession, rows: list[tuple], ddl: str = "doc_id bigint, text string"
) -> DataFrame:
    return with_conflicting_columns(create_small_dataframe(spark, rows, ddl))


def read_sample_rows(folder: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{folder}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def smallest_linked(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


@cache
def _tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )


def library_ids(text: str | None) -> list[int]:
    """Return the reference token IDs from the `tokenizers` library."""
    return _tokenizer().encode(text or "", add_special_tokens=False).ids
