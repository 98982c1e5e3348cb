"""Queries that run each corpus operator with its production settings on a full table of a corpus folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, sha2, size, transform

from shelfline.llm.jaccard.join import find_near_duplicate_components
from shelfline.llm.licenses.scan import scan_licenses
from shelfline.llm.mixing import mix_sources
from shelfline.llm.packing import pack_documents
from shelfline.llm.pii.patterns import PATTERN_KINDS
from shelfline.llm.pii.scan import find_personal_data
from shelfline.llm.quality.rules import evaluate_quality
from shelfline.llm.repeats.removal import remove_repeated_passages
from shelfline.llm.tables import DOCUMENTS, EMBEDDINGS, PAGES
from shelfline.llm.tokens.counts import count_tokens
from shelfline.llm.urls.filtering import ALLOW, BLOCK, evaluate_urls
from shelfline.llm.urls.outcomes import is_low_quality_page
from shelfline.llm.vectors.dedup import find_near_duplicate_vectors
from shelfline.sources.tables import DataFolder

TOKEN_LIMIT = 512
URL_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return DataFolder(spark, folder).read(DOCUMENTS)


def _move_columns_first(rows: DataFrame, *first: str) -> DataFrame:
    return rows.select(*first, *(name for name in rows.columns if name not in first))


def _format_spans(spans: Column) -> Column:
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts and a checksum of the pattern-matched spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return find_personal_data(
        _read_documents(spark, folder).select("doc_id", "text")
    ).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(_format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        _format_spans(col("spans")).alias("spans"),
    )


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's edges at cosine similarity >= 0.9, its cluster, and whether it is the representative."""
    return find_near_duplicate_vectors(DataFolder(spark, folder).read(EMBEDDINGS))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the 512-token limit."""
    counts = count_tokens(_read_documents(spark, folder).select("doc_id", "text"))
    counts = counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)
    return _move_columns_first(counts, "doc_id", "n_bytes", "n_tokens", "over_limit")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return how much of each document is covered by duplicate 200-byte windows, and a checksum of the remainder."""
    return remove_repeated_passages(_read_documents(spark, folder)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Return one shuffled epoch in which each source's share is proportional to the square root of its size."""
    return mix_sources(_read_documents(spark, folder))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document chunk within the packed 2048-token training sequences."""
    return pack_documents(_read_documents(spark, folder), keep_ids=False)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each page's URL is allowed by rule, falling back to the content quality of its host's pages."""
    pages = DataFolder(spark, folder).read(PAGES)
    return evaluate_urls(
        pages,
        pages.select("url", is_low_quality_page(col("html")).alias("bad")),
        URL_RULES,
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word and tokeniser metrics, and whether it passes the quality rules."""
    base_metrics = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return _move_columns_first(
        evaluate_quality(_read_documents(spark, folder)),
        "doc_id",
        *base_metrics,
        "base_failed",
        "kept",
    )


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licences declared in each document and the confidence of the strongest detection."""
    return scan_licenses(_read_documents(spark, folder)).drop("detections")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using Jaccard similarity >= 0.8 on five-word shingles."""
    return find_near_duplicate_components(_read_documents(spark, folder))
