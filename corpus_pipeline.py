"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the corpus directory. All but the last
return the `documents` schema, so a stage can be rerun or inspected on its own.

Every stage ignores extra columns and returns empty output for empty input. Texts are never truncated, and a
document is never dropped because of a null `doc_id`, `lang`, `source` or `n_chars`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from shelfline.llm.jaccard.join import drop_near_duplicates
from shelfline.llm.mixing import mix_sources
from shelfline.llm.packing import pack_documents
from shelfline.llm.pii.scan import redact_personal_data
from shelfline.llm.quality.rules import drop_low_quality
from shelfline.llm.support.frames import stored
from shelfline.llm.tables import DOCUMENTS
from shelfline.sources.tables import DataFolder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts. Duplicates are kept."""
    return drop_low_quality(docs.select(*DOCUMENTS.columns))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per cluster.

    Rows with a null id or no words are never treated as duplicates and are kept.
    """
    return drop_near_duplicates(docs.select(*DOCUMENTS.columns))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`.

    A null text stays null and gets a null `n_chars`. No rows are dropped, including duplicates.
    """
    redacted_df = redact_personal_data(docs.select(*DOCUMENTS.columns))
    return redacted_df.withColumn("n_chars", length("text").cast("bigint"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch with the sources at their target weights. Upsampled copies keep their id.

    A null source is treated as a separate source, a null or empty text counts as one character, and duplicate
    rows get the same random draw.
    """
    return mix_sources(docs.select(*DOCUMENTS.columns)).select(*DOCUMENTS.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences, returning each chunk's token ids and position.

    A null or empty text becomes a single end token. Each copy of a document is packed with its own `copy` number.
    """
    return pack_documents(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("personal_data", redact),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output in the shared directory."""
    docs = DataFolder(spark, sf_dir).read(DOCUMENTS)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
