"""Tests that each corpus pipeline stage processes the full output of the previous stage."""

from collections import Counter

import pytest

import corpus_pipeline
from shelfline.llm.support.frames import stored
from shelfline.llm.tables import DOCUMENTS
from shelfline.sources.tables import DataFolder
from tests.awkward_data import write_table
from tests.llm.support import documents, read_sample_rows
from tests.llm.test_jaccard import brute_force_jaccard_clusters
from tests.llm.test_packing import assert_packed
from tests.llm.test_pii import plain_spans
from tests.llm.test_quality import reference_base_metrics

EDGE_CASE_ROWS = [
    (1, None, None, None, None),
    (2, "", "en", None, 0),
    *[(3, "twice", None, None, 5)] * 2,
    (None,) * 5,
]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(spark, name, stage):
    output_ids = Counter(
        row.doc_id
        for row in stage(
            spark, documents(spark, EDGE_CASE_ROWS, DOCUMENTS.ddl), ""
        ).collect()
    )
    input_ids = Counter(row[0] for row in EDGE_CASE_ROWS)
    if name == "source_mixing":
        assert set(output_ids) <= set(input_ids) and output_ids[3] % 2 == 0
    else:
        assert output_ids == {
            "quality_rules": {},
            "near_duplicates": dict.fromkeys(input_ids, 1),
        }.get(name, input_ids)
    assert stage(spark, documents(spark, [], DOCUMENTS.ddl), "").isEmpty()


def test_pipeline_applies_each_stage(spark, small_corpus, monkeypatch, tmp_path):
    rows = read_sample_rows(small_corpus, "documents", *DOCUMENTS.columns)
    write_table(
        tmp_path,
        DOCUMENTS,
        [*rows, *rows[:10], *((*row[:2], None, None, None) for row in rows[10:20])],
    )
    stage_dfs = [DataFolder(spark, str(tmp_path)).read(DOCUMENTS)]
    monkeypatch.setattr(
        corpus_pipeline,
        "stored",
        lambda df: stage_dfs.append(stored(df)) or stage_dfs[-1],
    )
    assert corpus_pipeline.run(spark, str(tmp_path)) is stage_dfs[-1]
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, filtered, deduplicated, redacted, mixed, chunks = (
        df.collect() for df in stage_dfs
    )

    assert (
        set(filtered) < set(raw)
        and min(reference_base_metrics(row.text)[0] for row in filtered) >= 50
    )
    representatives = {
        component
        for _, _, component in brute_force_jaccard_clusters(
            [row[:2] for row in filtered]
        )
    }
    assert set(deduplicated) < set(filtered) and Counter(
        row.doc_id for row in deduplicated
    ) == Counter(representatives)
    assert Counter(row.doc_id for row in redacted) == Counter(representatives)
    assert any(plain_spans(row.text) for row in deduplicated) and not any(
        plain_spans(row.text) for row in redacted
    )
    assert all(row.n_chars == len(row.text) for row in redacted)
    assert set(mixed) < set(redacted) and max(Counter(mixed).values()) > 1
    assert_packed(chunks, [row[:2] for row in mixed], 2048)
