"""Per-stage and end-to-end tests for the corpus pipeline."""

import pytest

import corpus_pipeline
from starmart.llm import sql as expected
from starmart.llm.tables import read_table
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, create_documents_df
from tests.support import run_sql, sample_dir, collect_tuples


def test_drops_contaminated_toxic_and_duplicate_documents_before_packing(spark):
    data_dir = sample_dir("sf0.01")
    packed_ids = {
        doc_id for doc_id, *_ in collect_tuples(corpus_pipeline.run(spark, data_dir))
    }
    texts = dict(
        collect_tuples(
            read_table(spark, data_dir, "documents").select("doc_id", "text")
        )
    )
    toxicity_labels = dict(
        collect_tuples(read_table(spark, data_dir, "labels").select("doc_id", "toxic"))
    )
    contaminated_ids = {
        doc_id
        for doc_id, _ in collect_tuples(run_sql(expected.VERBATIM_LEAKS, data_dir))
    }
    assert not packed_ids & contaminated_ids
    # Two of the 51 documents labelled toxic are junk text with no toxic content remaining.
    assert sum(toxicity_labels.get(doc_id, 0) for doc_id in packed_ids) <= 2
    assert (
        len({texts[doc_id] for doc_id in packed_ids})
        == len(packed_ids)
        > 0.7 * len(texts)
    )


@pytest.mark.parametrize("rows", [[], EDGE_CASE_DOCUMENTS], ids=["empty", "odd"])
def test_every_stage_handles_edge_case_and_empty_input(spark, rows):
    docs_df = create_documents_df(spark, rows)
    data_dir = sample_dir("sf0.001")
    *filtered_dfs, packed_df = (
        stage(spark, docs_df, data_dir) for _, stage in corpus_pipeline.STAGES
    )
    for filtered_df in filtered_dfs:
        assert filtered_df.columns == docs_df.columns
        assert (
            set(rows[:1])
            <= set(collect_tuples(filtered_df.select("doc_id", "text")))
            <= set(rows)
        )
    assert packed_df.filter("piece = 0").count() == len(rows)
