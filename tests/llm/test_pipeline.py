"""Per-stage pipeline tests: each stage applies its changes and leaves other data untouched."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    replace_random_words,
    prose,
    table,
)
from webmart.llm.tables import read_corpus
from webmart.runtime import materialize


def results_by_stage(spark, docs, data_dir) -> dict[str, list]:
    results, input_dtypes = {}, docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, data_dir))
        results[name] = docs.collect()
    return results


def test_injected_documents_are_handled_by_expected_stage(spark, store_dir, tmp_path):
    # The insult and the email address are synthetic test data.
    injected = {
        -1: prose(1, 200),
        -2: f"{prose(2)} you stupid worthless idiot, pathetic scum {prose(3)}",
        -3: replace_random_words(prose(4, 200), 2, seed=1),
        -4: prose(4, 200),
        -5: prose(4, 200),
        -6: f"{prose(6)} write to ann@example.org",
    }
    injected_df = table(
        spark, ((doc_id, text, "planted") for doc_id, text in injected.items())
    )
    read_corpus(spark, store_dir).union(injected_df).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    read_corpus(spark, store_dir, "labels").write.parquet(f"{tmp_path}/labels.parquet")
    results = results_by_stage(spark, read_corpus(spark, str(tmp_path)), str(tmp_path))

    def get_injected_after(stage: str) -> dict:
        return {row.doc_id: row.text for row in results[stage] if row.doc_id < 0}

    assert get_injected_after("toxicity") == {
        n: injected[n] for n in (-1, -3, -4, -5, -6)
    }
    assert get_injected_after("near_duplicates") == {
        n: injected[n] for n in (-1, -5, -6)
    }
    redacted = {-1: injected[-1], -5: injected[-5], -6: f"{prose(6)} write to [EMAIL]"}
    assert get_injected_after("personal_data") == redacted
    assert all(row.n_chars == len(row.text) for row in results["personal_data"])

    sample_counts = Counter(row.doc_id for row in results["mixing"])
    assert (
        set(results["mixing"]) < set(results["personal_data"]) and sample_counts[-1] > 1
    )
    assert (
        Counter(row.doc_id for row in results["packing"] if row.piece == 0)
        == sample_counts
    )
    pipeline_rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert_same_rows(
        *([row[:5] for row in rows] for rows in (pipeline_rows, results["packing"]))
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows(spark, odd_docs, store_dir, name, stage):
    rows = stage(spark, odd_docs, store_dir).collect()
    if name == "packing":
        assert sum(row.piece == 0 for row in rows) == 14
    else:
        assert_conflicting_columns_preserved(rows)
        assert {row.doc_id for row in rows} >= {None, 1, 2, 3, 4, 6, 7}


def test_empty_corpus_returns_no_rows(spark, no_docs, store_dir):
    assert not any(results_by_stage(spark, no_docs, store_dir).values())
