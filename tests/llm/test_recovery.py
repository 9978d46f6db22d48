"""Test that corpus jobs return the same rows when shuffle output is lost mid-run."""

import corpus_pipeline
from tests.comparison import assert_same_rows
from tests.outages import losing_shuffles


def test_pipeline_recovers_from_shuffle_loss(spark, store_dir):
    def run_pipeline() -> list:
        return (
            corpus_pipeline.run(spark, store_dir)
            .drop("sequence_id", "offset")
            .collect()
        )

    expected = run_pipeline()
    with losing_shuffles(spark, jobs_apart=3):
        assert_same_rows(run_pipeline(), expected)
