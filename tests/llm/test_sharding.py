"""Tests for lookup table balance and stability, and for shard write/read round trips."""

from collections import Counter

import pytest

from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_numbered_docs,
    prose,
    read_texts_by_id,
    add_conflicting_columns,
)
from webmart.llm import queries, sharding


def test_slots_are_assigned_round_robin_by_preference(monkeypatch):
    preferences = {"a": [2, 0, 1, 3, 4], "b": [2, 3, 0, 4, 1]}
    monkeypatch.setattr(
        sharding, "preferences", lambda shard, size: iter(preferences[shard])
    )
    assert sharding.build_lookup_table(["b", "a"], 5) == ["a", "a", "a", "b", "b"]


def test_preferences_are_permutations():
    for shard in sharding.make_shard_names(20):
        assert sorted(sharding.preferences(shard, 101)) == list(range(101))


def test_slot_counts_differ_by_at_most_one():
    slot_counts = Counter(
        sharding.build_lookup_table(sharding.make_shard_names(100))
    ).values()
    assert (len(slot_counts), min(slot_counts), max(slot_counts)) == (100, 655, 656)


def test_slot_counts_are_proportional_to_weights():
    slot_counts = Counter(sharding.build_lookup_table({"small": 1, "large": 3}, 1_009))
    assert slot_counts == {
        "small": pytest.approx(252, abs=1),
        "large": pytest.approx(757, abs=1),
    }


def test_adding_shard_moves_few_slots_between_existing_shards():
    before, after = (
        sharding.build_lookup_table(sharding.make_shard_names(n)) for n in (50, 51)
    )
    moved_count = sum(old != new != "shard-00050" for old, new in zip(before, after))
    assert moved_count < 0.01 * len(before)


@pytest.mark.parametrize(
    ("shards", "size"),
    [([], 7), (["a", "a"], 7), ({"a": 0}, 7), (["a"], 9), (list("abc"), 2)],
)
def test_lookup_table_rejects_invalid_arguments(shards, size):
    with pytest.raises(ValueError):
        sharding.build_lookup_table(shards, size)


def test_document_shards_match_lookup_table(spark, store_dir):
    lookup_table = sharding.build_lookup_table(
        sharding.make_shard_names(queries.SHARDS)
    )
    stored_rows = queries.sharded_documents(spark, store_dir).collect()
    assert all(row.shard == lookup_table[row.slot] for row in stored_rows)
    assert_same_rows(
        [(row.doc_id, row.n_bytes) for row in stored_rows],
        [
            (doc_id, len(text.encode()))
            for doc_id, text in read_texts_by_id(store_dir).items()
        ],
    )


def test_edge_case_rows_round_trip(odd_docs, tmp_path):
    docs = add_conflicting_columns(odd_docs, "Shard")
    stored_df = sharding.write_shards(docs, str(tmp_path / "out"), ["x", "y"], 101)
    assert_same_rows(stored_df.drop("slot", "shard"), odd_docs)
    rows = stored_df.collect()
    assert_conflicting_columns_preserved(rows)
    assert len({row.shard for row in rows if row.doc_id == 7}) == 1
    assert {path.name for path in tmp_path.glob("out/shard=*")} == {
        "shard=x",
        "shard=y",
    }


def test_skewed_shard_is_written_by_multiple_tasks(spark, settings, tmp_path):
    settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k"})
    docs = (
        make_numbered_docs(spark, map(prose, range(800)))
        .repartition(8)
        .selectExpr("1 AS doc_id", "text")
    )
    assert (
        sharding.write_shards(docs, str(tmp_path / "out"), ["x", "y"], 101).count()
        == 800
    )
    assert len(list(tmp_path.glob("out/*/*.parquet"))) > 3


def test_empty_input_produces_no_shards(no_docs, tmp_path):
    assert (
        sharding.write_shards(no_docs, str(tmp_path / "out"), ["x"], 7).collect() == []
    )
