"""Test text metrics against a Python reference, and quality verdicts on synthetic hosts."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_numbered_docs,
    prose,
    read_texts_by_id,
    table,
)
from webmart.llm import host_quality, queries
from webmart.runtime import create_literal_df

COUNT_COLUMNS = ("doc_id", *host_quality.QUALITY_METRICS[:5])


def plain_measures(text: str | None) -> tuple:
    text, word_pattern = text or "", r"[^ \t-\r]+"
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_metrics_match_python_reference(spark):
    rng = random.Random(2)
    fragments = [*"  \n\n\r\t#é🌿\u00a0", "a ", "b ", "a b\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(500)]
    metrics_df = make_numbered_docs(spark, texts).select(
        "doc_id", host_quality.compute_text_metrics(F.col("text"))
    )
    assert [row[1][:5] for row in sorted(metrics_df.collect())] == list(
        map(plain_measures, texts)
    )


def test_corpus_filter_rejects_low_quality_and_keeps_high_quality(spark, store_dir):
    texts = read_texts_by_id(store_dir)
    rows = queries.quality_verdicts(spark, store_dir).collect()
    assert_same_rows(
        [row[:6] for row in rows], [(n, *plain_measures(t)) for n, t in texts.items()]
    )
    for row in rows:
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert not (row.base_failed and row.kept)
    labels = spark.read.parquet(f"{store_dir}/labels.parquet").filter("quality = 1")
    high_quality_ids = {label.doc_id for label in labels.collect()}
    kept_flags = [
        row.kept
        for row in rows
        if row.doc_id in high_quality_ids and not row.base_failed
    ]
    assert sum(kept_flags) >= 0.99 * len(kept_flags) > 0


def test_blocks_spam_host_but_not_host_with_small_sample(spark, without_broadcasts):
    host_counts = {f"site{n}": (40, 1 + n % 7) for n in range(30)}
    host_counts |= {"spam": (60, 42), "unlucky": (3, 2), None: (60, 42)}
    clean_text = prose(1)
    spam_text = prose(1) + " $$$" * 20
    rows = [
        (doc_id, spam_text if doc_id < failures else clean_text, host)
        for host, (num_docs, failures) in host_counts.items()
        for doc_id in range(num_docs)
    ]
    verdicts = host_quality.evaluate_quality(table(spark, rows)).collect()
    kept_counts = Counter(row.host for row in verdicts if row.kept)
    assert kept_counts == {
        host: n - failures
        for host, (n, failures) in host_counts.items()
        if host != "spam"
    }
    by_host = {row.host: row for row in verdicts}
    assert by_host["spam"].host_failed_rules == ["symbols"]
    assert (
        0.13
        < by_host["unlucky"].host_rates.symbols
        < 0.5
        < by_host["spam"].host_rates.symbols
    )


def test_fit_prior_recovers_beta_distribution_parameters(spark):
    rng = random.Random(3)
    sizes = [rng.randint(1, 200) for _ in range(4_000)]
    rates = [rng.betavariate(2, 8) for _ in sizes]
    counts = [
        (n, sum(rng.random() < rate for _ in range(n))) for n, rate in zip(sizes, rates)
    ]
    hosts = create_literal_df(
        spark, counts, {"documents": "bigint", "failures": "bigint"}
    )
    prior = host_quality.fit_prior(hosts, F.col("failures"))
    assert (prior.mean, prior.strength) == pytest.approx((0.2, 10), rel=0.1)


def test_single_host_is_not_blocked_and_min_word_count_is_inclusive(spark):
    docs = make_numbered_docs(spark, [prose(1, 50), *[prose(1, 49)] * 20])
    assert collect_rows(
        host_quality.evaluate_quality(docs).filter("kept").select("doc_id")
    ) == [(0,)]


def test_extracts_normalized_host_from_url(spark):
    urls = [
        "https://WWW.Example.org/a?b",
        "http://m.example.org:80/",
        "not a url",
        None,
    ]
    hosts = make_numbered_docs(spark, urls).select(
        host_quality.extract_normalized_host(F.col("text"))
    )
    assert collect_rows(hosts) == [("example.org",), ("example.org",), (None,), (None,)]


def test_evaluates_all_edge_case_rows(odd_docs):
    verdicts_df = host_quality.evaluate_quality(odd_docs)
    expected = [(doc_id, *plain_measures(text)) for doc_id, text, _ in EDGE_CASE_ROWS]
    assert_same_rows(
        verdicts_df.select(*COUNT_COLUMNS, "kept"),
        [(*row, row[1] >= 50) for row in expected],
    )


def test_empty_input_returns_no_verdicts(no_docs):
    assert host_quality.evaluate_quality(no_docs).collect() == []
