"""Quality rules for documents and their source hosts.

A host is blocked entirely if most of its documents fail a rule, since the few that pass are rarely
better. Failure rates are first shrunk towards a beta prior fitted across all hosts, so a small
host is not blocked because of a few bad documents.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webmart.llm.batches import Words, apply_text_udf
from webmart.llm.frames import sanitize_text
from webmart.operators.joins import lookup_join
from webmart.runtime import materialize, transient_steps

QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
)
_REPEAT_WINDOW = 3
# Minimum and maximum prior strength, as an effective sample size in documents.
_PRIOR_STRENGTH = (2.0, 100.0)


@dataclass(frozen=True)
class QualityRule:
    """Fails documents whose metrics match the SQL ``condition``, and hosts above ``max_host_rate``."""

    name: str
    condition: str
    max_host_rate: float = 0.5


TOO_SHORT = QualityRule("too_short", "n_words < 50", max_host_rate=0.8)
REPEATED_WORDS = QualityRule("repeated_words", "100 * n_repeat_words > 50 * n_words")
RULES = (
    TOO_SHORT,
    REPEATED_WORDS,
    QualityRule("repeated_lines", "100 * n_dup_lines > 50 * n_lines"),
    QualityRule("symbols", "100 * n_symbols > 25 * n_words"),
    QualityRule("word_length", "word_chars NOT BETWEEN 2 * n_words AND 15 * n_words"),
)


@dataclass(frozen=True)
class BetaPrior:
    """Beta prior on host failure rates; ``strength`` is its effective sample size in documents."""

    mean: float
    strength: float

    def shrink(self, failures: Column, doc_count: Column) -> Column:
        """Return a host's posterior mean failure rate given its counts."""
        return (failures + self.mean * self.strength) / (doc_count + self.strength)


def extract_normalized_host(url: Column) -> Column:
    """Return the lowercase URL host without a leading "www." or "m.", or null if there is none."""
    return F.regexp_replace(
        F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^(www|m)\.", ""
    )


def _in_repeated_window(words: Words) -> np.ndarray:
    max_offset = _REPEAT_WINDOW - 1
    text_index = words.text_index
    starts = np.flatnonzero(text_index[:-max_offset] == text_index[max_offset:])
    # Dictionary-encode the n-grams after each word to keep the ids small and collision-free.
    ngram_ids = text_index[starts]
    for offset in range(_REPEAT_WINDOW):
        extended_ids = pa.array(
            ngram_ids * len(words.distinct) + words.codes[starts + offset]
        )
        ngram_ids = extended_ids.dictionary_encode().indices.to_numpy().astype(np.int64)
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    mask = np.zeros(len(words.codes), bool)
    mask[repeated_starts[:, None] + np.arange(_REPEAT_WINDOW)] = True
    return mask


def _compute_batch_metrics(texts: pa.Array) -> pa.StructArray:
    words = Words.of_texts(texts)
    lines = Words.of_lists(pc.split_pattern(texts, "\n"))
    has_word = ~pc.ascii_is_space(lines.distinct).to_numpy(zero_copy_only=False)[
        lines.codes
    ]
    is_duplicate = has_word.copy()
    is_duplicate[lines.first_uses()] = False
    metrics = {
        "n_words": words.per_text,
        "word_chars": words.totals(
            pc.utf8_length(words.distinct).to_numpy()[words.codes]
        ),
        "n_symbols": pc.count_substring_regex(texts, "[#*$%&|<>]").cast(pa.int64()),
        "n_dup_lines": lines.totals(is_duplicate),
        "n_repeat_words": words.totals(_in_repeated_window(words)),
        "n_lines": lines.totals(has_word),
    }
    return pa.record_batch(metrics).to_struct_array()


def compute_text_metrics(text: Column) -> Column:
    """Return a struct of ``QUALITY_METRICS`` for the full text, split on ASCII whitespace.

    Blank lines are ignored, and ``n_dup_lines`` counts lines that duplicate an earlier one.
    ``n_repeat_words`` counts words within a trigram that occurs more than once in the text.
    """
    return apply_text_udf(
        _compute_batch_metrics,
        ", ".join(f"{name} bigint" for name in QUALITY_METRICS),
        text,
    )


def fit_prior(hosts: DataFrame, failures: Column) -> BetaPrior:
    """Fit a beta prior to the per-host counts of ``failures`` out of ``documents``.

    Uses the method of moments for a beta-binomial with unequal sample sizes (Kleinman, 1973).
    """
    doc_count = F.col("documents").cast("double")
    num_hosts, total_docs, total_failures, sum_sq_counts, weighted_sq_rates = hosts.agg(
        F.count("*"),
        F.sum(doc_count),
        F.sum(failures),
        F.sum(doc_count * doc_count),
        F.sum(failures / doc_count * failures),
    ).first()
    min_strength, max_strength = _PRIOR_STRENGTH
    mean = total_failures / total_docs if num_hosts else 0.0
    if num_hosts < 2 or num_hosts == total_docs or mean in (0, 1):
        return BetaPrior(mean, max_strength)
    overdispersion = (weighted_sq_rates - total_docs * mean**2) / (
        mean * (1 - mean)
    ) - (num_hosts - 1)
    if overdispersion <= 0:
        return BetaPrior(mean, max_strength)
    strength = (
        total_docs - sum_sq_counts / total_docs - (num_hosts - 1)
    ) / overdispersion - 1
    return BetaPrior(mean, min(max(strength, min_strength), max_strength))


def _names_where(conditions: dict[str, Column]) -> Column:
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )


def evaluate_hosts(
    checked_docs: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Aggregate documents' ``failed_rules`` into a materialized table with one row per ``host``.

    ``host_rates`` holds the smoothed failure rate per rule. ``host_failed_rules`` lists the rules
    whose smoothed rate exceeds their threshold and whose raw rate exceeds the corpus mean.
    """
    doc_count = F.col("documents")
    failures_by_rule = {
        rule: F.col("failures")[index] for index, rule in enumerate(rules)
    }
    failure_counts = F.array(
        *(F.count_if(F.array_contains("failed_rules", rule.name)) for rule in rules)
    )
    with transient_steps(checked_docs.sparkSession) as keep:
        hosts = materialize(
            checked_docs.filter(F.col("host").isNotNull())
            .groupBy("host")
            .agg(F.count("*").alias("documents"), failure_counts.alias("failures"))
        )
        rates, violations = [], {}
        for rule, failures in failures_by_rule.items():
            prior = fit_prior(hosts, failures)
            rate = prior.shrink(failures, doc_count)
            rates.append(rate.alias(rule.name))
            violations[rule.name] = (rate > rule.max_host_rate) & (
                failures / doc_count > prior.mean
            )
        host_failed_rules = _names_where(violations).alias("host_failed_rules")
        return keep(
            hosts.select(
                "host", F.struct(*rates).alias("host_rates"), host_failed_rules
            )
        )


def evaluate_quality(
    docs: DataFrame, host: Column | str = "source", rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Evaluate quality rules against each document's full text and its ``host``.

    ``host`` is a column name or an expression, such as ``extract_normalized_host`` of a URL.
    Returns ``doc_id``, the ``QUALITY_METRICS``, ``failed_rules``, the ``evaluate_hosts`` columns,
    and ``kept``, which is true if neither the document nor its host fails a rule.

    Null or empty text gets 0 for every metric. A document with no host is evaluated on text alone.
    Every row is counted and returned, including duplicates and rows with a null id. A value exactly
    at a threshold passes. Other columns are ignored, and empty input gives an empty result.
    """
    host = F.col(host) if isinstance(host, str) else host
    failed_rules = _names_where({rule.name: F.expr(rule.condition) for rule in rules})
    checked_docs = materialize(
        docs.select(
            "doc_id",
            host.alias("host"),
            compute_text_metrics(sanitize_text()).alias("measures"),
        )
        .select("doc_id", "host", "measures.*")
        .withColumn("failed_rules", failed_rules)
    )
    joined = lookup_join(
        checked_docs,
        evaluate_hosts(checked_docs, rules),
        "host",
        "left",
        spread_by="doc_id",
    )
    all_failed_rules = F.concat(
        "failed_rules", F.coalesce("host_failed_rules", F.array())
    )
    return joined.withColumn("kept", F.size(all_failed_rules) == 0)
