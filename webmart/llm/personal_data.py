"""Detect personal data (PII) by bootstrapping from seeds, following Snowball (Agichtein, 2000).

Seeds are matched by rules. The patterns of a seed or candidate identifier are its context words and
its character shape. Patterns and values are then scored iteratively: each pattern from the values
it occurs with, and each value from its best pattern. For example, if "call me on ..." usually
precedes a valid phone number, a number in an unknown format is detected in that context too, and
then wherever else it occurs. The implementation uses only native DataFrame operations.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webmart.llm.frames import nest_columns, digest, unnest_columns, sanitize_text
from webmart.llm.identifiers import CANDIDATE, SEED_RULES, Recogniser
from webmart.llm.spans import drop_overlapping, regex_matches, replace_spans
from webmart.operators.joins import Salted, lookup_join
from webmart.runtime import replace_checkpoint, materialize, transient_steps

# Context windows used as patterns: (tokens before the value, tokens after it).
_PATTERN_WINDOWS = ((1, 0), (2, 0), (3, 0), (1, 1), (0, 2))
_CONTEXT_TOKEN = r"[\p{L}\p{N}]++|[^\s\p{L}\p{N}]"


@dataclass(frozen=True)
class BootstrapConfig:
    """Seed rules and the thresholds for accepting a pattern.

    A pattern's confidence for a kind is the summed confidence of its distinct values of that kind,
    divided by (its total number of distinct values + 1). A pattern is accepted if its confidence is
    at least ``min_confidence`` and at least ``min_support`` values support it.
    """

    rules: Sequence[Recogniser] = SEED_RULES
    min_confidence: float = 0.6
    min_support: int = 3


def _match_rule(text: Column, rule: Recogniser, rank: int) -> Column:
    def to_mention(match: Column) -> Column:
        kind = F.lit(rule.kind).cast("string").alias("kind")
        fields = (
            match[field].alias(field) for field in ("end", "value", "before", "after")
        )
        return F.struct(
            match["start"].alias("start"), F.lit(rank).alias("rank"), kind, *fields
        )

    prefiltered_text = F.when(text.rlike(rule.hint), text).otherwise("")
    matches = regex_matches(prefiltered_text, rule.pattern)
    return F.transform(
        F.filter(matches, lambda match: rule.is_valid(match["value"])), to_mention
    )


def _context_tokens(column: str) -> Column:
    masked = F.regexp_replace(F.lower(column), "[0-9]+", "0")
    return F.regexp_extract_all(masked, F.lit(_CONTEXT_TOKEN), 0)


def _extract_mentions(docs: DataFrame, rules: Sequence[Recogniser]) -> DataFrame:
    """Extract all seeds and any candidates (null ``kind``) that overlap no seed, with context."""
    ranked_rules = enumerate((*rules, CANDIDATE))
    matches = F.concat(
        *(_match_rule(F.col("text"), rule, rank) for rank, rule in ranked_rules)
    )
    mentions = drop_overlapping(
        F.sort_array(matches), lambda mention: mention["kind"].isNotNull()
    )
    return (
        docs.select(sanitize_text().alias("text"))
        .withColumn("text_key", digest(F.col("text")))
        .select("text_key", F.inline(mentions))
        .withColumns(
            {
                "value": digest(F.lower("value")),
                "shape": F.regexp_replace(
                    F.regexp_replace("value", r"\p{L}+", "a"), "[0-9]", "0"
                ),
                "before": F.slice(F.reverse(_context_tokens("before")), 1, 3),
                "after": F.slice(_context_tokens("after"), 1, 2),
            }
        )
    )


def _build_pattern_graph(mentions: DataFrame, min_support: int) -> DataFrame:
    """Return distinct (``pattern``, ``value``) edges where ``values`` exceeds ``min_support``."""
    patterns = [
        F.when(
            (F.size("before") >= before) & (F.size("after") >= after),
            F.xxhash64(
                F.lit(before), F.slice("before", 1, before), F.slice("after", 1, after)
            ),
        )
        for before, after in _PATTERN_WINDOWS
    ]
    pattern = F.explode(F.array_compact(F.array(F.xxhash64("shape"), *patterns))).alias(
        "pattern"
    )
    edges = materialize(mentions.select(pattern, "value").distinct())
    degrees = edges.groupBy("pattern").agg(F.count("*").alias("values"))
    frequent_patterns = materialize(degrees.filter(F.col("values") > min_support))
    return materialize(
        lookup_join(edges, frequent_patterns, "pattern", "inner", spread_by="value")
    )


def _most_confident(df: DataFrame, key: str) -> DataFrame:
    best = F.max(F.struct("confidence", "kind")).alias("best")
    return df.groupBy(key).agg(best).select(key, "best.*")


def _learn_values(mentions: DataFrame, config: BootstrapConfig) -> DataFrame:
    """Return the ``kind`` and ``confidence`` of each seed and each value learned from patterns.

    Confidence never decreases between iterations. Stops when an iteration finds no new values.
    """
    graph = _build_pattern_graph(mentions, config.min_support)
    by_value = Salted(graph, "value")
    by_pattern = Salted(graph, "pattern")
    seeds = mentions.filter(F.col("kind").isNotNull()).withColumn(
        "confidence", F.lit(1.0)
    )
    known = materialize(_most_confident(seeds, "value"))
    prev_count = 0
    while (count := known.count()) > prev_count:
        scored_patterns = (
            by_value.join(known)
            .groupBy("pattern", "kind")
            .agg(
                F.count("*").alias("support"),
                F.round(F.sum("confidence") / (F.max("values") + 1), 9).alias(
                    "confidence"
                ),
            )
        )
        accepted_patterns = scored_patterns.filter(
            (F.col("support") >= config.min_support)
            & (F.col("confidence") >= config.min_confidence)
        )
        inferred = by_pattern.join(accepted_patterns).select(*known.columns)
        known = replace_checkpoint(
            known, _most_confident(known.union(inferred), "value")
        )
        prev_count = count
    return known


def _spans_by_text(docs: DataFrame, config: BootstrapConfig) -> DataFrame:
    """Materialize the sorted ``spans`` of each distinct text that contains personal data."""
    with transient_steps(docs.sparkSession) as keep:
        mentions = materialize(_extract_mentions(docs, config.rules))
        known = _learn_values(mentions, config).withColumnRenamed("kind", "known_kind")
        span = F.struct(
            "start",
            "rank",
            "end",
            F.coalesce("kind", "known_kind").alias("kind"),
            F.col("kind").isNull().alias("learned"),
            "confidence",
        )
        spans = F.transform(
            F.sort_array(F.collect_set(span)), lambda s: s.dropFields("rank")
        )
        confirmed = lookup_join(mentions, known, "value", "inner", spread_by="text_key")
        return keep(confirmed.groupBy("text_key").agg(spans.alias("spans")))


def _add_spans(docs: DataFrame, config: BootstrapConfig) -> DataFrame:
    keyed = nest_columns(docs, text_key=digest(sanitize_text()))
    joined = lookup_join(
        keyed, _spans_by_text(docs, config), "text_key", "left", "row.doc_id"
    )
    return joined.withColumn("spans", F.coalesce("spans", F.array()))


def find_personal_data(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Add a ``spans`` column locating personal data in each document's full text.

    A span has ``start`` and ``end`` offsets in code points, a ``kind``, a ``learned`` flag (false
    for rule matches) and a ``confidence``. Spans are sorted by start, then by rule order. Spans
    from different rules may overlap, but learned spans never do. Confidence ties between kinds go
    to the one that sorts last alphabetically.

    A null or empty text has no spans. All rows are preserved, including duplicates and rows with a
    null id, but duplicates do not increase a pattern's support. All columns pass through, but an
    existing ``spans`` column is overwritten.
    """
    return unnest_columns(_add_spans(docs, config), "spans")


def redact_personal_data(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Replace the spans detected by ``find_personal_data`` with tags such as ``[EMAIL]``.

    All rows and other columns are preserved. Null texts and texts without spans are unchanged.
    """
    spans = F.col("spans")
    tagged = replace_spans(
        sanitize_text("row.text"),
        spans,
        lambda span: F.format_string("[%S]", span["kind"]),
    )
    redacted = F.when(F.size(spans) > 0, tagged).otherwise(F.col("row.text"))
    return unnest_columns(_add_spans(docs, config).withColumn("text", redacted), "text")
