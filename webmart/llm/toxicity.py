"""Toxic passage detection using maximal scoring segments of token log-odds.

Each token's toxicity log-odds is estimated from labelled documents with Dirichlet priors. Tokens
with no clear toxic association share one negative score, so a passage ends where toxic tokens
become sparse. An extreme-value distribution fitted to segments of clean documents gives each
passage a surprisal (negative log p-value), adjusted for text length. Platt scaling converts a
document's total surprisal into a probability.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from webmart.llm.batches import Words, counts_to_offsets, apply_text_udf, text_ranges
from webmart.llm.frames import nest_columns, unnest_columns, sanitize_text
from webmart.llm.segments import Gumbel, maximal_segments
from webmart.operators.rows import union_by_name
from webmart.runtime import collect_bounded, materialize, transient_steps

# Caps the lexicon sent to tasks. A model with more toxic tokens is rejected, not truncated.
MAX_LEXICON_TOKENS = 1_000_000
# A passage is significant if its p-value against clean texts of the same length is below this.
SIGNIFICANCE = 0.01

# Dirichlet prior pseudocount of documents per token, split in proportion to class size.
_PSEUDO_DOCUMENTS = 1.0
# Prior assumption: one token in 1,000 raises the odds of toxicity, by a factor of 30.
_LEANING_ODDS, _LEANING_LIFT = 1e-3, 30.0
_MIN_TOXIC_ASSOCIATION = 0.05
_MAX_NEUTRAL_SCORE = -0.01
_CONTEXT_BITS = 64
# Tokens are also counted by prefix, so that rare inflections share statistics.
_STEM_LENGTHS, _STEM_MARK = (5, 7), "*"

_SEGMENT_TYPE = pa.struct(
    {"start": pa.int64(), "end": pa.int64(), "score": pa.float64()}
)
_SCAN_TYPE = pa.struct({"n_tokens": pa.int64(), "segments": pa.list_(_SEGMENT_TYPE)})


def _tokenize(texts: pa.Array) -> pa.ListArray:
    """Lowercase texts and split on each character that is not a letter, digit or combining mark."""
    return pc.split_pattern_regex(pc.utf8_lower(texts), r"[^\pL\pN\pM]")


def _tokens_and_stems(tokens: pa.Array) -> Iterator[pa.Array]:
    """Yield ``tokens``, then their stems at each length (empty where a token is too short)."""
    yield tokens
    for length in _STEM_LENGTHS:
        stems = pc.utf8_replace_slice(tokens, length, 2**31, _STEM_MARK)
        yield pc.if_else(pc.greater(pc.utf8_length(tokens), length), stems, "")


@dataclass(frozen=True)
class Lexicon:
    """Positive ``scores`` for toxic ``tokens`` and stems, and a ``neutral_score`` for all others.

    A token's score is the maximum over the token itself and its stems.
    """

    tokens: pa.Array
    scores: np.ndarray
    neutral_score: float

    def _scan(self, texts: pa.Array) -> pa.StructArray:
        tokenized = _tokenize(texts)
        words = Words.of_lists(tokenized)
        lengths = pc.utf8_length(tokenized.flatten()).to_numpy()
        offsets = counts_to_offsets(lengths + 1)
        starts = (
            offsets[:-1][lengths > 0]
            - offsets[tokenized.offsets.to_numpy()][words.text_index]
        )
        ends = starts + lengths[lengths > 0]

        lexicon_indices = [
            pc.index_in(form, self.tokens).fill_null(-1)
            for form in _tokens_and_stems(words.distinct)
        ]
        token_scores = np.append(self.scores, 0)[np.array(lexicon_indices)].max(axis=0)[
            words.codes
        ]
        batch_hits = np.flatnonzero(token_scores)
        hits_by_text = np.split(
            batch_hits, batch_hits.searchsorted(words.per_text.cumsum())
        )
        scans = []
        for n_tokens, hits in zip(words.per_text, hits_by_text):
            scores = token_scores[hits]
            prefix_sums = scores.cumsum() + self.neutral_score * (
                hits - hits[:1] - np.arange(len(hits))
            )
            segments = maximal_segments(
                zip((prefix_sums - scores).tolist(), prefix_sums.tolist())
            )
            scans.append(
                (
                    n_tokens,
                    [
                        (starts[hits[first]], ends[hits[last]], score)
                        for first, last, score in segments
                    ],
                )
            )
        return pa.array(scans, _SCAN_TYPE)

    def scan(self, text: Column) -> Column:
        """Return a text's ``n_tokens`` and maximal ``segments``, with offsets in code points."""
        return apply_text_udf(
            self._scan, from_arrow_type(_SCAN_TYPE).simpleString(), text
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Token scores, the null distribution of segment scores, and Platt scaling coefficients."""

    lexicon: Lexicon
    chance: Gumbel
    intercept: float
    slope: float


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_labels: int
) -> DataFrame:
    """Sample up to ``max_labels`` labelled ids by hash and return distinct (text, label) pairs."""
    doc_labels = materialize(
        labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
    )
    sample_key = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / 2**53
    # Pre-filter so that the single top-k task receives at most about 2 * max_labels rows.
    candidates = doc_labels.where(sample_key * doc_labels.count() <= 2 * max_labels)
    sample = materialize(candidates.orderBy(sample_key, "doc_id").limit(max_labels))
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    return materialize(texts.select(sanitize_text().alias("text"), "toxic").distinct())


def _count_batch_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in text_ranges(batch["text"]):
            words = Words.of_lists(_tokenize(batch["text"][rows]))
            is_toxic = batch["toxic"][rows].to_numpy(zero_copy_only=False)[
                words.text_index
            ]
            is_first_token = np.diff(words.text_index, prepend=-1) > 0
            prev_token_buckets = np.where(
                is_first_token, 0, np.roll(words.hashes(), 1) % _CONTEXT_BITS
            )
            context_bits = 1 << prev_token_buckets[is_toxic].astype(np.int64)
            for form in map(pc.dictionary_encode, _tokens_and_stems(words.distinct)):
                codes = form.indices.to_numpy()[words.codes]
                context_bitmaps = np.zeros(len(form.dictionary), np.int64)
                np.bitwise_or.at(context_bitmaps, codes[is_toxic], context_bits)
                first_occurrences = replace(words, codes=codes).first_uses()
                counts = np.bincount(
                    2 * codes[first_occurrences] + is_toxic[first_occurrences],
                    minlength=2 * len(context_bitmaps),
                )
                columns = [form.dictionary, counts[1::2], counts[::2], context_bitmaps]
                yield pa.record_batch(columns, ["token", "toxic", "clean", "contexts"])


def _compute_document_frequencies(sample: DataFrame) -> DataFrame:
    """Count the ``toxic`` and ``clean`` documents that contain each token and stem.

    Near-duplicates of one toxic document would make all its rare words look toxic. To prevent this,
    ``witnesses`` caps the toxic count at the number of distinct preceding tokens, estimated by
    linear counting on a small bitmap.
    """
    unset_fraction = 1 - F.bit_count(F.bit_or("contexts")) / _CONTEXT_BITS
    return (
        sample.mapInArrow(
            _count_batch_tokens, "token string, toxic long, clean long, contexts long"
        )
        .where(F.col("token") != "")
        .groupBy("token")
        .agg(
            F.sum("toxic").alias("toxic"),
            F.sum("clean").alias("clean"),
            F.least(F.sum("toxic"), -_CONTEXT_BITS * F.log(unset_fraction)).alias(
                "witnesses"
            ),
        )
    )


def _token_score(n_toxic: Column, n_clean: Column, class_ratio: float) -> Column:
    """Return a token's log-odds weighted by its posterior probability of a toxic association.

    The result is null if that probability is too low or the log-odds is not positive.
    ``class_ratio`` is the size of the toxic class divided by the size of the clean class.
    """
    pseudocount = _PSEUDO_DOCUMENTS / (1 + class_ratio)
    log_odds = F.log((n_toxic / class_ratio + pseudocount) / (n_clean + pseudocount))
    log_normaliser = math.log((1 + class_ratio * _LEANING_LIFT) / (1 + class_ratio))
    log_bayes_factor = (
        n_toxic * math.log(_LEANING_LIFT) - (n_toxic + n_clean) * log_normaliser
    )
    posterior = 1 / (1 + F.exp(-log_bayes_factor) / _LEANING_ODDS)
    return F.when(
        (posterior >= _MIN_TOXIC_ASSOCIATION) & (log_odds > 0), posterior * log_odds
    )


def _build_lexicons(counts: DataFrame) -> list[Lexicon]:
    """Build the full lexicon and its leave-one-out variants for toxic and clean documents."""
    n_toxic = F.col("witnesses")
    n_clean = F.col("clean")
    unstemmed = counts.where(~F.col("token").endswith(_STEM_MARK))
    toxic_size, clean_size = (
        1 + (n or 0) for n in unstemmed.groupBy().sum("toxic", "clean").first()
    )
    variants = (
        (n_toxic, n_clean),
        (F.greatest(n_toxic - 1, F.lit(0)), n_clean),
        (n_toxic, F.greatest(n_clean - 1, F.lit(0))),
    )
    scores = F.array(
        *(_token_score(*variant, toxic_size / clean_size) for variant in variants)
    )
    toxic_tokens = counts.withColumn("scores", scores).where(
        F.array_max("scores").isNotNull()
    )
    entries = collect_bounded(toxic_tokens, MAX_LEXICON_TOKENS)

    unstemmed_entries = [
        e for e in entries if e.scores[0] and not e.token.endswith(_STEM_MARK)
    ]
    toxic_oov_rate = 1 - sum(entry.toxic for entry in unstemmed_entries) / toxic_size
    clean_oov_rate = 1 - sum(entry.clean for entry in unstemmed_entries) / clean_size
    neutral_score = min(math.log(toxic_oov_rate / clean_oov_rate), _MAX_NEUTRAL_SCORE)

    def build_lexicon(variant: int) -> Lexicon:
        token_scores = {
            entry.token: entry.scores[variant]
            for entry in entries
            if entry.scores[variant]
        }
        return Lexicon(
            pa.array(list(token_scores), pa.string()),
            np.array([*token_scores.values()]),
            neutral_score,
        )

    return [build_lexicon(variant) for variant in range(len(variants))]


def _score_passages(scan: Column, null_distribution: Gumbel) -> tuple[Column, Column]:
    """Return a text's significant passages and the ``log1p`` of their total surprisal.

    If no passage is significant, the highest segment surprisal is used so the text can be ranked.
    """
    segments = F.transform(
        scan["segments"],
        lambda s: s.withField(
            "surprise", null_distribution.surprise(s["score"], scan["n_tokens"])
        ),
    )
    passages = F.filter(segments, lambda s: s["surprise"] > -math.log(SIGNIFICANCE))
    total_surprisal = F.aggregate(
        passages, F.lit(0.0), lambda acc, s: acc + s["surprise"]
    )
    return passages, F.log1p(
        F.greatest(total_surprisal, F.array_max(segments["surprise"]))
    )


def _fit_platt_scaling(
    evidence: np.ndarray, n_toxic: np.ndarray, n_docs: np.ndarray
) -> list[float]:
    """Fit a logistic regression to document counts and return intercept and slope (Platt, 1999).

    A pseudocount of 0.5 clean documents at zero evidence and a small L2 penalty keep both finite.
    """
    features = np.column_stack([np.ones(len(evidence) + 1), np.append(evidence, 0)])
    n_toxic, n_docs = np.append(n_toxic, 0), np.append(n_docs, 0.5)
    l2_penalty = 0.01

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            n_docs @ np.logaddexp(0, logits)
            - n_toxic @ logits
            + l2_penalty * weights @ weights / 2
        )

    weights, step = np.zeros(2), np.ones(2)
    while np.abs(step).max() > 1e-8:
        probs = np.exp(-np.logaddexp(0, -features @ weights))
        gradient = features.T @ (n_docs * probs - n_toxic) + l2_penalty * weights
        hessian = (
            features.T * n_docs * probs * (1 - probs)
        ) @ features + l2_penalty * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
    return weights.tolist()


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_labels: int = 100_000
) -> ToxicityModel:
    """Fit a toxicity model to the ``docs`` whose ``doc_id`` has a 0/1 label in ``labels.toxic``.

    At most ``max_labels`` labels are used. Null ids and null labels are ignored, ids with
    conflicting labels count as toxic, and (text, label) pairs are deduplicated. Both the null
    distribution and Platt scaling are fitted on leave-one-out scores. Without toxic examples, the
    model classifies nothing as toxic.
    """
    with transient_steps(docs.sparkSession):
        sample = _sample_labelled_docs(docs, labels, max_labels)
        lexicon, loo_toxic, loo_clean = _build_lexicons(
            materialize(_compute_document_frequencies(sample))
        )
        is_toxic = F.col("toxic")
        scans = materialize(
            union_by_name(
                sample.where(class_filter).select(
                    is_toxic, loo_lexicon.scan(F.col("text")).alias("scan")
                )
                for class_filter, loo_lexicon in (
                    (is_toxic, loo_toxic),
                    (~is_toxic, loo_clean),
                )
            )
        )
        segments = F.col("scan.segments")
        total_score = F.aggregate(segments["score"], F.lit(0.0), lambda acc, x: acc + x)
        clean_totals = scans.where(~is_toxic).agg(
            F.sum("scan.n_tokens"),
            F.sum(F.size(segments)),
            F.round(F.sum(total_score), 3),
        )
        null_distribution = Gumbel.fit(*(total or 0 for total in clean_totals.first()))

        _, evidence = _score_passages(F.col("scan"), null_distribution)
        bins = scans.groupBy(F.round(evidence, 2)).agg(
            F.count_if(is_toxic), F.count("*")
        )
        histogram = np.array(sorted(map(tuple, collect_bounded(bins))), float).reshape(
            -1, 3
        )
    return ToxicityModel(lexicon, null_distribution, *_fit_platt_scaling(*histogram.T))


def _add_toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    passages, evidence = _score_passages(F.col("scan"), model.chance)
    score = 1 / (1 + F.exp(-model.intercept - model.slope * evidence))
    scanned = nest_columns(docs, scan=model.lexicon.scan(sanitize_text()))
    return scanned.withColumns({"score": score, "passages": passages})


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add each full text's toxicity probability (``score``) and its toxic ``passages``.

    Each passage has ``start`` and ``end`` offsets in code points, a ``score`` (summed log-odds) and
    a ``surprise`` (negative log p-value). Only the text is read, so identical texts get identical
    scores. Null and empty texts score the same as texts with no lexicon matches. No shuffle is
    needed. All rows and columns are preserved, except that existing ``score`` and ``passages``
    columns are overwritten.
    """
    return unnest_columns(_add_toxicity_scores(docs, model), "score", "passages")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the input rows that ``score_toxicity`` scores below ``threshold``, unchanged."""
    return unnest_columns(
        _add_toxicity_scores(docs, model).where(F.col("score") < threshold)
    )
