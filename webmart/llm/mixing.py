"""Mix sources using temperature-based sampling.

A source's weight is its share of the tokens, raised to an exponent and normalised. Its share of the
token budget is sampled in epochs. Documents are hashed into blocks, each epoch uses its own
permutation of the blocks, and the last epoch is truncated when the budget is exhausted.

The number of blocks per source roughly equals the number of documents per block, so no task sorts
more than the square root of a source's size. The plan has one row per source, and sampling from it
requires no shuffle.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from webmart.llm.frames import nest_columns, unnest_columns, sanitize_text
from webmart.llm.primes import next_prime
from webmart.llm.vocabulary import Vocabulary
from webmart.runtime import collect_bounded, create_literal_df, materialize

_BISECTION_STEPS = 60
_QUOTA_COLUMNS = {
    "source": "string",
    "weight": "double",
    "source_tokens": "bigint",
    "budget": "bigint",
    "whole_epochs": "int",
    "blocks": "bigint",
}


@dataclass(frozen=True)
class MixturePlan:
    """A sampling plan. ``quotas`` holds each source's weight, budget and last-epoch cutoff."""

    exponent: float
    quotas: DataFrame
    seed: int


def tempered_weights(token_counts: np.ndarray, exponent: float) -> np.ndarray:
    """Return weights that are proportional to ``token_counts`` at exponent 1 and uniform at 0."""
    scaled = (token_counts / token_counts.sum()) ** exponent
    return scaled / scaled.sum()


def _find_min_exponent(predicate: Callable[[float], bool]) -> float:
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_STEPS):
        middle = (low + high) / 2
        low, high = (low, middle) if predicate(middle) else (middle, high)
    return high


def solve_exponent(
    token_counts: np.ndarray, budget: int, flattening: float, max_epochs: float
) -> float:
    """Find the exponent that gets as close to the target entropy as ``max_epochs`` allows.

    ``flattening`` interpolates the target between the entropy of the token distribution (0) and
    that of the uniform distribution (1).
    """
    if not 0 <= flattening <= 1:
        raise ValueError("The flattening must lie between 0 and 1.")
    if not 0 <= budget <= max_epochs * token_counts.sum():
        raise ValueError(
            f"A budget of {budget} tokens does not fit into {max_epochs} epochs."
        )

    def entropy(exponent: float) -> float:
        weights = tempered_weights(token_counts, exponent)
        return -weights @ np.log(weights)

    def required_epochs(exponent: float) -> float:
        return (budget * tempered_weights(token_counts, exponent) / token_counts).max()

    target = entropy(1) + flattening * (entropy(0) - entropy(1))
    return _find_min_exponent(
        lambda e: entropy(e) <= target and required_epochs(e) <= max_epochs
    )


def document_key() -> Column:
    """Return the hash used to assign a document to a block, independent of row order."""
    return F.xxhash64("doc_id", "text")


def document_sizes(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Materialize each document's ``doc_id``, ``key``, ``source`` and ``n_tokens``.

    ``n_tokens`` includes one end token, so a null or empty text has one token. All rows are
    counted, including duplicates and rows with a null id.
    """
    n_tokens = vocabulary.count(sanitize_text())
    return materialize(
        docs.select(
            "doc_id",
            document_key().alias("key"),
            "source",
            (n_tokens + 1).alias("n_tokens"),
        )
    )


def _join_quotas(df: DataFrame, quotas: DataFrame, how: str = "inner") -> DataFrame:
    """Broadcast join a per-source table, which is bounded because the sources were collected."""
    broadcast_quotas = F.broadcast(quotas.withColumnRenamed("source", "quota_source"))
    same_source = F.col("source").eqNullSafe(F.col("quota_source"))
    return df.join(broadcast_quotas, same_source, how).drop("quota_source")


def _block_rank(epoch: Column, seed: int) -> Column:
    """Return a document's block rank in ``epoch``, using an affine permutation modulo a prime."""
    num_blocks = F.col("blocks")
    block = F.pmod(F.xxhash64(F.lit(seed), "key"), num_blocks)
    stride, shift = (
        F.xxhash64(F.lit(seed), F.lit(salt), "source", epoch) for salt in (1, 2)
    )
    return (
        (1 + F.pmod(stride, num_blocks - 1)) * block + F.pmod(shift, num_blocks)
    ) % num_blocks


def _position_in_block(epoch: Column, seed: int) -> Column:
    """Return a document's pseudorandom position within its block, in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), epoch, "key"), 11) / 2**53


def _compute_remaining_budget(df: DataFrame, order_col: str) -> DataFrame:
    """Sum ``tokens`` by source and ``order_col``, with the budget ``left`` before each group."""
    window = Window.partitionBy("source").orderBy(order_col)
    totals = df.groupBy("source", "left", order_col).agg(
        F.sum("n_tokens").alias("tokens")
    )
    preceding_tokens = F.sum("tokens").over(window) - F.col("tokens")
    return totals.withColumn("left", F.col("left") - preceding_tokens)


def _find_epoch_cutoffs(sizes: DataFrame, quotas: DataFrame, seed: int) -> DataFrame:
    """Find each source's last-epoch cutoff: a block ``rank`` and a position (``place``) in it."""
    last_epoch = F.col("whole_epochs")
    ranked = _join_quotas(sizes, quotas).withColumns(
        {
            "rank": _block_rank(last_epoch, seed),
            "place": _position_in_block(last_epoch, seed),
            "left": F.col("budget") % F.col("source_tokens"),
        }
    )
    last_blocks = (
        _compute_remaining_budget(ranked, "rank")
        .filter(F.col("left").between(1, F.col("tokens")))
        .select("source", "left", F.col("rank").alias("last_rank"))
    )
    block_docs = _join_quotas(ranked.drop("left"), last_blocks).filter(
        F.col("rank") == F.col("last_rank")
    )
    steps = _compute_remaining_budget(
        block_docs.withColumn("step", F.struct("rank", "place")), "step"
    )
    last_position = F.max(
        F.when(2 * F.col("left") >= F.col("tokens"), F.col("step.place"))
    )
    cutoff = F.struct(
        F.max("step.rank").alias("rank"),
        F.coalesce(last_position, F.lit(-1.0)).alias("place"),
    )
    return steps.groupBy("source").agg(cutoff.alias("stop"))


def plan_mixture(
    sizes: DataFrame,
    token_budget: int | None = None,
    flattening: float = 0.75,
    max_epochs: float = 4.0,
    seed: int = 0,
) -> MixturePlan:
    """Plan a mixture of ``token_budget`` tokens, defaulting to the ``document_sizes`` total.

    No source is repeated more than ``max_epochs`` times, and each meets its budget to the nearest
    document. Rows with the same id and text are sampled together as one document. Null is treated
    as a regular source, and sources of equal size get equal weights. Empty input yields an empty
    plan. Fails if the number of sources exceeds the ``collect_bounded`` limit.
    """
    sizes = sizes.select("key", F.col("source").cast("string"), "n_tokens").filter(
        "n_tokens > 0"
    )
    totals = sizes.groupBy("source").agg(F.sum("n_tokens"), F.count("*"))
    source_stats = sorted(collect_bounded(totals), key=repr)
    exponent, rows = 1.0, []
    if source_stats:
        token_counts = np.array([size for _, size, _ in source_stats])
        budget = int(token_counts.sum()) if token_budget is None else token_budget
        exponent = solve_exponent(token_counts, budget, flattening, max_epochs)
        weights = tempered_weights(token_counts, exponent).tolist()
        for (source, size, num_docs), weight in zip(source_stats, weights):
            source_budget = round(weight * budget)
            num_blocks = next_prime(math.isqrt(num_docs))
            rows.append(
                (source, weight, size, source_budget, source_budget // size, num_blocks)
            )
    quotas = create_literal_df(sizes.sparkSession, rows, _QUOTA_COLUMNS)
    quotas_with_cutoffs = _join_quotas(
        quotas, _find_epoch_cutoffs(sizes, quotas, seed), "left"
    )
    return MixturePlan(exponent, materialize(quotas_with_cutoffs), seed)


def sample_mixture(
    docs: DataFrame, plan: MixturePlan, key: Column | None = None
) -> DataFrame:
    """Return each row of ``docs`` once per ``epoch`` in which the plan samples it.

    Sorting by ``position``, which ranges from 0 to about 1, reads each source block by block and
    interleaves the sources according to their weights. To sample from ``document_sizes`` output,
    pass its ``key`` column. Sources missing from the plan are dropped. All columns pass through,
    but existing ``epoch``, ``position`` and ``weight`` columns are overwritten.
    """
    key = document_key() if key is None else key
    epoch = F.col("epoch")
    whole_epochs = F.col("whole_epochs")
    total_epochs = F.col("budget") / F.col("source_tokens")
    progress = epoch + (F.col("rank") + F.col("place")) / F.col("blocks")
    sampled = (
        _join_quotas(
            nest_columns(docs, key=key, source=F.col("source").cast("string")),
            plan.quotas,
        )
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), whole_epochs)))
        .withColumn("rank", _block_rank(epoch, plan.seed))
        .withColumn("place", _position_in_block(epoch, plan.seed))
        .filter((epoch < whole_epochs) | (F.struct("rank", "place") <= F.col("stop")))
        .withColumn("position", F.try_divide(progress, total_epochs))
    )
    return unnest_columns(sampled, "epoch", "position", "weight")
