"""Product recommendations using implicit ALS on page views (Hu, Koren and Volinsky, 2008)."""

import math

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from webmart.functions.urls import is_product
from webmart.models.pages import with_page
from webmart.operators.dates import get_date_span
from webmart.operators.groups import top_n_per_group, with_global_row_number
from webmart.operators.joins import Salted
from webmart.operators.rows import filter_not_null, union_by_name
from webmart.runtime import create_literal_df, materialize, transient_steps
from webmart.schema import VISITOR_ID

# Each task scores a block of visitors against a block of pages, in small batches of visitors.
BLOCK_VISITORS, BLOCK_PAGES = 50_000, 20_000
_VISITOR_BATCH_SIZE = 256
_COLUMNS = {
    VISITOR_ID: "string",
    "position": "int",
    "page": "string",
    "score": "double",
}


def _index_distinct_values(views: DataFrame, column: str, name: str) -> DataFrame:
    """Index the distinct values of ``column`` by sorted rank, independent of input row order."""
    ranked = with_global_row_number(views.select(column).distinct(), [column])
    return materialize(ranked.select(column, F.col("position").cast("int").alias(name)))


def _fit_latent_factors(interactions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fit ALS and return the materialized ``user`` and ``item`` factors as ``features``."""
    num_blocks = max(10, interactions.count() // 10_000_000)
    als = ALS(implicitPrefs=True, rank=16, alpha=10.0, regParam=0.5, seed=0)
    model = als.setNumBlocks(num_blocks).fit(
        interactions.withColumn("rating", F.lit(1.0))
    )
    user_factors = model.userFactors.toDF("user", "features")
    item_factors = model.itemFactors
    return materialize(user_factors), materialize(item_factors.toDF("item", "features"))


def top_unseen_items(
    users: DataFrame, items: DataFrame, interactions: DataFrame, limit: int
) -> DataFrame:
    """Return each user's top ``limit`` items by ``score``, excluding pairs in ``interactions``.

    Every item is scored, in tiles of one user block by one item block. Each tile receives only its
    own interactions, so a visitor who has viewed nearly everything is spread across tiles. Ties
    are broken by the lowest item id.
    """

    def score_tile(visitors: pa.Table, pages: pa.Table) -> pa.Table:
        views = visitors.filter(visitors["item"].is_valid())
        visitors = visitors.filter(visitors["item"].is_null()).sort_by("user")
        pages = pages.sort_by("item")
        user_ids = visitors["user"].to_numpy()
        item_ids = pages["item"].to_numpy()
        candidates = [(user_ids[:0], item_ids[:0], np.empty(0))]
        if len(user_ids) and len(item_ids):
            user_factors, item_factors = (
                np.stack(t["features"].to_numpy()) for t in (visitors, pages)
            )
            rows = user_ids.searchsorted(views["user"])
            columns = item_ids.searchsorted(views["item"])
            for start in range(0, len(user_ids), _VISITOR_BATCH_SIZE):
                stop = start + _VISITOR_BATCH_SIZE
                scores = (
                    user_factors[start:stop].astype(float) @ item_factors.T
                ).round(12)
                in_batch = (start <= rows) & (rows < stop)
                scores[rows[in_batch] - start, columns[in_batch]] = -np.inf
                for _ in range(limit):
                    top_indices = np.arange(len(scores)), scores.argmax(axis=1)
                    candidates.append(
                        (
                            user_ids[start:stop],
                            item_ids[top_indices[1]],
                            scores[top_indices],
                        )
                    )
                    scores[top_indices] = -np.inf
        return pa.table(
            [np.concatenate(chunks) for chunks in zip(*candidates)],
            ["user", "item", "score"],
        )

    num_blocks = {
        "user": math.ceil(users.count() / BLOCK_VISITORS),
        "item": math.ceil(items.count() / BLOCK_PAGES),
    }

    def replicate_to_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        other_block_ids = F.explode(
            F.sequence(F.lit(0), F.lit(num_blocks[other_side] - 1))
        )
        with_block = df.withColumn(f"{side}_block", F.col(side) % num_blocks[side])
        return with_block.withColumn(f"{other_side}_block", other_block_ids)

    def group_by_tile(df: DataFrame) -> GroupedData:
        return df.groupBy("user_block", "item_block")

    views = interactions.withColumns(
        {f"{side}_block": F.col(side) % n for side, n in num_blocks.items()}
    )
    visitors = group_by_tile(
        union_by_name([replicate_to_tiles(users, "user", "item"), views])
    )
    tiles = visitors.cogroup(group_by_tile(replicate_to_tiles(items, "item", "user")))
    scored = tiles.applyInArrow(score_tile, "user int, item int, score double")
    unseen = scored.filter(F.col("score") > -math.inf)
    return top_n_per_group(unseen, ["user"], [F.desc("score"), "item"], limit)


def recommend_pages(
    staged: DataFrame, limit: int = 5, held_out_days: int = 14
) -> DataFrame:
    """Recommend the top ``limit`` unseen product pages per visitor using implicit ALS.

    The model is trained on all views, and ``score`` is the visitor's predicted preference. The
    last ``held_out_days`` are excluded so they can be used to evaluate the recommendations.
    """
    train_df = filter_not_null(staged, VISITOR_ID).filter(
        (F.col("event_name") == "page_view")
        & (F.col("event_date") <= F.date_sub(get_date_span(staged).last, held_out_days))
    )
    product_views = with_page(train_df).filter(is_product(F.col("page")))
    with transient_steps(staged.sparkSession) as keep:
        views = materialize(product_views.select(VISITOR_ID, "page").distinct())
        if views.isEmpty():
            return create_literal_df(staged.sparkSession, [], _COLUMNS)
        visitors = _index_distinct_values(views, VISITOR_ID, "user")
        pages = _index_distinct_values(views, "page", "item")
        with_user = Salted(views, VISITOR_ID).join(visitors)
        interactions = materialize(
            Salted(views, "page").join(pages, rows=with_user).select("user", "item")
        )

        top_items = materialize(
            top_unseen_items(*_fit_latent_factors(interactions), interactions, limit)
        )
        return keep(
            Salted(top_items, "item")
            .join(pages)
            .join(visitors, "user")
            .select(*_COLUMNS)
        )
