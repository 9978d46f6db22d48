"""Identity resolution: link browsers to a person through the accounts they signed in with."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webmart.functions.payload import extract_params, may_contain
from webmart.operators.graphs import connected_components
from webmart.operators.joins import Salted
from webmart.operators.rows import filter_not_null
from webmart.runtime import materialize
from webmart.schema import VISITOR_ID


def stitch_identities(raw_df: DataFrame) -> DataFrame:
    """Map each visitor to a person, with that person's visitor and account counts.

    ``person_id`` is the smallest visitor id linked to the person.
    """
    payload, key = F.col("event_params"), "account_id"
    account_id = F.when(may_contain(payload, key), extract_params(payload, [key])[key])
    # Prefix node ids so that a visitor and an account with the same id do not collide.
    sign_ins = materialize(
        raw_df.filter(F.col(VISITOR_ID) != "")
        .select(VISITOR_ID, account_id.alias("account"))
        .distinct()
        .select(
            VISITOR_ID,
            F.concat(F.lit("v"), VISITOR_ID).alias("src"),
            F.when(F.col("account") != "", F.concat(F.lit("a"), "account")).alias(
                "dst"
            ),
        )
    )
    components = connected_components(filter_not_null(sign_ins, "dst"))

    visitor_id = F.when(F.col("node").startswith("v"), F.substr("node", F.lit(2)))
    people = components.groupBy("label").agg(
        F.min(visitor_id).alias("person_id"),
        F.count(visitor_id).alias("visitors"),
        F.count_if(visitor_id.isNull()).alias("accounts"),
    )
    linked_visitors = Salted(
        filter_not_null(components.withColumn(VISITOR_ID, visitor_id), VISITOR_ID),
        "label",
    ).join(people)
    return (
        sign_ins.select(VISITOR_ID)
        .distinct()
        .join(linked_visitors, VISITOR_ID, "left")
        .select(
            VISITOR_ID,
            F.coalesce("person_id", VISITOR_ID).alias("person_id"),
            F.coalesce("visitors", F.lit(1)).alias("visitors"),
            F.coalesce("accounts", F.lit(0)).alias("accounts"),
        )
    )
