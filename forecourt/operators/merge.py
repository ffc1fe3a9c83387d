"""Merge one staged snapshot (one row per plan) into the state tables.

The snapshot must have passed the quality gate: merging an empty one would mark every car as sold,
and a key with conflicting payloads would be stored twice.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from forecourt.schemas import OFFER_KEY, OFFER_PRICES, VEHICLE_ATTRIBUTES, State


def _upsert(
    target: DataFrame, staged: DataFrame, key: list[str], payload: list[str]
) -> DataFrame:
    old, new = col("old"), col("new")
    old_df = target.select(*key, struct(*payload).alias("old"))
    new_df = (
        staged.select(*key, *payload)
        .distinct()
        .select(*key, struct(*payload).alias("new"))
    )
    action = (
        when(old.isNull(), "inserted")
        .when(old != new, "updated")
        .otherwise("unchanged")
    )
    return (
        old_df.join(new_df, key, "full")
        .select(*key, coalesce(new, old).alias("row"), action.alias("action"))
        .select(*key, "row.*", "action")
    )


def upsert_vehicles(vehicles: DataFrame, staged: DataFrame) -> DataFrame:
    """Upsert staged vehicles and label each row with its ``action``. No id is deleted."""
    return _upsert(vehicles, staged, ["id"], VEHICLE_ATTRIBUTES)


def upsert_offers(offers: DataFrame, staged: DataFrame) -> DataFrame:
    """Upsert staged offers, overwriting stored prices, and label each row with its ``action``."""
    return _upsert(offers, staged, OFFER_KEY, OFFER_PRICES)


def withdrawn_offers(offers: DataFrame, staged: DataFrame) -> DataFrame:
    """Return stored offers that cars in the snapshot no longer list. Sold cars keep theirs."""
    return offers.join(staged, "id", "left_semi").join(staged, OFFER_KEY, "left_anti")


def prune_offers(offers: DataFrame, staged: DataFrame) -> DataFrame:
    """Remove withdrawn offers from the stored offers."""
    return offers.join(withdrawn_offers(offers, staged), OFFER_KEY, "left_anti")


def update_status(
    sale_status: DataFrame, staged: DataFrame, as_of: date, buckets: int | None = None
) -> DataFrame:
    """Return the updated status table, with each row's ``transition``.

    A single join inserts new ids, marks missing ids as sold and relists ids that reappear.
    Relisting clears the earlier sale, because this table holds current state rather than history.
    """
    staged_ids = staged.groupBy("id").agg(F.min("crawled_at").alias("first_seen"))
    is_listed = col("first_seen").isNotNull()
    was_sold = col("is_sold")
    is_relisted = was_sold & is_listed
    is_newly_sold = ~was_sold & ~is_listed
    transition = (
        when(was_sold.isNull(), "new")
        .when(is_relisted, "relisted")
        .when(is_newly_sold, "sold")
        .when(was_sold, "still_sold")
        .otherwise("still_listed")
    )
    return sale_status.join(
        repartition_by_bucket(staged_ids, buckets), "id", "full"
    ).select(
        "id",
        _date_when(is_relisted, as_of, coalesce("crawled_at", "first_seen")).alias(
            "crawled_at"
        ),
        (~is_listed).alias("is_sold"),
        _date_when(is_newly_sold, as_of, when(~is_relisted, col("sold_at"))).alias(
            "sold_at"
        ),
        transition.alias("transition"),
    )


def _date_when(condition: Column, day: date, otherwise: Column) -> Column:
    return when(condition, lit(day)).otherwise(otherwise)


def repartition_by_bucket(df: DataFrame, buckets: int | None) -> DataFrame:
    """Repartition ``df`` by id to match the state's ``buckets``, so the state is not shuffled."""
    return df.repartition(buckets, "id") if buckets else df


def replace_staged_ids(
    target: DataFrame, staged: DataFrame, buckets: int | None = None
) -> DataFrame:
    """Replace all rows of each staged id in ``target`` (vehicles or offers) with the staged rows.

    This prunes and upserts with a single anti join, for callers that do not need ``action``.
    """
    staged_rows = repartition_by_bucket(
        staged.select(*target.columns).distinct(), buckets
    )
    staged_ids = repartition_by_bucket(staged.select("id").distinct(), buckets)
    return target.join(staged_ids, "id", "left_anti").unionByName(staged_rows)


def apply_snapshot(
    state: State, staged: DataFrame, as_of: date, buckets: int | None = None
) -> State:
    """Apply a snapshot taken on ``as_of`` and return the new state. The merge is idempotent."""
    return State(
        replace_staged_ids(state.vehicles, staged, buckets),
        replace_staged_ids(state.offers, staged, buckets),
        update_status(state.sale_status, staged, as_of, buckets).drop("transition"),
    )
