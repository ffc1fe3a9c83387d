"""Streaming jobs over listing rows.

Rows can arrive any number of runs late and must still be processed, so no job uses a watermark.
Each micro-batch appends only its own rows to a job's tables. With ``compact``, the change log is
then compacted into a single directory to keep reads fast.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from forecourt.operators import cleaning, tracking
from forecourt.operators.regions import with_region
from forecourt.operators.skew import join_back
from forecourt.session import run_concurrently
from forecourt.sources.changes import ChangeLog
from forecourt.sources.geography import read_branches
from forecourt.sources.scratch import new_scratch_path
from forecourt.streaming.runner import read_stream, run_stream
from forecourt.streaming.sinks import (
    BatchLog,
    read_current_rows,
    write_aggregate_changes,
)


def _append_new_rows(log: BatchLog, rows: DataFrame, batch_id: int) -> None:
    existing_df = log.read_periods_of(rows, before=batch_id)
    new_df = join_back(
        cleaning.drop_duplicates(rows), existing_df, rows.columns, "left_anti"
    )
    log.append(new_df, batch_id)


def stream_clean_listings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Deduplicate listings and append them to ``table``, or to ``quarantine`` if they have nulls.

    Duplicates always share a run, so each micro-batch is deduplicated against the stored rows of
    its own runs. This avoids keeping a second copy of the history in streaming state.
    """
    output_dir = output_dir or new_scratch_path(spark, "stream")
    listings_df = read_stream(spark, data_dir, "listings", files_per_batch)
    clean_log = BatchLog(spark, f"{output_dir}/table", listings_df.schema)
    quarantine_log = BatchLog(spark, f"{output_dir}/quarantine", listings_df.schema)

    def process_batch(df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            spark,
            partial(
                _append_new_rows, clean_log, df.filter(~cleaning.has_null()), batch_id
            ),
            partial(
                _append_new_rows,
                quarantine_log,
                df.filter(cleaning.has_null()),
                batch_id,
            ),
        )

    run_stream(
        spark, listings_df.writeStream.foreachBatch(process_batch), output_dir, every
    )
    return clean_log.read()


def stream_latest_listing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
    compact: bool = False,
) -> DataFrame:
    """Maintain a table of the latest listing per id. Late rows never overwrite newer ones."""
    listings_df = cleaning.drop_nulls(
        read_stream(spark, data_dir, "listings", files_per_batch)
    )
    output_dir = output_dir or new_scratch_path(spark, "stream")
    change_log = ChangeLog(
        spark, f"{output_dir}/table", ["id"], resolve=tracking.latest_listing
    )

    def process_batch(df: DataFrame, batch_id: int) -> None:
        change_log.append(
            tracking.latest_listing(tracking.get_latest_run_rows(df)), batch_id
        )

    run_stream(
        spark, listings_df.writeStream.foreachBatch(process_batch), output_dir, every
    )
    return read_current_rows(
        change_log, tracking.latest_listing(listings_df).schema, compact
    )


def stream_price_drop_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
    min_drop_percent: int = 2,
    compact: bool = False,
) -> DataFrame:
    """Maintain a table of runs in which a car's asking price fell by at least ``min_drop_percent``.

    A late row can add, update or retract an alert, so the keyed streaming state holds each car's
    prices by run. Alerts are recomputed only for the cars in each micro-batch.
    """
    output_dir = output_dir or new_scratch_path(spark, "stream")
    prices_df = tracking.price_histories(
        read_stream(spark, data_dir, "listings", files_per_batch)
    )
    drops_df = tracking.price_drops(prices_df, min_drop_percent)
    alerts_df = write_aggregate_changes(
        drops_df, tracking.CAR, output_dir, every, compact
    )
    return alerts_df.select(*tracking.CAR, inline("drops"))


def stream_daily_region_supply(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
    compact: bool = False,
) -> DataFrame:
    """Maintain a table of exact distinct car counts and price ranges per day and region.

    Each micro-batch is pre-aggregated into the ``cars`` table as one row per car, day and region.
    Only the affected days are then recomputed.
    """
    output_dir = output_dir or new_scratch_path(spark, "stream")
    listings_df = read_stream(spark, data_dir, "listings", files_per_batch)
    branches_df = read_branches(spark, data_dir)
    enriched_df = with_region(
        listings_df.dropna(subset=["id", "crawled_at"]), branches_df
    ).select("crawled_at", "region", "id", "price")
    cars_log = BatchLog(
        spark,
        f"{output_dir}/cars",
        tracking.daily_cars(enriched_df).schema,
        "crawled_at",
    )
    supply_log = ChangeLog(spark, f"{output_dir}/table", ["crawled_at", "region"])

    def process_batch(df: DataFrame, batch_id: int) -> None:
        appended_df = cars_log.append(tracking.daily_cars(df), batch_id)
        supply_log.append(
            tracking.daily_supply(cars_log.read_periods_of(appended_df)), batch_id
        )

    run_stream(
        spark, enriched_df.writeStream.foreachBatch(process_batch), output_dir, every
    )
    return read_current_rows(
        supply_log, tracking.daily_supply(cars_log.read()).schema, compact
    )
