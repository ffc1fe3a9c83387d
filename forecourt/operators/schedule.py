"""Monitor whether the crawl ran on schedule."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_from_unix_date,
    explode,
    floor,
    from_utc_timestamp,
    isnull,
    lit,
    pmod,
    sequence,
    unix_micros,
    when,
    zeroifnull,
)

from forecourt.settings import TIME_ZONE


def slot_health(
    runs: DataFrame, slot_hours: int = 6, time_zone: str = TIME_ZONE
) -> DataFrame:
    """Return the outcome of every schedule slot from the first run to the last.

    ``runs`` holds manifests with a ``loaded`` flag. A slot is ``missed`` if it has no run,
    ``failed`` if no run was loaded and ``retried`` if no first attempt was loaded.
    ``stale_minutes`` is the age of the latest loaded run at the end of the slot. The result has
    one row per slot, regardless of inventory size.
    """
    micros_per_minute = 60_000_000
    slot = col("slot")
    loaded = col("loaded")
    slot_us = lit(60 * slot_hours * micros_per_minute)
    end_us = unix_micros(from_utc_timestamp("run_ts", time_zone))
    per_slot = runs.groupBy(
        floor((end_us - pmod(end_us, slot_us)) / slot_us).alias("slot")
    ).agg(
        count("*").alias("runs"),
        count_if(loaded).alias("loaded_runs"),
        F.max("attempt").alias("last_attempt"),
        F.min(when(loaded, col("attempt"))).alias("first_loaded"),
        F.max(when(loaded, end_us)).alias("last_load"),
    )
    all_slots = per_slot.agg(sequence(F.min(slot), F.max(slot)).alias("slots"))
    outcome = (
        when(isnull("runs"), "missed")
        .when(isnull("first_loaded"), "failed")
        .when(col("first_loaded") > 1, "retried")
        .otherwise("ok")
    )
    staleness_us = (slot + 1) * slot_us - F.max("last_load").over(Window.orderBy(slot))
    return (
        all_slots.select(explode("slots").alias("slot"))
        .join(per_slot, "slot", "left")
        .select(
            date_from_unix_date(floor(slot * slot_hours / 24)).alias("day"),
            pmod(slot * slot_hours, lit(24)).cast("int").alias("hour"),
            zeroifnull("runs").alias("runs"),
            zeroifnull("loaded_runs").alias("loaded_runs"),
            "last_attempt",
            outcome.alias("outcome"),
            floor(staleness_us / micros_per_minute).alias("stale_minutes"),
        )
    )
