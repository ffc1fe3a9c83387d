"""Change detection between two versions of the state."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from forecourt.schemas import STATUS_COLUMNS, State


def state_corrections(old: State, new: State) -> DataFrame:
    """Return each id whose attributes, offers or status changed, with its old and new status."""
    old_status, new_status = (
        state.sale_status.select("id", struct(*STATUS_COLUMNS[1:]).alias(side))
        for side, state in (("old", old), ("new", new))
    )
    status_cols = [
        col(side)[name].alias(f"{side}_{name}")
        for side in ("old", "new")
        for name in STATUS_COLUMNS[1:]
    ]
    return (
        old_status.join(new_status, "id", "full")
        .join(_changed_ids(old.vehicles, new.vehicles, "vehicle_changed"), "id", "full")
        .join(_changed_ids(old.offers, new.offers, "offers_changed"), "id", "full")
        .filter("vehicle_changed OR offers_changed OR NOT old <=> new")
        .fillna(False, ["vehicle_changed", "offers_changed"])
        .select("id", "vehicle_changed", "offers_changed", *status_cols)
    )


def _changed_ids(old: DataFrame, new: DataFrame, flag_col: str) -> DataFrame:
    """Return the ids in the symmetric difference of two tables. Neither may contain duplicates."""
    diff_df = old.unionByName(new).groupBy(*old.columns).count().filter("count = 1")
    return diff_df.select("id", lit(True).alias(flag_col)).distinct()
