"""Read CSV snapshots exported by a single-machine crawler, one file per run hour.

Files are named ``<export>_<yyyyMMddHH>.csv`` in the market's time zone, or
``<export>.part<anything>_<yyyyMMddHH>.csv`` for multipart exports. Each file has a header and an
index column before the ten listing columns, as pandas writes by default.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    lit,
    max_by,
    regexp_extract,
    regexp_replace,
    struct,
    to_timestamp,
)
from pyspark.sql.types import StringType, StructField, StructType

from forecourt.schemas import LISTING_COLUMNS, TABLE_SCHEMAS
from forecourt.settings import TIME_ZONE
from forecourt.sources.archive import CSV_DIALECT


def read_csv_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Read the listings under ``folder``, using the hour in each file name as ``run_seq``.

    Exports for the same hour are separate runs, and only the most recently written one is kept.
    Exports are already cleaned, so an empty text field is read as an empty string. A malformed
    number or date fails the import, because a dropped row would be counted as a sale.
    """
    raw_schema = StructType(
        [StructField(name, StringType()) for name in ["row", *LISTING_COLUMNS]]
    )
    reader = spark.read.schema(raw_schema).options(
        **CSV_DIALECT, multiLine=True, mode="FAILFAST"
    )
    raw_df = reader.csv(folder, pathGlobFilter=f"*_{'[0-9]' * 10}.csv")
    # Integer columns that contained nulls before cleaning are exported as floats, e.g. ``1200.0``.
    int_columns = {
        name: regexp_replace(name, r"\.0\z", "") for name in ("id", "price", "km")
    }
    run_hour = regexp_extract("_metadata.file_name", r"([0-9]{10})\.csv\z", 1)
    export_name = regexp_replace(
        "_metadata.file_name", r"(\.part[^.]*)?_[0-9]{10}\.csv\z", ""
    )
    modified_at = col("_metadata.file_modification_time")
    df = raw_df.withColumns(
        {
            **int_columns,
            "run_seq": run_hour,
            "export": export_name,
            "written": modified_at,
        }
    )
    latest_export = max_by("export", struct("written", "export")).alias("export")
    latest_per_run = broadcast(df.groupBy("run_seq").agg(latest_export))
    df = df.join(latest_per_run, ["run_seq", "export"]).fillna("")
    return df.select(
        *(col(field.name).cast(field.dataType) for field in TABLE_SCHEMAS["listings"])
    )


def build_hourly_manifests(listings: DataFrame) -> DataFrame:
    """Build a manifest, marked complete, for each run hour returned by ``read_csv_snapshots``."""
    hour_with_zone = concat_ws(" ", "run_seq", lit(TIME_ZONE))
    return (
        listings.select("run_seq")
        .distinct()
        .withColumn("run_ts", to_timestamp(hour_with_zone, "yyyyMMddHH VV"))
        .withColumns({"attempt": lit(1), "complete": lit(True)})
    )
