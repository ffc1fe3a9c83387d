"""The CSV archive of cleaned snapshots, partitioned by run hour."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from forecourt.functions.dates import local_hour_stamp
from forecourt.schemas import ARCHIVE_SCHEMA, LISTING_COLUMNS
from forecourt.settings import TIME_ZONE

# RFC 4180 quoting and no trimming, so that any string round-trips unchanged.
CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Writer options for text files. Spark, pandas and DuckDB infer the codec from the file extension.
GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def _get_latest_run_per_hour(runs: DataFrame, time_zone: str = TIME_ZONE) -> DataFrame:
    run_hour = local_hour_stamp(col("run_ts"), time_zone).alias("run_hour")
    return runs.groupBy(run_hour).agg(F.max("run_seq").alias("run_seq"))


def write_archive(
    clean_listings: DataFrame,
    runs: DataFrame,
    path: str,
    time_zone: str = TIME_ZONE,
    gathered: bool = False,
    compressed: bool = False,
) -> None:
    """Archive the cleaned listings of ``runs`` (``run_seq``, ``run_ts``), partitioned by run hour.

    The run with the highest ``run_seq`` in each hour overwrites that hour's partition; other
    partitions are untouched. Quoted CSV is not splittable on read, so each hour is rebalanced into
    files of about one shuffle partition, unless ``gathered`` indicates that the rows are already
    clustered by run. ``compressed`` files end in ``.csv.gz``, and an archive may mix compressed and
    uncompressed files.
    """
    latest_runs = broadcast(_get_latest_run_per_hour(runs, time_zone))
    df = clean_listings.join(latest_runs, "run_seq").select(
        *LISTING_COLUMNS, "run_hour"
    )
    (
        (df if gathered else df.hint("rebalance", "run_hour"))
        .write.partitionBy("run_hour")
        .options(**CSV_DIALECT, quoteAll=True, partitionOverwriteMode="dynamic")
        .options(**(GZIP_OPTIONS if compressed else {}))
        .mode("overwrite")
        .csv(path)
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the archived listings with their ``run_hour``.

    Cleaned listings contain no nulls, so strings read as null are restored to empty strings.
    """
    reader = spark.read.schema(ARCHIVE_SCHEMA).options(
        **CSV_DIALECT, multiLine=True, mode="FAILFAST"
    )
    return reader.csv(path).fillna("").select("run_hour", *LISTING_COLUMNS)


def read_archived_runs(spark: SparkSession, path: str, runs: DataFrame) -> DataFrame:
    """Read the archive as a listings table, giving each hour its highest ``run_seq`` in ``runs``."""
    listings = read_archive(spark, path).join(
        _get_latest_run_per_hour(runs), "run_hour"
    )
    return listings.select(*LISTING_COLUMNS, "run_seq")


def find_superseded_runs(runs: DataFrame) -> DataFrame:
    """Return the runs omitted from the archive because a later run falls in the same hour."""
    return runs.join(_get_latest_run_per_hour(runs), "run_seq", "left_anti")
