"""Table schemas. Monetary values are in units of 만원 (10,000 won)."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_BIGINT = LongType()
_INT = IntegerType()
_DOUBLE = DoubleType()
_TEXT = StringType()
_FLAG = BooleanType()
_DATE = DateType()
_INSTANT = TimestampType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_LISTING_FIELDS = {
    "id": _BIGINT,
    "name": _TEXT,
    "price": _INT,
    "pc_type": _TEXT,
    "model_year": _TEXT,
    "km": _INT,
    "fuel": _TEXT,
    "area": _TEXT,
    "url": _TEXT,
    "crawled_at": _DATE,
}

LISTING_COLUMNS = list(_LISTING_FIELDS)
PLAN_COLUMNS = [*LISTING_COLUMNS, "monthly_cost"]
VEHICLE_ATTRIBUTES = ["name", "model_year", "km", "fuel", "area", "url"]
OFFER_KEY = ["id", "pc_type"]
OFFER_PRICES = ["monthly_cost", "price"]
STATUS_COLUMNS = ["id", "crawled_at", "is_sold", "sold_at"]
PAGE_KEY = ["run_seq", "search_id", "page_no"]

TABLE_SCHEMAS = {
    "result_pages": _schema(
        run_seq=_BIGINT,
        search_id=_BIGINT,
        page_no=_INT,
        captured_at=_INSTANT,
        html=_TEXT,
    ),
    "crawl_runs": _schema(
        run_seq=_BIGINT, run_ts=_INSTANT, attempt=_INT, complete=_FLAG
    ),
    "listings": _schema(**_LISTING_FIELDS, run_seq=_BIGINT),
    "staged_plans": _schema(**_LISTING_FIELDS, monthly_cost=_INT),
    "vehicles": _schema(
        id=_BIGINT, **{name: _LISTING_FIELDS[name] for name in VEHICLE_ATTRIBUTES}
    ),
    "offers": _schema(id=_BIGINT, pc_type=_TEXT, monthly_cost=_INT, price=_INT),
    "sale_status": _schema(id=_BIGINT, crawled_at=_DATE, is_sold=_FLAG, sold_at=_DATE),
    "branches": _schema(area=_TEXT, region=_TEXT),
    "map_regions": _schema(region=_TEXT, ord=_INT, lat=_DOUBLE, lng=_DOUBLE),
    "model_catalog": _schema(model_id=_BIGINT, brand=_TEXT, model=_TEXT),
    "sales_book": _schema(entry_id=_BIGINT, name=_TEXT, sold_at=_DATE),
}
ARCHIVE_SCHEMA = _schema(**_LISTING_FIELDS, run_hour=_TEXT)
LEDGER_SCHEMA = _schema(
    run_seq=_BIGINT,
    as_of=_DATE,
    **dict.fromkeys(["new_ids", "sold_ids", "relisted_ids"], _BIGINT),
    **dict.fromkeys(["vehicle_rows", "offer_rows", "status_rows"], _BIGINT),
)
SALE_EVENTS_SCHEMA = _schema(run_seq=_BIGINT, id=_BIGINT, event=_TEXT, day=_DATE)
MERGED_RUNS_SCHEMA = _schema(
    step=_BIGINT,
    source=_TEXT,
    run_seq=_BIGINT,
    as_of=_DATE,
    rows_at=_TEXT,
    kept_rows=_BIGINT,
    version=_BIGINT,
)
HISTORY_SCHEMA = _schema(
    **_LISTING_FIELDS,
    monthly_cost=_INT,
    run_block=_BIGINT,
    run_bits=_BIGINT,
    rows_at=_TEXT,
)
RUN_METRICS_SCHEMA = _schema(
    run_seq=_BIGINT, section=_TEXT, item=_TEXT, cnt=_BIGINT, change=_BIGINT
)
PAGE_ITEMS_SCHEMA = _schema(
    **{"part": _TEXT, "label": _TEXT, "value": _BIGINT, "rank": _INT, "share": _DOUBLE},
    **{
        name: _LISTING_FIELDS[name]
        for name in ("price", "model_year", "km", "fuel", "area", "url")
    },
    is_sold=_FLAG,
)
LEARNED_LAYOUT_SCHEMA = _schema(
    entry=_TEXT, learned=_FLAG, value=_TEXT, witnesses=_BIGINT
)


class State(NamedTuple):
    """The state tables: attributes, prices and sale status for every id ever listed."""

    vehicles: DataFrame
    offers: DataFrame
    sale_status: DataFrame
