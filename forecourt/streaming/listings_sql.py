"""DuckDB reference queries for the output of the ``listings`` streams once all rows arrive."""

from forecourt.plans.common_sql import CLEAN, REGION
from forecourt.plans.quality_sql import CLEAN_LISTINGS_SQL

STREAM_CLEAN_LISTINGS_SQL = CLEAN_LISTINGS_SQL

STREAM_LATEST_LISTING_SQL = f"""
WITH {CLEAN}
SELECT *, min(run_seq) OVER (PARTITION BY id) AS first_run
FROM clean
QUALIFY 1 = row_number() OVER (
    PARTITION BY id
    ORDER BY run_seq DESC, crawled_at DESC, price, km, name, pc_type, model_year, fuel, area, url
)
"""

STREAM_PRICE_DROP_ALERTS_SQL = """
WITH prices AS (
    SELECT id, name, run_seq, min(price) AS new_price
    FROM listings
    WHERE id IS NOT NULL AND name IS NOT NULL AND price IS NOT NULL
    GROUP BY ALL
)
SELECT id, name, run_seq, lag(run_seq) OVER w AS prev_run_seq, lag(new_price) OVER w AS old_price,
    new_price
FROM prices
WINDOW w AS (PARTITION BY id, name ORDER BY run_seq)
QUALIFY old_price > 0 AND 100 * new_price::BIGINT <= 98 * old_price::BIGINT
"""

STREAM_DAILY_REGION_SUPPLY_SQL = f"""
SELECT crawled_at, {REGION} AS region, count(DISTINCT id) AS cars,
    min(price) AS min_price, max(price) AS max_price
FROM listings LEFT JOIN branches USING (area)
WHERE id IS NOT NULL AND crawled_at IS NOT NULL
GROUP BY ALL
"""
