"""DuckDB reference queries for the ``dashboard`` jobs with their default parameters."""

from forecourt.plans.common_sql import LISTING_VIEW, REGION, TRACKED
from forecourt.settings import DEFAULT_BRAND, DEFAULT_MODEL, DEFAULT_REPORT_DATE

_AS_OF = f"DATE '{DEFAULT_REPORT_DATE}'"


def _percent_sql(part: str, total: str) -> str:
    return (
        f"printf('%.1f', ({part}) / nullif({total}, 0) * 100)::DECIMAL(18, 1)::DOUBLE"
    )


MARKET_OVERVIEW_SQL = f"""
WITH counts AS (
    SELECT count(name) FILTER (NOT is_sold) AS available,
        count(*) FILTER (crawled_at = {_AS_OF}) AS new_today,
        count(*) FILTER (is_sold) AS sold_total,
        count(*) FILTER (is_sold AND sold_at = {_AS_OF}) AS sold_today,
        count(*) FILTER (is_sold AND sold_at = {_AS_OF} - 1) AS sold_yesterday,
        date_trunc('week', {_AS_OF})::DATE AS week_start,
        printf('%02d', (dayofyear({_AS_OF}) - 1) // 7 + 1) AS week_num,
        count(name) FILTER (is_sold AND yearweek(sold_at) = yearweek({_AS_OF})) AS sold_this_week,
        count(name) FILTER (is_sold AND yearweek(sold_at) = yearweek({_AS_OF} - 7))
            AS sold_last_week
    FROM sale_status LEFT JOIN vehicles USING (id)
)
SELECT *,
    {_percent_sql("new_today", "available")} AS new_pct,
    {_percent_sql("sold_today", "sold_total")} AS sold_today_pct,
    coalesce({_percent_sql("sold_today - sold_yesterday", "sold_yesterday")}, 0) AS daily_change_pct,
    coalesce({_percent_sql("sold_this_week - sold_last_week", "sold_last_week")}, 0)
        AS weekly_change_pct
FROM counts
"""

BRAND_PAGES_SQL = f"""
WITH {LISTING_VIEW}
SELECT brand, count(*) FILTER (is_sold) AS sold, count(*) FILTER (NOT is_sold) AS available,
    round_even(avg(price) FILTER (NOT is_sold), 0)::BIGINT AS mean_unsold_price,
    round_even(avg(km) FILTER (NOT is_sold), 0)::BIGINT AS mean_unsold_km,
    format('{{:,}}', mean_unsold_km) AS km_label
FROM listing_view
WHERE brand IS NOT NULL
GROUP BY brand
HAVING sold > 0
"""

BRAND_OPTIONS_SQL = f"""
WITH {LISTING_VIEW}
SELECT DISTINCT brand FROM listing_view WHERE is_sold AND brand IS NOT NULL
"""

_SELECTABLE = f"""{LISTING_VIEW},
selectable AS (SELECT DISTINCT brand, model FROM listing_view WHERE is_sold AND brand IS NOT NULL)
"""

MODEL_OPTIONS_SQL = f"WITH {_SELECTABLE} SELECT * FROM selectable"

MODEL_PAGES_SQL = f"""
WITH {_SELECTABLE},
figures AS (
    SELECT model, count(*) FILTER (is_sold) AS sold, count(*) FILTER (NOT is_sold) AS available,
        round_even(avg(price) FILTER (is_sold), 0)::BIGINT AS mean_sold_price,
        round_even(avg(km) FILTER (is_sold), 0)::BIGINT AS mean_sold_km,
        format('{{:,}}', mean_sold_km) AS km_label
    FROM listing_view
    GROUP BY model
)
SELECT * FROM selectable JOIN figures USING (model)
"""

LISTING_VIEW_SQL = f"WITH {LISTING_VIEW} SELECT * FROM listing_view"

AVAILABLE_LISTINGS_SQL = f"""
WITH {LISTING_VIEW}
SELECT * EXCLUDE (is_sold, brand, model)
FROM (
    SELECT 'all' AS scope, * FROM listing_view
    UNION ALL SELECT 'brand', * FROM listing_view WHERE brand = '{DEFAULT_BRAND}'
    UNION ALL SELECT 'model', * FROM listing_view WHERE model = '{DEFAULT_MODEL}'
)
WHERE NOT is_sold
"""

BRANCH_STOCK_SQL = f"""
WITH {TRACKED}
SELECT area, count(*) AS cnt FROM tracked WHERE NOT is_sold GROUP BY area
"""

REGION_STOCK_MAP_SQL = f"""
WITH {TRACKED},
stock AS (
    SELECT id, {REGION} AS region FROM tracked LEFT JOIN branches USING (area) WHERE NOT is_sold
)
SELECT region, ord, lat, lng, count(id) AS cnt
FROM map_regions LEFT JOIN stock USING (region)
GROUP BY ALL
"""

TOP_BRANDS_SQL = f"""
WITH {LISTING_VIEW}
SELECT brand, count(*) AS cnt, row_number() OVER (ORDER BY count(*) DESC, brand)::INT AS rank
FROM listing_view
WHERE is_sold AND brand IS NOT NULL
GROUP BY brand
QUALIFY rank <= 10
"""

TOP_MODELS_PER_BRAND_SQL = f"""
WITH {_SELECTABLE},
best AS (
    SELECT *, row_number() OVER (PARTITION BY brand ORDER BY cnt DESC, model)::INT AS rank
    FROM selectable
    JOIN (SELECT model, count(brand) AS cnt FROM listing_view WHERE is_sold GROUP BY model)
        USING (model)
    QUALIFY rank <= 10
)
SELECT *, cnt / sum(cnt) OVER (PARTITION BY brand) AS share FROM best
"""

LISTINGS_WITH_GROUP_COUNTS_SQL = f"""
WITH {LISTING_VIEW}
SELECT *, nullif(count(brand) OVER (PARTITION BY brand, is_sold), 0) AS brand_cnt,
    count(brand) OVER (PARTITION BY model, is_sold) AS model_cnt
FROM listing_view
"""

PRICE_MILEAGE_POINTS_SQL = f"""
WITH {_SELECTABLE}
SELECT DISTINCT brand, model, price, km, is_sold, cnt
FROM (SELECT *, count(brand) OVER (PARTITION BY model, is_sold) AS cnt FROM listing_view)
JOIN selectable USING (brand, model)
"""

_CHOSEN_BRAND = f"brand = '{DEFAULT_BRAND}'"
_CHOSEN_MODEL = f"model = '{DEFAULT_MODEL}'"
_CARS = "'car' AS part, name AS label, * EXCLUDE (name, is_sold, brand, model) FROM listing_view"

PUBLISH_SELECTED_PAGE_SQL = f"""
WITH {LISTING_VIEW},
brand_page AS (FROM ({BRAND_PAGES_SQL}) WHERE {_CHOSEN_BRAND}),
model_page AS (FROM ({MODEL_PAGES_SQL}) WHERE {_CHOSEN_BRAND} AND {_CHOSEN_MODEL})
SELECT 'brand' AS page, 'figure' AS part, label, value FROM brand_page
UNPIVOT INCLUDE NULLS (value FOR label IN (sold, available, mean_unsold_price, mean_unsold_km))
UNION ALL BY NAME
SELECT 'model' AS page, 'figure' AS part, label, value FROM model_page
UNPIVOT INCLUDE NULLS (value FOR label IN (sold, available, mean_sold_price, mean_sold_km))
UNION ALL BY NAME
SELECT 'brand' AS page, 'top' AS part, model AS label, cnt AS value, rank, share
FROM ({TOP_MODELS_PER_BRAND_SQL}) WHERE {_CHOSEN_BRAND}
UNION ALL BY NAME
SELECT 'model' AS page, 'point' AS part, cnt AS value, price, km, is_sold
FROM ({PRICE_MILEAGE_POINTS_SQL}) WHERE {_CHOSEN_BRAND} AND {_CHOSEN_MODEL}
UNION ALL BY NAME
SELECT 'brand' AS page, {_CARS} WHERE NOT is_sold AND brand IN (SELECT brand FROM brand_page)
UNION ALL BY NAME
SELECT 'model' AS page, {_CARS} WHERE NOT is_sold AND model IN (SELECT model FROM model_page)
"""

MAIN_PAGE_ITEMS_SQL = f"""
SELECT 'main' AS section, item, cnt,
    CASE item
        WHEN 'available' THEN new_pct
        WHEN 'sold_total' THEN sold_today_pct
        WHEN 'sold_today' THEN daily_change_pct
        WHEN 'sold_this_week' THEN weekly_change_pct
    END AS pct
FROM ({MARKET_OVERVIEW_SQL}) UNPIVOT (cnt FOR item IN (
    available, new_today, sold_total, sold_today, sold_yesterday, sold_this_week, sold_last_week
))
UNION ALL BY NAME SELECT 'branch' AS section, area AS item, cnt FROM ({BRANCH_STOCK_SQL})
UNION ALL BY NAME
SELECT 'region' AS section, region AS item, cnt, ord, lat, lng FROM ({REGION_STOCK_MAP_SQL})
UNION ALL BY NAME SELECT 'brand' AS section, brand AS item, cnt, rank AS ord FROM ({TOP_BRANDS_SQL})
"""
