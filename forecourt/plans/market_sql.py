"""DuckDB reference queries for the ``market`` jobs with exact results, using default arguments."""

from forecourt.plans.common_sql import CARS, REGION, TRACKED
from forecourt.settings import DEFAULT_REPORT_DATE

_AS_OF = f"DATE '{DEFAULT_REPORT_DATE}'"

DAILY_SALES_TREND_SQL = f"""
WITH days AS (
    SELECT unnest(generate_series(min(crawled_at), {_AS_OF}, INTERVAL 1 DAY))::DATE AS day
    FROM sale_status
),
counts AS (
    SELECT day, (SELECT count(*) FROM sale_status WHERE crawled_at = day) AS listed,
        (SELECT count(*) FROM sale_status WHERE is_sold AND sold_at = day) AS sold
    FROM days
)
SELECT *, coalesce(100 * (sold - lag(sold) OVER w) / nullif(lag(sold) OVER w, 0), 0) AS change_pct,
    avg(sold) OVER (w ROWS 6 PRECEDING) AS sold_7d_mean
FROM counts
WINDOW w AS (ORDER BY day)
"""

WEEKLY_BRAND_SALES_SQL = f"""
WITH {TRACKED},
weeks AS (
    SELECT date_trunc('week', sold_at)::DATE AS week_start, brand, count(*) AS sold
    FROM tracked
    WHERE is_sold AND sold_at IS NOT NULL AND brand IS NOT NULL
    GROUP BY ALL
)
SELECT w.*, coalesce(p.sold, 0) AS sold_last_week,
    coalesce(100 * (w.sold - p.sold) / p.sold, 0) AS change_pct,
    w.sold / sum(w.sold) OVER (PARTITION BY w.week_start) AS share,
    row_number() OVER (PARTITION BY w.week_start ORDER BY w.sold DESC, w.brand)::INT AS rank
FROM weeks w LEFT JOIN weeks p ON p.brand = w.brand AND p.week_start = w.week_start - 7
"""

DAYS_TO_SELL_SQL = f"""
WITH {TRACKED}
SELECT brand, model, count(*) AS sold, avg(days) AS mean_days,
    list_sort(list(days))[(count(*) + 1) // 2] AS median_days,
    list_sort(list(days))[(9 * count(*) + 9) // 10] AS p90_days
FROM (SELECT *, (sold_at - crawled_at)::INT AS days FROM tracked)
WHERE is_sold AND days >= 0 AND brand IS NOT NULL
GROUP BY brand, model
"""

TIME_ON_MARKET_SURVIVAL_SQL = f"""
WITH {TRACKED},
durations AS (
    SELECT brand, is_sold, (if(is_sold, sold_at, {_AS_OF}) - crawled_at)::INT AS days
    FROM tracked
    WHERE brand IS NOT NULL AND days >= 0
),
steps AS (
    SELECT brand, days,
        (SELECT count(*) FROM durations d WHERE d.brand = s.brand AND d.days >= s.days) AS at_risk,
        sold
    FROM (SELECT brand, days, count(*) AS sold FROM durations WHERE is_sold GROUP BY ALL) s
)
SELECT *, product(1 - sold / at_risk) OVER (PARTITION BY brand ORDER BY days) AS survival FROM steps
"""

STOCK_AGEING_SQL = f"""
WITH {CARS},
bands AS (
    SELECT {REGION} AS region,
        CASE
            WHEN {_AS_OF} - crawled_at <= 7 THEN '0-7'
            WHEN {_AS_OF} - crawled_at <= 30 THEN '8-30'
            WHEN {_AS_OF} - crawled_at <= 60 THEN '31-60'
            WHEN {_AS_OF} - crawled_at <= 90 THEN '61-90'
            ELSE '91+'
        END AS band,
        count(*) AS cars, sum(price)::BIGINT AS stock_value
    FROM cars LEFT JOIN branches USING (area)
    WHERE NOT is_sold
    GROUP BY ALL
)
SELECT *, cars / sum(cars) OVER (PARTITION BY region) AS share FROM bands
"""

SELL_THROUGH_CUBE_SQL = f"""
WITH {TRACKED},
recent AS (
    SELECT {REGION} AS r, coalesce(brand, '') AS b, fuel AS f, is_sold
    FROM tracked LEFT JOIN branches USING (area)
    WHERE NOT is_sold OR sold_at BETWEEN {_AS_OF} - 27 AND {_AS_OF}
)
SELECT grouping(r, b, f)::INT AS level,
    coalesce(r, '*') AS region, coalesce(b, '*') AS brand, coalesce(f, '*') AS fuel,
    count(*) FILTER (NOT is_sold) AS available, count(*) FILTER (is_sold) AS sold,
    sold / count(*) AS sell_through, 28 * available / nullif(sold, 0) AS days_of_supply
FROM recent
GROUP BY CUBE (r, b, f)
HAVING count(*) > 0
"""

DEPRECIATION_CURVES_SQL = f"""
WITH {CARS},
years AS (
    SELECT brand, model, year, count(*) AS cars, avg(km) AS mean_km,
        median(price::DOUBLE) AS median_price
    FROM cars
    WHERE is_sold AND brand IS NOT NULL AND year IS NOT NULL
    GROUP BY ALL
)
SELECT *, median_price / nullif(arg_max(median_price, year) OVER (PARTITION BY brand, model), 0)
    AS retention
FROM years
"""

PAYMENT_PLAN_MIX_SQL = f"""
WITH {TRACKED},
plans AS (
    SELECT *, count(DISTINCT id) OVER (PARTITION BY brand, is_sold) AS brand_cars,
        count(*) OVER own > 1 AND monthly_cost = min(monthly_cost) OVER own AS cheapest
    FROM tracked JOIN offers USING (id)
    WHERE brand IS NOT NULL
    WINDOW own AS (PARTITION BY id)
)
SELECT brand, is_sold, pc_type, count(*) AS cars, count(*) / max(brand_cars) AS share,
    avg(monthly_cost) AS mean_monthly_cost, count(*) FILTER (cheapest) AS cheapest_for
FROM plans
GROUP BY ALL
"""

PRICE_OUTLIERS_SQL = f"""
WITH {CARS},
quartiles AS (
    SELECT brand, model, year, count(*) AS peers,
        quantile_cont(price::DOUBLE, 0.25) AS q1, quantile_cont(price::DOUBLE, 0.75) AS q3
    FROM cars
    GROUP BY ALL
)
SELECT id, brand, model, year, price, peers, q1, q3,
    CASE
        WHEN peers < 4 THEN 'unrated'
        WHEN price < q1 - 1.5 * (q3 - q1) THEN 'low'
        WHEN price > q3 + 1.5 * (q3 - q1) THEN 'high'
        ELSE 'normal'
    END AS rating
FROM cars JOIN quartiles USING (brand, model, year)
WHERE NOT is_sold
"""

COMPARABLE_SALES_SQL = f"""
WITH {CARS}
SELECT a.id, row_number() OVER (PARTITION BY a.id ORDER BY abs(a.km::BIGINT - b.km), b.id)::INT
        AS rank,
    a.price, b.id AS sold_id, b.price AS sold_price, abs(a.km::BIGINT - b.km) AS km_gap
FROM cars a JOIN cars b USING (brand, model, year)
WHERE NOT a.is_sold AND b.is_sold
QUALIFY rank <= 5
"""

BEST_VALUE_FRONTIER_SQL = f"""
WITH {CARS},
stock AS (SELECT id, brand, model, price, km FROM cars WHERE NOT is_sold AND brand IS NOT NULL)
SELECT * FROM stock a
WHERE NOT EXISTS (
    FROM stock b
    WHERE b.brand = a.brand AND b.model = a.model AND b.price <= a.price AND b.km <= a.km
        AND (b.price < a.price OR b.km < a.km)
)
"""

PRICE_MILEAGE_FIT_SQL = f"""
WITH {CARS},
sums AS (
    SELECT brand, model, is_sold, count(*) AS cars, sum(km) AS x, sum(price) AS y,
        sum(km::HUGEINT * km) AS xx, sum(km::HUGEINT * price) AS xy,
        sum(price::HUGEINT * price) AS yy
    FROM cars
    WHERE brand IS NOT NULL
    GROUP BY brand, model, is_sold
),
fits AS (
    SELECT *, nullif(cars * xx - x * x, 0) AS spread,
        (y * xx - x * xy) / spread AS a,
        10000 * (cars * xy - x * y) / spread AS b,
        (cars * xy - x * y) ** 2 / spread / nullif(cars * yy - y * y, 0) AS fit
    FROM sums
)
SELECT brand, model, is_sold, cars, if(abs(a) <= 1e-9, 0, a) AS intercept,
    if(abs(b) <= 1e-9, 0, b) AS slope, if(fit <= 1e-9, 0, fit) AS r2
FROM fits
"""

SAME_CAR_CHAINS_SQL = f"""
WITH RECURSIVE {TRACKED},
links AS (
    SELECT a.id AS here, b.id AS there
    FROM tracked a JOIN tracked b USING (name, model_year, fuel)
    WHERE name <> '' AND a.is_sold AND b.crawled_at - a.sold_at BETWEEN 0 AND 14
        AND b.km::BIGINT - a.km BETWEEN 0 AND 500
),
both_ways AS (SELECT here, there FROM links UNION SELECT there, here FROM links),
reached(id, here) AS (
    SELECT id, id FROM tracked
    UNION
    SELECT id, there FROM reached JOIN both_ways USING (here)
)
SELECT reached.id, min(here) AS chain_id, count(*) AS chain_size,
    count(*) FILTER (is_sold) AS chain_sales
FROM reached JOIN tracked ON tracked.id = here
GROUP BY reached.id
"""
