"""DuckDB reference queries for the exact ``history`` jobs, using one row per id and run."""

from forecourt.plans.common_sql import ATTRIBUTES, BRAND, CLEAN, PLANS, REGION, RUN_TIME

_COUNTED = f"""{CLEAN},
runs AS (
    SELECT run_seq, {RUN_TIME}::DATE AS day, row_number() OVER (ORDER BY run_seq) AS step
    FROM crawl_runs SEMI JOIN clean USING (run_seq)
    WHERE complete
),
counted AS (FROM clean JOIN runs USING (run_seq)),
seen AS (
    SELECT id, run_seq, day, step, min(price) AS price, min(name) AS name, min(area) AS area,
        step - row_number() OVER (PARTITION BY id ORDER BY step) AS spell
    FROM counted
    GROUP BY id, run_seq, day, step
)"""

SNAPSHOT_CHANGE_FEED_SQL = f"""
WITH {_COUNTED},
contents AS (
    SELECT id, step, min(price) AS price,
        list_sort(list(DISTINCT (price, pc_type, {ATTRIBUTES}))) AS content
    FROM counted
    GROUP BY id, step
)
SELECT runs.run_seq, id, earlier.run_seq AS prev_run_seq,
    CASE WHEN o.price IS NULL THEN 'added' WHEN n.price IS NULL THEN 'removed' ELSE 'changed' END
        AS change,
    o.price AS old_price, n.price AS new_price
FROM contents n
FULL JOIN (SELECT * REPLACE (step + 1 AS step) FROM contents) o USING (id, step)
JOIN runs USING (step)
JOIN runs earlier ON earlier.step = runs.step - 1
WHERE n.content IS DISTINCT FROM o.content
"""

LISTING_SPELLS_SQL = f"""
WITH {_COUNTED},
spells AS (
    SELECT id, row_number() OVER (PARTITION BY id ORDER BY spell)::INT AS spell_no,
        min(run_seq) AS first_run, max(run_seq) AS last_run, count(*) AS runs,
        arg_min(day, step) AS listed_on, max(step) + 1 AS step,
        arg_min(price, step) AS first_price, arg_max(price, step) AS last_price
    FROM seen
    GROUP BY id, spell
)
SELECT id, spell_no, first_run, last_run, spells.runs, listed_on, day AS sold_on,
    first_price, last_price
FROM spells LEFT JOIN runs USING (step)
"""

VEHICLE_VERSIONS_SQL = f"""
WITH {_COUNTED},
chosen AS (
    FROM counted QUALIFY row_number() OVER (PARTITION BY id, run_seq ORDER BY {ATTRIBUTES}) = 1
),
starts AS (
    FROM chosen
    QUALIFY ({ATTRIBUTES})
        IS DISTINCT FROM lag(({ATTRIBUTES})) OVER (PARTITION BY id ORDER BY run_seq)
)
SELECT id, (row_number() OVER w)::INT AS version, {ATTRIBUTES},
    run_seq AS from_run, lead(run_seq) OVER w AS to_run
FROM starts
WINDOW w AS (PARTITION BY id ORDER BY run_seq)
"""

OFFER_CHANGES_SQL = f"""
WITH {PLANS},
chosen AS (
    SELECT id, run_seq, pc_type, price, monthly_cost,
        dense_rank() OVER (PARTITION BY id ORDER BY run_seq) AS nth
    FROM staged JOIN crawl_runs USING (run_seq)
    WHERE complete
    QUALIFY row_number() OVER (PARTITION BY id, run_seq, pc_type ORDER BY price, monthly_cost) = 1
)
SELECT shown.run_seq, id, pc_type,
    CASE WHEN o.price IS NULL THEN 'added' WHEN n.price IS NULL THEN 'dropped' ELSE 'repriced' END
        AS change,
    o.price AS old_price, n.price AS new_price,
    o.monthly_cost AS old_cost, n.monthly_cost AS new_cost
FROM chosen n
FULL JOIN (SELECT * REPLACE (nth + 1 AS nth) FROM chosen) o USING (id, nth, pc_type)
JOIN (SELECT DISTINCT id, nth, run_seq FROM chosen WHERE nth > 1) shown USING (id, nth)
WHERE n.price IS DISTINCT FROM o.price OR n.monthly_cost <> o.monthly_cost
"""

REAPPEARING_IDS_SQL = f"""
WITH {_COUNTED},
chosen AS (
    FROM counted
    QUALIFY row_number() OVER (PARTITION BY id, run_seq ORDER BY name, model_year, fuel, km) = 1
)
SELECT id, run_seq, lag(run_seq) OVER w AS last_seen_run,
    step - lag(step) OVER w - 1 AS runs_absent,
    CASE
        WHEN (name, model_year, fuel) <> lag((name, model_year, fuel)) OVER w THEN 'reused'
        WHEN runs_absent = 1 THEN 'missed'
        ELSE 'relisted'
    END AS kind,
    km::BIGINT - lag(km) OVER w AS km_change
FROM chosen
WINDOW w AS (PARTITION BY id ORDER BY run_seq)
QUALIFY runs_absent > 0
"""

SALES_RESTATEMENTS_SQL = f"""
WITH {_COUNTED},
sales AS (
    SELECT max(step) + 1 AS step, spell < max(spell) OVER (PARTITION BY id) AS returned
    FROM seen
    GROUP BY id, spell
)
SELECT day, count(returned) AS reported, count(*) FILTER (returned) AS withdrawn,
    reported - withdrawn AS standing, withdrawn / nullif(reported, 0) AS withdrawn_share
FROM runs LEFT JOIN sales USING (step)
GROUP BY day
"""

BRANCH_TRANSFERS_SQL = f"""
WITH {_COUNTED},
located AS (SELECT id, step, area, {REGION} AS region FROM seen LEFT JOIN branches USING (area))
SELECT a.area AS from_area, b.area AS to_area, a.region AS from_region, b.region AS to_region,
    count(*) AS moves, count(DISTINCT a.id) AS cars
FROM located a JOIN located b ON a.id = b.id AND a.step + 1 = b.step AND a.area <> b.area
GROUP BY ALL
"""

MARKDOWNS_BEFORE_SALE_SQL = f"""
WITH {_COUNTED},
final_spell AS (
    SELECT *, price < lag(price) OVER (PARTITION BY id, spell ORDER BY step) AS cut
    FROM seen
    QUALIFY spell = max(spell) OVER (PARTITION BY id)
),
sold_cars AS (
    SELECT arg_max(name, step) AS name, count(*) FILTER (cut) AS own_cuts,
        arg_min(price, step) AS first_price, arg_max(price, step) AS last_price
    FROM final_spell
    GROUP BY id
    HAVING max(step) < (SELECT max(step) FROM runs)
)
SELECT {BRAND} AS brand, count(*) AS sold, count(*) FILTER (own_cuts > 0) AS with_cut,
    sum(own_cuts)::BIGINT AS cuts, sum(first_price)::BIGINT AS first_value,
    sum(last_price)::BIGINT AS last_value,
    sum(first_price - last_price) / nullif(sum(first_price), 0) AS discount
FROM sold_cars
WHERE brand IS NOT NULL
GROUP BY brand
"""

DAILY_CLOSING_STOCK_SQL = f"""
WITH {_COUNTED},
days AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM runs),
grid AS (
    SELECT day, region, (SELECT max(run_seq) FROM runs WHERE runs.day <= days.day) AS closing_run
    FROM days, map_regions
),
stock AS (
    SELECT run_seq AS closing_run, {REGION} AS region, price
    FROM counted LEFT JOIN branches USING (area)
    QUALIFY row_number() OVER (PARTITION BY id, run_seq ORDER BY price, area) = 1
)
SELECT day, region, closing_run, count(price) AS cars,
    coalesce(sum(price), 0)::BIGINT AS stock_value
FROM grid LEFT JOIN stock USING (closing_run, region)
GROUP BY ALL
"""

MATCHED_PRICE_INDEX_SQL = f"""
WITH {_COUNTED},
closes AS (
    SELECT max(run_seq) AS run_seq, row_number() OVER (ORDER BY day) AS nth FROM runs GROUP BY day
),
prices AS (
    SELECT id, name, {BRAND} AS brand, day, nth, min(price) AS lowest
    FROM counted JOIN closes USING (run_seq)
    GROUP BY ALL
    HAVING lowest > 0
),
links AS (
    SELECT b.brand, b.day, count(*) AS matched, geomean(b.lowest / a.lowest) AS link
    FROM prices a JOIN prices b ON a.id = b.id AND a.name = b.name AND a.nth + 1 = b.nth
    WHERE b.brand IS NOT NULL
    GROUP BY b.brand, b.day
)
SELECT *, 100 * product(link) OVER (PARTITION BY brand ORDER BY day) AS price_index FROM links
"""

CONFIRMED_SALES_SQL = f"""
WITH {_COUNTED},
described AS (
    SELECT id, step, spell, min({{name: c.name, model_year: model_year, fuel: fuel, km: km}}) AS car
    FROM counted c JOIN seen USING (id, step) GROUP BY id, step, spell
),
shown AS (
    SELECT id, min(step) AS step, max(step) + 1 AS until, arg_min(car, step) AS first_car,
        arg_max(car, step) AS last_car
    FROM described GROUP BY id, spell
),
opening AS (
    SELECT *, {{name: name, model_year: model_year, fuel: fuel, km: km}} AS car
    FROM vehicles JOIN sale_status USING (id)
),
spells AS (
    SELECT coalesce(o.id, s.id) AS id, if(o.id IS NULL, s.step, 0) AS step,
        coalesce(o.car, first_car) AS first_car, coalesce(last_car, o.car) AS last_car,
        coalesce(o.crawled_at, began.day) AS listed_on, if(o.is_sold, o.sold_at, ended.day) AS day
    FROM opening o
    FULL JOIN shown s ON s.id = o.id AND s.step = if(o.is_sold, 0, 1)
    LEFT JOIN runs began ON began.step = s.step
    LEFT JOIN runs ended ON ended.step = coalesce(s.until, 1)
),
starts AS (SELECT id, listed_on, unnest(first_car) FROM spells),
sales AS (
    SELECT id, day, unnest(last_car), lead(first_car) OVER (PARTITION BY id ORDER BY step) AS later
    FROM spells
),
kinds AS (
    SELECT day, coalesce({BRAND}, '') AS brand,
        CASE
            WHEN later.name = name AND later.model_year = model_year AND later.fuel = fuel
                THEN 'returned'
            WHEN name <> '' AND EXISTS (
                FROM starts n
                WHERE n.name = s.name AND n.model_year = s.model_year AND n.fuel = s.fuel
                    AND n.id <> s.id AND n.listed_on - s.day BETWEEN 0 AND 14
                    AND n.km::BIGINT - s.km BETWEEN 0 AND 500
            ) THEN 'renumbered'
            ELSE 'confirmed'
        END AS kind
    FROM sales s WHERE day IS NOT NULL
)
SELECT day, brand, count(*) AS reported, count(*) FILTER (kind = 'returned') AS returned,
    count(*) FILTER (kind = 'renumbered') AS renumbered,
    count(*) FILTER (kind = 'confirmed') AS confirmed
FROM kinds GROUP BY day, brand
"""
