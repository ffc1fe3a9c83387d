"""DuckDB SQL for the expected output of the ``runs`` streams once all manifests have arrived."""

from forecourt.plans.common_sql import ATTRIBUTES, BRAND, REGION
from forecourt.plans.loading_sql import LOAD_SNAPSHOTS_SQL, LOADED

STREAM_INGEST_RUNS_SQL = LOAD_SNAPSHOTS_SQL

STREAM_SALE_EVENTS_SQL = f"""
WITH {LOADED}
SELECT run_seq, id, event, as_of AS day FROM after_run WHERE event IS NOT NULL
"""

STREAM_DASHBOARD_COUNTS_SQL = f"""
WITH {LOADED},
steps AS (SELECT *, row_number() OVER (ORDER BY run_seq) AS step FROM accepted),
standings AS (
    SELECT step, id, crawled_at, is_sold, sold_at, has_vehicle,
        max(if(is_sold, 0, step)) OVER (PARTITION BY id ORDER BY step) AS last_shown
    FROM after_run JOIN steps USING (run_seq)
    WHERE is_sold IS NOT NULL
    UNION ALL SELECT 0, *, id IN (SELECT id FROM vehicles), 0 FROM sale_status
),
descriptions AS (
    SELECT 0 AS last_shown, id, {ATTRIBUTES}, price FROM vehicles LEFT JOIN offers USING (id)
    UNION SELECT step, id, {ATTRIBUTES}, price FROM merged JOIN steps USING (run_seq)
),
sides AS (
    SELECT run_seq, as_of, back = 0 AS afterwards, standings.*
    FROM (FROM steps, (VALUES (0), (1)) AS backs(back)) AS runs
    JOIN standings ON standings.step = runs.step - back
),
counted AS (
    SELECT run_seq, afterwards, 'main' AS section, item, n
    FROM (
        SELECT run_seq, afterwards,
            count(*) FILTER (has_vehicle AND NOT is_sold) AS available,
            count(*) FILTER (crawled_at = as_of) AS new_today,
            count(*) FILTER (is_sold) AS sold_total,
            count(*) FILTER (is_sold AND sold_at = as_of) AS sold_today,
            count(*) FILTER (is_sold AND sold_at = as_of - 1) AS sold_yesterday,
            count(*) FILTER (has_vehicle AND is_sold AND yearweek(sold_at) = yearweek(as_of))
                AS sold_this_week,
            count(*) FILTER (has_vehicle AND is_sold AND yearweek(sold_at) = yearweek(as_of - 7))
                AS sold_last_week
        FROM sides
        GROUP BY run_seq, afterwards
    ) UNPIVOT (n FOR item IN (
        available, new_today, sold_total, sold_today, sold_yesterday, sold_this_week, sold_last_week
    ))
    UNION ALL SELECT run_seq, true, 'region', region, 0 FROM steps, map_regions
    UNION ALL
    SELECT run_seq, afterwards, 'region', {REGION} AS item, count(DISTINCT id)
    FROM sides JOIN descriptions USING (id, last_shown) LEFT JOIN branches USING (area)
    WHERE NOT is_sold AND {REGION} IN (SELECT region FROM map_regions)
    GROUP BY ALL
    UNION ALL
    SELECT run_seq, afterwards, 'brand', brand, count(DISTINCT listing)
    FROM sides JOIN (
        SELECT *, {BRAND} AS brand, dense_rank() OVER (ORDER BY {ATTRIBUTES}, price) AS listing
        FROM descriptions
    ) USING (id, last_shown)
    WHERE is_sold AND price IS NOT NULL AND brand IS NOT NULL
    GROUP BY ALL
)
SELECT run_seq, section, item, sum(if(afterwards, n, 0))::BIGINT AS cnt,
    sum(if(afterwards, n, -n))::BIGINT AS change
FROM counted
GROUP BY run_seq, section, item
"""
