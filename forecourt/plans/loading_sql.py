"""DuckDB reference queries for the ``loading`` jobs, computing each id's state after every run."""

from forecourt.plans.common_sql import ATTRIBUTES, BRAND, VERDICTS
from forecourt.settings import DEFAULT_PAST_DATE

_STORED_OPENING = """
old_vehicles AS (FROM vehicles), old_offers AS (FROM offers), old_status AS (FROM sale_status)"""

_EMPTY_OPENING = """
old_vehicles AS (FROM vehicles LIMIT 0),
old_offers AS (FROM offers LIMIT 0),
old_status AS (FROM sale_status LIMIT 0)"""

_SAFE_RUNS = "SELECT run_seq, as_of FROM verdicts WHERE verdict = 'accepted'"

_MERGES = f"""
merged AS (FROM staged SEMI JOIN accepted USING (run_seq)),
seen AS (
    SELECT id, run_seq, min(crawled_at) AS seen_on, count(DISTINCT pc_type) AS plan_count
    FROM merged GROUP BY id, run_seq
),
ids AS (
    SELECT id FROM old_status UNION SELECT id FROM old_vehicles
    UNION SELECT id FROM old_offers UNION SELECT id FROM seen
),
moves AS (
    SELECT id, run_seq, as_of, seen_on, plan_count, old_status.* EXCLUDE (id),
        seen_on IS NOT NULL AS shown,
        count(seen_on) OVER w AS times_shown,
        coalesce(lag(seen_on IS NOT NULL) OVER w, NOT is_sold, false) AS was_on_sale,
        CASE
            WHEN shown AND times_shown = 1 AND is_sold IS NULL THEN 'new'
            WHEN shown AND NOT was_on_sale THEN 'relisted'
            WHEN was_on_sale AND NOT shown THEN 'sold'
        END AS event
    FROM (FROM ids, accepted) LEFT JOIN seen USING (id, run_seq) LEFT JOIN old_status USING (id)
    WINDOW w AS (PARTITION BY id ORDER BY run_seq)
),
after_run AS (
    SELECT id, run_seq, as_of, event,
        coalesce(
            last_value(CASE event WHEN 'new' THEN seen_on WHEN 'relisted' THEN as_of END
                IGNORE NULLS) OVER w,
            m.crawled_at
        ) AS crawled_at,
        CASE WHEN times_shown > 0 OR m.is_sold IS NOT NULL THEN NOT shown END AS is_sold,
        CASE
            WHEN count(event) OVER w = 0 THEN m.sold_at
            WHEN NOT shown THEN last_value(if(event = 'sold', as_of, NULL) IGNORE NULLS) OVER w
        END AS sold_at,
        times_shown > 0 OR id IN (SELECT id FROM old_vehicles) AS has_vehicle,
        coalesce(last_value(plan_count IGNORE NULLS) OVER w, old_plans, 0) AS offer_count
    FROM moves m LEFT JOIN (SELECT id, count(*) AS old_plans FROM old_offers GROUP BY id) USING (id)
    WINDOW w AS (PARTITION BY id ORDER BY run_seq)
),
latest AS (FROM merged QUALIFY run_seq = max(run_seq) OVER (PARTITION BY id)),
final_state AS (
    SELECT id, pc_type, {ATTRIBUTES}, monthly_cost, price, crawled_at, is_sold, sold_at
    FROM (SELECT id, {ATTRIBUTES} FROM latest UNION FROM old_vehicles ANTI JOIN latest USING (id))
    JOIN (
        SELECT id, pc_type, monthly_cost, price FROM latest
        UNION FROM old_offers ANTI JOIN latest USING (id)
    ) USING (id)
    JOIN (
        SELECT id, crawled_at, is_sold, sold_at FROM after_run
        WHERE is_sold IS NOT NULL AND run_seq = (SELECT max(run_seq) FROM accepted)
        UNION ALL FROM old_status WHERE NOT EXISTS (FROM accepted)
    ) USING (id)
)"""

_REPLAY = f"{VERDICTS}, accepted AS ({_SAFE_RUNS}), {_MERGES}"

LOADED = f"{_STORED_OPENING}, {_REPLAY}"

LOAD_SNAPSHOTS_SQL = f"WITH {LOADED} SELECT * FROM final_state"

LOAD_WITNESSED_SNAPSHOTS_SQL = f"""
WITH {_STORED_OPENING}, {VERDICTS},
sighted AS (
    SELECT DISTINCT id, run_seq, 1 AS here FROM clean JOIN crawl_runs USING (run_seq) WHERE complete
),
around AS (
    SELECT run_seq, here IS NULL AS absent,
        count(here) OVER (w ROWS BETWEEN 2 PRECEDING AND 1 PRECEDING) > 0 AS earlier,
        count(here) OVER (w ROWS BETWEEN 1 FOLLOWING AND 2 FOLLOWING) > 0 AS later
    FROM (FROM (SELECT DISTINCT id FROM sighted), (SELECT DISTINCT run_seq FROM sighted))
    LEFT JOIN sighted USING (id, run_seq)
    WINDOW w AS (PARTITION BY id ORDER BY run_seq)
),
evidence AS (
    SELECT run_seq, lead(run_seq, 2) OVER (ORDER BY run_seq) IS NULL AS too_new,
        count(*) FILTER (earlier) AS n, count(*) FILTER (earlier AND later) AS m,
        count(*) FILTER (earlier AND absent) > 0.05 * n + 1.96 * sqrt(0.05 * 0.95 * n) AS doubtful,
        count(*) FILTER (earlier AND absent AND later) > 0.05 * m + 1.96 * sqrt(0.05 * 0.95 * m)
            AS missed_many
    FROM around GROUP BY run_seq
),
accepted AS (
    {_SAFE_RUNS}
    AND run_seq < ALL (SELECT run_seq FROM evidence WHERE doubtful AND too_new)
    AND run_seq NOT IN (SELECT run_seq FROM evidence WHERE doubtful AND missed_many)
), {_MERGES}
SELECT * FROM final_state
"""

STATE_ON_DAY_SQL = f"""
WITH {_STORED_OPENING}, {VERDICTS},
safe AS ({_SAFE_RUNS}),
accepted AS (
    FROM safe WHERE run_seq <= (SELECT max(run_seq) FROM safe WHERE as_of <= '{DEFAULT_PAST_DATE}')
), {_MERGES}
SELECT * FROM final_state
"""

REBUILD_STATE_FROM_ARCHIVE_SQL = (
    f"WITH {_EMPTY_OPENING}, {_REPLAY} SELECT * FROM final_state"
)

TOP_BRANDS_FROM_HISTORY_SQL = f"""
WITH {_EMPTY_OPENING}, {_REPLAY}
SELECT brand, count(*) AS cnt, row_number() OVER (ORDER BY count(*) DESC, brand)::INT AS rank
FROM (SELECT DISTINCT price, {ATTRIBUTES}, {BRAND} AS brand FROM final_state WHERE is_sold)
WHERE brand IS NOT NULL
GROUP BY brand
QUALIFY rank <= 10
"""

LOAD_LEDGER_SQL = f"""
WITH {LOADED}
SELECT run_seq, as_of,
    count(*) FILTER (event = 'new') AS new_ids,
    count(*) FILTER (event = 'sold') AS sold_ids,
    count(*) FILTER (event = 'relisted') AS relisted_ids,
    count(*) FILTER (has_vehicle) AS vehicle_rows,
    sum(offer_count)::BIGINT AS offer_rows,
    count(is_sold) AS status_rows
FROM after_run
GROUP BY run_seq, as_of
"""

OVERVIEW_AFTER_EACH_LOAD_SQL = f"""
WITH {LOADED}
SELECT run_seq, as_of,
    count(*) FILTER (has_vehicle AND NOT is_sold) AS available,
    count(*) FILTER (crawled_at = as_of) AS new_today,
    count(*) FILTER (is_sold) AS sold_total,
    count(*) FILTER (is_sold AND sold_at = as_of) AS sold_today,
    count(*) FILTER (is_sold AND sold_at = as_of - 1) AS sold_yesterday,
    count(*) FILTER (has_vehicle AND is_sold AND yearweek(sold_at) = yearweek(as_of))
        AS sold_this_week,
    count(*) FILTER (has_vehicle AND is_sold AND yearweek(sold_at) = yearweek(as_of - 7))
        AS sold_last_week
FROM after_run
GROUP BY run_seq, as_of
"""
