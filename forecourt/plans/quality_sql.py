"""DuckDB reference queries for the ``quality`` jobs."""

from forecourt.plans.common_sql import BRAND, CLEAN, PLANS, VERDICTS
from forecourt.schemas import LISTING_COLUMNS

_NULL_COUNTS = ", ".join(
    f"count(*) - count({name}) AS null_{name}" for name in LISTING_COLUMNS
)
_ANY_NULL = " OR ".join(f"{name} IS NULL" for name in LISTING_COLUMNS)

SNAPSHOT_QUALITY_REPORT_SQL = f"""
SELECT run_seq, sum(copies)::BIGINT AS rows_in, sum(copies - 1)::BIGINT AS duplicates,
    {_NULL_COUNTS},
    count(*) FILTER ({_ANY_NULL}) AS rows_with_nulls,
    count(*) FILTER (NOT ({_ANY_NULL})) AS rows_out
FROM (SELECT *, count(*) AS copies FROM listings GROUP BY ALL)
GROUP BY run_seq
"""

CLEAN_LISTINGS_SQL = f"WITH {CLEAN} SELECT * FROM clean"

STAGE_PAYMENT_PLANS_SQL = f"WITH {PLANS} SELECT * FROM staged"

PLAN_REJECTS_SQL = f"""
WITH {PLANS}
SELECT run_seq, id, plan_pos, plan_text, reason FROM plans WHERE reason IS NOT NULL
"""

KEY_CONFLICTS_SQL = f"WITH {PLANS} SELECT * FROM conflicts"

RUN_LOAD_GATE_SQL = f"WITH {VERDICTS} SELECT * FROM verdicts"

RUN_VOLUME_ANOMALIES_SQL = f"""
WITH {CLEAN},
volumes AS (
    SELECT run_seq, count(DISTINCT id) AS cars
    FROM crawl_runs LEFT JOIN clean USING (run_seq)
    WHERE complete
    GROUP BY run_seq
)
SELECT run_seq, cars,
    median(cars::DOUBLE) OVER (ORDER BY run_seq ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING)
        AS baseline,
    coalesce(5 * cars < 4 * baseline, false) AS suspect
FROM volumes
"""

STATE_INTEGRITY_REPORT_SQL = f"""
WITH ids AS (SELECT id FROM vehicles UNION SELECT id FROM offers UNION SELECT id FROM sale_status)
SELECT id, 'no_vehicle' AS problem FROM ids ANTI JOIN vehicles USING (id)
UNION ALL SELECT id, 'no_offer' FROM ids ANTI JOIN offers USING (id)
UNION ALL SELECT id, 'no_status' FROM ids ANTI JOIN sale_status USING (id)
UNION ALL SELECT id, 'several_prices' FROM offers GROUP BY id HAVING count(DISTINCT price) > 1
UNION ALL SELECT id, 'blank_name' FROM vehicles WHERE {BRAND} IS NULL
UNION ALL SELECT id, 'sold_at_mismatch' FROM sale_status WHERE is_sold = (sold_at IS NULL)
UNION ALL SELECT id, 'sold_before_listed' FROM sale_status WHERE sold_at < crawled_at
"""

ESTIMATE_CRAWL_MISSES_SQL = f"""
WITH {CLEAN},
shown AS (
    SELECT DISTINCT id, run_seq, dense_rank() OVER (ORDER BY run_seq) AS step
    FROM clean JOIN crawl_runs USING (run_seq)
    WHERE complete
),
witnessed AS (
    SELECT a.id, a.step + 1 AS step FROM shown a JOIN shown b ON a.id = b.id AND b.step = a.step + 2
),
counts AS (
    SELECT max(run_seq) AS run_seq, count(shown.id) AS cars, count(witnessed.id) AS witnesses,
        count(*) FILTER (shown.id IS NULL) AS missed
    FROM shown FULL JOIN witnessed USING (id, step)
    GROUP BY step
),
rates AS (
    SELECT *, nullif(witnesses, 0) AS n, missed / n AS p, 1.96::DOUBLE AS z,
        (p + z * z / (2 * n)) / (1 + z * z / n) AS centre,
        z * sqrt(p * (1 - p) / n + z * z / (4 * n * n)) / (1 + z * z / n) AS margin
    FROM counts
)
SELECT run_seq, cars, witnesses, missed, p AS miss_rate, if(p = 0, 0, centre - margin) AS miss_low,
    centre + margin AS miss_high,
    cars * witnesses / nullif(witnesses - missed, 0) AS estimated_stock,
    coalesce(miss_low > 0.05, false) AS suspect
FROM rates
"""
