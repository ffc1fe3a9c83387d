"""DuckDB reference queries for the ``merging`` jobs, using the default merge date."""

from forecourt.plans.common_sql import ATTRIBUTES
from forecourt.settings import DEFAULT_MERGE_DATE

_AS_OF = f"DATE '{DEFAULT_MERGE_DATE}'"
_VEHICLES_AGREE = f"""
NOT EXISTS (SELECT 1 FROM staged_plans GROUP BY id HAVING count(DISTINCT ({ATTRIBUTES})) > 1)"""
_OFFERS_AGREE = """
NOT EXISTS (
    SELECT 1 FROM staged_plans GROUP BY id, pc_type HAVING count(DISTINCT (monthly_cost, price)) > 1
)"""

_NEXT_VEHICLES = f"""
staged_vehicles AS (SELECT DISTINCT id, {ATTRIBUTES} FROM staged),
next_vehicles AS (
    SELECT *, 'inserted' AS action FROM staged_vehicles ANTI JOIN vehicles USING (id)
    UNION ALL
    SELECT *, 'updated'
    FROM (FROM staged_vehicles EXCEPT FROM vehicles) SEMI JOIN vehicles USING (id)
    UNION ALL SELECT *, 'unchanged' FROM (FROM staged_vehicles INTERSECT FROM vehicles)
    UNION ALL SELECT *, 'unchanged' FROM vehicles ANTI JOIN staged USING (id)
)"""

_NEXT_OFFERS = """
next_offers AS (
    SELECT id, pc_type, coalesce(n.monthly_cost, o.monthly_cost) AS monthly_cost,
        coalesce(n.price, o.price) AS price,
        CASE
            WHEN o.price IS NULL THEN 'inserted'
            WHEN n.price <> o.price OR n.monthly_cost <> o.monthly_cost THEN 'updated'
            WHEN n.price IS NULL AND id IN (SELECT id FROM staged) THEN 'deleted'
            ELSE 'unchanged'
        END AS action
    FROM offers o
    FULL JOIN (SELECT DISTINCT id, pc_type, monthly_cost, price FROM staged) n USING (id, pc_type)
)"""

_NEXT_STATUS = f"""
transitions AS (
    SELECT id, coalesce(crawled_at, first_seen) AS listed_at, sold_at AS was_sold_at,
        CASE
            WHEN is_sold IS NULL THEN 'new'
            WHEN is_sold AND first_seen IS NULL THEN 'still_sold'
            WHEN is_sold THEN 'relisted'
            WHEN first_seen IS NULL AND EXISTS (FROM staged) THEN 'sold'
            ELSE 'still_listed'
        END AS transition
    FROM sale_status
    FULL JOIN (SELECT id, min(crawled_at) AS first_seen FROM staged GROUP BY id) USING (id)
),
next_status AS (
    SELECT id, if(transition = 'relisted', {_AS_OF}, listed_at) AS crawled_at,
        transition IN ('sold', 'still_sold') AS is_sold,
        CASE transition WHEN 'sold' THEN {_AS_OF} WHEN 'relisted' THEN NULL ELSE was_sold_at END
            AS sold_at,
        transition
    FROM transitions
)"""

UPSERT_VEHICLES_SQL = f"""
WITH staged AS (FROM staged_plans WHERE {_VEHICLES_AGREE}), {_NEXT_VEHICLES}
SELECT * FROM next_vehicles
"""

MERGE_OFFERS_SQL = f"""
WITH staged AS (FROM staged_plans WHERE {_OFFERS_AGREE}), {_NEXT_OFFERS}
SELECT * FROM next_offers
"""

UPDATE_SALE_STATUS_SQL = f"""
WITH staged AS (FROM staged_plans), {_NEXT_STATUS}
SELECT * FROM next_status
"""

MERGE_STAGED_SNAPSHOT_SQL = f"""
WITH staged AS (FROM staged_plans WHERE {_VEHICLES_AGREE} AND {_OFFERS_AGREE}),
{_NEXT_VEHICLES}, {_NEXT_OFFERS}, {_NEXT_STATUS}
SELECT id, pc_type, {ATTRIBUTES}, monthly_cost, price, crawled_at, is_sold, sold_at
FROM next_vehicles JOIN next_offers USING (id) JOIN next_status USING (id)
WHERE next_offers.action <> 'deleted'
"""
