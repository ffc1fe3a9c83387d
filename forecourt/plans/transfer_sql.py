"""DuckDB SQL equivalents of the ``transfer`` jobs that read the input tables."""

from forecourt.plans.common_sql import ATTRIBUTES, CLEAN, RUN_TIME
from forecourt.plans.loading_sql import LOADED

ARCHIVE_SNAPSHOTS_SQL = f"""
WITH {CLEAN},
hours AS (
    SELECT strftime({RUN_TIME}, '%Y%m%d%H') AS run_hour, max(run_seq) AS run_seq
    FROM crawl_runs SEMI JOIN clean USING (run_seq)
    WHERE complete
    GROUP BY run_hour
)
SELECT run_hour, clean.* EXCLUDE (run_seq) FROM hours JOIN clean USING (run_seq)
"""

DATABASE_BULK_APPEND_SQL = "SELECT * FROM staged_plans"


def _change_type_sql(table: str, key: str, value_columns: str) -> str:
    def build_exists(columns: str) -> str:
        conditions = (
            f"was.{name} IS NOT DISTINCT FROM now.{name}"
            for name in columns.split(", ")
        )
        return f"EXISTS (FROM {table} was WHERE {' AND '.join(conditions)})"

    is_unchanged = build_exists(f"{key}, {value_columns}")
    return f"CASE WHEN {is_unchanged} THEN 'kept' WHEN {build_exists(key)} THEN 'updated' ELSE 'inserted' END"


SYNC_STATE_TO_DATABASE_SQL = f"""
WITH {LOADED}
SELECT now.*,
    {_change_type_sql("vehicles", "id", ATTRIBUTES)} AS vehicle_change,
    {_change_type_sql("offers", "id, pc_type", "monthly_cost, price")} AS offer_change,
    {_change_type_sql("sale_status", "id", "crawled_at, is_sold, sold_at")} AS status_change
FROM final_state now
"""
