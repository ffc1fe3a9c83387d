"""SQL fragments shared by the ``*_sql`` modules.

Each of those modules is a reference implementation of the corresponding jobs, in plain DuckDB SQL
over the input tables. The SQL favors clarity over speed. No job runs it; the tests use it to verify
job output.
"""

_WHITESPACE = r"\t-\r\x{85}\p{Z}"
_WORDS = f"regexp_extract_all(name, '[^{_WHITESPACE}]+')"

BRAND = f"{_WORDS}[1]"
MODEL = f"coalesce(array_to_string({_WORDS}[2:5], ' '), '')"
REGION = "coalesce(branches.region, '경기')"
RUN_TIME = "(make_timestamp(epoch_us(run_ts)) + INTERVAL 9 HOUR)"
ATTRIBUTES = "name, model_year, km, fuel, area, url"

LISTING_VIEW = f"""
listing_view AS (
    SELECT DISTINCT name, price, model_year, km, fuel, area, url, is_sold,
        {BRAND} AS brand, {MODEL} AS model
    FROM vehicles JOIN offers USING (id) JOIN sale_status USING (id)
)"""

TRACKED = f"""
tracked AS (
    SELECT *, {BRAND} AS brand, {MODEL} AS model,
        CASE WHEN regexp_matches(model_year, '^[0-9]{{4}}') THEN model_year[:4]::INT END AS year
    FROM vehicles JOIN sale_status USING (id)
)"""

CARS = f"""{TRACKED},
cars AS (
    SELECT * FROM tracked JOIN (SELECT id, min(price) AS price FROM offers GROUP BY id) USING (id)
)"""

CLEAN = """
clean AS (SELECT DISTINCT * FROM listings WHERE COLUMNS(*) IS NOT NULL)"""

PLANS = f"""{CLEAN},
plan_texts AS (
    SELECT *, unnest(string_split(pc_type, ' | ')) AS plan_text,
        generate_subscripts(string_split(pc_type, ' | '), 1)::INT AS plan_pos
    FROM clean
),
plans AS (
    SELECT *, string_split(replace(plan_text, '만원', ''), ' 월 ') AS pieces,
        CASE
            WHEN len(pieces) <> 2 THEN 'separator'
            WHEN NOT regexp_full_match(pieces[2], '[{_WHITESPACE}]*[0-9]{{1,9}}[{_WHITESPACE}]*') THEN 'cost'
        END AS reason
    FROM plan_texts
),
staged AS (
    SELECT id, name, price, pieces[1] AS pc_type, model_year, km, fuel, area, url, crawled_at,
        TRY_CAST(regexp_extract(pieces[2], '[0-9]+') AS INT) AS monthly_cost, run_seq
    FROM plans
    WHERE reason IS NULL
),
conflicts AS (
    SELECT run_seq, 'vehicles' AS target, id, '' AS pc_type,
        count(DISTINCT ({ATTRIBUTES})) AS variants
    FROM staged GROUP BY run_seq, id HAVING variants > 1
    UNION ALL
    SELECT run_seq, 'offers', id, pc_type, count(DISTINCT (monthly_cost, price)) AS variants
    FROM staged GROUP BY run_seq, id, pc_type HAVING variants > 1
)"""

VERDICTS = f"""{PLANS},
verdicts AS (
    SELECT run_seq, {RUN_TIME}::DATE AS as_of, coalesce(n, 0) AS clean_rows,
        CASE
            WHEN run_ts IS NULL THEN 'unlogged'
            WHEN complete IS NOT TRUE THEN 'incomplete'
            WHEN n IS NULL THEN 'empty'
            WHEN run_seq IN (SELECT run_seq FROM plans WHERE reason IS NOT NULL) THEN 'bad_plan'
            WHEN run_seq IN (SELECT run_seq FROM conflicts) THEN 'conflict'
            ELSE 'accepted'
        END AS verdict
    FROM (SELECT run_seq FROM listings UNION SELECT run_seq FROM crawl_runs)
    LEFT JOIN crawl_runs USING (run_seq)
    LEFT JOIN (SELECT run_seq, count(*) AS n FROM clean GROUP BY run_seq) USING (run_seq)
)"""
