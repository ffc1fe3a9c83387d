"""DuckDB reference queries for the ``naming`` jobs, cross joining words with catalog terms."""


def _tokenize_sql(column: str) -> str:
    return rf"regexp_extract_all(lower(nfc_normalize({column})), '[^\t-\r\x{{85}}\p{{Z}}]+')"


_MATCHES = f"""
entries AS (
    SELECT DISTINCT 'book' AS source, entry_id AS id, name FROM sales_book
    UNION ALL SELECT 'vehicles', id, name FROM vehicles
),
models AS (
    SELECT model_id, lower(nfc_normalize(brand)) AS brand, {_tokenize_sql("model")} AS terms
    FROM model_catalog
),
typed AS (
    SELECT name, unnest(words) AS word, generate_subscripts(words, 1) AS nth
    FROM (SELECT DISTINCT name, {_tokenize_sql("name")} AS words FROM entries)
),
cuts AS (
    SELECT *, coalesce((SELECT max(length(brand)) FROM models WHERE starts_with(word, brand)), 0)
        AS cut
    FROM typed
),
words AS (
    SELECT name, word, row_number() OVER (PARTITION BY name ORDER BY nth, half) AS place
    FROM (
        SELECT name, nth, 1 AS half, left(word, cut) AS word FROM cuts
        UNION ALL SELECT name, nth, 2, substr(word, cut + 1) FROM cuts
    )
    WHERE word <> ''
),
near AS (
    SELECT word, term, (word <> term)::INT AS edits
    FROM (SELECT DISTINCT word FROM words),
        (SELECT brand AS term FROM models UNION SELECT unnest(terms) FROM models)
    WHERE [] <> list_filter(range(length(term) + 1), lambda n: left(word, n) = left(term, n) AND (
        substr(word, n + 2) IN (substr(term, n + 1), substr(term, n + 2))
        OR substr(word, n + 1) = substr(term, n + 2)))
),
hits AS (FROM words JOIN near USING (word)),
mentions AS (FROM hits WHERE term IN (SELECT brand FROM models)),
spans AS (
    SELECT name, model_id, brand, size, place - nth + 1 AS start, sum(edits) AS model_edits,
        arg_min(edits, nth) AS first_edits
    FROM hits JOIN (
        SELECT *, len(terms) AS size, unnest(terms) AS term, generate_subscripts(terms, 1) AS nth
        FROM models
    ) USING (term)
    GROUP BY ALL
    HAVING count(*) = size
),
fits AS (
    SELECT spans.*, model_edits + edits AS all_edits
    FROM spans JOIN mentions USING (name) WHERE term = brand AND place < start
    UNION ALL SELECT *, model_edits FROM spans ANTI JOIN mentions USING (name)
),
best AS (
    SELECT name, count(DISTINCT model_id) AS models, min(model_id) AS first_id
    FROM (
        FROM fits
        QUALIFY rank() OVER (PARTITION BY name ORDER BY first_edits, size DESC, all_edits) = 1
    )
    GROUP BY name
),
matches AS (
    SELECT source, id, if(models = 1, first_id, NULL) AS model_id,
        CASE
            WHEN models = 1 THEN 'matched'
            WHEN models > 1 THEN 'ambiguous'
            WHEN name IN (SELECT name FROM typed) THEN 'unknown'
            ELSE 'blank'
        END AS outcome
    FROM entries LEFT JOIN best USING (name)
)"""

MATCH_NAMES_TO_CATALOG_SQL = f"WITH {_MATCHES} SELECT * FROM matches"

CATALOG_BEST_SELLERS_SQL = f"""
WITH {_MATCHES},
ranking AS (
    SELECT model_id, brand, model, count(*) FILTER (source = 'book') AS book_sales,
        count(*) FILTER (source = 'vehicles') AS crawled_sales, count(*) AS cnt,
        row_number() OVER (PARTITION BY brand ORDER BY count(*) DESC, model, model_id)::INT AS rank
    FROM matches JOIN model_catalog USING (model_id)
    WHERE source = 'book' OR id IN (SELECT id FROM sale_status WHERE is_sold)
    GROUP BY model_id, brand, model
    QUALIFY rank <= 10
)
SELECT *, cnt / sum(cnt) OVER (PARTITION BY brand) AS share FROM ranking
"""
