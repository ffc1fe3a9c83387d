"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

CORPUS_SCHEMA = pa.schema([("doc_id", pa.int64()), ("text", pa.string())])
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "score key bucket node spans hits count length rank piece fingerprint component_id kept label "
    "position start end lane held_out item_id word n_words matches terms query"
).split()


def documents(spark, rows, partitions=3):
    """Build a DataFrame from ``(doc_id, text)`` rows, adding columns with conflicting names."""
    rows = list(rows)
    table = pa.table(
        [[row[0] for row in rows], [row[1] for row in rows]], schema=CORPUS_SCHEMA
    )
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array(["clash"] * len(rows), pa.string()))
    return spark.createDataFrame(table).repartition(partitions)


def random_text(seed, length, vocabulary=5000):
    """Generate ``length`` random words with a heavily skewed frequency distribution."""
    rng = random.Random(seed)
    return " ".join(f"w{int(vocabulary ** rng.random())}" for _ in range(length))


def make_overlapping_texts(seed, count, vocabulary=40):
    """Generate rows with spans of varying length repeated within and across documents."""
    rng = random.Random(seed)
    source = [f"é{rng.randrange(vocabulary)}" for _ in range(400)]
    rows = []
    for doc_id in rng.sample(range(-50, 5000), count):
        words = []
        for _ in range(rng.randrange(6)):
            start = rng.randrange(len(source))
            words += source[start : start + rng.randrange(60)]
            words += [f"u{rng.randrange(10**6)}" for _ in range(rng.randrange(3))]
        separators = [" "] * 30 + ["\n", " \t "]
        rows.append((doc_id, "".join(word + rng.choice(separators) for word in words)))
    return rows


def make_edge_case_rows():
    """Return rows with null, empty, blank, periodic, huge and duplicate texts (ids from 10,000)."""
    texts = [None, "", " \t\r\n\x0b\x0c", "one", "Two words", "a b　c \x00 \x1f 😀"]
    texts += [
        "ha " * 300,
        "x" * 5000,
        "\x00" * 300,
        "Ab Ä " * 80,
        random_text(1, 60),
        random_text(1, 60),
    ]
    texts += [
        random_text(1, 60).upper(),
        random_text(2, 250_000),
        "y" * 70 + " " + "y" * 71,
    ]
    rows = list(enumerate(texts, 10_000))
    duplicate_row = (2**62, random_text(3, 90))
    return [*rows, duplicate_row, duplicate_row, rows[11], (None, random_text(3, 90))]


def normalize_rows(rows):
    """Drop rows with a null id, replace null texts with empty strings and sort by id."""
    return sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)


def find_connected_components(ids, has_edge):
    """Map each id to the smallest id in its connected component, as defined by ``has_edge``."""
    components = {}
    for root in sorted(ids):
        frontier = [] if root in components else [root]
        components.setdefault(root, root)
        while frontier:
            node = frontier.pop()
            neighbors = [
                other
                for other in ids
                if other not in components and has_edge(node, other)
            ]
            components.update(dict.fromkeys(neighbors, root))
            frontier += neighbors
    return components


def labels(spark, rows):
    """Build a DataFrame from ``(doc_id, label)`` rows."""
    return spark.createDataFrame(list(rows), "doc_id long, label int")


def run_corpus_sql(data_dir, sql):
    """Run DuckDB SQL against the corpus tables in ``data_dir`` and return a list of dicts."""
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "benchmark"):
            connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        return connection.sql(sql).to_arrow_table().to_pylist()


def terms(text):
    """Tokenize text into runs of ASCII alphanumerics and non-ASCII bytes, lowercasing only A-Z."""
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())
