"""Tests for fuzzy matching of names to catalog models and for similarity join recall."""

import random
import unicodedata
from collections import Counter

import pytest

from forecourt.operators.similarity import candidate_pairs, fuzzy_match_pairs
from forecourt.plans import naming
from forecourt.sources.versioned import VersionedTables
from tests.support import TODAY, make_car, read_records, values, write_state

# Synthetic models keyed by id, and names mapped to their expected model id or outcome.
MODELS = {
    1: ("Garam", "한별"),
    2: ("Garam", "한별 GT"),
    3: ("Garam", "한벌"),
    4: ("Gar", "은하수"),
    5: ("나래온", "은하수"),
    6: ("나래온", " "),
    7: ("Blue Hill", "Ranger\N{NO-BREAK SPACE}Sport"),
}
NAMES = {
    "Garam 한별 2.0": 1,
    "gARAM\n한별\N{IDEOGRAPHIC SPACE}gt": 2,
    "특가 무사고 바로 출고 가능 Garam 더 새 한별 GX": 2,
    unicodedata.normalize("NFD", "Goram 한벌"): 3,
    "Garam 한벌 GT": 3,
    "Garam한별": 1,
    "Gar은하수": 4,
    "나래 은하슈": 5,
    "BlueHill rangr sports": 7,
    "한별 GT": 2,
    "Garam 한불": "ambiguous",
    "은하수": "ambiguous",
    "Garam 은하수": "unknown",
    "한별 Garam": "unknown",
    "나래온 하은수": "unknown",
    "BlueHill Ranger 4x4 Sport": "unknown",
    "나래온": "unknown",
    "\N{NO-BREAK SPACE}": "blank",
    None: "blank",
}


def edit_distance(source, target):
    row = range(len(target) + 1)
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def column(spark, name, texts):
    return spark.createDataFrame([(text,) for text in texts], f"{name} string")


@pytest.fixture(scope="module")
def named_dir(tmp_path_factory):
    book_rows = [{"entry_id": n, "name": name} for n, name in enumerate(NAMES)]
    cars = [
        make_car(0, TODAY, name="Garam 한별"),
        make_car(1, TODAY, name="은하수"),
        make_car(2, name="Garam 한벌"),
    ]
    return write_state(
        tmp_path_factory.mktemp("named"),
        cars,
        sales_book=book_rows + book_rows[:3],
        model_catalog=[
            dict(model_id=n, brand=b, model=m) for n, (b, m) in MODELS.items()
        ],
    )


@pytest.mark.parametrize("max_edits, q", [(1, 2), (2, 3), (1, 1), (0, 2)])
def test_similarity_join_matches_brute_force(spark, max_edits, q):
    rng = random.Random(q)
    texts, terms = (
        [
            "".join(rng.choices("ab 한😀", [5, 5, 1, 1, 1], k=rng.randrange(9)))
            for _ in range(size)
        ]
        for size in (400, 150)
    )
    distances = {
        (text, term, edit_distance(text, term)) for text in texts for term in terms
    }
    texts += [None, "a" * 5000]
    input_dfs = column(spark, "text", texts), column(spark, "term", [*terms, None])
    actual = values(
        fuzzy_match_pairs(*input_dfs, max_edits, q), "text", "term", "edits"
    )
    assert actual == sorted(pair for pair in distances if pair[2] <= max_edits)


def test_candidate_generation_prunes_most_pairs_and_keeps_all_matches(
    spark, sample_dir
):
    def get_distinct_words(table, column_name):
        return set(
            " ".join(
                row[column_name] or "" for row in read_records(sample_dir, table)
            ).split()
        )

    texts = get_distinct_words("sales_book", "name")
    terms = get_distinct_words("model_catalog", "model")
    candidates = candidate_pairs(
        column(spark, "text", texts), column(spark, "term", terms), 1
    )
    candidates = set(values(candidates, "text", "term"))
    assert candidates >= {
        (a, b) for a in texts for b in terms if edit_distance(a, b) <= 1
    }
    assert len(candidates) < 0.06 * len(texts) * len(terms)


def test_each_name_gets_a_model_id_or_unmatched_reason(spark, named_dir, tmp_path):
    matches = naming.match_names_to_catalog(spark, named_dir, output_dir=str(tmp_path))
    book_matches = values(
        matches.filter("source = 'book'"), "id", "model_id", "outcome"
    )
    assert [model_id or outcome for _, model_id, outcome in book_matches] == list(
        NAMES.values()
    )
    assert values(matches.filter("source = 'vehicles'"), "model_id") == [1, 3, None]
    review = VersionedTables(spark, str(tmp_path)).read("review")
    assert values(
        review.filter("outcome = 'ambiguous'").drop("outcome"), *review.columns[2:]
    ) == [
        ([1, 3], 1, 0),
        ([4, 5], 1, 1),
    ]
    assert review.count() == 7


def test_every_sale_is_ranked_or_reported_as_excluded(spark, named_dir, tmp_path):
    ranking = naming.catalog_best_sellers(spark, named_dir, 2, output_dir=str(tmp_path))
    columns = ("rank", "model", "book_sales", "crawled_sales", "share")
    assert values(ranking.filter("brand = 'Garam'"), *columns) == [
        (1, "한별", 2, 1, 0.5),
        (2, "한별 GT", 3, 0, 0.5),
    ]
    excluded = VersionedTables(spark, str(tmp_path)).read("left_out")
    reason_counts = Counter(
        outcome for outcome in NAMES.values() if isinstance(outcome, str)
    )
    expected = [
        ("book", *reason_count) for reason_count in sorted(reason_counts.items())
    ]
    expected.append(("vehicles", "ambiguous", 1))
    assert values(excluded, "source", "reason", "sales") == expected
