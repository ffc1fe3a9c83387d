"""Tests for detecting models missing from the catalog while ignoring typos, prefixes and trims."""

import unicodedata
from collections import Counter

from forecourt.operators.unlisted import unlisted_models
from forecourt.plans import naming
from forecourt.sources.scratch import Scratch
from tests.support import make_car, make_df, read_records, values, write_state

# Synthetic catalog models, and the number of sales book entries for each name.
MODELS = [
    ("Garam", "한별이"),
    ("Garam", "한별이 GT"),
    ("Garam", "Polar Star"),
    ("나래온", "은하수"),
]
ENTRY_COUNTS = {
    "Garam 더 새 한별이 2.0 고급": 200,
    "Garam 한별이 2.0": 100,
    "Garam 한벌이 2.0": 6,
    "Garam 한결이 2.0": 40,
    "특가 GARAM더 새 은하수 고급": 4,
    unicodedata.normalize("NFD", "Garam\N{NO-BREAK SPACE}은하수"): 2,
    "Goram 은하슈": 1,
    "Garam Polar 2.0": 7,
    "나래온 은하수": 9,
    "나래온 더 새 2.0 고급": 20,
    "나래온 드물다": 4,
    "나래온": 8,
    "무명 자동차": 30,
    " ": 6,
    None: 6,
}


def test_detects_unlisted_models_and_ranks_them_separately(spark, tmp_path):
    sales_entries = [
        {"entry_id": n, "name": name}
        for n, name in enumerate(Counter(ENTRY_COUNTS).elements())
    ]
    data_dir = write_state(
        tmp_path / "in",
        [make_car(1, name="Garam 새 한결이")],
        sales_book=sales_entries + sales_entries[-60:],
        model_catalog=[
            dict(model_id=n, brand=b, model=m) for n, (b, m) in enumerate(MODELS)
        ],
    )
    findings = naming.audit_model_catalog(
        spark, data_dir, output_dir=f"{tmp_path}/audit"
    )
    assert values(
        findings, "brand", "model", "finding", "entries", "entries_before"
    ) == [
        ("Garam", "Polar Star", "never_traded", 0, 0),
        ("Garam", "polar", "unlisted", 7, 0),
        ("Garam", "은하수", "unlisted", 7, 0),
        ("Garam", "한결이", "unlisted", 41, 0),
        ("Garam", "한별이", "traded", 300, 347),
        ("Garam", "한별이 GT", "never_traded", 0, 0),
        ("나래온", "은하수", "traded", 9, 9),
    ]
    assert set(values(findings.filter("model_id < 0"), "finding")) == {"unlisted"}
    ranking = naming.catalog_best_sellers(
        spark, data_dir, 2, audit_dir=f"{tmp_path}/audit"
    )
    assert values(ranking, "model", "cnt") == [
        ("은하수", 9),
        ("한결이", 40),
        ("한별이", 300),
    ]


def test_detects_models_held_out_of_sample_catalog(spark, sample_dir):
    catalog = read_records(sample_dir, "model_catalog")
    crawled_names, sales_book_names = (
        [row["name"] for row in read_records(sample_dir, table)]
        for table in ("vehicles", "sales_book")
    )
    tokenized_names = [name.lower().split() for name in crawled_names]
    token_counts = Counter(
        (tokens[0], token) for tokens in tokenized_names for token in set(tokens[1:])
    )
    frequent_models = [
        row
        for row in catalog
        if token_counts[row["brand"].lower(), row["model"].lower()] >= 10
    ]
    held_out = frequent_models[::6]
    reduced_catalog = make_df(
        spark, "model_catalog", [row for row in catalog if row not in held_out]
    )
    names = spark.createDataFrame(
        Counter(crawled_names + sales_book_names).items(), "name string, entries long"
    )
    with Scratch(spark) as scratch:
        detected = values(
            unlisted_models(names, reduced_catalog, scratch), "brand", "model"
        )
    expected = {(row["brand"], row["model"]) for row in held_out}
    assert len(expected) >= 10 and len(expected & set(detected)) >= 0.9 * len(expected)
    # Check for false positives: crawled names have no typos, and a trim appears under most brands.
    brands_per_token = Counter(token for _, token in token_counts)
    assert all(
        token_counts[brand.lower(), model] and brands_per_token[model] < 8
        for brand, model in detected
    )


def test_empty_input_returns_no_unlisted_models(spark, empty_dir):
    assert naming.audit_model_catalog(spark, empty_dir).count() == 0
