"""Tests that canonicalization merges name variants of a model and keeps distinct models separate."""

import unicodedata

import pytest

from forecourt.operators.names import canonicalize_names
from forecourt.plans import market
from forecourt.sources.tables import read_table
from tests.support import (
    TODAY,
    make_car,
    make_df,
    make_listing,
    read_records,
    values,
    write_state,
)

# Synthetic names mapped to (car count, expected brand, expected model).
NAMES = {
    "Garam 한별누리 2.0 고급": (300, "Garam", "한별누리"),
    "Garam 더 뉴 한별누리 GT": (40, "Garam", "한별누리"),
    "Garam 뉴 한별누리": (30, "Garam", "한별누리"),
    "gARAM\N{NO-BREAK SPACE}한별누리\n1.6 무사고 ★추천★": (1, "Garam", "한별누리"),
    "[특가] ★추천★ Garam 한별누리": (1, "Garam", "한별누리"),
    unicodedata.normalize("NFD", "Garam 한별누리 GT"): (1, "Garam", "한별누리"),
    "Garam 한벌누리 2.0": (1, "Garam", "한별누리"),
    "Garam 한별나리 2.0": (50, "Garam", "한별나리"),
    "Garam 뉴 은하수 GT": (5, "Garam", "은하수"),
    "나래 CX-5 고급": (200, "나래", "CX-5"),
    "나래 ｃｘ5": (2, "나래", "CX-5"),
    "나래 CX-7 고급": (1, "나래", "CX-7"),
    "나래": (1, "나래", ""),
    " ": (1, None, ""),
}


def test_ignores_trim_levels_prefixes_spelling_variants_and_promo_text(spark):
    cars = [
        make_listing(0, name=name)
        for name, (count, *_) in NAMES.items()
        for _ in range(count)
    ]
    canonical = values(
        canonicalize_names(make_df(spark, "vehicles", cars)),
        "name",
        "cars",
        "brand",
        "model",
    )
    assert {name: tuple(rest) for name, *rest in canonical} == NAMES


def test_handles_multiword_models_promo_text_and_misspelt_brands(spark):
    names = {
        "테슬라 모델 3 롱레인지": (40, "테슬라", "모델 3"),
        "테슬라 모델 Y 롱레인지": (30, "테슬라", "모델 Y"),
        "테슬라 모델 y": (1, "테슬라", "모델 Y"),
        "현대 아이오닉 5 롱레인지": (60, "현대", "아이오닉 5"),
        "현대 더 뉴 아이오닉 6": (25, "현대", "아이오닉 6"),
        "현대 뉴 아이오닉 1.6": (9, "현대", "아이오닉"),
        "현대 쏘나타 2.0": (500, "현대", "쏘나타"),
        "현대 쏘나타 DN8 2.0 무사고": (30, "현대", "쏘나타"),
        "현대 소나타 2.0": (20, "현대", "쏘나타"),
        "헌대 쏘나타 2.0": (3, "현대", "쏘나타"),
        "무사고 현대 쏘나타": (50, "현대", "쏘나타"),
        "무사고 바로출고 헌대 쏘나타": (1, "현대", "쏘나타"),
        "오늘만 특가 무사고 바로출고 현대 쏘나타": (1, "현대", "쏘나타"),
        "무사고 지프 그랜드 체로키 2.0": (1, "지프", "그랜드 체로키"),
        "지프 그랜드 체로키 3.6": (8, "지프", "그랜드 체로키"),
        "지프 그랜드 왜고니어 2.0": (4, "지프", "그랜드 왜고니어"),
        "쏘나타 2.0": (2, None, "쏘나타"),
    }
    cars = [
        make_listing(0, name=name)
        for name, (count, *_) in names.items()
        for _ in range(count)
    ]
    canonical = values(
        canonicalize_names(make_df(spark, "vehicles", cars)),
        "name",
        "cars",
        "brand",
        "model",
    )
    assert {name: tuple(rest) for name, *rest in canonical} == names


def test_most_free_text_names_resolve_to_catalog_spelling(spark, sample_dir):
    data_dir = sample_dir.replace("sf0.01", "sf0.1")
    catalog = read_records(data_dir, "model_catalog")
    brands = {row["brand"] for row in catalog}
    families = {row["model"].split()[0] for row in catalog}
    sales_book = spark.read.parquet(f"{data_dir}/sales_book.parquet")
    canonical = values(canonicalize_names(sales_book), "cars", "brand", "model")
    assert (
        sum(cars for cars, brand, _ in canonical if brand in brands)
        >= 0.95 * sales_book.count()
    )
    assert (
        sum(cars for cars, _, model in canonical if model in families)
        >= 0.88 * sales_book.count()
    )


def test_rankings_aggregate_name_variants_by_canonical_model(spark, tmp_path):
    names = [name for name, (count, *_) in NAMES.items() for _ in range(count)]
    cars = [
        make_car(id, TODAY if id else None, name=name) for id, name in enumerate(names)
    ]
    top_models = market.top_unified_models(spark, write_state(tmp_path, cars), k=2)
    assert values(
        top_models, "brand", "rank", "model", "sold", "available", "names"
    ) == [
        ("Garam", 1, "한별누리", 373, 1, 7),
        ("Garam", 2, "한별나리", 50, 0, 1),
        ("나래", 1, "CX-5", 202, 0, 2),
        ("나래", 2, "CX-7", 1, 0, 1),
    ]


def test_prefixes_are_learned_from_sample_data(spark, sample_dir):
    canonical = canonicalize_names(read_table(spark, sample_dir, "vehicles"))
    for name, brand, model in values(canonical, "name", "brand", "model"):
        words = unicodedata.normalize("NFC", name).lower().split()
        expected = [word for word in words if word not in ("더", "새")] + ["", ""]
        assert [(brand or "").lower(), model] == expected[:2]


def test_distinct_catalog_models_are_not_merged(spark, sample_dir):
    data_dir = sample_dir.replace("sf0.01", "sf0.1")
    catalog = {
        tuple(f"{row['brand']} {row['model']}".lower().split()): (
            row["brand"],
            row["model"],
        )
        for row in read_records(data_dir, "model_catalog")
    }
    canonical = market.unify_model_names(spark, data_dir)
    checked_count = 0
    for name, brand, model, cars in values(canonical, "name", "brand", "model", "cars"):
        words = unicodedata.normalize("NFC", name).lower().split()
        words = tuple(word for word in words if word not in ("더", "새"))
        if expected := catalog.get(words[:3]) or catalog.get(words[:2]):
            assert (brand, model) == expected
            checked_count += cars
    assert checked_count > 25_000


@pytest.mark.parametrize("folder", ["odd_dir", "empty_dir"])
def test_every_name_is_mapped_once(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    names = {row["name"] for row in read_records(data_dir, "vehicles")}
    assert values(market.unify_model_names(spark, data_dir), "name") == sorted(names)
