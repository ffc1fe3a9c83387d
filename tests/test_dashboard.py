"""Tests for the supporting datasets that dashboard jobs publish, and for brand and model selection."""

import pytest
from forecourt.operators.view import DISPLAY_COLUMNS
from forecourt.plans import dashboard
from forecourt.plans import dashboard_sql as sql
from forecourt.schemas import State
from forecourt.sources.versioned import VersionedTables
from tests.support import (
    TODAY,
    add_file,
    assert_same_rows,
    make_car,
    run_sql,
    values,
    write_state,
)

AVAILABLE_LISTINGS_SQL = f"SELECT {', '.join(DISPLAY_COLUMNS)} FROM ({sql.LISTING_VIEW_SQL}) WHERE NOT is_sold"


@pytest.mark.parametrize(
    "job, data_sets",
    [
        (
            dashboard.market_overview,
            {"top_brands": sql.TOP_BRANDS_SQL, "regions": sql.REGION_STOCK_MAP_SQL},
        ),
        (dashboard.brand_pages, {"top_models": sql.TOP_MODELS_PER_BRAND_SQL}),
        (dashboard.model_pages, {"points": sql.PRICE_MILEAGE_POINTS_SQL}),
    ],
)
def test_page_job_publishes_supporting_datasets(
    spark, odd_dir, tmp_path, job, data_sets
):
    job(spark, odd_dir, output_dir=str(tmp_path))
    page_tables = VersionedTables(spark, str(tmp_path))
    for name, query in data_sets.items():
        assert_same_rows(page_tables.read(name), run_sql(odd_dir, query))
    assert_same_rows(
        page_tables.read("available").select(*DISPLAY_COLUMNS),
        run_sql(odd_dir, AVAILABLE_LISTINGS_SQL),
    )


@pytest.fixture(scope="module")
def view(spark, tmp_path_factory):
    cars = [
        make_car(1, TODAY, name="가람 한별", price=2),
        make_car(2, TODAY, name="나래 한별", price=3),
        make_car(3, name="가람 한별", price=3, km=1000),
        make_car(4, name="가람 은하", price=4, km=2001),
        make_car(5, name="다온 한별"),
    ]
    return dashboard.listing_view(
        spark, write_state(tmp_path_factory.mktemp("view"), cars)
    )


def test_missing_geography_tables_fall_back_to_default_regions(spark, tmp_path):
    cars = [
        make_car(id, area=area)
        for id, area in enumerate(["강남", "화곡", "강남 ", "수원", "원주"])
    ]
    for name in State._fields:
        add_file(tmp_path, name, cars)
    regions = values(
        dashboard.region_stock_map(spark, str(tmp_path)), "ord", "region", "cnt"
    )
    assert len(regions) == 11
    regions_with_stock = [region for region in regions if region[2]]
    assert regions_with_stock == [(0, "서울", 2), (1, "경기", 2), (10, "강원", 1)]


@pytest.mark.parametrize(
    "brand, model, rows, options",
    [
        ("가람", "새별", 0, ["한별"]),
        ("나래", None, 0, []),
        ("가람", "한별", 6, ["한별"]),
    ],
)
def test_selected_page_is_populated_only_when_selection_has_sales(
    spark, tmp_path, brand, model, rows, options
):
    cars = [
        make_car(1, TODAY, name="가람 한별"),
        make_car(2, name="가람 새별"),
        make_car(3, name="나래 한별"),
    ]
    data_dir = write_state(tmp_path, cars)
    output_dir = tmp_path / "site"
    items_df = dashboard.publish_selected_page(
        spark, data_dir, brand, model, None, str(output_dir)
    )
    assert items_df.count() == rows
    [page_dir] = output_dir.iterdir()
    page_tables = VersionedTables(spark, str(page_dir))
    assert values(page_tables.read("selection"), "model", "selectable") == [
        (model, rows > 0)
    ]
    assert values(page_tables.read("model_options"), "model") == options
