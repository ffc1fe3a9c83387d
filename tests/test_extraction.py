"""Tests for the page extraction jobs, checked against a reference parser."""

import tracemalloc
from datetime import date
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.cli import discover_jobs
from forecourt.operators.markup import scan_markup, scan_page
from forecourt.plans import pages
from tests.page_samples import (
    card,
    expected_results,
    make_corrupted_pages,
    make_page,
    page_html,
    photo_html,
    reference_parse_page,
)
from tests.support import (
    assert_same_rows,
    make_df,
    read_records,
    to_records,
    values,
    write_tables,
)

# Synthetic HTML fragments that the property-based test concatenates in arbitrary order.
HTML_FRAGMENTS = [
    *(
        '<div class="resultCnt">',
        "<DIV CLASS='detailInfo\n srchTimedeal'>",
        "<div>",
        "<div/>",
    ),
    *(
        '<div class="a carName">',
        "<p class=carExp>",
        '<ul class="carPayMeth">',
        "<li>",
        "<br>",
    ),
    *(
        '<p title="1 > 0" class="detailCarCon">',
        "<span>",
        '<span class = "el-link--inner">',
    ),
    *(
        "</div>",
        "</DIV >",
        "</p>",
        "</ul>",
        "</span>",
        "</b>",
        "<!DOCTYPE html>",
        "<?x?>",
    ),
    *(
        "<!-- <span></div> -->",
        "<script>'</div><span>'</script>",
        "<STYLE>p > a {}</STYLE>",
    ),
    *(
        "글",
        " ",
        "1 < 2",
        "a > b",
        "&amp;",
        "&nbsp;",
        "&#54620;",
        photo_html(1),
        card(),
    ),
]


@pytest.fixture(scope="module")
def odd_pages_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("pages"), result_pages=make_corrupted_pages()
    )


@cache
def expected_in(folder):
    return expected_results(read_records(folder, "result_pages"))


@pytest.mark.parametrize("folder", ["sample_dir", "odd_pages_dir", "empty_dir"])
@pytest.mark.parametrize("name", expected_results([]))
def test_job_matches_reference_implementation(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(
        discover_jobs()[name](spark, data_dir), expected_in(data_dir)[name]
    )


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=40))
def test_scanner_finds_same_cards_as_reference_parser(fragments):
    html = HTML_FRAGMENTS[0] + HTML_FRAGMENTS[1] + "".join(fragments)
    actual = [
        {k: v for k, v in fields.items() if k != "place"}
        for fields in scan_page(html)["cards"]
    ]
    assert actual == reference_parse_page(html)["cards"]


@pytest.mark.parametrize(
    "cut", ["<span cla", '<a href="x', "<!-- note", "<script>'<b>", "</di"]
)
def test_truncated_markup_is_excluded_from_text(cut):
    html = f'{HTML_FRAGMENTS[0]}{HTML_FRAGMENTS[1]}<div class="carName">한별{cut}'
    assert scan_page(html)["cards"][0]["name_text"] == "한별"


def test_listings_are_typed_and_invalid_cards_quarantined(spark, tmp_path):
    html = page_html(photo_html("0600") + card() + photo_html(2) + card(price="상담"))
    data_dir = write_tables(tmp_path / "in", result_pages=[make_page(html)])
    output_dir = tmp_path / "out"
    for _ in range(2):
        listings_df = pages.extract_listings(spark, data_dir, str(output_dir))
    assert to_records(listings_df.drop("run_seq", "search_id", "page_no", "pos")) == [
        {
            "id": 600,
            "name": "가람 한별 2.0",
            "price": 2150,
            "pc_type": "할부 월 45만원",
            "model_year": "2021-03",
            "km": 45210,
            "fuel": "가솔린",
            "area": "강변",
            "url": "https://cars.example/detail?id=0600",
            "crawled_at": date(2025, 3, 24),
        }
    ]
    assert (output_dir / "listings" / "run_seq=1").is_dir()
    quarantine_df = spark.read.parquet(str(output_dir / "bad_cards"))
    assert values(quarantine_df, "pos", "reason", "price_text") == [
        (2, "price", "상담")
    ]


def test_corrupted_pages_cover_every_reject_reason():
    reasons = set(
        values(expected_results(make_corrupted_pages())["card_rejects"], "reason")
    )
    assert reasons == {"id", "name", "price", "plans", "details", "model_year", "km"}


def test_cards_after_missing_or_duplicate_photo_are_mispaired(spark, tmp_path):
    a, b, c = (card(name=name) for name in "abc")
    contents = [
        photo_html(1) + a + photo_html(2) + b + photo_html(3) + c,
        photo_html(1) + a + b + photo_html(3) + c,
        photo_html(1) + photo_html(1) + a + photo_html(2) + b + photo_html(3) + c,
    ]
    crawled_pages = [
        make_page(page_html(content), page_no=n)
        for n, content in enumerate(contents, 1)
    ]
    data_dir = write_tables(
        tmp_path,
        result_pages=[*crawled_pages, *crawled_pages, make_page(None, page_no=4)],
    )
    mispaired_df = pages.mispaired_cards(spark, data_dir)
    assert values(mispaired_df, "page_no", "name", "id_text", "own_id_text") == [
        (2, "b", "3", None),
        (2, "c", None, "3"),
        (3, "b", "1", "2"),
        (3, "c", "2", "3"),
    ]


def test_scan_peak_memory_does_not_grow_with_batch_size(spark, monkeypatch):
    html = page_html("".join(photo_html(id) + card() for id in range(40)))
    pages_df = make_df(
        spark, "result_pages", [make_page(html, page_no=n % 400) for n in range(410)]
    )
    original_map_in_arrow = type(pages_df).mapInArrow
    calls = []

    def spy(df, scan_fn, schema):
        calls.append((scan_fn, df.toArrow().combine_chunks().to_batches()[0]))
        return original_map_in_arrow(df, scan_fn, schema)

    monkeypatch.setattr(type(pages_df), "mapInArrow", spy)
    scan_markup(pages_df)
    [(scan_fn, batch)] = calls

    def measure_peak_bytes(num_rows):
        tracemalloc.start()
        page_numbers = [
            n
            for output_batch in scan_fn([batch[:num_rows]])
            for n in output_batch["page_no"].to_pylist()
        ]
        peak_bytes = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert sorted(page_numbers) == sorted(
            set(batch["page_no"][:num_rows].to_pylist())
        )
        return peak_bytes

    assert measure_peak_bytes(410) < 1.5 * measure_peak_bytes(100)
