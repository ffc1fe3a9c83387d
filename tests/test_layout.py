"""Tests that markup changes trigger the expected drift signal and routine crawl errors do not."""

import re

import pytest

from forecourt.operators.extraction import parse_pages
from forecourt.operators.layout import layout_drift
from forecourt.plans.pages import detect_page_layout_drift, mispaired_cards
from tests.page_samples import card, make_page, page_html, photo_html
from tests.support import make_df, values

# Simulated site redesigns, keyed by the drift signal that should detect each one.
REDESIGNS = {
    "pages_without_container": lambda html: html.replace("resultCnt", "results"),
    "pages_without_cards": lambda html: html.replace("srchTimedeal", "deal"),
    "fields_outside_cards": lambda html: html.replace(
        "srchTimedeal", "srchTimedeal hot", 1
    ),
    "unreadable_pagers": lambda html: html.replace("paging", "pager"),
    "unreadable_cards": lambda html: html.replace("km", "㎞"),
    "images_not_taken_as_photos": lambda html: html.replace(" src=", " data-src="),
    "misaligned_pages": lambda html: html.replace("챠량", "차량", 1),
    "photos_away_from_their_card": lambda html: html.replace(
        "<img", photo_html(5) + "<img", 1
    ),
    "ids_repeated_on_a_page": lambda html: re.sub(r"d/(\d+_1)/e", r"d/2025/\1", html),
}


def make_run_pages(run_seq, transform=str):
    contents = (
        "".join(photo_html(100 * n + k) + card() for k in range(5))
        for n in range(1, 21)
    )
    return [
        make_page(transform(page_html(c, last=False)), run_seq, 1, n)
        for n, c in enumerate(contents, 1)
    ]


@pytest.fixture(scope="module")
def warnings(spark):
    """Return the drift warnings for four baseline runs followed by two changed runs per redesign."""
    pages = []
    for start, redesign in zip(range(0, 100, 10), REDESIGNS.values()):
        for run_seq in range(start, start + 6):
            pages += make_run_pages(run_seq, redesign if run_seq >= start + 4 else str)
        pages += [make_page("<p>503</p>", start + 3, 2), make_page(None, start + 3, 3)]
    drift_df = layout_drift(
        parse_pages(make_df(spark, "result_pages", pages)), lookback=4
    )
    return values(drift_df.filter("drifted"), "run_seq", "signal")


@pytest.mark.parametrize("place, signal", list(enumerate(REDESIGNS)))
def test_redesign_is_detected_in_its_first_two_runs(warnings, place, signal):
    assert {(10 * place + 4, signal), (10 * place + 5, signal)} <= set(warnings)


def test_baseline_runs_raise_no_warning(warnings):
    assert [warning for warning in warnings if warning[0] % 10 < 4] == []


def in_two_containers(html):
    return re.sub(r"(<img[^>]*d/\d+3_1/)", r'</div><div class="resultCnt">\1', html)


def under_serial_numbers(html):
    return re.sub(r"d/(\d+)_1/", r"d/9000\1_\1/", html)


@pytest.mark.parametrize(
    "change, signals",
    [
        (
            in_two_containers,
            "advertised_cars_missing cards_outside_the_container empty_places_on_full_pages",
        ),
        (under_serial_numbers, "ids_unknown_to_sound_runs"),
    ],
)
def test_silent_extraction_failure_warns_on_every_affected_run(spark, change, signals):
    pages, affected_runs = [], range(3, 23)
    for run_seq in range(26):
        pages += make_run_pages(run_seq, change if run_seq in affected_runs else str)
        pages.append(
            make_page(
                page_html(photo_html(run_seq) + card(), total="101"), run_seq, 1, 21
            )
        )
    drift_df = layout_drift(parse_pages(make_df(spark, "result_pages", pages)))
    expected = [
        (run_seq, signal) for run_seq in affected_runs for signal in signals.split()
    ]
    assert values(drift_df.filter("drifted"), "run_seq", "signal") == expected


@pytest.mark.parametrize("folder", ["sample_dir", "empty_dir"])
def test_routine_crawls_warn_only_for_mispaired_ids(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    drift_warnings = values(
        detect_page_layout_drift(spark, data_dir).filter("drifted"), "run_seq", "risk"
    )
    mispaired_runs = values(mispaired_cards(spark, data_dir), "run_seq")
    assert set(drift_warnings) <= {(run_seq, "wrong_ids") for run_seq in mispaired_runs}
