"""Tests for the command-line interface."""

import inspect
from datetime import date
from pathlib import Path

import pytest

from forecourt import cli
from forecourt.schemas import State
from forecourt.sources.versioned import VersionedTables
from tests.page_samples import card, make_page, page_html, photo_html
from tests.support import make_car, make_df, values, write_tables


def test_passes_options_to_job_and_saves_result(spark, odd_dir, tmp_path):
    cli.main(
        [
            "daily_sales_trend",
            odd_dir,
            "--as-of",
            "2025-03-20",
            "--save",
            f"{tmp_path}/out",
        ]
    )
    assert values(spark.read.parquet(f"{tmp_path}/out"), "day")[-1] == date(2025, 3, 20)


def test_exits_when_required_date_is_missing(odd_dir, capsys):
    with pytest.raises(SystemExit):
        cli.main(["merge_staged_snapshot", odd_dir])
    assert "--as-of" in capsys.readouterr().err


def test_detail_url_time_zone_and_selectors_are_configurable(spark, tmp_path):
    html = page_html(photo_html("07") + card()).replace("carName", "title")
    data_dir = write_tables(tmp_path / "in", result_pages=[make_page(html)])
    options = ["--detail-url", "https://lot.example/", "--time-zone", "UTC"]
    options += [
        "--selectors",
        '{"name": ["div", "title"]}',
        "--save",
        f"{tmp_path}/out",
    ]
    cli.main(["extract_listings", data_dir, *options])
    actual = values(spark.read.parquet(f"{tmp_path}/out"), "name", "url", "crawled_at")
    assert actual == [("가람 한별 2.0", "https://lot.example/07", date(2025, 3, 23))]


def test_all_state_reports_accept_state_dir(spark, tmp_path, empty_dir):
    state_tables = {
        name: make_df(spark, name, [make_car(1, date(2025, 3, 25))])
        for name in State._fields
    }
    VersionedTables(spark, str(tmp_path)).replace(**state_tables)
    report_jobs = [
        job
        for job in cli.discover_jobs().values()
        if job.__module__.endswith(("dashboard", "market", "modelling"))
    ]
    assert all("state_dir" in inspect.signature(job).parameters for job in report_jobs)
    for name in ("top_brands", "days_to_sell"):
        report_df = cli.discover_jobs()[name](spark, empty_dir, state_dir=str(tmp_path))
        assert values(report_df, "brand") == ["가람"]


def test_all_jobs_are_listed_in_help_and_readme(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [
        name
        for name in cli.discover_jobs()
        if name not in help_text or f"`{name}`" not in readme
    ] == []
