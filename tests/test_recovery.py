"""Tests for recovering listings from redesigned pages and pages with misaligned photos."""

import json

from forecourt.operators.extraction import (
    CARD_KEY,
    SiteConfig,
    page_status,
    parse_pages,
)
from forecourt.plans import recovery
from forecourt.sources.versioned import VersionedTables
from tests.page_samples import (
    DETAILS,
    card,
    pair_cards_with_photos,
    expected_results,
    get_card_identity,
    make_page,
    page_html,
    photo_html,
)
from tests.support import (
    assert_same_rows,
    make_df,
    make_listing,
    read_records,
    values,
    write_tables,
)

RENAMED_CSS_CLASSES = {
    "resultCnt": "grid",
    "detailInfo": "box",
    "srchTimedeal": "hot",
    "carName": "title",
    "carExp": "amount",
    "carPayMeth": "terms",
    "el-link--inner": "term",
    "detailCarCon": "facts",
    "paging": "steps",
    "subTitle": "headline",
    "textRed": "figure",
    " src=": " data-lazy=",
    " SRC=": " DATA-LAZY=",
}


def run_recovery(spark, base_dir, redesigned_pages, known_listings, **options):
    data_dir = write_tables(
        base_dir / "in", result_pages=redesigned_pages, listings=known_listings
    )
    input_paths = (
        f"{data_dir}/{name}.parquet" for name in ("result_pages", "listings")
    )
    listings = recovery.recover_redesigned_pages(
        spark, *input_paths, f"{base_dir}/out", **options
    )
    return listings, VersionedTables(spark, f"{base_dir}/out/layout")


def redesigned_card_html(row):
    """Render a listing card in a synthetic layout with different tags, nesting and field order."""
    plans, photo_url = (
        row["pc_type"].split(" | "),
        f"https://i.example/a/b/c/car_{row['id']}_1.jpg",
    )
    plans = "".join(f'<p class="row"><i class="plan">{plan}</i></p>' for plan in plans)
    details = (row["area"], "새 차", f"{row['km']:,}km", "20년 5월식", row["fuel"])
    return (
        f'<li><img alt="차" src="/blank.gif" data-url="{photo_url}">'
        f'<article class="offer"><dl>{"".join(f"<dd>{text}</dd>" for text in details)}</dl>'
        f'<header><h3>{row["name"]}</h3><b class="cost">{row["price"]:,}만원</b></header>'
        f'<section class="plans">{plans}</section></article></li>'
    )


def test_infers_reusable_selectors_for_renamed_css_classes(spark, sample_dir, tmp_path):
    pages = read_records(sample_dir, "result_pages")
    first_run = min(row["run_seq"] for row in pages)
    known = expected_results([row for row in pages if row["run_seq"] == first_run])
    later_pages = [row for row in pages if row["run_seq"] > first_run]
    expected = expected_results(later_pages)
    for row in later_pages:
        for old, new in RENAMED_CSS_CLASSES.items():
            row["html"] = row["html"] and row["html"].replace(old, new)

    listings, layout = run_recovery(
        spark, tmp_path, later_pages, known["extract_listings"], max_pages=40
    )
    expected_listings = [row | {"pos": 0} for row in expected["extract_listings"]]
    assert_same_rows(listings.withColumn("pos", listings.pos * 0), expected_listings)
    [selectors] = values(layout.read("selectors"), "selectors")
    assert json.loads(selectors)["card"] == ["div", "box hot"]
    parsed = parse_pages(
        make_df(spark, "result_pages", later_pages), SiteConfig(selectors=selectors)
    )
    assert_same_rows(page_status(parsed), expected["page_status"])


def test_infers_redesigned_card_despite_price_changes_and_new_cars(spark, tmp_path):
    plans = ["할부 월 20만원", "할부 월 20만원", "할부 월 21만원 | 렌트 월 30만원"]
    cars = [
        make_listing(
            id,
            name=f"가람 {id % 7}",
            price=990 + id,
            km=1000 * id,
            pc_type=plans[id % 3],
        )
        for id in range(60)
    ]
    known_listings = [
        row | {"price": row["price"] + (row["id"] % 3 == 0)} for row in cars[::2]
    ]
    cards = [redesigned_card_html(row) for row in cars]
    cards[1] = cards[1].replace("991만원", "상담")
    bodies = ("".join(cards[start : start + 10]) for start in range(0, 60, 10))
    pages = [
        make_page(
            f'<main class="site"><ol>{cards[58]}</ol><ul class="cars">{body}</ul></main>',
            2,
            1,
            n,
        )
        for n, body in enumerate(bodies)
    ]
    listings, layout = run_recovery(
        spark, tmp_path, [*pages, make_page(None, 2, 1, 9)] * 2, known_listings
    )
    columns = (
        "id",
        "name",
        "price",
        "pc_type",
        "model_year",
        "km",
        "fuel",
        "area",
        "url",
    )
    assert values(listings, *columns) == values([cars[0], *cars[2:]], *columns)
    assert values(listings.filter("page_no = 0"), "pos") == list(range(1, 10))
    bad_cards = spark.read.parquet(f"{tmp_path}/out/bad_cards")
    assert values(bad_cards, "pos", "reason") == [(2, "price")]
    unresolved_selectors = layout.read("findings").filter("NOT learned")
    assert values(unresolved_selectors, "entry") == ["heading", "pager", "total"]


def test_reports_field_missing_from_redesigned_pages(spark, tmp_path):
    cars = [make_listing(id, name=f"가람 {id}", km=id) for id in range(5)]
    body = "".join(redesigned_card_html(row | {"price": 1}) for row in cars)
    listings, layout = run_recovery(
        spark, tmp_path, [make_page(f"<ul>{body}</ul>")], cars
    )
    assert listings.count() == 0
    assert "price" in values(layout.read("findings").filter("NOT learned"), "entry")
    assert (
        values(spark.read.parquet(f"{tmp_path}/out/bad_cards"), "reason")
        == ["price"] * 5
    )


def test_infers_no_selectors_without_known_listings(spark, tmp_path):
    listings, layout = run_recovery(
        spark, tmp_path, [make_page(page_html(photo_html(1) + card()))], []
    )
    assert listings.count() == layout.read("findings").filter("learned").count() == 0


def test_repairs_shifted_ids_from_photos_and_history_or_rejects_run(spark, tmp_path):
    a, b, c, d = (card(name=f"가람 {name}") for name in "abcd")
    updated_a = card(name="가람 a", price="1,900만원", details=(*DETAILS[:3], "산골"))
    html_by_run = {
        1: photo_html("01")
        + a
        + photo_html(2)
        + b
        + photo_html(3)
        + c
        + photo_html(4)
        + c,
        2: updated_a + photo_html(2) + b + photo_html(5) + card(price="상담"),
        3: photo_html(1) + photo_html(1) + a + photo_html(2) + b,
        4: photo_html("x") + b + c + d + photo_html(6) + d,
        5: photo_html(7) + a,
        6: a,
        7: "",
    }
    pages = [
        make_page(page_html(content), run_seq)
        for run_seq, content in html_by_run.items()
    ]
    data_dir = write_tables(tmp_path, result_pages=pages * 2)
    repairs = recovery.repair_shifted_ids(spark, data_dir, f"{tmp_path}/out")
    assert repairs.columns == [*CARD_KEY, "paired_id", "id", "source", "run_refused"]
    assert values(repairs, "run_seq", *repairs.columns[3:]) == [
        (2, 1, 2, 1, "history", False),
        (2, 2, 5, 2, "photo", False),
        (2, 3, None, 5, "photo", False),
        (3, 2, 1, 2, "photo", False),
        (4, 1, None, 2, "history", True),
        (4, 2, 6, None, "none", True),
        (4, 3, None, None, "none", True),
        (4, 4, None, 6, "photo", True),
        (6, 1, None, None, "none", True),
    ]
    listings, bad_cards, runs = (
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name in ("listings", "bad_cards", "runs")
    )
    assert set(values(listings, "run_seq")) == {1, 2, 3, 5}
    assert values(listings.filter("run_seq = 2"), "url", "price") == [
        ("https://cars.example/detail?id=01", 1900),
        ("https://cars.example/detail?id=2", 2150),
    ]
    assert values(bad_cards, "run_seq", "reason") == [
        (2, "price"),
        (4, "id"),
        (4, "id"),
        (6, "id"),
    ]
    assert values(runs.filter("refusal IS NULL"), "run_seq") == [1, 2, 3, 5, 7]


def test_sample_repairs_match_reference_implementation(spark, sample_dir):
    pages = set(values(read_records(sample_dir, "result_pages"), *CARD_KEY[:3], "html"))
    cards = [
        ((*key, pos), get_card_identity(texts), photo_id, paired_id)
        for *key, html in pages
        for pos, (texts, photo_id, paired_id) in enumerate(
            pair_cards_with_photos(html), 1
        )
    ]
    expected = []
    for key, identity, photo_id, paired_id in cards:
        if photo_id is None:
            ids = {
                id
                for other_key, other, id, _ in cards
                if other and other == identity and other_key[0] < key[0]
            }
            ids -= {None}
            outcome = (*ids, "history") if len(ids) == 1 else (None, "none")
            expected.append((*key, paired_id, *outcome))
        elif photo_id != paired_id:
            expected.append((*key, paired_id, photo_id, "photo"))
    rejected_runs = {row[0] for row in expected if row[-1] == "none"}
    repairs = recovery.repair_shifted_ids(spark, sample_dir)
    assert values(repairs, *repairs.columns) == sorted(
        (*r, r[0] in rejected_runs) for r in expected
    )
    assert {"photo", "history"} <= {row[-1] for row in expected}


def test_empty_input_returns_no_repairs(spark, empty_dir):
    assert recovery.repair_shifted_ids(spark, empty_dir).count() == 0
