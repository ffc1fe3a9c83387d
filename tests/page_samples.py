"""Synthetic result pages and a simple but slow reference parser built on ``html.parser``."""

import re
from datetime import UTC, datetime
from html.parser import HTMLParser
from zoneinfo import ZoneInfo

from forecourt.schemas import PAGE_KEY

VOID_TAGS = {"br", "hr", "img", "input", "link", "meta"}
DETAILS = ("21년 3월식(22년형)", "45,210km", "가솔린", "강변")


def photo_html(id, alt="챠량이미지"):
    return f'<img alt="{alt}" src="https://img.cars.example/a/b/c/d/{id}_1/e/f.jpg">'


def card(
    name=" 가람 한별 2.0 ",
    price="2,150만원 2,300만원",
    plans=(" 할부 월 45만원",),
    details=DETAILS,
):
    """Build the HTML for a listing card, omitting any part passed as ``None``."""

    def render_element(tag, classes, content):
        return "" if content is None else f'<{tag} class="{classes}">{content}</{tag}>'

    def render_spans(texts, classes):
        return (
            None
            if texts is None
            else "".join(render_element("span", classes, t) for t in texts)
        )

    parts = [
        render_element("div", "carName", name),
        render_element("p", "carExp", price),
        render_element("ul", "carPayMeth", render_spans(plans, "el-link--inner")),
        render_element("p", "detailCarCon", render_spans(details, "")),
    ]
    return render_element("div", "detailInfo srchTimedeal", "".join(parts))


def page_html(content, last=True, total="1"):
    arrows = '<img alt="이전">' + ("" if last else '<img alt="다음">')
    return (
        f'<h2 class="subTitle mt64 ft22"><span class="textRed">{total}</span></h2>'
        f'<div class="resultCnt">{content}</div><div class="paging">{arrows}</div>'
    )


def make_page(html, run_seq=1, search_id=1, page_no=1):
    """Build a ``result_pages`` row captured at midnight on 24 March, Seoul time."""
    key = dict(zip(PAGE_KEY, (run_seq, search_id, page_no)))
    return key | {"captured_at": datetime(2025, 3, 23, 15, tzinfo=UTC), "html": html}


class Element:
    def __init__(self, tag, attributes):
        self.tag = tag
        self.attributes = attributes
        self.children = []

    def text(self):
        return "".join(
            child if isinstance(child, str) else child.text() for child in self.children
        )

    def find_all(self, tag, css_class=None):
        matches = []
        for child in self.children:
            if isinstance(child, Element):
                classes = child.attributes.get("class", "").split()
                if child.tag == tag and css_class in (
                    None,
                    " ".join(classes),
                    *classes,
                ):
                    matches.append(child)
                matches += child.find_all(tag, css_class)
        return matches

    def find(self, tag, css_class):
        return next(iter(self.find_all(tag, css_class)), None)


class TreeBuilder(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.root = Element("", {})
        self.open = [self.root]
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        element = Element(tag, {name: value or "" for name, value in attrs})
        self.open[-1].children.append(element)
        if tag not in VOID_TAGS:
            self.open.append(element)

    def handle_endtag(self, tag):
        indices = [
            index for index, element in enumerate(self.open) if element.tag == tag
        ]
        if indices:
            del self.open[indices[-1] :]

    def handle_data(self, data):
        if self.open[-1].tag not in ("script", "style"):
            self.open[-1].children.append(data)


def reference_parse_page(html):
    """Parse a page into its cards, photo URLs, status and advertised total."""
    root = TreeBuilder(html or "").root
    container = root.find("div", "resultCnt")
    pager = root.find("div", "paging")
    heading = root.find("h2", "subTitle mt64 ft22")
    total = heading and heading.find("span", "textRed")
    total = total and _parse_int(total.text().strip().replace(",", ""))
    arrows = (
        [image.attributes.get("alt") for image in pager.find_all("img")]
        if pager
        else []
    )
    if not container or not arrows or arrows[-1] is None:
        status = "error"
    else:
        status = (
            "more" if arrows[-1] == "다음" else "error" if total is None else "last"
        )
    content = container or Element("", {})
    return {
        "status": status,
        "advertised": total if status == "last" else None,
        "cards": [
            _extract_card_texts(element)
            for element in content.find_all("div", "detailInfo srchTimedeal")
        ],
        "photos": [
            _parse_photo(image.attributes["src"])
            for image in content.find_all("img")
            if image.attributes.get("alt") == "챠량이미지"
            and re.search(r"https://[\w.]+/\w", image.attributes.get("src", ""))
        ],
    }


def _extract_card_texts(element):
    name = element.find("div", "carName")
    price = element.find("p", "carExp")
    plans = element.find("ul", "carPayMeth")
    details = element.find("p", "detailCarCon")
    return {
        "name_text": name and name.text(),
        "price_text": price and price.text(),
        "plans": plans
        and [span.text() for span in plans.find_all("span", "el-link--inner")],
        "details": details and [span.text() for span in details.find_all("span")],
    }


def _parse_photo(src):
    folder_match = re.fullmatch(r"(?:[^/]*/){7}([^/_]*)[^/]*(?:/[^/]*){2}", src)
    id_match = folder_match or re.match(r"(?:[^/]*/){6}[^/_]*_([^/_]*)", src)
    return {"src": src, "id_text": id_match and id_match[1]}


def _parse_int(text, max_digits=9):
    return int(text) if re.fullmatch(f"[0-9]{{1,{max_digits}}}", text or "") else None


def _parse_card_values(texts, id_text):
    """Return a card's typed listing values, or the rejection reason if parsing fails."""
    words = (texts["price_text"] or "").split() or [""]
    price = _parse_int(words[0].replace(",", "").replace("만원", ""))
    required = {
        "id": _parse_int(id_text, 18),
        "name": texts["name_text"],
        "price": price,
        "plans": texts["plans"],
        "details": (texts["details"] or [])[3:] or None,
    }
    for reason, value in required.items():
        if value is None:
            return reason
    registration, mileage, fuel, area = texts["details"][:4]
    date_text = (
        registration.partition("식")[0] if "식" in registration else registration[:-1]
    )
    date_match = re.fullmatch(r"([0-9]{2})년 ([0-9]{1,2})월?", date_text)
    if not date_match or not 1 <= int(date_match[2]) <= 12:
        return "model_year"
    km = _parse_int(mileage.replace("km", "").replace(",", "").strip())
    if km is None:
        return "km"
    return {
        "id": required["id"],
        "name": texts["name_text"].strip(),
        "price": price,
        "pc_type": " | ".join(map(str.lstrip, texts["plans"])),
        "model_year": f"{19 if int(date_match[1]) >= 69 else 20}{date_match[1]}-{int(date_match[2]):02d}",
        "km": km,
        "fuel": fuel,
        "area": area,
        "url": f"https://cars.example/detail?id={id_text}",
    }


def pair_cards_with_photos(html):
    """Yield each card's texts, the preceding photo's id and the id of the photo at the same index."""

    def iter_descendants(parent):
        for child in parent.children:
            if isinstance(child, Element):
                yield child
                yield from iter_descendants(child)

    photos = reference_parse_page(html)["photos"]
    id_by_src = {photo["src"]: _parse_int(photo["id_text"], 18) for photo in photos}
    positional_ids = (id_by_src[photo["src"]] for photo in photos)
    preceding_id = None
    for element in iter_descendants(
        TreeBuilder(html or "").root.find("div", "resultCnt") or Element("", {})
    ):
        if (
            element.attributes.get("alt") == "챠량이미지"
            and element.attributes.get("src") in id_by_src
        ):
            preceding_id = id_by_src[element.attributes["src"]]
        elif element.attributes.get("class", "").split() == [
            "detailInfo",
            "srchTimedeal",
        ]:
            yield _extract_card_texts(element), preceding_id, next(positional_ids, None)
            preceding_id = None


def get_card_identity(texts):
    """Return a card's name, model year, mileage and fuel, or ``None`` if any fails to parse."""
    details = texts["details"] or []
    parsed = _parse_card_values(
        texts | {"price_text": "1", "plans": [], "details": [*details[:3], ""]}, "1"
    )
    if isinstance(parsed, dict):
        return parsed["name"], parsed["model_year"], parsed["km"], parsed["fuel"]
    return None


def expected_results(pages):
    """Return each extraction job's expected output for ``result_pages`` rows, keyed by job name."""
    job_names = "extract_cards extract_photo_ids extract_listings card_rejects page_status".split()
    results = {name: [] for name in job_names}
    for row in {tuple(row[name] for name in PAGE_KEY): row for row in pages}.values():
        key, parsed_page = {name: row[name] for name in PAGE_KEY}, reference_parse_page(
            row["html"]
        )
        day = row["captured_at"].astimezone(ZoneInfo("Asia/Seoul")).date()
        cards, photos = parsed_page["cards"], parsed_page["photos"]
        counts = {
            "cards": len(cards),
            "photos": len(photos),
            "aligned": len(cards) == len(photos),
        }
        results["page_status"].append(key | parsed_page | counts)
        results["extract_cards"] += [
            key | {"pos": n} | c for n, c in enumerate(cards, 1)
        ]
        results["extract_photo_ids"] += [
            key | {"pos": n} | p for n, p in enumerate(photos, 1)
        ]
        for pos, (texts, photo) in enumerate(zip(cards, photos), 1):
            card_key = key | {"pos": pos}
            parsed_card = _parse_card_values(texts, photo["id_text"])
            if isinstance(parsed_card, str):
                results["card_rejects"].append(
                    card_key | {"id_text": photo["id_text"], "reason": parsed_card}
                )
            else:
                results["extract_listings"].append(
                    card_key | parsed_card | {"crawled_at": day}
                )
    results["stream_crawl_progress"] = _expected_progress(results["page_status"])
    results["stream_extract_listings"] = results["extract_listings"]
    results["audit_page_runs"] = _expected_audit(results)
    return results


def _expected_progress(statuses):
    searches = {}
    for status in sorted(statuses, key=lambda status: status["page_no"]):
        searches.setdefault((status["run_seq"], status["search_id"]), []).append(status)
    progress = []
    for (run_seq, search_id), pages in searches.items():
        last_page = next((status for status in pages if status["status"] == "last"), {})
        complete_sequence = [(n, "more") for n in range(1, len(pages))] + [
            (len(pages), "last")
        ]
        progress.append(
            {
                "run_seq": run_seq,
                "search_id": search_id,
                "pages": len(pages),
                "error_pages": sum(status["status"] == "error" for status in pages),
                "highest_page": pages[-1]["page_no"],
                "last_page": last_page.get("page_no"),
                "advertised": last_page.get("advertised"),
                "finished": [(status["page_no"], status["status"]) for status in pages]
                == complete_sequence,
            }
        )
    return progress


def _expected_audit(results):
    audit = []
    for run_seq in {status["run_seq"] for status in results["page_status"]}:
        run_results = {
            name: [r for r in rows if r["run_seq"] == run_seq]
            for name, rows in results.items()
        }
        searches, num_extracted = run_results["stream_crawl_progress"], len(
            run_results["extract_listings"]
        )
        totals = [
            status["advertised"]
            for status in run_results["page_status"]
            if status["status"] == "last"
        ]
        audit.append(
            {
                "run_seq": run_seq,
                "searches": len(searches),
                "pages": len(run_results["page_status"]),
                "error_pages": sum(search["error_pages"] for search in searches),
                "advertised": sum(totals) if totals else None,
                "extracted": num_extracted,
                "rejected": len(run_results["card_rejects"]),
                "complete": all(search["finished"] for search in searches),
                "total_matches": sum(totals) == num_extracted if totals else None,
            }
        )
    return audit


def make_corrupted_pages():
    """Build deliberately corrupted pages that exercise every extraction rule."""
    years = ["98년 12월식", "68년 1월식", "69년 01식", "21년 3월", "21년 12"]
    years += ["21년 13월식", "21년 3월\n", ""]
    mileages = ["&nbsp;0km\n", "1k,m", "-1", ""]
    prices = [None, "", "상담", "\n1만,원5", "1234567890만원", "٣만원"]
    cards = [
        *(card(details=(year, *DETAILS[1:])) for year in years),
        *(card(details=(DETAILS[0], km, "", " 섬 ", "덤")) for km in mileages),
        *(card(price=price) for price in prices),
        *(card(plans=plans) for plans in (None, (), ("&nbsp;a ", "<em>b</em>&amp;c"))),
        *(
            card(name=name)
            for name in (None, "", "<div>\n가<!-- x -->&lt;</div>&#160;")
        ),
        *(card(details=details) for details in (None, DETAILS[:3])),
    ]
    image_tags = [
        "<IMG ALT=챠량이미지 title=\"a > b\" SRC='https://사진.example/a/b/c/car_0600_1.jpg'/>",
        '<img alt="챠량이미지" src="https://img.cars.example/short.png">',
        photo_html("new"),
        photo_html("9" * 19),
        photo_html(1, alt="차량이미지"),
        photo_html(2).replace("https", "http"),
        "<img>",
    ]
    listing = photo_html(7) + card()
    ignored_markup = f"<!-- {page_html(listing)} --><script>x = '{page_html(listing)}'</script>{photo_html(8)}"
    single_pages = [
        page_html(
            "".join(photo_html(100 + n) + text for n, text in enumerate(cards)),
            total=" 1,234\n",
        ),
        page_html("".join(image_tags) + card() * 6),
        ignored_markup
        + page_html(listing + photo_html(9))
        + page_html(listing * 2, last=False),
        page_html(
            listing.replace("detailInfo srchTimedeal", "srchTimedeal detailInfo")
        ),
        page_html(listing * 2).rpartition("강변")[0] + "강",
        page_html(listing, total="많음"),
        page_html(listing).replace('alt="이전"', ""),
        page_html(""),
        "",
        None,
    ]
    more_page = page_html(listing, last=False)
    last_page = page_html(listing, total="2")
    searches = [
        {1: more_page, 2: last_page},
        {1: more_page, 3: last_page},
        {1: last_page, 2: last_page},
    ]
    searches += [{0: more_page, 2: last_page}, {1: more_page}]
    pages = [make_page(html, run_seq) for run_seq, html in enumerate(single_pages)]
    for run_seq, search in enumerate(searches, 100):
        pages += [
            make_page(html, run_seq, 1, page_no) for page_no, html in search.items()
        ]
        pages.append(make_page(page_html(listing), run_seq, 2))
    return pages + pages[::3]
