"""Scan raw HTML in a single pass and return the text of the selected elements to Spark.

Result pages are not XML, so Spark's XPath functions cannot parse them, and a regular expression
cannot handle nesting. This is the only Python code that runs per page. It builds no DOM tree and
returns raw values; filtering, pairing and casting are Spark expressions in ``extraction``.
"""

import re
import sys
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import lru_cache, partial
from html import unescape
from itertools import count
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from forecourt.schemas import PAGE_KEY
from forecourt.session import set_default_arrow_batch_size, register_pickle_by_value

# Selectors for the site's markup, as role: (tag, classes). A single class matches any element that
# has it; multiple classes must match the element's class list exactly and in order.
SELECTORS = {
    "heading": ("h2", "subTitle mt64 ft22"),
    "total": ("span", "textRed"),
    "container": ("div", "resultCnt"),
    "card": ("div", "detailInfo srchTimedeal"),
    "name": ("div", "carName"),
    "price": ("p", "carExp"),
    "plan_list": ("ul", "carPayMeth"),
    "plan": ("span", "el-link--inner"),
    "detail_list": ("p", "detailCarCon"),
    "detail": ("span", ""),
    "pager": ("div", "paging"),
    "image": ("img", ""),
}

_SCAN_SCHEMA = """
    captured boolean, has_container boolean, total_text string, pager_alt string,
    cards array<struct<
        name_text: string, price_text: string, plans: array<string>, details: array<string>,
        place: int>>,
    images array<struct<src: string, alt: string, place: int>>,
    name_count int, price_count int, page_card_count int
"""
_ELEMENTS_SCHEMA = """
    elements array<struct<
        place: int, tag: string, classes: array<string>, sibling: int, ancestors: array<int>,
        text: string, attributes: map<string, string>>>
"""
# An element with more nested tags than this is treated as a page section rather than a card field.
_FIELD_TAGS = 16
# As Python objects, scan results are many times larger than the source HTML, so they are flushed
# after this many bytes of HTML, regardless of the input batch size.
_MAX_CHUNK_BYTES = 1 << 20
_MAX_CACHED_KEYS = 50_000

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_REST_OF_TAG = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+>?"""
# Matches an end tag, a common start tag (fast path), a script or style with its content, any other
# start tag, a comment or a declaration. Each may be truncated by the end of the page.
_MARKUP = re.compile(
    rf"""(<(?:
          /[^>]*+>?
        | (?:span|div|li|ul|p)(?:[ ]class="[^"]*+")?+>
        | (?i:script)(?=[\s/>]){_REST_OF_TAG}.*?(?=</(?i:script)[\s/>]|\Z)
        | (?i:style)(?=[\s/>]){_REST_OF_TAG}.*?(?=</(?i:style)[\s/>]|\Z)
        | [a-zA-Z]{_REST_OF_TAG}
        | !--.*?(?:-->|\Z)
        | [!?][^>]*+>?
    ))""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_TAG_NAME = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)", re.ASCII)
_ATTRIBUTE = re.compile(
    r"""([^\s/>=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""", re.ASCII
)
_OPENS, _CLOSES, _STANDS_ALONE = range(3)
_get_start = attrgetter("start")


def _match_roles(name: str, classes: list[str], selectors: Mapping) -> list[str]:
    accepted = {"", " ".join(classes), *classes}
    return [
        role
        for role, (tag, css) in selectors.items()
        if tag == name and css in accepted
    ]


def _parse_tag(
    markup: str, selectors: Mapping = SELECTORS
) -> tuple[int, str, list[str], dict[str, str]]:
    """Parse a markup token into its tag type, tag name, matching roles and attributes."""
    match = _TAG_NAME.match(markup)
    name = sys.intern(match[2].lower()) if match and markup.endswith(">") else ""
    if name in ("", "script", "style"):
        return _STANDS_ALONE, name, [], {}
    if match[1]:
        return _CLOSES, name, [], {}
    attributes = {
        key.lower(): unescape(double_quoted or single_quoted or unquoted)
        for key, double_quoted, single_quoted, unquoted in _ATTRIBUTE.findall(
            markup, match.end()
        )
    }
    tag_type = _STANDS_ALONE if name in _VOID_TAGS or markup.endswith("/>") else _OPENS
    return (
        tag_type,
        name,
        _match_roles(name, attributes.get("class", "").split(), selectors),
        attributes,
    )


class _Element:
    """An HTML element with its start and end positions in the page's token list."""

    def __init__(self, start: int, end: int, attributes: dict[str, str]):
        self.start = start
        self.end = end
        self.attributes = attributes


class _Page:
    """A page split into alternating text and markup tokens, with selected elements indexed by role.

    An end tag closes the nearest open element with the same name and every element opened after it.
    Unclosed elements extend to the end of the page.
    """

    def __init__(self, html: str, read_tag: Callable):
        self.pieces = tokens = _MARKUP.split(html)
        self.whole = _Element(-1, len(tokens), {})
        self.elements = defaultdict(list)
        open_names = []
        open_elements = []
        placeholder = _Element(0, 0, {})
        for position, tag in zip(count(1, 2), map(read_tag, tokens[1::2])):
            tag_type, name, roles, attributes = tag
            if tag_type == _CLOSES:
                if name in open_names:
                    while open_names.pop() != name:
                        open_elements.pop().end = position
                    open_elements.pop().end = position
                continue
            element = placeholder
            if roles:
                element = _Element(
                    position,
                    len(tokens) if tag_type == _OPENS else position,
                    attributes,
                )
                for role in roles:
                    self.elements[role].append(element)
            if tag_type == _OPENS:
                open_names.append(name)
                open_elements.append(element)

    def all(self, role: str, parent: _Element | None) -> list[_Element]:
        if parent is None:
            return []
        candidates = self.elements[role]
        first = bisect_right(candidates, parent.start, key=_get_start)
        return candidates[
            first : bisect_right(candidates, parent.end, first, key=_get_start)
        ]

    def first(self, role: str, parent: _Element | None) -> _Element | None:
        matches = self.all(role, parent)
        return matches[0] if matches else None

    def text(self, element: _Element | None) -> str | None:
        return element and "".join(
            map(unescape, self.pieces[element.start + 1 : element.end : 2])
        )

    def texts(self, role: str, parent: _Element | None) -> list[str] | None:
        return parent and [self.text(element) for element in self.all(role, parent)]


def scan_page(
    html: str | None, read_tag: Callable = _parse_tag, address: str = "src"
) -> dict:
    """Extract the raw fields of one page. ``address`` names the attribute that holds image URLs.

    Most tags repeat, so pass a cached ``read_tag`` when scanning many pages.
    """
    page = _Page(html or "", read_tag)
    container = page.first("container", page.whole)
    pager_images = page.all("image", page.first("pager", page.whole))
    return {
        "captured": html is not None,
        "has_container": container is not None,
        "total_text": page.text(page.first("total", page.first("heading", page.whole))),
        "pager_alt": pager_images[-1].attributes.get("alt") if pager_images else None,
        "cards": [
            {
                "name_text": page.text(page.first("name", card)),
                "price_text": page.text(page.first("price", card)),
                "plans": page.texts("plan", page.first("plan_list", card)),
                "details": page.texts("detail", page.first("detail_list", card)),
                "place": card.start,
            }
            for card in page.all("card", container)
        ],
        "images": [
            {
                **image.attributes,
                "src": image.attributes.get(address),
                "place": image.start,
            }
            for image in page.all("image", container)
        ],
        "name_count": len(page.all("name", container)),
        "price_count": len(page.all("price", container)),
        "page_card_count": len(page.all("card", page.whole)),
    }


def list_elements(html: str | None, read_tag: Callable = _parse_tag) -> dict:
    """Return all ``elements`` of one page, regardless of role.

    ``ancestors`` holds the positions of an element's ancestors, outermost first, and ``sibling`` is
    its zero-based index among siblings with the same tag. ``attributes`` is set only for images,
    and ``text`` only for elements small enough to be a field.
    """

    def read_any_tag(markup: str) -> tuple:
        tag_type, name, _, attributes = read_tag(markup)
        return tag_type, name, ["any"] if name else [], attributes

    page = _Page(html or "", read_any_tag)
    elements = []
    stack = [(page.whole, Counter())]
    for element in page.all("any", page.whole):
        while stack[-1][0].end < element.start:
            stack.pop()
        tag = read_tag(page.pieces[element.start])[1]
        sibling_counts = stack[-1][1]
        is_small = element.end - element.start <= 2 * (_FIELD_TAGS + 1)
        elements.append(
            {
                "place": element.start,
                "tag": tag,
                "classes": element.attributes.get("class", "").split(),
                "sibling": sibling_counts[tag],
                "ancestors": [ancestor.start for ancestor, _ in stack[1:]],
                "text": page.text(element) if is_small else None,
                "attributes": (
                    list(element.attributes.items()) if tag == "img" else None
                ),
            }
        )
        sibling_counts[tag] += 1
        stack.append((element, Counter()))
    return {"elements": elements}


def scan_markup(
    pages: DataFrame, selectors: Mapping = SELECTORS, address: str = "src"
) -> DataFrame:
    """Replace each page's ``html`` with the fields from ``scan_page``. Supports streaming input.

    Pages are scanned within their partitions, so HTML is not shuffled. Each task skips duplicates
    of recently seen pages; the caller must drop the few that remain. This also calls
    ``set_default_arrow_batch_size`` on the session, so worker memory does not grow with partition
    size.
    """
    return _scan_pages(
        pages, partial(scan_page, address=address), selectors, _SCAN_SCHEMA
    )


def scan_elements(pages: DataFrame) -> DataFrame:
    """Scan pages like ``scan_markup``, but return the output of ``list_elements``."""
    return _scan_pages(pages, list_elements, {}, _ELEMENTS_SCHEMA)


def _scan_pages(
    pages: DataFrame, parse: Callable, selectors: Mapping, ddl: str
) -> DataFrame:
    metadata_cols = [*PAGE_KEY, "captured_at"]
    result_type = StructType.fromDDL(ddl)
    arrow_type = to_arrow_type(result_type)

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        read_tag = lru_cache(maxsize=4096)(partial(_parse_tag, selectors=selectors))
        for batch in batches:
            keys = zip(*(batch[name].to_pylist() for name in PAGE_KEY))
            unseen_rows = {key: i for i, key in enumerate(keys) if key not in seen}
            if len(seen) > _MAX_CACHED_KEYS:
                seen.clear()
            seen.update(unseen_rows)
            html, metadata = batch["html"], batch.select(metadata_cols)
            for indices in _chunk_by_bytes(html, unseen_rows.values()):
                results = pa.array(
                    [parse(html[i].as_py(), read_tag) for i in indices], arrow_type
                )
                yield metadata.take(indices).append_column("found", results)

    set_default_arrow_batch_size(pages.sparkSession)
    source = pages.select(*metadata_cols, "html")
    schema = StructType([*source.schema[:-1], StructField("found", result_type)])
    return source.mapInArrow(scan_batches, schema).select(*metadata_cols, "found.*")


def _chunk_by_bytes(html: pa.Array, indices: Iterable[int]) -> Iterator[list[int]]:
    """Split row ``indices`` into chunks, ending each once its HTML reaches ``_MAX_CHUNK_BYTES``."""
    chunk, chunk_bytes = [], 0
    for i in indices:
        chunk.append(i)
        chunk_bytes += html[i].as_buffer().size if html[i].is_valid else 0
        if chunk_bytes >= _MAX_CHUNK_BYTES:
            yield chunk
            chunk, chunk_bytes = [], 0
    if chunk:
        yield chunk


register_pickle_by_value(__name__)
