"""Parse typed values from the text fields of a listing card. Unparseable text yields null."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    get,
    lit,
    lpad,
    pmod,
    regexp_extract,
    size,
    split,
    struct,
    transform,
    when,
)

from forecourt.functions.numbers import parse_bigint, parse_int
from forecourt.functions.payments import MONEY_UNIT, PLAN_SEPARATOR
from forecourt.functions.text import first_word, strip, strip_left, remove_substrings

# Example: ``21년 3월식(22년형)``. If ``식`` is missing, any final character matches in its place.
_MODEL_YEAR_PATTERN = r"\A([0-9]{2})년 (1[0-2]|0?[1-9])월?(?:식|[^식]\z)"
# Two-digit years resolve to the 100-year window starting at this year.
_MIN_MODEL_YEAR = 1969

# Error labels in priority order, each mapped to the field that triggers it when null.
_PARSE_ERROR_LABELS = {
    "id": "id",
    "name": "name",
    "price": "price",
    "plans": "pc_type",
    "details": "area",
    "model_year": "model_year",
    "km": "km",
}


def extract_vehicle_id(src: Column) -> Column:
    """Extract the vehicle id from a photo URL as a string.

    URLs with ten segments use a directory ``<id>_<n>``; all others use a file ``car_<id>_<n>``.
    """
    segments = split(src, "/")

    def get_token(segment_index: int, token_index: int) -> Column:
        return get(split(get(segments, segment_index), "_"), token_index)

    return when(size(segments) == 10, get_token(7, 0)).otherwise(get_token(6, 1))


def parse_card_model_year(detail: Column) -> Column:
    """Parse the model year in a card's first detail field into ``YYYY-MM`` format."""
    year, month = (
        regexp_extract(detail, _MODEL_YEAR_PATTERN, group) for group in (1, 2)
    )
    full_year = pmod(year.try_cast("int") - _MIN_MODEL_YEAR, lit(100)) + _MIN_MODEL_YEAR
    return concat(full_year.cast("string"), lit("-"), lpad(month, 2, "0"))


def typed_card(card: Column, id_text: Column) -> Column:
    """Build a struct of ``id_text``, the ``raw`` card and the listing fields parsed from them."""
    model_year, km, fuel, area = (get(card["details"], index) for index in range(4))
    fields = {
        "id_text": id_text,
        "raw": card,
        "id": parse_bigint(id_text),
        "name": strip(card["name_text"]),
        # The asking price comes first; a struck-out previous price may follow it.
        "price": parse_int(
            remove_substrings(first_word(card["price_text"]), ",", MONEY_UNIT)
        ),
        "pc_type": array_join(transform(card["plans"], strip_left), PLAN_SEPARATOR),
        "model_year": parse_card_model_year(model_year),
        "km": parse_int(strip(remove_substrings(km, "km", ","))),
        "fuel": fuel,
        "area": area,
    }
    return struct(*(value.alias(name) for name, value in fields.items()))


def get_card_parse_error(parsed_card: Column) -> Column:
    """Return the first parse error label for a ``typed_card`` struct, or null if it is valid."""
    return coalesce(
        *(
            when(parsed_card[field].isNull(), label)
            for label, field in _PARSE_ERROR_LABELS.items()
        )
    )
