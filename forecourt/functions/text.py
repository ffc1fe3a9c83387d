"""String expressions. All use Unicode whitespace, so non-breaking spaces also separate words."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    instr,
    lit,
    ltrim,
    pandas_udf,
    regexp_extract,
    regexp_extract_all,
    replace,
    substr,
    substring_index,
    when,
)

# Code points with the Unicode White_Space property, which is what ``(?U)\s`` matches.
_WHITE_SPACE_CODES = (
    *range(0x09, 0x0E),
    *(0x20, 0x85, 0xA0, 0x1680),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
)
WHITE_SPACE = "".join(map(chr, _WHITE_SPACE_CODES))


def strip(text: Column) -> Column:
    """Trim leading and trailing whitespace from ``text``."""
    return btrim(text, lit(WHITE_SPACE))


def strip_left(text: Column) -> Column:
    """Trim leading whitespace from ``text``."""
    return ltrim(text, lit(WHITE_SPACE))


def remove_substrings(text: Column, *substrings: str) -> Column:
    """Remove all occurrences of each substring from ``text``, in the order given."""
    for substring in substrings:
        text = replace(text, lit(substring))
    return text


def normalize_unicode(text: Column, form: str) -> Column:
    """Apply a Unicode normalization form such as ``NFC``. Spark has no built-in for this."""

    @pandas_udf("string")
    def normalize(texts: pd.Series) -> pd.Series:
        return texts.str.normalize(form)

    return normalize(text)


def words_of(text: Column) -> Column:
    """Split ``text`` on whitespace into an array of words."""
    return regexp_extract_all(text, lit(r"(?U)\S+"), 0)


def first_word(text: Column) -> Column:
    """Return the first word of ``text``, or an empty string if it is blank."""
    return regexp_extract(text, r"(?U)\S+", 0)


def has_word(text: Column) -> Column:
    """Check whether ``text`` contains a non-whitespace character."""
    return text.rlike(r"(?U)\S")


def brand_of(name: Column) -> Column:
    """Extract the brand (the first word) from a car name; null if the name is blank."""
    return when(has_word(name), first_word(name))


def model_of(name: Column) -> Column:
    """Extract the model (words two to five, joined by single spaces) from a car name."""
    # Fast path: most names are single-spaced, and a substring is much cheaper than tokenising.
    first_five_words = substring_index(name, " ", 5)
    return when(
        first_five_words.rlike(r"(?U)\A\S++(?: \S++)++\z"),
        substr(first_five_words, instr(first_five_words, " ") + 1),
    ).otherwise(array_join(F.slice(words_of(name), 2, 4), " "))
