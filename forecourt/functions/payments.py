"""Parse and validate payment plan strings, such as ``할부 월 45만원 | 렌트 월 62만원``."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import array, instr, split, substr, substring_index, when

from forecourt.functions.numbers import parse_int
from forecourt.functions.text import strip, remove_substrings

# The delimiter between plans, the delimiter between a label and its cost, and the currency suffix.
PLAN_SEPARATOR = " | "
PER_MONTH = " 월 "
MONEY_UNIT = "만원"

# Matches a one-word label (no currency suffix) and an amount, unless a later plan reuses the label.
_STANDARD_PLAN_PATTERN = rf"(?![^ ]*{MONEY_UNIT})([^ ]++){PER_MONTH}\d{{1,9}}+{MONEY_UNIT}(?!.* \1{PER_MONTH})"
_STANDARD_PLAN_LIST_PATTERN = (
    rf"(?s)\A(?:{_STANDARD_PLAN_PATTERN}(?:{re.escape(PLAN_SEPARATOR)}(?!\z)|\z))++\z"
)


def is_routine(pc_type: Column) -> Column:
    """Check whether all of a listing's plans use the standard format and have unique labels.

    Such plans are well formed and cannot conflict. The regex match costs a tenth as much as
    parsing, so validation uses it as a fast path and parses only the listings that do not match.
    """
    return pc_type.rlike(_STANDARD_PLAN_LIST_PATTERN)


def split_plans(pc_type: Column) -> Column:
    """Split plans into an array, keeping empty elements. An empty string yields one empty plan."""
    plans = split(pc_type, re.escape(PLAN_SEPARATOR))
    return when(pc_type.contains(PLAN_SEPARATOR), plans).otherwise(array(pc_type))


def plan_label(plan: Column) -> Column:
    """Extract the plan type, which is the untrimmed text before the monthly cost."""
    return substring_index(remove_substrings(plan, MONEY_UNIT), PER_MONTH, 1)


def _extract_cost_text(plan: Column) -> Column:
    without_unit = remove_substrings(plan, MONEY_UNIT)
    start = instr(without_unit, PER_MONTH)
    return when(start > 0, substr(without_unit, start + len(PER_MONTH)))


def plan_cost(plan: Column) -> Column:
    """Parse a plan's monthly cost; null if and only if the plan is malformed."""
    return parse_int(strip(_extract_cost_text(plan)))


def plan_fault(plan: Column) -> Column:
    """Return a plan's parse error (``separator`` or ``cost``), or null if it is well formed."""
    cost_text = _extract_cost_text(plan)
    return when(cost_text.isNull() | cost_text.contains(PER_MONTH), "separator").when(
        plan_cost(plan).isNull(), "cost"
    )
