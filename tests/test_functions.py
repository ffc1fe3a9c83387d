"""Tests for column functions, checked against pure Python equivalents."""

import itertools
import math
import re
import sys
from datetime import UTC, date, datetime, timedelta
from zoneinfo import ZoneInfo

import pyarrow as pa
from pyspark.sql.functions import col

from forecourt.functions import dates, numbers, payments, text
from forecourt.operators.folding import collect_runs, fold_runs, unfold_runs
from tests.support import values


def evaluate(spark, inputs, *rules):
    input_df = spark.createDataFrame(pa.table({"x": inputs}))
    result_df = input_df.select(
        *(rule(col("x")).alias(str(n)) for n, rule in enumerate(rules))
    )
    return [column.to_pylist() for column in result_df.toArrow().columns]


def test_split_and_strip_handle_all_unicode_whitespace(spark):
    separators = "\x1c\x1d\x1e\x1f"
    spaces = [
        c
        for c in map(chr, range(sys.maxunicode))
        if c.isspace() and c not in separators
    ]
    assert sorted(text.WHITE_SPACE) == spaces
    names = [
        space + (space * n).join("abcdefg"[:n]) + space
        for space in spaces
        for n in range(8)
    ]
    brands, models, stripped = evaluate(
        spark, names, text.brand_of, text.model_of, text.strip
    )
    assert brands == [next(iter(name.split()), None) for name in names]
    assert models == [" ".join(name.split()[1:5]) for name in names]
    assert stripped == [name.strip() for name in names]


def read_plan(plan):
    label, *rest = plan.replace("만원", "").split(" 월 ")
    if len(rest) != 1:
        return label, None, "separator"
    if not re.fullmatch("[0-9]{1,9}", rest[0].strip()):
        return label, None, "cost"
    return label, int(rest[0]), None


def test_payment_plan_parsing_matches_python_reference(spark):
    fragments = ["", "a", " ", "월", " 월 ", "만원", "7", "1,0", "\n", "12345"]
    plans = sorted({"".join(parts) for parts in itertools.product(fragments, repeat=4)})
    parsed = evaluate(
        spark, plans, payments.plan_label, payments.plan_cost, payments.plan_fault
    )
    assert list(zip(*parsed)) == [read_plan(plan) for plan in plans]


def test_is_routine_implies_valid_plans_with_unique_labels(spark):
    labels = ["할부", "부", "|", "월", "할만원부", "", "a b", "\n"]
    plans = [f"{label} 월 5만원" for label in labels] + [
        "",
        "할부 월 5만원x",
        "할부 월 1,0만원",
    ]
    pc_types = [
        " | ".join(combo)
        for n in (1, 2, 3)
        for combo in itertools.product(plans, repeat=n)
    ]
    [routine_mask] = evaluate(spark, pc_types, payments.is_routine)
    assert routine_mask[pc_types.index("할부 월 5만원 | 부 월 5만원")]
    for pc_type in itertools.compress(pc_types, routine_mask):
        parsed_labels, _, errors = zip(*map(read_plan, pc_type.split(" | ")))
        assert not any(errors) and len(set(parsed_labels)) == len(parsed_labels)


def test_rounding_is_half_even_on_the_binary_value(spark):
    ratios = [
        numerator / denominator * 100
        for denominator in (16, 400, 2000, 4000)
        for numerator in range(-900, 900)
    ]
    rounded_1dp, rounded_0dp = evaluate(
        spark, ratios, numbers.to_one_decimal, numbers.to_whole
    )
    assert rounded_1dp == [round(ratio, 1) for ratio in ratios]
    assert rounded_0dp == [round(ratio) for ratio in ratios]
    assert all(math.copysign(1, value) == 1 for value in rounded_1dp if value == 0)


def test_local_date_and_hour_use_seoul_time_zone(spark):
    utc_times = [
        datetime(2025, 3, 8, tzinfo=UTC) + timedelta(minutes=59 * n) for n in range(72)
    ]
    local_dates, hour_stamps = evaluate(
        spark, utc_times, dates.local_date, dates.local_hour_stamp
    )
    local_times = [ts.astimezone(ZoneInfo("Asia/Seoul")) for ts in utc_times]
    assert local_dates == [ts.date() for ts in local_times]
    assert hour_stamps == [f"{ts:%Y%m%d%H}" for ts in local_times]


def test_week_label_counts_seven_day_periods_from_january_first(spark):
    days = [date(2025, 1, 7), date(2025, 1, 8), date(2025, 3, 25), date(2024, 12, 31)]
    assert evaluate(spark, days, dates.week_label) == [["01", "02", "12", "53"]]


def test_fold_runs_round_trip_returns_deduplicated_rows(spark):
    run_seqs = [-(2**63), -65, -64, -1, 0, 1, 62, 63, 64, 127, 2**63 - 1]
    rows = [(key, run_seq) for key in ("a", None) for run_seq in run_seqs]
    history_df = spark.createDataFrame(rows * 2, "key string, run_seq bigint")
    assert values(unfold_runs(fold_runs(history_df)), "key", "run_seq") == rows
    assert values(collect_runs(history_df, ["key"], "run_seq"), "shown_in") == [
        run_seqs,
        run_seqs,
    ]
