"""Synthetic market test data with deliberately corrupted text, extreme values, ties and gaps."""

import random
import unicodedata
from datetime import timedelta

from forecourt.schemas import LISTING_COLUMNS
from forecourt.settings import DEFAULT_BRAND, DEFAULT_MODEL
from tests.support import TODAY, days_ago, make_listing, make_manifest, write_tables

DEFAULT_NAME = f"{DEFAULT_BRAND} {DEFAULT_MODEL}"
NAMES = [
    *[DEFAULT_NAME] * 6,
    f"{DEFAULT_NAME} " + "덤 " * 1500,
    DEFAULT_NAME.replace(" ", "\N{NO-BREAK SPACE}"),
    "\n" + DEFAULT_NAME.replace(" ", " \t\N{IDEOGRAPHIC SPACE}") + "\r\n",
    unicodedata.normalize("NFD", DEFAULT_NAME),
    f"Other {DEFAULT_MODEL}",
    f"other {DEFAULT_MODEL}",
    *(f"Other 모델{number}" for number in range(12)),
    *(f"상표{number} 한별" for number in range(8)),
    '\N{AUTOMOBILE} "18", 휠\\',
    "\N{FULLWIDTH LATIN CAPITAL LETTER A} x\x1fy",
    "* *",
    DEFAULT_BRAND,
    "",
    " \N{NO-BREAK SPACE}",
]
PLANS = [
    "할부 월 20만원",
    "할부 월 21만원",
    "할부 월 20만원 | 렌트 월 30만원",
    "리스 월 020 | 할부 월 20만원",
    " 할부 월 \N{NO-BREAK SPACE}7만원\n",
    "장기 렌트 월 9만원",
    "할부 월 5만원 | 할부 월 05만원",
    " 월 1만원",
    "할만원부 월 2만원0",
]
INVALID_PLANS = [
    "",
    "할부 월 1,050만원",
    "할부 월45만원",
    "할부 월 1만원 | ",
    "a 월 1 월 2",
    "a 월 ٣",
]
COLUMN_CHOICES = {
    "name": NAMES,
    "price": [1000, 1000, 990, 980, 979, 500, 10_000, 0, -5, 2_000_000_000],
    "pc_type": PLANS,
    "model_year": [
        *["2020-05"] * 8,
        "2020-11",
        "2018-01",
        "2020-13",
        "20-05",
        "",
        "2031-01x",
    ],
    "km": [
        0,
        0,
        300,
        500,
        501,
        4090,
        4100,
        8191,
        8192,
        8500,
        70_000,
        -(2**31),
        2**31 - 1,
    ],
    "fuel": [*["가솔린"] * 5, "디젤", "디젤 ", "", "*"],
    "area": ["강변", "강변 ", "산골", "섬", "외딴곳", ""],
}
BRANCHES = [{"area": "강변", "region": "북부"}, {"area": "섬", "region": "지도 밖"}]
MAP_REGIONS = [
    {"region": region, "ord": index, "lat": 35.5 + index, "lng": 127.25}
    for index, region in enumerate(["북부", "경기", "빈 곳"])
]
MODELS = [
    *(
        (DEFAULT_BRAND, model)
        for model in ("욘세덴", "욘세덴 VQ7", "욘세덴 ZK", "", "덤 덤 덤 끝")
    ),
    *(("Other", f"모델{number}") for number in range(11)),
    *(
        (brand, "한별")
        for brand in ("상표1", "상표12", "상표2", "상표2", "other", "Two Words")
    ),
]


def _random_sales_book(rng):
    entries = [{"entry_id": -1}]
    for entry_id in range(400):
        name = rng.choice([*NAMES[:-1], *map(" ".join, MODELS), "TwoWords 한별"])[:60]
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(name) + 1)
            name = (
                name[:pos]
                + rng.choice(["", "", "x", " "])
                + name[pos + rng.randrange(2) :]
            )
        entries.append(
            {"entry_id": entry_id, "name": rng.choice(["", "", "특가 "]) + name}
        )
    return entries + entries[:9]


def _random_listing(rng, id):
    row = make_listing(
        id, **{name: rng.choice(options) for name, options in COLUMN_CHOICES.items()}
    )
    return row | ({"url": "shared"} if rng.random() < 0.3 else {})


def _random_state(rng, ids):
    tables = {"vehicles": [], "offers": [], "sale_status": []}
    for id in ids:
        row, listed_at = _random_listing(rng, id), days_ago(
            rng.choice([*range(-1, 24), 61, 95])
        )
        is_sold = rng.random() < 0.65
        has_sale_date = is_sold == (rng.random() < 0.9)
        sold_at = (
            listed_at + timedelta(days=rng.randint(-1, 15)) if has_sale_date else None
        )
        prices = [row["price"]] * 9 + [777]
        rows_by_table = {
            "vehicles": [row],
            "offers": [
                row
                | {"pc_type": plan, "monthly_cost": rng.randint(1, 3), "price": price}
                for plan, price in zip(
                    rng.sample(["할부", "렌트", "", "할부 "], rng.randint(1, 3)),
                    rng.choices(prices, k=3),
                )
            ],
            "sale_status": [
                {
                    "id": id,
                    "crawled_at": listed_at,
                    "is_sold": is_sold,
                    "sold_at": sold_at,
                }
            ],
        }
        for name, table in tables.items():
            table += rows_by_table[name] if rng.random() < 0.92 else []
    return tables


def _random_snapshot(rng, inventory, active_ids, run_seq, day):
    rows = []
    for id in inventory:
        if rng.random() < 0.12:
            active_ids ^= {id}
        if rng.random() < 0.15:
            column = rng.choice([*COLUMN_CHOICES, "price"])
            inventory[id] = inventory[id] | {column: rng.choice(COLUMN_CHOICES[column])}
        if id in active_ids:
            row = inventory[id] | {"run_seq": run_seq, "crawled_at": day}
            benign_duplicates = [
                row,
                row | {"crawled_at": day - timedelta(days=1)},
                row | {"crawled_at": day + timedelta(days=1)},
                row | {"pc_type": "구독 월 3만원", "price": 450},
                row | {rng.choice(LISTING_COLUMNS): None},
            ]
            rows += [
                row,
                *(duplicate for duplicate in benign_duplicates if rng.random() < 0.05),
            ]
    faults = [
        {"pc_type": rng.choice(INVALID_PLANS)},
        {"pc_type": "x 월 1만원 | y 월 1만원 | x 월 2만원"},
        {"km": 12_345},
        {"price": 12_345},
    ]
    return rows + [rows[0] | fault for fault in faults if rows and rng.random() < 0.03]


def make_edge_case_tables(seed=1):
    """Return the tables as lists of records, with over 64 accepted runs and ``run_seq`` starting below zero."""
    rng = random.Random(seed)
    ids = [-1, 0, 2**62, *range(1, 200)]
    inventory = {id: _random_listing(rng, id) for id in [*ids[:22], *range(900, 908)]}
    active_ids = set(list(inventory)[::2])
    listings = []
    runs = []
    for index, run_seq in enumerate(sorted(rng.sample(range(-5, 200), 110))):
        day = TODAY + timedelta(days=index // 4 + 2 * (index // 50) - 2 * (index == 70))
        if rng.random() < 0.96:
            complete = rng.choices([True, False, None], [30, 1, 1])[0]
            runs.append(
                make_manifest(run_seq, day, rng.choice([0, 0.5, 8.9, 23.9]), complete)
            )
        if rng.random() < 0.96:
            listings += _random_snapshot(rng, inventory, active_ids, run_seq, day)
    rng.shuffle(listings)
    state = _random_state(rng, ids)
    unchanged_vehicles = [
        row for row in state["vehicles"] if row["id"] in range(100, 110)
    ]
    staged_plans = [
        row
        | {
            "pc_type": plan,
            "monthly_cost": 2,
            "crawled_at": days_ago(rng.randint(-2, -1)),
        }
        for row in [*inventory.values(), *unchanged_vehicles]
        for plan in rng.choices(["할부", "렌트", ""], k=3)
    ]
    return state | {
        "listings": listings,
        "crawl_runs": runs,
        "staged_plans": staged_plans,
        "branches": BRANCHES,
        "map_regions": MAP_REGIONS,
        "model_catalog": [
            dict(model_id=n, brand=b, model=m) for n, (b, m) in enumerate(MODELS)
        ],
        "sales_book": _random_sales_book(rng),
    }


def write_edge_case_tables(data_dir, seed=1):
    return write_tables(data_dir, **make_edge_case_tables(seed))
