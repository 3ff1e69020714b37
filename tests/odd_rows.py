"""Synthetic shop data for tests, with a high rate of edge cases that are rare in real feeds."""

import random
from itertools import cycle

from tests.support import (
    CART,
    VIEW,
    click,
    day,
    product,
    purchase,
    sale,
    stock_reports,
    trend,
)

NUM_DAYS = 66

_SOLD_PRODUCT_IDS = ["A"] * 6 + [
    "B",
    "C",
    "D",
    "E",
    "É",
    "🎁",
    "Ａ",
    "a",
    " A",
    "NEW",
    "",
    None,
]
_SEEN_PRODUCT_IDS = [*_SOLD_PRODUCT_IDS, "VIEWED", "LATE"]
_CATEGORIES = ["Garden", "Garden", "Toys", "garden", "Café", "Café", "Unused", None]
_NAMES = [
    " éCRIN XL ",
    "   ",
    "",
    None,
    '\tsay "hi",\nback\\slash',
    "Lamp LED",
    "a\r\nb\rc",
]
_PRICES = ["10", "10", " 2.505 ", "1e1", "+.5", "", None]
_AMOUNTS = [
    "10",
    "10",
    "20",
    "30.00",
    " 7 ",
    "+3.005",
    ".5",
    "1.5e2",
    "0.005",
    "99999999.99",
]
_BAD_AMOUNTS = [
    None,
    "",
    "  ",
    "-3",
    "0.004",
    "12,50",
    "NaN",
    "9.90 €",
    "99999999.995",
    "1_0",
]
_ACTIONS = (
    [VIEW] * 5 + [CART] * 4 + ["Visite Produit", " ajout au panier", "recherche", None]
)

# Includes pairs exactly at, and one second past, the 5, 10 and 30 minute thresholds.
_TIMES = [
    *(
        "00:00:00",
        "00:02:00",
        "12:00:00",
        "12:00:00",
        "12:05:00",
        "12:05:01",
        "12:10:00",
    ),
    *("12:10:01", "12:40:01", "13:10:02", "23:57:00", "23:59:59"),
]
_ARRIVAL_DELAY_DAYS = [1] * 10 + [0, 2, 3, 3, 4, 20]


def generate_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate rows for every raw table, as keyword arguments for ``write_shop``."""
    rng = random.Random(7)
    return {
        "catalog": _catalog(rng),
        "updates": _add_duplicates(rng, _generate_catalog_updates(rng)),
        "sales": _add_duplicates(rng, _generate_sales(rng)),
        "clicks": _add_duplicates(rng, _clicks(rng)),
        "trends": _add_duplicates(rng, _trends(rng)),
        "files": [
            (1, 1, "clickstream.json", "é"),
            (2, 1, "notes", "x"),
            (3, 2, "notes", None),
        ],
        "stock": _add_duplicates(rng, _generate_stock_reports(rng)),
        "purchases": _add_duplicates(rng, _generate_purchases(rng)),
    }


def _add_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.sample(rows, len(rows) // 10)
    rng.shuffle(rows)
    return rows


def _sample_landing_day(rng: random.Random, event_day: int) -> int:
    return min(event_day + rng.choice(_ARRIVAL_DELAY_DAYS), NUM_DAYS + 1)


def _catalog(rng: random.Random) -> list[tuple]:
    product_ids = ["A", "B", "B", "C", "D", "E", "É", "🎁", "Ａ", "IDLE", "", None]
    return [
        *(
            product(product_id)
            for product_id in ("A", "C", "C", "VIEWED", "LATE", "UNDATED", "STOPPED")
        ),
        *(
            product(product_id, rng.choice(_CATEGORIES), rng.choice(_PRICES), name)
            for product_id, name in zip(product_ids, cycle(_NAMES))
        ),
    ]


def _generate_catalog_updates(rng: random.Random) -> list[tuple]:
    rows = []
    for update_id in range(1, 60):
        update_day = rng.randrange(1, NUM_DAYS, 6)
        product_fields = product(
            rng.choice(["A", "B", "C", "D", "NEW", "", None]),
            rng.choice(["Garden", "Garden", None]),
            rng.choice(["10", "10.00", "20", None]),
            rng.choice(["Spade", "SPADE "]),
        )
        delisted = rng.choice([True, False, False, None])
        rows.append(
            (
                update_id,
                *product_fields,
                delisted,
                day(update_day),
                day(rng.choice([update_day + 1, NUM_DAYS + 1])),
            )
        )
    return rows


def _generate_sales(rng: random.Random) -> list[tuple]:
    rows = [
        sale("STOPPED", 1),
        sale("LATE", 10, landed=NUM_DAYS + 1),
        sale("UNDATED", None, 2, landed=NUM_DAYS),
        sale("B", None, None, landed=NUM_DAYS + 1),
        sale("D", 50, 2_000_000_000),
        sale("A", NUM_DAYS),
    ]
    for _ in range(500):
        sale_day = rng.choice(
            [day_number for day_number in range(1, NUM_DAYS) if day_number != 30]
        )
        row = sale(
            rng.choice(_SOLD_PRODUCT_IDS),
            sale_day,
            rng.choice([1, 1, 1, 2, 3, 9, 0, -1, None, ""]),
            rng.choice(_AMOUNTS),
            at=rng.choice(_TIMES),
            order=rng.choice([None, "", *[f"O{rng.randrange(300)}"] * 10]),
            landed=_sample_landing_day(rng, sale_day),
        )
        if rng.random() < 0.15:
            row = (
                row[0],
                "00/00/0000",
                row[2],
                "deux",
                rng.choice(_BAD_AMOUNTS),
                row[5],
            )
        rows.append(row)
    return rows


def _clicks(rng: random.Random) -> list[tuple]:
    rows = [
        click("UNDATED", 3),
        click("UNDATED", 4, "recherche"),
        click("A", 0),
        # Clock skew, and a local time in the DST gap of the test session's time zone.
        click("A", 4000, landed=5),
        click("A", 70, at="02:30:00", landed=NUM_DAYS + 1),
        *(
            click(rng.choice(_SEEN_PRODUCT_IDS), 9, user="ROBOT", session=f"R{n % 3}")
            for n in range(100)
        ),
        *(click("A", 9, user=None, session=None) for _ in range(100)),
        *(
            click(product_id, 11, CART, session=f"{pair}{session_index}")
            for pair in ("PQ", "QR", "XY")
            for session_index in range(3)
            for product_id in pair
        ),
    ]
    for session_index in range(260):
        session_day, user = rng.randrange(1, NUM_DAYS), rng.choice(
            ["U1", "U1", "U2", "u1", "", None]
        )
        product_ids = rng.choices(_SEEN_PRODUCT_IDS, k=2)
        rows += [
            click(
                rng.choice(product_ids),
                rng.choice(
                    [session_day] * 12 + [session_day + 1, session_day + 1, None]
                ),
                rng.choice(_ACTIONS),
                at=rng.choice(_TIMES),
                session=rng.choice([f"S{session_index}"] * 12 + ["S0", None]),
                user=user,
                landed=_sample_landing_day(rng, session_day),
            )
            for _ in range(8)
        ]
    redelivered_rows = [
        row for row in rng.sample(rows, 80) if row[1] and row[5] < day(NUM_DAYS)
    ]
    return rows + [
        (row[0], row[1].replace("T", " "), *row[2:5], row[5] + (day(1) - day(0)))
        for row in redelivered_rows
    ]


def _trends(rng: random.Random) -> list[tuple]:
    days = [
        day_number for day_number in range(-3, NUM_DAYS) if not 20 < day_number < 35
    ]
    rows = [
        ("epoch", "61", "1704239999", "Garden", day(3)),
        ("reads as seconds", "62", "20240103", "Garden", day(4)),
        ("before 1970", "63", "-1", "Toys", day(4)),
        (None, None, None, None, day(4)),
        trend("Garden", 25, 99, landed=NUM_DAYS + 1),
    ]
    for trend_day in rng.choices(days, k=200):
        popularity = rng.choice([None, *rng.sample(range(101), 9)])
        rows.append(
            trend(
                rng.choice(_CATEGORIES),
                trend_day,
                popularity,
                landed=_sample_landing_day(rng, trend_day),
            )
        )
    return rows


def _generate_stock_reports(rng: random.Random) -> list[tuple]:
    levels = [0, 0, 0, -2, 1, 5, 40, None, 2_000_000_000]
    return stock_reports(
        *(
            (
                rng.choice(_SEEN_PRODUCT_IDS),
                rng.randrange(-2, NUM_DAYS + 3),
                rng.choice(levels),
                rng.randint(1, 2),
            )
            for _ in range(900)
        )
    )


def _generate_purchases(rng: random.Random) -> list[tuple]:
    rows = []
    for purchase_id in range(200):
        order_day = rng.choice(
            [rng.randrange(-9, NUM_DAYS), NUM_DAYS - 1, NUM_DAYS, NUM_DAYS + 1]
        )
        receipts = [
            (
                rng.choice([order_day + 2, order_day + 2, order_day + 5, None]),
                rng.choice([3, 3, 6, -3, 0, None]),
            )
            for _ in range(rng.randrange(4))
        ]
        *order_fields, receipt_records = purchase(
            purchase_id,
            rng.choice(_SOLD_PRODUCT_IDS),
            order_day,
            rng.choice([0, 2, 5, 9, None]),
            rng.choice([3, 6, 6, 0, -1, None]),
            *receipts,
            supplier=rng.choice([1, 1, 2, None]),
            cancelled=rng.choice([False, False, None, True]),
        )
        rows.append(
            (
                *order_fields,
                rng.choice(
                    [receipt_records, receipt_records, [None, *receipt_records], None]
                ),
            )
        )
    return rows
