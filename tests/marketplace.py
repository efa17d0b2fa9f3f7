"""A small synthetic marketplace dataset for tests, with a high proportion of edge-case rows."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from marketlens.sources.schemas import SCHEMAS

NAN = float("nan")

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}
_PREFIXES = ["01234", "1234", "20000", "31", "45678", "12345678", "99999"]
_CITIES = ["alba", "Alba ", "são, josé", 'the "new" town', "back\\slash", None]
_STATES = ["XA", "XA", "XB", "XC", "xa", "É", None]
_COMMENTS = [None, "", " padded ", 'line one\nline "two", \\ and 📦', "#hash"]
_MALFORMED_TIMES = [
    "2025-02-30",
    "2025-01-05T10:00:00",
    "2025-01",
    "soon",
    "0000-01-01",
    "2025-01-05 24:00:00",
]


def generate_marketplace(orders: int = 240, seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for every table. Customer, product and seller IDs each have a hot key in about a third of rows."""
    rng = random.Random(seed)
    choice = rng.choice

    def make_skewed_id(prefix, cardinality):
        return (
            f"{prefix}{0 if rng.random() < 1 / 3 else rng.randrange(cardinality):03d}"
        )

    def make_order(number):
        purchased_at = datetime(2023, 3, 1) + timedelta(
            days=choice([*range(100), *range(160, 420)]), hours=choice(range(24))
        )
        estimated_delivery = datetime(
            purchased_at.year, purchased_at.month, purchased_at.day
        ) + timedelta(days=choice([6, 9, 14]))
        delivered_at = purchased_at + timedelta(days=rng.uniform(2, 12))
        return (
            f"o{number:03d}",
            f"c{rng.randrange(orders + 5):03d}",
            choice(
                ["delivered"] * 14
                + [
                    "Delivered",
                    "delivered ",
                    "shipped",
                    "shipped",
                    "processing",
                    "canceled",
                ]
            ),
            purchased_at,
            choice([purchased_at + timedelta(hours=choice([-1, 2, 30]))] * 15 + [None]),
            choice(
                [delivered_at] * 12
                + [
                    None,
                    purchased_at,
                    estimated_delivery,
                    purchased_at - timedelta(hours=2),
                ]
            ),
            choice([estimated_delivery] * 20 + [None]),
        )

    def make_update(update_id):
        order_id, customer_id, _, *timestamps = make_order(
            choice(range(orders - 25, orders + 10))
        )
        raw_timestamps = [
            timestamp and f"{timestamp:%Y-%m-%d %H:%M:%S}".removesuffix(" 00:00:00")
            for timestamp in timestamps
        ]
        raw_timestamps = [
            choice([text] * 18 + ["", choice(_MALFORMED_TIMES)])
            for text in raw_timestamps
        ]
        status = choice(["delivered", "delivered", "shipped", "processing", "returned"])
        return (
            update_id,
            order_id,
            customer_id,
            status,
            *raw_timestamps,
            datetime(2025, 1, choice([2, 9, 17, 30])),
        )

    def add_duplicates(rows):
        return rows + rng.sample(rows, len(rows) // 10)

    def explode_orders(count_choices):
        return [
            (row, position)
            for row in all_orders
            for position in range(choice(count_choices))
        ]

    all_orders = [make_order(number) for number in range(orders + 10)]
    prices = [5.0, 19.9, 30.0, 49.9, 60.0, 119.99, 250.0] * 2 + [0.0, None, NAN]
    sizes = [10.0, 20.0, 35.0, 50.0] * 2 + [0.0, None, NAN]
    return {
        "market_orders": all_orders[:orders],
        "customers": [
            (
                f"c{number:03d}",
                make_skewed_id("u", orders),
                choice([*_PREFIXES, None]),
                choice(_CITIES),
                choice(_STATES),
            )
            for number in range(orders)
        ],
        "order_items": add_duplicates(
            [
                (
                    row[0],
                    position + 1,
                    make_skewed_id("p", 64),
                    make_skewed_id("s", 12),
                    choice(
                        [row[3] + timedelta(days=days) for days in (-1, 2, 3, 5)]
                        + [None]
                    ),
                    choice(prices),
                    choice(sizes),
                )
                for row, position in explode_orders([0, 1, 1, 1, 2, 2, 3, 6])
            ]
        ),
        "order_payments": add_duplicates(
            [
                (
                    row[0],
                    choice(["card", "card", "voucher", "Wallet", None]),
                    choice([0, 1, 3, None]),
                    choice(prices),
                )
                for row, _ in explode_orders([0, 1, 1, 1, 3])
            ]
        ),
        "order_reviews": add_duplicates(
            [
                (row[0], choice([1, 3, 4, 5, 5, None]), choice(_COMMENTS), row[5])
                for row, _ in explode_orders([0, 1, 1, 1, 2])
            ]
        ),
        "products": [
            (
                f"p{number:03d}",
                choice(["casa", "lar", "moda", "jogos", "Casa", "zona", None]),
                *(choice(sizes) for _ in range(4)),
                choice([1, 2, 4, None]),
                choice([12, None, None, None]),
            )
            for number in range(60)
        ],
        "category_translations": [
            ("casa", "home"),
            ("lar", "home"),
            ("moda", "fashion"),
            ("jogos", None),
        ],
        "sellers": [
            (f"s{number:03d}", choice(_PREFIXES[:5]), choice(_CITIES), choice(_STATES))
            for number in range(10)
        ],
        "geolocation": add_duplicates(
            [
                (
                    prefix,
                    choice([-20 - index + rng.random()] * 4 + [None, NAN]),
                    -100 + 3 * index + rng.random(),
                )
                for index, prefix in enumerate(_PREFIXES[:-1])
                for _ in range(6)
            ]
        ),
        "order_updates": add_duplicates(
            [make_update(update_id) for update_id in rng.sample(range(1_000), 90)]
        ),
    }


def inject_nulls(tables: dict[str, list[tuple]]) -> dict[str, list[tuple]]:
    """Return the tables with prices, review scores, categories, states and latitudes set to null in nearly all rows."""
    null_columns = {
        "price",
        "review_score",
        "product_category_name",
        "customer_state",
        "seller_state",
        "geolocation_lat",
    }

    def nullify_columns(table, row):
        return tuple(
            None if name in null_columns else value
            for name, value in zip(SCHEMAS[table], row)
        )

    tables_with_nulls = {
        table: rows[:2] + [nullify_columns(table, row) for row in rows[2:]]
        for table, rows in tables.items()
    }
    return tables_with_nulls | {
        "category_translations": tables["category_translations"]
    }


def write_rows(path: Path, table: str, rows: list[tuple]) -> None:
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in SCHEMAS[table].items()}
    )
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    output_dir.mkdir(exist_ok=True)
    for table, rows in tables.items():
        write_rows(output_dir / f"{table}.parquet", table, rows)
    return str(output_dir)
