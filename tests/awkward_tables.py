"""Small synthetic source tables that cover edge cases.

Values are sampled from short lists to produce duplicate keys, tied timestamps and boundary gaps.
Only the keys are guaranteed valid: they are non-null, and rows sharing a key are exact duplicates.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shopstrata.sources.schemas import (
    EVENT_TYPES,
    OPTIONAL_SCHEMAS,
    PAYMENT_TYPES,
    SOURCE_SCHEMAS,
)

TEXTS = [
    *(
        None,
        "",
        "  ",
        " Padded ",
        "padded",
        "tab\there\t",
        "two\nlines",
        "crlf\r\nend",
        "cr\ronly",
    ),
    *(
        'say "hi"',
        'slash\\"',
        "a,b",
        "Ünï",
        "😀",
        "\uff5e",
        "unknown",
        "all",
        "-1",
        "null",
        "#x",
    ),
]
AMOUNTS = [None, *map(Decimal, "0 -0.5 0.01 2.5 24.99 25 100 10000 10000.01".split())]
ZIPS = [
    None,
    "",
    "01234",
    " 01234",
    "22222",
    "33333",
    "44444",
    "99999",
    "1234",
    "12345\n",
    "١٢٣٤٥",
]
STATES = [None, "", " qa", "QA", "xv", "unknown"]
USERS = ["", " user_1", *(f"user_{number}" for number in range(1, 25))]
PRODUCTS = ["", "-1", "PROD_1", *(f"prod_{number}" for number in range(1, 14))]
TRANSLATIONS = [("casa", "home"), ("jogos", " Games"), ("outros", "unknown"), ("", "")]
BAD_EVENT_TIMES = [
    *(
        None,
        "",
        "not set",
        "2024-02-30T10:00:00",
        "2024-03-01T24:00:00",
        "2024-03-01T10:00:60",
    ),
    *(
        "2024-03-01 10:00:00",
        "2024-03-01T10:00:00Z",
        "2024-03-01T10:00:00.5",
        "2024-3-1T10:00:00",
    ),
    *(" 2024-03-01T10:00:00", "2024-03-01T10:00:00\n", "٢٠٢٤-03-01T10:00:00"),
]
# Near the Unix epoch, a year boundary, both DST transitions and the jobs' cutoff dates.
EDGE_CASE_TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 10),
    datetime(2023, 12, 31, 23, 30),
    datetime(2024, 1, 1),
    datetime(2024, 3, 10, 1, 30),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 4, 2),
    datetime(2024, 7, 1),
    datetime(2024, 8, 25),
    datetime(2024, 9, 1),
    datetime(2024, 11, 1),
    datetime(2024, 11, 3, 0, 45),
]
# Lines that are deliberately malformed or have unexpected types.
EDGE_CASE_FEED_LINES = [
    *(
        "",
        " \t",
        "[]",
        "null",
        "7",
        '"text"',
        "{}",
        ' {"rating": 3} ',
        '[{"rating": 3}]',
    ),
    *(
        '{"rating": 3',
        '{"rating": 3} x',
        '{"rating": 3}{"rating": 4}',
        '{"rating": 3},{"a": 1}',
    ),
    *(
        '{"rating": 3}]',
        "{'rating': 3}",
        '{"rating": NaN}',
        '{"rating": 03}',
        '{"rating": 3,}',
    ),
    '{"text": "raw\ttab"}',
    '{"title": "same", "title": "same", "style": {"a": 1, "a": 1}}',
    '{"Title": "x", "TITLE": 1, "": 2, "a.b": 3, "a`b c": {}, "line_no": 4, "_ingested_at": 5}',
    '{"user_id": 7, "product_id": {"z": [1, 2.5], "a": null}, "title": true, "text": 4.0}',
    '{"user_id": "user_1",\n"product_id": "prod_1", "rating": 4e0}',
    '{"rating": 1}\r\n{"rating": 2}',
]


class _RandomDataGenerator(random.Random):
    def pick(self, *values):
        return self.choice(values)

    def moment(self) -> datetime:
        offset_secs = self.pick(0, 0, -1e-6, 1e-6, 3600, 86_400, 7 * 86_400)
        return self.choice(EDGE_CASE_TIMESTAMPS[1:]) + timedelta(seconds=offset_secs)

    def maybe_moment(self) -> datetime | None:
        return None if self.random() < 0.15 else self.moment()

    def table(self, size: int, key_indices: tuple[int, ...], make_row) -> list[tuple]:
        """Generate rows that are unique on ``key_indices``, then add duplicates and shuffle."""
        candidates = [make_row() for _ in range(size)]
        rows = list(
            {tuple(row[i] for i in key_indices): row for row in candidates}.values()
        )
        rows += self.choices(rows, k=size // 6)
        self.shuffle(rows)
        return rows


def _generate_clickstream(rng: _RandomDataGenerator) -> list[tuple]:
    def make_event() -> tuple:
        offset_secs = rng.pick(0, 0, 1, 600, 1799, 1800, 1801, 3600, 3601, 5402)
        event_at = rng.choice(EDGE_CASE_TIMESTAMPS) + timedelta(
            days=rng.pick(0, 0, 0, 7), seconds=offset_secs
        )
        delay_secs = rng.pick(
            0, 0, 5, 5, 5, 3599, 3600, 3600.000001, -0.5, -90_000, 200_000
        )
        return (
            f"{rng.getrandbits(40):x}",
            rng.pick(None, "sess_1", "sess_2", ""),
            rng.pick("user_1", "user_1", "user_2", None, "stranger", rng.choice(USERS)),
            rng.pick(
                *EVENT_TYPES * 2, "page_view", " PURCHASE ", "purchase\t", "", None
            ),
            rng.pick(
                "prod_1", "prod_1", "prod_2", None, "gone", *rng.sample(PRODUCTS, 3)
            ),
            (
                rng.choice(BAD_EVENT_TIMES)
                if rng.random() < 0.08
                else event_at.isoformat()
            ),
            rng.pick("mobile", " Mobile", "tablet", "", None),
            rng.pick(
                *(
                    None,
                    None,
                    None,
                    None,
                    "",
                    "no url",
                    "https:///",
                    "https://A.example:80/x",
                ),
                *(
                    "http://a.example?u=http://b.example",
                    "x://b.example#top",
                    "x://(direct)",
                ),
            ),
            event_at + timedelta(seconds=delay_secs),
        )

    return rng.table(900, (0,), make_event)


def _generate_review_feed(rng: _RandomDataGenerator) -> list[tuple]:
    def make_line() -> str:
        fields = {
            "rating": rng.pick(1, 2.0, 4.5, 5, 5.0, 0.5, 6, "4", None, [4]),
            "title": rng.choice(TEXTS),
            "text": rng.choice([*TEXTS, 12]),
            "images": rng.pick(
                [], [{"url": "u", "width": 1}, None], "none", "[1]", {}, None
            ),
            "product_id": rng.pick("prod_1", "prod_2", "prod_3", "", 1, None),
            "user_id": rng.pick("user_1", "user_2", "user_3", "", None),
            "timestamp": rng.pick(
                *(
                    0,
                    -1,
                    1710037800123,
                    1710037800123.0,
                    253402300799999,
                    253402300800000,
                ),
                *("1710037800123", None),
            ),
            "helpful_vote": rng.pick(0, -3, 2.0, 2**63 - 1, 2**63, "2", None),
            "verified_purchase": rng.pick(True, False, "true", 1, None),
        }
        sampled_fields = {
            key: value for key, value in fields.items() if rng.random() < 0.92
        }
        return json.dumps(sampled_fields, ensure_ascii=rng.random() < 0.5)

    lines = [make_line() for _ in range(150)] + EDGE_CASE_FEED_LINES
    lines += rng.choices(lines, k=40)
    return list(zip(rng.sample(range(-(10**7), 10**7), len(lines)), lines))


def _generate_retail_lines(rng: _RandomDataGenerator) -> list[tuple]:
    lines = [
        (
            rng.pick(None, "", "C", "c1", "A1", "C1", "C2", *map(str, range(14))),
            rng.pick(
                None,
                "",
                " ",
                " a1",
                "A1",
                "B",
                "C",
                "D",
                "E",
                "😀",
                "\uff5e",
                *"FGHIJKL",
            ),
            rng.choice(TEXTS),
            rng.pick(None, 0, -2, -30, 1, 1, 2, 3, 12, 2**31 - 1),
            rng.maybe_moment(),
            rng.choice(AMOUNTS),
            rng.pick(None, 1, 1, 1, rng.randrange(20)),
            rng.pick(None, "", "Land"),
        )
        for _ in range(900)
    ]
    sheets = ["Year 2009-2010", "Year 2010-2011", "Year 2010-2011", "Notes - old"]
    return [(*line, rng.choice(sheets)) for line in lines + rng.choices(lines, k=150)]


def generate_edge_case_rows(seed: int) -> dict[str, list[tuple]]:
    rng = _RandomDataGenerator(seed)
    pick = rng.pick
    choice = rng.choice
    timestamp = rng.moment
    nullable_timestamp = rng.maybe_moment

    def make_address() -> tuple:
        return choice(ZIPS), pick(None, " Town", "town", choice(TEXTS)), choice(STATES)

    def make_customer() -> tuple:
        email = pick(
            None, " ", *["nobody@shop.example"] * 4, f" Contact{rng.randrange(5)}"
        )
        phone = pick(
            None, "", f"contact{rng.randrange(9)}", f"CONTACT{rng.randrange(9)} "
        )
        address = pick(
            make_address(),
            ("01234", "town", "QA"),
            ("01234 ", "TOWN", "qa"),
            (None, "", " "),
        )
        return choice(USERS), email, phone, *address, timestamp()

    def make_seller() -> tuple:
        return rng.randrange(-1, 9), choice(TEXTS), *make_address(), timestamp()

    def make_product() -> tuple:
        category = pick(None, "", "casa", "casa", "Casa", "jogos", "livros", "outros")
        dimensions = (pick(None, 0, 5, 5, 5, 5) for _ in range(3))
        weight = pick(None, 0, 499, 500, 4999, 5000)
        text_fields = choice(TEXTS), category, choice(TEXTS)
        return (
            choice(PRODUCTS),
            *text_fields,
            choice(AMOUNTS),
            weight,
            *dimensions,
            timestamp(),
        )

    def make_geolocation() -> tuple:
        coords_by_zip = {
            "01234": (10.0, 20.0),
            "22222": (10.5, 24.0),
            "33333": (-10.0, -160.0),
        }
        zip_prefix = pick("", " 01234", "44444", *coords_by_zip)
        coords = coords_by_zip.get(zip_prefix, (0.0, 0.0))
        edge_case_coords = pick(
            (None, 1.0),
            (float("nan"), 1.0),
            (91.0, 0.0),
            (-0.0, 0.0),
            (1.0, float("inf")),
        )
        return (
            zip_prefix,
            *pick(coords, coords, edge_case_coords),
            pick(None, "", "b", " B", "a"),
            choice(STATES),
        )

    def make_order() -> tuple:
        method = pick(
            None, "", "1-Express ", "007-a-b", "1234-x", "9-", "-x", "2-a\nb", "van"
        )
        return (
            rng.randrange(-3, 110),
            pick("user_1", None, "stranger", *rng.sample(USERS, 5)),
            pick("created", " DELIVERED", "lost", "", None, "Canceled ", "shipped"),
            method,
            *(nullable_timestamp() for _ in range(4)),
            pick(None, date(2024, 7, 1), timestamp().date()),
            timestamp(),
        )

    def make_order_item() -> tuple:
        return (
            rng.randrange(-3, 120),
            rng.randrange(3),
            pick(None, "gone", *rng.sample(PRODUCTS, 6)),
            pick(None, 1, rng.randrange(-1, 11)),
            choice(AMOUNTS),
            choice(AMOUNTS),
            pick(
                None,
                None,
                "",
                "SAVE10",
                " save10",
                "SAVE10\n",
                "10",
                f"X{rng.randrange(20)}",
            ),
            choice(AMOUNTS),
            pick(None, None, timestamp()),
            pick(None, "", "damaged", " Damaged", "wrong size", "other"),
            timestamp(),
        )

    def make_payment() -> tuple:
        payment_type = pick(*PAYMENT_TYPES, " Voucher", " ", None)
        key = rng.randrange(-52, 125), rng.randrange(2)
        return *key, payment_type, pick(None, 0, 1, 24, 25), choice(AMOUNTS)

    def make_review() -> tuple:
        key = rng.randrange(40), rng.randrange(90, 120)
        return (
            *key,
            pick(None, 0, 1, 2, 3, 5, 6),
            choice(TEXTS),
            choice(TEXTS),
            nullable_timestamp(),
        )

    return {
        "clickstream": _generate_clickstream(rng),
        "market_customers": rng.table(150, (0, -1), make_customer),
        "market_sellers": rng.table(25, (0, -1), make_seller),
        "market_products": rng.table(40, (0, -1), make_product),
        "category_translation": TRANSLATIONS,
        "market_geolocation": [make_geolocation() for _ in range(120)],
        "market_orders": rng.table(220, (0, -1), make_order),
        "market_order_items": rng.table(400, (0, 1, -1), make_order_item),
        "market_payments": rng.table(300, (0, 1), make_payment),
        "market_reviews": rng.table(120, (0, 1), make_review),
        "retail_lines": _generate_retail_lines(rng),
        "review_feed": _generate_review_feed(rng),
        "order_cancellations": [
            (rng.randrange(80), rng.maybe_moment(), None) for _ in range(90)
        ],
    }


def write_tables(folder: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write every source table to ``folder``; those missing from ``rows_by_table`` are empty."""
    for name, ddl in (SOURCE_SCHEMAS | OPTIONAL_SCHEMAS).items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [
            dict(zip(schema.names, row, strict=True))
            for row in rows_by_table.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)
