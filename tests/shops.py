"""Synthetic shop datasets for the tests, including deliberately corrupted CSV records."""

import random

from starlane.sources.schemas import SCHEMAS


def table(columns, *rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


TINY_TABLES = {
    "shop_orders": table(
        "order_id customer_id order_status order_purchase_timestamp",
        ("o1", "c1", "delivered", "2017-01-01 10:00:00"),
        ("o2", "c2", "delivered", "2017-01-02 09:30:00"),
        ("o3", "c3", "canceled", "2017-01-07 12:00:00"),
        ("o4", "c1", "delivered", "2017-03-15 08:00:00"),
        ("o5", "c3", "delivered", None),
        ("o6", "c2", None, "2017-01-01 10:00:00"),
    ),
    "order_items": table(
        "order_id order_item_no product_id seller_id price freight_value",
        ("o1", 1, "p1", "s1", "10.00", "1.00"),
        ("o1", 1, "p1", "s1", "10.00", "1.00"),
        ("o2", 1, "p2", "s1", "20.01", "2.00"),
        ("o3", 1, "p1", "s1", "99.00", "9.00"),
        ("o4", 1, "p3", "s1", "30.00", None),
        ("o5", 1, "p9", "s1", "5.00", "0.50"),
        ("o6", 1, "p1", "s1", "7.00", "0.70"),
        ("o9", 1, "p1", "s1", "8.00", "0.80"),
    ),
    "order_payments": table(
        "order_id payment_sequential payment_value payment_installments",
        ("o1", 1, "12.00", 1),
        ("o1", 2, "10.00", 3),
        ("o2", 1, "22.01", 2),
    ),
    "shop_customers": table(
        "customer_id customer_unique_id customer_city customer_state customer_zip_code_prefix",
        ("c1", "u1", "beta", "AA", "01310"),
        ("c1", "u1", "alpha", "ZZ", "01310"),
        ("c1", None, "aaa", "AA", "00001"),
        ("c2", "u1", "alpha", "AA", "01310"),
        ("c3", "u2", "são gama", "BB", "20000"),
    ),
    "products": table(
        "product_id product_category_name product_weight_g",
        ("p1", "cat_a", 100),
        ("p2", "cat_x", 2000),
        ("p3", None, None),
    ),
    "sellers": table(
        "seller_id seller_city seller_state seller_zip_code_prefix",
        ("s1", "delta", "CC", "00420"),
    ),
    "category_names": table(
        "product_category_name product_category_name_english", ("cat_a", "toys")
    ),
}

# The first customer changes address between two purchases. The two zip code areas are 334 km apart.
CHANGING_TABLES = {
    "shop_orders": table(
        "order_id customer_id order_status order_purchase_timestamp"
        " order_estimated_delivery_date order_delivered_customer_date",
        ("o1", "c1", "delivered", "2024-01-10", "2024-01-15", "2024-01-15 18:00:00"),
        ("o2", "c1", "delivered", "2024-03-05", "2024-03-10", "2024-03-17 18:00:00"),
        ("o3", "c2", "delivered", "2024-01-20", "2024-02-01", "2024-02-09 06:00:00"),
        ("o4", "c3", "delivered", "2024-02-29", None, None),
    ),
    "order_items": table(
        "order_id seller_id price freight_value",
        ("o1", "s1", "100.00", "10.00"),
        ("o2", "s1", "50.00", "5.00"),
        ("o3", "s1", "20.00", "6.00"),
        ("o4", "s1", "40.00", "2.00"),
    ),
    "shop_customers": table(
        "customer_id customer_unique_id customer_state customer_zip_code_prefix",
        ("c1", "u1", "AA", "10000"),
        ("c2", "u2", "BB", "20000"),
        ("c3", "u3", "BB", "99999"),
    ),
    "customer_updates": table(
        "update_id customer_id customer_unique_id customer_state updated_at",
        (1, "c1", "u1", "BB", "2024-02-01"),
        (2, "c1", "u1", "BB", "2024-02-15"),
        (4, "c4", "u4", "CC", "2024-03-01"),
        (3, "c4", "u4", "AA", "2024-03-01"),
    ),
    "order_reviews": table(
        "review_id order_id review_score",
        ("r1", "o1", 5),
        ("r2", "o2", 3),
        ("r3", "o3", 1),
    ),
    "sellers": table("seller_id seller_zip_code_prefix", ("s1", "10000")),
    "geolocation": table(
        "geolocation_zip_code_prefix geolocation_lat geolocation_lng",
        ("10000", 0.0, 0.0),
        ("20000", 0.0, 3.0),
    ),
}

EDGE_CASE_STRINGS = [
    "plain",
    "Plain",
    " padded ",
    "",
    "  ",
    "a,b",
    'say "hi"',
    '"',
    "line\nbreak",
    "carriage\r\nreturn\r",
    "back\\slash\\",
    "#hash",
    "s\N{LATIN SMALL LETTER A WITH TILDE}o",
    "sa\N{COMBINING TILDE}o",
    "\N{PACKAGE}",
    "\N{FULLWIDTH TILDE}",
    "null",
]
_TIMESTAMPS = [
    "2023-12-31 23:59:59.999999",
    "2024-01-01 00:00:00",
    "2024-02-29 12:00:00",
    "2024-03-10 02:30:00",
    "2024-09-08 00:30:00",
    "2024-09-08 21:00:00.5",
    "2024-09-14 08:00:00",
    "2024-09-15 08:00:00",
    "2024-10-05 08:00:00",
    "2025-01-01 00:00:00",
    "2025-09-07 00:00:00",
    "2027-02-01 10:00:00",
]
_AMOUNTS = [
    "0.00",
    "0.01",
    "-0.02",
    "-15.50",
    "9.99",
    "10.00",
    "20.01",
    "149.90",
    "2500.00",
]
_STATUSES = ["delivered"] * 12 + ["Delivered", "delivered ", "canceled", "returned", ""]
_RAW_VALUES = {
    "order_purchase_timestamp": [
        *[timestamp for timestamp in _TIMESTAMPS if "." not in timestamp] * 3,
        "2025-02-30 10:15:00",
        "2025-01-01 24:00:00",
        "2025-1-1 10:00:00",
        "2025-01-01T10:00:00",
        "2025-01-01 10:00:00\n",
    ],
    "price": [*_AMOUNTS * 3, "7", "7.5", "12,50", "1.234", "1e3", " 5", ".5", "1" * 17],
    "review_score": [
        "1",
        "5",
        "007",
        "five",
        "-1",
        "1234567890",
        "\N{ARABIC-INDIC DIGIT FIVE}",
    ],
    "extra": ["1", "2147483648", "-9223372036854775808", "0" * 30 + "1"],
    "huge": ["1", "9223372036854775808"],
}


def _make_skewed_ids(prefix, count):
    """Return a pool of ids in which the first is a hot key, sampled about a third of the time."""
    return [f"{prefix}{i}" for i in range(count)] + [f"{prefix}0"] * (count // 2)


def _get_value_pool(column, data_type):
    pools_by_column = {
        "order_id": _make_skewed_ids("o", 130),
        "customer_id": _make_skewed_ids("c", 70),
        "customer_unique_id": _make_skewed_ids("u", 40),
        "product_id": _make_skewed_ids("p", 30),
        "seller_id": _make_skewed_ids("s", 9),
        "review_id": _make_skewed_ids("r", 60),
        "order_status": _STATUSES,
        "product_category_name": [f"k{i}" for i in range(16)] + ["K1", "k1 "],
        "product_weight_g": [0, -1, 999, 1000, 2500, 2**31 - 1],
        "product_length_cm": [0, 20, 2**31 - 1],
    }
    if column in pools_by_column:
        return pools_by_column[column]
    if column.endswith("state"):
        return ["AA", "AA", "AA", "BB", "aa", ""]
    if column.endswith("prefix"):
        return ["01310", "01310", "1310", "20000", "00001"]
    return {
        "string": EDGE_CASE_STRINGS,
        "int": [0, 1, 2, 3, 5, 10, -1],
        "double": [
            0.0,
            -0.0,
            1.5,
            -23.25,
            90.0,
            -120.5,
            181.0,
            float("nan"),
            float("inf"),
        ],
        "decimal(18,2)": _AMOUNTS,
        "timestamp_ntz": _TIMESTAMPS,
    }[data_type]


def make_edge_case_tables(seed):
    """Generate all sources with nulls, duplicates, ties, skew, orphan keys and edge-case values."""
    rng = random.Random(seed)

    def make_rows(table_name, count, non_null_columns="", make_id=None):
        rows = [
            {
                field.name: (
                    None
                    if field.name not in non_null_columns.split()
                    and rng.random() < 0.12
                    else rng.choice(
                        _get_value_pool(field.name, field.dataType.simpleString())
                    )
                )
                for field in SCHEMAS[table_name]
                if field.name != "update_id"
            }
            for _ in range(count)
        ]
        if make_id:
            rows = [
                row | {SCHEMAS[table_name].names[0]: make_id(i)}
                for i, row in enumerate(rows)
            ]
        return rows

    def with_duplicates(rows):
        return rows + rng.choices(rows, k=len(rows) // 8)

    required_update_columns = "order_id customer_id updated_at received_at"
    orders = make_rows("shop_orders", 120, "customer_id", "o{}".format)
    orders[0]["order_status"] = "delivered"
    customer_updates = make_rows("customer_updates", 90, required_update_columns, int)
    return {
        "shop_orders": orders,
        "order_items": with_duplicates(
            make_rows("order_items", 500, "order_id order_item_no")
        ),
        "order_payments": with_duplicates(
            make_rows("order_payments", 200, "order_id payment_sequential")
        ),
        "order_reviews": with_duplicates(
            make_rows("order_reviews", 150, "order_id review_id")
        ),
        "shop_customers": with_duplicates(
            make_rows("shop_customers", 160, "customer_id")
        ),
        "products": make_rows("products", 27, make_id="p{}".format),
        "sellers": make_rows(
            "sellers", 14, make_id=lambda i: f"s{i if i < 7 else i + 10}"
        ),
        "category_names": make_rows("category_names", 14, make_id="k{}".format),
        "geolocation": with_duplicates(make_rows("geolocation", 80)),
        "order_updates": with_duplicates(
            make_rows("order_updates", 120, required_update_columns, int)
        ),
        "customer_updates": with_duplicates(_with_noop_updates(customer_updates)),
        "csv_records": _make_raw_files(rng),
    }


def _with_noop_updates(updates):
    noop_updates = [
        u | {"update_id": 1000 + u["update_id"], "updated_at": _TIMESTAMPS[-2]}
        for u in updates
    ]
    return updates + noop_updates[::3]


def _make_raw_files(rng):
    def format_field(text, always_quote):
        needs_quotes = always_quote or any(char in text for char in ',"\r\n')
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    def sample_value(source, column):
        if rng.random() < 0.08:
            return ""
        if column in _RAW_VALUES:
            return rng.choice(_RAW_VALUES[column])
        return str(
            rng.choice(
                _get_value_pool(column, SCHEMAS[source][column].dataType.simpleString())
            )
        )

    corruptions = [str] * 20 + [
        "".format,
        "{},x".format,
        '{},"x'.format,
        'x"{}'.format,
        '""{}'.format,
    ]
    records = []
    for source in ("shop_orders", "order_items", "order_reviews", "shop_customers"):
        columns = SCHEMAS[source].names
        headers = {
            "usual": columns,
            "marked": columns[::-1],
            "quoted": [*columns, "extra", "huge"],
            "short": columns[:-1],
            "twice": [*columns, columns[0], "extra", "extra"],
            "headless": columns,
            "broken": columns,
            "bare": columns,
        }
        for style, header in headers.items():
            lines = [",".join(format_field(name, style == "quoted") for name in header)]
            lines[0] = {"marked": "\N{BYTE ORDER MARK}", "broken": '"'}.get(
                style, ""
            ) + lines[0]
            for _ in range(0 if style == "bare" else 25):
                line = ",".join(
                    format_field(sample_value(source, name), style == "quoted")
                    for name in header
                )
                lines.append(rng.choice(corruptions)(line))
            records += [
                (f"{source}/{style}.csv", record_no, source, line)
                for record_no, line in enumerate(lines)
                if record_no or style != "headless"
            ]
    rng.shuffle(records)
    return table("file_name record_no source_name record_text", *records)
