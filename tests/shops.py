"""Small shop datasets for tests. All rows are synthetic, and malformed values are intentional."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

ID = pa.int64()
TEXT = pa.string()
TIME = pa.timestamp("us")
NUMBER = pa.float64()
NAN = float("nan")

_LINK_SCHEMA = {"time_date": TEXT, "customer_id": ID, "list_product_id": TEXT}
SCHEMAS = {
    "purchases": {
        "time_date": TIME,
        "customer_id": ID,
        "product_id": ID,
        "price": NUMBER,
        "sold_via": TEXT,
        "loaded_at": TIME,
    },
    "purchase_feed": {"file_name": TEXT, "line_no": ID, "line_text": TEXT},
    "customers": {"customer_id": ID}
    | dict.fromkeys(
        ("age", "tier", "home_area", "postal_code", "newsletter", "joined_on"), TEXT
    ),
    "products": {"product_id": ID}
    | dict.fromkeys(
        ("department", "product_family", "colour", "pack_size", "weight_kg", "blurb"),
        TEXT,
    ),
    "type_manifest": {
        "entry_no": ID,
        "entry_group": TEXT,
        "field_name": TEXT,
        "dtype": TEXT,
    },
    "train_links": _LINK_SCHEMA,
    "validation_links": _LINK_SCHEMA,
    "to_predict": {"request_pos": ID, "customer_id": ID},
    "scored_pairs": {
        "customer_id": ID,
        "product_id": ID,
        "model_name": TEXT,
        "score": NUMBER,
        "bought": pa.int32(),
    },
    "prediction_lines": {"line_no": ID, "line_text": TEXT},
}

MANIFEST_SECTIONS = {
    "pkeys": {"customer_id": "int64", "product_id": "int64"},
    "src_entity": {
        "age": "Int64",
        "tier": "category",
        "home_area": "category",
        "postal_code": "category",
        "newsletter": "boolean",
        "joined_on": "datetime64[ns]",
    },
    "tar_entity": {
        "department": "category",
        "product_family": "category",
        "colour": "category",
        "pack_size": "Int64",
        "weight_kg": "float64",
        "blurb": "string",
    },
}
_MANIFEST_ENTRIES = [
    (section, *entry)
    for section, dtypes in MANIFEST_SECTIONS.items()
    for entry in dtypes.items()
]
MANIFEST_ROWS = [
    (entry_no, *entry) for entry_no, entry in enumerate(_MANIFEST_ENTRIES, start=1)
]

FEATURE_COLUMNS = [
    *(
        "time_date",
        "age",
        "tier",
        "home_area",
        "postal_code",
        "newsletter",
        "joined_on",
    ),
    *("last_purchase_date", "first_purchase_date", "total_purchases", "total_spent"),
    *(
        "department",
        "product_family",
        "colour",
        "pack_size",
        "weight_kg",
        "average_price",
        "price_std",
        "popularity",
    ),
]

GUEST_CUSTOMER_ID = 4_400_000_001
NUM_GROUPS = 4


def write_tables(data_dir: Path, **tables) -> str:
    """Write all tables as Parquet. Omitted tables other than the manifest are empty; short rows are padded with nulls."""
    for name in SCHEMAS:
        write_rows(
            data_dir / f"{name}.parquet",
            name,
            tables.get(name, MANIFEST_ROWS if name == "type_manifest" else []),
        )
    return str(data_dir)


def write_rows(path: Path, table_name: str, rows) -> None:
    """Write rows of one table as a Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(SCHEMAS[table_name], row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, pa.schema(SCHEMAS[table_name])), path)


def make_purchase(
    purchased_at: str | None,
    customer_id,
    product_id,
    price=1.0,
    loaded_at: str = "2020-09-01",
) -> tuple:
    """Build a row for the ``purchases`` table."""
    return (
        purchased_at and datetime.fromisoformat(purchased_at),
        customer_id,
        product_id,
        price,
        "web",
        datetime.fromisoformat(loaded_at),
    )


def make_edge_case_shop(seed: int = 0) -> dict[str, list]:
    """Generate a dataset with nulls, duplicates, unknown keys, ties, malformed values and skew towards one customer."""
    rng = random.Random(seed)
    choice = rng.choice
    customer_ids = [GUEST_CUSTOMER_ID, -3, 0, 7, 2**53 + 1, 2**53 + 2, *range(100, 125)]
    product_ids = [-1, 0, 7, 9, 10, 2**53 + 1, 2_900_000_000_001, *range(20, 38)]
    null_markers = [
        None,
        "",
        "NA",
        "N/A",
        "NaN",
        "nan",
        "NULL",
        "null",
        "None",
        " ",
        " NaN",
    ]

    def random_customer_id():
        return (
            GUEST_CUSTOMER_ID
            if rng.random() < 0.33
            else choice([*customer_ids[:-3], None, 999, 998])
        )

    def random_product_id():
        return choice([*product_ids[:-2], *product_ids[:6], None, 555])

    def random_id_list():
        ids = [
            str(choice([*product_ids, 555])) for _ in range(choice([0, 1, 2, 3, 5, 16]))
        ]
        valid = [
            f"[{' '.join(ids)}]",
            f"[{', '.join(ids)}]",
            f" [ ,{'\n '.join(ids)}\v, ]\r\n",
            "[007 0010]",
        ]
        malformed = [
            "[1 ... 9]",
            "[1.0]",
            "[1 2",
            "7",
            "[7-9]",
            "[-]",
            f"[{'1' * 19}]",
            "[７]",
            "[7]]",
            "[7\xa09]",
        ]
        return choice(valid) if rng.random() < 0.85 else choice(malformed)

    def random_timestamp():
        day = datetime(2020, 9, 16) - timedelta(
            days=choice([*range(20), 29, 30, 45, 92, 93, 300])
        )
        return choice(
            [
                day,
                day,
                day,
                day + timedelta(hours=23, minutes=59, seconds=59, microseconds=5),
                None,
            ]
        )

    def random_feed_line():
        fields = [
            choice(
                ["2020-09-15", "2020-09-06 00:30:00", "2020-09-16T23:59:59", "", "NaN"]
                * 4
                + invalid_timestamps
            ),
            choice(
                [str(GUEST_CUSTOMER_ID), "007", "-3.0", "", " 7 "] * 5
                + ["7.00", "guest", "1" * 19, "nan", '7"']
            ),
            choice(["7", "9.0", "555", "556", "NaN"] * 5 + ["#7", "+7", '"']),
            choice(
                ["1.50", "-1", "0", "", "100000.01"] * 5
                + ["1,50", ".5", "5.", "1e2", "1\n"]
            ),
        ]
        line = ",".join(
            choice([field] * 12 + [f'"{field}"'] * 4 + [f' "{field}"'])
            for field in fields
        )
        header = "time_date,customer_id,product_id,price"
        return choice(
            [line] * 12
            + [
                line + "\r",
                line + "\r\r",
                line[:12],
                header,
                header + "\r",
                "",
                "\r",
                " ",
                None,
            ]
        )

    def random_links(days):
        dates = [
            *days,
            *days,
            f"{days[0]} 00:00:00",
            None,
            "NaT",
            "2020-02-30",
            "2020-8-3",
        ]
        return with_duplicates(
            [
                (
                    choice(dates),
                    random_customer_id(),
                    choice([random_id_list()] * 15 + [None]),
                )
                for _ in range(40 * len(days))
            ]
        )

    def random_prediction_line():
        line = f"{choice(['', '', ' '])}{random_customer_id()}{choice(['', '', ' '])},{random_id_list()}"
        return choice(
            [line] * 12
            + [
                "customer_id, list_product_id",
                " customer_id, list_product_id\r",
                "",
                "77",
                None,
            ]
        )

    def with_duplicates(rows):
        return rows + rng.sample(rows, len(rows) // 8)

    invalid_timestamps = [
        "2020-02-30",
        "2020-09-15 24:00:00",
        "2020-09-15 10:00",
        "15/09/2020",
        "0000-01-01",
    ]
    prices = [
        1.0,
        1.0,
        2.0,
        2.5,
        4.0,
        0.1,
        0.2,
        0.3,
        19.999999,
        100000.01,
        0.0,
        -1.0,
        None,
        NAN,
    ]
    scores = [
        0.0,
        0.07,
        0.28,
        0.29,
        0.5,
        0.5,
        0.57,
        0.58,
        0.9,
        0.9,
        1.0,
        0.4999999999,
        None,
        NAN,
        1.5,
        -0.1,
    ]
    load_times = [
        datetime(2020, 9, 1),
        datetime(2020, 9, 8, 23, 59),
        datetime(2020, 9, 9),
        datetime(2020, 9, 12, 3),
    ]
    return {
        "customers": [
            (
                customer_id,
                choice(
                    [
                        "25",
                        "25.00",
                        " -1 ",
                        "007",
                        "34.5",
                        "ten",
                        "２５",
                        "9" * 19,
                        "25\n",
                        *null_markers,
                    ]
                ),
                choice(
                    [
                        "basic",
                        "basic",
                        "BASIC",
                        "basic ",
                        "\xe9lite",
                        "élite",
                        "\U0001f451",
                        "～",
                        None,
                        "",
                    ]
                ),
                choice(["North", "North", "north", "South", "None", None]),
                choice(["00100", "100", "00200", *null_markers]),
                choice(["True", "fALSE", " 1", "0", "yes", "1.0", *null_markers]),
                choice(
                    [
                        "2020-09-06",
                        " 2016-02-29T10:00:00",
                        "1500-01-01 00:00:01",
                        *invalid_timestamps,
                        *null_markers,
                    ]
                ),
            )
            for customer_id in customer_ids
        ],
        "products": [
            (
                product_id,
                choice(["toys", "toys", "TOYS", "d\xe9cor", "garden", "", None]),
                choice(["kites", "lamps", "spades", "NA", None]),
                choice(["red", "blue, light", *null_markers]),
                choice(["1", "6.0", "2.5", "pair", *null_markers]),
                choice(
                    [
                        "0.5",
                        "3.1e-01",
                        "-2E3",
                        "0,5",
                        "1 kg",
                        "inf",
                        ".5",
                        *null_markers,
                    ]
                ),
                choice(
                    [
                        ' padded, "quoted" ',
                        "two\nlines\r\nand a\rreturn",
                        "ends in \\",
                        '\\"',
                        '""',
                        "#",
                        None,
                    ]
                ),
            )
            for product_id in product_ids
        ],
        "purchases": with_duplicates(
            [
                (
                    random_timestamp(),
                    random_customer_id(),
                    random_product_id(),
                    choice(prices),
                    'web,\n"mobile"',
                    choice(load_times),
                )
                for _ in range(900)
            ]
        ),
        "purchase_feed": with_duplicates(
            [(f"outlet{n % 3}.csv", n // 3 + 1, random_feed_line()) for n in range(400)]
        ),
        "train_links": random_links(["2020-08-17", "2020-08-24", "2020-08-31"]),
        "validation_links": random_links(["2020-09-07"]),
        "to_predict": [
            (5 * n - 11, random_customer_id()) for n in rng.sample(range(45), 45)
        ]
        + [(900, None), (901, 124)],
        "scored_pairs": with_duplicates(
            [
                (
                    random_customer_id(),
                    random_product_id(),
                    choice(["incumbent", "challenger"]),
                    choice(scores),
                    choice([0, 0, 0, 0, 1, None, 2]),
                )
                for _ in range(1500)
            ]
        )
        + [
            (7, 9, "never bought", 0.3, 0),
            (7, 9, "always bought", 0.6, 1),
            (7, 9, "no scores", NAN, 1),
        ],
        "prediction_lines": [
            (2 * n + 1, random_prediction_line()) for n in rng.sample(range(70), 70)
        ],
    }


def make_planted_signal_shop(
    num_customers: int = 120, seed: int = 0
) -> dict[str, list]:
    """Generate a dataset with a learnable signal: customer ``c`` only buys products ``p`` where ``p % 4 == c % 4``."""
    rng = random.Random(seed)
    customer_ids = range(1000, 1000 + num_customers)
    product_ids = range(100, 180)
    cutoffs = [datetime(2020, 8, 10) + timedelta(weeks=week) for week in range(5)]
    purchases, links = [], []
    for cutoff in cutoffs:
        for customer_id in customer_ids:
            basket = rng.sample(product_ids[customer_id % NUM_GROUPS :: NUM_GROUPS], 3)
            day = cutoff + timedelta(days=rng.randint(1, 7))
            purchases += [
                (day, customer_id, product_id, rng.randint(1, 30) / 2, "web", day)
                for product_id in basket
            ]
            links.append(
                (f"{cutoff:%Y-%m-%d}", customer_id, f"[{' '.join(map(str, basket))}]")
            )
    edge_case_links = [
        ("2020-08-17", None, "[100]"),
        ("NaT", 1000, "[]"),
        ("2020-08-17", 5, "[5]"),
        (None, 1001, "[1 ..."),
    ]
    return {
        "customers": [
            (
                customer_id,
                rng.choice(["30", "41.0", None]),
                "basic",
                f"area {customer_id % NUM_GROUPS}",
                str(customer_id),
                "1",
                "2019-01-01",
            )
            for customer_id in customer_ids
        ]
        + [(2000, "old", "never seen", "nowhere")],
        "products": [
            (
                product_id,
                f"aisle {product_id % NUM_GROUPS}",
                "goods",
                rng.choice(["red", None]),
                "1",
                "0.5",
                'a "fine",\nthing',
            )
            for product_id in product_ids
        ],
        "purchases": purchases,
        "train_links": links[: -len(customer_ids)] + edge_case_links,
        "validation_links": links[-len(customer_ids) :],
        "to_predict": [
            (3 * n + 2, customer_id)
            for n, customer_id in enumerate(
                [*customer_ids[39::-1], None, 1000, 5, 2000]
            )
        ],
        "scored_pairs": [
            (c, p, "incumbent", 0.5, 0)
            for c in (1000, 1001, 2000, 5, None)
            for p in (100, 101, 5, 100)
        ],
    }
