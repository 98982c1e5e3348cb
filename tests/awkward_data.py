"""A small synthetic test catalog with a high rate of edge cases and deliberately corrupted values."""

import csv
import io
import random
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from shelfline import schema
from shelfline.schema import LISTING_COLUMNS, Table

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(5,2)": pa.decimal128(5, 2),
}

MISSING_VALUES = [None, "", " ", "\t\xa0\u3000\n", "NA", "N/A", "null", "nan"]
EDGE_CASE_NAMES = [
    'Lamp, 12" (Teal)',
    ' padded "name" ',
    "back\\slash\\",
    'ends in \\"',
    "two\nlines",
    "windows\r\nlines",
    "lone\rreturn",
    "blank\n\nline\n",
    "#not a comment",
    "\ufeffmarked",
    "軽量 नया 🌟",
    '"',
    '""',
    ",",
    "(only a variant)",
    "x" * 5000,
]
_PRODUCT_IDS = [f"P{number:03}" for number in range(150)] + [
    "p001",
    "P001 ",
    "～",
    "🌟",
]
_CATEGORY_PATHS = [
    "A|Cables",
    "A|B|Cables",
    "A|B",
    "A|B|cables",
    "Z|Cables",
    "Z|Aux",
    "Z|AVx",
    "a|é&,|X|X",
    "Solo",
]
_RUN_DATES = [
    date(2023, 11, 1) + timedelta(days=days) for days in (0, 7, 14, 30, 31, 42, 44, 70)
]

# Typical and edge-case values for each listing column.
_EDGE_CASE_PRICES = [
    "$5",
    "₹",
    "-₹34",
    "0",
    " ₹ 1,0.005\xa0",
    "1e3",
    "5.",
    ".5",
    "+5",
    "١٢",
    "99999999.995",
    "5\n",
]
_LISTING_VALUES = {
    "product_id": (
        _PRODUCT_IDS[100:] + ["NEW1", "NEW2", "NEW3"] + ["P001"] * 25,
        ["L" * 50, "L" * 51, " NA"],
    ),
    "product_name": (["Mug", "Mug (Red)", "Lamp"], EDGE_CASE_NAMES),
    "category": (
        _CATEGORY_PATHS + ["New|Path"],
        [
            " A ||B\t| Cables|",
            "|",
            "\xa0| |",
            "1|2|3|4|5|6|7",
            "1|2|3|4|5|6|7|8",
            " NA",
            "NA|nan",
            "a b| c  d",
        ]
        + ["A|" + "🌟" * 255, "A|" + "y" * 256],
    ),
    "discounted_price": (
        ["₹99", "₹100.50", "₹499.99", "500", "₹1,000"],
        _EDGE_CASE_PRICES + ["₹9,99,999"],
    ),
    "actual_price": (
        ["₹1,000", "₹2,499", "₹1,39,900"],
        _EDGE_CASE_PRICES + ["99999999.994"],
    ),
    "discount_percentage": (
        ["50%", "51%", "90%", "60.5"],
        ["140%", "-5%", "1,200%", "up to 60%", "0.005%"],
    ),
    "rating": (
        ["4", "4.5", "4.005", "3.9", "5"],
        ["5.004", "-1", "1000", "4,2", "4d", "NaN", " 4.2 ", "1e0"],
    ),
    "rating_count": (
        ["100", "99", "1,07,687"],
        ["many", "12.0", "2147483647", "2147483648", "-2147483648"],
    ),
}
_EDGE_CASE_INTS = [
    None,
    "",
    "007",
    "-0",
    "12.0",
    " 7",
    "+7",
    "7\n",
    "2147483648",
    "-2147483648",
    "٧",
]
_EDGE_CASE_DECIMALS = [
    None,
    "",
    "₹5.0",
    "5.",
    "1e2",
    "999.994",
    "999.995",
    "-999.995",
    "99999999.995",
    "0.123456",
]
_EDGE_CASE_DATES = [
    None,
    "",
    "2024-02-30",
    "2024-1-31",
    "2024-01-31 ",
    "2024-01-31T00",
    "0000-01-01",
    "1500-03-01",
]


def write_table(
    folder: Path, table: Table, rows: list[tuple], file_name: str | None = None
) -> None:
    """Write the table as a single Parquet file or, if `file_name` is given, as a part file in its directory."""
    if table in schema.EXPORTS:
        columns = [
            ("line_no", pa.int64()),
            *((name, pa.string()) for name in table.columns),
        ]
    else:
        columns = [(field.name, _ARROW_TYPES[field.sql_type]) for field in table.fields]
    arrow_schema = pa.schema(columns)
    path = Path(folder, f"{table.name}.parquet", file_name or "")
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        ),
        path,
    )


def write_edge_case_tables(folder: Path, seed: int = 7) -> None:
    for table, rows in generate_edge_case_tables(seed).items():
        write_table(folder, table, rows)


def write_empty_tables(folder: Path) -> None:
    for table in generate_edge_case_tables():
        write_table(folder, table, [])


def generate_edge_case_tables(seed: int = 7) -> dict[Table, list[tuple]]:
    rng = random.Random(seed)
    return {
        schema.LISTINGS: _generate_listings(rng),
        schema.DELIVERIES: _generate_deliveries(rng),
        schema.PRODUCTS: _generate_products(rng),
        schema.CATEGORIES: _generate_categories(),
        schema.BRIDGE: [
            (rng.choice(_PRODUCT_IDS), rng.randint(1, 12)) for _ in range(260)
        ],
        schema.FACT: _generate_fact_rows(rng),
        schema.HISTORY: _generate_history_rows(rng),
        **{table: _generate_export_rows(rng, table) for table in schema.EXPORTS},
    }


def _pick_value(
    rng: random.Random, typical: list, edge_cases: list, odds: float = 0.12
):
    return rng.choice(edge_cases if rng.random() < odds else typical)


def _generate_listing(rng: random.Random, odds: float = 0.12) -> dict[str, str | None]:
    values = {
        **_LISTING_VALUES,
        "img_link": (["i/1", "i/2"], []),
        "product_link": (["p/1"], [" p/2 "]),
    }
    return {
        name: _pick_value(rng, values[name][0], values[name][1] + MISSING_VALUES, odds)
        for name in LISTING_COLUMNS
    }


def _generate_listings(rng: random.Random) -> list[tuple]:
    midnight = datetime(2024, 1, 20, tzinfo=timezone.utc)
    timestamps = [
        midnight + timedelta(hours=3 * step, microseconds=-offset_us)
        for step in range(24)
        for offset_us in (0, 1)
    ]
    rows = [
        (_pick_value(rng, timestamps, [None], 0.04), *_generate_listing(rng).values())
        for _ in range(1200)
    ]
    rows += rng.choices(rows, k=100)
    return [(3 * index - 50, *row) for index, row in enumerate(rows)]


def _generate_deliveries(rng: random.Random) -> list[tuple]:
    header = ",".join(LISTING_COLUMNS)
    csv_texts = [
        "",
        "\ufeff",
        "\r\n\n",
        header,
        f'\n{header}\n \n,\n""\n',
        "product_id,other\nP001,x",
    ]
    for _ in range(45):
        columns = rng.sample(
            [*LISTING_COLUMNS, "shelf_note"], k=_pick_value(rng, [11], [9])
        )
        line_ending = rng.choice(["\n", "\r\n"])
        lines = [_format_csv_line(rng, [*columns, "rating"])]
        for _ in range(rng.randint(0, 6)):
            listing = _generate_listing(rng, odds=0.04) | {
                "product_name": rng.choice(EDGE_CASE_NAMES)
            }
            fields = [*map(listing.get, columns), "9", "surplus"]
            lines += [
                _format_csv_line(
                    rng, fields[: _pick_value(rng, [11, 12, 13], [4], 0.04)]
                )
            ] + _pick_value(rng, [[]], [[""]])
        csv_texts.append(
            rng.choice(["", "\ufeff"])
            + line_ending.join(lines)
            + rng.choice(["", "\n", "\r\n"])
        )
    csv_texts += rng.choices(csv_texts, k=12)
    rng.shuffle(csv_texts)
    delivered_at = datetime(2024, 1, 20, tzinfo=timezone.utc)
    return [
        (7 * index - 14, "_same/name.csv", delivered_at, text)
        for index, text in enumerate(csv_texts)
    ]


def _format_csv_line(rng: random.Random, fields: list[str | None]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])).writerow(
        fields
    )
    return buffer.getvalue().removesuffix("\r\n")


def _generate_products(rng: random.Random) -> list[tuple]:
    def make_product(product_id: str) -> tuple:
        number = rng.randint(1, 90)
        name = _pick_value(
            rng,
            [f"Mug {number} (Red)", f" MUG\xa0\t{number}"],
            EDGE_CASE_NAMES + ["NA", " ", ""],
            0.3,
        )
        img_link = _pick_value(rng, [f"i/{rng.randint(1, 120)}"], [None, ""], 0.3)
        return (
            product_id,
            name,
            img_link,
            rng.choice(["p/1", None]),
            rng.choice(["Cables", "cables", "B", None]),
        )

    return [make_product(product_id) for product_id in _PRODUCT_IDS[4:]]


def _generate_categories() -> list[tuple]:
    def make_category(key: int, path: str) -> tuple:
        levels = path.split("|")
        return key, path, levels[-1], len(levels), *(levels + [None] * 7)[:7]

    malformed_category = (10, " A||Odd|", None, 2, *[None] * 7)
    return [
        *(
            make_category(key, path)
            for key, path in enumerate(_CATEGORY_PATHS, start=1)
        ),
        malformed_category,
        make_category(40, "Unused"),
    ]


def _generate_snapshot_values(rng: random.Random, category_key: int) -> tuple:
    def pick_decimal(typical: str, edge_cases: str) -> Decimal | None:
        text = _pick_value(rng, typical.split(), [None, *edge_cases.split()])
        return text and Decimal(text)

    return (
        category_key,
        pick_decimal(
            "90 100 110 150 150.01 225 499.99 500 750 1000 2000 5000",
            "0 -5 0.01 99999999.99",
        ),
        pick_decimal("1000 1000 1200 6000", "0 -1"),
        pick_decimal("10 19.99 20 50 50.01 70 80", "0 -5 140"),
        pick_decimal("2.5 3.99 4 4.4 4.5 4.5 4.75 5", "0 -1 7.5 999.99"),
        _pick_value(
            rng,
            [99, 100, 500, 1000, 1001, rng.randint(0, 9000)],
            [None, 0, -3, 2**31 - 1],
        ),
    )


def _pick_category_key(rng: random.Random) -> int:
    return _pick_value(rng, list(range(1, 13)), [1], 0.3)


def _generate_fact_rows(rng: random.Random) -> list[tuple]:
    days = [_RUN_DATES[-2], _RUN_DATES[-1], date(2024, 1, 17), date(2024, 2, 7)]
    rows = [
        (product_id, *_generate_snapshot_values(rng, _pick_category_key(rng)), day)
        for product_id in _PRODUCT_IDS
        for day in rng.sample(days, k=_pick_value(rng, [1], [0, 2, 3], 0.3))
    ]
    return rows + rng.choices(rows, k=25)


def _generate_history_rows(rng: random.Random) -> list[tuple]:
    rows = []
    for product_id in _PRODUCT_IDS:
        values = _generate_snapshot_values(rng, _pick_category_key(rng))
        for day in sorted(rng.sample(_RUN_DATES, k=rng.randint(0, len(_RUN_DATES)))):
            for delay_days in rng.sample(range(60), k=_pick_value(rng, [1], [2, 3])):
                if rng.random() < 0.6:
                    values = _generate_snapshot_values(
                        rng, _pick_value(rng, [values[0]], [_pick_category_key(rng)])
                    )
                loaded_at = datetime(
                    day.year, day.month, day.day, tzinfo=timezone.utc
                ) + timedelta(days=delay_days)
                rows.append((product_id, *values, day, loaded_at))
    rows += rng.choices(rows, k=60)
    rng.shuffle(rows)
    return rows


def _generate_export_rows(rng: random.Random, table: Table) -> list[tuple]:
    def generate_raw_value(field: schema.Field) -> str | None:
        if field.name == "category_path":
            return _pick_value(
                rng, ["|".join(rng.choices("ABC", k=rng.randint(1, 5)))], [None, ""]
            )
        if field.name == "category_key":
            return _pick_value(rng, [str(rng.randint(0, 40))], _EDGE_CASE_INTS)
        if field.sql_type == "int":
            return _pick_value(rng, ["3", "4", "5"], _EDGE_CASE_INTS)
        if field.sql_type == "date":
            return _pick_value(rng, ["2024-01-31", "2024-02-29"], _EDGE_CASE_DATES)
        if field.sql_type != "string":
            return _pick_value(rng, ["4.5", "-12"], _EDGE_CASE_DECIMALS)
        max_length = field.max_length or 300
        typical = (
            _PRODUCT_IDS[:60]
            if field.name == "product_id"
            else ["A", "A", "NA" if field.required else None]
        )
        return _pick_value(
            rng,
            typical,
            [None, "", "p001", "🌟" * max_length, "x" * (max_length + 1)],
            0.08,
        )

    return [
        (2 * index, *map(generate_raw_value, table.fields))
        for index in range(300 if table.references else 90)
    ]
