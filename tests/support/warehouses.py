"""Small test warehouses built from Python rows.

All rows are synthetic test data, and the malformed lines are intentional.
"""

import json
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from itertools import cycle
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from cohortwise.sources.tables import SCHEMAS

_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def write_rows(path: Path, table_name: str, rows: Sequence[tuple]) -> None:
    """Write rows to a single Parquet file using a warehouse table's schema."""
    columns = [column.split() for column in SCHEMAS[table_name].split(", ")]
    schema = pa.schema([(name, _TYPES[type_name]) for name, type_name in columns])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_warehouse(directory: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write all warehouse tables, leaving those missing from ``tables`` empty."""
    for name in SCHEMAS:
        write_rows(directory / f"{name}.parquet", name, tables.get(name, []))
    return str(directory)


def at(minutes: float, microseconds: int = 0) -> datetime:
    """Return a timestamp offset from 22:00 UTC, chosen so that a few hours span two dates."""
    start = datetime(2024, 4, 8, 22, tzinfo=UTC)
    return start + timedelta(minutes=minutes, microseconds=microseconds)


def _generate_rows(count: int, *column_values: Sequence) -> list[tuple]:
    """Generate rows in descending id order, cycling through each column's values."""
    return list(zip(range(-3, count - 3), *map(cycle, column_values), strict=False))[
        ::-1
    ]


def _number_lines(files: Mapping[str, Sequence[str]]) -> list[tuple]:
    """Assign non-contiguous line ids interleaved across files and return the rows in reverse."""
    return [
        (line_index * 1000 + file_index - 5, name, line)
        for file_index, (name, lines) in enumerate(files.items())
        for line_index, line in enumerate(lines)
    ][::-1]


_USERS = ["ab", "AB", "ab ", "", None, 'c,"d"', "e\nf", "007", "null", "9f", "ab"]

_DISPLAYS = [
    (n, user, at(10 * n), at(10 * n + 1)) for n, user in _generate_rows(40, _USERS)
] + [
    (1, "ab", at(10), at(11)),
    (2, 'c,"d"', at(20), at(21)),
    (None, "lost id", at(5), at(5)),
    (50, "never served", None, at(30)),
    (51, "flags unknown", at(40), at(160)),
    (52, "late", at(40), at(160, 1)),
    (53, "edges", at(100), at(220)),
]

_CLICKS = [
    (n % 37, ad_id, clicked, at(10 * (n % 37) + n % 7), at(10 * (n % 37) + 8))
    for n, ad_id, clicked in _generate_rows(
        230, [1, 2, 3, 1, None, 4, 1], [0, 1, 0, None, 1, 0, 0, 2, 0]
    )
] + [
    *[(3, 5, 1, at(31), at(32 + n // 2)) for n in range(10)],
    *[(4, 6, 1, at(41), at(41))] * 10,
    *[(5, 7, -1, None, at(50))] * 10,
    *[(None, None, None, at(7), at(7))] * 2,
    (None, 1, 1, at(0), at(120)),
    (99, 2, 1, at(9), at(8)),
    (51, 8, None, at(40), at(160, 1)),
    (52, None, 1, at(41), at(42)),
    *[
        (53, 9, 1, at(m, us), at(161))
        for m, us in [(100, -1), (100, 0), (160, 0), (160, 1)]
    ],
    (6, None, 0, at(60), at(5000)),
]

CSV_FILES = {
    "clicks-a.csv": [
        "display_id,ad_id,clicked",
        *[
            "1,7,1",
            "1,7,1",
            "2,007,0",
            ",8,",
            "3,,1",
            "",
            "4,7",
            "4,7,1,",
            "4;7;1",
            "x,7,1",
        ],
        *[
            "display_id,ad_id,clicked",
            "5,-7,1",
            "5,7,2",
            "5,12.0,0",
            "5, 7,1",
            "5,7,yes",
        ],
        *["5,\\N,0", f"5,{'9' * 18},1", f"5,{'9' * 19},1", "5,\u0667,1"],
    ],
    "clicks b+c.csv": [
        "clicked,slot,ad_id,display_id,ad_id",
        "1,.5,7,6,x",
        "0,-3,9,6,",
        "1,,7",
    ],
    "clicks-no-display.csv": ["ad_id,clicked", "7,1", "10,"],
    "clicks-no-flag.csv": ["display_id,ad_id,Clicked", "9,7,1", "", "1,7", '2,"7",0 '],
    "clicks-header-only.csv": ["display_id,ad_id,clicked"],
    "clicks-blank-header.csv": ["", "1"],
    "Clicks-other.csv": ["display_id,ad_id,clicked", "1,7,1"],
    "events-a.csv": [
        "uuid,display_id,",
        "ab ,1,",
        "007,2,",
        "\\N,3,",
        ",,",
        "ab,x,",
        "ab,4",
    ],
    "events-no-user.csv": ["display_id,page", "1,-"],
}

_PRICES = [
    19.5,
    -5,
    0,
    True,
    False,
    "12.5",
    "$1,299.00",
    "-5",
    "1.2.3",
    "n/a",
    "",
    None,
    24,
    7.5,
]
_RECORDS = [
    json.dumps(
        {
            "user_id": f"u{n % 4}",
            "parent_asin": "P1",
            "text": 'A "price": 3 \u00e9\U0001f600\n' * (n % 5),
            "title": "t" * (n % 7),
            "rating": 1 + n % 5,
            "verified_purchase": n % 3 == 0,
            "helpful_vote": n % 4,
            "price": price,
            "rating_number": 12.0,
            "average_rating": "4.5",
            "main_category": "Lamps",
            "details": {"price": "$4", "note": None},
        },
        ensure_ascii=n % 2 == 0,
    )
    for n, price in _generate_rows(28, _PRICES)
]
_ODD_OBJECTS = [
    "{}",
    ' \t{"Price": "$3", "price" : ["$20.00", "$25"]} ',
    '{"price": {"to": "9", "from": "3"}, "": [], "line_id": "mine"}',
    '{"price": [], "rating": "five", "helpful_vote": 2.5, "timestamp": 1e3, "text": 7}',
    '{"price": "1", "price": "$2", "details": {"a": 1, "a": 2}, "verified_purchase": "true"}',
    '{"pr\\u0069ce": "from 9.", "rating_number": 4294967296, "n": 123456789012345678901234}',
    '{"rating_number": "87", "average_rating": -1, "helpful_vote": 9223372036854775807}',
    '{"rating_number": -1, "helpful_vote": 9223372036854775808, "rating": true, "title": null}',
]
_NOT_OBJECTS = [
    *[
        "",
        "  ",
        "null",
        "7",
        '[{"price": 1}]',
        "{'price': 1}",
        '{"price": 1',
        '{"price": NaN}',
    ],
    *[
        '{"a": 1}{"price": 2}',
        '{"a": 1},{"a": 2}',
        '{"a": 1}]',
        '{"a": 1} x',
        '{"a": 1,}',
    ],
]
JSON_FILES = {
    "reviews-a.jsonl": _RECORDS,
    "reviews-b.jsonl": _ODD_OBJECTS + _NOT_OBJECTS,
}

TEXTS = [
    "Zebra apple DRILL, the drill_bit is 12 x2",
    ' padded, "quoted" \\ back\\"slash ',
    "",
    "Drilling\r\ntwo lines\nand a\rreturn\ttab\x0bvertical",
    None,
    "Tr\u00e8s tr\u00e8s tr\u00e8s \u0663\u0663 \u5de5\u5177 no break \U0001f600 drill",
    "N/A",
    "null",
    "#apple zebra " + "long drill words " * 30,
]

_REVIEWS = _generate_rows(
    150,
    ["u1", "u2", None, "u1", "U1", "", "u3"],
    ["P1", None],
    TEXTS,
    ["Fine", "", "\U0001f600", "ok", "so so", "good", "bad", "meh", "wow", "hm", None],
    [5.0, 4.0, 3.5, 3.0, 1.0, 2.0, 4.5, 5.0, 2.5, 1.0, 3.0, None, nan],
    [True, False, True] * 6 + [None],
    [0, 3, None, 120, 1, 0, 2, 0, 5, 0, 1, 0, 0, 2**40, 0, 0, -1],
    ["10", "5", "15.", "10.0", "4.99", "14.99", ".5", "10", "010", "2500"] * 2
    + [
        None,
        "",
        ".",
        "1.2.3",
        "$1,299.00",
        "-5",
        "12,50",
        " 7",
        "7\n",
        "1e3",
        "approx. 5",
    ],
    ["12", "0", "2147483647", "340"] * 5 + ["2147483648", "12.0", None],
    ["4.5", "3", "2.0"] * 8 + ["NaN", "4,5", "none", None, "5."],
    [
        "Tools & Home Fittings A",
        "Tools & Home Fittings B",
        None,
        "Misc. `x`",
        "",
        "lamps",
        "Lamps",
    ],
    [1_700_000_000_000, None],
)

_LABELLED = _generate_rows(
    130,
    ["u1", "u2", None, "", "u3 ", "u1", "u2"],
    ["P1", None, ""],
    [2.0, 4.0, 4.5, None, 3.0, nan, 0.5, 3.5],
    [-1, 7, -1, None, 3],
    TEXTS,
    [None, -1, 30, 2],
    [True, None, False],
    [9.99, None, nan, 1e7, 1e-5, 3.0],
) + [
    (500, None, "P2", None, 9, None, None, None, None),
    (501, "u", "P", inf, None, "", 0, True, 1.0),
]

EDGE_CASE_TABLES = {
    "ad_displays": _DISPLAYS,
    "ad_clicks": _CLICKS,
    "ad_csv_lines": _number_lines(CSV_FILES),
    "prior_segments": [
        *[
            ("ab", 0),
            ("AB", 0),
            ("", 0),
            ("ab ", 5),
            ("007", 5),
            ("9f", 5),
            ("e\nf", 9),
        ],
        *[
            ("null", None),
            ("gone", 0),
            ("gone and unlabelled", None),
            ("never served", 5),
        ],
    ],
    # Users with one display and no clicks are equidistant from centroids 5 and 0.
    "prior_centres": [(5, 0, 0, 0), (0, 2, 0, 0), (2, 4, 8, 2), (9, 1000, 0, 0)],
    "reviews_raw": _REVIEWS,
    "review_lines": _number_lines(JSON_FILES),
    "uploaded_reviews": _LABELLED,
}
