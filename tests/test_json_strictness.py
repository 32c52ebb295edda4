"""Tests that price repair accepts the same lines as a strict JSON parser and preserves their values."""

import json
import random

import pytest

from cohortwise.functions import json_text
from cohortwise.operators import json_lines
from cohortwise.operators.frames import create_small_dataframe

# Synthetic seed records that the fuzz test deliberately corrupts.
RECORDS = [
    json.dumps(
        {
            "price": "$1.50",
            "text": 'a "b" \\ \N{GRINNING FACE}',
            "n": [-2.5, {"x": None}],
        }
    ),
    '{"ok":true,"price":["1","2"],"big":123456789012345678901234567890123456789012,"e":{}}',
    r'{"details": {"price": "7"}, "price": false, "note": "\"price\": \"9\"", "huge": 1.0e400}',
    '{"price": "1", "deep": ' + "[" * 20 + "]" * 20 + ', "price": "$2"}',
]
NOISE = "{}[]\",:\\' 0.e-+/\t\r\n\0xé"


def corrupt(line: str, rng: random.Random) -> str:
    """Apply up to three small random deletions, insertions or substitutions to the line."""
    for _ in range(rng.randrange(4)):
        position = rng.randrange(len(line) + 1)
        inserted = rng.choice(NOISE) * rng.randrange(2)
        line = line[:position] + inserted + line[position + rng.randrange(3) :]
    return line


def parse_strict_object(line: str) -> dict | None:
    """Parse a single JSON object, keeping float literals as text; return ``None`` for other input."""
    try:
        value = json.loads(line, parse_float=lambda text: (text,))
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def test_repair_matches_strict_parser_on_corrupted_lines(spark):
    rng = random.Random(0)
    lines = [corrupt(record, rng) for record in RECORDS for _ in range(3_000)]
    lines_df = create_small_dataframe(
        spark, enumerate(lines), "line_id bigint, line string"
    ).repartition(4)
    mismatches = []
    for row in json_lines.repair_prices(lines_df).collect():
        expected = parse_strict_object(lines[row.line_id])
        actual = parse_strict_object(row.record or "")
        if row.price is not None:
            assert json.loads(row.record)["price"] == row.price
            expected["price"] = actual["price"]
        if actual != expected or (row.record is None) != (expected is None):
            mismatches.append((lines[row.line_id], row.record))
        assert not {"\n", "\r"} & set(row.record or "")
    assert not mismatches


def test_repair_preserves_text_of_large_record(spark):
    fields = {f"member {n}": 'a "quoted" text' for n in range(20_000)}
    line = json.dumps({"text": '\\"' * 50_000, **fields, "price": "$5", "rating": 4.0})
    (row,) = json_lines.repair_prices(
        create_small_dataframe(spark, [(line,)], "line string")
    ).collect()
    assert row.record == line.replace('"$5"', "5.0")


def test_nested_price_is_parsed_from_digits_of_its_numbers(spark):
    expected_prices = {
        "[10000000.5]": 10000000.5,
        '{"amount": 0.0005}': 0.0005,
        "[12.50, 3]": 12.53,
        "[1e2, 1]": 100.01,
        "[-1e15, 7]": 1000000000000000.07,
        "[1e16]": 116.0,
        "[0.000015]": 1.505,
        r'{"2E1": "\u0001\u0033\\u4"}': 2134.0,
        "[true, null]": None,
    }
    lines_df = create_small_dataframe(
        spark, [(f'{{"price": {text}}}',) for text in expected_prices], "line string"
    )
    assert [row.price for row in json_lines.repair_prices(lines_df).collect()] == list(
        expected_prices.values()
    )


@pytest.mark.parametrize(
    "member",
    [
        lambda offset: '"' + "x" * (json_text.MAX_NAME_LENGTH + offset) + '": 1',
        lambda offset: '"a": ' + "1" * (json_text.MAX_NUMBER_LENGTH + offset),
        lambda offset: '"a": '
        + "".join(bracket * (json_text.MAX_PARSER_DEPTH + offset) for bracket in "[]"),
    ],
    ids=["name", "number", "nesting"],
)
def test_line_exceeding_parser_limits_is_oversized_not_malformed(spark, member):
    within_limit, over_limit = (f"{{{member(offset)}}}" for offset in (-500, 1))
    shallow_malformed = '{"a": [' + "[]," * 2_000 + "]}"
    lines_df = create_small_dataframe(
        spark, zip([within_limit, over_limit, shallow_malformed]), "line string"
    )
    outcomes = json_lines.repair_prices(lines_df).select("outcome").collect()
    assert [row.outcome for row in outcomes] == ["absent", "too_large", "dropped"]
    assert json_lines.count_oversized_lines(lines_df) == 1
