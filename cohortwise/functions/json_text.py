"""Operations on raw JSON strings, for cases where parsing would be lossy.

Re-serializing a parsed object would reorder its members, round very long numbers and replace
unpaired surrogates with question marks, so members are edited in place.
"""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_DEPTH = 12

# Limits of Spark's JSON parser: lengths in characters, depth in nesting levels.
MAX_STRING_LENGTH = 20_000_000
MAX_NAME_LENGTH = 50_000
MAX_NUMBER_LENGTH = 1_000
MAX_PARSER_DEPTH = 1_000

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'


def _build_nested_pattern(depth: int) -> str:
    """Build a regex matching an array or object nested at most ``depth`` levels deep."""
    inner = f"|{_build_nested_pattern(depth - 1)}" if depth > 1 else ""
    return r'[\[{](?:[^"\[\]{}]++|' + _STRING_PATTERN + inner + r")*+[\]}]"


_UP_TO_NEXT_MEMBER = (
    r'(?:[^"\[\]{},]++|'
    + _STRING_PATTERN
    + "|"
    + _build_nested_pattern(MAX_DEPTH)
    + r")++(?=[,}])"
)


def replace_member(record: Column, name: str, value: Column) -> Column:
    """Replace the value of a top-level member with the numeric ``value``.

    The member is not matched if its name contains unnecessary escapes, or if its own value or an
    earlier one is nested deeper than ``MAX_DEPTH``.
    """
    key_pattern = rf"\s*+\Q{json.dumps(name, ensure_ascii=False)}\E\s*+:\s*+"
    other_members = rf"(?:[{{,](?!{key_pattern}){_UP_TO_NEXT_MEMBER})*+"
    pattern = rf"\G(\s*+{other_members}[{{,]{key_pattern}){_UP_TO_NEXT_MEMBER}"
    return F.regexp_replace(
        record, F.lit(pattern), F.concat(F.lit("$1"), _to_json_number(value))
    )


def append_member(record: Column, name: str, value: Column) -> Column:
    """Append a numeric member, which takes precedence over earlier members with the same name."""
    prefix = F.left(
        record, F.length(record) - F.length(F.substring_index(record, "}", -1)) - 1
    )
    separator = F.when(record.contains(":"), ",").otherwise("")
    member = F.concat(F.lit(f"{json.dumps(name)}:"), _to_json_number(value))
    return F.concat(prefix, separator, member, F.lit("}"))


def _reformat_double(number: Column) -> Column:
    """Convert Java E notation to plain decimal in [0.0001, 1e16), and to 1e-05 style otherwise."""
    mantissa = F.substring_index(number, "E", 1)
    exponent = F.substring_index(number, "E", -1)
    plain = F.regexp_replace(
        number.try_cast("decimal(38, 21)").cast("string"), r"(?<!\.)0+$", ""
    )
    padded_exponent = F.regexp_replace(exponent, r"\b(\d)$", "0$1")
    scientific = F.concat_ws(
        "e", F.regexp_replace(mantissa, r"\.0$", ""), padded_exponent
    )
    return F.when(exponent.try_cast("int").between(-4, 15), plain).otherwise(scientific)


def extract_scalar_text(json_string: Column) -> Column:
    """Concatenate the keys, strings and numbers of a JSON array or object serialized by Spark.

    Digits from escape sequences and from exponents introduced by Spark are excluded, as they are
    not part of the data. Escapes are dropped because Spark only uses them for quotes and control
    characters.
    """

    def normalize_token(token: Column) -> Column:
        without_escapes = F.regexp_replace(token, r"\\u....|\\.", "")
        number = F.when(token.contains("E"), _reformat_double(token)).otherwise(token)
        return F.when(token.startswith('"'), without_escapes).otherwise(number)

    tokens = F.regexp_extract_all(
        json_string, F.lit(_STRING_PATTERN + "|[-0-9.E]++"), 0
    )
    return F.array_join(F.transform(tokens, normalize_token), "")


def exceeds_parser_limits(line: Column) -> Column:
    """Check whether a line looks like a JSON object and exceeds one of Spark's parser limits."""

    def update_depth(depth: Column, bracket: Column) -> Column:
        delta = F.when(bracket.isin("[", "{"), 1).otherwise(-1)
        return F.when(depth < MAX_PARSER_DEPTH, depth + delta).otherwise(depth)

    without_strings = F.regexp_replace(line, _STRING_PATTERN, "")
    brackets = F.regexp_extract_all(without_strings, F.lit(r"[\[\]{}]"), 0)
    names = F.regexp_extract_all(
        line, F.lit(rf"({_STRING_PATTERN})\s*+:|{_STRING_PATTERN}"), 1
    )
    exceeds_limit = (
        (F.octet_length(line) > MAX_STRING_LENGTH)
        | F.exists(names, lambda name: F.octet_length(name) > MAX_NAME_LENGTH)
        | without_strings.rlike(f"[-+0-9.eE]{{{MAX_NUMBER_LENGTH}}}")
        | (F.aggregate(brackets, F.lit(0), update_depth) == MAX_PARSER_DEPTH)
    )
    is_long = F.octet_length(line) > min(MAX_NUMBER_LENGTH, MAX_PARSER_DEPTH)
    return F.when(
        is_long & line.rlike(r"(?s)\A\s*+\{.*\}\s*+\z"), exceeds_limit
    ).otherwise(False)


def _to_json_number(value: Column) -> Column:
    return F.replace(value.cast("string"), F.lit("Infinity"), F.lit("1e999"))
