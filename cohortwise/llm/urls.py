"""URL filtering with rules indexed by their least frequent literal token.

A rule has the form ``host/path``. It matches the host and all its subdomains when the URL path
starts with the rule's path; a rule without a path matches the whole site. ``*`` matches any
characters within the host or path, and ``^`` matches a token boundary. A token is a run of ASCII
letters and digits.

A matching URL must contain all of the rule's complete tokens, so each rule is indexed by the token
that occurs in the fewest URLs. An equi-join on tokens generates candidate pairs, and only those are
checked with a regex. Rules are stored in a DataFrame and can be as numerous as the URLs.
"""

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.llm.batches import unique_column_name, text_or_empty
from cohortwise.storage import materialize

ALLOW, BLOCK = "allow", "block"

# Hostname keywords that indicate gambling, pharmacy spam, adult sites and ad servers.
SPAM_WORDS = (
    *("casino", "poker", "bets", "betting"),
    *("pills", "viagra"),
    *("porn", "xxx"),
    *("ads", "adserver"),
)
SPAM_RULES = tuple((BLOCK, f"*^{word}^*") for word in SPAM_WORDS)

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_TOKEN_BOUNDARY = "(?:(?<![a-zA-Z0-9])|(?![a-zA-Z0-9]))"
# Emitted for every URL as the join key for rules that have no literal token.
_WILDCARD_TOKEN = ""


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str]]
) -> DataFrame:
    """Create a rules DataFrame from in-memory ``(action, pattern)`` pairs."""
    pairs = F.lit([list(rule) for rule in rules]).cast("array<array<string>>")
    df = spark.range(1, numPartitions=1).select(F.explode(pairs).alias("rule"))
    return df.select(df.rule[0].alias("action"), df.rule[1].alias("pattern"))


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _as_regex(pattern: Column, wildcard_regex: str) -> Column:
    escaped = F.regexp_replace(pattern, r"[\p{Punct}&&[^*^]]", r"\\$0")
    with_boundaries = F.replace(escaped, F.lit("^"), F.lit(_TOKEN_BOUNDARY))
    return F.replace(with_boundaries, F.lit("*"), F.lit(wildcard_regex))


def _explode_tokens(text: Column, token_regex: str) -> Column:
    tokens = F.regexp_extract_all(_ascii_lower(text), F.lit(token_regex), 0)
    return F.explode(F.array_union(tokens, F.array(F.lit(_WILDCARD_TOKEN)))).alias(
        "token"
    )


def _compile_rules(rules: DataFrame) -> DataFrame:
    """Compile each rule to a regex, with one row per token that a matching URL must contain."""
    pattern = F.col("pattern")
    action = F.col("action")
    host = _ascii_lower(F.substring_index(pattern, "/", 1))
    path = F.substr(pattern, F.length(host) + 1)
    path_regex = F.when(path == "", r"(?:/|\z)").otherwise(_as_regex(path, ".*"))
    regex = F.concat(F.lit(r"(?s)^(?:[^/]*\.)?"), _as_regex(host, "[^/]*"), path_regex)
    # Paths match by prefix, so the last token may be partial, like a token next to a wildcard.
    prefix_pattern = F.when(path == "", pattern).otherwise(
        F.concat(pattern, F.lit("*"))
    )
    action_error = F.raise_error(
        F.concat(F.lit("a rule's action must be allow or block: "), action)
    )
    return rules.filter((pattern != "") & action.isNotNull()).select(
        F.when(action.isin(ALLOW, BLOCK), action)
        .otherwise(action_error)
        .alias("action"),
        pattern,
        regex.alias("regex"),
        _explode_tokens(prefix_pattern, "(?<![a-z0-9*])[a-z0-9]+(?![a-z0-9*])"),
    )


def tokenize_addresses(addresses: DataFrame) -> DataFrame:
    """Explode each ``address`` (a URL's host and path) into one row per distinct token."""
    return addresses.select("address", _explode_tokens(F.col("address"), "[a-z0-9]+"))


def index_rules(rules: DataFrame, addresses: DataFrame) -> DataFrame:
    """Index each rule by its least frequent ``token`` in ``addresses``; the longest wins ties."""
    rule_tokens = _compile_rules(rules)
    token_counts = tokenize_addresses(addresses).groupBy("token").count()
    sort_key = F.struct(F.coalesce("count", F.lit(0)), -F.length("token"), "token")
    return (
        rule_tokens.join(token_counts, "token", "left")
        .groupBy("action", "pattern", "regex")
        .agg(F.min(sort_key)["token"].alias("token"))
    )


def _select_best_rules(addresses: DataFrame, rule_index: DataFrame) -> DataFrame:
    candidates = tokenize_addresses(addresses).join(rule_index, "token")
    precedence = F.struct(
        (~F.col("pattern").rlike("[*^]")).alias("is_literal"),
        F.length("pattern").alias("length"),
        "action",
        "pattern",
    )
    matches = candidates.filter(F.regexp_like("address", "regex"))
    return matches.groupBy("address").agg(F.max(precedence).alias("best"))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, column: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule``, ``is_literal`` and ``verdict`` columns.

    ``rules`` must have ``action`` and ``pattern`` columns; rows missing either value are skipped.
    Literal rules (no ``*`` or ``^``) take precedence. Ties are broken by longest pattern, then
    block over allow, then the lexicographically greatest pattern. If no rule matches, ``rule`` is
    null and the verdict is ``default``.

    The host follows the first ``://`` and is ASCII-lowercased. The path ends before ``?`` or ``#``
    and keeps its case. Both are empty if the URL is null or has no ``://``. All rows are preserved,
    including duplicates and URLs of any length. Existing columns with these names are overwritten.
    """
    url = text_or_empty(column)
    host, path = (F.regexp_extract(url, _HOST_AND_PATH, group) for group in (1, 2))
    pages = pages.withColumns({"host": _ascii_lower(host), "path": path})
    address = F.concat("host", "path")
    addresses = pages.select(address.alias("address")).distinct()
    # Materialize so Spark knows the table sizes and can broadcast small ones or split skewed keys.
    rule_index = materialize(index_rules(rules, addresses), "url-rules")
    matches = materialize(_select_best_rules(addresses, rule_index), "url-matches")

    join_key = unique_column_name(pages, "address")
    best_rule_col = unique_column_name(pages, "best")
    joined = pages.join(
        matches.toDF(join_key, best_rule_col), address == F.col(join_key), "left"
    )
    output_columns = {
        "rule": F.col(best_rule_col)["pattern"],
        "is_literal": F.col(best_rule_col)["is_literal"],
        "verdict": F.coalesce(F.col(best_rule_col)["action"], F.lit(default)),
    }
    return joined.withColumns(output_columns).drop(join_key, best_rule_col)
