"""URL rule lookup with the token index matches a brute-force scan. All URLs are synthetic."""

import re
from random import Random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cohortwise.llm import queries, queries_sql, urls
from cohortwise.llm.urls import ALLOW, BLOCK
from cohortwise.operators.frames import create_small_dataframe
from cohortwise.session import scoped_settings
from tests.llm.corpus import assert_columns_match_sql


def judge(spark, addresses, rules):
    pages_df = create_small_dataframe(
        spark, [(f"http://{address}",) for address in addresses], "url string"
    )
    rows = urls.apply_url_rules(
        pages_df, urls.create_rule_table(spark, rules)
    ).collect()
    return {row.url.removeprefix("http://"): (row.rule, row.verdict) for row in rows}


def matches_pattern(pattern, address):
    def to_regex(part):
        metacharacters = {"*": ".*", "^": "(?!(?<=[a-zA-Z0-9])[a-zA-Z0-9])"}
        return "".join(
            metacharacters.get(character, re.escape(character)) for character in part
        )

    (host_pattern, *path_prefix), (host, *path) = pattern.partition(
        "/"
    ), address.partition("/")
    host_match = re.fullmatch(r"(.*\.)?" + to_regex(host_pattern.lower()), host.lower())
    return host_match and re.match(to_regex("".join(path_prefix)), "".join(path))


def test_query_matches_sql(spark, corpus):
    actual = queries.url_verdicts(spark, corpus).toArrow()
    assert_columns_match_sql(actual, corpus, queries_sql.SITE_RULE_MATCHES)
    actions = {
        pattern: action for action, pattern in queries.SITE_RULES + urls.SPAM_RULES
    }
    for row in actual.to_pylist():
        assert row["verdict"] == actions.get(row["rule"] or row["spam_pattern"], ALLOW)


@pytest.mark.parametrize("broadcast_bytes", ["-1", "10m"])
def test_index_lookup_matches_brute_force(spark, broadcast_bytes):
    rng = Random(1)

    def random_text(tokens, min_tokens, max_tokens):
        return "".join(rng.choices(tokens, k=rng.randint(min_tokens, max_tokens)))

    literals = ["ad", "s", "x1", "Q", ".", ".", "-", "(", "é"]
    addresses = {
        random_text(literals, 1, 5) + random_text([*literals, "/", "/"], 0, 5)
        for _ in range(800)
    }
    patterns = [random_text([*literals, "*", "^", "/"], 3, 6) for _ in range(300)]
    rules = [(rng.choice([ALLOW, BLOCK]), pattern) for pattern in patterns]
    with scoped_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}
    ):
        actual = judge(spark, addresses, rules)
    for address in addresses:
        matches = [
            (not set("*^") & set(p), len(p), a, p)
            for a, p in rules
            if matches_pattern(p, address)
        ]
        *_, action, pattern = max(matches, default=(ALLOW, None))
        assert actual[address] == (pattern, action), address
    assert len({rule for rule, _ in actual.values()}) > 30


def test_indexes_rule_by_rarest_whole_token(spark):
    common = [(f"www.shop.example/item/{i}",) for i in range(3)]
    addresses_df = create_small_dataframe(
        spark, [*common, ("rare.example/item",)], "address string"
    )
    tokens = {
        "rare.example/item/": "rare",
        "example/rare": "example",
        "*rare*": "",
        "*^ad^*": "ad",
    }
    rules_df = urls.create_rule_table(
        spark, [(BLOCK, pattern) for pattern in [*tokens, *tokens]]
    )
    index = (
        urls.index_rules(rules_df, addresses_df).select("pattern", "token").collect()
    )
    assert sorted(map(tuple, index)) == sorted(tokens.items())


def test_spam_rules_match_only_whole_words_in_host(spark):
    addresses = [
        "big-casino.example/",
        "roads.example/",
        "news.example/casino",
        "ads.example/ok",
    ]
    actual = judge(spark, addresses, [*urls.SPAM_RULES, (ALLOW, "example/ok")])
    assert [actual[address][1] for address in addresses] == [BLOCK, ALLOW, ALLOW, ALLOW]


def test_defaults_to_allow_without_rules(spark):
    assert judge(spark, ["a.example/"], []) == {"a.example/": (None, ALLOW)}


def test_rejects_unknown_action(spark):
    with pytest.raises(PySparkException, match="allow or block"):
        judge(spark, ["a.example/"], [("deny", "example/")])


def test_preserves_input_rows_and_columns(spark, unruly):
    pages_df = unruly.withColumn(
        "url", F.concat(F.lit("x://a.net/"), F.repeat("source", 500_000))
    )
    rules = [(BLOCK, "net/a"), (BLOCK, "net/a"), (None, "net/"), (BLOCK, None)]
    verdicts_df = urls.apply_url_rules(
        pages_df, create_small_dataframe(spark, rules, "action string, pattern string")
    )
    actual = verdicts_df.groupBy("verdict", "address", "best").count().collect()
    passthrough_values = "my address", "my best"
    assert sorted(actual) == [
        (ALLOW, *passthrough_values, 5),
        (BLOCK, *passthrough_values, 3),
    ]
