import random
from fnmatch import fnmatchcase

from parcelbook.llm.queries import url_verdicts
from parcelbook.llm.url_filter import find_candidate_rules, filter_urls
from parcelbook.operators.combine import inline_rows
from parcelbook.sql import load_sql
from tests.compare import assert_matches_sql, connect_duckdb
from tests.llm.corpus import to_multiset, make_df, plan, read_rows, write_tables

CASES = [
    (
        "https://WWW.Example.ORG/en/12?x=/es/#y",
        "www.example.org",
        "/en/12",
        "example.org/en/1",
        "block",
    ),
    ("https://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
    ("https://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("https://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    ("x://com/de/\n", "com", "/de/\n", "com/de/", "block"),
    ("http://a.com/x/com/de/", "a.com", "/x/com/de/", None, "allow"),
    ("http://a.org", "a.org", "", None, "allow"),
    ("http://a.org:80/", "a.org:80", "/", None, "allow"),
    ("http://É.net?u=http://b.com/de/", "É.net", "", None, "allow"),
    ("example.org/es/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    (
        "http://a.com/de/" + "x/" * 50_000,
        "a.com",
        "/de/" + "x/" * 50_000,
        "com/de/",
        "block",
    ),
]


def make_rules_df(spark, rules):
    return inline_rows(spark, {"rule": "string", "verdict": "string"}, rules)


def test_url_verdicts_returns_expected_host_path_and_verdict(spark, tmp_path):
    cases = [*enumerate(CASES), (0, CASES[0]), (None, CASES[1])]
    result_df = url_verdicts(
        spark,
        write_tables(tmp_path, pages=[(page_id, case[0]) for page_id, case in cases]),
    )
    assert to_multiset(result_df) == to_multiset(
        (page_id, *case[1:]) for page_id, case in cases
    )
    assert "Python" not in plan(result_df) and "NestedLoop" not in plan(result_df)


def test_url_verdicts_match_brute_force_sql_on_sample(spark, small_sample, tmp_path):
    data_dir = write_tables(
        tmp_path,
        pages=read_rows(small_sample, "pages") + [(-1, case[0]) for case in CASES],
    )
    assert_matches_sql(
        url_verdicts(spark, data_dir),
        connect_duckdb(data_dir),
        load_sql("url_verdicts"),
    )


def test_rule_index_finds_all_wildcard_matches_with_broadcast_disabled(spark, settings):
    rng = random.Random(1)
    words = ["a", "ab", "ads", "b1", "x-y"]

    def make_random_url(parts):
        return ".".join(rng.choices(parts, k=rng.randint(1, 2))) + "".join(
            "/" + part for part in rng.choices(parts, k=rng.randint(0, 2))
        )

    rules = [make_random_url([*words, "*", "a*", "*s"]) for _ in range(150)]
    rules = [
        (
            rule + "$" * ("/" in rule and rng.random() < 0.3),
            rng.choice(["allow", "block"]),
        )
        for rule in rules
    ]
    rules = [(rule, verdict) for rule, verdict in rules if len(rule) > 3]
    targets = [make_random_url(words) for _ in range(300)]

    def rule_matches(rule, target):
        (rule_host, *rule_path), (host, *path) = rule.partition("/"), target.partition(
            "/"
        )
        path_glob = (
            "".join(rule_path)[:-1] if rule.endswith("$") else "".join(rule_path) + "*"
        )
        return fnmatchcase("." + host, "*." + rule_host) and fnmatchcase(
            "".join(path), path_glob
        )

    def find_longest_match(target):
        matches = [
            (len(rule), verdict, rule)
            for rule, verdict in rules
            if rule_matches(rule, target)
        ]
        return max(matches, default=(0, "ask", None))

    pages_df = make_df(
        spark,
        [(page_id, "http://" + target) for page_id, target in enumerate(targets)],
        "pages",
    )
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = filter_urls(
            pages_df,
            make_rules_df(spark, [*rules, (None, "block"), ("a", None)]),
            default="ask",
        )
        actual = to_multiset(result_df.select("page_id", "verdict", "rule", "target"))
    assert actual == to_multiset(
        (page_id, *find_longest_match(target)[1:], "mine")
        for page_id, target in enumerate(targets)
    )
    assert {row[1] for row in actual} == {"allow", "block", "ask"}


def test_candidate_rules_are_limited_to_those_indexed_by_url_tokens(spark):
    rules_df = make_rules_df(
        spark, [(f"site{i}.example.com/", "block") for i in range(500)]
    )
    targets_df = inline_rows(
        spark,
        {"target": "string"},
        [(f"www.site{i}.example.com/",) for i in range(400)],
    )
    candidates_df = find_candidate_rules(targets_df, rules_df).select("target", "token")
    assert to_multiset(candidates_df) == to_multiset(
        (f"www.site{i}.example.com/", f"site{i}") for i in range(400)
    )
