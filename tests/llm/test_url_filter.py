import random

import pytest

from orderlake.llm.url_filter import Rule, filter_urls, train_url_model
from tests.llm.corpora import generate_words

RULES = [
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("allow", "net", "/es/"),
    Rule("block", "net", "/es/"),
]


def generate_labelled_urls(spark, seeds):
    """Generate synthetic labelled URLs. Blocked URLs have a spam keyword in the host or path."""
    rows = []
    for seed in seeds:
        rng = random.Random(-seed)
        parts = generate_words(seed, 3)
        blocked = seed % 5 == 0
        if blocked:
            parts[rng.randrange(3)] += rng.choice(["casino", "-pills", "freebets"])
        rows.append(("https://{}.{}.test/{}/{}".format(*parts, seed), blocked))
    return spark.createDataFrame(rows, "url string, blocked boolean")


@pytest.fixture(scope="module")
def model(spark):
    edge_cases_df = spark.createDataFrame(
        [(None, True), ("", False), ("x", None)], "url string, b boolean"
    )
    return train_url_model(
        generate_labelled_urls(spark, range(1500)).union(edge_cases_df)
    )


def test_held_out_accuracy(spark, model):
    rows = filter_urls(
        generate_labelled_urls(spark, range(5000, 6000)), model
    ).collect()
    for label in (False, True):
        is_correct = [
            (row.verdict == "block") == label for row in rows if row.blocked == label
        ]
        assert sum(is_correct) >= 0.97 * len(is_correct)


def test_parses_host_and_path_and_applies_longest_matching_rule(spark, model):
    long_path = "/en/" + "a" * 700_000
    cases = [
        (None, "", "", None),
        ("", "", "", None),
        ("example.com/en/", "", "", None),
        ("http://Example.COM/en/A?x=/y#z", "example.com", "/en/A", "example.com/en/"),
        (
            "http://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
        ),
        ("http://myexample.com/en/", "myexample.com", "/en/", "com/"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/"),
        ("http://example.com?to=http://b.net/es/", "example.com", "", None),
        ("http://casino.com/casino", "casino.com", "/casino", "com/"),
        ("://É.net/es/\nx", "É.net", "/es/\nx", "net/es/"),
        ("http://b.net:80/es/", "b.net:80", "/es/", None),
        (f"http://example.com{long_path}", "example.com", long_path, "example.com/en/"),
    ] * 2
    pages_df = spark.createDataFrame(
        [(c[0], 1, 2) for c in cases], "url string, host int, n int"
    )
    rows = filter_urls(pages_df, model, RULES).collect()
    assert [(row.url, row.host, row.path, row.rule) for row in rows] == cases
    for row in rows:
        blocked_by_rule = row.rule in ("example.com/en/", "net/es/")
        should_block = blocked_by_rule if row.rule else row.block_probability > 0.5
        assert (row.verdict, row.n) == ("block" if should_block else "allow", 2)


def test_handles_empty_input_and_rejects_invalid_rules(spark):
    empty_df = generate_labelled_urls(spark, [])
    untrained_model = train_url_model(empty_df)
    assert filter_urls(empty_df, untrained_model, RULES).collect() == []
    assert (
        filter_urls(generate_labelled_urls(spark, [0]), untrained_model).first().verdict
        == "allow"
    )
    with pytest.raises(ValueError, match="allow or block"):
        filter_urls(empty_df, untrained_model, [Rule("deny", "com")])
