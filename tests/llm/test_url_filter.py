import random

from pyspark.sql import functions as F

from kerbside.cluster.skew import BROADCAST_LIMIT
from kerbside.llm.bloom_cascade import BYTES_PER_KEY, BloomCascade
from kerbside.llm.queries import URL_RULES
from kerbside.llm.url_filter import apply_url_rules
from kerbside.sources.tables import create_small_df
from tests.comparison import assert_same_rows

# Synthetic URLs with their expected host, path, rule and verdict.
CASES = [
    ("https://a.com/x", "a.com", "/x", "com/", "allow"),
    ("https://a.com", "a.com", "", None, "unlisted"),
    (
        "http://Blog.EXAMPLE.com/en/1?q=/x#y",
        "blog.example.com",
        "/en/1",
        "example.com/en/",
        "block",
    ),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    (
        "http://m.www.example.com/en/",
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    ("ftp://net/es/", "net", "/es/", "net/es/", "block"),
    ("http://a.net/es", "a.net", "/es", None, "unlisted"),
    ("http://a.net?to=http://b.net/fr/", "a.net", "", None, "unlisted"),
    ("http://a.net:80/fr/", "a.net:80", "/fr/", None, "unlisted"),
    ("http://É.net/fr/\nx", "É.net", "/fr/\nx", "net/fr/", "block"),
    (
        "http://" + "a." * 50_000 + "net/fr/",
        "a." * 50_000 + "net",
        "/fr/",
        "net/fr/",
        "block",
    ),
    ("a.net/es/", "", "", None, "unlisted"),
    ("", "", "", None, "unlisted"),
    (None, "", "", None, "unlisted"),
]


def make_rules_df(spark, rows):
    return create_small_df(spark, rows, "action string, host string, path string")


def make_urls_df(spark, urls):
    return create_small_df(spark, [(url,) for url in urls], "url string")


def test_applies_longest_matching_rule_without_join(spark):
    urls_df = make_urls_df(spark, [case[0] for case in CASES] * 2).withColumns(
        {"rule": F.lit(1), "HOST": F.lit(2)}
    )
    result_df = apply_url_rules(
        urls_df.repartition(2), make_rules_df(spark, URL_RULES), default="unlisted"
    )
    assert_same_rows(result_df, CASES * 2)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not [
        operator for operator in ("Join", "Python", "Arrow") if operator in plan
    ]


def test_rule_edge_cases(spark):
    rules = [
        ("allow", "A.org", None),
        ("allow", "b.org", "/"),
        (None, "b.org", "/"),
        ("block", None, "/"),
    ]
    rules += [("allow", "x.c.org", "/"), ("block", "c.org", "/ab"), ("block", "", "")]
    urls = ["http://a.org", "http://b.org/", "http://x.c.org/ab", None]
    result_df = apply_url_rules(
        make_urls_df(spark, urls), make_rules_df(spark, rules)
    ).select("rule", "verdict")
    assert_same_rows(
        result_df,
        [
            ("a.org", "allow"),
            ("b.org/", "block"),
            ("x.c.org/", "allow"),
            (None, "allow"),
        ],
    )


def test_empty_rules_or_urls(spark):
    result_df = apply_url_rules(
        make_urls_df(spark, ["x://a/"]), make_rules_df(spark, [])
    )
    assert_same_rows(result_df, [("x://a/", "a", "/", None, "allow")])
    assert (
        apply_url_rules(
            make_urls_df(spark, []), make_rules_df(spark, URL_RULES)
        ).collect()
        == []
    )


def test_bloom_cascade_eliminates_false_positives_and_stays_compact(spark):
    universe_df = spark.range(200_000).select(
        "id", F.col("id").cast("string").alias("key")
    )
    is_member = F.col("id") % 40 == 0
    key = F.col("key")
    cascade = BloomCascade.build(universe_df.where(is_member), universe_df)
    assert (
        universe_df.where(cascade.levels[0].might_contain(key) != is_member).count()
        > 1000
    )
    assert universe_df.where(cascade.contains(key) != is_member).count() == 0
    assert (
        len(cascade.levels) > 2
        and sum(8 * len(level.words) for level in cascade.levels) < 4 * 5000
    )


def test_rules_over_broadcast_limit_are_applied_in_chunks(spark, configure):
    # Synthetic hosts with rules at several depths, so competing rules for a URL fall into different chunks.
    rng = random.Random(1)
    hosts = [
        f"{prefix}site{site_id}.org"
        for site_id in range(300)
        for prefix in ("", "a.", "bb.a.")
    ]
    host_paths = [(host, path) for host in hosts for path in ("/", "/x/", "/x/y/")]
    rules = [
        (rng.choice(["allow", "block"]), *host_path)
        for host_path in rng.sample(host_paths, 1500)
    ]

    def match_brute_force(host, path):
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[1]}") and path.startswith(rule[2])
        ]
        best_rule = max(
            matching_rules,
            key=lambda rule: (len(rule[1] + rule[2]), len(rule[1])),
            default=None,
        )
        return (
            (host, path, best_rule[1] + best_rule[2], best_rule[0])
            if best_rule
            else (host, path, None, "unlisted")
        )

    configure(BROADCAST_LIMIT, len(rules) * BYTES_PER_KEY)
    urls = [f"http://{host}{path}" for host, path in host_paths]
    result_df = apply_url_rules(
        make_urls_df(spark, urls), make_rules_df(spark, rules), default="unlisted"
    )
    assert (
        all("judged-urls" in file for file in result_df.inputFiles())
        and result_df.inputFiles()
    )
    assert_same_rows(
        result_df.drop("url"),
        [match_brute_force(*host_path) for host_path in host_paths],
    )
