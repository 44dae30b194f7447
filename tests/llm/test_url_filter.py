"""Test curated entries against hand-written cases, and mined rules against brute-force itemset counts."""

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from adstitch.llm.queries import CURATED_URLS
from adstitch.llm.url_filter import (
    MiningSettings,
    classify_urls,
    mine_url_rules,
    tokenize_url,
)
from tests.llm.support import uses_python_udf, with_conflicting_columns
from tests.support import assert_same_rows, collect_tuples


def make_labelled_urls(count: int, seed: int) -> list[tuple[str, str]]:
    """Generate synthetic URLs, labelled as blocked if they contain `pills` or both `free` and `bets`."""
    rng, rows = random.Random(seed), []
    for index in range(count):
        site = rng.choice(["free", "news", "shop", "pills"])
        page = rng.choice(["bets", "sport", "home"])
        is_blocked = (site, page) == ("free", "bets") or site == "pills"
        rows.append(
            (
                f"https://{site}.example.net/{page}/{seed}{index}",
                "block" if is_blocked else "allow",
            )
        )
    return rows


def pages(spark, urls):
    return spark.createDataFrame(
        list(enumerate(urls)), "page_id long, url string"
    ).coalesce(2)


@pytest.fixture(scope="module")
def curated(spark):
    return spark.createDataFrame(
        [*CURATED_URLS, (None, "/", "block")],
        "host string, path string, verdict string",
    )


@pytest.fixture(scope="module")
def labelled(spark):
    rows = make_labelled_urls(300, seed=1)
    noise = [(f"{url}0", "allow") for url, _ in rows[:6]]
    return spark.createDataFrame(
        [*rows, *noise], "url string, verdict string"
    ).coalesce(2)


@pytest.fixture(scope="module")
def rules(spark, labelled):
    nulls_df = spark.createDataFrame(
        [(None, "block"), ("https://a.b/c", None)], labelled.schema
    )
    return mine_url_rules(
        labelled.union(labelled.limit(50)).union(nulls_df),
        MiningSettings(min_support=0.05),
    )


def test_mined_rules_are_minimal_itemsets_meeting_support_and_confidence(
    labelled, rules
):
    rows = collect_tuples(
        labelled.distinct().select(tokenize_url(F.col("url")), "verdict")
    )
    counts = Counter()
    for tokens, verdict in rows:
        for itemset in (
            s
            for size in range(1, 5)
            for s in itertools.combinations(sorted(tokens), size)
        ):
            counts.update([(itemset, verdict), (itemset, None)])
    confidences = {
        (itemset, verdict): count / counts[itemset, None]
        for (itemset, verdict), count in counts.items()
        if verdict
        and count >= 0.05 * len(rows)
        and count / counts[itemset, None] >= 0.9
    }
    expected = [
        (list(itemset), verdict, counts[itemset, verdict], confidence)
        for (itemset, verdict), confidence in confidences.items()
        if not any(
            set(s) < set(itemset) and v == verdict and c >= confidence
            for (s, v), c in confidences.items()
        )
    ]
    assert (["host:free", "path:bets"], "block") in [rule[:2] for rule in expected]
    assert_same_rows(rules.drop("index_token"), expected)


def make_hot_site_urls(shared_segments: list[str]) -> list[tuple[str, str]]:
    """Generate synthetic URLs for one site, where only the section and source together determine the verdict."""
    return [
        (
            f"https://www.mall.example.com/{'/'.join(shared_segments)}/{section}/{index}?utm_source={source}",
            verdict,
        )
        for section, source, verdict in [
            ("toys", "mail", "block"),
            ("toys", "feed", "allow"),
            ("tools", "mail", "allow"),
            ("tools", "feed", "block"),
        ]
        for index in range(30)
    ]


def rules_by_brute_force(labelled, min_support: float) -> list[tuple]:
    rows = collect_tuples(
        labelled.distinct().select(F.sort_array(tokenize_url(F.col("url"))), "verdict")
    )
    counts = Counter()
    for (tokens, verdict), url_count in Counter(
        (tuple(tokens), verdict) for tokens, verdict in rows
    ).items():
        for itemset in (
            s
            for size in range(len(tokens))
            for s in itertools.combinations(tokens, size + 1)
        ):
            counts[itemset, verdict] += url_count
            counts[itemset, None] += url_count
    mined_rules = []
    for (itemset, verdict), count in sorted(
        counts.items(), key=lambda item: len(item[0][0])
    ):
        confidence = count / counts[itemset, None]
        if verdict and count >= max(3, min_support * len(rows)) and confidence >= 0.9:
            if not any(
                v == verdict and c >= confidence and set(s) < set(itemset)
                for s, v, _, c, _ in mined_rules
            ):
                rarest_token = min(itemset, key=lambda token: counts[(token,), None])
                mined_rules.append(
                    (list(itemset), verdict, count, confidence, rarest_token)
                )
    return mined_rules


def test_mines_long_hot_site_urls_without_truncation(spark):
    rng = random.Random(5)
    shared_segments = ["shop", "sale", "home", "new"]
    rows = [*make_hot_site_urls(shared_segments), *make_labelled_urls(120, seed=3)]
    for index in range(120):
        words = rng.sample([*shared_segments, "toys", "tools", "bets"], 4)
        is_blocked = (
            len({"sale", "new", "toys"} & set(words)) >= 2 or rng.random() < 0.05
        )
        rows.append(
            (
                f"https://mall.example.net/{'/'.join(words)}/{index}",
                "block" if is_blocked else "allow",
            )
        )
    labelled_df = spark.createDataFrame(rows, "url string, verdict string").coalesce(2)
    expected = rules_by_brute_force(labelled_df, min_support=0.01)
    assert (["path:toys", "query:mail"], "block", 30, 1.0, "query:mail") in expected
    assert max(len(rule[0]) for rule in expected) >= 3
    assert_same_rows(
        mine_url_rules(labelled_df, MiningSettings(min_support=0.01)), expected
    )


def test_avoids_combinatorial_explosion_when_shared_tokens_also_occur_separately(
    spark, curated
):
    shared_segments = [f"word{index}" for index in range(60)]
    rows = make_hot_site_urls(shared_segments)
    single_segment_rows = [
        (f"https://other.net/{word}", "allow") for word in shared_segments
    ]
    rules_df = mine_url_rules(
        spark.createDataFrame(
            [*rows, *single_segment_rows], "url string, verdict string"
        ).coalesce(2)
    )
    classified_df = classify_urls(
        pages(spark, [url for url, _ in rows]), curated, rules_df
    )
    assert_same_rows(
        classified_df.select("url", "verdict", "confidence"),
        [(*row, 1.0) for row in rows],
    )


def test_classifies_held_out_urls_with_mined_rules(spark, curated, rules):
    urls, verdicts = zip(*make_labelled_urls(100, seed=2))
    classified_df = classify_urls(pages(spark, urls), curated, rules)
    assert_same_rows(classified_df.select("page_id", "verdict"), enumerate(verdicts))
    assert not uses_python_udf(classified_df)


def test_parses_host_and_path_and_matches_longest_curated_entry(spark, curated, rules):
    cases = {
        "HTTP://Pills.Example.ORG/fr/x?a#b": (
            "pills.example.org",
            "/fr/x",
            "org/",
            "allow",
        ),
        "https://a.example.org/es/": (
            "a.example.org",
            "/es/",
            "example.org/es/",
            "block",
        ),
        "https://example.org/en/17": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        "https://anexample.org/es/": ("anexample.org", "/es/", "org/", "allow"),
        "https://example.org?/es/": ("example.org", "", None, "allow"),
        "x://com/de/\n://y": ("com", "/de/\n://y", "com/de/", "block"),
        "https://É.com:80/de/": ("É.com:80", "/de/", None, "allow"),
        "https://a.com/DE/": ("a.com", "/DE/", None, "allow"),
        f"https://{'a.' * 20_000}com/de/": (
            f"{'a.' * 20_000}com",
            "/de/",
            "com/de/",
            "block",
        ),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    classified_df = classify_urls(pages(spark, cases), curated, rules).select(
        "url", "host", "path", "rule", "verdict"
    )
    assert_same_rows(
        classified_df, [(url, *expected) for url, expected in cases.items()]
    )


def test_handles_edge_case_rows_conflicting_columns_and_empty_rules(
    spark, labelled, curated
):
    rows = [
        (None, "x://a.com/de/"),
        (None, "x://a.net/"),
        (1, "x://a.com/de/"),
        (1, "x://a.com/de/"),
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string"),
        "host",
        "row",
        "result",
        "tokens",
    )
    empty_rules_df = mine_url_rules(labelled.limit(0))
    classified_df = classify_urls(pages_df, curated, empty_rules_df).select(
        "page_id", "url", "verdict", "row", "result"
    )
    assert_same_rows(
        classified_df,
        [
            (*row, "block" if "/de/" in row[1] else "allow", "row", "result")
            for row in rows
        ],
    )
    assert (
        classify_urls(pages_df.limit(0), curated.limit(0), empty_rules_df).count() == 0
    )


def test_mines_no_rules_without_frequent_tokens(spark):
    labelled_df = spark.createDataFrame(
        [(f"x://{name}", "block") for name in "abcd"], "url string, verdict string"
    )
    assert mine_url_rules(labelled_df).count() == 0
