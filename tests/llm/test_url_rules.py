"""Tests for URL classification and rule mining against brute force and held-out URLs."""

from __future__ import annotations

import re
from collections import Counter
from itertools import combinations
from random import Random

import pytest

from tests.llm.support import with_conflicting_columns
from tests.support.frames import make_df, collect_sorted_tuples
from tiffin.llm.url_rules import HostRule, MiningConfig, classify_urls, mine_rules

LABELLED = "url string, is_unwanted boolean"
PAGES = "page_id long, url string"


def generate_labelled_urls(seed: int) -> list[tuple[str, bool]]:
    """Generate URLs labelled unwanted for one host and for one host/path combination.

    Neither the host nor the path of that combination is unwanted on its own.
    """
    rng, urls = Random(seed), []
    for i in range(600):
        host = rng.choice(["casino", "free", "news", "shop"])
        path = rng.choice(["pills", "books", "games"])
        is_unwanted = host == "casino" or (host, path) == ("free", "pills")
        urls.append((f"https://{host}.example/{path}/{seed}-{i}", is_unwanted))
    return urls


def brute_force_rules(labels: list[tuple[str, bool]]) -> list[tuple]:
    total_counts, support = Counter(), Counter()
    for url, is_unwanted in labels:
        parts = zip(
            ("host", "path"), url.partition("://")[2].split("/", 1), strict=True
        )
        tokens = {
            f"{part}:{word}"
            for part, text in parts
            for word in re.findall("[a-z]+", text)
        }
        lengths = range(1, len(tokens) + 1)
        for itemset in (
            frozenset(items) for n in lengths for items in combinations(tokens, n)
        ):
            total_counts[itemset] += 1
            support[itemset] += is_unwanted
    rules = {
        itemset: n / total_counts[itemset]
        for itemset, n in support.items()
        if n >= 10 and n / total_counts[itemset] >= 0.8
    }
    return sorted(
        (sorted(rule), support[rule], confidence)
        for rule, confidence in rules.items()
        if not any(subset < rule and rules[subset] >= confidence for subset in rules)
    )


@pytest.fixture(scope="module")
def noisy_labels() -> list[tuple[str, bool]]:
    rng = Random(0)
    return [
        (url, is_unwanted != (rng.random() < 0.05))
        for url, is_unwanted in generate_labelled_urls(1)
    ]


@pytest.fixture(scope="module")
def mined(noisy_labels):
    edge_case_rows = [(None, True), (noisy_labels[0][0], None), *noisy_labels[:50]]
    return mine_rules(
        with_conflicting_columns(make_df(LABELLED, noisy_labels + edge_case_rows))
    )


def test_mined_rules_match_brute_force(noisy_labels, mined):
    assert collect_sorted_tuples(
        mined, "tokens", "support", "confidence"
    ) == brute_force_rules(noisy_labels)


@pytest.mark.parametrize("tree_tokens", [0, 10, 16])
def test_mining_finds_all_rules_in_long_urls(tree_tokens):
    rng, labels = Random(3), []
    for i in range(400):
        letters = rng.sample("abcdefghijklmn", rng.randint(3, 12))
        is_unwanted = {"a", "g", "n"} <= set(letters) or rng.random() < 0.4
        labels.append((f"http://example/{'/'.join(letters)}/{i}", is_unwanted))
    rules_df = mine_rules(
        make_df(LABELLED, labels), MiningConfig(tree_tokens=tree_tokens)
    )
    actual = collect_sorted_tuples(rules_df, "tokens", "support", "confidence")
    assert actual == brute_force_rules(labels)
    assert ["path:a", "path:g", "path:n"] in [tokens for tokens, _, _ in actual]


@pytest.mark.parametrize("tree_tokens", [0, 12])
def test_mining_finds_rule_requiring_many_tokens(tree_tokens):
    paths = [
        ("abcde", True),
        *((subset, False) for subset in combinations("abcde", 4)),
    ] * 10
    labels = [
        (f"http://1/{'/'.join(path)}/{n}", is_unwanted)
        for n, (path, is_unwanted) in enumerate(paths)
    ]
    rules_df = mine_rules(
        make_df(LABELLED, labels), MiningConfig(tree_tokens=tree_tokens)
    )
    assert collect_sorted_tuples(rules_df, "tokens", "support") == [
        ([f"path:{letter}" for letter in "abcde"], 10)
    ]


def test_short_and_long_urls_both_count_toward_min_support():
    paths = [("a/b", True)] * 5 + [("a/b/c", True)] * 5 + [("c", True)] * 5
    paths += [("a/c", False), ("b/c", False)] * 10
    labels = [
        (f"http://1/{path}/{n}", is_unwanted)
        for n, (path, is_unwanted) in enumerate(paths)
    ]
    rules_df = mine_rules(make_df(LABELLED, labels), MiningConfig(tree_tokens=2))
    assert collect_sorted_tuples(rules_df, "tokens", "support") == [
        (["path:a", "path:b"], 10)
    ]


def test_held_out_urls_are_classified_correctly(mined):
    urls = generate_labelled_urls(2)
    classified_df = classify_urls(
        make_df(PAGES, enumerate(url for url, _ in urls)), [], mined
    )
    blocked = [
        row[1]
        for row in collect_sorted_tuples(classified_df, "page_id", "verdict = 'block'")
    ]
    assert blocked == [is_unwanted for _, is_unwanted in urls]


def test_host_rule_overrides_mined_rules_and_row_count_is_preserved(mined):
    rows = [
        (None, None),
        *[(1, "http://casino.example/")] * 2,
        (2, "http://casino.example/help/"),
    ]
    rows.append((3, f"http://free.example/{'long/' * 50_000}pills"))
    allow_rules = [HostRule("allow", "example", "/help/")]
    classified_df = classify_urls(
        with_conflicting_columns(make_df(PAGES, rows)), allow_rules, mined
    )
    verdicts = [
        verdict
        for _, verdict in collect_sorted_tuples(classified_df, "page_id", "verdict")
    ]
    assert verdicts == ["allow", "block", "block", "allow", "block"]


def test_many_shared_tokens_do_not_cause_combinatorial_explosion():
    path = "/".join(a + b for a, b in combinations("abcdefghij", 2))
    rows = [(f"http://spam.example/{path}/{i}", True) for i in range(20)]
    rows += [(f"http://mixed.example/{i}?{path}", i < 20) for i in range(60)]
    rules_df = mine_rules(make_df(LABELLED, rows))
    assert collect_sorted_tuples(rules_df, "size(tokens)", "support") == [(1, 20)] * 46


def test_empty_input_returns_no_rules_and_no_rows():
    rules_df = mine_rules(make_df(LABELLED, []))
    assert (
        collect_sorted_tuples(rules_df)
        == collect_sorted_tuples(classify_urls(make_df(PAGES, []), [], rules_df))
        == []
    )
    assert (
        collect_sorted_tuples(
            mine_rules(make_df(LABELLED, [(str(i), True) for i in range(20)]))
        )
        == []
    )
