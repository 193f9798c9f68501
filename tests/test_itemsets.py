"""Frequent itemsets and rules against small baskets with known answers."""

import itertools

import pytest

from tillwise.operators.itemsets import association_rules, frequent_itemsets, top_rules


def brute_force(baskets, min_support, min_lift):
    n = len(baskets)
    items = sorted(set().union(*baskets))
    freq = {}
    for size in range(1, len(items) + 1):
        for combo in itertools.combinations(items, size):
            f = sum(1 for b in baskets if set(combo) <= b)
            if f * 1.0 >= min_support * n - 1e-12:
                freq[combo] = f
    rules = set()
    for s, f in freq.items():
        if len(s) < 2:
            continue
        for r in range(1, len(s)):
            for a in itertools.combinations(s, r):
                c = tuple(x for x in s if x not in a)
                if f * n >= min_lift * freq[a] * freq[c]:
                    rules.add((a, c))
    return freq, rules


def test_rules_with_multi_item_consequents(spark):
    baskets = [{"a", "b", "c"}] * 3 + [{"d"}] * 2 + [{"d", "e"}]
    df = spark.createDataFrame([(str(i), sorted(b)) for i, b in enumerate(baskets)], "invoice string, items array<string>")
    sets, n = frequent_itemsets(df, 0.5)
    assert n == 6 and sets.count() == 8
    rules = association_rules(sets, n, 1.5).collect()
    assert len(rules) == 12
    assert all(r["confidence"] == 1.0 and r["lift"] == pytest.approx(2.0) for r in rules)
    assert sum(1 for r in rules if len(r["consequent"]) == 2) == 3


def test_matches_brute_force(spark):
    import random

    rng = random.Random(7)
    baskets = [set(rng.sample("abcdefg", rng.randint(1, 4))) for _ in range(60)] + [{"a"}, {"a"}]
    df = spark.createDataFrame([(str(i), sorted(b)) for i, b in enumerate(baskets)], "invoice string, items array<string>")
    sets, n = frequent_itemsets(df, 0.1)
    freq, rules = brute_force(baskets, 0.1, 1.2)
    got = {tuple(r["items"]): r["freq"] for r in sets.collect()}
    assert got == freq
    got_rules = {(tuple(r["antecedent"]), tuple(r["consequent"])) for r in association_rules(sets, n, 1.2).collect()}
    assert got_rules == rules
    top = top_rules(association_rules(sets, n, 1.2), 3).collect()
    assert [r["rank"] for r in top] == [1, 2, 3]
    assert top[0]["lift"] >= top[1]["lift"] >= top[2]["lift"]
