"""As-of join and rule application against plain loops on made-up rows."""

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tillwise.operators.asof import latest_before
from tillwise.operators.itemsets import recommend


def test_latest_before_equals_a_plain_search(spark):
    rng = random.Random(3)
    start = datetime(2010, 1, 1)

    def rows(n: int, prefix: str) -> list[tuple]:
        # One key has most rows; times repeat within and across the tables.
        return [(rng.choice([1, 1, 1, 1, 2, 3]), rng.choice("aab"), start + timedelta(days=rng.randrange(0, 700, 3)), f"{prefix}{k}") for k in range(n)]

    events, records = rows(300, "e"), rows(150, "r")
    events += [events[0], (None, "a", start, "n"), (9, "a", start, "none"), (1, "a", None, "no time")]
    schema = "customer long, item string, at timestamp_ntz, name string"
    found = latest_before(spark.createDataFrame(events, schema), spark.createDataFrame(records, schema), ["customer", "item"], "at", F.col("name"))
    want = []
    for e in events:
        near = [(r[2], r[3]) for r in records if r[:2] == e[:2] and e[2] and r[2] <= e[2]]
        last = max((t for t, _ in near), default=None)
        want.append((*e, last, min((name for t, name in near if t == last), default=None)))
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, want))


def test_recommendations_equal_a_plain_search(spark):
    rng = random.Random(8)
    items = "abcdefgh"
    bought = [(c, i) for c in range(60) for i in rng.choices(items, k=rng.randint(1, 6))] + [(None, "a"), (70, "z")]
    rules = [(sorted(s[:n]), sorted(s[n:]), rng.choice([0.5, 0.75, 0.8]), rng.choice([1.5, 2.0])) for _ in range(40) for n in (1, 2) for s in [rng.sample(items, rng.randint(3, 4))]]
    found = recommend(spark.createDataFrame(bought, "customer_id long, stock_code string"), spark.createDataFrame(rules, "antecedent array<string>, consequent array<string>, confidence double, lift double"))
    want = []
    for c in {c for c, _ in bought if c is not None}:
        own = {i for k, i in bought if k == c}
        offers: dict[str, list] = {}
        for a, b, confidence, lift in rules:
            if own.issuperset(a):
                for i in set(b) - own:
                    offers.setdefault(i, []).append((confidence, lift))
        ranked = sorted((-max(x for x, _ in o), -max(y for _, y in o), i) for i, o in offers.items())
        want += [(c, k + 1, i, -x, -y) for k, (x, y, i) in enumerate(ranked)]
    assert sorted(tuple(r) for r in found.collect()) == sorted(want) and want
