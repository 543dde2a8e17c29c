import random
import re

import pytest

from tripfit.llm.mixing import flight, mix_sources, source_targets


def plain_targets(sizes, weights=(5, 2, 1), share=1.5, most=2):
    """Share by weight; while a source is above its limit, fix it there and share the rest again."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, left, open_ = {}, share * sum(sizes.values()), set(order)
    while open_:
        rate = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * rate >= most * sizes[s]}
        if not full:
            target |= {s: weight[s] * rate for s in open_}
            break
        for s in full:
            target[s] = most * sizes[s]
            left -= target[s]
        open_ -= full
    return target


@pytest.mark.parametrize(
    "sizes", [{"a": 10, "b": 10, "c": 10}, {"a": 1000, "b": 3, "B": 50, None: 7, "é": 400}, {"a": 0, "b": 9}, {"x": 5}]
)
def test_targets_equal_repeated_sharing(spark, sizes):
    rows = spark.createDataFrame(list(sizes.items()), "source string, size long")
    got = {r.source: r.target for r in source_targets(rows).collect()}
    assert got == pytest.approx(plain_targets(sizes))


def test_flight_keeps_totals_and_leaves_two():
    rng = random.Random(1)
    sizes = [rng.randint(0, 500) for _ in range(400)]
    after = flight([0.3] * 400, sizes, random.Random(2))
    assert sum(0 < p < 1 for p in after) <= 2
    assert sum(after) == pytest.approx(120)
    assert sum(p * s for p, s in zip(after, sizes)) == pytest.approx(0.3 * sum(sizes))


def test_flight_keeps_each_chance_on_average():
    sizes, total = [5, 1, 1, 9, 30], [0.0] * 5
    for seed in range(4000):
        total = [t + p for t, p in zip(total, flight([0.4] * 5, sizes, random.Random(seed), last=True))]
    assert all(abs(t / 4000 - 0.4) < 0.04 for t in total)


def test_mix_meets_targets_and_agrees_on_a_rerun(spark, documents):
    rng = random.Random(4)
    rows = [(i, "w " * rng.randint(0, 60), None, rng.choice(["a", "a", "a", "b", "c", "d", None])) for i in range(3000)]
    rows += [(3000, None, None, "a"), (3001, "", None, "e"), (5, "w", None, "a"), (5, "w", None, "a")]
    docs = documents(rows).selectExpr("*", "1 AS size", "2 AS target")
    first = mix_sources(spark, docs, group_rows=100).collect()
    again = mix_sources(spark, docs.repartition(5), group_rows=100).collect()
    key = lambda r: (r.doc_id, r.size, r.taken)
    assert sorted(map(key, first)) == sorted(map(key, again))
    assert len(first) == len(rows)
    texts = {i: text for i, text, *_ in rows if i != 5}
    assert all(r.size == len(re.findall(r"\S+", texts[r.doc_id] or "")) for r in first if r.doc_id != 5)
    assert all(0 <= r.taken <= 2 * r.size for r in first)
    taken, target = {}, {}
    for r in first:
        taken[r.source_size, r.target] = taken.get((r.source_size, r.target), 0) + r.taken
    assert all(abs(total - target) <= 60 for (_, target), total in taken.items())


def test_mix_of_nothing(spark, documents):
    assert mix_sources(spark, documents([])).count() == 0
