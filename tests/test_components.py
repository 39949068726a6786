"""Connected groups and the product list built from them, against a plain union of sets."""

from __future__ import annotations

import random

from lakekit.operators.components import connected_groups
from lakekit.plans.matching import unified_catalog_of

PRODUCT = "id bigint, title string, price double"


def smallest_connected(links: list[tuple[int, int]]) -> dict[int, int]:
    group = {n: {n} for link in links for n in link}
    for a, b in links:
        if group[a] is not group[b]:
            group[a] |= group[b]
            for n in group[b]:
                group[n] = group[a]
    return {n: min(members) for n, members in group.items()}


def test_groups_equal_those_of_joined_sets(spark):
    draw = random.Random(5)
    chain = [(i, i + 1) for i in range(1000, 1060)]
    hub = [(2000, i) for i in range(2001, 2300)]
    links = [(draw.randrange(400), draw.randrange(400)) for _ in range(230)] + chain + hub + hub[:20] + [(7, 7), (3001, 3000)]
    draw.shuffle(links)
    table = spark.createDataFrame([*links, (None, 1), (2, None)], "node bigint, other bigint")
    assert {r["node"]: r["first"] for r in connected_groups(table).collect()} == smallest_connected(links)


def test_nothing_linked_gives_no_groups(spark):
    assert connected_groups(spark.createDataFrame([], "node bigint, other bigint")).count() == 0


def test_products_linked_through_others_share_a_group(spark):
    left = spark.createDataFrame([(1, "x", 2.0), (1, "x", 2.0), (2, "y", 1.0), (10, "z", 1.0), (3, "no price", None)], PRODUCT)
    right = spark.createDataFrame([(1, "x", 2.0), (5, "xy", 1.0), (6, "own", 1.0)], PRODUCT)
    matches = [(2, 5, True), (10, 5, True), (10, 1, True), (1, 6, False), (1, 5, None)]
    found = unified_catalog_of(left, right, spark.createDataFrame(matches, "left_id bigint, right_id bigint, prediction boolean"))
    together = {("a", 2), ("a", 10), ("b", 1), ("b", 5)}
    expected = {(*p, "a:2", 4) for p in together} | {("a", 1, "a:1", 1), ("b", 6, "b:6", 1)}
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == 6 and set(rows) == expected
