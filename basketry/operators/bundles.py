"""Sets of three and more products that are often bought together.

A set counts the baskets that hold all of it. Only closed sets are given out: those
that no larger set with the same count contains. Every other frequent set is part of
one, so nothing is lost, and baskets that share many products do not multiply.

The search is split by each set's rarest product. A task gets the baskets that hold
this product, cut down to more frequent ones, with equal remainders counted once.
So a product in most baskets leads only few, short sets, and no group is large.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.baskets import basket_items
from basketry.session import written_once

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SMALLEST = 3
# Digits that put a product's frequency before its id, so that ids sort by rarity.
DIGITS = 12


def closed_sets(baskets: list[tuple[list[str], int]], least: int) -> Iterator[tuple[list[str], int]]:
    """All closed sets in at least ``least`` baskets, given as ``(items, times)``, with their counts.

    Each item has a bit set of the baskets that hold it. A set grows by one item and
    takes in all items that its baskets share; if that adds an earlier item, the set is
    reached from there, so each is found once.
    """
    holders: dict[str, int] = {}
    digits: dict[int, int] = {}  # baskets by the binary digits of their times
    for at, (items, times) in enumerate(baskets):
        for item in items:
            holders[item] = holders.get(item, 0) | 1 << at
        for digit in range(times.bit_length()):
            if times >> digit & 1:
                digits[digit] = digits.get(digit, 0) | 1 << at
    count = lambda held: sum((held & those).bit_count() << digit for digit, those in digits.items())

    everywhere = (1 << len(baskets)) - 1
    open_ = [(everywhere, "", sorted(holders), frozenset())]
    while open_:
        held, core, items, before = open_.pop()
        total = count(held)
        if total < least:
            continue
        shared = frozenset(item for item in items if held & holders[item] == held)
        if any(item < core for item in shared - before):
            continue
        yield sorted(shared), total
        left = [item for item in items if item in shared or count(held & holders[item]) >= least]
        open_ += [(held & holders[item], item, left, shared)
                  for item in left if item > core and item not in shared]


def frequent_bundles(baskets: DataFrame, least: int) -> DataFrame:
    """``products, count`` of all closed sets of three or more products in ``least`` baskets.

    ``baskets`` has ``session_id`` and distinct ``products``; those without a session
    are left out. ``products`` is sorted.
    """
    items = basket_items(baskets.where(F.col("session_id").isNotNull()))
    frequency = items.groupBy("product_id").count().where(F.col("count") >= least).select(
        "product_id", F.concat(F.lpad(F.col("count").cast("string"), DIGITS, "0"), "product_id").alias("item"))
    ordered = (items.join(frequency, "product_id").groupBy("session_id")
               .agg(F.array_sort(F.collect_list("item")).alias("items"))
               .where(F.size("items") >= SMALLEST))
    # One row for each product that has enough more frequent ones after it.
    led = ordered.select("items", F.explode(F.sequence(F.lit(1), F.size("items") - SMALLEST + 1)).alias("at")).select(
        F.element_at("items", F.col("at")).alias("rarest"),
        F.slice("items", F.col("at"), F.size("items")).alias("items"))
    merged = led.groupBy("rarest", "items").count()

    def search(group: pa.Table) -> pa.Table:
        held = list(zip(group["items"].to_pylist(), group["count"].to_pylist()))
        found = [(items, count) for items, count in closed_sets(held, least) if len(items) >= SMALLEST]
        return pa.table({"items": pa.array([items for items, _ in found], pa.list_(pa.string())),
                         "count": pa.array([count for _, count in found], pa.int64())})

    found = written_once(merged.groupBy("rarest").applyInArrow(search, "items array<string>, count long"), "bundles")
    # A group does not see rarer products. A set that one of them always comes with
    # is the end of a larger set with the same count.
    longer = found.where(F.size("items") > SMALLEST)
    ends = longer.select("count", F.explode(F.transform(
        F.sequence(F.lit(2), F.size("items") - SMALLEST + 1),
        lambda at: F.slice("items", at, F.size("items")))).alias("items")).distinct()
    return found.join(ends, ["items", "count"], "left_anti").select(
        F.array_sort(F.transform("items", lambda item: F.substring(item, DIGITS + 1, F.length(item)))).alias("products"),
        "count")
