"""Operators on small made-up rows: affinity block splitting against a brute-force
count, case- and accent-insensitive grouping, and the parent-first quarantine."""

from __future__ import annotations

import datetime as dt
import itertools
from collections import Counter
from decimal import Decimal as D

from pyspark.sql import functions as F

from tests.feeds import transaction_rows, write_feeds
from tillstar import jobs
from tillstar.operators import affinity


def test_affinity_blocks_match_brute_force(spark):
    # A heavy customer (1) with many products, a few light ones, a NULL customer.
    sales = []
    order = 1
    for product in range(1, 13):
        for _ in range(1 + product % 3):
            sales.append((order, 1, product))
            order += 1
    for customer, products in ((2, [1, 2, 3]), (3, [2, 2, 5, 11]), (None, [1, 2])):
        for product in products:
            sales.append((order, customer, product))
            order += 1
    df = spark.createDataFrame(sales, "order_id bigint, customer_id bigint, product_id bigint")
    products = spark.createDataFrame([(p,) for p in range(1, 13)], "product_id bigint")
    counts = affinity.customer_product_counts(df, products)
    got = {(r[0], r[1]): r[2] for r in affinity.pair_frequencies(counts, products_per_block=2).collect()}
    expected = Counter()
    for (o1, c1, p1), (o2, c2, p2) in itertools.product(sales, sales):
        if c1 is not None and c1 == c2 and o1 != o2 and p1 < p2:
            expected[(p1, p2)] += 1
    assert got == dict(expected)
    top = affinity.product_affinity(df, products, n=3).collect()
    best = sorted(expected.items(), key=lambda kv: (-kv[1], kv[0]))[:3]
    assert [((r[0], r[1]), r[2]) for r in top] == best


def _feeds(spark, products, lines, customers=((1, "Ann", "female"),)):
    at = dt.datetime(2021, 1, 1)
    rows = transaction_rows(lines, received=[at + dt.timedelta(minutes=i) for i in range(len(lines))])
    return write_feeds(spark, list(customers), products, rows)


def test_case_insensitive_contribution(spark):
    # Made-up product master rows whose supplier and product names differ in case and accents.
    products = [
        (1, "Tea", "1.00", 10, "Acme Foods", 1, "North"),
        (2, "TEA", "2.00", 11, "ACME FOODS", 1, "North"),
        (3, "Tëa", "3.00", 12, "Acmé Foods", 1, "North"),
        (4, "Tea", "4.00", 13, "Acme  Foods", 1, "North"),
    ]
    lines = [(i, "2019-05-01 10:00:00", i, 1, 1, "") for i in range(1, 5)]
    folder = _feeds(spark, products, lines)
    exact = jobs.supplier_contribution(spark, folder).collect()
    loose = [tuple(r) for r in jobs.supplier_contribution_case_insensitive(spark, folder).collect()]
    assert len(exact) == 4
    assert sorted(loose) == [
        ("North", "ACME FOODS", "TEA", D("6.00")),
        ("North", "Acme  Foods", "Tea", D("4.00")),
    ]
    assert sum(r[3] for r in loose) == sum(r[3] for r in exact)


def test_quarantine_cascades_from_parents(spark):
    # Made-up master data: store 2 appears under two spellings, so its products become
    # orphans and their sales are quarantined too.
    products = [
        (1, "Pen", "1.00", 10, "Acme", 1, "North"),
        (2, "Ink", "2.00", 10, "Acme", 2, "South"),
        (3, "Pad", "3.00", 10, "Acme", 2, "SOUTH"),
        (4, "Cup", "N/A", 10, "Acme", 1, "North"),
    ]
    lines = [
        (1, "2019-05-01 10:00:00", 1, 1, 1, ""),
        (2, "2019-05-01 11:00:00", 2, 1, 1, ""),
        (3, "2019-05-01 12:00:00", 4, 1, 1, ""),
        (4, "2019-05-01 13:00:00", None, 2, 1, ""),
    ]
    folder = _feeds(spark, products, lines)
    quarantine = sorted(tuple(r) for r in jobs.load_quarantine(spark, folder).collect())
    assert quarantine == [
        ("products", 2, "orphan", 1),
        ("products", 3, "orphan", 1),
        ("products", 4, "column_rule", 1),
        ("stores", 2, "repeated_key", 2),
        ("transactions", 2, "orphan", 1),
        ("transactions", 3, "orphan", 1),
    ]
    fact = sorted(tuple(r) for r in jobs.warehouse_batch_load(spark, folder).collect())
    assert [(r[0], r[4], r[6]) for r in fact] == [(1, 1, D("1.00")), (4, None, D("0.00"))]
    strict = jobs.warehouse_batch_load_strict(spark, folder).collect()
    assert sorted(tuple(r) for r in strict) == quarantine


def test_affinity_leaves_out_products_that_no_top_pair_can_have(spark):
    # Two customers buy products 1 to 4 many times; sixty others are bought once each.
    sold = [(c, p) for c in (1, 2) for p in (1, 2, 3, 4) for _ in range(3 * p)] + [(c, p) for p in range(5, 65) for c in (1, 2)]
    sales = spark.createDataFrame([(i, c, p) for i, (c, p) in enumerate(sold)], "order_id bigint, customer_id bigint, product_id bigint")
    products = sales.select("product_id").distinct()
    every = affinity.pair_frequencies(affinity.customer_product_counts(sales, products)).orderBy(F.desc("frequency"), "product_a", "product_b")
    for n in (1, 3, 6, 7, 2000):
        assert affinity.product_affinity(sales, products, n).collect() == every.limit(n).collect()
    weights = affinity.product_weights(sales, products)
    assert {r.product_id for r in affinity.products_of_top_pairs(sales, weights, 3).collect()} == {2, 3, 4}
