"""First-order features and labels on hand-worked, made-up orders."""

from __future__ import annotations

import random

import pytest

from encore.plans import features as fe
from tests import builders as b

# Made-up marketplace: persons u1-u7, accounts c1-c10, orders o01-o13 (2018).
CUSTOMERS = [("c1", "u1", "x", "S"), ("c2", "u2", "x", "S"), ("c3", "u2", "x", "S"),
             ("c4", "u3", "x", "S"), ("c5", "u4", "x", "S"), ("c6", "u4", "x", "S"),
             ("c7", "u5", "x", "S"), ("c8", "u5", "x", "S"), ("c9", "u6", "x", "S"),
             ("c10", "u7", None, None)]
ORDERS = [
    ("o01", "c1", "delivered", "2018-01-01 23:00", "2018-01-03 01:00"),
    ("o02", "c2", "delivered", "2018-01-05", "2018-01-10"),
    ("o03", "c3", "delivered", "2018-02-05", "2018-02-08"),
    ("o04", "c4", "delivered", "2018-01-07", "2018-01-11"),
    ("o05", "c4", "delivered", "2018-02-07", "2018-02-11"),
    ("o06", "c4", "delivered", "2018-03-07", "2018-03-11"),
    ("o07", "c5", "canceled", "2018-01-02", None),
    ("o08", "c6", "delivered", "2018-01-20", None),
    ("o09", "c7", "delivered", "2018-01-15", "2018-01-16"),
    ("o10", "c8", "delivered", "2018-01-15", "2018-01-17"),
    ("o11", "c9", "shipped", "2018-01-25", None),
    ("o12", "c10", "delivered", "2018-01-28", "2018-01-30"),
    ("o13", "c10", "delivered", "2018-01-28", "2018-01-30"),
]
ITEMS = [("o01", 1, 10, 1), ("o01", 2, 30, 3), ("o02", 1, 50, 5), ("o03", 1, 20, 2),
         ("o04", 1, 15, 2), ("o09", 1, 7, 1), ("o10", 1, 9, 1), ("o12", 1, 4, 1), ("o13", 1, 6, 1)]
PAYMENTS = [("o01", 1, "credit_card", 3), ("o01", 2, "voucher", 1), ("o02", 1, "debit_card", 1),
            ("o03", 1, "debit_card", 1), ("o04", 1, "credit_card", 2), ("o09", 1, "credit_card", 1),
            ("o10", 1, "credit_card", 1), ("o12", 1, "credit_card", 1), ("o13", 1, "credit_card", 1)]


@pytest.fixture(scope="module")
def tables(spark):
    return (b.customers(spark, CUSTOMERS), b.orders(spark, ORDERS), b.items(spark, ITEMS),
            b.payments(spark, PAYMENTS))


COLS = ["customer_unique_id", "customer_id", "first_order_delivery_days", "first_order_items_count",
        "first_order_total_spend", "first_order_avg_item_price", "first_order_total_freight",
        "first_order_payment_type", "first_order_payment_installments", "is_repeat"]


def rows(df):
    return sorted(tuple(r) for r in df.select(*COLS).collect())


def test_documented_features(tables):
    got = rows(fe.first_order_features(*tables))
    assert got == [
        ("u1", "c1", 2, 2, 40.0, 20.0, 4.0, "voucher", 3, 0),
        ("u2", "c2", 5, 1, 50.0, 50.0, 5.0, "debit_card", 1, 1),
        ("u3", "c4", 4, 1, 15.0, 15.0, 2.0, "credit_card", 2, 1),
        ("u4", "c6", None, 0, None, None, None, None, None, 0),
        ("u5", "c7", 1, 1, 7.0, 7.0, 1.0, "credit_card", 1, 0),
        ("u7", "c10", 2, 1, 4.0, 4.0, 1.0, "credit_card", 1, 0),
    ]


def test_as_coded_features(tables):
    got = rows(fe.first_order_features_as_coded(*tables))
    assert got == [
        ("u1", "c1", 2, 2, 80.0, 20.0, 8.0, "voucher", 3, 0),
        ("u2", "c2", 5, 1, 50.0, 50.0, 5.0, "debit_card", 1, 0),
        ("u2", "c3", 3, 1, 20.0, 20.0, 2.0, "debit_card", 1, 0),
        ("u3", "c4", 4, 1, 15.0, 15.0, 2.0, "credit_card", 2, 1),
        ("u4", "c6", None, 0, None, None, None, None, None, 0),
        ("u5", "c7", 1, 1, 14.0, 7.0, 2.0, "credit_card", 1, 0),
        ("u5", "c8", 2, 1, 18.0, 9.0, 2.0, "credit_card", 1, 0),
        ("u7", "c10", 2, 1, 10.0, 5.0, 2.0, "credit_card", 1, 0),
    ]


def test_labels(tables):
    c, o, _, _ = tables
    documented = {r["customer_unique_id"]: (r["is_repeat"], r["orders_after_first"])
                  for r in fe.repeat_labels(c, o).collect()}
    assert documented == {"u1": (0, 0), "u2": (1, 1), "u3": (1, 2), "u4": (0, 0), "u5": (0, 0),
                          "u7": (0, 0)}
    coded = {r["customer_unique_id"]: (r["pairs"], r["is_repeat"])
             for r in fe.repeat_labels_as_coded(c, o).collect()}
    assert coded == {"u1": (0, 0), "u2": (1, 0), "u3": (2, 1), "u4": (0, 0), "u5": (0, 0),
                     "u7": (0, 0)}


def test_days_to_second_order(tables):
    c, o, _, _ = tables
    got = {r["customer_unique_id"]: r["days"] for r in fe.days_to_second_order(c, o).collect()}
    assert got == {"u2": 31, "u3": 31}


def test_later_orders_never_change_documented_features(spark, tables):
    c, o, i, p = tables
    before = rows(fe.first_order_features(c, o, i, p))
    later = b.orders(spark, [("o99", "c1", "delivered", "2019-06-01", "2019-06-03")])
    after = rows(fe.first_order_features(c, o.unionByName(later), i, p))
    changed = [a for a, x in zip(after, before) if a != x]
    assert [r[0] for r in changed] == ["u1"]
    assert changed[0][:-1] == before[0][:-1] and changed[0][-1] == 1


def test_repeated_rows_count_once(spark, tables):
    c, o, i, p = tables
    doubled = fe.first_order_features(c, o.unionByName(o), i.unionByName(i), p.unionByName(p))
    assert rows(doubled) == rows(fe.first_order_features(c, o, i, p))


def test_semantics_switch(tables):
    assert rows(fe.create_first_order_features(*tables)) == rows(fe.first_order_features(*tables))
    assert rows(fe.create_first_order_features(*tables, semantics="as_coded")) == \
        rows(fe.first_order_features_as_coded(*tables))
    with pytest.raises(ValueError):
        fe.create_first_order_features(*tables, semantics="other")


def test_older_reading_matches_brute_force(spark):
    """Made-up orders with tied anchors, repeated rows and several payments, counted pair by pair."""
    rng = random.Random(11)
    person = {f"c{i}": f"u{i % 9}" for i in range(20)}
    customers = [(account, owner, "x", "S") for account, owner in person.items()]
    orders = [(f"o{i}", rng.choice([*person, "c1"]), rng.choice(["delivered", "delivered", "shipped"]),
               f"2018-01-{rng.randrange(1, 12):02}", f"2018-02-{rng.randrange(1, 4):02}") for i in range(60)]
    orders += orders[:8]
    items = [(f"o{rng.randrange(60)}", n % 4, n + 1, 1) for n in range(90)]
    payments = [(f"o{rng.randrange(60)}", n, rng.choice(["card", "voucher"]), n % 5) for n in range(80)]

    delivered = [o for o in orders if o[2] == "delivered"]
    anchors = {}
    for _, account, _, bought, _ in delivered:
        anchors[account] = min(bought, anchors.get(account, bought))
    pairs = {person[a]: 0 for a in anchors}
    for account, anchor in anchors.items():
        pairs[person[account]] += sum(person[o[1]] == person[account] and o[3] > anchor for o in delivered)
    groups = {}
    for order, account, _, bought, arrived in delivered:
        same = sum(person[a] == person[account] and anchor == bought for a, anchor in anchors.items())
        if same:
            paid = [p for p in payments if p[0] == order]
            group = groups.setdefault((account, bought, arrived), ([], [], []))
            bought_items = [i for i in items if i[0] == order]
            group[0].extend(i[1] for i in bought_items)
            group[1].extend(i[2] for i in bought_items for _ in range(same * max(1, len(paid))))
            group[2].extend(paid)
    want = sorted((person[account], account, len(set(numbers)), float(sum(prices)) if prices else None,
                   max((p[2] for p in paid), default=None), int(pairs[person[account]] > 1))
                  for (account, _, _), (numbers, prices, paid) in groups.items())

    tables = (b.customers(spark, customers), b.orders(spark, orders), b.items(spark, items), b.payments(spark, payments))
    names = ["customer_unique_id", "customer_id", "first_order_items_count", "first_order_total_spend",
             "first_order_payment_type", "is_repeat"]
    got = [tuple(r) for r in fe.first_order_features_as_coded(*tables).select(*names).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    labels = {r["customer_unique_id"]: r["pairs"] for r in fe.repeat_labels_as_coded(*tables[:2]).collect()}
    assert labels == pairs
