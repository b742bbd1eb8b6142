"""Linked stores against a plain union of groups, and similar names against all pairs."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerwise.operators import linkage
from ledgerwise.plans import jobs
from tests.conftest import data_dir, duck_for
from tests.test_worked_cases import limits, table


def plain_groups(nodes, links):
    group = {n: {n} for n in nodes}
    for a, b in links:
        if group[a] is not group[b]:
            group[a] |= group[b]
            for n in group[b]:
                group[n] = group[a]
    return {n: min(g) for n, g in group.items()}


@pytest.mark.parametrize("shape", ["random", "chain", "star", "none"])
def test_connected_equals_plain_groups(spark, shape):
    rng = random.Random(1)
    links = {"random": [(rng.randrange(300), rng.randrange(300)) for _ in range(180)], "chain": [(n, n + 1) for n in range(120)], "star": [(n, 7) for n in range(2000)], "none": [(1, 1)]}[shape]
    links = [(f"S{a:04d}", f"S{b:04d}") for a, b in links]
    found = linkage.connected(spark.createDataFrame(links, "a string, b string")).collect()
    expected = plain_groups({n for link in links if link[0] != link[1] for n in link}, [link for link in links if link[0] != link[1]])
    members = defaultdict(set)
    for row in found:
        members[row["root"]].add(row["node"])
    assert len(found) == len(expected) and {n: min(m) for m in members.values() for n in m} == expected


def test_linked_stores_owe_together(spark):
    stores = limits(
        spark, {"bid": "A", "currOutsValue": 5}, {"bid": "B", "deliver": "no", "currBouncedValue": 7, "currCreditOutsValue": 2}, {"bid": "C"},
        {"bid": "D", "deliver": "no"}, {"bid": "E"},
    )
    buyers = spark.createDataFrame(
        [("B", "+91 98450-00001"), ("A", "9845000001"), ("B", "080 1234567890"), ("C", "1234567890 "), ("D", "4567890"), ("E", "4567890"), ("E", None), ("X", "9845000002"), ("E", "9845000002"), ("X", "5555555555"), ("D", "5555555555")],
        "bid string, phonenumber string",
    )
    found = {r["bid"]: tuple(r)[1:] for r in linkage.linked_stores(stores, buyers).collect()}
    together = ("A", 3, Decimal("14.00"), 1)
    assert found == {  # X is no known store, so it doesn't link D with E
        "A": (*together, "yes", True), "B": (*together, "no", False), "C": (*together, "yes", True), "D": ("D", 1, Decimal(0), 1, "no", False), "E": ("E", 1, Decimal(0), 0, "yes", False),
    }


def test_linked_stores_of_the_tables(spark, odd):
    for folder in (data_dir("sf0.001"), odd):
        rows = jobs.linked_stores(spark, folder).collect()
        con = duck_for(folder)
        phones = con.sql("SELECT businessid, right(regexp_replace(phonenumber, '[^0-9]', '', 'g'), 10) AS p FROM buyers WHERE istestcustomer = false AND length(regexp_replace(phonenumber, '[^0-9]', '', 'g')) >= 10").fetchall()
        known, by_phone = {r["bid"] for r in rows}, defaultdict(list)
        for bid, phone in phones:
            if bid in known:
                by_phone[phone].append(bid)
        expected = plain_groups(known, [(bids[0], b) for bids in by_phone.values() for b in bids[1:]])
        assert len(rows) == len(known) and {r["bid"]: r["group_id"] for r in rows} == expected


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_similar_names_equal_all_pairs(spark):
    rng = random.Random(2)
    words = ["sri", "stores", "super", "ಅಂಗಡಿ", "a", "new", "é", "mart"]
    names = {" ".join(rng.choices(words, k=rng.choice([1, 2, 3]))) for _ in range(90)} | {"x", "xy", "xyz", "n" * 900}

    def edited(name):
        for _ in range(rng.choice([1, 2, 3])):
            at = rng.randrange(len(name) + 1)
            name = name[:at] + rng.choice(["", "q", "s"]) + name[at + rng.choice([0, 1]) :]
        return name

    wanted = ({edited(n) for n in names} | {edited(n) for n in names} | set(list(names)[:20])) - {""}
    found = {tuple(r) for r in linkage.similar_names(*[spark.createDataFrame([(n,) for n in s], "n string") for s in (names, wanted)]).collect()}
    assert found == {(n, w, d) for n in names for w in wanted if abs(len(n) - len(w)) <= 2 and (d := distance(n, w)) <= 2}


def test_names_that_only_end_alike_are_not_compared(spark, monkeypatch):
    rng = random.Random(3)
    names = ["".join(rng.choices("abcdefghijklmnop", k=9)) + " enterprises" for _ in range(400)]
    monkeypatch.setattr(F, "levenshtein", lambda *_: F.lit(0))  # every two names that would be compared stay
    offered, wanted = (spark.createDataFrame([(n,) for n in part], "n string") for part in (names[:300], names[200:]))
    assert {(r["name"], r["wanted"]) for r in linkage.similar_names(offered, wanted).collect()} == {(n, n) for n in names[200:300]}


def test_payments_find_their_store(spark):
    stores = table(spark, "businesses", *[{"businessid": b, "displayname": n} for b, n in [("S1", "Sri  Ganesh Stores"), ("S1", "Sri  Ganesh Stores"), ("S2", "sri ganesh store"), ("S3", None), ("S4", " "), ("S5", "Other")]])
    rows = [("lost", " SRI GANESH STORES", 5, "Bounced", 1), ("lost", " SRI GANESH STORES", 6, "Cleared", 0), ("", "Othr", 1, "Bounced", 0), ("S5", "Other", 9, "Cleared", 0), ("lost", "", 1, "Cleared", 0), ("lost", None, 1, "Cleared", 0)]
    ledger = spark.createDataFrame([(b, n, Decimal(a), s, f, date(2017, 1, 1)) for b, n, a, s, f in rows], "bid string, store_name string, amount decimal(18,2), finalstatus string, custBounce int, date date")
    assert {tuple(r) for r in linkage.payment_store_by_name(stores, ledger).collect()} == {
        ("lost", " SRI GANESH STORES", "S1", 0, 2, Decimal(11), 1), ("lost", " SRI GANESH STORES", "S2", 1, 2, Decimal(11), 1), ("", "Othr", "S5", 1, 1, Decimal(1), 0),
    }
