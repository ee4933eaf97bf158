"""Buyers against a comparison of all pairs of accounts."""

from __future__ import annotations

import random
import re

from expected_tables import data_dir
from retailstar.operators.accounts import merge_accounts

SCHEMA = "account_id long, customer_name string, email string, postal_code string"


def near(a: str, b: str) -> bool:
    """At most one character inserted, removed or replaced."""
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same:] == b[same + 1 :] or a[same + 1 :] == b[same + 1 :] and len(a) == len(b)


def buyers(rows):
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    filled = [(i, re.sub(" +", " ", (n or "").lower()).strip(), (e or "").lower().strip() and e.lower(), (p or "").strip() and p) for i, n, e, p in rows]
    for k, (i, name, email, postal) in enumerate(filled):
        for j, other, mail, code in filled[:k]:
            if email and email == mail or postal and postal == code and name and other and near(name, other):
                a, b = sorted((find(i), find(j)))
                parent[b] = a
    return {i: find(i) for i in parent}


def check(spark, rows):
    got = merge_accounts(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows) and {r.account_id: r.buyer_id for r in got} == buyers(rows)


def test_made_up_names_and_emails(spark):
    pick = random.Random(11)
    names = ["", "a", "aa", "ab", "ba", "aab", "aba", "b", "éa", "ea", "Ann Lee", "ann  lee ", "anne lee", "anna leo", " ", None, "aaaa", "aaa"]
    rows = [(i, pick.choice(names), pick.choice([None, "", " ", f"U{pick.randrange(90)}@x.com", f"u{pick.randrange(90)}@X.com"]), pick.choice(["1", "2", "01", None, ""]))
            for i in pick.sample(range(1000), 160)]
    check(spark, rows)


def test_long_chain_and_common_email(spark):
    """Each name is one edit from the next, the ids jump about, and 300 branches share one email."""
    ids = random.Random(2).sample(range(5000), 500)
    chain = [(ids[i], "x" * (i + 1), f"{i}@chain", "9") for i in range(200)]
    check(spark, chain + [(ids[200 + i], f"Branch {i} of {i * 7919}", "HQ@firm.com" if i % 2 else "hq@Firm.com", str(i)) for i in range(300)])
    check(spark, [(5, "Ann", None, None)])
    assert merge_accounts(spark.createDataFrame([], SCHEMA)).count() == 0


def test_given_accounts(spark):
    rows = spark.read.parquet(data_dir("odd") + "/customer_account.parquet").select(*[c.split()[0] for c in SCHEMA.split(", ")]).collect()
    check(spark, [tuple(r) for r in rows])
