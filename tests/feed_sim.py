"""A small orders change feed produced by simulating writes in plain Python."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

FEED_DDL = (
    "order_id string, client_id string, order_value decimal(18,2), order_date timestamp, country_code string, "
    "_change_type string, _commit_version bigint, _commit_timestamp timestamp"
)


def simulate(seed: int = 7, versions: int = 14, orders: int = 30):
    """Return (feed rows, states) where states[v] is the list of live rows after version v."""
    rnd = random.Random(seed)
    live: dict[str, tuple] = {}
    feed, states = [], {0: []}
    base = dt.datetime(2025, 8, 1)

    def row(oid):
        client = None if rnd.random() < 0.2 else f"CL{rnd.randint(1, 6):03d}"
        value = None if rnd.random() < 0.1 else Decimal(rnd.randint(100, 50000)) / 100
        date = base - dt.timedelta(days=rnd.randint(0, 70), seconds=rnd.randint(0, 86399), microseconds=rnd.randint(0, 999999))
        country = rnd.choice(["BR", "US", None, "MX"])
        return (oid, client, value, date, country)

    for v in range(1, versions + 1):
        ts = base + dt.timedelta(days=v, hours=3)
        ids = rnd.sample([f"ORD{i:03d}" for i in range(orders)], 8)
        for oid in ids:
            if oid in live and rnd.random() < 0.3:
                feed.append((*live.pop(oid), "delete", v, ts))
            elif oid in live:
                new = row(oid)
                feed.append((*live[oid], "update_preimage", v, ts))
                feed.append((*new, "update_postimage", v, ts))
                live[oid] = new
            else:
                new = row(oid)
                feed.append((*new, "insert", v, ts))
                live[oid] = new
        states[v] = sorted(live.values(), key=lambda r: r[0])
    return feed, states
