"""``with_previous`` against a brute-force predecessor, with one key spread over many partitions."""

from __future__ import annotations

import random

from loanmart.operators.ordered import with_previous


def test_previous_row_across_partitions(spark):
    rnd = random.Random(7)
    rows = []
    for v in range(300):  # one hot key with many versions
        rows.append(("HOT", v, f"HOT;{v}", rnd.choice([None, 1, 2, 3])))
    for k in range(40):
        for v in range(rnd.randint(1, 5)):
            rows.append((f"K{k:02d}", v, f"K{k:02d};{v}", rnd.choice([None, 5, 6])))
    df = spark.createDataFrame(rows, "k string, v int, r string, x int")
    got = {
        (row.k, row.v, row.r): (row._HAS_PREV, row._PREV)
        for row in with_previous(df, ["k"], ["v", "r"], "x", partitions=13).collect()
    }
    expected = {}
    by_key: dict[str, list] = {}
    for row in rows:
        by_key.setdefault(row[0], []).append(row)
    for key, items in by_key.items():
        items.sort(key=lambda t: (t[1], t[2]))
        for i, t in enumerate(items):
            expected[(t[0], t[1], t[2])] = (i > 0, items[i - 1][3] if i > 0 else None)
    assert got == expected
