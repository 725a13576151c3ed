"""Activity, peak exposure and drift from the source against plain Python. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
import tempfile
from collections import Counter, defaultdict
from decimal import Decimal

from loanmart.plans import loan_book, source_drift
from tests.test_rules import table

DAY = dt.date(2026, 8, 6)


def test_activity_is_summarised_per_batch(spark):
    rnd = random.Random(5)
    batch = lambda day, n: [dict(RECID=rnd.choice(["F1", "2", "3", "4"]), OUR_REFERENCE=rnd.choice([None, "MM1", "ld1", *(f"LD{rnd.randrange(5000)}" for _ in range(9))]),
                                 BOOKING_DATE=rnd.choice([day.strftime("%Y%m%d"), (day - dt.timedelta(9)).strftime("%Y%m%d"), "junk", "20990101"]), ETL_BATCH_ID=day.isoformat()) for _ in range(n)]
    first, last, again = batch(DAY - dt.timedelta(3), 20_000), batch(DAY, 3000), batch(DAY, 9000)
    root = tempfile.mkdtemp(prefix="activity-")

    def check(summaries, rows):
        booked = defaultdict(list)
        for r in rows:
            if r["RECID"][0] != "F" and (r["OUR_REFERENCE"] or "")[:2] in ("LD", "PD") and r["BOOKING_DATE"] < "2099" and r["BOOKING_DATE"] != "junk":
                booked[dt.datetime.strptime(r["BOOKING_DATE"], "%Y%m%d").date()].append(r["OUR_REFERENCE"])
        found = loan_book.active_contracts(summaries, DAY).collect()
        assert {(r.BUSINESS_DATE, r.PERIOD_DAYS) for r in found} == {(d, p) for d in booked for p in (1, 7, 30)} and len(found) == 3 * len(booked)
        for r in found:
            within = [c for d, codes in booked.items() if 0 <= (r.BUSINESS_DATE - d).days < r.PERIOD_DAYS for c in codes]
            assert r.N_ENTRIES == len(within) and abs(r.N_CONTRACTS_APPROX - len(set(within))) <= 0.05 * len(set(within))

    check(loan_book.store_activity(table(spark, "stmt_entries", first + last), root), first + last)
    # A second load of the last batch replaces its summary; the older batch isn't read again.
    check(loan_book.store_activity(table(spark, "stmt_entries", again), root, DAY), first + again)


def test_peak_exposure(spark):
    rnd = random.Random(7)
    day = lambda n: dt.date(2026, 1, 1) + dt.timedelta(n)
    rows = []
    for i in range(300):
        a = rnd.randrange(40)
        start, end = day(a), day(a + rnd.randrange(-2, 20))
        rows.append(dict(RECID=f"LD{rnd.randrange(200)}", CUSTOMER_ID=rnd.choice("AAABC"), VALUE_DATE=start.strftime(rnd.choice(["%Y%m%d", "%Y-%m-%d"])), FIN_MAT_DATE=end.strftime("%Y%m%d"),
                         AMOUNT=rnd.choice(["100", "100", "50.5", "0", "-3", "x"]), EXCG_RATE=rnd.choice(["1", "1", "1", "2.005", None])))
    loans = {}
    for r in rows + rows[:9]:
        start, end = (dt.datetime.strptime(r[c].replace("-", ""), "%Y%m%d").date() for c in ("VALUE_DATE", "FIN_MAT_DATE"))
        if r["AMOUNT"] not in ("0", "-3", "x") and r["EXCG_RATE"] and end > start:
            amount = (Decimal(r["AMOUNT"]) * Decimal(r["EXCG_RATE"])).quantize(Decimal("0.01"), "ROUND_HALF_UP")
            loans[r["RECID"]] = max(loans.get(r["RECID"], (start, end, amount, "")), (start, end, amount, r["CUSTOMER_ID"]))
    expected = []
    for customer in {x[3] for x in loans.values()}:
        own = [x for x in loans.values() if x[3] == customer]
        running = {day(n): [x for x in own if x[0] <= day(n) < x[1]] for n in range(70)}
        total = {d: sum(x[2] for x in r) for d, r in running.items()}
        top = max(total.values())
        first = min(d for d in total if total[d] == top)
        expected.append((customer, len(own), top, first, min(d for d in total if d > first and total[d] != top), len(running[first])))
    assert sorted(map(tuple, loan_book.customer_peak_exposure(table(spark, "ld_loans", rows + rows[:9])).collect())) == sorted(expected)


def test_drift_finds_single_rows(spark):
    row = lambda i, day, **more: dict(RECID=f"LD{i}", VALUE_DATE=day, ETL_BATCH_ID="2026-08-06") | more
    loaded = [row(i, f"202607{d:02}") for d in range(1, 9) for i in range(5)] + [row(9, None), row(9, "20991231"), row(8, "2026-07-08x")]
    source = [dict(r) for r in loaded]
    source[0]["STATUS"] = "X"  # changed on the 1st
    source[5], source[10] = row(0, "20260709"), dict(source[11])  # moved from the 2nd to the 9th; one missing and one doubled on the 3rd
    source[15] |= dict(CO_CODE="a", STATUS=None)
    loaded[15] |= dict(CO_CODE=None, STATUS="a")  # the same values in other columns, on the 4th
    source[20]["ETL_BATCH_ID"] = "2026-01-01"  # a load stamp isn't compared
    frames = table(spark, "ld_loans", source), table(spark, "ld_loans", loaded)
    drift = source_drift.source_drift(*frames, "VALUE_DATE", DAY)
    found = {r.BUSINESS_DATE.day: tuple(r)[1:] for r in drift.collect()}
    assert found == {1: (5, 5, 1, 1, "RELOAD"), 2: (4, 5, 0, 1, "RELOAD"), 3: (5, 5, 1, 1, "RELOAD"), 4: (5, 5, 1, 1, "RELOAD"), 9: (1, 0, 1, 0, "RELOAD"),
                     **{d: (5, 5, 0, 0, "PASS") for d in (5, 6, 7)}, 8: (6, 6, 0, 0, "PASS")}
    # After the repair only rows without a day that counts differ, and none here do.
    fixed = source_drift.repaired(*frames, "VALUE_DATE", drift)
    rows = lambda records: Counter((r["RECID"], r["VALUE_DATE"], r.get("STATUS"), r.get("CO_CODE")) for r in records)
    assert rows(r.asDict() for r in fixed.collect()) == rows(source)
