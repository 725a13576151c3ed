"""The history of all days: day by day, at once and repeated. All loans are made up for the test."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

from loanmart.plans import loan_history
from loanmart.sources.bronze import current_rows
from tests.test_rules import table

END = dt.date(9999, 12, 31)


def _expected(rows: list[dict]) -> set:
    """Contract by contract, batch by batch."""
    states: dict = {}
    for r in rows:
        state = tuple(r.get(c) for c in loan_history.STATE)
        rank = [(v is not None, v or "") for v in state]
        day = states.setdefault(r["RECID"], {})
        if r["ETL_BATCH_ID"] not in day or rank > day[r["ETL_BATCH_ID"]][0]:
            day[r["ETL_BATCH_ID"]] = rank, state
    out = set()
    for code, days in states.items():
        runs = []
        for day in sorted(days):
            if not runs or runs[-1][0] != days[day][1]:
                runs.append((days[day][1], dt.date.fromisoformat(day)))
        out |= {(code, *state, start, end) for (state, start), end in zip(runs, [*(start for _, start in runs[1:]), END])}
    return out


def test_any_order_of_runs_gives_one_history(spark):
    rnd = random.Random(9)
    days = [dt.date(2026, 7, 1) + dt.timedelta(days=i) for i in range(12)]
    rows = []
    for day in days:
        for code in rnd.sample(range(12), 5):
            for _ in range(rnd.choice([1, 1, 2])):
                rows.append(dict(RECID=f"LD{code}", CO_CODE=rnd.choice(["A", "a"]), STATUS=rnd.choice([None, "CUR"]), ETL_BATCH_ID=day.isoformat(),
                                 BRZ_LOAD_DT=dt.datetime(2026, 8, 1), INTEREST_RATE=rnd.choice(["7", "7.0", ""])))
    rows += rows[:5]  # exact repeats
    loans = table(spark, "ld_loans", rows).cache()
    until = lambda day: current_rows(loans, "ld_loans", day)
    found = lambda frame: sorted(map(tuple, frame.collect()), key=str)
    expected = sorted(_expected(rows), key=str)

    step, once = tempfile.mkdtemp(prefix="history-"), tempfile.mkdtemp(prefix="history-")
    for day in days:
        latest = loan_history.extend_history(until(day), step, day)
    assert found(latest) == expected
    assert found(loan_history.extend_history(until(days[-1]), step, days[-1])) == expected
    assert found(loan_history.extend_history(until(days[-1]), once, days[-1])) == expected
    # Each stored day still shows the history as it was known then.
    early = [r for r in rows if r["ETL_BATCH_ID"] <= days[4].isoformat()]
    assert found(loan_history.read_history(spark, step, days[4])) == sorted(_expected(early), key=str)


def test_a_day_reads_only_new_batches(spark):
    root = tempfile.mkdtemp(prefix="history-")
    row = lambda day, status: dict(RECID="LD1", STATUS=status, ETL_BATCH_ID=day, BRZ_LOAD_DT=dt.datetime(2026, 8, 1))
    loan_history.extend_history(table(spark, "ld_loans", [row("2026-07-01", "CUR")]), root, dt.date(2026, 7, 1))
    # The older batch now says something else; a run for the next day doesn't look at it.
    changed = table(spark, "ld_loans", [row("2026-07-01", "OLD"), row("2026-07-02", "LIQ")])
    found = loan_history.extend_history(changed, root, dt.date(2026, 7, 2)).collect()
    assert sorted((r.STATUS, r.SYS_EFF_DT.day, r.SYS_EXP_DT) for r in found) == [("CUR", 1, dt.date(2026, 7, 2)), ("LIQ", 2, END)]
    assert loan_history.extend_history(changed.where("false"), tempfile.mkdtemp(prefix="history-"), dt.date(2026, 7, 2)).isEmpty()
