"""Credit-risk reports and the quarantine against plain Python. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
import tempfile
from collections import Counter, defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from loanmart.plans import credit_risk, quarantine
from loanmart.sources import storage
from tests.test_rules import table

DAY = dt.date(2026, 8, 6)
AMOUNTS = {"100": Decimal(100), " -30.55 ": Decimal("-30.55"), "7,5": Decimal(0), None: Decimal(0), "1.005": Decimal("1.01")}


def contract(code):
    return None if code is None else code[2:14] if code.startswith("PDLD") else code[:14]


def ledger_rows(rnd, codes, customers, n):
    return [dict(APP_ID=rnd.choice(codes), APP_CODE=rnd.choice(["LD", "PD", "PD", "AC", None]), CUSTOMER_ID=rnd.choice(customers), AMOUNT_LCY=rnd.choice(list(AMOUNTS))) for _ in range(n)]


def test_debt_groups_follow_the_worst_contract(spark):
    rnd = random.Random(3)
    codes = [f"{p}LD{i:010}{s}" for i in range(40) for p, s in (("", ""), ("PD", ""), ("PD", "01"))] + [None]
    lines = ledger_rows(rnd, codes, ["big"] * 6 + [None, "a", "b", "c", "d"], 400)
    edges = [None, -4, 0, 9, 10, 90, 91, 180, 181, 360, 361, 5000]
    since = lambda: None if (n := rnd.choice(edges)) is None else DAY - dt.timedelta(n)
    late = [(c, since(), since()) for c in rnd.sample(codes, 30)]
    days = defaultdict(list)
    for code, *dates in late:
        days[contract(code)] += [(DAY - d).days for d in dates if d]
    own = lambda c: 1 + sum(max(days[c], default=0) >= d for d in (10, 91, 181, 361)) if c else 1
    balance = defaultdict(Decimal)
    for r in lines:
        if r["APP_CODE"] in ("LD", "PD"):
            balance[contract(r["APP_ID"]), r["CUSTOMER_ID"]] += AMOUNTS[r["AMOUNT_LCY"]]
    worst = {customer: max(own(c) for c, k in balance if k == customer) for _, customer in balance}
    expected = {(c, k): (b, own(c), own(c) if k is None else worst[k]) for (c, k), b in balance.items()}
    overdue = spark.createDataFrame(late, "AR_CODE string, PNP_PAST_DUE_DT date, INT_PAST_DUE_DT date")
    found = credit_risk.loan_debt_groups(table(spark, "crb_ledger", lines), overdue, DAY).collect()
    assert {(r.AR_CODE, r.CST_CODE): tuple(r)[2:] for r in found} == expected and len(found) == len(expected)


def test_connected_borrowers_over_several_steps(spark):
    rnd = random.Random(4)
    loans = [dict(RECID=f"LD{rnd.randrange(90)}", CUSTOMER_ID=rnd.choice([None, *(f"C{i}" for i in range(60))])) for _ in range(110)]
    used = [dict(EXT_REF_NO_1=rnd.choice([None, *(f"LD{i}" for i in range(100))]), AMND_STATE=rnd.choice("FFFFfW"), STATUS=rnd.choice(["A", "U", "C", None]),
                 FACILITY_ID=rnd.choice([None, *(f"F{i}" for i in range(45))])) for _ in range(150)]
    lines = ledger_rows(rnd, ["LD1"], [None, "stranger", *(f"C{i}" for i in range(60))], 300)
    group = {r["CUSTOMER_ID"]: {r["CUSTOMER_ID"]} for r in loans if r["CUSTOMER_ID"]}
    for facility in {u["FACILITY_ID"] for u in used} - {None}:
        loan_ids = {u["EXT_REF_NO_1"] for u in used if u["FACILITY_ID"] == facility and u["AMND_STATE"] == "F" and u["STATUS"] in ("A", "U")} - {None}
        members = {r["CUSTOMER_ID"] for r in loans if r["RECID"] in loan_ids} - {None}
        joined = set().union(*(group[c] for c in members))
        group |= {c: joined for c in joined}
    balance = defaultdict(Decimal)
    for r in lines:
        balance[r["CUSTOMER_ID"]] += AMOUNTS[r["AMOUNT_LCY"]] * (r["APP_CODE"] in ("LD", "PD"))
    expected = sorted((c, min(g), len(g), sum(balance[x] for x in g)) for c, g in group.items())
    assert max(len(g) for g in group.values()) > 5
    frames = table(spark, "ld_loans", loans + loans[:5]), table(spark, "loan_disbursement", used + used[:5]), table(spark, "crb_ledger", lines)
    assert sorted(map(tuple, credit_risk.connected_borrowers(*frames).collect())) == expected
    assert credit_risk.connected_borrowers(frames[0].limit(0), *frames[1:]).collect() == []


def test_restructured_loans(spark):
    loans = [dict(RECID="LD1", ORIG_VAL_DATE="20260101"), dict(RECID="LD1", ORIG_VAL_DATE="20260101"), dict(RECID="LD1", VALUE_DATE="20260201"),
             dict(RECID="LD2", VALUE_DATE="20260101"), dict(RECID="LD3", VALUE_DATE="20260101"), dict(RECID="LD4")]
    term = lambda ref, day, n, relief=None: dict(CONTRACT_REF_NO=ref, MOV_DATE=day, SO_LAN_CO_CAU=n, CO_CAU_NO_MIEN_GIAM_LAI=relief)
    terms = [term("LD1", "20260101", " 1.5 "), term("LD1", "20260201", "x", "Y"), term("LD1", "20260301", "9"), term("LD2", "20260101", "0.4", "Y"),
             term("LD3", "20260101", "1", "y"), term("LD4", None, "3")]
    lines = [dict(APP_ID="LD1", AMOUNT_LCY="5"), dict(APP_ID="LD1", AMOUNT_LCY="5"), dict(APP_ID="LD1", AMOUNT_LCY="junk"), dict(APP_ID="PDLD1", AMOUNT_LCY="9")]
    found = credit_risk.restructured_loans(table(spark, "ld_loans", loans), table(spark, "los_terms", terms), table(spark, "crb_ledger", lines))
    assert sorted(map(tuple, found.collect())) == [("LD1", Decimal(2), "Y", Decimal(10)), ("LD3", Decimal(1), "N", Decimal(0))]


def test_promotions_match_all_combinations(spark):
    rnd = random.Random(6)
    pick = lambda *values: rnd.choice(values)
    loans = [dict(RECID=f"LD{rnd.randrange(60)}", ACC_FCC=pick(None, *"abcdefgh"), CUSTOMER_ID=pick(None, *"12345")) for _ in range(90)]
    customers = [dict(RECID=pick(None, *"12345"), KHOI=pick("INDIV", "CORP", None, "INDIV ")) for _ in range(6)]
    promotions = [dict(CONTRACT_REF_NO=pick(None, *"abcdef"), CT_KHUYEN_MAI_CHO_VAY=pick(None, "P1", "P2"), CTKM2=pick(None, "x")) for _ in range(9)]
    types = [dict(LD_ID=f"LD{rnd.randrange(60)}", MB_LD_TYPE=pick(None, "T1", "P1")) for _ in range(60)]
    lines = ledger_rows(rnd, [f"LD{i}" for i in range(60)], [None], 200)
    matches = lambda rows, column, value: [r for r in rows if value is not None and r[column] == value] or [{}]
    codes = defaultdict(set)
    for r in loans:
        codes[r["RECID"]] |= set()
        for c in matches(customers, "RECID", r["CUSTOMER_ID"]):
            for p in matches(promotions, "CONTRACT_REF_NO", r["ACC_FCC"]):
                for t in matches(types, "LD_ID", r["RECID"]):
                    segment, first, kind = c.get("KHOI"), p.get("CT_KHUYEN_MAI_CHO_VAY"), t.get("MB_LD_TYPE")
                    codes[r["RECID"]] |= {first or (kind if segment == "INDIV" else None), kind if p.get("CTKM2") is None and segment not in (None, "INDIV") else None} - {None}
    expected = defaultdict(lambda: [0, Decimal(0)])
    for loan, own in codes.items():
        for code in own or {None}:
            expected[code][0] += 1
            expected[code][1] += sum(AMOUNTS[x["AMOUNT_LCY"]] for x in lines if x["APP_ID"] == loan)
    frames = [table(spark, n, rows) for n, rows in (("ld_loans", loans), ("cif_customers", customers), ("contract_udfield_hist", promotions), ("saving_multi", types), ("crb_ledger", lines))]
    assert {r.PROM_CODE: [r.N_CONTRACTS, r.BAL_VND] for r in credit_risk.promotion_loan_book(*frames).collect()} == expected


def test_unreadable_values_are_set_aside(spark):
    good = ["1", " +1. ", ".5", "-0", "9" * 60, None]
    bad = ["", " ", ".", "1e5", "7,5", "1\n", "\t1", "+ 1", "1.2.3", "٣"]
    ledger = [dict(APP_ID=str(i), AMOUNT_CUR=v, TXN_DATE="2026-01-31") for i, v in enumerate(good + bad + bad[:2])]
    ledger += [dict(APP_ID="d", AMOUNT_LCY="x", TXN_DATE=v) for v in ("20260229", "2026-02-29", "2026-2-01", "20260131")]
    items = [dict(RECID="1", PAYMENT_DTE_DUE=v) for v in ("20240229", "2024-02-29", " 20240229", "20240229\n", None)]
    root = tempfile.mkdtemp(prefix="quarantine-")
    frames = {"crb_ledger": table(spark, "crb_ledger", ledger), "pd_due_items": table(spark, "pd_due_items", items), "pd_dues": table(spark, "pd_dues", [])}
    for _ in range(2):  # a rerun replaces the rows of its day
        found = {tuple(r)[:3]: r.N_ROWS for r in quarantine.unreadable_values(frames, root, DAY).collect()}
        assert found == {**{("crb_ledger", "AMOUNT_CUR", v): n for v, n in Counter(bad + bad[:2]).items()}, ("crb_ledger", "AMOUNT_LCY", "x"): 4,
                         **{("crb_ledger", "TXN_DATE", v): 1 for v in ("20260229", "2026-02-29", "2026-2-01")},
                         **{("pd_due_items", "PAYMENT_DTE_DUE", v): 1 for v in ("2024-02-29", " 20240229", "20240229\n")}}
        kept = storage.read_date(spark, f"{root}/quarantine/crb_ledger", DAY)
        bad_rows = frames["crb_ledger"].where((F.col("APP_ID") == "d") | (F.col("APP_ID").try_cast("int") >= len(good)))
        assert kept.exceptAll(bad_rows).count() == 0 and kept.count() == bad_rows.count()
