"""Ingest round trips in fresh folders: day scans, reruns, backfill restarts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from loanmart import config
from loanmart.sources import ingest
from loanmart.sources.bronze import business_columns, load_current
from tests.conftest import rows_of


def _extract(spark, data_dir, name):
    cur = load_current(spark, os.path.join(data_dir, "sf0.001"), name, config.DEFAULT_AS_OF)
    return cur.select(*business_columns(cur))


def test_day_scan_rerun_replaces_batch(spark, data_dir):
    root = tempfile.mkdtemp(prefix="bronze-")
    src = _extract(spark, data_dir, "stmt_entries")
    first = ingest.ingest_table(spark, src, "stmt_entries", "2026-08-06", root)
    again = ingest.ingest_table(spark, src, "stmt_entries", "2026-08-06", root)
    out = ingest.read_ingested(spark, root, "stmt_entries")
    expected = src.where(F.col("BOOKING_DATE").startswith("2026-08-06") | F.col("BOOKING_DATE").startswith("20260806"))
    assert first.rows == again.rows == expected.count() == out.count()
    assert out.select("ETL_BATCH_ID", "SRC_SYSTEM").distinct().collect() == [("2026-08-06", "PG_T24CORE")]
    assert rows_of(out.select(*config.table("stmt_entries").columns).collect()) == rows_of(expected.collect())


def test_full_extract_keeps_every_row_and_other_batches(spark, data_dir):
    root = tempfile.mkdtemp(prefix="bronze-")
    src = _extract(spark, data_dir, "crb_ledger")
    ingest.ingest_table(spark, src, "crb_ledger", "2026-08-05", root)
    ingest.ingest_table(spark, src, "crb_ledger", "2026-08-06", root)
    ingest.ingest_table(spark, src, "crb_ledger", "2026-08-06", root)
    out = ingest.read_ingested(spark, root, "crb_ledger")
    counts = {r[0]: r[1] for r in out.groupBy("ETL_BATCH_ID").count().collect()}
    assert counts == {"2026-08-05": src.count(), "2026-08-06": src.count()}


def test_backfill_restart_loads_each_day_once(spark, data_dir):
    root = tempfile.mkdtemp(prefix="bronze-")
    progress = os.path.join(tempfile.mkdtemp(prefix="progress-"), "done")
    src = _extract(spark, data_dir, "stmt_entries")
    first, last = dt.date(2026, 7, 20), dt.date(2026, 8, 6)
    part = ingest.backfill(spark, src, "stmt_entries", first, dt.date(2026, 7, 25), root, progress, days_per_job=3)
    rest = ingest.backfill(spark, src, "stmt_entries", first, last, root, progress, days_per_job=5)
    assert set(part).isdisjoint(rest) and len(part) + len(rest) == (last - first).days + 1
    out = ingest.read_ingested(spark, root, "stmt_entries")
    day = ingest.batch_of_day_column("BOOKING_DATE")
    expected = src.where(day.between("2026-07-20", "2026-08-06"))
    assert out.count() == expected.count()
    mismatched = out.where(day != F.col("ETL_BATCH_ID")).count()
    assert mismatched == 0


def test_select_tables_by_name():
    assert [t.name for t in ingest.select_tables("STMT_ENTRY")] == ["stmt_entries"]
    assert [t.name for t in ingest.select_tables("PG_SOURCE.SAOKE_CRB")] == ["crb_ledger"]
    assert ingest.select_tables("NO_SUCH_TABLE") == []
    assert len(ingest.select_tables()) == 21
    assert sum(t.day_scanned for t in config.CATALOGUE) == 5


def test_ingest_stops_at_first_failure(spark, data_dir):
    root = tempfile.mkdtemp(prefix="bronze-")
    frames = {"ld_loans": _extract(spark, data_dir, "ld_loans")}
    calls = []

    def reader(spark_, spec, day):
        calls.append(spec.name)
        if spec.name == "contract_master":
            raise RuntimeError("source unavailable")  # made-up failure for the test
        return ingest.frame_source(frames)(spark_, spec, day)

    try:
        ingest.ingest_sources(spark, reader, "2026-08-06", root)
    except RuntimeError:
        pass
    else:
        raise AssertionError("the run should abort")
    assert calls == ["ld_loans", "ld_loans_his", "contract_master"]
    assert os.path.isdir(os.path.join(root, "ld_loans"))
    assert not os.path.exists(os.path.join(root, "los_terms"))
