"""A repaired warehouse has no key violation, and a second repair changes nothing."""

from __future__ import annotations

import pytest

from expected_tables import data_dir
from retailstar.operators import audits
from retailstar.plans.repair import repair_warehouse
from retailstar.sources.warehouse import Warehouse, read_snapshot


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_repair(spark, tmp_path, folder):
    stored = read_snapshot(spark, data_dir(folder))
    wh = Warehouse(spark, f"{tmp_path}/once")
    counts = repair_warehouse(spark, stored, wh, f"{tmp_path}/quarantine").collect()
    for r in counts:
        assert r.rows_before == r.repeats_removed + r.quarantined + r.rows_after
        key = stored[r.table_name].columns[0]
        assert r.repeats_removed == r.rows_before - stored[r.table_name].select(key).distinct().count()
    assert sum(r.repeats_removed for r in counts) and sum(r.quarantined for r in counts)
    assert {r.violations for r in audits.integrity_audit(wh.tables()).collect()} == {0}
    again = repair_warehouse(spark, wh.tables(), Warehouse(spark, f"{tmp_path}/twice"), f"{tmp_path}/none").collect()
    assert [(r.repeats_removed, r.quarantined) for r in again] == [(0, 0)] * len(again)
