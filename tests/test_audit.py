"""Tests for the audit and reject tables after load failures, late responses and row limit changes."""

import uuid

import pytest

from reelstar.plans.load.incremental import (
    RunRefused,
    load_run,
    load_runs,
    get_pending_runs,
)
from reelstar.plans.load.recovery import SimulatedLoadFailure, FaultInjectingWarehouse
from reelstar.plans.load.retraction import withdraw_runs
from reelstar.tables import AUDIT, MOVIES, STAR
from tests.support import assert_audit_reconciles, at, entry, member, rows


def test_audit_reconciles_when_failed_run_is_resumed_after_later_run(
    landing, warehouse
):
    landing.run(at(1), {1: 7})
    landing.run(at(2), {1: 7, 2: 7})
    with pytest.raises(SimulatedLoadFailure):
        load_run(
            landing.feed(),
            FaultInjectingWarehouse(warehouse, MOVIES),
            at(1),
            limit=None,
        )
    load_run(landing.feed(), warehouse, at(2), limit=None)
    assert rows(
        load_runs(get_pending_runs(landing.folder, warehouse), warehouse), "run_ts"
    ) == [(at(1),)]
    assert [inserted for *_, inserted in rows(warehouse.read(AUDIT))] == [
        0,
        1,
        1,
        1,
        1,
        1,
        1,
        2,
    ]
    assert_audit_reconciles(warehouse)


def test_audit_counts_rows_once_after_limited_then_full_load(landing, warehouse):
    landing.run(at(1), dict.fromkeys(range(20), 7))
    for limit in (15, None):
        load_run(landing.feed(), warehouse, at(1), limit=limit)
    assert rows(warehouse.read(AUDIT), "rows_staged", "rows_inserted") == [
        (1, 1),
        (1, 1),
        (20, 20),
        (20, 20),
    ]


def test_audit_counts_predating_ledger_are_preserved(
    landing, warehouse, open_warehouse
):
    landing.run(at(1), {1: 7})
    legacy_warehouse = open_warehouse("earlier")
    load_runs(landing.feed(), legacy_warehouse)
    for table in (*STAR, AUDIT):
        warehouse.append(table, legacy_warehouse.read(table))

    landing.page(at(1), 2, entry(2))
    landing.movie(at(1), 2, member(7))
    load_runs(get_pending_runs(landing.flush(), warehouse), warehouse)
    assert rows(warehouse.read(AUDIT), "rows_staged", "rows_inserted") == [
        (1, 1),
        (1, 1),
        (2, 2),
        (2, 2),
    ]
    assert get_pending_runs(landing.folder, warehouse).runs.isEmpty()
    with pytest.raises(RunRefused, match="ledger does not say"):
        withdraw_runs([at(1)], landing.folder, warehouse)
