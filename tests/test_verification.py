"""Tests for reconciling stored facts with the feed, using hand-computed expected rows."""

from reelstar.plans.load.verification import reconcile_facts, count_states_per_day
from reelstar.tables import FACTS
from tests.support import at, day, entry, get_file_mtimes, rows


def test_reconciliation_is_read_only_and_detects_all_states_without_load_metadata(
    landing, tmp_path
):
    landing.run(at(1), {1: 7, 2: 7, 3: 7, 4: 7}, rating=5.0)
    landing.run(at(1, 20), {1: 7, 2: 7}, rating=6.0)
    landing.finish(at(2))
    landing.page(at(3), 1, entry(1), status=500)
    landing.finish(at(3))
    facts_matching_either_run = [
        (1, 7, day(1), 5.0),
        (1, 7, day(1), 6.0),
        (1, 7, day(1), 6.0),
    ]
    facts_with_one_mismatch = [(2, 7, day(1), 5.0), (2, 7, day(1), 5.5)]
    zero_for_null_fact = (3, 7, day(1), 5.0, 0)
    landing.add(
        FACTS,
        *facts_matching_either_run,
        *facts_with_one_mismatch,
        zero_for_null_fact,
        (4, 8, day(1)),
        (1, 7, day(2)),
        (1, 7, day(3))
    )
    folder = landing.flush()
    mtimes_before = get_file_mtimes(tmp_path)

    reconciled_df = reconcile_facts(folder.feed(), folder)
    assert rows(reconciled_df) == [
        (1, 7, day(1), at(1), 2, 3, "confirmed"),
        (1, 7, day(2), None, 0, 1, "unsourced"),
        (2, 7, day(1), at(1), 2, 2, "differs"),
        (3, 7, day(1), at(1), 1, 1, "differs"),
        (4, 7, day(1), at(1), 1, 0, "missing"),
        (4, 8, day(1), None, 0, 1, "unsourced"),
    ]
    assert rows(count_states_per_day(reconciled_df)) == [
        (day(1), 1, 1, 2, 1),
        (day(2), 0, 0, 0, 1),
    ]
    assert get_file_mtimes(tmp_path) == mtimes_before
