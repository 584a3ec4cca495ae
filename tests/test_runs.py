"""Tests for run validation and the per-run row limit."""

from reelstar.plans.extract.documents import get_listing_pages, get_page_states
from reelstar.plans.extract.runs import (
    PAGES_PER_SLICE,
    get_first_n_entries,
    get_loadable_runs,
    validate_runs,
)
from reelstar.tables import RAW_LISTING
from tests.support import at, entry, rows


def test_validation_classifies_runs_and_only_valid_runs_are_loadable(landing):
    landing.respond(RAW_LISTING, at(1), 1, None, status=None)
    landing.page(at(1), 1, entry(1))
    landing.page(at(1), 7)
    landing.page(at(2), 1, entry(1))
    landing.page(at(2), 2, entry(2), status=500)
    landing.respond(RAW_LISTING, at(2), 3, {"results": {}})
    landing.respond(RAW_LISTING, at(4), 1, "")
    for day_number in (1, 2, 3):
        landing.finish(at(day_number))
    feed = landing.feed()
    assert rows(validate_runs(feed.runs, get_page_states(feed.listing))) == [
        (at(1), 2, 0, "valid"),
        (at(2), 3, 2, "bad_page"),
        (at(3), 0, 0, "valid"),
        (at(4), 1, 1, "unfinished"),
    ]
    assert rows(get_loadable_runs(feed), "run_ts") == [(at(1),), (at(3),)]


def test_ranks_are_consecutive_across_partial_empty_and_noncontiguous_pages(landing):
    limits = {at(1): None, at(2): 4, at(3): 0, at(4): -1}
    for run_ts, limit in limits.items():
        landing.page(run_ts, 2**40, entry(6))
        landing.page(run_ts, PAGES_PER_SLICE, entry(5), entry(9))
        landing.page(run_ts, 3)
        landing.page(run_ts, 1, entry(9), entry(None), entry(9))
        landing.finish(run_ts, limit)
    feed = landing.feed()
    ranked_entries = list(enumerate([9, None, 9, 5, 9, 6], 1))
    expected = [(at(1), *row) for row in ranked_entries] + [
        (at(2), *row) for row in ranked_entries[:4]
    ]
    limited_df = get_first_n_entries(get_listing_pages(feed.listing), feed.runs)
    assert rows(limited_df, "run_ts", "list_rank", "id_pelicula") == expected
