"""Hash-based prefiltering reduces shuffle volume without changing results."""

import pytest

from tallyhouse.operators import joins, repeats
from tallyhouse.retail import silver
from tallyhouse.retail.inputs import read_raw_lines
from tests.support import assert_rows_equal, make_df, collect_rows, count_shuffled_rows


def test_cleaning_shuffles_only_candidate_duplicates(screened, odd_dir):
    raw_lines = read_raw_lines(screened, odd_dir)
    expected = collect_rows(
        silver.read_dates(silver.filter_valid_prices(raw_lines)).distinct()
    )
    deduplicated = silver.unique_lines(raw_lines)
    assert_rows_equal(deduplicated, expected)
    assert 0 < count_shuffled_rows(deduplicated, "description") < len(expected) / 2


@pytest.mark.parametrize("words", [1, repeats.SCREEN_WORDS])
def test_hash_collisions_and_saturated_prefilter_do_not_lose_rows(
    screened, monkeypatch, words
):
    monkeypatch.setattr(repeats, "SCREEN_WORDS", words)
    # Hashing skips nulls, so the first three rows have the same hash.
    rows = [
        (1, None, "x"),
        (None, 1, "x"),
        (None, 1, "y"),
        (None, None, None),
        *[(n, n, "z") for n in range(300)],
    ]
    assert_rows_equal(
        repeats.deduplicate(
            make_df(screened, rows + rows[2:200], "a int, b int, c string"), ["a", "b"]
        ),
        rows,
    )


def test_large_batch_is_matched_without_shuffling_full_history(screened):
    history = make_df(
        screened,
        [(None, None), (1, None), *[(n, n) for n in range(1000)]],
        "a int, b int",
    )
    batch = make_df(
        screened, [(None, None), (None, 1), (5, 5), (5, 6), (5, 6)], "a int, b int"
    )
    new_records = joins.filter_new_records(batch, history, ["a", "b"])
    assert_rows_equal(new_records, [(None, 1), (5, 6), (5, 6)])
    assert count_shuffled_rows(new_records, "a") < 20


def test_keys_of_different_types_still_match(screened):
    batch = make_df(screened, [(1,), (7,)], "id int")
    assert_rows_equal(
        joins.filter_new_records(batch, screened.range(3), ["id"]), [(7,)]
    )
