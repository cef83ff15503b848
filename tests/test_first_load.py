"""Test that a large initial batch is written to the silver layer without a shuffle by month."""

from dataclasses import replace

from tallyhouse.incremental import silver
from tallyhouse.retail.inputs import read_raw_lines
from tallyhouse.retail.silver import CLEAN_COLUMNS, clean_lines
from tests.support import assert_rows_equal, collect_rows


def test_large_initial_batch_skips_rebalance(
    screened, recorder, monkeypatch, odd_dir, tmp_path
):
    monkeypatch.setattr(silver, "GATHER_UP_TO_ROWS", 0)
    raw_lines = read_raw_lines(screened, odd_dir)
    expected = collect_rows(clean_lines(raw_lines), *CLEAN_COLUMNS)
    store = silver.SilverStore(screened, str(tmp_path))
    store.table = replace(store.table, max_small_files=2)
    plans = recorder.watch(screened)

    store.merge(0, raw_lines)
    assert not any("REBALANCE" in plan for plan in plans)
    assert max(file_count for file_count, _ in store.table.file_sizes().values()) <= 2
    assert_rows_equal(store.lines().select(CLEAN_COLUMNS), expected)

    store.merge(0, raw_lines)
    store.merge(1, raw_lines)
    assert_rows_equal(store.lines().select(CLEAN_COLUMNS), expected)
