"""Reports published by the report pack equal the same reports computed from the change logs."""

from __future__ import annotations

from collections import Counter

from fincairn.plans.pack import STAR_REPORTS, prepared_star, report_pack
from fincairn.plans.sync import current_state, sync_incremental


def test_pack_reports_equal_direct_reports(spark, sf_small):
    star_df = prepared_star(spark, sf_small)
    for name, fn in STAR_REPORTS.items():
        direct = Counter(map(tuple, fn(spark, sf_small).collect()))
        packed = Counter(map(tuple, fn(spark, sf_small, star_df=star_df).collect()))
        assert packed == direct, name


def test_a_refreshed_ledger_state_is_joined_as_stored(spark, sf_tiny, capsys):
    folder = f"{sf_tiny}/."  # a ledger state of this test alone
    sync_incremental(spark, folder)
    current_state(spark, folder, "gl_posting").explain()
    assert "Aggregate" not in capsys.readouterr().out
