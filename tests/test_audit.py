"""The cross-checks of the ledger tables."""

from __future__ import annotations

import pytest

from fincairn.plans.audit import ledger_audit, ledger_audit_from

TIME = "TIMESTAMP_NTZ '2024-01-01 00:00:00'"


@pytest.fixture
def ledger(spark):
    """Tables of a made-up ledger: postings, headers, lines and accounts."""

    def tables(postings, headers, lines):
        return (
            spark.createDataFrame(postings, "transaction long, transactionline long, accountingbook long, account long, amount string, posting string").selectExpr("*", f"{TIME} AS lastmodifieddate"),
            spark.createDataFrame(headers, "id long, trandate string").selectExpr("*", f"{TIME} AS lastmodifieddate"),
            spark.createDataFrame(lines, "transaction long, id long"),
            spark.createDataFrame([(7,)], "id long"),
        )

    return tables


def shuffled_rows(plan) -> list[int]:
    """Rows written by each exchange of a plan that has run, the last exchange first."""
    own = [plan.metrics().apply("shuffleRecordsWritten").value()] if plan.nodeName() == "Exchange" else []
    return own + [x for i in range(plan.children().size()) for x in shuffled_rows(plan.children().apply(i))]


def test_a_transaction_is_summed_up_before_it_meets_its_header(spark, ledger):
    keys = [(t, line) for t in range(1, 101) for line in range(20)]
    tables = ledger([(*k, 1, 7, "1.00", "T") for k in keys], [(t, "2024-01-01") for t in range(1, 101)], keys)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = ledger_audit_from(*tables)
        assert sorted(map(tuple, found.collect())) == [("unbalanced", t, 20, 20) for t in range(1, 101)]
        assert shuffled_rows(found._jdf.queryExecution().executedPlan())[0] == 200
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")


def test_postings_and_lines_are_shuffled_and_sorted_once(spark, ledger):
    keys = [(t, line) for t in range(1, 101) for line in range(20)]
    tables = ledger([(*k, 1, 7, "1.00", "T") for k in keys], [(t, "2024-01-01") for t in range(1, 101)], keys)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = ledger_audit_from(*tables, many_copies=False)
        assert sorted(map(tuple, found.collect())) == [("unbalanced", t, 20, 20) for t in range(1, 101)]
        plan = found._jdf.queryExecution().executedPlan()
        assert [x for x in shuffled_rows(plan) if x >= 2000] == [4000, 2000]  # by block, and postings alone by account
        assert "Sort [" not in plan.toString().partition("Window [")[2].partition("SortAggregate(")[0]
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")


def test_copies_of_one_posting_are_merged_before_they_are_shuffled(spark, ledger, tmp_path):
    tables = ledger([(1, 1, 1, 7, "1.00", "T")] * 3000 + [(2, 1, 1, 7, "2.00", "T")], [(1, "2024-01-01"), (2, "2024-01-01")], [(1, 1), (2, 1)])
    for name, rows in zip(("gl_posting", "gl_transaction", "gl_txn_line", "ledger_account"), tables, strict=True):
        rows.coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = ledger_audit(spark, str(tmp_path))
        assert sorted(map(tuple, found.collect())) == [("unbalanced", 1, 1, 1), ("unbalanced", 2, 1, 2)]
        assert max(shuffled_rows(found._jdf.queryExecution().executedPlan())) < 10
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")


@pytest.mark.parametrize("many_copies", [True, False])
def test_lines_are_found_for_repeated_rows_other_books_and_missing_numbers(ledger, many_copies):
    postings = [
        (1, 150, 1, 7, "5.00", "T"), (1, 150, 1, 7, "5.00", "T"), (1, 150, 2, 7, "-5.00", "T"),
        (2, None, 1, 7, "3.00", "F"), (3, None, None, 7, "4.00", "F"), (3, 2, 1, 8, "x", None), (None, 1, 1, 7, "1.00", "F"),
    ]
    lines = [(1, 150), (1, 150), (2, None), (3, 250), (None, 1), (4, 1)]
    found = ledger_audit_from(*ledger(postings, [(1, "2024-01-01"), (2, "2024-01-01"), (3, None), (4, "2024-01-01")], lines), many_copies)
    assert sorted(map(tuple, found.collect()), key=str) == [
        ("missing_header", None, 1, 1), ("missing_line", 3, 2, 4), ("missing_postings", 4, 0, 0),
        ("undated", 3, 2, 4), ("unknown_account", 3, 1, 0), ("unreadable_amount", 3, 1, 0),
    ]
