"""The plan forecast against last year's values, and the link map against exact likenesses."""

from __future__ import annotations

import uuid
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from fincairn.plans import forecast, link_map
from fincairn.plans.ledger import LEDGER_CTES_SQL, star
from fincairn.sources.tables import Tables


@pytest.mark.parametrize("last_month", ["2023-12", "2024-12", "2024-06"])
def test_forecast_beats_last_years_values(spark, sf_small, duck_small, last_month):
    actual = defaultdict(float)
    for account, month, amount in duck_small.execute(LEDGER_CTES_SQL + "SELECT account, strftime(trandate, '%Y-%m'), sum(amount) FROM gl_star WHERE trandate IS NOT NULL GROUP BY ALL").fetchall():
        actual[account, month] = float(amount or 0)
    rows = forecast.pl_forecast(spark, sf_small, last_month).collect()
    assert len({(x.account, x.period) for x in rows}) == len(rows) == 12 * len({x.account for x in rows})
    assert min(x.period for x in rows) > last_month
    error = sum(abs(float(x.forecast) - actual[x.account, x.period]) for x in rows)
    assert error <= sum(abs(actual[x.account, f"{int(x.period[:4]) - 1}{x.period[4:]}"] - actual[x.account, x.period]) for x in rows)


def test_forecast_follows_seasons_and_ignores_later_lines(spark, sf_tiny):
    lines = spark.sql("""SELECT 7L AS account, 'Expense' AS accttype, CAST(IF(month(day) = 3, 900, 100) + year(day) % 3 AS DECIMAL(18, 2)) AS amount, day AS trandate
                         FROM (SELECT explode(sequence(DATE'2022-01-15', DATE'2024-12-15', INTERVAL 1 MONTH)) AS day)""")
    found = {x.period: float(x.forecast) for x in forecast.pl_forecast_from(lines).collect()}
    assert abs(found["2025-03"] - 900) < 5 and all(abs(x - 100) < 5 for period, x in found.items() if period != "2025-03")
    whole = star(spark, sf_tiny)
    known = whole.where(F.col("trandate") < F.lit("2025-01-01").cast("date"))
    assert sorted(map(tuple, forecast.pl_forecast_from(whole).collect())) == sorted(map(tuple, forecast.pl_forecast_from(known).collect()))


def test_link_map_grows_without_rereading(spark, sf_tiny):
    t = Tables(spark, sf_tiny)
    names = "org_location", "ref_site", "org_subsidiary", "ledger_account"
    whole, grown = (link_map.LinkMap(spark, f"links-{uuid.uuid4().hex}") for _ in range(2))
    whole.add({x: t.get(x) for x in names})
    for x in names:
        grown.add({x: t.get(x)})
    expected = {tuple(x) for x in whole.read().collect()}
    assert expected == {tuple(x) for x in grown.read().collect()}
    assert ("org_location", "id", "ref_site", "locationid") in {x[:4] for x in expected}
    with pytest.raises(ValueError):
        grown.add({"ref_site": t.ref_site})


def test_link_map_equals_exact_likeness(spark, sf_small, duck_small):
    columns = [
        link_map.COLUMN_VALUES_SQL.format(table=table, column=column)
        for table in link_map.LINKED_TABLES
        for column, kind, *_ in duck_small.execute(f"DESCRIBE {table}").fetchall() if kind in ("BIGINT", "INTEGER", "VARCHAR")
    ]
    exact = {x[:4]: x[4] for x in duck_small.execute(link_map.LINK_MAP_SQL.replace("{columns}", " UNION ALL ".join(columns))).fetchall()}
    found = {tuple(x)[:4]: x.likeness for x in link_map.link_map(spark, sf_small).collect()}
    assert found.keys() >= {x for x, y in exact.items() if y >= 0.112} and all(exact.get(x, 0) >= 0.09 for x in found)
    assert all(abs(y - exact[x]) <= 0.1 * exact[x] for x, y in found.items())
