"""Cost per service and capitation weight drift on small hand-built tables
(all values made up for the tests), against results worked out by hand."""

import datetime as dt

import pytest

from ledgerspark.plans import history
from ledgerspark.plans.allocation import capitation_weight_drift
from ledgerspark.plans.summaries import unit_cost_per_service
from ledgerspark.rules import RevenueRules
from ledgerspark.sources.tables import ACCOUNTS_SCHEMA, CALENDAR_SCHEMA, REVENUE_SCHEMA

UTC = dt.timezone.utc
T0 = dt.datetime(2025, 2, 10, tzinfo=UTC)
D1, D2 = dt.date(2025, 1, 1), dt.date(2025, 2, 1)
CAP = "4110102702"


def _at(hours: int) -> dt.datetime:
    return T0 + dt.timedelta(hours=hours)


def _rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_unit_cost_per_service(spark):
    accounts = spark.createDataFrame([
        ("4110102102", "CONSULTA", "URGENCIAS", "URGENCIAS"),
        ("4110102102", "CONSULTA", "AMBULATORIO", "URGENCIAS"),  # listed twice, same centre
        ("4110105402", "EXAMENES", "DIAGNOSTICO", "LABORATORIO"),
        ("4110104202", "IMAGENES", "DIAGNOSTICO", "RAYOS X"),
        ("4110102602", "SIN UNIDAD", None, "URGENCIAS"),
        (CAP, "CAPITA", "AMBULATORIO", "CONSULTA EXTERNA"),
    ], ACCOUNTS_SCHEMA)
    calendar = spark.createDataFrame([("2025-01", 202501, D1), ("2025-02", 202502, D2)], CALENDAR_SCHEMA)
    revenue = spark.createDataFrame([
        (1, 202501, "4110102102", 10, 100, _at(0)),
        (1, 202501, "4110102102", 12, 120, _at(5)),   # later load of line 1 replaces it
        (2, 202501, "4110102102", 5, 50, _at(1)),
        (3, 202501, "4110105402", 4, 40, _at(2)),
        (4, 202501, "4110104202", 3, 30, _at(3)),
        (5, 202501, "4110102602", 100, 1, _at(4)),     # no unit: not placed
        (6, 202501, CAP, 1000, 9000, _at(6)),          # enrolees, not services
        (7, 202502, "4110102102", None, 10, _at(7)),
        (8, 202503, "4110102102", 9, 90, _at(8)),      # month outside the calendar
        (9, 202501, None, 50, 5, _at(9)),
    ], REVENUE_SCHEMA)
    costs = spark.createDataFrame([
        (D1, "URGENCIAS", 300), (D1, "URGENCIAS", 150), (D1, "LABORATORIO", 40),
        (D1, "FARMACIA", 99), (D2, "URGENCIAS", 20), (None, "URGENCIAS", 1000), (D1, None, 7),
    ], "period_date date, cost_center string, amount long")
    out = unit_cost_per_service(history.latest_versions(revenue), costs, accounts, calendar, CAP)
    assert out.columns == ["period_date", "cost_center", "services", "cost", "cost_per_service"]
    assert _rows(out, "period_date", "cost_center") == [
        (D1, "FARMACIA", 0, 99, None),
        (D1, "LABORATORIO", 4, 40, 10.0),
        (D1, "RAYOS X", 3, 0, 0.0),
        (D1, "URGENCIAS", 17, 450, pytest.approx(450 / 17)),
        (D2, "URGENCIAS", 0, 20, None),
    ]


def test_capitation_weight_drift(spark):
    rules = RevenueRules(source_account="S", weights=(("A", 0.5), ("S", 0.3), ("B", 0.2)))
    calendar = spark.createDataFrame([
        ("2024-01", 202401, dt.date(2024, 1, 1)), ("2024-02", 202402, dt.date(2024, 2, 1)),
        ("2025-01", 202501, dt.date(2025, 1, 1))], CALENDAR_SCHEMA)
    revenue = spark.createDataFrame([
        (1, 202401, "A", 1, 20, _at(0)),
        (2, 202402, "A", 1, 10, _at(1)),
        (3, 202401, "B", 1, 10, _at(2)),
        (4, 202401, "S", 1, 1000, _at(3)),   # the capitation account itself
        (5, 202401, "C", 1, 500, _at(4)),    # not a target
        (6, 202512, "B", 1, 70, _at(5)),     # month outside the calendar
        (2, 202402, "A", 1, 0, _at(9)),      # later load of line 2 zeroes it
    ], REVENUE_SCHEMA)
    out = capitation_weight_drift(history.latest_versions(revenue), calendar, rules)
    assert out.columns == ["year", "account", "weight", "revenue", "actual_share", "drift"]
    wa, wb = 0.5 / 0.7, 0.2 / 0.7
    sa, sb = 20 / 30, 10 / 30
    assert _rows(out, "year", "account") == [
        (2024, "A", pytest.approx(wa), 20, pytest.approx(sa), pytest.approx(sa - wa)),
        (2024, "B", pytest.approx(wb), 10, pytest.approx(sb), pytest.approx(sb - wb)),
        (2025, "A", pytest.approx(wa), 0, None, None),
        (2025, "B", pytest.approx(wb), 0, None, None),
    ]
