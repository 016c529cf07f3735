"""Small input tables built inside the tests (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.rules import COST_MEASURES
from ledgerspark.sources.tables import (
    ACCOUNTS_SCHEMA,
    CALENDAR_SCHEMA,
    CENTERS_SCHEMA,
    COST_MATRIX_SCHEMA,
    CONCEPTS_SCHEMA,
    REVENUE_SCHEMA,
)

UTC = dt.timezone.utc


def measure(i: int) -> str:
    """Name of measure ``i`` (0-based, sheet order)."""
    return COST_MEASURES[i]


def cost_sheet(spark: SparkSession, rows: list[tuple[str | None, int | None, str | None, dict]]) -> DataFrame:
    """Wide cost sheet from (period, position, cost_center, {measure: value})."""
    names = COST_MATRIX_SCHEMA.names
    out = []
    for period, position, center, cells in rows:
        record = dict.fromkeys(names)
        record.update(period=period, position=position, cost_center=center)
        for k, v in cells.items():
            record[k if isinstance(k, str) else measure(k)] = v
        out.append(tuple(record[n] for n in names))
    return spark.createDataFrame(out, COST_MATRIX_SCHEMA)


def revenue_rows(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Revenue from (period_id, account, carried, amount); ids and load times
    are numbered in order."""
    base = dt.datetime(2025, 2, 15, tzinfo=UTC)
    out = [(i + 1, p, a, c, m, base + dt.timedelta(hours=i)) for i, (p, a, c, m) in enumerate(rows)]
    return spark.createDataFrame(out, REVENUE_SCHEMA)


def golden_tables(spark: SparkSession) -> dict[str, DataFrame]:
    """The small worked example of the report rules."""
    wide = cost_sheet(spark, [
        ("ENERO", 1, "URGENCIAS", {1: 1000.9, 3: 10.9, 4: 5.9, 14: 0.0, 15: 0.4}),
        ("ENERO", 2, "LABORATORIO", {1: -20.7, 3: 20.9, 5: 8.0, 8: 70.0}),
        ("ENERO", 3, "TOTAL", {1: 980.2}),
        ("ENERO", 4, "Total", {1: 7.0}),
        ("ENERO", 5, None, {1: 9.0}),
        ("ENERO", 6, "", {1: 9.0}),
        ("FEBRERO", 1, "URGENCIAS", {3: 5.0, 4: -5.0}),
        ("MARZO", 1, "URGENCIAS", {14: 30.0}),
    ])
    revenue = revenue_rows(spark, [
        (1, "4110102702", 1000, 1000),
        (1, "4110102102", 500, 500),
        (2, "4110102102", 0, 0),
        (2, "4110105402", None, None),
        (3, "4110105402", -40, -40),
        (1, None, 77, 77),
        (1, "9999999999", 60, 60),
        (1, "9999999999", 60, 60),
    ])
    accounts = spark.createDataFrame([
        ("4110102102", "CONSULTA", "URGENCIAS", "URGENCIAS"),
        ("4110102702", "CAPITA", "AMBULATORIO", "CONSULTA EXTERNA"),
        ("4110105402", "EXAMENES", "DIAGNOSTICO", "LABORATORIO"),
        ("4110102602", "SIN UNIDAD", None, "URGENCIAS"),
    ], ACCOUNTS_SCHEMA)
    calendar = spark.createDataFrame([
        ("ENERO", 1, dt.date(2025, 1, 1)), ("FEBRERO", 2, dt.date(2025, 2, 1))], CALENDAR_SCHEMA)
    centers = spark.createDataFrame([
        ("URGENCIAS", "URGENCIAS"), ("LABORATORIO", "DIAGNOSTICO"),
        ("SERVICIO FARMACÉUTICO", "FARMACIA")], CENTERS_SCHEMA)
    concept_rows = [(measure(i), "COSTO DIRECTO" if i < 10 else "COSTO INDIRECTO")
                    for i in range(len(COST_MEASURES)) if i not in (3, 4, 8)]
    concepts = spark.createDataFrame(concept_rows + [("medicamentos", "COSTO DIRECTO")], CONCEPTS_SCHEMA)
    return {"cost_matrix": wide, "revenue": revenue, "accounts": accounts, "calendar": calendar,
            "centers": centers, "concepts": concepts}


D1, D2 = dt.date(2025, 1, 1), dt.date(2025, 2, 1)

GOLDEN_REPORT = [
    (D1, "ENERO", "URGENCIAS", "URGENCIAS", "honorarios", 1000, "COSTO DIRECTO", -1000),
    (D1, "ENERO", "URGENCIAS", "URGENCIAS", "energia", 0, "COSTO INDIRECTO", 0),
    (D1, "ENERO", "DIAGNOSTICO", "LABORATORIO", "honorarios", -20, "COSTO DIRECTO", 20),
    (D1, "ENERO", "DIAGNOSTICO", "LABORATORIO", "dispositivos_medicos_de_consumo", 8, "COSTO DIRECTO", -8),
    (D1, "ENERO", None, "Total", "honorarios", 7, "COSTO DIRECTO", -7),
    (D1, "ENERO", "FARMACIA", "SERVICIO FARMACÉUTICO", "medicamentos", 35, "COSTO DIRECTO", -35),
    (D2, "FEBRERO", "FARMACIA", "SERVICIO FARMACÉUTICO", "medicamentos", 0, "COSTO DIRECTO", 0),
    (None, "MARZO", "URGENCIAS", "URGENCIAS", "agua", 30, "COSTO INDIRECTO", -30),
    (D1, "ENERO", "URGENCIAS", "URGENCIAS", "CONSULTA", 500, "Ingresos", 500),
    (D1, "ENERO", "URGENCIAS", "URGENCIAS", "CONSULTA", 8, "Ingresos", 8),
    (D1, "ENERO", "AMBULATORIO", "CONSULTA EXTERNA", "CAPITA", 546, "Ingresos", 546),
    (D1, "ENERO", "DIAGNOSTICO", "LABORATORIO", "EXAMENES", 308, "Ingresos", 308),
    (D2, "FEBRERO", "URGENCIAS", "URGENCIAS", "CONSULTA", 0, "Ingresos", 0),
    (D2, "FEBRERO", "DIAGNOSTICO", "LABORATORIO", "EXAMENES", None, "Ingresos", None),
    (None, None, "DIAGNOSTICO", "LABORATORIO", "EXAMENES", -40, "Ingresos", -40),
]

GOLDEN_EXCEPTIONS = [("4110102602", "SIN UNIDAD", "URGENCIAS"), ("9999999999", None, None)] + [
    (a, None, None) for a in ("4110102802", "4110103302", "4110103402", "4110104202", "4110104402",
                              "4125100216", "4125100310", "4130100102", "4130100202", "4130100602")]
