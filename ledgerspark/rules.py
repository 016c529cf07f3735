"""Business rules of the hospital cost and revenue report.

Every value here is a default: the plan functions take them as arguments,
so another hospital, year or chart of accounts only needs other values.
Labels are matched exactly (case, accents and spaces are significant).
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Identifier columns of the wide cost sheet, in sheet order.
COST_ID_COLUMNS = ("period", "position", "cost_center")

# The 19 cost measure columns of the wide cost sheet, in sheet order.
# Each column name is also the concept label of the lines it yields.
COST_MEASURES = (
    "total_relacion_laboral",
    "honorarios",
    "consumos_de_insumos",
    "medicamentos",
    "dispositivos_medicos_formulados",
    "dispositivos_medicos_de_consumo",
    "alimentacion_hospitalaria",
    "oxigeno_gas_aire",
    "sangre",
    "otros_costos_directos",
    "arrendamientos",
    "depreciacion_activos_fijos",
    "depreciacion_edificio",
    "incineracion",
    "agua",
    "energia",
    "comunicacion",
    "gastos_generales",
    "cuentas_medicas",
)

# Columns of the cost sheet that the cost job discards: the area label,
# subtotals, percentage shares, amounts awaiting distribution, overhead
# distributions and one always-empty column, in sheet order.
COST_DISCARDED_COLUMNS = (
    "area",
    "total_costos_directos",
    "total_costos_indirectos",
    "total",
    "total_mas_cuentas_medicas",
    "pct",
    "pct2",
    "pct3",
    "total_para_distribuir_comunicacion",
    "total_para_distribucion_de_gastos_generales",
    "total_para_distribuir_procesos_de_apoyo_administrativo",
    "total_para_distribuir_procesos_de_apoyo_asistencial",
    "total_para_distribuicin_de_administracion",
    "mantenimiento",
    "distribucion_orientacion_y_vigilancia",
    "distribucion_servicios_generales",
    "distribucion_citas_medicas",
    "ambulancia",
    "camilleros",
    "distribucion_lavanderia",
    "direccion_clinica",
    "programa_iami_aiepi",
    "salud_mental",
    "epidemiologia",
    "seguridad_del_paciente",
    "distribucion_servicio_farmaceutico",
    "carga_administrativa",
    "carga_aseguradora",
    "unnamed_51",
)

# Cost-centre labels of subtotal and service-group rows; these rows, blank
# labels and null labels are not detail rows of the cost sheet.
EXCLUDED_CENTERS = (
    "APOYO TERAPEUTICO",
    "APOYO DIAGNOSTICO",
    "MEDICINA ESPECIALIZADA",
    "MUNICIPIOS",
    "ODONTOLOGIA ESPECIALIZADA",
    "PROMOCION Y PREVENCION A",
    "SERVICIO FARMACÉUTICO A",
    "TOTAL",
    "TOTAL GENERAL",
    "",
)

# Drug and formulated-device concepts, pooled into one pharmacy line a month.
POOLED_CONCEPTS = ("medicamentos", "dispositivos_medicos_formulados")
POOL_TARGET_POSITION = 9
POOL_TARGET_CENTER = "SERVICIO FARMACÉUTICO"
POOL_TARGET_CONCEPT = "medicamentos"

# The capitation account: a lump sum per enrolled patient, spread over the
# allocation accounts below.
CAPITATION_ACCOUNT = "4110102702"

# Allocation of capitation revenue: (target account, weight), in the order
# the finance office lists them. The weights sum to 1 within 1e-15.
CAPITATION_WEIGHTS = (
    ("4110102102", 0.00858850720267853),
    ("4110102602", 0.0129675414397561),
    ("4110102702", 0.546802357534043),
    ("4110102802", 0.0148633152315544),
    ("4110103302", 0.00453751774427452),
    ("4110103402", 0.0376729843659472),
    ("4110104202", 0.00518037293294954),
    ("4110104402", 0.0083753276786851),
    ("4110105402", 0.308454237545001),
    ("4125100216", 0.0079969713590606),
    ("4125100310", 0.0302921099976902),
    ("4130100102", 0.00553462752014605),
    ("4130100202", 0.00329110823991143),
    ("4130100602", 0.00544302120830266),
)

# Category given to every revenue line of the report.
REVENUE_CATEGORY = "Ingresos"

# Report columns, in order, and their headers in exported workbooks.
REPORT_COLUMNS = (
    "period_date",
    "period",
    "functional_unit",
    "cost_center",
    "concept",
    "amount",
    "category",
    "signed_amount",
)
REPORT_HEADERS = (
    "FECHA",
    "MES",
    "UNIDAD FUNCIONAL",
    "CENTRO DE COSTOS",
    "ATRIBUTO",
    "VALOR",
    "CLASIFICACION",
    "VALOR PERSONALIZADO",
)

# Spreadsheet limit: rows per sheet, header included.
MAX_SHEET_ROWS = 1_048_576


@dataclass(frozen=True)
class CostRules:
    """Rules of the cost side of the report."""

    ids: tuple[str, ...] = COST_ID_COLUMNS
    measures: tuple[str, ...] = COST_MEASURES
    discarded: tuple[str, ...] = COST_DISCARDED_COLUMNS
    excluded_centers: tuple[str, ...] = EXCLUDED_CENTERS
    pooled_concepts: tuple[str, ...] = POOLED_CONCEPTS
    pool_position: int = POOL_TARGET_POSITION
    pool_center: str = POOL_TARGET_CENTER
    pool_concept: str = POOL_TARGET_CONCEPT


@dataclass(frozen=True)
class RevenueRules:
    """Rules of the revenue side of the report."""

    source_account: str = CAPITATION_ACCOUNT
    weights: tuple[tuple[str, float], ...] = field(default=CAPITATION_WEIGHTS)
    category: str = REVENUE_CATEGORY


DEFAULT_COST_RULES = CostRules()
DEFAULT_REVENUE_RULES = RevenueRules()
