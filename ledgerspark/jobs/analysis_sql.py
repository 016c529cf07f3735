"""Plain SQL statements of what the analysis, audit and history jobs return
(DuckDB dialect, over the input tables registered as views)."""

from __future__ import annotations

from ledgerspark.jobs.ledger_sql import (
    CAP_LITERAL,
    POOLED_LIST,
    ALLOCATED_CTE,
    CLASSIFIED_COSTS_CTE,
    COST_LEDGER_CTE,
    LINES_CTE,
    POOLED_CTE,
    REPORT_CTE,
    REVENUE_LEDGER_CTE,
    WEIGHTS_CTE,
    WITH_ACCOUNTS_CTE,
)
from ledgerspark.rules import (
    COST_DISCARDED_COLUMNS,
    COST_ID_COLUMNS,
    COST_MEASURES,
    EXCLUDED_CENTERS,
    REVENUE_CATEGORY,
)

_REV = f"'{REVENUE_CATEGORY}'"
_SHARE = "CAST(trunc(CAST(c.amount AS DOUBLE) * w.weight) AS BIGINT)"
_ALL_COST_COLUMNS = ", ".join(list(COST_ID_COLUMNS) + list(COST_MEASURES) + list(COST_DISCARDED_COLUMNS))
_SUBTOTALS = ", ".join(f"'{c}'" for c in EXCLUDED_CENTERS if c)


def revenue_ledger_over(source_select: str) -> str:
    """The revenue ledger statement over another set of revenue rows."""
    body = REVENUE_LEDGER_CTE.replace("FROM revenue ", "FROM rev ")
    return f"WITH rev AS ({source_select}),\n{body}\nSELECT * FROM revenue_ledger"


MONTHLY_RESULT_BY_UNIT_SQL = f"""WITH {REPORT_CTE}
SELECT period, functional_unit,
  CAST(coalesce(sum(CASE WHEN category = {_REV} THEN amount END), 0) AS BIGINT) AS revenue,
  CAST(coalesce(sum(CASE WHEN category IS DISTINCT FROM {_REV} THEN amount END), 0) AS BIGINT) AS cost,
  CAST(coalesce(sum(signed_amount), 0) AS BIGINT) AS result,
  count(*) AS lines
FROM report GROUP BY period, functional_unit"""

COST_BY_CATEGORY_SQL = f"""WITH {COST_LEDGER_CTE}
SELECT period, functional_unit, category, CAST(sum(amount) AS BIGINT) AS amount, count(*) AS lines
FROM cost_ledger GROUP BY period, functional_unit, category"""

REVENUE_BY_ACCOUNT_MONTH_SQL = f"""WITH {ALLOCATED_CTE}
SELECT period_id, account, CAST(coalesce(sum(amount), 0) AS BIGINT) AS amount, count(*) AS lines
FROM allocated GROUP BY period_id, account"""

TOP_COST_CENTERS_SQL = f"""WITH {COST_LEDGER_CTE},
per AS (SELECT period, cost_center, CAST(sum(amount) AS BIGINT) AS amount FROM cost_ledger
        GROUP BY period, cost_center),
ranked AS (SELECT period, CAST(row_number() OVER (PARTITION BY period
             ORDER BY amount DESC, cost_center ASC NULLS FIRST) AS INTEGER) AS rank, cost_center, amount
           FROM per)
SELECT * FROM ranked WHERE rank <= 10"""

YEAR_TO_DATE_RESULT_SQL = f"""WITH {REPORT_CTE},
m AS (SELECT period_date, functional_unit, CAST(coalesce(sum(signed_amount), 0) AS BIGINT) AS month
      FROM report WHERE period_date IS NOT NULL GROUP BY period_date, functional_unit)
SELECT period_date, functional_unit, month,
  CAST(sum(month) OVER (PARTITION BY functional_unit, year(period_date) ORDER BY period_date
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS ytd
FROM m"""

MONTH_OVER_MONTH_CHANGE_SQL = f"""WITH {COST_LEDGER_CTE},
m AS (SELECT period_date, functional_unit, CAST(sum(amount) AS BIGINT) AS amount FROM cost_ledger
      WHERE period_date IS NOT NULL GROUP BY period_date, functional_unit)
SELECT a.period_date, a.functional_unit, a.amount, b.amount AS previous, a.amount - b.amount AS change
FROM m a LEFT JOIN m b ON b.functional_unit IS NOT DISTINCT FROM a.functional_unit
  AND b.period_date = CAST(a.period_date - INTERVAL 1 MONTH AS DATE)"""

COST_SHARE_BY_CENTER_SQL = f"""WITH {COST_LEDGER_CTE},
c AS (SELECT period, functional_unit, cost_center, CAST(sum(amount) AS BIGINT) AS amount FROM cost_ledger
      GROUP BY period, functional_unit, cost_center),
u AS (SELECT *, sum(amount) OVER (PARTITION BY period, functional_unit) AS unit_amount FROM c)
SELECT period, functional_unit, cost_center, amount,
  CASE WHEN unit_amount <> 0 THEN CAST(amount AS DOUBLE) / CAST(unit_amount AS DOUBLE) END AS share
FROM u"""

UNIT_MARGIN_BY_YEAR_SQL = f"""WITH {REPORT_CTE},
y AS (SELECT CAST(year(period_date) AS INTEGER) AS year, functional_unit,
        CAST(coalesce(sum(CASE WHEN category = {_REV} THEN amount END), 0) AS BIGINT) AS revenue,
        CAST(coalesce(sum(CASE WHEN category IS DISTINCT FROM {_REV} THEN amount END), 0) AS BIGINT) AS cost
      FROM report WHERE period_date IS NOT NULL GROUP BY year(period_date), functional_unit)
SELECT year, functional_unit, revenue, cost, revenue - cost AS margin,
  CASE WHEN revenue <> 0 THEN CAST(revenue - cost AS DOUBLE) / CAST(revenue AS DOUBLE) END AS margin_ratio,
  CAST(row_number() OVER (PARTITION BY year ORDER BY revenue - cost DESC, functional_unit ASC NULLS LAST)
       AS INTEGER) AS rank
FROM y"""

POOLED_COST_SOURCES_SQL = f"""WITH {LINES_CTE}
SELECT period, cost_center, concept, count(*) AS lines, CAST(sum(amount) AS BIGINT) AS amount
FROM lines WHERE concept IN ({POOLED_LIST}) GROUP BY period, cost_center, concept"""

UNKNOWN_CENTERS_SQL = f"""WITH {CLASSIFIED_COSTS_CTE}
SELECT cost_center, count(*) AS lines, CAST(sum(amount) AS BIGINT) AS amount
FROM classified_costs WHERE functional_unit IS NULL GROUP BY cost_center"""

_CAP_ROWS = f"cap AS (SELECT *, row_number() OVER () AS rid FROM revenue WHERE account = {CAP_LITERAL})"

ALLOCATION_LOSS_SQL = f"""WITH {WEIGHTS_CTE}, {_CAP_ROWS},
per_row AS (SELECT c.rid, c.line_id, c.period_id, c.amount, CAST(sum({_SHARE}) AS BIGINT) AS allocated
            FROM cap c CROSS JOIN weights w WHERE c.amount IS NOT NULL
            GROUP BY c.rid, c.line_id, c.period_id, c.amount)
SELECT line_id, period_id, amount, allocated, amount - allocated AS lost FROM per_row"""

CAPITATION_BY_PERIOD_SQL = f"""WITH {WEIGHTS_CTE}, {_CAP_ROWS},
per_row AS (SELECT c.rid, c.period_id, c.amount, sum({_SHARE}) AS allocated
            FROM cap c CROSS JOIN weights w GROUP BY c.rid, c.period_id, c.amount),
per_period AS (SELECT period_id, CAST(coalesce(sum(amount), 0) AS BIGINT) AS received,
                 CAST(coalesce(sum(allocated), 0) AS BIGINT) AS allocated, count(*) AS rows
               FROM per_row GROUP BY period_id)
SELECT period_id, received, allocated, received - allocated AS lost, rows FROM per_period"""

CAPITATION_BY_TARGET_SQL = f"""WITH {WEIGHTS_CTE}
SELECT c.period_id, w.target_account, CAST(coalesce(sum({_SHARE}), 0) AS BIGINT) AS allocated, count(*) AS rows
FROM revenue c CROSS JOIN weights w WHERE c.account = {CAP_LITERAL} GROUP BY c.period_id, w.target_account"""

LARGEST_REMAINDER_ALLOCATION_SQL = f"""WITH {WEIGHTS_CTE}, {_CAP_ROWS},
b AS (SELECT c.rid, c.line_id, c.period_id, c.amount, w.target_account,
        CAST(c.amount AS DOUBLE) * w.weight AS exact, {_SHARE} AS base
      FROM cap c CROSS JOIN weights w WHERE c.amount IS NOT NULL),
r AS (SELECT *, amount - sum(base) OVER (PARTITION BY rid) AS rest,
        row_number() OVER (PARTITION BY rid ORDER BY abs(exact - CAST(base AS DOUBLE)) DESC,
                           target_account ASC) - 1 AS pos
      FROM b)
SELECT line_id, period_id, target_account AS account,
  CAST(base + CASE WHEN pos < abs(rest) THEN sign(rest) ELSE 0 END AS BIGINT) AS share
FROM r"""

LOOKUP_DUPLICATE_AUDIT_SQL = """SELECT lookup, key, count(*) AS copies FROM (
  SELECT 'calendar' AS lookup, unnest(list_distinct([period, CAST(period_id AS VARCHAR)])) AS key FROM calendar
  UNION ALL SELECT 'centers', cost_center FROM centers
  UNION ALL SELECT 'concepts', concept FROM concepts
  UNION ALL SELECT 'accounts', account FROM accounts)
WHERE key IS NOT NULL GROUP BY lookup, key HAVING count(*) >= 2"""

UNMATCHED_PERIODS_SQL = f"""WITH {POOLED_CTE}
SELECT 'cost' AS source, period AS key, count(*) AS lines, CAST(coalesce(sum(amount), 0) AS BIGINT) AS amount
FROM pooled WHERE period IS NULL OR period NOT IN (SELECT period FROM calendar) GROUP BY period
UNION ALL
SELECT 'revenue', CAST(period_id AS VARCHAR), count(*), CAST(coalesce(sum(amount), 0) AS BIGINT)
FROM revenue WHERE period_id IS NULL OR period_id NOT IN (SELECT period_id FROM calendar) GROUP BY period_id"""

DUPLICATE_REVENUE_LINES_SQL = """SELECT line_id, period_id, account, carried, amount, loaded_at, count(*) AS copies
FROM revenue GROUP BY line_id, period_id, account, carried, amount, loaded_at HAVING count(*) >= 2"""

LATE_REVENUE_LINES_SQL = """WITH v AS (
  SELECT *, period_id // 100 AS y, period_id % 100 AS m FROM revenue
  WHERE period_id IS NOT NULL AND period_id // 100 BETWEEN 2019 AND 2025 AND period_id % 100 BETWEEN 1 AND 12),
d AS (SELECT *, epoch_us(loaded_at)
        - epoch_us(CAST(make_date(CAST(y AS INTEGER), CAST(m AS INTEGER), 1) + INTERVAL 1 MONTH
                        + INTERVAL 45 DAY AS TIMESTAMP)) AS late_us
      FROM v)
SELECT line_id, period_id, account, amount, loaded_at,
  CAST(floor(late_us / 86400000000) AS BIGINT) AS days_late
FROM d WHERE late_us > 0"""

RESTATED_PERIODS_SQL = """WITH l AS (
  SELECT line_id, min(loaded_at) AS first_at, max(loaded_at) AS last_at,
    arg_min_null(amount, loaded_at) AS first_amount, arg_max_null(amount, loaded_at) AS current_amount,
    arg_max_null(period_id, loaded_at) AS period_id
  FROM revenue GROUP BY line_id),
p AS (SELECT period_id, count(*) AS lines, CAST(coalesce(sum(first_amount), 0) AS BIGINT) AS first_amount,
        CAST(coalesce(sum(current_amount), 0) AS BIGINT) AS current_amount
      FROM l WHERE first_at < last_at GROUP BY period_id)
SELECT period_id, lines, first_amount, current_amount, current_amount - first_amount AS change FROM p"""

REVENUE_RECONCILIATION_SQL = f"""WITH {WITH_ACCOUNTS_CTE}, {_CAP_ROWS},
lost AS (SELECT c.period_id, c.rid, c.amount - sum({_SHARE}) AS lost
         FROM cap c CROSS JOIN weights w GROUP BY c.period_id, c.rid, c.amount),
inp AS (SELECT period_id, CAST(coalesce(sum(amount), 0) AS BIGINT) AS input,
          CAST(coalesce(sum(CASE WHEN account IS NULL THEN amount END), 0) AS BIGINT) AS null_account
        FROM revenue GROUP BY period_id),
tr AS (SELECT period_id, CAST(coalesce(sum(lost), 0) AS BIGINT) AS truncation FROM lost GROUP BY period_id),
outp AS (SELECT period_id,
           CAST(coalesce(sum(CASE WHEN functional_unit IS NOT NULL THEN amount END), 0) AS BIGINT) AS reported,
           CAST(coalesce(sum(CASE WHEN functional_unit IS NULL THEN amount END), 0) AS BIGINT) AS unclassified
         FROM with_accounts GROUP BY period_id),
j AS (SELECT i.period_id, i.input, i.null_account, coalesce(t.truncation, 0) AS truncation,
        coalesce(o.reported, 0) AS reported, coalesce(o.unclassified, 0) AS unclassified
      FROM inp i LEFT JOIN tr t ON t.period_id IS NOT DISTINCT FROM i.period_id
      LEFT JOIN outp o ON o.period_id IS NOT DISTINCT FROM i.period_id)
SELECT period_id, input, null_account, truncation, input - null_account - truncation AS allocated,
  reported, unclassified, input - null_account - truncation - reported - unclassified AS diff
FROM j"""

COST_OUTLIER_LINES_SQL = f"""WITH {LINES_CTE},
r AS (SELECT *, row_number() OVER (PARTITION BY cost_center, concept ORDER BY amount) AS rn,
        count(*) OVER (PARTITION BY cost_center, concept) AS n FROM lines),
med AS (SELECT cost_center, concept, amount AS median, n FROM r WHERE rn = CAST(ceil(n / 2.0) AS BIGINT)),
d AS (SELECT l.period, l.position, l.cost_center, l.concept, l.amount, m.median, m.n,
        abs(l.amount - m.median) AS dev
      FROM lines l JOIN med m ON m.cost_center = l.cost_center AND m.concept = l.concept),
r2 AS (SELECT *, row_number() OVER (PARTITION BY cost_center, concept ORDER BY dev) AS rn2 FROM d),
mad AS (SELECT cost_center, concept, dev AS mad FROM r2 WHERE rn2 = CAST(ceil(n / 2.0) AS BIGINT))
SELECT d.period, d.position, d.cost_center, d.concept, d.amount, d.median, mad.mad, d.n
FROM d JOIN mad ON mad.cost_center = d.cost_center AND mad.concept = d.concept
WHERE d.n >= 6 AND mad.mad > 0 AND d.dev > 5 * mad.mad"""

REVENUE_LEDGER_AS_OF_SQL = revenue_ledger_over(
    "SELECT * FROM revenue WHERE loaded_at <= TIMESTAMPTZ '2024-12-31 23:59:59+00'")

CURRENT_REVENUE_LINES_SQL = """SELECT * FROM revenue
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY loaded_at DESC) = 1"""

REVENUE_LEDGER_CURRENT_SQL = revenue_ledger_over(CURRENT_REVENUE_LINES_SQL)

DROPPED_COST_LINES_SQL = f"""WITH {POOLED_CTE}
SELECT * FROM pooled p
WHERE NOT EXISTS (SELECT 1 FROM concepts c WHERE c.concept = p.concept AND c.category IS NOT NULL)"""

COST_MATRIX_VALIDATION_SQL = f"""WITH f AS (
  SELECT *, CASE
    WHEN cost_center IS NULL THEN 'null_center'
    WHEN cost_center = '' THEN 'empty_center'
    WHEN cost_center IN ({_SUBTOTALS}) THEN 'subtotal'
    WHEN period IS NULL THEN 'null_period'
    WHEN period NOT IN (SELECT period FROM calendar) THEN 'unknown_period'
    WHEN position IS NULL THEN 'null_position' END AS reason
  FROM cost_matrix),
rep AS (SELECT period, position, cost_center,
          row_number() OVER (PARTITION BY {_ALL_COST_COLUMNS}) AS copy_no
        FROM f WHERE reason IS NULL)
SELECT period, position, cost_center, reason FROM f WHERE reason IS NOT NULL
UNION ALL
SELECT period, position, cost_center, 'repeated' FROM rep WHERE copy_no > 1"""

REVENUE_VALIDATION_SQL = """SELECT line_id, loaded_at, account, period_id, reason FROM (
  SELECT *, CASE
    WHEN account IS NULL THEN 'null_account'
    WHEN NOT regexp_full_match(account, '[0-9]{10}') THEN 'malformed_account'
    WHEN period_id IS NULL THEN 'null_period'
    WHEN period_id NOT IN (SELECT period_id FROM calendar) THEN 'unknown_period'
    WHEN amount IS NULL THEN 'null_amount' END AS reason
  FROM revenue)
WHERE reason IS NOT NULL"""

REVENUE_LINE_HISTORY_SQL = """WITH v AS (
  SELECT * FROM revenue QUALIFY row_number() OVER (PARTITION BY line_id, loaded_at) = 1),
h AS (SELECT line_id, CAST(row_number() OVER (PARTITION BY line_id ORDER BY loaded_at) AS INTEGER) AS version,
        period_id, account, carried, amount, loaded_at AS valid_from,
        lead(loaded_at) OVER (PARTITION BY line_id ORDER BY loaded_at) AS valid_to
      FROM v)
SELECT *, valid_to IS NULL AS is_current FROM h"""

MONTHLY_REVENUE_STREAM_SQL = f"""WITH {REVENUE_LEDGER_CTE}
SELECT period, functional_unit, CAST(coalesce(sum(amount), 0) AS BIGINT) AS amount, count(*) AS lines
FROM revenue_ledger GROUP BY period, functional_unit"""

CAPITATION_COST_PER_ENROLEE_SQL = f"""WITH {COST_LEDGER_CTE},
cur AS (SELECT * FROM revenue QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY loaded_at DESC) = 1),
cap AS (SELECT period_id, CAST(coalesce(sum(carried), 0) AS BIGINT) AS enrolees,
          CAST(coalesce(sum(amount), 0) AS BIGINT) AS capitation
        FROM cur WHERE account = {CAP_LITERAL} GROUP BY period_id),
dated AS (SELECT c.period_date, cap.enrolees, cap.capitation FROM cap JOIN calendar c ON c.period_id = cap.period_id),
costs AS (SELECT period_date, CAST(sum(amount) AS BIGINT) AS cost FROM cost_ledger
          WHERE period_date IS NOT NULL GROUP BY period_date),
j AS (SELECT d.period_date, d.enrolees, d.capitation, coalesce(k.cost, 0) AS cost
      FROM dated d LEFT JOIN costs k ON k.period_date = d.period_date)
SELECT period_date, enrolees, capitation, cost,
  CASE WHEN enrolees <> 0 THEN CAST(cost AS DOUBLE) / CAST(enrolees AS DOUBLE) END AS cost_per_enrolee,
  CASE WHEN enrolees <> 0 THEN CAST(capitation AS DOUBLE) / CAST(enrolees AS DOUBLE) END
    AS capitation_per_enrolee
FROM j"""

UNIT_COST_PER_SERVICE_SQL = f"""WITH {COST_LEDGER_CTE},
cur AS (SELECT * FROM revenue QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY loaded_at DESC) = 1),
chart AS (SELECT DISTINCT account, cost_center FROM accounts
          WHERE functional_unit IS NOT NULL AND cost_center IS NOT NULL),
svc AS (SELECT k.period_date, ch.cost_center, CAST(coalesce(sum(r.carried), 0) AS BIGINT) AS services
        FROM cur r JOIN chart ch ON ch.account = r.account JOIN calendar k ON k.period_id = r.period_id
        WHERE r.account <> {CAP_LITERAL}
        GROUP BY k.period_date, ch.cost_center),
costs AS (SELECT period_date, cost_center, CAST(sum(amount) AS BIGINT) AS cost FROM cost_ledger
          WHERE period_date IS NOT NULL AND cost_center IS NOT NULL GROUP BY period_date, cost_center),
j AS (SELECT coalesce(s.period_date, c.period_date) AS period_date,
        coalesce(s.cost_center, c.cost_center) AS cost_center,
        coalesce(s.services, 0) AS services, coalesce(c.cost, 0) AS cost
      FROM svc s FULL JOIN costs c ON c.period_date = s.period_date AND c.cost_center = s.cost_center)
SELECT period_date, cost_center, services, cost,
  CASE WHEN services <> 0 THEN CAST(cost AS DOUBLE) / CAST(services AS DOUBLE) END AS cost_per_service
FROM j"""

CAPITATION_WEIGHT_DRIFT_SQL = f"""WITH {WEIGHTS_CTE},
cur AS (SELECT * FROM revenue QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY loaded_at DESC) = 1),
t AS (SELECT target_account AS account, weight / (SELECT sum(weight) FROM weights WHERE target_account <> {CAP_LITERAL})
        AS weight FROM weights WHERE target_account <> {CAP_LITERAL}),
m AS (SELECT period_id, year(period_date) AS year FROM calendar),
grid AS (SELECT y.year, t.account, t.weight FROM (SELECT DISTINCT year FROM m) y, t),
earned AS (SELECT m.year, r.account, CAST(coalesce(sum(r.amount), 0) AS BIGINT) AS revenue
           FROM cur r JOIN m ON m.period_id = r.period_id
           WHERE r.account IN (SELECT account FROM t) GROUP BY m.year, r.account),
j AS (SELECT g.year, g.account, g.weight, coalesce(e.revenue, 0) AS revenue,
        sum(coalesce(e.revenue, 0)) OVER (PARTITION BY g.year) AS total
      FROM grid g LEFT JOIN earned e ON e.year = g.year AND e.account = g.account)
SELECT year, account, weight, revenue,
  CASE WHEN total <> 0 THEN CAST(revenue AS DOUBLE) / CAST(total AS DOUBLE) END AS actual_share,
  CASE WHEN total <> 0 THEN CAST(revenue AS DOUBLE) / CAST(total AS DOUBLE) END - weight AS drift
FROM j"""

BUDGET_VARIANCE_SQL = f"""WITH {COST_LEDGER_CTE},
a AS (SELECT period, functional_unit, category, CAST(coalesce(sum(amount), 0) AS BIGINT) AS actual
      FROM cost_ledger GROUP BY ALL),
b AS (SELECT period, functional_unit, category, CAST(coalesce(sum(amount), 0) AS BIGINT) AS budget
      FROM budget GROUP BY ALL),
j AS (SELECT CASE WHEN actual IS NULL THEN b.period ELSE a.period END AS period,
        CASE WHEN actual IS NULL THEN b.functional_unit ELSE a.functional_unit END AS functional_unit,
        CASE WHEN actual IS NULL THEN b.category ELSE a.category END AS category,
        coalesce(actual, 0) AS actual, coalesce(b.budget, 0) AS budget
      FROM a FULL JOIN b ON a.period IS NOT DISTINCT FROM b.period
        AND a.functional_unit IS NOT DISTINCT FROM b.functional_unit AND a.category IS NOT DISTINCT FROM b.category)
SELECT *, actual - budget AS variance,
  CASE WHEN budget <> 0 THEN CAST(actual - budget AS DOUBLE) / CAST(budget AS DOUBLE) END AS variance_ratio
FROM j"""

_STATEMENT_SUMS = ",\n  ".join(
    [f"CAST(coalesce(sum(signed_amount) FILTER (month(period_date) = {m}), 0) AS BIGINT) AS m{m:02}" for m in range(1, 13)]
    + ["CAST(coalesce(sum(signed_amount), 0) AS BIGINT) AS total"])


def _statement_level(level: str, keys: int) -> str:
    columns = ["functional_unit", "category", "concept"]
    shown = ", ".join([c if i < keys else f"NULL AS {c}" for i, c in enumerate(columns)])
    return (f"SELECT CAST(year(period_date) AS INTEGER) AS year, '{level}' AS level, {shown},\n  {_STATEMENT_SUMS}\n"
            f"FROM report GROUP BY {', '.join(['year(period_date)', *columns[:keys]])}")


INCOME_STATEMENT_SQL = f"WITH {REPORT_CTE}\n" + "\nUNION ALL\n".join(
    _statement_level(level, keys) for level, keys in (("concept", 3), ("category", 2), ("unit", 1), ("year", 0)))

REVENUE_PRICE_VOLUME_SQL = f"""WITH cur AS ({CURRENT_REVENUE_LINES_SQL}),
months AS (SELECT DISTINCT period_id FROM calendar WHERE period_id - 100 IN (SELECT period_id FROM calendar)),
s AS (
  SELECT m.period_id, c.account,
    CAST(coalesce(sum(carried) FILTER (c.period_id = m.period_id), 0) AS HUGEINT) AS quantity,
    CAST(coalesce(sum(carried) FILTER (c.period_id < m.period_id), 0) AS HUGEINT) AS prior_quantity,
    CAST(coalesce(sum(amount) FILTER (c.period_id = m.period_id), 0) AS HUGEINT) AS revenue,
    CAST(coalesce(sum(amount) FILTER (c.period_id < m.period_id), 0) AS HUGEINT) AS prior_revenue
  FROM months m JOIN cur c ON c.period_id IN (m.period_id, m.period_id - 100)
  WHERE c.account IS NOT NULL GROUP BY m.period_id, c.account),
e AS (SELECT *, revenue - prior_revenue AS change, (quantity - prior_quantity) * prior_revenue AS product FROM s),
v AS (SELECT *, CASE WHEN prior_quantity = 0 THEN change
        ELSE sign(product) * sign(prior_quantity) * (abs(product) // abs(prior_quantity)) END AS volume_effect FROM e)
SELECT period_id, account, CAST(quantity AS BIGINT) AS quantity, CAST(prior_quantity AS BIGINT) AS prior_quantity,
  CAST(revenue AS BIGINT) AS revenue, CAST(prior_revenue AS BIGINT) AS prior_revenue, CAST(change AS BIGINT) AS change,
  CAST(volume_effect AS BIGINT) AS volume_effect, CAST(change - volume_effect AS BIGINT) AS price_effect
FROM v"""

_USABLE_SHEET = f"""SELECT DISTINCT * FROM cost_matrix
  WHERE cost_center <> '' AND cost_center NOT IN ({_SUBTOTALS}) AND position IS NOT NULL
    AND period IN (SELECT period FROM calendar)"""
_USABLE_LINES = f"""SELECT * FROM ({CURRENT_REVENUE_LINES_SQL})
  WHERE regexp_full_match(account, '[0-9]{{10}}') AND amount IS NOT NULL
    AND period_id IN (SELECT period_id FROM calendar)"""

MONTH_END_CLOSE_SQL = (f"WITH sheet AS ({_USABLE_SHEET}),\nrev AS ({_USABLE_LINES}),\n"
                       + REPORT_CTE.replace("FROM cost_matrix", "FROM sheet").replace("FROM revenue ", "FROM rev ")
                       + "\nSELECT * FROM report")

_PLAIN = r"trim(regexp_replace(lower(strip_accents({0})), '[\s\x{{A0}}\x{{2000}}-\x{{200A}}\x{{3000}}]+', ' ', 'g'))"


def _suggestions(kind: str, lines: str, label: str, lookup: str, likeness: str) -> str:
    return f"""SELECT '{kind}' AS kind, u.label, k.suggestion, u.lines, u.amount
FROM (SELECT {label} AS label, count(*) AS lines, CAST(coalesce(sum(amount), 0) AS BIGINT) AS amount FROM {lines}
      WHERE {label} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {lookup} k WHERE k.{label} = {lines}.{label})
      GROUP BY {label}) u
LEFT JOIN (SELECT DISTINCT {label} AS suggestion FROM {lookup} WHERE {label} IS NOT NULL) k
  ON {likeness.format('u.label')} = {likeness.format('k.suggestion')}"""


LABEL_MATCH_SUGGESTIONS_SQL = (
    f"WITH {COST_LEDGER_CTE},\n{ALLOCATED_CTE}\n" + _suggestions("center", "cost_ledger", "cost_center", "centers", _PLAIN)
    + "\nUNION ALL\n" + _suggestions("account", "allocated", "account", "accounts",
                                      f"regexp_replace({_PLAIN}, '[.]0$', '')"))

_CURRENT_CTE = "current_lines AS (SELECT * FROM revenue QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY loaded_at DESC) = 1)"

MISSING_POSTINGS_SQL = f"""WITH {LINES_CTE}, {_CURRENT_CTE},
postings AS (
  SELECT 'revenue' AS kind, account AS source, CAST(NULL AS VARCHAR) AS concept, period_date, amount
  FROM current_lines JOIN calendar USING (period_id) WHERE account IS NOT NULL
  UNION ALL SELECT 'cost', cost_center, concept, period_date, amount FROM lines JOIN calendar USING (period)),
monthly AS (SELECT kind, source, concept, period_date, coalesce(sum(amount), 0) AS amount FROM postings GROUP BY ALL)
SELECT c.kind, k.period, c.source, c.concept, CAST(a.amount + b.amount + c.amount AS BIGINT) AS prior_amount
FROM monthly c
JOIN monthly b ON (b.kind, b.source, b.concept) IS NOT DISTINCT FROM (c.kind, c.source, c.concept) AND b.period_date = c.period_date - INTERVAL 1 MONTH
JOIN monthly a ON (a.kind, a.source, a.concept) IS NOT DISTINCT FROM (c.kind, c.source, c.concept) AND a.period_date = c.period_date - INTERVAL 2 MONTH
JOIN calendar k ON k.period_date = c.period_date + INTERVAL 1 MONTH
WHERE NOT EXISTS (SELECT 1 FROM monthly d WHERE (d.kind, d.source, d.concept) IS NOT DISTINCT FROM (c.kind, c.source, c.concept)
                  AND d.period_date = k.period_date)"""

YEAR_END_OUTLOOK_SQL = f"""WITH {COST_LEDGER_CTE},
moves AS (
  SELECT year(period_date) AS y, month(period_date) AS m, functional_unit, category, amount AS actual, NULL AS budget
  FROM cost_ledger WHERE period_date IS NOT NULL
  UNION ALL SELECT CAST(period[1:4] AS BIGINT), CAST(period[6:7] AS BIGINT), functional_unit, category, NULL, amount
  FROM budget WHERE regexp_full_match(period, '[0-9]{{4}}-(0[1-9]|1[0-2])')),
sums AS (
  SELECT k.period, functional_unit, category,
    CAST(coalesce(sum(actual) FILTER (m <= month(k.period_date)), 0) AS BIGINT) AS actual_to_date,
    CAST(coalesce(sum(budget) FILTER (m > month(k.period_date)), 0) AS BIGINT) AS remaining_budget,
    CAST(coalesce(sum(budget), 0) AS BIGINT) AS year_budget
  FROM moves JOIN calendar k ON year(k.period_date) = y GROUP BY ALL)
SELECT period, functional_unit, category, actual_to_date, remaining_budget, actual_to_date + remaining_budget AS outlook,
  year_budget, actual_to_date + remaining_budget - year_budget AS overrun
FROM sums"""

COST_BEHAVIOR_BY_UNIT_SQL = f"""WITH {COST_LEDGER_CTE}, {_CURRENT_CTE},
services AS (
  SELECT a.functional_unit, k.period_date, CAST(coalesce(sum(r.carried), 0) AS DOUBLE) AS services
  FROM current_lines r JOIN accounts a USING (account) JOIN calendar k USING (period_id)
  WHERE r.account <> {CAP_LITERAL} AND a.functional_unit IS NOT NULL GROUP BY ALL),
costs AS (SELECT functional_unit, period_date, CAST(coalesce(sum(amount), 0) AS DOUBLE) AS cost FROM cost_ledger GROUP BY ALL),
fits AS (
  SELECT functional_unit, count(*) AS months, count(DISTINCT services) > 1 AS varies, count(DISTINCT cost) > 1 AS cost_varies,
    covar_pop(cost, services) / nullif(var_pop(services), 0) AS slope, avg(cost) AS mean_cost, avg(services) AS mean_services,
    power(corr(cost, services), 2) AS r2
  FROM services JOIN costs USING (functional_unit, period_date) GROUP BY functional_unit)
SELECT functional_unit, months, CASE WHEN varies THEN mean_cost - slope * mean_services END AS fixed_cost,
  CASE WHEN varies THEN slope END AS cost_per_service, CASE WHEN varies AND cost_varies THEN r2 END AS r_squared
FROM fits"""
