"""Plain SQL statements of what the ledger jobs return (DuckDB dialect).

They are a second, independent statement of the rules, used by the tests to
check the Spark jobs over the same Parquet tables registered as views named
after the tables. Float-to-integer casts truncate explicitly (DuckDB rounds),
weights are double literals, and integer sums are cast back to BIGINT.
"""

from __future__ import annotations

from ledgerspark.rules import (
    CAPITATION_ACCOUNT,
    CAPITATION_WEIGHTS,
    COST_MEASURES,
    EXCLUDED_CENTERS,
    POOL_TARGET_CENTER,
    POOL_TARGET_CONCEPT,
    POOL_TARGET_POSITION,
    POOLED_CONCEPTS,
    REVENUE_CATEGORY,
)


def _text_list(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


_MEASURES = ", ".join(COST_MEASURES)
_SUBTOTALS = _text_list(EXCLUDED_CENTERS)
POOLED_LIST = _text_list(POOLED_CONCEPTS)
CAP_LITERAL = f"'{CAPITATION_ACCOUNT}'"

WEIGHTS_CTE = "weights(target_account, weight) AS (VALUES\n  " + ",\n  ".join(
    f"('{a}', CAST('{w!r}' AS DOUBLE))" for a, w in CAPITATION_WEIGHTS) + ")"

DETAIL_ROWS_CTE = f"""detail AS (
  SELECT * FROM cost_matrix
  WHERE cost_center IS NOT NULL AND cost_center NOT IN ({_SUBTOTALS}))"""

LINES_CTE = f"""{DETAIL_ROWS_CTE},
lines AS (
  SELECT period, position, cost_center, concept, CAST(trunc(value) AS BIGINT) AS amount
  FROM (UNPIVOT (SELECT period, position, cost_center, {_MEASURES} FROM detail)
        ON {_MEASURES} INTO NAME concept VALUE value)
  WHERE value <> 0)"""

POOLED_CTE = f"""{LINES_CTE},
pooled AS (
  SELECT period, position, cost_center, concept, amount FROM lines
  WHERE concept NOT IN ({POOLED_LIST})
  UNION ALL
  SELECT period, CAST({POOL_TARGET_POSITION} AS BIGINT), '{POOL_TARGET_CENTER}', '{POOL_TARGET_CONCEPT}',
         CAST(sum(amount) AS BIGINT)
  FROM lines WHERE concept IN ({POOLED_LIST}) GROUP BY period)"""

CLASSIFIED_COSTS_CTE = f"""{POOLED_CTE},
classified_costs AS (
  SELECT p.period, p.position, p.cost_center, p.concept, p.amount,
         ca.period_date, ce.functional_unit, co.category
  FROM pooled p
  LEFT JOIN calendar ca ON ca.period = p.period
  LEFT JOIN centers ce ON ce.cost_center = p.cost_center
  LEFT JOIN concepts co ON co.concept = p.concept
  WHERE co.category IS NOT NULL)"""

COST_LEDGER_CTE = f"""{CLASSIFIED_COSTS_CTE},
cost_ledger AS (
  SELECT period_date, period, functional_unit, cost_center, concept, amount, category,
         -amount AS signed_amount
  FROM classified_costs)"""

ALLOCATED_CTE = f"""{WEIGHTS_CTE},
allocated AS (
  SELECT period_id, account, carried, amount FROM revenue WHERE account <> {CAP_LITERAL}
  UNION ALL
  SELECT r.period_id, w.target_account, r.carried,
         CAST(trunc(CAST(r.amount AS DOUBLE) * w.weight) AS BIGINT)
  FROM revenue r CROSS JOIN weights w WHERE r.account = {CAP_LITERAL})"""

WITH_ACCOUNTS_CTE = f"""{ALLOCATED_CTE},
with_accounts AS (
  SELECT a.period_id, a.account, a.carried, a.amount, c.concept, c.functional_unit, c.cost_center
  FROM allocated a LEFT JOIN accounts c ON c.account = a.account)"""

CLASSIFIED_REVENUE_CTE = f"""{WITH_ACCOUNTS_CTE},
classified_revenue AS (
  SELECT w.*, ca.period, ca.period_date
  FROM with_accounts w LEFT JOIN calendar ca ON ca.period_id = w.period_id
  WHERE w.functional_unit IS NOT NULL)"""

REVENUE_LEDGER_CTE = f"""{CLASSIFIED_REVENUE_CTE},
revenue_ledger AS (
  SELECT period_date, period, functional_unit, cost_center, concept, amount,
         '{REVENUE_CATEGORY}' AS category, amount AS signed_amount
  FROM classified_revenue)"""

REPORT_CTE = f"""{COST_LEDGER_CTE},
{REVENUE_LEDGER_CTE},
report AS (SELECT * FROM cost_ledger UNION ALL SELECT * FROM revenue_ledger)"""

DROP_COLUMNS_SQL = "SELECT period, position, cost_center, " + _MEASURES + " FROM cost_matrix"

FILTER_NOT_IN_SQL = f"WITH {DETAIL_ROWS_CTE} SELECT * FROM detail"

UNPIVOT_MEASURES_SQL = f"""SELECT period, position, cost_center, concept, CAST(value AS DOUBLE) AS value
FROM (SELECT period, position, cost_center, {_MEASURES} FROM cost_matrix)
UNPIVOT INCLUDE NULLS (value FOR concept IN ({_MEASURES}))"""

STRICT_CAST_SQL = ("SELECT period, position, cost_center, "
                   + ", ".join(f"CAST(trunc({m}) AS BIGINT) AS {m}" for m in COST_MEASURES)
                   + " FROM cost_matrix")

NORMALIZED_COST_LINES_SQL = f"WITH {LINES_CTE} SELECT * FROM lines"

POOL_INPUT_LINES_SQL = f"WITH {LINES_CTE} SELECT * FROM lines WHERE concept IN ({POOLED_LIST})"

POOL_TOTALS_SQL = (f"WITH {LINES_CTE} SELECT period, CAST(sum(amount) AS BIGINT) AS amount "
                   f"FROM lines WHERE concept IN ({POOLED_LIST}) GROUP BY period")

POOLED_COST_LINES_SQL = f"WITH {POOLED_CTE} SELECT * FROM pooled"

CLASSIFIED_COST_LINES_SQL = f"WITH {CLASSIFIED_COSTS_CTE} SELECT * FROM classified_costs"

SIGNED_COST_LINES_SQL = (f"WITH {CLASSIFIED_COSTS_CTE} SELECT *, -amount AS signed_amount "
                         "FROM classified_costs")

COST_LEDGER_SQL = f"WITH {COST_LEDGER_CTE} SELECT * FROM cost_ledger"

REVENUE_SHEET_COLUMNS_SQL = "SELECT period_id, account, carried, amount FROM revenue"

CAPITATION_ROWS_SQL = f"SELECT * FROM revenue WHERE account = {CAP_LITERAL}"

OTHER_REVENUE_ROWS_SQL = f"SELECT * FROM revenue WHERE account <> {CAP_LITERAL}"

CAPITATION_WEIGHT_PAIRS_SQL = f"""WITH {WEIGHTS_CTE}
SELECT r.line_id, r.period_id, r.account, r.carried, r.amount, w.target_account, w.weight
FROM revenue r CROSS JOIN weights w WHERE r.account = {CAP_LITERAL}"""

CAPITATION_SHARES_SQL = f"""WITH {WEIGHTS_CTE}
SELECT r.line_id, w.target_account, CAST(trunc(CAST(r.amount AS DOUBLE) * w.weight) AS BIGINT) AS share
FROM revenue r CROSS JOIN weights w WHERE r.account = {CAP_LITERAL}"""

CAPITATION_ROW_NUMBERS_SQL = f"""SELECT *, row_number() OVER (ORDER BY
  line_id ASC NULLS FIRST, period_id ASC NULLS FIRST, account ASC NULLS FIRST,
  carried ASC NULLS FIRST, amount ASC NULLS FIRST, loaded_at ASC NULLS FIRST) AS rank
FROM revenue WHERE account = {CAP_LITERAL}"""

ALLOCATED_REVENUE_SQL = f"WITH {ALLOCATED_CTE} SELECT * FROM allocated"

ALLOCATED_WITH_ACCOUNTS_SQL = f"WITH {WITH_ACCOUNTS_CTE} SELECT * FROM with_accounts"

UNCLASSIFIED_LINES_SQL = (f"WITH {WITH_ACCOUNTS_CTE} SELECT * FROM with_accounts "
                          "WHERE functional_unit IS NULL")

CLASSIFIED_LINES_SQL = (f"WITH {WITH_ACCOUNTS_CTE} SELECT * FROM with_accounts "
                        "WHERE functional_unit IS NOT NULL")

DATED_REVENUE_SQL = """SELECT r.*, c.period, c.period_date
FROM revenue r LEFT JOIN calendar c ON c.period_id = r.period_id"""

CLASSIFIED_REVENUE_SQL = f"WITH {CLASSIFIED_REVENUE_CTE} SELECT * FROM classified_revenue"

TAGGED_REVENUE_SQL = (f"WITH {CLASSIFIED_REVENUE_CTE} SELECT *, '{REVENUE_CATEGORY}' AS category, "
                      "amount AS signed_amount FROM classified_revenue")

REVENUE_LEDGER_SQL = f"WITH {REVENUE_LEDGER_CTE} SELECT * FROM revenue_ledger"

UNCLASSIFIED_ACCOUNTS_SQL = f"""WITH {WITH_ACCOUNTS_CTE}
SELECT DISTINCT account, concept, cost_center FROM with_accounts WHERE functional_unit IS NULL"""

DISTINCT_REVENUE_SQL = "SELECT DISTINCT * FROM revenue"

FINANCIAL_REPORT_SQL = f"WITH {REPORT_CTE} SELECT * FROM report"
