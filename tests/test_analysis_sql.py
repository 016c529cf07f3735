"""Analysis, audit, history, publishing and streaming jobs against
independent SQL statements of their rules."""

import os

import pytest

from ledgerspark.jobs import analysis, publishing, streams, versions
from ledgerspark.jobs import analysis_sql as asql
from ledgerspark.jobs import ledger_sql as lsql
from tests.conftest import data_root
from tests.oracle import assert_same

CASES = [
    (analysis.monthly_result_by_unit, asql.MONTHLY_RESULT_BY_UNIT_SQL),
    (analysis.cost_by_category, asql.COST_BY_CATEGORY_SQL),
    (analysis.revenue_by_account_month, asql.REVENUE_BY_ACCOUNT_MONTH_SQL),
    (analysis.top_cost_centers, asql.TOP_COST_CENTERS_SQL),
    (analysis.year_to_date_result, asql.YEAR_TO_DATE_RESULT_SQL),
    (analysis.month_over_month_change, asql.MONTH_OVER_MONTH_CHANGE_SQL),
    (analysis.cost_share_by_center, asql.COST_SHARE_BY_CENTER_SQL),
    (analysis.unit_margin_by_year, asql.UNIT_MARGIN_BY_YEAR_SQL),
    (analysis.pooled_cost_sources, asql.POOLED_COST_SOURCES_SQL),
    (analysis.unknown_centers, asql.UNKNOWN_CENTERS_SQL),
    (analysis.allocation_loss, asql.ALLOCATION_LOSS_SQL),
    (analysis.capitation_by_period, asql.CAPITATION_BY_PERIOD_SQL),
    (analysis.capitation_by_target, asql.CAPITATION_BY_TARGET_SQL),
    (analysis.largest_remainder_allocation, asql.LARGEST_REMAINDER_ALLOCATION_SQL),
    (analysis.lookup_duplicate_audit, asql.LOOKUP_DUPLICATE_AUDIT_SQL),
    (analysis.unmatched_periods, asql.UNMATCHED_PERIODS_SQL),
    (analysis.duplicate_revenue_lines, asql.DUPLICATE_REVENUE_LINES_SQL),
    (analysis.late_revenue_lines, asql.LATE_REVENUE_LINES_SQL),
    (analysis.restated_periods, asql.RESTATED_PERIODS_SQL),
    (analysis.revenue_reconciliation, asql.REVENUE_RECONCILIATION_SQL),
    (analysis.cost_outlier_lines, asql.COST_OUTLIER_LINES_SQL),
    (analysis.revenue_ledger_as_of, asql.REVENUE_LEDGER_AS_OF_SQL),
    (analysis.capitation_cost_per_enrolee, asql.CAPITATION_COST_PER_ENROLEE_SQL),
    (analysis.unit_cost_per_service, asql.UNIT_COST_PER_SERVICE_SQL),
    (analysis.capitation_weight_drift, asql.CAPITATION_WEIGHT_DRIFT_SQL),
    (analysis.budget_variance, asql.BUDGET_VARIANCE_SQL),
    (analysis.income_statement, asql.INCOME_STATEMENT_SQL),
    (analysis.revenue_price_volume, asql.REVENUE_PRICE_VOLUME_SQL),
    (analysis.label_match_suggestions, asql.LABEL_MATCH_SUGGESTIONS_SQL),
    (analysis.missing_postings, asql.MISSING_POSTINGS_SQL),
    (analysis.year_end_outlook, asql.YEAR_END_OUTLOOK_SQL),
    (analysis.cost_behavior_by_unit, asql.COST_BEHAVIOR_BY_UNIT_SQL),
    (publishing.month_end_close, asql.MONTH_END_CLOSE_SQL),
    (versions.revenue_ledger_current, asql.REVENUE_LEDGER_CURRENT_SQL),
    (publishing.dropped_cost_lines, asql.DROPPED_COST_LINES_SQL),
    (publishing.cost_matrix_validation, asql.COST_MATRIX_VALIDATION_SQL),
    (publishing.revenue_validation, asql.REVENUE_VALIDATION_SQL),
    (publishing.financial_report, lsql.FINANCIAL_REPORT_SQL),
    (publishing.financial_report_restart, lsql.FINANCIAL_REPORT_SQL),
    (publishing.exception_sink, lsql.UNCLASSIFIED_ACCOUNTS_SQL),
    (publishing.report_period_refresh, lsql.FINANCIAL_REPORT_SQL),
    (versions.revenue_lines_upsert, asql.CURRENT_REVENUE_LINES_SQL),
    (versions.revenue_line_history, asql.REVENUE_LINE_HISTORY_SQL),
    (versions.revenue_ledger_incremental, lsql.REVENUE_LEDGER_SQL),
    (streams.revenue_ledger_stream, lsql.REVENUE_LEDGER_SQL),
    (streams.exception_stream, lsql.UNCLASSIFIED_ACCOUNTS_SQL),
    (streams.monthly_revenue_stream, asql.MONTHLY_REVENUE_STREAM_SQL),
    (streams.cost_ledger_stream, lsql.COST_LEDGER_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder_name, job, statement):
    folder = os.path.join(data_root(), folder_name)
    assert_same(job(spark, folder), folder, statement)
