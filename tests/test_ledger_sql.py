"""Each ledger job against an independent SQL statement of its rules."""

import os

import pytest

from ledgerspark.jobs import ledger
from ledgerspark.jobs import ledger_sql as sql
from tests.conftest import data_root
from tests.oracle import assert_same

CASES = [
    (ledger.drop_columns_job, sql.DROP_COLUMNS_SQL),
    (ledger.filter_not_in, sql.FILTER_NOT_IN_SQL),
    (ledger.unpivot_measures, sql.UNPIVOT_MEASURES_SQL),
    (ledger.strict_cast, sql.STRICT_CAST_SQL),
    (ledger.normalize_cost_matrix, sql.NORMALIZED_COST_LINES_SQL),
    (ledger.filter_in, sql.POOL_INPUT_LINES_SQL),
    (ledger.group_sum, sql.POOL_TOTALS_SQL),
    (ledger.pool_costs, sql.POOLED_COST_LINES_SQL),
    (ledger.classify_costs, sql.CLASSIFIED_COST_LINES_SQL),
    (ledger.signed_amount, sql.SIGNED_COST_LINES_SQL),
    (ledger.cost_ledger, sql.COST_LEDGER_SQL),
    (ledger.select_columns, sql.REVENUE_SHEET_COLUMNS_SQL),
    (ledger.filter_equal, sql.CAPITATION_ROWS_SQL),
    (ledger.filter_not_equal, sql.OTHER_REVENUE_ROWS_SQL),
    (ledger.cross_join, sql.CAPITATION_WEIGHT_PAIRS_SQL),
    (ledger.weighted_amount, sql.CAPITATION_SHARES_SQL),
    (ledger.ordinal_rank, sql.CAPITATION_ROW_NUMBERS_SQL),
    (ledger.allocate_by_weights, sql.ALLOCATED_REVENUE_SQL),
    (ledger.lookup_join_keys, sql.ALLOCATED_WITH_ACCOUNTS_SQL),
    (ledger.filter_null, sql.UNCLASSIFIED_LINES_SQL),
    (ledger.drop_nulls, sql.CLASSIFIED_LINES_SQL),
    (ledger.lookup_join_job, sql.DATED_REVENUE_SQL),
    (ledger.classify_revenue, sql.CLASSIFIED_REVENUE_SQL),
    (ledger.derive_columns, sql.TAGGED_REVENUE_SQL),
    (ledger.revenue_ledger, sql.REVENUE_LEDGER_SQL),
    (ledger.unclassified_accounts, sql.UNCLASSIFIED_ACCOUNTS_SQL),
    (ledger.distinct_rows, sql.DISTINCT_REVENUE_SQL),
    (ledger.union_all, sql.FINANCIAL_REPORT_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder_name, job, statement):
    folder = os.path.join(data_root(), folder_name)
    assert_same(job(spark, folder), folder, statement)
