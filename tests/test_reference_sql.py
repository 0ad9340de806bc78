"""Each job against its reference SQL run by DuckDB over the same tables."""

import pytest

from tests.helpers import assert_same, duck
from tidecast.plans import diagnostics as dg
from tidecast.plans import diagnostics_sql as dgs
from tidecast.plans import features as fx
from tidecast.plans import features_sql as fxs
from tidecast.plans import feeds as fd
from tidecast.plans import feeds_sql as fds
from tidecast.plans import levels as lv
from tidecast.plans import levels_sql as lvs
from tidecast.plans import metrics as mt
from tidecast.plans import metrics_sql as mts
from tidecast.plans import sales as sl
from tidecast.plans import sales_sql as sls

CASES = [
    (sl.daily_sales_rollup, sls.DAILY_SALES_ROLLUP_SQL),
    (sl.category_daily_sales, sls.CATEGORY_DAILY_SALES_SQL),
    (sl.horizon_spine, sls.HORIZON_SPINE_SQL),
    (sl.annual_totals, sls.ANNUAL_TOTALS_SQL),
    (sl.annual_growth, sls.ANNUAL_GROWTH_SQL),
    (sl.seasonal_index, sls.SEASONAL_INDEX_SQL),
    (sl.seasonal_forecast, sls.SEASONAL_FORECAST_SQL),
    (sl.seasonal_backtest, sls.SEASONAL_BACKTEST_SQL),
    (sl.baseline_holdout_accuracy, sls.BASELINE_HOLDOUT_ACCURACY_SQL),
    (sl.forecast_summary, sls.FORECAST_SUMMARY_SQL),
    (sl.category_seasonal_forecast, sls.CATEGORY_SEASONAL_FORECAST_SQL),
    (sl.daily_table_profile, sls.DAILY_TABLE_PROFILE_SQL),
    (sl.top_products_by_year, sls.TOP_PRODUCTS_BY_YEAR_SQL),
    (mt.daily_order_metrics, mts.DAILY_ORDER_METRICS_SQL),
    (mt.daily_breakdown_pivot, mts.DAILY_BREAKDOWN_PIVOT_SQL),
    (mt.daily_returns_metrics, mts.DAILY_RETURNS_METRICS_SQL),
    (mt.daily_traffic_metrics, mts.DAILY_TRAFFIC_METRICS_SQL),
    (mt.daily_customer_acquisition, mts.DAILY_CUSTOMER_ACQUISITION_SQL),
    (mt.daily_review_metrics, mts.DAILY_REVIEW_METRICS_SQL),
    (mt.daily_promotion_calendar, mts.DAILY_PROMOTION_CALENDAR_SQL),
    (mt.daily_inventory_metrics, mts.DAILY_INVENTORY_METRICS_SQL),
    (mt.interpolate_gaps, mts.INTERPOLATE_GAPS_SQL),
    (mt.return_rate_by_product, mts.RETURN_RATE_BY_PRODUCT_SQL),
    (mt.promotion_lift, mts.PROMOTION_LIFT_SQL),
    (fx.calendar_features, fxs.CALENDAR_FEATURES_SQL),
    (fx.target_lag_features, fxs.TARGET_LAG_FEATURES_SQL),
    (fx.rolling_target_features, fxs.ROLLING_TARGET_FEATURES_SQL),
    (fx.target_ratio_features, fxs.TARGET_RATIO_FEATURES_SQL),
    (fx.operational_lag_features, fxs.OPERATIONAL_LAG_FEATURES_SQL),
    (fx.engineered_features, fxs.ENGINEERED_FEATURES_SQL),
    (fx.recency_weights, fxs.RECENCY_WEIGHTS_SQL),
    (fx.time_series_folds, fxs.TIME_SERIES_FOLDS_SQL),
    (fx.seasonal_feature_profile, fxs.SEASONAL_FEATURE_PROFILE_SQL),
    (fx.product_daily_features, fxs.PRODUCT_DAILY_FEATURES_SQL),
    (fx.future_features, fxs.FUTURE_FEATURES_SQL),
    (dg.yearly_trend, dgs.YEARLY_TREND_SQL),
    (dg.lag_audit, dgs.LAG_AUDIT_SQL),
    (dg.first_nonzero, dgs.FIRST_NONZERO_SQL),
    (dg.yearly_coverage, dgs.YEARLY_COVERAGE_SQL),
    (dg.yearly_volatility, dgs.YEARLY_VOLATILITY_SQL),
    (dg.target_correlation, dgs.TARGET_CORRELATION_SQL),
    (dg.group_correlation, dgs.GROUP_CORRELATION_SQL),
    (dg.zero_period_split, dgs.ZERO_PERIOD_SPLIT_SQL),
    (dg.top_correlated_features, dgs.TOP_CORRELATED_FEATURES_SQL),
    (dg.collinear_pairs, dgs.COLLINEAR_PAIRS_SQL),
    (dg.trend_check, dgs.TREND_CHECK_SQL),
    (lv.regime_breaks, lvs.REGIME_BREAKS_SQL),
    (lv.customer_cohort_retention, lvs.CUSTOMER_COHORT_RETENTION_SQL),
    (lv.revenue_change_drivers, lvs.REVENUE_CHANGE_DRIVERS_SQL),
    (lv.payment_reconciliation, lvs.PAYMENT_RECONCILIATION_SQL),
    (fd.order_feed_ingest, fds.ORDER_FEED_INGEST_SQL),
    (fd.current_orders_upsert, fds.CURRENT_ORDERS_UPSERT_SQL),
    (fd.daily_sales_incremental_refresh, fds.DAILY_SALES_INCREMENTAL_REFRESH_SQL),
    (fd.streaming_traffic_metrics, fds.STREAMING_TRAFFIC_METRICS_SQL),
    (fd.sales_revision_ledger, fds.SALES_REVISION_LEDGER_SQL),
    (fd.streaming_daily_sales, fds.STREAMING_DAILY_SALES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_small_tables(spark, small_folder, job, sql):
    assert_same(job(spark, small_folder).toPandas(), duck(small_folder, sql))


ODD_CASES = [c for c in CASES if c[0] not in (fd.current_orders_upsert, fd.daily_sales_incremental_refresh)]


@pytest.mark.parametrize("job,sql", ODD_CASES, ids=[c[0].__name__ for c in ODD_CASES])
def test_odd_tables(spark, odd_folder, job, sql):
    assert_same(job(spark, odd_folder).toPandas(), duck(odd_folder, sql))
