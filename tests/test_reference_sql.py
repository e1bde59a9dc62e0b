"""Each query with reference SQL returns exactly what DuckDB computes from the same tables."""

import pytest

from compare import compare
from marquee.plans import analysis, analysis_sql, baskets, baskets_sql, forecasting, forecasting_sql, learning

CASES = [
    (baskets, baskets_sql, ["discover_workbooks", "read_sales_ledger", "impute_prices", "clean_sales_lines",
                            "basket_items", "hourly_revenue", "clean_screenings", "expand_occupancy",
                            "hourly_occupancy", "basket_segments", "basket_dataset"]),
    (analysis, baskets_sql, ["segment_catalog", "product_classes", "recency_weights"]),
    (analysis, analysis_sql, ["filter_context", "context_summary", "basket_weights", "frequent_itemsets",
                              "association_rules", "top_combos", "copurchased_classes", "standin_item_vectors",
                              "item_cosine", "partner_classes", "partner_products", "ranked_list",
                              "holdout_metrics", "strongest_pairing", "segment_rules", "monthly_trend",
                              "top_products_in_class", "normalized_frequency", "segment_composition"]),
    (learning, analysis_sql, ["interactions"]),
    (baskets, forecasting_sql, ["read_ledger_positional", "clean_forecast_ledger", "clean_forecast_schedule"]),
    (forecasting, forecasting_sql, ["ledger_hour_revenue", "class_demand", "demand_summary",
                                    "daily_reported_revenue", "product_share", "expand_run_hours",
                                    "schedule_features", "revenue_frame", "demand_frame", "standin_predictions",
                                    "residuals", "revenue_metrics", "class_metrics", "accuracy_band"]),
]
PARAMS = [(q, s, n) for q, s, names in CASES for n in names]


@pytest.mark.parametrize("queries,sql,name", PARAMS, ids=[p[2] for p in PARAMS])
def test_matches_reference_sql(spark, small_dir, queries, sql, name):
    df = getattr(queries, name)(spark, small_dir)
    assert compare(df, small_dir, getattr(sql, name.upper() + "_SQL")) == []


@pytest.mark.parametrize("name", ["clean_sales_lines", "basket_dataset", "association_rules", "residuals"])
def test_matches_reference_sql_on_odd_rows(spark, data_root, name):
    odd = f"{data_root}/odd"
    module = {"clean_sales_lines": (baskets, baskets_sql), "basket_dataset": (baskets, baskets_sql),
              "association_rules": (analysis, analysis_sql), "residuals": (forecasting, forecasting_sql)}[name]
    df = getattr(module[0], name)(spark, odd)
    assert compare(df, odd, getattr(module[1], name.upper() + "_SQL")) == []
