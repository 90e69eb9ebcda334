import pytest

from brasa.plans import sales as P
from tests.oracle import assert_same

CASES = [
    (P.category_month_revenue, P.CATEGORY_MONTH_REVENUE_SQL),
    (P.sales_by_weekday, P.SALES_BY_WEEKDAY_SQL),
    (P.weekday_pattern, P.WEEKDAY_PATTERN_SQL),
    (P.ticket_by_payment, P.TICKET_BY_PAYMENT_SQL),
    (P.payment_pattern, P.PAYMENT_PATTERN_SQL),
    (P.daily_sales_series, P.DAILY_SALES_SERIES_SQL),
    (P.monthly_sales, P.MONTHLY_SALES_SQL),
    (P.weekday_hour_counts, P.WEEKDAY_HOUR_COUNTS_SQL),
    (P.payment_weekday_contingency, P.PAYMENT_WEEKDAY_CONTINGENCY_SQL),
    (P.payment_mix_share, P.PAYMENT_MIX_SHARE_SQL),
    (P.daily_close, P.DAILY_CLOSE_SQL),
    (P.top_products, P.TOP_PRODUCTS_SQL),
    (P.top_customers, P.TOP_CUSTOMERS_SQL),
    (P.sales_by_seller, P.SALES_BY_SELLER_SQL),
    (P.tickets_page, P.TICKETS_PAGE_SQL),
    (P.unpivot_sale_lines, P.UNPIVOT_SALE_LINES_SQL),
    (P.executive_kpis, P.EXECUTIVE_KPIS_SQL),
    (P.category_demand, P.CATEGORY_DEMAND_SQL),
    (P.unsold_products, P.UNSOLD_PRODUCTS_SQL),
    (P.customer_product_variety, P.CUSTOMER_PRODUCT_VARIETY_SQL),
    (P.sale_basket_size, P.SALE_BASKET_SIZE_SQL),
    (P.category_stats_by_store, P.CATEGORY_STATS_BY_STORE_SQL),
    (P.dashboard_monthly_view, P.DASHBOARD_MONTHLY_VIEW_SQL),
    (P.products_by_category, P.PRODUCTS_BY_CATEGORY_SQL),
    (P.melt_measures, P.MELT_MEASURES_SQL),
]


@pytest.mark.parametrize("plan,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_plan_matches_sql(spark, root_mid, plan, sql):
    assert_same(plan(spark, root_mid), sql, root_mid)
