"""Each report against its reference SQL, on a clean store and on the odd store."""

import math

import pytest

from retailframes.plans import report_sql as Q
from retailframes.plans import reports as R

from .conftest import data, duck_rows, rows_of

CASES = {
    "category_catalog": (R.category_catalog_job, Q.CATEGORY_CATALOG_SQL),
    "low_stock": (R.low_stock_job, Q.LOW_STOCK_SQL),
    "customers_by_city": (R.customers_by_city_job, Q.CUSTOMERS_BY_CITY_SQL),
    "undelivered_shipments": (R.undelivered_shipments_job, Q.UNDELIVERED_SHIPMENTS_SQL),
    "order_detail": (R.order_detail_job, Q.ORDER_DETAIL_SQL),
    "brand_revenue": (R.brand_revenue_job, Q.BRAND_REVENUE_SQL),
    "payment_methods": (R.payment_methods_job, Q.PAYMENT_METHODS_SQL),
    "open_carts": (R.open_carts_job, Q.OPEN_CARTS_SQL),
    "invoice_audit": (R.invoice_audit_job, Q.INVOICE_AUDIT_SQL),
    "staff_directory": (R.staff_directory_job, Q.STAFF_DIRECTORY_SQL),
    "unpaid_fulfilled_orders": (R.unpaid_fulfilled_orders_job, Q.UNPAID_FULFILLED_ORDERS_SQL),
    "open_cart_contents": (R.open_cart_contents_job, Q.OPEN_CART_CONTENTS_SQL),
    "stock_value_by_category": (R.stock_value_by_category_job, Q.STOCK_VALUE_BY_CATEGORY_SQL),
    "orders_by_status": (R.orders_by_status_job, Q.ORDERS_BY_STATUS_SQL),
    "product_catalog_view": (R.product_catalog_view_job, Q.PRODUCT_CATALOG_VIEW_SQL),
    "order_total_reconciliation": (R.order_total_reconciliation_job, Q.ORDER_TOTAL_RECONCILIATION_SQL),
    "price_drift_by_product": (R.price_drift_by_product_job, Q.PRICE_DRIFT_BY_PRODUCT_SQL),
    "monthly_revenue_by_category": (R.monthly_revenue_by_category_job, Q.MONTHLY_REVENUE_BY_CATEGORY_SQL),
    "customer_order_summary": (R.customer_order_summary_job, Q.CUSTOMER_ORDER_SUMMARY_SQL),
    "delivery_times_by_carrier": (R.delivery_times_by_carrier_job, Q.DELIVERY_TIMES_BY_CARRIER_SQL),
    "top_products_by_units": (R.top_products_by_units_job, Q.TOP_PRODUCTS_BY_UNITS_SQL),
    "revenue_by_destination_city": (R.revenue_by_destination_city_job, Q.REVENUE_BY_DESTINATION_CITY_SQL),
    "payment_attempts_by_method": (R.payment_attempts_by_method_job, Q.PAYMENT_ATTEMPTS_BY_METHOD_SQL),
    "orders_shipped_to_foreign_address": (R.orders_shipped_to_foreign_address_job,
                                          Q.ORDERS_SHIPPED_TO_FOREIGN_ADDRESS_SQL),
    "default_address_conflicts": (R.default_address_conflicts_job, Q.DEFAULT_ADDRESS_CONFLICTS_SQL),
    "migration_orphans": (R.migration_orphans_job, Q.MIGRATION_ORPHANS_SQL),
    "cart_conversion_by_month": (R.cart_conversion_by_month_job, Q.CART_CONVERSION_BY_MONTH_SQL),
    "customer_retention_by_cohort": (R.customer_retention_by_cohort_job, Q.CUSTOMER_RETENTION_BY_COHORT_SQL),
    "products_bought_together": (R.products_bought_together_job, Q.PRODUCTS_BOUGHT_TOGETHER_SQL),
}


@pytest.mark.parametrize("store", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, name, store):
    job, sql = CASES[name]
    got = rows_of(job(spark, data(store)))
    want = duck_rows(data(store), sql)
    assert got == want
    assert got, f"{name} gave no rows on {store}"


@pytest.mark.parametrize("store", ["sf0.01", "odd"])
def test_distinct_buyers_within_five_percent(spark, store):
    got = {r[0]: r[1] for r in rows_of(R.approx_distinct_buyers_by_city_job(spark, data(store)))}
    want = {r[0]: r[1] for r in duck_rows(data(store), Q.DISTINCT_BUYERS_BY_CITY_SQL)}
    assert set(got) == set(want)
    for city, exact in want.items():
        assert abs(got[city] - exact) <= 0.05 * exact, city


@pytest.mark.parametrize("store", ["sf0.01", "odd"])
def test_quantiles_within_rank_tolerance(spark, store):
    totals = sorted(r[0] for r in duck_rows(data(store), Q.CTES + " SELECT total FROM placed"))
    n = len(totals)
    got = rows_of(R.approx_order_total_quantiles_job(spark, data(store)))
    assert [q for q, _ in got] == [0.5, 0.9, 0.99]
    for q, total in got:
        target = math.ceil(q * n)
        positions = [i + 1 for i, t in enumerate(totals) if t == total]
        assert positions and min(abs(p - target) for p in positions) <= 0.01 * n


def test_sorted_reports_are_in_order(spark):
    root = data("sf0.01")
    stock = [r["Disponibilidad"] for r in R.category_catalog_job(spark, root).collect()]
    assert stock == sorted(stock, reverse=True)
    low = [r["stock"] for r in R.low_stock_job(spark, root).collect()]
    assert low == sorted(low) and all(s < 25 for s in low)
    rev = [r["Total_Ventas_COP"] for r in R.brand_revenue_job(spark, root).collect()]
    assert rev == sorted(rev, key=lambda v: (v is not None, v), reverse=True)
    roles = [r["role"].strip().upper() for r in R.staff_directory_job(spark, root).collect()]
    assert roles == sorted(roles, key=["ADMIN", "MANAGER", "CLIENT"].index)
