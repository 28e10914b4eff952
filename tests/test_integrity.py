from tallyhouse.cleaning.orders import fact_orders
from tallyhouse.sources import tables
from tallyhouse.warehouse.integrity import constraint_violations
from tests.builders import make_fact_df, order


def test_fact_orders_satisfy_all_constraints(spark, awkward_dir):
    fact_df = fact_orders(tables.raw_orders(spark, awkward_dir))
    assert {row[1:] for row in constraint_violations(fact_df).collect()} == {(0, None)}


def test_each_constraint_detects_its_violation(spark):
    invalid_overrides = {
        "identified": {"customer_id": None},
        "qty_not_negative": {"qty": -1},
        "price_not_negative": {"unit_price": None},
        "discount_in_range": {
            "discount_pct": 2.0,
            "discount_amount": 60.0,
            "net_revenue": -30.0,
        },
        "discount_follows_gross": {"discount_pct": 0.1},
        "net_follows_gross": {"net_revenue": 30.01},
        "dated_as_its_file": {"source_file": "sales_2025-03-02.csv"},
        "unique_order_id": {},
    }
    orders = [order(name, **overrides) for name, overrides in invalid_overrides.items()]
    violations_df = constraint_violations(
        make_fact_df(spark, *orders, order("unique_order_id", 2))
    )
    assert set(violations_df.collect()) == {
        (name, 1, name) for name in invalid_overrides
    }
