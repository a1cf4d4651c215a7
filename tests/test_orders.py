import pytest

from tabwright.operators.blending import blend_plan
from tabwright.plans import orders
from tests.conftest import assert_matches_sql


def test_brand_blend_matches_sql(spark, sf01):
    assert_matches_sql(orders.brand_blend(spark, sf01), sf01, orders.BRAND_BLEND_SQL, key=["product", "material"], abs_=1e-6)


def test_known_blend(spark):
    demand = spark.createDataFrame([("a", 3200.0), ("b", 3800.0), ("c", 4200.0), ("loss", 10.0), ("full", 10.0)], "product string, demand double")
    margins = {"a": (25, 10, 5), "b": (22, 7, 2), "c": (27, 12, 7), "loss": (-1, -2, -3), "full": (1, 2, 3)}
    least = {"a": (55, 30, 1), "b": (45, 40, 2), "c": (30, 50, 3), "loss": (10, 10, 10), "full": (50, 50, 50)}
    rows = [(p, f"m{i}", float(m), s / 100) for p in margins for i, (m, s) in enumerate(zip(margins[p], least[p]))]
    plan = {(r.product, r.material): r for r in blend_plan(
        demand, spark.createDataFrame(rows, "product string, material string, margin double, min_share double")).collect()}
    assert [plan[p, "m0"].share for p in "abc"] == pytest.approx([0.69, 0.58, 0.47])
    assert sum(r.profit for (p, _), r in plan.items() if p in "abc") == pytest.approx(203_620)
    assert all(plan["loss", f"m{i}"].amount == 0 and plan["full", f"m{i}"].amount is None for i in range(3))
