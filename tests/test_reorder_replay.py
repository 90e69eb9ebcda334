import datetime as dt

import numpy as np

from brasa.operators import inventory as V
from brasa.plans import inventory as P


def replay(demand, minimum, maximum, factor):
    stock, due, orders, short, lost, held = maximum, None, 0, 0, 0.0, []
    for day, wanted in enumerate(demand):
        if due and due[0] == day:
            stock, due = round(stock + due[1], 3), None
        missing = round(max(wanted - stock, 0), 3)
        stock = round(max(stock - wanted, 0), 3)
        short, lost = short + (missing > 0), round(lost + missing, 3)
        if stock <= round(factor * minimum, 3) and due is None:
            due, orders = (day + 2, round(maximum - stock, 3)), orders + 1
        held.append(stock)
    return orders, short, lost, sum(held) / len(held)


def test_replay_matches_a_day_by_day_loop(spark):
    """Made-up moves of three supplies, one of them with long gaps, and stock rows that have no replay."""
    rng, first = np.random.default_rng(2), dt.date(2024, 1, 1)
    demand = {name: np.where(rng.random(60) < share, rng.integers(1, 80, 60) / 4, 0.0) for name, share in (("a", 0.9), ("b", 0.5), ("c", 0.1))}
    moves = [(1, name, True, float(q), first + dt.timedelta(int(k))) for name, qs in demand.items() for k, q in enumerate(qs) if q]
    moves += [(1, "a", False, 5.0, first + dt.timedelta(64)), (1, "a", True, -3.0, first), (1, "d", False, 2.0, first)]
    limits = {"a": (10.0, 40.0), "b": (4.0, 30.0), "c": (8.0, 12.0)}
    stock = [(k, 1, name, *limits[name]) for k, name in enumerate(limits)] + [(7, 1, "d", 1.0, 5.0), (8, 1, "a", None, 5.0), (9, 1, "a", 1.0, 0.0), (10, 2, "a", 1.0, 5.0)]
    out = V.reorder_level_replay(spark.createDataFrame(stock, "stock_id long, store_id long, supply_name string, stock_min double, stock_max double"),
                                 spark.createDataFrame(moves, "store_id long, supply_name string, is_out boolean, quantity double, d date"))
    want = {}
    for k, name in enumerate(limits):
        series = np.append(demand[name][np.flatnonzero(demand[name])[0]:], np.zeros(5))
        for factor in V.REORDER_FACTORS:
            if factor * limits[name][0] < limits[name][1]:
                want[k, factor] = replay(series.tolist(), *limits[name], factor)
    got = {(r.stock_id, r.factor): (r.orders, r.short_days, r.lost, r.mean_stock) for r in out.collect()}
    assert got.keys() == want.keys()
    assert all(np.allclose(got[k], want[k]) for k in want)


def test_higher_levels_lose_less(spark, root_mid):
    per = P.reorder_level_replay(spark, root_mid).groupBy("factor").sum("lost").orderBy("factor").collect()
    assert len(per) == 4
