"""Checked loading of tickets, customer links and the clipping report. All rows are made up for the tests."""

import pytest

from brasa.operators import changes as X
from brasa.operators import cleaning as C
from brasa.plans import changes as P
from brasa.plans import cleaning as CP

TICKET = "ticket_id long, exported_at int, sold_at int, total double, " + ", ".join(f"product{i}_name string" for i in range(1, 8))


def tickets(spark, *rows):
    return spark.createDataFrame([(*r, *[None] * 6) for r in rows], TICKET)


def stored(tables):
    sales, quarantine = tables
    return ({r.ticket_id: r.total for r in sales.collect()}, {r.ticket_id: r.reasons for r in quarantine.collect()})


def test_every_ticket_has_one_outcome(spark, root_small):
    rows = P.load_checked_tickets(spark, root_small).collect()
    assert len(rows) == spark.read.parquet(f"{root_small}/tickets.parquet").select("ticket_id").distinct().count()
    assert all(r.accepted == (r.reasons == []) for r in rows) and {r.accepted for r in rows} == {True, False}


def test_customers_are_linked_by_plain_names(spark):
    sold = spark.createDataFrame([("MAR\u00cdA  Quispe ",), ("Maria quispe",), ("Mari\u0301a Quispe",), ("Jos\u00e9 \u00d1ahui",), ("Cliente Varios",),
                                  (" ",), (None,), ("no_especificado",), ("Maria quispe",)], "customer_name string")
    patrons = spark.createDataFrame([(1, "Maria", "", "Quispe", None), (2, "Jose", "", "Nahui", ""), (3, "JOSE", "", "\u00d1ahui", None)],
                                    "customer_id long, first_name string, middle_name string, last_name_paternal string, last_name_maternal string")
    got = {r.customer_name: (r.name_key, r.tickets, r.matches, r.customer_id) for r in X.link_customers(sold, patrons).collect()}
    assert got == {"MAR\u00cdA  Quispe ": ("maria quispe", 1, 1, 1), "Maria quispe": ("maria quispe", 2, 1, 1), "Mari\u0301a Quispe": ("maria quispe", 1, 1, 1),
                   "Jos\u00e9 \u00d1ahui": ("jose nahui", 1, 2, None), "Cliente Varios": ("cliente varios", 1, 0, None)}


def test_clipping_report_counts_values_outside_the_fences(spark):
    rows = [("a", float(v)) for v in [*range(1, 10), 100]] + [("b", 5.0)] * 12 + [("b", 99.0)] + [(None, 1e9)] + [("few", 1.0), ("few", 1e6)]
    got = C.winsorize_report(spark.createDataFrame(rows, "g string, x double"), "t", "g", ["x"]).collect()
    assert [tuple(r) for r in got] == [("t", "x", "a", 0.0, 21.25, 1, 10.0)]


def test_clipping_report_agrees_with_the_clipped_moves(spark, root_mid):
    report = CP.winsorize_report(spark, root_mid).where("table_name = 'stock_moves'").collect()
    assert sum(r.clipped for r in report) == CP.winsorize_iqr(spark, root_mid).where("clipped").count() > 0
