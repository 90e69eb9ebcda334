import datetime as dt

import pyarrow.parquet as pq
import pytest

from brasa.operators import changes as X
from brasa.plans import changes as P
from brasa.plans import inventory as I
from brasa.plans.common import table
from brasa.sources.tables import SCHEMAS
from brasa.streaming import tickets as ST
from tests.oracle import assert_same

CASES = [
    (P.upsert_ticket_exports, P.UPSERT_TICKET_EXPORTS_SQL),
    (P.register_new_customers, P.REGISTER_NEW_CUSTOMERS_SQL),
    (P.export_result_files, P.EXPORT_RESULT_FILES_SQL),
    (P.export_json_documents, P.EXPORT_JSON_DOCUMENTS_SQL),
    (P.load_raw_exports, P.LOAD_RAW_EXPORTS_SQL),
]


@pytest.mark.parametrize("plan,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_plan_matches_sql(spark, root_mid, plan, sql):
    assert_same(plan(spark, root_mid), sql, root_mid)


def _split_tickets(spark, root, parts, tmp_path):
    """Write the tickets sheet as several files, each a slice of the rows, for stream tests."""
    table = pq.read_table(f"{root}/tickets.parquet")
    n = table.num_rows
    folders = []
    step = (n + parts - 1) // parts
    for i in range(parts):
        folder = tmp_path / f"part{i}"
        folder.mkdir()
        pq.write_table(table.slice(i * step, step), folder / f"tickets-{i}.parquet")
        folders.append(folder)
    return folders


def test_newer_versions_replace_earlier_ones(spark):
    columns = "ticket_id long, version_us long, store_id long, total double"
    earlier = spark.createDataFrame([(1, 10, 1, 5.0), (1, 20, 1, 6.0), (2, 10, 1, 7.0), (4, 10, 1, 9.0)], columns)
    batch = spark.createDataFrame([(1, 25, 2, 8.0), (1, 30, 2, 9.0), (2, 10, 1, 7.0), (3, 5, 1, 1.0), (4, 9, 1, 2.0)], columns)
    fresh = ST.newer_versions(batch, earlier)
    got = sorted((r.ticket_id, r.version_us, r.store_id, r.total, r.sign) for r in ST.ticket_changes(fresh, earlier).collect())
    assert got == [(1, 20, 1, 6.0, -1), (1, 30, 2, 9.0, 1), (3, 5, 1, 1.0, 1)]


def test_stream_ingest_equals_batch_deduction(spark, root_small):
    got = P.stream_ticket_ingest(spark, root_small).toPandas().set_index("stock_id").sort_index()
    want = I.deduct_stock_from_sales(spark, root_small).toPandas().set_index("stock_id").sort_index()
    assert abs(got.stock_after - want.stock_after).max() < 1e-6


def test_merge_versions_order_and_replay(spark, root_small):
    t = spark.read.schema(SCHEMAS["tickets"]).parquet(f"{root_small}/tickets.parquet")
    a, b = t.randomSplit([0.5, 0.5], seed=7)
    one = X.merge_versions(X.merge_versions(None, b), a)
    two = X.merge_versions(X.merge_versions(X.merge_versions(None, a), b), b)
    cols = ["ticket_id", "exported_at", "total"]
    assert sorted(one.select(cols).collect()) == sorted(two.select(cols).collect())


def test_split_person_name(spark):
    df = spark.createDataFrame([("Ana Vargas Suarez",), ("Luis Alberto Quispe Mamani Rojas",), ("Rosa",)], "n string")
    rows = {r.n: r for r in X.split_person_name(df, "n").collect()}
    r = rows["Ana Vargas Suarez"]
    assert (r.first_name, r.middle_name, r.last_name_paternal, r.last_name_maternal) == ("Ana", "", "Vargas", "Suarez")
    r = rows["Luis Alberto Quispe Mamani Rojas"]
    assert (r.middle_name, r.last_name_paternal, r.last_name_maternal) == ("Alberto", "Quispe", "Mamani Rojas")
    assert rows["Rosa"].last_name_paternal == ""


def test_apply_changes(spark):
    table = spark.createDataFrame([(1, "a", "x"), (2, "b", "y"), (3, "c", "z")], "id long, name string, note string")
    changes = spark.createDataFrame([
        (1, "update", 1, "A", None, ["name"]),
        (2, "update", 2, None, None, ["note"]),
        (3, "delete", 3, None, None, []),
        (9, "update", 4, "?", None, ["name"]),
        (None, "insert", 5, "d", "w", ["name", "note"]),
        (1, "update", 6, "AA", "xx", ["note"]),
    ], "id long, op string, seq long, name string, note string, fields array<string>")
    out, unknown = X.apply_changes(table, changes, "id", "seq")
    rows = {r.id: (r.name, r.note) for r in out.collect()}
    assert rows == {1: ("A", "xx"), 2: ("b", None), 4: ("d", "w")}
    assert [r.id for r in unknown.collect()] == [9]
