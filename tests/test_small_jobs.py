"""Ad-hoc SQL, table shapes and list exports against expected values written by hand."""

from ledgerflow.operators.lists import export_items
from ledgerflow.operators.quality import profile_shape
from ledgerflow.plans import adhoc, loading


def test_sql_sees_one_row_for_each_key(spark, small_dir):
    expected = {r.table_name: r.row_count for r in loading.table_counts(spark, small_dir).collect()}
    for table in ("opportunities", "customer_feedback", "inventory"):
        assert adhoc.run_sql(spark, small_dir, f"SELECT count(*) AS n FROM {table}").first().n == expected[table] > 0


def test_shape_counts_rows_and_names_columns(spark):
    rows = spark.createDataFrame([(1, None), (1, None), (None, "x")], "a int, b string")
    assert profile_shape(rows, "pairs").first().asDict() == {"table_name": "pairs", "rows": 3, "column_count": 2, "column_names": ["a", "b"]}
    assert profile_shape(rows.limit(0), "none").first().rows == 0


def test_exports_keep_all_items_unless_capped(spark):
    items = spark.range(5001).selectExpr(
        "'L' AS list_name", "id AS item_id", "'t' AS title", "'Open' AS status", "'' AS created", "'' AS modified", "1L AS author_id"
    )
    assert export_items(items).count() == 5001
    assert [r.item_id for r in export_items(items, cap=3).orderBy("item_id").collect()] == [0, 1, 2]
