"""List change feeds and workbook cleaning on small inputs made up for the tests."""

import datetime as dt

from ledgerflow.operators import lists as L
from ledgerflow.operators.reconcile import differences
from ledgerflow.plans import lists as list_jobs

CHANGES = "change_id bigint, list_name string, item_id bigint, action string, fields string, requested_at timestamp"
ITEMS = "list_name string, item_id bigint, title string, status string"
T0 = dt.datetime(2024, 1, 1)


def _t(h):
    return T0 + dt.timedelta(hours=h)


def test_apply_changes_patches_only_supplied_fields(spark):
    items = spark.createDataFrame(
        [("L", 1, "one", "Open"), ("L", 2, "two", "Open"), ("L", 3, "three", "Open")], ITEMS
    )
    changes = spark.createDataFrame(
        [
            (1, "L", 1, "update", '{"Status": "Closed"}', _t(1)),
            (2, "L", 1, None, '{"Title": null, "Notes": "n"}', _t(2)),
            (3, "L", 2, "delete", None, _t(1)),
            (4, "L", 2, "update", '{"Title": "late"}', _t(2)),
            (5, "L", None, "create", '{"Title": "new"}', _t(3)),
            (6, "L", 99, None, '{"Title": "made"}', _t(3)),
            (7, "L", 98, "update", '{"Title": "ghost"}', _t(3)),
        ],
        CHANGES,
    )
    result, ignored = L.apply_changes(changes, items)
    got = {(r.item_id, r.create_change_id): (r.title, r.status, r.notes) for r in result.collect()}
    assert got == {
        (1, None): (None, "Closed", "n"),
        (3, None): ("three", "Open", None),
        (None, 5): ("new", None, None),
        (None, 6): ("made", None, None),
    }
    assert {(r.change_id, r.reason) for r in ignored.collect()} == {(4, "item_deleted"), (7, "no_such_item")}


def test_change_without_action_to_a_deleted_item_is_ignored(spark):
    items = spark.createDataFrame([("L", 1, "one", "Open")], ITEMS)
    changes = spark.createDataFrame([(1, "L", 1, "delete", None, _t(1)), (2, "L", 1, None, '{"Title": "back"}', _t(2))], CHANGES)
    result, ignored = L.apply_changes(changes, items)
    assert result.collect() == []
    assert [(r.change_id, r.action, r.reason) for r in ignored.collect()] == [(2, "update", "item_deleted")]


def test_differences_name_new_absent_and_changed_rows(spark):
    """Nulls, texts that look alike, and values that moved to another column, among many equal rows."""
    same = [("L", i, f"t{i}", None) for i in range(500)]
    local = [*same, ("L", 1000, None, "a"), ("L", 1001, "a ", None), ("L", 1002, "x", "y"), ("L", 1003, None, None)]
    remote = [*same, ("L", 1000, "a", None), ("L", 1001, "a", None), ("M", 1002, "x", "y"), ("L", 1003, None, None)]
    found = differences(spark.createDataFrame(local, ITEMS), spark.createDataFrame(remote, ITEMS), ["list_name", "item_id"], ["title", "status"])
    assert sorted(found.collect()) == [
        ("L", 1000, "changed", ["title", "status"]),
        ("L", 1001, "changed", ["title"]),
        ("L", 1002, "new", None),
        ("M", 1002, "absent", None),
    ]


def test_list_reconcile_equals_a_plain_comparison(spark, small_dir):
    def by_key(rows):
        return {(r.list_name, r.item_id): (r.title, r.status, r.notes) for r in rows}

    applied = list_jobs.list_apply_changes(spark, small_dir).collect()
    remote = by_key(L.existing_items(list_jobs._items(spark, small_dir)).collect())
    local = by_key(r for r in applied if r.create_change_id is None)
    expected = {(name, None, r.create_change_id, "new", None) for r in applied if r.create_change_id is not None for name in [r.list_name]}
    expected |= {(*key, None, "absent", None) for key in remote.keys() - local.keys()}
    for key in remote.keys() & local.keys():
        fields = tuple(n for n, a, b in zip(("title", "status", "notes"), local[key], remote[key], strict=True) if a != b)
        expected |= {(*key, None, "changed", fields)} if fields else set()
    found = [(*r[:4], r.changed_fields and tuple(r.changed_fields)) for r in list_jobs.list_reconcile(spark, small_dir).collect()]
    assert len(found) == len(set(found))
    assert set(found) == expected


def test_sync_plan_and_requests(spark):
    items = spark.createDataFrame([("My List", i, f"t{i}", "Open") for i in range(1, 11)], ITEMS)
    changes = spark.createDataFrame(
        [(1, "My List", 1, None, '{"Title": "a"}', _t(1)), (2, "My List", None, None, '{"Title": "b"}', _t(1)),
         (3, "My List", 0, None, "{}", _t(1)), (4, "My List", 5, "delete", None, _t(2))],
        CHANGES,
    )
    plan = L.sync_plan(changes, items).collect()[0]
    assert (plan.created, plan.updated, plan.skipped) == (2, 1, 0)
    req = {r.change_id: r for r in L.change_requests(changes).collect()}
    assert req[1].x_http_method == "MERGE" and req[1].path.endswith("/items(1)")
    assert req[2].x_http_method is None and '"SP.Data.MyListListItem"' in req[2].body
    assert req[3].body == '{"__metadata": {"type": "SP.Data.MyListListItem"}}'
    assert req[4].x_http_method == "DELETE" and req[4].body is None


CELLS = "file_name string, sheet_name string, row_no int, col_no int, cell_type string, value string"
