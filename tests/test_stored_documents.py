"""The catalogue of paths in JSON documents, on texts made up for the tests."""

from ledgerflow.operators.documents import schema_catalog, value_types


def test_catalog_counts_values_and_documents(spark):
    texts = [
        '{"a": [1, 2.5, null, {"b": true}], "A": "x", "e": {}, "l": []}',
        ' [ {"a": 1, "a": "later"} ] ',
        '{"a": [9]}',
        '{"a": 1} trailing', "{'a': 1}", '{"a": NaN}', "", None, "<html>", '{"cut": ',
    ]
    found = schema_catalog(spark.createDataFrame([("s", t) for t in texts], "source string, content string"))
    assert sorted(tuple(r) for r in found.collect()) == sorted([
        ("s", "$", "object", 2, 2), ("s", "$", "array", 1, 1), ("s", "$.a", "array", 2, 2), ("s", "$.a[]", "number", 3, 2),
        ("s", "$.a[]", "null", 1, 1), ("s", "$.a[]", "object", 1, 1), ("s", "$.a[].b", "boolean", 1, 1), ("s", "$.A", "string", 1, 1),
        ("s", "$.e", "object", 1, 1), ("s", "$.l", "array", 1, 1), ("s", "$[]", "object", 1, 1), ("s", "$[].a", "string", 1, 1),
    ])


def test_odd_documents():
    assert value_types("7" * 10_000) == {("$", "number"): 1}
    depth = 30_000
    nested = value_types("[" * depth + "]" * depth)
    assert len(nested) == depth
    assert value_types("[" * depth) == {}
