"""The field profile against a walk over the parsed documents."""

import json
from collections import Counter

import pytest

from bankmart.plans.fields import field_profile, field_values

# Made-up documents with fields that no table knows, mixed kinds and unusual keys.
DOCUMENTS = [
    {"bank": "B", "customers": [{"customer_id": "c1", "age": 41.5, "accounts": [{"beneficiaries": [{"name": "x"}, {"name": None}]}]},
                                {"customer_id": None, "age": "41", "loyalty": {"tier": {"since": 2020}}}]},
    {"bank": 7, "Bank": True, "customers": [], "a b.c": [[1, [2, "3"]], {}], "note": {"": None}},
    {"customers": None, "deep": [[[[[[[[[[[[{"end": 1}]]]]]]]]]]]]},
]


def walk(value, path):
    kind = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}.get(type(value), "number")
    if path is not None:
        yield path, kind
    if isinstance(value, dict):
        for key, inner in value.items():
            yield from walk(inner, key if path is None else f"{path}.{key}")
    if isinstance(value, list):
        for inner in value:
            yield from walk(inner, f"{path or ''}[]")


@pytest.mark.parametrize("levels", [3, 20])
def test_profile_equals_a_walk_over_the_documents(spark, levels):
    found, held = Counter(), Counter()
    for document in DOCUMENTS:
        fields = Counter(walk(document, None))
        found += fields
        held.update(fields.keys())
    rows = spark.createDataFrame([(i, json.dumps(d)) for i, d in enumerate(DOCUMENTS)], "id bigint, doc string")
    profile = field_profile(rows.selectExpr("id", "parse_json(doc) AS json_data"), levels)
    assert profile.columns == ["path", "kind", "occurrences", "documents"]
    assert {(r.path, r.kind): (r.occurrences, r.documents) for r in profile.collect()} == {k: (n, held[k]) for k, n in found.items()}
    assert ("customers[].loyalty.tier.since", "number") in found


def test_deep_values_do_not_become_rows_level_by_level(spark):
    documents = spark.range(1).selectExpr("id", "parse_json('{\"a\": {\"b\": {\"c\": {\"d\": {\"e\": 1}}}}}') AS json_data")
    plan = field_values(documents, 20)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Generate inline") <= 4
