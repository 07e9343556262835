"""Which fields delivered documents carry, and what kinds of value, without a schema.

Variants are opened level by level: an object gives one value per key, an array
one per element.  The first levels give a row per value, so that a large document
never has all its values in memory.  What such a value holds is walked in one step:
as rows, each of its values would carry a copy of all the document's keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankmart.operators.lineage import cut_lineage

#: Levels that the first pass opens.  Deeper documents are walked again with twice as many.
LEVELS = 10
#: Levels that are opened into rows: the document, its fields and the elements of its arrays.
LEVELS_AS_ROWS = 3

_KIND = """CASE
    WHEN is_variant_null(value) THEN 'null'
    WHEN object IS NOT NULL THEN 'object'
    WHEN elements IS NOT NULL THEN 'array'
    WHEN schema_of_variant(value) = 'STRING' THEN 'string'
    WHEN schema_of_variant(value) = 'BOOLEAN' THEN 'boolean'
    ELSE 'number' END"""


def _opened(rows: DataFrame) -> DataFrame:
    """Give every value without a ``kind`` its kind, and add what it holds as rows without one."""
    held = rows.selectExpr(
        "id", "path", "kind", "value",
        "CASE WHEN kind IS NULL THEN try_variant_get(value, '$', 'map<string, variant>') END AS object",
        "CASE WHEN kind IS NULL THEN try_variant_get(value, '$', 'array<variant>') END AS elements")
    return held.selectExpr("id", f"""inline(concat(
        array(named_struct('path', path, 'kind', coalesce(kind, {_KIND}), 'value', CAST(NULL AS VARIANT))),
        coalesce(
            transform(map_entries(object), e -> named_struct(
                'path', CASE WHEN path IS NULL THEN e.key ELSE concat(path, '.', e.key) END,
                'kind', CAST(NULL AS STRING), 'value', e.value)),
            transform(elements, e -> named_struct(
                'path', concat(coalesce(path, ''), '[]'), 'kind', CAST(NULL AS STRING), 'value', e)),
            array())))""")


def _walked(rows: DataFrame, levels: int) -> DataFrame:
    """Path and kind of every value without a ``kind`` and of all that it holds down to ``levels``; deeper ones get none."""
    kind = _KIND.replace("(value)", "(v.value)").replace("object IS", "v.object IS").replace("elements IS", "v.elements IS")
    return rows.selectExpr("id", f"""inline(CASE WHEN kind IS NOT NULL THEN array(named_struct('path', path, 'kind', kind)) ELSE aggregate(
        sequence(1, {levels}),
        CAST(named_struct(
            'level', array(named_struct('path', NULL, 'kind', NULL, 'held', array(named_struct('path', path, 'value', value)))),
            'done', array())
            AS struct<level: array<struct<path: string, kind: string, held: array<struct<path: string, value: variant>>>>,
                      done: array<struct<path: string, kind: string>>>),
        (a, i) -> named_struct(
            'level', transform(
                transform(flatten(a.level.held), e -> named_struct(
                    'path', e.path, 'value', e.value, 'object', try_variant_get(e.value, '$', 'map<string, variant>'),
                    'elements', try_variant_get(e.value, '$', 'array<variant>'))),
                v -> named_struct('path', v.path, 'kind', {kind}, 'held', coalesce(
                    transform(map_entries(v.object), e -> named_struct('path', concat(v.path, '.', e.key), 'value', e.value)),
                    transform(v.elements, e -> named_struct('path', concat(v.path, '[]'), 'value', e)),
                    array()))),
            'done', concat(a.done, transform(a.level, v -> named_struct('path', v.path, 'kind', v.kind)))),
        a -> concat(a.done, transform(a.level, v -> named_struct('path', v.path, 'kind', v.kind)),
                    transform(flatten(a.level.held), e -> named_struct('path', e.path, 'kind', CAST(NULL AS STRING))))) END)""")


def field_values(documents: DataFrame, levels: int = LEVELS) -> DataFrame:
    """``id``, ``path`` and ``kind`` of every value of the documents; those below the last level have no kind."""
    rows = documents.selectExpr("id", "CAST(NULL AS STRING) AS path", "CAST(NULL AS STRING) AS kind", "json_data AS value")
    for _ in range(min(levels, LEVELS_AS_ROWS)):
        rows = _opened(rows)
    return _walked(rows, levels - LEVELS_AS_ROWS) if levels > LEVELS_AS_ROWS else rows.drop("value")


def field_profile(documents: DataFrame, levels: int = LEVELS) -> DataFrame:
    """Every field of ``documents`` (``id``, ``json_data``) with the kinds of its values.

    ``path`` joins the keys from the root with dots and marks the elements of an
    array with ``[]``.  ``occurrences`` counts values, ``documents`` the
    documents with at least one.  Fields that are missing count nowhere; the
    root itself has no row.
    """
    each = field_values(documents, levels).where("path IS NOT NULL").groupBy("id", "path", "kind").agg(F.count(F.lit(1)).alias("n"))
    profile = cut_lineage(each.groupBy("path", "kind").agg(
        F.sum("n").alias("occurrences"), F.count(F.lit(1)).alias("documents")))
    # A value without a kind lies below the last level.
    return profile if profile.where("kind IS NULL").isEmpty() else field_profile(documents, 2 * levels)
