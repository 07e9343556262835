"""Splitting landed files into documents, and typed conversion of fields."""

import json

import pytest
from bankmart.sources.documents import LENIENT, JsonFormat, split_text


def test_split_several_layouts():
    text = '{"customers": []}\n{"customers": [1, 2]}  {\n  "customers": [3]\n}\n'
    assert [(p, r, n) for p, _, r, n in split_text(text)] == [(0, None, 0), (1, None, 2), (2, None, 1)]


@pytest.mark.parametrize("text,reason", [
    ('{"bank": "A", "bank": "B", "customers": []}', "parse"),
    ('{"customers": [{"age": 041}]}', "parse"),
    ('[{"customers": []}]', "not_object"),
    ('{"bank": "A"}', "no_customers"),
    ('{"customers": {"a": 1}}', "no_customers"),
    ('{"customers": [NaN]}', "parse"),
    ('{"customers": [', "parse"),
])
def test_split_refusals(text, reason):
    assert [r for _, _, r, _ in split_text(text)] == [reason]


def test_parse_failure_stops_the_file():
    text = '{"customers": []} {"customers": [} {"customers": []}'
    assert [(p, r) for p, _, r, _ in split_text(text)] == [(0, None), (1, "parse")]


def test_empty_text_has_no_documents():
    assert list(split_text("  \n")) == []


def test_outer_array_policy():
    text = '[{"customers": []}, {"customers": [1]}, 3] {"customers": []}'
    got = [(p, r, n) for p, _, r, n in split_text(text, JsonFormat(strip_outer_array=True))]
    assert got == [(0, None, 0), (1, None, 1), (2, "not_object", None), (3, None, 0)]


def test_gzip_files_with_auto_compression(spark):
    import gzip

    from bankmart.sources.documents import split_documents

    # Made-up file content.
    body = gzip.compress(b'{"customers": [{"customer_id": "C1"}]}')
    files = spark.createDataFrame([("a.json.gz", None, "m", body)],
                                  "path string, modified_at timestamp_ntz, md5 string, content binary")
    rows = split_documents(files, JsonFormat(compression="auto")).collect()
    assert [(r.doc_pos, r.reason, r.record_count) for r in rows] == [(0, None, 1)]
    plain = split_documents(files).collect()
    assert [r.reason for r in plain] == ["not_utf8"]


# Made-up texts that strict JSON refuses.
@pytest.mark.parametrize("option,text,document", [
    ("allow_duplicate", '{"customers": [], "a": {"b": 1, "b": 2}}', {"customers": [], "a": {"b": 2}}),
    ("enable_octal", '{"customers": [041, -017, 10.05, 1e05, "041 \\" 07"]}', {"customers": [33, -15, 10.05, 1e5, '041 " 07']}),
    ("strip_null_values", '{"customers": [null, {"a": null, "b": [null]}]}', {"customers": [{"b": []}]}),
])
def test_parse_options(option, text, document):
    [(_, written, reason, count)] = split_text(text, JsonFormat(**{option: True}))
    assert json.loads(written) == document and reason is None and count == len(document["customers"])
    if option != "strip_null_values":
        assert [r for _, _, r, _ in split_text(text)] == ["parse"]


def test_all_options_together():
    text = '[{"customers": [1]}, null, 7, [{"customers": []}]] {"customers": null} {"customers": [08]} {"customers": []}'
    assert [(p, r, n) for p, _, r, n in split_text(text, LENIENT)] == [
        (0, None, 1), (1, "not_object", None), (2, "not_object", None), (3, "no_customers", None), (4, "parse", None)]
