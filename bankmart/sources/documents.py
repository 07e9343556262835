"""Splitting landed files into JSON documents.

A file holds one or more JSON values one after another (compact, indented or
one per line).  Spark's JSON reader keeps only the first value of a whole-file
read and splits line-wise otherwise, so the split is a small per-file helper
run with ``mapInPandas``: it decodes the bytes as strict UTF-8, walks the
top-level values with the standard library's C-accelerated JSON scanner, and
emits one row per value with its position, text and verdict.  Spark then
parses the texts into variants (``try_parse_json``).

Verdicts, first that applies: ``not_utf8`` (one row per file, no position),
``parse`` (the failing value; nothing after it in that file is read),
``not_object``, ``no_customers``, ``too_large`` (valid, but more than a variant
can hold: see :mod:`bankmart.sources.large_extract`); other documents carry no reason.
"""

from __future__ import annotations

import gzip
import json
import re
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The splitter runs in Python workers; ship this module's code with the task
# rather than requiring the package to be installed on every executor.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DOC_SCHEMA = (
    "path string, modified_at timestamp_ntz, md5 string, doc_pos bigint, doc string, "
    "reason string, record_count bigint"
)

_WS = re.compile(r"[ \t\n\r]*")
#: Documents of fewer bytes always fit into a variant.
FITS = 1 << 24


@dataclass(frozen=True)
class JsonFormat:
    """Parse policy for landed JSON files.

    ``strip_outer_array`` makes each element of a top-level array its own
    document (positions count elements); ``compression`` is ``"none"`` or
    ``"auto"`` (gzip detected from its magic bytes).  The other options accept
    what is refused without them: ``allow_duplicate`` keeps the last value of a
    repeated key, ``enable_octal`` reads whole numbers with leading zeros as
    octal, ``ignore_utf8_errors`` puts U+FFFD in place of invalid bytes.
    ``strip_null_values`` removes null fields and array elements at any depth.
    Documents that an option rewrites hold fractions in double precision.
    """

    strip_outer_array: bool = False
    compression: str = "none"
    strip_null_values: bool = False
    allow_duplicate: bool = False
    enable_octal: bool = False
    ignore_utf8_errors: bool = False


#: Every option that accepts more than strict JSON.
LENIENT = JsonFormat(strip_outer_array=True, strip_null_values=True, allow_duplicate=True, enable_octal=True,
                     ignore_utf8_errors=True)

#: A string, which is skipped, or a number.
_STRING_OR_NUMBER = re.compile(r'"(?:[^"\\]|\\.)*+"|-?[0-9][0-9.eE+-]*+', re.S)
_OCTAL = re.compile("-?0[0-7]+")


class _Rejected(ValueError):
    pass


def _pairs(pairs: list[tuple[str, object]]) -> dict:
    out: dict = {}
    for k, v in pairs:
        if k in out:
            raise _Rejected(f"duplicate key {k!r}")
        out[k] = v
    return out


def _constant(name: str) -> float:
    raise _Rejected(f"non-standard constant {name}")


def _octal_read(text: str) -> str:
    return _STRING_OR_NUMBER.sub(lambda m: str(int(m[0], 8)) if _OCTAL.fullmatch(m[0]) else m[0], text)


def _without_nulls(value: object) -> object:
    if isinstance(value, dict):
        return {k: _without_nulls(v) for k, v in value.items() if v is not None}
    if isinstance(value, list):
        return [_without_nulls(v) for v in value if v is not None]
    return value


def split_text(text: str, fmt: JsonFormat = JsonFormat()) -> Iterator[tuple[int, str | None, str | None, int | None]]:
    """Yield (position, document text, reason, record_count) for each top-level value."""
    decoder = json.JSONDecoder(object_pairs_hook=None if fmt.allow_duplicate else _pairs, parse_constant=_constant)
    rewritten = fmt.allow_duplicate or fmt.strip_null_values
    text = _octal_read(text) if fmt.enable_octal else text
    i, n, pos = 0, len(text), 0
    while True:
        i = _WS.match(text, i).end()
        if i >= n:
            return
        try:
            value, end = decoder.raw_decode(text, i)
            value = _without_nulls(value) if fmt.strip_null_values else value
            opened = fmt.strip_outer_array and isinstance(value, list)
            found = [(v, json.dumps(v) if opened or rewritten else text[i:end]) for v in (value if opened else [value])]
        except (ValueError, RecursionError):
            yield pos, None, "parse", None
            return
        for document, written in found:
            yield (pos, written, *_verdict(document))
            pos += 1
        i = end


def _verdict(value: object) -> tuple[str | None, int | None]:
    if not isinstance(value, dict):
        return "not_object", None
    if not isinstance(value.get("customers"), list):
        return "no_customers", None
    return None, len(value["customers"])


def _splitter(fmt: JsonFormat):
    def split_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for path, mtime, md5, content in zip(pdf["path"], pdf["modified_at"], pdf["md5"], pdf["content"]):
                raw = bytes(content)
                if fmt.compression == "auto" and raw[:2] == b"\x1f\x8b":
                    raw = gzip.decompress(raw)
                try:
                    text = raw.decode("utf-8", "replace" if fmt.ignore_utf8_errors else "strict")
                except UnicodeDecodeError:
                    rows.append((path, mtime, md5, None, None, "not_utf8", None))
                    continue
                for pos, doc, reason, count in split_text(text, fmt):
                    rows.append((path, mtime, md5, pos, doc, reason, count))
            yield pd.DataFrame(rows, columns=["path", "modified_at", "md5", "doc_pos", "doc", "reason",
                                              "record_count"])
    return split_batches


def split_documents(files: DataFrame, fmt: JsonFormat = JsonFormat()) -> DataFrame:
    """Documents and refusals of files with columns path, modified_at, md5, content.

    Every value that parses gets ``json_data`` (variant), refused ones too; a
    text Spark cannot parse as strict JSON is refused with reason ``parse``, or
    ``too_large`` if only its size can be why.
    """
    docs = files.select("path", "modified_at", "md5", "content").mapInPandas(_splitter(fmt), DOC_SCHEMA)
    parsed = docs.withColumn("json_data", F.try_parse_json("doc"))
    failed = F.col("doc").isNotNull() & F.col("json_data").isNull()
    return (parsed.withColumn("reason", F.when(
        failed & (F.octet_length("doc") > FITS), F.coalesce("reason", F.lit("too_large"))).when(failed, "parse").otherwise(F.col("reason")))
            .withColumn("record_count", F.when(~failed, F.col("record_count"))).drop("doc"))
