"""Delimited files from the stage, with a configurable format.

The files are read as text columns with Spark's CSV source (separator, line
separator, header, quote and escape characters, whitespace trimming, parse
mode), then every configured null token becomes NULL and each column is
converted to its declared type with the configured date and timestamp
patterns.  A value that is present but does not convert is NULL in its
column and named in ``_bad_fields``, so a load can keep going and report
what it could not read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType, TimestampNTZType, TimestampType


@dataclass(frozen=True)
class CsvFormat:
    sep: str = ","
    line_sep: str | None = None
    header: bool = True
    quote: str = '"'
    escape: str = "\\"
    null_tokens: tuple[str, ...] = ("",)
    date_format: str = "yyyy-MM-dd"
    timestamp_format: str = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"
    trim: bool = False
    mode: str = "PERMISSIVE"
    encoding: str = "UTF-8"
    path_glob: str = "*.csv"


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _convert(field: StructField, fmt: CsvFormat) -> Column:
    """The text column ``field.name`` converted to its declared type (NULL when it does not convert)."""
    t, name = field.dataType, f"`{field.name}`"
    if isinstance(t, StringType):
        return F.col(field.name)
    if isinstance(t, DateType):
        return F.expr(f"try_to_date({name}, {_sql_literal(fmt.date_format)})")
    if isinstance(t, (TimestampNTZType, TimestampType)):
        return F.expr(f"CAST(try_to_timestamp({name}, {_sql_literal(fmt.timestamp_format)}) AS {t.simpleString()})")
    return F.expr(f"try_cast({name} AS {t.simpleString()})")


def read_csv_stage(spark: SparkSession, path: str, schema: StructType | str, fmt: CsvFormat = CsvFormat()) -> DataFrame:
    """Typed rows of the stage's delimited files, with ``_bad_fields`` listing fields that did not convert."""
    target = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    as_text = StructType([StructField(f.name, StringType()) for f in target.fields])
    reader = (spark.read.schema(as_text)
              .option("sep", fmt.sep).option("header", fmt.header).option("quote", fmt.quote)
              .option("escape", fmt.escape).option("mode", fmt.mode).option("encoding", fmt.encoding)
              .option("ignoreLeadingWhiteSpace", fmt.trim).option("ignoreTrailingWhiteSpace", fmt.trim)
              .option("nullValue", None).option("emptyValue", "").option("recursiveFileLookup", "true")
              .option("pathGlobFilter", fmt.path_glob))
    if fmt.line_sep:
        reader = reader.option("lineSep", fmt.line_sep)
    raw = reader.csv(path)
    tokens = list(fmt.null_tokens)
    cleaned = raw.select(*[F.when(F.col(f.name).isin(tokens), F.lit(None)).otherwise(F.col(f.name)).alias(f.name)
                           for f in target.fields])
    typed = cleaned.select(
        *[_convert(f, fmt).alias(f.name) for f in target.fields],
        F.array_compact(F.array(*[
            F.when(F.col(f.name).isNotNull() & _convert(f, fmt).isNull(), F.lit(f.name))
            for f in target.fields])).alias("_bad_fields"),
    )
    return typed
