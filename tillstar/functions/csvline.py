"""Strict parsing of CSV text lines into typed warehouse fields.

A delivered line, minus one trailing carriage return, must split on commas
outside double quotes into exactly as many fields as the target table has
columns; fields bind by position.  A quoted field loses its quotes and a
doubled quote inside it becomes one quote; an empty unquoted field is NULL
while ``""`` is the empty string.  Integers are decimal digits with an
optional minus sign that fit the column type, dates are valid
``yyyy-mm-dd`` and text has at most 50 characters.

Parsing is staged in projections: :func:`split_fields` adds the line's
shape problem, field count and field values as columns, and
:func:`field_reason` / :func:`typed_values` read those columns.  Each stage
is evaluated once per line with built-in regular-expression and cast
functions, and every stage stays small enough for whole-stage code
generation.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstar.schemas import TEXT_LIMIT

# One field: a quoted run with doubled quotes inside, or unquoted text
# without commas or quotes.  Possessive repeats never backtrack, so a line of
# any length needs no stack.
_FIELD = r'("[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'
# A whole line made only of such fields (\z: the very end of the text).
_LINE = r'^' + _FIELD + r'(?:,' + _FIELD + r')*+\z'
_INTEGER = r'^-?[0-9]+\z'
_DATE = r'^[0-9]{4}-[0-9]{2}-[0-9]{2}\z'

_INT_TYPES = {
    T.LongType(): "bigint",
    T.IntegerType(): "int",
    T.ShortType(): "smallint",
}


_MEMO: dict[tuple, object] = {}


def _memo(key: tuple, build: Callable[[], object]):
    """Reuse built parser expressions within one Spark application.

    The expressions are unresolved and bind to no DataFrame, but building
    them costs hundreds of calls into the JVM; a new application (a new
    ``applicationId``) builds them afresh.
    """
    session = SparkSession.getActiveSession()
    if session is None:
        return build()
    full_key = (session.sparkContext.applicationId, *key)
    if full_key not in _MEMO:
        _MEMO[full_key] = build()
    return _MEMO[full_key]


def strip_cr(line: Column) -> Column:
    """Drop one trailing carriage return, if present."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def unquote(raw: Column) -> Column:
    """Value of one raw field: quotes removed, ``""`` inside becomes ``"``,
    an empty unquoted field becomes NULL."""
    inner = raw.substr(F.lit(2), F.length(raw) - 2)
    return (F.when(raw.startswith('"'), F.regexp_replace(inner, '""', '"'))
            .when(raw == "", F.lit(None).cast("string"))
            .otherwise(raw))


def value_col(i: int) -> str:
    return f"_v{i}"


def _split_columns(max_fields: int, line: str) -> tuple[Column, Column, Column, list[Column]]:
    body = strip_cr(F.col(line))
    shape = (F.when(F.col(line).isNull() | (F.col("_body") == ""), F.lit("blank line"))
             .when(~F.col("_body").rlike(_LINE), F.lit("unbalanced quotes")))
    raw = F.regexp_extract_all(F.concat(F.lit(","), F.col("_body")), F.lit("," + _FIELD), 1)
    values = [unquote(F.get(F.col("_raw"), i)).alias(value_col(i)) for i in range(max_fields)]
    return body, shape, raw, values


def split_fields(df: DataFrame, max_fields: int, line: str = "line") -> DataFrame:
    """Add ``_shape`` (blank line or unbalanced quotes, else NULL),
    ``_nf`` (number of fields) and ``_v0 .. _v{max_fields-1}`` (unquoted
    field values) for the text column ``line``."""
    body, shape, raw, values = _memo(("split", max_fields, line),
                                     lambda: _split_columns(max_fields, line))
    staged = df.withColumn("_body", body).withColumn("_shape", shape).withColumn("_raw", raw)
    return staged.select(*df.columns, "_shape", F.size("_raw").alias("_nf"), *values)


def _problem(name: str, value: Column, data_type: T.DataType) -> Column:
    """Reason text when ``value`` is not acceptable for the column, else NULL."""
    if data_type in _INT_TYPES:
        return (F.when(value.isNull(), F.lit(None))
                .when(~value.rlike(_INTEGER), F.lit(f"{name}: not an integer"))
                .when(value.try_cast(data_type).isNull(),
                      F.lit(f"{name}: out of {_INT_TYPES[data_type]} range")))
    if data_type == T.DateType():
        return (F.when(value.isNull(), F.lit(None))
                .when(~value.rlike(_DATE) | F.try_to_date(value, "yyyy-MM-dd").isNull(),
                      F.lit(f"{name}: not a valid yyyy-mm-dd date")))
    return F.when(F.char_length(value) > TEXT_LIMIT, F.lit(f"{name}: longer than {TEXT_LIMIT} characters"))


def field_reason(schema: T.StructType) -> Column:
    """First rule a split line breaks for ``schema``, NULL when valid."""
    return _memo(("reason", schema.simpleString()), lambda: _field_reason(schema))


def _field_reason(schema: T.StructType) -> Column:
    n = len(schema.fields)
    checks = [_problem(f.name, F.col(value_col(i)), f.dataType) for i, f in enumerate(schema.fields)]
    return (F.when(F.col("_shape").isNotNull(), F.col("_shape"))
            .when(F.col("_nf") != n, F.concat(F.lit(f"expected {n} fields, found "),
                                              F.col("_nf").cast("string")))
            .otherwise(F.coalesce(*checks)))


def _cast_value(value: Column, data_type: T.DataType) -> Column:
    if data_type in _INT_TYPES:
        return F.when(value.rlike(_INTEGER), value.try_cast(data_type)).cast(data_type)
    if data_type == T.DateType():
        return F.when(value.rlike(_DATE), F.try_to_date(value, "yyyy-MM-dd"))
    return value.cast(data_type)


def typed_values(schema: T.StructType) -> list[Column]:
    """The split field values converted to ``schema``'s types and names."""
    return _memo(("typed", schema.simpleString()),
                 lambda: [_cast_value(F.col(value_col(i)), f.dataType).alias(f.name)
                          for i, f in enumerate(schema.fields)])
