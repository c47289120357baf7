"""Delivered CSV files, held as one row per text line.

Each line row carries ``line_id, file_name, line_no, received_at, line``.
Files are told apart by the start of their path (customers, products or
sales) and bind their fields by position to one warehouse table.  Line 1 of
every file is a header and is skipped whatever its text.

:func:`parse_deliveries` turns the data lines of one kind into typed
warehouse rows plus a ``reason`` column (NULL when the line is valid);
:func:`line_problems` checks all kinds.  :func:`read_delivery_files` reads
CSV files from disk into the same line rows, with exact line numbers even
when a file is read in many splits.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar import schemas
from tillstar.functions.csvline import field_reason, split_fields, strip_cr, typed_values

LINEAGE = ["line_id", "file_name", "line_no", "received_at"]


class DeliveryRejected(ValueError):
    """A strict load found lines that break the delivery rules."""


def kind_of(file_name: Column) -> Column:
    """``customers``, ``products`` or ``sales`` from the file path, else NULL."""
    expr = None
    for kind, (prefix, _table) in schemas.DELIVERY_KINDS.items():
        cond = file_name.startswith(prefix)
        expr = F.when(cond, F.lit(kind)) if expr is None else expr.when(cond, F.lit(kind))
    return expr


def of_kind(lines: DataFrame, kind: str) -> DataFrame:
    """Lines of the files of one kind (prefix filter, pushed to the scan)."""
    prefix, _table = schemas.DELIVERY_KINDS[kind]
    return lines.where(F.col("file_name").startswith(prefix))


def data_lines(lines: DataFrame) -> DataFrame:
    """All lines except each file's header line."""
    return lines.where(F.col("line_no") != 1)


def parse_deliveries(lines: DataFrame, kind: str) -> DataFrame:
    """Typed rows of the data lines of ``kind`` files.

    Output columns: ``line_id, file_name, line_no, received_at, reason`` and
    the target table's columns.  ``reason`` is NULL for a valid line and
    names the first broken rule otherwise.
    """
    _prefix, table = schemas.DELIVERY_KINDS[kind]
    schema = schemas.SCHEMAS[table]
    split = split_fields(data_lines(of_kind(lines, kind)).select(*LINEAGE, "line"), len(schema.fields))
    # The parsed row is produced by a generator (one row out per line in),
    # so the optimizer keeps later filters on ``reason`` above it instead
    # of pushing them down and re-inlining the whole parser into the filter.
    parsed = F.struct(field_reason(schema).alias("reason"), *typed_values(schema))
    return split.select(*LINEAGE, F.inline(F.array(parsed)))


def valid_rows(lines: DataFrame, kind: str) -> DataFrame:
    """Valid data lines of ``kind`` with lineage and the table's columns."""
    _prefix, table = schemas.DELIVERY_KINDS[kind]
    return (parse_deliveries(lines, kind)
            .where(F.col("reason").isNull())
            .drop("reason"))


def line_problems(lines: DataFrame) -> DataFrame:
    """Every data line of a known kind with the first rule it breaks.

    Output: ``line_id, file_name, line_no, kind, reason`` (``reason`` NULL
    when the line is valid).  Each kind is parsed by its own branch (its
    file-name filter is pushed into the scan), which keeps every generated
    code stage small.
    """
    branches = [parse_deliveries(lines, kind)
                .select("line_id", "file_name", "line_no", F.lit(kind).alias("kind"), "reason")
                for kind in schemas.DELIVERY_KINDS]
    out = branches[0]
    for branch in branches[1:]:
        out = out.unionByName(branch)
    return out


def _relative_name(path: Column, root: str) -> Column:
    base = re.sub(r"^file:(//)?", "", root.rstrip("/")) + "/"
    at = F.locate(base, path)
    return F.when(at > 0, path.substr(at + len(base), F.length(path))).otherwise(path)


def text_with_origin(text: DataFrame) -> DataFrame:
    """Lines of a text file source (batch or streaming) with their origin:
    ``line, _path, _block, received_at`` (the file's modification time)."""
    return text.select(F.col("value").alias("line"),
                       F.col("_metadata.file_path").alias("_path"),
                       F.col("_metadata.file_block_start").alias("_block"),
                       F.col("_metadata.file_modification_time").alias("received_at"))


def number_lines(text: DataFrame, root: str) -> DataFrame:
    """Delivery-line rows ``line_id, file_name, line_no, received_at, line``
    from :func:`text_with_origin` rows of whole files below ``root``.

    Each split of a file counts its lines, a prefix sum over the splits of
    each file (a handful of rows per file) gives every split its first line
    number, and a line's number is that plus its position in the split, so
    a large file can be read by many tasks.  ``line_id`` is unique within
    one read.
    """
    lines = text.withColumn("line_id", F.monotonically_increasing_id())
    blocks = (lines.groupBy("_path", "_block")
              .agg(F.count(F.lit(1)).alias("_lines"), F.min("line_id").alias("_first_id")))
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)))
    line_no = (F.col("_before") + F.col("line_id") - F.col("_first_id") + 1).cast("int")
    return (lines.join(blocks.select("_path", "_block", "_before", "_first_id"), ["_path", "_block"])
            .select("line_id", _relative_name(F.col("_path"), root).alias("file_name"),
                    line_no.alias("line_no"), "received_at", "line"))


def read_delivery_files(spark: SparkSession, root: str) -> DataFrame:
    """Delivered CSV files under ``root`` as delivery-line rows.

    Returns ``line_id, file_name, line_no, received_at, line`` like the
    delivered-lines table: ``file_name`` is the path below ``root`` (for
    example ``inbound/sales/2024-10-07_000.csv``), ``received_at`` the
    file's modification time and ``line`` the text without its newline (a
    CR before it is kept).  Files are read as text in splits of any size;
    see :func:`number_lines` for the exact line numbers.
    """
    text = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(root)
    return number_lines(text_with_origin(text), root)


def content_line(line: Column) -> Column:
    """A line's text for content comparison: one trailing CR dropped."""
    return strip_cr(line)
