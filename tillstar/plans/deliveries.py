"""Jobs over delivered CSV files: validation, strict loads, late lines,
resent files and dimension upserts (the sales ingest is in
``tillstar.plans.ingest``).

Delivered files arrive as rows of text lines (see
``tillstar.sources.deliveries``).  Parsing and validation are built-in
expressions evaluated on the executors; only a handful of rejection
samples ever reach the Spark driver.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar import schemas
from tillstar.functions.dates import utc_date
from tillstar.session import fresh_dir
from tillstar.sources.deliveries import (DeliveryRejected, LINEAGE, content_line, line_problems,
                                         parse_deliveries, read_delivery_files, valid_rows)
from tillstar.sources.warehouse import open_warehouse

def validate_inbound_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered data line a strict typed load would reject, with its
    kind and the first rule it breaks, so it can be quarantined."""
    lines = open_warehouse(spark, data_dir).inbound
    return line_problems(lines).where(F.col("reason").isNotNull())


def strict_load(lines: DataFrame, kind: str) -> DataFrame:
    """Typed rows of all ``kind`` files, or :class:`DeliveryRejected` when
    any data line breaks a rule.

    The check is one distributed scan that stops at the first few bad
    lines; the rows are then returned lazily with the table's columns.
    """
    _prefix, table = schemas.DELIVERY_KINDS[kind]
    parsed = parse_deliveries(lines, kind)
    sample = (parsed.where(F.col("reason").isNotNull())
              .select("file_name", "line_no", "reason").limit(5).collect())
    if sample:
        shown = "; ".join(f"{r.file_name}:{r.line_no} {r.reason}" for r in sample)
        raise DeliveryRejected(f"{kind} delivery rejected: {shown}")
    return parsed.select(*schemas.SCHEMAS[table].fieldNames())


def load_csv_files(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """Strict typed load of the ``kind`` CSV files below ``root`` (for
    example ``root/inbound/sales/*.csv``), the way a bulk ``COPY`` loads a
    file: every line is validated first and one bad line raises
    :class:`DeliveryRejected`; otherwise the typed rows are returned."""
    return strict_load(read_delivery_files(spark, root), kind)


def load_customers_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict typed load of all customer files into dim_customers rows.

    Fields bind by position whatever the header says.  When any data line is
    invalid, the load raises :class:`DeliveryRejected`, which names the first
    rejected lines; ``validate_inbound_lines`` lists all of them.
    """
    return strict_load(open_warehouse(spark, data_dir).inbound, "customers")


def load_products_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict typed load of all product files into dim_products rows (see
    :func:`load_customers_csv` for the failure rule)."""
    return strict_load(open_warehouse(spark, data_dir).inbound, "products")


def load_sales_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict typed load of all sales files into fact_sales rows (see
    :func:`load_customers_csv` for the failure rule)."""
    return strict_load(open_warehouse(spark, data_dir).inbound, "sales")


def late_lines(lines: DataFrame, allowed_days: int = 14) -> DataFrame:
    """Valid sales lines whose order date lies more than ``allowed_days``
    before the UTC date the file arrived."""
    delay = F.datediff(utc_date("received_at"), F.col("order_date")).cast("bigint")
    return (valid_rows(lines, "sales")
            .where(F.col("order_date").isNotNull())
            .select("line_id", "file_name", "line_no", "order_date", delay.alias("delay_days"))
            .where(F.col("delay_days") > allowed_days))


def late_inbound_lines(spark: SparkSession, data_dir: str, allowed_days: int = 14) -> DataFrame:
    """Delivered sales lines whose order date lies far before delivery."""
    return late_lines(open_warehouse(spark, data_dir).inbound, allowed_days)


# Line numbers ranked together; a larger file is ranked in several parts.
LINES_A_PART = 65536


def line_positions(data: DataFrame) -> DataFrame:
    """Add ``pos``, each data line's position (1, 2, ...) in its file's
    sequence of lines ordered by line number, then line id.

    Lines are ranked within parts of the number range, and the lines of a
    file's earlier parts are added, so no task ranks a whole large file.
    """
    parted = data.withColumn("_part", F.floor(F.col("line_no") / LINES_A_PART))
    counts = parted.groupBy("file_name", "_part").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("file_name").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("file_name", "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    rank = F.row_number().over(Window.partitionBy("file_name", "_part").orderBy("line_no", "line_id"))
    return (parted.withColumn("_rank", rank).join(before, ["file_name", "_part"])
            .withColumn("pos", F.col("_before") + F.col("_rank")).drop("_part", "_rank", "_before"))


def resent_files(lines: DataFrame) -> DataFrame:
    """Files whose data lines repeat an earlier file's data lines exactly.

    A file's content is the sequence of its lines from line 2 on, in line
    number order, each without one trailing CR.  Each file gets an
    order-independent 128-bit fingerprint (two sums of 64-bit hashes of
    (position, text)), so no file is ever gathered in one place; files
    sharing a fingerprint point to the earliest of them (by arrival, then
    name), and every such pair is then confirmed line by line with a join
    on (file, position).
    """
    data = line_positions(lines.where(F.col("line_no") != 1)
                          .select("file_name", "line_no", "line_id", content_line(F.col("line")).alias("text")))
    h1 = F.xxhash64(F.col("pos"), F.col("text")).cast("decimal(38,0)")
    h2 = F.xxhash64(F.col("text"), F.col("pos"), F.lit("second")).cast("decimal(38,0)")
    prints = data.groupBy("file_name").agg(F.count(F.lit(1)).alias("data_lines"),
                                           F.sum(h1).alias("_h1"), F.sum(h2).alias("_h2"))
    files = (lines.groupBy("file_name").agg(F.min("received_at").alias("received_at"))
             .join(prints, "file_name", "left")
             .select("file_name", "received_at",
                     F.coalesce("data_lines", F.lit(0)).alias("data_lines"),
                     F.coalesce("_h1", F.lit(0).cast("decimal(38,0)")).alias("_h1"),
                     F.coalesce("_h2", F.lit(0).cast("decimal(38,0)")).alias("_h2")))
    fingerprint = ["data_lines", "_h1", "_h2"]
    first = (files.groupBy(*fingerprint)
             .agg(F.min(F.struct("received_at", "file_name")).alias("_first"))
             .select(*fingerprint, F.col("_first.file_name").alias("original_file")))
    candidates = (files.join(first, fingerprint)
                  .where(F.col("file_name") != F.col("original_file"))
                  .select("file_name", "original_file", "data_lines"))
    # Line-by-line confirmation: lines of each candidate against the lines
    # of its original at the same position.  Only lines of candidate files
    # and of their originals take part.
    cand_lines = data.join(candidates.select("file_name", "original_file"), "file_name")
    originals = candidates.select(F.col("original_file").alias("file_name")).distinct()
    orig_lines = data.join(originals, "file_name", "left_semi").select(
        F.col("file_name").alias("original_file"), "pos", F.col("text").alias("_orig_text"))
    agreeing = (cand_lines.join(orig_lines, ["original_file", "pos"])
                .where(F.col("text") == F.col("_orig_text"))
                .groupBy("file_name").agg(F.count(F.lit(1)).alias("_agree")))
    return (candidates.join(agreeing, "file_name", "left")
            .where(F.coalesce("_agree", F.lit(0)) == F.col("data_lines"))
            .select("file_name", "original_file", "data_lines"))


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered files whose data lines repeat an earlier file's exactly."""
    return resent_files(open_warehouse(spark, data_dir).inbound)


REDELIVERED_FILES_SQL = r"""
WITH c AS (
  SELECT file_name, min(received_at) AS received_at,
         count(*) FILTER (WHERE line_no <> 1) AS data_lines,
         list(CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END
              ORDER BY line_no, line_id) FILTER (WHERE line_no <> 1) AS content
  FROM inbound_lines GROUP BY file_name),
k AS (SELECT file_name, received_at, data_lines, coalesce(content, []) AS content FROM c),
o AS (SELECT content, arg_min(file_name, (received_at, file_name)) AS original_file FROM k GROUP BY content)
SELECT k.file_name, o.original_file, k.data_lines
FROM k JOIN o USING (content) WHERE k.file_name <> o.original_file
"""


def latest_delivered(lines: DataFrame, kind: str) -> DataFrame:
    """The winning delivered row per key of a dimension: valid lines with a
    key, the last by (received_at, file_name, line_no) winning.

    ``max_by`` merges partially on the map side, so a key delivered many
    times still ships one candidate per task.
    """
    _prefix, table = schemas.DELIVERY_KINDS[kind]
    columns = schemas.SCHEMAS[table].fieldNames()
    key = columns[0]
    valid = valid_rows(lines, kind).where(F.col(key).isNotNull())
    order = F.struct("received_at", "file_name", "line_no")
    return (valid.groupBy(key)
            .agg(F.max_by(F.struct(*columns), order).alias("_row"))
            .select("_row.*"))


def merge_dimension(dim: DataFrame, lines: DataFrame, kind: str) -> DataFrame:
    """Dimension rows whose key was not delivered (unchanged, repeats kept)
    plus one row per delivered key with the winning delivered values."""
    _prefix, table = schemas.DELIVERY_KINDS[kind]
    columns = schemas.SCHEMAS[table].fieldNames()
    key = columns[0]
    delivered = latest_delivered(lines, kind)
    kept = dim.join(delivered.select(F.col(key).alias("_dk")), F.col(key) == F.col("_dk"), "left_anti")
    return kept.select(*columns).unionByName(delivered.select(*columns))


def run_dimension_upsert(spark: SparkSession, dim: DataFrame, lines: DataFrame, kind: str,
                         target_dir: str) -> DataFrame:
    """Write the merged dimension and the invalid lines of ``kind`` (with
    their reasons) as a new version under ``target_dir`` and return the
    stored table.

    Each run writes ``<table>/version=<id>`` and ``quarantine/version=<id>``
    in folders of its own and never touches earlier versions; the same
    inputs always give the same table, so rerunning is harmless.
    """
    _prefix, table = schemas.DELIVERY_KINDS[kind]
    version = f"version=v{uuid.uuid4().hex[:12]}"
    merged_path = os.path.join(target_dir, table, version)
    merge_dimension(dim, lines, kind).write.parquet(merged_path)
    (parse_deliveries(lines, kind).where(F.col("reason").isNotNull())
     .select(*LINEAGE, "reason")
     .write.parquet(os.path.join(target_dir, "quarantine", version)))
    return spark.read.schema(schemas.SCHEMAS[table]).parquet(merged_path)


def upsert_customer_deliveries(spark: SparkSession, data_dir: str,
                               target_dir: str | None = None) -> DataFrame:
    """Merge delivered customer rows into the customer dimension; the latest
    delivery of a key wins.  Writes under ``target_dir`` (default: a new
    folder in the shared folder)."""
    wh = open_warehouse(spark, data_dir)
    target = target_dir or fresh_dir(spark, "customers-upsert")
    return run_dimension_upsert(spark, wh.customers, wh.inbound, "customers", target)


def upsert_product_deliveries(spark: SparkSession, data_dir: str,
                              target_dir: str | None = None) -> DataFrame:
    """Merge delivered product rows into the product dimension; the latest
    delivery of a key wins.  Writes under ``target_dir`` (default: a new
    folder in the shared folder)."""
    wh = open_warehouse(spark, data_dir)
    target = target_dir or fresh_dir(spark, "products-upsert")
    return run_dimension_upsert(spark, wh.products, wh.inbound, "products", target)
