"""Delivery parsing, strict loads, late lines, resent files and upserts,
checked against a plain-Python parser of the same rules."""

from __future__ import annotations

import datetime as dt
import os
import re
import tempfile

import pytest

from tillstar import schemas
from tillstar.plans import deliveries
from tillstar.sources.deliveries import DeliveryRejected, line_problems, parse_deliveries
from conftest import assert_same_rows, duck_rows, write_tables

_RANGES = {"bigint": 2 ** 63, "int": 2 ** 31, "smallint": 2 ** 15}


def _type_of(data_type) -> str:
    return schemas.type_name(data_type)


def plain_split(line: str):
    """Fields of a line by the delivery rules, or None when malformed."""
    body = line[:-1] if line.endswith("\r") else line
    if body == "":
        return None
    fields, i, n = [], 0, len(body)
    while True:
        if i < n and body[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if body[j] == '"':
                    if j + 1 < n and body[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    j += 1
                    break
                buf.append(body[j])
                j += 1
            fields.append("".join(buf))
            if j == n:
                return fields
            if body[j] != ",":
                return None
            i = j + 1
        else:
            j = body.find(",", i)
            segment = body[i:] if j < 0 else body[i:j]
            if '"' in segment:
                return None
            fields.append(segment if segment != "" else None)
            if j < 0:
                return fields
            i = j + 1


def plain_parse(line: str, schema):
    """Typed values of a valid line, or None when a rule is broken."""
    fields = plain_split(line)
    if fields is None or len(fields) != len(schema.fields):
        return None
    out = []
    for value, field in zip(fields, schema.fields):
        kind = _type_of(field.dataType)
        if value is None:
            out.append(None)
        elif kind in _RANGES:
            if not re.fullmatch(r"-?[0-9]+", value) or not -_RANGES[kind] <= int(value) < _RANGES[kind]:
                return None
            out.append(int(value))
        elif kind == "date":
            if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", value):
                return None
            try:
                out.append(dt.date.fromisoformat(value))
            except ValueError:
                return None
        else:
            if len(value) > 50:
                return None
            out.append(value)
    return tuple(out)


def _inbound(data_dir):
    return duck_rows("SELECT line_id, file_name, line_no, received_at, line FROM inbound_lines", data_dir)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_validation_matches_plain_parser(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    expected_bad = set()
    for line_id, file_name, line_no, _received, line in _inbound(data_dir):
        if line_no == 1:
            continue
        for kind, (prefix, table) in schemas.DELIVERY_KINDS.items():
            if file_name.startswith(prefix) and plain_parse(line, schemas.SCHEMAS[table]) is None:
                expected_bad.add(line_id)
    got = {r.line_id for r in deliveries.validate_inbound_lines(spark, data_dir).collect()}
    assert got == expected_bad
    assert expected_bad, "the sample deliveries contain invalid lines"


@pytest.mark.parametrize("kind", list(schemas.DELIVERY_KINDS))
def test_parsed_values_match_plain_parser(spark, data_root, kind):
    data_dir = os.path.join(data_root, "sf0.01")
    prefix, table = schemas.DELIVERY_KINDS[kind]
    schema = schemas.SCHEMAS[table]
    expected = {}
    for line_id, file_name, line_no, _received, line in _inbound(data_dir):
        if file_name.startswith(prefix) and line_no != 1:
            parsed = plain_parse(line, schema)
            if parsed is not None:
                expected[line_id] = parsed
    lines = spark.read.parquet(os.path.join(data_dir, "inbound_lines.parquet"))
    got = {r.line_id: tuple(r[f.name] for f in schema.fields)
           for r in parse_deliveries(lines, kind).where("reason IS NULL").collect()}
    assert got == expected


# Invented delivery lines for the tests below (not real customer data).
CLEAN_LINES = [
    (1, "inbound/sales/2024-10-01_000.csv", 1, "ORDER,PRODUCT,CUSTOMER,a,b,c,d,e,f\r"),
    (2, "inbound/sales/2024-10-01_000.csv", 2, "SO1,10,20,2024-09-30,2024-10-02,2024-10-12,100,2,50\r"),
    (3, "inbound/sales/2024-10-01_000.csv", 3, '"SO,2",10,,2024-06-01,,,"7",1,7\r'),
    (4, "inbound/customers_202410_000.csv", 1, "whatever header"),
    (5, "inbound/customers_202410_000.csv", 2, '5,105,CN5,"O\'Neil ""Jr""",Ann,,Single,Female,1990-02-28,2024-10-01'),
    (6, "inbound/customers_202411_000.csv", 1, "h"),
    (7, "inbound/customers_202411_000.csv", 2, '5,105,CN5,Ann,Lee,Spain,Single,Female,1990-02-28,2024-10-01'),
    (8, "inbound/customers_202411_000.csv", 3, '6,106,CN6,"",Moe,n/a,,,,'),
]


def _lines_table(spark, rows, day=dt.datetime(2024, 10, 1, 12, 0)):
    out = []
    for line_id, file_name, line_no, text in rows:
        month = 10 if "202410" in file_name or "2024-10" in file_name else 11
        out.append((line_id, file_name, line_no, day.replace(month=month), text))
    return write_tables(spark, {schemas.INBOUND: out})


def test_strict_load_accepts_clean_files(spark):
    folder = _lines_table(spark, CLEAN_LINES)
    sales = deliveries.load_sales_csv(spark, folder).orderBy("order_number").collect()
    assert [tuple(r) for r in sales] == [
        ("SO,2", 10, None, dt.date(2024, 6, 1), None, None, 7, 1, 7),
        ("SO1", 10, 20, dt.date(2024, 9, 30), dt.date(2024, 10, 2), dt.date(2024, 10, 12), 100, 2, 50),
    ]
    customers = deliveries.load_customers_csv(spark, folder).orderBy("customer_key", "last_name").collect()
    assert customers[0]["first_name"] == "O'Neil \"Jr\""
    assert customers[0]["country"] is None
    assert customers[-1]["first_name"] == ""  # "" is an empty string, not NULL


def test_strict_load_rejects_any_bad_line(spark):
    bad = CLEAN_LINES + [(9, "inbound/sales/2024-10-01_000.csv", 4, "SO3,10,20,2024-11-31,,,1,1,1")]
    folder = _lines_table(spark, bad)
    with pytest.raises(DeliveryRejected):
        deliveries.load_sales_csv(spark, folder)
    lines = spark.read.parquet(os.path.join(folder, "inbound_lines.parquet"))
    with pytest.raises(DeliveryRejected):
        deliveries.strict_load(lines, "sales")
    problems = line_problems(lines).where("reason IS NOT NULL").collect()
    assert [(p.line_id, p.kind) for p in problems] == [(9, "sales")]
    assert "order_date" in problems[0].reason


def test_late_lines_use_utc_delivery_date(spark):
    folder = _lines_table(spark, CLEAN_LINES)
    late = deliveries.late_inbound_lines(spark, folder, allowed_days=14).collect()
    # delivered 2024-10-01; SO1 is one day old, "SO,2" is 122 days old
    assert [(r.line_id, r.delay_days) for r in late] == [(3, 122)]


def test_resent_files_match_sql(spark, data_root):
    for folder in ("sf0.01", "odd"):
        data_dir = os.path.join(data_root, folder)
        assert_same_rows(deliveries.redelivered_files(spark, data_dir),
                         deliveries.REDELIVERED_FILES_SQL, data_dir)


def test_upsert_latest_delivery_wins(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    target = tempfile.mkdtemp(prefix="tillstar-upsert-")
    got = deliveries.upsert_customer_deliveries(spark, data_dir, target)
    schema = schemas.CUSTOMERS_SCHEMA
    latest = {}
    for line_id, file_name, line_no, received, line in sorted(
            _inbound(data_dir), key=lambda r: (r[3], r[1], r[2])):
        if file_name.startswith("inbound/customers_") and line_no != 1:
            parsed = plain_parse(line, schema)
            if parsed is not None and parsed[0] is not None:
                latest[parsed[0]] = parsed
    dim = duck_rows("SELECT * FROM dim_customers", data_dir)
    expected = [tuple(r) for r in dim if r[0] not in latest] + list(latest.values())
    rows = [tuple(r) for r in got.collect()]
    assert sorted(rows, key=repr) == sorted(expected, key=repr)
    # Running again on the same target gives the same table.
    again = [tuple(r) for r in deliveries.upsert_customer_deliveries(spark, data_dir, target).collect()]
    assert sorted(again, key=repr) == sorted(expected, key=repr)
    quarantined = spark.read.parquet(os.path.join(target, "quarantine")).select("line_id").distinct().count()
    assert quarantined == sum(1 for r in _inbound(data_dir)
                              if r[1].startswith("inbound/customers_") and r[2] != 1
                              and plain_parse(r[4], schema) is None)


def _csv_field(value) -> str:
    """One field as a delivery writes it: NULL empty, text quoted when it
    holds a comma or a quote (and always when empty), dates ISO."""
    if value is None:
        return ""
    text = value.isoformat() if isinstance(value, dt.date) else str(value)
    if text == "" or "," in text or '"' in text:
        return '"' + text.replace('"', '""') + '"'
    return text


@pytest.mark.parametrize("kind", ["customers", "products", "sales"])
def test_csv_round_trip_is_exact(spark, data_root, kind):
    """Tables written out as delivery lines and loaded back are unchanged."""
    data_dir = os.path.join(data_root, "odd")
    prefix, table = schemas.DELIVERY_KINDS[kind]
    source = [tuple(r) for r in duck_rows(f"SELECT * FROM {table}", data_dir)]
    name = prefix + "000.csv" if not prefix.endswith("/") else prefix + "2024-10-01_000.csv"
    stamp = dt.datetime(2024, 10, 1, 12, 0)
    lines = [(1, name, 1, stamp, ",".join(f.name.upper() for f in schemas.SCHEMAS[table].fields))]
    lines += [(i + 2, name, i + 2, stamp, ",".join(_csv_field(v) for v in row) + "\r")
              for i, row in enumerate(source)]
    folder = write_tables(spark, {schemas.INBOUND: lines})
    loaded = [tuple(r) for r in deliveries.strict_load(
        spark.read.parquet(os.path.join(folder, "inbound_lines.parquet")), kind).collect()]
    assert sorted(loaded, key=repr) == sorted(source, key=repr)


def test_product_upsert_latest_delivery_wins(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    got = deliveries.upsert_product_deliveries(spark, data_dir, tempfile.mkdtemp(prefix="tillstar-upsert-"))
    schema = schemas.PRODUCTS_SCHEMA
    latest = {}
    for _line_id, file_name, line_no, _received, line in sorted(
            _inbound(data_dir), key=lambda r: (r[3], r[1], r[2])):
        if file_name.startswith("inbound/products_") and line_no != 1:
            parsed = plain_parse(line, schema)
            if parsed is not None and parsed[0] is not None:
                latest[parsed[0]] = parsed
    assert latest, "the sample deliveries change some products"
    dim = duck_rows("SELECT * FROM dim_products", data_dir)
    expected = [tuple(r) for r in dim if r[0] not in latest] + list(latest.values())
    assert sorted((tuple(r) for r in got.collect()), key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("allowed_days", [14, 60])
def test_late_lines_match_plain_computation(spark, data_root, allowed_days):
    data_dir = os.path.join(data_root, "sf0.01")
    expected = set()
    for line_id, file_name, line_no, received, line in _inbound(data_dir):
        if not file_name.startswith("inbound/sales/") or line_no == 1:
            continue
        parsed = plain_parse(line, schemas.SALES_SCHEMA)
        if parsed is None or parsed[3] is None:
            continue
        delay = (received.astimezone(dt.timezone.utc).date() - parsed[3]).days
        if delay > allowed_days:
            expected.add((line_id, file_name, line_no, parsed[3], delay))
    got = {tuple(r) for r in deliveries.late_inbound_lines(spark, data_dir, allowed_days).collect()}
    assert got == expected and expected


def test_csv_files_round_trip_with_split_files(spark, data_root):
    """Tables written as CSV files (CRLF ends, a header) and loaded back
    from disk are unchanged, even when every file is read in many splits."""
    data_dir = os.path.join(data_root, "odd")
    root = tempfile.mkdtemp(prefix="tillstar-csv-")
    expected = {}
    for kind, (prefix, table) in schemas.DELIVERY_KINDS.items():
        rows = [tuple(r) for r in duck_rows(f"SELECT * FROM {table}", data_dir)]
        name = prefix + ("2024-10-01_000.csv" if prefix.endswith("/") else "202410_000.csv")
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", newline="", encoding="utf-8") as out:
            out.write(",".join(f.name for f in schemas.SCHEMAS[table].fields) + "\r\n")
            for row in rows:
                out.write(",".join(_csv_field(v) for v in row) + "\r\n")
        expected[kind] = (name, rows)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        lines = deliveries.read_delivery_files(spark, root)
        for kind, (name, rows) in expected.items():
            numbers = sorted(r.line_no for r in lines.where(lines.file_name == name).collect())
            assert numbers == list(range(1, len(rows) + 2))
            loaded = [tuple(r) for r in deliveries.load_csv_files(spark, root, kind).collect()]
            assert sorted(loaded, key=repr) == sorted(rows, key=repr)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_resent_files_compare_line_sequences(spark):
    # Invented files: B repeats A's data lines under other line numbers (a
    # gap at line 3), C differs in one line, D repeats A with CRLF ends.
    stamp = dt.datetime(2024, 10, 1, 8, 0)
    rows = []
    for i, (name, no, text, day) in enumerate([
            ("inbound/sales/a.csv", 1, "h", 1), ("inbound/sales/a.csv", 2, "x", 1),
            ("inbound/sales/a.csv", 3, "y", 1), ("inbound/sales/a.csv", 4, "z", 1),
            ("inbound/sales/b.csv", 1, "H", 2), ("inbound/sales/b.csv", 2, "x", 2),
            ("inbound/sales/b.csv", 4, "y", 2), ("inbound/sales/b.csv", 5, "z", 2),
            ("inbound/sales/c.csv", 1, "h", 3), ("inbound/sales/c.csv", 2, "x", 3),
            ("inbound/sales/c.csv", 3, "y", 3), ("inbound/sales/c.csv", 4, "q", 3),
            ("inbound/sales/d.csv", 1, "h", 4), ("inbound/sales/d.csv", 2, "x\r", 4),
            ("inbound/sales/d.csv", 3, "y\r", 4), ("inbound/sales/d.csv", 4, "z\r", 4)]):
        rows.append((i, name, no, stamp + dt.timedelta(days=day), text))
    folder = write_tables(spark, {schemas.INBOUND: rows})
    got = sorted(tuple(r) for r in deliveries.redelivered_files(spark, folder).collect())
    assert got == [("inbound/sales/b.csv", "inbound/sales/a.csv", 3),
                   ("inbound/sales/d.csv", "inbound/sales/a.csv", 3)]
    assert_same_rows(deliveries.redelivered_files(spark, folder), deliveries.REDELIVERED_FILES_SQL, folder)


def test_very_long_lines_are_invalid_not_fatal(spark):
    # Invented lines with one huge quoted field and with very many commas.
    long = [(1, "inbound/sales/a.csv", 2, 'SO1,1,1,2024-01-01,,,1,1,"' + 'x""' * 70_000 + '"'),
            (2, "inbound/sales/a.csv", 3, "," * 50_000)]
    found = deliveries.validate_inbound_lines(spark, _lines_table(spark, long)).collect()
    assert {r.line_id for r in found} == {1, 2}


def test_resent_file_is_found_whatever_its_line_numbers(spark):
    # Invented lines; the first file repeats a number and leaves one out.
    rows = [(i + 10 * k, name, n, f"SO{i}") for k, (name, numbers) in enumerate(
        [("inbound/sales/a.csv", (2, 2, 4)), ("inbound/sales/b.csv", (2, 3, 4)), ("inbound/sales/c.csv", (2, 70000, 140000))])
        for i, n in enumerate(numbers)]
    found = deliveries.redelivered_files(spark, _lines_table(spark, rows)).collect()
    assert sorted(r.file_name for r in found) == ["inbound/sales/b.csv", "inbound/sales/c.csv"]
    assert {r.original_file for r in found} == {"inbound/sales/a.csv"}
