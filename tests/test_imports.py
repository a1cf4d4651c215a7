"""Published files read back value for value."""

from __future__ import annotations

import struct

import numpy as np
import pytest
from pyspark.sql import types as T

from tabwright.plans.imports import import_xml_dump
from tabwright.sources.transport import TransportFile, read_layout, to_doubles
from tabwright.sources.xmlrows import read_exact_csv, read_xml_rows, write_exact_csv

TEXTS = ["a", "", " both ends ", "tab\tline\nfeed\r\nand\rreturn", 'q"uo""te', "back\\slash\\", '\\"', "a,b", "&quot; &amp; <b>x</b>/>", "ünï 😀",
         "null", "\\N", '""', "'", "#c", "x=\"1\" y='2'", "  ", "\n", '"', ",", "NaN"]


def escaped(text: str) -> str:
    for character, entity in {"&": "&amp;", "<": "&lt;", '"': "&quot;", "\n": "&#10;", "\r": "&#xD;", "\t": "&#9;"}.items():
        text = text.replace(character, entity)
    return text


def write_dump(path, rows) -> None:
    lines = ["  <row" + "".join(f' {k}="{escaped(v)}"' for k, v in row.items()) + " />" for row in rows]
    path.write_text("\n".join(['<?xml version="1.0" encoding="utf-8"?>', "<rows>", *lines, "</rows>"]), encoding="utf-8", newline="")


def test_dump_keeps_every_character(spark, tmp_path):
    rows = [{"Id": str(i), "Body": text} | ({"Rare": text[::-1]} if i % 5 == 1 else {}) for i, text in enumerate(TEXTS)]
    (tmp_path / "xml").mkdir()
    write_dump(tmp_path / "xml" / "Posts.xml", rows)
    write_dump(tmp_path / "xml" / "Votes.xml", [])
    want = {(int(r["Id"]), r["Body"], r.get("Rare"), None) for r in rows}
    found = read_xml_rows(spark, str(tmp_path / "xml" / "Posts.xml"))
    assert found.columns == ["Body", "Id", "Rare"] and {(int(r.Id), r.Body, r.Rare, None) for r in found.collect()} == want
    tables = import_xml_dump(spark, str(tmp_path / "xml"), str(tmp_path / "csv"))
    assert list(tables) == ["Posts"]
    schema = T.StructType([T.StructField("Id", T.LongType()), T.StructField("Body", T.StringType()), T.StructField("Rare", T.StringType()), T.StructField("New", T.DateType())])
    assert {tuple(r) for r in read_exact_csv(spark, tables["Posts"], schema).collect()} == want
    write_dump(tmp_path / "xml" / "Posts.xml", rows[:2])
    assert import_xml_dump(spark, str(tmp_path / "xml"), str(tmp_path / "csv"))["Posts"].endswith(tables["Posts"])
    assert read_exact_csv(spark, tables["Posts"], schema).count() == len(rows)


def test_csv_splits_into_files(spark, tmp_path):
    write_exact_csv(spark.range(100).selectExpr("id", "'a\n' AS text").coalesce(1), str(tmp_path / "t"), file_rows=30)
    assert len(list((tmp_path / "t").glob("part-*"))) == 4
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("text", T.StringType())])
    assert sorted(r.id for r in read_exact_csv(spark, str(tmp_path / "t"), schema).where("text = 'a\n'").collect()) == list(range(100))


def base_16(value: float) -> bytes:
    """One number to base 16 by plain integers."""
    if value == 0:
        return bytes(8)
    numerator, denominator = abs(value).as_integer_ratio()
    power = 64
    while numerator >= denominator:
        denominator, power = denominator * 16, power + 1
    while numerator * 16 < denominator:
        numerator, power = numerator * 16, power - 1
    fraction, rest = divmod(numerator << 56, denominator)
    assert rest == 0
    return bytes([power | (128 if value < 0 else 0)]) + fraction.to_bytes(7, "big")


def test_numbers_to_base_16():
    rng = np.random.default_rng(1)
    values = [0.0, 1.0, -1.0, 0.1, 1 / 3, 130000.0, 2.0**200, 2.0**-200, float(2**53 - 1)] + list(rng.normal(size=500) * 10.0 ** rng.integers(-20, 20, 500))
    raw = np.frombuffer(b"".join(map(base_16, values)), np.uint8).reshape(-1, 8)
    found, missing = to_doubles(raw)
    assert found.tolist() == values and not missing.any()
    codes = np.frombuffer(b"".join(bytes([c]) + bytes(7) for c in b"._AZ"), np.uint8).reshape(-1, 8)
    assert to_doubles(codes)[1].all()


def card(text: str) -> bytes:
    return text.ljust(80).encode()


def transport(columns, rows) -> bytes:
    """A file with number columns (width 8) and text columns (any width)."""
    names, start = b"", 0
    for i, (name, width) in enumerate(columns):
        names += struct.pack(">hhhh8s40s8shhh2s8shhl52s", 1 if width == 8 else 2, 0, width, i, name.ljust(8).encode(), b"", b"", 0, 0, 0, b"", b"", 0, 0, start, b"")
        start += width
    mark = "HEADER RECORD*******{:<8}HEADER RECORD!!!!!!!{}"
    fill = lambda raw: raw + b" " * (-len(raw) % 80)
    return (card(mark.format("LIBRARY", "0" * 30)) + card("SAS") * 2 + card(mark.format("MEMBER", "0" * 30)) + card(mark.format("DSCRPTR", "0" * 30)) + card("SAS") * 2
            + card(mark.format("NAMESTR", f"000000{len(columns):04}")) + fill(names) + card(mark.format("OBS", "0" * 30)) + fill(b"".join(rows)))


@pytest.mark.parametrize("count", [0, 1, 4, 5, 1000])
def test_transport_file(spark, tmp_path, count):
    columns = [("NUM", 8), ("WORD", 5), ("NEXT", 8)]
    data = [(i / 7, f"w{i}"[:5] if i % 3 else None, None if i % 4 else -float(i)) for i in range(count)]
    missing = b"C" + bytes(7)
    raw = [base_16(a) + (b or "").ljust(5).encode() + (missing if c is None else base_16(c)) for a, b, c in data]
    path = tmp_path / "t.xpt"
    path.write_bytes(transport(columns, raw))
    spark.dataSource.register(TransportFile)
    found = spark.read.format("xport").option("splitBytes", 2100).load(str(path))
    assert found.dtypes == [("NUM", "double"), ("WORD", "string"), ("NEXT", "double")]
    assert sorted(map(tuple, found.collect()), key=lambda r: r[0]) == data
    assert found.rdd.getNumPartitions() == max(1, -(-(read_layout(str(path)).rows) // 100))
    path.write_bytes(b"something else")
    with pytest.raises(ValueError):
        read_layout(str(path))
