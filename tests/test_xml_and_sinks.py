"""ONIX XML reading with a template and rejects, record sinks, and grouping
report files into releases, on small files written by the tests (made-up
products, one malformed)."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql.types import StructType

from shelfwise.sources import onix_xml, sinks

# Made-up products; the third is malformed and shares its reference with the fourth.
FEED = """<ONIXMessage>
<Product><RecordReference>r1</RecordReference><ISBN13>9780000000001</ISBN13><Unknown>x</Unknown>
  <Contributors><PersonName>Ann Lee</PersonName></Contributors></Product>
<Product><RecordReference>r2</RecordReference><ISBN13>9780000000002</ISBN13>
  <Contributors><PersonName>Bo</PersonName></Contributors><Contributors><PersonName>Cy</PersonName></Contributors></Product>
<Product><RecordReference>r3</RecordReference><ISBN13>97800&00000003</ISBN13></Product>
<Product><RecordReference>r3</RecordReference><ISBN13>9780000000004</ISBN13></Product>
</ONIXMessage>
"""

TEMPLATE = "RecordReference string, ISBN13 string, Contributors array<struct<PersonName:string>>"


def test_read_onix_keeps_template_fields_and_rejects_by_reference(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "onix")
    os.makedirs(folder)
    with open(os.path.join(folder, "feed.xml"), "w") as f:
        f.write(FEED)
    from pyspark.sql.types import _parse_datatype_string

    products = onix_xml.read_onix(spark, folder, _parse_datatype_string(TEMPLATE))
    split = onix_xml.split_invalid_products(products)
    ok = {r.RecordReference: r for r in split.accepted.collect()}
    assert set(ok) == {"r1", "r2"}
    assert [c.PersonName for c in ok["r1"].Contributors] == ["Ann Lee"]
    assert [c.PersonName for c in ok["r2"].Contributors] == ["Bo", "Cy"]
    assert "Unknown" not in split.accepted.columns
    assert split.rejected.count() == 2


PRODUCT_SCHEMA = """<xs:schema xmlns:xs="http://www.w3.org/2001/XMLSchema"><xs:element name="Product"><xs:complexType><xs:sequence>
<xs:element name="RecordReference" type="xs:string"/>
<xs:element name="ISBN13"><xs:simpleType><xs:restriction base="xs:string"><xs:pattern value="[0-9]{13}"/></xs:restriction></xs:simpleType></xs:element>
</xs:sequence></xs:complexType></xs:element></xs:schema>"""


def test_products_that_break_the_schema_go_with_all_that_share_their_reference(spark, scratch_dir):
    feed, xsd = os.path.join(scratch_dir, "feed.xml"), os.path.join(scratch_dir, "product.xsd")
    products = [("r1", "9780000000001"), ("r2", "978-0000000002"), ("r2", "9780000000003")]
    with open(feed, "w") as f:
        f.write("<ONIXMessage>" + "\n".join(f"<Product><RecordReference>{r}</RecordReference><ISBN13>{i}</ISBN13></Product>" for r, i in products) + "</ONIXMessage>")
    with open(xsd, "w") as f:
        f.write(PRODUCT_SCHEMA)
    template = StructType.fromDDL("RecordReference string, ISBN13 string")
    split = onix_xml.split_invalid_products(onix_xml.read_onix(spark, feed, template, xsd=xsd))
    assert [r.ISBN13 for r in split.accepted.collect()] == ["9780000000001"]
    assert split.rejected.count() == 2


@pytest.mark.parametrize("fmt", sinks.FORMATS)
def test_record_sinks_round_trip(spark, scratch_dir, fmt):
    df = spark.createDataFrame(
        [("9780000000001", "A, \"quoted\" <title>", dt.date(2021, 1, 31), 3, ["x", "y"]),
         ("9780000000002", None, None, None, [])],
        "isbn string, title string, month date, n bigint, tags array<string>")
    path = os.path.join(scratch_dir, fmt)
    sinks.write_records(df, path, fmt, row_tag="book", root_tag="books")
    back = sinks.read_records(spark, path, fmt, df.schema, row_tag="book")
    got = {r.isbn: r for r in back.collect()}
    assert got["9780000000001"].title == "A, \"quoted\" <title>"
    assert got["9780000000001"].tags == ["x", "y"] and got["9780000000001"].n == 3
    assert got["9780000000002"].title is None
    if fmt == "jsonl.gz":
        assert any(name.endswith(".gz") for name in os.listdir(path))


def test_unknown_record_format(spark, scratch_dir):
    with pytest.raises(ValueError):
        sinks.write_records(spark.range(1), os.path.join(scratch_dir, "x"), "csv")
