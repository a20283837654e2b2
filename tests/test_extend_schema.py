"""Growing the book table's declared schema with partner fields."""

from __future__ import annotations

import pytest
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from shelfwise.operators.product import extend_schema

MONTH = StructType([StructField("month", StringType())])
BASE = StructType([
    StructField("ISBN13", StringType()),
    StructField("months", ArrayType(MONTH)),
    StructField("title", StringType()),
])


def test_top_level_and_replacement():
    grown = extend_schema(BASE, StructField("work_id", StringType()))
    assert grown.fieldNames() == ["ISBN13", "months", "title", "work_id"]
    again = extend_schema(grown, StructField("work_id", LongType()))
    assert again["work_id"].dataType == LongType() and len(again.fields) == 4


def test_inside_a_list_of_structs():
    partner = StructField("jstor_country", StructType([StructField("requests", LongType())]))
    grown = extend_schema(BASE, partner, "months")
    assert grown["months"].dataType.elementType.fieldNames() == ["month", "jstor_country"]
    deeper = extend_schema(grown, StructField("n", LongType()), "months.jstor_country")
    assert deeper["months"].dataType.elementType["jstor_country"].dataType.fieldNames() == ["requests", "n"]
    assert BASE["months"].dataType.elementType.fieldNames() == ["month"]


def test_missing_or_flat_parent():
    with pytest.raises(KeyError):
        extend_schema(BASE, StructField("x", LongType()), "metrics")
    with pytest.raises(TypeError):
        extend_schema(BASE, StructField("x", LongType()), "title")
