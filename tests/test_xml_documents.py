"""XML documents are read in splits, whatever their lines look like. All documents are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from techtrends.sources.xml_dump import document_rows, read_xml_document


@pytest.fixture
def split_bytes(spark):
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    yield lambda n: spark.conf.set("spark.sql.files.maxPartitionBytes", str(n))
    spark.conf.set("spark.sql.files.maxPartitionBytes", previous)


@pytest.mark.parametrize("size", [61, 256, 1000, 4096])
def test_every_element_is_read_once_from_any_split(spark, scratch, split_bytes, size):
    rows = [f'<row Id="{i}"{" " * (i % 7)} Body="é a > b /> &lt;row Id=&quot;x&quot;{"y" * (i % 50)}"{"/>" if i % 3 else "></row>"}' for i in range(400)]
    with open(f"{scratch}/posts.xml", "w") as file:
        file.write('<?xml version="1.0"?>\n<rows>\n' + "".join(r + ("\n  " if i % 5 else "") for i, r in enumerate(rows)) + "</rows>\n")
    split_bytes(size)
    got = document_rows(spark, f"{scratch}/posts.xml")
    assert got.rdd.getNumPartitions() > 2 and sorted(r.value for r in got.collect()) == sorted(rows)


def test_a_cut_off_element_costs_only_itself(spark, scratch):
    with open(f"{scratch}/posts.xml", "w") as file:
        file.write('<posts><row Id="1" A="x"/><row Id="2" A="cut o\n<row Id="3"\n A="two\nlines" /><row Id="4" A="y">text\n<b B="1"/></row><row Id="5"</posts>')
    got = read_xml_document(spark, f"{scratch}/posts.xml").orderBy("Id").collect()
    assert [(r.Id, r.A) for r in got] == [(1, "x"), (3, "two lines"), (4, "y")]


def test_types_are_inferred_from_all_values(spark, scratch):
    with open(f"{scratch}/a.xml", "w") as file:
        file.write("""<t><row n="1" d="1" b="true" s="1" at="2016-01-02T03:04:05.6" q='a ="b" c' /><row n="-2" d="2.5e1" b="false" s="x" none="" /></t>""")
    df = read_xml_document(spark, f"{scratch}/a.xml")
    assert dict(df.dtypes) == {"n": "bigint", "d": "double", "b": "boolean", "s": "string", "at": "timestamp", "q": "string", "none": "string"}
    first = df.where("n = 1").first()
    assert (first.d, first.b, first.s, first.at, first.q) == (1.0, True, "1", dt.datetime(2016, 1, 2, 3, 4, 5, 600000), 'a ="b" c')


def test_a_schema_reaches_child_elements_and_other_tags(spark, scratch):
    with open(f"{scratch}/a.xml", "w") as file:
        file.write('<all><item id="7"><name>a&amp;b</name></item>\n<items/><item id="8"/></all>')
    got = read_xml_document(spark, f"{scratch}/a.xml", "item", "id long, name string").collect()
    assert sorted((r.id, r.name) for r in got) == [(7, "a&b"), (8, None)]
    with open(f"{scratch}/none.xml", "w") as file:
        file.write("<all></all>")
    assert read_xml_document(spark, f"{scratch}/none.xml").count() == 0
