"""Stages that keep or drop documents, on rows that repeat ids and on columns
whose names the stages could use themselves."""

from __future__ import annotations

from collections import Counter

import pytest

from shelfwise.llm import decontamination, ngram_join, quality_rules, source_mix
from shelfwise.llm.documents import one_of_repeated

SCHEMA = "doc_id bigint, text string, source string, boilerplate_lines int, mix_place int, row int"


def frame(spark, rows):
    return spark.createDataFrame([(k, t, s, 1, 2, 3) for k, t, s in rows], SCHEMA)


def ids(docs):
    return sorted((r.doc_id for r in docs.collect()), key=str)


def words(name, n):
    return " ".join(f"{name}{k}" for k in range(n))


def test_boilerplate_is_counted_for_each_row_by_itself(spark):
    notice = words("notice", 17)
    others = [(100 + k, f"{words('efgh'[k], 60)}\n{notice}", "a") for k in range(4)]
    document = (1, f"{notice}\n{words('own', 20)}", "a")
    docs = frame(spark, [*others, document, document, (None, words("free", 20), "a"), (1, "too short", "a")])
    kept = quality_rules.keep_good(docs, max_line_documents=2)
    assert ids(kept) == [1, 1, 100, 101, 102, 103, None]
    assert kept.columns == docs.columns and {r.text for r in kept.where("doc_id = 1").collect()} == {words("own", 20)}


@pytest.mark.parametrize("block_bytes", [1 << 25, 60])
def test_contamination_does_not_depend_on_the_number_of_blocks(spark, block_bytes):
    items = spark.createDataFrame([(k, words(f"item{k}x", 12)) for k in range(5)], "item_id bigint, text string")
    rows = [(1, words("item1x", 12), "a"), (1, "clean", "a"), (None, words("item2x", 12), "a"), (None, "clean", "a"), (4, f"{words('item3x', 12)} {words('item4x', 12)}", "a")]
    found = decontamination.benchmark_matches(frame(spark, rows), items, block_bytes=block_bytes).collect()
    assert sorted((str(r.doc_id), r.n_words, sorted(m.item_id for m in r.matches)) for r in found) == [("1", 1, []), ("1", 12, [1]), ("4", 24, [3, 4]), ("None", 1, []), ("None", 12, [2])]
    clean = decontamination.remove_contaminated(frame(spark, rows), items, block_bytes=block_bytes)
    assert sorted((str(r.doc_id), r.text) for r in clean.collect()) == [("1", "clean"), ("None", "clean")]


def test_one_row_of_repeated_near_duplicates_stays(spark):
    text, other = words("a", 60), words("b", 60)
    rows = [(1, text, "a"), (1, text, "a"), (2, text + " end", "a"), (3, other, "a"), (4, "", "a"), (4, "", "a"), (None, None, "a"), (None, None, "a")]
    assert ids(ngram_join.keep_one_of_each(frame(spark, rows), width=5, percent=80)) == [1, 3, 4, None, None]
    # A row that shares its id with a copy of another document keeps both.
    assert ids(ngram_join.keep_one_of_each(frame(spark, [(1, text, "a"), (2, text, "a"), (2, other, "a")]))) == [1, 2, 2]


def test_a_table_loaded_twice_is_mixed_as_planned(spark):
    rows = [(k, words("w", 5 + k % 7), f"s{k % 3}") for k in range(300)]
    docs = frame(spark, rows + rows)
    planned = Counter()
    for r in source_mix.plan_mix(docs).collect():
        planned[r.doc_id] += len(r.shards)
    mixed = source_mix.mix(docs)
    assert mixed.columns == docs.columns
    assert Counter(r.doc_id for r in mixed.collect()) == +planned


def test_rows_without_repeats_stay_as_they_are(spark):
    docs = frame(spark, [(1, "a", "x"), (1, "a", "x"), (1, "b", "x"), (2, "a", "x"), (None, "a", "x"), (None, "a", "x")])
    assert ids(one_of_repeated(docs, "text")) == [1, 1, 2, None, None]
