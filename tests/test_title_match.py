"""Usage without a known ISBN finds its book by title. All titles and ISBNs are
made up for the test."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from shelfwise.operators.title_match import USAGE_COLUMNS, closest_books, recover_usage, title_words

BOOKS = [
    ("B2", "The Open Harbour: A History"),
    ("B1", "a history -- the open harbour"),
    ("B3", "Annual Report 2001"),
    ("B4", "Árvíztűrő tükörfúrógép"),
    ("B5", None),
    ("B6", "?!"),
]


def usage_tables(spark, jstor):
    """The usage tables with rows for JSTOR only."""
    out = {}
    for name, columns in USAGE_COLUMNS.items():
        schema = "{} string, {} string, {} bigint".format(*columns)
        out[name] = spark.createDataFrame(jstor if name == "jstor_country" else [], schema)
    return out


def test_unmatched_usage_finds_the_most_similar_title(spark):
    rows = [
        (None, "HISTORY, A: the open harbour", 3),
        (None, "HISTORY, A: the open harbour", 4),
        ("unknown", "HISTORY, A: the open harbour", None),
        ("B3", "The open harbour a history", 100),  # a known ISBN needs no title
        (None, "The open harbour history", 1),  # four of five words
        (None, "The open harbour", 1),  # three of five
        (None, "Annual Report 2002", 1),
        ("unknown", "árvíztűrő TÜKÖRFÚRÓGÉP", None),
        (None, "...", 2),
        (None, "", 2),
        (None, None, 9),
    ]
    found = recover_usage(usage_tables(spark, rows), spark.createDataFrame(BOOKS, "ISBN13 string, title string"))
    assert {tuple(r) for r in found.collect()} == {
        ("jstor_country", "HISTORY, A: the open harbour", 3, 7, "B1", 1.0),
        ("jstor_country", "The open harbour history", 1, 1, "B1", 0.8),
        ("jstor_country", "The open harbour", 1, 1, None, None),
        ("jstor_country", "Annual Report 2002", 1, 1, None, None),
        ("jstor_country", "árvíztűrő TÜKÖRFÚRÓGÉP", 1, None, "B4", 1.0),
        ("jstor_country", "...", 1, 2, None, None),
        ("jstor_country", "", 1, 2, None, None),
    }


def test_no_similar_title_is_missed(spark):
    """Short lists over few words, of which some are very common, against all pairs."""
    draw = random.Random(5)
    words = [f"w{k}" for k in range(14)]

    def title():
        return " ".join(draw.sample(words[:11], draw.randint(1, 11)) + draw.sample(words[11:], draw.randint(0, 3)))

    titles, books = sorted({title() for _ in range(250)}), [(f"{k:03}", title()) for k in range(250)]
    for least in (0.5, 0.8, 1.0):
        expected = {}
        for text in titles:
            own = set(text.split())
            scores = [(-len(own & set(t.split())) / len(own | set(t.split())), isbn) for isbn, t in books]
            if -min(scores)[0] >= least:
                expected[tuple(sorted(own))] = min(scores)[::-1]
        lists = spark.createDataFrame([(t,) for t in titles], "title string").select(title_words("title").alias("words")).distinct()
        found = closest_books(lists, spark.createDataFrame(books, "ISBN13 string, title string").select("ISBN13", title_words(F.col("title")).alias("words")), least)
        assert {tuple(r["words"]): (r["ISBN13"], -r["similarity"]) for r in found.collect()} == expected
