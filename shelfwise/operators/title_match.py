"""Finding a book by its title, where usage names no ISBN of the catalogue.

Two titles are as similar as their words: shared words divided by all distinct
words of both. Comparing every title with every book is out of the question, so
titles meet books only over their rarest words. Of two word lists that are
similar enough, sorted from rare to common, the first few words already share
one; how few follows from the list's length and the least similarity. No match
is lost this way, and common words bring no titles together.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.context import materialize

SIMILARITY = 0.8

# Columns of the usage tables: ISBN, title, and the figure that counts usage.
USAGE_COLUMNS = {
    "jstor_country": ("eISBN", "Book_Title", "Total_Item_Requests"),
    "google_books_sales": ("Primary_ISBN", "Title", "Qty"),
    "irus_oapen": ("ISBN", "book_title", "total_item_requests"),
    "muse_report": ("isbn", "title", "usage"),
}


def title_words(title: Column | str) -> Column:
    """The distinct runs of letters and digits in a title, lower-cased and sorted."""
    runs = F.regexp_extract_all(title, F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))
    return F.array_sort(F.array_distinct(F.transform(runs, F.lower)))


def _at_least(value: Column) -> Column:
    """The least whole number not below ``value``, rounding errors aside."""
    return F.ceil(value - 1e-9).cast("int")


def _rarest_words(lists: DataFrame, counts: DataFrame, similarity: float) -> DataFrame:
    """Per word list (``words``) and word that a similar list may share first:
    ``word``, its place ``at`` from rare to common, and the list's ``length``."""
    counted = lists.select("words", F.explode("words").alias("word")).join(counts, "word", "left")
    rank = F.struct(F.coalesce("n_books", F.lit(0)).alias("n_books"), "word")
    ranked = counted.groupBy("words").agg(F.array_sort(F.collect_list(rank)).alias("ranked"))
    length = F.size("words")
    first = F.slice("ranked", F.lit(1), length - _at_least(length * similarity) + 1)
    return ranked.select("words", length.alias("length"), F.posexplode(first).alias("at", "w")).select("words", "length", "at", "w.word")


def closest_books(lists: DataFrame, books: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Per word list (``words``, distinct) with a book at least so similar: the ``ISBN13``
    of the most similar one, the smallest among equals, and the ``similarity``.

    ``books`` has ``ISBN13`` and ``words``; books with equal words are compared once."""
    books = materialize(books.where(F.size("words") > 0).groupBy("words").agg(F.min("ISBN13").alias("ISBN13")), "book-titles")
    counts = materialize(books.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("n_books")), "title-words")
    book = _rarest_words(books, counts, similarity).join(books, "words").select(
        "word", "length", "ISBN13", F.col("words").alias("book_words"), F.col("at").alias("book_at")
    )
    # A title meets only books of a length that can be similar enough.
    title = _rarest_words(lists, counts, similarity).withColumnRenamed("length", "title_length").withColumn(
        "length", F.explode(F.sequence(_at_least(F.col("title_length") * similarity), F.floor(F.col("title_length") / similarity + 1e-9).cast("int")))
    )
    # Up to their first common word the lists share nothing, which limits what they can share.
    can_share = F.least(F.col("title_length") - F.col("at"), F.col("length") - F.col("book_at"))
    must_share = _at_least((F.col("title_length") + F.col("length")) * (similarity / (1 + similarity)))
    shared = F.size(F.array_intersect("words", "book_words"))
    pairs = title.join(book, ["word", "length"]).where(can_share >= must_share).select(
        "words", "ISBN13", (shared / (F.col("title_length") + F.col("length") - shared)).alias("similarity")
    )
    best = pairs.where(F.col("similarity") >= similarity).groupBy("words").agg(F.min(F.struct((-F.col("similarity")).alias("order"), "ISBN13")).alias("best"))
    return best.select("words", "best.ISBN13", (-F.col("best.order")).alias("similarity"))


def unmatched_titles(tables: Mapping[str, DataFrame], isbns: DataFrame) -> DataFrame:
    """Per ``partner`` and ``title`` of usage rows whose ISBN is missing or not among
    ``isbns`` (column ``ISBN13``): ``n_rows`` and the sum of their figures, ``value``."""
    parts = [
        tables[name].where(F.col(title).isNotNull()).groupBy(F.lit(name).alias("partner"), F.col(title).alias("title"), F.col(isbn).alias("ISBN13"))
        .agg(F.count("*").alias("n_rows"), F.sum(value).cast("bigint").alias("value"))
        for name, (isbn, title, value) in USAGE_COLUMNS.items()
    ]
    rows = reduce(DataFrame.unionByName, parts).join(isbns, "ISBN13", "left_anti")
    return rows.groupBy("partner", "title").agg(F.sum("n_rows").alias("n_rows"), F.sum("value").alias("value"))


def recover_usage(tables: Mapping[str, DataFrame], books: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The unmatched titles (see :func:`unmatched_titles`) with the ``ISBN13`` of the book
    whose title is most similar, and the ``similarity``; both null where no book is similar enough.

    ``books`` has one row per ``ISBN13`` with its ``title``."""
    books = materialize(books.select("ISBN13", title_words("title").alias("words")), "books")
    usage = materialize(unmatched_titles(tables, books.select("ISBN13")).withColumn("words", title_words("title")), "unmatched-usage")
    found = closest_books(usage.select("words").where(F.size("words") > 0).distinct(), books, similarity)
    return usage.join(found, "words", "left").select("partner", "title", "n_rows", "value", "ISBN13", "similarity")
