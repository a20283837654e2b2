"""Quality rules: a document's own figures, and how often its lines recur.

Boilerplate shows only across documents. Every line is normalised and hashed,
and the documents of a host (here: a source) that hold it are counted. Lines
above the limit are removed, and a document that keeps too few words is
rejected. Copies of one text count once, so that a much-copied article is not
taken for boilerplate: a document is known by a hash of its whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.context import materialize
from shelfwise.llm import flat_text
from shelfwise.llm.documents import unused_name

#: A document with fewer words is rejected.
MIN_WORDS = 10
#: Windows of so many words count as repeated when a text has them twice.
REPEAT_WINDOW = 5
#: Most words in repeated windows, in percent of all words.
MAX_REPEAT_PERCENT = 20
#: A line held by more documents of one host than this is boilerplate.
MAX_LINE_DOCUMENTS = 100
#: A document is rejected if its lines that are no boilerplate hold less than this share of its words.
MIN_WORDS_LEFT = 0.2

SYMBOLS = flat_text.byte_set(b"#*$%&|<>")
SPACES = flat_text.byte_set(flat_text.SPACES)
#: Lines are compared in lower case, with one digit for all.
NORMAL = flat_text.lower_case()
NORMAL[ord("0") : ord("9") + 1] = ord("0")

LINES = "array<struct<line:bigint,n_words:int>>"
FIGURES = f"n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, lines {LINES}"


def _again(owner: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries equal an earlier one of their owner, and which have any
    equal; entries are in order."""
    order = np.lexsort((hashes, owner))
    same = (owner[order][1:] == owner[order][:-1]) & (hashes[order][1:] == hashes[order][:-1])
    later, any_ = np.zeros(len(order), bool), np.zeros(len(order), bool)
    later[order[1:]] = same
    any_[order[1:]] = same
    any_[order[:-1]] |= same
    return later, any_


def line_hashes(part: flat_text.Slice, found: flat_text.Pieces, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hashes of normalised lines, each given by its first word and the one after its last."""
    words = flat_text.RangeHashes(flat_text.byte_hashes(NORMAL[part.data]).of(found.starts, found.ends))
    return words.of(first, last).view(np.int64)


def figures(part: flat_text.Slice) -> list[pa.Array]:
    """The columns of ``FIGURES`` for the texts of a slice."""
    found = flat_text.words(part, SPACES)
    owner, n_words = found.owners(), np.diff(found.bounds)
    exact = flat_text.byte_hashes(part.data)
    is_char = ((part.data & 0xC0) != 0x80) & ~SPACES[part.data]
    n_symbols = flat_text.per_text(SYMBOLS[part.data], part.offsets)

    sequence = flat_text.RangeHashes(exact.of(found.starts, found.ends))
    windows = sequence.windows(REPEAT_WINDOW)
    whole = np.flatnonzero(owner[: len(windows)] == owner[REPEAT_WINDOW - 1 :]) if len(windows) else np.zeros(0, np.int64)
    twice = whole[_again(owner[whole], windows[whole])[1]]
    n_repeat = flat_text.per_text(flat_text.covered(twice, REPEAT_WINDOW, len(owner)), found.bounds)

    rows = flat_text.lines(part)
    first, last = np.searchsorted(found.starts, rows.starts), np.searchsorted(found.starts, rows.ends)
    wordy, line_owner = np.flatnonzero(last > first), rows.owners()
    dup = np.zeros(len(line_owner), bool)
    dup[wordy] = _again(line_owner[wordy], exact.of(rows.starts[wordy], rows.ends[wordy]))[0]

    line = line_hashes(part, found, first[wordy], last[wordy])
    size, line_owner = (last - first)[wordy], line_owner[wordy]
    bounds = np.searchsorted(line_owner, np.arange(len(n_words) + 1))
    lines = pa.StructArray.from_arrays([pa.array(line), pa.array(size, pa.int32())], ["line", "n_words"])
    counts = [n_words, flat_text.per_text(is_char, part.offsets), n_symbols, flat_text.per_text(dup, rows.bounds), n_repeat]
    return [*map(pa.array, counts), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), lines)]


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["row", "doc_id", "host", "text_hash", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "lines"]
    row = TaskContext.get().partitionId() << 40
    for batch in batches:
        for part in flat_text.slices(batch.column(3)):
            keys = [batch.column(k).slice(part.first, part.last - part.first) for k in range(3)]
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(row, row + len(keys[0]))), *keys, *figures(part)], names)
            row += len(keys[0])


def failed_base(n_words: Column, n_repeat_words: Column) -> Column:
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words)


def _judged(docs: DataFrame, host: str, max_line_documents: int, min_words_left: float) -> DataFrame:
    """As ``quality_figures``, with each row's ``host`` and ``text_hash``."""
    text = F.col("text").cast("string")
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col(host).cast("string").alias("host"), F.xxhash64(text).alias("text_hash"), text.alias("text"))
    measured = materialize(texts.mapInArrow(_measure, f"row bigint, doc_id bigint, host string, text_hash bigint, {FIGURES}"), "quality-figures")
    lines = measured.select("host", "text_hash", F.explode(F.array_distinct("lines.line")).alias("line"))
    frequent = (
        lines.distinct()
        .groupBy("host", "line")
        .count()
        .where(F.col("count") > max_line_documents)
        .select("host", "line", F.lit(True).alias("frequent"))
    )
    own = measured.select("row", "host", F.explode("lines").alias("own")).select("row", "host", "own.*")
    removed = (
        own.join(frequent, (own.host.eqNullSafe(frequent.host)) & (own.line == frequent.line), "left_semi")
        .groupBy("row")
        .agg(F.sum("n_words").alias("n_boilerplate_words"), F.collect_set("line").alias("boilerplate_lines"))
    )
    failed = failed_base(F.col("n_words"), F.col("n_repeat_words"))
    boilerplate = F.coalesce("n_boilerplate_words", F.lit(0))
    return measured.drop("lines").join(removed, "row", "left").select(
        "doc_id", "host", "text_hash", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & (F.col("n_words") - boilerplate >= min_words_left * F.col("n_words"))).alias("kept"),
        boilerplate.alias("n_boilerplate_words"),
        "boilerplate_lines",
    )


def quality_figures(
    docs: DataFrame,
    host: str = "source",
    max_line_documents: int = MAX_LINE_DOCUMENTS,
    min_words_left: float = MIN_WORDS_LEFT,
) -> DataFrame:
    """Per document: its figures, ``base_failed``, ``kept``, and the lines above
    the host's limit, as hashes (``boilerplate_lines``, null for none) and their words in all.

    ``docs`` has ``doc_id``, ``text`` and the column named by ``host``; other
    columns are ignored. A null text is an empty one, and has no words, so it
    fails. Documents without a host form one host. Repeated rows are judged each
    for itself and count once for their lines. The texts are read once and never shuffled:
    only line hashes are.
    """
    return _judged(docs, host, max_line_documents, min_words_left).drop("host", "text_hash")


def without_lines(text: str, hashes: list[int]) -> str:
    """A text without the lines that have the given hashes."""
    (part,) = flat_text.slices(pa.array([text]))
    found, rows = flat_text.words(part, SPACES), flat_text.lines(part)
    first, last = np.searchsorted(found.starts, rows.starts), np.searchsorted(found.starts, rows.ends)
    gone = (last > first) & np.isin(line_hashes(part, found, first, last), hashes)
    return "\n".join(line for line, out in zip(text.split("\n"), gone, strict=True) if not out)


def keep_good(docs: DataFrame, host: str = "source", max_line_documents: int = MAX_LINE_DOCUMENTS, min_words_left: float = MIN_WORDS_LEFT) -> DataFrame:
    """The documents that pass every rule, with all their columns, and without
    the lines above their host's limit. Rows that repeat an id, or have none, are judged each for itself."""

    names = docs.columns
    place = names.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *columns, lines = batch.columns
            if lines.null_count < len(lines):
                texts = zip(columns[place].to_pylist(), lines.to_pylist(), strict=True)
                columns[place] = pa.array([without_lines(t, own) if own else t for t, own in texts], columns[place].type)
            yield pa.RecordBatch.from_arrays(columns, names)

    # Rows with the same id, host and text get the same verdict.
    keys = ["doc_id", "host", "text_hash"]
    good = _judged(docs, host, max_line_documents, min_words_left).where("kept").select(*keys, "boilerplate_lines").dropDuplicates(keys).alias("good")
    own = {"doc_id": F.col("docs.doc_id").cast("bigint"), "host": F.col(f"docs.`{host}`").cast("string"), "text_hash": F.xxhash64(F.col("docs.text").cast("string"))}
    same = [F.col(f"good.{key}").eqNullSafe(value) for key, value in own.items()]
    lines = F.col("good.boilerplate_lines").alias(unused_name(docs, "boilerplate_lines"))
    return docs.alias("docs").join(good, reduce(Column.__and__, same)).select(*[F.col(f"docs.`{c}`") for c in names], lines).mapInArrow(run, docs.schema)
