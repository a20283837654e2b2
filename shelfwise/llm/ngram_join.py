"""Join documents whose word n-grams overlap, and group what hangs together.

Two documents link when their sets of word n-grams are alike enough (Jaccard).
Equal sets are merged first and count once. Then, from cheap to dear:

1. A document most of whose n-grams occur nowhere else can have no link. A
   fixed share of the n-grams, the same for all, shows that for most documents.
2. What is left sorts its n-grams from rare to common. Linked documents share
   one of the first few (prefix filter), and so fall into one family.
3. Within a family, a T-occurrence search finds the links: lists of documents by
   n-gram are merged where they are short, and the candidates are looked up in
   the long ones by binary search (DivideSkip).

Links that join what is joined already are not looked for, and no pairs are
written out: a family of many near copies costs about one search per document
outside its main group.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log2

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.context import materialize
from shelfwise.llm import flat_text
from shelfwise.llm.documents import one_of_repeated
from shelfwise.llm.key_passes import Answers, KeyPasses, chunk_texts, text_chunks
from shelfwise.operators.components import connected_components

WORDS = 4
#: Least similarity, in percent.
PERCENT = 85
#: The n-grams with hashes below this share of all tell unlike documents apart.
SHARE = 0.25
#: A family with more documents, or more bytes of n-grams, is searched in parts.
PART_DOCUMENTS = 20_000
PART_BYTES = 64 << 20
#: Weighs merging against probing; a larger one merges more lists.
MERGE_WEIGHT = 0.02

SPACES = flat_text.byte_set(flat_text.SPACES)
LOWER = flat_text.lower_case()
_U = np.uint64


def shingle_sets(row: dict, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of a chunk of texts: the distinct n-grams, text by text, how many each
    text has, and one number for each text's whole set."""
    data, offsets = chunk_texts(row)
    part = flat_text.Slice(0, len(offsets) - 1, data, offsets)
    found = flat_text.words(part, SPACES)
    words = flat_text.RangeHashes(flat_text.byte_hashes(LOWER[data]).of(found.starts, found.ends))
    count = np.diff(found.bounds)
    grams = np.where(count >= width, count - width + 1, np.minimum(count, 1))
    owner = np.repeat(np.arange(len(count)), grams)
    start = np.repeat(found.bounds[:-1] - np.cumsum(grams) + grams, grams) + np.arange(grams.sum())
    keys = words.of(start, np.minimum(start + width, found.bounds[1:][owner])) & ~_U(1)
    order = np.lexsort((keys, owner))
    keys, owner = keys[order], owner[order]
    new = np.append(True, (np.diff(owner) != 0) | (np.diff(keys) != 0))[: len(keys)]
    keys, owner = keys[new], owner[new]
    sizes = np.bincount(owner, minlength=len(count))
    sums = np.concatenate([[_U(0)], np.cumsum(flat_text.mix(keys + _U(9)))])
    ends = np.cumsum(sizes)
    return keys, sizes, flat_text.mix(sums[ends] - sums[ends - sizes] + sizes.astype(_U)) & ~_U(1)


def _allowed(sizes: np.ndarray, percent: int) -> np.ndarray:
    """How many of its n-grams a document may lack in one it links to."""
    return sizes - -(-sizes * percent // 100)


def _sampled(keys: np.ndarray, share: float) -> np.ndarray:
    return flat_text.mix(keys) < _U(int(share * 2**64))


def _first_keys(row: dict, width: int, share: float) -> np.ndarray:
    keys, _, sets = shingle_sets(row, width)
    return np.concatenate([keys[_sampled(keys, share)], flat_text.mix(sets)])


def _promising(width: int, percent: int, share: float):
    """Per chunk: all documents with their set's number, and the sets of those
    that may have links, each set once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            keys, sizes, sets = shingle_sets(row, width)
            owner, sample = np.repeat(np.arange(len(sizes)), sizes), _sampled(keys, share)
            count, first = Answers(row["answers"]).of(1, np.concatenate([keys[sample], flat_text.mix(sets)]))
            alone = np.bincount(owner[sample][count[: sample.sum()] == 1], minlength=len(sizes))
            new = np.zeros(len(sizes), bool)
            new[np.unique(sets, return_index=True)[1]] = True
            kept = new & first[sample.sum() :] & (sizes > 0) & (alone <= _allowed(sizes, percent))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([row["chunk"]], pa.int64()),
                    pa.array([row["doc_ids"]], pa.list_(pa.int64())),
                    *(pa.array([x], pa.list_(pa.int64())) for x in (sizes, sets.view(np.int64), sets.view(np.int64)[kept], sizes[kept])),
                    pa.array([keys[kept[owner]].tobytes()], pa.binary()),
                ],
                ["chunk", "doc_ids", "sizes", "sets", "kept", "kept_sizes", "grams"],
            )

    return run


PROMISING = "chunk bigint, doc_ids array<bigint>, sizes array<bigint>, sets array<bigint>, kept array<bigint>, kept_sizes array<bigint>, grams binary"


def _prefixes(percent: int):
    """Per document that still may have links: its set and the rare n-grams of
    which it shares one with any document it links to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            keys, sizes = np.frombuffer(row["grams"], _U), np.array(row["kept_sizes"], np.int64)
            count = Answers(row["answers"]).of(1, keys)[0]
            owner, start = np.repeat(np.arange(len(sizes)), sizes), np.cumsum(sizes) - sizes
            order = np.lexsort((keys, count, owner))
            rank = np.arange(len(keys)) - start[owner]
            use = (rank <= _allowed(sizes, percent)[owner]) & (count[order] > 1)
            rare, n_rare = keys[order][use], np.bincount(owner[use], minlength=len(sizes))
            ends, own_ends = np.cumsum(n_rare), np.cumsum(sizes)
            kept = np.flatnonzero(n_rare)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.array(row["kept"], np.int64)[kept]),
                    pa.array([keys[own_ends[k] - sizes[k] : own_ends[k]].tobytes() for k in kept], pa.binary()),
                    pa.array([rare[ends[k] - n_rare[k] : ends[k]].view(np.int64) for k in kept], pa.list_(pa.int64())),
                ],
                ["node", "grams", "rare"],
            )

    return run


def occurrence_search(query: np.ndarray, least: int, grams: np.ndarray, bounds: np.ndarray, postings: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents that have ``least`` or more n-grams of ``query``, and how many.
    The list of ``grams[k]`` is ``postings[bounds[k]:bounds[k + 1]]``, in order."""
    place = np.minimum(np.searchsorted(grams, query), len(grams) - 1)
    place = place[grams[place] == query]
    lengths = bounds[place + 1] - bounds[place]
    place = place[np.argsort(lengths, kind="stable")]
    longest = int(lengths.max()) if len(lengths) else 1
    n_long = min(int(least / (MERGE_WEIGHT * log2(longest + 1) + 1)), max(least - 1, 0), len(place))
    short, long = place[: len(place) - n_long], place[len(place) - n_long :]
    merged = [postings[bounds[k] : bounds[k + 1]] for k in short]
    count = np.bincount(np.concatenate(merged), minlength=size) if merged else np.zeros(size, np.int64)
    found = np.flatnonzero(count >= max(least - n_long, 1))
    count = count[found]
    for left, k in zip(range(n_long, 0, -1), long, strict=True):
        able = count + left >= least
        found, count = found[able], count[able]
        own = postings[bounds[k] : bounds[k + 1]]
        at = np.minimum(np.searchsorted(own, found), len(own) - 1)
        count = count + (own[at] == found)
    return found[count >= least], count[count >= least]


def family_links(rows: pd.DataFrame, percent: int) -> np.ndarray:
    """Links that join a family's documents as far as they hang together: pairs
    of row numbers. Rows with equal ``label`` are joined already; only
    visitors are searched for, or all where there are none."""
    sets = [np.frombuffer(g, _U) for g in rows["grams"]]
    sizes = np.array([len(s) for s in sets])
    owner, keys = np.repeat(np.arange(len(sets)), sizes), np.concatenate(sets)
    order = np.lexsort((owner, keys))
    grams, starts = np.unique(keys[order], return_index=True)
    bounds, postings = np.append(starts, len(keys)), owner[order]
    group = np.unique(rows["label"], return_inverse=True)[1]
    visitor = rows["visitor"].to_numpy(bool)
    # The document with the most company goes first; who joins it need not search.
    company = np.bincount(owner, np.diff(bounds)[np.searchsorted(grams, keys)]) / sizes
    queries = np.flatnonzero(visitor) if visitor.any() else np.argsort(-company, kind="stable")
    links = []
    for k in queries:
        if not visitor.any() and k != queries[0] and group[k] == group[queries[0]]:
            continue
        found, shared = occurrence_search(sets[k], -(-int(sizes[k]) * percent // 100), grams, bounds, postings, len(sets))
        like = found[(100 * shared >= percent * (sizes[found] + sizes[k] - shared)) & (group[found] != group[k])]
        for other in like:
            if group[other] != group[k]:
                links.append((k, other))
                group[group == group[other]] = group[k]
    return np.array(links, np.int64).reshape(-1, 2)


def _search(families: DataFrame, percent: int) -> DataFrame:
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        node, links = rows["node"].to_numpy(), family_links(rows.reset_index(drop=True), percent)
        return pd.DataFrame({"src": node[links[:, 0]], "dst": node[links[:, 1]]})

    return materialize(families.select("family", "part", "block", "node", "grams", "label", "visitor").groupBy("family", "part", "block").applyInPandas(run, "src bigint, dst bigint"), "links")


def _pieces() -> Column:
    """In how many pieces a group of documents is dealt, so that none is too large for a task."""
    return F.ceil(F.greatest(F.count("*") / PART_DOCUMENTS, F.sum("n_bytes") / PART_BYTES))


def _family_edges(prefixes: DataFrame) -> DataFrame:
    """Joins all documents that share a rare n-gram to the first of them."""
    shared = prefixes.select("node", F.explode("rare").alias("gram"))
    first = shared.groupBy("gram").agg(F.min("node").alias("dst"), F.count("*").alias("n")).where("n > 1")
    return shared.join(first, "gram").where("node <> dst").select(F.col("node").alias("src"), "dst").distinct()


def similar_documents(docs: DataFrame, width: int = WORDS, percent: int = PERCENT, share: float = SHARE) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles`` (distinct n-grams of ``width``
    words) and ``component_id``, the least id among the documents that links reach.

    Two documents link when ``100 * |common| >= percent * |either|``. Words are
    compared in lower case (A-Z). A text with fewer words is one n-gram; one without words,
    or a null, has none and no links. Repeated rows link. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    with KeyPasses(text_chunks(docs)) as texts:
        texts.ask(lambda row, _: _first_keys(row, width, share))
        promising = KeyPasses(texts.answered().mapInArrow(_promising(width, percent, share), PROMISING), spread=False)
    with promising:
        promising.ask(lambda row, _: np.frombuffer(row["grams"], _U))
        prefixes = materialize(promising.answered().mapInArrow(_prefixes(percent), "node bigint, grams binary, rare array<bigint>"), "prefixes")
        everyone = materialize(
            promising.spark.table(promising.table)
            .select(F.explode(F.arrays_zip("doc_ids", "sizes", "sets")).alias("d"))
            .select(F.col("d.doc_ids").alias("doc_id"), F.col("d.sizes").alias("n_shingles"), F.col("d.sets").alias("node")),
            "set-numbers",
        )

    family = connected_components(prefixes, _family_edges(prefixes)).select("node", F.col("label").alias("family"))
    family = materialize(family, "families")
    parts = prefixes.select("node", F.length("grams").alias("n_bytes")).join(family, "node").groupBy("family").agg(_pieces().alias("parts"), F.count("*").alias("n")).where("n > 1")
    parts = materialize(parts, "family-parts")
    members = prefixes.join(family.join(parts, "family"), "node")
    own = members.withColumn("part", F.pmod(F.xxhash64("node"), "parts"))
    links = _search(own.withColumn("block", F.lit(0)).withColumn("label", F.col("node")).withColumn("visitor", F.lit(False)), percent)
    if not parts.where("parts > 1").isEmpty():
        links = _across_parts(own.where("parts > 1"), links, percent)

    found = connected_components(links.select(F.col("src").alias("node")).union(links.select("dst")), links)
    least = everyone.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    classes = least.join(found, "node", "left").select("node", "doc_id", F.coalesce("label", "node").alias("label"))
    smallest = classes.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    component = classes.join(smallest, "label").select("node", "component_id")
    return everyone.join(component, "node", "left").select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def _across_parts(own: DataFrame, links: DataFrame, percent: int) -> DataFrame:
    """Links between the parts of large families. First one document of each
    group visits other parts, which joins their main groups; then each document outside
    its family's main group does. Two documents of one group need no link.

    A document visits only parts where another has one of its rare n-grams, as
    all it links to do. A part's visitors come in blocks, each searched by itself."""
    own = materialize(own.select("node", "family", "part", "grams", "rare"), "part-members")
    rare = own.select("node", "part", F.explode("rare").alias("gram"))
    places = rare.select("gram", "part").distinct()
    label = materialize(connected_components(own.select("node"), links), "part-labels")
    first = label.where("node = label").select("node")
    for everyone_outside in (False, True):
        guests = first
        if everyone_outside:
            label = materialize(connected_components(own.select("node"), links), "part-labels")
            groups = own.select("node", "family").join(label, "node")
            main = groups.groupBy("family", "label").count().groupBy("family").agg(F.max_by("label", F.struct("count", "label")).alias("main"))
            guests = groups.join(main, "family").where("label <> main").select("node").join(first, "node", "left_anti")
        visits = rare.withColumnRenamed("part", "home").join(guests, "node").join(places, "gram").where("part <> home").select("node", "part").distinct()
        rows = own.join(label, "node").drop("rare")
        visits = materialize(visits, "visits")
        sizes = own.select("node", "family", F.length("grams").alias("n_bytes"))
        blocks = materialize(visits.join(sizes, "node").groupBy("family", "part").agg(_pieces().alias("blocks")), "visitor-blocks")
        visitors = visits.join(rows.drop("part"), "node").join(blocks, ["family", "part"]).withColumn("block", F.pmod(F.xxhash64("node", "part"), "blocks"))
        hosts = rows.join(blocks, ["family", "part"]).withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        both = hosts.withColumn("visitor", F.lit(False)).unionByName(visitors.withColumn("visitor", F.lit(True)))
        links = materialize(links.unionByName(_search(both, percent)), "part-links")
    return links


def keep_one_of_each(docs: DataFrame, **options) -> DataFrame:
    """One document of each group of similar ones, the one with the least id,
    with all its columns. Documents without words or id all stay.

    Of rows that repeat an id and text one stays. Rows that share only the id
    stay or go together, and go only if each is like a document with a smaller id."""
    once = one_of_repeated(docs, "text")
    found = similar_documents(once, **options).groupBy("doc_id").agg(F.bool_and(F.col("doc_id") != F.col("component_id")).alias("like_another"))
    return once.join(found.where("like_another").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)
