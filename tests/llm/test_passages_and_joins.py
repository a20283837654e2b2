"""Operators that compare all texts, held against plain versions of what they say."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from shelfwise.llm import decontamination, ngram_join, repeated_spans

SCHEMA = "doc_id bigint, text string, source string, item_id bigint"


def frame(spark, texts):
    return spark.createDataFrame([(k, t, "s", 7) for k, t in enumerate(texts)], SCHEMA)


def passages(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[k : k + length] for d in data for k in range(len(d) - length + 1))
    for d in data:
        gone = bytearray(len(d))
        for k in range(len(d) - length + 1):
            if seen[d[k : k + length]] > 1:
                gone[k : k + length] = b"\1" * length
        yield len(d), sum(gone), hashlib.sha256(bytes(b for b, g in zip(d, gone) if not g)).hexdigest()


def shared_pieces(seed):
    draw = random.Random(seed)
    base = ["".join(draw.choice("ab cdé") for _ in range(500)) for _ in range(4)]
    for _ in range(120):
        text = "".join(draw.choice("xyz ñ") for _ in range(draw.randrange(150)))
        for _ in range(draw.randrange(3)):
            start = draw.randrange(450)
            text += draw.choice(base)[start : start + draw.randrange(330)] + draw.choice("pqr") * draw.randrange(3)
        yield text


@pytest.mark.parametrize("length", [60, 200])
def test_repeated_spans_are_those_of_a_plain_count(spark, length):
    texts = [*shared_pieces(length), "", None, "a" * 450, "b" * 200, "b" * 201, "c" * 199]
    found = {r.doc_id: r for r in repeated_spans.repeated_spans(frame(spark, texts), length).collect()}
    assert [(found[k].n_bytes, sum(s.length for s in found[k].spans), found[k].kept_sha256) for k in range(len(texts))] == list(passages(texts, length))


def test_spans_are_cut_from_the_texts(spark):
    docs = frame(spark, ["x" + "ab" * 60 + "y", "ab" * 60, None, "z"])
    cut = repeated_spans.remove_spans(docs, repeated_spans.repeated_spans(docs, 60))
    assert {r.doc_id: r.text for r in cut.collect()} == {0: "xy", 1: "", 2: None, 3: "z"}
    assert cut.columns == docs.columns


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert repeated_spans.repeated_spans(none).count() == 0
    assert ngram_join.similar_documents(none).count() == 0
    assert decontamination.contamination(none, none).count() == 0


def groups(texts, width, percent):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[k : k + width]) for k in range(max(len(words) - width, 0) + 1)} if words else set())
    group = list(range(len(texts)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    return [(len(s), g) for s, g in zip(sets, group)]


@pytest.mark.parametrize("part", [20_000, 15])
def test_similar_documents_are_those_of_all_pairs(spark, monkeypatch, part):
    """A small part size makes the search go across the parts of a family."""
    monkeypatch.setattr(ngram_join, "PART_DOCUMENTS", part)
    draw = random.Random(5)
    words = [f"w{k}" for k in range(2000)]
    base = [draw.choices(words, k=draw.randrange(30, 120)) for _ in range(8)]
    texts = []
    for _ in range(250):
        own = list(draw.choice(base))
        for _ in range(draw.randrange(5)):
            own[draw.randrange(len(own))] = draw.choice(words)
        texts.append(" ".join(own))
    texts += ["", None, "a b", "A  b", "a b c d", "a\nb c d", "a b c"]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_documents(frame(spark, texts)).collect()}
    assert [found[k] for k in range(len(texts))] == groups(texts, 4, 85)


def test_large_families_of_unlike_documents_are_searched_in_bounded_groups(spark, monkeypatch):
    """Pages made of a few common phrases form one family, though few are alike."""
    search = ngram_join.family_links

    def bounded(rows, percent):
        assert len(rows) <= 130, f"{len(rows)} documents in one group"
        return search(rows, percent)

    monkeypatch.setattr(ngram_join, "PART_DOCUMENTS", 40)
    monkeypatch.setattr(ngram_join, "family_links", bounded)
    draw = random.Random(6)
    phrases = [" ".join(f"p{k}w{j}" for j in range(6)) for k in range(8)]
    texts = [" ".join(draw.choices(phrases, k=7)) for _ in range(400)]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_documents(frame(spark, texts)).collect()}
    want = groups(texts, 4, 85)
    assert [found[k] for k in range(len(texts))] == want and len({g for _, g in want}) > 200


def hits(texts, items, width):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    windows = defaultdict(set)
    for key, item in enumerate(items):
        own = words(item)
        for k in range(max(len(own) - width, 0) + 1 if own else 0):
            windows[tuple(own[k : k + width])].add(key)
    for text in texts:
        own, hit, found = words(text), set(), set()
        for window, keys in windows.items():
            for k in range(len(own) - len(window) + 1):
                if tuple(own[k : k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    found |= keys
        yield len(own), len(hit), sorted(map(str, found))


@pytest.mark.parametrize("block_bytes", [1 << 20, 300])
def test_contamination_is_that_of_plain_search(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination.benchmark_matches, "__defaults__", (10, block_bytes))
    draw = random.Random(9)
    items = [" ".join(draw.choices(["a", "b", "C3", "dé", "e"], k=draw.choice([2, 9, 10, 11, 25]))) for _ in range(12)] + ["", None, "..."]
    texts = ["", None, "no match", "a", *items]
    for _ in range(60):
        own = draw.choice(items[:12]).split(" ")
        texts.append(", ".join([*draw.choices("xab", k=5), *own[draw.randrange(3) :], *draw.choices("yab", k=4)]).upper())
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    found = {r.doc_id: r for r in decontamination.contamination(frame(spark, texts), benchmark).collect()}
    assert [(found[k].n_words, found[k].n_hit, found[k].item_ids) for k in range(len(texts))] == list(hits(texts, items, 10))


def test_longest_matches_have_places(spark):
    item = " ".join(f"q{k}" for k in range(30))
    docs = frame(spark, ["one two " + " ".join(f"q{k}" for k in range(5, 25)) + " end"])
    (row,) = decontamination.benchmark_matches(docs, spark.createDataFrame([(4, item)], "item_id bigint, text string")).collect()
    assert [tuple(m) for m in row.matches] == [(4, 5, 2, 20)]
