"""Operators that judge, encode, mix or archive rows."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from shelfwise.llm import labelled, quality_classifier, quality_rules, source_mix, token_attribution, token_files, tokens, toxicity, web_archive

ODD = ["", None, "a  b", " x", "end ", "don't\n\n'll ... \t z", "  é　 ß", "a\x1c b", "the the the the", "Zeile eins\nZeile zwei\n"]


@pytest.fixture(scope="module")
def tokenizer():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return tokens.tokenizer_file()


def frame(spark, texts):
    return spark.createDataFrame([(k, t, f"s{k % 3}") for k, t in enumerate(texts)], "doc_id bigint, text string, source string")


def plain_ids(path, text):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids


def test_token_files_give_back_every_id(spark, tokenizer):
    rows = sorted(token_files.token_files(frame(spark, ODD), tokenizer).collect(), key=lambda r: r.doc_id)
    start = 0
    for row, text in zip(rows, ODD, strict=True):
        ids = np.array([*plain_ids(tokenizer, text), 2], "<u4").tobytes()
        assert (row.start, row.n_tokens, row.ids_crc32, bytes(row.ids)) == (start, len(ids) // 4, zlib.crc32(ids), ids)
        start += row.n_tokens


@pytest.mark.parametrize("size", [0, 1, 5000, 300_000])
def test_coder_round_trip(size):
    ids = np.random.default_rng(1).zipf(1.3, size).clip(0, 50_000).astype(np.uint16)
    table = token_files.Frequencies(np.bincount(ids, minlength=50_257))
    block = token_files.pack_block([3, None], np.array([0, size]), ids, table)
    docs, lengths, back = token_files.unpack_block(block, table.unpack(table.pack()))
    assert docs == [3, None] and lengths.tolist() == [0, size] and (back == ids).all()
    if size:
        with pytest.raises(ValueError, match="damaged"):
            token_files.unpack_block(block[:16] + b"\0\0\0\0" + block[20:], table.unpack(table.pack()))


def test_section_tokens_add_up(spark, tokenizer):
    rows = token_attribution.section_tokens(frame(spark, ODD), tokenizer).collect()
    for key, text in enumerate(ODD):
        own = [r for r in rows if r.doc_id == key]
        assert len(own) == (text or "").count("\n") + 1
        assert sum(r.n_tokens for r in own) == len(plain_ids(tokenizer, text))
        assert sum(r.n_bytes for r in own) == len((text or "").encode())
    last = token_attribution.section_tokens(frame(spark, ["a\n\n\nb"]), tokenizer, "last").collect()
    assert sum(r.n_tokens for r in last) == len(plain_ids(tokenizer, "a\n\n\nb"))


def test_quality_figures_are_those_of_a_plain_count(spark):
    draw = random.Random(2)
    texts = [*ODD, *(" ".join(draw.choices(["a", "b#", "é|", "\n", "c"], k=draw.randrange(60))) for _ in range(40))]
    found = {r.doc_id: r for r in quality_rules.quality_figures(frame(spark, texts)).collect()}
    for key, text in enumerate(texts):
        word = r"[^\x20\x09-\x0D]+"
        words = re.findall(word, text or "")
        lines = Counter(line for line in (text or "").split("\n") if re.search(word, line))
        windows = Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
        repeated = {k + j for k in range(len(words) - 4) if windows[tuple(words[k : k + 5])] > 1 for j in range(5)}
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), sum(lines.values()) - len(lines), len(repeated))
        row = found[key]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == want
        assert row.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))


def test_boilerplate_lines_go_and_depleted_documents_too(spark):
    own = lambda k, n: " ".join(f"{chr(97 + k)}w{chr(97 + j)}" for j in range(n))
    notice = "All rights reserved by the owners of this page since the year 2001"
    texts = [f"{own(k, 20)}\n{notice}" for k in range(5)] + [f"only this\n{notice}"]
    docs = frame(spark, texts).selectExpr("doc_id", "text", "'one' AS source")
    kept = {r.doc_id: r.text for r in quality_rules.keep_good(docs, max_line_documents=3).collect()}
    assert kept == {k: own(k, 20) for k in range(5)}


def test_a_notice_longer_than_the_texts_above_it_is_boilerplate(spark):
    """Documents that share their longest line count each; copies of one text count once."""
    own = lambda k, n: " ".join(f"{chr(97 + k)}w{chr(97 + j)}" for j in range(n))
    notice = "All rights reserved by the owners of this page and of all pages below it since the year 2001"
    texts = [f"{own(k, 12)}\n{notice}" for k in range(5)] + [f"only this\n{notice}"] + [own(9, 20)] * 5
    docs = frame(spark, texts).selectExpr("doc_id", "text", "'one' AS source")
    kept = {r.doc_id: r.text for r in quality_rules.keep_good(docs, max_line_documents=3).collect()}
    assert kept == {k: own(k, 12) for k in range(5)} | {k: own(9, 20) for k in range(6, 11)}


def test_classifiers_learn_what_is_held_out(spark):
    """Made-up texts: 'bad' marks toxic sentences, marks at word ends poor ones."""
    draw = random.Random(4)
    rows = []
    for key in range(600):
        words = draw.choices([f"w{k}" for k in range(80)], k=40)
        toxic, poor = draw.random() < 0.3, draw.random() < 0.3
        words = [w + "#" for w in words] if poor else words
        words[20:20] = [". bad" if toxic else ". fine", "thing ."]
        rows.append((key, " ".join(words), int(not poor), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, quality int, toxic int")
    for module, label in ((quality_classifier, "quality"), (toxicity, "toxic")):
        scored = module.score(docs, module.train(docs, docs)).join(docs, "doc_id").where(labelled.held_out())
        right = [(r.score >= 0.5) == bool(r[label]) for r in scored.collect()]
        assert len(right) > 80 and sum(right) >= 0.95 * len(right)
    worst = toxicity.score(docs, toxicity.train(docs, docs)).join(docs, "doc_id").where("toxic = 1 AND size(offending) > 0")
    assert all("bad" in r.text[s.start - 1 : s.start - 1 + s.length] for r in worst.collect() for s in r.offending)


def test_mix_meets_its_targets(spark):
    assert source_mix.targets([100, 100, 10], [1, 2, 3]) == [60, 120, 30]
    quotas = np.array([50, 3, 0, 900])
    dealt = source_mix.split_quotas(quotas, 7)
    assert (dealt.sum(axis=0) == quotas).all() and np.ptp(dealt.sum(axis=1)) <= 1
    docs = frame(spark, [*ODD, *("w " * (k % 40) for k in range(300))])
    plan = source_mix.plan_mix(docs).collect()
    assert len(plan) == docs.count() and sorted(map(str, plan)) == sorted(map(str, source_mix.plan_mix(docs).collect()))
    taken = Counter()
    for row in plan:
        assert 0 <= row.copies <= 3 and len(row.shards) == row.copies
        taken[row.target] += row.size * row.copies
    assert all(abs(words - target) <= 0.01 * target for target, words in taken.items())
    mixed = source_mix.mix(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in plan if r["size"])


def test_a_long_document_does_not_keep_a_source_from_its_target(spark, monkeypatch):
    monkeypatch.setattr(source_mix, "BLOCK_WORDS", 1000)
    texts = [("w " * 5000, "a"), *[("w " * 20, "a")] * 250, *[("w " * 20, "b")] * 400]
    docs = spark.createDataFrame([(k, *row) for k, row in enumerate(texts)], "doc_id bigint, text string, source string")
    for seed in range(5):
        taken = Counter()
        for row in source_mix.plan_mix(docs, (1, 2), seed).collect():
            assert len(row.shards) == row.copies
            taken[row.target] += row.size * row.copies
        assert taken == {6000: 6000, 12000: 12000}


def test_archives_give_back_every_page(spark):
    html = ["<p>one", "<p>one", "", None, "<p>é", "<p>one"]
    urls = ["http://www.a.org/x?y=1", "http://www.a.org/x?y=1", "https://a.org", None, "not a url", "http://b.a.org:8080/"]
    pages = spark.createDataFrame(list(zip(range(6), urls, html)), "page_id bigint, url string, html string")
    found = {r.page_id: r for r in web_archive.archive_pages(pages).collect()}
    assert {k: r.refers_to for k, r in found.items()} == {0: 5, 1: 5, 2: 3, 3: None, 4: None, 5: None}
    for key, text in enumerate(html):
        data = (text or "").encode()
        assert (found[key].payload_bytes, found[key].payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert found[key].payload == (None if found[key].refers_to is not None else data.decode())
    assert web_archive.url_key("http://www.A.org/x?y=1") == "org,a,www)/x?y=1"
