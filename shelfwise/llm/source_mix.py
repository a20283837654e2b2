"""Mix sources to target weights, exactly and in one pass over the texts.

Each source's documents fall by hash into blocks of bounded size. A source's
target says how many rounds of all its blocks the mix takes, and how far into
one more round it goes; the block where that round stops is filled document by
document. A long document is a block of its own, which that round passes over
if it doesn't fit. A splitting tree then deals the drawn blocks to output shards: each
node draws, from a multivariate hypergeometric distribution, how many blocks of
every source go left. So every shard is a fair sample of the mix while the
quotas hold exactly, and no shard needs to know another.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.context import materialize
from shelfwise.llm.documents import one_of_repeated, unused_name

WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in the order of their names, again and again.
WEIGHTS = (1, 2, 3)
#: A source gives at most so many times its size.
MOST_REPEATS = 3
BLOCK_WORDS = 100_000
#: A document with more than this share of a block's words is a block of its own.
LONG_SHARE = 0.1
SHARD_BLOCKS = 64
#: Orders tried to fill the last round, and the last block, of a source.
ORDERS = 50
SEED = 20240229


def targets(sizes: list[int], weights: list[float], most: float = MOST_REPEATS) -> list[float]:
    """Share the sum of ``sizes`` by weight; what exceeds ``most`` times a size
    goes to the others by weight, until none exceeds it."""
    result, left, free = [0.0] * len(sizes), float(sum(sizes)), [k for k, size in enumerate(sizes) if size]
    while free:
        whole = sum(weights[k] for k in free)
        full = [k for k in free if left * weights[k] / whole > most * sizes[k]]
        if not full:
            for k in free:
                result[k] = left * weights[k] / whole
            break
        for k in full:
            result[k] = float(most * sizes[k])
        left -= sum(result[k] for k in full)
        free = [k for k in free if k not in full]
    return result


def split_quotas(quotas: np.ndarray, shards: int, seed: int = SEED) -> np.ndarray:
    """Blocks of each source (columns) that each shard (rows) gets. Columns add
    up to ``quotas``; rows differ by one block at most."""
    result = np.zeros((shards, len(quotas)), np.int64)

    def deal(first: int, last: int, own: np.ndarray) -> None:
        if last - first == 1:
            result[first] = own
            return
        middle = (first + last) // 2
        total = int(own.sum())
        ends = [total * (k - first) // (last - first) for k in (first, middle)]
        draw = np.random.default_rng([seed, first, last])
        left = draw.multivariate_hypergeometric(own, ends[1] - ends[0], method="marginals")
        deal(first, middle, left)
        deal(middle, last, own - left)

    deal(0, shards, np.asarray(quotas, np.int64))
    return result


def _fill(rows: pd.DataFrame) -> pd.DataFrame:
    """Take documents of one block, in shuffled order, as long as they fit the
    budget. Of some orders, the one that comes nearest to it counts."""
    rows = rows.sort_values(["place", "doc_id"], kind="stable").reset_index(drop=True)
    sizes, budget, best = rows["size"].to_numpy(), float(rows["budget"].iloc[0]), None
    for attempt in range(ORDERS):
        order = np.random.default_rng([SEED, attempt]).permutation(len(sizes)) if attempt else np.arange(len(sizes))
        left, taken = budget, np.zeros(len(sizes), bool)
        for k in order[sizes[order] > 0]:
            if sizes[k] <= left:
                taken[k], left = True, left - sizes[k]
        if best is None or left < best[0]:
            best = left, taken
        if left <= budget / 1000:
            break
    return rows.assign(copies=rows["copies"] + best[1])


def _last_round(blocks: pd.DataFrame) -> pd.DataFrame:
    """Which of a source's blocks its last round takes whole, and the budget of
    the one where it stops. Blocks that are drawn get the first ranks."""
    blocks = blocks.sort_values(["place", "block"]).reset_index(drop=True)
    words, long = blocks["words"].tolist(), (blocks["block"] < 0).to_numpy()
    rest, best = float(blocks["rest"].iloc[0]), None
    for attempt in range(ORDERS):
        # What is left over beside a long document is filled if that one goes first.
        order = [np.arange(len(words)), np.argsort(~long, kind="stable")][attempt] if attempt < 2 else np.random.default_rng([SEED, attempt]).permutation(len(words))
        left, whole, budget = rest, np.zeros(len(words), np.int32), np.full(len(words), np.nan)
        for k in order.tolist():
            if words[k] <= left:
                whole[k], left = 1, left - words[k]
            elif left > 0 and not long[k]:
                budget[k], left = left, 0.0
        if best is None or left < best[0]:
            best = left, whole, budget
        if left <= rest / 1000:
            break
    blocks = blocks.assign(whole=best[1], budget=best[2])
    drawn = (blocks["whole"] > 0) | blocks["budget"].notna()
    blocks = blocks.iloc[np.argsort(~drawn.to_numpy(), kind="stable")]
    return blocks.assign(rank=np.arange(len(blocks)))[["number", "block", "rank", "rounds", "whole", "budget"]]


def plan_mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, seed: int = SEED) -> DataFrame:
    """Per document: ``source``, ``text_hash``, ``size`` in words, its source's ``source_size`` and
    ``target``, and the ``shards`` that draw it, again and again if the mix repeats it: ``copies`` in all.

    ``docs`` has ``doc_id``, ``source`` and ``text``. A null text has no words;
    documents without a source form one, the last. A source without words has target 0.
    Repeated rows are drawn each for itself. The same rows give the same mix.
    What the driver holds is one row per source, and per shard and source.
    """
    spark = docs.sparkSession
    sized = materialize(
        docs.select(F.col("doc_id").cast("bigint"), F.col("source").cast("string"), F.xxhash64(F.col("text").cast("string")).alias("text_hash"), F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size")),
        "mix-sizes",
    )
    totals = sized.groupBy("source").agg(F.sum("size").alias("size")).orderBy(F.col("source").asc_nulls_last()).collect()
    goal = targets([r["size"] for r in totals], [weights[k % len(weights)] for k in range(len(totals))])
    sources = spark.createDataFrame(
        [(r["source"], k, r["size"], t, -(-r["size"] // BLOCK_WORDS) or 1, int(t // r["size"]) if r["size"] else 0) for k, (r, t) in enumerate(zip(totals, goal, strict=True))],
        "source string, number int, source_size bigint, target double, n_blocks bigint, rounds int",
    )
    dealt = (
        sized.alias("d")
        .join(sources.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")))
        .select("doc_id", "d.source", "text_hash", "size", "number", "source_size", "target", "rounds", F.xxhash64(F.lit(seed), "doc_id", "size").alias("place"), "n_blocks")
        .withColumn("block", F.when(F.col("size") > LONG_SHARE * BLOCK_WORDS, -1 - F.pmod("place", F.lit(1 << 62))).otherwise(F.pmod(F.xxhash64("place"), "n_blocks")))
        .drop("n_blocks")
    )
    blocks = (
        dealt.groupBy("number", "block")
        .agg(F.sum("size").alias("words"), F.first("rounds").alias("rounds"), F.first(F.col("target") - F.col("rounds") * F.col("source_size")).alias("rest"))
        .withColumn("place", F.xxhash64(F.lit(seed), "number", "block"))
        .groupBy("number")
        .applyInPandas(_last_round, "number int, block bigint, rank int, rounds int, whole int, budget double")
    )
    blocks = materialize(blocks, "mix-blocks")
    counts = {r["number"]: r for r in blocks.groupBy("number").agg(F.count("*").alias("n"), F.sum(F.col("rounds") + F.col("whole") + F.col("budget").isNotNull().cast("int")).alias("drawn")).collect()}
    quotas = np.array([counts[k]["drawn"] if k in counts else 0 for k in range(len(totals))], np.int64)
    ends = np.cumsum(split_quotas(quotas, int(-(-quotas.sum() // SHARD_BLOCKS)) or 1, seed), axis=0)
    in_round = {k: r["n"] for k, r in counts.items()}

    def to_shards(parts):
        for rows in parts:
            found = []
            for number, rank, draws in zip(rows["number"], rows["rank"], rows["rounds"] + rows["whole"] + rows["budget"].notna(), strict=True):
                found.append(np.searchsorted(ends[:, number], rank + in_round[number] * np.arange(draws), side="right").tolist())
            yield rows[["number", "block", "rounds", "whole", "budget"]].assign(shards=found)

    drawn = blocks.mapInPandas(to_shards, "number int, block bigint, rounds int, whole int, budget double, shards array<int>")
    ready = dealt.drop("rounds").join(drawn, ["number", "block"]).withColumn("copies", (F.col("rounds") + F.col("whole")).cast("bigint"))
    names = ["doc_id", "source", "text_hash", "number", "size", "source_size", "target", "copies", "shards", "place", "budget"]
    ready = ready.select(*names)
    partly = ready.where("budget IS NOT NULL")  # one block of a source at most
    filled = partly.groupBy("number").applyInPandas(_fill, partly.schema)
    return ready.where("budget IS NULL").unionByName(filled).select("doc_id", "source", "text_hash", "size", "source_size", "target", F.slice("shards", F.lit(1), F.col("copies").cast("int")).alias("shards")).withColumn("copies", F.size("shards"))


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, seed: int = SEED) -> DataFrame:
    """The mixed documents, all their columns, each as often as shards draw
    it; a repeated row as often as all its repeats together. Rows of one shard lie together, in
    shuffled order. Documents without words or id are left out."""
    keys = ["doc_id", "source", "text_hash"]
    taken = plan_mix(docs, weights, seed).where("size > 0").select(*keys, F.explode("shards").alias("shard")).alias("taken")
    own = {"doc_id": F.col("docs.doc_id").cast("bigint"), "source": F.col("docs.source").cast("string"), "text_hash": F.xxhash64(F.col("docs.text").cast("string"))}
    same = F.col("taken.doc_id") == own["doc_id"]
    for key in keys[1:]:
        same &= F.col(f"taken.{key}").eqNullSafe(own[key])
    place = unused_name(docs, "mix_place")
    return (
        one_of_repeated(docs, "source", "text").alias("docs")
        .join(taken, same)
        .select(*[F.col(f"docs.`{name}`") for name in docs.columns], F.struct("taken.shard", F.xxhash64(F.lit(seed), "taken.shard", "taken.doc_id").alias("place")).alias(place))
        .repartitionByRange(place)
        .sortWithinPartitions(place)
        .select(*docs.columns)
    )
