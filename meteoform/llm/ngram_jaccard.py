"""Exact Jaccard join of documents on word n-grams, giving each document its group.

1. Texts with equal n-gram sets count as one set from here on.
2. Two sets that reach the threshold share one of the first few n-grams of
   each, in any common order (prefix filter).  Rare n-grams come first, so
   widespread passages seldom lead to a comparison.
3. The sets under a shared n-gram form a family, named by the least of them.
   Within a family, sets are compared by parity bits, a few hundredths of their
   size: two sets differ in at least as many n-grams as in bits, so no link is
   lost.  What these comparisons connect is a cluster, and each set is in one.
4. A cluster's links are found from set relations: the overlaps of one set with
   all others are derived from those of a very similar set, counting only the
   n-grams in which the two differ.  Index lists are ordered by set size, and
   only the span of sizes that can reach the threshold is read from each.  Sets
   already connected need no comparison.

Large families and clusters are cut into blocks, and each pair of blocks is
compared in a task of its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from meteoform.llm.components import connected_components
from meteoform.llm.words import hash_shingles, hash_words, slices
from meteoform.session import checkpoint_root

WIDTH = 4
PERCENT = 85
#: Counters of the n-gram frequency table: one byte each in the broadcast, whatever the corpus size.
TABLE_BITS = 21
TABLE_PARTS = 64
#: Bytes of parity bits of the smallest sets.
LEAST_PARITY = 16
#: Bytes of parity bits that one block of a family or cluster holds, apart from a single larger set.
FAMILY_BLOCK = 1 << 20
CLUSTER_BLOCK = 1 << 17
#: Bytes of n-gram sets that a task gathers before it passes them on; Arrow holds copies of them.
PLACED_BYTES = 1 << 22


def _sets(batch: pa.RecordBatch, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """(row number, sorted distinct n-gram hashes) of a batch's texts."""
    row = 0
    for part in slices(batch, "text"):
        hashes, ranges = hash_shingles(*hash_words(part["text"]), width)
        for start, end in zip(ranges[:-1].tolist(), ranges[1:].tolist()):
            yield row, np.unique(hashes[start:end])
            row += 1


def ngram_frequencies(texts: DataFrame, width: int) -> np.ndarray:
    """Occurrences per hash class over all texts, scaled so that 16 is the mean and 255 the most.

    The table only orders n-grams: any order gives the same links, a truer one
    gives fewer comparisons.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << TABLE_BITS, dtype=np.uint32)
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, _ = hash_shingles(*hash_words(part["text"]), width)
                np.add.at(table, hashes >> np.uint64(64 - TABLE_BITS), 1)
        if table.any():
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(TABLE_PARTS), pa.int32()), pa.array([x.tobytes() for x in np.split(table, TABLE_PARTS)], pa.binary())],
                names=["part", "counts"])

    def add(parts: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros((1 << TABLE_BITS) // TABLE_PARTS, dtype=np.uint64)
        for counts in parts["counts"]:
            total += np.frombuffer(counts, dtype=np.uint32)
        return pd.DataFrame({"part": parts["part"].iloc[:1], "counts": [total.tobytes()]})

    rows = (texts.select("text").mapInArrow(count, "part int, counts binary")
            .groupBy("part").applyInPandas(add, "part int, counts binary").collect())
    if not rows:
        return np.zeros(1 << TABLE_BITS, dtype=np.uint8)
    table = np.concatenate([np.frombuffer(row.counts, dtype=np.uint64) for row in sorted(rows)])
    return np.minimum(table * 16 // max(1, int(table.mean())), 255).astype(np.uint8)


def prefix_length(size: int, percent: int) -> int:
    """How many leading n-grams must meet one of a set that reaches the threshold; 0 if only an equal set can."""
    # The nearest other set has one n-gram more.
    return size - -(-size * percent // 100) + 1 if 100 * size >= percent * (size + 1) else 0


def parity_bits(own: np.ndarray) -> np.ndarray:
    """One bit or more for each n-gram of a set, as bytes: whether an odd number of n-grams falls on it.

    Their number is a power of two.  Half as many bits are the two halves' exclusive or.
    """
    bits = max(LEAST_PARITY * 8, 1 << (len(own) - 1).bit_length()) if len(own) else LEAST_PARITY * 8
    return np.packbits(np.bincount((own & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1)


def _describe(table, width: int, percent: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels = table.value
        for batch in batches:
            sizes, keys, prefixes, parities = [], [], [], []
            for _, own in _sets(batch, width):
                sizes.append(len(own))
                weights = own * (own | np.uint64(1))
                keys.append(np.array([own.sum(dtype=np.uint64), (weights ^ (weights >> np.uint64(31))).sum(dtype=np.uint64)]).tobytes())
                parities.append(parity_bits(own).tobytes())
                length = prefix_length(len(own), percent)
                if length:
                    ranked = (levels[own >> np.uint64(64 - TABLE_BITS)].astype(np.uint64) << np.uint64(55)) | (own & np.uint64((1 << 55) - 1))
                    prefixes.append(np.partition(ranked, length - 1)[:length].astype(np.int64))
                else:
                    prefixes.append(np.zeros(0, np.int64))
            offsets = np.cumsum([0, *map(len, prefixes)])
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate([*prefixes, np.zeros(0, np.int64)]), pa.int64())),
                pa.array(parities, pa.binary()),
            ], names=["doc_id", "n_shingles", "set_key", "prefix", "parity"])
    return describe


def _families(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by n-gram and set: each set with the first set that has the same n-gram."""
    gram = pivot = None
    for batch in batches:
        if not batch.num_rows:
            continue
        grams, sets = (batch[c].to_numpy() for c in ("gram", "set_id"))
        new = np.concatenate([[grams[0] != gram], grams[1:] != grams[:-1]])
        start = np.maximum.accumulate(np.where(new, np.arange(len(new)), -1))
        first = np.where(start >= 0, sets[start], pivot if pivot is not None else 0)
        gram, pivot = grams[-1], first[-1]
        pairs = np.unique(np.stack([first[~new], sets[~new]], axis=1), axis=0)
        pivots = np.unique(pairs[:, 0])
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([pairs[:, 0], pivots])), pa.array(np.concatenate([pairs[:, 1], pivots]))],
                                         names=["family", "set_id"])


def _in_blocks(members: DataFrame, keys: list[str], limit: int) -> DataFrame:
    """(set_id, keys, low, high) for each pair of blocks of a group in which a set is compared; ``bytes`` measures sets."""
    shapes = members.groupBy(*keys).agg(F.count("*").alias("members"), F.ceil(F.sum("bytes") / limit).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("set_id"), "blocks").cast("int").alias("own")
    blocks = members.join(shapes.where("members > 1"), keys).select(
        "set_id", *keys, own, F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    return blocks.select("set_id", *keys, F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))


def likely_groups(parity: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """For each set, the number of the first one it is connected with by pairs whose parity bits allow a link."""
    order = np.argsort(sizes, kind="stable")
    parity, sizes = parity[order], sizes[order]
    group = np.full(len(sizes), -1)
    for first in range(len(sizes)):
        if group[first] >= 0:
            continue
        group[first] = first
        waiting = [first]
        while waiting:
            at = waiting.pop()
            low = np.searchsorted(100 * sizes, percent * sizes[at])
            high = np.searchsorted(percent * sizes, 100 * sizes[at], side="right")
            free = low + np.flatnonzero(group[low:high] < 0)
            if not len(free):
                continue
            differing = np.bitwise_count(parity[free] ^ parity[at]).sum(axis=1, dtype=np.int64)
            found = free[differing * (100 + percent) <= (sizes[free] + sizes[at]) * (100 - percent)]
            group[found] = first
            waiting += found.tolist()
    result = np.empty(len(sizes), dtype=np.int64)
    result[order] = order[group]
    return result


def _suspect(percent: int):
    def suspect(table: pa.Table) -> pa.Table:
        ids, width = table["set_id"].to_numpy(), table["width"][0].as_py()
        parity = np.stack([np.bitwise_xor.reduce(np.frombuffer(x.as_py(), dtype=np.uint64).reshape(-1, width // 8), axis=0) for x in table["parity"]])
        group = likely_groups(parity, table["n_shingles"].to_numpy(), percent)
        tied = group != np.arange(len(group))
        return pa.table({"a": ids[tied], "b": ids[group[tied]]})
    return suspect


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each of the given distinct sets, the number of the first set it is connected with.

    A connected set's overlaps with all others come from those of the set that
    led to it: minus the n-grams it lacks, plus those it has besides.
    """
    sizes = np.array([len(x) for x in sets], dtype=np.int64)
    order = np.argsort(sizes, kind="stable")
    sizes = sizes[order]
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, token = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    own = np.split(token, np.cumsum(sizes)[:-1])
    # All index lists one after another: by n-gram, and by the place of the set within.
    entries = np.sort(token * len(sets) + owner)

    def holders(tokens: np.ndarray, low: int, high: int) -> np.ndarray:
        """How many of these n-grams each set from low to high has; the rest of their lists is skipped."""
        if low >= high or not len(tokens):
            return np.zeros(max(high - low, 0), dtype=np.int64)
        begins, ends = (np.searchsorted(entries, tokens * len(sets) + edge) for edge in (low, high))
        lengths = ends - begins
        at = np.repeat(begins - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        return np.bincount(entries[at] % len(sets) - low, minlength=high - low)

    group = np.full(len(sets), -1)
    for first in range(len(sets)):
        if group[first] >= 0:
            continue
        group[first] = first
        waiting = [(first, first, 0, np.zeros(0, np.int64))]
        while waiting:
            at, near, begin, overlaps = waiting.pop()
            # Sets stand by size, so those that can reach the threshold with this one stand together.
            low = int(np.searchsorted(100 * sizes, percent * sizes[at]))
            high = int(np.searchsorted(percent * sizes, 100 * sizes[at], side="right"))
            if (group[low:high] >= 0).all():
                continue
            # Where the overlaps of the set that led here are known, only the differences count.
            left = min(max(low, begin), high)
            right = max(min(high, begin + len(overlaps)), left)
            less, more = (np.setdiff1d(own[x], own[y], assume_unique=True) for x, y in ((near, at), (at, near)))
            known = overlaps[left - begin:right - begin] - holders(less, left, right) + holders(more, left, right)
            overlaps = np.concatenate([holders(own[at], low, left), known, holders(own[at], right, high)])
            found = low + np.flatnonzero((group[low:high] < 0) & (100 * overlaps >= percent * (sizes[low:high] + sizes[at] - overlaps)))
            group[found] = first
            waiting += [(x, at, low, overlaps) for x in found.tolist()]
    result = np.empty(len(sets), dtype=np.int64)
    result[order] = order[group]
    return result


def _place(width: int):
    """One row per pair of blocks that a text belongs to, with its n-gram set."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = batch["places"].to_pylist()
            ids = batch["doc_id"].to_pylist()
            rows, held = [], 0
            for row, own in _sets(batch, width):
                data = own.tobytes()
                rows += [(x["cluster"], x["low"], x["high"], ids[row], data) for x in places[row]]
                held += len(data) * len(places[row])
                if held > PLACED_BYTES:
                    yield _placed(rows)
                    rows, held = [], 0
            yield _placed(rows)
    return place


def _placed(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)],
                                      names=["cluster", "low", "high", "set_id", "grams"])


def _link(percent: int):
    def link(table: pa.Table) -> pa.Table:
        ids = table["set_id"].to_numpy()
        group = linked_groups([np.frombuffer(x.as_py(), dtype=np.uint64) for x in table["grams"]], percent)
        tied = group != np.arange(len(group))
        return pa.table({"a": ids[tied], "b": ids[group[tied]]})
    return link


def ngram_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """Per document: n_shingles and component_id, the least id of its group of similar documents.

    A text's set holds its distinct runs of ``width`` words, A-Z lower-cased;
    a shorter text has its whole word sequence as the only one.  Two documents
    link when 100 * intersection >= percent * union, and groups are what links
    connect.  A null text or one without words has an empty set and stays
    alone.  Ids are expected to be unique; rows without one are left out.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    docs = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text")).where("doc_id is not null")
    table = spark.sparkContext.broadcast(ngram_frequencies(docs, width))
    described = docs.mapInArrow(_describe(table, width, percent),
                                "doc_id bigint, n_shingles bigint, set_key binary, prefix array<bigint>, parity binary").checkpoint()
    sets = described.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("set_id"))
    named = described.select("doc_id", "n_shingles", "set_key").join(sets, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("set_id", "doc_id").alias("set_id")).checkpoint()

    first = named.where("doc_id = set_id").select("doc_id")
    grams = described.where(F.size("prefix") > 0).join(first, "doc_id", "left_semi").select(
        F.explode("prefix").alias("gram"), F.col("doc_id").alias("set_id"))
    families = (grams.repartition("gram").sortWithinPartitions("gram", "set_id")
                .mapInArrow(_families, "family bigint, set_id bigint").distinct())
    parities = described.select(F.col("doc_id").alias("set_id"), "n_shingles", "parity", F.length("parity").alias("bytes"))
    # Sets are compared at the width of the smaller one, so each also stands among the next smaller ones.
    widths = F.array(*[F.shiftright("bytes", i) for i in range(math.ceil(math.log2(100 / percent)) + 1)])
    members = (families.join(parities.select("set_id", "bytes"), "set_id")
               .select("family", "set_id", "bytes", F.explode(widths).alias("width")).where(F.col("width") >= LEAST_PARITY).checkpoint())
    likely = (_in_blocks(members, ["family", "width"], FAMILY_BLOCK).join(parities, "set_id")
              .groupBy("family", "width", "low", "high").applyInArrow(_suspect(percent), "a bigint, b bigint"))
    clusters = (connected_components(likely).select(F.col("vertex").alias("set_id"), F.col("component").alias("cluster"))
                .join(parities.select("set_id", "bytes"), "set_id"))
    places = (_in_blocks(clusters, ["cluster"], CLUSTER_BLOCK).groupBy(F.col("set_id").alias("doc_id"))
              .agg(F.collect_list(F.struct("cluster", "low", "high")).alias("places")))
    links = (docs.join(places, "doc_id").mapInArrow(_place(width), "cluster bigint, low int, high int, set_id bigint, grams binary")
             .groupBy("cluster", "low", "high").applyInArrow(_link(percent), "a bigint, b bigint"))
    groups = connected_components(links).select(F.col("vertex").alias("set_id"), "component")
    result = named.join(groups, "set_id", "left")
    return result.select("doc_id", "n_shingles", F.coalesce("component", "set_id").alias("component_id"))


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ngram_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))
