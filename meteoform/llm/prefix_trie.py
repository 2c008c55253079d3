"""A trie of conversations: which ones begin with the same turns, and what sharing them saves.

Conversations are first grouped by blocks of a fixed number of turns: a chained
digest stands for everything up to the end of a block, so a group of copies
shrinks to one row per block before any turn is looked at.  A block without
siblings is a plain chain, whose turns all have the block's members.  Only
where sibling blocks diverge are the digests of single turns grouped.

A node belongs to its smallest member, so every conversation owns an unbroken
chain of nodes down to its end.  What a subtree holds is then the sum of its
members' own chains, less what the top's owner owns above the top; no step
walks the trie level by level.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from meteoform.session import checkpoint_root

BLOCK_TURNS = 4
#: Conversation ids joined into one text before they are hashed in order.
RUN_IDS = 1000

ROOT = bytes(16)
_MEMBER = pa.struct([("conv_id", pa.int64()), ("last", pa.binary())])
_MARKS = pa.list_(pa.struct([("digest", pa.binary()), ("chars", pa.int64())]))
_BLOCKS = pa.schema([("member", _MEMBER), ("above", pa.binary()), ("whole", pa.binary()), ("depth", pa.int64()), ("marks", _MARKS)])


def _cut_into_blocks(block_turns: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """One row per block of each conversation; the first block also holds the root."""
    def chain(turns: list[dict]) -> list[dict]:
        marks = [{"digest": ROOT, "chars": 0}]
        for turn in turns:
            role, text = (turn["role"] or "").encode(), turn["text"] or ""
            digest = hashlib.blake2b(marks[-1]["digest"] + len(role).to_bytes(8, "big") + role + text.encode(), digest_size=16).digest()
            marks.append({"digest": digest, "chars": len(text)})
        return marks

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i in range(batch.num_rows):
                marks = chain(batch["turns"][i].as_py() or [])
                member = {"conv_id": batch["conv_id"][i].as_py(), "last": marks[-1]["digest"]}
                for start in [0, *range(block_turns + 1, len(marks), block_turns)]:
                    block = marks[start:start + block_turns + (start == 0)]
                    rows.append({"member": member, "above": marks[start - 1]["digest"] if start else None, "whole": block[-1]["digest"], "depth": start, "marks": block})
            yield pa.RecordBatch.from_pylist(rows, schema=_BLOCKS)
    return cut


def _to_nodes(blocks: DataFrame, measures: dict[str, Callable[[str], Column]]) -> DataFrame:
    """(digest, parent, depth, chars) and the measures of each node; only the turns of diverging blocks are grouped."""
    def mark(one: Column, at: Column) -> Column:
        parent = F.when(at == 0, F.col("above")).otherwise(F.get("marks", at - 1)["digest"])
        return F.struct(one["digest"].alias("digest"), parent.alias("parent"), (F.col("depth") + at).alias("depth"), one["chars"].alias("chars"))

    turns = blocks.select("alone", F.explode(F.transform("marks", mark)).alias("node"), *measures).select("alone", "node.*", *measures)
    grouped = turns.where("not alone").groupBy("digest").agg(
        *[F.first(name).alias(name) for name in ("parent", "depth", "chars")], *[combine(name).alias(name) for name, combine in measures.items()])
    return turns.where("alone").drop("alone").unionByName(grouped)


def _joined_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Neighbouring ids of one node joined by commas, RUN_IDS at most."""
    for batch in batches:
        digests, ids = batch["digest"].to_pylist(), batch["conv_id"].to_pylist()
        starts = [0]
        for i in range(1, len(ids)):
            if digests[i] != digests[i - 1] or i - starts[-1] == RUN_IDS:
                starts.append(i)
        runs = [(a, ids[a:b]) for a, b in zip(starts, [*starts[1:], len(ids)]) if a < b]
        yield pa.RecordBatch.from_arrays([pa.array([digests[a] for a, _ in runs], pa.binary()), pa.array([run[0] for _, run in runs], pa.int64()),
                                          pa.array([",".join(map(str, run)) for _, run in runs], pa.string())], names=["digest", "first_id", "ids"])


def _hashed_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's runs in order; only the hash state is held, however many ids a node has."""
    node, state = None, None

    def done(found: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([x for x, _ in found], pa.binary()), pa.array([x for _, x in found], pa.string())], names=["digest", "ends_sha256"])

    for batch in batches:
        found = []
        for digest, ids in zip(batch["digest"].to_pylist(), batch["ids"].to_pylist()):
            if digest == node:
                state.update(b"," + ids.encode())
                continue
            if state:
                found.append((node, state.hexdigest()))
            node, state = digest, hashlib.sha256(ids.encode())
        yield done(found)
    if state:
        yield done([(node, state.hexdigest())])


def _ends(members: DataFrame) -> DataFrame:
    """(digest, ends_sha256): a hash over the ids of the conversations that end at a node, in ascending order."""
    ids = members.select(F.col("member.last").alias("digest"), "member.conv_id")
    runs = ids.repartitionByRange("digest", "conv_id").sortWithinPartitions("digest", "conv_id").mapInArrow(
        _joined_runs, "digest binary, first_id bigint, ids string")
    return runs.repartition("digest").sortWithinPartitions("digest", "first_id").mapInArrow(_hashed_runs, "digest binary, ends_sha256 string")


def prefix_trie(conversations: DataFrame, id_col: str = "conv_id", turns_col: str = "turns", block_turns: int = BLOCK_TURNS) -> DataFrame:
    """One row per distinct beginning (node) of the conversations, the empty one included.

    ``turns_col`` is an array of (role, text) in order; null roles and texts
    count as empty, a null array as no turns.  A node's members are the
    conversations that begin with it.  Columns: ``conv_id``, the smallest
    member; ``depth``, the number of turns; ``parent_conv_id``, that of the node
    a turn shorter; ``n_convs``; ``n_children``; and over the node and all below
    it ``n_leaves`` and ``saved_tokens``, the characters that storing each node
    once saves; ``ends_sha256``, a hash of the ids that end here.

    Repeated rows count once; rows with one id and different turns are several
    conversations.  Rows without an id are left out.  No rows give no nodes.
    """
    checkpoint_root(conversations.sparkSession)
    turns = conversations.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("bigint").alias("conv_id"), F.col(turns_col).alias("turns"))
    blocks = turns.mapInArrow(_cut_into_blocks(block_turns), "member struct<conv_id: bigint, last: binary>, above binary, whole binary, depth bigint, marks array<struct<digest: binary, chars: bigint>>")
    blocks = blocks.dropDuplicates(["member", "whole"]).checkpoint()

    # Copies of a block become one; a block is alone if all that go on from the one above share it.
    groups = blocks.groupBy("whole").agg(*[F.first(name).alias(name) for name in ("above", "depth", "marks")], F.count("*").alias("n_convs"), F.min("member").alias("owner")).checkpoint()
    alone = groups.where("above is not null").groupBy("above").count().where("count = 1").select("above", F.lit(True).alias("alone"))
    first = groups.where("above is null").withColumn("alone", F.lit(False))
    later = groups.where("above is not null").join(alone, "above", "left").withColumn("alone", F.coalesce("alone", F.lit(False)))
    groups = first.unionByName(later).checkpoint()
    nodes = _to_nodes(groups, {"n_convs": F.sum, "owner": F.min})
    children = nodes.where("parent is not null").groupBy("parent").agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children.withColumnRenamed("parent", "digest"), "digest", "left").fillna(0, ["n_children"])
    nodes = nodes.withColumn("saved", (F.col("n_convs") - 1) * F.col("chars")).checkpoint()

    # Each conversation's own chain, summed over the members of every node.
    owned = nodes.groupBy(F.col("owner").alias("member")).agg(F.sum("saved").alias("below"), F.count_if(F.col("n_children") == 0).alias("n_leaves"))
    sums = blocks.select("member", "whole").join(owned, "member").groupBy("whole").agg(F.sum("below").alias("below"), F.sum("n_leaves").alias("n_leaves"))
    sums = _to_nodes(groups.drop("n_convs", "owner").join(sums, "whole"), {"below": F.sum, "n_leaves": F.sum}).select("digest", "below", "n_leaves")

    chain = Window.partitionBy("owner").orderBy("depth")
    above = F.coalesce(F.sum("saved").over(chain.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    nodes = nodes.withColumns({"owned_above": above, "parent_owner": F.lag("owner").over(chain)["conv_id"]})
    # The first node of a chain hangs on another conversation's, or on the root, which the smallest one owns.
    root = nodes.where("depth = 0").select("owner.conv_id").head()
    tops = nodes.where("parent_owner is null and depth > 1").select("digest", "parent")
    hung = tops.join(nodes.select(F.col("digest").alias("parent"), F.col("owner.conv_id").alias("top_owner")), "parent").select("digest", "top_owner")
    parent = F.when(F.col("depth") == 1, F.lit(root and root.conv_id).cast("bigint")).otherwise(F.coalesce("parent_owner", "top_owner"))
    members = blocks.where("whole = member.last").select("member")
    found = nodes.join(sums, "digest").join(hung, "digest", "left").join(_ends(members), "digest", "left")
    return found.select(
        F.col("owner.conv_id").alias("conv_id"), "depth", parent.alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
        (F.col("below") - F.col("owned_above")).alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
