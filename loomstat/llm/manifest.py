"""A Merkle manifest of a table: one digest for all of it, and a proof for every row.

Every row is a leaf. The leaves of a group stand in the order of their keys; runs of 16
neighbouring nodes are replaced by the digest of their digests until one node is left, and
the groups' nodes, in the order of the groups, are reduced to the root in the same way.

* Leaves are not sorted. The keys of a group become a bitmap of its non-empty 64-bit words;
  a directory holds the number of rows before each word, so a leaf's place is a lookup and
  a count of bits.
* A node knows its place, hence its slot under a node two levels up. Nodes meet in groups of
  at most 256, whichever group holds most rows, and every pass leaves one node of 256.
* On the way back each of those groups is joined by the siblings above it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loomstat.llm.stored import stored

RUN = 16  # nodes below one node
STEPS = 2  # levels reduced in one pass
NODE = "tree string, place long, size long, digest string"
NO_KEY = -(1 << 58)  # the bitmap word of rows without a key, below all others


def row_digest(columns: Sequence[str | Column]) -> Column:
    """SHA-256 (lowercase hexadecimal) of the values in order: ``-`` for null, else UTF-8 length, ``:``, value."""
    texts = [(F.col(f"`{c}`") if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


# ---------------------------------------------------------------- places by bitmap and rank

def _sum_before(group: Sequence[str], order: str) -> Column:
    return F.coalesce(F.sum("rows").over(Window.partitionBy(*group).orderBy(order).rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0))


def _directory(words: DataFrame) -> DataFrame:
    """Add ``before`` to (tree, word, rows): the rows of the tree in smaller words.

    Words are summed up by ranges of 2^16, those by ranges of 2^16 again, so no group here
    has more than 65,536 entries whatever the keys are.
    """
    low, high = words.agg(F.min("word"), F.max("word")).first()
    if low is None or high - low < 1 << 16:
        return words.withColumn("before", _sum_before(["tree"], "word"))
    blocks = words.withColumn("block", F.shiftright("word", 16))
    above = _directory(blocks.groupBy("tree", F.col("block").alias("word")).agg(F.sum("rows").alias("rows")))
    above = above.select("tree", F.col("word").alias("block"), F.col("before").alias("block_before"))
    return blocks.withColumn("before", _sum_before(["tree", "block"], "word")).join(above, ["tree", "block"]).select(
        *words.columns, (F.col("before") + F.col("block_before")).alias("before"))


def placed(leaves: DataFrame) -> DataFrame:
    """Add ``place`` (from 0, by ascending ``id``) within its ``tree`` to every leaf, and the tree's ``size``.

    Leaves without id come first; leaves that share an id stand in the order of their digests.
    """
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("id").bitwiseAND(63).cast("int"))
    lower = F.bitwise_not(F.call_function("shiftleft", F.lit(-1).cast("long"), F.col("id").bitwiseAND(63).cast("int")))
    leaves = leaves.withColumn("word", F.coalesce(F.shiftright("id", 6), F.lit(NO_KEY)))
    words = stored(leaves.groupBy("tree", "word").agg(
        F.coalesce(F.bit_or(bit), F.lit(0)).cast("long").alias("bits"), F.count("*").alias("rows")), "bitmaps")
    sizes = words.groupBy("tree").agg(F.sum("rows").alias("size"))
    found = leaves.join(_directory(words).join(sizes, "tree"), ["tree", "word"])
    plain = F.col("rows") == F.bit_count("bits")
    columns = [c for c in leaves.columns if c != "word"]
    single = found.where(plain).select(*columns, "size", (F.col("before") + F.bit_count(
        F.col("bits").bitwiseAND(lower))).alias("place"))
    if words.where(~plain).isEmpty():
        return single
    turn = F.row_number().over(Window.partitionBy("tree", "word").orderBy("id", "digest")) - 1
    return single.unionByName(found.where(~plain).select(*columns, "size", (F.col("before") + turn).alias("place")))


def _numbered(nodes: DataFrame) -> DataFrame:
    """The trees' last nodes as leaves of one tree, in the order of ``tree``; ``below`` names the old tree."""
    parts = stored(nodes.select("tree", "digest").repartitionByRange("tree").withColumn(
        "part", F.spark_partition_id()), "groups")
    counts = parts.groupBy("part").agg(F.count("*").alias("rows"))
    starts = counts.select("part", _sum_before([], "part").alias("before"), F.sum("rows").over(Window.partitionBy()).alias("size"))
    turn = F.row_number().over(Window.partitionBy("part").orderBy("tree")) - 1
    return parts.join(F.broadcast(starts), "part").select(
        F.lit("").alias("tree"), (F.col("before") + turn).alias("place"), "size", "digest", F.col("tree").alias("below"))


# ---------------------------------------------------------------- up and down the trees

def _levels(nodes: pa.Table) -> list[list[str]]:
    """Up to 256 neighbouring nodes by slot, and the levels above them as far as this pass goes."""
    slots = [""] * len(nodes)
    for place, digest in zip(nodes["place"].to_pylist(), nodes["digest"].to_pylist()):
        slots[place % RUN**STEPS] = digest
    levels, size = [slots], nodes["size"][0].as_py()
    while len(levels) <= STEPS and size > 1:
        levels.append([_digest("".join(levels[-1][i : i + RUN])) for i in range(0, len(levels[-1]), RUN)])
        size = -(-size // RUN)
    return levels


def _siblings(levels: list[list[str]], slot: int) -> list[str]:
    """What stands left and right of a node in its run, level by level."""
    found = []
    for level in levels[:-1]:
        first = slot - slot % RUN
        found += ["".join(level[first:slot]), "".join(level[slot + 1 : first + RUN])]
        slot //= RUN
    return found


def _folded(digest: str, siblings: list[str]) -> str:
    for left, right in zip(siblings[::2], siblings[1::2]):
        digest = _digest(left + digest + right)
    return digest


def _chunk() -> Column:
    return F.floor(F.col("place") / RUN**STEPS).alias("chunk")


def _reduced(nodes: DataFrame) -> list[DataFrame]:
    """The nodes of every pass, from the given ones to one node per tree."""

    def rise(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        size = group["size"][0].as_py()
        for _ in range(STEPS):
            size = -(-size // RUN)
        return pa.table({"tree": [key[0].as_py()], "place": [key[1].as_py()], "size": [size], "digest": _levels(group)[-1]},
                        pa.schema([("tree", pa.string()), ("place", pa.int64()), ("size", pa.int64()), ("digest", pa.string())]))

    passes = [nodes]
    largest = nodes.agg(F.max("size")).first()[0] or 0
    while largest > 1 or len(passes) == 1:
        passes.append(stored(passes[-1].select("tree", "place", "size", "digest").groupBy("tree", _chunk()).applyInArrow(
            rise, NODE), "nodes"))
        largest = -(-largest // RUN**STEPS)
    return passes


def _descended(passes: list[DataFrame], top: DataFrame) -> DataFrame:
    """Siblings up to the root for the nodes of the second pass; ``top`` has them for each tree's last node."""
    schema = "tree string, place long, path array<string>, subroot string"

    def sink(key: tuple[pa.Scalar, ...], nodes: pa.Table, above: pa.Table) -> pa.Table:
        levels, path = _levels(nodes), above["path"][0].as_py()
        places = nodes["place"].to_pylist()
        return pa.table({"tree": nodes["tree"], "place": nodes["place"],
                         "path": pa.array([_siblings(levels, p % RUN**STEPS) + path for p in places], pa.list_(pa.string())),
                         "subroot": pa.array([above["subroot"][0].as_py()] * len(places), pa.string())})

    for nodes in reversed(passes[1:-1]):
        top = nodes.select("tree", "place", "size", "digest").groupBy("tree", _chunk()).cogroup(
            top.groupBy("tree", F.col("place").alias("chunk"))).applyInArrow(sink, schema)
    return top


def manifest(docs: DataFrame, columns: Sequence[str], key: str = "doc_id", group: str = "source",
             shown: Mapping[str, Column] | None = None, proofs: bool = False) -> DataFrame:
    """The leaf, proof and root of every row, and whether what is ``shown`` for it is the row itself.

    ``columns`` make up a leaf; ``key`` (an integer) orders the leaves of one ``group``.
    ``shown`` maps some of ``columns`` to what a copy under test holds instead; by default the
    rows are compared with themselves. Returns ``key``, leaf, subroot (of the row's group),
    root, proof_sha256 (of all siblings on the way up, left to right), folded_root (what
    the shown row and the original siblings give) and verified; with ``proofs`` also proof,
    the siblings as pairs of what stands left and right.

    Every row is a leaf, also repeated ones: rows that share a key stand in the order of their
    digests, rows without one come first, and null is the first group. An empty table gives
    an empty result. Other columns are ignored.
    """
    shown = dict(shown or {})
    leaves = stored(docs.select(
        F.coalesce(F.concat(F.lit("="), F.col(f"`{group}`").cast("string")), F.lit("")).alias("tree"),
        F.col(f"`{key}`").cast("long").alias("id"), row_digest(columns).alias("digest"),
        row_digest([shown.get(c, c) for c in columns]).alias("shown")), "leaves")
    passes = _reduced(stored(placed(leaves), "places"))
    groups = _numbered(passes[-1])
    upper = _reduced(stored(groups, "groups"))
    last = upper[-1].first()
    root = last.digest if last else None
    no_path = F.array().cast("array<string>")
    tops = _descended([None, *upper], upper[-1].select("tree", "place", no_path.alias("path"), F.lit(None).cast("string").alias("subroot")))
    tops = tops.join(upper[0].select("place", "below", "digest"), "place").select(
        F.col("below").alias("tree"), F.lit(0).cast("long").alias("place"), "path", F.col("digest").alias("subroot"))

    fields = [("id", pa.int64()), ("leaf", pa.string()), ("subroot", pa.string()), ("root", pa.string()),
              ("proof_sha256", pa.string()), ("folded_root", pa.string()), ("verified", pa.bool_())]
    schema = "id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    if proofs:
        fields, schema = [*fields, ("proof", pa.list_(pa.string()))], schema + ", proof array<string>"

    def prove(key: tuple[pa.Scalar, ...], nodes: pa.Table, above: pa.Table) -> pa.Table:
        levels, path, subroot = _levels(nodes), above["path"][0].as_py(), above["subroot"][0].as_py()
        rows = []
        for id_, place, leaf, seen in zip(*[nodes[c].to_pylist() for c in ("id", "place", "digest", "shown")]):
            siblings = _siblings(levels, place % RUN**STEPS) + path
            folded = _folded(seen, siblings)
            rows.append((id_, leaf, subroot, root, _digest("".join(siblings)), folded, folded == root, siblings))
        return pa.table([pa.array(values, kind) for values, (_, kind) in zip(zip(*rows), fields)], pa.schema(fields))

    proven = passes[0].groupBy("tree", _chunk()).cogroup(
        _descended(passes, tops).groupBy("tree", F.col("place").alias("chunk"))).applyInArrow(prove, schema)
    return proven.withColumnRenamed("id", key)
