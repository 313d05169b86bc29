"""Near-duplicate documents: SetSketch registers, banding, likelihood, and a check on full sets.

1. Every text becomes its set of word shingles. The set gives a fingerprint and a sketch
   of registers: per register the smallest of the set's exponentially distributed hash
   values on a logarithmic scale, truncated to one byte. Registers of a union are the
   register-wise maxima, so sketches merge.
2. Texts with equal sets are one class from here on, however many copies there are.
3. Classes that agree on all registers of a band share a bucket. Within a bucket, classes
   are compared with one leader, not with each other.
4. A candidate pair stays unless its registers make the wanted similarity very unlikely
   (likelihood ratio); what stays is decided on the full sets, fetched for candidates only.
5. Classes of a bucket that are still unconnected are then compared with each other, in
   blocks, so no pair that shares a bucket is left out.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstat.llm.arrow_text import mix, slices, utf8
from loomstat.llm.components import connected_components
from loomstat.llm.shingles import shingle_sets
from loomstat.llm.stored import flags, stored, with_flag

# 32 bands of 5 registers: a pair of similarity 0.8 shares no band in 3 of a million cases.
BANDS, ROWS = 32, 5
LOG_BASE = 1.1  # ratio of neighbouring register steps
RATE = 20.0  # of the exponential values; keeps one-element sets above the lowest register
# Pairs whose best similarity at or above the wanted one is e^8 times less likely than the best overall go.
MAX_LOG_RATIO = 8.0
LEAST_EQUAL = 0.6  # share of equal registers; expected is at least the similarity
BLOCK = 2000  # classes of one bucket compared in one step

_rng = np.random.Generator(np.random.PCG64(77))
_FACTORS = _rng.integers(0, 2**32, BANDS * ROWS, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _rng.integers(0, 2**32, BANDS * ROWS, dtype=np.uint32)


def registers(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of ``BANDS * ROWS`` one-byte registers per set; an empty set has only zeros."""
    out = np.zeros((len(offsets) - 1, BANDS * ROWS), np.uint8)
    filled = np.flatnonzero(np.diff(offsets))
    if not len(filled):
        return out
    high, starts = (values >> np.uint64(32)).astype(np.uint32), offsets[filled]
    for k in range(BANDS * ROWS):
        least = np.minimum.reduceat(high * _FACTORS[k] + _SHIFTS[k], starts)
        value = -np.log1p(-(least + 0.5) / 2**32) / RATE
        out[filled, k] = np.clip(np.floor(1 - np.log(value) / np.log(LOG_BASE)), 0, 255)
    return out


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each set's values modulo 2^64, as signed integers."""
    ends = np.append(np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64))
    return np.diff(ends[offsets]).view(np.int64)


def _sketches(docs: DataFrame, width: int) -> DataFrame:
    """(doc_id, n, f1, f2, sketch): set size, 128-bit fingerprint of the set, registers."""

    def run(batches):
        for batch in batches:
            for part in slices(batch):
                values, offsets = shingle_sets(*utf8(part["text"]), width)
                rows = registers(values, offsets)
                yield pa.RecordBatch.from_arrays([
                    part["doc_id"], pa.array(np.diff(offsets)),
                    pa.array(_sums(values, offsets)), pa.array(_sums(mix(values ^ np.uint64(0x5851F42D4C957F2D)), offsets)),
                    pa.array([r.tobytes() for r in rows], pa.binary())], ["doc_id", "n", "f1", "f2", "sketch"])

    return docs.mapInArrow(run, "doc_id long, n long, f1 long, f2 long, sketch binary")


def _sets(docs: DataFrame, width: int) -> DataFrame:
    """(doc_id, shingles): the full set of every text as an ascending array of hashes."""

    def run(batches):
        for batch in batches:
            for part in slices(batch):
                values, offsets = shingle_sets(*utf8(part["text"]), width)
                values = values ^ np.uint64(1 << 63)  # ascending as signed integers too
                arrays = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values.view(np.int64)))
                yield pa.RecordBatch.from_arrays([part["doc_id"], arrays], ["doc_id", "shingles"])

    return docs.mapInArrow(run, "doc_id long, shingles array<long>")


def _likely(x: np.ndarray, y: np.ndarray, n_x: np.ndarray, n_y: np.ndarray, similarity: float) -> np.ndarray:
    """Can the sketched sets ``x[i]`` and ``y[i]`` have ``similarity`` or more, by their registers?"""
    grid = np.linspace(0.0, 1.0, 101)

    def chance(share: np.ndarray) -> np.ndarray:
        """That one register exceeds the other, if ``share`` of the union's elements are in its set alone."""
        return np.clip(-np.log1p(-np.clip(share, 0, 1) * (LOG_BASE - 1) / LOG_BASE) / np.log(LOG_BASE), 1e-9, 1)

    above, below = (x > y).sum(1)[:, None], (x < y).sum(1)[:, None]
    share = (n_x / (n_x + n_y))[:, None]
    p, q = chance(share - (1 - share) * grid), chance(1 - share - share * grid)
    fit = above * np.log(p) + below * np.log(q) + (x.shape[1] - above - below) * np.log(np.clip(1 - p - q, 1e-9, 1))
    possible = grid <= np.minimum(share, 1 - share) / np.maximum(share, 1 - share) + 0.01
    fit = np.where(possible, fit, -np.inf)
    return fit.max(1) - fit[:, grid >= similarity - 1e-9].max(1) <= MAX_LOG_RATIO


def _likely_udf(similarity: float):
    @F.pandas_udf("boolean")
    def likely(a: pd.Series, b: pd.Series, n_a: pd.Series, n_b: pd.Series) -> pd.Series:
        x, y = (np.frombuffer(b"".join(s), np.uint8).reshape(len(s), BANDS * ROWS) for s in (a, b))
        return pd.Series(_likely(x, y, n_a.to_numpy(float), n_b.to_numpy(float), similarity))

    return likely


def _leader_pairs(members: DataFrame, sketch: DataFrame, similarity: float) -> DataFrame:
    """Likely pairs (a, b) of every bucket's smallest class with each of the others."""
    lead = members.groupBy("bucket").agg(F.min("rep").alias("a"))
    pairs = members.join(lead, "bucket").where("rep != a").select("a", F.col("rep").alias("b")).distinct()
    both = pairs.join(sketch.toDF("a", "n_a", "sketch_a"), "a").join(sketch.toDF("b", "n_b", "sketch_b"), "b")
    return both.where(_likely_udf(similarity)("sketch_a", "sketch_b", "n_a", "n_b")).select("a", "b")


def _open_links(docs: DataFrame, members: DataFrame, sketch: DataFrame, labels: DataFrame,
                width: int, similarity: float) -> DataFrame:
    """Links (a, b) among the classes of a bucket that are not connected yet.

    Buckets are cut into blocks of about ``BLOCK`` classes, and every two blocks meet in
    one comparison of register matrices. Classes with a likely partner there get their
    full sets and meet again; only confirmed links leave a task, never the pairs compared.
    """
    own = members.join(labels.withColumnRenamed("node", "rep"), "rep", "left").select(
        "bucket", "band", "rep", F.coalesce("component", "rep").alias("own"))
    still_open = own.groupBy("bucket").agg(
        F.min("own").alias("x"), F.max("own").alias("y"), F.count("*").alias("size")).where("x < y")
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    met = own.join(still_open, "bucket").withColumn("mine", F.pmod(F.xxhash64("rep"), blocks).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    cell = F.xxhash64("bucket", F.least("mine", "other"), F.greatest("mine", "other"))
    dealt = met.select(cell.alias("cell"), "band", "rep", "own", "mine").join(sketch, "rep")
    hopeful = stored(_by_cell(dealt, lambda t: _compare(t, similarity), "cell long, band int, rep long, own long, mine int"),
                     "hopeful")
    full = hopeful.join(sketch, "rep").join(_sets_of(docs, hopeful.select("rep"), width).toDF("rep", "shingles"), "rep")
    return _by_cell(full, lambda t: _compare(t, similarity), "a long, b long")


def _by_cell(dealt: DataFrame, compare, schema: str) -> DataFrame:
    """Apply ``compare`` to the rows of each cell."""

    def run(batches):
        kept = None  # rows come sorted by cell; a cell may go on in the next batch
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if kept is None else pa.concat_tables([kept, table])
            cells = table["cell"].to_numpy()
            cuts = np.concatenate([[0], np.flatnonzero(cells[1:] != cells[:-1]) + 1])
            for start, end in zip(cuts[:-1], cuts[1:]):
                if end - start > 1:
                    yield from compare(table.slice(start, end - start)).to_batches()
            kept = table.slice(cuts[-1])
        if kept is not None and len(kept) > 1:
            yield from compare(kept).to_batches()

    return dealt.repartition("cell").sortWithinPartitions("cell", "rep").mapInArrow(run, schema)


def _compare(rows: pa.Table, similarity: float) -> pa.Table:
    """Compare the classes of one cell whose components differ.

    Without a column of full sets, returns the rows that have a likely partner. With it,
    returns confirmed links, and skips pairs that earlier links of the cell have connected.
    """
    rep, own, mine, n = (rows[c].to_numpy() for c in ("rep", "own", "mine", "n"))
    own = own.copy()
    x = np.frombuffer(b"".join(rows["sketch"].to_pylist()), np.uint8).reshape(len(rep), BANDS * ROWS)
    banded = np.ascontiguousarray(x[:, : (rows["band"][0].as_py()) * ROWS]).reshape(len(rep), -1, ROWS)
    if "shingles" in rows.column_names:
        column = rows["shingles"].combine_chunks()
        n = column.value_lengths().to_numpy()
        flat, at = column.flatten().to_numpy(), np.concatenate([[0], np.cumsum(n)])
    one_block = mine.min() == mine.max()
    hopeful, links = np.zeros(len(rep), bool), []
    for i in range(len(rep) - 1):
        rest = np.arange(i + 1, len(rep))
        rest = rest[(own[rest] != own[i]) & (one_block | (mine[rest] != mine[i]))]
        rest = rest[100 * np.minimum(n[rest], n[i]) >= round(100 * similarity) * np.maximum(n[rest], n[i])]
        if len(rest):  # fewer equal registers than this are unlikely enough on their own
            rest = rest[(x[rest] == x[i]).sum(1) >= LEAST_EQUAL * x.shape[1]]
        if len(rest):  # pairs that share an earlier band are compared there
            rest = rest[~(banded[rest] == banded[i]).all(2).any(1)]
        if len(rest):
            rest = rest[_likely(np.broadcast_to(x[i], (len(rest), x.shape[1])), x[rest],
                                np.full(len(rest), float(n[i])), n[rest].astype(float), similarity)]
        if not len(rest):
            continue
        if "shingles" not in rows.column_names:
            hopeful[i] = True
            hopeful[rest] = True
            continue
        mine_set = flat[at[i] : at[i + 1]]
        theirs = np.concatenate([flat[at[j] : at[j + 1]] for j in rest])
        hit = mine_set[np.minimum(np.searchsorted(mine_set, theirs), len(mine_set) - 1)] == theirs
        both = np.add.reduceat(hit, np.concatenate([[0], np.cumsum(n[rest])[:-1]]), dtype=np.int64)
        for j in rest[100 * both >= round(100 * similarity) * (n[i] + n[rest] - both)]:
            if own[j] != own[i]:
                links.append((rep[i], rep[j]))
                own[own == own[j]] = own[i]
    if "shingles" in rows.column_names:
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})
    return rows.filter(pa.array(hopeful)).select(["cell", "band", "rep", "own", "mine"])


def _sets_of(docs: DataFrame, names: DataFrame, width: int) -> DataFrame:
    """(doc_id, shingles) of the documents named by the only column of ``names``, and of few others."""
    named = flags(names, F.xxhash64(names.columns[0]))
    wanted = with_flag(docs.where("doc_id is not null"), F.xxhash64("doc_id"), named, "wanted").where("wanted")
    return stored(_sets(wanted.select("doc_id", "text"), width), "shingles")


def _confirmed(docs: DataFrame, likely: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs of ``likely`` that are similar enough by their full sets, read for them only."""
    likely = stored(likely, "likely")
    sets = _sets_of(docs, likely.select(F.explode(F.array("a", "b")).alias("rep")), width)
    common = F.size(F.array_intersect("set_a", "set_b"))
    sized = likely.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b").select(
        "a", "b", common.alias("both"), (F.size("set_a") + F.size("set_b")).alias("sizes"))
    return sized.where(F.col("both") * 100 >= (F.col("sizes") - F.col("both")) * percent).select("a", "b")


def _links(docs: DataFrame, classes: DataFrame, width: int, similarity: float) -> DataFrame:
    """(node, component) of the classes that link with another class."""
    percent = round(100 * similarity)
    keys = [F.xxhash64(F.lit(k), F.expr(f"substring(sketch, {k * ROWS + 1}, {ROWS})")) for k in range(BANDS)]
    banded = classes.select("rep", F.posexplode(F.array(*keys)).alias("band", "bucket"))
    shared = banded.groupBy("bucket").agg(F.min("rep").alias("x"), F.max("rep").alias("y")).where("x < y")
    members = stored(banded.join(shared.select("bucket"), "bucket"), "buckets")
    sketch = classes.select("rep", "n", "sketch")
    links = stored(_confirmed(docs, _leader_pairs(members, sketch, similarity), width, percent), "links")
    rest = _open_links(docs, members, sketch, connected_components(links), width, similarity)
    return connected_components(links.union(rest))


def near_duplicates(docs: DataFrame, width: int = 5, similarity: float = 0.8) -> DataFrame:
    """Group documents whose word-shingle sets have a Jaccard similarity of ``similarity`` or more.

    ``docs`` has doc_id (long) and text; other columns are ignored. Returns one row per row
    of ``docs``: doc_id, n_shingles (size of the set), component_id (smallest doc_id
    reachable over links, itself included) and kept (doc_id = component_id).

    Null and blank texts have an empty set and link with nothing. Rows that share a doc_id
    are one document. A row without doc_id is never linked: its component_id is null and it
    is kept. An empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    base = stored(_sketches(docs, width), "sketches")
    classes = stored(base.where("n > 0 and doc_id is not null").groupBy("f1", "f2", "n").agg(
        F.min("doc_id").alias("rep"), F.any_value("sketch").alias("sketch")), "classes")
    linked = _links(docs, classes, width, similarity)
    grouped = classes.join(linked, F.col("rep") == F.col("node"), "left").select(
        F.col("f1").alias("g1"), F.col("f2").alias("g2"), F.col("n").alias("gn"),
        F.coalesce("component", "rep").alias("component"))
    same = (F.col("f1") == F.col("g1")) & (F.col("f2") == F.col("g2")) & (F.col("n") == F.col("gn"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return base.select("doc_id", "n", "f1", "f2").join(grouped, same, "left").select(
        "doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def near_duplicates_job(spark: SparkSession, data_dir: str, width: int = 4, similarity: float = 0.8) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table, on sets of four-word shingles."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), width, similarity)
