"""Near-duplicate vectors: sorted passes with neighbour windows, then an exact count of each group's links.

1. Equal vectors are one class from here on, however many copies there are.
2. Each pass gives every class a string of one-bit hashes, the sides of random planes on which it
   lies, sorts the classes by that string and compares each with a bounded number of classes
   before it. A plane goes through the middle of the range it cuts, so a dense topic is cut as
   finely as the rest. Strings are sorted so that those next to each other differ in one bit.
3. Larger and denser tables need more passes. Their number comes from pairs made at exactly the
   threshold around vectors of the table: passes are added until such pairs meet.
4. Links found in all passes are joined into components, and all links inside a component are
   counted in blocks of vectors; tasks return counts, never pairs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstat.llm.components import connected_components
from loomstat.llm.stored import stored

# Share of the made pairs that may meet in no pass.
MISSED = 0.00025
# Tight groups that planes cut apart need some passes to grow together again.
LEAST_PASSES = 8
# Vectors that planes and passes are chosen from: at most so many, with so many components in all.
SAMPLE, SAMPLE_VALUES = 1 << 15, 1 << 23
# A plane needs so many sampled vectors for its middle; below that, the middle of the wider range serves.
LEAST_SAMPLED = 16
BLOCK = 2000
# So many neighbouring hash strings are sorted and compared by one task, with the next one behind them.
STRINGS_TOGETHER = 8


def _matrix(column: pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; first by the largest component, so squares stay finite."""
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(1, keepdims=True))


@dataclass
class _Pass:
    """Random planes, one for each halving, where they cut every range, and how many classes before it each one meets."""

    planes: np.ndarray
    middles: list[np.ndarray]  # for each halving, one for every range known from the sample
    window: int

    def places(self, unit: np.ndarray) -> np.ndarray:
        """The place of every vector's hash string in the sorted order, in which neighbours differ in one bit."""
        sides = unit @ self.planes
        at = np.zeros(len(unit), np.int64)
        for k, middle in enumerate(self.middles):
            known = at >> (k - (len(middle).bit_length() - 1))
            at = at << 1 | (sides[:, k] > middle[known])
        for shift in (1, 2, 4, 8, 16, 32):  # the bits are read as a Gray code
            at ^= at >> shift
        return at


def _new_pass(sample: np.ndarray, halvings: int, window: int, random: np.random.Generator) -> _Pass:
    found = _Pass(random.standard_normal((sample.shape[1], halvings)), [], window)
    sides, at, ranges = sample @ found.planes, np.zeros(len(sample), np.int64), 1
    for k in range(halvings):
        order = np.lexsort((sides[:, k], at))
        ends = np.searchsorted(at[order], np.arange(ranges + 1))
        middle = np.minimum((ends[:-1] + ends[1:]) // 2, len(sample) - 1)
        found.middles.append(sides[order[middle], k])
        if len(sample) >= 2 * ranges * LEAST_SAMPLED:
            at = at << 1 | (sides[:, k] > found.middles[-1][at])
            ranges *= 2
    return found


def _window(classes: int) -> int:
    """Classes to compare each one with: few in a small table, so that its parts spread over the tasks."""
    return int(min(3072.0, max(192.0, 3 * classes**0.5)))


def choose_passes(sample: np.ndarray, classes: int, threshold: float, seed: int) -> list[_Pass]:
    """Passes for a table of ``classes`` vectors like those of ``sample`` (rows of length 1)."""
    random = np.random.Generator(np.random.PCG64([seed, sample.shape[1]]))
    window = _window(classes)
    if classes <= window:
        return [_Pass(np.zeros((sample.shape[1], 0)), [], window)]
    if sample.shape[1] == 1:  # the sign is all that tells these apart
        return [_Pass(np.ones((1, 1)), [np.zeros(1)], window)]
    # Three strings' classes fit into a window, so those of neighbouring strings meet also where strings are uneven.
    halvings = int(np.ceil(np.log2(3 * classes / window)))
    picked = random.permutation(len(sample))[:4096]
    one = sample[picked]
    other = random.standard_normal(one.shape)
    other = _unit(other - (other * one).sum(1, keepdims=True) * one)
    other = threshold * one + max(0.0, 1 - threshold**2) ** 0.5 * other
    # Inside a tight group a vector may also meet another one that links with both; a few of them are tried.
    pairs, places = [np.arange(len(one))], [picked]
    for start in range(0, len(one), 256):
        near = one[start : start + 256] @ sample.T >= threshold
        near &= other[start : start + 256] @ sample.T >= threshold
        pair, place = np.nonzero(near & (np.cumsum(near, 1, np.int32) <= 16))
        pairs.append(pair + start)
        places.append(place)
    pair, place = np.concatenate(pairs), np.concatenate(places)
    passes, apart = [], np.ones(len(one), bool)
    while len(passes) < LEAST_PASSES or apart.sum() > MISSED * len(one):
        passes.append(_new_pass(sample, halvings, window, random))
        apart[pair[np.abs(passes[-1].places(sample)[place] - passes[-1].places(other)[pair]) <= 1]] = False
    return passes


def _passes(classes: DataFrame, threshold: float, seed: int) -> dict[int, list[_Pass]]:
    """The passes for every vector length."""
    found = {}
    for dims, n in classes.groupBy("size").count().collect():
        most = min(SAMPLE, max(1024, SAMPLE_VALUES // dims))
        part = F.pmod("h2", F.lit(1 << 30)) < int(min(1.0, most / n) * (1 << 30))
        small = n <= _window(n)
        sample = np.ones((1, dims)) if small else _unit(_matrix(
            classes.where((F.col("size") == dims) & part).select("vector").toArrow()["vector"]))
        found[dims] = choose_passes(sample, n, threshold, seed)
    return found


@dataclass
class _Neighbours:
    """The last classes of a sorted order, and which of them links have joined."""

    rep: np.ndarray
    unit: np.ndarray
    group: np.ndarray

    def links(self, rep: np.ndarray, unit: np.ndarray, window: int, threshold: float) -> tuple[np.ndarray, np.ndarray]:
        """Links of the next classes with the ``window`` before each, without those between classes already joined."""
        new, ones, others = len(self.rep), [], []
        first = self.group.max(initial=-1) + 1
        self.rep, self.unit = np.concatenate([self.rep, rep]), np.concatenate([self.unit, unit])
        group = np.concatenate([self.group, np.arange(first, first + len(rep))])
        for start in range(new, len(group), 256):
            low = max(0, start - window)
            near = self.unit[start : start + 256] @ self.unit[low : start + 256].T >= threshold
            near &= np.arange(low, low + near.shape[1]) < np.arange(start, start + len(near))[:, None]
            for i in np.flatnonzero(near.any(1)):
                linked = np.flatnonzero(near[i]) + low
                groups, at = np.unique(group[linked], return_index=True)
                ones.append(np.full(len(groups), start + i))
                others.append(linked[at])
                group[start + i] = groups[0]
                if len(groups) > 1:
                    group[np.isin(group, groups)] = groups[0]
        none = [np.zeros(0, np.int64)]
        found = self.rep[np.concatenate(ones or none)], self.rep[np.concatenate(others or none)]
        self.rep, self.unit, self.group = self.rep[-window:], self.unit[-window:], group[-window:]
        return found


def _window_links(classes: DataFrame, threshold: float, seed: int) -> DataFrame:
    """Links (a, b) inside the neighbour windows of all passes, enough of them to join what they join."""
    shared = classes.sparkSession.sparkContext.broadcast(_passes(classes, threshold, seed))

    def keyed(batches):
        for batch in batches:
            if not len(batch):
                continue
            size = np.array(batch["size"])
            for dims in np.unique(size):
                rows = batch.filter(pa.array(size == dims))
                unit = _unit(_matrix(rows["vector"]))
                for k, turn in enumerate(shared.value[int(dims)]):
                    place = turn.places(unit)
                    part = place // STRINGS_TOGETHER
                    # The first string of a part also follows the part before, so no window ends at a task's border.
                    again = np.flatnonzero((place % STRINGS_TOGETHER == 0) & (part > 0))
                    for at, own in ((np.arange(len(rows)), part), (again, part[again] - 1)):
                        sent = rows.take(pa.array(at))
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(at), k, np.int32)), pa.array(own), pa.array(place[at]), sent["size"], sent["rep"],
                             sent["vector"]], ["pass", "part", "place", "size", "rep", "vector"])

    def compare(batches):
        last, before = None, None  # rows come sorted; a part may go on in the next batch
        for batch in batches:
            if not len(batch):
                continue
            at = np.stack([batch[c].to_numpy() for c in ("size", "pass", "part")])
            cuts = np.concatenate([[0], np.flatnonzero((at[:, 1:] != at[:, :-1]).any(0)) + 1, [len(batch)]])
            for start, end in zip(cuts[:-1], cuts[1:]):
                size, turn, _ = own = tuple(at[:, start].tolist())
                if own != last:
                    last, before = own, _Neighbours(np.zeros(0, np.int64), np.zeros((0, size)), np.zeros(0, np.int64))
                rows = batch.slice(start, end - start)
                a, b = before.links(rows["rep"].to_numpy(), _unit(_matrix(rows["vector"])), shared.value[size][turn].window, threshold)
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    kind = classes.schema["vector"].dataType.simpleString()
    spread = classes.mapInArrow(keyed, f"pass int, part long, place long, size int, rep long, vector {kind}")
    dealt = spread.repartition("size", "pass", "part").sortWithinPartitions("size", "pass", "part", "place", "rep")
    return dealt.mapInArrow(compare, "a long, b long")


def _link_counts(classes: DataFrame, labels: DataFrame, threshold: float) -> DataFrame:
    """(rep, links): vectors outside the class that each class of a component links with."""
    grouped = classes.join(labels, F.col("rep") == F.col("node")).select("component", "rep", "copies", "vector")
    sizes = grouped.groupBy(F.col("component").alias("c")).agg(F.count("*").alias("classes"))
    blocks = F.ceil(F.col("classes") / BLOCK).cast("int")
    met = grouped.join(sizes, F.col("component") == F.col("c")).withColumn(
        "mine", F.pmod(F.xxhash64("rep"), blocks).cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))

    def count(batches):
        kept = None  # rows come sorted by cell; a cell may go on in the next batch
        for batch in [*batches, None]:
            table = kept if batch is None else pa.Table.from_batches([batch])
            if batch is not None and kept is not None:
                table = pa.concat_tables([kept, table])
            if table is None or not len(table):
                continue
            cell = np.stack([table[c].to_numpy() for c in ("component", "low", "high")])
            cuts = np.concatenate([[0], np.flatnonzero((cell[:, 1:] != cell[:, :-1]).any(0)) + 1])
            cuts = np.append(cuts, len(table)) if batch is None else cuts
            for start, end in zip(cuts[:-1], cuts[1:]):
                part = table.slice(start, end - start)
                rep, mine, copies = (part[c].to_numpy() for c in ("rep", "mine", "copies"))
                vectors = _unit(_matrix(part["vector"]))
                linked = vectors @ vectors.T >= threshold
                np.fill_diagonal(linked, False)
                if cell[1, start] != cell[2, start]:  # rows of one block meet in that block's own cell
                    linked &= mine[:, None] != mine
                yield pa.RecordBatch.from_arrays([pa.array(rep), pa.array(linked @ copies)], ["rep", "links"])
            kept = table.slice(cuts[-1])

    low, high = F.least("mine", "other").alias("low"), F.greatest("mine", "other").alias("high")
    dealt = met.select("component", low, high, "mine", "rep", "copies", "vector").repartition(
        "component", "low", "high").sortWithinPartitions("component", "low", "high", "rep")
    return dealt.mapInArrow(count, "rep long, links long").groupBy("rep").agg(F.sum("links").alias("links"))


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.9, seed: int = 1) -> DataFrame:
    """Link vectors of cosine similarity ``threshold`` or more, computed in double precision.

    ``vectors`` has vec_id (long) and embedding (array of numbers); other columns are
    ignored. Returns one row per row: vec_id, n_links (other vectors linked with it),
    component_id (smallest vec_id reachable, itself included) and kept (vec_id = component_id).

    No pair below the threshold is linked. A pair at or above it can be missed only if it
    meets in no window and no chain of links joins it; passes are added until that is as rare as
    ``MISSED`` for pairs at the threshold, whatever the table's size and density. Null,
    empty and zero vectors, and those with null or non-finite components, link with nothing;
    neither do vectors of different lengths. A row without vec_id links with nothing and is kept.
    """
    # Single-precision vectors are stored and shuffled as such, which halves their size and loses nothing.
    single = vectors.schema["embedding"].dataType.simpleString() == "array<float>"
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"),
                          F.col("embedding").cast("array<float>" if single else "array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    # The hash stands for the vector: 128 bits, so that different vectors never share it in practice.
    # Adding zero makes -0.0 and 0.0 one value.
    plain = F.transform("vector", lambda x: x.cast("double") + F.lit(0.0))
    rows = stored(rows.select("vec_id", F.when(usable, F.xxhash64(plain)).alias("h1"),
                              F.when(usable, F.xxhash64(F.lit(1), plain)).alias("h2"),
                              F.when(usable, F.col("vector")).alias("vector")), "vectors")
    classes = stored(rows.where("h1 is not null").groupBy("h1", "h2").agg(
        F.min("vec_id").alias("rep"), F.count("*").alias("copies"), F.any_value("vector").alias("vector")).withColumn(
        "size", F.size("vector")), "vector-classes")
    labels = stored(connected_components(_window_links(classes, threshold, seed)), "vector-labels")
    counts = _link_counts(classes, labels, threshold)
    known = classes.select("h1", "h2", "rep", "copies").join(labels, F.col("rep") == F.col("node"), "left").join(
        counts, "rep", "left").select("h1", "h2", F.coalesce("component", "rep").alias("component"),
                                      (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    # Rows that link with nothing have no hash; a key of their own spreads them.
    key = F.coalesce("h1", "vec_id", F.lit(0))
    joined = rows.select("vec_id", key.alias("key"), "h2").join(
        known, (F.col("key") == F.col("h1")) & (known["h2"] == rows["h2"]), "left")
    component = F.coalesce("component", "vec_id")
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                         component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept"))


def near_duplicate_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``embeddings`` table."""
    return near_duplicate_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
