"""Language-model scores by partial matching over byte contexts, with a word-frequency baseline.

The text that is scored is its words (A-Z lower-cased) with one space between them and one
end byte. The model is a trie of byte contexts up to ``ORDER`` bytes long with the counts of
the bytes that follow them, learned from all training texts. A byte is predicted by the
longest known context; if it was never seen there, the model pays for an escape and tries the
next shorter context, where the bytes that the longer one knows are excluded. Each byte known
in a context gives half a count to the escape.

Every context of the training texts counts, however rare: the counts are a distributed table
that grows with the corpus. Only the byte strings that make up a fixed share of all training
bytes go to every task with their price; the other strings of a text are joined with the table.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomstat.llm.arrow_text import IS_SPACE, LOWER, slices, utf8, word_hashes
from loomstat.llm.language import held_out
from loomstat.llm.stored import stored

ORDER = 5
# A string (context and byte) is in the broadcast table when it makes up at least 1 / MOST_STRINGS of all bytes.
MOST_STRINGS = 1 << 22
# Contexts shorter than this go to every task; the counts of longer ones are dealt out by their nearest bytes.
SHARED = 3
# A word is in the broadcast table when it makes up at least 1 / MOST_WORDS of all tokens.
MOST_WORDS = 1 << 18
END = 0x0A


def canonical(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased words with single spaces, each text between end bytes, and the offsets.

    A text takes ``ORDER`` end bytes before it, which serve as its first context, and one after.
    """
    space = IS_SPACE[data]
    # A space stays where a word ended just before it and another follows in the same text.
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    keep = ~space
    keep[1:] |= ~space[:-1] & (text[1:] == text[:-1])
    data, text = np.where(space, 0x20, LOWER[data]).astype(np.uint8)[keep], text[keep]
    last = np.append(text[1:] != text[:-1], True)[: len(text)]
    trailing = last & (data == 0x20)
    data, text = data[~trailing], text[~trailing]
    sizes = np.bincount(text, minlength=len(offsets) - 1) + ORDER + 1
    ends = np.concatenate([[0], np.cumsum(sizes)])
    out = np.full(ends[-1], END, np.uint8)
    out[np.arange(len(data)) + text * (ORDER + 1) + ORDER] = data
    return out, ends


def strings(flat: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every predicted byte with its context in one integer, and the text it belongs to.

    The nearest context byte is the most significant one; the predicted byte is the lowest.
    """
    key = np.zeros(len(flat) - ORDER, np.uint64)
    for back in range(1, ORDER + 1):
        key = (key << np.uint64(8)) | flat[ORDER - back : len(flat) - back]
    key = (key << np.uint64(8)) | flat[ORDER:]
    text = np.repeat(np.arange(len(ends) - 1), np.diff(ends))[ORDER:]
    inner = np.arange(ORDER, len(flat)) >= ends[text] + ORDER
    return key[inner], text[inner]


class _Index:
    """Finds 64-bit keys in a fixed set, many at a time."""

    def __init__(self, keys: np.ndarray):
        hashed = self._hash(keys)
        order = np.argsort(hashed)
        self.hashed = np.append(hashed[order], np.uint64(2**64 - 1))
        self.place = np.append(order, -1).astype(np.int32)
        bits = len(keys).bit_length() + 1
        self.shift = np.uint64(64 - bits)
        self.first = np.searchsorted(self.hashed[:-1] >> self.shift, np.arange(1 << bits, dtype=np.uint64)).astype(np.int32)

    @staticmethod
    def _hash(keys: np.ndarray) -> np.ndarray:
        return (keys ^ (keys >> np.uint64(23))) * np.uint64(0x9E3779B97F4A7C15)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Position of each key in the given set, -1 where it is not in it."""
        wanted = self._hash(keys)
        out = np.full(len(keys), -1, np.int32)
        left, at = np.arange(len(keys)), self.first[(wanted >> self.shift).astype(np.int64)]
        while len(left):
            there = self.hashed[at]
            hit = there == wanted
            out[left[hit]] = self.place[at[hit]]
            on = there < wanted
            left, at, wanted = left[on], at[on] + 1, wanted[on]
        return out


@dataclass
class _Level:
    """Contexts of one length: where a byte is found, and what it costs (log10)."""

    contexts: _Index
    nodes: _Index  # (context, byte)
    node_context: np.ndarray
    node_count: np.ndarray  # log10
    total: np.ndarray  # of a context that is tried first
    escape: np.ndarray
    parent: np.ndarray  # the next shorter context
    next_total: np.ndarray  # of the parent without the bytes known here
    next_escape: np.ndarray


def contexts(items: np.ndarray, counts: np.ndarray, lengths: range) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Context, byte and count of every node with a context of these lengths, from counted strings."""
    nodes = []
    for length in lengths:
        node = items >> np.uint64(8 * (ORDER - length + 1)) << np.uint64(8) | (items & np.uint64(255))
        node, own = np.unique(node, return_inverse=True)
        nodes.append((node >> np.uint64(8), node & np.uint64(255), np.bincount(own, counts, len(node))))
    return nodes


class ContextModel:
    """The trie of byte contexts, ready for scoring."""

    def __init__(self, nodes: list[tuple[np.ndarray, np.ndarray, np.ndarray]]):
        """``nodes``, for context lengths 0, 1, ...: context, byte and count."""
        self.levels: list[_Level] = []
        below = None
        with np.errstate(divide="ignore", invalid="ignore"):
            for context, byte, count in nodes:
                if not len(context):
                    break
                keys, own = np.unique(context, return_inverse=True)
                distinct, total = np.bincount(own, minlength=len(keys)), np.bincount(own, count, len(keys))
                level = _Level(_Index(keys), _Index(context << np.uint64(8) | byte), own, np.log10(count - 0.5),
                               np.log10(total), np.log10(distinct / 2 / total), *[np.zeros(len(keys))] * 3)
                if below is not None:
                    shorter, shorter_count, shorter_total, shorter_distinct = below
                    level.parent = shorter.contexts.find(keys >> np.uint64(8))
                    known = shorter.nodes.find(context >> np.uint64(8) << np.uint64(8) | byte)
                    whole = shorter_total[level.parent] - np.bincount(own, shorter_count[known], len(keys))
                    more = (shorter_distinct[level.parent] - distinct) / 2
                    level.next_total = np.log10(whole)
                    level.next_escape = np.where(more > 0, np.log10(more / whole), 0.0)
                self.levels.append(level)
                below = (level, count, total, distinct)
        known = len(nodes[0][0]) if nodes else 0
        self.unseen = -np.log10(max(1, 256 - known))

    def costs(self, strings: np.ndarray) -> np.ndarray:
        """log10 probability of the last byte of every string (see ``strings``)."""
        out = np.zeros(len(strings))
        left, came = np.arange(len(strings)), np.full(len(strings), -1, np.int32)
        for length in range(len(self.levels) - 1, -1, -1):
            level, longer = self.levels[length], self.levels[length + 1] if length + 1 < len(self.levels) else None
            own = strings[left]
            context = own >> np.uint64(8 * (ORDER - length + 1))
            node = level.nodes.find(context << np.uint64(8) | (own & np.uint64(255)))
            hit, start = node >= 0, came < 0
            total = level.total[level.node_context[node]]
            if longer is not None:
                total = np.where(start, total, longer.next_total[came])
            out[left[hit]] += (level.node_count[node] - total)[hit]
            miss = ~hit
            left, context, came, start = left[miss], context[miss], came[miss], start[miss]
            if longer is not None:
                on = ~start
                out[left[on]] += longer.next_escape[came[on]]
                came[on] = longer.parent[came[on]]
            found = level.contexts.find(context[start])
            out[left[start]] += np.where(found >= 0, level.escape[found], 0.0)
            came[start] = found
        out[left] += self.unseen
        return out


@dataclass
class CorpusStatistics:
    """What scoring needs to know of the training texts."""

    strings: DataFrame  # (item, n, price): every distinct training string, its count and log10 probability
    frequent_strings: np.ndarray
    frequent_prices: np.ndarray
    shared: tuple[np.ndarray, np.ndarray]  # strings cut to contexts shorter than SHARED, and their counts
    words: DataFrame  # (word, n): hash and count of every distinct training word
    frequent: np.ndarray  # hashes and counts of the words in the broadcast table
    frequent_counts: np.ndarray
    documents: int
    tokens: int
    distinct: int


def learn(docs: DataFrame) -> CorpusStatistics:
    """Count words and byte contexts of all texts (column text; null counts as empty)."""

    def count(batches):
        for batch in batches:
            for part in slices(batch, limit=1 << 21):
                data, offsets = utf8(part["text"])
                for kind, keys in (("word", word_hashes(data, offsets)[0]), ("string", strings(*canonical(data, offsets))[0])):
                    keys, n = np.unique(keys, return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([kind] * len(keys), pa.string()), pa.array(keys.view(np.int64)), pa.array(n)],
                                                     ["kind", "item", "n"])

    counted = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "kind string, item long, n long")
    counted = stored(counted.groupBy("kind", "item").agg(F.sum("n").alias("n")), "counts")
    words = counted.where("kind = 'word'").select(F.col("item").alias("word"), "n")
    sizes = {r.kind: r for r in counted.groupBy("kind").agg(F.sum("n").alias("total"), F.count("*").alias("rows")).collect()}
    word_total, distinct = (sizes["word"].total, sizes["word"].rows) if "word" in sizes else (0, 0)
    documents = docs.count()
    frequent = words.where(F.col("n") * MOST_WORDS >= word_total).toArrow()
    # A context is followed by 256 different bytes at most, so these windows stay small.
    total = F.sum("n").over(Window.partitionBy(F.shiftrightunsigned("item", 8)))
    strings_known = stored(counted.where("kind = 'string'").select("item", "n", (F.log10(F.col("n") - 0.5) - F.log10(total)).alias("price")),
                      "string-prices")
    byte_total = sizes["string"].total if "string" in sizes else 0
    known = strings_known.where(F.col("n") * MOST_STRINGS >= byte_total).select("item", "price").toArrow()
    # Three bytes tell these apart: 2^24 rows at most, and far fewer in text.
    far = 8 * (ORDER - SHARED + 2)
    short = F.call_function("shiftleft", F.shiftrightunsigned("item", far), F.lit(far)).bitwiseOR(F.col("item").bitwiseAND(F.lit(255)))
    shared = strings_known.groupBy(short.alias("item")).agg(F.sum("n").alias("n")).toArrow()
    return CorpusStatistics(strings_known, known["item"].to_numpy().view(np.uint64), known["price"].to_numpy(),
                            (shared["item"].to_numpy().view(np.uint64), shared["n"].to_numpy()), words, frequent["word"].to_numpy().view(np.uint64),
                            frequent["n"].to_numpy(), documents, word_total + documents, distinct + (documents > 0))


def unseen_prices(asked: DataFrame, learned: CorpusStatistics) -> DataFrame:
    """(item, price) of distinct strings (column item) that the training texts do not hold.

    Strings meet the counted ones that share their ``SHARED`` nearest context bytes: at most
    2^24 different ones, as three more bytes tell them apart.
    """
    shared = asked.sparkSession.sparkContext.broadcast(learned.shared)

    def price(items, n):
        wanted = items[n == 0]
        if not len(wanted):
            return
        model = ContextModel(contexts(*shared.value, range(SHARED)) + contexts(items[n > 0], n[n > 0], range(SHARED, ORDER + 1)))
        for start in range(0, len(wanted), 1 << 18):
            part = wanted[start : start + (1 << 18)]
            yield pa.RecordBatch.from_arrays([pa.array(part.view(np.int64)), pa.array(model.costs(part))], ["item", "price"])

    def run(batches):
        parts, size = [], 0  # rows come sorted, so strings with the same nearest bytes follow each other
        for batch in batches:
            items, n = batch["item"].to_numpy().view(np.uint64), batch["n"].to_numpy()
            if size > 1 << 20:
                near = np.uint64(8 * (ORDER - SHARED + 1))
                cut = int(np.searchsorted(items >> near, parts[-1][0][-1] >> near, side="right"))
                if cut < len(items):
                    parts.append((items[:cut], n[:cut]))
                    yield from price(*map(np.concatenate, zip(*parts)))
                    parts, size, items, n = [], 0, items[cut:], n[cut:]
            if len(items):
                parts.append((items, n))
                size += len(items)
        if parts:
            yield from price(*map(np.concatenate, zip(*parts)))

    both = learned.strings.select("item", "n").unionByName(asked.select("item", F.lit(0).cast("long").alias("n")))
    dealt = both.repartition(F.shiftrightunsigned("item", 8 * (ORDER - SHARED + 1))).sortWithinPartitions("item")
    return dealt.mapInArrow(run, "item long, price double")


def _rare_string_scores(scored: DataFrame, learned: CorpusStatistics) -> DataFrame:
    """(row, more_score): summed log10 probability of each text's strings outside the broadcast table."""
    asked = scored.select("row", F.explode("rare_strings").alias("item"))
    # One row per text for all known strings together, and one for each string that is not known.
    unknown = F.when(F.col("price").isNull(), F.col("item"))
    met = stored(asked.join(learned.strings.select("item", "price"), "item", "left").groupBy(
        "row", unknown.alias("item")).agg(F.sum("price").alias("price"), F.count("*").alias("n")), "string-scores")
    new = met.where("item is not null").select("row", "item", "n")
    priced = new.join(unseen_prices(new.select("item").distinct(), learned), "item").select("row", F.expr("n * price").alias("price"))
    return met.where("item is null").select("row", "price").unionByName(priced).groupBy("row").agg(F.sum("price").alias("more_score"))


def score(docs: DataFrame, learned: CorpusStatistics) -> DataFrame:
    """Score every whole text: doc_id, n_tokens, n_known, train_tokens, base_score, score.

    Tokens are the text's words and one end. ``base_score`` is the log10 probability under
    add-one smoothed word frequencies, ``score`` that of the text's bytes under the context
    model. A null or blank text is just its end. Rows keep their doc_id, also when it is null
    or repeated. Words are told apart by a 64-bit hash.

    Frequent words and byte strings are looked up in broadcast tables; the others of a text are
    joined with the tables of all words and strings.
    """
    shared = docs.sparkSession.sparkContext.broadcast(
        (_Index(learned.frequent_strings), learned.frequent_prices, _Index(learned.frequent), np.log10(learned.frequent_counts + 1.0)))

    def lists(values, own, rows):
        ends = np.concatenate([[0], np.cumsum(np.bincount(own, minlength=rows))]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.view(np.int64)))

    def run(batches):
        known_strings, price, known_words, weight = shared.value
        row = TaskContext.get().partitionId() << 36
        for batch in batches:
            for part in slices(batch, limit=1 << 21):
                data, offsets = utf8(part["text"])
                keys, text = strings(*canonical(data, offsets))
                found = known_strings.find(keys)
                hit = found >= 0
                scores = np.bincount(text[hit], price[found[hit]], len(part)) if hit.any() else np.zeros(len(part))
                rare_strings = lists(keys[~hit], text[~hit], len(part))
                words, at = word_hashes(data, offsets)
                own = np.repeat(np.arange(len(part)), np.diff(at))
                found = known_words.find(words)
                hit = found >= 0
                known = np.bincount(own[hit], minlength=len(part))
                base = np.bincount(own[hit], weight[found[hit]], len(part)) if hit.any() else np.zeros(len(part))
                rare_words = lists(words[~hit], own[~hit], len(part))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(row, row + len(part))), part["doc_id"], pa.array(np.diff(at) + 1), pa.array(known),
                     pa.array(base), pa.array(scores), rare_words, rare_strings],
                    ["row", "doc_id", "n_tokens", "known", "base", "score", "rare_words", "rare_strings"])
                row += len(part)

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = stored(docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        run, f"row long, doc_id {kind}, n_tokens long, known long, base double, score double, rare_words array<long>, "
             "rare_strings array<long>"), "scored")
    others = scored.select("row", F.explode("rare_words").alias("word")).join(learned.words, "word").groupBy("row").agg(
        F.count("*").alias("more_known"), F.sum(F.log10(F.col("n") + 1)).alias("more_base"))
    zero, end = F.lit(0), float(np.log10(learned.documents + 1))
    each = float(np.log10(learned.tokens + learned.distinct + 1))
    rest = _rare_string_scores(scored, learned)
    return scored.drop("rare_words", "rare_strings").join(others, "row", "left").join(rest, "row", "left").select(
        "doc_id", "n_tokens",
        (F.col("known") + F.coalesce("more_known", zero) + int(learned.documents > 0)).alias("n_known"),
        F.lit(learned.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more_base", F.lit(0.0)) + end - F.col("n_tokens") * each).alias("base_score"),
        (F.col("score") + F.coalesce("more_score", F.lit(0.0))).alias("score"))


def document_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the ``documents`` table; a seventh of the documents is held out of training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    scored = score(docs, learn(docs.where(~held_out(F.col("doc_id"), 7))))
    return scored.select("doc_id", held_out(F.col("doc_id"), 7).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")
