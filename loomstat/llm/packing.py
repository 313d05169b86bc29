"""Pack tokenised documents into few sequences of bounded length: best fit, then local search.

Documents are dealt by hash into groups of about ``GROUP_PIECES`` pieces, and each group is
packed on its own: at most its last sequence is emptier than a packing of everything would
leave it. Only ids, lengths and checksums move, never texts.
"""

from __future__ import annotations

import bisect
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstat.llm.stored import fresh_name, stored
from loomstat.llm.tokens import encoder, tokenizer_path

GROUP_PIECES = 20_000
FAILURES = 20  # bins that could not be emptied before the search stops


def document_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Tokenise whole texts and cut those longer than ``capacity``.

    Every document is its text's ids (none for a null text) and ``end_id``. Returns one row
    per piece: doc_id, piece (from 0), start, length, ids_crc32 (of the ids as little-endian
    unsigned 32-bit integers). Only a document's last piece may be shorter than ``capacity``
    when it has several.
    """
    end = np.array([end_id], np.uint32)

    def cut(batches):
        encode = encoder(tokenizer).encode_batch
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encode(batch)):
                ids = np.concatenate([ids, end]).astype("<u4")
                rows += [(doc_id, k, at, min(capacity, len(ids) - at), zlib.crc32(ids[at : at + capacity].tobytes()))
                         for k, at in enumerate(range(0, len(ids), capacity))]
            columns = list(zip(*rows)) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], batch["doc_id"].type), pa.array(columns[1], pa.int32()),
                 *(pa.array(c, pa.int64()) for c in columns[2:])], ["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Put each item, longest first, into the fullest bin that still takes it; returns items by bin."""
    bins: list[list[int]] = []
    with_room: dict[int, list[int]] = {}
    rooms = 0  # bit r is set when some bin has exactly r left
    for item in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        size = lengths[item]
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            own = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
            bins[own].append(item)
        else:
            room, own = capacity, len(bins)
            bins.append([item])
        left = room - size
        if left:
            with_room.setdefault(left, []).append(own)
            rooms |= 1 << left
    return bins


def improve(bins: list[list[int]], lengths: list[int], capacity: int) -> list[list[int]]:
    """Empty bins by moving and exchanging items between bins that are not full.

    Takes the emptiest bin and moves an item out, exchanges one item for a shorter one, or
    two for one shorter than both together. Each step shifts length into a fuller bin, so the
    sum of squared fills rises and the search ends. Steps that do not end in an empty bin are
    kept too: they gather the free room in one place. Stops at the smallest possible number
    of bins or after ``FAILURES`` bins in a row that resist.
    """
    least = -(-sum(lengths) // capacity)
    fill = [sum(lengths[i] for i in b) for b in bins]
    resisted: set[int] = set()
    count = len(bins)
    while count > least and len(resisted) < FAILURES:
        open_bins = [b for b in range(len(bins)) if 0 < fill[b] < capacity and b not in resisted]
        if len(open_bins) < 2:
            break
        source = min(open_bins, key=fill.__getitem__)
        targets = [b for b in range(len(bins)) if b != source and fill[source] <= fill[b] < capacity]
        # What a target can give: nothing (a plain move) or one of its items.
        offers = sorted((lengths[i], b, i) for b in targets for i in bins[b])
        sizes = np.array([o[0] for o in offers] or [0])
        room = np.array([capacity - fill[o[1]] for o in offers] or [0])
        touched: set[int] = set()
        progress = True
        while bins[source] and progress:
            progress = False
            own = bins[source]
            gives = [(i,) for i in own] + [(i, j) for k, i in enumerate(own) for j in own[k + 1 :]]
            for give in sorted(gives, key=lambda g: -sum(lengths[i] for i in g)):
                size = sum(lengths[i] for i in give)
                plain = next((b for b in targets if b not in touched and capacity - fill[b] >= size), None)
                if plain is not None:
                    target, back = plain, None
                else:
                    # Received items are shorter than what is given by at most the target's room.
                    gain = np.where((size > sizes) & (size - sizes <= room), size - sizes, 0)
                    if touched:
                        gain[[k for k, o in enumerate(offers) if o[1] in touched]] = 0
                    k = int(gain.argmax())
                    if not offers or not gain[k]:
                        continue
                    target, back = offers[k][1], offers[k][2]
                for i in give:
                    own.remove(i)
                    bins[target].append(i)
                if back is not None:
                    bins[target].remove(back)
                    own.append(back)
                moved = size - (lengths[back] if back is not None else 0)
                fill[target] += moved
                fill[source] -= moved
                touched.add(target)  # its offers are out of date for this source
                progress = True
                break
        if bins[source]:
            resisted.add(source)
        else:
            count -= 1
            resisted.clear()
    return [b for b in bins if b]


def pack(pieces: DataFrame, capacity: int = 2048, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Assign pieces (doc_id, piece, length, ...) to sequences of at most ``capacity`` tokens.

    Adds sequence_id (any number, unique to the sequence) and offset (place of the piece in
    its sequence; a sequence has no gaps), replacing columns of these names. No piece may be
    longer than ``capacity``. Other columns stay. An empty table stays empty.
    """
    pieces = pieces.drop("sequence_id", "offset")
    group = fresh_name("pack_group", pieces)
    groups = max(1, -(-pieces.count() // group_pieces))

    def run(key: tuple, table: pa.Table) -> pa.Table:
        # Sorted, so that a repeated task gives the same sequences.
        table = table.sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")])
        lengths = table["length"].to_pylist()
        sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        full = bisect.bisect_left(lengths, 1 - capacity, key=lambda n: -n)  # each its own sequence
        sequence[:full] = np.arange(full)
        rest = lengths[full:]
        for k, items in enumerate(improve(best_fit(rest, capacity), rest, capacity), full):
            sizes = [rest[i] for i in items]
            at = np.array(items) + full
            sequence[at], offset[at] = k, np.cumsum(sizes) - sizes
        number = pa.array(sequence + (key[0].as_py() << 32))
        return table.drop_columns([group]).append_column("sequence_id", number).append_column(
            "offset", pa.array(offset))

    names = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    dealt = pieces.withColumn(group, F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    return dealt.groupBy(group).applyInArrow(run, f"{names}, sequence_id long, offset long")


def packed_documents_job(spark: SparkSession, data_dir: str, capacity: int = 2048) -> DataFrame:
    """The ``documents`` table packed into training sequences of at most ``capacity`` tokens."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    pieces = stored(document_pieces(docs, tokenizer_path("word_bpe_49k.json"), capacity), "pieces")
    return pack(pieces, capacity)
