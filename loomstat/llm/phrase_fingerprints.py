"""Fingerprints of whole texts from the phrases a Lempel-Ziv dictionary would hold.

A text is cut into phrases: each is the longest phrase seen before plus one new character.
Texts that a compressor could describe by each other have many phrases in common, so the
overlap of their phrase sets measures likeness in the way compressed sizes do, also where
passages are moved. A fingerprint keeps, for each of ``SLOTS`` parts of the hash range, 16
bits of the set's smallest hash there; the share of equal slots estimates the overlap.
"""

from __future__ import annotations

import gc
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from loomstat.llm.arrow_text import mix, slices

SLOTS = 128
_EMPTY = np.uint64(2**64 - 1)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def phrase_ends(text: str) -> list[int]:
    """Index of the last character of every phrase; a rest that repeats a known phrase has none."""
    root: dict = {}
    node, ends, numbered = root, [], enumerate(text)
    for i, ch in numbered:
        if ch not in node:
            node[ch] = None
        elif node[ch] is not None:
            node = node[ch]
            continue
        else:  # a phrase nothing has followed yet: whatever comes next is new
            i, following = next(numbered, (i, ""))
            node[ch] = {following: None}
        node = root
        ends.append(i)
    return ends


def fingerprint(text: str) -> np.ndarray:
    """``SLOTS`` unsigned 16-bit values; 0 marks a slot without phrases."""
    ends = np.array(phrase_ends(text), np.int64)
    if not len(ends):
        return np.zeros(SLOTS, np.uint16)
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)[: ends[-1] + 1]
    starts = np.concatenate([[0], ends[:-1] + 1])
    lengths = ends - starts + 1
    powers = np.full(int(lengths.max()), _BASE, np.uint64)
    np.multiply.accumulate(powers, out=powers)
    place = np.arange(len(codes)) - np.repeat(starts, lengths)
    hashes = mix(np.add.reduceat(mix(codes + _BASE) * powers[place], starts))
    smallest = np.full(SLOTS, _EMPTY)
    np.minimum.at(smallest, (hashes % np.uint64(SLOTS)).astype(np.int64), hashes // np.uint64(SLOTS))
    return np.where(smallest == _EMPTY, 0, mix(smallest) % np.uint64(65_535) + np.uint64(1)).astype(np.uint16)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal slots, row by row, among those either fingerprint fills; 1 for two empty texts."""
    filled = ((a > 0) | (b > 0)).sum(-1)
    equal = ((a == b) & (a > 0)).sum(-1)
    return np.where(filled == 0, 1.0, equal / np.maximum(filled, 1))


def with_fingerprints(df: DataFrame, texts: Mapping[str, str], likenesses: Mapping[str, tuple[str, str]] | None = None,
                      keep: list[str] | None = None) -> DataFrame:
    """Fingerprint text columns and compare fingerprints within a row.

    ``texts`` maps new columns to the text columns they describe (hexadecimal digits, 4 a
    slot); ``likenesses`` maps new columns to pairs of those (0 to 1, see ``likeness``).
    ``keep`` lists the columns of ``df`` to carry along, by default all but the texts.

    Every text is parsed whole, once per batch however often it occurs. A null text counts
    as empty; all empty texts have one fingerprint. The new names must not be taken.
    """
    likenesses = dict(likenesses or {})
    keep = [c for c in df.columns if c not in texts.values()] if keep is None else keep
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema if f.name in keep]
    schema = ", ".join(fields + [f"`{c}` string" for c in texts] + [f"`{c}` double" for c in likenesses])
    sources = list(dict.fromkeys(texts.values()))

    def described(batch: pa.RecordBatch) -> pa.RecordBatch:
        known: dict[str, np.ndarray] = {}
        prints = {}
        for source in sources:
            own = [t or "" for t in batch[source].to_pylist()]
            known.update((t, fingerprint(t)) for t in set(own) - known.keys())
            prints[source] = np.stack([known[t] for t in own])
        columns = {f.name: batch[f.name] for f in batch.schema if f.name in keep}
        for name, source in texts.items():
            columns[name] = pa.array([row.astype(">u2").tobytes().hex() for row in prints[source]])
        for name, (a, b) in likenesses.items():
            columns[name] = pa.array(likeness(prints[texts[a]], prints[texts[b]]), pa.float64())
        return pa.RecordBatch.from_pydict(columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gc.disable()  # the parse makes very many small dictionaries and no cycles
        try:
            for batch in batches:
                for part in slices(batch, sources[0]):
                    yield described(part)
        finally:
            gc.enable()

    return df.select(*keep, *[c for c in sources if c not in keep]).mapInArrow(run, schema)
