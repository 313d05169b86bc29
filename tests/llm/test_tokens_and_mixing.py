"""Tokenising, packing, token files and mixing. All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loomstat.llm import tokens
from loomstat.llm.mixing import mix
from loomstat.llm.packing import best_fit, document_pieces, improve, pack
from loomstat.llm.token_files import open_sequences, read_token_files, write_token_files
from loomstat.llm.tokens import Encoder, tokenizer_path

PARTS = ["a", "B", "é", " ", "  ", "\n", "\t", "'s", "!", "1", "\x85", "　", "\x1c", "日", "<|endoftext|>", "<s>", "<jupyter_text>", "́", "İ", "word "]
FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]


@pytest.mark.parametrize("name", FILES)
def test_encoder_equals_the_library(name):
    rng = random.Random(2)
    texts = ["", *("".join(rng.choices(PARTS, k=rng.randrange(15))) for _ in range(3000)), "y" * 5000]
    plain, own = Tokenizer.from_file(tokenizer_path(name)), Encoder(tokenizer_path(name))
    assert [own.encode(t).tolist() for t in texts] == [e.ids for e in plain.encode_batch(texts, add_special_tokens=False)]


@pytest.mark.parametrize("name", FILES)
def test_encoder_looks_up_words_before_a_stop(name):
    plain, own = Tokenizer.from_file(tokenizer_path(name)), Encoder(tokenizer_path(name))
    asked: list[str] = []
    encode = own._encode
    own._encode = lambda texts: asked.extend(texts) or encode(texts)
    for text in ("a été b c.", "a été. b? c! (été.) l'été: <|endoftext|>. c.com été.\u0338 İ!"):
        assert own.encode(text).tolist() == plain.encode(text, add_special_tokens=False).ids
    assert asked.count(" été") == 1 and " été." not in asked


@pytest.mark.parametrize("name", FILES)
def test_encoder_takes_whole_batches_and_remembers_few_pieces(name, monkeypatch):
    monkeypatch.setattr(tokens, "KNOWN_PIECES", 100)
    monkeypatch.setattr(tokens, "SLICE_BYTES", 3000)
    rng = random.Random(3)
    signs = [*PARTS, "Ab", "ñandú", "ß", "don't", "l'", "***", "×", "\xa0", "\u2003", "”", "<", "ŉ", "語 ", "\u1680", "%", "."]
    texts = [None, "", *("".join(rng.choices(signs, k=rng.randrange(60))) for _ in range(1500)), None]
    plain, own = Tokenizer.from_file(tokenizer_path(name)), Encoder(tokenizer_path(name))
    want = [e.ids for e in plain.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    for column in (pa.array(texts), pa.array(["skipped", *texts]).slice(1)):
        assert [ids.tolist() for ids in own.encode_batch(pa.record_batch({"text": column}))] == want
    assert len(own._known) + len(own._older) <= 100


@pytest.mark.parametrize("name", FILES)
def test_encoder_hands_plain_words_to_the_model(name, tmp_path):
    plain, own = Tokenizer.from_file(tokenizer_path(name)), Encoder(tokenizer_path(name))
    whole: list[str] = []

    class Library:
        def encode_batch_fast(self, texts, add_special_tokens):
            whole.extend(texts)
            return plain.encode_batch_fast(texts, add_special_tokens=add_special_tokens)

    own._tokenizer = Library()
    text = "Un Été*** (zwölf) tables&&& 12"
    assert own.encode(text).tolist() == plain.encode(text, add_special_tokens=False).ids
    assert sorted(whole) == [" (zwölf", " 12", "&&&", ")", "***"]
    # A special token that is a word itself may stand inside any word.
    plain.add_special_tokens(["able"])
    plain.save(str(tmp_path / "own.json"))
    assert Encoder(str(tmp_path / "own.json")).encode(text).tolist() == plain.encode(text, add_special_tokens=False).ids


def test_local_search_empties_bins():
    # 6 goes for 3 into the third bin, then 3 fits in the first.
    assert sorted(map(sorted, improve([[0], [1], [2, 3]], [7, 6, 4, 3], 10))) == [[0, 3], [1, 2]]
    rng = random.Random(1)
    many = [rng.randrange(1, 2048) for _ in range(3000)]
    before = best_fit(many, 2048)
    after = improve([list(b) for b in before], many, 2048)
    assert sorted(i for b in after for i in b) == list(range(3000))
    assert all(sum(many[i] for i in b) <= 2048 for b in after) and len(after) <= len(before)


def test_packed_pieces_hold_all_tokens(spark):
    texts = [None, "", "hello there " * 30, "a b c " * 500, "x y " * 8, "one"]
    docs = spark.createDataFrame([(i if i else None, t, 1, 2) for i, t in enumerate(texts)], "doc_id long, text string, length int, offset int")
    plain = Tokenizer.from_file(tokenizer_path(FILES[1]))
    rows = pack(document_pieces(docs, tokenizer_path(FILES[1]), capacity=100), capacity=100).collect()
    sequences = defaultdict(list)
    for r in rows:
        ids = np.array([*plain.encode(texts[r.doc_id or 0] or "", add_special_tokens=False).ids, 0], "<u4")
        assert zlib.crc32(ids[r.start : r.start + r.length].tobytes()) == r.ids_crc32 and r.start == 100 * r.piece
        sequences[r.sequence_id].append((r.offset, r.length))
    for own in sequences.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 100
    assert len(sequences) == math.ceil(sum(r.length for r in rows) / 100)
    assert pack(document_pieces(docs.limit(0), tokenizer_path(FILES[1]))).count() == 0


def test_token_files_round_trip(spark, scratch):
    texts = ["b c", None, "hello " * 3000, "", "zz top"] * 4
    docs = spark.createDataFrame([(40 - i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, start int")
    manifest = write_token_files(docs, scratch, tokenizer_path(FILES[0]), sequence_length=64, shard_documents=7)
    plain, at = Tokenizer.from_file(tokenizer_path(FILES[0])), 0
    got = {r.doc_id: r for r in read_token_files(manifest, scratch).collect()}
    for doc_id, text in sorted((40 - i, t) for i, t in enumerate(texts)):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert tuple(got[doc_id]) == (doc_id, at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)
    used = 0
    for shard in manifest.collect():
        reader = open_sequences(scratch, shard.shard)
        for k in range(reader.num_record_batches):
            batch = reader.get_batch(k)
            assert batch["input_ids"].type.list_size == 64
            used += sum(batch["mask"].flatten().to_pylist())
    assert used == at
    assert read_token_files(write_token_files(docs.limit(0), scratch, tokenizer_path(FILES[0])), scratch).count() == 0


def test_mixing_reaches_targets_and_moves_shortages_to_siblings(spark):
    rows = [(i, "web" if i < 3000 else "book", "a" if i < 2000 else "b" if i < 3000 else "c" if i < 3100 else None, 10)
            for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, domain string, source string, tokens long")
    levels, used = [F.col("domain"), F.col("source")], {}
    for r in mix(docs, levels, total=20_000, weights={("web",): 1, ("book",): 1}, max_epochs=2, tokens=F.col("tokens")).groupBy(
            "domain", "source").agg(F.sum("tokens").alias("n"), F.max("mix_epoch").alias("last")).collect():
        used[r.domain, r.source] = (r.n, r.last)
    # Source c has 1,000 tokens, 2,000 in two epochs; its sibling takes what it leaves of its share.
    assert used == {("web", "a"): (5000, 0), ("web", "b"): (5000, 0), ("book", "c"): (2000, 1), ("book", None): (8000, 0)}


def test_mixing_uses_every_document_when_asked(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, None), (2, ""), (3, "c " * 50)], "doc_id long, text string")
    got = mix(docs, [F.col("text").isNull()], total=1, min_epochs=1)
    assert got.select("doc_id").distinct().count() == 4
    assert mix(docs.limit(0), [F.col("text")]).count() == 0
