"""Fast batch tokenising with a vocabulary file of the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from loomstat.llm.arrow_text import IS_SPACE, slices, utf8

# Bytes of text that are cut and looked up together.
SLICE_BYTES = 1 << 21
# Pieces whose ids a worker remembers, and the characters of the longest: about 60 MB.
KNOWN_PIECES = 300_000
LONGEST_KNOWN = 40
# Pieces in one call of the library, which takes about 1 KB for each until the call's ids are copied.
CALL_PIECES = 2_000

_BYTES = np.arange(256)
_IS_LETTER = ((_BYTES | 32) >= ord("a")) & ((_BYTES | 32) <= ord("z"))
# Stops, and other signs that no special token has after a letter.
_IS_STOP = np.isin(_BYTES, list(b".,;:!?*$&%#()+/'=~@<" + b'"'))
_LETTERS = "A-Za-zÀ-ÖØ-öø-įı-ȿ"
_PLAIN = re.compile(f" ?[{_LETTERS}]+")


def tokenizer_path(name: str) -> str:
    """A vocabulary file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where to cut UTF-8 texts so that the ids of the pieces are the ids of the texts.

    A token never holds a non-space character followed by white space, nor a letter followed
    by a stop or the like. A missed cut only makes a piece longer; so only plain white space starts a
    piece, and only letters up to U+023F end one before a stop.
    """
    space = IS_SPACE[data]
    at = np.flatnonzero(space[1:] & ~space[:-1]) + 1
    one, two, three = data[at - 1], data[at - 2], data[at - 3]
    # Other white space (U+0085, U+00A0, U+1680, U+2000-U+205F, U+3000) stays with what follows.
    wide = (one >= 0x80) & ((two == 0xC2) | ((three == 0xE1) & (two == 0x9A)) | ((three == 0xE2) & (two <= 0x81))
                            | ((three == 0xE3) & (two == 0x80)))
    stop = np.flatnonzero(_IS_STOP[data[1:]]) + 1
    one, two = data[stop - 1], data[stop - 2]
    # Not letters: U+00D7, U+00F7. U+0130 ends in a combining dot in lower case, which may join the stop.
    accented = (one >= 0x80) & (two >= 0xC3) & (two <= 0xC8) & ~((two == 0xC3) & ((one == 0x97) | (one == 0xB7))) & ~(
        (two == 0xC4) & (one == 0xB0))
    cut = np.zeros(len(data) + 1, bool)
    cut[at[~wide]] = True
    cut[stop[_IS_LETTER[one] | accented]] = True
    cut[offsets] = True
    return np.flatnonzero(cut[:-1])


class Encoder:
    """Ids of whole texts, equal to ``Tokenizer.encode(text, add_special_tokens=False)``.

    Texts are cut into pieces, mostly words, and only pieces not met lately are encoded.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        self._forms = self._letter_forms()
        self._known: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def vocabulary_size(self) -> int:
        return self._tokenizer.get_vocab_size()

    def _prepared(self, text: str) -> list[str]:
        """The words that the tokenizer hands to its model for a text."""
        normalizer, splitter = self._tokenizer.normalizer, self._tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return [word for word, _ in splitter.pre_tokenize_str(text)] if splitter else [text]

    def _letter_forms(self) -> dict[int, str]:
        """What the tokenizer makes of a leading space and of each letter before its model sees them.

        Empty when it does not treat the letters of a word one by one, or when a special token
        may be part of a word.
        """
        letters = [chr(c) for c in range(0x240) if re.match(f"[{_LETTERS}]", chr(c))]
        forms = ["".join(self._prepared(c)) for c in letters]
        spaced = self._prepared(" " + letters[0])
        special = any(_PLAIN.fullmatch(t.content) for t in self._tokenizer.get_added_tokens_decoder().values())
        one_by_one = self._prepared("".join(letters)) == ["".join(forms)]
        if special or not one_by_one or len(spaced) != 1 or not spaced[0].endswith(forms[0]):
            return {}
        return {ord(" "): spaced[0].removesuffix(forms[0])} | dict(zip(map(ord, letters), forms))

    def _encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text. Plain words go straight to the model, which takes a third of the time."""
        forms, tokens = self._forms, self._model.tokenize
        plain = [bool(forms and _PLAIN.fullmatch(t)) for t in texts]
        others = [t for t, p in zip(texts, plain) if not p]
        rest = iter(self._tokenizer.encode_batch_fast(others, add_special_tokens=False))
        return [array("I", [k.id for k in tokens(t.translate(forms))] if p else next(rest).ids).tobytes()
                for t, p in zip(texts, plain)]

    def _look_up(self, pieces: list[str]) -> list[bytes]:
        """The ids of different pieces. Those met lately stay known when room is needed."""
        found = [self._known.get(p) or self._older.get(p) for p in pieces]
        new = [k for k, ids in enumerate(found) if ids is None]
        for at in range(0, len(new), CALL_PIECES):
            part = new[at : at + CALL_PIECES]
            for k, ids in zip(part, self._encode([pieces[k] for k in part])):
                found[k] = ids
        for piece, ids in zip(pieces, found):
            if len(piece) <= LONGEST_KNOWN:
                if len(self._known) >= KNOWN_PIECES // 2:
                    self._known, self._older = {}, self._known
                self._known[piece] = ids
        return found

    def encode_batch(self, batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        """The ids of every ``text`` of a batch as unsigned 32-bit integers; null counts as empty."""
        for part in slices(batch, limit=SLICE_BYTES):
            data, offsets = utf8(part["text"])
            if not len(data):
                yield from (np.empty(0, np.uint32) for _ in range(len(part)))
                continue
            starts = _piece_starts(data, offsets)
            borders = pa.py_buffer(np.append(starts, len(data)))
            pieces = pa.Array.from_buffers(pa.large_string(), len(starts), [None, borders, pa.py_buffer(data)])
            pieces = pieces.dictionary_encode()
            found = self._look_up(pieces.dictionary.to_pylist())
            which = pieces.indices.to_numpy()
            ids = np.frombuffer(b"".join(found), np.uint32)
            sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
            # Each piece's ids are copied from where its first like has them.
            ends = np.cumsum(sizes[which])
            moved = (np.cumsum(sizes) - sizes)[which] - (ends - sizes[which])
            ids = ids[np.repeat(moved, sizes[which]) + np.arange(ends[-1])]
            texts = np.append(0, ends)[np.searchsorted(starts, offsets)]
            yield from (ids[a:b] for a, b in zip(texts[:-1], texts[1:]))

    def encode(self, text: str) -> np.ndarray:
        """One text's ids as unsigned 32-bit integers."""
        return next(self.encode_batch(pa.record_batch({"text": pa.array([text], pa.string())})))


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder per Python worker and file; the file must lie at ``path`` on every executor."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Encoder(path)
