"""Token ids of whole texts with a published tokenizer file."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core

from tokenizers import Tokenizer

#: Bytes of text to encode in one call: with more, fewer pieces are looked up again.
ENCODED_BYTES = 2 << 20
#: White space beyond ASCII, as code points.
WIDE_WHITE = [0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


def white_bytes(data: np.ndarray) -> np.ndarray:
    """Which bytes of UTF-8 text are white space, or begin or end a character that is."""
    white = (data - 9 < 5) | (data - 28 < 5)  # bytes below the first one wrap around
    at = np.flatnonzero((data == 0xC2) | (data - 0xE1 < 3))
    lead, second, third = (data[np.minimum(at + i, len(data) - 1)].astype(np.int32) for i in range(3))
    code = np.where(lead == 0xC2, second, (lead & 15) << 12 | (second & 63) << 6 | third & 63)
    wide = np.isin(code, WIDE_WHITE)
    white[at[wide]] = True
    white[at[wide] + np.where(lead[wide] == 0xC2, 1, 2)] = True
    return white


def marks_after_words(data: np.ndarray) -> np.ndarray:
    """Which bytes are punctuation right behind a Latin letter. An apostrophe may
    belong to the word and does not count."""
    marks = (data - 33 < 6) | (data - 40 < 8) | (data - 58 < 7)
    letters = (data | 32) - 97 < 26
    letters[1:] |= (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)  # À to ÿ without × and ÷
    marks[1:] &= letters[:-1]
    marks[:1] = False
    return marks


def read_tokenizer(path: str) -> str:
    """The tokenizer's definition, to be sent to the tasks."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def narrow_ids(definition: str, end_id: int) -> str:
    """The smallest of the 16-bit and 32-bit types that holds every id, to store and send less."""
    vocabulary = Tokenizer.from_str(definition).get_vocab(with_added_tokens=True)
    return "<u2" if max(end_id, *vocabulary.values(), 0) < 1 << 16 else "<u4"


class Remembered(dict[str, bytes]):
    """Ids of recent pieces; those of others are learned when asked for.

    Pieces are forgotten by generations: those used since the last change stay.
    Pieces of more than LONGEST characters are not remembered."""

    LONGEST = 64

    def __init__(self, learn: Callable[[str], list[int]]):
        self.learn = learn
        self.older: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        ids = self.older.get(piece)
        if ids is None:
            ids = array("I", self.learn(piece)).tobytes()
        if len(piece) <= self.LONGEST:
            self[piece] = ids
        return ids

    def age(self) -> None:
        self.older = dict(self)
        self.clear()


class TextEncoder:
    """Encodes texts piece by piece and remembers the ids of recent pieces.

    A piece is a word with the space before it, or the punctuation behind one. The
    tokenizers split text at least there, so the pieces' ids put together are the
    text's own. Runs of white space may be cut elsewhere, or be tokens of their own,
    so a space beside other white space stays inside its piece. A line break is a
    piece of its own, where ``breaks`` tells that the tokenizer cuts there.

    Texts are cut and put together as columns; only the distinct pieces of a call
    are looked up one by one.

    Most of the time for an unseen piece goes into normalizing and cutting it.
    Words of Latin letters are mapped letter by letter instead and go straight
    to the model. ``plain`` tells whether the tokenizer at hand treats them so, and
    cuts between them and punctuation."""

    PLAIN = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
    LONGEST = Remembered.LONGEST

    def __init__(self, definition: str, remembered: int = 800_000):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.model = self.tokenizer.model
        self.remembered = remembered
        self.known = Remembered(self._learn)
        self.stems = Remembered(self._tokenize)  # words of ASCII letters, as the model takes them
        self.letters = {i: "".join(self._cut(chr(i))) for i in range(256) if self.PLAIN.fullmatch(chr(i))}
        before = self._cut(" a")[0].removesuffix("a")  # how a word's leading space reaches the model
        every = "".join(map(chr, self.letters))
        small, ascii_letters = every.translate(self.letters), every[:52]
        self.folds = ascii_letters.translate(self.letters) == ascii_letters.lower()
        self.plain = (
            self._cut(f" {every}.;") == [before + small, ".;"]
            and (self.folds or ascii_letters.translate(self.letters) == ascii_letters)
            and all(self._cut(f" a{m}a") == [*self._cut(" a"), *self._cut(f"{m}a")] for m in "!\"#$%&()*+,-./:;<=>?@")
        )
        self.breaks = all(self._cut(f" {a}\nb") == self._cut(f" {a}") + self._cut("\n") + self._cut("b") for a in ("a", "a.", "1"))
        self.before = self.letters[ord(" ")] = before

    def _cut(self, text: str) -> list[str]:
        """The pieces of a text that the tokenizer gives its model."""
        normalizer, cutter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return [x for x, _ in cutter.pre_tokenize_str(text)] if cutter else [text]

    def _tokenize(self, word: str) -> list[int]:
        return [x.id for x in self.model.tokenize(word)]

    def _learn(self, piece: str) -> list[int]:
        if self.plain and self.PLAIN.fullmatch(piece):
            return self._tokenize(piece.translate(self.letters))
        return self.tokenizer.encode(piece, add_special_tokens=False).ids

    def _look_up(self, pieces: pa.StringArray) -> pa.LargeBinaryArray:
        """The ids of each piece."""
        if len(self.known) + len(self.stems) > self.remembered // 2:
            self.known.age()
            self.stems.age()
        plain = pc.match_substring_regex(pieces, "^ ?[A-Za-z]+$" if self.plain else "$^.")
        words, others = pieces.filter(plain), pieces.filter(pc.invert(plain))
        words = pc.replace_substring(pc.ascii_lower(words) if self.folds else words, " ", self.before)
        words, others = (x.to_numpy(zero_copy_only=False) for x in (words, others))
        found = [*map(self.stems.__getitem__, words), *map(self.known.__getitem__, others)]
        place = np.empty(len(found), np.int64)
        place[np.argsort(~plain.to_numpy(zero_copy_only=False), kind="stable")] = np.arange(len(found))
        return pa.array(found, pa.large_binary()).take(pa.array(place))

    def _pieces(self, texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
        """The pieces of all texts, and per text the number of pieces up to its end."""
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        white = white_bytes(data)
        cuts = np.flatnonzero((data == 32) | (data == 10) if self.breaks else data == 32)
        cuts = cuts[(cuts > 0) & (cuts < len(data) - 1)]
        cuts = cuts[~white[cuts - 1] & ~white[cuts + 1]]
        begins = np.zeros(len(data) + 1, bool)
        if self.plain:
            begins[:-1] = marks_after_words(data)
        begins[cuts] = True
        begins[cuts[data[cuts] == 10] + 1] = True
        begins[offsets] = True
        bounds = np.flatnonzero(begins).astype(np.int32)
        pieces = pa.StringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data))
        return pieces, np.searchsorted(bounds, offsets[1:])

    def encode_column(self, texts: pa.StringArray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by ``end_id``, and how many each text has.
        A null text is empty."""
        if not len(texts):
            return np.zeros(0, "<u4"), np.zeros(0, np.int64)
        pieces, last = self._pieces(texts.fill_null(""))
        pieces = pieces.dictionary_encode()
        end = pa.array([np.array([end_id], "<u4").tobytes()], pa.large_binary())
        found = pa.concat_arrays([self._look_up(pieces.dictionary), end])
        ids = found.take(pa.array(np.insert(pieces.indices.to_numpy(), last, len(found) - 1)))
        _, ends, data = ids.buffers()
        ends = np.frombuffer(ends, np.int64)[1 : len(ids) + 1] // 4
        return np.frombuffer(data, "<u4")[: ends[-1]], np.diff(ends[last + np.arange(len(last))], prepend=0)

    def encode(self, texts: list[str], end_id: int) -> list[bytes]:
        """Per text its ids and ``end_id``, as little-endian 32-bit integers."""
        ids, sizes = self.encode_column(pa.array(texts, pa.string()), end_id)
        return [x.tobytes() for x in np.split(ids, np.cumsum(sizes)[:-1])] if texts else []


@lru_cache(maxsize=2)
def encoder(definition: str) -> TextEncoder:
    """One encoder per worker process, kept between tasks."""
    return TextEncoder(definition)
