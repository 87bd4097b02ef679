"""Words of whole Arrow batches of texts, cut at ASCII characters without a Python object per word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: White space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = b" \t\n\v\f\r"
#: Bytes of text taken at once; a longer text is taken alone.
SLICE_BYTES = 1 << 22

LETTERS_AND_DIGITS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
OTHER, ALNUM, MARK, BLANK, BREAK = range(5)


def byte_kinds(blanks: bytes = BLANKS, breaks: bytes = b"", marks: bytes = b"") -> np.ndarray:
    """What each byte is.

    Blanks stand between words, and breaks end a piece of text too.  A mark
    after an ASCII letter or digit starts a word of its own.
    """
    kinds = np.full(256, OTHER, np.uint8)
    for kind, members in ((ALNUM, LETTERS_AND_DIGITS), (MARK, marks), (BLANK, blanks), (BREAK, breaks)):
        kinds[list(members)] = kind
    return kinds


def ascii_lowered(data: np.ndarray) -> np.ndarray:
    """``data`` with A-Z as a-z; bytes of longer characters stay."""
    return data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """``texts`` in order, as runs of rows that hold about ``size`` bytes together."""
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int32)
    start = 0
    while start < len(texts):
        stop = max(int(np.searchsorted(ends, ends[start] + size, side="right")) - 1, start + 1)
        yield texts.slice(start, stop - start)
        start = stop


class Words:
    """The words of some texts.

    ``words`` holds them in order, ``rows`` where each text's words start and
    end (one entry more than texts), ``pieces`` a number for each word that
    grows at every break and every new text.  A null text has no words.
    """

    def __init__(self, texts: pa.Array, kinds: np.ndarray, lower: bool = False):
        offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
        held = texts.buffers()[2]
        data = np.frombuffer(held, np.uint8)[offsets[0]:offsets[-1]] if held is not None and offsets[-1] > offsets[0] else np.empty(0, np.uint8)
        offsets = offsets - offsets[0]
        kind = kinds[data]
        inside = kind < BLANK
        begins = inside.copy()
        begins[1:] &= ~inside[:-1] | ((kind[1:] == MARK) & (kind[:-1] == ALNUM))
        # A text's first byte begins a word even where the text before it ends in one.
        first = offsets[:-1][offsets[:-1] < offsets[1:]]
        begins[first] = inside[first]
        starts = np.flatnonzero(begins)
        self.rows = np.searchsorted(starts, offsets)
        breaks = kind == BREAK
        before = np.cumsum(breaks, dtype=np.int64)[starts] if breaks.any() else np.zeros(len(starts), np.int64)
        self.pieces = before + np.repeat(np.arange(len(texts)), np.diff(self.rows))
        letters = data[inside]
        if lower:
            letters = ascii_lowered(letters)
        place = np.concatenate([np.cumsum(inside, dtype=np.int32)[starts] - 1, [len(letters)]]).astype(np.int32)
        self.words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(place), pa.py_buffer(np.ascontiguousarray(letters))])

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """The words as numbers, and the distinct words that these count."""
        coded = self.words.dictionary_encode()
        return coded.indices.to_numpy(zero_copy_only=False), coded.dictionary
