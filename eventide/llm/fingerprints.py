"""Fingerprints of words, bytes and windows over whole Arrow batches of texts.

All functions work on numpy arrays that hold the texts of a batch end to end,
so no Python code runs for a single word. Hashes are 64 bits wide.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute
import xxhash

_ODD = np.uint64(0x9E3779B97F4A7C15)
_LONG_WORD = 64


def _byte_table(excluded) -> np.ndarray:
    table = np.ones(256, bool)
    table[list(excluded)] = False
    return table


#: Bytes of words that white space separates (space, tab, newline, VT, FF, CR).
SPACED = _byte_table([0x20, *range(0x09, 0x0E)])
#: Bytes of lower-cased words of ASCII letters, digits and all non-ASCII characters.
PLAIN = _byte_table([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
#: Maps A-Z to a-z and leaves every other byte.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def text_bytes(column: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts end to end, and where each starts (one more entry
    than texts). A null text counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    starts = np.frombuffer(offsets, np.int64 if wide else np.int32)
    starts = starts[column.offset:column.offset + len(column) + 1].astype(np.int64)
    first, last = int(starts[0]), int(starts[-1])
    flat = np.frombuffer(data, np.uint8)[first:last] if data is not None and last > first \
        else np.zeros(0, np.uint8)
    return (LOWER[flat] if lower else flat), starts - first


def find_words(flat: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray):
    """First and end byte of every word, and the first word of every text (one more
    entry than texts). No word reaches across two texts."""
    inside = word_bytes[flat]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(flat))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    begin, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return begin, end, np.searchsorted(begin, offsets)


def word_hashes(flat: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of each word's bytes, read eight bytes at a time."""
    padded = np.concatenate([flat, np.zeros(8, np.uint8)])
    eights = np.ndarray((len(flat) + 1,), "<u8", padded, strides=(1,))
    size = end - begin
    hashes = np.zeros(len(begin), np.uint64)
    todo = np.flatnonzero(size <= _LONG_WORD)
    at = 0
    while len(todo):
        left = np.minimum(size[todo] - at, 8).astype(np.uint64)
        part = eights[begin[todo] + at] & (~np.uint64(0) >> (np.uint64(64) - np.uint64(8) * left))
        hashes[todo] = mix((hashes[todo] ^ part) * _ODD + left)
        at += 8
        todo = todo[size[todo] > at]
    for i in np.flatnonzero(size > _LONG_WORD):
        hashes[i] = xxhash.xxh3_64_intdigest(flat[begin[i]:end[i]].tobytes())
    return hashes


def window_hashes(units: np.ndarray, length: int) -> np.ndarray:
    """Hash of every ``length`` consecutive units, by doubling the window. Entry i
    covers units i to i + length - 1; the caller leaves out windows that cross texts."""
    if len(units) < length:
        return np.zeros(0, np.uint64)
    size, power, window = 1, int(_ODD), units
    while 2 * size <= length:
        window = window[:-size] * np.uint64(power) + window[size:]
        size, power = 2 * size, power * power % 2 ** 64
    rest = length - size
    if rest:
        window = window[:-rest] * np.uint64(0xD6E8FEB86659FD93) + window[rest:]
    return mix(window)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` consecutive values."""
    size, low = 1, values
    while 2 * size <= width:
        low = np.minimum(low[:-size], low[size:])
        size *= 2
    rest = width - size
    return np.minimum(low[:-rest], low[rest:]) if rest else low


def window_texts(first_unit: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """All windows of ``length`` units that stay inside one text: their first unit and
    their text's number. ``first_unit`` has one more entry than texts."""
    count = np.maximum(np.diff(first_unit) - length + 1, 0)
    text = np.repeat(np.arange(len(count)), count)
    before = np.concatenate([[0], np.cumsum(count)])[:-1]
    return np.arange(len(text)) - before[text] + first_unit[:-1][text], text


def anchored_runs(units: np.ndarray, first_unit: np.ndarray, length: int, gram: int):
    """Split each text's windows of ``length`` units into runs that share an anchor.

    A window's anchor is the ``gram`` inside it with the smallest hash, the leftmost
    on a tie. Equal windows have equal anchors at equal places, whatever surrounds
    them, so windows need comparing only where anchors agree. Returns, for each run,
    its text's number, first and last window start, and its anchor's place, and the
    hashes of all grams.
    """
    grams = window_hashes(units, gram)
    start, text = window_texts(first_unit, length)
    if not len(start):
        none = np.zeros(0, np.int64)
        return none, none, none, none, grams
    # The upper bits order the grams; the lower ones hold the place and settle ties.
    bits = np.uint64(max(1, int(len(grams)).bit_length()))
    ranked = ((grams >> bits) << bits) | np.arange(len(grams), dtype=np.uint64)
    lowest = sliding_minimum(ranked, length - gram + 1)[start]
    anchor = (lowest & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    new = np.ones(len(start), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
    opens = np.flatnonzero(new)
    closes = np.append(opens[1:], len(start)) - 1
    return text[opens], start[opens], start[closes], anchor[opens], grams


def covered(starts: np.ndarray, length: int, total: int) -> np.ndarray:
    """Which of ``total`` units lie in a window of ``length`` that begins at a start."""
    change = np.zeros(total + 1, np.int32)
    np.add.at(change, starts, 1)
    np.add.at(change, np.minimum(starts + length, total), -1)
    return np.cumsum(change[:-1]) > 0


def spread_runs(runs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Every window start of a list column of runs (``start``, ``windows``), and its row."""
    fields = runs.flatten()
    sizes = np.nan_to_num(runs.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
    row = np.repeat(np.arange(len(runs)), sizes)
    start, count = fields.field("start").to_numpy(), fields.field("windows").to_numpy().astype(np.int64)
    return consecutive(start, count), np.repeat(row, count)


def consecutive(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """``count`` consecutive numbers from each start, end to end."""
    before = np.cumsum(count) - count
    return np.arange(int(count.sum())) - np.repeat(before, count) + np.repeat(start, count)


def kept_bytes(flat: np.ndarray, offsets: np.ndarray, keep: np.ndarray) -> pa.Array:
    """The kept bytes of each text."""
    left = np.concatenate([[0], np.cumsum(keep)])[offsets].astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1,
                                 [None, pa.py_buffer(left), pa.py_buffer(flat[keep])])


def kept_text(text: pa.Array, flat: np.ndarray, offsets: np.ndarray, keep: np.ndarray) -> pa.Array:
    """The texts with only the kept bytes, which must leave whole characters; nulls stay null."""
    made = kept_bytes(flat, offsets, keep).cast(pa.string())
    return pa.compute.if_else(text.is_valid(), made, None) if text.null_count else made


def byte_letters() -> dict[str, int]:
    """The letter by which byte-level vocabularies write each byte: printable Latin-1
    characters stand for themselves, the others take the letters from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}
