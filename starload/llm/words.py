"""64-bit hashes of words and of word runs, computed with numpy on whole Arrow string columns.

A word is a run of bytes other than the six ASCII white-space characters, or, if asked, other than those and
ASCII punctuation. Hashes depend on the bytes alone, so every worker gives a word the same one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes hashed at a time; bounds the temporary arrays to a few tens of MB whatever a text's length.
PIECE = 1 << 20

BASE = 0x9E3779B97F4A7C15  # odd, so that powers can be inverted modulo 2**64


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole word (the 64-bit finalizer of MurmurHash3)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _codes(lower: bool, plain: bool) -> np.ndarray:
    """One random-looking number per byte value; 0 marks what separates words."""
    values = np.arange(256, dtype=np.uint64)
    if lower:
        values[65:91] += np.uint64(32)
    codes = mix(values + np.uint64(BASE)) | np.uint64(1)
    codes[[9, 10, 11, 12, 13, 32]] = 0
    if plain:
        codes[[b for b in range(128) if not chr(b).isalnum()]] = 0
    return codes


CODES = {(lower, plain): _codes(lower, plain) for lower in (False, True) for plain in (False, True)}
POWERS: dict[str, np.ndarray] = {}


def power(kind: str, size: int) -> np.ndarray:
    """Powers 0..size-1 of the base, or of its inverse."""
    if kind not in POWERS or len(POWERS[kind]) < size:
        step = np.full(max(size, PIECE + 1), BASE if kind == "up" else pow(BASE, -1, 1 << 64), dtype=np.uint64)
        step[0] = 1
        POWERS[kind] = np.cumprod(step)
    return POWERS[kind][:size]


def _hash_piece(raw: np.ndarray, breaks: np.ndarray, codes: np.ndarray, first_bytes: int | None) -> tuple[np.ndarray, np.ndarray]:
    """Start positions and hashes of the words in a piece; a text starts at each of ``breaks``."""
    code = codes[raw]
    inside = code != 0
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    breaks = breaks[(breaks > 0) & (breaks < len(raw))]
    first[breaks] = inside[breaks]
    last[breaks - 1] = inside[breaks - 1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    if first_bytes:
        end = np.minimum(end, start + first_bytes)
    total = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(code * power("up", len(raw)), out=total[1:])
    return start, mix((total[end] - total[start]) * power("down", len(raw) + 1)[start] + (end - start).astype(np.uint64))


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, which bounds the arrays made for each."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def hashed_words(texts: pa.Array, lower: bool = False, plain: bool = False, first_bytes: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, bounds): the words of text i have the hashes[bounds[i]:bounds[i + 1]].

    ``lower`` folds A-Z, ``plain`` also splits at ASCII punctuation, and ``first_bytes`` hashes no more than a
    word's beginning. Null and blank texts have no words.
    """
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw, codes = np.frombuffer(data, np.uint8), CODES[lower, plain]
    starts, hashes, here, end = [], [], int(at[0]), int(at[-1])
    while here < end:
        stop = min(here + PIECE, end)
        if stop < end:
            text = int(at[np.searchsorted(at, stop, "right") - 1])
            if text > here:
                stop = text
            else:  # within one long text: end after a white space, further on if a word is that long
                blank = np.flatnonzero(codes[raw[here:stop]] == 0)
                while not len(blank) and stop < end:
                    begin, stop = stop, min(stop + PIECE, end)
                    blank = np.flatnonzero(codes[raw[begin:stop]] == 0) + (begin - here)
                stop = here + int(blank[-1]) + 1 if len(blank) else stop
        breaks = at[np.searchsorted(at, here) : np.searchsorted(at, stop)] - here
        start, hashed = _hash_piece(raw[here:stop], breaks, codes, first_bytes)
        starts.append(start + here)
        hashes.append(hashed)
        here = stop
    starts = np.concatenate(starts) if starts else np.empty(0, np.int64)
    return (np.concatenate(hashes) if hashes else np.empty(0, np.uint64)), np.searchsorted(starts, at)


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` consecutive words; fewer words make one run, none make none."""
    if not len(words):
        return words
    size = min(size, len(words))
    count = len(words) - size + 1
    total = np.full(count, size, dtype=np.uint64)
    for k in range(size):
        total += words[k : k + count] * np.uint64((BASE * (2 * k + 3)) % (1 << 64))
    return mix(total)


def key_runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of each key, one table at a time, from batches in which equal keys are adjacent."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
        if held and held[-1].column(key)[0].as_py() != batch.column(key)[0].as_py():
            yield pa.Table.from_batches(held)
            held = []
        for begin, end in zip(cuts[:-1], cuts[1:], strict=True):
            if begin:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(begin, end - begin))
    if held:
        yield pa.Table.from_batches(held)


def shared_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows whose key has another member too, one for each key and member.

    Key and member are the first two columns, by which the rows are sorted; all columns are whole numbers.
    Looks at neighbouring rows only, so a key with any number of members takes no memory.
    """
    columns, kept, schema = None, np.empty(0, bool), None
    for batch in batches:
        schema = batch.schema
        new = [c.to_numpy() for c in batch.columns]
        columns = [np.concatenate(pair) for pair in zip(columns, new, strict=True)] if columns else new
        kept = np.concatenate([kept, np.zeros(batch.num_rows, bool)])
        key, member = columns[:2]
        first = np.ones(len(key), bool)
        first[1:] = (key[1:] != key[:-1]) | (member[1:] != member[:-1])
        columns, kept = [c[first] for c in columns], kept[first]
        same = columns[0][1:] == columns[0][:-1]
        kept[1:] |= same
        kept[:-1] |= same
        yield pa.RecordBatch.from_arrays([pa.array(c[:-1][kept[:-1]]) for c in columns], schema=schema)
        columns, kept = [c[-1:] for c in columns], kept[-1:]
    if columns:
        yield pa.RecordBatch.from_arrays([pa.array(c[kept]) for c in columns], schema=schema)
