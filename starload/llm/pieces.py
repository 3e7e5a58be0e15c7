"""Tokenizes whole text columns by encoding each distinct piece of them once.

Texts are cut where no token can reach across: before an ASCII character that is no letter but follows one, and
before a space that follows something other than white space. That holds for vocabularies whose entries have white
space only in front and no other ASCII character right after an ASCII letter, and for splitting rules that end a run
of letters at anything else. The pieces are then words and punctuation, of which a corpus repeats most.
"""

from __future__ import annotations

import functools
import itertools
import os
from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Distinct pieces whose ids a worker remembers, about 200 MB.
REMEMBERED = 1_000_000
#: Few enough that their lists of ids are gone before the garbage collector looks through them again and again.
ENCODED_AT_ONCE = 500

_BYTES = np.arange(256)
_LETTER = (_BYTES | 32 >= 97) & (_BYTES | 32 <= 122) & (_BYTES < 128)
#: Last bytes of white-space characters beyond ASCII. Characters of two bytes that end in them are letters or signs if
#: they begin with one of ``_TWO_BYTES``; longer ones are only cut less.
_WIDE_SPACE = np.isin(_BYTES, [*range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF])
_TWO_BYTES = (_BYTES >= 0xC3) & (_BYTES < 0xE0)
_SOLID = (_BYTES > 32) & ~_WIDE_SPACE
_OTHER = (_BYTES < 128) & ~_LETTER
#: Bits per byte value: may end a piece before any other ASCII character, or before a space; is such a character, or a space;
#: may end a piece before a space if it follows one of ``_TWO_BYTES``; is one of these.
_KINDS = (_LETTER + 2 * _SOLID + 4 * _OTHER + 8 * (_BYTES == 32) + 16 * (_WIDE_SPACE & (_BYTES >= 128)) + 128 * _TWO_BYTES).astype(np.uint8)

MEMORY: dict[str, dict[str, bytes]] = {}


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions of several ranges, one after another."""
    total = int(sizes.sum())
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(total)


class Pieces:
    """The pieces of some texts: text i has the distinct pieces ``index[bounds[i]:bounds[i + 1]]``.

    Null and empty texts have none.
    """

    def __init__(self, texts: pa.Array):
        texts = texts.cast(pa.large_string())
        _, offsets, data = texts.buffers()
        if not len(texts) or data is None or not data.size:
            self.distinct, self.index, self.bounds = [], np.empty(0, np.int64), np.zeros(len(texts) + 1, np.int64)
            return
        at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        kinds = _KINDS[np.frombuffer(data, np.uint8)[at[0] : at[-1]]]
        kinds[1:] |= (kinds[1:] >> 3) & (kinds[:-1] >> 6) & 2
        begins = np.zeros(len(kinds) + 1, bool)
        begins[1:-1] = kinds[:-1] & (kinds[1:] >> 2)
        begins[at - at[0]] = True
        starts = np.flatnonzero(begins) + at[0]
        count = len(starts) - 1
        pieces = pa.Array.from_buffers(pa.large_string(), count, [None, pa.py_buffer(starts), data]).dictionary_encode()
        self.distinct = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        self.index = pieces.indices.to_numpy().astype(np.int64)
        self.bounds = np.searchsorted(starts, at)

    def ids(self, name: str, encode: Callable[[list[str]], list[list[int]]]) -> tuple[np.ndarray, np.ndarray]:
        """(ids, bounds) of the distinct pieces' tokens; ``name`` tells one tokenizer's memory from another's."""
        known = MEMORY.setdefault(name, {})
        found = list(map(known.get, self.distinct))
        new = [i for i, ids in enumerate(found) if ids is None]
        if len(known) + len(new) > REMEMBERED:
            known.clear()
        for some in itertools.batched(new, ENCODED_AT_ONCE):
            pieces = [self.distinct[i] for i in some]
            for i, piece, ids in zip(some, pieces, encode(pieces), strict=True):
                found[i] = known[piece] = array("I", ids).tobytes()
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        return np.frombuffer(b"".join(found), np.uint32), np.concatenate([[0], np.cumsum(sizes)])

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """The sum of a whole number of each distinct piece over each text."""
        total = np.concatenate([[0], np.cumsum(values[self.index])])
        return total[self.bounds[1:]] - total[self.bounds[:-1]]


@functools.lru_cache(maxsize=4)
def load_tokenizer(content: bytes, plain_specials: bool = False):
    """A tokenizer from the content of its JSON file; with ``plain_specials`` special tokens in texts are plain text."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # each task has one core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(content.decode())
    tokenizer.encode_special_tokens = plain_specials
    return tokenizer


#: How tokenizers hand a word of ASCII letters, perhaps with a space before it, to their model.
WORD_FORMS = (lambda word: word.replace(" ", "\u0120"), lambda word: word.strip().lower())


def encoder(tokenizer) -> Callable[[list[str]], list[list[int]]]:
    """Token ids of each text, without special tokens around them.

    Plain words go straight to the model if the tokenizer gives it words in a known form, which halves the time.
    """

    def prepared(word: str) -> list[str]:
        word = tokenizer.normalizer.normalize_str(word) if tokenizer.normalizer else word
        return [part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(word)] if tokenizer.pre_tokenizer else []

    form = next((f for f in WORD_FORMS if all(prepared(w) == [f(w)] for w in ("Zq", " Zq"))), None)

    def encode(texts: list[str]) -> list[list[int]]:
        plain = [form is not None and t.isascii() and t.removeprefix(" ").isalpha() for t in texts]
        others = iter(tokenizer.encode_batch_fast([t for t, p in zip(texts, plain, strict=True) if not p], add_special_tokens=False))
        tokenize = tokenizer.model.tokenize  # each look at ``model`` makes a new object
        return [[token.id for token in tokenize(form(t))] if p else next(others).ids for t, p in zip(texts, plain, strict=True)]

    return encode


def token_ids(texts: pa.Array, name: str, tokenizer) -> tuple[np.ndarray, np.ndarray]:
    """(ids, bounds): the tokens of text i are ``ids[bounds[i]:bounds[i + 1]]``, as the tokenizer gives them.

    Special tokens that it finds in a text can span pieces, so texts with one are encoded whole.
    """
    encode = encoder(tokenizer)
    pieces = Pieces(texts)
    ids, at = pieces.ids(name, encode)
    sizes = np.diff(at)
    ids, bounds = ids[spread(at[:-1][pieces.index], sizes[pieces.index])], np.concatenate([[0], np.cumsum(pieces.per_text(sizes))])
    if tokenizer.encode_special_tokens:
        return ids, bounds
    specials = np.zeros(len(texts), bool)
    for token in tokenizer.get_added_tokens_decoder().values():
        specials |= pc.fill_null(pc.match_substring(texts, token.content), False).to_numpy(zero_copy_only=False)
    whole = np.flatnonzero(specials)
    if not len(whole):
        return ids, bounds
    parts = [ids[a:b] for a, b in itertools.pairwise(bounds)]
    for i, found in zip(whole, encode(texts.take(pa.array(whole)).to_pylist()), strict=True):
        parts[i] = np.array(found, np.uint32)
    return np.concatenate([np.empty(0, np.uint32), *parts]), np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int64)
