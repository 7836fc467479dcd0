"""Token ids of whole texts through a byte-level tokenizer, each different piece of text encoded once."""

from __future__ import annotations

import os
from itertools import chain, repeat

import numpy as np

from starforge.llm.hashing import prefix_hashes, stretch_hashes
from starforge.llm.shingles import IS_SPACE

CACHED_PIECES = 2_000_000  # pieces of text whose ids a worker process remembers

#: White space beyond ASCII, as numbers of two or three bytes.
_WIDE = [int.from_bytes(chr(c).encode(), "big") for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]
_LEADS = np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])
#: 1 letter, 2 digit, 3 other sign; 0 is white space, an apostrophe or part of a longer character.
_KIND = np.array([0 if b <= 32 or b >= 127 or b == ord("'") else 1 if chr(b).isalpha() else 2 if chr(b).isdigit() else 3 for b in range(256)], dtype=np.uint8)
#: Second bytes of accented Latin letters, which begin with 0xC3; the two others are the signs for times and divided by.
_ACCENTED = np.array([0x80 <= b < 0xC0 and b not in (0x97, 0xB7) for b in range(256)])


def byte_alphabet() -> np.ndarray:
    """The character by which byte-level vocabularies write each byte: itself if it can be seen, else one from U+0100 on."""
    seen = np.array([33 <= b < 127 or 161 <= b < 256 and b != 173 for b in range(256)])
    return np.where(seen, np.arange(256), 255 + np.cumsum(~seen)).astype("<u4")


def byte_kinds(data: np.ndarray) -> np.ndarray:
    """The kind of sign that each byte belongs to."""
    kind = _KIND[data]
    first = np.flatnonzero(data[:-1] == 0xC3)
    first = first[_ACCENTED[data[first + 1]]]
    kind[first] = kind[first + 1] = 1
    return kind


def white_space(data: np.ndarray) -> np.ndarray:
    """Which bytes of UTF-8 text belong to white space."""
    white = IS_SPACE[data]
    lead = np.flatnonzero(_LEADS[data])
    if len(lead):
        ahead = np.concatenate((data, np.zeros(2, dtype=np.uint8))).astype(np.int64)
        two = ahead[lead] * 256 + ahead[lead + 1]
        for size, code in ((2, two), (3, two * 256 + ahead[lead + 2])):
            found = lead[np.isin(code, _WIDE)]
            for k in range(size):
                white[found + k] = True
    return white


def piece_starts(data: np.ndarray, offsets: np.ndarray, kind: np.ndarray, split_signs: bool = True) -> np.ndarray:
    """Where texts can be cut so that the ids of the pieces in a row are those of the texts.

    A byte-level tokenizer first splits text into white space, letters, digits and other signs, each with a blank before
    it.  So a new piece may begin with any run of white space, and where letters, digits and signs meet.
    """
    white = white_space(data)
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[1:-1] = white[1:] & ~white[:-1]
    if split_signs:
        cut[1:-1] |= (kind[1:] != kind[:-1]) & (kind[1:] > 0) & (kind[:-1] > 0)
    cut[offsets] = True
    cut[-1] = False
    return np.flatnonzero(cut)


class ByteIds:
    """The ids of texts; remembers those of each piece between calls."""

    _open: dict[str, ByteIds] = {}

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task on each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        # Letters after at most one blank are one word to the tokenizer, so they can go straight to its vocabulary.
        self.words, self.alphabet = Tokenizer.from_file(path), byte_alphabet()
        self.words.pre_tokenizer = self.words.post_processor = None
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.clear()

    @classmethod
    def of(cls, path: str) -> ByteIds:
        """The one of this worker process."""
        if path not in cls._open:
            cls._open[path] = cls(path)
        return cls._open[path]

    def clear(self) -> None:
        self.number: dict[int, int] = {}
        self.ids = np.zeros(0, dtype=np.uint32)
        self.start = np.zeros(1, dtype=np.int64)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of texts laid end to end, and the n+1 offsets of each text's ids."""
        raw = data.tobytes()
        kind = byte_kinds(data)
        first = piece_starts(data, offsets, kind, not any(s in raw for s in self.special))  # special tokens stay in one piece
        last = np.append(first[1:], len(data))[: len(first)]
        keys, one, which = np.unique(stretch_hashes(prefix_hashes(data), first, last), return_index=True, return_inverse=True)
        if len(self.number) > CACHED_PIECES:
            self.clear()
        keys = keys.tolist()
        number = np.fromiter(map(self.number.get, keys, repeat(-1)), dtype=np.int64, count=len(keys))
        new = np.flatnonzero(number < 0)
        if len(new):
            letters = np.concatenate(([0], np.cumsum(kind == 1)))
            low, high = first[one[new]], last[one[new]]
            word = (letters[high] - letters[low] == high - low - (data[low] == 32)) & (letters[high] > letters[low])
            new, n_words = np.concatenate((new[word], new[~word])), int(word.sum())
            low, high, text = first[one[new]].tolist(), last[one[new]].tolist(), self.alphabet[data].tobytes().decode("utf-32-le")
            found = [e.ids for e in self.words.encode_batch_fast([text[i:j] for i, j in zip(low[:n_words], high, strict=False)], add_special_tokens=False)]
            found += [e.ids for e in self.tokenizer.encode_batch_fast([raw[i:j].decode("utf-8") for i, j in zip(low[n_words:], high[n_words:], strict=True)], add_special_tokens=False)]
            number[new] = np.arange(len(self.number), len(self.number) + len(new))
            self.number.update(zip([keys[i] for i in new.tolist()], number[new].tolist(), strict=True))
            self.start = np.concatenate([self.start, self.start[-1] + np.cumsum([len(x) for x in found])])
            self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), dtype=np.uint32)])
        number = number[which]
        begin, size = self.start[number], self.start[number + 1] - self.start[number]
        ends = np.concatenate(([0], np.cumsum(size)))
        places = np.repeat(begin - ends[:-1], size) + np.arange(ends[-1])
        return self.ids[places], ends[np.searchsorted(first, offsets)]
