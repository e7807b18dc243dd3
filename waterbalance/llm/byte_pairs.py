"""Token ids of many texts at once, by a byte-level byte-pair tokenizer.

The tokenizer's file gives its vocabulary and merges.  Such a tokenizer first
splits a text into units (a word with the blank before it, a number, a run of
punctuation) and merges bytes within each unit.  Here every distinct unit of a
run of texts is merged once, and all units of one length together: each step
merges the best pair of every unit.  Units with an apostrophe or a character
beyond Latin-1 letters, and texts with other blanks or with special tokens, are
left to the tokenizer itself.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from waterbalance.llm import words as W

LONGEST = 48         # bytes of a unit merged here
SLICE = 2 << 20      # bytes of text whose distinct units are merged together
_NONE = np.iinfo(np.int32).max

# Blanks and controls that may merge with the blanks around them.
_OTHER_BLANKS = r"[\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

BLANK, LETTER, DIGIT, SIGN, OTHER = range(5)
_CLASS = np.full(256, OTHER, np.uint8)
_CLASS[:128] = SIGN
_CLASS[[0x20, *range(0x09, 0x0E)]] = BLANK
_CLASS[[*range(65, 91), *range(97, 123)]] = LETTER
_CLASS[48:58] = DIGIT
_CLASS[ord("'")] = OTHER


def _byte_characters() -> list[str]:
    """How vocabularies of byte-level tokenizers write each byte: printable
    Latin-1 characters stand for themselves, the others for 256 onwards."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class BytePairTokenizer:
    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a Spark task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        vocabulary = model["vocab"]
        self.of_byte = np.array([vocabulary[c] for c in _byte_characters()], np.int64)
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.base = max(vocabulary.values()) + 1
        keys = np.array([vocabulary[a] * self.base + vocabulary[b] for a, b in merges], np.int64)
        order = np.argsort(keys)
        self.keys, self.rank = keys[order], order.astype(np.int32)
        self.merged = np.array([vocabulary[a + b] for a, b in merges], np.int64)
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.whole = "|".join([_OTHER_BLANKS, *special])

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left * self.base + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.rank[at], _NONE)

    def _merge(self, symbols: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merge units of equal length (a row each) until no pair is left;
        yields row numbers and their ids."""
        rows, ranks = np.arange(len(symbols)), self._ranks(symbols[:, :-1], symbols[:, 1:])
        while len(rows):
            if symbols.shape[1] == 1:
                yield rows, symbols
                return
            best = ranks.argmin(1)
            rank = ranks[np.arange(len(rows)), best]
            done = rank == _NONE
            if done.any():
                yield rows[done], symbols[done]
                rows, symbols, ranks, best, rank = (x[~done] for x in (rows, symbols, ranks, best, rank))
            each, place = np.arange(len(rows)), np.arange(symbols.shape[1] - 1)
            symbols[each, best] = self.merged[rank]
            symbols = np.take_along_axis(symbols, place + (place > best[:, None]), 1)
            ranks = np.take_along_axis(ranks, place[:-1] + (place[:-1] >= best[:, None]), 1)
            left = np.flatnonzero(best > 0)
            ranks[left, best[left] - 1] = self._ranks(symbols[left, best[left] - 1], symbols[left, best[left]])
            right = np.flatnonzero(best < symbols.shape[1] - 1)
            ranks[right, best[right]] = self._ranks(symbols[right, best[right]], symbols[right, best[right] + 1])

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]

    def _encode_units(self, data: np.ndarray, start: np.ndarray, end: np.ndarray,
                      plain: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of each unit, one after the other, and each unit's first place."""
        length = end - start
        merged = plain & (length <= LONGEST)
        blocks = []
        for size in np.unique(length[merged]).tolist():
            units = np.flatnonzero(merged & (length == size))
            symbols = self.of_byte[data[start[units][:, None] + np.arange(size)]]
            blocks += [(units[rows], ids) for rows, ids in self._merge(symbols)]
        rest, raw = np.flatnonzero(~merged), data.tobytes()
        texts = [raw[a:b].decode() for a, b in zip(start[rest].tolist(), end[rest].tolist())]
        blocks += [(np.array([unit]), np.array([ids])) for unit, ids in zip(rest, self.encode(texts) if texts else [])]
        count = np.zeros(len(start), np.int64)
        for units, ids in blocks:
            count[units] = ids.shape[1]
        first = np.concatenate([[0], np.cumsum(count)])
        out = np.empty(first[-1], np.uint32)
        for units, ids in blocks:
            out[first[units][:, None] + np.arange(ids.shape[1])] = ids
        return out, first

    def _encode_slice(self, data: np.ndarray, text_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of some texts, and each text's first place."""
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(text_start), np.int64)
        start, plain = split_units(data, text_start)
        end = np.append(start[1:], len(data))
        place = np.arange(len(data)) - np.repeat(start, end - start)
        codes = W.mix(np.add.reduceat(W.BYTE_VALUE[data] * W.powers(int(place.max()) + 1)[place], start))
        _, at, unit = np.unique(codes, return_index=True, return_inverse=True)
        ids, first = self._encode_units(data, start[at], end[at], plain[at])
        count = np.diff(first)[unit]
        total = np.concatenate([[0], np.cumsum(count)])
        out = ids[np.arange(total[-1]) - np.repeat(total[:-1] - first[unit], count)]
        return out, total[np.searchsorted(start, text_start)]

    def of_texts(self, column: pa.Array) -> Iterator[np.ndarray]:
        """Ids of each text, in order; null counts as empty."""
        column = column.fill_null("")
        whole = pc.match_substring_regex(column, self.whole).to_numpy(zero_copy_only=False)
        for row, data, text_start in W.slices(column, SLICE):
            ids, first = self._encode_slice(data, text_start)
            for t in range(len(text_start) - 1):
                if whole[row + t]:
                    yield np.array(self.encode([column[row + t].as_py()])[0], np.uint32)
                else:
                    yield ids[first[t]:first[t + 1]]


def split_units(data: np.ndarray, text_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start of every unit, and whether it can be merged here.

    The last blank before other characters belongs to the unit after it if it
    is a space, and is a unit of its own if not; blanks before it are one unit.
    """
    kind = _CLASS[data]
    latin = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7))
    kind[latin] = kind[latin + 1] = LETTER
    edge = np.zeros(len(data) + 1, bool)
    edge[text_start] = True
    blank = kind == BLANK
    before = np.concatenate([[OTHER], kind[:-1]])
    after_blank = np.concatenate([[False], blank[:-1]])
    opens = edge[:-1] | (~blank & ~after_blank & (kind != before))
    opens |= ~blank & after_blank & (np.concatenate([[0], data[:-1]]) != 0x20)
    opens |= blank & ~after_blank
    opens[:-1] |= blank[:-1] & ~blank[1:] & ~edge[1:-1]
    # Characters that need the tokenizer keep their whole word together.
    word = np.cumsum(edge[:-1] | (blank & ~after_blank))
    odd = np.zeros(int(word[-1]) + 1, bool)
    odd[word[kind == OTHER]] = True
    opens &= ~odd[word] | edge[:-1] | (blank & ~after_blank)
    start = np.flatnonzero(opens)
    return start, ~odd[word[start]]
