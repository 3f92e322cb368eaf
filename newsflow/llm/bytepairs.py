"""Byte-pair vocabularies with word ends, in the JSON format of the ``tokenizers`` library."""

from __future__ import annotations

import heapq
import json
import unicodedata

import numpy as np
import regex

_PIECE = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+"
_NEVER = 1 << 30


class BytePairs:
    """The merges of a vocabulary and the two ways to apply them.

    Text is composed (NFC) and lower-cased, cut into runs of letters, single digits and runs
    of other signs, and each piece's bytes are merged on their own.
    """

    def __init__(self, text: str):
        spec = json.loads(text)
        model = spec["model"]
        if model["type"] != "BPE" or not model.get("end_of_word_suffix"):
            raise ValueError("a byte-pair vocabulary with word ends is needed")
        end, ids = model["end_of_word_suffix"], model["vocab"]
        letters = _byte_letters()
        self.inner = np.array([ids[x] for x in letters], np.int64)
        self.last = np.array([ids[x + end] for x in letters], np.int64)
        self.inner_list, self.last_list = self.inner.tolist(), self.last.tolist()
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.made = np.array([ids[a + b] for a, b in merges], np.int64)
        self.ranks = {ids[a] << 32 | ids[b]: r for r, (a, b) in enumerate(merges)}
        self.made_list = self.made.tolist()
        pairs = np.array(list(self.ranks), np.int64)
        order = np.argsort(pairs)
        self.pairs, self.pair_ranks = pairs[order], np.array(list(self.ranks.values()), np.int64)[order]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.specials = regex.compile("|".join(regex.escape(s) for s in sorted(self.special, key=len, reverse=True)) or "(?!)")
        self.pieces = regex.compile(_PIECE)

    def count(self, word: str) -> int:
        """Tokens of a word: the initial symbols less the merges."""
        plain = self.specials.split(word) if "<" in word else [word]
        return len(plain) - 1 + sum(self._merged(p.encode()) for s in plain if s for p in self.pieces.findall(_normal(s)))

    def _merged(self, piece: bytes) -> int:
        """Symbols left when the adjacent pair of lowest rank is merged again and again, leftmost first.

        A heap holds the pairs and a linked list the symbols; a pair whose symbols have
        changed since it entered the heap no longer has its rank and is passed over.
        """
        left = len(piece)
        if left == 1:
            return 1
        ranks, made = self.ranks, self.made_list
        symbols = [self.inner_list[b] for b in piece]
        symbols[-1] = self.last_list[piece[-1]]
        heap = [r << 32 | i for i in range(left - 1) if (r := ranks.get(symbols[i] << 32 | symbols[i + 1])) is not None]
        heapq.heapify(heap)
        after, before = list(range(1, left + 1)), list(range(-1, left - 1))
        size = left
        while heap:
            best = heapq.heappop(heap)
            rank, i = best >> 32, best & 0xFFFFFFFF
            j = after[i]
            if j >= size or symbols[i] < 0 or ranks.get(symbols[i] << 32 | symbols[j]) != rank:
                continue
            symbols[i], symbols[j] = made[rank], -1
            after[i] = k = after[j]
            left -= 1
            if k < size:
                before[k] = i
                if (r := ranks.get(symbols[i] << 32 | symbols[k])) is not None:
                    heapq.heappush(heap, r << 32 | i)
            if (h := before[i]) >= 0 and (r := ranks.get(symbols[h] << 32 | symbols[i])) is not None:
                heapq.heappush(heap, r << 32 | h)
        return left

    def ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of many words end to end, and how many each word has; all words are merged side by side."""
        parts, special = [], []
        for w, word in enumerate(words):
            if "<" in word and (found := self.specials.findall(word)):
                plain = self.specials.split(word)
                for s, name in zip(plain, [*found, None]):
                    parts.append((w, s))
                    if name:
                        special.append((len(parts), w, self.special[name]))
                        parts.append((w, ""))
            else:
                parts.append((w, word))
        text = _normal("\n".join(s for _, s in parts))
        pieces = regex.findall(rf"\n|{_PIECE}", text) if text else []
        data = np.frombuffer("\r".join(pieces).encode(), np.uint8)
        if not pieces:
            return np.zeros(0, np.int64), np.zeros(len(words), np.int64)
        cut = data == 13
        piece = np.cumsum(cut)[~cut]
        data = data[~cut]
        part = np.cumsum(data == 10)
        keep = data != 10
        data, piece, part = data[keep], piece[keep], part[keep]
        ends = np.append(piece[1:] != piece[:-1], True) if len(piece) else np.zeros(0, bool)
        symbols, place = self._merge_all(np.where(ends, self.last[data], self.inner[data]), ends)
        owner = part[place]
        if special:
            at = np.array([p for p, _, _ in special])
            where = np.searchsorted(owner, at)
            symbols, owner = np.insert(symbols, where, [i for _, _, i in special]), np.insert(owner, where, at)
        word_of = np.array([w for w, _ in parts])
        return symbols, np.bincount(word_of[owner], minlength=len(words))

    def _merge_all(self, symbols: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merges every piece's best pair in turn; the symbols left, and where each began."""
        place = np.arange(len(symbols))
        out_symbols, out_place = [], []
        rank = np.full(len(symbols), _NEVER)
        inner = np.flatnonzero(~ends)
        rank[inner] = self._rank(symbols[inner], symbols[inner + 1])
        while len(symbols):
            first = np.flatnonzero(np.append(True, ends[:-1]))
            size = np.diff(np.append(first, len(symbols)))
            least = np.minimum.reduceat(rank, first)
            done = least == _NEVER
            if done.any():
                gone = np.repeat(done, size)
                out_symbols.append(symbols[gone])
                out_place.append(place[gone])
                symbols, place, rank, ends = (x[~gone] for x in (symbols, place, rank, ends))
                least, size = least[~done], size[~done]
                if not len(symbols):
                    break
            at = np.flatnonzero(rank == np.repeat(least, size))
            owner = np.repeat(np.arange(len(size)), size)[at]
            at = at[np.append(True, owner[1:] != owner[:-1])]
            symbols[at] = self.made[least]
            ends[at] = ends[at + 1]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            symbols, place, rank, ends = (x[keep] for x in (symbols, place, rank, ends))
            at -= np.arange(len(at))
            rank[at] = _NEVER
            right = at[~ends[at]]
            rank[right] = self._rank(symbols[right], symbols[right + 1])
            left = at[at > 0] - 1
            left = left[~ends[left]]
            rank[left] = self._rank(symbols[left], symbols[left + 1])
        if not out_place:
            return symbols, place
        place = np.concatenate(out_place)
        order = np.argsort(place)
        return np.concatenate(out_symbols)[order], place[order]

    def _rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        pair = a << 32 | b
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.pair_ranks[at], _NEVER)


def _normal(text: str) -> str:
    """Composed and lower-cased letter by letter, so a sigma at a word's end is like any other."""
    if text.isascii():
        return text.lower()
    text = unicodedata.normalize("NFC", text)
    return "".join(map(str.lower, text)) if "Σ" in text else text.lower()


def _byte_letters() -> list[str]:
    """The printable letter that stands for each byte: itself where printable, else the next from U+0100 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]
