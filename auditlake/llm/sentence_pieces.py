"""SentencePiece encoding and decoding for merge-type vocabularies.

A text is a row of characters. All adjacent pairs that form a piece wait in
an agenda; the pair of the best score is joined, the leftmost of equals, and
the pairs it forms with its neighbours enter the agenda, until no pair is
left. Where no piece of the vocabulary goes on past the beginning of a word,
words are encoded on their own and remembered; the agendas of new words are
worked off together, one join in each word at a time. Every word that a task
meets for the first time is also encoded by the sentencepiece library, whose
ids are taken should they ever differ.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import accumulate, chain
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import Column, functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

SPACE = "▁"

# Words remembered by a task before it starts afresh, and the longest of them.
REMEMBERED_WORDS = 600_000
LONGEST_REMEMBERED = 64

# Characters of the texts that a task encodes at once, beyond the first text.
CHARACTERS_AT_ONCE = 1_000_000

# Symbols are numbered by the ids of their pieces; characters that are no piece
# follow, by code point. No pair of symbols has this rank.
CODE_POINTS = 0x110000
NO_PIECE = np.iinfo(np.int32).max

ENCODED = "ids array<int>, decoded string, corrected boolean"


class PieceEncoder:
    """Encodes texts with a serialised model: a merge-type vocabulary with
    byte fallback that leaves texts as they are but for spaces. Other kinds
    of models raise ``ValueError``."""

    def __init__(self, model: bytes) -> None:
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        spaces = proto.normalizer_spec
        if (proto.trainer_spec.model_type != sentencepiece_model_pb2.TrainerSpec.BPE or not proto.trainer_spec.byte_fallback
                or spaces.precompiled_charsmap or spaces.remove_extra_whitespaces or not spaces.add_dummy_prefix
                or not spaces.escape_whitespaces or proto.trainer_spec.treat_whitespace_as_suffix
                or any(p.type in (kinds.USER_DEFINED, kinds.UNUSED) for p in proto.pieces)):
            raise ValueError("the model is not a plain merge-type vocabulary with byte fallback")
        self.library = SentencePieceProcessor(model_proto=model)
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == kinds.NORMAL}
        self.costs = {p.piece: -p.score for p in proto.pieces if p.type == kinds.NORMAL}
        self.bytes = [i for i, p in enumerate(proto.pieces) if p.type == kinds.BYTE]
        crossing = any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.ids)
        self.words = re.compile(".+" if crossing else f"{SPACE}+[^{SPACE}]*", re.DOTALL)
        self.known: dict[str, tuple[bytes, str]] = {}
        self.corrected: set[str] = set()
        self.pieces = len(proto.pieces)
        self.symbols = np.arange(self.pieces, self.pieces + CODE_POINTS, dtype=np.int64)
        for piece, i in self.ids.items():
            if len(piece) == 1:
                self.symbols[ord(piece)] = i
        self._index_pairs()

    def _index_pairs(self) -> None:
        """Table of all pairs of symbols that form a piece, with the piece and
        its rank by score."""
        ranks = {cost: rank for rank, cost in enumerate(sorted(set(self.costs.values())))}
        found = sorted((self._pair(a, b), i, ranks[self.costs[piece]]) for piece, i in self.ids.items()
                       for a, b in ((piece[:at], piece[at:]) for at in range(1, len(piece)))
                       if (a in self.ids or len(a) == 1) and (b in self.ids or len(b) == 1))
        self.pairs, self.joined, self.ranks = (np.array(c, np.int64) for c in zip(*found, (np.iinfo(np.int64).max, 0, NO_PIECE)))

    def _pair(self, a: str, b: str) -> int:
        first, second = (self.ids[s] if s in self.ids else self.pieces + ord(s) for s in (a, b))
        return first * (self.pieces + CODE_POINTS) + second

    def _found(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece that each pair of symbols forms, and its rank."""
        pair = left * (self.pieces + CODE_POINTS) + right
        at = np.searchsorted(self.pairs, pair)
        return self.joined[at], np.where(self.pairs[at] == pair, self.ranks[at], NO_PIECE)

    def merged_together(self, words: list[str]) -> list[bytes]:
        """Ids of many words, as bytes of 32-bit numbers.

        Words of as many symbols are the rows of one table, beside the ranks
        of their adjacent pairs. In every row the best pair is joined, so the
        rows become one symbol shorter and meet the words of that length;
        rows without a pair are done.
        """
        out: list[bytes] = [b""] * len(words)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        starts = np.cumsum(lengths) - lengths
        symbols = self.symbols[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)]
        width = int(lengths.max(initial=0))
        rows, table, ranks = np.empty(0, np.int64), np.empty((0, width), np.int64), np.empty((0, max(width - 1, 0)), np.int64)
        for width in range(width, 0, -1):
            new = np.flatnonzero(lengths == width)
            if len(new):
                added = symbols[starts[new][:, None] + np.arange(width)]
                rows, table = np.concatenate([rows, new]), np.concatenate([table, added])
                ranks = np.concatenate([ranks, self._found(added[:, :-1], added[:, 1:])[1]])
            going = ranks.min(axis=1, initial=NO_PIECE) < NO_PIECE
            self._put(out, words, rows[~going], table[~going])
            rows, table, ranks = rows[going], table[going], ranks[going]
            if width > 1:
                table, ranks = self._joined_once(table, ranks)
        return out

    def _joined_once(self, table: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Join the best pair of every row, the leftmost of equals."""
        (n, width), row, at = table.shape, np.arange(len(table)), ranks.argmin(axis=1)
        table[row, at] = self._found(table[row, at], table[row, at + 1])[0]
        table = table[np.arange(width) != at[:, None] + 1].reshape(n, width - 1)
        ranks = ranks[np.arange(width - 1) != at[:, None]].reshape(n, width - 2)
        for some, left in ((at > 0, at - 1), (at < width - 2, at)):
            r, c = row[some], left[some]
            ranks[r, c] = self._found(table[r, c], table[r, c + 1])[1]
        return table, ranks

    def _put(self, out: list[bytes], words: list[str], rows: np.ndarray, table: np.ndarray) -> None:
        """Write down the ids of words that are done; a character that is no
        piece becomes the ids of its bytes."""
        size, ids = 4 * table.shape[1], table.astype(np.int32).tobytes()
        for i, row in enumerate(rows.tolist()):
            out[row] = ids[i * size:(i + 1) * size]
        for i in np.flatnonzero((table >= self.pieces).any(axis=1)):
            out[rows[i]] = np.array([b for s in table[i].tolist() for b in (
                [s] if s < self.pieces else [self.bytes[b] for b in chr(s - self.pieces).encode()])], np.int32).tobytes()

    def merged(self, word: str) -> list[int]:
        """Ids of one word by the agenda of adjacent pairs."""
        cost_of, parts, n = self.costs.get, list(word), len(word)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        # (cost, left part, right part, length of both), the best pair first.
        agenda = [(cost, i, i + 1, 2) for i, pair in enumerate(map(add, parts, parts[1:])) if (cost := cost_of(pair)) is not None]
        heapify(agenda)
        while agenda:
            _, left, right, size = heappop(agenda)
            a, b = parts[left], parts[right]
            # One of the two may have been joined to another neighbour since.
            if not a or not b or len(a) + len(b) != size:
                continue
            joined = parts[left] = a + b
            parts[right] = ""
            after[left] = later = after[right]
            if later < n:
                before[later] = left
                if (cost := cost_of(joined + parts[later])) is not None:
                    heappush(agenda, (cost, left, later, size + len(parts[later])))
            earlier = before[left]
            if earlier >= 0 and (cost := cost_of(parts[earlier] + joined)) is not None:
                heappush(agenda, (cost, earlier, left, size + len(parts[earlier])))
        try:
            return [self.ids[part] for part in parts if part]
        except KeyError:
            return [i for part in parts if part for i in self._piece(part)]

    def _piece(self, part: str) -> list[int]:
        """Id of a piece, or those of its bytes where the vocabulary lacks it."""
        return [self.ids[part]] if part in self.ids else [self.bytes[b] for b in part.encode()]

    def _learn(self, words: set[str]) -> None:
        """Encode new words, hold them against the library and decode them."""
        new = sorted((w for w in words if w not in self.known), key=len)
        short = bisect_right(new, LONGEST_REMEMBERED, key=len)
        found = self.merged_together(new[:short]) + [np.array(self.merged(w), np.int32).tobytes() for w in new[short:]]
        # The library puts a space before a text, but not before an empty one.
        expected = self.library.encode([w[1:].replace(SPACE, " ") for w in new], num_threads=1)
        if new and new[0] == SPACE:
            expected[0] = np.frombuffer(found[0], np.int32).tolist()
        ids = np.fromiter(chain.from_iterable(expected), np.int32).tobytes()
        ends = [4 * n for n in accumulate(map(len, expected), initial=0)]
        taken = [ids[a:b] for a, b in zip(ends, ends[1:])]
        if taken != found:
            self.corrected.update(w for w, a, b in zip(new, taken, found) if a != b)
        self.known.update(zip(new, zip(taken, self.library.decode(expected, num_threads=1))))

    def __call__(self, texts: list[str]) -> Iterator[tuple[np.ndarray, str, bool]]:
        """Ids of each text, the text that they decode to, and whether the
        library corrected any of them. Each word begins with a space, which
        the library takes off, so decoded words are joined by one."""
        split = [self.words.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        self._learn({w for words in split for w in words})
        for words in split:
            known = [self.known[w] for w in words]
            yield (np.frombuffer(b"".join([ids for ids, _ in known]), np.int32), " ".join([text for _, text in known]),
                   bool(self.corrected) and not self.corrected.isdisjoint(words))
        for word in [w for w in self.known if len(w) > LONGEST_REMEMBERED]:
            del self.known[word]
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()


@lru_cache(maxsize=1)
def encoder_of(model: bytes) -> PieceEncoder:
    """The encoder of a model, kept with its words for a worker's next tasks."""
    return PieceEncoder(model)


def portions(texts: list[str], characters: int = CHARACTERS_AT_ONCE) -> Iterator[list[str]]:
    """The texts in lists that end once they hold so many characters."""
    first = size = 0
    for i, text in enumerate(texts, 1):
        size += len(text)
        if size >= characters or i == len(texts):
            yield texts[first:i]
            first, size = i, 0


def encoded(text: str | Column, model: bytes) -> Column:
    """The ids of each whole text, the text that they decode to, and whether
    the library corrected an id: a struct of ``ids``, ``decoded`` and
    ``corrected``. ``model`` is the content of a model file. A NULL text is
    empty; an empty text has no ids. No ids for begin or end are added."""
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = encoder_of(model)
        for batch in batches:
            for texts in portions(batch.tolist()):
                yield pd.DataFrame(list(encoder(texts)), columns=["ids", "decoded", "corrected"])

    return F.pandas_udf(encode, ENCODED)(F.coalesce(text, F.lit("")))
