"""Pack tokenised documents into training sequences of several lengths.

Documents are routed to tiers by length: whole windows of the longest tier
first, then the rest of each document by the power of two that holds it. Each
tier is packed in sequences of its own length, the longest tier first. The
longest rest opens a sequence, shorter tiers fill its gap, and only the last
gap of a sequence cuts a document. Documents are packed where they are read, a
bounded chunk at a time, so nothing is shuffled.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_right, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame

LONGEST = 2048
END_ID = 1

# Tokens and documents packed together at most, and sequences in a training step.
CHUNK_TOKENS = 4_000_000
CHUNK_DOCUMENTS = 50_000
STEP_SEQUENCES = 64

PIECES = ("doc_id {id}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
          "sequence_length long, step_group string")


class Tokenizer:
    """Ids of texts by a byte-level BPE file of the ``tokenizers`` library.

    The same vocabulary is also given to ``tiktoken``, which is several times
    as fast. Both split texts at letters, digits and white space; it gets the
    texts whose characters both surely class alike, Latin ones with common
    punctuation, and ``tokenizers`` gets all others.
    """

    PLAIN = re.compile("[\t\n\r\x20-\x7e\xa1-\xa7\xa9\xab\xac\xae-\xb1\xb4\xb6-\xb8\xbb\xbf-ſ‐-‧‰-⁞€]*")
    SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

    def __init__(self, path: str) -> None:
        import tiktoken
        import tokenizers

        self.exact = tokenizers.Tokenizer.from_file(path)
        letters = {chr(c): bytes([b]) for b, c in self._byte_letters().items()}
        special = {t.content: i for i, t in self.exact.get_added_tokens_decoder().items()}
        ranks = {b"".join(letters[c] for c in token): i for token, i in self.exact.get_vocab(False).items() if token not in special}
        self.special = tuple(special)
        self.fast = tiktoken.Encoding("own", pat_str=self.SPLIT, mergeable_ranks=ranks, special_tokens={})

    @staticmethod
    def _byte_letters() -> dict[int, int]:
        """Printable code point that stands for each byte in the vocabulary."""
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        return {b: b for b in shown} | {b: 256 + i for i, b in enumerate(hidden)}

    def __call__(self, text: str) -> np.ndarray:
        if self.PLAIN.fullmatch(text) and not any(s in text for s in self.special):
            return np.array(self.fast.encode_ordinary(text), np.uint32)
        return np.array(self.exact.encode(text, add_special_tokens=False).ids, np.uint32)


def planned(lengths: list[int], longest: int = LONGEST) -> Iterator[tuple[list[tuple[int, int, int]], int]]:
    """Sequences for documents of the given lengths (1 or more): pieces as
    (document, start, length) and the sequence's length.

    Every token lies in one piece, and all sequences are full. A sequence is
    as long as the tier of the longest rest left, or shorter where fewer
    tokens are left than that.
    """
    rests: list[tuple[int, int, int]] = []
    for i, n in enumerate(lengths):
        for start in range(0, n - longest + 1, longest):
            yield [(i, start, longest)], longest
        if n % longest:
            rests.append((n % longest, i, n - n % longest))
    rests.sort()
    room = sum(r[0] for r in rests)
    while rests:
        tier = min(longest, 1 << (rests[-1][0] - 1).bit_length())
        while tier > room:
            tier //= 2
        pieces, gap = [], tier
        while gap:
            # The longest rest that fits; when none does, the shortest is cut.
            at = bisect_right(rests, (gap, len(lengths), 0)) - 1
            n, i, start = rests.pop(max(at, 0))
            if n > gap:
                insort(rests, (n - gap, i, start + gap))
                n = gap
            pieces.append((i, start, n))
            gap -= n
        room -= tier
        yield pieces, tier


def chunks(batches: Iterator[pd.DataFrame], ids_of: Tokenizer, end_id: int, chunk_tokens: int) -> Iterator[tuple[list, list]]:
    """Documents with their ids, in lists of bounded size."""
    doc_ids, ids, tokens = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            own = np.append(ids_of(text or ""), np.uint32(end_id)).astype("<u4")
            doc_ids.append(doc_id)
            ids.append(own)
            tokens += len(own)
            if tokens >= chunk_tokens or len(ids) >= CHUNK_DOCUMENTS:
                yield doc_ids, ids
                doc_ids, ids, tokens = [], [], 0
    if ids:
        yield doc_ids, ids


def packed(docs: DataFrame, tokenizer_path: str, longest: int = LONGEST, end_id: int = END_ID,
           chunk_tokens: int = CHUNK_TOKENS) -> DataFrame:
    """Pieces of all documents of ``docs`` (``doc_id``, ``text``) in sequences.

    A document is its text's ids and ``end_id``; a NULL text is empty, so
    every row has at least one token. Returns per piece ``doc_id``, ``start``
    and ``length`` in its document, ``ids_crc32`` of its ids as little-endian
    32-bit numbers, ``doc_tokens``, ``sequence_id``, ``offset`` in the
    sequence, ``sequence_length`` and ``step_group``: up to
    ``STEP_SEQUENCES`` sequences of one length, so that the steps of a tier
    hold equally many tokens. Rows that repeat a doc_id are packed one by one.

    ``tokenizer_path`` must be readable by every executor.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    columns = [c.split()[0] for c in PIECES.split(", ")]

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids_of = Tokenizer(tokenizer_path)
        task = TaskContext.get().partitionId()
        sequence_id, of_length = task << 33, Counter()
        for doc_ids, ids in chunks(batches, ids_of, end_id, chunk_tokens):
            out = []
            for pieces, length in planned([len(x) for x in ids], longest):
                group, offset = f"{task}-{length}-{of_length[length] // STEP_SEQUENCES}", 0
                for i, start, n in pieces:
                    out.append((doc_ids[i], start, n, zlib.crc32(ids[i][start:start + n].tobytes()), len(ids[i]),
                                sequence_id, offset, length, group))
                    offset += n
                of_length[length] += 1
                sequence_id += 1
            yield pd.DataFrame(out, columns=columns)

    return docs.select("doc_id", "text").mapInPandas(pack, PIECES.format(id=id_type))
