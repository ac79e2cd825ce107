"""Ranked lexical search with early stopping by best positions.

For every query term, each block of documents has a list of its documents in
the order of what the term adds to their score. A query reads all its lists
from the top. Each document that it meets is looked up in the other lists at
once, and its positions there count as seen too. No unmet document can stand
above the end of a list's unbroken run of seen positions, so the values there
bound its score; the query stops when that bound is below its k-th score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, Window, functions as F

from auditlake.sources.lake import checkpoint_root

RESULTS = 50

# Documents whose lists a task holds at once, and queries it answers in one pass.
BLOCK_DOCUMENTS = 65_536
QUERIES_AT_ONCE = 5_000

# What each byte becomes before words are cut at spaces: ASCII letters in lower
# case, digits and all bytes of other characters as they are, the rest a space.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms_of(text: bytes | None) -> list[bytes]:
    """Terms of a text in UTF-8: runs of letters, digits and characters beyond
    ASCII, with A to Z in lower case; none for NULL."""
    return (text or b"").translate(TERM_BYTES).split()


def top_documents(docs: DataFrame, queries: DataFrame, k: int = RESULTS, block_documents: int = BLOCK_DOCUMENTS,
                  queries_at_once: int = QUERIES_AT_ONCE) -> DataFrame:
    """The ``k`` best documents (``doc_id``, ``text``) for each query
    (``item_id``, ``text``): ``item_id``, ``rank`` from 1, ``doc_id``, ``score``.

    A document scores for every distinct term of the query by how rare the
    term is and how often it occurs there, less in long documents, all in
    whole numbers. Equal scores are ranked by doc_id, NULL last; documents
    that score 0 are left out. Rows that repeat a doc_id count as documents of
    their own, and queries that share an item_id but not their text are
    answered separately. Queries come to the driver in groups of about
    ``queries_at_once``, each of which reads the documents once.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    asked = queries.select("item_id", F.col("text").cast("binary").alias("text")).distinct()
    groups = math.ceil(asked.count() / queries_at_once)
    out = spark.createDataFrame([], f"item_id {_type(queries, 'item_id')}, rank int, doc_id {_type(docs, 'doc_id')}, score long")
    for g in range(groups):
        group = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == g)
        out = out.unionByName(_answered(docs, group, k, block_documents))
    return out


def _type(table: DataFrame, column: str) -> str:
    return table.schema[column].dataType.simpleString()


def _answered(docs: DataFrame, queries: DataFrame, k: int, block_documents: int) -> DataFrame:
    """Answer one group of queries."""
    rows = queries.collect()
    wanted = [sorted(set(terms_of(r.text))) for r in rows]
    numbers = {term: i for i, term in enumerate(sorted({t for terms in wanted for t in terms}))}
    postings = indexed(docs, numbers).checkpoint()
    size = postings.agg(F.count(F.lit(1)).alias("documents"), F.sum("length").alias("terms")).first()
    holding = dict(postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array([math.floor(1000 * math.log((2 * size.documents + 2) / (2 * holding.get(i, 0) + 1)))
                        for i in range(len(numbers))], np.int64)
    asked = [np.array([numbers[t] for t in terms], np.int64) for terms in wanted]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in blocks(batches, block_documents):
            block = Block(table, weights, size.documents, size.terms)
            best = [block.best(terms, k) for terms in asked]
            found, scores = (np.concatenate([b[i] for b in best]) for i in (0, 1))
            query = np.repeat(np.arange(len(best), dtype=np.int32), [len(b[0]) for b in best])
            yield from pa.table({"query": query, "doc_id": table["doc_id"].take(pa.array(found)), "score": scores}).to_batches()

    best = postings.where("size(terms) > 0").mapInArrow(search, f"query int, doc_id {_type(docs, 'doc_id')}, score long")
    in_order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = best.withColumn("rank", F.row_number().over(in_order)).where(F.col("rank") <= k)
    names = docs.sparkSession.createDataFrame([(i, r.item_id) for i, r in enumerate(rows)], f"query int, item_id {_type(queries, 'item_id')}")
    return ranked.join(names, "query").select("item_id", "rank", "doc_id", "score")


def indexed(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Per document with terms: ``length``, all its terms with repeats, and the
    numbers and counts of those that ``numbers`` has, in ascending order."""
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, terms, times = [], [np.empty(0, np.int32)], [np.empty(0, np.int32)]
            for text in batch["text"].to_pylist():
                words = terms_of(text)
                own, n = np.unique(np.array([i for w in words if (i := numbers.get(w)) is not None], np.int32), return_counts=True)
                lengths.append(len(words))
                terms.append(own)
                times.append(n.astype(np.int32))
            ends = pa.array(np.cumsum([len(t) for t in terms]), pa.int32())
            table = pa.table({"doc_id": batch["doc_id"], "length": pa.array(lengths, pa.int64()),
                              "terms": pa.ListArray.from_arrays(ends, np.concatenate(terms)),
                              "times": pa.ListArray.from_arrays(ends, np.concatenate(times))})
            yield from table.filter(pa.compute.greater(table["length"], 0)).to_batches()

    return (docs.select("doc_id", F.col("text").cast("binary").alias("text"))
            .mapInArrow(index, f"doc_id {_type(docs, 'doc_id')}, length long, terms array<int>, times array<int>"))


def blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Join the batches of a task to tables of about ``size`` rows."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += len(batch)
        if rows >= size:
            yield pa.Table.from_batches(held)
            held, rows = [], 0
    if rows:
        yield pa.Table.from_batches(held)


class Block:
    """Impact lists of one block of documents, and each document's own terms
    for direct access."""

    def __init__(self, table: pa.Table, weights: np.ndarray, documents: int, total_terms: int) -> None:
        order = table.select(["doc_id"]).append_column("row", pa.array(np.arange(len(table))))
        order = order.sort_by([("doc_id", "ascending"), ("row", "ascending")])["row"].to_numpy()
        self.rank = np.empty(len(order), np.int64)
        self.rank[order] = np.arange(len(order))
        terms, times = (table[c].combine_chunks() for c in ("terms", "times"))
        sizes = pa.compute.list_value_length(terms).to_numpy()
        self.first = np.concatenate([[0], np.cumsum(sizes)])
        self.terms, times = terms.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
        doc = np.repeat(np.arange(len(table)), sizes)
        long = 50 + 50 * table["length"].to_numpy() * documents // total_terms
        adds = weights[self.terms] * (1_000_000_000 * times // (1000 * times + 20 * long[doc]))
        by_impact = np.lexsort((self.rank[doc], -adds, self.terms))
        self.docs, self.adds = doc[by_impact], adds[by_impact]
        self.starts = np.searchsorted(self.terms[by_impact], np.arange(len(weights) + 1))
        # Position in the impact lists of each document's own terms.
        self.places = np.empty(len(by_impact), np.int64)
        self.places[by_impact] = np.arange(len(by_impact))
        self.asked = np.zeros(len(weights), bool)

    def best(self, terms: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and scores of the ``k`` best documents for a query, without
        those that score 0."""
        starts, ends = self.starts[terms], self.starts[terms + 1]
        # Up to here, every position of a list is seen.
        read = starts.copy()
        seen, met = np.zeros(len(self.places), bool), np.zeros(len(self.first) - 1, bool)
        self.asked[:] = False
        self.asked[terms] = True
        found, scores, step = [np.empty(0, np.int64)], np.empty(0, np.int64), k
        while (read < ends).any():
            near = np.concatenate([self.docs[a:min(a + step, b)] for a, b in zip(read, ends)])
            new = np.unique(near[~met[near]])
            met[new] = True
            added, places = self._looked_up(new)
            seen[places] = True
            found.append(new)
            scores = np.concatenate([scores, added])
            for i in np.flatnonzero(read < ends):
                rest = seen[read[i]:ends[i]]
                gap = int(rest.argmin())
                read[i] = ends[i] if rest[gap] else read[i] + gap
            bound = self.adds[read[read < ends] - 1].sum()
            if len(scores) >= k and np.partition(scores, -k)[-k] > bound:
                break
            step *= 2
        rows = np.concatenate(found)
        top = np.lexsort((self.rank[rows], -scores))[:k]
        top = top[scores[top] > 0]
        return rows[top], scores[top]

    def _looked_up(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scores of documents by direct access, and the positions seen so."""
        sizes = self.first[rows + 1] - self.first[rows]
        own = np.repeat(self.first[rows] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        asked = self.asked[self.terms[own]]
        places = self.places[own[asked]]
        # Sums stay far below 2**53, so that doubles hold them exactly.
        scores = np.bincount(np.repeat(np.arange(len(rows)), sizes)[asked], self.adds[places], len(rows))
        return scores.astype(np.int64), places
