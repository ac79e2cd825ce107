"""Similarity join of texts on word n-grams by MinHash banding.

Texts with equal n-gram sets are collapsed to one representative. MinHash
signatures of the representatives are cut into bands, and texts that share a
band hash are candidates. Candidates are gathered into groups over the band
hashes and each group is compared in tiles of bounded size on the full
n-gram sets. The result has one row per document: its class, over links and
chains of links, and its number of links.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from auditlake.llm.tiles import new_links, smallest_reachable
from auditlake.operators.components import connected_components
from auditlake.sources.lake import checkpoint_root, scratch_root

NGRAM_WORDS = 5
MIN_SIMILARITY = 0.8

# Share of the pairs at exactly the least similarity that must share a band,
# and the signature length that may be spent on it.
RECALL = 0.999
MOST_HASHES = 256

# Texts in each part of a candidate group; a task holds two parts.
TILE_ROWS = 256

# Distinct n-grams whose presence is compared at once, to bound memory.
TILE_NGRAMS = 4096

# Bits of the filter for texts that are compared, and those in one bitmap of Spark.
FILTER_BITS = 1 << 27
BITMAP_BITS = 32_768

# Word hashes remembered by a task before it starts afresh.
REMEMBERED_WORDS = 500_000

# Column that identifies a text while tables are joined.
KEY = "__text_key"

SIGNATURE = "doc_id {id}, text_hash long, class_hash long, bands array<long>"


def choose_bands(similarity: float = MIN_SIMILARITY, recall: float = RECALL, most: int = MOST_HASHES) -> tuple[int, int]:
    """Number of bands and rows per band: the longest bands, so the fewest
    chance candidates, with which a pair of the given similarity shares a
    band with probability ``recall`` within ``most`` hashes."""
    best = (math.ceil(math.log(1 - recall) / math.log(1 - similarity)), 1)
    for rows in range(2, most + 1):
        bands = math.ceil(math.log(1 - recall) / math.log1p(-similarity ** rows))
        if bands * rows > most:
            break
        best = bands, rows
    return best


class NgramHasher:
    """Hashes of the distinct word n-grams of texts."""

    def __init__(self, n: int = NGRAM_WORDS) -> None:
        self.n, self.words = n, _WordHashes()
        self.factors = np.random.default_rng(11).integers(1, 2**63, n, dtype=np.uint64) | np.uint64(1)

    def __call__(self, text: str | None) -> np.ndarray:
        """Sorted 64-bit hashes of the n-grams of words between white space;
        a text of fewer words gives one n-gram of them all, a text without
        words none."""
        words = (text or "").split()
        if len(self.words) > REMEMBERED_WORDS:
            self.words = _WordHashes()
        h = np.fromiter(map(self.words.__getitem__, words), np.uint64, len(words))
        n = min(self.n, len(h))
        if not n:
            return h
        size = len(h) - n + 1
        total = np.zeros(size, np.uint64)
        for i in range(n):
            total = (total ^ h[i:i + size]) * self.factors[i]
            total ^= total >> np.uint64(29)
        return np.unique(total)


class _WordHashes(dict):
    def __missing__(self, word: str) -> int:
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


class BandHasher:
    """MinHash signatures of n-gram sets, as one hash per band."""

    def __init__(self, bands: int, rows: int) -> None:
        rng = np.random.default_rng(7)
        self.shape = bands, rows
        self.factors = rng.integers(1, 2**63, (bands * rows, 1), dtype=np.uint64) | np.uint64(1)
        self.terms = rng.integers(0, 2**63, (bands * rows, 1), dtype=np.uint64)

    def __call__(self, ngrams: np.ndarray) -> np.ndarray:
        low = np.full(len(self.factors), np.iinfo(np.uint64).max)
        for i in range(0, len(ngrams), 512):
            x = self.factors * ngrams[i:i + 512]
            x += self.terms
            np.minimum(low, x.min(axis=1), out=low)
        out = np.arange(1, self.shape[0] + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        for column in low.reshape(self.shape).T:
            out = (out ^ column) * np.uint64(0xBF58476D1CE4E5B9)
            out ^= out >> np.uint64(31)
        return out


def signatures(docs: DataFrame, bands: int, rows: int) -> DataFrame:
    """Per document, the hash of its whole n-gram set and its band hashes;
    NULL for documents without words."""
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ngrams_of, bands_of = NgramHasher(), BandHasher(bands, rows)
        for batch in batches:
            whole, banded = [], []
            for text in batch["text"]:
                ngrams = ngrams_of(text)
                whole.append(xxhash.xxh64_intdigest(ngrams.tobytes()) - 2**63 if len(ngrams) else None)
                banded.append(bands_of(ngrams).view(np.int64) if len(ngrams) else None)
            yield batch[["doc_id", "text_hash"]].assign(class_hash=pd.array(whole, "Int64"), bands=banded)

    return docs.mapInPandas(sign, SIGNATURE.format(id=docs.schema["doc_id"].dataType.simpleString()))


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all pairs of n-gram sets."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times > 1
    number = np.cumsum(shared) - 1
    owner, column = owner[shared[column]], number[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total = np.diag([float(len(s)) for s in sets])
    found = np.zeros_like(total)
    for first in range(0, int(number[-1]) + 1, TILE_NGRAMS):
        a, b = np.searchsorted(column, [first, first + TILE_NGRAMS])
        present = np.zeros((len(sets), TILE_NGRAMS), np.float32)
        present[owner[a:b], column[a:b] - first] = 1
        found += present @ present.T
    np.fill_diagonal(found, np.diag(total))
    return found


def similar_documents(docs: DataFrame, min_similarity: float = MIN_SIMILARITY, recall: float = RECALL,
                      tile_rows: int = TILE_ROWS) -> DataFrame:
    """Class and number of links of every document of ``docs`` (``doc_id``,
    ``text``; other columns are ignored).

    Two documents are linked when the Jaccard index of their sets of
    five-word n-grams is ``min_similarity`` or more. ``class_id`` is the
    smallest doc_id reachable over links, ``n_links`` the number of other
    documents linked directly. Documents without words (NULL, empty or
    blank) link with nothing. Every row counts as a document, also where
    rows repeat a doc_id or have none.
    """
    return classified(docs, min_similarity, recall, tile_rows).select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))


def one_of_each_class(docs: DataFrame, min_similarity: float = MIN_SIMILARITY, recall: float = RECALL,
                      tile_rows: int = TILE_ROWS) -> DataFrame:
    """Keep one row of ``docs`` for each class of ``similar_documents``: that
    with the smallest doc_id, one without an id only where no other has one.
    Classes are told apart by their texts, so different texts that share a
    doc_id all stay, and so do documents without words.

    What stays is decided on ids and hashes; the texts then meet the table of
    kept keys once, and only keys that several rows share are cut to one row.
    """
    found = classified(docs, min_similarity, recall, tile_rows).checkpoint()
    rows = found.groupBy("component", "doc_id", "text_hash").agg(F.count(F.lit(1)).alias("rows"))
    first = (rows.where("component IS NOT NULL").groupBy("component")
             .agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash", "rows")).alias("first")))
    kept = (first.select(_key("first.doc_id", "first.text_hash"), (F.col("first.rows") > 1).alias("__repeated"))
            .unionByName(rows.where("component IS NULL").select(_key("doc_id", "text_hash"), F.lit(False).alias("__repeated"))))
    chosen = docs.withColumn(KEY, _key("doc_id", F.xxhash64("text"))).join(_sized(kept), KEY)
    return (chosen.where("NOT __repeated").unionByName(chosen.where("__repeated").dropDuplicates([KEY]))
            .select(*docs.columns))


def _key(doc_id: Column | str, text_hash: Column | str) -> Column:
    """One column that tells texts apart, also those that share an id or have none."""
    return F.struct(F.col(doc_id).alias("id"), (F.col(text_hash) if isinstance(text_hash, str) else text_hash).alias("hash")).alias(KEY)


def _sized(keys: DataFrame) -> DataFrame:
    """The table read back from files, so that Spark knows its size and sends
    it to the texts where it is small instead of moving all texts."""
    folder = f"{scratch_root(keys.sparkSession)}/keys"
    keys.write.parquet(folder)
    return keys.sparkSession.read.parquet(folder)


def _filter_for(keys: DataFrame) -> Callable[[Column], Column]:
    """A test that is true for every hash of the table and false for most
    others, so that few other texts are moved to meet it. It is a table of
    ``FILTER_BITS`` bits, whatever the number of keys."""
    bit = F.pmod(F.col(f"{KEY}.hash"), F.lit(FILTER_BITS))
    part = F.floor(bit / BITMAP_BITS).cast("int").alias("part")
    found = keys.select(part, (bit % BITMAP_BITS).alias("bit")).groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits"))
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for r in found.collect():
        start = r.part * BITMAP_BITS // 8
        bits[start:start + BITMAP_BITS // 8] = np.frombuffer(r.bits, np.uint8)
    shared = keys.sparkSession.sparkContext.broadcast(bits)

    @F.pandas_udf("boolean")
    def present(hashes: pd.Series) -> pd.Series:
        at = hashes.to_numpy() % FILTER_BITS
        return pd.Series((shared.value[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1)

    return present


def _first_text() -> Column:
    """Aggregate: id and text hash of the smallest doc_id, NULL last."""
    return F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash"))


def classified(docs: DataFrame, min_similarity: float, recall: float, tile_rows: int) -> DataFrame:
    """Every document's ``doc_id``, ``text_hash``, ``component`` (one for each
    class), ``class_id`` and ``n_links``; the last three are NULL without words."""
    checkpoint_root(docs.sparkSession)
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    signed = signatures(docs, *choose_bands(min_similarity, recall)).checkpoint()
    classes = (signed.where("class_hash IS NOT NULL").groupBy("class_hash")
               .agg(_first_text().alias("rep"), F.count(F.lit(1)).alias("copies"),
                    F.first("bands").alias("bands"))
               .select("class_hash", "rep.doc_id", "rep.text_hash", "copies", "bands").checkpoint())
    found = compared(docs, candidate_tiles(classes, tile_rows), min_similarity).checkpoint()
    linked = found.groupBy("class_hash").agg(F.sum("links").alias("links"))
    chained = connected_components(found, "class_hash", "joined").withColumnRenamed("vertex", "class_hash")
    settled = (classes.select("class_hash", "doc_id", "copies").join(linked, "class_hash", "left")
               .join(chained, "class_hash", "left").withColumn("component", F.coalesce("component", "class_hash")))
    named = settled.groupBy("component").agg(F.min("doc_id").alias("class_id"))
    by_class = settled.join(named, "component").select(
        "class_hash", "component", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return signed.select("doc_id", "text_hash", "class_hash").join(by_class, "class_hash", "left").drop("class_hash")


def candidate_groups(classes: DataFrame) -> DataFrame:
    """Group of every class that shares a band hash with another, over chains
    of shared hashes: (class_hash, candidates)."""
    banded = classes.select("class_hash", F.explode("bands").alias("band"))
    firsts = banded.groupBy("band").agg(F.min("class_hash").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    pairs = banded.join(firsts, "band").where("class_hash <> first").select("class_hash", "first")
    return connected_components(pairs, "class_hash", "first").select(
        F.col("vertex").alias("class_hash"), F.col("component").alias("candidates"))


def candidate_tiles(classes: DataFrame, tile_rows: int) -> DataFrame:
    """Deal each candidate group to parts of about ``tile_rows`` classes and
    name the parts that every class has to meet: (class_hash, doc_id,
    text_hash, copies, candidates, part, others).

    A class meets only the parts that hold a class with one of its band
    hashes. So texts of a long chain of loosely alike ones are not each
    copied to all parts of the chain.
    """
    grouped = classes.join(candidate_groups(classes), "class_hash")
    sizes = grouped.groupBy("candidates").agg(F.ceil(F.count(F.lit(1)) / tile_rows).cast("int").alias("parts"))
    dealt = (grouped.join(sizes, "candidates")
             .withColumn("part", F.pmod(F.xxhash64("class_hash"), F.col("parts")).cast("int")).checkpoint())
    banded = dealt.where("parts > 1").select("class_hash", F.explode("bands").alias("band"), "part")
    present = banded.select("band", F.col("part").alias("other")).distinct()
    met = banded.join(present, "band").groupBy("class_hash").agg(F.collect_set("other").alias("others"))
    return (dealt.join(met, "class_hash", "left")
            .withColumn("others", F.coalesce("others", F.array("part"))).drop("bands", "parts"))


def compared(docs: DataFrame, sought: DataFrame, min_similarity: float) -> DataFrame:
    """Compare the texts of each tile, a pair of parts of one candidate group.
    Returns, for every class and tile, the documents of the classes linked to
    it there and the smallest class it reaches (itself included).

    Each text is fetched once, past a filter that keeps most others where
    they are, and then dealt by tile, so that the tiles of one large group go
    to many tasks.
    """
    tile = ["candidates", "low", "high"]
    wanted = _sized(sought.select(_key("doc_id", "text_hash"), "class_hash", "copies", "candidates", "part", "others"))
    texts = (docs.where(_filter_for(wanted)("text_hash")).select(_key("doc_id", "text_hash"), "text").join(wanted, KEY).dropDuplicates([KEY])
             .withColumn("other", F.explode("others"))
             .select("candidates", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
                     "part", "class_hash", "copies", "text").repartition(*tile))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("class_hash", ignore_index=True)
        ngrams_of = NgramHasher()
        both = overlaps([ngrams_of(t) for t in rows["text"]])
        sizes = np.diag(both)
        similar = both >= min_similarity * (sizes[:, None] + sizes[None, :] - both) - 1e-9
        linked = new_links(similar, rows["part"].to_numpy(), rows["low"][0], rows["high"][0])
        return pd.DataFrame({"class_hash": rows["class_hash"], "links": linked @ rows["copies"].to_numpy(),
                             "joined": rows["class_hash"].to_numpy()[smallest_reachable(linked)]})

    return texts.groupBy(*tile).applyInPandas(compare, "class_hash long, links long, joined long")
