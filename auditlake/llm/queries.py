"""The operators of this package applied to the tables of a folder, each
kept as ``<base_dir>/<table>.parquet``. Every job is a function of
(spark, base_dir) that reads its whole table and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from auditlake.llm.bitsliced_search import top_scores
from auditlake.llm.chat_views import perspectives
from auditlake.llm.conversation_trie import prefix_nodes, turn_lists, with_shared_openings
from auditlake.llm.language import fit_language_model, language_of
from auditlake.llm.lexical_search import top_documents
from auditlake.llm.main_text import main_text
from auditlake.llm.mixing import mixed
from auditlake.llm.ngram_join import similar_documents
from auditlake.llm.packing import packed
from auditlake.llm.sentence_pieces import encoded
from auditlake.llm.toxicity import fit_toxicity_model, with_toxicity
from auditlake.llm.url_filter import judged_urls
from auditlake.llm.vector_links import vector_duplicates
from auditlake.sources import raw_table

# Hosts and path starts that are allowed or blocked outright.
URL_RULES = {
    "org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block",
}


def _held_out(parts: int, remainder: int) -> F.Column:
    """Whether the checksum of a document's id leaves ``remainder`` when
    divided by ``parts``; false for a NULL id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == remainder, F.lit(False))


def page_main_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page, with its length in code points."""
    pages = raw_table(spark, base_dir, "pages").select("page_id", "url", main_text("html").alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the labelled
    documents that are not held out."""
    docs = raw_table(spark, base_dir, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", _held_out(3, 1))
    model = fit_language_model(docs.where("NOT held_out AND doc_id IS NOT NULL"))
    return docs.select("doc_id", "held_out", language_of(model, "text").alias("found")).select(
        "doc_id", "held_out", "found.lang_pred", "found.score")


def document_similarity_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class of near copies and number of links of every document."""
    return similar_documents(raw_table(spark, base_dir, "documents"))


def page_url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each page is to be crawled, by rules for its URL or by the
    labels of its path template."""
    return judged_urls(raw_table(spark, base_dir, "pages").select("page_id", "url"), URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "template")


def document_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words the mixture of all sources takes from every document."""
    docs = raw_table(spark, base_dir, "documents").select("doc_id", "text", "source")
    return mixed(docs, preference=F.lit(1.0) + F.log1p(F.length(F.coalesce("text", F.lit(""))))).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels that are not
    held out."""
    docs = raw_table(spark, base_dir, "documents").select("doc_id", "text").withColumn("held_out", _held_out(5, 0))
    labels = raw_table(spark, base_dir, "labels").select("doc_id", "toxic")
    model = fit_toxicity_model(docs.where("NOT held_out"), labels=labels)
    return with_toxicity(docs, model).select(
        "doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def embedding_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links, component and whether to keep each embedding."""
    return vector_duplicates(raw_table(spark, base_dir, "embeddings"))


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 best inner products for every embedding whose id is divisible by 20."""
    return top_scores(raw_table(spark, base_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def conversation_perspectives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every conversation as chat training text from each speaker's side."""
    return perspectives(raw_table(spark, base_dir, "conversations"))


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents as tokens in sequences of at most 2048, by the byte-level
    vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return packed(raw_table(spark, base_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def benchmark_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best by its words."""
    return top_documents(raw_table(spark, base_dir, "documents"), raw_table(spark, base_dir, "benchmark"))


def document_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number and digest of every document's ids, and digest of the text they
    decode to, by the merge-type vocabulary in the folder that
    ``TOKENIZER_DIR`` names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    found = raw_table(spark, base_dir, "documents").select("doc_id", encoded("text", model).alias("found"))
    ids = F.col("found.ids")
    return found.select(
        "doc_id", F.size(ids).cast("long").alias("n_tokens"),
        F.sha2(F.array_join(ids.cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("found.decoded", 256).alias("decoded_sha256"), "found.corrected")


def conversation_prefixes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shared openings of the conversations, after giving each hundred of
    them common first turns."""
    lists = turn_lists(raw_table(spark, base_dir, "conversations"))
    return prefix_nodes(with_shared_openings(lists))
