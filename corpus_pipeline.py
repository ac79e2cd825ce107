"""From raw documents to packed training sequences.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame that is
written as Parquet and read again as the next stage's documents; all but the
last return the columns of the documents table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from auditlake.llm.language import UNDETERMINED, fit_language_model, language_of
from auditlake.llm.mixing import mixed
from auditlake.llm.ngram_join import one_of_each_class
from auditlake.llm.packing import packed
from auditlake.llm.toxicity import fit_toxicity_model, with_toxicity
from auditlake.sources import raw_table, scratch_root


# Least average familiarity of a document's words in its predicted language.
LEAST_FAMILIAR = 0.7


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those in none of the languages that
    the labelled documents teach. Where they teach none, all documents stay.
    ``lang`` stays as delivered."""
    model = fit_language_model(docs)
    if not model.languages:
        return docs
    found = docs.withColumn("__found", language_of(model, "text"))
    return found.where((F.col("__found.lang_pred") != UNDETERMINED) & (F.col("__found.familiar") >= LEAST_FAMILIAR)).drop("__found")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not, learned from the
    labels of the given folder."""
    labels = raw_table(spark, sf_dir, "labels").select("doc_id", "toxic")
    model = fit_toxicity_model(docs, labels=labels)
    return with_toxicity(docs, model, score="__toxicity").where("__toxicity < 0.5").select(*docs.columns)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near copies."""
    return one_of_each_class(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights."""
    copies = F.sequence(F.lit(1), F.col("copies"))
    return (mixed(docs).where("copies > 0").withColumn("__copy", F.explode(copies)).select(*docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences, by the byte-level
    vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return packed(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near copies", keep_one_of_each_class),
    ("mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each written under the
    session's checkpoint folder and read again."""
    folder = scratch_root(spark)
    docs = raw_table(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
