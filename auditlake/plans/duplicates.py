"""Near-duplicate findings within an audit, and clusters of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from auditlake.operators.components import connected_components
from auditlake.operators.similarity import finding_text, similar_pairs, similar_texts

LINK_SIMILARITY = 0.8


def near_duplicate_findings(latest: DataFrame, min_similarity: float = LINK_SIMILARITY) -> DataFrame:
    """Pairs of findings of one audit whose texts are nearly the same, with
    their exact Jaccard similarity."""
    pairs = similar_pairs(latest, "finding_id", "audit_id", finding_text(), min_similarity)
    return pairs.select(F.col("a").alias("finding_a"), F.col("b").alias("finding_b"), "similarity")


def duplicate_finding_clusters(latest: DataFrame, min_similarity: float = LINK_SIMILARITY) -> DataFrame:
    """Findings in clusters of two or more near duplicates, linked directly
    or through chains; a cluster is named by its smallest finding id.
    Findings with the same words are linked to one of them, not to each other."""
    members, links = similar_texts(latest, "finding_id", "audit_id", finding_text(), min_similarity)
    copies = members.where("id <> same").select(F.col("same").alias("a"), F.col("id").alias("b"))
    comps = connected_components(links.select("a", "b").unionByName(copies))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).cast("long").alias("cluster_size"))
    return (comps.join(sizes, "component")
            .select(F.col("vertex").alias("finding_id"), F.col("component").alias("cluster_id"),
                    "cluster_size"))
