"""URL filter by a tree of path templates per host.

Segments of a path that are frequent at their place on a host stay as they
are, all others become wildcards; the templates of a host form a tree. URLs
that fall under a given rule are labelled by it. Sibling templates whose
labels do not differ statistically are judged together, and a template is
rejected when the smoothed share of blocked labels in it is high. Everything
is built from column functions and aggregates of counts.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, functions as F

ALLOW, BLOCK = "allow", "block"

# A segment is fixed when it holds this share of its host's URLs of that
# depth or more, and at least this many of them.
FIXED_SHARE = 0.02
FIXED_COUNT = 5

# Sibling templates differ when their blocked shares lie more than this many
# standard errors from the share of their parent.
DIFFERENCE = 3.0

# Allowed labels added to every template, and the blocked share that rejects.
PRIOR_ALLOWED = 5.0
REJECTED_SHARE = 0.8

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``, with
    A-Z in lower case; empty without ``://``."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """Text from the end of the host up to ``?`` or ``#``; empty without ``://``."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.locate("://", url)
    return F.when(at > 0, F.substr(url, at + 3)).otherwise(F.lit(""))


def matching_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest rule that fits, else NULL. A rule is a host and the start
    of a path (``example.org/es/``); it fits the host and its subdomains."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, slash, start = rule.partition("/")
        fits.append(F.when(((host == name) | host.endswith("." + name)) & path.startswith(slash + start), F.lit(rule)))
    return F.coalesce(*fits) if fits else F.lit(None).cast("string")


def judged_urls(urls: DataFrame, rules: Mapping[str, str], url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``template`` and ``verdict`` to each row.

    ``rules`` maps rules to ``allow`` or ``block``. A URL under a rule gets
    the rule's verdict, any other that of its template: ``block`` when the
    template is rejected, else ``allow``. A NULL URL and one without ``://``
    have an empty host and path and are allowed. Columns of ``urls`` with
    the added names are replaced.
    """
    verdicts = F.create_map(*[F.lit(x) for item in rules.items() for x in item]) if rules else F.create_map().cast("map<string,string>")
    parsed = (urls.drop("host", "path", "rule", "template", "verdict")
              .withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
              .withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules)))
    fixed = fixed_segments(parsed)
    placed = (parsed.join(fixed, "host", "left")
              .withColumn("template", path_template(F.col("path"), F.coalesce("__fixed", F.array().cast("array<string>"))))
              .drop("__fixed"))
    rejected = rejected_templates(placed, verdicts).withColumn("__rejected", F.lit(True))
    return (placed.join(rejected, ["host", "template"], "left")
            .withColumn("verdict", F.coalesce(verdicts[F.col("rule")],
                                              F.when(F.col("__rejected"), F.lit(BLOCK)).otherwise(F.lit(ALLOW))))
            .select(*[c for c in urls.columns if c not in ("host", "path", "rule", "template", "verdict")],
                    "host", "path", "rule", "template", "verdict"))


def _segments(path: Column) -> Column:
    return F.split(F.regexp_replace(path, "^/", ""), "/")


def fixed_segments(parsed: DataFrame) -> DataFrame:
    """Per host, the frequent segments as ``place:segment``. Their number is
    bounded by the least share for every place in a path."""
    counts = (parsed.select("host", F.posexplode(_segments(F.col("path"))).alias("place", "segment"))
              .groupBy("host", "place", "segment").agg(F.count(F.lit(1)).alias("n")))
    totals = counts.groupBy("host", "place").agg(F.sum("n").alias("total"))
    return (counts.where(F.col("n") >= FIXED_COUNT).join(totals, ["host", "place"])
            .where(F.col("n") >= FIXED_SHARE * F.col("total"))
            .groupBy("host").agg(F.collect_set(F.concat_ws(":", "place", "segment")).alias("__fixed")))


def path_template(path: Column, fixed: Column) -> Column:
    """The path with every segment that is not fixed turned into ``*``; a file
    extension stays."""
    def kept(segment: Column, place: Column) -> Column:
        return (F.when(F.array_contains(fixed, F.concat_ws(":", place.cast("string"), segment)) | (segment == ""), segment)
                .otherwise(F.concat(F.lit("*"), F.regexp_extract(segment, r"\.[A-Za-z]{1,5}$", 0))))
    return F.concat(F.lit("/"), F.array_join(F.transform(_segments(path), kept), "/"))


def rejected_templates(placed: DataFrame, verdicts: Column) -> DataFrame:
    """Templates (host, template) whose smoothed blocked share is high.

    Labels are counted per template. A template whose blocked share does not
    differ from that of all labelled siblings under the same parent is judged
    by the siblings' labels together, else by its own. A template without
    labels is never rejected.
    """
    labelled = (placed.where(F.col("rule").isNotNull()).groupBy("host", "template")
                .agg(F.count(F.lit(1)).alias("n"), F.count_if(verdicts[F.col("rule")] == BLOCK).alias("blocked"))
                .withColumn("parent", F.regexp_replace("template", r"[^/]*/?$", "")))
    siblings = labelled.groupBy("host", "parent").agg(F.sum("n").alias("all_n"), F.sum("blocked").alias("all_blocked"))
    share = F.col("all_blocked") / F.col("all_n")
    error = F.sqrt(F.greatest(share * (1 - share), F.lit(0.01)) / F.col("n"))
    alike = F.abs(F.col("blocked") / F.col("n") - share) <= DIFFERENCE * error
    purity = F.when(alike, F.col("all_blocked") / (F.col("all_n") + PRIOR_ALLOWED)).otherwise(
        F.col("blocked") / (F.col("n") + PRIOR_ALLOWED))
    return labelled.join(siblings, ["host", "parent"]).where(purity >= REJECTED_SHARE).select("host", "template")
