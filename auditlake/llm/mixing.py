"""Mix sources to target weights by Pareto order sampling.

Every source gets a number of words to give. What exceeds its own size is
met by whole copies of all its documents; the rest by documents in the order
of random odds divided by preference odds, until the words are reached. The
order does not depend on the targets, so a few aggregates over ranges of the
order find each source's cut, and each document then decides for itself.
Only column functions are used.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from auditlake.sources.lake import checkpoint_root, scratch_root

WORD = r"[^\x20\x09-\x0D]+"

# Words taken from a source at most, as a multiple of its size.
MOST_REPEATS = 3

# A cut leaves words missing where the next document is too long. Each further
# cut passes over the documents that are longer than the missing words.
FURTHER_CUTS = 3

# Source weights in the order of their names, repeated.
WEIGHTS = (1, 2, 3)


def text_size(text: str | Column) -> Column:
    """Words of a text between ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Add ``target`` to a table of ``source`` and ``source_size``.

    Sources in code point order, NULL last, weigh 1, 2, 3 and again. They
    share the sum of all sizes by weight, at most ``most_repeats`` times
    their own size; the excess is shared out again until none is above. In
    the order of size per weight, the sources that reach their limit come
    first, so running sums give the final share directly. The windows hold
    one row per source.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(w) for w in WEIGHTS]), F.pmod(F.row_number().over(by_name) - 1, F.lit(len(WEIGHTS))) + 1)
    limit = most_repeats * F.col("source_size").cast("double")
    by_need = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = by_need.rowsBetween(Window.unboundedPreceding, -1), by_need.rowsBetween(0, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))) / F.sum("weight").over(after)
    shared = sizes.withColumn("weight", weight).withColumn("level", level)
    full = F.col("level") * F.col("weight") >= limit
    free = F.min(F.when(~full, F.struct(limit / F.col("weight"), F.col("level")))).over(everything)["level"]
    return shared.withColumn("target", F.when(full, limit).otherwise(free * F.col("weight"))).drop("weight", "level")


def mixed(docs: DataFrame, preference: Column | None = None, seed: int = 5) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies`` to ``docs``
    (``doc_id``, ``text``, ``source``).

    A document is taken ``copies`` times. ``preference`` holds odds above 0
    that raise a document's chance among those of its source; the default
    prefers none. Where the document after the cut is too long, the order may
    be followed further for documents that fit into the missing words; last, the one document closest in size to what is still missing is added
    when that brings the source nearer to its target. The random numbers come from the id and text, so reruns agree;
    exact repeated rows share one number and are taken together. A source of
    NULL is a source like any other, a NULL or blank text has size 0 and is
    taken as often as its whole source at least.
    """
    checkpoint_root(docs.sparkSession)
    added = ["size", "source_size", "target", "copies"]
    kept = docs.drop(*added)
    place = _place(preference, seed)
    measured = kept.select("source", text_size("text").alias("size"), place.alias("place")).checkpoint()
    # Read back from files, the table of sources has a known size, by which
    # Spark decides whether it can be sent to all tasks.
    folder = f"{scratch_root(docs.sparkSession)}/sources"
    source_cuts(measured).write.parquet(folder)
    cuts = docs.sparkSession.read.parquet(folder)
    out = (kept.withColumns({"size": text_size("text"), "__place": place})
           .join(cuts.withColumnRenamed("source", "__source"), F.col("source").eqNullSafe(F.col("__source")), "left"))
    chosen = _within(F.col("__cuts"), F.col("__place"), F.col("size")) | (F.col("__place") == F.col("__extra"))
    return (out.withColumn("copies", (F.col("__whole") + F.coalesce(chosen, F.lit(False)).cast("int")).cast("int"))
            .select(*kept.columns, *added))


def _place(preference: Column | None, seed: int) -> Column:
    """Place in the Pareto order, in (0, 1): r / (1 + r) for the ratio r of
    random odds to preference odds."""
    u = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) + F.lit(0.5)) / F.lit(float(2**53))
    odds = u / (1 - u) / (F.lit(1.0) if preference is None else preference)
    return odds / (1 + odds)


def _within(cuts: Column, place: Column, size: Column) -> Column:
    """Whether a document lies before a cut that is open to its size."""
    return F.exists(cuts, lambda c: (place <= c["place"]) & (size <= c["most"]))


def source_cuts(measured: DataFrame) -> DataFrame:
    """Per source: size, target, whole copies of everything, the cuts (last
    place taken, for documents of at most so many words) and the place of the
    one document added after them. Of the first cut and those after it, as
    many are used as bring the source nearest to its target."""
    ranges = max(16, round(measured.count() ** 0.5))
    binned = measured.withColumn("bin", F.floor(F.col("place") * ranges))
    sizes = binned.groupBy("source").agg(F.sum("size").alias("source_size"))
    # What is left to take after whole copies of the source.
    wanted = (source_targets(sizes)
              .withColumn("__whole", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("int"))
              .withColumn("rest", F.col("target") - F.col("__whole") * F.col("source_size"))
              .withColumnRenamed("source", "s").checkpoint())
    no_cut = F.array().cast("array<struct<place:double,most:double>>")
    state = wanted.select("s", "rest", F.lit(float("inf")).alias("most"), no_cut.alias("__cuts"))
    states = []
    for k in range(1 + FURTHER_CUTS):
        state = _next_cut(binned, state, ranges).checkpoint()
        states.append(state.withColumn("k", F.lit(k)))
    tried = reduce(DataFrame.unionByName, states)
    off = F.abs(F.col("rest") - F.col("size"))
    extra = (binned.join(tried, F.col("source").eqNullSafe(F.col("s")))
             .where(~_within(F.col("__cuts"), F.col("place"), F.col("size")) & (off < F.col("rest")))
             .groupBy(F.col("s").alias("e"), F.col("k").alias("l")).agg(F.min(F.struct(off.alias("off"), "place")).alias("extra")))
    found = (tried.join(extra, F.col("s").eqNullSafe(F.col("e")) & (F.col("k") == F.col("l")), "left").groupBy("s")
             .agg(F.min_by(F.struct("__cuts", F.col("extra.place").alias("__extra")),
                           F.struct(F.coalesce("extra.off", "rest"), "k")).alias("best")).select("s", "best.*"))
    return (wanted.withColumnRenamed("s", "source").join(found, F.col("source").eqNullSafe(F.col("s")), "left")
            .select("source", "source_size", "target", "__whole", "__cuts", "__extra"))


def _next_cut(binned: DataFrame, state: DataFrame, ranges: int) -> DataFrame:
    """Follow each source's order past its earlier cuts, over documents of at
    most ``most`` words, until the next one exceeds ``rest``.

    The order is cut into about as many ranges as the square root of the
    number of documents. Their sums give the range that holds the cut, and
    only the documents in it are put in order, so neither a source's ranges
    nor the documents of one range become many.
    """
    open_to = (binned.join(state, F.col("source").eqNullSafe(F.col("s")))
               .where((F.col("size") <= F.col("most")) & ~_within(F.col("__cuts"), F.col("place"), F.col("size")))
               .select("s", "bin", "place", "size"))
    sums = open_to.groupBy("s", "bin").agg(F.sum("size").alias("words"))
    before = F.col("upto") - F.col("words")
    reached = (sums.withColumn("upto", F.sum("words").over(Window.partitionBy("s").orderBy("bin")))
               .join(state.select(F.col("s").alias("t"), "rest"), F.col("s").eqNullSafe(F.col("t"))).where(before <= F.col("rest"))
               .groupBy("t").agg(F.max(F.struct("bin", before.alias("before"), "rest")).alias("at")).select("t", "at.*"))
    taken = F.col("before") + F.sum("size").over(Window.partitionBy("t").orderBy("place"))
    last = (open_to.join(reached.withColumnRenamed("bin", "cut_bin"), F.col("s").eqNullSafe(F.col("t")) & (F.col("bin") == F.col("cut_bin")))
            .withColumn("taken", taken)
            .groupBy("t").agg(F.max(F.when(F.col("taken") <= F.col("rest"), F.struct("place", "taken"))).alias("cut"),
                              F.first("before").alias("before"), F.first("cut_bin").alias("cut_bin"))
            .select("t", F.coalesce("cut.place", F.col("cut_bin") / ranges).alias("place"),
                    F.coalesce("cut.taken", "before").alias("taken")))
    rest = F.col("rest") - F.coalesce("taken", F.lit(0))
    cut = F.when(F.col("place").isNotNull(), F.array(F.struct("place", "most")))
    return (state.join(last, F.col("s").eqNullSafe(F.col("t")), "left")
            .select("s", rest.alias("rest"), rest.alias("most"),
                    F.concat("__cuts", F.coalesce(cut, F.array().cast("array<struct<place:double,most:double>>"))).alias("__cuts")))
