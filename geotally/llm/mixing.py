"""Mixing sources to target weights by entropy balancing.

Each source shall contribute a target number of words. Among all document rates
between 0 and ``MOST`` that meet it, the one closest to "every document once" in
relative entropy has an exponentially tilted form,

    rate = MOST / (1 + (MOST - 1) * exp(-tilt * words / mean words of the source)),

with one tilt per source: the unknown of the convex dual. Documents enter the
dual through counts and words per source and size class only, summed in one
distributed aggregation. Every source's Newton steps then run side by side in
the tasks, kept inside a shrinking bracket so that they always converge.

Rates become whole copies class by class, from the longest documents to the
shortest; what rounding leaves over in one class is carried to the next, so a
source ends within about half a short document of its target. Which documents of
a class get the extra copy depends on a hash of their id: reruns agree.

Null texts and texts without words have size 0 and are never taken. A null
source is a source of its own. Rows with repeated or null ids count one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geotally.llm.corpus import count_words, documents, stored, text_of

WEIGHTS = (5.0, 2.0, 1.0)   # of the sources in code-point order, repeating
MOST = 3.0                  # copies of a document, and target over size of a source
CLASSES = 8                 # size classes for each doubling of the size
BLOCKS = 64                 # parts of a class that are ranked apart
STEPS = 80


def bind(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: float = MOST) -> DataFrame:
    """Target words per source (``source, source_size``): shares by weight of all words, at most ``most`` times its size.

    What a source cannot take is shared among the others by weight. With the level
    ``u`` at which the targets ``min(most * size, u * weight)`` add up to all words,
    that is one pass over the sources in the order in which they reach their limit.
    """
    ranked = sizes.withColumn("_k", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    ranked = ranked.withColumn("_w", F.get(cycle, F.col("_k") % len(weights))).withColumn("_full", most * F.col("source_size"))
    order = Window.orderBy(F.col("_full") / F.col("_w"), "_k")
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("_full").over(before), F.lit(0.0))) / F.sum("_w").over(after)
    ranked = ranked.withColumn("_level", level)
    fits = F.when(F.col("_level") <= F.col("_full") / F.col("_w"), F.col("_level"))
    return (ranked.withColumn("_level", F.max(fits).over(everything))
            .withColumn("target", F.least("_full", F.coalesce(F.col("_level") * F.col("_w"), F.col("_full"))))
            .select("source", "source_size", "target"))


def tilt(classes: Column, target: Column, mean: Column, most: float) -> Column:
    """Solves ``sum(words * rate(tilt)) = target`` over a source's size classes by bracketed Newton steps."""
    def rate(t: Column, c: Column) -> Column:
        return tilted_rate(t, c["words"] / c["n"] / mean, most)

    def step(state: Column, _: Column) -> Column:
        t = state["t"]
        sums = F.aggregate(classes, F.struct(F.lit(0.0).alias("gap"), F.lit(0.0).alias("slope")), lambda a, c: bind(
            rate(t, c), lambda r: F.struct(
                (a["gap"] + c["words"] * r).alias("gap"),
                (a["slope"] + c["words"] * c["words"] / c["n"] / mean * r * (1 - r / most)).alias("slope"))))

        def move(s: Column) -> Column:
            gap = s["gap"] - target
            low, high = F.when(gap < 0, t).otherwise(state["low"]), F.when(gap < 0, state["high"]).otherwise(t)
            newton = t - gap / F.greatest(s["slope"], F.lit(1e-300))
            return F.struct(F.when((newton > low) & (newton < high), newton).otherwise((low + high) / 2).alias("t"),
                            low.alias("low"), high.alias("high"))
        return bind(sums, move)

    start = F.struct(F.lit(0.0).alias("t"), F.lit(-1e6).alias("low"), F.lit(1e6).alias("high"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(STEPS)), start, step)["t"]


def tilted_rate(t: Column, size: Column, most: float) -> Column:
    return most / (1 + (most - 1) * F.exp(F.greatest(F.lit(-700.0), F.least(F.lit(700.0), -t * size))))


def whole_copies(classes: Column, t: Column, mean: Column, most: float) -> Column:
    """Copies for each class (longest documents first), with the rounding error carried on."""
    def add(acc: Column, c: Column) -> Column:
        size = c["words"] / c["n"]
        want = acc["carry"] + tilted_rate(acc["tilt"], size / mean, most) * c["words"]
        copies = F.greatest(F.lit(0.0), F.least(most * c["n"], F.round(want / size))).cast("long")
        return bind(F.struct(want.alias("want"), copies.alias("copies")), lambda x: F.struct(
            (x["want"] - x["copies"] * size).alias("carry"), acc["tilt"].alias("tilt"),
            F.concat(acc["out"], F.array(F.struct(c["class"].alias("class"), c["n"].alias("n"), x["copies"].alias("copies")))).alias("out")))

    empty = F.array().cast("array<struct<class:int,n:bigint,copies:bigint>>")
    return F.aggregate(classes, F.struct(F.lit(0.0).alias("carry"), t.alias("tilt"), empty.alias("out")), add)["out"]


def plan_copies(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = int(MOST), keep: tuple[str, ...] = ()) -> DataFrame:
    """How often to take each document: ``doc_id, size, source_size, target, copies``, and the columns in ``keep``."""
    size = count_words(text_of())
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in keep]).alias("kept") if keep else F.lit(None).cast("string").alias("kept"),
        F.col("doc_id"), F.col("source").cast("string").alias("source"), size.alias("size"))
    rows = (rows.withColumn("class", F.when(F.col("size") > 0, F.floor(F.log2("size") * CLASSES)).otherwise(-1).cast("int"))
            .withColumn("hash", F.xxhash64("doc_id")).withColumn("block", F.pmod("hash", F.lit(BLOCKS)).cast("int")))

    # Stored, as four steps below read it and each would count the words of all texts again.
    blocks = stored(rows.groupBy("source", "class", "block").agg(F.count("*").alias("n"), F.sum("size").alias("words")), "size-classes")
    classes = blocks.groupBy("source", "class").agg(F.sum("n").alias("n"), F.sum("words").alias("words"))
    sources = classes.groupBy("source").agg(
        F.sum("words").alias("source_size"), F.sum(F.when(F.col("class") >= 0, F.col("n"))).alias("n_docs"),
        F.sort_array(F.collect_list(F.when(F.col("class") >= 0, F.struct("class", "n", "words"))), asc=False).alias("classes"))
    targets = source_targets(sources.select("source", "source_size"), weights, float(most))
    solved = (sources.withColumnRenamed("source", "_s").drop("source_size")
              .join(targets, F.col("_s").eqNullSafe(F.col("source"))).drop("_s")
              .withColumn("mean", F.col("source_size") / F.col("n_docs"))
              .withColumn("tilt", tilt(F.col("classes"), F.col("target"), F.col("mean"), float(most)))
              .withColumn("plan", whole_copies(F.col("classes"), F.col("tilt"), F.col("mean"), float(most))))
    per_class = solved.select("source", F.inline("plan"))

    # The extra copies of a class, dealt to its blocks in proportion to their documents.
    b, p = blocks.alias("b"), per_class.alias("p")
    order = Window.partitionBy("source", "class").orderBy("block")
    upto = F.floor(F.col("extra") * F.sum("n").over(order) / F.col("all"))
    dealt = (b.join(p, F.col("b.source").eqNullSafe(F.col("p.source")) & (F.col("b.class") == F.col("p.class")))
             .select("b.source", "b.class", "b.block", "b.n", F.col("p.n").alias("all"),
                     F.floor(F.col("p.copies") / F.col("p.n")).alias("each"), (F.col("p.copies") % F.col("p.n")).alias("extra"))
             .withColumn("upto", upto)
             .withColumn("more", F.col("upto") - F.coalesce(F.lag("upto").over(order), F.lit(0)))
             .select("source", "class", "block", "each", "more"))
    d, t = dealt.alias("d"), targets.alias("t")
    ranked = rows.withColumn("rank", F.row_number().over(
        Window.partitionBy("source", "class", "block").orderBy("hash", "doc_id", "size"))).alias("r")
    joined = (ranked.join(d, F.col("r.source").eqNullSafe(F.col("d.source")) & (F.col("r.class") == F.col("d.class"))
                          & (F.col("r.block") == F.col("d.block")), "left")
              .join(t, F.col("r.source").eqNullSafe(F.col("t.source"))))
    copies = F.coalesce(F.col("each") + (F.col("rank") <= F.col("more")).cast("long"), F.lit(0)).cast("long")
    return joined.select("r.kept", "r.doc_id", "r.size", "t.source_size", "t.target", copies.alias("copies"))


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = int(MOST)) -> DataFrame:
    """The mixed corpus: every document as often as its source's target asks, with all its columns."""
    planned = plan_copies(docs, weights, most, keep=tuple(docs.columns))
    return (planned.where("copies > 0").select("kept", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
            .select("kept.*"))


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes of every document, next to its source's size and target."""
    return plan_copies(documents(spark, tables_dir)).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")
