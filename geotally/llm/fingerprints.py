"""SimHash fingerprints of documents, and the search for fingerprints a few bits apart.

Every word votes with its weight on each of 128 bits, for or against, by the bits
of its hash; a fingerprint holds the signs. Texts that share most of their words
get fingerprints that differ in few bits.

Votes are sums in an ordinary aggregation, added up where the text is read, so
only counters are shuffled. Two 32-bit counters share a long value, which halves
the sums. Null texts count as empty; texts without words have the fingerprint of all zeros.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geotally.llm.corpus import documents, split_words, stored, text_of, unbounded

BITS = 128
LANES = 0x0000000100000001     # bits i and i + 32 of a hash, each with a counter of its own
RADIUS = 7           # half of the pairs that share four fifths of their five-word shingles lie within it


def weight(word: Column) -> Column:
    """Longer words say more: 1 for up to three characters, 4 from eleven on."""
    return F.least(F.lit(4), F.floor(F.length(word) * 2 / 7) + 1).cast("long")


def fingerprints(texts: DataFrame, text_column: str = "text") -> DataFrame:
    """The SimHash ``fp`` (a struct of two longs, ``hi`` and ``lo``) of each text, next to the other columns.

    Rows that agree in all other columns count as one text.
    """
    keys = [c for c in texts.columns if c != text_column]
    words = texts.select(*keys, F.explode_outer(split_words(F.lower(text_column))).alias("word"))
    words = words.select(*keys, F.when(F.col("word").isNotNull(), weight(F.col("word"))).otherwise(0).alias("w"),
                         F.xxhash64("word").alias("h0"), F.xxhash64("word", F.lit(1)).alias("h1"))
    sums = [F.sum(F.shiftrightunsigned(h, i).bitwiseAND(F.lit(LANES)) * F.col("w")).alias(f"{h}_{i}")
            for h in ("h0", "h1") for i in range(32)]
    votes = words.groupBy(*keys).agg(F.sum("w").alias("total"), *sums)

    def half(h: str) -> Column:
        out = F.lit(0).cast("long")
        for i in range(32):
            low, high = F.col(f"{h}_{i}").bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(f"{h}_{i}", 32)
            for count, bit in ((low, i), (high, i + 32)):
                out = out.bitwiseOR(F.when(2 * count > F.col("total"), F.lit((1 << bit) - (1 << 64 if bit == 63 else 0))).otherwise(F.lit(0)))
        return out
    return votes.select(*keys, F.struct(half("h0").alias("hi"), half("h1").alias("lo")).alias("fp"))


def as_text(fp: str) -> Column:
    return F.lower(F.concat(F.lpad(F.hex(f"{fp}.hi"), 16, "0"), F.lpad(F.hex(f"{fp}.lo"), 16, "0")))


def distance(a: str, b: str) -> Column:
    """Bits in which two fingerprints differ."""
    return (F.bit_count(F.col(f"{a}.hi").bitwiseXOR(F.col(f"{b}.hi")))
            + F.bit_count(F.col(f"{a}.lo").bitwiseXOR(F.col(f"{b}.lo"))))


def likeness(a: str, b: str) -> Column:
    return 1 - distance(a, b) / BITS


def block_tables(radius: int) -> list[tuple[int, int]]:
    """The bits that lead each table: ``(hi, lo)`` masks of two blocks out of ``radius + 2``.

    Two fingerprints that differ in ``radius`` bits at most agree in two blocks at least.
    """
    ends = [round(i * BITS / (radius + 2)) for i in range(radius + 3)]
    blocks = [(1 << end) - (1 << start) for start, end in zip(ends, ends[1:])]

    def signed(bits: int) -> int:
        return bits - (1 << 64) if bits >> 63 else bits
    return [(signed((a | b) >> 64), signed((a | b) % (1 << 64))) for a, b in combinations(blocks, 2)]


def within_radius(queries: DataFrame, fingerprints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """All pairs ``(query, found)`` of distinct fingerprints (column ``fp``) at most ``radius`` bits apart.

    Each table is led by another two blocks of the fingerprint, and those are its join
    key. A pair is kept in the first table where its keys agree only, so none comes twice.
    Neither side is broadcast: Spark would judge its size before it is repeated for every table.
    """
    masks = F.array(*[F.struct(F.lit(i).alias("table"), F.lit(hi).alias("hi"), F.lit(lo).alias("lo"))
                      for i, (hi, lo) in enumerate(block_tables(radius))])

    def tables(df: DataFrame, name: str) -> DataFrame:
        df = df.select(F.col("fp").alias(name)).where(F.col(name).isNotNull()).distinct()
        return df.select(name, F.explode(masks).alias("m")).select(name, F.xxhash64(
            "m.table", F.col(f"{name}.hi").bitwiseAND(F.col("m.hi")), F.col(f"{name}.lo").bitwiseAND(F.col("m.lo"))).alias("key"),
            F.col("m.table").alias("table"))

    def agree(m: Column) -> Column:
        return ((F.col("query.hi").bitwiseXOR(F.col("found.hi")).bitwiseAND(m["hi"]) == 0)
                & (F.col("query.lo").bitwiseXOR(F.col("found.lo")).bitwiseAND(m["lo"]) == 0))

    pairs = (tables(queries, "query").join(unbounded(tables(fingerprints, "found").drop("table")), "key")
             .where(distance("query", "found") <= radius))
    return pairs.where(F.filter(masks, agree)[0]["table"] == F.col("table")).select("query", "found")


def with_next(docs: DataFrame, parts: int | None = None) -> DataFrame:
    """Adds the id and text of the next document by ascending id, and a number for the ``row``; the first follows the last.

    The ids are cut into ranges at ids that occur. The first document of a range is
    also sent to the end of the range before, so every range finds all its
    neighbours by itself and texts are shuffled once.
    """
    parts = parts or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = [i / parts for i in range(1, parts)]
    found = docs.agg(F.min("doc_id").alias("least"), F.percentile_approx("doc_id", cuts or [0.5], 100 * parts).alias("cuts")).first()
    starts = sorted({found["least"], *(found["cuts"] or [])} - {None})
    if not starts:
        starts = [0]
    firsts = F.array(*[F.lit(s) for s in starts])

    def halve(s: Column, _: Column) -> Column:
        middle = F.floor((s["low"] + s["high"] + 1) / 2).cast("int")
        right = F.get(firsts, middle) <= F.col("doc_id")
        return F.struct(F.when(right, middle).otherwise(s["low"]).alias("low"), F.when(right, s["high"]).otherwise(
            F.greatest(s["low"], middle - 1)).alias("high"))

    search = F.aggregate(F.sequence(F.lit(0), F.lit(len(starts).bit_length())),
                         F.struct(F.lit(0).alias("low"), F.lit(len(starts) - 1).alias("high")), halve)["low"]
    before = F.when(F.get(firsts, F.col("range")) == F.col("doc_id"), F.pmod(F.col("range") - 1, F.lit(len(starts))))
    places = F.filter(F.array(F.struct(F.col("range").alias("range"), F.lit(False).alias("guest")),
                              F.struct(before.alias("range"), F.lit(True).alias("guest"))), lambda p: p["range"].isNotNull())
    # All columns come from one window, so that texts are shuffled once.
    order = Window.partitionBy("range").orderBy("guest", "doc_id", "text")
    placed = docs.withColumn("range", search).withColumn("place", F.explode(places)).select(*docs.columns, "place.range", "place.guest")
    return placed.select(
        *docs.columns, "guest", F.lead("doc_id").over(order).alias("next_id"), F.lead("text").over(order).alias("next_text"),
        (F.shiftleft(F.col("range").cast("long"), 32) + F.row_number().over(order)).alias("row")).where("not guest").drop("guest")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document and of an edited copy, whose second half is the start of the next document.

    ``n_near``: for every twentieth id, how many other documents have a fingerprint
    at most ``RADIUS`` bits away.
    """
    docs = with_next(documents(spark, tables_dir).select("doc_id", text_of().alias("text")))
    half, nothing = F.floor(F.length("text") / 2).cast("int"), F.lit(None).cast("string")
    next_text = F.coalesce("next_text", F.lit(""))
    docs = docs.select("row", "doc_id", F.xxhash64("doc_id", "text").alias("key"), F.xxhash64("next_id", next_text).alias("next_key"),
                       "next_id", "text", F.concat(F.left("text", F.length("text") - half), F.left(next_text, half)).alias("edited"))
    both = docs.select("row", "doc_id", "key", "next_id", "next_key", F.length("text").cast("long").alias("n_chars"), F.explode(F.array(
        F.struct(nothing.alias("edited_sha256"), F.col("text")),
        F.struct(F.sha2("edited", 256).alias("edited_sha256"), F.col("edited").alias("text")))).alias("x"))
    found = stored(fingerprints(both.select("row", "doc_id", "key", "next_id", "next_key", "n_chars", "x.*")), "fingerprints")
    own = found.where("edited_sha256 is null").select("doc_id", "key", "fp").distinct()

    def of(doc_id: str, key: str, name: str) -> tuple[DataFrame, Column]:
        side = own.select(F.col("doc_id").alias(f"{name}_id"), F.col("key").alias(f"{name}_key"), F.col("fp").alias(name))
        return unbounded(side), F.col(doc_id).eqNullSafe(F.col(f"{name}_id")) & (F.col(key) == F.col(f"{name}_key"))

    rows = (found.where("edited_sha256 is not null").withColumnRenamed("fp", "edited_fp")
            .join(*of("doc_id", "key", "fp")).join(*of("next_id", "next_key", "next_fp")))
    asked = F.col("doc_id") % 20 == 0
    sizes = own.groupBy("fp").agg(F.count("*").alias("n"))
    near = (within_radius(own.where(asked), own).join(unbounded(sizes), F.col("found") == F.col("fp"))
            .groupBy("query").agg(F.sum("n").alias("n_all")))
    return (rows.join(unbounded(near), asked & (F.col("fp") == F.col("query")), "left")
            .select("doc_id", "n_chars", "edited_sha256", as_text("fp").alias("fingerprint"),
                    as_text("edited_fp").alias("edited_fingerprint"), likeness("fp", "edited_fp").alias("near_edited"),
                    likeness("fp", "next_fp").alias("near_next"), (F.col("n_all") - 1).alias("n_near")))
