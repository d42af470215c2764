"""Quality rules: a table of thresholds compiled into one projection.

Every metric is a built-in Spark expression over one row, so a scan, a
projection and nothing else judge a document: no shuffle and no user function.

Null texts and texts without words have zero in every count and are rejected by
the length rule. Columns of the input other than its id and text are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.llm.corpus import SPACE, documents, split_words, text_of

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "a", "in", "that", "is", "was", "for", "with", "as", "on", "be", "by", "it", "this", "are",
    "der", "die", "das", "und", "den", "von", "zu", "mit", "sich", "des", "ist", "ein", "eine", "auf", "im", "dem",
    "le", "la", "les", "de", "et", "du", "un", "une", "que", "qui", "dans", "est", "pour", "par", "sur", "au",
    "el", "los", "las", "en", "y", "se", "del", "con", "para", "su", "no", "es", "por", "una",
)
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5


@dataclass(frozen=True)
class Rule:
    """Keeps documents whose metric lies between two bounds (either may be open).

    ``over`` restricts the rule to documents with at least so many words: ratios of
    a few words say little.
    """

    metric: str
    least: float | None = None
    most: float | None = None
    over: int = 0


RULES = (
    Rule("word_length", least=2.0, most=25.0, over=20),
    Rule("symbols_per_word", most=0.2),
    Rule("stop_word_share", least=0.02, over=50),
    Rule("duplicate_line_share", most=0.5, over=20),
)


def compile_rules(rules: tuple[Rule, ...]) -> Column:
    """One boolean expression over the metric columns: true when every rule holds."""
    def holds(rule: Rule) -> Column:
        value, ok = F.col(rule.metric), F.lit(True)
        if rule.least is not None:
            ok = ok & (value >= rule.least)
        if rule.most is not None:
            ok = ok & (value <= rule.most)
        return ok | (F.col("n_words") < rule.over)
    return reduce(lambda a, b: a & b, map(holds, rules), F.lit(True))


def repeated_window_words(df: DataFrame) -> DataFrame:
    """Adds ``n_repeat_words``: words inside any five-word window that the text holds twice or more.

    Windows are compared by a 64-bit hash. Only texts in which a hash repeats are
    sorted to find the places, so ordinary texts cost one pass.
    """
    n = F.size("words")
    hashes = F.when(n >= WINDOW, F.transform(
        F.sequence(F.lit(0), n - WINDOW),
        lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(WINDOW)])))
    df = df.withColumn("_hashes", hashes)
    repeats = F.size(F.array_distinct("_hashes")) < F.size("_hashes")
    df = df.withColumn("_sorted", F.when(repeats, F.sort_array(
        F.transform("_hashes", lambda h, i: F.struct(h.alias("h"), i.alias("at"))))))
    twice = F.filter("_sorted", lambda x, i: (x["h"] == F.get("_sorted", i - 1)["h"])
                     | F.coalesce(x["h"] == F.get("_sorted", i + 1)["h"], F.lit(False)))
    df = df.withColumn("_places", F.sort_array(F.transform(twice, lambda x: x["at"])))
    covered = F.aggregate(
        F.col("_places"), F.struct(F.lit(0).alias("words"), F.lit(-WINDOW).alias("last")),
        lambda acc, at: F.struct((acc["words"] + F.least(F.lit(WINDOW), at - acc["last"])).alias("words"), at.alias("last")))
    return (df.withColumn("n_repeat_words", F.coalesce(covered["words"], F.lit(0)).cast("long"))
            .drop("_hashes", "_sorted", "_places"))


def measure(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The counts and ratios of every document, one row each."""
    df = docs.select(F.col(id_column).alias("doc_id"), text_of(text_column).alias("text"))
    df = df.withColumn("words", split_words(F.col("text")))
    df = repeated_window_words(df)
    lines = F.filter(F.split("text", "\n"), lambda line: F.length(F.trim(F.translate(line, "\t\x0b\x0c\r", "    "))) > 0)
    stop = F.size(F.filter("words", lambda w: F.lower(w).isin(*STOP_WORDS)))
    df = df.select(
        "doc_id", "n_repeat_words",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        lines.alias("_lines"), stop.alias("_stop"))
    some = F.greatest(F.col("n_words"), F.lit(1))
    return df.select(
        "doc_id", "n_words", "word_chars", "n_symbols",
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
        (F.col("word_chars") / some).alias("word_length"),
        (F.col("n_symbols") / some).alias("symbols_per_word"),
        (F.col("_stop") / some).alias("stop_word_share"),
        ((F.size("_lines") - F.size(F.array_distinct("_lines"))) / F.greatest(F.size("_lines"), F.lit(1)))
        .alias("duplicate_line_share"))


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Counts, ratios and verdict of every document.

    ``base_failed``: fewer than ten words, or over a fifth of the words inside
    repeated windows. ``kept``: neither that nor against any of ``rules``.
    """
    base = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (measure(docs, id_column, text_column)
            .withColumn("base_failed", base)
            .withColumn("kept", ~F.col("base_failed") & compile_rules(rules)))


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents that pass, with all their columns, in one scan without a join.

    The filter also reads a row number. Spark does not move such a filter below the
    projection, where it would compute the words again for each use.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    carried = docs.select(row.alias("row"), text_of().alias("text"))
    judged = judge(carried, rules, id_column="row").select("doc_id", "kept", F.monotonically_increasing_id().alias("number"))
    return judged.where("kept and number >= 0").select("doc_id.*")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return judge(documents(spark, tables_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "word_length", "symbols_per_word", "stop_word_share", "duplicate_line_share")
