"""Personal data in texts: fixed patterns, and a span classifier trained by weak supervision.

Spans that match a fixed pattern and its check (``email``, ``ip``, ``card``,
``phone``) always count. Further candidates are long numbers, phone numbers without
a country code, and long mixed codes (``secret``). Four labelers vote on each one:
a pattern, a gazetteer of prefixes, the words before it, and its surroundings.
Expectation-maximisation estimates how reliable each labeler is from how votes
agree over the whole corpus, and its verdicts train a naive Bayes classifier on the
shape of the spans. Candidates that the classifier accepts are added.

Everything that touches texts is a Spark expression. Training needs one table of
counts by votes and shape. Its size is bounded by the number of their combinations
(a few thousand), so the iterations over it run on the driver.

Null texts are empty and have no spans. Positions are code points, ends exclusive.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.llm.corpus import documents, text_of

# Looking back makes a search start once per run of signs, so long runs cost linear time.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
NUMBER = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){%s}+(?![\x20-]?[0-9])"
CARD = NUMBER % "15,18"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
LONG_NUMBER = NUMBER % "12,18"
LOCAL_PHONE = r"(?<![0-9+])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9])"
CODE = r"(?<![A-Za-z0-9_/+-])[A-Za-z0-9_/+-]{20,}+"
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"

# First digits of payment cards, of telephone area codes that exist, and of access keys.
CARD_STARTS = r"^(4|5[1-5]|2[2-7]|3[47]|6011|65)"
AREA_STARTS = r"^[2-9]"
KEY_STARTS = r"^(sk-|pk-|ghp_|gho_|AKIA|xox|eyJ|AIza)"
# Words that announce a kind of personal data, and words that announce other numbers.
ANNOUNCE = {
    "card": r"(?i)\b(card|visa|credit|account|karte|konto|carte|compte|tarjeta|cuenta)\b",
    "phone": r"(?i)\b(phone|tel|call|fax|mobile?|telefon|telefono|numero)\b",
    "secret": r"(?i)\b(token|secret|key|password|passwd|bearer|auth|api)\b",
}
OTHER = r"(?i)\b(isbn|invoice|order|version|item|rechnung|facture|factura|commit|sha|md5|checksum)\b"

KINDS = ("email", "ip", "card", "phone", "secret")
SHAPE = ("size", "digits", "marks", "before")
SPAN = "array<struct<start:int,end:int,value:string>>"


def spans(text: Column, pattern: str) -> Column:
    """Start, end and text of all matches: the texts between matches give the places."""
    found, between = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)

    def add(acc: Column, x: Column) -> Column:
        start = acc["at"] + x["skip"]
        end = start + F.length(x["value"])
        return F.struct(end.alias("at"), F.concat(acc["out"], F.array(F.struct(
            start.alias("start"), end.alias("end"), x["value"].alias("value")))).alias("out"))

    pairs = F.zip_with(F.slice(between, 1, F.size(found)), found, lambda b, m: F.struct(F.length(b).alias("skip"), m.alias("value")))
    none = F.array().cast(SPAN)
    return F.when(F.regexp_like(text, F.lit(pattern)), F.aggregate(
        pairs, F.struct(F.lit(0).alias("at"), none.alias("out")), add)["out"]).otherwise(none)


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(value: Column) -> Column:
    """Whether the digits of a value pass the Luhn check."""
    d = digits(value)
    n = F.length(d)

    def add(total: Column, i: Column) -> Column:
        x = F.substring(d, i, F.lit(1)).cast("int") * (1 + (n - i) % 2)
        return total + x - F.when(x > 9, 9).otherwise(0)
    return F.aggregate(F.sequence(F.lit(1), n), F.lit(0), add) % 10 == 0


def with_base(df: DataFrame) -> DataFrame:
    """Adds the checked matches of the fixed patterns in ``text``: columns ``email, ip, card, phone``."""
    text, none = F.col("text"), F.array().cast(SPAN)
    some = F.regexp_like(text, F.lit("[0-9]"))
    df = df.withColumns({
        "email": F.when(F.contains(text, F.lit("@")), spans(text, EMAIL)).otherwise(none),
        "ip": F.when(some, spans(text, IP)).otherwise(none),
        "card": F.when(some, spans(text, CARD)).otherwise(none),
        "phone": F.when(F.contains(text, F.lit("+")), spans(text, PHONE)).otherwise(none)})
    return df.withColumns({
        "ip": F.filter("ip", lambda s: F.regexp_like(s["value"], F.lit(rf"^{BYTE}(?:\.{BYTE}){{3}}$"))),
        "card": F.filter("card", lambda s: luhn(s["value"])),
        "phone": F.filter("phone", lambda s: F.length(digits(s["value"])).between(8, 15))})


def with_candidates(df: DataFrame) -> DataFrame:
    """Adds ``candidates``: further spans with the labelers' votes (1, 0 or -1) and their shape."""
    text, none = F.col("text"), F.array().cast(SPAN)
    some = F.regexp_like(text, F.lit("[0-9]"))

    def of(kind: str, pattern: str) -> Column:
        def describe(s: Column) -> Column:
            value, left = s["value"], F.substring(text, F.greatest(F.lit(1), s["start"] - 29), F.least(F.lit(30), s["start"]))
            d = digits(value)
            sign = lambda yes, no=F.lit(False): F.when(yes, 1).when(no, -1).otherwise(0)
            like = lambda x, p: F.regexp_like(x, F.lit(p))
            pattern_vote, names = {
                "card": (sign(luhn(value)), sign(like(d, CARD_STARTS), ~like(d, CARD_STARTS))),
                "phone": (sign(F.length(d) == 10), sign(like(d, AREA_STARTS))),
                "secret": (sign(like(value, r"^([0-9a-f]{32,}|[0-9A-F]{32,})$")), sign(like(value, KEY_STARTS))),
            }[kind]
            around = F.concat(F.right(left, F.lit(1)), F.substring(text, s["end"] + 1, F.lit(1)))
            return F.struct(
                F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
                pattern_vote.alias("v0"), names.alias("v1"),
                sign(like(left, ANNOUNCE[kind]), like(left, OTHER)).alias("v2"),
                sign(~like(around, r"[\p{L}\p{N}_/]"), like(around, r"[\p{L}\p{N}_/]")).alias("v3"),
                F.least(F.lit(9), F.floor(F.length(value) / 4)).cast("int").alias("size"),
                F.round(4 * F.length(d) / F.length(value)).cast("int").alias("digits"),
                F.least(F.lit(3), F.length(F.regexp_replace(value, "[A-Za-z0-9]", ""))).cast("int").alias("marks"),
                F.when(like(F.right(left, F.lit(1)), r"[\s]"), 0).when(like(F.right(left, F.lit(1)), r"[\"'=:(]"), 1)
                .otherwise(2).alias("before"))
        found = spans(text, pattern)
        if kind == "secret":
            found = F.filter(found, lambda s: F.regexp_like(s["value"], F.lit("[0-9]")) & F.regexp_like(s["value"], F.lit("[A-Za-z]")))
        return F.transform(F.when(some, found).otherwise(none), describe)

    return df.withColumn("candidates", F.concat(of("card", LONG_NUMBER), of("phone", LOCAL_PHONE), of("secret", CODE)))


def reliabilities(counts: dict[tuple, int], steps: int = 30) -> dict[tuple, float]:
    """The chance that a candidate is personal data, by kind and votes, after expectation-maximisation.

    Votes are taken as independent given the truth. A first guess counts votes; from
    then on each labeler weighs as much as its agreement with the others earns.
    """
    chance = {key: min(0.95, max(0.05, 0.5 + 0.2 * sum(key[1:]))) for key in counts}
    for _ in range(steps):
        votes, total = defaultdict(float), defaultdict(float)
        for key, n in counts.items():
            for truth, p in ((1, chance[key]), (0, 1 - chance[key])):
                total[key[0], truth] += n * p
                for labeler, vote in enumerate(key[1:]):
                    votes[key[0], labeler, vote, truth] += n * p
        for key in counts:
            odds = math.log((total[key[0], 1] + 2) / (total[key[0], 0] + 2))
            for labeler, vote in enumerate(key[1:]):
                # A small prior keeps a vote for personal data from turning into one against it.
                yes = (votes[key[0], labeler, vote, 1] + 1 + vote / 2) / (total[key[0], 1] + 3)
                no = (votes[key[0], labeler, vote, 0] + 1 - vote / 2) / (total[key[0], 0] + 3)
                odds += max(0.0, math.log(yes / no)) if vote > 0 else min(0.0, math.log(yes / no)) if vote < 0 else 0.0
            chance[key] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
    return chance


def train(docs: DataFrame) -> dict[str, float]:
    """Log odds of the span classifier: ``kind`` for a kind, ``kind.feature.value`` for its shapes."""
    spans_found = with_candidates(docs.select(text_of().alias("text"))).select(F.inline("candidates"))
    votes = ("v0", "v1", "v2", "v3")
    table = spans_found.groupBy("kind", *votes, *SHAPE).count().collect()
    counts: dict[tuple, int] = defaultdict(int)
    for r in table:
        counts[(r["kind"], *(r[v] for v in votes))] += r["count"]
    chance = reliabilities(counts)
    sums: dict[tuple, float] = defaultdict(float)
    for r in table:
        p = chance[(r["kind"], *(r[v] for v in votes))]
        for truth, weight in ((1, p), (0, 1 - p)):
            sums[r["kind"], truth] += weight * r["count"]
            for f in SHAPE:
                sums[f"{r['kind']}.{f}.{r[f]}", truth] += weight * r["count"]
    odds = {}
    for name in {k for k, _ in sums}:
        kind = name.split(".")[0]
        own = math.log((sums[name, 1] + 1) / (sums[name, 0] + 1))
        base = math.log((sums[kind, 1] + 1) / (sums[kind, 0] + 1))
        odds[name] = own if name == kind else own - base
    return odds


def with_spans(df: DataFrame, odds: dict[str, float]) -> DataFrame:
    """Adds the base spans and ``added``, the accepted candidates that overlap no base span."""
    df = with_candidates(with_base(df))
    known = F.create_map(*[F.lit(x) for k in sorted(odds) for x in (k, odds[k])]) if odds else F.lit(None).cast("map<string,double>")

    def accept(c: Column) -> Column:
        names = [c["kind"], *[F.concat_ws(".", c["kind"], F.lit(f), c[f].cast("string")) for f in SHAPE]]
        total = F.lit(0.0)
        for n in names:
            total = total + F.coalesce(F.try_element_at(known, n), F.lit(0.0))
        apart = ~F.exists("base", lambda s: (s["start"] < c["end"]) & (c["start"] < s["end"]))
        return (total > 0) & apart

    return (df.withColumn("base", F.concat(*KINDS[:4]))
            .withColumn("added", F.when(F.size("candidates") > 0, F.filter("candidates", accept)).otherwise(F.col("candidates"))))


def listed(rows: Column) -> Column:
    return F.array_join(F.transform(rows, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def all_spans() -> tuple[Column, Column]:
    """Base spans, and all spans, as ``kind, start, end`` in the order of kinds and starts."""
    def of(spans_found, kind: str) -> Column:
        return F.transform(spans_found, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    more = lambda kind: F.filter("added", lambda s: s["kind"] == kind)
    base = F.concat(*[of(k, k) for k in KINDS[:4]])
    everything = F.concat(*[F.array_sort(F.concat(of(k, k), of(more(k), k)) if k in KINDS[:4] else of(more(k), k)) for k in KINDS])
    return base, everything


def redact(docs: DataFrame) -> DataFrame:
    """The documents with every span replaced by its kind in brackets; all other columns stay, ``n_chars`` follows the text."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    found = with_spans(docs.select(row.alias("row"), text_of().alias("text")), train(docs))
    merged = F.array_sort(F.transform(all_spans()[1], lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def cut(acc: Column, s: Column) -> Column:
        new = s["start"] >= acc["at"]
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"), F.when(new, F.concat(
            acc["out"], F.substring(F.col("text"), acc["at"] + 1, s["start"] - acc["at"]), F.lit("["), s["kind"], F.lit("]"))).otherwise(acc["out"]).alias("out"))

    done = F.aggregate("marks", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), cut,
                       lambda a: F.concat(a["out"], F.substring(F.col("text"), a["at"] + 1, F.length("text"))))
    found = found.withColumn("marks", merged).select(
        "row", F.when(F.size("marks") > 0, done).otherwise(F.col("row.text")).alias("clean"))
    columns = {"text": F.col("clean"), "n_chars": F.when(F.col("clean").isNotNull(), F.length("clean").cast("long"))}
    return found.select(*[columns.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    docs = documents(spark, tables_dir)
    found = with_spans(docs.select("doc_id", text_of().alias("text")), train(docs))
    base, everything = all_spans()
    return found.select("doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in KINDS[:4]],
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(everything).alias("spans"))
