"""The corpus operators against brute force, exact round trips and held-out rows.

All texts here are made up for the tests, personal data and licenses included.
"""

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from geotally.llm import (chunks, corpus, fingerprints, language, licenses, mixing, near_duplicates, packing, personal, quality,
                          repeated_passages)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
COMMON = "the of and to in that is was for with it on as at by from this be are or".split()


def prose(seed, n, extra=()):
    r = random.Random(seed)
    words = [*COMMON, *("".join(r.choices("abcdefghijklmnoprstuvw", k=r.randint(3, 9))) for _ in range(n)), *extra]
    return " ".join(r.choice(words) if r.random() < 0.7 else r.choice(COMMON) for _ in range(n))


def rows():
    texts = [prose(i, 120) for i in range(20)]
    near = texts[0].split()
    near[40] = "changed"
    passage = prose(99, 110)
    texts += [texts[0], " ".join(near), texts[1] + " " + passage, passage + "\n" + texts[2], None, "", " \t\n", "word", "x" * 20_000,
              "same line\nsame line\nsame line", "Und Und " * 300, "Ärger über große Straßen, naïve café " * 3, "日本語のテキスト " * 40]
    return [(i, t, "en" if i % 3 else None, (None, "b", "a", "c")[i % 4], 7) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows with columns whose names the operators use themselves."""
    df = spark.createDataFrame(rows(), SCHEMA)
    return df.withColumns({"words": F.lit("x"), "size": F.lit(1), "row": F.lit(2), "kept": F.lit(False), "class": F.lit("c"), "id": F.lit(3)})


@pytest.fixture(scope="module")
def texts():
    return {i: t or "" for i, t, *_ in rows()}


OPERATORS = {
    "quality": quality.judge, "keep good": quality.keep_good, "mix": mixing.mix, "copies": mixing.plan_copies,
    "redact": personal.redact, "repeats": repeated_passages.remove_repeats, "chunks": chunks.deduplicate,
    "repeated words": lambda d: repeated_passages.remove_repeats(d, count_words=True),
    "near": near_duplicates.near_duplicates, "keep one": near_duplicates.keep_one, "licenses": licenses.scan_licenses,
    "pack": lambda d: packing.pack(d, packing.default_tokenizer()),
    "language": lambda d: language.identify(d, *language.learn(d.select("doc_id", "text", "lang"))),
    "fingerprints": lambda d: fingerprints.fingerprints(d.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_tables_null_ids_and_repeated_rows(docs, name):
    assert OPERATORS[name](docs.limit(0)).count() == 0
    strange = docs.withColumn("doc_id", F.when(F.col("doc_id") % 5 > 0, F.col("doc_id")))
    OPERATORS[name](strange.union(strange)).write.format("noop").mode("overwrite").save()


def test_quality_counts(docs, texts):
    for r in quality.judge(docs).collect():
        words = re.findall(r"[^\x20\x09-\x0d]+", texts[r.doc_id])
        grams = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        repeated = {i + k for i in range(len(words) - 4) if grams[tuple(words[i:i + 5])] > 1 for k in range(5)}
        lines = [x for x in texts[r.doc_id].split("\n") if x.strip()]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert r.kept <= (not r.base_failed)


def test_mix_meets_targets(spark):
    made = spark.createDataFrame([(i, "w " * (1 + i * 7 % 90), "en", "abcd"[i % 4], 0) for i in range(2000)], SCHEMA)
    found = mixing.plan_copies(made, keep=("source",)).groupBy("kept.source", "target").agg(
        F.sum(F.col("copies") * F.col("size")).alias("taken"), F.max("copies").alias("most")).collect()
    assert len(found) == 4
    for r in found:
        assert abs(r.taken - r.target) < 0.01 * r.target
        assert r.most <= 3


def test_personal_data_spans(spark):
    text = "mail a.b@mail.example.com or 10.0.0.1, card 4111 1111 1111 1111, call +1 (222) 333-4444; 300.1.1.1 and 1234567812345678"
    df = personal.with_base(spark.createDataFrame([(1, text)], "doc_id long, text string"))
    r = df.select(*[F.transform(k, lambda s: s["value"]).alias(k) for k in personal.KINDS[:4]]).first()
    assert tuple(r) == (["a.b@mail.example.com"], ["10.0.0.1"], ["4111 1111 1111 1111"], ["+1 (222) 333-4444"])


def test_labelers_that_agree_decide():
    chance = personal.reliabilities({("secret", 1, 0, 1, 1): 50, ("secret", 0, 0, -1, -1): 80, ("secret", 1, 0, 0, 1): 10})
    assert chance[("secret", 1, 0, 1, 1)] > 0.9 > 0.1 > chance[("secret", 0, 0, -1, -1)]


def test_repeated_passages(docs, texts):
    data = {i: t.encode() for i, t in texts.items()}
    seen = Counter(t[p:p + 400] for t in data.values() for p in range(len(t) - 399))
    for r in repeated_passages.remove_repeats(docs).collect():
        t, gone = data[r.doc_id], set()
        for p in range(len(t) - 399):
            if seen[t[p:p + 400]] > 1:
                gone.update(range(p, p + 400))
        assert r.n_removed == len(gone)
        assert bytes(r.kept) == bytes(c for i, c in enumerate(t) if i not in gone)


def test_long_passages_of_few_bytes_are_counted_but_stay(spark, texts, tmp_path):
    over, fifty = prose(70, 51), prose(71, 50)
    assert len(over) < 390
    added = [f"{prose(72, 80)} one {over} two", "three\t" + over.replace(" ", "\r\n"), over,
             f"four {fifty} five", f"six {fifty} seven", over[:-1], over[-1] + " " + prose(73, 60)]
    every = texts | dict(enumerate(added, 100))
    spark.createDataFrame(list(every.items()), "doc_id long, text string").coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in repeated_passages.without_repeated_passages(spark, str(tmp_path)).collect()}
    assert [(found[i].n_repeated_words, found[i].n_removed) for i in range(100, 107)] == [(51, 0)] * 3 + [(0, 0)] * 4

    def covered(items, size):
        seen = Counter(t[p:p + size] for t in items.values() for p in range(len(t) - size + 1))
        return {i: len({p + k for p in range(len(t) - size + 1) if seen[t[p:p + size]] > 1 for k in range(size)}) for i, t in items.items()}

    assert {i: r.n_repeated_words for i, r in found.items()} == covered({i: tuple(t.encode().split()) for i, t in every.items()}, 51)
    assert {i: r.n_removed for i, r in found.items()} == covered({i: t.encode() for i, t in every.items()}, 400)


def test_chunks_keep_one_copy(docs):
    found = {r.doc_id: r for r in chunks.deduplicate(docs).collect()}
    assert found[0].n_removed == 0 and found[0].n_repeated > 0
    assert found[20].n_removed == found[20].n_bytes and found[20].kept_in == [0]
    assert found[5].n_repeated == 0


def linked(texts, size):
    """Shingle sets, and the smallest id that each document reaches over pairs at 0.8, by comparing all pairs."""
    def runs(t):
        w = re.findall(r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), t))
        return {tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()
    sets, home = {i: runs(t) for i, t in texts.items()}, {i: i for i in texts}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b]) if a < b else 0
            if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                old, new = max(home[a], home[b]), min(home[a], home[b])
                home = {k: new if v == old else v for k, v in home.items()}
    return sets, home


def test_short_passages_share_chunks_wherever_they_stand():
    """A passage of 51 words has a run of equal chunks of the needed length in any surroundings."""
    def pieces(text):
        data = np.frombuffer(text.encode(), np.uint8)
        ends = chunks.chunk_ends(data, np.array([0, len(data)])).tolist()
        return [text[a:b] for a, b in zip([0, *ends], ends)]
    for seed in range(400):
        r = random.Random(seed)
        passage, *around = (" ".join("".join(r.choices("abcdefghijklmnop", k=r.randint(2, 8))) for _ in range(51)) for _ in range(5))
        one, two = pieces(f"{around[0]} {passage} {around[1]}"), pieces(f"{around[2]} {passage} {around[3]}")
        assert sum(len(p) for p in one if p in two) >= chunks.LEAST


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates(docs, texts, size):
    sets, home = linked(texts, size)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(docs, size).collect()}
    assert got == {i: (len(sets[i]), home[i]) for i in texts}


def test_documents_without_an_id_are_kept(spark):
    df = spark.createDataFrame([(None, "one and the same text"), (4, "one and the same text")], "doc_id long, text string")
    assert {tuple(r)[2:] for r in near_duplicates.near_duplicates(df).collect()} == {(None, True), (4, True)}
    assert near_duplicates.keep_one(df).count() == 2


def test_partners_on_a_common_template(spark):
    """Texts on one template are 0.71 alike; each has one partner just above 0.8."""
    def words(name, n):
        return [f"{name}-{k}" for k in range(n)]
    made = {i: " ".join([*words("form", 167), *words(f"pair{i % 300}", 12), *words(f"own{i}", 22)]) for i in range(600)}
    _, home = linked(made, 2)
    assert home == {i: i % 300 for i in made}
    found = near_duplicates.near_duplicates(spark.createDataFrame(list(made.items()), "doc_id long, text string"), 2)
    assert {r.doc_id: r.component_id for r in found.collect()} == home


def test_fingerprint_search_finds_all_within_the_radius(spark):
    r = random.Random(3)
    base = [r.getrandbits(128) for _ in range(20)]
    values = {b ^ sum(1 << x for x in r.sample(range(128), k)) for b in base for k in (0, 1, 3, 5, 7, 8, 9)}
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    df = spark.createDataFrame([((signed(v >> 64), signed(v % 2**64)),) for v in values], "fp struct<hi:long,lo:long>")
    for radius in (3, 7):
        want = sum((a ^ b).bit_count() <= radius for a in values for b in values)
        assert fingerprints.within_radius(df, df, radius).count() == want


def test_fingerprints_of_edited_and_repeated_documents(spark, tmp_path):
    """Votes counted in plain Python; three rows are equal."""
    texts = [(1, "some words that Stay some words")] * 3 + [(2, "other words, of another length"), (3, None), (7, "")]
    df = spark.createDataFrame(texts, "doc_id long, text string")
    df.write.parquet(f"{tmp_path}/documents.parquet")
    hashes = {r.word: (r.a % 2**64) << 64 | r.b % 2**64 for r in df.select(F.explode(F.split(F.lower("text"), " ")).alias("word")).select(
        "word", F.xxhash64("word").alias("a"), F.xxhash64("word", F.lit(1)).alias("b")).collect()}
    weigh = lambda w: min(4, len(w) * 2 // 7 + 1)

    def signs(text):
        words = text.lower().split()
        total = sum(map(weigh, words))
        return "%032x" % sum(1 << i for i in range(128) if 2 * sum(weigh(w) for w in words if hashes[w] >> i & 1) > total)

    found = fingerprints.document_fingerprints(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in found) == [1, 1, 1, 2, 3, 7]
    assert all(r.fingerprint == signs(dict(texts)[r.doc_id] or "") for r in found)
    (two,) = [r for r in found if r.doc_id == 2]
    assert two.edited_sha256 == hashlib.sha256(b"other words, of").hexdigest()
    assert two.edited_fingerprint == signs("other words, of")


def test_packing_round_trip(docs, texts):
    from tokenizers import Tokenizer

    tokenizer, covered, lengths = Tokenizer.from_file(packing.default_tokenizer()), Counter(), Counter()
    for r in packing.pack(docs, packing.default_tokenizer()).collect():
        ids = [*tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids, 1]
        part = b"".join(i.to_bytes(4, "little") for i in ids[r.start:r.start + r.length])
        assert (zlib.crc32(part), len(ids)) == (r.ids_crc32, r.doc_tokens)
        covered[r.doc_id] += r.length
        lengths[r.sequence_id] += r.length
        assert covered[r.doc_id] <= len(ids)
    assert set(covered) == set(texts)
    assert all(n <= 2048 and n.bit_count() == 1 for n in lengths.values())


def test_differencing_balances_and_opens_windows():
    sizes = [random.Random(i).randint(1, 900) for i in range(200)]
    windows = packing.balance(sizes, 2048)
    assert sorted(i for w in windows for i in w) == list(range(200))
    assert max(sum(sizes[i] for i in w) for w in windows) <= 2048


def test_language_of_held_out_texts(spark):
    parts = {"en": ["thing", "that", "wh", "ough", "the"], "de": ["sch", "ein", "ung", "ße", "der"], "es": ["ción", "que", "ñar", "los", "ado"]}
    made = [(i, " ".join("".join(random.Random(i * 99 + k).choices(parts[lang], k=2)) for k in range(30)), lang, "s", 0)
            for i in range(150) for lang in [list(parts)[i % 3]]]
    df = spark.createDataFrame(made, SCHEMA)
    names, prototypes = language.learn(df.where("doc_id < 90").select("doc_id", "text", "lang"))
    found = language.identify(df.where("doc_id >= 90"), names, prototypes).join(df, "doc_id")
    assert found.where("lang_pred = lang").count() == 60


def test_license_notices(spark):
    text = "Some words. This work is licensed under the GNU Public License, version 3. The end."
    df = spark.createDataFrame([(1, text), (2, "The license of this work is unknown to us.")], "doc_id long, text string")
    (r,) = licenses.scan_licenses(df).collect()
    assert (r.doc_id, r.license) == (1, "GPL-3.0") and r.coverage < 1
    assert text[r.start:r.end] == "This work is licensed under the GNU Public License, version 3"


def test_license_places_after_letters_that_grow_in_lower_case():
    text = "İİİ İstanbul notes. Released under the MIT License"
    ((name, _, start, end),) = licenses.Scanner(licenses.NOTICES, licenses.license_texts()).scan(text)
    assert name == "MIT" and text[start:end].endswith("MIT License") and text[start - 1] == " "


def test_license_coverage_is_of_the_whole_text():
    scanner = licenses.Scanner(licenses.NOTICES, licenses.license_texts())
    whole = dict(licenses.license_texts()[:-len(licenses.GNU)])
    for name, text in whole.items():
        (found,) = scanner.scan(f"Some words before it. {text} And some words after it.")
        assert found[0] == name and found[1] > 0.95
    sentence = whole["MIT"][whole["MIT"].index("Permission"):].split(", including")[0]
    ((name, share, start, end),) = scanner.scan(sentence)
    assert (name, start, end) == ("MIT", 0, len(sentence)) and share < 0.3


@pytest.mark.parametrize("text, name", [
    ("This work is licensed under the GNU General Public License, version 2", "GPL-2.0"),
    ("This work is licensed under the GNU General Public License, version 7", None),
    ("This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License", "CC-BY-NC-4.0"),
    ("This work is licensed under a Creative Commons Attribution 4.0 International License", "CC-BY-4.0"),
    ("Released under the Example License", None)])
def test_sibling_licenses_are_told_apart(text, name):
    found = licenses.Scanner(licenses.NOTICES, licenses.license_texts()).scan(f"Note. {text}. The end.")
    assert [f[0] for f in found] == [name] * bool(name)


def test_pipeline_stages_keep_the_columns(spark, docs):
    kept = docs.select("doc_id", "text", "lang", "source", "n_chars")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, "")
        assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars"]


def test_next_document_wraps_around(spark):
    df = spark.createDataFrame([(i * i, f"t{i}") for i in range(40)], "doc_id long, text string")
    got = {r.doc_id: r.next_text for r in fingerprints.with_next(df, parts=7).collect()}
    assert got == {i * i: f"t{(i + 1) % 40}" for i in range(40)}


def test_filter_of_keys_loses_none_and_passes_few_others(spark):
    rows = spark.range(20_000).withColumnRenamed("id", "key")
    marked = corpus.may_be_among(rows, rows.where("key % 4 = 0"), "key").collect()
    assert len(marked) == 20_000 and all(r.maybe for r in marked if r.key % 4 == 0)
    assert sum(r.maybe for r in marked) < 5_050


def test_fingerprint_tables_never_pass_through_the_driver(spark, tmp_path):
    spark.createDataFrame([(i, f"text number {i}") for i in range(41)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = fingerprints.document_fingerprints(spark, str(tmp_path))
    assert sorted(r.doc_id for r in found.collect() if r.n_near is not None) == [0, 20, 40]
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
