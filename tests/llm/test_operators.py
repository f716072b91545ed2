"""Each operator against a direct computation on small, odd rows, and on an empty table."""

import hashlib
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spark_insights.llm import (decontamination, language_id, line_dedup, near_duplicates, packing, quality_rules,
                                sharding, substring_dedup, suffix_dedup, token_counts, tokens)
from spark_insights.session import job_dir


def rows_of(df, *columns):
    """Results with the text of their row, in a fixed order."""
    found = df.select(F.col("row.doc_id"), F.col("row.text"), *columns).collect()
    return sorted((tuple(r) for r in found), key=repr)


def covered(items, size):
    """For each sequence, which places lie in a window of ``size`` that starts twice or more."""
    windows = Counter(tuple(x[i:i + size]) for x in items for i in range(len(x) - size + 1))
    marks = []
    for x in items:
        mark = np.zeros(len(x), bool)
        for i in range(len(x) - size + 1):
            if windows[tuple(x[i:i + size])] > 1:
                mark[i:i + size] = True
        marks.append(mark)
    return marks


def test_lines(odd_docs):
    docs = [(r.doc_id, r.text) for r in odd_docs.collect()]
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").replace("L", "l")
    holders = defaultdict(set)
    for i, text in docs:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 40:
                holders[key(line)].add(i)
    expected = []
    for i, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders[key(x)]) < 5 or i == max(holders[key(x)], key=lambda v: (v is not None, v or 0))]
        expected.append((i, text, "\n".join(kept), len(lines), len(lines) - len(kept)))
    assert rows_of(line_dedup.dedup_lines(odd_docs), "kept_text", "n_lines", "n_dropped") == sorted(expected, key=repr)


def test_passages(odd_docs):
    docs = [(r.doc_id, r.text) for r in odd_docs.collect()]
    words = [(t or "").encode().split() for _, t in docs]
    expected = [(*d, b" ".join(w for w, gone in zip(ws, mark) if not gone).decode(), len(ws), int(mark.sum()))
                for d, ws, mark in zip(docs, words, covered(words, 35))]
    assert rows_of(substring_dedup.drop_repeated_passages(odd_docs), "kept_text", "n_words", "n_removed") == sorted(expected, key=repr)


def test_byte_strings(odd_docs):
    docs = [(r.doc_id, r.text) for r in odd_docs.collect()]
    data = [(t or "").encode() for _, t in docs]
    digest = lambda x: hashlib.sha256(x).hexdigest()
    expected = [(*d, len(x), digest(np.frombuffer(x, np.uint8)[~mark].tobytes())) for d, x, mark in zip(docs, data, covered(data, 200))]
    found = suffix_dedup.drop_repeated_bytes(odd_docs)
    assert rows_of(found, "n_bytes", F.sha2("kept", 256)) == sorted(expected, key=repr)


def test_maximal_repeats_cover_all_repeated_windows():
    pick = random.Random(1)
    for _ in range(100):
        strings = [bytes(pick.choice(b"ab") for _ in range(pick.randint(0, 30))) for _ in range(4)]
        marks = [np.zeros(len(s), bool) for s in strings]
        for length, places in suffix_dedup.maximal_repeats(strings, 5):
            assert length >= 5 and len({strings[s][o:o + length] for s, o in places}) == 1
            for s, o in places:
                marks[s][o:o + length] = True
        assert all((a == b).all() for a, b in zip(marks, covered(strings, 5)))


def test_token_counts_use_the_cache(odd_docs, tokenizer_dir, tmp_path):
    vocabulary = tokens.read_tokenizer(tokenizer_dir, "byte_bpe_50k.json")
    library, cache = Tokenizer.from_str(vocabulary), f"{tmp_path}/cache"
    expected = sorted(((r.doc_id, r.text, len((r.text or "").encode()), len(library.encode(r.text or "", add_special_tokens=False).ids))
                       for r in odd_docs.collect()), key=repr)
    for _ in range(2):
        assert rows_of(token_counts.count_tokens(odd_docs, vocabulary, cache), "n_bytes", "n_tokens") == expected
        assert odd_docs.sparkSession.read.parquet(cache).count() == odd_docs.fillna("", ["text"]).select("text").distinct().count()


def test_packing_round_trip(odd_docs, tokenizer_dir):
    vocabulary = tokens.read_tokenizer(tokenizer_dir, "word_bpe_49k.json")
    library = Tokenizer.from_str(vocabulary)
    pieces = packing.place_pieces(packing.cut_pieces(odd_docs, vocabulary)).toPandas()
    expected = Counter()
    for r in odd_docs.collect():
        ids = [*library.encode(r.text or "", add_special_tokens=False).ids, 0]
        expected.update((i // 2048, i, tuple(ids[i:i + 2048])) for i in range(0, len(ids), 2048))
    assert Counter((r.piece, r.start, tuple(np.frombuffer(r.ids, "<u4"))) for r in pieces.itertuples()) == expected
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert (sequence["offset"] == sequence["length"].cumsum() - sequence["length"]).all() and sequence["length"].sum() <= 2048


def test_packing_is_close_to_the_bound():
    pick = np.random.default_rng(2)
    counts = Counter(pick.integers(1, 400, 5000).tolist())
    slots = packing.plan_packing(counts, 512)
    used = {s for slot in slots for s in range(slot.first_sequence, slot.first_sequence + slot.sequences)}
    assert sum((Counter({s.length: s.each * s.sequences}) for s in slots), Counter()) == counts
    assert len(used) <= 1.01 * sum(k * n for k, n in counts.items()) / 512 + 1


def test_similar_documents(odd_docs):
    docs = odd_docs.collect()
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for w in ((r.text or "").encode().split() for r in docs)]
    links = [sum(j != i and len(a & b) >= 0.8 * len(a | b) > 0 for j, b in enumerate(sets)) for i, a in enumerate(sets)]
    found = near_duplicates.join_near_duplicates(odd_docs)
    assert rows_of(found, "n_links") == sorted(((r.doc_id, r.text, n) for r, n in zip(docs, links)), key=repr)
    assert found.filter("first_of_class AND n_links > 0").count() == found.filter("n_links > 0").select("class_id").distinct().count()


def test_leaks_with_edits(spark, odd_docs):
    words = [[f"w{i}x{j}" for j in range(20 + i)] for i in range(10)]
    items = spark.createDataFrame([*((i, " ".join(w)) for i, w in enumerate(words)), (98, None), (99, "too short")], "item_id long, text string")
    edited = [(i, " ".join(["start"] * i + w[:9] + ["new"] + w[10:] + ["end"])) for i, w in enumerate(words)]
    leaks = decontamination.find_leaks(spark.createDataFrame(edited, "doc_id long, text string"), items)
    assert sorted(map(tuple, leaks.select("row.doc_id", "item_id", "start", "edits").collect())) == [(i, i, i, 1) for i in range(10)]
    assert decontamination.find_leaks(odd_docs, items).count() == 0
    assert decontamination.drop_leaks(odd_docs, items).count() == odd_docs.count()


@pytest.mark.parametrize("kind", ["replaced", "added", "missing"])
def test_items_with_all_allowed_edits_are_found(kind):
    rng = random.Random(7)
    # made-up words; a fifth of each item's words is edited, evenly spread or at random places
    items = [[f"w{n}x{j}" for j in range(size)] for n, size in enumerate([15, 20, 30, 45, 60] * 80)]
    texts = []
    for n, words in enumerate(items):
        edits = len(words) // 5
        places = set(range(2, len(words), 5) if n % 2 else rng.sample(range(1, len(words) - 1), edits))
        new = {"replaced": lambda w: ["new" + w], "added": lambda w: ["new" + w, w], "missing": lambda w: []}[kind]
        texts.append(" ".join(["before"] * (n % 7) + [x for j, w in enumerate(words) for x in (new(w) if j in places else [w])] + ["after"] * 9))
    index = decontamination.ItemIndex([" ".join(w) for w in items], 0.2, decontamination.walks_needed(0.2))
    found = [[leak["item"] for leak in leaks] == [n] for n, leaks in enumerate(index.search(texts))]
    assert sum(found) >= 0.99 * len(found)


def test_short_items_are_found_whole(spark):
    # made-up questions; the last item repeats one word
    items = spark.createDataFrame([(1, "Who wrote it?"), (2, "one two three four five six"), (3, "la " * 14), (4, " ")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "so who  WROTE it? they did"), (2, "one two three four six five"), (3, "la " * 15), (4, "who wrote"), (5, "it?"),
                                  (6, "one two three four five six")], "doc_id long, text string")
    leaks = decontamination.find_leaks(docs, items).select("row.doc_id", "item_id", "start", "edits").collect()
    assert sorted(map(tuple, leaks)) == [(1, 1, 1, 0), (3, 3, 0, 0), (6, 2, 0, 0)]


def test_languages_held_out(spark, tokenizer_dir):
    words = {"en": "the house and with this from", "de": "das haus und mit dieser von", "fr": "la maison et avec cette pour"}
    pick = random.Random(4)
    rows = [(lang, " ".join(pick.choices(w.split(), k=12))) for lang, w in words.items() for _ in range(30)]
    model = language_id.fit_languages(spark.createDataFrame([*rows, (None, "x"), ("en", None)], "lang string, text string"), language_id.read_pieces(tokenizer_dir))
    tests = spark.createDataFrame([("en", "with the house"), ("de", "mit haus und"), ("fr", "avec la maison"), ("und", None), ("und", "12 ½ !")], "lang string, text string")
    found = tests.select("lang", language_id.language_of(model, F.col("text")).alias("f")).collect()
    assert all(r.lang == r.f.lang and 0 <= r.f.score <= 1 for r in found)


def test_noise_and_unknown_languages_do_not_fit(spark, data_root, tokenizer_dir):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    model = language_id.fit_languages(docs, language_id.read_pieces(tokenizer_dir))
    pick = random.Random(8)
    # made-up junk, and sentences in languages that the documents don't hold
    others = [" ".join("".join(pick.choices("abcdefghijklmnopqrstuvwxyz", k=pick.randint(3, 9))) for _ in range(30)),
              "hyvää huomenta kaikille tänään on kaunis päivä ja aurinko paistaa taivaalta", "сегодня хорошая погода"]
    coded = "On the erea KQZXJWVBHTPGYDFQBCZH to the and."  # made-up short text around a code
    rows = docs.select("text", F.lit(True).alias("known")).unionByName(spark.createDataFrame([*((t, False) for t in others), (coded, True)], "text string, known boolean"))
    found = rows.select("known", F.col("text").rlike(r"\p{L}").alias("letters"), language_id.language_of(model, F.col("text")).alias("f"))
    assert found.filter("letters AND f.fits != known").count() == 0 and found.filter("f.lang = 'und' AND f.fits").count() == 0


def test_all_segmentations_are_summed():
    scores = language_id.WordScores({"a": {"x": 0.5, "xx": 0.25}})
    assert math.exp(scores.forward(["xx", "x"])[0, 0]) == pytest.approx(0.5 * 0.5 + 0.25)


def test_binomial_tail_is_exact(spark):
    cases = [(0, 10), (3, 1000), (9, 3000), (0, 5000)]
    rows = spark.createDataFrame([(float(k), float(n)) for k, n in cases], "k double, n double").select(
        "k", "n", quality_rules.binomial_tail(F.col("k"), F.col("n"), 0.005)).collect()
    for k, n, tail in rows:
        assert tail == pytest.approx(sum(math.comb(int(n), i) * 0.005 ** i * 0.995 ** (n - i) for i in range(int(k) + 1)))


def test_cutoffs_spare_good_documents(spark):
    good, bad = "plain words stand in this text one after another " * 3, "# $ % & " * 5 + "some words between many symbols " * 4
    rows = [(i, f"{i} " + (bad if i % 10 == 0 else " ".join(random.Random(i).sample(good.split(), 27))), "en") for i in range(4000)]
    docs = spark.createDataFrame([*rows, (None, None, None)], "doc_id long, text string, lang string")
    labels = docs.select("doc_id", F.when(F.col("doc_id") % 10 == 0, 0).otherwise(1).alias("quality"))
    judged = quality_rules.apply_quality_rules(docs, labels).select("row.doc_id", "kept").collect()
    assert all(r.kept == (r.doc_id is not None and r.doc_id % 10 != 0) for r in judged)


def test_all_rules_together_spare_good_documents(spark):
    # made-up good documents in which each rule's value is high for a few others, just under the limit of a single rule
    rows = spark.range(40000).select("id", F.lit("en").alias("stratum"), *(
        F.when(F.col("id") % 250 == 10 * i + F.pmod(F.xxhash64("id"), F.lit(2)), 100.0).otherwise(0.0).alias(rule) for i, rule in enumerate(quality_rules.RULES)))
    cutoffs = quality_rules.safe_cutoffs(rows, 0.005, 0.05)
    rejected = rows.join(cutoffs, F.col("stratum") == F.col("of")).filter(quality_rules.suspect()).count()
    assert rejected <= 0.005 * 40000


def test_no_labelled_text_gives_no_language(spark, odd_docs, tokenizer_dir):
    for docs in (odd_docs.limit(0), odd_docs.withColumn("lang", F.lit(None).cast("string"))):
        model = language_id.fit_languages(docs, language_id.read_pieces(tokenizer_dir))
        assert {(r.f.lang, r.f.score) for r in odd_docs.select(language_id.language_of(model, F.col("text")).alias("f")).collect()} == {("und", 0.0)}


def test_second_token_count_encodes_nothing(spark, odd_docs, tmp_path, tokenizer_dir):
    odd_docs.select("doc_id", "text").write.parquet(f"{tmp_path}/documents.parquet")
    counts = [token_counts.document_token_counts(spark, str(tmp_path), tokenizer_dir).count() for _ in range(2)]
    cache = spark.read.parquet(job_dir(spark, "token-count-cache"))
    assert counts == [odd_docs.count()] * 2 and cache.count() == cache.distinct().count() == odd_docs.fillna("", ["text"]).select("text").distinct().count()


def test_many_near_copies_of_a_long_text(spark):
    # made-up texts of 600 words, each with one word of its own
    text = F.concat_ws(" ", F.transform(F.sequence(F.lit(0), F.lit(599)), lambda i: F.when(i == F.col("id") % 600, F.concat(F.lit("own"), "id")).otherwise(F.concat(F.lit("word"), i))))
    found = near_duplicates.join_near_duplicates(spark.range(8000).select(F.col("id").alias("doc_id"), text.alias("text")))
    assert found.agg(F.min("n_links"), F.max("n_links"), F.count_distinct("class_id"), F.count_if("first_of_class")).first() == (7999, 7999, 1, 1)


def test_recall_at_the_threshold(spark):
    # made-up pairs with 96 words in common and 11 of their own, a similarity of 0.807
    rows = [(2 * i + side, " ".join([f"w{i}x{j}" for j in range(96)] + [f"{'ab'[side]}{i}x{j}" for j in range(11)])) for i in range(3000) for side in (0, 1)]
    found = near_duplicates.join_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert found.filter("n_links = 1").count() >= 0.985 * len(rows)


def test_shards_are_even_and_gapless(odd_docs):
    found = sharding.shuffle_into_shards(odd_docs, shards=4).select("shard", "slot").toPandas()
    sizes = found.groupby("shard").size()
    assert len(found) == odd_docs.count() and sizes.max() - sizes.min() <= 1
    assert all(sorted(g["slot"]) == list(range(len(g))) for _, g in found.groupby("shard"))


def test_texts_with_one_id_stay_apart(spark):
    # made-up texts without an id; two of them have the same 32-bit hash
    text = F.concat(F.lit(" ".join(f"word{i}" for i in range(40)) + " "), "id")
    pair = spark.range(300000).groupBy(F.hash(text)).agg(F.collect_list(text).alias("t")).filter("size(t) > 1").first().t[:2]
    long = pair[1] + " ends" * 80
    docs = spark.createDataFrame([(None, pair[0]), (None, pair[1]), (None, long), (3, "nothing else")], "doc_id long, text string")
    texts = sorted([pair[0], pair[1], long, "nothing else"])
    gone = {t: int(m.sum()) for t, m in zip(texts, covered([t.encode().split() for t in texts], 35))}
    found = substring_dedup.drop_repeated_passages(docs).select("row.text", "n_removed").collect()
    assert sorted((r.text, r.n_removed) for r in found) == sorted(gone.items())
    gone = {t: int(m.sum()) for t, m in zip(texts, covered([t.encode() for t in texts], 200))}
    found = suffix_dedup.drop_repeated_bytes(docs).select("row.text", "n_bytes", F.length("kept").alias("kept")).collect()
    assert sorted((r.text, r.n_bytes - r.kept) for r in found) == sorted(gone.items())
    assert near_duplicates.join_near_duplicates(docs).count() == 4


@pytest.mark.parametrize("operator", [
    line_dedup.dedup_lines, substring_dedup.drop_repeated_passages, suffix_dedup.drop_repeated_bytes,
    near_duplicates.join_near_duplicates, sharding.shuffle_into_shards])
def test_empty_table(odd_docs, operator):
    assert operator(odd_docs.limit(0)).count() == 0


def test_fast_encoding_equals_the_tokenizer_library():
    import random

    from tokenizers import Tokenizer

    from spark_insights.llm import tokens

    bare, spaced = (tokens.read_tokenizer(None, name) for name in ("word_bpe_49k.json", "byte_bpe_50k.json"))
    rng, signs = random.Random(1), "aAéÉ .,'_1２\x1c\x1d\u0301ßİΣςſµªº\n\t\xa0ʼnıſ-<|>"
    # made-up strings of letters, signs and control characters that tokenizers treat differently
    texts = ["", " \n", "a <|ENDOFTEXT|> b", "<|EndOfText|>", "é" * 300 + ".", "<|endoftext|> a", "東京。京都, ok."] + [
        "".join(rng.choice(signs) for _ in range(rng.randrange(1, 25))) for _ in range(3000)]
    encode, count = tokens.token_encoder(bare), tokens.token_counter(spaced)
    for text, ids, other in zip(texts, *(Tokenizer.from_str(x).encode_batch(texts, add_special_tokens=False) for x in (bare, spaced))):
        assert encode(text) == b"".join(i.to_bytes(4, "little") for i in ids.ids), repr(text)
        assert count(text) == len(other.ids), repr(text)
