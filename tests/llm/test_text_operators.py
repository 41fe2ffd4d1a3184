"""The text operators against brute force, round trips and held-out labels on rows made up here."""

from __future__ import annotations

import itertools
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from stockyard.llm import context_mixing, decontaminate, language_id, line_dedup, pieces, pseudonyms, quality, sharding, simhash, toxicity
from stockyard.llm.text import fold, text_slices
from stockyard.operators import connect

WORDS = {
    "en": "the and of with from house river stone green window table morning walking thinking".split(),
    "de": "der und die mit von haus fluss stein grün fenster tisch morgen gehend denkend".split(),
}
ODD = [None, "", " \n\t ", "a", "\u0000 ▁ \U0001f600 é", "word " * 30_000, "x" * 50_000, "\n".join(["same line of six short words"] * 300)]


def make_rows(n: int = 240, seed: int = 5) -> list[tuple]:
    """Sentences of two languages; every sixth has an insult, and the odd texts come last."""
    draw, rows = random.Random(seed), []
    for i in range(n):
        lang = "en" if i % 3 else "de"
        words = [draw.choice(WORDS[lang]) + str(draw.randrange(60)) * (draw.random() < 0.3) for _ in range(draw.randrange(20, 90))]
        if i % 6 == 1:
            words[draw.randrange(len(words))] = "nitwit"
        rows.append((i, " ".join(words), lang, int(i % 6 == 1)))
    return rows + [(n + i, text, "en", None) for i, text in enumerate(ODD)]


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents, with extra columns named like those that operators make."""
    made = spark.createDataFrame(make_rows(), "doc_id long, text string, lang string, label int")
    return made.withColumns({"score": F.lit("own"), "size": F.lit(1), "print": F.lit(None).cast("string")}).repartition(5).cache()


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def collected(df) -> dict:
    found = {r["doc_id"]: r for r in df.collect()}
    assert len(found) == df.count()
    return found


def test_languages_are_told_apart(docs, empty):
    model = language_id.fit(docs.where(fold(F.col("doc_id"), 4) != 2))
    found = collected(docs.select("doc_id", "lang", language_id.language_of(F.col("text"), model).alias("f")).select("doc_id", "lang", F.col("f.lang").alias("best"), "f.score"))
    assert all(found[i]["best"] == found[i]["lang"] for i in range(240))
    assert [found[240 + i]["best"] for i in range(3)] == ["und"] * 3
    assert all(0 <= r["score"] <= 1 for r in found.values())
    none = language_id.fit(empty)
    assert docs.limit(3).select(language_id.language_of(F.col("text"), none)["lang"]).distinct().collect()[0][0] == "und"


def test_the_smallest_size_names_the_language():
    """Short and long texts follow the compressed sizes alike; signs such as ½ are no letters."""
    judge = language_id._Judge(language_id.LanguageModel({k: " ".join(v * 3).encode() for k, v in WORDS.items()}))
    for text in ("haus", "the river", "fenster und tisch am morgen", "walking from the house " * 40):
        sizes = judge.sizes(text)
        assert sizes[judge(text)[0]] == min(sizes.values())
    assert judge("½ ² 12")[0] == "und" and judge("½ haus")[0] == "de"


def test_toxic_documents_are_found_on_held_out_rows(spark, docs, empty):
    held_out = fold(F.col("doc_id"), 4) == 2
    many = spark.createDataFrame(make_rows(1500, 8), "doc_id long, text string, lang string, label int")
    model = toxicity.fit(many.where(~held_out))
    scored = many.where(held_out & F.col("label").isNotNull()).select("label", toxicity.toxicity_of(F.col("text"), model).alias("p")).collect()
    assert np.mean([(r["p"] >= 0.3) == r["label"] for r in scored]) > 0.95
    kept = toxicity.drop_toxic(docs, model)
    assert kept.columns == docs.columns and kept.where("doc_id >= 240").count() == len(ODD)
    assert empty.count() == toxicity.drop_toxic(empty, model).count() == 0
    assert toxicity.drop_toxic(docs, toxicity.fit(empty), 0.6).count() == docs.count()


def test_texts_score_alike_alone_and_in_a_batch(spark):
    """A batch of long texts is worked on in slices; none of them changes a score."""
    import pyarrow as pa

    texts = [None, "", "nitwit at the river " * 90_000, *[text for _, text, *_ in make_rows(40)], "é" * 3_000_000, "nitwit"]
    parts = list(text_slices(pa.array(texts), 1000))
    assert [t for part in parts for t in part.to_pylist()] == texts and all(len(p) == 1 or sum(len((t or "").encode()) for t in p.to_pylist()) <= 1000 for p in parts)
    model = toxicity.fit(spark.createDataFrame(make_rows(400, 8), "doc_id long, text string, lang string, label int"))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    score = lambda df: {r["doc_id"]: r["s"] for r in df.select("doc_id", toxicity.toxicity_of(F.col("text"), model).alias("s")).collect()}
    assert score(rows) == score(rows.repartition(len(texts), "doc_id"))


def test_base_rules_of_quality(spark, empty):
    """Documents made up for the test: too short, mostly repeated, and sound."""
    sound = " ".join(f"word{i}" for i in range(50))
    rows = spark.createDataFrame([(1, sound), (2, sound.rsplit(" ", 1)[0]), (3, "same three words " * 40), (4, None), (5, sound + " a b c a b c" * 4)], "doc_id long, text string")
    always = quality.boost(np.zeros((0, len(quality.SHARES))), np.zeros(0), [0] * len(quality.SHARES))
    found = {r["doc_id"]: (r["base_failed"], r["kept"]) for r in quality.judge(rows, always, threshold=0.5).collect()}
    assert found == {1: (False, True), 2: (True, False), 3: (True, False), 4: (True, False), 5: (False, True)}
    assert not any(r["kept"] for r in quality.judge(rows, always, threshold=0.6).collect())
    assert quality.judge(empty, always).count() == 0


def brute_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_equal_their_definition(docs):
    found = collected(simhash.group(docs))
    for r in docs.select("doc_id", "text").collect():
        assert int(found[r["doc_id"]]["fingerprint"], 16) == brute_fingerprint(r["text"])
    assert found[240]["component_id"] == found[241]["component_id"] == found[242]["component_id"] == 240


@pytest.mark.parametrize("long_list", [2, 256])
def test_near_pairs_equal_brute_force(spark, long_list):
    draw = random.Random(3)
    prints = {0, -1, -(1 << 63)}
    for _ in range(60):
        base = draw.getrandbits(64) - (1 << 63)
        near = [base ^ (1 << draw.randrange(63)) ^ (1 << draw.randrange(63)) for _ in range(6)]
        prints |= {base, *near}
    found = simhash.near_pairs(spark.createDataFrame([(p,) for p in prints], "print long"), 2, long_list)
    want = {(a, b) for a in prints for b in prints if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 2}
    assert {tuple(r) for r in found.collect()} == want


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 199), (199, 200)]
    roots = dict(map(tuple, connect(spark.createDataFrame(edges, "u long, v long")).collect()))
    assert roots == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)} | {199: 199, 200: 199}
    assert connect(spark.createDataFrame([], "u long, v long")).count() == 0


def test_text_statistics_equal_their_definition(docs):
    found = docs.select("doc_id", "text", quality.statistics_of(F.col("text")).alias("s")).select("doc_id", "text", "s.*").collect()
    for r in found:
        text = r["text"] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        counts = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want = len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)
        assert tuple(r[c] for c in quality.COUNTS) == want


def test_trees_learn_and_stay_monotone():
    x = np.random.default_rng(1).random((3000, 2))
    y = (x[:, 0] + 0.3 * np.sin(9 * x[:, 1]) < 0.6).astype(float)
    model = quality.boost(x[:2000], y[:2000], [-1, 0])
    assert np.mean((model.score(x[2000:]) > 0.5) == y[2000:]) > 0.93
    line = np.stack([np.linspace(0, 1, 200), np.full(200, 0.4)], 1)
    assert (np.diff(model.score(line)) <= 1e-12).all()


def test_passages_are_found_with_words_replaced(spark, docs):
    passage = " ".join(f"term{i}" for i in range(30))
    changed = passage.replace("term9 ", "other ").replace("term20 ", "new ")
    test = spark.createDataFrame([(1, passage), (2, "too short"), (3, None), (4, "")], "item_id long, text string")
    extra = spark.createDataFrame([(900, f"Before it. {changed.upper()} after"), (901, " ".join(passage.split()[:8]))], "doc_id long, text string")
    found = decontaminate.find(docs.select("doc_id", "text").union(extra), test).collect()
    assert [(r["doc_id"], r["item_id"], r["first_word"], r["last_word"], r["equal_words"]) for r in found] == [(900, 1, 2, 31, 28)]
    assert decontaminate.find(docs, test.limit(0)).count() == 0
    assert decontaminate.drop_leaks(docs, test).columns == docs.columns


def test_seeds_hit_every_match():
    for length in (13, 15, 20, 25):
        for gone in itertools.combinations(range(length), length // 5):
            replaced = sum(1 << i for i in gone)
            assert any(not replaced & int(s, 2) << k for s in decontaminate.SEEDS for k in range(length - len(s) + 1))


def test_short_and_densely_changed_passages_are_found(spark):
    tests, texts, want = [], [], set()
    for length in (1, 4, 5, 7, 8, 10, 12, 13, 16, 18, 40):
        words = [f"w{length}x{i}" for i in range(length)]
        tests.append((length, " ".join(words)))
        for first in range(5):
            for extra in (0, 1):
                gone = [*range(first, length, 5)][: length // 5 + extra]
                texts.append((len(texts), " ".join(["before", *("new" if i in gone else w for i, w in enumerate(words)), "after"])))
                if any(5 * sum(i not in gone for i in range(a, b)) >= 4 * (b - a) for a in range(length) for b in range(a + min(length, 13), length + 1)):
                    want.add((texts[-1][0], length))
    docs, benchmark = spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(tests, "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in decontaminate.find(docs, benchmark).collect()} == want


def test_model_scores_follow_from_word_counts_and_beat_noise(docs):
    found = collected(context_mixing.score(docs, docs.where("doc_id < 240"), slot_bits=16, frequent_words=20))
    texts = {r["doc_id"]: context_mixing.spell(r["text"]).split() + [0] for r in docs.collect()}
    counts = Counter(w for i, words in texts.items() if i < 240 for w in words)
    n, v = sum(counts.values()), len(counts)
    for i, words in texts.items():
        base = sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in words)
        assert found[i]["base_score"] == pytest.approx(base)
        assert (found[i]["n_tokens"], found[i]["n_known"], found[i]["train_tokens"]) == (len(words), sum(counts[w] > 0 for w in words), n)
        assert found[i]["score"] < 0
    assert found[3]["score"] > -0.6 * len(context_mixing.spell(make_rows()[3][1]))


def test_pieces_count_what_the_texts_hold(spark, docs):
    """Every decision of every training text is counted once, with the contexts it has in its text."""
    ids, texts = zip(*docs.select("doc_id", "text").collect())
    code = context_mixing.make_code(np.ones((256, 256)))
    pieces = context_mixing.count_pieces(docs, F.col("doc_id") % 4 == 0).cache()

    def totals(slices) -> Counter:
        found: Counter = Counter()
        for data, at, times in slices:
            bit, node, slots, length = context_mixing._decisions(data, at, code, 16)
            for k, i in enumerate([node, *slots]):
                sums = np.bincount(i.astype(np.int64) * 2 + bit, np.repeat(times, length))
                found.update({(k, int(j)): int(sums[j]) for j in np.flatnonzero(sums)})
        return found

    whole = [(d, at, np.ones(len(at))) for d, at, _ in context_mixing._slices(b"\n" * 8 + context_mixing.spell(t) for t in texts)]
    assert totals(whole) == totals(x for batch in pieces.select("piece", "times").toArrow().to_batches() for x in context_mixing._read_pieces(batch))
    words = lambda rows: sum(len(context_mixing.spell(t).split()) + 1 for t in rows)
    assert pieces.agg(F.sum("times"), F.sum("apart")).first() == (words(texts), words(texts[i] for i in range(len(texts)) if ids[i] % 4 == 0))


def test_texts_read_as_they_stand_teach_what_their_pieces_teach(spark):
    """The counts of all decisions are the same, also for empty, null and very long texts."""
    rows = spark.createDataFrame([(1, "One two  two\nthree"), (2, None), (3, ""), (4, "Ünd so " * 9000), (5, "ab" * 40_000)], "doc_id long, text string")
    code = context_mixing.make_code(np.ones((256, 256)))
    whole, counted = (
        context_mixing.learn_tables(context_mixing.count_decisions(pieces, code, 12), 12)
        for pieces in (context_mixing.spelled_texts(rows), context_mixing.count_pieces(rows, F.lit(True)))
    )
    assert all(np.array_equal(a, b) for a, b in zip(whole, counted, strict=True)) and whole[0].any()


def test_tree_nodes_counted_by_byte_pairs_count_every_decision(spark, docs):
    """The tables learned from counted pieces are those of every single decision, each as often as its piece occurs."""
    code = context_mixing.make_code(np.ones((256, 256)))
    pieces = context_mixing.count_pieces(docs.where("doc_id < 100"), F.lit(True)).cache()
    sums = [np.zeros(2 << 16, np.int64), *(np.zeros(2 << 12, np.int64) for _ in range(3))]
    for batch in pieces.select("piece", "times").toArrow().to_batches():
        for data, at, times in context_mixing._read_pieces(batch):
            bit, node, slots, length = context_mixing._decisions(data, at, code, 12)
            for total, i in zip(sums, [node, *slots], strict=True):
                np.add.at(total, i.astype(np.int64) * 2 + bit, np.repeat(times, length))
    learned = context_mixing.learn_tables(context_mixing.count_decisions(pieces, code, 12), 12)
    assert all(np.array_equal(t, context_mixing._predictions(s.reshape(-1, 2).T)) for t, s in zip(learned, sums, strict=True))


def test_mixing_weights_are_learned_from_every_piece(spark, docs):
    """Also from more than 10,000 pieces and from long ones: no small change of the weights fits all of them better."""
    words = spark.range(12_000).select(F.concat(F.lit("\n\n\n\n"), F.sha2(F.col("id").cast("string"), 256), F.lit(" ")).cast("binary").alias("piece"), F.lit(1).cast("long").alias("times"))
    long = spark.range(3).select(F.concat(F.lit("\n\n\n\n"), F.repeat(F.lit("ab"), 20_000), F.lit(" ")).cast("binary").alias("piece"), F.lit(1).cast("long").alias("times"))
    pieces, code = words.union(long).cache(), context_mixing.make_code(np.ones((256, 256)))
    counts = context_mixing.count_decisions(words.where("id % 2 = 0"), code, 16)
    tables = context_mixing.learn_tables(counts, 16)
    weights = context_mixing.learn_weights(pieces, code, 16, tables)
    slope = np.zeros((64, 4))
    for batch in pieces.toArrow().to_batches():
        for data, at, times in context_mixing._read_pieces(batch):
            bit, node, slots, _ = context_mixing._decisions(data, at, code, 16)
            x, gate = context_mixing._inputs(node, slots, tables)
            error = bit - 1 / (1 + np.exp(-sum(v * weights[:, k][gate] for k, v in enumerate(x))))
            slope += np.stack([np.bincount(gate, error * v, 64) for v in x], 1)
    inside = (weights > -2).all(1) & (weights < 3).all(1)
    assert inside.any() and np.abs(slope - 20 * (weights - 0.35))[inside].max() < 50


def test_repeated_rows_and_empty_tables_are_scored(spark, docs, empty):
    some = docs.where("doc_id < 60")
    once, twice = (context_mixing.score(d, some, slot_bits=16, frequent_words=20).collect() for d in (some, some.union(some)))
    assert sorted(map(tuple, twice)) == sorted([*map(tuple, once)] * 2)
    assert all(r["bits_per_byte"] > 0 for r in once)
    assert context_mixing.score(empty, some, slot_bits=16).count() == 0
    untrained = context_mixing.score(some, empty, slot_bits=16).collect()
    assert len(untrained) == 60 and all(r["n_known"] == 0 and r["score"] < 0 for r in untrained)


def test_words_longer_than_a_block_are_one_word():
    import pyarrow as pa

    from stockyard.llm.text import word_hashes

    long = "xyz" * 1_700_000
    hashes, at = word_hashes(pa.array(["a " + long, long + " b", None, long[:-1], "a b"]), marks=True)
    assert at.tolist() == [0, 2, 4, 4, 5, 7]
    assert hashes[1] == hashes[2] != hashes[4] and hashes[0] == hashes[5] and hashes[3] == hashes[6]


def test_decision_probabilities_of_all_next_bytes_sum_to_one():
    code = context_mixing.make_code(np.ones((256, 256)))
    assert np.allclose((0.5 ** code.length.reshape(256, 256)).sum(1), 1)


def test_pseudonyms_keep_format_and_links(spark, docs):
    # Made-up personal data.
    text = "card 4111 1111 1111 1111, 4111111111111111 not 4111111111111112; +1 (212) 555-0100 or 212-555-0100; 2016-02-29 not 2015-02-30; 10.0.0.7; ann.b@mail.example"
    rows = spark.createDataFrame([(1, text), (2, "4111111111111111"), (3, None), (4, "")], "doc_id long, text string")
    found = {r["doc_id"]: r for r in pseudonyms.pseudonymize(rows, "key").collect()}
    new = found[1]["text"]
    assert re.sub("[a-z]", "a", re.sub("[0-9]", "9", new)).split("; 9")[0] == re.sub("[a-z]", "a", re.sub("[0-9]", "9", text)).split("; 9")[0]
    assert found[2]["text"] in new and found[2]["text"] != "4111111111111111" and found[1]["n_replaced"] == 7
    assert "4111111111111112" in new and "2015-02-30" in new and "ann.b@" not in new and "10.0.0.7;" not in new
    assert found[3]["text"] is None and found[4]["text"] == ""
    assert pseudonyms.pseudonymize(docs, "key").where("n_replaced > 0").count() == 0


def test_pseudonyms_need_a_key_to_come_out_alike(spark, tmp_path):
    # Made-up card number.
    spark.createDataFrame([(1, "card 4111111111111111"), (2, "4111111111111111")], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    texts = lambda **key: [r["text"] for r in pseudonyms.document_pseudonyms(spark, str(tmp_path), **key).orderBy("doc_id").collect()]
    assert texts() != texts() and texts(key="one") == texts(key="one") != texts(key="two")
    linked = texts()
    assert linked[0] == f"card {linked[1]}"


def test_cards_beside_other_numbers_are_replaced(spark):
    # Made-up card and phone numbers.
    cards = "4465758382889437", "4111 1111 1111 1111", "3782-822463-10005"
    around = "{}", "{} 12/26", "{} 123", "no 12 {}", "1234 {} 99", "{} 212-555-0100", "{} {}", "{} 2016-02-29", "7 {} 8 {} 9"
    rows = [(i, form.replace("{}", card), card, form) for i, (card, form) in enumerate(itertools.product(cards, around))]
    rows += [(100, "12 " * 50_000, "", "12 " * 50_000), (101, "7" * 50_000, "", "7" * 50_000), (102, "4465758382889438 12", "", "4465758382889438 12")]
    made = spark.createDataFrame(rows, "doc_id long, text string, card string, form string")
    found = {r["doc_id"]: r for r in pseudonyms.pseudonymize(made, "key").collect()}
    new = {r["text"]: r["new"] for r in made.where("form = '{}'").select("text", pseudonyms.pseudonym_of(F.col("text"), "key").alias("new")).collect()}
    for i, text, card, form in rows[:-3]:
        other = "555-0100" in form or "2016" in form
        want = form.replace("{}", new[card])
        assert found[i]["n_replaced"] == form.count("{}") + other
        assert found[i]["text"][: len(card)] == new[card] if other else found[i]["text"] == want
    assert found[102]["text"] == rows[-1][1] and found[101]["text"] == rows[-2][1] and len(found[100]["text"]) == 150_000


def test_card_pseudonyms_are_different_for_different_numbers(spark):
    heads = spark.range(400).select(F.format_string("41%013d", "id").alias("head"))
    cards = heads.select(F.concat("head", pseudonyms._check_digit(F.col("head"))).alias("card"))
    new = cards.select(pseudonyms.pseudonym_of(F.col("card"), "key").alias("new"))
    assert new.where(F.expr("luhn_check(new)")).distinct().count() == 400


def test_smallest_largest_shard():
    draw = random.Random(2)
    for _ in range(60):
        sizes = [draw.randrange(1, 30) for _ in range(draw.randrange(1, 9))]
        ends = [0, *sharding.cuts(np.array(sizes), 3)]
        largest = max(sum(sizes[a:b]) for a, b in zip(ends, ends[1:]))
        n = len(sizes)
        assert ends[-1] == n and largest == min(max(sum(sizes[:a]), sum(sizes[a:b]), sum(sizes[b:])) for a in range(n + 1) for b in range(a, n + 1))


def test_shards_hold_equal_texts_and_number_all_rows(docs, empty):
    twice = docs.select("doc_id", "text").union(docs.select(F.col("doc_id") + 1000, "text"))
    placed = sharding.assign(twice, 4, rows_per_part=10).join(twice, "doc_id").collect()
    assert len(placed) == twice.count()
    by_text, slots = {}, {}
    for r in placed:
        by_text.setdefault(r["text"] or "", set()).add(r["shard"])
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert all(len(s) == 1 for s in by_text.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.assign(empty).count() == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_tokens_decode_to_the_text(docs):
    import sentencepiece

    words = pieces.load()
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = [t for _, t, *_ in make_rows() if t]
    assert all(pieces.encode(t, words) == model.encode(t) for t in texts if "▁" not in t)
    assert any(pieces.encode(t, words, 1, 0.2) != pieces.encode(t, words, 2, 0.2) for t in texts)
    found = collected(pieces.tokenize(docs, words))
    assert all(r["restored"] for i, r in found.items() if i != 240) and found[240]["tokens"] is None and found[241]["tokens"] == []


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_dropout_cuts_a_word_anew_at_each_place(spark):
    words = pieces.load()
    rows = spark.createDataFrame([(i, "international " * 300) for i in range(20)], "doc_id long, text string")
    found = {r["doc_id"]: r["tokens"] for r in pieces.tokenize(rows, words).collect()}
    assert len(set(map(tuple, found.values()))) == 20
    assert len(set(pieces.decode(t, words) for t in found.values())) == 1
    cuts = Counter(tuple(cut) for t in found.values() for cut in np.split(t, [i for i in range(1, len(t)) if words.spelled[t[i]][:1] == b" "]))
    assert len(cuts) > 20
    merges = pieces._merge_short(" international", words, pieces._MANY, iter(()))
    plain = tuple(words.ids[part] for part in merges[0])
    assert cuts[plain] / 6000 >= 0.9 ** (pieces._MANY - merges[1]) - 0.03


@pytest.mark.parametrize("dropout", [0.1, 0.5, 1.0])
def test_merges_are_skipped_at_the_given_rate(dropout):
    gaps = list(itertools.islice(pieces._gaps(7, dropout), 20_000))
    assert len(gaps) / (len(gaps) + sum(gaps)) == pytest.approx(dropout, rel=0.03)


def brute_lines(rows: list[tuple]) -> set[tuple[int, int]]:
    earlier, repeated = [], set()
    for doc_id, text, *_ in sorted(rows):
        for i, line in enumerate((text or "").split("\n")):
            words = re.findall(r"[^ \t\r\x0b\f]+", line)
            found = {tuple(words[k : k + 5]) for k in range(len(words) - 4)}
            if found:
                if any(5 * len(found & e) >= 4 * len(found | e) for e in earlier):
                    repeated.add((doc_id, i))
                earlier.append(found)
    return repeated


def test_repeated_lines_equal_brute_force(spark, docs):
    draw, rows = random.Random(9), []
    lines = [" ".join(draw.choice(WORDS["en"]) + str(draw.randrange(99)) for _ in range(draw.randrange(3, 60))) for _ in range(12)]
    for i in range(60):
        picked = [draw.choice(lines).split() for _ in range(4)]
        for words in picked:
            if draw.random() < 0.6:
                words[draw.randrange(len(words))] = f"edit{i}"
        rows.append((i, "\n".join(map(" ".join, picked))))
    rows += [(100 + i, t) for i, t in enumerate(ODD)]
    made = spark.createDataFrame(rows, "doc_id long, text string")
    want = brute_lines(rows)
    assert {tuple(r) for r in line_dedup.repeated_lines(made).collect()} == want
    kept = {r["doc_id"]: r["text"] for r in line_dedup.remove_repeated(made.withColumn("_gone", F.lit(1))).collect()}
    for i, text in rows:
        assert kept[i] == (None if text is None else "\n".join(x for k, x in enumerate(text.split("\n")) if (i, k) not in want))


def test_variants_of_a_line_are_not_all_compared(spark, monkeypatch):
    """Made-up variants of one line, no two of them similar: few pairs may reach the comparison of full sets."""
    words, compared, verified = [f"w{i}" for i in range(60)], [], line_dedup._verified

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return verified(pairs, *rest)

    monkeypatch.setattr(line_dedup, "_verified", counted)
    rows = [(n, " ".join(f"edit{n}" if i in (10 + n % 7, 25 + n % 5, 45 + n % 6) else w for i, w in enumerate(words))) for n in range(300)]
    assert line_dedup.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).count() == 0
    assert sum(compared) <= 10 * len(rows)


def test_lines_are_found_alike_where_the_lists_are_long(spark, docs, monkeypatch):
    want = {tuple(r) for r in line_dedup.repeated_lines(docs).collect()}
    monkeypatch.setattr(line_dedup, "_SENT_ROWS", 0)
    assert want and {tuple(r) for r in line_dedup.repeated_lines(docs).collect()} == want


def test_few_postings_are_shuffled_to_meet_a_long_list(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_SENT_ROWS", 0)
    shingles = F.xxhash64("id").bitwiseAND(2**32 - 1) - 2**31
    postings = spark.range(20_000).select("id", shingles.cast("int").alias("shingle"))
    shared = postings.where("id % 100 = 0").select("shingle", F.lit(2).alias("members"))
    shuffled = []
    monkeypatch.setattr(type(postings), "join", lambda a, b, on, how="inner", join=type(postings).join: shuffled.append(a) or join(a, b, on, how))
    found = line_dedup._sharing(postings, shared)
    assert {r["id"] for r in found.collect()} == set(range(0, 20_000, 100))
    assert shuffled[-1].count() < 400


def test_long_texts_lose_the_right_lines(spark):
    """A text made up of 40,000 lines, most of them equal: the others stay in their order."""
    lines = [f"line {i} has words of its own {i * 7}" if i % 1000 == 3 else "the same seven words in every line" for i in range(40_000)]
    rows = spark.createDataFrame([(1, "\n".join(lines)), (2, None), (3, "")], "doc_id long, text string")
    kept = {r["doc_id"]: r["text"] for r in line_dedup.remove_repeated(rows).collect()}
    assert kept[1].split("\n") == [line for i, line in enumerate(lines) if i % 1000 == 3 or i == 0]
    assert kept[2] is None and kept[3] == ""
