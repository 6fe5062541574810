"""Operators over small tables with nulls, empty and long texts, repeated rows,
ties and clashing column names, against brute-force versions."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from crowdlens.llm import (
    bpe, decontamination, jobs, language, near_duplicates, outliers, personal_data, quality, repeated_passages,
    token_counts, toxicity,
)
from crowdlens.llm.components import connected_components
from crowdlens.llm.tables import map_text
from crowdlens.llm.words import vocabularies
from tests.conftest import data_dir

# Made-up words, so that texts differ in all but what a test puts in.
RNG = random.Random(11)
WORDS = ["".join(RNG.choice("bcdfglmnprst") + RNG.choice("aeiou") for _ in range(3)) for _ in range(3000)]


def prose(count: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + ("." if k % 9 == 8 else "") for k in range(count))


@pytest.fixture(scope="module")
def odd(spark):
    """Null and repeated ids, null, empty and very long texts, and columns named like results."""
    rows = [(1, prose(80, 1)), (1, prose(80, 1)), (2, None), (3, ""), (4, " \t\n"), (5, "é ☃ 12"), (None, prose(60, 2)),
            (6, prose(80, 1)), (7, "x" * 30_000), (8, prose(60_000, 3)), (9, "a b")]
    return spark.createDataFrame([(i, t, "en", None, 7, 0.5, "z") for i, t in rows],
                                 "doc_id long, text string, lang string, source string, rep long, score double, hash string")


def test_every_operator_takes_odd_rows_and_empty_tables(spark, odd):
    ranks = jobs.ranks_path()
    labels = spark.createDataFrame([(1, 1, 0), (8, 0, 1), (None, 1, 1), (2, None, None)], "doc_id long, toxic int, grade int")
    items = spark.createDataFrame([(1, prose(80, 1)), (2, None), (None, "a"), (3, "")], "item_id long, text string")
    for docs in (odd, odd.limit(0)):
        count = docs.count()
        models = language.learn_languages(docs)
        per_row = [
            near_duplicates.near_duplicates(docs), outliers.reject_outliers(docs), language.identify_language(docs, models),
            toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, labels)),
            quality.grade_quality(docs, quality.learn_quality(docs, labels)),
            personal_data.find_personal_data(docs, personal_data.learn_spans(docs)), bpe.tokenize(docs, ranks),
            token_counts.recount_tokens(docs, personal_data.redactions, ranks),
        ]
        assert [frame.count() for frame in per_row] == [count] * len(per_row)
        leaks = decontamination.find_benchmark_leaks(docs, items).collect()
        assert {(r.doc_id, r.item_id) for r in leaks} == ({(1, 1), (6, 1)} if count else set())
        removed = repeated_passages.remove_repeated_passages(docs).collect()
        # The repeated rows of document 1 are one document, which keeps the passage.
        assert {r.doc_id for r in removed} == ({6} if count else set())


def shingle_set(text: str | None, size: int) -> frozenset:
    words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(zip(*[words[k:] for k in range(size)])) if len(words) >= size else frozenset([tuple(words)] if words else [])


@pytest.mark.parametrize("size", [4, 5])
def test_near_duplicates_equal_all_pairs(spark, size):
    rng, texts = random.Random(5), []
    for group in range(12):
        base = prose(120, 100 + group).split()
        for _ in range(8):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 2, 3, 4])):
                copy[rng.randrange(len(copy))] = rng.choice(WORDS)
            texts.append(" ".join(copy))
    texts += ["", None, "one two", "ONE two", "one two three"]
    sets = [shingle_set(t, size) for t in texts]
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = root[i], root[j]
                root = [min(a, b) if r in (a, b) else r for r in root]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = near_duplicates.near_duplicates(docs, words=size).orderBy("doc_id").collect()
    assert [(r.component_id, r.n_shingles, r.kept) for r in got] == \
        [(root[i], len(sets[i]), root[i] == i) for i in range(len(texts))]


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (5, 5)], "a long, b long")
    assert {r.node: r.component for r in connected_components(edges).collect()} == \
        {**{i: 0 for i in range(61)}, 100: 100, 101: 100}


def test_changed_numbers_and_names_are_still_leaks(spark):
    item = "A farmer called Anna sells 12 kg of apples and 3 pears to her neighbour before Anna walks home for 25 minutes"
    texts = [item.replace("Anna", "Boris").replace("12", "7").replace("25", "40"),
             item.replace("called Anna", "called Boris").replace("before Anna", "before Carla"), prose(40, 9)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    leaks = decontamination.find_benchmark_leaks(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    found = {r.doc_id: r for r in leaks.collect()}
    assert found[0].reparameterised and found[0].consistency == 1 and 2 not in found
    assert 1 not in found or found[1].consistency < 1


def test_each_version_of_an_item_counts_by_itself(spark):
    item = "A farmer called Anna sells 12 kg of apples and 12 pears to her neighbour before Anna walks home for 25 minutes"
    variant = item.replace("Anna", "Boris").replace("12", "7").replace("25", "40")
    texts = [f"{item}.\n{variant}.\n{variant.replace('Boris', 'Carla').replace('7', '9').replace('40', '50')}.",
             "A man has 3 red apples and 3 green pears and buys 3 more plums for his old aunt".replace("3 green", "4 green").replace("3 more", "5 more")]
    items = [(1, item), (2, "A man has 3 red apples and 3 green pears and buys 3 more plums for his old aunt")]
    leaks = decontamination.find_benchmark_leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                                                 spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.consistency) for r in leaks.collect()} == {(0, 1, 1.0), (1, 2, 1.0)}


def test_upper_case_copies_are_leaks(spark):
    # Made-up words with letters whose upper case is outside A-Z or longer.
    items = ["la niña comió el pequeño pastel détenu après Anna éonleeau où même señor", "die große straße führt Anna über den weißen fluß zurück nach hause"]
    docs = spark.createDataFrame([(k, f"{prose(30, k)} {t.upper()} {prose(30, 9 + k)}") for k, t in enumerate(items)], "doc_id long, text string")
    leaks = decontamination.find_benchmark_leaks(docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.coverage, r.reparameterised) for r in leaks.collect()} == {(0, 0, 1.0, False), (1, 1, 1.0, False)}


def test_short_items_are_found_in_running_text(spark):
    items = ["Which river crosses the old city", "Name seven moons", "12 14 18 Anna 24 30 48", "Which tall tower has 12 small bells"]
    texts = [f"they asked {items[0]} today", f"and {items[1]} now", f"so {items[2]} here", "they asked Which tall tower has 90 small bells today",
             "name moons seven which river crosses"]
    leaks = decontamination.find_benchmark_leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                                                 spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.reparameterised) for r in leaks.collect()} == {(0, 0, False), (1, 1, False), (2, 2, False), (3, 3, True)}


def test_repeated_passage_stays_once(spark):
    passage = prose(54, 50)
    docs = spark.createDataFrame([(k, f"{prose(30, 60 + k)}.\n{passage}\n{prose(30, 80 + k)}") for k in range(4)],
                                 "doc_id long, text string")
    removed = {r.doc_id: r.text for r in repeated_passages.remove_repeated_passages(docs).collect()}
    assert set(removed) == {1, 2, 3} and not any(passage[:200] in t for t in removed.values())
    assert all(prose(27, 60 + k) in t and prose(30, 80 + k) in t for k, t in removed.items())


def test_long_stretches_without_stops_are_removed(spark):
    rng, plain = random.Random(3), lambda count, seed: prose(count, seed).replace(".", "")
    shared = [(plain(51, 2000 + k), rng.randrange(1, 40)) for k in range(60)]
    rows = [(100 * side + k, f"{plain(before + 7 * side, 3000 + 100 * side + k)} {text} {plain(20, 4000 + 100 * side + k)}")
            for side in (0, 1) for k, (text, before) in enumerate(shared)]
    removed = repeated_passages.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.first_doc) for r in removed} == {(100 + k, k) for k in range(60)}
    texts = dict(rows)
    for row in removed:
        # Only words of the shared stretch are gone.
        before, after = texts[row.doc_id].split(shared[row.doc_id - 100][0])
        assert row.text.startswith(before) and row.text.endswith(after)


def test_token_ids_and_counts_equal_the_tokenizer(spark):
    with open(jobs.ranks_path(), "rb") as file:
        own = bpe.encoder(file.read())
    exact = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=own.ranks, special_tokens={})
    texts = ["", "a", "  two  spaces \n\n x ", "don't we'll 'S", "日本語 🎉🎉", "a" * 900, "<|endoftext|>", "\x1c x\x85 y", prose(300, 4)]
    for text, ids in zip(texts, own.encode_texts(texts)):
        assert ids == b"".join(i.to_bytes(4, "little") for i in exact.encode_ordinary(text))
        assert own.decode(ids) == text.encode()
    rng = random.Random(2)
    for _ in range(60):
        text = rng.choice(texts)
        tree = token_counts.CountTree(text, own)
        for _ in range(6):
            start = rng.randrange(len(text) + 1)
            end, new = min(len(text), start + rng.choice([0, 1, 30, 600])), rng.choice(["", " ", "\n", "ab", " <mail> ", "'s", "w " * 300])
            tree.edit(start, end, new)
            text = text[:start] + new + text[end:]
            assert tree.text == text and tree.count == len(exact.encode_ordinary(text))
    docs = spark.createDataFrame([(1, texts[-1]), (2, None)], "doc_id long, text string")
    back = bpe.detokenize(bpe.tokenize(docs, jobs.ranks_path()), jobs.ranks_path()).orderBy("doc_id").collect()
    assert [r.text for r in back] == [texts[-1], ""]


def test_large_results_are_made_for_few_documents_at_once(spark):
    docs = spark.range(10).selectExpr("id AS doc_id", "string(id) AS text").coalesce(1)
    sizes = map_text(docs, lambda _ids, texts: {"size": [len(texts)] * len(texts)}, [("size", LongType())], rows_at_once=4)
    assert [(r.doc_id, r.size) for r in sizes.orderBy("doc_id").collect()] == [(i, 4 if i < 8 else 2) for i in range(10)]


def test_kept_trees_encode_only_near_edits(spark):
    ranks = bpe.encoder(bpe.read_ranks(spark, jobs.ranks_path())).ranks
    exact = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    text = prose(20_000, 4)
    docs = spark.createDataFrame([(1, text), (2, None), (3, "short one"), (3, "short one")], "doc_id long, text string")
    trees = token_counts.build_trees(docs, jobs.ranks_path())
    # Each edit starts from the table that the last one left.
    for word, place in [("first", 50_000), ("", 50_003), ("again  ", 7)]:
        trees = token_counts.edit_trees(trees, lambda t, w=word, p=place: [(p, p + 9, w)] if len(t) > 100 else [], jobs.ranks_path())
        text = text[:place] + word + text[place + 9:]
        rows = trees.orderBy("doc_id").collect()
        assert [r.text for r in rows] == [text, None, "short one", "short one"]
        assert [r.n_tokens_edited for r in rows] == [len(exact.encode_ordinary(r.text or "")) for r in rows]
        assert 0 < rows[0].chars_encoded < 2000 and not any(r.chars_encoded for r in rows[1:])


def test_edits_of_many_texts_are_encoded_together(spark):
    own = bpe.encoder(bpe.read_ranks(spark, jobs.ranks_path()))

    class Counting:
        calls = 0

        def encode_texts(self, texts):
            self.calls += 1
            return own.encode_texts(texts)

    counting, texts = Counting(), [prose(100 + 10 * i, i) for i in range(20)]
    trees = token_counts.CountTree.of_texts(texts, counting)
    token_counts.CountTree.edit_texts(trees, [[(50, 60, "new"), (3, 4, " x ")][:i % 3] for i in range(20)])
    assert counting.calls == 3
    for i, (tree, text) in enumerate(zip(trees, texts)):
        alone = token_counts.CountTree(text, own)
        first = alone.encoded
        for edit in [(50, 60, "new"), (3, 4, " x ")][:i % 3]:
            alone.edit(*edit)
        assert (tree.text, tree.count, tree.encoded) == (alone.text, alone.count, alone.encoded - first)


def test_side_by_side_numbers_are_told_apart():
    # Made-up numbers with valid check digits.
    card, phone = "4417744280351547", "+1 (843) 555-4223"
    lessons = [card, phone, "129.38.82.176", "12 34 5678", "+44 20 5550 1234", "4179672074533673"] * 3
    weights = personal_data.fit(lessons)
    base, spans = personal_data.find_spans(f"x {phone} {card} y a@b.cd", weights)
    assert [personal_data.KINDS[s.kind] for s in base] == ["email"]
    assert [(personal_data.KINDS[s.kind], s.start) for s in spans] == [("phone", 2), ("card", 20), ("email", 39)]


def test_overlapping_numbers_are_masked_whole():
    # A made-up address and a card number for tests; the card pattern begins inside the address.
    text = "x 10.0.0.18 4111111111111111 y"
    assert personal_data.mask(text, {}) == "x <ip><card> y"
    assert personal_data.redactions(text) == [(2, 11, "<ip>"), (11, 28, "<card>")]


def test_statistics_equal_a_plain_count(spark):
    texts = ["a b c a b c a b", "x\nx\n \ny\nx", "#a $b% | <c>", " é  ü ", "", None, "a a a a", "\tq w e\r\nq w e\r\n", "a b\r\na b\r\n", "\ta b\na b"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in outliers.text_statistics(docs).collect():
        text = row.text or ""
        words = re.findall(r"[^ \t-\r]+", text)
        runs = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        repeated = {k + j for k, run in enumerate(runs) if runs.count(run) > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_held_out_accuracy(spark):
    folder = data_dir("sf0.1")
    docs = jobs.read_table(spark, folder, "documents").select("doc_id", "lang")
    found = jobs.language_job(spark, folder).where("held_out").join(docs, "doc_id")
    assert found.where("lang = lang_pred").count() > 0.98 * found.count()
    labels = jobs.read_table(spark, folder, "labels")
    scored = jobs.toxicity_job(spark, folder).where("held_out").join(labels, "doc_id").toPandas()
    assert scored[scored.toxic == 0].predicted.mean() < 0.05 and scored[scored.toxic == 1].predicted.mean() > 0.7
    graded = jobs.quality_grades_job(spark, folder).join(labels, "doc_id").toPandas()
    assert graded[graded.quality == 1].selected.mean() > 0.98 and graded[graded.quality == 0].selected.mean() < 0.1


def test_outliers_are_the_poor_texts(spark):
    folder = data_dir("sf0.1")
    judged = jobs.quality_rules_job(spark, folder).where("NOT base_failed")
    # No label was used to judge the texts, so all are held out.
    kept = judged.join(jobs.read_table(spark, folder, "labels"), "doc_id").groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share"))
    shares = {r.quality: r.share for r in kept.collect()}
    assert shares[1] > 0.995 and shares[0] < 0.02


def test_inserted_characters_do_not_hide_an_insult():
    # Made-up sentences; "moron" and "idiot" stand for words of toxic texts.
    texts = [prose(40, k) + (f" {('moron', 'idiot')[k % 4 // 2]} " if k % 2 else " ") + prose(20, 500 + k) for k in range(160)]
    model = toxicity.fit(next(vocabularies(pa.array(texts))), np.arange(160) % 2 == 1)
    scores = toxicity.document_scores(model, pa.array([prose(50, 900), prose(50, 901) + " id-iot", "what a mo.ron", prose(50, 902)]))
    assert min(scores[1], scores[2]) > max(scores[0], scores[3])


def test_pipeline_drops_copies_and_leaks(spark, scratch_dir):
    import corpus_pipeline
    folder = os.path.join(scratch_dir, "pipeline")
    item = prose(40, 700)
    # The e-mail address is made up.
    rows = [(k, prose(200, 800 + k % 20), "en", "s", 1) for k in range(25)] + [
        (30, f"{prose(60, 990)}.\n{item}", "en", "s", 1), (31, prose(50, 991) + " me@site.example", "en", "s", 1), (32, None, "en", "s", 1)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long") \
        .write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    out = corpus_pipeline.run(spark, folder)
    assert sorted(r.doc_id for r in out.collect()) == [*range(20), 31]
    texts = {r.doc_id: r.text for r in bpe.detokenize(out, jobs.ranks_path()).collect()}
    assert texts[31].endswith(" <email>") and texts[0] == prose(200, 800)
