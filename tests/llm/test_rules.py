"""Short, empty and unusual texts: what the operators must leave alone and must not fail on."""

from __future__ import annotations

import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa

from crowdlens.llm import decontamination, language, personal_data, quality, repeated_passages, toxicity
from crowdlens.llm.words import vocabularies
from tests.llm.test_operators import prose

BASE = {"ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(text: str) -> set[tuple[str, int, int]]:
    """What the patterns find, by plain regular expressions over the whole text."""
    found = set()
    for kind, pattern in BASE.items():
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match.group())
            checked = sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits)))
            if (kind == "ip" and all(int(p[-9:]) <= 255 and not p[:-9].strip("0") for p in match.group().split("."))
                    or kind == "card" and 14 <= len(digits) <= 19 and checked % 10 == 0
                    or kind == "phone" and 10 <= len(digits) <= 15):
                found.add((kind, match.start(), match.end()))
    return found


def test_digits_with_any_separators_never_fail():
    # Made-up strings of digits, some with a card number for tests in between.
    rng = random.Random(8)
    weights = personal_data.fit(["4417744280351547", "129.38.82.176", "12 34 5678", "+44 20 5550 1234"])
    texts = ["see table 5 1.2.3 below", "pages 1-2.3.4", "at 3 1.10.2", "1.2.3." + "0" * 5000 + "7"]
    texts += ["".join(rng.choice("0123456789" * 2 + " .-+()x") for _ in range(rng.randrange(60))) for _ in range(4000)]
    texts += [f"{t[:20]} 4111 1111 1111 1111 {t[20:]}" for t in texts[4:400]]
    for text in texts:
        base, spans = personal_data.find_spans(text, weights)
        assert {(personal_data.KINDS[s.kind], s.start, s.end) for s in base} == plain_spans(text), text
        assert set(base) <= set(spans)


def test_a_short_item_needs_a_line_of_its_own(spark):
    items = [(1, "Yes"), (2, "Not now")]
    texts = ["yes we said so", "They asked. Yes! They left", "a\nnot now\nb", "do not now go", "Yes"]
    leaks = decontamination.find_benchmark_leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                                                 spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in leaks.collect()} == {(1, 1), (2, 2), (4, 1)}


def test_a_few_short_sentences_are_no_passage(spark):
    docs = spark.createDataFrame([(k, f"A. B. C. {prose(40, 300 + k)}") for k in range(5)], "doc_id long, text string")
    assert not repeated_passages.remove_repeated_passages(docs).count()


def test_passages_without_spaces_are_found(spark):
    # Made-up strings of Chinese characters.
    rng = random.Random(4)
    chinese = lambda count: "".join(chr(rng.randrange(0x4E00, 0x9000)) + "。" * (k % 12 == 11) for k in range(count))
    shared = chinese(60)
    docs = [(k, f"{chinese(36)}{shared}{chinese(36)}") for k in range(3)] + [(3, chinese(100))]
    removed = repeated_passages.remove_repeated_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id for r in removed} == {1, 2}
    assert all(r.text == docs[r.doc_id][1].replace(shared, "") for r in removed)


def test_texts_without_words_are_not_good():
    model = quality.fit(pa.array(["good fine text", "bad poor text"] * 20), np.array([1, 0] * 20))
    scores = quality.text_scores(model.weights, pa.array([" \t\n", "", None, "good"]))
    assert np.isnan(scores[:3]).all() and scores[3] == scores[3]


def test_white_space_is_not_selected(spark):
    docs = spark.createDataFrame([(k, "good fine text" if k % 2 else "bad poor text") for k in range(40)] + [(50, " \t "), (51, None)],
                                 "doc_id long, text string")
    ratings = docs.where("doc_id < 40").selectExpr("doc_id", "cast(doc_id % 2 AS int) AS grade")
    graded = {r.doc_id: r for r in quality.grade_quality(docs, quality.learn_quality(docs, ratings)).collect()}
    assert all(not graded[k].selected and graded[k].expected_grade == 0 for k in (50, 51)) and graded[1].selected


def test_unlabelled_documents_stay(spark):
    docs = spark.createDataFrame([(1, prose(30, 1), None), (2, "12 34", None), (3, None, None)], "doc_id long, text string, lang string")
    kept = language.keep_known_languages(docs, language.learn_languages(docs))
    assert [r.doc_id for r in kept.collect()] == [1]


def test_broken_insults_are_found():
    # Made-up sentences; "moron" and "idiot" stand for words of toxic texts.
    texts = [prose(40, k) + (f" {('moron', 'idiot')[k % 4 // 2]} " if k % 2 else " ") + prose(20, 500 + k) for k in range(300)]
    model = toxicity.fit(next(vocabularies(pa.array(texts))), np.arange(300) % 2 == 1)
    score = lambda rows: 1 / (1 + np.exp(-model.slope * toxicity.document_scores(model, pa.array(rows)) - model.offset))
    within = lambda words: [f"{prose(30, 900 + k)} {word} {prose(9, 950 + k)}" for k, word in enumerate(words)]
    clean = score([prose(50, 1000 + k) for k in range(200)])
    assert clean.max() < 0.5 < score(within(["i.d.i.o.t", "m-o-r-o-n", "mo*r*on", "IDIOT!", "(moron)", "idxiot"])).min()
    assert score(within(["idxioxt", "morxoxn", "ixdiozt"])).min() > clean.max()


def test_looking_for_letters_needs_little_memory():
    # Made-up texts, 8 MB in all.
    texts = pa.array(["12 34 ab " * 900, "", None, "12", "é", "7 8 " * 50] * 1000)
    tracemalloc.start()
    try:
        found = language._has_letter(texts)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found.tolist() == [True, False, False, False, True, False] * 1000
    assert peak < 32 << 20
