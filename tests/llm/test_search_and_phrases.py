"""Vector search, hard negatives and phrases against brute-force versions."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from crowdlens.llm import hard_negatives, phrases, top_k

#: Clashing column names and a column that no operator reads.
VECTORS = "vec_id long, embedding array<double>, label int, score string, block string"


def made_up_vectors(count: int, seed: int, spread: float = 1.0) -> list[tuple]:
    """Vectors with zeros, exact copies and ties."""
    rng, rows = random.Random(seed), []
    for k in range(count):
        vector = [rng.choice([0.0, rng.gauss(0, spread)]) for _ in range(6)]
        rows.append((k, vector if k % 5 else [0.5, 0.5, 0.0, 0.0, -0.25, 1.0], rng.randrange(3), "x", None))
    return rows


def product(one: list[float], two: list[float]) -> int:
    return sum(math.floor(256 * a) * math.floor(256 * b) for a, b in zip(one, two))


ODD = [(900, None, 1, "x", None), (901, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1, "x", None), (902, [float("nan")] * 6, 1, "x", None),
       (903, [float("inf")] + [0.0] * 5, 1, "x", None), (None, [1.0] * 6, 1, "x", None), (905, [1.0, 2.0], 1, "x", None), (906, [], 2, "x", None)]


@pytest.mark.parametrize("spread", [1.0, 1e6, 1e15])
def test_top_k_equals_all_pairs(spark, spread):
    rows = made_up_vectors(300, 4, spread)
    frame = spark.createDataFrame(rows + rows[:7] + ODD, VECTORS)
    usable = [(i, v) for i, v, *_ in rows] + [(905, [1.0, 2.0]), (906, [])]
    bounded = lambda score: max(-(1 << 63), min((1 << 63) - 1, score))
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in top_k.top_k(frame, frame.where("vec_id % 10 = 0 OR vec_id > 899")).collect()}
    want = {}
    for i, v in usable:
        if i % 10 == 0 or i > 899:
            best = sorted((-bounded(product(v, w)), j) for j, w in usable if j != i)[:5]
            want |= {(i, rank): (j, -score) for rank, (score, j) in enumerate(best, 1)}
    assert got == want


def test_top_k_of_few_rows(spark):
    frame = spark.createDataFrame(made_up_vectors(3, 1), VECTORS)
    assert top_k.top_k(frame, frame).count() == 6 and top_k.top_k(frame.limit(0), frame.limit(0)).count() == 0


@pytest.mark.parametrize("centres", [2, 16])
def test_hard_negatives_equal_all_pairs(spark, centres):
    rows = made_up_vectors(400, 8)
    frame = spark.createDataFrame(rows + rows[:7] + ODD[:5] + [(907, [1.0] * 6, None, "x", None)], VECTORS)
    found = hard_negatives.mine_hard_negatives(frame, frame.where("vec_id % 20 = 0"), centres=centres, sample=100)
    got = {(r.anchor_id, r.positive_id, r.rank): (r.negative_id, r.positive_score, r.negative_score) for r in found.collect()}
    want = {}
    for i, v, label, *_ in rows[::20]:
        scores = sorted((-product(v, w), j, other) for j, w, other, *_ in rows if j != i)
        for top, positive, _ in [s for s in scores if s[2] == label][:5]:
            fitting = [(j, -s) for s, j, other in scores if other != label and 80 * -top <= 100 * -s <= 100 * -top][:5]
            want |= {(i, positive, rank): (j, -top, score) for rank, (j, score) in enumerate(fitting, 1)}
    assert got == want and len(want) > 100
    assert hard_negatives.mine_hard_negatives(frame.limit(0), frame.limit(0)).count() == 0


def plain_phrases(docs: list[tuple], least: int, top: int) -> dict:
    """The same phrases from counters over all runs of words."""
    counts: dict[str, Counter] = {}
    for lang, text in docs:
        own = counts.setdefault(lang or "und", Counter())
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            own.update(tuple(words[k:k + size]) for size in range(1, 5) for k in range(len(words) - size + 1))
    result = {}
    for lang, own in counts.items():
        total, rows = sum(v for k, v in own.items() if len(k) == 1), []
        common = {k: v for k, v in own.items() if len(k) > 1 and v >= least}
        for phrase, amount in common.items():
            inside = lambda longer: any(longer[k:k + len(phrase)] == phrase for k in range(len(longer) - len(phrase) + 1))
            if any(len(p) > len(phrase) and inside(p) and 100 * v >= 80 * amount for p, v in common.items()):
                continue
            score, cut = min((2_000_000 * amount // (own[phrase[:k]] + own[phrase[k:]]), k) for k in range(1, len(phrase)))
            rows.append((-score, -amount, " ".join(phrase).encode(), own[phrase[:cut]], own[phrase[cut:]]))
        result |= {(lang, rank): (p.decode(), -a, left, right, total, -s) for rank, (s, a, p, left, right) in enumerate(sorted(rows)[:top], 1)}
    return result


def test_phrases_equal_plain_counts(spark):
    # Made-up words; a few runs repeat often.
    rng = random.Random(6)
    words = ["lo", "Mi", "ra", "é", "tu-vo", "日本", "x1", "ka"]
    runs = [" ".join(rng.choice(words) for _ in range(rng.choice([2, 3, 4, 5]))) for _ in range(12)]
    texts = [rng.choice([" ", "  ", "\t", ", ", "\n"]).join(rng.choice(runs + words) for _ in range(40)) for _ in range(300)]
    docs = [(rng.choice(["en", "en", "de", None]), text) for text in texts] + [("en", None), ("fr", ""), ("en", "."), ("es", "lo mi " * 90_000)]
    docs += docs[:5]
    frame = spark.createDataFrame([(*d, "a", 1) for d in docs], "lang string, text string, phrase string, rank int")
    for least, top in ((30, 25), (3, 2000)):
        found = phrases.mine_phrases(frame, least=least, top=top).collect()
        got = {(r.lang, r.rank): (r.phrase, r.amount, r.left, r.right, r.words, r.score) for r in found}
        assert got == plain_phrases(docs, least, top) and len(got) > 50
    assert phrases.mine_phrases(frame.limit(0)).count() == 0
