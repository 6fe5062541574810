"""Toxicity of texts with a subsequence string kernel and Nyström landmarks.

The kernel of two words counts common subsequences of three and four characters,
where each skipped character halves the weight. Insults
with dropped, inserted or separating characters therefore stay close to the
plain form. Landmark words span a small feature space (Nyström approximation)
in which a linear support vector machine is trained. Because a subsequence's
weight in that machine is a fixed number, scoring a word is a table look-up.

Labels hold for whole texts, while a few words make a text toxic. The machine is
trained on words by multiple-instance rounds: a text scores as its most toxic
word, and each round takes the highest words of toxic texts and of wrongly
accused clean ones.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crowdlens.llm.tables import map_text
from crowdlens.llm.words import Vocabulary, vocabularies

#: Distances between the characters of a subsequence.
GAPS = [(1, 1), (1, 2), (2, 1), (1, 3), (2, 2), (3, 1),
        (1, 1, 1), (2, 1, 1), (1, 2, 1), (1, 1, 2)]
DECAY = 0.5
#: Weight of broken spellings in the probability, relative to toxic texts.
BROKEN_SHARE = 0.3
_SYMBOLS = 64
#: Subsequences are numbered by a hash below this.
_KEYS = 1 << 20


class Model(NamedTuple):
    """Weight of each subsequence, bias, and slope and offset of the probability."""

    weights: np.ndarray
    bias: float
    slope: float
    offset: float


def _symbols(codes: np.ndarray) -> np.ndarray:
    """64 classes of characters: letters a-z, digits, other ASCII, and groups of the rest."""
    table = np.full(128, 28, np.int64)
    table[97:123] = np.arange(1, 27)
    table[48:58] = 27
    return np.where(codes < 128, table[np.minimum(codes, 127)], 31 + codes.astype(np.int64) % 33)


def without_separators(codes: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words without ASCII punctuation between two letters, as in "i.d.i-o.t"."""
    letter = (codes >= 97) & (codes <= 122) | (codes > 127)
    mark = (codes < 128) & ~letter & ~((codes >= 48) & (codes <= 57))
    size = np.diff(np.concatenate([[0], ends]))
    word = np.repeat(np.arange(len(ends)), size)
    place = np.arange(len(codes))
    # The nearest letter on each side must belong to the same word.
    left = np.maximum.accumulate(np.where(letter, place, -1)) if len(codes) else place
    right = np.minimum.accumulate(np.where(letter, place, len(codes))[::-1])[::-1] if len(codes) else place
    inner = mark & (left >= 0) & (right < len(codes))
    inner[inner] = (word[left[inner]] == word[inner]) & (word[right[inner]] == word[inner])
    return codes[~inner], np.cumsum(np.bincount(word[~inner], minlength=len(ends)))


def subsequences(codes: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Subsequences of each word with their weights: word, subsequence, weight.

    Marks stand before and after a word. Punctuation between letters is left out.
    The weights of a word have length 1.
    """
    codes, ends = without_separators(codes, ends)
    size = np.diff(np.concatenate([[0], ends]))
    word = np.repeat(np.arange(len(ends)), size + 2)
    chars = np.full(len(word), 30, np.int64)
    chars[np.cumsum(size + 2) - size - 2] = 29
    chars[np.arange(len(codes)) + 2 * np.repeat(np.arange(len(ends)), size) + 1] = _symbols(codes)
    words, keys, weights = [], [], []
    for gaps in GAPS:
        span = sum(gaps)
        count = max(len(chars) - span, 0)
        inside = np.flatnonzero(word[:count] == word[span:span + count])
        key, at = chars[inside], inside
        for gap in gaps:
            at = at + gap
            key = key * _SYMBOLS + chars[at]
        words.append(word[inside])
        keys.append(key if len(gaps) == 2 else (key * 0x9E3779B1 >> 12) % _KEYS)
        weights.append(np.full(len(inside), DECAY ** (span - len(gaps))))
    word, key, weight = map(np.concatenate, (words, keys, weights))
    norm = np.sqrt(np.bincount(word, weight ** 2, len(ends)))
    return word, key, weight / norm[word]


def word_scores(model: Model, codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Distance of each word from the separating plane; positive is toxic."""
    out = np.empty(len(ends))
    for low in range(0, len(ends), 1 << 15):
        part = ends[low:low + (1 << 15)]
        first = ends[low - 1] if low else 0
        word, key, weight = subsequences(codes[first:part[-1]], part - first)
        out[low:low + len(part)] = np.bincount(word, weight * model.weights[key], len(part)) + model.bias
    return out


def document_scores(model: Model, texts: pa.Array) -> np.ndarray:
    """Score of the most toxic word of each text; texts without words get the bias less 1."""
    out = np.full(len(texts), model.bias - 1.0)
    for part in vocabularies(texts):
        if len(part.word):
            score = word_scores(model, part.codes, part.ends)[part.word]
            opens = np.flatnonzero(np.concatenate([[True], part.doc[1:] != part.doc[:-1]]))
            out[part.first + part.doc[opens]] = np.maximum.reduceat(score, opens)
    return out


def _machine(features: np.ndarray, toxic: np.ndarray, amount: np.ndarray,
             cost: float = 1000.0) -> tuple[np.ndarray, float]:
    """Linear support vector machine with squared hinge loss, by Newton steps.

    Examples weigh in proportion to ``amount``; both classes have the same total weight.
    """
    x = np.column_stack([features, np.ones(len(features))])
    y = np.where(toxic, 1.0, -1.0)
    weight = cost * len(y) / 2 * amount / np.where(toxic, amount[toxic].sum(), amount[~toxic].sum())
    plane = np.zeros(x.shape[1])
    ridge = np.eye(x.shape[1])
    ridge[-1, -1] = 1e-3
    active = np.ones(len(y), bool)
    for _ in range(30):
        held = x[active] * weight[active, None]
        plane = np.linalg.solve(ridge + held.T @ x[active], held.T @ y[active])
        now = y * (x @ plane) < 1
        if (now == active).all():
            break
        active = now
    return plane[:-1], float(plane[-1])


def _one_of_each(doc: np.ndarray, word: np.ndarray, rows: int, count: int) -> np.ndarray:
    """Marks one text of each group of near copies, whose rare words would
    otherwise seem tied to the label of the group.

    Copies agree in the rare word that comes first in a random order.
    """
    rare = np.bincount(word, minlength=count)[word] <= max(2, rows // 20)
    first = np.full(rows, count)
    np.minimum.at(first, doc[rare], np.random.default_rng(5).permutation(count)[word[rare]])
    keep = first == count
    keep[np.unique(first, return_index=True)[1]] = True
    return keep


def _joined(words: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all words, and where each ends."""
    return np.concatenate(words), np.cumsum([len(w) for w in words])


def fit(part: Vocabulary, toxic: np.ndarray, landmarks: int = 300, rounds: int = 4) -> Model:
    """Fit on the distinct words of labelled texts; ``toxic`` has one value per text."""
    rows, count = part.last - part.first, len(part.ends)
    pair = np.unique(part.doc * count + part.word) if count else np.zeros(0, np.int64)
    doc, word = pair // max(count, 1), pair % max(count, 1)
    single = _one_of_each(doc, word, rows, count)
    doc, word = doc[single[doc]], word[single[doc]]
    bad = np.bincount(word, toxic[doc], count)
    good = np.bincount(word, ~toxic[doc], count)
    if not toxic[single].any() or toxic[single].all() or not count:
        return Model(np.zeros(_KEYS), 0.0, 0.0, float(np.log((toxic.sum() + .5) / ((~toxic).sum() + .5))))
    # How many standard deviations a word occurs in more toxic texts than its share.
    share = toxic[single].mean()
    lift = (bad - (bad + good) * share) / np.sqrt(np.maximum(bad + good, 1) * share * (1 - share))
    lift[(bad + 0.5) * (1 - share) < 8 * (good + 0.5) * share] = 0
    rng = np.random.default_rng(3)
    # Landmarks: the words most tied to toxic texts, and ordinary words.
    telling = np.argsort(-lift, kind="stable")[:landmarks * 2 // 3]
    common = rng.permutation(np.flatnonzero(good > 0))[:landmarks - len(telling)]
    chosen = np.unique(np.concatenate([telling, common]))
    starts = np.concatenate([[0], part.ends[:-1]])

    def spelled(words: np.ndarray) -> list[np.ndarray]:
        return [part.codes[starts[w]:part.ends[w]] for w in words]

    def parts(words: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return subsequences(*_joined(words))

    # Only subsequences of landmarks count in a kernel with them.
    known = np.unique(parts(spelled(chosen))[1])

    def vectors(words: list[np.ndarray]) -> np.ndarray:
        at, key, weight = parts(words)
        place = np.minimum(np.searchsorted(known, key), len(known) - 1)
        hit = known[place] == key
        return np.bincount(at[hit] * len(known) + place[hit], weight[hit],
                           len(words) * len(known)).reshape(len(words), -1)

    base = vectors(spelled(chosen))
    values, axes = np.linalg.eigh(base @ base.T)
    keep = values > 1e-6 * values.max()
    root = axes[:, keep] / np.sqrt(values[keep])

    def features(words: list[np.ndarray]) -> np.ndarray:
        return np.concatenate([vectors(words[i:i + 512]) @ base.T for i in range(0, len(words), 512)]) @ root

    positive = np.flatnonzero((bad >= 3) & (lift > 5))
    if not len(positive):
        positive = telling[:10]
    negative = rng.permutation(np.setdiff1d(np.flatnonzero(good > 0), positive))[:6000]
    opens = np.flatnonzero(np.concatenate([[True], doc[1:] != doc[:-1]]))
    for _ in range(rounds):
        # Toxic words also teach with one or two characters put in, as in "idxioxt".
        plain = spelled(positive)
        split = [np.insert(w, at, rng.integers(97, 123, len(at))) for w in plain if len(w) > 4
                 for at in ([1], [2], [len(w) // 2], [len(w) - 2], [1, 3], [2, len(w) - 1], [2, 3], [1, len(w) - 2])]
        words = plain + split + spelled(negative)
        amount = np.concatenate([bad[positive], np.ones(len(split) + len(negative))])
        plane, bias = _machine(features(words), np.arange(len(words)) < len(plain) + len(split), amount)
        weights = np.zeros(_KEYS)
        weights[known] = base.T @ (root @ plane)
        model = Model(weights, bias, 1.0, 0.0)
        score = word_scores(model, part.codes, part.ends)
        top = np.full(rows, bias - 1.0)
        top[doc[opens]] = np.maximum.reduceat(score[word], opens)
        accused = np.unique(word[(score[word] > -0.5) & ~toxic[doc]])
        highest = np.unique(word[(score[word] >= top[doc]) & (score[word] > 0) & toxic[doc]])
        positive = np.union1d(positive, highest[lift[highest] > 4])
        negative = np.union1d(negative, np.setdiff1d(accused, positive)[:20_000])
    # Broken spellings are as toxic as plain ones, though they score lower and are rarer.
    broken = word_scores(model, *_joined(split)) if split else np.zeros(0)
    amount = np.concatenate([np.ones(single.sum()), np.full(len(broken), BROKEN_SHARE * toxic[single].sum() / max(len(broken), 1))])
    slope, offset = _probability(np.concatenate([top[single], broken]),
                                 np.concatenate([toxic[single], np.ones(len(broken), bool)]), amount)
    return model._replace(slope=slope, offset=offset)


def _probability(score: np.ndarray, toxic: np.ndarray, amount: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve through the weighted scores (Platt scaling)."""
    goal = np.where(toxic, (toxic.sum() + 1) / (toxic.sum() + 2), 1 / ((~toxic).sum() + 2))
    x, line = np.column_stack([score, np.ones(len(score))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        held = x * (amount * np.maximum(p * (1 - p), 1e-6))[:, None]
        line = line + np.linalg.solve(held.T @ x + 1e-3 * np.eye(2), x.T @ (amount * (goal - p)) - 1e-3 * line)
    return float(line[0]), float(line[1])


def learn_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", per_class: int = 2500, landmarks: int = 300) -> Model:
    """Learn from at most ``per_class`` documents labelled toxic (1) and as many clean ones (0).

    The sample takes the labels with the smallest hashes of their ids. Rows
    without a text or label teach nothing; a model without examples of both
    classes gives every text the same score.
    """
    order = F.xxhash64(F.col(id_col).cast("string"), F.lit("toxicity"))
    sides = [labels.where(F.col(label_col) == value).select(id_col, F.lit(value == 1).alias("is_toxic"))
             .orderBy(order, id_col).limit(per_class) for value in (1, 0)]
    # At most 2 * per_class ids are sent to the executors.
    rows = (docs.where(F.col(text_col).isNotNull()).select(id_col, F.col(text_col).cast("string").alias("words"))
            .join(F.broadcast(sides[0].union(sides[1])), id_col).orderBy(id_col).select("is_toxic", "words").toArrow())
    toxic = np.array(rows.column(0).to_pylist(), bool)
    texts = rows.column(1).combine_chunks() if rows.num_rows else pa.array([], pa.string())
    whole = list(vocabularies(texts, size=1 << 62))
    return fit(whole[0], toxic, landmarks) if whole else Model(np.zeros(_KEYS), 0.0, 0.0, -10.0)


def score_toxicity(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return the id, ``score`` (0 to 1, higher is more toxic) and ``margin``.

    Null and empty texts score as texts in which nothing toxic was found.
    Repeated rows give repeated results; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def function(_ids: pa.Array, texts: pa.Array) -> dict:
        known = shared.value
        margin = document_scores(known, texts)
        return {"score": 1 / (1 + np.exp(-np.clip(known.slope * margin + known.offset, -30, 30))), "margin": margin}

    return map_text(docs, function, [("score", T.DoubleType()), ("margin", T.DoubleType())], id_col, text_col)
