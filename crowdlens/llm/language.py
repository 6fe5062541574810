"""Language identification with character language models.

One interpolated Kneser-Ney model per language scores the letters of each word
given up to three characters before them. All models share sorted arrays of
n-gram hashes, found by binary search, with one column of weights per language.
A document gets the language with the lowest cross-entropy per character; one
whose cross-entropy lies above what texts of that language reach is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crowdlens.llm.tables import map_text
from crowdlens.llm.words import letters_only, mix, slices, sums_by_doc, text_bytes, vocabularies

UNKNOWN = "und"
#: Longer texts are left out of the training sample, which the driver holds.
LONGEST = 1 << 17
#: Words scored together, which bounds the memory of their n-grams.
WORDS_AT_ONCE = 1 << 14
_EDGE = 32  # a space stands at both ends of a word


class Models(NamedTuple):
    """Per order: sorted n-gram hashes, discounted probabilities, and the weight
    that the n-gram as a context leaves to the lower order."""

    languages: list[str]
    grams: list[np.ndarray]
    share: list[np.ndarray]
    rest: list[np.ndarray]
    floor: np.ndarray
    limit: np.ndarray


def _framed(codes: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Characters with an edge before and after each word, and each one's word."""
    size = np.diff(np.concatenate([[0], ends]))
    out = np.full(len(codes) + 2 * len(ends), _EDGE, np.uint64)
    word = np.repeat(np.arange(len(ends)), size + 2)
    inner = np.arange(len(codes)) + 2 * np.repeat(np.arange(len(ends)), size) + 1
    out[inner] = codes
    return out, word


def _grams(chars: np.ndarray, word: np.ndarray, order: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For n = 1 to ``order``: hashes of the n characters up to each position, and
    whether they lie within one word."""
    out, run, inside = [], np.zeros(len(chars), np.uint64), np.ones(len(chars), bool)
    for n in range(order):
        before = np.concatenate([np.zeros(n, np.uint64), chars[:len(chars) - n]])
        run = run + mix(before, 100 + n)
        if n:
            inside = inside & np.concatenate([np.zeros(n, bool), word[n:] == word[:-n]])[:len(chars)]
        out.append((run, inside))
    return out


def fit_models(words: dict[str, tuple[np.ndarray, np.ndarray, np.ndarray]], order: int = 4,
               discount: float = 0.75) -> Models:
    """Fit one model per language from its distinct words: code points, ends, counts."""
    languages = sorted(words)
    found: list[list[tuple]] = [[] for _ in range(order)]
    for code in languages:
        codes, ends, counts = words[code]
        chars, word = _framed(codes, ends)
        weight = counts[word].astype(np.float64)
        grams = _grams(chars, word, order)
        seen = None
        for n in reversed(range(order)):
            run, inside = grams[n]
            # An edge before a word is a context, never predicted.
            inside = inside & np.concatenate([[False], word[1:] == word[:-1]])
            context = np.concatenate([[np.uint64(0)], grams[n - 1][0][:-1]]) if n else np.zeros(len(run), np.uint64)
            keys, at, back = np.unique(run[inside], return_index=True, return_inverse=True)
            where = np.flatnonzero(inside)[at]
            if n == order - 1:
                amount = np.bincount(back, weight[inside], len(keys))
            else:
                # Below the highest order, a gram counts once for each character seen before it.
                amount = np.bincount(np.searchsorted(keys, run[seen]), minlength=len(keys)).astype(np.float64)
                opening = amount == 0
                amount[opening] = np.bincount(back, weight[inside], len(keys))[opening]
            seen = where
            found[n].append((keys, context[where], amount))
    grams, share, rest = [], [], []
    floor = np.zeros(len(languages))
    for n in range(order):
        keys = np.unique(np.concatenate([k for k, _, _ in found[n]]))
        part = np.zeros((len(keys), len(languages)), np.float32)
        for j, (own, context, amount) in enumerate(found[n]):
            which, back = np.unique(context, return_inverse=True)
            total = np.bincount(back, amount)
            kinds = np.bincount(back)
            part[np.searchsorted(keys, own), j] = np.maximum(amount - discount, 0) / total[back]
            left = discount * kinds / total
            if n == 0:
                floor[j] = left[0]
            else:
                place = np.minimum(np.searchsorted(grams[n - 1], which), len(grams[n - 1]) - 1)
                hit = grams[n - 1][place] == which
                rest[n - 1][place[hit], j] = left[hit]
        grams.append(keys)
        share.append(part)
        rest.append(np.ones((len(keys), len(languages)), np.float32))
    return Models(languages, grams, share, rest, floor / 4096, np.full(len(languages), np.inf))


def word_costs(models: Models, codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Bits that each language needs for each word and the edge after it."""
    if len(ends) > WORDS_AT_ONCE:
        return np.concatenate([word_costs(models, codes[ends[low - 1] if low else 0:part[-1]], part - (ends[low - 1] if low else 0))
                               for low in range(0, len(ends), WORDS_AT_ONCE) for part in [ends[low:low + WORDS_AT_ONCE]]])
    chars, word = _framed(codes, ends)
    chance = np.broadcast_to(models.floor, (len(chars), len(models.languages))).astype(np.float32)
    left = None
    for n, (run, inside) in enumerate(_grams(chars, word, len(models.grams))):
        keys = models.grams[n]
        place = np.minimum(np.searchsorted(keys, run), len(keys) - 1)
        hit = (keys[place] == run) & inside
        if left is not None:
            chance = chance * left
        chance = chance + np.where(hit[:, None], models.share[n][place], 0)
        known = np.concatenate([[False], hit[:-1]])
        left = np.where(known[:, None], models.rest[n][np.concatenate([[0], place[:-1]])], 1)
    bits = -np.log2(np.maximum(chance, 1e-12))
    bits[np.concatenate([[True], word[1:] != word[:-1]])] = 0
    return np.add.reduceat(bits, np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]])), axis=0)


def entropies(models: Models, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bits per character for each text and language, and the characters scored."""
    bits, sizes = np.zeros((len(texts), len(models.languages))), np.zeros(len(texts))
    for part in vocabularies(texts, letters_only()):
        if not len(part.ends):
            continue
        cost = word_costs(models, part.codes, part.ends)
        size = np.diff(np.concatenate([[0], part.ends])) + 1.0
        rows = part.last - part.first
        bits[part.first:part.last] = sums_by_doc(part.doc, cost[part.word], rows)
        sizes[part.first:part.last] = sums_by_doc(part.doc, size[part.word], rows)
    return bits / np.maximum(sizes, 1)[:, None], sizes


def sample_by_language(docs: DataFrame, lang_col: str, id_col: str, per_language: int) -> DataFrame:
    """About ``per_language`` rows of each language, chosen by a hash of the id.

    One number per language reaches the driver, as do the models later.
    """
    counts = docs.where(F.col(lang_col).isNotNull()).groupBy(lang_col).count().orderBy(lang_col).collect()
    if not counts:
        return docs.limit(0)
    rows = F.create_map(*[F.lit(value) for row in counts for value in row])
    chance = F.pmod(F.xxhash64(F.col(id_col).cast("string"), F.lit("language")), F.lit(1_000_000))
    return docs.where(chance * rows[F.col(lang_col)] < F.lit(1_000_000 * per_language))


def learn_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                    per_language: int = 1500, order: int = 4, slack: float = 1.5) -> Models:
    """Learn the models from about ``per_language`` labelled documents per language.

    A tenth of the sample calibrates rejection: the limit of a language is its
    highest cross-entropy among them times ``slack``. Rows without a language
    or text teach nothing, nor do texts of more than ``LONGEST`` bytes.
    """
    rows = (sample_by_language(docs, lang_col, id_col, per_language)
            .where(F.octet_length(text_col) <= LONGEST).select(id_col, lang_col, text_col).toArrow())
    # The order in which the rows arrive depends on the partitions.
    rows = rows.take(pc.sort_indices(rows, [(id_col, "ascending"), (text_col, "ascending")]))
    codes = rows.column(1).to_pylist()
    held = np.arange(len(codes)) % 10 == 9
    texts = rows.column(2).combine_chunks() if rows.num_rows else pa.array([], pa.string())
    words = {}
    for code in sorted(set(codes)):
        own = np.array([c == code for c in codes])
        chosen = own & ~held if (own & ~held).any() else own
        parts = [p for p in vocabularies(texts.filter(pa.array(chosen)), letters_only()) if len(p.ends)]
        if parts:
            moved = np.cumsum([0, *[len(p.codes) for p in parts]])
            words[code] = (np.concatenate([p.codes for p in parts]),
                           np.concatenate([p.ends + m for p, m in zip(parts, moved)]),
                           np.concatenate([np.bincount(p.word, minlength=len(p.ends)) for p in parts]))
    if not words:
        return Models([], [], [], [], np.zeros(0), np.zeros(0))
    models = fit_models(words, order)
    check = held if held.any() else ~held
    bits, size = entropies(models, texts.filter(pa.array(check)))
    own = np.array(codes, object)[check]
    limit = [max([b[j] for b, c, n in zip(bits, own, size) if c == code and n >= 20], default=np.inf) * slack
             for j, code in enumerate(models.languages)]
    return models._replace(limit=np.array(limit))


def identify_language(docs: DataFrame, models: Models, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return the id, ``lang_pred``, ``score`` (0 to 1), ``bits`` per character and ``rejected``.

    A text that is null or has no letter gets ``und``, score 0 and is rejected,
    as is every text when no language was learned. Very long texts are read whole. ``rejected`` also marks
    texts of 20 characters or more that fit no language. Ties go to the
    language first in alphabetical order. Repeated rows give repeated results.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def function(_ids: pa.Array, texts: pa.Array) -> dict:
        known = shared.value
        if not known.languages:
            return {"lang_pred": [UNKNOWN] * len(texts), "score": np.zeros(len(texts)),
                    "bits": np.zeros(len(texts)), "rejected": np.ones(len(texts), bool)}
        return dict(zip(("lang_pred", "score", "bits", "rejected"), _judge(known, texts)))

    return map_text(docs, function, [("lang_pred", T.StringType()), ("score", T.DoubleType()),
                                     ("bits", T.DoubleType()), ("rejected", T.BooleanType())], id_col, text_col)


def _judge(models: Models, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Language, score, bits per character and rejection of each text."""
    bits, size = entropies(models, texts)
    best = bits.argmin(axis=1)
    low = bits[np.arange(len(bits)), best]
    odds = np.exp2(-(bits - low[:, None]) * np.minimum(size, 40)[:, None])
    letters = _has_letter(texts)
    names = np.where(letters, np.array(models.languages, object)[best], UNKNOWN)
    return (pa.array(names, pa.string()), np.where(letters, 1 / odds.sum(axis=1), 0.0), low,
            ~letters | ((size >= 20) & (low > models.limit[best])))


def _has_letter(texts: pa.Array) -> np.ndarray:
    """Whether each text has a letter, looked up slice by slice to need little memory."""
    data, offsets = text_bytes(texts)
    out = np.zeros(len(texts), bool)
    for first, last in slices(offsets):
        low, high = int(offsets[first]), int(offsets[last])
        filled = first + np.flatnonzero(np.diff(offsets[first:last + 1]))
        if len(filled):
            part = data[low:high]
            out[filled] = np.logical_or.reduceat(~letters_only()[part] & (part < 128), offsets[filled] - low)
    for i in np.flatnonzero(~out & (offsets[1:] > offsets[:-1])).tolist():
        out[i] = any(c.isalpha() for c in data[offsets[i]:offsets[i + 1]].tobytes().decode("utf-8", "replace"))
    return out


def keep_known_languages(docs: DataFrame, models: Models, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``identify_language`` doesn't reject, with all their columns.

    When no language was learned, every text with a letter stays.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)
    place = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known, texts = shared.value, batch.column(place).cast(pa.string())
            yield batch.filter(pa.array(~_judge(known, texts)[3] if known.languages else _has_letter(texts)))

    return docs.mapInArrow(run, docs.schema)
