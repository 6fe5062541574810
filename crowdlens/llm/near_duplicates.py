"""Near-duplicate documents by circulant MinHash with exact verification.

Two permutations serve all coordinates of a signature (C-MinHash): the first
scatters the shingles over the positions of a ring, the second ranks the
positions, and coordinate k is the least rank among the document's positions
moved on by k. Bands of coordinates propose candidates; a link counts only
after the Jaccard similarity of the two full shingle sets is computed.

Work stays in proportion to the texts even for very large groups of copies:

1. Documents with equal shingle sets are one text, carried by its smallest id.
2. In each bucket of equal bands every text is compared with one centre, the
   text that shares most buckets with others.
3. Where the buckets of a centre still hold more than one component, the texts
   outside the centre's component are compared with all others, in blocks.

Before two texts are fetched and compared, one bit of each coordinate tells
whether they can be similar enough at all (b-bit minwise hashing).

So no link between different texts is lost to a centre that is not similar to
both, and members of one component are never paired with each other again.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crowdlens.llm.components import connected_components
from crowdlens.llm.tables import map_text, semi_join, stored
from crowdlens.llm.words import distinct_by_doc, mix, shingles, slice_words, slices, text_bytes

#: Positions of the ring over which shingles are scattered.
RING = 1 << 21
#: Characters of the texts that meet another block at once.
BLOCK_CHARS = 1 << 17


@lru_cache(maxsize=2)
def _ranks(coordinates: int) -> np.ndarray:
    """Row p holds the ranks of positions p, p + 1, ... for all coordinates."""
    ranks = np.random.default_rng(7).permutation(RING).astype(np.int32)
    ring = np.concatenate([ranks, ranks[:coordinates]])
    return np.lib.stride_tricks.sliding_window_view(ring, coordinates)


def minhash(doc: np.ndarray, hashes: np.ndarray, coordinates: int) -> np.ndarray:
    """Signatures, one row per run of equal ``doc``, of distinct shingle hashes."""
    position = (mix(hashes, 11) & np.uint64(RING - 1)).astype(np.int64)
    opens = np.flatnonzero(np.concatenate([[True], doc[1:] != doc[:-1]])) if len(doc) else np.zeros(0, np.int64)
    out = np.full((len(opens), coordinates), RING, np.int32)
    row = np.repeat(np.arange(len(opens)), np.diff(np.append(opens, len(doc))))
    for low in range(0, len(doc), 1 << 14):
        part = _ranks(coordinates)[position[low:low + (1 << 14)]]
        rows = row[low:low + (1 << 14)]
        first = np.flatnonzero(np.concatenate([[True], rows[1:] != rows[:-1]]))
        least = np.minimum.reduceat(part, first, axis=0)
        out[rows[first]] = np.minimum(out[rows[first]], least)
    return out


def signatures(docs: DataFrame, words: int, bands: int, rows: int,
               id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: number of distinct shingles, a 128-bit hash of their set,
    one 64-bit key per band and the lowest bit of each coordinate, 64 to a
    number (both empty for a document without words)."""

    def function(_ids: pa.Array, texts: pa.Array) -> dict:
        data, offsets = text_bytes(texts)
        size = len(offsets) - 1
        count, one, two = np.zeros(size, np.int64), np.zeros(size, np.uint64), np.zeros(size, np.uint64)
        keys = np.zeros((size, bands), np.uint64)
        bits = np.zeros((size, -(-bands * rows // 64) * 64), np.uint8)
        for first, last in slices(offsets):
            run, doc, _ = shingles(slice_words(data, offsets, first, last), words)
            doc, run = distinct_by_doc(doc, run)
            if not len(doc):
                continue
            opens = np.flatnonzero(np.concatenate([[True], doc[1:] != doc[:-1]]))
            at = first + doc[opens]
            count[at] = np.diff(np.append(opens, len(doc)))
            one[at] = np.add.reduceat(mix(run, 1), opens)
            two[at] = np.add.reduceat(mix(run, 2), opens)
            signed = minhash(doc, run, bands * rows)
            bits[at, :bands * rows] = signed & 1
            parts = signed.reshape(-1, bands, rows).astype(np.uint64)
            key = np.arange(bands, dtype=np.uint64)[None, :] + np.zeros((len(at), 1), np.uint64)
            for k in range(rows):
                key = mix(key + parts[:, :, k], k + 1)
            keys[at] = key
        sketch = np.packbits(bits, axis=1).view(np.int64)
        return {"n_shingles": count, "set_1": one.view(np.int64), "set_2": two.view(np.int64),
                "bands": _lists(keys.view(np.int64), count > 0), "sketch": _lists(sketch, count > 0)}

    long = T.LongType()
    return map_text(docs, function, [("n_shingles", long), ("set_1", long), ("set_2", long),
                                     ("bands", T.ArrayType(long)), ("sketch", T.ArrayType(long))], id_col, text_col)


def _lists(rows: np.ndarray, full: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as lists, empty where not ``full``."""
    ends = np.concatenate([[0], np.cumsum(np.where(full, rows.shape[1], 0))]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(rows[full].ravel()))


def _may_link(percent: int, coordinates: int, one: tuple[str, str], two: tuple[str, str]) -> str:
    """SQL condition on (size, sketch) columns of two texts that similar texts meet.

    Sizes of similar sets differ by ``percent`` at most. Each sketch bit differs
    with chance (1 - similarity) / 2; the limit lies 5.2 standard deviations
    above the mean at the least similarity, which one similar pair in ten
    million exceeds.
    """
    p = (1 - percent / 100) / 2
    limit = int(coordinates * p + 5.2 * (coordinates * p * (1 - p)) ** 0.5) + 1
    differ = " + ".join(f"bit_count({one[1]}[{k}] ^ {two[1]}[{k}])" for k in range(-(-coordinates // 64)))
    return (f"100 * least({one[0]}, {two[0]}) >= {percent} * greatest({one[0]}, {two[0]}) "
            f"AND {differ} <= {limit}")


def _sets(column: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The full shingle sets of texts, one after the other, and where each begins."""
    data, offsets = text_bytes(column)
    parts, sizes = [np.zeros(0, np.uint64)], np.zeros(len(column), np.int64)
    for first, last in slices(offsets):
        run, doc, _ = shingles(slice_words(data, offsets, first, last), words)
        doc, run = distinct_by_doc(doc, run)
        parts.append(run)
        sizes[first:last] = np.bincount(doc, minlength=last - first)
    return np.concatenate(parts), np.concatenate([[0], np.cumsum(sizes)])


def similar_pairs(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The rows (a, b) of ``pairs`` whose texts share enough of their full shingle sets.

    ``texts`` holds ``id`` and ``text``.
    """

    def verify(batches):
        for batch in batches:
            (one, at), (two, bt) = _sets(batch.column(2), words), _sets(batch.column(3), words)
            keep = np.zeros(batch.num_rows, bool)
            for i in range(batch.num_rows):
                both = np.concatenate([one[at[i]:at[i + 1]], two[bt[i]:bt[i + 1]]])
                both.sort()
                shared = int(np.count_nonzero(both[1:] == both[:-1]))
                keep[i] = shared > 0 and 100 * shared >= percent * (len(both) - shared)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(keep))

    left = texts.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
    schema = T.StructType([pairs.schema["a"], pairs.schema["b"]])
    return pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b").mapInArrow(verify, schema)


def similar_in_groups(groups: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) between texts of different components in the same group.

    ``groups`` holds ``centre``, ``rep``, ``component`` and ``main``, the
    centre's component. Members are dealt into blocks of about ``BLOCK_CHARS``
    characters; each block of texts outside the main component meets each block
    of its group, so neither a task nor a row grows with the group.
    """
    member = groups.join(texts.withColumnRenamed("id", "rep"), "rep").withColumn("outside", F.expr("component <> main"))
    blocks = member.groupBy("centre", "outside").agg(
        F.ceil(F.sum(F.length("text") + 64) / BLOCK_CHARS).cast("int").alias("blocks"))
    block = (member.join(blocks, ["centre", "outside"])
             .withColumn("block", F.pmod(F.xxhash64("rep"), "blocks"))
             .groupBy("centre", "outside", "block")
             .agg(F.collect_list(F.struct("rep", "component", "text")).alias("members")))
    block = stored(block, "blocks")
    left = block.where("outside").select("centre", F.col("block").alias("left_block"), F.col("members").alias("left"))
    # Two blocks outside the main component meet once.
    met = left.join(block, "centre").where("NOT outside OR left_block <= block").select("left", "members")

    def compare(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                one, two = (batch.column(k).slice(i, 1).flatten() for k in (0, 1))
                x, y = _linked(_sets(one.field(2), words), _sets(two.field(2), words), percent)
                found = pa.RecordBatch.from_arrays([one.field(0).take(pa.array(x)), two.field(0).take(pa.array(y))],
                                                   names=["a", "b"])
                other = pc.not_equal(one.field(1).take(pa.array(x)), two.field(1).take(pa.array(y)))
                yield found.filter(other)

    kind = groups.schema["rep"].dataType
    return met.mapInArrow(compare, T.StructType([T.StructField("a", kind), T.StructField("b", kind)]))


def _linked(one: tuple[np.ndarray, np.ndarray], two: tuple[np.ndarray, np.ndarray],
            percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of all similar pairs between two blocks of sets."""
    (a, at), (b, bt) = one, two
    shared = np.intersect1d(a, b)
    counts = np.zeros((len(at) - 1, len(bt) - 1), np.float32)
    rows = [np.repeat(np.arange(len(t) - 1), np.diff(t)) for t in (at, bt)]
    for low in range(0, len(shared), 1 << 14):
        part = shared[low:low + (1 << 14)]
        held = []
        for values, row, size in ((a, rows[0], len(at) - 1), (b, rows[1], len(bt) - 1)):
            place = np.minimum(np.searchsorted(part, values), len(part) - 1)
            hit = part[place] == values
            table = np.zeros((size, len(part)), np.float32)
            table[row[hit], place[hit]] = 1
            held.append(table)
        counts += held[0] @ held[1].T
    union = np.diff(at)[:, None] + np.diff(bt)[None, :] - counts
    return np.nonzero((counts > 0) & (100 * counts.astype(np.float64) >= percent * union))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                    percent: int = 80, bands: int = 32, rows: int = 5) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles are at least ``percent`` % similar.

    Returns one row per input row: the id, ``n_shingles``, ``component_id`` (the
    smallest id reachable over links, itself included) and ``kept`` (whether it
    is that smallest id). A text without words (null, empty or white space) has
    no shingles and is linked with nothing. Rows that repeat an id count as one
    document. A null id is returned with a null component and kept. Other
    columns of ``docs`` are not read. At the default 32 bands of 5 rows a pair
    at exactly 80 % is missed with a chance of 3 in a million, more similar
    ones less.
    """
    signed = stored(signatures(docs, words, bands, rows, id_col, text_col).withColumnRenamed(id_col, "id"), "signatures")
    known = signed.where("n_shingles > 0 AND id IS NOT NULL")
    group = ["set_1", "set_2", "n_shingles"]
    # Written first, so that the join with a set that very many documents share can be split.
    texts = stored(known.groupBy(*group).agg(F.min("id").alias("rep")), "sets")
    copies = known.select("id", *group).join(texts, group).select("id", "rep", "n_shingles").distinct()
    reps = known.join(texts.select("rep"), known.id == F.col("rep"), "left_semi")

    entries = reps.select(F.explode("bands").alias("bucket"), F.col("id").alias("rep"))
    shared = entries.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    buckets = stored(entries.join(shared, "bucket"), "buckets")
    ranked = stored(buckets.groupBy("rep").agg(F.sum("size").alias("rank"))
                    .join(reps.select(F.col("id").alias("rep"), F.col("n_shingles").alias("n"), "sketch")
                          .dropDuplicates(["rep"]), "rep"), "ranked")
    members = buckets.join(ranked, "rep")
    centres = (members.groupBy("bucket").agg(F.max(F.struct("rank", "rep", "n", "sketch")).alias("c"))
               .select("bucket", F.col("c.rep").alias("centre"), F.col("c.n").alias("c_n"),
                       F.col("c.sketch").alias("c_sketch")))
    first = stored(members.join(centres, "bucket").where("rep <> centre")
                   .where(_may_link(percent, bands * rows, ("n", "sketch"), ("c_n", "c_sketch")))
                   .select(F.greatest("rep", "centre").alias("a"), F.least("rep", "centre").alias("b")).distinct(), "pairs")

    wanted = stored(semi_join(docs.select(id_col, F.col(text_col).cast("string").alias("text")),
                              ranked.select(F.col("rep").alias(id_col)), id_col)
                    .dropDuplicates([id_col]).withColumnRenamed(id_col, "id"), "texts")
    links = stored(similar_pairs(first, wanted, words, percent), "links")

    label = connected_components(links).select(F.col("node").alias("rep"), "component")
    around = (buckets.join(centres.select("bucket", "centre"), "bucket").select("centre", "rep").distinct()
              .join(label, "rep", "left").withColumn("component", F.coalesce("component", "rep")))
    mixed = (around.groupBy("centre").agg(F.min("component").alias("x"), F.max("component").alias("y"),
                                          F.max(F.expr("if(rep = centre, component, null)")).alias("main"))
             .where("x <> y").select("centre", "main"))
    rest = stored(similar_in_groups(around.join(mixed, "centre"), wanted, words, percent), "links")
    links = links.unionByName(rest)
    label = connected_components(links).select(F.col("node").alias("rep"), "component")

    grouped = (copies.join(label, "rep", "left")
               .select("id", F.coalesce("component", "rep").alias("component_id")))
    return (signed.select("id", "n_shingles").join(grouped.groupBy("id").agg(F.min("component_id").alias("component_id")),
                                                  "id", "left")
            .withColumn("component_id", F.coalesce("component_id", "id"))
            .select(F.col("id").alias(id_col), "n_shingles", "component_id",
                    F.col("id").eqNullSafe(F.col("component_id")).alias("kept")))
