"""Token counts that follow edits without encoding a text again.

A document is cut into leaves of several pieces each at places where the
tokenizer's pattern always splits: before a space that follows a non-space and
precedes a non-space. A segment tree keeps the characters and tokens below each
node. An edit replaces only the leaves it touches, widened to the next such
place, and the sums above them.

Trees are kept: a table holds each document with the characters and tokens of its
leaves, and edits turn such a table into the next one. Only a new document is ever
encoded whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from crowdlens.llm.bpe import Encoder, encoder, read_ranks
from crowdlens.llm.tables import map_text, stored

#: Characters of a new leaf, about.
LEAF_CHARS = 400
_CUT = regex.compile(r"(?<=\S) (?=\S)")
Edit = tuple[int, int, str]
#: Columns that keep a tree: characters and tokens of its leaves.
LEAVES = [("leaf_chars", T.ArrayType(T.IntegerType())), ("leaf_tokens", T.ArrayType(T.IntegerType()))]
#: Documents whose trees are in memory at once.
_AT_ONCE = 1024


class CountTree:
    """Token count of one text under edits."""

    def __init__(self, text: str, encode: Encoder) -> None:
        self.encode = encode
        leaves = self.cut(text)
        self.encoded = sum(map(len, leaves))
        self._build(leaves, self._count(leaves))

    @classmethod
    def of_texts(cls, texts: list[str], encode: Encoder) -> list[CountTree]:
        """Trees of many texts, whose leaves are encoded together."""
        cuts = [cls.cut(t) for t in texts]
        counts = iter([len(ids) // 4 for ids in encode.encode_texts([leaf for leaves in cuts for leaf in leaves])])
        trees = []
        for leaves in cuts:
            tree = cls.__new__(cls)
            tree.encode, tree.encoded = encode, 0
            tree._build(leaves, [next(counts) for _ in leaves])
            trees.append(tree)
        return trees

    @classmethod
    def kept(cls, text: str, chars: list[int], tokens: list[int], encode: Encoder) -> CountTree:
        """The tree of ``text`` from the numbers of its leaves; nothing is encoded."""
        tree, leaves, low = cls.__new__(cls), [], 0
        for size in chars:
            leaves.append(text[low:low + size])
            low += size
        tree.encode, tree.encoded = encode, 0
        tree._build(leaves, tokens)
        return tree

    def numbers(self) -> tuple[list[int], list[int]]:
        """Characters and tokens of the leaves, without those that edits have emptied."""
        full = [k for k, leaf in enumerate(self.leaves) if leaf] or [0]
        return [len(self.leaves[k]) for k in full], [self.tokens[self.width + k] for k in full]

    @staticmethod
    def cut(text: str) -> list[str]:
        """Leaves of about ``LEAF_CHARS`` characters, each split off at a safe place."""
        leaves, low = [], 0
        while len(text) - low > LEAF_CHARS:
            at = _CUT.search(text, low + LEAF_CHARS)
            if at is None:
                break
            leaves.append(text[low:at.start()])
            low = at.start()
        return [*leaves, text[low:]]

    def _count(self, leaves: list[str]) -> list[int]:
        return [len(ids) // 4 for ids in self.encode.encode_texts(leaves)]

    def _build(self, leaves: list[str], counts: list[int]) -> None:
        self.leaves = leaves
        self.width = 1 << max(0, (len(leaves) - 1).bit_length())
        fill = [0] * (self.width - len(leaves))
        self.tokens = [0] * self.width + counts + fill
        self.chars = [0] * self.width + [len(x) for x in leaves] + fill
        for node in range(self.width - 1, 0, -1):
            self._sum(node)

    def _sum(self, node: int) -> None:
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]

    def _find(self, place: int) -> tuple[int, int]:
        """The leaf that holds a character, and the characters before that leaf."""
        node, before = 1, 0
        while node < self.width:
            node *= 2
            if place >= before + self.chars[node] and self.chars[node + 1]:
                before += self.chars[node]
                node += 1
        return min(node - self.width, len(self.leaves) - 1), before

    @property
    def count(self) -> int:
        return self.tokens[1]

    @property
    def text(self) -> str:
        return "".join(self.leaves)

    def edit(self, start: int, end: int, replacement: str) -> None:
        """Replace the characters from ``start`` to ``end``."""
        self.edit_texts([self], [[(start, end, replacement)]])

    @staticmethod
    def edit_texts(trees: list[CountTree], edits: list[list[Edit]]) -> None:
        """Apply to each tree its edits in their order.

        The first edits of all trees are encoded together, then the second ones, and so on.
        """
        for turn in range(max(map(len, edits), default=0)):
            changes = [(tree, *tree._changed(*asked[turn])) for tree, asked in zip(trees, edits) if turn < len(asked)]
            counts = iter(changes[0][0]._count([leaf for *_, leaves in changes for leaf in leaves]))
            for tree, first, last, leaves in changes:
                tree._replace(first, last, leaves, [next(counts) for _ in leaves])

    def _changed(self, start: int, end: int, replacement: str) -> tuple[int, int, list[str]]:
        """The first and last leaf that an edit touches, and the leaves to put in their place."""
        size = self.chars[1]
        start = min(max(start, 0), size)
        end = min(max(end, start), size)
        first, before = self._find(start)
        last, _ = self._find(max(end - 1, start))
        held = "".join(self.leaves[first:last + 1])
        held = held[:start - before] + replacement + held[end - before:]
        # Both ends of the new part must again be places where the pattern always splits.
        while first > 0 and not (len(held) > 1 and held[0] == " " and not held[1].isspace()
                                 and self.leaves[first - 1] and not self.leaves[first - 1][-1].isspace()):
            first -= 1
            held = self.leaves[first] + held
        while last + 1 < len(self.leaves) and (not held or held[-1].isspace() or not self.leaves[last + 1]):
            last += 1
            held += self.leaves[last]
        return first, last, self.cut(held)

    def _replace(self, first: int, last: int, leaves: list[str], counts: list[int]) -> None:
        self.encoded += sum(map(len, leaves))
        if len(leaves) > last + 1 - first:
            old = self.tokens[self.width:self.width + len(self.leaves)]
            self._build(self.leaves[:first] + leaves + self.leaves[last + 1:], old[:first] + counts + old[last + 1:])
            return
        changed = set()
        for k in range(first, last + 1):
            part, count = (leaves[k - first], counts[k - first]) if k - first < len(leaves) else ("", 0)
            self.leaves[k] = part
            self.chars[self.width + k], self.tokens[self.width + k] = len(part), count
            changed.add((self.width + k) // 2)
        while changed and 0 not in changed:
            for node in changed:
                self._sum(node)
            changed = {node // 2 for node in changed}


def build_trees(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode documents once: the id, ``text`` and the columns of ``LEAVES``.

    Null stays null and counts as an empty text, which has one empty leaf. Repeated
    rows give repeated trees; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_ranks(docs.sparkSession, ranks_path))

    def function(_ids: pa.Array, texts: pa.Array) -> dict:
        own, kept = encoder(shared.value), []
        for low in range(0, len(texts), _AT_ONCE):
            part = [t or "" for t in texts.slice(low, _AT_ONCE).to_pylist()]
            kept += [tree.numbers() for tree in CountTree.of_texts(part, own)]
        return {"text": texts, **{name: pa.array([k[i] for k in kept], pa.list_(pa.int32())) for i, (name, _) in enumerate(LEAVES)}}

    return map_text(docs, function, [("text", T.StringType()), *LEAVES], id_col, text_col,
                    finish=lambda: encoder(shared.value).known.clear())


def edit_trees(trees: DataFrame, edits: Callable[[str], Iterable[Edit]], ranks_path: str,
               id_col: str = "doc_id") -> DataFrame:
    """Apply the edits that a rule asks for to documents with kept trees.

    ``edits(text)`` gives (start, end, replacement) in characters of the present
    text, none overlapping. Returns the columns of ``build_trees`` after the edits,
    to be stored for the next ones, with ``n_tokens`` (before), ``n_edits``,
    ``n_tokens_edited`` and ``chars_encoded`` (characters encoded again).
    """
    shared = trees.sparkSession.sparkContext.broadcast(read_ranks(trees.sparkSession, ranks_path))
    names = ("n_tokens", "n_edits", "n_tokens_edited", "chars_encoded")
    columns = [id_col, "text", *[name for name, _ in LEAVES]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(shared.value)
        for batch in batches:
            for low in range(0, batch.num_rows, _AT_ONCE):
                part = batch.slice(low, _AT_ONCE)
                texts, chars, tokens = [column.to_pylist() for column in part.columns[1:]]
                grown = [CountTree.kept(text or "", *numbers, own) for text, *numbers in zip(texts, chars, tokens)]
                before = [tree.count for tree in grown]
                # From the last to the first, so that earlier places stay valid.
                asked = [sorted(edits(text or ""), reverse=True) for text in texts]
                CountTree.edit_texts(grown, asked)
                texts = [tree.text if changes else text for tree, changes, text in zip(grown, asked, texts)]
                kept = [tree.numbers() for tree in grown]
                rows = [(old, len(changes), tree.count, tree.encoded) for old, changes, tree in zip(before, asked, grown)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(texts, pa.string()), *[pa.array([k[i] for k in kept], pa.list_(pa.int32())) for i in (0, 1)],
                     *[pa.array([r[k] for r in rows], pa.int64()) for k in range(len(names))]], names=[*columns, *names])
        own.known.clear()

    schema = T.StructType([trees.schema[id_col], T.StructField("text", T.StringType()),
                           *[T.StructField(name, kind) for name, kind in LEAVES],
                           *[T.StructField(name, T.LongType()) for name in names]])
    return trees.select(*columns).mapInArrow(run, schema)


def recount_tokens(docs: DataFrame, edits: Callable[[str], Iterable[Edit]], ranks_path: str,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token counts before and after edits: stores the trees of new documents, then edits them.

    Returns the id and the counts of ``edit_trees``. Null is an empty text; repeated
    rows give repeated results; other columns are not read.
    """
    trees = stored(build_trees(docs, ranks_path, id_col, text_col), "trees")
    return edit_trees(trees, edits, ranks_path, id_col).drop("text", *[name for name, _ in LEAVES])
