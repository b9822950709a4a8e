"""Token counts that follow edits without encoding the text again.

A tokenizer first splits a text into pre-tokens and then encodes each by itself.  Runs of
pre-tokens are the leaves of a tree whose nodes hold the characters and tokens below them.
After an edit, pre-tokens are read anew from a leaf border before it, where the edit can't have
changed anything, until one ends at an old leaf border behind it.  Only the leaves in
between and the sums above them change.
"""

from __future__ import annotations

import base64
from functools import cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame

from relaykit.llm.words import slices

LEAF = 64  # pre-tokens
REMEMBERED = 300_000  # pre-tokens in each of two generations that a Python worker keeps
LOOKS_AHEAD = 2  # characters from a pre-token's last one that can decide where it ends
# How the tokenizer splits a text.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MODEL = "byte_bpe_50k.tiktoken"


class Counter(dict):
    """Tokens of each pre-token, by a byte-level BPE's rank file."""

    def __init__(self, rank_file: str):
        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.split = regex.compile(SPLIT)
        self.older: dict[str, int] = {}

    def __missing__(self, piece: str) -> int:
        n = self.older.get(piece) or len(self.encoding.encode_ordinary(piece))
        if len(piece) <= 32:
            if len(self) >= REMEMBERED:
                self.older = dict(self)
                self.clear()
            self[piece] = n
        return n


@cache
def counter(rank_file: str) -> Counter:
    return Counter(rank_file)


class CountTree:
    """``chars`` and ``tokens`` are heaps: node 1 is the root, and node ``i`` has the children ``2i``
    and ``2i + 1``; the second half are the leaves."""

    def __init__(self, chars: np.ndarray, tokens: np.ndarray):
        self.chars, self.tokens = chars, tokens

    @classmethod
    def over(cls, lengths: np.ndarray, counts: np.ndarray) -> CountTree:
        """A tree over leaves of the given characters and tokens."""
        width = 1 << max(0, len(lengths) - 1).bit_length()
        heaps = []
        for leaves in (lengths, counts):
            heap = np.zeros(2 * width, np.int64)
            heap[width : width + len(leaves)] = leaves
            level = width
            while level > 1:
                heap[level // 2 : level] = heap[level : 2 * level].reshape(-1, 2).sum(axis=1)
                level //= 2
            heaps.append(heap)
        return cls(*heaps)

    @classmethod
    def of(cls, text: str, count: Counter) -> CountTree:
        return cls.over(*leaves_of(count.split.findall(text), count))

    @property
    def width(self) -> int:
        return len(self.chars) // 2

    @property
    def n_tokens(self) -> int:
        return int(self.tokens[1])

    def leaf_at(self, place: int) -> tuple[int, int]:
        """The leaf that holds a character, and where that leaf begins."""
        node, start = 1, 0
        while node < self.width:
            node *= 2
            if place - start >= self.chars[node] and self.chars[node + 1]:
                start += int(self.chars[node])
                node += 1
        return node - self.width, start

    def put(self, leaf: int, chars: int, tokens: int) -> None:
        node = leaf + self.width
        more, new = chars - self.chars[node], tokens - self.tokens[node]
        while node and (more or new):
            self.chars[node] += more
            self.tokens[node] += new
            node //= 2

    def edit(self, text: str, start: int, length: int, insert: str, count: Counter) -> tuple[str, int]:
        """Replace ``length`` characters from ``start`` on.  Returns the new text and how many of its
        characters were read again."""
        start = min(max(0, start), len(text))
        length = min(max(0, length), len(text) - start)
        edited = text[:start] + insert + text[start + length :]
        shift, until = len(insert) - length, start + len(insert)
        first, begin = self.leaf_at(max(0, start - LOOKS_AHEAD))
        last, border = first, begin + int(self.chars[self.width + first]) + shift
        pieces, end = [], begin
        for piece in count.split.finditer(edited, begin):
            pieces.append(piece[0])
            end = piece.end()
            while border < end and last + 1 < self.width:
                last += 1
                border += int(self.chars[self.width + last])
            if end >= until and end == border:
                break
        else:
            last = self.width - 1
        lengths, counts = leaves_of(pieces, count)
        if len(pieces) > 4 * LEAF and last - first + 1 < len(lengths):  # too much for these leaves
            old_chars, old_tokens = self.chars[self.width :], self.tokens[self.width :]
            grown = CountTree.over(np.concatenate((old_chars[:first], lengths, old_chars[last + 1 :])),
                                   np.concatenate((old_tokens[:first], counts, old_tokens[last + 1 :])))
            self.chars, self.tokens = grown.chars, grown.tokens
        else:
            self.put(first, int(lengths.sum()), int(counts.sum()))
            for leaf in range(first + 1, last + 1):
                self.put(leaf, 0, 0)
        return edited, end - begin


def leaves_of(pieces: list[str], count: Counter) -> tuple[np.ndarray, np.ndarray]:
    """Characters and tokens of every ``LEAF`` pre-tokens."""
    if not pieces:
        return np.zeros(1, np.int64), np.zeros(1, np.int64)
    starts = np.arange(0, len(pieces), LEAF)
    lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
    counts = np.fromiter(map(count.__getitem__, pieces), np.int64, len(pieces))
    return np.add.reduceat(lengths, starts), np.add.reduceat(counts, starts)


def counted(docs: DataFrame, rank_file: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens`` and the tree, ``tree_chars`` and ``tree_tokens``, that edits need.

    Null texts count as empty.  Columns of these names are replaced; all others pass through.
    """
    return _with_trees(docs.drop("n_tokens", "tree_chars", "tree_tokens", "recoded_chars"), rank_file, text_col, None)


def recounted(rows: DataFrame, rank_file: str, text_col: str = "text", edits_col: str = "edits") -> DataFrame:
    """Apply the edits of each row of a ``counted`` table to its text, its tree and ``n_tokens``.

    ``edits`` is an array of (start, length, insert) in characters, each for the text that the one
    before it left.  Places beyond the text are cut to it, and null means no change.  ``recoded_chars``
    says how many characters were read again.
    """
    return _with_trees(rows.drop("recoded_chars"), rank_file, text_col, edits_col)


def _with_trees(docs: DataFrame, rank_file: str, text_col: str, edits_col: str | None) -> DataFrame:
    made = ["n_tokens", "tree_chars", "tree_tokens", "recoded_chars"]
    passed = [c for c in docs.columns if c not in (*made, text_col, edits_col)]

    def rows(batches):
        count = counter(rank_file)
        for batch in batches:
            for part in slices(batch, text_col):
                texts, trees, again = part[text_col].fill_null("").to_pylist(), [], []
                if edits_col is None:
                    trees, again = [CountTree.of(text, count) for text in texts], [len(text) for text in texts]
                else:
                    for i, (chars, tokens, edits) in enumerate(zip(*(part[c].to_pylist() for c in ("tree_chars", "tree_tokens", edits_col)))):
                        tree, read = CountTree(np.array(chars), np.array(tokens)), 0
                        for edit in edits or []:
                            if edit:
                                texts[i], more = tree.edit(texts[i], edit["start"] or 0, edit["length"] or 0, edit["insert"] or "", count)
                                read += more
                        trees.append(tree), again.append(read)
                yield pa.RecordBatch.from_arrays(
                    [*(part[c] for c in passed), pa.array(texts, pa.string()), pa.array([t.n_tokens for t in trees], pa.int64()),
                     *(pa.array([getattr(t, c) for t in trees], pa.list_(pa.int64())) for c in ("chars", "tokens")), pa.array(again, pa.int64())],
                    [*passed, text_col, *made])

    types = {f.name: f.dataType.simpleString() for f in docs.schema}
    schema = [f"`{c}` {types[c]}" for c in (*passed, text_col)]
    return docs.mapInArrow(rows, ", ".join([*schema, "n_tokens long, tree_chars array<long>, tree_tokens array<long>, recoded_chars long"]))
