"""SentencePiece encoding and decoding as a streaming Viterbi search.

For each place in a text the search keeps one piece: the last one on the best path that
ends there.  In a BPE model a path is best when the model's own merges would leave every
two neighbouring pieces apart, and exactly one path to each place is.  A piece
reaches back by its length at most, so only that window of paths can go on.  As soon as all
of them pass through one boundary, the ids before it are final and their part of the
window is given up: memory doesn't grow with the text.

No piece holds a space mark after another character or joins letters with punctuation, and
a character without a piece stands alone.  All paths meet at such places, and what lies
between them is remembered.
"""

from __future__ import annotations

import re
from collections import defaultdict
from functools import cache, lru_cache
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from relaykit.llm.tables import corpus, tokenizer_file
from relaykit.llm.words import slices

SPACE = "▁"
REMEMBERED = 300_000  # units in each of two generations that a Python worker keeps
MODEL = "piece_bpe_32k.model"


class Pieces(dict):
    """A SentencePiece BPE model with byte pieces; as a dict, ids of units that came up before."""

    def __init__(self, model_file: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        n = model.get_piece_size()
        special = {i for i in range(n) if model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)}
        self.ids = {model.id_to_piece(i): i for i in range(n) if i not in special}
        self.scores = {piece: model.get_score(i) for piece, i in self.ids.items()}
        self.longest = max(map(len, self.ids))
        self.bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in range(n) if model.is_byte(i)}
        if len(self.bytes) != 256:
            raise ValueError("the model has no piece for every byte")
        if any(SPACE in piece.lstrip(SPACE) for piece in self.ids):
            raise ValueError("the model has pieces that reach across a space")
        whole = {i: piece.replace(SPACE, " ").encode() for piece, i in self.ids.items()}
        whole |= {i: bytes([b]) for b, i in self.bytes.items()}
        self.texts = pa.array([whole.get(i, b"") for i in range(n)], pa.large_binary())
        alone = re.escape("".join(c for c in map(chr, range(128)) if c not in self.ids and c != " "))
        marks = re.escape("".join(sorted(self.marks())))
        self.units = re.compile(f"{SPACE}*[^{SPACE}{alone}{marks}]+|{SPACE}*[{marks}]+|{SPACE}+|[{alone}]")
        # When each piece is made (single characters are there from the start), and out of what.
        self.made = {piece: -score for piece, score in self.scores.items() if len(piece) > 1}
        self.parts = {piece: self.last_merge(piece) for piece in self.made}
        self.made = {piece: when for piece, when in self.made.items() if self.parts[piece]}
        self.older: dict[str, bytes] = {}
        self.follows = lru_cache(1 << 18)(self.follows)

    def marks(self) -> set[str]:
        """Punctuation that no piece joins with a letter or digit, directly or through others."""
        near = defaultdict(set)
        for piece in self.ids:
            bare = piece.lstrip(SPACE)
            for a, b in zip(bare, bare[1:]):
                near[a].add(b), near[b].add(a)
        found, left = set(punctuation), list(punctuation)
        while left:
            left += (more := near[left.pop()] - found)
            found |= more
        return set() if any(c.isalpha() for c in found) else found

    def last_merge(self, piece: str) -> tuple[str, str] | None:
        """The two parts that the merges join last to make ``piece``, or None if they never make it.

        The best score goes first, then the leftmost place.
        """
        parts = list(piece)
        while len(parts) > 2:
            found = [(-self.scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
            if not found:
                return None
            i = min(found)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts[0], parts[1]

    def follows(self, left: str, right: str) -> bool:
        """Whether the merges leave ``left`` and ``right`` as they are, side by side.

        Their merges are undone, latest first.  What then touches at the border must not
        have had the chance to merge before the merges that took it up.
        """
        made, left_until, right_until = self.made, float("inf"), float("inf")
        while left:
            across = made.get(left + right)
            if across is not None and across < left_until and across <= right_until:
                return False
            left_made, right_made = made.get(left, -1), made.get(right, -1)
            if left_made > right_made:
                left, left_until = self.parts[left][1], left_made
            elif right_made >= 0:
                right, right_until = self.parts[right][0], right_made
            else:
                break
        return True

    def path(self, unit: str):
        """The pieces of ``unit`` from left to right, each given out once it is final."""
        last = {0: ""}  # the piece that ends at each place of the window
        done, made, follows = 0, self.made, self.follows
        for end in range(1, len(unit) + 1):
            for start in range(max(end - self.longest, done), end):
                piece = unit[start:end]
                if (piece in made or end - start == 1) and follows(last[start], piece):
                    last[end] = piece
                    break
            if end - done >= 4 * self.longest:
                open_ends = set(range(end - self.longest + 1, end + 1))
                while len(open_ends) > 1:  # step back from the furthest until all paths have met
                    furthest = max(open_ends)
                    open_ends.remove(furthest)
                    open_ends.add(furthest - len(last[furthest]))
                meeting = open_ends.pop()
                yield from self._back(last, done, meeting)
                last = {place: piece for place, piece in last.items() if place >= meeting}
                done = meeting
        yield from self._back(last, done, len(unit))

    @staticmethod
    def _back(last: dict[int, str], start: int, end: int) -> list[str]:
        out = []
        while end > start:
            out.append(last[end])
            end -= len(last[end])
        return out[::-1]

    def __missing__(self, unit: str) -> bytes:
        packed = self.older.get(unit) or self.packed(unit)
        if len(unit) <= 32:
            if len(self) >= REMEMBERED:
                self.older = dict(self)
                self.clear()
            self[unit] = packed
        return packed

    def packed(self, unit: str) -> bytes:
        ids = []
        for piece in self.path(unit):
            ids += [self.ids[piece]] if piece in self.ids else [self.bytes[b] for b in piece.encode()]
        return np.array(ids, np.int32).tobytes()

    def encode(self, text: str) -> np.ndarray:
        if not text:
            return np.zeros(0, np.int32)
        marked = SPACE + text.replace(" ", SPACE)
        return np.frombuffer(b"".join(map(self.__getitem__, self.units.findall(marked))), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``; bytes that are no UTF-8 become replacement characters."""
        taken = pc.take(self.texts, pa.array(ids))
        return (taken.buffers()[2] or pa.py_buffer(b"")).to_pybytes().decode("utf-8", "replace")[1:] if len(ids) else ""


@cache
def pieces(model_file: str) -> Pieces:
    return Pieces(model_file)


def _strings(texts: pa.Array) -> list[str]:
    return texts.fill_null("").to_pylist()


def encoded(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``ids``, ``n_ids`` and ``restored``, whether decoding
    them gives the text again.  Only a text that holds the model's own space mark isn't
    restored.  Null texts have no ids and count as empty.  Other columns are ignored."""
    key = docs.schema[id_col].dataType.simpleString()

    def rows(batches):
        model = pieces(model_file)
        for batch in batches:
            for part in slices(batch, text_col):
                texts = _strings(part[text_col])
                ids = [model.encode(text) for text in texts]
                ends = np.cumsum([0, *map(len, ids)])
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids), pa.int32()))
                restored = [model.decode(own) == text for own, text in zip(ids, texts)]
                yield pa.RecordBatch.from_arrays(
                    [part[id_col], lists, pa.array(np.diff(ends), pa.int64()), pa.array(restored)], [id_col, "ids", "n_ids", "restored"])

    return docs.select(id_col, text_col).mapInArrow(rows, f"`{id_col}` {key}, ids array<int>, n_ids long, restored boolean")


def decoded(rows: DataFrame, model_file: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """The texts of encoded rows; null ids give an empty text."""
    key = rows.schema[id_col].dataType.simpleString()

    def texts(batches):
        model = pieces(model_file)
        for batch in batches:
            out = [model.decode(np.array(own or [], np.int32)) for own in batch[ids_col].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch[id_col], pa.array(out, pa.string())], [id_col, "text"])

    return rows.select(id_col, ids_col).mapInArrow(texts, f"`{id_col}` {key}, text string")


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Piece ids of every text of ``documents``."""
    return encoded(corpus(spark, root, "documents"), tokenizer_file(MODEL))
