"""SentencePiece encoding and decoding of whole texts.

Texts share most of their words, so each batch is cut into its different
words, every word with the spaces before it.  The words are sorted, which
lays them out as a trie in depth-first order, and each goes through a Viterbi
search that takes over the scores of the prefix it has in common with the
word before.  Texts are then put together from the words' token ids.

A vocabulary with learned merges (the BPE kind) has one valid segmentation:
the one in which merging any two neighbours anew would give the same two
pieces.  There the search admits such neighbours only, which gives the ids
that the merges give.  In a unigram vocabulary any pieces may be neighbours
and the best sum of scores wins.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from pathlib import Path
from sys import getsizeof

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from billspark.llm.rows import add_columns, carry, pieces, restore

_WORD = re.compile(" *[^ ]+| +$")
_PART = 1 << 22  # characters of text cut into words at once
_KEPT_BYTES = 48 << 20  # memory that a task gives to words already encoded
_SLOT = 100  # bytes of a dictionary entry, about
_UNIGRAM, _NORMAL, _BYTE = 1, 1, 6  # values of the model file's format
_NO_PIECE = -1  # stands for a character that is spelled out in bytes


class Vocabulary:
    """Pieces of a model with their scores; a space stands for the space mark."""

    def __init__(self, pieces: list[tuple[str, float, int]], merges: bool):
        self.merges = merges
        self.scores = [score for _, score, _ in pieces]
        self.names = [name.replace("▁", " ") for name, _, _ in pieces]
        self.ids = {self.names[i]: i for i, p in enumerate(pieces) if p[2] == _NORMAL}
        self.bytes = {int(name[3:5], 16): i for i, (name, _, kind) in enumerate(pieces) if kind == _BYTE}
        self.unknown = next((i for i, p in enumerate(pieces) if p[2] == 2), 0)
        # Pieces by their characters from the last to the first: [piece, next characters].
        self._ends: list = [None, {}]
        for name, i in self.ids.items():
            node = self._ends
            for char in reversed(name):
                node = node[1].setdefault(char, [None, {}])
            node[0] = i
        self._steps: dict[int, list | None] = {}
        self._fits: dict[int, bool] = {}

    def merges_of(self, piece: int) -> list[tuple[float, str, str]] | None:
        """The merges that build a piece, best score first and leftmost on ties.

        Each comes with its score and the first and last part before it; the
        piece itself ends the list.  None if merging does not give the piece.
        """
        parts, steps = list(self.names[piece]), []
        while len(parts) > 1:
            scores = [self.scores[self.ids[a + b]] if a + b in self.ids else -np.inf
                      for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == -np.inf:
                return None
            steps.append((best, parts[0], parts[-1]))
            i = scores.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return [*steps, (-np.inf, parts[0], parts[0])]

    def fits(self, left: int, right: int) -> bool:
        """Whether ``right`` may follow ``left``: no merge reaches across before both are built."""
        if not self.merges:
            return True
        for piece in (left, right):
            if piece not in self._steps:
                self._steps[piece] = None if piece == _NO_PIECE else self.merges_of(piece)
        ahead, behind = self._steps[left], self._steps[right]
        if behind is None or left == _NO_PIECE:
            return behind is not None
        i = j = 0
        while True:
            across = self.ids.get(ahead[i][2] + behind[j][1])
            if across is not None:
                score = self.scores[across]
                if score > ahead[i][0] and score >= behind[j][0]:
                    return False
            if i == len(ahead) - 1 and j == len(behind) - 1:
                return True
            if ahead[i][0] >= behind[j][0] and i < len(ahead) - 1:
                i += 1
            else:
                j += 1

    def encode_words(self, words: list[str]) -> Iterator[tuple[str, list[int]]]:
        """The token ids of each of the words, which must be sorted."""
        before, known, ends, scores = "", self._fits, self._ends[1], self.scores
        merges, count = self.merges, len(scores)
        score, start, piece = [0.0], [0], [_NO_PIECE]  # of the best way to each position
        for word in words:
            shared = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            del score[shared + 1:], start[shared + 1:], piece[shared + 1:]
            for end in range(shared, len(word)):
                # At worst, the character stands alone, in bytes.
                best, begin, last, after = -np.inf, end, _NO_PIECE, ends
                for at in range(end, -1, -1):
                    node = after.get(word[at])
                    if node is None:
                        break
                    found, after = node
                    if found is None or score[at] + scores[found] <= best:
                        continue
                    left = piece[at]
                    fit = known.get(left * count + found)
                    if fit is None:
                        fit = known[left * count + found] = self.fits(left, found)
                    if fit:
                        best, begin, last = score[at] + scores[found], at, found
                        if merges:  # there is no other
                            break
                score.append(best if last != _NO_PIECE else score[end])
                start.append(begin)
                piece.append(last)
            ids, end = [], len(word)
            while end:
                if piece[end] == _NO_PIECE:
                    spelled = [self.bytes.get(b, self.unknown) for b in word[end - 1].encode()]
                    ids.extend(reversed(spelled))
                else:
                    ids.append(piece[end])
                end = start[end]
            yield word, ids[::-1]
            before = word


def load_pieces(model_path: str) -> tuple[list[tuple[str, float, int]], bool]:
    """The pieces of a SentencePiece model file, and whether it works by merges."""
    model = sentencepiece_model_pb2.ModelProto.FromString(Path(model_path).read_bytes())
    return ([(p.piece, p.score, p.type) for p in model.pieces],
            model.trainer_spec.model_type != _UNIGRAM)


def encode(docs: DataFrame, model_path: str, id_col: str = "doc_id",
           text_col: str = "text") -> DataFrame:
    """``docs`` with ``token_ids``, the text's tokens; null for a null text, else maybe empty.

    ``model_path`` is a file on the submitting machine.  Characters outside
    the vocabulary are spelled out in bytes, and so is the space mark U+2581
    where a text itself holds it, so that decoding gives back every text.
    """
    sent = docs.sparkSession.sparkContext.broadcast(load_pieces(model_path))
    state: list = []

    def tokens(batch: pa.RecordBatch) -> list[pa.Array]:
        if not state:
            state.extend([Vocabulary(*sent.value), {}, 0])
        vocabulary, known, _ = state
        texts, data = batch.column("text").to_pylist(), []
        for part in pieces([len(text or "") for text in texts], _PART):
            if state[2] > _KEPT_BYTES:
                known.clear()
                state[2] = 0
            split = [_WORD.findall(" " + text) if text else [] for text in texts[part]]
            new = {word for words in split for word in words if word not in known}
            for word, ids in vocabulary.encode_words(sorted(new)):
                known[word] = np.array(ids, np.int32).tobytes()
                state[2] += getsizeof(word) + getsizeof(known[word]) + _SLOT
            data += [b"".join(map(known.__getitem__, words)) for words in split]
        offsets = np.concatenate(([0], np.cumsum([len(d) // 4 for d in data]))).astype(np.int32)
        missing = pa.array([text is None for text in texts], pa.bool_())
        values = pa.array(np.frombuffer(b"".join(data), np.int32))
        return [pa.ListArray.from_arrays(pa.array(offsets), values, mask=missing)]

    rows = add_columns(carry(docs, id_col, text_col), "token_ids array<int>", tokens)
    return restore(rows, docs, id_col, text_col, {"token_ids": "token_ids"})


def decode(rows: DataFrame, model_path: str, tokens_col: str = "token_ids",
           out: str = "decoded") -> DataFrame:
    """``rows`` with the text of their tokens in ``out``; null where there are no tokens at all.

    Ids outside the vocabulary and bytes that are no UTF-8 become U+FFFD.
    """
    sent = rows.sparkSession.sparkContext.broadcast(load_pieces(model_path)[0])
    table: dict[int, bytes] = {}

    def texts(batch: pa.RecordBatch) -> list[pa.Array]:
        if not table:
            for i, (name, _, kind) in enumerate(sent.value):
                table[i] = (bytes([int(name[3:5], 16)]) if kind == _BYTE
                            else name.replace("▁", " ").encode() if kind == _NORMAL else b"")
        column = batch.column("ids")
        values = column.flatten().to_numpy(zero_copy_only=False)
        ends = np.cumsum(column.value_lengths().fill_null(0).to_numpy()).tolist()
        out, start = [], 0
        for end, present in zip(ends, column.is_valid().to_pylist()):
            data = b"".join([table.get(i, b"\xff") for i in values[start:end].tolist()])
            out.append(data[data[:1] == b" ":].decode("utf-8", "replace") if present else None)
            start = end
        return [pa.array(out, pa.string())]

    taken = [c for c in rows.columns if c.lower() != out.lower()]
    others = [F.col(f"`{c}`") for c in taken if c != tokens_col]
    packed = rows.select((F.struct(*others) if others else F.lit(0)).alias("row"),
                         F.col(tokens_col).alias("ids"))
    back = [F.col("ids").alias(c) if c == tokens_col else F.col(f"row.`{c}`") for c in taken]
    return add_columns(packed, "text string", texts).select(*back, F.col("text").alias(out))
