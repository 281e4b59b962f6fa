"""SentencePiece encoding and decoding in numpy, many words at a time.

A text becomes words (a space mark and what follows), and each new word of a
batch is encoded once. Words of equal length advance together: the hashes of all
their substrings probe the sorted hashes of the vocabulary, which fills a table
of piece scores, and then

- a unigram model takes the best path (Viterbi): for each end position, one
  vectorised maximum over the last piece's length, kept as a backpointer;
- a byte-pair model merges: its ids come from the order of merges, which no best
  path reproduces, so each round merges the best neighbouring pair of each word.

Characters that no piece covers become byte pieces, or the unknown id.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.sources.tables import load

MARK = "▁"
WORD = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")
BASE = 1_000_003
# Words that a task remembers, and characters of words that it encodes at once; both bound memory.
REMEMBERED = 500_000
CHARS_AT_ONCE = 1 << 17
# Longer words (texts without spaces) are merged with a heap, in n log n steps.
LONG_WORD = 64


class PieceModel:
    """Vocabulary and rules of a serialized SentencePiece model."""

    def __init__(self, model: bytes):
        self.model = model

    def __reduce__(self):
        return PieceModel, (self.model,)

    @cached_property
    def _proto(self):
        from sentencepiece import sentencepiece_model_pb2

        return sentencepiece_model_pb2.ModelProto.FromString(self.model)

    @cached_property
    def _tables(self):
        pieces = self._proto.pieces
        usable = [i for i, p in enumerate(pieces) if p.type in (1, 4)]  # normal and user-defined
        self.text = [p.piece.replace(MARK, " ").encode() if p.type in (1, 4) else b"" for p in pieces]
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(pieces) if p.type == 6}
        for byte, i in self.bytes.items():
            self.text[i] = bytes([byte])
        self.unknown = next(i for i, p in enumerate(pieces) if p.type == 2)
        self.ids = {pieces[i].piece: i for i in usable}
        self.scores = np.array([p.score for p in pieces])
        self.longest = max(map(len, self.ids))
        hashes = np.array([self._hashes(np.array([[ord(c) for c in p]]))[0, -1] + np.uint64(len(p)) for p in self.ids], np.uint64)
        order = np.argsort(hashes)
        assert len(np.unique(hashes)) == len(hashes), "two pieces share a hash"
        assert not any(re.search(f"[^{MARK}]{MARK}", p) for p in self.ids), "pieces must not span words"
        # Most substrings are no piece: one look at the low bits of the hash dismisses nearly all of them.
        possible = np.zeros(1 << 21, bool)
        possible[hashes & np.uint64(len(possible) - 1)] = True
        return hashes[order], np.array(list(self.ids.values()))[order], possible, np.cumprod(np.full(self.longest, BASE, np.uint64))

    @staticmethod
    def _hashes(codes: np.ndarray) -> np.ndarray:
        """Rolling hashes of every prefix."""
        out = np.zeros((len(codes), codes.shape[1] + 1), np.uint64)
        for i in range(codes.shape[1]):
            out[:, i + 1] = out[:, i] * np.uint64(BASE) + codes[:, i].astype(np.uint64) + np.uint64(1)
        return out

    def _piece_table(self, words: list[str]) -> np.ndarray:
        """``[word, start, length - 1]`` to piece id, or -1."""
        keys, ids, possible, powers = self._tables
        size = len(words[0])
        prefix = self._hashes(np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), size))
        table = np.full((len(words), size, min(size, self.longest)), -1, np.int32)
        for n in range(1, table.shape[2] + 1):
            wanted = prefix[:, n:] - prefix[:, :-n] * powers[n - 1] + np.uint64(n)
            rows, starts = np.nonzero(possible[wanted & np.uint64(len(possible) - 1)])
            sought = wanted[rows, starts]
            at = np.minimum(np.searchsorted(keys, sought), len(keys) - 1)
            table[rows, starts, n - 1] = np.where(keys[at] == sought, ids[at], -1)
        return table

    def _best_paths(self, table: np.ndarray) -> np.ndarray:
        """Piece length at each start that the best path uses, else 0."""
        count, size, longest = table.shape
        score = np.where(table >= 0, self.scores[table], -np.inf)
        # An unknown character costs more than any piece.
        score[:, :, 0] = np.where(table[:, :, 0] >= 0, score[:, :, 0], self.scores[list(self.ids.values())].min() - 10)
        best, back = np.full((count, size + 1), -np.inf), np.zeros((count, size + 1), np.int64)
        best[:, 0], rows = 0, np.arange(count)
        for end in range(1, size + 1):
            lengths = np.arange(min(end, longest), 0, -1)
            ways = best[:, end - lengths] + score[:, end - lengths, lengths - 1]
            choice = ways.argmax(axis=1)
            best[:, end], back[:, end] = ways[rows, choice], lengths[choice]
        used, end = np.zeros((count, size), np.int64), np.full(count, size)
        while (open_ := end > 0).any():
            length = back[rows, end]
            used[rows[open_], (end - length)[open_]] = length[open_]
            end = np.where(open_, end - length, 0)
        return used

    def _merged(self, table: np.ndarray) -> np.ndarray:
        """Piece length at each start after all merges, else 0."""
        count, size, longest = table.shape
        score = np.where(table >= 0, self.scores[table], -np.inf)
        used, before = np.ones((count, size), np.int64), np.tile(np.arange(-1, size), (count, 1))
        pair = np.full((count, size), -np.inf)
        if longest > 1:
            pair[:, :-1] = score[:, :-1, 1]
        todo = np.arange(count)

        def rate(rows, start):
            """Score of joining the piece at ``start`` with the next one."""
            after = start + used[rows, start]
            both = used[rows, start] + np.where(after < size, used[rows, np.minimum(after, size - 1)], longest)
            pair[rows, start] = np.where(both <= longest, score[rows, start, np.minimum(both, longest) - 1], -np.inf)

        while len(todo):
            left = pair[todo].argmax(axis=1)
            going = pair[todo, left] > -np.inf
            todo, left = todo[going], left[going]
            right = left + used[todo, left]
            used[todo, left] += used[todo, right]
            used[todo, right], pair[todo, right] = 0, -np.inf
            after = left + used[todo, left]
            before[todo, after] = left
            rate(todo, left)
            inner = before[todo, left] >= 0
            rate(todo[inner], before[todo, left][inner])
        return used

    def _merged_long(self, word: str) -> list[str]:
        """The same merges of one very long word."""
        parts, after, before = list(word), list(range(1, len(word) + 1)), list(range(-1, len(word) - 1))
        queue = []

        def offer(i):
            if i >= 0 and after[i] < len(word) and (p := self.ids.get(parts[i] + parts[after[i]])) is not None:
                heapq.heappush(queue, (-self.scores[p], i, parts[i], parts[after[i]]))

        for i in range(len(word)):
            offer(i)
        while queue:
            _, i, a, b = heapq.heappop(queue)
            j = after[i]
            if parts[i] == a and j < len(word) and parts[j] == b and a and b:
                parts[i], parts[j], after[i] = a + b, "", after[j]
                if after[i] < len(word):
                    before[after[i]] = i
                offer(before[i])
                offer(i)
        return [p for p in parts if p]

    def _spelled(self, pieces: list[str]) -> list[int]:
        out = []
        for p in pieces:
            i = self.ids.get(p)
            out += [i] if i is not None else [self.bytes[b] for b in p.encode()] if self.bytes else [self.unknown]
        return out

    def encode_words(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """Ids of each word, as 32-bit numbers."""
        self._tables
        merges = self._proto.trainer_spec.model_type == 2
        by_size: dict[int, list[str]] = {}
        for w in words:
            by_size.setdefault(len(w), []).append(w)
        for size, same in by_size.items():
            if merges and size > LONG_WORD:
                yield from ((w, np.array(self._spelled(self._merged_long(w)), np.int32).tobytes()) for w in same)
                continue
            step = max(1, CHARS_AT_ONCE // size)
            for group in (same[i:i + step] for i in range(0, len(same), step)):
                table = self._piece_table(group)
                used = (self._merged if merges else self._best_paths)(table)
                rows, starts = np.nonzero(used)
                ids = table[rows, starts, used[rows, starts] - 1]
                ends = np.cumsum(np.bincount(rows, minlength=len(group)))
                odd, raw = set(rows[ids < 0].tolist()), ids.astype(np.int32).tobytes()
                for k, (w, a, b) in enumerate(zip(group, [0, *ends.tolist()], ends.tolist())):
                    if k in odd:
                        yield w, np.array(self._spelled([w[s:s + used[k, s]] for s in starts[a:b].tolist()]), np.int32).tobytes()
                    else:
                        yield w, raw[4 * a:4 * b]

    def words_of(self, text: str) -> list[str]:
        rules = self._proto.normalizer_spec
        if rules.name != "identity":
            text = self._library.normalize(text)
        else:
            if rules.remove_extra_whitespaces:
                text = " ".join(x for x in text.split(" ") if x)
            text = (MARK if text and rules.add_dummy_prefix else "") + text.replace(" ", MARK)
        return WORD.findall(text)

    @cached_property
    def _library(self):
        import sentencepiece

        return sentencepiece.SentencePieceProcessor(model_proto=self.model)

    def encode(self, texts: list[str], memory: dict[str, bytes] | None = None) -> list[np.ndarray]:
        """Ids of each text. ``memory`` keeps words between calls."""
        memory = {} if memory is None else memory
        split = [self.words_of(t) for t in texts]
        new = list(set().union(*split) - memory.keys())
        if len(memory) + len(new) > REMEMBERED:
            memory.clear()
            new = list(set().union(*split))
        memory.update(self.encode_words(new))
        out = []
        for words in split:
            ids = np.frombuffer(b"".join(map(memory.__getitem__, words)), np.int32)
            if not self.bytes and len(ids):  # neighbouring unknown characters are one piece
                ids = ids[np.r_[True, (ids[1:] != self.unknown) | (ids[:-1] != self.unknown)]]
            out.append(ids)
        return out

    def decode(self, ids) -> str:
        self._tables
        text = b"".join(map(self.text.__getitem__, np.asarray(ids, np.int32).tolist())).decode("utf-8", "replace")
        return text[1:] if self._proto.normalizer_spec.add_dummy_prefix and text.startswith(" ") else text


def load_model(path: str | None = None) -> PieceModel:
    """The model in ``path``, by default ``piece_bpe_32k.model`` in the folder
    that TOKENIZER_DIR names. It is read once and sent along with the tasks."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return PieceModel(file.read())


def _encoder(model: PieceModel):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory: dict[str, bytes] = {}
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [t or "" for t in part.column(1).to_pylist()]
                ids = model.encode(texts, memory)
                offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                tokens = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))
                same = pa.array([model.decode(i) == t for i, t in zip(ids, texts)])
                yield pa.record_batch([part.column(0), tokens, pa.array(np.diff(offsets).astype(np.int64)), same], ["id", "tokens", "n_tokens", "lossless"])

    return encode


def encoded(docs: DataFrame, model: PieceModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(<id_col>, tokens, n_tokens, lossless)`` for each row.

    ``lossless`` says whether decoding the ids gives the text back; it is false
    where the model itself drops something, such as a literal space mark. Null
    and empty texts have no tokens. Repeated rows are each encoded.
    """
    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text"))
    return rows.mapInArrow(_encoder(model), "id long, tokens array<int>, n_tokens long, lossless boolean").withColumnRenamed("id", id_col)


def decoded(tokens: DataFrame, model: PieceModel, id_col: str = "doc_id") -> DataFrame:
    """``(<id_col>, text)`` from ``tokens``; null ids decode to an empty text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch.column(0), pa.array([model.decode(i or ()) for i in batch.column(1).to_pylist()], pa.string())], ["id", "text"])

    return tokens.select(F.col(f"`{id_col}`").cast("long").alias("id"), "tokens").mapInArrow(decode, "id long, text string").withColumnRenamed("id", id_col)


def encoded_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every document, each decoded again to prove the round trip."""
    return encoded(load(spark, tables_dir, "documents"), load_model())
