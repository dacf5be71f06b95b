"""SentencePiece token ids with seeded merge-dropout, and their exact decoding.

A text is merged bottom-up from characters: the best-scored pair of neighbours
that forms a vocabulary piece comes first.  With dropout, each merge is skipped
with a fixed probability when its turn comes.  A keyed hash of the seed, the
document and the word's position draws the turns that are skipped, so every
occurrence of a word has its own draw.  The same seed gives the same ids on any
cluster; other seeds give other segmentations of the same text.

What a word becomes depends only on the word and its skipped turns.  Workers
remember it by these two, so common outcomes are merged once.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clintab.llm.memo import Remembered
from clintab.llm.words import BYTE_KEYS, hash_spans, mix, slices, text_bytes

DROPOUT = 0.1
_SPACE = "▁"
_NONE = np.float32(-np.inf)
_LONG = 96  # characters from which a word is merged on its own
_NEVER = 1 << 40  # a turn that no word reaches
_CHUNK = 1 << 16  # characters of words merged side by side


class PieceCoder:
    """Encoder and decoder for one SentencePiece BPE model with byte fallback."""

    def __init__(self, model: bytes, dropout: float = DROPOUT, seed: int = 0):
        from sentencepiece import SentencePieceProcessor

        processor = SentencePieceProcessor(model_proto=model)
        names = [processor.id_to_piece(i) for i in range(processor.get_piece_size())]
        plain = {p: i for i, p in enumerate(names) if not (processor.is_byte(i) or processor.is_control(i) or processor.is_unknown(i))}
        self.byte_ids = np.array([processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        self.size = len(names)
        self.chars = np.full(0x110000, -1, np.int32)
        pairs = {}
        for piece, i in plain.items():
            if len(piece) == 1:
                self.chars[ord(piece)] = i
            for cut in range(1, len(piece)):
                a, b = plain.get(piece[:cut]), plain.get(piece[cut:])
                if a is not None and b is not None:
                    pairs[a * self.size + b] = i
        self.pairs = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[k] for k in self.pairs.tolist()], np.int32)
        self.scores = np.array([processor.get_score(i) for i in range(self.size)], np.float32)
        self.dropout, self.seed = dropout, mix(np.array([seed], np.uint64))
        self.known = Remembered()
        texts = [n.replace(_SPACE, " ").encode() if n in plain else b"" for n in names]
        for b, i in enumerate(self.byte_ids):
            texts[i] = bytes([b])
        self.out_size = np.array([len(t) for t in texts])
        self.out_first = np.cumsum(self.out_size) - self.out_size
        self.out = np.frombuffer(b"".join(texts), np.uint8)

    def _kept(self, keys: np.ndarray, skipped: np.ndarray | int) -> np.ndarray:
        """How many turns pass before the next skipped one, after ``skipped`` skips: a geometric draw."""
        if not self.dropout:
            return np.full(len(keys), _NEVER)
        turn = mix(keys + mix(np.atleast_1d(skipped).astype(np.uint64) + np.uint64(1)))
        with np.errstate(divide="ignore"):
            return np.minimum(np.log(((turn >> np.uint64(11)) + np.uint64(1)) / 2**53) / np.log1p(-self.dropout), _NEVER).astype(np.int64)

    def _outcomes(self, words: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Fingerprints of the words of ``sizes`` bytes together with the turns they skip.

        A word has fewer turns than bytes, and one more for each skip, of which
        there are fewer than three for each byte; later skips change nothing.  Long words hardly ever skip the same turns twice
        and go by their keys.
        """
        out = np.where(sizes > _LONG, mix(words ^ keys), words)
        at = np.flatnonzero((sizes > 1) & (sizes <= _LONG))
        turn, skipped = self._kept(keys[at], 0), 0
        while len(at):
            reached = (turn < sizes[at] - 1 + skipped) & (skipped < 3 * sizes[at])
            at, turn = at[reached], turn[reached]
            out[at] = mix(out[at] + mix(turn.astype(np.uint64) + np.uint64(1)))
            skipped += 1
            turn = turn + 1 + self._kept(keys[at], skipped)
        return out

    def _merge(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece and score of each candidate merge; the score of none is minus infinity."""
        wanted = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        piece = self.merged[at]
        ok = (self.pairs[at] == wanted) & (left >= 0) & (right >= 0)
        return piece, np.where(ok, self.scores[piece], _NONE)

    def _merge_side_by_side(self, ids: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Final pieces of words given as rows of character ids, padded with -2; merged-away places become -2."""
        n, width = ids.shape
        ids, rows = ids.copy(), np.arange(n)
        after = np.tile(np.arange(1, width + 1), (n, 1))
        before = np.tile(np.arange(-1, width - 1), (n, 1))
        piece, score = np.zeros((n, width), np.int32), np.full((n, width), _NONE, np.float32)
        if width > 1:
            piece[:, :-1], score[:, :-1] = self._merge(ids[:, :-1], ids[:, 1:])
        left, skipped = self._kept(keys, 0), np.zeros(n, np.int64)
        while len(rows):
            best = score[rows].argmax(axis=1)
            more = score[rows, best] > _NONE
            rows, best = rows[more], best[more]
            skip = left[rows] == 0
            left[rows] -= 1
            if skip.any():
                r = rows[skip]
                score[r, best[skip]] = _NONE
                skipped[r] += 1
                left[r] = self._kept(keys[r], skipped[r])
            own, best = rows[~skip], best[~skip]
            gone = after[own, best]
            ids[own, best], ids[own, gone] = piece[own, best], -2
            score[own, gone] = _NONE
            then = after[own, gone]
            after[own, best] = then
            inner = then < width
            before[own[inner], then[inner]] = best[inner]
            right = np.where(inner, ids[own, np.minimum(then, width - 1)], -2)
            piece[own, best], score[own, best] = self._merge(ids[own, best], right)
            back = before[own, best]
            r, b, at = own[back >= 0], back[back >= 0], best[back >= 0]
            piece[r, b], score[r, b] = self._merge(ids[r, b], ids[r, at])
        return ids

    def _merge_alone(self, ids: np.ndarray, key: np.uint64) -> np.ndarray:
        """The same for one long word, with the candidates in a queue."""
        ids, n = ids.copy(), len(ids)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        piece, score = self._merge(ids[:-1], ids[1:])
        queue = [(-s, i, p, ids[i], ids[i + 1]) for i, (s, p) in enumerate(zip(score.tolist(), piece.tolist())) if s > _NONE]
        heapq.heapify(queue)
        one = lambda *x: [v[0] for v in self._merge(*(np.array([y]) for y in x))]
        gaps = iter(self._kept(np.full(3 * n, key), np.arange(3 * n)).tolist())
        kept = next(gaps)
        while queue:
            _, i, p, left, right = heapq.heappop(queue)
            j = after[i] if ids[i] == left else n
            if j >= n or ids[j] != right:
                continue
            if kept == 0:
                kept = next(gaps)
                continue
            kept -= 1
            ids[i], ids[j], after[i] = p, -2, after[j]
            if after[i] < n:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < n:
                    q, s = one(ids[a], ids[b])
                    if s > _NONE:
                        heapq.heappush(queue, (-s, a, q, ids[a], ids[b]))
        return ids

    def _code(self, words: list[bytes], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``words``, and how many each has."""
        text = b"".join(words).decode()
        points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)
        lengths = np.array([len(w.decode()) for w in words])
        ends = np.cumsum(lengths)
        ids = np.where(points == 32, self.chars[ord(_SPACE)], np.where(points == ord(_SPACE), -1, self.chars[points])).astype(np.int32)
        final = np.empty_like(ids)
        order = np.argsort(lengths, kind="stable")
        i = 0
        while i < len(order):
            width = lengths[order[i]]
            if width > _LONG:
                a, b = ends[order[i]] - width, ends[order[i]]
                final[a:b] = self._merge_alone(ids[a:b], keys[order[i]])
                i += 1
                continue
            j = min(int(np.searchsorted(lengths[order], width, "right")), i + max(1, _CHUNK // int(width)))
            at = (ends[order[i:j]] - width)[:, None] + np.arange(width)
            final[at] = self._merge_side_by_side(ids[at], keys[order[i:j]])
            i = j
        # Characters outside the vocabulary are spelt as bytes.
        size = np.where(final == -2, 0, 1)
        for at in np.flatnonzero(final == -1):
            size[at] = len(chr(points[at]).encode())
        out = np.repeat(final, size)
        odd = "".join(chr(points[at]) for at in np.flatnonzero(final == -1)).encode()
        out[out == -1] = self.byte_ids[np.frombuffer(odd, np.uint8)]
        return out, np.diff(np.concatenate([[0], np.cumsum(size)])[np.append(0, ends)])

    def encode(self, texts: pa.Array, documents: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, and the splits between texts; ``documents`` holds a hash of each text's document."""
        data, bounds = text_bytes(texts)
        full = np.diff(bounds) > 0
        data = np.insert(data, bounds[:-1][full], 32)  # the model puts a space before each text
        bounds = bounds + np.append(0, np.cumsum(full))
        # No piece holds a tab or line break, or a space after another character.
        alone = (data == 9) | (data == 10)
        first = alone | (data == 32)
        first[1:] = alone[1:] | alone[:-1] | ((data[1:] == 32) & (data[:-1] != 32))
        first[bounds[:-1][full]] = True
        start = np.flatnonzero(first)
        end = np.append(start[1:], len(data))[: len(start)]
        splits = np.searchsorted(start, bounds)
        drawn = mix(documents.astype(np.int64).view(np.uint64) + self.seed)
        place = np.arange(len(start)) - np.repeat(splits[:-1], np.diff(splits))
        keys = mix(np.repeat(drawn, np.diff(splits)) + mix(place.astype(np.uint64)))
        words = hash_spans(data, start, end, BYTE_KEYS)
        outcomes = self._outcomes(words, end - start, keys) if self.dropout else words

        def code(new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            raw = data.tobytes()
            return self._code([raw[a:b] for a, b in zip(start[new], end[new])], keys[new])

        ids, ends = self.known.expand(outcomes, code)
        return ids, ends[splits]

    def decode(self, ids: np.ndarray, splits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all texts, and their bounds."""
        size = self.out_size[ids]
        ends = np.cumsum(size)
        data = self.out[np.repeat(self.out_first[ids] - (ends - size), size) + np.arange(ends[-1] if len(ends) else 0)]
        bounds = np.append(0, ends)[splits]
        keep = np.ones(len(data), bool)
        keep[bounds[:-1][np.diff(bounds) > 0]] = False
        return data[keep], np.append(0, np.cumsum(keep))[bounds]


#: Coders stay with their worker process, so later tasks find known words.
_CODERS: dict[tuple, PieceCoder] = {}


def encode_pieces(docs: DataFrame, model: bytes, dropout: float = DROPOUT, seed: int = 0) -> DataFrame:
    """Token ids of every row of ``docs`` (doc_id, text): doc_id, n_tokens, ids, exact.

    ``exact`` tells whether decoding the ids gives the text back byte by byte.
    Null and empty texts have no ids and are exact; repeated rows and null
    doc_ids get a row each; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = dict(docs.dtypes)["doc_id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = (shared.value, dropout, seed)
        coder = _CODERS.get(name) or _CODERS.setdefault(name, PieceCoder(*name))
        for batch in slices(batches):
            ids, splits = coder.encode(batch.column("text"), np.asarray(batch.column("document")))
            (data, bounds), (back, ends) = text_bytes(batch.column("text")), coder.decode(ids, splits)
            wrong = np.append(0, np.cumsum(data != back)) if len(data) == len(back) else np.arange(len(data) + 1)
            exact = (np.diff(wrong[bounds]) == 0) & (np.diff(bounds) == np.diff(ends))
            lists = pa.ListArray.from_arrays(pa.array(splits, pa.int32()), pa.array(ids, pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(splits)), lists, pa.array(exact)], ["doc_id", "n_tokens", "ids", "exact"])

    return docs.select("doc_id", F.xxhash64("doc_id").alias("document"), "text").mapInArrow(run, f"doc_id {kind}, n_tokens bigint, ids array<int>, exact boolean")


def decode_pieces(tokens: DataFrame, model: bytes) -> DataFrame:
    """``doc_id`` and the ``text`` that the ``ids`` of each row stand for; null ids give an empty text."""
    shared = tokens.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = PieceCoder(shared.value)
        for batch in batches:
            lists = batch.column("ids")
            sizes = np.asarray(lists.value_lengths().fill_null(0), np.int64)
            data, bounds = coder.decode(np.asarray(lists.flatten()), np.append(0, np.cumsum(sizes)))
            texts = pa.LargeStringArray.from_buffers(batch.num_rows, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data.tobytes()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), texts.cast(pa.string())], ["doc_id", "text"])

    return tokens.select("doc_id", "ids").mapInArrow(run, f"doc_id {dict(tokens.dtypes)['doc_id']}, text string")
