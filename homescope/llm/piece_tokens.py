"""SentencePiece ids of texts, and texts from ids, in numpy.

The model is a merge vocabulary: its result for a text is the one sequence of
pieces in which every two neighbours stay apart when their text is encoded by
itself. So the ids follow from a Viterbi search over the end of each prefix.
Words of equal length advance together, one character at a time: hashes of the
substrings ending there are looked up among the sorted hashes of the pieces, a
piece is possible if it may follow the last piece of the prefix before it, and
the best possible piece is stored as the way back.

A word here is a run of spaces with the characters up to the next space; no
piece spans two words. Characters without a piece become pieces for their bytes.
Long words are cut into overlapping windows of equal length, which advance
together too. Whether two pieces stay apart depends on nothing around them, so the
results of two windows can be joined after any piece that both contain.

Defined results: null and empty texts have no ids and decode to an empty text; repeated rows get
equal ids; the model's own sign for a space decodes as a space.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homescope.llm.word_tokens import WordIds, ragged
from homescope.llm.wordarrays import Words, hash_ranges, mix, text_chunks

SPACE = "▁"
_BASE = np.uint64(0x9E3779B97F4A7C15)
_NONE = -1
# Bytes of text whose new words are encoded together.
BYTES = 4_000_000
# Length of the windows of longer words, from one beginning to the next, and how many advance together.
WINDOW, STEP = 128, 64
ROWS = 50_000


def _points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)


class PieceModel:
    """Pieces of a SentencePiece model of merges with byte pieces, as arrays."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = [i for i in range(model.get_piece_size()) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        self.text_of = [b""] * model.get_piece_size()
        self.byte_ids = np.zeros(256, dtype=np.int32)
        for i in range(model.get_piece_size()):
            if model.is_byte(i):
                value = int(model.id_to_piece(i)[3:5], 16)
                self.byte_ids[value], self.text_of[i] = i, bytes([value])
        pieces = [model.id_to_piece(i) for i in ids]
        for i, piece in zip(ids, pieces):
            self.text_of[i] = piece.replace(SPACE, " ").encode()
        # Symbols: the pieces, then characters that only occur inside pieces, then one for all other characters.
        inside = sorted(set("".join(pieces)) - set(pieces))
        self._number = {p: k for k, p in enumerate([*pieces, *inside])}
        n = len(self._number)
        self.ids = np.array([*ids, *[_NONE] * (len(inside) + 1)], dtype=np.int32)
        self.length = np.array([*map(len, self._number), 1])
        single = self.length == 1
        self.score = np.where(single, np.inf, np.array([*map(model.get_score, ids), *[0.0] * (len(inside) + 1)]))
        self._merge_score = {p: model.get_score(i) for i, p in zip(ids, pieces)}
        self.other = n
        self.left, self.right = np.full(n + 1, _NONE), np.full(n + 1, _NONE)
        usable = np.ones(n, dtype=bool)
        for piece, k in self._number.items():
            if len(piece) > 1:
                parts, last = self._merged(list(piece))
                usable[k] = len(parts) == 1
                if usable[k]:
                    self.left[k], self.right[k] = (self._number[p] for p in last)
        self.power = np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(self.length.max() + 1, _BASE)]))
        self.hash = np.array([*map(self._hash, self._number), 0x123456789], dtype=np.uint64)
        order = np.argsort(self.hash[:n])
        order = order[usable[order]]
        self._sorted, self._order = self.hash[order], order
        # Most substrings are no piece; the first bits of the hash tell so without a search.
        self._begins = np.zeros(1 << 20, dtype=bool)
        self._begins[self._sorted >> np.uint64(44)] = True

    def _hash(self, text: str) -> np.uint64:
        h = np.zeros(1, dtype=np.uint64)
        for value in mix(_points(text).astype(np.uint64) + np.uint64(1)):
            h = h * _BASE + value
        return h[0]

    def _merged(self, parts: list[str]) -> tuple[list[str], tuple[str, str] | None]:
        """Neighbours joined by the best score, the first of equals, until none makes a piece; and the last two joined."""
        parts, n, last = list(parts), len(parts), None
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))

        def joint(i: int) -> list[tuple[float, int, str, str]]:
            score = self._merge_score.get(parts[i] + parts[after[i]]) if i >= 0 and after[i] < n else None
            return [] if score is None else [(-score, i, parts[i], parts[after[i]])]

        joints = [j for i in range(n) for j in joint(i)]
        heapify(joints)
        while joints:
            _, i, a, b = heappop(joints)
            k = after[i]
            if parts[i] == a and k < n and parts[k] == b:
                last = a, b
                parts[i], parts[k], after[i] = a + b, "", after[k]
                if after[k] < n:
                    before[after[k]] = i
                for j in joint(i) + joint(before[i]):
                    heappush(joints, j)
        return [p for p in parts if p], last

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Symbol with each hash, or -1."""
        found = np.full(len(hashes), _NONE)
        maybe = np.flatnonzero(self._begins[hashes >> np.uint64(44)])
        wanted = hashes[maybe]
        at = np.minimum(np.searchsorted(self._sorted, wanted), len(self._sorted) - 1)
        same = self._sorted[at] == wanted
        found[maybe[same]] = self._order[at[same]]
        return found

    def stay_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether no merge joins the end of symbol ``a`` with the beginning of symbol ``b``.

        Merges are undone from the last to the first; at each stage the two
        parts at the border must not have joined before they went elsewhere.
        """
        apart = np.ones(len(a), dtype=bool)
        rows, x, y = np.arange(len(a)), a.copy(), b.copy()
        x_until, y_until = np.full(len(a), -np.inf), np.full(len(a), -np.inf)
        while len(rows):
            joined = self.find(self.hash[x] * self.power[np.minimum(self.length[y], len(self.power) - 1)] + self.hash[y])
            score = np.where(joined >= 0, self.score[joined], -np.inf)
            meet = (joined >= 0) & (score > x_until) & (score >= y_until)
            apart[rows[meet]] = False
            undo_x = self.score[x] < self.score[y]
            x_until = np.where(undo_x, self.score[x], x_until)
            y_until = np.where(undo_x, y_until, self.score[y])
            x, y = np.where(undo_x, self.right[x], x), np.where(undo_x, y, self.left[y])
            go = ~meet & (x >= 0) & (y >= 0)
            rows, x, y, x_until, y_until = rows[go], x[go], y[go], x_until[go], y_until[go]
        return apart

    def search(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Symbols of words of one length (rows of code points) in order, the word of each, and where it begins there."""
        n, length = words.shape
        prefix = np.zeros((n, length + 1), dtype=np.uint64)
        values = mix(words.astype(np.uint64) + np.uint64(1))
        for i in range(length):
            prefix[:, i + 1] = prefix[:, i] * _BASE + values[:, i]
        last = np.full((n, length + 1), _NONE)
        for i in range(1, length + 1):
            for size in range(1, min(i, int(self.length.max())) + 1):
                symbol = self.find(prefix[:, i] - prefix[:, i - size] * self.power[size])
                if size == 1:
                    symbol[symbol < 0] = self.other
                before = last[:, i - size]
                rows = np.flatnonzero((symbol >= 0) & ((before >= 0) | (i == size)))
                if i > size and len(rows):
                    pairs, which = np.unique(before[rows] * len(self.hash) + symbol[rows], return_inverse=True)
                    rows = rows[self.stay_apart(pairs // len(self.hash), pairs % len(self.hash))[which]]
                last[rows, i] = np.maximum(last[rows, i], symbol[rows])
        found, at, word = [], np.full(n, length), np.arange(n)
        while len(word):
            symbol = last[word, at[word]]
            at[word] -= self.length[symbol]
            found.append((word, at[word], symbol))
            word = word[at[word] > 0]
        word, start, symbol = (np.concatenate(x) for x in zip(*found))
        order = np.lexsort((start, word))
        return symbol[order], word[order], start[order]

    def encode(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words of one length, and the word of each."""
        symbol, word, start = self.search(words)
        return self._with_bytes(symbol, words[word, start].astype(np.int64), word)

    def encode_long(self, words: list[str]) -> Iterator[np.ndarray]:
        """Ids of each word; all are longer than ``WINDOW``."""
        points = [_points(w) for w in words]
        begins = [np.append(np.arange(0, len(p) - WINDOW, STEP), len(p) - WINDOW) for p in points]
        windows = np.concatenate([np.lib.stride_tricks.sliding_window_view(p, WINDOW)[b] for p, b in zip(points, begins)])
        found = [self.search(windows[at:at + ROWS]) for at in range(0, len(windows), ROWS)]
        symbol, start = (np.concatenate([f[k] for f in found]) for k in (0, 2))
        window = np.concatenate([f[1] + k * ROWS for k, f in enumerate(found)])
        ends = np.searchsorted(window, np.arange(1, len(windows)))
        pieces = iter(zip(np.split(symbol, ends), np.split(start, ends)))
        for text, p, b in zip(words, points, begins):
            joined = self._joined([(s, at + first) for first, (s, at) in zip(b, pieces)])
            yield np.array(self.scalar(text)) if joined is None else self._with_bytes(joined[0], p[joined[1]].astype(np.int64), joined[0])[0]

    def _joined(self, parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray] | None:
        """Symbols and their places from those of overlapping windows; nothing if two neighbours have no symbol in common."""
        out, begin = [], 0
        for (symbol, at), (next_symbol, next_at) in zip(parts, parts[1:]):
            _, mine, theirs = np.intersect1d(at[begin:] * len(self.hash) + symbol[begin:], next_at * len(self.hash) + next_symbol, return_indices=True)
            if not len(mine):
                return None
            out.append((symbol[begin:begin + mine[-1] + 1], at[begin:begin + mine[-1] + 1]))
            begin = theirs[-1] + 1
        out.append((parts[-1][0][begin:], parts[-1][1][begin:]))
        return np.concatenate([s for s, _ in out]), np.concatenate([a for _, a in out])

    def _with_bytes(self, symbol: np.ndarray, point: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids, with characters that have none replaced by their UTF-8 bytes."""
        ids = self.ids[symbol]
        size = np.where(ids >= 0, 1, 1 + (point > 0x7F) + (point > 0x7FF) + (point > 0xFFFF))
        row = np.repeat(np.arange(len(ids)), size)
        nth = ragged(np.zeros(len(ids), np.int64), size)
        n, shifted = size[row], point[row] >> (6 * (size[row] - 1 - nth))
        value = np.where(nth > 0, 0x80 | shifted & 0x3F, np.array([0, 0, 0xC0, 0xE0, 0xF0])[n] | shifted)
        return np.where(ids[row] >= 0, ids[row], self.byte_ids[value & 0xFF]), word[row]

    def scalar(self, word: str) -> list[int]:
        """Ids of one word by merging step by step."""
        out: list[int] = []
        for part in self._merged(list(word))[0]:
            known = self.ids[self._number.get(part, self.other)]
            out.extend([int(known)] if known >= 0 else (int(self.byte_ids[b]) for b in part.encode("utf-8", "surrogatepass")))
        return out


class PieceTokens(WordIds):
    def __init__(self, model: PieceModel):
        super().__init__()
        self.model = model
        self._bytes = np.frombuffer(b"".join(model.text_of), dtype=np.uint8)
        self._size = np.array([*map(len, model.text_of)])

    def cut(self, texts: list[str | None]) -> Words:
        raw = [(" " + t.replace(SPACE, " ")).encode("utf-8", "surrogatepass") if t else b"" for t in texts]
        buf = np.frombuffer(b"".join(raw), dtype=np.uint8)
        bounds = np.cumsum([0, *map(len, raw)])
        space = buf == 32
        begins = space.copy()
        begins[1:] &= ~space[:-1]
        begins[bounds[:-1][bounds[:-1] < bounds[1:]]] = True
        start = np.flatnonzero(begins)
        end = np.append(start[1:], len(buf)) if len(start) else start
        text = np.searchsorted(bounds, start, side="right") - 1
        return Words(buf, start, end, text, hash_ranges(buf, start, end), len(texts))

    def ids_of(self, words: list[str]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        if not words:
            return
        words = [w.replace(" ", SPACE) for w in words]
        size = np.array([*map(len, words)])
        # Pieces for runs of spaces are not ordered like the others; words with a run are few.
        runs = np.array([w.startswith(SPACE * 2) for w in words])
        long = np.flatnonzero((size > WINDOW) & ~runs)
        whole = [(k, self.model.scalar(words[k])) for k in np.flatnonzero(runs)]
        whole += zip(long, self.model.encode_long([words[k] for k in long])) if len(long) else []
        found = [(np.array(x, dtype=np.int32), np.full(len(x), k)) for k, x in whole]
        for length in np.unique(size[(size <= WINDOW) & ~runs]):
            mine = np.flatnonzero((size == length) & ~runs)
            for at in range(0, len(mine), ROWS):
                part = mine[at:at + ROWS]
                ids, word = self.model.encode(_points("".join(words[k] for k in part)).reshape(len(part), length))
                found.append((ids, part[word]))
        ids, word = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(word, kind="stable")
        yield 0, len(words), ids[order], word[order]

    def decode(self, ids: np.ndarray, per_text: np.ndarray) -> list[str]:
        """Texts of consecutive runs of ids."""
        start = np.cumsum(self._size) - self._size
        data = self._bytes[ragged(start[ids], self._size[ids])].tobytes()
        ends = np.append(0, np.cumsum(self._size[ids]))[np.append(0, np.cumsum(per_text))]
        return [data[a + 1:b].decode("utf-8", "surrogatepass") for a, b in zip(ends, ends[1:])]


def encode_documents(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, ids, n_ids, exact) for each document; ``exact`` tells that decoding gives the text back."""
    model = PieceModel(model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = PieceTokens(model)
        for batch in batches:
            for begin, end, part in text_chunks(batch.column(1), BYTES):
                ids, count = tokens.encode(part)
                back = tokens.decode(ids, count)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(begin, end - begin),
                    pa.ListArray.from_arrays(pa.array(np.cumsum([0, *count]).astype(np.int32)), pa.array(ids.astype(np.int32))),
                    pa.array(count), pa.array([a == (b or "") for a, b in zip(back, part)]),
                ], names=["doc_id", "ids", "n_ids", "exact"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        run, "doc_id long, ids array<int>, n_ids long, exact boolean"
    )
