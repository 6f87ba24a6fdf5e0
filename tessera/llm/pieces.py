"""SentencePiece encoding that keeps track of the original text, and decoding.

``Normalizer`` rewrites a text by the longest prefix found in the model's compiled character map (a
double-array trie) and records for each resulting character which original bytes it stands for.
``PieceTokenizer`` merges the characters into pieces by the model's scores and projects every piece
through that record to a span of the original UTF-8 bytes. Models of the BPE kind are supported.
"""

from __future__ import annotations

import hashlib
import heapq
import re
import struct
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, BYTE = 1, 2, 3, 4, 6
CACHED_WORDS = 250_000  # of up to 64 characters each, which take about 70 MB


class Normalizer:
    """Text normalisation by a model's settings."""

    def __init__(self, charsmap: bytes = b"", dummy_prefix: bool = True, squeeze: bool = False):
        self.dummy_prefix, self.squeeze = dummy_prefix, squeeze
        self.trie: tuple[int, ...] = ()
        self.targets = b""
        if charsmap:
            (size,) = struct.unpack_from("<I", charsmap)
            self.trie = struct.unpack_from(f"<{size // 4}I", charsmap, 4)
            self.targets = charsmap[4 + size :]

    def longest_prefix(self, text: bytes, at: int) -> tuple[str, int] | None:
        """Replacement of the longest mapped prefix of ``text[at:]``, and the prefix's length."""
        node, found = 0, None
        unit = self.trie[0]
        node ^= (unit >> 10) << ((unit & 512) >> 6)
        for i in range(at, len(text)):
            node ^= text[i]
            unit = self.trie[node]
            if unit & 0x800000FF != text[i]:
                break
            node ^= (unit >> 10) << ((unit & 512) >> 6)
            if unit >> 8 & 1:
                start = self.trie[node] & 0x7FFFFFFF
                found = self.targets[start : self.targets.index(b"\0", start)].decode(), i + 1 - at
        return found

    def _rewritten(self, text: str) -> Iterator[tuple[str, int, int]]:
        """Characters of the mapped text with the original bytes that they stand for."""
        if not self.trie:
            at = 0
            for c in text:
                size = len(c.encode())
                yield c, at, at + size
                at += size
            return
        raw, at = text.encode(), 0
        while at < len(raw):
            hit = self.longest_prefix(raw, at)
            if hit is None:
                size = 1 if raw[at] < 128 else 2 if raw[at] < 224 else 3 if raw[at] < 240 else 4
                hit = raw[at : at + size].decode(), size
            for c in hit[0]:
                yield c, at, at + hit[1]
            at += hit[1]

    def aligned(self, text: str) -> tuple[str, list[tuple[int, int]]]:
        """The normalised text, with a space mark for each space, and each character's original byte span."""
        found = list(self._rewritten(text))
        if self.squeeze:
            kept: list[tuple[str, int, int]] = []
            for c in found:
                if c[0] != " " or (kept and kept[-1][0] != " "):
                    kept.append(c)
            while kept and kept[-1][0] == " ":
                kept.pop()
            found = kept
        if self.dummy_prefix and found:
            found.insert(0, (" ", found[0][1], found[0][1]))
        return "".join(c for c, _, _ in found).replace(" ", SPACE), [(a, b) for _, a, b in found]

    def plain(self, text: str) -> str:
        """The normalised text alone."""
        if self.trie or self.squeeze:
            return self.aligned(text)[0]
        return (" " * self.dummy_prefix + text).replace(" ", SPACE) if text else ""

    def spans(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Where each character of the normalised texts starts and ends in the bytes of its own text, for all texts in a row."""
        if self.trie or self.squeeze:
            found = np.array([span for text in texts for span in self.aligned(text)[1]], np.int64).reshape(-1, 2)
            return found[:, 0], found[:, 1]
        marked = [" " * self.dummy_prefix + text for text in texts if text]
        raw = np.frombuffer("".join(marked).encode(), np.uint8)
        sizes = np.diff(np.flatnonzero(raw & 0xC0 != 0x80), append=len(raw))
        counts = np.fromiter(map(len, marked), np.int64, len(marked))
        first = np.cumsum(counts) - counts
        if self.dummy_prefix:
            sizes[first] = 0
        ends = np.cumsum(sizes)
        ends -= np.repeat(ends[first] - sizes[first], counts)
        return ends - sizes, ends


class PieceTokenizer(dict):
    """Encoder and decoder of one model; as a mapping, it remembers the ids of the words it has met."""

    def __init__(self, model_file: str):
        from sentencepiece import sentencepiece_model_pb2 as schema

        super().__init__()
        model = schema.ModelProto()
        with open(model_file, "rb") as file:
            model.ParseFromString(file.read())
        kinds = {p.type for p in model.pieces}
        if model.trainer_spec.model_type != 2 or USER_DEFINED in kinds or model.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("only BPE models without user-defined pieces are supported")
        spec = model.normalizer_spec
        self.normalizer = Normalizer(spec.precompiled_charsmap, spec.add_dummy_prefix, spec.remove_extra_whitespaces)
        self.ids = {p.piece: i for i, p in enumerate(model.pieces) if p.type == NORMAL}
        self.order = {p.piece: -p.score for p in model.pieces if p.type == NORMAL}
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(model.pieces) if p.type == BYTE}
        self.unknown = next(i for i, p in enumerate(model.pieces) if p.type == UNKNOWN)
        self.end = next((i for i, p in enumerate(model.pieces) if p.piece == (model.trainer_spec.eos_piece or "</s>")), None)
        self.texts: list[bytes] = [
            b"" if p.type == CONTROL else bytes([int(p.piece[3:5], 16)]) if p.type == BYTE
            else (model.trainer_spec.unk_surface or " ⁇ ").encode() if p.type == UNKNOWN
            else p.piece.replace(SPACE, " ").encode()
            for p in model.pieces
        ]
        self.names = [str(i) for i in range(len(model.pieces))]
        # characters that a piece takes from the text; of the bytes of one character, the first takes it
        self.taken = np.array([
            0 if p.type == CONTROL else int(int(p.piece[3:5], 16) & 0xC0 != 0x80) if p.type == BYTE
            else 1 if p.type == UNKNOWN
            else len(p.piece)
            for p in model.pieces
        ])
        # No piece joins what stands before a space mark (or around a line break) with what follows, so the
        # words between can be encoded on their own.
        long = [p for p in self.ids if len(p) > 1]
        across = any(re.search(f"[^{SPACE}]{SPACE}", p) for p in long)
        line = "" if any("\n" in p for p in long) else "\n"
        self.words = re.compile(f"(?s).+" if across else f"{SPACE}*[^{SPACE}{line}]+|{SPACE}+" + f"|{line}" * bool(line))

        self._index_merges()

    def _index_merges(self) -> None:
        """Every pair of pieces that join to a piece, as sorted arrays for ``remember``."""
        pairs = {}
        for piece, i in self.ids.items():
            for cut in range(1, len(piece)):
                left, right = self.ids.get(piece[:cut]), self.ids.get(piece[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = i
        self.pairs = np.array(sorted(pairs) or [-1], np.int64)
        self.joined = np.array([pairs[k] for k in self.pairs.tolist()] if pairs else [0], np.int32)
        self.ranks = np.full(len(self.names), np.inf, np.float32)
        self.ranks[list(self.ids.values())] = [self.order[p] for p in self.ids]
        self.letters = np.array(sorted(ord(p) for p in self.ids if len(p) == 1), np.int64)
        self.letter_ids = np.array([self.ids[chr(c)] for c in self.letters.tolist()], np.int32)

    def _joins(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The piece that each pair joins to and its rank (infinite if there is none)."""
        key = left.astype(np.int64) << 32 | right.astype(np.int64) & 0xFFFFFFFF
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        found = self.joined[at]
        return found, np.where(self.pairs[at] == key, self.ranks[found], np.float32(np.inf))

    def remember(self, words: list[str]) -> None:
        """Encode many words at once: each step joins the best pair of every word that still has one."""
        if len(self) + len(words) > CACHED_WORDS:
            self.clear()
        for longest in (8, 16, 32):
            some = [w for w in words if longest // 2 < len(w) <= longest or (longest == 8 and 1 < len(w) <= 4)]
            if not some:
                continue
            sizes = np.fromiter(map(len, some), np.int64, len(some))
            codes = np.frombuffer("".join(some).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
            at = np.minimum(np.searchsorted(self.letters, codes), len(self.letters) - 1)
            letters = np.where(self.letters[at] == codes, self.letter_ids[at], -1)
            parts = np.full((len(some), longest), -2, np.int32)
            parts[np.arange(longest) < sizes[:, None]] = letters
            known = ~(parts == -1).any(axis=1)
            some = [w for w, k in zip(some, known.tolist(), strict=True) if k]
            parts, sizes = parts[known], sizes[known]
            rows = np.arange(len(some))
            joined, ranks = self._joins(parts[:, :-1], parts[:, 1:])
            done = np.full((len(some), longest), -2, np.int32)
            while len(rows):
                best = ranks.argmin(axis=1)
                line = np.arange(len(rows))
                live = np.isfinite(ranks[line, best])
                done[rows[~live], : parts.shape[1]] = parts[~live]
                rows, parts, joined, ranks, best = rows[live], parts[live], joined[live], ranks[live], best[live]
                if not len(rows):
                    break
                line, width = np.arange(len(rows)), parts.shape[1]
                parts[line, best] = joined[line, best]
                later = np.arange(width - 1) > best[:, None]
                parts = np.where(later, parts[:, 1:], parts[:, :-1])
                joined = np.where(later[:, :-1] | (np.arange(width - 2) == best[:, None]), joined[:, 1:], joined[:, :-1])
                ranks = np.where(later[:, :-1] | (np.arange(width - 2) == best[:, None]), ranks[:, 1:], ranks[:, :-1])
                if width == 2:
                    done[rows, :1] = parts
                    break
                for near in (best - 1, best):
                    near_ok = np.flatnonzero((near >= 0) & (near < width - 2))
                    spot = near[near_ok]
                    joined[near_ok, spot], ranks[near_ok, spot] = self._joins(parts[near_ok, spot], parts[near_ok, spot + 1])
            counts = (done != -2).sum(axis=1).tolist()
            self.update((w, tuple(ids[:n])) for w, ids, n in zip(some, done.tolist(), counts, strict=True))

    def merged(self, word: str) -> list[str]:
        """Pieces of a word: the best-scored neighbours merge first, the leftmost of equals."""
        parts, order = list(word), self.order
        if len(parts) > 64:
            return self._merged_long(parts)
        never = float("inf")
        ranks = [order.get(a + b, never) for a, b in zip(parts, parts[1:], strict=False)]
        while ranks:
            best = min(ranks)
            if best == never:
                break
            i = ranks.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del ranks[i]
            if i < len(ranks):
                ranks[i] = order.get(parts[i] + parts[i + 1], never)
            if i:
                ranks[i - 1] = order.get(parts[i - 1] + parts[i], never)
        return parts

    def _merged_long(self, parts: list[str]) -> list[str]:
        """The same with a heap, for words of any length."""
        order, n = self.order, len(parts)
        after, before = [*range(1, n), -1], [-1, *range(n - 1)]
        heap = [(r, i, parts[i] + parts[i + 1]) for i in range(n - 1) if (r := order.get(parts[i] + parts[i + 1])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, both = heapq.heappop(heap)
            j = after[i]
            if not parts[i] or j < 0 or parts[i] + parts[j] != both:
                continue
            parts[i], parts[j] = both, ""
            after[i] = after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b >= 0 and (r := order.get(parts[a] + parts[b])) is not None:
                    heapq.heappush(heap, (r, a, parts[a] + parts[b]))
        return [p for p in parts if p]

    def piece_ids(self, piece: str) -> tuple[int, ...]:
        """A piece's id, or those of its bytes where the vocabulary lacks it."""
        found = self.ids.get(piece)
        if found is not None:
            return (found,)
        return tuple(self.bytes[b] for b in piece.encode()) if self.bytes else (self.unknown,)

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) > CACHED_WORDS:
            self.clear()
        out: tuple[int, ...] = ()
        for piece in self.merged(word):
            out += self.piece_ids(piece)
        if len(word) < 64:
            self[word] = out
        return out

    def encode_many(self, texts: list[str]) -> Iterator[list[int]]:
        """For each text the ids of its pieces, then the end id."""
        split = [self.words.findall(self.normalizer.plain(text)) for text in texts]
        new = [word for word in set().union(*split) if word not in self]
        if len(new) > 50:
            self.remember(new)
        for words in split:
            out: list[int] = []
            for ids in map(self.__getitem__, words):
                out += ids
            out.append(self.end)
            yield out

    def encode(self, text: str) -> list[int]:
        """Ids of one text's pieces, then the end id."""
        return next(self.encode_many([text]))

    def encode_aligned(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """``(counts, ids, starts, ends)``: pieces per text, and for all pieces in a row the bytes of the original text that they stand for.

        The mark put before a text covers nothing of it. The byte pieces of one character share its span.
        """
        found = list(self.encode_many(texts))
        counts = np.fromiter(map(len, found), np.int64, len(found))
        ids = np.fromiter(chain.from_iterable(found), np.int32, counts.sum())
        taken = self.taken[ids]
        last = np.cumsum(taken) - 1
        first = last + 1 - np.maximum(taken, 1)
        # one more character, for end ids that no character precedes
        starts, ends = (np.append(x, 0).astype(np.int32) for x in self.normalizer.spans(texts))
        starts, ends = starts[first], ends[last]
        tail = np.cumsum(counts) - 1
        starts[tail] = ends[tail] = [len(text.encode()) for text in texts]
        return counts, ids, starts, ends

    def encode_spans(self, text: str) -> list[tuple[int, int, int]]:
        """``(id, start, end)`` for each piece of one text."""
        return list(zip(*(x.tolist() for x in self.encode_aligned([text])[1:]), strict=True))

    def decode(self, ids: list[int]) -> str:
        """Text of the pieces without the mark put before it; bytes that form no character become U+FFFD."""
        raw = b"".join(map(self.texts.__getitem__, ids))
        if self.normalizer.dummy_prefix and raw[:1] == b" ":
            raw = raw[1:]
        try:
            return raw.decode()
        except UnicodeDecodeError:
            return re.sub("[\udc80-\udcff]", "�", raw.decode("utf-8", "surrogateescape"))


@lru_cache(maxsize=2)
def tokenizer(model: bytes) -> PieceTokenizer:
    """The tokenizer of a serialised model, kept for the life of a worker."""
    import tempfile

    with tempfile.NamedTemporaryFile() as file:
        file.write(model)
        file.flush()
        return PieceTokenizer(file.name)


def encode_texts(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text", spans: bool = True) -> DataFrame:
    """``(<id_col>, ids, starts, ends)``: piece ids with the end id, and each piece's byte span in the text.

    Without ``spans``, the ids alone, which is faster.
    Null texts are empty and yield the end id alone; repeated rows are encoded each. Other columns are
    ignored.
    """
    model = _model_bytes(model_file)

    def encode_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = tokenizer(model)
        for batch in batches:
            at = 0
            for part in _parts(batch.column("text")):
                ids = pa.array(list(pieces.encode_many(part)), pa.list_(pa.int32()))
                yield pa.record_batch([batch.column("key").slice(at, len(part)), ids], names=["key", "ids"])
                at += len(part)
        pieces.clear()

    rows = docs.select(F.col(id_col).alias("key"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    if not spans:
        return rows.mapInArrow(encode_ids, f"key {kind}, ids array<int>").withColumnRenamed("key", id_col)
    out = rows.mapInArrow(partial(_aligned, model), f"key {kind}, ids array<int>, starts array<int>, ends array<int>")
    return out.withColumnRenamed("key", id_col)


def _aligned(model: bytes, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ids and byte spans of the texts of ``(key, text)``. A worker outlives its tasks, so the words go at the end of each."""
    pieces = tokenizer(model)
    for batch in batches:
        at = 0
        for part in _parts(batch.column("text")):
            counts, *found = pieces.encode_aligned(part)
            cuts = pa.array(np.concatenate(([0], np.cumsum(counts))), pa.int32())
            columns = [pa.ListArray.from_arrays(cuts, pa.array(x)) for x in found]
            yield pa.record_batch([batch.column("key").slice(at, len(part)), *columns], names=["key", "ids", "starts", "ends"])
            at += len(part)
    pieces.clear()


def decode_ids(encoded: DataFrame, model_file: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """``(<id_col>, text)`` from piece ids; null ids give an empty text."""
    model = _model_bytes(model_file)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = tokenizer(model)
        for batch in batches:
            texts = [pieces.decode(ids.as_py() or []) for ids in batch.column("ids")]
            yield pa.record_batch([batch.column("key"), pa.array(texts, pa.string())], names=["key", "text"])

    rows = encoded.select(F.col(id_col).alias("key"), F.col(ids_col).alias("ids"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(decode, f"key {kind}, text string").withColumnRenamed("key", id_col)


def encoding_digests(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(<id_col>, n_tokens, ids_sha256, decoded_sha256)``: fingerprints of each text's ids and of the text decoded from them.

    The ids are those of ``encode_texts``, joined by a space in decimal, and digested in the task that makes them.
    Nulls, repeated rows and other columns as there.
    """
    model = _model_bytes(model_file)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = tokenizer(model)
        for batch in _aligned(model, batches):
            counts, ids_sha, text_sha = [], [], []
            for row in batch.column("ids"):
                ids = row.values.to_numpy().tolist()
                counts.append(len(ids))
                ids_sha.append(hashlib.sha256(" ".join(map(pieces.names.__getitem__, ids)).encode()).hexdigest())
                text_sha.append(hashlib.sha256(pieces.decode(ids).encode()).hexdigest())
            yield pa.record_batch(
                [batch.column("key"), pa.array(counts, pa.int64()), pa.array(ids_sha, pa.string()), pa.array(text_sha, pa.string())],
                names=["key", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    rows = docs.select(F.col(id_col).alias("key"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    out = rows.mapInArrow(digest, f"key {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")
    return out.withColumnRenamed("key", id_col)


def _parts(texts: pa.Array, limit: int = 1 << 18) -> Iterator[list[str]]:
    """Lists of texts of about ``limit`` characters together; nulls are empty."""
    held, size = [], 0
    for text in texts:
        held.append(text.as_py() or "")
        size += len(held[-1])
        if size >= limit:
            yield held
            held, size = [], 0
    yield held


def _model_bytes(model_file: str) -> bytes:
    with open(model_file, "rb") as file:
        return file.read()
