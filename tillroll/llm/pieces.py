"""Subword pieces of whole texts, each with the bytes of the original text it stands for.

A text is first normalised through the model's compiled character map: at every
character the longest entry that matches is replaced, and each normalised byte
remembers the original byte it came from.  Merges never join a piece to the
white space after it, so the normalised text falls into chunks - white space and
what follows it - and only chunks not met before are given to the model.  The
pieces' widths then lead through the remembered bytes back to the original text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import textscan
from tillroll.sources.tables import read_table

SPACE = 0x20
ESCAPED_SPACE = "▁"
# Chunks whose pieces a Python worker remembers.
REMEMBERED_CHUNKS = 1_000_000


class CharacterMap:
    """The longest-prefix replacements of a model's compiled character map.

    The map is a double-array trie of 32-bit units, whose leaves point into a
    block of zero-terminated replacements.  An empty map replaces nothing.
    """

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled[4 : 4 + size], "<u4").astype(np.int64)
        self.replacements = compiled[4 + size :]

    @staticmethod
    def _child(unit: np.ndarray) -> np.ndarray:
        return (unit >> 10) << ((unit & 512) >> 6)

    def longest(self, data: np.ndarray, starts: np.ndarray, room: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Length and replacement of the longest entry at each start, within ``room`` bytes."""
        length, value = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
        if not len(self.units):
            return length, value
        live, node, depth = np.arange(len(starts)), np.full(len(starts), self._child(self.units[:1])[0]), 0
        while len(live):
            inside = room[live] > depth
            live, node = live[inside], node[inside]
            byte = data[starts[live] + depth].astype(np.int64)
            node = node ^ byte
            unit = self.units[node]
            found = (unit & 0x800000FF) == byte
            live, unit = live[found], unit[found]
            node, depth = node[found] ^ self._child(unit), depth + 1
            leaf = (unit >> 8) & 1 == 1
            length[live[leaf]] = depth
            value[live[leaf]] = self.units[node[leaf]] & 0x7FFFFFFF
        return length, value

    def replacement(self, value: int) -> bytes:
        return self.replacements[value : self.replacements.index(b"\0", value)]


@dataclass
class Normalised:
    """Bytes of several texts after normalisation, white space as single spaces.

    ``source`` has the original place of each byte and, last, the end of all texts.
    """

    data: np.ndarray
    source: np.ndarray
    first: np.ndarray


@dataclass
class Encoded:
    """Pieces of several texts: ids, the original bytes they span, and each text's first piece."""

    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


class PieceEncoder:
    """Encodes texts as the model does, for merge-based models with pieces for single bytes."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        with open(path, "rb") as file:
            proto = sentencepiece_model_pb2.ModelProto.FromString(file.read())
        trainer, self.rules = proto.trainer_spec, type(proto.normalizer_spec)()
        self.rules.CopyFrom(proto.normalizer_spec)
        if trainer.model_type != trainer.BPE or not trainer.byte_fallback or trainer.treat_whitespace_as_suffix:
            raise ValueError(f"{path}: only merge-based models with byte pieces and leading white space are supported")
        self.map = CharacterMap(self.rules.precompiled_charsmap)
        self.model = SentencePieceProcessor(model_file=path)
        # The same merges for text that is normalised already.
        proto.normalizer_spec.precompiled_charsmap = b""
        proto.normalizer_spec.add_dummy_prefix = proto.normalizer_spec.remove_extra_whitespaces = False
        self.merges = SentencePieceProcessor(model_proto=proto.SerializeToString())
        texts = [p.piece for p in proto.pieces]
        byte = [p.type == p.BYTE for p in proto.pieces]
        self.width = np.array([1 if b else len(t.replace(ESCAPED_SPACE, " ").encode()) for t, b in zip(texts, byte)], np.int64)
        self.in_chunks = not any(ESCAPED_SPACE in t.lstrip(ESCAPED_SPACE) for t in texts)
        self._forget()

    def _forget(self) -> None:
        self.known, self.place, self.count = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.pieces = np.zeros(0, np.int32)

    def normalise(self, column: pa.Array) -> Normalised:
        """Apply the character map and the model's white-space rules; a null text is empty."""
        column = pc.fill_null(column, "").cast(pa.large_string())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
        data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if offsets[-1] > offsets[0] else np.zeros(0, np.uint8)
        offsets = offsets - offsets[0]
        source = np.arange(len(data))
        if len(self.map.units):
            data, source = self._replaced(data, offsets)
        if self.rules.remove_extra_whitespaces:
            space = data == SPACE
            edge = np.zeros(len(data) + 1, bool)
            edge[np.searchsorted(source, offsets)] = True
            keep = ~space
            keep[1:] |= ~space[:-1] & ~edge[1:-1]
            data, source = data[keep], source[keep]
        escaped = np.flatnonzero((data[:-2] == 0xE2) & (data[1:-1] == 0x96) & (data[2:] == 0x81))
        if len(escaped):
            data = data.copy()
            data[escaped] = SPACE
            gone = np.concatenate([escaped + 1, escaped + 2])
            data, source = np.delete(data, gone), np.delete(source, gone)
        first = np.searchsorted(source, offsets)
        if self.rules.remove_extra_whitespaces:
            solid = np.concatenate([[0], np.cumsum(data != SPACE)])
            keep = solid[:-1] < np.repeat(solid[first[1:]], np.diff(first))  # something but white space follows
            data, source = data[keep], source[keep]
            first = np.searchsorted(source, offsets)
        if self.rules.add_dummy_prefix:
            worded = first[:-1][np.diff(first) > 0]
            data, source = np.insert(data, worded, SPACE), np.insert(source, worded, source[worded])
            first = np.searchsorted(source, offsets)
        return Normalised(data, np.append(source, offsets[-1]), first)

    def _replaced(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts = np.flatnonzero((data & 0xC0) != 0x80)
        room = np.repeat(offsets[1:], np.diff(offsets))[starts] - starts
        length, value = self.map.longest(data, starts, room)
        inserted, places, gone, free = [], [], np.zeros(len(data) + 1, np.int64), 0
        for k in np.flatnonzero(length).tolist():
            at, n = int(starts[k]), int(length[k])
            if at >= free:  # not inside the entry before
                free = at + n
                gone[at] += 1
                gone[free] -= 1
                new = self.map.replacement(int(value[k]))
                inserted.append(new)
                places.append((at, len(new)))
        kept = np.flatnonzero(np.cumsum(gone[:-1]) == 0)
        at = np.repeat(*np.array(places, np.int64).reshape(-1, 2).T)
        where = np.searchsorted(kept, at)
        return np.insert(data[kept], where, np.frombuffer(b"".join(inserted), np.uint8)), np.insert(kept, where, at)

    def _learn(self, hashes: np.ndarray, chunks: list[str]) -> None:
        found = self.merges.encode(chunks, num_threads=1)
        count = np.array([len(x) for x in found], np.int64)
        place = len(self.pieces) + np.cumsum(count) - count
        self.pieces = np.concatenate([self.pieces, *[np.array(x, np.int32) for x in found]])
        known = np.concatenate([self.known, hashes])
        order = np.argsort(known)
        self.known = known[order]
        self.place, self.count = np.concatenate([self.place, place])[order], np.concatenate([self.count, count])[order]

    def encode(self, column: pa.Array) -> Encoded:
        text = self.normalise(column)
        space = text.data == SPACE
        begins = np.zeros(len(text.data) + 1, bool)
        if self.in_chunks:
            begins[1:-1] = space[1:] & ~space[:-1]
        begins[text.first] = True
        starts = np.flatnonzero(begins[:-1])
        ends = np.append(starts[1:], len(text.data))[: len(starts)]
        chunks = textscan.Words(np.append(text.data, np.zeros(8, np.uint8)), starts, ends, np.searchsorted(starts, text.first))
        distinct, where, which = np.unique(chunks.hashes(), return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED_CHUNKS:
            self._forget()
        new = np.flatnonzero(~np.isin(distinct, self.known))
        if len(new):
            raw = text.data.tobytes()
            spelled = zip(starts[where[new]].tolist(), ends[where[new]].tolist())
            self._learn(distinct[new], [raw[a:b].decode() for a, b in spelled])
        row = np.searchsorted(self.known, distinct)[which]
        count = self.count[row]
        after = np.cumsum(count)
        total = int(after[-1]) if len(after) else 0
        ids = self.pieces[np.arange(total) + np.repeat(self.place[row] - after + count, count)]
        reached = np.concatenate([[0], np.cumsum(self.width[ids])])
        first = np.concatenate([[0], after])[chunks.first]
        limit = np.repeat(text.source[text.first[1:]], np.diff(first))  # spans end inside their own text
        return Encoded(ids, text.source[reached[:-1]], np.minimum(text.source[reached[1:]], limit), first)


_ENCODERS: dict[str, PieceEncoder] = {}


def _encoder(path: str) -> PieceEncoder:
    return _ENCODERS.get(path) or _ENCODERS.setdefault(path, PieceEncoder(path))


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_documents(documents: DataFrame, model: str | None = None) -> DataFrame:
    """``doc_id`` and its pieces: ``ids``, and ``starts`` and ``ends`` in bytes of the UTF-8 text.

    ``model`` is the path of a model file that every executor can read, by
    default ``piece_bpe_32k.model`` in the folder named by ``TOKENIZER_DIR``.
    Null and empty texts have no pieces; every row gives a row, repeated or not.
    A piece for a single byte spans that byte, and white space that the model
    adds spans nothing.
    """
    model = model or default_model()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in textscan.slices(batch.column(1)):
                texts = batch.column(1).slice(lo, hi - lo)
                got = _encoder(model).encode(texts)
                sizes = np.asarray(pc.fill_null(pc.binary_length(texts), 0), dtype=np.int64)
                begin = np.repeat(np.cumsum(sizes) - sizes, np.diff(got.first))
                lists = [pa.ListArray.from_arrays(pa.array(got.first, pa.int32()), pa.array(values))
                         for values in (got.ids, got.starts - begin, got.ends - begin)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(lo, hi - lo), *lists], ["doc_id", "ids", "starts", "ends"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode, "doc_id long, ids array<int>, starts array<long>, ends array<long>"
    )


def encoding_digests(documents: DataFrame, model: str | None = None) -> DataFrame:
    """Fingerprints of every document's ids and of the text they decode to, for comparing encoders.

    ``spanned_bytes`` counts the bytes of the text inside the spans of its pieces.
    """
    model = model or default_model()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in textscan.slices(batch.column(1)):
                encoder = _encoder(model)
                got = encoder.encode(batch.column(1).slice(lo, hi - lo))
                spans = np.concatenate([[0], np.cumsum(got.ends - got.starts)])[got.first]
                hashed, decoded = [], []
                for a, b in zip(got.first[:-1].tolist(), got.first[1:].tolist()):
                    ids = got.ids[a:b].tolist()
                    hashed.append(sha256(",".join(map(str, ids)).encode()).hexdigest())
                    decoded.append(sha256(encoder.model.decode(ids).encode() if ids else b"").hexdigest())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(lo, hi - lo), pa.array(np.diff(got.first)), pa.array(hashed, pa.string()),
                     pa.array(decoded, pa.string()), pa.array(np.diff(spans))],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "spanned_bytes"],
                )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, spanned_bytes long"
    )


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    return encoding_digests(read_table(spark, folder, "documents"))
