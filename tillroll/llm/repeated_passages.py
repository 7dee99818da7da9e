"""Passages of 13 words and more that repeat across documents, found by recompression.

Two rounds name neighbouring words: a pair becomes one symbol when its first
member's coin shows heads and its second's tails.  Names and coins are hashes,
so all tasks agree on them without exchanging a dictionary, and equal passages
get equal symbols except at their edges.  Of any 13 words the middle one lies in
such a symbol, of at most four words.  One name per symbol, with the words that
every window around it shares, is compared across all documents; only around
names that recur are the windows themselves compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import textscan
from tillroll.sources.tables import read_table

WINDOW_WORDS = 13
_HALF = WINDOW_WORDS // 2
# Text bytes whose names one task compares.
BUCKET_BYTES = 12 << 20

_NAMES = "bucket int, doc_ids binary, rows binary, counts binary, names binary, places binary"
_PACKED = "part int, bucket int, rows binary, counts binary, places binary"
_FLAGS = "row long, buckets binary, places binary"
# Buckets whose flags meet in one task when they are sorted by text.
BUCKETS_PER_PART = 8


def recompress(words: np.ndarray, text: np.ndarray, rounds: int = 2) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbol names with the words where each begins and ends; ``text`` keeps texts apart."""
    name, begin, end = words, np.arange(len(words)), np.arange(1, len(words) + 1)
    for k in range(rounds):
        heads = (textscan.mix(name + np.uint64(k + 1)) >> np.uint64(63)).astype(bool)
        joins = heads[:-1] & ~heads[1:] & (text[begin[:-1]] == text[begin[1:]])
        first = np.append(joins, False)[: len(name)]
        second = np.concatenate([[False], joins])[: len(name)]
        merged = name.copy()
        merged[first] = textscan.mix(name[first] * np.uint64(3) + textscan.mix(name[second]))
        end = end.copy()
        end[first] = end[second]
        name, begin, end = merged[~second], begin[~second], end[~second]
    return name, begin, end


class Passages:
    """Window names and symbol names of several texts, in word order."""

    def __init__(self, texts: pa.Array):
        self.words = textscan.scan(texts)
        self.first = self.words.first
        self.hashes = self.words.hashes()
        self.text = self.words.text_of()
        self.window_starts = np.flatnonzero(textscan.whole_windows(self.first, WINDOW_WORDS))

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Name and text of each whole window."""
        return textscan.windows(self.hashes, WINDOW_WORDS)[self.window_starts], self.text[self.window_starts]

    def symbols(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Name, text, begin and end of each symbol in the middle of some window.

        The name covers the words common to all windows whose middle word lies
        in the symbol.
        """
        name, begin, end = recompress(self.hashes, self.text)
        text = self.text[begin]
        left, right = end - 1 - _HALF, begin + _HALF
        inside = (left >= self.first[text]) & (right < self.first[text + 1])
        name, text, begin, end, left = name[inside], text[inside], begin[inside], end[inside], left[inside]
        length = WINDOW_WORDS + 1 - (end - begin)
        for n in np.unique(length):
            own = length == n
            name[own] = textscan.mix(name[own] + textscan.windows(self.hashes, int(n))[left[own]])
        return name, text, begin, end


def _dealt(names: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Order by bucket, keeping word order, and each bucket's limits in it."""
    bucket = ((names >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    return order, np.searchsorted(bucket[order], np.arange(buckets + 1))


def _send(part: pa.RecordBatch, names: np.ndarray, text: np.ndarray, buckets: int, places: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
    """One row per bucket with the names that fall there, and how many are each text's."""
    doc_ids, rows = (part.column(c).to_numpy(zero_copy_only=False) for c in ("doc_id", "row"))
    order, limits = _dealt(names, buckets)
    for b in np.flatnonzero(np.diff(limits)).tolist():
        own = order[limits[b] : limits[b + 1]]
        some, counts = np.unique(text[own], return_counts=True)
        binary = [doc_ids[some], rows[some], counts.astype("<i4"), names[own], np.zeros(0, "<i4") if places is None else places[own].astype("<i4")]
        yield pa.RecordBatch.from_arrays(
            [pa.array([b], pa.int32()), *[pa.array([x.tobytes()], pa.binary()) for x in binary]],
            ["bucket", "doc_ids", "rows", "counts", "names", "places"],
        )


def _marked(flagged: tuple[bytes, bytes], names: np.ndarray, buckets: int) -> np.ndarray:
    """One text's names as a mask of those that the comparison flagged."""
    order, limits = _dealt(names, buckets)
    bucket, place = (np.frombuffer(x, "<i4") for x in flagged)
    out = np.zeros(len(names), bool)
    out[order[limits[bucket] + place]] = True
    return out


def _column(table: pa.Table, name: str, kind: str) -> np.ndarray:
    """Arrays stored as binary values, one after another."""
    return np.concatenate([np.frombuffer(v.as_buffer(), kind) for v in table[name]])


def _by_text(table: pa.Table) -> pa.Table:
    """Bring each text's flags from all buckets together."""
    counts = _column(table, "counts", "<i4")
    per_bucket = [len(v.as_buffer()) // 4 for v in table["places"]]
    buckets = np.repeat(table["bucket"].to_numpy().astype("<i4"), per_bucket)
    rows = np.repeat(_column(table, "rows", "<i8"), counts)
    order = np.argsort(rows, kind="stable")
    texts, first = np.unique(rows[order], return_index=True)
    parts = [[x.tobytes() for x in np.split(v[order], first[1:])] for v in (buckets, _column(table, "places", "<i4"))]
    return pa.table({"row": texts, "buckets": pa.array(parts[0], pa.binary()), "places": pa.array(parts[1], pa.binary())})


def compare_names(sent: DataFrame, buckets: int, only_later: bool) -> DataFrame:
    """Flag names that documents share; with ``only_later``, not in the smallest ``doc_id``.

    A bucket holds a fixed share of all names.  A flag is the place sent with
    the name or else, so that places need not travel, its number among the
    text's names in the bucket.
    """

    def compare(table: pa.Table) -> pa.Table:
        counts, rows, names = (_column(table, n, k) for n, k in (("counts", "<i4"), ("rows", "<i8"), ("names", "<u8")))
        owner = np.repeat(np.arange(len(counts)), counts)
        doc = _column(table, "doc_ids", "<i8")[owner]
        order = np.argsort(names, kind="stable")
        changes = np.ones(len(order), bool)
        changes[1:] = names[order[1:]] != names[order[:-1]]
        begins = np.flatnonzero(changes)
        sizes = np.diff(begins, append=len(order))
        least = np.minimum.reduceat(doc[order], begins)
        if only_later:
            flagged = doc[order] > np.repeat(least, sizes)
        else:
            flagged = np.repeat(np.maximum.reduceat(doc[order], begins) > least, sizes)
        at = np.sort(order[flagged])
        places = _column(table, "places", "<i4")
        place = places[at] if len(places) else (at - (np.cumsum(counts) - counts)[owner[at]]).astype("<i4")
        part = (rows.view(np.uint64) >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
        bucket, out = table["bucket"][0].as_py(), []
        for p in np.unique(part[owner[at]]).tolist():
            own = part[owner[at]] == p
            texts, flags = np.unique(owner[at][own], return_counts=True)
            packed = [rows[texts], flags.astype("<i4"), place[own]]
            out.append({"part": p, "bucket": bucket} | dict(zip(("rows", "counts", "places"), (x.tobytes() for x in packed))))
        return pa.Table.from_pylist(out, _PACKED_ARROW)

    parts = -(-buckets // BUCKETS_PER_PART)
    return sent.groupBy("bucket").applyInArrow(compare, _PACKED).groupBy("part").applyInArrow(_by_text, _FLAGS)


_PACKED_ARROW = pa.schema(
    [("part", pa.int32()), ("bucket", pa.int32()), ("rows", pa.binary()), ("counts", pa.binary()), ("places", pa.binary())]
)
_KEPT = "doc_id long, n_words long, n_removed long, kept string"


def _without_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the words of each text that its flagged windows cover."""
    for batch in batches:
        for lo, hi in textscan.slices(batch.column(1)):
            total, removed, kept = [], [], []
            for text, places in zip(*(c.slice(lo, hi - lo).to_pylist() for c in batch.columns[1:])):
                words = (text or "").encode().split()
                edge = np.zeros(len(words) + 1, np.int64)
                start = np.frombuffer(places or b"", "<i4")
                np.add.at(edge, start, 1)
                np.add.at(edge, start + WINDOW_WORDS, -1)
                stays = np.cumsum(edge)[:-1] == 0
                total.append(len(words))
                removed.append(len(words) - int(stays.sum()))
                kept.append(b" ".join(compress(words, stays.tolist())).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(lo, hi - lo), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                ["doc_id", "n_words", "n_removed", "kept"],
            )


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Remove words inside windows that also start in a document with a smaller ``doc_id``.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the remaining
    words joined by spaces.  Windows are judged on the given texts, not on what
    is left.  A null text has no words; a null ``doc_id`` is neither smaller nor
    larger than another, so its text stays whole.
    """
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // BUCKET_BYTES))
    texts = documents.select(F.col("doc_id").cast("long"), "text", F.xxhash64("doc_id", "text").alias("row"))

    def send_symbols(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in textscan.slices(batch.column(1)):
                part = batch.slice(lo, hi - lo)
                name, text, _, _ = Passages(part.column(1)).symbols()
                yield from _send(part, name, text, buckets)

    def send_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in textscan.slices(batch.column(1)):
                part = batch.slice(lo, hi - lo)
                found = Passages(part.column(1))
                name, text, begin, end = found.symbols()
                limits = np.searchsorted(text, np.arange(part.num_rows + 1))
                shared = np.zeros(len(found.hashes) + 1, np.int64)
                for k, flagged in enumerate(zip(part.column("buckets").to_pylist(), part.column("places").to_pylist())):
                    own = slice(limits[k], limits[k + 1])
                    hit = _marked(flagged, name[own], buckets)
                    np.add.at(shared, begin[own][hit], 1)
                    np.add.at(shared, end[own][hit], -1)
                names, text = found.windows()
                due = np.cumsum(shared)[found.window_starts + _HALF] > 0
                yield from _send(part, names[due], text[due], buckets, (found.window_starts - found.first[text])[due])

    symbols = compare_names(texts.where("doc_id is not null").mapInArrow(send_symbols, _NAMES), buckets, only_later=False)
    near = texts.join(symbols, "row").select("doc_id", "text", "row", "buckets", "places")
    windows = compare_names(near.mapInArrow(send_windows, _NAMES), buckets, only_later=True)
    return texts.join(windows, "row", "left").select("doc_id", "text", "places").mapInArrow(_without_windows, _KEPT)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    return remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )
