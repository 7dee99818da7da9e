"""Packing tokenised documents into fixed-length training sequences.

Documents are tokenised where they lie; only their lengths travel.  Pieces are
dealt into groups of about ``GROUP_PIECES``, and each group is packed by the
sum-of-squares rule: a piece goes where the squared counts of open bins per
remaining gap become smallest.  The bins that a group could not fill are then
packed again as items of their own, so a group leaves no lasting waste.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import textscan
from tillroll.session import checkpoint
from tillroll.sources.tables import read_table

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
GROUP_PIECES = 2_000
# Word spellings whose ids a Python worker remembers.
REMEMBERED_WORDS = 1_000_000

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class WordEncoder:
    """Token ids of texts from the ids of their distinct words.

    The vocabulary's normaliser and splitter never join text across ASCII white
    space, so a text's ids are those of its words in order.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self._forget()

    def _forget(self) -> None:
        """Known words by hash, in order, with the place and number of their ids in ``ids``."""
        self.known, self.place, self.count = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        found = [x.ids for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        count = np.array([len(x) for x in found], np.int64)
        place = len(self.ids) + np.cumsum(count) - count
        self.ids = np.append(self.ids, np.fromiter((i for x in found for i in x), np.uint32, int(count.sum())))
        known = np.append(self.known, hashes)
        order = np.argsort(known)
        self.known, self.place, self.count = known[order], np.append(self.place, place)[order], np.append(self.count, count)[order]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after another, and each text's number of ids."""
        words = textscan.scan(texts)
        distinct, where, which = np.unique(words.hashes(), return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED_WORDS:
            self._forget()
        at = np.searchsorted(self.known, distinct)
        is_new = at == len(self.known)
        is_new[~is_new] = self.known[at[~is_new]] != distinct[~is_new]
        new = np.flatnonzero(is_new)
        if len(new):
            raw = words.data.tobytes()
            spans = zip(words.starts[where[new]].tolist(), words.ends[where[new]].tolist())
            self._learn(distinct[new], [raw[a:b].decode() for a, b in spans])
        row = np.searchsorted(self.known, distinct)[which]
        each = self.count[row]
        ends = np.cumsum(each)
        out = self.ids[np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(self.place[row] - ends + each, each)]
        before = np.concatenate([[0], ends])
        return out, np.diff(before[words.first])


_ENCODERS: dict[str, WordEncoder] = {}


def cut_into_pieces(documents: DataFrame, vocabulary: str, tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece of a document: where it starts, its length and its ids' checksum.

    A document is its ids followed by an end-of-document id; only documents
    longer than ``tokens`` are cut.  A null text counts as empty.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _ENCODERS.get(vocabulary) or _ENCODERS.setdefault(vocabulary, WordEncoder(vocabulary))
        for batch in batches:
            keys = batch.column(0)
            for lo, hi in textscan.slices(batch.column(1)):
                ids, counts = encoder.encode(batch.column(1).slice(lo, hi - lo))
                ends = np.cumsum(counts)
                row, piece, start, length, crc = [], [], [], [], []
                for k, (end, n) in enumerate(zip(ends.tolist(), counts.tolist())):
                    own = np.append(ids[end - n : end], np.uint32(END_OF_DOCUMENT)).astype("<u4")
                    for p, at in enumerate(range(0, n + 1, tokens)):
                        part = own[at : at + tokens]
                        row.append(lo + k)
                        piece.append(p)
                        start.append(at)
                        length.append(len(part))
                        crc.append(zlib.crc32(part))
                yield pa.RecordBatch.from_arrays(
                    [keys.take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                     pa.array(length, pa.int64()), pa.array(crc, pa.int64())],
                    ["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(pieces, _PIECES)


def sum_of_squares_bins(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Each item's bin and its offset there, longest items first.

    ``open_bins[g]`` counts bins with gap ``g``.  Moving a bin from gap ``g`` to
    ``g - size`` changes the sum of squares by ``2 (open[g - size] - open[g]) + 2``;
    a new bin and a filled one count on one side only.
    """
    open_bins = np.zeros(capacity + 1, np.int64)
    stacks: list[list[int]] = [[] for _ in range(capacity + 1)]
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    made = 0
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        after = open_bins[: capacity + 1 - size]
        change = np.where(open_bins[size:] > 0, 2 * (after - open_bins[size:]) + 2, np.iinfo(np.int64).max)
        change[-1] = 2 * after[-1] + 1
        if open_bins[size]:
            change[0] = 1 - 2 * open_bins[size]
        gap = size + int(np.argmin(change))
        if gap == capacity:
            chosen, made = made, made + 1
        else:
            chosen = stacks[gap].pop()
            open_bins[gap] -= 1
        bins[item], offsets[item] = chosen, capacity - gap
        if gap > size:
            stacks[gap - size].append(chosen)
            open_bins[gap - size] += 1
    return bins, offsets


def _packed(items: DataFrame, group, keys: str, capacity: int, columns: list[str]) -> DataFrame:
    def pack(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(columns, kind="stable")
        own = int(frame["_group"].iloc[0])
        bins, offsets = sum_of_squares_bins(frame["length"].to_numpy(), capacity)
        return frame.drop(columns="_group").assign(bin=(own << 32) + bins, at=offsets)

    return items.withColumn("_group", group.cast("long")).groupBy("_group").applyInPandas(pack, f"{keys}, bin long, at long")


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and the gapless ``offset`` of every piece in its sequence."""
    pieces = checkpoint(pieces)
    groups = -(-pieces.count() // group_pieces) or 1
    first = checkpoint(
        _packed(pieces, F.pmod(F.xxhash64(*pieces.columns), F.lit(groups)), _PIECES, capacity,
                ["length", "doc_id", "piece", "ids_crc32"])
    )
    # Bins with room left are items of a second packing; every group leaves only a few.
    partial = first.groupBy("bin").agg(F.sum("length").alias("length")).where(F.col("length") < capacity)
    partial = checkpoint(partial.withColumnRenamed("bin", "first_bin"))
    again = -(-partial.count() // group_pieces) or 1
    second = _packed(partial, F.pmod(F.xxhash64("first_bin"), F.lit(again)), "first_bin long, length long", capacity,
                     ["length", "first_bin"])
    moved = second.select(F.col("first_bin").alias("bin"), F.col("bin").alias("_into"), F.col("at").alias("_shift"))
    return first.join(moved, "bin", "left").select(
        *pieces.columns,
        F.when(F.col("_into").isNull(), F.col("bin") * 2).otherwise(F.col("_into") * 2 + 1).alias("sequence_id"),
        (F.col("at") + F.coalesce("_shift", F.lit(0))).alias("offset"),
    )


def pack_documents(documents: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Pack documents into sequences of at most ``SEQUENCE_TOKENS`` tokens.

    ``vocabulary`` is the path of a tokenizer file that every executor can
    read; by default ``word_bpe_49k.json`` in the folder named by
    ``TOKENIZER_DIR``.  Repeated rows are packed as often as they occur.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_pieces(cut_into_pieces(documents, vocabulary))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    return pack_documents(read_table(spark, folder, "documents"))
