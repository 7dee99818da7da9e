"""A positional inverted index of training text, and benchmark phrases found in it.

The index is partitioned by document: each row is a segment with the sorted
terms of some documents and, per term, the ascending positions where it stands.
A phrase is looked up from its rarest term: that term's positions, moved by its
place in the phrase, are possible beginnings, and every further term's list
must hold the position it should have.  Texts are not read again.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import textscan
from tillroll.session import checkpoint, new_table_path
from tillroll.sources.tables import read_table

WINDOW_WORDS = 10
# Text bytes per index segment, and benchmark items looked up in one pass.
SEGMENT_BYTES = 8 << 20
ITEMS_PER_PASS = 20_000

_SEGMENT = "segment long, keys array<long>, words array<long>, terms binary, counts binary, steps binary"
_MATCH = "segment long, place int, item_id long, start long, end long"


def index_texts(texts: DataFrame, path: str) -> DataFrame:
    """Write the index of ``texts`` (a long key and a text) to ``path`` and read it back.

    Words are lower-cased in A-Z and end at any ASCII character that is no
    letter or digit.  Every row is indexed; a null text has no words.
    """

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for lo, hi in textscan.slices(batch.column(1), SEGMENT_BYTES):
                words = textscan.scan(batch.column(1).slice(lo, hi - lo), textscan.ALPHANUMERIC, lower=True)
                hashes = words.hashes()
                order = np.argsort(hashes, kind="stable")
                terms, begins = np.unique(hashes[order], return_index=True)
                # Positions as steps from the one before; small numbers store well.
                steps = np.diff(order, prepend=0).astype("<i4")
                yield pa.RecordBatch.from_pydict(
                    {
                        "segment": [number], "keys": [batch.column(0).slice(lo, hi - lo).to_pylist()],
                        "words": [words.counts.tolist()], "terms": [terms.tobytes()],
                        "counts": [np.diff(begins, append=len(order)).astype("<i4").tobytes()],
                        "steps": [steps.tobytes()],
                    },
                    schema=_SEGMENT_ARROW,
                )
                number += 1

    key, text = texts.columns
    texts.select(F.col(key).cast("long"), text).mapInArrow(segments, _SEGMENT).write.option("compression", "zstd").parquet(path)
    return texts.sparkSession.read.schema(_SEGMENT).parquet(path)


_SEGMENT_ARROW = pa.schema(
    [("segment", pa.int64()), ("keys", pa.list_(pa.int64())), ("words", pa.list_(pa.int64())),
     ("terms", pa.binary()), ("counts", pa.binary()), ("steps", pa.binary())]
)
_MATCH_ARROW = pa.schema(
    [("segment", pa.int64()), ("place", pa.int32()), ("item_id", pa.int64()), ("start", pa.int64()), ("end", pa.int64())]
)


@dataclass
class Phrases:
    """Phrases as slices ``begin`` to ``begin + length`` of the items' term hashes."""

    terms: np.ndarray
    begin: np.ndarray
    length: np.ndarray
    item: np.ndarray


def item_phrases(items: list[tuple[int, str | None]], width: int) -> Phrases:
    """All windows of ``width`` words; an item of fewer, but not none, is one phrase."""
    words = textscan.scan(pa.array([t for _, t in items], pa.string()), textscan.ALPHANUMERIC, lower=True)
    begin, length, item = [], [], []
    for (key, _), at, n in zip(items, words.first.tolist(), words.counts.tolist()):
        for k in range(max(n - width + 1, min(n, 1))):
            begin.append(at + k)
            length.append(min(n, width))
            item.append(key)
    return Phrases(words.hashes(), *(np.array(x, np.int64) for x in (begin, length, item)))


def find_in_segment(terms: np.ndarray, counts: np.ndarray, positions: np.ndarray, phrases: Phrases, slop: int) -> tuple[np.ndarray, np.ndarray]:
    """Phrase numbers and the positions where they begin.

    With ``slop`` above 0 each term may stand up to that many words away from
    its exact place.
    """
    none = np.zeros(0, np.int64)
    if not len(terms) or not len(phrases.begin):
        return none, none
    at = np.minimum(np.searchsorted(terms, phrases.terms), len(terms) - 1)
    known = terms[at] == phrases.terms
    missing = np.concatenate([[0], np.cumsum(~known)])
    live = np.flatnonzero(missing[phrases.begin + phrases.length] == missing[phrases.begin])
    if not len(live):
        return none, none
    width = int(phrases.length[live].max())
    places = np.minimum(np.arange(width), phrases.length[live, None] - 1)  # a short phrase repeats its last term
    own = at[phrases.begin[live, None] + places]
    rarest = np.argsort(counts[own], axis=1, kind="stable")
    own, places = np.take_along_axis(own, rarest, 1), np.take_along_axis(places, rarest, 1)
    lists = np.cumsum(counts) - counts
    n = counts[own[:, 0]].astype(np.int64)
    which = np.repeat(np.arange(len(live)), n)
    inside = np.arange(len(which)) - np.repeat(np.cumsum(n) - n, n)
    start = positions[lists[own[which, 0]] + inside] - places[which, 0]
    keys = np.repeat(np.arange(len(terms)) << 32, counts) + positions
    for rank in range(1, width):
        wanted = (own[which, rank] << 32) + np.maximum(start + places[which, rank] - slop, 0)
        found = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        limit = (own[which, rank] << 32) + start + places[which, rank] + slop
        fits = (keys[found] >= wanted) & (keys[found] <= limit)
        which, start = which[fits], start[fits]
    return live[which], start


def find_phrases(index: DataFrame, items: list[tuple[int, str | None]], width: int = WINDOW_WORDS, slop: int = 0) -> DataFrame:
    """Where the items' phrases stand in the indexed texts.

    One row per run of adjoining occurrences: the segment and place of the
    text, ``item_id``, and the words from ``start`` up to ``end`` (exclusive).
    ``slop`` 0 finds exact phrases, more finds terms in proximity.
    """
    sent = index.sparkSession.sparkContext.broadcast(item_phrases(items, width))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = sent.value
        for batch in batches:
            for segment, words, terms, counts, steps in zip(*(c for c in batch.columns)):
                first = np.concatenate([[0], np.cumsum(np.array(words.as_py(), np.int64))])
                positions = np.cumsum(np.frombuffer(steps.as_buffer(), "<i4"), dtype=np.int64)
                which, start = find_in_segment(
                    np.frombuffer(terms.as_buffer(), np.uint64), np.frombuffer(counts.as_buffer(), "<i4"), positions, phrases, slop
                )
                end = start + phrases.length[which]
                text = np.searchsorted(first, start, side="right") - 1
                whole = (start >= 0) & (end <= first[np.minimum(text + 1, len(first) - 1)])
                item, text, start, end = phrases.item[which][whole], text[whole], start[whole], end[whole]
                order = np.lexsort((start, text, item))
                item, text, start, end = item[order], text[order], start[order], end[order]
                new = np.ones(len(item), bool)
                new[1:] = (item[1:] != item[:-1]) | (text[1:] != text[:-1]) | (start[1:] > end[:-1])
                last = np.roll(new, -1)
                if len(last):
                    last[-1] = True
                text = text[new]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(text), segment.as_py(), np.int64)), pa.array(text.astype(np.int32)), pa.array(item[new]),
                     pa.array(start[new] - first[text]), pa.array(end[last] - first[text])],
                    schema=_MATCH_ARROW,
                )

    return index.select("segment", "words", "terms", "counts", "steps").mapInArrow(search, _MATCH)


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str | None]]]:
    """The benchmark's items, a bounded number at a time."""
    block: list[tuple[int, str | None]] = []
    for row in benchmark.select("item_id", "text").where("item_id is not null").toLocalIterator():
        block.append((row[0], row[1]))
        if len(block) == ITEMS_PER_PASS:
            yield block
            block = []
    yield block


def contamination(texts: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """Per row of ``texts`` (a long key and a text): words, words hit, and the items found.

    ``n_hit`` counts each word inside any occurrence once.  The benchmark is
    looked up in passes of ``ITEMS_PER_PASS`` items.  Repeated keys stay
    separate rows; an empty benchmark hits nothing.
    """
    spark = texts.sparkSession
    index = index_texts(texts, new_table_path(spark, "phrase-index"))
    found = None
    for block in _blocks(benchmark):
        matches = checkpoint(find_phrases(index, block, width))
        found = matches if found is None else found.unionByName(matches)

    def covered(total, run):
        fresh = F.greatest(run["end"] - F.greatest(run["start"], total["end"]), F.lit(0))
        return F.struct(F.greatest(total["end"], run["end"]).alias("end"), (total["n"] + fresh).alias("n"))

    zero = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n"))
    hits = found.groupBy("segment", "place").agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("runs"),
        F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"),
    ).select("segment", "place", F.aggregate("runs", zero, covered)["n"].alias("n_hit"), "items")
    rows = index.select("segment", F.posexplode(F.arrays_zip("keys", "words")).alias("place", "row"))
    return rows.join(hits, ["segment", "place"], "left").select(
        F.col("row.keys").alias(texts.columns[0]),
        F.col("row.words").alias("n_words"),
        F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and of which items."""
    found = contamination(read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, columns unchanged."""
    row = F.xxhash64("doc_id", "text")
    found = contamination(documents.select(row.alias("_row"), "text"), benchmark)
    hit = found.where("n_hit > 0").select("_row").distinct()
    # The key is part of the condition, so that no column of the documents is touched.
    return documents.join(hit, F.xxhash64(documents["doc_id"], documents["text"]) == hit["_row"], "left_anti")
