"""Documents linked by the Jaccard similarity of their word shingles, found exactly.

Sets of similar size share a partition of all possible shingles into segments.
Similar sets differ in few shingles, so by the pigeonhole principle some
segment holds (almost) the same shingles in both: a key per segment's subset
finds the pair.  Where segments would hold too few shingles to tell sets
apart, larger segments with their one-deletion neighbourhoods are indexed
instead, whichever costs less.  A set with more segments than the principle
asks for leaves out its most frequent keys, mostly common phrases.  Every
candidate is then verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm import textscan
from tillroll.llm.components import connected_components
from tillroll.operators import joins
from tillroll.session import checkpoint
from tillroll.sources.tables import read_table

SHINGLE_WORDS = 4
SIMILARITY_PERCENT = 85
# Partitions tried for a set whose shingles leave too many segments empty.
PARTITIONS = 8

_SETS = (
    "doc_id long, n_shingles long, shingles long, parity0 long, parity1 long, parity2 long, parity3 long, "
    "wide array<long>, spare array<int>, sketch binary"
)
_PARITY = [f"parity{k}" for k in range(4)]
WIDE_BITS = 10  # log2 of the bits in the longer parities
# All keys of all sets are shuffled once.  Zeros at their end compress; keys that are equal by chance only add candidates.
KEY_ZEROS = 16


class Shingles:
    """Distinct shingle hashes of several texts, in one array sorted by text and hash."""

    def __init__(self, texts: pa.Array, width: int):
        words = textscan.scan(texts, lower=True)
        hashes = words.hashes()
        full = textscan.windows(hashes, width)
        whole = textscan.whole_windows(words.first, width)
        text = words.text_of()
        owner, value = [text[: len(full)][whole]], [full[whole]]
        for n in range(1, width):  # a text of fewer words is one shingle
            short = words.first[:-1][words.counts == n]
            if len(short):
                owner.append(text[short])
                value.append(textscan.windows(hashes, n)[short] + np.uint64(n))
        owner, value = np.concatenate(owner), np.concatenate(value)
        order = np.lexsort((value, owner))
        owner, value = owner[order], value[order]
        new = np.ones(len(owner), bool)
        new[1:] = (owner[1:] != owner[:-1]) | (value[1:] != value[:-1])
        self.owner, self.value = owner[new], value[new]
        self.first = np.searchsorted(self.owner, np.arange(len(texts) + 1))
        self.sizes = np.diff(self.first)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum of ``values`` over each text's shingles, modulo 2 to the 64."""
        before = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
        return before[self.first[1:]] - before[self.first[:-1]]

    def names(self) -> np.ndarray:
        """A hash of each whole set; equal sets have equal names."""
        return textscan.mix(self.totals(textscan.mix(self.value)) ^ self.sizes.astype(np.uint64))

    def parities(self, power: int = 8) -> np.ndarray:
        """2 to the ``power`` bits per text: whether an odd number of its shingles fall on each bit.

        Two sets' parities differ in no more bits than the sets in shingles.
        """
        bit = (self.value >> np.uint64(64 - power)).astype(np.int64)
        odd = np.bincount((self.owner << power) + bit, minlength=len(self.sizes) << power) & 1
        return np.packbits(odd.astype(np.uint8), bitorder="little").view("<i8").reshape(-1, (1 << power) // 64)

    def sketches(self) -> list[bytes]:
        """Parities as above, with at least one bit per shingle, for the second look at a pair."""
        power = np.maximum(np.ceil(np.log2(np.maximum(self.sizes, 1))), 8).astype(np.int64)
        first = np.concatenate([np.zeros(1, np.int64), np.cumsum(1 << power)])
        bit = (self.value >> (64 - power[self.owner]).astype(np.uint64)).astype(np.int64)
        odd = np.zeros(first[-1], np.uint8)
        places, counts = np.unique(first[self.owner] + bit, return_counts=True)
        odd[places] = counts & 1
        packed = np.packbits(odd)
        return [packed[a:b].tobytes() for a, b in zip(first[:-1] // 8, first[1:] // 8)]


def bits_apart(x: bytes, y: bytes) -> int:
    """In how many bits two sketches differ, the longer one folded to the shorter one's length."""
    x, y = sorted((np.unpackbits(np.frombuffer(v, np.uint8)) for v in (x, y)), key=len)
    return int(np.count_nonzero(x != np.bitwise_xor.reduce(y.reshape(len(x), -1), axis=1)))


@cache
def band_plan(band: int, percent: int) -> tuple[int, int, int]:
    """Segments, shingles a segment may differ in (0 or 1), and segments needed in use.

    A band holds sizes up to ``top``; a set in it differs from a similar, not
    larger one in at most ``apart`` shingles.  The cost of a plan is its number
    of keys, raised where segments are so small that unlike sets share keys.
    """
    top = int(np.ceil((100 / percent) ** (band + 1) - 1e-9))
    apart = 2 * top * (100 - percent) // (100 + percent)
    plans = []
    for loose in (0, 1):
        needed = apart // (loose + 1) + 1
        segments = needed if apart == 0 else needed + 2 + needed // 25
        keys = segments + loose * top
        plans.append((keys * (1 + 1000 * 0.25 ** (top / segments - loose)), (segments, loose, needed)))
    return min(plans)[1]


def _bands(sets: Shingles, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's size band, and the plans of all bands up to the one after the largest."""
    band = np.floor(np.log(np.maximum(sets.sizes, 1)) / np.log(100 / percent) + 1e-9).astype(np.int64)
    return band, np.array([band_plan(int(b), percent) for b in range(int(band.max(initial=0)) + 2)])


def _scattered(value: np.ndarray, owner: np.ndarray, salt: np.ndarray, segments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The shingles' hashes in one partition of a band, and the segment that each falls into."""
    scrambled = textscan.mix(value + salt[owner])
    return scrambled, ((scrambled >> np.uint64(32)) * segments[owner].astype(np.uint64) >> np.uint64(32)).astype(np.int64)


def _salt(band: np.ndarray, attempt: int) -> np.ndarray:
    return textscan.mix(band.astype(np.uint64) * np.uint64(PARTITIONS) + np.uint64(attempt + 1))


def spare_keys(sets: Shingles, percent: int) -> np.ndarray:
    """How many keys each text can leave out in its even and in its odd band.

    Of ``used`` segments, similar sets share at least ``used - needed + 1``.  If
    every set leaves out its ``used - needed`` most frequent ones, in one order
    for all sets, the rarest shared one stays in both.  Sets short of segments
    and those with deletion neighbourhoods keep all keys.
    """
    band, plans = _bands(sets, percent)
    spare = np.zeros((len(band), 2), np.int32)
    for up in (0, 1):
        segments, loose, needed = plans[band + up].T
        _, segment = _scattered(sets.value, sets.owner, _salt(band + up, 0), segments)
        first = np.concatenate([np.zeros(1, np.int64), np.cumsum(segments)])
        taken = np.zeros(first[-1], np.int64)
        taken[first[sets.owner] + segment] = 1
        before = np.concatenate([np.zeros(1, np.int64), np.cumsum(taken)])
        used = before[first[1:]] - before[first[:-1]]
        spare[np.arange(len(band)), (band + up) & 1] = np.where(loose == 0, np.maximum(used - needed, 0), 0)
    return spare


def segment_keys(sets: Shingles, chosen: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Index keys of the ``chosen`` texts, and the text of each key.

    A set is indexed in its own size band and in the next, where a larger
    similar set may lie.  Empty segments give no key.  Should a set use fewer
    segments than needed, a further partition is added: of two similar sets,
    at least one has enough in the last partition that both are indexed in.
    The last bit before a key's ``KEY_ZEROS`` is that of its band's number.
    """
    band, plans = _bands(sets, percent)
    keys, texts = [], []

    def add(key: np.ndarray, text: np.ndarray) -> None:
        odd = ((band[text] + up) & 1).astype(np.uint64)
        keys.append((key >> np.uint64(KEY_ZEROS + 1) << np.uint64(1) | odd) << np.uint64(KEY_ZEROS))
        texts.append(text)

    for up in (0, 1):
        segments, loose, needed = plans[band + up].T
        live = chosen & (sets.sizes > 0)
        for attempt in range(PARTITIONS):
            if not live.any():
                break
            mine = live[sets.owner]
            owner, value = sets.owner[mine], sets.value[mine]
            salt = _salt(band + up, attempt)
            scrambled, segment = _scattered(value, owner, salt, segments)
            place = np.cumsum(segments) - segments
            slot = place[owner] + segment
            order = np.argsort(slot, kind="stable")
            slot, part, owner = slot[order], textscan.mix(scrambled[order]), owner[order]
            begin = np.flatnonzero(np.diff(slot, prepend=-1))
            count = np.diff(begin, append=len(slot))
            total = np.add.reduceat(part, begin) if len(begin) else part
            tag = textscan.mix((slot - place[owner]).astype(np.uint64) + salt[owner])
            used = count > loose[owner[begin]]
            add(textscan.mix(total[used] ^ tag[begin][used]), owner[begin][used])
            dropped = (np.repeat(used, count)) & (loose[owner] == 1)
            add(textscan.mix((np.repeat(total, count) - part)[dropped] ^ tag[dropped]), owner[dropped])
            # A segment at its limit may equal another set's smaller subset; it counts as unused.
            live = live & (np.bincount(owner[begin][used], minlength=len(live)) < needed)
        # What is short of segments in every partition meets under one key per band.
        rest = np.flatnonzero(live)
        add(textscan.mix((band[rest] + up).astype(np.uint64)), rest)
    return np.concatenate(keys), np.concatenate(texts)


def _long(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _lists(values: np.ndarray) -> pa.Array:
    """A list per row of a matrix."""
    rows, width = values.shape
    return pa.ListArray.from_arrays(np.arange(rows + 1, dtype=np.int32) * width, np.ascontiguousarray(values).ravel())


def describe_sets(documents: DataFrame, width: int, percent: int) -> DataFrame:
    """Each document's number of shingles, the name of its set, the set's parities and its spare keys."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in textscan.slices(batch.column(1)):
                sets = Shingles(batch.column(1).slice(lo, hi - lo), width)
                parity = sets.parities()
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(lo, hi - lo), pa.array(sets.sizes), _long(sets.names()),
                     *[pa.array(np.ascontiguousarray(parity[:, k])) for k in range(4)],
                     _lists(sets.parities(WIDE_BITS)), _lists(spare_keys(sets, percent)), pa.array(sets.sketches(), pa.binary())],
                    ["doc_id", "n_shingles", "shingles", *_PARITY, "wide", "spare", "sketch"],
                )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(describe, _SETS)


def index_sets(documents: DataFrame, width: int, percent: int) -> DataFrame:
    """``key`` and ``shingles`` (the set's name); copies met together are indexed once."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in textscan.slices(batch.column(0)):
                sets = Shingles(batch.column(0).slice(lo, hi - lo), width)
                names = sets.names()
                chosen = np.zeros(len(names), bool)
                chosen[np.unique(names, return_index=True)[1]] = True
                keys, texts = segment_keys(sets, chosen, percent)
                yield pa.RecordBatch.from_arrays([_long(keys), _long(names[texts])], ["key", "shingles"])

    return documents.select("text").mapInArrow(index, "key long, shingles long")


def _may_be_similar(percent: int) -> Column:
    """False only for pairs whose sizes or parities rule the similarity out."""
    a, b = F.col("a.n_shingles"), F.col("b.n_shingles")
    apart = sum((F.bit_count(F.col(f"a.{p}").bitwiseXOR(F.col(f"b.{p}"))) for p in _PARITY), F.lit(0))
    return (100 * F.least(a, b) >= percent * F.greatest(a, b)) & ((100 + percent) * apart <= (100 - percent) * (a + b))


def _may_be_similar_wide(percent: int) -> Column:
    """The same by the longer parities, which tell larger sets apart."""
    apart = sum((F.bit_count(F.get("a.wide", k).bitwiseXOR(F.get("b.wide", k))) for k in range((1 << WIDE_BITS) // 64)), F.lit(0))
    return (100 + percent) * apart <= (100 - percent) * (F.col("a.n_shingles") + F.col("b.n_shingles"))


def without_spare_keys(keyed: DataFrame, sets: DataFrame) -> DataFrame:
    """``key`` and ``shingles`` without each set's spare keys, the most frequent (``n``) first.

    Of keys that then hold the same sets, one stays.
    """
    odd = F.shiftright("key", KEY_ZEROS).bitwiseAND(1)
    order = Window.partitionBy("shingles", odd).orderBy(F.desc("n"), "key")
    ranked = keyed.join(sets.select("shingles", "spare"), "shingles").withColumn("_rank", F.row_number().over(order))
    left = checkpoint(ranked.where(F.col("_rank") > F.get("spare", odd.cast("int"))).select("key", "shingles"))
    members = [F.sum(F.xxhash64("shingles", F.lit(k)).cast("decimal(20,0)")).alias(f"members{k}") for k in (0, 1)]
    held = left.groupBy("key").agg(F.count(F.lit(1)).alias("n"), *members).where("n > 1")
    return left.join(held.groupBy("n", "members0", "members1").agg(F.min("key").alias("key")).select("key"), "key")


def _with_both(pairs: DataFrame, table: DataFrame, *columns: str) -> DataFrame:
    """The pairs ``a``, ``b`` of set names with each side's ``columns`` from ``table``."""
    for side in ("a", "b"):
        pairs = pairs.join(table.select(F.col("shingles").alias(side), *[F.col(c).alias(f"{c}_{side}") for c in columns]), side)
    return pairs.select("a", "b", *[f"{c}_{side}" for c in columns for side in ("a", "b")])


def close_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs that sketches do not rule out; no similar pair is lost."""

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(c.to_pylist() for c in batch.columns[2:]))
            keep = [(100 + percent) * bits_apart(x, y) <= (100 - percent) * (m + n) for x, y, m, n in rows]
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return _with_both(pairs, sets, "sketch", "n_shingles").mapInArrow(close, "a long, b long")


def verified(pairs: DataFrame, sets: DataFrame, documents: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose sets are similar enough, by counting common shingles.

    Whole sets are large, so only those of pairs with close sketches are read.
    """

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (left, right))
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    close = checkpoint(close_pairs(pairs, sets, percent))
    named = close.select(F.explode(F.array("a", "b")).alias("shingles")).distinct()
    members = checkpoint(read_sets(documents, sets.join(named, "shingles").select("doc_id"), width))
    return _with_both(close, members, "members").mapInArrow(similar, "a long, b long")


def read_sets(documents: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """The shingles themselves of the documents ``wanted`` by id: ``shingles`` and ``members``."""

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in textscan.slices(batch.column(0)):
                sets = Shingles(batch.column(0).slice(lo, hi - lo), width)
                own = [sets.value[a:b].tobytes() for a, b in zip(sets.first[:-1], sets.first[1:])]
                yield pa.RecordBatch.from_arrays([_long(sets.names()), pa.array(own, pa.binary())], ["shingles", "members"])

    wanted = checkpoint(wanted)
    if joins.fits_broadcast(documents.sparkSession, wanted.count(), 16):
        wanted = F.broadcast(wanted)  # otherwise all texts would be shuffled
    texts = documents.select("doc_id", "text").join(wanted, "doc_id", "left_semi").select("text")
    return texts.mapInArrow(members, "shingles long, members binary")


def link_documents(documents: DataFrame, width: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Documents link when the Jaccard similarity of their sets of ``width``-word
    shingles is at least ``percent``; the component is named by its smallest
    ``doc_id``.  Equal sets are one node.  A first pass compares neighbours in each
    bucket only, which joins most groups of copies; a second compares all
    candidates that are still in different components.  A text
    without words links with nothing; rows that repeat a ``doc_id`` are
    separate documents of that id.
    """
    described = checkpoint(describe_sets(documents, width, percent))
    sets = checkpoint(
        described.where("n_shingles > 0").groupBy("shingles").agg(
            F.min("doc_id").alias("doc_id"), *[F.first(c).alias(c) for c in ("n_shingles", *_PARITY, "wide", "spare", "sketch")]
        )
    )
    keys = index_sets(documents, width, percent).repartition("key")
    shared = keys.groupBy("key").agg(
        F.min("shingles").alias("lo"), F.max("shingles").alias("hi"), F.count(F.lit(1)).alias("n")
    ).where("lo < hi").select("key", "n")
    # Stored here, so that both sides read the same shuffle of all keys.
    keyed = checkpoint(keys.join(shared.hint("shuffle_hash"), "key").distinct())
    buckets = checkpoint(without_spare_keys(keyed, sets))

    maybe = _may_be_similar(percent)
    # Neighbours in a random order of each bucket: as many pairs as rows, yet they join most groups of copies.
    order = Window.partitionBy("key").orderBy(F.xxhash64("key", "shingles"))
    met = buckets.join(sets.select("shingles", "n_shingles", *_PARITY), "shingles").withColumn("b", F.struct("shingles", "n_shingles", *_PARITY))
    neighbours = met.withColumn("a", F.lag("b").over(order)).where(F.col("a").isNotNull() & maybe)
    likely = checkpoint(
        neighbours.select(F.least("a.shingles", "b.shingles").alias("a"), F.greatest("a.shingles", "b.shingles").alias("b")).distinct()
    )
    in_buckets = checkpoint(buckets.select("shingles").distinct())
    links = checkpoint(verified(likely, sets, documents, width, percent))

    joined = connected_components(links).withColumnRenamed("node", "shingles")
    named = checkpoint(
        sets.drop("sketch", "spare").join(in_buckets, "shingles").join(joined, "shingles", "left")
        .withColumn("component", F.coalesce("component", "shingles"))
    )
    # Only buckets that still hold several components matter.
    open_rows = buckets.select("key", "shingles").join(named, "shingles")
    several = open_rows.groupBy("key").agg(F.min("component").alias("_lo"), F.max("component").alias("_hi")).where("_lo < _hi")
    open_rows = checkpoint(open_rows.join(several.select("key"), "key").distinct())
    x, y = open_rows.alias("a"), open_rows.alias("b")
    apart = (
        (F.col("a.key") == F.col("b.key")) & (F.col("a.shingles") < F.col("b.shingles"))
        & (F.col("a.component") != F.col("b.component")) & maybe & _may_be_similar_wide(percent)
    )
    further = x.join(y, apart).select(F.col("a.shingles").alias("a"), F.col("b.shingles").alias("b")).distinct()
    # The components so far stand for all links found before.
    links = joined.select(F.col("shingles").alias("a"), F.col("component").alias("b")).unionByName(
        verified(further, sets, documents, width, percent)
    )

    found = connected_components(links).withColumnRenamed("node", "shingles")
    least = found.join(sets.select("shingles", "doc_id"), "shingles").groupBy("component").agg(F.min("doc_id").alias("_least"))
    names = checkpoint(
        sets.select("shingles", "doc_id").join(found.join(least, "component"), "shingles", "left")
        .select("shingles", F.coalesce("_least", "doc_id").alias("component_id"))
    )
    worded = described.where("n_shingles > 0").join(names, "shingles")
    return worded.select("doc_id", "n_shingles", "component_id").unionByName(
        described.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    return link_documents(read_table(spark, folder, "documents"))


def one_of_each_group(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The documents without their near copies: of linked ones the smallest ``doc_id`` stays.

    Rows that repeat a ``doc_id`` count as one document and stay together.
    """
    kept = link_documents(documents, width, percent).where("doc_id <=> component_id").select("doc_id").distinct()
    same = documents["doc_id"].eqNullSafe(kept["doc_id"])
    return documents.join(kept, same, "left_semi")
