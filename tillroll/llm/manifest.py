"""A Merkle manifest of a dataset: one leaf per row, a tree per group, one root above all.

A leaf's place is the rank of its id within its group.  Ids are kept as bitmaps,
one 64-bit word for 64 neighbouring ids and none where no id occurs, under
directories of counts that each sum up to 65,536 entries of the level below; a
place is a few directory sums and the bits before the id, so the rows are never
sorted.  Leaves then meet by place in arrays of 1,024 slots, and each array
becomes one node of the next round.  Proofs are put together on the way back.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators import joins, ranking
from tillroll.session import checkpoint

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
SLOT_BITS = 10
SLOTS = 1 << SLOT_BITS
DIRECTORY_BITS = 16
# Bits of an id's word number, with one more value in front for rows without an id.
WORD_BITS = 59
NO_ID = -(1 << 57) - 1

_PATH = "array<struct<left:string,right:string>>"


def leaf_hash(*values: Column) -> Column:
    """Hash of a row: each value as its UTF-8 length, a colon and itself, or ``-`` for null."""
    parts = []
    for value in values:
        text = value.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to along its path."""
    return F.aggregate(path, leaf, lambda node, side: F.sha2(F.concat(side["left"], node, side["right"]), 256))


def path_digest(path: Column) -> Column:
    """One hash over all siblings of a path, from the leaf up."""
    return F.sha2(F.array_join(F.transform(path, lambda side: F.concat(side["left"], side["right"])), ""), 256)


def _with_earlier(counts: DataFrame, bits: int) -> DataFrame:
    """Add ``_before``: the rows of the same ``_group`` under smaller numbers ``_at``.

    Each directory spans ``DIRECTORY_BITS`` of the number, so no window sees
    more rows than that has values, however the ids are spread.
    """
    top = bits <= DIRECTORY_BITS
    above = F.lit(0).cast("long") if top else F.shiftright("_at", DIRECTORY_BITS)
    counts = counts.withColumn("_above", above)
    earlier = Window.partitionBy("_group", "_above").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
    if top:
        return counts.drop("_above")
    higher = counts.groupBy("_group", F.col("_above").alias("_at")).agg(F.sum("_rows").alias("_rows"))
    higher = _with_earlier(higher, bits - DIRECTORY_BITS).select(
        "_group", F.col("_at").alias("_above"), F.col("_before").alias("_before_above")
    )
    return counts.join(higher, ["_group", "_above"]).withColumn("_before", F.col("_before") + F.col("_before_above")).drop(
        "_above", "_before_above"
    )


def _placed(leaves: DataFrame) -> tuple[DataFrame, int]:
    """Add each leaf's ``_slot`` in its group and the group's ``_size``; also return the largest size.

    ``leaves`` are stored rows with ``_group``, the word ``_at`` and ``_bit`` of
    their id, ``_node`` and a distinct ``_row``.
    """
    ids = leaves.groupBy("_group", "_at", "_bit").agg(F.count(F.lit(1)).alias("_copies"))
    repeated = F.when(F.col("_copies") > 1, F.struct("_bit", (F.col("_copies") - 1).alias("more")))
    words = checkpoint(
        ids.groupBy("_group", "_at").agg(
            F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_word"),
            F.sum("_copies").alias("_rows"),
            F.collect_list(repeated).alias("_repeated"),
        )
    )
    sizes = words.groupBy("_group").agg(F.sum("_rows").alias("_size"))
    largest, repeats = sizes.agg(F.max("_size")).first()[0] or 0, not words.where(F.size("_repeated") > 0).isEmpty()
    directory = joins.attach(_with_earlier(words, WORD_BITS), sizes, "_group")
    ranked = leaves.join(directory.drop("_rows"), ["_group", "_at"])
    own = F.col("_bit")
    more = F.aggregate(
        F.filter("_repeated", lambda x: x["_bit"] < own), F.lit(0).cast("long"), lambda total, x: total + x["more"]
    )
    smaller = F.bit_count(F.expr("_word & ~shiftleft(-1L, _bit)"))
    ranked = ranked.withColumns(
        {"_slot": F.col("_before") + smaller + more, "_again": F.exists("_repeated", lambda x: x["_bit"] == own)}
    ).drop("_before", "_word", "_repeated")
    if repeats:
        # Rows that share an id follow each other by their hashes.
        key = ["_group", "_at", "_bit"]
        ordered, _ = ranking.global_positions(ranked.where("_again"), [*key, "_node", "_row"], "_order")
        first = ordered.groupBy(*key).agg(F.min("_order").alias("_first"))
        ordered = ordered.join(first, key).withColumn("_slot", F.col("_slot") + F.col("_order") - F.col("_first"))
        ranked = ranked.where("not _again").unionByName(ordered.select(*ranked.columns))
    return ranked.drop("_again", "_at", "_bit", "_row"), largest


def _levels(size: Column) -> Column:
    """How often an array of slots is halved: to one node, or fully while its group has further arrays."""
    return F.when(size > SLOTS, SLOT_BITS).when(size > 1, F.length(F.bin(size - 1))).otherwise(0)


def _halved(nodes: Column) -> Column:
    pairs = F.sequence(F.lit(0), F.call_function("div", F.size(nodes) - 1, F.lit(2)).cast("int"))
    return F.transform(pairs, lambda k: F.sha2(F.concat(F.get(nodes, 2 * k), F.coalesce(F.get(nodes, 2 * k + 1), F.lit(""))), 256))


def _steps(levels: Column) -> Column:
    return F.when(levels > 0, F.sequence(F.lit(1), levels)).otherwise(F.array().cast("array<int>"))


def _side(tree: Column, level: Column, slot: Column) -> Column:
    """What stands beside a slot's ancestor at a level; an ancestor without a sibling has two empty sides."""
    at = F.call_function("shiftright", slot, level)
    beside = F.coalesce(F.get(F.get(tree, level), at.bitwiseXOR(F.lit(1))), F.lit(""))
    odd = at % 2 == 1
    return F.struct(F.when(odd, beside).otherwise("").alias("left"), F.when(odd, "").otherwise(beside).alias("right"))


def _climb(nodes: DataFrame, largest: int, finish: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Reduce every group to one node and add ``_subroot``, ``_root`` and ``_path`` to all nodes.

    ``nodes`` have ``_group``, ``_slot``, ``_size``, ``_node`` and ``_keep``.
    ``finish`` gets one node per group and returns what lies above it.
    """
    arrays = checkpoint(
        nodes.groupBy("_group", "_size", F.shiftright("_slot", SLOT_BITS).alias("_array"))
        .agg(F.sort_array(F.collect_list(F.struct("_slot", "_node", "_keep"))).alias("_slots"))
        .withColumn("_levels", _levels(F.col("_size")))
    )
    hashes = F.transform("_slots", lambda x: x["_node"])
    reduced = arrays.select(
        "_group",
        F.col("_array").alias("_slot"),
        F.ceil(F.col("_size") / SLOTS).alias("_size"),
        F.aggregate(_steps(F.col("_levels")), hashes, lambda level, _: _halved(level))[0].alias("_node"),
        F.lit(None).cast("string").alias("_keep"),
    )
    above = finish(reduced) if largest <= SLOTS else _climb(reduced, -(-largest // SLOTS), finish)
    joined = arrays.join(
        above.select("_group", F.col("_slot").alias("_array"), "_subroot", "_root", "_path"), ["_group", "_array"]
    )
    tree = F.aggregate(
        _steps(F.col("_levels")), F.array(hashes),
        lambda levels, _: F.concat(levels, F.array(_halved(F.element_at(levels, -1)))),
    )

    def with_paths(tree: Column) -> Column:
        steps = F.transform(_steps(F.col("_levels")), lambda k: k - 1)
        return F.transform(
            "_slots",
            lambda x, slot: F.struct(
                x["_slot"].alias("_slot"), x["_node"].alias("_node"), x["_keep"].alias("_keep"),
                F.concat(F.transform(steps, lambda level: _side(tree, level, slot)), F.col("_path")).alias("_path"),
            ),
        )

    # The tree is computed once for its array and never copied onto the single rows.
    whole = F.transform(F.array(tree), with_paths)[0]
    return joined.select("_group", "_subroot", "_root", F.explode(whole).alias("_leaf")).select(
        "_group", "_subroot", "_root", "_leaf.*"
    )


def _over_groups(subroots: DataFrame) -> DataFrame:
    """Join the groups' subroots, in the order of their names, to one root."""
    named = subroots.select(F.col("_group").alias("_keep"), "_node")
    ordered, groups = ranking.global_positions(named, ["_keep"], "_slot")
    nodes = ordered.select(F.lit("").alias("_group"), "_slot", F.lit(groups).cast("long").alias("_size"), "_node", "_keep")

    def root(top: DataFrame) -> DataFrame:
        return top.select("_group", "_slot", F.col("_node").alias("_subroot"), F.col("_node").alias("_root"), F.array().cast(_PATH).alias("_path"))

    return _climb(nodes, groups, root).select(
        F.col("_keep").alias("_group"), F.lit(0).cast("long").alias("_slot"), F.col("_node").alias("_subroot"), "_root", "_path"
    )


def build_manifest(
    rows: DataFrame, columns: Sequence[str] = COLUMNS, key: str = "doc_id", group: str = "lang", keep: Sequence[str] = ()
) -> DataFrame:
    """Every row's ``key``, ``group``, ``leaf``, ``subroot``, ``root`` and ``path``, with the columns ``keep``.

    Two neighbours become one node until a group has one, its subroot; a node
    without a neighbour is hashed alone.  Subroots are joined likewise, ordered
    by group, the null group first.  ``fold(leaf, path)`` gives ``root`` for
    an unchanged row.  Rows without a key come first; rows that repeat a key
    follow each other by their hashes, so copies are leaves of their own.  An
    empty table gives an empty result.  Further columns of ``rows`` play no part.
    """
    at, bit = F.shiftright(F.col(key).cast("long"), 6), F.col(key).cast("long").bitwiseAND(F.lit(63)).cast("int")
    leaves = checkpoint(
        rows.select(
            F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("_group"),
            F.coalesce(at, F.lit(NO_ID)).alias("_at"),
            F.coalesce(bit, F.lit(0)).alias("_bit"),
            leaf_hash(*[F.col(c) for c in columns]).alias("_node"),
            F.monotonically_increasing_id().alias("_row"),
            F.struct(F.col(key).alias("key"), F.col(group).alias("group"), *[F.col(c).alias(f"keep{k}") for k, c in enumerate(keep)]).alias("_keep"),
        )
    )
    placed, largest = _placed(leaves)
    return _climb(placed, largest, _over_groups).select(
        F.col("_keep.key").alias(key),
        F.col("_keep.group").alias(group),
        F.col("_node").alias("leaf"),
        F.col("_subroot").alias("subroot"),
        F.col("_root").alias("root"),
        F.col("_path").alias("path"),
        *[F.col(f"_keep.keep{k}").alias(c) for k, c in enumerate(keep)],
    )
