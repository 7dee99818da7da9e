"""Lines that repeat an earlier line, exactly or within one edit.

Equal lines of any length share a hash.  Near repeats are sought among longer
lines, by a deletion neighbourhood that compares no pairs.  Each line is keyed
with one of its four blocks deleted; lines that share such a key can differ
inside that block only.  For these, every variant of the block with one
character deleted becomes a key: a line one character longer gives the shorter
one, and lines with one changed character give the same variant at the same
place.  The smallest position under a key is the earliest such line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import checkpoint
from tillroll.sources.tables import read_table

# In shorter lines one edit can change the meaning, so only equal ones repeat each other.
MIN_NEAR_CHARS = 30
BLOCKS = 4
# Every block of every line is shuffled.  Zeros at the end of its key compress; equal keys by chance only add suspects.
REST_ZEROS = 24
WHITE_SPACE = " \t\n\x0b\f\r"


def with_row(documents: DataFrame) -> DataFrame:
    """Add ``_row``, which tells rows apart; rows that repeat another are the same document."""
    return documents.withColumn("_row", F.xxhash64("doc_id", "text"))


def numbered_lines(documents: DataFrame) -> DataFrame:
    """``at`` (document, then line number), ``line`` and a ``name`` for each line that isn't blank."""
    lines = documents.select("doc_id", "_row", F.posexplode_outer(F.split("text", "\n")).alias("n", "line"))
    at = F.struct("doc_id", F.col("_row").alias("row"), "n").alias("at")
    return lines.select(at, F.btrim("line", F.lit(WHITE_SPACE)).alias("line")).where(
        F.col("line") != ""
    ).withColumn("name", F.xxhash64("line"))


def _written(text: str) -> Column:
    """Numbers of the lines that aren't blank, none for a null text."""
    numbers = F.transform(F.split(text, "\n"), lambda line, n: F.when(F.btrim(line, F.lit(WHITE_SPACE)) != "", n))
    return F.coalesce(F.array_compact(numbers), F.array().cast("array<int>"))


def _blocks(line: Column) -> list[tuple[Column, Column, int]]:
    """The line's blocks: a hash of the rest of the line, the block itself, and its extra characters.

    Cuts follow from the length of the shorter line of a pair, so a line is cut
    both for its own length and for one character less.
    """
    length = F.length(line)

    def block(longer: int, k: int) -> tuple[Column, Column, int]:
        short = length - longer
        start, end = (F.floor(short * F.lit(j) / BLOCKS).cast("int") for j in (k, k + 1))
        rest = F.xxhash64(
            F.substring(line, F.lit(1), start), F.substring(line, end + longer + 1, length), short, F.lit(k)
        )
        rest = F.shiftleft(F.shiftright(rest, REST_ZEROS), REST_ZEROS)
        return rest, F.substring(line, start + 1, end - start + longer), longer

    return [block(longer, k) for longer in (0, 1) for k in range(BLOCKS)]


def _rests(lines: DataFrame) -> DataFrame:
    """``rest`` and ``name``, one row for each block of each line; the zeros of ``rest`` compress best in front."""
    # The plain explode would add a filter that trims and cuts every line again.
    return lines.select("name", F.array(*[rest for rest, _, _ in _blocks(F.col("line"))]).alias("rests")).select(
        F.explode_outer("rests").alias("rest"), "name"
    )


def _near_earlier(lines: DataFrame, first: DataFrame, shared: DataFrame) -> DataFrame:
    """Names of lines within one edit of an earlier line, by deletion variants of shared blocks."""
    # One number finds a line, so that little but text is shuffled.
    place = F.xxhash64("at", "name").alias("place")
    wanted = first.withColumnRenamed("first", "at").select(place, "name", "at")
    read = checkpoint(lines.select(place, "line").join(wanted, "place").drop("place").dropDuplicates(["name"]))
    blocks = F.array(*[
        F.struct(rest.alias("rest"), block.alias("block"), F.lit(longer).alias("longer")) for rest, block, longer in _blocks(F.col("line"))
    ])
    block = read.select("name", "at", blocks.alias("blocks")).select("name", "at", F.inline_outer("blocks")).join(shared, "rest")

    def variant(role: str, *key: Column | str) -> Column:
        return F.struct(F.lit(role).alias("role"), F.xxhash64("rest", *key).alias("key"))

    def deleted(i: Column) -> Column:
        left = F.concat(F.substring("block", F.lit(1), i - 1), F.substring("block", i + 1, F.length("block")))
        return F.when(F.col("longer") == 1, variant("longer", left)).otherwise(variant("changed", left, i))

    places = F.when(F.length("block") > 0, F.sequence(F.lit(1), F.length("block"))).otherwise(F.array().cast("array<int>"))
    variants = F.transform(places, deleted)
    keyed = block.select(
        F.struct("at", "name").alias("who"),
        F.explode(F.when(F.col("longer") == 1, variants).otherwise(F.concat(F.array(variant("whole", "block")), variants))).alias("v"),
    ).select("who", "v.role", "v.key")
    earliest = keyed.groupBy("key").agg(
        *[F.min(F.when(F.col("role") == role, F.col("who"))).alias(role) for role in ("whole", "longer", "changed")],
        F.min("who.name").alias("lo"), F.max("who.name").alias("hi"),
    ).where("lo < hi")
    # A line meets those that are one character longer, one shorter, or changed at the same place.
    other = F.when(F.col("role") == "whole", F.col("longer")).when(F.col("role") == "longer", F.col("whole")).otherwise(F.col("changed"))
    pairs = keyed.join(earliest, "key").select("who", other.alias("other")).where("other.at < who.at").groupBy("who.name").agg(
        F.min("other.name").alias("_other")
    )
    text, other_text = read.select("name", "line"), read.select(F.col("name").alias("_other"), F.col("line").alias("_line"))
    return pairs.join(text, "name").join(other_text, "_other").where(
        F.levenshtein("line", "_line", 1).between(0, 1)
    ).select("name")


def first_lines(documents: DataFrame) -> DataFrame:
    """``_row`` and ``_kept``: numbers of the lines that no earlier line equals or nearly equals.

    Earlier means a smaller ``doc_id``, then a smaller line number; nearly equal
    means one character inserted, deleted or changed in lines of at least
    ``MIN_NEAR_CHARS``.  Blank lines are left out.  ``documents`` has passed
    ``with_row``.
    """
    lines = numbered_lines(documents)
    first = checkpoint(lines.groupBy("name").agg(F.min("at").alias("first")))
    long = lines.where(F.length("line") >= MIN_NEAR_CHARS)
    rests = _rests(long)
    shared = checkpoint(
        rests.groupBy("rest").agg(F.min("name").alias("lo"), F.max("name").alias("hi")).where("lo < hi").select("rest")
    )
    # Only lines that share a block's rest are read again.
    suspects = rests.join(shared, "rest", "left_semi").select("name").distinct()
    near = _near_earlier(long, checkpoint(first.join(suspects, "name", "left_semi")), shared)
    return first.join(near, "name", "left_anti").groupBy(F.col("first.row").alias("_row")).agg(
        F.sort_array(F.collect_list("first.n")).alias("_kept")
    )


def line_report(documents: DataFrame) -> DataFrame:
    """Per document: its lines, and the numbers (from 0) of those removed.  A null text has no lines."""
    rows = with_row(documents.select("doc_id", "text"))
    counted = rows.select(
        "doc_id", "_row", F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).cast("long").alias("n_lines"), _written("text").alias("_written"),
    )
    removed = F.array_except("_written", F.coalesce("_kept", F.array().cast("array<int>")))
    return counted.join(first_lines(rows), "_row", "left").select(
        "doc_id", "n_lines", F.size(removed).cast("long").alias("n_removed"), removed.alias("removed_lines")
    )


def without_repeated_lines(documents: DataFrame) -> DataFrame:
    """The documents without repeated lines, columns unchanged; ``n_chars`` follows the text.

    A document that loses lines and keeps none that is new, however short, is a
    copy and is dropped.
    """
    rows = with_row(documents)
    none = F.array().cast("array<int>")
    # The line numbers make equal lines of one text distinct, so sets of them can be subtracted.
    numbered = F.transform(F.split("text", "\n"), lambda line, n: F.concat(n, F.lit(":"), line))
    judged = (
        rows.join(first_lines(rows), "_row", "left")
        .withColumns({"_lines": numbered, "_removed": F.array_except(_written("text"), F.coalesce("_kept", none))})
    )
    left = F.array_except("_lines", F.transform("_removed", lambda n: F.get("_lines", n)))
    text = F.array_join(F.transform(left, lambda line: F.substring(line, F.instr(line, ":") + 1, F.length(line))), "\n")
    changed = F.size("_removed") > 0
    judged = judged.withColumn("text", F.when(changed, text).otherwise(F.col("text")))
    if "n_chars" in documents.columns:
        length = F.length("text").cast(documents.schema["n_chars"].dataType)
        judged = judged.withColumn("n_chars", F.when(changed, length).otherwise(F.col("n_chars")))
    return judged.where(~changed | (F.btrim("text", F.lit(WHITE_SPACE)) != "")).select(*documents.columns)


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    return line_report(read_table(spark, folder, "documents"))
