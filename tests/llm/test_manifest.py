"""The Merkle manifest against a tree built one hash at a time; all rows are made up for the test."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tillroll.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, path string, _slot long"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def tree(nodes):
    paths, place = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, at in enumerate(place):
            beside = nodes[at ^ 1] if at ^ 1 < len(nodes) else ""
            paths[k].append((beside, "") if at % 2 else ("", beside))
            place[k] = at // 2
        nodes = [digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], paths


def expected(rows):
    groups = {}
    for row in rows:
        key = (row[0] is not None, row[0] or 0)
        groups.setdefault(row[2], []).append((key, digest(*map(field, row[:5])), row[0]))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    built = [tree([leaf for _, leaf, _ in sorted(groups[g], key=lambda x: x[:2])]) for g in names]
    root, tops = tree([subroot for subroot, _ in built])
    return sorted(
        (repr(doc_id), leaf, subroot, root, path + top)
        for g, (subroot, paths), top in zip(names, built, tops)
        for (_, leaf, doc_id), path in zip(sorted(groups[g], key=lambda x: x[:2]), paths)
    )


def result(frame):
    return sorted((repr(r["doc_id"]), r["leaf"], r["subroot"], r["root"], [tuple(s) for s in r["path"]]) for r in frame.collect())


def row(doc_id, lang, text="text"):
    return (doc_id, "source", lang, None if text is None else len(text), text, "clash", 7)


CASES = {
    "one row": [row(5, "en")],
    "groups of many sizes": [row(k * k * 977 - 50_000, "en" if k % 3 else None, f"ü{k}") for k in range(2600)] + [row(9, "é"), row(2**62, "z"), row(-(2**63), "en")],
    "missing and repeated ids": [
        *[row(None, "en", f"t{k % 2}") for k in range(5)], *[row(7, "en", f"t{k % 3}") for k in range(9)], row(6, "en"), row(8, "en"),
        row(70, "en"), row(7, None, None), row(7, "", ""), row(63, "en"), row(64, "en"), row(64, "en"),
    ],
    "many groups": [row(k, f"g{k % 1100}") for k in range(1300)],
}


@pytest.mark.parametrize("name", CASES)
def test_equals_one_hash_at_a_time(spark, name):
    rows = spark.createDataFrame(CASES[name], SCHEMA).repartition(3)
    assert result(manifest.build_manifest(rows)) == expected(CASES[name])


def test_changed_rows_do_not_verify(spark):
    rows = spark.createDataFrame([row(k, "en" if k % 2 else "fr") for k in range(50)], SCHEMA)
    text = F.when(F.col("doc_id") == 8, "other").otherwise(F.col("text"))
    received = rows.withColumn("got", manifest.leaf_hash(*[text if c == "text" else F.col(c) for c in manifest.COLUMNS]))
    made = manifest.build_manifest(received, keep=["got"])
    assert made.where("got != leaf").count() == 1
    assert [r[0] for r in made.where(manifest.fold(F.col("got"), F.col("path")) != F.col("root")).select("doc_id").collect()] == [8]


def test_empty_table(spark):
    assert manifest.build_manifest(spark.createDataFrame([], SCHEMA)).count() == 0
