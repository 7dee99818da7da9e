"""Connected components, and the tasks and bytes that finding links takes."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tillroll.llm import line_dedup, similar_sets
from tillroll.llm.components import connected_components


def test_components_of_small_tables_take_few_tasks(spark):
    settings = {"spark.sql.shuffle.partitions": "12", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    # A chain of 10 nodes and a star of 5.
    links = spark.createDataFrame([(n, n + 1) for n in range(9)] + [(20, n) for n in range(21, 25)], "a long, b long")
    context = spark.sparkContext
    context.setJobGroup("components", "components")
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = {r["node"]: r["component"] for r in connected_components(links.coalesce(1)).collect()}
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
        for name, value in before.items():
            spark.conf.set(name, value)
    assert found == {n: 0 for n in range(10)} | {n: 20 for n in range(20, 25)}
    status = context.statusTracker()
    stages = {s for job in status.getJobIdsForGroup("components") for s in status.getJobInfo(job).stageIds}
    rounds = [status.getStageInfo(s).numTasks for s in stages if status.getStageInfo(s)]
    # The last step puts two tables together; all others read one.
    assert sum(n > 12 for n in rounds) <= 1, sorted(rounds)


def test_shuffled_set_keys_end_in_zeros():
    sets = similar_sets.Shingles(pa.array([" ".join(f"w{n}" for n in range(200))]), 4)
    keys, _ = similar_sets.segment_keys(sets, np.ones(1, bool), 85)
    assert len(set(keys.tolist())) > 10 and not (keys % np.uint64(1 << 16)).any()


def test_shuffled_line_keys_end_in_zeros(spark):
    lines = spark.range(3).select(F.col("id").alias("name"), F.format_string("a line with the number %d", "id").alias("line"))
    rests = [r["rest"] for r in line_dedup._rests(lines).collect()]
    assert len(rests) == 24 and len(set(rests)) > 6 and not any(r % (1 << 24) for r in rests)
