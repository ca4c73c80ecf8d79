"""Connected components against a walk over the links, and the tasks that they take."""

import random

from eventide.llm.components import connected_components


def reached(edges):
    """Smallest reachable node of every node."""
    low = {node: node for edge in edges for node in edge}
    while True:
        new = dict(low)
        for a, b in edges:
            new[a] = new[b] = min(new[a], new[b])
        if new == low:
            return low
        low = new


def test_components_of_chains_stars_and_random_links(spark):
    chain = [(k, k + 1) for k in range(100, 140)]
    star = [(250, k) for k in range(200, 300) if k != 250]
    draw = random.Random(3)
    loose = [(draw.randrange(1000, 1400), draw.randrange(1000, 1400)) for _ in range(190)]
    edges = [(a, b) for a, b in chain + star + loose + star[:5] if a != b]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert len(found) == len({row["node"] for row in found})
    assert {row["node"]: row["component"] for row in found} == reached(edges)


def test_a_pass_over_the_links_takes_few_tasks(spark):
    """The driver keeps a record of every task, so many shuffles of a small table fill its memory."""
    edges = spark.createDataFrame([(1, 2), (1, 3), (1, 4)], "a long, b long")
    partitions = {"spark.sql.shuffle.partitions": "20", "spark.sql.adaptive.coalescePartitions.enabled": "false",
                  "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {key: spark.conf.get(key) for key in partitions}
    context = spark.sparkContext
    context.setJobGroup("components", "components of a star")
    try:
        for key, value in partitions.items():
            spark.conf.set(key, value)
        connected_components(edges)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
        context.setLocalProperty("spark.jobGroup.id", None)
    status = context.statusTracker()
    stages = {stage for job in status.getJobIdsForGroup("components") for stage in status.getJobInfo(job).stageIds}
    tasks = sum(info.numCompletedTasks for info in map(status.getStageInfo, stages) if info)
    assert 0 < tasks <= 7 * 20  # two shuffles to make the links distinct and to look at them, five for a pass
