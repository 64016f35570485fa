"""Connected components against a plain search, and a hub whose links spread over tasks."""

from __future__ import annotations

import random

from clickscope.operators.components import _contract, connected_components


def test_components_match_plain_search(spark):
    r = random.Random(6)
    links = [(r.randrange(300), r.randrange(300)) for _ in range(220)] + [(1, 1), (None, 2), (5, None)]
    label = {n: n for link in links if None not in link and link[0] != link[1] for n in link}
    for _ in label:
        for a, b in links:
            if a in label and b in label:
                label[a] = label[b] = min(label[a], label[b])
    got = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert {x.node: x.component for x in got} == label and len(got) == len(label)


def test_links_of_a_hub_are_split(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20KB",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20KB"}
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        # Node 500,000 has links to every other one, and so do a few smaller hubs.
        links = spark.range(0, 400_000, 1, 16).selectExpr("500000L AS node", "id AS other")
        both = links.union(spark.range(600_000, 600_400).selectExpr("id AS node", "id - 1 AS other"))
        result = _contract(both.checkpoint())
        assert result.where("other > 0 and node <= 500000").count() == 0
        result.collect()
        assert "skew" in result._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
