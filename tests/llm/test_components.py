"""Connected components over tables of links."""

from fxstar.llm.components import components


def test_small_graph_takes_few_partitions(spark):
    """However many partitions shuffles have, a small table of links isn't dealt out over all of them."""
    settings = {"spark.sql.shuffle.partitions": "64", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        links = spark.createDataFrame([(i, i + 1) for i in range(1, 9)] + [(20, 22), (21, 22)], "a long, b long")
        found = components(links)
        assert found.rdd.getNumPartitions() <= 8
        assert {(r.node, r.root) for r in found.collect()} == {(i, 1) for i in range(2, 10)} | {(21, 20), (22, 20)}
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
