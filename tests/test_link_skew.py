"""A key that holds most rows of a source is joined in many tasks, with the same result."""

from pyspark.sql import functions as F

from docketlens.operators import link
from docketlens.schemas import CHARGE_KEY, dataset_schema


def _source(spark, dataset, rows):
    # Made-up charges: only the keys and one more column are filled.
    schema = dataset_schema(dataset)
    names = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple({**dict(zip(CHARGE_KEY, k)), "charge_id": None}.get(n) for n in names) for k in rows], schema)


def test_a_dominant_key_is_spread(spark):
    hot = ("1", "1", "1")
    others = [(str(i), "1", "1") for i in range(2, 300)]
    many = [hot] * 2000 + others + [(None, "1", "1")] * 50
    initiation = _source(spark, "initiation", others + [hot])
    disposition = _source(spark, "disposition", others + [hot, hot])
    sentencing = _source(spark, "sentencing", many)
    # So few rows would otherwise be sent to one task, whatever their keys.
    small = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1",
             "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}
    for name, value in small.items():
        spark.conf.set(name, value)
    try:
        linked = link.link_records(initiation, disposition, sentencing)
        tasks = linked.where("case_id = '1'").groupBy(F.spark_partition_id().alias("task")).count().collect()
    finally:
        for name in small:
            spark.conf.unset(name)
    assert sum(r["count"] for r in tasks) == 4000 and len(tasks) > 4
    assert linked.count() == 4000 + len(others)
    assert linked.columns == link.LINKED_COLUMNS


def test_ordinary_keys_are_joined_plainly(spark):
    keys = [(str(i), "1", "1") for i in range(300)]
    linked = link.link_records(*[_source(spark, d, keys) for d in ("initiation", "disposition", "sentencing")])
    assert linked.count() == 300
    assert "_lot" not in linked._jdf.queryExecution().toString()
