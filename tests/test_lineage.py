"""Tables written on the way to a result go; the result stays."""

import os

from pyspark.sql import functions as F

from reviewdesk.functions.lineage import materialize, settle


def folder_of(df):
    return os.path.dirname(df.inputFiles()[0].removeprefix("file:").replace("///", "/"))


def test_settle_removes_only_its_own_tables(spark):
    before = materialize(spark.range(10), "before")
    on_the_way = []

    def step():
        on_the_way.append(folder_of(materialize(before.filter("id > 2"), "way")))
        inner = settle(lambda: materialize(before.filter("id > 4"), "deeper").filter("id > 5"), "inner")
        on_the_way.append(folder_of(inner))
        return inner.select((F.col("id") * 2).alias("id"))

    result = settle(step, "result")
    assert sorted(r.id for r in result.collect()) == [12, 14, 16, 18]
    assert before.count() == 10
    assert not any(map(os.path.exists, on_the_way))
