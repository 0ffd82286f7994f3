"""Which rows the removal of near copies moves between tasks.  The texts are made up for the test."""

import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_near_copies_leave_other_texts_in_place(spark):
    pick = random.Random(3)
    text = lambda: " ".join(f"w{pick.randrange(10**6)}" for _ in range(60))
    rows = [(i, text()) for i in range(40)]
    rows += [(100 + i, rows[i][1] + " end") for i in range(0, 40, 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(6).withColumn("before", F.spark_partition_id()).checkpoint()
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as if the tables were large
    try:
        kept = corpus_pipeline.drop_near_copies(spark, docs, "").withColumn("after", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert sorted(r.doc_id for r in kept) == list(range(40))
    assert all(r.before == r.after for r in kept)
