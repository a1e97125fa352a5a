"""New ids over more rows than range partitioning samples."""

from pyspark.sql import functions as F

from marketlane.functions.ids import dense_index


def test_ids_are_distinct_dense_and_ordered(spark):
    rows = spark.range(300_000).select((F.xxhash64("id") % 10**12).alias("k"), F.repeat(F.lit("x"), 20).alias("more")).distinct()
    out = dense_index(rows.repartition(13), ["k"], "new_id", 5)
    n = rows.count()
    got = out.agg(F.count("new_id"), F.count_distinct("new_id"), F.min("new_id"), F.max("new_id"), F.count("more")).first()
    assert tuple(got) == (n, n, 5, n + 4, n)
    ordered = out.selectExpr("struct(k, new_id) as r").orderBy("r.k").toPandas().r
    assert [r["new_id"] for r in ordered] == list(range(5, n + 5))
