"""How the search log is dealt to tasks."""

from pyspark.sql import functions as F

from shelfmark.operators import history as hist


def test_history_tasks_sort_a_bounded_number_of_rows(spark):
    log = spark.range(20000).selectExpr("id % 3 AS user_id", "id AS seq", "'same search' AS q")
    parts = hist.in_order(log, 500).groupBy(F.spark_partition_id()).count()
    largest, total = parts.agg(F.max("count"), F.sum("count")).first()
    assert largest <= 1000 and total == 20000
