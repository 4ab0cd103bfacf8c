"""Ingest and enrichment side by side, stopped at any moment. The rows are made up."""

from lakeforge.plans.artists import ARTIST_FILE_SCHEMA
from lakeforge.streaming.medallion import MedallionLayout, finish, reconcile_files, start_continuous


def test_streams_stop_and_resume_without_loss(spark, workdir):
    albums = spark.createDataFrame([(1, "x", "g", None, 3)], "album_id LONG, album_name STRING, album_genre STRING, release_date DATE, album_sales_in_million INT")
    producers = spark.createDataFrame([(7, "p", "c", "t", None, None)], "producer_id LONG, producer_name STRING, producer_country STRING, "
                                      "producer_type STRING, first_project_date DATE, last_project_date DATE")
    layout = MedallionLayout(workdir)
    rows = [(1, "a", "g", "c", 1, 7), (1, "a", "g", "c", 1, 7), (2, "b", "g", "c", None, 8), (None, "n", "g", "c", 1, 7), (3, "c", "g", "c", 9, None)]

    def land(some):
        spark.createDataFrame(some, ARTIST_FILE_SCHEMA).coalesce(1).write.mode("append").parquet(layout.path("landing"))

    def start():
        return start_continuous(spark, layout.path("landing"), albums, producers, layout, every="0 seconds")

    land(rows)
    streams = start()
    assert all(q.isActive for q in streams)
    land(rows[:1])
    for query in streams:  # at once, wherever they are
        query.stop()
    land([(None, "n", "g", "c", 1, 7)])
    finish(start())
    found = sorted(tuple(r)[1:] for r in reconcile_files(spark, layout).collect())
    assert found == [(1, 0, 1, 0, 0), (1, 1, 0, 0, 0), (5, 4, 1, 2, 2)]
