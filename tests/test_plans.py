"""Physical plans keep filters at the scan, prune columns, avoid Python
evaluation and combine map-side before shuffles."""

import contextlib
import io

import pytest

from lakeforge.operators.joins import fits_broadcast
from lakeforge.plans import artists, employees, geographies, opera, planets
from lakeforge.sources.tables import read_table


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_gold_metric_broadcasts_lookups_and_prunes_columns(spark, data_dir):
    text = plan(artists.sales_metrics(artists.artist_silver_enrich(spark, data_dir), "artist_genre"))
    assert text.count("BroadcastHashJoin LeftOuter") == 2
    assert "partial_count" in text and "partial_sum" in text
    artist_scan = next(line for line in text.splitlines() if "ReadSchema" in line and "artist_genre" in line)
    assert "artist_name" not in artist_scan and "landed_at" not in artist_scan


def test_pattern_filter_reaches_the_scan(spark, data_dir):
    text = plan(artists.albums_name_pattern(spark, data_dir))
    assert "PushedFilters" in text and "StringEndsWith(album_name,ka)" in text


def test_top_n_is_a_take_ordered(spark, data_dir):
    assert "TakeOrderedAndProject" in plan(artists.top_albums_by_sales(spark, data_dir))


def test_latest_per_group_limits_before_the_shuffle(spark, data_dir):
    text = plan(employees.employees_top_earners_cte(spark, data_dir))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_change_winner_aggregates_map_side(spark, data_dir):
    published, _, _ = opera.apply_artist_changes(read_table(spark, data_dir, "artist_changes"))
    assert "partial_max" in plan(published)


def test_planet_parsing_needs_no_shuffle(spark, data_dir):
    text = plan(planets.planets_all_left_join(spark, data_dir))
    assert "Exchange" not in text


@pytest.mark.parametrize("query", [
    artists.artist_silver_enrich, artists.artist_album_full_join, artists.albums_right_join_artists,
    artists.artist_rows_missing_album, planets.planets_transform_upper, planets.planets_institute_pivot,
    planets.planets_intersect, geographies.geographies_cities_per_region, opera.artist_changes_per_file_late,
])
def test_no_python_evaluation(spark, data_dir, query):
    text = plan(query(spark, data_dir))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_wide_lookups_without_files_are_not_broadcast(spark):
    few = spark.createDataFrame([(i, "x" * 1000) for i in range(50)], "id LONG, name STRING")
    assert fits_broadcast(few) and not fits_broadcast(few, byte_limit=10_000) and not fits_broadcast(few, row_limit=49)
