"""Shared layers are materialised once and released with their folders."""


def test_changed_raw_tables_are_read_again(spark, sf_tiny, tmp_path):
    from venuescope import jobs
    from venuescope.sources.tables import read_table

    stops = read_table(spark, sf_tiny, "transit_stops")
    stops.write.parquet(f"{tmp_path}/transit_stops.parquet")
    before = jobs.stage_transit_stops(spark, str(tmp_path)).count()
    assert before > 0 and jobs.stage_transit_stops(spark, str(tmp_path)).count() == before
    stops.limit(0).write.mode("overwrite").parquet(f"{tmp_path}/transit_stops.parquet")
    assert jobs.stage_transit_stops(spark, str(tmp_path)).count() == 0
