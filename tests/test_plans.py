"""Plan checks: no cartesian products or nested-loop joins, no row-at-a-time
Python UDFs, and filters/projections reaching the parquet scan."""

import contextlib
import io

import pytest

from quarry.plans import charts, epidemic, films, music, sales

READ_ONLY_JOBS = [
    getattr(module, name)
    for module in (epidemic, sales, music, charts, films)
    for name in dir(module)
    if name.endswith("_job")
    and name not in {
        "panel_ingest_job", "vaccination_staged_job", "clean_table_job", "clean_dedup_job",
        "upsert_cleaned_job", "parse_streams_job", "ingest_job",
    }
]

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", READ_ONLY_JOBS, ids=[f"{j.__module__.split('.')[-1]}.{j.__name__}" for j in READ_ONLY_JOBS])
def test_no_cross_joins_or_row_udfs(spark, small_tables_dir, job):
    plan = _plan(job(spark, small_tables_dir))
    for word in FORBIDDEN:
        assert word not in plan, f"{job.__name__} plan contains {word}"


def test_filter_and_columns_reach_the_scan(spark, small_tables_dir):
    plan = _plan(charts.artist_top_tracks_job(spark, small_tables_dir))
    assert "EqualTo(region,Global)" in plan
    assert "StringContains(artist_names,Lumen Thale)" in plan
    assert "ReadSchema: struct<region:string,track_name:string,artist_names:string,streams:bigint>" in plan
