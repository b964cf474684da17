import os

from pyspark.sql import functions as F

from quarry.sources.tables import read_table
from quarry.streaming import jobs
from tests.helpers import assert_matches_sql, assert_same_rows, rows_of_spark

VACC_SQL = """
SELECT location,
       CAST(sum(CASE WHEN regexp_full_match(trim(new_vaccinations), '-?[0-9]+')
                     THEN TRY_CAST(trim(new_vaccinations) AS BIGINT) END) AS BIGINT) AS total_new_vaccinations,
       count(CASE WHEN regexp_full_match(trim(new_vaccinations), '-?[0-9]+')
                  THEN TRY_CAST(trim(new_vaccinations) AS BIGINT) END) AS reported_days,
       max(date) AS last_date
FROM epi_vaccinations GROUP BY location
"""

REGION_SQL = """
SELECT region, chart_date, count(*) AS entries, CAST(sum(streams) AS BIGINT) AS total_streams
FROM (SELECT DISTINCT * FROM chart_entries) GROUP BY region, chart_date
"""


def _split_into(spark, tables_dir, name, key, folder):
    """Land a table in a folder as two files, the second arriving later."""
    df = read_table(spark, tables_dir, name)
    median = df.approxQuantile(key, [0.5], 0.0)[0] if key != "date" else None
    if key == "date":
        cut = df.select(F.percentile_approx(F.unix_micros(F.col("date").cast("timestamp")), 0.5)).collect()[0][0]
        first = df.where(F.unix_micros(F.col("date").cast("timestamp")) <= cut)
        second = df.where(F.unix_micros(F.col("date").cast("timestamp")) > cut)
    else:
        first, second = df.where(F.col(key) <= median), df.where(F.col(key) > median)
    return first, second


def test_vaccination_totals_resume(spark, odd_tables_dir, scratch_dir):
    source = os.path.join(scratch_dir, "landing")
    first, second = _split_into(spark, odd_tables_dir, "epi_vaccinations", "date", source)
    first.coalesce(1).write.parquet(f"{source}/a")
    root = os.path.join(scratch_dir, "job")
    os.makedirs(f"{source}/in", exist_ok=True)
    for f in os.listdir(f"{source}/a"):
        if f.endswith(".parquet"):
            os.rename(f"{source}/a/{f}", f"{source}/in/part-a.parquet")
    jobs.run_vaccination_totals(spark, f"{source}/in", root).collect()
    second.coalesce(1).write.parquet(f"{source}/b")
    for f in os.listdir(f"{source}/b"):
        if f.endswith(".parquet"):
            os.rename(f"{source}/b/{f}", f"{source}/in/part-b.parquet")
    out = jobs.run_vaccination_totals(spark, f"{source}/in", root)
    assert_matches_sql(out, VACC_SQL, odd_tables_dir)
    # A restart with nothing new leaves the totals as they are.
    again = jobs.run_vaccination_totals(spark, f"{source}/in", root)
    assert_matches_sql(again, VACC_SQL, odd_tables_dir)


def test_region_totals_over_table(spark, odd_tables_dir, scratch_dir):
    out = jobs.run_region_totals(spark, odd_tables_dir, f"{scratch_dir}/job", "chart_entries.parquet")
    assert_matches_sql(out, REGION_SQL, odd_tables_dir)


def _as_folder(spark, tables_dir, name, scratch_dir):
    """Store a table as a folder of several files, under its own name."""
    read_table(spark, tables_dir, name).repartition(3).write.parquet(f"{scratch_dir}/in/{name}.parquet")
    return f"{scratch_dir}/in"


def test_region_totals_of_a_table_in_several_files(spark, odd_tables_dir, scratch_dir):
    folder = _as_folder(spark, odd_tables_dir, "chart_entries", scratch_dir)
    for _ in range(2):  # the second run finds nothing new
        assert_matches_sql(jobs.region_totals_job(spark, folder), REGION_SQL, odd_tables_dir)


def test_vaccination_totals_of_a_table_in_several_files(spark, odd_tables_dir, scratch_dir):
    folder = _as_folder(spark, odd_tables_dir, "epi_vaccinations", scratch_dir)
    for _ in range(2):
        assert_matches_sql(jobs.vaccination_totals_job(spark, folder), VACC_SQL, odd_tables_dir)


def test_sales_stream_clean_once(spark, tables_dir, scratch_dir):
    from quarry.plans import sales

    root = f"{scratch_dir}/job"
    out = jobs.run_sales_clean(spark, tables_dir, root, "property_sales.parquet")
    n = out.count()
    again = jobs.run_sales_clean(spark, tables_dir, root, "property_sales.parquet")
    assert again.count() == n == read_table(spark, tables_dir, "property_sales").count()
    expected = sales.clean_rows(read_table(spark, tables_dir, "property_sales")).select(
        *jobs.STREAM_CLEAN_COLUMNS
    )
    assert_same_rows(rows_of_spark(again.select(*jobs.STREAM_CLEAN_COLUMNS)), rows_of_spark(expected))


def test_sales_clean_of_a_table_in_several_files(spark, tables_dir, scratch_dir):
    folder = _as_folder(spark, tables_dir, "property_sales", scratch_dir)
    whole = jobs.run_sales_clean(spark, tables_dir, f"{scratch_dir}/whole", "property_sales.parquet")
    for _ in range(2):
        assert_same_rows(rows_of_spark(jobs.sales_clean_job(spark, folder)), rows_of_spark(whole))


def test_late_cutoff_drops_only_late_lines(spark, scratch_dir):
    # Made-up chart lines: the last file holds one line ten days behind the
    # latest date already seen, which the watermark must ignore. Spark judges
    # lateness against the previous micro-batch's watermark, so the late line
    # arrives two files after the dates that set the watermark.
    schema = "_c0 bigint, region string, chart_date timestamp_ntz, position int, track_name string, " \
             "artist_names string, streams bigint, peak_rank int, weeks_on_chart int"
    def line(i, day, streams):
        return (i, "R", None, 1, "t", "a", streams, 1, 1, day)
    rows1 = [line(1, 20, 5), line(2, 21, 7)]
    rows2 = [line(5, 22, 2)]
    rows3 = [line(3, 11, 100), line(4, 21, 1)]
    src = f"{scratch_dir}/landing"
    import time

    for name, rows in (("a", rows1), ("b", rows2), ("c", rows3)):
        time.sleep(1.1)
        df = spark.createDataFrame(rows, schema + ", d int").withColumn(
            "chart_date", F.make_timestamp_ntz(F.lit(2022), F.lit(1), "d", F.lit(0), F.lit(0), F.lit(0))
        ).drop("d")
        df.coalesce(1).write.parquet(f"{src}/{name}")
        for f in os.listdir(f"{src}/{name}"):
            if f.endswith(".parquet"):
                os.rename(f"{src}/{name}/{f}", f"{src}/part-{name}.parquet")
    out = {r.chart_date.day: r.total_streams for r in jobs.run_late_cutoff(spark, src, f"{scratch_dir}/job").collect()}
    assert out == {20: 5, 21: 8, 22: 2}


def test_late_cutoff_has_few_tasks_whatever_the_shuffle_partitions(spark, scratch_dir, monkeypatch):
    # Made-up chart lines of three regions.
    lines = spark.range(300).selectExpr(
        "id AS _c0", "concat('R', id % 3) AS region", "timestamp_ntz'2022-01-01' AS chart_date", "1 AS position", "'t' AS track_name",
        "'a' AS artist_names", "id AS streams", "1 AS peak_rank", "1 AS weeks_on_chart")
    lines.coalesce(1).write.parquet(f"{scratch_dir}/landing")
    adaptive, merge = [], jobs.merge_by_keys

    def watched(session, batch, *args):
        adaptive.append(batch.sparkSession.conf.get("spark.sql.adaptive.enabled"))
        return merge(session, batch, *args)

    monkeypatch.setattr(jobs, "merge_by_keys", watched)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        rows = jobs.run_late_cutoff(spark, f"{scratch_dir}/landing", f"{scratch_dir}/job").collect()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    stores = [name for name in os.listdir(f"{scratch_dir}/job/checkpoint/state/0") if name.isdigit()]
    assert len(stores) <= 8 and set(adaptive) == {"true"}
    assert sorted((r.region, r.entries, r.total_streams) for r in rows) == [("R0", 100, 14850), ("R1", 100, 14950), ("R2", 100, 15050)]
