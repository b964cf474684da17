import os

import pytest

from quarry.sources.ingest import ingest_sales_csv, ingest_tracks_csv, plain_track_name, with_file_order
from quarry.sources.tables import create_bucketed_table, merge_by_keys, read_delimited

# A made-up track-list export: unnamed index column, odd header names, a title
# holding a comma and quotes, an empty play count and a missing key.
TRACK_EXPORT = (
    ',track_name,artist(s)_name,artist_count,released_year,released_month,released_day,'
    'in_playlists,in_charts,streams,bpm,key,mode,danceability_%,valence_%,energy_%,'
    'acousticness_%,instrumentalness_%,liveness_%,speechiness_%\n'
    '7,"Song ""A"", live",X,1,2020,1,2,3,4,"",120,,Major,1,2,3,4,5,6,7\n'
    '9,B,"X, Y",2,2021,2,30,3,4, 12 ,99,C#,Minor,1,2,3,4,5,6,7\n'
)


def test_track_headers_get_plain_names():
    assert plain_track_name("") == "row_id"
    assert plain_track_name("artist(s)_name") == "artist_names"
    assert plain_track_name("danceability_%") == "danceability"
    assert plain_track_name("bpm") == "bpm"


def test_track_export_reads_typed(spark, scratch_dir):
    path = os.path.join(scratch_dir, "tracks.csv")
    with open(path, "w") as fh:
        fh.write(TRACK_EXPORT)
    rows = ingest_tracks_csv(spark, path, os.path.join(scratch_dir, "table")).orderBy("row_id").collect()
    assert [r.row_id for r in rows] == [7, 9]
    assert rows[0].track_name == 'Song "A", live' and rows[0].streams == "" and rows[0].key is None
    assert rows[1].artist_names == "X, Y" and rows[1].streams == " 12 "


def test_unexpected_header_is_rejected(spark, scratch_dir):
    path = os.path.join(scratch_dir, "sales.csv")
    with open(path, "w") as fh:
        fh.write("id,parcel\n1,P\n")
    with pytest.raises(ValueError):
        ingest_sales_csv(spark, path, os.path.join(scratch_dir, "table"))


def test_file_order_row_ids(spark, scratch_dir):
    path = os.path.join(scratch_dir, "lines")
    os.makedirs(path)
    for i, name in enumerate(["part-0.csv", "part-1.csv"]):
        with open(os.path.join(path, name), "w") as fh:
            fh.write("v\n" + "".join(f"{i * 1000 + j}\n" for j in range(500)))
    from pyspark.sql import types as T

    df = read_delimited(spark, path, T.StructType([T.StructField("v", T.LongType())]))
    got = sorted((r.row_id, r.v) for r in with_file_order(df).collect())
    assert got == [(k, (k // 500) * 1000 + k % 500) for k in range(1000)]


def test_line_breaks_inside_quoted_values(spark, scratch_dir):
    path = os.path.join(scratch_dir, "tracks.csv")
    with open(path, "w") as fh:
        fh.write(TRACK_EXPORT.replace("9,B,", '9,"B\nC",'))  # a title broken on purpose
    rows = ingest_tracks_csv(spark, path, os.path.join(scratch_dir, "table"), multi_line=True).orderBy("row_id").collect()
    assert [r.track_name for r in rows] == ['Song "A", live', "B\nC"]


def test_merge_takes_the_newest_version_of_a_key(spark, scratch_dir):
    target = os.path.join(scratch_dir, "merged")
    batch = spark.createDataFrame([(1, "a", 5), (1, "b", 3), (2, "c", 1), (None, "d", 1)], "id long, v string, at int")
    create_bucketed_table(batch, target)
    merge_by_keys(spark, batch, target, ["id"], newest="at")
    later = spark.createDataFrame([(2, "x", 7), (2, "y", 7), (3, "z", None)], "id long, v string, at int")
    rows = merge_by_keys(spark, later, target, ["id"], newest="at").collect()
    assert {(r.id, r.v) for r in rows} == {(1, "a"), (2, "y"), (3, "z"), (None, "d")}
