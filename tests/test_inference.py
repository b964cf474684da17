"""Types found for delimited text, on made-up values."""

import datetime as dt

import pytest

from quarry.sources.inference import load_inferred, read_text_columns

ROWS = '''"",small,large,decimal,time,mixed,empty,text
1,+7,3000000000,1.5,2022-01-31 00:00:00,5,,"a ""b"", c"
2,-7,2," 2 ",2022-02-01 10:00:00,2022-01-31 00:00:00,"","two
lines"
3,,,1e3,,,, x 
'''


def test_types_fit_every_value_and_text_stays(spark, scratch_dir):
    with open(f"{scratch_dir}/in.csv", "w") as file:
        file.write(ROWS)
    for _ in range(2):  # a second load replaces the first
        table, types = load_inferred(spark, f"{scratch_dir}/in.csv", f"{scratch_dir}/out", multi_line=True)
    assert [tuple(r) for r in types.orderBy("position").collect()] == [
        (0, "_c0", "int", 3), (1, "small", "int", 2), (2, "large", "bigint", 2), (3, "decimal", "double", 3),
        (4, "time", "timestamp", 2), (5, "mixed", "string", 2), (6, "empty", "string", 0), (7, "text", "string", 3),
    ]
    rows = [tuple(r) for r in table.orderBy("_c0").collect()]
    assert rows[0] == (1, 7, 3000000000, 1.5, dt.datetime(2022, 1, 31), "5", None, 'a "b", c')
    assert rows[1][3] == 2.0 and rows[1][7] == "two\nlines" and rows[2][7] == " x "


@pytest.mark.parametrize("text", ['two\nlines, a "quote"\n\nand\r\nmore', "one line"])
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_one_file_is_read_by_many_tasks(spark, scratch_dir, text, line_end):
    quoted = text.replace('"', '""')
    with open(f"{scratch_dir}/in.csv", "w", newline="") as file:
        file.write("number,text,last" + line_end + "".join(f'{i},"{quoted}",x{line_end}' for i in range(500)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        rows = read_text_columns(spark, f"{scratch_dir}/in.csv", multi_line=True)
        assert rows.rdd.getNumPartitions() > 5
        assert sorted(map(tuple, rows.collect())) == sorted((str(i), text, "x") for i in range(500))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
