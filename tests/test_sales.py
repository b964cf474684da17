import pytest
from pyspark.sql import functions as F

from quarry.plans import sales
from quarry.sources.tables import read_table
from tests.helpers import assert_matches_sql, assert_same_rows, rows_of_spark

CASES = [
    (sales.standardize_date_job, sales.STANDARDIZE_DATE_SQL),
    (sales.address_fill_preview_job, sales.ADDRESS_FILL_PREVIEW_SQL),
    (sales.fill_address_job, sales.FILL_ADDRESS_SQL),
    (sales.split_property_address_job, sales.SPLIT_PROPERTY_ADDRESS_SQL),
    (sales.split_owner_address_job, sales.SPLIT_OWNER_ADDRESS_SQL),
    (sales.vacancy_flag_counts_job, sales.VACANCY_FLAG_COUNTS_SQL),
    (sales.normalize_flag_job, sales.NORMALIZE_FLAG_SQL),
    (sales.duplicate_report_job, sales.DUPLICATE_REPORT_SQL),
    (sales.clean_table_job, sales.CLEAN_TABLE_SQL),
    (sales.clean_dedup_job, sales.CLEAN_DEDUP_SQL),
    (sales.upsert_cleaned_job, sales.CLEAN_TABLE_SQL),
    (sales.parcel_sale_counts_job, sales.PARCEL_SALE_COUNTS_SQL),
    (sales.price_by_city_job, sales.PRICE_BY_CITY_SQL),
    (sales.null_profile_job, sales.NULL_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["tables_dir", "odd_tables_dir"])
def test_matches_reference_sql(spark, request, job, sql, which):
    tables = request.getfixturevalue(which)
    assert_matches_sql(job(spark, tables), sql, tables)


def _edge_sales(spark):
    # (id, parcel, address): peers fill from the lowest id that has a value.
    rows = [(1, "A", None), (2, "A", "z"), (3, "A", "y"), (4, "B", None), (5, None, None), (6, None, "w")]
    return spark.createDataFrame(rows, "unique_id bigint, parcel_id string, property_address string")


def test_fill_from_lowest_peer(spark):
    out = sales.fill_address(_edge_sales(spark)).orderBy("unique_id")
    assert [r.property_address for r in out.collect()] == ["z", "z", "y", None, None, "w"]


def test_fill_is_idempotent(spark, odd_tables_dir):
    raw = read_table(spark, odd_tables_dir, "property_sales").select(
        "unique_id", "parcel_id", "property_address"
    )
    once = sales.fill_address(raw)
    twice = sales.fill_address(once)
    assert_same_rows(rows_of_spark(once), rows_of_spark(twice))
    assert once.count() == raw.count()


def test_preview_pairs(spark):
    pairs = sales.address_fill_preview(_edge_sales(spark))
    assert sorted((r.a_unique_id, r.b_unique_id) for r in pairs.collect()) == [(1, 2), (1, 3)]


def test_split_edge_cases(spark):
    df = spark.createDataFrame(
        [(1, "1 A ST, X, Y", "1 A ST, X, TN"), (2, "1 A ST", "1 N. A ST, X, TN"), (3, None, "X, TN"),
         (4, "a,", "a,b,c,d,e")],
        "unique_id bigint, property_address string, owner_address string",
    )
    out = sales.split_owner_address(sales.split_property_address(df)).orderBy("unique_id").collect()
    assert (out[0].property_split_address, out[0].property_split_city) == ("1 A ST", " X, Y")
    assert (out[1].property_split_address, out[1].property_split_city) == ("1 A ST", None)
    assert (out[2].property_split_address, out[2].property_split_city) == (None, None)
    assert (out[3].property_split_address, out[3].property_split_city) == ("a", "")
    assert (out[0].owner_split_address, out[0].owner_split_city, out[0].owner_split_state) == (
        "1 A ST", " X", " TN")
    assert (out[1].owner_split_address, out[1].owner_split_city, out[1].owner_split_state) == (
        " A ST", " X", " TN")
    assert (out[2].owner_split_address, out[2].owner_split_city, out[2].owner_split_state) == (
        None, "X", " TN")
    assert (out[3].owner_split_address, out[3].owner_split_city, out[3].owner_split_state) == (
        None, None, None)


def test_flag_recode(spark):
    df = spark.createDataFrame([("Y",), ("n ",), ("Yes",), (None,), ("yes",)], "sold_as_vacant string")
    out = [r[0] for r in sales.normalize_flag(df).collect()]
    assert out == ["Yes", "No", "Yes", None, "yes"]
    again = [r[0] for r in sales.normalize_flag(sales.normalize_flag(df)).collect()]
    assert again == out


def test_dedup_removes_exactly_the_report(spark, odd_tables_dir):
    raw = read_table(spark, odd_tables_dir, "property_sales")
    cleaned = sales.clean_table(raw).select("unique_id")
    kept = sales.clean_dedup(raw).select("unique_id")
    reported = sales.duplicate_report(raw).select("unique_id")
    removed = cleaned.subtract(kept)
    assert sorted(r[0] for r in removed.collect()) == sorted(r[0] for r in reported.collect())
    assert reported.count() > 0


def test_duplicate_numbering_survives_a_hot_group(spark):
    # One group of copies holding most rows; numbering must stay 1..n.
    rows = [(i, "P1", "a", 1.0, "L1") for i in range(1, 3001)] + [(5000, "P2", None, None, "L2")]
    df = spark.createDataFrame(
        rows, "unique_id bigint, parcel_id string, property_address string, sale_price double, legal_reference string"
    ).withColumn("sale_date", F.lit("2015-01-01 09:00:00").cast("timestamp_ntz"))
    report = sales.duplicate_report(df)
    nums = sorted(r.row_num for r in report.collect())
    assert nums == list(range(2, 3001))


def test_upsert_twice_keeps_one_row_per_id(spark, tables_dir, scratch_dir):
    raw = read_table(spark, tables_dir, "property_sales")
    out = sales.upsert_cleaned(spark, raw, f"{scratch_dir}/target")
    assert out.count() == raw.count() == out.select("unique_id").distinct().count()
