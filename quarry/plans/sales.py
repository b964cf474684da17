"""Property-sales cleaning: one recorded sale of a parcel per row.

The cleaning script standardises the sale date, fills missing property
addresses from other sales of the same parcel, splits both addresses into
parts, recodes the sold-as-vacant flag, reports double-keyed sales and writes
the cleaned table. Each step is a DataFrame function, so the whole script is
one Spark plan; written outputs always replace earlier runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import midnight, part_from_right, recode_yes_no, split_first
from quarry.operators.cleaning import (
    fill_from_peers,
    first_of_groups,
    number_duplicates,
    peer_preview,
)
from quarry.operators.metrics import value_counts
from quarry.operators.profiling import null_profile
from quarry.session import output_root
from quarry.sources import schemas
from quarry.sources.tables import create_bucketed_table, merge_by_keys, read_table, write_and_read

DUPLICATE_KEYS = ["parcel_id", "property_address", "sale_price", "sale_date", "legal_reference"]

CLEAN_COLUMNS = [
    "unique_id",
    "parcel_id",
    "land_use",
    "sale_price",
    "legal_reference",
    "sold_as_vacant",
    "owner_name",
    "acreage",
    "land_value",
    "building_value",
    "total_value",
    "year_built",
    "bedrooms",
    "full_bath",
    "half_bath",
    "sale_date_converted",
    "property_split_address",
    "property_split_city",
    "owner_split_address",
    "owner_split_city",
    "owner_split_state",
]


def standardize_date(sales: DataFrame) -> DataFrame:
    """Sale time truncated to midnight, plus the calendar date as its own column."""
    return sales.withColumns(
        {"sale_date": midnight("sale_date"), "sale_date_converted": F.to_date("sale_date")}
    )


def fill_address(sales: DataFrame) -> DataFrame:
    """Missing property addresses filled from the lowest-id other sale of the
    same parcel that has one."""
    return fill_from_peers(sales, "parcel_id", "unique_id", "property_address")


def address_fill_preview(sales: DataFrame) -> DataFrame:
    """For each sale lacking an address, every other sale of its parcel and the
    address it would supply."""
    pairs = peer_preview(sales, "parcel_id", "unique_id", "property_address")
    return pairs.select(
        "parcel_id",
        F.col("a_id").alias("a_unique_id"),
        F.col("a_val").alias("a_property_address"),
        F.col("b_id").alias("b_unique_id"),
        F.col("b_val").alias("b_property_address"),
        F.col("b_val").alias("filled_address"),
    )


def split_property_address(sales: DataFrame) -> DataFrame:
    """Street and city: the stored address cut at its first comma."""
    street, city = split_first("property_address", ",")
    return sales.withColumns({"property_split_address": street, "property_split_city": city})


def split_owner_address(sales: DataFrame) -> DataFrame:
    """Street, city and state: commas read as dots, parts counted from the right."""
    return sales.withColumns(
        {
            "owner_split_address": part_from_right("owner_address", 3),
            "owner_split_city": part_from_right("owner_address", 2),
            "owner_split_state": part_from_right("owner_address", 1),
        }
    )


def normalize_flag(sales: DataFrame) -> DataFrame:
    """``Y``/``N`` (any case, trailing spaces) read ``Yes``/``No``."""
    return sales.withColumn("sold_as_vacant", recode_yes_no("sold_as_vacant"))


def vacancy_flag_counts(sales: DataFrame) -> DataFrame:
    """How often each raw flag value occurs; the NULL row counts 0."""
    return value_counts(sales, "sold_as_vacant", out="flag_count").orderBy("flag_count")


def clean_rows(sales: DataFrame) -> DataFrame:
    """The row-by-row part of the cleaning (everything but the address fill)."""
    out = sales.withColumn("sale_date_converted", F.to_date("sale_date"))
    out = normalize_flag(split_owner_address(split_property_address(out)))
    return out


def clean_table(sales: DataFrame) -> DataFrame:
    """The whole cleaning script in order, without the raw address, date and tax
    district columns; one row per input row."""
    filled = fill_address(sales)
    return clean_rows(filled).select(*CLEAN_COLUMNS)


def _dedup_keys(sales: DataFrame) -> DataFrame:
    return sales.withColumn("sale_date", midnight("sale_date"))


def duplicate_report(sales: DataFrame) -> DataFrame:
    """Sales repeating an earlier sale's parcel, filled address, price, day and
    legal reference (NULLs equal), numbered from 2 within each group."""
    prepared = fill_address(_dedup_keys(sales)).select("unique_id", *DUPLICATE_KEYS)
    numbered = number_duplicates(prepared, DUPLICATE_KEYS, "unique_id")
    return (
        numbered.where(F.col("row_num") >= 2)
        .select("unique_id", *DUPLICATE_KEYS, "row_num")
        .orderBy("property_address", "unique_id")  # the id spreads sales without an address over tasks
    )


def clean_dedup(sales: DataFrame) -> DataFrame:
    """The cleaned table with repeated sales removed, keeping each group's first
    record (lowest id); the removed rows are those of the duplicate report."""
    filled = fill_address(sales).withColumn("_day", midnight("sale_date"))
    keys = ["parcel_id", "property_address", "sale_price", "_day", "legal_reference"]
    return clean_rows(first_of_groups(filled, keys, "unique_id")).select(*CLEAN_COLUMNS)


def parcel_sale_counts(sales: DataFrame) -> DataFrame:
    """Per parcel, after dropping double-keyed sales (addresses as stored): number
    of sales, first and last sale date and price range.

    A double-keyed copy agrees with its original on every field used here, so
    collapsing each group of copies to one row with a partial aggregate and then
    aggregating per parcel gives the result without any join.
    """
    day = F.to_date("sale_date")
    sales_once = sales.select(
        "parcel_id", "property_address", "sale_price", day.alias("day"), "legal_reference"
    ).distinct()
    return sales_once.groupBy("parcel_id").agg(
        F.count(F.lit(1)).alias("sales"),
        F.min("day").alias("first_sale"),
        F.max("day").alias("last_sale"),
        F.min("sale_price").alias("min_price"),
        F.max("sale_price").alias("max_price"),
    )


def price_by_city(sales: DataFrame) -> DataFrame:
    """Sales count and price totals per property city (trimmed text after the
    first comma of the filled address; NULL is a group)."""
    _, city = split_first("property_address", ",")
    filled = fill_address(sales.select("unique_id", "parcel_id", "property_address", "sale_price"))
    return (
        filled.withColumn("city", F.trim(city))
        .groupBy("city")
        .agg(
            F.count(F.lit(1)).alias("sales"),
            F.count("sale_price").alias("priced_sales"),
            F.sum("sale_price").alias("total_price"),
        )
        .withColumn(
            "avg_price", F.try_divide(F.col("total_price"), F.col("priced_sales").cast("double"))
        )
    )


def sales_null_profile(sales: DataFrame) -> DataFrame:
    """Share of missing values (NULL, or NaN in doubles) per column."""
    return null_profile(sales)


# --- merge by record id ------------------------------------------------------------


def upsert_cleaned(spark: SparkSession, sales: DataFrame, target: str) -> DataFrame:
    """Start from an empty target and merge the cleaned batch twice; the target
    then holds exactly one row per record id."""
    cleaned = clean_table(sales)
    create_bucketed_table(cleaned, target)
    merge_by_keys(spark, cleaned, target, ["unique_id"])
    return merge_by_keys(spark, cleaned, target, ["unique_id"]).select(*CLEAN_COLUMNS)


# --- jobs over a folder of tables ------------------------------------------------


def _sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "property_sales")


def standardize_date_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return standardize_date(_sales(spark, tables_dir)).select(
        "unique_id", "sale_date", "sale_date_converted"
    )


def address_fill_preview_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return address_fill_preview(_sales(spark, tables_dir))


def fill_address_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fill_address(_sales(spark, tables_dir).select("unique_id", "parcel_id", "property_address"))


def split_property_address_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split_property_address(_sales(spark, tables_dir)).select(
        "unique_id", "property_address", "property_split_address", "property_split_city"
    )


def split_owner_address_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split_owner_address(_sales(spark, tables_dir)).select(
        "unique_id", "owner_address", "owner_split_address", "owner_split_city", "owner_split_state"
    )


def vacancy_flag_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vacancy_flag_counts(_sales(spark, tables_dir))


def normalize_flag_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize_flag(_sales(spark, tables_dir)).select("unique_id", "sold_as_vacant")


def duplicate_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_report(_sales(spark, tables_dir))


def clean_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = output_root(spark, "sales")
    return write_and_read(clean_table(_sales(spark, tables_dir)), f"{root}/sales_clean")


def clean_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = output_root(spark, "sales")
    return write_and_read(clean_dedup(_sales(spark, tables_dir)), f"{root}/sales_clean_dedup")


def upsert_cleaned_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    target = f"{output_root(spark, 'sales')}/sales_upsert_target"
    return upsert_cleaned(spark, _sales(spark, tables_dir), target)


def parcel_sale_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parcel_sale_counts(_sales(spark, tables_dir))


def price_by_city_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_by_city(_sales(spark, tables_dir))


def null_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_null_profile(_sales(spark, tables_dir))


def declared_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw sales table read with its declared schema."""
    return read_table(spark, tables_dir, "property_sales", schema=schemas.PROPERTY_SALES)



# --- reference SQL (DuckDB) used by the tests -------------------------------------

# Address fill stated directly: the lowest-id other sale of the parcel with an address.
_FILLED = """
SELECT a.*, coalesce(a.property_address, (
    SELECT b.property_address FROM property_sales b
    WHERE b.parcel_id = a.parcel_id AND b.unique_id <> a.unique_id AND b.property_address IS NOT NULL
    ORDER BY b.unique_id LIMIT 1)) AS filled_address
FROM property_sales a
"""

_STREET = "CASE WHEN instr({c}, ',') > 0 THEN substr({c}, 1, instr({c}, ',') - 1) ELSE {c} END"
_CITY = "CASE WHEN instr({c}, ',') > 0 THEN substr({c}, instr({c}, ',') + 1) END"
_PART = (
    "CASE WHEN len(string_split(replace({c}, ',', '.'), '.')) BETWEEN {n} AND 4 "
    "THEN nullif(string_split(replace({c}, ',', '.'), '.')[-{n}], '') END"
)
_FLAG = (
    "CASE WHEN upper(rtrim({c})) = 'Y' THEN 'Yes' WHEN upper(rtrim({c})) = 'N' THEN 'No' ELSE {c} END"
)

STANDARDIZE_DATE_SQL = """
SELECT unique_id, CAST(CAST(sale_date AS DATE) AS TIMESTAMP) AS sale_date,
       CAST(sale_date AS DATE) AS sale_date_converted
FROM property_sales
"""

ADDRESS_FILL_PREVIEW_SQL = """
SELECT a.parcel_id, a.unique_id AS a_unique_id, a.property_address AS a_property_address,
       b.unique_id AS b_unique_id, b.property_address AS b_property_address,
       b.property_address AS filled_address
FROM property_sales a JOIN property_sales b
  ON a.parcel_id = b.parcel_id AND a.unique_id <> b.unique_id
WHERE a.property_address IS NULL
"""

FILL_ADDRESS_SQL = f"""
SELECT unique_id, parcel_id, filled_address AS property_address FROM ({_FILLED})
"""

SPLIT_PROPERTY_ADDRESS_SQL = f"""
SELECT unique_id, property_address,
       {_STREET.format(c='property_address')} AS property_split_address,
       {_CITY.format(c='property_address')} AS property_split_city
FROM property_sales
"""

SPLIT_OWNER_ADDRESS_SQL = f"""
SELECT unique_id, owner_address,
       {_PART.format(c='owner_address', n=3)} AS owner_split_address,
       {_PART.format(c='owner_address', n=2)} AS owner_split_city,
       {_PART.format(c='owner_address', n=1)} AS owner_split_state
FROM property_sales
"""

VACANCY_FLAG_COUNTS_SQL = """
SELECT sold_as_vacant, count(sold_as_vacant) AS flag_count FROM property_sales GROUP BY sold_as_vacant
"""

NORMALIZE_FLAG_SQL = f"""
SELECT unique_id, {_FLAG.format(c='sold_as_vacant')} AS sold_as_vacant FROM property_sales
"""

DUPLICATE_REPORT_SQL = f"""
WITH f AS (
  SELECT unique_id, parcel_id, filled_address AS property_address, sale_price,
         CAST(CAST(sale_date AS DATE) AS TIMESTAMP) AS sale_date, legal_reference
  FROM ({_FILLED})
), n AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY parcel_id, property_address, sale_price,
                                    sale_date, legal_reference ORDER BY unique_id) AS INTEGER) AS row_num
  FROM f
)
SELECT * FROM n WHERE row_num >= 2
"""

CLEAN_TABLE_SQL = f"""
SELECT unique_id, parcel_id, land_use, sale_price, legal_reference,
       {_FLAG.format(c='sold_as_vacant')} AS sold_as_vacant, owner_name, acreage,
       land_value, building_value, total_value, year_built, bedrooms, full_bath, half_bath,
       CAST(sale_date AS DATE) AS sale_date_converted,
       {_STREET.format(c='filled_address')} AS property_split_address,
       {_CITY.format(c='filled_address')} AS property_split_city,
       {_PART.format(c='owner_address', n=3)} AS owner_split_address,
       {_PART.format(c='owner_address', n=2)} AS owner_split_city,
       {_PART.format(c='owner_address', n=1)} AS owner_split_state
FROM ({_FILLED})
"""

CLEAN_DEDUP_SQL = f"""
WITH c AS ({CLEAN_TABLE_SQL}), keys AS (
  SELECT unique_id, row_number() OVER (PARTITION BY parcel_id, filled_address, sale_price,
                                       CAST(sale_date AS DATE), legal_reference ORDER BY unique_id) AS rn
  FROM ({_FILLED})
)
SELECT c.* FROM c JOIN keys USING (unique_id) WHERE keys.rn = 1
"""

PARCEL_SALE_COUNTS_SQL = """
WITH n AS (
  SELECT *, row_number() OVER (PARTITION BY parcel_id, property_address, sale_price,
                               CAST(sale_date AS DATE), legal_reference ORDER BY unique_id) AS rn
  FROM property_sales
)
SELECT parcel_id, count(*) AS sales, min(CAST(sale_date AS DATE)) AS first_sale,
       max(CAST(sale_date AS DATE)) AS last_sale, min(sale_price) AS min_price,
       max(sale_price) AS max_price
FROM n WHERE rn = 1 GROUP BY parcel_id
"""

PRICE_BY_CITY_SQL = f"""
WITH c AS (SELECT trim({_CITY.format(c='filled_address')}) AS city, sale_price FROM ({_FILLED}))
SELECT city, count(*) AS sales, count(sale_price) AS priced_sales, sum(sale_price) AS total_price,
       sum(sale_price) / nullif(count(sale_price), 0) AS avg_price
FROM c GROUP BY city
"""


def _null_profile_sql(table: str, schema, exclude: tuple[str, ...] = (), nan: bool = True) -> str:
    parts = []
    fields = [f for f in schema.fields if f.name not in exclude]
    for i, f in enumerate(fields):
        t = f.dataType.simpleString()
        cond = f'"{f.name}" IS NULL'
        if nan and t == "double":
            cond += f' OR isnan("{f.name}")'
        parts.append(
            f"SELECT {i + 1} AS position, '{f.name}' AS column_name, '{t}' AS data_type, "
            f"CAST(round_even(100.0 * count(*) FILTER (WHERE {cond}) / count(*), 0) AS BIGINT) "
            f"AS pct_missing FROM {table}"
        )
    return "\nUNION ALL\n".join(parts)


NULL_PROFILE_SQL = _null_profile_sql("property_sales", schemas.PROPERTY_SALES)
