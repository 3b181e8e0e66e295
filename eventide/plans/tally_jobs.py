"""Jobs over user records (``user_tallies``) and key-value profiles
(``profile_records``).  Each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.numbers import div_trunc, rem_trunc
from eventide.functions.strings import null_as_text, tuple_text
from eventide.operators import keyed
from eventide.sources.tables import read_table

TALLY_COLS = ["seq", "ingest_ts", "id", "name", "address", "cnt"]


def tallies(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, data_dir, "user_tallies", columns or TALLY_COLS)


def string_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record as tuple text ``(address,cnt)`` and the label ``name@address``."""
    src = tallies(spark, data_dir, ["seq", "name", "address", "cnt"])
    return src.select(
        "seq",
        tuple_text("address", "cnt").alias("tuple_text"),
        F.concat(null_as_text("name"), F.lit("@"), null_as_text("address")).alias("label"),
    )


def arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remainder, successor, truncated half, predecessor and floor-at-10 of counts."""
    src = tallies(spark, data_dir, ["seq", "cnt"])
    c = F.col("cnt")
    return src.select(
        "seq",
        "cnt",
        rem_trunc(c, 2).alias("rem2"),
        (c + 1).alias("plus1"),
        div_trunc("cnt", 2).alias("half"),
        (c - 1).alias("minus1"),
        F.when(c.isNotNull(), F.greatest(c, F.lit(10).cast("bigint"))).alias("at_least_10"),
    )


def rolling_address_split(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Running totals per address, and the quarantine of records that lack
    an address or a count."""
    src = tallies(spark, data_dir, ["seq", "id", "name", "address", "cnt"])
    valid = F.col("address").isNotNull() & F.col("cnt").isNotNull()
    quarantine = src.filter(~valid).withColumn(
        "reason", F.when(F.col("address").isNull(), F.lit("null address")).otherwise(F.lit("null cnt"))
    )
    totals = keyed.rolling_totals(src.filter(valid), "address", "seq", "cnt", ["id", "name"], ["id", "seq"])
    out = totals.select(
        "seq",
        "address",
        "id",
        "cnt",
        "sum_cnt",
        "min_cnt",
        "first_id",
        "first_name",
        "min_by_id",
        "min_by_seq",
    )
    return {"main": out, "quarantine": quarantine}


def rolling_address_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each record, running sum and minimum of its address's counts, the
    address's first record, and the record holding the minimum."""
    return rolling_address_split(spark, data_dir)["main"]


def map_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``lang`` attribute with a default, entry count and sorted keys."""
    src = read_table(spark, data_dir, "profile_records", ["uid", "info"])
    info = F.col("info")
    lang = F.when(F.map_contains_key(info, "lang"), F.element_at(info, F.lit("lang"))).otherwise(F.lit("unknown"))
    return src.select(
        "uid",
        F.when(info.isNull(), F.lit("unknown")).otherwise(lang).alias("lang"),
        F.when(info.isNotNull(), F.size(info)).cast("int").alias("n_keys"),
        F.when(info.isNotNull(), F.array_sort(F.map_keys(info))).alias("keys"),
    )


# ---------------------------------------------------------------- expected-result SQL
# DuckDB statements that state each job's result over the same tables
# (registered as views under their names); the tests compare against them.

STRING_FORMAT_SQL = """
SELECT seq, '(' || coalesce(address, 'null') || ',' || coalesce(CAST(cnt AS VARCHAR), 'null') || ')' AS tuple_text,
       coalesce(name, 'null') || '@' || coalesce(address, 'null') AS label
FROM user_tallies
"""

ARITHMETIC_SQL = """
SELECT seq, cnt, cnt % 2 AS rem2, cnt + 1 AS plus1, cnt // 2 AS half, cnt - 1 AS minus1,
       CASE WHEN cnt IS NOT NULL THEN greatest(cnt, 10) END AS at_least_10
FROM user_tallies
"""

ROLLING_ADDRESS_TOTALS_SQL = """
SELECT seq, address, id, cnt, sum(cnt) OVER w AS sum_cnt, min(cnt) OVER w AS min_cnt,
       first_value(id) OVER w AS first_id, first_value(name) OVER w AS first_name,
       (arg_min({'i': id, 's': seq}, (cnt, seq)) OVER w).i AS min_by_id,
       (arg_min({'i': id, 's': seq}, (cnt, seq)) OVER w).s AS min_by_seq
FROM user_tallies WHERE address IS NOT NULL AND cnt IS NOT NULL
WINDOW w AS (PARTITION BY address ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

MAP_FUNCTIONS_SQL = """
SELECT uid,
       CASE WHEN info IS NULL OR NOT map_contains(info, 'lang') THEN 'unknown' ELSE map_extract_value(info, 'lang') END AS lang,
       CAST(cardinality(info) AS INTEGER) AS n_keys, list_sort(map_keys(info)) AS keys
FROM profile_records
"""
