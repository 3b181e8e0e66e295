"""Jobs over the text feed (``text_lines``): mapping, tokenising, routing,
word counts and string functions.  Each takes ``(spark, data_dir)``, reads
the tables it needs from ``data_dir`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.numbers import long_text
from eventide.functions.strings import control_trim, starts_with
from eventide.operators import routing, text
from eventide.operators.iterate import strip_prefix_words
from eventide.operators.scan import plan_blocks, rows_per_block, running, running_last_n
from eventide.session import scratch_path
from eventide.sources.tables import read_table

LINE_COLS = ["source", "line_no", "value"]
HELLO = "hello"
# Prefix words the feedback loop removes, in the order they are tried.
PREFIX_WORDS = ("hello", "warn", "error", "info")


def lines(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, data_dir, "text_lines", columns or LINE_COLS)


def map_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per line with the line upper-cased (Unicode full case mapping)."""
    return lines(spark, data_dir).select("source", "line_no", F.upper("value").alias("value_upper"))


def flat_map_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per space-separated token: upper-cased word, count one and position."""
    out = text.upper_tokens_with_one(lines(spark, data_dir), keep=["source", "line_no"])
    return out.select("source", "line_no", F.col("pos").cast("int").alias("pos"), "word", "one")


def filter_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-empty text lines and user records with an even count, in one table."""
    kept_lines = lines(spark, data_dir).filter(F.length("value") > 0).select(
        F.lit("line").alias("kind"), F.col("line_no").alias("ref"), F.col("value").alias("text")
    )
    tallies = read_table(spark, data_dir, "user_tallies", ["seq", "cnt"])
    even = tallies.filter(F.col("cnt").isNotNull() & (F.col("cnt") % 2 == 0)).select(
        F.lit("tally").alias("kind"), F.col("seq").alias("ref"), long_text("cnt").alias("text")
    )
    return kept_lines.unionByName(even)


def string_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upper, lower and control-character trim of each line."""
    return lines(spark, data_dir).select(
        "source",
        "line_no",
        F.upper("value").alias("upper"),
        F.lower("value").alias("lower"),
        control_trim("value").alias("trimmed"),
    )


def keyed_process(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens case-folded, keyed by their first two characters, tagged ``' <>'``."""
    return text.keyed_tokens(lines(spark, data_dir, ["value"]))


def parse_with_raw_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main output: the first two tokens of each line (the raw line is the
    side output, see ``parse_with_raw_outputs``)."""
    return parse_with_raw_outputs(spark, data_dir)["main"]


def parse_with_raw_outputs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    src = lines(spark, data_dir)
    return {"main": text.first_two_tokens(src, keep=["source", "line_no"]), "raw": src}


def prefix_side_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Side output of lines starting with ``hello``; the main output is the input."""
    return prefix_side_outputs(spark, data_dir)["side"]


def prefix_side_outputs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    src = lines(spark, data_dir)
    return routing.side_output(src, starts_with("value", HELLO))


def prefix_split_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line with its single route, ``hello`` or ``other``, as read back
    from one folder per route (``route=hello``, ``route=other``)."""
    routed = routing.split_route(lines(spark, data_dir), starts_with("value", HELLO), "hello", "other")
    path = scratch_path(spark, "routes")
    routed.write.partitionBy("route").parquet(path)
    return spark.read.schema(routed.schema).parquet(path)


def co_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text lines upper-cased and user counts printed, merged into one output."""
    tallies = read_table(spark, data_dir, "user_tallies", ["cnt"])
    return routing.co_map(lines(spark, data_dir, ["value"]), tallies)


def co_flat_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text lines into tokens and non-null user counts printed, merged."""
    tallies = read_table(spark, data_dir, "user_tallies", ["cnt"])
    return routing.co_flat_map(lines(spark, data_dir, ["value"]), tallies)


def iterate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines after removing leading prefix words round by round (limit 100)."""
    return strip_prefix_words(lines(spark, data_dir), PREFIX_WORDS, max_rounds=100)


def text_word_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case-sensitive count of each space-separated word of all lines."""
    return text.word_totals(lines(spark, data_dir, ["value"]))


def window_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased word counts per 5 s tumbling window of arrival time."""
    from eventide.operators.windows import count_per_window

    src = lines(spark, data_dir, ["arrival_ts", "value"])
    words = text.lower_words(src, keep=["arrival_ts"])
    out = count_per_window(words, ["word"], None, "5 seconds", time_col=F.col("arrival_ts"))
    return out.select("window_start", "window_end", "word", F.col("n_events").alias("n"))


def running_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each token occurrence, how many times its word has occurred so far.

    Order is arrival time, then source, line number and token position; the
    running count is a skew-safe scan, so a very common word is split over
    arrival-time blocks instead of landing in one task.  The blocks are planned
    on the lines, which are split into tokens only for the count itself.
    """
    src = lines(spark, data_dir, ["source", "line_no", "arrival_ts", "value"])
    toks = text.tokens(src, keep=["source", "line_no", "arrival_ts"]).withColumnRenamed("token", "word")
    arrival = F.unix_micros("arrival_ts")
    counted = running(
        toks,
        ["word"],
        ["arrival_ts", "source", "line_no", "pos"],
        arrival,
        {"running_n": ("count", F.lit(1))},
        plan=plan_blocks(src, arrival, rows_per_block(src), text.most_tokens()),
    )
    return counted.select("source", "line_no", F.col("pos").cast("int").alias("pos"), "word", "running_n")


def running_concat(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """For each line, its source's last ``n`` lines up to it, concatenated."""
    src = lines(spark, data_dir, ["source", "line_no", "arrival_ts", "value"])
    hist = running_last_n(
        src, ["source"], ["arrival_ts", "line_no"], F.unix_micros("arrival_ts"), "value", n, "_last", skip_nulls=False
    )
    return hist.select("source", "line_no", F.array_join("_last", "").alias("concat"))


def shard_concat_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source, every line joined in arrival order, and the line count."""
    from eventide.operators.keyed import ordered_concat

    src = lines(spark, data_dir, ["source", "line_no", "arrival_ts", "value"])
    return ordered_concat(src, "source", ["arrival_ts", "line_no"], F.unix_micros("arrival_ts"), "value", "", "concat", "n_rows")


# ---------------------------------------------------------------- expected-result SQL
# DuckDB statements that state each job's result over the same tables
# (registered as views under their names); the tests compare against them.
# Case mapping is left out: DuckDB maps some letters differently (for
# example it upper-cases 'ß' to 'ẞ' where Unicode full mapping gives 'SS').

# Space tokens with trailing empty tokens dropped, as a DuckDB list.
_TOKENS = (
    "CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[] "
    "ELSE string_split(rtrim(value, ' '), ' ') END"
)

FILTER_ROWS_SQL = """
SELECT 'line' AS kind, line_no AS ref, value AS text FROM text_lines WHERE length(value) > 0
UNION ALL
SELECT 'tally', seq, CAST(cnt AS VARCHAR) FROM user_tallies WHERE cnt IS NOT NULL AND cnt % 2 = 0
"""

PARSE_WITH_RAW_OUTPUT_SQL = f"""
SELECT source, line_no, t[1] AS first, t[2] AS second
FROM (SELECT source, line_no, {_TOKENS} AS t FROM text_lines)
"""

PREFIX_SIDE_OUTPUT_SQL = "SELECT source, line_no, value FROM text_lines WHERE starts_with(value, 'hello')"

PREFIX_SPLIT_ROUTE_SQL = """
SELECT source, line_no, value, CASE WHEN starts_with(value, 'hello') THEN 'hello' ELSE 'other' END AS route
FROM text_lines
"""

CO_FLAT_MAP_SQL = f"""
SELECT 'text' AS side, unnest({_TOKENS}) AS out FROM text_lines
UNION ALL
SELECT 'number', CAST(cnt AS VARCHAR) FROM user_tallies WHERE cnt IS NOT NULL
"""

TEXT_WORD_TOTALS_SQL = f"""
SELECT word, count(*) AS n FROM (SELECT unnest({_TOKENS}) AS word FROM text_lines) GROUP BY word
"""

RUNNING_WORD_COUNT_SQL = f"""
WITH t AS (
  SELECT source, line_no, arrival_ts, unnest(range(0, len({_TOKENS}))) AS i, {_TOKENS} AS toks FROM text_lines)
SELECT source, line_no, CAST(i AS INTEGER) AS pos, toks[i + 1] AS word,
       count(*) OVER (PARTITION BY toks[i + 1] ORDER BY arrival_ts, source, line_no, i
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_n
FROM t
"""

RUNNING_CONCAT_SQL = """
SELECT source, line_no,
       string_agg(value, '') OVER (PARTITION BY source ORDER BY arrival_ts, line_no
                                   ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS concat
FROM text_lines
"""

SHARD_CONCAT_TOTALS_SQL = """
SELECT source, string_agg(value, '' ORDER BY arrival_ts, line_no) AS concat, count(*) AS n_rows
FROM text_lines GROUP BY source
"""
