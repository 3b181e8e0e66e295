"""Jobs that follow users: visits, the way to checkout, profile periods and
one record per user; and an audit of the stored event table.

Expected-result SQL stands beside the jobs.  Running values per user go
through ``operators.scan``, so a user with a third of all rows is spread over
many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.paths import steps_from
from eventide.operators.scan import plan_blocks, rows_per_block, running
from eventide.session import scratch_path
from eventide.sources.files import table_stream
from eventide.sources.tables import read_table
from eventide.streaming import visitors

SESSION_GAP_MS = 30 * 60 * 1000
MINUTE_MS = 60_000


def page_name() -> Column:
    """A page up to its first slash or question mark, in lower case and trimmed."""
    return F.lower(F.trim(F.regexp_extract("page", r"^[^/?]*", 0), F.lit(" \t")))


def user_sessions(spark: SparkSession, data_dir: str, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Visits of each user, cut where more than ``gap_ms`` pass between two events."""
    src = read_table(spark, data_dir, "page_events", ["event_id", "ts", "user_id", "page", "seq"])
    timed = src.filter(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    once = timed.groupBy("event_id").agg(F.min_by(F.struct("user_id", "ts", "page", "seq"), "seq").alias("e")).select("e.*")
    # Copies of an event are few, so blocks fit the rows before these are removed.
    plan = plan_blocks(timed, F.col("ts"), rows_per_block(timed), keys=["user_id"])
    follow = running(once, ["user_id"], ["ts", "seq"], F.col("ts"), {"before": ("prev", "ts")}, plan=plan)
    new = (F.col("before").isNull() | (F.col("ts") - F.col("before") > gap_ms)).cast("long")
    numbered = running(follow.withColumn("new", new), ["user_id"], ["ts", "seq"], F.col("ts"), {"visit": ("sum", "new")}, plan=plan)
    order = F.struct("ts", "seq")
    return (
        numbered.groupBy("user_id", "visit")
        .agg(
            F.min("ts").alias("session_start"),
            F.max("ts").alias("session_end"),
            F.count("*").alias("n_events"),
            F.count_distinct("page").alias("n_pages"),
            F.min_by("page", order).alias("entry_page"),
            F.max_by("page", order).alias("exit_page"),
        )
        .drop("visit")
    )


USER_SESSIONS_SQL = """
WITH once AS (
  SELECT * FROM page_events WHERE user_id IS NOT NULL AND ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY seq) = 1
), cut AS (
  SELECT *, CASE WHEN ts - lag(ts) OVER u <= 1800000 THEN 0 ELSE 1 END AS new
  FROM once WINDOW u AS (PARTITION BY user_id ORDER BY ts, seq)
), visits AS (
  SELECT *, sum(new) OVER (PARTITION BY user_id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS visit FROM cut
)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS n_events,
       count(DISTINCT page) AS n_pages, (list(page ORDER BY ts, seq))[1] AS entry_page,
       (list(page ORDER BY ts, seq))[-1] AS exit_page
FROM visits GROUP BY user_id, visit
"""


def _latest(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Per key, the columns of its last arrival."""
    kept = df.filter(F.col(key).isNotNull())
    return kept.groupBy(key).agg(F.max_by(F.struct(*columns), "seq").alias("r")).select(key, "r.*")


def checkout_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users of each region who saw a product, then the cart, then checkout."""
    src = read_table(spark, data_dir, "page_events", ["ts", "user_id", "page"])
    rows = src.filter(F.col("user_id").isNotNull() & F.col("ts").isNotNull()).select("user_id", "ts", page_name().alias("name"))
    rows = rows.filter(F.col("name").isin("product", "cart", "checkout"))
    ends = rows.groupBy("user_id").agg(
        F.min(F.when(F.col("name") == "product", F.col("ts"))).alias("product"),
        F.max(F.when(F.col("name") == "checkout", F.col("ts"))).alias("checkout"),
    )
    ends = ends.filter(F.col("product").isNotNull())
    # The first cart after the first product; a checkout after it is the third step.
    carts = rows.filter(F.col("name") == "cart").select("user_id", "ts").distinct().join(ends, "user_id")
    carts = carts.filter(F.col("ts") > F.col("product")).groupBy("user_id").agg(F.min("ts").alias("cart"))
    regions = _latest(read_table(spark, data_dir, "profile_updates", ["seq", "user_id", "region"]), "user_id", ["region"])
    reached = ends.join(carts, "user_id", "left").join(regions, "user_id", "left")
    last = F.when(F.col("cart").isNull(), 1).when(F.col("checkout") > F.col("cart"), 3).otherwise(2)
    steps = reached.select("region", F.explode(F.sequence(F.lit(1), last)).alias("step"))
    return steps.groupBy("region", "step").agg(F.count("*").alias("n_users"))


CHECKOUT_FUNNEL_SQL = r"""
WITH r AS (
  SELECT user_id, ts, lower(trim(regexp_extract(page, '^[^/?]*'), chr(9) || ' ')) AS name
  FROM page_events WHERE user_id IS NOT NULL AND ts IS NOT NULL AND page IS NOT NULL
), s1 AS (SELECT user_id, min(ts) AS t FROM r WHERE name = 'product' GROUP BY user_id),
s2 AS (SELECT user_id, min(r.ts) AS t FROM r JOIN s1 USING (user_id) WHERE name = 'cart' AND r.ts > s1.t GROUP BY user_id),
s3 AS (SELECT user_id, min(r.ts) AS t FROM r JOIN s2 USING (user_id) WHERE name = 'checkout' AND r.ts > s2.t GROUP BY user_id),
steps AS (SELECT user_id, 1 AS step FROM s1 UNION ALL SELECT user_id, 2 FROM s2 UNION ALL SELECT user_id, 3 FROM s3),
p AS (SELECT user_id, region FROM profile_updates QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY seq DESC) = 1)
SELECT region, step, count(*) AS n_users FROM steps LEFT JOIN p USING (user_id) GROUP BY region, step
"""


def profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods in which each user's name and region stayed the same."""
    src = read_table(spark, data_dir, "profile_updates", ["seq", "ingest_ts", "user_id", "name", "region"])
    known = src.filter(F.col("user_id").isNotNull())
    moments = known.groupBy("user_id", "ingest_ts").agg(F.max_by(F.struct("name", "region"), "seq").alias("now"))
    moments = moments.withColumn("at", F.unix_micros("ingest_ts"))
    follow = running(moments, ["user_id"], ["at"], F.col("at"), {"before": ("prev", "now")})
    starts = follow.filter(F.col("before").isNull() | ~F.col("before").eqNullSafe(F.col("now"))).withColumn("back", -F.col("at"))
    periods = running(starts, ["user_id"], ["back"], F.col("back"), {"valid_to": ("prev", "ingest_ts")})
    return periods.select("user_id", F.col("ingest_ts").alias("valid_from"), "valid_to", "now.name", "now.region")


PROFILE_HISTORY_SQL = """
WITH m AS (
  SELECT * FROM profile_updates WHERE user_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id, ingest_ts ORDER BY seq DESC) = 1
), c AS (
  SELECT * FROM m WINDOW u AS (PARTITION BY user_id ORDER BY ingest_ts)
  QUALIFY row_number() OVER u = 1
      OR name IS DISTINCT FROM lag(name) OVER u OR region IS DISTINCT FROM lag(region) OVER u
)
SELECT user_id, ingest_ts AS valid_from, lead(ingest_ts) OVER (PARTITION BY user_id ORDER BY ingest_ts) AS valid_to,
       name, region FROM c
"""

AUDITED = ["ts", "user_id", "page", "duration"]


def event_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the stored event table differs from the latest page events."""
    sent = _latest(read_table(spark, data_dir, "page_events", ["event_id", *AUDITED, "seq"]), "event_id", AUDITED)
    stored = read_table(spark, data_dir, "stored_events", ["event_id", *AUDITED])
    both = sent.select("event_id", F.struct(*AUDITED).alias("sent")).join(
        stored.select("event_id", F.struct(*AUDITED).alias("stored")), "event_id", "full"
    )
    unequal = F.array_compact(F.array(*(F.when(~F.col(f"sent.{c}").eqNullSafe(F.col(f"stored.{c}")), F.lit(c)) for c in AUDITED)))
    status = (
        F.when(F.col("stored").isNull(), "missing")
        .when(F.col("sent").isNull(), "stored_only")
        .when(F.size(unequal) == 0, "equal")
        .otherwise("different")
    )
    none = F.array().cast("array<string>")
    return both.select("event_id", status.alias("status"), F.when(status == "different", unequal).otherwise(none).alias("differing"))


EVENT_TABLE_AUDIT_SQL = """
WITH e AS (SELECT * FROM page_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY seq DESC) = 1),
j AS (
  SELECT coalesce(e.event_id, s.event_id) AS event_id, e.event_id AS sent, s.event_id AS stored,
    list_filter([CASE WHEN e.ts IS DISTINCT FROM s.ts THEN 'ts' END, CASE WHEN e.user_id IS DISTINCT FROM s.user_id THEN 'user_id' END,
      CASE WHEN e.page IS DISTINCT FROM s.page THEN 'page' END, CASE WHEN e.duration IS DISTINCT FROM s.duration THEN 'duration' END],
      lambda x: x IS NOT NULL) AS d
  FROM e FULL JOIN stored_events s ON e.event_id = s.event_id
)
SELECT event_id, CASE WHEN stored IS NULL THEN 'missing' WHEN sent IS NULL THEN 'stored_only' WHEN len(d) = 0 THEN 'equal'
    ELSE 'different' END AS status,
  CASE WHEN stored IS NULL OR sent IS NULL THEN CAST([] AS VARCHAR[]) ELSE d END AS differing
FROM j
"""


def user_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per user from events, profile changes and reported counts."""
    events = read_table(spark, data_dir, "page_events", ["event_id", "user_id", "page", "ingest_ts", "seq"])
    # Grouped by event first, so a user's distinct events are counted in many tasks.
    per_event = events.filter(F.col("user_id").isNotNull()).groupBy("user_id", "event_id").agg(
        F.min("ingest_ts").alias("first"), F.max("ingest_ts").alias("last"), F.max(F.struct("seq", "page")).alias("newest")
    )
    seen = per_event.groupBy("user_id").agg(
        F.count("*").alias("n_events"),
        F.min("first").alias("first_seen"),
        F.max("last").alias("last_seen"),
        F.max("newest")["page"].alias("last_page"),
    )
    profile = _latest(read_table(spark, data_dir, "profile_updates", ["seq", "user_id", "name", "region"]), "user_id", ["name", "region"])
    tallies = read_table(spark, data_dir, "user_tallies", ["seq", "id", "address", "cnt"]).filter(F.col("id").isNotNull())
    counted = tallies.groupBy(F.col("id").alias("user_id")).agg(
        F.max(F.struct("seq", "address"))["address"].alias("address"), F.sum("cnt").alias("total_cnt")
    )
    return seen.join(profile, "user_id", "full").join(counted, "user_id", "full").select(
        "user_id", F.coalesce("n_events", F.lit(0)).alias("n_events"), "first_seen", "last_seen", "last_page", "name", "region", "address", "total_cnt"
    )


USER_OVERVIEW_SQL = """
WITH e AS (
  SELECT user_id, count(DISTINCT event_id) AS n_events, min(ingest_ts) AS first_seen, max(ingest_ts) AS last_seen
  FROM page_events WHERE user_id IS NOT NULL GROUP BY user_id
), l AS (SELECT user_id, page FROM page_events QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY seq DESC) = 1),
p AS (SELECT user_id, name, region FROM profile_updates QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY seq DESC) = 1),
a AS (SELECT id, address FROM user_tallies QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1),
c AS (SELECT id, CAST(sum(cnt) AS BIGINT) AS total_cnt FROM user_tallies GROUP BY id),
u AS (SELECT user_id FROM e UNION SELECT user_id FROM p UNION SELECT id FROM a)
SELECT u.user_id, coalesce(n_events, 0) AS n_events, first_seen, last_seen, l.page AS last_page, name, region, address, total_cnt
FROM u LEFT JOIN e USING (user_id) LEFT JOIN l USING (user_id) LEFT JOIN p USING (user_id)
LEFT JOIN a ON a.id = u.user_id LEFT JOIN c ON c.id = u.user_id WHERE u.user_id IS NOT NULL
"""


def events_once(spark: SparkSession, data_dir: str, needed: list[str]) -> DataFrame:
    """Page events with all ``needed`` fields; of redelivered ones the first arrival."""
    src = read_table(spark, data_dir, "page_events", ["event_id", "ts", "user_id", "page", "seq"]).dropna(subset=needed)
    return src.groupBy("event_id").agg(F.min_by(F.struct("user_id", "ts", "page", "seq"), "seq").alias("e")).select("e.*")


def page_click_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Steps from the home page to each page along the moves that users made;
    null for pages that no chain of moves leads to."""
    once = events_once(spark, data_dir, ["user_id", "ts", "page"]).checkpoint()
    moves = running(once, ["user_id"], ["ts", "seq"], F.col("ts"), {"before": ("prev", "page")})
    home = spark.range(1).select(F.lit("home").alias("node"))
    steps = steps_from(moves.select(F.col("before").alias("source"), F.col("page").alias("target")), home)
    return once.select("page").distinct().join(steps.withColumnRenamed("node", "page"), "page", "left").select("page", "depth")


def search_success(spark: SparkSession, data_dir: str, within_ms: int = SESSION_GAP_MS) -> DataFrame:
    """For each search term, how often and by how many users it was searched for,
    and how often the next page was a product within 30 minutes."""
    page = F.lower(F.regexp_replace("page", r"^[ \t]+|[ \t]+\z", ""))
    once = events_once(spark, data_dir, ["user_id", "ts"]).withColumn("page", page)
    # Seen from the last event, the event before is the next one.
    back = once.withColumns({"t": -F.col("ts"), "s": -F.col("seq")})
    follow = running(back, ["user_id"], ["t", "s"], F.col("t"), {"next": ("prev", F.struct("ts", "page"))})
    rest = F.substring_index(F.substring_index(F.expr("substring(page, 10)"), "&", 1), "?", 1)
    term = F.regexp_replace(F.translate(rest, "+", " "), r"^[ \t]+|[ \t]+\z", "")
    led_on = (F.col("next.ts") - F.col("ts") <= within_ms) & F.col("next.page").startswith("product/")
    searches = follow.filter(F.col("page").startswith("search?q="))
    return searches.groupBy(term.alias("term")).agg(
        F.count("*").alias("n_searches"), F.count_distinct("user_id").alias("n_users"), F.count_if(led_on).alias("n_successful")
    )


SEARCH_SUCCESS_SQL = r"""
WITH once AS (
    SELECT user_id, ts, seq, lower(trim(page, ' ' || chr(9))) AS page FROM page_events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY seq) = 1
), follow AS (
    SELECT *, lead(ts) OVER w AS next_ts, lead(page) OVER w AS next_page FROM once WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq)
)
SELECT trim(replace(regexp_extract(page, '^search\?q=([^&?]*)', 1), '+', ' '), ' ' || chr(9)) AS term,
    count(*) AS n_searches, count(DISTINCT user_id) AS n_users,
    count(*) FILTER (next_ts - ts <= 1800000 AND next_page LIKE 'product/%') AS n_successful
FROM follow WHERE page LIKE 'search?q=%' GROUP BY ALL
"""


def attribute_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each profile attribute and value, how many users have it, how many of
    them visited pages, and how many events they caused."""
    profiles = read_table(spark, data_dir, "profile_records", ["uid", "info"]).filter(F.col("uid").isNotNull())
    entries = profiles.select("uid", F.explode("info").alias("attribute", "value")).filter(F.col("value").isNotNull())
    held = entries.select("uid", F.lower("attribute").alias("attribute"), F.lower("value").alias("value")).distinct()
    events = read_table(spark, data_dir, "page_events", ["event_id", "user_id"]).filter(F.col("user_id").isNotNull())
    # An event id may occur under two users and counts once for an attribute value that both have.
    shared = events.distinct().groupBy("event_id").agg(F.collect_list("user_id").alias("users"))
    single = shared.filter(F.size("users") == 1).groupBy(F.col("users")[0].alias("uid")).agg(F.count("*").alias("n"))
    both = shared.filter(F.size("users") > 1).select("event_id", F.explode("users").alias("uid"))
    active = events.select(F.col("user_id").alias("uid")).distinct().withColumn("active", F.lit(1))
    per_value = held.join(active, "uid", "left").join(single, "uid", "left").groupBy("attribute", "value").agg(
        F.count("*").alias("n_users"), F.count("active").alias("n_active"), F.coalesce(F.sum("n"), F.lit(0)).alias("n_single")
    )
    several = held.join(both, "uid").groupBy("attribute", "value").agg(F.count_distinct("event_id").alias("n_shared"))
    counted = per_value.join(several, ["attribute", "value"], "left")
    n_events = F.col("n_single") + F.coalesce("n_shared", F.lit(0))
    return counted.select("attribute", "value", "n_users", "n_active", n_events.alias("n_events"))


ATTRIBUTE_AUDIENCE_SQL = """
WITH entries AS (
    SELECT uid, unnest(map_entries(info)) AS e FROM profile_records WHERE uid IS NOT NULL
), held AS (
    SELECT DISTINCT uid, lower(e.key) AS attribute, lower(e.value) AS value FROM entries WHERE e.value IS NOT NULL
)
SELECT attribute, value, count(DISTINCT uid) AS n_users, count(DISTINCT user_id) AS n_active, count(DISTINCT event_id) AS n_events
FROM held LEFT JOIN page_events ON user_id = uid GROUP BY ALL
"""


def active_users_now(spark: SparkSession, data_dir: str, size_ms: int = 5 * MINUTE_MS, slide_ms: int = MINUTE_MS) -> DataFrame:
    """Every minute, the distinct users of the last five minutes, from the stream of page events."""
    root = scratch_path(spark, "active-users")
    seen = table_stream(spark, data_dir, "page_events").select("user_id", "ts")
    visitors.start_distinct_counts(seen, root, "user_id", "ts", size_ms, slide_ms, trigger={"availableNow": True}).awaitTermination()
    return visitors.read_distinct_counts(spark, root, size_ms, "n_users")


ACTIVE_USERS_NOW_SQL = """
SELECT window_start, window_start + 300000 AS window_end, count(DISTINCT user_id) AS n_users
FROM (SELECT user_id, ts - (ts % 60000 + 60000) % 60000 - k * 60000 AS window_start
      FROM page_events CROSS JOIN range(5) r(k) WHERE ts IS NOT NULL AND user_id IS NOT NULL)
GROUP BY window_start
"""


def cart_moments(events: DataFrame) -> DataFrame:
    """When users opened the cart or checked out: ``user_id, ts, done``."""
    named = events.select("user_id", "ts", page_name().alias("name")).filter(F.col("name").isin("cart", "checkout"))
    return named.select("user_id", "ts", (F.col("name") == "checkout").alias("done"))


def abandoned_carts(spark: SparkSession, data_dir: str, within_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Carts that their user neither opened again nor took to checkout within 30
    minutes, from the stream of page events."""
    root = scratch_path(spark, "abandoned-carts")
    moments = cart_moments(table_stream(spark, data_dir, "page_events"))
    visitors.start_unfinished(moments, root, "user_id", "ts", F.col("done"), within_ms, trigger={"availableNow": True}).awaitTermination()
    return visitors.read_unfinished(spark, root, "user_id", within_ms, "cart_ts", ended=True)


ABANDONED_CARTS_SQL = r"""
WITH r AS (
  SELECT DISTINCT user_id, ts, lower(trim(regexp_extract(page, '^[^/?]*'), chr(9) || ' ')) AS name
  FROM page_events WHERE user_id IS NOT NULL AND ts IS NOT NULL
)
SELECT user_id, ts AS cart_ts FROM r c
WHERE name = 'cart' AND NOT EXISTS (
  SELECT 1 FROM r x WHERE x.user_id = c.user_id AND x.ts BETWEEN c.ts AND c.ts + 1800000
  AND (x.name = 'checkout' OR x.name = 'cart' AND x.ts > c.ts))
"""
