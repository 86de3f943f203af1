"""The library's building blocks applied to the full tables.

Each function runs one operator over the tables of ``base_dir`` with the
parameters of the sample snapshot, so every operator can be run, timed and
compared on its own.  The complete jobs in the sibling modules compose them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import date_key as birthday_key
from ..functions.dates import days_since as days_to
from ..functions.dates import epoch_to_time as format_epoch
from ..functions.dates import shift_date as shift_text_date
from ..functions.text import integer_text
from ..operators import activity as act
from ..operators import aggregates as agg
from ..operators import catalog as cat
from ..operators.profile import PROFILE_COLUMNS
from ..session import fresh_path
from ..sources.specs import SpecReader, load_spec
from ..sources.stores import export_documents
from ..sources.tables import TableDirectory
from ..sources.tables import scan_events_since as events_since
from ..sources.tables import scan_fields as select_fields
from .feed_jobs import SAMPLE_SINCE
from .models import JOB
from .tag_jobs import SNAPSHOT_AS_OF, label_and_save


def _t(spark: SparkSession, base_dir: str) -> TableDirectory:
    return TableDirectory(spark, base_dir)


def tags_at_level(spark: SparkSession, base_dir: str, level: int = 5) -> DataFrame:
    """Catalog rows of one level (attribute tags by default)."""
    return cat.tags_at_level(_t(spark, base_dir).table("tag_catalog"), level)


def tag_with_children(spark: SparkSession, base_dir: str, tag_id: int = 321) -> DataFrame:
    """A tag and its direct children (occupation by default)."""
    return cat.tag_with_children(_t(spark, base_dir).table("tag_catalog"), tag_id)


def first_tag_rule(spark: SparkSession, base_dir: str, tag_id: int = 321,
                   level: int = 4) -> DataFrame:
    """The rule of a tag's first row at the spec level, ordered by level and id."""
    tags = cat.tag_with_children(_t(spark, base_dir).table("tag_catalog"), tag_id)
    return cat.first_tag_rule(tags, level)


def match_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """The code-to-label table of every tag: one label per (parent, code)."""
    catalog = _t(spark, base_dir).table("tag_catalog")
    return cat.match_rules(catalog.where(F.col("pid").isNotNull()))


def range_rules(spark: SparkSession, base_dir: str, tag_ids=(338, 347)) -> DataFrame:
    """Integer bounds of the range tags' rules, checked first."""
    catalog = _t(spark, base_dir).table("tag_catalog")
    out = None
    for t in tag_ids:
        part = cat.range_rules(cat.children_of(catalog, t), t)
        out = part if out is None else out.unionByName(part)
    return out


def scan_fields(spark: SparkSession, base_dir: str,
                fields=("id", "job", "nickname")) -> DataFrame:
    """Listed fields of the users table as strings; an unknown field is null."""
    return select_fields(_t(spark, base_dir).table("user_detail"), list(fields))


def scan_by_spec(spark: SparkSession, base_dir: str, tag_id: int = 315,
                 as_of=None) -> DataFrame:
    """The rows a tag's spec names: its table, fields and lookback."""
    tables = _t(spark, base_dir)
    spec = load_spec(cat.tag_with_children(tables.table("tag_catalog"), tag_id), tag_id)
    return SpecReader.for_directory(tables).read(spec, as_of)


def scan_events_since(spark: SparkSession, base_dir: str, since: str) -> DataFrame:
    """Browse rows loaded on ``since`` or later."""
    return events_since(_t(spark, base_dir).table("browse_clean"), since)


def normalize_browse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page-browse row of all days in feed shape."""
    return act.normalize_browse(_t(spark, base_dir).table("browse_clean"))


def normalize_click(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every click row of all days in feed shape."""
    return act.normalize_click(_t(spark, base_dir).table("app_click_clean"))


def union_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalised browse and click rows of all days, repeats kept."""
    return normalize_browse(spark, base_dir).unionByName(normalize_click(spark, base_dir))


def latest_per_user(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each member's latest valid finish time in epoch seconds."""
    orders = _t(spark, base_dir).table("member_orders")
    return agg.latest_per_user(orders, "memberid", "finishtime", "latest")


def count_per_user_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order rows per member and exact payment code."""
    orders = _t(spark, base_dir).table("member_orders")
    return agg.count_per_user_value(orders, "memberid", "paymentcode", "n")


def most_frequent_per_user(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each member's most used payment code (ties: lowest code, null last)."""
    counts = count_per_user_value(spark, base_dir)
    return agg.most_frequent_value(counts, "memberid", "paymentcode", "n")


def date_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ``yyyyMMdd`` integer key of every user's birthday."""
    users = _t(spark, base_dir).table("user_detail")
    return users.select("id", "birthday", birthday_key(F.col("birthday")).alias("date_key"))


def epoch_to_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid finish times formatted ``yyyy-MM-dd HH:mm:ss`` (session zone)."""
    orders = _t(spark, base_dir).table("member_orders")
    return orders.select("id", "finishtime",
                         format_epoch(integer_text(F.col("finishtime"))).alias("finish_time"))


def days_since(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Days from each member's latest valid finish time to ``as_of``."""
    latest = latest_per_user(spark, base_dir).where(F.col("latest").isNotNull())
    return latest.select("memberid", days_to(F.col("latest"), as_of).alias("days"))


def shift_date(spark: SparkSession, base_dir: str, days: int = 2) -> DataFrame:
    """Every user's ``modified`` time moved by ``days`` days, time of day kept."""
    users = _t(spark, base_dir).table("user_detail")
    return users.select("id", "modified", shift_text_date(F.col("modified"), days).alias("shifted"))


def save_profile(spark: SparkSession, base_dir: str, out_path: str | None = None,
                 on_unmatched: str = "error") -> DataFrame:
    """Save fresh occupation labels into the profile and return the saved table."""
    out = out_path or fresh_path(spark, "profile")
    label_and_save(spark, base_dir, JOB, on_unmatched=on_unmatched, profile_out=out)
    return spark.read.parquet(out).select("userId", *PROFILE_COLUMNS)


def export_search_docs(spark: SparkSession, base_dir: str, since: str,
                       index_path: str | None = None) -> DataFrame:
    """Export the feed as JSON documents and return the stored documents."""
    tables = _t(spark, base_dir)
    feed = act.activity_feed(tables.table("browse_clean"), tables.table("app_click_clean"), since)
    path = index_path or fresh_path(spark, "user_active_list")
    export_documents(feed, path)
    return spark.read.text(path).where("value != ''")


LEVEL5_TAGS_SQL = "SELECT id, name, rule, level, pid FROM tag_catalog WHERE level = 5"

OCCUPATION_TAG_ROWS_SQL = "SELECT id, name, rule, level, pid FROM tag_catalog WHERE id = 321 OR pid = 321"

OCCUPATION_SPEC_RULE_SQL = """
SELECT rule FROM tag_catalog WHERE (id = 321 OR pid = 321) AND level = 4 ORDER BY level, id LIMIT 1
"""

CODE_LABELS_SQL = """
SELECT pid, rule, arg_max(name, id) AS name, max(id) AS label_id
FROM tag_catalog WHERE pid IS NOT NULL AND rule IS NOT NULL GROUP BY pid, rule
"""

RANGE_BOUNDS_SQL = """
SELECT id, name, CAST(split_part(rule, '-', 1) AS BIGINT) AS start,
       CAST(split_part(rule, '-', 2) AS BIGINT) AS "end"
FROM tag_catalog WHERE pid IN (338, 347)
"""

USER_FIELDS_SQL = "SELECT id, job, CAST(NULL AS VARCHAR) AS nickname FROM user_detail"

GENDER_SPEC_ROWS_SQL = f"""
SELECT id, gender FROM user_detail
WHERE modified IS NULL
   OR (modified >= strftime(DATE '{SNAPSHOT_AS_OF}' - INTERVAL 31 DAY, '%Y-%m-%d')
       AND modified < '{SNAPSHOT_AS_OF}')
"""

BROWSE_SINCE_SQL = f"SELECT * FROM browse_clean WHERE dt >= '{SAMPLE_SINCE}'"

BROWSE_FEED_ROWS_SQL = (
    "SELECT user_id, user_name, phone, device_id, 'page_browse' AS event_ename, "
    "'页面浏览' AS event_cname, platfrom AS platform, exam_name, province, city, act_time, ip, dt, "
    "page_type AS core_attributes, source_type AS additive_attribute, "
    "concat_ws(' ', user_id, user_name, phone, device_id, 'page_browse', '页面浏览', platfrom, "
    "exam_name, province, city, act_time, ip, dt, page_type, source_type) AS text_attribute "
    "FROM browse_clean WHERE event = 'page_browse'")

CLICK_FEED_ROWS_SQL = (
    "SELECT user_id, user_name, phone, device_id, 'app_click' AS event_ename, "
    "'app点击' AS event_cname, platfrom AS platform, exam_name, province, city, act_time, ip, dt, "
    "page_type AS core_attributes, colume_type AS additive_attribute, "
    "concat_ws(' ', user_id, user_name, phone, device_id, 'app_click', 'app点击', platfrom, "
    "exam_name, province, city, act_time, ip, dt, page_type, colume_type) AS text_attribute "
    "FROM app_click_clean")

ALL_FEED_ROWS_SQL = BROWSE_FEED_ROWS_SQL + "\nUNION ALL\n" + CLICK_FEED_ROWS_SQL

LATEST_VALID_FINISH_SQL = """
SELECT memberid, max(CASE WHEN regexp_full_match(finishtime, '[+-]?[0-9]+')
                          THEN TRY_CAST(finishtime AS BIGINT) END) AS latest
FROM member_orders WHERE memberid IS NOT NULL GROUP BY memberid
"""

PAYMENT_CODE_COUNTS_SQL = """
SELECT memberid, paymentcode, count(*) AS n FROM member_orders
WHERE memberid IS NOT NULL GROUP BY memberid, paymentcode
"""

BIRTHDAY_KEYS_SQL = """
SELECT id, birthday, TRY_CAST(replace(birthday, '-', '') AS INTEGER) AS date_key FROM user_detail
"""

SHIFTED_MODIFIED_SQL = """
SELECT id, modified,
       strftime(TRY_STRPTIME(modified, '%Y-%m-%d %H:%M:%S') + INTERVAL 2 DAY, '%Y-%m-%d %H:%M:%S') AS shifted
FROM user_detail
"""
