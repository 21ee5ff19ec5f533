"""Jobs over the change log and the offset ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.payload import decode_payload
from ..functions.temporal import days_to_date, millis_to_datetime, parse_date_text, parse_datetime_text
from ..functions.envelope import changes, member, INTEGER_TYPES
from ..operators import changes as ch
from ..operators import offsets, topics
from ..sources.tables import read_table
from .config import DATABASE, SERVER, topic_of


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "change_log")


def _domain(spark: SparkSession, folder: str) -> DataFrame:
    return topics.scan_changelog(_log(spark, folder), SERVER, DATABASE)


def decode_payload_job(spark: SparkSession, folder: str) -> DataFrame:
    """Key and value bytes of every log row as UTF-8 text."""
    return _log(spark, folder).select("topic", "partition", "offset", decode_payload("key").alias("key_text"),
                                      decode_payload("value").alias("value_text"))


def scan_changelog_job(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the source database's topics, unchanged."""
    return _domain(spark, folder)


def select_topic_job(spark: SparkSession, folder: str) -> DataFrame:
    """The trucks table's records: offset, partition, topic, value."""
    return topics.select_topic(_log(spark, folder), topic_of("trucks"))


def route_topics_job(spark: SparkSession, folder: str) -> DataFrame:
    """Source database, table, template and target names for every record."""
    return topics.route_topics(_log(spark, folder), "etl_shadow")


def discover_topics_job(spark: SparkSession, folder: str) -> DataFrame:
    """Broker topics that belong to the source database."""
    return topics.discover_topics(read_table(spark, folder, "broker_topics"), SERVER, DATABASE)


def active_topics_job(spark: SparkSession, folder: str) -> DataFrame:
    """Topics with at least one record."""
    return topics.active_topics(_log(spark, folder))


def high_water_marks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Highest offset and next position per topic partition."""
    return offsets.high_water_marks(_log(spark, folder))


def resolve_start_offsets_job(spark: SparkSession, folder: str) -> DataFrame:
    """Start offset per discovered or saved topic partition."""
    return offsets.resolve_start_offsets(read_table(spark, folder, "broker_topics"),
                                         read_table(spark, folder, "offset_commits"), SERVER, DATABASE)


def domain_marks(log: DataFrame) -> DataFrame:
    """Next position (highest offset + 1) per topic partition of the source database."""
    return topics.scan_changelog(log, SERVER, DATABASE).groupBy("topic", "partition") \
        .agg((F.max("offset") + 1).alias("next_offset"))


def commit_offsets_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger after processing every record in the log."""
    return offsets.commit_offsets(read_table(spark, folder, "offset_commits"), domain_marks(_log(spark, folder)))


def resume_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    """Source-database records at or after their partition's saved position."""
    starts = offsets.start_offsets(read_table(spark, folder, "offset_commits"))
    return offsets.resume_scan(_domain(spark, folder), starts)


def scan_offset_range_job(spark: SparkSession, folder: str) -> DataFrame:
    """Bids records in [min + 100, min + 600) of each partition."""
    log = _log(spark, folder)
    ranges = offsets.offset_range_bounds(log, topic_of("bids"), 100, 500)
    return offsets.scan_offset_range(log, ranges)


def consumer_lag_job(spark: SparkSession, folder: str) -> DataFrame:
    """Pending records per topic partition of the source database."""
    return offsets.consumer_lag(_domain(spark, folder), read_table(spark, folder, "offset_commits"))


def offset_gaps_job(spark: SparkSession, folder: str) -> DataFrame:
    """Holes in every topic partition's offsets."""
    return offsets.offset_gaps(_log(spark, folder))


def unwrap_envelope_job(spark: SparkSession, folder: str) -> DataFrame:
    return ch.unwrap_envelope(_domain(spark, folder))


def extract_after_job(spark: SparkSession, folder: str) -> DataFrame:
    return ch.extract_after(_domain(spark, folder))


def filter_by_op_job(spark: SparkSession, folder: str) -> DataFrame:
    """Insert records only."""
    return ch.filter_by_op(_domain(spark, folder), ["c"])


def latest_per_key_job(spark: SparkSession, folder: str) -> DataFrame:
    return ch.latest_per_key(ch.keyed_changes(_domain(spark, folder)))


def current_state_by_topic_job(spark: SparkSession, folder: str) -> DataFrame:
    return ch.current_state_by_topic(ch.keyed_changes(_domain(spark, folder)))


def delete_recreate_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    return ch.delete_recreate_keys(ch.keyed_changes(_domain(spark, folder)))


def redelivered_records_job(spark: SparkSession, folder: str) -> DataFrame:
    return ch.redelivered_records(ch.keyed_changes(_domain(spark, folder)))


def landing_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    return ch.landing_duplicates(_log(spark, folder))


def change_counts_by_topic_op_job(spark: SparkSession, folder: str) -> DataFrame:
    return ch.change_counts_by_topic_op(_domain(spark, folder))


def replication_lag_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    return ch.replication_lag_stats(_domain(spark, folder))


def approx_lag_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    return ch.approx_lag_quantiles(_domain(spark, folder))


def late_arrivals_job(spark: SparkSession, folder: str) -> DataFrame:
    return ch.late_arrivals(_domain(spark, folder))


def approx_distinct_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    return ch.approx_distinct_keys(_domain(spark, folder))


def hot_keys_top_k_job(spark: SparkSession, folder: str) -> DataFrame:
    return ch.hot_keys_top_k(ch.keyed_changes(_domain(spark, folder)), 10)


def split_words_job(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of the shipments ``notes`` text."""
    notes = ch.image_member_values(_log(spark, folder), topic_of("shipments"), "notes")
    return ch.split_words(notes.select(F.try_variant_get("v", "$", "string").alias("text")))


def _integer_member(spark: SparkSession, folder: str, table: str, name: str) -> DataFrame:
    vals = ch.image_member_values(_log(spark, folder), topic_of(table), name)
    return vals.where(F.schema_of_variant("v").isin(*INTEGER_TYPES)) \
        .select("partition", "offset", F.try_variant_get("v", "$", "bigint").alias("n"))


def millis_to_datetime_job(spark: SparkSession, folder: str) -> DataFrame:
    """dispatch_state.last_tick_on epoch milliseconds as zone-free timestamps."""
    vals = _integer_member(spark, folder, "dispatch_state", "last_tick_on")
    return vals.select("partition", "offset", F.col("n").alias("millis"), millis_to_datetime("n").alias("value"))


def days_to_date_job(spark: SparkSession, folder: str) -> DataFrame:
    """payouts.paid_on epoch days as dates."""
    vals = _integer_member(spark, folder, "payouts", "paid_on")
    return vals.select("partition", "offset", F.col("n").alias("days"), days_to_date("n").alias("value"))


def parse_temporal_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct text sent for shipments.created_on (datetime) and pickup_date (date), decoded."""
    log = _log(spark, folder).where(F.col("topic") == topic_of("shipments"))
    c = changes(log).where((F.col("kind") == "change") & F.col("after").isNotNull())
    vals = c.select(F.explode(F.array(
        F.struct(F.lit("created_on").alias("column_name"), member("after", "created_on").alias("v")),
        F.struct(F.lit("pickup_date").alias("column_name"), member("after", "pickup_date").alias("v")))).alias("x"))
    texts = vals.where(F.schema_of_variant("x.v") == "STRING") \
        .select("x.column_name", F.try_variant_get("x.v", "$", "string").alias("text")).distinct()
    is_dt = F.col("column_name") == "created_on"
    return texts.select("column_name", "text",
                        F.when(is_dt, parse_datetime_text("text")).alias("as_timestamp"),
                        F.when(~is_dt, parse_date_text("text")).alias("as_date"))


def current_state_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per source table: keys seen, live, deleted and re-created, and the latest commit time."""
    return ch.current_state_summary(ch.keyed_changes(_domain(spark, folder)))
