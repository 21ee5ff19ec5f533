"""Streaming jobs over a change log (Kafka or a folder of Parquet files with the Kafka columns).

Common pattern:

* progress lives in a checkpoint folder, so a stopped query resumes where it left off;
* repeated copies of a log position are dropped by remembering every position, however old
  (keep that state in RocksDB; Kafka gives each position once, so its streams need none of it);
* sinks are append-only file sinks (exactly-once through the checkpoint), keyed state tables
  whose micro-batches each overwrite their own delta folder (O(batch) per write, retries
  harmless, periodic compaction), or ``foreachBatch`` writers that apply a batch to a
  versioned table, which is idempotent.

Each runner drives the query with ``trigger(availableNow=True)``: it processes everything
available, stops, and a later call resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.envelope import changes
from ..operators import ddl, quarantine as qr
from ..operators.topics import in_database, table_of
from ..operators.typing import decode_image
from ..plans import replicate as rp
from ..sinks.state import KeyedStateTable
from ..sinks.tables import VersionedTable
from ..sources.tables import CHANGE_LOG_SCHEMA

POSITION = ["topic", "partition", "offset"]


def file_stream(spark: SparkSession, folder: str, schema: str = CHANGE_LOG_SCHEMA, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of the Parquet files of ``folder`` (optionally only those matching ``file_glob``)."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def kafka_stream(spark: SparkSession, bootstrap_servers: str, pattern: str,
                 starting: str = "earliest") -> DataFrame:
    """A streaming read of Kafka topics (needs the Kafka connector on the classpath)."""
    return (spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribePattern", pattern).option("startingOffsets", starting).load())


def distinct_positions(stream: DataFrame) -> DataFrame:
    """Drop repeated copies of a log position.

    There is no watermark: files may arrive in any order, and records of a backlog are older than those read before.
    """
    return stream.dropDuplicates(POSITION)


def run_available(writer, checkpoint: str) -> None:
    """Process everything available now, then stop."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


# ---------------------------------------------------------------------------
# File sinks
# ---------------------------------------------------------------------------
def after_images(stream: DataFrame, server: str, database: str) -> DataFrame:
    """Readable records of one database with a non-null after-image: topic, partition, offset, op, after_json."""
    ch = changes(distinct_positions(stream.where(in_database(server, database))))
    return ch.where((F.col("kind") == "change") & F.col("after").isNotNull()) \
        .select(*POSITION, "op", F.to_json("after").alias("after_json"))


def stream_to_json(stream: DataFrame, server: str, database: str, out: str, checkpoint: str) -> None:
    run_available(after_images(stream, server, database).writeStream.format("json").outputMode("append")
                  .option("path", out), checkpoint)


def typed_table_stream(stream: DataFrame, topic: str, rules) -> DataFrame:
    """One table's readable records with an integer id, typed by ``rules``."""
    ch = changes(distinct_positions(stream.where(F.col("topic") == topic)))
    after_id = F.schema_of_variant(F.try_variant_get("after", "$.id", "variant"))
    good = ch.where((F.col("kind") == "change") & F.col("after").isNotNull()
                    & after_id.isin("BIGINT", "INT", "SMALLINT", "TINYINT"))
    return decode_image(good.withColumn("id", F.try_variant_get("after", "$.id", "bigint")),
                        [r for r in rules if r.name != "id"], keep=["partition", "offset", "op", "id"])


def stream_to_parquet(stream: DataFrame, topic: str, rules, out: str, checkpoint: str) -> None:
    run_available(typed_table_stream(stream, topic, rules).writeStream.format("parquet").outputMode("append")
                  .option("path", out), checkpoint)


def stream_quarantine(stream: DataFrame, server: str, database: str, not_null: dict[str, list[str]],
                      out: str, checkpoint: str) -> None:
    ch = qr.with_reason(changes(distinct_positions(stream.where(in_database(server, database)))), not_null)
    bad = ch.where(F.col("reason").isNotNull()).select(
        *POSITION, "reason", F.col("value").cast("string").alias("value_text"))
    run_available(bad.writeStream.format("parquet").outputMode("append").option("path", out), checkpoint)


# ---------------------------------------------------------------------------
# State tables maintained with foreachBatch
# ---------------------------------------------------------------------------
def stream_high_water_marks(stream: DataFrame, store: KeyedStateTable, checkpoint: str) -> None:
    """Maintain (topic, partition, next_offset, n_records); positions never move backwards."""
    agg = distinct_positions(stream).groupBy("topic", "partition").agg(
        (F.max("offset") + 1).alias("next_offset"), F.count(F.lit(1)).alias("n_records"))
    run_available(agg.writeStream.outputMode("update").foreachBatch(store.write_batch), checkpoint)


def stream_current_state(stream: DataFrame, server: str, database: str, store: KeyedStateTable, checkpoint: str) -> None:
    """Maintain, per (table_name, id), the latest change (deletes kept as markers) and its change count.

    The streaming aggregation keeps the per-key state in Spark's state store and emits only the
    keys a micro-batch touched; an older offset arriving later never wins because the state
    keeps the maximum by offset.
    """
    ch = changes(distinct_positions(stream.where(in_database(server, database))))
    keyed = ch.where((F.col("kind") == "change") & F.col("id").isNotNull())
    agg = keyed.groupBy(table_of("topic").alias("table_name"), "id").agg(
        F.max(F.struct("offset", "partition", "op", "source_ms")).alias("w"), F.count(F.lit(1)).alias("n_changes"))
    run_available(agg.writeStream.outputMode("update").foreachBatch(store.write_batch), checkpoint)


def current_state_view(state: DataFrame) -> DataFrame:
    """Rows of the maintained state whose latest change is not a delete."""
    live = state.where(F.coalesce(F.col("w.op"), F.lit("")) != "d")
    return live.select("table_name", "id", F.col("w.partition").alias("partition"), F.col("w.offset").alias("offset"),
                       F.coalesce(F.col("w.op"), F.lit("c")).alias("op"), F.col("w.source_ms").alias("source_ms"),
                       "n_changes")


def stream_change_counts_hourly(stream: DataFrame, server: str, database: str, store: KeyedStateTable,
                                checkpoint: str) -> None:
    """Hourly counts per table by commit time; windows stay open, so late records still count.

    The window state is one row per (table, hour), so it stays small without a watermark.
    """
    ch = changes(distinct_positions(stream.where(in_database(server, database))))
    good = ch.where((F.col("kind") == "change") & F.col("source_ms").isNotNull())
    agg = good.groupBy(table_of("topic").alias("table_name"),
                       F.window(F.timestamp_millis("source_ms"), "1 hour").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("op") == "d", 1)).alias("n_deletes"))
    run_available(agg.writeStream.outputMode("update").foreachBatch(store.write_batch), checkpoint)


def stream_schema_catalog(history_stream: DataFrame, store: VersionedTable, checkpoint: str) -> None:
    """Keep the column catalog current: a newer CREATE TABLE replaces a table's columns whole."""

    def write(batch: DataFrame, _batch_id: int) -> None:
        created = ddl.create_table_events(ddl.extract_ddl(batch))
        cols = ddl.column_catalog(ddl.latest_create_events(created))
        current = store.read()
        both = cols if current is None else current.unionByName(cols)
        latest = both.groupBy("db", "table_name").agg(F.max(F.struct("offset", "stmt_pos")).alias("m"))
        keep = both.join(latest.select("db", "table_name", F.col("m.offset").alias("offset"),
                                       F.col("m.stmt_pos").alias("stmt_pos")),
                         ["db", "table_name", "offset", "stmt_pos"], "left_semi")
        store.commit(rp.materialize(keep.dropDuplicates(["db", "table_name", "ordinal"])))

    run_available(history_stream.writeStream.foreachBatch(write), checkpoint)


def newer_changes(records: DataFrame, applied: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """One table's records without changes older than what was applied to their row, and the newest offset per row.

    ``applied`` holds (id, offset).  A change at exactly that offset stays, so a retried batch is applied again whole.
    """
    keyed = changes(records).where((F.col("kind") == "change") & F.col("id").isNotNull()).select("id", "partition", "offset")
    newest = keyed.groupBy("id").agg(F.max("offset").alias("offset"))
    if applied is None:
        return records, newest
    stale = (keyed.join(applied.withColumnRenamed("offset", "_applied"), "id").where("offset < _applied")
             .select("partition", "offset").distinct())
    return records.join(stale, ["partition", "offset"], "left_anti").select(records.columns), newest


def replicate_stream(stream: DataFrame, server: str, database: str, declared: dict[str, list],
                     tables_root: str, initial: dict[str, DataFrame], checkpoint: str,
                     quarantine_root: str | None = None) -> None:
    """Keep every table's current state up to date from the change stream.

    The highest offset applied to each row is kept beside the tables, deletes included, so a change that arrives
    after a newer one of the same row changes nothing.

    Each micro-batch is applied per table with the batch replication plan; a retried
    micro-batch re-applies the same changes, which leaves the table unchanged.  Bad records
    go to ``quarantine_root/batch_id=<n>/table=<t>``, overwritten if the batch is retried.
    """
    deduped = distinct_positions(stream.where(in_database(server, database)))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = rp.materialize(batch)
        for row in batch.select("topic").distinct().collect():
            topic = row["topic"]
            table = topic.split(".")[2]
            store = VersionedTable(batch.sparkSession, f"{tables_root}/{table}")
            target = store.read() if store.exists() else initial.get(table)
            applied = KeyedStateTable(batch.sparkSession, f"{tables_root}/_applied/{table}", ["id"])
            records, newest = newer_changes(batch.where(F.col("topic") == topic), applied.read())
            quarantine = f"{quarantine_root}/batch_id={batch_id}/table={table}" if quarantine_root else None
            rp.replicate_table(batch.sparkSession, records, declared.get(table, []),
                               target, store, ["id"], quarantine_store=quarantine, quarantine_mode="overwrite")
            applied.write_batch(newest, batch_id)

    run_available(deduped.writeStream.foreachBatch(write), checkpoint)
