"""Jobs over the billing tables, whose changes are ordered by their places in the source's log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans import source_order
from ..session import new_work_dir
from ..sinks.tables import VersionedTable
from ..sources.tables import read_table

DATABASE = "freight_billing"
INVOICES, RECEIPTS = f"haulfin.{DATABASE}.invoices", f"haulfin.{DATABASE}.receipts"


def replicate_to_cut_job(spark: SparkSession, folder: str) -> DataFrame:
    """Invoices and receipts as of the last point of the source's log that all their topic partitions have reached."""
    log = read_table(spark, folder, "billing_log").where(F.col("topic").isin(INVOICES, RECEIPTS))
    tables = source_order.replicate_to_cut(spark, log, read_table(spark, folder, "billing_history"), [INVOICES, RECEIPTS],
                                           new_work_dir(spark, "replicate_to_cut"))
    place = [F.col("source_file").alias("file"), F.col("source_pos").alias("pos")]
    invoices = tables[INVOICES].select(F.lit("invoices").alias("table_name"), "id", *place, F.lit(None).cast("bigint").alias("invoice_id"),
                                       F.col("total").alias("amount"), "paid")
    receipts = tables[RECEIPTS].select(F.lit("receipts").alias("table_name"), "id", *place, "invoice_id", "amount", F.lit(None).cast("decimal(14,2)").alias("paid"))
    return invoices.unionByName(receipts)


def replicate_across_migrations_job(spark: SparkSession, folder: str) -> DataFrame:
    """The current invoices, from a log during which columns changed their type, name and number."""
    work = new_work_dir(spark, "replicate_across_migrations")
    log = read_table(spark, folder, "billing_log").where(F.col("topic") == INVOICES)
    found = source_order.replicate_across_migrations(log, read_table(spark, folder, "billing_history"), DATABASE, "invoices",
                                                     VersionedTable(spark, f"{work}/invoices"), f"{work}/quarantine")
    return found.drop("source_file", "source_pos", "source_row")
