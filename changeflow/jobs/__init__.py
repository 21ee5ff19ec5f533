"""Ready-to-run jobs: each takes a SparkSession and an input folder and returns a DataFrame.

The input folder holds one Parquet table per input (``change_log``, ``schema_history``,
``broker_topics``, ``offset_commits``, ``shipment_snapshot``, ``spec_files``).  The jobs
wire those tables to the operators with the settings of the replicated source: MySQL
server ``haul``, database ``freight_core``, DDL topic ``dbhistory.haul``.
"""
