"""Settings of the replicated source and the warehouse side."""

SERVER = "haul"
DATABASE = "freight_core"
DDL_TOPIC = f"dbhistory.{SERVER}"
TARGET_DATABASE = "etl_shadow"
SHIPMENTS = "shipments"
KEY_COLUMNS = ["id"]


def topic_of(table: str) -> str:
    return f"{SERVER}.{DATABASE}.{table}"
