"""barkeep: load and maintain a history of monthly price bars on Spark.

The library turns raw price-service responses and landed bar files into a
key-addressed history table (one row per symbol and date label), keeps that
table consistent with delete-then-insert upserts, audits its key, and offers
the analytics a market-data team runs over it. Every step is a DataFrame
transformation or a Spark write; nothing is gathered on the driver beyond
one-row audits and scalar parameters.
"""

from barkeep.schemas import HISTORY_COLUMNS, HISTORY_SCHEMA, LANDING_SCHEMA, PAYLOAD_SCHEMA

__all__ = ["HISTORY_COLUMNS", "HISTORY_SCHEMA", "LANDING_SCHEMA", "PAYLOAD_SCHEMA"]
