"""Schemas for shop events and the tables that store them."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

MONEY = "decimal(10,2)"
MONEY_TOTAL = "decimal(20,2)"
TIME = "timestamp_ntz"

# Event types emitted by the shop. Matching is case-sensitive: 'Purchase' is not a purchase.
VIEW = "view"
ADD_TO_CART = "add_to_cart"
REMOVE_FROM_CART = "remove_from_cart"
PURCHASE = "purchase"
WISHLIST = "wishlist"
EVENT_TYPES = (VIEW, ADD_TO_CART, REMOVE_FROM_CART, PURCHASE, WISHLIST)

# Read schema for the feed, in file column order.
FEED_COLUMNS = {
    "user_id": "string",
    "event_type": "string",
    "product_id": "string",
    "product_category": "string",
    "product_price": "double",
    "quantity": "int",
    "timestamp": "string",
    "session_id": "string",
    "device": "string",
    "country": "string",
    "total_amount": "double",
}
EVENT_FIELDS = tuple(FEED_COLUMNS)
FEED_HEADER = ",".join(EVENT_FIELDS)

# Events missing any of these fields are unusable and are dropped.
REQUIRED_FIELDS = ("user_id", "event_type", "product_id", "timestamp")

# Storage schema for the same fields, and the maximum length of each string column in characters.
STORED_COLUMNS = {
    **FEED_COLUMNS,
    "product_price": MONEY,
    "timestamp": TIME,
    "total_amount": MONEY,
}
TEXT_LIMITS = {
    "user_id": 50,
    "event_type": 50,
    "product_id": 100,
    "product_category": 50,
    "device": 20,
    "country": 10,
}

# Purchase schema, in table column order.
PURCHASE_COLUMNS = {
    "user_id": "string",
    "product_id": "string",
    "product_category": "string",
    "product_price": MONEY,
    "quantity": "int",
    "total_amount": MONEY,
    "purchase_timestamp": TIME,
    "device": "string",
    "country": "string",
    "session_id": "string",
}
PURCHASE_FIELDS = tuple(PURCHASE_COLUMNS)

STATS_GROUP_KEYS = ("hour", "event_type", "product_category")

# Lineage columns that trace a row to its source file and line.
FEED_POSITION = {"file_id": "bigint", "line_no": "int"}
FEED_ORIGIN = {"landed_at": TIME, **FEED_POSITION}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a name-to-type mapping to a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and constraints, independent of the storage backend.

    ``id_column`` is a surrogate key generated by the store, starting at ``first_id``. ``key`` is the
    null-safe upsert key. ``stamps`` are audit timestamp columns that default to the load time.
    The store optimizes for filters on ``time_column`` and for lookups on ``key`` or ``lookup_by``.
    """

    name: str
    columns: Mapping[str, str]
    id_column: str | None = None
    key: tuple[str, ...] = ()
    stamps: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    uuids: tuple[str, ...] = ()
    time_column: str | None = None
    lookup_by: tuple[str, ...] = ()
    first_id: int = 1

    @property
    def lookup_columns(self) -> tuple[str, ...]:
        return self.key or self.lookup_by

    @property
    def all_columns(self) -> dict[str, str]:
        """The ID, data and audit timestamp columns, mapped to their types."""
        id_columns = {self.id_column: "bigint"} if self.id_column else {}
        return {**id_columns, **self.columns, **dict.fromkeys(self.stamps, TIME)}

    def with_columns(self, extra_columns: Mapping[str, str]) -> TableSpec:
        """Return a copy of this spec with ``extra_columns`` prepended to its data columns."""
        return replace(self, columns={**extra_columns, **self.columns})

    def as_copy(self) -> TableSpec:
        """Return a spec for a replica whose generated IDs cannot collide with the source table's."""
        return replace(self, first_id=1 << 62)


EVENTS = TableSpec(
    "events",
    STORED_COLUMNS,
    id_column="event_id",
    stamps=("created_at", "processed_at"),
    required=(*REQUIRED_FIELDS, "product_category"),
    max_lengths=TEXT_LIMITS,
    uuids=("session_id",),
    time_column="timestamp",
)

PURCHASES = TableSpec(
    "purchases",
    PURCHASE_COLUMNS,
    id_column="purchase_id",
    stamps=("created_at",),
    required=("user_id", "product_id", "product_category", "purchase_timestamp"),
    max_lengths=TEXT_LIMITS,
    uuids=("session_id",),
    time_column="purchase_timestamp",
)

# Price and amount are stored as strings because relational databases may reject NaN and infinity.
QUARANTINE = TableSpec(
    "quarantine",
    {
        **FEED_COLUMNS,
        "product_price": "string",
        "total_amount": "string",
        "violations": "string",
    },
    stamps=("created_at",),
)

HOURLY_STATS = TableSpec(
    "event_stats_hourly",
    {
        "hour": TIME,
        "event_type": "string",
        "product_category": "string",
        "event_count": "bigint",
        "total_revenue": MONEY_TOTAL,
        "unique_users": "bigint",
        "average_quantity": "double",
    },
    id_column="stats_id",
    key=STATS_GROUP_KEYS,
    stamps=("calculated_at",),
)

# Append-only variant with no upsert key: each batch adds a row for every group it updates.
HOURLY_STATS_LOG = replace(HOURLY_STATS, name="event_stats_log", key=())

USER_SUMMARY = TableSpec(
    "user_activity_summary",
    {
        "user_id": "string",
        "total_events": "bigint",
        "total_purchases": "bigint",
        "total_spent": MONEY_TOTAL,
        "first_event_timestamp": TIME,
        "last_event_timestamp": TIME,
    },
    id_column="user_activity_id",
    key=("user_id",),
    stamps=("updated_at",),
    required=("user_id",),
)

INGEST_AUDIT = TableSpec(
    "data_ingestion_audit",
    {
        "batch_id": "string",
        "file_name": "string",
        "records_processed": "bigint",
        "records_inserted": "bigint",
        "processing_start_time": TIME,
        "processing_end_time": TIME,
        "processing_duration_seconds": "decimal(10,2)",
        "status": "string",
        "error_message": "string",
    },
    id_column="audit_id",
    stamps=("created_at",),
    max_lengths={"status": 20},
)
