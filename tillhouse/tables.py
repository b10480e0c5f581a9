"""Table definitions: schemas, keys and upsert behavior."""

from dataclasses import dataclass, replace


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition.

    Attributes:
        columns: Column names with their Spark SQL types, in order.
        key: The primary key columns.
        replaced: The columns updated when a later record has the same key. All other columns
            retain the values from the first record.
        partitioned_by: The date partition column, whose value never changes for a key. Each
            partition has its own folder.
    """

    name: str
    columns: dict[str, str]
    key: tuple[str, ...] = ()
    replaced: tuple[str, ...] = ()
    partitioned_by: str | None = None

    @property
    def schema(self) -> str:
        return ", ".join(f"{name} {type_}" for name, type_ in self.columns.items())

    @property
    def kept(self) -> tuple[str, ...]:
        """The non-key columns that are immutable after insert."""
        return tuple(
            name for name in self.columns if name not in self.key + self.replaced
        )

    def extended(
        self, columns: dict[str, str], replaced: tuple[str, ...] = ()
    ) -> "Table":
        """Return a copy with additional columns, which read as null in rows written without them."""
        return replace(
            self, columns=self.columns | columns, replaced=self.replaced + replaced
        )


# The fields of a delivered record, as named in the CSV headers.
STORE_FIELDS = ("store_group", "store_token", "store_name")
SALES_FIELDS = (
    "store_token",
    "transaction_id",
    "receipt_token",
    "transaction_time",
    "amount",
    "user_role",
)

# The transaction ID comes first because Spark sorts fastest on a high-cardinality leading column.
SALE_KEY = ("transaction_id", "store_token")

DIM_STORES = Table(
    "dim_stores",
    {
        "store_token": "string",
        "store_group": "string",
        "store_name": "string",
        "updated_at": "timestamp_ntz",
    },
    key=("store_token",),
    replaced=("store_name", "updated_at"),
)

# A sale's batch date never changes and most corrections affect recent batches, so partitioning
# by batch date lets a load avoid rewriting old partitions.
FACT_SALES = Table(
    "fact_sales",
    {
        "transaction_id": "string",
        "store_token": "string",
        "receipt_token": "string",
        "transaction_time": "timestamp_ntz",
        "amount": "decimal(12,2)",
        "user_role": "string",
        "batch_date": "date",
        "loaded_at": "timestamp_ntz",
    },
    key=SALE_KEY,
    replaced=("transaction_time", "amount"),
    partitioned_by="batch_date",
)

BATCH_LOG = Table(
    "sys_batch_log",
    {
        "file_name": "string",
        "batch_date": "date",
        "file_type": "string",
        "processed_at": "timestamp_ntz",
        "total_rows": "bigint",
        "valid_rows": "bigint",
        "invalid_rows": "bigint",
    },
    key=("file_name",),
)

STORED_TABLES = (DIM_STORES, FACT_SALES, BATCH_LOG)

# Inbox files that are committed but not yet confirmed as archived; empty after a successful run.
# A file with the same content is skipped as a duplicate only while it is listed here.
UNARCHIVED_FILES = Table(
    "unarchived_files",
    {
        "file_name": "string",
        "size_bytes": "bigint",
        "modified_ms": "bigint",
        "content_hash": "bigint",
        "archived_as": "string",
    },
    key=("file_name", "size_bytes", "modified_ms", "content_hash"),
)

# Inbox records rejected during a load, with their original text.
REJECTED_RECORDS = Table(
    "rejected_records",
    {
        "file_name": "string",
        "row_no": "bigint",
        "reject_reason": "string",
        "record_text": "string",
        "rejected_at": "timestamp_ntz",
    },
)

# Backlog tables: deliveries already parsed into string fields and numbered in arrival order.
_ARRIVAL_COLUMNS = {
    "arrival_no": "bigint",
    "file_name": "string",
    "delivered_at": "timestamp_ntz",
}
RAW_SALES = Table(
    "raw_sales",
    _ARRIVAL_COLUMNS | dict.fromkeys(SALES_FIELDS, "string"),
    key=("arrival_no",),
)
RAW_STORES = Table(
    "raw_stores",
    _ARRIVAL_COLUMNS | dict.fromkeys(STORE_FIELDS, "string"),
    key=("arrival_no",),
)

# A catalog of inbox files with their header lines.
INBOX_FILES = Table(
    "inbox_files",
    {"file_name": "string", "modified_at": "timestamp_ntz", "header_line": "string"},
    key=("file_name",),
)
