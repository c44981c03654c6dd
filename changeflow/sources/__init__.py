"""Sources and sinks: parquet tables, the change log (Kafka or parquet), JDBC."""
from changeflow.sources.log import (
    LOG_SCHEMA,
    MESSAGE_SCHEMA,
    append_log,
    last_message_per_key,
    read_log,
    read_log_stream,
    read_messages,
    write_log_stream,
)
from changeflow.sources.tables import read_table, run_dir, shared_dir, table_path

__all__ = [
    "LOG_SCHEMA",
    "MESSAGE_SCHEMA",
    "append_log",
    "last_message_per_key",
    "read_log",
    "read_log_stream",
    "read_messages",
    "write_log_stream",
    "read_table",
    "run_dir",
    "shared_dir",
    "table_path",
]
