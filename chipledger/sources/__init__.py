"""Sources and sinks: sheet exports, input tables, append-only stores."""

from .exports import conform, read_export, read_ledger, rename_headers, to_stored_text, working_text
from .store import AppendOnlyTable, LedgerStore, read_normalised, write_normalised
from .tables import read_payee, read_requests, read_roster, read_table, table_path

__all__ = [
    "AppendOnlyTable",
    "LedgerStore",
    "conform",
    "read_export",
    "read_ledger",
    "read_normalised",
    "read_payee",
    "read_requests",
    "read_roster",
    "read_table",
    "rename_headers",
    "table_path",
    "to_stored_text",
    "working_text",
    "write_normalised",
]
