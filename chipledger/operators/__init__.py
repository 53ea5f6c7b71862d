"""DataFrame → DataFrame operators over the normalised ledger.

Modules: ``normalize`` (sheet text → typed ledger), ``rows`` (per-row views),
``filters`` (scopes and row selections), ``aggregates`` (balances, profits,
profiles, settlement totals), ``ordering`` (scalable row numbers and running
sums), ``ranking`` (rankings and feeds), ``timeline`` (running balance and
chart data), ``settlement`` (debts and payment requests), ``bookings``
(validation and stamping of booking requests) and ``quality`` (name
spellings and double-typed bookings).
"""

from . import aggregates, bookings, filters, normalize, ordering, quality, ranking, rows, settlement, timeline

__all__ = [
    "aggregates",
    "bookings",
    "filters",
    "normalize",
    "ordering",
    "quality",
    "ranking",
    "rows",
    "settlement",
    "timeline",
]
