"""chipledger: cash-ledger analytics for a card-game bank on Apache Spark.

Turns raw sheet exports of bookings into a typed, signed ledger and computes
balances, running balances, rankings, player profiles, settlements with SEPA
payment requests, and booking intake with alerts, as DataFrame plans that run
unchanged from a laptop to a cluster.
"""

__version__ = "0.1.0"
