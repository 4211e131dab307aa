"""Per-address holdings and analytics over a public ledger's transfer logs, on Apache Spark."""

__version__ = "0.1.0"
