"""Analytics over nested retail-banking customer extracts, on Spark.

Load landed JSON documents in batch or as a stream, flatten and type them,
resolve repeated snapshots, maintain a star schema of customers, branches,
products, accounts, transactions and loans, and report on portfolio, risk,
fraud and trends, with data-quality and load-audit checks alongside.
"""

__version__ = "0.1.0"
