"""Spark-native risk analytics for blockchain transfers.

The package cleans landed transaction tables, pseudonymizes wallets, derives
per-wallet behavioural features, scores every transaction from 0 to 100 with a
distributed isolation forest or a model-free heuristic, and builds alerts,
watchlists, deep dives, wallet histories, evaluations and distribution tables.
Every step is a ``DataFrame -> DataFrame`` function, so Catalyst plans the work.
"""

__version__ = "0.1.0"
