"""loanmart: the daily batch of a bank's loan book on Spark.

Bronze ingest, silver satellites and contract tables, the interface export,
the gold loan dimension, history merges and reconciliation, as DataFrame jobs
with an explicit business date. Start with ``loanmart.jobs``.
"""

__version__ = "0.1.0"
