"""tracefold: deduplicate application error logs with Spark.

Log messages (``[<date>] ERROR <stack trace>``) arrive from a broker or as
landed files. Each trace body is fingerprinted and stored once in a
dictionary, next to a compact occurrence index from date text to fingerprint;
reports, audits and windowed statistics run over the result.
"""

__version__ = "0.1.0"
