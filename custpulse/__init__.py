"""custpulse: batch and streaming analytics on customer web activity, built on Spark.

The library enriches daily web activity with user profiles fetched from a profile
service, summarises matched and unmatched customers, keeps a keyed history table,
reconciles account extracts, types and cleans transaction extracts, and reports on
activity quality. Every operator is a function from DataFrame (or Column) to
DataFrame (or Column); jobs in ``custpulse.plans`` and ``custpulse.streaming``
compose them and take their input and output locations as arguments.
"""

__all__ = ["schemas", "session"]
