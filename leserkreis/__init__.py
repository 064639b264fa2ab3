"""Subscriber profiles and media-reach studies as Spark DataFrame jobs.

The package turns nested subscription records into one profile per customer and organisation, matches
customer-satisfaction survey answers to those profiles, and reshapes wide media-reach studies into long,
weighted tables per newspaper title with per-group modes. Every job is a composition of DataFrame
operators from ``leserkreis.operators`` and column rules from ``leserkreis.functions``; ``leserkreis.plans``
holds the runnable jobs, ``leserkreis.sources`` the readers and table writers, and ``leserkreis.streaming``
the continuous survey-feed jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
