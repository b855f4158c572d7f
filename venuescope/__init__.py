"""venuescope: distributed local-venue analytics on Spark DataFrames.

Raw venue, inspection, transit, review and request tables go in; cleaned
staging tables, resolved inspection matches, scores, ranked marts, batch
search answers and data-quality reports come out. Every job is a lazy
DataFrame plan; nothing is collected on the driver.
"""

__all__ = ["settings", "session", "jobs"]
