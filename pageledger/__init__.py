"""pageledger: cookieless web analytics as Spark jobs.

Raw beacon logs become page-view fact rows (ingest), the fact table is
reported on as top-k breakdowns, trends and headline cards (reports), sealed
into daily rollups and a monthly archive (maintenance), and a live feed is
aggregated with Structured Streaming (live views). Everything is built from
DataFrame operations so Catalyst plans the work.
"""

from pageledger.config import DIMENSIONS, HIERARCHIES, Site

__all__ = ["DIMENSIONS", "HIERARCHIES", "Site"]
