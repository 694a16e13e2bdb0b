"""feedkeeper: XML message feeds into keyed tables, on Spark.

Operators are DataFrame-to-DataFrame functions that serve a batch backfill and
a Structured Streaming job alike: read landed messages, drop empty ones,
decode, unwrap the envelope, parse the XML payload, filter and flatten its
repeated items, accept or reject each message as a whole, reduce a batch to
the last write per key and upsert it into a table or a database.
"""

from feedkeeper.layout import CREW_LAYOUT, FeedLayout

__all__ = ["CREW_LAYOUT", "FeedLayout"]
