"""Restaurant sales analytics on Spark.

Vendor exports (a card-terminal POS, a delivery marketplace and a table-service
POS) are landed in a replayable raw table, conformed into shared silver tables
(locations, orders, order items, rejects), published as two gold views and
queried by named DataFrame jobs.

Packages:
    sources    typed reads of the vendor exports, raw landing, catalog sources
    functions  Column expressions: time parsing, vendor value maps, text cleaning,
               surrogate keys, money
    operators  DataFrame -> DataFrame building blocks (conform, enrich, aggregate)
    plans      whole jobs over a folder of exports: silver rebuild, incremental
               upsert, catalog build and verification, the named questions
    streaming  Structured Streaming landing and live hourly revenue
"""

__version__ = "0.1.0"
