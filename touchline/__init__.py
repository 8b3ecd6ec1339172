"""Marketing attribution on Spark.

The package cleans web-analytics events and vendor ad spend, rolls events up
into sessions, credits each purchase's revenue to the sessions of the buyer's
journey under four attribution rules, and builds a star schema plus a dense
channel-by-day reporting table with metrics and data checks on top.

Every function takes and returns ``pyspark.sql.DataFrame`` objects and is built
from Spark's own operators, so Catalyst plans the whole build and executors do
the work; nothing is collected to the driver.

Layout:

``touchline.sources``    readers and writers for the raw and built tables
``touchline.functions``  column expressions: cleaning, attribution rules, metrics
``touchline.operators``  table-level transforms: staging, sessions, journeys,
                         credit, star schema, checks, profiling
``touchline.plans``      whole builds (full and incremental) and named jobs
``touchline.streaming``  Structured Streaming versions of the staging and
                         rollup jobs
"""

__version__ = "0.1.0"
