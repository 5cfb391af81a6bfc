"""Flight punctuality analytics on Spark.

From the raw text lines of on-time flight files and of an airport lookup
file, the library computes per-route and per-airport punctuality statistics
(worst arrival delay, shares of late and cancelled flights), names the
airports, renders and writes the text report, audits the delivered files,
merges stored partial statistics exactly once, and keeps statistics current
from a streaming feed of newer flight lines.

Every step is a DataFrame transformation built from Spark's own column
expressions, so Catalyst plans it and the same code runs on a laptop or a
cluster.  Subpackages:

* ``functions``  column expressions for the line grammar and the report format
* ``sources``    line readers, the table-folder convention, sinks and numbered writes
* ``operators``  parsing, aggregation, lookup joins and audits over DataFrames
* ``plans``      whole jobs over a folder of tables, one function per job
* ``streaming``  the feed: validation, exactly-once ingest and streamed statistics
* ``cli``        the command line for the report job and any job over a tables folder
* ``session``    the session settings the jobs are designed for
"""

__version__ = "0.1.0"
