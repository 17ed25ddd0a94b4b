"""repograph: collaboration and follower graph analytics on Spark DataFrames.

The library turns code-hosting activity archives into contribution tables,
user-to-user graphs, communities (connected components) and influence ranks
(PageRank), and answers leaderboard and community lookup questions.  Every
operator is a function over DataFrames, so Catalyst plans the work and the
cluster runs it; only scalar convergence figures ever reach the Spark driver.

Subpackages:

* ``sources``    readers and writers: archive events, raw JSON lines,
                 edge-list and user-dump text, follow CSV, published tables.
* ``functions``  reusable column expressions (validity predicates, sort keys).
* ``operators``  relational and graph operators (aggregations, pair
                 expansion, degrees, components, PageRank, top-k, lookups).
* ``plans``      end-to-end batch jobs that read inputs and publish tables.
* ``streaming``  Structured Streaming jobs that keep tables current.
"""

__version__ = "0.1.0"
