"""tagweave: user-profile tagging and activity-feed jobs on Apache Spark.

Tag definitions live in a catalog table (a tree of business tags and their
attribute tags).  Each tag model reads the business data its spec names,
labels users by exact code match, numeric range, purchase recency, most
frequent value or cluster rank, and the labels are merged into one wide
profile row per user.  A second family of jobs turns browse and click events
into a searchable activity feed.

Everything is expressed with DataFrame operations on built-in Spark functions
so Catalyst can prune columns, push filters into the scan and plan partial
aggregation; Python never touches individual rows on the hot path.
"""

__version__ = "0.1.0"
