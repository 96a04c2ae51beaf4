"""trackweave: issue-tracker landing data turned into analysis tables with Spark.

The package lands raw tracker responses (issue details, comment thread pages,
user profiles and listing pages), keeps the latest good response per key, flattens
them into issue, comment and user tables, joins those into a wide per-comment table
and rolls it up per issue.  It also builds a vector collection of issue text and
answers similarity searches over it.  Every step is a DataFrame transformation, so
the same code runs on a laptop and on a cluster.
"""

__all__ = ["constants", "schemas", "session"]
