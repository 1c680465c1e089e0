"""markstar: analytics over a university marks mart, written as Spark DataFrame jobs.

The mart is one fact table of marks (``mark``) with student, study group, teacher,
subject and calendar-season dimensions, plus an archive, a change feed and a batch of
student edits.  Everything here is a DataFrame transformation: reports aggregate on
the executors, table changes are written as new table versions, and the streaming
jobs keep derived tables current with Structured Streaming.

Packages:

* ``functions``  column expressions: exact rounded means, names, trigrams, dates.
* ``operators``  reusable DataFrame operators (aggregates, rankings, grids, changes,
  data-quality rules, statistics refresh).
* ``sources``    reading the mart with declared schemas, versioned table folders,
  CSV export and the mark generator.
* ``plans``      the named jobs, each a function of ``(spark, root)`` where ``root`` is
  the folder holding the mart's Parquet tables.
* ``streaming``  Structured Streaming jobs over the mark and change-feed tables.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
