"""Named jobs of the mart.  Each is a function of ``(spark, root)``.

``root`` is the folder holding the mart's Parquet tables; jobs that write tables
put them under the session's warehouse folder (see ``markstar.sources.store``).
"""
