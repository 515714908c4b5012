"""Entry points: one function per report or job, taking ``(spark, root)``.

``root`` is the folder holding the raw tables as ``<name>.parquet``.  Each
function reads the raw tables it needs, cleans them and returns the lazy
result DataFrame; nothing is collected.
"""
