"""Whole jobs over the input tables.

Each public function takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns a DataFrame.  Jobs that write tables put them under the
session's checkpoint folder (see ``tagflow.sources.workspace``).
"""
