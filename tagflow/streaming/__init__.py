"""Incremental and streaming versions of the jobs.

Per-tag summaries are associative (a min and a max of an ordering key plus counts), and so
are daily counts.  Each batch is stored by itself and merged on reading (``merged_table``); a
version counts only once its write has committed, so replaying a batch after a failure writes
the same version again instead of merging twice.
"""
