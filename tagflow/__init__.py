"""tagflow: retail tag-sighting analytics and forecasting on Spark DataFrames.

Sightings of RFID-tagged items ("reads") arrive as raw CSV export lines or as nested
snapshot documents.  The package turns them into per-tag lifecycles, daily stock
presence, sales and conversion rates per store zone and product group, calendar and
one-hot features, linear models trained by full-batch gradient descent, forecasts over
any grid of dates, zones and groups, and evaluation tables.

Subpackages:

* ``tagflow.functions``  -- Column expressions (time parsing, calendar parts, errors).
* ``tagflow.sources``    -- readers and writers (exports, snapshots, feature files, model tables).
* ``tagflow.operators``  -- DataFrame -> DataFrame transformations.
* ``tagflow.plans``      -- whole jobs over the input tables, one function per job.
* ``tagflow.streaming``  -- incremental and Structured Streaming variants of the jobs.
"""

__version__ = "0.1.0"
