"""fareline: taxi-trip ELT and streaming jobs on Apache Spark.

The library loads raw trip files, CSV exports, paginated API pages and broker
messages; cleans, fingerprints, deduplicates and enriches trips; maintains
tables through idempotent merges and window refreshes; runs data-quality
checks; and computes reports, rankings and windowed aggregates.

Every operator is a function from DataFrame to DataFrame. Jobs in
``fareline.plans`` and ``fareline.streaming`` wire operators to storage and
take the folder of input tables as an argument.
"""

__version__ = "0.1.0"
