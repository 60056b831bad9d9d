"""tunestar: a Spark-native star-schema job for music streaming activity.

Raw JSON activity logs and song metadata are loaded into typed staging
tables, reshaped into one fact (song plays) and four dimensions (users,
songs, artists, time), checked, stored in join-friendly layouts and queried
by analysts.  Every step is a DataFrame transformation that Catalyst plans and
Spark executes in parallel; Python only assembles plans.

Sub-packages:

* ``sources``    - readers for the given tables, JSON loaders, catalog tables
* ``functions``  - column expressions (time parts, text rules, ids)
* ``operators``  - DataFrame-to-DataFrame building blocks
* ``plans``      - the jobs and reports, each ``(spark, data_dir) -> DataFrame``
* ``streaming``  - Structured Streaming versions of the ingest and reports
"""

__version__ = "0.1.0"
