"""reliefcost: Spark jobs that turn raw disaster-assistance records into analysis tables.

Subpackages:

- ``functions``: column expressions (ISO time, strict flags, money, log scale).
- ``sources``: table scans with row position, sinks, ingestion and versioned upserts.
- ``operators``: DataFrame-to-DataFrame operators (cleaning, roll-ups, features,
  quantiles, profiles, relations, regression).
- ``plans``: the jobs, each a function of ``(spark, raw_folder)``.
- ``streaming``: Structured Streaming versions of the landing and roll-up jobs.
"""

__version__ = "0.1.0"
