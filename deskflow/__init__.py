"""deskflow: support-desk analytics on Spark.

The package turns raw ticket captures, a dialog corpus and reviewer judgments
into a small warehouse: a closed two-level taxonomy, one canonical row per
ticket, incremental classifications, promoted backlog categories, agent score
tables with sample-size gates, client profiles, knowledge-base articles with
their review state, and flat exports for dashboards.

Layout:

* ``sources``   - reading inputs with declared schemas, the versioned table
  store, CSV / JSON-lines exports.
* ``functions`` - Column-level helpers (text rules, exact decimal rounding).
* ``operators`` - DataFrame-to-DataFrame building blocks, grouped by domain.
* ``plans``     - jobs that wire operators to input tables and warehouse runs.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
