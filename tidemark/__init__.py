"""tidemark: customer and order analytics on Apache Spark.

The package audits raw customer, order and exchange-rate feeds, cleans them
into a customer dimension and a USD order fact, keeps both up to date in batch
and streaming form, and reports customer lifetime value and related metrics.

Layout:

* ``sources``   - declared schemas, validated readers and table writers.
* ``functions`` - column expressions (date parsing, digits, money rounding).
* ``operators`` - reusable DataFrame operators (latest-per-key, skew-safe
  joins, as-of joins, sketches, connected components, distributed ranks).
* ``plans``     - the jobs themselves, each a DataFrame-to-DataFrame function.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
* ``jobs``      - one function per job taking ``(spark, source_dir)``.
"""

__version__ = "0.1.0"
