"""pricelens: daily e-commerce price indices on Spark.

Raw daily price quotes become one price per SKU per day (the daily price fact),
which feeds fixed-base Laspeyres, Paasche and Fisher indices for the whole
market, every node of a category tree or a single SKU. Every operator is a
plain ``DataFrame -> DataFrame`` function, so the whole chain stays one lazy
plan that Catalyst optimises and Spark distributes.

Subpackages:

* ``functions`` - column expressions (file-name dating, rounding, ids).
* ``sources``   - readers for raw tables and CSV drops, and the table sinks.
* ``operators`` - cleaning, daily merges, baskets, index kernels, hierarchy,
  data-quality rules and reports.
* ``plans``     - end-to-end jobs and the named queries over a raw folder.
* ``streaming`` - Structured Streaming ingest and index upkeep.
"""

__version__ = "0.1.0"
