"""End-to-end jobs and named queries over a folder of raw tables.

Every public function here takes ``(spark, root)``, where ``root`` is the
folder holding ``price_quotes``, ``product_catalog``, ``category_tree``,
``file_drops`` and ``landed_files`` as Parquet, and returns a DataFrame.
"""
