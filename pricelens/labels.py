"""Fixed labels and column layouts of the stored tables.

The index table keeps the labels used by the original Chinese-language
reports, so downstream consumers can switch without remapping values.
"""

# index_level values: the whole market, a top-level category, a single SKU.
OVERALL_LEVEL = "总指数"
CATEGORY_LEVEL = "类目指数"
SKU_LEVEL = "SKU"
# category_name of the whole-market series.
ALL_CATEGORIES = "__ALL__"

# index_type values.
LASPEYRES = "laspeyres"
PAASCHE = "paasche"
FISHER = "fisher"
GEKS = "geks"

# Column order of the stored tables.
FACT_COLUMNS = ["dt", "product_id", "category_id", "name", "price"]
INDEX_COLUMNS = ["dt", "index_level", "category_name", "index_type", "index_value"]
INDEX_KEY = ["dt", "index_level", "category_name", "index_type"]
CATEGORY_COLUMNS = ["category_name", "category_id", "hierarchy", "weight", "price", "parent"]
PRODUCT_COLUMNS = ["product_id", "category_id", "name", "weight", "base_price", "change_count"]

# A category id carries its top-level ancestor in the millions digit group.
TOP_LEVEL_SPAN = 1_000_000
