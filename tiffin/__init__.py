"""Tiffin: a layered food-delivery warehouse on Apache Spark.

Ingests loyalty tables, order documents and courier feeds, and produces validated dimensions, a
sales fact table and the amounts owed to couriers and restaurants.
"""

__version__ = "0.1.0"
