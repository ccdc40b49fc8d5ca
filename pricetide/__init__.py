"""pricetide: grocery price analytics on Spark.

Scraped product and price files land as all-string tables. pricetide cleans
them, resolves the daily product ids to stable product keys, builds a star
schema (product and calendar dimensions, a price fact) with monthly price
trends per vendor, and checks every model with data-quality operators.

Everything is a DataFrame function: ``Column -> Column`` helpers live in
``pricetide.functions``, ``DataFrame -> DataFrame`` models and analyses in
``pricetide.operators``, file formats and loads in ``pricetide.sources``,
whole jobs in ``pricetide.plans`` and continuous jobs in
``pricetide.streaming``.
"""

__version__ = "0.1.0"
