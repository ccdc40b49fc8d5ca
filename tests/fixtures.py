"""Small raw tables with expected outcomes worked out by hand.

All rows are made up for the tests: ids, vendors, names, barcodes and prices
are invented to exercise cleaning, identity resolution, deduplication and
the aggregate, including padded, blank, shifted and orphan rows.
"""

from pyspark.sql import SparkSession

PRODUCT_COLS = ["id", "vendor", "product_name", "brand", "units", "sku", "upc", "detail_url"]
PRICE_COLS = ["product_id", "nowtime", "current_price", "old_price", "price_per_unit", "other"]

PRODUCTS = [
    ("9", " Metro ", "Milk 2%", None, "4 L", "M1", "012345678905", None),
    ("10", "Metro", "2% Milk", None, "4 L", "M1", "0012345678905", None),
    ("11", "Walmart", "Milk", None, "4 L", None, "012345678905", None),
    ("12", "Loblaws", "Bread", None, "675 g", "B-77", " ", None),
    ("13", "Voila", "Bananas", None, "1 kg", None, None, None),
    ("14", "Galleria", None, None, None, None, None, None),
    ("15", "TandT", "Rice", None, "8 kg", None, "12345678901234", None),
    ("16", "Newmart", "Eggs", None, "30", "C1", None, None),
    ("17", "https://example.test/x", "Tea", None, None, None, None, None),
    ("18", "2024-02-28 10:00:00", "Tea", None, None, None, None, None),
    ("19", None, "Tea", None, None, None, None, None),
    (None, "Metro", "Tea", None, None, None, None, None),
]

PRICES = [
    ("9", "2024-02-28 10:00:00", "$3.98", "4.99"),
    ("9", "2024-02-28 10:00:00", "4.49", None),
    ("10", "2024-02-29 09:00:00", "2.49", None),
    ("10", "2024-03-01 09:00:00", "2.995", "was more"),
    ("11", "2024-02-28 10:00:00", "$1,250.00", None),
    ("12", "2024-02-28 10:00:00", "4/$5.00", None),
    ("12", "2024-02-29 10:00:00", "3,99", None),
    ("13", "2024-02-28 10:00:00", "2.99/lb", None),
    ("13", "2024-02-29 10:00:00", "1.50 avg", None),
    ("14", "2024-02-28 10:00:00", "0.00", None),
    ("14", "2024-02-28 10:00:00", "5.00", None),
    ("15", "2024-02-28 10:00:00", None, None),
    ("17", "2024-02-28 10:00:00", "1.00", None),
    ("9", "not a date", "1.00", None),
]


def products_df(spark: SparkSession, rows=PRODUCTS):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in PRODUCT_COLS))


def prices_df(spark: SparkSession, rows=PRICES):
    padded = [tuple(r) + (None,) * (6 - len(r)) for r in rows]
    return spark.createDataFrame(padded, ", ".join(f"{c} string" for c in PRICE_COLS))
