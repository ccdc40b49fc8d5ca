"""Product identity: barcode normalisation and the tiered stable id."""

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_KEY = "-1"


def normalize_upc(upc: Column) -> Column:
    """Left-pad a barcode with '0' to 13 characters; longer codes keep their
    first 13 characters. NULL stays NULL; digits are not checked."""
    return F.lpad(upc, 13, "0")


def stable_product_id(vendor: Column, upc: Column, sku: Column, name: Column, units: Column) -> Column:
    """Vendor-scoped identity from the first available tier: barcode, then
    sku, then an MD5 of 'name|units' (NULL parts read as '')."""
    name_hash = F.md5(F.concat(F.coalesce(name, F.lit("")), F.lit("|"), F.coalesce(units, F.lit(""))))
    return (
        F.when(upc.isNotNull(), F.concat(vendor, F.lit("|upc|"), normalize_upc(upc)))
        .when(sku.isNotNull(), F.concat(vendor, F.lit("|sku|"), sku))
        .otherwise(F.concat(vendor, F.lit("|hash|"), name_hash))
    )


def surrogate_key(stable_id: Column) -> Column:
    """Product key: lowercase hex MD5 of the stable id."""
    return F.md5(stable_id)


def key_tier(stable_id: Column) -> Column:
    """The text between the first and second '|' of a stable id."""
    return F.split_part(stable_id, F.lit("|"), F.lit(2))
