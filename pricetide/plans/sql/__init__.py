"""Reference SQL for the jobs, in DuckDB's dialect.

Each ``<job>.sql`` file states what a job returns as plain SQL over the raw
tables, registered as views under their table names. The star-schema models
are shared as common table expressions, so a job's file only holds its own
final query. The test suite runs these files in DuckDB and compares the
results with the Spark jobs.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent

# Shared models, in dependency order.
BASE_MODELS = [
    "stg_products", "typed_prices", "stg_prices", "int_products", "dim_products", "dim_date", "fct_prices",
    "enriched_facts", "valid_facts", "trend_rows",
]


def sql_text(name: str) -> str:
    """The raw text of ``<name>.sql``."""
    return (_HERE / f"{name}.sql").read_text().strip().rstrip(";")


def reference_sql(name: str, tables: dict[str, str] | None = None) -> str:
    """A self-contained DuckDB query for job ``name``: the shared models as
    common table expressions, then the job's own query. ``tables`` maps raw
    table names to replacement SQL, so a job can run the models over other
    inputs (for example two price files together)."""
    body = sql_text(name)
    extra = ""
    if body[:5].upper() == "WITH ":
        head, _, rest = body[5:].partition("\n--end-ctes\n")
        extra, body = ",\n" + head, rest
    ctes = []
    for raw, replacement in (tables or {}).items():
        ctes.append(f"{raw}_input AS (\n{replacement}\n)")
    for model in BASE_MODELS:
        if model == name:
            continue
        text = sql_text(model)
        for raw in tables or {}:
            text = re.sub(rf"\bFROM {raw}\b", f"FROM {raw}_input", text)
        ctes.append(f"{model} AS (\n{text}\n)")
    return "WITH " + ",\n".join(ctes) + extra + "\n" + body


# Raw inputs of jobs that read other tables than the current delivery.
APPENDED_PRICES = """
SELECT * FROM price_observations
UNION ALL
SELECT * FROM price_increment
WHERE CASE WHEN regexp_full_match(trim(nowtime, ' '),
               '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]+)?)?')
           THEN TRY_CAST(trim(nowtime, ' ') AS TIMESTAMP) END > (
    SELECT max(CASE WHEN regexp_full_match(trim(nowtime, ' '),
                       '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]+)?)?')
                   THEN TRY_CAST(trim(nowtime, ' ') AS TIMESTAMP) END)
    FROM price_observations)
"""
BOTH_PRICE_FILES = "SELECT * FROM price_observations UNION ALL SELECT * FROM price_increment"
BOTH_PRODUCT_FILES = "SELECT * FROM product_listings UNION ALL SELECT * FROM product_refresh"

# Jobs whose reference SQL runs the shared models over other inputs.
INPUTS = {
    "drift_match_rate": {"price_observations": APPENDED_PRICES, "product_listings": "SELECT * FROM product_refresh"},
    "price_upsert": {"price_observations": BOTH_PRICE_FILES},
    "product_refresh_merge": {"product_listings": BOTH_PRODUCT_FILES},
}


# Jobs whose result is another job's result over their inputs.
SAME_AS = {
    "price_upsert": "stg_prices",
    "product_refresh_merge": "dim_products",
}
INPUTS["product_identity_clusters"] = {"product_listings": BOTH_PRODUCT_FILES}


def job_sql(name: str) -> str:
    """Reference SQL for job ``name``, over the inputs that job reads."""
    return reference_sql(SAME_AS.get(name, name), INPUTS.get(name))
