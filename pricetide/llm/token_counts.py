"""Token counts of documents from a cache keyed by text and tokenizer.

The cache maps (SHA-256 of the text, SHA-256 of the tokenizer file) to a token
count. A run encodes only distinct texts that the cache lacks and appends them.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.llm import ledger
from pricetide.llm.tokenizer import encoder


def token_counts(docs: DataFrame, tokenizer: str, cache_dir: str, limit: int = 1024) -> DataFrame:
    """Per row of ``docs``: doc_id, n_bytes (UTF-8), n_tokens and over_limit.

    ``tokenizer`` is the content of a tokenizer .json file. Texts count whole;
    NULL counts as the empty text, with 0 bytes and tokens. Repeated rows and
    NULL ids each keep their row; other columns are ignored.
    """
    spec = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def make():
        ids = encoder(spec.value).ids
        return lambda texts: [[len(ids(text)) for text in texts]]

    rows = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    version = hashlib.sha256(tokenizer.encode()).hexdigest()
    counted = ledger.resolve(rows, cache_dir, version, make, "n_tokens long")
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
