"""Found spans: texts of the form kind:start:end, and their digests."""

from __future__ import annotations

from pyspark.sql import functions as F

SPANS = "array<struct<kind:string,start:int,end:int>>"


def of_kinds(spans, kinds):
    """The spans of ``kinds`` within an array column, in their order."""
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def count_of(spans, kind: str):
    return F.size(of_kinds(spans, [kind])).cast("long")


def joined(spans):
    """'kind:start:end' for each span, comma-joined; empty for none."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def digest(spans):
    """Lower-case hex SHA-256 of the joined spans."""
    return F.sha2(joined(spans), 256)
