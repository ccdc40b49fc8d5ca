"""Personal data in texts: what patterns find, and what its contexts reveal.

Four patterns find e-mail addresses, IP addresses, payment cards and phone
numbers in every text. These seeds then teach contexts: the two words before
them. Spark scores contexts and the identifiers seen in them against each
other for some rounds. A context is as trustworthy as the share of its distinct
identifiers that are known to be of one kind, and an unknown identifier is as
likely of that kind as its best context. Trusted contexts finally mark the
unknown identifiers they precede, such as phone numbers in a local notation.
"""

from __future__ import annotations

import re

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.llm.ledger import content_digest
from pricetide.llm.spans import SPANS, of_kinds
from pricetide.llm.texts import map_texts, saved

KINDS = ("email", "ip", "card", "phone")
_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Anchored at the first digit of a run: later starts fail alike, so long runs stay cheap.
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_IDENTIFIER = re.compile(r"[0-9](?:[-./]?[0-9]){5,}")
_WORD = re.compile(r"[^\W\d_]+")
_DIGITS = re.compile(r"[0-9]")


def _emails(text: str) -> list[tuple[int, int]]:
    """An address is found from its @, so long runs without one cost nothing."""
    found, done = [], 0
    for domain in _DOMAIN.finditer(text):
        start = domain.start()
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < domain.start():
            found.append((start, domain.end()))
            done = domain.end()
    return found


def _luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _is_ip(text: str) -> bool:
    return all(len(part) <= 3 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in text.split(".")))


def _is_card(text: str) -> bool:
    digits = text.replace(" ", "").replace("-", "")
    return 16 <= len(digits) <= 19 and _luhn(digits)


def _is_phone(text: str) -> bool:
    return 8 <= len(_DIGITS.findall(text)) <= 15


def seeds(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) by kind as listed, then start."""
    if not text:
        return []
    found = [("email", a, b) for a, b in _emails(text)]
    for kind, pattern, valid in (("ip", _IP, _is_ip), ("card", _CARD, _is_card), ("phone", _PHONE, _is_phone)):
        found += [(kind, m.start(), m.end()) for m in pattern.finditer(text) if valid(m[0])]
    return found


def mentions(text: str | None, known: list[tuple[str, int, int]]) -> list[dict]:
    """Every identifier with a context, the two words before it however far
    away: the known ones with their kind, others of six digits or more with none."""
    if not text:
        return []
    covered = sorted((a, b) for _, a, b in known)
    unknown, at = [], 0
    for m in _IDENTIFIER.finditer(text):
        while at < len(covered) and covered[at][1] <= m.start():
            at += 1
        if at == len(covered) or covered[at][0] >= m.end():
            unknown.append((None, m.start(), m.end()))
    found, words, at = [], [], 0
    for kind, start, end in sorted([*known, *unknown], key=lambda span: span[1]):
        words, at = [*words, *_WORD.findall(text, at, start)][-2:], start
        if len(words) == 2:
            value = xxhash.xxh3_64_intdigest(text[start:end].encode("utf-8", "surrogatepass")) >> 1
            found.append({"context": " ".join(words).lower(), "value": value, "kind": kind, "start": start, "end": end})
    return found


def trusted_contexts(seen: DataFrame, rounds: int, trust: float) -> DataFrame:
    """(context, kind) of the contexts that score ``trust`` or more after
    ``rounds`` rounds. ``seen`` has the columns context, value and kind."""
    edges = saved(seen.groupBy("context", "value").agg(F.max("kind").alias("kind")), "identifier-contexts")
    sizes = edges.groupBy("context").agg(F.count("*").alias("values"))
    given = edges.where("kind is not null").groupBy("value", "kind").agg(F.lit(1.0).alias("score"))
    scores = given
    for _ in range(rounds):
        # One more value than seen: a context must show several to be trusted.
        contexts = edges.drop("kind").join(scores, "value").groupBy("context", "kind").agg(F.sum("score").alias("total")).join(
            sizes, "context").select("context", "kind", (F.col("total") / (F.col("values") + 1)).alias("score"))
        contexts = saved(contexts.where(F.col("score") >= trust), "context-scores")  # above a half, so one kind each
        learnt = edges.where("kind is null").select("context", "value").join(contexts, "context").groupBy("value", "kind").agg(
            F.max("score").alias("score"))
        scores = given.unionByName(learnt)
    return contexts.select("context", F.col("kind").alias("learnt"))


def find_personal_data(docs: DataFrame, rounds: int = 2, trust: float = 0.8) -> DataFrame:
    """``docs`` with ``text`` replaced by ``seeds`` (spans that patterns find)
    and ``spans`` (these and the spans that contexts add), both by kind, then
    start; offsets count code points, ends are exclusive.

    Every row stays, repeated rows and NULL ids included; NULL and empty texts
    have no spans. ``trust`` must be above 0.5. Columns named seeds, spans,
    mentions or row_number are replaced.
    """
    if not trust > 0.5 or rounds < 1:
        raise ValueError("trust must be above 0.5 and rounds at least 1")

    def make():
        def compute(texts):
            known = [seeds(text) for text in texts]
            spans = [[{"kind": k, "start": a, "end": b} for k, a, b in found] for found in known]
            return spans, [mentions(text, found) for text, found in zip(texts, known)]

        return compute

    fields = f"seeds {SPANS}, mentions array<struct<context:string,value:long,kind:string,start:int,end:int>>"
    found = map_texts(docs.drop("seeds", "spans", "mentions", "row_number"), make, fields)
    found = saved(found.withColumn("row_number", F.monotonically_increasing_id()), "identifiers")
    seen = found.select("row_number", F.inline("mentions"))
    learnt = seen.where("kind is null").join(trusted_contexts(seen, rounds, trust), "context").groupBy("row_number").agg(
        F.collect_list(F.struct(F.col("learnt").alias("kind"), "start", "end")).alias("__more"))
    every = F.concat("seeds", F.coalesce("__more", F.array().cast(SPANS)))
    spans = F.concat(*(F.array_sort(of_kinds(every, [kind])) for kind in KINDS))
    return found.drop("mentions").join(learnt, "row_number", "left").withColumn("spans", spans).drop("__more", "row_number")


def mask(text: str, spans) -> str:
    """``text`` with each stretch of overlapping spans replaced by the kind of
    its first one, such as [EMAIL]."""
    parts, done = [], 0
    for start, end, kind in sorted((s["start"], s["end"], s["kind"]) for s in spans):
        if start >= done:
            parts += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join(parts) + text[done:]


def redact(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with personal data in ``text`` masked. Equal texts have equal
    spans, so these come back to the documents by content; texts without
    personal data are unchanged."""
    keyed = docs.select("text").withColumn("content", content_digest(F.col("text")))
    spans = find_personal_data(keyed, **options).where(F.size("spans") > 0).groupBy("content").agg(F.first("spans").alias("spans"))

    @F.pandas_udf("string")
    def masked(text: pd.Series, found: pd.Series) -> pd.Series:
        return pd.Series([t if s is None else mask(t, s) for t, s in zip(text, found)], dtype=object)

    hidden = docs.select(*docs.columns, content_digest(F.col("text")).alias("__content")).join(
        spans.select(F.col("content").alias("__content"), F.col("spans").alias("__spans")), "__content", "left")
    return hidden.withColumn("text", masked("text", "__spans")).select(docs.columns)
