"""Secrets in every version of every document, each distinct text scanned once.

Texts are addressed by content. A ledger holds the findings of each pair of
text and rule version; only pairs it lacks are scanned, and findings are
joined back to every document and version that carries the text. Changing a
rule changes the rule version, so everything is scanned again by the new rules
and old findings stay as they were.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame

from pricetide.llm import ledger
from pricetide.llm.spans import SPANS

# Kind, pattern (leftmost, non-overlapping matches of one kind), the group whose
# length counts, and the least length that makes a finding.
RULES = (
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
    ("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----", 0, 1),
)
BASE_KINDS = ("assign", "access", "hex")


def rule_version(rules=RULES) -> str:
    return hashlib.sha256(repr(rules).encode()).hexdigest()


def scanner(rules=RULES):
    """A function from a text to its spans, by start, then kind as listed."""
    compiled = [(place, kind, re.compile(p, re.ASCII), group, least) for place, (kind, p, group, least) in enumerate(rules)]

    def scan(text: str | None) -> list[tuple[str, int, int]]:
        found = [
            (m.start(), place, kind, m.end())
            for place, kind, pattern, group, least in compiled
            for m in pattern.finditer(text or "")
            if m.end(group) - m.start(group) >= least
        ]
        return [(kind, start, end) for start, _, kind, end in sorted(found)]

    return scan


def find_secrets(docs: DataFrame, ledger_dir: str, rules=RULES) -> DataFrame:
    """``docs`` with ``text`` replaced by ``content`` (its digest) and
    ``spans`` (kind, start, end in code points, end exclusive).

    Every row keeps its place in the result, repeated rows and NULL ids
    included; a NULL text has no spans. The columns ``content`` and ``spans``
    of the input, if any, are replaced.
    """

    def make():
        scan = scanner(rules)
        return lambda texts: [[[{"kind": k, "start": a, "end": b} for k, a, b in scan(text)] for text in texts]]

    return ledger.resolve(docs.drop("content", "spans"), ledger_dir, rule_version(rules), make, f"spans {SPANS}")
