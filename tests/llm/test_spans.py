"""Secrets and personal data. All credentials, addresses and numbers here are
made up for the tests."""

import random
import re

from pricetide.llm import personal_data, secrets
from pricetide.session import new_work_dir


def _plain(text, pattern, valid, flags=0):
    return [(m.start(), m.end()) for m in re.finditer(pattern, text, re.ASCII | flags) if valid(m)]


def test_seeds_equal_the_plain_patterns():
    pick = random.Random(3)
    for _ in range(4000):
        text = "".join(pick.choice("a.1@ -+(9é") for _ in range(pick.randint(0, 40)))
        if pick.random() < 0.5:
            text += pick.choice(["ann@mail.example.com", "4111 1111 1111 1111", "10.0.0.255", "+49 (30) 123-4567"]) + text
        want = [("email", *s) for s in _plain(text, r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True)]
        want += [("ip", *s) for s in _plain(text, r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split(".")))]

        def luhn(m):
            digits = [int(c) for c in m[0] if c.isdigit()]
            total = sum(d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(reversed(digits)))
            return 16 <= len(digits) <= 19 and total % 10 == 0

        want += [("card", *s) for s in _plain(text, r"[0-9]([\x20-]?[0-9])+", luhn)]
        want += [("phone", *s) for s in _plain(text, r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= sum(c.isdigit() for c in m[0]) <= 15)]
        assert personal_data.seeds(text) == want


def test_long_runs_stay_cheap():
    for run in ("a" * 300_000, "1" * 300_000, "1." * 150_000, "+" * 300_000, "a@" * 150_000):
        personal_data.seeds(run)
        secrets.scanner()(run)


def test_contexts_teach_unseen_identifiers(documents):
    taught = [(i, f"Please call me at +49 30 555 {1000 + i} today") for i in range(12)]
    docs = documents([
        *taught, (50, "You can call me at 555-0199-22 or not"), (51, "Order number is 555-0199-33"), (52, None), (53, ""),
        (None, "write to ann@mail.example.com"), (50, "You can call me at 555-0199-22 or not")])
    rows = personal_data.find_personal_data(docs).collect()
    assert len(rows) == 18 and {r.content for r in rows} == {"old"}
    learnt = [r for r in rows if r.doc_id == 50]
    assert [len(r.seeds) for r in learnt] == [0, 0]
    assert [[tuple(s) for s in r.spans] for r in learnt] == [[("phone", 19, 30)]] * 2
    assert [r.spans for r in rows if r.doc_id in (51, 52, 53)] == [[], [], []]


def test_contexts_are_words_at_any_distance():
    text = "mail me ann@mail.example.com " + "." * 200 + " 555-0199-22 " + "x" * 100 + " y +49 30 555 1000"
    found = {m["start"]: m["context"] for m in personal_data.mentions(text, personal_data.seeds(text))}
    assert list(found.values()) == ["mail me", "example com", "x" * 100 + " y"]


def test_masking_covers_overlapping_spans(documents):
    spans = [{"kind": "card", "start": 3, "end": 9}, {"kind": "phone", "start": 2, "end": 6}, {"kind": "ip", "start": 10, "end": 12}]
    assert personal_data.mask("ab0123456 78cd", spans) == "ab[PHONE] [IP]cd"
    docs = documents([(1, "mail ann@mail.example.com now"), (2, "nothing here"), (3, None), (None, "ip 10.0.0.1"), (1, "mail ann@mail.example.com now")])
    out = personal_data.redact(docs)
    assert out.columns == docs.columns
    assert sorted(str(r.text) for r in out.collect()) == ["None", "ip [IP]", "mail [EMAIL] now", "mail [EMAIL] now", "nothing here"]
    assert personal_data.redact(documents([])).count() == 0


KEY = "AKIA" + "ABCDEFGH12345678"


def test_secrets_by_kind_and_order(spark, documents):
    texts = {
        1: f'api_key = "abc123def" then {KEY}', 2: "PassWord:short token=abc", 3: "é" + "0123456789abcdef" * 2, 4: None, 5: "",
        6: "-----BEGIN RSA PRIVATE KEY-----", 7: "ſecret: abcdefgh",
    }
    docs = documents([*texts.items(), (1, texts[1]), (None, texts[2])])
    found = secrets.find_secrets(docs, new_work_dir(spark, "ledger")).collect()
    assert len(found) == 9
    spans = {r.doc_id: [tuple(s) for s in r.spans] for r in found}
    assert spans == {
        1: [("assign", 0, 20), ("access", 27, 47)], 2: [], 3: [("hex", 1, 33)], 4: [], 5: [], 6: [("private_key", 0, 31)], 7: [], None: []}


def test_new_rules_scan_again(spark, documents):
    docs = documents([(1, "code 42-42"), (2, "code 42-42")])
    ledger_dir = new_work_dir(spark, "ledger")
    assert [r.spans for r in secrets.find_secrets(docs, ledger_dir).collect()] == [[], []]
    rules = (("code", r"[0-9]+-[0-9]+", 0, 1),)
    assert [[tuple(s) for s in r.spans] for r in secrets.find_secrets(docs, ledger_dir, rules).collect()] == [[("code", 5, 10)]] * 2
    assert [r.spans for r in secrets.find_secrets(docs, ledger_dir).collect()] == [[], []]
    assert secrets.find_secrets(documents([]), ledger_dir).count() == 0
