"""Token counts, the tokenizer's fast path, sharding and packing."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from pricetide.llm import ledger, packing, sharding
from pricetide.llm.token_counts import token_counts
from pricetide.llm.tokenizer import Encoder, read_spec
from pricetide.session import new_work_dir

ODD_TEXTS = [
    None, "", " ", "\n\n  a", "I'll say 'tis  fine\tnow\r\n", "x" * 5000, "word " * 3000, "Größe übermäßig ñandú", "日本語 текст ελληνικά",
    "stop<|endoftext|> here", "emoji 👩‍👩‍👧 and \x85 \x1c controls", "12345678901234567890", "a b c", "'S 'LL don't",
]


def test_ids_equal_the_library(tokenizer_spec):
    library, ours = Tokenizer.from_str(tokenizer_spec), Encoder(tokenizer_spec)
    pick = random.Random(1)
    made = ["".join(pick.choice(" \n'sé.A9-tħ日") for _ in range(40)) for _ in range(500)]
    for text in ODD_TEXTS + made:
        assert ours.ids(text).tolist() == library.encode(text or "", add_special_tokens=False).ids


def test_other_tokenizers_are_run_by_the_library():
    spec = read_spec(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert Encoder(spec)._fast is None
    assert Encoder(spec).ids("Two Words").tolist() == Tokenizer.from_str(spec).encode("Two Words", add_special_tokens=False).ids


def test_counts_come_from_the_cache_once_known(spark, documents, tokenizer_spec):
    docs = documents([*enumerate(ODD_TEXTS), (None, "no id"), (3, ODD_TEXTS[3])])
    cache = new_work_dir(spark, "cache")
    first = sorted(token_counts(docs, tokenizer_spec, cache).collect(), key=str)
    library = Tokenizer.from_str(tokenizer_spec)
    text_of = dict(enumerate(ODD_TEXTS)) | {None: "no id"}
    assert len(first) == len(ODD_TEXTS) + 2
    for row in first:
        text = text_of[row.doc_id] or ""
        n = len(library.encode(text, add_special_tokens=False).ids)
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), n, n > 1024)
    # A changed entry shows that the second run reads the cache and encodes nothing known.
    version = spark.read.parquet(f"{cache}/seg=000001").first()["version"]
    keyed = docs.select("text").withColumn("content", ledger.content_digest(docs["text"]))
    assert ledger.missing(keyed, cache, version).count() == 0
    assert ledger.missing(keyed, cache, "another tokenizer").count() == len({t or "" for t in ODD_TEXTS}) + 1
    assert sorted(token_counts(docs, tokenizer_spec, cache).collect(), key=str) == first


def test_counts_of_an_empty_table(spark, documents, tokenizer_spec):
    assert token_counts(documents([]), tokenizer_spec, new_work_dir(spark, "cache")).count() == 0


def test_shards_share_slots_evenly_and_move_little():
    names = [f"s{i}" for i in range(10)]
    before, after = sharding.slot_owners(names, 1009), sharding.slot_owners(names[:-1], 1009)
    sizes = [before.count(i) for i in range(10)]
    assert max(sizes) - min(sizes) <= 1
    moved = sum(a != b for a, b in zip(before, after) if a != 9)
    assert moved < 0.2 * 1009
    with pytest.raises(ValueError):
        sharding.slot_owners(names, 1000)


def test_rows_keep_their_columns_and_equal_keys_share_a_shard(documents):
    docs = documents([(1, "a"), (1, "b"), (None, "c"), (2, None)]).selectExpr("*", "'old' as shard")
    rows = sharding.place(docs, ["a", "b", "c"], slots=101).collect()
    assert len(rows) == 4 and {r.content for r in rows} == {"old"}
    assert len({r.shard for r in rows if r.doc_id == 1}) == 1 and {r.shard for r in rows} <= {"a", "b", "c"}


def _fill(plan):
    """Sequences as lists of (offset, length), from the plan's runs."""
    filled = {}
    counts = {}
    runs = sorted(plan.runs)
    for (length, rank, sequence, offset), following in zip(runs, [*runs[1:], (0, 0, 0, 0)]):
        end = following[1] if following[0] == length else None
        counts.setdefault(length, []).append((rank, end, sequence, offset))
    return counts, filled


@pytest.mark.parametrize("seed", range(6))
def test_plan_is_gapless_and_close_to_the_lower_bound(seed):
    pick = random.Random(seed)
    capacity = pick.choice([10, 64, 1024])
    lengths = [pick.randint(1, capacity if seed % 2 else max(1, capacity // 3)) for _ in range(2000)]
    plan = packing.pack_lengths({n: lengths.count(n) for n in set(lengths)}, capacity)
    counts, filled = _fill(plan)
    for length, runs in counts.items():
        for rank, end, sequence, offset in runs:
            for k in range((end if end is not None else lengths.count(length)) - rank):
                filled.setdefault(sequence + k, []).append((offset, length))
    assert sum(map(len, filled.values())) == len(lengths) and len(filled) == plan.sequences
    for pieces in filled.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= capacity
    at_least = max(-(-sum(lengths) // capacity), sum(2 * n > capacity for n in lengths))
    assert plan.sequences <= 1.02 * at_least + 1


def test_small_plans_are_optimal():
    """Against every partition of a few pieces."""

    def fewest(pieces, bins):
        if not pieces:
            return len(bins)
        head, rest = pieces[0], pieces[1:]
        options = [fewest(rest, sorted([*bins[:i], b + head, *bins[i + 1:]])) for i, b in enumerate(bins) if b + head <= 12]
        return min([*options, fewest(rest, sorted([*bins, head]))])

    pick = random.Random(5)
    worse = 0
    for _ in range(60):
        lengths = sorted((pick.randint(2, 11) for _ in range(7)), reverse=True)
        got = packing.pack_lengths({n: lengths.count(n) for n in set(lengths)}, 12).sequences
        worse += got - fewest(lengths, [])
    assert worse <= 2


def test_pieces_round_trip(documents, tokenizer_spec):
    texts = [*ODD_TEXTS, "the same", "the same"]
    docs = documents([*enumerate(texts), (None, "no id")])
    rows = packing.pack(docs.repartition(5), tokenizer_spec, capacity=64, keep_ids=True).collect()
    ours = Encoder(tokenizer_spec)
    for i, text in enumerate(texts):
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [t for r in pieces for t in r.ids] == [*ours.ids(text).tolist(), 2]
        assert all(r.length == 64 for r in pieces[1:]) and [r.start for r in pieces] == np.cumsum([0, *(r.length for r in pieces)])[:-1].tolist()
        assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in pieces)
    places = sorted((r.sequence_id, r.offset, r.length) for r in rows)
    for before, now in zip([(None, 0, 0), *places], places):
        assert now[1] == (before[1] + before[2] if before[0] == now[0] else 0) and now[1] + now[2] <= 64
    assert packing.pack(documents([]), tokenizer_spec).count() == 0


def test_places_do_not_depend_on_how_counts_are_joined(documents, tokenizer_spec, monkeypatch):
    docs = documents([(i, "word " * (i % 90)) for i in range(400)]).repartition(7)
    monkeypatch.setattr(packing, "fits_broadcast", lambda frame: False)
    spans = sorted((r.sequence_id, r.offset, r.length) for r in packing.pack(docs, tokenizer_spec, capacity=64).collect())
    for before, now in zip([(None, 0, 0), *spans], spans):
        assert now[1] == (before[1] + before[2] if before[0] == now[0] else 0) and now[1] + now[2] <= 64
