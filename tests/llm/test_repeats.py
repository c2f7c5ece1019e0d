import hashlib
import random

import pytest

from riskweave.llm import repeats
from tests.llm.rows import ODD_TEXTS, documents


def plain(rows):
    first = {}
    for i, text in rows:
        raw = (text or "").encode()
        for s in range(len(raw) - 49):
            key = raw[s : s + 50]
            first[key] = min(first.get(key, repeats.LAST), repeats.LAST if i is None else i)
    for i, text in rows:
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for s in range(len(raw) - 49):
            if first[raw[s : s + 50]] < (repeats.LAST if i is None else i):
                gone[s : s + 50] = b"\1" * 50
        spans = sum(1 for j, g in enumerate(gone) if g and not (j and gone[j - 1]))
        yield i or 0, len(raw), sum(gone), spans, hashlib.sha256(bytes(c for c, g in zip(raw, gone, strict=True) if not g)).hexdigest()


@pytest.mark.parametrize("segment", [1 << 20, 300])
def test_against_all_passages(spark, monkeypatch, segment):
    monkeypatch.setattr(repeats, "SEGMENT", segment)
    rng = random.Random(9)
    prose = lambda n: "".join(rng.choice(["the ", "of ", "and ", "é", "xy", "tion ", "q", "\n"]) for _ in range(n))
    shared = [prose(60) for _ in range(8)]
    rows = [(i, prose(rng.randint(0, 60)) + "".join(rng.choice(shared)[rng.randint(0, 40):][: rng.randint(30, 200)] + prose(rng.randint(0, 9)) for _ in range(rng.randint(0, 4)))) for i in range(150)]
    rows += [(500 + i, rows[i % 5][1]) for i in range(40)] + [(3, "a" * 49), (4, "a" * 50), (5, "a" * 51), (6, "b" * 49), (7, "b" * 49), (8, "ab" * 80), (9, "ba" * 70)]
    rows += [(i, text) for i, text in ODD_TEXTS if len(text or "") < 1000]
    rng.shuffle(rows)
    found = repeats.removal_digests(documents(spark, rows).repartition(7)).collect()
    assert sorted((r.doc_id or 0, *r[1:]) for r in found) == sorted(plain(rows))


def test_long_and_empty(spark):
    found = repeats.removal_digests(documents(spark, ODD_TEXTS)).collect()
    assert len(found) == len(ODD_TEXTS) and not any(r.n_removed for r in found)
    assert repeats.removal_digests(documents(spark, [])).count() == 0


def test_texts_that_end_near_the_end_of_a_segment(monkeypatch):
    monkeypatch.setattr(repeats, "SEGMENT", 300)
    text = bytes(random.Random(3).choices(b"abcdefgh", k=700))
    for n in range(50, 700):
        found = {(int(a), int(g)) for _, at, gram, _ in repeats.anchors([text[:n]]) for a, g in zip(at, gram, strict=True)}
        assert found and max(a for a, _ in found) <= n - repeats.GRAM


def test_line_that_very_many_documents_share(spark, monkeypatch):
    compared = []
    monkeypatch.setattr(repeats, "CROWDED", 20)
    rng = random.Random(4)
    words = lambda n: "".join(rng.choice(["the ", "of ", "and ", "xy", "tion ", "q"]) for _ in range(n))
    line = words(40)
    rows = [(i, words(20) + line[rng.randint(0, 9):] + words(20)) for i in range(200)]
    written = repeats.written
    monkeypatch.setattr(repeats, "written", lambda df, job: compared.append(written(df, job)) or compared[-1])
    found = repeats.removal_digests(documents(spark, rows).repartition(5)).collect()
    assert sorted((r.doc_id, *r[1:]) for r in found) == sorted(plain(rows))
    # The passages of the line were named and counted, not compared in one place.
    assert any(df.columns == ["name", "first"] and df.count() for df in compared)
