"""Fingerprint groups against plain versions that compare all pairs."""

import itertools
import random

import pytest
from xxhash import xxh64_intdigest

from reviewlens.llm import simhash, words
from reviewlens.llm.components import connected_components

LOWER = {i: i + 32 for i in range(65, 91)}


def fingerprint(text, size):
    tokens = (text or "").translate(LOWER).encode().split()
    shingles = [b" ".join(tokens[i : i + size]) for i in range(max(1, len(tokens) - size + 1))] if tokens else []
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints, radius=3):
    """Smallest member of each print's group, linking all close pairs."""
    least = {p: p for p in prints}
    for a, b in itertools.combinations(sorted(prints), 2):
        if (a ^ b).bit_count() <= radius and least[a] != least[b]:
            low, high = sorted((least[a], least[b]))
            least = {p: low if q == high else q for p, q in least.items()}
    return least


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_every_close_pair_agrees_under_a_mask(radius):
    """Also under the masks that divide the bits which a mask leaves open."""
    positions = list(range(14))
    masks = simhash.covering_masks(positions, radius)
    assert len(masks) <= 2 ** (radius + 1) - 1
    for differing in itertools.combinations(positions, radius):
        assert any(not any(m >> p & 1 for p in differing) for m in masks)
    left = positions
    for _ in range(3):
        left = max(([p for p in left if not m >> p & 1] for m in simhash.covering_masks(left, radius)), key=len)
    assert 2 ** len(left) <= simhash.CROWD


def test_groups_equal_those_of_all_pairs(spark):
    """Texts with a few changed words, copies, and rows that hold no text."""
    rng = random.Random(3)
    bases = [[f"w{rng.randrange(500)}" for _ in range(300)] for _ in range(12)]
    texts = [None, "", "  \n", "one", "ONE", "one two"]
    for base in bases * 12:
        changed = list(base)
        for _ in range(rng.randrange(3)):
            changed[rng.randrange(300)] = "Other"
        texts.append(rng.choice(" \n").join(changed))
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, texts[-1], "x"), (3, "one", "x")]
    got = simhash.simhash_groups(spark.createDataFrame(rows, "doc_id long, text string, component string"), size=3).collect()
    assert len(got) == len(rows)
    prints = [fingerprint(t, 3) for _, t, _ in rows]
    least, smallest = groups(set(prints)), {}
    for (i, *_), p in zip(rows, prints):
        if i is not None:
            smallest[least[p]] = min(i, smallest.get(least[p], i))
    assert len(smallest) < len(set(prints)) < len(rows)
    want = sorted((str(i), f"{p:016x}", smallest[least[p]]) for (i, *_), p in zip(rows, prints))
    assert sorted((str(r.doc_id), r.fingerprint, r.component_id) for r in got) == want


def test_crowded_buckets_are_divided(spark, monkeypatch):
    """Thousands of fingerprints that share most bits: as few links, and the same groups."""
    rng = random.Random(5)
    base = rng.getrandbits(64)
    prints = {base ^ sum(1 << rng.randrange(20) for _ in range(rng.randrange(9))) for _ in range(900)}
    prints |= {rng.getrandbits(64) for _ in range(100)}
    signed = {p - 2**64 if p >= 2**63 else p: p for p in prints}
    table = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    links = simhash.close_fingerprints(table)
    assert links.count() < 150 * len(prints)
    found = {r.node: r.component for r in connected_components(links).collect()}
    want = groups(prints)
    together = {}
    for s, p in signed.items():
        together.setdefault(want[p], set()).add(found.get(s, s))
    assert all(len(names) == 1 for names in together.values())
    assert len({next(iter(n)) for n in together.values()}) == len(together)


def test_long_text_in_parts(monkeypatch):
    import pyarrow as pa

    text = " ".join(f"W{i % 97}" for i in range(2_000)) + "\t" + "x" * 900
    whole = simhash.fingerprint(pa.array([text], pa.large_string()), 3)
    assert whole == fingerprint(text, 3)
    monkeypatch.setattr(words.parts, "__defaults__", (100,))
    assert simhash.fingerprint(pa.array([text], pa.large_string()), 3) == whole


def test_no_rows(spark):
    assert simhash.simhash_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
