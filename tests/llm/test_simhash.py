from __future__ import annotations

import random
import re

import xxhash

from leadlens.llm import simhash
from leadlens.llm.components import connected_components


def plain_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(values: dict[int, int], bits: int) -> dict[int, int]:
    group = {k: k for k in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if (values[a] ^ values[b]).bit_count() <= bits and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return group


def test_documents_match_a_plain_computation(spark, odd_docs, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    for table in (docs, odd_docs.where("doc_id IS NOT NULL AND doc_id < 10")):
        texts = {r["doc_id"]: r["text"] for r in table.collect()}
        values = {k: plain_fingerprint(t) for k, t in texts.items()}
        groups = plain_components(values, 2)
        got = simhash.near_duplicates(table).collect()
        assert sorted((r[0], r[1], r[2]) for r in got) == sorted((k, f"{v:016x}", groups[k]) for k, v in values.items())


def test_long_texts_are_counted_in_parts(monkeypatch):
    text = " ".join(str(random.Random(5).randrange(50)) for _ in range(500))
    whole = simhash.fingerprint(text)
    monkeypatch.setattr(simhash, "_SHINGLES_AT_ONCE", 7)
    assert simhash.fingerprint(text) == whole == plain_fingerprint(text)


def test_links_reach_every_pair_within_the_radius(spark):
    rng = random.Random(1)
    base = [rng.getrandbits(64) for _ in range(6)]
    values = {b ^ sum(1 << k for k in rng.sample(range(64), rng.choice([0, 1, 2, 3]))) for b in base for _ in range(40)}
    ids = {i: v for i, v in enumerate(sorted(values))}
    rows = [(v - (1 << 64) if v >> 63 else v, i) for i, v in ids.items()]
    links = simhash.fingerprint_links(spark.createDataFrame(rows, "value long, id long"))
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    expected = plain_components(ids, 2)
    assert {i: found.get(i, i) for i in ids} == expected


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(3)
    chain = list(range(100, 160))
    rng.shuffle(chain)
    rows = [*zip(chain, chain[1:]), *((900, k) for k in range(1, 50)), (7, 7), (None, 3), (5, 900)]
    got = dict(tuple(r) for r in connected_components(spark.createDataFrame(rows, "a long, b long")).collect())
    assert got == {**{k: 100 for k in chain}, **{k: 1 for k in [*range(1, 50), 900]}}


def test_rows_without_id_and_empty_tables(odd_docs, no_docs):
    assert simhash.near_duplicates(odd_docs).count() == odd_docs.count()
    assert simhash.near_duplicates(no_docs).count() == 0
