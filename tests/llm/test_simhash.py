"""Fingerprints and groups against their definitions."""

import random

import xxhash

from tidewake.llm.simhash import near_duplicates


def by_definition(text, shingle=4):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\v\f\r":
        lowered = lowered.replace(c, " ")
    words = [w for w in lowered.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(rows, bits):
    prints = [by_definition(t) for _, t in rows]
    lowest = [d for d, _ in rows]
    changed = True
    while changed:
        changed = False
        for i in range(len(rows)):
            for j in range(i):
                if (prints[i] ^ prints[j]).bit_count() <= bits and lowest[i] != lowest[j]:
                    lowest[i] = lowest[j] = min(lowest[i], lowest[j])
                    changed = True
    return sorted((d, f"{p:016x}", c) for (d, _), p, c in zip(rows, prints, lowest, strict=True))


def test_groups_equal_all_pairs(spark):
    rng = random.Random(1)
    vocabulary = [f"W{i}é" if i % 9 == 0 else f"w{i}" for i in range(300)]
    rows = []
    for i in range(40):
        words = [rng.choice(vocabulary) for _ in range(rng.choice([2, 5, 40, 300]))]
        for k in range(rng.choice([1, 1, 2, 6])):
            changed = list(words)
            if k:
                changed[rng.randrange(len(changed))] = rng.choice(vocabulary)
            rows.append((1000 - len(rows), rng.choice([" ", "\n", " \t "]).join(changed)))
    rows += [(2000, None), (2001, ""), (2002, " \n"), (2003, "one"), (2004, "ONE"), (5, "\x1cone\xa0two")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as print").repartition(3)
    got = sorted(tuple(r) for r in near_duplicates(docs).collect())
    assert got == groups(rows, 4)
    assert len({c for *_, c in got}) < len(rows) - 30


def test_repeated_rows_null_ids_and_empty_table(spark):
    text = " ".join(map(str, range(50)))
    docs = spark.createDataFrame([(3, text), (3, text), (None, text), (None, "alone among these rows")], "doc_id long, text string")
    got = sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in near_duplicates(docs).collect())
    assert got == [(0, 0), (0, 3), (3, 3), (3, 3)]
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_every_distance_up_to_the_limit_is_found(spark):
    from tidewake.llm.simhash import link_fingerprints

    rng = random.Random(4)
    rows = []
    for i in range(300):
        a = rng.getrandbits(64)
        b = a
        for p in rng.sample(range(64), 4 + i % 2):
            b ^= 1 << p
        rows += [(a - (1 << 64) if a >> 63 else a, 2 * i), (b - (1 << 64) if b >> 63 else b, 2 * i + 1)]
    found = {(r["b"], r["a"]) for r in link_fingerprints(spark.createDataFrame(rows, "print long, id long"), 4).collect()}
    found = {tuple(sorted(x)) for x in found}
    assert found == {(2 * i, 2 * i + 1) for i in range(0, 300, 2)}
