import random

import xxhash
from sondeqc.llm.simhash import fingerprint, fingerprints, links, near_duplicates


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\v\f\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def classes(values, radius):
    """Smallest id reachable over links, by trying every pair."""
    label = {i: i for i in values}
    changed = True
    while changed:
        changed = False
        for a, x in values.items():
            for b, y in values.items():
                if (x ^ y).bit_count() <= radius and label[a] < label[b]:
                    label[b], changed = label[a], True
    return label


def test_fingerprint_follows_its_definition():
    texts = [None, "", " \n", "One", "one TWO", "a b c", "a b c " * 50, "É È   x\x1cy z", "w " * 70000]
    assert [fingerprint(t) for t in texts] == [plain_fingerprint(t) for t in texts]


def test_links_join_exactly_the_fingerprints_within_the_radius(spark):
    draw = random.Random(1)
    values = {}
    for base in [draw.getrandbits(64) for _ in range(30)]:
        x = base
        for _ in range(12):  # chains and bushes of one to five changed bits
            values[len(values)] = x
            x = draw.choice([x, base]) ^ sum({1 << draw.randrange(64) for _ in range(draw.randint(1, 5))})
    values = {i: x for x, i in {x: i for i, x in values.items()}.items()}
    rows = [(i, x - (1 << 64) if x >> 63 else x) for i, x in values.items()]
    for radius in (1, 2, 3, 4):
        found = links(spark.createDataFrame(rows, "node long, fingerprint long"), radius).collect()
        assert all((values[r.a] ^ values[r.b]).bit_count() <= radius for r in found)
        label = {i: i for i in values}
        for _ in values:
            before = dict(label)
            for r in found:
                label[r.a] = label[r.b] = min(label[r.a], label[r.b])
            if before == label:
                break
        assert label == classes(values, radius)


def test_documents_fall_into_the_classes_of_the_plain_method(spark, corpus):
    draw = random.Random(2)
    rows = [(7, None), (3, ""), (9, "\n"), (50, "same text here"), (51, "same text here"), (None, "no id")]
    for i in range(20):
        text = [f"w{draw.randrange(500)}" for _ in range(200)]
        for j in range(4):
            rows.append((100 + 10 * i + j, " ".join(text)))
            text[draw.randrange(200)] = "changed"
    docs = corpus(rows).selectExpr("*", "1 as node", "2 as fingerprint")
    found = {r.doc_id: r.component_id for r in near_duplicates(docs).collect()}
    assert found == classes({i: plain_fingerprint(t) for i, t in rows if i is not None}, 3)


def test_empty_table(spark, corpus):
    assert near_duplicates(corpus([])).count() == 0
    assert fingerprints(corpus([])).count() == 0
