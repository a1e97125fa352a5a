"""Near-duplicate groups against all-pairs similarity of full shingle sets."""

import random

import pytest

from marketlane.llm.near_duplicates import near_duplicates

SCHEMA = "doc_id long, text string, component_id string, kept int"


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def brute_force(rows):
    sets = {}
    for doc_id, text in rows:
        if doc_id is not None:
            sets.setdefault(doc_id, []).append(shingles(text))
    label = {i: i for i in sets}
    ids = sorted(sets)
    for i in ids:
        for j in ids:
            if j < i and label[i] != label[j] and any(
                    a and b and 100 * len(a & b) >= 75 * len(a | b) for a in sets[i] for b in sets[j]):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = {k: new if v == old else v for k, v in label.items()}
    return label


def check(spark, rows):
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA)
    out = near_duplicates(df).collect()
    expected = brute_force(rows)
    assert len(out) == len(rows)
    for r in out:
        assert r.component_id == expected.get(r.doc_id)
        assert r.kept == (r.doc_id is None or r.doc_id == r.component_id)
    return out


def edited(rng, words, share):
    return [rng.choice("abcdefgh") * 3 + str(rng.randrange(999)) if rng.random() < share else w for w in words]


def test_edited_copies_match_all_pairs(spark):
    """Made-up texts: families of copies with more and more changed words, around the threshold."""
    rng = random.Random(4)
    rows = []
    for family in range(8):
        base = [f"w{rng.randrange(5000)}" for _ in range(rng.choice([40, 120, 400]))]
        for _ in range(25):
            rows.append((len(rows) * 7, " ".join(edited(rng, base, rng.choice([0, 0.005, 0.02, 0.04, 0.06])))))
    rng.shuffle(rows)
    check(spark, rows)


def test_pairs_at_the_threshold(spark):
    """Made-up pairs of sets that are exactly 75 % alike, and pairs just below that."""
    def pair(start, shared, first, second):
        words = lambda name, n: [f"{name}{start}x{i}" for i in range(n)]
        return " ".join(words("s", shared + 4) + words("a", first)), " ".join(words("s", shared + 4) + words("b", second))

    texts = [*pair(1, 699, 117, 116), *pair(2, 699, 117, 117), *pair(3, 300, 50, 50), *pair(4, 300, 50, 51)]
    sets = list(map(shingles, texts))
    shares = [100 * len(a & b) / len(a | b) for a, b in zip(sets[::2], sets[1::2])]
    assert shares[0] == shares[2] == 75 and 74.7 < min(shares[1], shares[3]) < 75
    out = {r.doc_id: r.component_id for r in check(spark, list(enumerate(texts)))}
    assert out == {0: 0, 1: 0, 2: 2, 3: 3, 4: 4, 5: 4, 6: 6, 7: 7}


def test_odd_rows(spark):
    long = " ".join(str(i) for i in range(30000))
    rows = [(1, None), (2, ""), (3, " \t\n "), (4, "One two"), (5, "one\ttwo"), (6, "one two three"), (7, long),
            (8, long + " end"), (9, "a b c d e"), (9, "a b c d e"), (10, "A B C D E"), (None, "one two"),
            (11, "Été x"), (12, "été x"), (13, "p q r s t u"), (9, "p q r s t u"), (-5, "solo")]
    out = {(r.doc_id, r.n_shingles): r for r in check(spark, rows)}
    assert out[1, 0].kept and out[7, 29996].kept and (4, 1) in out


def test_no_rows(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
    assert len(near_duplicates(spark.createDataFrame([(None, None, None, None)], SCHEMA)).collect()) == 1


@pytest.mark.parametrize("size", [3000])
def test_one_large_group(spark, size):
    """Made-up copies of one text, each with its own changed word: one group, found without pairing its members."""
    base = [f"w{i}" for i in range(60)]
    rows = [(i, " ".join(base[:i % 60] + [f"x{i}"] + base[i % 60 + 1:])) for i in range(size)]
    out = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.component_id for r in out} == {0}
