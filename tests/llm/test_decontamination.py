"""Leaked passages against a word-by-word comparison at every alignment."""

import random
import re

from marketlane.llm.decontamination import find_leaks

DOCS, ITEMS = "doc_id long, text string, item_id string, seed int", "item_id long, text string, doc_id int"


def words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def leaked(doc, item):
    d, q = words(doc), words(item)
    if len(q) < 13:
        return len(q) >= 5 and any(d[i:i + len(q)] == q for i in range(len(d)))
    for shift in range(-len(q) + 13, len(d) - 12):
        same = [d[shift + j] == q[j] for j in range(len(q)) if 0 <= shift + j < len(d)]
        if any(sum(same[i:i + 13]) >= 11 for i in range(len(same) - 12)):
            return True
    return False


def found(spark, docs, items):
    return find_leaks(spark.createDataFrame([(i, t, "x", 0) for i, t in docs], DOCS),
                      spark.createDataFrame([(i, t, 0) for i, t in items], ITEMS)).collect()


def test_matches_every_alignment(spark):
    """Made-up passages, whole, cut and with replaced words, inside made-up documents."""
    rng = random.Random(3)
    text = lambda n: [f"w{rng.randrange(300)}" for _ in range(n)]
    items = [(k, " ".join(text(rng.choice([4, 5, 9, 12, 13, 20, 45])))) for k in range(30)]
    docs = []
    for i in range(150):
        part = rng.choice(items)[1].split()
        lo = rng.randrange(max(1, len(part) - 12))
        part = [w if rng.random() > 0.12 else "new" for w in part[lo:lo + rng.choice([12, 13, 14, 50])]]
        docs.append((i, " ".join(text(rng.randrange(40)) + part + text(rng.randrange(40)))))
    got = {(r.doc_id, r.item_id) for r in found(spark, docs, items)}
    assert got == {(i, k) for i, d in docs for k, q in items if leaked(d, q)}
    assert len(got) > 30


def test_reports_where_the_passage_is(spark):
    item = " ".join(f"q{i}" for i in range(20))
    row, = found(spark, [(7, "Start here: " + item.replace("q4", "other").upper() + "; end.")], [(1, item)])
    assert (row.doc_id, row.item_id, row.doc_word, row.item_word, row.n_words, row.n_equal) == (7, 1, 2, 0, 20, 19)


def test_short_items_leak_whole(spark):
    # Made-up questions.
    items = [(1, "What do owls eat at night?"), (2, "Who?"), (3, "one two three four five six seven eight nine ten eleven, twelve. 13")]
    docs = [(1, "Quiz: what do owls eat at night"), (2, "what do owls eat at noon"), (3, "eat at night what do owls"), (4, "Who?"),
            (5, '"one two three four five six seven eight nine ten eleven"')]
    assert [tuple(r) for r in found(spark, docs, items)] == [(1, 1, 1, 0, 6, 6)]


def test_odd_rows(spark):
    item = " ".join(f"q{i}" for i in range(15))
    long = "a " * 30000 + item
    docs = [(1, None), (2, ""), (3, item), (3, item), (3, "other text"), (None, item), (4, long), (5, "q1 q2"), (6, item * 1)]
    items = [(1, item), (1, item), (2, None), (3, ""), (4, "q1 q2 q3"), (None, item)]
    got = [(r.doc_id, r.item_id) for r in found(spark, docs, items)]
    assert sorted(got, key=str) == sorted([(d, i) for d in (3, 4, 6) for i in (1, None)], key=str)
    assert found(spark, [], items) == [] and found(spark, docs, []) == []
