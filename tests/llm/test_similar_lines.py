"""Line links against the edit distance of all pairs."""

import random
from pathlib import Path

from marketlane.functions.lineage import checkpoint_dir
from marketlane.llm.similar_lines import line_members, similar_lines


def distance(a, b):
    last = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        last = row
    return last[-1]


def run(spark, rows):
    return similar_lines(spark.createDataFrame([(*r, "x", 0) for r in rows], "doc_id long, text string, line string, links int")).collect()


def test_matches_all_pairs(spark):
    """Made-up lines with zero to four random edits each."""
    rng = random.Random(6)
    lines = []
    for _ in range(50):
        base = "".join(rng.choice("abcdeé ") for _ in range(rng.choice([rng.randrange(3, 14), rng.randrange(14, 60)]))).strip() or "a"
        for _ in range(8):
            line = list(base)
            for _ in range(rng.randrange(5)):
                k = rng.randrange(len(line) + 1)
                line[k:k + rng.randrange(2)] = rng.choice(["", "x", "e"])
            lines.append("".join(line).strip(" "))
    lines = [x for x in lines if x]
    got = {r.line: r for r in run(spark, [(i, "\n".join(lines[i:i + 4])) for i in range(0, len(lines), 4)])}
    distinct = sorted(set(lines))
    near = {a: {b for b in distinct if a != b and distance(a, b) <= min(2, len(a) // 5, len(b) // 5)} for a in distinct}
    assert got.keys() == near.keys() and sum(map(len, near.values())) > 200
    for a in distinct:
        reached, new = {a}, {a}
        while new:
            new = set().union(*(near[x] for x in new)) - reached
            reached |= new
        assert (got[a].links, got[a].class_line, got[a].copies) == (len(near[a]), min(reached), lines.count(a))


def test_odd_rows(spark):
    line = "this line has more than thirty letters"
    long = "word " * 8000
    rows = [(1, None), (2, ""), (3, "\n\n \t\r\n"), (4, line), (4, line), (None, line + "!"), (5, f"{line}\r\nshort"), (6, "shorts"),
            (7, long), (8, long + "s")]
    got = {r.line[:40]: (r.copies, r.first_doc, r.links) for r in run(spark, rows)}
    assert got[line] == (3, 4, 1) and got[line + "!"] == (1, None, 1)
    assert got["short"] == (1, 5, 1) and got["shorts"] == (1, 6, 1) and len(got) == 5
    assert run(spark, []) == []


def test_every_document_of_a_line_is_named(spark):
    line = "this line stands in more than one document"
    docs = [(3, f"{line}\nonly here, in the third of all documents"), (1, f"{line}!\n{line}!"), (2, f" {line}"), (2, line), (None, line)]
    rows = line_members(spark.createDataFrame([(*r, 0) for r in docs], "doc_id long, text string, links int")).collect()
    held = {(r.doc_id, r.line): (r.class_line, r.kept) for r in rows}
    assert len(rows) == len(held) and held == {
        (1, line + "!"): (line, False), (2, line): (line, True), (3, line): (line, False), (None, line): (line, False),
        (3, "only here, in the third of all documents"): ("only here, in the third of all documents", True)}


def test_short_lines_are_compared(spark):
    rows = [(1, "Copyright 2021 Example Ltd\nPage 1\nyes"), (2, "Copyright 2022 Example Ltd\nPage 2\nyet")]
    assert {r.line: r.links for r in run(spark, rows)} == {
        "Copyright 2021 Example Ltd": 1, "Copyright 2022 Example Ltd": 1, "Page 1": 1, "Page 2": 1, "yes": 0, "yet": 0}


def test_edits_at_any_place_and_length_are_found(spark):
    """Made-up lines of every length up to 300, each with copies that lost, gained or changed characters near its ends."""
    rng = random.Random(7)
    variants = {}
    for chars in range(6, 301):
        line = "".join(rng.choice("abcdefghijklmnopqrstuvwxyzé😀") for _ in range(chars))
        one = [line[1:], line[:-1], "#" + line, line + "#", line[:chars // 2] + line[chars // 2 + 1:]]
        two = [line[1:-1], "#" + line + "#", "#" + line[:-1], line[1:] + "#", line[2:], line[:-2], "##" + line, "#" + line[1:-1] + "#"]
        variants[line] = {x for x in one + (two if chars >= 12 else []) if x != line}
    got = {r.line: r for r in run(spark, [(i, "\n".join([x, *others])) for i, (x, others) in enumerate(variants.items())])}
    for line, others in variants.items():
        assert got[line].links >= len(others)
        assert {got[x].class_line for x in others} == {got[line].class_line}


def test_lines_without_company_are_not_stored(spark):
    """Made-up lines of random letters, of which only one has a similar one."""
    def stored():
        return sum(f.stat().st_size for f in Path(checkpoint_dir(spark).removeprefix("file:")).rglob("*.parquet"))

    rng = random.Random(8)
    lines = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=400)) for _ in range(3000)]
    before = stored()
    rows = run(spark, [(i, line) for i, line in enumerate([*lines, lines[0] + "!"])])
    assert len(rows) == 3001 and sum(r.links for r in rows) == 2
    assert stored() - before < sum(map(len, lines)) / 10
