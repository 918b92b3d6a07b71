"""Near-duplicate groups, quality rules and benchmark leaks against brute force on small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from shoplake.llm import decontaminate, jaccard, quality_rules

SCHEMA = "doc_id long, text string, size string, component string"


def near_copies(seed: int) -> list[tuple[int | None, str | None]]:
    """Groups of edited copies, exact copies, texts that share a passage, and odd rows; all made up."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    passage = [rng.choice(words) for _ in range(30)]
    rows: list[tuple[int | None, str | None]] = []
    for _ in range(12):
        base = [rng.choice(words) for _ in range(rng.randint(8, 120))]
        for _ in range(rng.randint(1, 12)):
            copy = list(base)
            for _ in range(rng.randint(0, 1 + len(base) // 15)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append((len(rows), " ".join(copy)))
    for _ in range(20):
        rows.append((len(rows), " ".join([*passage, *(rng.choice(words) for _ in range(rng.randint(2, 40)))])))
    for text in (None, "", " \n", "one", "ONE", "one two", rows[0][1], rows[0][1]):
        rows.append((len(rows), text))
    rows += [(5, rows[5][1]), (5, "another text under the same number here"), (None, rows[7][1]), (None, "alone with no number at all")]
    return rows


def expected_groups(rows) -> Counter:
    sets = []
    for _, text in rows:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    changed = True
    while changed:
        changed = False
        for i in range(len(rows)):
            for j in range(i):
                if sets[i] and sets[j] and group[i] != group[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                    low, high = sorted((group[i], group[j]))
                    group = [low if g == high else g for g in group]
                    changed = True
    least = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in set(group)}
    return Counter((rows[i][0], len(sets[i]), least[group[i]]) for i in range(len(rows)))


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_equal_brute_force(spark, seed):
    rows = near_copies(seed)
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in rows], SCHEMA).repartition(3)
    found = Counter(tuple(r) for r in jaccard.link_documents(docs).select("row", "size", "component").collect())
    assert found == expected_groups(rows)


def test_groups_of_an_empty_table(spark):
    assert jaccard.link_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def rule_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall("[^\x20\x09-\x0d]+", text)
    windows = Counter(zip(words, words[1:], words[2:], strict=False))
    covered = {i + k for i in range(len(words) - 2) for k in range(3) if windows[tuple(words[i:i + 3])] > 1}
    lines = [line for line in text.split("\n") if line.split()]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_quality_rules(spark):
    rng = random.Random(4)
    clean = [" ".join(rng.choice(["river", "stone", "apple", "green", "walks", "under", "seven"]) + str(rng.randint(0, 99)).translate(str.maketrans("0123456789", "abcdefghij"))
                      for _ in range(80)) for _ in range(60)]
    junk = [" ".join(w + "***" for w in t.split()) for t in clean[:8]] + [t.upper() for t in clean[8:14]] + ["spam ham egg " * 40]
    odd = [None, "", "\t\n", "a b c a b c", "é \U0001f600 x\nx\n\nx\n y", "a  a a a a\x0ba", "line one\nline one\nline two"]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate([*clean, *junk, *odd, clean[0]])], "doc_id long, text string, quality_rules string")
    rows = quality_rules.score_quality(docs).collect()
    assert len(rows) == docs.count()
    for row in rows:
        q = row.quality_rules
        assert (q.n_words, q.word_chars, q.n_symbols, q.n_dup_lines, q.n_repeat_words) == rule_counts(row.text), row.text
        assert q.kept == (row.text in clean)
    assert quality_rules.score_quality(docs.limit(0)).count() == 0


def test_leaks_found_after_edits(spark):
    rng = random.Random(9)
    words = [f"v{i}" for i in range(3000)]
    items = [" ".join(rng.choice(words) for _ in range(rng.randint(15, 40))) for _ in range(12)]
    docs, leaked = [], {}
    for i in range(80):
        text = [rng.choice(words) for _ in range(200)]
        if i % 4 == 0:
            copy = items[i // 4 % 12].upper().split()
            for _ in range(len(copy) // 8):
                copy[rng.randrange(len(copy))] = "changed"
            del copy[len(copy) // 2]
            text[60:60] = copy
            leaked[i] = i // 4 % 12
        docs.append((i, " ".join(text), 1.0))
    docs += [(100, None, 0.0), (101, "", 0.0), (102, items[3], 0.0), (102, items[3], 0.0)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, similarity double")
    bench = spark.createDataFrame([*enumerate(items), (50, None), (51, ""), (52, "two words")], "item_id long, text string")
    for block in (5, 1000):
        found = [(r.id, r.item) for r in decontaminate.find_leaks(frame, bench, block=block).collect()]
        assert sorted(found) == sorted([*leaked.items(), (102, 3), (102, 3)])
    assert decontaminate.find_leaks(frame.limit(0), bench).count() == 0
    assert decontaminate.find_leaks(frame, bench.limit(0)).count() == 0


def test_leaks_found_in_many_equal_copies(spark):
    """A copy with one changed word counts however many documents share it."""
    rng = random.Random(10)
    words = [f"v{i}" for i in range(3000)]
    item = [rng.choice(words) for _ in range(24)]
    copy = [*item[:12], "changed", *item[13:]]
    docs = [(i, " ".join([rng.choice(words) for _ in range(50)] + (copy if i < 30 else []))) for i in range(60)]
    found = decontaminate.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(1, " ".join(item))], "item_id long, text string"))
    assert sorted(r.id for r in found.collect()) == list(range(30))


def test_no_copy_is_lost_before_alignment():
    import numpy as np

    rng = random.Random(11)
    found = 0
    for _ in range(3000):
        size = rng.randint(4, 14)
        item = [f"i{rng.randrange(12)}" for _ in range(size)]
        copy = [w for word in item for w in ([word], [word, "x"], ["y"], [], [word])[rng.randrange(5)]]
        text = ["z"] * rng.randint(0, 9) + copy + ["z"] * rng.randint(0, 9)
        items = decontaminate.Items([(1, " ".join(item)), (2, "none of these")])
        words = decontaminate.Items([(1, " ".join(text))]).words[0]
        score = decontaminate.align(words, items.words[0])[0]
        stretches = decontaminate._stretches(words, np.array([0, len(words)]), items, 0.5)
        best = max((s for _, i, a, b in stretches if i == 0 for s, _, _ in decontaminate.passages(words[a:b], items.words[i], 0.5)), default=0)
        assert best == (score / (2 * size) if score >= size else 0), (item, text)
        found += score >= size
    assert found > 500
