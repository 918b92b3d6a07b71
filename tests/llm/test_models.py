"""Classifiers, language model and personal data on small made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from shoplake.llm import language_model, pii, quality, toxicity

WORDS = ["river", "stone", "apple", "green", "walks", "under", "seven", "window", "garden", "morning", "letter", "paper"]


def made_up(rng: random.Random, size: int) -> list[str]:
    return [rng.choice(WORDS) + rng.choice(["", "s", "ing"]) for _ in range(size)]


def accuracy(scored, truth: dict[int, int]) -> float:
    rows = [(r.id, r.score) for r in scored.collect() if r.id in truth and r.id % 4 == 1]
    assert all(0 <= s <= 1 for _, s in rows)
    return sum((s >= 0.7) == bool(truth[i]) for i, s in rows) / len(rows)


def test_quality_on_held_out_texts(spark):
    rng = random.Random(1)
    docs, truth = [(9001, None, 1), (9002, "", 1), (9003, "x" * 300_000, 1)], {}
    for i in range(600):
        words, truth[i] = made_up(rng, rng.randint(20, 80)), int(i % 3 > 0)
        docs.append((i, " ".join(words) + "." if truth[i] else " | ".join(words), 1))
    labels = spark.createDataFrame([*truth.items(), (None, 1), (3, None), (9001, 0), (9001, 1)], "doc_id long, quality int")
    frame = spark.createDataFrame(docs, "doc_id long, text string, score int")
    scored = quality.score_quality(frame, labels, F.col("doc_id") % 4 != 1)
    assert scored.count() == len(docs)
    assert accuracy(scored, truth) > 0.97
    assert {r.score for r in quality.score_quality(frame, labels.limit(0), F.lit(True)).collect()} == {0.5}
    assert quality.score_quality(frame.limit(0), labels, F.lit(True)).count() == 0


def test_toxicity_sees_through_disguise(spark):
    """The insult is a made-up word."""
    rng = random.Random(2)
    docs, truth = [(9001, None), (9002, "")], {}
    for i in range(900):
        words, truth[i] = made_up(rng, 40), int(i % 3 == 0)
        if truth[i]:
            words[rng.randrange(40)] = rng.choice(["blorgnit", "Blorgnit,"])
        docs.append((i, " ".join(words)))
    plain = " ".join(made_up(rng, 20))
    docs += [(2000 + i, f"{plain} {w} {plain}") for i, w in enumerate(["bl0rgn1t", "b l o r g n i t", "blooorgniiit", "river"])]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    scored = toxicity.score_toxicity(frame, spark.createDataFrame(list(truth.items()), "doc_id long, toxic int"), F.col("doc_id") % 4 != 1)
    assert scored.count() == len(docs)
    assert accuracy(scored, truth) > 0.97
    scores = {r.id: r.score for r in scored.filter("id >= 2000").collect()}
    assert min(scores[i] for i in (2000, 2001, 2002)) > 0.7 > scores[2003]


def test_disguised_words_are_restored():
    """Made-up insults in the spellings that writers use to hide them."""
    import numpy as np
    import pyarrow as pa

    from shoplake.llm.words import chunks

    plain = "what a stupid idiot you are , a bad man and a stupid idiot , you sod . he is a stupid man , an idiot . " * 50
    codes = toxicity.LETTER[[ord(c) for c in plain]]
    restorer = toxicity.Restorer(np.bincount(codes[:-2] * 784 + codes[1:-1] * 28 + codes[2:], minlength=28 ** 3))
    cases = {"stup1d": "stupid", "idi0t": "idiot", "so you idi0t, go": "idiot", "s o d": "sod", "a s t u p i d man": "stupid", "5od": "sod", "s0d!": "sod", "1diot": "idiot", "stuuupid": "stupid"}
    for text, word in cases.items():
        for _, _, texts in chunks(pa.RecordBatch.from_pydict({"text": [text]})):
            found = [w for _, token in toxicity.disguised(texts) for w in restorer.restore(token).split()]
            assert word in found, (text, found)


def test_language_model(spark):
    rng = random.Random(3)
    docs = [(i, " ".join(made_up(rng, rng.randint(1, 60)) + [f"rare{rng.randint(0, 5000)}"])) for i in range(300)]
    docs += [(400, None), (401, " \n"), (7, docs[7][1]), (7, "same number"), (None, "no number")]
    frame = spark.createDataFrame([(i, t, 0.0) for i, t in docs], "doc_id long, text string, score double")
    learn = F.coalesce(F.col("doc_id") % 5 != 2, F.lit(True))
    tokens = [[*(t or "").lower().split(), "\n"] for _, t in docs]
    counts = Counter(w for (i, _), own in zip(docs, tokens, strict=True) if i is None or i % 5 != 2 for w in own)
    total, distinct = sum(counts.values()), len(counts)
    expected = Counter((i, len(own), sum(w in counts for w in own), total, round(sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in own), 6))
                       for (i, _), own in zip(docs, tokens, strict=True))
    rows = language_model.score_texts(frame, learn).collect()
    assert Counter((r.id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in rows) == expected
    held = [r for r in rows if r.id is not None and r.id % 5 == 2]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    assert all(r.score <= 0 for r in rows)
    assert {r.score for r in language_model.score_texts(frame, F.lit(False)).collect()} == {0.0}


def test_language_model_counts_runs_of_rare_words(spark):
    """Every run of up to three words counts, and scores equal a plain reading of the model."""
    rng = random.Random(5)
    pairs = [(f"left{i}", f"right{i}") for i in range(3000)]
    docs = [(i, " ".join(w for p in rng.sample(pairs, 40) for w in p)) for i in range(400)]
    chosen = rng.sample(pairs, 30)
    docs += [(1001, " ".join(w for p in chosen for w in p)), (1002, " ".join([a for a, _ in chosen] + [b for _, b in chosen]))]
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    scores = {r.id: r.score for r in language_model.score_texts(frame, F.col("doc_id") < 1000).collect()}
    assert scores[1001] > scores[1002] + 20

    counts = [Counter(), Counter(), Counter()]
    for i, text in docs:
        words = ["", "", *text.split(), ""]
        for k in range(2, len(words)) if i < 1000 else ():
            for size in range(3):
                counts[size][tuple(words[k - size:k + 1])] += 1
    total, (once, twice) = sum(counts[0].values()), (sum(n == x for n in counts[0].values()) for x in (1, 2))
    discount = once / (once + 2 * twice) if once and twice else 0.5
    for i, text in docs[-5:]:
        words, expected = ["", "", *text.split(), ""], 0.0
        for k in range(2, len(words)):
            n = counts[0][(words[k],)]
            chance = (n - discount if n else discount * len(counts[0])) / total
            for size, strength in enumerate(language_model.STRENGTH, 1):
                context = counts[size - 1][tuple(words[k - size:k])] if k > 2 else counts[0][("",)]
                chance = (counts[size][tuple(words[k - size:k + 1])] + strength * chance) / (context + strength)
            expected += math.log10(chance)
        assert abs(scores[i] - expected) < 1e-6


def test_rising_numbers_round_trip():
    import numpy as np

    rng = np.random.default_rng(5)
    for top in (300, 1 << 20, 1 << 52):
        for size in (0, 1, 2, 5000):
            values = np.unique(rng.integers(0, top, size)).astype(np.uint64)
            assert (language_model.unpack_rising(language_model.pack_rising(values)) == values).all()


def plain_patterns(text: str) -> list[tuple[int, int, int]]:
    """The four patterns by the plainest reading."""
    def luhn(digits: str) -> bool:
        total = 0
        for i, c in enumerate(reversed(digits)):
            value = int(c) * (1 + i % 2)
            total += value - 9 * (value > 9)
        return total % 10 == 0

    found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(x) < 256 for x in m[0].split("."))]
    for kind, pattern, low, high in ((2, r"[0-9]([\x20-]?[0-9])+", 12, 19), (3, r"\+[0-9][\x20().0-9-]+[0-9]", 9, 15)):
        for m in re.finditer(pattern, text):
            digits = re.sub(r"\D", "", m[0])
            if low <= len(digits) <= high and (kind == 3 or luhn(digits)):
                found.append((m.start(), kind, m.end()))
    return [(a, b, k) for a, k, b in sorted(found)]


def test_patterns_equal_plain_reading():
    rng = random.Random(6)
    for _ in range(20_000):
        text = "".join(rng.choice("ab.@@1234567 -+()_é,.12") for _ in range(rng.randint(0, 40)))
        assert pii.pattern_spans(text) == plain_patterns(text), text
    for long in ("a" * 300_000, "1" * 300_000, "1." * 150_000, "+1 " * 100_000, "x@" * 150_000):
        pii.pattern_spans(long)


def test_masking(spark):
    """Names, numbers and passwords are made up."""
    docs = spark.createDataFrame([(1, "mail ann.b@example.com or +1 (555) 555-0100 now", "s"), (2, None, "s"), (3, "", "s"), (4, "nothing at all in 1999", "s"),
                                  (5, "set password=9f8e7d6c5b4a39 here", "s")], "doc_id long, text string, spans string")
    masked = {r.doc_id: r.text for r in pii.mask_personal_data(docs).collect()}
    assert masked == {1: "mail [email] or [phone] now", 2: None, 3: "", 4: "nothing at all in 1999", 5: "set [secret] here"}
    assert pii.mark_personal_data(docs).count() == 5
