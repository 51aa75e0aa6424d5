"""Repeating stretches against a search of every period and place."""

import random

import numpy as np
from pyspark.sql import functions as F

from billspark.llm import periodic, queries
from billspark.llm.recompression import Grammar


def _runs(words, least=6, repeats=4):
    """(start, period, length) of all runs, smallest period first where they coincide."""
    found = {}
    for q in range(1, len(words) // repeats + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j - i + q >= max(least, repeats * q):
                found.setdefault((i, j - i + q), q)
            i = j + 1
    return sorted((start, q, length) for (start, length), q in found.items())


def _sequences(rng, n):
    for _ in range(n):
        letters = rng.choice([1, 2, 3, 40])
        words = [rng.randrange(letters) for _ in range(rng.randint(0, 70))]
        at, period = rng.randint(0, len(words)), rng.randint(1, 7)
        yield words[:at] + words[at:at + period] * rng.randint(0, 15) + words[at:]


def test_extensions_are_as_long_as_the_words_agree():
    rng = random.Random(2)
    for _ in range(60):
        texts = list(_sequences(rng, 5))
        sizes = np.array([len(t) for t in texts])
        grammar = Grammar(np.array(sum(texts, []), np.int64), sizes)
        pairs = [(t, *rng.sample(range(len(text)), 2)) for t, text in enumerate(texts) for _ in range(9) if len(text) > 1]
        if not pairs:
            continue
        t, a, b = np.array(pairs).T
        after = grammar.extend(grammar.starts[t] + a, grammar.starts[t] + b)
        before = grammar.extend(grammar.starts[t] + a, grammar.starts[t] + b, back=True)
        agree = lambda x, y: next((i for i, (u, v) in enumerate(zip(x, y)) if u != v), min(len(x), len(y)))
        for k, (text, i, j) in enumerate(pairs):
            words = texts[text]
            assert after[k] == agree(words[i:], words[j:]) and before[k] == agree(words[:i][::-1], words[:j][::-1])


def test_runs_equal_a_search_of_all_places():
    rng = random.Random(4)
    for _ in range(150):
        texts = list(_sequences(rng, rng.randint(1, 9)))
        runs = periodic.runs_of(np.array(sum(texts, []), np.int64), np.array([len(t) for t in texts]))
        want = [[t, *run] for t, text in enumerate(texts) for run in _runs(text)]
        assert runs.tolist() == want


def test_documents_with_odd_texts(spark):
    # Made-up texts; one is long, one row comes twice, and a column is named like one of the operator's.
    texts = [None, "", " \n", "a a a a a", "a a a a a a", "x  y x y\tx y x y z", "ñ " * 9000, "ñ " * 9000, "a\u00a0a " * 6]
    docs = spark.createDataFrame([(i % 7, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    got = periodic.find_runs(docs)
    assert got.columns == ["doc_id", "text", "n_words", "runs", "collapsed"] and got.count() == len(texts)
    for row in got.collect():
        words = (row.text or "").encode().split()
        assert row.n_words == len(words) and [tuple(r) for r in row.runs] == _runs(words)
        if len(words) > 6:
            assert row.collapsed == {"x": "x y z", "ñ": "ñ", "a": "a\u00a0a"}[row.text[0]]
    assert periodic.find_runs(docs.limit(0)).count() == 0


def test_digests_of_repeating_passages(spark):
    import hashlib
    text = "b " + "one two three " * 5 + "b b b b b b"
    rows = spark.createDataFrame([(1, text), (2, "plain words"), (3, None)], "doc_id long, text string")
    found = {r.doc_id: tuple(r)[1:] for r in queries.repeating_passages(rows).collect()}
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert found[1] == (2, 1, 15, 3, 5000, sha("1,15,3\n16,6,1\n"), sha("b one two three b"))
    assert found[2] == (0, None, None, None, None, sha(""), sha("plain words"))
    assert found[3] == (0, None, None, None, None, sha(""), sha(""))
    types = [f.dataType.simpleString() for f in queries.repeating_passages(rows).schema]
    assert types == ["bigint"] * 6 + ["string"] * 2
    assert queries.repeating_passages(rows.where(F.lit(False))).count() == 0
