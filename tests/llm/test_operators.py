"""The corpus operators against brute force, on small made-up rows with odd ones among them."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F

from billspark.llm import (components, decontaminate, elias_fano, embeddings, language, licenses,
                           lines, ngram_model, quality, sentencepieces, sharding, simhash)

WORDS = "the a river stone walks under green hills and sings of old winter rain by night".split()
# Null, empty, blank, very long and repeated texts, among columns whose names clash.
ODD = [(1, None), (2, ""), (3, " \n "), (4, "word " * 50_000), (5, "word " * 50_000), (None, "some text")]
DOCS = "doc_id long, text string"


def _text(seed: int, words: int = 60) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=words))


def _clashing(spark, rows):
    """Rows with extra columns named like those that the operators use."""
    docs = spark.createDataFrame(rows, DOCS)
    names = ("id", "rest", "runs", "items", "score", "n_lines", "token_ids", "hit_words", "row")
    return docs.selectExpr("*", *[f"'own' AS {name}" for name in names])


def _components(links, ids):
    root = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(90, 99)] + [(7, 7), (None, 3)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {r.id: r.component for r in found.collect()} == (
        dict.fromkeys(range(21), 0) | dict.fromkeys([*range(90, 99), 100], 90))
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_links_of_nodes_with_many_are_spread(spark, monkeypatch):
    monkeypatch.setattr("billspark.llm.rows.FREQUENT", 3)  # only nodes with over a third of all links
    links = [(0, i) for i in range(1, 60)] + [(100, i) for i in range(101, 110)] + [(i, i + 1) for i in range(200, 215)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {r.id: r.component for r in found.collect()} == (
        dict.fromkeys(range(60), 0) | dict.fromkeys(range(100, 110), 100) | dict.fromkeys(range(200, 216), 200))


def test_fingerprint_is_the_majority_of_shingle_hashes():
    text = "Ä river  walks\tBy night and Sings"
    words = [w.encode() for w in "Ä river walks by night and sings".split()]
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(5)]
    expected = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 2)
    assert simhash.fingerprint(text.encode(), 3) == expected
    assert simhash.fingerprint(b" \n", 3) == simhash.fingerprint(None, 3) == 0


@pytest.mark.parametrize("distance", [1, 2, 3, 5])
def test_close_fingerprints_are_linked(spark, distance):
    rng = random.Random(distance)
    prints = {rng.getrandbits(64) for _ in range(20)}
    for _ in range(150):
        value = rng.choice(sorted(prints))
        for bit in rng.sample(range(64), rng.randint(1, distance + 2)):
            value ^= 1 << bit
        prints.add(value)
    prints = sorted(prints)
    rows = [(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(prints)]
    found = components.connected_components(simhash.close_links(
        spark.createDataFrame(rows, "node long, fingerprint long"), distance))
    links = [(i, j) for i, j in combinations(range(len(prints)), 2)
             if (prints[i] ^ prints[j]).bit_count() <= distance]
    expected = _components(links, range(len(prints)))
    got = {r.id: r.component for r in found.collect()}
    assert {i: got.get(i, i) for i in expected} == expected


def test_one_of_each_group_of_near_copies_stays(spark):
    docs = _clashing(spark, ODD + [(10, _text(1)), (11, _text(1)), (12, _text(2))])
    kept = simhash.keep_one_of_each(docs)
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 4, 10, 12]
    assert kept.columns == docs.columns


def test_copies_are_told_apart_by_id_and_text(spark):
    # A repeated row, and an id that stands on a copy and on a text of its own.
    rows = [("b", _text(1)), ("b", _text(1)), ("c", _text(1)), ("c", _text(2)), (None, _text(1)), (None, _text(1))]
    docs = spark.createDataFrame(rows, "doc_id string, text string")
    kept = [(r.doc_id, r.text) for r in simhash.keep_one_of_each(docs).collect()]
    assert sorted(kept, key=str) == sorted([("b", _text(1)), ("c", _text(2))] + 2 * [(None, _text(1))], key=str)
    found = [(r.id, r.component_id) for r in simhash.near_duplicates(docs).collect()]
    assert sorted(found, key=str) == sorted([("b", "b")] * 2 + [("c", "b"), ("c", "c")] + [(None, None)] * 2, key=str)


def test_rows_of_one_id_lose_their_own_lines_only(spark):
    shared = "This line is in many documents."
    docs = [(1, f"{shared}\nfirst"), (1, f"second\n{shared}"), (1, f"second\n{shared}"), (2, shared), (3, shared)]
    got = lines.drop_repeated_lines(spark.createDataFrame(docs, DOCS)).collect()
    assert sorted((r.doc_id, r.text, r.n_dropped) for r in got) == [
        (1, "first", 1), (1, "second", 1), (1, "second", 1), (2, "", 1), (3, shared, 0)]


def test_shared_lines_stay_in_the_last_document_only(spark):
    shared = "This line is in many documents."
    docs = _clashing(spark, ODD + [(i, f"own {i}\n {shared.upper()}\t\nshort") for i in range(10, 14)])
    got = {r.doc_id: r for r in lines.drop_repeated_lines(docs).collect()}
    assert got[10].text == "own 10\nshort" and (got[10].n_lines, got[10].n_dropped) == (3, 1)
    assert got[13].text == f"own 13\n {shared.upper()}\t\nshort" and got[13].n_dropped == 0
    assert (got[1].text, got[2].text, got[3].text, got[None].text) == (None, "", " \n ", "some text")


def test_frequent_and_rare_lines_are_dropped_alike(spark, monkeypatch):
    monkeypatch.setattr("billspark.llm.rows.FREQUENT", 2)  # only lines with over half of all copies
    common, rare = "A line in every document here.", "A line in three documents here."
    docs = [(i, "\n".join([common, f"own {i}"] + [rare, rare] * (i < 3))) for i in range(9)]
    got = {r.doc_id: r.text for r in lines.drop_repeated_lines(spark.createDataFrame(docs, DOCS)).collect()}
    kept = {i: [f"own {i}"] for i in range(9)}
    kept[2] += [rare, rare]
    kept[8].insert(0, common)
    assert got == {i: "\n".join(parts) for i, parts in kept.items()}


def test_benchmark_passages_are_found_in_any_block(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", 1)  # an automaton for each item
    items = spark.createDataFrame([(1, _text(5, 30)), (2, "Short ITEM"), (3, None), (4, "?!")],
                                  "item_id long, text string")
    part = _text(5, 30).upper().replace(" ", ", ").split(", ")
    docs = _clashing(spark, ODD + [(10, f"x y {', '.join(part[3:15])} z short-item"), (11, _text(6))])
    got = {r.doc_id: r for r in decontaminate.mark_benchmark_passages(docs, items).collect()}
    assert (got[10].n_words, got[10].n_hit, got[10]["items"]) == (17, 14, ["1", "2"])
    assert [tuple(run) for run in got[10].hit_words] == [(2, 14), (15, 17)]
    text = f"x y {', '.join(part[3:15])} z short-item"
    assert [text[a:b] for a, b in got[10].hit_chars] == [", ".join(part[3:15]), "short-item"]
    assert [got[i].n_hit for i in (1, 2, 3, 4, None, 11)] == [0] * 6


def test_languages_are_told_apart(spark):
    english, german = "the river walks under green hills", "der fluss fliesst unter grünen hügeln"
    rows = [(i, english if i % 2 else german, "en" if i % 2 else "de") for i in range(20)]
    model = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    docs = _clashing(spark, ODD + [(10, "the green river"), (11, "DER GRÜNE FLUSS"), (12, "12 !?")])
    got = {r.doc_id: r for r in language.identify(docs, model).collect()}
    assert [got[i].lang_pred for i in (10, 11, 12, 1, 2, 3)] == ["en", "de", "und", "und", "und", "und"]
    assert all(0 <= r.score <= 1 for r in got.values())
    nothing = language.train(spark.createDataFrame([], "text string, lang string"))
    assert {r.lang_pred for r in language.identify(docs, nothing).collect()} == {"und"}


def test_quality_learns_from_good_and_unlabelled_text(spark):
    def text(i):
        return _text(i) if i % 4 else " ".join(w.upper() + "!!" for w in _text(i).split())
    docs = spark.createDataFrame([(i, text(i)) for i in range(400)], DOCS)
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(0, 400, 3)] + [(None, 1), (9, None)],
                                   "doc_id long, quality int")
    model = quality.train(docs, labels)
    got = quality.classify(docs, model).collect()
    assert np.mean([r.predicted == int(r.doc_id % 4 > 0) for r in got]) > 0.97
    assert all(0 <= r.score <= 1 for r in quality.classify(_clashing(spark, ODD), model).collect())
    blank = quality.train(docs, labels.limit(0))
    assert quality.classify(docs, blank).select("score").distinct().count() == 1


def test_share_of_good_text_needs_no_bad_labels():
    rng = np.random.default_rng(1)
    for share in (0.2, 0.5, 0.8):
        good, web = rng.standard_normal((2000, 6)), rng.standard_normal((4000, 6))
        web[rng.random(4000) > share] += 3
        assert quality.estimate_prior(good, web) == pytest.approx(share, abs=0.05)


def test_vectors_link_by_cosine(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK", 16)  # so that a bucket is compared in blocks
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((5, 16))
    vectors = [(centres[i % 5] + 0.12 * rng.standard_normal(16)).tolist() for i in range(200)]
    vectors += [vectors[0], vectors[0], None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0]]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    got = {r.id: r for r in embeddings.near_vectors(table, cosine=0.95, recall=0.99999).collect()}
    units = np.array(vectors[:202]) / np.linalg.norm(vectors[:202], axis=1, keepdims=True)
    close = units @ units.T >= 0.95
    links = [(i, j) for i, j in combinations(range(202), 2) if close[i, j]]
    expected = _components(links, range(202))
    assert len(got) == len(vectors)
    assert sum(got[i].n_links for i in range(202)) >= 0.999 * 2 * len(links)
    assert all(got[i].n_links <= close[i].sum() - 1 for i in range(202))
    assert [got[i].component_id for i in range(202)] == [expected[i] for i in range(202)]
    assert all((got[i].n_links, got[i].component_id) == (0, i) for i in range(202, 208))


def test_equal_sizes_are_scheduled_like_single_ones():
    rng = random.Random(1)
    for shards in (1, 3, 8):
        sizes = sorted(((s, rng.randint(1, 40)) for s in {rng.randint(1, 90) for _ in range(12)}), reverse=True)
        sizes.insert(0, (900, 1))
        loads = [0] * shards
        for size, count in sizes:
            for _ in range(count):
                loads[loads.index(min(loads))] += size
        plan = sharding.schedule(sizes, shards)
        assert sorted(sum(s * taken[i] for (s, _), taken in zip(sizes, plan))
                      for i in range(shards)) == sorted(loads)


def test_shards_keep_equal_texts_together(spark):
    docs = _clashing(spark, ODD + [(i, _text(i % 40)) for i in range(10, 200)])
    got = sharding.assign_shards(docs, shards=3).collect()
    texts = {r.doc_id: r.text for r in docs.collect()}
    homes = {}
    for r in got:
        homes.setdefault(texts[r.id], set()).add(r.shard)
    assert len(got) == len(texts) and all(len(shards) == 1 for shards in homes.values())
    for shard in range(3):
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_tokens_equal_the_library_and_decode_to_the_text(spark, piece_model):
    rng = random.Random(4)
    rows = [(i, "".join(rng.choices("ab  \n\tthe é世界9\x00", k=rng.randint(0, 40)))) for i in range(300)]
    docs = _clashing(spark, ODD + rows + [(400, "a ▁ mark")])
    coded = sentencepieces.encode(docs, piece_model)
    library = sentencepiece.SentencePieceProcessor(model_file=piece_model)
    for row in sentencepieces.decode(coded, piece_model).collect():
        assert row.decoded == row.text
        if row.text is not None and row.doc_id != 400:
            assert row.token_ids == library.encode(row.text)


def test_best_sum_of_scores_wins_without_merges():
    pieces = [("<unk>", 0.0, 2), (" ", -5.0, 1), (" a", -2.0, 1), ("a", -3.0, 1), ("ab", -2.5, 1),
              ("b", -3.0, 1), (" ab", -6.0, 1), ("ba", -2.0, 1)]
    vocabulary = sentencepieces.Vocabulary(pieces, merges=False)

    def best(word):
        ways = [(0.0, ())] if not word else [
            (pieces[i][1] + score, (i, *rest)) for name, i in vocabulary.ids.items()
            if word.startswith(name) for score, rest in [best(word[len(name):])]]
        return max(ways, default=(-math.inf, ()))

    words = sorted({" " + "".join(random.Random(i).choices("ab", k=i % 9 + 1)) for i in range(60)})
    for word, ids in vocabulary.encode_words(words):
        assert sum(pieces[i][1] for i in ids) == pytest.approx(best(word)[0])


def test_elias_fano_finds_and_reads():
    rng = np.random.default_rng(0)
    for size, top in ((0, 1), (1, 5), (900, 1000), (1000, 10 ** 6), (50, 10 ** 14)):
        values = np.unique(rng.integers(0, top, size))
        coded = elias_fano.EliasFano(elias_fano.encode(values))
        places = {int(v): i for i, v in enumerate(values)}
        asked = np.concatenate([values, values + 1, [0, top + 7]]).astype(np.int64)
        assert coded.find(asked).tolist() == [places.get(int(v), -1) for v in asked]
        assert coded.get(np.arange(len(values))).tolist() == values.tolist()


def test_words_forgotten_on_the_way_change_no_token(spark, piece_model, monkeypatch):
    # Made-up texts without spaces, each a single long word, among common ones.
    texts = [_text(i) if i % 2 else _text(i).replace(" ", "") * 20 for i in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS).coalesce(1)
    found = lambda: {r.doc_id: r.token_ids for r in sentencepieces.encode(docs, piece_model).collect()}
    whole = found()
    monkeypatch.setattr(sentencepieces, "_PART", 500)
    monkeypatch.setattr(sentencepieces, "_KEPT_BYTES", 5000)
    assert found() == whole and len(whole) == 40


def test_model_probabilities_add_up_to_one():
    texts = [_text(i, 20).encode() for i in range(50)]
    counted = ngram_model.Block.of(texts, [True] * len(texts))
    trie = ngram_model.TriePart([(counted.contexts, counted.sizes, counted.words, counted.times, counted.counts)])
    assert (trie.tokens, trie.types) == (50 * 21, len(set(b" ".join(texts).split())) + 1)
    everything = [*set(b" ".join(texts).split()), b"", b"unknown"]
    for context in ([], [b"river"], [b"green", b"hills"], [b"unknown", b"night"]):
        chances = []
        for word in everything:
            block = ngram_model.Block.of([b" ".join([*context, word])], [False])
            found = trie.find(block.contexts, block.sizes, block.words)
            chances.append(10 ** block.log_tokens(*found, trie.tokens, trie.types)[1][len(context)])
        assert sum(chances) == pytest.approx(1, abs=1e-9)


def _plain_scores(text, training):
    """All columns of a text's score, from plain counts of all n-grams."""
    counts, follows = Counter(), defaultdict(set)
    for words in training:
        words = ["", *words.split(), ""]
        for n in (1, 2, 3):
            for i in range(n == 1, len(words) - n + 1):
                gram = tuple(words[i:i + n])
                counts[gram] += 1
                follows[gram[:-1]].add(gram[-1])
    total, types = sum(n for gram, n in counts.items() if len(gram) == 1), len(follows[()])
    words, log, base = ["", *text.split(), ""], 0, 0
    for i in range(1, len(words)):
        base += math.log10((counts[words[i],] + 0.1) / (total + 0.1 * (types + 1)))
        chance = (max(counts[words[i],] - 0.75, 0) + 0.75 * types / (types + 1)) / total
        chance = (counts[words[i - 1], words[i]] + 500 * chance) / (counts[words[i - 1],] + 500)
        pair = tuple(words[i - 2:i]) if i > 1 else ()
        if pair and counts[pair]:
            chance = (max(counts[*pair, words[i]] - 0.75, 0) + 0.75 * len(follows[pair]) * chance) / counts[pair]
        log += math.log10(chance)
    known = sum(counts[word,] > 0 for word in words[1:])
    return [len(words) - 1, known, total, pytest.approx(base), pytest.approx(log)]


def test_rare_ngrams_count_in_a_large_corpus(spark, monkeypatch):
    # 600,000 tokens, so what occurs once has a share far below 2^-18.
    monkeypatch.setattr(ngram_model, "_PART", 1 << 18)
    monkeypatch.setattr(ngram_model, "_BLOCK", 1 << 18)
    training = [_text(i, 300) for i in range(2000)] + ["winter stone zebra crossing", "rain zebra crossing ahead"]
    docs = ["winter stone zebra crossing", "stone zebra ahead", "river unseen river", _text(5, 300), ""]
    wanted = {f"d{i}": _plain_scores(text, training) for i, text in enumerate(docs)}
    frame = lambda texts, first: spark.createDataFrame(
        [(f"d{i}", text) for i, text in enumerate(texts, first)], "doc_id string, text string")
    asked, others = frame(docs, 0), frame(training, 100)
    assert {r.id: list(r)[1:] for r in ngram_model.score(asked, others).collect()} == wanted
    together = ngram_model.score(asked.union(others), F.length("doc_id") > 2)
    assert {r.id: list(r)[1:] for r in together.where("length(id) = 2").collect()} == wanted


def test_rows_in_another_order_are_noticed(spark):
    docs = spark.createDataFrame([(i, _text(i)) for i in range(400)], DOCS).repartition(2)
    with pytest.raises(Exception, match="another order"):
        ngram_model.score(docs.orderBy(F.rand()), F.lit(True)).collect()


def test_scores_of_odd_texts(spark):
    training = spark.createDataFrame([(i, _text(i)) for i in range(30)], DOCS)
    got = {r.id: r for r in ngram_model.score(_clashing(spark, ODD), training).collect()}
    assert [got[i].n_tokens for i in (1, 2, 3, 4, None)] == [1, 1, 1, 50_001, 3]
    assert got[4].n_known == 1 and got[4].score == pytest.approx(got[5].score)
    assert all(r.score < 0 and r.base_score < 0 for r in got.values())


def test_licences_are_found_wherever_they_stand(spark):
    rows = []
    for i, notice in enumerate(licenses.NOTICES.values()):
        for before in range(8):
            rows.append((100 * i + before + 10, f"{_text(i, before)} {notice} {_text(i + 1, 9)}"))
    docs = _clashing(spark, ODD + rows)
    got = licenses.find_licenses(docs, licenses.notices(spark)).collect()
    found = {(r.id, r.license) for r in got}
    wanted = {(doc, name) for i, name in enumerate(licenses.NOTICES)
              for doc in range(100 * i + 10, 100 * i + 18)}
    assert len(wanted - found) <= 0.02 * len(wanted)
    assert {doc for doc, _ in found} <= {doc for doc, _ in wanted}


def test_notices_of_one_shingle_are_found_whatever_their_hash(spark):
    # Made-up notices of five words.
    notices = [(f"n{i}", f"terms {i} apply to this") for i in range(60)]
    templates = spark.createDataFrame(notices, "license string, notice string")
    hashes = templates.select(licenses.shingles(F.col("notice"))[0].alias("h")).collect()
    assert 15 < sum(r.h < 0 for r in hashes) < 45
    rows = [(100 * i + k, f"{_text(100 * i + k, 5 + k)} {notice} {_text(i, 9)}")
            for i, (_, notice) in enumerate(notices) for k in range(10)]
    found = licenses.find_licenses(spark.createDataFrame(rows, DOCS), templates).collect()
    assert {r.license for r in found if r.license == f"n{r.id // 100}"} == {name for name, _ in notices}
    assert len(found) >= 0.97 * len(rows)


def test_empty_tables_give_empty_results(spark, piece_model):
    docs = spark.createDataFrame([], DOCS)
    items = spark.createDataFrame([], "item_id long, text string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    for result in (simhash.near_duplicates(docs), lines.drop_repeated_lines(docs),
                   decontaminate.mark_benchmark_passages(docs, items), ngram_model.score(docs, docs),
                   sharding.assign_shards(docs), embeddings.near_vectors(vectors),
                   sentencepieces.encode(docs, piece_model),
                   licenses.find_licenses(docs, licenses.notices(spark))):
        assert result.count() == 0
