"""Document operators on small made-up tables with nulls, empty texts, repeats and clashing column names."""

import hashlib
import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pytest

import corpus_pipeline
from reliefcost.llm import decontamination, fingerprints, licenses, lines, mixing, near_duplicates, queries, sharding
from reliefcost.llm.components import connected_components
from reliefcost.llm.words import Words

SCHEMA = "doc_id long, text string, source string"


def _words(rng, n, vocabulary=4000):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    rows = [(i, "\n".join(_words(rng, rng.randrange(1, 40)) for _ in range(rng.randrange(1, 6))), f"s{i % 3}") for i in range(60)]
    base = _words(rng, 300).split()
    for i in range(60, 80):  # near copies at growing distances
        words = list(base)
        for _ in range((i - 60) // 3):
            words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
        rows.append((i, " ".join(words), "s1"))
    line = "A line that stands in many of the documents, word for word."
    rows += [(i, f"{_words(rng, 5)}\n  {line.upper() if i % 2 else line}\t\n{i}", "s2") for i in range(80, 87)]
    return rows + [(90, None, None), (91, "", "s0"), (92, " \t\n", None), (93, "two words", "s0"), (94, "Two  words", "s0"), (95, "é" * 30000, "s2")]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def folder(spark, documents, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    documents.write.parquet(f"{path}/documents.parquet")
    return path


def test_words_are_ascii_separated():
    words = Words(["Ab c\x0bd", None, "", " ab C ", "é x"])
    assert words.starts.tolist() == [0, 3, 3, 3, 4, 6]
    assert words.hashes[0] != words.hashes[3]


def test_components_match_union_find(spark):
    rng = random.Random(2)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)] + [(i, i + 1) for i in range(400, 460)] + [(7, 7)]
    parent = {n: n for pair in links for n in pair}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {n: root(n) for a, b in links if a != b for n in (a, b)}


def test_near_duplicates_match_brute_force(spark, documents, rows):
    sets = {}
    for i, text, _ in rows:
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    got = {r["doc_id"]: r for r in near_duplicates.near_duplicate_groups(documents).collect()}
    assert {i: (r["n_shingles"], r["component_id"], r["kept"]) for i, r in got.items()} == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}
    assert len(set(group.values())) < len(group) - 5


def test_near_duplicates_in_blocks(spark, documents, monkeypatch):
    whole = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicate_groups(documents).collect()}
    monkeypatch.setattr(near_duplicates, "BLOCK", 4_000)
    monkeypatch.setattr(near_duplicates, "LEADER_BLOCK", 4_000)
    assert {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicate_groups(documents).collect()} == whole


@pytest.mark.parametrize("block", [5_000, 10**6])
def test_blocks_bring_every_open_pair_together(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    rng = random.Random(6)
    seats = [(bucket, i, rng.choice([1, 1, 1, 2, 3 + i]), 1_000) for bucket in range(3) for i in rng.sample(range(60), 30)]
    seats += [(9, i, component, weight) for bucket, i, component, weight in seats if bucket == 0]
    tiles = defaultdict(list)
    for r in near_duplicates._block_tiles(spark.createDataFrame(seats, "bucket long, doc_id long, component long, weight long")).collect():
        tiles[r["place"], r["tile"]].append(r)
    met = Counter()
    for tile in tiles.values():
        others = [r for r in tile if not r["first"]]
        for a in (r for r in tile if r["first"]):
            for b in others or [r for r in tile if r["doc_id"] > a["doc_id"]]:
                met[tile[0]["place"], *sorted((a["doc_id"], b["doc_id"]))] += 1
    expected = {(s, *sorted((i, j))) for s, i, c, _ in seats for t, j, d, _ in seats if s == t < 9 and i != j and c != d}
    assert expected <= set(met)
    assert {place for place, *_ in met} == {0, 1, 2}


def test_groups_whose_least_documents_are_outliers(spark):
    rng = random.Random(8)
    base = _words(rng, 400).split()

    def changed(places):
        words = list(base)
        for place in places:
            words[place] = f"x{rng.randrange(10**6)}"
        return " ".join(words)

    # The first four share about three quarters of their shingles with the rest, too few for a link.
    texts = [changed(range(5 + i, 400, 28)) for i in range(4)] + [changed([7 * i]) for i in range(4, 40)]
    rows = [(i, text, None) for i, text in enumerate(texts)]
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {i: min(i, 4) for i in range(40)}


def test_similarity_estimate():
    rng = np.random.default_rng(3)
    for common in (200, 600, 900):
        a, b, c = (rng.integers(0, 2**63, n, dtype=np.uint64) for n in (common, 1000 - common, 1000 - common))
        sketches = near_duplicates.sketch(np.concatenate([a, b, a, c]), np.array([0, 1000, 2000]))
        greater, less = (sketches[0] > sketches[1]).sum(), (sketches[0] < sketches[1]).sum()
        estimate = near_duplicates.joint_similarity(*(np.array([x]) for x in (1000.0, 1000.0, greater, less)))[0]
        assert abs(estimate - common / (2000 - common)) < 0.12


def test_fingerprints(spark, folder, rows):
    got = {r["doc_id"]: r for r in queries.document_fingerprints(spark, folder).collect()}
    assert sorted(got) == sorted(i for i, _, _ in rows)
    ordered = sorted(rows, reverse=True)
    for (i, text, _), (_, following, _) in zip(ordered, ordered[1:] + ordered[:1], strict=True):
        text, following = text or "", following or ""
        edited = text[: len(text) - len(text) // 2] + following[: len(text) // 2]
        assert got[i]["n_chars"] == len(text)
        assert got[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= got[i]["near_edited"] <= 1
    assert got[93]["fingerprint"] == fingerprints.as_text(fingerprints.fingerprint_texts(["two words"], np.zeros(2**18, np.uint8)))[0]
    assert got[90]["fingerprint"] == got[91]["fingerprint"]
    long = [r for r in got.values() if r["n_chars"] > 500 and r["doc_id"] < 60]
    assert np.mean([r["near_edited"] for r in long]) > np.mean([r["near_next"] for r in long]) + 0.1


def test_repeated_lines_match_brute_force(spark, folder, rows):
    def key(line):
        return line.strip(" \t\n\x0b\x0c\r").encode().lower().decode()

    holders = defaultdict(set)
    for i, text, _ in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    for row in queries.repeated_line_removal(spark, folder).collect():
        text = next(t for i, t, _ in rows if i == row["doc_id"]) or ""
        before = text.split("\n")
        kept = [x for x in before if len(key(x)) < 40 or len(holders[key(x)]) < 5 or max(holders[key(x)]) == row["doc_id"]]
        assert (row["n_lines"], row["n_dropped"]) == (len(before), len(before) - len(kept))
        assert row["kept_sha256"] == hashlib.sha256("\n".join(kept).encode()).hexdigest()


def test_runs_are_compacted(spark, documents):
    runs, once = lines.LineRuns(spark, fanout=2), lines.LineRuns(spark, fanout=9)
    for part in range(5):
        runs.add(documents.where(f"doc_id % 5 = {part}"))
    once.add(documents)
    assert [len(level) for level in runs.levels] == [1, 0, 1]
    assert sorted(runs.repeated(1).collect()) == sorted(once.repeated(1).collect())
    assert lines.LineRuns(spark).repeated(1).isEmpty()


def test_mix_meets_its_targets(spark, documents):
    sizes = documents.select("doc_id", "source", mixing.word_count().alias("size"))
    taken = mixing.taken_copies(sizes, (5, 2, 1)).collect()
    assert sorted(taken) == sorted(mixing.taken_copies(sizes.repartition(7), (5, 2, 1)).collect())
    assert len(taken) == documents.count() and all(0 <= r["copies"] <= 3 for r in taken)
    got, targets = Counter(), {}
    for r in taken:
        got[r["source"]] += r["size"] * r["copies"]
        targets[r["source"]] = r["target"]
    assert sum(targets.values()) == pytest.approx(sum(r["size"] for r in taken))
    for source, target in targets.items():
        assert abs(got[source] - target) <= 0.05 * target + 5, source


def test_targets_are_capped_and_shared_again(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 100), (None, 90)], "source string, size long")
    got = {r["source"]: r["target"] for r in mixing.source_targets(sizes, (5, 2, 1)).collect()}
    # a may grow to 30 only; the other 270 go to b, c and null by 2 : 1 : 5.
    assert got == {"a": pytest.approx(30), "b": pytest.approx(67.5), "c": pytest.approx(33.75), None: pytest.approx(168.75)}


def test_documents_are_taken_as_often_as_they_should(spark):
    sizes = [900, 500, 400, 300, 120, 80]
    rows = [(6 * source + i, f"s{source:03}", size) for source in range(800) for i, size in enumerate(sizes)]
    taken = mixing.taken_copies(spark.createDataFrame(rows, "doc_id long, source string, size long"), (2, 3)).collect()
    for turn, chance in enumerate((0.8, 1.2)):
        for place in range(len(sizes)):
            copies = [r["copies"] for r in taken if int(r["source"][1:]) % 2 == turn and r["doc_id"] % 6 == place]
            assert abs(np.mean(copies) - chance) < 0.08  # four standard errors


def test_mixed_rows_repeat_whole_rows(spark, documents):
    mixed = mixing.mix(documents, (5, 2, 1))
    assert mixed.columns == documents.columns
    copies = {r["doc_id"]: r["copies"] for r in mixing.taken_copies(documents.select("doc_id", "source", mixing.word_count().alias("size")), (5, 2, 1)).collect()}
    assert Counter(r["doc_id"] for r in mixed.collect()) == {i: n for i, n in copies.items() if n}


def test_shards(spark, documents):
    keyed = sharding.with_shards(documents.withColumnRenamed("source", "slot"), ["doc_id"], [1, 1, 2, 0])
    placed = sharding.with_slots(keyed, ["doc_id"]).collect()
    assert len(placed) == documents.count() and {r["shard"] for r in placed} == {0, 1, 2}
    for shard in range(3):
        slots = sorted(r["slot"] for r in placed if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    ids = spark.range(20000).toDF("k")
    grown = sharding.with_shards(sharding.with_shards(ids, ["k"], [1, 1, 2]), ["k"], [1, 1, 2, 4], "grown")
    counts = Counter((r["shard"], r["grown"]) for r in grown.collect())
    assert all(a == b or b == 3 for a, b in counts)
    assert sum(n for (_, b), n in counts.items() if b == 3) == pytest.approx(10000, rel=0.05)


def test_licenses(spark):
    texts = {
        1: "The MIT License. See mit-license\nand MIT license",
        2: "Released under the GNU Lesser General Public License, version 3.",
        3: "SPDX-License-Identifier: Apache-2.0",
        4: "a permit license, an admitı license",
        5: None,
        6: "",
        7: "Licensed under CC BY-NC 4.0. And under the GNU General Public License.",
    }
    got = {r["doc_id"]: r for r in licenses.scan_licenses(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    assert [got[1][c] for c in ("n_words", "n_base", "first_word", "last_word", "labels")] == [9, 3, 1, 7, "mit"]
    assert got[2]["labels"] == "gpl,lgpl-3.0" and got[2]["base_labels"] == "gpl"
    assert got[3]["labels"] == "apache-2.0" and got[3]["score"] == 1.0 and got[3]["first_word"] is None
    assert got[4]["labels"] == got[5]["labels"] == got[6]["labels"] == "" and got[5]["n_words"] == 0
    assert got[7]["labels"] == "cc-by-nc-4.0,gpl"


def test_license_places_match_plain_patterns(spark):
    rng = random.Random(9)
    pieces = ["mit", "MIT", "license", "License", "general", "public", "apache", " ", "\n", "-", "é", "licensed", "ſ", "_", "7"]
    texts = ["".join(rng.choice(pieces) + rng.choice(["", " ", ", "]) for _ in range(rng.randrange(80))) for _ in range(200)]
    phrases = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for row in licenses.scan_licenses(spark.createDataFrame([(t,) for t in texts], "text string")).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", row["text"].translate(lower))
        found = [(i, label) for i in range(len(words)) for phrase, label in phrases.items() if tuple(words[i : i + len(phrase)]) == phrase]
        starts = [i for i, _ in found]
        assert (row["n_words"], row["n_base"]) == (len(words), len(found))
        assert (row["first_word"], row["last_word"]) == ((min(starts), max(starts)) if found else (None, None))
        labels = sorted({label for _, label in found})
        assert row["base_labels"] == ",".join(labels) and set(labels) <= set(row["labels"].split(",")) | {""}


def test_license_lists_take_linear_time(spark):
    def seconds(mentions):
        rows = spark.createDataFrame([("gplv3, package " * mentions,)], "text string")
        began = time.monotonic()
        assert licenses.scan_licenses(rows).first()["labels"] == "gpl-3.0"
        return time.monotonic() - began

    seconds(10)
    assert seconds(10_000) < 10 * seconds(1_000) + 10


def test_benchmark_questions_with_other_values(spark):
    # Made-up questions: asked as they stand, with other values, and with values that contradict each other.
    question = "Then Tom has 3 apples and buys 4 kg more at the shop, then Tom eats 3 of them before noon today."
    texts = {
        1: f"Some text. {question} More text.",
        2: "Well, then Ann has 7 apples and buys 9 tons more at the shop, then Ann eats 7 of them before noon today. Yes.",
        3: "Well, then Ann has 7 apples and buys 9 tons more at the shop, then Bob eats 8 of them before noon today. Yes.",
        4: "Other words about apples and a shop that were never part of any question at all.",
        5: None,
        6: "",
    }
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    benchmark = spark.createDataFrame([(8, question), (9, None), (10, "")], "item_id long, text string")
    hits = decontamination.benchmark_hits(documents, benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in hits) == [(1, 8), (2, 8)]
    assert sorted(r["doc_id"] for r in decontamination.without_benchmark(documents, benchmark).collect()) == [3, 4, 5, 6]


def test_licenses_named_without_the_word_license(spark):
    texts = {
        "Released under GPLv3": "gpl-3.0",
        "distributed under Apache-2.0": "apache-2.0",
        "BSD-3-Clause": "bsd-3-clause",
        "It is GNU GPL.": "gpl",
        "Available under the MIT": "mit",
        "She studied at the MIT with python-2.0": "",
        "She teaches physics at the MIT. Copyright 2020, all of it licensed.": "",
        "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software": "mit",
        "Redistribution and use in source and binary forms, with or without\nmodification, are permitted": "bsd",
    }
    got = {r["text"]: r for r in licenses.scan_licenses(spark.createDataFrame([(t,) for t in texts], "text string")).collect()}
    assert {t: r["labels"] for t, r in got.items()} == texts
    assert all((r["score"] > 0) == bool(r["labels"]) for r in got.values())


def _hits(spark, documents, questions):
    documents = spark.createDataFrame(documents, "doc_id long, text string")
    benchmark = spark.createDataFrame(questions, "item_id long, text string")
    return sorted((r["doc_id"], r["item_id"]) for r in decontamination.benchmark_hits(documents, benchmark).collect())


def test_short_questions_and_questions_of_slots(spark):
    # Made-up documents around short questions, and questions that are little but numbers and capitals.
    questions = ["What is the capital of France?", "12 + 30 - 7 * 5 + 18 / 3 = 41 or 42 or 43?", "WHO WROTE THE OLD SONG OF THE NORTHERN SEA AND WHEN?", "Why?"]
    documents = [f"A page with several more words before it. {q} And a page with several more words after it." for q in questions]
    documents += ["Nobody knows why the page has so many words about capital and France.", "Tell me who wrote the old song of the northern sea and when?"]
    assert _hits(spark, list(enumerate(documents)), list(enumerate(questions))) == [(0, 0), (1, 1), (2, 2), (3, 3), (5, 2)]


def test_values_at_sentence_starts_and_of_several_words(spark):
    # Made-up questions, asked again with other names and numbers.
    question = "Tom has 5 apples. Tom buys 3 more. Tom eats 2. How many apples does Tom have?"
    other = "New York sold 1,200 tickets. Paris sold 950. How many tickets did New York and Paris sell together?"
    again = other.replace("New York", "Rome").replace("1,200", "800").replace("950", "12,345.5").replace("Paris", "San Jose")
    assert _hits(spark, [(1, question.replace("Tom", "Ann")), (2, again)], [(1, question), (2, other)]) == [(1, 1), (2, 2)]


def test_one_consistent_occurrence_is_enough(spark):
    # Made-up exercise pages: one question with several sets of values.
    question = "Then Tom has 3 apples and buys 4 kg more at the shop, then Tom eats 3 of them before noon today."
    variants = [question.replace("Tom", n).replace("3", str(i)).replace("4", str(i + 20)) for i, n in enumerate(["Ann", "Bob", "Eve"], 5)]
    assert _hits(spark, [(1, " ".join([question, *variants])), (2, " Next one. ".join(variants))], [(1, question)]) == [(1, 1), (2, 1)]


def test_documents_without_an_id_of_their_own_are_kept(spark, tmp_path):
    # Made-up texts: three without a doc_id, two that share one, a copy, and one that holds a question.
    rng = random.Random(6)
    texts = [_words(rng, 60) for _ in range(6)]
    question = "Which of the old towers by the river was built before the others?"
    rows = [(None, texts[0], "a"), (None, texts[1], "a"), (None, f"{texts[2]} {question}", "a"), (7, texts[3], "a"), (7, texts[4], "a"), (8, texts[5], "a"), (9, texts[5], "a")]
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    distinct = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, SCHEMA), str(tmp_path))
    assert Counter(distinct.collect()) == Counter(rows[:6])
    clean = corpus_pipeline.drop_benchmark(spark, distinct, str(tmp_path))
    assert Counter(clean.collect()) == Counter(rows[:2] + rows[3:6])
    assert max(Counter(corpus_pipeline.mix_sources(spark, clean, str(tmp_path)).collect()).values()) == 1


def test_lines_of_documents_without_an_id_are_counted(spark, tmp_path):
    line = "A line that stands in five documents, two of them without an id."
    rows = [(i, f"{i}\n{line}", "a") for i in (1, 2, 3)] + [(None, f"x\n{line}", "a"), (None, f"y\n{line}", "a")]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    got = queries.repeated_line_removal(spark, str(tmp_path)).collect()
    assert sorted((r["doc_id"] or 0, r["n_dropped"]) for r in got) == [(0, 1), (0, 1), (1, 1), (2, 1), (3, 0)]


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert near_duplicates.near_duplicate_groups(none).isEmpty()
    assert mixing.mix(none, (5, 2, 1)).isEmpty()
    assert sharding.with_slots(sharding.with_shards(none, ["doc_id"], [1, 1]), ["doc_id"]).isEmpty()
    assert licenses.scan_licenses(none).isEmpty()
    assert decontamination.benchmark_hits(none, none.withColumnRenamed("doc_id", "item_id")).isEmpty()
    assert fingerprints.compare_with_edits(none, fingerprints.lexicon(none), 4).isEmpty()
    runs = lines.LineRuns(spark)
    runs.add(none)
    assert lines.drop_repeated(none, runs, 5).isEmpty()


def test_stock_phrases_are_no_questions(spark):
    # Made-up questions that begin alike.
    asked = ["Which of the following is an example of weathering?", "Which of the following is an example of a conductor?", "What is the best example of a liquid at room temperature?"]
    questions = [(i, q) for i, q in enumerate(asked)]
    texts = ["Which of the following is an example of a mammal? A whale.", f"Test: {asked[0]} Rust.", "Which of the following is an example of it", f"{asked[2]} {asked[1]}"]
    assert _hits(spark, list(enumerate(texts)), questions) == [(1, 0), (3, 1), (3, 2)]


def test_copies_lie_apart_in_a_shard(spark):
    rows = [(i, f"text {i}", "s") for i in range(400) for _ in range(1 + i % 3)] + [(None, None, None)] * 2
    placed = corpus_pipeline.assign_shards(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert len(placed) == len(rows)
    by_shard = defaultdict(dict)
    for r in placed:
        by_shard[r["shard"]][r["slot"]] = r["text"]
    for slots in by_shard.values():
        texts = [slots[i] for i in range(len(slots))]
        assert len(texts) < 6 or all(a != b for a, b in zip(texts, texts[1:]))


def test_pipeline_on_a_table(spark, data_root):
    folder = f"{data_root}/sf0.001"
    given = {(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    placed = corpus_pipeline.run(spark, folder).collect()
    assert placed and {(r["doc_id"], r["text"]) for r in placed} <= given
    slots = defaultdict(set)
    for r in placed:
        slots[r["shard"]].add(r["slot"])
    assert set(slots) <= set(range(24)) and all(s == set(range(len(s))) for s in slots.values())
    assert sum(map(len, slots.values())) == len(placed)
