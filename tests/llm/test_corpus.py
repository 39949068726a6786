"""Corpus operators against brute force, and on odd rows."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakekit.llm import near_duplicates
from lakekit.llm.decontamination import drop_leaks, find_leaks, greedy_tiles
from lakekit.llm.inner_product_search import largest_inner_products
from lakekit.llm.licenses import RULES, SENTENCES, LicenceRules, find_licenses, mark_licenses
from lakekit.llm.line_dedup import drop_repeated_chunks, line_chunks
from lakekit.llm.near_duplicates import keep_one_of_each, near_duplicate_classes
from lakekit.llm.quality import fit_quality, score_quality
from lakekit.llm.queries import quality_scores, toxicity_scores
from lakekit.llm.repeated_phrases import repeated_passages
from lakekit.llm.toxicity import fit_toxicity, score_toxicity

DOCS = "doc_id bigint, text string, score string, id string"


def words(start: int, count: int) -> str:
    return " ".join(f"w{i}" for i in range(start, start + count))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Null and empty texts, equal texts, a missing id, a very long text, and columns named like results."""
    rows = [(1, None), (2, ""), (3, " \n "), (4, words(0, 80)), (5, words(0, 80)), (None, words(0, 80)), (6, "one"), (7, "one"), (8, words(0, 60_000))]
    return spark.createDataFrame([(*r, "mine", "x") for r in rows], DOCS)


def test_near_duplicate_classes_equal_brute_force(spark, sf):
    docs = spark.read.parquet(f"{sf}/documents.parquet")
    sets = {}
    for row in docs.select("doc_id", "text").collect():
        w = (row["text"] or "").split()
        sets[row["doc_id"]] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))}
    parent = {d: d for d in sets}
    find = lambda d: d if parent[d] == d else find(parent[d])
    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            small, large = sorted((len(sets[a]), len(sets[b])))
            if small >= 0.8 * large and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                parent[y] = x
    found = {r["doc_id"]: r["class_id"] for r in near_duplicate_classes(docs).collect()}
    assert found == {d: find(d) for d in ids}


def test_large_buckets_are_compared_in_blocks(spark, monkeypatch):
    """Variants of one text, some close to each other only, give the same classes without any leader."""
    monkeypatch.setattr(near_duplicates, "BLOCK", 7)
    variants = []
    for i in range(60):
        text = words(0, 200).split()
        for at in range(i % 12, 200, 13 if i % 2 else 40):
            text[at] = f"x{i // 3}"
        variants.append((i, " ".join(text)))
    docs = spark.createDataFrame(variants, "doc_id bigint, text string")
    sets = [{tuple(t.split()[i : i + 5]) for i in range(196)} for _, t in variants]
    label = list(range(60))
    for i in range(60):
        for j in range(i):
            if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    assert 1 < len(set(label)) < 60
    led = {r["doc_id"]: r["class_id"] for r in near_duplicate_classes(docs).collect()}
    monkeypatch.setattr(near_duplicates, "LEADERS", ())
    unled = {r["doc_id"]: r["class_id"] for r in near_duplicate_classes(docs).collect()}
    assert led == unled == dict(enumerate(label))


def test_texts_that_share_a_passage_are_not_compared_with_many_leaders(spark, monkeypatch):
    passage = " ".join(f"w{i}" for i in range(400))
    texts = [(i, passage + "".join(f" x{i}y{j}" for j in range(90))) for i in range(300)] 
    compared, agreeing = [], near_duplicates.agreeing
    monkeypatch.setattr(near_duplicates, "agreeing", lambda pairs, signed: compared.append(pairs.count()) or agreeing(pairs, signed))
    found = {r["doc_id"]: r["class_id"] for r in near_duplicate_classes(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert found == {i: i for i in range(300)}
    assert sum(compared) < 5 * len(texts)


def test_near_duplicates_whose_differences_repeat(spark):
    """Pairs that share 0.89 of their distinct shingles, while the others occur 32 times each."""
    text = lambda pair, side: f"{words(10_000 * pair, 904)} {' '.join([words(10_000 * pair + 1000 * side, 50)] * 32)}"
    docs = spark.createDataFrame([(2 * pair + side, text(pair, side + 1)) for pair in range(10) for side in (0, 1)], "doc_id bigint, text string")
    assert {r["doc_id"]: r["class_id"] for r in near_duplicate_classes(docs).collect()} == {i: i // 2 * 2 for i in range(20)}


def test_near_duplicates_of_odd_rows(odd_docs):
    found = {r["doc_id"]: r["class_id"] for r in near_duplicate_classes(odd_docs).collect()}
    assert found == {1: 1, 2: 1, 3: 3, 4: 4, 5: 4, 6: 6, 7: 6, 8: 8}
    kept = keep_one_of_each(odd_docs)
    assert kept.count() == 6 and set(kept.columns) == set(odd_docs.columns)


def test_repeated_passages_equal_brute_force(spark, sf):
    docs = spark.read.parquet(f"{sf}/documents.parquet")
    found = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_sha256"]) for r in repeated_passages(docs).collect()}
    seen = set()
    for row in docs.orderBy("doc_id").collect():
        w = re.findall(r"[^\x20\x09-\x0D]+", row["text"] or "")
        runs = [tuple(w[i : i + 50]) for i in range(len(w) - 49)]
        gone = {i + k for i, run in enumerate(runs) if run in seen for k in range(50)}
        kept = " ".join(x for i, x in enumerate(w) if i not in gone)
        assert found[row["doc_id"]] == (len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest())
        seen.update(runs)


def test_repeated_passages_of_odd_rows(odd_docs):
    found = {r["doc_id"]: r["n_removed"] for r in repeated_passages(odd_docs).collect()}
    assert found == {1: 0, 2: 0, 3: 0, 4: 0, 5: 80, None: 0, 6: 0, 7: 0, 8: 80}


def test_line_chunks_join_to_the_text_and_repeats_go(spark):
    passage = "\n".join(f"line {i} of the shared passage" for i in range(40))
    rows = [(1, f"first\n{passage}\nend"), (2, f"another start\nmore\n{passage}"), (3, None), (4, ""), (5, "\n\n"), (6, "alone")]
    docs = spark.createDataFrame([(*r, "mine", "x") for r in rows], DOCS)
    joined = docs.select("text", F.array_join(line_chunks(F.col("text")), "\n").alias("again")).collect()
    assert all(r["text"] == r["again"] for r in joined)
    cleaned = {r["doc_id"]: r["text"] for r in drop_repeated_chunks(docs).collect()}
    assert {k: cleaned[k] for k in (1, 3, 4, 5, 6)} == {k: t for k, t in rows if k != 2}
    assert len(cleaned[2]) < 0.5 * len(rows[1][1]) and cleaned[2].startswith("another start")


def test_repeated_lines_equal_brute_force(spark, sf):
    docs = spark.read.parquet(f"{sf}/documents.parquet").select("doc_id", "text")
    blank = [(-4, "a\n\nb\n\nc"), (-3, "\n \nd\na\n\nb\ne"), (-2, "f\nf\nf\nf\nf"), (-1, "g\na\nb")]
    found = {r["doc_id"]: r["text"] for r in drop_repeated_chunks(docs.union(spark.createDataFrame(blank, docs.schema))).collect()}
    assert [found.pop(i) for i, _ in blank] == ["a\n\nb\n\nc", "\n \nd\ne", "f\nf", "g\na\nb"]
    seen, shortened = {}, 0
    for row in docs.orderBy("doc_id").collect():
        lines, gone = (row["text"] or "").split("\n"), set()
        assert all(line.strip() for line in lines) or len(lines) == 1
        for i, pair in enumerate(zip(lines, lines[1:])):
            if seen.setdefault(pair, (row["doc_id"], i)) not in [(row["doc_id"], i), (row["doc_id"], i - 1)]:
                gone |= {i, i + 1}
        shortened += bool(gone)
        assert (found[row["doc_id"]] or "") == "\n".join(line for i, line in enumerate(lines) if i not in gone)
    assert shortened > 10


def test_repeated_lines_of_texts_with_one_id(spark):
    docs = spark.createDataFrame([(1, "a\nb"), (2, "a\nb\nc"), (2, "d\ne\nf")], "doc_id bigint, text string")
    assert sorted(r["text"] for r in drop_repeated_chunks(docs).collect()) == ["a\nb", "c", "d\ne\nf"]


def test_leaks_are_found_in_any_order_and_clean_texts_stay(spark, odd_docs):
    item = words(500, 40)
    moved = f"{words(520, 20)} between {words(500, 20)}"
    docs = spark.createDataFrame([(1, f"before {item.upper()}, after"), (2, moved), (3, words(500, 15)), (4, None)], "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(9, item), (10, "too short"), (11, None)], "item_id bigint, text string")
    found = {(r["doc_id"], r["item_id"]): r["coverage"] for r in find_leaks(docs, benchmark).collect()}
    assert found == {(1, 9): 1.0, (2, 9): 1.0}
    assert [r["doc_id"] for r in drop_leaks(docs, benchmark).orderBy("doc_id").collect()] == [3, 4]
    assert drop_leaks(odd_docs, benchmark.limit(0)).count() == odd_docs.count()


def test_tiles_take_the_longest_passage_first():
    pairs = [(i, i) for i in range(3)] + [(10 + i, 1 + i) for i in range(6)]
    assert greedy_tiles(pairs, 5)[0] == (10, 1, 10)


def test_licence_notices(spark, odd_docs):
    header = ["apache-grant", "apache-comply", "apache-copy", "apache-as-is", "apache-see"]
    text = "int x;\n" + "".join(f" * {SENTENCES[name]}.\n" for name in header) + "x.\nReleased under the MIT License."
    assert [(n["license"], n["sentences"]) for n in LicenceRules().notices(text)] == [("Apache-2.0", 5), ("MIT", 1)]
    assert find_licenses(odd_docs).count() == 0


def test_wrapped_licence_sentences_are_searched(spark):
    known = LicenceRules()
    for words in map(str.split, known.ids):
        assert all(re.search(known.hint, f"{' '.join(words[:i])}\n# {' '.join(words[i:])}") for i in range(len(words)))
    texts = ["Released under the\nGPLv3.", "Released under\nCC BY 4.0.", "All rights\nreserved."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert [r["license"] for r in find_licenses(docs).orderBy("doc_id").collect()] == ["GPL-3.0", "CC-BY-4.0", "all-rights-reserved"]


def test_licences_of_source_files_and_own_sentences(spark):
    lesser = SENTENCES["LGPL-2.1-or-later-library-0"].replace(" ", "\n * ", 3)
    texts = [f"/* {lesser}. */", f"{SENTENCES['AGPL-3.0-or-later-program-1']}.", "# SPDX-License-Identifier: MIT\nx = 1", "/* (SPDX-License-Identifier: (MIT OR GPL-2.0+) AND ISC) */", "Take it and be happy."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    marked = mark_licenses(docs, sentences=SENTENCES | {"happy": "Take it and be happy"}, rules=RULES | {"Happy": [["happy"]]})
    found = [[n["license"] for n in r["licenses"]] for r in marked.orderBy("doc_id").collect()]
    assert found == [["LGPL-2.1-or-later"], ["AGPL-3.0-or-later"], ["MIT"], ["(MIT OR GPL-2.0+) AND ISC"], ["Happy"]]


@pytest.mark.parametrize("holder", ["the copyright holder", "Google Inc.", "the University of X,\n * Y Ltd."])
@pytest.mark.parametrize("points", ["\n1. {}.\n2. {}.\n3. {}.", "\n\n * {}.\n\n * {}.\n\n * {}.", " (1) {}; (2) {}; (3) {}.", "\n  a) {}.\n  b) {}.\n  c) {}."])
def test_licences_in_points_that_name_an_organisation(holder, points):
    clauses = [SENTENCES[c] for c in ("bsd-source", "bsd-binary", "bsd-names")]
    text = f"Copyright (c) 2020 Google Inc. All rights reserved.\n\n{SENTENCES['bsd-grant']}:" + points.format(*clauses)
    found = LicenceRules().notices(text.replace("the copyright holder nor", f"{holder} nor"))
    assert [(n["license"], n["sentences"]) for n in found] == [("all-rights-reserved", 1), ("BSD-3-Clause", 4)]


def test_versions_of_free_licences():
    notice = "This program is free software; you can redistribute it and/or modify\n# it under the terms of the GNU General Public License {}.\n#\n# This program is distributed"
    published = "as published by\n# the Free Software Foundation"
    endings = {
        f"version 2 {published}": "GPL-2.0-only",
        f"{published}; version 2 of the License": "GPL-2.0-only",
        f"{published}, version 3": "GPL-3.0-only",
        f"{published}; either version 3 of the License, or\n# (at your option) any later version": "GPL-3.0-or-later",
        f"{published}, either version 2 of the License, or (at your option) any later version": "GPL-2.0-or-later",
    }
    for ending, licence in endings.items():
        assert [n["license"] for n in LicenceRules().notices(f"# {notice.format(ending)}")] == [licence]


def test_inner_products_equal_brute_force(spark):
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(900, 16)) * 0.1 + draw.normal(size=(6, 16))[draw.integers(0, 6, 900)]
    vectors[300:400] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [float("nan")] * 16), (1002, [None] * 16), (1003, [float("inf")] * 16)]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>")
    whole = np.floor(vectors * 1024).astype(np.int64)
    expected = []
    for q in range(0, 900, 100):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(900), -scores)) if i != q][:10]
        expected += [(q, n, int(i), int(scores[i])) for n, i in enumerate(best, 1)]
    found = largest_inner_products(table.where("vec_id % 100 = 0"), table)
    assert sorted(map(tuple, found.collect())) == expected
    assert largest_inner_products(table.limit(0), table).count() == 0


def accuracy(scored, labels, label: str) -> float:
    held = scored.where("held_out").join(labels, "doc_id").where(F.col(label).isNotNull())
    return held.agg(F.avg((F.col("predicted") == F.col(label)).cast("double"))).first()[0]


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    assert accuracy(quality_scores(spark, folder), labels, "quality") > 0.98
    assert accuracy(toxicity_scores(spark, folder), labels, "toxic") > 0.96


def test_scores_of_odd_rows_and_without_labels(spark, odd_docs):
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    for fit, score in ((fit_quality, score_quality), (fit_toxicity, score_toxicity)):
        rows = score(odd_docs, fit(odd_docs, labels)).collect()
        assert len(rows) == odd_docs.count() and all(0 <= r["score"] <= 1 for r in rows)
