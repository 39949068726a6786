"""The corpus pipeline on small made-up documents: each stage takes out what it should and nothing else."""

from __future__ import annotations

import corpus_pipeline
from lakekit.llm.decontamination import drop_leaks
from lakekit.llm.line_dedup import drop_repeated_chunks


def prose(seed: int, count: int = 60) -> str:
    return " ".join(f"word{seed}x{i}" for i in range(count))


def test_every_stage_takes_effect(spark, scratch_dir):
    lines = "\n".join(prose(50 + i, 12) for i in range(3))
    item = prose(90, 40)
    rows = [
        (1, prose(1)),
        (2, prose(1)),  # a copy
        (3, f"{prose(3)}\n{lines}"),
        (4, f"{prose(4)}\n{lines}\nlast line"),  # its shared lines go
        (5, f"{prose(5, 20)} {item} {prose(6, 20)}"),  # holds a benchmark item
        (6, "you worthless idiot, pathetic moron, stupid scum " * 3),  # an insult, made up for the test
        (7, None),
        (8, "one"),
    ]
    docs = spark.createDataFrame([(i, t, "en", None if i % 2 else "web", len(t or "")) for i, t in rows], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")

    found = {r["doc_id"]: r for r in corpus_pipeline.run(spark, scratch_dir).collect()}
    assert set(found) == {1, 3, 4, 7, 8} and all(r["restored"] for r in found.values())
    assert found[7]["n_tokens"] == 0 and found[4]["n_tokens"] < found[3]["n_tokens"]

    empty = f"{scratch_dir}/empty"
    for table in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{scratch_dir}/{table}.parquet").limit(0).write.parquet(f"{empty}/{table}.parquet")
    assert corpus_pipeline.run(spark, empty).count() == 0


def test_columns_named_like_helpers_pass_through(spark):
    docs = spark.createDataFrame([(1, "a b\nc d\ne f", "mine", "mine", "mine", "mine"), (2, "a b\nc d\nx y", "mine", "mine", "mine", "mine")], "doc_id bigint, text string, id string, places string, LEAKS string, toxicity string")
    item = spark.createDataFrame([(1, "no such text in here")], "item_id bigint, text string")
    cleaned = drop_leaks(drop_repeated_chunks(docs), item).orderBy("doc_id").collect()
    assert cleaned[0].asDict() == {"doc_id": 1, "text": "a b\nc d\ne f"} | dict.fromkeys(["id", "places", "LEAKS", "toxicity"], "mine")
    assert cleaned[1]["text"] == "x y"


def test_encoding_and_decoding_run_one_after_the_other(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id bigint, text string")
    tokens = corpus_pipeline.tokenize(spark, docs, "")
    plan = tokens._jdf.queryExecution().executedPlan().toString()
    decoding, encoding = (i for i, line in enumerate(plan.splitlines()) if "MapInArrow" in line)
    assert any("Exchange" in line for line in plan.splitlines()[decoding:encoding])
    assert all(r["restored"] for r in tokens.collect())
