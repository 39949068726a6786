"""The report of what cleaning removes, against SQL and for the corpus job's own stages."""

from __future__ import annotations

import corpus_pipeline
from lakekit.llm.corpus_report import CORPUS_REPORT_SQL, corpus_report, report_stages
from tests.sql_check import check

DOCS = "doc_id bigint, source string, lang string, text string"


def test_report_equals_sql(spark, sf, odd):
    for tables in (sf, odd):
        check(corpus_report(spark, tables), tables, CORPUS_REPORT_SQL)


def test_every_group_has_every_stage(spark):
    rows = [(1, None, "en", "a b\na b\nc"), (2, "web", "en", "a b\na b\nc"), (3, "web", None, None), (None, "web", None, "\t"), (4, "web", "en", "d")]
    found = {tuple(r)[:3]: tuple(r)[4:] for r in report_stages(spark.createDataFrame(rows, DOCS)).collect()}
    assert len(found) == 9
    assert found[None, "en", "repeated_lines"] == (0, 2, 1, 3)
    assert found["web", "en", "copies"] == (1, 5, 1, 1)
    assert found["web", None, "empty"] == (2, 0, 0, 0) and found["web", None, "repeated_lines"] == (0, 0, 0, 0)
    assert report_stages(spark.createDataFrame([], DOCS)).count() == 0


def test_the_corpus_job_reports_its_own_stages(spark, data_root):
    tables = f"{data_root}/sf0.001"
    report = corpus_pipeline.report(spark, tables)
    total = {r["stage_number"]: r for r in report.groupBy("stage_number").sum("documents_removed", "documents_left").collect()}
    before = spark.read.parquet(f"{tables}/documents.parquet").count()
    for number in range(1, len(corpus_pipeline.STAGES)):
        assert total[number][1] + total[number][2] == before
        before = total[number][2]
