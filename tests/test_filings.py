"""Extractor replies that do not parse."""

from __future__ import annotations

from pyspark.sql import functions as F

from lakekit.plans.filings import filing_manifest, filing_quarantine, parse_records
from lakekit.sources.store import read_stored
from tests import stand_ins


def test_only_replies_that_are_no_json_list_are_quarantined(spark):
    # Replies made up for the test, some broken off or of the wrong kind.
    replies = {
        "good": '[{"statement": "Revenue", "time_label": "Q1 2023", "usd": 5, "year": 2023}]',
        "bad_field": '[{"statement": "Revenue", "time_label": "Q1 2023", "usd": "many", "year": 2023}]',
        "none": "[]",
        "cut": '[{"statement": "Revenue", "usd": 5}, {"statement": "Net inc',
        "open": '[{"statement": "Revenue", "usd": 5}',
        "object": '{"statement": "Revenue", "usd": 5}',
        "sentence": "No statements found",
        "missing": None,
    }
    rows = [(f"{k}.pdf", k, k, 2023, 1, reply, None) for k, reply in replies.items()]
    replied = spark.createDataFrame(rows, "path string, stem string, company string, year int, quarter int, reply string, error string")
    records, bad = parse_records(replied)
    assert {r["stem"]: r["reply"] for r in bad.collect()} == {k: replies[k] for k in ("cut", "open", "object", "sentence", "missing")}
    assert bad.where(F.col("reason").isNull()).isEmpty()
    assert {(r["report_company"], r["statement"], r["usd"]) for r in records.collect()} == {("good", "Revenue", 5), ("bad_field", "Revenue", None)}


def test_every_report_is_either_extracted_or_quarantined(spark, sf, scratch_dir):
    def extractor(text: str) -> str:
        """Break off the longer replies."""
        reply = stand_ins.table_extractor(text)
        return reply if len(reply) < 1000 else reply[:-1]

    bad = filing_quarantine(spark, sf, stand_ins.utf8_converter, extractor, root=scratch_dir)
    replies = read_stored(spark, "sec_10_q_replies", root=scratch_dir)
    broken = {r["path"] for r in replies.where(F.length("reply") >= 999).collect() if not r["reply"].endswith("]")}
    assert {r["path"] for r in bad.collect()} == broken and broken
    assert replies.count() == filing_manifest(spark, sf, root=scratch_dir).count()
    assert read_stored(spark, "sec_10_q_quarantine", root=scratch_dir).count() == bad.count()
