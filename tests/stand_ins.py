"""Deterministic stand-ins for the user-supplied models, made up for the tests.

They exercise the data flow (prompts, batching, parsing, joins); they say
nothing about model quality.
"""

from __future__ import annotations

import json
import re

_ROW = re.compile(r"^\|\s*(.*?)\s*\|\s*(Q[0-9]+ ([0-9]{4}))\s*\|\s*([0-9][0-9,]*)\s*\|\s*$")


def brand_matcher(prompt: str) -> str:
    brands = re.findall(r"Brand: ?(.*)$", prompt or "", flags=re.MULTILINE)
    if len(brands) < 2:
        return "No."
    return "Yes." if brands[0].strip().lower() == brands[1].strip().lower() else "No."


def known_brand_matcher(prompt: str) -> str:
    brands = re.findall(r"Brand: ?(.*)$", prompt or "", flags=re.MULTILINE)
    return "Yes." if len(brands) == 2 and brands[0] and brands[0].lower() == brands[1].lower() else "No."


def utf8_converter(content: bytes) -> str:
    return bytes(content).decode("utf-8")


def table_extractor(text: str) -> str:
    records = []
    for line in (text or "").split("\n"):
        m = _ROW.match(line)
        if m:
            records.append(
                {"statement": m.group(1), "time_label": m.group(2), "usd": int(m.group(4).replace(",", "")), "year": int(m.group(3))}
            )
    return json.dumps(records)


def net_income_classifier(text: str) -> str:
    return "positive" if "Net income" in (text or "") else "neutral"


def byte_histogram_embedder(texts: list) -> list:
    out = []
    for t in texts:
        counts = [0.0] * 16
        for b in (t or "").encode("utf-8"):
            counts[b % 16] += 1.0
        out.append(counts)
    return out
