"""Quarterly filings: file manifest, text conversion, structured extraction and sentiment.

Uploaded report files are listed with company, year and quarter read from
their names (``<year> Q<quarter> <TICKER>.pdf``). A supplied converter turns
each file's bytes into Markdown, cut at the forward-looking statements
heading; a supplied structured-output model extracts statement records as
JSON; a supplied classifier labels each report for investors. The slow calls
run through :func:`lakekit.operators.model_calls.map_calls`, so every reply
stays with its own row and failures land in an ``error`` column.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakekit.functions import clip_chars, strip_whitespace, text_before
from lakekit.operators.model_calls import map_calls
from lakekit.sources.store import materialize
from lakekit.sources.tables import read_table

MARKER = "Forward-Looking Statements"
SENTIMENTS = ("positive", "neutral", "negative")
CLASSIFIER_CHARS = 20_000
RECORD_SCHEMA = T.ArrayType(
    T.StructType(
        [
            T.StructField("statement", T.StringType()),
            T.StructField("time_label", T.StringType()),
            T.StructField("usd", T.LongType()),
            T.StructField("year", T.LongType()),
        ]
    )
)


class ManifestError(ValueError):
    """Raised when a file name has an unknown ticker or a non-integer year or quarter."""


def manifest_columns(files: DataFrame, companies: DataFrame) -> DataFrame:
    """Files whose path ends in ``.pdf`` exactly, with stem, ticker, company, year and quarter.

    The companies table is a fixed 40-row dimension; the planner broadcasts it.
    """
    pdf = files.where(F.col("path").endswith(".pdf"))
    stem = F.lower(F.regexp_replace(F.regexp_extract("path", r"([^/]*)\.pdf$", 1), " ", "_"))
    tokens = F.split(stem, "_")
    with_parts = pdf.withColumn("stem", stem).select(
        "*",
        F.element_at(tokens, -1).alias("ticker"),
        F.element_at(tokens, 1).try_cast("bigint").alias("year"),
        F.substring(F.element_at(tokens, 2), 2, 1_000_000).try_cast("bigint").alias("quarter"),
    )
    names = companies.select(F.col("ticker").alias("__ticker"), "company")
    return with_parts.join(names, with_parts["ticker"] == names["__ticker"], "left").drop("__ticker")


def _assert_complete(manifest: DataFrame) -> None:
    bad = manifest.where(F.col("company").isNull() | F.col("year").isNull() | F.col("quarter").isNull())
    sample = bad.select("path").limit(5).collect()
    if sample:
        raise ManifestError(f"unreadable report names (unknown ticker or bad year/quarter): {[r['path'] for r in sample]}")


MANIFEST_COLUMNS = ["path", "stem", "ticker", "company", "year", "quarter", "length"]


def filing_manifest(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """One row per uploaded ``.pdf`` report; stored as table ``filing_manifest``.

    An unknown ticker, or a year or quarter that is not an integer, fails the
    job before anything is stored. File contents are never read here.
    """
    files = read_table(spark, data_dir, "filing_files").select("path", "length")
    manifest = manifest_columns(files, read_table(spark, data_dir, "companies")).select(*MANIFEST_COLUMNS)
    _assert_complete(manifest)
    return materialize(manifest, "filing_manifest", root=root)


def documents_to_text(
    docs: DataFrame,
    converter: Callable[[bytes], str],
    marker: str = MARKER,
    skip_company: str | None = None,
    workers: int = 12,
) -> DataFrame:
    """Convert each document's bytes to Markdown and keep the text before ``marker``."""
    if skip_company is not None:
        docs = docs.where(F.col("company").isNull() | (F.col("company") != F.lit(skip_company)))
    converted = map_calls(docs, converter, "content", "converted", T.StringType(), workers=workers, max_attempts=1)
    return converted.select(
        "path", "stem", "company", "year", "quarter", text_before(F.col("converted"), marker).alias("markdown_text"), "error"
    )


def _report_texts(
    spark: SparkSession,
    data_dir: str,
    converter: Callable[[bytes], str],
    marker: str = MARKER,
    skip_company: str | None = None,
    root: str | None = None,
) -> DataFrame:
    """Markdown of each listed report with the report's path; replaces table ``sec_10_q_markdown``.

    The manifest columns and the file bytes come from one scan of the file
    listing, so no join between listing and contents is needed.
    """
    files = read_table(spark, data_dir, "filing_files").select("path", "length", "content")
    docs = manifest_columns(files, read_table(spark, data_dir, "companies"))
    _assert_complete(docs.drop("content"))
    return materialize(documents_to_text(docs, converter, marker, skip_company), "sec_10_q_markdown", root=root)


def filing_markdown(
    spark: SparkSession,
    data_dir: str,
    converter: Callable[[bytes], str],
    marker: str = MARKER,
    skip_company: str | None = None,
    root: str | None = None,
) -> DataFrame:
    """Markdown of each listed report; replaces table ``sec_10_q_markdown``."""
    return _report_texts(spark, data_dir, converter, marker, skip_company, root).drop("path")


def convert_reports(
    spark: SparkSession, data_dir: str, converter: Callable[[bytes], str], batch_size: int = 96, workers: int = 12
) -> DataFrame:
    """Every report file's text from the converter, in bounded-concurrency batches with retries.

    Returns ``path, length, text, error`` for all files, whatever their
    extension; each result stays with its own file.
    """
    files = read_table(spark, data_dir, "filing_files").select("path", "length", "content")
    converted = map_calls(files, converter, "content", "text", T.StringType(), batch_size=batch_size, workers=workers)
    return converted.select("path", "length", "text", "error")


def ask_extractor(docs: DataFrame, extractor: Callable[[str], str], workers: int = 4) -> DataFrame:
    """Add the extractor's raw ``reply`` (and ``error``) for each document's text."""
    return map_calls(docs.drop("error"), extractor, "markdown_text", "reply", T.StringType(), workers=workers)


def parse_records(replied: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split extractor replies into ``(records, quarantine)``.

    A reply is a JSON list of ``statement, time_label, usd, year`` records;
    one that is not (or a failed call) quarantines its document with the
    reason, and fields that do not parse are null.
    """
    is_list = F.json_array_length("reply").isNotNull()
    bad = replied.where(~is_list).select(
        "path", "stem", "company", "year", "quarter", "reply", F.coalesce("error", F.lit("reply is not a JSON list")).alias("reason")
    )
    good = replied.where(is_list).withColumn("records", F.from_json("reply", RECORD_SCHEMA)).select(
        F.col("company").alias("report_company"),
        F.col("year").alias("report_year"),
        F.col("quarter").alias("report_quarter"),
        F.inline("records"),
    )
    return good.select("statement", "time_label", "usd", "year", "report_company", "report_year", "report_quarter"), bad


def extract_statements(
    spark: SparkSession,
    data_dir: str,
    converter: Callable[[bytes], str],
    extractor: Callable[[str], str],
    root: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """One run over every report: the stored statement records, and the stored reports whose reply does not parse.

    Replies are stored once and then read twice, so the model is never asked
    twice. Replaces ``sec_10_q_tabular_dataset`` and ``sec_10_q_quarantine``.
    """
    texts = _report_texts(spark, data_dir, converter, root=root).where(F.col("markdown_text").isNotNull())
    replied = materialize(ask_extractor(texts, extractor), "sec_10_q_replies", root=root)
    records, bad = parse_records(replied)
    return materialize(records, "sec_10_q_tabular_dataset", root=root), materialize(bad, "sec_10_q_quarantine", root=root)


def filing_statements(
    spark: SparkSession,
    data_dir: str,
    converter: Callable[[bytes], str],
    extractor: Callable[[str], str],
    root: str | None = None,
) -> DataFrame:
    """Statement records of every report; the job fails when there are none at all."""
    stored, _ = extract_statements(spark, data_dir, converter, extractor, root=root)
    if stored.isEmpty():
        raise RuntimeError("sec_10_q_tabular_dataset is empty; nothing to publish")
    return stored


def filing_quarantine(
    spark: SparkSession,
    data_dir: str,
    converter: Callable[[bytes], str],
    extractor: Callable[[str], str],
    root: str | None = None,
) -> DataFrame:
    """Reports whose extractor reply is not a JSON list, each with the reply and the reason, for review."""
    return extract_statements(spark, data_dir, converter, extractor, root=root)[1]


def statement_means_of(records: DataFrame) -> DataFrame:
    """Mean ``usd`` per company and statement over all years, periods and copies."""
    return (
        records.where(F.col("report_company").isNotNull() & F.col("statement").isNotNull())
        .groupBy("report_company", "statement")
        .agg(F.avg("usd").alias("usd"))
    )


def statement_means(
    spark: SparkSession,
    data_dir: str,
    converter: Callable[[bytes], str],
    extractor: Callable[[str], str],
    root: str | None = None,
) -> DataFrame:
    """Mean amount per company and statement; replaces table ``sec_10_q_analysis``."""
    records = filing_statements(spark, data_dir, converter, extractor, root=root)
    return materialize(statement_means_of(records), "sec_10_q_analysis", root=root)


def restated_amounts_of(records: DataFrame) -> DataFrame:
    """Figures for which a company's reports give several amounts, with the first and the latest one.

    Reports count in the order of their quarters; of several amounts from one
    quarter the highest is taken. Records with a missing part are left out.
    """
    figure = ["report_company", "statement", "time_label"]
    quarter = ["report_year", "report_quarter"]
    amounts = records.dropna(subset=[*figure, "usd"]).groupBy(*figure).agg(
        (-F.min(F.struct(*quarter, (-F.col("usd")).alias("negated")))["negated"]).alias("original_usd"),
        F.max(F.struct(*quarter, "usd"))["usd"].alias("latest_usd"),
        F.sort_array(F.collect_set("usd")).alias("amounts"),
    )
    return amounts.where(F.size("amounts") > 1)


def restated_amounts(
    spark: SparkSession,
    data_dir: str,
    converter: Callable[[bytes], str],
    extractor: Callable[[str], str],
    root: str | None = None,
) -> DataFrame:
    """Financial figures that a company's quarterly reports state differently, for analysts to look into."""
    return restated_amounts_of(filing_statements(spark, data_dir, converter, extractor, root=root))


def classify_documents(
    docs: DataFrame,
    classifier: Callable[[str], str],
    labels: tuple[str, ...] = SENTIMENTS,
    chars: int = CLASSIFIER_CHARS,
    workers: int = 4,
    max_attempts: int = 5,
    base_wait: float = 5.0,
) -> DataFrame:
    """Add ``sentiment`` from the first ``chars`` characters (stripped); replies outside ``labels`` are null.

    A report without text, such as one whose conversion failed, is not sent;
    it keeps its error.
    """
    failed = F.col("error") if "error" in docs.columns else F.lit(None).cast("string")
    prompt = docs.withColumn("__text", strip_whitespace(clip_chars(F.col("markdown_text"), chars))).withColumn("__failed", failed)
    ask = lambda text: None if text is None else classifier(text)
    replied = map_calls(
        prompt.drop("error"), ask, "__text", "reply", T.StringType(),
        workers=workers, max_attempts=max_attempts, base_wait=base_wait,
    )
    label = F.lower(strip_whitespace("reply"))
    return replied.select(
        "stem", "company", "year", "quarter",
        F.when(label.isin(*labels), label).alias("sentiment"),
        F.coalesce("__failed", "error").alias("error"),
    )


def filing_sentiment(
    spark: SparkSession,
    data_dir: str,
    converter: Callable[[bytes], str],
    classifier: Callable[[str], str],
    skip_company: str | None = None,
    root: str | None = None,
) -> DataFrame:
    """Investor sentiment of each report; replaces table ``sec_10_q_analysis_sentiment``."""
    markdown = filing_markdown(spark, data_dir, converter, skip_company=skip_company, root=root)
    return materialize(classify_documents(markdown, classifier), "sec_10_q_analysis_sentiment", root=root)


def sentiment_counts_of(sentiments: DataFrame) -> DataFrame:
    """Reports per sentiment (null its own row), most common first."""
    return (
        sentiments.groupBy("sentiment")
        .agg(F.count(F.lit(1)).alias("reports"))
        .orderBy(F.desc("reports"), F.asc_nulls_last("sentiment"))
    )


_MANIFEST_SQL = """
WITH f AS (
  SELECT path, length, lower(replace(regexp_extract(path, '([^/]*)\\.pdf$', 1), ' ', '_')) AS stem, content
  FROM filing_files WHERE path LIKE '%.pdf'
), m AS (
  SELECT f.*, string_split(stem, '_')[-1] AS ticker, TRY_CAST(string_split(stem, '_')[1] AS BIGINT) AS year,
         TRY_CAST(substr(string_split(stem, '_')[2], 2) AS BIGINT) AS quarter
  FROM f
), docs AS (
  SELECT m.*, c.company FROM m LEFT JOIN companies c ON c.ticker = m.ticker
)"""

FILING_MANIFEST_SQL = _MANIFEST_SQL + " SELECT path, stem, ticker, company, year, quarter, length FROM docs"

# Text of each report as the UTF-8 decoding converter gives it, cut at the marker.
_MARKDOWN_SQL = (
    _MANIFEST_SQL
    + """,
md AS (
  SELECT stem, company, year, quarter, decode(content) AS t FROM docs
), cut AS (
  SELECT stem, company, year, quarter,
         CASE WHEN strpos(t, 'Forward-Looking Statements') > 0
              THEN substr(t, 1, strpos(t, 'Forward-Looking Statements') - 1) ELSE t END AS markdown_text
  FROM md
)"""
)

FILING_MARKDOWN_SQL = _MARKDOWN_SQL + " SELECT stem, company, year, quarter, markdown_text, NULL::VARCHAR AS error FROM cut"

_STATEMENTS_SQL = (
    _MARKDOWN_SQL
    + """,
lines AS (SELECT company, year, quarter, unnest(string_split(markdown_text, chr(10))) AS line FROM cut),
rec AS (
  SELECT regexp_extract(line, '^\\|\\s*(.*?)\\s*\\|\\s*(Q[0-9]+ ([0-9]{4}))\\s*\\|\\s*([0-9][0-9,]*)\\s*\\|\\s*$', ['s', 'p', 'y', 'a']) AS r,
         company, year, quarter
  FROM lines
)"""
)

FILING_STATEMENTS_SQL = (
    _STATEMENTS_SQL
    + """
SELECT r.s AS statement, r.p AS time_label, CAST(replace(r.a, ',', '') AS BIGINT) AS usd, CAST(r.y AS BIGINT) AS year,
       company AS report_company, year AS report_year, quarter AS report_quarter
FROM rec WHERE r.p <> ''"""
)

STATEMENT_MEANS_SQL = f"""
SELECT report_company, statement, avg(usd) AS usd FROM ({FILING_STATEMENTS_SQL})
WHERE report_company IS NOT NULL AND statement IS NOT NULL GROUP BY ALL
"""

RESTATED_AMOUNTS_SQL = f"""
SELECT report_company, statement, time_label, arg_min(usd, (report_year, report_quarter, -usd)) AS original_usd,
       arg_max(usd, (report_year, report_quarter, usd)) AS latest_usd, list_sort(list(DISTINCT usd)) AS amounts
FROM ({FILING_STATEMENTS_SQL})
WHERE report_company IS NOT NULL AND statement IS NOT NULL AND time_label IS NOT NULL AND usd IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT usd) > 1
"""

# Labels of the stand-in classifier: positive when the clipped, stripped text mentions net income.
_SENTIMENT_SQL = (
    _MARKDOWN_SQL
    + """,
s AS (
  SELECT stem, company, year, quarter,
         CASE WHEN contains(trim(substr(markdown_text, 1, 20000), chr(32) || chr(9) || chr(10) || chr(13)), 'Net income')
              THEN 'positive' ELSE 'neutral' END AS sentiment
  FROM cut
)"""
)

FILING_SENTIMENT_SQL = _SENTIMENT_SQL + " SELECT stem, company, year, quarter, sentiment, NULL::VARCHAR AS error FROM s"

SENTIMENT_COUNTS_SQL = (
    _SENTIMENT_SQL + " SELECT sentiment, count(*) AS reports FROM s GROUP BY 1 ORDER BY reports DESC, sentiment NULLS LAST"
)
