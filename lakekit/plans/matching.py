"""Entity matching between two product catalogs with a supplied yes-or-no matcher.

Both catalogs are serialised to one labelled text per priced product; a
balanced sample of labelled candidate pairs is taken *before* any text is
attached (so model calls are capped at ``2 x k`` before they are made);
pairs are hydrated with both texts by two joins; each pair gets its own
prompt, the matcher's reply is parsed to a boolean, and predictions are
stored beside labels for review.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakekit.functions import parse_yes_no, price_range, text_before
from lakekit.operators.components import connected_groups
from lakekit.operators.model_calls import map_calls
from lakekit.operators.relational import top_k
from lakekit.operators.similarity import similar_sets, words_of
from lakekit.sources.store import materialize
from lakekit.sources.tables import read_table

SIDES = {"a": "products_a", "b": "products_b"}

# Prompt sent to the matcher for every pair; both serialised products are filled in.
MATCH_PROMPT = (
    "Are Product A and Product B the same product? Answer with 'Yes' or 'No' only.\n"
    "Product A: {left}\n"
    "Product B: {right}\n"
    "Answer:"
)


def priced(df: DataFrame) -> DataFrame:
    """Products whose price is present, not NaN and above 0."""
    p = F.col("price")
    return df.where(p.isNotNull() & ~F.isnan(p) & (p > 0))


def serialize_products_of(products: DataFrame, side: str) -> DataFrame:
    """``side, id, serialized_product, brand`` for every priced product.

    The text is ``Title: T Category: C Price range: P Brand: B`` with C the
    category before its first ``-`` (blanks kept) and P the price rounded up
    to a power of ten; null parts print as empty text.
    """
    def blank(c):
        return F.coalesce(c, F.lit(""))

    text = F.concat_ws(
        " ",
        F.lit("Title:"),
        blank(F.col("title")),
        F.lit("Category:"),
        blank(text_before(F.col("category"), "-")),
        F.lit("Price range:"),
        blank(price_range("price")),
        F.lit("Brand:"),
        blank(F.col("brand")),
    )
    return priced(products).select(
        F.lit(side).alias("side"), "id", text.alias("serialized_product"), "brand"
    )


def serialize_products(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Serialised products of both catalogs; stores one table per catalog."""
    parts = []
    for side, table in SIDES.items():
        ser = serialize_products_of(read_table(spark, data_dir, table), side)
        parts.append(materialize(ser, f"serialized_products_{side}", root=root))
    return parts[0].unionByName(parts[1])


def price_range_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Priced products per (catalog side, price range)."""
    parts = [
        priced(read_table(spark, data_dir, table)).select(F.lit(side).alias("side"), price_range("price").alias("price_range"))
        for side, table in SIDES.items()
    ]
    return parts[0].unionByName(parts[1]).groupBy("side", "price_range").agg(F.count(F.lit(1)).alias("products"))


def balanced_pair_sample_of(pairs: DataFrame, k: int) -> DataFrame:
    """At most ``k`` pairs of each label, smallest ``(ltable_id, rtable_id)`` first.

    Each label is cut with its own ``orderBy().limit(k)`` (a per-partition
    top-k and a bounded merge), so no task ever holds a whole label's pairs.
    """
    picks = []
    for label in (1, 0):
        picks.append(
            pairs.where(F.col("label") == label).orderBy("ltable_id", "rtable_id").limit(k)
        )
    both = picks[0].unionByName(picks[1])
    return both.select(
        F.col("ltable_id").alias("left_id"),
        F.col("rtable_id").alias("right_id"),
        (F.col("label") == 1).alias("label"),
    )


def balanced_pair_sample(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The balanced sample of labelled pairs, before any product text is attached."""
    return balanced_pair_sample_of(read_table(spark, data_dir, "product_pairs"), k)


def hydrate_pairs_of(pairs: DataFrame, left: DataFrame, right: DataFrame) -> DataFrame:
    """Attach both serialised texts and brands by two inner joins; pairs without a product vanish."""
    l = left.select(F.col("id").alias("left_id"), F.col("serialized_product").alias("left_product"), F.col("brand").alias("left_brand"))
    r = right.select(F.col("id").alias("right_id"), F.col("serialized_product").alias("right_product"), F.col("brand").alias("right_brand"))
    return pairs.join(l, "left_id", "inner").join(r, "right_id", "inner").select(
        "left_id", "right_id", "label", "left_product", "right_product", "left_brand", "right_brand"
    )


def _serialized(spark: SparkSession, data_dir: str, side: str) -> DataFrame:
    return serialize_products_of(read_table(spark, data_dir, SIDES[side]), side)


def hydrate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every labelled pair with both products' text and brand."""
    pairs = read_table(spark, data_dir, "product_pairs").select(
        F.col("ltable_id").alias("left_id"), F.col("rtable_id").alias("right_id"), (F.col("label") == 1).alias("label")
    )
    return hydrate_pairs_of(pairs, _serialized(spark, data_dir, "a"), _serialized(spark, data_dir, "b"))


def match_predictions_of(
    hydrated: DataFrame,
    matcher: Callable[[str], str],
    workers: int = 4,
    max_attempts: int = 5,
    base_wait: float = 5.0,
) -> DataFrame:
    """Ask the matcher about each labelled pair and parse its reply."""
    return ask_matcher(hydrated, matcher, workers, max_attempts, base_wait).select(
        "left_id",
        "right_id",
        "label",
        "left_product",
        "right_product",
        "left_brand",
        "right_brand",
        "prediction",
        "reply",
        "error",
    )


def ask_matcher(
    pairs: DataFrame, matcher: Callable[[str], str], workers: int = 4, max_attempts: int = 5, base_wait: float = 5.0
) -> DataFrame:
    """``pairs`` with the matcher's ``reply`` to a prompt of both products, its ``prediction`` and any ``error``."""
    prompt = F.format_string(MATCH_PROMPT.replace("{left}", "%s").replace("{right}", "%s"), "left_product", "right_product")
    replied = map_calls(
        pairs.withColumn("prompt", prompt),
        matcher,
        "prompt",
        "reply",
        T.StringType(),
        workers=workers,
        max_attempts=max_attempts,
        base_wait=base_wait,
    )
    return replied.withColumn("prediction", parse_yes_no("reply")).drop("prompt")


def product_match_predictions(
    spark: SparkSession,
    data_dir: str,
    matcher: Callable[[str], str],
    max_k: int = 100,
    root: str | None = None,
    workers: int = 4,
) -> DataFrame:
    """Sample, hydrate and match pairs; replaces table ``product_llm_matches``.

    The sample caps model calls at ``2 x max_k`` before any call is made; the
    stored table is what later reviews read, so replies are never requested
    twice for one run.
    """
    sample = balanced_pair_sample(spark, data_dir, max_k)
    hydrated = hydrate_pairs_of(sample, _serialized(spark, data_dir, "a"), _serialized(spark, data_dir, "b"))
    return materialize(match_predictions_of(hydrated, matcher, workers=workers), "product_llm_matches", root=root)


def similar_products_of(left: DataFrame, right: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``left_id, right_id, similarity`` of all priced products of two catalogs whose titles share enough words.

    Each id counts once. Letter case, word order and extra blanks in titles
    make no difference; a title without words is similar to none.
    """
    sides = [priced(df).dropDuplicates(["id"]).select("id", words_of("title").alias("words")) for df in (left, right)]
    return similar_sets(*sides, threshold)


def catalog_matching(
    spark: SparkSession,
    data_dir: str,
    matcher: Callable[[str], str],
    threshold: float = 0.5,
    root: str | None = None,
    workers: int = 4,
) -> DataFrame:
    """Find the same products in two whole catalogs; replaces table ``catalog_matches``.

    Products with similar titles become candidates, and only those reach the
    matcher. Texts are attached to candidates alone, and replies are stored
    with their pair, so no later reader asks again.
    """
    left, right = (read_table(spark, data_dir, table) for table in SIDES.values())
    candidates = similar_products_of(left, right, threshold)
    texts = [
        serialize_products_of(df.dropDuplicates(["id"]), side).select(F.col("id").alias(f"{name}_id"), F.col("serialized_product").alias(f"{name}_product"))
        for df, side, name in ((left, "a", "left"), (right, "b", "right"))
    ]
    asked = ask_matcher(candidates.join(texts[0], "left_id").join(texts[1], "right_id"), matcher, workers)
    return materialize(asked.select("left_id", "right_id", "similarity", "prediction", "error"), "catalog_matches", root=root)


def unified_catalog_of(left: DataFrame, right: DataFrame, matches: DataFrame) -> DataFrame:
    """All priced products of two catalogs with the group of the same product that each belongs to.

    A group holds everything that ``matches`` with a true prediction connect,
    directly or through others. It is named after its first product, those of
    the left catalog coming before those of the right one.
    """
    name = lambda side, key: F.struct(F.lit(side).alias("side"), F.col(key).cast("bigint").alias("id"))
    links = matches.where("prediction").select(name("a", "left_id").alias("node"), name("b", "right_id").alias("other"))
    groups = connected_groups(links)
    sides = [priced(df).select(name(side, "id").alias("node")).distinct() for df, side in ((left, "a"), (right, "b"))]
    grouped = sides[0].union(sides[1]).join(groups, "node", "left").select("node", F.coalesce("first", "node").alias("first"))
    sizes = grouped.groupBy("first").agg(F.count(F.lit(1)).alias("group_size"))
    return grouped.join(sizes, "first").select("node.side", "node.id", F.concat_ws(":", "first.side", "first.id").alias("group_id"), "group_size")


def unified_catalog(
    spark: SparkSession,
    data_dir: str,
    matcher: Callable[[str], str],
    threshold: float = 0.5,
    root: str | None = None,
    workers: int = 4,
) -> DataFrame:
    """One product list from two retailers' catalogs; replaces table ``unified_catalog``."""
    matches = catalog_matching(spark, data_dir, matcher, threshold, root, workers)
    left, right = (read_table(spark, data_dir, table) for table in SIDES.values())
    return materialize(unified_catalog_of(left, right, matches), "unified_catalog", root=root)


def match_errors_of(predictions: DataFrame) -> DataFrame:
    """Pairs whose non-null prediction differs from the label."""
    return predictions.where(F.col("prediction").isNotNull() & (F.col("prediction") != F.col("label"))).select(
        "right_product", "left_product", "prediction", "label"
    )


def top_evaluated_brands_of(predictions: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent first-catalog brands among evaluated pairs, ranked."""
    counts = predictions.groupBy("left_brand").agg(F.count(F.lit(1)).alias("pairs"))
    return top_k(counts, k, [F.desc("pairs"), F.asc_nulls_last("left_brand")]).select(
        F.col("rank").cast("int").alias("rank"), "left_brand", "pairs"
    )


def match_quality_by_brand_of(predictions: DataFrame) -> DataFrame:
    """Precision, recall and accuracy per first-catalog brand and overall (brand ``__all__``)."""
    scored = predictions.where(F.col("prediction").isNotNull())
    p, y = F.col("prediction"), F.col("label")
    measures = [
        F.count(F.lit(1)).alias("rows"),
        F.count_if(p & y).alias("tp"),
        F.count_if(p & ~y).alias("fp"),
        F.count_if(~p & y).alias("fn"),
        F.count_if(~p & ~y).alias("tn"),
    ]
    per_brand = scored.groupBy(F.col("left_brand").alias("brand")).agg(*measures)
    overall = scored.agg(*measures).select(F.lit("__all__").alias("brand"), "*")
    both = per_brand.unionByName(overall)
    def div(a, b):
        return F.try_divide(a.cast("double"), b.cast("double"))

    return both.select(
        "brand",
        "rows",
        "tp",
        "fp",
        "fn",
        "tn",
        div(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
        div(F.col("tp"), F.col("tp") + F.col("fn")).alias("recall"),
        div(F.col("tp") + F.col("tn"), F.col("rows")).alias("accuracy"),
    )


def normalize_names(df: DataFrame) -> DataFrame:
    """Lower-case column names with blanks replaced by ``_``; colliding names raise."""
    names = [c.lower().replace(" ", "_") for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"column names collide after normalising: {df.columns} -> {names}")
    return df.toDF(*names)


def ingest_csv(spark: SparkSession, path: str, dest: str) -> DataFrame:
    """Read a CSV export with a header and write it as a typed Parquet table at ``dest``.

    Quoted fields may hold newlines, commas and doubled quotes; types are
    inferred from the values; empty fields become null. A multi-line CSV file
    can only be split per file, so large exports should arrive as many files.
    """
    raw = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("inferSchema", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    typed = normalize_names(raw)
    # Integers are stored as 64-bit whatever width inference picked.
    typed = typed.select(
        *[
            F.col(f.name).cast("bigint") if isinstance(f.dataType, (T.IntegerType, T.ShortType, T.ByteType)) else F.col(f.name)
            for f in typed.schema.fields
        ]
    )
    typed.write.mode("overwrite").parquet(dest)
    return spark.read.parquet(dest)


_SERIALIZE_SQL = """
  SELECT {side} AS side, id,
         'Title: ' || coalesce(title, '') || ' Category: ' || coalesce(split_part(category, '-', 1), '')
         || ' Price range: ' || CASE WHEN ceil(log10(price)) >= 0
                                     THEN '1' || repeat('0', ceil(log10(price))::INT)
                                     ELSE '0.' || repeat('0', (-ceil(log10(price)) - 1)::INT) || '1' END
         || ' Brand: ' || coalesce(brand, '') AS serialized_product,
         brand
  FROM {table} WHERE price IS NOT NULL AND NOT isnan(price) AND price > 0"""

SERIALIZE_PRODUCTS_SQL = (
    _SERIALIZE_SQL.format(side="'a'", table="products_a") + "\nUNION ALL" + _SERIALIZE_SQL.format(side="'b'", table="products_b")
)

_PRICE_RANGE_SQL = """CASE WHEN ceil(log10(price)) >= 0 THEN '1' || repeat('0', ceil(log10(price))::INT)
       ELSE '0.' || repeat('0', (-ceil(log10(price)) - 1)::INT) || '1' END"""

PRICE_RANGE_COUNTS_SQL = f"""
SELECT side, price_range, count(*) AS products FROM (
  SELECT 'a' AS side, {_PRICE_RANGE_SQL} AS price_range FROM products_a WHERE price IS NOT NULL AND NOT isnan(price) AND price > 0
  UNION ALL
  SELECT 'b', {_PRICE_RANGE_SQL} FROM products_b WHERE price IS NOT NULL AND NOT isnan(price) AND price > 0
) GROUP BY ALL
"""

BALANCED_PAIR_SAMPLE_SQL = """
SELECT left_id, right_id, label FROM (
  SELECT ltable_id AS left_id, rtable_id AS right_id, label = 1 AS label,
         row_number() OVER (PARTITION BY label ORDER BY ltable_id, rtable_id) AS rn
  FROM product_pairs WHERE label IN (0, 1)
) WHERE rn <= 100
"""

_SERIALIZED_CTE = f"""WITH ser AS ({SERIALIZE_PRODUCTS_SQL})"""

HYDRATE_PAIRS_SQL = f"""{_SERIALIZED_CTE}
SELECT p.ltable_id AS left_id, p.rtable_id AS right_id, p.label = 1 AS label,
       a.serialized_product AS left_product, b.serialized_product AS right_product,
       a.brand AS left_brand, b.brand AS right_brand
FROM product_pairs p
JOIN ser a ON a.side = 'a' AND a.id = p.ltable_id
JOIN ser b ON b.side = 'b' AND b.id = p.rtable_id
"""

# Predictions of the brand-comparing stand-in matcher used when the jobs are exercised.
_PREDICTIONS_SQL = f"""{_SERIALIZED_CTE},
sample AS ({BALANCED_PAIR_SAMPLE_SQL}),
hydrated AS (
  SELECT s.left_id, s.right_id, s.label, a.serialized_product AS left_product, b.serialized_product AS right_product,
         a.brand AS left_brand, b.brand AS right_brand
  FROM sample s JOIN ser a ON a.side = 'a' AND a.id = s.left_id JOIN ser b ON b.side = 'b' AND b.id = s.right_id
),
predicted AS (
  SELECT *, CASE WHEN lower(coalesce(left_brand, '')) = lower(coalesce(right_brand, '')) THEN 'Yes.' ELSE 'No.' END AS reply
  FROM hydrated
)"""

PRODUCT_MATCH_PREDICTIONS_SQL = (
    _PREDICTIONS_SQL
    + """
SELECT left_id, right_id, label, left_product, right_product, left_brand, right_brand,
       reply = 'Yes.' AS prediction, reply, NULL::VARCHAR AS error FROM predicted"""
)

MATCH_ERRORS_SQL = (
    _PREDICTIONS_SQL
    + """
SELECT right_product, left_product, reply = 'Yes.' AS prediction, label FROM predicted WHERE (reply = 'Yes.') <> label"""
)

TOP_EVALUATED_BRANDS_SQL = (
    _PREDICTIONS_SQL
    + """
SELECT CAST(row_number() OVER (ORDER BY pairs DESC, left_brand ASC NULLS LAST) AS INTEGER) AS rank, left_brand, pairs
FROM (SELECT left_brand, count(*) AS pairs FROM predicted GROUP BY left_brand)
ORDER BY pairs DESC, left_brand ASC NULLS LAST LIMIT 10"""
)

MATCH_QUALITY_BY_BRAND_SQL = (
    _PREDICTIONS_SQL
    + """,
scored AS (SELECT left_brand AS brand, reply = 'Yes.' AS p, label AS y FROM predicted),
counts AS (
  SELECT brand, count(*) AS rows, count(*) FILTER (WHERE p AND y) AS tp, count(*) FILTER (WHERE p AND NOT y) AS fp,
         count(*) FILTER (WHERE NOT p AND y) AS fn, count(*) FILTER (WHERE NOT p AND NOT y) AS tn
  FROM scored GROUP BY brand
  UNION ALL
  SELECT '__all__', count(*), count(*) FILTER (WHERE p AND y), count(*) FILTER (WHERE p AND NOT y),
         count(*) FILTER (WHERE NOT p AND y), count(*) FILTER (WHERE NOT p AND NOT y) FROM scored
)
SELECT brand, rows, tp, fp, fn, tn,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall,
       CASE WHEN rows > 0 THEN (tp + tn) / rows END AS accuracy
FROM counts"""
)

# The reference matcher says yes when both brands are present and equal, ignoring case.
CATALOG_MATCHING_SQL = r"""
WITH a AS (SELECT id, any_value(brand) AS brand, list_distinct(list_filter(string_split_regex(lower(any_value(title)), '[ \t\n\r]+'), lambda w: w <> '')) AS words
           FROM products_a WHERE price > 0 AND NOT isnan(price) GROUP BY id),
b AS (SELECT id, any_value(brand) AS brand, list_distinct(list_filter(string_split_regex(lower(any_value(title)), '[ \t\n\r]+'), lambda w: w <> '')) AS words
      FROM products_b WHERE price > 0 AND NOT isnan(price) GROUP BY id),
shared AS (SELECT x.id AS left_id, y.id AS right_id, count(*) AS n
           FROM (SELECT id, unnest(words) AS word FROM a) x JOIN (SELECT id, unnest(words) AS word FROM b) y USING (word) GROUP BY ALL)
SELECT left_id, right_id, n / (len(a.words) + len(b.words) - n) AS similarity,
       coalesce(a.brand <> '' AND lower(a.brand) = lower(b.brand), false) AS prediction, NULL::VARCHAR AS error
FROM shared JOIN a ON a.id = left_id JOIN b ON b.id = right_id
WHERE n / (len(a.words) + len(b.words) - n) >= 0.5
"""
