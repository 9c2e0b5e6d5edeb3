"""TF-IDF, category dictionaries and assembled feature vectors as tables.

These are the fitted vocabulary and dictionaries, and each example's sparse
vector, written as DataFrames: (row key, term) counts, (term, df, idf,
position), (feature, value, rows, position) and (row key, index, value).
Dictionaries stay distributed: positions come from a range-partitioned
numbering, so a vocabulary or a nearly unique feature such as `text` is
never gathered into one task or onto the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from timecard.functions.text import terms
from timecard.operators.sequence import position_within
from timecard.schemas import STRING_FEATURES

ROW_KEY = ["owner_id", "event_id", "entry_id"]


def term_counts(examples: DataFrame, key: list[str] = ROW_KEY, text: str = "text") -> DataFrame:
    """(key, term, count) for each term occurrence in each example's text."""
    # A text is smaller than its terms with a key each, so texts are dealt. The planner would choose too few partitions
    # for the terms by the texts' size, so their number is given.
    parts = int(examples.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = examples.select(*key, text).repartition(parts, *key)
    exploded = dealt.select(*key, F.explode(terms(text)).alias("term"))
    return exploded.groupBy(*key, "term").agg(F.count(F.lit(1)).cast("int").alias("count"))


def term_idf(corpus: DataFrame, key: list[str] = ROW_KEY, text: str = "text") -> DataFrame:
    """The fitted vocabulary: (term, df, idf, position) over the corpus rows.

    idf = ln((1 + N) / (1 + df)) + 1; position is the term's rank in
    code-point order.
    """
    n_docs = corpus.count()
    counts = term_counts(corpus, key, text)
    vocab = counts.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    vocab = vocab.withColumn("idf", F.log((F.lit(1.0) + n_docs) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0))
    ranked = position_within(vocab.withColumn("_g", F.lit(0)), ["_g"], [F.col("term").asc()])
    return ranked.select("term", "df", "idf", "position")


def tfidf(examples: DataFrame, vocab: DataFrame, key: list[str] = ROW_KEY, text: str = "text",
          carry: list[str] = ()) -> DataFrame:
    """(key, term, weight): count x idf over vocabulary terms, L2-normalised per row.

    Vocabulary columns named in `carry` come along.
    """
    raw = term_counts(examples, key, text).join(vocab.select("term", "idf", *carry), "term", "inner")
    raw = raw.withColumn("_raw", F.col("count") * F.col("idf"))
    norm = F.sqrt(F.sum(F.col("_raw") * F.col("_raw")).over(Window.partitionBy(*key)))
    return raw.select(*key, "term", (F.col("_raw") / norm).alias("weight"), *carry)


def feature_values(examples: DataFrame, key: list[str] = ROW_KEY, features: list[str] = STRING_FEATURES) -> DataFrame:
    """(key, feature, value) for every string feature of every example."""
    return examples.unpivot(key, features, "feature", "value")


def category_dictionary(corpus: DataFrame, key: list[str] = ROW_KEY,
                        features: list[str] = STRING_FEATURES) -> DataFrame:
    """(feature, value, rows, position): each value seen per feature, ranked in code-point order."""
    vals = feature_values(corpus, key, features).groupBy("feature", "value").agg(
        F.count(F.lit(1)).alias("rows"))
    ranked = position_within(vals, ["feature"], [F.col("value").asc_nulls_first()])
    return ranked.select("feature", "value", "rows", "position")


def one_hot(examples: DataFrame, dictionary: DataFrame, key: list[str] = ROW_KEY,
            features: list[str] = STRING_FEATURES) -> DataFrame:
    """(key, feature, value, position); position null when the value is not in the dictionary."""
    vals = feature_values(examples, key, features)
    d = dictionary.select(F.col("feature").alias("_f"), F.col("value").alias("_v"), "position")
    cond = (vals["feature"] == d["_f"]) & vals["value"].eqNullSafe(d["_v"])
    return vals.join(d, cond, "left").select(*key, "feature", "value", "position")


def block_offsets(vocab: DataFrame, dictionary: DataFrame, features: list[str] = STRING_FEATURES) -> DataFrame:
    """(feature, offset): where each feature's one-hot block starts in the vector.

    The TF-IDF block (vocabulary size) comes first, then the features in
    the given order. The result has one row per feature.
    """
    order = F.create_map(*[x for i, f in enumerate(features) for x in (F.lit(f), F.lit(i))])
    sizes = dictionary.groupBy("feature").agg(F.count(F.lit(1)).alias("_size"))
    all_features = dictionary.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    sizes = all_features.join(sizes, "feature", "left").fillna(0, ["_size"])
    vocab_size = vocab.count()
    # A window over the twelve feature rows: bounded by the feature count.
    w = Window.orderBy(order[F.col("feature")]).rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select(
        "feature", (F.lit(vocab_size) + F.coalesce(F.sum("_size").over(w), F.lit(0))).cast("int").alias("offset"))


def assemble_features(tfidf_rows: DataFrame, hot: DataFrame, offsets: DataFrame, key: list[str] = ROW_KEY) -> DataFrame:
    """(key, index, value): the non-zero entries of each example's vector. `tfidf_rows` carry their terms' position."""
    text_part = tfidf_rows.select(
        *key, F.col("position").alias("index"), F.col("weight").alias("value"))
    cat_part = (
        hot.filter(F.col("position").isNotNull())
        .join(F.broadcast(offsets), "feature", "inner")
        .select(*key, (F.col("offset") + F.col("position")).cast("int").alias("index"), F.lit(1.0).alias("value"))
    )
    return text_part.unionByName(cat_part)
