"""Sparse feature vectors for many models at once.

`rows` holds the examples of one or several problems, each with its own model: `problem` numbers them and `fit` marks the
rows that its model learns from. A feature's index is the hash of its name and value, so no dictionary is needed: a value
that no fitted row has gets no weight. Only document frequencies are fitted, one table for all problems.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timecard.functions.text import terms
from timecard.learning import features as FS
from timecard.schemas import STRING_FEATURES

# Numeric columns that can join the features, and the largest usual value of each, which becomes about 1.
NUMERIC_FEATURES = {"attendee_cnt": 20, "start_hour": 23}


@dataclass(frozen=True)
class FeatureSettings:
    """What the vectors are made of: the column that gives the TF-IDF block, and whether numbers join it.

    `hashed` folds terms and values into a fixed number of places and needs no document frequencies.
    """

    text: str = "text"
    numeric: bool = False
    hashed: bool = False
    text_width: int = 1 << 18
    category_width: int = 1 << 18


def document_frequencies(rows: DataFrame, settings: FeatureSettings) -> DataFrame:
    """(problem, term, idf) over the fitted rows: idf = ln((1 + N) / (1 + df)) + 1."""
    fitted = rows.where("fit")
    sizes = fitted.groupBy("problem").agg(F.count("*").alias("n"))
    found = fitted.select("problem", F.explode(F.array_distinct(terms(settings.text))).alias("term"))
    return (found.groupBy("problem", "term").agg(F.count("*").alias("df")).join(F.broadcast(sizes), "problem")
            .select("problem", "term", (F.log((F.lit(1.0) + F.col("n")) / (F.lit(1.0) + F.col("df"))) + 1).alias("idf")))


def _entry(index: Column, value: Column) -> Column:
    return F.struct(index.alias("index"), value.cast("double").alias("value"))


def _fields(settings: FeatureSettings) -> Column:
    """One entry for each string feature, and for each number if these take part."""
    found = [_entry(F.xxhash64(F.lit(name), F.col(name)), F.lit(1.0)) for name in STRING_FEATURES]
    if settings.numeric:
        found += [_entry(F.xxhash64(F.lit("number"), F.lit(name)), F.coalesce(F.col(name), F.lit(0)) / F.lit(float(top)))
                  for name, top in NUMERIC_FEATURES.items()]
    return F.array(*found)


def without_numbers(vectors: DataFrame) -> DataFrame:
    """Vectors that were made with `numeric`, as they are without it."""
    size = F.size("idx") - len(NUMERIC_FEATURES)  # the numbers come last
    return vectors.withColumns({name: F.slice(name, F.lit(1), size) for name in ("idx", "val")})


def _length(words: str) -> Column:
    return F.sqrt(F.aggregate(words, F.lit(0.0), lambda total, word: total + word["value"] * word["value"]))


def _by_row(rows: DataFrame, own: list[str]) -> DataFrame:
    """`rows` with `own` as one column `own`, dealt by it.

    Counting a row's terms, collecting them and joining them with the row then move nothing again. With several columns the
    planner moves all rows for the join if one column is a constant, as `problem` often is.
    """
    return rows.select(F.struct(*own).alias("own"), *(name for name in rows.columns if name not in own)).repartition("own")


def _weighted_words(rows: DataFrame, frequencies: DataFrame, settings: FeatureSettings) -> DataFrame:
    """The terms of each row of `_by_row` with count times idf, before they are brought to unit length."""
    counts = rows.select("own", F.explode(terms(settings.text)).alias("term")).groupBy("own", "term").agg(
        F.count("*").alias("n")).withColumn("problem", F.col("own.problem"))
    word = F.struct(F.xxhash64(F.lit("term"), F.col("term")).alias("index"), (F.col("n") * F.col("idf")).alias("value"), "term")
    return counts.join(frequencies, ["problem", "term"]).groupBy("own").agg(F.sort_array(F.collect_list(word)).alias("words"))


def named_features(rows: DataFrame, frequencies: DataFrame, key: list[str], settings: FeatureSettings) -> DataFrame:
    """(problem, key, feature, value, index, amount): what `sparse_vectors` holds, with names.

    `feature` is 'term' for a word of the text, else a string column's name; `value` is the word or the column's value.
    """
    own = ["problem", *key]
    words = (_weighted_words(_by_row(rows, own), frequencies, settings).withColumn("length", _length("words"))
             .select("own.*", "length", F.explode("words").alias("word"))
             .select(*own, F.lit("term").alias("feature"), F.col("word.term").alias("value"), "word.index",
                     (F.col("word.value") / F.col("length")).alias("amount")))
    fields = F.explode(F.array(*(F.struct(F.lit(name).alias("feature"), F.col(name).alias("value"),
                                          F.xxhash64(F.lit(name), F.col(name)).alias("index")) for name in STRING_FEATURES)))
    return words.unionByName(rows.select(*own, fields.alias("f")).select(*own, "f.*", F.lit(1.0).alias("amount")))


def sparse_vectors(rows: DataFrame, frequencies: DataFrame | None, key: list[str], settings: FeatureSettings,
                   extra: list[str] = ()) -> DataFrame:
    """(problem, key, extra, idx, val) for every row; terms that no fitted row of its problem has are left out."""
    own = ["problem", *key]
    if settings.hashed:
        return FS.hashed_vectors(rows, own, settings.text_width, settings.category_width, list(extra)).withColumn(
            "idx", F.col("idx").cast("array<long>"))
    rows = _by_row(rows.select(*own, *extra, F.col(settings.text).alias("words_of"), _fields(settings).alias("fields")), own)
    words = _weighted_words(rows, frequencies, replace(settings, text="words_of"))
    unit = F.transform("words", lambda word: _entry(word["index"], word["value"] / F.col("length")))
    return (rows.join(words, "own", "left")
            .withColumn("length", _length("words"))
            .withColumn("all", F.when(F.col("words").isNull(), F.col("fields")).otherwise(F.concat(unit, "fields")))
            .select("own.*", *extra, F.col("all.index").alias("idx"), F.col("all.value").alias("val")))
