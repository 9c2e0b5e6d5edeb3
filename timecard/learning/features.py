"""Fitted feature spaces and per-row sparse vectors, kept as DataFrames.

A `FeatureSpace` is the vocabulary with idf values, the category
dictionaries and the block offsets, all fitted on training rows. `entries`
gives the non-zero entries of each row's vector.
The hashed space replaces the fitted vocabulary and dictionaries with
fixed-width hashing, so the model width no longer grows with the data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from timecard.functions.text import terms
from timecard.learning import feature_tables as FT
from timecard.schemas import STRING_FEATURES


@dataclass
class FeatureSpace:
    """Fitted vocabulary, dictionaries and block offsets; width is the vector length."""

    vocab: DataFrame
    dictionary: DataFrame
    offsets: DataFrame
    width: int
    features: tuple = tuple(STRING_FEATURES)


def fit_space(corpus: DataFrame, key: list[str] = FT.ROW_KEY, features: list[str] = STRING_FEATURES) -> FeatureSpace:
    """Fit the vocabulary and dictionaries on the corpus rows and cache them."""
    vocab = FT.term_idf(corpus, key).cache()
    dictionary = FT.category_dictionary(corpus, key, features).cache()
    offsets = FT.block_offsets(vocab, dictionary, features).cache()
    width = vocab.count() + dictionary.count()
    return FeatureSpace(vocab, dictionary, offsets, int(width), tuple(features))


def entries(space: FeatureSpace, rows: DataFrame, key: list[str]) -> DataFrame:
    """(key, index, value): non-zero vector entries of each row under the fitted space."""
    feats = list(space.features)
    weights = FT.tfidf(rows, space.vocab, key, carry=["position"])
    hot = FT.one_hot(rows, space.dictionary, key, feats)
    return FT.assemble_features(weights, hot, space.offsets, key)


def gather(rows: DataFrame, parts: DataFrame, key: list[str], extra: list[str] = ()) -> DataFrame:
    """Collect each row's entries into index-ordered idx and val arrays (empty when none)."""
    per_row = parts.groupBy(*key).agg(F.sort_array(F.collect_list(F.struct("index", "value"))).alias("_e"))
    out = rows.select(*key, *extra).join(per_row, key, "left")
    empty_i = F.array().cast("array<int>")
    empty_d = F.array().cast("array<double>")
    return out.select(
        *key, *extra,
        F.coalesce(F.col("_e.index"), empty_i).alias("idx"),
        F.coalesce(F.col("_e.value"), empty_d).alias("val"),
    )


# ---- Hashed features ----------------------------------------------------------

def hashed_entries(rows: DataFrame, key: list[str], text_width: int = 1 << 18, category_width: int = 1 << 18,
                   features: list[str] = STRING_FEATURES) -> DataFrame:
    """(key, index, value) with hashed buckets instead of fitted dictionaries.

    Text terms go to bucket pmod(xxhash64(term), text_width) with their
    counts, L2-normalised per row; each (feature, value) goes to
    text_width + pmod(xxhash64(feature, value), category_width) with 1.0.
    Colliding entries add up. No dictionary is fitted or stored.
    """
    tf = (
        rows.select(*key, F.explode(terms(F.coalesce(F.col("text"), F.lit("")))).alias("term"))
        .select(*key, F.pmod(F.xxhash64("term"), F.lit(text_width)).cast("int").alias("index"))
        .groupBy(*key, "index").agg(F.count(F.lit(1)).cast("double").alias("value"))
    )
    norm = F.sqrt(F.sum(F.col("value") * F.col("value")).over(Window.partitionBy(*key)))
    tf = tf.select(*key, "index", (F.col("value") / norm).alias("value"))
    cats = (
        FT.feature_values(rows, key, features)
        .filter(F.col("value").isNotNull())
        .select(*key, (F.lit(text_width) + F.pmod(F.xxhash64("feature", "value"), F.lit(category_width)))
                .cast("int").alias("index"))
        .groupBy(*key, "index").agg(F.count(F.lit(1)).cast("double").alias("value"))
    )
    return tf.unionByName(cats)


def hashed_vectors(rows: DataFrame, key: list[str], text_width: int = 1 << 18, category_width: int = 1 << 18,
                   extra: list[str] = ()) -> DataFrame:
    return gather(rows, hashed_entries(rows, key, text_width, category_width), key, list(extra))
