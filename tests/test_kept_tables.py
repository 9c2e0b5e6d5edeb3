"""Tables and vectors that several learning steps share."""

from pyspark.sql import functions as F

from timecard.learning import vectors as V
from timecard.schemas import STRING_FEATURES
from timecard.session import checkpoint_dir, keep_table


def test_a_kept_table_has_the_same_rows(spark):
    given = spark.createDataFrame([(1, "a", [1, None], 0.5), (1, "a", [1, None], 0.5), (None, None, None, None)],
                                  "n long, s string, l array<int>, d double")
    kept = keep_table(given)
    assert kept.dtypes == given.dtypes and sorted(map(str, kept.collect())) == sorted(map(str, given.collect()))
    assert all(checkpoint_dir(spark).split(":")[-1].lstrip("/") in path for path in kept.inputFiles())
    assert keep_table(given.limit(0)).count() == 0


def test_vectors_without_numbers_equal_those_made_without(spark):
    rows = spark.createDataFrame([(1, "sync team", 3, 9), (2, "", 1, None), (3, None, None, 10)],
                                 "id int, text string, attendee_cnt int, start_hour int")
    rows = rows.withColumns({name: F.lit("x") for name in STRING_FEATURES if name != "text"}).withColumns(
        {"problem": F.lit(0), "fit": F.lit(True)})
    found = []
    for numeric in (False, True):
        settings = V.FeatureSettings(numeric=numeric)
        found.append(V.sparse_vectors(rows, V.document_frequencies(rows, settings), ["id"], settings))
    plain, numbered = found
    assert sorted(V.without_numbers(numbered).collect()) == sorted(plain.collect()) != sorted(numbered.collect())
