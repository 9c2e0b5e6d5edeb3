"""Feature tables and label encoding against their DuckDB reference SQL."""

from __future__ import annotations

import pytest

from tests.compare import assert_same
from timecard.plans import learning as L
from timecard.plans import learning_sql as S

CASES = [
    (L.term_counts, S.TERM_COUNTS_SQL),
    (L.term_idf, S.TERM_IDF_SQL),
    (L.tfidf, S.TFIDF_SQL),
    (L.category_dictionary, S.CATEGORY_DICTIONARY_SQL),
    (L.one_hot, S.ONE_HOT_SQL),
    (L.assemble_features, S.ASSEMBLE_FEATURES_SQL),
    (L.encode_labels, S.ENCODE_LABELS_SQL),
    (L.majority_baseline, S.MAJORITY_BASELINE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_matches_reference(spark, request, which, query, sql):
    base = request.getfixturevalue(which)
    assert_same(query(spark, base), base, sql)
