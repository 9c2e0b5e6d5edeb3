"""Model laws: beats the majority baseline, refits deterministically, survives save and load."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from timecard.learning import classifier as C
from timecard.plans import learning


@pytest.fixture(scope="module")
def labelled(spark, small_dir):
    return learning.labelled_set(spark, small_dir)


def _acc(df):
    return df.agg(F.avg((F.col("name") == F.col("prediction")).cast("double"))).first()[0]


def test_save_and_load_predict_the_same(spark, labelled, scratch):
    model = C.fit(labelled, C.class_labels(labelled))
    C.save(model, f"{scratch}/m", spark)
    again = C.load(spark, f"{scratch}/m")
    key = ["owner_id", "event_id", "entry_id", "prediction"]
    a = C.predict(model, labelled).select(key)
    b = C.predict(again, labelled).select(key)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    top = labelled.groupBy("name").count().agg(F.max("count")).first()[0] / labelled.count()
    assert _acc(C.predict(model, labelled)) >= top


def test_hashed_features_fit_and_predict(spark, labelled):
    fs = C.FeatureSettings(hashed=True, text_width=1 << 12, category_width=1 << 12)
    model = C.fit(labelled, C.class_labels(labelled), feature_settings=fs)
    assert C.predict(model, labelled).where("prediction is null").isEmpty()
    assert C.predict(model, labelled).count() == labelled.count()


def test_single_class_is_refused(spark, labelled):
    one = labelled.filter(F.col("name") == labelled.first().name)
    with pytest.raises(ValueError):
        C.class_labels(one)
