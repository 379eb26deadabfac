"""Models as catalog views and as checked tables, against the models themselves."""

from __future__ import annotations

import os
import tempfile

import pytest

from epistats.plans import models, runs, views
from epistats.sources import catalog, tables


@pytest.fixture
def namespace(spark, scratch):
    folder = tempfile.mkdtemp(prefix="models-", dir=scratch)
    name = os.path.basename(folder).replace("-", "_").lower()
    catalog.create_namespace(spark, name, f"{folder}/{name}.db")
    return name, folder


def _models(daily, snapshot):
    profile = models.country_profile(snapshot)
    return {"country_profile": profile, "country_weekly": models.country_weekly(daily), "country_monthly": models.country_monthly(daily, profile)}


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_views_equal_the_models_in_another_session(spark, data_root, namespace, dataset):
    name, folder = namespace
    snapshot, daily = tables.country_snapshot(spark, f"{data_root}/{dataset}"), tables.daily_country(spark, f"{data_root}/{dataset}")
    catalog.replace_rows(snapshot, f"{name}.country_snapshot", f"{folder}/snapshot")
    catalog.replace_rows(daily.where("Date < '2020-06-01'"), f"{name}.daily_country", f"{folder}/daily")
    views.define_views(spark, name)
    reader = spark.newSession()
    for rows in (daily.where("Date < '2020-06-01'"), daily):
        catalog.replace_rows(rows, f"{name}.daily_country", f"{folder}/daily")
        catalog.refresh_session(reader, name)
        for model, df in _models(rows, snapshot).items():
            view = reader.table(f"{name}.{model}")
            assert view.dtypes == df.dtypes
            assert sorted(map(repr, view.collect())) == sorted(map(repr, df.collect())), model


def test_rows_without_a_key_are_set_apart(spark, namespace):
    name, folder = namespace
    built = {"m": spark.createDataFrame([(1, "a", None), (None, "b", 2), (3, None, 3), (4, "d", 4)], "k long, l string, v long")}
    for _ in range(2):
        assert [tuple(r) for r in runs.publish_models(built, {"m": ("k", "l")}, name, folder).collect()] == [("m", 2, 2)]
    assert sorted(r["v"] or 0 for r in spark.table(f"{name}.m").collect()) == [0, 4]
    assert sorted(r["v"] for r in spark.table(f"{name}.m_rejected").collect()) == [2, 3]
    whole = {"m": built["m"].where("k = 1")}
    assert [tuple(r) for r in runs.publish_models(whole, {"m": ("k",)}, name, folder).collect()] == [("m", 1, 0)]
