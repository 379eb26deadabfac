"""Landing CSV folders and archives, CSV parsing rules, renames and load modes.

All files here are small invented extracts written by the tests themselves.
"""

from __future__ import annotations

import datetime as dt
import gzip
import os
import tempfile
import zipfile

import pytest

from epistats.sources import catalog, lake

SNAPSHOT_CSV = """Country_region,Continent,WHO_Region,Population,TotalCases
Alpha,Asia,R1,100000001,5000
Bravo,Europe,R2,100000000,20000
Cedar,Europe,R2,600000,300
Cedar,Europe,R2,400000,200
Delta,Africa,R3,999999,40000
Echo,,,,700
Fjord,Oceania,R4,0,5
Gulf,Asia,R1,210000,1
Gulf,Europe,R2,200000,1
"""

DAILY_CSV = """Date,Country_region,WHO_Region,Confirmed,Deaths
2020-01-25,Alpha,East,100,1
2020-01-26,Alpha,East,400,2
2020-01-27,Alpha,East,1000,5
2020-02-01,Alpha,East,2000,10
2020-01-26,Bravo,West,3400,30
2020-01-26,Echo,West,10,0
2020-01-27,Echo,West,8,
2020-01-27,Gulf,East,1,0
2021-01-01,Zulu,South,7,0
"""


def _folder(root: str, files: dict[str, str]) -> str:
    path = tempfile.mkdtemp(prefix="in-", dir=root)
    for name, text in files.items():
        full = os.path.join(path, name)
        os.makedirs(os.path.dirname(full), exist_ok=True)
        with open(full, "w", encoding="utf-8") as f:
            f.write(text)
    return path


MIXED = {
    "snapshot.csv": SNAPSHOT_CSV,
    "daily.csv": DAILY_CSV,
    "notes.txt": "not a table\n",
    "UPPER.CSV": "a,b\n1,2\n",
}


def test_mixed_folder_lands_each_csv_as_its_own_table(spark, scratch):
    src = _folder(scratch, MIXED)
    before = {n: open(os.path.join(src, n)).read() for n in MIXED}
    out = tempfile.mkdtemp(prefix="lake-", dir=scratch)
    manifest = {r["member"]: r for r in lake.land_folder(spark, src, out, "ds").collect()}
    assert manifest["snapshot.csv"]["status"] == "loaded" and manifest["snapshot.csv"]["rows"] == 9
    assert manifest["daily.csv"]["rows"] == 9 and manifest["daily.csv"]["columns"] == 5
    assert manifest["notes.txt"]["status"] == "skipped" and manifest["UPPER.CSV"]["status"] == "skipped"
    snap = spark.read.parquet(f"{out}/ds/snapshot")
    daily = spark.read.parquet(f"{out}/ds/daily")
    assert dict(snap.dtypes)["Population"] == "bigint" and dict(daily.dtypes)["Date"] == "date"
    assert snap.columns != daily.columns
    assert {n: open(os.path.join(src, n)).read() for n in MIXED} == before
    again = lake.land_folder(spark, src, out, "ds").collect()
    assert len(again) == 4


def _zip(root: str, files: dict[str, str], extra: dict[str, str] | None = None) -> str:
    path = os.path.join(tempfile.mkdtemp(prefix="zip-", dir=root), "ds.zip")
    with zipfile.ZipFile(path, "w") as z:
        for name, text in {**files, **(extra or {})}.items():
            z.writestr(name, text)
    return path


def test_archive_members_expand_with_identical_bytes(spark, scratch):
    archive = _zip(scratch, MIXED)
    members = lake.archive_members(spark, archive)
    assert sorted(r["member"] for r in members.collect()) == sorted(MIXED)
    landing = tempfile.mkdtemp(prefix="landing-", dir=scratch)
    copied = lake.expand_members(members, landing).collect()
    assert len(copied) == 4
    for name, text in MIXED.items():
        with open(os.path.join(landing, name), encoding="utf-8") as f:
            assert f.read() == text


def test_land_archive_once_and_suffix_rule(spark, scratch):
    archive = _zip(scratch, {"a.csv.d/b.csv": DAILY_CSV, "readme.txt": "hello\n", "EXTRA.CSV": "x\n1\n"})
    out = tempfile.mkdtemp(prefix="lake-", dir=scratch)
    manifest = {r["member"]: r for r in lake.land_archive(spark, archive, out, "ds").collect()}
    assert manifest["a.csv.d/b.csv"]["table"] == "b" and manifest["a.csv.d/b.csv"]["rows"] == 9
    assert manifest["readme.txt"]["status"] == "skipped" and manifest["EXTRA.CSV"]["status"] == "skipped"
    assert spark.read.parquet(f"{out}/ds/b").count() == 9
    # A second run over a complete dataset changes nothing.
    stamp = os.path.getmtime(os.path.join(out, "ds", "_manifest", "_SUCCESS"))
    lake.land_archive(spark, archive, out, "ds").collect()
    assert os.path.getmtime(os.path.join(out, "ds", "_manifest", "_SUCCESS")) == stamp


def test_land_archive_redoes_an_incomplete_load(spark, scratch):
    archive = _zip(scratch, {"daily.csv": DAILY_CSV})
    out = tempfile.mkdtemp(prefix="lake-", dir=scratch)
    os.makedirs(os.path.join(out, "ds", "daily"))
    with open(os.path.join(out, "ds", "daily", "part-leftover.txt"), "w") as f:
        f.write("half written\n")
    manifest = lake.land_archive(spark, archive, out, "ds").collect()
    assert manifest[0]["rows"] == 9
    assert spark.read.parquet(f"{out}/ds/daily").count() == 9


def test_unsafe_member_names_are_rejected(spark, scratch):
    archive = _zip(scratch, {"../escape.csv": DAILY_CSV})
    out = tempfile.mkdtemp(prefix="lake-", dir=scratch)
    with pytest.raises(ValueError, match="escape"):
        lake.land_archive(spark, archive, out, "ds")
    assert not os.path.exists(os.path.join(out, "ds", "escape"))
    assert lake.unsafe_member("/abs.csv") and lake.unsafe_member("a/../../b.csv") and not lake.unsafe_member("a..b.csv")


def test_rename_columns_literal_dot(spark, scratch):
    df = spark.createDataFrame([(1, 2, 3)], "`No. of countries` long, `a.b.c` long, `Date` long")
    renamed = lake.rename_columns(df)
    assert renamed.columns == ["No  of countries", "a b c", "Date"]
    src = f"{scratch}/rename-src"
    df.write.mode("overwrite").parquet(src)
    back = lake.rewrite_renamed(spark, src, f"{scratch}/rename-dst")
    assert back.columns == ["No  of countries", "a b c", "Date"] and back.count() == 1
    assert spark.read.parquet(src).columns == df.columns
    clash = spark.createDataFrame([(1, 2)], "`a.b` long, `A b` long")
    with pytest.raises(ValueError, match="clash"):
        lake.rename_columns(clash)


def test_full_refresh_and_load_once(spark, scratch):
    first = spark.createDataFrame([(1,), (2,)], "v long")
    second = spark.createDataFrame([(3,)], "v long")
    refresh = f"{scratch}/refresh-{os.getpid()}"
    once = f"{scratch}/once-{os.getpid()}"
    lake.write_table(first, refresh)
    lake.load_once(first, once)
    assert sorted(r[0] for r in lake.write_table(second, refresh).collect()) == [3]
    assert sorted(r[0] for r in lake.load_once(second, once).collect()) == [1, 2]
    half = f"{scratch}/half-{os.getpid()}"
    os.makedirs(half)
    assert sorted(r[0] for r in lake.load_once(second, half).collect()) == [3]


def test_single_csv_landing_and_external_table(spark, scratch):
    src = _folder(scratch, {"country_latest.csv": "Country_Region,Confirmed\n  Nyro,5\nKasel,7\n"})
    out = tempfile.mkdtemp(prefix="lake-", dir=scratch)
    raw, parquet = lake.land_csv(spark, os.path.join(src, "country_latest.csv"), out)
    with open(raw[len("file:"):] if raw.startswith("file:") else raw, encoding="utf-8") as f:
        assert f.read() == "Country_Region,Confirmed\n  Nyro,5\nKasel,7\n"
    catalog.create_namespace(spark, "landing_test", f"{out}/catalog/landing_test.db")
    table = catalog.register_external(spark, "landing_test.country_latest", parquet, replace=True)
    assert sorted(r["Country_Region"] for r in table.collect()) == ["  Nyro", "Kasel"]
    with open(os.path.join(src, "country_latest.csv"), "w", encoding="utf-8") as f:
        f.write("Country_Region,Confirmed\nQuamer,9\n")
    _, parquet = lake.land_csv(spark, os.path.join(src, "country_latest.csv"), out)
    table = catalog.register_external(spark, "landing_test.country_latest", parquet, replace=True)
    spark.catalog.refreshTable("landing_test.country_latest")
    assert [tuple(r) for r in table.collect()] == [("Quamer", 9)]


def test_register_dataset_fails_on_existing_name(spark, scratch):
    out = tempfile.mkdtemp(prefix="lake-", dir=scratch)
    for t in ("one", "two"):
        spark.createDataFrame([(1,), (2,)], "v long").write.parquet(f"{out}/ds/{t}")
    ns = f"reg_{os.getpid()}"
    rows = {r["table"]: r["rows"] for r in catalog.register_dataset(spark, ns, f"{out}/ds", namespace_location=f"{out}/{ns}.db").collect()}
    assert rows == {"one": 2, "two": 2}
    with pytest.raises(ValueError, match="already exist"):
        catalog.register_dataset(spark, ns, f"{out}/ds")
    kept = catalog.register_dataset(spark, ns, f"{out}/ds", if_exists="keep").collect()
    assert len(kept) == 2


def test_members_landing_as_one_table_are_rejected(spark, scratch):
    archive = _zip(scratch, {"x/daily.csv": DAILY_CSV, "y/daily.csv": DAILY_CSV})
    out = tempfile.mkdtemp(prefix="lake-", dir=scratch)
    with pytest.raises(ValueError, match="same table"):
        lake.land_archive(spark, archive, out, "ds")
    assert not os.path.exists(os.path.join(out, "ds"))


def test_materialize_as_view_and_as_table(spark, scratch):
    df = spark.createDataFrame([(1,), (None,)], "id long")
    view = catalog.materialize(df, "materialized_view_test", "view")
    assert sorted((r["id"] is None, r["id"]) for r in view.collect()) == [(False, 1), (True, None)]
    location = tempfile.mkdtemp(prefix="table-", dir=scratch) + "/stored"
    table = catalog.materialize(df, "materialized_table_test", "table", location)
    assert table.count() == 2 and os.path.isdir(location)
    # Storing again, at a new location, replaces the definition; the old files are left alone.
    moved = tempfile.mkdtemp(prefix="table-", dir=scratch) + "/stored"
    again = catalog.materialize(df.where("id IS NOT NULL"), "materialized_table_test", "table", moved)
    assert again.count() == 1 and os.path.isdir(location)
    with pytest.raises(ValueError):
        catalog.materialize(df, "no_location", "table")


def test_other_extensions_are_not_converted(spark, scratch):
    src = _folder(scratch, {"notes.txt": "a,b\n1,2\n"})
    out = tempfile.mkdtemp(prefix="lake-", dir=scratch)
    assert lake.land_csv(spark, os.path.join(src, "notes.txt"), out) is None
    assert os.listdir(out) == []


def test_a_load_that_lost_a_table_is_done_again(spark, scratch):
    archive = _zip(scratch, {"one.csv": "a\n1\n", "two.csv": "a\n2\n"})
    out = tempfile.mkdtemp(prefix="lake-", dir=scratch)
    lake.land_archive(spark, archive, out, "ds")
    os.rename(f"{out}/ds/two", f"{out}/lost")
    lake.land_archive(spark, archive, out, "ds")
    assert spark.read.parquet(f"{out}/ds/two").count() == 1


def test_landing_takes_csv_options_and_table_names(spark, scratch):
    src = _folder(scratch, {"raw extract.csv": "a,b\nNA,x\n3,y\n"})
    out = tempfile.mkdtemp(prefix="lake-", dir=scratch)
    manifest = lake.land_folder(spark, src, out, "ds", names={"raw extract": "clean"}, null_tokens=("NA",)).first()
    assert (manifest["table"], manifest["rows"]) == ("clean", 2)
    assert dict(spark.read.parquet(f"{out}/ds/clean").dtypes)["a"] == "bigint"


def test_a_kept_table_must_point_to_the_dataset(spark, scratch):
    out = tempfile.mkdtemp(prefix="lake-", dir=scratch)
    for folder in ("old", "new"):
        spark.range(2).write.parquet(f"{out}/{folder}/one")
    ns = f"kept_{os.getpid()}"
    catalog.register_dataset(spark, ns, f"{out}/old", namespace_location=f"{out}/{ns}.db")
    assert catalog.register_dataset(spark, ns, f"{out}/old", if_exists="keep").first()["rows"] == 2
    with pytest.raises(ValueError, match="is registered at"):
        catalog.register_dataset(spark, ns, f"{out}/new", if_exists="keep")


def test_a_renamed_column_is_reported(spark, scratch):
    from epistats.plans import checks
    from epistats.schemas import WORLD_DAILY
    from epistats.sources import tables

    out = tempfile.mkdtemp(prefix="lake-", dir=scratch)
    spark.createDataFrame([], WORLD_DAILY).withColumnRenamed("Confirmed", "Cases").write.parquet(f"{out}/world_daily.parquet")
    with pytest.raises(ValueError, match="lacks columns .*confirmed"):
        tables.world_daily(spark, out)
    stored = checks.null_profile(tables.stored_table(spark, out, "world_daily"), "world_daily")
    assert "Cases" in str(stored.collect())


def test_folder_of_parts_lands_as_one_table_and_declared_sources_are_reported(spark, scratch):
    folder = os.path.join(scratch, "in-parts")
    spark.range(10).repartition(3).write.option("header", "true").csv(os.path.join(folder, "a.csv"))
    spark.createDataFrame([("text",)], "value string").write.text(os.path.join(folder, "b.txt"))
    manifest = lake.land_folder(spark, folder, os.path.join(scratch, "in-parts-lake"), "ds", names={"a": "first"})
    report = lake.declared_sources(manifest, ["first", "second"])
    assert sorted(map(tuple, report.collect()), key=str) == [
        ("first", "a.csv", "loaded", 10), ("second", None, "missing", None), (None, "b.txt", "skipped", None)
    ]


def _changed(spark, folder: str, out: str) -> dict:
    return {r["file"]: (r["state"], r["loaded"], r["rows"]) for r in lake.land_changes(spark, folder, out, "ds").collect()}


def test_only_new_and_changed_files_are_landed(spark, scratch):
    out = tempfile.mkdtemp(prefix="lake-", dir=scratch)
    first = _folder(scratch, {"a.csv": "x\n1\n", "b.csv": "x\n1\n2\n", "c.csv": "x\n1\n", "notes.txt": "text\n"})
    assert _changed(spark, first, out) == {"a.csv": ("new", True, 1), "b.csv": ("new", True, 2), "c.csv": ("new", True, 1), "notes.txt": ("skipped", False, None)}
    stamp = {t: os.path.getmtime(f"{out}/ds/{t}/_SUCCESS") for t in "abc"}
    second = _folder(scratch, {"a.csv": "x\n1\n", "b.csv": "x\n1\n3\n", "d.csv": "x\n5\n"})
    os.utime(f"{second}/a.csv", (1, 1))
    assert _changed(spark, second, out) == {"a.csv": ("unchanged", False, 1), "b.csv": ("changed", True, 2), "c.csv": ("missing", False, 1), "d.csv": ("new", True, 1)}
    assert [os.path.getmtime(f"{out}/ds/{t}/_SUCCESS") == stamp[t] for t in "abc"] == [True, False, True]
    assert sorted(r[0] for r in spark.read.parquet(f"{out}/ds/b").collect()) == [1, 3]
    assert not any(loaded for _, loaded, _ in _changed(spark, second, out).values())


def test_a_stopped_landing_is_completed(spark, scratch, monkeypatch):
    out = tempfile.mkdtemp(prefix="lake-", dir=scratch)
    old, new = _folder(scratch, {"a.csv": "x\n1\n", "b.csv": "x\n1\n"}), _folder(scratch, {"a.csv": "x\n1\n2\n", "b.csv": "x\n7\n"})
    lake.land_changes(spark, old, out, "ds")
    kept = lake.read_csv

    def stops_at_b(session, location, **options):
        if location.endswith("b.csv"):
            kept(session, location, **options).write.mode("overwrite").parquet(f"{out}/ds/b")  # the table, but not what it was landed from
            raise RuntimeError("stopped")
        return kept(session, location, **options)

    monkeypatch.setattr(lake, "read_csv", stops_at_b)
    with pytest.raises(RuntimeError, match="stopped"):
        lake.land_changes(spark, new, out, "ds")
    monkeypatch.setattr(lake, "read_csv", kept)
    # The old file again: its table holds other rows now, so it counts as not landed.
    assert _changed(spark, old, out)["b.csv"] == ("new", True, 1)
    assert [r[0] for r in spark.read.parquet(f"{out}/ds/b").collect()] == [1]


def test_loads_with_other_columns_are_one_table(spark, scratch):
    table = tempfile.mkdtemp(prefix="loads-", dir=scratch)
    lake.store_load(spark.createDataFrame([(1, "x", 5)], "n int, name string, gone long"), table, "2020-01")
    lake.store_load(spark.createDataFrame([(2, "y", 6)], "n int, name string, gone long"), table, "2020-02")
    before = sorted(os.listdir(f"{table}/2020-01"))
    lake.store_load(spark.createDataFrame([(True, " z", 2.5)], "added boolean, NAME string, n double"), table, "2020-03")
    os.makedirs(f"{table}/2020-04")  # a load that stopped
    both = lake.read_loads(spark, table)
    assert dict(both.dtypes) == {"n": "double", "name": "string", "gone": "bigint", "added": "boolean"}
    assert sorted(map(tuple, both.collect()), key=str) == [(1.0, "x", 5, None), (2.0, "y", 6, None), (2.5, " z", None, True)]
    assert both._jdf.queryExecution().optimizedPlan().toString().count("Relation") == 2
    assert sorted(os.listdir(f"{table}/2020-01")) == before
    lake.store_load(spark.createDataFrame([("seven",)], "n string"), table, "2020-05")
    with pytest.raises(ValueError, match="n is .* in 2020-01 and string in 2020-05"):
        lake.read_loads(spark, table)
