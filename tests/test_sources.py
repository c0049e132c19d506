"""Snapshot loading, report export, publishing and streaming ingestion."""

import os

import pytest
from pyspark.sql import functions as F

from netcadastre.functions.transliteration import romanize
from netcadastre.schemas import SWITCH_SNAPSHOT_COLUMNS
from netcadastre.sources.city_exports import load_city_switches
from netcadastre.sources.publish import publish, read_published
from netcadastre.sources.reports import export_report_csv, read_lines, row_text, rows_as_records
from netcadastre.streaming.snapshot_ingest import ingest_available, read_bronze


def _write(path, text, encoding):
    with open(path, "wb") as fh:
        fh.write(text.encode(encoding))


def test_report_export_lines(spark, tmp_path):
    df = spark.createDataFrame([("Київ", "a/b-c", None, "x;y", "9"), (" b ", "q\"z", "h", None, "10")],
                               "city string, street string, house string, house_id string, cnt string")
    out = str(tmp_path / "report")
    export_report_csv(df, out, [F.col("cnt").desc_nulls_first()])
    lines = [r["line"] for r in read_lines(spark, out).collect()]
    assert lines == ["city;street;house;house_id;cnt;", 'Київ;a\\b\\c;;"x;y";9;', ' b ;"q""z";h;;10;']


def test_report_lines_keep_their_order_when_read_in_parts(spark, tmp_path):
    report = spark.range(5000).selectExpr("concat('Київ ', id) as city", "lpad(id, 5, '0') as cnt").repartition(7)
    out = str(tmp_path / "report")
    export_report_csv(report, out, [F.col("cnt").desc()])
    size = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "20000")
    try:
        lines = [r["line"] for r in read_lines(spark, out).collect()]
    finally:
        spark.conf.set(size, before)
    assert lines == ["city;cnt;"] + [f"Київ {i};{i:05d};" for i in range(4999, -1, -1)]


def test_row_text_and_records(spark):
    df = spark.createDataFrame([("a", None, "Київ")], "k string, v string, w string")
    assert row_text(df).first()["row_text"] == "a--////--Київ"
    import json
    assert json.loads(rows_as_records(df, "k").first()["record"]) == {"k": "a", "v": None, "w": "Київ"}


def test_publish_keeps_old_version_when_a_write_fails(spark, tmp_path):
    root = str(tmp_path / "pub")
    first = spark.createDataFrame([(1, "a")], "id int, v string")
    publish(first, root, "t")
    failing = spark.createDataFrame([(2, "x")], "id int, v string") \
        .withColumn("v", F.raise_error(F.lit("stop")).cast("string"))
    with pytest.raises(Exception):
        publish(failing, root, "t")
    assert [tuple(r) for r in read_published(spark, root, "t").collect()] == [(1, "a")]
    publish(read_published(spark, root, "t").withColumn("v", F.lit("b")), root, "t")
    assert [tuple(r) for r in read_published(spark, root, "t").collect()] == [(1, "b")]


def test_stream_ingest_exactly_once_across_restarts(spark, tmp_path):
    landing, bronze, ckpt = (str(tmp_path / n) for n in ("landing", "bronze", "ckpt"))
    schema = "id string, v string"
    parts = [[("1", "a"), ("1", "a")], [("2", None)], [("3", "c")]]
    spark.createDataFrame(parts[0], schema).coalesce(1).write.mode("append").parquet(landing)
    ingest_available(spark, landing, bronze, ckpt, schema=spark.createDataFrame([], schema).schema,
                     file_format="parquet")
    for part in parts[1:]:
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(landing)
    for _ in range(2):
        ingest_available(spark, landing, bronze, ckpt, schema=spark.createDataFrame([], schema).schema,
                         file_format="parquet", max_files_per_trigger=1)
    got = sorted(map(tuple, read_bronze(spark, bronze).collect()), key=str)
    assert got == sorted([r for p in parts for r in p], key=str)
    assert os.path.isdir(os.path.join(bronze, "_spark_metadata"))


def test_romanize_place_names(spark):
    names = ["Київ", "Житомир", "Запоріжжя", "Згурівка", "Яготин", "Біла Церква", "МІСТОГРАД"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r[0] for r in df.select(romanize(F.col("n"))).collect()]
    assert got == ["Kyiv", "Zhytomyr", "Zaporizhzhia", "Zghurivka", "Yahotyn", "Bila Tserkva", "Mistohrad"]


def test_report_keeps_its_order_from_many_partitions(spark, tmp_path):
    df = spark.range(500).selectExpr("cast(id as string) as id", "id as n").repartition(13)
    out = str(tmp_path / "ordered")
    export_report_csv(df.select("id", "n"), out, [F.col("n").desc()])
    assert [r["line"] for r in read_lines(spark, out).collect()] == \
        ["id;n;"] + [f"{n};{n};" for n in range(499, -1, -1)]


def test_report_with_a_letter_outside_the_encoding_fails(spark, tmp_path):
    df = spark.createDataFrame([("Кам\u02bcянське",)], "city string")
    with pytest.raises(Exception):
        export_report_csv(df, str(tmp_path / "bad"), [F.col("city")])


def test_tables_published_together_stay_old_when_one_fails(spark, tmp_path):
    from netcadastre.sources.publish import publish_tables, read_published
    root = str(tmp_path / "together")
    old, new = spark.createDataFrame([(1,)], "v int"), spark.createDataFrame([(2,)], "v int")
    publish_tables({"a": old, "b": old}, root)
    broken = new.withColumn("v", F.raise_error(F.lit("stop")).cast("int"))
    with pytest.raises(Exception):
        publish_tables({"a": new, "b": broken}, root)
    assert [read_published(spark, root, t).first()["v"] for t in ("a", "b")] == [1, 1]


def city_file(base, city, lines):
    path = base / "csv" / "cubic" / "_switches" / f"{city}_switches.csv"
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join([",".join(SWITCH_SNAPSHOT_COLUMNS), *lines]) + "\n", encoding="utf-8")


def test_city_exports_are_found_by_the_path_rule(spark, tmp_path):
    line = ",".join(["7"] + ["x"] * 34)
    city_file(tmp_path, "kyiv", [line, line])
    city_file(tmp_path, "біла церква", [line])
    (tmp_path / "csv" / "cubic" / "_switches" / "notes.txt").write_text("x")
    rows, unmatched = load_city_switches(spark, str(tmp_path))
    assert sorted(r["file_city"] for r in rows.collect()) == ["kyiv", "kyiv", "біла церква"]
    assert [r["file_name"] for r in unmatched.collect()] == ["notes.txt"]


@pytest.mark.parametrize("fields", [["7"] * 34, ["7"] * 36, ["7"] * 34 + ["x" * 101]])
def test_a_bad_record_fails_all_city_exports_and_names_the_file(spark, tmp_path, fields):
    city_file(tmp_path, "good", [",".join(["1"] * 35)])
    city_file(tmp_path, "bad", [",".join(fields)])
    with pytest.raises(Exception, match="bad_switches.csv"):
        load_city_switches(spark, str(tmp_path))[0].count()
