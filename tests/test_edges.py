import pytest

from verdant.operators import prepare, profile, split
from verdant.operators.prepare import Signature


def test_numeric_labels_sort_in_their_own_type(spark):
    df = spark.createDataFrame([(1, 10), (2, 2), (3, 10), (4, None)], "id bigint, y int")
    assert prepare.class_levels(df, "y") == [2, 10]
    codes = {r.id: r.label_code for r in prepare.label_encode(df, "y").collect()}
    assert codes == {1: 1, 2: 0, 3: 1, 4: None}


def test_empty_table(spark):
    df = spark.createDataFrame([], "id bigint, x double")
    assert split.split_train(df, "id").count() == 0
    assert {r.is_train: r.rows for r in split.split_counts(df, "id").collect()} == {True: 0, False: 0}
    rows = {r.column: r for r in profile.column_summary(df).collect()}
    assert rows["x"].rows == 0 and rows["x"].median is None


def test_dotted_column_names(spark):
    df = spark.createDataFrame([(1, 1.0, "a"), (2, 2.0, "b")], "`row.id` bigint, `Sepal.Length` double, Species string")
    kept = prepare.feature_select(df, "Species")
    assert kept.columns == ["row.id", "Sepal.Length"]
    summary = {r.column: r for r in profile.column_summary(df).collect()}
    assert summary["Sepal.Length"].max == 2.0


def test_signature_needs_every_column(spark):
    df = spark.createDataFrame([(1, 2.0, 3.0, "x")], "id bigint, b double, a double, extra string")
    sig = Signature((("a", "double"), ("b", "double")))
    out = prepare.signature_project(df, sig, keep=["id"])
    assert out.columns == ["id", "a", "b"]
    with pytest.raises(ValueError):
        prepare.signature_project(df.drop("a"), sig)


def test_single_class_and_decode(spark):
    df = spark.createDataFrame([(1, "only"), (2, "only")], "id bigint, y string")
    levels = prepare.class_levels(df, "y")
    assert levels == ["only"]
    decoded = prepare.label_decode(prepare.label_encode(df, "y"), "label_code", levels).collect()
    assert [r.level for r in decoded] == ["only", "only"]


def test_training_table_load_writes_nothing_on_bad_input(spark, tmp_path):
    from verdant.sources.tables import SPECIMENS_SCHEMA, target_exists, training_table_load

    good = [(1, "S-1", None, None, 5.1, 3.5, 1.4, 0.2, "alpina", None), (2, "S-2", None, None, None, None, None, None, None, "x")]
    dup = spark.createDataFrame(good + [good[0]], SPECIMENS_SCHEMA)
    dup.write.parquet(str(tmp_path / "dup"))
    with pytest.raises(ValueError):
        training_table_load(spark, str(tmp_path / "dup"), str(tmp_path / "out_dup"))
    assert not target_exists(spark, str(tmp_path / "out_dup"))

    wrong = spark.createDataFrame([(str(r[0]),) + r[1:] for r in good],
                                  "specimen_id string, " + ", ".join(f"{f.name} {f.dataType.simpleString()}"
                                                                     for f in SPECIMENS_SCHEMA.fields[1:]))
    wrong.write.parquet(str(tmp_path / "wrong"))
    with pytest.raises(ValueError):
        training_table_load(spark, str(tmp_path / "wrong"), str(tmp_path / "out_wrong"))
    assert not target_exists(spark, str(tmp_path / "out_wrong"))

    spark.createDataFrame(good, SPECIMENS_SCHEMA).write.parquet(str(tmp_path / "good"))
    out = training_table_load(spark, str(tmp_path / "good"), str(tmp_path / "out_good"))
    assert out.count() == 2
    out = training_table_load(spark, str(tmp_path / "good"), str(tmp_path / "out_good"))
    assert out.count() == 2


def test_append_rejects_a_different_shape(spark, tmp_path):
    from verdant.sources.tables import table_append

    target = str(tmp_path / "t")
    a = spark.createDataFrame([(1, "x")], "id bigint, v string")
    table_append(a, target)
    with pytest.raises(ValueError):
        table_append(spark.createDataFrame([(1, 2.0)], "id bigint, v double"), target)
    table_append(a, target)
    assert spark.read.parquet(target).count() == 2


def test_clean_label_strips_case_and_no_break_spaces(spark):
    from pyspark.sql import functions as F

    from verdant.functions.columns import clean_label

    rows = [("Lutea",), ("GLAUCA",), (" alpina",), (" maritima ",), ("   ",), (None,), (" ",)]
    df = spark.createDataFrame(rows, "s string")
    got = [r.c for r in df.select(clean_label(F.col("s")).alias("c")).collect()]
    assert got == ["lutea", "glauca", "alpina", "maritima", None, None, None]


def test_many_levels_are_coded_without_listing_them(spark, monkeypatch):
    df = spark.range(4000).selectExpr("id", "if(id % 3 = 0, 'hot', if(id % 7 = 0, null, concat('v', id % 1500))) AS y", "double(id) AS x")
    levels = prepare.class_levels(df, "y")
    assert len(levels) > prepare.LISTED_LEVELS
    expected = {r.id: levels.index(r.y) + 1 if r.y else None for r in df.collect()}
    monkeypatch.setattr(prepare, "class_levels", None)  # it would bring all levels to the driver
    assert {r.id: r.label_code for r in prepare.label_encode(df, "y", base=1).collect()} == expected
    assert {r.id: r.label_code for r in prepare.feature_matrix(df, ["x"], "id", "y", base=1).collect()} == expected
    assert [r.level for r in prepare.class_levels_frame(df, "y").orderBy("code").collect()] == levels
