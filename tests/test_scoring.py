"""Tests that points per stat are exact and use generated code that the JVM can JIT-compile."""

from decimal import Decimal

from pyspark.sql import DataFrameWriter

from rosterlake.functions.scoring import STAT_COLUMNS, STATS, with_points_per_stat
from rosterlake.sources.lake import Lake
from tests.support import settings

PARSEABLE_VALUES = ("0", "7", "0.0", "-0", "6.1", " 12 ", "-999999999.999")
UNPARSEABLE_VALUES = (None, "", " ", "nan", "<NA>", "1.2345", "1e3", "-")


def test_points_are_exact_without_interpreted_higher_order_functions(spark, capsys):
    text_df = spark.createDataFrame(
        [(text,) for text in PARSEABLE_VALUES + UNPARSEABLE_VALUES], "text string"
    )
    lines_df = text_df.selectExpr(*[f"text AS {name}" for name in STAT_COLUMNS])
    scored_df = with_points_per_stat(lines_df, total="total")
    expected = {text: (*[None] * len(STATS), 0) for text in UNPARSEABLE_VALUES}
    for text in PARSEABLE_VALUES:
        points = [Decimal(text) * stat.weight for stat in STATS]
        expected[text] = (*points, sum(points))

    assert {row[0]: row[len(STATS) :] for row in scored_df.collect()} == expected
    scored_df.explain("formatted")
    assert "lambdafunction" not in capsys.readouterr().out


def test_table_write_temporarily_sets_codegen_method_limit(
    spark, lake_dir, monkeypatch
):
    conf_key = "spark.sql.codegen.hugeMethodLimit"
    limits = []
    original_write = DataFrameWriter.parquet

    def write_spy(*args, **kwargs):
        limits.append(spark.conf.get(conf_key))
        original_write(*args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    with settings(spark, {conf_key: "65535"}):
        spark.conf.unset(conf_key)
        Lake(spark, lake_dir).replace("stage/numbers", spark.range(3))
        assert spark.conf.get(conf_key, None) is None
    assert limits == ["8000"]
