"""Tests for passing full rows through Python functions and for wide-row session settings."""

from __future__ import annotations

import pyarrow.compute as pc
import pytest

from tallyhouse.llm.runtime import TEXT_SETTINGS, prepare_session, with_text_result
from tests.support import rows


def test_columns_of_any_type_and_name_pass_through_python_unchanged(spark):
    values = [
        "NULL",
        "TIMESTAMP'2024-02-29 12:00:00.000001'",
        "TIMESTAMP_NTZ'1969-12-31 23:59:59'",
        "12.30BD",
        "double('nan')",
        "X'00FF'",
        "map('k', array(1, NULL))",
        "named_struct('a.b', DATE'2024-01-01')",
        "parse_json('[1, {}]')",
    ]
    names = [
        "result",
        "mended",
        "given_0",
        "`a.b`",
        "twice",
        "twice",
        "_",
        "________",
        "variant",
    ]
    input_df = spark.range(1).selectExpr(
        *map(" AS ".join, zip(values, names, strict=True)), "'hé' AS Text"
    )
    result_df, result_col = with_text_result(input_df, pc.utf8_length, "int")

    def collect_as_bytes(df):
        renamed_df = df.toDF(*(f"c{index}" for index in range(len(df.columns))))
        return rows(
            renamed_df,
            *(f"CAST(CAST({name} AS STRING) AS BINARY)" for name in renamed_df.columns),
        )

    assert result_df.dtypes == [*input_df.dtypes, (result_col, "int")]
    assert collect_as_bytes(result_df) == [(*collect_as_bytes(input_df)[0], b"2")]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        # The invalid UTF-8 bytes are synthetic test data.
        (
            "explode(array('a', NULL, CAST(X'62FF' AS STRING)))",
            {("61", "a"), (None, ""), ("62FF", "b�")},
        ),
        ("X'62FF'", {("62FF", "b�")}),
        ("NULL", {(None, "")}),
    ],
)
def test_python_receives_sanitized_text_and_original_column_is_unchanged(
    spark, text, expected
):
    result_df, result_col = with_text_result(
        spark.range(1).selectExpr(f"{text} AS text"), lambda texts: texts, "string"
    )
    assert set(rows(result_df, "hex(CAST(text AS BINARY))", result_col)) == expected


def test_explicit_session_config_overrides_text_defaults(spark):
    config_key = "spark.sql.parquet.columnarReaderBatchSize"
    spark.conf.set(config_key, "7")
    effective_value = prepare_session(spark).conf.get(config_key)
    spark.conf.unset(config_key)
    assert (effective_value, prepare_session(spark).conf.get(config_key)) == (
        "7",
        TEXT_SETTINGS[config_key],
    )
