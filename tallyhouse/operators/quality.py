"""Data quality tests. Parquet enforces no constraints, so each one is checked by a query that counts violations."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyhouse.frames import create_literal_df, alias_exprs, union_all
from tallyhouse.functions.sql import is_in, literal, map_lookup, quoted


@dataclass(frozen=True)
class RowTest:
    """Counts the rows for which the SQL condition ``fails`` is true."""

    table: str
    column: str
    rule: str
    fails: str


@dataclass(frozen=True)
class Unique:
    """Counts the non-null values that occur more than once among the rows that satisfy ``where``.

    ``column`` may be a comma-separated list of columns forming a composite key.
    """

    table: str
    column: str
    rule: str = "unique"
    where: str = "true"


@dataclass(frozen=True)
class Relationship:
    """Counts the rows whose non-null foreign key has no match in the parent table's column."""

    table: str
    column: str
    parent: str
    parent_column: str
    rule: str = "relationships"


DataTest = RowTest | Unique | Relationship
Tables = Mapping[str, DataFrame]

_VALUE_COLUMNS = ("number", "text")
# Sentinel tag for a value that lists the ids of failed row tests.
_ROW_TESTS_TAG = -1


def not_null(table: str, columns: Iterable[str]) -> list[RowTest]:
    return [
        RowTest(table, column, "not_null", f"{column} IS NULL") for column in columns
    ]


def unique(table: str, columns: Iterable[str]) -> list[Unique]:
    return [Unique(table, column) for column in columns]


def accepted_values(
    table: str, column: str, values: Iterable[str], rule: str = "accepted_values"
) -> RowTest:
    return RowTest(table, column, rule, f"NOT {is_in(column, values)}")


def get_required_tables(tests: Iterable[DataTest]) -> list[str]:
    """Return the names of the tables that the tests read."""
    pairs = (
        (test.table, test.parent if isinstance(test, Relationship) else test.table)
        for test in tests
    )
    return sorted({name for pair in pairs for name in pair})


def run_tests(
    tables: Tables, tests: Sequence[DataTest], screen: bool = False
) -> DataFrame:
    """Return ``(table_name, column_name, rule, failures)`` for every test, including passing ones.

    All tests of the same type share one scan per table and all of their shuffles. When a table is scanned for
    relationship tests, most of its row tests are evaluated in the same scan.

    ``screen`` does not change the counts and suits tables that are cheap to re-read: an eager, lightweight pass proves
    most columns unique, and only the remaining columns are shuffled to count duplicates.
    """
    spark = tables[tests[0].table].sparkSession
    failure_counts = [
        create_literal_df(
            spark,
            [(test_id, 0) for test_id in range(len(tests))],
            "test INT, failures BIGINT",
        )
    ]
    shared_scan_tests = _select_shared_scan_tests(tables, tests)
    for test_type, count_failures in (
        (RowTest, _find_failing_rows),
        (Unique, _repeated_values),
        (Relationship, _count_orphans),
    ):
        by_table: dict[str, dict] = defaultdict(dict)
        for test_id, test in enumerate(tests):
            if (
                (test_type is Relationship)
                if test in shared_scan_tests
                else isinstance(test, test_type)
            ):
                by_table[test.table][test_id] = test
        if by_table and screen and test_type is Unique:
            by_table = _prefilter_unique_tests(tables, by_table)
        if by_table:
            failure_counts.append(count_failures(tables, by_table))

    def build_label_lookup(labels: Iterable[str]) -> str:
        return f"array({', '.join(map(literal, labels))})[test]"

    totals = (
        union_all(failure_counts)
        .groupBy("test")
        .agg(*alias_exprs(failures="sum(failures)"))
    )
    return totals.selectExpr(
        f"{build_label_lookup(test.table for test in tests)} AS table_name",
        f"{build_label_lookup(test.column for test in tests)} AS column_name",
        f"{build_label_lookup(test.rule for test in tests)} AS rule",
        "failures",
    )


def grain(table_name: str, rows: DataFrame, key: str) -> DataFrame:
    """Check that a table has one row per ``key``, returning a single row with the result and the row and key counts."""
    return (
        rows.groupBy(key)
        .count()
        .selectExpr(
            f"{literal(table_name)} AS table_name",
            "coalesce(sum(count), 0) AS row_count",
            f"count({key}) AS distinct_keys",
            "coalesce(max(count), 0) AS max_rows_per_key",
        )
        .selectExpr("*", "row_count = distinct_keys AS passed")
    )


def profile_columns(rows: DataFrame) -> DataFrame:
    """Compute ``(column_name, data_type, row_count, null_count)`` for every column in a single pass."""
    profile_exprs = ", ".join(
        f"struct({literal(name)} AS column_name, {literal(data_type)} AS data_type, count(*) AS row_count,"
        f" count_if({quoted(name)} IS NULL) AS null_count)"
        for name, data_type in rows.dtypes
    )
    return rows.selectExpr(f"array({profile_exprs}) AS profile").selectExpr(
        "inline(profile)"
    )


def count_row_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return one row with ``rows_before``, ``rows_after`` and ``rows_dropped`` (rows found only in ``before``)."""
    if after is before:
        return before.selectExpr(
            "count(*) AS rows_before", "count(*) AS rows_after", "0L AS rows_dropped"
        )
    combined = before.selectExpr("*", "true AS _is_earlier").unionByName(
        after.selectExpr("*", "false AS _is_earlier")
    )
    count_exprs = alias_exprs(
        _earlier="count_if(_is_earlier)", _later="count_if(NOT _is_earlier)"
    )
    return (
        combined.groupBy(*before.columns)
        .agg(*count_exprs)
        .selectExpr(
            "coalesce(sum(_earlier), 0) AS rows_before",
            "coalesce(sum(_later), 0) AS rows_after",
            "coalesce(sum(IF(_later = 0, _earlier, 0)), 0) AS rows_dropped",
        )
    )


def _select_shared_scan_tests(
    tables: Tables, tests: Sequence[DataTest]
) -> set[RowTest]:
    """Return the row tests that are cheap to evaluate in their table's relationship scan.

    String columns other than foreign keys are excluded: they are costly to read, and a separate scan can often skip them.
    """
    foreign_keys = {
        (test.table, test.column) for test in tests if isinstance(test, Relationship)
    }
    scanned_tables = {name for name, _ in foreign_keys}
    cheap_columns = foreign_keys | {
        (name, column)
        for name in scanned_tables
        for column, data_type in tables[name].dtypes
        if data_type != "string"
    }
    return {
        test
        for test in tests
        if isinstance(test, RowTest) and (test.table, test.column) in cheap_columns
    }


def _find_failing_rows(
    tables: Tables, by_table: Mapping[str, Mapping[int, RowTest]]
) -> DataFrame:
    def find_table_failures(df: DataFrame, tests: Mapping[int, RowTest]) -> DataFrame:
        # The filter is pushed down to the scan, where Parquet statistics allow most files to be skipped.
        failing_rows = df.filter(
            " OR ".join(f"({test.fails})" for test in tests.values())
        )
        failure_exprs = ", ".join(
            f"IF({test.fails}, {test_id}, NULL)" for test_id, test in tests.items()
        )
        return failing_rows.selectExpr(
            f"explode(array({failure_exprs})) AS test", "1L AS failures"
        )

    return union_all(
        find_table_failures(tables[name], tests) for name, tests in by_table.items()
    ).filter("test IS NOT NULL")


def _repeated_values(
    tables: Tables, by_table: Mapping[str, Mapping[int, Unique]]
) -> DataFrame:
    values = _select_tested_values(tables, by_table)
    return (
        values.groupBy("tag", *_VALUE_COLUMNS)
        .count()
        .filter("count > 1")
        .selectExpr("tag AS test", "1L AS failures")
    )


def _prefilter_unique_tests(
    tables: Tables, by_table: Mapping[str, Mapping[int, Unique]]
) -> dict[str, dict]:
    """Return the uniqueness tests for which a bitmap check cannot rule out duplicates.

    Each value sets one bit in a bitmap word: 64 consecutive integers share a word, and a string's word is chosen by its
    hash. Equal values set the same bit, so there are no duplicates if every word has as many set bits as values.
    """
    by_word = _select_tested_values(tables, by_table).groupBy(
        "tag", *alias_exprs(word="xxhash64(shiftright(number, 6), text)")
    )
    collision_counts = by_word.agg(
        *alias_exprs(
            surplus="count(*) - bit_count(bit_or(shiftleft(1L, CAST(number & 63 AS INT))))"
        )
    )
    (candidate_ids,) = (
        collision_counts.filter("surplus > 0")
        .selectExpr("collect_set(tag)")
        .collect()[0]
    )
    remaining = {
        name: {
            test_id: test for test_id, test in tests.items() if test_id in candidate_ids
        }
        for name, tests in by_table.items()
    }
    return {name: tests for name, tests in remaining.items() if tests}


def _select_tested_values(
    tables: Tables, by_table: Mapping[str, Mapping[int, Unique]]
) -> DataFrame:
    def build_value_expr(test: Unique) -> tuple[str, bool]:
        key = f"to_json(struct({test.column}))" if "," in test.column else test.column
        return f"IF({test.where}, {key}, NULL)", _is_integer(
            tables[test.table], test.column
        )

    return union_all(
        _select_tagged_values(
            tables[name],
            {test_id: build_value_expr(test) for test_id, test in tests.items()},
        )
        for name, tests in by_table.items()
    )


def _count_orphans(
    tables: Tables, by_table: Mapping[str, Mapping[int, Relationship | RowTest]]
) -> DataFrame:
    """Count orphaned foreign keys. A row's failed row tests are encoded as one extra value that matches no parent."""

    def get_parent_ref(test: Relationship) -> tuple[str, str, bool]:
        join_columns = (test.table, test.column), (test.parent, test.parent_column)
        return (
            test.parent,
            test.parent_column,
            all(_is_integer(tables[name], column) for name, column in join_columns),
        )

    def build_value_exprs(
        tests: Mapping[int, Relationship | RowTest],
    ) -> dict[int, tuple[str, bool]]:
        foreign_keys = {
            test_id: (test.column, parent_by_test[test_id][2])
            for test_id, test in tests.items()
            if test_id in parent_by_test
        }
        failure_exprs = [
            f"IF({test.fails}, '{test_id}', NULL)"
            for test_id, test in tests.items()
            if test_id not in foreign_keys
        ]
        return foreign_keys | (
            {
                _ROW_TESTS_TAG: (
                    f"nullif(concat_ws(',', {', '.join(failure_exprs)}), '')",
                    False,
                )
            }
            if failure_exprs
            else {}
        )

    indexed_tests = (pair for tests in by_table.values() for pair in tests.items())
    parent_by_test = {
        test_id: get_parent_ref(test)
        for test_id, test in indexed_tests
        if isinstance(test, Relationship)
    }
    parent_refs = sorted(set(parent_by_test.values()))
    parent_keys = union_all(
        _select_tagged_values(tables[name], {tag: tuple(key)})
        for tag, (name, *key) in enumerate(parent_refs)
    )
    child_values = union_all(
        _select_tagged_values(tables[name], build_value_exprs(tests))
        for name, tests in by_table.items()
    )
    parent_tag = map_lookup(
        "tag",
        {
            test_id: parent_refs.index(parent_ref)
            for test_id, parent_ref in parent_by_test.items()
        },
    )
    # Pre-aggregate by value so that a hot key contributes only one row to the join.
    value_counts = (
        child_values.groupBy("tag", *_VALUE_COLUMNS)
        .count()
        .selectExpr("tag AS test", f"{parent_tag} AS tag", *_VALUE_COLUMNS, "count")
    )
    test_ids = f"IF(test = {_ROW_TESTS_TAG}, CAST(split(text, ',') AS ARRAY<INT>), array(test))"
    return value_counts.join(
        parent_keys, ["tag", *_VALUE_COLUMNS], "left_anti"
    ).selectExpr(f"explode_outer({test_ids}) AS test", "count AS failures")


def _is_integer(df: DataFrame, column: str) -> bool:
    return dict(df.dtypes).get(column) in ("int", "bigint")


def _select_tagged_values(
    df: DataFrame, values: Mapping[int, tuple[str, bool]]
) -> DataFrame:
    """Unpivot expressions into tagged rows, dropping nulls. Integers go in ``number``, other values in ``text``."""
    stack_args = ", ".join(
        (
            f"{tag}, CAST({value} AS BIGINT), ''"
            if is_integer
            else f"{tag}, 0L, CAST({value} AS STRING)"
        )
        for tag, (value, is_integer) in values.items()
    )
    return df.selectExpr(
        f"stack({len(values)}, {stack_args}) AS (tag, {', '.join(_VALUE_COLUMNS)})"
    ).dropna()
