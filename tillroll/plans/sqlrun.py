"""Running SQL against the sales tables: parameterised queries, commands, scripts.

Values are always bound as named parameters (``:name``) through
``spark.sql(text, args=...)`` and never spliced into the text, so a value
such as ``O'Dare`` matches literally and cannot change the statement.
"""

from __future__ import annotations

from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from tillroll.session import checkpointed


def run_query(spark: SparkSession, sql: str, params: dict | None = None) -> DataFrame:
    """Run a query with named parameters and return its rows as a DataFrame."""
    return spark.sql(sql, args=params or {})


def execute(spark: SparkSession, sql: str, params: dict | None = None) -> None:
    """Run a statement that writes (DDL or DML) with named parameters; returns nothing."""
    spark.sql(sql, args=params or {})


@contextmanager
def current_database(spark: SparkSession, name: str):
    """Run a block with ``name`` as the current database, restoring the previous one after."""
    previous = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(name)
    try:
        yield
    finally:
        spark.catalog.setCurrentDatabase(previous)


def split_statements(script: str) -> list[str]:
    """Split a script at semicolons outside quotes and comments.

    ``--`` starts a comment to the end of the line and ``/* */`` a block
    comment; a semicolon inside a string literal, a quoted identifier or a
    comment does not split.  Comments are dropped and empty statements skipped.
    """
    statements: list[str] = []
    buf: list[str] = []
    i, n = 0, len(script)
    quote: str | None = None
    while i < n:
        ch = script[i]
        if quote:
            buf.append(ch)
            if ch == "\\" and quote in "'\"" and i + 1 < n:
                buf.append(script[i + 1])
                i += 2
                continue
            if ch == quote:
                if i + 1 < n and script[i + 1] == quote:  # doubled quote inside a literal
                    buf.append(script[i + 1])
                    i += 2
                    continue
                quote = None
            i += 1
            continue
        if ch in "'\"`":
            quote = ch
            buf.append(ch)
        elif script.startswith("--", i):
            end = script.find("\n", i)
            i = n if end < 0 else end
            continue
        elif script.startswith("/*", i) and not script.startswith("/*+", i):
            end = script.find("*/", i + 2)
            i = n if end < 0 else end + 2
            buf.append(" ")
            continue
        elif ch == ";":
            stmt = "".join(buf).strip()
            if stmt:
                statements.append(stmt)
            buf = []
        else:
            buf.append(ch)
        i += 1
    stmt = "".join(buf).strip()
    if stmt:
        statements.append(stmt)
    return statements


def read_script(spark: SparkSession, path: str) -> str:
    """The text of a SQL script file on any file system Spark can read."""
    return spark.read.text(path, wholetext=True).first()[0]


@dataclass
class ScriptResult:
    summary: DataFrame
    results: list[DataFrame]


def run_script(spark: SparkSession, script: str, params: dict | None = None) -> ScriptResult:
    """Run a script statement by statement, in order, each seeing the effects of earlier ones.

    A statement whose result has columns is a query; its rows are
    checkpointed at once so later statements cannot change them, and counted.
    Commands run eagerly.  A failing statement stops the script with its error.
    Returns one summary row per statement (statement_no, kind, row_count) and
    the result of every query, in statement order.
    """
    rows = []
    results = []
    for no, stmt in enumerate(split_statements(script), start=1):
        df = spark.sql(stmt, args=params or {})
        if df.columns:
            fixed = checkpointed(df)
            results.append(fixed)
            rows.append((no, "query", fixed.count()))
        else:
            rows.append((no, "command", None))
    summary = spark.createDataFrame(rows, "statement_no bigint, kind string, row_count bigint")
    return ScriptResult(summary, results)


def run_script_file(spark: SparkSession, path: str, params: dict | None = None) -> ScriptResult:
    """Run the SQL script stored at ``path`` (see :func:`run_script`)."""
    return run_script(spark, read_script(spark, path), params)
