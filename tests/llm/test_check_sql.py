"""Corpus jobs that SQL can state equal that SQL, over the test tables and over odd rows made up here."""

from __future__ import annotations

import duckdb
import pytest

from markstar.llm import chat, recurring_lines

from ..helpers import rows_of, sql_rows

JOBS = [("conversations", chat.conversations_by_speaker, chat.CONVERSATIONS_BY_SPEAKER_SQL),
        ("documents", recurring_lines.boilerplate_lines, recurring_lines.BOILERPLATE_LINES_SQL)]
ODD = {
    "conversations": ("conv_id long, turn long, role string, text string", [
        (1, 1, "b", "x"), (1, 1, "b", "x"), (1, None, "a", None), (1, 1, None, "é"), (1, 1, "B", ""), (2, 1, None, "alone"), (3, None, "", "z")]),
    "documents": ("doc_id long, text string", [
        *[(k, f"Page {k}   OF 9\nown {chr(97 + k)}\n12 {k}\n\n\tpage {k}  of 10 ") for k in range(6)],
        (6, None), (7, ""), (8, "page 1 of 1"), (9, "\n"), (10, "own a\r")]),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd", None])
@pytest.mark.parametrize("table,job,sql", JOBS)
def test_job_equals_sql(spark, data_dir, scratch_dir, folder, table, job, sql):
    root = f"{data_dir}/{folder}" if folder else scratch_dir
    if not folder:
        schema, rows = ODD[table]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{root}/{table}.parquet")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{root}/{table}.parquet{'' if folder else '/*.parquet'}')")
    columns, want = sql_rows(con, sql)
    found = job(spark, root)
    assert found.columns == columns and rows_of(found, columns) == want
