"""Group × subject grids, pivots and the subtotal report.

Marks are first reduced to one (total, n) row per (group, subject) cell; grids and
pivots are built from those cells, so the only large input is read once and the
cross products are of the two dimension tables, whose product is the output itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import contains_any_case, exact_mean, mean_round, natural_key, ratio_round
from ..operators.aggregate import avg_col, grade_stats
from ..operators.ranking import top_n
from ..sources.mart import Mart
from .sqltext import MARKS, avg2, r2

DEC = "decimal(18,2)"
def _zero():
    return F.lit(0).cast(DEC)


def cells(m: Mart, subjects: list[int] | None = None) -> DataFrame:
    """(group_id, subject_id, total, n) over graded marks, optionally for listed subjects."""
    where = F.col("subject_id").isin(subjects) if subjects is not None else None
    return grade_stats(m.grades("group_id", "subject_id", where=where), ["group_id", "subject_id"])


def _group_names(m: Mart) -> DataFrame:
    return m.group.select("group_id", F.col("name").alias("group_name"))


def _subject_names(m: Mart, *extra: str) -> DataFrame:
    return m.subject.select("subject_id", F.col("name").alias("subject"), *extra)


def group_subject_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Every (group, subject) pair for timetable planning, with names and hours."""
    m = Mart(spark, root)
    return (_group_names(m).crossJoin(_subject_names(m, "hours"))
            .select("group_id", "group_name", "subject_id", "subject", "hours"))


GROUP_SUBJECT_PAIRS_SQL = """
SELECT g.group_id, g.name AS group_name, s.subject_id, s.name AS subject, s.hours
FROM study_group g CROSS JOIN subject s
"""


def dense_grid(m: Mart, filled: DataFrame) -> DataFrame:
    """Every (group, subject) pair with names, and average and count from the ``filled`` pairs."""
    grid = _group_names(m).crossJoin(_subject_names(m))
    return (grid.join(filled, ["group_id", "subject_id"], "left")
            .select("group_id", "group_name", "subject_id", "subject",
                    F.coalesce(mean_round("total", "n"), _zero()).alias("avg_grade"),
                    F.coalesce("n", F.lit(0).cast("bigint")).alias("n")))


def dense_group_subject_grid(spark: SparkSession, root: str) -> DataFrame:
    """Every (group, subject) pair with average (0.00 without marks) and mark count."""
    m = Mart(spark, root)
    return dense_grid(m, cells(m))


DENSE_GROUP_SUBJECT_GRID_SQL = f"""
WITH {MARKS}, c AS (SELECT group_id, subject_id, sum(grade) AS t, count(*) AS n FROM m GROUP BY 1, 2)
SELECT g.group_id, g.name AS group_name, s.subject_id, s.name AS subject,
       coalesce({r2('c.t', 'c.n')}, 0.00) AS avg_grade, coalesce(c.n, 0) AS n
FROM study_group g CROSS JOIN subject s LEFT JOIN c ON c.group_id = g.group_id AND c.subject_id = s.subject_id
"""


def group_subject_stats(spark: SparkSession, root: str) -> DataFrame:
    """Average, minimum, maximum and count for every (group, subject) pair with marks."""
    m = Mart(spark, root)
    stats = grade_stats(m.grades("group_id", "subject_id"), ["group_id", "subject_id"],
                        F.min("grade").alias("min_grade"), F.max("grade").alias("max_grade"))
    return (stats.join(_group_names(m), "group_id").join(_subject_names(m), "subject_id")
            .select("group_id", "group_name", "subject_id", "subject", avg_col(),
                    "min_grade", "max_grade", "n"))


GROUP_SUBJECT_STATS_SQL = f"""
WITH {MARKS}
SELECT g.group_id, g.name AS group_name, s.subject_id, s.name AS subject, {avg2()} AS avg_grade,
       min(grade) AS min_grade, max(grade) AS max_grade, count(*) AS n
FROM m JOIN study_group g USING (group_id) JOIN subject s USING (subject_id)
GROUP BY 1, 2, 3, 4
"""


def subject_columns(m: Mart, subjects: list[int]) -> DataFrame:
    """One row per group that has marks in the listed subjects, with columns s<id>."""
    c = cells(m, subjects).withColumn("avg_grade", mean_round("total", "n"))
    cols = []
    for sid in subjects:
        cols.append(F.max(F.when(F.col("subject_id") == sid, F.col("avg_grade"))).alias(f"s{sid}"))
    return c.groupBy("group_id").agg(*cols)


def _pivot(m: Mart, groups: DataFrame, subjects: list[int], fill_zero: bool) -> DataFrame:
    wide = groups.join(subject_columns(m, subjects), "group_id", "left")
    for sid in subjects:
        if fill_zero:
            wide = wide.withColumn(f"s{sid}", F.coalesce(F.col(f"s{sid}"), _zero()))
    return wide


def pivot_wide(spark: SparkSession, root: str, subjects: list[int] | None = None) -> DataFrame:
    """Every group with columns s1..s8: its average in each listed subject, NULL if none."""
    subjects = subjects or list(range(1, 9))
    m = Mart(spark, root)
    out = _pivot(m, _group_names(m), subjects, fill_zero=False)
    return out.select("group_id", "group_name", *[f"s{s}" for s in subjects])


def _pivot_sql(subjects, fill_zero):
    cols = ",\n  ".join(
        (f"coalesce(max(CASE WHEN c.subject_id = {s} THEN c.a END), 0.00) AS s{s}" if fill_zero
         else f"max(CASE WHEN c.subject_id = {s} THEN c.a END) AS s{s}") for s in subjects)
    return f"""
WITH {MARKS}, c AS (SELECT group_id, subject_id, {avg2()} AS a FROM m GROUP BY 1, 2)
SELECT g.group_id, g.name AS group_name,
  {cols}
FROM study_group g LEFT JOIN c USING (group_id)
GROUP BY 1, 2
"""


PIVOT_WIDE_SQL = _pivot_sql(range(1, 9), False)


def pivot_json(spark: SparkSession, root: str, subjects: list[int] | None = None) -> DataFrame:
    """Every group with one JSON object: listed subject id -> group average, 0 if none."""
    subjects = subjects or list(range(1, 9))
    m = Mart(spark, root)
    wide = _pivot(m, _group_names(m), subjects, fill_zero=True)
    obj = F.to_json(F.struct(*[F.col(f"s{s}").alias(str(s)) for s in subjects]))
    return wide.select("group_id", "group_name", obj.alias("cells"))


def pivot_row_total(spark: SparkSession, root: str, subjects: list[int] | None = None) -> DataFrame:
    """Every group with s1..s5 (0.00 if none) and their sum as ``row_total``."""
    subjects = subjects or list(range(1, 6))
    m = Mart(spark, root)
    wide = _pivot(m, m.group.select("group_id"), subjects, fill_zero=True)
    total = sum((F.col(f"s{s}") for s in subjects[1:]), F.col(f"s{subjects[0]}"))
    return wide.select("group_id", *[f"s{s}" for s in subjects],
                       total.cast(DEC).alias("row_total"))


PIVOT_ROW_TOTAL_SQL = f"""
SELECT group_id, s1, s2, s3, s4, s5, s1 + s2 + s3 + s4 + s5 AS row_total
FROM ({_pivot_sql(range(1, 6), True)})
"""


def pivot_selected(spark: SparkSession, root: str, text: str = "ph",
                   subjects: list[int] | None = None, limit: int = 10) -> DataFrame:
    """Columns s1..s6 for the first ``limit`` groups (by name, then id) whose name
    contains ``text`` ignoring case; full names kept, NULL where a group has no marks."""
    subjects = subjects or list(range(1, 7))
    m = Mart(spark, root)
    groups = _group_names(m).filter(contains_any_case("group_name", text))
    head = top_n(groups, [F.col("group_name").asc(), F.col("group_id").asc()], limit)
    wide = _pivot(m, head, subjects, fill_zero=False)
    return wide.select("pos", "group_id", "group_name", *[f"s{s}" for s in subjects])


PIVOT_SELECTED_SQL = f"""
WITH {MARKS}, c AS (SELECT group_id, subject_id, {avg2()} AS a FROM m GROUP BY 1, 2),
h AS (SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY name, group_id) AS INTEGER) AS pos, group_id, name
                     FROM study_group WHERE lower(name) LIKE '%ph%') WHERE pos <= 10)
SELECT h.pos, h.group_id, h.name AS group_name,
  {", ".join(f"max(CASE WHEN c.subject_id = {s} THEN c.a END) AS s{s}" for s in range(1, 7))}
FROM h LEFT JOIN c USING (group_id) GROUP BY 1, 2, 3
"""


def pivot_all_subjects(spark: SparkSession, root: str) -> DataFrame:
    """Every group with a map subject_id -> average over the subjects it has marks in.

    Subjects are discovered from the data (no value list, no extra job).  A map holds
    at most one entry per distinct subject id, so its size is bounded by the subject
    dimension, not by the marks.
    """
    m = Mart(spark, root)
    c = cells(m).filter(F.col("subject_id").isNotNull())
    maps = c.groupBy("group_id").agg(
        F.map_from_entries(F.collect_list(F.struct("subject_id", mean_round("total", "n")))).alias("cells"))
    empty = F.create_map().cast("map<bigint,decimal(18,2)>")
    return (_group_names(m).join(maps, "group_id", "left")
            .select("group_id", "group_name", F.coalesce("cells", empty).alias("cells")))


PIVOT_ALL_SUBJECTS_SQL = f"""
WITH {MARKS}, c AS (SELECT group_id, subject_id, {avg2()} AS a FROM m WHERE subject_id IS NOT NULL GROUP BY 1, 2)
SELECT g.group_id, g.name AS group_name,
       coalesce(map_from_entries(list(struct_pack(k := c.subject_id, v := c.a)) FILTER (WHERE c.subject_id IS NOT NULL)), MAP {{}}) AS cells
FROM study_group g LEFT JOIN c USING (group_id) GROUP BY 1, 2
"""


def pivot_margins(spark: SparkSession, root: str) -> DataFrame:
    """Subject × group averages in long form with row margins (per subject), column
    margins (per group) and a grand total, weighted by marks from exact sums.

    ``row_pos`` numbers subjects by row-margin mean descending, then name, then id;
    ``col_pos`` numbers groups in natural name order (digit runs as numbers), then id.
    """
    m = Mart(spark, root)
    c = (cells(m).join(m.group.select("group_id"), "group_id", "left_semi")
                 .join(m.subject.select("subject_id"), "subject_id", "left_semi"))
    # All four grouping sets from the cells: (subject, group), (subject), (group), ().
    cube = c.cube("subject_id", "group_id").agg(
        F.sum("total").alias("total"), F.sum("n").alias("n"),
        F.grouping_id().alias("gid"))
    row_margin = cube.filter(F.col("gid") == 1)
    row_pos = (row_margin.join(_subject_names(m), "subject_id")
               .select("subject_id", F.row_number().over(Window.orderBy(
                   exact_mean("total", "n").desc(), F.col("subject"), F.col("subject_id"))).cast("int").alias("row_pos")))
    col_margin = cube.filter(F.col("gid") == 2)
    col_pos = (col_margin.join(_group_names(m), "group_id")
               .select("group_id", F.row_number().over(Window.orderBy(
                   natural_key("group_name"), F.col("group_id"))).cast("int").alias("col_pos")))
    # Positions come from at most |subjects| and |groups| rows; they are joined back by key.
    return (cube.join(F.broadcast(row_pos), "subject_id", "left")
                .join(F.broadcast(col_pos), "group_id", "left")
                .select("subject_id", "group_id", avg_col(), "n", "row_pos", "col_pos"))


def report_subtotals(spark: SparkSession, root: str, subtotal: str = "mean_of_means") -> DataFrame:
    """Dense group × subject report with a subtotal line per group and a grand total.

    Subtotals are the plain mean of the group's rounded cell averages over cells with
    marks, and their n is the number of such cells; the total does the same over all
    cells.  With ``subtotal='weighted'`` subtotal and total are instead the mean of the
    underlying marks (from exact sums) and n is their mark count.  Detail lines are numbered in (group name, group id, subject name, subject
    id) order; the number is computed from the group's and the subject's ranks, since
    every group has a line for every subject, so no window spans the whole report.
    """
    m = Mart(spark, root)
    # Cells with marks whose group and subject exist: the only non-zero detail lines.
    filled = (cells(m).join(m.group.select("group_id"), "group_id", "left_semi")
                      .join(m.subject.select("subject_id"), "subject_id", "left_semi")
                      .withColumn("cell_avg", mean_round("total", "n")))
    g_rank = _group_names(m).select(
        "group_id", F.row_number().over(Window.orderBy("group_name", "group_id")).alias("g_rank"))
    s_rank = _subject_names(m).select(
        "subject_id", F.row_number().over(Window.orderBy("subject", "subject_id")).alias("s_rank"))
    n_subjects = s_rank.agg(F.count(F.lit(1)).alias("n_subjects"))
    detail = (g_rank.crossJoin(s_rank).crossJoin(F.broadcast(n_subjects))
              .join(filled, ["group_id", "subject_id"], "left")
              .select(F.lit("cell").alias("level"), "group_id", "subject_id",
                      ((F.col("g_rank") - 1) * F.col("n_subjects") + F.col("s_rank")).cast("int").alias("line_no"),
                      F.coalesce("cell_avg", _zero()).alias("avg_grade"),
                      F.coalesce("n", F.lit(0).cast("bigint")).alias("n")))
    if subtotal not in ("mean_of_means", "weighted"):
        raise ValueError("subtotal must be 'mean_of_means' or 'weighted'")
    if subtotal == "weighted":
        # Numerator and denominator are the exact grade sum and mark count.
        h, k = F.sum("total"), F.sum("n")
        scale = F.lit(1)
    else:
        # Sum of rounded cell averages in hundredths (an exact integer) over filled cells.
        h, k = F.sum((F.col("cell_avg") * 100).cast("bigint")), F.count(F.lit(1))
        scale = F.lit(100)
    per_group = (m.group.select("group_id")
                 .join(filled.groupBy("group_id").agg(h.alias("h"), k.alias("k")), "group_id", "left")
                 .select(F.lit("group").alias("level"), "group_id",
                         F.lit(None).cast("bigint").alias("subject_id"), F.lit(None).cast("int").alias("line_no"),
                         ratio_round("h", F.col("k") * scale).alias("avg_grade"),
                         F.coalesce("k", F.lit(0).cast("bigint")).alias("n")))
    total = (filled.agg(h.alias("h"), k.alias("k"))
             .select(F.lit("total").alias("level"), F.lit(None).cast("bigint").alias("group_id"),
                     F.lit(None).cast("bigint").alias("subject_id"), F.lit(None).cast("int").alias("line_no"),
                     ratio_round("h", F.col("k") * scale).alias("avg_grade"),
                     F.coalesce(F.col("k"), F.lit(0)).cast("bigint").alias("n")))
    return detail.unionByName(per_group).unionByName(total)


REPORT_SUBTOTALS_SQL = f"""
WITH {MARKS}, c AS (SELECT group_id, subject_id, sum(grade) AS t, count(*) AS n FROM m GROUP BY 1, 2),
d AS (SELECT g.group_id, s.subject_id,
             CAST(row_number() OVER (ORDER BY g.name, g.group_id, s.name, s.subject_id) AS INTEGER) AS line_no,
             coalesce({r2('c.t', 'c.n')}, 0.00) AS avg_grade, coalesce(c.n, 0) AS n
      FROM study_group g CROSS JOIN subject s
      LEFT JOIN c ON c.group_id = g.group_id AND c.subject_id = s.subject_id)
SELECT 'cell' AS level, group_id, subject_id, line_no, avg_grade, n FROM d
UNION ALL
SELECT 'group', g.group_id, NULL, NULL,
       CASE WHEN count(d.avg_grade) > 0 THEN {r2('CAST(sum(d.avg_grade*100) AS BIGINT)', 'count(d.avg_grade)*100')} END,
       count(d.avg_grade)
FROM study_group g LEFT JOIN d ON d.group_id = g.group_id AND d.n > 0 GROUP BY g.group_id
UNION ALL
SELECT 'total', NULL, NULL, NULL, {r2('CAST(sum(avg_grade*100) AS BIGINT)', 'count(*)*100')}, count(*) FROM d WHERE n > 0
"""
