"""Student records that may describe one person, found through shared contact details."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_dir
from ..sources.mart import Mart


def contacts(student: DataFrame) -> DataFrame:
    """(student_id, contact): emails without outer blanks and letter case, and the last ten digits of phones."""
    email = F.lower(F.btrim("email", F.lit(" ")))
    digits = F.regexp_replace("phone", "[^0-9]", "")
    found = F.array(F.when(email != "", F.concat(F.lit("@"), email)),
                    F.when(F.length(digits) >= 10, F.substring(digits, -10, 10)))
    return student.select("student_id", F.explode(F.array_compact(found)).alias("contact"))


def clusters(links: DataFrame) -> DataFrame:
    """(student_id, cluster_id) of all students who share a contact with another one.

    ``links`` has (student_id, contact).  A cluster is everyone connected over any number of
    contacts, named by its least student_id.  Each step passes the least name known so far
    through every contact, then takes over what the student of that name has found, so
    long chains shrink by half.  A contact's minimum is combined before the shuffle, so one
    that very many students share is no burden.  Each step is written to shared storage.
    """
    spark = links.sparkSession
    base = work_dir(spark, "clusters", uuid.uuid4().hex)

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{base}/{name}")
        return spark.read.schema(df.schema).parquet(f"{base}/{name}")

    shared = links.groupBy("contact").agg(F.min("student_id").alias("_a"), F.max("student_id").alias("_b")).filter("_a <> _b")
    links = written(links.join(shared, "contact", "left_semi").distinct(), "links")
    found = written(links.groupBy("student_id").agg(F.min("student_id").alias("cluster_id")), "step-0")
    step, changed = 0, True
    while changed:
        step += 1
        least = links.join(found, "student_id").groupBy("contact").agg(F.min("cluster_id").alias("least"))
        passed = links.join(least, "contact").groupBy("student_id").agg(F.min("least").alias("least"))
        ahead = passed.select(F.col("student_id").alias("_id"), F.col("least").alias("_ahead"))
        now = written(found.join(passed, "student_id").join(ahead, F.col("least") == F.col("_id")).select(
            "student_id", F.col("_ahead").alias("cluster_id"), (F.col("_ahead") != F.col("cluster_id")).alias("changed")), f"step-{step}")
        changed = not now.filter("changed").isEmpty()
        found = now.drop("changed")
    return found


def duplicate_students(spark: SparkSession, root: str) -> DataFrame:
    """Students linked by a shared email or phone, directly or through others, with the
    size of their cluster and their number of marks, for the registry to review."""
    m = Mart(spark, root)
    found = clusters(contacts(m.student))
    sizes = found.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("n_students"))
    marks = m.all_marks("student_id", semi=(found, "student_id")).groupBy("student_id").agg(F.count(F.lit(1)).alias("n_marks"))
    return found.join(sizes, "cluster_id").join(marks, "student_id", "left").select(
        "student_id", "cluster_id", "n_students", F.coalesce("n_marks", F.lit(0).cast("bigint")).alias("n_marks"))


DUPLICATE_STUDENTS_SQL = """
WITH RECURSIVE c AS (
  SELECT student_id, '@' || lower(trim(email, ' ')) AS contact FROM student WHERE trim(email, ' ') <> ''
  UNION
  SELECT student_id, right(regexp_replace(phone, '[^0-9]', '', 'g'), 10) FROM student
  WHERE length(regexp_replace(phone, '[^0-9]', '', 'g')) >= 10),
e AS (SELECT DISTINCT a.student_id AS u, b.student_id AS v FROM c a JOIN c b USING (contact) WHERE a.student_id <> b.student_id),
r AS (SELECT u, v FROM e UNION SELECT r.u, e.v FROM r JOIN e ON r.v = e.u),
k AS (SELECT u AS student_id, least(u, min(v)) AS cluster_id FROM r GROUP BY u),
n AS (SELECT student_id, count(DISTINCT mark_id) AS n_marks FROM mark GROUP BY 1)
SELECT student_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS n_students, coalesce(n_marks, 0) AS n_marks
FROM k LEFT JOIN n USING (student_id)
"""
