"""Drop lines that recur across documents, compared without letter case, numbers and spacing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read, stage

#: Documents that must share a line.
DOCUMENTS = 5


def plain_form(line: Column) -> Column:
    """The line in lower case, with 0 for each number and one space for each stretch of white space."""
    numbers = F.regexp_replace(F.lower(line), "[0-9]+", "0")
    return F.btrim(F.regexp_replace(numbers, r"[\x09-\x0D\x20\xA0]+", " "), F.lit(" "))


def drop_recurring_lines(docs: DataFrame, documents: int = DOCUMENTS) -> DataFrame:
    """One row per row of (doc_id, text): doc_id, the text without recurring lines, and n_dropped.

    A line recurs if ``documents`` or more have its plain form, which must contain a letter.
    The one with the least doc_id keeps its lines, the others lose theirs.  A document that
    loses nothing keeps its exact text, a null text stays null, and a text of nothing else
    becomes empty.  Rows that share a doc_id count as one document.  Lines travel as short
    hashes, and a line that very many documents share is counted before the shuffle.
    """
    docs = docs.select("doc_id", "text")
    forms = F.transform(F.split("text", "\n"), lambda line: F.transform(F.array(plain_form(line)), lambda form: F.when(
        form.rlike(r"\p{L}"), F.unhex(F.md5(form))))[0])
    lines = stage(docs.select("doc_id", F.xxhash64("text").alias("hash"), F.posexplode(forms).alias("at", "form")).filter("form IS NOT NULL"), "lines")
    common = stage(lines.select("form", "doc_id").distinct().groupBy("form").agg(
        F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("first")).filter(F.col("n") >= documents).drop("n"), "recurring-lines")
    drops = lines.join(common, "form").filter(~F.col("doc_id").eqNullSafe(F.col("first"))).groupBy(
        F.col("doc_id").alias("_id"), F.col("hash").alias("_hash")).agg(F.collect_set("at").alias("drops"))
    found = docs.join(drops, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash")), "left")

    def rest(all_lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), F.col("drops"))
        return F.array_join(F.transform(kept, lambda at: F.get(all_lines, at)), "\n")

    return found.select(
        "doc_id", F.when(F.col("drops").isNull(), F.col("text")).otherwise(F.transform(F.array(F.split("text", "\n")), rest)[0]).alias("text"),
        F.coalesce(F.size("drops"), F.lit(0)).cast("long").alias("n_dropped"))


def boilerplate_lines(spark: SparkSession, root: str) -> DataFrame:
    """All ``documents`` without the lines that five or more of them share."""
    return drop_recurring_lines(read(spark, root, "documents"))


BOILERPLATE_LINES_SQL = r"""
WITH l AS (SELECT doc_id, unnest(string_split(text, chr(10))) AS line, generate_subscripts(string_split(text, chr(10)), 1) AS i FROM documents),
t AS (SELECT *, trim(regexp_replace(regexp_replace(lower(line), '[0-9]+', '0', 'g'), '[\x09-\x0D\x20\x{A0}]+', ' ', 'g'), ' ') AS form FROM l),
c AS (SELECT form, min(doc_id) AS first FROM t WHERE regexp_matches(form, '\p{L}') GROUP BY 1 HAVING count(DISTINCT doc_id) >= 5),
k AS (SELECT doc_id, string_agg(line, chr(10) ORDER BY i) FILTER (WHERE first IS NULL OR first = doc_id) AS text,
             count(*) FILTER (WHERE first <> doc_id) AS n_dropped FROM t LEFT JOIN c USING (form) GROUP BY 1)
SELECT d.doc_id, CASE WHEN d.text IS NOT NULL THEN coalesce(k.text, '') END AS text, coalesce(n_dropped, 0) AS n_dropped
FROM documents d LEFT JOIN k USING (doc_id)
"""
