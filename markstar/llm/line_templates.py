"""Drop boilerplate lines: templates of lines that recur across documents.

A line is compared as it stands and as a template, in which fields that vary are generalised
to one mark.  Tokens with a digit or an @ are fields by their form: "Page 3 of 9" and "Page 4
of 9" have the same template.  Other fields show when lines are compared: as in log parsers, a
tree deals lines by number of tokens and leading tokens, and places where the lines of one
node rarely agree are fields.  So "Posted by Anna in News" and "Posted by Omar in Sport" share
a template.  A line with too few constant words, such as a table row of numbers, has no
template, as its fields are its content.  What many documents share is boilerplate: its lines stay in the first of these
documents and go from all others.  How many documents that takes depends on the length:
two for long stretches of words, which don't recur by chance, and more for short lines.

Everything is a Spark expression.  Lines travel as short hashes; only different lines of one
node are compared word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import broadcast_if_small, read, stage, words_of

#: Documents that must share a line of SHORT tokens or more; shorter lines need more documents.
DOCUMENTS = 10
SHORT = 4
#: Tokens in a row, on average between fields, from which two documents are enough.
LONG = 10
#: Leading tokens that lines of one node share: so many, and one in so many of a long line.
LEADING = 2
LEADING_SHARE = 4
#: Percentage of a node's different lines that agree on a token where it is constant.
AGREE = 75
#: What stands for a field that varies.
FIELD = "<*>"


def _need(tokens: Column, fields: Column, documents: int) -> Column:
    """How many documents make a line or template boilerplate."""
    return F.when(tokens >= LONG * (fields + 1), 2).otherwise(
        F.greatest(F.lit(documents), F.ceil(F.lit(documents * SHORT) / tokens).cast("int")))


def _path(words: Column, documents: int) -> Column:
    """(path, need, tokens, node) of a line or template: its hash, the documents it needs, and its place in the tree."""
    tokens, fields = F.size(words), F.size(F.filter(words, lambda word: word == FIELD))
    leading = F.greatest(F.lit(LEADING), F.floor(tokens / LEADING_SHARE).cast("int"))
    return F.struct(F.xxhash64(words).alias("path"), _need(tokens, fields, documents).alias("need"),
                    tokens.alias("tokens"), F.xxhash64(tokens, F.slice(words, 1, leading)).alias("node"))


def _enough(words: Column) -> Column:
    """Whether a template has enough constant words: two, and one for each field and each pair of adjoining fields.

    Adjoining fields are mostly the values of a table row.
    """
    constant = F.size(F.filter(words, lambda word: (word != FIELD) & word.rlike(r"\p{L}")))
    fields = F.size(F.filter(words, lambda word: word == FIELD))
    adjoin = F.size(F.filter(words, lambda word, i: (word == FIELD) & (F.get(words, i - 1) == FIELD)))
    return (constant >= 2) & (constant >= fields + adjoin)


def templates(line: Column) -> Column:
    """Words of the line as it stands and of its template, if it has one; none for a line without letters and digits."""
    field = r"(?<![^ \t\r])[^ \t\r0-9@]*+[0-9@][^ \t\r]*+"
    own, general = words_of(line), words_of(F.regexp_replace(line, field, FIELD))
    return F.when(line.rlike("[0-9@]"), F.concat(F.array(own), F.filter(F.array(general), _enough))).when(
        line.rlike(r"[\p{L}\p{N}]"), F.array(own)).otherwise(F.array().cast("array<array<string>>"))


def _compared(lines: DataFrame, words: DataFrame, documents: int) -> DataFrame:
    """(path, wide): templates with the fields that show when the lines of one node are compared.

    ``words`` has the words of all ``lines``.  Nodes that too few rows reach are left out.
    """
    nodes = stage(lines.groupBy("node").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("path").alias("_a"), F.max("path").alias("_b"), F.min("tokens").alias("_tokens")
    ).filter((F.col("_a") != F.col("_b")) & (F.col("_rows") >= _need(F.col("_tokens"), F.lit(1), documents))).select("node"), "nodes")
    forms = stage(words.select("words", _path(F.col("words"), documents).alias("_path")).select(
        "words", "_path.node", "_path.path").join(broadcast_if_small(nodes), "node", "left_semi").groupBy(
        "node", "path").agg(F.first("words").alias("words")), "forms")
    tokens = forms.select("node", F.posexplode("words").alias("at", "word")).groupBy(
        "node", "at", F.xxhash64("word").alias("word")).agg(F.count(F.lit(1)).alias("n"))
    varied = tokens.groupBy("node", "at").agg(F.max("n").alias("most"), F.sum("n").alias("all")).filter(
        F.col("most") * 100 < F.col("all") * AGREE)
    fields = stage(varied.groupBy("node").agg(F.collect_set("at").alias("fields")), "fields")
    general = F.transform("words", lambda word, i: F.when(F.array_contains("fields", i), FIELD).otherwise(word))
    wide = forms.join(broadcast_if_small(fields), "node").filter(F.size("fields") * 2 <= F.size("words")).select(
        "path", F.explode(F.transform(F.filter(F.array(general), _enough), lambda words: _path(words, documents))).alias("wide"))
    return stage(wide, "compared")


def drop_boilerplate(docs: DataFrame, documents: int = DOCUMENTS, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` with recurring lines taken out of ``text``, plus n_lines and n_dropped.

    A line goes if enough documents have it or its template, and this isn't the first of them by
    key.  Enough are two for long stretches of words, ``documents`` for lines of four tokens or more,
    and up to four times as many for shorter ones.  Lines without letters and digits are layout and
    stay.  Null texts stay null and have no lines; texts without recurring lines stay as they are.
    Rows that repeat key and text count as one document and are treated alike.  Columns of ``docs``
    named n_lines or n_dropped are replaced; all others stay.
    """
    body = F.col(text)
    own = [F.col(key).alias("_key"), F.xxhash64(body).alias("_hash")]
    lines = docs.filter(body.isNotNull()).select(*own, F.posexplode(
        F.transform(F.split(body, "\n"), lambda line: F.transform(
            templates(line), lambda words: _path(words, documents)))).alias("_line", "_paths"))
    lines = stage(lines.select("_key", "_hash", "_line", F.explode("_paths").alias("_path")).select(
        "_key", "_hash", "_line", "_path.*"), "lines")
    words = docs.select(F.explode(F.flatten(F.transform(F.split(body, "\n"), templates))).alias("words"))
    wide = broadcast_if_small(_compared(lines, words, documents))
    lines = lines.select("_key", "_hash", "_line", "path", "need").union(
        lines.join(wide, "path").select("_key", "_hash", "_line", "wide.path", "wide.need"))
    reached = lines.select("path", "need", "_key", "_hash").distinct()
    common = stage(reached.groupBy("path", "need").agg(
        F.count(F.lit(1)).alias("_documents"), F.min(F.struct("_key", "_hash")).alias("_first")
    ).filter("_documents >= need").select("path", "_first"), "templates")
    dropped = lines.join(broadcast_if_small(common), "path").filter(
        ~F.col("_first").eqNullSafe(F.struct("_key", "_hash")))
    drops = stage(dropped.groupBy("_key", "_hash").agg(F.collect_set("_line").alias("_drops")), "dropped-lines")
    others = F.struct(*[F.col(name) for name in docs.columns if name != text])
    found = docs.select(others.alias("_others"), body.alias("_text"), F.col(key).alias("_of"), F.xxhash64(body).alias("_text_hash")).join(
        broadcast_if_small(drops), F.col("_of").eqNullSafe(F.col("_key")) & (F.col("_text_hash") == F.col("_hash")), "left")
    body = F.col("_text")

    def rest(all_lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), F.col("_drops"))
        return F.array_join(F.transform(kept, lambda i: F.get(all_lines, i)), "\n")

    results = {
        text: F.when(F.col("_drops").isNull(), body).otherwise(F.transform(F.array(F.split(body, "\n")), rest)[0]),
        "n_lines": F.when(body.isNull(), 0).otherwise(F.size(F.split(body, "\n"))),
        "n_dropped": F.coalesce(F.size("_drops"), F.lit(0)),
    }
    return found.select(*[(results[name] if name in results else F.col("_others")[name]).alias(name)
                          for name in dict.fromkeys([*docs.columns, *results])])


def documents_without_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """All ``documents`` without recurring lines, and how many lines each had and lost."""
    return drop_boilerplate(read(spark, root, "documents").select("doc_id", "text"))


def keep_own_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without recurring lines; those that consisted of nothing else go."""
    cleaned = drop_boilerplate(docs.select("doc_id", "text", F.struct("*").alias("row")))
    blank = F.length(F.btrim("text", F.lit(" \t\n\x0b\f\r"))) == 0
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return cleaned.filter(~((F.col("n_dropped") > 0) & blank)).select(*[
        F.when(F.col("n_dropped") > 0, changed[name]).otherwise(F.col(f"row.{name}")).alias(name)
        if name in changed else F.col(f"row.{name}") for name in docs.columns])
