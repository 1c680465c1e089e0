"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts n-grams of one to three characters per language, in a fixed number of
hash buckets, on a bounded sample of the labelled documents.  The matrix of log
probabilities is broadcast; every whole text is scored in numpy as the sum of the rows
that its n-grams hit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read
from .words import mix, slices

BUCKETS = 1 << 15
LONGEST = 3
#: Labelled documents per language that training reads, on average.
SAMPLE = 4000
UNKNOWN = "und"


def grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all n-grams of lower-cased texts, the row of each, and which texts have a letter."""
    lower = pc.utf8_lower(texts.fill_null(""))
    counts = pc.utf8_length(lower).to_numpy(zero_copy_only=False).astype(np.int64)
    points = np.frombuffer("".join(lower.to_pylist()).encode("utf-32-le", "replace"), "<u4").astype(np.uint64)
    rows = np.repeat(np.arange(len(texts)), counts)
    found, owners = [], []
    value = np.zeros(len(points), np.uint64)
    for n in range(1, LONGEST + 1):
        value = value[: len(points) - n + 1] * np.uint64(0x110000) + points[n - 1:]
        inside = rows[: len(value)] == rows[n - 1:] if len(value) else np.zeros(0, bool)
        found.append((mix(value[inside] + np.uint64(n)) % np.uint64(BUCKETS)).astype(np.int64))
        owners.append(rows[: len(value)][inside])
    letters = pc.match_substring_regex(lower, r"\p{L}").to_numpy(zero_copy_only=False)
    return np.concatenate(found), np.concatenate(owners), letters


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
        sample: int = SAMPLE) -> tuple[list[str], np.ndarray]:
    """Languages, and the log probability of each bucket (row) in each language (column).

    Rows without a language or text teach nothing.  Of languages with more than ``sample``
    rows, a hash of the key chooses about that many.
    """
    labelled = labelled.filter(F.col(lang).isNotNull() & F.col(text).isNotNull())
    sizes = {row[lang]: row["count"] for row in labelled.groupBy(lang).count().collect()}
    langs = sorted(sizes)
    if not langs:
        return [], np.zeros((BUCKETS, 0))
    share = F.create_map(*[F.lit(x) for name in langs for x in (name, min(1.0, sample / sizes[name]))])
    chosen = labelled.filter(F.pmod(F.xxhash64(key), F.lit(1 << 20)) < F.element_at(share, F.col(lang)) * (1 << 20))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(langs), BUCKETS), np.int64)
        for batch in slices(batches):
            place = np.array([langs.index(x) for x in batch.column("lang").to_pylist()])
            bucket, row, _ = grams(batch.column("text"))
            np.add.at(counts, (place[row], bucket), 1)
        place, bucket = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(place.astype(np.int32)), pa.array(bucket.astype(np.int32)), pa.array(counts[place, bucket])],
            ["place", "bucket", "n"])

    rows = chosen.select(F.col(text).alias("text"), F.col(lang).alias("lang")).mapInArrow(
        run, "place int, bucket int, n long").groupBy("place", "bucket").agg(F.sum("n").alias("n"))
    counts = np.ones((BUCKETS, len(langs)))  # one more than seen, so that nothing is impossible
    got = rows.toPandas()  # at most BUCKETS rows for each language
    counts[got["bucket"], got["place"]] += got["n"]
    return langs, np.log(counts / counts.sum(axis=0))


def predict(docs: DataFrame, langs: list[str], weights: np.ndarray, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (its posterior probability) to each document.

    Null texts and texts without a letter get ``und`` and 0, as do all if nothing was learned.
    """
    model = docs.sparkSession.sparkContext.broadcast((np.array([*langs, UNKNOWN], object), weights.astype(np.float32)))
    columns = docs.columns
    schema = docs.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, table = model.value
        for batch in slices(batches, text):
            bucket, row, letters = grams(batch.column(text))
            total = np.stack([np.bincount(row, table[:, k][bucket], batch.num_rows) for k in range(table.shape[1])]
                             or [np.zeros(batch.num_rows)], axis=1)
            best = np.argmax(total, axis=1)
            score = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
            known = letters & (table.shape[1] > 0)
            out = {name: batch.column(name) for name in columns}
            out["lang_pred"] = pa.array(names[np.where(known, best, len(names) - 1)], pa.string())
            out["score"] = pa.array(np.where(known, score, 0.0))
            yield pa.RecordBatch.from_pydict(out)

    return docs.mapInArrow(run, schema)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of all ``documents``; a third, chosen by key, is held out of training."""
    docs = read(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    langs, weights = fit(docs.filter(~held_out))
    found = predict(docs.select("doc_id", "text"), langs, weights)
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")
