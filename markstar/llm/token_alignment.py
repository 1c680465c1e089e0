"""Which tokens of two tokenizers stand for the same bytes of a text.

A byte-level vocabulary and a piece vocabulary cut the same text in different places.  The
spans that both tokenizers report are the coarse cuts.  Spans count characters, so where a
token covers part of a character, the tokens' own bytes place the cut.  Bytes at which
tokens of both sides end divide a text into the smallest groups that can be exchanged, and
the two tokens that end there are linked.

Both vocabularies cut before every single space and around every line feed, so words are
aligned on their own and each worker remembers them.  A text in which white space meets
white space is aligned whole.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from .tables import read, stage
from .token_ids import vocabulary
from .words import slices

#: Most words that a worker remembers (about 300 bytes each).
MEMORY = 300_000


def piece_model(path: str | None = None) -> bytes:
    """A piece vocabulary; by default the one in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def _byte_symbols() -> dict[str, int]:
    """The byte behind each symbol of a byte-level vocabulary: printable Latin-1 characters
    stand for themselves, the other bytes follow in order from U+0100."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [x for x in range(0x100) if x not in set(plain)]
    return {chr(x): x for x in plain} | {chr(0x100 + i): x for i, x in enumerate(others)}


#: Of one text or word: tokens of each side, groups, the groups' ids (``a1,a2|b1;`` each), and
#: the linked id pairs.
Alignment = tuple[int, int, int, str, bytes]
#: Stands for a word in which white space meets white space: its text can't be cut into words.
UNEVEN = ()


class Aligner:
    """Aligns texts between a byte-level and a piece vocabulary and remembers their words.

    A word starts with the space or line feed before it.  None stands for a word or text that
    a tokenizer does not give back as it was.
    """

    def __init__(self, vocabulary_text: str, model: bytes):
        self.bytewise = Tokenizer.from_str(vocabulary_text)
        self.bytewise.encode_special_tokens = True  # their strings in a text are ordinary text
        self.pieces = SentencePieceProcessor(model_proto=model)
        byte_of = _byte_symbols()
        entries = sorted(self.bytewise.get_vocab().items(), key=lambda entry: entry[1])
        self.a_bytes = [bytes(byte_of[x] for x in entry) if all(x in byte_of for x in entry) else entry.encode()
                        for entry, _ in entries]
        self.size = self.pieces.get_piece_size()
        self.b_bytes = [bytes([int(piece[3:5], 16)]) if self.pieces.is_byte(i) else piece.replace("▁", " ").encode()
                        for i, piece in enumerate(map(self.pieces.id_to_piece, range(self.size)))]
        self.names = {mark: np.array([f"{i}{mark}" for i in range(max(len(self.a_bytes), self.size))], object) for mark in ",|;"}
        self.words: dict[str, Alignment | tuple[()] | None] = {}

    def tokens(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray] | None:
        """Ids of both sides, and the byte at which each token ends; None if bytes got lost.

        In an ASCII text the reported spans are the cuts.  Elsewhere they don't tell how a
        character of several bytes is shared out, and the tokens' own bytes do.
        """
        spans = self.bytewise.encode(text, add_special_tokens=False)
        lead = text[0] == " "  # the piece tokenizer adds a space of its own
        a = np.array(spans.ids)
        if text.isascii():
            pieces = self.pieces.encode(text[lead:], return_type="proto").pieces
            b = np.array([x.id for x in pieces])
            a_ends, b_ends = np.array([end for _, end in spans.offsets]), np.array([x.end for x in pieces]) + lead
        else:
            b = self.pieces.encode(text[lead:], return_type="numpy")
            a_ends, b_ends = (np.cumsum([len(entries[i]) for i in ids.tolist()]) for entries, ids in ((self.a_bytes, a), (self.b_bytes, b)))
            b_ends -= not lead
        if not lead:
            b, b_ends = b[1:], b_ends[1:]
        raw = text.encode()
        same = all(b"".join(map(entries.__getitem__, ids.tolist())) == raw for entries, ids in ((self.a_bytes, a), (self.b_bytes, b)))
        return (a, b, a_ends, b_ends) if same else None

    def align(self, text: str, stops: list[int]) -> list[Alignment] | None:
        """Align a text that starts with a space or a line feed, in parts that end at the
        bytes ``stops``; tokens of both sides must end there."""
        tokens = self.tokens(text)
        if tokens is None:
            return None
        a, b, a_ends, b_ends = tokens
        a_last = b_ends[np.searchsorted(b_ends, a_ends)] == a_ends
        b_last = a_ends[np.searchsorted(a_ends, b_ends)] == b_ends
        # Tokens of each side up to each group's end, from which each name's place follows.
        a_upto, b_upto = (np.append(0, np.flatnonzero(last) + 1) for last in (a_last, b_last))
        a_group, b_group = (np.cumsum(last) - last for last in (a_last, b_last))
        names = np.empty(len(a) + len(b), object)
        names[np.arange(len(a)) + b_upto[a_group]] = np.where(a_last, self.names["|"][a], self.names[","][a])
        names[np.arange(len(b)) + a_upto[b_group + 1]] = np.where(b_last, self.names[";"][b], self.names[","][b])
        names = names.tolist()
        links = (a[a_last] * self.size + b[b_last]).astype("<i4").tobytes()
        groups = np.append(0, np.searchsorted(a_ends[a_last], stops) + 1)
        bounds = list(zip(groups.tolist(), a_upto[groups].tolist(), b_upto[groups].tolist()))
        return [(j - i, l - k, h - g, "".join(names[i + k: j + l]), links[4 * g: 4 * h])
                for (g, i, k), (h, j, l) in zip(bounds, bounds[1:])]

    def whole(self, text: str) -> Alignment | None:
        return (self.align(text, [len(text.encode())]) or [None])[0]

    def learn(self, words: list[str]) -> None:
        """Align new words, those of ASCII characters in one text and the others in another."""
        for word in words:
            self.words[word] = UNEVEN if len(word) == 1 or word[1].isspace() or word[-1].isspace() else None
        # A text's own piece mark would come back as a space.
        even = [word for word in words if self.words[word] is None and "▁" not in word]
        for plain in (True, False):
            some = [word for word in even if word.isascii() == plain]
            if some:
                stops = list(accumulate(len(word.encode()) for word in some))
                self.words.update(zip(some, self.align("".join(some), stops) or map(self.whole, some)))

    def __call__(self, texts: list[str | None]) -> list[Alignment | None]:
        """Align texts, each with a space before it; None for those without tokens."""
        cut = [[word if word[:1] == "\n" else f" {word}" for word in text.replace("\n", " \n").split(" ")]
               if text else [] for text in texts]
        new = list({word for words in cut for word in words if word not in self.words})
        self.learn(new)
        out = []
        for text, words in zip(texts, cut):
            found = [self.words[word] for word in words]
            if UNEVEN in found:
                out.append(self.whole(f" {text}"))
            elif not found or None in found:
                out.append(None)
            else:
                a, b, groups, names, links = zip(*found)
                out.append((sum(a), sum(b), sum(groups), "".join(names), b"".join(links)))
        if len(self.words) > MEMORY:
            for word in new:
                del self.words[word]
        return out


@lru_cache(1)
def _aligner(vocabulary_text: str, model: bytes) -> Aligner:
    """The aligner of this worker process, which keeps its memory from task to task."""
    return Aligner(vocabulary_text, model)


def align_tokens(docs: DataFrame, tokenizer: str | None = None, model: bytes | None = None,
                 with_groups: bool = False) -> DataFrame:
    """One row per row of (doc_id, text): n_a, n_b, n_groups, groups_sha256 and links.

    ``links`` holds the pairs of ids that end together, as little-endian 32-bit numbers: id
    of the byte-level token times the size of the piece vocabulary plus id of the piece.  With
    ``with_groups`` column ``groups`` spells out all ids as ``a1,a2|b1;a3|b2,b3``.  Null and empty
    texts, and those that a tokenizer changes, have no tokens: zeros and empty strings.
    Other columns of ``docs`` are left out.
    """
    context = docs.sparkSession.sparkContext
    files = context.broadcast((tokenizer or vocabulary(), model or piece_model()))
    names = ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "links", *["groups"] * with_groups]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align = None
        for batch in slices(batches):
            align = align or _aligner(*files.value)
            rows = [found or (0, 0, 0, "", b"") for found in align(batch.column("text").to_pylist())]
            columns = [pa.array([row[i] for row in rows], pa.int64()) for i in range(3)]
            hashes = [row[0] and hashlib.sha256(row[3][:-1].encode()).hexdigest() or "" for row in rows]
            columns += [pa.array(hashes, pa.string()), pa.array([row[4] for row in rows], pa.binary())]
            if with_groups:
                columns.append(pa.array([row[3][:-1] for row in rows], pa.string()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names)

    fields = "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, links binary"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, fields + ", groups string" * with_groups)


def _codes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All links of a column in a row, and the end of each row among them."""
    parts = column.to_pylist()
    return np.frombuffer(b"".join(parts), "<i4"), np.cumsum([len(x) // 4 for x in parts], dtype=np.int64)


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often each pair of ids is linked: (link, n).

    Of two tokens that end together, the shorter one is the end of the longer one.  So the
    two vocabularies bound the number of pairs (under a million), however large the corpus is.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links, times = np.unique(_codes(batch.column("links"))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(links, pa.int32()), pa.array(times, pa.int64())], ["link", "n"])

    return aligned.select("links").mapInArrow(run, "link int, n long").groupBy("link").agg(F.sum("n").alias("n"))


def rate_links(aligned: DataFrame, pieces: int) -> DataFrame:
    """Add n_links, n_best and count_sum to a staged table of ``align_tokens``.

    A link's count is how often the whole table links its two ids.  ``n_best`` counts links
    for which no other partner of the same piece has a higher count; ``pieces`` is the size of
    the piece vocabulary.
    """
    table = link_counts(aligned).toPandas().sort_values("link")
    known, times = table["link"].to_numpy(np.int32), table["n"].to_numpy(np.int64)
    highest = np.zeros(pieces, np.int64)
    np.maximum.at(highest, known % pieces, times)
    shared = aligned.sparkSession.sparkContext.broadcast((known, times, times == highest[known % pieces]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known, times, best = shared.value
            links, ends = _codes(batch.column("links"))
            place = np.searchsorted(known, links)
            columns = [np.diff(ends, prepend=0)]
            for values in (best, times):
                sums = np.append(0, np.cumsum(values[place], dtype=np.int64))[np.append(0, ends)]
                columns.append(np.diff(sums))
            kept = [name for name in batch.schema.names if name != "links"]
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), *map(pa.array, columns)],
                                             [*kept, "n_links", "n_best", "count_sum"])

    fields = [f"{x.name} {x.dataType.simpleString()}" for x in aligned.schema if x.name != "links"]
    return aligned.mapInArrow(run, ", ".join([*fields, "n_links long", "n_best long", "count_sum long"]))


def aligned_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token groups and links of all ``documents`` between the two vocabularies."""
    model = piece_model()
    aligned = stage(align_tokens(read(spark, root, "documents"), model=model), "token-links")
    return rate_links(aligned, SentencePieceProcessor(model_proto=model).get_piece_size()).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
