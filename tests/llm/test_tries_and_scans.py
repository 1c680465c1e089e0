"""The conversation trie, token alignment and licence scanner against plain versions.

All texts and dialogues here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from markstar.llm import conversation_trie as trie
from markstar.llm.conversation_trie import conversation_trie
from markstar.llm.license_rules import BASE, RULES
from markstar.llm.license_scan import licensed_documents, scan_licenses
from markstar.llm.token_alignment import Aligner, align_tokens, aligned_documents, piece_model, rate_links
from markstar.llm.token_ids import vocabulary

TURN = "conv_id long, turn long, role string, text string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, children = defaultdict(list), defaultdict(set)
    for conversation, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conversation)
            if depth:
                children[tuple(turns[: depth - 1])].add(tuple(turns[:depth]))
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[x] for x in children[node]) or 1
        saved[node] = sum(saved[x] for x in children[node]) + ((len(members[node]) - 1) * len(node[-1][1]) if node else 0)
    rows = []
    for node, some in members.items():
        ends = ",".join(str(c) for c in sorted(some) if len(conversations[c]) == len(node))
        rows.append((min(some), len(node), min(members[node[:-1]]) if node else -1, len(some), len(children[node]), leaves[node],
                     saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows)


@pytest.mark.parametrize("turns_a_shard, conversations_a_shard", [(50_000, 1024), (7, 8)])
def test_trie_equals_a_plain_one(spark, monkeypatch, turns_a_shard, conversations_a_shard):
    monkeypatch.setattr(trie, "TURNS", turns_a_shard)
    monkeypatch.setattr(trie, "CONVERSATIONS", conversations_a_shard)
    dice = random.Random(3)
    conversations = {c * 7: [(dice.choice("ab"), dice.choice(["x", "yy", ""])) for _ in range(dice.choice([0, 1, 3, 6]))] for c in range(60)}
    conversations[5] = [("a", "x")] * 300  # one that is longer than a shard
    conversations |= {c: [("b", "same"), ("a", "end")] for c in range(1000, 1040)}
    rows = [(c, i, role or None, text or None) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    rows += [(None, 1, "a", "belongs to none")]
    turns = spark.createDataFrame(dice.sample(rows, len(rows)), TURN).selectExpr("*", "turn AS depth", "role AS n_convs")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = sorted(tuple(-1 if x is None else x for x in row) for row in conversation_trie(turns, ids).collect())
    assert got == plain_trie(conversations)


def test_trie_of_nothing(spark):
    assert conversation_trie(spark.createDataFrame([], TURN)).collect() == []


TEXTS = [None, "", " ", "\n", "a", "plain words, and more.", "  two  spaces\n\nand lines\r\n", "línea única é 😀 ①ﬁ", "a▁b", "<s> <|endoftext|> x",
         "tab\tand\x00zero", "plain words, and more.", "word " * 3000, "Straße\nnächste Zeile", " starts and ends ", "x\u0085y z"]


def plain_groups(aligner: Aligner, text: str | None) -> list[tuple[list[int], list[int]]]:
    """Groups of ids found by walking over the bytes of all tokens of both sides."""
    if not text:
        return []
    raw = f" {text}".encode()
    sides = [(aligner.bytewise.encode(f" {text}", add_special_tokens=False).ids, aligner.a_bytes), (aligner.pieces.encode(text), aligner.b_bytes)]
    if any(b"".join(entries[i] for i in ids) != raw for ids, entries in sides):
        return []
    at, groups = [0, 0], [([], [])]
    queues = [list(ids) for ids, _ in sides]
    while any(queues):
        side = 0 if queues[0] and at[0] <= at[1] else 1
        token = queues[side].pop(0)
        groups[-1][side].append(token)
        at[side] += len(sides[side][1][token])
        if at[0] == at[1]:
            groups.append(([], []))
    return groups[:-1]


def test_alignment_equals_a_walk_over_bytes(spark):
    aligner = Aligner(vocabulary(), piece_model())
    docs = spark.createDataFrame([(i, text, "clash") for i, text in enumerate(TEXTS)], "doc_id long, text string, links string")
    aligned = align_tokens(docs, with_groups=True)
    want = [plain_groups(aligner, text) for text in TEXTS]
    counts = Counter((a[-1], b[-1]) for groups in want for a, b in groups)
    highest = defaultdict(int)
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    got = {row.doc_id: row for row in rate_links(aligned, aligner.size).collect()}
    for i, groups in enumerate(want):
        row = got[i]
        assert row.groups == ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        assert row.groups_sha256 == (hashlib.sha256(row.groups.encode()).hexdigest() if groups else "")
        assert (row.n_a, row.n_b) == (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups))
        links = [(a[-1], b[-1]) for a, b in groups]
        assert (row.n_groups, row.n_links, row.count_sum) == (len(groups), len(groups), sum(counts[x] for x in links))
        assert row.n_best == sum(counts[x] == highest[x[1]] for x in links)
    assert not got[8].n_a and got[9].n_a


def test_alignment_of_nothing(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert aligned_documents(spark, str(tmp_path)).collect() == []
    assert licensed_documents(spark, str(tmp_path)).collect() == []


NOTICES = {
    "Licensed under the GNU General Public License, version 3.": "gpl,gpl-3.0,licensed",
    "ALL RIGHTS\nRESERVED": "reserved",
    "success, according to CC-BY 4.0 terms": "cc-by,cc-by-4.0",
    "SPDX-License-Identifier: BSD-3-Clause": "bsd-3-clause",
    "the MIT licence": "mit",
    "éCC BY": "",
    "a licence to nothing": "",
    "": "",
    None: "",
}


def test_labels_of_notices(spark, tmp_path):
    rows = [(i, text) for i, text in enumerate(NOTICES)] + [(None, "all rights reserved")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {row.doc_id: row for row in licensed_documents(spark, str(tmp_path)).collect()}
    assert [got[i].labels for i in range(len(NOTICES))] == list(NOTICES.values())
    assert got[None].labels == "reserved" and got[0].score > got[1].score > got[7].score == 0


def test_base_phrases_are_found_at_every_place(spark):
    dice = random.Random(5)
    words = ["cc", "CC", "by", "all", "rights", "Reserved", "general", "public", "license", "x", "é"]
    texts = ["".join(dice.choice(words) + dice.choice([" ", "-", ".\n", "é"]) for _ in range(80)) for _ in range(60)] + ["all rights reserved " * 4000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 AS found", "2 AS words")
    small = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for row in scan_licenses(docs).collect():
        plain = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", texts[row.doc_id].translate(small))
        want = [(at, label) for at in range(len(plain)) for phrase, label in BASE.items() if plain[at: at + len(phrase.split())] == phrase.split()]
        assert row.n_words == len(plain)
        assert sorted((x.start, x.label) for x in row.found if x.kind == "base") == sorted(want)


def test_a_covered_detection_is_dropped(spark):
    docs = spark.createDataFrame([(1, "x gnu general public license version 2, gpl")], "doc_id long, text string")
    found = scan_licenses(docs).first().found
    assert [(x.start, x.stop, x.label) for x in found if x.kept] == [(1, 7, "gpl-2.0"), (7, 8, "gpl")]
    assert len(RULES) > 200
