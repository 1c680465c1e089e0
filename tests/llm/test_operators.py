"""Every corpus operator against a plain version or a round trip, on rows built here.

All texts are made up for these tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from markstar.llm import (chat, contamination, language, line_templates, near_copies, packing, quality, repeats,
                          sharding, token_files)
from markstar.llm.token_ids import Encoder, vocabulary

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, shard string, n_words string"  # the last two clash with result columns


def _texts() -> list[str | None]:
    rng = random.Random(5)
    words = ["Ala", "bo", "cé", "dun", "e,", "fir.", "the", "of", "and", "GO", "日本", "x1"]
    long = [f"{rng.choice(words)}{rng.randrange(400)}" for _ in range(6000)]
    texts: list[str | None] = [None, "", " \n\t ", "one", "one", "Two words", " ".join(long)]
    for i in range(12):
        base = [f"{rng.choice(words)}{rng.randrange(60)}" for _ in range(30 + 15 * i)]
        texts += [" ".join(base), " ".join(base).upper(), "\n".join(base[:20]) + "  " + " ".join(base[20:])]
        for edits in (1, 2, 5):
            near = list(base)
            for _ in range(edits):
                near[rng.randrange(len(near))] = "edited"
            texts.append(" ".join(near))
    return [*texts, " ".join(long[:900] + ["end"]), " ".join(long[100:])]


TEXTS = dict(enumerate(_texts()))


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(k, t, "s", "n") for k, t in TEXTS.items()], SCHEMA).repartition(3)


def _lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_near_copies(docs):
    sets, group = {}, {k: k for k in TEXTS}
    for k, text in TEXTS.items():
        words = WORD.findall(_lower(text))
        sets[k] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    for _ in TEXTS:  # plain label spreading over all pairs
        for a in TEXTS:
            for b in TEXTS:
                if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies.link_near_copies(docs).collect()}
    assert got == {k: (len(sets[k]), group[k]) for k in TEXTS}
    assert len(set(group.values())) < len(TEXTS) - 12


def _similar(a: str, b: str) -> bool:
    a, b = ({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} for w in (a.lower().split(), b.lower().split()))
    return 100 * len(a & b) >= 80 * len(a | b)


def _family(members: int, words: int, edits: int) -> dict[int, str]:
    """Texts that share most blocks of words but for ``edits`` words each."""
    rng = random.Random(8)
    base, family = [f"w{rng.randrange(5000)}" for _ in range(words)], {}
    for k in range(members):
        text = list(base)
        for _ in range(1 + rng.randrange(edits)):
            text[rng.randrange(words)] = f"e{rng.randrange(10 ** 6)}"
        family[k] = " ".join(text)
    return family


def test_all_links_of_a_family_cut_into_small_chunks(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "CHUNK", 2000)  # about 15 sketches
    family = _family(70, 240, 14)
    family |= {100 + k: family[k] for k in (3, 3 + 30)} | {200: family[5].upper()}
    rows = near_copies.similar_pairs(spark.createDataFrame(list(family.items()), "doc_id long, text string")).collect()
    equal = {(r.doc_id, r.other_id) for r in rows if r.equal}
    assert equal == {(103, 3), (133, 33), (200, 5)}
    pairs = [(r.doc_id, r.other_id) for r in rows if not r.equal]
    expected = {(a, b) for a in range(70) for b in range(a + 1, 70) if _similar(family[a], family[b])}
    assert len(pairs) == len(set(pairs)) and set(pairs) == expected
    assert 0 < len(expected) < 70 * 69 / 2


def test_groups_of_a_family_cut_into_small_chunks(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "CHUNK", 2000)
    family, group = _family(60, 200, 24), {k: k for k in range(60)}
    for _ in family:
        for a in family:
            for b in family:
                if a < b and group[a] != group[b] and _similar(family[a], family[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = near_copies.link_near_copies(spark.createDataFrame(list(family.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == group
    assert 1 < len(set(group.values())) < 60


def test_near_copies_of_documents_that_share_a_key(spark):
    a, b, c = (" ".join(f"{x}{i}" for i in range(40)) for x in "abc")
    rows = [(1, a), (2, b), (5, a), (5, b), (6, c), (7, c + " end"), (8, c), (8, "alone"), (9, "alone"), (None, a), (3, None), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id, r.component_id) for r in near_copies.link_near_copies(docs).collect() if r.doc_id is not None)
    assert got == [(1, 1), (2, 1), (3, 3), (3, 3), (5, 1), (5, 1), (6, 6), (7, 6), (8, 6), (8, 6), (9, 6)]
    kept = near_copies.keep_one_of_each_group(spark, docs, "").collect()
    assert sorted(r.doc_id for r in kept if r.doc_id is not None) == [1, 3, 3, 6]


def test_distance_of_folded_sketches_is_at_most_the_difference():
    texts = [" ".join(f"x{i}" for i in range(n, m)) for n, m in ((0, 500), (20, 520), (0, 3000), (300, 3300))]
    sets = near_copies.Sets(pa.array(texts))
    column = near_copies.sketches(sets)
    assert [len(x) * 8 for x in column] == [1024, 1024, 8192, 8192]
    own = [set(sets.values[a: a + n].tolist()) for a, n in zip(sets.first, sets.size)]
    rows = near_copies.folded(column, 128)
    for i in range(4):
        for j in range(4):
            assert np.bitwise_count(rows[i] ^ rows[j]).sum() <= len(own[i] ^ own[j])


def test_repeats(docs):
    words, first = {k: WORD.findall(t or "") for k, t in TEXTS.items()}, {}
    for k, w in words.items():
        for i in range(len(w) - 12):
            first.setdefault(tuple(w[i:i + 13]), k)
    for row in repeats.remove_repeats(docs).collect():
        w = words[row.doc_id]
        cut = {j for i in range(len(w) - 12) if first[tuple(w[i:i + 13])] < row.doc_id for j in range(i, i + 13)}
        assert (row.n_words, row.n_removed) == (len(w), len(cut))
        assert row.text == " ".join(x for i, x in enumerate(w) if i not in cut)


def test_shards(docs):
    rows, shards, where = sharding.shard_documents(docs, 4).collect(), defaultdict(list), defaultdict(set)
    for row in rows:
        assert row.size == len((TEXTS[row.doc_id] or "").encode()) + 1
        shards[row.shard].append(row.slot)
        where[TEXTS[row.doc_id] or ""].add(row.shard)
    assert len(rows) == len(TEXTS) and all(sorted(x) == list(range(len(x))) for x in shards.values())
    assert all(len(x) == 1 for x in where.values())


def test_packing(docs):
    encode, sequences, found = Encoder(vocabulary()), defaultdict(list), defaultdict(list)
    for row in packing.pack_documents(docs, sequence=64).collect():
        sequences[row.sequence_id].append((row.offset, row.length))
        found[row.doc_id].append((row.start, row.ids))
    for k, text in TEXTS.items():
        ids = np.frombuffer(encode.whole(text or ""), "<u4").tolist() + [packing.END]
        assert [x for _, piece in sorted(found[k]) for x in piece] == ids
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 64
    total = sum(length for pieces in sequences.values() for _, length in pieces)
    assert total > 0.95 * 64 * len(sequences)


def test_pieces_of_one_length_are_ranked_in_parts_that_grow_with_them(spark, monkeypatch):
    monkeypatch.setattr(packing, "RANKED", 7)
    rows = packing.pack_documents(spark.range(300).selectExpr("id AS doc_id", "'same text' AS text"), sequence=16).collect()
    length = rows[0].length
    places = sorted((r.sequence_id, r.offset) for r in rows)
    fits = 16 // length
    assert places == [(k // fits, k % fits * length) for k in range(300)]


def test_token_files(spark, docs, scratch_dir):
    token_files.write_tokens(docs, f"{scratch_dir}/tokens")
    encode, start = Encoder(vocabulary()), 0
    rows = {r.doc_id: r for r in token_files.read_tokens(spark, f"{scratch_dir}/tokens").collect()}
    for k, text in TEXTS.items():
        ids = np.frombuffer(encode.whole(text or ""), "<u4").tolist() + [token_files.END]
        assert (rows[k].start, rows[k].ids) == (start, ids)
        start += len(ids)


def test_token_files_of_documents_without_a_key(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(token_files, "FILE_BYTES", 200)  # several files, also within one key
    rows = [(None, f"text {k}") for k in range(60)] + [(-(1 << 63), "least"), (0, "zero"), (0, "again"), (7, None)]
    token_files.write_tokens(spark.createDataFrame(rows, "doc_id long, text string"), f"{scratch_dir}/tokens")
    found = sorted(token_files.read_tokens(spark, f"{scratch_dir}/tokens").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == [None] * 60 + [-(1 << 63), 0, 0, 7]
    assert all(a.start + a.n_tokens == b.start for a, b in zip(found, found[1:])) and found[0].start == 0
    encode = Encoder(vocabulary())
    assert sorted(tuple(r.ids) for r in found) == sorted(
        (*np.frombuffer(encode.whole(text or ""), "<u4").tolist(), token_files.END) for _, text in rows)


def test_block_codes_of_every_length():
    ids = np.random.default_rng(1).integers(0, 200_000, 300_001).astype(np.uint32)
    keys, counts, back, keyless = token_files.decode_block(
        token_files.encode_block(np.array([3, 9]), np.array([1, 300_000]), ids))
    assert keys.tolist() == [3, 9] and counts.tolist() == [1, 300_000] and (back == ids).all()


def test_language(spark):
    rng, words = random.Random(1), {"aa": "the of and house green".split(), "bb": "der und nicht schön haus".split()}
    rows = [(i, " ".join(rng.choices(words[lang], k=12)), lang) for i in range(60) for lang in words]
    table = spark.createDataFrame(rows + [(99, None, "aa"), (98, "text", None)], "doc_id long, text string, lang string")
    langs, weights = language.fit(table.filter("doc_id % 3 <> 1"))
    held = language.predict(table.filter("doc_id % 3 = 1 AND text IS NOT NULL"), langs, weights).collect()
    assert all(r.lang == r.lang_pred and 0.5 < r.score <= 1 for r in held)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !")], "doc_id long, text string")
    assert {(r.lang_pred, r.score) for r in language.predict(odd, langs, weights).collect()} == {("und", 0.0)}


@pytest.mark.parametrize("place_bits", [31, 61])  # with 3 bits of hash, most windows collide
def test_quality_counts(docs, monkeypatch, place_bits):
    monkeypatch.setattr(quality, "PLACE_BITS", place_bits)
    for row in quality.judge(docs).collect():
        text = TEXTS[row.doc_id] or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        repeated = {j for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))


def test_quality_verdict(spark):
    clean = "The house of the teacher stands on a hill and all of us see it from the road that leads to the old town by the sea."
    texts = [clean, clean.upper(), " ### ".join(clean.split()), "too short", "again and again " * 20, None]
    rows = quality.judge(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [r.kept for r in sorted(rows)] == [True, False, False, False, False, False]


@pytest.mark.parametrize("block_bytes", [1 << 20, 300])
def test_contamination(spark, docs, block_bytes):
    words = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    items = {"b": " ".join(WORD.findall(TEXTS[6])[50:75]), "a": TEXTS[7][:120], "short": "two WORDS!", "none": "?!", "null": None}
    windows = defaultdict(set)
    for item, text in items.items():
        found = words.findall(_lower(text))
        for i in range(max(1, len(found) - 9) if found else 0):
            windows[tuple(found[i:i + 10])].add(item)
    table = spark.createDataFrame([*items.items(), *items.items()], "item_id string, text string")
    for row in contamination.find_items(docs, table, block_bytes=block_bytes).collect():
        found, hit, names = words.findall(_lower(TEXTS[row.doc_id])), set(), set()
        for n in {len(x) for x in windows}:
            for i in range(len(found) - n + 1):
                if tuple(found[i:i + n]) in windows:
                    hit.update(range(i, i + n))
                    names |= windows[tuple(found[i:i + n])]
        assert (row.n_words, row.n_hit, row["items"]) == (len(found), len(hit), sorted(names))


def test_contamination_keeps_rows_with_equal_keys_apart(spark):
    items = [(str(k), " ".join(f"w{k}x{i}" for i in range(12))) for k in range(8)]
    rows = [(None, items[0][1]), (None, items[1][1]), (3, items[2][1]), (3, "clean"), (3, "clean")]
    found = contamination.find_items(spark.createDataFrame(rows, "doc_id long, text string"),
                                     spark.createDataFrame(items, "item_id string, text string"), block_bytes=100)
    assert sorted((r.doc_id or 0, r.n_hit, r["items"]) for r in found.collect()) == [
        (0, 12, ["0"]), (0, 12, ["1"]), (3, 0, []), (3, 0, []), (3, 12, ["2"])]


def test_boilerplate_lines(spark):
    texts = {k: f"Own line number {hashlib.md5(str(k).encode()).hexdigest()} here\nPage {k} of the yearly report\nEnd." for k in range(12)}
    table = spark.createDataFrame([*texts.items(), (50, None), (51, ""), (None, "Page 3 of the yearly report")], "doc_id long, text string")
    own = re.compile(r"^Page .*\n", re.M)
    got = {r.doc_id: r.text for r in line_templates.drop_boilerplate(table, documents=13).collect()}
    assert got[50] is None and got[51] == "" and got[None] == "Page 3 of the yearly report"
    # The row without a key comes first and keeps its line; only 12 documents have the "own" lines.
    assert all(got[k] == own.sub("", texts[k]) for k in range(12))
    few = {r.doc_id: r.text for r in line_templates.drop_boilerplate(table, documents=14).collect()}
    assert all(few[k] == texts[k] for k in range(12))


def _without_boilerplate(spark, texts: list[str]) -> list[str]:
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.text for r in sorted(line_templates.drop_boilerplate(table).collect())]


def test_boilerplate_needs_fewer_documents_the_longer_it_is(spark):
    passage = "This long passage stands word for word in only two of the documents"
    texts = [f"Text {chr(65 + k)}\n---\nRights reserved.\n{passage if k < 2 else 'Short line'}" for k in range(20)]
    got = _without_boilerplate(spark, texts)
    assert got[:3] == [texts[0], "Text B\n---", "Text C\n---\nShort line"]
    assert _without_boilerplate(spark, texts[:19])[1] == "Text B\n---\nRights reserved."


def test_rows_of_values_are_no_boilerplate(spark):
    texts = [f"{k} {k + 1} {k + 2} {k + 3}\n| {k} | {k + 5} | {k + 6} |\nNet income {k} {k + 9}\nPage {k} of 99" for k in range(30)]
    assert _without_boilerplate(spark, texts) == [texts[0], *[x.rsplit("\n", 1)[0] for x in texts[1:]]]


def test_boilerplate_with_words_as_fields(spark):
    names, parts = ["Anna", "Omar", "Li", "Eva", "Tom", "Ida"], ["News", "Sport", "Art"]
    texts = [f"Posted by {names[k % 6]} in {parts[k // 6]}\nHow to {names[k % 6]} {'a the my'.split()[k % 3]} {parts[k // 6]}"
             for k in range(18)]
    assert _without_boilerplate(spark, texts) == [texts[0], *[x.split("\n")[1] for x in texts[1:]]]


def test_perspectives(spark):
    turns = [(1, 0, "system", "Scene"), (1, 1, "ann", "Hi"), (1, 2, "bob", None), (1, 3, "ann", "Bye"), (1, 3, "ann", "Bye"), (2, None, None, "?")]
    rows = {r.speaker: r for r in chat.perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    assert set(rows) == {"ann", "bob"}
    assert rows["bob"].text == "<|system|>\nScene<|end|>\n<|user|>ann\nHi<|end|>\n<|assistant|>\n<|end|>\n<|user|>ann\nBye<|end|>\n"
    assert [rows["ann"].text[m["from"]:m["to"]] for m in rows["ann"].mask] == ["Hi<|end|>\n", "Bye<|end|>\n"]


def test_perspectives_of_turns_without_numbers(spark):
    # Made-up chat turns, all without conversation and number.
    turns = [(None, None, "ann" if k % 2 else "bob", f"{k:04}") for k in range(1500)]
    table = spark.createDataFrame(turns + turns[:9], "conv_id long, turn long, role string, text string").repartition(3)
    rows = sorted(chat.perspectives(table).filter("speaker = 'ann'").collect(), key=lambda r: r.piece)
    assert [(r.piece, r.n_turns) for r in rows] == [(0, 512), (1, 512), (2, 476)]
    assert re.findall(r"\d{4}", "".join(r.text for r in rows)) == [t[3] for t in sorted(turns, key=lambda t: t[2:])]


def test_empty_tables(spark, scratch_dir):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    langs, weights = language.fit(none)
    token_files.write_tokens(none, f"{scratch_dir}/none")
    results = [near_copies.link_near_copies(none), repeats.remove_repeats(none), sharding.shard_documents(none),
               packing.pack_documents(none), language.predict(none, langs, weights), quality.judge(none),
               contamination.find_items(none, none.withColumnRenamed("doc_id", "item_id")),
               line_templates.drop_boilerplate(none), token_files.read_tokens(spark, f"{scratch_dir}/none"),
               chat.perspectives(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))]
    assert all(df.isEmpty() for df in results)
