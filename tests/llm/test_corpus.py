"""The corpus operations against brute force on small tables made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tarmac.llm import (
    batches, components, decontaminate, language, licences, lines, packing, quality, repeats, search, simhash, toxicity,
)

WORDS = "river stone light under green table morning paper window silver garden letter music winter corner summer".split()
ODD = [(900, None), (901, ""), (902, " \n\t"), (903, "é 日本 🎉"), (904, "a"), (905, "word " * 30_000), (906, "same text here"), (907, "same text here")]


def prose(seed: int, n: int = 60) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) for _ in range(n))


def table(spark, rows):
    """Documents with further columns whose names the operations use themselves."""
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    return docs.select("*", *(F.lit(None).cast("string").alias(c) for c in ("key", "score", "line", "root", "_group", "n")))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, prose(i)) for i in range(30)] + [(40 + i, prose(i)) for i in range(5)]
    rows += [(60, prose(1) + "\n" + prose(50)), (61, prose(50, 59) + " changed\n" + prose(51)), (62, "x" * 49), (63, "x" * 120)]
    return table(spark, rows + ODD).repartition(3)


def texts(docs):
    return {r.doc_id: r.text for r in docs.select("doc_id", "text").collect()}


def test_fingerprints_link_as_by_brute_force(docs):
    def fingerprint(text):
        words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    expected = {k: fingerprint(t) for k, t in texts(docs).items()}
    root = {k: k for k in expected}
    for _ in root:
        root = {k: min(root[o] for o in root if (expected[k] ^ expected[o]).bit_count() <= 2) for k in root}
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs, "doc_id", "text").collect()}
    assert got == {k: (f"{expected[k]:016x}", root[k]) for k in expected}


def test_one_document_of_each_group_stays(spark):
    one, other, third = prose(1), prose(2), prose(3)
    rows = [(1, one), (2, one), (2, other), (3, other), (3, third), (3, third), (5, one), (None, one), (None, one), (6, None), (7, "")]
    got = simhash.drop_near_duplicates(table(spark, rows), "doc_id", "text")
    assert got.columns == table(spark, rows).columns
    assert sorted(map(str, ((r.doc_id, r.text) for r in got.collect()))) == sorted(map(str, [
        (1, one), (2, other), (3, third), (None, one), (None, one), (6, None)]))


@pytest.mark.parametrize("pairwise", [2, 8, 1000])
def test_links_connect_crowded_groups(spark, monkeypatch, pairwise):
    monkeypatch.setattr(simhash, "PAIRWISE", pairwise)
    draw = random.Random(3)
    base = draw.getrandbits(62)
    prints = {base ^ sum(1 << b for b in draw.sample(range(20), draw.randrange(5))) for _ in range(200)} | {draw.getrandbits(62) for _ in range(50)}
    found = components.connected_components(simhash.links(spark.createDataFrame([(p,) for p in prints], "print long"))).collect()
    root = {p: p for p in prints}
    while True:
        after = {p: min(root[o] for o in prints if (p ^ o).bit_count() <= 2) for p in prints}
        if after == root:
            break
        root = after
    assert {r.node: r.root for r in found} == {p: r for p, r in root.items() if any(o != p and (p ^ o).bit_count() <= 2 for o in prints)}


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(200, 200)]
    found = {r.node: r.root for r in components.connected_components(spark.createDataFrame(links, "src long, dst long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}


@pytest.mark.parametrize("most", [2, 1000])
def test_repeats_are_removed_as_by_brute_force(docs, monkeypatch, most):
    monkeypatch.setattr(repeats, "MOST_RUNS", most)
    seen, expected = set(), {}
    for key, text in sorted(texts(docs).items()):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        found = [raw[i : i + 50] for i in range(len(raw) - 49)]
        for i, string in enumerate(found):
            if string in seen:
                gone[i : i + 50] = b"\1" * 50
        seen.update(found)
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        expected[key] = len(raw), sum(gone), bytes(gone).replace(b"\0", b" ").split().__len__(), hashlib.sha256(kept).hexdigest()
    got = repeats.drop_repeats(docs, "doc_id", "text").collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got} == expected


def test_suffixes_are_sorted_within_their_groups():
    draw = np.random.default_rng(1)
    text = draw.integers(97, 99, 3000).astype(np.uint8)
    text[1000:1500] = text[:500]
    starts = draw.permutation(2900)
    groups = np.sort(draw.integers(0, 300, 2900) ** 2 // 300)
    order = repeats.sort_suffixes(text, repeats.Hashes(text), starts, groups, 20)
    assert order.tolist() == sorted(range(2900), key=lambda i: (groups[i], text[starts[i] : starts[i] + 20].tobytes(), i))


def test_texts_without_long_repeats_stay_whole(spark):
    phrase = "a phrase that is thirty long.."
    rows = [(i, prose(200 + i, 20) + phrase + prose(300 + i, 20)) for i in range(12)]
    got = repeats.drop_repeats(table(spark, rows), "doc_id", "text").collect()
    assert {r.doc_id: (r.n_removed, r.n_spans) for r in got} == {i: (0, 0) for i in range(12)}


@pytest.mark.parametrize("parts", [1, 3])
def test_repeats_do_not_depend_on_the_number_of_parts(spark, monkeypatch, parts):
    monkeypatch.setattr(repeats, "PARTS", parts)
    shared = [prose(600 + i, 30) for i in range(8)]
    rows = [(i, f"{i}{shared[i % 8]}{i}") for i in range(16)]
    got = {r.doc_id: r.n_removed for r in repeats.drop_repeats(table(spark, rows), "doc_id", "text").collect()}
    assert got == {i: len(shared[i % 8].encode()) if i >= 8 else 0 for i in range(16)}


def test_equal_and_edited_lines_go(spark):
    long = "a line that is long enough to be edited"
    rows = [
        (1, f"{long}\nshort\n\n{long}"), (2, f"short\nshart\n{long[:-1]}"), (3, f"{long[:5]}X{long[6:]}\nnew"), (4, f"{long}!!\n\n"),
        (5, f"Y{long}"), (6, None), (None, "short"), (7, ""),
    ]
    got = {r.doc_id: (r.text, r.gone) for r in lines.drop_repeated_lines(table(spark, rows), "doc_id", "text", "gone").collect()}
    assert got == {
        1: (f"{long}\nshort\n", 1), 2: ("shart", 2), 3: ("new", 1), 4: (f"{long}!!\n\n", 0), 5: ("", 1), 6: (None, 0), None: ("short", 0), 7: ("", 0),
    }


def test_reworded_lines_go(spark):
    first = prose(80, 60).split()
    edits = [
        first[:20] + ["other"] + first[21:], first[:9] + ["some", "new"] + first[10:40] + first[41:], first[:30] + prose(81, 6).split() + first[30:],
        first[1:], first[:55],
    ]
    rows = [(1, " ".join(first)), *((i, " ".join(words)) for i, words in enumerate(edits, 2)), (8, " ".join(first[:30])), (9, prose(82))]
    got = lines.drop_repeated_lines(table(spark, rows), "doc_id", "text", "gone").collect()
    assert {r.doc_id: r.gone for r in got} == {1: 0, 2: 1, 3: 1, 4: 1, 5: 1, 6: 1, 8: 0, 9: 0}


@pytest.mark.parametrize("sentences, pairwise", [(12, 16), (12, 2), (300, 16)])
@pytest.mark.parametrize("edits", [1, 2, 3])
def test_lines_of_common_sentences_with_scattered_edits_go(spark, monkeypatch, sentences, pairwise, edits):
    monkeypatch.setattr(lines, "PAIRWISE", pairwise)
    draw = random.Random(edits)
    pool = [prose(500 + i, 9) for i in range(sentences)]
    first = list(dict.fromkeys(" ".join(draw.choice(pool) for _ in range(4)) for _ in range(150)))
    copies = []
    for line in first:
        words = line.split()
        for place in draw.sample(range(len(words)), edits):
            words[place] = draw.choice(["", "odd", words[place] + " odd"])
        copies.append(" ".join(w for w in words if w))
    docs = table(spark, [(1, "\n".join(first)), *((2 + i, copy) for i, copy in enumerate(copies))])
    got = {r.doc_id: r.gone for r in lines.drop_repeated_lines(docs, "doc_id", "text", "gone").collect()}
    assert sum(got[2 + i] for i in range(len(copies))) >= 0.95 * len(copies)


def test_edited_lines_are_found_among_many_that_begin_alike(spark):
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(12 + 4 * 40)]
    first = [words[:12] + words[12 + 4 * i : 16 + 4 * i] for i in range(40)]
    copies = [[*line[:13], line[13] + "0", line[14], line[15] + "0"] for line in first[20:]]
    rows = [(1, "\n".join(" ".join(line) for line in first)), *((2 + i, " ".join(line)) for i, line in enumerate(copies))]
    got = lines.drop_repeated_lines(table(spark, rows), "doc_id", "text", "gone").collect()
    assert {r.doc_id: r.gone for r in got} == {1: 0} | {2 + i: 1 for i in range(len(copies))}


def test_lines_that_lose_one_of_sixteen_words_are_found(spark):
    first = [prose(700 + i, 16).split() for i in range(40)]
    copies = [[line[0], *line[2:14], "other", line[15]] for line in first]
    rows = [(1, "\n".join(" ".join(line) for line in first)), *((2 + i, " ".join(line)) for i, line in enumerate(copies))]
    got = lines.drop_repeated_lines(table(spark, rows), "doc_id", "text", "gone").collect()
    assert {r.doc_id: r.gone for r in got} == {1: 0} | {2 + i: 1 for i in range(len(copies))}


def test_a_copy_is_found_where_each_variant_of_a_half_is_crowded(spark, monkeypatch):
    monkeypatch.setattr(lines, "PAIRWISE", 2)
    half, rest = prose(800, 18).split(), prose(801, 18).split()
    begins = [[*half[:i], f"other{i}", *half[i + 1 :]] for i in range(18)]
    # other lines share each variant of the half with the first line, and come before it
    others = [[*begin, *prose(810 + 3 * i + j, 18).split()] for i, begin in enumerate(begins) for j in range(3)]
    copies = [[*begin, *rest[:4], f"some{i}", *rest[5:13], f"new{i}", *rest[14:]] for i, begin in enumerate(begins)]
    rows = [*enumerate([" ".join(line) for line in [*others, half + rest, *copies]])]
    got = {r.doc_id: r.gone for r in lines.drop_repeated_lines(table(spark, rows), "doc_id", "text", "gone").collect()}
    assert [got[i] for i in range(len(others), len(rows))] == [0] + [1] * len(copies)


def test_a_copy_of_many_edits_is_found_where_other_lines_crowd_its_half(spark, monkeypatch):
    monkeypatch.setattr(lines, "PAIRWISE", 2)
    half, one, other = (prose(900 + i, 18).split() for i in range(3))
    crowd = [half + one, *([*half, *one[:i], f"some{i}", *one[i + 1 :]] for i in (4, 9, 14))]
    copy = [word + "0" * (i in (0, 3, 8, 12, 16)) for i, word in enumerate(other)]
    rows = [*enumerate(" ".join(line) for line in [*crowd, half + other, half + copy])]
    got = {r.doc_id: r.gone for r in lines.drop_repeated_lines(table(spark, rows), "doc_id", "text", "gone").collect()}
    assert got == {0: 0, 1: 1, 2: 1, 3: 1, 4: 0, 5: 1}


def test_the_edit_bound_is_exact():
    def distance(one, other):
        row = [*range(len(other) + 1)]
        for i, a in enumerate(one, 1):
            last, row[0] = row[0], i
            for j, b in enumerate(other, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (a != b))
        return row[-1]

    draw = random.Random(7)
    for size in [*range(40), 70, 150, 300] * 3:
        one = "".join(draw.choices("abcé", k=size))
        other = "".join(draw.choice(["", c, c, c, c, "x" + c]) for c in one)
        exact = distance(one, other)
        assert lines._within(one, other, exact) and not (exact and lines._within(one, other, exact - 1))


def test_few_unshared_keys_pass_as_shared_ones_in_a_large_corpus(spark):
    n = 1_500_000
    marks = lines._marks(spark.range(n).select(F.xxhash64("id").alias("part")), "part", "test-parts")
    inside, outside = (
        np.array([r.part for r in spark.range(first, first + 20_000).select(F.xxhash64("id").alias("part")).collect()]) for first in (0, n))
    assert lines._marked(marks, inside).all()
    assert lines._marked(marks, outside).mean() < 0.005
    # keys that differ only in their upper half
    assert lines._marked(marks, inside ^ (outside >> 32 << 32)).mean() < 0.1


def test_clashing_columns_do_not_disturb_lines(spark):
    rows = spark.createDataFrame([(1, "same line", 5), (2, "same line\nother", 6)], "doc_id long, text string, n int")
    rows = rows.select("*", *(F.lit(c).alias(c) for c in ("_key", "_gone", "_new", "gone", "new", "doc", "key", "line")))
    got = lines.drop_repeated_lines(rows, "doc_id", "text").collect()
    assert {(r.doc_id, r.text, r.n, r._new, r.gone, r.doc) for r in got} == {(1, "same line", 5, "_new", "gone", "doc"), (2, "other", 6, "_new", "gone", "doc")}


def test_edited_benchmark_copies_are_found(spark):
    item = prose(70, 40)
    words = item.split()
    edited = " ".join(w if i % 9 else "other" for i, w in enumerate(words) if i % 13)
    rows = [(1, prose(71, 300) + " " + item.upper() + ". " + prose(72)), (2, prose(73) + " " + edited), (3, prose(74, 400)), *ODD]
    items = table(spark, [(5, item), (6, None), (7, ""), (8, "two words")]).withColumnRenamed("doc_id", "item_id")
    got = {(r.doc_id, r.item_id): r.score for r in decontaminate.contaminated(table(spark, rows), "doc_id", "text", items, "item_id", "text").collect()}
    assert set(got) == {(1, 5), (2, 5)} and got[1, 5] == 1 and 0.5 <= got[2, 5] < 1


def test_long_benchmark_items_end(spark):
    item = " ".join(f"{word}{i}" for i, word in enumerate(prose(90, 300).split())) + " " + "x" * 140_000
    rows = [(1, "y " * 600_000 + item), (2, prose(91))]
    items = spark.createDataFrame([(5, item)], "item_id long, text string")
    got = decontaminate.contaminated(table(spark, rows), "doc_id", "text", items, "item_id", "text").collect()
    assert [(r.doc_id, r.item_id, r.score) for r in got] == [(1, 5, 1)]


def test_nearest_vectors_as_by_brute_force(spark):
    draw = np.random.default_rng(5)
    rows = [(i, draw.normal(size=20).tolist()) for i in range(300)] + [(300 + i, [0.5] * 20) for i in range(30)]
    odd = [(400, None), (401, [None] * 20), (402, [float("nan")] * 20), (500, [1.0, 2.0])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, v array<double>").repartition(4)
    got = search.top_k(vectors, vectors.where("vec_id % 100 = 0"), "vec_id", "v", k=10, block=2, first_look=50).collect()
    whole = {i: [int(np.floor(1024 * x)) for x in v] + [0] * (20 - len(v)) for i, v in rows + odd[-1:]}
    expected = set()
    for query in (0, 100, 200, 300, 500):
        scores = sorted((-sum(a * b for a, b in zip(whole[query], v)), i) for i, v in whole.items() if i != query)[:10]
        expected |= {(query, rank, i, -score) for rank, (score, i) in enumerate(scores, 1)}
    assert {tuple(r) for r in got} == expected


@pytest.mark.parametrize("size", [1, 90_000])
def test_nearest_vectors_with_odd_and_large_ones(spark, size):
    draw = np.random.default_rng(6)
    rows = [(i % 150, (size * draw.uniform(-1, 1, 12)).tolist()) for i in range(200)]  # 50 ids come twice
    odd = [(500, []), (501, [size * 1.0] * 11 + [None]), (502, [float("inf")] * 12), (503, None), (504, [size * 0.5] * 5), (None, [1.0] * 12)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, v array<double>").repartition(3)
    queries = spark.createDataFrame(rows[60:70] + odd, "vec_id long, v array<double>")
    got = search.top_k(vectors, queries, "vec_id", "v", k=5, first_look=40).collect()
    usable = [(i, [int(np.floor(1024 * x)) for x in v] + [0] * (12 - len(v))) for i, v in [*rows, odd[0], odd[4]]]
    expected = []
    for query, held in [*usable[60:70], *usable[-2:]]:
        scores = sorted((-sum(a * b for a, b in zip(held, v)), i) for i, v in usable if i != query)[:5]
        expected += [(query, rank, i, -score) for rank, (score, i) in enumerate(scores, 1)]
    assert sorted(tuple(r) for r in got) == sorted(expected)


def test_only_vectors_near_enough_are_ranked(monkeypatch):
    draw = np.random.default_rng(7)
    held = draw.normal(size=(3000, 64))
    ids, whole = np.arange(3000), np.floor(1024 * held).astype(np.int64)
    scores = np.where(ids[:20, None] == ids, -np.inf, whole[:20] @ whole.T)
    ranked, best = [], search._best
    monkeypatch.setattr(search, "_best", lambda query, *rest: ranked.append(len(query)) or best(query, *rest))
    batch = pa.RecordBatch.from_pydict({"id": ids, "vector": pa.array(held.tolist())})
    found = next(search._search(iter([batch]), ids[:20], whole[:20], np.sort(scores)[:, -10], 10))
    assert found.num_rows == 200 and sum(ranked) <= 3 * 200


@pytest.mark.parametrize("group, excess", [(10_000, 1.005), (500, 1.02)])
def test_packing_is_complete_and_tight(spark, group, excess):
    draw = random.Random(1)
    pieces = spark.createDataFrame([(i, 0, 0, draw.randrange(1, 100), i) for i in range(3000)],
                                   "doc_id long, piece int, start long, length long, ids_crc32 long")
    packed = packing.pack(pieces, "doc_id", length=100, group=group).toPandas().sort_values(["sequence_id", "offset"])
    assert sorted(packed.doc_id) == list(range(3000))
    fill = packed.groupby("sequence_id").length.sum()
    assert fill.max() <= 100
    assert ((packed.offset + packed.length).groupby(packed.sequence_id).shift(fill_value=0) == packed.offset).all()
    assert len(fill) <= excess * packing.least_sequences(np.bincount(packed.length, minlength=101))


def test_tokens_equal_the_tokenizer_library(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    docs = docs.union(table(docs.sparkSession, [(910, "a <|endoftext|> b"), (911, "<|endoftext|>\n <|endoftext")]))
    expected = {}
    for key, text in texts(docs).items():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        first = (len(ids) - 1) % 2048 + 1
        cuts = [0, *range(first, len(ids) + 1, 2048)]
        for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
            expected[key, piece] = a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes())
    got = packing.tokenized_pieces(docs, "doc_id", "text", path).collect()
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in got} == expected


@pytest.mark.parametrize("blank", [" ", " \n"])
def test_a_million_blanks_are_tokenized(spark, blank):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    text = "before" + blank * (1_000_000 // len(blank)) + "after"
    got = packing.tokenized_pieces(table(spark, [(1, text), (2, "after")]), "doc_id", "text", path).groupBy("doc_id").agg(F.sum("length"))
    assert dict(map(tuple, got.collect())) == {1: len(Tokenizer.from_file(path).encode(text).ids) + 1, 2: 2}


def test_licences_are_found_in_lines_and_paragraphs(spark):
    whole = dict(licences.TEMPLATES[::-1])["ISC"]
    rows = [(1, f"{prose(1)}\nreleased under the MIT license\n"), (2, f"{prose(2)}\n\n{whole}\n\n{prose(3)}"), (3, "under the table"), *ODD]
    got = {(r.doc_id, r.licence): r.score for r in licences.find_licences(table(spark, rows), "doc_id", "text").collect()}
    assert got == {(1, "MIT"): 1, (2, "ISC"): 1}


def test_each_licence_is_told_from_similar_ones(spark):
    rows = [(i, " ".join(wording.split())) for i, (_, wording) in enumerate(licences.TEMPLATES)]
    got = {(r.doc_id, r.licence) for r in licences.find_licences(table(spark, rows), "doc_id", "text").collect()}
    assert got == {(i, name) for i, (name, _) in enumerate(licences.TEMPLATES)}
    assert {"BSD-3-Clause", "GPL-2.0", "LGPL-2.1", "AGPL-3.0", "MPL-2.0", "CC0-1.0", "All rights reserved"} <= {name for _, name in got}


def test_classifiers_learn_and_take_odd_texts(spark):
    rows = [(i, prose(i) if i % 2 else prose(i).upper().replace(" ", "!! ") + " dreadful", i % 2) for i in range(300)]
    known = spark.createDataFrame(rows, "doc_id long, text string, good int").withColumn("lang", F.when(F.col("good") == 1, "aa").otherwise("bb"))
    new = table(spark, [(1001, prose(1001)), (1000, prose(1000).upper().replace(" ", "!! ") + " dreadful"), *ODD])
    good = quality.score_quality(new, quality.fit(known, "text", known, "good", "doc_id"), "text", ["doc_id"])
    bad = toxicity.score_toxicity(new, toxicity.fit(known, "text", known.withColumn("bad", 1 - F.col("good")), "bad", "doc_id"), "text", ["doc_id"])
    for scored, high, low in ((good, 1001, 1000), (bad, 1000, 1001)):
        scores = {r.doc_id: r.score for r in scored.collect()}
        assert len(scores) == 10 and all(0 <= s <= 1 for s in scores.values())
        assert scores[high] > 0.5 > scores[low]
    model = language.fit(known, "text", "lang", "doc_id")
    langs = {r.doc_id: (r.lang_pred, r.score) for r in language.identify(new, model, "text", ["doc_id"]).collect()}
    assert langs[900] == langs[901] == langs[902] == ("und", 0) and langs[904][0] in ("aa", "bb")


def test_learning_texts_are_not_shuffled_before_they_are_chosen(spark):
    docs = table(spark, [(i, prose(i)) for i in range(400)] + [(7, "again"), (8, None), (None, "no key")])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(0, 500)] + [(3, 1), (5, None), (None, 1)], "doc_id long, good int")
    chosen, sizes = batches.labelled_texts(docs, "text", labels, "good", "doc_id", 1000)
    rows = chosen.collect()
    assert sizes == {0: 374, 1: 126} and len(rows) == len({r.key for r in rows}) == 400
    assert {r.label for r in rows if r.key % 4 == 0 or r.key == 3} == {1}
    some, _ = batches.labelled_texts(docs, "text", labels, "good", "doc_id", 50)
    found = Counter(r.label for r in some.collect())
    assert 20 < found[0] < 80 and 20 < found[1] < 80


def test_quality_is_learned_from_very_long_texts(spark):
    rows = [(i, (prose(i) if i % 2 else prose(i).upper()) + " " + ("stone " if i % 2 else "STONE!! ") * 4000, i % 2) for i in range(60)]
    known = spark.createDataFrame(rows, "doc_id long, text string, good int")
    scored = quality.score_quality(known, quality.fit(known, "text", known, "good", "doc_id"), "text", ["doc_id", "good"])
    assert all((r.score > 0.5) == bool(r.good) for r in scored.collect())


def test_empty_tables(spark):
    none = table(spark, []).withColumn("good", F.lit(1)).withColumn("lang", F.lit("aa"))
    vectors = spark.createDataFrame([], "vec_id long, v array<double>")
    pieces = packing.tokenized_pieces(none, "doc_id", "text", os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for result in (
        simhash.near_duplicates(none, "doc_id", "text"), repeats.drop_repeats(none, "doc_id", "text"),
        lines.drop_repeated_lines(none, "doc_id", "text"), licences.find_licences(none, "doc_id", "text"),
        decontaminate.contaminated(none, "doc_id", "text", none.select(F.col("doc_id").alias("item"), "text"), "item", "text"),
        search.top_k(vectors, vectors, "vec_id", "v"), packing.pack(pieces, "doc_id"),
        quality.score_quality(none, quality.fit(none, "text", none, "good", "doc_id"), "text", ["doc_id"]),
        toxicity.score_toxicity(none, toxicity.fit(none, "text", none, "good", "doc_id"), "text", ["doc_id"]),
        language.identify(none, language.fit(none, "text", "lang", "doc_id"), "text", ["doc_id"]),
    ):
        assert result.count() == 0
