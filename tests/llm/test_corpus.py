"""The corpus operators against brute force, on small tables with nulls, blanks, ties, repeated rows and extra columns."""

import hashlib
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from reviewlens.llm import bpe, exact_dedup, linear, nearest, packing, quality, sharding, simhash, substring_dedup, token_shards, toxicity
from reviewlens.llm.components import components

SCHEMA = "doc_id long, text string, digest string, repeats int, toxic string, __x int"
WORDS = "river stone walks under the quiet moon while seven green boats drift past an old mill and nobody sings".split()


def sentence(seed, n=40):
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + str(r.randrange(30)) for _ in range(n))


# Invented texts: plain, blank, null, copies that differ in white space, near copies, one long, odd signs, special tokens.
TEXTS = {
    1: sentence(1), 2: sentence(1).replace(" ", "\n\t "), 3: None, 4: "", 5: " \n", 6: "ÉTÉ Σας İ naïve — 日本 <|endoftext|> don't", 7: sentence(2, 6000),
    8: sentence(3, 400), 9: sentence(3, 400) + " more", 10: "word", 11: "Word", 12: "a\x00b\x1cc\x85d e", 13: "the " * 500,
}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x", None, None, 1) for i, t in TEXTS.items()]
    rows += [(1, TEXTS[1], "x", None, None, 1), (None, "no id", None, 1, "y", None), (None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3, "doc_id").cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY_FILE))


def ids_of(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


def test_encoding_equals_the_library(docs, empty, library):
    rows = bpe.encode_and_decode(docs).collect()
    assert len(rows) == docs.count()
    for r in rows:
        if r["doc_id"] is not None:
            ids = ids_of(library, TEXTS[r["doc_id"]])
            assert np.frombuffer(r["ids"], "<u4").tolist() == ids and r["n_tokens"] == len(ids)
            assert r["decoded_sha256"] == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()
    assert bpe.encode_and_decode(empty).count() == 0


def test_encoding_of_every_common_character_and_after_forgetting(library):
    codec = bpe.Codec(bpe.read_vocabulary(), max_words=5)
    texts = [" ".join(f"a{chr(c)}b{chr(c)}" for c in range(33, 0x600)), "".join(map(chr, range(33, 0x250))), *filter(None, TEXTS.values())]
    for text in texts:
        assert np.frombuffer(next(codec.encode([text.encode()])), "<u4").tolist() == ids_of(library, text)


def test_a_very_long_text_is_encoded_in_slices(library, monkeypatch):
    monkeypatch.setattr(bpe, "GROUP_BYTES", 100)
    codec = bpe.Codec(bpe.read_vocabulary())
    assert np.frombuffer(next(codec.encode([TEXTS[7].encode()])), "<u4").tolist() == ids_of(library, TEXTS[7])


def test_packing_holds_every_id_once(docs, empty, library):
    pieces = packing.pack(docs.where("doc_id > 1")).collect()
    documents, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        documents[p["doc_id"]].append(p)
        sequences[p["sequence_id"]].append(p)
    for doc, text in TEXTS.items():
        if doc > 1:
            ids, at = np.array([*ids_of(library, text), packing.END_ID], "<u4"), 0
            for p in sorted(documents[doc], key=lambda p: p["start"]):
                assert p["start"] == at and p["doc_tokens"] == len(ids)
                assert p["ids_crc32"] == zlib.crc32(ids[at : at + p["length"]].tobytes())
                at += p["length"]
            assert at == len(ids)
    unfilled = 0
    for parts in sequences.values():
        at = 0
        for p in sorted(parts, key=lambda p: p["offset"]):
            assert p["offset"] == at
            at += p["length"]
        assert at <= parts[0]["window"] <= 4096
        unfilled += at < parts[0]["window"]
    assert unfilled <= 1
    assert packing.pack(empty).count() == 0


def test_all_scripts_are_cut_like_the_library(library):
    codec = bpe.Codec(bpe.read_vocabulary())
    r = random.Random(9)
    letters = [chr(i) for begin, end in ((0x370, 0x530), (0x5D0, 0x5EB), (0x905, 0x940), (0x3041, 0x30FF), (0x4E00, 0x4F00), (0xAC00, 0xAD00), (0x1F600, 0x1F640)) for i in range(begin, end)]
    texts = ["ΟΔΟΣ Σίσυφος", "İstanbul е\u0308лка 東京 2024年", *("".join(r.choice([*letters, " ", "'s", "7"]) for _ in range(40)) for _ in range(500))]
    expected = [ids_of(library, text) for text in texts]
    # The library gets only words that hold something that versions of Unicode treat differently.
    sent, encode = [], codec.library.encode
    codec.library = type("Library", (), {"encode": lambda _, word, **options: sent.append(word) or encode(word, **options)})()
    assert [np.frombuffer(ids, "<u4").tolist() for ids in codec.encode([t.encode() for t in texts])] == expected
    assert all(bpe.unusual(word) for word in sent) and len(sent) < 500


def test_windows_fill_up_and_step_groups_are_even():
    lengths = [random.Random(5).randrange(1, 9000) for _ in range(400)]
    filled, left = packing.fill_windows(lengths, packing.WINDOWS)
    assert all(sum(n for n, *_ in pieces) == size for size, pieces in filled)
    assert sum(n for n, *_ in left) < 4096
    groups = packing.step_groups(filled, 8 * 4096)
    tokens = defaultdict(int)
    for (size, _), group in zip(filled, groups, strict=True):
        tokens[group] += size
    assert max(tokens.values()) <= 8 * 4096


def equal_text_key(text):
    return hashlib.sha256(re.sub(r"[\x20\x09-\x0D]", "", text or "").encode()).hexdigest()


def test_exact_duplicates(docs, empty):
    groups = defaultdict(list)
    for r in docs.collect():
        groups[equal_text_key(r["text"])].append((-len(r["text"] or ""), r["doc_id"] is None, r["doc_id"] or 0))
    rows = exact_dedup.duplicate_groups(docs).collect()
    assert len(rows) == docs.count() and sum(r["kept"] for r in rows) == len(groups)
    for r in rows:
        group = groups[r["text_sha256"]]
        assert r["group_size"] == len(group)
        assert r["keep_id"] == (None if min(group)[1] else min(group)[2])
    kept = exact_dedup.drop_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(equal_text_key(r["text"]) for r in kept.collect()) == sorted(groups)
    assert exact_dedup.duplicate_groups(empty).count() == exact_dedup.drop_duplicates(empty).count() == 0


def test_a_full_bloom_filter_changes_nothing(docs, monkeypatch):
    expected = sorted(map(str, exact_dedup.duplicate_groups(docs).drop("kept").collect()))
    kept = sorted(equal_text_key(r["text"]) for r in exact_dedup.drop_duplicates(docs).collect())
    monkeypatch.setattr(exact_dedup, "MAX_BITS", 8)  # many ranges of hashes, each with a full filter
    assert sorted(map(str, exact_dedup.duplicate_groups(docs).drop("kept").collect())) == expected
    monkeypatch.setattr(exact_dedup, "MAX_BITS", 64)
    assert sorted(equal_text_key(r["text"]) for r in exact_dedup.drop_duplicates(docs).collect()) == kept


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(docs, empty):
    rows = simhash.near_duplicate_groups(docs).collect()
    assert len(rows) == docs.count()
    prints = {i: plain_fingerprint(t) for i, t in TEXTS.items()}
    for r in rows:
        if r["doc_id"] is not None:
            assert r["fingerprint"] == f"{prints[r['doc_id']]:016x}"
    found = {r["doc_id"]: r["component_id"] for r in rows}
    assert found[2] == 1 and found[4] == found[5] == 3 and found[11] == 10
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and {3, 1} <= {r["doc_id"] for r in kept.collect()} and not {2, 4, 5} & {r["doc_id"] for r in kept.collect()}
    assert simhash.near_duplicate_groups(empty).count() == simhash.drop_near_duplicates(empty).count() == 0


def test_one_near_duplicate_stays_without_ids(spark):
    near = {n: [sentence(n, 400) + end for end in ("", " more", " less")] for n in (501, 502, 503)}
    rows = [(None, t) for n in (501, 502) for t in near[n]] + [(7, near[503][0]), (7, near[503][1]), (None, near[503][2])]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), distance=6).collect()
    assert sorted(next(n for n in near if r["text"] in near[n]) for r in kept) == [501, 502, 503]
    assert [r["doc_id"] for r in kept if r["text"] in near[503]] == [7]


def test_links_connect_all_values_within_the_distance(spark):
    r = np.random.default_rng(3)
    centres = r.integers(0, 1 << 63, 30, dtype=np.uint64)
    values = np.unique([c ^ np.uint64(sum(1 << int(b) for b in r.integers(0, 64, r.integers(0, 4)))) for c in centres for _ in range(40)])
    root = np.arange(len(values))
    for i in range(len(values)):
        near = np.flatnonzero(np.bitwise_count(values ^ values[i]) <= 2)
        root = simhash.hang(root, np.full(len(near), i), near)
    frame = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "value long")
    found = {x["node"]: x["root"] for x in components(simhash.links(frame)).collect()}
    groups = defaultdict(set)
    for value, top in zip(values.view(np.int64).tolist(), root.tolist(), strict=True):
        groups[top].add(value)
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, regroup(found, values.view(np.int64).tolist())))


def regroup(roots, values):
    groups = defaultdict(set)
    for v in values:
        groups[roots.get(v, v)].add(v)
    return groups.values()


def test_a_long_chain_is_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(0, 200)] + [(500, 501), (7, 7)], "a long, b long")
    found = {r["node"]: r["root"] for r in components(edges).collect()}
    assert found == {i: 0 for i in range(1, 201)} | {501: 500}


def test_shared_passages_are_removed_once(spark, empty):
    passage = sentence(77, 60)
    texts = {i: f"{sentence(100 + i, 70 + i)} {passage} {sentence(200 + i, 50)}" for i in range(1, 6)}
    clean = {i: sentence(300 + i, 120) for i in range(6, 10)} | {10: None, 11: ""}
    frame = spark.createDataFrame([(i, t, "r") for i, t in {**texts, **clean}.items()], "doc_id long, text string, repeats string")
    rows = {r["doc_id"]: r for r in substring_dedup.remove_repeats(frame).collect()}
    assert rows[1]["text"] == texts[1]
    for i in clean:
        assert rows[i]["text"] == clean[i] and rows[i]["removed"] == [] and rows[i]["repeats"] == "r"
    for i in range(2, 6):
        (removed,) = rows[i]["removed"]
        assert removed["keep_id"] == 1 and passage.find(texts[i][removed["start"] : removed["end"]].strip()) >= 0
        assert rows[i]["text"] == texts[i][: removed["start"]] + texts[i][removed["end"] :]
        assert len(texts[i].split()) - len(rows[i]["text"].split()) >= 30
    assert substring_dedup.remove_repeats(empty).count() == 0


def test_repeated_lines_are_removed_however_long_their_surroundings(spark):
    notice, short = "All rights reserved by  the Old Mill", "Read more"
    own = {i: [sentence(400 + 3 * i + j, 30) for j in range(3)] for i in range(1, 8)}
    texts = {i: "\n".join([own[i][0], notice if i % 2 else notice.upper(), own[i][1], short, own[i][2]]) for i in range(1, 6)}
    texts |= {6: "\n".join(own[6]), 7: f"{own[7][0]} {notice} {own[7][1]}\n{own[7][2]}", 8: f"{notice}\n{notice}"}
    rows = {r["doc_id"]: r for r in substring_dedup.remove_repeats(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    for i in (1, 6, 7):
        assert rows[i]["text"] == texts[i] and rows[i]["removed"] == []
    for i in range(2, 6):
        (removed,) = rows[i]["removed"]
        assert (removed["keep_id"], removed["keep_byte"]) == (1, len(own[1][0]) + 1)
        assert rows[i]["text"] == "\n".join([own[i][0], own[i][1], short, own[i][2]])
    assert rows[8]["text"] == ""


def test_lines_that_differ_in_one_word_stay(spark):
    # These two numbers have the same CRC-32.
    texts = [(1, "order 903291985642 shipped"), (2, "order 657590501813 shipped"), (3, "shipped order 903291985642")]
    rows = substring_dedup.remove_repeats(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["text"]) for r in rows) == texts


def test_equal_rows_lose_a_shared_passage_alike(spark):
    passage = sentence(77, 60)
    texts = {1: f"{sentence(101, 50)} {passage}", 2: f"{sentence(102, 50)} {passage} {sentence(202, 50)}", None: f"{sentence(103, 50)} {passage} {sentence(203, 50)}"}
    once = [(i, t) for i, t in texts.items()]
    expected = {r["doc_id"]: r for r in substring_dedup.remove_repeats(spark.createDataFrame(once, "doc_id long, text string")).collect()}
    assert all(len(expected[i]["removed"]) == 1 for i in (2, None))
    rows = substring_dedup.remove_repeats(spark.createDataFrame(once + 3 * once[1:], "doc_id long, text string")).collect()
    assert len(rows) == 9 and all(r == expected[r["doc_id"]] for r in rows)


def test_shards_differ_by_one_row_at_most(docs, empty):
    rows = sharding.assign_shards(docs, 5).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
        text = (TEXTS.get(r["doc_id"]) or "").encode()
        assert r["doc_id"] is None or (r["size"], r["text_crc32"]) == (len(text) + 16, zlib.crc32(text))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len(rows) == docs.count() and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sharding.assign_shards(empty, 5).count() == 0


def test_one_shard_more_moves_few_rows(spark):
    frame = spark.range(5000).selectExpr("id doc_id", "cast(id as string) text")
    before, after = ({r["doc_id"]: r["shard"] for r in sharding.assign_shards(frame, n).collect()} for n in (9, 10))
    assert sum(before[i] != after[i] for i in before) < 0.35 * len(before)


def test_token_shards_round_trip(docs, empty, library, tmp_dir):
    rows = token_shards.write_shards(docs, f"{tmp_dir}/a", key=5, length=64, shard_sequences=10).collect()
    assert sorted(r["slot"] for r in rows) == list(range(len(rows)))
    read = list(token_shards.read_slots(f"{tmp_dir}/a"))
    assert len(read) == len(rows) and (next(token_shards.read_slots(f"{tmp_dir}/a", 23)) == read[23]).all()
    for r in rows:
        assert zlib.crc32(read[r["slot"]].tobytes()) == r["ids_crc32"]
    tokens = sum(len(ids_of(library, r["text"])) + 1 for r in docs.collect())
    assert sum(r["tokens"] for r in rows) == tokens
    long = sorted((r for r in rows if r["doc_ids"] == [7]), key=lambda r: r["slot"])
    ids = np.array(ids_of(library, TEXTS[7]), "<u2").tobytes()
    assert long and all(read[r["slot"]].tobytes() in ids for r in long if r["tokens"] == 64 and token_shards.END_ID not in read[r["slot"]])
    assert token_shards.write_shards(empty, f"{tmp_dir}/b").count() == 0 and list(token_shards.read_slots(f"{tmp_dir}/b")) == []


def test_token_shards_of_several_runs_in_a_folder(docs, tmp_dir):
    few = docs.where("doc_id > 7")
    for frame, key in ((docs, 5), (docs, 6), (few, 6), (few, 6), (docs, 5)):
        files = set(os.listdir(tmp_dir))
        rows = token_shards.write_shards(frame, tmp_dir, key=key, length=64, shard_sequences=10).collect()
        read = list(token_shards.read_slots(tmp_dir))
        assert len(read) == len(rows) and all(zlib.crc32(read[r["slot"]].tobytes()) == r["ids_crc32"] for r in rows)
        assert files <= set(os.listdir(tmp_dir))
    assert files == set(os.listdir(tmp_dir))  # the last run repeats the first


@pytest.mark.parametrize("total", [1, 2, 5, 64, 1000])
def test_permutation_reaches_every_slot(total):
    assert sorted(token_shards.permuted(np.arange(total), total, 9)) == list(range(total))


def test_nearest_neighbours(spark):
    r = np.random.default_rng(1)
    vectors = r.normal(size=(600, 8)).astype(np.float32)
    vectors[300:420] = vectors[0]
    rows = [(i, v.tolist(), "c") for i, v in enumerate(vectors)]
    rows += [(1000, None, "c"), (1100, [0.0] * 8, "c"), (1200, [1.0] * 7 + [None], "c"), (1300, [float("nan")] * 8, "c"), (1400, [1.0], "c"), (None, [1.0] * 8, "c"), rows[5]]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, cell string")
    found = defaultdict(list)
    for x in nearest.nearest(frame, frame["vec_id"] % 100 == 0).orderBy("query_id", "rank").collect():
        found[x["query_id"]].append((x["score"], x["vec_id"]))
    assert sorted(found) == [0, 100, 200, 300, 400, 500]
    hits = 0
    for q, got in found.items():
        away = np.sqrt(((vectors.astype(float) - vectors[q].astype(float)) ** 2).sum(1))
        best = sorted((d, i) for i, d in enumerate(away.tolist()) if i != q)[:10]
        assert got == sorted(got) and len(got) == 10 and all(abs(away[i] - s) < 1e-12 for s, i in got)
        hits += len({i for _, i in best} & {i for _, i in got})
    assert hits >= 54
    assert [i for _, i in found[0]] == list(range(300, 310))
    assert nearest.nearest(frame.limit(0), frame["vec_id"] % 100 == 0).count() == 0


def test_more_vectors_give_more_cells_and_all_are_visited_in_order():
    assert [nearest.centroids_for(n) for n in (0, 10**6, 10**7, 10**9)] == [32, 32, 98, 256]
    sample = np.random.default_rng(2).normal(size=(800, 6))
    index = nearest.MultiIndex(sample, 40)
    query = sample[0]
    cells = list(index.visits(query))
    assert sorted(cells) == list(range(40 * 40))
    first, second = (nearest.squares(v, b)[0] for v, b in zip(index.halves(query[None]), index.books, strict=True))
    away = [first[c // 40] + second[c % 40] for c in cells]
    assert np.all(np.diff(away) >= -1e-9)


def labelled(spark, n=1500):
    """Invented documents: a third has a bad word, another third a junk sign."""
    rows = [(i, sentence(i, 10) + ("", f" vile{i % 7} ", " ### ")[i % 3] + sentence(i + 5000, 10)) for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    return docs, docs.selectExpr("doc_id", "int(doc_id % 3 != 2) quality", "int(doc_id % 3 = 2) poor", "int(doc_id % 3 = 1) toxic")


def test_quality_on_held_out_documents(spark, docs):
    texts, labels = labelled(spark)
    scores = {r["doc_id"]: r["score"] for r in quality.score_quality(texts, labels.where("doc_id < 1200")).collect()}
    right = [(scores[i] >= 0.5) == (i % 3 != 2) for i in range(1200, 1500)]
    assert np.mean(right) > 0.95
    plain = quality.score_quality(docs, labels.limit(0)).collect()
    assert len(plain) == docs.count() and {r["score"] for r in plain} == {0.5}


def test_toxicity_on_held_out_documents(spark, docs, empty):
    texts, labels = labelled(spark)
    kept = {r["doc_id"] for r in toxicity.drop_toxic(texts, labels.where("doc_id < 1200"), ["poor", "toxic"]).collect()}
    assert np.mean([(i in kept) == (i % 3 != 1) for i in range(1200, 1500)]) > 0.95
    same = toxicity.drop_toxic(docs, labels.limit(0), ["poor", "toxic"])
    assert same.columns == docs.columns and same.count() == docs.count()
    assert toxicity.drop_toxic(empty, labels, ["poor", "toxic"]).count() == 0


def test_threshold_gets_most_right():
    assert 0.4 < toxicity.best_threshold(np.array([0.1, 0.9, 0.4, 0.6]), np.array([0, 1, 0, 1])) < 0.6
    assert linear.probability(0.0) == 0.5
