"""Near duplicates, quality rules, secrets, licences, shards, packing and
SentencePiece ids, on small rows made up for the tests."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from solvestats.llm import decision_list, licenses, packing, piece_codec, secrets, set_join, sharding


def test_near_duplicate_groups(docs, no_docs):
    rows = {r.doc_id: r for r in set_join.near_duplicates(docs, 3, 85).collect()}
    # The null id sorts first and leads the group of copies.
    assert {i for i, r in rows.items() if r.component_id is None} == {None, 1, 2, 3}
    assert rows[12].component_id == 11 and not rows[12].kept
    assert [rows[i].n_shingles for i in (8, 9, 10, 13)] == [0, 0, 0, 1]
    assert all(rows[i].kept for i in (8, 9, 10, 13, 16, 17))
    kept = set_join.without_near_duplicates(docs, 3, 85)
    assert kept.columns == docs.columns and Counter(r.doc_id for r in kept.collect())[17] == 1
    assert set_join.near_duplicates(no_docs).count() == 0


def _linked(rows):
    """Smallest id of each row's group, by comparing all pairs."""
    sets = [{tuple(t.split()[k:k + 3]) for k in range(len(t.split()) - 2)} for _, t in rows]
    root = [doc for doc, _ in rows]
    for a in range(len(rows)):
        for b in range(a):
            if root[a] != root[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                root = [min(root[a], root[b]) if r in (root[a], root[b]) else r for r in root]
    return {doc: group for (doc, _), group in zip(rows, root)}


def test_similarity_join_finds_links_of_a_dense_group(spark):
    # Three hundred copies of one text, each with its own few words replaced.
    rng, words = np.random.default_rng(3), [f"w{i}" for i in range(150)]
    rows = []
    for doc in range(300):
        own = list(words)
        for at in rng.choice(150, doc % 4, replace=False):
            own[at] = f"x{doc}_{at}"
        rows.append((doc, " ".join(own)))
    found = set_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3, 85).collect()
    assert {r.doc_id: r.component_id for r in found} == _linked(rows)


def test_links_within_a_block_join_all_groups_that_have_one():
    # Sets of 150 shingles with up to 20 of their own, in many small groups.
    rng = np.random.default_rng(1)
    sets = [np.sort(np.concatenate([np.arange(n, 150), rng.integers(1000, 2**60, n)])).astype(np.uint64) for n in rng.integers(0, 20, 200)]
    marks = np.array([[(s * t).min() & np.uint64(255) for t in set_join._TOKENS] for s in sets], np.uint8)
    docs, start = np.arange(200), np.minimum(np.arange(200), rng.integers(0, 200, 200))
    found = list(set_join._Comparer(85).joins(docs, np.full(200, 150), marks, sets, start))

    def connected(links):
        group = start.copy()
        for a, b in links:
            group[np.isin(group, [group[a], group[b]])] = min(group[a], group[b])
        return group

    want = [(a, b) for a in range(200) for b in range(a) if 100 * (n := len(np.intersect1d(sets[a], sets[b]))) >= 85 * (300 - n)]
    assert set(map(tuple, np.sort(found)[:, ::-1].tolist())) <= set(want) and len(found) < len(set(start.tolist())) < len(want)
    assert (connected(found) == connected(want)).all()


def test_different_texts_under_one_id_are_judged_apart(spark):
    a, b, c, d = (" ".join(f"{name}{i}" for i in range(40)) for name in "abcd")
    rows = [(None, a), (None, b), (5, c), (5, d), (5, d), (7, a.upper()), (8, d + " more"), (9, None), (9, "")]
    kept = set_join.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(map(tuple, kept)) == Counter([(None, a), (None, b), (5, c), (5, d), (9, None), (9, "")])


def test_pieces_of_long_licences_are_found(spark):
    licence = " ".join(f"term{i}" for i in range(200))
    texts = [licence, "x " * 30 + " ".join(licence.split()[90:140]), " ".join(licence.split()[-45:]), "term1 term2 " * 20, None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.licenses for r in licenses.find_licenses(docs, {"Own": [licence]}).collect()}
    assert found == {0: ["Own"], 1: ["Own"], 2: ["Own"], 3: [], 4: []}


def test_similarity_join_finds_pairs_in_nodes_too_large_for_a_task(spark, monkeypatch):
    # Pages on one template, too different to be linked, and a near copy of every third.
    monkeypatch.setattr(set_join, "LARGE_NODE", 20)
    rows = []
    for page in range(300):
        own = [f"w{i}" for i in range(258)] + [f"p{page}_{i}" for i in range(42)]
        rows.append((page, " ".join(own)))
        if page % 3 == 0:
            rows.append((1000 + page, " ".join([*own[:-22], *(f"q{page}_{i}" for i in range(22))])))
    want = _linked(rows)
    assert len(set(want.values())) == 300
    found = set_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3, 85).collect()
    assert {r.doc_id: r.component_id for r in found} == want


def test_filter_loses_no_wanted_text(spark):
    texts = spark.range(-5000, 5000).select(F.col("id").alias("doc"), F.lit("x").alias("text"))
    wanted = {-5000, -1, 0, 1, 7, 4999}
    docs = spark.createDataFrame([(d,) for d in wanted for _ in range(3)], "doc long")
    passed = [r.doc for r in set_join._mostly_in(texts, docs).collect()]
    assert wanted <= set(passed) and len(passed) <= len(wanted) + 2
    assert set_join._mostly_in(texts, docs.limit(0)).count() == 0


def test_secrets(spark, docs, no_docs):
    # Made-up credentials.
    text = "é Token=\"abcdefgh1\" password: short AKIA" + "A1" * 8 + " " + "0f" * 20 + " ghp_" + "Abc1" * 7
    rows = [(i, text.replace("Abc1", f"Abc{i}") if i < 3 else text, f"o{i}") for i in range(6)]
    rows += [(9, None, None), (None, "secret=aaaaaaaaaa", "o"), (0, rows[0][1], "o0")]
    df = spark.createDataFrame(rows, "doc_id long, text string, owner string")
    found = secrets.scan_secrets(df, "owner").collect()
    assert len(found) == len(rows)
    by_id = {r.doc_id: r for r in found}
    base = "assign:2:18,access:36:56,hex:57:97"
    assert by_id[0].spans == f"{base},bare:98:130" and by_id[4].spans == base
    assert (by_id[0].n_assign, by_id[0].n_access, by_id[0].n_hex, by_id[0].n_live, by_id[0].n_example) == (1, 1, 1, 1, 3)
    assert by_id[9].spans == "" and by_id[None].n_assign == 1
    left = {r.doc_id: r.text for r in secrets.redact_secrets(df, "owner").collect()}
    assert left[4].startswith("é <secret>\" password: short <secret> <secret> ghp_") and left[9] is None
    assert secrets.redact_secrets(docs).exceptAll(docs).isEmpty()
    assert secrets.scan_secrets(no_docs).count() == 0


def test_names_in_source_code_are_no_secrets(spark):
    # Made-up tokens beside ordinary names.
    names = ["testRoundTripWithSha256Digest", "get_Http2_connection_pool_size", "BASE64_URL_SAFE_alphabet_table"]
    tokens = ["q7Zk2Vb9XwT4mR8sLp3NcY6d", "xK9_4fQz7Lm2Wv8Rt5Hb3Jn6Gd1P"]
    rows = [(i, f"call {value} now", "o", f"r{i}") for i, value in enumerate(names + tokens)]
    rows.append((9, f"again {tokens[0]}", "o", "r9"))
    df = spark.createDataFrame(rows, "doc_id long, text string, owner string, repository string")
    found = {r.doc_id: (r.spans, r.live_repositories) for r in secrets.scan_secrets(df, "owner", "repository").collect()}
    assert found == {0: ("", 0), 1: ("", 0), 2: ("", 0), 3: ("bare:5:29", 2), 4: ("bare:5:33", 1), 9: ("bare:6:30", 2)}


def test_licenses(spark, no_docs):
    rows = [(1, "x " * 40 + "Licensed under the\nApache License, version 2.0. " + "y " * 40), (2, "licensed under nothing"),
            (3, None), (4, "Released under the MIT License. Licensed under CC BY-NC 4.0."), (None, "")]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.licenses for r in found} == {1: ["Apache-2.0"], 2: [], 3: [], 4: ["CC-BY-NC-4.0", "MIT"], None: []}
    assert licenses.find_licenses(no_docs).count() == 0


def test_paragraphs_of_known_licences_are_found(spark):
    texts = licenses.known_licenses()
    bsd2, bsd3 = texts["BSD-2-Clause"], texts["BSD-3-Clause"]
    cases = {
        "warranty of MIT": (texts["MIT"][-1], ["MIT"]),
        "all of MIT": ("\n\n".join(texts["MIT"][1:]), ["MIT"]),
        "two clauses": ("\n".join(bsd2), ["BSD-2-Clause"]),
        "three clauses": ("\n".join(bsd3), ["BSD-3-Clause"]),
        "own notice of LGPL": (texts["LGPL-3.0"][-2], ["LGPL-3.0"]),
        "own notice of AGPL": (" ".join(texts["AGPL-3.0"]), ["AGPL-3.0"]),
        "two licences": (" ".join(texts["ISC"] + texts["Zlib"]), ["ISC", "Zlib"]),
        "no licence": ("the license of this software is a matter of some dispute among the authors " * 9, []),
    }
    # Amid other words, in another case and with other line ends.
    rows = [(name, "lorem " * 50 + text.upper().replace("\n", "\r\n  ") + " ipsum" * 50) for name, (text, _) in cases.items()]
    docs = spark.createDataFrame([(i, text, "x") for i, (_, text) in enumerate(rows)], "doc_id long, text string, license string")
    found = {r.doc_id: r.licenses for r in licenses.find_licenses(docs.union(docs.limit(1))).collect()}
    assert {name: found[i] for i, (name, _) in enumerate(rows)} == {name: expected for name, (_, expected) in cases.items()}


def test_every_long_paragraph_names_its_licence(spark):
    known = licenses.known_licenses()
    rows = [(name, text) for name, texts in known.items() for text in texts]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id long, text string")
    found = {r.doc_id: r.licenses for r in licenses.find_licenses(docs).collect()}
    # A paragraph that several licences share may be put down to another holder of it.
    def plain(text: str) -> str:
        return " ".join(re.findall(r"\w+", text.lower()))

    whole = {name: plain(" ".join(texts)) for name, texts in known.items()}
    holders = {i: {name for name in known if plain(text) in whole[name]} for i, (_, text) in enumerate(rows)}
    assert [rows[i] for i in holders if not holders[i] & set(found[i])] == []


def test_quality_rules_on_held_out_documents(spark, no_docs):
    def text(doc: int) -> str:
        words = [f"w{doc}_{k}" for k in range(80)]
        return " ".join(w + ("##" if doc % 3 == 0 and k % 2 else "") for k, w in enumerate(words))

    df = spark.createDataFrame([(i, text(i)) for i in range(900)] + [(900, None), (None, "a b")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(600)], "doc_id long, quality long")
    kept = {r.doc_id: r.kept for r in decision_list.judge(df, labels).collect()}
    assert all(kept[i] == (i % 3 > 0) for i in range(900)) and not kept[900] and not kept[None]
    assert decision_list.without_rejected(no_docs, labels).count() == 0


def test_shards_are_stable_and_slots_gapless(docs, texts, no_docs):
    rows = sharding.shard_documents(docs).collect()
    for shard, n in Counter(r.shard for r in rows).items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(n))
    assert len(rows) == len(texts) and all(r.grown_shard in (r.shard, sharding.SHARDS) for r in rows)
    assert {r.doc_id: r.size for r in rows}[8] == 8 and sharding.shard_documents(no_docs).count() == 0


def test_packing_round_trip(docs, texts, no_docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    rows = packing.pack_documents(docs, path).collect()
    want = Counter()
    for doc, text in texts:
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        first = len(ids) % 1024 or 1024
        for piece, part in enumerate([ids[:first], *np.split(ids[first:], range(1024, len(ids) - first, 1024))]):
            if len(part):
                want[doc, piece, len(part), zlib.crc32(part.tobytes())] += 1
    assert Counter((r.doc_id, r.piece, r.length, r.ids_crc32) for r in rows) == want
    for sequence in {r.sequence_id for r in rows}:
        at = 0
        for row in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert row.offset == at
            at += row.length
        assert at <= 1024
    assert packing.pack_documents(no_docs, path).count() == 0


def test_lower_bound_and_exchange(spark):
    assert packing.lower_bound(np.array([600] * 5 + [400] * 5), 1000) == 5
    assert packing.lower_bound(np.array([501] * 4), 1000) == 4
    rng = np.random.default_rng(5)
    rows = [(i, int(n)) for i, n in enumerate(rng.integers(1, 1000, 2000))]
    packed = packing.pack(spark.createDataFrame(rows, "id long, length long"), 1000, per_partition=200).collect()
    assert sorted((r.id, r.length) for r in packed) == rows
    assert max(sum(r.length for r in packed if r.sequence_id == s) for s in {packed[i].sequence_id for i in range(20)}) <= 1000


def test_piece_ids_match_sentencepiece(docs, texts, no_docs):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    plain = sentencepiece.SentencePieceProcessor(model_file=path)
    want = {i: zlib.crc32(np.array(plain.encode(t or ""), "<u4").tobytes()) for i, t in texts}
    rows = piece_codec.encode_documents(docs, path).collect()
    assert {r.doc_id: r.ids_crc32 for r in rows} == want and all(r.lossless and r.parity for r in rows)
    assert piece_codec.encode_documents(no_docs, path).count() == 0


def test_unigram_model_with_own_symbols(scratch):
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2 as pb

    model = pb.ModelProto()
    pieces = [("<unk>", 0, 2), ("<sep>", 0, 4), *((f"<0x{b:02X}>", 0, 6) for b in range(256))]
    # Many ways to split a word score alike.
    pieces += [(p, -len(p) / 2 - 1, 1) for p in ["▁", *"abc", "ab", "bc", "ca", "▁a", "▁ab", "abc", "▁b"]]
    for piece, score, kind in pieces:
        model.pieces.add(piece=piece, score=score, type=kind)
    model.trainer_spec.model_type, model.trainer_spec.byte_fallback = 1, True
    model.normalizer_spec.add_dummy_prefix = model.normalizer_spec.escape_whitespaces = True
    model.normalizer_spec.remove_extra_whitespaces = False
    path = os.path.join(scratch, "own.model")
    with open(path, "wb") as file:
        file.write(model.SerializeToString())

    rng = np.random.default_rng(2)
    texts = ["", "a <sep> b", "<sep>", "é\n", *("".join(rng.choice(list("aabbcc  é"), n)) for n in range(1, 200))]
    plain, codec = sentencepiece.SentencePieceProcessor(model_file=path), piece_codec.PieceCodec(path)
    encoded = codec.encode(texts)
    assert [np.frombuffer(ids, "<u4").tolist() for ids, _ in encoded] == plain.encode(texts)
    assert [codec.decode(ids) for ids, _ in encoded] == texts
    assert sum(same for _, same in encoded) > len(texts) / 2
