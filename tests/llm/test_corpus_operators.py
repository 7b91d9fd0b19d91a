"""The corpus operators against plain-Python versions, exact round trips and
held-out labels.  All texts, people, numbers and keys are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from pyspark.sql import functions as F

import corpus_pipeline
from quarry.llm import chat, decontaminate, licenses, packing, pii, quality, sharding, simhash, topk, warc
from quarry.llm.common import numbered

WORDS = [a + b for a in "ba ke li mo nu pra sto".split() for b in "ran del tis vo min gar".split()]


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Nulls, empty and long texts, exact and near copies, repeated rows, a clashing column."""
    long_text = prose(1, 6000)
    edited = prose(2, 300).split()
    edited[150] = "changed"
    rows = [(1, None), (2, ""), (3, "one two"), (4, long_text), (5, long_text), (6, prose(2, 300)), (7, " ".join(edited)),
            (8, " \t\n "), (9, prose(3, 80)), (9, prose(3, 80)), (None, "no id here at all"), (10, "ÉTÉ à la plage, déjà vu")]
    return spark.createDataFrame([(i, t, "x", i) for i, t in rows], "doc_id long, text string, id string, score long")


def test_shards_are_a_permutation_of_equal_parts(spark, odd_docs):
    for n in (0, 1, 2, 5, 17, 1000):
        frame = spark.range(n).withColumn("p", sharding.shuffled_position(F.col("id"), n, seed=3))
        assert sorted(r.p for r in frame.collect()) == list(range(n))
    rows = sharding.shuffle_into_shards(odd_docs, ["doc_id", "text"], shards=5).collect()
    sizes = Counter(r.shard for r in rows)
    assert len(rows) == 12 and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r.slot for r in rows if r.shard == s) == list(range(n)) for s, n in sizes.items())
    assert rows[0].asDict().keys() == {"doc_id", "text", "id", "score", "shard", "slot"}




def test_row_numbers_follow_the_order(spark):
    rows = numbered(spark.createDataFrame([(v,) for v in (5, 3, None, 9, 3)], "v int").repartition(4), ["v"], "test").collect()
    assert [r.v for r in sorted(rows, key=lambda r: r.row_number)] == [None, 3, 3, 5, 9]


def plain_fingerprint(text: str, shingle: int) -> int:
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    grams = [" ".join(words[k:k + shingle]) for k in range(max(len(words) - shingle + 1, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups(spark, odd_docs):
    found = simhash.near_duplicates(odd_docs, shingle=4, radius=4).collect()
    texts = [(r.doc_id, r.text or "") for r in odd_docs.collect()]
    assert Counter((r.doc_id, r.fingerprint % (1 << 64)) for r in found) == Counter((i, plain_fingerprint(t, 4)) for i, t in texts)
    group = {r.doc_id: r.component_id for r in found}
    assert group[1] == group[2] == group[8] == 1 and group[5] == 4 and group[7] == 6 and group[9] == 9
    assert simhash.near_duplicates(odd_docs.limit(0)).count() == 0
    kept = [r.doc_id for r in simhash.keep_one_of_each(odd_docs, shingle=4, radius=4).collect()]
    assert sorted(kept, key=str) == [1, 10, 3, 4, 6, 9, None]


@pytest.mark.parametrize("chunk", [20_000, 40])
def test_fingerprint_links_match_brute_force(spark, chunk):
    rng = np.random.default_rng(5)
    centres = rng.integers(0, 1 << 63, 30, dtype=np.int64)
    prints = [int(c) ^ sum(1 << int(b) for b in rng.choice(63, rng.integers(0, 5), replace=False))
              for c in np.repeat(centres, rng.integers(1, 130, 30))]
    distinct = sorted(set(prints))
    parent = {p: p for p in distinct}

    def root(p):
        while parent[p] != p:
            p = parent[p]
        return p

    for k, a in enumerate(distinct):
        for b in distinct[k + 1:]:
            if (a ^ b).bit_count() <= 4:
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    table = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    nodes = simhash.connected_components(simhash.near_fingerprints(table, 4, chunk=chunk)).collect()
    assert {r.node: r.component for r in nodes} == {p: root(p) for p in distinct
                                                    if any(q != p and (p ^ q).bit_count() <= 4 for q in distinct)}


def test_license_places(spark):
    grant = next(t.text for t in licenses.NOTICES if t.name == "mit grant")
    edited = grant.replace("free of charge", "wholly free of charge")
    rows = [(1, "Under the MIT License! cc by-nc CC BY NC 4.0"), (2, None), (3, ""), (4, prose(4, 5000) + " " + edited),
            (5, "apache license, version\n2 and apache license version 3"), (5, "apache license, version\n2 and apache license version 3")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, template string")
    found = {r.doc_id: r for r in licenses.find_templates(docs).collect()}
    places = {i: [(m.label, m.first_word) for m in r.matches] for i, r in found.items()}
    assert places == {1: [("mit", 0), ("cc-by-nc", 4), ("cc-by-nc", 7)], 2: [], 3: [], 4: [("mit", 5000)], 5: [("apache-2", 0)]}
    assert found[1].n_words == 12 and found[2].n_words == 0 and 0.8 <= found[4].matches[0].coverage < 1
    assert licenses.find_templates(docs.limit(0)).count() == 0


def test_license_words_are_compared(spark):
    statement, grant = licenses.STATEMENTS[0], next(t for t in licenses.NOTICES if t.name == "mit grant")
    assert licenses.holds([b"under", b"the", b"mit", b"license"], statement)
    assert not licenses.holds([b"under", b"the", b"bsd", b"license"], statement)
    words = licenses.words_of(grant.text)
    assert licenses.holds(words[:9] + [b"new"] + words[9:], grant) and not licenses.holds(words[::-1], grant)
    # Halves of a statement in two texts with one id are no statement; texts without an id stay apart.
    rows = [(1, "under the mit"), (1, "x the mit license"), (None, "cc by nc"), (None, "cc by nc"), (None, "b cc by nc"), (None, None)]
    found = licenses.find_templates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_words, [m.first_word for m in r.matches]) for r in found) == [(0, 0, []), (0, 3, [0]), (0, 4, [1]), (1, 4, [])]


def test_chats_round_trip(spark):
    rng = random.Random(1)
    pieces = ["<", "|", "\\", "<|", "<\\", "im_start|>", chat.START, chat.END, "\n", "a", "é", ""]
    for _ in range(500):
        turns = [(rng.choice(["user", "assistant", "<|x\n<\\n"]), "".join(rng.choices(pieces, k=rng.randrange(8)))) for _ in range(3)]
        text, spans = chat.render(turns)
        assert chat.read(text) == turns
        assert [chat.unescape(text[a:b]) for a, b in spans] == [t for r, t in turns if r == "assistant"]
    rows = spark.createDataFrame([(1, 1, "assistant", "b"), (1, 0, "user", None), (2, None, None, "x"), (1, 1, "assistant", "b")],
                                 "conv_id long, turn long, role string, text string")
    gathered = chat.gather_turns(rows)
    turns = gathered.select("conv_id", chat.turns_of("record", gathered.schema["record"].dataType).alias("turns"))
    back = chat.read_chats(chat.format_chats(turns, "conv_id"), "conv_id").collect()
    assert {r.conv_id: ([tuple(t) for t in r.turns], r.learned) for r in back} == {
        1: ([("user", ""), ("assistant", "b"), ("assistant", "b")], ["b", "b"]), 2: ([("", "x")], [])}


def test_layouts_become_the_same_turns(spark):
    records = ['{"prompt": "q", "response": "a"}', '{"messages": [{"role": "user", "content": "q"}, {"role": "assistant", "content": "a"}]}',
               '{"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}]}',
               '{"output": "a", "instruction": "q"}', '{"input": "", "output": "a", "instruction": "q"}', '{"unknown": 1}', "no json", None]
    rows = spark.createDataFrame([(k, r) for k, r in enumerate(records)], "k int, record string")
    turns = [r.turns and [tuple(t) for t in r.turns] for r in rows.select("k", chat.turns_of_json("record").alias("turns")).orderBy("k").collect()]
    assert turns == [[("user", "q"), ("assistant", "a")]] * 5 + [None] * 3


def test_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = {k: {int(t): int(rng.integers(-3, 4)) for t in rng.choice(12, rng.integers(0, 12), replace=False)} for k in range(150)}
    vectors[7] = vectors[6]
    rows = [(k, list(v), list(v.values())) for k, v in vectors.items()] + [(200, None, None), (None, [1], [1])]
    table = spark.createDataFrame(rows, "vec_id long, terms array<long>, weights array<long>").repartition(3)
    found = defaultdict(list)
    for r in topk.top_k(table.where("vec_id % 10 = 0"), table, k=8, block=40, batch=6).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    for q in range(0, 150, 10):
        scores = [(-sum(w * vectors[c].get(t, 0) for t, w in vectors[q].items()), c) for c in vectors if c != q]
        assert found[q] == [(c, -s) for s, c in sorted(scores)[:8]]
    assert topk.top_k(table.limit(0), table, k=3).count() == 0


def test_top_k_lists_every_id_once(spark):
    """Repeated rows, of queries and candidates, take no places from others."""
    rows = [(k, [0], [k]) for k in range(1, 30)]
    repeated = rows + [rows[19]] * 5 + [rows[28]] * 7 + [(3, [0], [50])]
    table = spark.createDataFrame(repeated, "vec_id long, terms array<long>, weights array<long>").repartition(2)
    for block in (4, 100):
        found = topk.top_k(table.where("vec_id = 20"), table, k=5, block=block).orderBy("rank").collect()
        assert [(r.vec_id, r.score) for r in found] == [(3, 1000), (29, 580), (28, 560), (27, 540), (26, 520)]


@pytest.mark.parametrize("seed", range(4))
def test_packing_plan_places_every_piece_once(seed):
    rng = random.Random(seed)
    histogram = Counter(rng.choice([rng.randint(1, 100), rng.randint(1, 12), 100, 37]) for _ in range(rng.choice([1, 30, 4000])))
    plan = packing.plan_packing(dict(histogram), 100, groups=16)
    filled, ranks = defaultdict(list), defaultdict(list)
    for room, classes in plan.by_room.items():
        for bins, contents in classes:
            assert sum(length * copies for length, _, copies in contents) == 100 - room
            for length, rank, copies in contents:
                ranks[length] += range(rank, rank + bins * copies)
    assert {n: sorted(r) for n, r in ranks.items()} == {n: list(range(c)) for n, c in histogram.items()}
    bins = sum(b for classes in plan.by_room.values() for b, _ in classes)
    assert bins <= 1.03 * sum(n * c for n, c in histogram.items()) / 100 + 1 or bins <= sum(c for n, c in histogram.items() if n > 50)


def test_large_pieces_share_sequences():
    """Half of all pieces are large, and most of them are planned together with another."""
    chance = random.Random(4)
    lengths = Counter(chance.randrange(100, 1900) for _ in range(5000))
    plan = packing.plan_packing(dict(lengths), capacity=2048)
    together = sum(bins for room in plan.by_room.values() for bins, held in room if sum(c for n, _, c in held if n > 512) > 1)
    bins = sum(bins for room in plan.by_room.values() for bins, _ in room)
    assert together > bins / 2
    assert bins <= 1.01 * -(-sum(n * c for n, c in lengths.items()) // 2048)


def test_packed_tokens_are_the_tokenizers_own(spark, odd_docs):
    import os

    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    own = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        content = file.read()
    pieces = packing.token_pieces(odd_docs.where("doc_id is not null"), content, capacity=512)
    rows = packing.pack(pieces, 512).collect()
    encode = lambda text: own.encode(text or "", add_special_tokens=False).ids + [0]
    texts = {r.doc_id: r.text for r in odd_docs.where("doc_id < 9").collect()}
    for doc, text in texts.items():
        own_rows = sorted((r for r in rows if r.doc_id == doc), key=lambda r: r.piece)
        assert [i for r in own_rows for i in r.ids] == encode(text)
        assert all(r.length == 512 for r in own_rows[1:]) and [r.start for r in own_rows[1:]] == [
            own_rows[0].length + 512 * k for k in range(len(own_rows) - 1)]
    for sequence in {r.sequence_id for r in rows}:
        inside = sorted((r.offset, r.length) for r in rows if r.sequence_id == sequence)
        assert [a for a, _ in inside] == [sum(n for _, n in inside[:k]) for k in range(len(inside))]
        assert sum(n for _, n in inside) <= 512
    encoder = packing.Encoder(packing.byte_vocabulary(content), packing.added_tokens(content))
    for text in ("a  b", "a   b \n\n c\t d ", "<|endoftext|> x", "a <|endoftext|><|endoftext|>  b <|endoftext|", "é  <|endoftext|>", " 　 x'll 12", "é   "):
        ids = np.frombuffer(encoder(text), np.uint32)
        assert ids.tolist() == own.encode(text, add_special_tokens=False).ids


def test_text_is_cut_only_before_the_last_of_several_blanks():
    cuts = lambda text: list(packing.Encoder.cuts(text))
    assert cuts("of the\nsame line ") == ["of the\nsame line "]
    assert cuts("a \n\n b  ") == ["a", " \n\n", " b", "  "]


def test_contamination_finds_exact_and_edited_items(spark):
    items = {1: prose(11, 40), 2: prose(12, 30), 3: "too short", 4: None}
    edited = items[1].split()
    edited[10] = "other"
    del edited[25]
    rows = [(1, prose(21, 900) + " " + items[1].upper() + " " + prose(22, 50)), (2, " ".join(edited)), (3, prose(23, 2000)),
            (4, " ".join(items[2].split()[:12])), (5, None), (6, ""), (7, items[2]), (7, items[2])]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame(list(items.items()), "item_id int, text string")
    found = {(r.doc_id, r.item_id): r.score for r in decontaminate.find_contamination(docs, benchmark).collect()}
    assert found.keys() == {(1, 1), (2, 1), (7, 2)} and found[1, 1] == found[7, 2] == 1 and 0.8 <= found[2, 1] < 1
    assert decontaminate.find_contamination(docs, benchmark.limit(0)).count() == 0
    assert decontaminate.find_contamination(docs.limit(0), benchmark).count() == 0


def test_every_copy_of_a_short_item_is_found(spark):
    rng = np.random.default_rng(4)
    word = lambda: f"w{rng.integers(40)}"
    items = [[word() for _ in range(1 + k % 9)] for k in range(27)]
    texts = ["", None]
    for k in range(120):
        copy = list(items[k % len(items)])
        if k % 3:
            copy.insert(int(rng.integers(len(copy) + 1)), "added")
        if k % 5 == 0:
            copy.pop()
        texts.append(" ".join([f"x{k}", word(), *copy, word(), f"y{k}"]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame([(k, " ".join(i)) for k, i in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.find_contamination(docs, bench).collect()}
    plain = {(d, k) for d, text in enumerate(texts) if text for k, i in enumerate(items)
             if decontaminate.alignment_scores([[w.encode() for w in i]], [text.encode().split()])[0] >= 0.8}
    assert found == plain


def test_pipeline_stages_tell_rows_without_own_ids_apart(spark, tmp_path):
    """Missing and shared ids neither hide copies and leaks nor cost clean texts."""
    item, copy = prose(31, 40), prose(32, 200)
    spark.createDataFrame([(1, item)], "item_id int, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, copy), (None, copy), (8, copy), (None, prose(33, 200)), (None, prose(33, 200)), (5, prose(34, 200)),
            (5, prose(35, 200)), (5, prose(36, 90) + " " + item), (None, prose(37, 90) + " " + item)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    unique = corpus_pipeline.keep_one_of_near_copies(spark, docs, str(tmp_path))
    assert Counter(map(tuple, unique.collect())) == Counter([rows[2], rows[3], *rows[5:]])
    clean = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert Counter(map(tuple, clean.collect())) == Counter(rows[:7])


def test_archives_round_trip(spark, tmp_path):
    pages = [(1, "http://a.example/", "<p>é</p>"), (2, None, None), (3, "x\r\ny", ""), (4, "u", "<p>é</p>"), (5, "u", "z" * 300_000)]
    table = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, archive string").repartition(2)
    index = warc.archive_index(warc.write_archives(table))
    found = {r.page_id: r for r in warc.read_records(index).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in found.items()} == {
        1: ("revisit", 4), 2: ("revisit", 3), 3: ("response", None), 4: ("response", None), 5: ("response", None)}
    for page_id, _, html in pages:
        data = (html or "").encode()
        assert (found[page_id].payload_bytes, found[page_id].payload_digest) == (len(data), warc.digest(data))
        assert found[page_id].payload in (None, data)
    assert warc.read_records(index.where("page_id = 5")).count() == 1
    assert warc.write_archives(table.limit(0)).count() == 0


def test_zip_directory_with_64_bit_fields(tmp_path):
    """Sizes that do not fit 32 bits are given in the ZIP64 field; here one is forced."""
    import struct
    import zipfile

    import pyarrow as pa

    path = tmp_path / "a.zip"
    with zipfile.ZipFile(path, "w") as archive:
        archive.writestr("first", b"12345")
        archive.writestr("second", b"abc")
    data = bytearray(path.read_bytes())
    at = data.rindex(b"PK\x01\x02")
    header, name = struct.unpack_from("<I", data, at + 42)[0], struct.unpack_from("<H", data, at + 28)[0]
    struct.pack_into("<H", data, at + 30, 28)
    struct.pack_into("<III", data, at + 20, 0xFFFFFFFF, 0xFFFFFFFF, 28 << 16 | name)
    struct.pack_into("<I", data, at + 42, 0xFFFFFFFF)
    data[at + 46 + name:] = b""
    directory = data.index(b"PK\x01\x02")
    data += struct.pack("<HHQQQ", 1, 24, 3, 3, header)
    end = len(data)
    data += b"PK\x06\x06" + struct.pack("<QHHIIQQQQ", 44, 45, 45, 0, 0, 2, 2, end - directory, directory)
    data += b"PK\x06\x07" + struct.pack("<IQI", 0, end, 1)
    data += b"PK\x05\x06" + struct.pack("<HHHHIIH", 0, 0, 0xFFFF, 0xFFFF, 0xFFFFFFFF, 0xFFFFFFFF, 0)
    file = pa.BufferReader(bytes(data))
    found = {m.name: bytes(data[m.start:m.start + m.size]) for m in warc.members(file)}
    assert found == {"first": b"12345", "second": b"abc"}


PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(text):
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if kind == "ip" and any(int(p) > 255 for p in m[0].split(".")):
                continue
            if kind == "card" and not (12 <= len(digits) <= 19 and pii.passes_luhn(digits)):
                continue
            if kind == "phone" and not 9 <= len(digits) <= 15:
                continue
            yield m.start(), m.end(), kind


def test_patterns_match_the_plain_expressions():
    rng = random.Random(3)
    for _ in range(4000):
        text = "".join(rng.choices(["a", "b.c", "@", ".", "-", "1", "25", "300", " ", "+1", "(", ")", "4111 1111 1111 1111", "1.2.3.4", "é"], k=12))
        assert sorted(pii.pattern_spans(text)) == sorted(plain_spans(text)), text


def test_personal_data_of_odd_rows(spark, odd_docs):
    added = [(50, 'mail ann@mail.example.org, token = "77ab19c3f0e2d4b58a61" and +1 (212) 555-0147.'), (51, "1" * 50_000), (52, "a" * 200_000)]
    docs = odd_docs.select("doc_id", "text").unionByName(spark.createDataFrame(added, "doc_id long, text string"))
    found = {r.doc_id: [(s.kind, s.exact) for s in r.spans] for r in pii.find_personal_data(docs).collect()}
    assert found.pop(50) == [("email", True), ("secret", False), ("phone", True)]
    assert not any(spans for doc, spans in found.items() if doc != 51)
    clean = {r.doc_id: r.text for r in pii.mask_personal_data(docs).collect()}
    assert clean[50] == 'mail <EMAIL>, token = "<SECRET>" and <PHONE>.' and clean[1] is None and clean[3] == "one two"


def test_chain_model_decodes_like_exhaustive_search():
    from itertools import product

    model, rng = pii.shape_model(), np.random.default_rng(4)
    scores = rng.normal(0, 3, (60, len(model.labels)))
    ends = np.arange(4, 61, 4)
    found = model.decode(scores, ends)
    for end in ends:
        own = scores[end - 4:end]
        value = lambda path: own[range(4), path].sum() + sum(model.moves[a, b] for a, b in zip((0, *path), (*path, 0)))
        assert tuple(found[end - 4:end]) == max(product(range(len(model.labels)), repeat=4), key=value)


def test_quality_scores_hold_on_unseen_documents(spark):
    """Bad texts shout; toxic ones hold one of a few words that stand for insults."""
    rng, rows = random.Random(6), []
    for k in range(1500):
        words = prose(1000 + k, rng.randint(30, 200)).split()
        good, toxic = rng.random() < 0.7, rng.random() < 0.25
        if toxic:
            words[rng.randrange(len(words))] = rng.choice(["zorg", "blarf", "snig"])
        text = " ".join(words) if good else " ".join(w.upper() + "!!" for w in words)
        rows.append((k, text, rng.choice("ab"), "s", len(text), int(good), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, quality int, toxic int")
    docs, labels = table.drop("quality", "toxic"), table.where("doc_id < 800").select("doc_id", "quality", "toxic")
    odd = spark.createDataFrame([(9001, None, None, None, None), (9002, "", "a", "s", 0)], docs.schema)
    found = {r.doc_id: r for r in quality.score_documents(docs.unionByName(odd), labels).collect()}
    right = [(found[r[0]].quality_score > 0.5) == r[5] and (found[r[0]].toxic_score > 0.5) == r[6] for r in rows[800:]]
    assert np.mean(right) > 0.95 and {9001, 9002} <= found.keys()
    assert all(r.quality_score is None for r in quality.score_documents(docs.limit(3), labels.limit(0)).collect())
    assert quality.score_documents(docs.limit(0), labels).count() == 0
