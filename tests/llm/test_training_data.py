"""Operators for training data against brute-force versions, on small made-up texts with odd rows."""

import hashlib
import os
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from bankmart.llm import (bpe, embeddings, forced, langid, packing, pii, quality_model, quality_rules, queries, sharding,
                          simhash, tagger, token_counts)

SCHEMA = "doc_id bigint, text string, lang string, length string, label string, _key string"
ODD = ["", None, " \n\t ", "a", "A.", "'s 'll don't 12½ ''x", "ΑΣ İ é \x1c\x85 日本 😀", "<|endoftext|>x<|startoftext|>",
       "same words again " * 40, "ab" * 3000, "7" * 3000 + "@", "word " * 3]
WORDS = {"en": "the of and to in is that with river stone walking yellow under bridge".split(),
         "de": "der die und nicht mit sich auf fluss stein laufen gelbe unter brücke zwischen".split()}


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sentence(random, lang, words):
    return " ".join(random.choice(WORDS[lang], words)) + "."


@pytest.fixture(scope="module")
def texts():
    random = np.random.default_rng(3)
    plain = [sentence(random, "en" if i % 2 else "de", 60 + i) for i in range(24)]
    near = [plain[1] + " more", plain[1], plain[1].replace("river", "stream", 1)]
    return [*ODD, *plain, *near]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None, "x", "y", "z") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5]], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_every_code_point_is_cut_as_the_library_does(name):
    library, own = Tokenizer.from_file(vocabulary(name)), bpe.Encoder(vocabulary(name))
    lines = ["".join(f"a{chr(c)}1 {chr(c)}!" for c in range(start, start + 64) if not 0xD800 <= c < 0xE000)
             for start in range(0, 0x20000, 64)]
    for line, got in zip(lines, own.encode(lines)):
        assert got.tolist() == library.encode(line, add_special_tokens=False).ids, hex(ord(line[1]) if line else 0)


@pytest.mark.parametrize("make, name", [(bpe.Encoder, "byte_bpe_50k.json"), (forced.forced_encoder, "word_bpe_49k.json")])
def test_long_words_with_equal_hashes_keep_their_own_tokens(make, name):
    # Made up: a word of two letters in an order (Thue-Morse) in which it and its mirror image have one polynomial hash.
    library, own, order = Tokenizer.from_file(vocabulary(name)), make(vocabulary(name)), [0]
    while len(order) < 2048:
        order += [1 - x for x in order]
    lines = ["".join(letters[x] for x in order) for letters in ("qe", "eq", "ab", "ba", "qe")]
    for _ in range(2):
        assert [x.tolist() for x in own.encode(lines)] == [library.encode(x, add_special_tokens=False).ids for x in lines]
        assert own.counts([" ".join(lines)])[0] == len(library.encode(" ".join(lines), add_special_tokens=False).ids)


def test_a_text_of_very_many_different_words_is_encoded():
    # Made up: more words than a worker's table has places for.
    own = bpe.Encoder(vocabulary("byte_bpe_50k.json"))
    text = " ".join(np.char.mod("%x", np.arange(1_100_000) * 7919).tolist()).translate(str.maketrans("0123456789", "ghijklmnop"))
    library = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    assert own.counts([text])[0] == len(library.encode(text, add_special_tokens=False).ids)


def test_tokens_match_the_library_and_decode(docs, texts):
    path = vocabulary("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    found = docs.select("doc_id", forced.encode(path)("text").alias("ids"), forced.round_trip_digests(path)("text").alias("d"))
    for row in found.withColumn("back", forced.decode(path)("ids")).collect():
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        back = library.decode(ids, skip_special_tokens=False)
        assert (row.ids, row.back) == (ids, back)
        assert row.d.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row.d.decoded_sha256 == hashlib.sha256(back.encode()).hexdigest()


def test_token_counts(docs, texts, none):
    path = vocabulary("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    rows = token_counts.token_counts(docs, path).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        want = len(library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids)
        assert (row.n_tokens, row.over_limit) == (want, want > 512)
    assert token_counts.token_counts(none, path).count() == 0


def test_packing_holds_every_token_once(docs, texts, none):
    path = vocabulary("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    rows, sequences, lengths = packing.packed(docs, path, window=128).collect(), defaultdict(list), Counter()
    for row in rows:
        ids = [*library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids, 0]
        assert row.doc_tokens == len(ids)
        assert row.ids == ids[row.start:row.start + row.length] and len(row.ids) == row.length
        sequences[row.sequence_id].append((row.offset, row.length))
        lengths[row.doc_id] += row.length
    for pieces in sequences.values():
        ends = np.cumsum([length for _, length in sorted(pieces)])
        assert [offset for offset, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 128
    assert lengths[0] == 1 and packing.packed(none, path).count() == 0


def test_packing_digests_are_those_of_the_tokens(spark, docs, texts, scratch):
    docs.write.parquet(f"{scratch}/documents.parquet")
    library, rows = Tokenizer.from_file(vocabulary("byte_bpe_50k.json")), queries.packed_documents(spark, scratch).collect()
    assert {row.doc_id for row in rows} == set(range(len(texts)))
    for row in rows:
        ids = [*library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids, 0]
        assert row.ids_crc32 == zlib.crc32(np.array(ids[row.start:row.start + row.length], "<u4").tobytes())


def test_packing_plan_equals_placing_pieces_one_by_one():
    random = np.random.default_rng(1)
    for _ in range(30):
        lengths = random.integers(1, 33, 60).tolist()
        rooms: list[int] = []
        for length in sorted(lengths, reverse=True):
            fits = [i for i, room in enumerate(rooms) if room >= length]
            best = min(fits, key=rooms.__getitem__) if fits else len(rooms)
            rooms[best:best + 1] = [(rooms[best] if fits else 32) - length]
        used = Counter()
        for length, _, pieces, first, each, _ in packing.best_fit_decreasing(Counter(lengths), 32):
            for i in range(pieces):
                used[first + i // each] += length
        assert sorted(32 - x for x in used.values()) == sorted(rooms)


def test_any_four_common_bytes_meet_in_a_posting():
    assert len(simhash.POSTINGS) == 20
    assert all(any(set(t) <= set(four) for t in simhash.POSTINGS) for four in combinations(range(8), 4))


def slow_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_components(ids, near):
    label = {i: i for i in ids}
    while True:
        new = {i: min(label[j] for j in ids if near(i, j)) for i in ids}
        if new == label:
            return label
        label = new


def test_near_duplicate_documents(docs, texts, none):
    codes = {i: slow_fingerprint(t) for i, t in enumerate(texts)}
    want = slow_components(list(codes), lambda i, j: (codes[i] ^ codes[j]).bit_count() <= 4)
    for row in simhash.near_duplicates(docs, block=4).collect():
        assert (row.fingerprint, row.component_id) == (f"{codes[row.doc_id]:016x}", want[row.doc_id])
    assert simhash.near_duplicates(none).count() == 0


def test_large_groups_of_close_fingerprints(spark):
    from bankmart.llm.neighbours import links

    random = np.random.default_rng(5)
    codes = np.unique(np.concatenate([np.bitwise_xor.accumulate(1 << random.integers(0, 40, 300)), random.integers(0, 1 << 40, 300)]))
    rows = spark.createDataFrame([(7, int(c)) for c in codes], "k bigint, fingerprint bigint")
    edges = links(rows, "k", "fingerprint", 64, simhash._near(4, 4)).collect()
    root = np.arange(len(codes))
    from bankmart.llm.neighbours import join
    at = {int(c): i for i, c in enumerate(codes)}
    join(root, np.array([at[e.src] for e in edges]), np.array([at[e.dst] for e in edges]))
    want = slow_components(range(len(codes)), lambda i, j: int(codes[i] ^ codes[j]).bit_count() <= 4)
    assert root.tolist() == [want[i] for i in range(len(codes))]


def test_near_duplicate_embeddings(spark):
    random = np.random.default_rng(2)
    base = random.normal(size=(40, 16))
    close = base[0] + random.normal(size=(60, 16)) * 0.15
    odd = [None, [], [0.0] * 16, [1.0, None] * 8, [float("nan")] * 16, [1.0, 2.0], [2.0, 4.0], [float("inf")] * 16]
    vectors = [*odd, *base.tolist(), *close.tolist(), base[3].tolist(), (3 * base[3]).tolist()]
    rows = spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>, rep string")

    def near(i, j):
        a, b = vectors[i], vectors[j]
        if i == j:
            return True
        if not a or not b or len(a) != len(b) or None in a or None in b or not np.isfinite([*a, *b]).all() or not any(a) or not any(b):
            return False
        return np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b) >= 0.9

    want = slow_components(range(len(vectors)), near)
    for row in embeddings.near_duplicates(rows, block=16).collect():
        links = sum(near(row.vec_id, j) for j in range(len(vectors))) - 1
        assert (row.n_links, row.component_id, row.kept) == (links, want[row.vec_id], want[row.vec_id] == row.vec_id), row


def test_shards_are_even_and_repeatable(docs, texts, none):
    rows = sharding.sharded(docs, shards=5).collect()
    slots = defaultdict(list)
    for row in rows:
        slots[row.shard].append(row.slot)
    assert Counter(row[:-2] for row in rows) == Counter(map(tuple, docs.collect()))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1 and len(rows) == len(texts) + 1
    assert sorted(rows) == sorted(sharding.sharded(docs.repartition(7), shards=5).collect())
    assert sharding.sharded(none).count() == 0


def test_queries_accept_any_extra_column(spark, scratch):
    rows = spark.range(9).selectExpr("id AS doc_id", "concat('mail a', id, '@example.org') AS text", "id AS shard", "'x' AS slot", "id AS row_number",
                                     "id AS s", "id AS b", "id AS `a.b`", "id AS _bucket", "map('k', id, 'j', 1L) AS m")
    rows.write.parquet(f"{scratch}/documents.parquet")
    found = sharding.sharded(rows, shards=2).collect()
    assert {r.doc_id: (r.row_number, r["a.b"], r.m) for r in found} == {i: (i, i, {"k": i, "j": 1}) for i in range(9)}
    assert sorted((r.shard, r.slot) for r in found) == [(0, i) for i in range(5)] + [(1, i) for i in range(4)]
    assert queries.document_shards(spark, scratch).count() == 9
    assert {r.n_email for r in queries.personal_data_spans(spark, scratch).collect()} == {1}


def test_shards_hold_whole_rows_that_share_id_and_text(spark):
    rows = [(None, "same text", lang) for lang in ("en", "de", None, "en")]
    found = sharding.sharded(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"), shards=2).collect()
    assert Counter((r.doc_id, r.text, r.lang) for r in found) == Counter(rows)
    assert sorted((r.shard, r.slot) for r in found) == [(0, 0), (0, 1), (1, 0), (1, 1)]


def test_shard_digests_are_those_of_the_texts(spark, docs, texts, scratch):
    docs.write.parquet(f"{scratch}/documents.parquet")
    rows = queries.document_shards(spark, scratch).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        text = (texts[row.doc_id] or "").encode()
        assert (row.size, row.text_crc32) == (len(text) + 1, zlib.crc32(text))


@pytest.mark.parametrize("count", [1, 2, 3, 10, 97, 1000])
def test_the_shuffle_is_a_permutation(spark, count):
    numbers = spark.range(count).withColumn("p", sharding.permuted(spark, F.col("id"), count))
    assert sorted(r.p for r in numbers.collect()) == list(range(count))


def test_quality_rules(docs, texts):
    for row in quality_rules.assessed(docs).collect():
        text = texts[row.doc_id] or ""
        words = [w.decode() for w in text.encode().split()]
        windows, covered = Counter(zip(words, words[1:], words[2:])), set()
        for i in range(len(words) - 2):
            if windows[words[i], words[i + 1], words[i + 2]] > 1:
                covered |= {i, i + 1, i + 2}
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert row.base_failed == (len(words) < 50 or 2 * len(covered) > len(words))
        assert not (row.base_failed and row.kept)


def test_stop_words_are_expected_only_where_they_are_known(spark):
    random = np.random.default_rng(5)
    russian = "река камень мост жёлтый вода город и в на под старый дом идёт человек утром".split()
    finnish = "joki kivi silta keltainen vesi kaupunki ja on alla vanha talo kulkee ihminen aamulla".split()
    salad = "river stone bridge yellow water town under old house walks person morning".split()
    numbers = [str(n) for n in range(100, 900)]
    cases = [(russian, "ru", True), (russian, None, True), (russian, "en", True), (finnish, "fi", True), (finnish, None, True),
             (salad, "en", False), (salad, "en-GB", False), (salad, None, False), (numbers, "ru", False), (numbers, None, False),
             (WORDS["en"], "en", True), (WORDS["en"], None, True)]
    rows = [(i, " ".join(random.choice(words, 80)), lang) for i, (words, lang, _) in enumerate(cases)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    assert {r.doc_id: r.kept for r in quality_rules.assessed(docs).collect()} == {i: kept for i, (*_, kept) in enumerate(cases)}
    labelled = docs.where("lang IS NOT NULL")
    assert {r.doc_id for r in corpus_pipeline.keep_running_text(spark, labelled, "").collect()} == {
        i for i, (_, lang, kept) in enumerate(cases) if lang and kept}


def test_languages_of_new_and_mixed_texts(spark, none):
    random = np.random.default_rng(4)
    rows = [(i, sentence(random, lang, 80), lang, "", "", "") for i in range(20) for lang in ("en", "de")]
    model = langid.trained(spark.createDataFrame(rows, SCHEMA))
    new = {1: ("en", sentence(random, "en", 50)), 2: ("de", sentence(random, "de", 50)), 3: ("und", None), 4: ("und", "12 !?"),
           5: ("en", sentence(random, "en", 300) + sentence(random, "de", 150))}
    frame = spark.createDataFrame([(i, text) for i, (_, text) in new.items()], "i int, text string")
    found = {r.i: r.l for r in frame.select("i", langid.language(model)("text").alias("l")).collect()}
    assert {i: x.lang_pred for i, x in found.items()} == {i: lang for i, (lang, _) in new.items()}
    assert sorted(found[5].languages) == ["de", "en"] and 0.5 < found[5].score < 0.8
    unlearned = langid.language(langid.trained(none))
    assert {r.l.lang_pred for r in frame.select(unlearned("text").alias("l")).collect()} == {"und"}


def test_quality_is_learned_without_bad_examples():
    random = np.random.default_rng(6)
    good = [sentence(random, "en", random.integers(40, 90)) for _ in range(200)]
    junk = [" ".join(w + "###" for w in sentence(random, "en", 60).split()) for _ in range(60)]
    model = quality_model.fit(quality_model.features(good[:80]), quality_model.features([*good[80:160], *junk[:30]]), 0.73)
    assert model.scores(quality_model.features(good[160:])).min() > 0.5 > model.scores(quality_model.features(junk[30:])).max()
    assert np.isfinite(model.scores(quality_model.features(["", " ", "x" * 5000]))).all()


def test_only_frequent_labels_are_learned(spark):
    random = np.random.default_rng(8)
    rows = [(sentence(random, lang, 60), lang) for _ in range(5) for lang in ("en", "de")]
    rows += [(sentence(random, "en", 5), f"made-up label {i}") for i in range(50)] + [(None, "fr")] * 9
    docs = spark.createDataFrame(rows, "text string, lang string")
    assert langid.trained(docs, languages=2).languages == ("de", "en")
    assert len(langid.trained(docs).languages) == 52


def test_languages_of_documents_that_were_not_learned_from(spark, scratch):
    random = np.random.default_rng(9)
    langs = ["en", "de"] * 60
    rows = [(i, sentence(random, lang, 60), lang) for i, lang in enumerate(langs)]
    rows = [(i, text, "de" if zlib.crc32(str(i).encode()) % 5 == 0 else lang) for i, text, lang in rows]  # wrong labels, never learned
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{scratch}/documents.parquet")
    found = queries.document_languages(spark, scratch).collect()
    assert {r.doc_id: r.held_out for r in found} == {i: zlib.crc32(str(i).encode()) % 5 == 0 for i in range(120)}
    assert {r.doc_id: r.lang_pred for r in found} == dict(enumerate(langs))


@pytest.mark.parametrize("bad_labels", [True, False])
def test_quality_of_documents_that_were_not_learned_from(spark, bad_labels):
    random = np.random.default_rng(7)
    texts = [sentence(random, "en", random.integers(40, 90)) for _ in range(900)]
    junk = np.arange(900) % 3 == 0
    texts = [" ".join(w + "###" for w in t.split()) if bad else t for t, bad in zip(texts, junk)] + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    labels = [(i, int(not bad)) for i, bad in enumerate(junk.tolist()) if i % 5 and (bad_labels or not bad)]
    model = quality_model.trained(docs.where("doc_id % 5 != 0"), spark.createDataFrame([*labels, (None, 1)], "doc_id int, quality int"))
    assert abs(model.prior - 2 / 3) < 0.1
    scores = {r.doc_id: r.s for r in docs.select("doc_id", quality_model.quality(model)("text").alias("s")).collect()}
    held_out = range(0, 900, 5)
    assert np.mean([(scores[i] < 0.3) == junk[i] for i in held_out]) > 0.95
    assert scores[900] == scores[901] and 0 <= scores[900] <= 1


def test_quality_without_rows_or_labels(spark):
    docs = spark.createDataFrame([], "doc_id int, text string")
    model = quality_model.trained(docs, spark.createDataFrame([], "doc_id int, quality int"))
    assert docs.select(quality_model.quality(model)("text")).collect() == []
    assert model.scores(quality_model.features(["any"])).tolist() == [quality_model.UNKNOWN_SHARE]


def test_personal_data_patterns():
    # Addresses and numbers made up for the test.
    text = "a.b@c.de, x@y @z.w 1.2.3.4 1.2.3.400, 4111 1111 1111 1111, 4111111111111112, +49 (30) 123-4567 +1 2"
    assert [(kind, text[a:b]) for kind, a, b in pii.base_spans(text)] == [
        ("email", "a.b@c.de"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"), ("phone", "+49 (30) 123-4567")]
    assert pii.base_spans("9" * 200_000 + "a" * 200_000 + "@") == []


def test_tagger_gradient_and_learning():
    random = np.random.default_rng(7)
    scores, moves, tags = random.normal(size=(6, 3, 4)), random.normal(size=(4, 4)), random.integers(0, 4, (3, 6))
    d_scores, d_moves, loss = tagger.crf_gradient(scores, moves, tags)
    for array, slope, at in ((scores, d_scores, (2, 1, 3)), (moves, d_moves, (1, 2))):
        array[at] += 1e-5
        assert (tagger.crf_gradient(scores, moves, tags)[2] - loss) / 1e-5 == pytest.approx(slope[at], abs=1e-3)
        array[at] -= 1e-5
    letters = random.integers(0, 5, (300, tagger.WINDOW)).astype(np.uint8)
    wanted = (letters == 3).astype(np.int8)
    assert (tagger.train(letters[:200], wanted[:200], 5, 2, steps=60).tags(letters[200:]) == wanted[200:]).mean() > 0.99


def test_tagged_spans_add_to_the_patterns(spark):
    random = np.random.default_rng(8)
    # Card numbers made up for the test; a valid check digit makes one regular.
    cards = ["4" + "".join(map(str, random.integers(0, 10, 14))) for _ in range(150)]
    valid = [next(c + str(d) for d in range(10) if pii._luhn(c + str(d))) for c in cards]
    rows = [(i, f"{sentence(random, 'en', 8)} {card} {sentence(random, 'de', 8)}") for i, card in enumerate(valid)]
    frame = spark.createDataFrame([*rows, (998, None), (999, "")], "doc_id bigint, text string")
    finder = pii.trained(frame)
    off = valid[0][:-1] + str((int(valid[0][-1]) + 1) % 10)
    assert finder.spans([f"walking with {off} under the bridge"])[0] == [("card", 13, 29, False)]
    hidden = {r.doc_id: r.t for r in frame.select("doc_id", pii.masked(finder)("text").alias("t")).collect()}
    assert all("<CARD>" in hidden[i] and valid[i] not in hidden[i] for i in range(150))
    assert hidden[998] is None and hidden[999] == ""
