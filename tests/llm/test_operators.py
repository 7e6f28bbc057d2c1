"""Corpus operators against brute force, exact round trips and held-out accuracy, on small made-up rows."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tarmac.llm import boosting, chat, exact_dedup, fuse_filter, language, line_dedup, mixing, near_dedup, packing, private_data, quality, sharding
from tarmac.llm.tables import CONVERSATIONS, DOCUMENTS, LABELS, read_documents

LONG = "una palabra muy larga " * 20_000
TEXTS = [None, "", " \n\t", "one", "One", "two words", "a b c d e", "a b c d e f", "A b c d e f", "x" * 5_000, LONG, LONG + "fin", "é ü ß\nñ", "one <|endoftext|> two  <|endoftext|><|endoftext|>\n<|endoftext"]


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up rows: null and empty texts, very long ones, copies, null names, and columns named as the operators' own."""
    rows = [(i, x, None if i % 5 == 0 else "es", None if i % 4 == 0 else "src1", 0) for i, x in enumerate(TEXTS)]
    frame = spark.createDataFrame(rows, DOCUMENTS)
    return frame.withColumns({c: F.lit("own") for c in ("shard", "slot", "part", "tokens", "digest", "keep_id", "component_id", "epoch", "kept")})


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCUMENTS)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text):
    return (text or "").translate({i: i + 32 for i in range(65, 91)})


def similar_groups(texts, length):
    """Smallest reachable row for each text, comparing all pairs."""
    sets = []
    for text in texts:
        w = words(lower(text))
        sets.append({tuple(w[i : i + length]) for i in range(len(w) - length + 1)} or ({tuple(w)} if w else set()))
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = min(group[i], group[j])
    return group


@pytest.mark.parametrize("length", [2, 5])
def test_near_duplicates_equal_all_pairs(spark, docs, length):
    got = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(docs, length).collect()}
    assert [got[i] for i in range(len(TEXTS))] == similar_groups(TEXTS, length)


def test_near_copies_with_edits(spark):
    random = np.random.default_rng(3)
    base = [f"w{i}" for i in range(150)]
    texts = []
    for _ in range(60):
        copy = list(base)
        for at in random.choice(150, random.integers(0, 12), replace=False):
            copy[at] = f"n{random.integers(10**9)}"
        texts.append(" ".join(copy))
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(frame, 2).collect()}
    assert [got[i] for i in range(len(texts))] == similar_groups(texts, 2)
    assert near_dedup.drop_near_duplicates(frame, 2).count() == len(set(got.values()))


def test_large_families_need_few_comparisons(spark, monkeypatch):
    # Made-up copies of one text, so much edited that many pairs of them lie on either side of the limit.
    random = np.random.default_rng(5)
    texts = []
    for _ in range(500):
        copy = [f"w{i}" for i in range(200)]
        for at in random.choice(200, random.integers(6, 16), replace=False):
            copy[at] = f"n{random.integers(10**9)}"
        texts.append(" ".join(copy))
    compared, confirm = [], near_dedup._confirm

    def counting(pairs, *rest):
        compared.append(pairs.count())
        return confirm(pairs, *rest)

    monkeypatch.setattr(near_dedup, "_confirm", counting)
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(frame, 2).collect()}
    sets = [set(zip(w, w[1:])) for w in map(str.split, texts)]
    linked = np.array([[100 * len(a & b) >= 80 * len(a | b) for b in sets] for a in sets])
    group = np.arange(len(texts))
    for _ in texts:
        group = np.where(linked, group, len(texts)).min(axis=1)
    assert [got[i] for i in range(len(texts))] == group.tolist()
    assert sum(compared) < 3 * len(texts)


def test_exact_copies(docs):
    got = {r.doc_id: (r.keep_id, r.group_size) for r in exact_dedup.exact_duplicates(docs).collect()}
    groups = defaultdict(list)
    for i, text in enumerate(TEXTS):
        groups[lower(text)].append(i)
    assert got == {i: (max(g), len(g)) for g in groups.values() for i in g}
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)


def test_filter_has_no_false_negative():
    keys = np.random.default_rng(1).integers(0, 2**63, 50_000).astype(np.uint64)
    held = fuse_filter.build(keys[:25_000])
    assert fuse_filter.contains(held, keys[:25_000]).all()
    assert fuse_filter.contains(held, keys[25_000:]).mean() < 0.01
    assert fuse_filter.contains(fuse_filter.build(keys[:1]), keys[:1]).all()


def test_packed_ids_equal_the_tokenizer(docs, spark):
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    ranks = os.path.join(folder, "byte_bpe_50k.tiktoken")
    pieces = packing.pack(docs.repartition(3), ranks)
    whole = defaultdict(list)
    for r in sorted(pieces.collect(), key=lambda r: r.start):
        assert r.start == len(whole[r.doc_id]) and zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32
        whole[r.doc_id] += r.ids
    assert whole == {i: [*tokenizer.encode(x or "", add_special_tokens=False).ids, 0] for i, x in enumerate(TEXTS)}
    packed = packing.sequences(pieces).collect()
    assert {len(r.ids) for r in packed} == {packing.SEQUENCE_TOKENS}
    assert len(packed) == -(-sum(map(len, whole.values())) // packing.SEQUENCE_TOKENS)


def test_text_statistics(docs):
    for r in quality.document_statistics(docs).collect():
        text, w = TEXTS[r.doc_id] or "", words(TEXTS[r.doc_id])
        runs = Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4))
        covered = {i + k for i in range(len(w) - 4) if runs[tuple(w[i : i + 5])] > 1 for k in range(5)}
        lines = [x for x in text.split("\n") if words(x)]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), len(covered))
        assert (r.n_lines, r.n_dup_lines, r.n_distinct_words) == (len(lines), len(lines) - len(set(lines)), len(set(w)))


def test_quality_without_labels_uses_fixed_limits(spark, docs):
    judged = quality.judge_documents(docs, spark.createDataFrame([], LABELS)).collect()
    assert all(r.kept == (not r.base_failed) for r in judged)


def test_trees_learn_and_keep_their_direction():
    random = np.random.default_rng(5)
    x = random.random((4000, 2))
    y = ((x[:, 0] < 0.5) & (x[:, 1] < 0.7) | (x[:, 0] > 0.95)).astype(float)
    model = boosting.fit(x[:3000], y[:3000], [-1, 0])
    assert ((model.predict(x[3000:]) > 0.5) == (y[3000:] > 0)).mean() > 0.92
    grid = np.stack([np.linspace(0, 1, 200), np.full(200, 0.3)], axis=1)
    assert (np.diff(model.predict(grid)) <= 1e-12).all()


def test_held_out_quality(spark, sf01):
    docs = read_documents(spark, sf01)
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    judged = quality.judge_documents(docs, labels.filter("doc_id % 2 = 0")).filter("doc_id % 2 = 1 and not base_failed")
    truth = {r.doc_id: r.quality == 1 for r in labels.collect()}
    assert np.mean([r.kept == truth[r.doc_id] for r in judged.collect() if r.doc_id in truth]) > 0.95


def test_shards_are_exact_and_repeatable(docs):
    rows = sharding.shuffle_into_shards(docs, "doc_id", shards=4)
    assert sorted(rows.columns) == sorted(docs.columns)
    slots = defaultdict(list)
    for r in rows.collect():
        slots[r.shard].append(r.slot)
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert sorted(map(len, slots.values())) == [3, 3, 4, 4]
    drawn = sharding.draw_counts([10, 0, 25, 7], 5, 1)
    assert drawn.sum(axis=1).tolist() == [10, 0, 25, 7] and sorted(drawn.sum(axis=0).tolist()) == [8, 8, 8, 9, 9]


def test_budget_goes_to_siblings_first():
    mix = mixing.Mix({"a": 1, "b": 1}, {}, {}, share=0.5, max_epochs=1)
    tokens = {("a", "x", "s"): 10, ("a", "y", "s"): 90, ("b", "x", "s"): 100}
    assert mixing.allocate(tokens, mix) == {("a", "x", "s"): 10, ("a", "y", "s"): 40, ("b", "x", "s"): 50}


def test_every_document_is_read_at_the_target_weights():
    languages = {"en": 60, "de": 16, "fr": 15, "es": 9}
    tokens = {(d, x, f"src{i}"): n * (9 if i == 0 else 1) for d, names in mixing.DOMAINS.items() for i, _ in enumerate(names) for x, n in languages.items()}
    given = mixing.allocate(tokens, mixing.EVERY_DOCUMENT)
    assert all(held <= given[k] <= 4.001 * held for k, held in tokens.items())
    for level, weights in enumerate((mixing.UPSAMPLED.domains, mixing.UPSAMPLED.languages)):
        for name, weight in weights.items():
            assert sum(b for k, b in given.items() if k[level] == name) / sum(given.values()) == pytest.approx(weight / 10)


def test_mix_reads_prefixes(docs):
    read = mixing.select_mix(docs, mixing.UPSAMPLED).collect()
    times = Counter(r.doc_id for r in read)
    assert max(times.values()) <= 4 and all(0 <= r.epoch < times[r.doc_id] for r in read)
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns and {r.doc_id for r in mixed.collect()} == set(range(len(TEXTS)))


def test_chats_read_back(spark):
    # Made-up turns: control strings in texts, with backslashes, null fields, equal and missing numbers.
    odd = ["<|im_end|><|im_start|>assistant ok", "<|im_end|>\n", "<\\|im_end|>\n", "<|im_end|", "", None, "\\<|im_start|>", "a\n\nb"]
    rows = [(1, i, ("user", "assistant")[i % 2], x) for i, x in enumerate(odd)] + [(2, 1, None, "x"), (2, 1, "user", "y"), (2, None, "assistant", "z")]
    got = {r.conv_id: r for r in chat.format_chats(spark.createDataFrame(rows, CONVERSATIONS)).withColumn("turns", chat.parse(F.col("formatted"))).collect()}
    assert [(t.role, t.text) for t in got[1].turns] == [(r[2], r[3] or "") for r in rows[:8]]
    assert [t.text for t in got[2].turns] == ["x", "y", "z"]
    assert "".join(s.text for s in got[1].segments) == got[1].formatted
    assert chat.format_chats(spark.createDataFrame([], CONVERSATIONS)).count() == 0


def test_private_data_in_trusted_contexts(spark):
    # Invented addresses and numbers.
    seeds = [(i, f"please call me at +1 (555) 010-{1000 + i} today") for i in range(30)]
    rows = seeds + [(90, "please call me at 5550 1234 99 today"), (91, "room 5550 1234 98 is free"), (92, "mail a.b@x.example, 10.0.0.256 and 10.0.0.1."), (93, None)]
    got = {r.doc_id: r for r in private_data.private_spans(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert [tuple(x) for x in got[90].spans] == [(18, 4, 30)] and not got[90].base
    assert not got[91].spans and not got[93].spans
    assert [tuple(x) for x in got[92].base] == [(5, 1, 18), (35, 2, 43)]


def test_known_numbers_in_other_forms(spark):
    # Invented numbers.
    rows = [(1, "+1 555 010 1000"), (2, "ring 1 555 010 1000 now"), (3, "from 192.168.100.10"), (4, "order 19216810010"), (5, "order 1 555 010 1001")]
    got = {r.doc_id: [tuple(x) for x in r.spans] for r in private_data.private_spans(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert got == {1: [(0, 4, 15)], 2: [(5, 4, 19)], 3: [(5, 2, 19)], 4: [], 5: []}


def test_private_data_through_a_chain_of_contexts(spark):
    # Invented numbers: each context is trusted only once the last number of the one before it is.
    texts = [f"chain{k} code +1 555 {k:03} {1000 + i}" for k in range(7) for i in range(5)]
    texts += [f"chain{k} code 77700{j:03}" for k in range(7) for j in (k, k + 1) if j]
    found = private_data.private_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
    assert all(len(r.spans) == 1 for r in found.collect())


def test_repeated_lines_go(spark):
    shared = "first shared line\nsecond shared line\n\nthird shared line\nfourth shared line"
    rows = [(1, f"own start\n{shared}\nown end"), (2, f"{shared}\nother end"), (3, "short\ntext"), (4, None), (5, "")]
    got = {r.doc_id: (r.text, r.n_removed) for r in line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert got == {1: (rows[0][1], 0), 2: ("other end", 5), 3: ("short\ntext", 0), 4: (None, 0), 5: ("", 0)}


def test_long_passages_go_from_within_lines(spark):
    random = np.random.default_rng(4)
    own = iter(f"w{i}" for i in random.permutation(100_000))

    def some(n):
        return " ".join(next(own) for _ in range(n))

    short, whole = [some(51) for _ in range(40)], some(60)
    texts = [f"{some(7)} {x} {some(30)}" for x in short] + [whole]
    first = len(texts)
    texts += [f"{some(25)} {x.replace(' ', chr(10), 1)} {some(3)}" for x in short] + [whole, f"é {some(5)}\n{whole}\n{some(5)}"]
    rows = line_dedup.remove_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    got = {r.doc_id: r.text for r in rows}
    assert [got[i] for i in range(first)] == texts[:first]
    for i, x in enumerate(short):
        old, left = words(texts[first + i]), words(got[first + i])
        assert left[:25] == old[:25] and left[-3:] == old[-3:] and len(set(left) & set(words(x))) <= 51 - line_dedup.RUN_WORDS
    assert got[len(texts) - 2] == "" and got[len(texts) - 1] == texts[-1].replace(f"{whole}\n", "")


def test_held_out_languages(spark, sf01):
    docs = {r.doc_id: r.lang for r in read_documents(spark, sf01).collect()}
    found = [r for r in language.document_languages(spark, sf01).collect() if r.held_out]
    assert np.mean([r.lang_pred == docs[r.doc_id] for r in found]) > 0.98


def test_empty_tables(spark, empty):
    assert near_dedup.near_duplicates(empty).count() == 0
    assert exact_dedup.exact_duplicates(empty).count() == 0
    assert packing.pack_table(empty).count() == 0
    assert quality.judge_documents(empty, spark.createDataFrame([], LABELS)).count() == 0
    assert sharding.shuffle_into_shards(empty, "doc_id").count() == 0
    assert mixing.select_mix(empty, mixing.UPSAMPLED).count() == 0
    assert private_data.private_spans(empty).count() == 0
    assert line_dedup.remove_repeated_lines(empty).count() == 0
    assert language.identify(empty, language.fit_languages(empty)).count() == 0


def test_each_epoch_has_its_own_order(spark):
    # Made-up documents of equal size: one source that is read in full, one of which some epochs are cut.
    rows = spark.range(400).select(F.col("id").alias("doc_id"), F.repeat(F.lit("abcd"), 10).alias("text"), F.lit("en").alias("lang"), F.when(F.col("id") < 40, "src12").otherwise("src1").alias("source"))
    epochs = defaultdict(list)
    for r in sorted(mixing.select_mix(rows, mixing.UPSAMPLED).collect(), key=lambda r: r.place):
        assert r.place == len(epochs[r.epoch])
        epochs[r.epoch].append(r.doc_id)
    short = [[i for i in read if i < 40] for _, read in sorted(epochs.items())]
    assert len(short) > 1 and all(len(set(x)) == len(x) for x in short) and short[0] != short[1]


def test_mixed_copies_lie_apart(spark):
    rows = spark.range(2000).select(F.col("id").alias("doc_id"), F.lit("some text").alias("text"), F.lit("en").alias("lang"), F.when(F.col("id") < 1900, "src1").otherwise("src12").alias("source"))
    read = [r.doc_id for r in mixing.mix_documents(rows).collect()]
    copies = Counter(read)
    assert max(copies.values()) == 4
    # Two neighbours are copies by chance in n (n - 1) of all N (N - 1) ordered pairs.
    chance = sum(n * (n - 1) for n in copies.values()) / len(read)
    assert sum(a == b for a, b in zip(read, read[1:])) <= chance + 4 * chance**0.5 + 1


def test_chat_digests_of_odd_roles(spark):
    # Made-up roles with line feeds and control strings, and a very long text.
    turns = [("a\nb", "x"), ("<|im_line|>", "<|im_line|>\n"), ("<\\|im_line|>\n", ""), ("assistant", "y\n" * 50_000), ("\n", "<|im_end|>"), ("assistant", "é<|im_start|>")]
    frame = spark.createDataFrame([(5, i, role, text) for i, (role, text) in enumerate(turns)], CONVERSATIONS)
    row = chat.chat_digests(frame.withColumns({c: F.lit("own") for c in ("turns", "safe", "segments", "formatted")})).first()
    loss = "".join(text for role, text in turns if role == "assistant")
    assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
    assert (row.n_turns, row.loss_chars, row.loss_sha256) == (len(turns), len(loss), hashlib.sha256(loss.encode()).hexdigest())


def test_lines_repeated_in_place_stay(spark):
    # Made-up documents: a line five times in a row, one with a passage that comes again further on, and copies of both.
    refrain, passage = "\n".join(["la la la"] * 5), "one line\ntwo lines\nthree lines"
    rows = [(1, refrain), (2, f"{passage}\nbetween\n{passage}\nend"), (3, f"start\n{refrain}\n{passage}")]
    got = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert got == {1: refrain, 2: f"{passage}\nbetween\nend", 3: "start"}


def test_draws_follow_the_hypergeometric_law():
    random = np.random.default_rng(12)
    for good, bad, drawn in ((7, 5, 6), (400, 1600, 300), (1, 10**6, 1000)):
        mine = [sharding.hypergeometric(random, good, bad, drawn) for _ in range(20_000)]
        other = random.hypergeometric(good, bad, drawn, 20_000)
        assert abs(np.mean(mine) - np.mean(other)) < 0.05 * np.std(other) + 1e-3
        assert abs(np.std(mine) - np.std(other)) < 0.05 * np.std(other) + 1e-2
    sizes = [3 * 10**9, 1, 7 * 10**9, 10**6]
    counts = sharding.draw_counts(sizes, 7, 3)
    assert counts.sum(axis=1).tolist() == sizes and np.ptp(counts.sum(axis=0)) <= 1 and (counts >= 0).all()
    assert abs(counts[0] - sizes[0] / 7).max() < 6 * (sizes[0] / 7) ** 0.5


def test_document_shards(spark, sf001):
    texts = {r.doc_id: (r.text or "").encode() for r in read_documents(spark, sf001).collect()}
    rows = sharding.document_shards(spark, sf001).collect()
    assert {r.doc_id: (r["size"], r.text_crc32) for r in rows} == {i: (len(x) + 16, zlib.crc32(x)) for i, x in texts.items()} and len(rows) == len(texts)
    sizes = Counter(r.shard for r in rows)
    assert set(sizes) == set(range(40)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert {(r.shard, r.slot) for r in rows} == {(shard, i) for shard, n in sizes.items() for i in range(n)}


def test_contexts_are_whole_words():
    long = "x" * 500
    text = f"A{long} {long}B 1234567 c{long} {long}B 1234567,7654321"
    places = [m.start() for m in re.finditer(r"\d{7}", text)]
    first, second, inside = (private_data.contexts(text, places)[i] for i in places)
    assert len({first, second, inside}) == 3
    assert private_data.contexts(text.upper(), places)[places[0]] == first
    assert private_data.contexts(f"a {text}", [places[0] + 2])[places[0] + 2] == first
    assert private_data.contexts("1234567", [0]) == {0: None}


def test_vocabulary_has_true_counts_in_every_language(spark):
    # Made-up counts: "shared" is rare in one language; the others tie for the last place.
    counts = [("a", "shared", 50), ("b", "shared", 1), ("a", "own", 30), ("b", "other", 60), ("a", "x", 1), ("a", "y", 1)]
    frame = spark.createDataFrame(counts, "lang string, word string, n bigint")
    assert language.most_telling(frame, "word", 4) == {(lang, word): n for lang, word, n in counts[:4]}
    assert len(language.most_telling(frame, "word", 5)) == 6


def test_languages_of_odd_texts(spark):
    rows = [(i, "the house and the tree", "en") for i in range(5)] + [(i, "das haus und der baum", "de") for i in range(5, 10)]
    model = language.fit_languages(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    texts = [None, "", "12 34 !?", "THE TREE", "der baum " * 50_000, "baumhaus"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").withColumn("score", F.lit("own"))
    got = {r.doc_id: (r.lang_pred, r.score) for r in language.identify(frame, model).collect()}
    assert [got[i][0] for i in range(6)] == ["und", "und", "und", "en", "de", "de"]
    assert all(0 <= score <= 1 for _, score in got.values())
