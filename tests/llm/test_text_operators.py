"""Text operators against brute force, the tokenizer libraries and hand-made rows; all texts are made up."""

import hashlib
import math
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from aistrail.config import brief_shuffles
from aistrail.llm import (
    contamination, credentials, language, language_model, lines, near_duplicates, personal_data, pieces,
    quality, tokens,
)
from aistrail.llm.text import tokenizer_file

ODD_TEXTS = [None, "", " \n\t ", "x", "a  b\n\nc ", "é ß 漢字 👩‍👩‍👧 \x00", "word " * 3000, "z" * 30_000]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts, each twice under one id, with a null column and columns named like the operators' own."""
    rows = [(i, text, None, "en", i) for i, text in enumerate(ODD_TEXTS) for _ in range(2)]
    return spark.createDataFrame(rows, "doc_id long, text string, empty string, lang string, block long").cache()


@pytest.fixture(scope="session")
def prose(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").cache()


def texts_of(docs):
    return {row["doc_id"]: row["text"] for row in docs.select("doc_id", "text").collect()}


def test_personal_data_spans_and_checksums(spark):
    text = (
        "é mail a@b.c_d@e.f, host 1.2.3.4.5.6.7.8 not 256.1.1.1; card 4111 1111-1111 1111 not 4111 1111 1111 1112; "
        "call +1 (555) 123-4567. IBAN GB82 WEST 1234 5698 7654 32, not GB83 WEST 1234 5698 7654 32."
    )
    found = personal_data.find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    values = [(personal_data.KINDS[x.kind].name, text[x.start : x.end]) for x in found["found"]]
    assert values == [
        ("email", "a@b.c"), ("email", "_d@e.f"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8"), ("card", "4111 1111-1111 1111"),
        ("phone", "+1 (555) 123-4567"), ("iban", "GB82 WEST 1234 5698 7654 32"),
    ]
    assert [x.score for x in found["found"]][0] == pytest.approx(1.0)  # "mail" stands before it


def test_bank_accounts_end_before_the_next_word(spark):
    german, british = "DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432"  # the public specimen numbers
    texts = [f"{german} BIC COBADEFFXXX", f"{german} 2024-01-05", f"{british} A note", f"{german} {german}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in personal_data.find_personal_data(docs).collect():
        found = [texts[row.doc_id][x.start : x.end] for x in row.found if personal_data.KINDS[x.kind].name == "iban"]
        assert found == [[german], [german], [british], [german, german]][row.doc_id]


def test_very_long_runs_do_not_break_the_patterns(spark):
    text = "1" * 50_000 + " " + "1.2" * 20_000 + "a" * 50_000 + "@" + "b." * 20_000
    row = personal_data.summarise(
        personal_data.find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string"))
    ).first()
    assert row.n_email == 1 and row.n_card == 0


def test_entropy_windows_equal_direct_counting():
    text = "aaaabcdefgh0123zzzz9876ABCDEF"

    def entropy(part):
        return -sum(n / len(part) * math.log2(n / len(part)) for n in Counter(part).values())

    for window in (1, 5, 20, 40):
        size = min(window, len(text))
        direct = max(entropy(text[i : i + size]) for i in range(len(text) - size + 1))
        assert credentials.highest_entropy(text, window) == pytest.approx(direct)


def test_secret_kinds_and_allow_list():
    made_up = "wJ4rXUtnF3MI7K5MDENGbPxRfiCY2z"  # a made-up key
    text = f"Token: 'abcdefghijkl' AKIA{'Q7' * 8} {'0a' * 9} key {made_up} 123e4567-e89b-12d3-a456-426614174000"
    kinds = [credentials.KINDS[kind] for _, kind, _ in sorted(credentials.secret_spans(text))]
    assert kinds == ["assign", "access", "hex", "entropy"]
    assert not credentials.looks_random("EXAMPLE" + made_up)


def test_random_strings_of_one_kind_are_secrets():
    for made_up in ("qWzXvKpLmRtYbNcHsGdJ", "wkzqjxvbtmpfhyrgcdnl", "79302846159837402615"):  # made-up keys
        assert credentials.looks_random(made_up)
    for name in ("src/main/python/some_long-file", "getElementsByClassNameAndTag", "MAXIMUM_BUFFER_LENGTH_PX"):
        assert not credentials.looks_random(name)


def test_token_counts_equal_the_library(prose, odd_docs):
    from tokenizers import Tokenizer

    vocabulary = tokenizer_file("word_bpe_49k.json")
    whole = Tokenizer.from_buffer(vocabulary)
    texts = [*texts_of(prose).values(), *ODD_TEXTS[1:], "A<|endoftext|>b c<|ENDOFTEXT|> Don't ΑΣ Ａ é é.."]
    count = tokens.prefix_counter(vocabulary)
    for text in texts:
        assert (count(text) or [0])[-1] == len(whole.encode(text, add_special_tokens=False))
    for row in tokens.count_tokens(odd_docs, vocabulary, limit=10).collect():
        text = ODD_TEXTS[row.doc_id] or ""
        assert len(whole.encode(text[: row.fitting_chars], add_special_tokens=False)) <= 10
        assert row.over_limit == (row.n_tokens > 10)


def test_long_texts_without_spaces_fit_in_part(spark):
    from tokenizers import Tokenizer

    vocabulary = tokenizer_file("word_bpe_49k.json")
    whole = Tokenizer.from_buffer(vocabulary)
    texts = ["吾輩は猫である。名前はまだ無い。" * 50, "two words " + "Zm9vYmFyIGJheg" * 60, "é👩‍👩‍👧漢" * 80]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in tokens.count_tokens(docs, vocabulary, limit=100).collect():
        fitting = whole.encode(texts[row.doc_id][: row.fitting_chars], add_special_tokens=False)
        assert row.over_limit and 95 <= len(fitting) <= 100


def test_repeated_lines_equal_brute_force(prose, odd_docs):
    texts = texts_of(prose) | {10_000: "One shared LINE here \nown", 10_001: "\tone shared line here\nshort\nown text too"}
    docs = prose.sparkSession.createDataFrame(list(texts.items()), "doc_id long, text string")
    key = {code: code + 32 for code in range(65, 91)}
    holders = {}
    for doc_id, text in texts.items():
        for line in text.split("\n"):
            holders.setdefault(line.strip(" \t\n\v\f\r").translate(key), set()).add(doc_id)
    for row in lines.drop_repeated_lines(docs, counts=True).collect():
        kept = []
        for line in texts[row.doc_id].split("\n"):
            name = line.strip(" \t\n\v\f\r").translate(key)
            if len(name) < 10 or min(holders[name]) == row.doc_id:
                kept.append(line)
        assert row.text == "\n".join(kept) and row.n_lines - row.n_dropped == len(kept)
    same = lines.drop_repeated_lines(odd_docs)
    assert same.columns == odd_docs.columns and same.exceptAll(odd_docs).isEmpty()


def test_perfect_hash_is_minimal():
    keys = np.random.default_rng(3).integers(0, 2**63, (5000, 2)).astype(np.uint64)
    assert sorted(lines.PerfectHash(keys).numbers(keys)) == list(range(5000))


def test_language_model_is_normalised_and_beats_word_counts(prose, odd_docs):
    model = language_model.WordModel(np.arange(90, 0, -1))
    model.learn(*np.random.default_rng(1).integers(0, 90, (3, 5000)), rate=0.1, seed=1)
    for first, second in ((1, 1), (5, 70)):
        steps = model.log_probabilities(np.full(90, first), np.full(90, second), np.arange(90))
        assert np.exp(steps).sum() == pytest.approx(1, abs=1e-4)
    scores = language_model.score_documents(prose).where("held_out").agg(F.sum("base_score"), F.sum("score")).first()
    assert scores[1] > scores[0]
    rows = {row.doc_id: row for row in language_model.score_documents(odd_docs).collect()}
    assert rows[0].n_tokens == rows[1].n_tokens == 1


def test_learning_takes_little_memory_a_place():
    model = language_model.WordModel(np.ones(500))
    places = np.random.default_rng(1).integers(0, 500, (3, 300_000)).astype(np.int32)
    tracemalloc.start()
    model.learn(*places, rate=0.1, seed=1)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 36 * places.shape[1]


def test_log_totals_of_any_size():
    draw = np.random.default_rng(4)
    for scale in (0.1, 5, 100):
        vectors, table = draw.normal(0, scale, (300, 17)).astype(np.float32), draw.normal(0, 1, (40, 17)).astype(np.float32)
        expected = np.logaddexp.reduce(vectors.astype(float) @ table.T.astype(float), axis=1)
        assert np.allclose(language_model.log_totals(vectors, table), expected, rtol=1e-5, atol=1e-4)


def test_shuffle_files_go_only_inside_the_block(spark):
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key)
    with brief_shuffles(spark):
        assert spark.conf.get(key) == "true"
    assert spark.conf.get(key) == before


def test_base_scores_equal_plain_counting(spark, prose, monkeypatch):
    monkeypatch.setattr(language_model, "MOST_WORDS", 50)
    monkeypatch.setattr(language_model, "COUNTED_WORDS", 1000)
    texts = [(doc_id, [*(text or "").lower().split(), None]) for doc_id, text in texts_of(prose).items() if (text or "").isascii()]
    counts = Counter(word for doc_id, words in texts if zlib.crc32(str(doc_id).encode()) % 10 for word in words)
    rest = math.log10(counts.total() + 0.1 * (len(counts) + 1))
    expected = {doc_id: (len(words), sum(counts[word] > 0 for word in words), sum(math.log10(counts[word] + 0.1) - rest for word in words))
                for doc_id, words in texts}
    docs = prose.join(spark.createDataFrame([(doc_id,) for doc_id in expected], "doc_id long"), "doc_id", "left_semi")
    for row in language_model.score_documents(docs).collect():
        assert (row.n_tokens, row.n_known, row.train_tokens) == (*expected[row.doc_id][:2], counts.total())
        assert row.base_score == pytest.approx(expected[row.doc_id][2])


def test_language_model_without_documents(spark):
    assert language_model.score_documents(spark.createDataFrame([], "doc_id long, text string")).isEmpty()


def test_language_model_learns_what_follows_each_word(spark):
    ring = [f"w{n}" for n in range(200)] * 2  # made-up words that always follow each other in this order
    rows = [(i, " ".join(ring[i % 200 : i % 200 + 60])) for i in range(1000)]
    scores = language_model.score_documents(spark.createDataFrame(rows, "doc_id long, text string"))
    totals = scores.where("held_out").agg(F.sum("base_score"), F.sum("score")).first()
    assert totals[1] > 0.5 * totals[0]


def test_contamination_equals_brute_force(prose, data_root):
    items = contamination.benchmark(prose.sparkSession, f"{data_root}/sf0.001")

    def shingles(text):
        words = re.findall(r"[^\W_]+", (text or "").lower())
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}

    wanted = {item: held for item, text in items.select("item_id", "text").collect() if (held := shingles(text))}
    expected = {
        (doc_id, item)
        for doc_id, text in texts_of(prose).items()
        for own in [shingles(text)]
        for item, held in wanted.items()
        if len(held & own) >= 0.8 * len(held)
    }
    found = contamination.find_contamination(prose, items).collect()
    assert {(row.doc_id, row.item_id) for row in found} == expected and expected


def test_short_items_are_found_as_a_run_of_words(spark):
    docs = spark.createDataFrame([(1, "So: what is it, then?"), (2, "what it is"), (3, None), (4, "it is so")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "What is it?"), (2, "is so"), (3, ""), (4, "then")], "item_id long, text string")
    found = contamination.find_contamination(docs, items).collect()
    assert {(row.doc_id, row.item_id, row.containment) for row in found} == {(1, 1, 1.0), (4, 2, 1.0), (1, 4, 1.0)}


def test_line_dedup_minds_no_clashing_names(spark):
    rows = [(1, "a line of text\nother", 5, 6), (2, "A line of text", 7, 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, Block int, N_lines int")
    found = lines.drop_repeated_lines(docs, counts=True).orderBy("doc_id").collect()
    assert [(row.text, row.Block, row.n_lines, row.n_dropped) for row in found] == [(rows[0][1], 5, 2, 0), ("", 7, 1, 1)]
    assert lines.drop_repeated_lines(docs).columns == docs.columns


def test_contamination_of_odd_and_empty_tables(odd_docs):
    items = odd_docs.select(F.col("doc_id").alias("item_id"), "text")
    pairs = contamination.find_contamination(odd_docs, items).collect()
    assert {(row.doc_id, row.item_id) for row in pairs} == {(3, 3), (4, 4), (5, 5), (6, 6), (7, 7)}
    kept = contamination.remove_contaminated(odd_docs, items.limit(0))
    assert kept.columns == odd_docs.columns and kept.count() == odd_docs.count()


def test_language_on_held_out_documents(prose, odd_docs):
    found = language.identify_languages(prose).where("held_out").join(prose, "doc_id").where("lang IS NOT NULL")
    assert found.where("lang = lang_pred").count() >= 0.97 * found.count()
    predicted = {row.doc_id: row.lang_pred for row in language.identify_languages(odd_docs).collect()}
    assert predicted[0] == predicted[1] == predicted[2] == "und"
    assert language.identify_languages(odd_docs.limit(0)).count() == 0


def test_documents_stay_when_no_language_can_be_learned(spark):
    rows = [(1, "some words", None), (2, "12 34", None), (3, None, None), (4, "漢字", None)]
    for label in (None, "und"):
        docs = spark.createDataFrame([(*row[:2], label) for row in rows], "doc_id long, text string, lang string")
        assert {row.doc_id for row in language.keep_identified(docs).collect()} == {1, 4}


def test_repeated_words_equal_brute_force():
    rng = np.random.default_rng(5)
    for size in (0, 7, 8, 9, 60, 300):
        words = rng.integers(0, 2, size)
        windows = Counter(tuple(words[i : i + 8]) for i in range(size - 7))
        inside = {i + k for i in range(size - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(8)}
        assert quality.repeated_words(words) == len(inside)


def test_quality_rules_generalise(prose, data_root, odd_docs):
    labels = prose.sparkSession.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    docs = prose.sparkSession.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    examples = quality.labelled_sample(docs, labels)
    rules = quality.learn_rules(examples[::2])
    held = examples[1::2]
    bad = np.any([quality._covers(held, rule) for rule in rules], axis=0)
    assert (bad == (held["quality"] == 0)).mean() > 0.9
    judged = quality.judge_quality(odd_docs, labels.limit(0)).collect()
    assert len(judged) == 2 * len(ODD_TEXTS) and not any(row.kept for row in judged)


def test_pieces_equal_the_library(prose, odd_docs):
    from sentencepiece import SentencePieceNormalizer
    from sentencepiece.sentencepiece_model_pb2 import ModelProto

    model = tokenizer_file("piece_bpe_32k.model")
    mapped = ModelProto.FromString(model)
    rules = ModelProto.FromString(SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto())
    mapped.normalizer_spec.precompiled_charsmap = rules.normalizer_spec.precompiled_charsmap
    mapped.normalizer_spec.remove_extra_whitespaces = True
    texts = [*texts_of(prose).values(), *ODD_TEXTS[1:], "a▁b  ▁ <s> ＡＢ ﬁne é ① "]
    for encoder in (pieces.PieceEncoder(model), pieces.PieceEncoder(mapped.SerializeToString())):
        for text in texts:
            assert list(encoder.encode(text)[0]) == encoder.processor.encode(text)
    for row in pieces.encode_pieces(odd_docs, model).collect():
        data = (ODD_TEXTS[row.doc_id] or "").encode()
        assert b"".join(data[a:b] for a, b in zip(row.starts, row.ends)) == data == row.decoded.encode()
    digest = pieces.digest_pieces(odd_docs.where("doc_id = 0"), model).first()
    assert digest.ids_sha256 == hashlib.sha256(np.array([1, 2], "<u4").tobytes()).hexdigest()


def test_dart_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(9)
    for size in (6, 300):
        elements = rng.integers(0, 2**62, size).astype(np.uint64)
        a, b = rng.random((2, size)) * 3
        owners = np.repeat([0, 1], size)
        signed = near_duplicates.dart_signatures(np.tile(elements, 2), owners, 2, 4000, np.concatenate((a, b)))
        expected = np.minimum(a, b).sum() / np.maximum(a, b).sum()
        assert (signed[0] == signed[1]).mean() == pytest.approx(expected, abs=0.04)


def test_near_duplicates_equal_brute_force(spark, odd_docs):
    rng = np.random.default_rng(2)
    base = [f"w{n}" for n in rng.integers(0, 10_000, 200)]
    texts = {}
    for doc_id in range(60):  # edits of one made-up text, from equal to far apart, so that some meet only in chains
        words = list(base) if doc_id % 2 else texts[doc_id - 1].split() if doc_id > 2 else list(base)
        for place in rng.integers(0, 200, doc_id % 7):
            words[place] = f"e{rng.integers(0, 10**6)}"
        texts[doc_id] = " ".join(words)
    held = {i: {tuple(w[k : k + 5]) for k in range(len(w) - 4)} for i, t in texts.items() for w in [t.split()]}
    root = {i: i for i in texts}
    for a in texts:
        for b in range(a):
            if len(held[a] & held[b]) >= 0.8 * len(held[a] | held[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in near_duplicates.group_near_duplicates(docs).collect()} == root
    kept = near_duplicates.keep_one_of_each(odd_docs)
    assert kept.columns == odd_docs.columns and kept.count() == odd_docs.count()


def test_groups_of_tiles_stay_small_in_a_large_bucket(spark):
    buckets = spark.range(20_000).selectExpr("1L AS bucket", "id AS doc_id", "id AS root")
    dealt = near_duplicates.tiles(buckets)
    largest = dealt.groupBy("group").count().agg(F.max("count")).first()[0]
    assert dealt.count() == 50 * 20_000 and largest < 16 * near_duplicates.TILE_ROWS


def test_copies_emptied_of_their_lines_are_dropped(spark):
    rows = [(i, "one line that every copy holds\nand another long line") for i in range(5, 25)]
    rows += [(1, None), (2, "own words of this text"), (None, "")]
    docs = lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted((row.doc_id or 0, bool(row.text)) for row in kept) == [
        (0, False), (1, False), (2, True), (5, True), (6, False)
    ]


def test_pipeline_from_documents_to_tokens(spark, tmp_path):
    """Made-up documents: a copy, a near copy, a benchmark passage, a text without letters and a null one go."""
    draw = np.random.default_rng(5)
    prose = [" ".join(f"word{n}" for n in draw.integers(0, 5000, 60)) for _ in range(12)]
    item = "which of these seven answers is the right one"
    texts = [*prose, prose[0], prose[1] + " and more", f"{prose[2][:200]} {item} indeed", "12 34 !", None]
    rows = [(n, text, "en", "web", 0) for n, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = {row.doc_id: row for row in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    kept = set(found)
    assert kept - {12} == set(range(12))  # an exact copy may stay as the one text that lost all its lines
    assert all(found[n].decoded == texts[n] for n in range(12))
