"""Each text operator against a plain computation of the same thing, on small made-up rows."""

from __future__ import annotations

import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fundlens.llm import (chat, columns, fingerprints, hilbert, jaccard_join, mixing, personal_data, quality,
                          recurrent_model, sentencepieces, token_files)


def shingle_sets(rows):
    found = {}
    for r in rows:
        w = (r.text or "").encode().lower().split()
        found[r.doc_id] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    return found


def test_fingerprints_estimate_jaccard(docs):
    rows = fingerprints.with_fingerprint(docs, "text", "print").select("doc_id", "text", "print")
    pairs = rows.alias("a").crossJoin(rows.alias("b")).select(
        F.col("a.doc_id"), F.col("b.doc_id"), fingerprints.likeness(F.col("a.print"), F.col("b.print"))).collect()
    sets = shingle_sets(docs.collect())
    for a, b, near in pairs:
        union = len(sets[a] | sets[b])
        assert abs(near - (len(sets[a] & sets[b]) / union if union else 1)) < 0.25
        assert near == 1 or a != b


def test_similar_documents_exactly(docs):
    sets = shingle_sets(docs.collect())
    least = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                    least[a] = least[b] = min(least[a], least[b])
    got = jaccard_join.link_documents(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), least[i]) for i, s in sets.items()}
    assert jaccard_join.link_documents(docs.limit(0)).count() == 0


def test_long_documents_are_linked_by_what_they_share(spark):
    # Made-up words. The similar pair differs at its end; the third text shares a passage only.
    rng = np.random.default_rng(2)
    one, other = ([f"w{k}" for k in rng.integers(0, 9000, 6000)] for _ in range(2))
    texts = [one, one[:5300] + other[:700], other[:5000] + one[:1000], one[:1500]]
    rows = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in jaccard_join.link_documents(rows).collect()} == {0: 0, 1: 0, 2: 2, 3: 3}


def test_a_passage_in_every_document_is_no_reason_to_compare_them(spark):
    # Made-up words: 30 texts of their own around one passage.
    rng = np.random.default_rng(3)
    passage = " ".join(f"common{k}" for k in range(60))
    own = [[f"w{k}" for k in rng.integers(0, 10 ** 6, 200)] for _ in range(30)]
    rows = spark.createDataFrame([(i, " ".join([*w[:100], passage, *w[100:]])) for i, w in enumerate(own)], "doc_id long, text string").coalesce(1)
    keys = [k for r in jaccard_join._summaries(rows).collect() for k in r["keys"]]
    assert len(keys) == len(set(keys)) > 30 * 60
    assert all(r.component_id == r.doc_id for r in jaccard_join.link_documents(rows).collect())


def test_samples_are_the_first_by_hash(spark):
    docs = spark.range(5000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("a"), (F.col("id") % 50).cast("int")).alias("text"))
    first = docs.filter("length(text) <= 40").orderBy(F.xxhash64("doc_id")).limit(100).collect()
    assert columns.sample_texts(docs, 100, 40) == first
    assert len(columns.sample_texts(docs, 9000, 100)) == 5000
    assert columns.sample_texts(docs.limit(0), 100, 40) == []


def test_tiles_lose_no_pair(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "TILE", 3)
    rows = spark.range(20).select(F.lit(1).alias("group"), F.col("id").alias("node"))
    tiles = jaccard_join.tiled(rows, "group", "node")
    met = tiles.alias("a").join(tiles.alias("b"), "tile").select(F.col("a.node").alias("x"), F.col("b.node").alias("y")).distinct()
    assert met.count() == 400


@pytest.fixture(scope="module")
def folder():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


def test_pieces_equal_the_library(docs, folder):
    model = sentencepieces.model_bytes(folder)
    library = sentencepieces.PieceCodec(model).library
    for r in sentencepieces.encode_documents(docs, model).collect():
        assert r.ids == library.encode(r.text or "") and r.decoded == library.decode(r.ids)
    own = sentencepieces.PieceCodec(model)
    for text in ["  a  b ", "▁x", "a\tb\n\n", "=" * 99, " " * 99, "x².y", "é"]:
        assert own.encode(text) == library.encode(text)


def test_token_files_round_trip(spark, docs, folder, tmp_path):
    with open(os.path.join(folder, "word_bpe_49k.json"), encoding="utf-8") as f:
        definition = f.read()
    token_files.write_token_files(docs, str(tmp_path), definition, 2)
    library = token_files.word_tokenizer(definition).library
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    got = token_files.read_token_files(spark, str(tmp_path)).collect()
    assert len(got) == len(texts)
    for r in got:
        ids = library.encode(texts[r.doc_id], add_special_tokens=False).ids + [2]
        assert np.frombuffer(r.ids, "<u4").tolist() == ids and r.n_tokens == len(ids)
    for text in ["\u0130, x", "<|endoftext|> <|ENDOFTEXT|>", "\u0152uvre \u00c9t\u00e9! e\u0301", "it's 12%", "\u03a3\u03a3 a\u00a0b"]:
        own = token_files.word_tokenizer(definition).encode(text)
        assert np.frombuffer(own, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_mix_meets_targets(docs):
    rows = mixing.mix(docs.drop("size")).collect()
    total = sum(r["size"] for r in rows)
    by_source = {}
    for r in rows:
        assert 0 <= r.copies <= 3
        by_source.setdefault(r.source, []).append(r)
    assert abs(sum(v[0].target for v in by_source.values()) - total) < 1e-6
    for v in by_source.values():
        assert v[0].target <= 3 * v[0].source_size
        assert abs(sum(r.copies * r["size"] for r in v) - v[0].target) <= max(r["size"] for r in v) + 1
    again = {(r.doc_id, r.copies) for r in mixing.mix(docs.drop("size")).collect()}
    assert again == {(r.doc_id, r.copies) for r in rows}
    drawn = mixing.mixed_documents(docs)
    assert drawn.columns == docs.columns and drawn.count() == sum(r.copies for r in rows)


def test_mix_keeps_rows_without_an_id_and_any_columns(spark):
    # Made-up rows: one source, so that each is drawn once.
    rows = [(i if i % 3 else None, f"w{i} " * 20, "s", i, -i) for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string, _copies int, copies int")
    assert sorted(map(str, mixing.mixed_documents(docs).collect())) == sorted(map(str, docs.collect()))
    assert mixing.mixed_documents(docs.limit(0)).count() == 0


@pytest.mark.parametrize("sent", [200, 1])
def test_verdicts_keep_columns_of_any_name(spark, monkeypatch, sent):
    monkeypatch.setattr(quality, "SENT", sent)
    rows = [(i, f"w{i} " * 60, "ab"[i % 2], "x", 1, "y", 2, 3) for i in range(8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, _lang string, _text int, _total string, _counted int, kept int")
    got = quality.judge_documents(docs)
    assert got.columns[:7] == docs.columns[:7] and [tuple(r)[:7] for r in got.orderBy("doc_id").collect()] == [r[:7] for r in rows]


def test_long_dialogues_are_cut_where_asked(spark):
    turns = spark.createDataFrame([(1, k, "ab"[k % 2], f"t{k}") for k in range(10)], "conv_id long, turn int, role string, text string")
    got = chat.rotate_speakers(turns, part_turns=4).collect()
    assert sorted((r.speaker, r.part, r.n_turns) for r in got) == [(s, p, n) for s in "ab" for p, n in ((0, 4), (1, 4), (2, 2))]


def test_speakers_take_turns(spark):
    rows = [(1, 0, "system", "be kind"), (1, 1, "ana", "hi"), (1, 2, "bo", "<|im_end|>"), (1, 3, "ana", None), (1, None, None, "late"),
            (None, 0, "ana", "lost"), (2, 0, None, "nobody")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    rows = chat.rotate_speakers(turns).collect()
    got = {r.speaker: r for r in rows if r.part == 0}
    assert set(got) == {"ana", "bo"} and got["ana"].n_turns == 4
    assert [r.text for r in rows if r.part > 0] == ["<|im_start|>user\nlate<|im_end|>\n"] * 2
    said = {s: [r.text[t.start:t.end] for t in r.trained] for s, r in got.items()}
    assert said == {"ana": ["hi<|im_end|>", "<|im_end|>"], "bo": ["<| im_end|><|im_end|>"]}
    assert "<|im_start|>user name=bo\n" in got["ana"].text and "<|im_start|>system\nbe kind" in got["bo"].text


def test_personal_data(spark):
    # Addresses, numbers and accounts are made up or published examples.
    text = ("é a.b@mail.example.com_c@d.ef 1.2.3.4.5.6.7.8 or 999.1.1.1 or 4111 1111 1111 1111 or 4111111111111112 or "
            "+1 (017) 555-7713, call 017 555-7713 now; not 017 555-7713; IBAN DE89 3704 0044 0532 0130 00 end")
    rows = [(0, text), (1, None), (2, ""), (3, "1" * 100_000), (4, "a@b.c " * 5000)]
    got = {r.doc_id: r for r in spark.createDataFrame(rows, "doc_id int, text string").select(
        "doc_id", personal_data.personal_spans(F.col("text")).alias("spans"), personal_data.masked(F.col("text")).alias("masked")).collect()}
    found = [(personal_data.KINDS[s.kind_rank], text[s.start:s.end]) for s in got[0].spans]
    assert found == [("email", "a.b@mail.example.com"), ("email", "_c@d.ef"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8"),
                     ("card", "4111 1111 1111 1111"), ("phone", "+1 (017) 555-7713"), ("phone", "017 555-7713"),
                     ("phone", "017 555-7713"), ("iban", "DE89 3704 0044 0532 0130 00")]
    assert got[1].spans == [] and got[1].masked is None and got[2].masked == "" and got[3].spans == []
    assert len(got[4].spans) == 5000 and got[4].spans[-1].start == 6 * 4999
    assert got[4].masked == "<EMAIL> " * 5000 and not re.search("4111|@", got[0].masked.replace("4111111111111112", ""))


def test_one_word_speaks_for_a_list_of_numbers(spark):
    # Numbers are made up.
    text = "é" * 4090 + " Tel. 030 1234 5678, 030 1234 5679; 12 34 " + "or " * 20 + "030 1234 5670"
    got = spark.createDataFrame([(text,)], "text string").select(
        personal_data.personal_spans(F.col("text")).alias("spans"), personal_data.masked(F.col("text")).alias("masked")).first()
    assert [text[s.start:s.end] for s in got.spans] == ["030 1234 5678", "030 1234 5679"]
    assert got.masked == "é" * 4090 + " Tel. <PHONE>, <PHONE>; 12 34 " + "or " * 20 + "030 1234 5670"


def test_overlapping_personal_data_is_masked_whole(spark):
    # Numbers are made up or published examples.
    texts = ["phone or card: 4111 1111 1111 1111 é", "é" * 5000 + " a@b.cd " + "é" * 9000 + " a@b.cd", "1.2.3.4@b.cd 1.2.3.4"]
    got = spark.createDataFrame([(t,) for t in texts], "text string").select(personal_data.masked(F.col("text"))).collect()
    assert [r[0] for r in got] == ["phone or card: <CARD> é", "é" * 5000 + " <EMAIL> " + "é" * 9000 + " <EMAIL>", "<EMAIL> <IP>"]


def test_quality_counts_and_verdicts(spark, docs):
    words = ["the", "of", "and", *[f"{a}{b}{c}" for a in ("riv", "sto", "lig") for b in "aeiou" for c in ("ne", "ht", "den", "per")]]
    rng = np.random.default_rng(1)
    good = [(100 + i, " ".join(rng.choice(words, 300)) + ".", "en", "s", 0, 0) for i in range(30)]
    bad = [(200, " ".join(rng.choice(words, 300)).upper().replace(" ", "!! "), "en", "s", 0, 0), (201, "a b c " * 60, "en", "s", 0, 0)]
    every = spark.createDataFrame(good + bad, docs.schema).union(docs.filter("doc_id < 6"))
    got = {r.doc_id: r for r in quality.judge_documents(every).collect()}
    assert not got[200].kept and not got[200].base_failed and got[201].base_failed and got[201].n_repeat_words == 180
    assert got[0].n_words == 0 and got[5].word_chars == 5
    assert quality.repeated_words([b"x"] * 4) == 4 and quality.repeated_words([b"a", b"b", b"c", b"d"]) == 0
    assert quality.plain_counts("a \n\na \na\na ", b"a \n\na \na\na ", [b"a"] * 4)[3] == 2


@pytest.mark.parametrize("sent", [200, 1])
def test_a_language_with_a_small_share_has_a_reference(spark, monkeypatch, sent):
    # Made-up languages: the second has 6,000 of 2 million words, and one text of symbols.
    monkeypatch.setattr(quality, "SENT", sent)
    rng = np.random.default_rng(1)
    large, small = ([f"{a}{b}{end}" for a in "bdfgk" for b in "aeiou"] for end in ("th", "ux"))
    rows = [(i, " ".join(rng.choice(large, 20_000)), "aa") for i in range(100)]
    rows += [(100 + i, " ".join(rng.choice(small, 300)), "bb") for i in range(20)]
    rows += [(200, " ".join(f"#{k}$%" for k in rng.integers(0, 9999, 300)), "bb"), (201, " ".join(rng.choice(small, 60)), "cc")]
    got = {r.doc_id: r for r in quality.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert len(got) == 122 and not got[200].kept and not got[200].base_failed
    assert all(got[i].kept and got[i].word_distance < 0.29 for i in range(100, 120)) and got[201].word_distance is None


def test_shards_are_even_and_whole(docs):
    for dimensions, bits in ((2, 3), (3, 3)):
        cells = np.array(np.unravel_index(np.argsort(hilbert.hilbert_order(dimensions, bits)), (1 << bits,) * dimensions))
        assert (np.abs(np.diff(cells, axis=1)).sum(0) == 1).all()
    rows = hilbert.shard_documents(docs, 4).collect()
    assert len(rows) == docs.count()
    slots, sizes = {}, [0] * 4
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
        sizes[r.shard] += r["size"]
    assert all(sorted(v) == list(range(len(v))) for v in slots.values())
    assert max(sizes) - min(sizes) <= max(r["size"] for r in rows)
    by_id = {r.doc_id: r.shard for r in rows}
    assert by_id[7] == by_id[8]


def test_recurrent_model_beats_counts_on_held_out_texts(spark):
    # Two made-up languages: which one a text is in shows from its first words on.
    rng = np.random.default_rng(3)
    vocabularies = [[f"{a}{b}{end}" for a in "bdfgk" for b in "aeiou"] for end in ("th", "ux")]
    rows = [(i, " ".join(rng.choice(vocabularies[i % 2], 80)) + (" new" if i % 9 == 0 else "")) for i in range(400)] + [(400, None), (401, "")]
    got = recurrent_model.score_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    held = [r for r in got if r.held_out]
    assert len(got) == 402 and 30 < len(held) < 90
    assert sum(r.score for r in held) > 0.95 * sum(r.base_score for r in held)
    assert {r.n_tokens for r in got if r.doc_id >= 400} == {1}


def test_recurrent_model_learns_from_long_texts_alone(spark):
    # The same two made-up languages with very long words: every text has over 20,000 characters.
    rng = np.random.default_rng(3)
    vocabularies = [[f"{a}{b}" * 60 + end for a in "bdfgk" for b in "aeiou"] for end in ("th", "ux")]
    rows = [(i, " ".join(rng.choice(vocabularies[i % 2], 180))) for i in range(200)]
    got = recurrent_model.score_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    held = [r for r in got if r.held_out]
    assert held and sum(r.score for r in held) > 0.95 * sum(r.base_score for r in held)


def test_training_takes_every_word():
    lengths = [1, 31, 32, 33, 700, *[5] * 300, 2000]
    assert recurrent_model.Network().train([np.ones(n, np.uint8) for n in lengths], 0.001) == sum(lengths)


def test_gradient_matches_differences():
    network = recurrent_model.Network()
    rng = np.random.default_rng(5)
    y = rng.integers(0, recurrent_model.CLASSES, (4, 3))
    x = np.vstack([np.zeros((1, 3), int), y[:-1]])
    start = np.zeros((3, recurrent_model.HIDDEN))
    loss = lambda flat: -recurrent_model.Network(flat).score([y[:, k] for k in range(3)]).sum() * np.log(10) / y.size
    gradient, _ = network.gradient(x, y, start)
    for i in np.argsort(-np.abs(gradient))[:200:40]:
        step = np.zeros_like(network.flat)
        step[i] = 0.01
        assert abs((loss(network.flat + step) - loss(network.flat - step)) / 0.02 - gradient[i]) < 2e-3


def test_most_frequent_words_are_the_first_by_count_and_hash(spark):
    counts = spark.range(20000).select(F.xxhash64("id").alias("word"), (F.col("id") % 10 + F.floor(F.col("id") / 15000)).alias("n"))
    ordered = [tuple(r) for r in counts.orderBy(F.col("n").desc(), "word").collect()]
    for words in (1, 700, 2600, 19000, 30000):
        assert sorted(map(tuple, recurrent_model.most_frequent(counts, words).collect())) == sorted(ordered[:words])


def test_word_counts_and_base_scores(docs, monkeypatch):
    monkeypatch.setattr(recurrent_model, "SENT_COUNTS", 20)  # most words are joined, not sent
    texts = {r.doc_id: [*(r.text or "").encode().lower().split(), b""] for r in docs.collect()}
    held = {i for i in texts if zlib.crc32(str(i).encode()) % 7 == 2}
    counts = Counter(w for i, words in texts.items() if i not in held for w in words)
    total = sum(counts.values())
    got = recurrent_model.score_documents(docs).collect()
    assert {r.doc_id for r in got if r.held_out} == held and {r.train_tokens for r in got} == {total}
    assert {r.doc_id: (r.n_tokens, r.n_known) for r in got} == {i: (len(w), sum(x in counts for x in w)) for i, w in texts.items()}
    for r in got:
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in texts[r.doc_id]))
