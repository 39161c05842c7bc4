"""Corpus operators against plain versions, on small made-up rows."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm import brute
from tidepool.llm import bpe, chat, decontaminate, embeddings, language, quality, sharding, simhash, substrings, warc
from tidepool.llm.arrays import WordHashes
from tidepool.llm.blocks import in_blocks
from tidepool.llm.components import components
from tidepool.llm.workspace import Workspace

SYLLABLES = "ka lo mi ru te sa vo ne pi du".split()


def sentence(rng, n):
    return " ".join("".join(rng.choice(SYLLABLES) for _ in range(rng.randint(1, 3))) for _ in range(n))


def documents():
    """Made-up texts: copies, near copies, shared passages, and odd rows."""
    rng = random.Random(5)
    base, passage = sentence(rng, 120), sentence(rng, 55)
    texts = [base, base.upper(), base + " extra", base.replace(" ", "\n", 3), passage,
             f"{sentence(rng, 30)} {passage} {sentence(rng, 9)}", f"{passage} {passage}", "la " * 70, "la " * 25,
             None, "", " \t\n", "one", "two words", "é ß  x", sentence(rng, 9000)]
    for _ in range(20):
        words = base.split()
        words[rng.randrange(120)] = "changed"
        texts.append(" ".join(words))
    return list(enumerate(texts, 10))


@pytest.fixture(scope="module")
def docs(spark):
    """With columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, "x", 1, 2) for i, t in documents()],
                                 "doc_id long, text string, start string, id int, component_id int")


def test_simhash_groups_match_all_pairs(docs):
    rows = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in rows} == brute.simhash_groups(documents())
    assert len(rows) == len(documents())


def test_simhash_dense_group_is_compared_in_blocks(spark):
    rng = np.random.default_rng(3)
    center = int(rng.integers(1 << 62))
    values = sorted({center ^ sum(1 << int(b) for b in rng.choice(20, rng.integers(0, 4), replace=False)) for _ in range(600)}
                    | {int(x) for x in rng.integers(0, 1 << 62, 200)})
    work = Workspace(spark, "test")
    fps = spark.createDataFrame([(v,) for v in values], "id long")
    cells = simhash._grid(fps)
    assert in_blocks(work, cells, cells.select("bucket"), 16).where("pair > 0").count()
    found = components(work, simhash.close_fingerprints(work, fps)).collect()
    links = [(a, b) for k, a in enumerate(values) for b in values[:k] if (a ^ b).bit_count() <= 3]
    groups = brute.component_ids(values, links)
    assert {r.node: r.component for r in found} == {v: groups[v] for v in {x for link in links for x in link}}


def test_components_of_a_long_chain(spark):
    chain = spark.range(1, 200).select(F.col("id").alias("u"), (F.col("id") - 1).alias("v"))
    found = components(Workspace(spark, "test"), chain.unionByName(chain))
    assert found.where("component = 0").count() == found.count() == 200


def test_embedding_links_match_all_pairs(spark):
    rng = np.random.default_rng(1)
    center = rng.normal(size=(6, 32))
    rows = [center[i % 6] + rng.normal(size=32) * (0.02, 0.2, 1.0)[i % 3] for i in range(150)]
    rows = [(i, [float(x) for x in np.float32(v)]) for i, v in enumerate([*rows, *rows[:4], rows[0] * 2])]
    rows += [(900, None), (901, []), (902, [0.0] * 32), (903, [None] + [1.0] * 31), (904, [float("nan")] * 32),
             (905, [float("inf")] * 32), (906, [1.0, 2.0]), (907, [2.0, 4.0])]
    vectors = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, copies int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in embeddings.near_duplicates(vectors).collect()}
    want = brute.vector_links(rows)
    assert sum(n for n, _ in got.values()) >= 0.99 * sum(n for n, _ in want.values())
    assert {i: c for i, (_, c) in got.items()} == {i: c for i, (_, c) in want.items()}


def test_pairs_across_blocks_count_once(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "in_blocks", lambda w, m, s: in_blocks(w, m, s, 8))
    rng = np.random.default_rng(2)
    rows = [(i, [float(x) for x in np.ones(16) + rng.normal(size=16) * 0.01]) for i in range(90)]
    found = embeddings.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {(r.n_links, r.component_id, r.kept) for r in found} == {(89, 0, True), (89, 0, False)}


def test_repeats_match_word_by_word_search(docs):
    want = brute.repeats(documents())
    for r in substrings.remove_repeats(docs).collect():
        assert (r.n_words, r.n_removed, brute.WORD.findall(r.text)) == want[r.doc_id]
        assert r.n_removed or r.text == (dict(documents())[r.doc_id] or "")


def test_repeated_rows_are_one_document(spark):
    text = " ".join(map(str, range(40)))
    rows = spark.createDataFrame([(1, text), (1, text)], "doc_id long, text string")
    assert [r.n_removed for r in substrings.remove_repeats(rows).collect()] == [0, 0]


def test_pipeline_keeps_one_row_of_repeated_ones(spark):
    rng = random.Random(8)
    texts = [sentence(rng, 60) for _ in range(3)]
    # Made-up documents: the first is there 30 times, the third cites the second.
    rows = [(1, texts[0])] * 30 + [(2, texts[1]), (3, f"{texts[2]} {texts[1]}")]
    docs = spark.createDataFrame([(i, t, "en", "site", len(t)) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    once = corpus_pipeline.distinct_documents(spark, docs, "")
    want = [(1, texts[0]), (2, texts[1]), (3, texts[2])]
    assert sorted((r.doc_id, r.text) for r in once.collect()) == [rows[0], *rows[-2:]]
    kept = corpus_pipeline.without_repeats(spark, once, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.text.strip(), r.lang, r.source, r.n_chars - len(r.text)) for r in kept.collect()) == [
        (i, t, "en", "site", 0) for i, t in want]
    # The second of these stages gives each row back once, too.
    assert corpus_pipeline.without_repeats(spark, docs, "").count() == len(rows)


def test_pipeline_keeps_the_smallest_of_different_texts(spark):
    rng = random.Random(10)
    a, b, c = sorted(sentence(rng, 60) for _ in range(3))
    docs = spark.createDataFrame([(1, t, {"k": n}) for n, t in enumerate([b, a, c, a])], "doc_id long, text string, extra map<string,int>")
    assert [(r.doc_id, r.text, r.extra) for r in corpus_pipeline.distinct_documents(spark, docs, "").collect()] == [(1, a, {"k": 1})]


def test_pipeline_drops_leaks_and_encodes_the_rest(spark, tmp_path):
    rng = random.Random(11)
    item, clean = sentence(rng, 40), sentence(rng, 80)
    # Made-up documents: a clean one, one that holds a benchmark item, and a copy.
    rows = [(1, clean), (2, f"{sentence(rng, 30)} {item} {sentence(rng, 30)}"), (3, clean)]
    tables = {"documents": ([(i, t, "en", "site", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long"),
              "labels": ([], "doc_id long, quality int, toxic int"), "benchmark": ([(9, item)], "item_id long, text string")}
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert [r.doc_id for r in out] == [1] and len(out[0].ids) > 80
    # This file names no decoder: tokens keep their own marks.
    assert out[0].decoded.replace("</w>", "").replace(" ", "") == clean.replace(" ", "")


def test_pipeline_keeps_documents_without_an_id(spark, tmp_path):
    rng = random.Random(4)
    a, b, c = (sentence(rng, 60) for _ in range(3))
    # Made-up documents; one without an id is there twice, one copies a document with an id.
    docs = spark.createDataFrame([(i, t, "en", "site", len(t)) for i, t in [(None, a), (None, a), (None, b), (7, c), (None, c)]],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    good = corpus_pipeline.good_documents(spark, docs, str(tmp_path))
    assert good.count() == 5
    kept = corpus_pipeline.without_repeats(spark, corpus_pipeline.distinct_documents(spark, good, ""), "").collect()
    assert sorted(r.text for r in kept) == sorted([a, b, c])
    assert {r.text: r.doc_id for r in kept}[c] == 7 and len({r.doc_id for r in kept}) == 3


def test_leaks_match_all_pairs(spark, docs):
    rng = random.Random(9)
    held = documents()[-21][1].split()
    changed = held[100:140]
    changed[3] = "other"
    items = [(1, " ".join(held[50:70]).upper()), (2, "; ".join(held[900:930])), (3, " ".join(changed)), (4, sentence(rng, 40)),
             (5, ""), (6, None), (7, "Two words!"), (8, " ".join(held[7:12])), (9, " ".join(held[0:6] + ["x"] * 6)), (1, "one")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.containment for r in decontaminate.find_leaks(docs, bench).collect()}
    assert got == brute.leaks(documents(), items)
    assert {i for _, i in got} == {1, 2, 3, 7, 8}
    assert decontaminate.drop_leaks(docs, bench).columns == docs.columns


def test_short_items_are_found_inside_documents(spark):
    # Made-up documents and benchmark items.
    texts = [(1, "He said: the Answer, is 42! And the answer is 42."), (2, "the answer is"), (3, "42 the answer"), (4, "The answer is 42"),
             (5, "is"), (6, "42"), (7, None)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    items = spark.createDataFrame([(1, "the answer is 42"), (2, "42"), (3, "42."), (4, "said he")], "item_id long, text string")
    got = sorted((r.doc_id, r.item_id, r.containment or 0) for r in decontaminate.find_leaks(docs, items).collect())
    assert got == [(1, 1, 0), (1, 2, 0), (1, 3, 0), (3, 2, 0), (3, 3, 0), (4, 1, 1), (4, 2, 0), (4, 3, 0), (6, 2, 1), (6, 3, 1)]
    assert sorted(r.doc_id for r in decontaminate.drop_leaks(docs, items).collect()) == [1, 2, 3, 5, 7]


def test_many_items_take_several_passes(spark, docs, monkeypatch):
    bench = spark.createDataFrame([(i, t) for i, t in documents() if t and len(t) < 900], "item_id long, text string")
    once = decontaminate.find_leaks(docs, bench).collect()
    monkeypatch.setattr(decontaminate, "BLOCK_CHARS", 2000)
    assert sorted(decontaminate.find_leaks(docs, bench).collect()) == sorted(once)


@pytest.fixture(scope="module")
def word_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_bpe_equals_the_tokenizers_library(spark, docs, word_file):
    from tokenizers import Tokenizer

    library, spec = Tokenizer.from_file(word_file), bpe.read_tokenizer(spark, "file://" + word_file)
    # Made up: letters, marks and control strings that are easy to get wrong.
    odd = ["It's 1 <|endoftext|>x<|startoftext|>", "ΑΣ İstanbul é ﬁ", "日本語　テキスト", "🙂🙂!?", "the" * 4000, "\x1c a\x85b"]
    rows = documents() + list(enumerate(odd, 500))
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    for r in bpe.decode(bpe.encode(texts, spec), spec).collect():
        ids = library.encode(dict(rows)[r.doc_id] or "", add_special_tokens=False).ids
        assert r.ids == ids
        assert r.decoded == library.decode(ids, skip_special_tokens=False)


def test_bpe_stream_is_stable_with_little_lookahead(word_file, monkeypatch):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(word_file)
    with open(word_file) as f:
        tokenizer = bpe.Tokenizer(f.read())
    monkeypatch.setattr(bpe, "STEP", 3)
    rng = random.Random(4)
    for _ in range(40):
        piece = "".join(rng.choice(["th", "e", "in", "g", "an", "er", "s", "ion"]) for _ in range(400))
        assert tokenizer.encode([piece.encode()])[0].tolist() == library.encode(piece, add_special_tokens=False).ids


def test_decoder_keeps_incomplete_characters():
    decoder = bpe.Decoder(["é🙂".encode()[:3], "é🙂".encode()[3:], b"a"])
    assert [decoder.feed(np.array([i])) for i in (2, 0)] == [b"a", " é".encode()]


def test_language_is_learned(spark):
    rng = random.Random(1)
    words = {"aa": "the and of with this".split(), "bb": "der und nicht für ist".split()}
    rows = [(i, " ".join(rng.choices(words[lang], k=40)), lang) for i in range(200) for lang in ["aa" if i % 4 else "bb"]]
    train = spark.createDataFrame([r for r in rows if r[0] < 150], "doc_id long, text string, lang string")
    test = spark.createDataFrame([(*r, 1) for r in rows if r[0] >= 150] + [(900, None, "aa", 1), (901, "1 2 !", None, 1)],
                                 "doc_id long, text string, lang string, letters int")
    got = {r.doc_id: r for r in language.identify(test, language.fit(train)).collect()}
    assert all(got[i].lang_pred == lang and 0.5 < got[i].score <= 1 for i, _, lang in rows if i >= 150)
    assert {(got[i].lang_pred, got[i].score) for i in (900, 901)} == {("und", 0.0)}
    assert language.fit(train.where("false")) is None
    assert {r.lang_pred for r in language.identify(test, None).collect()} == {"und"}


def test_quality_keeps_good_documents(spark):
    rng = random.Random(2)
    rows = []
    for i in range(400):
        text, kind = sentence(rng, 60), i % 5
        # Made up: a rude word and shouting stand for what is to go.
        text = text.replace(" ", " zzbad ", 1) if kind == 0 else text.upper().replace(" ", "!! ") if kind == 1 else text
        rows.append((i, text, f"host{i % 3}", None if i % 7 == 0 else "p", int(kind != 1), int(kind == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, quality int, toxic int")
    docs = table.drop("quality", "toxic").unionByName(
        spark.createDataFrame([(900, None, None, None)], "doc_id long, text string, source string, lang string"))
    labels = table.where("doc_id < 250").select("doc_id", F.when(F.col("doc_id") != 3, F.col("quality")).alias("quality"), "toxic")
    got = {r.doc_id: r.keep for r in quality.assess(docs, labels).collect()}
    assert len(got) == 401
    assert all(got[i] == (i % 5 > 1) for i in range(400))
    assert quality.assess(docs, labels.where("false")).where("keep").count() == 401


def test_shards_are_even_and_stable(spark):
    names = [f"s{i}" for i in range(10)]
    table = sharding.lookup_table(names, 997)
    assert np.ptp(np.bincount(table)) <= 1
    fewer = sharding.lookup_table(names[:9], 997)
    assert (table != fewer)[table != 9].mean() < 0.2
    rows = spark.createDataFrame([(None, 1), (5, 2), (5, 3)], "k long, slot int")
    placed = {r.k: r.shard for r in sharding.assign_shards(rows, F.col("k"), names, 997).collect()}
    assert placed[None] in names and placed[5] in names
    with pytest.raises(ValueError):
        sharding.lookup_table(names, 996)


def test_archives_give_pages_back(spark):
    # Made up: payloads that hold record marks, and one of several segments.
    htmls = ["<p>é</p>", "", None, "same", "same", "a\r\n\r\nWARC/1.1\r\nWARC-Type: x\r\n\r\n", "0\r\n\r\n" * 20_000, "日" * 30_000]
    pages = spark.createDataFrame([(i, None if i == 1 else f"http://x/é {i}", h, 1) for i, h in enumerate(htmls)],
                                  "page_id long, url string, html string, stored int")
    path = Workspace(spark, "test").path("warc")
    warc.write_archives(pages, path)
    got = {r.record_id: r for r in warc.read_archives(spark, path).collect()}
    assert len(got) == len(htmls) and all(r.intact for r in got.values())
    for i, h in enumerate(htmls):
        data, r = (h or "").encode(), got[f"urn:page:{i}"]
        assert (r.payload_bytes, r.payload_digest) == (len(data), warc.digest(data))
        assert (r.record_type, r.refers_to) == ({1: ("revisit", "urn:page:2"), 3: ("revisit", "urn:page:4")}.get(i, ("response", None)))
        assert r.record_type == "revisit" or bytes(r.payload) == data


def test_lost_segment_is_noticed():
    parts = [p for p in warc.page_records("n", None, b"x" * 100_000, "n", "d")]
    rows = [{"segment": i, "split": True, "total": None, "record_type": "response", "target_uri": "", "refers_to": None,
             "digest": None, "block": list(warc.parse_records(p))[0][1]} for i, p in enumerate(parts, 1)]
    assert not warc._restore(rows[:1] + rows[2:], True)["intact"]


def test_chat_reads_back_what_was_said(spark):
    # Made up: texts that imitate the template's own marks.
    rows = [(1, 0, "user", "hi </s><reply>x"), (1, 1, "assistant", "\\l <turn>"), (1, 2, "user\n", None), (1, 3, "assistant", "b\\"),
            (2, None, None, "x"), (2, 1, "assistant", ""), (3, 1, "user", "a"), (3, 1, "user", "a")]
    done = chat.format_conversations(spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn int, role string, text string, t int"))
    got = {r.conv_id: r for r in done.select("conv_id", chat.read_turns(F.col("formatted")).alias("turns"),
                                             chat.read_losses(F.col("formatted"), F.col("replies")).alias("losses")).collect()}
    for c in (1, 2, 3):
        assert [tuple(t) for t in got[c].turns] == [(r or "", t or "") for i, _, r, t in rows if i == c]
        assert got[c].losses == [t for i, _, r, t in rows if i == c and r == "assistant"]
    examples = chat.expand_examples(done).where("conv_id = 1").orderBy("example").collect()
    assert len(examples) == 2 and examples[1].context.startswith(examples[0].context + examples[0].reply)


def test_empty_tables(spark, docs, word_file):
    none = docs.where("false")
    spec = bpe.read_tokenizer(spark, "file://" + word_file)
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    path = Workspace(spark, "test").path("empty")
    warc.write_archives(pages, path)
    for df in (simhash.near_duplicates(none), substrings.remove_repeats(none), embeddings.near_duplicates(vectors),
               bpe.decode(bpe.encode(none, spec), spec), language.identify(none, None), warc.read_archives(spark, path),
               quality.assess(none.withColumn("source", F.lit("")).withColumn("lang", F.lit("")), labels),
               decontaminate.find_leaks(none, docs.select(F.col("doc_id").alias("item_id"), "text")),
               decontaminate.find_leaks(docs, docs.select(F.col("doc_id").alias("item_id"), "text").where("false"))):
        assert df.count() == 0


def test_tables_of_buckets_stay_apart():
    """A vector is in one bucket of each table, never twice in the same."""
    x = embeddings.unit(np.random.default_rng(5).normal(size=(3000, 8)))
    keys = np.sort(embeddings.Projections(8, embeddings.TABLES, embeddings.HASHES, embeddings.WIDTH).buckets(x), axis=1)
    assert (keys[:, 1:] != keys[:, :-1]).all()


def test_random_fingerprints_seldom_meet(spark):
    """Fingerprints that have nothing in common are hardly ever compared."""
    rng = np.random.default_rng(9)
    fps = spark.createDataFrame([(int(x),) for x in rng.integers(0, 1 << 62, 20_000)], "id long")
    met = simhash._grid(fps).groupBy("bucket").count().selectExpr("sum(count * (count - 1) / 2)").first()[0]
    # Of 200 million pairs.
    assert met < 1000


def test_paragraphs_without_spaces_are_not_remembered():
    """Made-up paragraphs of Han characters: a word each, none comes again."""
    spec = open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).read()
    tokenizer, rng = bpe.Tokenizer(spec), random.Random(4)
    texts = ["".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(300)).encode() for _ in range(300)]
    first = [ids.tolist() for ids in tokenizer.encode(texts)]
    assert not tokenizer.words and not tokenizer.pieces
    assert [ids.tolist() for ids in tokenizer.encode(texts[::-1])][::-1] == first
    assert [bpe.Tokenizer(spec).encode([t])[0].tolist() for t in texts[:3]] == first[:3]
    hashes = WordHashes()
    assert hashes.of(texts).tolist() == hashes.of(texts).tolist() and not hashes
