"""The training-data operators on small rows, against brute force, exact round trips and held-out text.

All texts are made up for the tests.
"""

import collections
import hashlib
import os
import random
import re
import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopflow.llm import contamination, inputs, language, mixing, near_duplicates, shards, text_probability, token_counts, token_files
from shopflow.llm import vector_search, web_archive
from shopflow.llm.components import connected_components
from shopflow.llm.elias_fano import EliasFano

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, source string, n_chars int, shard int, node string"


def sentence(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefgh") for _ in range(4)) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Copies and near copies beside null, empty, very long, repeated and tied rows; two extra columns
    have names that the operators use themselves."""
    base = sentence(1, 120)
    texts = [" ".join(base)] * 3
    for i in range(12):  # near copies, each with some words changed
        changed = list(base)
        for k in range(i % 4):
            changed[(17 * i + 40 * k) % 120] = f"other{i}{k}"
        texts.append(" ".join(changed))
    texts += [" ".join(sentence(s, 60)) for s in range(10, 20)]
    texts += [None, "", " \n ", "one two", "ONE two", " ".join(sentence(3, 60_000)), "Grüße, Welt! ñandú 漢字 <|endoftext|> it's 12."]
    rows = [(i, t, "en", ["a", "a", "b", None][i % 4], 1, 7, "x") for i, t in enumerate(texts)]
    rows += [rows[0], (None, "text without an id", None, None, None, None, None), (5, "another text of id five", None, "b", None, None, None)]
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def shingles(text):
    words = WORD.findall((text or "").encode().lower())
    n = min(5, len(words))
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if n else set()


def test_near_duplicates_match_brute_force(spark, docs, none):
    rows = [(r["doc_id"], shingles(r["text"])) for r in docs.collect()]
    group = list(range(len(rows)))
    for i, (_, a) in enumerate(rows):
        for j, (_, b) in enumerate(rows[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    want = []
    for (own, found), g in zip(rows, group, strict=True):
        ids = [r[0] for r, h in zip(rows, group, strict=True) if h == g and r[0] is not None]
        component = min(ids, default=None) if found else own
        want.append((own, len(found), component, own == component))
    got = near_duplicates.near_duplicate_groups(spark, docs).drop("row_key", "group_key").collect()
    assert collections.Counter(map(tuple, got)) == collections.Counter(want)
    assert near_duplicates.near_duplicate_groups(spark, none).count() == 0
    kept = near_duplicates.drop_near_duplicates(spark, docs)
    assert kept.columns == docs.columns
    # One row of each group, and the three rows without words.
    assert kept.count() == len({g for (_, found), g in zip(rows, group, strict=True) if found}) + 3


def test_pipeline_drops_documents_that_are_four_fifths_alike(spark):
    import corpus_pipeline

    rows = []
    for i in range(100):
        base = sentence(2000 + i, 94)
        # Two words changed: 80 of the 100 shingles that either has are in both.
        rows += [(2 * i, " ".join(base)), (2 * i + 1, " ".join([*base[:30], "x", *base[31:60], "y", *base[61:]]))]
    pairs = spark.createDataFrame(rows, "doc_id long, text string")
    assert near_duplicates.drop_near_duplicates(spark, pairs).count() == 200
    assert corpus_pipeline.without_near_duplicates(spark, pairs, "").count() == 100


def test_long_chain_is_one_component(spark):
    links = spark.range(1, 200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    rows = connected_components(links, spark).collect()
    assert len(rows) == 200 and {r["component"] for r in rows} == {1}


def test_passages_are_found_and_clean_documents_left(spark, docs, none):
    item = sentence(50, 30)
    held = " ".join(sentence(51, 40) + [w.upper() + "," for w in item] + sentence(52, 40))
    altered = " ".join(sentence(53, 20) + item[:14] + ["changed"] + item[14:] + sentence(54, 9))
    half = " ".join(sentence(55, 20) + item[:15] + sentence(56, 20))
    extra = spark.createDataFrame([(900, held), (901, altered), (902, half)], "doc_id long, text string")
    every = docs.unionByName(extra, allowMissingColumns=True)
    items = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "too short"), (4, "")], "item_id long, text string")
    found = contamination.benchmark_passages(spark, every, items).collect()
    assert [(r["doc_id"], r["item_id"], r["similarity"], r["first_word"], r["n_words"]) for r in found if r["doc_id"] == 900] == [(900, 1, 1.0, 40, 30)]
    assert {r["doc_id"] for r in found} == {900}
    clean = contamination.drop_contaminated(spark, every, items)
    assert clean.columns == every.columns and clean.count() == every.count() - 1
    assert contamination.benchmark_passages(spark, none, items).count() == 0
    assert contamination.drop_contaminated(spark, docs, items.limit(0)).count() == docs.count()


def test_passages_at_the_least_similarity_are_found(spark):
    rows = []
    for i in range(300):
        item = sentence(1000 + i, 49)
        # One word changed: 40 of the 50 shingles that either has are in both.
        rows.append((i, " ".join(item), " ".join([*item[:24], "changed", *item[25:]])))
    table = spark.createDataFrame(rows, "id long, item string, altered string")
    docs, items = table.select("id", F.col("altered").alias("text")), table.select("id", F.col("item").alias("text"))
    found = contamination.benchmark_passages(spark, docs, items, id_col="id", item_col="id").toDF("doc", "key", "item", "similarity", "at", "n")
    assert {(r["doc"], r["item"], r["similarity"]) for r in found.collect()} == {(i, i, 0.8) for i in range(300)}


def test_items_without_an_id_or_with_a_shared_one_are_found(spark):
    texts = [" ".join(sentence(s, 30)) for s in range(60, 72)]
    ids = [None, None] + [7] * 10
    items = spark.createDataFrame(list(zip(ids, texts, strict=True)), "item_id long, text string")
    docs = spark.createDataFrame([(i, f"before it {t} and after it") for i, t in enumerate(texts)], "doc_id long, text string")
    found = contamination.benchmark_passages(spark, docs, items).collect()
    assert sorted((r["doc_id"], r["item_id"], r["similarity"]) for r in found) == [(i, own, 1.0) for i, own in enumerate(ids)]
    assert contamination.drop_contaminated(spark, docs, items).count() == 0


def test_shards_are_even_whole_and_gapless(spark, docs, none):
    rows = spark.range(4000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") < 1500, 0).otherwise(F.col("id") % 1000).alias("text"), (F.col("id") % 97).alias("size")
    )
    placed = shards.assign_shards(spark, rows, "text", "doc_id", ["size"], shards=8).toPandas()
    assert len(placed) == 4000
    total = placed.groupby("shard")["size"].sum()
    assert len(total) == 8 and total.max() < 1.05 * total.mean() and total.min() > 0.95 * total.mean()
    for _, own in placed.groupby("shard"):
        assert sorted(own["slot"]) == list(range(len(own)))
    # Only the text that exceeds a shard is cut.
    assert (placed[placed.text > 0].groupby("text")["shard"].nunique() == 1).all()
    named = shards.assign_shards(spark, docs.withColumnRenamed("shard", "size"), "text", "doc_id", ["size"])
    assert named.count() == docs.count()
    assert shards.assign_shards(spark, none.drop("shard"), "text", "doc_id", ["n_chars"]).count() == 0


def test_mix_reaches_its_weights_and_keeps_every_document(spark, docs, none):
    tokens = {"a": 9000, "b": 900, "c": 100}
    even = mixing.weights_at(tokens, mixing.power_for_entropy(tokens, 1.2))
    assert abs(-sum(w * np.log2(w) for w in even.values()) - 1.2) < 1e-6
    power = mixing.power_for_repeats(tokens, 3.0)
    passes = [w / tokens[s] for s, w in mixing.weights_at(tokens, power).items()]
    assert abs(max(passes) / min(passes) - 3) < 1e-6
    rows = spark.range(5000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 10 < 8, "big").otherwise("small").alias("source"))
    drawn = mixing.mix_sources(spark, rows, F.lit(10), repeats=2.0, block_tokens=10_000).toPandas()
    assert drawn.doc_id.nunique() == 5000 and drawn.groupby("doc_id").size().max() == 2
    for source, own in drawn.groupby("source"):
        assert abs(len(own) / len(drawn) - own.mix_weight.iloc[0]) < 0.01, source
    first = drawn[drawn.mix_block == 0]
    assert abs((first.source == "small").mean() - (drawn.source == "small").mean()) < 0.05
    mixed = mixing.mix_sources(spark, token_counts.with_token_counts(spark, docs), F.col("n_tokens"))
    assert mixed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
    assert mixing.mix_sources(spark, token_counts.with_token_counts(spark, none), F.col("n_tokens")).count() == 0


def test_sources_without_spaces_have_their_full_share(spark, tmp_path):
    import corpus_pipeline

    rows = [(i, "漢字仮名交じり文の例" * 20 if i % 2 else "one two three four " * 50, "ab"[i % 2]) for i in range(40)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, source string")
    texts.write.parquet(str(tmp_path / "documents.parquet"))
    drawn = mixing.document_mix(spark, str(tmp_path)).toPandas()
    # The source without spaces has more tokens, so it is the other one that is repeated.
    assert (drawn.source == "b").sum() == 20 < (drawn.source == "a").sum()
    mixed = corpus_pipeline.mixed_sources(spark, texts, str(tmp_path))
    assert mixed.columns == texts.columns and mixed.distinct().count() == 40
    assert shards.document_shards(spark, str(tmp_path)).count() == 40


def test_archive_round_trip_and_lookup(spark):
    big = "<p>" + "x" * 1200
    rows = [(1, "http://www.b.example/a?q=1", big), (7, "https://b.example/b", big), (3, None, big), (4, "http://a.example/", None)]
    rows += [(5, "http://a.example/", "small ü"), (6, "http://c.example/ x", "small ü"), (None, "http://c.example/n", "y"), (9, "bad://[", "")]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, digest string")
    index = web_archive.write_archive(spark, pages.repartition(3))
    read = {r["page_id"]: r for r in web_archive.read_archive(index).collect()}
    assert len(read) == len(rows)
    for page_id, _, html in rows:
        data, r = (html or "").encode(), read[page_id]
        revisit = html == big and page_id != 7
        assert (r["payload_bytes"], r["payload_digest"]) == (len(data), hashlib.sha1(data).hexdigest())
        assert (r["record_type"], r["refers_to"]) == (("revisit", 7) if revisit else ("response", None))
        assert revisit or bytes(r["payload"]) == data
    wanted = spark.createDataFrame([("http://a.example/",), ("https://b.example/a?q=1",), ("http://none.example/",)], "url string")
    assert sorted(r["page_id"] for r in web_archive.find_pages(index, wanted).collect()) == [1, 4, 5]
    assert web_archive.read_archive(web_archive.write_archive(spark, pages.limit(0))).count() == 0


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_counts_match_the_library_at_every_prefix(docs, none):
    import sentencepiece

    path = tokenizer("piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = collections.Counter((r["doc_id"], r["text"] or "") for r in docs.collect())
    want = collections.Counter((i, tuple(len(model.encode(t[:k])) for k in range(1, min(len(t), 300) + 1))) for i, t in texts.elements())
    tables = token_counts.token_prefixes(docs, path).collect()
    assert collections.Counter((r["doc_id"], tuple(r["prefix_tokens"][:300])) for r in tables) == want
    assert collections.Counter((r["doc_id"], len(r["prefix_tokens"])) for r in tables) == collections.Counter((i, len(t)) for i, t in texts.elements())

    def fitting(text):
        return max((k for k in range(min(len(text), 300) + 1) if len(model.encode(text[:k])) <= 9), default=0)

    counted = token_counts.token_counts(docs, path, budget=9).collect()
    rows = collections.Counter((r["doc_id"], r["n_bytes"], r["n_tokens"], r["fitting_chars"]) for r in counted)
    assert rows == collections.Counter((i, len(t.encode()), len(model.encode(t)), fitting(t)) for i, t in texts.elements())
    for file in (path, tokenizer("word_bpe_49k.json")):
        by_budget = [token_counts.token_counts(docs, file, budget).drop("fitting_chars").collect() for budget in (9, None)]
        assert collections.Counter(by_budget[0]) == collections.Counter(by_budget[1])
    assert token_counts.token_prefixes(none, path).count() == token_counts.token_counts(none, path).count() == 0


def test_prefixes_of_unusual_words():
    import sentencepiece

    path = tokenizer("piece_bpe_32k.model")
    model, prefixes = sentencepiece.SentencePieceProcessor(model_file=path), token_counts.PiecePrefixes(path)
    pieces = sorted(prefixes.known)
    rng = np.random.default_rng(4)
    # Made-up texts: runs of one character, blanks, characters without a piece, and pieces put side by side.
    made = ["a" * 70, " " * 40 + "x", "=" * 99, "\x00\x01é①é", "▁ ▁a", "<s></s><0x41>", "😀" * 50]
    made += ["".join(rng.choice(pieces, 6)) for _ in range(300)]
    for text in made:
        assert token_counts.at_every_character(prefixes.words(text)).tolist() == [len(model.encode(text[:k])) for k in range(1, len(text) + 1)]


def test_boundaries_survive_their_coding():
    rng = np.random.default_rng(1)
    for values in ([], [0], [0, 0, 0], [5] * 700, np.sort(rng.integers(0, 10**9, 5000)), np.arange(2000)):
        coded = EliasFano.encode(np.array(values, np.int64))
        assert coded.select(np.arange(len(values))).tolist() == list(values)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_files_return_what_the_library_encodes(spark, docs, none, name):
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(tokenizer(name))
    read = token_files.read_token_files(token_files.write_token_files(spark, docs, tokenizer(name))).orderBy("start").collect()
    want = collections.Counter()
    for r in docs.collect():
        want[(r["doc_id"], tuple(model.encode(r["text"] or "", add_special_tokens=False).ids + [2]))] += 1
    assert collections.Counter((r["doc_id"], tuple(np.frombuffer(r["token_ids"], "<u4").tolist())) for r in read) == want
    ids = [-1 if r["doc_id"] is None else r["doc_id"] for r in read]
    assert ids == sorted(ids)
    assert [r["start"] for r in read] == np.cumsum([0] + [r["n_tokens"] for r in read])[:-1].tolist()
    assert token_files.read_token_files(token_files.write_token_files(spark, none, tokenizer(name))).count() == 0


def test_words_of_latin_letters_are_encoded_by_the_model_alone():
    encoder = token_files.Encoder(tokenizer("word_bpe_49k.json"))
    whole, passed = encoder._encode, []
    encoder._encode = lambda texts: passed.extend(texts) or whole(texts)
    # Made-up texts.
    words = ["Größe naïve, ŁÓDŹ (sic!) the THE... end***", "", "  The\x0bGröße\n"]
    assert encoder.encode([t.encode() for t in words]) == whole([t.encode() for t in words])
    assert sorted(passed) == [b"", b"(sic!)", b"***", b",", b"..."]
    odd = ["İstanbul ŉ ſo ΣΑΣ e\u0301a don't I'LL a1b22 x\x1cy\x85z", "<|endoftext|>a b<|endoftext|> endoftext|>", "각 ᄀ\u1161 ǅ 😀a"]
    assert encoder.encode([t.encode() for t in odd]) == whole([t.encode() for t in odd])


def test_token_writer_cuts_up_little_text_at_once(tmp_path, monkeypatch):
    import pyarrow as pa

    sizes = []

    class Counting:
        dtype = np.dtype("<u2")

        def encode(self, texts):
            sizes.append(sum(map(len, texts)))
            return [b""] * len(texts)

    monkeypatch.setattr(token_files, "held", lambda *_: Counting())
    texts = ["some words " * 1000] * 500
    batch = pa.RecordBatch.from_pydict({"id": list(range(500)), "tie": [0] * 500, "text": texts})
    (written,) = token_files._writer(str(tmp_path), "", 2)(iter([batch]))
    assert written["documents"].to_pylist() == [500] and sum(sizes) == 500 * 11_000
    assert max(sizes) < (1 << 20) + 11_000


def test_small_batches_reach_python(spark):
    import pyarrow as pa

    before = spark.conf.get(inputs.BATCH_ROWS)
    rows = spark.range(0, 5000, 1, 1).selectExpr("id", "'text' as text")
    sizes = lambda batches: (pa.RecordBatch.from_pydict({"rows": [b.num_rows]}) for b in batches)
    with inputs.small_batches(spark):
        assert {r["rows"] for r in rows.mapInArrow(sizes, "rows long").collect()} == {1000}
    assert spark.conf.get(inputs.BATCH_ROWS) == before


def test_languages_of_held_out_texts(spark, docs, none):
    parts = {"aa": ["tion", "ing", "the", "er"], "bb": ["eux", "oi", "que", "ère"], "cc": ["sch", "ung", "ä", "keit"]}
    rows = []
    for i in range(300):
        rng, lang = random.Random(i), sorted(parts)[i % 3]
        rows.append((lang, " ".join("".join(rng.choices(parts[lang], k=rng.randint(1, 4))) for _ in range(30))))
    every = spark.createDataFrame(rows, "lang string, text string").withColumn("doc_id", F.monotonically_increasing_id())
    sample = language.labelled_sample(every.limit(150))
    found = language.predict_languages(every, sample).join(every, "doc_id")
    assert found.filter("lang = lang_pred and score between 0 and 1").count() >= 297
    odd = {r["doc_id"]: r for r in language.predict_languages(docs.filter("text is null or text rlike '^\\\\s*$'"), sample).collect()}
    assert len(odd) == 3 and {r["lang_pred"] for r in odd.values()} == {"und"}
    assert language.drop_unknown_language(docs, sample).count() == docs.count() - 3
    assert language.predict_languages(none, language.labelled_sample(none)).count() == 0


def test_pipeline_drops_noise_and_unlearned_languages(spark):
    import corpus_pipeline

    parts = {"aa": ["tion", "ing", "the", "er"], "bb": ["eux", "oi", "que", "ère"]}
    rows = []
    for i in range(300):
        rng, lang = random.Random(i), sorted(parts)[i % 2]
        rows.append((i, lang, " ".join("".join(rng.choices(parts[lang], k=rng.randint(1, 4))) for _ in range(rng.choice([1, 5, 30])))))
    rows += [(1000 + i, None, "".join(random.Random(i).choices("abcdefghijklmnopqrstuvwxyz ", k=300))) for i in range(20)]
    rows.append((2000, None, "Это предложение на языке, которого никто не учил."))
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    assert {r["doc_id"] for r in corpus_pipeline.known_language(spark, docs, "").collect()} == set(range(300))


def test_nearest_vectors_against_all_pairs(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(3000, 16))
    vectors[100:400] = vectors[0]  # a common vector
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(5000, None, "x"), (5050, [0.0] * 16, "x"), (5100, [float("nan")] * 16, "x"), (5150, [None] + [1.0] * 15, "x"), (None, [1.0] * 16, "x"), rows[0]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, unit string")
    got = vector_search.nearest_vectors(spark, table, F.col("vec_id") % 50 == 0).toPandas()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 3000, 50):
        score = (unit * unit[query]).sum(axis=1).round(12)
        score[query] = -2
        want = np.lexsort((np.arange(3000), -score))[:5]
        own = got[got.query_id == query].sort_values("rank")
        assert own["rank"].tolist() == [1, 2, 3, 4, 5]
        hits += len(set(want) & set(own.vec_id))
    assert set(got.query_id) == set(range(0, 3000, 50)) and hits >= 0.9 * 300
    assert got[got.query_id == 0].sort_values("rank").vec_id.tolist() == [100, 101, 102, 103, 104]
    assert vector_search.nearest_vectors(spark, table.limit(0), F.lit(True)).count() == 0


def test_text_probabilities(spark, docs, none):
    training = docs.filter("doc_id % 2 = 0")
    tokens = lambda text: [*WORD.findall((text or "").encode().lower()), None]
    seen = collections.Counter(t for r in training.collect() for t in tokens(r["text"]))
    total = sum(seen.values())
    want = collections.Counter()
    for r in docs.collect():
        own = tokens(r["text"])
        base = sum(np.log10((seen[t] + 1) / (total + len(seen) + 1)) for t in own)
        want[(r["doc_id"], len(own), sum(t in seen for t in own), total, round(float(base), 3))] += 1
    got = text_probability.text_probabilities(spark, docs, training).collect()
    assert collections.Counter((*r[:4], round(r["base_score"], 3)) for r in got) == want
    assert all(r["score"] < 0 for r in got)
    assert text_probability.text_probabilities(spark, none, none).count() == 0


def test_rare_grams_count_in_the_score(spark, docs, monkeypatch):
    from shopflow.llm.byte_model import ByteModel, grams

    monkeypatch.setattr(text_probability, "MODEL_GRAMS", 50)
    training = docs.filter("doc_id % 2 = 0")
    own = lambda r: np.concatenate(list(grams((r["text"] or "").encode().lower(), text_probability.ORDER)))
    whole = ByteModel(*np.unique(np.concatenate([own(r) for r in training.collect()]), return_counts=True), text_probability.ORDER)
    want = sorted((r["doc_id"] or -1, float(whole.log10(own(r)).sum())) for r in docs.collect())
    got = sorted((r["doc_id"] or -1, r["score"]) for r in text_probability.text_probabilities(spark, docs, training).collect())
    assert [i for i, _ in got] == [i for i, _ in want]
    assert np.allclose([s for _, s in got], [s for _, s in want], rtol=1e-6)


def test_byte_model_is_a_distribution():
    from shopflow.llm.byte_model import SYMBOLS, ByteModel, grams

    text = b"abracadabra and alakazam, said the magician to the rabbit"
    top, counts = np.unique(np.concatenate(list(grams(text, 3))), return_counts=True)
    model = ByteModel(top, counts, 3)
    for context in (b"bra", b"zzz", b"e r", b"xra"):
        packed = np.uint64(int.from_bytes(context, "big") << 8) | np.arange(256, dtype=np.uint64)
        total = (10 ** model.log10(packed)).sum()
        assert 1 - 2 / SYMBOLS < total <= 1 + 1e-5


def test_filters_keep_columns_of_any_name(spark, docs):
    names = ["passage_key", "near_duplicate_key", "key", "row", "_source", "_row", "_tokens"]
    extra = docs.select("doc_id", "text", "source", *[F.concat(F.lit(f"{n} "), "doc_id").alias(n) for n in names])
    items = spark.createDataFrame([(1, " ".join(sentence(12, 60)))], "item_id long, text string")
    kept = [
        contamination.drop_contaminated(spark, extra, items),
        near_duplicates.drop_near_duplicates(spark, extra),
        mixing.mix_sources(spark, extra, F.length("text")),
    ]
    for df in kept:
        rows = df.where("doc_id is not null").collect()
        assert rows and df.columns[: len(extra.columns)] == extra.columns
        assert all(r[n] == f"{n} {r['doc_id']}" for r in rows for n in names)
    assert kept[0].count() < extra.count()  # one text is the benchmark item


def test_filters_leave_only_their_result_behind(spark, docs, tmp_path, monkeypatch):
    monkeypatch.setattr(inputs, "new_run_dir", lambda _, job: str(tmp_path / f"{job}-{uuid.uuid4().hex}"))
    near_duplicates.drop_near_duplicates(spark, docs).count()
    items = spark.createDataFrame([(1, " ".join(sentence(12, 60)))], "item_id long, text string")
    contamination.drop_contaminated(spark, docs, items).count()
    assert sorted(name.rsplit("-", 1)[0] for name in os.listdir(tmp_path)) == ["contaminated", "near-duplicate-choice"]


def test_sources_are_mixed_without_writing_texts_again(spark, docs, monkeypatch):
    import corpus_pipeline

    path, written = tokenizer("word_bpe_49k.json"), []
    counted = token_counts.with_token_counts(spark, docs, path, keep_text=True)
    count = lambda *a, **k: written.append(token_counts.with_token_counts(*a, **k)) or written[-1]
    monkeypatch.setattr(corpus_pipeline, "with_token_counts", count)
    mixed = corpus_pipeline.mixed_sources(spark, docs, "")
    assert collections.Counter(mixed.collect()) == collections.Counter(mixing.mix_sources(spark, counted, F.col("n_tokens")).select(docs.columns).collect())
    assert mixed.columns == docs.columns and "text" not in written[0].columns
