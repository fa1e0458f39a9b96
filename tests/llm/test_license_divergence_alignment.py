"""License notices, source divergence and token alignment against plain versions on small rows.

All texts are made up for the tests.
"""

import collections
import hashlib
import os
import random
import re

import pytest

from shopflow.llm import license_notices, source_divergence, token_alignment

DOCS = "doc_id long, text string, lang string, source string, n_words long, notices string, term string, block int"
WORDS = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
TERMS = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
NOTICES = [
    "See the MIT License, the mit-license and the MIT\nLicense!",
    "released under the Apache Licence, version 2",  # one letter changed
    "GNU Genral Public Licence",  # two errors
    "GNU Gxxral Pubic Licence",  # too many errors
    "it licenses emit license smit license",  # none
    "CC BY cc by 4.0 (cc) by",
    "Permission is hereby granted, free of charge, to any person",
    "apache license apache licence apache license",
]


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


@pytest.fixture(scope="module")
def docs(spark):
    """Texts of two languages and uneven sources, beside null, empty, very long and repeated rows; the last
    columns have names that the operators use themselves."""
    rng = random.Random(5)
    common = ["straße", "Table", "ñandú", "漢字", "it's", "don", "word", "and", "the", "end", "a1b", "12"]
    texts = [" ".join(rng.choice(common) for _ in range(rng.randint(1, 60))) for _ in range(40)] + NOTICES
    texts += [None, "", " \n\t ", "…!?", "a▁b", "\x00 nul", "  two  spaces  ", "<s> </s> <|endoftext|> <0x41>", "é ﬁ Ⅷ"]
    texts += [" ".join(rng.choice(common) for _ in range(120_000)), "x" * 5_000]
    rows = [(i, t, ["en", "de", None][i % 7 % 3], ["web", "web", "web", "books", None][i % 5], 1, "x", "y", 3) for i, t in enumerate(texts)]
    rows += [rows[0], rows[0], (None, "no id", "xx", "lonely", None, None, None, None), (None, None, "yy", "silent", None, None, None, None)]
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def key(rows):
    return sorted(tuple((x is None, x if x is not None else 0) for x in r) for r in rows)


def test_license_names_match_plain_search(docs, none):
    want = []
    for r in docs.collect():
        words = WORDS.findall(lower(r["text"]))
        places = []
        for phrase, label in license_notices.NAMES:
            p = phrase.split()
            places += [(i, label) for i in range(len(words)) if words[i : i + len(p)] == p]
        starts = [i for i, _ in places]
        want.append((r["doc_id"], len(words), len(places), min(starts, default=None), max(starts, default=None)))
    found = license_notices.find_notices(docs).collect()
    names = [phrase for phrase, _ in license_notices.NAMES]
    got = []
    for r in found:
        starts = [n["first_word"] for n in r["notices"] if n["errors"] == 0 and n["phrase"] in names]
        got.append((r["doc_id"], r["n_words"], len(starts), min(starts, default=None), max(starts, default=None)))
    assert key(got) == key(want)
    assert license_notices.find_notices(none).count() == 0


def test_edited_notices_are_found_with_their_place(docs):
    texts = dict(docs.select("doc_id", "text").collect())
    found = {r["doc_id"]: r["notices"] for r in license_notices.find_notices(docs).collect()}
    by_text = {texts[i]: notices for i, notices in found.items()}
    seen = [[(n["label"], n["errors"]) for n in by_text[t]] for t in NOTICES]
    assert seen[:6] == [[("mit", 0)] * 3, [("apache", 1)], [("gpl", 2)], [], [], [("cc-by", 0)] * 3]
    assert seen[6] == [("mit", 0)] and seen[7] == [("apache", 0), ("apache", 1), ("apache", 0)]
    for text in NOTICES:
        for n in by_text[text]:
            assert text.encode()[n["start"] : n["end"]].decode().lower()[:2] == n["phrase"][:2]
            assert n["last_word"] - n["first_word"] == n["phrase"].count(" ")


def test_seeds_lose_no_place_within_the_errors():
    notice = license_notices.Notice("apache license agreement of the project", "x")
    rng = random.Random(2)
    for _ in range(300):
        letters = list(notice.phrase)
        for _ in range(rng.randint(0, notice.errors)):
            i = rng.randrange(1, len(letters) - 1)
            letters[i : i + 1] = rng.choice([[], ["q"], [letters[i], "q"]])
        text = f" some words {''.join(letters)} more words ".encode()
        hits = list(notice.find(text))
        assert len(hits) == 1 and hits[0].errors <= notice.errors, text


def plain_divergence(rows):
    of_lang, counts = collections.defaultdict(collections.Counter), collections.defaultdict(collections.Counter)
    for r in rows:
        terms = TERMS.findall(lower(r["text"]))
        of_lang[r["lang"] or ""].update(set(terms))
        counts[r["lang"] or "", r["source"] or ""].update(terms)
    out = []
    for lang, held in of_lang.items():
        kept = sorted((t for t, n in held.items() if n >= 3), key=str.encode)
        sources = {s: c for (l, s), c in counts.items() if l == lang}

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 1) // (total + len(kept)) for t in kept}

        p = {s: shares(c) for s, c in sources.items()}
        q = shares(sum(sources.values(), collections.Counter()))
        far = lambda a, b: (a - b) ** 2 // b
        for s in sources:
            pairs = [(sum(far(p[s][t], p[o][t]) for t in kept), o) for o in sources if o != s]
            terms = [(far(p[s][t], q[t]), t) for t in kept if sources[s][t] and p[s][t] > q[t]]
            for part, found, most in (("pair", pairs, None), ("term", terms, 200)):
                found.sort(key=lambda x: (-x[0], x[1].encode()))
                out += [(lang, s, part, item, value, i) for i, (value, item) in enumerate(found[:most], 1)]
    return out


def test_divergence_matches_plain_arithmetic(spark, docs, none):
    got = [tuple(r) for r in source_divergence.source_divergence(spark, docs).collect()]
    assert sorted(got) == sorted(plain_divergence(docs.collect()))
    assert any(r[2] == "pair" for r in got) and any(r[2] == "term" for r in got)
    assert source_divergence.source_divergence(spark, none).count() == 0


def test_divergence_of_counts_passed_on_early(spark, docs, monkeypatch):
    batches = [b for b in docs.fillna("").select("text", "lang", "source").toArrow().to_batches()]
    whole = collections.Counter()
    for b in source_divergence._count(iter(batches)):
        for r in b.to_pylist():
            whole[r["lang"], r["source"], r["term"]] += r["n"]
    monkeypatch.setattr(source_divergence, "HELD_TERMS", 1)
    cut = collections.Counter()
    for b in source_divergence._count(iter(batches * 2)):
        for r in b.to_pylist():
            cut[r["lang"], r["source"], r["term"]] += r["n"]
    assert cut == {k: 2 * n for k, n in whole.items()}


def tokenizers():
    home = os.environ["TOKENIZER_DIR"]
    return os.path.join(home, "byte_bpe_50k.json"), os.path.join(home, "piece_bpe_32k.model")


def plain_alignment(rows):
    import sentencepiece
    from tokenizers import Tokenizer, decoders

    a, b = Tokenizer.from_file(tokenizers()[0]), sentencepiece.SentencePieceProcessor(model_file=tokenizers()[1])
    a.encode_special_tokens = True
    found, counts = [], collections.Counter()
    for r in rows:
        text = r["text"] or ""
        x = a.encode(" " + text, add_special_tokens=False)
        y = b.encode(text)
        spans = [b.id_to_piece(i) for i in y]
        spans = [bytes([int(s[3:5], 16)]) if b.is_byte(i) else s.replace("▁", " ").encode() for i, s in zip(y, spans)]
        if not text or b"".join(spans) != (" " + text).encode():
            found.append((r["doc_id"], [], [], [], ""))
            continue
        # The byte-level tokens' ends, from the characters that stand for one byte each.
        x_ends, y_ends, at = [], [], 0
        for t in x.tokens:
            at += len(t)
            x_ends.append(at)
        assert at == len((" " + text).encode()) and decoders.ByteLevel().decode(x.tokens) == " " + text
        at = 0
        for s in spans:
            at += len(s)
            y_ends.append(at)
        common = sorted(set(x_ends) & set(y_ends))
        groups, links, i, j = [], [], 0, 0
        for end in common:
            i2, j2 = x_ends.index(end, i) + 1, y_ends.index(end, j) + 1
            groups.append(",".join(map(str, x.ids[i:i2])) + "|" + ",".join(map(str, y[j:j2])))
            for k in range(i, i2):
                for l in range(j, j2):
                    if max(([0] + x_ends)[k], ([0] + y_ends)[l]) < min(x_ends[k], y_ends[l]):
                        links.append((x.ids[k], y[l]))
            i, j = i2, j2
        counts.update(links)
        found.append((r["doc_id"], x.ids, y, links, ";".join(groups)))
    top = collections.Counter()
    for (_, y), n in counts.items():
        top[y] = max(top[y], n)
    return counts, [
        (i, len(x), len(y), len(g.split(";")) if g else 0, len(links), sum(counts[p] == top[p[1]] for p in links),
         sum(counts[p] for p in links), hashlib.sha256(g.encode()).hexdigest() if g else "")
        for i, x, y, links, g in found
    ]


@pytest.mark.parametrize("small_blocks", [False, True])
def test_alignment_matches_plain_version(spark, docs, none, small_blocks, monkeypatch):
    rows = docs.where("length(text) < 10000 or text is null")
    if small_blocks:  # so that a task passes on several blocks
        monkeypatch.setattr(token_alignment, "GROUP_BYTES", 500)
        real = token_alignment._index

        def cut(*args):
            run = real(*args)

            def small(batches):
                token_alignment.BLOCK_LINKS, token_alignment.GROUP_BYTES = 50, 500
                return run(batches)

            return small

        monkeypatch.setattr(token_alignment, "_index", cut)
    aligned, pairs = token_alignment.token_alignment(spark, rows, tokenizers())
    counts, want = plain_alignment(rows.collect())
    assert key(map(tuple, aligned.collect())) == key(want)
    assert {(r["a"], r["b"]): r["links"] for r in pairs.collect()} == counts
    assert token_alignment.token_alignment(spark, none, tokenizers())[0].count() == 0


def test_alignment_moves_bitmaps_once(spark, docs):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with tables too large to broadcast
    try:
        aligned, _ = token_alignment.token_alignment(spark, docs.where("length(text) < 100"), tokenizers())
        plan = aligned._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    joins = re.findall(r"Join Inner.*\n.*Project .*", plan)
    assert joins and not any("planes" in j for j in joins)


def test_bitmaps_of_common_pairs():
    import numpy as np
    import pyarrow as pa

    rng = np.random.default_rng(1)
    entries = [(p, d, int(rng.integers(1, 9))) for p, share in enumerate((0.9, 0.001, 0.3)) for d in np.flatnonzero(rng.random(1 << 16) < share)]
    pair, document, links = map(np.array, zip(*entries))
    planes, total = token_alignment._planes(pair, document, links)
    assert total.tolist() == [int(links[pair == p].sum()) for p in range(3)]
    weights = np.array([5, 7, 11])
    table = pa.table({"block": [1] * 3, "planes": planes, "count": weights, "best": [1, 0, 0]})
    scores = token_alignment._scores(table)
    want = np.zeros(1 << 16, np.int64)
    np.add.at(want, document, links * weights[pair])
    assert scores["document"].to_pylist() == np.flatnonzero(want).tolist()
    assert scores["count_sum"].to_pylist() == want[want > 0].tolist()
