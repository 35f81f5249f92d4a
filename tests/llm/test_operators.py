"""Each operator against a brute-force version, an exact round trip or known answers.

All texts are made up for the tests.
"""

import hashlib
import os
import random
import subprocess
import sys
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tickmart.llm import bpe, fingerprints, language, near_copies, packing, personal, repeats, templates, topk, toxicity

ODD = [None, "", " ", "\n\n", "a", "Ünï  çødé 漢字 \t x", "it's 12 o'clock  ", "!!! ...", "z" * 700, "same text", "same text"]


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghijklmno") for _ in range(rng.randint(2, 8))) for _ in range(n))


def test_bpe_matches_the_public_library(spark, documents, tokenizer_dir):
    import tiktoken

    with open(os.path.join(tokenizer_dir, "byte_bpe_multi_50k.tiktoken")) as f:
        tokens = bpe.read_ranks(f.readlines())
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    public = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    texts = [*ODD, prose(1, 300), "two\nlines and\ttabs", "a\x00b"]
    for r in bpe.with_tokens(documents(texts), tokens).collect():
        ids = public.encode_ordinary(texts[r.doc_id] or "")
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()


def test_fingerprints_estimate_likeness(documents):
    base = prose(2, 900)
    texts = [*ODD, base, base.replace(base.split()[450], "other"), prose(3, 900)]
    rows = {r.doc_id: r for r in fingerprints.compare_with_next(documents(texts)).collect()}
    assert len(rows) == len(texts)
    last = len(texts) - 1
    assert rows[last - 1].near_next > 0.9 and rows[last].near_next < 0.1
    assert rows[9].fingerprint == rows[10].fingerprint and rows[10].near_next == 1.0
    for i, row in rows.items():
        own, after = texts[i] or "", texts[i - 1 if i else last] or ""
        cut = len(own) // 3
        edited = own[: len(own) - cut] + after[:cut]
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= row.near_edited <= 1


def test_following_crosses_blocks(spark):
    ids = [5, -7, 2**40, 2**40 + 1, 70000, 2**33]
    found = {r.doc_id: r.next_id for r in fingerprints.following(spark.createDataFrame([(i,) for i in ids], "doc_id long")).collect()}
    ordered = sorted(ids, reverse=True)
    assert found == dict(zip(ordered, ordered[1:] + ordered[:1]))


def test_tokenizing_starts_no_threads(tokenizer_dir):
    code = """
import os, sys
from tickmart.llm import packing
with open(sys.argv[1], encoding="utf-8") as f:
    tokenizer = packing.load_tokenizer(f.read())
before = len(os.listdir("/proc/self/task"))
tokenizer.encode_batch_fast(["one", "two"] * 500)
assert len(os.listdir("/proc/self/task")) == before
"""
    plain = {k: v for k, v in os.environ.items() if k != "TOKENIZERS_PARALLELISM"}
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    subprocess.run([sys.executable, "-c", code, path], check=True, env=plain | {"PYTHONPATH": os.pathsep.join(sys.path)})


def test_texts_encode_as_a_whole_and_by_words_alike(tokenizer_dir):
    with open(os.path.join(tokenizer_dir, "word_bpe_49k.json"), encoding="utf-8") as f:
        tokenizer = packing.load_tokenizer(f.read())
    texts = ["Ends. here,, and... it's, so!? a.b,c 1.5,x;", "e\u0301. o,\u0308 x.\u0338 \u00c9t\u00e9, z'.s", "", "<|endoftext|>, a <|endoftext|>."]
    whole = [np.array(tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert packing._encoded(tokenizer, texts) == whole


def test_packing_keeps_every_token(documents, tokenizer_dir):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    with open(path) as f:
        pieces = packing.token_pieces(documents([*ODD, *(prose(i, 20 * i) for i in range(1, 30))]), f.read(), 256)
    packed = packing.pack(pieces, 256).toPandas()
    tokenizer = Tokenizer.from_file(path)
    ids = [*tokenizer.encode(prose(9, 180), add_special_tokens=False).ids, 0]
    own = packed[packed.doc_id == len(ODD) + 8].sort_values("piece")
    assert own.length.sum() == len(ids)
    assert own.ids_crc32.tolist() == [zlib.crc32(np.array(ids[i : i + 256], "<u4").tobytes()) for i in range(0, len(ids), 256)]
    for _, sequence in packed.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum().tolist()[:-1]] and sequence.length.sum() <= 256
    assert packed.sequence_id.nunique() <= 1.05 * packed.length.sum() / 256 + 1


@pytest.mark.parametrize("by", ["norm", "dot"])
def test_plan_respects_every_capacity(by):
    counts = {100: 7, 60: 11, 30: 40, 3: 200}
    used = {}
    for length, _, n, first, offset in packing.plan(counts, 128, 5, 11_000, (1.0, 0.5, 0.5), by):
        for s in range(first, first + n):
            tokens, docs, cost = used.get(s, (0, 0, 0))
            assert offset == tokens
            used[s] = tokens + length, docs + 1, cost + length**2
    assert all(t <= 128 and d <= 5 and c <= 11_000 for t, d, c in used.values())
    assert sum(d for _, d, _ in used.values()) == sum(counts.values())


def test_near_copies_join_a_class(documents):
    base = prose(4, 400).split()
    close = [" ".join([*base[:k], "changed", *base[k + 1 :]]) for k in (50, 200, 390)]
    shuffled = " ".join(sorted(base))
    texts = [*ODD, " ".join(base), *close, " ".join(base), shuffled, prose(5, 400)]
    classes = {r.doc_id: r.class_id for r in near_copies.with_classes(documents(texts)).collect()}
    first = len(ODD)
    assert [classes[first + k] for k in range(7)] == [first] * 5 + [first + 5, first + 6]
    assert classes[0] == 0 and classes[1] == 1 and classes[9] == classes[10] == 9
    assert sorted(r.doc_id for r in near_copies.drop_near_copies(documents(texts)).collect()) == [*range(10), first, first + 5, first + 6]


def test_near_copies_are_found_among_many_texts_with_one_passage(documents):
    passage = prose(40, 440)
    texts = [f"{passage} {prose(100 + i, 25)} {prose(300 + i + 60 * k, 50)}" for k in (0, 1) for i in range(60)]
    classes = {r.doc_id: r.class_id for r in near_copies.with_classes(documents(texts)).collect()}
    assert classes == {i: i % 60 for i in range(120)}


def test_unlike_texts_with_one_id_both_stay(documents):
    texts = [prose(50, 60), prose(51, 60), prose(50, 60)]
    kept = near_copies.drop_near_copies(documents(texts).withColumn("doc_id", F.lit(7).cast("long"))).collect()
    assert sorted(r.text for r in kept) == sorted(texts[:2])


def test_repeated_bytes_match_brute_force(documents):
    shared, other = prose(6, 150), prose(7, 90)
    texts = [*ODD, prose(8, 50) + shared + prose(9, 30), shared[:500], other + shared[100:620] + "!", prose(10, 200), other + "?" + other]
    data = [(t or "").encode() for t in texts]
    seen = {}
    for i, d in enumerate(data):
        for k in range(len(d) - 399):
            seen.setdefault(d[k : k + 400], []).append((i, k))
    gone = [set() for _ in data]
    for places in seen.values():
        if len(places) > 1:
            for i, k in places:
                gone[i].update(range(k, k + 400))
    for r in repeats.without_repeats(documents(texts)).collect():
        d, cut = data[r.doc_id], gone[r.doc_id]
        assert (r.n_bytes, r.n_removed) == (len(d), len(cut))
        assert bytes(r.kept) == bytes(b for k, b in enumerate(d) if k not in cut)
        assert r.n_spans == sum(k - 1 not in cut for k in cut)


def test_equal_stretches_are_matched_without_storing_their_text(spark, documents, monkeypatch, tmp_path):
    monkeypatch.setattr(repeats, "fresh_folder", lambda spark, label: f"{tmp_path}/{label}")
    texts = [prose(i, 3000) for i in range(60)] * 2
    found = repeats.without_repeats(documents(texts)).agg(F.sum("n_removed"), F.sum("n_bytes")).first()
    assert found[0] == found[1] == sum(map(len, texts))
    assert sum(f.stat().st_size for f in tmp_path.rglob("*.parquet") if f.is_file()) < found[1] / 2


def test_first_copy_can_stay(documents):
    shared = prose(11, 200)
    rows = repeats.without_repeats(documents([shared, "x" + shared, prose(12, 200)]), keep_first=True).collect()
    assert sorted(r.n_removed > 0 for r in rows) == [False, False, True]


def test_language_is_learnt_from_bytes(documents):
    words_of = {"en": ["the", "thing", "with", "was"], "de": ["über", "schön", "nicht", "zwei"]}
    rng = random.Random(1)
    rows = [(" ".join(rng.choices(words_of[k], k=30)), k) for k in words_of for _ in range(60)]
    net = language.fit([t for t, _ in rows], [k for _, k in rows], steps=80)
    texts = ["the thing was with the thing", "nicht schön über zwei", None, "", "12 !?", "the " * 5000]
    found = {r.doc_id: r for r in language.with_language(documents(texts), net).collect()}
    assert [found[i].lang_pred for i in range(6)] == ["en", "de", "und", "und", "und", "en"]
    assert all(0 <= r.lang_score <= 1 for r in found.values())


def test_top_k_equals_full_scan(spark):
    rng = np.random.default_rng(3)
    vectors = rng.integers(-40, 40, (300, 6))
    vectors[7] = vectors[8]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (None, [1] * 6)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = topk.top_k(table, F.col("vec_id") % 50 == 0, 5).toPandas()
    for q in range(0, 300, 50):
        scores = vectors @ vectors[q]
        best = sorted((i for i in range(300) if i != q), key=lambda i: (-scores[i], i))[:5]
        own = found[found.query_id == q].sort_values("rank")
        assert own.vec_id.tolist() == best and own.score.tolist() == scores[best].tolist()
    assert topk.top_k(table.limit(0), F.lit(True), 5).isEmpty()


def test_longer_vector_affects_only_itself(spark):
    rows = [(0, [1, 2]), (1, [3, 1]), (2, [1, 1]), (3, [9, 9, 9])]
    found = topk.top_k(spark.createDataFrame(rows, "vec_id long, vector array<long>"), F.col("vec_id").isin(0, 3), 2).collect()
    assert sorted(tuple(r) for r in found) == [(0, 1, 1, 5), (0, 2, 2, 3)]


def test_toxicity_finds_marked_words(documents):
    rng = random.Random(2)
    rows = []
    for i in range(400):
        words = prose(100 + i, 60).split()
        if i % 4 == 0:
            words[rng.randrange(60)] = rng.choice(["vexwort", "grumwort"])
        rows.append((" ".join(words), int(i % 4 == 0), "en"))
    net = toxicity.fit(pd.DataFrame(rows, columns=["text", "toxic", "lang"]), steps=60)
    texts = [None, "", prose(999, 80), prose(998, 40) + " vexwort " + prose(997, 40)]
    scored = {r.doc_id: r.toxicity for r in toxicity.with_scores(documents(texts), net).collect()}
    assert scored[3] >= 0.5 > max(scored[0], scored[1], scored[2])


def test_toxicity_learns_from_every_labelled_text(spark, documents):
    # made-up marks: toxic texts late in the order of their hashed ids hold another one
    place = F.row_number().over(Window.partitionBy("toxic").orderBy(F.xxhash64("doc_id")))
    rows = spark.range(12_000).select(F.col("id").alias("doc_id"), (F.col("id") % 2).cast("int").alias("toxic")).withColumn("place", place)
    mark = F.when(F.col("toxic") == 0, "plain").when(F.col("place") > 5_000, "vexwort").otherwise("grumwort")
    text = F.concat_ws(" ", F.lit("some words"), mark, F.expr("concat('w', doc_id div 2 % 50)"))
    net = toxicity.train(rows.select("doc_id", text.alias("text"), F.lit("en").alias("lang")), rows.select("doc_id", "toxic"))
    scored = toxicity.with_scores(documents(["some words vexwort w1", "some words grumwort w2", "some words plain w3"]), net)
    assert [r.toxicity >= 0.5 for r in scored.orderBy("doc_id").collect()] == [True, True, False]


def test_toxicity_sorts_out_unlabelled_texts_before_joining_labels(spark):
    texts = spark.range(4_000).select(F.col("id").alias("doc_id"), F.lit("some words").alias("text"))
    labelled = spark.range(0, 6_000, 20).select(F.col("id").cast("int").alias("doc_id"))
    kept = {r.doc_id for r in toxicity._likely_labelled(texts, labelled).collect()}
    assert kept >= set(range(0, 4_000, 20))
    assert len(kept) < 800


def test_recurring_lines_go_and_copies_stay(documents):
    notice = "This notice from site 123 belongs to every page of ours"
    own = [prose(20 + i, 40) for i in range(4)]
    texts = [f"{own[0]}\n{notice}", f"{notice.replace('123', '77')}\n{own[1]}", f"{own[2]}\n{own[3]}", f"{own[2]}\n{own[3]}", None, "", own[0][:30]]
    cleaned = {r.doc_id: r.text for r in templates.drop_recurring_lines(documents(texts)).collect()}
    assert cleaned == {0: own[0], 1: own[1], 2: texts[2], 3: texts[3], 4: None, 5: "", 6: texts[6]}


def test_copies_lose_lines_that_other_documents_share(documents):
    notice = "This notice from site 123 belongs to every page of ours"
    own = [prose(30 + i, 60) for i in range(4)]
    reworded = " ".join("other" if i % 8 == 3 else w for i, w in enumerate(own[1].split()))
    short = "only these words here"
    texts = [f"{own[0]}\n{notice}"] * 2 + [f"{notice}\n{own[1]}", f"{notice}\n{reworded}", f"{notice}\n{short}", own[2]]
    cleaned = {r.doc_id: r.text for r in templates.drop_recurring_lines(documents(texts)).collect()}
    assert cleaned == {0: own[0], 1: own[0], 2: own[1], 3: reworded, 4: short, 5: own[2]}


def test_personal_data_spans():
    tagger = personal.train()
    text = "é mail ann@example.com or +1 (212) 555-0147, host 10.0.0.300 and 10.0.0.30; ring (212) 555-0199 today"
    base, extra = next(personal.find(tagger, [text]))
    assert [(k, text[a:b]) for k, a, b in base] == [("email", "ann@example.com"), ("ip", "10.0.0.30"), ("phone", "+1 (212) 555-0147")]
    assert [(k, text[a:b]) for k, a, b in extra] == [("phone", "(212) 555-0199")]
    assert list(personal.find(tagger, [None, ""])) == [([], []), ([], [])]


def test_redaction_keeps_the_rest(documents):
    rows = personal.redact(documents(["write to ann@example.com now", None, "nothing here"]), personal.train()).collect()
    assert {r.doc_id: r.text for r in rows} == {0: "write to <email> now", 1: None, 2: "nothing here"}


def test_empty_tables(documents, tokenizer_dir):
    none = documents(["x"]).limit(0)
    tagger = personal.train(passes=5)
    assert near_copies.with_classes(none).isEmpty() and repeats.without_repeats(none).isEmpty()
    assert templates.drop_recurring_lines(none).isEmpty() and personal.with_spans(none, tagger).isEmpty()


def test_empty_vectors_score_nothing(spark):
    found = topk.top_k(spark.createDataFrame([(0, []), (1, []), (2, [3])], "vec_id long, vector array<long>"), F.lit(True), 2).collect()
    assert sorted(map(tuple, found)) == [(0, 1, 1, 0), (1, 1, 0, 0)]


def test_pairs_that_share_most_lines_keep_them_in_any_order(spark, documents):
    texts = []
    for pair in range(60):
        common = [prose(1000 * pair + i, 8) for i in range(18)]
        for side in (1, 2):
            own = [prose(1000 * pair + 100 * side + i, 8) for i in range(7)]
            lines = common + own
            random.Random(pair).shuffle(lines)
            texts.append("\n".join(lines + ["all rights are reserved by the made up example"]))
    table = documents(texts).withColumn("row_key", F.lit("own")).withColumn("dropped", F.lit("column"))
    for rows in (table, table.orderBy(F.desc("doc_id")).repartition(5)):
        found = templates.drop_recurring_lines(rows).collect()
        assert len(found) == 120
        for r in found:
            assert r.text == texts[r.doc_id].rsplit("\n", 1)[0] and r.n_dropped_lines == 1
            assert (r.row_key, r.dropped) == ("own", "column")
