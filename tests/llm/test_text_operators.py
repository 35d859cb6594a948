"""Text operators against plain versions of the same definitions, on odd rows."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict

import corpus_pipeline
import numpy as np
import pytest
import xxhash
from corpus_rows import made_up_texts, table
from odlens.llm import (language_id, mixing, packing, quality, repeated_passages, simhash, storage, token_counts,
                        token_records, tokens)
from odlens.llm.jobs import tokenizer_file

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def cut_by_comparing_all(rows):
    """(id, n_bytes, n_removed, n_spans, kept) of every row, from all strings of 50 bytes."""
    first = {}
    for i, text in rows:
        data, order = (text or "").encode(), math.inf if i is None else i
        for at in range(len(data) - 49):
            key = data[at:at + 50]
            first[key] = min(first.get(key, math.inf), order)
    want = Counter()
    for i, text in rows:
        data, order = (text or "").encode(), math.inf if i is None else i
        gone = bytearray(len(data))
        for at in range(len(data) - 49):
            if first[data[at:at + 50]] < order:
                gone[at:at + 50] = b"\1" * 50
        kept = bytes(c for c, g in zip(data, gone) if not g)
        want[i, len(data), sum(gone), len(re.findall(b"\1+", gone)), kept] += 1
    return want


def test_removes_exactly_what_earlier_documents_hold(spark):
    got = repeated_passages.without_repeats(table(spark)).select("doc_id", "text", "cut.*", "size").collect()
    want = cut_by_comparing_all(made_up_texts())
    assert Counter((r["doc_id"], r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in got) == want
    assert sum(r["n_removed"] for r in got) > 1000 and got[0]["size"] == "clash"


def test_documents_that_share_different_sides_of_one_place(spark):
    # made-up letters: the second text shares the end of the first, the third its start
    rng = np.random.default_rng(5)

    def letters(n):
        return rng.integers(97, 123, n).astype(np.uint8).tobytes().decode()

    rows = []
    for i in range(0, 600, 3):
        text, at = letters(120), int(rng.integers(20, 50))
        rows += [(i, text), (i + 1, letters(40) + text[at:]), (i + 2, text[:at + 35] + letters(40))]
    got = repeated_passages.without_repeats(table(spark, rows)).select("doc_id", "cut.*").collect()
    assert Counter((r["doc_id"], r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in got) == cut_by_comparing_all(rows)


def test_edges_of_a_common_passage_are_spread(spark, monkeypatch):
    # made-up letters around one passage that all texts hold
    rng = np.random.default_rng(6)

    def letters(n):
        return rng.integers(97, 101, n).astype(np.uint8).tobytes().decode()

    passage = letters(90)
    rows = [(i, letters(60) + passage + letters(60)) for i in range(1200)]
    monkeypatch.setattr(repeated_passages, "CROWD", 20)
    largest, by_bucket = [], repeated_passages.strings_by_bucket

    def measured(docs, buckets, crowded):
        for heads in (frozenset(), crowded):
            packed = by_bucket(docs, buckets, heads).where("bucket >= 0").selectExpr("bucket", "length(data) + length(strings) AS n")
            n = [r["n"] for r in packed.groupBy("bucket").agg({"n": "sum"}).toDF("bucket", "n").collect()]
            largest.append(max(n) / sum(n))
        return by_bucket(docs, buckets, crowded)

    monkeypatch.setattr(repeated_passages, "strings_by_bucket", measured)
    got = repeated_passages.without_repeats(table(spark, rows)).select("doc_id", "cut.*").collect()
    assert Counter((r["doc_id"], r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in got) == cut_by_comparing_all(rows)
    assert largest[0] > 0.3 and largest[1] < 0.15


def test_long_texts_keep_matches_across_chunks(monkeypatch):
    text = np.random.default_rng(0).integers(97, 101, 5000).astype(np.uint8).tobytes()
    whole = repeated_passages.anchored_suffixes([text, text[100:900]])
    monkeypatch.setattr(repeated_passages, "CHUNK", 700)
    parts = repeated_passages.anchored_suffixes([text, text[100:900]])

    def strings(found):
        return {(d, (p >> 16) + k, (p >> 16) + (p & 255)) for d, p in zip(found[1].tolist(), found[2].tolist()) for k in range(p >> 8 & 255)}
    assert strings(whole) == strings(parts) and len(strings(whole)) == 4951 + 751


def test_multikey_sort_orders_rows_and_classes():
    words = np.random.default_rng(1).integers(0, 4, (500, 3)).astype(np.uint64)
    order, group = repeated_passages.multikey_sort(words)
    rows = list(map(tuple, words[order].tolist()))
    assert rows == sorted(rows) and len(set(group)) == len(set(rows))
    assert [a == b for a, b in zip(rows, rows[1:])] == (group[1:] == group[:-1]).tolist()


def plain_fingerprint(text, k):
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(words[i:i + k]) for i in range(max(len(words) - k + 1, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(keys, near):
    names = {k: k for k in keys}

    def root(k):
        while names[k] != k:
            k = names[k]
        return k
    keys = sorted(keys)
    for i, a in enumerate(keys):
        for b in keys[i + 1:]:
            if near(a, b):
                names[root(b)] = root(a)
    return {k: root(k) for k in keys}


def test_near_duplicates_match_all_pairs(spark):
    rows = made_up_texts()
    prints = [(i, plain_fingerprint(t, 4)) for i, t in rows]
    root = components({p for _, p in prints}, lambda a, b: (a ^ b).bit_count() <= 4)
    least = defaultdict(lambda: math.inf)
    for i, p in prints:
        least[root[p]] = min(least[root[p]], math.inf if i is None else i)
    want = Counter((i, f"{p:016x}", least[root[p]]) for i, p in prints)
    got = simhash.near_duplicates(table(spark), 4, 4).collect()
    assert Counter((r[0], r[1], math.inf if r[2] is None else r[2]) for r in got) == want


def test_one_row_of_each_group_stays(spark):
    # made-up words; ids are missing or repeated on purpose
    texts = [" ".join(f"{w}{k}" for k in range(30)) for w in ("oak", "elm", "fir", "yew")]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (4, texts[2]), (4, texts[2]), (7, texts[2]), (None, texts[2]), (4, texts[3])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.one_of_each_group(spark, docs, "").collect()
    assert Counter(map(tuple, kept)) == Counter([(None, texts[0]), (None, texts[1]), (4, texts[2]), (4, texts[3])])


def test_gray_index_finds_every_link():
    rng = np.random.default_rng(5)
    centres = rng.integers(0, 2**64, 40, dtype=np.uint64)
    bits = centres[rng.integers(0, 40, 900)]
    for _ in range(4):
        bits = bits ^ np.where(rng.random(900) < .6, np.uint64(1) << rng.integers(0, 64, 900).astype(np.uint64), np.uint64(0))
    bits = np.unique(bits)
    group = np.sort(rng.integers(0, 3, len(bits)))
    a, b = np.nonzero((np.bitwise_count(bits[:, None] ^ bits) <= 4) & (group[:, None] == group))
    want = simhash.joined_labels(np.arange(len(bits)), a, b)
    assert (simhash.GrayIndex(group, bits).linked(4) == want).all()
    assert len(set(want)) < len(want)


def test_mix_meets_targets(spark):
    rows = [(i, "w " * (1 + i * 7 % 23)) for i in range(3000)] + [(5000, None), (5001, ""), (None, "a b")]
    sizes = storage.stored(mixing.document_sizes(table(spark, rows)), "sizes")
    got = mixing.copies_taken(sizes, mixing.mixing_plan(sizes)).collect()
    assert len(got) == len(rows)
    by = defaultdict(list)
    for r in got:
        by[r["source_size"], r["target"]].append(r)
    assert sum(t for _, t in by) == pytest.approx(sum(s for s, _ in by))
    for (size, target), docs in by.items():
        assert sum(r["size"] for r in docs) == size and target <= 3 * size + 1e-9
        assert abs(sum(r["taken"] for r in docs) - target) <= 23
        assert all(r["taken"] <= 3 * r["size"] for r in docs)
    mixed = mixing.mixed_documents(table(spark, rows))
    copies = Counter(r["doc_id"] for r in mixed.select("doc_id").collect())
    assert all(copies[r["doc_id"]] == r["copies"] for r in mixing.copies_taken(sizes, mixing.mixing_plan(sizes)).collect())


def test_targets_stop_at_three_times_the_source(spark):
    sizes = spark.createDataFrame([("a", 90), ("b", 5), ("c", 5), (None, 100)], "source string, size long")
    got = {r["source"]: r["target"] for r in mixing.source_targets(sizes).collect()}
    assert got == pytest.approx({"a": 85.0, "b": 15.0, "c": 15.0, None: 85.0})


def plain_stats(text):
    words = WORD.findall(text or "")
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    grams = Counter(zip(words, words[1:], words[2:]))
    covered = {k for i, g in enumerate(zip(words, words[1:], words[2:])) if grams[g] > 1 for k in (i, i + 1, i + 2)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_quality_statistics_and_verdict(spark):
    repeats = [(200, "a b c " * 40), (201, "a a a a"), (202, "a b a b a b")]
    prose = [t for _, t in made_up_texts() if t and 60 < len(t.split()) < 100]
    sentences = [(300 + k, f"{prose[k % len(prose)]} {k}. It ends here.") for k in range(60)]
    rows = made_up_texts() + repeats + sentences
    got = quality.judged_documents(table(spark, rows)).collect()
    stats = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert Counter((r["doc_id"], *(r[s] for s in stats)) for r in got) == Counter((i, *plain_stats(t)) for i, t in rows)
    assert all(r["base_failed"] == (r["n_words"] < 50 or 100 * r["n_repeat_words"] > 50 * r["n_words"]) for r in got)
    assert not any(r["kept"] and r["base_failed"] for r in got) and sum(r["kept"] for r in got if r["doc_id"] and r["doc_id"] >= 300) >= 55


def test_verdict_agrees_better_with_labels_than_passing_every_rule(spark, sf001):
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet")).select("doc_id", "quality")
    judged = quality.judged_documents(spark.read.parquet(os.path.join(sf001, "documents.parquet")))
    rows = judged.where("NOT base_failed").join(labels, "doc_id").collect()
    truth = np.array([r["quality"] == 1 for r in rows])
    kept = np.mean(truth == [r["kept"] for r in rows])
    assert kept > 0.98 and kept > np.mean(truth == [min(r["votes"]) >= 0 for r in rows])


def test_label_model_recovers_planted_quality():
    rng = np.random.default_rng(2)
    good = rng.random(20000) < 0.8
    right = np.array([0.9, 0.8, 0.7, 0.85])
    votes = np.where(rng.random((20000, 4)) < right, 1, -1) * np.where(good, 1, -1)[:, None] * (rng.random((20000, 4)) < 0.9)
    patterns, of, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    kept = quality.fit_label_model(patterns, counts)[of] >= 0.5
    assert (kept == good).mean() > 0.93


def test_token_counts_match_a_unigram_tokenizer(spark):
    from tokenizers import Tokenizer, models
    path = tokenizer_file("piece_bpe_32k.model")
    scores = token_counts.piece_scores(path)
    exact = Tokenizer(models.Unigram([("<unk>", -100.0), *scores.items()], 0, False))
    rows = [(i, t) for i, t in made_up_texts() if not t or len(t) < 5000]
    known = {c for p in scores for c in p}
    got = {(r[0], r[1]): r[2] for r in token_counts.token_counts(table(spark, rows), path).collect()}
    for i, text in rows:
        words = WORD.findall(text or "")
        if all(c in known for w in words for c in w):
            assert got[i, len(words)] == sum(len(exact.encode("▁" + w, add_special_tokens=False).ids) for w in words)


def expected_ids(name, text):
    from tokenizers import Tokenizer
    whole = Tokenizer.from_file(tokenizer_file(name))
    return whole.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_by_word_ids_equal_whole_text_ids(name):
    odd = ["a  b", " a \n b\t\tc ", "a\x1cb !!\x1c!!", "\xa0x　y", "é é ́x", "it's 12,5 don't", "\0 a\0", "x" * 300, None, "İI ß"]
    texts = odd + [t for _, t in made_up_texts() if not t or len(t) < 3000]
    got = tokens.encoder(tokenizer_file(name)).encode(texts)
    assert [np.frombuffer(g, "<u4").tolist() for g in got] == [expected_ids(name, t) for t in texts]


def test_token_records_round_trip(spark, scratch_dir):
    path = os.path.join(scratch_dir, "records")
    rows = [r for r in made_up_texts() if r[0] is not None]
    token_records.write_token_records(table(spark, rows), path, tokenizer_file("word_bpe_49k.json"))
    index = token_records.index_token_records(spark, path, path + "-index")
    want, start = [], 0
    for i, text in sorted(rows, key=lambda r: (r[0], r[1] or "")):
        ids = np.array([*expected_ids("word_bpe_49k.json", text), 1], "<u4")
        want.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_records.document_offsets(index).collect())) == want
    some = token_records.read_token_records(spark, path, index.where("doc_id % 7 = 3")).collect()
    texts = dict(rows)
    assert len(some) > 5 and all(r["ids"] == [*expected_ids("word_bpe_49k.json", texts[r["doc_id"]]), 1] for r in some)


def test_damaged_records_are_refused():
    record = bytearray(token_records.framed(7, b"\1\0\0\0") + b"\n")
    assert token_records.record_at(bytes(record), 0) == (7, b"\1\0\0\0", len(record))
    for at in range(len(record)):
        broken = record.copy()
        broken[at] ^= 4
        with pytest.raises((ValueError, OverflowError)):
            token_records.record_at(bytes(broken), 0)


def test_packing_places_every_piece_once(spark):
    rows = made_up_texts()
    got = packing.packed_documents(table(spark, rows), tokenizer_file("byte_bpe_50k.json"), capacity=256).collect()
    want = Counter()
    for i, text in rows:
        ids = np.array([*expected_ids("byte_bpe_50k.json", text), 2], "<u4")
        edges = [0, *range(len(ids) % 256 or 256, len(ids) + 1, 256)]
        want.update((i, k, a, b - a, zlib.crc32(ids[a:b].tobytes())) for k, (a, b) in enumerate(zip(edges, edges[1:])))
    assert Counter((r["doc_id"], r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in got) == want
    sequences = defaultdict(list)
    for r in got:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in sequences.values():
        places.sort()
        assert [a for a, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 256
    assert len(sequences) <= 1.03 * sum(r["length"] for r in got) / 256 + 1


@pytest.mark.parametrize("hot", [0, 300, 700])
def test_histogram_packing_uses_every_length(hot):
    histogram = np.bincount(np.random.default_rng(hot).integers(1, 1025, 20000), minlength=1025)
    histogram[hot] += 7000 * (hot > 0)
    used, plan = np.zeros(1025, int), packing.pack_histogram(histogram, 1024)
    for pattern, times in plan:
        assert sum(pattern) <= 1024
        np.add.at(used, list(pattern), times)
    assert (used == histogram).all()
    assert sequences(plan) <= sequences(packing.best_fit(histogram, 1024))


def sequences(plan):
    return sum(times for _, times in plan)


def test_fitted_patterns_save_sequences():
    histogram = np.bincount(np.random.default_rng(0).integers(250, 501, 20000), minlength=1025)
    left = histogram.copy()
    fitted = packing.fitted_sequences(left, 1024)
    assert all(sum(pattern) == 1024 for pattern, _ in fitted) and sequences(fitted) > 3000
    assert packing.pack_histogram(histogram, 1024)[:len(fitted)] == fitted
    assert sequences(packing.pack_histogram(histogram, 1024)) < 0.97 * sequences(packing.best_fit(histogram, 1024))


def test_lengths_without_a_full_pattern():
    histogram = np.zeros(1025, np.int64)
    histogram[300] = 10
    assert packing.pack_histogram(histogram, 1024) == [((300,) * 3, 3), ((300,), 1)]
    assert packing.pack_histogram(np.zeros(1025, np.int64), 1024) == []


def test_language_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    model = language_id.fit_language_model(docs.where("doc_id % 3 != 0"), per_language=100)
    held = docs.where("doc_id % 3 = 0").select("lang", language_id.language_of(model, docs["text"]).alias("p")).collect()
    assert np.mean([r["lang"] == r["p"]["lang_pred"] for r in held]) > 0.97
    assert not any(r["p"]["rejected"] for r in held)
    odd = model.predict([None, "", "12 %%", "漢字仮名交じり文漢字仮名交じり文漢字仮名交じり文漢字仮名" * 9])
    assert [p[0] for p in odd[:3]] == ["und"] * 3 and all(p[2] for p in odd)


def test_nearest_centroid_matches_plain_cosines(spark, sf001):
    model = language_id.fit_language_model(spark.read.parquet(os.path.join(sf001, "documents.parquet")), per_language=100)
    texts = ["the thing that was here", "und die Sache ist hier", "x", "12 a 34", *(t for _, t in made_up_texts() if t and any(map(str.isalpha, t)))]
    for text, (lang, score, rejected) in zip(texts, model.predict(texts)):
        weights = [math.log1p(c) * w for c, w in zip(language_id.ngram_counts(text).tolist(), model.idf.tolist())]
        norm = math.sqrt(sum(w * w for w in weights))
        cosines = [sum(w * c for w, c in zip(weights, centre)) / norm for centre in model.centroids.tolist()]
        assert abs(score - max(cosines)) < 1e-4 and cosines[cosines.index(max(cosines))] - max(
            c for c, name in zip(cosines, model.languages) if name == lang) < 1e-4
        assert rejected == (1 - score > model.limits[int(language_id.ngram_counts(text).sum()).bit_length()])


def test_rejection_limits_cover_every_size():
    farthest, texts = np.zeros(32), np.zeros(32, int)
    farthest[[5, 6, 8, 9]], texts[[5, 6, 8, 9]] = [0.8, 0.4, 0.5, 0.1], [40, 40, 40, 3]
    limits = language_id.farthest_by_size(farthest, texts)
    assert limits[:5].tolist() == [1] * 5 and limits[5] == 0.8 and (limits[6:] == 0.5).all()
    assert (language_id.farthest_by_size(farthest, np.zeros(32, int)) == 1).all()


def test_short_texts_in_an_unknown_script_are_rejected(spark, sf001):
    model = language_id.fit_language_model(spark.read.parquet(os.path.join(sf001, "documents.parquet")))
    assert model.predict(["漢字仮名交"])[0][2] and not model.predict(["the thing that was in the other one"])[0][2]


def test_empty_tables(spark):
    none = table(spark, []).repartition(1)
    piece, word = tokenizer_file("piece_bpe_32k.model"), tokenizer_file("byte_bpe_50k.json")
    sizes = mixing.document_sizes(none)
    results = [repeated_passages.without_repeats(none), simhash.near_duplicates(none), quality.judged_documents(none),
               packing.packed_documents(none, word), token_counts.token_counts(none, piece), mixing.mixed_documents(none),
               mixing.copies_taken(sizes, mixing.mixing_plan(sizes))]
    assert [r.count() for r in results] == [0] * len(results)
    assert language_id.fit_language_model(none).predict(["abc"])[0][0] == "und"


def test_many_rows_without_an_id_are_cut_alone(spark):
    # made-up texts: all share a passage with the one document that has an id
    passage = "the same made-up passage of more than fifty bytes, word for word"
    rows = [(7, passage), *((None, f"{i} {passage} {i * i}") for i in range(5000))]
    got = repeated_passages.without_repeats(table(spark, rows)).select("doc_id", "cut.*").collect()
    assert Counter((r["doc_id"], r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in got) == cut_by_comparing_all(rows)


@pytest.mark.parametrize("rows", [None, []])
def test_whole_pipeline_on_odd_rows(spark, tmp_path, rows):
    table(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert bool(pieces) == (rows is None)
    sequences = defaultdict(list)
    for p in pieces:
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
    for placed in sequences.values():
        ends = [0, *(at + n for at, n in sorted(placed))]
        assert [at for at, _ in sorted(placed)] == ends[:-1] and ends[-1] <= 1024
