"""Operators on documents against plain Python rules. All texts are made up for the tests."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from seqtally.llm import decontamination, licences, packing, placement, quality, sentence_spans, simhash, token_lengths
from seqtally.llm.tokens import default_tokenizer

SCHEMA = "doc_id long, text string, source string, ngram string, component_id long"


def words(rng, n):
    return " ".join(rng.choice("abcdefghij") * rng.randint(1, 4) + rng.choice(["", "", ",", "."]) for _ in range(n))


def documents(spark, texts):
    return spark.createDataFrame([(i, t, f"s{i % 3}" if i % 5 else None, "x", 7) for i, t in enumerate(texts)], SCHEMA)


def odd_texts():
    rng = random.Random(1)
    base = words(rng, 300)
    return [None, "", " \n", "One", base, base, base + " more", "É, İ! 中文 <|endoftext|>", words(rng, 30000), *(words(rng, rng.randint(1, 900)) for _ in range(20))]


def naive_print(text):
    split = (text or "").encode().lower().split()
    runs = [b" ".join(split[i:i + 3]) for i in range(max(1, len(split) - 2))] if split else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups_match_brute_force(spark):
    texts = odd_texts()
    got = {r.doc_id: r for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    prints = [naive_print(t) for t in texts]
    assert [got[i].fingerprint for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 2:
                    root[i] = root[j] = min(root[i], root[j])
    assert [got[i].component_id for i in range(len(texts))] == root
    assert simhash.near_duplicates(documents(spark, [])).count() == 0


@pytest.mark.parametrize("dense", [1, 64])
def test_links_join_the_same_groups_as_all_pairs(spark, dense):
    rng = random.Random(2)
    prints = {rng.getrandbits(64) for _ in range(40)}
    for _ in range(4):
        prints |= {p ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for p in rng.sample(sorted(prints), 30)}
    signed = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    edges = simhash.links(spark.createDataFrame([(p,) for p in signed], "print long"), dense=dense)
    got = {r.node: r.root for r in simhash.components(edges).collect()}
    group = {p: p for p in signed}
    for _ in range(12):
        for p in signed:
            group[p] = min(group[q] for q in signed if ((p ^ q) & (1 << 64) - 1).bit_count() <= 2)
    assert {p: got.get(p, p) for p in signed} == group


def test_packed_pieces_give_back_every_document(spark):
    from tokenizers import Tokenizer

    texts = odd_texts()
    rows = packing.pack(documents(spark, texts), length=256, unit=64).collect()
    tokenizer = Tokenizer.from_file(default_tokenizer())
    pieces, filled = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        filled[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4").tobytes()
        parts = sorted(pieces[i], key=lambda r: r.start)
        assert b"".join(p.ids for p in parts) == ids
        assert [p.start for p in parts] == np.cumsum([0, *(p.length for p in parts)]).tolist()[:-1]
        assert {p.doc_tokens for p in parts} == {len(ids) // 4}
    for number, parts in filled.items():
        parts.sort()
        assert [o for o, _ in parts] == np.cumsum([0, *(n for _, n in parts)]).tolist()[:-1]
        assert sum(n for _, n in parts) == 256 or number == max(filled)
    assert sorted(filled) == list(range(len(filled)))
    assert packing.pack(documents(spark, [])).count() == 0


def test_every_sequence_has_the_mixture_of_the_corpus():
    rounds = packing.Rounds([60000, 30000, 10000], [0.6, 0.3, 0.1], 1000, 50)
    tokens = np.zeros((100, 3))
    for queue, total in enumerate(rounds.totals.tolist()):
        for _, n, sequence, _ in rounds.pieces(queue, 0, total):
            tokens[sequence, queue] += n
    assert (tokens.sum(1) == 1000).all()
    assert np.abs(tokens - [600, 300, 100]).max() <= 100


def test_length_report_answers_every_limit(spark):
    from tokenizers import Tokenizer

    texts = odd_texts()
    tokenizer = Tokenizer.from_file(default_tokenizer())
    sizes = np.array([len(tokenizer.encode(t or "", add_special_tokens=False).ids) for t in texts])
    rows = {r.tokens: r for r in token_lengths.length_report(documents(spark, texts)).collect()}
    assert rows.keys() == set(sizes.tolist())
    for n, r in rows.items():
        assert (r.documents, r.longer, r.total_tokens, r.truncated_tokens) == ((sizes == n).sum(), (sizes > n).sum(), sizes.sum(), np.minimum(sizes, n).sum())
        assert r.share_within == pytest.approx((sizes <= n).mean())
    assert token_lengths.length_report(documents(spark, [])).count() == 0


def test_placement_is_even_and_moves_few_rows(spark):
    names = [f"n{i}" for i in range(10)]
    table, fewer = placement.lookup_table(names, 4099), placement.lookup_table(names[:-1], 4099)
    held = np.bincount(table)
    assert held.max() - held.min() <= 1
    assert ((table != fewer) & (table != 9)).mean() < 0.1
    df = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c"), (None, "d"), *((i, "e") for i in range(2, 500))], "id long, shard string")
    rows = placement.place_rows(df, ["id"], names, 4099).collect()
    assert len(rows) == df.count() and {r.shard for r in rows} == set(names)
    assert len({(r.id, r.shard) for r in rows}) == 500
    assert placement.place_rows(df.limit(0), ["id"], names, 4099).count() == 0
    with pytest.raises(ValueError):
        placement.lookup_table(names, 4097)


def test_benchmark_passages_are_found_with_replaced_words(spark):
    rng = random.Random(5)
    vocabulary = [f"w{chr(97 + i % 26)}{i}" for i in range(3000)]
    text = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    items = [text(n) for n in (40, 13, 9, 5)]
    leak = list(items[0])
    for i in range(3, 40, 6):
        leak[i] = "other"
    docs = [text(200), text(50) + leak + text(90), text(20) + items[1], items[2], items[3] + text(40), text(30) + items[0][:8] + text(30), None, ""]
    docs = documents(spark, [d and " ".join(d).upper() for d in docs])
    tests = spark.createDataFrame([*((i, ", ".join(t)) for i, t in enumerate(items)), (8, None), (9, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.benchmark_overlaps(docs, tests).collect()}
    assert found == {(1, 0), (2, 1), (3, 2), (4, 3)}
    kept = decontamination.without_benchmark(docs, tests)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {0, 5, 6, 7}
    assert decontamination.benchmark_overlaps(docs, tests.limit(0)).count() == 0
    assert decontamination.benchmark_overlaps(docs.limit(0), tests).count() == 0


def test_two_replaced_words_in_thirteen_always_leave_a_seed():
    fits = [(p, [i for i, c in enumerate(m) if c == "1"]) for m in decontamination.MASKS for p in range(6)]
    for a in range(13):
        for b in range(13):
            assert any(a - p not in on and b - p not in on for p, on in fits)


def test_repeated_passages_stay_only_where_they_stand_first(spark):
    shared = "This passage is shared by many documents of the test. It has a second sentence of several words. And a third one ends it."
    texts = [f"First own words here. {shared} Own end.", f"Second text\n{shared}\nLast line of it.", shared, "A clean text. It stays as it is.", None, "", "Yes. No. Yes. No."]
    docs = documents(spark, texts)
    rows = {r.doc_id: r for r in sentence_spans.without_repeated_passages(docs).collect()}
    assert [rows[i].text for i in range(7)] == [texts[0], "Second text\nLast line of it.", "", *texts[3:]]
    assert [rows[i].removed_sentences for i in range(7)] == [0, 3, 3, 0, 0, 0, 0]
    twice = sentence_spans.without_repeated_passages(docs.union(docs).repartition(3))
    assert sorted((r.doc_id, r.text or "") for r in twice.collect()) == sorted((i, rows[i].text or "") for i in [*range(7)] * 2)
    for t in odd_texts():
        assert "".join(sentence_spans.sentences(t or "")) == (t or "")


def test_quality_is_learnt_from_text_alone(spark):
    rng = random.Random(3)
    texts = [words(rng, 80) if i % 4 else " ".join(w + "%%%" for w in words(rng, 80).split()) for i in range(400)]
    docs = documents(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(400)], "doc_id long, quality int")
    rows = {r.doc_id: r for r in quality.score_documents(docs, labels).collect()}
    assert len(rows) == 402 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in rows.values())
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 4 == 2) for i, r in rows.items())
    apart = [r.predicted == (i % 4 > 0) for i, r in rows.items() if r.held_out and i < 400]
    assert np.mean(apart) > 0.95
    assert all(abs(r.score - 0.5) < 1e-3 for r in quality.score_documents(docs, labels.limit(0)).collect())


def test_licence_notices_are_named_and_confirmed(spark):
    rng = random.Random(4)
    texts = [words(rng, 60) for _ in range(60)]
    texts[3] += "\nReleased under the MIT License."
    texts[5] = "Licensed under the Apache License, Version 2.0.\n" + texts[5]
    texts[7] += "\nThis work is licensed under the GNU General Public License, version 3."
    rows = licences.licence_notices(documents(spark, [*texts, None, "", texts[3]])).orderBy("doc_id").collect()
    assert [(r.doc_id, r.family, r.confirmed) for r in rows] == [(3, "MIT", True), (5, "Apache", True), (7, "GPL", True), (62, "MIT", True)]
    assert licences.licence_notices(documents(spark, [])).count() == 0


def test_passage_in_many_documents_stays_once(spark):
    passage = "The same notice stands under every page of this site. Nobody has ever read it to its very end. "
    docs = spark.createDataFrame([(i, f"{passage}Page {i} ends here.") for i in range(300)], "doc_id long, text string")
    texts = {r.doc_id: r.text for r in sentence_spans.without_repeated_passages(docs).collect()}
    assert texts == {i: (passage if i == 0 else "") + f"Page {i} ends here." for i in range(300)}


def test_single_long_sentences_are_passages_too(spark):
    rng = random.Random(6)
    text = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    alone, endless = text(15).capitalize() + ". ", text(120)
    texts = [f"One before. {alone}One after.", f"Two before. {alone}Two after.", endless, f"Line before\n{endless}\nLine after", f"{text(40)} {endless} {text(40)}"]
    rows = {r.doc_id: r for r in sentence_spans.without_repeated_passages(documents(spark, texts)).collect()}
    assert [rows[i].text for i in range(4)] == [texts[0], "Two before. Two after.", endless, "Line before\nLine after"]
    assert [rows[i].removed_sentences for i in range(5)] == [0, 1, 0, 1, 1]
    # Inside a longer sentence, only the words up to the first cut and behind the last one may stay.
    kept = rows[4].text.split()
    assert kept[:40] == texts[4].split()[:40] and kept[-40:] == texts[4].split()[-40:] and len(kept) < 80 + 70
    for t in [*odd_texts(), *texts]:
        assert "".join(sentence_spans.units(t or "")[0]) == (t or "")


def test_short_items_are_found_whichever_words_were_replaced(spark):
    rng = random.Random(7)
    word = lambda: f"w{rng.randrange(10**9)}"
    items = [[word() for _ in range(n)] for n in range(1, 13)]
    docs, expected = [], set()
    for item_id, item in enumerate(items):
        n = len(item)
        allowed = {8: 1, 9: 1, 10: 2, 11: 2, 12: 2}.get(n, 0)
        for a in range(n):
            for b in range(a, n):
                changed = {a, b} if allowed == 2 else {a} if allowed else set()
                expected.add((len(docs), item_id))
                docs.append(" ".join([word(), *(word() if i in changed else w for i, w in enumerate(item)), word()]))
        if n > 1:
            docs.append(" ".join(word() if i <= allowed else w for i, w in enumerate(item)))
    tests = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.benchmark_overlaps(documents(spark, docs), tests).collect()} == expected


@pytest.mark.parametrize("shares", [None, {"s39": 0.5}])
def test_sources_without_a_queue_of_their_own_keep_their_parts(spark, shares):
    rng = random.Random(8)
    rows = [(100 * s + i, words(rng, 40), f"s{s:02}" if s else None) for s in range(40) for i in range(20 if s < 39 else 15)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").coalesce(2)
    pieces = packing.pack(docs, length=1024, unit=64, shares=shares, queues=2).collect()
    tokens = np.zeros((max(p.sequence_id for p in pieces) + 1, 40))
    for p in pieces:
        tokens[p.sequence_id, p.doc_id // 100] += p.length
    assert tokens.sum() == sum(p.doc_tokens for p in pieces if p.start == 0) and (tokens[:-1].sum(1) == 1024).all()
    if shares:
        assert abs(tokens[0, 39] - 512) <= 64 * 2
    else:
        half = tokens[:len(tokens) // 2].sum(0) / tokens.sum(0)
        assert 0.3 < half.min() and half.max() < 0.7


def test_wrapped_licence_notices_are_confirmed(spark):
    rng = random.Random(9)
    texts = [words(rng, 60) for _ in range(60)]
    wrapped = {family: max((t for f, t in licences.NOTICES if f == family), key=len) for family in ("MIT", "GPL", "BSD", "ISC")}
    for i, notice in enumerate(wrapped.values()):
        split = notice.split()
        texts[i] = "\n\n".join([texts[i], "\n".join(" * " + " ".join(split[k:k + 5]) for k in range(0, len(split), 5)), texts[i]])
    rows = licences.licence_notices(documents(spark, texts)).where("confirmed").orderBy("doc_id").collect()
    assert [(r.doc_id, r.paragraph, r.family) for r in rows] == [(i, 2, family) for i, family in enumerate(wrapped)]


def test_without_labels_every_document_is_kept(spark, scratch_dir):
    spark.createDataFrame([(1, None), (99, 1)], "doc_id long, quality int").write.parquet(f"{scratch_dir}/labels.parquet")
    assert corpus_pipeline.keep_good(spark, documents(spark, ["One text.", "Another."]), scratch_dir).count() == 2


def test_different_texts_of_one_id_are_told_apart(spark, scratch_dir):
    rng = random.Random(10)
    a, b, c = (words(rng, 200) for _ in range(3))
    docs = spark.createDataFrame([(1, a), (1, b), (1, b), (2, a), (2, c), (None, a), (None, a)], "doc_id long, text string")
    kept = [(r.doc_id, r.text) for r in corpus_pipeline.keep_one_of_each_group(spark, docs, scratch_dir).collect()]
    assert sorted(kept, key=str) == sorted([(1, a), (1, b), (2, c), (None, a), (None, a)], key=str)


def test_repeated_lines_fill_no_more_than_one_place_of_the_background(spark):
    lines = spark.createDataFrame([(f"line {i % 10}",) for i in range(500)] + [("a licence",)], "text string")
    assert sorted(r.text for r in licences.ordinary_paragraphs(lines, 10).collect()) == [f"line {i}" for i in range(10)]


def test_long_runs_of_marks_take_no_longer():
    # Trying each mark of the run anew would take hours here.
    text = "a" + "." * 1_000_000 + "b"
    assert sentence_spans.sentences(text + ". Next one.") == [text + ". ", "Next one."]
