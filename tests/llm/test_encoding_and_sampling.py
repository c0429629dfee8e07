"""Byte-level encoding, importance resampling and conversation repair against plain rules. All texts are made up for the tests."""

import heapq
import math
import random
import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from seqtally.llm import byte_pairs, dialogue, importance

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SMALL = {c: c + 32 for c in range(65, 91)}


def scraps(seed, count, letters="ab tehTHE \n\t's1.2é中 <|endoftext|> "):
    rng = random.Random(seed)
    return [None, "", " ", *("".join(rng.choice(letters) for _ in range(rng.randint(0, 80))) for _ in range(count))]


def test_ids_and_texts_equal_the_tokenizer(spark):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(byte_pairs.default_tokenizer())
    texts = [*scraps(1, 400), "x<|endoftext|><|endoftext|> y", "a" * 3000, "word " * 2000, "no end　\x85 \x1c"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    ids = docs.select("doc_id", byte_pairs.token_ids("text").alias("ids"))
    for r in ids.select("*", byte_pairs.token_text("ids").alias("text")).collect():
        expected = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == expected
        assert r.text == library.decode(expected, skip_special_tokens=False)
    assert docs.limit(0).select(byte_pairs.token_ids("text")).count() == 0


def test_long_texts_and_a_small_cache_change_nothing(monkeypatch):
    texts = [t or "" for t in scraps(2, 300)]
    whole = [byte_pairs.codec(byte_pairs.default_tokenizer()).encode(t) for t in texts]
    monkeypatch.setattr(byte_pairs.stretches, "__defaults__", (5,))
    small = byte_pairs.BytePairCodec(byte_pairs.default_tokenizer(), cached=7)
    assert [small.encode(t) for t in texts] == whole
    # Bytes cut inside a character, and an id that no token has.
    assert small.decode(np.array([small.merge and 128, 10**6], "<u4").tobytes()) == "�"


def features(text):
    found = WORDS.findall((text or "").translate(SMALL))
    return found, found + [f"{a} {b}" for a, b in zip(found, found[1:])]


@pytest.mark.parametrize("stretch", [1, 64, 1 << 18])
def test_interned_features_equal_plain_counts(monkeypatch, stretch):
    monkeypatch.setattr(importance, "STRETCH", stretch)
    texts = [*scraps(3, 300, "aB 1é.中\t"), "Abc dé " * 50, "x" * 500, None]
    words, seen, buckets = np.zeros(len(texts), int), [Counter() for _ in texts], np.zeros(importance.BUCKETS, int)
    for first, count, new, found in importance.text_features(pa.array(texts, pa.string()), 2):
        words[first:first + count] += new
        np.add.at(buckets, found.buckets, found.counts)
        for owner, slot in zip(found.owners, found.slots):
            seen[first + owner][found.buckets[slot]] += 1
    plain = [features(t) for t in texts]
    assert words.tolist() == [len(w) for w, _ in plain]
    assert seen == [Counter(zlib.crc32(f.encode()) % importance.BUCKETS for f in fs) for _, fs in plain]
    assert buckets.sum() == sum(len(fs) for _, fs in plain)


def test_draw_equals_one_sorted_list(spark):
    rng = random.Random(4)
    texts = [*scraps(5, 10), *(" ".join(rng.choice(["red", "Blue", "green", "é1", "x"]) for _ in range(rng.randint(5, 60))) for _ in range(150))]
    target = ["red red blue", None, "green!"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, score int")
    got = {r.doc_id: r for r in importance.importance_ranks(docs, spark.createDataFrame([(t,) for t in target], "text string")).collect()}
    source, wanted = Counter(), Counter()
    for totals, some in ((source, texts), (wanted, target)):
        for t in some:
            totals.update(zlib.crc32(f.encode()) % 10000 for f in features(t)[1])
    s, t = source.total(), wanted.total()
    expected, ranked = {}, []
    for i, text in enumerate(texts):
        found, every = features(text)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * (s + 10000) / ((source[b] + 1) * (t + 10000)))) for b in (zlib.crc32(f.encode()) % 10000 for f in every)]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        expected[i] = (len(every), weight, score)
        ranked += [(-score, i)] * (len(found) >= 20)
    drawn = {i: n for n, (_, i) in enumerate(sorted(ranked)[:25 * len(ranked) // 100], 1)}
    assert drawn and {i: (r.n_features, r.weight, r.score) for i, r in got.items()} == expected
    assert {i: r["rank"] for i, r in got.items() if r["rank"]} == drawn
    assert importance.importance_ranks(docs.limit(0), docs).count() == 0


def cheapest(turns):
    """The same edits by a search over all of them, cheapest and then first in ASCII order first."""
    good, start = re.compile(r"(s?(ua)+)?$"), re.compile(r"(s?(ua)*u?)?$")
    heap, seen = [(0, "", 0, "")], set()
    while heap:
        cost, edits, i, roles = heapq.heappop(heap)
        if (i, roles[-1:]) in seen:
            continue
        seen.add((i, roles[-1:]))
        if i == len(turns) and good.match(roles):
            return cost, edits
        steps = [(5, "I", i, r) for r in "ua"]
        if i < len(turns):
            initial, fault = turns[i]
            steps.append((2, "D", i + 1, ""))
            if fault not in (dialogue.BLANK, dialogue.DUPLICATE):
                extra = 5 * (fault == dialogue.TRUNCATED)
                steps += [(1 + extra, "R", i + 1, r) for r in "ua"] + [(extra, "K", i + 1, initial)] * (initial in ("s", "u", "a"))
        for more, letter, at, role in steps:
            if start.match(roles + role):
                heapq.heappush(heap, (cost + more, edits + letter, at, roles + role))


def test_edits_are_the_cheapest():
    rng = random.Random(6)
    for _ in range(3000):
        turns = [(rng.choice(["s", "u", "a", "", "x"]), rng.choice([0, 0, 0, 1, 2, 3])) for _ in range(rng.randint(0, 7))]
        known = dialogue.Turns()
        for t in turns:
            known.add(*t)
        assert dialogue.cheapest_edits(known) == cheapest(turns)
    long = [(rng.choice("sua"), rng.choice([0, 0, 3])) for _ in range(500)]
    assert dialogue.cheapest_edits(long) == cheapest(long)


def repaired(turns):
    """(edits, good turns) of a list of (turn, role, text), by the search above."""
    said, seen = [], set()
    for _, role, text in turns:
        bare = text.strip(dialogue.SPACE)
        fault = dialogue.BLANK if not bare else dialogue.DUPLICATE if (role, text) in seen else dialogue.FINE if bare[-1] in ".!?" else dialogue.TRUNCATED
        seen.add((role, text))
        said.append((role[:1], fault))
    cost, edits = cheapest(said)
    rows, out = iter(turns), []
    for letter in edits:
        _, role, text = next(rows) if letter != "I" else (0, "", "")
        if letter != "K":
            role = "assistant" if out and out[-1][0][0] == "u" else "user"
        if letter != "D":
            out.append((role, text))
    return cost, edits, out


def test_conversations_are_repaired(spark):
    rng = random.Random(7)
    rows = []
    for c in range(120):
        for n in range(rng.randint(1, 9)):
            row = (c, rng.choice([None, n, n, n, 3 * n]), rng.choice(["user", "assistant", "system", "tool", "", None]), rng.choice(["Yes.", "No", "", " \t", None, "Why? ", "Because\x85", "é" * 70 + rng.choice("ab.")]), "extra")
            rows += [row] * rng.choice([1, 1, 1, 2])
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, audit string")
    edits = dialogue.conversation_edits(turns)
    found = {r.conv_id: r for r in edits.collect()}
    after = dialogue.repaired_turns(turns, edits)
    said = {}
    for r in sorted(after.collect()):
        said.setdefault(r.conv_id, []).append((r.role, r.text))
    digests = {r.conv_id: r.sha256 for r in dialogue.conversation_digests(after).collect()}
    for c in {r[0] for r in rows}:
        mine = sorted((r[1] is not None, r[1] or 0, " " if r[2] is None else r[2], " " if r[3] is None else r[3]) for r in rows if r[0] == c)
        # Long texts that differ only behind their start may come in either order.
        if len({m[:3] for m in mine if len(m[3]) > 64}) < len({m for m in mine if len(m[3]) > 64}):
            continue
        cost, audit, out = repaired([m[1:] for m in mine])
        assert (found[c].cost, found[c].audit, said.get(c, [])) == (cost, audit, out)
        assert digests.get(c) == (sha256("\n".join(f"{a}:{b}" for a, b in out).encode()).hexdigest() if out else None)
        numbers = {r[1] for r in rows if r[0] == c} - {None}
        assert found[c].gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
    assert dialogue.conversation_edits(turns.where(F.lit(False))).count() == 0


def test_decoding_keeps_no_encoder():
    path = byte_pairs.default_tokenizer()
    texts = byte_pairs.texts_of(path)
    assert not hasattr(texts, "matches")
    assert texts.decode(byte_pairs.codec(path).encode("made up é <|endoftext|>")) == "made up é <|endoftext|>"
