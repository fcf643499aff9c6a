"""Similar sets, shared beginnings and phrases, against literal versions on small rows."""

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockledger.llm import collocations, prefix_tree, similar_sets


def shingles(text):
    words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < 3:
        return {tuple(words)} if words else set()
    return set(zip(words, words[1:], words[2:], strict=False))


def expected_groups(texts, percent):
    sets = [shingles(text) for text in texts]
    group = list(range(len(texts)))
    for i, x in enumerate(sets):
        for j in range(i):
            if x and 100 * len(x & sets[j]) >= percent * len(x | sets[j]):
                old, new = sorted((group[i], group[j]))[::-1]
                group = [new if g == old else g for g in group]
    return [(i, len(x), group[i]) for i, x in enumerate(sets)]


def edited_texts(draw, count):
    """Texts of 1 to 150 words in families whose members differ in a few words."""
    texts = []
    while len(texts) < count:
        base = [f"w{draw.randrange(400)}" for _ in range(draw.choice((1, 4, 12, 13, 40, 90, 150)))]
        for _ in range(draw.randrange(1, 12)):
            words = list(base)
            for _ in range(draw.randrange(4)):
                words[draw.randrange(len(words))] = f"new{draw.randrange(99)}"
            texts.append(" ".join(words[:len(words) - draw.randrange(2)]))
    return texts


@pytest.mark.parametrize("sets", [0, 10**12])  # few: more segments; very many: deletions
@pytest.mark.parametrize("percent", [80, 90])
def test_linked_sets_share_a_key(percent, sets):
    texts = [t for t in edited_texts(random.Random(5), 300) if t]
    bands, members = similar_sets.Bands(percent, sets), similar_sets.shingle_sets(texts, 3)
    keys = [set(bands.keys(own).tolist()) for own in members]
    assert any(bands.plan(b)[1] for b in range(len(bands.starts) - 2)) == bool(sets)
    linked = 0
    for i, x in enumerate(members):
        for j in range(i):
            both = len(np.intersect1d(x, members[j]))
            if 100 * both >= percent * (len(x) + len(members[j]) - both):
                linked += 1
                assert keys[i] & keys[j]
    assert linked > 100


def test_groups_match_all_pairs(spark):
    texts = [None, "", " \n", "one", "ONE", "É b", "é b"] + edited_texts(random.Random(8), 250)
    docs = spark.createDataFrame(
        [(i, t, "x", i) for i, t in enumerate(texts)],
        "doc_id long, text string, `keys` string, component_id long")
    got = similar_sets.similar_groups(docs)
    assert sorted(map(tuple, got.collect())) == expected_groups(texts, 90)


def test_chains_of_links_in_one_meeting_place_are_followed(spark):
    words = [f"w{i}" for i in range(300)]
    texts = [" ".join(words[i:i + 200]) for i in range(0, 100, 5)] + ["other words stand here"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = similar_sets.similar_groups(docs)
    assert sorted(map(tuple, got.collect())) == expected_groups(texts, 90)


def test_bitmaps_tell_unrelated_long_texts_apart(spark):
    texts = [" ".join(f"{name}{i}" for i in range(2000)) for name in "xy"]
    texts.append(texts[0] + " and a few more words")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = similar_sets.describe(docs, 3, 90)
    pairs = sets.alias("a").join(sets.alias("b"), F.col("a.doc_id") < F.col("b.doc_id"))
    near = pairs.where(similar_sets.may_link("a", "b", 90)).select("a.doc_id", "b.doc_id")
    assert [tuple(row) for row in near.collect()] == [(0, 2)]


def test_similar_sets_of_odd_and_no_rows(odd_docs, no_docs):
    rows = {r.doc_id: r for r in similar_sets.similar_groups(odd_docs).collect()}
    assert [rows[i].component_id for i in range(7)] == [0, 1, 2, 3, 3, 5, 6]
    assert [rows[i].n_shingles for i in range(7)] == [0, 0, 0, 1, 1, 1, 2]
    assert similar_sets.similar_groups(no_docs).count() == 0


# --- Shared beginnings -----------------------------------------------------------------------

def expected_tree(conversations):
    nodes = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            nodes[tuple(turns[:depth])].append(conv)
    rows = set()
    for path, members in nodes.items():
        below = [p for p in nodes if p[:len(path)] == path]
        ends = sorted(c for c in members if len(conversations[c]) == len(path))
        rows.add((
            min(members), len(path), min(nodes[path[:-1]]) if path else None, len(members),
            sum(len(p) == len(path) + 1 for p in below),
            sum(not any(q[:-1] == p and q for q in nodes) for p in below),
            sum((len(nodes[p]) - 1) * len(p[-1][1]) for p in below if p),
            sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return rows


def test_tree_matches_a_literal_one(spark, monkeypatch):
    monkeypatch.setattr(prefix_tree, "IDS_AT_ONCE", 20)
    draw = random.Random(4)
    conversations = {c: [(draw.choice(("user", "tool", "")), draw.choice(("é", "ab", "", "abc")))
                         for _ in range(draw.choice((0, 0, 1, 2, 3, 5, 9)))] for c in range(90)}
    rows = [(c, i or None, role or None, text or None, "x")
            for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    draw.shuffle(rows)
    turns = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string, depth string")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = prefix_tree.prefix_tree(turns, ids).collect()
    assert len(got) == len(set(got))
    assert set(map(tuple, got)) == expected_tree(conversations)


def test_tree_of_repeated_and_no_rows(spark):
    turns = spark.createDataFrame([(1, 0, "user", "hi")] * 2 + [(2, 0, "user", "hi")],
                                  "conv_id long, turn long, role string, text string")
    got = {(r.conv_id, r.depth, r.n_convs, r.saved_tokens)
           for r in prefix_tree.prefix_tree(turns).collect()}
    assert got == {(1, 0, 2, 2), (1, 1, 2, 2), (1, 2, 1, 0)}
    assert prefix_tree.prefix_tree(turns.where("false")).count() == 0


# --- Phrases -----------------------------------------------------------------------------------

def expected_phrases(rows, least, best):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 5):
                for i in range(len(words) - size + 1):
                    counts[lang or "und"][tuple(words[i:i + size])] += 1
    found = []
    for lang, own in counts.items():
        kept = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        ranked = []
        for p, a in kept.items():
            score, _, left, right = min(
                (2_000_000 * a // (own[p[:k]] + own[p[k:]]), k, own[p[:k]], own[p[k:]])
                for k in range(1, len(p)))
            inside = any(100 * b >= 80 * a for q, b in kept.items() if len(q) > len(p)
                         and any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1)))
            if not inside:
                phrase = " ".join(p)
                ranked.append((-score, -a, phrase.encode(), phrase, left, right))
        for rank, (score, a, _, phrase, left, right) in enumerate(sorted(ranked)[:best], 1):
            found.append((lang, rank, phrase, -a, left, right, totals[lang], -score))
    return sorted(found)


@pytest.mark.parametrize("tile", [4, 1024])  # with small tiles most pairs are counted densely
def test_phrases_match_a_literal_count(spark, monkeypatch, tile):
    monkeypatch.setattr(collocations, "TILE", tile)
    monkeypatch.setattr(collocations, "RANKED", 8 * tile)
    draw = random.Random(6)
    words = ["the", "The", "cat", "É", "é", "sat", "on a", "mat.", "new york city", "x\ty", "go;",
             "\n", "a-b", "\x1c"]
    rows = [(draw.choice(("en", "en", "de", None)),
             " ".join(draw.choice(words) for _ in range(draw.randrange(60)))) for _ in range(300)]
    rows += [("en", None), (None, ""), ("fr", "too rare to count")]
    docs = spark.createDataFrame(rows, "lang string, text string").withColumnRenamed("x", "n")
    got = collocations.collocations(docs, least=9, best=70)
    assert sorted(map(tuple, got.collect())) == expected_phrases(rows, 9, 70)


def test_phrases_of_odd_and_no_rows(odd_docs, no_docs):
    from pyspark.sql import functions as F
    odd = odd_docs.withColumn("lang", F.lit(None).cast("string"))
    rows = [tuple(r) for r in collocations.collocations(odd).collect()]
    assert rows == expected_phrases([(None, r.text) for r in odd.collect()], 30, 2000)
    assert collocations.collocations(no_docs.withColumn("lang", F.lit("en"))).count() == 0
