"""Filters and near duplicates, against literal versions on small rows."""

import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import xxhash

from stockledger.llm import quality, simhash, tables

CLEAN = " ".join(f"word{i}" for i in range(80))


def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_words_in_repeated_windows_match_a_count_of_windows():
    draw = random.Random(3)
    for size in (0, 2, 3, 4, 9, 60):
        words = [draw.choice("abc") for _ in range(size)]
        windows = Counter(zip(words, words[1:], words[2:], strict=False))
        want = {i + k for i in range(size - 2) for k in range(3)
                if windows[tuple(words[i:i + 3])] > 1}
        assert quality.words_in_repeated_windows(words) == len(want)


def test_quality_counts_and_verdicts(spark):
    junk = " ".join(f"w{i}%%%" for i in range(60))
    repeated = "a line of text\n" * 20
    rows = {r.doc_id: r for r in quality.quality_verdicts(
        documents(spark, [CLEAN, junk, repeated, None, "x y"])).collect()}
    assert [rows[i].kept for i in range(5)] == [True, False, False, False, False]
    assert [rows[i].base_failed for i in range(5)] == [False, False, True, True, True]
    assert (rows[1].n_symbols, rows[2].n_dup_lines, rows[2].n_repeat_words) == (180, 19, 80)
    assert (rows[4].n_words, rows[4].word_chars) == (1, 3)


def test_the_order_of_rules_changes_no_verdict(spark):
    docs = documents(spark, [CLEAN, "# " * 100, "short"] * 5)
    kept = [sorted(r.doc_id for r in quality.keep_good(docs, rules).collect())
            for rules in (quality.RULES, quality.RULES[::-1])]
    assert kept[0] == kept[1] == [0, 3, 6, 9, 12]


def test_quality_of_odd_and_no_rows(odd_docs, no_docs):
    assert quality.quality_verdicts(odd_docs).count() == odd_docs.count()
    assert quality.keep_good(odd_docs).columns == odd_docs.columns
    assert quality.quality_verdicts(no_docs).count() == 0


def test_fingerprint_is_the_majority_of_shingle_hashes():
    text = "The cat\tSAT on É the mat the cat sat"
    words = text.encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42)
              for i in range(len(words) - 2)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text) == want
    assert simhash.fingerprint("Two words") == xxhash.xxh64_intdigest(b"two words", 42)
    assert simhash.fingerprint(" \n") == 0


def near_codes(count):
    draw = random.Random(5)
    codes = {0}
    while len(codes) < count:
        base = draw.choice(sorted(codes)) if draw.random() < 0.7 else draw.getrandbits(64)
        for _ in range(draw.randint(0, 4)):
            base ^= 1 << draw.randrange(64)
        codes.add(base)
    return sorted(codes)


def groups_by_brute_force(codes):
    root = {c: c for c in codes}

    def find(c):
        while root[c] != c:
            c = root[c]
        return c

    for a, b in combinations(codes, 2):
        if (a ^ b).bit_count() <= 3:
            root[find(a)] = find(b)
    members = {}
    for c in codes:
        members.setdefault(find(c), set()).add(c)
    return {frozenset(m) for m in members.values() if len(m) > 1}


def test_tree_search_finds_every_close_pair():
    codes = np.array(near_codes(300), np.uint64)
    codes = codes[np.argsort(simhash.gray_rank(codes))]
    pairs = {(int(i), int(j)) for a, b in simhash.close_pairs(codes, np.zeros(300, int), 3)
             for i, j in zip(a, b, strict=True)}
    want = {(i, j) for i, j in combinations(range(300), 2)
            if (int(codes[i]) ^ int(codes[j])).bit_count() <= 3}
    assert pairs == want


def test_links_connect_what_is_near_also_in_crowded_places(spark):
    codes = near_codes(250)
    frame = spark.createDataFrame([(simhash.signed(c),) for c in codes], "code long")
    for most_together in (20_000, 20):
        links = simhash.near_links(frame, 3, most_together)
        from stockledger.operators.graph import connected_components
        found = {}
        for row in connected_components(links, "a", "b").collect():
            found.setdefault(row.component, set()).add(row.node & (1 << 64) - 1)
        assert {frozenset(m) for m in found.values()} == groups_by_brute_force(codes)


def test_one_document_of_each_group_stays(spark, odd_docs, no_docs):
    docs = documents(spark, ["x y z", CLEAN, CLEAN, None, "", CLEAN.upper()])
    assert sorted(r.doc_id for r in simhash.keep_one_of_each(docs).collect()) == [0, 1, 3]
    assert simhash.near_duplicate_groups(odd_docs).count() == odd_docs.count()
    assert simhash.keep_one_of_each(no_docs).count() == 0


def test_keeping_documents_by_id_shuffles_texts_only_for_very_many_ids(spark, monkeypatch, capsys):
    docs = documents(spark, ["a b c d", "a b c d", "other words stand here", None])
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for ids_to_send, shuffled in ((3, False), (2, True)):
            monkeypatch.setattr(tables, "IDS_TO_SEND", ids_to_send)
            kept = simhash.keep_one_of_each(docs)
            kept.explain()
            assert ("hashpartitioning" in capsys.readouterr().out) == shuffled
            assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 3]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_held_out_rows_are_chosen_by_checksum(spark):
    from pyspark.sql import functions as F
    row = spark.range(12, 13).select(F.crc32(F.col("id").cast("string").cast("binary"))).first()
    assert row[0] == zlib.crc32(b"12")
