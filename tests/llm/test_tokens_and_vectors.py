"""Encoders against their libraries, round trips of packed and stored ids, exact search."""

import struct

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from stockledger.llm import packing, pieces, token_files, top_k
from stockledger.llm.token_ids import text_encoder, vocabulary_path

TEXTS = ["", " ", "  a b", "a ", "a  b c", "a \n b", "don't stop 'sup", "x\n\ny z", "É é 12 3.4",
         "<|endoftext|> a<|endoftext|>b", "Σας ΟΔΟΣ İ", "日本 語", "a̸= ≠ b", "a.'ll b",
         "word. word, word\nWord (word)", "\nx y\n", "a\x1cb  c"]


def ids_of(data):
    return list(struct.unpack(f"<{len(data) // 4}I", data))


def test_remembered_words_give_the_tokenizers_ids():
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        encoder = text_encoder(vocabulary_path(name))
        library = Tokenizer.from_file(vocabulary_path(name))
        for text in TEXTS * 2:
            want = library.encode(text, add_special_tokens=False).ids
            assert ids_of(encoder.encode(text)) == want, (name, text)


def test_pieces_equal_the_librarys_and_decode_to_the_text():
    encoder = pieces.piece_encoder(vocabulary_path("piece_bpe_32k.model"))
    for text in [*TEXTS, "====== ------", "ééééé", "1234567 😀", "aaaaaaaaaaaa"]:
        encoded = encoder.encode(text)
        assert ids_of(encoded) == encoder.model.encode(text), text
        assert encoder.decode(encoded) == text


def test_packed_sequences_hold_every_id_once(spark, odd_docs, no_docs):
    vocabulary = vocabulary_path("byte_bpe_50k.json")
    rows = packing.pack_documents(odd_docs, vocabulary, capacity=100).collect()
    encoder, documents, sequences = text_encoder(vocabulary), {}, {}
    for r in sorted(rows, key=lambda r: r.start):
        assert r.start == len(documents.setdefault(r.doc_id, b"")) // 4
        documents[r.doc_id] += r.ids
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert documents == {r.doc_id: encoder.encode(r.text or "") + bytes(4)
                         for r in odd_docs.collect()}
    for places in sequences.values():
        ends = [0, *np.cumsum([length for _, length in sorted(places)]).tolist()]
        assert [offset for offset, _ in sorted(places)] == ends[:-1] and ends[-1] <= 100
    used = sum(r.length for r in rows)
    assert used > 0.98 * 100 * (len(sequences) - 4)
    joined = packing.join_sequences(spark.createDataFrame(rows)).collect()
    assert sum(len(r.ids) for r in joined) == 4 * used
    assert packing.pack_documents(no_docs, vocabulary).count() == 0


def test_token_files_give_back_all_ids_in_order(spark, odd_docs, no_docs, tmp_path):
    vocabulary = vocabulary_path("word_bpe_49k.json")
    for name, docs in (("odd", odd_docs.repartition(3)), ("none", no_docs)):
        path = str(tmp_path / name)
        token_files.write_token_files(docs, path, vocabulary)
        start, encoder = 0, text_encoder(vocabulary)
        stored = {r.doc_id: r for r in token_files.read_token_files(spark, path).collect()}
        assert len(stored) == docs.count()
        for r in docs.orderBy("doc_id").collect():
            own = stored[r.doc_id]
            assert own.tokens == ids_of(encoder.encode(r.text or "")) + [1]
            assert (own.start, own.n_tokens) == (start, len(own.tokens))
            start += own.n_tokens


def test_search_equals_sorting_all_products(spark, monkeypatch):
    draw = np.random.default_rng(2)
    rows = [(i, [float(x) for x in draw.integers(-3, 4, 6) / 4]) for i in range(300)]
    rows += [(300, None), (301, [1.0, float("nan")]), (302, [None]), (303, []),
             (304, [float("inf")]), (305, [0.5])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    whole = {i: np.floor(np.pad(v, (0, 6 - len(v))) * 1024).astype(int) for i, v in rows
             if v is not None and None not in v and np.isfinite(v).all()}
    monkeypatch.setattr(top_k, "QUERIES_AT_ONCE", 7)
    monkeypatch.setattr(top_k, "VECTORS_AT_ONCE", 60)
    got = top_k.search(top_k.integer_vectors(vectors), top_k.F.col("vec_id") % 20 == 0).collect()
    want = {}
    for q in range(0, 300, 20):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:10]
        want |= {(q, rank): (i, -s) for rank, (s, i) in enumerate(best, 1)}
    assert {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in got} == want
    nothing = top_k.integer_vectors(vectors.where("false"))
    assert top_k.search(nothing, top_k.F.lit(True)).count() == 0


def test_pipeline_packs_what_its_stages_keep(spark, data_root):
    folder = f"{data_root}/sf0.001"
    packed = corpus_pipeline.run(spark, folder)
    documents = spark.read.parquet(f"{folder}/documents.parquet").count()
    assert 0 < packed.select("doc_id").distinct().count() < documents


def test_a_repeated_query_row_is_asked_once(spark):
    rows = [(i, [float(i), 1.0]) for i in range(1, 9)] + [(4, [4.0, 1.0])]
    vectors = top_k.integer_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    found = top_k.search(vectors, F.col("vec_id") == 4, k=5).collect()
    assert sorted((r.rank, r.vec_id) for r in found) == [(1, 8), (2, 7), (3, 6), (4, 5), (5, 3)]


def test_the_pipelines_filters_keep_one_of_each_clean_text(spark):
    spaced = " ".join(f"word{i}" for i in range(90))
    unspaced = "".join(chr(0x4E00 + 7 * i) for i in range(400))
    rows = [(1, spaced), (1, spaced), (2, spaced), (3, unspaced), (4, None), (5, "short")]
    docs = spark.createDataFrame([(i, t, "xx", "s", 0) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, "
                                 "n_chars long")
    good = corpus_pipeline.quality_rules(spark, docs, "")
    assert sorted(r.doc_id for r in good.collect()) == [1, 1, 2, 3]
    once = corpus_pipeline.near_duplicates(spark, good, "")
    assert once.columns == docs.columns
    assert sorted(r.doc_id for r in once.collect()) == [1, 3]
    assert corpus_pipeline.near_duplicates(spark, good.where("false"), "").count() == 0
