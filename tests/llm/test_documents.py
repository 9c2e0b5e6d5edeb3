"""Corpus operators against brute force, the tokenizer libraries and exact round trips."""

from __future__ import annotations

import heapq
import itertools
import tracemalloc
import zlib

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.conftest import WORDS, prose
from timecard.llm.fingerprints import compare_neighbours, edited_text, similar_documents
from timecard.llm.near_duplicates import near_duplicates
from timecard.llm.near_vectors import MIN_COSINE, grow_trees, leaves_of, near_vectors
from timecard.llm.packing import CAPACITY, best_fit, cut_points, empty_bins, pack_documents
from timecard.llm.segmentation import SPACE, piece_scores, segment_documents, segmenter, split_words
from timecard.llm.token_counts import count_tokens
from timecard.llm.token_files import decode_ids, encode_ids, read_token_files, write_token_files
from timecard.session import scratch_path


def by_id(df) -> dict:
    return {row.doc_id: row for row in df.collect()}


def shingles(text: str | None) -> set:
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def similar(a: set, b: set) -> bool:
    return bool(a) and bool(b) and 100 * len(a & b) >= 75 * len(a | b)


def expected_components(texts: dict) -> dict:
    sets = {k: shingles(t) for k, t in texts.items()}
    root = {k: k for k in texts}

    def find(x):
        return x if root[x] == x else find(root[x])

    for a, b in itertools.combinations(sorted(texts), 2):
        if similar(sets[a], sets[b]):
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {k: find(k) for k in texts}


def test_near_duplicates_equal_brute_force(spark):
    texts = {i: prose(i % 7, 40 + i % 5) for i in range(60)}
    # one large group of copies that each change other words, so that only some of them are near each other
    base = prose(99, 80).split()
    for i in range(60, 130):
        words = list(base)
        for k in range(i % 9):
            words[(i * 13 + k * 17) % 80] = f"new{i}{k}"
        texts[i] = " ".join(words)
    found = by_id(near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string")))
    assert {k: r.component_id for k, r in found.items()} == expected_components(texts)
    assert {k: r.n_shingles for k, r in found.items()} == {k: len(shingles(t)) for k, t in texts.items()}
    assert all(r.kept == (r.component_id == k) for k, r in found.items())


def test_near_duplicates_of_odd_rows(odd_documents):
    found = by_id(near_duplicates(odd_documents))
    assert [found[i].n_shingles for i in range(4)] == [0, 0, 0, 1]
    assert [found[i].component_id for i in (0, 1, 2, 4, 5, 6)] == [0, 1, 2, 4, 4, 4]
    assert found[None].kept and found[None].component_id is None
    assert near_duplicates(odd_documents.limit(0)).count() == 0


def test_a_repeated_id_keeps_the_links_of_all_its_texts(spark):
    first, second, third = prose(31, 60), prose(32, 60), prose(33, 60)
    rows = [(1, first), (1, second), (2, first), (3, second), (4, first + " end"), (5, second + " end"),
            (6, third), (7, third + " end"), (7, prose(34, 60)), (8, prose(34, 60)), (9, prose(35, 60))]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: r.component_id for r in found} == {1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 6: 6, 7: 6, 8: 6, 9: 9}


def test_cut_points_leave_only_the_first_piece_short():
    assert cut_points(5, 8) == [0, 5]
    assert cut_points(8, 8) == [0, 8]
    assert cut_points(19, 8) == [0, 3, 11, 19]
    assert cut_points(24, 8) == [0, 8, 16, 24]


def test_exchanges_empty_a_bin_that_best_fit_leaves():
    lengths, capacity = np.array([6, 3, 7, 1, 3]), 10
    start = np.array([0, 0, 1, 1, 2])  # filled 9, 8 and 3: the 3 goes for the 1, which then fits the first
    better = empty_bins(lengths, start, capacity)
    assert len(set(better)) == 2
    assert np.bincount(better, weights=lengths).max() <= capacity


@pytest.mark.parametrize("seed", range(5))
def test_bins_never_overflow(seed):
    lengths = np.random.default_rng(seed).integers(1, 101, 300)
    first = best_fit(lengths, 100)
    better = empty_bins(lengths, first, 100)
    assert np.bincount(better, weights=lengths).max() <= 100
    assert -(-lengths.sum() // 100) <= len(set(better)) <= len(set(first))


def test_packing_holds_every_id_once(odd_documents, byte_tokenizer):
    library = Tokenizer.from_file(byte_tokenizer)
    rows = pack_documents(odd_documents, byte_tokenizer).collect()
    for doc in odd_documents.collect():
        ids = np.array(library.encode(doc.text or "", add_special_tokens=False).ids + [0], "<u4")
        own = sorted((r for r in rows if r.doc_id == doc.doc_id), key=lambda r: r.piece)
        assert [r.start for r in own] + [len(ids)] == cut_points(len(ids), CAPACITY)
        assert [r.ids_crc32 for r in own] == [zlib.crc32(ids[r.start:r.start + r.length].tobytes()) for r in own]
    for _, own in itertools.groupby(sorted(rows, key=lambda r: (r.sequence_id, r.offset)), lambda r: r.sequence_id):
        at = 0
        for row in own:
            assert row.offset == at
            at += row.length
        assert at <= CAPACITY


@pytest.mark.parametrize("top", [2, 1 << 16, 1 << 40, 1 << 63])
@pytest.mark.parametrize("size", [0, 1, 59, 1024, 1025, 3000])
def test_word_coding_round_trip(top, size):
    rng = np.random.default_rng(size)
    ids = rng.integers(0, top, size, dtype=np.uint64) * (rng.random(size) < 0.4).astype(np.uint64)
    words, starts = encode_ids(ids)
    assert (decode_ids(words, starts, size) == ids).all()


def test_token_files_hold_the_library_s_ids_in_order(spark, odd_documents, byte_tokenizer):
    library, at = Tokenizer.from_file(byte_tokenizer), 0
    out = scratch_path(spark, "tokens")
    write_token_files(odd_documents, byte_tokenizer, out)
    found = by_id(read_token_files(spark, out))
    for doc in sorted(odd_documents.collect(), key=lambda d: -1 if d.doc_id is None else d.doc_id):
        ids = np.array(library.encode(doc.text or "", add_special_tokens=False).ids + [2], "<u4")
        assert tuple(found[doc.doc_id]) == (doc.doc_id, at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)


def test_token_counts_equal_the_library_s(spark, odd_documents, byte_tokenizer):
    rng, letters = np.random.default_rng(4), list(" '\n\tabdelmrstvAB09.,-é日 ")
    # deliberately odd mixtures of white space, apostrophes and scripts, made up for this test
    mixed = ["".join(rng.choice(letters, 50)) for _ in range(1500)]
    docs = odd_documents.select("doc_id", "text").union(
        spark.createDataFrame([(100 + i, t) for i, t in enumerate(mixed)], "doc_id long, text string"))
    library, found = Tokenizer.from_file(byte_tokenizer), by_id(count_tokens(docs, byte_tokenizer))
    for doc in docs.collect():
        count = len(library.encode(doc.text or "", add_special_tokens=False).ids)
        assert tuple(found[doc.doc_id]) == (doc.doc_id, len((doc.text or "").encode()), count, count > 512)


def test_best_segmentations_equal_all_segmentations_sorted(piece_model):
    model = segmenter(piece_model)

    def every(text):
        if not text:
            yield 0.0, ()
        for end in range(1, len(text) + 1):
            if text[:end] in model.pieces:
                number, score = model.pieces[text[:end]]
                yield from ((score + rest, (number, *ids)) for rest, ids in every(text[end:]))

    for text in ("the cat", "a b c", "  two", "aaaa", "Kater"):
        want = heapq.nlargest(4, {s for s in every(" " + text)})
        got = [(score, tuple(np.frombuffer(ids, "<u4").tolist())) for score, ids in model.encode(text, 4)[1:]]
        assert [s for s, _ in got] == pytest.approx([s for s, _ in want])
        assert len({ids for _, ids in got}) == len(got) and {ids for _, ids in got} <= {ids for _, ids in every(" " + text)}


def test_words_learnt_together_equal_those_searched_alone(piece_model):
    model = segmenter(piece_model)
    model.clear()
    words = {w for i in range(9) for w in f" {prose(i, 30)}".replace("a ", "a, ").split("k")} | {" é日\n\n😀", "  ", "a\0b", " ▁x", "aaaa"}
    model.learn(words)
    learnt = dict(model)
    model.clear()
    assert len(learnt) > 50 and learnt == {word: model[word] for word in learnt}


def test_no_piece_goes_on_past_a_space(piece_model):
    assert not [p for p in segmenter(piece_model).pieces if " " in p.lstrip(" ")] and SPACE == "▁"


def test_pieces_are_counted_in_all_documents(spark, piece_model):
    texts = [prose(n, 5) + [" ", "", "\n x", SPACE + "y"][n % 4] for n in range(1500)]
    model = segmenter(piece_model).model
    counts = np.full(model.get_piece_size(), 0.5)
    for ids in model.encode(texts):
        np.add.at(counts, ids, 1)
    docs = spark.createDataFrame(list(enumerate([*texts, None])), "doc_id long, text string")
    assert np.allclose(piece_scores(docs, piece_model), np.log(counts / counts.sum()))


def test_segmentations_start_with_the_encoding_of_the_library(spark, odd_documents, small_dir, piece_model):
    library = sentencepiece.SentencePieceProcessor(model_file=piece_model)
    docs = odd_documents.select("doc_id", "text").union(spark.read.parquet(f"{small_dir}/documents.parquet").select(
        F.col("doc_id") + 1000, "text")).union(spark.createDataFrame([(900, "a ▁ b▁c "), (901, " ")], "doc_id long, text string"))
    rows = segment_documents(docs, piece_model).collect()
    given = {r.doc_id: r.text or "" for r in docs.collect()}
    assert {r.doc_id: r.ids_crc32 for r in rows if r.rank == 0} == {
        i: zlib.crc32(np.array(library.encode(t), "<u4").tobytes()) for i, t in given.items()}
    assert all(r.restored == (r.doc_id != 900) for r in rows)
    assert all(a.score >= b.score for a, b in zip(rows, rows[1:]) if b.rank > 1)


def test_long_words_take_little_memory(piece_model):
    rng = np.random.default_rng(2)
    word = "".join(map(chr, rng.integers(97, 123, size=40_000)))  # invented letters without a space
    tracemalloc.start()
    found = segmenter(piece_model).best(word, 3)
    assert tracemalloc.get_traced_memory()[1] < 40e6
    tracemalloc.stop()
    assert len({ids for _, ids in found}) == 3 and found[0][0] >= found[1][0] >= found[2][0]


def test_fingerprints_tell_edited_from_other_texts(spark, odd_documents):
    texts = [prose(i, 60 + i) for i in range(40)] + [prose(0, 60)]
    found = by_id(compare_neighbours(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert len(found) == 41 and found[0].fingerprint == found[40].fingerprint and found[40].near_next == 1
    assert all(0.1 < found[i].near_edited < 0.6 and found[i].near_next < 0.1 for i in range(39))
    assert edited_text("abcde", "XYZ") == "abcXY" and edited_text("abcdef", "X") == "abcX"
    odd = by_id(compare_neighbours(odd_documents))
    assert len(odd) == 12 and odd[0].fingerprint == odd[1].fingerprint == odd[2].fingerprint


def test_similar_documents_equal_brute_force(spark):
    texts = {i: " ".join(prose(i % 4, 50).split()[i % 6:]) for i in range(30)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {(r.query_id, r.doc_id) for r in similar_documents(docs.where("doc_id % 5 = 0"), docs).collect()}
    assert found == {(a, b) for a in texts for b in texts if a % 5 == 0 and a != b
                     and similar(shingles(texts[a]), shingles(texts[b]))}
    assert len(WORDS) == 36


def vectors_with_a_dense_group(size: int, dense: int) -> np.ndarray:
    """Random unit vectors, the first `dense` of them with cosines of about 0.96 among each other."""
    rows = np.random.default_rng(8).standard_normal((size, 64))
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    rows[:dense] = rows[-1] + 0.204 * rows[:dense]
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


@pytest.mark.parametrize("total", [50_000, 300_000, 5_000_000])
def test_links_in_a_dense_group_survive_in_tables_of_any_size(total):
    rows = vectors_with_a_dense_group(9000, 3000)
    left, right = rows[:1500], rows[1500:3000]
    near = (left * right).sum(axis=1) >= MIN_COSINE
    met = np.zeros(len(left), dtype=bool)
    for tree in grow_trees(rows, total):
        leaves = [set(zip(*(x.tolist() for x in leaves_of(tree, side)))) for side in (left, right)]
        met[[row for row, _ in leaves[0] & leaves[1]]] = True
    assert near.sum() > 1000 and met[near].mean() > 0.99


def test_near_vectors_equal_brute_force(spark):
    rows = vectors_with_a_dense_group(4000, 1500)
    table = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)], "vec_id long, embedding array<double>")
    found = {r.vec_id: r for r in near_vectors(table).collect()}
    links = (rows @ rows.T >= MIN_COSINE).sum(axis=1) - 1
    assert [found[i].n_links for i in range(len(rows))] == links.tolist()
    # the last vector is the middle of the dense group
    assert {i for i, r in found.items() if r.component_id == 0} == {*range(1500), 3999}
    assert sum(r.kept for r in found.values()) == 2500


def test_near_vectors_of_every_length_meet(spark):
    rng = np.random.default_rng(8)
    rows = []
    # made-up vectors: most are short, and two lengths have a dense group each
    for start, count, width in ((0, 1500, 8), (1500, 600, 24), (2100, 3, 5), (2103, 1, 40)):
        middle, own = rng.standard_normal(width), rng.standard_normal((count, width))
        own[: count // 2] = middle + 0.12 * own[: count // 2]
        rows += [(start + n, row.tolist()) for n, row in enumerate(own)]
    found = {r.vec_id: r.n_links for r in near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    for width in (8, 24, 5, 40):
        own = [(i, np.array(v) / np.linalg.norm(v)) for i, v in rows if len(v) == width]
        matrix = np.stack([v for _, v in own])
        assert [found[i] for i, _ in own] == ((matrix @ matrix.T >= MIN_COSINE).sum(axis=1) - 1).tolist()


def test_words_make_up_their_text_and_tell_if_it_is_restored(piece_model):
    model = segmenter(piece_model)
    for text in ("a b", " a  b ", "a   ", " ", "   ", "tab\tand\n new  line", "a b ", f"a{SPACE}b  c", "é 漢字  🙂"):
        assert "".join(" " + word for word in split_words(text)) == " " + text
        encoded = model.encode(text)[0][1]
        assert model.restores(text, encoded) == (model.decode(encoded) == text)
    assert split_words(None) == split_words("") == []
