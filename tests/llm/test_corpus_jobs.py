"""Each corpus operator against a brute-force version, with odd rows: nulls, blanks, ties, repeats, clashing names."""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from lakemart.llm import exact_dedup, line_dedup, near_dedup, packing, pieces, quality, token_store, vector_search
from lakemart.llm.token_counts import TokenTotals
from pyspark.sql import functions as F
from tokenizers import Tokenizer

SCHEMA = "doc_id bigint, text string, lang string, ids string, row int, fingerprint string, key string"
WORDS = "the green river runs past a quiet mill and turns its old wheel all day long".split()


def _texts() -> list[str | None]:
    rng = random.Random(1)
    prose = [" ".join(rng.choices(WORDS, k=rng.randint(5, 60))).capitalize() + "." for _ in range(40)]
    return [None, "", "  \n\t", *prose, *prose[:5], prose[0].replace(" ", "\n"), "Straße É!! 12 it's", "one " * 9000]


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents; the extra columns have names that operators use themselves."""
    rows = [(k, t, None, "x", 1, "y", "z") for k, t in enumerate(_texts())]
    rows += [rows[4], (None, "no id", "en", None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _ids(vocabulary, text) -> list[int]:
    return [*Tokenizer.from_file(vocabulary).encode(text or "", add_special_tokens=False).ids, 2]


def test_token_store_gives_back_every_id_and_any_single_one(spark, docs, vocabulary, scratch):
    token_store.write_token_store(docs, scratch, vocabulary, end_id=2, segment_tokens=500)
    rows = docs.select("doc_id", "text").collect()
    expected = [i for r in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)) for i in _ids(vocabulary, r[1])]
    stored = sorted(token_store.read_documents(spark, scratch).collect(), key=lambda r: r["start"])
    assert np.concatenate([np.frombuffer(r["ids"], "<u4") for r in stored]).tolist() == expected
    assert [r["start"] for r in stored] == np.cumsum([0, *(r["n_tokens"] for r in stored[:-1])]).tolist()
    wanted = [0, 1, 499, 500, 501, 7000, len(expected) - 1]
    asked = spark.createDataFrame([(p,) for p in [*wanted, -1, len(expected)]], "position bigint")
    assert sorted(tuple(r) for r in token_store.read_tokens(spark, scratch, asked).collect()) == [
        (p, expected[p]) for p in wanted
    ]


def test_addressable_codes_hold_ids_of_any_size():
    ids = np.random.default_rng(0).choice([0, 255, 256, 70_000, 2**32 - 1], 5000).astype(np.uint32)
    codes = token_store.AddressableCodes.from_bytes(token_store.AddressableCodes.of(ids).to_bytes())
    assert (codes.all() == ids).all() and (codes.at(np.arange(len(ids))[::-1]) == ids[::-1]).all()
    assert len(token_store.AddressableCodes.of(ids[:0])) == 0


def test_packing_puts_every_token_in_one_place(docs, vocabulary):
    packed = packing.packed_documents(docs, vocabulary, end_id=2, room=256).collect()
    tokens = sum(len(_ids(vocabulary, r[0])) for r in docs.select("text").collect())
    assert sum(r["length"] for r in packed) == tokens
    sequences: dict[int, list] = {}
    for r in packed:
        assert len(r["ids"]) == 4 * r["length"] and r["start"] + r["length"] <= r["doc_tokens"]
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == np.cumsum([0, *(n for _, n in places[:-1])]).tolist()
        assert sum(n for _, n in places) <= 256
    assert tokens / (256 * len(sequences)) > 0.95


def test_exact_duplicates_keep_the_longest_then_the_smallest_id(docs):
    found = exact_dedup.exact_duplicates(docs).collect()
    groups: dict[str, list] = {}
    for r in docs.select("doc_id", "text").collect():
        groups.setdefault(re.sub(r"[\x20\x09-\x0d]", "", r[1] or ""), []).append((-len(r[1] or ""), r[0]))
    expected = sorted((doc, min(g)[1], len(g)) for g in groups.values() for _, doc in g if doc is not None)
    assert sorted((r["doc_id"], r["keep_id"], r["group_size"]) for r in found if r["doc_id"] is not None) == expected
    assert sum(r["kept"] for r in found) == len(groups)
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)


def test_near_duplicates_link_what_brute_force_links():
    rng = np.random.default_rng(4)
    centres = rng.integers(0, 2**63, 300, dtype=np.uint64)
    flips = [centres ^ (np.uint64(1) << rng.integers(0, 64, 300, dtype=np.uint64)) for _ in range(8)]
    points = np.unique(np.concatenate([centres, *flips]))
    tree, found = near_dedup.fit_tree(points, 8), set()
    for _, home, visitors in near_dedup.deal_out(tree, points, points[:0], 2):
        for a, b in near_dedup.close_pairs(home, visitors, 2):
            found |= {(min(p), max(p)) for p in zip(a.tolist(), b.tolist()) if p[0] != p[1]}
    close = np.bitwise_count(points[:, None] ^ points[None, :]) <= 2
    assert found == {(int(points[a]), int(points[b])) for a, b in zip(*np.nonzero(close)) if a < b}


def test_near_duplicate_groups_and_fingerprints(docs):
    def fingerprint(text):
        words = re.findall(r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    found = [r for r in near_dedup.near_duplicates(docs).collect() if r["doc_id"] is not None]
    prints = {r["doc_id"]: r["fingerprint"] & (2**64 - 1) for r in found}
    assert prints == {r[0]: fingerprint(r[1]) for r in docs.select("doc_id", "text").collect() if r[0] is not None}
    group = {doc: doc for doc in prints}
    for _ in prints:
        for a in prints:
            group[a] = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 2)
    assert {r["doc_id"]: r["component_id"] for r in found} == group
    kept = near_dedup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and {r[0] for r in kept.select("doc_id").collect()} - {None} == set(group.values())


def test_one_document_of_each_group_stays_where_ids_are_missing_or_repeat(spark):
    rng = random.Random(6)
    texts = [" ".join(rng.choices(WORDS, k=40)) for _ in range(6)]
    rows = [(None, t) for t in texts[:3]] + [(1, t) for t in texts[3:]] + [(2, texts[3]), (3, texts[4]), (None, texts[0])]
    kept = near_dedup.drop_near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(rows[:6], key=str)


@pytest.mark.parametrize("bound", [64, 1 << 17])
def test_the_tree_is_fitted_to_a_small_part_of_the_fingerprints(spark, monkeypatch, bound):
    samples, fit_tree = [], near_dedup.fit_tree
    monkeypatch.setattr(near_dedup, "SAMPLE_FINGERPRINTS", bound)
    monkeypatch.setattr(near_dedup, "fit_tree", lambda sample, shards: samples.append(len(sample)) or fit_tree(sample, shards))
    texts = spark.range(4000).select(F.col("id").alias("doc_id"), F.sha2(F.col("id").cast("string"), 256).alias("text"))
    assert near_dedup.near_duplicates(texts).count() == 4000
    assert 0 < samples[0] <= min(bound, 400)


def test_components_of_a_long_chain(spark):
    chain = spark.createDataFrame([(k, k + 1) for k in range(-20, 40)] + [(100, 101)], "node bigint, root bigint")
    assert {r["node"]: r["root"] for r in near_dedup.components(chain).collect()} == {
        **{k: -20 for k in range(-19, 41)},
        101: 100,
    }


def test_shared_passages_leave_the_later_document(spark):
    passage = "\n".join(" ".join(WORDS[k:] + WORDS[:k]) for k in range(3))
    texts = ["own start\n" + passage, "other start\n" + passage + "\nown end", "short\nown end", None, ""]
    docs = spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)], "doc_id bigint, text string, lines int")
    found = {r["doc_id"]: (r["text"], r["removed_lines"]) for r in line_dedup.drop_shared_passages(docs).collect()}
    assert found == {0: (texts[0], []), 1: ("other start\nown end", [1, 2, 3]), 2: (texts[2], []), 3: (None, []), 4: ("", [])}


def test_repeated_and_swapped_passages_leave_every_later_document(spark):
    rng, least_words = random.Random(7), 4
    p, q = "one two\nthree four", "five six\n\nseven eight nine"
    texts = [f"a\n{p}\nb\n{p}\nc\n{q}\nd", f"e\n{q}\nf\n{p}\ng\n{p}\nh\n{q}\ni"]
    for _ in range(150):
        lines = rng.choices(["", "k", "l m", "n o p", "q r", "s", "t u v w"], k=rng.randint(0, 9))
        texts.append("\n".join(line for k, line in enumerate(lines) if line or lines[k - 1 : k] != [""]))

    def blocks(text):
        lines = text.split("\n")
        for a in range(len(lines)):
            for b in range(a + 1, len(lines) + 1):
                if sum(len(line.split()) for line in lines[a:b]) >= least_words:
                    yield tuple(lines[a:b]), range(a, b)

    seen, expected = set(), []
    for text in texts:
        expected.append(sorted({k for block, places in blocks(text) if block in seen for k in places}))
        seen |= {block for block, _ in blocks(text)}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r["doc_id"]: r for r in line_dedup.drop_shared_passages(docs, least_words).collect()}
    assert found[1]["text"] == "e\nf\ng\nh\ni"
    assert [found[k]["removed_lines"] for k in range(len(texts))] == expected


def test_alignment_decides_what_goes(monkeypatch):
    a, b, words = [1, 2, 3, 4, 1, 2], [9, 1, 2, 8], [2] * 6
    first, end = line_dedup.run_borders(np.array(words), 4)
    shared = [k for k, (i, j) in enumerate(zip(first, end)) if a[i:j] == [1, 2]]
    assert line_dedup.shared_lines(a, words, b, shared, 4) == [0, 1, 4, 5]
    monkeypatch.setattr(line_dedup, "patience_matches", lambda a, b: [])
    assert line_dedup.shared_lines(a, words, b, shared, 4) == []


def test_patience_matches_are_common_and_rising():
    rng = random.Random(2)
    for _ in range(300):
        a, b = ([rng.randint(0, 9) for _ in range(rng.randint(0, 12))] for _ in range(2))
        found = line_dedup.patience_matches(a, b)
        assert all(a[i] == b[j] for i, j in found)
        assert all(p[0] < q[0] and p[1] < q[1] for p, q in zip(found, found[1:]))
        assert line_dedup.patience_matches(a, a) == [(k, k) for k in range(len(a))]


def test_segmentations_are_the_best_and_spell_the_text(spark, docs):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    lattice = pieces.PieceLattice(model)

    def every(text):
        if not text:
            return [0.0]
        own = {n: lattice.pieces.get(text[:n]) for n in range(1, len(text) + 1)}
        steps = [(n, found[1]) for n, found in own.items() if found]
        return [s + rest for n, s in steps or [(1, lattice.unknown_score)] for rest in every(text[n:])]

    for stretch in ("the", "mill", "▁a", "inner"):
        expected = sorted(every("▁" + stretch), reverse=True)[:4]
        assert np.allclose([score for score, _ in lattice.best("▁" + stretch, 4)], expected)
    for text in ("the mill turns", "a b", " inner  part"):  # whole texts
        (ids, score, others), = lattice.encode(pieces.pa.array([text]), 3)
        ranked = sorted(every("▁" + text.replace(" ", "▁")), reverse=True)[:3]
        assert np.allclose([score, *(s for s, _ in others)], ranked) and lattice.decode(ids) == text
    word = "abcab" * 20_000  # one word without spaces
    (ids, score, others), = lattice.encode(pieces.pa.array([word]), 3)
    assert lattice.decode(ids) == word and score >= others[0][0] >= others[1][0]
    back = pieces.decode_texts(pieces.segment_texts(docs, model).select("doc_id", "ids"), model)
    assert sorted(r["text"] for r in back.collect()) == sorted(r[0] or "" for r in docs.select("text").collect())


def test_vector_search_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = [rng.normal(size=8).tolist() for _ in range(300)]
    vectors[5], vectors[6], vectors[7], vectors[8] = None, [None] * 8, [float("nan")] * 8, vectors[9]
    rows = [(k, v, k % 50 == 0) for k, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, is_query boolean")
    usable = {k: np.floor(1024 * np.array(v)).astype(int) for k, v, _ in rows if k not in (5, 6, 7)}
    expected = []
    for q in range(0, 300, 50):
        best = sorted((-int(usable[q] @ v), k) for k, v in usable.items() if k != q)[:4]
        expected += [(q, rank, k, -score) for rank, (score, k) in enumerate(best, 1)]
    assert sorted(tuple(r) for r in vector_search.top_k(table, k=4).collect()) == expected
    assert vector_search.top_k(table.where("false")).count() == 0


def test_quality_scores_tell_held_out_noise_from_prose(spark):
    rng = random.Random(5)
    texts = [" ".join(rng.choices(WORDS, k=60)) for _ in range(200)]
    rows = [(k, t if k % 4 else "!! ".join(t.upper().split()), int(k % 4 > 0)) for k, t in enumerate(texts)]
    table = spark.createDataFrame([*rows, (900, None, None), (901, "", None)], "doc_id bigint, text string, quality int")
    model = quality.fit_quality_model(table.select("doc_id", "text"), table.where("doc_id < 150").select("doc_id", "quality"))
    scores = table.select("doc_id", "quality", quality.quality_score(model, F.col("text")).alias("s")).collect()
    assert all(0 <= r["s"] <= 1 for r in scores)
    assert np.mean([(r["s"] >= 0.3) == r["quality"] for r in scores if 150 <= r["doc_id"] < 900]) > 0.95
    nothing = quality.fit_quality_model(table.select("doc_id", "text"), table.where("false").select("doc_id", "quality"))
    assert {r[0] for r in table.select(quality.quality_score(nothing, F.col("text"))).collect()} == {0.5}


def test_token_totals_follow_inserts_revisions_and_deletes(spark, docs, vocabulary, scratch):
    side = "struct<source:string,lang:string,text:string>"
    schema = f"before {side}, after {side}"
    totals, versions = TokenTotals(spark, scratch), {"v1": vocabulary}
    assert totals.read().count() == 0
    first = spark.createDataFrame([(None, ("a", "en", "One two.")), (None, ("a", None, None))], schema)
    second = spark.createDataFrame([(("a", "en", "One two."), ("b", "en", "One")), (("a", None, None), None)], schema)
    assert totals.apply("monday", first, versions) and not totals.apply("monday", second, versions)
    assert sorted(tuple(r) for r in totals.read().na.fill("").collect()) == [("a", "", "v1", 1, 0, 0), ("a", "en", "v1", 1, 8, 3)]
    assert totals.apply("tuesday", second, versions)
    assert [tuple(r) for r in totals.read().collect()] == [("b", "en", "v1", 1, 3, 1)]


def test_empty_tables_give_empty_results(spark, empty, vocabulary, scratch):
    token_store.write_token_store(empty, scratch, vocabulary, end_id=2)
    assert token_store.read_documents(spark, scratch).count() == 0
    assert packing.packed_documents(empty, vocabulary).count() == 0
    assert exact_dedup.drop_exact_duplicates(empty).count() == 0
    assert near_dedup.drop_near_duplicates(empty).count() == 0
    assert line_dedup.drop_shared_passages(empty).count() == 0


def test_checksums_name_the_stored_ids(docs, vocabulary):
    row = packing.token_pieces(docs.where("doc_id = 3"), vocabulary, 2, 4096).select("ids", F.crc32("ids")).first()
    assert row[1] == zlib.crc32(bytes(row[0]))


def test_many_short_stretches_are_segmented_together(monkeypatch):
    """Only characters without a piece and long stretches are searched one by one, with the same outcome."""
    lattice = pieces.PieceLattice(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    plain = ["▁thanenan", "ciónarrrque", "e", "▁", "▁▁▁", "gestkeit", "ab" * 24]  # made-up words
    odd = ["\U00012345", "a\U00012345b", "\U00012345" * 3, "ab" * 40]
    alone = {text: lattice._best_and_loss(text) for text in plain + odd}
    assert lattice._all_best(plain + odd) == alone
    assert lattice._all_best(odd[:3]) == {text: alone[text] for text in odd[:3]} and lattice._all_best([]) == {}
    monkeypatch.setattr(lattice, "_best_and_loss", None)
    assert lattice._all_best(plain) == {text: alone[text] for text in plain}
