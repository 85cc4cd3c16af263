"""Operators on small invented texts, against plain Python versions."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from churnlake.llm import blocks, byte_pairs, katz, packing
from churnlake.llm.fingerprints import fingerprint, likeness
from churnlake.llm.host_rules import beta_prior, judge_documents
from churnlake.llm.jaccard_join import jaccard_components, keep_one_of_each
from churnlake.llm.katz import score_texts
from churnlake.llm.line_dedup import drop_shared_lines
from churnlake.llm.sharding import shard_by_bytes
from churnlake.session import session_conf

WORD = re.compile(r"[^\x20\x09-\x0D]+")
BASE = " ".join(f"word{i}" for i in range(200))
SHARED = "This line stands in many documents."


def edited(*places: int) -> str:
    """The base text with single words changed."""
    words = BASE.split()
    for p in places:
        words[p] = f"other{p}"
    return " ".join(words)


TEXTS = [
    (1, BASE, "a"), (2, BASE.upper(), "a"), (3, edited(50), "a"), (4, edited(50, 90), "b"), (5, edited(*range(0, 200, 9)), "b"),
    (6, None, "b"), (7, "", None), (8, " \n\t\n ", None), (9, "two words", "b"), (10, "two words", "b"), (11, "it's é naïve 日本 <|endoftext|>", "c"),
    (12, f"{SHARED}\nown line of twelve is long\n  {SHARED.upper()}  ", "c"), (13, f"x\n{SHARED}", "c"), (14, SHARED, "c"),
    (15, "again and again " * 3000, "c"), (16, "a" * 30_000, "c"), (16, "a" * 30_000, "c"), (None, "no id", "c"), (None, SHARED, "c"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(TEXTS, "doc_id bigint, text string, source string").withColumn("n_words", F.lit("clash")).repartition(3)


@pytest.fixture(scope="module")
def no_docs(docs):
    return docs.where("false")


def test_quality_measures_and_clashing_columns(docs, no_docs):
    judged = judge_documents(docs)
    assert judged.columns == [*docs.columns, "verdict"]
    for r in judged.collect():
        words = WORD.findall(r.text or "")
        triples = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        often, covered = Counter(triples), set()
        for i, t in enumerate(triples):
            covered |= {i, i + 1, i + 2} if often[t] > 1 else set()
        assert (r.verdict.n_words, r.verdict.word_chars, r.verdict.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert r.verdict.base_failed == (len(words) < 50 or 2 * len(covered) > len(words))
    assert judge_documents(no_docs).count() == 0


def test_prior_shrinks_small_hosts():
    a, b = beta_prior(1000, 20, 100, 12.0)
    assert a / (a + b) == pytest.approx(0.1, abs=0.01)
    assert (1 + a) / (1 + a + b) < 0.5


def test_packing_covers_every_id_once(docs, no_docs):
    pieces, sequences, count = {}, {}, Counter()
    for r in packing.pack_documents(docs, packing.tokenizer_path()).collect():
        pieces.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append(r)
    tokenizer = Tokenizer.from_file(packing.tokenizer_path())
    tokenizer.encode_special_tokens = True
    for key, text, _ in TEXTS:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        count[key] += len(ids)
        for r in pieces[key]:
            if r.doc_tokens == len(ids) and key is not None:
                assert r.ids == ids[r.start : r.start + r.length].tobytes()
    assert {k: sum(r.length for r in v) for k, v in pieces.items()} == count
    for rows in sequences.values():
        ends = 0
        for r in sorted(rows, key=lambda r: r.offset):
            assert r.offset == ends
            ends += r.length
        assert ends <= 1024
    assert packing.pack_documents(no_docs, packing.tokenizer_path()).count() == 0


def test_differencing_balances_and_adds_windows():
    sizes = np.random.default_rng(1).integers(1, 1000, 400)
    window, k = packing.deal(sizes, 1024)
    sums = np.bincount(window, weights=sizes)
    assert sums.max() <= 1024 and k == len(sums) and sums.sum() / k / 1024 > 0.9
    assert packing.deal(np.array([600] * 5), 1024)[1] == 5


def test_shards_are_contiguous_and_even(docs, no_docs):
    rows = shard_by_bytes(docs, shards=4).collect()
    assert len(rows) == len(TEXTS)
    assert Counter(r.text_crc32 for r in rows) == Counter(zlib.crc32((t or "").encode()) for _, t, _ in TEXTS)
    last = -1
    for shard in sorted({r.shard for r in rows}):
        mine = sorted((r for r in rows if r.shard == shard), key=lambda r: r.slot)
        assert [r.slot for r in mine] == list(range(len(mine)))
        for r in mine:
            assert (r.doc_id or 0) >= last
            last = r.doc_id or 0
    assert shard_by_bytes(no_docs, shards=4).count() == 0


def test_byte_pairs_match_library_and_decode(spark, docs):
    encode, decode = byte_pairs.byte_pair_codec(spark, byte_pairs.rank_path())
    with open(byte_pairs.rank_path(), "rb") as f:
        ranks = byte_pairs.Vocabulary(f.read()).ranks
    library = tiktoken.Encoding("test", pat_str=packing.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for r in docs.select("text", encode("text").alias("ids")).select("text", "ids", decode("ids").alias("back")).collect():
        assert np.frombuffer(r.ids, "<u4").tolist() == library.encode_ordinary(r.text or "")
        assert r.back.decode() == (r.text or "")


def test_linked_documents_match_brute_force(docs, no_docs):
    rows = {r.doc_id: r for r in jaccard_components(docs.where("doc_id is not null")).collect()}
    sets = {}
    for key, text, _ in TEXTS:
        words = WORD.findall((text or "").lower())
        sets[key] = {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()
    group = {k: k for k in sets if k is not None}
    for _ in group:
        for a in group:
            for b in group:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    assert {k: (r.n_shingles, r.component_id) for k, r in rows.items()} == {k: (len(sets[k]), g) for k, g in group.items()}
    assert {r.doc_id for r in keep_one_of_each(docs.where("doc_id < 11")).collect()} == {1, 5, 6, 7, 8, 9}
    assert jaccard_components(no_docs).count() == 0


def test_near_copies_go_by_row_not_by_id(spark):
    rows = [(2, BASE), (2, BASE), (None, BASE), (None, "no id"), (3, edited(50)), (3, "other text"), (1, edited(90))]
    kept = keep_one_of_each(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)).collect()
    assert {tuple(r) for r in kept} == {(None, "no id"), (3, "other text"), (1, edited(90))} and len(kept) == 3


def test_large_group_of_near_copies(spark):
    """A third of all documents are copies of one text, each changed elsewhere."""
    rows = [(i, edited(i) if i < 60 else " ".join(f"own{i}x{k}" for k in range(60))) for i in range(180)]
    found = jaccard_components(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert all(r.component_id == (0 if r.doc_id < 60 else r.doc_id) for r in found)


def test_links_around_the_threshold_equal_brute_force(spark):
    """Many versions of one text, most pairs of which lie close to the threshold."""
    rnd = random.Random(5)
    rows = [(i, edited(*(rnd.randrange(0, 200, 10) for _ in range(rnd.choice([6, 7, 8]))))) for i in range(150)]
    sets = [{tuple(w[k : k + 5]) for k in range(196)} for w in (t.split() for _, t in rows)]
    group = list(range(150))
    for a in range(150):
        for b in range(a):
            if group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    assert 2 < len(set(group)) < 148
    found = jaccard_components(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(group))


def test_shared_lines_stay_once(docs, no_docs):
    cleaned = {(r.doc_id, r.text): r.lines for r in drop_shared_lines(docs).collect()}
    assert cleaned[14, SHARED].text == SHARED and cleaned[None, SHARED].n_dropped == 1
    assert cleaned[12, TEXTS[11][1]].text == "own line of twelve is long"
    assert cleaned[13, f"x\n{SHARED}"].text == "x"
    assert cleaned[8, " \n\t\n "].text == " \n\t\n " and cleaned[6, None].n_lines == 1
    assert drop_shared_lines(no_docs).count() == 0


def test_model_is_normalised_and_beats_word_counts(spark):
    texts = [(i, " ".join(("the cat sat on a mat", "a dog ran to the cat")[i % 2].split()[k % 6] for k in range(12))) for i in range(40)]
    probes = [(100 + i, t) for i, t in enumerate(["the cat sat", "new words only", "", None])]
    docs = spark.createDataFrame(texts + probes, "doc_id bigint, text string")
    rows = {r.doc_id: r for r in score_texts(docs, F.col("doc_id") < 100).collect()}
    assert rows[100].n_known == 4 and rows[101].n_known == 1 and rows[102].n_tokens == rows[103].n_tokens == 1
    assert rows[100].train_tokens == 40 * 13 and rows[0].score > rows[0].base_score
    words = ["the", "cat", "sat", "on", "a", "mat", "dog", "ran", "to", "unseen"]
    one = spark.createDataFrame(texts + [(200 + i, w) for i, w in enumerate([*words, ""])], "doc_id bigint, text string")
    # Every way to begin a text sums to one: score of "w" less that of ending after w is not
    # observable alone, so sum over begin-and-end pairs stays at or below one.
    total = sum(10**r.score for r in score_texts(one, F.col("doc_id") < 100).collect() if r.doc_id >= 200)
    assert 0 < total <= 1 + 1e-9


def katz_by_hand(train: list[str], text: str, order: int) -> float:
    """log10 probability of ``text`` by the definition, with a count r of up to
    five discounted to r * r / (r + 1)."""
    pads = ["<end>"] * (order - 1)
    lists = [[*pads, *t.split(), "<end>"] for t in train]
    counts = {k: Counter(tuple(t[i - k + 1 : i + 1]) for t in lists for i in range(order - 1, len(t))) for k in range(1, order + 1)}
    alone = sum(counts[1].values()) + len(counts[1]) + 1

    def p(gram):
        if len(gram) == 1:
            return (counts[1][gram] + 1) / alone
        after = {g: n for g, n in counts[len(gram)].items() if g[:-1] == gram[:-1]}
        kept = {g: n * n / (n + 1) if n <= 5 else n for g, n in after.items()}
        total = sum(after.values()) + (sum(kept.values()) >= sum(after.values()))
        if gram in after:
            return kept[gram] / total
        return p(gram[1:]) * ((1 - sum(kept.values()) / total) / (1 - sum(p(g[1:]) for g in after)) if after else 1)

    tokens = [*pads, *text.split(), "<end>"]
    return sum(np.log10(p(tuple(tokens[i - order + 1 : i + 1]))) for i in range(order - 1, len(tokens)))


def test_model_learns_every_word(spark, monkeypatch):
    """Room for few common words changes no score."""
    monkeypatch.setattr(katz, "COMMON_WORDS", 3)
    train = ["the cat sat on the mat", "the cat ran", "a dog sat on a log", "rare words follow rare words"]
    probes = ["rare words follow the cat", "a cat sat", "unseen rare words", ""]
    docs = spark.createDataFrame(list(enumerate(train + probes)), "doc_id bigint, text string")
    monkeypatch.setattr(katz, "discounts", lambda often: np.array([1, *[r / (r + 1) for r in range(1, 6)], 1]))
    for order, options in ((2, {"order": 2}), (3, {})):
        scores = {r.doc_id: r.score for r in score_texts(docs, F.col("doc_id") < len(train), **options).collect()}
        assert scores == pytest.approx({i: katz_by_hand(train, t, order) for i, t in enumerate(train + probes)})


def test_repeated_ngrams_of_a_text_travel_once(spark):
    docs = spark.createDataFrame([(1, "a b " * 1000), (2, "a b"), (3, None)], "row bigint, text string").coalesce(1)
    for backoff in (False, True):
        rows = katz.text_grams(docs, 2, backoff).collect()
        assert sorted((r.row, r.n) for r in rows) == [(1, 1), (1, 1), (1, 999), (1, 1000), (2, 1), (2, 1), (2, 1), (3, 1)]


def test_fingerprints_follow_what_texts_share(spark):
    long = " ".join(f"{w}{i * 7919 % 1000}" for i, w in enumerate(BASE.split() * 3))
    rows = [(long, long), (long, "shifted start " + long), (long, long[: len(long) // 2] + "z" * (len(long) // 2)), (long, BASE[::-1]), (None, "")]
    pairs = spark.createDataFrame(rows, "a string, b string")
    near = [r[0] for r in pairs.select(likeness(fingerprint("a"), fingerprint("b"))).collect()]
    assert near[0] == near[4] == 1 and near[1] > 0.85 and 0.2 < near[2] < 0.85 and near[3] < 0.1


def test_tables_of_ngrams_go_once_they_are_used(spark, tmp_path):
    with session_conf(spark, "spark.churnlake.workspace", str(tmp_path)):
        docs = spark.createDataFrame([(i, f"a b c{i % 5} d") for i in range(50)], "doc_id bigint, text string")
        assert score_texts(docs, F.col("doc_id") < 40).count() == 50
    names = [p.name for p in tmp_path.glob("churnlake/scratch/*")]
    assert any(n.startswith("scores") for n in names)
    assert not any(n.startswith(("grams-2", "grams-3", "contexts", "model", "tried")) for n in names)


def test_slices_deal_every_ngram_once_in_few_rows(spark):
    text = " ".join(f"w{i * i % 997}" for i in range(5000))
    docs = spark.createDataFrame([(1, text), (2, "a b a b"), (3, None)], "row bigint, text string").coalesce(1)
    whole = Counter((r.row, r.n, r.gram3) for r in katz.text_grams(docs, 3, False).collect())
    parts, slots = Counter(), 4
    for part in range(katz.SLICES):
        rows = katz.text_grams(docs, 3, True, part, slots).toArrow()
        assert rows.num_rows <= slots
        parts.update(zip(*(blocks.entries(rows, c).tolist() for c in ("row", "n", "gram3"))))
    assert parts == whole
