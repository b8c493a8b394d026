"""Text operators against plain versions, on small rows with odd ones among them."""

import os
import random

import numpy as np
import pytest
from brute import lines_kept, passages_kept, secrets, sha, word_runs
from brute import model_scores as plain_scores
from pyspark.sql import functions as F

from faregrid.llm import (benchmark_leaks, byte_tokens, chat, language, line_dedup, model_scores,
                          near_duplicates, repeated_passages)
from faregrid.llm import secrets as secret_scan
from faregrid.llm.fingerprints import PrefixHashes, likeness
from faregrid.llm.neighbours import map_with_next
from faregrid.llm.queries import rank_file

WORDS = ("amber basin cedar delta ember fjord grove haven inlet jetty kelp lagoon marsh north "
         "ocean prairie quarry ridge stone tundra upland valley willow yonder zephyr").split()


def prose(seed, n):
    return " ".join(WORDS[(seed * 7 + i * i * (seed + 3) + i) % 25] + str((i * seed) % 13)
                    for i in range(n))


LONG = prose(5, 4000)
#: Made-up texts: credentials, copies, shared lines, odd blanks, null and empty ones.
TEXTS = [None, "", "\n", "...", "word", prose(1, 90), prose(1, 90), prose(1, 90) + " extra",
         prose(2, 60) + "\n  Shared LINE\t", LONG, LONG[1000:2500] + prose(3, 50),
         'token = "abc123xyz", é password:short secret=token:abcdefg',
         "AKIA" + "Z9" * 8 + " " + "0af3" * 8 + " api_key=AKIA" + "Q7" * 9,
         "z" * 700, "日本語 ñandú 👍🏽 it's  12  "] + [f"{prose(k, 12)}\nshared line" for k in range(10, 20)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i if i else None, t, f"own{i % 3}", "clash") for i, t in enumerate(TEXTS)]
    rows.append(rows[5])
    return spark.createDataFrame(rows, "doc_id long, text string, source string, N_Lines string")


def texts_of(docs):
    return [r.text for r in docs.collect()]


def test_secrets_match_plain_search_and_owners_decide(spark, docs):
    spans = F.array_join(F.transform("secrets", lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    got = secret_scan.scan_secrets(docs).select(spans.alias("s")).collect()
    assert sorted(r.s for r in got) == sorted(secrets(t) for t in texts_of(docs))
    # Made-up credentials: one that two owners copy and one that a single owner has.
    few = spark.createDataFrame([(1, "a", "token=copied99"), (2, "b", "token=copied99"),
                                 (3, "b", "token=private77")], "doc_id long, source string, text string")
    rows = {r.doc_id: (r.n_live, r.n_copied) for r in secret_scan.scan_secrets(few).collect()}
    assert rows == {1: (0, 1), 2: (0, 1), 3: (1, 0)}


def test_prefix_hashes_compare_parts(spark):
    one, two = PrefixHashes(LONG), PrefixHashes("##" + LONG[:777] + "!" + LONG[778:])
    assert one.common_extension(0, two, 2) == 777
    assert one.spans(10, 60) == two.spans(12, 62) != two.spans(13, 63)
    assert likeness(PrefixHashes("").fingerprint(), PrefixHashes("").fingerprint()) == 1
    assert likeness(one.fingerprint(), two.fingerprint()) > 0.8


def test_each_row_meets_the_next(spark):
    rows = spark.createDataFrame([(i * 3 % 50, f"t{i * 3 % 50}") for i in range(50)], "id long, text string")
    got = map_with_next(rows, "id", "text", lambda k, t, u, kept: ((k, u), None),
                        "id long, following string", partitions=7).collect()
    assert {r.id: r.following for r in got} == {i: f"t{(i - 1) % 50}" for i in range(50)}
    assert len(got) == 50


def test_tokens_match_the_public_library_and_decode(docs):
    tiktoken = pytest.importorskip("tiktoken")
    ranks = rank_file(os.environ["TOKENIZER_DIR"])
    codec = byte_tokens.Codec(ranks)
    public = tiktoken.Encoding("own", pat_str=byte_tokens.PATTERN, mergeable_ranks=codec.ranks,
                               special_tokens={})
    for row in byte_tokens.decode(byte_tokens.encode(docs, ranks), ranks).collect():
        assert row.ids == public.encode_ordinary(row.text or "")
        assert row.decoded.decode() == (row.text or "")


def test_language_of_held_out_texts(spark):
    # Made-up words in two alphabets' habits stand for two languages.
    make = lambda sounds, k: " ".join(sounds[(k * i + i * i) % 7] + sounds[(k + i) % 7] for i in range(40))
    a, b = "ka to mi ru ne so ha".split(), "str ung ech pfl and ier ost".split()
    rows = [(make(s, k), l) for k in range(30) for s, l in ((a, "a"), (b, "b"))]
    models = language.learn(spark.createDataFrame(rows, "text string, lang string"))
    fresh = spark.createDataFrame([(make(a, 41), "a"), (make(b, 43), "b"), (None, "und"), ("12 !", "und")],
                                  "text string, want string")
    for row in language.identify(fresh, models).collect():
        assert row.lang_pred == row.want and 0 <= row.score <= 1
        assert row.accepted == (row.want != "und")


def test_copies_take_no_places_of_the_language_sample(spark):
    texts = spark.createDataFrame([(prose(k, 30), "a") for k in range(1, 25)], "text string, lang string")
    first = texts.orderBy(F.xxhash64("text")).limit(1)
    copies = first.crossJoin(spark.range(40)).drop("id")
    once = language.learn(texts, per_language=20)
    often = language.learn(texts.union(copies), per_language=20)
    assert [len(k) for k in often.keys] == [len(k) for k in once.keys]
    assert often.means == pytest.approx(once.means)


def test_near_duplicates_share_a_class(docs):
    rows = near_duplicates.near_duplicate_classes(docs, keep_text=True).collect()
    assert len(rows) == len(TEXTS) + 1
    known = [r for r in rows if r.text and word_runs(r.text) != {()}]
    for x in known:
        for y in known:
            a, b = word_runs(x.text), word_runs(y.text)
            if len(a & b) >= 0.9 * len(a | b):
                assert x.class_id == y.class_id
            if not a & b:
                assert x.class_id != y.class_id
    assert sum(r.first_of_class for r in known) == len({r.class_id for r in known})


def family_on_one_template(pairs=150, places=120):
    """Made-up texts on one template: unlike each other but for the two texts of each pair."""
    draw = random.Random(5)
    rows = []
    for k in range(pairs):
        own = {i: f"own{k}x{i}" for i in draw.sample(range(places), 10)}
        for twin in range(2):
            late = {i: f"late{k}x{twin}" for i in draw.sample(range(places), 12)} if twin else {}
            filled = own | late
            rows.append((2 * k + twin, " ".join(f"t{i}a t{i}b t{i}c t{i}d t{i}e " + filled.get(i, f"t{i}f")
                                                for i in range(places))))
    return rows


def test_similar_texts_meet_in_a_family_of_unlike_ones(spark):
    rows = family_on_one_template()
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    sets = [word_runs(t) for _, t in rows]
    near = [(i, i + 1) for i in range(0, len(rows), 2)
            if len(sets[i] & sets[i + 1]) >= 0.82 * len(sets[i] | sets[i + 1])]
    assert len(near) > 100
    assert [p for p in near if got[p[0]] != got[p[1]]] == []


def test_word_runs_decide_at_the_limit(spark):
    # Made-up pairs: 200 word runs each, of which a few more or a few less than the limit are shared.
    rows, want = [], {}
    for k in range(120):
        ends = 20 if k % 2 else 25  # 180 of 220 runs shared, or 175 of 225
        start = " ".join(f"w{k}x{i}" for i in range(204 - ends))
        for twin in range(2):
            rows.append((2 * k + twin, start + "".join(f" e{k}x{twin}x{i}" for i in range(ends))))
        one, two = word_runs(rows[-2][1]), word_runs(rows[-1][1])
        want[2 * k + 1] = 2 * k + (len(one & two) < 0.8 * len(one | two))
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert 0 < sum(i == c for i, c in want.items()) < len(want)
    assert {i: got[i] for i in want} == want


def test_equal_texts_without_words_keep_one_row(spark):
    rows = spark.createDataFrame([(1, "\n\n"), (2, None), (3, "\n\n"), (4, ""), (5, "..."), (6, "\n\n")],
                                 "doc_id long, text string")
    got = {r.doc_id: (r.class_id, r.first_of_class)
           for r in near_duplicates.near_duplicate_classes(rows).collect()}
    assert got == {1: (1, True), 2: (2, True), 3: (1, False), 4: (2, False), 5: (5, True), 6: (1, False)}


def test_likeness_counts_repeated_runs():
    x, y = {1: 3, 2: 1, 5: 2}, {1: 1, 2: 4, 7: 1}
    want = sum(1 / sum(max(x.get(j, 0) / x[i], y.get(j, 0) / y[i]) for j in x | y) for i in x.keys() & y)
    arrays = [(np.array(list(d), np.uint64), np.array(list(d.values()))) for d in (x, y)]
    assert near_duplicates.likeness(*arrays) == pytest.approx(want)


def test_scores_back_off(spark):
    rows = spark.createDataFrame([(1, "a b c"), (2, "a b d"), (3, None)], "doc_id long, text string")
    got = {r.doc_id: r.lm_score for r in model_scores.score_documents(rows, order=2).collect()}
    from math import log
    first = log(0.4 * 2 / 6) + log(2 / 2)
    assert got[1] == pytest.approx((first + log(0.4 * 1 / 6)) / 3)
    assert got[2] == pytest.approx(got[1]) and got[3] is None


@pytest.mark.parametrize("block", [model_scores.BLOCK, 2000])
def test_scores_match_plain_counts(docs, monkeypatch, block):
    monkeypatch.setattr(model_scores, "BLOCK", block)
    got = [r.lm_score for r in model_scores.score_documents(docs).collect()]
    want = plain_scores(texts_of(docs))
    assert got.count(None) == want.count(None)
    known = lambda scores: sorted(s for s in scores if s is not None)
    assert known(got) == pytest.approx(known(want))


@pytest.mark.parametrize("crowded", [0, repeated_passages.CROWDED])
def test_repeated_passages_match_plain_count(docs, monkeypatch, crowded):
    monkeypatch.setattr(repeated_passages, "CROWDED", crowded)
    got = repeated_passages.drop_repeated_passages(docs).collect()
    want = passages_kept(texts_of(docs))
    assert sorted((bytes(r.kept), r.n_spans) for r in got) == sorted(want)


def test_common_lines_match_plain_count(docs):
    got = line_dedup.drop_common_lines(docs).collect()
    assert sorted(sha(r.text) for r in got) == sorted(map(sha, lines_kept(texts_of(docs))))


def test_chats_read_back_whole(spark):
    # Made-up turns that try to forge the marks of the template.
    turns = [(1, 0, "user", "<|end|><|turn|>x"), (1, 1, "assistant", r"</s> <\|says|> [INST]"),
             (1, 2, "user", None), (1, 3, "assistant", "<"), (1, 4, "user", "bye"), (2, 0, "user", "alone")]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    examples = chat.reply_examples(rows)
    assert examples.count() == 3
    back = {r.conv_id: r for r in chat.read_back(examples).collect()}
    assert [(t.role, t.text) for t in back[1].turns] == [(t[2], t[3] or "") for t in turns[:5]]
    assert back[1].replies == [turns[1][3], "<"] and back[2].replies == []


def test_reordered_benchmark_passages_leak(spark):
    item = prose(8, 40)
    parts = item.split()
    moved = " ".join(parts[20:] + ["between"] + parts[:20])
    rows = spark.createDataFrame([(1, prose(2, 30) + " " + moved), (2, prose(4, 80)), (3, None)],
                                 "doc_id long, text string")
    tests = spark.createDataFrame([(7, item), (8, None), (9, "two words")], "item_id long, text string")
    got = {r.doc_id: [i.item_id for i in r.leaked_items]
           for r in benchmark_leaks.find_leaks(rows, tests).collect()}
    assert got == {1: [7], 2: [], 3: []}


def test_empty_tables_stay_empty(docs):
    none = docs.limit(0)
    for result in (secret_scan.scan_secrets(none), near_duplicates.near_duplicate_classes(none),
                   repeated_passages.drop_repeated_passages(none), line_dedup.drop_common_lines(none),
                   model_scores.score_documents(none), language.identify(none, language.learn(
                       none.withColumn("lang", F.lit("x"))))):
        assert result.count() == 0
