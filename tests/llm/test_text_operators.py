"""The text operators against brute-force versions on small documents made up for the tests."""

import hashlib
import math
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest

from thermolake.llm import contamination, line_dedup, near_copies, ngram_scores, pieces, quality, repeated_text, secrets, toxicity, vector_links
from thermolake.llm.groups import components

SCHEMA = "doc_id long, text string, row string, n_removed int"


@pytest.fixture(scope="module")
def docs(spark):
    """Texts with copies, near copies, shared passages, nulls and odd characters; two columns have clashing names."""
    r = random.Random(4)
    words = ["".join(r.choice("abcdeéß") for _ in range(r.randint(1, 7))) for _ in range(400)]
    texts = ["\n".join(" ".join(r.choices(words, k=12)) for _ in range(r.randint(1, 12))) for _ in range(40)]
    passage = " ".join(r.choices(words, k=70))
    near = texts[5].split(" ")
    near[3] = "changed"
    texts += [texts[0], texts[0], " ".join(near), passage, texts[1] + "\n" + passage, passage + " " + texts[2], texts[3] + "\n" + texts[4]]
    texts += [None, "", " ", "\n\n\n", "x", "日本 語" * 90, "same line\n" * 9, "z" * 450]
    rows = [(i, t, "other", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], rows[-1]], SCHEMA).repartition(3)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([], "item_id int, text string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    results = [
        secrets.scan_secrets(empty),
        line_dedup.remove_repeated_lines(empty),
        vector_links.near_vectors(vectors),
        near_copies.near_copies(empty),
        ngram_scores.score_texts(empty),
        toxicity.score_severity(empty, toxicity.fit_severity(empty, labels)),
        quality.score_quality(empty, quality.fit_quality(empty, labels)),
        contamination.contamination_report(empty, items),
        repeated_text.repeated_text(empty),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_secrets():
    # Made-up credentials.
    found = secrets.find_secrets('k = "Zx9$kk21Lq0p"\nx = k\ndb_pwd = x\npassword: hunter2hunter2 token=short AKIA' + "A1" * 8)
    assert [secrets.KINDS[k] for _, k, _ in found] == ["literal", "assign", "access"]
    assert secrets.find_secrets("note: this is plain prose = nothing") == []
    assert secrets.find_secrets("paſſword=abcdefghij") == []


def test_secrets_that_people_make_up():
    # Made-up credentials.
    for line in ('db_pwd = "qwertzuiopasdf"', 'signing_key = "4711081547110815"', "signing_key = 4711081547110815", 'passphrase = "correct horse battery staple"'):
        assert [secrets.KINDS[k] for _, k, _ in secrets.find_secrets(line)] == ["literal"], line
    for line in ('auth_mode = "qwertzuiopasdf"', 'credentials = "see the other page"', "db_pwd = qwertzuiopasdf", 'pwd = "short"'):
        assert secrets.find_secrets(line) == [], line


def test_secret_rows(docs):
    got = secrets.scan_secrets(docs).collect()
    assert len(got) == docs.count()
    assert {r.base_sha256 for r in got if not r.spans} == {hashlib.sha256(b"").hexdigest()}


def test_repeated_lines(docs):
    seen, expected = set(), {}
    for d in sorted(docs.distinct().collect(), key=lambda r: r.doc_id):
        lines = (d.text or "").split("\n")
        filled = [(i, x.strip(" ")) for i, x in enumerate(lines) if x.strip(" ")]
        gone = set()
        for k in range(len(filled) - 2):
            window = tuple(x for _, x in filled[k : k + 3])
            if window in seen:
                gone |= set(range(filled[k][0], filled[k + 2][0] + 1))
            seen.add(window)
        expected[d.doc_id] = None if d.text is None else "\n".join(x for i, x in enumerate(lines) if i not in gone)
    got = line_dedup.remove_repeated_lines(docs).collect()
    assert len(got) == docs.count()
    assert {r["row"].doc_id: r.text for r in got} == expected
    assert any(r.n_removed for r in got)


def test_lines_are_equal_whatever_white_space_is_around_them(spark):
    docs = spark.createDataFrame([(1, "one\ntwo\nthree"), (2, "one\r\n\ttwo\r\n\t\r\nthree \r\nfour\r")], "doc_id long, text string")
    got = {r["row"].doc_id: r.text for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert got == {1: "one\ntwo\nthree", 2: "four\r"}


def test_near_copies(docs):
    texts = {d.doc_id: (d.text or "").lower().split() for d in docs.collect()}
    units = {i: Counter(tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))) if w else Counter() for i, w in texts.items()}
    group = {i: i for i in units}
    for _ in units:
        for a in units:
            for b in units:
                both = sum((units[a] & units[b]).values())
                if both and both >= 0.8 * sum((units[a] | units[b]).values()):
                    group[a] = min(group[a], group[b])
    got = near_copies.near_copies(docs).collect()
    assert len(got) == docs.count()
    assert {r.doc_id: r.class_id for r in got} == group
    kept = near_copies.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values()))


def template_pages(n, changed, shared):
    """Pairs of pages made up for the test, all from one template of 400 words; `changed` stretches differ in each page, `shared` more in each pair."""
    pages = []
    for k in range(2 * n):
        words = [f"w{i}" for i in range(400)]
        for c in range(changed + shared):
            words[c * 20 + 10] = f"x{k}.{c}" if c < changed else f"y{k // 2}.{c}"
        pages.append((k, " ".join(words)))
    return pages


@pytest.mark.parametrize("n", [200, 1000])
def test_near_copies_among_pages_of_one_template(spark, n):
    # Pages of a pair are 0.82 similar, others 0.74; of 1,000 pairs, more than `CHUNK` pages meet in some buckets.
    pages = spark.createDataFrame(template_pages(n, 8, 4), "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_copies.near_copies(pages).collect()}
    assert got == {k: k - k % 2 for k in range(2 * n)}


def test_different_texts_with_one_id_are_kept(spark):
    one, two, three = (" ".join(f"{c}{i}" for i in range(40)) for c in "abc")
    rows = [(1, one), (2, two), (2, one + " end"), (2, two), (3, three), (3, two), (4, None), (4, three), (None, one)]
    kept = near_copies.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, one), (2, two), (3, three), (4, None), (None, one)], key=str)


def test_toxicity_follows_the_share_of_labels(spark):
    # Made-up labels: a tenth is toxic, and nothing in the texts tells which.
    docs = spark.createDataFrame([(i, "plain words", int(i % 10 == 0)) for i in range(600)], "doc_id long, text string, toxic int")
    model = toxicity.fit_severity(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"), max_per_class=60)
    assert abs(toxicity.score_severity(docs.limit(1), model).first().severity - 0.1) < 0.02


def test_near_vectors(spark):
    r = np.random.default_rng(1)
    x = r.normal(size=(150, 16))
    x[50:100] = x[:50] + r.normal(size=(50, 16)) * 0.25
    x[100:110] = x[:10]
    rows = [(i, [float(v) for v in row], i % 2 if i < 140 else None) for i, row in enumerate(x)]
    odd = [(200, None, 0), (201, [0.0] * 16, 0), (202, [float("nan")] * 16, 0), (203, [None] * 16, 0), (204, [], 0)]
    got = {v.vec_id: v for v in vector_links.near_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([i % 2 if i < 140 else -i for i in range(150)])
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label) & ~np.eye(150, dtype=bool)
    assert linked.sum() > 20
    assert [got[i].n_links for i in range(150)] == linked.sum(1).tolist()
    group = np.arange(150)
    for _ in range(150):
        group = np.minimum(group, np.where(linked, group, 1000).min(1))
    assert [got[i].component_id for i in range(150)] == group.tolist()
    assert all(got[i].n_links == 0 and got[i].kept for i in range(200, 205))


def test_components(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(1, 20)] + [(31, 30), (40, 40)], "a long, b long")
    assert {r.id: r.component for r in components(links).collect()} == {k: 1 for k in range(1, 21)} | {30: 30, 31: 30}


def test_word_scores(docs):
    token = re.compile(r"[^\x20\x09-\x0D]+")
    texts = {d.doc_id: [*token.findall((d.text or "").lower()), None] for d in docs.collect()}
    rows = [d.doc_id for d in docs.collect() if zlib.crc32(str(d.doc_id).encode()) % 7 != 2]
    one, two = Counter(), Counter()
    for i in rows:
        one.update(texts[i])
        two.update(zip([None, *texts[i]], texts[i]))
    total, m = sum(one.values()) + len(one) + 1, ngram_scores.PRIOR
    for r in ngram_scores.score_texts(docs).collect():
        words = texts[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(one[w] > 0 for w in words), sum(one.values()))
        assert r.base_score == pytest.approx(sum(math.log10((one[w] + 1) / total) for w in words))
        smooth = sum(math.log10((two[h, w] + m * (one[w] + 1) / total) / (one[h] + m)) for h, w in zip([None, *words], words))
        assert r.score == pytest.approx(smooth, rel=1e-3)


def test_word_scores_do_not_depend_on_the_number_of_shards(docs):
    few, many = ({(r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 6)): r.score for r in ngram_scores.score_texts(docs, shard_tokens=n).collect()} for n in (1 << 22, 40))
    assert few.keys() == many.keys()
    # Each shard quantises the values of its own words.
    assert all(many[k] == pytest.approx(few[k], rel=1e-3) for k in few)


def test_monotone_pointers():
    values = np.sort(np.random.default_rng(2).integers(0, 100_000, 3000))
    assert (ngram_scores.Monotone(values)[np.arange(3000)] == values).all()


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a SentencePiece model")
def test_pieces(docs):
    v = pieces.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoded = pieces.encode_pieces(docs, v)
    assert all(r.exact for r in encoded.collect())
    texts = {r.doc_id: r.text for r in pieces.decode_pieces(encoded, v).collect()}
    assert texts == {d.doc_id: d.text for d in docs.collect()}
    # Long runs cut into small chunks have the same best score as in one chunk.
    score = dict(zip(v.piece.tolist(), v.score.tolist()))
    data = np.frombuffer(("thequickbrownfox日本" * 20).encode(), np.uint8)
    a, b = (pieces.encode_block(v, data, np.array([0, len(data)]), chunk)[0] for chunk in (8, 10_000))
    total = lambda ids: sum(score.get(i, pieces.BYTE_SCORE) for i in ids.tolist())
    assert total(a) == pytest.approx(total(b))
    # And no segmentation is better, wherever a run is cut into stretches and chunks.
    pieces_of = {v.data[v.offsets[i] : v.offsets[i + 1]].tobytes(): x for i, x in score.items() if i >= 0}
    r = random.Random(6)
    for n in (1, 26, 27, 300, 1203):
        run = "".join(r.choices(["the", "ing", "q", "日", "\x07", "http://"], k=n)).encode()[:n]
        best = [0.0] + [-1e30] * n
        for end in range(1, n + 1):
            for start in range(max(0, end - v.longest), end):
                one = pieces_of.get(run[start:end], pieces.BYTE_SCORE if end - start == 1 else -1e30)
                best[end] = max(best[end], best[start] + one)
        for stretch in (30, 100, 5000):
            ids = pieces._long_run(v, np.frombuffer(run, np.uint8), 8, stretch)
            assert total(ids) == pytest.approx(best[n])
            assert b"".join(v.data[v.offsets[i] : v.offsets[i + 1]].tobytes() for i in ids.tolist()) == run


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a SentencePiece model")
def test_pieces_of_a_long_run_need_bounded_memory():
    v = pieces.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    data = np.frombuffer(b"abcdefghijklmnopqrstuvwxyz0123456789" * 5_000, np.uint8)
    tracemalloc.start()
    ids, _ = pieces.encode_block(v, data, np.array([0, len(data)]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 200 << 20
    assert np.array_equal(pieces.decode_block(v, ids, np.array([0, len(ids)]))[0], data)


def test_contamination(docs, spark):
    texts = {d.doc_id: d.text or "" for d in docs.collect()}
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    items = [(1, " ".join(texts[2].split()[3:18])), (2, "x"), (3, texts[43][:80]), (3, texts[43][:80]), (4, None), (5, "")]
    got = contamination.find_benchmark_text(docs, spark.createDataFrame(items, "item_id int, text string"), cut=True, max_item_bytes=60).collect()
    runs = {}
    for i, t in items:
        w = word.findall((t or "").lower())
        for k in range(max(1, len(w) - 9) if w else 0):
            runs.setdefault(tuple(w[k : k + 10]), set()).add(str(i))
    for r in got:
        w, hit, names = word.findall(texts[r["row"].doc_id].lower()), set(), set()
        for run, owners in runs.items():
            for k in range(len(w) - len(run) + 1):
                if tuple(w[k : k + len(run)]) == run:
                    hit |= set(range(k, k + len(run)))
                    names |= owners
        assert (r.n_words, sorted(hit), sorted(names)) == (len(w), r.words or [], r["items"] or [])
        assert word.findall((r.text or "").lower()) == [x for k, x in enumerate(w) if k not in hit]
    assert any(r.words for r in got)


def _without_repeats(docs):
    raw = [(d.doc_id, (d.text or "").encode()) for d in docs.collect()]
    times = Counter(t[k : k + 200] for _, t in raw for k in range(len(t) - 199))
    expected = Counter()
    for i, t in raw:
        gone = np.zeros(len(t), bool)
        for k in range(len(t) - 199):
            if times[t[k : k + 200]] > 1:
                gone[k : k + 200] = True
        spans = int((np.diff(np.append(0, gone.astype(int))) == 1).sum())
        expected[i, len(t), int(gone.sum()), spans, hashlib.sha256(bytes(np.frombuffer(t, np.uint8)[~gone])).hexdigest()] += 1
    return expected


def test_repeated_bytes(docs):
    assert Counter(map(tuple, repeated_text.repeated_text(docs).collect())) == _without_repeats(docs)


def test_repeated_bytes_around_a_very_common_line(spark):
    # Made-up notices: too short to repeat alone, they repeat with some of their surroundings.
    r = random.Random(12)

    def some(n):
        return "".join(r.choices("abcdefghij ", k=n))

    notices, beside = [some(150), some(199), some(230)], [some(60) for _ in range(4)]
    texts = [some(r.randint(0, 300)) + r.choice(["", *beside]) + r.choice(notices) + r.choice(["", *beside]) + some(r.randint(0, 300)) for _ in range(120)]
    docs = spark.createDataFrame(list(enumerate([*texts, texts[0], "ab" * 400, "ab" * 300])), "doc_id long, text string")
    expected = _without_repeats(docs)
    assert len({e[2] for e in expected}) > 5
    assert Counter(map(tuple, repeated_text.repeated_text(docs, max_group=5).collect())) == expected


def test_quality_learns_from_all_parts_of_long_texts(spark):
    # Made-up documents of 20 passages: bad ones repeat a word in their last half.
    r = random.Random(3)
    words = ["".join(r.choices("abcdefgh", k=r.randint(2, 7))) for _ in range(300)]
    rows = [(i, " ".join(r.choices(words, k=320) + ([r.choice(words)] * 320 if i % 2 else r.choices(words, k=320))), 1 - i % 2) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.fit_quality(docs.select("doc_id", "text"), docs.select("doc_id", "quality"), max_passages=4)
    scored = quality.score_quality(docs.select("doc_id", "text"), model).where("held_out").collect()
    assert np.mean([s.predicted == 1 - s.doc_id % 2 for s in scored]) > 0.95


def test_models_on_held_out_texts(spark):
    # Made-up documents: bad ones repeat a word, toxic ones hold a made-up insult.
    r = random.Random(9)
    words = ["".join(r.choices("abcdefgh", k=r.randint(2, 7))) for _ in range(300)]
    rows = []
    for i in range(500):
        bad, toxic = i % 4 == 0, i % 5 == 0
        text = [r.choice(words)] * 60 if bad else r.choices(words, k=90)
        rows.append((i, " ".join(text + ["grumblefink"] * toxic), int(not bad), int(toxic)))
    labelled = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    docs, labels = labelled.select("doc_id", "text"), labelled.select("doc_id", "quality", "toxic")
    scored = quality.score_quality(docs, quality.fit_quality(docs, labels)).collect()
    held = [s for s in scored if s.held_out]
    assert len(held) > 50
    assert np.mean([s.predicted == rows[s.doc_id][2] for s in held]) > 0.95
    severe = toxicity.score_severity(docs, toxicity.fit_severity(docs, labels.where("doc_id < 300"))).collect()
    assert np.mean([s.toxic == bool(rows[s.doc_id][3]) for s in severe if s.doc_id >= 300]) > 0.95
