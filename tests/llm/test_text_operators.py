"""Text operators against brute-force versions and exact round trips, on small made-up tables.

All texts, addresses, numbers and labels below are invented for the tests.
"""

import math
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from riskspark.llm import bm25, decontaminate, pieces, pii, ppm, sharding, shinglejoin, toxicity, urlfilter, warc

WORDS = [a + b for a in "ba ke li mo nu pra stri".split() for b in "ton ver sil gar dop men".split()]
SCHEMA = "doc_id long, text string, n long, key string, shard string"  # the last three clash with inner names


@pytest.fixture(scope="module")
def text_spark(spark, tmp_path_factory):
    """The shared session with a checkpoint folder of its own."""
    spark.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    return spark


def frame(spark, texts, start=0):
    return spark.createDataFrame([(i, t, 1, "k", "s") for i, t in enumerate(texts, start)], SCHEMA)


def prose(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def odd_texts():
    return [None, "", " \n\t ", "one", "One", "two words", prose(1, 40), prose(1, 40), "x" * 5000, prose(2, 3000), "É漢字 \U0001F600"]


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def test_near_duplicate_components_match_brute_force(text_spark):
    rng, texts = random.Random(4), odd_texts()
    shared = prose(99, 60)
    for family in range(12):  # copies with a few changed words, some around the threshold, and a passage many share
        base = prose(100 + family, 60).split()
        for changes in (0, 0, 1, 1, 2, 2, 3):
            own = list(base)
            for _ in range(changes):
                own[rng.randrange(60)] = rng.choice(WORDS)
            texts.append(" ".join(own) + (" " + shared if family % 3 == 0 else ""))
    sets = [shingles(t) for t in texts]
    name = list(range(len(texts)))
    for _ in texts:  # spreads the smallest number along the links
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    name[i] = name[j] = min(name[i], name[j])
        if all(name[i] == name[name[i]] for i in range(len(name))):
            break
    found = shinglejoin.near_duplicates(frame(text_spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), name[i]) for i, s in enumerate(sets)}
    kept = shinglejoin.drop_near_duplicates(frame(text_spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(name)) and kept.columns == frame(text_spark, []).columns


def test_near_duplicates_of_an_empty_table(text_spark):
    assert shinglejoin.near_duplicates(frame(text_spark, [])).count() == 0


def test_shards_are_balanced_and_keep_equal_texts_together(text_spark):
    texts = [prose(i % 400, 5 + i % 50) for i in range(1200)] + odd_texts() + [None] * 600
    rows = sharding.assign_shards(frame(text_spark, texts), shards=7).collect()
    by_shard, by_text = {}, {}
    for r in rows:
        by_shard.setdefault(r.shard, []).append(r)
        by_text.setdefault(texts[r.doc_id] or "", set()).add(r.shard)
        assert r.size == len((texts[r.doc_id] or "").encode()) + 16
    loads = [sum(r.size for r in s) for s in by_shard.values()]
    assert len(rows) == len(texts) and max(loads) - min(loads) < 0.02 * max(loads)
    assert all(sorted(r.slot for r in s) == list(range(len(s))) for s in by_shard.values())
    assert all(len(s) == 1 for s in by_text.values())
    assert sharding.schedule([5, 4, 3, 3], 2) == [0, 1, 1, 0]


def test_personal_data_spans_and_redaction(text_spark):
    texts = ["write to é.ann.b@mail.example.com now", "card 4539 1488 0343 6467, not 4539 1488 0343 6468", "at 10.0.0.255 or 10.0.0.256",
             "call +1 (555) 010-9999", "IBAN GB82 WEST 1234 5698 7654 32.", None, "", "1234567", "890123456"]
    found = {r.doc_id: [(s.kind, texts[r.doc_id][s.start:s.end]) for s in r.spans] for r in pii.detect(frame(text_spark, texts)).collect()}
    assert found == {0: [("email", ".ann.b@mail.example.com")], 1: [("card", "4539 1488 0343 6467")], 2: [("ip", "10.0.0.255")],
                     3: [("phone", "+1 (555) 010-9999")], 4: [("iban", "GB82 WEST 1234 5698 7654 32")], 5: [], 6: [], 7: [], 8: []}
    clean = {r.doc_id: r.text for r in pii.redact(frame(text_spark, texts)).collect()}
    assert clean[0] == "write to é<email> now" and clean[5] is None and clean[7] == "1234567"


def test_account_numbers_end_before_what_follows(text_spark):
    german, british = "DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32"  # published examples, not real accounts
    texts = [f"{german} BIC: X", "DE89370400440532013000 12 May", f"{british} {german} EUR", f"REF AB12 {german}", "DE88 3704 0044 0532 0130 00 BIC"]
    assert [r.text for r in pii.redact(frame(text_spark, texts)).orderBy("doc_id").collect()] == [
        "<iban> BIC: X", "<iban> 12 May", "<iban> <iban> EUR", "REF AB12 <iban>", texts[4]]


def test_pieces_round_trip_and_best_score(text_spark):
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    vocabulary = pieces.load_vocabulary(path)
    model = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as f:
        model.ParseFromString(f.read())
    model.trainer_spec.model_type = 1  # the library's own search for the best total score
    library = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
    texts = odd_texts()
    encoded = pieces.encode(frame(text_spark, texts), vocabulary)
    assert {r.doc_id: r.text for r in pieces.decode(encoded, vocabulary).collect()} == {i: t or "" for i, t in enumerate(texts)}
    total = lambda ids: sum(library.get_score(i) for i in ids)
    for r in encoded.collect():
        # the library adds scores in single precision, so it can end slightly below the best total
        best = total(library.encode(r.text or ""))
        assert best <= total(r.pieces) <= best + 0.001 * abs(best)


def test_benchmark_passages_with_edits_are_found(text_spark):
    items = [prose(500 + i, 30) for i in range(20)]
    benchmark = text_spark.createDataFrame([*enumerate(items), (90, None), (91, "")], "item_id long, text string")
    edited = [t[:40] + "q" + t[41:90] + t[92:] for t in items]
    texts = [f"{prose(i, 50)} {t.upper() if i % 2 else t}, {prose(i + 50, 20)}" for i, t in enumerate(edited)] + odd_texts()
    found = {(r.doc_id, r.item_id) for r in decontaminate.find_passages(frame(text_spark, texts), benchmark).collect()}
    assert found == {(i, i) for i in range(20)}
    kept = decontaminate.drop_contaminated(frame(text_spark, texts), benchmark).collect()
    assert sorted(r.doc_id for r in kept) == list(range(20, len(texts)))
    assert decontaminate.fewest_edits(b"kitten", b"a sitting cat") == 2


@pytest.mark.parametrize("edit", ["replaced", "deleted", "inserted"])
@pytest.mark.parametrize("size", [10, 11, 17, 60, 200, 300, 1000, 3000])
def test_benchmark_items_of_any_length_are_found_at_the_edit_limit(size, edit):
    items = [prose(700 + i, size // 4 + 2)[:size - 1] + "e" for i in range(60 if size < 1000 else 20)]
    edited = [list(t) for t in items]
    for i, text in enumerate(edited):
        for at in sorted(random.Random(i).sample(range(size), size // 10), reverse=True):
            text[at:at + 1] = {"replaced": ["q"], "deleted": [], "inserted": ["q", text[at]]}[edit]
    found = decontaminate.Searcher(list(enumerate(items)), 0.1).search(pa.array([f"some {''.join(t)} more" for t in edited]))
    assert all(i in [m.item for m in own] for i, own in enumerate(found))


def test_short_and_very_long_benchmark_items():
    long = " ".join(f"{random.Random(5).getrandbits(40) * i % (1 << 40):x}" for i in range(1, 100_000))
    searcher = decontaminate.Searcher([(1, "yes"), (2, long), (3, "no way"), (4, "..."), (5, "")], 0.1)
    assert searcher.steps.nbytes < 10 << 20
    texts = ["oh yes", "yesterday eyes", "Yes!", "a no way b", "a " + long + " b", "", None, "noway"]
    assert [sorted(m.item for m in own) for own in searcher.search(pa.array(texts))] == [[1], [], [1], [3], [2], [], [], []]


def test_archives_read_back_and_look_up(text_spark, tmp_path):
    same = "é" * 60
    pages = [(3, "http://A.example.com/x?q=1", same), (1, "http://b.example.org/", same), (2, None, None), (4, "no scheme", "short"),
             (5, "http://c.example.org/\n", "short"), (6, "http://A.example.com/x?q=1", "other")]
    table = text_spark.createDataFrame(pages, "page_id long, url string, html string")
    directory = warc.write_archives(table, str(tmp_path / "web"))
    back = {r.page_id: r for r in warc.read_records(warc.captures(directory)).collect()}
    assert len(back) == 6 and (back[3].record_type, back[3].refers_to, back[3].payload_bytes) == ("revisit", 1, 120)
    assert all(bytes(back[p].payload).decode() == (html or "") for p, _, html in pages if p != 3)
    held = warc.lookup(text_spark, str(tmp_path / "web"), ["http://a.example.com/x?q=1"]).collect()
    assert sorted(r.page_id for r in held) == [3, 6]
    assert warc.write_archives(table.limit(0), str(tmp_path / "none")).count() == 0


def test_url_rules_and_segmented_hosts(text_spark):
    words = text_spark.createDataFrame([("cheap", 50), ("flights", 40), ("che", 1), ("news", 60)], "word string, n long")
    rules = [urlfilter.Rule("block", "example.com", "/ads/"), urlfilter.Rule("allow", "www.example.com", "/ads/ok"), urlfilter.Rule("allow", "org", "/")]
    urls = ["http://m.Example.com/ads/1", "https://www.example.com/ads/ok?x", "http://news.org/a", "http://badexample.com/ads/1", None, "plain", "http://news.org"]
    pages = text_spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: r for r in urlfilter.judge(pages, rules, words).collect()}
    assert [found[i].rule for i in range(7)] == ["example.com/ads/", "www.example.com/ads/ok", "org/", None, None, None, None]
    assert [found[i].verdict for i in range(3)] == ["block", "allow", "allow"] and (found[4].host, found[4].path) == ("", "")
    labels = text_spark.createDataFrame([("cheapflights",), ("x-1",)], "label string")
    assert sorted(map(tuple, urlfilter.segment(labels, words).collect())) == [("cheapflights", "cheap"), ("cheapflights", "flights"), ("x-1", "x-1")]


def test_host_words_between_hyphens_and_digits_count(text_spark):
    words = text_spark.createDataFrame([("cheap", 50), ("bets", 40), ("news", 60)], "word string, n long")
    labels = text_spark.createDataFrame([("cheap-bets24",), ("newsbets-x",)], "label string")
    assert sorted(map(tuple, urlfilter.segment(labels, words).collect())) == [
        ("cheap-bets24", "24"), ("cheap-bets24", "bets"), ("cheap-bets24", "cheap"), ("newsbets-x", "bets"), ("newsbets-x", "news"), ("newsbets-x", "x")]
    rules = [urlfilter.Rule("block", "net", "/"), urlfilter.Rule("allow", "org", "/")]
    urls = ["http://cheap-pills.net/", "http://free-bets.net/", "http://news.org/", "http://daily-news.org/", "http://cheap-bets.info/"]
    pages = text_spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    assert {r.page_id: r.verdict for r in urlfilter.judge(pages, rules, words).collect()}[4] == "block"


def test_toxicity_separates_held_out_rows(text_spark):
    texts = [prose(i, 30) + (" vilespeak" if i % 4 == 0 else "") for i in range(800)]
    labels = text_spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(5000, None)], "doc_id long, toxic int")
    model = toxicity.train(frame(text_spark, texts), labels)
    scored = toxicity.score(frame(text_spark, texts + odd_texts()), model).collect()
    assert len(scored) == 811 and all((r.toxicity >= 0.7) == (r.doc_id % 4 == 0) for r in scored if 400 <= r.doc_id < 800)
    assert toxicity.score(frame(text_spark, ["a"]), toxicity.train(frame(text_spark, []), labels.limit(0))).first().toxicity == 0.5


def test_language_model_prefers_text_like_its_corpus(text_spark):
    texts = [prose(i, 50) for i in range(200)] + ["zq xj kw vb qq zx " * 8] + odd_texts()
    rows = {r.doc_id: r for r in ppm.score(frame(text_spark, texts), "doc_id >= 190").collect()}
    assert len(rows) == len(texts) and rows[0].train_tokens == 190 * 51 and rows[195].n_known == rows[195].n_tokens == 51
    assert rows[195].score / 51 > rows[200].score / 49 + 0.5
    assert rows[201].n_tokens == 1 and all(r.score <= 0 for r in rows.values())
    assert ppm.score(frame(text_spark, []), "false").count() == 0


def test_language_model_knows_the_order_of_words(text_spark):
    texts = ["red fox blue owl " * 5] * 40 + ["red fox blue owl", "fox red owl blue"]
    rows = {r.doc_id: r.score for r in ppm.score(frame(text_spark, texts), "doc_id >= 40").collect()}
    assert rows[40] > rows[41] + 2


def test_language_model_keeps_rare_spellings_of_a_large_corpus(text_spark):
    texts = [prose(i, 1000) for i in range(400)] + ["7302948615", "7302948615", "5170386294"]
    rows = {r.doc_id: r.score for r in ppm.score(frame(text_spark, texts), "doc_id > 400").collect()}
    assert rows[401] > rows[402] + 8


def test_search_equals_a_full_scan(text_spark):
    texts = [prose(i, 5 + i % 60) for i in range(400)] + odd_texts()
    words = [re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for t in texts]
    mean, want = sum(map(len, words)) / len(words), {}
    held = {w: sum(w in own for own in map(set, words)) for own in words for w in own}
    for q in range(0, len(texts), 50):
        scores = []
        for d, own in enumerate(words):
            score = sum(math.log(1 + (len(words) - held[w] + 0.5) / (held[w] + 0.5)) * 2.2 * own.count(w)
                        / (own.count(w) + 1.2 * (0.25 + 0.75 * len(own) / mean)) for w in set(words[q]) & set(own))
            scores += [(-round(score, 7), d)] if score else []
        want[q] = [d for _, d in sorted(scores)[:10]]
    docs = frame(text_spark, texts)
    found = {}
    for r in bm25.top_k(docs, docs.where("doc_id % 50 = 0")).orderBy("query", "rank").collect():
        found.setdefault(r.query, []).append(r.doc)
    assert found == {q: d for q, d in want.items() if d}


def test_search_does_not_copy_the_queries_to_every_shard(text_spark, monkeypatch):
    docs = frame(text_spark, [prose(i, 5 + i % 60) for i in range(200)])
    whole = bm25.top_k(docs, docs.where("doc_id % 50 = 0"))
    monkeypatch.setattr(bm25, "SHARD_BYTES", 4096)
    dealt = bm25.top_k(docs, docs.where("doc_id % 50 = 0"))
    assert "Generate" not in dealt._jdf.queryExecution().toString()
    assert sorted(dealt.collect()) == sorted(whole.collect())


def test_a_shard_leaves_out_documents_that_cannot_be_among_the_best():
    texts = pa.array([prose(i, 5 + i % 60) for i in range(300)])
    _, terms, _, _ = bm25._terms(texts)
    known = np.unique(terms)
    shard = bm25.Shard(texts, known, np.linspace(1, 3, len(known)), 30.0)
    asked = np.unique(bm25._terms(texts[7:8])[1])
    _, docs, scores = shard.search(np.zeros(len(asked), np.int64), asked, np.zeros(1), 300)
    best = np.argsort(-scores)
    for least, k, want in ((0.0, 10, 10), (scores[best[3]], 10, 4)):
        _, found, _ = shard.search(np.zeros(len(asked), np.int64), asked, np.array([least]), k)
        assert sorted(found) == sorted(docs[best[:want]])


def test_search_keeps_the_best_from_shard_to_shard_and_answers_with_missing_keys(text_spark, monkeypatch):
    monkeypatch.setattr(bm25, "SHARD_BYTES", 256)
    monkeypatch.setattr(bm25, "GROUPS", 2)
    docs = frame(text_spark, [prose(i % 90, 20) for i in range(300)]).selectExpr("IF(doc_id = 90, NULL, doc_id) AS doc_id", "text")
    found = bm25.top_k(docs, docs.where("doc_id = 0"), k=4).orderBy("rank").collect()
    assert [r.doc for r in found] == [None, 0, 180, 270] and len({r.score for r in found}) == 1


def test_counts_of_a_block_are_added_up_while_it_is_read():
    ids, counts = ppm.add_up([np.array([5, -1, 5]), np.array([], np.int64), np.array([7, -1])], [np.array([1, 2, 3]), np.array([], np.int64), np.array([0, 4])])
    assert ids.tolist() == [-1, 5, 7] and counts.tolist() == [6, 4, 0]
    assert len(ppm.add_up([np.array([], np.int64)], [np.array([], np.int64)])[0]) == 0
