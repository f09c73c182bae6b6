"""Operators on single texts against libraries, brute force and held-out accuracy; the texts are made up."""

import random
import re

import numpy as np
import sentencepiece
from pyspark.sql import functions as F

from railpulse.llm import decontamination, jobs, masked_lm, personal_data, pieces, quality, token_rollup, url_filter
from railpulse.llm.language_id import Vocabulary, identified, log_probabilities, words

ODD = [None, "", " ", "  a", "a  b ", "▁a", "a\tb\n", "\x00é日😀", "<s>a</s>", "x" * 3000, " " * 300, "the" * 700, "ab" * 1000]


def test_pieces_equal_the_library(documents, piece_model):
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choice("aabbtheinor ▁é日0\n") for _ in range(rng.randrange(60))) for _ in range(2000)]
    library = sentencepiece.SentencePieceProcessor(model_file=piece_model)
    docs = pieces.decode(pieces.encode(documents(enumerate(texts)), piece_model), piece_model)
    for r in docs.select("doc_id", "ids", "decoded").collect():
        want = library.encode(texts[r.doc_id] or "", add_eos=True)
        assert (r.ids, r.decoded) == (want, library.decode(want))


def test_passages_with_edits_are_found_and_others_not(spark, documents):
    rng = random.Random(2)
    text = lambda n: " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randrange(2, 9))) for _ in range(n))
    items = {i: text(30) for i in range(20)}
    edited = list(items[3])
    for k in rng.sample(range(len(edited)), len(edited) // 15):
        edited[k] = "z"
    broken = "".join("z" if k % 5 == 0 else c for k, c in enumerate(items[4]))
    docs = {0: f"{text(50)} {items[1]} {text(5)}", 1: "é" * 7 + "".join(edited), 2: text(300), 3: broken,
            4: items[5].upper().replace(" ", "\n"), 5: None, 6: "", 7: items[6][: len(items[6]) // 2]}
    benchmark = spark.createDataFrame([*items.items(), (50, None), (51, ""), (52, "short")], "item_id bigint, text string")
    got = decontamination.contaminated_passages(documents(docs.items()), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(0, 1), (1, 3), (4, 5), (7, 6)}
    exact = next(r for r in got if r.doc_id == 0)
    assert (docs[0][exact.begin : exact.end], exact.edits) == (items[1], 0)
    assert {r.doc_id for r in decontamination.without_contaminated(documents(docs.items()), benchmark).collect()} == {2, 3, 5, 6}
    assert decontamination.contaminated_passages(documents(docs.items()), benchmark.where("false")).count() == 0


def test_parts_of_items_and_short_items_are_found(spark, documents):
    rng = random.Random(6)
    text = lambda n: " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randrange(2, 9))) for _ in range(n))
    long, short = text(60), ["klmnopqrst", "uvwxyzklmnzyxwvutsrqpo"]
    part = long[50:250]
    edited = "".join("Z" if k % 20 == 10 else c for k, c in enumerate(part))
    docs = {0: f"{text(9)}#{part}#{text(9)}", 1: f"#{edited}#", 2: f"{long[100:179]}", 3: long[100:150], 4: "é klmnoXqrst é",
            5: "uvwxXzklmnzyxXvutsrqpo", 6: "kXmnoXqrst", 7: f"{part} {text(9)} {long}"}
    benchmark = spark.createDataFrame(list(enumerate([long, *short])), "item_id bigint, text string")
    got = decontamination.contaminated_passages(documents(docs.items()), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [(0, 0), (1, 0), (2, 0), (4, 1), (5, 2), (7, 0), (7, 0)]
    for r in got:
        assert r.edits <= (r.end - r.begin + r.edits) / 10
    assert all(r.end - r.begin >= 180 for r in got if r.doc_id in (0, 1))


def test_repeated_characters_neither_crash_nor_stall(spark, documents):
    benchmark = spark.createDataFrame([(1, "Fill in: " + "_" * 90 + " and sign."), (2, "-" * 120)], "item_id bigint, text string")
    docs = {1: "-" * 100_000, 2: "-" * 115 + " then text", 3: "text, then " + "_" * 1000, 4: "_" * 30 + " or " + "-" * 30,
            5: "So: fill in: " + "_" * 90 + " and sign. Thanks", 6: "a-b " * 3000}
    got = {(r.doc_id, r.item_id) for r in decontamination.contaminated_passages(documents(docs.items()), benchmark).collect()}
    assert got == {(1, 2), (2, 2), (3, 1), (5, 1)}


def test_personal_data_equals_brute_force(documents):
    texts = ["mail a.b@c-d.org, x@y z@1.2.3", "1.2.3.4.5.6.7.8 256.1.1.1 001.002.003.255 9.9.9", "4111 1111 1111 1111 and 4111111111111112",
             "+1 (017) 555-7713. +12 +33 1 23 45 67 89 (", "é😀 a@b.c 10.0.0.1", None, "", "1" * 20_000, "a@b" + ".c" * 3000]
    base = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def valid(kind, hit):
        digits = [int(c) for c in hit if c.isdigit()]
        luhn = sum(d * 2 - 9 * (d > 4) if k % 2 else d for k, d in enumerate(digits[::-1])) % 10 == 0
        return {"email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in hit.split(".")),
                "card": 13 <= len(digits) <= 19 and luhn, "phone": 9 <= len(digits) <= 15}[kind]

    for r in personal_data.personal_data(documents(enumerate(texts))).collect():
        want = [(k, m.start(), m.end()) for k, p in base.items() for m in re.finditer(p, texts[r.doc_id] or "") if valid(k, m[0])]
        assert [tuple(s) for s in r.exact] == want
        assert set(want) <= {tuple(s) for s in r.spans}


def test_values_beyond_the_exact_rules_are_added(documents):
    # Made-up people and numbers; «» mark what is to be found besides exact matches.
    texts = ["write to «jo.doe [at] example [dot] org» today", "mail «kim(at)example.com», please", "server «10[.]0[.]0[.]7» is down",
             "cards «4111 1111 1111 1111» 1234567812345678", "call «+49 30 1234567» 192.168.0.30", "phone: «030 1234567» (office)",
             "call «212-555-0123» now", "In 2019 we sold 1234567 parts, 12.5 % more than in 2018.", "order 1234 5678 9012 3456", "1/2/2020, 3-4-5, 10:30",
             "look at the dot com boom", "version 1.22.333.4444", "a@b.org 10.0.0.1 +49 30 1234567", "é😀 tel. «(030) 123 4567»"] * 5
    plain = [t.replace("«", "").replace("»", "") for t in texts]
    for r in personal_data.personal_data(documents(enumerate(plain))).collect():
        marked = texts[r.doc_id]
        want = [marked[marked.index("«") + 1 : marked.index("»")]] if "«" in marked else []
        assert [plain[r.doc_id][s.begin : s.end] for s in r.spans if s not in r.exact] == want, marked


def test_many_matches_in_one_text_take_linear_time(documents):
    text = "12, 34; " * 40_000 + "a@b.org"
    (r,) = personal_data.personal_data(documents([(1, text)])).collect()
    assert [tuple(s) for s in r.exact] == [("email", len(text) - 7, len(text))]


def test_longest_rule_decides(spark):
    urls = {"http://A.Example.net/en/1?x=/de/": "example.net/en/", "https://example.net/fr/": "net/", "http://x.net": None,
            "http://notexample.com/de/": None, "https://m.example.com/de/#a": "example.com/de/", "no url": None, None: None}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    rules = spark.createDataFrame(jobs.SITE_RULES, "host string, path string, verdict string")
    got = {r.page_id: r for r in url_filter.judged(pages, rules).collect()}
    verdict = {h + p: v for h, p, v in jobs.SITE_RULES}
    assert [got[k].rule for k in range(len(urls))] == list(urls.values())
    assert all(r.verdict == verdict.get(r.rule, "allow") for r in got.values())
    assert (got[0].host, got[0].path, got[6].host, got[6].path) == ("a.example.net", "/en/1", "", "")


def test_hosts_with_thousands_of_labels_take_seconds(spark):
    pages = spark.createDataFrame([(1, "http://" + "a." * 20_000 + "example.net/en/"), (1, "http://net/"), (1, "http://net/")], "page_id bigint, url string")
    rules = spark.createDataFrame(jobs.SITE_RULES, "host string, path string, verdict string")
    assert sorted(r.rule for r in url_filter.judged(pages, rules).collect()) == ["example.net/en/", "net/", "net/"]
    assert [r.verdict for r in url_filter.judged(pages, rules.where("false")).collect()] == ["allow"] * 3
    assert url_filter.judged(pages.where("false"), rules).count() == 0


def test_word_scores_sum_over_all_segmentations(piece_model):
    with open(piece_model, "rb") as file:
        vocabulary = Vocabulary(file.read())
    table = np.random.default_rng(1).random((vocabulary.size, 2)) * 0.1
    texts = [b"the", b"internationally", b"straightforward", "представитель".encode(), b"x"]
    data = np.frombuffer(b" ".join(texts), np.uint8)
    flat, starts, ends, which, _ = words(data, np.array([0, len(data)]))
    got = log_probabilities(vocabulary, table, flat, starts, ends)[which]
    for k, (a, b) in enumerate(zip(starts[which], ends[which])):
        pieces_at = [(int(at), width, int(piece)) for width, ats, ids in vocabulary.pieces(flat[a:b], np.array([0]), np.array([b - a]))
                     for at, piece in zip(ats, ids)]
        assert len(texts[k]) < 12 or max(width for _, width, _ in pieces_at) > 4

        def total(place):
            return np.ones(2) if place == b - a else sum(table[p] * total(at + w) for at, w, p in pieces_at if at == place)
        if b - a <= 17:
            assert np.allclose(got[k], np.log(total(0)))


def test_totals_follow_inserts_revisions_and_deletes(documents, scratch, spark):
    ranks = jobs.tokenizer_file("byte_bpe_50k.tiktoken")
    count = lambda rows: token_rollup.counted(documents(rows), ranks)
    total = lambda: [tuple(r)[3:] for r in token_rollup.totals(spark, scratch).collect()]
    token_rollup.commit(scratch, "one", token_rollup.changes(after=count([(1, "the cat"), (2, None), (3, "a")])))
    for _ in range(2):  # the second commit of a batch changes nothing
        token_rollup.commit(scratch, "two", token_rollup.changes(before=count([(3, "a")]), after=count([(3, "the cat sat")])))
    assert total() == [(3, 18, 5)]
    token_rollup.commit(scratch, "three", token_rollup.changes(before=count([(1, "the cat"), (2, None), (3, "the cat sat")])))
    assert total() == []


def test_models_tell_held_out_documents_apart(spark, small_dir):
    docs = jobs.read(spark, small_dir, "documents")
    lang = jobs.languages(spark, small_dir).join(docs.select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert sum(r.lang_pred == r.lang for r in lang) >= 0.95 * len(lang)
    labels = jobs.read(spark, small_dir, "labels")
    scored = jobs.quality_scores(spark, small_dir).join(labels, "doc_id").where("held_out").collect()
    assert sum(r.predicted == r.quality for r in scored) >= 0.9 * len(scored)


def test_odd_texts_get_defined_results(documents, piece_model):
    docs = documents([(None if k == 3 else k, t) for k, t in enumerate(ODD)])
    found = {r.doc_id: r.lang_pred for r in identified(docs, docs, piece_model).collect()}
    assert (found[0], found[1], found[2], found[4]) == ("und", "und", "und", "en")
    assert {r.lang_pred for r in identified(docs, docs.where("false"), piece_model).collect()} == {"und"}
    scores = {r.doc_id: r for r in masked_lm.pseudo_likelihood(docs).collect()}
    assert len(scores) == len(ODD) and scores[0].log_likelihood == 0 and scores[0].mean_log_likelihood is None
    assert masked_lm.pseudo_likelihood(docs.where("false")).count() == 0
    no_labels = docs.select("doc_id", F.lit(1).alias("quality"))
    assert {round(r.score, 6) for r in quality.scored(docs, no_labels).collect()} == {0.3}


def test_natural_text_is_likelier_than_shuffled(documents):
    text = "the river runs past the old mill and the children play on the bank until the sun goes down "
    letters = list(text * 3)
    random.Random(4).shuffle(letters)
    rows = masked_lm.pseudo_likelihood(documents([(k, text * 3) for k in range(20)] + [(99, "".join(letters))])).collect()
    score = {r.doc_id: r.mean_log_likelihood for r in rows}
    assert score[0] > score[99] + 1
