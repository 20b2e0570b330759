"""Each operator against a plain version on small made-up rows: nulls, empty texts, repeats and copies."""

import gzip
import math
import os
import random
import re
import zlib
from collections import Counter

import pytest

import corpus_pipeline
from campflow.llm import (archives, fingerprints, language_model, line_crf, line_runs, mixing, near_duplicates, packing,
                          quality, web_text)

SCHEMA = "doc_id long, text string, source string, number int, equal int"


@pytest.fixture(scope="module")
def rows():
    chance = random.Random(3)
    made_up = ["".join(chance.choice("abcdefgh") for _ in range(3)) for _ in range(300)]
    texts = [" ".join(chance.choices(made_up, k=chance.randint(20, 120))) for _ in range(40)]
    texts += [texts[0], texts[1] + " end", "A " + texts[2], None, "", " \n ", "one", "two words", "\n".join(texts[3:6]), texts[4]]
    return [(i, t, None if i % 7 == 0 else f"s{i % 3}", i, 1) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def words(text):
    return (text or "").encode().lower().split()


def test_quality_chain_learns_line_labels():
    good, bad = ["some words here.\nand more words."] * 20, ["x%% y## z$$\nq&& r** s##"] * 20
    model = line_crf.fit(good + bad, [1] * 20 + [0] * 20)
    scores = line_crf.text_scores(model, *line_crf.line_features([good[0], bad[0], "", None]))
    assert scores[0] > 0.9 and scores[1] < 0.1 and scores[2] == scores[3] and 0 <= scores[2] <= 1


def test_marginals_and_best_path_match_enumeration():
    import numpy as np
    from itertools import product

    x, _, starts = line_crf.line_features(["a b\nC%% d\n\ne", "f"])
    model = line_crf.LineModel(np.linspace(-1, 1, x.shape[1]), np.array([[0.7, -0.2], [0.1, 0.4]]))
    paths = {p: sum(model.weights @ x[i] * s for i, s in enumerate(p)) + sum(model.pairs[a, b] for a, b in zip(p, p[1:]))
             for p in product((0, 1), repeat=4)}
    total = sum(map(math.exp, paths.values()))
    good, _ = line_crf.marginals(model, x, starts)
    for i in range(4):
        assert good[i] == pytest.approx(sum(math.exp(v) for p, v in paths.items() if p[i]) / total)
    assert tuple(line_crf.best_path(model, x, starts)[:4]) == max(paths, key=paths.get)


def test_rule_counts():
    assert quality.rule_counts(None) == quality.rule_counts(" \n") == (0, 0, 0, 0, 0)
    text = "a b c d e f g h\nx #\na b c d e f g h\nx #"
    assert quality.rule_counts(text) == (20, 20, 2, 2, 20)


def test_next_document_and_fingerprints(docs, rows):
    found = {r.doc_id: r for r in fingerprints.fingerprint_documents(docs, fingerprints.build_lexicon(docs)).collect()}
    assert len(found) == len(rows)
    import hashlib
    texts = [t or "" for _, t, *_ in rows]
    for i, text in enumerate(texts):
        third = len(text) // 3
        edited = text[:len(text) - third] + texts[i - 1][:third]
        assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= found[i].near_next <= 1 and found[i].n_chars == len(text)
    assert found[0].fingerprint == found[40].fingerprint
    assert sum(r.near_edited > r.near_next for r in found.values()) > 40


def test_line_runs_match_brute_force(spark):
    texts = {1: "a b\nc d\ne f\nx", 2: "q\na b\n\nc d\ne f\ny", 3: "a b\nc d", 4: None, 5: "", 6: "c d\ne f\nc d\ne f", 7: "a b\nx"}
    df = spark.createDataFrame([(k, v, 0) for k, v in texts.items()], "doc_id long, text string, text_key int")
    found = {r.doc_id: r.text for r in line_runs.delete_repeated_lines(df, 4).collect()}
    assert found == {1: texts[1], 2: "q\n\ny", 3: "", 4: None, 5: "", 6: "", 7: texts[7]}


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_similar_components_match_brute_force(docs, rows, width, percent):
    sets = {}
    for i, text, *_ in rows:
        w = words(text)
        sets[i] = set(zip(*(w[k:] for k in range(width)))) if len(w) >= width else {tuple(w)} if w else set()
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] & sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    found = near_duplicates.similar_components(docs, width, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), component[i]) for i in sets}


def test_base_score_counts_all_learned_words(docs, rows):
    held_out = {i for i, *_ in rows if zlib.crc32(str(i).encode()) % 7 == 2}
    tokens = {i: [*words(t), None] for i, t, *_ in rows}
    counts = Counter(w for i, t in tokens.items() if i not in held_out for w in t)
    n, v = counts.total(), len(counts)
    found = {r.doc_id: r for r in language_model.score_texts(docs).collect()}
    for i, t in tokens.items():
        r = found[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (i in held_out, len(t), sum(w in counts for w in t), n)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in t))
        assert r.score < 0


def test_mixture_weights_are_learned_from_all_texts(docs, rows):
    texts = [[*words(t), None] for i, t, *_ in rows]
    learned = [t for (i, *_), t in zip(rows, texts) if zlib.crc32(str(i).encode()) % 7 != 2]
    single, pairs = Counter(w for t in learned for w in t), Counter(p for t in learned for p in zip([None, *t], t))
    n, v = single.total(), len(single)

    def predictions(text, own=Counter(), own_pairs=Counter()):
        for before, word in zip([None, *text], text):
            seen = single[before] - own[before]
            pair = (pairs[before, word] - own_pairs[before, word]) / seen if seen else 0
            yield min(int(math.log2(seen + 1)), language_model.BUCKETS - 1), pair, (single[word] - own[word]) / n

    cells = Counter((bucket, *(-round(-8 * math.log10(max(share, 1e-12))) for share in shares))
                    for t in learned for bucket, *shares in predictions(t, Counter(t), Counter(zip([None, *t], t))))
    weights = language_model.learn_weights([(*cell, times) for cell, times in cells.items()], v)
    found = {r.doc_id: r.score for r in language_model.score_texts(docs).collect()}
    for (i, *_), text in zip(rows, texts):
        assert found[i] == pytest.approx(sum(math.log10(weights[bucket] @ [*shares, 1 / (v + 1)]) for bucket, *shares in predictions(text)))


def test_mix_meets_targets(docs, rows):
    found = mixing.mix_sources(docs).collect()
    assert len(found) == len(rows) and all(r.taken <= 2 * r.size for r in found)
    source = {i: s for i, _, s, *_ in rows}
    for name in set(source.values()):
        own = [r for r in found if source[r.doc_id] == name]
        assert sum(r.size for r in own) == own[0].source_size and own[0].target <= 2 * own[0].source_size
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(r.size for r in own)
    assert sum({source[r.doc_id]: r.target for r in found}.values()) == pytest.approx(1.5 * sum(r.size for r in found))


def test_packing_holds_every_token_once(docs, rows):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    found = packing.pack_documents(docs, folder, 100).collect()
    sequences = {}
    for r in found:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 100
    for i, text, *_ in rows:
        ids = [*packing.token_ids(text or "", folder).tolist(), 0]
        assert sum(r.length for r in found if r.doc_id == i) == len(ids)
        assert all(r.length == 100 for r in found if r.doc_id == i and r.piece)
    assert len(sequences) <= 1.1 * sum(r.length for r in found) / 100 + 1


def test_packing_keeps_large_ids_beside_a_missing_one(spark):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    docs = spark.createDataFrame([(None, "a b c"), ((1 << 60) + 1, "d e")], "doc_id long, text string").coalesce(1)
    assert {r.doc_id for r in packing.pack_documents(docs, folder).collect()} == {None, (1 << 60) + 1}


def test_a_million_blanks_can_be_packed(spark):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    docs = spark.createDataFrame([(1, "a" + " " * 1_200_000 + "b")], "doc_id long, text string")
    found = packing.pack_documents(docs, folder).collect()
    assert sum(r.length for r in found) == len(packing.encode_text("a" + " " * 1_200_000 + "b", folder)) + 1


def test_page_text_leaves_out_the_template(spark):
    page = ("<html><head><title>t</title></head><body><nav><a>Home</a></nav><div class='sidebar'>Side</div><div><h1>Title {0}</h1>"
            "<p>Body &amp; {0}  text<p>More <b>{0}</b></div><p>Same on all pages</p><form>Search</form></body>")
    made_up = [(i, f"http://h/{i}", page.format("word" * (i + 1))) for i in range(4)] + [(9, None, None), (10, "http://h/", "")]
    found = {r.page_id: r.text for r in web_text.extract_main_text(
        spark.createDataFrame(made_up, "page_id long, url string, html string")).collect()}
    assert found[1] == "Title wordword\nBody & wordword text\nMore wordword" and found[9] == found[10] == ""


def test_near_copies_of_an_article_are_not_template(spark):
    # Made up for the test: one article with two dates, alone on a host and among other articles.
    article = "<p>{}</p>" * 3
    same = article.format("A first paragraph that stays. " * 3, "A second one. " * 5, "And a third one. " * 4)
    page = "<body><div><p>Welcome to this site</p><h2>{}</h2>{}</div></body>"
    copies = [page.format(f"{i} May", same) for i in range(6)]
    others = [page.format(f"Title {c}", article.format(c * 50, c * 60, c * 70)) for c in "abcd"]
    long = [page.format(f"Title {c}", article.format(c * 90_000, c * 80_000, c * 70_000)) for c in "ab"]
    made_up = [(f"http://{host}/{i}", html) for host, pages in (("few", copies[:2]), ("copies", copies), ("mixed", copies + others), ("long", long))
               for i, html in enumerate(pages)]
    found = {r.page_id: r.text for r in web_text.extract_main_text(
        spark.createDataFrame([(url, url, html) for url, html in made_up], "page_id string, url string, html string")).collect()}
    assert len(found) == len(made_up)
    for url, html in made_up:
        kept = [line for line in re.sub("<[^>]*>", "\n", html).split("\n") if line.strip()]
        assert all(line.strip() in found[url] for line in kept[1:])
        assert ("Welcome" in found[url]) == (url.split("/")[2] in ("few", "copies"))


@pytest.mark.parametrize("tag", ["article", "main"])
def test_template_inside_an_article_element_is_left_out(spark, tag):
    # Made up for the test: a notice and links on all pages, and a paragraph that two of five articles share.
    page = "<body><{0}><p>Terms apply</p><ul><li>Top</li><li>News</li></ul><h1>Title {1}</h1><p>{2}</p><p>{3}</p></{0}></body>"
    made_up = [(i, f"http://h/{i}", page.format(tag, i, f"text {i} " * 20, "Shared words" if i < 2 else f"end {i}")) for i in range(5)]
    found = {r.page_id: r.text for r in web_text.extract_main_text(
        spark.createDataFrame(made_up, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Title {i}\n{(f'text {i} ' * 20).strip()}\n" + ("Shared words" if i < 2 else f"end {i}") for i in range(5)}


def test_documents_without_an_id_pass_all_steps(spark):
    # Made up for the test: two documents without an id, a copy of one of them, and a copy of a document with an id.
    texts = [" ".join(f"{c}{n}" for n in range(40)) for c in "abcd"]
    made_up = [(1, texts[0]), (2, texts[1]), (None, texts[2]), (None, texts[3]), (None, texts[3] + " end"), (None, texts[0] + " end")]
    docs = spark.createDataFrame([(i, t, "s", len(t)) for i, t in made_up], "doc_id long, text string, source string, n_chars long")
    kept = corpus_pipeline.keep_one_of_similar(spark, docs, "")
    assert sorted((r.doc_id or 0, r.text[:2]) for r in kept.collect()) == [(0, "c0"), (0, "d0"), (1, "a0"), (2, "b0")]
    mixed = corpus_pipeline.mix_to_weights(spark, kept, "").collect()
    assert {r.text[:2] for r in mixed} == {"a0", "b0", "c0", "d0"} and len(mixed) == 6
    lines = spark.createDataFrame([(i, "\n".join([f"own {n}", *texts]), "s", 1) for n, i in enumerate((1, None, None))], docs.schema)
    assert sorted((r.doc_id or 0, r.text.count("\n")) for r in corpus_pipeline.delete_repeated_passages(spark, lines, "").collect()) == [
        (0, 0), (0, 0), (1, 4)]


def test_archives_round_trip(spark, scratch):
    made_up = [(1, "http://a/", "x"), (2, None, "x"), (3, "http://b/", "é\r\n\r\nWARC/1.1\n"), (4, "u", None), (5, "u", "")]
    pages = spark.createDataFrame(made_up, "page_id long, url string, html string").coalesce(1)
    found = {r.page_id: r for r in archives.archive_pages(pages).collect()}
    assert {i: r.refers_to for i, r in found.items()} == {1: 2, 2: None, 3: None, 4: 5, 5: None}
    assert {i: (r.payload_bytes, r.payload_digest) for i, r in found.items()} == {
        i: (len((h or "").encode()), archives.sha1_base32((h or "").encode())) for i, _, h in made_up}
    archives.write_archives(archives.plan_records(pages, 1), f"{scratch}/whole")
    index = archives.normalise_archives(spark, f"{scratch}/whole", f"{scratch}/members").orderBy("start").collect()
    import glob
    data = open(glob.glob(f"{scratch}/members/part=archives/archive=*/part-*")[0], "rb").read()
    assert len(index) == 5 and len(data) == index[-1].start + index[-1].length
    assert all(gzip.decompress(data[r.start:r.start + r.length]).startswith(b"WARC/1.1") for r in index)


def test_empty_tables(spark):
    docs, pages = spark.createDataFrame([], SCHEMA), spark.createDataFrame([], "page_id long, url string, html string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    model = quality.fit_line_model(docs, labels)
    for found in (quality.score_quality(docs, model), quality.apply_quality_rules(docs, model),
                  fingerprints.fingerprint_documents(docs, fingerprints.build_lexicon(docs)), line_runs.delete_repeated_lines(docs),
                  near_duplicates.similar_components(docs), language_model.score_texts(docs), mixing.mix_sources(docs),
                  web_text.extract_main_text(pages), archives.archive_pages(pages)):
        assert found.count() == 0
