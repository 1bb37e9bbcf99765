"""Corpus operators against brute force, on small made-up rows with odd ones among them."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import defaultdict
from urllib.parse import urljoin

import numpy as np
import pytest
from tokenizers import Tokenizer

from runlens.llm import bpe, mixing, neighbours, pages, quality, simhash, substrings, suffixes, urls

DOCS = "doc_id long, text string, source string, lang string, n_chars long"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    words = ["al", "be", "ça", "du", "el", "fo", "gé", "hi", "x%"]
    shared = " ".join(rng.choices(words, k=70))
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 160))) for _ in range(40)]
    texts += [f"{t}\n{shared[5 * i:]}" for i, t in enumerate(texts[:12])] + texts[3:6] + [texts[7] + " end"]
    texts += [None, "", " \t\n", "one", "a b", "same " * 300, "line of words\n" * 30, "q" * 400]
    return [(i, t, f"s{i % 2}" if i % 7 else None, "en", None) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3)


def test_text_statistics(docs, rows):
    got = {r["doc_id"]: r for r in quality.judge(docs).collect()}
    for i, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        places = defaultdict(list)
        for at in range(len(words) - 2):
            places[tuple(words[at:at + 3])].append(at)
        covered = {at + k for found in places.values() if len(found) > 1 for at in found for k in range(3)}
        assert (got[i]["n_words"], got[i]["word_chars"], got[i]["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(covered))
        assert got[i]["base_failed"] == (len(words) < 50 or 2 * len(covered) > len(words))


def test_frequent_lines_leave_the_first_document_whole(spark):
    body = " ".join(f"w{i}" for i in range(60))
    found = spark.createDataFrame([(i, f"{body}\nown {i}", "s", "en", None) for i in range(5)], DOCS)
    verdicts = {r["doc_id"]: r["kept"] for r in quality.judge(found, max_docs=3).collect()}
    assert verdicts == {0: True, 1: False, 2: False, 3: False, 4: False}
    assert quality.clean(found, max_docs=3).columns == found.columns


def test_a_line_in_a_tenth_of_a_host_is_frequent_at_every_size(spark):
    sizes = {"small": 50, "middle": 500, "large": 8000}
    # Every tenth document is little more than the line "menu ...", every hundredth also holds a line of its own group.
    menu = " ".join(f"menu{i}" for i in range(60))
    own = " ".join(f"word{i}" for i in range(60))
    table = [(1000000 * k + i, f"{menu}\nno {i}" if i % 10 == 0 else f"{own} {i}\nrare" if i % 100 == 1 else f"{own} {i}",
              host, "en", None) for k, (host, n) in enumerate(sizes.items()) for i in range(n)]
    found = spark.createDataFrame(table + table[10:11], DOCS)
    left = defaultdict(list)
    for r in quality.judge(found).where("not kept").collect():
        assert r["n_removed_chars"] == len(menu)
        left[r["doc_id"] // 1000000].append(r["doc_id"] % 1000000)
    assert {k: sorted(set(ids)) for k, ids in left.items()} == {
        k: list(range(10, n, 10)) for k, n in enumerate(sizes.values())}
    cleaned = quality.clean(found)
    assert cleaned.where("text like '%menu%'").count() == 3 and cleaned.where("text like '%rare'").count() == 1 + 5 + 80


def test_simhash_groups(docs, rows):
    got = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    prints = np.array([simhash.fingerprint(t) for _, t, *_ in rows], np.int64)
    near = np.bitwise_count((prints[:, None] ^ prints[None]).view(np.uint64)) <= 3
    label = np.arange(len(rows))
    for _ in rows:
        label = np.array([label[n].min() for n in near])
    assert [got[i]["component_id"] for i in range(len(rows))] == label.tolist()
    assert int(got[3]["fingerprint"], 16) == int(prints[3]) % 2**64


def test_word_runs(docs, rows):
    got = {r["doc_id"]: r for r in substrings.remove_repeats(docs).collect()}
    seen = set()
    for i, text, *_ in rows:
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for at in range(len(words) - 19):
            run = tuple(words[at:at + 20])
            if run in seen:
                gone[at:at + 20] = [True] * 20
            seen.add(run)
        assert (got[i]["n_words"], got[i]["n_removed"]) == (len(words), sum(gone))
        assert got[i]["text"].encode() == b" ".join(w for w, g in zip(words, gone) if not g)


def test_byte_strings(docs, rows):
    got = {r["doc_id"]: r for r in suffixes.remove_repeats(docs).collect()}
    first = {}
    for i, text, *_ in rows:
        raw = (text or "").encode()
        gone = [False] * len(raw)
        for at in range(len(raw) - 49):
            if first.setdefault(raw[at:at + 50], i) < i:
                gone[at:at + 50] = [True] * 50
        assert (got[i]["n_bytes"], got[i]["n_removed"]) == (len(raw), sum(gone))
        assert bytes(got[i]["kept"]) == bytes(b for b, g in zip(raw, gone) if not g)


def test_suffixes_of_one_large_group_are_sorted_in_few_passes():
    text = np.random.default_rng(3).integers(97, 99, 5000).astype(np.uint8)
    text[2000:3000] = text[:1000]
    read = []

    class Counted(suffixes.Suffixes):
        def words(self, places, at):
            read.append(len(places))
            return super().words(places, at)

    places = np.arange(len(text) - 49)
    order, new = Counted(text, 50).sort(places, np.zeros(len(places), np.int64))
    windows = [text[i:i + 50].tobytes() for i in places[order]]
    assert windows == sorted(windows)
    assert new.tolist() == [True, *(a != b for a, b in zip(windows, windows[1:]))] and not new.all()
    assert sum(read) <= 7 * len(places)


def test_tokens_equal_the_library_and_decode_back(docs, rows):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoded = bpe.encode(docs)
    ids = {r["doc_id"]: r["ids"] for r in encoded.collect()}
    texts = {r["doc_id"]: r["text"] for r in bpe.decode(encoded).collect()}
    counts = {r["doc_id"]: r["n_tokens"] for r in bpe.count_tokens(docs).collect()}
    digests = {r["doc_id"]: r["ids_sha256"] for r in bpe.round_trip(docs).collect()}
    for i, text, *_ in rows:
        assert ids[i] == library.encode(text or "", add_special_tokens=False).ids
        assert texts[i] == (text or "") and counts[i] == len(ids[i])
        assert digests[i] == hashlib.sha256(np.array(ids[i], "<u4").tobytes()).hexdigest()


def test_rates_reach_the_targets(spark):
    kinds = {"plain": "calm words here", "loud": "SHOUT *** !!!"}
    found = spark.createDataFrame([(i, f"{kinds['loud' if i % 4 == 0 else 'plain']} n{i}", "s", "en", None)
                                   for i in range(200)], DOCS)
    labels = spark.createDataFrame([(i, "loud" if i % 4 == 0 else "plain") for i in range(0, 200, 3)], "doc_id long, domain string")
    rates = {r["doc_id"]: r["rate"] for r in mixing.mix(found, labels, {"plain": 0.9, "loud": 0.1})[0].collect()}
    assert min(r for i, r in rates.items() if i % 4) > 1 > max(r for i, r in rates.items() if i % 4 == 0) >= 0


@pytest.mark.parametrize("wanted", [(0.7, 0.2, 0.1), (0.2, 0.2, 0.6), (0.96, 0.03, 0.01), (0.0, 0.5, 0.5)])
def test_rates_are_the_least_squares_optimum(spark, wanted):
    rng = np.random.default_rng(4)
    chances = rng.dirichlet([2, 1, 0.5], 60) * 0.9 + 0.1 / 3  # no document is surely of one domain
    tokens = rng.integers(0, 300, 60)
    table = spark.createDataFrame([(int(n), c.tolist()) for n, c in zip(tokens, chances)], "n_tokens long, chances array<double>")
    names = ["a", "b", "c"]
    pull = mixing.fit_rates(table, names, dict(zip(names, wanted)))
    rates = np.array([r[0] for r in table.select(mixing.rate(table["chances"], pull)).collect()])
    parts = chances * (tokens / tokens.sum())[:, None]
    scale = np.where(np.array(wanted) > 0, wanted, parts.sum(0))
    # Brute force: very many plain steps from another start.
    a, b, r = (parts / scale).T, np.array(wanted) / scale, np.zeros(60)
    length = 1 / np.linalg.norm(a, 2) ** 2
    for _ in range(100_000):
        r = np.maximum(0, r - length * a.T @ (a @ r - b))
    assert rates.min() >= 0 and np.sum((a @ rates - b) ** 2) <= 1.02 * np.sum((a @ r - b) ** 2) + 3e-6


def test_resampling_keeps_all_columns(spark, docs):
    odd = docs.withColumn("col", docs["lang"]).withColumn("a.b", docs["doc_id"]).withColumn("row", docs["text"])
    labels = spark.createDataFrame([(i, "ab"[i % 2]) for i in range(40)], "doc_id long, domain string")
    found = mixing.resample(odd, labels, {"a": 0.5, "b": 0.5})
    assert found.columns == odd.columns and found.where("`a.b` = doc_id and row <=> text").count() == found.count() > 20


def test_nearest_vectors_equal_brute_force(spark):
    vectors = np.random.default_rng(3).standard_normal((300, 16))
    table = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16)]
    found = spark.createDataFrame(table, "vec_id long, embedding array<double>")
    got = defaultdict(list)
    for r in neighbours.nearest(found, found.where("vec_id % 20 = 0"), 5).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append(r["vec_id"])
    hits = sum(len({*got[q]} & {*[i for i in np.argsort(-vectors @ vectors[q]) if i != q][:5]}) for q in range(0, 300, 20))
    assert set(got) == set(range(0, 300, 20)) and hits >= 0.95 * 75


def test_repeated_queries_and_vectors(spark):
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (0, [2.0, 0.0]), (1, [1.0, 1.0]), (2, [1.0, 5.0]), (3, [0.5, 0.0])]
    found = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = [tuple(r) for r in neighbours.nearest(found, found.where("vec_id = 0"), 2).collect()]
    assert got == [(0, 1, 1, 1.0), (0, 2, 2, 1.0)]
    assert neighbours.nearest(found.limit(0), found).count() == neighbours.nearest(found, found.limit(0)).count() == 0


def test_main_text(spark):
    page = ("<html><body><nav><p>Menu</p></nav><article><h1>A &amp; B</h1><p>one<br>two <b>th</b>ree<aside><p>no</p></aside>"
            "<p>four</p><div class='comments'><p>Reader</p></div></article><footer>End")
    found = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "v", "")], "page_id long, url string, html string")
    assert {r["page_id"]: r["text"] for r in pages.extract(found).collect()} == {1: "A & B one two three four", 2: "", 3: ""}


def test_icons_do_not_hide_the_rest_of_a_page():
    page = ("<article><p>one <svg class='i'/> two</p><svg><title/><g><path d='M0'/></g><text>no</text></svg><p>three <br/>four</p>"
            "<p>five</p></article>")
    assert pages.Model(pages.PAGES).main_text(page) == "one two three four five"


def test_main_text_of_pages_without_telling_elements():
    # Made-up pages, unlike those that the model learns from.
    a = "The lighthouse keeper wrote down the weather four times a day, and his books now help those who study storms."
    b = ("Most of the pages are dry lists of wind and cloud, but now and then he adds a line about a ship in trouble, a "
         "birthday, or the price of lamp oil on the mainland.")
    model = pages.Model(pages.PAGES)
    for page, text in (
            (f"<body><h1>Lamp</h1><div>{a}</div><div>{b}</div><div><a href=/>Home</a> <a href=/k>All</a></div>", f"Lamp {a} {b}"),
            (f"<body><div><p><a href=/>Home</a></p></div><div><h3>Lamp</h3><p>{a}</p><p>He kept on.</p><p>{b}</p></div>",
             f"Lamp {a} He kept on. {b}"),
            (f"<body><div class=wrap7><div><h1>Lamp</h1></div><div class=x><p>{b}</p><p>{a}</p></div></div><div>Imprint</div>", f"Lamp {b} {a}"),
            (f"<body><ul><li><a href=/>Home</a></li></ul><p>{b}</p><ul><li>Wind</li><li>Rain</li></ul><p>{a}</p>",
             f"{b} Wind Rain {a}")):
        assert model.main_text(page) == text


def test_url_rules_follow_aliases(spark):
    found = spark.createDataFrame([
        (1, "http://A.x/1?q", '<link href="http://b.net/2" rel=canonical>'), (2, "http://b.net/2", None),
        (3, "http://c.example.net/en/z", None), (4, "http://net/", None), (5, None, None), (6, "no scheme", None)],
        "page_id long, url string, html string")
    rules = [("block", "net/"), ("allow", "example.net/en/")]
    got = {r["page_id"]: (r["host"], r["rule"], r["verdict"]) for r in urls.judge(found, rules).collect()}
    assert got == {1: ("a.x", None, "block"), 2: ("b.net", "net/", "block"),
                   3: ("c.example.net", "example.net/en/", "allow"), 4: ("net", "net/", "block"),
                   5: ("", None, "allow"), 6: ("", None, "allow")}


def test_relative_redirects_stay_on_their_own_host(spark):
    refresh = '<meta http-equiv="refresh" content="0; url=index.html">'
    found = spark.createDataFrame([
        (1, "http://a.net/x/old", refresh), (2, "http://b.org/x/old", refresh), (3, "http://b.org/x/index.html", None),
        (4, "no site", refresh)], "page_id long, url string, html string")
    assert {(r["a"], r["b"]) for r in urls.page_links(found).collect()} == {
        ("http://a.net/x/old", "http://a.net/x/index.html"), ("http://b.org/x/old", "http://b.org/x/index.html"),
        ("no site", None)}
    got = {r["page_id"]: r["verdict"] for r in urls.judge(found, [("block", "a.net/"), ("block", "b.org/x/index")]).collect()}
    assert got == {1: "block", 2: "block", 3: "block", 4: "allow"}
    assert urls.judge(found, [("block", "a.net/")]).where("verdict = 'block'").count() == 1


def test_spellings_of_one_url_are_one_page(spark):
    link = "<link rel=canonical href='{}'>"
    found = spark.createDataFrame([
        (1, "HTTP://A.org/x", None), (2, "http://b.org/1", link.format("http://a.org/x")), (3, "http://b.org/2", link.format("http://A.org:80/x#top")),
        (4, "http://b.org/3", link.format("http://a.org/X")), (5, "https://a.org:443", None), (6, "http://b.org/4", link.format("https://a.org/"))],
        "page_id long, url string, html string")
    got = {r["page_id"] for r in urls.judge(found, [("block", "a.org/x"), ("block", "b.org/4")]).where("verdict = 'block'").collect()}
    assert got == {1, 2, 3, 5, 6}


def test_link_targets_resolve_as_in_a_browser(spark):
    page = "http://h.org/a/b/c?q=1#f"
    targets = ["d", "./d", "../d?x=/../y", "../../../d", "..", ".", "/r/./s", "?z", "//o.org/p", "https://o.org/p", "d/", "d//e"]
    # urljoin drops empty folders, which RFC 3986 and browsers keep.
    kept = {("d//e", page): "http://h.org/a/b/d//e", ("d//e", "http://h.org"): "http://h.org/d//e"}
    found = spark.createDataFrame([(t, p) for t in targets for p in (page, "http://h.org")], "t string, p string")
    for r in found.select("t", "p", urls.resolve(found["p"], found["t"]).alias("whole")).collect():
        assert r["whole"] == kept.get((r["t"], r["p"]), urljoin(r["p"], r["t"]))


def test_mixing_without_documents_or_labels(spark, docs):
    labels = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, domain string")
    assert mixing.mix(docs.limit(0), labels, {"a": 1.0})[0].count() == 0
    assert {r["rate"] for r in mixing.mix(docs, labels.limit(0), {"a": 1.0})[0].collect()} == {1.0}


def test_stages_keep_documents_without_an_id_and_odd_columns(spark):
    a, b = (" ".join(f"{x}{i}" for i in range(60)) for x in "ab")
    menu = "\n".join(["x", "menu " * 3])
    rows = [(None, a, "s"), (None, b, "s"), (1, b, "s"), (2, f"{a} c\n{menu}", "t"), (2, f"{b} d\n{menu}", "u"), (None, "short", "s")]
    rows += [(10 + i, f"{' '.join(f'w{i}n{j}' for j in range(60))}\n{menu}", "t") for i in range(9)]
    odd = spark.createDataFrame([(i, t, s, i, t, t) for i, t, s in rows],
                                "doc_id long, text string, source string, `a.b` long, removed string, id_of_lines string")
    cleaned = quality.clean(odd)
    assert cleaned.columns == odd.columns and cleaned.where("`a.b` <=> doc_id").count() == len(rows) - 1
    with_menu = {(r["doc_id"], r["source"]) for r in cleaned.where("text like '%menu%'").collect()}
    assert with_menu == {(2, "t"), (2, "u")}
    left = simhash.keep_one(odd)
    assert left.columns == odd.columns
    kept = [(r["doc_id"], r["text"]) for r in left.collect()]
    assert (1, b) in kept and (None, b) not in kept and (None, "short") in kept


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    for result in (quality.clean(none), simhash.keep_one(none), substrings.clean(none), bpe.encode(none),
                   suffixes.remove_repeats(none)):
        assert result.count() == 0
