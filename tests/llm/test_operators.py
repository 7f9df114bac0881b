"""The corpus operators against brute force, on small rows made up here, with
nulls, empty texts, ties, repeated rows and columns of clashing names."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import time
from collections import defaultdict

import numpy as np
import pytest

from overage_audit.llm import (
    bpe_codec, components, exact_dedup, html_text, ngram_join, site_quality, source_mix, token_counts, topk_search,
    toxicity, warc,
)

DOCS = "doc_id long, text string, source string, lang string, _id int, n int, size int"


def documents(spark, texts, sources=("a", None, "b")):
    rows = [(i, t, sources[i % len(sources)], "en", 7, 8, 9) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def words(seed, n):
    r = random.Random(seed)
    return " ".join("".join(r.choices("abcdefgh", k=5)) for _ in range(n))


ODD_TEXTS = [None, "", " \n", "one", "one", "One two", words(1, 400), words(1, 400), "x" * 50_000, "a\x00b é 日本 🙂"]


def test_exact_dedup(spark):
    docs = documents(spark, ODD_TEXTS)
    groups = defaultdict(list)
    for i, t in enumerate(ODD_TEXTS):
        groups[t or ""].append(i)
    for row in exact_dedup.duplicate_groups(docs).collect():
        own = groups[ODD_TEXTS[row.doc_id] or ""]
        assert (row.keep_id, row.group_size, row.kept) == (max(own), len(own), row.doc_id == max(own))
        assert row.text_sha256 == hashlib.sha256((ODD_TEXTS[row.doc_id] or "").encode()).hexdigest()
    kept = exact_dedup.drop_duplicates(docs.union(docs))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(max(g) for g in groups.values())
    assert kept.columns == docs.columns
    assert exact_dedup.duplicate_groups(docs.limit(0)).count() == 0


def test_full_filter_changes_nothing(spark):
    docs = documents(spark, ODD_TEXTS)
    few_bits = exact_dedup.duplicate_groups(docs, filter_bits=64)
    assert sorted(few_bits.collect()) == sorted(exact_dedup.duplicate_groups(docs).collect())


def test_mix_meets_targets(spark):
    texts = [words(i, 1 + i % 37) for i in range(300)] + [None, ""]
    rows = source_mix.mix(documents(spark, texts, ("a", "b", "b", None, "c", "c", "c", "c"))).collect()
    assert len(rows) == len(texts)
    assert all(0 <= r.taken <= 2 * r.size for r in rows)
    sources = defaultdict(lambda: [0, 0])
    for r in rows:
        sources[r.source_size, r.target][0] += r.size
        sources[r.source_size, r.target][1] += r.taken
    for (size, target), (words_in, taken) in sources.items():
        assert size == words_in and target <= 2 * size and abs(taken - target) <= 1
    assert source_mix.repeat_documents(documents(spark, texts)).columns == documents(spark, texts).columns
    assert sum(t for _, t in sources) == pytest.approx(1.5 * sum(s for s, _ in sources))
    assert source_mix.repeat_documents(documents(spark, texts).limit(0)).count() == 0


def test_similarity_join(spark):
    r = random.Random(5)
    texts = list(ODD_TEXTS) + ["one two three four five", "ONE two\tthree four five"]
    for family in range(12):  # texts with a few words replaced, around the limit of 0.8
        base = words(100 + family, r.choice([12, 40, 90, 300])).split()
        for _ in range(8):
            copy = list(base)
            for _ in range(r.randint(0, max(1, len(base) // 40))):
                copy[r.randrange(len(copy))] = "new" + str(r.random())
            texts.append(" ".join(copy))
    sets = []
    for t in texts:
        w = (t or "").encode().lower().split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    lowest = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    lowest[i] = lowest[j] = min(lowest[i], lowest[j])
        if lowest == (lowest := [lowest[x] for x in lowest]):
            break
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_groups(documents(spark, texts)).collect()}
    assert got == {i: (len(sets[i]), lowest[i]) for i in range(len(texts))}


def test_similar_sets_share_a_join_key():
    r = np.random.default_rng(2)
    for n in [*range(1, 60), 127, 128, 500, 2000]:
        a = np.unique(r.integers(0, 2**63, n).astype(np.uint64))
        most = ngram_join.most_different(n)
        for out in range(most + 1):
            added = r.integers(0, 2**63, most - out).astype(np.uint64)
            b = np.unique(np.concatenate([a[out:], added]))
            shared = len(np.intersect1d(a, b))
            if 100 * shared >= 80 * (len(a) + len(b) - shared):
                ka, kb = ngram_join.join_keys([a, b])
                assert len(np.intersect1d(ka, kb))


@pytest.mark.parametrize("n", [1, 4, 5, 7, 8, 12, 16, 40])
def test_unrelated_short_texts_share_no_key(n):
    r = np.random.default_rng(n)
    keys = ngram_join.join_keys([np.unique(r.integers(0, 2**63, n).astype(np.uint64)) for _ in range(20_000)])
    assert np.unique(np.concatenate([np.unique(k) for k in keys]), return_counts=True)[1].max() <= 3


def test_components_of_a_long_chain(spark):
    links = spark.range(60).selectExpr("id + 1 as a", "id as b").union(spark.range(1).selectExpr("100L", "101L"))
    got = {r.node: r.component for r in components.connected_components(links).collect()}
    assert got == {**dict.fromkeys(range(61), 0), 100: 100, 101: 100}


def test_top_k_is_exact(spark):
    r = np.random.default_rng(1)
    vectors = [r.normal(size=8).round(1).tolist() for _ in range(300)] + [None, [1.0, None] + [0.0] * 6, [float("nan")] * 8]
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    whole = np.floor(256 * np.array(vectors[:300], np.float32).astype(float)).astype(int)
    want = []
    for q in range(0, 300, 50):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:5]
        want += [(q, n + 1, i, scores[i]) for n, i in enumerate(best)]
    assert sorted(map(tuple, topk_search.top_k(df, "vec_id % 50 = 0").collect())) == want
    assert topk_search.top_k(df.limit(0), "true").count() == 0


def test_repeated_queries_find_all_their_matches(spark):
    vectors = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (0, [0.0, 1.0]), *((i, [float(i), float(-i)]) for i in range(1, 9))]
    found = topk_search.top_k(spark.createDataFrame(vectors, "vec_id long, embedding array<float>"), "vec_id = 0").collect()
    want = [(n + 1, i, 256 * 256 * i * sign) for sign, best in ((1, (8, 7, 6, 5, 4)), (-1, (1, 2, 3, 4, 5))) for n, i in enumerate(best)]
    assert sorted((r.rank, r.vec_id, r.score) for r in found) == sorted(want)


def test_bpe_equals_the_library(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, own, r = tokenizers.Tokenizer.from_file(path), bpe_codec.WordBpe(path), random.Random(1)
    letters = ["a", "th", "ing", "'s", " ", "\n", "Σ", "İ", "é", "日", "½", "_", "!!", "<|endoftext|>", "<|", "\x00", "\x1c", "🙂"]
    texts = [t or "" for t in ODD_TEXTS] + ["".join(r.choices(letters, k=r.randint(0, 12))) for _ in range(3000)]
    for text, ids in zip(texts, own.encode(texts)):
        want = library.encode(text, add_special_tokens=False).ids
        assert [int(i) for i in ids.split()] == want
        assert own.decode(ids) == library.decode(want, skip_special_tokens=False)
    rows = bpe_codec.encode(documents(spark, ODD_TEXTS), path, with_ids=True).collect()
    assert [r.n_tokens for r in rows] == [len(r.token_ids) for r in rows] and rows[0].n_tokens == 0


def test_unigram_counts_equal_a_plain_search():
    scores = {"▁": -3.0, "▁a": -2.0, "a": -2.5, "b": -2.5, "ab": -3.5, "ba": -4.0, "bab": -5.0}
    counter = token_counts.UnigramCounter(scores)

    def best(word):
        if not word:
            return 0.0, 0
        options = [(best(word[:-n])[0] + scores[word[-n:]], best(word[:-n])[1] - 1) for n in range(1, len(word) + 1) if word[-n:] in scores]
        if word[-1] not in scores:
            size = len(word[-1].encode())
            options.append((best(word[:-1])[0] + size * counter.byte_score, best(word[:-1])[1] - size))
        return max(options)

    r = random.Random(3)
    for _ in range(200):
        word = "".join(r.choices("abé", k=r.randint(1, 7)))
        assert counter.count([word]) == [(1, -best("▁" + word)[1])]
    assert counter.count([""]) == [(0, 0)]


def test_archives_round_trip(spark, tmp_path, monkeypatch):
    html = [None, "", "<p>a</p>", "<p>a</p>", "x\r\n\r\ny" * 400_000, "é"]
    pages = spark.createDataFrame([(i, f"http://h/ {i}\n", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    index = warc.write_archives(pages, f"file://{tmp_path}/warc")
    rows = {r.page_id: r for r in warc.read_archives(index, with_payload=True).collect()}
    for i, h in enumerate(html):
        data, first = (h or "").encode(), min(j for j, x in enumerate(html) if (x or "") == (h or ""))
        assert rows[i].payload_bytes == len(data)
        assert rows[i].payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert (rows[i].record_type, rows[i].refers_to) == (("response", None) if first == i else ("revisit", first))
        assert bytes(rows[i].payload) == (data if first == i else b"")
    monkeypatch.setattr(warc, "READ_BYTES", 100)
    assert warc.read_archives(index).rdd.getNumPartitions() > len(html)
    assert warc.read_archives(index.limit(0)).count() == 0
    one = warc.fetch_records(index, spark.createDataFrame([(2,)], "page_id long")).collect()
    assert [bytes(r.payload) for r in one] == [b"<p>a</p>"]


def test_main_text(spark):
    page = ("<html><body><nav><a>Menu</a></nav><div class='post-{0}'><h1>T &amp; {0}</h1><p>First <b>bold<br>text"
            "<p>Second {1}</div><div class=comments><p>I liked it</p></div><footer>(c)</footer><script>x='<p>'</script>")
    pages = [(i, "http://h/" + str(i), page.format(i, "word " * 40)) for i in range(3)] + [(3, None, None), (4, "x", "<p"), (5, "http://h/5", "plain")]
    got = {r.page_id: r for r in html_text.extract(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got[1].text == "T & 1\n\nFirst bold text\n\nSecond " + " ".join(["word"] * 40)
    assert got[3].text == "" and got[5].text == "plain" and got[1].n_chars == len(got[1].text)


@pytest.mark.parametrize("wrapper", [
    "<div class='content has-sidebar'>{}</div>", "<div class='no-sidebar'>{}</div>", "<div id=page class=header-fixed>{}</div>",
    "<form action=/>{}</form>", "<form><div class='post comments-open'>{}</div></form>"])
@pytest.mark.parametrize("article", ["<article>{}</article>", "<div>{}</div>"])
def test_layout_wrappers_keep_the_main_text(wrapper, article):
    text = "<p>" + "word " * 40 + "</p>"
    others = "<div class=sidebar><p>Latest</div><div id=comments><article>" + "liked it " * 60 + "</article></div>"
    page = html_text.blocks("<nav><a href=/>Menu</a></nav>" + wrapper.format(article.format(text) + others) + "<footer>(c)</footer>")
    assert [found for _, found, _ in page] == [" ".join(["word"] * 40)]


@pytest.mark.parametrize("page", [
    "<article><h1>Title</h1><div class=lead>Lead</div><div class=body>{}</div></article>",
    "<main><header class=entry-header><h1>Title</h1></header><p>Lead</p><article>{}</article></main>",
    "<div class=post><h1><a href=/>Title</a></h1><div class=lead>Lead</div><div class=share>Share</div><div class=body>{}</div></div>",
    "<h1>Title</h1><div class=lead>Lead</div><div class=body>{}</div><ul><li><a href=/>More</a></ul>"])
def test_title_and_lead_stay_with_the_text(spark, page):
    """Also on a short page whose host has much longer ones."""
    texts = [" ".join(["word"] * n) for n in (20, 5000, 5000)]
    pages = [(i, "http://h/", "<nav>Menu</nav>" + page.format(t) + "<footer>(c)</footer>") for i, t in enumerate(texts)]
    got = html_text.extract(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {i: "Title\n\nLead\n\n" + t for i, t in enumerate(texts)}


def test_toxicity_of_held_out_texts():
    """Made-up texts; 'blargh' and words starting with 'zork' stand for insults."""
    r = random.Random(1)

    def text(toxic):
        own = words(r.random(), r.randint(5, 120)).split()
        for _ in range(1 + len(own) // 25 if toxic else 0):
            own[r.randrange(len(own))] = r.choice(["blargh", "zork" + words(r.random(), 1)])
        return " ".join(own)

    labels = np.array([i % 3 == 0 for i in range(900)], np.float32)
    scorer = toxicity.Scorer(toxicity.train([text(label) for label in labels], labels, rounds=6))
    held_out = np.array([i % 2 for i in range(200)])
    found = toxicity.sigmoid(scorer.score([text(label) for label in held_out])) >= 0.3
    assert (found == held_out).mean() > 0.9
    assert np.isfinite(scorer.score(["", "a", "x" * 10_000])).all()


def test_quality_uses_the_site(spark):
    good, bad = [words(i, 60) + "." for i in range(60)], ["BUY!! " * 30] * 60
    docs = documents(spark, [*good, *bad, None], ("a",))
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(0, 120, 2)], "doc_id long, quality int")
    rows = site_quality.score_sites(docs, labels).collect()
    assert len(rows) == 121
    assert all(r.keep == (r.doc_id < 60) for r in rows if r.doc_id < 120)


def test_quality_of_held_out_texts(spark):
    # Made-up texts of one shape: only the choice of words tells good from bad.
    r = random.Random(3)
    lists = [words(7, 150).split(), words(8, 150).split()]
    texts = [" ".join(r.choices(lists[i % 2], k=25) + r.choices(lists[0] + lists[1], k=25)) for i in range(600)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)], "doc_id long, quality int")
    rows = site_quality.score_sites(documents(spark, texts, ("a",)), labels).collect()
    assert np.mean([(row.evidence > 0.5) == row.doc_id % 2 for row in rows if row.doc_id >= 400]) > 0.95


def test_site_rates_equal_plain_sums(spark):
    sites = ("a", "a", None, "b")
    docs = documents(spark, [words(i, 5 + 40 * (i % 4 == 3)) for i in range(80)] + ["", None], sites)
    docs = docs.unionByName(docs.limit(3))
    labels = spark.createDataFrame([(i, int(i % 4 == 3)) for i in range(0, 80, 1)], "doc_id long, quality int")
    rows = site_quality.score_sites(docs, labels).collect()
    groups = defaultdict(list)
    for row in rows:
        groups[sites[row.doc_id % 4]].append(row.evidence)
    everything = [e for g in groups.values() for e in g]
    mean = sum(everything) / len(everything)
    within = sum((e - sum(g) / len(g)) ** 2 for g in groups.values() for e in g) / (len(everything) - len(groups))
    between = sum(len(g) * (sum(g) / len(g) - mean) ** 2 for g in groups.values())
    prior = min(max(within / max((between - (len(groups) - 1) * within) / len(everything), 1e-6), 1), 1e6)
    for row in rows:
        g = groups[sites[row.doc_id % 4]]
        assert row.site_rate == pytest.approx((sum(g) + prior * mean) / (len(g) + prior))
        # Every site has one section, so both levels shrink alike.
        assert row.section_rate == pytest.approx((sum(g) + prior * row.site_rate) / (len(g) + prior))
    assert len(rows) == 85
    assert site_quality.score_sites(docs.limit(0), labels).count() == 0


def test_drop_similar_keeps_columns(spark):
    docs = documents(spark, [words(1, 80), words(1, 80) + " more", None, "", words(2, 80)])
    kept = ngram_join.drop_similar(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 2, 3, 4]


def test_rows_that_share_an_id_keep_their_own_text(spark):
    texts = [words(i, 80) for i in range(16)]
    rows = [(i // 2, t) for i, t in enumerate(texts)] + [(100 + i // 2, t + " more") for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, (100, words(99, 80))], "doc_id long, text string")
    got = sorted((r.doc_id, r.component_id) for r in ngram_join.similar_groups(docs).collect())
    assert got == sorted([(i, i % 100) for i, _ in rows] + [(100, 100)])
    assert sorted(ngram_join.drop_similar(docs).collect()) == sorted([*rows[:16], (100, words(99, 80))])


@pytest.mark.parametrize("page, text", [
    ("<article><p title=don't>One</p><p>Two</p><p title='x'>Three</p></article>", "One\n\nTwo\n\nThree"),
    ('<article><p class="x>One</p><p>Two</p></article>', "One\n\nTwo"),
    ('<article><p class="x>One</p><p class="y">Two</p></article>', "One\n\nTwo"),
    ('<article><p title="a > b" data-x=\'<b>\'>One</p><p>Two</p></article>', "One\n\nTwo"),
    ("<article><p>One two three</p><section class=related-work><p>Four</p></section><div class='social-issues'>Five</div></article>",
     "One two three\n\nFour\n\nFive"),
    ("<article><p>One two three</p><div class=ad-slot>Buy</div><div class=related>More</div></article>", "One two three"),
    ("<p>One</p><p", "One"), ("1 < 2", "1 < 2")])
def test_odd_markup(page, text):
    assert html_text.text_at(html_text.blocks(page), None) == text


def test_very_deep_pages_take_little_time():
    page = "<div>a word " * 10_000
    started = time.process_time()
    assert html_text.text_at(html_text.blocks(page), None).count("a word") == 10_000
    assert time.process_time() - started < 5


def test_large_components_are_scored_exactly(spark):
    """Up to 1e7, with scores that differ in their last digits only."""
    r = np.random.default_rng(9)
    vectors = [[1e7, float(x), 3.0] for x in r.integers(-3, 4, 60)] + [[-1e7, 1.0, 0.5], [0.25, 1e7, -1.0]]
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    whole = [[int(256 * x // 1) for x in v] for v in vectors]
    want = []
    for q in range(0, 62, 10):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in enumerate(whole) if i != q)
        want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:5])]
    assert sorted(map(tuple, topk_search.top_k(df, "vec_id % 10 = 0").collect())) == want
