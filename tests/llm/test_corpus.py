"""The corpus operators against brute force on small made-up rows, odd ones
included: nulls, blanks, repeated rows and clashing column names."""

import base64
import random
import re
import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from formsift.llm import mixing, packing, pages, paragraphs, passages, quality, rollups, simhash, urls, vectors
from formsift.llm.tokens import rank_file, tokenizer

COLUMNS = "doc_id long, text string, lang string, source string, hash string, size string, place string"


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(4)
    vocabulary = ["".join(rnd.choices("abcdefgh", k=rnd.randint(2, 8))) for _ in range(400)]
    docs = [" ".join(rnd.choices(vocabulary, k=rnd.choice([3, 60, 120]))) + "\n" + " ".join(rnd.choices(vocabulary, k=50))
            for _ in range(60)]
    near = docs[0].split(" ")
    near[20] = "changed"
    return [*docs, docs[0], " ".join(near), docs[1] + "\n" + docs[0].split("\n")[1], None, "", " \n\t", "# | # |\n# | # |", "x " * 70]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 9 == 0 else "en", None if i % 7 == 0 else f"s{i % 3}", "h", "s", "p") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, "no id", "en", "s1", None, None, None)], COLUMNS).cache()


def statistics(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    seen, covered, known, repeats = {}, set(), set(), 0
    for i in range(len(w) - 2):
        seen.setdefault(tuple(w[i:i + 3]), []).append(i)
    for at in seen.values():
        covered |= {j for i in at if len(at) > 1 for j in (i, i + 1, i + 2)}
    for line in (text or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeats += line in known
            known.add(line)
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), repeats, len(covered)


def test_text_statistics(docs):
    for r in quality.text_statistics(docs).collect():
        assert tuple(r[c] for c in quality.BASE) == statistics(r["text"])


def test_quality_rejects_an_outlier_and_keeps_columns(spark):
    rnd = random.Random(1)
    rows = [(i, " ".join(rnd.choices(["these", "plain", "words", "are", "fine", "enough"], k=80) + [str(i + k) for k in range(80)]),
             "en", "a", "", "", "") for i in range(40)]
    junk = (99, " ".join(f"w{k}&&&" for k in range(100)), "en", "a", "", "", "")
    kept = quality.keep_good_documents(spark.createDataFrame([*rows, junk], COLUMNS))
    assert {r["doc_id"] for r in kept.collect()} == set(range(40)) and ", ".join(kept.columns) == re.sub(r" \w+(,|$)", r"\1", COLUMNS)


def test_simhash_groups_match_all_pairs(docs):
    got = simhash.near_duplicates(docs).collect()
    prints = np.array([simhash.fingerprint(r["t"]) for r in docs.select(F.col("text").alias("t")).collect()], np.uint64)
    i, j = np.nonzero(np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 4)
    root = simhash.local_roots(len(prints), i, j)
    ids = [r["doc_id"] for r in docs.select("doc_id").collect()]
    first = {}
    for d, r in zip(ids, root):
        first[r] = min((x for x in (first.get(r), d) if x is not None), default=None)
    assert sorted(map(str, ((r["doc_id"], r["component_id"]) for r in got))) == sorted(str((d, first[r])) for d, r in zip(ids, root))


def test_trie_finds_pairs_in_crowded_subtrees():
    rnd = np.random.default_rng(2)
    v = np.unique(np.uint64(2 ** 40) ^ (np.uint64(1) << rnd.integers(0, 64, 3000, dtype=np.uint64)) ^ (np.uint64(1) << rnd.integers(0, 64, 3000, dtype=np.uint64)))
    i, j = simhash.trie_pairs(v, np.array([0]), np.array([len(v)]), 3)
    assert len(i) == (np.triu(np.bitwise_count(v[:, None] ^ v[None, :]) <= 3, 1)).sum()


def test_all_differences_meet_in_six_blocks(spark, tmp_path, monkeypatch):
    orders = simhash.bit_orders(4, 1 << 25)
    assert len(orders[0]) == 6
    bits = np.array(list(combinations(range(64), 4)))
    met = np.zeros(len(bits), bool)
    for order in orders:
        head = [b for start, width in order for b in range(start, start + width)][:simhash.shared_bits(orders, 4)]
        met |= ~np.isin(bits, head).any(axis=1)
    assert met.all()
    monkeypatch.setattr(simhash, "bit_orders", lambda budget, prints: orders)
    pair = spark.createDataFrame([(0,), (sum(1 << 63 - b for b in (10, 21, 42, 53)),)], "fingerprint long")
    assert simhash.fingerprint_links(pair, str(tmp_path)).count() > 0


def test_repeated_paragraphs(docs, texts):
    got = {(r["doc_id"], r["paragraph"]) for r in paragraphs.repeated_paragraphs(docs).collect()}
    found = {(d, n): {tuple(w[i:i + 5]) for i in range(len(w) - 4)} for d, t in enumerate(texts)
             for n, line in enumerate((t or "").split("\n")) if len(w := line.split()) >= 40}
    assert got == {a for a, x in found.items() for b, y in found.items() if a != b and len(x & y) >= 0.8 * len(x | y)}


def test_passages_inside_and_across_lines(spark):
    rnd = random.Random(6)
    fresh = iter(range(10 ** 6))
    own = lambda n: [f"w{next(fresh)}" for _ in range(n)]
    shared, other, rows = own(51), own(90), []
    for i in range(30):
        found = own(rnd.randint(0, 120)) + rnd.choice([shared, shared[:49], other[rnd.randint(0, 30):][:60]]) + own(rnd.randint(0, 90))
        rows.append((i, "".join(w + rnd.choice([" "] * 15 + ["\n", "\n\n"]) for w in found)))
    rows += [(30, "x " * 70), (31, None), (None, rows[0][1]), rows[2]]
    places, want = {}, {}
    split = {d: (t or "").split() for d, t in rows if d is not None}
    for d, w in sorted(split.items()):
        for i in range(len(w) - 49):
            places.setdefault(tuple(w[i:i + 50]), []).append((d, i))
    for at in places.values():
        want |= {(d, i): (at[0][0], (d, i) != at[0]) for d, i in at if len(at) > 1}
    text, got = dict(r for r in rows if r[0] is not None), {}
    for r in passages.repeated_word_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        start = sum(len(x.split()) for x in text[r["doc_id"]].split("\n")[:r["paragraph"]]) + r["word"]
        first = sum(len(x.split()) for x in text[r["first_doc_id"]].split("\n")[:r["first_paragraph"]]) + r["first_word"]
        assert split[r["doc_id"]][start:start + 50] == split[r["first_doc_id"]][first:first + 50]
        got |= {(r["doc_id"], start + k): (r["first_doc_id"], r["removed"]) for k in range(r["n_words"] - 49)}
    assert len(want) > 50 and got == want


def test_mixing_meets_targets(docs):
    rows = mixing.mix_report(docs).collect()
    total = sum(r["size"] for r in rows)
    targets = {r["source"]: r["target"] for r in rows}
    assert abs(sum(targets.values()) - total) < 1e-6 * total
    for source, target in targets.items():
        mine = [r for r in rows if r["source"] == source]
        assert target <= 3 * mine[0]["source_size"] and all(r["taken"] <= 3 * r["size"] for r in mine)
        assert abs(sum(r["taken"] for r in mine) - target) <= max(r["size"] for r in mine)
    assert mixing.mix_documents(docs).count() == sum(r["repeats"] for r in rows)


def test_packing_round_trip(docs, texts):
    encode, found = tokenizer(rank_file()), {}
    rows = packing.pack_documents(docs.filter("doc_id != 3"), rank_file(), 128).collect()
    for r in rows:
        assert r["length"] == len(r["ids"]) // 4 <= 128
        found.setdefault(r["doc_id"], {})[r["piece"]] = r["ids"]
    assert {d: b"".join(p[i] for i in range(len(p))) for d, p in found.items()} == \
        {d: encode(t or "").tobytes() + b"\2\0\0\0" for d, t in enumerate(texts) if d != 3}
    bins = {}
    for r in rows:
        bins.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for b in bins.values():
        assert [o for o, _ in sorted(b)] == [sum(n for _, n in sorted(b)[:i]) for i in range(len(b))] and sum(n for _, n in b) <= 128
    assert len(bins) <= 1.05 * sum(r["length"] for r in rows) / 128 + 1 and zlib.crc32(rows[0]["ids"]) >= 0


def test_packing_mixes_documents_sorted_by_length(spark, monkeypatch):
    monkeypatch.setattr(packing, "WINDOW", 500)
    single_bytes = b"\n".join(base64.b64encode(bytes([i])) + b" %d" % i for i in range(256))
    rows = [(i, "aaaaa" if i < 1000 else "aaa") for i in range(2000)]
    packed = packing.pack_documents(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), single_bytes, 10)
    assert packed.count() == 2000 and packed.select("sequence_id").distinct().count() < 1100


def test_exchanges_empty_sequences():
    """Triplets that would fill 400 sequences exactly, where best fit alone needs 450."""
    rnd, lengths = random.Random(3), []
    while len(lengths) < 1200:
        a, b = rnd.randint(257, 511), rnd.randint(257, 511)
        if 256 < 1024 - a - b < 512:
            lengths += [a, b, 1024 - a - b]
    rnd.shuffle(lengths)
    bins = packing.pack(lengths)
    assert sorted(i for b in bins for i in b) == list(range(1200)) and max(sum(lengths[i] for i in b) for b in bins) <= 1024
    assert len(packing.best_fit(lengths, 1024)) >= 445 and len(bins) <= 412
    assert len(packing.pack([400] * 5000)) == 2500


def test_small_packings_are_near_the_best():
    """Against every way to pack seven pieces."""
    def best(left, bins):
        if not left:
            return len(bins)
        n, rest = left[0], left[1:]
        return min(best(rest, bins[:k] + [b + n] + bins[k + 1:]) for k, b in enumerate([*bins, 0]) if b + n <= 10)

    rnd = random.Random(4)
    extra = [len(packing.pack(x, 10)) - best(x, []) for x in ([rnd.randint(1, 8) for _ in range(7)] for _ in range(200))]
    assert min(extra) == 0 and max(extra) <= 1 and sum(extra) <= 2


def test_tokens_equal_the_tokenizers_library():
    import os

    from tokenizers import Tokenizer
    other, rnd = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")), random.Random(2)
    for _ in range(500):
        text = "".join(rnd.choices(["a", "Ab", " ", "\n", "é", "12", "!", "'s", "\x1c", "<|endoftext|>"], k=25))
        assert tokenizer(rank_file())(text).tolist() == other.encode(text, add_special_tokens=False).ids


def test_token_ledger(spark, tmp_path, docs):
    ledger, counts = str(tmp_path), rollups.token_counts(docs, rank_file(), "v1").cache()
    assert rollups.totals(spark, ledger).count() == 0
    assert rollups.commit_batch(ledger, "load", rollups.signed_changes(None, counts))
    assert not rollups.commit_batch(ledger, "load", rollups.signed_changes(None, counts))
    revised = counts.filter("doc_id < 20").withColumn("n_tokens", F.col("n_tokens") + 5).withColumn("source", F.lit("new"))
    rollups.commit_batch(ledger, "revise", rollups.signed_changes(counts.filter("doc_id < 20"), revised))
    rollups.commit_batch(ledger, "delete", rollups.signed_changes(counts.filter("doc_id >= 40"), None))
    want = counts.filter("doc_id >= 20 and doc_id < 40 or doc_id is null").unionByName(revised)
    want = want.groupBy("source", "lang", "tokenizer").agg(F.count("*"), F.sum("n_tokens"))
    assert sorted(map(str, map(tuple, rollups.totals(spark, ledger).collect()))) == sorted(map(str, map(tuple, want.collect())))


def test_url_rules(spark):
    want = {"HTTP://WWW.Example.COM/en/a": "www.example.com/en/", "http://a.net/es": None, "http://net/fr/x?y": "net/fr/",
            "http://com": None, "http://b.example.com/en/": "example.com/en/", "http://xexample.com/en/": "com/", "": None, None: None}
    rows = spark.createDataFrame(list(enumerate(want)), "page_id long, url string")
    got = urls.judge_urls(rows, spark.createDataFrame(urls.RULES, "rule string, action string")).orderBy("page_id").collect()
    assert [r["rule"] for r in got] == list(want.values())
    assert all(r["verdict"] == dict(urls.RULES).get(r["rule"], "allow") for r in got)


def test_cascade_is_exact(spark, tmp_path):
    keys = spark.range(20000).select(F.col("id").cast("string").alias("key"))
    cascade = urls.Cascade(keys.filter("key % 7 = 0"), keys, str(tmp_path))
    assert len(cascade.levels) > 1
    assert keys.filter(cascade.contains(F.col("key")) != (F.col("key") % 7 == 0)).count() == 0


def test_exact_search(spark):
    rnd = np.random.default_rng(3)
    m = rnd.integers(-3, 4, (300, 6))
    rows = [(i, v.tolist()) for i, v in enumerate(m)]
    table = spark.createDataFrame([*rows, rows[5], (400, None), (None, [1] * 6)], "vec_id long, vector array<long>")
    got = {}
    for r in vectors.top_by_inner_product(table, F.col("vec_id") % 20 == 0, 7).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert got == {q: [(i, -s) for s, i in sorted((-int(m[q] @ m[i]), i) for i in range(300) if i != q)[:7]] for q in range(0, 300, 20)}


def test_page_texts(spark):
    page = ("<html><head><title>T</title></head><body class='no-sidebar'><nav><a>menu</a></nav><div class='cookie-notice'>C</div>"
            "<div><h1>Head {0}</h1><p>One&nbsp;&amp; <b>two\n {0}<br><p>Read more on this site</p><form>F</form></div>"
            "<div id=comments>said</div><script>'</p>'</script><footer>f")
    rows = [(i, "http://a.example/x", page.format(i)) for i in range(12)] + [(20, "http://b.example/", page.format(20)), (21, None, None)]
    got = {r["page_id"]: r["text"] for r in pages.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Head {i}\n\nOne & two {i}" for i in range(12)} | {20: "Head 20\n\nOne & two 20\n\nRead more on this site", 21: ""}


@pytest.mark.parametrize("page", [
    "<div class='elementor-widget'><h1>Head</h1></div><div class='elementor-widget'><p>Some long text</div><div class=comments>said</div>",
    "<div class='page-with-sidebar'><h1>Head</h1><p>Some long text</p><div class=sidebar>side</div></div>",
    "<div class='entry-header'><h1>Head</h1></div><p>Some long text</p><div class='site-header'>site</div>",
    "<div class='layout-sidebar'><article><h1>Head</h1><p>Some long text</article><div id=comments><article class=comment>said</div></div>",
])
def test_names_do_not_drop_the_article(page):
    assert pages.article_text(pages.page_tree(page), None) == "Head\n\nSome long text"


def test_deep_pages_keep_their_text():
    deep = "<div>" * 5000 + "inner" + "</div>" * 5000
    tree = pages.page_tree(f"<p>before</p>{deep}<p>after")
    assert pages.article_text(tree, None) == "before\n\ninner\n\nafter"
    other = pages.page_tree(f"<p>before</p>{deep.replace('inner', 'other')}<p>after")
    assert pages.article_text(tree, pages.common_tree(tree, other)) == "inner"


def test_forms_and_teasers_do_not_hide_the_article():
    text = "A long text that goes on and on"
    search = "<form><p>Find</p><input></form>"
    for page in (f"<form id=aspnetForm>{text}</form>", f"<main><form>{text}</form></main>", f"{search}<div>{text}</div>{search}",
                 f"<div>{text}</div><div class=promo><article>Teaser</article></div>", f"<form>{text}</form>{search}"):
        assert pages.article_text(pages.page_tree(page), None) == text
    assert pages.article_text(pages.page_tree(f"<div>{text}</div><article>Teaser</article>"), None) == f"{text}\n\nTeaser"


def test_two_pages_make_a_template(spark):
    page = "<p>About this site and more</p><p>{0} has quite a long text of its own {0}</p><p>Copyright</p>"
    same = "<p>{0}</p><p>An article that both pages copy in full, word for word</p>"
    rows = [(i, f"http://{'ab'[i // 2]}.example/", (page, same)[i // 2].format(i)) for i in range(4)]
    got = {r["page_id"]: r["text"] for r in pages.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[1] == "1 has quite a long text of its own 1" and got[3] == "3\n\nAn article that both pages copy in full, word for word"


def test_long_tables_align_fast():
    import time
    one, two = ("<p>Menu</p><table>" + "".join(f"<tr>{''.join(f'<td>{k}-{i}-{j}' for j in range(8))}" for i in range(1000)) + "</table><p>End" for k in "ab")
    one, two, start = pages.page_tree(one), pages.page_tree(two), time.process_time()
    shared = pages.common_tree(one, two)
    assert time.process_time() - start < 3
    assert pages.article_text(one, shared).split("\n\n") == [f"a-{i}-{j}" for i in range(1000) for j in range(8)]


def test_constant_lines_are_found_in_long_lists():
    rnd = random.Random(8)
    constant = [f"Always {i}" for i in range(5)]

    def page(k):
        lines = [f"{k} text {i}" for i in range(rnd.randint(600, 700))]
        for i, line in enumerate(constant):
            lines.insert(100 * (i + 1) + rnd.randint(0, 50), line)
        return pages.page_tree("".join(f"<p>{x}</p>" for x in lines))

    one, two = page("a"), page("b")
    left = pages.article_text(one, pages.common_tree(one, two))
    assert "Always" not in left and left.count("a text") == len(one[1]) - 5
