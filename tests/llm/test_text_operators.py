"""The text operators against plain-Python versions, on small rows made up for
the tests: nulls, empty and long texts, ties, repeated rows and clashing names."""

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tripflow.llm import decontamination, html, language, mixing, near_duplicates, quality
from tripflow.llm import repeated_lines, repeated_passages, sharding, urls

SCHEMA = "doc_id long, text string, lang string, source string, shard int, size string, found int, group int"


def documents(spark, texts, ids=None, **columns):
    """A documents table whose extra columns clash with names the operators use."""
    ids = ids if ids is not None else range(len(texts))
    rows = [
        (i, t, columns.get("lang", {}).get(i), columns.get("source", {}).get(i), 9, "x", 1, 2) for i, t in zip(ids, texts)
    ]
    return spark.createDataFrame(rows, SCHEMA)


def words(n, seed, vocabulary=5000):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


@pytest.fixture(scope="module")
def odd_texts():
    """Copies, near copies, shared passages, nulls, blanks and a long text."""
    base, passage = words(300, 1), " ".join(words(90, 2))
    near = base.copy()
    near[50] = near[200] = "changed"
    far = base[:200] + words(100, 3)
    long = " ".join(words(20000, 4))
    return [
        " ".join(base), " ".join(base), " ".join(near), " ".join(far), None, "", "  \n ", "one two",
        "one two", passage + " " + " ".join(words(80, 5)), " ".join(words(60, 6)) + "\n" + passage, long, "é" * 900, "x y " * 300,
    ]


def test_near_duplicates_match_all_pairs(spark, odd_texts):
    sets = []
    for text in odd_texts:
        w = re.findall("[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    component = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                component = [min(component[a], component[b]) if c in (component[a], component[b]) else c for c in component]
    found = near_duplicates.near_duplicate_components(documents(spark, odd_texts))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()}
    assert got == {k: (len(s), c) for k, (s, c) in enumerate(zip(sets, component))}
    kept = near_duplicates.without_near_duplicates(documents(spark, odd_texts))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(component))


def linked_groups(regions, found=None):
    """The sets of ids that links within regions, and links already found, connect."""
    links = regions.groupBy("region").applyInPandas(near_duplicates._join_regions, "a long, b long")
    rows = (links.unionByName(found) if found is not None else links).collect()
    group = {i: {i} for r in rows for i in (r.a, r.b)}
    for r in rows:
        if group[r.a] is not group[r.b]:
            group[r.a] |= group[r.b]
            for i in group[r.b]:
                group[i] = group[r.a]
    return {frozenset(g) for g in group.values() if len(g) > 1}


@pytest.mark.parametrize("changed, groups", [((0, 6), 6), ((0, 3), 1), ((25, 26), 3)])
def test_large_regions_are_divided_without_losing_links(spark, changed, groups):
    """Groups of copies with a few changed shingles each, one much larger than a
    region, and groups of texts that share most of their shingles but too few to
    be linked, beside chains of texts that are linked only step by step."""
    rng = random.Random(8)
    hashes = lambda n: [rng.getrandbits(60) for _ in range(n)]
    rows = []
    for g in range(groups):
        base = hashes(100)
        for k in range(60 // groups):
            new = rng.randint(*changed)
            rows.append((1, len(rows), sorted(base[new:] + hashes(new))))
        rows += [(1, len(rows) + k, sorted(base[12 * k :] + hashes(12 * k))) for k in range(4)]
    chain = hashes(200)
    rows += [(1, len(rows) + k, sorted(chain[8 * k : 8 * k + 100])) for k in range(12)]
    regions = spark.createDataFrame(rows, "region long, set_id long, shingles array<long>")
    small, found = near_duplicates.divide_regions(regions, 10)
    assert small.groupBy("region").count().agg({"count": "max"}).first()[0] < 25
    assert linked_groups(small, found) == linked_groups(regions)


def test_regions_of_long_texts_hold_fewer_of_them(spark):
    rng = random.Random(9)
    rows = []
    for length in (100, 1400, 2600) * 8:
        base = [rng.getrandbits(60) for _ in range(length)]
        for new in (0, length // 20, length // 3):
            rows.append((1, len(rows), sorted(base[new:] + [rng.getrandbits(60) for _ in range(new)])))
    regions = spark.createDataFrame(rows, "region long, set_id long, shingles array<long>")
    small, found = near_duplicates.divide_regions(regions, 12)
    held = [r[0] for r in small.groupBy("region").agg(F.sum(F.size("shingles")).alias("n")).select("n").collect()]
    assert max(held) <= 3 * 12 * near_duplicates.DOC_SHINGLES < sum(len(r[2]) for r in rows)
    assert linked_groups(small, found) == linked_groups(regions)


def without_repeated_passages(texts):
    """What is left of each text, by comparing every string of 400 bytes."""
    raw = [(t or "").encode() for t in texts]
    seen = Counter(b[k : k + 400] for b in raw for k in range(len(b) - 399))
    expected = {}
    for i, b in enumerate(raw):
        gone = bytearray(len(b))
        for k in range(len(b) - 399):
            if seen[b[k : k + 400]] > 1:
                gone[k : k + 400] = b"\1" * 400
        kept = bytes(c for c, g in zip(b, gone) if not g)
        spans = len(re.findall(b"\1+", bytes(gone)))
        expected[i] = (len(b), sum(gone), spans, hashlib.sha256(kept).hexdigest(), kept)
    return expected


def passages_removed(docs):
    rows = repeated_passages.remove_repeated_passages(docs).collect()
    return {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256, bytes(r.kept)) for r in rows}


def test_repeated_passages_match_brute_force(spark, odd_texts):
    assert passages_removed(documents(spark, odd_texts)) == without_repeated_passages(odd_texts)


def test_a_passage_in_very_many_texts_does_not_meet_in_one_task(spark, odd_texts, monkeypatch):
    passage = " ".join(words(100, 2))
    quotes = [" ".join([*words(40, 300 + k), passage[k % 7 :], *words(40, 600 + k)]) for k in range(120)]
    texts = odd_texts + quotes + ["x y " * (300 + k) for k in range(20)]
    most, compare = 20_000, repeated_passages._compare_sorted

    def compare_few(batches):
        held = Counter()
        for batch in batches:
            for lead, piece in zip(batch["lead"], batch["piece"]):
                held[lead] += len(piece)
            assert max(held.values(), default=0) <= most
            yield from compare(iter([batch]))

    monkeypatch.setattr(repeated_passages, "SORTED_BYTES", most, raising=False)
    monkeypatch.setattr(repeated_passages, "_compare_sorted", compare_few)
    assert passages_removed(documents(spark, texts)) == without_repeated_passages(texts)


def test_repeated_runs_of_lines_stay_once(spark):
    run = "first shared line\nsecond shared line\nthird shared line"
    texts = [f"a\n{run}\nb", f"c\n\n{run}\nd", "first shared line\nalone", None, "", f"{run}\n{run}"]
    got = {r.doc_id: (r.n_removed, r.text) for r in repeated_lines.remove_repeated_lines(documents(spark, texts)).collect()}
    assert got == {0: (0, texts[0]), 1: (3, "c\n\nd"), 2: (0, texts[2]), 3: (0, None), 4: (0, ""), 5: (6, "")}


def test_every_repeated_window_of_lines_goes_and_its_first_place_stays(spark):
    rng = random.Random(5)
    lines = [f"line {k}" for k in range(6)] + [" ".join(words(55, 70 + k)) for k in range(2)]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(12))) for _ in range(60)] + [None, ""]

    def windows(text):
        held = (text or "").split("\n")
        for k in range(len(held)):
            n = next((n for n in (1, 2, 3) if len(" ".join(held[k : k + n]).split()) >= 50), 3)
            if k + n <= len(held) and all(held[k : k + n]):
                yield k, tuple(held[k : k + n])

    seen, repeated = set(), {}
    for i, text in enumerate(texts):
        covered = set()
        for k, window in windows(text):
            if window in seen:
                covered |= set(range(k, k + len(window)))
            seen.add(window)
        repeated[i] = len(covered)
    rows = repeated_lines.remove_repeated_lines(documents(spark, texts)).collect()
    assert all(r.n_removed >= repeated[r.doc_id] for r in rows) and len(rows) == len(texts)
    # A match may reach lines beyond its windows only if they also come earlier.
    assert sum(r.n_removed for r in rows) <= 1.1 * sum(repeated.values())
    assert {line for t in texts for line in (t or "").split("\n")} == {line for r in rows for line in (r.text or "").split("\n")}


@pytest.mark.parametrize("pass_bytes", [1 << 20, 200])
def test_benchmark_search_matches_brute_force(spark, odd_texts, pass_bytes):
    items = [(1, " ".join(odd_texts[0].split()[20:45])), (2, "One, TWO!"), (None, odd_texts[9][:200]), (4, None), (5, "..."), (6, "absent words here")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    patterns = {}
    for item, text in items:
        w = decontamination.words_of(text)
        n = min(10, len(w))
        for k in range(len(w) - n + 1 if w else 0):
            patterns.setdefault(tuple(w[k : k + n]), set()).add("" if item is None else str(item))
    expected = {}
    for i, text in enumerate(odd_texts):
        w, hit, ids = decontamination.words_of(text), set(), set()
        for p, owners in patterns.items():
            for k in range(len(w) - len(p) + 1):
                if tuple(w[k : k + len(p)]) == p:
                    hit |= set(range(k, k + len(p)))
                    ids |= owners
        expected[i] = (len(w), hit, sorted(ids))
    found = decontamination.find_benchmark_text(documents(spark, odd_texts), benchmark, pass_bytes=pass_bytes).collect()
    got = {
        r.doc_id: (r.found.n_words, {k for s, e in zip(r.found.starts, r.found.ends) for k in range(s, e)}, r.found["items"])
        for r in found
    }
    assert got == expected


def test_shards_are_the_smallest_contiguous_split(spark):
    rng = random.Random(5)
    texts = ["x" * rng.randrange(3000) for _ in range(400)] + ["same" * 900] * 20 + [None] * 3
    docs = documents(spark, texts)
    rows = sharding.assign_shards(docs, 5).collect()
    assert len(rows) == len(texts)
    keys = {r.doc_id: r.k for r in docs.select("doc_id", F.xxhash64("text").alias("k")).collect()}
    groups, shard_bytes, shard_of = Counter(), Counter(), {}
    for r in rows:
        groups[keys[r.doc_id]] += r["size"]
        shard_bytes[r["shard"]] += r["size"]
        assert shard_of.setdefault(keys[r.doc_id], r["shard"]) == r["shard"]
    order = sorted(groups)
    assert [shard_of[k] for k in order] == sorted(shard_of.values())
    assert max(shard_bytes.values()) == sharding.smallest_capacity([groups[k] for k in order], 5)
    for shard in shard_bytes:
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))


def test_smallest_capacity_matches_search():
    def shards(sizes, capacity):
        n, room = 1, capacity
        for s in sizes:
            if s > capacity:
                return 99
            if s > room:
                n, room = n + 1, capacity
            room -= s
        return n

    rng = random.Random(2)
    for _ in range(50):
        sizes = [rng.randrange(1, 30) for _ in range(rng.randrange(1, 12))]
        best = next(c for c in range(1, 400) if shards(sizes, c) <= 3)
        assert sharding.smallest_capacity(sizes, 3) == best


def test_mix_meets_targets_and_reruns_agree(spark):
    rng = random.Random(3)
    texts = [" ".join(["w"] * rng.randrange(1, 60)) for _ in range(600)] + [None, ""]
    source = {i: [None, "a", "b", "c"][i % 4] for i in range(602)}
    docs = documents(spark, texts, source=source)
    mixed = mixing.mixed_documents(docs)
    taken = Counter()
    for r in mixed.collect():
        taken[r.source] += len((r.text or "").split())
    sizes = Counter()
    for i, t in enumerate(texts):
        sizes[source[i]] += len((t or "").split())
    for name, target in mixing.source_targets(sizes).items():
        assert abs(taken[name] - target) <= 30
    assert max(Counter(r.doc_id for r in mixed.collect()).values()) <= 2
    assert sorted(r.doc_id for r in mixed.collect()) == sorted(r.doc_id for r in mixing.mixed_documents(docs.repartition(3)).collect())


def test_flow_prefers_fresh_words_of_overlapping_sources():
    patterns = {("a",): 100, ("a", "b"): 100, ("b",): 10}
    assert mixing.route_words(patterns, {"a": 100, "b": 110}) == {("a",): 100, ("a", "b"): 100, ("b",): 10}
    assert sum(mixing.route_words(patterns, {"a": 400, "b": 400}).values()) == 420


def test_language_is_learned_from_rows_that_are_not_held_out(spark):
    rng = random.Random(1)
    syllables = {"aa": ["la", "mi", "no"], "bb": ["kr", "zt", "vu"]}
    texts, lang = [], {}
    for i in range(300):
        lang[i] = "aa" if i % 2 else "bb"
        texts.append(" ".join("".join(rng.choices(syllables[lang[i]], k=3)) for _ in range(30)))
    texts += [None, "", "123 !"]
    rows = language.identify_languages(documents(spark, texts, lang=lang)).collect()
    assert all(r.lang_pred == lang[r.doc_id] for r in rows if r.held_out and r.doc_id < 300)
    assert {(r.lang_pred, r.score) for r in rows if r.doc_id >= 300} == {("und", 0.0)}
    assert any(r.held_out for r in rows) and all(0 <= r.score <= 1 for r in rows)


def test_quality_separates_symbol_spam(spark):
    good = [" ".join(words(80, i)) for i in range(150)]
    bad = [" ".join(w + "###" for w in words(80, 1000 + i)) for i in range(30)]
    texts = good + bad + [None, "", "short text", "again and again " * 30]
    labels = spark.createDataFrame([(i, int(i < 150), 0) for i in range(0, 180, 2)], "doc_id long, quality int, toxic int")
    rows = {r.doc_id: r.judged for r in quality.judge_quality_of(documents(spark, texts), labels).collect()}
    assert all(rows[i].kept for i in range(150)) and not any(rows[i].kept for i in range(150, 184))
    assert [rows[i].base_failed for i in range(180, 184)] == [True] * 4
    assert rows[183].n_repeat_words == 90 and rows[181].n_words == 0
    unlabelled = quality.judge_quality_of(documents(spark, texts), labels.limit(0)).where("judged.kept").count()
    assert unlabelled == 180


def test_urls_follow_rules_then_words(spark):
    cases = {
        "https://a.B.org/x?y=org": ("a.b.org", "/x", "org/", "allow"), "http://www.example.org/en/12": ("www.example.org", "/en/12", "example.org/en/1", "block"),
        "http://x.com/de/": ("x.com", "/de/", "com/de/", "block"), "http://casinos.net/a": ("casinos.net", "/a", None, "allow"),
        "http://my-casino.net/a": ("my-casino.net", "/a", None, "block"), "http://free.net": ("free.net", "", None, "allow"),
        "http://free.net/bets#q": ("free.net", "/bets", None, "block"), "nourl": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(k, u, "rule") for k, u in enumerate(cases)], "page_id long, url string, rule string")
    got = urls.judge_urls(pages).orderBy("page_id").collect()
    assert [(r.host, r.path, r["rule"], r.verdict) for r in got] == list(cases.values())


@pytest.mark.parametrize("url, blocked", [
    ("https://farm.example.com/en/1?page=2&ref=x", False), ("https://x.example.com/free", False), ("https://x.example.com/track/win", False),
    ("https://example.com/farm-x?free=1", False), ("https://x-track.example.com/", False), ("https://free.example.com/?ref=x", False),
    ("https://free.example.com/adult-education", False), ("https://news.example.com/free-loans-advice", False),
    ("https://adult-education.example.com/", False), ("https://example.com/help/report-spam", False), ("https://example.com/small-ads", False),
    ("https://essex.example.com/free-adults", False), ("https://example.com/sex-education", False), ("ads", False),
    ("https://ads-track.example.com/?ref=x", True), ("https://ADS.example.com", True), ("https://free.example.com/bets", True),
    ("https://adult-dating.example.com/", True), ("https://example.com/cheap_pills", True), ("https://example.com/bets/bets", False),
    ("https://example.com/a?to=casino", True),
])
def test_words_block_alone_if_strict_and_together_if_soft(url, blocked):
    assert urls.UrlJudge({}, urls.URL_TERMS, urls.SOFT_LIMIT).blocked_by_words(url) == blocked


def test_word_hits_equal_a_plain_search(spark):
    draw = random.Random(3)
    words = [*urls.URL_TERMS, "news", "en", "x1", "farm", "ü"]
    cases = [
        f"http://{draw.choice(words)}{draw.choice('-.')}{draw.choice(words)}.net/{draw.choice(words)}{draw.choice(['', '-', '_', 's'])}{draw.choice(words)}"
        for _ in range(2000)
    ]
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id long, url string")
    got = {r.page_id: r.verdict for r in urls.judge_urls(pages, rules={}).collect()}
    for k, url in enumerate(cases):
        host = url.split("/")[2]
        hits = {t: w for t, w in urls.URL_TERMS.items() if re.search(rf"(?<![^\W_]){re.escape(t)}(?![^\W_])", url)}
        in_host = any(w == urls.STRICT_IN_HOST and re.search(rf"(?<![^\W_]){re.escape(t)}(?![^\W_])", host) for t, w in hits.items())
        soft = sum(w for w in hits.values() if w < urls.STRICT_IN_HOST)
        assert (got[k] == "block") == (urls.STRICT in hits.values() or in_host or soft >= urls.SOFT_LIMIT), url
    assert urls.judge_urls(pages.limit(0)).count() == 0


def test_main_text_of_a_page_with_everything_around_it(spark):
    page = """<html><head><title>T</title><script>var a="<p>no</p>";</script></head><body><header>Site name</header>
    <nav><a href=/>Home</a></nav><main><h1>Big &amp; small</h1><p>First line<br>goes on&nbsp;here.<p>Second <b>bold</b> part.</p>
    <aside>Other news of the day</aside></main><div class="comments"><p>Nice words, I agree with all of them.</p></div>
    <form>Your name</form><footer>Imprint</footer></body></html>"""
    pages = spark.createDataFrame([(1, "u", page, "t"), (2, None, None, "t"), (3, "u", "", "t")], "page_id long, url string, html string, text string")
    got = {r.page_id: (r.text, r.n_chars) for r in html.extract_main_text(pages).collect()}
    text = "Big & small\nFirst line goes on here.\nSecond bold part."
    assert got == {1: (text, len(text)), 2: ("", 0), 3: ("", 0)}


@pytest.mark.parametrize("before", [
    "<head><title>T</title><meta charset=utf-8><body>", "<head><title>T</title>", "<head><title>T</title></head><body>",
    "<body><svg/>", '<body><svg class="icon" />', "<body><svg><path d='M0 0'/>", "<body><svg><g><svg/><text>Label</text></g></svg>",
    "<body><svg><style>a{}</style><foreignObject><p>Label</p></foreignObject></svg>", "<body><svg><script href='a'/></svg>",
])
def test_open_heads_and_drawings_do_not_hide_the_article(before):
    article = "<article><p>The article has a first part.</p><svg><text>Label</text></svg><p>And it has a second part.</p></article>"
    text = html.main_text(f"<html>{before}{article}</html>", html.train_block_tree())
    assert text == "The article has a first part.\nAnd it has a second part."


def test_empty_tables(spark):
    none = documents(spark, [])
    benchmark = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for result in (
        near_duplicates.without_near_duplicates(none), repeated_passages.remove_repeated_passages(none),
        repeated_lines.remove_repeated_lines(none), decontamination.without_benchmark_text(none, benchmark),
        sharding.assign_shards(none), mixing.mixed_documents(none), language.identify_languages(none),
        quality.judge_quality_of(none, labels),
    ):
        assert result.count() == 0
