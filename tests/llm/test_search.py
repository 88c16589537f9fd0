import math
import random
import re
from collections import Counter

from tripflow.llm.search import search_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, terms string, score double"
ITEMS = "item_id long, text string, rank string"


def terms_of(text):
    return TERM.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def brute_force(docs, items, top=10):
    counted = [(doc, Counter(terms_of(text))) for doc, text in docs]
    n_docs, total = sum(1 for _, c in counted if c), sum(c.total() for _, c in counted)
    out = set()
    for item, text in items:
        scores = []
        for doc, counts in counted:
            m = 25 + 75 * counts.total() * n_docs // max(1, total)
            score = 0
            for term in terms_of(text):
                if tf := counts[term]:
                    df = sum(1 for _, c in counted if c[term])
                    w = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
                    score += w * (1_000_000_000 * tf // (1000 * tf + 8 * m))
            if score > 0:
                scores.append((-score, doc))
        out |= {(item, k, doc, -score) for k, (score, doc) in enumerate(sorted(scores)[:top], 1)}
    return out


def found(spark, docs, items, **options):
    docs = spark.createDataFrame([(*d, "extra", 1.0) for d in docs], DOCS).repartition(3)
    items = spark.createDataFrame([(*i, "extra") for i in items], ITEMS)
    rows = [tuple(r) for r in search_documents(docs, items, **options).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_best_documents_equal_a_full_scoring(spark):
    draw = random.Random(5)
    words = [f"w{k}" for k in range(40)] + ["Été", "42", "X"]
    docs = [(k, " ".join(draw.choices(words, k=draw.randint(1, 60)))) for k in range(300)]
    docs += [(k + 1000, docs[k][1]) for k in range(0, 100, 3)]  # ties
    docs += [(2000, None), (2001, ""), (2002, "?! ..."), (2003, "w1 " * 30_000)]
    items = [(k, "-".join(draw.choices(words, k=draw.randint(1, 12)))) for k in range(25)]
    items += [(90, None), (91, "unknown"), (92, "")]
    expected = brute_force(docs, items)
    assert found(spark, docs, items) == expected
    # A sketch of two values bounds badly, but loses nothing.
    assert found(spark, docs, items, width=2) == expected


def test_few_repeated_and_null_rows(spark):
    assert found(spark, [(1, "a b")], [(7, "a"), (7, "a")]) == brute_force([(1, "a b")], [(7, "a")])
    assert {r[:3] for r in found(spark, [(None, "a b"), (1, "a b"), (1, "a b")], [(7, "B")])} == {(7, 1, None), (7, 2, 1), (7, 3, 1)}
    assert found(spark, [], [(1, "a")]) == found(spark, [(1, "a")], []) == set()
