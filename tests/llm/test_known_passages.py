import hashlib
import random
import re

import pytest

from tripflow.llm.known_passages import SuffixAutomaton, remove_known_passages

DOCS = "doc_id long, text string, words string, start int"


def brute_force(docs, window=50):
    split = [(doc, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for doc, text in docs]
    first = {}
    for doc, words in split:
        for k in range(len(words) - window + 1):
            run = tuple(words[k : k + window])
            first[run] = min(doc, first.get(run, doc))
    out = []
    for doc, words in split:
        gone = set()
        for k in range(len(words) - window + 1):
            if first[tuple(words[k : k + window])] < doc:
                gone.update(range(k, k + window))
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        out.append((doc, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return sorted(out)


def removed(spark, docs, **options):
    table = spark.createDataFrame([(*d, "extra", 1) for d in docs], DOCS).repartition(3)
    rows = remove_known_passages(table, **options).drop("kept").collect()
    return sorted((tuple(r) for r in rows), key=lambda r: (r[0] is not None, r))


@pytest.mark.parametrize("streamed_texts", [2, 1000])
def test_removed_words_equal_brute_force(spark, streamed_texts):
    draw = random.Random(streamed_texts)

    def prose(n):
        return [f"w{draw.randint(0, 5000)}" for _ in range(n)]

    passages = [prose(n) for n in (49, 50, 51, 80, 300)]
    docs = []
    for doc in range(60):
        words = prose(draw.randint(0, 150))
        for passage in draw.sample(passages, draw.randint(0, 3)):
            words += passage[draw.randint(0, 2) :] + prose(draw.choice([0, 1, 40]))
        docs.append((draw.randint(0, 10**12) * 100 + doc, " ".join(words)))
    docs += [(k, docs[k][1].replace(" ", "\n", 3)) for k in range(20)]  # copies before and after
    near = docs[5][1].split()
    near[len(near) // 2] = "edited"
    docs += [(10**15, " ".join(near)), (10**15 + 1, None), (10**15 + 2, ""), (10**15 + 3, "same " * 120), (50, "same " * 70)]
    docs += [(10**15 + 4, " ".join(prose(60_000) + passages[4]))]
    assert removed(spark, docs, streamed_texts=streamed_texts) == brute_force(docs)


def test_repeated_ids_null_ids_and_no_documents(spark):
    text = " ".join(f"é{k}" for k in range(60))
    assert [r[:3] for r in removed(spark, [(1, text), (1, text), (1, text + " x")])] == [(1, 60, 0), (1, 60, 0), (1, 61, 0)]
    assert [r[:3] for r in removed(spark, [(-5, text), (None, text)])] == [(None, 60, 0), (-5, 60, 60)]
    assert removed(spark, []) == []


def test_automaton_finds_all_common_runs():
    draw = random.Random(2)
    for _ in range(200):
        own, other = ([draw.choice([b"a", b"b", b"c"]) for _ in range(draw.randint(0, 25))] for _ in range(2))
        automaton = SuffixAutomaton()
        automaton.add(own[:10])
        automaton.add(own[10:])
        held = {tuple(part[k : k + 4]) for part in (own[:10], own[10:]) for k in range(len(part) - 3)}
        expected = {j for k in range(len(other) - 3) if tuple(other[k : k + 4]) in held for j in range(k, k + 4)}
        assert {j for s, e in automaton.common_spans(other, 4) for j in range(s, e)} == expected
