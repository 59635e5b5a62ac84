"""The audits of filters and of sources against plain counting."""

import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from samples import ODD_TEXTS, documents, prose

from diffract.llm import source_divergence
from diffract.llm.filter_audit import audit, bit_counts
from diffract.llm.source_divergence import divergence, parts_per_unit, run_distance, runs


def plain_audit(rows, labels):
    """Run every order of the filters over ``(doc_id, text, source)``."""
    fails = []
    for i, (key, text, _) in enumerate(rows):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails.append({
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
            "E": any(other < key and (t or "") == text for other, t, _ in rows),
        })
    result, shapley = {}, Counter()
    for part in {s or "" for _, _, s in rows}:
        for order in map("".join, permutations("ABCDE")):
            left = [i for i, r in enumerate(rows) if (r[2] or "") == part]
            everyone = list(left)
            for step, name in enumerate(order, 1):
                gone = [i for i in left if fails[i][name]]
                earlier = set(everyone) - set(left)
                left = [i for i in left if not fails[i][name]]
                marks = [labels.get(rows[i][0], (None, None)) for i in gone]
                result[part, order, step] = [
                    len(left), len(gone), sum(fails[i][name] for i in earlier),
                    sum(fails[i][name] and sum(fails[i].values()) == 1 for i in everyone),
                    sum(q == 1 for q, _ in marks), sum(t == 1 for _, t in marks),
                ]
                shapley[part, name] += len(gone)
    return {key: (*value, shapley[key[0], key[1][key[2] - 1]]) for key, value in result.items()}


def test_filter_audit_equals_running_every_order(spark):
    texts = ODD_TEXTS + [prose(i, 150 + 20 * i) + " #" * (i % 3 == 0) for i in range(12)] + [prose(5, 400, ["Ab", "cd"]), None, ""]
    docs = documents(spark, texts)
    rows = [(r.doc_id, r.text, r.source) for r in docs.collect()]
    labels = {i: (i % 2, int(i % 3 == 0)) for i in range(0, len(rows), 2)} | {1: (None, 1), 999: (1, 1)}
    table = spark.createDataFrame([(k, *v, "x") for k, v in labels.items()], "doc_id long, quality int, toxic int, part string")
    found = {(r.part, r.filter_order, r.step): tuple(r[3:]) for r in audit(docs, table).collect()}
    assert found == plain_audit(rows, labels)


def test_filter_audit_of_empty_tables_and_rows_without_id(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit(documents(spark, []), labels).count() == 0
    rows = [(None, "x", "s"), (None, "x", "s"), (3, "x", "s"), (3, "x", "s"), (4, "x", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert {r.removed for r in audit(docs, labels).where("step = 1 and filter_order like 'E%'").collect()} == {1}


def test_bit_counts_of_random_words():
    for n in (0, 1, 2, 3, 4, 100, 1000):
        words = np.random.default_rng(n).integers(0, 1 << 32, n, dtype=np.uint32)
        assert bit_counts(words).tolist() == [int((words >> np.uint32(i) & 1).sum()) for i in range(32)]


def plain_divergence(rows, least, top):
    """Compare every term of ``(text, lang, source)``."""
    counts, found, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        text, lang, source = text or "", lang or "", source or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        sources[lang].add(source)
        counts[lang, source].update(terms)
        found[lang].update(set(terms))
    result = set()
    for lang, names in sources.items():
        kept = [t for t, n in found[lang].items() if n >= least]

        def frequencies(count):
            total = sum(count[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 5) // total for t in kept}

        p = {s: frequencies(counts[lang, s]) for s in names}
        q = frequencies(sum((counts[lang, s] for s in names), Counter()))
        for s in names:
            pairs = [(-sum(abs(p[s][t] - p[o][t]) for t in kept), o.encode()) for o in names - {s}]
            terms = [(q[t] - p[s][t], t.encode()) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                result |= {(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(items, 1)}
    return result


@pytest.mark.parametrize("block", [1 << 18, 20])
def test_divergence_equals_comparing_every_term(spark, monkeypatch, block):
    monkeypatch.setattr(source_divergence, "BLOCK_COUNTS", block)
    words = "Straße naïve éa ÉA don't semi-final x1y über alles the The of and 字 😀 river stone light".split()
    texts = ODD_TEXTS + [prose(i, 40 + i, words[i % 7 :]) for i in range(60)]
    rows = [
        (x, (None, "", "en", "de")[i % 4 if i % 3 else 2], (None, "a", "b", "ü", "", "z" * 40)[i % 6]) for i, x in enumerate(texts)
    ]
    rows += [("only rare words here", "fr", "a"), (None, "fr", "b"), ("", "en", "silent")]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "text string, lang string, source string, n int, term string")
    found = [tuple(r) for r in divergence(docs, least_documents=4, top_terms=5).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_divergence(rows, 4, 5)


def test_divergence_of_an_empty_table(spark):
    assert divergence(documents(spark, [])).count() == 0


def test_runs_and_exact_parts():
    draw = np.random.default_rng(3)
    a, b = (np.repeat(draw.integers(0, 4, 50), draw.integers(1, 9, 50))[:120] for _ in range(2))
    assert run_distance(runs(a), runs(b)) == int(np.abs(a - b).sum())
    n, total = np.array([1, 7, 123456789012345]), 987654321098765
    assert parts_per_unit(n, total).tolist() == [1 + 10**9 * int(x) // total for x in n]
