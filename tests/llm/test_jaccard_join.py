"""Near-duplicate groups against a comparison of all pairs."""

import pytest
from pyspark.sql import functions as F
from samples import ODD_TEXTS, documents, prose, words

from diffract.llm import jaccard_join, linking, signature_join
from diffract.llm.components import connected_components


def brute_force(texts, size, percent):
    sets = [
        {tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set() for w in map(words, texts)
    ]
    group = list(range(len(texts)))
    for a, x in enumerate(sets):
        for b, y in enumerate(sets[:a]):
            if x and y and 100 * len(x & y) >= percent * len(x | y):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    return {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


def near_copies(n, changes):
    """Copies of one text, copy ``i`` with ``changes(i)`` of its words replaced."""
    texts = []
    for i in range(n):
        w = prose(9, 200).split()
        for k in range(changes(i)):
            w[(37 * k + i) % 200] = f"new{i}"
        texts.append(" ".join(w))
    return texts


@pytest.mark.parametrize("method", [jaccard_join, signature_join])
@pytest.mark.parametrize("size, percent", [(3, 90), (4, 80), (5, 80)])
def test_groups_equal_those_of_all_pairs(spark, method, size, percent):
    texts = ODD_TEXTS + near_copies(60, lambda i: i // 4) + [prose(100 + i, 12) for i in range(20)]
    found = method.near_duplicates(documents(spark, texts), size, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_force(texts, size, percent)


@pytest.mark.parametrize("method", [jaccard_join, signature_join])
def test_groups_need_few_comparisons_a_member(spark, method, monkeypatch):
    compared = []
    verify = linking.verified_pairs
    monkeypatch.setattr(linking, "verified_pairs", lambda d, pairs, *a: compared.append(pairs.count()) or verify(d, pairs, *a))
    texts = near_copies(200, lambda i: i % 3)
    found = method.near_duplicates(documents(spark, texts), 5, 80)
    assert found.where("component_id = 0").count() == 200
    assert sum(compared) < 200 * 12  # all pairs would be 19,900


def test_signatures_are_compared_once_a_pair(spark, monkeypatch):
    """Texts around one passage share many keys; what is compared in each must be little."""
    stored, write = {}, linking.write_and_read
    monkeypatch.setattr(linking, "write_and_read", lambda df, path: stored.setdefault(path.split("/")[-1], df.columns) and write(df, path))
    texts = [prose(9, 150) + " " + prose(200 + i // 2, 40 + i % 2) for i in range(80)]
    found = signature_join.near_duplicates(documents(spark, texts), 4, 80).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_force(texts, 4, 80)
    assert "keys1" in stored and not any("signature" in columns for columns in stored.values())


def test_texts_around_one_passage_are_not_all_compared(spark, monkeypatch):
    met, write = [], linking.write_and_read

    def count(df, path):
        stored = write(df, path)
        if "keys" in path.split("/")[-1]:
            keys = stored.groupBy("key").agg(F.expr("count_if(minor) * count_if(pivot)").alias("n"))
            met.append(keys.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0])
        return stored

    monkeypatch.setattr(linking, "write_and_read", count)
    texts = [prose(9, 140) + " " + prose(200 + i - i % 50 // 49, 60) for i in range(300)]
    found = signature_join.near_duplicates(documents(spark, texts), 4, 80).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_force(texts, 4, 80)
    assert sum(met) < 300 * 150, met


@pytest.mark.parametrize("method", [jaccard_join, signature_join])
def test_empty_table(spark, method):
    assert method.near_duplicates(documents(spark, []), 5, 80).count() == 0


def test_one_document_of_each_group_is_kept(spark):
    found = signature_join.near_duplicates(documents(spark), 4, 80).collect()
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)
    assert {r.doc_id for r in found if not r.kept} == {1, 2, 3, 10}


def test_components_of_a_long_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(0, 50)] + [(100, i) for i in range(101, 140)] + [(7, 7), (3, 2)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(51)} | {i: 100 for i in range(100, 140)}
