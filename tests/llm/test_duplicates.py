"""Exact and near duplicates against brute force, on made-up texts."""

import random
import re

import numpy as np

from railpulse.llm import exact_dedup
from railpulse.llm.components import components
from railpulse.llm.exact_dedup import contains, delete, exact_duplicates, insert
from railpulse.llm.near_dedup import near_duplicates

ODD = [(900, None), (901, ""), (902, " \t\n"), (903, "one two"), (904, "One  two"), (905, "one"), (906, "x" * 300_000)]


def variants(n: int) -> list[tuple[int, str]]:
    """Texts of one origin with different words changed, next to unrelated ones."""
    rng = random.Random(5)
    words = [f"w{rng.randrange(10**6)}" for _ in range(120)]
    rows = []
    for i in range(n):
        text = list(words) if i % 3 else [f"v{rng.randrange(10**6)}" for _ in range(rng.randrange(1, 80))]
        for k in rng.sample(range(len(text)), min(len(text), rng.randrange(0, 7))):
            text[k] = f"e{rng.randrange(10**6)}"
        rows.append((i, " ".join(text)))
    return rows


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_brute_force(documents):
    rows = variants(240) + [(400, variants(2)[1][1].upper())] + ODD
    sets = {i: shingles(t) for i, t in rows}
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if group[a] != group[b] and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    got = {r.doc_id: r for r in near_duplicates(documents(rows + [(None, "no id")])).collect()}
    assert {i: r.component_id for i, r in got.items()} == group
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(s) for i, s in sets.items()}
    assert all(r.kept == (r.doc_id == r.component_id) for r in got.values())


def test_exact_duplicates_equal_brute_force(documents):
    rng = random.Random(3)
    rows = [(i, rng.choice(["a b", "a  b", "a\tb ", "A b", "c", f"own {i}"])) for i in range(300)] + ODD
    plain = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t in rows}
    same = {t: sorted(i for i in plain if plain[i] == t) for t in plain.values()}
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_duplicates(documents(rows), batches=3).collect()}
    assert got == {i: (same[t][0], len(same[t]), i == same[t][0]) for i, t in plain.items()}


def test_empty_tables_have_no_groups(documents):
    assert near_duplicates(documents([])).count() == 0
    assert exact_duplicates(documents([])).count() == 0


def test_index_forgets_deleted_documents_and_grows(spark, documents):
    first = exact_dedup.digests(documents([(i, f"text {i % 50}") for i in range(60)]), 2).checkpoint()
    index = exact_dedup.with_inserted(None, first)
    more = exact_dedup.digests(documents([(100 + i, f"text {i}") for i in range(2000)]), 2).checkpoint()
    index = exact_dedup.with_inserted(index, more)  # forty times the digests: both filters run full
    assert exact_dedup.groups(index).count() == 50
    gone = spark.createDataFrame([(i,) for i in (*range(60), *range(100, 110), 7777)], "doc_id bigint")
    index = exact_dedup.with_deleted(index, gone)
    assert exact_dedup.groups(index).count() == 0 and index.members.count() == 1990
    again = exact_dedup.with_inserted(index, exact_dedup.digests(documents([(5000, "text 3"), (5001, "text 30")]), 2).checkpoint())
    assert {r.keep_id for r in exact_dedup.groups(again).collect()} == {130}


def test_cuckoo_filter_has_no_false_negatives():
    random_ = np.random.default_rng(1)
    bins, prints = random_.integers(0, 2**32, 3000), random_.integers(1, 2**16, 3000).astype(np.uint16)
    table = np.zeros((1024, 4), np.uint16)
    assert insert(table, bins, prints) and contains(table, bins, prints).all()
    delete(table, bins[:1500], prints[:1500])
    assert contains(table, bins[1500:], prints[1500:]).all() and (table > 0).sum() == 1500
    assert not insert(np.zeros((512, 4), np.uint16), bins, prints)


def test_components_of_a_long_chain_and_a_hub(spark):
    edges = [(i, i + 1) for i in range(100, 180)] + [(5, i) for i in range(200, 260)] + [(7, 7)]
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert got == {**{i: 100 for i in range(100, 181)}, 5: 5, **{i: 5 for i in range(200, 260)}}
