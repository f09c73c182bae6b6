"""Common lines, periodic runs and hard negatives against brute force, on made-up rows."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from railpulse.llm import hard_negatives as mining
from railpulse.llm.jobs import repetition_report
from railpulse.llm.line_dedup import LOWER, TRIMMED, UPPER, without_common_lines
from railpulse.llm.periodic_runs import periodic_runs

ODD = [(900, None), (901, ""), (902, " \t\n"), (902, " \t\n"), (None, "no id"), (904, "x" * 300_000), (905, "one")]


@pytest.mark.parametrize("broadcast_rows", [1000, 0])
def test_common_lines_equal_brute_force(documents, broadcast_rows):
    rng = random.Random(4)
    pool = ["Menu", " menu\t", "MENÜ", "menü", "É a", "é a", "Home > News", "", "  ", "Kk", "Kk", "two\x0b"]
    rows = [(i, "\n".join(rng.choice(pool) if rng.random() < 0.6 else f"own {i} {k}" for k in range(rng.randrange(1, 9)))) for i in range(60)]
    rows += ODD + [(906, "menu\n" * 20_000 + "end")] + rows[:2]
    key = lambda line: line.strip(TRIMMED).translate(str.maketrans(UPPER, LOWER))
    held = [k for _, t in rows for k in {key(line) for line in (t or "").split("\n")}]
    gone = lambda line: len(key(line)) >= 2 and held.count(key(line)) >= 5
    want = []
    for i, t in rows:
        lines = (t or "").split("\n")
        kept = [line for line in lines if not gone(line)]
        want.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    got = without_common_lines(documents(rows), min_documents=5, min_length=2, broadcast_rows=broadcast_rows).collect()
    order = lambda r: (r[0] is None, r[0] or 0, r[3])
    assert sorted(map(tuple, got), key=order) == sorted(want, key=order)


def brute_runs(words):
    out = set()
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            size = j + q - i
            if size >= max(6, 4 * q) and not any(words[i + r : i + size] == words[i : i + size - r] for r in range(1, q)):
                out.add((i, size, q))
            i = max(j, i) + 1
    return sorted(out)


def test_periodic_runs_equal_brute_force(documents):
    rng = random.Random(6)
    rows = []
    for i in range(150):
        words = []
        while len(words) < rng.choice([3, 40, 80]):
            unit = [rng.choice("abAB") for _ in range(rng.randrange(1, 5))]
            words += (unit * rng.randrange(1, 9))[: rng.randrange(1, 30)] if rng.random() < 0.5 else [rng.choice("abcdef")]
        rows.append((i, rng.choice([" ", "\n\t"]).join(words)))
    rows += ODD + [(907, "on and on " * 5000)]
    got = sorted(periodic_runs(documents(rows)).collect(), key=lambda r: (r.doc_id is None, r.doc_id))
    for (_, text), r in zip(sorted(rows, key=lambda r: (r[0] is None, r[0])), got, strict=True):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        want = brute_runs(words) if len(words) < 1000 else [(0, 15000, 3)]
        inside = {k for start, size, q in want for k in range(start + q, start + size)}
        assert (r.n_words, [tuple(x) for x in r.runs]) == (len(words), want)
        assert r.collapsed == " ".join(w for k, w in enumerate(words) if k not in inside)


def test_repetition_report_takes_the_run_with_most_periods(documents):
    rows = [(1, "a b " * 4 + "c " + "d " * 7 + "e " + "f " * 7), (2, "no repetition here"), (3, None)]
    got = {r.doc_id: tuple(r)[1:6] for r in repetition_report(documents(rows)).collect()}
    assert got == {1: (3, 9, 7, 1, 7000), 2: (0, None, None, None, None), 3: (0, None, None, None, None)}


def test_hilbert_curve_moves_one_cell_at_a_time():
    for dims, bits in ((2, 3), (3, 2)):
        cells = np.stack(np.meshgrid(*[np.arange(2**bits)] * dims, indexing="ij"), -1).reshape(-1, dims)
        order = np.lexsort(mining.hilbert_keys(cells, bits).T[::-1])
        assert (np.abs(np.diff(cells[order], axis=0)).sum(axis=1) == 1).all()


def test_score_bounds_hold_every_score_of_a_block():
    rng = np.random.default_rng(2)
    block, anchors = rng.normal(size=(50, 6)), rng.normal(size=(9, 6))
    low, high = mining.score_bounds(anchors, block.min(0)[None], block.max(0)[None])
    scores = anchors @ block.T
    assert (low[:, 0] <= scores.min(1)).all() and (scores.max(1) <= high[:, 0]).all()


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(mining, "BLOCK_ROWS", 16)
    monkeypatch.setattr(mining, "ANCHOR_ROWS", 3)
    monkeypatch.setattr(mining, "PAGE_BLOCKS", 4)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(4, 5)) / 3
    rows = [(i, int(rng.integers(0, 3)), (centres[i % 4] + rng.normal(size=5) / 20).astype("f4").tolist()) for i in range(200)]
    rows += [(300 + i, i % 3, [0.5] * 5) for i in range(12)]  # ties
    plain = {i: (label, v) for i, label, v in rows}
    rows += rows[:3] + [(400, None, [1.0] * 5), (401, 1, None), (402, 1, [1.0, None]), (403, 1, [float("nan")] * 5),
                        (404, 2, [float("inf")] * 5), (None, 1, [1.0] * 5), (310, 9, [0.1] * 5)]
    rows.append((501, 1, [0.9]))  # a shorter vector
    plain[501] = (1, [0.9, 0, 0, 0, 0])
    vectors = spark.createDataFrame([(*r, 7) for r in rows], "vec_id bigint, label int, embedding array<float>, score int")
    ids = sorted(plain)
    whole = {i: np.floor(256 * np.array(plain[i][1], "f4").astype(float)).astype(int) for i in ids}
    want = []
    for a in (i for i in ids if i % 10 == 0):
        score = {i: int(whole[i] @ whole[a]) for i in ids}
        ranked = sorted(ids, key=lambda i: (-score[i], i))
        for p in [i for i in ranked if plain[i][0] == plain[a][0] and i != a][:5]:
            fits = [i for i in ranked if plain[i][0] != plain[a][0] and 80 * score[p] <= 100 * score[i] <= 100 * score[p]]
            want += [(a, p, k, i, score[p], score[i]) for k, i in enumerate(fits[:5], 1)]
    got = mining.hard_negatives(vectors, F.col("vec_id") % 10 == 0)
    assert len(want) > 200 and sorted(map(tuple, got.collect())) == sorted(want)
    assert mining.hard_negatives(vectors.where("false"), F.lit(True)).count() == 0


def test_empty_table_gives_no_rows(documents):
    assert without_common_lines(documents([])).count() == 0 and periodic_runs(documents([])).count() == 0
