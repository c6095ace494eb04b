"""Near-duplicate groups against brute force, and repeated passages. All texts are made up."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from tillroll.llm.groups import group_links
from tillroll.llm.line_dedup import drop_repeated_passages, line_chunks
from tillroll.llm.near_duplicates import drop_near_duplicates, near_duplicates
from tillroll.llm.superminhash import signatures
from tillroll.llm.words import mix

SCHEMA = "doc_id long, text string, n_shingles string"


def _runs(text: str | None, words: int) -> frozenset:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    found = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return frozenset(tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))) if found else frozenset()


def _brute_force(docs: list[tuple[int, str | None]], words: int) -> dict[int, int]:
    group = {i: i for i, _ in docs}
    sets = {i: _runs(t, words) for i, t in docs}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return group


def _corpus() -> list[tuple[int, str | None]]:
    rng = random.Random(5)
    docs: list[tuple[int, str | None]] = [(900, None), (901, ""), (902, " \n\t"), (903, "one"), (904, "ONE "), (905, "two words")]
    docs += [(906, "Two\u00a0words"), (907, "two\vwords"), (908, "É É É É É"), (909, "é é é é é")]
    for base in range(12):
        text = [f"w{rng.randint(0, 400)}" for _ in range(rng.randint(20, 120))]
        for copy in range(rng.randint(1, 9)):
            own = list(text)
            for _ in range(rng.randint(0, 4)):
                own[rng.randrange(len(own))] = f"edit{rng.random()}"
            docs.append((base * 10 + copy, " ".join(own)))
    return docs


@pytest.mark.parametrize("words", [4, 5])
def test_groups_equal_brute_force(spark, words):
    docs = _corpus()
    df = spark.createDataFrame([(i, t, "clash") for i, t in docs], SCHEMA).repartition(5)
    rows = near_duplicates(df, words).collect()
    assert {r.doc_id: r.component_id for r in rows} == _brute_force(docs, words)
    assert {r.doc_id: r.n_shingles for r in rows} == {i: len(_runs(t, words)) for i, t in docs}
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_large_groups_are_split_over_cells(spark, monkeypatch):
    monkeypatch.setattr("tillroll.llm.near_duplicates.BLOCK", 4)
    words = [f"w{i}" for i in range(80)]
    docs = [(i, " ".join([*words, f"end{i}"])) for i in range(40)]
    rows = near_duplicates(spark.createDataFrame([(*d, "") for d in docs], SCHEMA)).collect()
    assert {r.component_id for r in rows} == {0}


def test_repeated_rows_and_empty_table(spark):
    df = spark.createDataFrame([(1, "a b c d e f", ""), (1, "a b c d e f", ""), (1, "other", ""), (2, "a b c d e f", "")], SCHEMA)
    assert sorted(tuple(r)[::2] for r in near_duplicates(df).collect()) == [(1, 1), (1, 1), (1, 1), (2, 1)]
    assert near_duplicates(df.limit(0)).count() == 0
    assert drop_near_duplicates(df).columns == df.columns
    assert {r.doc_id for r in drop_near_duplicates(df).collect()} == {1}


def test_one_row_of_each_group_stays(spark):
    text, near = " ".join(f"w{i}" for i in range(60)), " ".join(f"w{i}" for i in range(58))
    lone = " ".join(f"v{i}" for i in range(60))
    rows = [(1, text), (1, text), (2, near), (2, "unique"), (None, near), (None, lone), (None, lone + " x"), (3, None), (3, "")]
    left = drop_near_duplicates(spark.createDataFrame([(*r, "") for r in rows], SCHEMA)).collect()
    left = [(r.doc_id, r.text) for r in left]
    assert sum(r in left for r in [(None, lone), (None, lone + " x")]) == 1 and len(left) == 5
    assert {(1, text), (2, "unique"), (3, None), (3, "")} <= set(left)


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(1)
    common, own = mix(rng.integers(0, 1 << 60, 800)), mix(rng.integers(0, 1 << 60, (2, 100)))
    both = signatures([np.concatenate((common, own[0])), np.concatenate((common, own[1]))], 509)
    assert abs((both[0] == both[1]).mean() - 0.8) < 0.06


def test_links_become_groups(spark):
    chain = [(i, i + 1) for i in range(1, 40)] + [(100, 101), (103, 101), (7, 7)]
    found = dict(group_links(spark.createDataFrame(chain, "x long, y long")).collect())
    assert found == {**{i: 1 for i in range(1, 41)}, 100: 100, 101: 100, 103: 100}


def test_repeated_passages_go_once(spark):
    rng = random.Random(2)

    def line() -> str:
        return " ".join(f"x{rng.randint(0, 9999)}" for _ in range(8))

    passage = [line() for _ in range(30)]
    docs = [(i, "\n".join([line(), line(), *passage, line()])) for i in range(4)] + [(9, None), (10, ""), (11, line())]
    rows = {r.doc_id: r for r in drop_repeated_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    before = dict(docs)
    assert rows[0].text == before[0] and rows[9].text is None and rows[10].text == "" and rows[11].text == before[11]
    for i in (1, 2, 3):
        left = rows[i].text.split("\n")
        assert rows[i].removed_lines >= 10 and len(left) + rows[i].removed_lines == 33
        assert set(before[i].split("\n")) - set(left) <= set(passage)
    assert "\n".join(x for c in line_chunks(before[1]) for x in c) == before[1]


def test_long_lines_and_short_lines_between_them_go(spark):
    # Made-up texts: a heading and two paragraphs of 60 words, among lines that differ.
    paragraphs = [" ".join(f"{mark}{i}" for i in range(60)) for mark in "pq"]
    shared = [paragraphs[0], "", "a heading", paragraphs[1]]
    docs = [(i, "\n".join([f"only in {i}", *shared, f"end of {i}"])) for i in range(20)]
    rows = {r.doc_id: r for r in drop_repeated_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert rows[0].text == docs[0][1]
    for i in range(1, 20):
        left = rows[i].text.split("\n")
        assert not set(left) & {*paragraphs, "a heading"} and {f"only in {i}", f"end of {i}"} <= set(left)
