"""The whole corpus pipeline over small tables. All texts, toxic ones included, are made up."""

from __future__ import annotations

import random
import tempfile

import corpus_pipeline


def test_each_stage_takes_out_its_own(spark):
    rng = random.Random(21)

    def words(n: int) -> str:
        return " ".join("".join(rng.choices("aeioulnrst", k=rng.randint(3, 7))) for _ in range(n))

    item = words(40)
    docs = [(i, words(60)) for i in range(120)]
    docs += [(200 + i, words(30) + " vileword nastyword " + words(30)) for i in range(60)]  # toxic
    docs += [(300, docs[5][1]), (301, docs[5][1] + " end")]  # an exact and a near copy
    docs += [(400, f"{words(20)} {item} {words(20)}")]  # holds the benchmark item
    docs = [(i, text, "en", "ab"[i % 2], len(text)) for i, text in docs] + [(500, None, None, None, None), (501, "", "en", "a", 0)]
    folder = tempfile.mkdtemp(prefix="corpus-test-")
    for name, rows, schema in (
        ("documents", docs, "doc_id long, text string, lang string, source string, n_chars long"),
        ("labels", [(d[0], 1, int(200 <= d[0] < 260)) for d in docs], "doc_id long, quality int, toxic int"),
        ("benchmark", [(1, item)], "item_id long, text string"),
    ):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")

    out = corpus_pipeline.run(spark, folder)
    assert out.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    rows = sorted(out.collect(), key=lambda r: r.start)
    left = {r.doc_id for r in rows}
    clean = set(range(120))
    assert not left & {300, 301, 400} and len(left & set(range(200, 260))) <= 6
    assert len(left & clean) > 110  # the mix takes 150% of the words, so nearly every clean document is in it
    assert [r.start for r in rows] == [sum(r.n_tokens for r in rows[:i]) for i in range(len(rows))]
