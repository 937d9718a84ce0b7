"""The whole pipeline on made-up documents: each has a reason to stay, to go or to change."""

from __future__ import annotations

import random

import numpy as np
import pytest

import corpus_pipeline
from apronflow.llm import byte_pairs

SHAPE = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, lines: int) -> str:
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("aeioulnrst", k=rng.randint(3, 8)))
    return "\n".join(" ".join(word() for _ in range(12)).capitalize() + "." for _ in range(lines))


@pytest.fixture(scope="module")
def kept(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    menu = "Home News Contact"
    texts = {i: f"{menu}\n{prose(i, 6)}" for i in range(8)}
    copy = prose(100, 9)
    texts |= {20: copy + "\nOnly the first copy ends so.", 21: copy + "\nThe other one ends otherwise."}
    texts |= {30: prose(200, 8), 31: prose(200, 8), 40: "### %%% $$$ " * 40, 41: "too short", 42: None, 43: ""}
    texts[50] = prose(50, 3) + "\n" + prose(300, 5) + "\n" + prose(51, 3)
    rows = [(i, t, "en", "small" if i < 40 else "other", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, SHAPE).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, prose(300, 5))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    ranks = byte_pairs.TreeEncoder(byte_pairs.read_ranks(byte_pairs.default_ranks_path())).core
    out = {r["doc_id"]: (r["exact"], ranks.decode(np.frombuffer(r["ids"], "<u4").tolist()))
           for r in corpus_pipeline.run(spark, folder).collect()}
    assert all(exact for exact, _ in out.values())
    return texts, {i: text for i, (_, text) in out.items()}


def test_clean_documents_stay_without_their_menu(kept):
    texts, out = kept
    for i in range(8):
        assert out[i] == texts[i].split("\n", 1)[1]


def test_one_of_two_near_copies_on_a_small_site_stays_whole(kept):
    texts, out = kept
    assert out[20] == texts[20] and 21 not in out
    assert out[30] == texts[30] and 31 not in out


def test_poor_and_contaminated_documents_go(kept):
    assert set(kept[1]) == {*range(8), 20, 30}
