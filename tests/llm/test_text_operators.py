"""Each text operator against a plain version of its rule, on small made-up rows
with null, empty, repeated and very long texts and clashing column names."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from apronflow.llm import byte_pairs, decontamination, language_id, line_dedup, near_duplicates, personal_data
from apronflow.llm import quality_rules, repeated_passages, revisits, toxicity

SHAPE = "doc_id long, text string, source string, n_words string, id string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n))


def changed(text: str, at: int) -> str:
    words = text.split()
    words[at] = "CHANGED"
    return " ".join(words)


@pytest.fixture(scope="module")
def docs(spark):
    base = prose(1, 200)
    rows = [None, "", "  \n\t ", "one two", "One  two", base, base.upper().replace(" ", "\n"), changed(base, 100),
            changed(changed(base, 50), 120), prose(2, 60) + " " + prose(3, 90), prose(4, 80) + " " + prose(3, 90),
            "same line of words here\n" * 9, "x" * 30_000, "é中😀 " * 3000, prose(5, 3000)]
    table = [(i, text, None if i % 4 == 0 else "s", "clash", "clash") for i, text in enumerate(rows)]
    return spark.createDataFrame(table, SHAPE).repartition(3)


def texts(docs):
    return {r["doc_id"]: r["text"] for r in docs.collect()}


def repeated_words(words):
    places = {}
    for i in range(len(words) - 4):
        places.setdefault(tuple(words[i:i + 5]), []).append(i)
    return len({i + k for at in places.values() if len(at) > 1 for i in at for k in range(5)})


def test_ids_equal_a_single_pass_and_decode_to_the_text(docs):
    ranks = byte_pairs.read_ranks(byte_pairs.default_ranks_path())
    core = byte_pairs.TreeEncoder(ranks).core
    rows = byte_pairs.encode_documents(docs).collect()
    want = texts(docs)
    assert len(rows) == len(want) and all(r["exact"] for r in rows)
    for r in rows:
        assert np.frombuffer(r["ids"], "<u4").tolist() == core.encode_ordinary(want[r["doc_id"]] or "")


def test_small_windows_join_to_the_same_ids():
    tree = byte_pairs.TreeEncoder(byte_pairs.read_ranks(byte_pairs.default_ranks_path()), leaf_chars=48, leaf_bytes=16)
    parts = ["a", "ing", " ", "  ", "\n", "'", "'s", "'ll", "12", "é", "中文", "　", "\x1c", "\x85", "==", "\r\n", "😀"]
    rng = random.Random(5)
    for _ in range(1500):
        text = "".join(rng.choices(rng.sample(parts, 4), k=rng.randint(0, 250)))
        assert tree.encode(text) == tree.core.encode_ordinary(text)


def test_quality_measurements(docs):
    got = {r["doc_id"]: r for r in quality_rules.ledger(docs).collect()}
    for doc, text in texts(docs).items():
        words = WORD.findall(text or "")
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        r = got[doc]
        assert (r["n_words"], r["word_chars"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), repeated_words(words))
    kept = quality_rules.keep_good(docs, "base-1")
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {
        d for d, t in texts(docs).items() if len(w := WORD.findall(t or "")) >= 10 and 100 * repeated_words(w) <= 20 * len(w)}


def test_ablation_counts_what_one_rule_alone_rejects(spark):
    one, both = quality_rules.mask(("few_words",)), quality_rules.mask(quality_rules.BASE)
    entries = spark.createDataFrame([(one,), (one,), (both,), (0,)], "failures long")
    got = {r["rule"]: (r["n_failed"], r["n_only"]) for r in quality_rules.ablation(entries, "base-1").collect()}
    assert got == {"few_words": (3, 2), "repeated_windows": (1, 0)}


def test_lines_go_by_their_share_within_a_host(spark):
    rows = [(i, f"menu\nown {i}\n\nrare" if i < 2 else f"menu\nown {i}", "a") for i in range(20)]
    rows += [(20 + i, "menu\nother", None) for i in range(3)] + [(30, None, "a"), (31, "", "a")]
    got = {r["doc_id"]: r["text"] for r in line_dedup.drop_boilerplate(
        spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert got[0] == "own 0\n\nrare" and got[5] == "own 5"
    assert got[20] == "menu\nother"  # three copies are one page
    assert got[30] is None and got[31] == "" and len(got) == len(rows)


def test_copies_of_a_text_are_one_page_of_their_host(spark):
    rows = [(i, f"menu\nown {i}", "a") for i in range(20)] + [(20 + i, "menu\ncopied\ntext", "a") for i in range(10)]
    rows += [(30 + i, f"often\nown {i}" if i < 5 else f"own {i}", "b") for i in range(40)]
    rows += [(70 + i, "copied", "b") for i in range(20)]
    got = {r["doc_id"]: r["text"] for r in line_dedup.drop_boilerplate(
        spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert got[0] == "own 0" and all(got[i] == "copied\ntext" for i in range(20, 30))
    assert got[30] == "own 0" and got[70] == "copied"  # 5 of 41 pages, not of 60
    assert len(got) == len(rows)


def test_lines_of_small_hosts_go_by_the_same_share(spark):
    rows = [(10 * n + i, f"menu\nown {i}", f"{n} pages") for n in (1, 2, 4) for i in range(n)]
    got = {r["doc_id"]: r["text"] for r in line_dedup.drop_boilerplate(
        spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert got == {10: "menu\nown 0"} | {10 * n + i: f"own {i}" for n in (2, 4) for i in range(n)}


def test_near_duplicates_equal_all_pairs(docs, spark):
    sets = {}
    for doc, text in texts(docs).items():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc] = {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
    root = {d: d for d in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    got = near_duplicates.near_duplicates(docs, width=4).collect()
    assert {(r["doc_id"], r["n_shingles"], r["component_id"], r["kept"]) for r in got} == {
        (d, len(s), root[d], root[d] == d) for d, s in sets.items()}


def test_a_large_group_of_different_near_copies_is_one_component(spark):
    base = prose(9, 400)
    rows = [(i, changed(base, i)) for i in range(near_duplicates.SMALL + 60)] + [(1000, prose(10, 300))]
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {(r["component_id"], r["count"]) for r in got.groupBy("component_id").count().collect()} == {
        (0, len(rows) - 1), (1000, 1)}


def test_members_unlike_their_first_are_compared_with_few_others(spark):
    rng, new = random.Random(4), iter(range(1000, 10**6))

    def edited(items, n):
        gone = set(rng.sample(sorted(items), n))
        return (items - gone) | {next(new) for _ in gone}

    base = set(range(400))
    sets = [base] + [edited(base, rng.choice((20, 43, 44, 45, 46, 80))) for _ in range(250)]
    sets += [edited(s, rng.choice((5, 30, 44))) for s in sets[1:60]]
    alike = lambda a, b: 100 * len(a & b) >= 80 * len(a | b)
    rows = [(i, bytes([i % 256, i // 256]), b"first", len(s), 400, alike(s, base), list(s ^ base)) for i, s in enumerate(sets) if i]
    loose = {r[0] for r in rows if not r[5]}
    want = {(a, b) for b in range(1, len(sets)) for a in range(1, b) if {a, b} & loose and alike(sets[a], sets[b])}
    got = {(r["a"], r["b"]) for r in near_duplicates._shared_differences(spark.createDataFrame(
        rows, "id long, name binary, first binary, n int, n_first int, linked boolean, diff array<long>"), 0.8).collect()}
    assert len(want) > 40 and want <= got
    assert 20 * len(got) < len(loose) * len(sets)


def test_benchmark_passages_are_found_within_texts(spark):
    items = [(0, prose(20, 40)), (1, prose(21, 12)), (2, "only three words"), (3, None), (4, "")]
    rows = [(0, prose(22, 300) + " " + items[0][1].upper() + " " + prose(23, 50)), (1, changed(items[0][1], 1)),
            (2, changed(items[0][1], 20)), (3, items[1][1]), (4, "Only three words"), (5, prose(24, 500)), (6, None), (7, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.find_passages(docs, benchmark).collect()}
    assert found == {(0, 0), (1, 0), (3, 1), (4, 2)}  # a change in the middle leaves 31 of 41 shingles in common
    assert {r["doc_id"] for r in decontamination.drop_contaminated(docs, benchmark).collect()} == {2, 5, 6, 7}


def test_a_text_shorter_than_the_benchmark_item_is_compared_whole(spark):
    words = prose(25, 40).split()
    rows = [(i, " ".join(words[:40 - i])) for i in range(12)] + [(20, " ".join(words[2:])), (21, " ".join(words[:4]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(0, " ".join(words)), (1, prose(26, 40))], "item_id long, text string")
    found = {r["doc_id"]: (r["item_id"], round(r["similarity"], 6), r["first_word"], r["n_words"])
             for r in decontamination.find_passages(docs, benchmark).collect()}
    assert found == {i: (0, round((36 - i) / 36, 6), 0, 40 - i) for i in range(8)} | {20: (0, round(34 / 36, 6), 0, 38)}
    assert {r["doc_id"] for r in decontamination.drop_contaminated(docs, benchmark).collect()} == {8, 9, 10, 11, 21}


def test_benchmark_items_of_few_words_are_found_within_texts(spark):
    items = [(0, "Only three words"), (1, "only three words"), (2, "single"), (3, "four words in all")]
    rows = [(0, prose(27, 30) + " only THREE\nwords " + prose(28, 9) + " only three words"), (1, "three words"),
            (2, "a single one"), (3, "words in all"), (4, "four words in all"), (5, None), (6, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {tuple(r) for r in decontamination.find_passages(docs, benchmark).collect()}
    assert found == {(0, 0, 1.0, 30, 3), (0, 1, 1.0, 30, 3), (2, 2, 1.0, 1, 1), (4, 3, 1.0, 0, 4)}
    assert {r["doc_id"] for r in decontamination.drop_contaminated(docs, benchmark).collect()} == {1, 3, 5, 6}


def test_repeated_strings_are_cut_wherever_they_start(docs):
    length, seen, want = repeated_passages.LENGTH, Counter(), {}
    raw = {d: (t or "").encode() for d, t in texts(docs).items()}
    for data in raw.values():
        seen.update(data[i:i + length] for i in range(len(data) - length + 1))
    for doc, data in raw.items():
        keep = bytearray(b"\1" * len(data))
        for i in range(len(data) - length + 1):
            if seen[data[i:i + length]] > 1:
                keep[i:i + length] = bytes(length)
        want[doc] = len(re.findall(b"\0+", keep)), bytes(b for b, k in zip(data, keep) if k)
    got = repeated_passages.remove_repeats(docs).collect()
    assert {r["doc_id"]: (r["n_spans"], bytes(r["kept"])) for r in got} == want


def test_any_two_places_share_a_sampled_offset():
    at = np.flatnonzero(repeated_passages.COVER)
    assert len({(a - b) % len(repeated_passages.COVER) for a in at for b in at}) == len(repeated_passages.COVER)


def test_personal_data_spans(spark):
    # Made-up contacts and the usual test numbers.
    rows = [(1, "a@b.c_d@e.f 300.1.1.1 10.0.0.1"), (2, "😀 4111 1111 1111 1111, 4111111111111112"),
            (3, "call +49 (0)30 1234-5678 or tel. 030 1234567"), (4, "GB82 WEST 1234 5698 7654 32"), (5, None), (6, "9" * 9000)]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    got = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for k in personal_data.PATTERNS for s in r[k]] for r in found.collect()}
    assert got == {1: [("email", 0, 5), ("email", 5, 11), ("ip", 22, 30)], 2: [("card", 2, 21)],
                   3: [("phone", 5, 24), ("local_phone", 33, 44)], 4: [("iban", 0, 27)], 5: [], 6: []}


def test_account_numbers_end_where_their_country_says(spark):
    # The usual sample numbers, in made-up sentences.
    german, british, french = "DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432", "FR14 2004 1010 0505 0001 3M02 606"
    rows = [(1, f"IBAN {german} BIC COBADEFFXXX"), (2, f"{british} 2024 {french} OR {german}"), (3, f"REF AB12 3456 {german} EUR"),
            (4, german[:-1] + "1 BIC"), (5, german + "7"), (6, f"DE12 {british}")]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    text = dict(rows)
    got = {r["doc_id"]: [text[r["doc_id"]][s["start"]:s["end"]] for s in r["iban"]] for r in found.collect()}
    assert got == {1: [german], 2: [british, french, german], 3: [german], 4: [], 5: [], 6: [british]}


def test_language_and_toxicity_generalise_to_held_out_documents(spark):
    # Invented words; "grub" marks the toxic texts.
    rng = random.Random(3)
    letters = {"xa": "abcdefg", "xb": "hijklmn"}
    rows = [(i, lang, int(i % 3 == 0), " ".join("".join(rng.choices(letters[lang], k=5)) for _ in range(40))
             + " you" + (" Grub!" if i % 3 == 0 else "")) for i in range(300) for lang in [("xa", "xb")[i % 2]]]
    rows += [(900, None, None, None), (901, "xa", None, "12 34")]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, toxic int, text string")
    tongue = {r["doc_id"]: r for r in language_id.identify(docs).collect()}
    assert tongue[900]["lang_pred"] == tongue[901]["lang_pred"] == "und"
    assert all(tongue[i]["lang_pred"] == lang for i, lang, *_ in rows[:300])
    chain = toxicity.fit(toxicity.labelled_sample(docs, docs.select("doc_id", "toxic")))
    got = {r["doc_id"]: r for r in toxicity.score_documents(docs, chain).collect()}
    assert all(got[i]["predicted"] == toxic for i, _, toxic, _ in rows[:300])
    span = got[0]["spans"][0]
    assert rows[0][3][span["start"]:span["end"]] == "Grub"
    assert got[900]["predicted"] == 0


def test_revisits_refer_to_the_latest_earlier_response(spark):
    rows = [(1, "response", "http://WWW.a.org/x/?utm_source=f", "2024-01-01 10:00:00", {"etag": "1", "server": "s"}, "old"),
            (2, "response", "https://a.org/x#top", "2024-01-01 12:00:00", {"etag": "2", "server": "s"}, "new"),
            (3, "revisit", "https://a.org/x", "2024-01-01 11:00:00", {"etag": "1", "date": "d", "server": "z"}, None),
            (4, "revisit", "https://a.org/x", "2024-01-05 09:00:00", {"etag": "W/2"}, None),
            (5, "revisit", "https://a.org/x", "2024-01-05 10:00:00", {"etag": "9"}, None),
            (6, "revisit", "https://a.org/x", "2023-12-31 10:00:00", {}, None),
            (7, "revisit", None, None, None, None)]
    shape = "record_id long, record_type string, url string, at string, headers map<string,string>, payload string"
    records = spark.createDataFrame(rows, shape).withColumn("fetched_at", F.to_timestamp("at"))
    got = {r["record_id"]: r for r in revisits.resolve_revisits(records).collect()}
    assert {i: (r["state"], r["referred_id"], r["payload"]) for i, r in got.items()} == {
        3: ("resolved", 1, "old"), 4: ("resolved", 2, "new"), 5: ("changed", None, None), 6: ("orphan", None, None),
        7: ("orphan", None, None)}
    assert got[3]["headers"] == {"etag": "1", "date": "d", "server": "s"}


def test_repeated_revisits_and_an_empty_archive(spark):
    rows = [(1, "response", "a.org", 10, {"server": "s"}, "page"), (2, "revisit", "a.org", 20, {"date": "d"}, None),
            (2, "revisit", "a.org", 20, {"date": "d"}, None), (2, "revisit", "a.org", 20, {"date": "e"}, None)]
    shape = "record_id long, record_type string, url string, at long, headers map<string,string>, payload string"
    records = spark.createDataFrame(rows, shape).withColumn("fetched_at", F.timestamp_seconds("at"))
    got = revisits.resolve_revisits(records)
    assert sorted((r["headers"]["date"], r["payload"]) for r in got.collect()) == [("d", "page"), ("e", "page")]
    assert revisits.resolve_revisits(records.limit(0)).count() == 0


def test_a_url_fetched_all_day_is_searched_by_the_hour(spark):
    # Made-up fetches: one every ten minutes for two days, a full response now and then.
    full = [i for i in range(288) if i in (5, 6, 100) or i % 90 == 40]
    records = spark.range(288).select(
        F.col("id").alias("record_id"), F.when(F.col("id").isin(full), "response").otherwise("revisit").alias("record_type"),
        F.lit("a.org/x").alias("url"), F.timestamp_seconds(1704067200 + 600 * F.col("id")).alias("fetched_at"),
        F.lit(None).cast("map<string,string>").alias("headers"), F.col("id").cast("string").alias("payload"))
    assert revisits.by_hour(records).groupBy("page", "hour").count().agg(F.max("count")).first()[0] == 6
    got = {r["record_id"]: r["referred_id"] for r in revisits.resolve_revisits(records).collect()}
    assert got == {i: max((k for k in full if k < i), default=None) for i in range(288) if i not in full}


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], SHAPE + ", lang string, toxic int")
    for result in (byte_pairs.encode_documents(docs), quality_rules.keep_good(docs), line_dedup.drop_boilerplate(docs),
                   near_duplicates.near_duplicates(docs), repeated_passages.remove_repeats(docs),
                   personal_data.find_personal_data(docs), language_id.identify(docs),
                   toxicity.score_documents(docs, toxicity.fit(toxicity.labelled_sample(docs, docs))),
                   decontamination.find_passages(docs, spark.createDataFrame([], "item_id long, text string"))):
        assert result.count() == 0
