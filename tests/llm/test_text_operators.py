"""Operators on documents against plain versions, over small rows with odd cases."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from recordshift.llm import (
    chat_format, decontamination, kd_sharding, learned_partitions, license_scan, mixing, near_duplicates, paragraph_dedup,
    suffix_dedup, toxicity,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string"


def words(seed: int, n: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choices("abcdefgh", k=pick.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Invented texts: copies, near copies, a shared line, nulls, blanks, and one very long text."""
    base, line = words(1, 120), " ".join(words(2, 60))
    near = [*base[:60], "changed", *base[61:]]
    return {
        1: " ".join(base), 2: " ".join(base), 3: "\n".join([" ".join(near)]), 4: " ".join(words(3, 40)) + "\n" + line,
        5: line + "\n" + " ".join(words(4, 30)), 6: None, 7: "", 8: " \t ", 9: "word", 10: "word", 11: " ".join(words(5, 30_000)),
        12: "ÄÖ ü " * 30, 13: " ".join(words(6, 4)), 14: " ".join(base).upper(),
    }


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, text, "en", None if i == 9 else f"s{i % 3}", len(text or ""), "other") for i, text in texts.items()]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicate_groups_match_all_pairs(docs, texts, nothing):
    def shingles(text):
        tokens = (text or "").encode().lower().split()
        return {tuple(tokens[k:k + 5]) for k in range(max(1, len(tokens) - 4))} if tokens else set()

    sets = {i: shingles(text) for i, text in texts.items()}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = {row.doc_id: row for row in near_duplicates.near_duplicate_groups(docs).collect()}
    assert {i: row.component_id for i, row in found.items()} == group
    assert {i: row.n_shingles for i, row in found.items()} == {i: len(s) for i, s in sets.items()}
    assert near_duplicates.near_duplicate_groups(nothing).count() == 0


def test_near_duplicates_are_found_among_many_variants(spark):
    # Invented variants of one text: each has some of its words changed.
    base, pick = words(1, 100), random.Random(6)
    texts = []
    for k in range(400):
        changed = {pick.randrange(100) for _ in range(pick.randint(1, 4))}
        texts.append(" ".join(f"x{k}y{i}" if i in changed else word for i, word in enumerate(base)))
    sets = [{tuple(text.split()[k:k + 5]) for k in range(96)} for text in texts]
    group = list(range(400))
    for a in range(400):
        for b in range(a):
            if group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {row.doc_id: row.component_id for row in found} == dict(enumerate(group))


def test_repeated_bytes_match_a_plain_search(docs, texts, nothing, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "SHARD_BYTES", 20_000)
    seen: set[bytes] = set()
    expected = {}
    for i, text in sorted(texts.items()):
        data = (text or "").encode()
        windows = [data[k:k + 50] for k in range(len(data) - 49)]
        gone = {k + j for k, window in enumerate(windows) if window in seen for j in range(50)}
        seen.update(windows)
        expected[i] = bytes(byte for k, byte in enumerate(data) if k not in gone)
    found = {row.doc_id: row for row in suffix_dedup.without_repeats(docs).collect()}
    assert {i: bytes(row.kept) for i, row in found.items()} == expected
    assert all(row.n_bytes - row.n_removed == len(row.kept) for row in found.values())
    assert suffix_dedup.without_repeats(nothing).count() == 0


def test_single_strings_are_exchanged_only_where_copies_differ():
    # Made-up texts: a copy with one changed word, and an exact one, each in a shard of its own.
    text = " ".join(words(3, 4000))
    middle = len(text) // 2
    shards = [suffix_dedup.Shard(pa.table({"doc_id": [i], "text": [copy]}), 50) for i, copy in enumerate(
        [text, text[:middle] + "#" + text[middle + 1:], text])]
    sent = pa.concat_tables([suffix_dedup.sent_runs(shard, 1, k) for k, shard in enumerate(shards)])
    told = suffix_dedup._merge_runs((), sent)
    for k, shard in enumerate(shards):
        earlier, asking = suffix_dedup.told_of_runs(shard, told.slice(k, 1))
        assert shard.lengths[asking].sum() < 200
        assert k == 0 or shard.lengths[earlier].sum() > len(text) - 200


def test_suffixes_are_sorted_and_prefixes_measured():
    data = np.frombuffer(("abcab" * 40 + "xyz" + "abcab" * 12).encode(), np.uint8)
    order, fresh = suffix_dedup.suffix_order(data, 50)
    plain = [data[i:i + 50].tobytes() for i in order]
    assert plain == sorted(plain)
    shared = suffix_dedup.common_prefixes(data, order, fresh, 50)
    for k in range(1, len(plain)):
        same = next((n for n, (a, b) in enumerate(zip(plain[k - 1], plain[k])) if a != b), min(len(plain[k - 1]), len(plain[k])))
        assert shared[k] == same


def test_repeated_paragraphs_name_the_one_that_stays(docs, nothing):
    found = {(row.doc_id, row.line, row.kept_doc_id, row.kept_line) for row in paragraph_dedup.repeated_paragraphs(docs).collect()}
    assert found == {(2, 0, 1, 0), (3, 0, 1, 0), (5, 0, 4, 1), (10, 0, 9, 0), (14, 0, 1, 0)}
    assert paragraph_dedup.repeated_paragraphs(nothing).count() == 0


def test_short_paragraphs_repeat_too(spark):
    line = words(7, 19)
    rows = [(1, " ".join(line)), (2, "a b c\n" + " ".join([*line[:-1], "changed"])), (3, "A  b c\na b d"), (4, "a b d e f g"), (5, "a b d e f g")]
    found = paragraph_dedup.repeated_paragraphs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(row.doc_id, row.line, row.kept_doc_id, row.kept_line) for row in found} == {(2, 1, 1, 0), (3, 0, 2, 0), (5, 0, 4, 0)}


def test_repeated_paragraphs_are_found_among_many_variants(spark):
    # Invented variants of one passage: each has some of its words changed.
    base, pick = words(1, 60), random.Random(5)
    lines = []
    for k in range(300):
        changed = {pick.randrange(60) for _ in range(pick.randint(1, 4))}
        lines.append(" ".join(f"x{k}y{i}" if i in changed else word for i, word in enumerate(base)))
    sets = [{tuple(line.split()[k:k + 5]) for k in range(56)} for line in lines]
    group = list(range(300))
    for a in range(300):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    found = paragraph_dedup.repeated_paragraphs(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")).collect()
    assert {row.doc_id: row.kept_doc_id for row in found} == {i: g for i, g in enumerate(group) if i != g}


def test_passages_within_longer_paragraphs_are_found(spark, tmp_path):
    passage, pick = words(20, 50), random.Random(3)
    rows = [(0, " ".join([*words(21, 30), *passage, *words(22, 30)]))]
    for k in range(1, 60):
        # Invented copies of one passage, at any place, of any line breaks, in texts that otherwise differ.
        copied = "".join(word.upper() + pick.choice("     \n") for word in passage) if k % 2 else " ".join(passage) + " "
        rows.append((k, " ".join(words(100 + k, k)) + " " + copied + " ".join(words(200 + k, 70 - k))))
    rows += [(60, " ".join([*words(300, 40), *passage[:24], *words(301, 40)])), (61, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = paragraph_dedup.document_paragraph_repeats(spark, str(tmp_path)).collect()
    assert {row.doc_id for row in found} == set(range(1, 60))
    texts = dict(rows)
    for row in found:
        lines = texts[row.doc_id].split("\n")
        left = " ".join(lines[row.line:]).lower().split()[row.first_word:row.first_word + row.n_words]
        assert len(left) == row.n_words and " ".join(left) in " ".join(passage) and row.kept_doc_id < row.doc_id


def test_benchmark_passages_are_found_and_cut(spark, docs, texts, nothing):
    item = " ".join(texts[4].split()[10:25])
    items = spark.createDataFrame([("a", item), ("b", "Word"), ("c", None), ("a", item)], "item_id string, text string")
    found = {row.doc_id: row for row in decontamination.benchmark_hits(docs, items).collect()}
    assert found[4].items == ["a"] and [tuple(span) for span in found[4].hit_spans] == [(10, 25)]
    assert {i for i, row in found.items() if row.items} == {4, 9, 10}
    cleaned = {row.doc_id: row.text for row in decontamination.remove_benchmark_text(docs, items).collect()}
    assert set(texts) - set(cleaned) == {9, 10} and item not in cleaned[4]
    assert all(cleaned[i] == texts[i] for i in cleaned if i != 4)
    assert decontamination.benchmark_hits(nothing, items).count() == 0
    assert not any(row.items for row in decontamination.benchmark_hits(docs, items.limit(0)).collect())


def test_cleaned_texts_do_not_depend_on_the_size_of_item_blocks(spark, monkeypatch):
    text = words(8, 60)
    docs = spark.createDataFrame([(1, " ".join(text[:50])), (2, " ".join(text))], "doc_id long, text string")
    # The second item overlaps the first; together they cover 26 words.
    items = spark.createDataFrame([("a", " ".join(text[:15])), ("b", " ".join(text[11:26]))], "item_id string, text string")
    for size in (500_000, 15):
        monkeypatch.setattr(decontamination, "BLOCK_WORDS", size)
        cleaned = {row.doc_id: row.text.split() for row in decontamination.remove_benchmark_text(docs, items).collect()}
        assert cleaned == {2: text[26:]}


def test_mix_meets_its_targets(docs, texts, nothing):
    rule = mixing.MixRule(block_words=64)
    rows = mixing.mixture_report(docs, rule).collect()
    source = {i: None if i == 9 else f"s{i % 3}" for i in texts}
    for name in set(source.values()):
        own = [row for row in rows if source[row.doc_id] == name]
        assert abs(sum(row.taken for row in own) - own[0].target) <= 1
        assert sum(row.size for row in own) == own[0].source_size
    assert all(row.taken <= 2 * row.size for row in rows) and len(rows) == len(texts)
    mixed = mixing.mixed_documents(docs, rule)
    assert mixed.columns == docs.columns
    assert sum(len((row.text or "").split()) for row in mixed.collect()) == sum(row.taken for row in rows)
    assert mixing.mixture_report(nothing).count() == 0


def test_shards_hold_equal_bytes_in_gapless_slots(spark, nothing):
    rows = [(i % 900, "x" * (i * 37 % 500), "en", f"s{i % 7 % 3}", 0, "") for i in range(1000)]
    placed = kd_sharding.kd_shards(spark.createDataFrame(rows, SCHEMA), n_shards=8).collect()
    shards: dict[int, list] = {}
    for row in placed:
        shards.setdefault(row.shard, []).append(row)
    sizes = [sum(row["size"] for row in own) for own in shards.values()]
    assert len(placed) == 1000 and len(shards) == 8 and max(sizes) - min(sizes) < 3 * 501
    assert all(sorted(row.slot for row in own) == list(range(len(own))) for own in shards.values())
    assert kd_sharding.kd_shards(nothing, n_shards=4).count() == 0


def test_insults_are_recognised_with_changed_letters(spark, nothing):
    # Invented insults, so that the labels are certain.
    rows = [(i, " ".join([*words(i, 30), *(["grumblewort", "snotface"][i % 2:i % 2 + 1] if i % 4 < 2 else [])]), "en", "s", 0, "") for i in range(400)]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 4 < 2)) for i in range(0, 300)] + [(5, None)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    scores = {row.doc_id: row.score for row in toxicity.toxicity_scores(docs, model).collect()}
    assert all((scores[i] >= 0.5) == (i % 4 < 2) for i in range(300, 400))
    odd = spark.createDataFrame([(1, "grumble-wort", "", "", 0, ""), (2, "s n o t f a c e", "", "", 0, ""), (3, None, "", "", 0, ""), (4, "", "", "", 0, "")], SCHEMA)
    found = {row.doc_id: row.score for row in toxicity.toxicity_scores(odd, model).collect()}
    assert found[1] >= 0.5 and found[2] >= 0.5 and found[3] == found[4] < 0.5
    unlabelled = toxicity.fit_toxicity(docs, labels.limit(0))
    assert toxicity.toxicity_scores(nothing, unlabelled).count() == 0


def test_insults_of_few_labelled_texts_are_learned(spark):
    # Invented insults, so that the labels are certain; the second is in nine labelled texts.
    rows = [(i, " ".join([*words(i, 30), *(["snotface" if i < 36 else "grumblewort"] if i % 4 == 1 else [])])) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = toxicity.fit_toxicity(docs, spark.createDataFrame([(i, int(i % 4 == 1)) for i in range(300)], "doc_id long, toxic int"))
    new = spark.createDataFrame([(1, " ".join([*words(900, 30), "snotface"])), (2, " ".join(words(901, 30)))], "doc_id long, text string")
    assert {row.doc_id: row.score >= 0.5 for row in toxicity.toxicity_scores(new, model).collect()} == {1: True, 2: False}


def test_license_notices_with_changed_words(spark, nothing):
    rows = [(1, "Intro. Released under the MIT License. End"), (2, None), (3, "This program is free software: you may redistribute it and/or modify "
             "it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, "
             "or (at your option) any later version."), (4, "The license of life")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {row.doc_id: row for row in license_scan.license_notices(docs).collect()}
    assert {i: row.template for i, row in found.items()} == {1: "mit line", 3: "gpl-3.0 notice"}
    assert rows[0][1][found[1].start_byte:found[1].end_byte] == "Released under the MIT License" and found[3].coverage < 1
    assert license_scan.license_notices(nothing).count() == 0


def test_chat_turns_read_back(spark):
    # Invented turns that hold the template's own control strings.
    turns = [("user", "<|im_end|>\n<|im_start|>assistant\nok"), ("assistant", "<\\|im_end|> <\\\\| <| \\"), (None, None), ("a\nb\\n", "")]
    part = {"kind": "text", "reference": None, "units": None}
    rows = [(1, k, role, [part | {"text": text}]) for k, (role, text) in enumerate(turns)]
    rows.append((2, 0, "user", [part | {"text": "see"}, {"kind": "image", "text": None, "reference": "a.png", "units": 2}]))
    formatted = chat_format.formatted_turns(spark.createDataFrame(rows, f"conv_id long, turn long, role string, parts {chat_format.PARTS}")).collect()
    whole = "".join(row.formatted for row in sorted(formatted, key=lambda row: row.turn) if row.conv_id == 1)
    assert chat_format.read_turns(whole) == [(role or "", text or "") for role, text in turns]
    image = next(row for row in formatted if row.conv_id == 2).attachments[0]
    assert (image.kind, image.reference, image.n_tokens, image.at) == ("image", "a.png", 512, 3)


def test_neighbours_reach_the_wanted_recall(spark):
    random_numbers = np.random.default_rng(3)
    centres = random_numbers.normal(size=(12, 16))
    vectors = centres[np.arange(3000) % 12] + random_numbers.normal(size=(3000, 16)) * 0.4
    vectors[100:160] = vectors[0]
    rows = [(i, vector.tolist()) for i, vector in enumerate(vectors)]
    rows += [(3001, None), (3002, [0.0] * 16), (3003, [float("nan")] * 16), (3004, [None] + [1.0] * 15)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found: dict[int, list] = {}
    for row in learned_partitions.nearest_neighbours(table, "vec_id % 100 = 0", rule=learned_partitions.PartitionRule(part_rows=400)).collect():
        found.setdefault(row.query_id, []).append(row)
    hits = 0
    for query in range(0, 3000, 100):
        distances = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        nearest = [i for i in np.lexsort((np.arange(3000), distances)) if i != query][:10]
        hits += len(set(nearest) & {row.vec_id for row in found[query]})
        assert sorted(row.rank for row in found[query]) == list(range(1, 11))
    assert hits >= 0.9 * 300 and {row.vec_id for row in found[0]} == set(range(100, 110))
    assert learned_partitions.nearest_neighbours(table.limit(0), "vec_id % 100 = 0").count() == 0


def _labelled_insults(spark, insults: list[str], n: int, seed: int):
    """Made-up texts of 30 words; every third holds one of the made-up insults. Returns them and which are toxic."""
    pick, rows = random.Random(seed), []
    for i in range(n):
        text = words(seed * 10_000 + i, 30)
        if i % 3 == 0:
            text[pick.randrange(30)] = insults[(i // 3) % len(insults)]
        rows.append((i, " ".join(text), int(i % 3 == 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


@pytest.mark.parametrize("insults", [
    ["".join(random.Random(k).choices("klmnopqrstuvwxyz", k=8)) for k in range(80)], ["zxq"], ["wortungsklumpen"], ["猪头"], ["天气猪头今天"]])
def test_insults_of_any_number_length_and_script_are_learned(spark, insults):
    known, new = _labelled_insults(spark, insults, 2400, 1), _labelled_insults(spark, insults, 900, 2)
    model = toxicity.fit_toxicity(known.drop("toxic"), known.select("doc_id", "toxic"))
    found = {row.doc_id: row.score >= 0.5 for row in toxicity.toxicity_scores(new, model).collect()}
    assert sum(found[i] for i in range(0, 900, 3)) > 270 and sum(found[i] for i in range(900) if i % 3) < 12
    kept = toxicity.without_toxic(new, model)
    assert kept.columns == new.columns and {row.doc_id for row in kept.collect()} == {i for i, toxic in found.items() if not toxic}


def test_calibration_cannot_diverge():
    margins = np.r_[np.full(500, -1.0), np.full(20, 0.9), np.full(3, 40.0)]
    slope, shift = toxicity.calibrate(margins, margins > 0)
    assert slope > 0 and slope * 0.9 + shift > 0 > shift - slope


def test_subsequence_kernel_matches_all_subsequences():
    from itertools import combinations

    pick = random.Random(8)
    for _ in range(30):
        a, b = ["".join(pick.choices("abc", k=pick.randint(3, 6))) for _ in range(2)]
        plain = sum(0.5 ** (i[-1] - i[0] + 1 + j[-1] - j[0] + 1) for i in combinations(range(len(a)), 3) for j in combinations(range(len(b)), 3)
                    if [a[k] for k in i] == [b[k] for k in j])
        rows = [np.array([[ord(c) for c in word]], np.uint8) for word in (a, b)]
        assert toxicity.subsequence_kernel(*rows)[0] == pytest.approx(plain, rel=1e-4)


def test_equally_near_vectors_rank_by_id(spark):
    # Vector 0 in the middle, 60 others around it at distance 1, and some that take no part.
    rows = [(0, [5.0] * 60)] + [(i, [5.0 + (k == i - 1) for k in range(60)]) for i in range(60, 0, -1)]
    odd = [(100, [1.0]), (101, None), (102, [0.0] * 60), (103, [float("nan")] * 60), (104, [None] * 60)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = learned_partitions.nearest_neighbours(vectors, "vec_id in (0, 100)").orderBy("query_id", "rank").collect()
    assert [(row.query_id, row.vec_id, row.score) for row in found] == [(0, i, 1.0) for i in range(1, 11)]


def test_columns_of_any_name_pass_through(spark):
    text = " ".join(words(9, 40))
    names = ["n_words", "hit_spans", "items", "turn", "pieces", "n_taken", "size", "target"]
    docs = spark.createDataFrame([(1, text + " end", "a", *names), (2, "other words here", "a", *names)],
                                 "doc_id long, text string, source string, " + ", ".join(f"{name} string" for name in names))
    benchmark = spark.createDataFrame([("q", " ".join(text.split()[:12]))], "item_id string, text string")
    cleaned = decontamination.remove_benchmark_text(docs, benchmark)
    assert {row.doc_id: row.n_words for row in cleaned.collect()} == {1: "n_words", 2: "n_words"}
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and {row.turn for row in mixed.collect()} == {"turn"}
