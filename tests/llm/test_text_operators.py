"""Text operators against plain Python on small made-up rows, odd ones included."""

import hashlib
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from tokenizers import Tokenizer

from netlens.llm import byte_bpe, jobs, line_templates, mixing, near_duplicates, quality_rules, resampling, token_counts, toxicity
from netlens.llm.batches import Scratch

own = random.Random(3)
VOCABULARY = [f"w{own.randrange(10**6):x}" for _ in range(3000)]


def prose(n: int, seed: int) -> str:
    return " ".join(random.Random(seed).choices(VOCABULARY, k=n))


ODD = [(1, None), (2, ""), (3, " \n\t"), (4, "one"), (5, "A b\nc d"), (6, "x" * 5000), (7, "é 漢字 👍🏽 ́ <|endoftext|> 's"), (7, "é 漢字 👍🏽 ́ <|endoftext|> 's"), (None, "no id"), (9, "\n".join(["same"] * 30))]


def table(spark, rows, columns="doc_id bigint, text string"):
    """The rows with extra columns whose names operators use themselves."""
    return spark.createDataFrame(rows, columns).selectExpr("*", "1 as n_tokens", "'x' as node", "2 as kept", "3 as `key`")


@pytest.fixture(scope="module")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


def test_spliced_counts_equal_whole_encodings(tokenizers):
    with open(f"{tokenizers}/word_bpe_49k.json", encoding="utf-8") as file:
        vocabulary = file.read()
    whole, counter = Tokenizer.from_str(vocabulary), token_counts.TokenCounter(vocabulary, 60, 8)
    letters = ["a", "B", "é", " ", "\n", "<|endoftext|>", "'s", "1", "!!", "漢", "́", "İ", "가", "x" * 70, "\x85"]
    texts = ["".join(own.choices(letters, k=own.randrange(80))) for _ in range(2000)] + ["a" * 3000 + " b" * 500]
    assert counter.count(texts) == [len(e) for e in whole.encode_batch(texts, add_special_tokens=False)]


def test_token_counts_of_odd_rows(spark, tokenizers):
    rows = token_counts.count_tokens(table(spark, ODD), f"{tokenizers}/word_bpe_49k.json").collect()
    assert sorted((r["doc_id"] or 0, r["n_bytes"]) for r in rows) == sorted((i or 0, len((t or "").encode())) for i, t in ODD)
    assert {r["doc_id"]: r["n_tokens"] for r in rows}[2] == 0


def test_byte_bpe_round_trip_and_digests(spark, tokenizers):
    import tiktoken

    path = f"{tokenizers}/byte_bpe_50k.tiktoken"
    with open(path, "rb") as file:
        ranks = {__import__("base64").b64decode(a): int(b) for a, b in map(bytes.split, file)}
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    reference = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    docs = table(spark, ODD)
    encoded = byte_bpe.encode_documents(docs, path)
    assert sorted(r["ids"] for r in encoded.collect()) == sorted(reference.encode_ordinary(t or "") for _, t in ODD)
    assert sorted(bytes(r["decoded"]) for r in byte_bpe.decode_documents(encoded, path).collect()) == sorted((t or "").encode() for _, t in ODD)
    assert {r["decoded_sha256"] for r in jobs.encoding_digests(docs, path).collect()} == {hashlib.sha256((t or "").encode()).hexdigest() for _, t in ODD}
    offsets = byte_bpe.encode_documents(docs.where("doc_id = 5"), path, offsets=True).first()
    assert offsets["starts"][0] == 0 and offsets["ends"][-1] == len("A b\nc d")


def test_byte_bpe_takes_a_fraction_of_the_time_of_encodings_with_places(tokenizers):
    with open(f"{tokenizers}/byte_bpe_50k.tiktoken", "rb") as file:
        codec = byte_bpe.codec(file.read())
    texts, seconds = [prose(2000, i) for i in range(60)], []
    codec.encode_with_offsets(texts[:1])
    for encode in (codec.encode, codec.encode_with_offsets):
        began = time.process_time()
        encode(texts)
        seconds.append(time.process_time() - began)
    assert seconds[0] < 0.6 * seconds[1]


def test_byte_bpe_of_very_long_words_and_gaps(tokenizers):
    with open(f"{tokenizers}/byte_bpe_50k.tiktoken", "rb") as file:
        codec = byte_bpe.codec(file.read())
    for text in ("a" + " " * 1_200_000 + "b", "\t" * 1_200_000, "x" * 300_000 + " y"):
        ids, = codec.encode([text])
        assert ids.tolist() == codec.tokenizer.encode(text, add_special_tokens=False).ids and codec.decode(ids) == text.encode()


def shingles(text):
    words = [w.translate({i: i + 32 for i in range(65, 91)}) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_brute_force(spark):
    rows = [r for r in ODD if r[0] is not None]
    for family in range(12):
        base = prose(120, family).split()
        for copy in range(8):
            changed = base.copy()
            for _ in range(copy):
                changed[random.Random(copy * 99 + family).randrange(120)] = "changed"
                changed[(copy * 17 + family) % 120] = f"other{copy}"
            rows.append((100 + 10 * family + copy, " ".join(changed)))
    rows = list(dict.fromkeys(rows))
    sets, parent = {i: shingles(t) for i, t in rows}, {i: i for i, _ in rows}

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    found = near_duplicates.near_duplicate_groups(table(spark, rows)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in found} == {i: (len(sets[i]), root(i), root(i) == i) for i, _ in rows}
    kept = near_duplicates.drop_near_duplicates(table(spark, [*rows, rows[-1], (None, "no id")]))
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == sorted([0, *(i for i in parent if root(i) == i)])


def test_recurring_lines_stay_once(spark):
    notice = "Copyright 2021 by the Example Press , all rights reserved in every country"
    rows = [(i, f"{prose(30, i)}\n{notice.replace('2021', str(2000 + i))}\n{prose(25, 50 + i)}") for i in range(10, 16)]
    out = {r["doc_id"]: r for r in line_templates.drop_recurring_lines(table(spark, rows + [(30, prose(40, 1)), (1, None), (None, notice)])).collect()}
    assert [("Copyright" in out[i]["text"], out[i]["n_dropped_lines"]) for i in range(10, 16)] == [(True, 0)] + [(False, 1)] * 5
    assert all(prose(25, 50 + i) in out[i]["text"] for i in range(10, 16))
    assert (out[30]["text"], out[1]["text"], out[None]["text"]) == (prose(40, 1), None, notice)


def test_only_variable_fields_may_differ(spark):
    long = prose(80, 7).replace("0", "o").split()
    long = [re.sub("[0-9]", "x", w) for w in long]
    # Made-up paragraphs: the second differs from the first in every eighth word, the third in a number only.
    other = [f"own{'abcdefghij'[i // 8]}" if i % 8 == 4 else w for i, w in enumerate(long)]
    rows = [(1, " ".join([*long, "2001"])), (2, " ".join([*other, "2001"])), (3, " ".join([*long, "2002"])), (4, " ".join([*long, "2001"]))]
    out = {r["doc_id"]: r["text"] for r in line_templates.drop_recurring_lines(table(spark, rows)).collect()}
    # Another number may be another fact, unless many documents vary it.
    assert out == {1: rows[0][1], 2: rows[1][1], 3: rows[2][1], 4: ""}
    many = rows + [(i, " ".join([*long, str(2000 + i)])) for i in (5, 6)]
    out = {r["doc_id"]: r["text"] for r in line_templates.drop_recurring_lines(table(spark, many)).collect()}
    assert out == {1: rows[0][1], 2: rows[1][1], 3: "", 4: "", 5: "", 6: ""}
    # Only the exact copy goes as a document; the other one is left whole.
    left = line_templates.drop_recurring_lines(table(spark, rows), drop_copies=True).collect()
    assert {r["doc_id"]: (r["text"], r["n_dropped_lines"]) for r in left} == {i: (t, 0) for i, t in rows[:3]}


def test_several_templates_of_one_leaf(spark):
    # Made-up notices with the same length and first words; names differ in every document.
    names = ["".join(random.Random(i).choices("abcdefghijklmnop", k=9)) for i in range(200)]
    first = [f"This page was written by {n} for the weekly letter of our club" for n in names[:100]]
    second = [f"This page was last seen in the town archive of {n} on paper" for n in names[100:112]]
    same = ["This page was printed on grey paper in a small shop near home"] * 5
    assert len({len(t.split()) for t in first + second + same}) == 1
    rows = [(i, f"{prose(20, i)}\n{notice}") for i, notice in enumerate(first + second + same)]
    out = {r["doc_id"]: r["n_dropped_lines"] for r in line_templates.drop_recurring_lines(table(spark, rows)).collect()}
    assert [i for i, n in out.items() if not n] and sorted(i for i, n in out.items() if not n) == [0, 100, 112]


def test_quality_counts_and_verdict(spark):
    rows = ODD + [(i, prose(80, i) if i % 3 else " ".join(f"{w}%%%" for w in prose(80, i).split())) for i in range(100, 400)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(100, 300)], "doc_id bigint, quality int")
    found = {r["doc_id"]: r for r in quality_rules.QualityModel(table(spark, rows), labels).judge(table(spark, rows)).collect()}
    assert all(found[i]["kept"] == (i % 3 > 0) for i in range(300, 400))
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        repeated = {k + j for k, w in enumerate(windows) if Counter(windows)[w] > 1 for j in range(3)}
        assert (found[i]["n_words"], found[i]["word_chars"], found[i]["n_repeat_words"]) == (len(words), sum(map(len, words)), len(repeated))


def test_resampling_prefers_the_target(spark):
    rows = [(i, prose(60, i) if i % 2 else " ".join(f"{w}z" for w in prose(60, i).split())) for i in range(400)] + [(1000, None), (1001, "")]
    ids = spark.createDataFrame([(i,) for i in range(1, 200, 2)], "doc_id bigint")
    kept = [r["doc_id"] for r in resampling.resample(table(spark, rows), ids, 0.4).where("kept").collect()]
    assert len(kept) == round(0.4 * len(rows)) and sum(i % 2 for i in kept) > 0.95 * len(kept)


def test_all_target_texts_are_counted(spark, monkeypatch):
    counted, count = [], resampling.entry_counts
    monkeypatch.setattr(resampling, "entry_counts", lambda texts: counted.append(texts.count()) or count(texts))
    docs = spark.range(50_000).selectExpr("id as doc_id", "concat('word ', id % 100) as text")
    resampling.resample(docs, docs.where("doc_id < 45000"), 0.5)
    assert counted == [45_000, 50_000]


def test_toxicity_counts_all_but_the_calibration_rows(spark, monkeypatch):
    counted, count = [], toxicity.word_counts
    monkeypatch.setattr(toxicity, "word_counts", lambda texts: counted.append(texts.count()) or count(texts))
    rows = [(i, prose(10, i) + " blorgak" * (i % 4 == 0)) for i in range(600)]
    toxicity.ToxicityModel(table(spark, rows), spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(600)], "doc_id bigint, toxic int"))
    assert counted[0] == 600


def test_toxicity_calibrates_on_every_labelled_text(spark, monkeypatch):
    seen, calibrate = [], toxicity._calibrate
    monkeypatch.setattr(toxicity, "_calibrate", lambda measured: seen.append(measured.count()) or calibrate(measured))
    # An invented insult.
    rows = [(i, prose(10, i) + " blorgak" * (i % 4 == 0)) for i in range(300)]
    toxicity.ToxicityModel(table(spark, rows), spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id bigint, toxic int"))
    assert seen == [300]


def test_toxicity_ratios_come_from_one_small_query_in_blocks(spark):
    scratch = Scratch(spark, "ratios")
    # An invented insult.
    rows = [(prose(10, i) + " blorgak" * (i % 4 == 0), int(i % 4 == 0), i // 4 % 2) for i in range(80)]
    ratios = toxicity.log_ratios(toxicity.word_counts(spark.createDataFrame(rows, "text string, toxic int, half int")), scratch)
    assert ratios._jdf.queryExecution().executedPlan().toString().count("Exchange") <= 6
    expected = {r["entry"]: (r["ratio"], r["ratio_0"], r["ratio_1"]) for r in ratios.collect()}
    blocks = scratch.keep(toxicity.ratio_blocks(ratios))
    tables = [np.frombuffer(toxicity.ratio_table(blocks, f"ratio{half}").value, np.float32) for half in toxicity.HALVES]
    assert {len(t) for t in tables} == {toxicity.ENTRIES}
    assert {i: tuple(float(t[i]) for t in tables) for i in np.flatnonzero(~np.isnan(tables[0])).tolist()} == expected


def test_toxicity_tables_are_small_until_a_worker_reads_them(spark):
    ratios = spark.range(0, toxicity.ENTRIES, 5_000).selectExpr("id as entry", *(f"cast(id % 7 as float) as ratio{half}" for half in toxicity.HALVES))
    blocks = Scratch(spark, "ratios").keep(toxicity.ratio_blocks(ratios))
    assert sum(len(r["ratio"]) for r in blocks.collect()) < 200_000
    table = np.frombuffer(toxicity.ratio_table(blocks, "ratio").value, np.float32)
    assert np.flatnonzero(~np.isnan(table)).tolist() == list(range(0, toxicity.ENTRIES, 5_000)) and table[10_000] == 10_000 % 7


def test_toxicity_calibration_is_a_logistic_regression(spark):
    draw = random.Random(5)
    rows = [(int(draw.random() < 0.3), [draw.gauss(0, 3), draw.gauss(5, 1), 2.0, draw.random(), draw.gauss(0, 9), 0.0]) for _ in range(500)]
    # Nearly all rows are told apart by the first value.
    rows = [(toxic, [x[0] + 20 * toxic, *x[1:]]) for toxic, x in rows]
    measured = spark.createDataFrame(rows, "toxic int, features array<double>")
    fitted = LogisticRegression(regParam=1 / 500, tol=1e-12, maxIter=1000).fit(measured.select(measured["toxic"].cast("double").alias("label"), array_to_vector("features").alias("features")))
    assert toxicity._calibrate(measured) == pytest.approx([fitted.intercept, *fitted.coefficients], rel=1e-3, abs=1e-4)


def test_toxicity_on_unseen_documents(spark):
    # Invented insults with invented endings.
    rows = [(i, prose(40, i) + (f" blorg{'aeiou'[i % 5]}k vretch{'aeiou'[i % 3]}n " if i % 4 == 0 else " ") + prose(40, 900 + i)) for i in range(900)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(600)], "doc_id bigint, toxic int")
    model = toxicity.ToxicityModel(table(spark, rows), labels)
    left = {r["doc_id"] for r in model.ordinary(table(spark, rows + [(2000, None), (2001, "")])).collect()}
    wrong = sum((i in left) == (i % 4 == 0) for i in range(600, 900))
    assert wrong <= 6 and {2000, 2001} <= left


def test_mix_meets_targets(spark):
    rows = [(i, prose(5 + i % 90, i), None if i % 7 == 0 else f"s{i % 7}") for i in range(1400)] + [(5000, None, "s1"), (5001, "", "empty")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    mix = mixing.mix_sources(docs).collect()
    taken, target = Counter(), {}
    for r in mix:
        taken[r["source"]] += r["size"] * r["copies"]
        target[r["source"]] = r["target"]
        assert 0 <= r["copies"] <= 2
    assert len(mix) == len(rows) and all(abs(taken[s] - target[s]) <= 100 for s in target)
    assert sum(target.values()) == pytest.approx(1.5 * sum(r["size"] for r in mix))
    assert mixing.take_mix(docs, mixing.mix_sources(docs)).count() == sum(r["copies"] for r in mix)


def test_columns_named_as_helpers_stay(spark):
    names = ["_dropped", "_rest", "_Of", "_copied", "_copies", "_copy", "_id"]
    rows = [(i, f"{prose(30, i)}\n{prose(30, 99)}", "s", *map(str, range(len(names)))) for i in range(6)]
    docs = spark.createDataFrame(rows, ", ".join(["doc_id bigint, text string, source string", *(f"{n} string" for n in names)]))
    kept = line_templates.drop_recurring_lines(docs)
    assert kept.columns == [*docs.columns, "n_dropped_lines"] and sorted(r["n_dropped_lines"] for r in kept.collect()) == [0, 1, 1, 1, 1, 1]
    mixed = mixing.take_mix(docs, mixing.mix_sources(docs))
    assert mixed.columns == docs.columns and {tuple(r)[3:] for r in mixed.collect()} == {rows[0][3:]}


@pytest.mark.parametrize("operator", [near_duplicates.near_duplicate_groups, line_templates.drop_recurring_lines, lambda d: mixing.mix_sources(d), lambda d: resampling.resample(d, d, 0.5)])
def test_empty_tables(spark, operator):
    docs = spark.createDataFrame([], "doc_id bigint, text string, source string")
    assert operator(docs).count() == 0


def test_models_without_labels(spark):
    docs = table(spark, ODD)
    labels = spark.createDataFrame([], "doc_id bigint, toxic int, quality int")
    assert toxicity.ToxicityModel(docs, labels).ordinary(docs).count() == len(ODD)
    assert quality_rules.QualityModel(docs, labels).judge(docs).count() == len(ODD)
