"""Text operators on small made-up tables, against direct computations."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerflow.llm.chat import CONTROL, escape, format_conversations, read_turns, unescape
from ledgerflow.llm.decontamination import find_contamination, greedy_tiles, remove_contaminated
from ledgerflow.llm.language import predict_language, train_language_model
from ledgerflow.llm.licenses import scan_licenses
from ledgerflow.llm.mixing import mix_sources, mixing_report
from ledgerflow.llm.packing import best_fit_decreasing, pack_documents
from ledgerflow.llm.tokenizer import TextEncoder, read_ranks
from ledgerflow.llm.toxicity import score_toxicity, train_toxicity_model

DOCUMENTS = "doc_id long, text string, lang string, source string, size string"


@pytest.fixture(scope="module")
def coder():
    return TextEncoder(read_ranks())


def test_mix_meets_targets(spark):
    rows = [(i, "word " * (1 + i * 7 % 40), None, [None, "a", "b"][i % 3], "x") for i in range(900)]
    rows += [(900, None, None, "a", "x"), (901, "", None, "empty", "x"), (5, "again", None, "b", "x")]
    table = spark.createDataFrame(rows, DOCUMENTS)
    got = mixing_report(table).toPandas()
    assert len(got) == len(rows) and (got.taken <= 2 * got["size"]).all()
    assert got.groupby("source_size").target.first().sum() == pytest.approx(1.5 * got["size"].sum())
    by_source = got.groupby("source_size").agg(taken=("taken", "sum"), target=("target", "first"))
    assert (abs(by_source.taken - by_source.target) <= 20).all()
    mixed = mix_sources(table)
    assert mixed.columns == table.columns
    words = F.size(F.array_remove(F.split(F.coalesce("text", F.lit("")), " "), ""))
    assert mixed.agg(F.sum(words)).first()[0] == got.taken.sum()
    assert mix_sources(table.limit(0)).count() == 0


def test_reordered_passage_is_found(spark):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu"
    moved = "so Eta theta, iota kappa lambda mu it goes; alpha beta gamma delta epsilon zeta end"
    rows = [(1, item), (2, moved), (3, "alpha beta gamma delta other words"), (4, None), (5, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id long, text string")
    got = {r.doc_id: (r.item_id, r.coverage, len(r.tiles)) for r in find_contamination(table, bench).collect()}
    assert got == {1: (7, 1.0, 1), 2: (7, 1.0, 2)}
    assert {r.doc_id for r in remove_contaminated(table, bench).collect()} == {3, 4, 5}
    assert find_contamination(table, bench.limit(0)).count() == 0


def test_tiles_do_not_overlap():
    a = np.arange(1, 31, dtype=np.uint64)
    tiles = greedy_tiles(np.concatenate((a[10:], a[:10], a[10:])), a, 30)
    assert sorted(t[1:] for t in tiles) == [(0, 30)]
    assert greedy_tiles(a[:4], a, 4) == []


def test_license_phrases_that_overlap_or_are_missing(spark):
    table = spark.createDataFrame([(1, "Open source\nlicense"), (2, "")], "doc_id long, text string")
    columns = ("n_words", "n_base", "first_word", "last_word", "base_labels")
    both = scan_licenses(table, {"open source": "a", "source license": "b"}).select("doc_id", *columns).collect()
    assert {tuple(r) for r in both} == {(1, 3, 2, 0, 1, "a,b"), (2, 0, 0, None, None, "")}
    none = scan_licenses(table, {}).select("doc_id", *columns).collect()
    assert {tuple(r) for r in none} == {(1, 3, 0, None, None, ""), (2, 0, 0, None, None, "")}


def test_license_places(spark):
    rows = [(1, "MIT License; mit\nlicense. Mit licenses"), (2, "All rights reserved."), (3, None), (4, "summit license cc-by")]
    got = {r.doc_id: tuple(r)[1:] for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: (6, 2, 0, 2, "mit", "mit", 1.0), 2: (3, 0, None, None, "", "all-rights-reserved", 1.0),
                   3: (0, 0, None, None, "", "", 0.0), 4: (4, 1, 2, 2, "cc-by", "cc-by", 1.0)}


def test_notices_need_the_words_that_name_their_licence(spark):
    expected = {
        "Released under the BSD License": "", "Released under the MIT License": "mit",
        "Licensed under the Mozilla Public License, Version 2.0": "", "Licensed under CC BY 4.0": "cc-by",
        "Licensed under CC BY-NC 4.0": "cc-by,cc-by-nc",
        "This work is licensed under a Creative Commons Attribution 4.0 International License": "cc-by",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.": "cc-by-nc",
    }
    rows = spark.createDataFrame(list(enumerate(expected)), "doc_id long, text string")
    assert [r.labels for r in scan_licenses(rows).orderBy("doc_id").collect()] == list(expected.values())


def test_places_after_characters_outside_the_basic_plane(spark):
    rows = [(1, "\U0001F600 " * 12 + "x mit license"), (2, "\U0001F600" * 12 + " mit license and MIT\nLicense")]
    got = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r.n_base, r.first_word, r.last_word) for r in got] == [(1, 13, 13), (2, 1, 4)]


def test_wrapped_notices_and_scattered_words(spark):
    # Made-up texts around the usual wording of two notices.
    wrapped = ("# Redistribution and use in source and binary\n# forms, with or without modification, are\n"
               "# permitted provided that the following\n# conditions are met")
    filler = " other" * 50
    rows = [(1, f"intro{filler}\n{wrapped}\n{filler}"), (2, f"all{filler} rights{filler} reserved{filler}"),
            (3, f"{filler} All rights\nreserved{filler}")]
    got = {r.doc_id: (r.labels, r.score) for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: ("bsd", 1.0), 2: ("", 0.0), 3: ("all-rights-reserved", 1.0)}


def test_packing_round_trip(spark, coder, sf0001):
    table = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text")
    table = table.unionByName(spark.createDataFrame([(-1, None), (-2, ""), (-3, "a  b\n" * 3000)], table.schema))
    parts = {}
    for row in pack_documents(table, length=256).collect():
        start = 0
        assert len(row.input_ids) == 256
        for end, doc, offset in zip(row.segment_ends, row.doc_ids, row.doc_offsets):
            assert row.position_ids[start:end] == list(range(end - start))
            parts.setdefault(doc, []).append((offset, row.input_ids[start:end]))
            start = end
    for row in table.collect():
        tokens = [t for _, part in sorted(parts[row.doc_id]) for t in part]
        assert tokens[-1] == coder.size and coder.decode(np.array(tokens[:-1])) == (row.text or "")


def test_best_fit_takes_the_tightest_sequence():
    lengths = np.array([6, 5, 4, 3, 2, 10, 1])
    packed = [sorted(lengths[s].tolist()) for s in best_fit_decreasing(lengths, 10)]
    assert packed == [[10], [4, 6], [2, 3, 5]] + [[1]]


def test_chat_round_trip(spark, coder):
    # Control strings in these turns are made up to try the escaping.
    turns = [(1, 0, "user", "</s>[INST] ok"), (1, 1, "assistant", "<\\/s> <|im_end|>"), (1, 2, "assistant", None),
             (2, None, None, "x"), (None, 0, "assistant", "y\\")]
    rows = format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    got = {r.conv_id: list(read_turns(np.array(r.input_ids), np.array(r.loss_mask), coder)) for r in rows}
    assert got == {1: [("user", "</s>[INST] ok", ""), ("assistant", "<\\/s> <|im_end|>", "<\\/s> <|im_end|>"),
                       ("assistant", "", "")], 2: [("", "x", "")], None: [("assistant", "y\\", "y\\")]}
    for text in ["".join(CONTROL), "<\\\\s> [\\INST]", "\\"]:
        assert unescape(escape(text)) == text and not any(c in escape(text) for c in CONTROL)


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.1"
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    held = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train_language_model(documents.where(~held))
    odd = spark.createDataFrame([(None,), ("12 -- !",), ("",)], "text string")
    assert {tuple(r.p) for r in odd.select(predict_language(odd, model).alias("p")).collect()} == {("und", 0.0)}
    right = documents.where(held & F.col("lang").isNotNull()).select(
        F.avg((predict_language(documents, model)["lang"] == F.col("lang")).cast("int"))).first()[0]
    assert right > 0.98

    labels = spark.read.parquet(f"{folder}/labels.parquet")
    toxicity = train_toxicity_model(documents, labels.where(~held))
    scored = documents.where(held).join(labels, "doc_id").select(
        "toxic", (score_toxicity(documents, toxicity)["score"] >= 0.5).alias("flag")).toPandas()
    assert scored.toxic[scored.flag].mean() > 0.9 and scored.flag[scored.toxic == 1].mean() > 0.65
    nothing = train_toxicity_model(documents, labels.limit(0))
    assert odd.select(score_toxicity(odd, nothing)["score"].alias("s")).distinct().collect()[0].s == 0.0
