"""Operators on documents, against plain versions of the same and on odd rows."""

from __future__ import annotations

import hashlib
import math
import re

import numpy as np
import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import corpus_pipeline
from spark_tabular.llm import boilerplate_lines, decontamination, language_id, piece_encoding, simhash
from tests.conftest import duck

ENGLISH = "The dog and the cat are lying under the table and sleep until the evening comes."


def same_as_sql(rows, sql, folder):
    con = duck(folder)
    for table in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    assert sorted(map(repr, map(tuple, rows.collect()))) == sorted(map(repr, con.execute(sql).fetchall()))


def test_frequent_lines_match_sql(spark, sf001, sf01, odd):
    for folder in (sf001, sf01, odd):
        same_as_sql(boilerplate_lines.run_boilerplate_lines(spark, folder), boilerplate_lines.BOILERPLATE_LINES_SQL, folder)


def test_frequent_lines_on_odd_rows(odd_docs, no_docs):
    kept = boilerplate_lines.drop_frequent_lines(odd_docs, dropped="gone")
    assert kept.columns == [*odd_docs.columns, "gone"] and kept.count() == odd_docs.count()
    rows = kept.where("source = 'a.example' and doc_id <= 20").collect()
    assert all(r.gone == 1 and "Menu" not in r.text and "here" in r.text + "here" for r in rows)
    assert kept.where("doc_id = 30").first().text is None
    assert boilerplate_lines.drop_frequent_lines(no_docs).count() == 0


def test_copies_of_a_page_are_no_boilerplate(spark):
    docs = spark.createDataFrame([(i, "one article\nwith two lines", "s") for i in range(50)] + [(99, "another", "s")], "doc_id long, text string, source string")
    assert boilerplate_lines.drop_frequent_lines(docs, dropped="gone").where("gone > 0").count() == 0


def test_lines_of_small_and_large_sites_go_and_those_of_near_copies_stay(spark):
    # Made-up pages: each has sentences of its own, and every site has one notice on some of its pages.
    own = lambda site, i: [f"{site} page {i} says {k}" for k in range(9)]
    rows = [("small", i, [*own("small", i), "notice"]) for i in range(4)]
    rows += [("large", i, [*own("large", i), *["notice"] * (i % 12 == 0)]) for i in range(240)]
    rows += [("copies", i, own("copies", i if i > 4 else 0)[:8] + [f"edited {i}"]) for i in range(20)]
    docs = spark.createDataFrame([(s, i, "\n".join(x)) for s, i, x in rows], "source string, doc_id long, text string")
    found = boilerplate_lines.drop_frequent_lines(docs, dropped="gone").where("gone > 0").collect()
    assert {(r.source, r.doc_id) for r in found} == {(s, i) for s, i, x in rows if "notice" in x}
    assert all(r.gone == 1 and "notice" not in r.text for r in found)


def test_menus_go_however_long_they_are(spark):
    # Made-up sites: every page has the site's menu and few lines of its own; a tenth are copies with a word changed.
    rows, words = [], np.random.default_rng(3).integers(0, 500, (8, 200, 3, 9))
    for site, (menu, own) in enumerate([(1, 3), (5, 3), (20, 3), (20, 1), (60, 3), (60, 1)]):
        for page in range(200):
            said = [" ".join(f"w{x}" for x in line) for line in words[site, page if page >= 20 else 0, :own]]
            if page < 20:
                said[0] = said[0].rsplit(" ", 1)[0] + f" changed{page}"
            rows.append((f"site{site}", page, menu, "\n".join([f"menu entry {i}" for i in range(menu)] + said)))
    docs = spark.createDataFrame(rows, "source string, doc_id long, menu int, text string")
    found = boilerplate_lines.drop_frequent_lines(docs, dropped="gone")
    assert found.where("gone <> menu or text like '%menu%'").count() == 0


def test_leaks_match_sql(spark, sf01, odd):
    for folder in (sf01, odd):
        same_as_sql(decontamination.run_benchmark_leaks(spark, folder), decontamination.BENCHMARK_LEAKS_SQL, folder)


def test_leaks_on_odd_rows(spark, odd_docs, no_docs):
    items = spark.createDataFrame([(1, ENGLISH.upper()), (2, "too short"), (3, None), (4, "")], "item_id long, text string")
    found = decontamination.find_contained_items(odd_docs, items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, 1) for i in (*range(1, 21, 2), 34, 36)} and len(found) == 13
    clean = decontamination.drop_contaminated(odd_docs, items)
    assert clean.columns == odd_docs.columns and clean.count() == odd_docs.count() - 13
    assert decontamination.find_contained_items(no_docs, items).count() == 0
    assert decontamination.drop_contaminated(odd_docs, items.limit(0)).count() == odd_docs.count()


def plain_groups(prints: dict[int, int], bits: int) -> dict[int, int]:
    """The least id reachable over fingerprints within ``bits``, by comparing all pairs."""
    found = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            for j in prints:
                if (prints[i] ^ prints[j]).bit_count() <= bits and found[j] < found[i]:
                    found[i], changed = found[j], True
    return found


def test_close_fingerprints_are_all_linked(spark):
    random = np.random.default_rng(1)
    prints = {}
    for start in range(0, 160, 8):
        value = int(random.integers(1 << 63))
        for i in range(start, start + 8):
            for bit in random.integers(0, 64, random.integers(0, 4)):
                value ^= 1 << int(bit)
            prints[i] = value
    signed = [(v - (1 << 64) if v >> 63 else v, i) for i, v in prints.items()]
    for bits in (1, 2):
        table = spark.createDataFrame(signed, "print long, node long").groupBy("print").agg(F.min("node").alias("node"))
        found = dict(map(tuple, simhash.connected_components(simhash.close_links(table, bits)).collect()))
        want = plain_groups(prints, bits)
        nodes = [r.node for r in table.collect()]
        assert {n: found.get(n, n) for n in nodes} == {n: want[n] for n in nodes}


def test_near_duplicates_on_odd_rows(odd_docs, no_docs):
    groups = simhash.near_duplicate_groups(odd_docs).collect()
    assert len(groups) == odd_docs.count()
    found = {r.doc_id: r for r in groups}
    assert found[None].component is None and {found[i].component for i in (30, 31, 32)} == {30} and found[30].print == 0
    kept = simhash.keep_one_of_each_group(odd_docs)
    assert kept.columns == odd_docs.columns
    ids = [r.doc_id for r in kept.select("doc_id").collect()]
    assert len(ids) == len(set(ids)) and None in ids and 30 in ids and 31 not in ids
    assert simhash.near_duplicate_groups(no_docs).count() == simhash.keep_one_of_each_group(no_docs).count() == 0


def test_language_of_held_out_documents(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang")
    found = language_id.run_language_id(spark, sf01).where("held_out").join(docs, "doc_id").where("lang is not null")
    right, score = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.min("score")).first()
    assert right > 0.97 and score > 0


def test_languages_on_odd_rows(odd_docs, no_docs):
    kept = language_id.keep_identified(odd_docs)
    ids = {r.doc_id for r in kept.collect()}
    assert kept.columns == odd_docs.columns and set(range(1, 21)) | {34, 36} <= ids and not ids & {30, 31, 32, 33}
    assert language_id.keep_identified(no_docs).count() == 0
    assert language_id.keep_identified(odd_docs.withColumn("lang", F.lit(None).cast("string"))).where("doc_id = 1").count() == 1


ENCODER = None


@settings(max_examples=400, deadline=None)
@given(st.one_of(st.text(), st.text("aeinrst THEdg.,\n▁é日0<>x"), st.lists(st.sampled_from(["the", " ", "  ", "ing", "▁", "é", "\n", "123", "<0x0A>", "</s>"])).map("".join)))
def test_pieces_match_the_library(text):
    global ENCODER
    if ENCODER is None:
        with open(piece_encoding.default_model(), "rb") as file:
            ENCODER = piece_encoding.PieceEncoder(file.read())
    texts = [text, "", f"{text} {text}the", text * 40]
    assert list(ENCODER.encode(texts)) == ENCODER.library.encode(texts)


def test_pieces_on_odd_rows(odd_docs, no_docs):
    both = odd_docs.select("text", piece_encoding.encode_pieces(F.col("text")).alias("ids")).select("text", "ids", piece_encoding.decode_pieces(F.col("ids")).alias("again"))
    assert all((r.text or "") == r.again for r in both.collect())
    assert piece_encoding.digest_pieces(odd_docs).count() == odd_docs.count() and piece_encoding.digest_pieces(no_docs).count() == 0


def test_encoded_documents_hold_their_token_ids(spark, odd_docs):
    rows = corpus_pipeline.encode_documents(spark, odd_docs.where("doc_id <= 33"), "").collect()
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    with open(piece_encoding.default_model(), "rb") as file:
        library = piece_encoding.PieceEncoder(file.read()).library
    assert len(rows) == 24 and all(r.ids == library.encode(texts[r.doc_id]) and r.n_tokens == len(r.ids) for r in rows)
    assert all(r.ids_sha256 == hashlib.sha256(",".join(map(str, r.ids)).encode()).hexdigest() for r in rows)


def test_documents_pass_all_stages(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = corpus_pipeline.run(spark, sf001)
    assert found.columns == ["doc_id", "ids", "n_tokens", "ids_sha256", "decoded_sha256"]
    rows = found.collect()
    assert docs.count() / 2 < len(rows) < docs.count() and len({r.doc_id for r in rows}) == len(rows) and all(r.n_tokens == len(r.ids) for r in rows)
