"""Phrase mining and sharding, against plain versions of the same and on odd rows."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from random import Random

from pyspark.sql import functions as F

from spark_tabular.llm import phrases, sharding


def plain_collocations(rows, min_count, max_words, top):
    """The same ranking by counting every run of words."""
    counts, totals = defaultdict(Counter), Counter()
    for group, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[group or "und"] += len(words)
            for k in range(1, max_words + 1):
                counts[group or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    found = []
    for group, by_phrase in counts.items():
        frequent = {p: a for p, a in by_phrase.items() if a >= min_count and len(p) > 1}
        covered = {p[i:j] for p, b in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                   if j - i < len(p) and b >= by_phrase[p[i:j]]}
        ranked = []
        for p, a in frequent.items():
            if p not in covered:
                score, k = min((1000 * a * totals[group] // (by_phrase[p[:k]] * by_phrase[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), by_phrase[p[:k]], by_phrase[p[k:]]))
        found += [(group, rank, p.decode(), -a, l, r, totals[group], -score) for rank, (score, a, p, l, r) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(found)


def test_phrases_match_plain_counts(spark, monkeypatch):
    random = Random(5)
    words = ["a", "B", "c", "Dé", "e", "f.", "g\t", "h\n", "日本", "x,y", " ", "i"]
    rows = [(random.choice(["en", "de", None, "und"]), " ".join(random.choices(words, range(12, 0, -1), k=random.randrange(60)))) for _ in range(300)]
    rows += [("en", None), (None, None), ("en", ""), ("en", "a b c a b c " * 2000), *[("en", "Always the same five words. Here")] * 20]
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(5)
    want = plain_collocations(rows, 15, 5, 40)
    monkeypatch.setattr(phrases, "BLOCK", 7)
    monkeypatch.setattr(phrases, "SLICE", 300)
    monkeypatch.setattr(phrases, "MAX_COUNTED", 10)
    got = sorted(tuple(r) for r in phrases.rank_collocations(docs, min_count=15, top=40).collect())
    assert got == want and {len(r[2].split(" ")) for r in got} == {2, 3, 4, 5}


def test_scores_beyond_64_bits_are_exact(spark):
    a, total, l, r = 10 ** 12 + 7, 10 ** 14 + 3, 10 ** 13 + 9, 10 ** 12 + 11
    row = spark.range(1).select(phrases.weakest_cut(F.lit(a), F.lit(total), F.array(F.lit(l), F.lit(l)), F.array(F.lit(r), F.lit(r))).alias("c")).first().c
    assert tuple(row) == (1000 * a * total // (l * r), 1, l, r)


def test_phrases_of_documents(spark, sf001, odd):
    for folder in (sf001, odd):
        found = phrases.run_phrase_collocations(spark, folder)
        rows = [(r.lang, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").select("lang", "text").collect()]
        assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
        assert sorted(map(tuple, found.collect())) == plain_collocations(rows, 100, 5, 2000)


def test_phrases_on_odd_rows(odd_docs, no_docs):
    assert phrases.rank_collocations(odd_docs, min_count=5).where("phrase like 'the dog%'").count() == 1
    assert phrases.rank_collocations(no_docs).count() == 0


def plain_packing(sizes, capacity):
    """Best-fit decreasing, one group at a time over all shards."""
    room = []
    for size in sorted(sizes, reverse=True):
        fits = [(left, i) for i, left in enumerate(room) if left >= size]
        if fits:
            room[min(fits)[1]] -= size
        else:
            room.append(max(capacity, size) - size)
    return sorted(room)


def test_packing_is_best_fit_decreasing():
    random = Random(3)
    for capacity in (10, 37, 100, 1000):
        sizes = [random.randrange(1, capacity + 5) for _ in range(400)]
        runs = sharding.best_fit_decreasing(Counter(sizes).items(), capacity)
        held, placed = Counter(), Counter()
        for size, first, end, shard in runs:
            held[shard] += size * (end - first)
            placed.update((size, i) for i in range(first, end))
        assert sorted(max(capacity, h) - h for h in held.values()) == plain_packing(sizes, capacity)
        assert set(placed.values()) == {1} and Counter(s for s, _ in placed) == Counter(sizes)


def test_documents_fill_even_shards(spark, sf01):
    rows = sharding.run_document_shards(spark, sf01).collect()
    held, slots, of_text = Counter(), defaultdict(list), defaultdict(set)
    for r in rows:
        held[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
        of_text[r.text_crc32, r["size"]].add(r.shard)
    assert len(rows) == len({r.doc_id for r in rows}) == spark.read.parquet(f"{sf01}/documents.parquet").count()
    assert set(held) == set(range(16)) and max(held.values()) < 1.01 * min(held.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and all(len(s) == 1 for s in of_text.values())


def test_shards_on_odd_rows(spark, odd_docs, no_docs, tmp_path):
    found = sharding.shard_documents(odd_docs, shards=3).cache()
    assert found.columns == [*odd_docs.columns, "shard", "slot"] and found.count() == odd_docs.count()
    assert found.groupBy("text").agg(F.countDistinct("shard").alias("n")).where("n > 1").isEmpty()
    assert found.groupBy("shard").agg(F.countDistinct("slot").alias("d"), F.count("*").alias("n"), F.max("slot").alias("m")).where("d != n or m != n - 1").isEmpty()
    assert sharding.shard_documents(no_docs).count() == 0
    fixed = sharding.shard_documents(odd_docs, capacity=300_000)
    assert fixed.groupBy("shard").agg(F.sum(F.coalesce(F.length("text"), F.lit(0)) + 1).alias("b")).where("b > 300000").isEmpty()
    sharding.write_shards(found, str(tmp_path / "out"))
    assert spark.read.parquet(str(tmp_path / "out")).count() == odd_docs.count()


def test_a_text_of_most_rows_gets_a_shard_and_the_rest_stay_even(spark):
    docs = spark.createDataFrame([(i, "one" * 20 if i % 2 else f"text {i}") for i in range(2000)], "doc_id long, text string")
    shards = sharding.shard_documents(docs, shards=5).groupBy("shard").agg(F.sum(F.length("text") + 1).alias("held"))
    held = sorted(r.held for r in shards.collect())
    assert held[-1] == 61_000 and held[3] - held[0] < 20
