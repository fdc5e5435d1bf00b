"""Phrases whose words stand together more often than chance, mined from sorted occurrence relations.

Positions are numbered through all texts, with a gap after each piece of text between punctuation
marks. A relation holds the position and the id of every frequent phrase of one length. It is merge-joined
with itself at adjacent positions, which gives the occurrences that are one word longer; these are
counted by group, and only those of frequent groups go on to the next length. As both sides of the join are
the same relation, it is shuffled and sorted once and joined in one pass. The relation of single
words is the text itself: its words already stand in order, so it is joined while read.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spark_tabular.llm.common import discard, read_table, saved, small_side

#: Bytes of text cut into words at once, so that a very long text needs little more than itself.
SLICE = 4 << 20
#: Different words that a task counts before it hands them on.
MAX_COUNTED = 1 << 19
#: Positions that are sorted and joined together.
BLOCK = 1 << 16
#: Ends a piece; the byte can't occur in UTF-8.
END = b"\xff"
MARKS = b".,;:!?\n\v\f\r"
_CHARACTERS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t" + MARKS, b"abcdefghijklmnopqrstuvwxyz " + END * len(MARKS))


def _words(texts: Iterable[bytes]) -> Iterator[list[bytes]]:
    """The words and piece ends of some texts in order, a slice at a time."""
    def cut(part: list[bytes]) -> Iterator[list[bytes]]:
        whole, start = END.join([*part, b""]).translate(_CHARACTERS).replace(END, b" \xff "), 0
        while start < len(whole):
            stop = whole.find(b" ", start + SLICE)
            stop = len(whole) if stop < 0 else stop
            yield whole[start:stop].split()
            start = stop
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text)
        if size > SLICE:
            yield from cut(part)
            part, size = [], 0
    yield from cut(part)


def _by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Iterable[bytes]]]:
    for batch in batches:
        groups, texts = batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())
        for group in sorted(set(groups)):
            yield group, (texts[i].as_py() for i, g in enumerate(groups) if g == group)


def _hashes(group: str, words: Iterable[bytes], salt: int) -> np.ndarray:
    """The hash of each word of a group, as ``_frequent_words`` has it; 0 for the end of a piece."""
    start = f"{salt} {group} ".encode()
    return np.array([0 if w == END else xxhash.xxh64_intdigest(start + w, 42) for w in words], np.uint64).view(np.int64)


def _count_words(texts: DataFrame) -> DataFrame:
    def rows(group: str, counts: Counter) -> pa.RecordBatch:
        counts.pop(END, None)
        columns = [pa.array([group] * len(counts), pa.string()), pa.array(list(counts), pa.binary()).cast(pa.string()), pa.array(list(counts.values()), pa.int64())]
        return pa.RecordBatch.from_arrays(columns, ["grp", "phrase", "n"])

    def count_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, Counter] = {}
        for group, some in _by_group(batches):
            counts = found.setdefault(group, Counter())
            for words in _words(some):
                counts.update(words)
                if len(counts) > MAX_COUNTED:
                    yield rows(group, counts)
                    counts.clear()
        for group, counts in found.items():
            yield rows(group, counts)
    return texts.mapInArrow(count_all, "grp string, phrase string, n long").groupBy("grp", "phrase").agg(F.sum("n").alias("n"))


def _adjacent_words(texts: DataFrame, salt: int) -> DataFrame:
    """Merge-join the words of each piece with the next ones: position and both hashes."""
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = TaskContext.get().partitionId() << 40
        for group, some in _by_group(batches):
            last = 0
            for words in _words(some):
                codes = {w: i for i, w in enumerate(dict.fromkeys(words))}
                hashes = _hashes(group, codes, salt)[np.fromiter(map(codes.__getitem__, words), np.int32, len(words))]
                hashes = np.concatenate([[last], hashes])
                both = np.flatnonzero((hashes[1:] != 0) & (hashes[:-1] != 0))
                yield pa.RecordBatch.from_arrays([pa.array(at + both), pa.array(hashes[both]), pa.array(hashes[both + 1])], ["at", "first", "second"])
                at, last = at + len(words), hashes[-1]
            at += 1
    return texts.mapInArrow(merge, "at long, first long, second long")


def _adjacent_phrases(kept: DataFrame) -> DataFrame:
    """Merge-join a relation with itself: each phrase with the one that starts a word later.

    The first position of a block stands at the end of the block before as well.
    """
    block = F.call_function("div", F.col("at"), F.lit(BLOCK))
    blocks = F.when(F.col("at") % BLOCK == 0, F.array(block, block - 1)).otherwise(F.array(block))
    later = F.lead(F.struct("at", "id")).over(Window.partitionBy("block").orderBy("at"))
    joined = kept.select(F.explode(blocks).alias("block"), "at", "id").select("at", F.col("id").alias("head"), later.alias("later"))
    return joined.where("later.at = at + 1").select("at", "head", F.col("later.id").alias("tail"))


def _frequent_words(texts: DataFrame, min_count: int) -> tuple[int, DataFrame, DataFrame]:
    """The salt that gives all words different hashes, the number of words per group, and the frequent words."""
    words = saved(_count_words(texts), "words")
    for salt in count():
        hashed = words.withColumn("hash", F.xxhash64(F.concat_ws(" ", F.lit(salt), "grp", "phrase")))
        if hashed.groupBy("hash").count().where("count > 1 or hash = 0").isEmpty():
            break
    none = F.array().cast("array<long>")
    frequent = hashed.where(F.col("n") >= min_count).withColumns({"id": F.monotonically_increasing_id(), "heads": none, "tails": none})
    totals = words.groupBy("grp").agg(F.sum("n").alias("total"))
    frequent, totals = saved(frequent, "phrases-1"), saved(totals, "totals")
    discard(words)
    return salt, totals, frequent


def _longer(pairs: DataFrame, shorter: DataFrame, min_count: int) -> DataFrame:
    """Count the joined occurrences by group and describe the frequent ones by their two parts."""
    groups = pairs.groupBy("head", "tail").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)
    head = shorter.select(F.col("id").alias("head"), "grp", F.col("phrase").alias("start"), F.concat("heads", F.array("n")).alias("heads"))
    tail = shorter.select(F.col("id").alias("tail"), F.substring_index("phrase", " ", -1).alias("last"), F.concat(F.array("n"), "tails").alias("tails"))
    found = groups.join(head, "head").join(tail, "tail").withColumn("id", F.monotonically_increasing_id())
    return found.select("id", "grp", F.concat_ws(" ", "start", "last").alias("phrase"), "n", "heads", "tails", "head", "tail")


def frequent_phrases(docs: DataFrame, text: str = "text", group: str = "lang", min_count: int = 100, max_words: int = 5) -> tuple[DataFrame, DataFrame]:
    """Phrases of 2 to ``max_words`` words that occur ``min_count`` times within pieces of a group's texts.

    Returns the phrases and the number of all words per group (``grp``, ``total``). A phrase has ``grp``,
    ``phrase``, ``n`` (its occurrences, overlaps included), ``heads`` and ``tails`` (how often its first k
    words and the rest occur, for k from 1) and ``inside``: whether it stands in a longer such phrase each
    time it occurs. Pieces end at ``.,;:!?`` and line breaks; A to Z are lower-cased. Null texts
    are empty, rows without a group form the group ``und``, and repeated rows count again.
    """
    texts = docs.select(F.coalesce(F.col(group).cast("string"), F.lit("und")), F.coalesce(F.col(text), F.lit("")))
    salt, totals, shorter = _frequent_words(texts, min_count)
    pairs = _adjacent_words(texts, salt)
    for word, part in (("first", "head"), ("second", "tail")):
        pairs = pairs.join(small_side(shorter.select(F.col("hash").alias(word), F.col("id").alias(part)), 24), word)
    found, kept = [], None
    for length in range(2, max_words + 1):
        pairs = saved(pairs.select("at", "head", "tail"), f"occurrences-{length}", compression="zstd")
        if kept is not None:
            discard(kept)
        found.append(saved(_longer(pairs, shorter, min_count), f"phrases-{length}"))
        shorter = found[-1]
        if length < max_words:
            kept = saved(pairs.join(small_side(shorter.select("head", "tail", "id"), 32), ["head", "tail"]).select("at", "id"), f"frequent-{length}", compression="zstd")
            discard(pairs)
            pairs = _adjacent_phrases(kept)
    # A phrase that always stands in a longer one always stands in one that is a single word longer.
    marked = []
    for phrases, longer in zip(found, [*found[1:], None]):
        inside = F.lit(False)
        if longer is not None:
            around = longer.select(F.explode(F.array("head", "tail")).alias("id"), "n").distinct().withColumn("around", F.lit(True))
            phrases, inside = phrases.join(around, ["id", "n"], "left"), F.col("around").isNotNull()
        marked.append(phrases.select("grp", "phrase", "n", "heads", "tails", inside.alias("inside")))
    result = marked[0]
    for more in marked[1:]:
        result = result.unionByName(more)
    return result, totals


def weakest_cut(n: Column, total: Column, heads: Column, tails: Column) -> Column:
    """The cut of a phrase with the least ratio of its count to that expected by chance.

    Returns ``score`` (1000 times the ratio, rounded down), ``cut``, ``l`` and ``r`` (the counts of both
    parts). Decimals keep the products exact for up to 10**15 words.
    """
    exact = lambda c: c.cast("decimal(15,0)")
    joint = exact(n) * exact(total) * F.lit(1000).cast("decimal(4,0)")
    cuts = F.transform(heads, lambda l, i: F.struct(
        F.call_function("div", joint, exact(l) * exact(F.get(tails, i))).alias("score"), (i + 1).alias("cut"), l.alias("l"), F.get(tails, i).alias("r")))
    return F.array_min(cuts)


def rank_collocations(docs: DataFrame, text: str = "text", group: str = "lang", min_count: int = 100, max_words: int = 5, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each group by how much more often their words stand together than by chance.

    Takes rows as ``frequent_phrases`` does and leaves out the phrases that it marks as ``inside``. Returns
    ``grp``, ``rank``, ``phrase``, ``a`` (its count), ``l``, ``r``, ``n`` (all words of the group) and ``score``.
    Equal scores go by count, then by the phrase's bytes.
    """
    phrases, totals = frequent_phrases(docs, text, group, min_count, max_words)
    cut = weakest_cut(F.col("n"), F.col("total"), F.col("heads"), F.col("tails"))
    scored = phrases.where("not inside").join(totals, "grp").withColumn("cut", cut)
    scored = scored.select("grp", "phrase", F.col("n").alias("a"), "cut.l", "cut.r", F.col("total").alias("n"), "cut.score")
    order = Window.partitionBy("grp").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("grp", "rank", "phrase", "a", "l", "r", "n", "score")


def run_phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of two to five words in each language of the documents."""
    return rank_collocations(read_table(spark, data_dir, "documents")).withColumnRenamed("grp", "lang").withColumn("rank", F.col("rank").cast("long"))
