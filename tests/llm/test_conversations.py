"""Conversation repair, against a search over all edits and on odd rows."""

from __future__ import annotations

import hashlib
import heapq
import re
from random import Random

from pyspark.sql import functions as F

from spark_tabular.llm import conversations

SCHEMA = "conv_id long, turn int, role string, text string, at string"


def plain_repair(rows):
    """The cheapest edits of ordered (turn, role, text) rows: try them by cost, then alphabetically."""
    seen, faults = set(), []
    for _, role, text in rows:
        letters = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        faults.append("blank" if not letters else "duplicate" if (role, text) in seen else "truncated" if letters[-1] not in ".!?" else None)
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, i, roles, out = heapq.heappop(heap)
        if (i, roles[-1:]) in done:
            continue
        done.add((i, roles[-1:]))
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            turns = [r for r, _, _ in rows]
            numbers = {t for t in turns if t is not None}
            initials = [(r or "")[:1] for _, r, _ in rows]
            gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
            illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
            digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()
            return gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, digest
        def go(more, letter, j, role, turn):
            if re.fullmatch("(s?(ua)*u?)?", roles + role):
                heapq.heappush(heap, (cost + more, audit + letter, j, roles + role, out + turn))
        for name in ("user", "assistant"):
            go(5, "I", i, name[0], ((name, ""),))
        if i < len(rows):
            _, role, text = rows[i]
            go(2, "D", i + 1, "", ())
            if faults[i] not in ("blank", "duplicate"):
                toll = 5 * (faults[i] == "truncated")
                if (role or "")[:1] in ("s", "u", "a"):
                    go(toll, "K", i + 1, role[0], ((role, text),))
                for name in ("user", "assistant"):
                    go(toll + 1, "R", i + 1, name[0], ((name, text),))


def made_up(count, seed=1):
    """Made-up conversations with every kind of fault; turn numbers differ, so that their order is clear."""
    random, rows = Random(seed), []
    for conv in range(count):
        turns = sorted(random.sample(range(-3, 30), random.randrange(1, 12)))
        for turn in [None, *turns] if random.random() < .2 else turns:
            rows.append((conv, turn, random.choice(["user", "assistant", "user", "assistant", "system", "tool", None]), random.choice(["Yes.", "No!", "cut", " \n", "", None, "Done? \t", f"Turn {turn}."]), "x"))
    return rows


def test_edits_match_a_plain_search(spark):
    rows = made_up(400)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(7)
    want = {conv: plain_repair([r[1:4] for r in rows if r[0] == conv]) for conv in {r[0] for r in rows}}
    for segment in (1, 3, 4096):
        planned = conversations.plan_edits(docs, segment=segment)
        assert {r.conv: tuple(r)[1:] for r in conversations.report_repairs(planned).collect()} == want
    turns = conversations.repaired_turns(planned).orderBy("conv", "at", "part").groupBy("conv").agg(F.sort_array(F.collect_list(F.struct("at", "part", "role", "text"))).alias("t"))
    assert {r.conv: hashlib.sha256("\n".join(f"{t.role}:{t.text}" for t in r.t).encode()).hexdigest() for r in turns.collect()}.items() <= {c: w[-1] for c, w in want.items()}.items()


def test_long_conversations_keep_few_vectors():
    random = Random(2)
    for size in (0, 1, 2, 3, 50, 2000):
        codes = "".join(random.choices("suaxSUA-", k=size))
        edits, state = conversations.cheapest_edits(codes)
        roles = "".join(c.lower() if e == "K" else e[-1] for c, made in zip(codes, edits) for e in re.findall("D|K|[IR][ua]", made) if e != "D")
        assert len(edits) == size and re.fullmatch("(s?(ua)+)?", roles) and state in (conversations.START, conversations.ASSISTANT)


def test_repeated_rows_nulls_and_no_rows(spark):
    rows = [(1, 0, "user", "Hello.", "x")] * 3 + [(1, 1, "assistant", "Hello.", "x"), (None, None, None, None, None), (2, 0, "user", "word " * 50_000 + "end.", "x")]
    found = {r.conv: r for r in conversations.report_repairs(conversations.plan_edits(spark.createDataFrame(rows, SCHEMA))).collect()}
    assert (found[1].audit, found[1].duplicate, found[1].cost) == ("KDDK", 2, 4) and (found[None].audit, found[None].blank) == ("D", 1)
    assert found[2].audit == "D"
    assert conversations.report_repairs(conversations.plan_edits(spark.createDataFrame([], SCHEMA))).count() == 0
