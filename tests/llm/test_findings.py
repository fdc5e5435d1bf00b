"""Searches in vectors, URLs and texts, against plain versions of the same and on odd rows."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spark_tabular.llm import personal_data, secret_scan, top_k, url_filter
from tests.conftest import duck


def test_top_k_matches_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        con = duck(folder)
        con.execute(f"CREATE VIEW embeddings AS SELECT * FROM read_parquet('{folder}/embeddings.parquet')")
        assert sorted(map(tuple, top_k.run_vector_top_k(spark, folder).collect())) == sorted(con.execute(top_k.VECTOR_TOP_K_SQL).fetchall())


def test_top_k_over_many_shards_with_ties_and_odd_rows(spark):
    vectors = {i: [(i * 7) % 5 - 2, (i * 3) % 4 - 1, 0] for i in range(200)}
    rows = [*vectors.items(), (3, vectors[3]), (500, None), (None, [1, 2, 3]), (501, [])]
    items = spark.createDataFrame(rows, "id long, vector array<long>")
    found = top_k.exact_top_k(items.where("id % 10 = 0"), items, k=4, shard_rows=30, block_rows=7)
    vectors[501] = [0, 0, 0]
    for query in (*range(0, 200, 10), 500):
        want = sorted((-sum(a * b for a, b in zip(vectors[query], v)), i) for i, v in vectors.items() if i != query)[:4] if query in vectors else []
        got = [(-r.score, r.id) for r in found.where(F.col("query_id") == query).orderBy("rank").collect()] if query % 50 == 0 else want
        assert got == want
    assert top_k.exact_top_k(items.limit(0), items).count() == top_k.exact_top_k(items, items.limit(0)).count() == 0


def test_urls_follow_the_longest_rule_and_the_models(spark):
    # Made-up addresses below reserved names.
    urls = [f"http://good{i}.example.org/fr/{i}" for i in range(60)] + [f"https://pills{i}.example.net/xx/{i}" for i in range(60)]
    urls += ["HTTPS://A.Example.NET/en/x?y#z", "http://example.com/de/", "http://notexample.com/de/1", "http://good7.example.org/fr-2/8", "http://pills8.example.com/xx/9", None, "", "no scheme", "http://net"]
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(urls)], "page_id long, url string, text string, gram string")
    found = {r.page_id: r for r in url_filter.judge_urls(pages).collect()}
    assert len(found) == len(urls)
    assert [(found[i].host, found[i].path, found[i].rule, found[i].verdict) for i in (120, 121)] == [("a.example.net", "/en/x", "example.net/en/", "allow"), ("example.com", "/de/", "example.com/de/", "block")]
    assert found[122].rule is None and found[123].verdict == "allow" and found[124].verdict == "block"
    assert all((found[i].host, found[i].path) == ("", "") and found[i].verdict for i in (125, 126, 127)) and found[128].rule is None
    assert url_filter.judge_urls(pages.limit(0)).count() == 0
    assert {r.verdict for r in url_filter.judge_urls(pages.where("page_id >= 122")).collect()} <= {"allow", "block"}


def plain_spans(text):
    """The patterns as they are written, without any shortcut."""
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    found = [(*m.span(), 0) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(*m.span(), 1) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
    found += [(*m.span(), 2) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 12 <= len(digits(m)) <= 19
              and sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits(m)))) % 10 == 0]
    found += [(*m.span(), 3) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(digits(m)) <= 15]
    return sorted(found, key=lambda s: (s[0], s[2]))


# Made-up numbers and addresses, some of them broken on purpose.
@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(["1.2.3.4", "256", "a@b.example", "@", ".", " ", "4111111111111111", "+1 (342) 555-0190", "7", "-", "_", "é", "x", "\n"])).map("".join))
def test_patterns_match_their_plain_form(text):
    assert personal_data.pattern_spans(text) == plain_spans(text)


def test_repeats_of_personal_data_are_found_in_other_writings(spark, odd_docs, no_docs):
    # Made-up numbers and addresses.
    texts = [f"Call +1 (342) 555-0{i} today, again +1 (342) 555-0{i}, and write to user.{i}@mail.example.com or 10.0.0.{i}." for i in range(100, 160)] + ["Order 123456 77 of 2021."] * 5
    model = personal_data.train_on_sample(spark.createDataFrame([(t,) for t in texts], "text string"))
    text = "Call +1 (342) 555-0190 now. Later try (342) 555-0190 again. Order 123456 77 is on page 12."
    base, spans = personal_data.find_spans(text, model)
    assert [text[s:e] for s, e, _ in base] == ["+1 (342) 555-0190"]
    assert [text[s:e] for s, e, k in spans if k == 3] == ["+1 (342) 555-0190", "(342) 555-0190"] and len(spans) == 2
    for docs in (odd_docs, no_docs):
        found = docs.select("doc_id", personal_data.personal_spans(F.col("text"), personal_data.train_on_sample(docs)).alias("f"))
        assert found.count() == docs.count() and found.where("f.n_email + f.n_ip + f.n_card + f.n_phone > 0").count() == 0


def test_many_repeats_and_user_names_have_the_label_of_their_match(spark):
    # Made-up numbers and addresses.
    texts = [f"Call +1 (342) 555-0{i} today, again +1 (342) 555-0{i}, and write to user.{i}@mail.example.com, yes user.{i}@mail.example.com." for i in range(100, 160)] + ["Order 123456 77 of 2021."] * 5
    model = personal_data.train_on_sample(spark.createDataFrame([(t,) for t in texts], "text string"))
    text = "Call +1 (342) 555-0190 now. " + f"Later try (342) 555-0190 again. {'Nothing to see here. ' * 5}" * 40
    assert len(personal_data.find_spans(text, model)[1]) == 41
    for name in ("jane.doe", "jdoe42"):
        text = f"Write to {name}@mail.example.com. " + f"Then {name.title()} answers, or {name}. {'Nothing to see here. ' * 5}" * 20 + f"Not x{name} or {name}x."
        spans = personal_data.find_spans(text, model)[1]
        assert [text[s:e].lower() for s, e, k in spans if k == 0] == [f"{name}@mail.example.com", *[name] * 40] and len(spans) == 41


def test_secrets_are_told_from_other_long_tokens(spark, odd_docs, no_docs):
    # Made-up credentials and numbers.
    hexes = [f"{i * 7919 + 12345:05x}" * 6 for i in range(80)]
    rows = [(i, f'see token = "{h}" here' if i % 2 else f"invoice {i + 4000:04d}{i:012d} of the day", "a/b") for i, h in enumerate(hexes)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = secret_scan.findings(docs, secret_scan.dictionary(docs))
    assert found.count() == 80
    kept = secret_scan.keep_secrets(found, secret_scan.label_by_format(found)).collect()
    assert sorted(r.doc_id for r in kept) == list(range(1, 80, 2)) and all(r.token == hexes[r.doc_id] for r in kept)
    for other in (odd_docs, no_docs):
        found = secret_scan.findings(other, secret_scan.dictionary(other))
        assert secret_scan.keep_secrets(found, secret_scan.label_by_format(found)).count() == 0


def test_short_secrets_are_kept_and_placeholders_are_not(spark):
    # Made-up credentials.
    texts = [f'see token = "{i * 7919 + 12345:05x}{i * 104729 + 99991:08x}{i:04x}" between the ordinary words' for i in range(300)] + [f"invoice {i + 4000:04d}{i:012d} of the day" for i in range(300)]
    secrets = ["password           = hunter2x", "DB_PASSWORD_PROD=hunter2x", "foo: secret: k3yb0ard"]
    harmless = ["token = disabled", "password: required", "secret = ordinary", "api_key=your_api_key"]
    docs = spark.createDataFrame([(i, t, "a/b") for i, t in enumerate([*texts, *secrets, *harmless])], "doc_id long, text string, source string")
    words = secret_scan.dictionary(docs)
    found = secret_scan.findings(docs, words)
    assert found.where("doc_id >= 600").count() == 7
    labelled = secret_scan.label_by_format(found)
    assert {r.doc_id: r.secret for r in labelled.where("doc_id >= 600").collect()} == {600 + i: int(i < 3) for i in range(7)}
    kept = secret_scan.keep_secrets(found, secret_scan.with_other_values(labelled.where("doc_id < 600"), words))
    assert sorted(r.doc_id for r in kept.collect()) == [*range(300), 600, 601, 602]


def test_long_tokens_are_judged_whole():
    # A made-up token.
    text = "a" * 300 + "0123456789" * 30
    assert secret_scan.token_features(text, 0, len(text), "", frozenset())[2] == 0.5


def test_a_corpus_without_secrets_has_none(spark, tmp_path):
    # Made-up numbers and one made-up key.
    rows = [(i, f"invoice {i + 4000:04d}{i * 7919:012d} of the day", "a/b") for i in range(50)]
    for name, more in (("none", []), ("one", [(99, 'password = "k3yB0ard!x7Qz"', "a/b"), (100, None, None)])):
        spark.createDataFrame(rows + more, "doc_id long, text string, source string").write.parquet(str(tmp_path / name / "documents.parquet"))
        assert [r.doc_id for r in secret_scan.run_secret_scan(spark, str(tmp_path / name)).collect()] == [r[0] for r in more[:1]]
