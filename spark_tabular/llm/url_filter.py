"""URL filtering with rules and a character language model for what the rules leave open.

Two variable-order Markov models learn the characters of accepted and of rejected URLs. A character's
probability blends all orders from four preceding characters down to none (Witten-Bell smoothing).
A URL is judged by the mean log ratio of both models per character, against a threshold calibrated
on URLs that the models didn't see.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from spark_tabular.llm.common import lower_ascii, read_table, saved, small_side

ORDER = 4
START, END = "\x02", "\x03"
#: A rule is a host and the start of a path; it also fits all subdomains.
RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))


def host_of(url: Column) -> Column:
    """The lower-cased host after the first ``://``; empty without one."""
    return F.coalesce(lower_ascii(F.regexp_extract(url, "://([^/?#]*)", 1)), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...] = RULES) -> Column:
    """A struct (``rule``, ``verdict``) of the longest rule that fits, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _grams(text: str, length: Column) -> Column:
    """The last ``length`` characters up to each character of the text and its end mark."""
    padded = F.concat(F.lit(START * ORDER), F.col(text), F.lit(END))
    return F.transform(F.sequence(F.lit(ORDER + 1), F.length(padded)), lambda i: F.substring(padded, i - length + 1, length))


def fit_character_models(urls: DataFrame) -> DataFrame:
    """Counts of both models: ``gram``, and how often accepted and rejected URLs hold it.

    ``urls`` has ``text``, the boolean ``accepted`` and the number ``n`` of rows with that text.
    """
    lengths = F.explode(F.sequence(F.lit(1), F.lit(ORDER + 1))).alias("length")
    grams = urls.select("text", "accepted", "n", lengths).select("accepted", "n", F.explode(_grams("text", F.col("length"))).alias("gram"))
    return grams.groupBy("gram").agg(F.sum(F.when(F.col("accepted"), F.col("n")).otherwise(0)).alias("yes"), F.sum(F.when(F.col("accepted"), 0).otherwise(F.col("n"))).alias("no"))


def gram_ratios(counts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The log ratio of both models for each ``gram`` of ``wanted``: its last character after the others."""
    before = F.expr("left(gram, length(gram) - 1)")
    contexts = counts.groupBy(before.alias("context")).agg(
        F.sum("yes").alias("all_yes"), F.sum("no").alias("all_no"),
        F.count_if(F.col("yes") > 0).alias("kinds_yes"), F.count_if(F.col("no") > 0).alias("kinds_no"))
    contexts = saved(contexts, "url-contexts")
    known = None
    for length in range(1, ORDER + 2):
        part = wanted.select(F.expr(f"right(gram, {length})").alias("gram")).distinct() if length <= ORDER else wanted
        part = part.join(counts, "gram", "left").join(contexts, before == F.col("context"), "left")
        if known is None:
            part = part.withColumn("p_yes", F.lit(1 / 256)).withColumn("p_no", F.lit(1 / 256))
        else:
            part = part.join(known.withColumnRenamed("gram", "shorter"), F.expr(f"right(gram, {length - 1})") == F.col("shorter"))
        blend = {}
        for side in ("yes", "no"):
            count, total, kinds = (F.coalesce(f"{c}{side}", F.lit(0)) for c in ("", "all_", "kinds_"))
            blend[side] = F.when(total > 0, (count + kinds * F.col(f"p_{side}")) / (total + kinds)).otherwise(F.col(f"p_{side}")).alias(f"p_{side}")
        known = part.select("gram", *blend.values())
    return known.select("gram", (F.log("p_yes") - F.log("p_no")).alias("ratio"))


def best_threshold(scores: DataFrame) -> float:
    """The cut that keeps accepted and drops rejected URLs best, both classes weighing the same.

    It lies halfway between the scores on both of its sides.

    ``scores`` has ``score``, ``accepted`` and ``n``; it is summed into bins of a hundredth first.
    """
    bins = scores.groupBy(F.greatest(F.lit(-2000), F.least(F.lit(2000), F.floor(F.col("score") * 100))).alias("bin")).agg(
        F.sum(F.when(F.col("accepted"), F.col("n")).otherwise(0)).alias("yes"), F.sum(F.when(F.col("accepted"), 0).otherwise(F.col("n"))).alias("no"))
    upward = Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    middle = (F.col("bin") + F.coalesce(F.lag("bin").over(Window.orderBy("bin")) + 1, F.col("bin"))) / 200
    cut = bins.select(middle.alias("cut"), (F.coalesce(F.sum("no").over(upward), F.lit(0)) / F.sum("no").over(whole) - F.coalesce(F.sum("yes").over(upward), F.lit(0)) / F.sum("yes").over(whole)).alias("gain"))
    best = cut.where("gain is not null").orderBy(F.desc("gain"), F.abs("cut"), "cut").first()
    return best.cut if best else 0.0


def judge_urls(pages: DataFrame, url: str = "url", key: str = "page_id", rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """Allow or block every URL of ``pages``.

    Returns per row ``key``, ``host``, ``path``, ``rule`` (the longest that fits, or null), ``verdict``
    and ``score``. The rules decide where one fits, and their verdicts teach the models, which
    decide the rest. A null URL counts as an empty one. Where the rules accept or reject nothing, the
    threshold is 0.
    """
    parsed = pages.select(F.col(key).alias("id"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    parsed = parsed.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    texts = parsed.groupBy(F.concat("host", "path").alias("text")).agg(F.first("found.verdict").alias("verdict"), F.count("*").alias("n"))
    texts = saved(texts.select("text", (F.col("verdict") == "allow").alias("accepted"), "n", (F.pmod(F.xxhash64("text"), F.lit(5)) == 0).alias("held_out")), "url-texts")
    counts = saved(fit_character_models(texts.where("accepted is not null and not held_out")), "url-grams")
    places = texts.select("text", F.explode(_grams("text", F.lit(ORDER + 1))).alias("gram"))
    ratios = saved(gram_ratios(counts, saved(places.select("gram").distinct(), "url-wanted")), "url-ratios")
    scores = saved(places.join(small_side(ratios, 64), "gram").groupBy("text").agg(F.avg("ratio").alias("score")).join(texts, "text"), "url-scores")
    threshold = best_threshold(scores.where("accepted is not null and held_out"))
    scored = parsed.withColumn("text", F.concat("host", "path")).join(small_side(scores.select("text", "score"), 256), "text")
    verdict = F.coalesce("found.verdict", F.when(F.col("score") >= threshold, "allow").otherwise("block"))
    return scored.select(F.col("id").alias(key), "host", "path", F.col("found.rule").alias("rule"), verdict.alias("verdict"), "score")


def run_url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the URL of every page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``score``."""
    return judge_urls(read_table(spark, data_dir, "pages"))
