"""Removal of lines that a site repeats on many of its pages.

A line's site-relative frequency is the number of the site's pages that hold it, divided by all pages
of the site. Menus, banners and notices score high; sentences of an article don't. Pages with equal
text count once, and near copies hardly more, so that copies of an article don't turn its sentences into
boilerplate. A page counts in full if it has text of its own beside the repeated lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_tabular.llm.common import BROADCAST_BYTES, SPACE, free_name, read_table, saved, small_side


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def _marked_lines(text: Column) -> Column:
    """The distinct filled lines of a text: ``line`` (its digest), ``size`` in words, and the ``least``
    and ``most`` of the digests of all runs of three words. An edited line mostly keeps one of these two."""
    lines = F.array_distinct(F.transform(F.filter(F.split(text, "\n"), lambda x: F.trim(x) != ""), lambda x: F.trim(x)))
    words = F.transform(lines, lambda x: F.struct(_line_key(x).alias("line"), F.split(x, SPACE).alias("words")))
    run = lambda w: F.transform(F.slice(w, F.lit(1), F.greatest(F.size(w) - 2, F.lit(1))), lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)))
    runs = F.transform(words, lambda x: F.struct(x["line"].alias("line"), F.size(x["words"]).alias("size"), run(x["words"]).alias("runs")))
    return F.transform(runs, lambda x: F.struct(x["line"].alias("line"), x["size"].alias("size"), F.array_min(x["runs"]).alias("least"), F.array_max(x["runs"]).alias("most")))


def frequent_lines(pages: DataFrame, site: str = "source", text: str = "text", max_ratio: float = 0.05,
                   min_pages: int = 3) -> DataFrame:
    """The lines on over ``max_ratio`` of their site's pages, and on ``min_pages`` at least.

    Returns ``site``, ``line`` (a 64-bit hash of the trimmed line) and ``ratio``. A null site is a
    site of its own. Blank lines and null texts don't count. The hash of site, page and line together
    deals out the rows, so a site with a third of all pages is spread over all tasks.

    Lines on enough pages are counted again, to tell menus from copied articles. A page has text of its own if
    over half of its other lines, with three words at least, are neither repeated on the site nor edited from
    a repeated line; such a page counts in full. The rest are mostly near copies. They count by the least and the greatest
    digest of their other repeated lines, which copies mostly share: the mean number of distinct ones stands for
    them. A page without other repeated lines counts in full. The sum never exceeds the plain count, so the first count loses nothing.
    """
    page = pages.select(F.col(site).alias("site"), F.xxhash64(F.col(text)).alias("page"), F.col(text).alias("text")).where("text is not null")
    page = saved(page.select("site", "page", F.array_sort(_marked_lines(F.col("text"))).alias("lines")), "marked-lines")
    digests = F.array_distinct(F.concat("lines.line", "lines.least", "lines.most"))
    found = page.select("site", "page", F.explode(digests).alias("digest")).distinct().groupBy("site", "digest").agg(F.count("*").alias("pages"))
    totals = saved(page.select("site", "page").distinct().groupBy("site").agg(F.count("*").alias("all_pages")), "site-pages")
    often = found.where(F.col("pages") >= min_pages).join(totals.withColumnRenamed("site", "of_site"), F.col("site").eqNullSafe(F.col("of_site")))
    often = often.where(F.col("pages") / F.col("all_pages") > max_ratio).groupBy("of_site", "all_pages").agg(F.collect_list("digest").alias("repeated"))
    often = saved(often, "repeated-digests")
    size = often.agg(F.sum(8 * F.size("repeated") + 64)).first()[0] or 0

    held = page.join(F.broadcast(often) if size <= BROADCAST_BYTES else often, F.col("site").eqNullSafe(F.col("of_site")))
    known = lambda digest: F.array_contains("repeated", digest)
    held = held.select("site", "page", "all_pages", "repeated", "lines", F.filter("lines", lambda x: known(x["line"])).alias("found")).where(F.size("found") > 0)
    held = held.withColumn("new", F.filter("lines", lambda x: ~(known(x["line"]) | known(x["least"]) | known(x["most"]))))
    held = held.withColumn("own", (2 * F.size("new") > F.size("lines") - F.size("found")) & (F.aggregate("new.size", F.lit(0), lambda a, b: a + b) >= 3))
    ends = F.array(*[F.get("found", i)["line"] for i in (F.lit(0), F.lit(1), F.size("found") - 2, F.size("found") - 1)])
    held = held.select("site", "page", "all_pages", "own", ends.alias("ends"), F.explode("found.line").alias("line"))
    other = lambda first, then: F.coalesce(F.when(F.get("ends", F.lit(first)) == F.col("line"), F.get("ends", F.lit(then))).otherwise(F.get("ends", F.lit(first))), F.col("page"))
    held = held.select("site", "line", "all_pages", F.when(F.col("own"), F.col("page")).alias("page"),
                       F.when(~F.col("own"), other(0, 1)).alias("least"), F.when(~F.col("own"), other(3, 2)).alias("most"))
    counted = held.groupBy("site", "line", "all_pages").agg((F.count_distinct("page") + (F.count_distinct("least") + F.count_distinct("most")) / 2).alias("pages"))
    return counted.where(F.col("pages") >= min_pages).select("site", "line", (F.col("pages") / F.col("all_pages")).alias("ratio")).where(F.col("ratio") > max_ratio)


def drop_frequent_lines(pages: DataFrame, site: str = "source", text: str = "text", max_ratio: float = 0.05,
                        min_pages: int = 3, dropped: str | None = None) -> DataFrame:
    """``pages`` without its sites' boilerplate lines; every row and column stays.

    A text of which no line is left becomes empty; a null text stays null. ``dropped`` names a new
    column for the number of lines taken out. A site has at most (mean lines per page / ``max_ratio``)
    such lines, which therefore fit in one array per site.
    """
    found = saved(frequent_lines(pages, site, text, max_ratio, min_pages), "frequent-lines")
    by_site, known, lines = free_name(pages, "boiler_site"), free_name(pages, "boiler_known"), free_name(pages, "boiler_lines")
    listed = found.groupBy("site").agg(F.collect_list("line").alias(known)).withColumnRenamed("site", by_site)
    if small_side(found, 64) is not found:
        listed = F.broadcast(listed)
    joined = pages.join(listed, F.col(site).eqNullSafe(F.col(by_site)), "left")
    keep = F.filter(F.split(text, "\n"), lambda x: ~F.array_contains(F.col(known), _line_key(x)))
    joined = joined.withColumn(lines, F.when(F.col(known).isNotNull(), keep))
    count = F.coalesce(F.size(F.split(text, "\n")) - F.size(lines), F.lit(0))
    out = [F.coalesce(F.array_join(lines, "\n"), F.col(text)).alias(c) if c == text else F.col(f"`{c}`") for c in pages.columns]
    return joined.select(*out, *([F.when(F.col(lines).isNull(), 0).otherwise(count).alias(dropped)] if dropped else []))


def run_boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines its source repeats on over a twentieth of its documents.

    One row per document: ``doc_id``, ``text`` and ``lines_dropped``.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return drop_frequent_lines(docs, dropped="lines_dropped").select("doc_id", "text", "lines_dropped")


#: The same in plain SQL over a table ``documents``.
BOILERPLATE_LINES_SQL = r"""
with page as (select distinct source, text from documents where text is not null),
total as (select source, count(*) as all_pages from page group by source),
lines as (select source, text, list_distinct(list_filter(list_transform(string_split(text, chr(10)), lambda x: trim(x, ' ')), lambda x: x <> '')) as lines from page),
line as (select source, text, lines, unnest(lines) as line from lines),
word as (select source, text, lines, line, regexp_split_to_array(line, '[\x20\x09-\x0D]+') as words from line),
run as (select *, list_transform(range(1, greatest(len(words) - 2, 1) + 1), lambda i: hash([words[i], words[i + 1], words[i + 2]])) as runs from word),
marked as (select source, text, lines, line, len(words) as size, unnest([hash(line), list_min(runs), list_max(runs)]) as digest from run),
repeated as (
    select m.source, digest from marked m join total t on t.source is not distinct from m.source
    group by all having count(distinct text) >= 3 and count(distinct text) > 0.05 * any_value(all_pages)),
judged as (
    select m.source, text, lines, line, any_value(size) as size, bool_or(r.digest is not null) as known, bool_or(r.digest is not null and r.digest = hash(line)) as shared
    from marked m left join repeated r on r.source is not distinct from m.source and r.digest = m.digest group by all),
own as (
    select source, text from judged group by source, text
    having 2 * count(*) filter (not known) > count(*) filter (not shared) and sum(size) filter (not known) >= 3),
held as (
    select j.source, j.line, j.text, o.text is not null as own,
        list_sort(list_transform(list_filter(list(j.line) over (partition by j.source, j.text), lambda x: x <> j.line), lambda x: md5(x))) as others
    from judged j left join own o on o.source is not distinct from j.source and o.text = j.text where shared),
counted as (
    select source, line, count(distinct text) filter (own)
        + (count(distinct coalesce(others[1], text)) filter (not own) + count(distinct coalesce(others[-1], text)) filter (not own)) / 2 as pages
    from held group by source, line),
often as (select c.source, line from counted c join total t on t.source is not distinct from c.source where pages >= 3 and pages > 0.05 * all_pages),
doc as (
    select doc_id, text, string_split(text, chr(10)) as lines,
        coalesce((select list(line) from often o where o.source is not distinct from d.source), []) as known
    from documents d),
kept as (select *, list_filter(lines, lambda x: not list_contains(known, trim(x, ' '))) as left_over from doc)
select doc_id, case when text is not null then coalesce(array_to_string(left_over, chr(10)), '') end as text,
    coalesce(len(lines) - len(left_over), 0) as lines_dropped
from kept
"""
