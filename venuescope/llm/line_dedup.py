"""Boilerplate lines by their frequency within one site and in the whole corpus.

A line counts once per page. It is boilerplate if more pages have it than its
length allows: a short line may recur by chance or be common usage, a long
passage is copied. So a line of a few words may stand on a share of the site's
pages, and the allowance falls with every word until a passage of PASSAGE words
goes as soon as a handful of pages have it. The corpus is judged in the same way
as one more site, which finds what is spread thinly over many sites.

Boilerplate stays on the first page that has it and goes from all others, so no
text disappears from the corpus. Lines are counted and looked up as hashes; the
texts are shuffled once, to meet the list of lines that they lose.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuescope.llm.workspace import Workspace

#: Words from which a line is a passage that doesn't recur by chance.
PASSAGE = 50


def _key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def _too_common(on: Column, pages: Column, max_share: float, min_pages: int) -> Column:
    """Whether `on` of `pages` pages are too many for a line of `words` words. The
    allowed number falls from max_share * pages to min_pages, fastest at first."""
    short = F.pow(1 - F.least(F.col("words") / PASSAGE, F.lit(1.0)), F.lit(2.0))
    allowed = F.pow(max_share * pages, short) * F.pow(F.lit(float(min_pages)), 1 - short)
    return (on >= min_pages) & ((F.col("words") >= PASSAGE) | (on > allowed))


def drop_boilerplate_lines(
    docs: DataFrame, site: str = "source", max_share: float = 0.08, min_pages: int = 4
) -> DataFrame:
    """docs: (doc_id, text, <site>, ...). Returns the input columns with the
    remaining lines as text, and n_lines and n_dropped (columns of these names
    are replaced).

    A line goes if it stands on too many of the site's pages, except on the page
    with the smallest doc_id: on more than about max_share of them for a line of
    one word, on min_pages for one of PASSAGE words, and never on fewer than
    min_pages. A line that is too common in the whole corpus stays on one page of
    the corpus. There, a site's own boilerplate short of a passage counts as one
    page, so that the menu of a large site doesn't go from the others.

    Lines are compared without the blanks around them; blank lines always stay.
    Rows without a site form one site. Repeated rows count as pages of their
    own. A null text stays null and counts as a page without lines.
    """
    ws = Workspace(docs.sparkSession, "line-dedup")
    page = F.xxhash64(F.col(site), F.col("doc_id"), F.col("text"))
    totals = ws.table(docs.groupBy(F.col(site).alias("of")).agg(F.count(F.lit(1)).alias("pages")), "totals")
    filled = F.filter(F.split("text", "\n", -1), lambda line: F.length(F.trim(line)) > 0)
    keys = F.transform(filled, lambda line: F.struct(_key(line).alias("line"), F.size(F.split(F.trim(line), r"\s+")).alias("words")))
    lines = docs.select(F.col(site).alias("site"), "doc_id", page.alias("page"), F.explode(F.array_distinct(keys)).alias("key"))
    lines = ws.table(lines.select("site", "doc_id", "page", "key.*"), "lines")

    counted = lines.groupBy("site", "line").agg(F.count(F.lit(1)).alias("on"), F.min("doc_id").alias("first"), F.first("words").alias("words"))
    counted = counted.join(totals, F.col("site").eqNullSafe(F.col("of"))).withColumn(
        "common", _too_common(F.col("on"), F.col("pages"), max_share, min_pages)
    )
    counted = ws.table(counted.select("site", "line", "on", "first", "words", "common"), "counted")
    here = counted.filter("common").select(F.col("site").alias("of"), "line", "first")
    n_pages = F.lit(totals.agg(F.sum("pages")).first()[0] or 0)
    everywhere = counted.groupBy("line").agg(
        F.sum(F.when(F.col("common") & (F.col("words") < PASSAGE), 1).otherwise(F.col("on"))).alias("on"),
        F.min("first").alias("first"), F.first("words").alias("words"),
    ).filter(_too_common(F.col("on"), n_pages, max_share, min_pages)).select("line", "first")

    elsewhere = ~F.col("first").eqNullSafe(F.col("doc_id"))
    of_site = lines.join(here, (lines["line"] == here["line"]) & F.col("site").eqNullSafe(F.col("of"))).filter(elsewhere)
    of_corpus = lines.join(everywhere, "line").filter(elsewhere)
    gone = of_site.select("page", lines["line"]).union(of_corpus.select("page", "line"))
    gone = ws.table(gone.groupBy(F.col("page").alias("_gone_from")).agg(F.collect_set("line").alias("_here")), "gone")

    kept = F.filter("_lines", lambda line: ~F.array_contains("_here", _key(line)) | (F.length(F.trim(line)) == 0))
    columns = [c for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
    return (
        # one plan at every size: sorted by page, however short the list of lines is
        docs.join(gone.hint("merge"), page == F.col("_gone_from"), "left")
        .withColumn("_lines", F.split("text", "\n", -1))
        .withColumn("_kept", F.when(F.size("_here") > 0, kept).otherwise(F.col("_lines")))
        .select(
            *columns,
            F.when(F.size("_kept") < F.size("_lines"), F.array_join("_kept", "\n")).otherwise(F.col("text")).alias("text"),
            F.greatest(F.size("_lines"), F.lit(0)).alias("n_lines"),
            F.coalesce(F.size("_lines") - F.size("_kept"), F.lit(0)).alias("n_dropped"),
        )
    )
