"""URL filter: rules first, then two character models, in Spark expressions only.

The URLs that a rule decides train two Markov models, one for accepted and one
for rejected URLs. A character is predicted from the ORDER characters before
it. Each order is smoothed with the next lower one down to equal chances, so
rare contexts fall back on shorter ones. A URL's score is the difference of its
log-likelihoods divided by its length, and the scores of the training URLs set
the cut-off between both kinds.

The models are tables of character sequences, made by groupings and joins. The
frequent sequences, at most HOT of them by their share of all text, are
broadcast, so that no task gets all rows with "exampl"; the others are joined
by a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venuescope.llm.workspace import Workspace

ORDER = 4
SMOOTHING = 2.0
CHARACTERS = 256
HOT = 1000

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: str = "url") -> tuple[Column, Column]:
    """Host after the first "://" in lower case, and path. Both are empty without "://"."""
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(at > 0, F.substring(F.col(url), at + 3, F.length(url))).otherwise("")
    return F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), UPPER, LOWER), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def spelling(url: str = "url") -> Column:
    """Everything after the first "://", query string included, with the host in lower case."""
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(at > 0, F.substring(F.col(url), at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    return F.concat(F.translate(host, UPPER, LOWER), F.substring(rest, F.length(host) + 1, F.length(rest)))


def matching_rule(rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule (verdict, host/path) that fits `host` and `path`, or null.
    A rule holds for its host and all subdomains, and for all paths that start with its own."""
    fits = []
    for _, rule in sorted(rules, key=lambda r: (-len(r[1]), r[1])):
        host, slash, path = rule.partition("/")
        here = (F.col("host") == host) | F.col("host").endswith("." + host)
        fits.append(F.when(here & F.col("path").startswith(slash + path), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _sequences(text: Column) -> Column:
    """Each character of the text and of its end mark, after the ORDER characters before it."""
    padded = F.concat(F.lit("\x02" * ORDER), text, F.lit("\x03"))
    return F.transform(F.sequence(F.lit(1), F.length(text) + 1), lambda i: F.substring(padded, i, F.lit(ORDER + 1)))


def _log_ratios(counts: DataFrame) -> DataFrame:
    """counts: (seq, n, good, bad). Returns (seq, n, ratio): the log of the last
    character's probability among accepted URLs over that among rejected ones."""
    lower = None
    for order in range(ORDER + 1):
        seq = F.substring("seq", ORDER + 1 - order, order + 1)
        table = counts.groupBy(seq.alias("seq")).agg(*[F.sum(c).alias(c) for c in ("n", "good", "bad")])
        context = Window.partitionBy(F.substring("seq", 1, order))
        table = table.select("*", F.sum("good").over(context).alias("all_good"), F.sum("bad").over(context).alias("all_bad"))
        if lower is None:
            table = table.select("*", F.lit(1 / CHARACTERS).alias("low_good"), F.lit(1 / CHARACTERS).alias("low_bad"))
        else:
            table = table.join(lower, F.substring("seq", 2, order) == F.col("shorter"))
        chance = [((F.col(c) + SMOOTHING * F.col(f"low_{c}")) / (F.col(f"all_{c}") + SMOOTHING)).alias(f"p_{c}") for c in ("good", "bad")]
        table = table.select("seq", "n", *chance)
        lower = table.select(F.col("seq").alias("shorter"), F.col("p_good").alias("low_good"), F.col("p_bad").alias("low_bad"))
    return table.select("seq", "n", (F.log("p_good") - F.log("p_bad")).alias("ratio"))


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], tail: float = 0.05) -> DataFrame:
    """pages: (page_id, url). rules: (allow or block, host/path). Returns one row
    per input row: page_id, host, path, rule (null if none fits), score and
    verdict: the rule's, else block if the score is below the cut-off. That lies
    halfway between the scores that all but a `tail` of the allowed URLs exceed
    and all but a `tail` of the blocked ones stay below. The models read whole
    URLs, query strings included; rules look at host and path only.

    Null URLs and URLs without "://" have an empty host and path and are judged
    by the models as an empty text. Unless the rules allow some URLs and block
    others, nothing is cut off.
    Equal URLs are scored once. Other columns are ignored.
    """
    ws = Workspace(pages.sparkSession, "url-filter")
    host, path = host_and_path()
    judged = pages.select("page_id", host.alias("host"), path.alias("path"), spelling().alias("text")).withColumn("rule", matching_rule(rules))
    allowed = [rule for verdict, rule in rules if verdict == "allow"]
    judged = judged.withColumn("allowed", F.when(F.col("rule").isNotNull(), F.col("rule").isin(allowed)))
    urls = judged.groupBy(F.xxhash64("text").alias("key")).agg(
        F.first("text").alias("text"), F.first("allowed").alias("allowed"), F.count(F.lit(1)).alias("pages")
    )
    urls = ws.table(urls, "urls")
    spelled = urls.select("key", "allowed", "pages", F.explode(_sequences(F.col("text"))).alias("seq"))
    tally = lambda side: F.coalesce(F.sum(F.when(side, F.col("pages"))), F.lit(0))
    counts = spelled.groupBy("seq").agg(F.sum("pages").alias("n"), tally(F.col("allowed")).alias("good"), tally(~F.col("allowed")).alias("bad"))
    counts = ws.table(counts, "counts")
    ratios = ws.table(_log_ratios(counts), "ratios")

    total = ratios.agg(F.sum("n")).first()[0] or 0
    frequent = F.col("n") * HOT >= total  # at most HOT sequences can have such a share
    marked = spelled.select("key", "seq").join(
        F.broadcast(ratios.filter(frequent).select("seq", F.col("ratio").alias("known"))), "seq", "left"
    )
    rare = marked.filter("known is null").join(ratios.filter(~frequent), "seq").select("key", "ratio")
    scores = marked.filter("known is not null").select("key", F.col("known").alias("ratio")).union(rare)
    scores = ws.table(scores.groupBy("key").agg(F.round(F.avg("ratio"), 9).alias("score")), "scores")
    edge = lambda side, share: F.percentile_approx(F.when(side, F.col("score")), share, 10_000)
    low, high = urls.join(scores, "key").agg(edge(F.col("allowed"), tail), edge(~F.col("allowed"), 1 - tail)).first()
    cut = None if low is None or high is None else (low + high) / 2
    passes = F.lit(True) if cut is None else F.col("score") >= cut
    ws.drop("urls", "counts", "ratios")
    return (
        judged.withColumn("key", F.xxhash64("text")).join(scores, "key", "left")
        .select("page_id", "host", "path", "rule", "score", F.when(F.coalesce("allowed", passes), "allow").otherwise("block").alias("verdict"))
    )
