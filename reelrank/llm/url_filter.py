"""URL filter: rules for hosts and paths first, character models for the rest.

URLs that a rule allows or blocks teach two character models. Both are smoothed Markov models of
variable order: the chance of a character after its last few ones mixes what followed them with
the chance after one character less (Witten-Bell), so that rare endings lean on shorter ones. A
URL's score is the mean difference of its characters' log-likelihoods under the two.

The models are tables of character sequences, which grow with the URLs and meet them in a join.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.session import ensure_checkpoint_dir

ORDER = 4
START, END = "\x02", "\x03"
UNSEEN = 1 / 256  # the chance of a character about which nothing is known
STEP = 0.01  # between the thresholds tried


class Rule(NamedTuple):
    """Allows or blocks a host with all its subdomains, where the path starts with ``path``."""

    host: str
    path: str
    allows: bool

    @property
    def text(self) -> str:
        return self.host + self.path


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A to Z in lower case) and path of a URL, both empty without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                       "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def _by_rule(rules: Sequence[Rule]) -> Column:
    """The longest of ``rules`` that fits columns host and path, as (rule, allows)."""
    found = F.lit(None).cast("struct<rule:string,allows:boolean>")
    for rule in sorted(rules, key=lambda r: len(r.text)):
        fits = (F.concat(F.lit("."), "host").endswith("." + rule.host)
                & F.col("path").startswith(rule.path))
        found = F.when(fits, F.struct(F.lit(rule.text).alias("rule"),
                                      F.lit(rule.allows).alias("allows"))).otherwise(found)
    return found


def _sequences(text: Column, order: int) -> Column:
    """Each character of ``text`` and its end, after the ``order`` characters before it."""
    letters = F.filter(F.split(text, ""), lambda c: c != "")
    signs = F.concat(F.array(*[F.lit(START)] * order), letters, F.array(F.lit(END)))
    # As a variable of its own, the array is made once and not for every character.
    return F.transform(F.array(signs), lambda all_signs: F.transform(
        F.sequence(F.lit(1), F.size(all_signs) - order),
        lambda i: F.array_join(F.slice(all_signs, i, order + 1), "")))[0]


def _chances(counts: DataFrame, order: int) -> DataFrame:
    """The difference of log-likelihoods of the last character of each ``sequence`` of ``counts``
    (sequence, allowed, blocked), given those before it."""
    sides = ("allowed", "blocked")
    shorter = None
    for length in range(order + 1):
        own = (counts.groupBy(F.substring("sequence", order - length + 1, length + 1).alias("s"))
               .agg(*(F.sum(side).alias(side) for side in sides)))
        before = Window.partitionBy(F.substring("s", 1, length))
        if shorter is None:
            own = own.select("*", *(F.lit(UNSEEN).alias(f"{side}_less") for side in sides))
        else:
            own = own.withColumn("shorter", F.substring("s", 2, length)).join(shorter, "shorter")
        chances = []
        for side in sides:
            kinds = F.count_if(F.col(side) > 0).over(before)
            total = F.sum(side).over(before) + kinds
            less = F.col(f"{side}_less")
            chances.append(F.when(total > 0, (F.col(side) + kinds * less) / total).otherwise(less)
                           .alias(f"{side}_less"))
        shorter = own.select(F.col("s").alias("shorter"), *chances)
    return shorter.select(F.col("shorter").alias("sequence"),
                          (F.log("allowed_less") - F.log("blocked_less")).alias("difference"))


def _threshold(scored: DataFrame) -> float:
    """The score from which URLs are let through: the one with the least sum of both error rates
    on ``scored`` (score, allows), the middle one of equally good ones, and 0 if a side is
    missing."""
    steps = (scored.groupBy(F.round(F.col("score") / STEP).cast("int").alias("step"))
             .agg(F.count_if("allows").alias("allowed"), F.count_if(~F.col("allows"))
                  .alias("blocked")).orderBy("step").collect())
    allowed, blocked = (sum(r[side] for r in steps) for side in ("allowed", "blocked"))
    if not allowed or not blocked:
        return 0.0
    edges = [(1.0, steps[0].step - 1)]
    lost = kept_out = 0
    for row in steps:
        lost, kept_out = lost + row.allowed, kept_out + row.blocked
        edges.append((lost / allowed + 1 - kept_out / blocked, row.step))
    least = min(error for error, _ in edges)
    at = [i for i, (error, _) in enumerate(edges) if error == least]
    i = at[len(at) // 2]
    above = edges[i + 1][1] if i + 1 < len(edges) else edges[i][1] + 1
    return (edges[i][1] + above) / 2 * STEP


def judge_urls(pages: DataFrame, rules: Sequence[Rule], order: int = ORDER) -> DataFrame:
    """Allow or block the ``url`` of every row of ``pages`` (page_id, url).

    The longest fitting rule decides. For other URLs the models decide, which learn from the host
    and path of those with a rule, each distinct one counting once. One in five of these is kept
    back to set the threshold. Returns page_id, url, host, path, rule (null without one), verdict
    (allow or block) and score (the mean difference per character, null with a rule).

    A null URL or one without ``://`` has an empty host and path, and is scored like any other. If
    no rule fits any URL, nothing is known against the others and all are allowed. Repeated rows
    are judged alike. An empty table gives no rows; other columns are ignored.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    host, path = host_and_path(pages["url"])
    urls = (pages.select("page_id", "url", host.alias("host"), path.alias("path"))
            .withColumn("judged", _by_rule(rules)))
    kept_back = F.pmod(F.xxhash64("host", "path"), F.lit(5)) == 0
    places = (urls.groupBy("host", "path").agg(F.first("judged.allows").alias("allows"))
              .select("*", F.xxhash64("host", "path").alias("a"),
                      F.xxhash64("path", "host", F.lit(order)).alias("b"),
                      (kept_back & F.col("allows").isNotNull()).alias("tests")))
    text = F.concat("host", "path")
    spelled = places.select("a", "b", "allows", "tests",
                            F.explode(_sequences(text, order)).alias("sequence"))
    learns = ~F.col("tests")
    counts = spelled.groupBy("sequence").agg(
        F.count_if(learns & F.col("allows")).alias("allowed"),
        F.count_if(learns & ~F.col("allows")).alias("blocked")).checkpoint()
    scores = (spelled.filter(F.col("tests") | F.col("allows").isNull())
              .join(_chances(counts, order), "sequence")
              .groupBy("a", "b", "allows").agg(F.avg("difference").alias("score")).checkpoint())
    threshold = _threshold(scores.filter(F.col("allows").isNotNull()))
    open_scores = (places.filter(F.col("allows").isNull())
                   .join(scores.drop("allows"), ["a", "b"]).select("host", "path", "score"))
    allowed = F.coalesce(F.col("judged.allows"), F.col("score") >= threshold)
    return (urls.join(open_scores, ["host", "path"], "left")
            .select("page_id", "url", "host", "path", F.col("judged.rule").alias("rule"),
                    F.when(allowed, "allow").otherwise("block").alias("verdict"), "score"))
