"""URL rules and character models against a plain version, on URLs made up for the tests."""

from __future__ import annotations

import math
import random
from collections import defaultdict

from pyspark.sql import functions as F

from reelrank.llm import url_filter
from reelrank.llm.url_filter import Rule, judge_urls

RULES = [Rule("good.test", "/", True), Rule("good.test", "/pills/", False),
         Rule("bad.test", "/", False)]


def pages(spark, urls):
    return spark.createDataFrame([(i, u, "clash", 1) for i, u in enumerate(urls)],
                                 "page_id long, url string, host string, allowed int")


def test_hosts_paths_and_longest_rules(spark):
    urls = ["http://A.GOOD.test/x?q#f", "https://good.test/pills/1", "ftp://xgood.test/", None, "",
            "good.test/x", "://bad.test", "http://bad.test/É/x#y?z", "x://a://b/c", "http://É.test"]
    rows = judge_urls(pages(spark, urls), RULES).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule) for r in rows] == [
        ("a.good.test", "/x", "good.test/"), ("good.test", "/pills/1", "good.test/pills/"),
        ("xgood.test", "/", None), ("", "", None), ("", "", None), ("", "", None),
        ("bad.test", "", None), ("bad.test", "/É/x", "bad.test/"), ("a:", "//b/c", None),
        ("É.test", "", None)]
    assert [r.verdict for r in rows if r.rule] == ["allow", "block", "block"]
    assert all(r.verdict in ("allow", "block") and (r.score is None) == bool(r.rule) for r in rows)
    assert judge_urls(pages(spark, urls).limit(0), RULES).count() == 0
    assert {r.verdict for r in judge_urls(pages(spark, urls), []).collect()} == {"allow"}


def test_chances_equal_a_plain_version(spark):
    draw = random.Random(1)
    texts = [("".join(draw.choice("ab/é") for _ in range(draw.randrange(6))), draw.random() < 0.5)
             for _ in range(40)]
    order, counts = 2, [defaultdict(int), defaultdict(int)]
    sequences = defaultdict(lambda: [0, 0])
    for text, allows in texts:
        signs = url_filter.START * order + text + url_filter.END
        for i in range(order, len(signs)):
            sequences[signs[i - order:i + 1]][not allows] += 1
            for n in range(order + 1):
                counts[not allows][signs[i - n:i + 1]] += 1

    def chance(own, sequence):
        less = chance(own, sequence[1:]) if len(sequence) > 1 else 1 / 256
        after = [n for s, n in own.items() if s[:-1] == sequence[:-1] and len(s) == len(sequence)]
        total = sum(after) + len(after)
        return (own.get(sequence, 0) + len(after) * less) / total if total else less

    table = spark.createDataFrame([(s, a, b) for s, (a, b) in sequences.items()],
                                  "sequence string, allowed long, blocked long")
    found = {r.sequence: r.difference for r in url_filter._chances(table, order).collect()}
    assert found.keys() == sequences.keys()
    for s, difference in found.items():
        assert math.isclose(difference, math.log(chance(counts[0], s) / chance(counts[1], s)),
                            abs_tol=1e-9)


def test_models_judge_unseen_hosts_like_known_ones(spark):
    draw = random.Random(4)

    def path(kind):
        words = ["news", "essay", "article"] if kind else ["casino", "pills", "winbig"]
        return "/".join(draw.choice(words) + str(draw.randrange(99)) for _ in range(3))

    urls = [f"https://{'good' if i % 2 else 'bad'}.test/p/{path(i % 2)}" for i in range(400)]
    urls += [f"http://other.test/p/{path(i % 2)}" for i in range(200)]
    urls.append("http://other.test/" + "news/" * 20_000)
    rows = judge_urls(pages(spark, urls), RULES).filter(F.col("rule").isNull()).collect()
    right = sum((r.verdict == "allow") == bool(r.page_id % 2) for r in rows if r.page_id < 600)
    assert right >= 190 and len(rows) == 201
    assert [r.verdict for r in rows if r.page_id == 600] == ["allow"]
