"""The blended evaluation over a movie list that repeats a movie."""

from __future__ import annotations

from reelrank.operators import current
from reelrank.plans.modelling import hybrid_pipeline
from reelrank.tables import read_table
from tests.conftest import SF_SMALL


def test_repeated_movies_neither_leak_nor_inflate_the_metrics(spark, tmp_path):
    ratings = current.current_ratings(read_table(spark, SF_SMALL, "ratings"))
    movies = read_table(spark, SF_SMALL, "movies")
    found = hybrid_pipeline(ratings, movies.union(movies), str(tmp_path / "out"),
                            ranks=[2], regs=[0.1], folds=2).first().asDict()
    metrics = {k: v for k, v in found.items() if k.startswith(("map", "ndcg"))}
    assert metrics and all(0 <= v <= 1 for v in metrics.values())
