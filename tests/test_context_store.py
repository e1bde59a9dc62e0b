"""The store of precomputed contexts: nothing of a failed context is kept, and the others are."""

import datetime as dt

from exports import day, sales_file, session_file, write_folder
from marquee.operators import learn
from marquee.plans.learning import materialize_contexts_job
from marquee.plans.workspace import Workspace


def test_failed_contexts_are_reported_and_tried_again(spark, tmp_path, monkeypatch, fresh_stores):
    lines, screenings = [], []
    for n in range(41):
        date, genre = day(dt.date(2024, 5, 1) + dt.timedelta(days=n)), ("DRAMA", "WAR")[n % 2]
        screenings.append((date, 12, "English", genre, "M", 59, 10))
        lines += [(date, "12", c, c, "2", "5") for c in (("POPCORN", "DRINKS"), ("DRINKS",), ("SNACK - CHIPS",))[n % 3]]
    requests = [(1, "a", "popcorn", "Genre", "drama"), (2, "b", "drinks", "Genre", " DRAMA"), (3, "c", "popcorn", "Genre", "war"),
                (4, "d", "popcorn", "Genre", "opera")]
    data = write_folder(spark, tmp_path / "data", sales_file("train/site_001/Inventory Transaction Data 2024.xlsx", lines),
                        session_file("train/site_001/Movie_sessions.xlsx", screenings), requests=requests)
    fit, store, fits = learn.fit_als, str(tmp_path / "store"), []

    def failing(ratings, rank, params):
        fits.append(rank)
        if ratings.count() == war_ratings:
            raise ValueError("no factors today")
        return fit(ratings, 2, learn.AlsParams(max_iter=1))

    monkeypatch.setattr(learn, "fit_als", failing)
    war_ratings = Workspace.shared(spark, data).interactions.where("context_id = 3 and level = 'class'").count()
    assert war_ratings != Workspace.shared(spark, data).interactions.where("context_id = 1 and level = 'class'").count()
    first = {r.context_id: r for r in materialize_contexts_job(spark, data, store).collect()}
    assert {i: r.status for i, r in first.items()} == {1: "ok", 2: "ok", 3: "failed", 4: "unmatched"}
    assert first[1].context_key == first[2].context_key and first[1][4:] == first[2][4:] and first[1].rules > 0
    assert first[3][4:] == first[4][4:] == (0, 0, 0)
    for name in ("rules", "combos", "factors", "manifest"):
        kept = {r.context_key for r in spark.read.parquet(f"{store}/{name}").select("context_key").distinct().collect()}
        assert kept == {first[1].context_key}

    war_ratings, done = -1, len(fits)
    again = {r.context_id: r for r in materialize_contexts_job(spark, data, store).collect()}
    assert again[3].status == "ok" and again[3].rules > 0 and again[1] == first[1]
    assert 1 <= len(fits) - done <= 2  # only what failed before
