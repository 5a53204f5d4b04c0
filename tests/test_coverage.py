"""The audit of searches against a search of every post for every response."""

import datetime
import json
import os

import pytest

from sales_signals.operators import coverage
from sales_signals.sources import tables
from tests.brute import words


def audited_directly(responses, posts, limit):
    latest = {}
    for post in sorted(posts, key=lambda p: p.observed_at):
        latest[post.post_id] = post
    texts = [(p, words(p.text)) for p in latest.values() if p.text is not None]
    for response in responses:
        parts = response.query_text.split()
        needed = set().union(*(words(p) for p in parts if not p.startswith("lang:")))
        languages = {p[5:] for p in parts if p.startswith("lang:")}
        found = [p for p, held in texts if needed <= held and all(p.lang == x for x in languages) and p.created_at <= response.fetched_at]
        expected = {p.post_id for p in sorted(found, key=lambda p: (p.created_at, int(p.post_id)))[-limit:]}
        try:
            returned = {p.get("id") for p in json.loads(response.body).get("data") or []} - {None}
        except (ValueError, AttributeError):
            returned = set()
        yield response.response_id, len(expected), len(returned), len(expected - returned), len(returned - expected)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_stored_searches(spark, data_dir, scale):
    responses, posts = (getattr(tables, t)(spark, os.path.join(data_dir, scale)) for t in ("search_responses", "social_posts"))
    got = sorted(map(tuple, coverage.search_coverage_audit(responses, posts).collect()))
    assert got == sorted(audited_directly(responses.collect(), posts.collect(), 50)) and any(r[1] for r in got)


def test_made_up_searches(spark):
    at = lambda minute: datetime.datetime(2020, 1, 1 + minute // 20, 12, minute % 20)
    body = lambda *ids: json.dumps({"data": [{"id": i} for i in ids]})
    posts = [(str(i), "a", f"Ação {'sol' if i % 3 else 'mar'}", "pt" if i % 2 else None, at(i // 2), [str(i)], at(i)) for i in range(1, 60)]
    posts += [posts[4], ("5", "a", None, "pt", at(2), ["5"], at(90)), ("61", "a", "acao", "en", at(1), [], at(1)), ("62", "a", None, "pt", at(1), [], at(1))]
    searches = ["acao", "AÇÃO sol lang:pt", "  sol   lang:pt lang:en", "lang:pt", "", "lua", "mar lang:", "lang:en acao"]
    responses = [(10 * i + n, at(n * 9), query, body("1", "5", "5", None, "77") if n % 2 else "{broken") for i, query in enumerate(searches) for n in range(6)]
    posts = spark.createDataFrame(posts, "post_id string, author_id string, text string, lang string, created_at timestamp, edit_history_ids array<string>, observed_at timestamp")
    responses = spark.createDataFrame(responses, "response_id long, fetched_at timestamp, query_text string, body string")
    got = sorted(map(tuple, coverage.search_coverage_audit(responses, posts, 7).collect()))
    assert got == sorted(audited_directly(responses.collect(), posts.collect(), 7)) and len(got) == 48
    assert coverage.search_coverage_audit(responses, posts.limit(0)).where("expected = 0").count() == 48
    assert coverage.search_coverage_audit(responses.limit(0), posts).count() == 0


def test_searches_go_to_the_posts(spark, data_dir):
    responses, posts = (getattr(tables, t)(spark, os.path.join(data_dir, "sf0.001")) for t in ("search_responses", "social_posts"))
    matches = coverage.search_matches(coverage.parsed_searches(responses), posts)
    assert "hashpartitioning" not in matches._jdf.queryExecution().executedPlan().toString()
