"""Trained-model jobs and jobs without reference SQL, checked by their laws and by brute force."""

import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reviewlens.plans import common, ingest, nested, recommend, relational
from reviewlens.plans import reference_sql as sql
from reviewlens.plans.reference_sql import with_
from reviewlens.sources.tables import read_table
from tests.helpers import duck


def check_ranked_lists(rows, key):
    by_user = {}
    for r in rows:
        by_user.setdefault(r[key], []).append(r)
    for recs in by_user.values():
        recs.sort(key=lambda r: r["rank"])
        ranks = [r["rank"] for r in recs]
        assert len(set(ranks)) == len(ranks) and all(1 <= x <= 10 for x in ranks)
        scores = [r["score"] for r in recs]
        assert all(a >= b for a, b in zip(scores, scores[1:])), "scores never rise with rank"
    return by_user


@pytest.fixture(scope="module")
def flagship(spark, sf001):
    return recommend.recommend_all(spark, sf001).collect()


def test_recommend_all_laws(spark, sf001, flagship):
    ratings = common.ratings(spark, sf001)
    rated = {(r["user"], r["item"]) for r in ratings.collect()}
    labels = {r["item"]: r["name"] for r in common.labels(spark, sf001).collect()}
    by_user = check_ranked_lists(flagship, "user")
    assert all((r["user"], r["item"]) not in rated for r in flagship)
    assert all(labels[r["item"]] == r["name"] for r in flagship)
    assert all(r["mse"] is not None for r in flagship)
    assert set(by_user) <= {u for u, _ in rated}


def test_recommend_for_user_equals_flagship_rows(spark, sf001, flagship):
    user = min(r["user"] for r in flagship)
    mine = sorted((r["rank"], r["item"], round(r["score"], 9)) for r in flagship if r["user"] == user)
    one = recommend.recommend_for_user(spark, sf001, user=user).collect()
    assert sorted((r["rank"], r["item"], round(r["score"], 9)) for r in one) == mine
    assert recommend.recommend_for_user(spark, sf001, user=2_000_000_000).count() == 0


def test_rated_by_others_laws(spark, sf001):
    rows = recommend.recommend_all_rated_by_others(spark, sf001).collect()
    ratings = common.ratings(spark, sf001).collect()
    raters = {}
    for r in ratings:
        raters.setdefault(r["item"], set()).add(r["user"])
    check_ranked_lists(rows, "user")
    assert all(raters[r["item"]] - {r["user"]} for r in rows), "every item was rated by another user"


def test_recommend_from_reviews_laws(spark, sf001):
    rows = recommend.recommend_businesses_from_reviews(spark, sf001).collect()
    reviewed = {
        (r["user_id"], r["business_id"])
        for r in common.current_reviews(spark, sf001, common.REVIEW_KEYS).collect()
    }
    check_ranked_lists(rows, "user_id")
    assert rows and all((r["user_id"], r["business_id"]) not in reviewed for r in rows)


def test_end_to_end_laws(spark, sf001, tmp_dir):
    rows = recommend.reviews_to_report_end_to_end(spark, sf001, out_dir=tmp_dir).collect()
    check_ranked_lists(rows, "user_id")
    merged = spark.read.parquet(os.path.join(tmp_dir, "businesses")).filter(common.in_sample_city())
    sample = (
        common.current_reviews(spark, sf001, common.REVIEW_KEYS)
        .join(merged.select("business_id"), "business_id", "left_semi")
        .collect()
    )
    authors = {r["user_id"] for r in sample}
    reviewed = {(r["user_id"], r["business_id"]) for r in sample}
    assert rows and all(r["user_id"] in authors for r in rows)
    assert all((r["user_id"], r["business_id"]) not in reviewed for r in rows)
    report = "".join(
        open(os.path.join(tmp_dir, "report", f), encoding="utf-8").read()
        for f in sorted(os.listdir(os.path.join(tmp_dir, "report"))) if f.startswith("part-")
    )
    assert report.count("-----###-----") == len({r["user_id"] for r in rows})


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_counts_within_bounds(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    log = read_table(spark, d, "review_docs")
    exact = {
        r["business_id"]: r["n"]
        for r in log.filter(F.col("business_id").isNotNull()).groupBy("business_id")
        .agg(F.count_distinct("user_id").alias("n")).collect()
    }
    approx = {r["business_id"]: r["approx_users"] for r in relational.approx_distinct_reviewers_per_business(spark, d).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[b] - n) <= max(2, 0.05 * n) for b, n in exact.items())
    total = relational.approx_distinct_users(spark, d).first()
    users = log.select(F.count_distinct("user_id")).first()[0]
    businesses = log.select(F.count_distinct("business_id")).first()[0]
    assert abs(total["approx_users"] - users) <= 0.03 * users
    assert abs(total["approx_businesses"] - businesses) <= 0.03 * businesses


def test_merge_is_repeatable(spark, sf001, tmp_dir):
    first = ingest.merge_business_feed(spark, sf001, out_dir=tmp_dir).collect()
    second = ingest.merge_business_feed(spark, sf001, out_dir=tmp_dir).collect()
    assert sorted(map(tuple, first), key=str) == sorted(map(tuple, second), key=str)
    stored = {r["business_id"] for r in common.businesses(spark, sf001).collect()}
    feed = {r["business_id"] for r in ingest.parse_feed(spark, sf001).rows.collect()}
    assert {r["business_id"] for r in first} == stored | feed


def test_ingest_writes_counts(spark, sf001, tmp_dir):
    valid = ingest.ingest_business_feed(spark, sf001, out_dir=tmp_dir)
    counts = {r["outcome"]: r["n"] for r in spark.read.parquet(os.path.join(tmp_dir, "counts")).collect()}
    total = read_table(spark, sf001, "business_feed").count()
    assert counts["valid"] == valid.count()
    assert counts["valid"] + counts["skipped"] + counts["quarantined"] == total


def test_seed_array_one_sorted_row(spark, sf001):
    rows = nested.seed_pairs_array(spark, sf001).collect()
    assert len(rows) == 1
    result = [(e["user_id"], e["name"], e["stars"]) for e in rows[0]["result"]]
    seeds = sorted((tuple(r) for r in nested.seed_pairs(spark, sf001).collect()),
                   key=lambda t: ((t[0] is not None, t[0]), (t[1] is not None, t[1])))
    assert result == seeds


def test_rows_to_json_round_trip(spark, sf001):
    docs = read_table(spark, sf001, "business_docs")
    rendered = nested.rows_to_json(spark, sf001).collect()
    assert len(rendered) == docs.count()
    originals = {}
    for r in docs.collect():
        originals.setdefault(r["business_id"], []).append(r.asDict())
    for r in rendered[:200]:
        parsed = json.loads(r["json"])
        stored = originals[r["business_id"]][0]
        assert all(v is not None for v in parsed.values())
        for k, v in stored.items():
            if v is None:
                assert k not in parsed
            elif isinstance(v, float):
                assert parsed[k] == pytest.approx(v)
            elif k != "extras":
                assert parsed[k] == v


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_messages_to_address_brute_force(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    messages = read_table(spark, d, "messages").collect()
    address = nested.messages_to_address(spark, d).limit(1).collect()
    counts = {}
    for m in messages:
        to = m["headers"]["To"] if m["headers"] else None
        for part in (to or "").split(","):
            p = part.strip()
            if "<" in p and p.endswith(">"):
                p = p[p.rindex("<") + 1:-1]
            if p:
                counts[p.lower()] = counts.get(p.lower(), 0) + 1
    target = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[0][0]
    expected = set()
    for m in messages:
        h = m["headers"]
        to = h["To"] if h else None
        parts = []
        for part in (to or "").split(","):
            p = part.strip()
            if "<" in p and p.endswith(">"):
                p = p[p.rindex("<") + 1:-1]
            parts.append(p.lower())
        if to is not None and target in parts:
            expected.add((h["Message-ID"], h["From"], m["body"]))
    got = {tuple(r) for r in nested.messages_to_address(spark, d, address=target.upper()).collect()}
    assert address and got == expected


def test_lookup_brute_force(spark, sf001):
    reviews = read_table(spark, sf001, "review_docs").select("review_id", "business_id", "ingested_at").collect()
    biz = {}
    for b in read_table(spark, sf001, "business_docs").collect():
        biz.setdefault(b["business_id"], []).append((b["business_id"], b["name"], b["city"]))
    got = relational.lookup_review_businesses(spark, sf001).collect()
    assert len(got) == len(reviews)
    for r in got[:500]:
        expected = sorted(biz.get(r["business_id"], []), key=lambda t: tuple((x is not None, x) for x in t))
        assert [tuple(e) for e in r["businesses"]] == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_messages_from_address_brute_force(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    messages = read_table(spark, d, "messages").collect()

    def address(text):
        p = (text or "").strip()
        if "<" in p and p.endswith(">"):
            p = p[p.rindex("<") + 1:-1]
        return p.lower()

    counts = {}
    for m in messages:
        a = address(m["headers"]["From"] if m["headers"] else None)
        if a:
            counts[a] = counts.get(a, 0) + 1
    target = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[0][0]
    expected = {
        (m["headers"]["Message-ID"], m["headers"]["To"], m["body"])
        for m in messages
        if m["headers"] and m["headers"]["From"] is not None and address(m["headers"]["From"]) == target
    }
    assert {tuple(r) for r in nested.messages_from_address(spark, d).collect()} == expected
    assert {tuple(r) for r in nested.messages_from_address(spark, d, address=target.upper()).collect()} == expected


def test_listed_users_get_their_rows_of_all_recommendations(spark, sf001):
    every = {(r["user"], r["rank"], r["item"]) for r in recommend.recommend_all(spark, sf001).collect()}
    users = sorted({u for u, *_ in every})[:3]
    listed = recommend.recommend_for_users(spark, sf001, [*users, users[0], -5]).collect()
    assert {(r["user"], r["rank"], r["item"]) for r in listed} == {x for x in every if x[0] in users}


def test_sample_for_any_city(spark, sf001):
    from reviewlens.plans import sample

    rows = sample.sample_for_city(spark, sf001, " montr\u00c9al").collect()
    reviews = {r["review_id"] for r in sample.sample_related(spark, sf001).collect()}
    assert {r["id"] for r in rows if r["kind"] == "review"} == reviews
    assert len({(r["kind"], r["id"]) for r in rows}) == len(rows)


def rated_pairs(data_dir):
    """(user_id, business_id) -> date of the earliest review with stars, from SQL."""
    query = with_(sql.CURRENT_REVIEWS) + """
    SELECT user_id, business_id, min(date) FROM current_reviews
    WHERE stars IS NOT NULL AND user_id IN (SELECT user_id FROM user_docs)
      AND business_id IN (SELECT business_id FROM business_docs) GROUP BY user_id, business_id
    """
    return {(u, b): date for u, b, date in duck(data_dir).execute(query).fetchall()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_user_gets_unreviewed_businesses(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    by_user = check_ranked_lists(recommend.recommend_to_every_user(spark, data_dir).collect(), "user_id")
    pairs, con = rated_pairs(data_dir), duck(data_dir)
    names = dict(con.execute("SELECT user_id, name FROM user_docs").fetchall())
    reviewed = set(con.execute(with_(sql.CURRENT_REVIEWS) + "SELECT user_id, business_id FROM current_reviews").fetchall())
    popular = sorted(Counter(b for _, b in pairs).items(), key=lambda x: (-x[1], x[0]))
    raters = {u for u, _ in pairs}
    assert set(by_user) == set(names)
    for user, rows in by_user.items():
        assert {(r["source"], r["user_name"]) for r in rows} == {("model" if user in raters else "popular", names[user])}
        assert not reviewed & {(user, r["business_id"]) for r in rows}
        if user not in raters:
            expected = [x for x in popular if (user, x[0]) not in reviewed][:10]
            assert [(r["business_id"], r["score"]) for r in rows] == expected


def test_evaluation_of_the_top_ten(spark, sf001):
    (found,) = recommend.evaluate_top_ten(spark, sf001).collect()
    pairs, last = rated_pairs(sf001), {}
    own = Counter(u for u, _ in pairs)
    for (user, business), date in pairs.items():
        if own[user] > 1:
            last[user] = max(last.get(user, (date, business)), (date, business))
    rest = {(u, b) for u, b in pairs if u not in last or last[u][1] != b}
    popular = [b for b, _ in sorted(Counter(b for _, b in rest).items(), key=lambda x: (-x[1], x[0]))]
    hits = sum(b in [p for p in popular if (u, p) not in rest][:10] for u, (_, b) in last.items())
    assert (found["n_users"], found["popular_hits"]) == (len(last), hits)
    assert found["model_hits"] > len(last) * 10 / len(popular)
