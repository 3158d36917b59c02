"""Reviewers between days, against exact counts."""

from datetime import date, timedelta

import pytest

from reviewlens.plans import history
from tests.helpers import duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reviewers_between_days(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    start = date(2015, 3, 1)
    spans = [*history.DEFAULT_SPANS, (start, start), (start, start + timedelta(40)), (start, start), (date(1990, 1, 1), date(1999, 1, 1))]
    rows = history.reviewers_between_days(spark, data_dir, spans).collect()
    assert len(rows) == len(set(spans))
    con = duck(data_dir)
    for first, last, found in rows:
        query = f"SELECT count(DISTINCT user_id) FROM review_docs WHERE CAST(date AS DATE) BETWEEN '{first}' AND '{last}'"
        (exact,) = con.execute(query).fetchone()
        assert abs(found - exact) <= max(2, 0.05 * exact)
