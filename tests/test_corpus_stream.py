"""Word counts from a stream of small made-up pages, and dated contact details."""

from __future__ import annotations

import collections
import datetime as dt
import random

import pytest

from trawl.plans.page_jobs import company_contact_history
from trawl.sources.tables import CAPTURES, DIAL_PLAN


def test_contact_history_dates_each_detail(spark, tmp_path):
    def capture(i, url, body, day, company="acme"):
        return (i, url, f"<html><body>{body}</body></html>".encode(), None, {"company_id": [company]}, 200, dt.datetime(2024, 1, day))

    captures = [capture(1, "http://a.de/1", "<p>OLD@a.de</p>", 1), capture(2, "http://a.de/1", "<p>new@a.de new@a.de</p>", 3),
                capture(3, "http://a.de/2", "<p>New@a.de</p><address>Main St 5, Berlin, 10115</address>", 2), capture(4, "http://a.de/3", "<p>x@b.de</p>", 4, "other"),
                capture(5, "http://a.de/3", "<p>nothing</p>", 5, "third")]
    spark.createDataFrame(captures, CAPTURES).write.parquet(str(tmp_path / "captures.parquet"))
    spark.createDataFrame([("DE", "49", "0", 6, 12)], DIAL_PLAN).write.parquet(str(tmp_path / "dial_plan.parquet"))
    found = {(r.company, r.kind, r.value): (r.pages, r.first_seen.day, r.last_seen.day, r.current) for r in company_contact_history(spark, str(tmp_path)).collect()}
    assert found == {("acme", "email", "old@a.de"): (1, 1, 1, False), ("acme", "email", "new@a.de"): (2, 2, 3, True),
                     ("acme", "address", "main st 5 berlin 10115"): (1, 2, 2, True), ("other", "email", "x@b.de"): (1, 4, 4, False)}
