"""Every job the command-line runner offers is described and takes
``(spark, folder)``."""

from __future__ import annotations

import inspect

from overage_audit.__main__ import available


def test_jobs_are_described():
    jobs = available()
    assert len(jobs) >= 70
    for name, fn in jobs.items():
        params = list(inspect.signature(fn).parameters)
        assert params[:2] == ["spark", "folder"], name
        assert (fn.__doc__ or "").strip(), f"{name} has no description"
