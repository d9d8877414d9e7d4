"""Run parameters shared by the jobs."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from fxstar.functions.dates import as_date, midnight_after
from fxstar.operators.pricing import DEFAULT_CURRENCY
from fxstar.sources.feeds import Feeds, first_full_date


@dataclass(frozen=True)
class RunParams:
    """run_date replaces every read of "today", run_ts every read of "now"."""

    run_date: dt.date
    run_ts: dt.datetime
    currency: str = DEFAULT_CURRENCY

    @staticmethod
    def for_day(day, currency: str = DEFAULT_CURRENCY) -> "RunParams":
        """A daily run of ``day``, stamped at midnight at the start of the next day."""
        d = as_date(day)
        return RunParams(d, midnight_after(d), currency)


def default_params(feeds: Feeds, currency: str = DEFAULT_CURRENCY) -> RunParams:
    """Defaults of the table-level jobs: the first date on which all three feeds
    have rows (the first day a daily run can load), run at midnight after it."""
    return RunParams.for_day(first_full_date(feeds), currency)
