"""Per-run parameters.

Jobs never read the clock, the host name or the user: everything that varies
between runs arrives in a :class:`RunContext`, so a rerun of the same inputs
gives the same rows.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class RunContext:
    run_date: dt.date = dt.date(2026, 12, 31)
    user: str = "worker"
    host: str = "worker"
    run_start: dt.datetime = dt.datetime(2026, 12, 31, 8, 0, 0, 125000)
    bot_name: str = "intake-bot"
    process_name: str = "Charity Request Fulfilment"
    log_path: str = "/logs/fulfilment/run.csv"
    shipping_method: str = "First Class"
    target_folder: str = "/share/outbound"
    performer_code: str = "U100"
    first_id: int = 1
    worklist_types: tuple[str, ...] = ("CHRTY", "CSUCF")
    exception_types: tuple[str, ...] = field(default=("CHRTY", "CSUCF"))


DEFAULT_CONTEXT = RunContext()
