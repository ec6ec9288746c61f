"""Command line for the monthly jobs.

    python -m payfold summary   --root /data/pay --out /warehouse/pay_summary
    python -m payfold kpis      --root /data/pay
    python -m payfold quality   --root /data/pay
    python -m payfold rebuild   --root /data/pay --out /warehouse/pay_summary \\
                                --state /warehouse/pay_summary_state --since 2025-12-31

``--master`` defaults to the session's own (set by ``spark-submit``).
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from payfold.operators.analytics import kpi_report
from payfold.plans.feed_checks import feed_quality_report
from payfold.plans.inputs import load_inputs
from payfold.plans.monthly import rebuild_changed_periods, write_summary
from payfold.plans.summary import counted_summary
from payfold.session import build_session


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="payfold", description=__doc__.splitlines()[0])
    p.add_argument("command", choices=["summary", "kpis", "quality", "rebuild"])
    p.add_argument("--root", required=True, help="folder holding <table>.parquet inputs")
    p.add_argument("--out", help="summary table folder (summary, rebuild)")
    p.add_argument("--state", help="last-run marker folder (rebuild)")
    p.add_argument("--since", help="last run date (UTC) when no marker exists (rebuild)")
    p.add_argument("--promotions", choices=["all", "latest"], default="all")
    p.add_argument("--drop-quarantined", action="store_true")
    p.add_argument("--null-ids", choices=["group", "keep"], default="group",
                   help="rows without an employee ID: one shared employee, or each its own")
    p.add_argument("--master")
    a = p.parse_args(argv)
    spark = build_session(master=a.master)
    if a.command in ("summary", "kpis"):
        summary = counted_summary(load_inputs(spark, a.root, drop_quarantined=a.drop_quarantined),
                                  a.promotions, a.null_ids)
        if a.command == "summary":
            if not a.out:
                p.error("summary needs --out")
            write_summary(summary, a.out)
        else:
            kpi_report(summary).orderBy("period").show(truncate=False)
    elif a.command == "quality":
        feed_quality_report(spark, a.root).orderBy("feed", "period").show(200, truncate=False)
    else:
        if not (a.out and a.state and a.since):
            p.error("rebuild needs --out, --state and --since")
        since = dt.datetime.fromisoformat(a.since).replace(tzinfo=dt.timezone.utc)
        done = rebuild_changed_periods(spark, a.root, a.out, a.state, since, a.drop_quarantined,
                                       a.promotions, a.null_ids)
        print("rewritten periods:", ", ".join(done) or "none")
    return 0


if __name__ == "__main__":
    sys.exit(main())
