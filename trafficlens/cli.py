"""Command-line entry points for the three batch programs.

    python -m trafficlens.cli pageview-totals INPUT OUTPUT [--strict] [--quarantine DIR]
    python -m trafficlens.cli capture-report GLOB WORK_DIR [--text]
    python -m trafficlens.cli endpoint-export GLOB OUTPUT STATUS_DIR [--mode strict|skip|permissive]

``pageview-totals`` reads dump files (plain, bz2 or gzip) and writes
``wiki_code<TAB>total`` lines in byte order of the code, refusing an
existing output folder. ``capture-report`` decodes pcap files (or, with
``--text``, Parquet dump lines) and prints the per-file status, the
distinct addresses, their count and the protocol ranking.
``endpoint-export`` writes every IPv4 address that sent or received a
packet, one per line. Run them with ``spark-submit`` on a cluster; the
session's settings come from the submit command.
"""

from __future__ import annotations

import argparse

from trafficlens.plans import capture_jobs, pageview_jobs
from trafficlens.session import build_session
from trafficlens.sources import dump_files, pcap


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="trafficlens")
    commands = parser.add_subparsers(dest="command", required=True)
    totals = commands.add_parser("pageview-totals")
    totals.add_argument("input")
    totals.add_argument("output")
    totals.add_argument("--strict", action="store_true")
    totals.add_argument("--quarantine")
    report = commands.add_parser("capture-report")
    report.add_argument("glob")
    report.add_argument("work_dir")
    report.add_argument("--text", action="store_true")
    export = commands.add_parser("endpoint-export")
    export.add_argument("glob")
    export.add_argument("output")
    export.add_argument("status_dir")
    export.add_argument("--mode", default="strict", choices=pcap.DECODE_MODES)
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "pageview-totals":
        lines = dump_files.read_dump_lines(spark, args.input)
        quarantine = args.quarantine or f"{args.output}_quarantine"
        mode = "strict" if args.strict else "permissive"
        pageview_jobs.run_wiki_view_totals(lines, args.output, quarantine, mode)
    elif args.command == "capture-report":
        if args.text:
            sets = capture_jobs.text_value_sets(spark.read.parquet(args.glob))
        else:
            files = pcap.list_capture_files(spark, args.glob)
            sets = capture_jobs.packet_value_sets(files)
        capture_jobs.run_capture_report(sets, args.work_dir, show=True)
    else:
        files = pcap.list_capture_files(spark, args.glob)
        capture_jobs.run_endpoint_export(files, args.output, args.status_dir, args.mode)


if __name__ == "__main__":
    main()
