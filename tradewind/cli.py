"""Command-line entry for the text reports.

    python -m tradewind.cli reports --records PATH --out FOLDER [--country C] [--year Y] [--flow F]
    python -m tradewind.cli wind --readings PATH --out FOLDER

``reports`` writes the eight trade reports, one folder each under FOLDER;
``wind`` writes the strict wind extremes. Both fail, with a nonzero exit
status and nothing overwritten, when an output folder already exists, and
``wind`` fails when any wind is unreadable. Inputs are Parquet tables or, with
``--text``, delimited text: ``;`` between trade fields, ``,`` between fire fields.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession

from tradewind.plans import fire, trade_reports
from tradewind.sources.delimited import read_fire_text, read_trade_text


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tradewind")
    sub = parser.add_subparsers(dest="command", required=True)
    reports = sub.add_parser("reports", help="write the eight trade reports")
    reports.add_argument("--records", required=True, help="trade records")
    reports.add_argument("--out", required=True, help="new folder for the report folders")
    reports.add_argument("--country", default=trade_reports.REPORT_COUNTRY)
    reports.add_argument("--year", default=trade_reports.REPORT_YEAR)
    reports.add_argument("--flow", default=trade_reports.REPORT_FLOW)
    reports.add_argument(
        "--all-range-forms",
        action="store_true",
        help="also write the range report by its original rules and for amounts",
    )
    wind = sub.add_parser("wind", help="write the strict wind extremes")
    wind.add_argument("--readings", required=True, help="fire readings")
    wind.add_argument("--out", required=True, help="new text folder")
    for command in (reports, wind):
        command.add_argument(
            "--text", action="store_true", help="the input is delimited text, not Parquet"
        )
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"tradewind-{args.command}").getOrCreate()
    try:
        if args.command == "reports":
            read = read_trade_text if args.text else read_parquet
            records = read(spark, args.records)
            summary = trade_reports.write_all_reports(
                spark,
                records,
                args.out,
                country=args.country,
                year=args.year,
                flow=args.flow,
                all_range_forms=args.all_range_forms,
            )
            for row in summary.collect():
                print(f"{row['report']}\t{row['lines']}")
        else:
            read = read_fire_text if args.text else read_parquet
            fire.write_wind_extremes(read(spark, args.readings), args.out)
    except Exception as exc:
        print(f"tradewind {args.command} failed: {exc}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
