"""Command line: build the three marts from one event path.

    spark-submit --py-files geomarts.zip -m geomarts nightly EVENTS CITIES OUTPUT_BASE
    python -m geomarts nightly EVENTS CITIES OUTPUT_BASE

The cluster's ``spark.checkpoint.dir`` must name a shared folder.
"""

from __future__ import annotations

import argparse
import sys


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="geomarts", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    nightly = sub.add_parser("nightly", help="build user, zone and friend marts into OUTPUT_BASE")
    nightly.add_argument("events", help="event log (Parquet file or folder)")
    nightly.add_argument("cities", help="city table (semicolon CSV or Parquet)")
    nightly.add_argument("output_base", help="folder receiving user_geo_profile, zone_activity, friend_recommendations")
    args = parser.parse_args(argv)

    from geomarts.plans.delivery import run_nightly
    from geomarts.session import build_session

    spark = build_session(app_name="geomarts-nightly")
    summary = run_nightly(spark, args.events, args.cities, args.output_base)
    for row in summary.collect():
        print(f"{row['mart']}\t{row['rows']}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
