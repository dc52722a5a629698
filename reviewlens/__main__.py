"""Command line: list the jobs, or run one and store its result.

    spark-submit --py-files reviewlens.zip -m reviewlens list
    python -m reviewlens run price_length_correlation --data /data/books --out /data/out/plc
    python -m reviewlens show top_k --data /data/books
    python -m reviewlens ingest --reviews-csv /raw/reviews.csv --metadata-json /raw/meta.json --out /data/books

``run`` writes the job's result as Parquet to ``--out`` (replacing it);
``show`` prints the first rows; ``ingest`` turns delivered review CSV and
metadata JSON-lines files into the data folder the jobs read.  The
session comes from the launcher's settings (master, memory,
``spark.checkpoint.dir``).
"""

from __future__ import annotations

import argparse
import sys

from reviewlens.jobs import JOBS
from reviewlens.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="reviewlens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    ingest = sub.add_parser("ingest", help="build a data folder from delivered files")
    ingest.add_argument("--reviews-csv", required=True)
    ingest.add_argument("--metadata-json", required=True)
    ingest.add_argument("--out", required=True)
    for name in ("run", "show"):
        p = sub.add_parser(name)
        p.add_argument("job", choices=sorted(JOBS))
        p.add_argument("--data", required=True, help="folder holding the input tables")
        if name == "run":
            p.add_argument("--out", required=True, help="where to write the result (Parquet)")
        else:
            p.add_argument("--rows", type=int, default=20)
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, fn in sorted(JOBS.items()):
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return 0
    if args.command == "ingest":
        from reviewlens.plans.loading import ingest_files

        spark = build_session("reviewlens-ingest")
        ingest_files(spark, args.reviews_csv, args.metadata_json, args.out)
        return 0
    spark = build_session(f"reviewlens-{args.job}")
    result = JOBS[args.job](spark, args.data)
    if args.command == "run":
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
