"""Command line: ``python -m hapstats <job> ...``.

    python -m hapstats refresh --input DIR --output DIR
        Publish every table from the landed Parquet tables in DIR.
    python -m hapstats query NAME --input DIR [--param key=value ...] [--output DIR]
        Run one query (see hapstats.plans.jobs) and show or write its result; with
        --published DIR, answer a served query from the tables published there.
    python -m hapstats ingest --landing DIR --output DIR
        Read landed sample CSV files into the clean sample table.
"""

from __future__ import annotations

import argparse
import json

from hapstats.session import build_session


def _params(pairs):
    out = {}
    for p in pairs or []:
        key, _, value = p.partition("=")
        try:
            out[key] = json.loads(value)
        except json.JSONDecodeError:
            out[key] = value
    return out


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="hapstats")
    sub = parser.add_subparsers(dest="job", required=True)
    r = sub.add_parser("refresh")
    r.add_argument("--input", required=True)
    r.add_argument("--output", required=True)
    q = sub.add_parser("query")
    q.add_argument("name")
    q.add_argument("--input", required=True)
    q.add_argument("--param", action="append")
    q.add_argument("--output")
    q.add_argument("--published")
    i = sub.add_parser("ingest")
    i.add_argument("--landing", required=True)
    i.add_argument("--output", required=True)
    for p in (r, q, i):
        p.add_argument("--master")
        p.add_argument("--checkpoint-dir")
    args = parser.parse_args(argv)
    spark = build_session(master=args.master, checkpoint_dir=args.checkpoint_dir)
    if args.job == "refresh":
        from hapstats.plans.refresh import toxics_refresh

        toxics_refresh(spark, args.input, args.output).show(truncate=False)
    elif args.job == "query":
        from hapstats.plans import jobs

        published = {"published": args.published} if args.published else {}
        df = getattr(jobs, args.name)(spark, args.input, **published, **_params(args.param))
        if args.output:
            df.write.mode("errorifexists").parquet(args.output)
        else:
            df.show(50, truncate=False)
    else:
        from hapstats.plans.ingest import ingest_sample_files

        ingest_sample_files(spark, args.landing, args.output).groupBy().count().show()


if __name__ == "__main__":
    main()
