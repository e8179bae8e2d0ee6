"""Command line: one subcommand per stage, plus the whole run.

    python -m cohortrank.cli fetch    --manifest M --archives A --output-dir D [--reference-date YYYY-MM-DD]
    python -m cohortrank.cli download --manifest M --output-dir D
    python -m cohortrank.cli build    --manifest M --input-dir D --output F [--format parquet|csv]
    python -m cohortrank.cli score    --manifest M --input F --output F2 [--cohort COLUMN]
    python -m cohortrank.cli profile-score --manifest M --input F2 --output F3
    python -m cohortrank.cli run      --manifest M --output-dir D [--archives A] [--reference-date YYYY-MM-DD]

``run`` does everything from the manifest to the ranking. ``download`` only fetches the manifest's
URLs; ``fetch`` lands archives from the table it leaves. Both, and ``run --archives``, land only
the datasets and periods that the manifest names.  Every command exits with status 1 on a read or compute error.
"""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Sequence

log = logging.getLogger("cohortrank")


def _session():
    from pyspark.sql import SparkSession

    return SparkSession.builder.appName("cohortrank").getOrCreate()


def _fmt(path: str, explicit: str | None) -> str:
    return explicit or ("parquet" if path.endswith(".parquet") else "csv")


def _profiles(cfg):
    from cohortrank.manifest import parse_profiles, profile_section

    section = profile_section({k: v for k, v in cfg.items() if k in ("profile", "profiles")}) if (
        "profile" in cfg or "profiles" in cfg) else {}
    profiles = parse_profiles(section)
    if not profiles:
        raise ValueError("the manifest has no profile section or it is empty")
    return profiles


def _text_columns(cfg) -> list[str]:
    """Columns of a stage table that are text even if they look like numbers."""
    return [*((cfg.get("feature") or {}).get("group_keys") or []), "period", "competencia", "reference_date"]


def run(argv: Sequence[str]) -> int:
    p = argparse.ArgumentParser(prog="cohortrank")
    sub = p.add_subparsers(dest="command", required=True)
    for name in ("fetch", "run"):
        s = sub.add_parser(name)
        s.add_argument("--manifest", required=True)
        s.add_argument("--archives", required=name == "fetch", help="Parquet table of downloaded archives")
        s.add_argument("--output-dir", required=True)
        s.add_argument("--reference-date")
        s.add_argument("--cohort", default="reference_date")
    s = sub.add_parser("download")
    s.add_argument("--manifest", required=True)
    s.add_argument("--output-dir", required=True)
    s = sub.add_parser("build")
    s.add_argument("--manifest", required=True)
    s.add_argument("--input-dir", required=True, help="folder holding one landed dataset folder per dataset")
    s.add_argument("--output", required=True)
    s.add_argument("--format")
    for name in ("score", "profile-score"):
        s = sub.add_parser(name)
        s.add_argument("--manifest", required=True)
        s.add_argument("--input", required=True)
        s.add_argument("--input-format", help="parquet or csv; by default the input's name decides")
        s.add_argument("--output", required=True)
        s.add_argument("--format")
        if name == "score":
            s.add_argument("--cohort", default="reference_date")
    args = p.parse_args(list(argv))
    logging.basicConfig(level=logging.INFO)
    try:
        from cohortrank.manifest import load_manifest, parse_scores

        cfg = load_manifest(args.manifest)
        spark = _session()
        if args.command == "download":
            from cohortrank.sources.fetch import download_archives

            download_archives(spark, cfg.get("fetch") or {}, staging=f"{args.output_dir}/archives")
        elif args.command == "fetch":
            from cohortrank.plans.ingest import land_archives
            from cohortrank.plans.pipeline import listed_archives

            land_archives(spark, listed_archives(spark.read.parquet(args.archives), cfg), args.output_dir, args.reference_date)
        elif args.command == "run":
            from cohortrank.plans.pipeline import run_manifest, run_ranking

            if args.archives:
                run_ranking(spark, spark.read.parquet(args.archives), args.output_dir, cfg, args.reference_date, args.cohort)
            else:
                run_manifest(spark, cfg, args.output_dir, args.reference_date, cohort=args.cohort)
        elif args.command == "build":
            from cohortrank.plans.pipeline import build_features, validate_run
            from cohortrank.sources.tables import write_table

            validate_run(cfg)
            datasets = (cfg.get("feature") or {}).get("feature_registry") or {}
            landed = {ds: f"{args.input_dir.rstrip('/')}/{ds}" for ds in datasets}
            write_table(build_features(spark, landed, cfg), args.output, _fmt(args.output, args.format))
        elif args.command == "score":
            from cohortrank.operators.scoring import score_table
            from cohortrank.sources.tables import write_table
            from cohortrank.sources.versions import read_stage_input

            df = read_stage_input(spark, args.input, fmt=args.input_format, text_columns=_text_columns(cfg))
            write_table(score_table(df, parse_scores(cfg.get("score") or {}), args.cohort), args.output, _fmt(args.output, args.format))
        elif args.command == "profile-score":
            from cohortrank.operators.ranking import profile_ranking
            from cohortrank.sources.tables import read_table_by_path, write_table

            profiles = _profiles(cfg)
            df = read_table_by_path(spark, args.input, fmt=args.input_format, text_columns=_text_columns(cfg))
            write_table(profile_ranking(df, profiles), args.output, _fmt(args.output, args.format))
    except Exception:
        log.exception("%s failed", args.command)
        return 1
    return 0


def main() -> None:
    sys.exit(run(sys.argv[1:]))


if __name__ == "__main__":
    main()
