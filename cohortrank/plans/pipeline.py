"""The monthly ranking run: land archives, build features, score per cohort, weight and rank.

Stage tables under the output folder::

    landed/<dataset>/period=...      all-string filings (dynamic per-period overwrite)
    features/                        one row per group of the manifest's keys
    features_scored/                 plus one z-score column per declared score
    features_profile_scored/         plus score_<profile> and rank_<profile>

Each stage writes its table as a new version that is put in force only when it is complete, and
the next stage reads the version in force. A stop part-way leaves the earlier table readable. A
restarted run recomputes every stage from the landed data, so it ends identical to an
uninterrupted run; landing replaces periods instead of appending to them.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, functions as F

from cohortrank.manifest import SHIPPED_MANIFEST, parse_features, parse_profiles, parse_scores, profile_section
from cohortrank.operators.features import DEFAULT_REGISTRY, MethodRegistry, combine_datasets, feature_table
from cohortrank.operators.ranking import profile_ranking
from cohortrank.operators.scoring import check_scores, score_table
from cohortrank.plans.common import read_table
from cohortrank.plans.ingest import DEFAULT_REFERENCE_DATE, land_archives
from cohortrank.session import run_folder
from cohortrank.sources.fetch import download_archives, expand_fetch
from cohortrank.sources.tables import read_partitioned, write_table
from cohortrank.sources.versions import publish, read_published

log = logging.getLogger(__name__)

STAGES = ("land", "features", "scores", "ranks")


def validate_run(cfg: Mapping, registry: MethodRegistry = DEFAULT_REGISTRY) -> None:
    """Fail before reading data on an unknown method, adjustment or score type, or an empty profile section."""
    feature = cfg.get("feature") or {}
    if not feature.get("group_keys"):
        raise ValueError("feature.group_keys is empty")
    for ds, body in (feature.get("feature_registry") or {}).items():
        registry.check(parse_features(body))
    check_scores(parse_scores(cfg.get("score") or {}))
    profiles = parse_profiles(profile_section({k: v for k, v in cfg.items() if k in ("profile", "profiles")}))
    if not profiles:
        raise ValueError("the profile section is empty")


def build_features(spark: SparkSession, landed: Mapping[str, str], cfg: Mapping, registry: MethodRegistry = DEFAULT_REGISTRY) -> DataFrame:
    """One feature table from every dataset that declares features (datasets without any are not read)."""
    keys = list(cfg["feature"]["group_keys"])
    tables = {}
    for ds, body in (cfg["feature"].get("feature_registry") or {}).items():
        specs = parse_features(body)
        if not specs:
            continue
        if ds not in landed:
            raise FileNotFoundError(f"dataset {ds!r} declares features but was not landed")
        tables[ds] = feature_table(read_partitioned(spark, landed[ds]), keys, specs, registry)
    return combine_datasets(tables, keys)


def run_ranking(
    spark: SparkSession,
    archive_table: DataFrame,
    out_dir: str,
    cfg: Mapping = SHIPPED_MANIFEST,
    reference_date: str | None = None,
    cohort: str = "reference_date",
    stop_after: str | None = None,
    registry: MethodRegistry = DEFAULT_REGISTRY,
    round_places: int | None = None,
) -> DataFrame | None:
    """Run every stage (or up to ``stop_after``) and return the ranked table read back.

    If the manifest has a fetch section, only archives of its datasets and periods are landed.
    ``round_places`` rounds profile scores before they are ranked.
    """
    validate_run(cfg, registry)
    archive_table = listed_archives(archive_table, cfg)
    landed = land_archives(spark, archive_table, f"{out_dir}/landed", reference_date)
    if stop_after == "land":
        return None
    features_path = f"{out_dir}/features"
    publish(build_features(spark, landed, cfg, registry), features_path)
    if stop_after == "features":
        return None
    scored_path = f"{out_dir}/features_scored"
    publish(score_table(read_published(spark, features_path), parse_scores(cfg["score"]), cohort), scored_path)
    if stop_after == "scores":
        return None
    ranked_path = f"{out_dir}/features_profile_scored"
    profiles = parse_profiles(profile_section({k: v for k, v in cfg.items() if k in ("profile", "profiles")}))
    return publish(profile_ranking(read_published(spark, scored_path), profiles, round_places=round_places), ranked_path)


def listed_archives(archive_table: DataFrame, cfg: Mapping) -> DataFrame:
    """The archives whose dataset and period the manifest's fetch section names; all if it has none."""
    if not cfg.get("fetch"):
        return archive_table
    named = expand_fetch(archive_table.sparkSession, cfg["fetch"]).select("dataset", "period").distinct()
    # As short as the manifest itself, so that archive bytes are not shuffled.
    return archive_table.join(F.broadcast(named), ["dataset", "period"], "left_semi")


def run_manifest(spark: SparkSession, cfg: Mapping, out_dir: str, reference_date: str | None = None, **options) -> DataFrame | None:
    """The whole run from nothing but a manifest: download its archives, then :func:`run_ranking` on them.

    A faulty manifest fails before anything is fetched. Archives that can't be fetched are logged
    and skipped. ``options`` are those of :func:`run_ranking`.
    """
    validate_run(cfg, options.get("registry", DEFAULT_REGISTRY))
    fetched = download_archives(spark, cfg.get("fetch") or {}, staging=f"{run_folder(spark, 'downloads')}/archives")
    for r in fetched.where("content is null").select("url", "error").toLocalIterator():
        log.warning("could not fetch %s: %s", r["url"], r["error"])
    return run_ranking(spark, fetched.where("content is not null"), out_dir, cfg, reference_date, **options)


def fund_ranking_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole monthly run over the downloaded archives, with one cohort per fetch date."""
    out = out_dir or run_folder(spark, "ranking_run")
    return run_ranking(spark, read_table(spark, data_dir, "filing_archives"), out, reference_date=DEFAULT_REFERENCE_DATE)


def holdings_feature_build(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """The eight shipped holdings features from the landed holdings (all periods), written as the feature table."""
    from cohortrank.manifest import shipped_features
    from cohortrank.plans.common import FUND_KEYS, positions

    path = out_path or f"{run_folder(spark, 'features')}/features"
    DEFAULT_REGISTRY.check(shipped_features())
    return write_table(feature_table(positions(spark, data_dir), FUND_KEYS, list(shipped_features())), path)
