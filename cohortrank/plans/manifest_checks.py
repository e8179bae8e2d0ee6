"""Manifest validation before a run, plus a check of the referenced columns against the landed data."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from cohortrank.functions.adjust import SCORE_ADJUSTMENTS
from cohortrank.manifest import SHIPPED_MANIFEST, parse_features, parse_profiles, parse_scores, profile_section
from cohortrank.operators.features import DEFAULT_REGISTRY, METHOD_KINDS, MethodRegistry
from cohortrank.operators.scoring import SCORE_TYPES, score_layers
from cohortrank.plans.common import read_table

FINDING_SCHEMA = "section string, item string, check string, ok boolean, detail string"

# Landed table of each dataset of the shipped manifest.
DATASET_TABLES = {"cda": "fund_positions", "cotas": "fund_daily"}


def validate_manifest(cfg: Mapping, registry: MethodRegistry = DEFAULT_REGISTRY) -> list[tuple]:
    """Findings (section, item, check, ok, detail) for every rule; nothing is read."""
    out: list[tuple] = []
    feature = cfg.get("feature") or {}
    keys = list(feature.get("group_keys") or [])
    out.append(("feature", "group_keys", "non_empty", bool(keys), ",".join(keys)))
    names: dict[str, str] = {}
    for ds, body in (feature.get("feature_registry") or {}).items():
        for spec in parse_features(body):
            m = registry.methods.get(spec.method)
            out.append(("feature", f"{ds}.{spec.name}", "method_known", m is not None, spec.method))
            if m is not None:
                out.append(("feature", f"{ds}.{spec.name}", "method_type_known", m.kind in METHOD_KINDS, m.kind))
            for adj in spec.adjustments:
                out.append(("feature", f"{ds}.{spec.name}", "adjustment_known", adj in registry.adjustments, adj))
            dup = spec.name in names
            out.append(("feature", f"{ds}.{spec.name}", "name_unique", not dup, names.get(spec.name, "")))
            names.setdefault(spec.name, ds)
    scores = parse_scores(cfg.get("score") or {})
    for s in scores:
        out.append(("score", s.name, "type_known", s.type in SCORE_TYPES, s.type))
        known = s.feature in names or s.feature in {x.name for x in scores}
        out.append(("score", s.name, "feature_declared", known, s.feature))
        for adj in s.adjustments:
            out.append(("score", s.name, "adjustment_known", adj in SCORE_ADJUSTMENTS, adj))
    try:
        score_layers(scores, [])
        out.append(("score", "*", "no_cycle", True, ""))
    except ValueError as exc:
        out.append(("score", "*", "no_cycle", False, str(exc)))
    section = profile_section({k: v for k, v in cfg.items() if k in ("profile", "profiles")}) if (
        "profile" in cfg or "profiles" in cfg) else {}
    profiles = parse_profiles(section)
    out.append(("profile", "*", "non_empty", bool(profiles), f"{len(profiles)} profiles"))
    score_names = {s.name for s in scores} | {f"score_{p.name}" for p in profiles} | {f"rank_{p.name}" for p in profiles}
    for p in profiles:
        for metric, _ in p.weights:
            out.append(("profile", f"{p.name}.{metric}", "metric_declared", metric in score_names, metric))
    return out


def manifest_checks(spark: SparkSession, data_dir: str, cfg: Mapping = SHIPPED_MANIFEST) -> DataFrame:
    """Manifest findings plus, per dataset column a feature reads, whether it exists. No table's rows are read."""
    rows = validate_manifest(cfg)
    findings = spark.createDataFrame(rows, FINDING_SCHEMA)
    feature = cfg.get("feature") or {}
    col_rows = []
    for ds, body in (feature.get("feature_registry") or {}).items():
        specs = parse_features(body)
        if not specs or ds not in DATASET_TABLES:
            continue
        table = read_table(spark, data_dir, DATASET_TABLES[ds])
        wanted = list(dict.fromkeys(list(feature.get("group_keys") or []) + [a for s in specs for a in s.args if isinstance(a, str)]))
        types = dict(table.dtypes)
        for c in wanted:
            col_rows.append(("column", f"{ds}.{c}", "column_present", c in types, types.get(c, "missing")))
    columns = spark.createDataFrame(col_rows, FINDING_SCHEMA)
    return findings.unionByName(columns)
